"""Mix sources to target weights using Efraimidis-Spirakis sampling in native DataFrame operations.

A source whose target exceeds its size is first upsampled in full epochs. For the remaining partial
epoch, each document gets an exponentially distributed sampling key divided by its quality. Ordering
by key gives a quality-weighted sample without replacement, and a running sum of document sizes
finds the cutoff key at which the budget is reached. Texts are never sorted or grouped: a document
is selected by comparing its key with its source's cutoff.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    nanvl,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from farelake.llm.tables import select_keyed_texts, row_struct
from farelake.operators.joins import LookupTable, join_null_safe
from farelake.operators.ordered import scan_in_order, with_global_row_number
from farelake.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class MixConfig:
    """Target composition of the mix, with sizes measured in words.

    `weights` is either a mapping from source to weight (0 for unlisted sources) or a sequence that
    is cycled over the sources in code point order, nulls last. The total budget is `share` times
    the corpus size. Each source is capped at `max_epochs` times its own size, and the excess is
    redistributed by weight. `quality` is an expression over a document's columns. It defaults to
    lexical diversity, log(1 + distinct words) / log(1 + words), which is nearly length-independent.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_epochs: int = 3
    quality: Column | None = None
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target` and `copies` for each row.

    Documents are sampled whole, so a source misses its target by at most half a document. Rows with
    the same ID and text share a sampling key and count as one large document. A null text has size
    0, null is a valid source, and rows with null, NaN or non-positive quality are sampled last.
    """
    candidates = materialize(_build_sampling_candidates(docs, config))
    plan_df = _with_copy_counts(candidates, _compute_source_budgets(candidates, config))
    return plan_df.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Repeat each row of `docs` by its `copies` count from `plan_mix`, preserving all columns."""
    budgets = _compute_source_budgets(
        materialize(_build_sampling_candidates(docs, config)), config
    )
    plan_df = _with_copy_counts(
        _build_sampling_candidates(docs, config, row_struct()), budgets
    )
    return plan_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _build_sampling_candidates(
    docs: DataFrame, config: MixConfig, *extra_cols: Column
) -> DataFrame:
    if config.quality is None:
        word_count = size("words")
        quality = try_divide(log1p(size(array_distinct("words"))), log1p(word_count))
    else:
        extra_cols = (*extra_cols, config.quality.cast("double").alias("quality"))
        quality = nanvl("quality", lit(0.0))
    hash_bits = shiftrightunsigned(
        xxhash64(lit(config.seed), "doc_id", "text_hash"), 12
    )
    exponential = -log((hash_bits + 0.5) / 2.0**52)
    sampling_key = exponential / greatest(quality, lit(_MIN_QUALITY))
    return (
        select_keyed_texts(docs, "source", *extra_cols)
        .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .withColumns({"size": size("words").cast("long"), "key": sampling_key})
        .drop("text", "text_hash", "words", "quality")
    )


def _with_copy_counts(candidates: DataFrame, budgets: DataFrame) -> DataFrame:
    joined_df = LookupTable(budgets, ["source"], weight="rows").join(
        candidates, spread_by="key"
    )
    in_partial_epoch = coalesce(col("key") <= col("cutoff"), lit(False))
    return joined_df.withColumn("copies", col("epochs") + in_partial_epoch.cast("int"))


def _compute_source_budgets(candidates: DataFrame, config: MixConfig) -> DataFrame:
    """Materialize one row per source with its full `epochs` and the partial epoch's `cutoff`."""
    epochs = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
    sources = _compute_source_targets(candidates, config).withColumn("epochs", epochs)
    remaining_budget = col("target") - col("epochs") * col("source_size")

    size_by_key = candidates.groupBy("source", "key").agg(F.sum("size").alias("size"))
    size_by_key = LookupTable(sources, ["source"], weight="rows").join(
        size_by_key, spread_by="key"
    )
    # Compute the running sum in slices of log(key). At this width, a source with n rows has about
    # 2 * sqrt(n) slices, and about the same number of rows in its largest slice.
    running_totals = scan_in_order(
        size_by_key.select(
            "source",
            "key",
            "rows",
            "size",
            remaining_budget.alias("left"),
            expr("size AS so_far"),
        ),
        ["source"],
        ["key"],
        slice_by=floor(log("key") * sqrt("rows") / 5),
        running={"so_far": F.sum},
    )
    sampled_df = running_totals.filter(col("so_far") - col("size") / 2 < col("left"))
    cutoffs = sampled_df.groupBy("source").agg(F.max("key").alias("cutoff"))
    return materialize(join_null_safe(sources, cutoffs, ["source"], "left"))


def _compute_source_targets(candidates: DataFrame, config: MixConfig) -> DataFrame:
    agg_exprs = F.sum("size").alias("source_size"), count("*").alias("rows")
    sources = materialize(
        _with_source_weights(
            candidates.groupBy("source").agg(*agg_exprs), config.weights
        )
    )
    max_size = config.max_epochs * col("source_size")
    weight = col("weight")
    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    level = 0.0
    while True:
        is_capped = max_size <= level * weight
        remaining_budget = config.share * F.sum("source_size") - F.sum(
            when(is_capped, max_size).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(max_size, level * weight)).drop(
                "weight"
            )
        level = next_level


def _with_source_weights(
    sources: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    ranked_df = with_global_row_number(
        sources, [col("source").asc_nulls_last()], "place"
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", lit([*map(float, weights)])[weight_index]
    ).drop("place")
