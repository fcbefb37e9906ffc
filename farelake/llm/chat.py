"""Apply a chat template to multimodal training conversations with native DataFrame operations.

Each turn is rendered as

    <turn>user<says>What is in <image> here?</turn>

followed by a newline. In roles and text, `&` is escaped as `&amp;` and `<` as `&lt;`, so every `<`
in the output starts a template marker and content cannot close a turn or spoof an attachment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from farelake.llm.tables import or_empty

PARTS_SCHEMA = (
    "array<struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>>"
)

TURN_OPENS = "<turn>"
TEXT_OPENS = "<says>"
TURN_CLOSES = "</turn>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"))

# One token for each of the three markers, plus one for the role.
_TURN_OVERHEAD_TOKENS = 4


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a content part to its rendered `text`, expanded `tokens` count and `kind`.

    Each part type has its own method, which can be overridden to support another model. A missing
    or invalid size defaults to one patch, second or page.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 768

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's `type`. Null and unknown types are treated as text."""
        result = self.text(part)
        for kind in ("image", "audio", "document"):
            result = when(part["type"] == kind, getattr(self, kind)(part)).otherwise(
                result
            )
        return result

    def text(self, part: Column) -> Column:
        """Escape the text and estimate its token count from its byte length."""
        text = or_empty(part["text"])
        return _flat_part_struct(
            escape(text), ceil(octet_length(text) / self.bytes_per_token)
        )

    def image(self, part: Column) -> Column:
        """Return an image placeholder, counting one token per square patch."""
        cols, rows = (
            _ceil_units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return _placeholder("image", part, cols * rows)

    def audio(self, part: Column) -> Column:
        """Return an audio placeholder, counting tokens by duration rounded up to whole seconds."""
        return _placeholder(
            "audio", part, _ceil_units(part["seconds"]) * self.tokens_per_second
        )

    def document(self, part: Column) -> Column:
        """Return a document placeholder, counting tokens per page."""
        return _placeholder(
            "document", part, _ceil_units(part["pages"]) * self.tokens_per_page
        )


def text_to_parts(text: str | Column) -> Column:
    """Wrap plain text in a single-element array matching `PARTS_SCHEMA`."""
    null_fields = (lit(None) for _ in ("uri", "width", "height", "seconds", "pages"))
    return array(struct(lit("text"), text, *null_fields)).cast(PARTS_SCHEMA)


def escape(text: Column) -> Column:
    """Escape text so that it contains no template markers. Reversible with `unescape`."""
    for raw, escaped in ESCAPES:
        text = replace(text, lit(raw), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Restore text escaped by `escape`."""
    for raw, escaped in reversed(ESCAPES):
        text = replace(text, lit(escaped), lit(raw))
    return text


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    segment_turns: int | None = None,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (default: the `text` column).

    Returns each conversation's `formatted` text, expanded `n_tokens`, `loss_spans` (`start`, `end`)
    covering the content of `loss_role` turns, and `attachments` (`kind`, `uri`, `tokens`, `start`)
    in placeholder order. Offsets are in UTF-8 bytes. If `segment_turns` is set, turn numbers are
    bucketed by that size into one row per `segment`, so no conversation is too large for a task.

    Null roles, texts and parts are treated as empty, and rows with a null `conv_id` form one
    conversation. Null turn numbers sort last. Turns with duplicate numbers are all kept, ordered by
    role and then content.
    """
    parts = text_to_parts("text") if parts is None else coalesce(parts, array())
    segment = (
        floor(col("turn") / segment_turns) if segment_turns else lit(0).cast("long")
    )
    flattened = turns.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        or_empty("role").alias("role"),
        transform(parts, lambda part: visitor.visit(part)).alias("pieces"),
    ).withColumns(
        {
            "opening": concat(lit(TURN_OPENS), escape(col("role")), lit(TEXT_OPENS)),
            "body": array_join("pieces.text", ""),
        }
    )
    window = Window.partitionBy("conv_id", "segment").orderBy(
        col("turn").asc_nulls_last(), "role", "pieces"
    )
    turn_bytes = octet_length("opening") + octet_length("body") + len(TURN_CLOSES)
    turn_offset = F.sum(turn_bytes).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("body_start")
    span = struct(start.alias("start"), (start + octet_length("body")).alias("end"))
    rendered = struct(
        start,
        concat("opening", "body", lit(TURN_CLOSES)).alias("text"),
        _collect_attachments(col("pieces"), start).alias("attachments"),
    )
    return (
        flattened.withColumn(
            "body_start", zeroifnull(turn_offset) + octet_length("opening")
        )
        .groupBy("conv_id", "segment")
        .agg(
            sort_array(collect_list(rendered)).alias("turns"),
            F.sum(_array_sum(col("pieces.tokens")) + _TURN_OVERHEAD_TOKENS).alias(
                "n_tokens"
            ),
            collect_list(when(col("role") == loss_role, span)).alias("spans"),
        )
        .select(
            "conv_id",
            "segment",
            array_join("turns.text", "").alias("formatted"),
            "n_tokens",
            sort_array("spans").alias("loss_spans"),
            flatten("turns.attachments").alias("attachments"),
        )
    )


def parse_turns(formatted: str | Column) -> Column:
    """Parse a formatted conversation into each turn's `role` and `text`, keeping placeholders."""
    pattern = f"(?s){TURN_OPENS}([^<]*){TEXT_OPENS}(.*?){TURN_CLOSES}"
    roles, texts = (
        regexp_extract_all(formatted, lit(pattern), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def slice_spans(data: Column) -> Column:
        return transform(spans, lambda s: substring(data, s.start + 1, s.end - s.start))

    # Wrap in a single-element array so the binary cast runs once rather than once per span.
    slices = transform(array(formatted.cast("binary")), slice_spans)[0]
    return unescape(array_join(slices.cast("array<string>"), ""))


def _flat_part_struct(
    text: Column, n_tokens: Column, kind: str | None = None, uri: Column | None = None
) -> Column:
    return struct(
        text.alias("text"),
        lit(kind).cast("string").alias("kind"),
        lit(uri).cast("string").alias("uri"),
        n_tokens.cast("long").alias("tokens"),
    )


def _placeholder(kind: str, part: Column, n_tokens: Column) -> Column:
    return _flat_part_struct(lit(f"<{kind}>"), n_tokens, kind, part["uri"])


def _ceil_units(value: Column) -> Column:
    return when((value > 0) & (value < 2**31), ceil(value)).otherwise(1)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _collect_attachments(parts: Column, body_start: Column) -> Column:
    def to_attachment(part: Column, index: Column) -> Column:
        prev_lengths = transform(
            F.slice(parts, 1, index), lambda prev: octet_length(prev.text)
        )
        start = body_start + _array_sum(prev_lengths)
        return when(
            part.kind.isNotNull(), part.dropFields("text").withField("start", start)
        )

    return array_compact(transform(parts, to_attachment))
