"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Bytes of text processed at a time, which limits the size of per-word and per-token arrays.
CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously in `values`."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Sequence[int]]) -> RaggedArray:
        """Build a ragged array from lists of unsigned 32-bit integers, such as token ids."""
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls(
            np.fromiter(chain.from_iterable(rows), np.uint32, lengths.sum()), lengths
        )

    @classmethod
    def stacked(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of all `parts` in order."""
        values, lengths = zip(*((part.values, part.lengths) for part in parts))
        return cls(np.concatenate(values), np.concatenate(lengths))

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each row, followed by the end offset of the last row."""
        return lengths_to_offsets(self.lengths)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `weights`, which has one integer per value."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at the given indices."""
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the row of `lookup` at that index."""
        gathered = lookup.take(self.values)
        return RaggedArray(gathered.values, self.total(gathered.lengths))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `lengths`, with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def dense_ranks(*columns: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row in lexicographic order."""
    order = np.lexsort(columns[::-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(run_start_mask(*(column[order] for column in columns))) - 1
    return ranks


def as_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column without nulls to NumPy; text values become Python strings."""
    return column.to_numpy(zero_copy_only=False)


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches at row boundaries into slices with about `CHUNK_BYTES` of `text` each."""
    for batch in batches:
        sizes = as_numpy(pc.binary_length(batch["text"]).fill_null(0))
        chunk_ids = lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(chunk_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines of all texts and the line count per text."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), as_numpy(lines.value_lengths())


def split_flat_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts in order and the word count per text.

    Words are delimited by ASCII whitespace.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    is_word = as_numpy(pc.binary_length(tokens)) > 0
    return tokens.filter(is_word), RaggedArray(
        is_word, as_numpy(token_lists.value_lengths())
    ).total(is_word)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct words from `split_flat_words` and each text as a row of indices into them."""
    words, counts = split_flat_words(texts)
    words = words.dictionary_encode()
    return words.dictionary, RaggedArray(as_numpy(words.indices), counts)


def replace_text_with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """Drop the batch's `text` column and append `columns`."""
    passthrough_columns = {
        name: batch[name] for name in batch.schema.names if name != "text"
    }
    return pa.record_batch(passthrough_columns | columns)
