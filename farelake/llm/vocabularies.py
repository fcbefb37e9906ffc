"""Loaders for public tokenizers, with caching so that each distinct word is encoded once.

Vocabulary files are opened inside tasks, so they must exist at the same path on every executor.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from farelake.llm.arrays import RaggedArray, as_numpy, dictionary_encode_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A task clears its cache once the cached words and token ids exceed this size.
CACHE_BYTES = 32 << 20

_WORDS_PER_CALL = 256

# Pre-tokenization pattern that splits text before a rank file's BPE merges are applied.
_RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_vocabulary_path(name: str) -> str:
    """Resolve a relative path against `TOKENIZER_DIR`. Absolute paths are returned unchanged."""
    return (
        name
        if os.path.isabs(name)
        else os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)
    )


class WordCache:
    """Caches token ids by word, since most words in a corpus have been seen before."""

    def __init__(self, encode: Callable[[list[str]], RaggedArray]):
        self._encode = encode
        self._forget()

    def ids_of(self, words: pa.Array) -> RaggedArray:
        """Return one row of token ids per word. `words` must be distinct."""
        if self._words.nbytes + self._ids.values.nbytes > CACHE_BYTES:
            self._forget()
        words, cache_indices = words.cast(self._words.type), np.full(len(words), -1)
        # Build the hash table on the few requested words, not the whole cache, to keep it small.
        input_indices = pc.index_in(self._words, words)
        cache_indices[as_numpy(input_indices.drop_null())] = np.flatnonzero(
            as_numpy(input_indices.is_valid())
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        batches = (
            uncached.slice(offset, _WORDS_PER_CALL)
            for offset in range(0, len(uncached), _WORDS_PER_CALL)
        )
        encoded = (self._encode(as_numpy(batch).tolist()) for batch in batches)
        self._ids = RaggedArray.stacked([self._ids, *encoded])
        self._words = pa.concat_arrays([self._words, uncached])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), RaggedArray.of([])


def load_text_encoder(path: str) -> Callable[[pa.Array], RaggedArray]:
    """Load a `tokenizers` file as a function from texts to token ids, adding no special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. In that
    case only uncached words are encoded, which is several times faster.
    """
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> RaggedArray:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return RaggedArray.of([encoding.ids for encoding in encodings])

    probe_text = " One,  two\n\t~ three "
    separator_ids = encode(["~"]).values
    drops_whitespace = np.array_equal(
        encode([probe_text]).values, encode(probe_text.split()).values
    )
    if not drops_whitespace or len(separator_ids) != 1:
        return lambda texts: encode(texts.to_pylist())

    def encode_words(words: list[str]) -> RaggedArray:
        # Encoding one joined string halves the cost. Fall back if a word contains the separator.
        ids = encode([" ~ ".join(words)]).values
        boundaries = np.flatnonzero(ids == separator_ids)
        if len(boundaries) != len(words) - 1:
            return encode(words)
        return RaggedArray(
            ids[ids != separator_ids],
            np.diff(boundaries, prepend=-1, append=len(ids)) - 1,
        )

    cache = WordCache(encode_words)

    def encode_by_word(texts: pa.Array) -> RaggedArray:
        distinct_words, words = dictionary_encode_words(texts)
        return words.expand(cache.ids_of(distinct_words))

    return encode_by_word


@dataclass(frozen=True)
class ByteVocabulary:
    """A tokenizer with byte fallback for unknown characters. `is_fallback` flags the fallback ids."""

    words: WordCache
    is_fallback: np.ndarray


def load_byte_vocabulary(path: str) -> ByteVocabulary:
    """Load a SentencePiece `.model` or `.tiktoken` rank file. Words are encoded with a leading space."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(len(model)))
        is_fallback = np.array(model.is_byte(ids)) | np.array(model.is_unknown(ids))
        cache = WordCache(
            lambda words: RaggedArray.of(model.encode(words, num_threads=1))
        )
        return ByteVocabulary(cache, is_fallback)

    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encode = tiktoken.Encoding(
        path, pat_str=_RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    is_fallback = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        is_fallback[rank] = token.decode(errors="ignore").encode() != token
    cache = WordCache(
        lambda words: RaggedArray.of([encode(" " + word) for word in words])
    )
    return ByteVocabulary(cache, is_fallback)
