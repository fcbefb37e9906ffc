"""Word shape features, such as `Xxxxx` and `ddd-dddd`, plus a few cue word categories."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.arrays import as_numpy

# Leading and trailing punctuation that is not considered part of a word.
SURROUNDING_PUNCTUATION = "\"'`.,;:!?*#$%&|<>{}“”‘’«»"

# Cue words, by category, that tend to signal either PII or numbers that are not PII.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle señor señora sra",
    "greeting": "dear sincerely regards signed",
    "name": "name named nom nombre",
    "phone": "phone tel telephone mobile cell call fax telefon téléphone teléfono",
    "card": "card visa mastercard amex karte carte tarjeta",
    "identity": "ssn passport iban",
    "secret": "token password passwd secret key apikey api_key bearer",
    "street": "street avenue ave road rd lane drive boulevard blvd",
    "host": "ip host server client",
    "at": "[at] (at)",
    "dot": "[dot] (dot) dot",
    "reference": "version release isbn order invoice page pages commit checksum copyright",
}

_CUE_WORDS = [word for words in CUES.values() for word in words.split()]
_CUE_KINDS = [*(kind for kind, words in CUES.items() for _ in words.split()), ""]


class _CharShapeMap(dict):
    def __missing__(self, code: int) -> str:
        char = chr(code)
        letter = "X" if char.isupper() else "x"
        return self.setdefault(
            code, "d" if char.isdigit() else letter if char.isalpha() else char
        )


def index_word_features(words: pa.Array) -> tuple[list[tuple[str, ...]], np.ndarray]:
    """Return a feature tuple per distinct (shape, cue) pair and each word's index in that list."""
    shape_text = "\n".join(as_numpy(words)).translate(_CharShapeMap())
    shapes = pa.array(
        shape_text.split("\n")[: len(words)], pa.large_string()
    ).dictionary_encode()
    normalized = pc.utf8_lower(pc.utf8_trim(words, SURROUNDING_PUNCTUATION))
    cues = pc.index_in(normalized, pa.array(_CUE_WORDS, words.type)).fill_null(
        len(_CUE_WORDS)
    )
    codes = as_numpy(shapes.indices).astype(np.int64) * len(_CUE_KINDS) + as_numpy(cues)
    codes, feature_indices = np.unique(codes, return_inverse=True)
    shape_indices, cue_indices = np.divmod(codes, len(_CUE_KINDS))
    pairs = zip(as_numpy(shapes.dictionary)[shape_indices], cue_indices)
    return [_features(shape, _CUE_KINDS[cue]) for shape, cue in pairs], feature_indices


def _features(shape: str, cue: str) -> tuple[str, ...]:
    trimmed = shape.strip(SURROUNDING_PUNCTUATION) or shape
    short_shape = re.sub(r"(.)\1+", r"\1", trimmed)
    digit_count = min(trimmed.count("d"), 20)
    alphabet = "".join(sorted(set(trimmed) & set("Xxd@.:+-_/()=")))
    length_bucket = (
        len(trimmed) if len(trimmed) < 6 else min(len(trimmed) // 4 * 4 + 3, 35)
    )
    return (
        f"shape {trimmed if digit_count and len(trimmed) < 20 else ''}",
        f"outline {short_shape if len(short_shape) < 12 else 'mixed'}",
        f"alphabet {alphabet}",
        f"sized {alphabet} {length_bucket if digit_count else 0}",
        f"digits {digit_count}",
        f"mailbox {bool(re.search(r'[xXd]@[xXd]', short_shape)) and '.' in short_shape}",
        f"cue {cue}",
        f"opens {shape[0] if shape[0] in SURROUNDING_PUNCTUATION else ''}",
        f"closes {shape[-1] if shape[-1] in SURROUNDING_PUNCTUATION else ''}",
    )
