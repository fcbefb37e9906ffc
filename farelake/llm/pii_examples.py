"""Generate a small synthetic training set for the PII tagger when no labelled data is available.

All names, numbers and addresses are generated from the templates below. Each line embeds one PII
value or one hard negative (a non-PII look-alike) among filler words of varied shapes.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.operators.frames import create_small_df

EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Template slots: 9 = digit, F = hex digit, Z = alphanumeric, ~ = word, ^ = capitalized word.
# Each kind maps to (standalone templates, templates that need a context cue, context cues).
PII_TEMPLATES = {
    "email": (
        "~@~.com|~.~@~.org|~.99@~9.~.com|^_~@~-~.net|~ [at] ~ [dot] com|~.~ (at) ~ dot org",
        "",
        "write to|email:|From:",
    ),
    "ip": (
        "199.99.9.199|99.199.199.99|FFFF:FFF::FFFF:FF|FFFF:FFFF:FFFF:FFFF:FFFF:FFFF:FFFF:FFFF",
        "",
        "IP|host|server|client",
    ),
    "card": (
        "9999999999999999|9999 9999 9999 9999|9999-9999-9999-9999|9999 999999 99999",
        "999999999999999|99999999999999",
        "card|Visa|Amex|card number|tarjeta",
    ),
    "phone": (
        "(999) 999-9999|999-999-9999|999.999.9999|+9 (999) 999-9999|+99 99 9999 9999|+99999999999",
        "999-9999|9999999999|999 999 9999|9999 999999|99 99 99 99 99|9999/9999999",
        "call|Tel.|phone:|Mobile:|fax|phone number|Telefon",
    ),
    "name": (
        "",
        "^ ^|^ ^|^|^ ^-^",
        "Mr.|Mrs.|Ms|Dr.|Prof.|Herr|Mme|Dear|my name is|Name:",
    ),
    "address": (
        "999 ^ Street|99 ^ Avenue|9999 ^ Road|9 ^ Lane|999 ^ Ave|9999 ^ Blvd|99 ^ Drive",
        "",
        "lives at|Address:",
    ),
    "identity": (
        "999-99-9999|DE99999999999999999999",
        "999999999|P99999999",
        "SSN|ssn:|passport|passport number|IBAN",
    ),
    "secret": (
        "",
        "|".join(
            [
                '"' + "F" * 40 + '"',
                "F" * 32,
                '"' + "Z" * 24 + '"',
                "~_" + "Z" * 30,
                "^99~9",
            ]
        ),
        "token =|TOKEN =|password:|secret =|api_key =|API key|Bearer|password is",
    ),
}

HARD_NEGATIVE_TEMPLATES = (
    "9|99|999|9999|99999|999999|99999999|9999999999|9.99|9,999|999,999,999|$99.99|99%|(9999)|[99]",
    "9999-99-99|99/99/9999|99.99.9999|99:99|99:99:99|9999-9999|99 ^ 9999|^ 99, 9999|99 99 99",
    "~.~|~.~.~|^.~|~-~|~'~|~/~|(~)|[~]|~ (~) ~|9 + 99|9999 ^ ^|999 ^ ^|99 ^ ^|9 ^ ^|^. ^ ^|^: ^",
    "version 9.9.9|release 9.99.9.9|ISBN 999-9-99-999999-9|order 9999999999|pages 999-9999|999 ^ ~",
    "https://~.com/~/9999|www.~.org|~.~|@~|~_~|~9|~ = 99|~ = ~|^ ^|^ ^ ^|^ ^, ^ 9.9|^-^-^: ^-9.9",
    "Copyright (c) 9999 ^ ^|commit "
    + "F" * 40
    + "|checksum "
    + "F" * 32
    + "|^ Street|99 ~ road",
    "the key ~|a secret ~|token ~|call ~|card ~|name ~|name is ~|dear ~|miss ~|phone. ^|name. ^",
)

_RUNS = (1, 1, 1, 2, 7)
_ALPHABETS = {
    "9": string.digits,
    "F": string.hexdigits[:16],
    "Z": string.ascii_letters + string.digits,
}


def generate_labelled_examples(
    spark: SparkSession, lines: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate synthetic `text` lines with their `spans` (code point offsets, end-exclusive)."""
    rng = random.Random(seed)
    return create_small_df(
        spark,
        (_generate_line(rng) for _ in range(lines)),
        StructType.fromDDL(EXAMPLES_SCHEMA),
    )


def _generate_line(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    kind = rng.choice([*PII_TEMPLATES, *[None] * 6])
    cue = []
    if kind is None:
        template = rng.choice("|".join(HARD_NEGATIVE_TEMPLATES).split("|"))
        # Repeat words, as in file listings. Repeated numbers could form a card or phone number.
        template = (
            template if "9" in template else " ".join([template] * rng.choice(_RUNS))
        )
    else:
        standalone, cued, cues = (
            options.split("|") if options else [] for options in PII_TEMPLATES[kind]
        )
        template = rng.choice(standalone + cued)
        if template in cued or rng.random() < 0.3:
            cue = [rng.choice(cues)]
    value = re.sub(r"[9FZ~^]", lambda slot: _fill_slot(slot[0], rng), template)
    if kind in ("email", "secret") and rng.random() < 0.15:
        value = value.upper()
    prefix = " ".join([*_generate_filler_words(rng), *cue, ""])
    text = " ".join(
        [prefix + value + _random_punctuation(rng), *_generate_filler_words(rng)]
    )
    is_quoted = value.startswith('"')
    return text, (
        [(kind, len(prefix) + is_quoted, len(prefix + value) - is_quoted)]
        if kind
        else []
    )


def _fill_slot(slot: str, rng: random.Random) -> str:
    if slot in _ALPHABETS:
        return rng.choice(_ALPHABETS[slot])
    word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))
    return word.capitalize() if slot == "^" else word


def _generate_filler_words(rng: random.Random) -> list[str]:
    styles = [
        str.lower,
        str.capitalize,
        str.upper,
        lambda word: word[0].upper(),
        lambda _: "|",
    ]
    sampled_styles = rng.choices(styles, [30, 5, 2, 1, 1], k=rng.randint(0, 5))
    return [
        style(_fill_slot("~", rng)) + _random_punctuation(rng)
        for style in sampled_styles
    ]


def _random_punctuation(rng: random.Random) -> str:
    return rng.choice("....,,,,;:!?*#$%&") if rng.random() < 0.25 else ""
