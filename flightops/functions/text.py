"""String expressions for key normalization, concatenation and fingerprinting."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import chain, groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    octet_length,
    regexp_replace,
    rtrim,
    sha2,
    split,
    str_to_map,
    transform,
    translate,
    when,
)

from flightops.functions.measures import integer_divide

_BMP_CHARACTERS = [
    chr(code_point) for code_point in chain(range(0x80, 0xD800), range(0xE000, 0x10000))
]
# Unicode combining classes of marks that are part of a syllable's spelling: most vowel signs, viramas, and Telugu,
# Thai, Lao and Tibetan vowels. Marks in any other class are treated as accents.
_PRESERVED_COMBINING_CLASSES = {0, 9, 84, 91, 103, 118, 129, 130, 132}
# A Hangul syllable's code point encodes its initial consonant, vowel and optional final consonant.
_FIRST_SYLLABLE = "\uac00"
_LAST_SYLLABLE = "\ud7a3"
_INITIALS, _VOWELS, _FINALS = (
    [chr(code_point) for code_point in range(first, last + 1)]
    for first, last in ((0x1100, 0x1112), (0x1161, 0x1175), (0x11A8, 0x11C2))
)


def match_key(text: Column) -> Column:
    """Normalize a key so that comparisons ignore case, accents and trailing spaces.

    Vowel signs are preserved, and precomposed letters and syllables match their decomposed forms. Returns a plain
    string because a collated column would rule out hash joins and hash aggregation.
    """
    accents, base_letters, compounds = _build_decomposition_tables()
    upper = F.upper(text)
    has_compound = upper.rlike(
        f"[{_build_character_ranges(compounds)}{_FIRST_SYLLABLE}-{_LAST_SYLLABLE}]"
    )
    decomposed = when(
        has_compound, array_join(transform(split(upper, ""), _decompose_character), "")
    ).otherwise(upper)
    stripped = regexp_replace(decomposed, f"[{accents}]", "")
    unaccented = translate(
        stripped, "".join(base_letters), "".join(base_letters.values())
    )
    return rtrim(when(octet_length(text) == length(text), upper).otherwise(unaccented))


@cache
def _build_decomposition_tables() -> tuple[str, dict[str, str], dict[str, str]]:
    """Return regex ranges for accents, plus the single- and multi-character NFD mappings with accents removed."""
    accents = {
        mark
        for mark in _BMP_CHARACTERS
        if unicodedata.combining(mark) not in _PRESERVED_COMBINING_CLASSES
    }
    base_letters, compounds = {}, {}
    for letter in (
        letter
        for letter in _BMP_CHARACTERS
        if unicodedata.decomposition(letter) and letter == letter.upper()
    ):
        decomposed = "".join(
            char for char in unicodedata.normalize("NFD", letter) if char not in accents
        )
        if decomposed not in ("", letter) and unicodedata.category(letter)[0] in "LM":
            (base_letters if len(decomposed) == 1 else compounds)[letter] = decomposed
    return _build_character_ranges(accents), base_letters, compounds


def _build_character_ranges(characters: Iterable[str]) -> str:
    """Collapse characters into ranges for use inside a regex character class."""
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(characters)), lambda item: ord(item[1]) - item[0]
        )
    )
    return "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)


def _decompose_character(letter: Column) -> Column:
    """Decompose a Hangul syllable or multi-part vowel sign, leaving other characters unchanged."""
    syllable_index = F.ascii(letter) - ord(_FIRST_SYLLABLE)
    num_finals = len(_FINALS) + 1
    jamo_lookups = [
        (_INITIALS, integer_divide(syllable_index, lit(len(_VOWELS) * num_finals))),
        (_VOWELS, integer_divide(syllable_index, lit(num_finals)) % len(_VOWELS)),
        (["", *_FINALS], syllable_index % num_finals),
    ]
    jamo = concat(
        *(split(lit(",".join(table)), ",")[index] for table, index in jamo_lookups)
    )
    compounds = str_to_map(
        lit(",".join(map(":".join, _build_decomposition_tables()[2].items())))
    )
    is_syllable = letter.between(_FIRST_SYLLABLE, _LAST_SYLLABLE)
    return when(is_syllable, jamo).otherwise(coalesce(compounds[letter], letter))


def concat_strict(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, returning null if any part is null."""
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )


def full_name() -> Column:
    """Concatenate a passenger's given name and surname without normalizing them."""
    return concat_strict(col("nombre"), " ", col("apellido"))


def fingerprint(text: Column) -> Column:
    """Return a compact key for distinct counts: the text itself if under 64 bytes, otherwise its SHA-256.

    This avoids shuffling long texts. Unhashed values are shorter than a hex digest, so the two cannot collide.
    """
    return when(octet_length(text) < 64, text).otherwise(sha2(text, 256))
