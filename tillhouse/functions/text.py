"""String normalization for comparisons that ignore case, surrounding whitespace or accents."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

PADDING = " \t\r\n"
_END_OF_COMPOSED_CHARACTERS = 0x30000

# The Hangul syllable block enumerates every combination of leading consonant, vowel and optional trailing consonant.
_FIRST_SYLLABLE = 0xAC00
_SYLLABLE = r"[\uAC00-\uD7A3]"
_LEADS, _VOWELS, _TAILS = (
    "".join(map(chr, range(first, first + count)))
    for first, count in ((0x1100, 19), (0x1161, 21), (0x11A8, 27))
)


def quoted(identifier: str) -> str:
    """Escape and quote a name as a SQL identifier."""
    return f"`{identifier.replace('`', '``')}`"


def sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks. Spark's `trim` only removes spaces."""
    return F.btrim(text, F.lit(PADDING))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase manually entered values for use as a grouping key."""
    return F.lower(trimmed(text))


def fold_case_and_accents(text: Column | str) -> Column:
    """Build a case- and accent-insensitive comparison key. Whitespace is significant.

    Spark's accent-insensitive collations are broader: they also treat o with stroke (U+00F8) as `o` and
    ignore control characters.
    """
    composed_chars, base_chars = _base_letters()
    lowered = F.lower(text)
    unaccented = F.regexp_replace(
        F.translate(_decompose_hangul(lowered), composed_chars, base_chars),
        r"\p{M}",
        "",
    )
    return F.when(F.octet_length(text) == F.length(text), lowered).otherwise(unaccented)


def _decompose_hangul(text: Column) -> Column:
    def to_jamo(character: Column) -> Column:
        index = F.ascii(character) - _FIRST_SYLLABLE
        n_tails = len(_TAILS) + 1
        lead = (index / (len(_VOWELS) * n_tails)).cast("int")
        vowel = (index / n_tails).cast("int") % len(_VOWELS)
        jamo = F.concat(
            F.substring(F.lit(_LEADS), lead + 1, 1),
            F.substring(F.lit(_VOWELS), vowel + 1, 1),
            F.substring(
                F.lit(_TAILS), index % n_tails, F.least(index % n_tails, F.lit(1))
            ),
        )
        return F.when(character.rlike(_SYLLABLE), jamo).otherwise(character)

    return F.when(
        text.rlike(_SYLLABLE), F.array_join(F.transform(F.split(text, ""), to_jamo), "")
    ).otherwise(text)


@cache
def _base_letters() -> tuple[str, str]:
    """Return composed characters and their base characters (NFD without combining marks) as parallel strings."""
    bases = {"\N{GREEK SMALL LETTER FINAL SIGMA}": "\N{GREEK SMALL LETTER SIGMA}"}
    for character in filter(
        unicodedata.decomposition, map(chr, range(_END_OF_COMPOSED_CHARACTERS))
    ):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character:
            bases[character] = base
    return "".join(bases), "".join(bases.values())
