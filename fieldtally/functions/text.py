"""Cleaning, splitting and comparing text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    split,
    translate,
    try_url_decode,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_COMBINING_ACCENTS = range(0x0300, 0x0370)
# The non-ASCII code point range that covers accented Latin, Greek and Cyrillic letters.
_ACCENTED_ALPHABETS = range(0x00C0, 0x2000)
# Letters with no canonical decomposition that Unicode collation treats as variants of these base letters.
_UNACCENTED_LETTERS = {
    "ª": "a",
    "º": "o",
    "µ": "μ",
    "ð": "d",
    "ø": "o",
    "đ": "d",
    "ħ": "h",
    "ŀ": "l",
    "ł": "l",
}
_LIGATURES = {"ß": "ss", "æ": "ae", "ĳ": "ij", "ŉ": "ʼn", "œ": "oe"}


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def split_list(text: Column | str) -> Column:
    """Split a comma-separated string, keeping empty elements."""
    return split(text, ",")


def decode_key(key: Column) -> Column:
    """URL-decode a file key once, preserving percent signs that do not start an escape sequence."""
    return try_url_decode(regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25"))


def match_key(text: Column | str) -> Column:
    """Normalise text into a case- and accent-insensitive key for joins and grouping.

    The key is a plain string, so joins and aggregations on it stay hash-based. A collation would
    force sorting and would also treat different whitespace characters as equal.
    """
    lowercased = lower(text)
    is_ascii = octet_length(text) == length(text)
    unaccented = translate(lowercased, *_build_accent_translation())
    for ligature, replacement in _LIGATURES.items():
        unaccented = replace(unaccented, lit(ligature), lit(replacement))
    return when(is_ascii, lowercased).otherwise(unaccented)


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments that map lowercase accented letters to base letters.

    Combining accents come last and have no replacement, so ``translate`` drops them.
    """
    accent_removal_table = dict.fromkeys(_COMBINING_ACCENTS)
    replacements = dict(_UNACCENTED_LETTERS)
    for letter in filter(str.islower, map(chr, _ACCENTED_ALPHABETS)):
        base_letter = (
            unicodedata.normalize("NFD", letter)
            .translate(accent_removal_table)
            .casefold()
        )
        if len(base_letter) == 1 and base_letter != letter:
            replacements[letter] = _UNACCENTED_LETTERS.get(base_letter, base_letter)
    return "".join(replacements) + "".join(map(chr, _COMBINING_ACCENTS)), "".join(
        replacements.values()
    )
