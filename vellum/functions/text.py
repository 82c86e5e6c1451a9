"""Tokenising text the way a simple full-text index does.

Only the ASCII letters A-Z are folded to lower case; every other character
keeps its case.  A token is a maximal run of ``a-z``, ``0-9`` or any
character at or above U+0080; everything else (blanks, punctuation,
underscore, apostrophe, hyphen) separates tokens.  There is no stemming and
no stop-word list.  ``lower()`` is deliberately not used: it would also fold
non-ASCII letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"

# One token: a run of lower-case ASCII letters, digits or non-ASCII characters.
TOKEN_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_ascii(c: Column | str) -> Column:
    """Lower-case A-Z only."""
    return F.translate(_col(c), UPPER_ASCII, LOWER_ASCII)


def tokens(c: Column | str) -> Column:
    """The token array of a text column; null text gives null."""
    return F.regexp_extract_all(fold_ascii(c), F.lit(TOKEN_PATTERN), F.lit(0))
