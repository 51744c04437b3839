"""Text expressions: Unicode-aware stripping and per-letter-run title case.

Spark's ``trim`` removes only ASCII spaces and ``initcap`` splits words on
whitespace alone, so neither matches the cleaning rules: labels arrive padded
with tabs, no-break spaces and ideographic spaces, and ``O'HARA`` must become
``O'Hara`` rather than ``O'hara``.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's str.isspace() accepts (29 characters). Built
# from the rule instead of listing them, so it follows the Unicode database.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())

# Character class body matching the same whitespace inside a Java regex.
WHITESPACE_CLASS = "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE)


def strip(col: Column | str) -> Column:
    """Remove Unicode whitespace at both ends; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def title_case(col: Column | str) -> Column:
    """Capitalise each maximal run of letters and lower-case the rest of the run.

    Non-letter characters are kept as they are, so ``CEDAR-EAST`` gives
    ``Cedar-East``, ``O'HARA`` gives ``O'Hara`` and ``99`` stays ``99``.

    ``initcap`` starts a word only after a space, so a space is inserted after
    every non-letter, ``initcap`` is applied, and exactly those inserted spaces
    are removed again. All three steps are native string expressions that stay
    inside whole-stage code generation.
    """
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.regexp_replace(c, r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")
