"""Text normalisation as JVM-side Column expressions."""

from __future__ import annotations

from unicodedata import category

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character: ASCII space and controls, the separators U+001C
# to U+001F and U+0085, and every Unicode space separator (category Z).  This
# is the set that splits words and trims edges throughout the library.
SPACE = r"[\s\x0B\x1C-\x1F\x85\p{Z}]"
SPACE_CHARS = "".join(c for c in map(chr, range(0x3001)) if c in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85" or category(c)[0] == "Z")
EDGE_SPACE = rf"^{SPACE}+|{SPACE}+$"


def strip(c: Column | str) -> Column:
    """Remove white space at both ends; null stays null."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, EDGE_SPACE, "")


def norm(c: Column | str) -> Column:
    """Trim and lower-case a label such as a role, status, tag or segment."""
    return F.lower(strip(c))


def norm_upper(c: Column | str) -> Column:
    """Trim and upper-case a code such as a country."""
    return F.upper(strip(c))


def word_count(c: Column | str) -> Column:
    """Number of white-space separated words; 0 for blank text, null for null."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = strip(col)
    return F.when(col.isNull(), F.lit(None)).when(
        trimmed == "", F.lit(0)
    ).otherwise(F.size(F.split(trimmed, f"{SPACE}+")))
