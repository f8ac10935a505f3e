"""Label normalisation for dirty text columns.

Labels arrive with stray case, blanks, tabs, newlines, no-break spaces and
Unicode dashes.  The clean form trims, turns every run of white space into one
space, maps the dashes to ``-`` and lower-cases; null stays null.  Applying it
twice equals applying it once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode white space (Java regex with Unicode character classes).
WHITESPACE_RUN = r"(?U)\s+"
# Hyphen, non-breaking hyphen, figure dash, en dash, em dash (U+2010-U+2014) and minus sign (U+2212).
DASHES = "‐‑‒–—−"


def normalize_label(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    c = F.regexp_replace(c, WHITESPACE_RUN, " ")
    c = F.translate(c, DASHES, "-" * len(DASHES))
    return F.lower(F.trim(c))


def normalize_text(df, cols):
    """Normalise the listed label columns of ``df`` in place."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: normalize_label(c) for c in present})


def sql_normalize(expr: str) -> str:
    """The same rule as a DuckDB expression, for the SQL statements of results."""
    return ("lower(trim(translate(regexp_replace(" + expr
            + ", '[\\s\\x{0b}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}"
              "\\x{202f}\\x{205f}\\x{3000}]+', ' ', 'g'), '" + DASHES + "', '------')))")
