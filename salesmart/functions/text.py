"""Name handling as column expressions (JVM-side, no Python UDFs).

White space means Unicode white space (``(?U)\\s``), so no-break spaces count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of non-white-space characters.
_TOKEN = r"(?U)\S+"
_LEADING_WS = r"(?U)^\s+"
_TRAILING_WS = r"(?U)\s+$"
_EDGE_WS = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_leading(c: Column | str) -> Column:
    """Remove leading white space."""
    return F.regexp_replace(_col(c), _LEADING_WS, "")


def strip_trailing(c: Column | str) -> Column:
    """Remove trailing white space."""
    return F.regexp_replace(_col(c), _TRAILING_WS, "")


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def name_tokens(c: Column | str) -> Column:
    """Array of the white-space separated words of a name (empty for a blank name)."""
    return F.regexp_extract_all(_col(c), F.lit(_TOKEN), 0)


def first_name(tokens: Column) -> Column:
    """The first word, or '' when there is none."""
    return F.coalesce(F.get(tokens, 0), F.lit(""))


def last_name(tokens: Column) -> Column:
    """All words after the first joined by one space, or ''."""
    return F.array_join(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), " ")


def line_name_key(c: Column | str) -> Column:
    """Lookup key of a raw export name: its words joined by one space."""
    return F.array_join(name_tokens(c), " ")


def store_name_key(first: Column | str, last: Column | str) -> Column:
    """Lookup key of a store customer: FirstName, a space, LastName, stripped."""
    return strip(F.concat(_col(first), F.lit(" "), _col(last)))


def display_name(first: Column | str, last: Column | str) -> Column:
    """Report name: FirstName, a space and LastName, untrimmed."""
    return F.concat(_col(first), F.lit(" "), _col(last))
