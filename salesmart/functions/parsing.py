"""Typed parsing of the text pieces of packed order lines.

Every parser returns null for text that does not parse, never raises (the
plain casts throw under ANSI mode), so bad pieces can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parsed prices keep up to four decimals exactly.
PRICE_TYPE = "decimal(38,4)"

# Accepted piece shapes, white space around them allowed; group 1 is the
# number. ``\z`` anchors at the very end (``$`` would accept a trailing line
# break).
PRICE_PATTERN = r"(?U)^\s*(-?[0-9]+(?:\.[0-9]{1,4})?)\s*\z"
QUANTITY_PATTERN = r"(?U)^\s*(-?[0-9]+)\s*\z"
DATE_PATTERN = r"^[0-9]{8}\z"
DATE_FORMAT = "yyyyMMdd"


def _number(piece: Column, pattern: str, to_type: str) -> Column:
    # Text without a match gives '', which is no number.
    return F.regexp_extract(piece, pattern, 1).try_cast(to_type)


def parse_price(piece: Column) -> Column:
    """Decimal price of a piece: optional '-', digits, optional '.' and 1-4 digits."""
    return _number(piece, PRICE_PATTERN, PRICE_TYPE)


def parse_quantity(piece: Column) -> Column:
    """Whole quantity of a piece: optional '-' and digits only."""
    return _number(piece, QUANTITY_PATTERN, "bigint")


def parse_order_date(piece: Column) -> Column:
    """Date of a piece written as exactly eight digits yyyyMMdd naming a real day."""
    return F.when(piece.rlike(DATE_PATTERN), F.try_to_date(piece, DATE_FORMAT))
