"""Property checks of name splitting and piece parsing against plain-Python
statements of the rules, on generated text with odd white space and digits."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions.parsing import parse_order_date, parse_price, parse_quantity
from salesmart.functions.text import first_name, last_name, line_name_key, name_tokens

SPACES = [" ", "  ", "\t", "\u00a0", "\u2007", "\u202f", "\u3000"]
WORDS = ["van", "de", "Ösel", "ΚΑΤΩ", "o'neil", "ß", "x", "Ana-María"]

names = st.lists(
    st.tuples(st.sampled_from(SPACES), st.sampled_from(WORDS)), min_size=0, max_size=4
).map(lambda parts: "".join(s + w for s, w in parts)).flatmap(
    lambda body: st.sampled_from(SPACES + [""]).map(lambda tail: body + tail)
)

pieces = st.one_of(
    st.from_regex(r"\A[ \t\u00a0]?-?[0-9]{1,6}(\.[0-9]{0,5})?[ \t\u00a0]?\Z"),
    st.sampled_from(["", "n/a", "12,50", "--", "1e2", "7.0", "two", " 7 ", "-0", "0012.5"]),
)
dates = st.one_of(
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
    st.sampled_from(["20230230", "2023011", "2023-01-15", "20221301", "", " 20230101", "202301011"]),
)

FAST = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _python_split(name: str) -> tuple[str, str]:
    tokens = name.split()
    return (tokens[0] if tokens else "", " ".join(tokens[1:]))


def _python_price(text: str):
    t = text.strip()
    return Decimal(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,4})?", t) else None


def _python_quantity(text: str):
    t = text.strip()
    return int(t) if re.fullmatch(r"-?[0-9]+", t) else None


def _python_date(text: str):
    if not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


@FAST
@given(st.lists(names, min_size=1, max_size=8))
def test_name_split_matches_rule(spark, batch):
    df = spark.createDataFrame([(n,) for n in batch], "Name string")
    tokens = name_tokens("Name")
    got = df.select("Name", first_name(tokens).alias("f"), last_name(tokens).alias("l"),
                    line_name_key("Name").alias("k")).collect()
    for row in got:
        first, last = _python_split(row.Name)
        assert (row.f, row.l) == (first, last)
        assert row.k == " ".join(row.Name.split())
        assert not any(ch.isspace() for ch in row.f)


@FAST
@given(st.lists(st.tuples(pieces, pieces, dates), min_size=1, max_size=10))
def test_piece_parsing_matches_rule(spark, batch):
    df = spark.createDataFrame(batch, "p string, q string, d string")
    got = df.select(
        "p", "q", "d",
        parse_price(F.col("p")).alias("price"),
        parse_quantity(F.col("q")).alias("qty"),
        parse_order_date(F.col("d")).alias("date"),
    ).collect()
    for row in got:
        assert row.price == _python_price(row.p), row.p
        assert row.qty == _python_quantity(row.q), row.q
        assert row.date == _python_date(row.d), row.d
