"""Erasing one customer from export lines, raw export files and the store.

Names match whatever their case and white space. Everything that does not
belong to the customer is written as it was, in files also the header, blank
lines and line ends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import display_name, line_name_key, strip_leading
from salesmart.sources.store import table_path

# One line with its end (LF, CRLF or CR), or a last line without one.
_LINE = r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+"


class NameLeft(RuntimeError):
    """Raised when a written table still holds the erased name."""


def _is_named(text: Column, name: str) -> Column:
    return F.coalesce(F.lower(line_name_key(text)) == F.lower(line_name_key(F.lit(name))), F.lit(False))


def _lines(content: str) -> Column:
    return F.regexp_extract_all(F.col(content), F.lit(_LINE), 0)


def _is_data(line: Column, position: Column) -> Column:
    """True after the header (the first line, whatever it says), except for blank lines."""
    return (position > 0) & (strip_leading(line) != "")


def _line_is_named(line: Column, name: str) -> Column:
    return _is_named(F.substring_index(line, "\t", 1), name)


def _data_lines(files: DataFrame) -> DataFrame:
    return files.select(F.posexplode(_lines("Content")).alias("position", "line")).where(
        _is_data(F.col("line"), F.col("position"))
    )


def erase_customer(
    exports: DataFrame, files: DataFrame, customers: DataFrame, order_lines: DataFrame, name: str, folder: str
) -> DataFrame:
    """Write the four tables to ``folder`` without the customer called ``name``; count what went and what stayed.

    ``exports`` are landed export lines and ``files`` whole export files (text
    in ``Content``), of which single lines go and emptied files stay. Order lines go with
    the store rows of the customer. Missing names and texts match nothing. Fails if a written table still holds
    the name, and refuses a blank one. Returns Table, Erased and Kept; for files both count data lines.
    """
    if not name.strip():
        raise ValueError("a blank name would erase every customer without one")
    spark = exports.sparkSession
    named_customer = _is_named(display_name("FirstName", "LastName"), name)
    erased_ids = customers.where(named_customer).select("CustomerID").distinct()
    kept_text = F.array_join(
        F.filter(_lines("Content"), lambda line, i: ~(_is_data(line, i) & _line_is_named(line, name))), ""
    )
    originals = {
        "order_exports": exports, "export_files": files, "dim_customer": customers, "order_detail": order_lines,
    }
    remaining = {
        "order_exports": exports.where(~_is_named(F.col("Name"), name)),
        "export_files": files.withColumn("Content", kept_text),
        "dim_customer": customers.where(~named_customer),
        "order_detail": order_lines.join(erased_ids, "CustomerID", "left_anti").select(order_lines.columns),
    }
    written = {}
    for table, rows in remaining.items():
        rows.write.parquet(table_path(folder, table))
        written[table] = spark.read.schema(originals[table].schema).parquet(table_path(folder, table))

    left = {
        "order_exports": written["order_exports"].where(_is_named(F.col("Name"), name)),
        "export_files": _data_lines(written["export_files"]).where(_line_is_named(F.col("line"), name)),
        "dim_customer": written["dim_customer"].where(named_customer),
        "order_detail": written["order_detail"].join(erased_ids, "CustomerID", "left_semi"),
    }
    for table, rows in left.items():
        if not rows.isEmpty():
            raise NameLeft(f"{table_path(folder, table)} still holds rows of the erased customer")

    originals["export_files"], written["export_files"] = _data_lines(files), _data_lines(written["export_files"])
    parts = []
    for table in originals:
        rows = F.count(F.lit(1))
        parts.append(originals[table].agg(rows.alias("Erased"), F.lit(0).cast("bigint").alias("Kept"))
                     .withColumn("Table", F.lit(table)))
        parts.append(written[table].agg((-rows).alias("Erased"), rows.alias("Kept")).withColumn("Table", F.lit(table)))
    return reduce(DataFrame.unionByName, parts).groupBy("Table").agg(
        F.sum("Erased").alias("Erased"), F.sum("Kept").alias("Kept")
    )
