"""Export lines: reading them and turning them into wide records.

An export file is tab-separated text with one header line; each data line
holds one customer and that customer's order lines packed into six parallel
``;``-separated lists. Two sources give the same *export line* layout
(``EXPORT_SCHEMA``): a Parquet table of lines that were already landed, or the
raw TSV files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.text import strip_leading, strip_trailing
from salesmart.schema import EXPORT_SCHEMA, LINE_KEY, LIST_FIELDS, PAYLOAD_FIELDS


def read_export_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed export lines stored as Parquet, read with the fixed schema."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


def write_export_files(files: DataFrame, folder: str) -> None:
    """Write the text in ``Content`` of each row to a file of its own in a new ``folder``.

    All files lie in one folder, which is listed at once, and each task puts its own in place.
    """
    in_tasks = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    files.select(F.col("Content").alias("value")).write.options(maxRecordsPerFile=1, **in_tasks).text(folder)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw tab-separated export files, as export lines.

    No quoting: quotes are kept as text and empty fields stay ''. A line with
    fewer than eleven fields gets nulls in the missing ones (a short line);
    extra fields are ignored. A blank name or order date counts as missing, and
    a blank line is no line. ``SourceFile`` is the file path, ``ReceivedAt``
    the file's modification time and ``LineNo`` the line's number in its file
    (the header is line 1 and is dropped).

    Line numbers are derived without sending whole files to one task: each
    input split counts its lines, running offsets are taken over the (small)
    table of splits, and every line adds its split's offset to its position in
    the split.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("SourceFile"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("ReceivedAt"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value"),
    )
    # One row per input split: its first row id and how many lines it holds.
    splits = lines.groupBy("SourceFile", "_block").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("SourceFile").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn(
        "_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    ).drop("_lines")
    numbered = lines.join(splits, ["SourceFile", "_block"]).withColumn(
        "LineNo", F.col("_offset") + F.col("_row") - F.col("_first_row") + 1
    )
    fields = F.split(F.col("value"), "\t", -1)
    payload = {name: F.get(fields, i) for i, name in enumerate(PAYLOAD_FIELDS)}
    for name in ("Name", "OrderDate"):
        payload[name] = F.when(strip_leading(payload[name]) != "", payload[name])
    return numbered.filter((F.col("LineNo") >= 2) & (strip_leading("value") != "")).select(
        "SourceFile",
        "LineNo",
        "ReceivedAt",
        *[field.alias(name) for name, field in payload.items()],
    )


def split_lists(exports: DataFrame) -> DataFrame:
    """Wide records without de-duplication: list fields split into arrays.

    Name loses its leading white space and OrderDate its trailing white space
    (the export line as a whole is stripped); everything else is kept exactly.
    A null field stays null; empty text gives one empty piece.
    """
    lists = []
    for name in LIST_FIELDS:
        text = strip_trailing(name) if name == "OrderDate" else F.col(name)
        lists.append(F.split(text, ";", -1).alias(name))
    return exports.select(
        "SourceFile",
        "LineNo",
        "ReceivedAt",
        strip_leading("Name").alias("Name"),
        "Address",
        "City",
        "Country",
        "Region",
        *lists,
    )


def read_wide_orders(exports: DataFrame) -> DataFrame:
    """Wide records, each delivered line once.

    A file delivered twice repeats its lines exactly, so keeping one row per
    (SourceFile, LineNo) is enough to count every line once.
    """
    return split_lists(exports.dropDuplicates(LINE_KEY))


def is_short_line() -> F.Column:
    """True for a line missing a field (any payload field null)."""
    cond = F.lit(False)
    for name in PAYLOAD_FIELDS:
        cond = cond | F.col(name).isNull()
    return cond
