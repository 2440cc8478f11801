"""Structured Streaming over export lines as their Parquet files land.

Every stream reads the landing folder with the fixed export schema, oldest
file first, and handles each micro-batch in ``foreachBatch``:

1. The batch's lines are de-duplicated on (SourceFile, LineNo) and anti-joined
   against lines received in *earlier* micro-batches, so a file delivered
   again, in the same or a later batch, adds nothing.
2. The new lines are written to ``<state>/received/epoch=<batch id>``,
   replacing that folder. A batch that is replayed after a failure recomputes
   and replaces its own folder from the same input, so stops and restarts
   neither lose nor double a line. Progress through the source is recorded in
   the query's checkpoint folder.
3. Outputs are refreshed.

The load parses only each batch's new lines into a log of packed positions
and rebuilds its six tables from that log after each batch: dense IDs follow
name order, so any new name can renumber earlier rows. The other streams keep
small state instead: distinct dimension tuples
and quantities summed per key, each merged with the batch's delta into a new
version. Name lookups resolve to the tuple that sorts last (the highest ID),
so totals are recomputed from that state without renumbering, and a product
that arrives late still turns earlier lines into order lines. Late-line
counts depend only on arrival order, so each batch adds its own contribution.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.money import QUANTITY_DECIMAL
from salesmart.functions.parsing import parse_order_date, parse_price, parse_quantity
from salesmart.functions.text import first_name, last_name, line_name_key, name_tokens, store_name_key
from salesmart.operators.unnest import unnest_parallel_lists
from salesmart.plans import normalize as N
from salesmart.plans.monitoring import utc_date
from salesmart.schema import EXPORT_SCHEMA, LINE_KEY, STORE_TABLES
from salesmart.sources.exports import is_short_line, split_lists
from salesmart.sources.store import read_table

EPOCH = "epoch"


def export_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of export lines from Parquet files under ``source`` (folder or glob)."""
    reader = spark.readStream.schema(EXPORT_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


class EpochLog:
    """An append-only table with one folder per micro-batch (``epoch=<id>``)."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])

    def all_rows(self) -> DataFrame | None:
        if not _path_exists(self.spark, self.root):
            return None
        return self.spark.read.schema(self.schema).parquet(self.root)

    def before(self, epoch: int) -> DataFrame | None:
        rows = self.all_rows()
        return None if rows is None else rows.where(F.col(EPOCH) < epoch).drop(EPOCH)

    def through(self, epoch: int) -> DataFrame | None:
        rows = self.all_rows()
        return None if rows is None else rows.where(F.col(EPOCH) <= epoch).drop(EPOCH)

    def write(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{EPOCH}={epoch}")

    def at(self, epoch: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{EPOCH}={epoch}").drop(EPOCH)


class StateVersions:
    """Full versions of a state table, one folder per micro-batch (``epoch=<id>``).

    Batch N reads the latest version written by an earlier batch, merges its
    own delta and writes version N; a replayed batch rewrites its own version
    from the same inputs.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _epochs(self) -> list[int]:
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name.startswith(f"{EPOCH}=") and fs.exists(done):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def latest_before(self, epoch: int) -> DataFrame:
        earlier = [e for e in self._epochs() if e < epoch]
        if not earlier:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{EPOCH}={earlier[-1]}")

    def write(self, df: DataFrame, epoch: int) -> DataFrame:
        path = f"{self.root}/{EPOCH}={epoch}"
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)


BatchHandler = Callable[[DataFrame, DataFrame, int], None]


def run_export_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    on_batch: BatchHandler,
    max_files_per_trigger: int | None = None,
    keep_lines: bool = True,
) -> None:
    """Process every export file available under ``source`` and stop (``availableNow``).

    ``on_batch(received, new, batch_id)`` gets all distinct lines received so
    far and the lines new in this batch. Calling this again later resumes
    from the recorded progress and only reads files that arrived since. With
    ``keep_lines`` false only the (SourceFile, LineNo) keys of received lines
    are kept, and ``received`` is None.
    """
    state_dir = state_dir.rstrip("/")
    schema = EXPORT_SCHEMA if keep_lines else T.StructType([EXPORT_SCHEMA[k] for k in LINE_KEY])
    received = EpochLog(spark, f"{state_dir}/received", schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(LINE_KEY)
        earlier = received.before(batch_id)
        if earlier is not None:
            lines = lines.join(earlier.select(*LINE_KEY), LINE_KEY, "left_anti")
        received.write(lines.select(*schema.fieldNames()), batch_id)
        if keep_lines:
            on_batch(received.through(batch_id), received.at(batch_id), batch_id)
            return
        new = lines.persist()
        try:
            on_batch(None, new, batch_id)
        finally:
            new.unpersist()

    query = (
        export_line_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------- outputs


def export_load_stream(spark: SparkSession, source: str, state_dir: str, **options) -> DataFrame:
    """Keep the six normalized tables equal to a full load of all lines received.

    Each batch explodes and parses only its new lines: their packed positions
    and short lines are appended to logs, and their customer tuples merged
    into a small distinct set. The six tables are then rebuilt from those
    (dense IDs follow name order, so a new name can renumber rows) and
    written, with quarantined rejects, under ``<state_dir>/store``. Returns
    the row count of each table.
    """
    state_dir = state_dir.rstrip("/")
    store_dir = f"{state_dir}/store"
    people_state = StateVersions(spark, f"{state_dir}/state/people", _PEOPLE)
    short_log = EpochLog(spark, f"{state_dir}/short_lines", _SHORT_LINES)

    def rebuild(received: DataFrame | None, new: DataFrame, batch_id: int) -> None:
        fresh = N.NormalizedLoad(new)
        try:
            people = people_state.write(
                people_state.latest_before(batch_id).unionByName(fresh.people).distinct(), batch_id
            )
            positions_log = EpochLog(spark, f"{state_dir}/positions", fresh.positions.schema)
            positions_log.write(fresh.positions, batch_id)
            short_log.write(fresh.short_lines, batch_id)
        finally:
            fresh.release()
        load = N.NormalizedLoad.from_parts(people, positions_log.through(batch_id), short_log.through(batch_id))
        N.write_load(spark, load, store_dir, keep_rejects=True, in_place=True)

    run_export_stream(spark, source, state_dir, rebuild, keep_lines=False, **options)
    return N.row_counts(spark, {name: read_table(spark, store_dir, name) for name in STORE_TABLES})


# Small state of the incremental streams. Each is a distinct set or a sum per key.
_PEOPLE = T.StructType([T.StructField(c, T.StringType()) for c in
                        ["FirstName", "LastName", "Address", "City", "Country", "Region"]])
_CATEGORIES = T.StructType([T.StructField("ProductCategory", T.StringType()),
                            T.StructField("ProductCategoryDescription", T.StringType())])
_TRIPLES = T.StructType([T.StructField("ProductName", T.StringType()),
                         T.StructField("Price", T.DecimalType(38, 4)),
                         T.StructField("ProductCategory", T.StringType())])
_BY_CUSTOMER = T.StructType([T.StructField("_key", T.StringType()), T.StructField("ProductName", T.StringType()),
                             T.StructField("Quantity", T.LongType())])
_BY_DAY = T.StructType([T.StructField("OrderDate", T.DateType()), T.StructField("ProductName", T.StringType()),
                        T.StructField("Lines", T.LongType()), T.StructField("Quantity", T.LongType())])
_STATIC_REJECTS = T.StructType([T.StructField("Step", T.StringType()), T.StructField("Reason", T.StringType()),
                                T.StructField("Rejects", T.LongType())])
_SHORT_LINES = T.StructType([EXPORT_SCHEMA[k] for k in LINE_KEY])
_CATEGORY_USE = T.StructType([T.StructField("ProductCategory", T.StringType()), T.StructField("Uses", T.LongType())])


def _people(new: DataFrame) -> DataFrame:
    tokens = name_tokens("Name")
    return N.accepted(split_lists(new)).select(
        first_name(tokens).alias("FirstName"), last_name(tokens).alias("LastName"),
        "Address", "City", "Country", "Region",
    ).distinct()


def _categories(new: DataFrame) -> DataFrame:
    return unnest_parallel_lists(
        N.accepted(split_lists(new)), ["ProductCategory", "ProductCategoryDescription"]
    ).select("ProductCategory", "ProductCategoryDescription").distinct()


def _product_pieces(new: DataFrame) -> DataFrame:
    return unnest_parallel_lists(
        N.accepted(split_lists(new)), ["ProductName", "ProductCategory", "ProductUnitPrice"]
    ).select("ProductName", "ProductCategory", parse_price(F.col("ProductUnitPrice")).alias("Price"))


def _triples(new: DataFrame) -> DataFrame:
    return _product_pieces(new).where(F.col("Price").isNotNull()).select(
        "ProductName", "Price", "ProductCategory").distinct()


def _order_pieces(new: DataFrame) -> DataFrame:
    return unnest_parallel_lists(
        N.accepted(split_lists(new)), ["ProductName", "QuantityOrdered", "OrderDate"], keep=["Name"]
    ).select(
        line_name_key("Name").alias("_key"),
        "ProductName",
        parse_quantity(F.col("QuantityOrdered")).alias("Quantity"),
        parse_order_date(F.col("OrderDate")).alias("OrderDate"),
    )


def _parsed_orders(new: DataFrame) -> DataFrame:
    return _order_pieces(new).where(F.col("Quantity").isNotNull() & F.col("OrderDate").isNotNull())


def _by_customer(new: DataFrame) -> DataFrame:
    return _parsed_orders(new).groupBy("_key", "ProductName").agg(F.sum("Quantity").alias("Quantity"))


def _by_day(new: DataFrame) -> DataFrame:
    return _parsed_orders(new).groupBy("OrderDate", "ProductName").agg(
        F.count(F.lit(1)).alias("Lines"), F.sum("Quantity").alias("Quantity"))


def _static_rejects(new: DataFrame) -> DataFrame:
    wide = split_lists(new)
    short = wide.where(is_short_line()).agg(F.count(F.lit(1)).alias("Rejects")).select(
        F.lit("line").alias("Step"), F.lit("short_line").alias("Reason"), "Rejects")
    prices = _product_pieces(new).where(F.col("Price").isNull()).agg(F.count(F.lit(1)).alias("Rejects")).select(
        F.lit("product").alias("Step"), F.lit("bad_price").alias("Reason"), "Rejects")
    reason = F.when(F.col("Quantity").isNull(), "bad_quantity").when(F.col("OrderDate").isNull(), "bad_date")
    orders = _order_pieces(new).where(reason.isNotNull()).groupBy(reason.alias("Reason")).agg(
        F.count(F.lit(1)).alias("Rejects")).select(F.lit("order").alias("Step"), "Reason", "Rejects")
    return short.unionByName(prices).unionByName(orders)


def _category_use(new: DataFrame) -> DataFrame:
    return _product_pieces(new).where(F.col("Price").isNotNull()).groupBy("ProductCategory").agg(
        F.count(F.lit(1)).alias("Uses"))


def _distinct(df: DataFrame) -> DataFrame:
    return df.distinct()


def _summed(*keys: str):
    def merge(df: DataFrame) -> DataFrame:
        values = [c for c in df.columns if c not in keys]
        return df.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in values])
    return merge


StateSpec = tuple[T.StructType, Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]


def _incremental_output(
    spark: SparkSession,
    source: str,
    state_dir: str,
    name: str,
    states: dict[str, StateSpec],
    finish: Callable[[dict[str, DataFrame]], DataFrame],
    **options,
) -> DataFrame:
    """Keep small state tables per batch (delta merged into the previous version), refresh the output."""
    state_dir = state_dir.rstrip("/")
    versions = {key: StateVersions(spark, f"{state_dir}/state/{key}", schema) for key, (schema, _, _) in states.items()}
    path = f"{state_dir}/{name}.parquet"

    def step(received: DataFrame | None, new: DataFrame, batch_id: int) -> None:
        current = {}
        for key, (schema, delta, merge) in states.items():
            fresh = delta(new).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            merged = merge(versions[key].latest_before(batch_id).unionByName(fresh))
            current[key] = versions[key].write(merged, batch_id)
        finish(current).write.mode("overwrite").parquet(path)

    run_export_stream(spark, source, state_dir, step, keep_lines=False, **options)
    return spark.read.parquet(path)


def _known_products(triples: DataFrame, categories: DataFrame) -> DataFrame:
    """Price of each product name as name lookups resolve it: its last (price, category) triple."""
    known = triples.join(categories.select("ProductCategory").distinct(), "ProductCategory", "left_semi")
    return known.groupBy("ProductName").agg(
        F.max(F.struct("Price", "ProductCategory"))["Price"].alias("Price"))


def _customer_regions(people: DataFrame) -> DataFrame:
    """Region of each customer name key, through the rows its lookups resolve to."""
    country_region = people.groupBy("Country").agg(F.max("Region").alias("Region"))
    key_country = people.groupBy(store_name_key("FirstName", "LastName").alias("_key")).agg(
        F.max(F.struct("FirstName", "LastName", "Address", "City", "Country"))["Country"].alias("Country"))
    return key_country.join(country_region, "Country").select("_key", "Region")


def region_totals_stream(spark: SparkSession, source: str, state_dir: str, **options) -> DataFrame:
    """Region sales totals of everything received, valued at the current product rows.

    State: distinct customer tuples, category pairs and valid product triples,
    and quantities summed per (customer name key, product name). Totals are
    recomputed from that state, so a later, higher-priced row of a product
    name revalues its earlier lines.
    """

    def finish(state: dict[str, DataFrame]) -> DataFrame:
        prices = _known_products(state["triples"], state["categories"])
        amounts = (
            state["by_customer"].join(prices, "ProductName")
            .join(_customer_regions(state["people"]), "_key")
            .groupBy("Region")
            .agg(F.sum(F.col("Price") * F.col("Quantity").cast(QUANTITY_DECIMAL)).alias("_amount"))
        )
        return amounts.select("Region", F.round("_amount", 2).cast("double").alias("Total"))

    states = {
        "people": (_PEOPLE, _people, _distinct),
        "categories": (_CATEGORIES, _categories, _distinct),
        "triples": (_TRIPLES, _triples, _distinct),
        "by_customer": (_BY_CUSTOMER, _by_customer, _summed("_key", "ProductName")),
    }
    return _incremental_output(spark, source, state_dir, "region_totals", states, finish, **options)


def daily_quantities_stream(spark: SparkSession, source: str, state_dir: str, **options) -> DataFrame:
    """Order-line counts and quantities per order date of everything received.

    State: category pairs, valid product triples and parsed order lines
    counted per (date, product name); a product that appears later turns its
    earlier lines into order lines.
    """

    def finish(state: dict[str, DataFrame]) -> DataFrame:
        names = _known_products(state["triples"], state["categories"]).select("ProductName")
        return state["by_day"].join(names, "ProductName", "left_semi").groupBy("OrderDate").agg(
            F.sum("Lines").cast("bigint").alias("Lines"), F.sum("Quantity").cast("bigint").alias("Quantity"))

    states = {
        "categories": (_CATEGORIES, _categories, _distinct),
        "triples": (_TRIPLES, _triples, _distinct),
        "by_day": (_BY_DAY, _by_day, _summed("OrderDate", "ProductName")),
    }
    return _incremental_output(spark, source, state_dir, "daily_quantities", states, finish, **options)


def reject_counts_stream(spark: SparkSession, source: str, state_dir: str, **options) -> DataFrame:
    """Rejected lines and elements per (step, reason) of everything received.

    Parse failures and short lines only depend on their own line and are
    counted as they come; unknown categories and products are judged against
    the categories and products of everything received so far.
    """

    def finish(state: dict[str, DataFrame]) -> DataFrame:
        categories = state["categories"].select("ProductCategory").distinct()
        names = _known_products(state["triples"], state["categories"]).select("ProductName")
        unknown_category = state["category_use"].join(categories, "ProductCategory", "left_anti").agg(
            F.sum("Uses").alias("Rejects")).select(
            F.lit("product").alias("Step"), F.lit("unknown_category").alias("Reason"), "Rejects")
        unknown_product = state["by_day"].join(names, "ProductName", "left_anti").agg(
            F.sum("Lines").alias("Rejects")).select(
            F.lit("order").alias("Step"), F.lit("unknown_product").alias("Reason"), "Rejects")
        static = state["static"].groupBy("Step", "Reason").agg(F.sum("Rejects").alias("Rejects"))
        every = static.unionByName(unknown_category).unionByName(unknown_product)
        return every.where(F.col("Rejects") > 0).select("Step", "Reason", F.col("Rejects").cast("bigint"))

    states = {
        "categories": (_CATEGORIES, _categories, _distinct),
        "triples": (_TRIPLES, _triples, _distinct),
        "by_day": (_BY_DAY, _by_day, _summed("OrderDate", "ProductName")),
        "category_use": (_CATEGORY_USE, _category_use, _summed("ProductCategory")),
        "static": (_STATIC_REJECTS, _static_rejects, _summed("Step", "Reason")),
    }
    return _incremental_output(spark, source, state_dir, "reject_counts", states, finish, **options)


_LATE_SCHEMA = T.StructType(
    [
        T.StructField("Month", T.DateType()),
        T.StructField("OnTimeLines", T.LongType()),
        T.StructField("OnTimeQuantity", T.LongType()),
        T.StructField("LateLines", T.LongType()),
        T.StructField("_latest_arrival", T.TimestampType()),
    ]
)


def late_window_totals_stream(
    spark: SparkSession, source: str, state_dir: str, delay_days: int = 30, **options
) -> DataFrame:
    """Monthly order-line totals with an arrival watermark, counting lines that come too late.

    A line's watermark is the latest arrival time (ReceivedAt) of lines that
    arrived strictly before it, minus ``delay_days``. A parsed order line
    whose OrderDate is before the UTC date of its watermark is late: counted
    in LateLines, left out of the totals. Each batch writes its monthly
    contribution and its latest arrival time; the result sums them.
    """
    contributions = EpochLog(spark, f"{state_dir.rstrip('/')}/late_windows", _LATE_SCHEMA)

    def add(received: DataFrame, new: DataFrame, batch_id: int) -> None:
        earlier = contributions.before(batch_id)
        # The latest arrival of earlier batches, as a scalar subquery.
        prior_col = (
            F.lit(None).cast("timestamp") if earlier is None else earlier.agg(F.max("_latest_arrival")).scalar()
        )
        # One row per distinct arrival time in the batch (one per file landing).
        arrivals = new.select("ReceivedAt").distinct().withColumn(
            "_before", F.lag("ReceivedAt").over(Window.orderBy("ReceivedAt"))
        )
        arrivals = arrivals.withColumn(
            # Whole UTC days, so that clock changes of the session's time zone do not shift it.
            "_watermark", F.date_sub(utc_date(F.greatest("_before", prior_col)), int(delay_days))
        )
        pieces = unnest_parallel_lists(
            N.accepted(split_lists(new)),
            ["ProductName", "QuantityOrdered", "OrderDate"],
            keep=["ReceivedAt"],
        ).select(
            "ReceivedAt",
            parse_quantity(F.col("QuantityOrdered")).alias("_qty"),
            parse_order_date(F.col("OrderDate")).alias("_date"),
        ).where(F.col("_qty").isNotNull() & F.col("_date").isNotNull())
        late = F.col("_watermark").isNotNull() & (F.col("_date") < F.col("_watermark"))
        monthly = (
            pieces.join(arrivals, "ReceivedAt")
            .groupBy(F.trunc("_date", "month").alias("Month"))
            .agg(
                F.count(F.when(~late, 1)).alias("OnTimeLines"),
                F.coalesce(F.sum(F.when(~late, F.col("_qty"))), F.lit(0)).cast("bigint").alias("OnTimeQuantity"),
                F.count(F.when(late, 1)).alias("LateLines"),
            )
            .withColumn("Month", F.col("Month").cast("date"))
        )
        latest = new.agg(F.max("ReceivedAt").alias("_latest_arrival"))
        marker = latest.select(
            F.lit(None).cast("date").alias("Month"),
            F.lit(0).cast("bigint").alias("OnTimeLines"),
            F.lit(0).cast("bigint").alias("OnTimeQuantity"),
            F.lit(0).cast("bigint").alias("LateLines"),
            "_latest_arrival",
        )
        batch_rows = monthly.withColumn("_latest_arrival", F.lit(None).cast("timestamp")).unionByName(marker)
        contributions.write(batch_rows, batch_id)

    run_export_stream(spark, source, state_dir, add, keep_lines=False, **options)
    everything = contributions.all_rows()
    if everything is None:
        return spark.createDataFrame([], _LATE_SCHEMA).drop("_latest_arrival")
    return (
        everything.where(F.col("Month").isNotNull())
        .groupBy("Month")
        .agg(
            F.sum("OnTimeLines").cast("bigint").alias("OnTimeLines"),
            F.sum("OnTimeQuantity").cast("bigint").alias("OnTimeQuantity"),
            F.sum("LateLines").cast("bigint").alias("LateLines"),
        )
    )
