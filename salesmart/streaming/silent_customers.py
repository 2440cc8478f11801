"""Alerts on customers who fall silent, while export files stream in.

Each customer has a row of state: the days they ordered on, each with the day it
became known, and a due date, the first day on which they will have gone longer
without an order than ever before. When a day has passed, customers whose due
date it was are reported, and so are those whom lines received on that day made
overdue. Nobody has to wait for a customer's next line.

A batch closes all days before that of its latest line. That last day stays
open, as more of its lines may come in a later batch; its alerts are worked out
for the result, but only kept when it has passed too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.parsing import parse_order_date, parse_quantity
from salesmart.functions.text import line_name_key
from salesmart.operators.unnest import unnest_parallel_lists
from salesmart.plans import normalize as N
from salesmart.plans.monitoring import utc_date
from salesmart.sources.exports import split_lists
from salesmart.streaming.exports import EpochLog, StateVersions, run_export_stream

_DAYS = T.ArrayType(T.StructType([T.StructField("Seen", T.DateType()), T.StructField("Day", T.DateType())]))
_STATE = T.StructType([
    T.StructField("Name", T.StringType()), T.StructField("Days", _DAYS), T.StructField("Alerted", T.DateType()),
    T.StructField("Due", T.DateType()), T.StructField("Latest", T.DateType()),
])
_ALERTS = T.StructType([
    T.StructField("Name", T.StringType()), T.StructField("LastOrderDate", T.DateType()), T.StructField("AlertDate", T.DateType()),
    T.StructField("LongestGap", T.LongType()),
])
_CLOCK = T.StructType([T.StructField("Today", T.DateType())])


def _order_days(lines: DataFrame) -> DataFrame:
    """(Name, Day, Seen): each customer's order days with the UTC day on which they were received first."""
    named = N.accepted(split_lists(lines)).withColumn("_name", line_name_key("Name")).where("_name != ''").withColumn("_seen", utc_date("ReceivedAt"))
    pieces = unnest_parallel_lists(named, ["ProductName", "QuantityOrdered", "OrderDate"], keep=["_name", "_seen"])
    parsed = pieces.select(F.col("_name").alias("Name"), "_seen", parse_quantity(F.col("QuantityOrdered")).alias("_quantity"), parse_order_date(F.col("OrderDate")).alias("Day"))
    return parsed.where("_quantity IS NOT NULL AND Day IS NOT NULL").groupBy("Name", "Day").agg(F.min("_seen").alias("Seen"))


def _standing(days: Column, at: Column) -> Column:
    """(last, gap, due) of a customer by what was known at the end of a day; null with fewer than two order days."""
    known = F.array_sort(F.transform(F.filter(days, lambda x: x["Seen"] <= at), lambda x: x["Day"]))
    gap = F.array_max(F.zip_with(known, F.slice(known, F.lit(2), F.greatest(F.size(known) - 1, F.lit(0))), lambda a, b: F.datediff(b, a)))
    last = F.array_max(known)
    return F.when(F.size(known) > 1, F.struct(last.alias("last"), gap.cast("bigint").alias("gap"), F.date_add(last, gap + 1).alias("due")))


def _judge(state: DataFrame, closed: Column, until: Column) -> DataFrame:
    """(Name, LastOrderDate, AlertDate, LongestGap) of alerts on days after ``closed`` and up to ``until``."""
    # Between two days with news a customer's standing is the same.
    news = F.array_sort(F.array_distinct(F.transform("Days", lambda x: F.greatest(x["Seen"], F.date_add(closed, 1)))))
    turns = F.filter(news, lambda day: day <= until)
    ends = F.transform(turns, lambda day, i: F.coalesce(F.date_sub(F.get(turns, i + 1), 1), until))
    turn = F.explode(F.arrays_zip(turns.alias("first"), ends.alias("end"))).alias("turn")
    open_ = state.where((F.col("Latest") > closed) | (F.col("Due") <= until) | closed.isNull())
    judged = open_.select("Name", "Alerted", "Days", turn).select("Name", "Alerted", "turn", _standing(F.col("Days"), F.col("turn.first")).alias("now"))
    alert = F.greatest("turn.first", "now.due")
    late = judged.where(F.col("now").isNotNull() & (alert <= F.col("turn.end")) & (F.col("Alerted").isNull() | (F.col("now.last") > F.col("Alerted"))))
    first = late.groupBy("Name", F.col("now.last").alias("LastOrderDate")).agg(F.min(F.struct(alert.alias("day"), F.col("now.gap").alias("gap"))).alias("_first"))
    return first.select("Name", "LastOrderDate", F.col("_first.day").alias("AlertDate"), F.col("_first.gap").alias("LongestGap"))


def silent_customers_stream(spark: SparkSession, source: str, state_dir: str, **options) -> DataFrame:
    """One row per customer and latest order day with which they ever went longer without an order than before.

    ``AlertDate`` is the first UTC day at whose end that was so, by the lines
    received until then, and ``LongestGap`` the longest gap known at that time.
    Alerts are never withdrawn. Files may come in any number of batches, with
    stops in between; each is expected to hold later lines than those before.
    """
    root = state_dir.rstrip("/")
    customers = StateVersions(spark, f"{root}/customers", _STATE)
    alerts = EpochLog(spark, f"{root}/alerts", _ALERTS)
    clock = EpochLog(spark, f"{root}/clock", _CLOCK)

    def today(before: int | None = None):
        days = clock.all_rows() if before is None else clock.before(before)
        return None if days is None else days.agg(F.max("Today")).first()[0]

    def day(value) -> Column:
        return F.lit(value).cast("date")

    def step(received: DataFrame | None, new: DataFrame, batch_id: int) -> None:
        earlier = today(batch_id)
        latest = new.agg(F.max(utc_date("ReceivedAt"))).first()[0]
        now = max(filter(None, [earlier, latest]), default=None)
        clock.write(spark.createDataFrame([(now,)], _CLOCK), batch_id)
        # The day before the earlier last day is closed; that day itself may have got more lines.
        closed = F.date_sub(day(earlier), 1)
        fresh = _order_days(new).groupBy("Name").agg(F.collect_list(F.struct(F.greatest("Seen", day(earlier)).alias("Seen"), "Day")).alias("_fresh"))
        before = customers.latest_before(batch_id).select("Name", "Days", "Alerted")
        # A day that is known already stays as it was.
        known = F.coalesce("Days", F.array().cast(_DAYS))
        added = F.filter(F.coalesce("_fresh", F.array().cast(_DAYS)), lambda x: ~F.exists(known, lambda y: y["Day"] == x["Day"]))
        joined = before.join(fresh, "Name", "full").select("Name", F.concat(known, added).alias("Days"), "Alerted")
        standing = _standing(F.col("Days"), day(now))
        state = joined.withColumn("Latest", F.array_max(F.transform("Days", lambda x: x["Seen"]))).withColumn("Due", standing["due"])
        state = state.persist()
        try:
            found = _judge(state, closed, F.date_sub(day(now), 1))
            alerts.write(found, batch_id)
            last = alerts.at(batch_id).groupBy("Name").agg(F.max("LastOrderDate").alias("_last"))
            customers.write(state.join(last, "Name", "left").withColumn("Alerted", F.greatest("Alerted", "_last")), batch_id)
        finally:
            state.unpersist()

    run_export_stream(spark, source, root, step, keep_lines=False, **options)
    now = today()
    if now is None:
        return spark.createDataFrame([], _ALERTS)
    # The last day, which is still open.
    pending = _judge(customers.latest_before(2**62), F.date_sub(day(now), 1), day(now))
    return alerts.all_rows().select(*_ALERTS.fieldNames()).unionByName(pending)
