"""Streams over export files landing in several batches, stopped and restarted,
against the plain-SQL result over all rows."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import duckdb
import pytest

from salesmart.plans import normalize_sql as Q
from salesmart.streaming import exports as S

from .conftest import data_dir
from .helpers import assert_matches_sql

CHUNKS = 5


def _land(folder: str, source: str, parts: range) -> None:
    """Write the export rows of some arrival-time chunks as separate files, oldest first."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for part in parts:
        target = os.path.join(folder, f"order_exports_{part:02d}.parquet")
        con.execute(
            f"""COPY (
                  WITH t AS (SELECT *, ntile({CHUNKS}) OVER (ORDER BY ReceivedAt) AS chunk
                             FROM (SELECT DISTINCT ReceivedAt FROM read_parquet('{source}')))
                  SELECT e.* FROM read_parquet('{source}') e JOIN t USING (ReceivedAt) WHERE t.chunk = {part + 1}
                ) TO '{target}' (FORMAT parquet)"""
        )
        time.sleep(0.05)
    con.close()


def _redeliver(folder: str, part: int) -> None:
    """Land an earlier chunk's file again under a new name, as a repeated delivery."""
    time.sleep(0.05)
    shutil.copy(os.path.join(folder, f"order_exports_{part:02d}.parquet"),
                os.path.join(folder, f"order_exports_{part:02d}_again.parquet"))


STREAMS = {
    "stream_export_load": (S.export_load_stream, Q.NORMALIZE_COUNTS),
    "stream_region_totals": (S.region_totals_stream, Q.EXPORTS_REGION_TOTALS),
    "stream_daily_quantities": (S.daily_quantities_stream, Q.DAILY_QUANTITIES),
    "stream_reject_counts": (S.reject_counts_stream, Q.REJECT_COUNTS),
    "stream_late_window_totals": (S.late_window_totals_stream, Q.LATE_WINDOW_TOTALS),
}


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_in_batches_with_restart_equals_batch_result(spark, name):
    run, sql = STREAMS[name]
    folder = data_dir("sf0.01")
    source_file = f"{folder}/order_exports.parquet"
    landing = tempfile.mkdtemp(prefix="salesmart-landing-")
    state = tempfile.mkdtemp(prefix="salesmart-stream-")
    _land(landing, source_file, range(0, 2))
    run(spark, landing, state, max_files_per_trigger=1)
    # Stop, then more files arrive (one a repeated delivery) and the stream restarts.
    _land(landing, source_file, range(2, CHUNKS))
    _redeliver(landing, 1)
    result = run(spark, landing, state, max_files_per_trigger=2)
    assert_matches_sql(result, sql, folder)


def test_late_window_single_batch_equals_sql(spark):
    folder = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="salesmart-landing-")
    shutil.copy(f"{folder}/order_exports.parquet", landing)
    result = S.late_window_totals_stream(spark, landing, tempfile.mkdtemp(prefix="salesmart-stream-"))
    assert_matches_sql(result, Q.LATE_WINDOW_TOTALS, folder)
