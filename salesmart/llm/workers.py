"""Python code on executors: the package travels with the job."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import salesmart
from pyspark.sql import SparkSession

_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Give this application's Python workers the package, so executors need no installation of it."""
    context = spark.sparkContext
    if context.applicationId not in _sent_to:
        root = Path(salesmart.__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='salesmart-code-')}/salesmart", "zip", root, "salesmart")
        context.addPyFile(archive)
        _sent_to.add(context.applicationId)


def pack_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors as a matrix, from columns ``id`` and ``vector``."""
    table = table.sort_by("id")
    if len(pc.unique(pc.list_value_length(table["vector"]))) > 1:
        raise ValueError("vectors have different lengths")
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table["id"].to_numpy().astype(np.int64), vectors.reshape(len(table), -1)
