"""Encoding of whole texts with a sentencepiece model, and decoding of the ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.pieces import sentence_pieces
from salesmart.llm.workers import send_package

_ROWS = 500


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``ids`` (the end id last) and ``decoded``, the text the ids stand for.

    Every distinct word is segmented once per worker and its ids are put back
    in place of the word. Null texts count as empty. Nothing is shuffled.
    Input columns called ``ids`` or ``decoded`` are replaced.
    """
    send_package(docs.sparkSession)
    others = [c for c in docs.columns if c not in (text_col, "ids", "decoded")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentence_pieces(model_file)
        for whole in batches:
            for start in range(0, len(whole), _ROWS):
                batch = whole.slice(start, _ROWS)
                found = [model.encode(text or "") for text in batch.column("text").to_pylist()]
                ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in found)]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join([ids for ids, _ in found]), np.int32))
                yield pa.RecordBatch.from_pydict(
                    {"row": batch.column("row"), "ids": pa.ListArray.from_arrays(pa.array(ends), ids),
                     "decoded": pa.array([text for _, text in found], pa.string())}
                )

    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(encode, schema).select(*[F.col(f"row.`{c}`") for c in others], "ids", "decoded")
