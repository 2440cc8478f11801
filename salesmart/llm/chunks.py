"""Documents in chunks, and questions about hashes that chunks ask each other in packed form.

A corpus holds far more words than rows, so operators that compare word
sequences do not send one row per word through a shuffle. Documents are spread
over chunks by a hash of their id. A task hashes the words
of one chunk with numpy, keeps each hash once, and sends every bucket of the
hash space one row with the chunk's hashes as packed bytes. The bucket compares
what all chunks sent and answers each of them with another packed row, which
is cogrouped with the chunk's documents. Several passes over the documents
in one plan read the same exchange, so texts are shuffled once.

Chunks and buckets have a fixed size in bytes of text, so a Python worker needs
the same memory for any corpus and any number of shuffle partitions. A chunk
sends a bucket at most one row, and none without a hash for it.

A hash that a third of all documents contain costs its bucket one entry per
chunk, however many documents of the chunk hold it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from salesmart.llm.workers import send_package

#: Text that one chunk holds on average, and text whose hashes one bucket gets.
CHUNK_BYTES = 2_000_000
BUCKET_BYTES = 8_000_000

REPEATED_SCHEMA = "chunk long, positions binary"


def sizes_of(df: DataFrame, text_col: str, chunk_bytes: int | None = None) -> tuple[int, int]:
    """How many chunks and buckets the texts of ``df`` fill."""
    total = df.agg(F.sum(F.octet_length(F.col(f"`{text_col}`").cast("string")))).first()[0] or 0
    return -(-total // (chunk_bytes or CHUNK_BYTES)) or 1, -(-total // BUCKET_BYTES) or 1


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; sorting beats the hash table of ``np.unique`` on long arrays."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different 64-bit values in ascending order, and the place of each value among them.

    Each half of a value is sorted in one integer with its position, the lower half first: two plain sorts
    take less time than the indirect one of ``np.unique``. Holds for up to 2**32 values.
    """
    half, low = np.uint64(32), np.uint64(0xFFFFFFFF)
    position = np.arange(len(values), dtype=np.uint64)
    order = (np.sort(values << half | position) & low).view(np.int64)
    order = order[(np.sort(values[order] & ~low | position) & low).view(np.int64)]
    values = values[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    places = np.empty(len(values), np.uint32)
    places[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    return values[new], places


def in_chunks(df: DataFrame, id_col: str, chunks: int) -> DataFrame:
    """(chunk, row): whole rows as one struct, so that no input column can clash with ours."""
    send_package(df.sparkSession)
    chunk = F.pmod(F.xxhash64(F.col(id_col)), F.lit(chunks)).alias("chunk")
    return df.select(chunk, F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def row_type(chunked: DataFrame) -> T.StructType:
    return chunked.schema["row"].dataType


def ordered_rows(table: pa.Table, id_col: str, text_col: str) -> tuple[pa.StructArray, list[bytes]]:
    """The chunk's rows and their texts (null: empty), in the same order in every pass."""
    rows = table.column("row").combine_chunks()
    if isinstance(rows, pa.ChunkedArray):
        rows = pa.concat_arrays(rows.chunks) if rows.num_chunks else pa.array([], rows.type)
    text = pc.fill_null(pc.cast(pc.struct_field(rows, text_col), pa.string()), "")
    keys = pa.table({"id": pc.struct_field(rows, id_col), "text": text})
    order = pc.sort_indices(keys, sort_keys=[("id", "ascending"), ("text", "ascending")])
    return rows.take(order), pc.cast(text.take(order), pa.binary()).to_pylist()


@dataclass
class Words:
    """All words of a chunk in one row: their hashes, and each one's place in its document."""

    hashes: np.ndarray
    lengths: np.ndarray
    left: np.ndarray  # words from this one to the end of its document

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        """Words are runs of bytes without ASCII white space, as ``bytes.split`` finds them."""
        parts, lengths = [np.empty(0, np.uint64)], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = text.split()
            lengths[i] = len(words)
            parts.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
        ends = np.repeat(np.cumsum(lengths), lengths)
        return cls(np.concatenate(parts), lengths, ends - np.arange(len(ends)))

    @property
    def place(self) -> np.ndarray:
        return np.repeat(self.lengths, self.lengths) - self.left


def window_hashes(hashes: np.ndarray, size: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """Hash of the ``size`` items from each position on (polynomial modulo 2**64).

    The last ``size - 1`` values run past the end and are 0. Windows are put
    together from windows of half the length, so the cost is logarithmic.
    """
    n = len(hashes) - size + 1
    result = np.zeros(len(hashes), np.uint64)
    if n <= 0:
        return result
    total, done, block, width, factor = np.zeros(n, np.uint64), 0, hashes, 1, base
    rest = size
    while rest:
        if rest & 1:
            total = total * np.uint64(factor) + block[done : done + n]
            done += width
        rest >>= 1
        if rest:
            block = block[:-width] * np.uint64(factor) + block[width:]
            factor, width = factor * factor % 2**64, 2 * width
    result[:n] = total
    return result


def buckets_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash; it grows with the hash, so sorted hashes are sorted by bucket."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def ask_repeated(chunk: int, hashes: np.ndarray, spread: np.ndarray, positions: np.ndarray, buckets: int) -> pa.Table:
    """Rows that ask which of a chunk's ``hashes`` (at ``positions``) occur more than once anywhere.

    ``spread`` is a second, independent hash of the same content and picks the
    bucket; equal content must agree in both.
    """
    order = np.lexsort((hashes, spread))
    hashes, spread, positions = hashes[order], spread[order], positions[order].astype(np.uint32)
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (spread[1:] != spread[:-1])
    single = new & np.append(new[1:], True)
    bounds = np.searchsorted(buckets_of(spread, buckets), np.arange(buckets + 1))
    out: dict[str, list] = {"chunk": [], "bucket": [], "hashes": [], "positions": [], "known": []}
    for b in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[b], bounds[b + 1])
        h, s, f, p = hashes[part], single[part], new[part], positions[part]
        out["chunk"].append(chunk)
        out["bucket"].append(int(b))
        out["hashes"].append(np.concatenate([h[s], h[f & ~s]]).tobytes())
        out["positions"].append(p[s].tobytes())
        out["known"].append(p[~s].tobytes())
    return pa.table(out, schema=ASK_ARROW)


ASK_SCHEMA = "chunk long, bucket long, hashes binary, positions binary, known binary"
ASK_ARROW = pa.schema(
    [("chunk", pa.int64()), ("bucket", pa.int64()), ("hashes", pa.binary()), ("positions", pa.binary()), ("known", pa.binary())]
)


def _answer_repeated(table: pa.Table) -> pa.Table:
    sent = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    every = np.concatenate(sent)
    every.sort()
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    found = []
    for hashes, positions, known in zip(sent, table["positions"].to_pylist(), table["known"].to_pylist(), strict=True):
        places = np.frombuffer(positions, np.uint32)
        asked = hashes[: len(places)]
        at = np.minimum(np.searchsorted(repeated, asked), max(len(repeated) - 1, 0))
        hit = repeated[at] == asked if len(repeated) else np.zeros(len(asked), bool)
        found.append(places[hit].tobytes() + known)
    return pa.table({"chunk": table["chunk"], "positions": pa.array(found, pa.binary())})


def repeated_positions(questions: DataFrame) -> DataFrame:
    """(chunk, positions): packed positions of the hashes that occur more than once."""
    answers = questions.groupBy("bucket").applyInArrow(_answer_repeated, REPEATED_SCHEMA)
    return answers.where(F.length("positions") > 0)


def marked(answers: pa.Table, size: int) -> np.ndarray:
    """Flags of the positions that a chunk's answers name."""
    flags = np.zeros(size, bool)
    for packed in answers["positions"].to_pylist():
        flags[np.frombuffer(packed, np.uint32)] = True
    return flags
