"""Token ids as raw binary shards with constant-time access by document key.

Documents are range-partitioned by key, and each task writes one shard: the
ids of its documents in key order as plain little-endian integers, with a
closing id after each document, and an index beside them. The index is a
minimal perfect hash of the shard's keys. It gives every key its own slot
without storing the keys; a slot holds a fingerprint, which turns away keys
that the shard does not have, and where the key's documents start.

Files are written under a name of the task attempt and renamed when complete,
so a task that runs twice leaves one good shard. The folder is reached through
``pyarrow.fs`` and must be shared by all executors.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.pieces import byte_pieces
from salesmart.llm.workers import send_package

_READ_BYTES = 16 * 2**20


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash: levels of bits, each set by the keys that are alone on it.

    A key's slot is the number of bits set before its own. Keys that share a
    place on one level go on to the next.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self.ranks = [np.cumsum(bits) - 1 for bits in levels]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            place = (_mix(keys, len(levels)) % np.uint64(2 * len(keys))).astype(np.int64)
            bits = np.bincount(place, minlength=2 * len(keys)) == 1
            levels.append(bits)
            keys = keys[~bits[place]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; a key that was not built in gets any slot or -1."""
        result, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            place = (_mix(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[place]
            result[open_[hit]] = self.before[level] + self.ranks[level][place[hit]]
            open_ = open_[~hit]
        return result


class ShardIndex:
    """Where each key's documents are in a shard. Documents without a key come first."""

    def __init__(self, keys: PerfectHash, prints: np.ndarray, first: np.ndarray, count: np.ndarray, starts: np.ndarray):
        self.keys, self.prints, self.first, self.count, self.starts = keys, prints, first, count, starts

    @classmethod
    def of(cls, keys: np.ndarray, without: int, starts: np.ndarray) -> ShardIndex:
        """``keys`` in document order (equal ones adjacent), after ``without`` documents that have none."""
        distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
        table = PerfectHash.of(distinct)
        order = np.argsort(table.slots(distinct))
        prints = (_mix(distinct, 99) >> np.uint64(32)).astype(np.uint32)
        return cls(table, prints[order], (first + without)[order], count[order], starts)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; (0, 0) if the shard lacks it."""
        if not len(self.prints):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        slots = self.keys.slots(keys)
        known = (slots >= 0) & (self.prints[slots] == (_mix(keys, 99) >> np.uint64(32)).astype(np.uint32))
        return np.where(known, self.first[slots], 0), np.where(known, self.count[slots], 0)

    def packed(self) -> bytes:
        out = io.BytesIO()
        levels = {f"level{i}": np.packbits(bits) for i, bits in enumerate(self.keys.levels)}
        np.savez(
            out, prints=self.prints, first=self.first, count=self.count, starts=self.starts,
            sizes=np.array([len(bits) for bits in self.keys.levels], np.int64), **levels,
        )
        return out.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> ShardIndex:
        x = np.load(io.BytesIO(data))
        levels = [np.unpackbits(x[f"level{i}"], count=int(size)).astype(bool) for i, size in enumerate(x["sizes"])]
        return cls(PerfectHash(levels), x["prints"], x["first"], x["count"], x["starts"])


def _place(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder)


def _write(folder: str, tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, context = byte_pieces(tokenizer_file), TaskContext.get()
        width = tokenizer.width.itemsize
        end = np.array([end_id], tokenizer.width).tobytes()
        store, path = _place(folder)
        name = f"{path}/{context.partitionId():06d}"
        attempt = f"{name}-{context.taskAttemptId()}"
        keys, lengths, without, last = [], [], 0, object()
        with store.open_output_stream(f"{attempt}.ids") as out:
            for batch in batches:
                for text in batch.column("text"):
                    ids = tokenizer.encode(text.as_py() or "") + end
                    lengths.append(len(ids) // width)
                    out.write(ids)
                own = batch.column("key")
                without += own.null_count
                keys.append(own.drop_null().to_numpy(zero_copy_only=False).astype(np.int64))
                new = [x != y for x, y in zip(own.to_pylist(), [last, *own.to_pylist()], strict=False)]
                last = own[-1].as_py() if len(own) else last
                listed = own.filter(pa.array(new, pa.bool_()))
                yield pa.RecordBatch.from_pydict({"key": listed, "shard": np.full(len(listed), context.partitionId())})
        if lengths:
            starts = np.concatenate([[0], np.cumsum(lengths)])
            with store.open_output_stream(f"{attempt}.index") as out:
                out.write(ShardIndex.of(np.concatenate(keys), without, starts).packed())
            for kind in ("ids", "index"):
                store.move(f"{attempt}.{kind}", f"{name}.{kind}")
        else:
            store.delete_file(f"{attempt}.ids")

    return write


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> DataFrame:
    """Plan that writes the shards into ``folder`` (an existing, empty one) and lists every key once, with its shard.

    Run it once, by writing its result. Null texts count as empty; every
    document ends with ``end_id``. Rows may repeat a key or have none.
    """
    send_package(docs.sparkSession)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    # Only rows that repeat a key need the text to be in a fixed order.
    ordered = keyed.repartitionByRange(partitions, "key").sortWithinPartitions("key", F.xxhash64("text"))
    return ordered.mapInArrow(_write(folder, tokenizer_file, end_id), "key long, shard long")


@lru_cache(maxsize=2)
def _index(folder: str, shard: int) -> ShardIndex:
    store, path = _place(folder)
    with store.open_input_file(f"{path}/{shard:06d}.index") as file:
        return ShardIndex.unpacked(file.read())


def read_token_shards(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """(key, copy, start, ids) of all documents of ``keys`` (key, shard), read through the shards' indexes.

    ``ids`` are packed little-endian 32-bit integers; ``start`` counts the ids
    of all documents before this one; ``copy`` numbers documents of one key.
    Keys that a shard does not hold return no row; the null key returns the
    documents without one.
    """
    send_package(spark)
    store, path = _place(folder)
    files = store.get_file_info(pyarrow.fs.FileSelector(path))
    sizes = {int(x.base_name[:-4]): x.size for x in files if x.base_name.endswith(".ids") and "-" not in x.base_name}
    # Large vocabularies have wider ids; an index knows how many its file holds.
    width = next((size // int(_index(folder, shard).starts[-1]) for shard, size in sizes.items()), 2)
    sizes = {shard: size // width for shard, size in sizes.items()}
    before = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[i] for i in sorted(sizes))]).tolist(), strict=False))
    stored = np.dtype(f"<u{width}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _place(folder)
        for batch in batches:
            shards = batch.column("shard").to_numpy(zero_copy_only=False)
            for shard in np.unique(shards):
                index = _index(folder, int(shard))
                own = batch.column("key").filter(pa.array(shards == shard))
                first, count = index.find(own.fill_null(0).to_numpy(zero_copy_only=False))
                null = own.is_null().to_numpy(zero_copy_only=False)
                without = int(index.first.min()) if len(index.first) else len(index.starts) - 1
                first, count = np.where(null, 0, first), np.where(null, without, count)
                which = np.repeat(np.arange(len(own)), count)
                copy = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                document = first[which] + copy
                with store.open_input_file(f"{path}/{shard:06d}.ids") as file:
                    at = 0
                    while at < len(document):
                        ids, size, begin = [], 0, at
                        while at < len(document) and size < _READ_BYTES:
                            low, high = (int(index.starts[document[at] + x]) for x in (0, 1))
                            ids.append(np.frombuffer(file.read_at((high - low) * width, low * width), stored).astype("<u4").tobytes())
                            size += len(ids[-1])
                            at += 1
                        yield pa.RecordBatch.from_pydict(
                            {"key": own.take(pa.array(which[begin:at])), "copy": copy[begin:at],
                             "start": index.starts[document[begin:at]] + before[int(shard)], "ids": pa.array(ids, pa.binary())}
                        )

    return keys.mapInArrow(read, "key long, copy long, start long, ids binary")
