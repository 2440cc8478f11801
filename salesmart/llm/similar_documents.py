"""Documents whose sets of word shingles have a high Jaccard similarity, as connected groups.

The join follows prefix filtering. Shingles are put in one order for the whole
corpus, rarest first. Two sets of similarity ``t`` share at least ``k`` of the
first ``n - ceil(t * n) + k`` shingles of each. Most documents have a prefix
that no other document touches and are done after one look.

For the rest, a rare shingle of the prefix is an index key by itself. A
frequent shingle alone would bring together documents that share little else,
so frequent shingles are dealt into classes, the prefix is extended by one
shingle per class, and pairs of shingles of one class are the keys: whoever
shares enough of the extended prefix shares a rare shingle or two of a class.

Documents under one key are not paired with each other. Each is compared with
the smallest of them; groups that this connects are finished, and only
members that are still apart go on to a round with more such pivots. A small
bitmap of each set bounds from below how many shingles two sets differ in,
which rules out most pairs as they are formed; the others are verified on the whole
shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chunks import Words, buckets_of, in_chunks, ordered_rows, sizes_of, window_hashes
from salesmart.operators.components import components_of_links
from salesmart.session import materialize, remove_created

#: A shingle in more documents than this is indexed in combinations.
FREQUENT = 32
#: Bits of a set's sketch: whether an odd number of its shingles falls on each.
SKETCH_BITS = 512
MIX = np.uint64(0xBF58476D1CE4E5B9)

_COUNTS = "chunk long, bucket long, keys binary, counts binary"
_COUNTS_ARROW = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_SETS = "id long, size long, copies string, keys array<long>, sketch array<long>, shingles binary"
_SETS_ARROW = pa.schema(
    [("id", pa.int64()), ("size", pa.int64()), ("copies", pa.string()), ("keys", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())), ("shingles", pa.binary())]
)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(document number, shingle hash) of every distinct shingle, sorted by both.

    Fewer words than ``size`` make one shingle of them all, no words none.
    """
    words = Words.of([text.lower() for text in texts])
    doc = np.repeat(np.arange(len(texts)), words.lengths)
    docs, hashes = [doc[words.left >= size]], [_mixed(window_hashes(words.hashes, size))[words.left >= size]]
    for short in range(1, size):
        at = (words.place == 0) & (words.left == short)
        docs.append(doc[at])
        hashes.append(_mixed(window_hashes(words.hashes, short) + np.uint64(short))[at])
    doc, shingle = np.concatenate(docs), np.concatenate(hashes)
    order = np.lexsort((shingle, doc))
    doc, shingle = doc[order], shingle[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])
    return doc[new], shingle[new]


def _low_bytes(keys: np.ndarray) -> bytes:
    """Five bytes of each key are enough to count by: equal shingles stay equal, and buckets add bits."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _count_documents(table: pa.Table) -> pa.Table:
    """In how many documents of all chunks each sent shingle occurs, up to 65,535."""
    sent = []
    for packed in table["keys"].to_pylist():
        keys = np.zeros((len(packed) // 5, 8), np.uint8)
        keys[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
        sent.append(keys.view(np.uint64).ravel())
    counts = np.concatenate([np.frombuffer(x, np.uint16) for x in table["counts"].to_pylist()]).astype(np.int64)
    every = np.concatenate(sent)
    order = np.argsort(every)
    first = np.flatnonzero(np.append(True, np.diff(every[order]) != 0))
    sums = np.add.reduceat(counts[order], first)
    total = np.empty(len(every), np.uint16)
    total[order] = np.repeat(np.minimum(sums, 65535), np.diff(np.append(first, len(every))))
    ends = np.cumsum([len(x) for x in sent])[:-1]
    return pa.table(
        {"chunk": table["chunk"], "bucket": table["bucket"], "keys": pa.array([b""] * len(sent), pa.binary()),
         "counts": pa.array([x.tobytes() for x in np.split(total, ends)], pa.binary())}
    )


def _pairs_in_class(doc: np.ndarray, token: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, key) of every two tokens of one document that fall in the same class."""
    group = (token % classes.astype(np.uint64)).astype(np.int64)
    order = np.lexsort((token, group, doc))
    doc, token, group, classes = doc[order], token[order], group[order], classes[order]
    docs, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    step = 1
    while step < len(doc):
        same = (doc[step:] == doc[:-step]) & (group[step:] == group[:-step])
        if not same.any():
            break
        docs.append(doc[step:][same])
        keys.append(_mixed(token[:-step][same] * MIX + token[step:][same]) + classes[step:][same].astype(np.uint64))
        step += 1
    return np.concatenate(docs), np.concatenate(keys)


def _index_keys(doc: np.ndarray, shingle: np.ndarray, count: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, key) rows of the index: rare shingles and pairs of frequent ones."""
    order = np.lexsort((shingle, count, doc))
    doc, shingle, count = doc[order], shingle[order], count[order]
    starts = np.cumsum(sizes) - sizes
    n = sizes[doc]
    rank = np.arange(len(doc)) - starts[doc]
    prefix = n - (percent * n + 99) // 100
    # Without a shared shingle in the shortest prefix a document has no partner.
    touched = np.bincount(doc, (rank <= prefix) & (count > 1), len(sizes))[doc] > 0
    docs, keys = [], []
    # Sizes of two similar sets lie in the same or in neighbouring bands; each set is indexed for both.
    band = np.floor(np.log(np.maximum(n, 1)) / np.log(100 / percent) + 1e-9)
    for shift in (0, 1):
        classes = ((100 / percent) ** (band + shift) / 12).astype(np.int64)
        inside = touched & (rank < prefix + classes + 1) & (count > 1)
        alone = inside & ((count <= FREQUENT) | (classes == 0))
        docs.append(doc[alone])
        keys.append(shingle[alone])
        rest = inside & ~alone
        pair_docs, pair_keys = _pairs_in_class(doc[rest], shingle[rest], classes[rest])
        docs.append(pair_docs)
        keys.append(pair_keys)
    return np.concatenate(docs), np.concatenate(keys)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    odd = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches of two sets leave room for the similarity.

    Every bit in which the sketches differ stands for a shingle that only one has.
    """
    one, other = F.col(f"{a}.size"), F.col(f"{b}.size")
    differ = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_BITS // 64))
    return (100 * one >= percent * other) & (100 * other >= percent * one) & ((100 + percent) * differ <= (100 - percent) * (one + other))


def _verify(percent: int):
    def check(batches):
        for batch in batches:
            a, b = (batch.column(x).to_pylist() for x in ("a_shingles", "b_shingles"))
            linked = []
            for x, y in zip(a, b, strict=True):
                n = len(x) // 8 + len(y) // 8
                both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * shared >= percent * (n - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return check


def _links(sets: DataFrame, percent: int, created: list[str]) -> list[DataFrame]:
    """Links that connect all similar sets of ``sets`` (id, size, keys, shingles)."""
    shingles = sets.select("id", "shingles")
    indexed = sets.select(F.struct("id", "size", "sketch").alias("set"), F.explode(F.array_distinct("keys")).alias("key"))
    shared = indexed.groupBy("key").count().where("count > 1")
    alone = F.struct(F.lit(1).cast("long").alias("members"), F.col("set.id").alias("component"), "set")
    postings = materialize(indexed.join(shared, "key", "left_semi").select("key", alone.alias("own")), created)
    found: list[DataFrame] = []
    pivots, component = 1, None
    while True:
        slot = F.pmod(F.xxhash64("own.set.id"), F.lit(pivots))
        # The smallest component first: one outsider among many copies is settled by meeting them once.
        chosen = postings.groupBy("key", slot.alias("slot")).agg(F.min("own").alias("pivot"))
        apart = F.col("own.component") != F.col("pivot.component")
        met = postings.alias("p").join(chosen.alias("c"), (F.col("p.key") == F.col("c.key")) & apart & _may_link("own.set", "pivot.set", percent))
        pairs = met.select(F.least("own.set.id", "pivot.set.id").alias("a"), F.greatest("own.set.id", "pivot.set.id").alias("b")).distinct()
        sided = pairs.join(shingles.toDF("a", "a_shingles"), "a").join(shingles.toDF("b", "b_shingles"), "b")
        found.append(materialize(sided.mapInArrow(_verify(percent), "a long, b long"), created))
        every = found[0]
        for links in found[1:]:
            every = every.union(links)
        # A pivot has met every other document under its key; documents of one component need not meet.
        if component is None or not found[-1].isEmpty():
            component = components_of_links(every)
        sizes = component.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
        now = F.struct(F.coalesce("members", F.lit(1)).cast("long").alias("members"), F.coalesce("component", "id").alias("component"), F.col("own.set").alias("set"))
        left = (
            postings.withColumn("id", F.col("own.set.id")).join(chosen.select("key", F.col("pivot.set.id").alias("id")), ["key", "id"], "left_anti")
            .join(component.join(sizes, "component"), "id", "left").select("key", now.alias("own"))
        )
        open_keys = left.groupBy("key").agg(F.min("own.component").alias("low"), F.max("own.component").alias("high")).where("low != high")
        postings = materialize(left.join(open_keys, "key", "left_semi").select("key", "own"), created)
        if postings.isEmpty():
            return found
        pivots *= 16


def group_similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """(id_col, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when ``100 * shared >= percent * union`` of their
    sets of lower-cased ``shingle``-word runs; ``component_id`` is the smallest
    id reachable by links. Null and empty texts have no shingles and link with
    nothing. Rows that repeat an id count as one document with the links of
    all of them; a row without an id links with nothing and has no component.
    """
    chunks, buckets = sizes_of(docs, text_col)
    chunked = in_chunks(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "id", chunks)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        _, found = shingle_sets(ordered_rows(table, "id", "text")[1], shingle)
        keys, counts = np.unique(found, return_counts=True)
        bounds = np.searchsorted(buckets_of(keys, buckets), np.arange(buckets + 1))
        parts = [(b, slice(bounds[b], bounds[b + 1])) for b in np.flatnonzero(np.diff(bounds))]
        counts = np.minimum(counts, 65535).astype(np.uint16)
        return pa.table(
            {"chunk": [key[0].as_py()] * len(parts), "bucket": [int(b) for b, _ in parts],
             "keys": [_low_bytes(keys[p]) for _, p in parts], "counts": [counts[p].tobytes() for _, p in parts]},
            schema=_COUNTS_ARROW,
        )

    def index(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows, texts = ordered_rows(table, "id", "text")
        doc, found = shingle_sets(texts, shingle)
        answers = answers.sort_by("bucket")
        totals = np.concatenate([np.empty(0, np.uint16), *(np.frombuffer(x, np.uint16) for x in answers["counts"].to_pylist())])
        count = totals[np.unique(found, return_inverse=True)[1]].astype(np.int64) if len(found) else np.empty(0, np.int64)
        sizes = np.bincount(doc, minlength=len(texts))
        key_docs, keys = _index_keys(doc, found, count, sizes, percent)
        order = np.argsort(key_docs, kind="stable")
        keys, ends = keys[order].view(np.int64), np.cumsum(np.bincount(key_docs, minlength=len(texts)))
        set_ends = np.cumsum(sizes)
        out: dict[str, list] = {"copies": [], "keys": [], "sketch": [], "shingles": []}
        for i, size in enumerate(sizes):
            mine = keys[ends[i - 1] if i else 0 : ends[i]]
            whole = found[set_ends[i] - size : set_ends[i]]
            alone = not len(mine)
            out["copies"].append(None if alone else f"{size}-{int(whole.sum()):x}-{int(_mixed(whole).sum()):x}")
            out["keys"].append(None if alone else mine)
            out["sketch"].append(None if alone else _sketch(whole))
            out["shingles"].append(None if alone else whole.tobytes())
        return pa.table({"id": pc.struct_field(rows, "id"), "size": sizes, **out}, schema=_SETS_ARROW)

    created: list[str] = []
    by_chunk = chunked.groupBy("chunk")
    counted = by_chunk.applyInArrow(ask, _COUNTS).groupBy("bucket").applyInArrow(_count_documents, _COUNTS)
    sets = materialize(by_chunk.cogroup(counted.groupBy("chunk")).applyInArrow(index, _SETS), created)

    # Equal sets are one set with several documents.
    shared = sets.where("keys is not null and id is not null")
    first = shared.groupBy("copies").agg(F.min("id").alias("first"))
    copies = shared.select("id", "copies").join(first, "copies").select("id", "first")
    distinct = shared.join(first, (shared["copies"] == first["copies"]) & (shared["id"] == first["first"]), "left_semi")
    links = copies
    for found in _links(distinct.dropDuplicates(["id"]), percent, created):
        links = links.union(found)
    component = components_of_links(links)
    result = materialize(
        sets.select("id", "size").join(component, "id", "left").select(
            F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
        )
    )
    remove_created(docs.sparkSession, created)
    return result
