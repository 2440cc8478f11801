"""Language-model scores by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts of up to ``ORDER`` bytes, with a count for
every byte that followed. A byte's probability is its share of the longest
context, plus what this context escapes with times its probability in the
next shorter one. The escape is estimated from how many bytes a context has
seen once, twice or more often: ``DISCOUNTS`` says how much of these counts is
there by chance. What a longer context has predicted is excluded from the
counts of the shorter one: it counts a byte once for each longer context.

The trie grows with the corpus and is never in one place. A chunk of documents
sends the distinct byte strings of its texts, with counts from the texts to
learn from, to buckets that hold all contexts with the same last three
bytes. A bucket builds its part of the trie and answers with log probabilities.
Only contexts of up to two bytes are common to all buckets; their counts have
at most 256**3 entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chunks import Words, buckets_of, distinct, in_chunks, ordered_rows, ranked, sizes_of
from salesmart.session import materialize

#: Bytes of the longest context.
ORDER = 6
#: What is taken from counts of one, two, and three or more, and given to shorter contexts.
DISCOUNTS = np.array([0.7, 1.1, 1.5])
#: Text of a chunk: the more, the more byte strings recur in it and are sent once.
CHUNK_BYTES = 8_000_000
#: Text whose byte strings are in memory at once; a string takes eight times its byte of text.
SLICE_BYTES = 1_000_000
#: Log probabilities travel as whole multiples of 1 / UNIT.
UNIT = 2048
_ASK = "chunk long, bucket long, words binary, word_counts binary, grams binary, gram_counts binary"
_ASK_ARROW = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), *((x, pa.binary()) for x in ("words", "word_counts", "grams", "gram_counts"))])
_ANSWER = "chunk long, bucket long, word_counts binary, gram_logs binary, types long"
_SCORES = "id long, n_tokens long, n_known long, learned boolean, base double, score double, types long"


def normal_text(text: bytes) -> bytes:
    """Lower-cased words, one space between them, a line feed as the end."""
    return b" ".join(text.lower().split()) + b"\n"


def byte_strings(texts: list[bytes], order: int) -> np.ndarray:
    """For every byte, it and the ``order`` bytes before it as one integer; texts start after line feeds."""
    joined = b"".join([b"\n" * order + text for text in texts])
    # Eight bytes are read from every position on; those after the string are shifted out.
    eight = np.ndarray(max(len(joined) - order, 0), ">u8", joined + bytes(8), strides=(1,))
    packed = eight.astype(np.uint64) >> np.uint64(8 * (7 - order))
    lengths = np.array([len(text) for text in texts])
    real = np.ones(len(packed), bool)
    # Between two texts lie the line feeds that open the second.
    opening = (np.cumsum(lengths + order)[:-1, None] - order + np.arange(order)).ravel() if len(texts) > 1 else np.empty(0, int)
    real[opening] = False
    return packed[real]


def _slices(texts: list[bytes]) -> Iterator[slice]:
    """Runs of texts that hold about ``SLICE_BYTES`` together."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_BYTES or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, size = i + 1, 0


def _counted_strings(texts: list[bytes], learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different byte strings of all texts in ascending order, and their counts in the learned ones."""
    parts = []
    for learn in (True, False):
        group = [text for text, own in zip(texts, learned, strict=True) if own == learn]
        for part in _slices(group):
            grams, counts = np.unique(byte_strings(group[part], ORDER), return_counts=True)
            parts.append((grams, counts.astype(np.uint32) * np.uint32(learn)))
    every = distinct(np.concatenate([grams for grams, _ in parts]))
    total = np.zeros(len(every), np.uint32)
    for grams, counts in parts:
        total[np.searchsorted(every, grams)] += counts
    return every, total


def _columns(keys: np.ndarray) -> bytes:
    """Sorted keys byte column by byte column, which compresses well."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8).T).tobytes()


def _keys(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _home(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each byte string: by the last three bytes of its context."""
    last = (grams >> np.uint64(8)) & np.uint64(0xFFFFFF)
    # Numpy sorts by small integers in linear time.
    return buckets_of(last * np.uint64(0x9E3779B97F4A7C15), buckets).astype(np.min_scalar_type(buckets))


class ContextLevel:
    """Contexts of one length: for each byte string seen, its probability; for each context, its escape."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.grams = grams
        self.contexts, start = np.unique(grams >> np.uint64(8), return_index=True)
        of = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(grams))))
        total = np.add.reduceat(counts, start).astype(float)
        discount = DISCOUNTS[np.minimum(counts, 3) - 1]
        self.share = (counts - discount) / total[of]
        self.escape = np.add.reduceat(discount, start) / total

    def __call__(self, grams: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        own = np.minimum(np.searchsorted(self.contexts, grams >> np.uint64(8)), len(self.contexts) - 1)
        known = self.contexts[own] == grams >> np.uint64(8)
        return np.where(self.grams[at] == grams, self.share[at], 0) + np.where(known, self.escape[own], 1) * shorter


class ByteTrie:
    """Context levels from ``low`` to ``high`` bytes, above ``base`` for shorter contexts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, low: int, high: int, base):
        self.base, self.levels = base, []
        tables = {high: (grams, counts)}
        for order in range(high - 1, low - 1, -1):
            tables[order] = np.unique(tables[order + 1][0] & np.uint64(2 ** (8 * order + 8) - 1), return_counts=True)
        for order in range(low, high + 1):
            if len(grams):
                self.levels.append((order, ContextLevel(*tables[order])))

    def probability(self, grams: np.ndarray) -> np.ndarray:
        found = self.base(grams)
        for order, level in self.levels:
            found = level(grams & np.uint64(2 ** (8 * order + 8) - 1), found)
        return found


def _even(grams: np.ndarray) -> np.ndarray:
    return np.full(len(grams), 1 / 256)


def _answer(short: tuple[np.ndarray, np.ndarray]):
    def answer(table: pa.Table) -> pa.Table:
        def summed(sent: list[np.ndarray], counts: str) -> tuple[np.ndarray, np.ndarray]:
            every = np.concatenate(sent)
            known = np.concatenate([np.frombuffer(x, np.uint32) for x in table[counts].to_pylist()])
            keys, place = ranked(every[known > 0])
            return keys, np.bincount(place, known[known > 0], minlength=len(keys)).astype(np.int64)

        words = [_keys(x) for x in table["words"].to_pylist()]
        known, counts = summed(words, "word_counts")
        word_counts = []
        for keys in words:
            at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
            word_counts.append((np.where(known[at] == keys, counts[at], 0) if len(known) else np.zeros(len(keys))).astype(np.uint32).tobytes())
        grams = [_keys(x) for x in table["grams"].to_pylist()]
        common = ByteTrie(*short, 0, 2, _even)
        trie = ByteTrie(*summed(grams, "gram_counts"), 3, ORDER, common.probability)
        logs = [np.round(UNIT * np.log10(np.maximum(trie.probability(x), 1e-15))).astype(np.int16).tobytes() for x in grams]
        n = len(words)
        out = {"chunk": table["chunk"].to_pylist() + [-1], "bucket": table["bucket"].to_pylist() + [0]}
        out |= {"word_counts": [*word_counts, b""], "gram_logs": [*logs, b""], "types": [0] * n + [len(known)]}
        return pa.table(out, schema=pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("word_counts", pa.binary()), ("gram_logs", pa.binary()), ("types", pa.int64())]))

    return answer


def _short_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            texts = [normal_text((text or "").encode()) for text in batch.column("text").slice(start, 500).to_pylist()]
            grams, counts = np.unique(byte_strings(texts, 2).astype(np.uint32), return_counts=True)
            yield pa.RecordBatch.from_pydict({"gram": grams.astype(np.int64), "count": counts})


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, learned, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The model learns from the rows where ``learn``, a condition on the id,
    holds, and scores all. A text is its lower-cased words and an end.
    ``score`` is its log10 probability byte by byte, ``base_score`` that of
    its tokens by smoothed frequency alone. Null texts count as empty. Without
    anything to learn from, all bytes are equally likely.
    """
    chunks, buckets = sizes_of(docs, text_col, CHUNK_BYTES)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))
    chunked = in_chunks(rows, "id", chunks)
    counted = rows.where("learned").select("text").mapInArrow(_short_strings, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))
    table = counted.orderBy("gram").toArrow()
    short = table["gram"].to_numpy().astype(np.uint64), table["count"].to_numpy().astype(np.int64)

    def texts_of(table: pa.Table):
        found, texts = ordered_rows(table, "id", "text")
        learned = pc.struct_field(found, "learned").to_numpy(zero_copy_only=False).astype(bool)
        texts = [normal_text(text) for text in texts]
        return found, texts, learned

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        _, texts, learned = texts_of(table)
        words = Words.of(texts)
        keys = distinct(words.hashes)
        own, times = np.unique(words.hashes[np.repeat(learned, words.lengths)], return_counts=True)
        counts = np.zeros(len(keys), np.uint32)
        counts[np.searchsorted(keys, own)] = times
        grams, gram_counts = _counted_strings(texts, learned)
        home = _home(grams, buckets)
        order = np.argsort(home, kind="stable")
        grams, gram_counts = grams[order], gram_counts[order]
        word_ends, gram_ends = (np.searchsorted(x, np.arange(buckets + 1)) for x in (buckets_of(keys, buckets), home[order]))
        out: dict[str, list] = {name: [] for name in _ASK_ARROW.names}
        for b in range(buckets):
            w, g = slice(word_ends[b], word_ends[b + 1]), slice(gram_ends[b], gram_ends[b + 1])
            values = key[0].as_py(), b, _columns(keys[w]), counts[w].tobytes(), _columns(grams[g]), gram_counts[g].tobytes()
            for name, value in zip(out, values, strict=True):
                out[name].append(value)
        return pa.table(out, schema=_ASK_ARROW)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        found, texts, learned = texts_of(table)
        answers = answers.sort_by("bucket")
        if not len(texts):
            one = pa.array([None], pa.int64())
            return pa.table([one, one, one, one.cast(pa.bool_()), one.cast(pa.float64()), one.cast(pa.float64()), pa.array([sum(answers["types"].to_pylist())])], names=_score_names)
        words = Words.of(texts)
        known = np.concatenate([np.frombuffer(x, np.uint32) for x in answers["word_counts"].to_pylist()])
        known = known[ranked(words.hashes)[1]].astype(np.int64)
        logs = np.concatenate([np.frombuffer(x, np.int16) for x in answers["gram_logs"].to_pylist()])
        parts = [(texts[part], *ranked(byte_strings(texts[part], ORDER))) for part in _slices(texts)]
        grams = distinct(np.concatenate([own for _, own, _ in parts]))
        by_gram = np.empty(len(grams), np.int16)
        by_gram[np.argsort(_home(grams, buckets), kind="stable")] = logs
        sums = []
        for part, own, places in parts:
            sizes = np.array([len(x) for x in part])
            by_place = by_gram[np.searchsorted(grams, own)]
            sums.append(np.add.reduceat(by_place[places], np.cumsum(sizes) - sizes, dtype=np.int64))
        doc = np.repeat(np.arange(len(texts)), words.lengths)
        values = {
            "id": pc.struct_field(found, "id"), "n_tokens": words.lengths + 1, "n_known": np.bincount(doc, known > 0, len(texts)).astype(np.int64),
            "learned": learned, "base": np.bincount(doc, np.log10(known + 0.5), len(texts)),
            "score": np.concatenate(sums) / UNIT, "types": np.zeros(len(texts), np.int64),
        }
        return pa.table(values)

    _score_names = [x.split()[0] for x in _SCORES.split(", ")]
    by_chunk = chunked.groupBy("chunk")
    answers = by_chunk.applyInArrow(ask, _ASK).groupBy("bucket").applyInArrow(_answer(short), _ANSWER)
    scored = materialize(by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(score, _SCORES))
    ends, tokens, types = scored.agg(
        F.count_if("learned"), F.coalesce(F.sum(F.when(F.col("learned"), F.col("n_tokens"))), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))
    ).first()
    types += ends > 0
    total = math.log10(tokens + 0.5 * (types + 1))
    return scored.where("n_tokens is not null").select(
        F.col("id").alias(id_col), "learned", "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + math.log10(ends + 0.5) - F.col("n_tokens") * total).alias("base_score"), "score",
    )
