"""Spelling variants: words of a corpus that are one edit apart, each led back to its most frequent form.

An edit is one inserted, deleted or replaced code point. The vocabulary is
sorted, so words with a common prefix lie side by side and share the rows of the
edit matrix that belong to this prefix. A row is only needed in the band of one
edit around the diagonal: three numbers. The scan goes down the sorted list one
code point at a time; where the longest common prefix of two neighbours ends, the
list splits. A range of words whose prefix is already two edits away from the word
that is looked up is skipped as a whole.

An edit leaves the first or the last half of a word as it is. So the vocabulary
is dealt to tasks by first halves, and once more, written backwards, by last
halves: each pair meets in exactly one of the two. Where very many words share a half,
the same holds for what is left of them, and they are dealt by half of that too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.workers import send_package
from salesmart.session import materialize, remove_created

#: Words with one half in common that are scanned together; more are dealt further.
MOST_TOGETHER = 20_000
#: Words looked up in one pass through a list.
QUERIES = 2_000
FAR = np.uint8(2)


def sorted_rows(words: list[str], width: int) -> np.ndarray:
    """Code points of words in a matrix, with zeros after their ends."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


class SortedList:
    """Sorted distinct words of length ``size`` or one more, in ranges of words with equal prefixes."""

    def __init__(self, words: list[str], size: int, shared: int):
        self.size, self.shared = size, shared
        self.codes = sorted_rows(words, size + 1)
        self.lengths = np.array([len(word) for word in words])
        # How long a prefix each word has in common with the one before.
        differ = self.codes[1:] != self.codes[:-1]
        common = np.concatenate([[-1], np.where(differ.any(axis=1), differ.argmax(axis=1), size + 1)]) if len(words) else np.empty(0, int)
        self.ranges = [np.append(np.flatnonzero(common < depth), len(words)) for depth in range(shared, size + 2)]

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) places of all pairs one edit apart that share the first ``shared`` code points.

        Pairs in which both words have the greater length are left out.
        """
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        query = queries
        range_ = np.searchsorted(self.ranges[0], query, "right") - 1
        # Edits between the range's prefix and the query's prefixes of one code point less, as many, and one more.
        rows = np.tile(np.array([1, 0, 1], np.uint8), (len(query), 1))
        for depth in range(self.shared, self.size + 1):
            now, below = self.ranges[depth - self.shared], self.ranges[depth - self.shared + 1]
            first = np.searchsorted(below, now)
            parts = first[range_ + 1] - first[range_]
            each = np.repeat(np.arange(len(query)), parts)
            ends = np.cumsum(parts)
            range_ = np.arange(len(each)) - np.repeat(ends - parts, parts) + first[range_][each]
            query, above = query[each], rows[each]
            code = self.codes[below[range_], depth]
            own = self.codes[query]
            rows = np.full((len(query), 3), FAR)
            for k in range(3):
                # The query's code point for this column of the band, where it has one.
                at = depth + k - 1
                if at > self.size:
                    continue
                step = np.minimum(above[:, k] + (own[:, at] != code), FAR)
                if k < 2:
                    step = np.minimum(step, above[:, k + 1] + 1)
                if k > 0:
                    step = np.minimum(step, rows[:, k - 1] + 1)
                rows[:, k] = np.where(at < self.lengths[query], step, FAR)
            left = (rows.min(axis=1) < FAR) & (code > 0)
            query, range_, rows = query[left], range_[left], rows[left]
            # Words that end here, against queries that end in the band.
            word = below[range_]
            column = self.lengths[query] - depth
            ended = (self.lengths[word] == depth + 1) & (column >= 0) & (column < 3)
            ended &= (depth < self.size) | (self.lengths[query] == self.size)
            ended[ended] = rows[ended, column[ended]] == 1
            found.append((query[ended], word[ended]))
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _halves(words: DataFrame, least: int) -> DataFrame:
    """Each word twice for its own length and twice for one less, as the longer one of a pair."""
    size = F.explode(F.array(F.length("word"), F.length("word") - 1))
    sized = words.select("word", size.alias("size")).where(F.col("size") >= least)
    sized = sized.select("size", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"), "word")
    written = F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word"))
    half = F.floor(F.col("size") / 2).cast("int")
    return sized.select("size", "backward", F.substring(written, F.lit(1), half).alias("half"), F.lit("").alias("rest"), half.alias("shared"), written.alias("word"))


def _dealt_further(halves: DataFrame) -> DataFrame:
    """The rows of overfull groups, each twice: by the first and by the last half of what the group doesn't share."""
    more = F.floor((F.col("size") - F.col("shared")) / 2).cast("int")
    sides = F.explode(F.array(F.lit("<"), F.lit(">"))).alias("side")
    split = halves.select("*", more.alias("more"), sides)
    rest = F.when(F.col("side") == "<", F.substring("word", F.col("shared") + 1, F.col("more"))).otherwise(F.expr("right(word, more)"))
    shared = F.when(F.col("side") == "<", F.col("shared") + F.col("more")).otherwise(F.col("shared"))
    return split.select("size", "backward", "half", F.concat("side", rest).alias("rest"), shared.alias("shared"), "word")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within every group of a partition that is sorted by group and word."""
    waiting: list[str] = []
    group = None

    def pairs() -> Iterator[pa.RecordBatch]:
        size, backward, half, rest, shared = group
        words = SortedList(waiting, size, shared)
        opposite = [word[-len(half) :] for word in waiting]
        further = len(half) + len(rest) - 1 if rest[:1] == ">" else 0
        for start in range(0, len(waiting), QUERIES):
            query, word = words.near(np.arange(start, min(start + QUERIES, len(waiting))))
            # A pair that shares both halves was found in the other group.
            kept = [
                (waiting[a], waiting[b]) for a, b in zip(query.tolist(), word.tolist(), strict=True)
                if not (backward and opposite[a] == opposite[b]) and not (further and waiting[a][:further] == waiting[b][:further])
            ]
            turn = slice(None, None, -1 if backward else 1)
            yield pa.RecordBatch.from_pydict(
                {"word": pa.array([a[turn] for a, _ in kept], pa.string()), "near": pa.array([b[turn] for _, b in kept], pa.string())}
            )

    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("size", "backward", "half", "rest", "shared")]
        for key, word in zip(zip(*columns, strict=True), batch.column("word").to_pylist(), strict=True):
            if key != group:
                if len(waiting) > 1:
                    yield from pairs()
                waiting, group = [], key
            waiting.append(word)
    if len(waiting) > 1:
        yield from pairs()


def near_words(words: DataFrame, least: int = 5, most_together: int = MOST_TOGETHER) -> DataFrame:
    """(word, near): every pair of the distinct ``words`` that one edit separates, both ways round.

    Words of fewer than ``least`` (at least 2) code points are left out.
    """
    send_package(words.sparkSession)
    keys = ["size", "backward", "half"]
    halves = _halves(words, least)
    full = halves.groupBy(*keys).count().where(F.col("count") > most_together).select(*keys)
    dealt = halves.join(full, keys, "left_anti").unionByName(_dealt_further(halves.join(full, keys, "left_semi")))
    order = [*keys, "rest"]
    listed = dealt.repartition(*order).sortWithinPartitions(*order, "word")
    return listed.mapInArrow(_scan, "word string, near string")


def word_forms(counted: DataFrame, least: int = 5, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``counted`` (word, n), whose words are distinct.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent
    of them (on ties the first in code-point order) if it occurs at least ``times``
    times as often as the word, else null; ``root`` follows forms to the last.
    """
    created: list[str] = []
    spark = counted.sparkSession
    counted = materialize(counted.select("word", "n"), created)
    other = counted.toDF("near", "near_n")
    pairs = near_words(counted.select("word"), least).join(other, "near")
    most = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= times * F.col("n")
    forms = materialize(
        counted.join(most, "word", "left").select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("best.order")).alias("form_n"),
        ), created,
    )
    # Each step doubles how far a root lies ahead; counts grow along the way, so it ends.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = materialize(roots, created)
        ahead = roots.toDF("root", "next")
        if roots.join(ahead, "root", "left_semi").isEmpty():
            break
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    found = materialize(forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
    remove_created(spark, created)
    return found


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", misspelt: int = 97, least: int = 5, fewest: int = 3) -> DataFrame:
    """(word, n): words of whole texts, with A to Z in lower case.

    Words are runs of Latin letters up to U+00FF. To have known misspellings to
    test with, one code point is left out of about one in ``misspelt`` words of each
    document, chosen by a checksum of id and word. Words of fewer than ``least``
    code points or ``fewest`` occurrences are left out. Null texts have no words.
    """
    text = F.translate(F.col(f"`{text_col}`"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select(F.col(f"`{id_col}`").cast("string").alias("id"), F.explode(F.split(text, "[^A-Za-z\\u00C0-\\u00FF]+")).alias("run")).where("run != ''")
    check = F.crc32(F.concat_ws(":", F.coalesce("id", F.lit("")), "run").cast("binary"))
    hole = (check % F.length("run")).cast("int")
    word = F.when(check % misspelt == 0, F.concat(F.substring("run", F.lit(1), hole), F.substring("run", hole + 2, F.length("run")))).otherwise(F.col("run"))
    return runs.select(word.alias("word")).where(F.length("word") >= least).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest)
