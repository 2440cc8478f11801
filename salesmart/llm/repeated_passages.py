"""Removal of passages that also occur elsewhere in the corpus (exact substring deduplication).

A word is removed when a window of ``window`` consecutive words covers it and
the same window also starts anywhere else, in the same document or another.

Hashing every window of a corpus and sorting the hashes costs a row per word.
Instead, shorter anchors are hashed at positions whose index modulo a period
lies in a difference cover: for any two positions there is an offset below the
period that moves both into the cover. So two equal windows share an anchor at
the same offset in both, and windows without a repeated anchor cannot repeat.
Around repeated anchors the match is extended: all full windows that contain
one are compared, and only these.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from salesmart.llm.chunks import (
    ASK_SCHEMA,
    Words,
    ask_repeated,
    in_chunks,
    marked,
    ordered_rows,
    sizes_of,
    repeated_positions,
    row_type,
    window_hashes,
)

PERIOD = 21
#: Every difference modulo 21 is a difference of two of these.
COVER = (0, 1, 4, 14, 16)
SPREAD_BASE = 0xD1342543DE82EF95


def _ask(chunk: int, words: Words, at: np.ndarray, size: int, buckets: int) -> pa.Table:
    hashes, spread = (window_hashes(words.hashes, size, base)[at] for base in (0x9E3779B97F4A7C15, SPREAD_BASE))
    return ask_repeated(chunk, hashes, spread, at, buckets)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, keep_layout: bool = False
) -> DataFrame:
    """``docs`` with the kept words in ``text_col``, and ``n_words`` and ``n_removed``.

    Kept words are joined by one space; with ``keep_layout``, documents that
    lose no word keep their text as it is. Null texts count as empty (and stay
    null with ``keep_layout``). Repeated rows are documents of their own, so
    they remove each other's windows. Input columns called ``n_words`` or
    ``n_removed`` are replaced. ``window`` must be longer than 21 words.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be longer than {PERIOD} words")
    anchor = window - PERIOD + 1
    chunks, buckets = sizes_of(docs, text_col)
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    chunked = in_chunks(docs, id_col, chunks)

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        words = Words.of(ordered_rows(table, id_col, text_col)[1])
        at = np.flatnonzero(np.isin(words.place % PERIOD, COVER) & (words.left >= anchor))
        return _ask(key[0].as_py(), words, at, anchor, buckets)

    def windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        words = Words.of(ordered_rows(table, id_col, text_col)[1])
        before = np.concatenate([[0], np.cumsum(marked(answers, len(words.hashes)))])
        last = np.minimum(np.arange(len(words.hashes)) + PERIOD, len(words.hashes))
        at = np.flatnonzero((before[last] > before[:-1]) & (words.left >= window))
        return _ask(key[0].as_py(), words, at, window, buckets)

    def keep(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows, texts = ordered_rows(table, id_col, text_col)
        split = [text.split() for text in texts]
        lengths = np.array([len(x) for x in split], np.int64)
        starts = marked(answers, int(lengths.sum())).astype(np.int64)
        change = np.append(starts, 0)
        change[window:] -= starts[: len(starts) + 1 - window] if len(starts) >= window else 0
        kept = np.cumsum(change)[:-1] == 0
        ends = np.cumsum(lengths)
        removed = lengths - np.diff(np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])])
        original = rows.field(text_col)
        result = []
        for i, words in enumerate(split):
            if removed[i]:
                words = compress(words, kept[ends[i] - lengths[i] : ends[i]])
            elif keep_layout:
                result.append(original[i].as_py())
                continue
            result.append(b" ".join(words).decode())
        columns = {name: rows.field(name) for name in names} | {text_col: pa.array(result, pa.string())}
        return pa.table(columns | {"n_words": lengths, "n_removed": removed})

    out = T.StructType([*row_type(chunked).fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    by_chunk = chunked.groupBy("chunk")
    near = repeated_positions(by_chunk.applyInArrow(anchors, ASK_SCHEMA))
    full = repeated_positions(by_chunk.cogroup(near.groupBy("chunk")).applyInArrow(windows, ASK_SCHEMA))
    return by_chunk.cogroup(full.groupBy("chunk")).applyInArrow(keep, out)
