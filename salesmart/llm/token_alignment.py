"""Alignment of two tokenizers' ids over a corpus: which ids stand for the same stretches of text.

Both tokenizers' tokens cover the same bytes of a text. Where tokens of both
end at the same byte, the text is cut into groups, and the two tokens that end
there are linked. How often an id pair is linked in the whole corpus tells how
well the ids correspond.

No token reaches from one word into the next, so each distinct word is encoded
and aligned once per worker, and a text's groups are those of its words in a row.

Most groups are one token of each side with the very same bytes. A table made
from the two vocabularies says which id that is on the other side, so these
groups are counted in one vector by first id. Only the links of the other groups
are counted as pairs, through a shuffle. The tokens of a link end together, so
one is the end of the other: the number of different pairs is bounded by the
vocabularies (each token has as many ends as bytes), however large the corpus.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.word_table import WordTable
from salesmart.llm.workers import send_package

#: Texts handled at a time: their words and new tokens stand in a worker's memory beside its tokenizers and known words.
ROWS = 100
#: New words after which a worker forgets the alignment of those it has not met for long.
MOST_WORDS = 80_000
#: New words that are encoded as one text.
TOGETHER = 100
_LINKS = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("same", "first", "second")]
_COUNTS = [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups")]


def _printed_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies write for each byte: itself if it prints, else one from U+0100 on."""
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Both tokenizers, the bytes of all their tokens, and for each first id the second id with the same bytes (or -1)."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(byte_file)
        tokenizer.encode_special_tokens = True
        model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        if any(re.search("[^▁]▁|\n", model.id_to_piece(i)) for i in range(model.get_piece_size())):
            raise ValueError(f"{piece_file} has pieces that cross the start of a word")
        self._tokenizer, self._model = tokenizer, model
        self.words = WordTable(self._align, MOST_WORDS).words
        printed = _printed_bytes()
        with open(byte_file, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.first = [b""] * tokenizer.get_vocab_size()
        for token, i in vocabulary.items():
            self.first[i] = bytes(printed[c] for c in token) if all(c in printed for c in token) else token.encode()
        self.second, by_bytes = [], {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece) if model.is_byte(i) else None
            self.second.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
            # A piece comes before the byte of the same content, which stands in for characters without a piece.
            if not (model.is_control(i) or model.is_unknown(i)) and (not byte or self.second[i] not in by_bytes):
                by_bytes[self.second[i]] = i
        self.same = np.array([by_bytes.get(token, -1) for token in self.first], np.int32)
        self.lengths = [np.array([len(token) for token in side], np.int64) for side in (self.first, self.second)]
        # Decimal ids as rows of characters, with room for the sign that follows.
        self.digits = np.frombuffer(b"".join(b"%-8d" % i for i in range(max(map(len, self.lengths)))), np.uint8).reshape(-1, 8)
        self.widths = np.count_nonzero(self.digits != ord(" "), axis=1)

    def _encode(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """Both sides' ids of each text; None for one that a side does not give back byte by byte."""
        sides = (
            [found.ids for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
            # The second model adds a space before every text; behind a line feed, which no piece contains, words are as inside a text.
            [ids[2:] for ids in self._model.encode(["\n" + text for text in texts], num_threads=1)],
        )
        return [
            (a, b) if b"".join(map(self.first.__getitem__, a)) == text.encode() == b"".join(map(self.second.__getitem__, b)) else None
            for text, a, b in zip(texts, *sides, strict=True)
        ]

    def _align(self, words: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Of each word its groups as text, and a packed row (first id, second id, ids in the group on both sides) for each link.

        None for a word that one side does not give back byte by byte. Words
        are encoded many in a row, which takes less time than one by one.
        """
        if not words:
            return []
        # White space at the end of a word would run into that of the next one, so such a word ends its row.
        stops = {i for i, word in enumerate(words, 1) if word[-1].isspace()}
        rows = [words[i:j] for i, j in pairwise(sorted({0, len(words), *range(0, len(words), TOGETHER), *stops}))]
        encoded = self._encode(["".join(row) for row in rows])
        # A word that is not given back spoils its row, whose words are then encoded one by one.
        single = iter(self._encode([word for row, ids in zip(rows, encoded, strict=True) if not ids for word in row]))
        found, sizes = [], []
        for row, ids in zip(rows, encoded, strict=True):
            if ids:
                found.append(ids)
                sizes += [len(word.encode()) for word in row]
            else:
                alone = list(islice(single, len(row)))
                found += filter(None, alone)
                sizes += [len(word.encode()) if ids else 0 for word, ids in zip(row, alone, strict=True)]
        ids = tuple(np.array(list(chain.from_iterable(part[side] for part in found)), np.int32) for side in (0, 1))
        # Both sides cover the same bytes of each word, so ends can be compared across all words.
        ends = [np.cumsum(self.lengths[side][ids[side]]) for side in (0, 1)]
        last = tuple(np.isin(ends[side], ends[1 - side], assume_unique=True) for side in (0, 1))
        at = [np.flatnonzero(x) for x in last]
        links = np.stack([ids[0][at[0]], ids[1][at[1]], *(np.diff(x, prepend=-1) for x in at)], axis=1).astype(np.int32)
        text, places = self.groups_text(ids, last)
        until = np.searchsorted(ends[0][at[0]], np.cumsum([0, *sizes]), "right")
        packed, width = links.tobytes(), 4 * links.shape[1]
        written = np.concatenate([[0], places])[until].tolist()
        until = (until * width).tolist()
        return [(text[written[i] : written[i + 1]], packed[until[i] : until[i + 1]]) if size else None for i, size in enumerate(sizes)]

    def groups_text(self, ids: tuple[np.ndarray, np.ndarray], last: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, np.ndarray]:
        """All groups as ``a1,a2|b1;a3|b2``, and how many characters go up to the end of each, its sign included."""
        place = []
        for side in (0, 1):
            # Tokens of the other side that stand before this one: those of the groups before, and for the second side of its own.
            group = np.cumsum(last[side]) - last[side]
            others = np.concatenate([[0], np.flatnonzero(last[1 - side]) + 1])[group + side]
            place.append(np.arange(len(group)) + others)
        tokens = np.empty(len(ids[0]) + len(ids[1]), np.int32)
        sign = np.full(len(tokens), ord(","), np.uint8)
        ends = np.zeros(len(tokens), bool)
        for side, mark in ((0, b"|"), (1, b";")):
            tokens[place[side]] = ids[side]
            sign[place[side][last[side]]] = mark[0]
        ends[place[1][last[1]]] = True
        widths = self.widths[tokens]
        written = self.digits[tokens]
        written[np.arange(len(tokens)), widths] = sign
        return written[np.arange(8) <= widths[:, None]].tobytes(), np.cumsum(widths + 1)[ends]


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The worker's one pair of tokenizers."""
    return Aligner(byte_file, piece_file)


def _lists(values: np.ndarray, owners: np.ndarray, rows: int) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the groups of every whole text and the links between the two tokenizers' ids.

    ``byte_file`` is a byte-level vocabulary of the tokenizers library and
    encodes a space and the text; ``piece_file`` is a sentencepiece model, which
    adds the space itself. Names of special tokens are ordinary text.
    ``n_a`` and ``n_b`` count the ids, ``n_groups`` the groups, which
    ``groups`` writes out as ``a1,a2|b1;a3|b2``. ``same`` has the first id of
    every link between tokens of the same bytes, ``first`` and ``second`` the ids
    of all other links. Null and empty texts, and those that one side cannot
    give back byte by byte, have no ids, groups or links. Repeated rows stay.
    Input columns with one of these names are replaced.
    """
    send_package(docs.sparkSession)
    added = [*_COUNTS, T.StructField("groups", T.StringType()), *_LINKS]
    names = [field.name for field in added]
    others = [c for c in docs.columns if c not in (text_col, *names)]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"), F.col(f"`{text_col}`").alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(byte_file, piece_file)
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                n = len(batch)
                texts = [text or "" for text in batch.column("text").to_pylist()]
                found = [words if text and None not in words else [] for text, words in zip(texts, model.words([" " + text for text in texts]), strict=True)]
                packed = [b"".join([links for _, links in words]) for words in found]
                links = np.frombuffer(b"".join(packed), np.int32).reshape(-1, 4)
                groups = np.array([len(x) // 16 for x in packed], np.int64)
                owner = np.repeat(np.arange(n), groups)
                alone = model.same[links[:, 0]] == links[:, 1]
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column("row"), "n_a": np.bincount(owner, links[:, 2], n).astype(np.int64),
                    "n_b": np.bincount(owner, links[:, 3], n).astype(np.int64), "n_groups": groups,
                    "groups": pa.array([b"".join([text for text, _ in words])[:-1].decode() for words in found], pa.string()),
                    "same": _lists(links[alone, 0], owner[alone], n),
                    "first": _lists(links[~alone, 0], owner[~alone], n), "second": _lists(links[~alone, 1], owner[~alone], n),
                })

    return rows.mapInArrow(align, T.StructType([rows.schema["row"], *added])).select(*[F.col(f"row.`{c}`") for c in others], *names)


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64)


def count_links(aligned: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(first, second, links, alike): how often each pair of ids is linked in all rows of ``align_texts``.

    ``alike`` says that both stand for the same bytes. Such tokens begin and end
    together wherever they are linked, so they are always a group of their own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = aligner(byte_file, piece_file).same
        alone = np.zeros(len(same), np.int64)
        for batch in batches:
            alone += np.bincount(_flat(batch.column("same")), minlength=len(same))
            pairs, links = np.unique(_flat(batch.column("first")) << 32 | _flat(batch.column("second")), return_counts=True)
            yield pa.RecordBatch.from_pydict({"first": pairs >> 32, "second": pairs & 0xFFFFFFFF, "links": links, "alike": np.zeros(len(pairs), bool)})
        first = np.flatnonzero(alone)
        yield pa.RecordBatch.from_pydict({"first": first, "second": same[first].astype(np.int64), "links": alone[first], "alike": np.ones(len(first), bool)})

    counted = aligned.select("same", "first", "second").mapInArrow(count, "first long, second long, links long, alike boolean")
    return counted.groupBy("first", "second", "alike").agg(F.sum("links").alias("links"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of its links.

    ``counts`` is the table of ``count_links``. ``n_best`` counts a row's links
    whose pair is the most frequent one of its second id (ties included),
    ``count_sum`` adds up the counts of all its links. The counts have at most one
    row for each end of a token and are broadcast.
    """
    table = counts.orderBy("first", "second").toArrow()
    first, second, links = (table[name].to_numpy() for name in ("first", "second", "links"))
    alike = table["alike"].to_numpy().astype(bool)
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, links)
    best = links == most[second]
    # Rows of the table by first id, and by pair.
    by_id = np.zeros(int(first.max(initial=0)) + 1, np.int64)
    by_id[first[alike]] = np.flatnonzero(alike)
    shared = aligned.sparkSession.sparkContext.broadcast((by_id, first << 32 | second, links, best))
    others = [c for c in aligned.columns if c not in ("same", "first", "second", "n_links", "n_best", "count_sum")]
    rows = aligned.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "same", "first", "second")
    names = ("n_links", "n_best", "count_sum")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id, pairs, links, best = shared.value
        for whole in batches:
            # A text has hundreds of links, each of which takes several numbers here.
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                same, first = batch.column("same"), batch.column("first")
                at = [by_id[_flat(same)], np.searchsorted(pairs, _flat(first) << 32 | _flat(batch.column("second")))]
                owner = np.concatenate([np.repeat(np.arange(len(batch)), column.value_lengths().to_numpy()) for column in (same, first)])
                at = np.concatenate(at)
                found = [np.bincount(owner, minlength=len(batch)), np.bincount(owner[best[at]], minlength=len(batch)), np.zeros(len(batch), np.int64)]
                np.add.at(found[2], owner, links[at])
                yield pa.RecordBatch.from_pydict({"row": batch.column("row")} | dict(zip(names, found, strict=True)))

    schema = T.StructType([rows.schema["row"], *[T.StructField(name, T.LongType()) for name in names]])
    return rows.mapInArrow(rate, schema).select(*[F.col(f"row.`{c}`") for c in others], *names)
