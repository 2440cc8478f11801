"""Byte-level BPE from a file of token ranks: encoding of whole texts, and decoding of the ids.

A text is split by a pattern, and each piece starts as its bytes. Of all
neighbours whose bytes together are a token, the pair of lowest rank is merged,
the leftmost first, until there is none.

Pieces are merged many at a time. Those of similar length are the rows of a
matrix of token ids, padded at the end. In each round every row finds its
pair of lowest rank through a hash table of pairs, merges it and closes the gaps.
Rows without a pair leave the matrix, which gets narrower as rows get shorter.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.word_table import WordIds
from salesmart.llm.workers import send_package

#: How the tokenizers that such rank files belong to split a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Rank of neighbours that are no token together.
NONE = np.int32(2**31 - 1)
STALE = np.int32(-1)
#: Cells of one matrix of pieces, and rows of one batch of texts.
CELLS, ROWS = 1_000_000, 500


class PairTable:
    """Ranks of token pairs in an open hash table that whole arrays are looked up in."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        bits = (4 * len(ranks) + 4).bit_length()
        self._shift, self._mask = np.uint64(64 - bits), 2**bits - 1
        self._keys = np.full(2**bits, -1, np.int64)
        self._ranks = np.full(2**bits, NONE, np.int32)
        keys, slots = self._places(left, right)
        while len(keys):
            # Of several pairs that want a free slot, the last one written has it; the others move on.
            free = self._keys[slots] < 0
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._ranks[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], (slots[~placed] + 1) & self._mask

    def _places(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the pairs, and the slots where they belong: the high bits of a product, which all of the key moves."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        return keys, (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NONE`` where there is none."""
        keys, slots = self._places(left, right)
        found = np.full(len(keys), NONE, np.int32)
        searched = np.arange(len(keys))
        while len(searched):
            there = self._keys[slots]
            same = there == keys
            found[searched[same]] = self._ranks[slots[same]]
            further = ~same & (there >= 0)
            searched, keys, slots = searched[further], keys[further], (slots[further] + 1) & self._mask
        return found


class BytePairs:
    """A vocabulary of byte strings whose ids are their ranks; all single bytes belong to it."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._split = regex.compile(split)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self._pairs = PairTable(left, right, merged)
        # A piece that is a token is one id, also in the rare case that merging does not arrive at it.
        whole = list(ranks)
        self._whole: dict[bytes, bytes] = {}
        self._whole = {
            piece: np.int32(ranks[piece]).tobytes()
            for piece, ids in zip(whole, self.merge(whole), strict=True) if ids != np.int32(ranks[piece]).tobytes()
        }
        self.encode = WordIds(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        split = [[piece.encode() for piece in self._split.findall(word)] for word in words]
        pieces = list(set().union(*split))
        ids = dict(zip(pieces, self.merge(pieces), strict=True)) | {piece: self._whole[piece] for piece in pieces if piece in self._whole}
        return [b"".join([ids[piece] for piece in word]) for word in split]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed int32 ids of every piece, from matrices of pieces of similar length."""
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        order = np.argsort(lengths, kind="stable")
        found: list[bytes] = [b""] * len(pieces)
        start = int(np.count_nonzero(lengths == 0))
        while start < len(order):
            # As many rows as fit, none more than twice as long as the first.
            widest = 2 * lengths[order[start]]
            end = min(int(np.searchsorted(lengths[order], widest, "right")), start + max(1, CELLS // int(widest)))
            rows = order[start:end]
            for done, ids, sizes in self._merged([pieces[i] for i in rows], lengths[rows]):
                packed, ends = ids.tobytes(), 4 * np.cumsum(sizes)
                for row, first, last in zip(rows[done].tolist(), (ends - 4 * sizes).tolist(), ends.tolist(), strict=True):
                    found[row] = packed[first:last]
            start = end
        return found

    def _merged(self, pieces: list[bytes], lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows as they are finished, with their ids one after another and how many each has."""
        place = np.arange(int(lengths.max()))
        ids = np.full((len(pieces), len(place)), -1, np.int32)
        ids[place < lengths[:, None]] = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        rows = np.arange(len(pieces))
        # Rank of each token with the next one; STALE where one of the two is new.
        ranks = np.where(ids >= 0, STALE, NONE)
        while True:
            row, at = np.nonzero(ranks == STALE)
            after = np.where(at + 1 < len(place), ids[row, np.minimum(at + 1, len(place) - 1)], -1)
            ranks[row, at] = self._pairs(ids[row, at], after)
            lowest = ranks.min(axis=1)
            done, left = lowest == NONE, lowest < NONE
            yield rows[done], ids[done][place < lengths[done][:, None]], lengths[done]
            rows, ids, ranks, lowest = rows[left], ids[left], ranks[left], lowest[left]
            if not len(rows):
                return
            merge = ranks == lowest[:, None]
            # Equal pairs that overlap: every second one of a run from its left end.
            run = np.maximum.accumulate(np.where(merge, 0, place + 1), axis=1)
            merge &= (place - run) % 2 == 0
            merge &= ~self._disturbed(ids, merge, lowest)[:, None] | (place == merge.argmax(axis=1)[:, None])
            ids = np.where(merge, lowest[:, None], ids)
            kept = ids >= 0
            kept[:, 1:] &= ~merge[:, :-1]
            ranks[merge] = STALE
            ranks[:, :-1][merge[:, 1:]] = STALE
            # The gaps are closed.
            lengths = kept.sum(axis=1)
            place = place[: int(lengths.max())]
            filled = place < lengths[:, None]
            closed_ids, closed_ranks = np.full(filled.shape, -1, np.int32), np.full(filled.shape, NONE, np.int32)
            closed_ids[filled], closed_ranks[filled] = ids[kept], ranks[kept]
            ids, ranks = closed_ids, closed_ranks

    def _disturbed(self, ids: np.ndarray, merge: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """Rows where one merge may make a pair of still lower rank, which comes before the other merges."""
        several = np.flatnonzero(np.count_nonzero(merge, axis=1) > 1)
        found = np.zeros(len(ids), bool)
        row, at = np.nonzero(merge[several])
        row = several[row]
        new = lowest[row]
        before = np.where(at > 0, ids[row, at - 1], -1)
        after = np.where(at + 2 < ids.shape[1], ids[row, np.minimum(at + 2, ids.shape[1] - 1)], -1)
        least = np.minimum(np.minimum(self._pairs(before, new), self._pairs(new, after)), self._pairs(new, new))
        found[row[least < new]] = True
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def byte_pairs(rank_file: str) -> BytePairs:
    """The worker's one encoder for a file of base64 tokens and their ranks."""
    with open(rank_file, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_by_ranks(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``ids`` and ``decoded``, the bytes that the ids stand for.

    Texts are encoded whole; names of special tokens in them are ordinary text.
    Null texts count as empty and have no ids. Repeated rows stay repeated.
    Nothing is shuffled. Input columns called ``ids`` or ``decoded`` are replaced.
    """
    send_package(docs.sparkSession)
    others = [c for c in docs.columns if c not in (text_col, "ids", "decoded")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"), F.col(f"`{text_col}`").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_pairs(rank_file)
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                packed = model.encode([text or "" for text in batch.column("text").to_pylist()])
                ids = np.frombuffer(b"".join(packed), np.int32)
                ends = np.cumsum([0, *(len(x) // 4 for x in packed)]).astype(np.int32)
                decoded = [model.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {"row": batch.column("row"), "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), "decoded": pa.array(decoded, pa.binary())}
                )

    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())])
    return rows.mapInArrow(encode, schema).select(*[F.col(f"row.`{c}`") for c in others], "ids", "decoded")
