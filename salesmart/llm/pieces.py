"""Token ids of whole texts by way of a table of distinct words.

Neither tokenizer here joins characters across the start of a word, so a
text's ids are those of its words in a row. Each distinct word is encoded once
by the tokenizer's own library and looked up afterwards, which is many times
faster than encoding texts. A worker keeps its table between tasks; when it has
grown to a fixed size, words that do not come up again are forgotten. Texts with unusual runs of white
space, where words do depend on each other, take a slower exact way.

A text is cut at spaces and before line feeds. A word that begins with a line
feed had no space before it.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import regex

#: New words after which a worker forgets those it has not met since as many before.
TABLE_WORDS = 150_000


class WordTable(dict):
    """Word -> what ``encode`` says about it, worked out when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self._encode, self._older = encode, {}

    def __missing__(self, word: str):
        found = self._older[word] if word in self._older else self._encode(word)
        if len(self) >= TABLE_WORDS:
            self._older = dict(self)
            self.clear()
        self[word] = found
        return found


def words_of(text: str) -> list[str]:
    return text.replace("\n", " \n").split(" ")


class SentencePieces:
    """A sentencepiece model whose pieces start with white space marks or have none."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(re.search("[^▁]▁|\n", piece) for piece in pieces):
            raise ValueError(f"{model_file} has pieces that cross the start of a word")
        self.end = np.array([self.model.eos_id()], np.int32).tobytes()
        self.words = WordTable(self._encode)

    def _encode(self, word: str) -> tuple[bytes, str] | None:
        if not word:
            return None
        # The library puts a mark before every text; a word after a line feed has none.
        ids = self.model.encode(word)
        if word[0] == "\n":
            return array("i", ids[1:]).tobytes(), self.model.decode(ids)
        return array("i", ids).tobytes(), " " + self.model.decode(ids)

    def encode(self, text: str) -> tuple[bytes, str]:
        """The text's ids with the end id (packed int32), and the text they decode to."""
        found = [self.words[word] for word in words_of(text)]
        if None in found or "▁" in text:
            ids = self.model.encode(text)
            return array("i", ids).tobytes() + self.end, self.model.decode(ids)
        return b"".join([ids for ids, _ in found]) + self.end, "".join([part for _, part in found])[1:]


class BytePieces:
    """A byte-level BPE of the tokenizers library.

    Texts that contain one of its added tokens, such as an end mark, are left to
    the library, which gives these tokens ids of their own.
    """

    #: How such tokenizers split a text before they merge bytes.
    SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            parts = json.load(file)
        before = parts["pre_tokenizer"] or {}
        if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or parts["normalizer"]:
            raise ValueError(f"{tokenizer_file} is no plain byte-level tokenizer")
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.whole = tokenizer.encode
        self.merge = tokenizer.model.tokenize
        self.added = [token["content"] for token in parts["added_tokens"]]
        self.width = np.dtype(np.uint16 if tokenizer.get_vocab_size() <= 2**16 else np.uint32)
        # The vocabulary writes bytes that do not print as the characters from U+0100 on.
        shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0)]
        hidden = [b for b in range(256) if b not in shown]
        self.written = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.words = WordTable(self._encode)
        self.others = WordTable(self._ids)

    def _ids(self, part: str) -> bytes:
        written = part.encode().decode("latin-1").translate(self.written)
        return array(self.width.char, [token.id for token in self.merge(written)]).tobytes()

    def _encode(self, word: str) -> bytes | None:
        if not word or word[0].isspace() and (word[0] != "\n" or not word[1:] or word[1].isspace()):
            return None
        parts = self.SPLIT.findall(word if word[0] == "\n" else " " + word)
        if len(parts) == 1:
            return self._ids(parts[0])
        return b"".join([self.words[x[1:]] if x[0] == " " else self.others[x] for x in parts])

    def encode(self, text: str) -> bytes:
        """The text's ids, packed in the smallest type that holds the vocabulary."""
        if any(token in text for token in self.added):
            return array(self.width.char, self.whole(text, add_special_tokens=False).ids).tobytes()
        words = words_of(text)
        first = words[0]
        if first and not first[0].isspace():
            found = [self.words[word] for word in words[1:]]
            if None not in found:
                return b"".join([self.others[x] for x in self.SPLIT.findall(first)] + found)
        return b"".join([self.others[x] for x in self.SPLIT.findall(text)])


@lru_cache(maxsize=1)
def sentence_pieces(model_file: str) -> SentencePieces:
    """The worker's one table for this model."""
    return SentencePieces(model_file)


@lru_cache(maxsize=1)
def byte_pieces(tokenizer_file: str) -> BytePieces:
    """The worker's one table for this tokenizer."""
    return BytePieces(tokenizer_file)
