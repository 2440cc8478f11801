"""Token ids of texts, put together from those of their distinct words.

A word is a run of white space and the characters up to the next space or line
feed. No token of the tokenizers used here reaches from another character
into a space or line feed, so each word has the same ids in any text. (Tokens of
a sign and a carriage return do exist, so other white space starts no word.) A worker
keeps the ids of the words it has met, and encodes only new ones, all those of
a batch of texts at once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: White space as tokenizers understand it; the separators U+001C to U+001F do not count.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
INSIDE = rf"[^\S \n\x1c-\x1f]{SPACE}*"
WORD = re.compile(rf"{SPACE}*{OTHER}+(?:{INSIDE}{OTHER}+)*(?:{INSIDE})?|{SPACE}+")
#: New words after which a worker forgets those it has not met since as many before.
MOST_WORDS = 400_000


class WordTable:
    """What ``encode`` says about each word of a text; it gets a list of different words."""

    def __init__(self, encode: Callable[[list[str]], list], most_words: int = MOST_WORDS):
        self._encode, self._most, self._known, self._older = encode, most_words, {}, {}

    def words(self, texts: list[str]) -> list[list]:
        split = [WORD.findall(text) for text in texts]
        if len(self._known) > self._most:
            self._known, self._older = {}, self._known
        new = set().union(*split).difference(self._known)
        met = new.intersection(self._older)
        self._known.update((word, self._older[word]) for word in met)
        new = list(new - met)
        self._known.update(zip(new, self._encode(new), strict=True))
        found = self._known.__getitem__
        return [list(map(found, words)) for words in split]


class WordIds(WordTable):
    """Packed int32 ids of texts; ``encode`` gives those of words."""

    def __call__(self, texts: list[str]) -> list[bytes]:
        return [b"".join(words) for words in self.words(texts)]
