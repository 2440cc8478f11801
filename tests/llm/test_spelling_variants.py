"""Spelling variants against a comparison of all words, on words the tests make up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from salesmart.llm.spelling_variants import count_words, near_words, word_forms


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def words():
    draw = random.Random(8)
    found = {"".join(draw.choice("abé") for _ in range(draw.randint(5, 9))) for _ in range(700)}
    found |= {"prefix" + "".join(draw.choice("xyz") for _ in range(6)) for _ in range(100)}
    return sorted(found | {"w" * 3000, "w" * 2999, "w" * 1500 + "v" + "w" * 1499, "日本語日本語", "日本語日本"})


@pytest.mark.parametrize("most_together", [20_000, 3])
def test_near_words_are_all_pairs_one_edit_apart(spark, words, most_together):
    found = near_words(spark.createDataFrame([(word,) for word in words], "word string"), most_together=most_together)
    pairs = [tuple(row) for row in found.collect()]
    expected = {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and _one_edit(a, b)}
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == expected


def test_forms_and_roots(spark, words):
    draw = random.Random(9)
    counts = {word: draw.choice([3, 3, 4, 6, 8, 16, 33, 70]) for word in words}
    found = {row.word: row for row in word_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    near = {a: [b for b in words if abs(len(a) - len(b)) < 2 and _one_edit(a, b)] for a in words}
    form = {}
    for word in words:
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        row = found[word]
        assert (row.form, row.root, row.n, row.n_near) == (form[word], root, counts[word], len(near[word]))
        assert row.form_n == counts.get(form[word])
    assert len(found) == len(words)


def test_words_of_texts(spark):
    draw = random.Random(10)
    texts = [" ".join(draw.choice(["Spelling", "variant", "ÄPFEL", "don't", "a1b", "naïve×x"]) for _ in range(40)) for _ in range(60)]
    texts += [None, "", "  ", "1 2 3"]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, word string")
    expected = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            check = zlib.crc32(f"{i}:{run}".encode())
            if check % 97 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            expected[run] += len(run) >= 5
    assert {row.word: row.n for row in count_words(docs).collect()} == {word: n for word, n in expected.items() if n >= 3}
    assert word_forms(count_words(docs.limit(0))).count() == 0
