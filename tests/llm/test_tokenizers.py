"""Encoding by ranks and alignment of tokenizers, against the tokenizers' own libraries and plain loops."""

from __future__ import annotations

import base64
import os
import random
from collections import Counter

import pytest

from salesmart.llm.byte_pairs import SPLIT, BytePairs, byte_pairs, encode_by_ranks
from salesmart.llm.token_alignment import Aligner, align_texts, count_links, rate_links

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, BYTES, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))
#: Made-up fragments that tokenizers treat in special ways.
ODD = [
    " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", " ", "​", "▁", "'s", "'ll", "a", "the", "tokens", "ß", "漢字", "🙂", "é",
    "é", "1", "2027", "!", "--", "<|endoftext|>", "<s>", "\x00", "İ", "ſ", "Straße",
]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    found = ["".join(draw.choice(ODD) for _ in range(draw.randint(1, 12))) for _ in range(300)]
    return [*found, None, "", " ", "same text", "same text", "a" * 3000, " ".join(draw.choice(ODD) for _ in range(5000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "x", "y", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, row string, same int").repartition(3)


def test_ids_by_ranks_are_those_of_the_library(docs, texts):
    import tiktoken

    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = encode_by_ranks(docs, RANKS)
    assert found.columns == ["doc_id", "row", "same", "ids", "decoded"]
    rows = {row.doc_id: row for row in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].ids == library.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == (text or "").encode()
    assert encode_by_ranks(docs.limit(0), RANKS).count() == 0


def test_merge_that_makes_a_lower_pair_goes_on_there():
    # Merging "ab" makes "abc", which ranks lower than "ab" and so comes before the second "ab".
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"ab": 257, b"ca": 258, b"bcab": 259}
    model = BytePairs(ranks)
    assert [model.decode(memoryview(ids).cast("i")) for ids in model.merge([b"abcab", b"", b"c"])] == [b"abcab", b"", b"c"]
    assert list(memoryview(model.merge([b"abcab"])[0]).cast("i")) == [256, 257]


def _aligned_by_hand(texts):
    """Groups and links by walking through both token lists."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(BYTES)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    own = byte_pairs(RANKS).tokens
    size = lambda i: 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())
    found = []
    for text in texts:
        if not text or "▁" in text:
            found.append(None)
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        groups, links, i, j, left, right = [], [], 0, 0, 0, 0
        start = (0, 0)
        while i < len(a) or j < len(b):
            if left <= right:
                left, i = left + len(own[a[i]]), i + 1
            else:
                right, j = right + size(b[j]), j + 1
            if left == right:
                groups.append(",".join(map(str, a[start[0] : i])) + "|" + ",".join(map(str, b[start[1] : j])))
                links.append((a[i - 1], b[j - 1]))
                start = i, j
        found.append((len(a), len(b), ";".join(groups), links))
    return found


def test_alignment_matches_a_walk_through_both_token_lists(docs, texts):
    aligned = align_texts(docs, BYTES, PIECES).cache()
    rated = {row.doc_id: row for row in rate_links(aligned, count_links(aligned, BYTES, PIECES)).collect()}
    expected = _aligned_by_hand(texts)
    counts = Counter(link for found in expected if found for link in found[3])
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    assert len(rated) == len(texts)
    for i, found in enumerate(expected):
        row = rated[i]
        n_a, n_b, groups, links = found or (0, 0, "", [])
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (n_a, n_b, len(links), groups), texts[i]
        assert row.n_links == len(links)
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)


def test_alignment_of_no_rows(docs):
    aligned = align_texts(docs.limit(0), BYTES, PIECES)
    assert rate_links(aligned, count_links(aligned, BYTES, PIECES)).count() == 0


def test_new_words_are_encoded_in_rows_as_they_are_alone():
    model, sent = Aligner(BYTES, PIECES), []
    library = model._model

    class Listening:
        def encode(self, texts, **options):
            sent.extend(texts)
            return library.encode(texts, **options)

    model._model = Listening()
    plain = [f" word{i}," for i in range(2000)]
    found = model.words(plain)
    assert len(sent) < 100
    # Made-up words that the second model does not give back, or that end in white space.
    odd = [" a▁", " ▁", " b \t", "  ", "\n c", " 🙂\x1c", "\n", " d"]
    mixed = model.words([*odd, *(f" other{i}" for i in range(200))])[: len(odd)]
    one_by_one = Aligner(BYTES, PIECES)
    assert found[::50] == [one_by_one.words([word])[0] for word in plain[::50]]
    assert mixed == [one_by_one.words([word])[0] for word in odd]
    assert mixed[0] == [None] and None not in mixed[-1]


def test_words_are_the_same_after_the_table_was_full(monkeypatch):
    from salesmart.llm import pieces

    monkeypatch.setattr(pieces, "TABLE_WORDS", 3)
    table = pieces.WordTable(lambda word: None if word == "d" else word * 2)
    words = "abcdabecdfabcdgha"
    assert [table[word] for word in words] == [None if word == "d" else word * 2 for word in words]
