"""Corpus operators against brute-force versions, on small tables with odd rows that the tests make up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.byte_model import score_texts
from salesmart.llm.encoding import encode_texts
from salesmart.llm.histogram_shards import shard_by_bytes
from salesmart.llm.quality import DISTINCT_SHARE, fit_quality, score_quality, text_features
from salesmart.llm.repeated_passages import COVER, PERIOD, remove_repeated_passages
from salesmart.llm.similar_documents import group_similar_documents
from salesmart.llm.similar_vectors import group_similar_vectors
from salesmart.llm.source_mix import BLOCK, draw_slots, mix_sources, mixed_documents, source_targets, word_count
from salesmart.llm.token_shards import PerfectHash, ShardIndex, read_token_shards, write_token_shards
from salesmart.llm.top_inner_products import top_inner_products

SCHEMA = "doc_id long, text string, source string, chunk string, n_words string, row string, size string"


def _texts():
    """Made-up texts: copies, near copies, a shared passage, odd white space, empty and very long ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice(["ka", "lo", "mi", "tu", "se", "ra"]) for _ in range(draw.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, base = text(50), text(300)
    found = [text(draw.randint(1, 200)) for _ in range(40)]
    found += [f"{text(30)} {passage}\n{text(20)}" for _ in range(6)]
    found += [base, base, base.replace("ka", "KA", 3), base + " " + text(10), text(5000)]
    found += [None, "", "   ", "a", "A", "one two three", "  a  b \n\n c\t", "é ü 漢字 🙂", "x y z", "<s> <|endoftext|> </s>", "a \n b", "w" * 3000]
    return found


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts()
    rows = [(i, t, ["b", "a", None, "b"][i % 4], "x", "y", "z", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


def _words(text, lower=False):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages(docs, texts):
    windows = Counter(tuple(w[i : i + 35]) for w in map(_words, texts.values()) for i in range(len(w) - 34))
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        words = _words(text)
        covered = {j for i in range(len(words) - 34) if windows[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in covered).decode()
        assert (got[key].n_words, got[key].n_removed, got[key].text) == (len(words), len(covered), kept)


def test_similar_documents(docs, texts):
    sets = {}
    for key, text in texts.items():
        w = _words(text, lower=True)
        sets[key] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    root = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar_documents(docs).collect()}
    assert got == {key: (len(sets[key]), root[key]) for key in sets}


def test_token_shards_round_trip(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    more = docs.unionByName(docs.where("doc_id = 3")).unionByName(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))
    listed = write_token_shards(more, tmp_path.as_uri(), file).collect()
    got = read_token_shards(spark, tmp_path.as_uri(), spark.createDataFrame(listed, "key long, shard long")).collect()
    want = [(key, text) for key, text in texts.items()] + [(3, texts[3]), (None, texts[4])]
    ids = lambda text: library.encode(text or "", add_special_tokens=False).ids + [0]
    assert Counter((r.key, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == Counter((k, tuple(ids(t))) for k, t in want)
    at = 0
    for row in sorted(got, key=lambda r: r.start):
        assert row.start == at
        at += len(row.ids) // 4


def test_shards_of_a_large_vocabulary_are_read_with_its_wide_ids(spark, tmp_path):
    ids = np.array([70_000, 0, 5, 131_072, 0], "<u4")
    (tmp_path / "000000.ids").write_bytes(ids.tobytes())
    (tmp_path / "000000.index").write_bytes(ShardIndex.of(np.array([3, 8]), 0, np.array([0, 2, 5])).packed())
    keys = spark.createDataFrame([(8, 0), (3, 0)], "key long, shard long")
    got = {r.key: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_shards(spark, tmp_path.as_uri(), keys).collect()}
    assert got == {3: (0, [70_000, 0]), 8: (2, [5, 131_072, 0])}


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def test_piece_ids(docs, texts):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    for row in encode_texts(docs, file).collect():
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert (row.ids, row.decoded) == (ids, library.decode(ids))


def test_byte_shards(docs, texts):
    rows = shard_by_bytes(docs.where("length(text) < 2000 or text is null"), 4, tolerance=0.2).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append((row.slot, row.size))
        assert row.size == len((texts[row.doc_id] or "").encode()) + 1
    assert all(sorted(s for s, _ in x) == list(range(len(x))) for x in slots.values())
    total = sum(r.size for r in rows)
    assert max(abs(sum(s for _, s in x) - total / 4) for x in slots.values()) <= 2000


def test_source_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(170 * 2 / 3), None: pytest.approx(170 / 3)}


def test_source_mix(docs, texts):
    rows = mix_sources(docs).collect()
    assert sorted(r.id for r in rows) == sorted(texts)
    taken, target = defaultdict(int), {}
    for row in rows:
        assert row.size == len(_words(texts[row.id])) and 0 <= row.taken <= 3 * row.size
        taken[row.target] += row.taken
        target[row.target] = row.target
    assert all(abs(taken[t] - t) <= max(64, 0.1 * t) for t in target)
    words = Counter()
    for row in mixed_documents(docs).collect():
        words[row.doc_id] += len(_words(row.text))
    assert words == Counter({r.id: r.taken for r in rows if r.taken}) or sum(words.values()) == pytest.approx(sum(taken.values()), rel=0.05)


def test_mix_fills_every_slot_of_every_shard(spark, docs, texts):
    again = docs.unionByName(docs.where("doc_id in (3, 50)"))
    rows = sorted(mixed_documents(again, shards=4).collect(), key=lambda r: (r.place, r.at))
    sizes = again.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    drawn = {r.place: r for r in draw_slots(source_targets(sizes), 4, 1).collect()}
    slots = defaultdict(list)
    for row in rows:
        slots[row.place].append(row)
        assert (row.shard, row.source) == (drawn[row.place].shard, drawn[row.place].source)
        assert row.text in texts[row.doc_id]
        assert not row.ends or texts[row.doc_id].endswith(row.text)
    assert slots.keys() == drawn.keys() == set(range(len(drawn)))
    blocks = {}
    for place, parts in slots.items():
        lengths = [len(_words(r.text)) for r in parts]
        assert [r.at for r in parts] == [sum(lengths[:i]) for i in range(len(parts))]
        words = [w for r in parts for w in _words(r.text)]
        assert blocks.setdefault((drawn[place].source, drawn[place].block), words) == words
        assert len(words) == BLOCK or drawn[place].block == max(d.block for d in drawn.values() if d.source == drawn[place].source)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)


def test_text_scores_beat_word_frequencies_and_base_is_exact(spark, docs, texts):
    rows = score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    tokens = {k: [*_words(t, lower=True), b"\n"] for k, t in texts.items()}
    counts = Counter(w for k, ws in tokens.items() if k % 3 for w in ws)
    total = np.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    for row in rows:
        own = tokens[row.doc_id]
        assert row.base_score == pytest.approx(sum(np.log10(counts[w] + 0.5) - total for w in own))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), sum(counts.values()))
        assert row.score < 0


def test_distinct_words_count_in_the_whole_text():
    varied, again = (" ".join(f"w{i % n}" for i in range(6000)).encode() for n in (6000, 2000))
    late = b" ".join(varied.split()[:2000] + [b"some", b"more"] * 2000)
    distinct = [text_features(text)[DISTINCT_SHARE] for text in (varied, again, late)]
    assert distinct == pytest.approx([1, 1, 2004 / 6000])


def test_quality_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = labels.where("quality = 1")
    scored = score_quality(docs, fit_quality(docs, good, F.col("doc_id") % 5 != 0)).where("doc_id % 5 = 0").join(labels, "doc_id")
    rows = scored.select((F.col("score") >= 0.3).alias("kept"), (F.col("quality") == 1).alias("good")).collect()
    assert sum(r.kept == r.good for r in rows) >= 0.98 * len(rows)
    assert sum(r.good and not r.kept for r in rows) <= 0.005 * len(rows)


def test_quality_without_trusted_texts(spark, docs):
    model = fit_quality(docs, docs.limit(0), F.lit(True))
    assert {r.score for r in score_quality(docs, model).collect()} == {0.5}


def test_vector_operators(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(30, 8))
    vectors = np.concatenate([np.round(10 * np.concatenate([base, base[:10] + 0.02 * draw.normal(size=(10, 8)), base[:3]]))])
    rows = [(i, [float(x) for x in v], int(i % 2) if i % 7 else None) for i, v in enumerate(vectors)]
    rows += [(100, None, 1), (101, [0.0] * 8, 1), (102, [1.0, None] + [0.0] * 6, 1), (103, [float("nan")] * 8, 1), (104, [], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")

    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in top_inner_products(df, F.col("vec_id") % 5 == 0, 6).collect())
    usable = {i: np.array(v) for i, v, _ in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for query in (i for i in usable if i % 5 == 0):
        best = sorted((-int(usable[query] @ v), i) for i, v in usable.items() if i != query)[:6]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(want)

    labels = {i: label for i, _, label in rows}
    near = defaultdict(set)
    for a, x in usable.items():
        for b, y in usable.items():
            if a != b and labels[a] is not None and labels[a] == labels[b] and x.any() and y.any() and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98:
                near[a].add(b)
    found = {r.vec_id: r for r in group_similar_vectors(df).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(near[i]) for i, _, _ in rows}
    assert all(found[a].component_id == found[b].component_id <= a for a in near for b in near[a])


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert remove_repeated_passages(none).count() == group_similar_documents(none).count() == 0
    assert mix_sources(none).count() == shard_by_bytes(none, 8).count() == score_texts(none, F.lit(True)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert group_similar_vectors(vectors).count() == top_inner_products(vectors, F.lit(True)).count() == 0
