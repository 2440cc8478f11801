"""Ready-made jobs over a folder of Parquet tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.byte_model import score_texts
from salesmart.llm.byte_pairs import encode_by_ranks
from salesmart.llm.encoding import encode_texts
from salesmart.llm.histogram_shards import shard_by_bytes
from salesmart.llm.quality import fit_quality, score_quality
from salesmart.llm.repeated_passages import remove_repeated_passages
from salesmart.llm.similar_documents import group_similar_documents
from salesmart.llm.similar_vectors import group_similar_vectors
from salesmart.llm.source_mix import mix_sources
from salesmart.llm.spelling_variants import count_words, word_forms
from salesmart.llm.token_alignment import align_texts, count_links, rate_links
from salesmart.llm.token_shards import read_token_shards, write_token_shards
from salesmart.llm.top_inner_products import top_inner_products
from salesmart.session import materialize, scratch_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of all documents written to binary shards and read back by document key."""
    folder = scratch_dir(spark, "token-shards")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    listed = materialize(write_token_shards(_documents(spark, data_dir), folder, _tokenizer("byte_bpe_50k.json")))
    found = read_token_shards(spark, folder, listed)
    return found.select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids of every document and of the text they decode to."""
    found = encode_texts(_documents(spark, data_dir).select("doc_id", "text"), _tokenizer("piece_bpe_32k.model"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the byte-level BPE ids of every document and of the bytes they decode to."""
    found = encode_by_ranks(_documents(spark, data_dir).select("doc_id", "text"), _tokenizer("byte_bpe_50k.tiktoken"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of two tokenizers correspond in every document, rated by how often they do in all of them."""
    files = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    aligned = align_texts(_documents(spark, data_dir).select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = materialize(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "same", "first", "second"))
    rated = rate_links(aligned, count_links(aligned, *files))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with their near words, and the frequent form that each is probably a variant of."""
    return word_forms(count_words(_documents(spark, data_dir)))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document."""
    return group_similar_documents(_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that also occur elsewhere."""
    kept = remove_repeated_passages(_documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal size in bytes."""
    placed = shard_by_bytes(_documents(spark, data_dir).select("doc_id", "text"), 8)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    mixed = mix_sources(_documents(spark, data_dir))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from trusted good ones outside the held-out fifth."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    scored = score_quality(docs, fit_quality(docs, good, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows with the largest inner product for every twentieth vector, in fixed-point numbers."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    fixed = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double")).otherwise(F.floor(64 * x.cast("double")).cast("double")))
    return top_inner_products(vectors.select("vec_id", fixed.alias("embedding")), F.col("vec_id") % 20 == 0)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal vectors among those of one label."""
    return group_similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a byte model of the corpus without its held-out fifth."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = score_texts(_documents(spark, data_dir), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
