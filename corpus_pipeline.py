"""From raw documents to training tokens, in stages that build on each other.

Each stage takes (spark, docs, data_dir) and returns documents; the last one
returns token ids. ``run`` writes what a stage returns as Parquet and gives the
written table to the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.encoding import encode_texts
from salesmart.llm.quality import fit_quality, score_quality
from salesmart.llm.repeated_passages import remove_repeated_passages
from salesmart.llm.similar_documents import group_similar_documents
from salesmart.llm.source_mix import mixed_documents
from salesmart.session import materialize

#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, does not reject."""
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    scored = score_quality(docs, fit_quality(docs, good, F.lit(True)))
    return scored.where(F.col("score") >= LEAST_QUALITY).drop("score")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number of each row's own, in the order of ``doc_id`` (rows without one last).

    Ids that are all different are such numbers already. Otherwise the numbered
    rows are written, as a second evaluation could number them differently.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    # The second column spreads rows that share an id over several tasks.
    order = [F.col("doc_id").asc_nulls_last(), F.col("_place")]
    placed = docs.withColumn("_place", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(placed.withColumn("_row", F.monotonically_increasing_id()).drop("_place"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies, one with the smallest id, and all that have none.

    Every row is a document of its own, also if it shares its id or has none:
    of a document delivered twice one row stays, and different texts under one
    id both stay.
    """
    numbered = _numbered(docs)
    groups = group_similar_documents(numbered, "_row")
    copies = groups.where("_row != component_id").select("_row")
    return numbered.join(copies, "_row", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that also occur elsewhere; the others keep their layout."""
    kept = remove_repeated_passages(docs, keep_layout=True)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' words in blocks, each source as often as its weight asks for, in the order of the mix and its shards."""
    mixed = mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))
    return mixed.repartitionByRange("place", "at").sortWithinPartitions("place", "at")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every stretch of the mix, with an end id where its document ends.

    The ids of a document's stretches are together those of the document. The
    model adds a space before every text, which is the one that a stretch was cut
    at. A stretch that goes on with other white space gets a line feed in
    front, and what the model makes of the two is cut off again. Null and empty texts have no stretches.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    goes_on = ~F.col("starts") & F.col("text").rlike("^[\\t-\\r]")
    docs = docs.withColumn("skipped", F.when(goes_on, 2).otherwise(0)).withColumn("text", F.when(goes_on, F.concat(F.lit("\n"), "text")).otherwise(F.col("text")))
    ids = F.slice("ids", F.col("skipped") + 1, F.size("ids") - F.col("skipped") - F.when(F.col("ends"), 0).otherwise(1))
    return encode_texts(docs, model_file).withColumn("ids", ids).withColumn("n_tokens", F.size("ids").cast("long")).drop("decoded", "skipped")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
