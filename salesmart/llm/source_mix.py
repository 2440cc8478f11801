"""Mixing of sources to target weights in blocks of fixed length.

The words of a source, document after document, are cut into blocks. The mix
is a row of slots, one block each. How many slots a source gets follows from
its target; which output shard gets how many of them is a random draw without
replacement (multinomial counts given their totals), made by a pseudorandom
permutation of all slots. A second permutation, of the source's own blocks,
turns the source's n-th slot into a block, and starts anew when all blocks
have been used once. Permutations are computed per index ("swap or not"
shuffles), so nothing is sorted, and reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: A word with the white space before it, and the last one also with what follows.
_LAID_OUT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+\z)?"
#: Words of a block.
BLOCK = 64
#: A source appears at most so many times in the mix.
REPEATS = 3
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Parts of a source that are laid out independently.
PARTS = 1024
ROUNDS = 24
_SEGMENT = 10_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """Place of ``index`` in a pseudorandom permutation of 0 to ``size - 1``.

    In every round an index and its mirror image around a random point either
    swap or stay, which a hash of the larger of the two decides.
    """

    def step(x: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(F.lit("point"), turn, *seed), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, mirror), turn, *seed) % 2 == 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), step)


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: words of the source in the mix.

    Targets share the size of all sources by weight; none exceeds ``REPEATS``
    times its source, and what is cut off goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    everything = Window.partitionBy()
    # From the source that reaches its limit first: what is left for it and all later ones.
    earlier = Window.orderBy("reach", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    shares = (
        sizes.withColumn("weight", weight)
        .withColumn("reach", REPEATS * F.col("source_size") / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(REPEATS * F.sum("source_size").over(earlier), F.lit(0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))),
        )
        .withColumn("free", F.when(F.col("reach") >= F.col("level"), F.struct("reach", "level")))
        .withColumn("final", F.min("free").over(everything)["level"])
    )
    target = F.least(F.col("weight") * F.col("final"), REPEATS * F.col("source_size").cast("double"))
    return shares.select("source", "source_size", target.alias("target"))


def draw_slots(targets: DataFrame, shards: int, seed: int) -> DataFrame:
    """(shard, place, source, block) of every slot of the mix."""
    wanted = F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        targets.where("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK).cast("long"))
        .withColumn("slots", wanted)
        .withColumn("before", F.coalesce(F.sum("slots").over(before), F.lit(0)))
        .withColumn("all", F.sum("slots").over(Window.partitionBy()))
        .where("slots > 0")
    )
    segments = quotas.withColumn("low", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(_SEGMENT).cast("long"))))
    # These few rows expand to all slots, so adaptive execution must not put them together: their number of partitions is given.
    spread = segments.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "low")
    number = F.explode(F.sequence("low", F.least(F.col("low") + _SEGMENT, "slots") - 1)).alias("number")
    slots = spread.select("source", "blocks", "before", "all", number)
    turn = F.floor(F.col("number") / F.col("blocks"))
    place = permuted(F.col("before") + F.col("number"), F.col("all"), F.lit(seed))
    block = permuted(F.col("number") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source"), turn)
    return slots.select(
        F.floor(place * shards / F.col("all")).cast("int").alias("shard"), place.alias("place"), "source", block.alias("block")
    )


def _spans(sized: DataFrame) -> DataFrame:
    """``sized`` (id, source, size) with the place of each document's first word in its source."""
    parts = sized.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    totals = parts.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    earlier = Window.partitionBy("source", "part").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = parts.withColumn("within", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    found = laid.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    return found.select("id", "source", "size", (F.col("offset") + F.col("within")).alias("start"))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", shards: int = 64, seed: int = 1
) -> DataFrame:
    """One row per document: (id, size, source_size, target, taken, pieces).

    ``taken`` counts the document's words in the mix, repeats included.
    ``pieces`` lists its stretches of words as (first, words, at, slots), in
    order: ``first`` counts from 1, ``at`` is the number of words before the
    stretch in its block, and ``slots`` holds the (place, shard) of every slot
    that got the block. Null texts have no words; documents without a source
    form one of their own, the last in order. Rows that repeat an id are
    mixed as documents of their own.
    """
    sized = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    )
    targets = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    uses = draw_slots(targets, shards, seed).groupBy("source", "block").agg(
        F.count(F.lit(1)).alias("uses"), F.sort_array(F.collect_list(F.struct("place", "shard"))).alias("slots")
    )
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / BLOCK), F.floor((end - 1) / BLOCK))
    cut = _spans(sized.where("size > 0")).withColumn("block", F.explode(blocks)).alias("d")
    # Both sides grow with the corpus, so neither is broadcast, however well it packs.
    joined = cut.join(uses.alias("u").hint("merge"), F.col("d.source").eqNullSafe(F.col("u.source")) & (F.col("d.block") == F.col("u.block")), "left")
    first = F.greatest(F.col("start"), F.col("d.block") * BLOCK)
    words = F.least(end, (F.col("d.block") + 1) * BLOCK) - first
    # Columns of their own, so that a caller who only counts words does not gather the slots.
    stretches = joined.select(
        "id", "d.source", "size", "start", (first - F.col("start") + 1).alias("first"), words.alias("words"),
        (first - F.col("d.block") * BLOCK).alias("at"), F.coalesce("uses", F.lit(0)).alias("uses"), F.coalesce("slots", F.array()).alias("slots"),
    )
    taken = stretches.groupBy("id", "source", "size", "start").agg(
        F.sum(F.col("words") * F.col("uses")).alias("taken"), F.sort_array(F.collect_list(F.struct("first", "words", "at", "slots"))).alias("pieces")
    )
    empty = sized.where("size = 0").select("id", "source", "size", F.lit(0).cast("long").alias("taken"), F.array().cast(taken.schema["pieces"].dataType).alias("pieces"))
    every = taken.drop("start").unionByName(empty)
    known = targets.withColumnRenamed("source", "s")
    return every.join(known, F.col("source").eqNullSafe(F.col("s"))).select("id", "size", "source_size", "target", "taken", "pieces")


def mixed_documents(
    docs: DataFrame, text_col: str = "text", source_col: str = "source", shards: int = 64, seed: int = 1
) -> DataFrame:
    """The mix itself: a row for every stretch of a document in every slot.

    Rows have the columns of ``docs``, with the stretch as text in its layout,
    and ``shard``, ``place`` (number of the slot in the whole mix; those of a
    shard are consecutive), ``at`` (words before the stretch in its slot),
    ``starts`` and ``ends`` (whether the document starts or ends with it). Ordered by place and at, they
    are the mix, shard after shard. Input columns of these names are replaced.
    """
    docs = docs.drop("shard", "place", "at", "starts", "ends")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    key = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), key.alias("key"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    mixed = mix_sources(keyed, "key", "text", "source", shards, seed).where("taken > 0").select(F.col("id").alias("key"), "size", "pieces")
    # Equal rows have pieces of their own each, and one text that serves them all.
    used = keyed.select("key", "row", "text").dropDuplicates(["key"]).join(mixed, "key")

    def stretches(words: Column) -> Column:
        def in_slots(piece: Column) -> Column:
            cut = F.array_join(F.slice(words, piece["first"].cast("int"), piece["words"].cast("int")), "")
            text = F.when(piece["first"] > 1, F.regexp_replace(cut, "^ ", "")).otherwise(cut)
            ends = piece["first"] + piece["words"] > F.col("size")
            return F.transform(piece["slots"], lambda slot: F.struct(slot["shard"].alias("shard"), slot["place"].alias("place"), piece["at"].alias("at"), (piece["first"] == 1).alias("starts"), ends.alias("ends"), text.alias("text")))

        return F.flatten(F.transform("pieces", in_slots))

    # As the element of an array, the words are extracted once and not for every piece.
    words = F.array(F.regexp_extract_all("text", F.lit(_LAID_OUT), F.lit(0)))
    found = used.select("row", F.explode(F.flatten(F.transform(words, stretches))).alias("stretch"))
    columns = [F.col("stretch.text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns]
    return found.select(*columns, "stretch.shard", "stretch.place", "stretch.at", "stretch.starts", "stretch.ends")
