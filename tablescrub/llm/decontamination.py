"""Find and remove documents that hold benchmark passages.

Fixed masks each look at some of the words in a short window and ignore the others. They are
chosen so that, wherever the replaced words of a passage lie, some mask within the passage
looks at none of them: equal hashes under a mask therefore meet every passage. They align a
document with a benchmark item; the words along that alignment then decide. Where many items
share a phrase, some words around it must agree as well before documents and items are paired.
All steps are native expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.llm.tables import materialise, small_side
from tablescrub.sources.tables import read_table

#: A passage counts when of this many aligned words in a row (or of a whole shorter item)
#: at least this share agree.
WINDOW, SHARE = 13, 0.8

#: By the least size of an item, the word offsets that its masks look at; the others may differ.
#: Each set fits between as many replaced words as ``SHARE`` allows, at all of their places.
MASKS = {
    13: ((0, 1, 3, 6, 7),),
    10: ((0, 1, 2, 3), (0, 1, 2, 4)),
    8: ((0, 1, 2, 3),),
    5: ((0, 1, 2), (0, 1, 3)),
    4: ((0, 1, 2, 3),),
    3: ((0, 1, 2),),
    2: ((0, 1),),
    1: ((0,),),
}

#: A hash at more places of the benchmark than this is a common phrase.
COMMON = 16

#: Benchmark words that may be broadcast together.
BROADCAST_WORDS = 2_000_000


def neighbour_offsets() -> list[tuple[int, ...]]:
    """Offsets, from the start of the long mask, of words beside it of which some set agrees in every passage.

    A passage has ``WINDOW - span`` words beside the mask, and no more of them are replaced
    than ``SHARE`` allows, so one set of all the others agrees wherever the passage begins.
    """
    span, spare = MASKS[WINDOW][0][-1] + 1, int(WINDOW * (1 - SHARE) + 1e-9)
    beside = [[o for o in range(first, first + WINDOW) if not 0 <= o < span] for first in range(span - WINDOW, 1)]
    return sorted({group for offsets in beside for group in combinations(offsets, WINDOW - span - spare)})


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; punctuation and case never hide a passage."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def mask_hashes(texts: DataFrame, masks: list[tuple[int, ...]]) -> DataFrame:
    """(id, at, mask, hash) for every mask at every word of (id, words) where the whole mask fits."""
    offsets = sorted({o for mask in masks for o in mask})
    ahead = F.arrays_zip(*[F.slice("words", o + 1, F.size("words")).alias(f"w{o}") for o in offsets])
    # The mask itself, as bits, is hashed too: equal words under different masks do not meet.
    bits = lambda mask: F.lit(sum(1 << o for o in mask))
    hashes = [
        F.when(F.col(f"ahead.w{mask[-1]}").isNotNull(), F.struct(bits(mask).alias("mask"), F.xxhash64(bits(mask), *[F.col(f"ahead.w{o}") for o in mask]).alias("hash")))
        for mask in masks
    ]
    placed = texts.select("id", F.posexplode(ahead).alias("at", "ahead"))
    found = placed.select("id", "at", F.explode(F.array(*hashes)).alias("found") if len(hashes) > 1 else hashes[0].alias("found"))
    return found.where("found is not null").select("id", "at", "found.*")


def neighbour_keys(places: DataFrame) -> DataFrame:
    """(id, at, key) for every set of words around each of (id, words, at, hash)."""
    key = lambda n, group: F.when(
        reduce(Column.__and__, [F.get("words", F.col("at") + o).isNotNull() for o in group]),
        F.xxhash64("hash", F.lit(n), *[F.get("words", F.col("at") + o) for o in group]),
    )
    keys = F.array_compact(F.array(*[key(n, group) for n, group in enumerate(neighbour_offsets())]))
    return places.select("id", "at", F.explode(keys).alias("key"))


def agreement(doc: Column, item: Column, shift: Column, window: int) -> Column:
    """The most equal words in any ``window`` aligned words; word i of the item lies at i + shift."""
    equal = F.transform(item, lambda w, i: F.when((i + shift >= 0) & (F.get(doc, i + shift) == w), 1).otherwise(0))
    starts = F.sequence(F.lit(0), F.greatest(F.size(item) - window, F.lit(0)))
    return F.array_max(F.transform(starts, lambda s: F.aggregate(F.slice(equal, s + 1, window), F.lit(0), lambda a, b: a + b)))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, at, agreeing, compared) for every benchmark item met in a document.

    ``at`` is the word where the item begins in the document (negative if only its end is
    there), ``agreeing`` of ``compared`` words in a row are equal; the best alignment per
    pair is returned. Replaced words are tolerated, inserted ones split an overlap. Null or
    wordless texts match nothing, repeated rows and repeated items give one row per pair, and
    rows without an id take no part. The benchmark is broadcast only if its counted rows and
    words allow it.
    """
    items = materialise(
        benchmark.where("item_id is not null").select("item_id", words(F.col("text")).alias("item")).where(F.size("item") > 0).distinct(),
        "leak-items",
    )
    least = F.greatest(*[F.when(F.size("item") >= n, n).otherwise(0) for n in MASKS])
    sizes = sorted(r["least"] for r in items.select(least.alias("least")).distinct().collect())
    seeds = [mask_hashes(items.where(least == n).select(F.col("item_id").alias("id"), F.col("item").alias("words")), list(MASKS[n])) for n in sizes or [WINDOW]]
    seeds = reduce(DataFrame.union, seeds).select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "mask", "hash")
    seeds = materialise(seeds.distinct(), "leak-seeds")
    long_mask = sum(1 << o for o in MASKS[WINDOW][0])
    common = materialise(seeds.where(F.col("mask") == long_mask).groupBy("hash").count().where(F.col("count") > COMMON).select("hash"), "leak-phrases")
    # A common phrase is met once, not once per item that holds it.
    met_by = seeds.drop("mask").join(common, "hash", "left_anti").unionByName(common, allowMissingColumns=True)
    met_by = small_side(materialise(met_by, "leak-hashes"))
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    # Documents are hashed only under the masks of sizes that the benchmark has.
    masks = sorted({mask for n in sizes or [WINDOW] for mask in MASKS[n]})
    hashes = mask_hashes(texts.select(F.col("doc_id").alias("id"), words(F.col("text")).alias("words")), masks).withColumnRenamed("id", "doc_id")
    phrase = F.col("item_id").isNull()
    hits = hashes.join(met_by, "hash").select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"), F.when(phrase, F.col("at")).alias("at"), F.when(phrase, F.col("hash")).alias("hash")
    ).distinct()
    # One row per document meets the texts again, with all its alignments.
    met = materialise(hits, "leak-hits")
    doc_ids = small_side(materialise(met.select("doc_id").distinct(), "leak-documents"))
    suspects = materialise(
        texts.join(doc_ids, "doc_id", "left_semi").distinct().select("doc_id", words(F.col("text")).alias("w")), "leak-suspects"
    )
    if items.agg(F.coalesce(F.sum(F.size("item")), F.lit(0))).first()[0] <= BROADCAST_WORDS:
        items = F.broadcast(items)
    pairs = met.where(~phrase).select("doc_id", "item_id", "shift")
    if not common.isEmpty():
        in_items = seeds.join(common, "hash").join(items, "item_id").select(F.col("item_id").alias("id"), F.col("item").alias("words"), F.col("item_at").alias("at"), "hash")
        in_items = small_side(materialise(neighbour_keys(in_items).select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "key"), "leak-neighbours"))
        in_docs = met.where(phrase).select("doc_id", "at", "hash").join(suspects, "doc_id").select(F.col("doc_id").alias("id"), F.col("w").alias("words"), "at", "hash")
        around = neighbour_keys(in_docs).join(in_items, "key").select(F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        pairs = materialise(pairs.unionByName(around).distinct(), "leak-pairs")
    aligned = (
        pairs.join(items, "item_id")
        .join(suspects, "doc_id")
        .select("doc_id", "item_id", F.col("shift").alias("at"), agreement(F.col("w"), F.col("item"), F.col("shift"), WINDOW).alias("agreeing"),
                F.least(F.size("item"), F.lit(WINDOW)).alias("compared"))
        .where(F.col("agreeing") >= F.col("compared") * F.lit(SHARE))
    )
    best = F.max_by(F.struct("at", "agreeing", "compared"), F.struct(F.col("agreeing"), -F.col("at")))
    return aligned.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 8) -> DataFrame:
    """The documents in which no benchmark item is met, unchanged; rows without an id stay.

    Items of fewer than ``least_words`` words are names and everyday phrases that clean
    documents hold too, so they remove nothing; ``find_leaks`` reports them.
    """
    leaks = find_leaks(docs, benchmark.where(F.size(words(F.col("text"))) >= least_words))
    leaked = small_side(materialise(leaks.select("doc_id").distinct(), "leaked"))
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item met in a document."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
