"""Mix the documents of several sources to target weights.

Every document gets a pseudo-random 64-bit key from its id and text. Within a source the
leading bits of the key form consecutive ranges; word totals per range and their prefix
sums find the one range in which the source's budget runs out, and only the documents of
that range are sorted to find the exact cut. Texts are read once and never shuffled, and a
source that holds most of the rows is summed before any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescrub.llm.tables import materialise, small_side
from tablescrub.sources.tables import read_table

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"

#: Leading key bits that number the ranges of one source.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, by code point with null last, the weights in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The mix takes ``share`` times all words, divided by weight. No target exceeds
    ``max_epochs`` times its source; what a full source leaves goes to the others by weight,
    until none is above. That fixed point is min(cap, weight * level) for one level: sources
    fill up in order of cap per weight, so running sums in that order give the level.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    # Sources that fill up at one level need an order of their own: a number that no two share.
    order = Window.orderBy("turn")
    levels = (
        sources.withColumn("cap", cap)
        .withColumn("turn", F.row_number().over(Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("capped", F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("budget") - F.coalesce("capped", F.lit(0.0))) / F.col("open"))
        # The first source whose fill level is not reached ends the filling; its level holds.
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("turn", "level"))).over(everything)["level"])
    )
    return levels.select(
        "source", "source_size", "weight",
        F.coalesce(F.least("cap", F.col("weight") * F.col("level")), "cap").alias("target"),
    )


def renamed(docs: DataFrame, taken: set[str]) -> DataFrame:
    """The rows with every column whose name, in any case, is taken called <name>_before."""
    names = []
    for c in docs.columns:
        while c.lower() in taken | {n.lower() for n in names}:
            c += "_before"
        names.append(c)
    return docs.toDF(*names)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_epochs: float = 2.0,
) -> DataFrame:
    """Add size, source_size, target and taken to every row of ``docs``.

    ``docs`` needs doc_id, text and source; other columns pass through. ``taken`` counts the
    words that the mix takes from the row: whole passes over the source, then the documents
    with the smallest keys until the budget is met, the last one in part. Equal rows have
    equal keys and share a cut evenly. Null and empty texts have size 0 and give nothing; a
    null source is a source of its own; an empty table gives an empty result. The keys
    depend on the rows alone, so a rerun takes the same words. Columns of ``docs`` that have
    the name of an added one are kept as <name>_before.
    """
    docs = renamed(docs, {"size", "source_size", "target", "taken", "mix_row", "mix_source", "epochs", "cut_key", "part"})
    narrow = materialise(
        docs.select(
            F.col("source"),
            F.xxhash64("doc_id", "text").alias("key"),
            word_count(F.col("text")).alias("size"),
        ),
        "mix-sizes",
    )
    span = F.shiftrightunsigned("key", 64 - RANGE_BITS)
    ranges = materialise(
        narrow.groupBy("source", span.alias("span")).agg(F.sum("size").alias("words")), "mix-ranges"
    )
    sources = cyclic_weights(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    targets = materialise(source_targets(sources, share, max_epochs), "mix-targets")

    budget, whole = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    budgets = targets.withColumn("epochs", F.floor(budget / whole).cast("long")).withColumn("rest", budget % whole)

    def cut(parts: DataFrame, by: str, rest: str, within: list[str]) -> DataFrame:
        """The first part, by ``by``, at whose end the running sum exceeds the rest."""
        upto = Window.partitionBy(*within).orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
        return parts.withColumn("upto", F.sum("words").over(upto)).where(
            (F.col("upto") > F.col(rest)) & (F.col("upto") - F.col("words") <= F.col(rest))
        )

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    b = F.broadcast(budgets.select("source", "rest")) if targets.count() <= 100_000 else budgets.select("source", "rest")
    in_range = cut(ranges.join(b, same(ranges, b)).select(ranges["*"], "rest"), "span", "rest", ["source"]).select(
        "source", "span", (F.col("rest") - F.col("upto") + F.col("words")).alias("left")
    )
    in_range = small_side(materialise(in_range, "mix-cut-ranges"), 100_000)
    near = narrow.withColumn("span", span)
    near = near.join(in_range, same(near, in_range) & (near["span"] == in_range["span"])).select(near["source"], "key", "size", "left")
    keys = near.groupBy("source", "key", "left").agg(F.sum("size").alias("words"))
    cuts = cut(keys, "key", "left", ["source"]).select(
        F.col("source").alias("cut_source"), F.col("key").alias("cut_key"),
        ((F.col("left") - F.col("upto") + F.col("words")) / F.col("words")).alias("part"),
    )
    plan = budgets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("source").alias("mix_source"), "source_size", "target", "epochs", "cut_key", "part"
    )
    plan = small_side(materialise(plan, "mix-plan"), 100_000)

    # Keys compare as unsigned numbers: flipping the sign bit gives that order.
    flip = lambda c: c.bitwiseXOR(F.lit(-(2**63)))
    keyed = docs.withColumn("mix_row", F.struct(F.xxhash64("doc_id", "text").alias("key"), word_count(F.col("text")).alias("size")))
    key, size = F.col("mix_row.key"), F.col("mix_row.size")
    extra = (
        F.when(plan["cut_key"].isNull(), F.lit(0))
        .when(flip(key) < flip(plan["cut_key"]), size)
        .when(key == plan["cut_key"], F.floor(size * plan["part"] + F.lit(1e-6)))
        .otherwise(F.lit(0))
    )
    joined = keyed.join(plan, docs["source"].eqNullSafe(plan["mix_source"]))
    return joined.select(
        *[docs[c] for c in docs.columns],
        size.alias("size"), plan["source_size"], plan["target"],
        (plan["epochs"] * size + extra).cast("long").alias("taken"),
    )


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """Write the mix out: one row per copy of a document, the last copy cut to the words taken.

    ``copy`` numbers the copies; a column that has this name already is kept as copy_before.
    """
    mixed = renamed(mixed, {"copy"})
    whole = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(F.lit(0)).cast("int")
    copies = mixed.where(F.col("taken") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), whole)))
    words = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    pieces = F.regexp_extract_all("text", F.lit(rf"(?s)[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return copies.withColumn("text", F.when(words < F.col("size"), F.array_join(F.slice(pieces, 1, words), "")).otherwise(F.col("text")))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
