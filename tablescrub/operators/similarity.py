"""Edit-distance similarity join without comparing every pair of labels.

Partition-based candidate generation: a label of length l is cut into d + 1 segments
(segment i covers positions floor(i*l/(d+1)) to floor((i+1)*l/(d+1))). If two labels are
within d edits, at least one segment of the shorter one survives intact and appears in
the longer one shifted by at most d positions (Li et al., Pass-Join, PVLDB 2011). So:

* index every label by (length, segment number, segment text);
* every label probes the lengths from its own minus d up to its own (in a join of two
  tables, up to its own plus d), taking for each segment the substrings at the allowed shifts;
* an equi-join on (length, segment number, text) yields candidate pairs, which are
  verified with Spark's banded ``levenshtein(a, b, d)`` (-1 above the threshold).

The work follows the vocabulary, not the row count. Labels sharing a long prefix share
their first segment, which would put all of their candidates on one join key; keys with
more than ``hot_key_rows`` indexed labels are salted so those candidates spread over
many tasks. No pair is skipped, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.functions.text import quote_ident
from tablescrub.session import broadcast_if_small, cut_lineage


def _shift_combos(d: int, differences: range) -> list[tuple[int, int, int]]:
    """(length difference, segment, shift) triples that can hold an intact segment.

    The edits before an intact segment move it by ``shift``; those after it account for
    the rest of the length difference, so |shift| + |difference - shift| <= d.
    """
    combos = []
    for diff in differences:
        for seg in range(d + 1):
            for shift in range(-d, d + 1):
                if abs(shift) + abs(diff - shift) <= d:
                    combos.append((diff, seg, shift))
    return combos


def _segment_bounds(length, seg, parts: int):
    start = F.floor(seg * length / F.lit(parts)).cast("int")
    end = F.floor((seg + 1) * length / F.lit(parts)).cast("int")
    return start, end - start


def _vocabulary(labels: DataFrame, column: str, by: Sequence[str], distinct_input: bool) -> DataFrame:
    vocab = labels.select(*[F.col(quote_ident(b)) for b in by], F.col(quote_ident(column)).alias("s")).where(F.col("s").isNotNull())
    return (vocab if distinct_input else vocab.distinct()).withColumn("len", F.char_length("s"))


def _matches(
    indexed: DataFrame, probing: DataFrame, d: int, differences: range, by: Sequence[str], hot_key_rows: int
) -> DataFrame:
    """(by..., a, b, levenshtein): indexed labels a and probing labels b at most d edits apart.

    ``differences`` are the lengths of b minus those of a to look at. A pair can come several times.
    """
    if d < 1:
        raise ValueError("max_distance must be at least 1")
    parts = d + 1
    by = list(by)
    bcols = [F.col(quote_ident(b)) for b in by]
    seg_ids = F.explode(F.sequence(F.lit(0), F.lit(d))).alias("seg")
    index = indexed.select(*bcols, "s", "len", seg_ids)
    start, seg_len = _segment_bounds(F.col("len"), F.col("seg"), parts)
    index = index.select(
        *bcols,
        F.col("s").alias("a"),
        F.col("len"),
        F.col("seg"),
        F.col("s").substr(start + 1, seg_len).alias("key"),
    )

    combos = F.array(
        *[
            F.struct(F.lit(diff).alias("diff"), F.lit(seg).alias("seg"), F.lit(shift).alias("shift"))
            for diff, seg, shift in _shift_combos(d, differences)
        ]
    )
    probe = probing.select(*bcols, "s", F.col("len").alias("plen"), F.inline(combos))
    probe = probe.withColumn("len", F.col("plen") - F.col("diff")).where(F.col("len") >= 0)
    p_start, p_len = _segment_bounds(F.col("len"), F.col("seg"), parts)
    probe = probe.withColumn("pos", p_start + F.col("shift")).withColumn("klen", p_len)
    probe = probe.where((F.col("pos") >= 0) & (F.col("pos") + F.col("klen") <= F.col("plen")))
    probe = probe.select(
        *bcols,
        F.col("s").alias("b"),
        "len",
        "seg",
        F.col("s").substr(F.col("pos") + 1, F.col("klen")).alias("key"),
    )

    # Salt keys shared by many indexed labels so their candidates spread over tasks.
    join_keys = by + ["len", "seg", "key"]
    hot = cut_lineage(
        index.groupBy(*join_keys)
        .agg(F.count(F.lit(1)).alias("kc"))
        .where(F.col("kc") > hot_key_rows)
        .select(*join_keys, F.ceil(F.col("kc") / F.lit(hot_key_rows)).cast("int").alias("nsalt")),
        reuse_input=False,
    )
    hot = broadcast_if_small(hot, 100_000)
    index_s = index.join(hot, join_keys, "left").withColumn(
        "salt",
        F.when(F.col("nsalt").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("a"), F.col("nsalt")).cast("int")),
    ).drop("nsalt")
    probe_s = probe.join(hot, join_keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("nsalt"), F.lit(1)) - 1))
    ).drop("nsalt")

    cand = index_s.join(probe_s, join_keys + ["salt"]).where(F.col("a") != F.col("b")).select(*bcols, "a", "b")
    # Only true pairs go on; most candidates fail the check.
    return cand.withColumn("levenshtein", F.levenshtein("a", "b", d).cast("int")).where(
        (F.col("levenshtein") >= 1) & (F.col("levenshtein") <= d)
    )


def similar_pairs(
    labels: DataFrame,
    column: str = "value",
    max_distance: int = 2,
    hot_key_rows: int = 2000,
    by: Sequence[str] = (),
    distinct_input: bool = False,
) -> DataFrame:
    """Ordered pairs of different labels within ``max_distance`` edits, both directions.

    ``labels`` holds the strings in ``column``; NULLs are ignored and repeats removed.
    Distance counts single-code-point inserts, deletes and substitutions. With ``by``,
    labels pair only within equal values of those columns (e.g. one vocabulary per
    source column). Returns (by..., search_name, map_name, levenshtein).
    """
    d = int(max_distance)
    vocab = _vocabulary(labels, column, by, distinct_input)
    found = _matches(vocab, vocab, d, range(d + 1), by, hot_key_rows)
    bcols = [F.col(quote_ident(b)) for b in by]
    # Labels of equal length meet from both sides.
    verified = found.select(*bcols, F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y"), "levenshtein").distinct()
    forward = verified.select(*bcols, F.col("x").alias("search_name"), F.col("y").alias("map_name"), "levenshtein")
    backward = verified.select(*bcols, F.col("y").alias("search_name"), F.col("x").alias("map_name"), "levenshtein")
    return forward.unionByName(backward)


def similar_between(
    new: DataFrame,
    known: DataFrame,
    column: str = "value",
    max_distance: int = 2,
    hot_key_rows: int = 2000,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pairs of a new and a different known label within ``max_distance`` edits of each other.

    Both tables hold strings in ``column``; NULLs are ignored and repeats removed. Known labels
    never meet each other, so the work follows the new ones. A label that both tables hold
    pairs with the others of the other table. Returns (by..., search_name, map_name,
    levenshtein) with the new label first.
    """
    d = int(max_distance)
    known, new = (_vocabulary(side, column, by, distinct_input=False) for side in (known, new))
    found = _matches(known, new, d, range(-d, d + 1), by, hot_key_rows)
    return found.select(*[F.col(quote_ident(b)) for b in by], F.col("b").alias("search_name"), F.col("a").alias("map_name"), "levenshtein").distinct()
