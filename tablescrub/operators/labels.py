"""Label repair: find variant spellings of a text column and propose one per cluster.

Stages, each a DataFrame function:

1. ``value_counts``: rows per distinct label (NULL is a label of its own here).
2. ``similar_pairs``: ordered pairs of labels within the edit-distance threshold.
3. ``neighbours``: each label with every label similar to it.
4. ``label_clusters``: connected components of similarity, named by the smallest member.
5. ``cluster_members``: clustered labels with their row counts.
6. ``cluster_differences``: characters present in some but not every member, and
   whether they are all letters.
7. ``most_frequent`` / ``shared_stem``: the proposed spelling for letter-only and for
   other clusters.
8. ``correction_map``: every clustered label with its replacement, count and rule.
9. ``apply_corrections``: rewrite a table's column with chosen rules.

Labels compare exactly: case, spaces and code points matter and nothing is trimmed.
A label similar to no other label belongs to no cluster and gets no correction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.functions.text import characters, letters_only, quote_ident
from tablescrub.operators.components import connected_components
from tablescrub.operators.similarity import similar_pairs as _similar_pairs
from tablescrub.session import broadcast_if_small, cut_lineage

RULE_FREQUENCY = "frequency"
RULE_STEM = "stem"


def _b(by: Sequence[str]) -> list:
    return [F.col(quote_ident(b)) for b in by]


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., value, count): rows per distinct value of ``column``, NULL included as one value."""
    return df.groupBy(*_b(by), F.col(quote_ident(column)).alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )


def similar_pairs(
    counts: DataFrame, max_distance: int = 2, column: str = "value", by: Sequence[str] = ()
) -> DataFrame:
    """(by..., search_name, map_name, levenshtein) for labels 1 to ``max_distance`` edits apart.

    ``counts`` is a value-count table, so each label appears once per group.
    """
    return _similar_pairs(counts, column=column, max_distance=max_distance, by=by, distinct_input=True)


def neighbours(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., value, neighbours): the label and all labels similar to it, sorted, each once."""
    return pairs.groupBy(*_b(by), F.col("search_name").alias("value")).agg(
        F.array_sort(F.array_union(F.array(F.col("search_name")), F.collect_set("map_name"))).alias(
            "neighbours"
        )
    )


def label_clusters(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., value, cluster): transitively similar labels share a cluster named by its
    smallest member. With ``by``, clusters never span two groups."""
    if not by:
        comp = connected_components(pairs, "search_name", "map_name")
        return comp.select(F.col("node").alias("value"), F.col("component").alias("cluster"))
    src = F.struct(*_b(by), F.col("search_name").alias("__label")).alias("src")
    dst = F.struct(*_b(by), F.col("map_name").alias("__label")).alias("dst")
    comp = connected_components(pairs.select(src, dst), "src", "dst")
    return comp.select(
        *[F.col("node")[b].alias(b) for b in by],
        F.col("node.__label").alias("value"),
        F.col("component.__label").alias("cluster"),
    )


def cluster_members(clusters: DataFrame, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., value, cluster, count) for every clustered label."""
    keys = list(by) + ["value"]
    return clusters.join(counts.where(F.col("value").isNotNull()), keys, "inner").select(
        *_b(by), "value", "cluster", F.col("count").cast("long").alias("count")
    )


def cluster_differences(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., cluster, size, differing, letters_only) per cluster.

    A member is reduced to its set of code points; ``differing`` lists the code points
    found in some member but not in all, once each, in ascending order ('' when none).
    ``letters_only`` holds when that list is non-empty and made only of letters.
    """
    keys = list(by) + ["cluster"]
    kcols = _b(keys)
    sizes = members.groupBy(*kcols).agg(F.count(F.lit(1)).alias("size"))
    chars = members.select(*kcols, F.explode(F.array_distinct(characters("value"))).alias("ch"))
    per_char = chars.groupBy(*kcols, "ch").agg(F.count(F.lit(1)).alias("holders"))
    diff = (
        per_char.join(sizes, keys)
        .where(F.col("holders") < F.col("size"))
        .groupBy(*kcols)
        .agg(F.array_join(F.array_sort(F.collect_list("ch")), "").alias("differing"))
    )
    out = sizes.join(diff, keys, "left").select(
        *kcols,
        F.col("size").cast("long").alias("size"),
        F.coalesce(F.col("differing"), F.lit("")).alias("differing"),
    )
    return out.withColumn("letters_only", letters_only(F.col("differing")))


def most_frequent(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., cluster, spelling, count): the member with the most rows, ties to the greatest label."""
    best = members.groupBy(*_b(by), "cluster").agg(
        F.max(F.struct(F.col("count"), F.col("value"))).alias("best")
    )
    return best.select(
        *_b(by), "cluster", F.col("best.value").alias("spelling"), F.col("best.count").alias("count")
    )


def _stem() -> Column:
    # The cluster is named by its smallest member, so the stem starts from the name.
    return F.expr("translate(cluster, differing, '')")


def shared_stem(differences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., cluster, differing, stem): the smallest member with every differing character
    deleted. The stem need not be an existing label: '#1', '#2' and '#10' all lose digits."""
    return differences.select(*_b(by), "cluster", "differing", _stem().alias("stem"))


def correction_map(
    members: DataFrame,
    differences: DataFrame,
    empty_difference: str = RULE_STEM,
    by: Sequence[str] = (),
) -> DataFrame:
    """(by..., original, correctness, count, rule) for every clustered label.

    Letter-only clusters use the most frequent member (rule 'frequency'); the others use
    the stem (rule 'stem'). A cluster whose members share every character (a doubled or
    swapped letter) follows ``empty_difference``: 'stem' or 'frequency'.
    """
    if empty_difference not in (RULE_STEM, RULE_FREQUENCY):
        raise ValueError("empty_difference must be 'stem' or 'frequency'")
    keys = list(by) + ["cluster"]
    use_freq = F.col("letters_only")
    if empty_difference == RULE_FREQUENCY:
        use_freq = use_freq | (F.col("differing") == "")
    rules = differences.select(
        *_b(keys),
        F.when(use_freq, F.lit(RULE_FREQUENCY)).otherwise(F.lit(RULE_STEM)).alias("rule"),
        _stem().alias("stem"),
    )
    freq = most_frequent(members, by).select(*_b(keys), "spelling")
    per_cluster = rules.join(freq, keys).select(
        *_b(keys),
        "rule",
        F.when(F.col("rule") == RULE_FREQUENCY, F.col("spelling")).otherwise(F.col("stem")).alias("correctness"),
    )
    return members.join(per_cluster, keys).select(
        *_b(by),
        F.col("value").alias("original"),
        "correctness",
        F.col("count").cast("long").alias("count"),
        "rule",
    )


def label_repair(
    df: DataFrame,
    column: str,
    max_distance: int = 2,
    empty_difference: str = RULE_STEM,
) -> tuple[DataFrame, DataFrame]:
    """The whole chain for one column: returns (distribution, correction map).

    The distribution is checkpointed: it feeds both the similarity join and the counts,
    and at scale it is the only stage that reads the whole table.
    """
    counts = cut_lineage(value_counts(df, column))
    pairs = similar_pairs(counts, max_distance)
    clusters = label_clusters(pairs)
    members = cut_lineage(cluster_members(clusters, counts), reuse_input=False)
    diffs = cluster_differences(members)
    return counts, correction_map(members, diffs, empty_difference)


def apply_corrections(
    df: DataFrame,
    column: str,
    corrections: DataFrame,
    rules: Sequence[str] = (RULE_FREQUENCY,),
) -> DataFrame:
    """Replace values of ``column`` equal to an ``original`` by its ``correctness``.

    Only corrections whose rule is in ``rules`` apply; stem corrections merge numbered
    entities, so they are opt-in. Every row is kept and the column order is unchanged.
    The map has one row per label: it is written, counted, and broadcast if it is small, so
    that a label with a tenth of the rows is not gathered in one task.
    """
    mapping = corrections.where(F.col("rule").isin(list(rules)) & (F.col("original") != F.col("correctness"))).select(
        F.col("original").alias("__orig"), F.col("correctness").alias("__corr")
    )
    mapping = broadcast_if_small(cut_lineage(mapping, reuse_input=False))
    joined = df.join(mapping, df[quote_ident(column)] == mapping["__orig"], "left")
    fixed = F.coalesce(F.col("__corr"), F.col(quote_ident(column))).alias(column)
    return joined.select(*[fixed if c == column else F.col(quote_ident(c)) for c in df.columns])
