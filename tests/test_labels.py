"""Label repair rules on small hand-built vocabularies."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablescrub.operators import labels as L
from tablescrub.operators import components
from tablescrub.operators.components import connected_components
from bruteforce import similar_pairs_bruteforce
from tablescrub.operators.similarity import similar_between, similar_pairs


def _table(spark, labels_with_counts):
    rows = []
    for label, n in labels_with_counts:
        rows += [(label,)] * n
    return spark.createDataFrame(rows, "label string")


def _corrections(spark, labels_with_counts, empty_difference="stem"):
    df = _table(spark, labels_with_counts)
    _, cmap = L.label_repair(df, "label", 2, empty_difference)
    return {r["original"]: (r["correctness"], r["rule"]) for r in cmap.collect()}


CASES = [
    # (labels x rows, expected correction for every member, rule)
    ([("BOARD OF CORRECTION", 5), ("BOARD OF CORRECTIONS", 2)], "BOARD OF CORRECTION", "frequency"),
    ([("BRONX COMMUNITY BOARD #1", 3), ("BRONX COMMUNITY BOARD #10", 4)], "BRONX COMMUNITY BOARD #1", "stem"),
    ([("WARD #1", 3), ("WARD #2", 1), ("WARD #10", 4)], "WARD #", "stem"),
    ([("CLARK", 2), ("CLERK", 2)], "CLERK", "frequency"),
    ([("POLICE", 9), ("POLICCE", 1)], "POLICCE", "stem"),
    ([("FIRE DEPT", 9), ("FIREDEPT", 1)], "FIREDEPT", "stem"),
    ([("Parks", 1), ("parks", 3)], "parks", "frequency"),
    ([("cold rod", 25), ("old rod", 39), ("red rod", 35), ("new rod", 25)], "old rod", "frequency"),
    ([("café", 3), ("cafe", 1)], "café", "frequency"),
]


@pytest.mark.parametrize("members,expected,rule", CASES)
def test_correction_rules(spark, members, expected, rule):
    got = _corrections(spark, members)
    assert set(got) == {m for m, _ in members}
    assert all(v == (expected, rule) for v in got.values()), got


def test_empty_difference_can_use_frequency(spark):
    got = _corrections(spark, [("POLICE", 9), ("POLICCE", 1)], empty_difference="frequency")
    assert got == {"POLICE": ("POLICE", "frequency"), "POLICCE": ("POLICE", "frequency")}


def test_null_and_unpaired_labels_get_no_correction(spark):
    df = _table(spark, [(None, 2), ("SANITATION", 4)])
    counts, cmap = L.label_repair(df, "label")
    assert sorted((r["value"], r["count"]) for r in counts.collect() if r["value"]) == [("SANITATION", 4)]
    assert counts.count() == 2
    assert cmap.count() == 0
    assert cmap.columns == ["original", "correctness", "count", "rule"]


def test_differences_mark_non_letters(spark):
    df = _table(spark, [("A&B", 1), ("AB", 1), ("DÉPT", 1), ("DEPT", 1), ("X Y", 1), ("X Y", 1)])
    counts = L.value_counts(df, "label")
    members = L.cluster_members(L.label_clusters(L.similar_pairs(counts)), counts)
    diffs = {r["cluster"]: (r["differing"], r["letters_only"]) for r in L.cluster_differences(members).collect()}
    assert diffs["A&B"] == ("&", False)
    assert diffs["DEPT"] == ("EÉ", True)
    assert diffs["X Y"] == ("  ", False)


def test_neighbours_include_the_label(spark):
    counts = L.value_counts(_table(spark, [("AB", 1), ("ABC", 1), ("XYZQ", 1)]), "label")
    got = {r["value"]: r["neighbours"] for r in L.neighbours(L.similar_pairs(counts)).collect()}
    assert got == {"AB": ["AB", "ABC"], "ABC": ["AB", "ABC"]}


def test_apply_corrections_keeps_rows_and_is_idempotent(spark):
    df = _table(spark, [("BOARD OF CORRECTION", 5), ("BOARD OF CORRECTIONS", 2), (None, 1), ("WARD #1", 1), ("WARD #2", 1)])
    _, cmap = L.label_repair(df, "label")
    once = L.apply_corrections(df, "label", cmap)
    twice = L.apply_corrections(once, "label", cmap)
    assert once.count() == df.count()
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    values = {r["label"] for r in once.collect()}
    assert "BOARD OF CORRECTIONS" not in values and "WARD #1" in values and None in values


def _pairs_set(df):
    return {(r["search_name"], r["map_name"], r["levenshtein"]) for r in df.collect()}


def test_similarity_matches_bruteforce_on_binary_strings(spark):
    # Every binary string of length 0 to 6: many short labels and empty segments.
    words = ["".join(p) for n in range(0, 7) for p in itertools.product("ab", repeat=n)]
    df = spark.createDataFrame([(w,) for w in words], "value string")
    assert _pairs_set(similar_pairs(df)) == _pairs_set(similar_pairs_bruteforce(df))


def test_similarity_with_salted_hot_keys(spark):
    # A shared prefix puts every label's first segment on one key; salting must keep all pairs.
    words = [f"CUSTOMER#{i:04d}" for i in range(300)]
    df = spark.createDataFrame([(w,) for w in words], "value string")
    assert _pairs_set(similar_pairs(df, hot_key_rows=10)) == _pairs_set(similar_pairs_bruteforce(df))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="abcé #1", min_size=0, max_size=9), min_size=1, max_size=40))
def test_similarity_property(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "value string")
    assert _pairs_set(similar_pairs(df)) == _pairs_set(similar_pairs_bruteforce(df))


def _components(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    return {r["node"]: r["component"] for r in connected_components(df).collect()}


def test_components_documented_example(spark):
    got = _components(spark, [("A", "B"), ("B", "C"), ("E", "F"), ("F", "G")])
    assert got == {"A": "A", "B": "A", "C": "A", "E": "E", "F": "E", "G": "E"}


def test_components_bridge_merges(spark):
    got = _components(spark, [("A", "B"), ("C", "D"), ("B", "C")])
    assert set(got.values()) == {"A"}


def test_components_long_chain(spark):
    nodes = [f"n{i:03d}" for i in range(200)]
    # Shuffle the chain's naming so the smallest node sits in the middle.
    order = nodes[100:] + nodes[:100]
    edges = [(order[i], order[i + 1]) for i in range(199)]
    got = _components(spark, edges)
    assert len(got) == 200 and set(got.values()) == {"n000"}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40))
def test_components_match_union_find(spark, pairs):
    edges = [(f"v{a:02d}", f"v{b:02d}") for a, b in pairs if a != b]
    if not edges:
        return
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {n: find(n) for e in edges for n in e}
    assert _components(spark, edges) == expected


def test_components_divide_hubs(spark, monkeypatch):
    """A hub's edges are spread over many tasks, and the components stay the same."""
    monkeypatch.setattr(components, "FEW_EDGES", 10)
    monkeypatch.setattr(components, "HUB", 100)
    edges = [(0, i) for i in range(1, 4000)] + [(i, 9000) for i in range(4001, 6000)] + [(9000, 9001), (9001, 3999), (7000, 7001)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == {n: 7000 if 7000 <= n <= 7001 else 0 for e in edges for n in e}
    monkeypatch.setattr(components, "HUB", 10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = components.with_smallest(df, "src", "dst", few=False).where("src = 0 and m = 1")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # Without the division one partition would hold all edges of the hub.
    assert sum(sizes) == 3999 and max(sizes) < 1500


def test_join_of_two_vocabularies_matches_all_pairs(spark):
    words = ["".join(p) for n in range(0, 6) for p in itertools.product("ab", repeat=n)]
    new, known = words[::3] + [None, "ab"], words[1::2] + ["ab", "ab"]
    frame = lambda values: spark.createDataFrame([(w,) for w in values], "value string")
    every = {(r["search_name"], r["map_name"], r["levenshtein"]) for r in similar_pairs_bruteforce(frame(words)).collect()}
    got = similar_between(frame(new), frame(known), hot_key_rows=5).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == {p for p in every if p[0] in new and p[1] in known}
