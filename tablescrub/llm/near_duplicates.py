"""Group documents whose word shingles nearly agree.

Every text becomes a set of hashed shingles. MinHash samples of the set form bands: documents
that agree on a band meet in a bucket. The samples are also folded into an odd sketch, a
bitmap in which each sample flips one bit; the set bits of two sketches' XOR estimate the
similarity of the sets sharply where it is high. Pairs that pass are confirmed on their full
sets. Equal sets are one node from the start, and buckets are linked through one member
first, so large groups of copies cost one pair per copy and not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.llm.hashing import mix, text_chunks, word_hashes
from tablescrub.llm.tables import materialise, small_side
from tablescrub.operators.components import connected_components
from tablescrub.sources.tables import read_table

#: Bands of MinHash samples. Two sets of similarity 0.8 share one of them with probability 1 - 3e-6.
BANDS, PER_BAND = 32, 5

#: Bits of an odd sketch, and how far below the threshold an estimate may lie (over four standard deviations).
SKETCH_BITS, MARGIN = 512, 0.2

#: Members of a bucket, and shingles they hold, that are compared at a time; a larger bucket is divided among tasks.
TILE, TILE_SHINGLES = 4_000, 4_000_000

SKETCHES = "doc_id long, n_shingles long, low long, high long, bands array<long>, sketch array<long>"
_SALTS = np.random.default_rng(7).integers(1, 2**63, BANDS * PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of each text; a shorter text is one shingle as a whole."""
    hashes, first = word_hashes(data, offsets)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled += hashes[k : k + len(rolled)] * _MULTIPLIERS[k]
    rolled = mix(rolled)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            own = np.sort(rolled[a : b - words + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            yield mix(np.array([np.sum(hashes[a:b] * _MULTIPLIERS[32 : 32 + b - a]) + np.uint64(b - a)], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def _list(values: np.ndarray, width: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, len(values) * width + 1, width, dtype=np.int32), np.ascontiguousarray(values).reshape(-1).view(np.int64))


def sketch_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints (2 numbers), band hashes and odd sketches of non-empty sets."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    fingerprints = np.stack([np.add.reduceat(mix(flat), starts), np.add.reduceat(mix(flat ^ np.uint64(0x5555)), starts)], 1)
    samples = np.empty((len(sets), len(_SALTS)), np.uint64)
    buffer = np.empty_like(flat)
    for k, salt in enumerate(_SALTS):
        np.multiply(flat, salt, out=buffer)
        samples[:, k] = np.minimum.reduceat(buffer, starts)
    keyed = mix(samples + np.arange(len(_SALTS), dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
    bands = mix(np.add.reduce(keyed.reshape(len(sets), BANDS, PER_BAND) * _MULTIPLIERS[:PER_BAND], 2))
    flips = np.zeros((len(sets), SKETCH_BITS), np.uint8)
    np.bitwise_xor.at(flips, (np.repeat(np.arange(len(sets)), len(_SALTS)), (keyed % np.uint64(SKETCH_BITS)).astype(np.int64).reshape(-1)), 1)
    return fingerprints, bands, np.packbits(flips, 1).view(np.uint64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Set size, fingerprint, bands and odd sketch of every row of (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text"):
                sets = list(shingle_sets(data, offsets, words))
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                marks = np.zeros((len(sets), 2), np.uint64)
                bands, odd = np.zeros((len(sets), BANDS), np.uint64), np.zeros((len(sets), SKETCH_BITS // 64), np.uint64)
                if len(full):
                    marks[full], bands[full], odd[full] = sketch_sets([sets[i] for i in full])
                low, high = (pa.array(np.ascontiguousarray(marks[:, k]).view(np.int64)) for k in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(sizes), low, high, _list(bands, BANDS), _list(odd, SKETCH_BITS // 64)],
                    ["doc_id", "n_shingles", "low", "high", "bands", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, SKETCHES)


def _most_differing(percent: int) -> int:
    """Differing sketch bits up to which two sets may reach the similarity."""
    return math.floor(SKETCH_BITS / 2 * (1 - math.exp(-4 * BANDS * PER_BAND * (1 - percent / 100 + MARGIN) / SKETCH_BITS)))


def _links_within(cells: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components met in each cell, confirmed on full sets.

    Rows are (cell, node, component, sketch, shingles). Sketches and sets are compared inside the
    task that holds a cell, and two groups are linked once, so a cell gives fewer rows than it has.
    """
    most = _most_differing(percent)

    def link(table: pa.Table) -> pa.RecordBatch:
        cell, node, component = (table.column(c).to_numpy() for c in ("cell", "node", "component"))
        sketch = table.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(cell), -1)
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
        size, group = np.array([len(s) for s in sets], np.int64), component.copy()
        cuts = (np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist()
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for start, end in zip([0, *cuts], [*cuts, len(cell)]):
            joined = group[start:end]
            for i in range(start, end - 1):
                n, m = size[i], size[i + 1 : end]
                differing = np.bitwise_count(sketch[i] ^ sketch[i + 1 : end]).sum(1, dtype=np.uint16)
                likely = (differing <= most) & (group[i] != group[i + 1 : end]) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))
                others = np.flatnonzero(likely) + i + 1
                if not len(others):
                    continue
                flat = np.concatenate([sets[j] for j in others])
                same = sets[i][np.minimum(np.searchsorted(sets[i], flat), n - 1)] == flat
                common = np.add.reduceat(same, np.cumsum(size[others]) - size[others], dtype=np.int64)
                others = others[100 * common >= percent * (n + size[others] - common)]
                groups, one = np.unique(group[others], return_index=True)
                left.append(np.full(len(one), node[i]))
                right.append(node[others[one]])
                joined[np.isin(joined, groups)] = group[i]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch.column("cell").to_numpy()
            last = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on in the next batch
            if last or (held and held[-1].column("cell")[0].as_py() != cell[-1]):
                yield link(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield link(pa.Table.from_batches(held))

    rows = cells.select("cell", "node", "component", "sketch", "shingles").repartition("cell").sortWithinPartitions("cell")
    return rows.mapInArrow(run, "a long, b long")


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles) of the documents whose ids are in ``wanted``, as a written table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text"):
                sets = [s.tobytes() for s in shingle_sets(data, offsets, words)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    texts = docs.select("doc_id", "text").join(small_side(materialise(wanted.distinct(), "near-wanted")), "doc_id", "left_semi")
    return materialise(texts.mapInArrow(run, "doc_id long, shingles binary").where(F.length("shingles") > 0).distinct(), "near-sets")


def _confirm(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of node ids whose full sets reach the similarity."""
    near = F.lit(_most_differing(percent))
    size = nodes.select(F.col("node").alias("id"), "n_shingles", "sketch")
    left = size.select(F.col("id").alias("a"), F.col("n_shingles").alias("n"), F.col("sketch").alias("s"))
    right = size.select(F.col("id").alias("b"), F.col("n_shingles").alias("m"), F.col("sketch").alias("t"))
    differing = sum((F.bit_count(F.col("s")[i].bitwiseXOR(F.col("t")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    likely = pairs.join(left, "a").join(right, "b").where(
        (100 * F.least("n", "m") >= percent * F.greatest("n", "m")) & (differing <= near)
    )
    likely = materialise(likely.select("a", "b"), "near-likely")
    sets = _full_sets(docs, likely.select(F.explode(F.array("a", "b")).alias("doc_id")), words)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return likely.join(a, "a").join(b, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of (doc_id, text).

    Documents are linked if their sets of ``words``-word shingles share ``percent`` of the
    union or more; component_id is the smallest id reachable by links, and that document is
    kept. Words are runs without white space, A-Z in lower case. A text of fewer words is
    one shingle; empty and null texts have none, link with nothing and are kept. Rows that
    repeat an id are one document with all their texts; rows without an id are kept and have
    no component.
    """
    sketched = materialise(sketches(docs, words), "near-sketches")
    with_text = sketched.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one node, named by the smallest id; its sketch comes from any of them.
    classes = materialise(
        with_text.groupBy("low", "high", "n_shingles").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        "near-classes",
    )
    members = classes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    together = materialise(members.join(buckets, "bucket"), "near-members")
    # A bucket's pivot is its member that meets the most others anywhere: among the copies of a
    # text, which differ more from each other than from it, that is the text itself.
    central = together.groupBy("node").agg(F.sum("n").alias("met"))
    pivots = together.join(central, "node").groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("most"))
    shared = materialise(together.drop("n").join(pivots.select("bucket", F.col("most.node").alias("pivot")), "bucket"), "near-buckets")

    first = shared.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = materialise(_confirm(first, classes, docs, words, percent), "near-links")
    groups = connected_components(links, "a", "b")

    # Where a bucket still holds several groups, its members are compared across groups.
    grouped = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).where("node <> pivot")
    grouped = grouped.join(classes.select("node", "n_shingles", "sketch"), "node")
    split = grouped.groupBy("bucket").agg(
        F.greatest(F.ceil(F.count("*") / TILE), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("tiles"),
        (F.min("component") < F.max("component")).alias("several"),
    )
    rows = materialise(grouped.join(split.where("several").drop("several"), "bucket"), "near-split")
    sets = _full_sets(docs, rows.select(F.col("node").alias("doc_id")), words)
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    rows = rows.withColumn("cell", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
    more = _links_within(rows.join(sets.withColumnRenamed("doc_id", "node"), "node"), percent)

    # Copies follow the node of their set; only ids that stand for several texts link nodes.
    mark = ["low", "high", "n_shingles"]
    placed = materialise(with_text.select(*mark, "doc_id").join(classes.select(*mark, "node"), mark).select("doc_id", "node"), "near-placed")
    several = placed.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("most")).where("a <> most")
    same_id = placed.join(several.select("doc_id", "a"), "doc_id").where("a <> node").select("a", F.col("node").alias("b")).distinct()
    joined = small_side(materialise(connected_components(links.unionByName(more).unionByName(same_id), "a", "b").where("node <> component"), "near-joined"))
    moved = placed.join(joined, "node", "left").select(F.col("doc_id").alias("node"), F.coalesce("component", "node").alias("component"))
    everything = small_side(materialise(moved.where("node <> component").distinct(), "near-components"))
    component = F.coalesce("component", "doc_id")
    return sketched.select("doc_id", "n_shingles").join(everything, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, unchanged; repeats of its id and text go as well.

    Different texts under one id are one document and stay together.
    """
    found = materialise(near_duplicates(docs, words, percent).select("doc_id", "kept"), "near-found")
    gone = small_side(materialise(found.where("not kept").select("doc_id").distinct(), "near-dropped"))
    rest = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    # Texts are compared, and moved for it, only where an id occurs more than once.
    repeated = small_side(materialise(found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "near-repeated"))
    once = rest.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.unionByName(rest.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"), words=4)
