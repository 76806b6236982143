"""Rank documents for texts by the rare terms that they share, without scoring every document.

Documents are indexed in shards. A term's entries in a shard are cut into compressed blocks;
each block keeps its highest count and its shortest document, which bound the score that any of
its entries can give. For each query the lists with the highest bounds are read until the others
together cannot lift a new document into the answer. Those others are then consulted for the
documents already met, and block bounds turn most of these away before a block is opened. Every
shard returns its best documents, and the best of all shards are the answer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescrub.llm.hashing import text_chunks
from tablescrub.llm.tables import materialise, small_side
from tablescrub.sources.tables import read_table

#: Entries of a block; documents and entries of a shard; queries that visit a shard together.
BLOCK, DOCS, ENTRIES, QUERIES = 128, 1 << 16, 1 << 23, 1024

#: Terms of all queries up to which only their entries are indexed.
FEW_TERMS = 1_000_000

#: Characters of a text that are counted at a time.
PIECE = 1 << 20

#: What is no term: control characters, white space, punctuation.
GAPS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TERMS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()

INDEX = (
    "shard long, term string, n long, last array<int>, most array<long>, shortest array<long>, gaps array<binary>, counts array<binary>, "
    "ids array<long>, lengths array<long>"
)


def terms(text: Column) -> Column:
    """Distinct terms: runs of letters, digits and anything beyond ASCII, A-Z in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[^{GAPS}]+"), F.lit(0)))


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a text."""
    text, counts, at = text.translate(_TERMS), Counter(), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        counts.update(text[at:end].split())
        at = end
    return counts


def _narrow(values: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs, after that number of bytes."""
    kind = np.min_scalar_type(int(values.max()))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _wide(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def _shard_rows(shard: int, ids: list[int], lengths: list[int], entries: dict[bytes, list[int]]) -> Iterator[dict]:
    """Rows of the index: one with the documents of the shard, and one per term."""
    yield {"shard": shard, "term": "", "ids": ids, "lengths": lengths}
    sizes = np.array(lengths, np.int64)
    for term, flat in entries.items():
        places, counts = np.array(flat[::2], np.int64), np.array(flat[1::2], np.int64)
        cuts = np.arange(0, len(places), BLOCK)
        gaps = np.diff(places, prepend=0)
        yield {
            "shard": shard, "term": term.decode(), "n": len(places), "last": places[np.minimum(cuts + BLOCK, len(places)) - 1],
            "most": np.maximum.reduceat(counts, cuts), "shortest": np.minimum.reduceat(sizes[places], cuts),
            "gaps": [_narrow(gaps[a : a + BLOCK]) for a in cuts], "counts": [_narrow(counts[a : a + BLOCK]) for a in cuts],
        }


def index_documents(docs: DataFrame, wanted: set[str] | None = None) -> DataFrame:
    """The index of rows of (doc_id, text), of all terms or only of the wanted ones.

    Each shard has a row per term, and one with the empty term for its documents and their
    lengths. Documents without a term and rows without an id are left out.
    """
    only = None if wanted is None else {t.encode() for t in wanted}
    schema = pa.schema([
        ("shard", pa.int64()), ("term", pa.string()), ("n", pa.int64()), ("last", pa.list_(pa.int32())), ("most", pa.list_(pa.int64())),
        ("shortest", pa.list_(pa.int64())), ("gaps", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary())), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = TaskContext.get().partitionId() << 32, 0
        ids: list[int] = []
        lengths: list[int] = []
        entries: dict[bytes, list[int]] = {}

        def finished() -> Iterator[pa.RecordBatch]:
            rows = list(_shard_rows(shard, ids, lengths, entries)) if ids else []
            for at in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_pylist(rows[at : at + 10_000], schema)

        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text"):
                for k in range(row, end):
                    doc_id = batch.column("doc_id")[k].as_py()
                    counts = term_counts(data[offsets[k - row] : offsets[k - row + 1]].tobytes())
                    if doc_id is None or not counts:
                        continue
                    for term in counts if only is None else counts.keys() & only:
                        entries.setdefault(term, []).extend((len(ids), counts[term]))
                        held += 1
                    ids.append(doc_id)
                    lengths.append(counts.total())
                    if len(ids) == DOCS or held >= ENTRIES:
                        yield from finished()
                        shard, held, ids, lengths, entries = shard + 1, 0, [], [], {}
        yield from finished()

    return docs.select("doc_id", "text").mapInArrow(run, INDEX)


class Entries:
    """One term's entries in a shard, opened block by block.

    ``norms`` has a number for each document that grows with its length.
    """

    def __init__(self, row: dict, norm_of: dict[int, int], norms: np.ndarray) -> None:
        self.last, self.gaps, self.counts, self.weight, self.norms = np.array(row["last"]), row["gaps"], row["counts"], row["weight"], norms
        self.bounds = scores(self.weight, np.array(row["most"]), np.array([norm_of[n] for n in row["shortest"]]))
        self.bound = int(self.bounds.max())
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def open(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the entries of block k."""
        if k not in self.opened:
            places = np.cumsum(_wide(self.gaps[k])) + (self.last[k - 1] if k else 0)
            self.opened[k] = places, scores(self.weight, _wide(self.counts[k]), self.norms[places])
        return self.opened[k]


def scores(weight: int, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term adds to documents in which it occurs so often."""
    return weight * (1_000_000_000 * counts // (1000 * counts + 20 * norms))


def best_of_shard(lists: list[Entries], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best documents of a shard, smaller ids first among equal ones.

    The cutoff is the k-th best of the sums so far: the final k-th best is no lower.
    """
    lists = sorted(lists, key=lambda entries: -entries.bound)
    rest = np.cumsum([entries.bound for entries in lists][::-1])[::-1].tolist() + [0]
    total, cutoff, read = np.zeros(len(ids), np.int64), 1, 0
    while read < len(lists) and rest[read] >= cutoff:
        for block in range(len(lists[read].last)):
            places, parts = lists[read].open(block)
            total[places] += parts
        read += 1
        met = total[total > 0]
        if len(met) >= k:
            cutoff = max(cutoff, int(np.partition(met, len(met) - k)[len(met) - k]))
    # Documents in none of these lists stay below the cutoff.
    found = np.flatnonzero(total + rest[read] >= cutoff) if read else np.empty(0, np.int64)
    found = found[total[found] > 0]
    others = lists[read:]
    blocks = [np.searchsorted(entries.last, found) for entries in others]
    limits = [np.append(entries.bounds, 0)[block] for entries, block in zip(others, blocks)]
    most = total[found] + sum(limits)
    for entries, block, limit in zip(others, blocks, limits):
        hopeful = (most >= cutoff) & (limit > 0)
        most = most - limit
        for b in np.unique(block[hopeful]):
            places, parts = entries.open(b)
            here = np.flatnonzero(hopeful & (block == b))
            at = np.minimum(np.searchsorted(places, found[here]), len(places) - 1)
            more = np.where(places[at] == found[here], parts[at], 0)
            total[found[here]] += more
            most[here] += more
    found = found[most >= cutoff]
    found = found[np.lexsort((ids[found], -total[found]))[:k]]
    return ids[found], total[found]


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """(query_id, rank, doc_id, score): the k documents of highest score for each query.

    ``docs`` holds (doc_id, text), ``queries`` (query_id, text). A score sums, over the distinct
    terms of the query, a weight that falls with the number of documents holding the term, times
    a share that grows with its count and falls with the length of the document. Documents
    without a common term, or with weight 0 for all of them, are not returned; ties go to the
    smaller id. Rows without an id and null or termless texts take no part. Rows that repeat a
    document's id are documents of their own; rows that repeat a query's id are one query.
    """
    asked = materialise(
        queries.where("query_id is not null").select("query_id", F.explode(terms(F.col("text"))).alias("term")).distinct(), "search-terms"
    )
    vocabulary = asked.select("term").distinct()
    few = vocabulary.count() <= FEW_TERMS
    index = materialise(index_documents(docs, {r["term"] for r in vocabulary.collect()} if few else None), "search-index")
    sizes = index.where("term = ''").select(F.size("ids").alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("all"))
    n, all_terms = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("all"), F.lit(0))).first()

    holding = index.where("term <> ''").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2 * F.col("df") + 1))).cast("long")
    groups = max(1, -(-asked.select("query_id").distinct().count() // QUERIES))
    placed = asked.withColumn("queries", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int"))
    weighted = placed.join(holding, "term").groupBy("queries", "term", weight.alias("weight")).agg(F.collect_list("query_id").alias("query_ids"))
    # The documents of a shard, under the empty term, go to every group of queries.
    everyone = placed.select("queries").distinct().select("queries", F.lit("").alias("term"), F.lit(0).cast("long").alias("weight"), F.array().cast("array<long>").alias("query_ids"))
    weighted = small_side(materialise(weighted.unionByName(everyone), "search-weights"))

    def visit(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        shard = next(row for row in rows if not row["term"])
        ids, lengths = np.array(shard["ids"], np.int64), np.array(shard["lengths"], np.int64)
        norms = 50 + 50 * lengths * n // all_terms
        norm_of = dict(zip(lengths.tolist(), norms.tolist()))
        lists: dict[int, list[Entries]] = {}
        for row in rows:
            if row["term"] and row["weight"] > 0:
                entries = Entries(row, norm_of, norms)
                for query in row["query_ids"]:
                    lists.setdefault(query, []).append(entries)
        found = [(query, *best_of_shard(own, ids, k)) for query, own in lists.items()]
        column = lambda parts: pa.array(np.concatenate([np.empty(0, np.int64), *parts]))
        return pa.table({
            "query_id": column(np.full(len(ids), q) for q, ids, _ in found), "doc_id": column(ids for _, ids, _ in found),
            "score": column(score for *_, score in found),
        })

    met = index.join(weighted, "term").groupBy("shard", "queries").applyInArrow(visit, "query_id long, doc_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def matching_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    items = read_table(spark, base_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return search(read_table(spark, base_dir, "documents"), items).withColumnRenamed("query_id", "item_id")
