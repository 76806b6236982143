"""Compress vectors to a few bytes: one code per part, of the nearest entry in that part's codebook.

Entries start as the parts of the first vectors and move to the mean of what they stand for. The
distances of every part to a few fixed pivots are computed once. In each round the pivots'
distances to the entries give a lower bound for each part and entry: the two distances to a pivot
differ by no more than the part and the entry are apart. The entry with the lowest bound is
evaluated first, then only those whose bound is no higher than its distance. All distances that
decide are exact integers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.llm.tables import materialise, small_side
from tablescrub.sources.tables import read_table

#: Parts that are compared with a codebook at a time.
ROWS = 1024

#: Pivots of each part.
PIVOTS = 8

Codebooks = list[np.ndarray]


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of equally many rows, or of one row to many."""
    return ((x - y) ** 2).sum(-1)


def spread_out(entries: np.ndarray, count: int) -> np.ndarray:
    """Pivots: the first entry, then always the one farthest from those chosen."""
    chosen, nearest = [0], squared(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(entries, entries[chosen[-1]]))
    return entries[chosen]


def pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared(x, p) for p in pivots], 1).astype(np.float64)).astype(np.float32)


def nearest_entries(x: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, from_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each row of x, the first of equally near ones, and its squared distance."""
    below = np.zeros((len(x), len(entries)), np.float32)
    for k in range(to_pivots.shape[1]):
        np.maximum(below, np.abs(to_pivots[:, k, None] - from_pivots[None, :, k]), out=below)
    # Distances are rounded; the slack keeps the bounds below the true distances.
    slack = 1e-6 * (float(to_pivots.max(initial=0)) + float(from_pivots.max(initial=0)))
    below = np.maximum(below.astype(np.float64) - slack, 0) ** 2
    enough = squared(x, entries[below.argmin(1)])
    row, entry = np.nonzero(below <= enough[:, None])
    distance = squared(x[row], entries[entry])
    least = np.minimum.reduceat(distance, np.searchsorted(row, np.arange(len(x))))
    hits = np.flatnonzero(distance == least[row])
    _, first = np.unique(row[hits], return_index=True)
    return entry[hits[first]], least


def _vectors(batch: pa.RecordBatch, limit: int) -> np.ndarray:
    flat = batch.column("vector").flatten().to_numpy()
    return np.clip(flat, -limit, limit).reshape(batch.num_rows, -1)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, Codebooks]:
    """Add ``codes array<int>`` and ``error long`` to rows of (id, vector array<long>); also the codebooks.

    Codes number the entries from 0 in the order of the parts; the error is the squared distance
    that they leave. Other columns of the rows are kept. The codebooks start from the smallest
    ids; an entry that stands for nothing stays, and means are rounded down. Null ids, null
    vectors, vectors holding null, and those that differ in length from the first one are left out,
    as are all if that length cannot be cut into equal parts. Numbers so large that squares would
    not fit 64 bits count as the largest that do. Rows may repeat; an empty table has no codebooks.
    """
    usable = vectors.where("id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    first = usable.orderBy("id", "vector").select("vector").limit(entries).toArrow().column("vector").to_pylist()
    width = len(first[0]) // parts if first and len(first[0]) % parts == 0 else 0
    usable = usable.where(F.size("vector") == width * parts)
    if not width:
        return usable.withColumn("codes", F.array().cast("array<int>")).withColumn("error", F.lit(0).cast("long")), []
    limit = math.isqrt(2**62 // width) // 2
    start = np.clip(np.array([v for v in first if len(v) == width * parts], np.int64), -limit, limit)
    part = lambda x, p: x[:, p * width : (p + 1) * width]
    books = [part(start, p) for p in range(parts)]
    pivots = [spread_out(book, PIVOTS) for book in books]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _vectors(batch, limit)
                distances = np.concatenate([pivot_distances(part(x, p), pivots[p]) for p in range(parts)], 1)
                lists = pa.ListArray.from_arrays(np.arange(0, distances.size + 1, distances.shape[1], dtype=np.int32), distances.reshape(-1))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "to_pivots"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in usable.dtypes)
    measured = materialise(usable.mapInArrow(measure, f"{fields}, to_pivots array<float>"), "code-vectors")

    def assigned(batch: pa.RecordBatch, books: Codebooks) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """(first row, part, its vectors, codes, squared distances) for slices of a batch."""
        from_pivots = [pivot_distances(book, own) for book, own in zip(books, pivots)]
        x = _vectors(batch, limit)
        to_pivots = batch.column("to_pivots").flatten().to_numpy().reshape(batch.num_rows, parts, -1)
        for row in range(0, batch.num_rows, ROWS):
            for p in range(parts):
                own = part(x[row : row + ROWS], p)
                yield row, p, own, *nearest_entries(own, to_pivots[row : row + ROWS, p], books[p], from_pivots[p])

    for _ in range(rounds):
        def gather(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            """Sums and, last, the count of what each entry stands for in this task."""
            sums = np.zeros((parts, len(start), width + 1), np.int64)
            for batch in batches:
                for _, p, own, codes, _ in assigned(batch, books):
                    np.add.at(sums[p, :, :width], codes, own)
                    sums[p, :, width] += np.bincount(codes, minlength=len(start))
            p, entry = np.nonzero(sums[:, :, width])
            yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(entry), pa.array(list(sums[p, entry]), pa.list_(pa.int64()))], ["part", "entry", "sums"])

        moved = measured.select("vector", "to_pivots").mapInArrow(gather, "part long, entry long, sums array<long>")
        totals = moved.select("part", "entry", F.posexplode("sums").alias("at", "value")).groupBy("part", "entry", "at").agg(F.sum("value").alias("value"))
        table = np.zeros((parts, len(start), width + 1), np.int64)
        for row in totals.collect():  # as many numbers as the codebooks have
            table[row["part"], row["entry"], row["at"]] = row["value"]
        count = table[:, :, width:]
        books = list(np.where(count > 0, table[:, :, :width] // np.maximum(count, 1), np.stack(books)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.zeros((batch.num_rows, parts), np.int32), np.zeros(batch.num_rows, np.int64)
            for row, p, own, code, distance in assigned(batch, books):
                codes[row : row + len(own), p] = code
                errors[row : row + len(own)] += distance
            lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), codes.reshape(-1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, pa.array(errors)], [*batch.schema.names[:-1], "codes", "error"])

    return measured.mapInArrow(encode, f"{fields}, codes array<int>, error long"), books


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings in thousandths or so of a unit, and the error they leave for each label."""
    rows = read_table(spark, base_dir, "embeddings")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(1024.0) * x.cast("double")).cast("long"))
    rows = rows.where(F.col("embedding").isNotNull() & ~odd).select(F.col("vec_id").alias("id"), whole.alias("vector"), "label")
    codes, books = compress(rows)
    codes = materialise(codes.drop("vector"), "codes")
    by_label = small_side(materialise(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "code-errors"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.reshape(-1).tolist()).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
