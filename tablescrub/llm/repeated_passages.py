"""Remove every passage of 200 bytes or more that also stands elsewhere in the corpus.

A suffix array of the whole corpus would sort one suffix per byte. Here only suffixes at
anchors are sorted: an anchor is a position whose next ``LEAD`` bytes hash lowest in some
window of 200 bytes, so each window holds an anchor and equal windows hold it at the same
place. Anchored suffixes are range-partitioned by their leading bytes with sampled splitters,
sorted locally and compared with their neighbours, also across partitions. Suffixes whose
leading bytes recur are grouped by everything that a window around the anchor can reach:
equal surroundings repeat as a whole, and one of each differing kind is compared byte window
by byte window. A group of very many kinds is divided among tasks by the hashes of its windows.
Results are exact up to collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.llm.hashing import BYTES, mix, powers, text_chunks
from tablescrub.llm.tables import materialise, small_side
from tablescrub.sources.tables import read_table

#: Bytes of a passage, and leading bytes by which suffixes are sorted.
LENGTH, LEAD = 200, 40
REACH = LENGTH - LEAD

ANCHORS = "doc_id long, mark long, pos int, lead long, around long, left short, right short"

#: Bytes of text searched for anchors, surroundings hashed and surroundings compared at a time: they bound the memory of a task.
TEXT_STEP, HASH_STEP, COMPARED = 1 << 18, 1_000, 4_000

#: Differing surroundings of one leading text whose windows one task compares at a time; more are divided.
GROUP = 20_000

#: A window as divided groups carry it: its hash, and how many bytes before the anchor it starts.
WINDOW = np.dtype([("key", "<u8"), ("offset", "u1")])

#: Surroundings that make up one in so many of the recurring suffixes, or more, are common; there are at most so many.
COMMON = 1_000


def _sliding(op: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """op over every ``width`` neighbours, from running values within blocks."""
    n = len(x)
    blocks = np.zeros(-(-n // width) * width, x.dtype)
    blocks[:n] = x
    blocks[n:] = x[-1]
    blocks = blocks.reshape(-1, width)
    ahead = op.accumulate(blocks, 1).reshape(-1)
    behind = op.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    return op(behind[: n - width + 1], ahead[width - 1 : n])


def _prefix_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``_piece_hash`` gets the hash of any piece."""
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * power[:-1], out=sums[1:])
    return sums, inverse


def _piece_hash(sums: np.ndarray, inverse: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[start]) * inverse[start]


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, pos, lead, around, left, right) of the anchors in concatenated texts.

    ``lead`` hashes the leading bytes; ``around`` all bytes from ``left`` before the anchor to
    ``right`` after it, as far as a window that holds the anchor's leading bytes can reach.
    """
    if len(data) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    sums, inverse = _prefix_hash(data)
    lead = (sums[LEAD:] - sums[:-LEAD]) * inverse[: len(data) - LEAD + 1]
    lead = lead * np.uint64(0xBF58476D1CE4E5B9)
    lead ^= lead >> np.uint64(32)
    lowest = _sliding(np.minimum, lead, REACH + 1)
    padded = np.zeros(len(lowest) + 2 * REACH, np.uint64)
    padded[REACH : REACH + len(lowest)] = lowest
    at = np.flatnonzero(_sliding(np.maximum, padded, REACH + 1) == lead)
    text = np.searchsorted(offsets, at, "right") - 1
    inside = (at + LEAD <= offsets[text + 1]) & (offsets[text + 1] - offsets[text] >= LENGTH)
    at, text = at[inside], text[inside]
    start, end = np.maximum(offsets[text], at - REACH), np.minimum(offsets[text + 1], at + LENGTH)
    around = mix(_piece_hash(sums, inverse, start, end) + ((at - start) * 1024 + (end - at)).astype(np.uint64))
    return text, at - offsets[text], lead[at].view(np.int64), around.view(np.int64), at - start, end - at


def _anchors(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_chunks(batch, "text", TEXT_STEP):
                text, pos, lead, around, left, right = find_anchors(data, offsets)
                rows = pa.array(text + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("mark").take(rows), pa.array(pos.astype(np.int32)), pa.array(lead), pa.array(around),
                     pa.array(left.astype(np.int16)), pa.array(right.astype(np.int16))],
                    [c.split()[0] for c in ANCHORS.split(", ")],
                )

    return docs.mapInArrow(run, ANCHORS)


def _with_equal_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``lead``, those with an equal neighbour.

    The first and the last row stay in any case: their neighbours are in other partitions.
    """
    held, before = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches(([held] if held is not None else []) + [batch]).combine_chunks()
        lead = table.column("lead").to_numpy()
        equal = lead[1:] == lead[:-1]
        keep = np.concatenate(([before is None or lead[0] == before], equal)) | np.concatenate((equal, [False]))
        if len(lead) > 1:
            before = lead[-2]
            yield from table.slice(0, len(lead) - 1).filter(pa.array(keep[:-1])).to_batches()
        held = table.slice(len(lead) - 1).to_batches()[0]
    if held is not None:
        yield held


def window_hashes(parts: np.ndarray, lead: np.ndarray, left: np.ndarray, right: np.ndarray, slices: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, offset, hash) of the windows around each anchor; ``repeated_windows`` explains the arguments."""
    offset = np.arange(REACH + 1)[None, :]  # a window starts ``offset`` bytes before its anchor
    found = [(np.empty(0, np.int32), np.empty(0, np.int16), np.empty(0, np.uint64))]
    for first in range(0, len(parts), HASH_STEP):
        step = slice(first, first + HASH_STEP)
        sums, inverse = _prefix_hash(parts[step].reshape(-1))
        exists = (offset <= left[step, None]) & (LENGTH - offset <= right[step, None]) & (offset % slices[step, None] == piece[step, None])
        row, column = np.nonzero(exists)
        start = row * (LENGTH + REACH) + REACH - column
        windows = _piece_hash(sums, inverse, start, start + LENGTH)
        key = mix(windows + lead[step].view(np.uint64)[row] * np.uint64(31) + column.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
        found.append(((row + first).astype(np.int32), column.astype(np.int16), key))
    row, column, key = (np.concatenate(x) for x in zip(*found))
    return row, column, key


def repeated_windows(parts: np.ndarray, lead: np.ndarray, left: np.ndarray, right: np.ndarray, slices: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated windows reach before and after each anchor (both 0 if there is none).

    ``parts`` has a row of LENGTH + REACH bytes for each surrounding, the anchor at REACH.
    Windows are equal if anchor, offset and bytes agree. Each row looks only at the offsets
    that leave the remainder ``piece`` when divided by ``slices``.
    """
    row, column, key = window_hashes(parts, lead, left, right, slices, piece)
    return _reach(len(parts), row, column, key)


def _reach(rows: int, row: np.ndarray, column: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far the windows whose hash recurs reach before and after the anchor of each row."""
    order = np.argsort(key)
    key = key[order]
    same = key[1:] == key[:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    before, after = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    np.maximum.at(before, row[again], column[again])
    np.maximum.at(after, row[again], LENGTH - column[again])
    return before, after


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of a binary column, one after another, and their lengths."""
    lengths = np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1])
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8), lengths


def divide(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the surroundings of large groups by their windows' hashes, dealt into pieces.

    Equal windows have equal hashes and meet in one piece. A surrounding gives each piece few
    windows, so what a piece holds does not grow with the group.
    """
    large = pa.array(batch.column("slices").to_numpy() > 1)
    whole, divided = batch.filter(pc.invert(large)), batch.filter(large)
    whole = whole.append_column("piece", pa.array(np.zeros(whole.num_rows, np.int32)))
    if not divided.num_rows:
        return whole
    n = {c: divided.column(c).to_numpy() for c in ("lead", "left", "right", "slices")}
    parts = _bytes_of(divided.column("bytes"))[0].reshape(-1, LENGTH + REACH)
    once = np.ones(len(parts), np.int32)
    row, column, key = window_hashes(parts, n["lead"], n["left"], n["right"], once, once - 1)
    piece = (key % n["slices"].astype(np.uint64)[row]).astype(np.int32)
    order = np.lexsort((piece, row))
    row, piece = row[order], piece[order]
    windows = np.empty(len(order), WINDOW)
    windows["key"], windows["offset"] = key[order], column[order]
    first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (piece[1:] != piece[:-1]))))[: len(row)]
    ends = np.append(first, len(row)).astype(np.int32) * WINDOW.itemsize
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(windows.tobytes())])
    rows = divided.take(pa.array(row[first]))
    rows = rows.set_column(rows.schema.get_field_index("bytes"), "bytes", packed).append_column("piece", pa.array(piece[first]))
    return pa.Table.from_batches([whole, rows.cast(whole.schema)]).combine_chunks().to_batches()[0]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare surroundings, sorted by ``lead``, ``piece`` and ``around``, within each group of the first two."""
    held: list[pa.RecordBatch] = []

    def compared(table: pa.Table) -> pa.RecordBatch:
        batch = table.combine_chunks().to_batches()[0]
        n = {c: batch.column(c).to_numpy() for c in ("lead", "around", "left", "right", "slices", "piece")}
        # A text stored twice brings its surroundings twice.
        new = np.concatenate(([True], np.any([n[c][1:] != n[c][:-1] for c in ("lead", "piece", "around")], 0)))
        before, after = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        for rows, divided in ((np.flatnonzero(new & (n["slices"] == 1)), False), (np.flatnonzero(new & (n["slices"] > 1)), True)):
            if not len(rows):
                continue
            data, lengths = _bytes_of(batch.column("bytes").take(pa.array(rows)))
            if divided:
                data = data.view(WINDOW)
                row = np.repeat(np.arange(len(rows), dtype=np.int32), lengths // WINDOW.itemsize)
            # Only windows of one offset can be equal, so a large group goes some offsets at a time.
            steps = 1 + (len(data) // (REACH + 1) if divided else len(rows)) // COMPARED
            for k in range(steps):
                if divided:
                    some = np.flatnonzero(data["offset"] % steps == k)
                    found = _reach(len(rows), row[some], data["offset"][some].astype(np.int16), data["key"][some])
                else:
                    every = np.full(len(rows), steps, np.int32)
                    found = repeated_windows(data.reshape(-1, LENGTH + REACH), *[n[c][rows] for c in ("lead", "left", "right")], every, np.full_like(every, k))
                before[rows], after[rows] = np.maximum(before[rows], found[0]), np.maximum(after[rows], found[1])
        found = after > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(n["lead"][found]), pa.array(n["around"][found]), pa.array(before[found].astype(np.int16)), pa.array(after[found].astype(np.int16))],
            ["lead", "around", "before", "after"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= 2_000:
            table = pa.Table.from_batches(held).combine_chunks()
            lead, piece = table.column("lead").to_numpy(), table.column("piece").to_numpy()
            change = np.flatnonzero((lead[1:] != lead[:-1]) | (piece[1:] != piece[:-1])) + 1
            # Whole groups go in steps of bounded size; the last group may go on in the next batch.
            start = 0
            for cut in change[np.concatenate((change[1:] // COMPARED != change[:-1] // COMPARED, [True]))] if len(change) else []:
                yield compared(table.slice(start, cut - start))
                start = cut
            held = table.slice(start).to_batches()
    if held:
        yield compared(pa.Table.from_batches(held))


def _surroundings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Fetch the bytes around the anchors in ``wanted`` from the texts; ``divide`` gives the columns."""
    anchor = F.struct("pos", "lead", "around", "left", "right", "slices")
    per_text = small_side(materialise(wanted.groupBy("doc_id", "mark").agg(F.collect_list(anchor).alias("anchors")), "passage-anchors"), 200_000)
    joined = docs.join(per_text.withColumnRenamed("doc_id", "id").withColumnRenamed("mark", "text_mark"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("text_mark")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = memoryview(batch.column("text")[row].as_buffer())
                anchors = pa.RecordBatch.from_struct_array(batch.column("anchors")[row].values)
                pos, left, right = (anchors.column(c).to_numpy() for c in ("pos", "left", "right"))
                parts = [bytes(REACH - b) + bytes(data[p - b : p + a]) + bytes(LENGTH - a) for p, b, a in zip(pos.tolist(), left.tolist(), right.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [anchors.column(c) for c in ("lead", "around", "left", "right", "slices")] + [pa.array(parts, pa.binary())], ["lead", "around", "left", "right", "slices", "bytes"]
                )

    def divided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(divide, _joined_batches(run)(batches))

    return joined.select("text", "anchors").mapInArrow(divided, "lead long, around long, left short, right short, slices int, bytes binary, piece int")


def _joined_batches(run):
    """Let ``run`` return many small batches; pass them on in larger ones."""

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in run(batches):
            held.append(batch)
            rows += batch.num_rows
            if rows >= 5_000:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, rows = [], 0
        if rows:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    return wrapped


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, mark, spans) of every text that holds repeated passages.

    ``docs``: doc_id, mark (a hash of the text), text. Spans are [start, end) bytes, merged and sorted.
    """
    anchors = materialise(_anchors(docs), "passage-suffixes")
    order = ["lead", "around", "doc_id", "pos"]
    parts = max(1, anchors.count() // 500_000, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    recurring = materialise(
        anchors.repartitionByRange(parts, *order).sortWithinPartitions("lead").mapInArrow(_with_equal_neighbour, ANCHORS), "passage-recurring"
    )
    place = F.struct("doc_id", "mark", "pos", "left", "right")
    kinds = materialise(recurring.groupBy("lead", "around").agg(F.count("*").alias("n"), F.min(place).alias("place")), "passage-kinds")
    several = kinds.groupBy("lead").agg(F.count("*").alias("kinds")).where("kinds > 1")
    slices = F.ceil(F.col("kinds") / GROUP).cast("int")
    wanted = kinds.join(several, "lead").select("lead", "around", "place.*", slices.alias("slices"))
    pieces = _surroundings(docs, wanted).repartition("lead", "piece").sortWithinPartitions("lead", "piece", "around")
    partial = pieces.mapInArrow(_compare, "lead long, around long, before short, after short")
    # Surroundings that recur are repeated as a whole, farther than any window in them, so each has its reach from one side.
    least = max(2, recurring.count() // COMMON)
    whole = kinds.where("n > 1").select("lead", "around", F.col("place.left").alias("before"), F.col("place.right").alias("after"), "n")
    common = F.broadcast(whole.where(F.col("n") >= least).drop("n"))
    rarer = partial.unionByName(whole.where(F.col("n") < least).drop("n")).groupBy("lead", "around").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    others = recurring.join(common.select("lead", "around"), ["lead", "around"], "left_anti")
    covered = recurring.join(common, ["lead", "around"]).unionByName(others.join(rarer, ["lead", "around"])).select(
        "doc_id", "mark", F.struct((F.col("pos") - F.col("before")).alias("start"), (F.col("pos") + F.col("after")).alias("end")).alias("span")
    )
    per_text = covered.groupBy("doc_id", "mark").agg(F.array_sort(F.collect_set("span")).alias("spans"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for spans in batch.column("spans"):
                start, end = (spans.values.field(c).to_numpy() for c in ("start", "end"))
                end = np.maximum.accumulate(end)
                new = np.concatenate(([True], start[1:] > end[:-1]))
                merged.append([{"start": a, "end": b} for a, b in zip(start[new].tolist(), end[np.concatenate((new[1:], [True]))].tolist())])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("mark"), pa.array(merged, kind)], ["doc_id", "mark", "spans"])

    return per_text.mapInArrow(merge, "doc_id long, mark long, spans array<struct<start:int,end:int>>")


def cut_spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of the texts in (doc_id, text, spans), some of them at a time.

    What is returned at once holds about as many bytes as ``text_chunks`` takes together, however large the batch is.
    """
    for row, end, data, offsets in text_chunks(batch, "text"):
        spans = batch.column("spans").slice(row, end - row)
        n = pc.fill_null(pc.list_value_length(spans), 0).to_numpy().astype(np.int64)
        first, found = np.repeat(offsets[:-1], n), spans.flatten()
        inside = np.zeros(len(data) + 1, np.int8)
        inside[first + found.field("start").to_numpy()] += 1
        inside[first + found.field("end").to_numpy()] -= 1
        keep = np.cumsum(inside[:-1], dtype=np.int8) == 0
        places = np.concatenate(([0], np.cumsum(keep)))[offsets]
        size = np.diff(offsets)
        kept = pa.Array.from_buffers(pa.binary(), end - row, [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data[keep])])
        columns = [pa.array(size), pa.array(size - np.diff(places)), pa.array(n), kept]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of (doc_id, text).

    ``kept`` holds the UTF-8 bytes outside of all passages of LENGTH bytes that start anywhere
    else too, in the same text or another. Passages do not cross texts. Null and empty texts
    keep nothing and lose nothing; equal rows repeat each other, so from LENGTH bytes on they
    lose everything.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    spans = small_side(materialise(repeated_spans(texts), "passage-spans"), 500_000)
    spans = spans.withColumnRenamed("doc_id", "id").withColumnRenamed("mark", "text_mark")
    joined = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("text_mark")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from cut_spans(batch)

    return joined.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated passages takes from each document, and a digest of what it leaves."""
    cut = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
