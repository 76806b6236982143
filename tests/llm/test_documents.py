"""Operators on documents, against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablescrub.llm import decontamination, identifiers, languages, mixing, near_duplicates, quality, repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, size long, key string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, repeated rows, a repeated id, and columns that clash with results."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randint(1, 120)) for _ in range(30)]
    texts = [None, "", " \t\n", "One", "one two three", *base, base[7], base[8].upper()]
    for k in (9, 10, 11, 12):  # one word changed
        words = base[k].split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    passage = sentence(rng, 60)
    texts += [f"{base[k]} {passage} {base[k + 1]}" for k in range(4)] + ["ab" * 400, "é" * 150 + passage]
    made = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1, "k") for i, t in enumerate(texts)]
    return [*made, made[20], made[20], (21, "another text under a used id", None, None, None, None), (None, base[3], "en", "s1", 2, "k")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_passages_match_byte_windows(docs, rows):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    starts: dict[bytes, int] = {}
    for _, b in texts:
        for i in range(len(b) - 199):
            starts[b[i : i + 200]] = starts.get(b[i : i + 200], 0) + 1
    want = []
    for doc_id, b in texts:
        gone = [False] * len(b)
        for i in range(len(b) - 199):
            if starts[b[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((str(doc_id), len(b), sum(gone), runs, bytes(c for c, g in zip(b, gone) if not g)))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(want)
    assert any(w[2] for w in want)


def test_divided_groups_find_the_same_windows():
    import numpy as np

    rng = np.random.default_rng(3)
    parts = rng.integers(0, 256, (40, 360), dtype=np.uint8)
    parts[10:30, 80:330] = parts[0, 80:330]
    full = lambda v: np.full(40, v, np.int64)
    lead = full(1)
    whole = repeated_passages.repeated_windows(parts, lead, full(160), full(200), full(1), full(0))
    pieces = [repeated_passages.repeated_windows(parts, lead, full(160), full(200), full(3), full(k)) for k in range(3)]
    for side in (0, 1):
        assert (np.max([p[side] for p in pieces], 0) == whole[side]).all()
    assert whole[0].max() >= 80 and not whole[0][1:10].any()


def test_memory_for_comparing_surroundings_does_not_follow_the_group():
    import numpy as np
    import pyarrow as pa

    n, bytes_each = 12_000, 360
    parts = np.random.default_rng(3).integers(97, 123, (n, bytes_each), np.uint8)
    parts[5, 60:] = parts[9, 60:]  # two surroundings share 300 bytes
    full = lambda x, kind: pa.array(np.full(n, x, kind))
    columns = {"lead": full(7, np.int64), "around": pa.array(np.arange(n)), "left": full(160, np.int16), "right": full(200, np.int16), "slices": full(1, np.int32)}
    batch = pa.RecordBatch.from_pydict(columns | {"bytes": pa.array([bytes(x) for x in parts], pa.binary()), "piece": full(0, np.int32)})
    list(repeated_passages._compare(iter([batch.slice(0, 10)])))  # tables of powers are made once
    tracemalloc.start()
    try:
        found = [row for out in repeated_passages._compare(iter([batch])) for row in out.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [{"lead": 7, "around": k, "before": 100, "after": 200} for k in (5, 9)]
    assert peak < 60e6


def test_cut_texts_leave_a_large_batch_in_small_ones():
    import pyarrow as pa

    rng = random.Random(8)
    texts = [None, "", "é" * 300, *[sentence(rng, 500) for _ in range(2_000)], ""]
    spans = [None, None, [(0, 200), (400, 600)], *[rng.choice([None, [(0, 250)], [(10, 210), (300, 900)]]) for _ in range(2_000)], None]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    dicts = [x and [{"start": a, "end": b} for a, b in x] for x in spans]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts), pa.array(dicts, kind)], ["doc_id", "text", "spans"])
    out = list(repeated_passages.cut_spans(batch))
    assert batch.nbytes > 5e6 and max(x.nbytes for x in out) < 1.2e6
    expected = []
    for i, (text, found) in enumerate(zip(texts, spans)):
        data = (text or "").encode()
        gone = {k for a, b in found or [] for k in range(a, b)}
        expected.append({"doc_id": i, "n_bytes": len(data), "n_removed": len(gone), "n_spans": len(found or []), "kept": bytes(x for k, x in enumerate(data) if k not in gone)})
    assert [row for x in out for row in x.to_pylist()] == expected


def test_pieces_of_a_large_group_stay_small_and_find_the_same_passages(docs, monkeypatch):
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(4)
    n, slices = 600, 50
    parts = rng.integers(0, 256, (n, 360), dtype=np.uint8)
    columns = {"lead": np.ones(n, np.int64), "around": np.arange(n), "left": np.full(n, 160, np.int16), "right": np.full(n, 200, np.int16), "slices": np.full(n, slices, np.int32)}
    arrays = [pa.array(c) for c in columns.values()] + [pa.array([bytes(p) for p in parts], pa.binary())]
    divided = repeated_passages.divide(pa.RecordBatch.from_arrays(arrays, [*columns, "bytes"]))
    held = np.bincount(divided.column("piece").to_numpy(), [len(b.as_py()) for b in divided.column("bytes")])
    assert len(held) == slices and held.max() < 1.2 * n * 161 * repeated_passages.WINDOW.itemsize / slices

    spans = lambda: sorted(map(str, repeated_passages.remove_repeated_passages(docs).collect()))
    want = spans()
    monkeypatch.setattr(repeated_passages, "GROUP", 1)
    assert spans() == want


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for doc_id, text in [(r[0], r[1] or "") for r in rows if r[0] is not None]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        own = {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())
        sets.setdefault(doc_id, []).append(own)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if any(x and y and 100 * len(x & y) >= 80 * len(x | y) for x in sets[a] for y in sets[b]):
                ra, rb = root(a), root(b)
                parent[max(ra, rb)] = min(ra, rb)
    got = near_duplicates.near_duplicates(docs, words=4).collect()
    assert len(got) == len(rows)
    named = {r.doc_id: r for r in got if r.doc_id is not None}
    assert {i: r.component_id for i, r in named.items()} == {i: root(i) for i in sets}
    assert all(r.kept == (r.component_id == r.doc_id) for r in named.values())
    assert [r.kept for r in got if r.doc_id is None] == [True]
    kept = near_duplicates.drop_near_duplicates(docs, words=4)
    assert kept.columns == docs.columns


def test_different_texts_under_one_id_stay(spark):
    rows = [(1, "one text under this id"), (1, "something else that is no copy"), (1, "one text under this id"), (2, "a third document of its own")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted(set(rows))


def test_bucket_members_link_without_their_pivot(spark):
    """A chain: neighbours agree, the ends do not, so links beyond a bucket's first member are needed."""
    rng = random.Random(8)
    words = sentence(rng, 400).split()
    chain = [(100 - k, " ".join(words[12 * k : 12 * k + 200])) for k in range(12)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {89}


def test_identifiers_match_plain_patterns(spark):
    # Made-up identifiers; the card numbers are published test numbers.
    texts = [
        "write to a.b@mail.example.com_x@y.org or 10.0.0.1.2.3.4.5 now", "é 4111 1111 1111 1111 and +1 (555) 010-9999, +12", "999.1.1.1 4111111111111112", None, "",
        *[f"my account number {n} is here" for n in ("4111111111111111", "5500005555555559", "340000000000009", "6011000000000004")], "the account number 77-12345-678 is unseen",
        "x" * 50_000 + "@example.com",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = identifiers._per_row(identifiers.find_identifiers(docs)).collect()
    got = {r.key.doc_id: [(s.kind, s.start, s.end, s.seed) for s in r.spans] for r in found}
    assert [(k, texts[0][a:b], seed) for k, a, b, seed in got[0]] == [
        ("email", "a.b@mail.example.com", True), ("email", "_x@y.org", True), ("ip", "10.0.0.1", True), ("ip", "2.3.4.5", True)]
    assert [texts[1][a:b] for _, a, b, _ in got[1]] == ["4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert 2 not in got and 3 not in got and 4 not in got
    assert [(k, texts[9][a:b], seed) for k, a, b, seed in got[9]] == [("card", "77-12345-678", False)]
    assert got[10] == [("email", 0, 50_012, True)]
    masked = {r.doc_id: r.text for r in identifiers.mask_identifiers(docs).collect()}
    assert masked[1] == "é <card> and <phone>, +12" and masked[3] is None and masked[2] == texts[2]


def test_masking_joins_only_texts_that_may_hold_an_identifier(spark):
    """Invented texts; most have neither digits nor signs of an address."""
    docs = spark.createDataFrame([(1, "Write to ann@example.org"), (2, "plain words"), (3, None), (2, "plain words")], "doc_id long, text string")
    masked = identifiers.mask_identifiers(docs)
    assert sorted((r.doc_id, r.text) for r in masked.collect()) == [(1, "Write to <email>"), (2, "plain words"), (2, "plain words"), (3, None)]
    plan = masked._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union" and "Join" in plan.children().apply(0).toString()
    assert "Join" not in plan.children().apply(1).toString()


def test_numbers_in_contact_lines_are_learnt_from_their_labels(spark):
    """Made-up contact lines: some numbers have a recognised form, the others only stand in the same places."""
    known = [f"Firm {chr(97 + i)} Tel: +49 30 {5550000 + i} Fax: +49 30 {5560000 + i}" for i in range(10)]
    unseen = [f"Shop {chr(97 + i)} Tel: 030 {5570000 + i} Fax: 030 {5580000 + i}" for i in range(20)]
    orders = [f"Your order no. {77000000 + i} was sent" for i in range(20)]
    texts = [*known, *unseen, *orders]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in identifiers.mask_identifiers(docs).collect()}
    assert all(masked[10 + i] == f"Shop {chr(97 + i)} Tel: <phone> Fax: <phone>" for i in range(20))
    assert all(masked[30 + i] == orders[i] for i in range(20))


def test_benchmark_passages_with_replaced_words_are_found(spark):
    rng = random.Random(2)
    item, other = sentence(rng, 30), sentence(rng, 18)
    changed = item.split()
    changed[4], changed[20] = "replaced", "too"
    texts = [f"{sentence(rng, 50)} {item.upper()}! {sentence(rng, 9)}", f"{sentence(rng, 33)} {' '.join(changed)}", sentence(rng, 80), other, None, "", item.split()[0]]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(1, item), (2, other), (2, other), (3, None), (None, item)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} == {(0, 1), (1, 1), (3, 2)}
    kept = decontamination.remove_leaks(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 4, 5, 6}


def test_benchmark_items_are_found_wherever_words_are_replaced(spark):
    """Items of every size, in documents at several places, with all choices of as many replaced words as may differ."""
    window = decontamination.WINDOW
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, window + 1)}
    texts, want = [], set()
    for n, item in items.items():
        spare = n - math.ceil(n * decontamination.SHARE)
        for replaced in combinations(range(n), spare):
            for lead in range(4):
                want.add((len(texts), n))
                texts.append(" ".join(["before"] * lead + ["other" if i in replaced else w for i, w in enumerate(item)] + ["after"] * 12))
        texts.append(" ".join(["other"] * (spare + 1) + item[spare + 1 :] + ["after"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} == want


def test_items_that_share_a_phrase_match_all_pairs(spark, monkeypatch):
    """Every document and item hold one phrase; only some documents hold more of an item, with words replaced."""
    rng = random.Random(12)
    phrase = sentence(rng, 9).split()
    items = [sentence(rng, k % 7).split() + phrase + sentence(rng, 8).split() for k in range(60)]
    docs = [sentence(rng, k % 5).split() + phrase + sentence(rng, 9).split() for k in range(60)]
    for k in range(80):
        cut = list(items[k % 60])
        for place in rng.sample(range(len(cut)), k % 6):
            cut[place] = "replaced"
        docs.append(cut[rng.randint(0, 6) :][: rng.randint(10, 24)] + sentence(rng, k % 3).split())

    def meets(doc, item):
        for shift in range(-len(item), len(doc)):
            same = [0 <= i + shift < len(doc) and doc[i + shift] == w for i, w in enumerate(item)]
            if any(sum(same[i : i + 13]) >= 13 * 0.8 for i in range(len(item) - 12)):
                return True
        return False

    want = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if len(item) >= 13 and meets(doc, item)}
    written = {}
    keep = decontamination.materialise
    monkeypatch.setattr(decontamination, "materialise", lambda df, name: written.setdefault(name, keep(df, name)))
    frame = lambda rows, names: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], names)
    got = decontamination.find_leaks(frame(docs, "doc_id long, text string"), frame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(want) > 40
    assert written["leak-phrases"].count() and written["leak-hits"].count() < 12 * len(docs) and written["leak-pairs"].count() < 3 * len(docs)


def test_short_items_remove_no_documents(spark):
    docs = spark.createDataFrame([(1, "a day in Paris was all we had"), (2, "Paris")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Paris")], "item_id long, text string")
    assert decontamination.find_leaks(docs, bench).count() == 2
    assert decontamination.remove_leaks(docs, bench).count() == 2


def test_mix_meets_targets(docs, rows):
    mixed = mixing.mix_sources(docs)
    got = mixed.collect()
    assert len(got) == len(rows)
    sizes: dict = {}
    for _, text, _, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, budget, open_ = dict(zip(order, (3, 1, 2, 3))), 1.5 * sum(sizes.values()), set(order)
    target: dict = {}
    while open_:
        level = (budget - sum(target.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in full} if full else {s: weights[s] * level for s in open_}
        open_ -= full or open_
    for source in order:
        own = [r for r in got if r.source == source]
        assert own[0].target == pytest.approx(target[source])
        assert abs(sum(r.taken for r in own) - target[source]) <= 4
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixing.mixed_rows(mixed).collect())
    assert words == sum(r.taken for r in got)


def test_targets_with_ties_nulls_and_empty_sources(spark):
    rng = random.Random(8)
    for _ in range(12):
        names = rng.sample([None, "", "a", "b", "c", "d"], rng.randint(1, 5))
        rows = [(s, rng.choice([0, 100, 100, 300, 900]), rng.choice([1.0, 1.0, 2.0, 3.0])) for s in names]
        got = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long, weight double"), 1.5, 2.0).collect()
        budget, target, left = 1.5 * sum(r[1] for r in rows), {}, {s: (n, w) for s, n, w in rows}
        while left:
            level = (budget - sum(target.values())) / sum(w for _, w in left.values())
            full = {s: 2.0 * n for s, (n, w) in left.items() if w * level >= 2 * n}
            target |= full or {s: w * level for s, (_, w) in left.items()}
            left = {s: x for s, x in left.items() if s not in target}
        assert {r.source: r.target for r in got} == pytest.approx(target)


def test_mix_keeps_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(i, "one two three", "s", i, i, i) for i in range(9)], "doc_id long, text string, source string, Size long, mix_row long, copy long")
    out = mixing.mixed_rows(mixing.mix_sources(docs)).collect()
    assert sum(len(r.text.split()) for r in out) == pytest.approx(1.5 * 27, abs=1)
    assert all(r.Size_before == r.mix_row_before == r.copy_before == r.doc_id and r["copy"] in (1, 2) for r in out)


def test_pipeline_keeps_clean_documents(spark, scratch_dir):
    rng = random.Random(9)
    clean = [sentence(rng, 60) for _ in range(40)]
    leaked, item = f"{clean[0]} {clean[39]}", clean[39]
    texts = [*clean[:39], clean[3], f"{clean[4]} more", leaked, f"{sentence(rng, 40)} mail ann@example.org now"]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(39), 42} and all(kept[i] == clean[i] for i in range(39)) and "ann@" not in kept[42]
    mix = corpus_pipeline.run(spark, scratch_dir)
    words = sum(len(t.split()) for t in kept.values())
    assert {r.doc_id for r in mix.collect()} <= set(kept)
    assert sum(len(r.text.split()) for r in mix.collect()) == pytest.approx(1.5 * words, abs=2)


def test_languages_and_rejects(spark):
    rng = random.Random(4)
    pick = lambda words, n: " ".join(rng.choice(words.split()) for _ in range(n))
    a, b = "the and with that from they have this", "der und nicht eine auch sich werden für"
    known = spark.createDataFrame([(pick(a, 30), "en") for _ in range(40)] + [(pick(b, 30), "de") for _ in range(40)] + [(None, "en"), ("", None)], "text string, lang string")
    names, table = languages.learn_languages(known)
    rows = [(1, pick(a, 12), None, None, None), (2, pick(b, 12), "de-AT", "at", "x.at"), (3, None, "en", "com", "y.com"), (4, "", None, None, None), (5, "xy", "de", "at", "x.at"), (1, "the", None, None, None)]
    got = languages.identify_languages(spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string"), names, table).collect()
    assert sorted((r.id, r.language) for r in got) == [(1, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "de")]


def test_a_language_is_learnt_however_small_the_share_drawn(spark):
    texts = spark.range(12_000_000).selectExpr("id as doc_id", "'the and with that' as text", "'en' as lang")
    names, table = languages.learn_languages(texts, sample=10)
    assert names == ["en"] and table[0, :-1].max() > table[-1, 0]


def test_every_declared_language_is_learnt(spark):
    """More languages than any fixed list would hold, made up with words of their own; tags differ in case and region."""
    rng = random.Random(9)
    names = [a + b + "x" for a in "abcdefghijklmnop" for b in "abcdefghijklmno"]
    words = {name: sentence(rng, 12).split() for name in names}
    text = lambda name: " ".join(rng.choice(words[name]) for _ in range(30))
    known = [(text(name), tag) for name in names for tag in (name, name.upper(), f"{name}-US")]
    learnt, table = languages.learn_languages(spark.createDataFrame(known, "text string, lang string"))
    assert learnt == names
    rows = [(name, text(name), None, None, None) for name in names]
    docs = spark.createDataFrame(rows, "id string, text string, declared string, suffix string, host string")
    assert all(r.language == r.id for r in languages.identify_languages(docs, learnt, table).collect())


def test_quality_learns_from_positives_alone(spark):
    rng = random.Random(6)
    good = [sentence(rng, rng.randint(20, 90)) for _ in range(300)]
    bad = [" ".join(f"{w}$$$" for w in sentence(rng, 40).split()) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 200)] + [(i, 0) for i in range(300, 340)] + [(None, 1), (5, None)], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    held_out = [*range(200, 300), *range(340, 360)]
    assert sum((score[i] >= 0.3) == (i < 300) for i in held_out) >= 0.95 * len(held_out)
    assert all(0 <= s <= 1 for s in score.values()) and len(score) == 362
    assert quality.fit_quality(docs, labels.where("quality = 0")) is None
    trusted_only = quality.fit_quality(docs, labels.where("quality = 1"))
    alone = {r.doc_id: r.score for r in quality.score_quality(docs, trusted_only).collect()}
    assert alone == score


def test_share_of_good_texts_is_estimated_without_bad_labels():
    import numpy as np

    rng = np.random.default_rng(4)
    texts = lambda n, middle: rng.normal(middle, 1, (n, quality.FEATURES))
    trusted = texts(2000, 0)
    for share in (0.2, 0.5, 0.8):
        n = int(4000 * share)
        unlabelled = rng.permutation(np.concatenate((texts(n, 0), texts(4000 - n, 1.5))))
        assert abs(quality.estimate_prior(trusted, unlabelled) - share) < 0.05


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    evidence = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("key").alias("suffix"), F.col("source").alias("host"))
    assert repeated_passages.remove_repeated_passages(docs).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert identifiers.find_identifiers(docs).count() == 0
    assert decontamination.find_leaks(docs, bench).count() == 0
    assert mixing.mix_sources(docs).count() == 0
    assert languages.identify_languages(evidence, *languages.learn_languages(docs)).count() == 0
    assert quality.score_quality(docs, None).count() == 0
