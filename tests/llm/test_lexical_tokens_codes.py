"""Lexical search, subword tokens and vector codes against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablescrub.llm import lexical_search, subwords, vector_codes


def ranked(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    """Every document scored for every query."""
    lower = str.maketrans(lexical_search.UPPER, lexical_search.LOWER)
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(lower))
    counted = [(i, Counter(split(text))) for i, text in docs if i is not None and split(text)]
    n, everything = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = set()
    for query in {i for i, _ in queries if i is not None}:
        terms = {t for i, text in queries if i == query for t in split(text)}
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in terms if t in holding}
        found = []
        for i, c in counted:
            norm = 50 + 50 * c.total() * n // everything
            found.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t, w in weights.items()), i))
        out |= {(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(f for f in found if f[0])[:k], 1)}
    return out


@pytest.mark.parametrize("every_term", [False, True])
def test_search_matches_full_scoring(spark, monkeypatch, every_term):
    monkeypatch.setattr(lexical_search, "FEW_TERMS", 0 if every_term else 1000)
    monkeypatch.setattr(lexical_search, "QUERIES", 4)
    rng = random.Random(3)
    words = [f"w{k}" for k in range(60)] + ["É", "é", "Straße", "x_y", "A1"]
    text = lambda most: " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randrange(most)))
    docs = [(i, text(60)) for i in range(700)] + [(1000 + i, "W3 w7, w7!") for i in range(80)]  # the latter tie
    docs += [(2000, None), (2001, ""), (2002, "... !"), (None, "w1 w2"), (2003, "w9 " * 5000), (5, "w1 w60")]
    queries = [(i, text(12)) for i in range(9)] + [(20, None), (21, "nowhere"), (22, "w7 W3"), (22, "w9"), (None, "w1")]
    frame = spark.createDataFrame([(*d, "made up") for d in docs], "doc_id long, text string, term string").repartition(3)
    got = lexical_search.search(frame, spark.createDataFrame(queries, "query_id long, text string"), 10)
    assert {tuple(r) for r in got.collect()} == ranked(docs, queries, 10)


def test_search_in_blocks_opens_few(monkeypatch):
    """Entries of common terms are left closed where they cannot matter."""
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    lengths, norms = [10] * 400, np.full(400, 50)
    entries = {b"rare": [x for p in range(8) for x in (p, 9)], b"common": [x for p in range(400) for x in (p, 1)]}
    rows = [r for r in lexical_search._shard_rows(0, list(range(400)), lengths, entries) if r["term"]]
    lists = [lexical_search.Entries(r | {"weight": 5000 if r["term"] == "rare" else 5}, {10: 50}, norms) for r in rows]
    ids, scores = lexical_search.best_of_shard(lists, np.arange(400), 5)
    assert ids.tolist() == [0, 1, 2, 3, 4] and len(set(scores.tolist())) == 1
    assert len(lists[0].opened) == 2 and len(lists[1].opened) == 2


def test_search_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "w1")], "query_id long, text string")
    assert lexical_search.search(docs, queries).count() == 0
    assert lexical_search.search(queries.toDF("doc_id", "text"), queries.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_tokens_match_merging(spark, vocabulary):
    rng = random.Random(5)
    letters = "aabbeeiinnoottsshh  \n\t\r\x0b\x1c\xa0　'sdré́ÀßİΣς漢字🙂0123.,!?«»\x00"
    texts = ["".join(rng.choices(letters, k=rng.randrange(50))) for _ in range(3000)]
    texts += ["".join(rng.choices("ahohel", k=rng.randrange(40))) for _ in range(2000)] + ["a" * k for k in range(70)]
    texts += ["<|endoftext|>", "x<|startoftext|>y <|endoftext|><|endoftext|>", "ha" * 50_000, "one two\n" * 200_000, "", None]
    frame = spark.createDataFrame([(i, t, "made up") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(4)
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    got = subwords.decode_texts(subwords.encode_texts(frame, vocabulary), vocabulary).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = expected[row.doc_id].ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False)


def test_other_vocabularies_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="ends of words"):
            subwords.WordPieces(file.read())


def coded(rows: list[tuple], entries: int, rounds: int, parts: int = 2) -> tuple[dict, list]:
    """Codes and codebooks with every distance computed."""
    x = np.array([v for _, v in sorted(rows)], np.int64)
    width = x.shape[1] // parts
    books, result = [], []
    for p in range(parts):
        own = x[:, p * width : (p + 1) * width]
        book = own[:entries].copy()
        for last in [False] * rounds + [True]:
            distance = ((own[:, None] - book[None]) ** 2).sum(2)
            code = distance.argmin(1)
            if not last:
                book = np.array([own[code == e].sum(0) // (code == e).sum() if (code == e).any() else book[e] for e in range(len(book))])
        books.append(book)
        result.append((code, distance.min(1)))
    return {(i, tuple(int(c[k]) for c, _ in result), int(sum(d[k] for _, d in result))) for k, (i, _) in enumerate(sorted(rows))}, books


def test_codes_match_full_comparison(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-400, 400, 6).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[3][1]) for i in range(300)] + [rows[7]]  # copies, one of them of a whole row
    odd = [(2000, None), (2001, [1, None, 3, 4, 5, 6]), (2002, [1, 2]), (2003, []), (None, [0] * 6)]
    frame = spark.createDataFrame([(*r, 1) for r in rows + odd], "id long, vector array<long>, error_before int").repartition(5)
    codes, books = vector_codes.compress(frame, parts=2, entries=16, rounds=3)
    want, want_books = coded(rows, 16, 3)
    got = codes.collect()
    assert len(got) == len(rows) and {(r.id, tuple(r.codes), r.error) for r in got} == want
    assert all((a == b).all() for a, b in zip(books, want_books)) and codes.columns == ["id", "vector", "error_before", "codes", "error"]


def test_codes_of_few_huge_or_no_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, "id long, vector array<long>")
    codes, _ = vector_codes.compress(frame([(1, [2**62, 0]), (2, [-(2**62), 5])]), parts=2)
    assert {(r.id, tuple(r.codes), r.error) for r in codes.collect()} == {(1, (0, 0), 0), (2, (1, 1), 0)}
    for rows in ([], [(1, None)], [(1, [1, 2, 3])]):
        codes, books = vector_codes.compress(frame(rows), parts=2)
        assert codes.count() == 0 and not books
