"""Vector search, page text and chat formatting, on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablescrub.llm import chat, page_text, vector_search


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS", 64)
    monkeypatch.setattr(vector_search, "QUERIES", 16)
    rng = np.random.default_rng(1)
    made = [(i, (rng.normal(size=8) / 3).tolist()) for i in range(300)]
    made += [(300 + i, made[40][1]) for i in range(60)]  # many ties
    odd = [(400, None), (420, [0.1, None] + [0.0] * 6), (440, [float("nan")] * 8), (460, [float("inf")] * 8), (480, [0.5, 0.5]), (481, [0.5, -0.5]), (500, [])]
    vectors = vector_search.quantised(spark.createDataFrame([*made, made[3], *odd], "vec_id long, embedding array<float>"))
    got = sorted(tuple(r) for r in vector_search.top_k(vectors.where("id % 20 = 0"), vectors, 5).collect())
    whole = [(i, np.floor(64 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in [*made, odd[4], odd[5]]]
    want = []
    for i, q in whole:
        if i % 20 == 0:
            best = sorted((-int(q @ x), j) for j, x in whole if j != i and len(x) == len(q))[:5]
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert got == sorted(want)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""), ("", ""), ("<nav><a href=x>Home</a></nav>", ""),
        ("<html><body><header>Site</header><article><h1>A &amp; B</h1><p>One\n two<p>Three <b>four</b><div class='comments'><p>Nice!</p></div></article><footer>(c)</footer>", "A & B\n\nOne two\n\nThree four"),
        ("<article><p>x<script>var a='</p>'</script>y</p><!-- <p>no</p> --><form><p>Name</p></form><p>end</p></article>", "xy\n\nend"),
        ("<article><p>Last words</article>", "Last words"),
        ("<article><p>One <svg class='i'/> two<p>Three<svg><text>no</text></svg></article>", "One two\n\nThree"),
        ("<article><p class=\"a\"\">One<p title=it's>Two<p>isn't<p data-x = 'a > b'>Three</article>", "One\n\nTwo\n\nisn't\n\nThree"),
        ("<article><p>Text<div class='ad-slot'>Buy</div><div class=ad-container>Now</div><div id='reader-comments'><p>Me too</div><ul class='comment-thread'><li>No</ul></article>", "Text"),
        ("<div class='cookie-notice'>We use cookies</div><main><p>Text</p><aside>Ad</aside></main>", "Text"),
    ],
)
def test_main_text(spark, page, text):
    assert page_text.main_text(page, _tree(spark)) == text


def _tree(spark, found=[]):
    if not found:
        found.append(page_text.train_tree(spark))
    return found[0]


def test_pages_without_article(spark):
    body = " ".join(["word"] * 40)
    page = f"<ul id=menu><li><a href=a>A</a><li><a href=b>B</a></ul><p>{body}</p><p>{body}</p><p>{body}</p>"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None)], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(pages).collect()}
    assert got == {1: ("\n\n".join([body] * 3), 3 * 199 + 4), 2: ("", 0)}


def test_paragraphs_of_div_pages_are_kept_among_links(spark):
    """Pages laid out with div elements only: a block's own words and links decide, whatever stands next to it."""
    link, short = "<div><a href=a>More of this</a></div>", "<div>Two words</div>"
    for size in (15, 40, 300):
        body = " ".join(["word"] * size)
        for before in ("", link, short):
            for after in ("", link, short, link + short):
                text = page_text.main_text(f"<div>{before}<div>{body}</div>{after}</div>", _tree(spark))
                assert body in text and "More of this" not in text


@pytest.mark.parametrize("names", ["layout has-sidebar", "site-content no-sidebar", "post-content ad-free", "sidebar"])
def test_layout_around_an_article_is_no_furniture(spark, names):
    page = f"<div class='{names}'><article><p>Main text</p><div class='share'>Tell others</div></article></div><div class='site-footer'>Imprint</div>"
    assert page_text.main_text(page, _tree(spark)) == "Main text"


def test_articles_within_furniture_are_teasers_beside_a_free_one(spark):
    page = "<article>Main text</article><div class='related-posts'><article>Read this too</article></div>"
    assert page_text.main_text(page, _tree(spark)) == "Main text"


def test_turns_come_back_exactly():
    rng = random.Random(3)
    parts = ["<turn ", "</turn>\n", "\\", "<", "/turn", ">", "user", "\n", "é", "turn", "\\### Assistant: </turn> ok"]
    for _ in range(3000):
        roles, texts = (["".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(3)] for _ in range(2))
        roles[1] = "assistant"
        whole, mask = chat.format_turns(roles, texts)
        assert chat.read_turns(whole) == list(zip(roles, texts))
        assert chat.unescape(whole[slice(*mask[-1])]) == texts[1] or roles.count("assistant") > 1


def test_trees_rank_branches(spark):
    rows = [(1, None, 9, "user", "hi", 0.0), (2, 1, 9, "assistant", "good", 1.0), (3, 1, 9, "assistant", None, 0.1), (4, 3, 9, "user", "bye", None), (5, 77, 8, "user", "lone", 0.0)]
    rows += [(100 + k, 99 + k if k else None, 7, "user", str(k), 0.0) for k in range(20)]
    messages = spark.createDataFrame(rows, "node long, parent long, tree long, role string, text string, score double")
    got = {(r.tree, r.path): [t for _, t in chat.read_turns(r.text)] for r in chat.format_trees(messages, branches=None).collect()}
    assert got == {(9, 1): ["hi", "good"], (9, 2): ["hi", "", "bye"], (8, 1): ["lone"], (7, 1): [str(k) for k in range(20)]}
    assert chat.format_trees(messages.limit(0)).count() == 0
    assert {r.tree: r.path for r in chat.format_trees(messages).collect()} == {9: 1, 8: 1, 7: 1}


def test_repeated_turns_and_nulls(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 1, "assistant", "b"), (None, 0, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.tree: (r.n_turns, r.loss_chars) for r in chat.digest(chat.format_trees(chat.conversation_messages(table))).collect()}
    assert got == {1: (3, 2), None: (1, 0)}
