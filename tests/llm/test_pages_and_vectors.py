"""Page, vector and message operators on rows made up for the tests."""

import numpy as np
import pytest

from headroom.llm import components, html, quotes, urls, vectors


def test_components_of_chains_stars_and_rings(spark):
    rng = np.random.default_rng(2)
    links = [(i, i + 1) for i in range(30)] + [(100, 101 + i) for i in range(50)] + [(200, 201), (201, 202), (202, 200)]
    links += [tuple(map(int, p)) for p in rng.integers(300, 400, (60, 2))]
    group = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in range(len(group)):
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(group) and {r.node: r.component for r in found} == group


def test_vectors_link_exactly_the_close_ones(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((30, 16))
    rows = [b + rng.standard_normal(16) * 0.05 for b in base for _ in range(4)] + [base[0], base[0], base[0] * 2]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got = vectors.near_duplicate_vectors(table).toPandas().set_index("vec_id").sort_index()
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    found = got.n_links.iloc[: len(rows)].to_numpy()
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.98 * near.sum()
    assert (got.n_links.loc[1000:] == 0).all() and got.kept.loc[1000:].all()
    assert got.component_id.iloc[:120].tolist() == [i // 4 * 4 for i in range(120)]


def test_links_of_large_groups_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(vectors, "COMPARED_AT_ONCE", 2000)
    rng = np.random.default_rng(6)
    center = rng.standard_normal(24)
    rows = np.concatenate([center + rng.standard_normal((300, 24)) * 0.12, rng.standard_normal((200, 24))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, rep string")
    got = vectors.near_duplicate_vectors(table).toPandas().set_index("vec_id").sort_index()
    assert (got.n_links <= near.sum(axis=1)).all() and got.n_links.sum() >= 0.99 * near.sum()
    assert (got.component_id[:300] == 0).all() and got.kept[300:].all()


def test_no_vectors(spark):
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style></head><body class="has-sidebar"><header>Site
</header><nav><ul><li>Home<li>Shop</ul></nav><div id="wrap"><div class="cookie-notice">We use cookies</div><article>
<h1>Rivers &amp; stones</h1><p>One  long
paragraph about <b>rivers</b>.<br>Next line<p>Short.<script>var t="</p>";</script><form>Search</form><ul><li>first<li>second</ul>
</article><section class="comments"><p>A reader says something rather long about this article.</p></section></div>
<aside>Related</aside><footer>&copy; nobody"""


@pytest.mark.parametrize(("page", "text"), [
    (PAGE, "Rivers & stones\nOne long paragraph about rivers. Next line\nShort.\nfirst\nsecond"),
    (None, ""), ("", ""), ("plain words", "plain words"), ("<nav>menu</nav>", ""), ("<p>a<p>b", "a\nb"), ("</div><p", ""),
])
def test_main_text(page, text):
    assert html.main_text(page) == text


def test_url_verdicts(spark):
    cases = [
        ("http://Blog.Example.ORG/es/1?x", "example.org/es/", "block"), ("https://example.org/en/12", "example.org/en/1", "block"),
        ("https://example.org/en/2#t", "org/", "allow"), ("http://notexample.org/es/1", "org/", "allow"),
        ("http://a.com/fr/1", "com/fr/", "allow"), ("http://a.com/de/1", "com/de/", "block"),
        ("http://casino-win.net/en/5", None, "block"), ("http://weather-news.net/en/5", None, "allow"),
        (None, None, "allow"), ("no url", None, "allow"), ("http://", None, "allow"), ("http://b.org", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, (u, *_) in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: r for r in urls.judge_urls(pages, urls.learn_filter(urls.labelled_urls(spark))).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(len(cases))] == [c[1:] for c in cases]
    assert (got[0].host, got[0].path, got[8].host) == ("blog.example.org", "/es/1", "")


def test_replies_find_what_they_quote(spark):
    mails = [
        (1, "user", "How deep is the river?\nI plan to swim."), (2, "user", "Lunch at noon?"),
        (3, "assistant", "> How deep is  the RIVER?\nTwo metres."), (4, "user", ">> How deep is the river?\n> Two metres.\nThanks!"),
        (5, "user", "> Lunch at noon?\n\nYes."), (6, "user", "> never written\nHm."), (7, "user", None), (7, "user", None),
    ]
    found = quotes.conversations(spark.createDataFrame(mails, "message_id long, role string, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.reply_to, r.depth, r.text) for r in found} == {
        1: (1, None, 0, mails[0][2]), 2: (2, None, 0, mails[1][2]), 3: (1, 1, 1, "Two metres."), 4: (1, 3, 2, "Thanks!"),
        5: (2, 2, 1, "Yes."), 6: (6, None, 0, "Hm."), 7: (7, None, 0, "")}
    assert len(found) == 7


def test_replies_to_copied_messages_stay_in_their_conversation(spark):
    """Made-up mails: equal conversations in a row, then equal answers to different questions."""
    mails = [m for i in range(0, 80, 2) for m in ((i, "Hello"), (i + 1, "> Hello\nHi"))]
    links = {i: i - 1 if i % 2 else None for i in range(80)}
    mails += [(100, "Is it open?"), (101, "> Is it open?\nYes.\nBye."), (102, "Is it far?"), (103, "> Is it far?\nYes.\nBye."),
              (104, ">> Is it open?\n> Yes.\n> Bye.\nGood."), (105, ">> Is it open?\n> Yes.\nFine.")]
    links |= {100: None, 101: 100, 102: None, 103: 102, 104: 101, 105: 101}
    table = spark.createDataFrame([(i, "user", t) for i, t in mails], "message_id long, role string, text string")
    assert {r.message_id: r.reply_to for r in quotes.conversations(table).collect()} == links
