"""Main text of invented pages whose layouts the labeller has not seen, gradients and odd markup."""

from __future__ import annotations

import numpy as np

from tessera.llm.pages import Labeller, blocks, main_text, padded, train

SCHEMA = "page_id long, url string, html string, text string"
WORDS = "The river rose again after a week of rain, and the old bridge was closed to all traffic until further notice."


def page(i: int, outer: str, name: str) -> tuple[str, str]:
    """An invented page and its main text."""
    story = [f"Story {i} &amp; more", f"{WORDS} <b>Part</b>\n {i}.", f"{WORDS[:60]}<br>{i}"]
    body = f"<h1>{story[0]}</h1><p>{story[1]}<p>{story[2]}</p>"
    page = (f"<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body><header>Site</header>"
            f"<nav><ul><li><a href='/a>b'>Home</a><li><a>News</a></ul></nav><div class=cookie-notice>{WORDS[:50]}</div>"
            f"<{outer} class='{name}'>{body}</{outer}><div id=comments><p>{WORDS}</p></div><footer>&copy; {i}</footer></body></html>")
    return page, f"Story {i} & more\n\n{WORDS} Part {i}.\n\n{WORDS[:60].strip()} {i}"


def test_unseen_layouts(spark):
    known = [(i, "u", page(i, "article", "x")[0], "") for i in range(60)]
    model = train(spark.createDataFrame(known, SCHEMA))
    cases = [page(i, outer, name) for i, (outer, name) in enumerate(
        [("div", "post-content"), ("section", "main"), ("article", ""), ("div", "story"), ("main", "page")] * 4)]
    odd = [None, "", "<", "<p", "<script>never closed", "<!-- never closed <p>x</p>", "<nav><a>x</a></nav>"]
    rows = spark.createDataFrame([(i, None, p, "z") for i, p in enumerate([*(p for p, _ in cases), *odd])], SCHEMA)
    got = {r.page_id: r for r in main_text(rows, model).collect()}
    assert sum(got[i].text == text for i, (_, text) in enumerate(cases)) >= 18
    assert all(got[len(cases) + k].text == "" for k in (0, 1, 4, 5))
    assert len(got) == len(cases) + len(odd) and all(r.n_chars == len(r.text) for r in got.values())
    assert main_text(rows.limit(0), train(rows.limit(0), steps=2)).count() == 0


def test_blocks():
    found = blocks("a<b>b</b> c&nbsp;&#100;<P>e<p>f<textarea><p>no</textarea><br/>g</div><style>x</style><img alt='>'>h &lt;p&gt;")
    assert [b.text for b in found] == ["ab c d", "e", "f", "g", "h <p>"]


def test_stray_quotes_keep_the_text():
    page = """<p title='Bob's page'>First words.</p><p>Second: don't stop.</p><p class=it's data-x=a"b>Third.
              <p title="a>b" 'c>Fourth's</p><p x='>'y="'">Fifth</p><p a = "1>2" b=>Sixth"""
    assert [b.text for b in blocks(page)] == ["First words.", "Second: don't stop.", "Third.", "Fourth's", "Fifth", "Sixth"]


def test_time_grows_with_the_page_on_broken_markup():
    import time

    for part in ("<p ", "<p a='", "<div>x", "<! ", "<head>", "</x>", "<x>y</z>", '<p a="b', "<p a=b=", "<!-- "):
        start = time.perf_counter()
        blocks(part * 60_000)
        assert time.perf_counter() - start < 5, part


def test_gradients():
    rng = np.random.default_rng(2)
    model = Labeller(hidden=3)
    model.weights = [w.astype(float) for w in model.weights]
    x, mask = padded([rng.normal(size=(n, model.weights[0].shape[0])) / 9 for n in (4, 2, 1)])
    labels = rng.random(mask.shape) < 0.5
    _, slopes = model.gradients(x, mask, labels)
    for k, weight in enumerate(model.weights):
        at = tuple(rng.integers(0, n) for n in weight.shape)
        losses = []
        for step in (1e-2, -2e-2):
            weight[at] += step
            losses.append(model.gradients(x, mask, labels)[0])
        weight[at] += 1e-2
        assert np.isclose((losses[0] - losses[1]) / 2e-2, slopes[k][at], rtol=0.02, atol=2e-5)


def test_training_fetches_only_its_sample(spark, small_results):
    """The pages of all partitions' own samples would not fit what may be sent to the driver."""
    pages = spark.range(1500).selectExpr("id AS page_id", "'u' AS url", "concat('<article><p>', repeat(sha2(string(id), 512), 40)) AS html")
    assert train(pages.repartition(40), sample_pages=60, steps=2)
