"""Page extraction, whitening and ranked search on small made-up rows, against plain Python versions."""

import collections
import math
import re

import numpy as np
import pytest

from lapsehouse.llm import text_search, whitening
from lapsehouse.llm.html_text import extract_main_text, main_text
from lapsehouse.llm.text_search import length_stratified_index, search
from lapsehouse.llm.whitening import Spectrum, whiten

LONG = "A sentence that goes on for a while, as articles do. " * 4
P = f"<p>{LONG}</p>"
TEXT = LONG.strip()


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("<html><body><nav><a href=x>Home</a></nav></body></html>", ""),
        ("plain &lt;b&gt; text&nbsp;&#8212; 3 < 4 <!-- gone", "plain <b> text — 3 < 4"),
        # An unclosed paragraph, formatting within words, and a script that holds a tag.
        ("<article><h1>T</h1><p>a<b>b</b> c<br>d<script>var x='</p>'</script><p>e</article><footer>f</footer>", "T\nab c d\ne"),
        # Without an article element, the densest parts side by side are taken, and a short one among them stays.
        (f"<div>Shop</div><div>{P}{P}<p>Yes.</p></div><div>Call us</div>", f"{TEXT}\n{TEXT}\nYes."),
        # A part beside the chosen one stays if it is as dense, and so does the title; lists of links go.
        (f"<div><h1>T</h1><div>{P}{P}{P}</div><div>{P}</div><ul><li><a href=x>{LONG}</a></ul></div>", "\n".join(["T"] + [TEXT] * 4)),
        # Names tell what isn't the article, unless they are those of a wrapper.
        (
            f"<div class='page with-sidebar'><header>Site</header><main><h1>T</h1>{P}</main><div id=sidebar>{P}{P}{P}</div></div>"
            f"<div class='cookie-notice'>{P}</div><section class=comments><article>{P}{P}{P}</article></section>",
            f"T\n{TEXT}",
        ),
        (f"<article><header><h1>T</h1></header>{P}<form>{P}</form><table><tr><td>1<td>2</table></article>", f"T\n{TEXT}\n1\n2"),
        ("<article><p>cut off in a <a href='x", "cut off in a"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_hostile_pages_take_little_time():
    for part in ("<a ", "<div>", "</p>", "<b><p>", "<a href='", "<script", "<li><b>", "<!--"):
        main_text(part * 20_000)


def test_extract_main_text_of_odd_rows(spark):
    rows = [(1, "u", "<p>é</p>", "t"), (1, "u", "<p>é</p>", "t"), (None, None, None, "t"), (2, "v", "", None), (3, "w", P * 3000, "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {(r.page_id, r.url, r.n_chars) for r in extract_main_text(pages).collect()}
    assert got == {(1, "u", 1), (None, None, 0), (2, "v", 0), (3, "w", 3000 * (len(TEXT) + 1) - 1)}
    assert extract_main_text(pages).count() == 5
    assert extract_main_text(pages.limit(0)).count() == 0


def scatter(vectors):
    away = vectors - vectors.mean(0)
    return away.T @ away


@pytest.mark.parametrize("kind", ["any", "few directions", "unequal scales", "equal", "one entry"])
def test_spectrum_follows_every_vector(kind):
    rng = np.random.default_rng(3)
    rows = {
        "any": rng.integers(-99, 99, (200, 12)),
        "few directions": rng.integers(-9, 9, (200, 2)) @ rng.integers(-9, 9, (2, 12)),
        "unequal scales": (rng.normal(size=(200, 12)) * np.geomspace(1e5, 1, 12)).astype(int),
        "equal": np.repeat(rng.integers(-9, 9, (1, 12)), 5, 0),
        "one entry": rng.integers(-9, 9, (30, 1)),
    }[kind]
    width = rows.shape[1]
    parts = []
    for part in np.array_split(rows, 3):
        parts.append(Spectrum(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width)))
        for x in part:
            parts[-1].add(x)
    whole = parts[0]
    for other in parts[1:]:
        whole.combine(other)
    assert whole.n == len(rows) and (whole.sums == rows.sum(0)).all()
    size = max(np.abs(scatter(rows)).max(), 1)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, scatter(rows), atol=1e-11 * size)
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(width), atol=1e-11)


def test_whiten(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TASK_VECTORS", 10)  # several rounds of combining
    monkeypatch.setattr(whitening, "TASK_SPECTRA", 3)
    rng = np.random.default_rng(5)
    vectors = [[float(v) for v in x] for x in rng.normal(size=(120, 6)).astype(np.float32) * [5, 4, 3, 2, 1, 0.5]]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0] * 5]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:1] * 50 + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string")
    got = whiten(table).toPandas()
    assert sorted(got.vec_id.unique()) == list(range(170)) and len(got) == 680
    x = np.floor(256 * np.array(vectors)).astype(int)
    values, turn = np.linalg.eigh(scatter(x) / 120)
    for k in range(1, 5):
        own = got[(got.component == k) & (got.vec_id < 120)].sort_values("vec_id")
        want = (x - x.mean(0)) @ turn[:, -k] / np.sqrt(values[-k])
        assert np.allclose(own.whitened * np.sign(own.whitened[own.index[0]] * want[0]), want)
        assert np.allclose(own.explained, values[-k] / values.sum())
        assert (own.deviation == np.square(120 * x - x.sum(0)).sum(1)).all()
    assert (got.n == 120).all() and got.identity_error.max() < 1e-9
    assert whiten(table.where("vec_id >= 120")).count() == 0  # all vectors equal
    assert whiten(table.limit(0)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    """Score every document for every item."""
    found = [(i, collections.Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n = len(found)
    total = sum(sum(c.values()) for _, c in found)
    df = collections.Counter(t for _, c in found for t in c)
    asked = collections.defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for doc, counts in found:
            m = 10 + 90 * sum(counts.values()) * n // total
            parts = [math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in wanted if counts[t]]
            scores.append((-sum(parts), doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:top])]
    return out


def test_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(text_search, "STRETCH_BYTES", 2000)
    monkeypatch.setattr(text_search, "PASS_TERMS", 40)  # several passes
    rng = np.random.default_rng(11)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "日本", "X9", "common"]
    docs = [(int(i), " ".join(rng.choice(words, rng.integers(1, 40)) if i % 9 else ["common", "-", "w1"])) for i in rng.permutation(400)]
    docs += [(400, "common " * 20_000), (401, ""), (402, None), (403, " .,;"), (None, "common"), (404, "ünï"), (404, "ünï common")]
    items = [(i, " ".join(rng.choice(words, 12))) for i in range(12)]
    items += [(12, "COMMON common"), (13, None), (14, ""), (15, "unknown"), (0, "w1 w2"), (16, "w1 common")]
    table = spark.createDataFrame([(*d, 1, "m") for d in docs], "doc_id long, text string, m int, terms string").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    index = length_stratified_index(table)
    assert sorted(map(tuple, search(index, asked, top=5).collect())) == sorted(ranked(docs, items, 5))
    assert search(length_stratified_index(table.limit(0)), asked).count() == 0
    assert search(index, asked.limit(0)).count() == 0
