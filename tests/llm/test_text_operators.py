"""The training-text operators on small made-up rows, against plain Python versions.

All texts, credentials among them, are made up for these tests.
"""

import hashlib
import itertools
import os
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lapsehouse.llm import exact_duplicates as exact
from lapsehouse.llm import fingerprints, language_model, mixing, near_duplicates, quality, queries, sharding, url_filter
from lapsehouse.llm import secret_scan, sentencepiece_fst
from lapsehouse.llm.components import connected_components

LONG = " ".join(f"w{i}" for i in range(30_000))
STORY = "the quick brown fox jumps over the lazy dog and runs far away into the dark wood before night falls again"
ROWS = [
    (7, STORY, "en", "b"),
    (3, STORY.replace(" ", "  "), "en", None),
    (3, STORY.replace(" ", "  "), "en", None),
    (5, STORY.upper() + " now", "en", "a"),
    (9, None, None, "a"),
    (8, "", "en", "a"),
    (10, " \t\n", "en", "b"),
    (None, STORY, "en", "b"),
    (11, "one", "en", "b"),
    (12, LONG, "en", "b"),
    (13, LONG + " more", "en", "b"),
    (14, "ünï ☃ 日本\u00a0x", "de", "b"),
]
SCHEMA = "doc_id long, text string, lang string, source string, key string, part int, document string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "k", 1, "d") for r in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]


def test_exact_duplicates(docs, empty, monkeypatch):
    monkeypatch.setattr(exact, "PART_BYTES", 1000)  # the long texts need more than their first bytes
    rows = exact.exact_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    story = [r for r in rows if r.text_sha256 == hashlib.sha256(STORY.encode()).hexdigest()]
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in story) == [(0, 3, 4), (3, 3, 4), (3, 3, 4), (7, 3, 4)]
    assert [r.doc_id for r in story if r.kept] == [3]
    assert {r.doc_id: r.keep_id for r in rows if r.doc_id in (8, 9, 10, 12, 13)} == {8: 8, 9: 8, 10: 10, 12: 12, 13: 13}
    kept = exact.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in rows)
    assert exact.exact_duplicates(empty).count() == 0


def test_radix_groups_are_equal_texts():
    texts = [b"a" * n for n in (0, 7, 8, 9, 40, 41, 40, 8)] + [b"a" * 39 + b"b", b""]
    groups = sorted(sorted(g) for g in exact.equal_texts(texts))
    assert groups == [[0, 9], [1], [2, 7], [3], [4, 6], [5], [8]]


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [[f"t{rng.integers(0, 4000)}" for _ in range(n)] for n in (3, 6, 40, 80, 200, 200)]
    rows = []
    for i in range(240):
        text = list(base[i % len(base)])
        for _ in range(rng.integers(0, 1 + len(text) // 12)):
            text[rng.integers(0, len(text))] = f"x{rng.integers(0, 10**6)}"
        rows.append((i, " ".join(text)))
    sets = {i: set(zip(words(t), words(t)[1:])) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2, 0.8).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root(i)) for i in sets}


def test_near_duplicates_behind_a_common_passage(spark):
    rows, pairs = [], {}
    for group in range(0, 3000, 500):
        passage = " ".join(f"p{group}_{i}" for i in range(201))
        pairs[group + 301] = group + 300  # 200 of their 248 shingles are the same
        for i in range(group, group + 500):
            rows.append((i, f"{passage} {' '.join(f'd{i}_{k}' for k in range(24 if i - group in (300, 301) else 60))}"))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2, 0.8).collect()
    assert {r.doc_id: r.component_id for r in found if r.component_id != r.doc_id} == pairs


def test_near_duplicates_of_odd_rows(docs, empty):
    rows = near_duplicates.near_duplicates(docs).collect()
    found = {(r.doc_id, r.component_id, r.kept) for r in rows}
    assert len(rows) == len(ROWS)
    assert {(3, 3, True), (7, 3, False), (5, 3, False), (None, None, True), (8, 8, True), (9, 9, True), (12, 12, True), (13, 12, False)} <= found
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(ROWS) - 3
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(1, 12)] + [(20, 30), (30, 25)]
    found = connected_components(spark.createDataFrame(chain[::-1], "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 1) for i in range(2, 13)} | {(30, 20), (25, 20)}


def test_fingerprints_with_the_next_document(docs, empty):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    by_id = sorted(((r[0], r[1] or "") for r in ROWS if r[0] is not None and r[0] != 3), key=lambda r: r[0])
    by_id = [(3, STORY.replace(" ", "  "))] + by_id
    for (i, text), (_, after) in zip(by_id[1:], by_id[2:] + by_id[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[3].fingerprint == rows[7].fingerprint != rows[12].fingerprint
    assert rows[12].near_next > 0.95 and 0.4 < rows[13].near_edited < 0.6
    assert rows[None].near_next is None
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_fingerprints_merge_and_contain(spark):
    half = " ".join(LONG.split()[:6000])
    df = spark.createDataFrame([(half, LONG)], "a string, b string").select(*[fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"])
    row = df.select(
        fingerprints.containment(F.col("a"), F.col("b")).alias("inside"),
        fingerprints.containment(F.col("b"), F.col("a")).alias("share"),
        (fingerprints.merged(F.col("a"), F.col("b")) == F.col("b")).alias("same"),
    ).first()
    assert row.inside == 1.0 and abs(row.share - 0.2) < 0.03 and row.same


def test_source_mix(docs, empty, spark):
    rows = mixing.mix_plan(docs).collect()
    total = sum(len(words(r[1])) for r in ROWS)
    assert sum(r["size"] for r in rows) == total and all(r.taken <= 2 * r["size"] for r in rows)
    assert all(r.target <= 2 * r.source_size for r in rows)
    assert mixing.mix_plan(empty).count() == 0
    many = spark.range(6000).selectExpr("id doc_id", "concat('w ', id, ' x') text", "array('a', 'b', null)[int(id % 3)] source")
    taken = {r[0]: r[1:] for r in mixing.mix_plan(many).groupBy("target").agg(F.sum("taken"), F.count("*")).collect()}
    # 18,000 words, 27,000 to take: a stops at 12,000, and b and the null source share 15,000 by 1 to 2.
    assert sorted(round(t) for t in taken) == [5000, 10000, 12000]
    assert all(abs(n - target) < 0.05 * target for target, (n, _) in taken.items())
    assert mixing.mixed_documents(many).selectExpr("sum(size(split(text, ' ')))").first()[0] == sum(n for n, _ in taken.values())


def test_secrets(docs, empty):
    key = "Zq8Rk2Lw9Xv4Tn7Bp3Hd6"
    text = f"ß token: 'abc' api_key=\"{'x' * 6}\" AKIA{'Z9' * 8} {'0a' * 12} AKIA12 {key} release-notes-for-this-example"
    known, found = secret_scan.find_secrets(text)
    assert [(text[a:b], kind) for a, b, kind in known] == [
        ('api_key="xxxxxx', "assign"), ("AKIA" + "Z9" * 8, "access"), ("0a" * 12, "hex")
    ]
    assert [text[a:b] for a, b, _ in found] == [key]
    assert secret_scan.find_secrets("secret=token:abcdefgh")[0] == []
    assert secret_scan.scan_secrets(docs).where("spans = ''").count() == len(ROWS)
    assert secret_scan.scan_secrets(empty).count() == 0


def test_secrets_without_digits_and_beside_known_ones():
    # All keys are made up for the test.
    letters, key, access = "qZxRkWmLwBvXtNcHpJdG", "Zq8Rk2Lw9Xv4Tn7Bp3Hd6", "AKIA" + "Z9" * 8
    for text, secrets in {
        letters: [letters],
        f"{letters}/{letters[::-1]}": [f"{letters}/{letters[::-1]}"],
        f"{access}/{key}": [key],
        f"{key}_{access}": [key],
        f"{letters}/{access}_{key}": [letters, key],
        "getElementByIdAndChangeColour": [],
        "INTERNATIONALIZATION_and_Localization/2024": [],
    }.items():
        assert [text[a:b] for a, b, _ in secret_scan.find_secrets(text)[1]] == secrets


def test_entropy_window_counts_like_a_full_count():
    text = "aabbccddeeffgghhiijjkkllmmnnooppqrstuvwxyz0123456789aaaaaaaaaaaaaaaaaaaaaaa"

    def bits(part):
        shares = [part.count(c) / len(part) for c in set(part)]
        return -sum(p * np.log2(p) for p in shares)

    covered = {i for a in range(len(text) - 19) if bits(text[a : a + 20]) >= 3.9 for i in range(a, a + 20)}
    assert {i for a, b in secret_scan.entropy_peaks(text, 3.9) for i in range(a, b)} == covered


def test_quality_selection(spark, docs, empty):
    good = [(i, f"{STORY} number {i}, and so on.") for i in range(300)]
    junk = [(i, f"$$$ BUY{i} !!! NOW{i} ### ") for i in range(300, 400)]
    both = spark.createDataFrame([(i, t * 5) for i, t in good + junk], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    chosen = {r.doc_id for r in quality.select_good_documents(both, labels).where("selected").collect()}
    assert len(chosen & set(range(300))) >= 297 and not chosen & set(range(300, 400))
    assert quality.good_documents(both, labels).count() == len(chosen)
    assert quality.good_documents(docs, labels.limit(0)).count() == len(ROWS)
    assert quality.select_good_documents(empty, labels).count() == 0


def test_sentencepiece_matches_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    model = sentencepiece_fst.read_model(path)
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = np.random.default_rng(3)
    parts = ["a", "th", "the", " ", "  ", "\n", "er", "ing", "ü", "☃", "▁", "1", "==", "日本", "\0", "aaa"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 30))) for _ in range(3000)]
    transducer = sentencepiece_fst.compiled(model)
    assert [np.frombuffer(transducer.encode(t), np.int32).tolist() for t in texts] == reference.encode(texts)
    rows = queries.encoded_documents(docs, model).collect()
    assert sorted(r.decoded for r in rows) == sorted(r[1] or "" for r in ROWS)
    assert {r.doc_id: r.n_tokens for r in rows if r.doc_id in (8, 9)} == {8: 0, 9: 0}


def test_shards_are_even_and_steady(docs, empty):
    names = [f"s{i}" for i in range(10)]
    before, after = (sharding.claimed_slots(n, 10_007) for n in (names, names[:-1]))
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * 10_007
    placed = sharding.place_documents(docs)
    assert placed.count() == len(ROWS) and placed.select("doc_id", "shard").distinct().count() == len(ROWS) - 1
    assert sharding.place_documents(empty).count() == 0


def test_language_model(spark, docs, empty):
    rng = np.random.default_rng(1)
    follows = {"a": "b", "b": "c", "c": "a"}
    rows = []
    for i in range(300):
        text = [str(rng.choice(list(follows)))]
        for _ in range(40):
            text.append(follows[text[-1]])
        rows.append((i, " ".join(text)))
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").toPandas()
    assert len(scored) and scored.score.sum() > 0.3 * scored.base_score.sum()
    odd = language_model.score_documents(docs).toPandas()
    assert len(odd) == len(ROWS) and np.isfinite(odd.score).all() and (odd.n_tokens > 0).all()
    assert language_model.score_documents(empty).count() == 0
    table = language_model.train(rng.integers(0, 9, (20, 20)).astype(float), steps=20)
    assert np.allclose(np.exp(table).sum(1), 1)


def test_url_verdicts(spark):
    urls = {
        "http://WWW.Example.com/en/1?x=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "x://notexample.com/en/2": ("notexample.com", "/en/2", "com/", "allow"),
        "http://b.net/fr/#/": ("b.net", "/fr/", "net/fr/", "block"),
        "http://com": ("com", "", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
        "": ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rows = sorted(url_filter.judge_urls(pages).collect(), key=lambda r: r.page_id)
    for row, (host, path, rule, verdict) in zip(rows, urls.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict in ([verdict] if verdict else ["allow", "block"])
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages.where("page_id > 3")).collect()} == {"allow"}


def test_copies_of_one_url_do_not_fill_the_training_sample(spark, monkeypatch):
    stored = []
    keep = url_filter.materialize
    monkeypatch.setattr(url_filter, "materialize", lambda df: stored.append(keep(df)) or stored[-1])
    monkeypatch.setattr(url_filter, "TRAINING_URLS", 100)
    urls = [f"http://h{i}.{'example.com' if i % 2 else 'com'}/en/{i}" for i in range(200)]
    first = spark.createDataFrame([(u,) for u in urls], "url string").orderBy(F.xxhash64("url")).first().url
    pages = spark.createDataFrame(list(enumerate(urls + [first] * 200)), "page_id long, url string")
    url_filter.judge_urls(pages)
    assert stored[-1].count() == 100 and stored[-1].select("path").distinct().count() > 30
