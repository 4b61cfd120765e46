"""The full search for near duplicates among documents with much text in common. All texts are made up."""

import numpy as np
import pytest

from lapsehouse.llm import near_duplicates


def shingle_set(text):
    words = text.split()
    return set(zip(words, words[1:]))


@pytest.mark.parametrize("block", [1 << 14, 50])
def test_search_finds_every_alike_pair(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "SHINGLE_BLOCK", block)  # common shingles are dealt out in several blocks
    rng = np.random.default_rng(2)
    passage = " ".join(f"c{i}" for i in range(60))
    rows = []
    for i in range(300):
        own = rng.choice([f"w{k}" for k in range(40)], rng.integers(2, 40))
        rows.append((i, f"{passage} {' '.join(own)}" if i % 3 else " ".join(own), i))
    rows += [(300 + i, rows[10 * i][1] + " end", 300 + i) for i in range(30)]
    texts = spark.createDataFrame(rows, "id long, text string, component long").repartition(4)
    sets = [shingle_set(text) for _, text, _ in rows]
    alike = {(a, b) for a in range(len(rows)) for b in range(a + 1, len(rows)) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    found = {(r.centre, r.member) for r in near_duplicates.unlinked_pairs(texts, 2, 80).collect()}
    assert len(alike) > 30 and alike <= found


def test_a_common_passage_makes_no_candidates(spark):
    rng = np.random.default_rng(4)
    passage = " ".join(f"c{i}" for i in range(200))
    rows = [(i, passage + " " + " ".join(rng.choice([f"w{k}" for k in range(300)], 60)), i) for i in range(1000)]
    texts = spark.createDataFrame(rows, "id long, text string, component long")
    assert near_duplicates.unlinked_pairs(texts, 2, 80).count() < 100
