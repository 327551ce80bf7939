"""Ranked lexical search against scores worked out for every document."""

import collections
import math
import random
import re

import pytest

from hexfleet.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return TERM.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def tables():
    """Made-up documents and items with ties, repeats, odd texts and a very long text."""
    rng = random.Random(7)
    words = [rng.choice(["Ähre", "rock", "Tal", "x9", "ÉTÉ"]) + str(i) for i in range(60)] + ["the", "The"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(300)]
    docs += [(400 + i, docs[3][1]) for i in range(15)]
    docs += [(500, None), (501, ""), (502, "--- ;"), (503, " ".join(rng.choices(words, k=30_000))), (None, docs[3][1])]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(20)]
    items += [(30, docs[3][1]), (31, None), (32, "unheard"), (33, "the the the"), (None, "the")]
    return docs, items


def expected(docs, items, k):
    counts = [(i, collections.Counter(split(t))) for i, t in docs]
    filled = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    held = collections.Counter(term for _, c in counts for term in c)
    rows = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            size = 25 + 75 * sum(c.values()) * filled // length
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size))
                for t in split(text)
                if t in c
            )
            if score and doc is not None:
                scores.append((-score, doc))
        if item is not None:
            rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("terms_per_block", [2_000, 2_000_000])
def test_search_matches_all_scores(spark, tables, monkeypatch, terms_per_block):
    monkeypatch.setattr(ranking, "TERMS_PER_BLOCK", terms_per_block)
    docs, items = tables
    given = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id BIGINT, text STRING, item STRING")
    asked = spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id BIGINT, text STRING, terms STRING")
    assert {tuple(r) for r in ranking.search(given, asked, k=10).collect()} == expected(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([(1, "some text")], "item_id BIGINT, text STRING")
    assert ranking.search(docs.limit(0), items).count() == 0
    assert ranking.search(docs, items.limit(0)).count() == 0
