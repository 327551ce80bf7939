"""Operators on repeated text against brute force, over small rows with odd cases."""

import random

import pytest

from hexfleet.llm import near_copies, passages, substrings
from hexfleet.llm.shingles import shingle_set

SCHEMA = "doc_id BIGINT, text STRING, id STRING, block STRING"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: shared passages, near copies, repeated keys and odd texts."""
    rng = random.Random(5)
    words = [f"{rng.choice('abcdeé')}{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    base = rng.choices(words, k=120)
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 150)))) for i in range(30)]
    rows += [(100 + i, f"x{i} {passage} y{i}\n{passage}") for i in range(8)]
    for i in range(12):
        copy = list(base)
        for _ in range(i % 4):
            copy[rng.randrange(120)] = "changed"
        rows.append((200 + i, " ".join(copy)))
    rows += [(1, rows[1][1]), (300, None), (301, ""), (302, " \n"), (303, "one Two"), (304, "ONE two"), (305, "ab" * 3000)]
    rows += [(306, "ab" * 40), (None, passage), (None, None), (307, passage), (307, passage)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA)


def test_passages_match_brute_force(spark, texts):
    width, last = passages.WINDOW, 1 << 62
    first, expected = {}, []
    split = [(last if i is None else i, (t or "").split()) for i, t in texts]
    for i, w in split:
        for j in range(len(w) - width + 1):
            run = tuple(w[j : j + width])
            first[run] = min(first.get(run, i), i)
    for i, w in split:
        gone = {j + k for j in range(len(w) - width + 1) if first[tuple(w[j : j + width])] < i for k in range(width)}
        kept = [x for j, x in enumerate(w) if j not in gone]
        expected.append((None if i == last else i, len(w), len(gone), " ".join(kept)))
    found = passages.drop_repeated_passages(frame(spark, texts)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("common_blocks", [1, 64])
def test_substrings_match_brute_force(spark, texts, common_blocks):
    width, last = substrings.LENGTH, 1 << 62
    first, expected = {}, []
    data = [(last if i is None else i, (t or "").encode()) for i, t in texts]
    for i, b in data:
        for j in range(len(b) - width + 1):
            first[b[j : j + width]] = min(first.get(b[j : j + width], i), i)
    for i, b in data:
        gone = bytearray(len(b))
        for j in range(len(b) - width + 1):
            if first[b[j : j + width]] < i:
                gone[j : j + width] = b"x" * width
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected.append((None if i == last else i, len(b), len(b) - len(kept), spans, kept))
    found = substrings.drop_repeated_substrings(frame(spark, texts), common_blocks=common_blocks).collect()
    assert sorted(((r[0], *r[1:4], bytes(r[4])) for r in found), key=str) == sorted(expected, key=str)


def test_near_copies_match_brute_force(spark, texts):
    rows = [(i, t) for i, t in texts if i is not None and (i, t) != (1, texts[1][1])] + [texts[1]]
    sets = {i: set(shingle_set(t).tolist()) for i, t in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and component[a] < component[b]:
                    component[b], changed = component[a], True
    found = near_copies.link_near_copies(frame(spark, rows)).distinct().collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), component[i]) for i in sets}
    kept = near_copies.drop_near_copies(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "id", "block"]
    assert {r.doc_id for r in kept.collect()} == set(component.values())


def groups_apart(spark, rows):
    """The sets of ``rows`` by id, the group of each, and the pairs to compare if nothing is linked yet."""
    sets = near_copies.shingle_sets(frame(spark, rows), "doc_id", "text").filter("shingles IS NOT NULL").dropDuplicates(["digest"])
    sets = sets.select("id", "shingles").localCheckpoint()
    prefixes = near_copies.grouped_prefixes(sets)
    placed = prefixes.selectExpr("id", "n", "grp", "id AS component").distinct()
    pairs = near_copies.pairs_apart(prefixes, placed, sets).select("component", "other_component").collect()
    return {r.id: set(r.shingles) for r in sets.collect()}, {frozenset(r) for r in pairs}


def test_all_near_copies_are_compared(spark, texts):
    sets, pairs = groups_apart(spark, [(i, t) for i, (_, t) in enumerate(texts)])
    linked = {frozenset((a, b)) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert len(linked) > 10 and linked <= pairs


def test_texts_that_share_a_passage_are_not_compared(spark):
    # Made-up texts: ten share a passage, and the rest of each is found in even more texts.
    def words(name, k):
        return " ".join(f"{name}{j}" for j in range(k))

    rows = [(i, f"{words('p', 20)} {words(f'q{i}x', 30)}") for i in range(10)]
    rows += [(100 + 20 * i + j, f"{words(f'q{i}x', 30)} {words(f'own{i}x{j}x', 60)}") for i in range(10) for j in range(12)]
    sets, pairs = groups_apart(spark, rows)
    assert len(sets) >= 10 and not pairs


def test_empty_tables(spark):
    empty = frame(spark, [])
    for operator in (passages.drop_repeated_passages, substrings.drop_repeated_substrings, near_copies.link_near_copies):
        assert operator(empty).count() == 0
