"""Near duplicates among embeddings against all cosines."""

import numpy as np

from hexfleet.llm import near_vectors
from hexfleet.llm.caps import ProductCode, codewords_for
from hexfleet.llm.components import connected_components

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, node STRING"


def made_up_vectors():
    """Tight and loose groups, exact copies, other widths and vectors that can't link."""
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(32), i % 2) for i in range(150)]
    for start, spread in ((1000, 0.05), (2000, 0.2), (3000, 0.3)):
        centre = rng.standard_normal(32)
        rows += [(start + i, centre + spread * rng.standard_normal(32), 0) for i in range(60)]
    rows += [(4000 + i, rows[5][1] * (1 + i % 2), 1) for i in range(20)] + [(4100, rows[5][1], 0)]
    rows += [(5000 + i, np.array([1.0, 0.01 * i]), 0) for i in range(5)]
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, v, label in rows]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32]
    return rows + [(6000 + i, v, 0) for i, v in enumerate(odd)] + [(6100, rows[0][1], None), (6101, [1e38] * 32, 1), (6102, [1e-38] * 32, 1)]


def expected(rows):
    usable = [r for r in rows if r[1] and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    unit = {r[0]: np.array(r[1]) / np.abs(r[1]).max() for r in usable}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    linked = {r[0]: [] for r in rows}
    for a in usable:
        for b in usable:
            if a[0] != b[0] and a[2] == b[2] and len(a[1]) == len(b[1]) and unit[a[0]] @ unit[b[0]] >= 0.93:
                linked[a[0]].append(b[0])
    component = {i: i for i in linked}
    changed = True
    while changed:
        changed = False
        for i, others in linked.items():
            least = min([component[i], *(component[o] for o in others)])
            changed |= least < component[i]
            component[i] = least
    return {(i, len(others), component[i], component[i] == i) for i, others in linked.items()}


def test_links_match_all_cosines(spark):
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found, wanted = {tuple(r) for r in near_vectors.link_near_vectors(vectors).collect()}, expected(rows)
    assert {r[0] for r in found} == {r[0] for r in wanted}
    links, all_links = (sum(r[1] for r in rows) for rows in (found, wanted))
    assert 0.99 * all_links <= links <= all_links
    assert len(found & wanted) >= 0.95 * len(wanted)
    # Groups far above the least similarity are found whole.
    assert {r for r in found if r[0] < 2000 or r[0] >= 4000} == {r for r in wanted if r[0] < 2000 or r[0] >= 4000}


def test_repeated_rows_and_rows_without_a_key(spark):
    v = [1.0, 2.0, 3.0]
    rows = [(7, v, 1, ""), (7, v, 1, ""), (None, v, 1, ""), (None, [3.0, -1.0, 0.0], 1, "")]
    found = near_vectors.link_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(7, 2, 7, True), (7, 2, 7, True), (None, 2, 7, False), (None, 0, None, True)], key=str)
    assert near_vectors.link_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_caps_of_near_copies_meet():
    rng = np.random.default_rng(5)
    one, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.standard_normal((2, 500, 64)))
    other -= (one * other).sum(axis=1, keepdims=True) * one
    near = 0.93 * one + (1 - 0.93**2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    code = ProductCode(64, codewords_for(50_000))
    met = [len(np.intersect1d(a, b)) > 0 for a, b in zip(code.decode(one), code.decode(near))]
    assert np.mean(met) >= 0.97


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 450), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(201)} | {(i, 400) for i in (400, 450, 500)}
