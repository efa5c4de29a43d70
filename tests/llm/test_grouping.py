"""Near duplicates, mixing and shards against plain versions on rows made up here."""
import itertools

import numpy as np
import pytest

from tillroll.llm import mixing, sharding, simhash, vectors

DOCS = "doc_id long, text string, source string, _row string"
ROWS = [(1, "One two three four five six", "a", None), (2, "one TWO three four\nfive six", "b", "x"), (3, None, "a", None),
        (4, "", None, None), (5, "other words stand in this text", None, "y"), (6, "long " * 3000, "b", None),
        (6, "long " * 3000, "b", None), (None, "no id here at all", "a", None)]


def groups_of(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_close_fingerprints_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.integers(-2**62, 2**62, 40)
    prints = {int(b) for b in base}
    for b in base:
        for bits in (1, 3, 4, 5):
            flips = draw.choice(62, bits, replace=False)
            prints.add(int(b) ^ sum(1 << int(f) for f in flips))
    found = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"), 4).collect()
    want = {(a, b) for a, b in itertools.combinations(sorted(prints), 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert len(found) == len(want) and {(r.a, r.b) for r in found} == want


def test_document_groups(spark):
    found = simhash.near_duplicates(spark.createDataFrame(ROWS, DOCS)).collect()
    group = {r.doc_id: r.component_id for r in found}
    assert len(found) == len(ROWS) and group == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, None: None}
    kept = simhash.without_copies(spark.createDataFrame(ROWS, DOCS))
    assert kept.columns == ["doc_id", "text", "source", "_row"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5, 6]


def test_mix_meets_targets(spark):
    docs = [(i, "w " * (i % 9 + 1), "abc"[0 if i < 60 else 1 if i < 300 else 2]) for i in range(900)]
    docs = spark.createDataFrame(docs + [(None, None, None)], "doc_id long, text string, source string")
    rows = mixing.mix(docs, mixing.cycled_weights(docs)).collect()
    assert len(rows) == 901 and all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in "abc":
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 30
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))


def test_shards(spark):
    rows = ROWS + [(i, f"text {i} " * (i % 50), "c", None) for i in range(10, 900)]
    found = sharding.numbered_shards(spark.createDataFrame(rows, DOCS), 4).toPandas()
    assert len(found) == len(rows)
    sums = found.groupby("shard")["size"].sum()
    assert len(sums) == 4 and sums.max() - sums.min() <= 0.02 * sums.max()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert found.groupby("text_crc32")["shard"].nunique().max() == 1


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(60, 16))
    made = np.concatenate([centres, centres[:30] + draw.normal(size=(30, 16)) * 0.1, centres[:20] + draw.normal(size=(20, 16)) * 0.25,
                           centres[:10], 3 * centres[:5]])
    rows = [(i, v.tolist(), i % 60 % 3) for i, v in enumerate(made)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, [None] + [1.0] * 15, 1),
           (904, made[0].tolist(), None), (905, [], 1), (906, [1.0, 2.0], 1), (907, [float("inf")] * 16, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vectors.near_duplicates(table, cell_rows=3).collect()}
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    links = [(a, b) for a, b in itertools.combinations(range(len(made)), 2) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    root = groups_of(range(len(made)), links)
    assert links and len(found) == len(rows) + len(odd)
    assert all((found[i].n_links, found[i].component_id) == (sum(i in x for x in links), root[i]) for i in root)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, *_ in odd)
    assert vectors.near_duplicates(table.limit(0)).count() == 0


def test_links_across_cells_of_a_dense_family(spark):
    draw = np.random.default_rng(5)
    centre, along = np.linalg.qr(draw.normal(size=(64, 2)))[0].T
    made = centre + np.linspace(-1, 1, 600)[:, None] * along + draw.normal(size=(600, 64)) * 0.002
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(made)], "vec_id long, embedding array<double>, label int")
    found = vectors.near_duplicates(table, cell_rows=20).toPandas().set_index("vec_id").sort_index()
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    assert found.n_links.tolist() == ((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()
    assert set(found.component_id) == {0}
