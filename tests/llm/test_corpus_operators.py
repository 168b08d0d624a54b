"""Operators over the whole corpus, against brute force on small rows."""

import numpy as np
import pytest

from loomstat.llm import golay, simhash
from loomstat.llm.components import connected_components
from loomstat.llm.mixing import mix_sources
from loomstat.llm.neighbours import SEARCH_BEAM, Graph, nearest_neighbours
from loomstat.llm.sharding import write_shards


def test_golay_code():
    _, patterns, number = golay.tables()
    assert (number >= 1).all() and number.sum() == sum([1, 23, 253, 1771, 8855])
    assert all(golay.remainder(golay.GENERATOR << i) == 0 for i in range(12))


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 2**63, 2000, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, 4, replace=False)) for _ in one]
    keys, rows = simhash.fuzzy_keys(one)
    mine = set(zip(rows.tolist(), keys.tolist()))
    keys, rows = simhash.fuzzy_keys(one ^ np.array(flips, np.uint64))
    assert len({r for r, k in zip(rows.tolist(), keys.tolist()) if (r, k) in mine}) == 2000


def groups_of(nodes, linked):
    """Smallest reachable node of each node, by comparing all."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_components_of_long_paths_and_stars(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 100), (3, 2)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in [100, 200, *range(101, 130)]}}


def test_simhash_groups_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words, 300)) for _ in range(6)]
    texts = base + [f"{b} {rng.choice(words)}" for b in base for _ in range(12)] + base[:2] + ["", None, " \t", "One", "oNE"]
    rows = [(i + 5, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:1] + [(None, base[0], "x")], "doc_id long, text string, fingerprint string")
    got = simhash.simhash_components(df).collect()
    prints = {r.doc_id: r.fingerprint for r in got if r.doc_id is not None}
    want = groups_of(sorted(prints), lambda a, b: bin((prints[a] ^ prints[b]) & (1 << 64) - 1).count("1") <= 4)
    assert len(got) == len(rows) + 2
    assert all(r.component_id == want[5 if r.doc_id is None else r.doc_id] for r in got)
    assert len(set(want.values())) < 60


def test_nearest_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32)
    vectors[700:720] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2001, [0.0] * 12, 0), (2002, [float("nan")] + [1.0] * 11, 0), (2003, [1.0, None] + [1.0] * 10, 0),
           (2004, [1.0], 0), (None, [1.0] * 12, 0)]
    df = spark.createDataFrame(rows + odd + rows[5:6], "vec_id long, embedding array<float>, rank int")
    got = nearest_neighbours(df, df.where("vec_id % 50 = 0"), k=10, shard_vectors=500).collect()
    found = {q: [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in range(0, 1500, 50)}
    assert {r.query_id for r in got} == set(found)
    assert found[0] == [(i, 0.0) for i in range(700, 710)]
    hits = 0
    for q, near in found.items():
        exact = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(1500), exact)) if i != q][:10]
        hits += len({i for i, _ in near} & set(order))
        assert all(np.isclose(score, exact[i], rtol=1e-12) for i, score in near)
    assert hits >= 0.95 * 10 * len(found)


def test_graph_search_finds_nearly_all_neighbours():
    vectors = np.random.default_rng(8).normal(size=(3000, 32)).astype(np.float32)
    exact = np.argsort(((vectors[:300, None].astype(float) - vectors) ** 2).sum(2), axis=1)[:, :10]
    met, _ = Graph.build(vectors).search(vectors[:300], SEARCH_BEAM)
    assert np.mean([len(set(a[:10]) & set(b)) / 10 for a, b in zip(met, exact)]) > 0.996


def test_overlong_vectors_do_not_shut_out_the_others(spark):
    rows = [(i, [float(i), 1.0]) for i in range(5)] + [(5, [0.0] * 9), (6, [1.0] * 9), (7, [None] * 9)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(df, df, k=1).collect()
    assert {r.query_id: r.vec_id for r in got} == {0: 1, 1: 0, 2: 1, 3: 2, 4: 3}


@pytest.mark.parametrize("least", [0, 1])
def test_mixing_follows_weights_and_gives_shortages_to_siblings(spark, least):
    # Leaves of 10 words a row: a/x has 200 rows, a/y 20, b/z 100.
    rows = [(i, "w " * 10, d, s, 0) for i, (d, s) in enumerate([("a", "x")] * 200 + [("a", "y")] * 20 + [("b", "z")] * 100)]
    df = spark.createDataFrame(rows, "doc_id long, text string, d string, s string, epoch int")
    mixed = mix_sources(df, ["d", "s"], {("a", "y"): 3.0}, budget=1.25, most_epochs=2, least_epochs=least)
    got = {r.s: r["count"] for r in mixed.groupBy("s").count().collect()}
    # 400 rows, half to each domain; y gives 40 at most, so x takes over. With one epoch for all, domain a needs 220.
    want = {"x": 160, "y": 40, "z": 200} if least == 0 else {"x": 200, "y": 20, "z": 180}
    assert all(abs(got[s] - n) <= 1 for s, n in want.items()), got
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert mixed.where("epoch = 2").join(mixed.where("epoch = 1"), "doc_id", "left_anti").count() == 0


def test_mixing_odd_rows(spark):
    df = spark.createDataFrame([(1, None, None), (1, "", ""), (None, "a b", "s"), (None, "a b", "s")],
                               "doc_id long, text string, s string")
    assert mix_sources(df, ["s"], {}).count() == 4
    assert mix_sources(df.limit(0), ["s"], {}).count() == 0
    with pytest.raises(ValueError):
        mix_sources(df, ["s"], {("s",): 0.0})


def test_shards_are_even_whole_and_repeatable(spark, tmp_path):
    rows = [(i, None if i % 9 == 0 else f"text {i} " * (i % 7), "old") for i in range(997)]
    df = spark.createDataFrame(rows + [(5, "again", "old")], "doc_id long, text string, shard string")
    def write(name, seed, source=df):
        return write_shards(source, str(tmp_path / name), shards=5, seed=seed, bucket_bytes=2000)
    got = write("a", 1).collect()
    assert sorted((r.doc_id, str(r.text)) for r in got) == sorted((r.doc_id, str(r.text)) for r in df.collect())
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(5)}
    assert sorted(map(len, slots.values())) == [199, 199, 200, 200, 200]
    assert all(s == list(range(len(s))) for s in slots.values())
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))]
    again = write("b", 1, df.repartition(7)).orderBy("shard", "slot").collect()
    other = write("c", 2).orderBy("shard", "slot").collect()
    assert [r.doc_id for r in again] == order != [r.doc_id for r in other]
    assert abs(np.corrcoef(range(len(order)), order)[0, 1]) < 0.15
    assert write("d", 1, df.limit(0)).count() == 0
