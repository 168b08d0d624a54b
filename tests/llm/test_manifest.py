"""Manifest proofs against a direct construction of the trees."""

from hashlib import sha256
from itertools import groupby

import pytest

from loomstat.llm.manifest import PartialTree, digest, fold, missing_nodes, prove_rows


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, place):
    found = []
    for level in levels[:-1]:
        start = place - place % 16
        found += level[start:place] + level[place + 1:start + 16]
        place //= 16
    return found


@pytest.mark.parametrize("size, own", [(1, [0]), (2, [1]), (17, [16]), (300, [0, 5, 290]), (4097, range(250, 530)), (5000, [4999])])
def test_partial_trees_need_no_more_than_the_missing_nodes(size, own):
    levels = levels_of([digest([str(i)]) for i in range(size)])
    missing = missing_nodes(own, size)
    assert len(set(missing)) == len(missing)
    part = PartialTree({i: levels[0][i] for i in own}, [(level, i, levels[level][i]) for level, i in missing], size)
    assert part.root == levels[-1][0]
    for i in own:
        assert "".join(a + b for a, b in part.path(i)) == "".join(siblings(levels, i))
        assert fold(levels[0][i], part.path(i)) == part.root
        assert size == 1 or fold("other", part.path(i)) != part.root


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_proofs_of_all_rows(spark):
    # Groups of 1 to 700 rows, one without a name, with null and repeated ids and a row that changed.
    rows = [(i * 7 % 1201, f"täxt {i}" if i % 11 else None, None if i < 20 else "b" if i < 720 else f"s{i % 18}") for i in range(1201)]
    rows += [(None, "no id", "b"), (5, "again", "one"), (5, "again", "one")]
    df = spark.createDataFrame([(*r, "Changed" if r[0] == 77 else r[1], 1) for r in rows],
                               "doc_id long, text string, source string, received string, proof int")
    leaf = {r: sha256("".join(map(field, r)).encode()).hexdigest() for r in rows}
    rows.sort(key=lambda r: ((r[2] or "").encode(), r[0] is not None, r[0], leaf[r]))
    trees = [levels_of([leaf[r] for r in group]) for _, group in groupby(rows, key=lambda r: r[2])]
    top = levels_of([tree[-1][0] for tree in trees])
    want = [(tree[0][i], tree[-1][0], top[-1][0], "".join(siblings(tree, i) + siblings(top, t)))
            for t, tree in enumerate(trees) for i in range(len(tree[0]))]
    got = prove_rows(df, ["doc_id", "text", "source"], {"text": "received"}).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in got) == sorted(want)
    assert {r.doc_id for r in got if not r.verified} == {77}
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    df = spark.createDataFrame([(1, None)], "doc_id long, source string")
    row = prove_rows(df, ["doc_id", "source"]).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == sha256(b"1:1-").hexdigest() and row.proof == ""
    assert prove_rows(df.where("false"), ["doc_id", "source"]).count() == 0
