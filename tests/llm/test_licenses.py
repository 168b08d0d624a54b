"""License notices against a direct comparison of all shingles."""

import random

from loomstat.llm.licenses import LEAST_CONTAINED, TEXTS, WORDS, scan_licenses


def shingle_set(words):
    return {tuple(words[i:i + WORDS]) for i in range(len(words) - WORDS + 1)}


def test_edited_notices_against_all_shingles(spark):
    draw = random.Random(5)
    vocabulary = [f"word{i}" for i in range(3000)]
    notices = {name: draw.choices(vocabulary, k=length) for name, length in (("short", 9), ("middle", 80), ("long", 400))}
    texts = []
    for words in notices.values():
        for edited in (0, 0.01, 0.02, 0.1, 0.3):  # share of words replaced
            changed = [draw.choice(vocabulary) if draw.random() < edited else w for w in words]
            texts.append(draw.choices(vocabulary, k=draw.randrange(300)) + changed + draw.choices(vocabulary, k=draw.randrange(300)))
    want = {}
    for n, text in enumerate(texts):
        for name, words in notices.items():
            share = len(shingle_set(words) & shingle_set(text)) / len(shingle_set(words))
            if share >= LEAST_CONTAINED:
                want[n, name] = round(share, 9)
    df = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    found = scan_licenses(df, notices={name: " ".join(words) for name, words in notices.items()}).collect()
    assert {(r.doc_id, r.license): round(r.contained, 9) for r in found} == want
    assert 5 < len(want) < len(texts)


def test_whole_licenses_in_one_long_text(spark):
    text = "\n".join(["some words before it " * 20 + (TEXTS / "GPL-2.0.txt").read_text("utf-8")] * 3)
    rows = [(1, text), (1, text), (2, None), (3, ""), (4, "four words are few"), (5, "--")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.contained) for r in found if r.license == "GPL-2.0"] == [(1, 1.0)]
    assert {r.doc_id for r in found} == {1}
