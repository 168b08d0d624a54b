"""Operators that read one text at a time, against direct statements of what they return."""

import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from loomstat.llm import packing, quality, secrets, winnowing
from loomstat.llm.licenses import TEXTS as LICENSE_TEXTS, scan_licenses
from loomstat.llm.token_counts import PieceCounter, count_tokens, tokenizer_file

# Made up for the tests: odd spacing, marks, names of special tokens, and a long text.
TEXTS = ["Plain words, in a row.", "two  spaces   and more ", " ", "", None, "a\tb\nc", "It's <|endoftext|> here",
         "H̱at with a mark, É", "ünï ß €uro 12.5%", "word " * 3000, "Plain words, in a row."]


def documents(spark, texts, extra="n_tokens"):
    """Rows with a null id, a repeated row and a column named like a result."""
    rows = [(i if i != 3 else None, text, 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], f"doc_id long, text string, {extra} int")


def test_token_counts_equal_whole_encodings(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    got = count_tokens(documents(spark, TEXTS), tokenizer_file("piece_bpe_32k.model")).collect()
    want = [(i if i != 3 else None, len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(TEXTS)]
    assert sorted(map(tuple, got), key=str) == sorted(want + want[:1], key=str)


def test_token_counts_of_texts_with_the_space_mark():
    rng = np.random.default_rng(11)
    counter = PieceCounter(tokenizer_file("piece_bpe_32k.model"))
    texts = ["".join(rng.choice(list("a ▁b疈 \n"), rng.integers(1, 12))) for _ in range(3000)]
    assert counter.counts(pa.array(texts)).tolist() == counter.lengths(texts)


def test_packing_keeps_every_token_once_within_the_limits(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    rows = packing.pack_examples(df, tokenizer_file("word_bpe_49k.json"), max_tokens=64, max_segments=3).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = [x for start in sorted(pieces[i]) for x in pieces[i][start]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        parts.sort()
        assert len(parts) <= 3 and sum(n for _, n in parts) <= 64
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]


def test_packing_fills_sequences_of_short_texts_and_keeps_prompts_free_of_loss(spark):
    rows = [(i, "question " * (i % 5), "an answer of some words") for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, prompt string, text string").coalesce(1)
    path = tokenizer_file("word_bpe_49k.json")
    plain = packing.pack_examples(df, path, max_tokens=256).groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert sorted(r[1] for r in plain)[1] > 240  # all but the last one
    pieces = packing.pack_examples(df, path, prompt_col="prompt", max_tokens=256, max_loss_tokens=60, cut=0).collect()
    loss = defaultdict(int)
    for r in pieces:
        assert r.doc_tokens == r.length == r.doc_id % 5 + 6
        loss[r.sequence_id] += 6
    assert len(pieces) == 600 and max(loss.values()) == 60


def test_word_cache_keeps_its_bound(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 50)
    encoder = packing.WordEncoder(tokenizer_file("word_bpe_49k.json"))
    texts = [" ".join(f"word{chr(97 + i)}{chr(97 + j)}" for j in range(26)) for i in range(26)]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == encoder.whole(texts)
    assert len(encoder.known) == 50


def test_packing_holds_all_three_limits():
    rng = np.random.default_rng(5)
    tokens = rng.integers(1, 100, 300)
    sizes = np.stack([tokens, np.ones(300, int), rng.integers(0, tokens + 1)], axis=1)
    limits = np.array([100, 4, 60])
    sizes[:, 2] = np.minimum(sizes[:, 2], 60)
    full, rest = packing.fill_sequences(sizes, limits, cut=0)
    placed = [i for sequence in full + rest for i, _, _ in sequence]
    assert sorted(placed) == list(range(300))
    assert all((sizes[[i for i, _, _ in s]].sum(0) <= limits).all() for s in full + rest)


def test_winnowing_against_every_window():
    text = "the quick brown fox " * 6 + "jumps over it"
    hashes = winnowing.gram_hashes(np.frombuffer(text.encode("utf-32-le"), "<u4"), 8).tolist()
    want = []
    for at in range(len(hashes) - 16 + 1):
        window = hashes[at:at + 16]
        place = at + max(i for i, h in enumerate(window) if h == min(window))
        if not want or want[-1] != hashes[place] << 32 | place:
            want.append(hashes[place] << 32 | place)
    assert winnowing.winnow(text, 8, 16).tolist() == want


def test_short_half_edited_texts_stay_alike():
    rng = np.random.default_rng(7)
    for size in range(94, 320, 2):
        text, other = ("".join(map(chr, rng.integers(97, 123, size))) for _ in range(2))
        edited = text[:size // 2] + other[size // 2:]
        assert winnowing.likeness(winnowing.winnow(text), winnowing.winnow(edited)) > 0
        assert winnowing.likeness(winnowing.winnow(text), winnowing.winnow(other)) == 0


def test_fingerprints_of_shared_and_odd_texts(spark):
    shared = " ".join(str(i * i) for i in range(80))
    rows = [(1, "first " * 9 + shared, shared + " last" * 9), (2, None, ""), (None, "x", "x"), (None, "x", "x")]
    got = winnowing.fingerprint_texts(spark.createDataFrame(rows, "id long, a string, b string"), "id", ["a", "b"]).collect()
    assert 0 < got[0].likeness_b < 1
    assert (got[1].a_fingerprint, got[1].likeness_b) == ("", 1.0)
    assert got[2] == got[3] and got[2].likeness_b == 1.0


def test_secrets_known_forms_and_assignments(spark):
    # All credentials here are made up for the test.
    text = ('password: hunter22 and token=abc; AKIA' + "Z9" * 9 + "\n" + "0f" * 13 + '\nkey_part = "q7Rk2Lm9Xw"\n'
            'admin.passphrase := key_part\ntitle = "Chapter12"')
    found = secrets.find_secrets(text)
    assert [(s.kind, text[s.value:s.end]) for s in found] == [
        ("assign", "hunter22"), ("literal", "hunter22"), ("access", "AKIA" + "Z9" * 9), ("hex", "0f" * 13),
        ("literal", "q7Rk2Lm9Xw")]
    clean = secrets.redact(text)
    assert "hunter22" not in clean and "q7Rk2Lm9Xw" not in clean and "Chapter12" in clean
    assert secrets.find_secrets(clean) == []
    rows = secrets.scan_secrets(documents(spark, [text, None, "", "no findings"], "spans")).collect()
    assert [len(r.spans) for r in rows] == [5, 0, 0, 0, 5]
    redacted = secrets.redact_secrets(documents(spark, [text, None, ""])).collect()
    assert [r.text for r in redacted] == [clean, None, "", clean]


@pytest.mark.parametrize("before, after", [
    ('db_pwd: str = "', '"'), ('password: String = "', '"'), ("let db_pwd: &'static str = \"", '";'),
    ("db_pwd?: string | null = '", "'"), ('db_pwd: Optional[str] = "', '", port: int = 5'), ('db_pwd: Dict[str, List[int]] = "', '"'), ('var dbPwd string = "', '"'),
    ('db_pwd' + " " * 9 + '= "', '"'), ("db_pwd =" + "\t" * 30 + '"', '"'), ('note: db_pwd = "', '"')])
def test_secrets_in_typed_and_aligned_declarations(before, after):
    clean = secrets.redact(before + "q7Rk2Lm9Xw" + after)  # made up for the test
    assert clean == before + secrets.REPLACEMENT + after
    assert secrets.redact(clean) == clean


@pytest.mark.parametrize("text", [
    'db_pwd = b"{}"', 'password = f"{}"', 'password = """{}"""', "db_pwd = '''{}'''", 'password = "q7Rk" + "{}"', "<password>{}</password>",
    "postgres://admin:{}@db.example/x", 'token="abc def {}"'])
def test_secrets_in_more_syntax(text):
    clean = secrets.redact(text.format("q7Rk2Lm9Xw"))  # made up for the test
    assert "q7Rk" not in clean and "abc" not in clean and secrets.REPLACEMENT in clean
    assert secrets.redact(clean) == clean


@pytest.mark.parametrize("text", ['password = os.environ["DB_PASSWORD"]', "token: get_token(user)", "<b>password</b>", "http://a.example:8080/x@y"])
def test_code_and_plain_markup_stay(text):
    assert secrets.redact(text) == text


@pytest.mark.parametrize("part", ['a="b"+', "<a>b", "://a:bcde", 'a="""', "x string<", "x: a[", "a: b<c<d<", 'a="', "a: x|"])
def test_secret_scan_of_a_very_long_line_takes_seconds(part):
    started = time.monotonic()
    secrets.find_secrets(part * (10**6 // len(part)))
    assert time.monotonic() - started < 30


def test_secret_phrases_are_redacted_whole():
    # All phrases here are made up for the test.
    text = ('passphrase = "correct horse battery staple 42"\npassword = "purple horse battery 42"\n'
            "words = 'seven green boats at dawn'\nclient_secret: str = words\nkey = \"the first column\"")
    clean = secrets.redact(text)
    assert clean == ('passphrase = "[REDACTED]"\npassword = "[REDACTED]"\n'
                     "words = '[REDACTED]'\nclient_secret: str = words\nkey = \"the first column\"")
    assert secrets.redact(clean) == clean


def test_license_notices_whole_near_and_missing(spark):
    gpl = "This work is licensed under the GNU General Public License, version 3."
    texts = ["some words before it. " * 9 + gpl + " and after" * 9, gpl.upper().replace(",", " -"),
             "x This work is licensed under the GNU General Public License, release 3.", "licensed under the", None, ""]
    rows = scan_licenses(documents(spark, texts, "license")).collect()
    assert {(r.doc_id, r.license, round(r.contained, 3)) for r in rows} == {
        (0, "GPL-3.0", 1.0), (1, "GPL-3.0", 1.0)}
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, texts), notices={"short": "two words"})


def test_whole_licenses_headers_and_versions(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation, either version {} of the License, or any later version.")
    whole = {path.stem: path.read_text("utf-8") for path in LICENSE_TEXTS.glob("*.txt")}
    edited = whole["GPL-2.0"].split()
    edited[::60] = ["changed"] * len(edited[::60])
    wanted = {"Licensed under the MIT License": {"MIT"}, gnu.format("General", 3): {"GPL-3.0"},
              gnu.format("General", 2): {"GPL-2.0"}, gnu.format("Lesser General", "2.1"): {"LGPL-2.1"},
              "before " * 40 + " ".join(edited) + " after" * 40: {"GPL-2.0"},
              whole["GPL-3.0"].replace("GNU General", "GNU Affero General"): {"AGPL-3.0"},
              **{text: {name} for name, text in whole.items()}}
    wanted[whole["MIT"]] = {"MIT", "MIT-permission"}
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        wanted[whole[name]] = {name, "BSD"}
    found = defaultdict(set)
    for row in scan_licenses(documents(spark, list(wanted))).collect():
        found[row.doc_id].add(row.license)
    assert [found[i if i != 3 else None] for i in range(len(wanted))] == list(wanted.values())


def brute_marginals(scores, steps):
    """P(good) of each line by adding up all labellings."""
    total, good = 0.0, np.zeros(len(scores))
    for labels in np.ndindex(*[2] * len(scores)):
        weight = np.exp(sum(s for s, y in zip(scores, labels) if y) + sum(steps[a, b] for a, b in zip(labels, labels[1:])))
        total, good = total + weight, good + weight * np.array(labels)
    return good / total


def test_line_marginals_against_all_labellings():
    rng = np.random.default_rng(3)
    steps, scores = rng.normal(size=(2, 2)), rng.normal(size=(2, 5))
    there = np.array([[True] * 5, [True] * 3 + [False] * 2])
    good, pairs = quality.marginals(scores, there, steps)
    assert np.allclose(good[0], brute_marginals(scores[0], steps))
    assert np.allclose(good[1, :3], brute_marginals(scores[1, :3], steps))
    assert np.isclose(pairs.sum(), 4 + 2)


def test_quality_on_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    model = quality.train(documents.where("doc_id % 4 != 0"))
    rows = quality.score_quality(documents.where("doc_id % 4 = 0"), model).collect()
    right = {label: np.mean([(r.score >= 0.3) == label for r in rows if r.quality == label]) for label in (0, 1)}
    assert right[1] > 0.97 and right[0] > 0.8
    empty = spark.createDataFrame([(None,), ("",)], "text string")
    one, other = quality.score_quality(empty, model).collect()
    assert one.score == other.score and 0 <= one.score <= 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(empty, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert packing.pack_examples(empty, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert secrets.scan_secrets(empty).count() == scan_licenses(empty).count() == 0
    assert winnowing.fingerprint_texts(empty, "doc_id", ["text"]).count() == 0
    assert quality.train(empty.selectExpr("text", "doc_id as quality")).quality(
        [quality.line_features("anything")]).tolist() == [0.5]
