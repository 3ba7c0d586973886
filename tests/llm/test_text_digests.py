"""Spelling variants, manifests and fingerprints against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm import fingerprints
from tidewater.llm.manifest import check_rows
from tidewater.llm.spelling import long_words, near_words, spelling_variants
from tidewater.session import ship_package


def near(a, b):
    a, b = sorted((a, b), key=len)
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k:] == b[k + 1 :] or (len(a) == len(b) and a[k + 1 :] == b[k + 1 :]))


@pytest.mark.parametrize("letters", ["ab", "aé", "abcdefgh"])
def test_near_words_match_brute_force(spark, letters):
    """Few letters give long lists, which are cut further."""
    r = random.Random(len(letters))
    words = set()
    while len(words) < 500:
        word = "".join(r.choices(letters, k=r.choice([6, 6, 7, 8, 9, 12])))
        at = r.randrange(len(word))
        words |= {word, *[w for w in (word[:at] + word[at + 1 :], word[:at] + r.choice(letters) + word[at:]) if len(w) >= 6]}
    got = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    assert len(got) == len({(p.a, p.b) for p in got})
    assert {(p.a, p.b) for p in got} == {(a, b) for a, b in itertools.combinations(sorted(words), 2) if near(a, b)}


def test_spelling_variants(spark):
    texts = ["Letters " * 125, "leters " * 25, "letrs leter lette leterz " * 5, "leterss " * 5, "alone1 alonely " * 6, None, "",
             "Straße straße " * 3, "xaaaaa " * 30 + "yaaaaa " * 30 + "aaaaaa " * 6, "rarely " * 4]
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, n int")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(docs.select(F.explode(long_words(F.col("text"))).alias("word"))).collect()}
    assert got == {
        "letters": (None, "letters", 125, 1, None),
        "leters": ("letters", "letters", 25, 3, 125),
        "leterz": ("leters", "letters", 5, 1, 25),
        "leterss": ("leters", "letters", 5, 1, 25),
        "alonely": (None, "alonely", 6, 0, None),
        "straße": (None, "straße", 6, 0, None),
        "xaaaaa": (None, "xaaaaa", 30, 2, None),
        "yaaaaa": (None, "yaaaaa", 30, 2, None),
        "aaaaaa": ("xaaaaa", "xaaaaa", 6, 2, 30),
    }
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_manifest_of_repeated_rows_and_null_ids(spark):
    rows = [(None, "a", "x", "x"), (None, "a", "x", "X"), (1, "a", "x", "x"), (1, "a", "y", "y"), (2, None, None, None), (3, "", "", "")]
    docs = spark.createDataFrame([(*r, "b") for r in rows], "doc_id long, lang string, text string, now string, hash string")
    got = check_rows(docs, ["doc_id", "lang", "text"], {"text": "now"}).collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "2", "3", "None", "None"]
    assert [r.doc_id for r in got if not r.verified] == [None]
    assert len({r.root for r in got}) == 1 and len({r.subroot for r in got}) == 3
    (empty,) = [r for r in got if r.doc_id == 3]
    assert empty.leaf == empty.subroot == hashlib.sha256(b"1:30:0:").hexdigest()


def test_manifest_of_small_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, lang string, text string")
    (only,) = check_rows(docs, ["text"]).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified
    assert only.proof_sha256 == hashlib.sha256(b"").hexdigest()
    assert check_rows(docs.limit(0), ["text"]).count() == 0


def test_fingerprints_survive_shifts(spark):
    ship_package(spark)
    r = random.Random(5)
    text = " ".join("".join(r.choices("abcdefghijklmno", k=5)) for _ in range(2000))
    other = " ".join("".join(r.choices("abcdefghijklmno", k=5)) for _ in range(2000))
    pairs = [(text, text), (text, "éa" + text), (text, text[:6000] + other[:6000]), (text, other), (text, text[3000:5000]), ("", None),
             ("", text), ("short", "short"), ("short", "other"), ("x" * 100_000, "x" * 90_000), (text * 100, other + text)]
    frame = spark.createDataFrame(pairs, "a string, b string").select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    got = [x[0] for x in frame.select(fingerprints.likeness("a", "b")).collect()]
    assert got[0] == got[5] == got[7] == 1 and got[3] == got[6] == got[8] == 0
    assert got[1] > 0.98 and 0.45 < got[2] < 0.55 and got[4] > 0.9 and got[9] == 512 / (512 + 100_000 % 512) and 0.45 < got[10] <= 1
    assert frame.limit(0).count() == 0
