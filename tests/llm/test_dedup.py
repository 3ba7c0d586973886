"""Deduplication operators against brute force, on small made-up rows with nulls, ties and repeats."""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.llm.bitfilter import flag_shared, mark_shared, pack_keys
from tidewater.llm.components import add_links, connected_components
from tidewater.llm.exact_dedup import exact_duplicates
from tidewater.llm.fuzzy_lines import drop_repeated_lines, line_similarity, similar_pairs
from tidewater.llm.jaccard_join import fold, parities, similar_documents
from tidewater.llm.vector_graph import link_recall, near_vectors
from tidewater.session import checkpoint_root, look_up_rows, number_rows


def made_up_text(r: random.Random, words: int) -> str:
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(words))


def edited(r: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[r.randrange(len(words))] = made_up_text(r, 1)
    return " ".join(words)


def groups(links: list[tuple], nodes: list) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_match_union_find(spark):
    r = random.Random(1)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(220)] + [(0, k) for k in range(400, 700)] + [(5, 5)]
    links += [(1000 + k, 1001 + k) for k in range(60)]
    got = {x.node: x.root for x in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups(links, sorted({n for pair in links for n in pair}))
    assert got == {n: root for n, root in want.items() if n != root}


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_added_to_components(spark):
    r = random.Random(2)
    parts = [[(r.randrange(300), r.randrange(300)) for _ in range(n)] for n in (120, 60, 0, 1)] + [[(0, k) for k in range(290, 400)]]
    roots = connected_components(spark.createDataFrame(parts[0], "a long, b long"))
    for part in parts[1:]:
        roots = add_links(roots, spark.createDataFrame(part, "a long, b long"))
    want = groups(sum(parts, []), sorted({n for part in parts for pair in part for n in pair}))
    got = [(x.node, x.root) for x in roots.collect()]
    assert sorted(got) == sorted((n, root) for n, root in want.items() if n != root)


def test_finished_components_take_no_further_round(spark):
    stars = spark.createDataFrame([(k % 3, k) for k in range(3, 60)], "a long, b long")
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.glob("components-*"))
    assert connected_components(stars).count() == 57
    (new,) = set(folder.glob("components-*")) - before
    assert [table.name for table in new.iterdir()] == ["0"]


def test_exact_duplicates(spark):
    long = "x" * 300
    rows = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (4, None), (7, ""), (8, long + "1"), (2, long + "2"), (6, long + "1"),
            (None, "a b"), (1, "alone"), (3, "a b"), (None, "only"), (10, " "), (11, "é b")]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, group_size string")
    got = exact_duplicates(docs, digest_all=True).collect()
    assert len(got) == len(rows)
    want = {}
    for i, t in rows:
        want.setdefault(hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", t or "").encode()).hexdigest(), []).append(i)
    for digest, ids in want.items():
        own = [g for g in got if g.text_sha256 == digest]
        known = [i for i in ids if i is not None]
        assert sorted(map(str, ids)) == sorted(str(g.doc_id) for g in own)
        assert {g.keep_id for g in own} == {min(known) if known else None}
        assert {g.group_size for g in own} == {len(ids)}
        assert sum(g.kept for g in own) == 1
    assert exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_match_brute_force(spark, width, percent):
    r = random.Random(width)
    texts = [None, "", "  \n", "One two", "one TWO", "one two three", "ÉA b c d e", "éa b c d e"]
    for size in (6, 9, 14, 20, 30, 45, 60, 90, 150, 300, 700, 1500):
        base = made_up_text(r, size)
        texts += [base, base] + [edited(r, base, e) for e in range(1, 1 + max(2, size // 40)) for _ in range(3)]
        texts.append(base + " " + made_up_text(r, max(1, size // 8)))
    common = made_up_text(r, 60)
    texts += [made_up_text(r, 40) + " " + common + " " + made_up_text(r, 40) for _ in range(30)]
    texts += ["la " * 500, "la " * 900]
    ids = list(range(100, 100 + len(texts)))
    r.shuffle(ids)
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, n int").repartition(3)
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in similar_documents(docs, width, percent).collect()}

    def shingles(t):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()

    sets = {i: shingles(t) for i, t in zip(ids, texts)}
    links = [(a, b) for a in ids for b in ids
             if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = groups(links, ids)
    assert got == {i: (len(sets[i]), root[i]) for i in ids}
    assert len(set(root.values())) < len(ids) - 40


def test_similar_documents_leave_neither_published_hashes_nor_sets(spark):
    texts = [" ".join(f"w{k % 97}x{k // 97 + j // 2}" for k in range(400)) + f" end{j}" for j in range(4)]
    root = Path(checkpoint_root(spark))
    before = set(root.iterdir())
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5, 80)
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(0, 0), (1, 0), (2, 2), (3, 2)]
    left = {c for folder in set(root.iterdir()) - before for path in folder.glob("**/*.parquet") for c in pq.read_schema(path).names}
    assert {"a", "b", "node"} <= left and not left & {"keys", "shingles"}


def test_parities_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    for n, m, common in ((40, 50, 38), (700, 500, 450), (3000, 2500, 2400)):
        hashes = rng.integers(0, 2**64, n + m - common, np.uint64)
        x, y = parities(hashes[:n]), parities(hashes[n - common :])
        least = min(len(x), len(y))
        apart = np.bitwise_count(fold(x, least) ^ fold(y, least)).sum()
        assert 0.7 * (n + m - 2 * common) <= apart <= n + m - 2 * common


def test_similar_documents_of_an_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_lines(spark):
    r = random.Random(3)
    license_, other = made_up_text(r, 40), made_up_text(r, 40)
    near = license_[:-4] + "zzzz"
    assert line_similarity(license_, near) >= 0.8 > line_similarity(license_, other)
    rows = [(2, f"{license_}\nfirst own line\n\n  "), (1, f"own words here\n{near}"), (3, license_), (4, None), (5, ""), (6, "\n"),
            (7, f"{other}\n{other}\nab"), (None, other), (8, "ab")]
    docs = spark.createDataFrame([(*x, "row", 0) for x in rows], "doc_id long, text string, at string, `left` int")
    got = {x.doc_id: x.text for x in drop_repeated_lines(docs).collect()}
    assert got == {2: "first own line\n\n  ", 1: f"own words here\n{near}", 4: None, 5: "", 6: "\n", 7: f"{other}\nab"}
    assert drop_repeated_lines(docs).columns == docs.columns
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_blank_lines_of_windows_texts_stay(spark):
    rows = [(1, "first words here\r\n\r\nsecond part\r\n\r\n"), (2, "third words there\r\n\r\n\t\r\nlast part"), (3, "\r\n\r\n"), (4, "\r\n\r\n")]
    kept = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == rows


def test_similar_pairs_match_plain_sets():
    r = random.Random(2)
    lines = [made_up_text(r, r.randint(1, 30)) for _ in range(40)]
    a = [r.choice(lines) for _ in range(600)]
    b = [edited(r, x, r.randint(0, 4)) if r.random() < 0.8 else r.choice(lines) for x in a]

    def shingles(line):
        line = line.ljust(6, "\0")
        return {line[k : k + 6] for k in range(len(line) - 5)}

    want = [len(shingles(x) & shingles(y)) >= 0.8 * len(shingles(x) | shingles(y)) for x, y in zip(a, b)]
    assert similar_pairs(pa.array(a), pa.array(b), 0.8).tolist() == want
    assert 100 < sum(want) < 500


def test_repeated_lines_of_rows_without_an_id_of_their_own(spark):
    r = random.Random(4)
    a, b, c, d, e, f = (made_up_text(r, 12) for _ in range(6))
    rows = [(None, f"{a}\n{b}"), (None, f"{c}\n{a}"), (None, d), (1, f"{e}\n{b}"), (1, f), (1, f)]
    kept = [x.text for x in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted("\n".join(kept).split("\n")) == sorted([a, b, c, d, e, f])


def test_repeated_lines_among_looser_relatives(spark):
    r = random.Random(8)
    notice = made_up_text(r, 30)
    lines = [edited(r, notice, 2) for _ in range(300)]
    lines += [line[:-3] + "zzz" for line in lines[:60]]
    r.shuffle(lines)
    links = [(a, b) for a in range(len(lines)) for b in range(a) if line_similarity(lines[a], lines[b]) >= 0.8]
    root = groups(links, list(range(len(lines))))
    assert len(set(root.values())) > 100
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {x.doc_id for x in drop_repeated_lines(docs).collect()}
    assert set(root.values()) <= kept
    # A pair of similarity 0.8 shares no band with a probability of 0.02.
    assert len(kept) <= 1.05 * len(set(root.values()))


def test_near_vectors_of_many_equal_ones(spark):
    r = np.random.default_rng(1)
    x = r.normal(size=(1500, 32))
    x[:1000] = x[0] * r.uniform(0.5, 2, size=(1000, 1)) ** (np.arange(1000) % 2)[:, None]  # half of them of another length
    x[1000] = x[0] + 0.05 * r.normal(size=32)
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    got = {v.vec_id: (v.n_links, v.component_id, v.kept) for v in near_vectors(vectors).collect()}
    assert got == {i: (1000, 0, i == 0) if i <= 1000 else (0, i, True) for i in range(1500)}


def test_near_vectors(spark):
    r = np.random.default_rng(0)
    x = r.normal(size=(3000, 32))
    x[:900] = x[0] + 0.15 * r.normal(size=(900, 32))  # one large group
    for k in range(900, 1500, 3):
        x[k : k + 3] = x[k] + 0.1 * r.normal(size=(3, 32))
    x[10] = x[11]
    rows = [(int(i), [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [1.0, None] * 16), (5004, [1.0]), (5005, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    result = near_vectors(vectors).cache()
    got = {v.vec_id: v for v in result.collect()}
    assert len(got) == len(rows) + len(odd)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = unit @ unit.T >= 0.9
    np.fill_diagonal(true, False)
    found = sum(v.n_links for v in got.values())
    assert all(got[i].n_links <= true[i].sum() for i in range(len(x)))
    assert found >= 0.95 * true.sum()
    assert link_recall(vectors.where("vec_id < 5000"), result) >= 0.95
    assert len({got[i].component_id for i in range(900, 1500)}) == 200
    for i, _ in odd:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert near_vectors(vectors.limit(0)).count() == 0


def test_vectors_of_extreme_length(spark):
    """Two directions, each with a tiny, a usual and a huge vector."""
    rows = [(3 * way + i, [size * x for x in v]) for way, v in enumerate(([1.0, 2.0], [2.0, -1.0])) for i, size in enumerate((1e-170, 1.0, 1e200))]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (2, i // 3 * 3) for i in range(6)}


def test_keys_with_several_owners_are_flagged(spark):
    rows = [(k << 40, 7 * k) for k in range(1, 200)] * 3 + [(k << 40, -k) for k in range(1, 200, 10)] + [(None, 1), (None, 2)]
    frame = spark.createDataFrame(rows, "key long, owner long")
    flagged = flag_shared(frame, "key", mark_shared(frame, "key", "owner"), "shared").where("shared").select("key").distinct()
    assert {x.key for x in flagged.collect()} == {k << 40 for k in range(1, 200, 10)}


def test_keys_are_packed_before_they_are_grouped(spark):
    frame = spark.range(20).selectExpr("id AS owner", "xxhash64(id) AS key")
    plan = mark_shared(frame, "key", "owner")._jdf.queryExecution().executedPlan().toString().splitlines()
    below = plan[max(k for k, line in enumerate(plan) if "MapInArrow" in line) :]
    assert not any("Aggregate" in line or "Exchange" in line for line in below)


def test_packed_keys_keep_two_owners_at_most():
    r = random.Random(7)
    single, common = [r.getrandbits(63) for _ in range(500)], r.getrandbits(63)
    keys = single + [common] * 3000
    batch = pa.RecordBatch.from_arrays([pa.array(keys), pa.array([r.getrandbits(63) for _ in keys])], names=["key", "mark"])
    packed = pa.Table.from_batches(pack_keys(iter([batch.slice(0, 2000), batch.slice(2000)])))
    assert sum(map(len, packed["values"].to_pylist())) == 8 * (len(single) + 2)
    assert sorted(packed["bucket"].to_pylist()) == sorted({k >> 24 & 0xFFF for k in keys})


def test_rows_look_up_values_without_being_moved(spark):
    rows = number_rows(spark.range(0, 1000, 1, 7).selectExpr("id", "repeat('text', 50) AS text"), "rows-test")
    found = rows.where("doc.id % 3 = 0").selectExpr("row", "array(doc.id) AS at")
    joined = look_up_rows(rows, found, "at")
    assert {x.id: x.at for x in joined.select("doc.id", "at").collect()} == {k: None if k % 3 else [k] for k in range(1000)}
    plan = joined._jdf.queryExecution().executedPlan().toString()
    docs = next(line for line in plan.splitlines() if "FileScan" in line and "doc#" in line)
    assert "Bucketed: true" in docs


def test_removing_lines_moves_no_texts(spark):
    docs = spark.createDataFrame([(k, f"a line of document {k} alone\na line that all documents have") for k in range(50)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = drop_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lines = plan.splitlines()
    scan = next(k for k, line in enumerate(lines) if "FileScan" in line and "doc#" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-*"))
    above, at = [], depth(lines[scan])
    for line in reversed(lines[:scan]):
        if depth(line) < at:
            above.append(line)
            at = depth(line)
    assert not any("Exchange" in line for line in above)
