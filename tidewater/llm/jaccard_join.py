"""Exact similarity join of texts by the Jaccard similarity of their word shingles.

Two sets that are similar enough differ in at most H shingles. Cut the universe
of shingle hashes into segments: at least one of any H + 1 segments holds the
same shingles in both sets, so sets that share no segment need no comparison.
Sets are handled in size bands, each with its own number of segments:

* Large sets publish a hash of each of their first H + 1 segments that hold
  enough shingles to be telling. Whether a segment counts depends on its
  content alone, so two sets agree on every segment they share.
* Small sets have few segments. They publish each segment with and without one
  of its shingles; a segment then stands for two differences instead of one.

What a band costs (hashes published against chance meetings) decides between
the two. Pairs that their parities allow are verified with the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.bitfilter import flag_marked, flag_shared, mark_keys, mark_shared
from tidewater.llm.components import add_links, aggregate_for_join, connected_components
from tidewater.llm.textarrays import mix, shingle_sets
from tidewater.session import discarded_work, new_work_dir

SKETCH_LONGS = 8
SKETCH = [f"s{k}" for k in range(SKETCH_LONGS)]
BAND_GROWTH = 1.5
# Rows of one segment that are compared in one task; more are dealt out in blocks.
BLOCK_ROWS = 4096
CENTRE_ROUNDS = 1


def most_different(n, m, percent: int):
    """The most shingles by which sets of sizes ``n`` and ``m`` can differ at ``percent`` similarity."""
    return (100 - percent) * (n + m) // (100 + percent)


@lru_cache
def bands(percent: int, largest: int) -> tuple[tuple[int, int, int], ...]:
    """Size bands up to the one of ``largest``: first size, segments, least shingles of a telling segment (0: small sets)."""
    rate = (100 - percent) / percent
    out = [(int(2 * k / rate) + 1, k + 1, 0) for k in range(max(1, int(1 / rate)))]
    start = int(2 * len(out) / rate) + 1
    while start <= largest:
        segments = int(1.55 * rate * BAND_GROWTH * start) + 4
        telling = start >= 500 and start * percent / 100 >= 2 * segments
        out.append((start, segments, 1 + telling))
        start = int(start * BAND_GROWTH) + 1
    return tuple(out)


def segment_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, bool]:
    """The published segment hashes of one sorted set; and whether it has too few telling segments."""
    n = len(shingles)
    partner = 100 * n // percent
    need = int(most_different(n, partner, percent)) + 1
    if need == 1:  # only an equal set is similar
        return np.zeros(0, np.uint64), False
    mixed, keys, short = mix(shingles), [], False
    table = bands(percent, partner)
    own = max(k for k, band in enumerate(table) if band[0] <= n)
    for k in range(own, len(table)):
        start, segments, least = table[k]
        if start > partner:
            break
        segment = (shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        label = np.uint64(k << 32)
        if least:
            first = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
            telling = np.diff(np.append(first, n)) >= least
            content = np.add.reduceat(mixed, first)[telling][:need]
            short |= len(content) < need
            keys.append(mix(content + mix(label + segment[first][telling][:need])))
        else:
            content = np.zeros(segments, np.uint64)
            np.add.at(content, segment.astype(np.int64), mixed)
            name = mix(label + np.arange(segments, dtype=np.uint64))
            keys += [mix(content + name), mix(content[segment.astype(np.int64)] - mixed + name[segment.astype(np.int64)])]
    return np.unique(np.concatenate(keys)), short


def parities(shingles: np.ndarray) -> np.ndarray:
    """One bit for each class of shingles, telling if their number is odd; at least two classes for each shingle."""
    classes = max(64 * SKETCH_LONGS, 1 << (2 * len(shingles)).bit_length())
    odd = np.bincount((shingles & np.uint64(classes - 1)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8))


def fold(bits: np.ndarray, size: int) -> np.ndarray:
    """The parities of the same shingles in fewer classes, ``size`` bytes of them."""
    return np.bitwise_xor.reduce(bits.reshape(-1, size))


def _profiles(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                n, node, short, sketch, parity, keys, ends = [], [], [], [], [], [], [0]
                for own in shingle_sets(part.column("text"), width):
                    found, few = segment_keys(own, percent) if len(own) else (own, False)
                    n.append(len(own))
                    node.append(own)
                    short.append(few)
                    bits = parities(own)
                    sketch.append(fold(bits, 8 * SKETCH_LONGS).view(np.int64))
                    parity.append(bits.tobytes())
                    keys.append(found)
                    ends.append(ends[-1] + len(found))
                bits = np.array(sketch, np.int64).reshape(-1, SKETCH_LONGS)
                flat = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), _nodes(node),
                     pa.array(short, pa.bool_()), *[pa.array(np.ascontiguousarray(b)) for b in bits.T], pa.array(parity, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                    names=["doc_id", "n", "node", "short", *SKETCH, "parity", "keys"],
                )

    return run


def _nodes(sets: list[np.ndarray]) -> pa.Array:
    """One number for each set, the same for equal sets."""
    total = np.array([mix(s.view(np.uint64)).sum(dtype=np.uint64) for s in sets], np.uint64)
    return pa.array(mix(total).view(np.int64))


def _parts(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                sets = [s.view(np.int64) for s in shingle_sets(part.column("text"), width)]
                ends = np.cumsum([0, *map(len, sets)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _nodes(sets),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))],
                    names=["doc_id", "node", "shingles"],
                )

    return run


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parity sketches allow the similarity.

    A sketch has one bit for each class of shingles, telling if their number is
    odd. Two sketches never differ in more bits than the sets do in shingles.
    """
    apart = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH), F.lit(0))
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (
        (100 * F.least(n, m) >= percent * F.greatest(n, m))
        & (apart * (100 + percent) <= (100 - percent) * (n + m))
    )


def _near(percent: int):
    """Like :func:`_may_link`, by all parities of two sets with ``total`` shingles together."""

    @F.arrow_udf(T.BooleanType())
    def near(total: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
        out = []
        for size, a, b in zip(total.to_pylist(), x.to_pylist(), y.to_pylist()):
            least = min(len(a), len(b))
            apart = fold(np.frombuffer(a, np.uint8), least) ^ fold(np.frombuffer(b, np.uint8), least)
            out.append(int(np.bitwise_count(apart.view(np.uint64)).sum()) * (100 + percent) <= (100 - percent) * size)
        return pa.array(out, pa.bool_())

    return near


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The groups of documents linked by similar texts: one row per row of ``docs``.

    Returns ``doc_id``, ``n_shingles`` (size of the set of ``width``-word
    shingles) and ``component_id`` (the smallest id reachable by links, its own
    included). Two documents link when the Jaccard similarity of their sets is
    at least ``percent`` / 100. Words are lower-cased (A-Z); a text with fewer
    words than ``width`` is one shingle; null texts and texts without words have
    none and link with nothing. Sets and shingles are compared by 64-bit hashes.

    Equal sets are one node of the graph. Nodes that share a segment are first
    compared with a few of them, which joins groups of near copies without
    comparing all pairs; only nodes that are then still in different components
    are compared with each other.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "jaccard")

    def written(frame: DataFrame, name: str, folder: str = path) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, node long, short boolean, {', '.join(f'{s} long' for s in SKETCH)}, parity binary, keys array<long>"
    with discarded_work(spark):  # the published hashes take more room than all that is kept of them
        work = new_work_dir(spark, "jaccard-keys")
        profiles = written(texts.mapInArrow(_profiles(width, percent), schema), "profiles", work)
        published = profiles.select("node", F.explode("keys").alias("key"))
        with discarded_work(spark):
            marks = written(mark_shared(published, "key", "node"), "shared")
        likely = flag_shared(published, "key", marks, "likely").where("likely").select("key", "node").repartition("key").distinct()
        shared = likely.groupBy("key").agg(F.count("*").alias("rows"), F.min("node").alias("low")).where("rows > 1")
        members = written(likely.join(shared, "key"), "members")
        facts = profiles.where("n > 0").groupBy("node").agg(
            F.min("n").alias("n"), F.min("doc_id").alias("doc_id"), F.max("short").alias("short"),
            *[F.min(s).alias(s) for s in SKETCH], F.min("parity").alias("parity"),
        )
        facts = written(facts, "facts")
        placed = written(profiles.select("doc_id", "n", "node"), "placed")

    # Each node is first compared with the smallest one that it shares a segment with.
    pairs = members.where("node <> low").groupBy("node").agg(F.min("low").alias("a")).select("a", F.col("node").alias("b"))
    few = facts.where("short")
    if few.head(1):  # their links need not show in any segment
        rare = few.alias("x").join(facts.alias("y"), _may_link("x", "y", percent) & (F.col("x.node") != F.col("y.node")))
        pairs = pairs.union(rare.select(F.least("x.node", "y.node"), F.greatest("x.node", "y.node")))

    def possible(pairs: DataFrame) -> DataFrame:
        pairs = pairs.distinct()
        sided = pairs.join(facts.select(F.col("node").alias("a"), F.struct("n", *SKETCH, "parity").alias("x")), "a").join(
            facts.select(F.col("node").alias("b"), F.struct("n", *SKETCH, "parity").alias("y")), "b"
        )
        allowed = sided.where(_may_link("x", "y", percent))
        return allowed.where(_near(percent)(F.col("x.n") + F.col("y.n"), F.col("x.parity"), F.col("y.parity"))).select("a", "b")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose exact sets are similar enough."""
        with discarded_work(spark):
            work = new_work_dir(spark, "jaccard-sets")
            ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
            wanted = written(ends.join(facts.select("node", "doc_id"), "node"), "nodes", work)
            some = flag_marked(texts, F.col("doc_id"), mark_keys(wanted, "doc_id"), "wanted").where("wanted").select("doc_id", "text")
            sets = written(some.mapInArrow(_sets(width), f"doc_id {kind}, node long, shingles array<long>"), "sets", work)

            def side(end: str, shingles: str) -> DataFrame:
                # An id can repeat, also with another text: the node decides.
                own = flag_marked(sets, F.col("node"), mark_keys(pairs, end), "wanted").where("wanted")
                return aggregate_for_join(own, "node", F.first("shingles").alias(shingles)).withColumnRenamed("node", end)

            both = pairs.join(side("b", "y"), "b").join(side("a", "x"), "a")
            common = F.size(F.array_intersect("x", "y"))
            sizes = both.select("a", "b", common.alias("c"), (F.size("x") + F.size("y") - common).alias("u"))
            return written(sizes.where(f"100 * c >= {percent} * u").select("a", "b"), name)

    def still_apart(members: DataFrame, roots: DataFrame, least: int) -> DataFrame:
        """The members of segments with ``least`` or more nodes, in different components, with their roots."""
        placed = members.select("key", "node").join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
        apart = aggregate_for_join(
            placed, "key", F.count("*").alias("rows"), F.min("root").alias("r0"), F.max("root").alias("r1")
        ).where(f"rows >= {least} AND r0 < r1")
        return placed.join(apart.select("key", "rows"), "key")

    tried = written(possible(pairs), "tried")
    roots = connected_components(linked(tried, "links"))
    rest = written(still_apart(members, roots, 2), "rest")
    for turn in range(CENTRE_ROUNDS):
        # Another centre for each segment joins most of what is left of a group, and decides on segments of two.
        if not rest.head(1):
            break
        centres = aggregate_for_join(rest, "key", F.min_by("node", F.xxhash64("node", F.lit(turn))).alias("centre"))
        pairs = rest.join(centres, "key").join(roots.select(F.col("node").alias("centre"), F.col("root").alias("of")), "centre", "left")
        pairs = pairs.where(F.col("root") != F.coalesce("of", "centre")).select(
            F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")
        )
        pairs = written(possible(pairs).join(tried, ["a", "b"], "left_anti"), f"pairs-{turn}")
        tried, roots = tried.union(pairs), add_links(roots, linked(pairs, f"links-{turn}"))
        rest = written(still_apart(rest, roots, 3), f"rest-{turn}")

    # Compare what is left with each other, every pair in one block of the first segment that both have:
    # there they share no earlier one.
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    own_keys = rest.groupBy("node").agg(F.collect_set("key").alias("own_keys"))
    rest = rest.select("key", "node", "root", blocks.alias("blocks")).join(facts.select("node", "n", *SKETCH), "node").join(own_keys, "node")
    rest = rest.withColumn("earlier", F.filter("own_keys", lambda k: k < F.col("key"))).drop("own_keys")
    rest = written(rest.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "blocks")
    spread = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = rest.withColumn("other", spread).alias("x")
    right = rest.withColumn("other", F.col("block")).withColumn("mine", spread).alias("y")
    met = left.join(
        right,
        (F.col("x.key") == F.col("y.key")) & (F.col("x.other") == F.col("y.other")) & (F.col("x.block") == F.col("y.mine"))
        & (F.col("x.node") < F.col("y.node")) & (F.col("x.root") != F.col("y.root")) & _may_link("x", "y", percent)
        & ~F.arrays_overlap("x.earlier", "y.earlier"),
    )
    again = met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).join(tried, ["a", "b"], "left_anti")
    again = written(possible(again), "again")
    if again.head(1):
        roots = add_links(roots, linked(again, "last-links"))

    grouped = written(
        placed.join(roots, "node", "left")
        .select("doc_id", "n", F.coalesce("root", "node").alias("root")), "grouped"
    )
    smallest = aggregate_for_join(grouped.where("n > 0"), "root", F.min("doc_id").alias("component_id"))
    return grouped.where("n > 0").join(smallest, "root").select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id"
    ).union(grouped.where("n = 0").select("doc_id", "n", "doc_id"))
