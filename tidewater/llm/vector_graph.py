"""Near-duplicate vectors by search in robust-pruned neighbour graphs.

The vectors are dealt out to overlapping shards around well-separated centres.
In each shard a flat graph is built: every vector keeps neighbours that are near
to it but not to each other, which leaves short and long edges. The neighbour
lists of all shards are united. Every vector is then searched for in its shards,
from the medoid on: greedily at first, and once near vectors are found, through
all neighbours of every vector in range. Cosines are exact, in double precision.
Vectors of the same direction are searched for once and then counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import aggregate_for_join, connected_components
from tidewater.llm.textarrays import mix
from tidewater.session import new_work_dir

# Shards aim at this many vectors; one task never holds more than two blocks of BLOCK.
SHARD = 1024
BLOCK = 2048
# Centres come from a bounded sample.
SAMPLE, MAX_CENTRES = 16384, 4096
DEGREE, BEAM = 16, 32
PAIRS = 1 << 18


def choose_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` centres of ``sample``: rows far from each other, then moved to the middle of what is nearest to them."""
    chosen, near = [0], sample @ sample[0]
    while len(chosen) < min(count, len(sample)):
        far = int(near.argmin())
        if near[far] > 0.999:
            break
        chosen.append(far)
        near = np.maximum(near, sample @ sample[far])
    centres = sample[chosen]
    for _ in range(8):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def build_graph(x: np.ndarray, degree: int = DEGREE, spread: float = 1.5) -> np.ndarray:
    """Robust-pruned neighbours of each unit vector, as rows of up to ``degree`` indexes (own index as filling).

    From the nearest candidate on, a candidate is skipped if one kept before is
    ``spread`` times nearer to it than the vector itself is.
    """
    n = len(x)
    wide = min(n - 1, 4 * degree)
    out = np.repeat(np.arange(n)[:, None], degree, axis=1)
    if wide < 1:
        return out
    for low in range(0, n, 256):
        rows = np.arange(low, min(low + 256, n))
        cosine = x[rows] @ x.T
        cosine[np.arange(len(rows)), rows] = -np.inf
        # Half of the candidates are the nearest, half are spread over all, for long edges.
        near = np.argpartition(-cosine, wide - 1, axis=1)[:, :wide]
        far = (rows[:, None] * 31 + np.arange(1, degree + 1) * max(1, n // (degree + 1))) % n
        candidates = np.concatenate([near, far], axis=1)
        away = 1 - np.take_along_axis(cosine, candidates, axis=1)
        order = np.argsort(away, axis=1)
        candidates, away = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(away, order, axis=1)
        between = 1 - np.einsum("rid,rjd->rij", x[candidates], x[candidates])
        open_, kept = np.isfinite(away), np.zeros(len(rows), np.int64)
        for k in range(candidates.shape[1]):
            take = np.flatnonzero(open_[:, k] & (kept < degree))
            out[rows[take], kept[take]] = candidates[take, k]
            kept[take] += 1
            open_[take] &= spread * between[take, k] > away[take]
    # Edges back, nearest first and up to as many again, so that every vector can be reached.
    source, target = np.tile(np.arange(n), degree), out.T.ravel()
    source, target = source[source != target], target[source != target]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.repeat(np.arange(n)[:, None], degree, axis=1)
    back[target[place < degree], place[place < degree]] = source[place < degree]
    return np.concatenate([out, back], axis=1)


def range_search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, threshold: float, beam: int = BEAM) -> np.ndarray:
    """For each query the vectors with a cosine of at least ``threshold`` that the graph leads to, as a matrix of booleans.

    All queries move in step: each looks at the neighbours of its best vector
    not looked at yet, until the best ``beam`` are done. Then every vector in
    range is looked at, as long as new ones turn up.
    """
    n, q = len(x), len(queries)
    cosine = np.full((q, n), -np.inf)
    medoid = int((x @ x.mean(axis=0)).argmax())
    cosine[:, medoid] = queries @ x[medoid]
    done = np.zeros((q, n), bool)

    def look(rows: np.ndarray, nodes: np.ndarray) -> None:
        done[rows, nodes] = True
        for low in range(0, len(rows), PAIRS // graph.shape[1]):
            part = slice(low, low + PAIRS // graph.shape[1])
            r, c = np.repeat(rows[part], graph.shape[1]), graph[nodes[part]].ravel()
            new = np.unique((r * n + c)[np.isneginf(cosine[r, c])])
            r, c = new // n, new % n
            cosine[r, c] = np.einsum("ij,ij->i", queries[r], x[c])

    pool = np.full((q, 1), medoid)
    active = np.arange(q)
    while len(active):
        own = np.where(done[active[:, None], pool[active]], -np.inf, cosine[active[:, None], pool[active]])
        pick = own.argmax(axis=1)
        more = ~np.isneginf(own[np.arange(len(active)), pick])
        active, pick = active[more], pick[more]
        if not len(active):
            break
        nodes = pool[active, pick]
        look(active, nodes)
        grown = np.concatenate([pool[active], graph[nodes]], axis=1)
        grown.sort(axis=1)
        value = cosine[active[:, None], grown]
        value[:, 1:][grown[:, 1:] == grown[:, :-1]] = -np.inf
        top = np.argsort(-value, axis=1)[:, :beam]
        if pool.shape[1] < top.shape[1]:
            pool = np.concatenate([pool, np.repeat(pool[:, :1], top.shape[1] - pool.shape[1], axis=1)], axis=1)
        pool[active, : top.shape[1]] = np.take_along_axis(grown, top, axis=1)
    while True:
        rows, nodes = np.nonzero((cosine >= threshold) & ~done)
        if not len(rows):
            return cosine >= threshold
        look(rows, nodes)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    # Scaled by powers of two, which is exact, so that no square overflows or vanishes.
    x = np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def direction_keys(unit: np.ndarray) -> np.ndarray:
    """A number for each unit vector, the same for vectors that agree to 12 digits."""
    places = np.rint(unit * 2.0**40).astype(np.int64).view(np.uint64)
    own = mix(places + mix(np.arange(1, unit.shape[1] + 1, dtype=np.uint64)))
    return own.sum(axis=1, dtype=np.uint64).view(np.int64)


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the links join parts that the ones before them have not joined."""
    parent: dict[int, int] = {}

    def root(i: int) -> int:
        while parent.setdefault(i, i) != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    out = np.zeros(len(a), bool)
    for k, (i, j) in enumerate(zip(a.tolist(), b.tolist())):
        i, j = root(i), root(j)
        if i != j:
            parent[max(i, j)], out[k] = min(i, j), True
    return out


def near_vectors(vectors: DataFrame, threshold: float = 0.9, embedding: str = "embedding", vec_id: str = "vec_id", overlap: int = 2) -> DataFrame:
    """The links and groups of near-duplicate vectors: one row per row of ``vectors``.

    Returns ``vec_id``, ``n_links`` (other rows with a cosine of at least
    ``threshold``, as far as the search finds them), ``component_id`` (smallest
    id reachable by links, its own included) and ``kept`` (whether the row
    stands for its group). Vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing, and so do those of another length
    than most. Each vector is in the ``overlap`` shards nearest to it; a pair
    counts in the first shard that both are in. Of rows with the same id all
    have the same ``kept``.
    """
    spark = vectors.sparkSession
    path = new_work_dir(spark, "vectors")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    value = F.col(embedding).cast("array<double>")
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists(value, lambda v: v != 0)
    rows = written(vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("vec_id"), F.when(finite, value).alias("x")
    ), "rows")
    usual = rows.where("x IS NOT NULL").groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if usual is None:
        return alone
    good = rows.where(F.size("x") == usual["n"])

    def directions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"row": frame["row"], "same": direction_keys(_unit(frame["x"]))})

    # Ties between equal vectors would leave a graph in which few of them are reached: one stands for all.
    same = written(good.select("row", "x").mapInPandas(directions, "row long, same long"), "same")
    groups = written(aggregate_for_join(same, "same", F.min("row").alias("first"), F.count("*").alias("copies")), "groups")
    single = good.join(groups.select(F.col("first").alias("row"), "copies"), "row").select("row", "x", "copies")

    wanted = min(MAX_CENTRES, -(-groups.count() // SHARD))
    sample = single.orderBy(F.xxhash64("row")).limit(min(SAMPLE, 16 * wanted)).select("x").toPandas()
    centres = choose_centres(_unit(sample["x"]), wanted)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            near = np.argsort(-(_unit(frame["x"]) @ centres.T), axis=1)[:, :overlap]
            yield frame.assign(shards=list(np.sort(near, axis=1).astype(np.int32)))

    dealt = written(single.mapInPandas(assign, "row long, x array<double>, copies long, shards array<int>"), "dealt")
    members = dealt.select("row", "x", "copies", "shards", F.explode("shards").alias("shard"))
    # A shard around a large group is cut into blocks; pairs of blocks are searched in separate tasks.
    blocks = members.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(F.broadcast(blocks), "shard").withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))

    def edges(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["row"].to_numpy()
        return pd.DataFrame({"row": ids, "near": list(ids[build_graph(_unit(frame["x"]))])})

    lists = members.groupBy("shard", "block").applyInPandas(edges, "row long, near array<long>")
    lists = written(lists.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "lists")
    linked = members.join(lists, "row")

    def search(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        shard = key[0]
        frame = frame.sort_values("row", ignore_index=True)
        base, asked = frame[frame["base"]].reset_index(drop=True), frame[~frame["base"]]
        ids, others = base["row"].to_numpy(), asked["row"].to_numpy()
        if not len(base) or not len(asked):
            return pd.DataFrame({"a": [], "b": [], "n": []})
        # The united lists, as far as they stay in this block.
        width = max(map(len, base["near"]))
        graph = np.repeat(np.arange(len(ids))[:, None], width, axis=1)
        for i, near in enumerate(base["near"]):
            at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            at = at[ids[at] == near]
            graph[i, : len(at)] = at
        hit = range_search(_unit(base["x"]), graph, _unit(asked["x"]), threshold)
        hit &= others[:, None] != ids[None, :]
        own, theirs = np.stack(asked["shards"].to_numpy()), np.stack(base["shards"].to_numpy())
        q, b = np.nonzero(hit)
        # The first shard that both are in counts the pair.
        common = np.where((own[q][:, :, None] == theirs[b][:, None, :]).any(axis=2), own[q], np.iinfo(np.int32).max).min(axis=1)
        q, b = q[common == shard], b[common == shard]
        tree = _forest(others[q], ids[b])
        counts = np.bincount(q, weights=base["copies"].to_numpy()[b], minlength=len(others)).astype(np.int64)
        return pd.concat([
            pd.DataFrame({"a": others, "b": others, "n": counts})[counts > 0],
            pd.DataFrame({"a": others[q[tree]], "b": ids[b[tree]], "n": 0}),
        ])

    bases = linked.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("turn"), F.lit(True).alias("base"))
    asked = linked.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("turn"), F.lit(False).alias("base"))
    # Key: shard, block searched, block of the queries.
    both = bases.select("shard", F.col("block").alias("in"), F.col("turn").alias("of"), "row", "x", "copies", "shards", "near", "base").union(
        asked.select("shard", F.col("turn").alias("in"), F.col("block").alias("of"), "row", "x", "copies", "shards", F.array().cast("array<long>"), "base")
    )
    found = written(both.groupBy("shard", "in", "of").applyInPandas(search, "a long, b long, n long"), "found")
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    roots = connected_components(found.where("a <> b").select("a", "b")).withColumnRenamed("node", "first")
    facts = written(groups.join(links, "first", "left").join(roots, "first", "left").select(
        "same", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "first").alias("root")
    ), "facts")
    out = written(
        rows.select("row", "vec_id").join(same.join(facts, "same").drop("same"), "row", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "row").alias("root")), "out"
    )
    smallest = aggregate_for_join(out, "root", F.min("vec_id").alias("component_id"))
    return out.join(smallest, "root").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def link_recall(vectors: DataFrame, result: DataFrame, threshold: float = 0.9, queries: int = 256, embedding: str = "embedding", vec_id: str = "vec_id") -> float:
    """The share of true links that ``result`` counts, for a bounded sample of vectors compared with all rows.

    Ids must be unique. Rows whose vectors :func:`near_vectors` leaves out are ignored.
    """
    value = F.col(embedding).cast("array<double>")
    rows = vectors.select(F.col(vec_id).alias("id"), value.alias("x")).where(F.exists("x", lambda v: v != 0))
    sample = rows.orderBy(F.xxhash64("id")).limit(queries).toPandas()
    ids, asked = sample["id"].to_numpy(), _unit(sample["x"])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hit = (asked @ _unit(frame["x"]).T >= threshold) & (ids[:, None] != frame["id"].to_numpy()[None, :])
            yield pd.DataFrame({"id": ids, "n": hit.sum(axis=1)})

    true = rows.mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    both = true.join(result.select(F.col("vec_id").alias("id"), "n_links"), "id")
    total, found = both.agg(F.sum("n"), F.sum("n_links")).first()
    return found / total if total else 1.0
