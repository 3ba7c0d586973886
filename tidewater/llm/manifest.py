"""A Merkle manifest of a table: one hash that changes if any row does, and a proof for every row.

The rows of each group are the leaves of a tree with up to ``FAN`` children a
node; the roots of the groups are the leaves of one more tree. Every built level
is stored as rows that name their parent. To check rows, a recursive query climbs
from them to the root: at each node it adds the siblings to the proof and folds
the hash of the row as it was found into the hash of the parent.

Leaves that share their first node share all siblings above it, so they climb
as one row, which holds the hash of each.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import new_work_dir

FAN = 8

# Where a node has no parent, the climb has reached the root.
CLIMB_SQL = """
WITH RECURSIVE climb(run, folded, above, up, place, top, subroot) AS (
  SELECT run, folded, '', up, place, hash, CAST(NULL AS STRING) FROM {first}
  UNION ALL
  SELECT c.run,
         transform(c.folded, f -> sha2(concat(array_join(slice(n.children, 1, c.place), ''), f,
                                              array_join(slice(n.children, c.place + 2, {fan}), '')), 256)),
         concat(c.above, array_join(slice(n.children, 1, c.place), ''), array_join(slice(n.children, c.place + 2, {fan}), '')),
         n.up, n.place, n.hash,
         coalesce(c.subroot, IF(n.joins_groups, c.top, NULL))
  FROM climb c JOIN {nodes} n ON c.up = n.node
)
SELECT run, folded, above, top AS root, coalesce(subroot, top) AS subroot FROM climb WHERE up IS NULL
"""


def row_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values in order, each with its length in bytes, so that no two rows are written alike."""
    value = lambda c: F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string"))
    return F.sha2(F.concat(*[F.coalesce(value(c), F.lit("-")) for c in columns]), 256)


def _numbered(rows: DataFrame, group: str, order: Sequence[str], path: str) -> DataFrame:
    """``rows`` with ``place``: the position of each within its group, from 0.

    Rows are sorted over all partitions and counted there, so a group may be of any size.
    """
    spark = rows.sparkSession
    keys = [group, *order]
    position = F.monotonically_increasing_id()
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", position)
    ordered.withColumn("_part", F.shiftright("_at", 33)).write.parquet(path)
    ordered = spark.read.parquet(path)
    pieces = ordered.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    pieces = pieces.withColumnsRenamed({group: "_group", "_part": "_of"})
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of"))
    found = ordered.join(pieces, same).withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
    return found.drop("_at", "_part", "_first", "_before", "_group", "_of")


def _parents(level: DataFrame) -> DataFrame:
    """The nodes above a level (``tree, depth, place, hash``), with the hashes of their children in order."""
    above = F.floor(F.col("place") / FAN)
    runs = level.groupBy("tree", (F.col("depth") + 1).alias("depth"), above.alias("place"))
    children = F.array_sort(F.collect_list(F.struct("place", "hash")))
    nodes = runs.agg(F.transform(children, lambda c: c["hash"]).alias("children"))
    return nodes.withColumn("hash", F.sha2(F.array_join("children", ""), 256))


def _node(tree: Column | str, depth: Column | str, place: Column | str) -> Column:
    return F.concat_ws("/", *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in (tree, depth, place)])


def _build_tree(leaves: DataFrame, path: str) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree, depth, place, hash, leaves``), the leaves themselves left out.

    Adds ``children`` and ``is_root``. A tree of one leaf has no further node.
    """
    spark, level, paths = leaves.sparkSession, leaves.where("leaves > 1").drop("leaves"), []
    sizes = leaves.select("tree", "leaves").distinct()
    largest = sizes.agg(F.max("leaves")).first()[0] or 1
    while largest > 1:
        largest = -(-largest // FAN)
        paths.append(f"{path}/depth={len(paths) + 1}")
        # Trees that have come down to one node are complete.
        nodes = _parents(level).join(sizes, "tree").withColumn("is_root", F.col("leaves") <= F.lit(FAN).cast("decimal(38,0)") ** F.col("depth"))
        nodes.drop("leaves", "depth").write.parquet(paths[-1])
        level = spark.read.option("basePath", path).parquet(paths[-1]).where("not is_root").select("tree", "depth", "place", "hash")
    if not paths:
        return spark.createDataFrame([], "tree long, place long, children array<string>, hash string, is_root boolean, depth int")
    return spark.read.option("basePath", path).parquet(*paths)


@contextmanager
def _unlimited_recursion(spark: SparkSession):
    """A climb has as many steps as the tree is high, but as many rows as the table needs."""
    key = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def check_rows(docs: DataFrame, columns: Sequence[str], found: dict[str, str] | None = None, group: str = "lang",
               doc_id: str = "doc_id") -> DataFrame:
    """Build the manifest of ``docs`` over ``columns`` and check every row as it is found now against it.

    ``found`` names the columns that hold the present value of others (none: all are
    as recorded). The leaves of a group are in order of ``doc_id``, rows that share
    one in order of their hashes; a null is the first id, and the first group.

    Returns one row per row of ``docs``: ``doc_id``, ``leaf``, ``subroot`` (of its
    group), ``root``, ``proof_sha256`` (hash of all siblings on the way up),
    ``folded_root`` (the root that follows from the row as found) and ``verified``,
    whether that is the root.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "manifest")
    now = [(found or {}).get(c, c) for c in columns]
    hashed = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(group).alias("group"),
        row_hash([F.col(c) for c in columns]).alias("hash"), row_hash([F.col(c) for c in now]).alias("found"),
    )
    hashed.write.parquet(f"{path}/rows")
    hashed = spark.read.parquet(f"{path}/rows")

    groups = hashed.groupBy("group").agg(F.count("*").alias("leaves")).withColumn("all", F.lit(0))
    groups = _numbered(groups, "all", ["group"], f"{path}/group-order").select("group", "leaves", F.col("place").alias("tree"))
    groups.write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    placed = _numbered(hashed, "group", ["doc_id", "hash", "found"], f"{path}/row-order").alias("r")
    placed = placed.join(groups.alias("g"), F.col("r.group").eqNullSafe(F.col("g.group"))).drop("group")
    placed.withColumn("depth", F.lit(0)).write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")

    inner = _build_tree(leaves.select("tree", "depth", "place", "hash", "leaves"), f"{path}/inner")
    alone = leaves.where("leaves = 1").select("tree", "hash")
    subroots = inner.where("is_root").select("tree", "hash").union(alone)
    count = groups.count()
    tops = subroots.select(F.lit(-1).cast("long").alias("tree"), F.lit(0).alias("depth"), F.col("tree").alias("place"), "hash",
                           F.lit(count).cast("long").alias("leaves"))
    outer = _build_tree(tops, f"{path}/outer")

    above = _node("tree", F.col("depth") + 1, F.floor(F.col("place") / FAN))
    to_outer = F.when(F.lit(count > 1), _node(F.lit(-1), F.lit(1), F.floor(F.col("tree") / FAN)))
    within = lambda c: F.pmod(F.col(c), F.lit(FAN)).cast("int")
    nodes = inner.select(
        _node("tree", "depth", "place").alias("node"), "children", "hash", F.lit(False).alias("joins_groups"),
        F.when(F.col("is_root"), to_outer).otherwise(above).alias("up"),
        F.when(F.col("is_root"), within("tree")).otherwise(within("place")).alias("place"),
    ).union(outer.select(
        _node("tree", "depth", "place"), "children", "hash", F.col("depth") == 1,
        F.when(~F.col("is_root"), above), within("place"),
    ))
    nodes.write.parquet(f"{path}/nodes")

    # The first step of the climb: leaves of one run together, each folded into the hash of their node.
    ordered = F.array_sort(F.collect_list(F.struct("place", "hash", "found", "doc_id")))
    runs = leaves.groupBy("tree", F.floor(F.col("place") / FAN).alias("run"), "leaves").agg(ordered.alias("rows"))
    runs = runs.withColumn("held", F.transform("rows", lambda r: r["hash"]))
    others = lambda i: (F.array_join(F.slice("held", 1, i), ""), F.array_join(F.slice("held", i + 2, FAN), ""))
    fold = lambda r, i: F.when(F.col("leaves") == 1, r["found"]).otherwise(F.sha2(F.concat(others(i)[0], r["found"], others(i)[1]), 256))
    runs = runs.select(_node("tree", F.lit(1), "run").alias("run"), "rows", "held", F.transform("rows", fold).alias("folded"), "leaves")
    runs.write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")
    stored = spark.read.parquet(f"{path}/nodes")
    tree = F.split("run", "/")[0].cast("long")
    first = runs.where("leaves > 1").select("run", "folded").join(
        stored.select(F.col("node").alias("run"), "up", "place", "hash"), "run"
    ).union(runs.where("leaves = 1").withColumn("tree", tree).select(
        "run", "folded", to_outer, within("tree"), F.col("held")[0]
    ))
    first.write.parquet(f"{path}/first")
    with _unlimited_recursion(spark):
        climbed = spark.sql(CLIMB_SQL.format(first=f"parquet.`{path}/first`", nodes=f"parquet.`{path}/nodes`", fan=FAN))
        climbed.write.parquet(f"{path}/climbed")

    met = runs.join(spark.read.parquet(f"{path}/climbed").drop("folded").join(
        spark.read.parquet(f"{path}/climbed").select("run", F.col("folded").alias("ends")), "run"), "run")
    each = met.select("held", "above", "root", "subroot", "ends", F.posexplode("rows").alias("i", "row"))
    siblings = F.concat(*others(F.col("i")), F.col("above"))
    end = F.col("ends")[F.col("i")]
    return each.select(
        F.col("row.doc_id").alias("doc_id"), F.col("row.hash").alias("leaf"), "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"), end.alias("folded_root"), (end == F.col("root")).alias("verified"),
    )
