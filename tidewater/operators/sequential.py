"""Per-key ordered scans that stay balanced when one key holds much of the data.

A running count or a "previous value" per key is a window over the key ordered
by a sequence column. ``Window.partitionBy(key)`` sends every row of a key to
one task, so a key holding a third of the rows becomes a third of the job on
one core. These helpers split only the *hot* keys:

1. ``with_order_bucket`` counts the rows of every key and gives each row of a
   key with more than ``PIECE_ROWS`` an *order bucket*: one of ``rows / piece``
   ranges of its sequence column. They are cut at quantiles of that key's own
   values, so they hold about as many rows each however the values are spread.
   Other keys keep bucket 0.
2. Windows run per (key, bucket), so a hot key is spread over many tasks.
3. The bucket boundaries are fixed up from a per-(hot key, bucket) summary:
   running sums add the totals of the key's earlier buckets, carried values
   take the last (or first) non-null value of the neighbouring buckets. The
   summary has one row per piece and joins the rows where the windows left
   them, so they are not shuffled again.

The result equals the single-window form; the choice of hot keys only affects
how the work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_order_bucket"
HOT = "_hot_key"
_CUTS = "_bucket_cuts"

# Rows of one key that a single task scans; a key with more is split.
PIECE_ROWS = 1_000_000
# At most so many keys are split, the largest first: their cuts are broadcast. Any
# other key then holds less than a ten thousandth of the rows.
MAX_HOT_KEYS = 10_000
# A key is cut at up to so many quantiles. If it needs more pieces than that, each
# range between two quantiles is divided into parts of equal width.
MAX_CUTS = 256


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes and projections; no job runs)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size) if isinstance(size, int) else int(size.toString())


@dataclass
class Layout:
    """How rows of an ordered scan are partitioned: by key, or by key and order bucket.

    ``source`` is the bucketed frame before its shuffle; summaries that depend
    only on input columns are aggregated from it map-side, so the rows are
    shuffled once. ``deduped`` tells that repeated rows were dropped after the
    shuffle, which count-like summaries must see.
    """

    keys: tuple[str, ...]
    split: bool
    source: DataFrame | None = None
    deduped: bool = False

    @property
    def part(self) -> list[str]:
        return [*self.keys, BUCKET] if self.split else list(self.keys)


def with_order_bucket(df: DataFrame, order_col: str, key: str, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Add ``_order_bucket`` and ``_hot_key``.

    Rows of a key with more than ``piece_rows`` rows get the range of
    ``order_col`` they fall in, out of as many as the key needs; other rows get
    bucket 0. Buckets are monotone in the order column, so ordering a key by
    (bucket, order) equals ordering it by order.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > piece_rows)
    largest = counted.orderBy(F.desc("_rows"), key).limit(MAX_HOT_KEYS)
    # Without a hot key, adaptive execution finds this join empty and reads nothing for it.
    quantiles = F.percentile_approx(order_col, [k / MAX_CUTS for k in range(MAX_CUTS + 1)])
    hot = df.select(key, order_col).join(F.broadcast(largest), on=key).groupBy(key, "_rows").agg(quantiles.alias(_CUTS))
    pieces = F.ceil(F.col("_rows") / piece_rows)
    ranges = F.least(pieces, F.lit(MAX_CUTS))
    # Keep every so manyth quantile, the smallest and largest value among them.
    chosen = F.transform(F.sequence(F.lit(0), ranges), lambda k: F.get(_CUTS, F.floor(k * MAX_CUTS / ranges).cast("int")))
    hot = hot.select(key, chosen.alias(_CUTS), F.ceil(pieces / ranges).alias("_parts"))
    value, parts = F.col(order_col), F.col("_parts")
    inner = F.slice(_CUTS, F.lit(2), F.size(_CUTS) - 2)
    joined = df.join(F.broadcast(hot), on=key, how="left").withColumn("_range", F.size(F.filter(inner, lambda c: c <= value)))
    low, high = F.get(_CUTS, F.col("_range")), F.get(_CUTS, F.col("_range") + 1)
    part = F.when(parts == 1, 0).otherwise(F.least(F.greatest(F.floor((value - low) * parts / (high - low + 1)), F.lit(0)), parts - 1))
    return (
        joined.withColumn(HOT, F.col(_CUTS).isNotNull())
        .withColumn(BUCKET, F.coalesce(F.col("_range") * parts + part, F.lit(0)).cast("long"))
        .drop(_CUTS, "_range", "_parts")
    )


def partition_for_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    dedupe: Sequence[str] | None = None,
    piece_rows: int | None = None,
) -> tuple[DataFrame, Layout]:
    """Bucket hot keys (of scans with a single key column), hash-partition once by the scan's partition
    columns, and drop rows repeating the ``dedupe`` columns inside that same
    partitioning. The windows of ``running_sums`` and ``carried`` then need no
    further shuffle of the rows."""
    keys = tuple(keys)
    split = len(keys) == 1
    bucketed = with_order_bucket(df, order_col, keys[0], piece_rows or PIECE_ROWS) if split else df
    layout = Layout(keys, split, bucketed if split else None, bool(dedupe))
    out = bucketed.repartition(*layout.part)
    if dedupe:
        out = out.dropDuplicates([*layout.part, *[c for c in dedupe if c not in layout.part]])
    return out, layout


def drop_scan_columns(df: DataFrame) -> DataFrame:
    return df.drop(BUCKET, HOT)


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _any_hot() -> Column:
    """Whether a (key, bucket) group belongs to a hot key.

    The summaries filter on this aggregate rather than on the row flag: a
    filter above the aggregate cannot be pushed below the rows' shuffle, so
    the summary reuses that shuffle instead of repeating it.
    """
    return F.max(F.col(HOT)).alias("_hot")


def _fix_up(local: DataFrame, summary: DataFrame, part: list[str]) -> DataFrame:
    """Attach the per-(hot key, bucket) summary to the rows.

    The summary holds one row per piece of a hot key; rows of cold keys find
    no match and keep their local values.
    """
    return local.join(summary, on=part, how="left")


def running_sums(df: DataFrame, layout: Layout, order: Sequence[str], sums: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums per key in ``order``, one column per entry of ``sums``.

    ``df`` comes from ``partition_for_scan``; ``order`` is a total order
    within each key.
    """
    keys, part = list(layout.keys), layout.part
    local_w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if not layout.split:
        out = df
        for name, expr in sums.items():
            out = out.withColumn(name, F.sum(expr.cast("long")).over(local_w))
        return out
    local = df
    for name, expr in sums.items():
        local = local.withColumn(f"_local_{name}", F.sum(expr.cast("long")).over(local_w))
    aggs = [F.sum(expr.cast("long")).alias(f"_total_{name}") for name, expr in sums.items()]
    if layout.source is not None and not layout.deduped:
        # Totals of input columns: partial aggregates before a small shuffle.
        totals = layout.source.where(F.col(HOT)).groupBy(*part).agg(*aggs)
    else:
        totals = local.groupBy(*part).agg(_any_hot(), *aggs).where("_hot")
    before_w = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, *[F.sum(f"_total_{name}").over(before_w).alias(f"_offset_{name}") for name in sums]
    )
    out = _fix_up(local, offsets, part)
    for name in sums:
        out = out.withColumn(name, F.col(f"_local_{name}") + F.coalesce(F.col(f"_offset_{name}"), F.lit(0)))
    return out.drop(*[f"_local_{n}" for n in sums], *[f"_offset_{n}" for n in sums])


def carried(
    df: DataFrame,
    layout: Layout,
    order: Sequence[str],
    values: dict[str, Column],
    direction: str = "previous",
    from_input: bool = True,
) -> DataFrame:
    """Add, per entry of ``values``, the nearest non-null value strictly before
    (``direction="previous"``) or after (``"next"``) each row within its key.

    Null when no such row exists. ``df`` comes from ``partition_for_scan``;
    ``order`` is a total order within each key. ``from_input`` tells that the
    value expressions use input columns only (repeated rows do not change
    them), so the bucket edges are aggregated map-side from the input.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    keys, part = list(layout.keys), layout.part
    ordering = _order_struct(order)
    # The next value is the previous one in falling order. A frame that reaches to the
    # end of the key would be read anew for every row.
    turn, edge = (F.asc, F.max_by) if direction == "previous" else (F.desc, F.min_by)
    before = (Window.unboundedPreceding, -1)
    local_w = Window.partitionBy(*part).orderBy(*map(turn, order)).rowsBetween(*before)
    bucket_w = Window.partitionBy(*keys).orderBy(turn(BUCKET)).rowsBetween(*before)

    if not layout.split:
        out = df
        for name, expr in values.items():
            out = out.withColumn(name, F.last(expr, ignorenulls=True).over(local_w))
        return out
    local = df
    for name, expr in values.items():
        local = local.withColumn(f"_value_{name}", expr)
        local = local.withColumn(f"_local_{name}", F.last(F.col(f"_value_{name}"), ignorenulls=True).over(local_w))
    if from_input and layout.source is not None:
        edges = [edge(expr, F.when(expr.isNotNull(), ordering)).alias(f"_edge_{name}") for name, expr in values.items()]
        summary = layout.source.where(F.col(HOT)).groupBy(*part).agg(*edges)
    else:
        edges = [
            edge(F.col(f"_value_{name}"), F.when(F.col(f"_value_{name}").isNotNull(), ordering)).alias(f"_edge_{name}")
            for name in values
        ]
        summary = local.groupBy(*part).agg(_any_hot(), *edges).where("_hot")
    carry = summary.select(
        *part, *[F.last(F.col(f"_edge_{name}"), ignorenulls=True).over(bucket_w).alias(f"_carry_{name}") for name in values]
    )
    out = _fix_up(local, carry, part)
    for name in values:
        out = out.withColumn(name, F.coalesce(F.col(f"_local_{name}"), F.col(f"_carry_{name}")))
    drop = [f"_{kind}_{n}" for n in values for kind in ("value", "local", "carry")]
    return out.drop(*drop)
