"""Replaying a change log into replica tables.

Events are rows ``seq, sub, op, id, image`` where ``image`` is a typed struct
(null for deletes) and (seq, sub) orders the events of a key. Snapshot rows of
the initial table read are inserts at seq 0.

* ``upsert``: per key the last event wins; a delete leaves no row. It is a
  ``max_by`` aggregate, so a busy key is reduced map-side, and replaying the
  same events twice gives the same table.
* ``strict``: what a keyed target database holds after executing each
  statement: an insert applies only to an absent key, an update or delete only
  to a present one. An insert applies exactly when it is the first insert
  since the key's latest delete (applied or not, every delete leaves the key
  absent), and an update or delete applies when an insert precedes it since
  that delete. Those are running counts per key, computed with the bucketed
  scans of ``operators.sequential``; no row-by-row replay is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import sequential
from tidewater.operators.cdc import changelog
from tidewater.operators.cdc.normalize import empty_to_null, typed_image
from tidewater.operators.cdc.tables import CaptureTable

INSERT_OPS = ("r", "c")


def snapshot_events(rows: DataFrame, table: CaptureTable) -> DataFrame:
    """The table read as read events: ``database, table_name, op='r', seq=0`` and the row."""
    return rows.select(
        F.lit(table.database).alias("database"),
        F.lit(table.table).alias("table_name"),
        F.lit("r").alias("op"),
        F.lit(0).cast("long").alias("seq"),
        *rows.columns,
    )


def events_from_snapshot(rows: DataFrame, table: CaptureTable) -> DataFrame:
    """Initial rows as events: seq 0, sub 1, op ``r``, typed image."""
    image = F.struct(*[F.col(c.name).cast(c.spark_type).alias(c.name) for c in table.columns])
    return rows.select(
        F.lit(0).cast("long").alias("seq"),
        F.lit(1).alias("sub"),
        F.lit("r").alias("op"),
        F.col(table.key).cast("long").alias("id"),
        image.alias("image"),
        F.lit(None).cast("long").alias("ts_ms"),
        F.lit(True).alias("from_snapshot"),
    )


def events_from_changes(split: DataFrame, table: CaptureTable, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key-split valid changes of one table as events with typed images; ``keep`` names columns to carry along."""
    mine = split.where((F.col("database") == table.database) & (F.col("table_name") == table.table))
    return mine.select(
        "seq",
        "sub",
        "op",
        "id",
        F.when(F.col("image").isNotNull(), typed_image(F.col("image"), table)).alias("image"),
        "ts_ms",
        F.lit(False).alias("from_snapshot"),
        *keep,
    )


def with_expected_image(split: DataFrame, table: CaptureTable) -> DataFrame:
    """The events of one table with ``expected``: the typed image that an update or delete says it found."""
    events = events_from_changes(split.withColumn("found", F.when(F.col("op").isin("u", "d"), F.col("before"))), table, keep=("found",))
    return events.withColumn("expected", F.when(F.col("found").isNotNull(), typed_image(F.col("found"), table))).drop("found")


def lost_changes(events: DataFrame, piece_rows: int | None = None) -> DataFrame:
    """Events that do not fit the row which the events of their key before them left.

    An insert should find no row, an update or delete the image it names
    (``expected``). Rows of the initial read are not checked. Returns ``seq, sub, id,
    prev_seq`` (of the key's previous event) and ``missing``, the kind of change that
    would explain it: ``insert``, ``delete`` or ``update``.
    """
    base, layout = sequential.partition_for_scan(events, ["id"], "seq", dedupe=["seq", "sub"], piece_rows=piece_rows)
    order = ["seq", "sub"]
    left = sequential.carried(base, layout, order, {"left": F.struct("seq", "image")}, from_input=False)
    row = F.col("left.image")
    missing = (
        F.when(F.col("op") == "r", None)
        .when(F.col("op") == "c", F.when(row.isNotNull(), "delete"))
        .when(row.isNull(), "insert")
        .when(~row.eqNullSafe(F.col("expected")), "update")
    )
    found = left.select("seq", "sub", "id", F.col("left.seq").alias("prev_seq"), missing.alias("missing"))
    return found.where("missing IS NOT NULL")


def _image_columns(events: DataFrame) -> list[str]:
    return [f.name for f in events.schema["image"].dataType.fields]


def _finish(latest: DataFrame, keys: tuple[str, ...], image_cols: list[str], empty_as_null: bool) -> DataFrame:
    key_cols = [F.col(k) for k in keys if k not in image_cols]
    out = latest.select(
        *key_cols, *[F.col(f"_w.image.{c}").alias(c) for c in image_cols], F.col("_w.seq").alias("last_seq")
    )
    return empty_to_null(out) if empty_as_null else out


def upsert(events: DataFrame, keys: tuple[str, ...] = ("id",), empty_as_null: bool = True) -> DataFrame:
    """The replica after letting the highest (seq, sub) event of each key win.

    Columns: the image columns and ``last_seq``.
    """
    winner = F.max_by(F.struct("op", "seq", "image"), F.struct("seq", "sub"))
    latest = events.groupBy(*keys).agg(winner.alias("_w")).where(F.col("_w.op") != "d")
    return _finish(latest, tuple(keys), _image_columns(events), empty_as_null)


def strict_applied(
    events: DataFrame,
    piece_rows: int | None = None,
) -> DataFrame:
    """Events with ``applied``: whether each takes effect on a keyed target table.

    Copies of an event (same id, seq and sub) count once.
    """
    base, layout = sequential.partition_for_scan(
        events, ["id"], "seq", dedupe=["seq", "sub"], piece_rows=piece_rows
    )
    is_ins = F.col("op").isin(*INSERT_OPS).cast("int")
    counted = sequential.running_sums(base, layout, ["seq", "sub"], {"_ins": is_ins})
    # Inserts counted up to the latest delete strictly before each event.
    at_delete = F.when(F.col("op") == "d", F.col("_ins"))
    carried = sequential.carried(counted, layout, ["seq", "sub"], {"_ins_at_delete": at_delete}, from_input=False)
    since_delete = F.col("_ins") - F.coalesce(F.col("_ins_at_delete"), F.lit(0))
    applied = F.when(F.col("op").isin(*INSERT_OPS), since_delete == 1).otherwise(since_delete > 0)
    return sequential.drop_scan_columns(carried.withColumn("applied", applied).drop("_ins", "_ins_at_delete"))


def strict(
    events: DataFrame,
    piece_rows: int | None = None,
    empty_as_null: bool = True,
) -> DataFrame:
    """The replica a keyed target database holds after executing every event in order."""
    applied = strict_applied(events, piece_rows).where("applied")
    winner = F.max_by(F.struct("op", "seq", "image"), F.struct("seq", "sub"))
    latest = applied.groupBy("id").agg(winner.alias("_w")).where(F.col("_w.op") != "d")
    return _finish(latest, ("id",), _image_columns(events), empty_as_null)


def history(
    events: DataFrame,
    piece_rows: int | None = None,
) -> DataFrame:
    """Versions of every row: each insert or update opens a version that the key's next
    event closes. Columns: ``id, from_seq, to_seq, deleted`` and the image."""
    base, layout = sequential.partition_for_scan(
        events, ["id"], "seq", dedupe=["seq", "sub"], piece_rows=piece_rows
    )
    nxt = sequential.carried(base, layout, ["seq", "sub"], {"_next": F.struct("seq", "op")}, direction="next")
    return nxt.where(F.col("op") != "d").select(
        "id",
        F.col("seq").alias("from_seq"),
        F.col("_next.seq").alias("to_seq"),
        F.coalesce(F.col("_next.op") == "d", F.lit(False)).alias("deleted"),
        "image",
    )


def compact(split: DataFrame) -> DataFrame:
    """Net change per key: ``database, table_name, id, last_seq, action, changes``.

    ``split`` holds one record per seq (see ``changelog.first_arrivals``);
    the reduction per key is a plain aggregate with map-side partial
    aggregation, so a busy key costs one partial row per task.
    """
    distinct = split.select("database", "table_name", "id", "seq", "sub", "op")
    last = F.max_by(F.struct("seq", "op"), F.struct("seq", "sub"))
    return (
        distinct.groupBy("database", "table_name", "id")
        .agg(last.alias("_l"), F.count(F.lit(1)).alias("changes"))
        .select(
            "database",
            "table_name",
            "id",
            F.col("_l.seq").alias("last_seq"),
            F.when(F.col("_l.op") == "d", "delete").otherwise("upsert").alias("action"),
            "changes",
        )
    )


def diff(upserted: DataFrame, strict_rows: DataFrame) -> DataFrame:
    """Keys where two replicas disagree: present in one only, or with different ``last_seq``."""
    u = upserted.select("id", F.col("last_seq").alias("upsert_seq"), F.lit(True).alias("_u"))
    s = strict_rows.select("id", F.col("last_seq").alias("strict_seq"), F.lit(True).alias("_s"))
    joined = u.join(s, "id", "full_outer")
    return joined.select(
        "id",
        F.coalesce("_u", F.lit(False)).alias("in_upsert"),
        F.coalesce("_s", F.lit(False)).alias("in_strict"),
        "upsert_seq",
        "strict_seq",
    ).where(~(F.col("in_upsert") & F.col("in_strict") & (F.col("upsert_seq") == F.col("strict_seq"))))


def decoded_weather_events(
    rows: DataFrame, feed: DataFrame, table: CaptureTable
) -> DataFrame:
    """Snapshot rows plus the key-split valid changes of ``table`` as typed events."""
    decoded = changelog.decode(feed)
    split = changelog.split_keys(changelog.valid_changes(decoded))
    return events_from_snapshot(rows, table).unionByName(events_from_changes(split, table))


__all__ = [
    "snapshot_events",
    "events_from_snapshot",
    "events_from_changes",
    "upsert",
    "strict_applied",
    "strict",
    "history",
    "compact",
    "diff",
    "with_expected_image",
    "lost_changes",
    "decoded_weather_events",
    "T",
]
