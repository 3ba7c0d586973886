"""Decoding, validating and routing change records.

A change record has a ``topic`` of the form ``server.database.table`` and a
JSON ``payload`` envelope ``{"before", "after", "op", "ts_ms", ...}``. The
envelope is parsed once with ``from_json``; the row images are kept as
``map<string,string>``, which preserves field order and the values' JSON
text (numbers as written), so the same decoded frame serves typed replicas and
SQL rendering. Topic-only steps (capture filtering, routing) run before any
JSON parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.cdc.tables import CAPTURED, CaptureTable

ENVELOPE_SCHEMA = "array<struct<before: map<string,string>, after: map<string,string>, op: string, ts_ms: string>>"
# From the end of the last match on: all up to a number outside of strings, and the number.
BARE_NUMBER = r'\G((?:"(?:[^"\\]|\\.)*+"|[^"\d-])*+)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
OPS = ("r", "c", "u", "d")
INSERT_OPS = ("r", "c")


def with_topic_parts(feed: DataFrame) -> DataFrame:
    """Add ``server``, ``database``, ``table_name`` and ``topic_ok`` (three non-empty parts)."""
    parts = F.split(F.col("topic"), r"\.", -1)
    ok = (F.size(parts) == 3) & (F.get(parts, 0) != "") & (F.get(parts, 1) != "") & (F.get(parts, 2) != "")
    three = F.size(parts) == 3
    return (
        feed.withColumn("server", F.when(three, F.get(parts, 0)))
        .withColumn("database", F.when(three, F.get(parts, 1)))
        .withColumn("table_name", F.when(three, F.get(parts, 2)))
        .withColumn("topic_ok", F.coalesce(ok, F.lit(False)))
    )


def _full_match(col: Column, patterns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in patterns:
        cond = cond | col.rlike(f"^(?:{p})\\z")
    return cond


def capture_filter(feed: DataFrame, database_patterns: Sequence[str], table_patterns: Sequence[str]) -> DataFrame:
    """Records whose topic names a captured database and table; the payload is not read.

    Patterns are regular expressions that must match the whole name; table
    patterns match ``database.table``.
    """
    parts = F.split(F.col("topic"), r"\.", -1)
    db, table = F.get(parts, 1), F.get(parts, 2)
    keep = (F.size(parts) == 3) & _full_match(db, database_patterns) & _full_match(
        F.concat(db, F.lit("."), table), table_patterns
    )
    return feed.where(F.coalesce(keep, F.lit(False)))


def captured_condition(tables: Sequence[CaptureTable] = CAPTURED) -> Column:
    cond = F.lit(False)
    for t in tables:
        cond = cond | ((F.col("database") == t.database) & (F.col("table_name") == t.table))
    return cond


def _image_key(image: str, key: str = "id") -> Column:
    return F.try_element_at(F.col(image), F.lit(key)).try_cast("bigint")


def decode(feed: DataFrame, tables: Sequence[CaptureTable] = CAPTURED) -> DataFrame:
    """Parse the envelope of each record and classify it.

    Adds topic parts, ``op``, ``before``/``after`` (maps, null when absent),
    ``ts_ms`` (BIGINT), ``captured``, ``reason`` (null for a valid change, else
    the first failing check, see ``dead_letter_reason``), ``key_id`` and
    ``new_id``. Tombstones (null payload) get ``tombstone = true``.
    """
    # Numbers are read as strings, which keeps their text (1.50, 12345678.90).
    # As the only item of an array, an object cannot be followed by other text.
    quoted = F.regexp_replace("payload", BARE_NUMBER, '$1"$2"')
    env = F.from_json(
        F.concat(F.lit("["), quoted, F.lit("]")), ENVELOPE_SCHEMA, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    )
    has_ddl = F.when(F.col("payload").contains('"ddl"'), F.array_contains(F.json_object_keys("payload"), "ddl"))
    keyed = {t.qualified: t.key for t in tables}
    # The envelope is parsed once per record: a one-element explode is a
    # Generate node, which the optimizer does not inline into the field
    # references below (each would otherwise re-parse the payload).
    out = (
        with_topic_parts(feed)
        .select("*", F.explode(F.array(env)).alias("_env"))
        .withColumn("tombstone", F.col("payload").isNull())
        .withColumn("is_object", F.coalesce((F.size("_env") == 1) & F.get("_env", F.lit(0)).isNotNull(), F.lit(False)))
        .withColumn("_env", F.get("_env", F.lit(0)))
        .withColumn("op", F.when(F.col("is_object"), F.col("_env.op")))
        .withColumn("before", F.when(F.col("is_object"), F.col("_env.before")))
        .withColumn("after", F.when(F.col("is_object"), F.col("_env.after")))
        .withColumn("ts_ms", F.when(F.col("is_object"), F.col("_env.ts_ms").try_cast("bigint")))
        .withColumn("has_ddl", F.col("is_object") & F.coalesce(has_ddl, F.lit(False)))
        .withColumn("captured", F.col("topic_ok") & captured_condition(tables))
        .drop("_env")
    )
    key_name = F.lit("id")
    for qualified, key in keyed.items():
        if key != "id":
            key_name = F.when(F.concat_ws(".", "database", "table_name") == qualified, F.lit(key)).otherwise(key_name)
    before_key = F.try_element_at(F.col("before"), key_name).try_cast("bigint")
    after_key = F.try_element_at(F.col("after"), key_name).try_cast("bigint")
    out = out.withColumn("_before_key", before_key).withColumn("_after_key", after_key)
    out = out.withColumn("reason", dead_letter_reason())
    op = F.col("op")
    return (
        out.withColumn("key_id", F.when(op.isin(*INSERT_OPS), F.col("_after_key")).otherwise(F.col("_before_key")))
        .withColumn("new_id", F.when(op != "d", F.col("_after_key")))
        .drop("_before_key", "_after_key")
    )


def dead_letter_reason() -> Column:
    """First failing check of a decoded record, null for a valid change of a captured table.

    Order: ``invalid_json``, ``schema_change``, ``bad_topic``; records of
    tables not captured are not changes (``not_captured``, never reported as
    dead letters); then ``unknown_op``, ``missing_image``, ``null_key``.
    """
    op = F.col("op")
    before_missing = F.col("before").isNull()
    after_missing = F.col("after").isNull()
    missing = (
        (op.isin(*INSERT_OPS) & after_missing)
        | ((op == "d") & before_missing)
        | ((op == "u") & (before_missing | after_missing))
    )
    null_key = (op.isin("u", "d") & F.col("_before_key").isNull()) | (
        op.isin("r", "c", "u") & F.col("_after_key").isNull()
    )
    return (
        F.when(F.col("tombstone"), F.lit("tombstone"))
        .when(~F.col("is_object"), F.lit("invalid_json"))
        .when(F.col("has_ddl"), F.lit("schema_change"))
        .when(~F.col("topic_ok"), F.lit("bad_topic"))
        .when(~F.col("captured"), F.lit("not_captured"))
        .when(op.isNull() | ~op.isin(*OPS), F.lit("unknown_op"))
        .when(missing, F.lit("missing_image"))
        .when(null_key, F.lit("null_key"))
    )


NOT_DEAD = ("tombstone", "not_captured")


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Invalid records with the reason: ``seq, topic, op, payload, reason``.

    Tombstones and records of tables that are not captured are not dead letters.
    """
    return decoded.where(F.col("reason").isNotNull() & ~F.col("reason").isin(*NOT_DEAD)).select(
        "seq", "topic", "op", "payload", "reason"
    )


def valid_changes(decoded: DataFrame) -> DataFrame:
    """Valid changes of captured tables (reason is null)."""
    return decoded.where(F.col("reason").isNull())


def classify(decoded: DataFrame) -> DataFrame:
    """Kind of each change of a captured table from the images it carries.

    ``insert`` when only the after image is present, ``delete`` when only the
    before image is, ``update`` when both are; records with neither give no row.
    """
    has_b, has_a = F.col("before").isNotNull(), F.col("after").isNotNull()
    kind = F.when(has_a & ~has_b, "insert").when(has_b & ~has_a, "delete").when(has_a & has_b, "update")
    ok = F.col("is_object") & F.col("captured") & F.col("op").isin(*OPS)
    return decoded.where(ok).withColumn("kind", kind).where(F.col("kind").isNotNull())


def changed_fields(changes: DataFrame) -> DataFrame:
    """Each value that an update changed: ``seq, database, table_name, key_id, field, old_value, new_value``.

    The two images of the update are compared as text, with numbers as written.
    A field that an image lacks counts as null.
    """
    fields = F.array_union(F.map_keys("before"), F.map_keys("after"))
    return (
        changes.where("op = 'u'")
        .select("seq", "database", "table_name", "key_id", "before", "after", F.explode(fields).alias("field"))
        .withColumn("old_value", F.try_element_at("before", "field"))
        .withColumn("new_value", F.try_element_at("after", "field"))
        .drop("before", "after")
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def split_keys(changes: DataFrame) -> DataFrame:
    """Expand updates that move a row to a new key into a delete then an insert.

    Adds ``sub`` (1, or 2 for the insert half) and ``id``; the insert half is
    op ``c`` and the delete half op ``d``. Ordering by (seq, sub) is the order
    in which the changes apply.
    """
    moves = (F.col("op") == "u") & (F.col("key_id") != F.col("new_id"))
    halves = F.when(
        moves,
        F.array(
            F.struct(F.lit(1).alias("sub"), F.lit("d").alias("op"), F.col("key_id").alias("id"), F.lit(False).alias("has_image")),
            F.struct(F.lit(2).alias("sub"), F.lit("c").alias("op"), F.col("new_id").alias("id"), F.lit(True).alias("has_image")),
        ),
    ).otherwise(
        F.array(
            F.struct(
                F.lit(1).alias("sub"),
                F.col("op").alias("op"),
                F.col("key_id").alias("id"),
                (F.col("op") != "d").alias("has_image"),
            )
        )
    )
    return (
        changes.withColumn("_half", F.explode(halves))
        .withColumn("sub", F.col("_half.sub"))
        .withColumn("op", F.col("_half.op"))
        .withColumn("id", F.col("_half.id"))
        .withColumn("image", F.when(F.col("_half.has_image"), F.col("after")))
        .drop("_half")
    )


def table_keys(table_name: Column, settings: Sequence[str], default: str = "id") -> Column:
    """Key column of a table from ``table:key`` settings; the last matching setting wins."""
    key = F.lit(default)
    for setting in settings:
        name, _, column = setting.partition(":")
        key = F.when(table_name == name, F.lit(column)).otherwise(key)
    return key


def first_arrivals(feed: DataFrame) -> DataFrame:
    """One record per log position: the earliest-arrived row of each ``seq``.

    Redelivered copies share seq, topic, key and payload; where rows sharing a
    seq differ anyway, the first arrival wins (ties broken by payload, then
    topic), so every query sees the same record. ``arrived_at`` becomes the
    earliest arrival. ``min_by`` is a plain aggregate and is combined map-side.
    """
    cols = [c for c in ("topic", "msg_key", "payload") if c in feed.columns]
    order = F.struct(
        "arrived_at",
        F.col("payload").isNotNull().alias("_has_payload") if "payload" in cols else F.lit(True),
        *[F.col(c) for c in cols if c != "msg_key"],
    )
    first = F.min_by(F.struct(*cols), order)
    return feed.groupBy("seq").agg(first.alias("_f"), F.min("arrived_at").alias("arrived_at")).select(
        "seq", *[F.col(f"_f.{c}").alias(c) for c in cols], "arrived_at"
    )
