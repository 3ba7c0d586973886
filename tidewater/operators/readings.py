"""Sensor readings: parsing raw lines into typed rows, rejects, JSON and per-sensor summaries.

A raw line is ``name tem hum`` or ``name tem hum time``, split at single
spaces with trailing empty fields dropped. ``tem`` and ``hum`` are 32-bit
integers and ``time`` a 64-bit epoch-millisecond value, each an optional sign
followed by ASCII digits. Records delivered twice share a ``seq`` and are
counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import SIGNED_DIGITS, strict_int
from tidewater.functions.temporal import instant_from_millis
from tidewater.operators import sequential

UNTIMED_FIELDS = 3
TIMED_FIELDS = 4


def _fields(line: Column) -> Column:
    """Fields of a line: split at single spaces, trailing empty fields dropped."""
    return F.split(F.rtrim(line), " ", -1)


def split_fields(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed fields of each line: ``name``, ``tem``, ``hum``, ``time_ms`` and
    ``n_fields``, plus the raw texts needed to explain a rejection."""
    fields = _fields(F.col(line_col))
    return (
        feed.withColumn("_fields", fields)
        .withColumn("n_fields", F.when(F.col(line_col) == "", F.lit(1)).otherwise(F.size("_fields")))
        .withColumn("name", F.get("_fields", 0))
        .withColumn("_tem", F.get("_fields", 1))
        .withColumn("_hum", F.get("_fields", 2))
        .withColumn("_time", F.get("_fields", 3))
        .withColumn("tem", strict_int(F.col("_tem"), "int"))
        .withColumn("hum", strict_int(F.col("_hum"), "int"))
        .withColumn("time_ms", strict_int(F.col("_time"), "bigint"))
        .drop("_fields")
    )


def _accepted(min_fields: int) -> Column:
    ok = (F.col("n_fields") >= min_fields) & F.col("tem").isNotNull() & F.col("hum").isNotNull()
    if min_fields >= TIMED_FIELDS:
        ok = ok & F.col("time_ms").isNotNull()
    return ok


def parse_readings(feed: DataFrame, timed: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings of the accepted lines, one per distinct ``seq``.

    Untimed: ``seq, name, tem, hum``; timed adds ``time_ms``. ``keep`` names
    feed columns to carry along (for example ``arrived_at``). Lines are parsed
    before duplicates are dropped, so the shuffle carries parsed columns only.
    """
    min_fields = TIMED_FIELDS if timed else UNTIMED_FIELDS
    cols = ["seq", "name", "tem", "hum"] + (["time_ms"] if timed else []) + list(keep)
    parsed = split_fields(feed).where(_accepted(min_fields)).select(*cols)
    return parsed.dropDuplicates(["seq"])


def reject_reason(timed: bool = True) -> Column:
    """First failing rule of a split line: ``too_few_fields``, ``bad_tem``, ``bad_hum``
    or (timed lines) ``bad_time``; null for an accepted line."""
    min_fields = TIMED_FIELDS if timed else UNTIMED_FIELDS
    reason = (
        F.when(F.col("n_fields") < min_fields, F.lit("too_few_fields"))
        .when(F.col("tem").isNull(), F.lit("bad_tem"))
        .when(F.col("hum").isNull(), F.lit("bad_hum"))
    )
    if timed:
        reason = reason.when(F.col("time_ms").isNull(), F.lit("bad_time"))
    return reason


def reading_rejects(feed: DataFrame, timed: bool = True, dedupe: bool = True) -> DataFrame:
    """Lines that fail parsing, one per distinct ``seq``: ``seq, line, reason``."""
    rejects = split_fields(feed).withColumn("reason", reject_reason(timed)).where(F.col("reason").isNotNull())
    rejects = rejects.select("seq", "line", "reason")
    return rejects.dropDuplicates(["seq"]) if dedupe else rejects


def fail_on_rejects(feed: DataFrame, timed: bool = False) -> DataFrame:
    """The readings of a feed in which every line must be well-formed.

    A line that :func:`parse_readings` would leave out fails the job. The check is
    a filter, which runs whatever columns are read from the result.
    """
    accepted = F.coalesce(_accepted(TIMED_FIELDS if timed else UNTIMED_FIELDS), F.lit(False))
    message = F.concat(F.lit("malformed sensor line at seq "), F.coalesce(F.col("seq").cast("string"), F.lit("null")))
    checked = split_fields(feed).where(F.when(accepted, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return checked.select("seq", "name", "tem", "hum", *(["time_ms"] if timed else [])).dropDuplicates(["seq"])


def unique_readings(readings: DataFrame) -> DataFrame:
    """Timed readings with lines that were sent again counted in ``sends``; the lowest ``seq`` stays."""
    same = ["name", "tem", "hum", "time_ms"]
    return readings.groupBy(*same).agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("sends")).select("seq", *same, "sends")


def outages(readings: DataFrame, latest: Column, silence_seconds: int = 3600) -> DataFrame:
    """Stretches of more than ``silence_seconds`` without a reading: ``name, silent_from, back_at``.

    ``latest`` is the time up to which silence counts; a sensor silent until then
    has no ``back_at``. Readings less than the limit apart cannot enclose an outage,
    so each interval of that length is reduced to its first and last reading before
    the readings of a sensor are put in order.
    """
    limit = silence_seconds * 1_000_000
    interval = F.floor(F.unix_micros("arrived_at") / F.lit(limit))
    ends = (
        readings.where(F.col("arrived_at").isNotNull())
        .groupBy("name", interval.alias("_interval"))
        .agg(F.min("arrived_at").alias("_first"), F.max("arrived_at").alias("silent_from"))
    )
    back = F.lead("_first").over(Window.partitionBy("name").orderBy("_interval"))
    return (
        ends.select("name", "silent_from", back.alias("back_at"))
        .where(F.unix_micros(F.coalesce("back_at", latest)) - F.unix_micros("silent_from") > limit)
    )


def interval_levels(readings: DataFrame, until: Column, seconds: int = 3600, piece_rows: int | None = None) -> DataFrame:
    """Mean level of each sensor per interval, weighted by how long each level held: ``name, start, mean_level, readings``.

    A level (``hum``) holds from its arrival to the sensor's next one, the last one
    to ``until``. Intervals are aligned to the epoch and appear where the level is
    known for some time; ``readings`` counts those that arrived within. Each reading
    is weighed within its own interval first, so one row per sensor and interval is
    left before silent intervals are filled in.
    """
    size = seconds * 1_000_000
    rows = readings.select("name", "seq", "hum", F.unix_micros("arrived_at").alias("at"))
    base, layout = sequential.partition_for_scan(rows, ["name"], "at", piece_rows=piece_rows)
    following = sequential.carried(base, layout, ["at", "seq"], {"next": F.col("at")}, direction="next")
    held = following.withColumn("next", F.coalesce("next", F.unix_micros(until)))
    start = F.col("at") - F.pmod(F.col("at"), F.lit(size))
    inside = F.least("next", start + size) - F.col("at")
    weighed = held.groupBy("name", start.alias("start")).agg(
        F.sum(F.col("hum").cast("decimal(12,0)") * inside).alias("area"), F.sum(inside).alias("known"), F.count(F.lit(1)).alias("readings"),
        F.max_by(F.struct("hum", "next"), F.struct("at", "seq")).alias("last"),
    )
    # The last level of an interval goes on through all intervals up to the next reading.
    later = F.filter(F.sequence(F.col("start") + size, F.greatest("last.next", F.col("start") + size), F.lit(size)), lambda s: s < F.col("last.next"))
    own = F.array(F.struct("start", "area", "known", "readings"))
    filled = F.transform(later, lambda s: F.struct(
        s.alias("start"), (F.col("last.hum").cast("decimal(12,0)") * (F.least("last.next", s + size) - s)).alias("area"),
        (F.least("last.next", s + size) - s).alias("known"), F.lit(0).cast("long").alias("readings"),
    ))
    parts = weighed.select("name", F.inline(own)).unionByName(weighed.select("name", F.inline(filled)))
    sums = parts.groupBy("name", "start").agg(F.sum("area").alias("area"), F.sum("known").alias("known"), F.sum("readings").alias("readings"))
    mean = F.col("area").cast("double") / F.col("known")
    return sums.where("known > 0").select("name", F.timestamp_micros("start").alias("start"), mean.alias("mean_level"), "readings")


def readings_json(readings: DataFrame) -> DataFrame:
    """Each timed reading as a JSON object with members hum, name, tem and time, nulls omitted."""
    doc = F.to_json(
        F.struct(F.col("hum"), F.col("name"), F.col("tem"), F.col("time_ms").alias("time")),
        {"ignoreNullFields": "true"},
    )
    return readings.select("seq", doc.alias("json"))


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_ts``: the instant ``time_ms`` after the epoch, null when out of range."""
    return readings.withColumn("event_ts", instant_from_millis(F.col("time_ms")))


def tem_totals(readings: DataFrame) -> DataFrame:
    """Per sensor: ``name, readings, tem_sum`` with a 64-bit sum."""
    return readings.groupBy("name").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("tem").cast("long")).alias("tem_sum")
    )


def latest_reading(readings: DataFrame) -> DataFrame:
    """Per sensor its reading with the highest ``seq`` and the number of readings.

    ``max_by`` is a plain aggregate, so a busy sensor is reduced map-side.
    """
    latest = F.max_by(F.struct("seq", "tem", "hum", "time_ms", "arrived_at"), F.col("seq"))
    return (
        readings.groupBy("name")
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("readings"))
        .select("name", "_l.seq", "_l.tem", "_l.hum", "_l.time_ms", "_l.arrived_at", "readings")
    )


def lateness(readings: DataFrame, allowance_ms: int = 3000) -> DataFrame:
    """Per sensor arrival delay: ``name, readings, late, ahead, max_delay_ms``.

    ``delay_ms`` is the arrival instant in epoch milliseconds (rounded down)
    minus ``time_ms``.
    """
    delay = F.unix_millis("arrived_at") - F.col("time_ms")
    return (
        readings.withColumn("_delay", delay)
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("_delay") > allowance_ms, 1)).alias("late"),
            F.count(F.when(F.col("_delay") < 0, 1)).alias("ahead"),
            F.max("_delay").alias("max_delay_ms"),
        )
    )


def hum_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of ``hum`` per sensor.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna sketch per group,
    so memory is bounded and a busy sensor is combined map-side; the rank
    error is at most ``1/accuracy`` of the group size.
    """
    q = F.percentile_approx("hum", [0.5, 0.95], accuracy)
    return (
        readings.groupBy("name")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "name",
            "readings",
            F.col("_q")[0].cast("int").alias("hum_p50"),
            F.col("_q")[1].cast("int").alias("hum_p95"),
        )
    )


__all__ = [
    "SIGNED_DIGITS",
    "parse_readings",
    "reading_rejects",
    "fail_on_rejects",
    "unique_readings",
    "outages",
    "interval_levels",
    "readings_json",
    "with_event_time",
    "tem_totals",
    "latest_reading",
    "lateness",
    "hum_quantiles",
]
