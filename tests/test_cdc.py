"""Change-data-capture operators: decoding, validation, SQL rendering, normalization and replicas."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.conftest import rows_of, sql_rows
from tidewater.functions.temporal import instant_of_wall_clock
from tidewater.operators.cdc import changelog, export, normalize, replica
from tidewater.operators.cdc.tables import METEO_WEATHER, NUMERIC, STRING, CaptureTable, ColumnSpec
from tidewater.plans import cdc, jobs

DEMO = CaptureTable(
    "demo",
    "weather",
    (ColumnSpec("id", "bigint", NUMERIC), ColumnSpec("city", "string", STRING), ColumnSpec("tem", "int", NUMERIC)),
)


def _img(i, city, tem):
    return {"id": i, "city": city, "tem": tem}


# The change fixture: seq, op, before, after.
CHANGES = [
    (1, "r", None, _img(1, "Oslo", 4)),
    (2, "c", None, _img(2, "", None)),
    (3, "u", _img(1, "Oslo", 4), _img(1, "Oslo", 6)),
    (4, "d", _img(2, "", None), None),
    (5, "c", None, _img(2, "Xi'an", 9)),
    (6, "u", _img(1, "Oslo", 6), _img(3, "Oslo", 6)),
    (7, "c", None, _img(3, "Lima", 20)),
    (8, "u", _img(9, "Rome", 1), _img(9, "Rome", 2)),
]


@pytest.fixture(scope="module")
def fixture_feed(spark):
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [
        (seq, "src.demo.weather", json.dumps({"op": op, "before": b, "after": a}), now + dt.timedelta(seconds=seq))
        for seq, op, b, a in CHANGES
    ]
    return spark.createDataFrame(rows, "seq long, topic string, payload string, arrived_at timestamp")


def _split(feed):
    return changelog.split_keys(changelog.valid_changes(changelog.decode(feed, (DEMO,))))


def test_statements_fixture(spark, fixture_feed):
    decoded = changelog.valid_changes(changelog.decode(fixture_feed, (DEMO,)))
    got = {r.seq: r.statement for r in export.statements(decoded, (DEMO,)).collect()}
    assert got == {
        1: "insert into demo.weather(id,city,tem) values('1','Oslo','4');",
        2: "insert into demo.weather(id,city,tem) values('2',null,null);",
        3: "update demo.weather set id=1,city='Oslo',tem=6 where id=1;",
        4: "delete from demo.weather where id=2;",
        5: "insert into demo.weather(id,city,tem) values('2','Xi''an','9');",
        6: "update demo.weather set id=3,city='Oslo',tem=6 where id=1;",
        7: "insert into demo.weather(id,city,tem) values('3','Lima','20');",
        8: "update demo.weather set id=9,city='Rome',tem=2 where id=9;",
    }


def test_quote_doubles_quotes_and_backslashes(spark):
    df = spark.createDataFrame([("a'b\\c",)], "v string")
    assert df.select(export.quote_literal(F.col("v"))).first()[0] == "'a''b\\\\c'"


@pytest.mark.parametrize("buckets", [1, 3])
def test_replicas_fixture(spark, fixture_feed, buckets):
    events = replica.events_from_changes(_split(fixture_feed), DEMO)
    upsert = {r.id: (r.city, r.tem) for r in replica.upsert(events).collect()}
    strict = {r.id: (r.city, r.tem) for r in replica.strict(events, piece_rows=buckets).collect()}
    assert upsert == {2: ("Xi'an", 9), 3: ("Lima", 20), 9: ("Rome", 2)}
    assert strict == {2: ("Xi'an", 9), 3: ("Oslo", 6)}


def test_upsert_is_idempotent(spark, fixture_feed):
    events = replica.events_from_changes(_split(fixture_feed), DEMO)
    assert rows_of(replica.upsert(events)) == rows_of(replica.upsert(events.unionByName(events)))


def test_dead_letter_reasons(spark):
    # Made-up broken change records, one per rejection reason.
    good = {"op": "c", "after": {"id": 1}}
    rows = [
        (1, "src.demo.weather", "{not json"),
        (2, "src", json.dumps(good)),
        (3, "src.demo.weather", json.dumps({"op": "t", "after": {"id": 1}})),
        (4, "src.demo.weather", json.dumps({"op": "u", "after": {"id": 1}})),
        (5, "src.demo.weather", json.dumps({"op": "c", "after": {"id": None}})),
        (6, "src.demo.weather", json.dumps({"ddl": "ALTER TABLE weather ADD x INT"})),
        (7, "src.demo.weather", None),
        (8, "src.other.table", json.dumps(good)),
        (9, "src.demo.weather", json.dumps(good)),
        (10, "src.demo.weather", "[1, 2]"),
    ]
    feed = spark.createDataFrame(rows, "seq long, topic string, payload string")
    got = {r.seq: r.reason for r in changelog.dead_letters(changelog.decode(feed, (DEMO,))).collect()}
    assert got == {1: "invalid_json", 2: "bad_topic", 3: "unknown_op", 4: "missing_image", 5: "null_key", 6: "schema_change", 10: "invalid_json"}


def test_normalization_fixture(spark):
    schema = "id long, d date, t long, dt timestamp_ntz, ts timestamp, amount decimal(10,2), big decimal(20,0)"
    rows = [
        (1, dt.date(2024, 3, 6), 36187250000, dt.datetime(2024, 3, 6, 10, 3, 7, 750000),
         dt.datetime(2024, 3, 6, 16, 30, tzinfo=dt.timezone.utc), decimal.Decimal("12.50"), decimal.Decimal(42)),
        (2, None, 90000000000, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    classes = {"d": "date", "t": "time", "dt": "datetime", "ts": "timestamp"}
    got = {r.id: r for r in normalize.normalize_temporals(df, classes).collect()}
    assert (got[1].d, got[1].t, got[1].dt, got[1].ts) == ("2024-03-06", "10:03:07", "2024-03-06 10:03:07", "2024-03-07 00:30:00")
    assert got[2].t is None and got[2].d is None
    nums = {r.id: r for r in normalize.normalize_numerics(df, unsigned=["big"]).collect()}
    assert nums[1].amount == 12.5 and nums[1].big == 42 and nums[2].big is None
    too_big = spark.createDataFrame([(1, decimal.Decimal(18446744073709551615))], "id long, big decimal(20,0)")
    with pytest.raises(Exception, match="signed 64-bit"):
        normalize.normalize_numerics(too_big, unsigned=["big"]).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_normalize_numerics_on_the_tables(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    counters = pd.read_parquet(f"{tables}/weather_rows.parquet").counter.dropna()
    if (counters > 9223372036854775807).any():
        with pytest.raises(Exception, match="signed 64-bit"):
            cdc.normalize_numerics(spark, tables).collect()
    else:
        got = {r.id: (r.rain, r.counter) for r in cdc.normalize_numerics(spark, tables).collect()}
        rows = pd.read_parquet(f"{tables}/weather_rows.parquet")
        for r in rows.itertuples():
            rain = None if r.rain is None else float(r.rain)
            counter = None if r.counter is None else int(r.counter)
            assert got[r.id] == (rain, counter)


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def log_case(request, spark):
    tables = request.getfixturevalue(request.param)
    feed = pd.read_parquet(f"{tables}/change_feed.parquet")
    rows = pd.read_parquet(f"{tables}/weather_rows.parquet")
    return tables, bf.decode_feed(feed), rows


def test_validation_and_keys(spark, log_case):
    tables, dec, _ = log_case
    exp = {s: r["reason"] for s, r in dec.items() if r["reason"] not in (None, "tombstone", "not_captured")}
    assert {r.seq: r.reason for r in cdc.change_dead_letters(spark, tables).collect()} == exp
    exp = {s: (r["key_id"], r["new_id"]) for s, r in dec.items() if r["reason"] is None}
    assert {r.seq: (r.key_id, r.new_id) for r in cdc.change_keys(spark, tables).collect()} == exp


def test_statements_match_brute_force(spark, log_case):
    tables, dec, _ = log_case
    exp = {s: bf.statement(r) for s, r in dec.items() if r["reason"] is None}
    got = {r.seq: r.statement for r in cdc.changes_to_sql(spark, tables).collect()}
    assert got == exp


def test_classify_and_lookup(spark, log_case):
    tables, dec, _ = log_case
    exp = {}
    for s, r in dec.items():
        if r["reason"] in ("invalid_json", "schema_change", "bad_topic", "not_captured", "unknown_op", "tombstone"):
            continue
        b, a = r["before"] is not None, r["after"] is not None
        kind = "insert" if a and not b else "delete" if b and not a else "update" if a and b else None
        if kind:
            exp[s] = kind
    assert {r.seq: r.kind for r in cdc.classify_changes(spark, tables).collect()} == exp
    look = {r.seq: (r.key_column, r.key_value) for r in cdc.table_key_lookup(spark, tables).collect()}
    for s, r in dec.items():
        if r["reason"] is None:
            col = "code" if r["table_name"] == "station" else "id"
            image = r["before"] if r["op"] in "ud" else r["after"]
            v = image.get(col)
            assert look[s] == (col, None if v is None else (v if isinstance(v, str) else json.dumps(v)))


def _replay_expect(dec, rows, strict):
    out = bf.replay(bf.weather_events(rows, dec), strict)
    return {k: (v[0], v[1]["city"] if v[1]["city"] != "" else None, v[1]["hum"]) for k, v in out.items()}


def test_replicas_match_sequential_replay(spark, log_case):
    tables, dec, rows = log_case
    got = {r.id: (r.last_seq, r.city, r.hum) for r in cdc.apply_changes_upsert(spark, tables).collect()}
    assert got == _replay_expect(dec, rows, strict=False)
    got = {r.id: (r.last_seq, r.city, r.hum) for r in cdc.apply_changes_strict(spark, tables).collect()}
    assert got == _replay_expect(dec, rows, strict=True)


def test_strict_replay_does_not_depend_on_hot_key_split(spark, sf001):
    events = cdc._weather_events(spark, sf001)
    base = rows_of(replica.strict(events, piece_rows=10**12))
    assert rows_of(replica.strict(events, piece_rows=5)) == base
    hist = rows_of(replica.history(events, piece_rows=10**12).drop("image"))
    assert rows_of(replica.history(events, piece_rows=5).drop("image")) == hist


def test_diff_history_and_compaction(spark, log_case):
    tables, dec, rows = log_case
    u, s = _replay_expect(dec, rows, False), _replay_expect(dec, rows, True)
    exp = {k for k in set(u) | set(s) if (k in u) != (k in s) or u[k][0] != s[k][0]}
    assert {r.id for r in cdc.replica_diff(spark, tables).collect()} == exp
    history = cdc.replica_history(spark, tables)
    current = {r.id: r.from_seq for r in history.where("to_seq IS NULL").collect()}
    assert current == {k: v[0] for k, v in u.items()}
    comp = {}
    for c in bf.split_changes(dec):
        k = (c["database"], c["table_name"], c["id"])
        prev = comp.get(k)
        comp[k] = ((c["seq"], c["sub"], c["op"]), (prev[1] + 1) if prev else 1)
    exp = {k: (v[0][0], "delete" if v[0][2] == "d" else "upsert", v[1]) for k, v in comp.items()}
    got = {(r.database, r.table_name, r.id): (r.last_seq, r.action, r.changes) for r in cdc.compact_changes(spark, tables).collect()}
    assert got == exp


def test_as_of_and_activity(spark, log_case):
    tables, dec, rows = log_case
    cutoff = int(cdc.AS_OF.timestamp() * 1000)
    kept = {s: r for s, r in dec.items() if r["reason"] is not None or (r.get("ts_ms") or 0) <= cutoff}
    exp = _replay_expect(kept, rows, strict=False)
    got = {r.id: (r.last_seq, r.city, r.hum) for r in cdc.replica_as_of(spark, tables).collect()}
    assert got == exp
    activity = cdc.change_activity(spark, tables)
    valid = sum(1 for r in dec.values() if r["reason"] is None)
    dead = sum(1 for r in dec.values() if r["reason"] not in (None, "tombstone", "not_captured"))
    assert activity.where(~F.col("kind").startswith("dead:")).agg(F.sum("records")).first()[0] == valid
    assert (activity.where(F.col("kind").startswith("dead:")).agg(F.sum("records")).first()[0] or 0) == dead


def test_topic_queries(spark, log_case):
    tables, dec, _ = log_case
    routed = {r.seq: (r.server, r.database, r.table_name) for r in cdc.route_changes(spark, tables).collect()}
    exp = {}
    for s, r in dec.items():
        parts = r["topic"].split(".")
        if len(parts) == 3 and all(parts):
            exp[s] = tuple(parts)
    assert routed == exp
    kept = {r.seq for r in cdc.capture_filter(spark, tables).collect()}
    assert kept == {s for s, p in exp.items() if (p[1], p[2]) in bf.CAPTURED}


def test_empty_strings_and_snapshot(spark, sf001):
    rows = cdc.empty_strings_to_null(spark, sf001)
    assert rows.where("station = '' OR city = '' OR note = ''").count() == 0
    snap = cdc.table_snapshot_events(spark, sf001)
    assert snap.select("id").distinct().count() == pd.read_parquet(f"{sf001}/weather_rows.parquet").shape[0]
    log = cdc.snapshot_then_changes(spark, sf001)
    first_change = log.where("NOT from_snapshot").agg(F.min("seq")).first()[0]
    assert log.where("from_snapshot AND seq >= %d" % first_change).count() == 0


def test_snapshot_events_match_reference_sql(spark, sf001):
    assert rows_of(cdc.table_snapshot_events(spark, sf001)) == sql_rows(sf001, cdc.TABLE_SNAPSHOT_EVENTS_SQL)
    assert rows_of(cdc.normalize_temporals(spark, sf001)) == sql_rows(sf001, cdc.NORMALIZE_TEMPORALS_SQL)
    assert rows_of(cdc.route_changes(spark, sf001)) == sql_rows(sf001, cdc.ROUTE_CHANGES_SQL)


def test_statements_follow_image_field_order(spark):
    # Made-up images whose fields differ from the table's columns.
    rows = [
        (1, "src.demo.weather", json.dumps({"op": "c", "after": {"tem": 5, "id": 7, "extra": "x'y", "city": ""}})),
        (2, "src.demo.weather", json.dumps({"op": "u", "before": {"id": 7}, "after": {"city": "a\\\\b", "id": 7}})),
    ]
    feed = spark.createDataFrame(rows, "seq long, topic string, payload string")
    decoded = changelog.valid_changes(changelog.decode(feed, (DEMO,)))
    got = {r.seq: r.statement for r in export.statements(decoded, (DEMO,)).collect()}
    assert got == {
        1: "insert into demo.weather(tem,id,extra,city) values('5','7','x''y',null);",
        2: "update demo.weather set city='a\\\\\\\\b',id=7 where id=7;",
    }


def test_change_landing_lag(spark, log_case):
    tables, dec, _ = log_case
    feed = pd.read_parquet(f"{tables}/change_feed.parquet")
    first = feed.sort_values("arrived_at").drop_duplicates("seq")
    arrival = {int(r.seq): r.arrived_at for r in first.itertuples()}
    exp: dict = {}
    for s, r in dec.items():
        if r["reason"] is None and r.get("ts_ms") is not None:
            lag = int(arrival[s].value // 1_000_000) - r["ts_ms"]
            hour = r["ts_ms"] // 3_600_000 * 3_600_000
            exp.setdefault((r["database"], r["table_name"], hour), []).append(lag)
    got = {
        (r.database, r.table_name, int(r.hour.timestamp() * 1000)): (r.changes, r.mean_lag_ms, r.max_lag_ms)
        for r in cdc.change_landing_lag(spark, tables).collect()
    }
    assert set(got) == set(exp)
    for k, lags in exp.items():
        n, mean, worst = got[k]
        assert n == len(lags) and worst == max(lags) and abs(mean - sum(lags) / len(lags)) < 1e-6


def test_records_are_read_as_written(spark):
    now = dt.datetime(2026, 3, 2)
    # Envelopes made up for the test; the numbers' text must survive.
    row = '{"op": "c", "after": {"id": 7, "rain": 1.50, "city": "a 1.50 \\" 2", "hum": -12345678.90, "big": 1E+5}}'
    payloads = [row, row + " more", row.replace('"', "'"), row[:-1] + ', "ddl": null}', row + "," + row, row.replace("7", "07"), "[1]", "5"]
    feed = spark.createDataFrame(
        [(k, "src.demo.weather", p, now) for k, p in enumerate(payloads)], "seq long, topic string, payload string, arrived_at timestamp"
    )
    decoded = changelog.decode(feed, (DEMO,))
    after = {r.seq: r.after for r in changelog.valid_changes(decoded).collect()}
    assert after == {0: {"id": "7", "rain": "1.50", "city": 'a 1.50 " 2', "hum": "-12345678.90", "big": "1E+5"}}
    reasons = {r.seq: r.reason for r in changelog.dead_letters(decoded).collect()}
    assert reasons == {1: "invalid_json", 2: "invalid_json", 3: "schema_change", **{k: "invalid_json" for k in range(4, 8)}}


def test_topic_queries_do_not_read_payloads(spark, sf001):
    for query in (cdc.capture_filter, cdc.route_changes):
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema" in plan and "payload" not in plan


def test_column_change_audit(spark, log_case):
    tables, dec, _ = log_case

    def texts(payload, image):
        """The image's values as text, numbers as written."""
        values = json.loads(payload, parse_float=str, parse_int=str)[image]
        return {k: str(v).lower() if isinstance(v, bool) else v for k, v in values.items()}

    expected = set()
    for seq, r in dec.items():
        if r["reason"] is None and r["op"] == "u":
            before, after = texts(r["payload"], "before"), texts(r["payload"], "after")
            for field in before.keys() | after.keys():
                old, new = before.get(field), after.get(field)
                if old != new:
                    expected.add((seq, r["database"], r["table_name"], r["key_id"], field, old, new))
    got = cdc.column_change_audit(spark, tables).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_merge_statements(spark, log_case, tmp_path):
    tables, dec, _ = log_case
    expected = {}
    for r in bf.split_changes(dec):
        table = f"{r['database']}.{r['table_name']}"
        if r["op"] == "d":
            statement = f"delete from {table} where id={r['id']};"
        else:
            sets = ",".join(f"{c}=values({c})" for c in r["image"])
            statement = bf.statement(dict(r, op="c")).removesuffix(";") + f" on duplicate key update {sets};"
        expected[r["database"], r["table_name"], r["id"]] = (r["seq"], statement)
    got = jobs.mysql_merge_export_job(spark, tables, work_dir=str(tmp_path)).collect()
    assert {(r.database, r.table_name, r.id): (r.last_seq, r.statement) for r in got} == expected
    assert spark.read.text(f"{tmp_path}/sql").count() == len(expected)


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Oslo", "Asia/Shanghai"])
def test_instants_of_a_server_zone(spark, session_zone):
    cases = [
        ("2026-01-02 03:00:00.25", "Asia/Shanghai", "2026-01-01 19:00:00.25"),
        ("1988-07-01 12:00:00", "Asia/Shanghai", "1988-07-01 03:00:00"),
        ("2026-03-29 02:30:00", "Europe/Oslo", "2026-03-29 01:30:00"),  # skipped: 03:30
        ("2026-10-25 02:30:00", "Europe/Oslo", "2026-10-25 00:30:00"),  # occurred twice
        ("2026-03-29 02:30:00", "UTC", "2026-03-29 02:30:00"),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        for wall, zone, utc in cases:
            row = spark.range(1).select(F.unix_micros(instant_of_wall_clock(F.lit(wall).cast("timestamp_ntz"), zone)))
            expected = dt.datetime.fromisoformat(utc).replace(tzinfo=dt.timezone.utc)
            assert row.first()[0] == round(expected.timestamp() * 1_000_000), (wall, zone)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_server_zone_instants_cover_the_replica(spark, sf001):
    replica_rows = {r.id: r.observed_at for r in cdc.apply_changes_upsert(spark, sf001).collect()}
    got = cdc.server_zone_instants(spark, sf001).select("id", F.unix_micros("observed_at").alias("us")).collect()
    epoch, shift = dt.datetime(1970, 1, 1), dt.timedelta(hours=8)
    expected = {k: None if v is None else (v - shift - epoch) // dt.timedelta(microseconds=1) for k, v in replica_rows.items()}
    assert {r.id: r.us for r in got} == expected


def test_lost_change_audit(spark, log_case):
    tables, _, _ = log_case
    events = replica.with_expected_image(changelog.split_keys(changelog.valid_changes(cdc.decoded_changes(spark, tables))), METEO_WEATHER)
    left = {r.id: (0, r.image) for r in replica.events_from_snapshot(spark.read.parquet(f"{tables}/weather_rows.parquet"), METEO_WEATHER).collect()}
    want = {}
    for e in sorted(events.collect(), key=lambda e: (e.seq, e["sub"])):
        before, row = left.get(e.id, (None, None))
        lost = None if e.op == "r" else ("delete" if row else None) if e.op == "c" else "insert" if row is None else "update" if row != e.expected else None
        if lost:
            want[e.seq, e["sub"]] = (e.id, before, lost)
        left[e.id] = (e.seq, e.image)
    got = cdc.lost_change_audit(spark, tables)
    assert {(r.seq, r["sub"]): (r.id, r.prev_seq, r.missing) for r in got.collect()} == want
    assert {missing for *_, missing in want.values()} == {"insert", "update", "delete"}
