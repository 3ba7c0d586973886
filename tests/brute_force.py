"""Row-at-a-time Python versions of the queries, used as test oracles.

They follow the query definitions literally (Java-style splitting, per-key
sequential state) and run on pandas frames of the small test tables.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pandas as pd

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
_DIGITS = re.compile(r"[+-]?[0-9]+")


def java_split(value: str) -> list[str]:
    """``String.split(" ")``: trailing empty strings removed; "" gives [""]."""
    if value == "":
        return [""]
    parts = value.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def strict_int(text: str | None, bounds) -> int | None:
    if text is None or not _DIGITS.fullmatch(text):
        return None
    v = int(text)
    return v if bounds[0] <= v <= bounds[1] else None


def tokens(lines: pd.DataFrame) -> list[tuple[int, int, str]]:
    out = []
    for line_id, value in zip(lines.line_id, lines.value):
        for pos, w in enumerate(java_split(value)):
            out.append((int(line_id), pos, w))
    return out


def word_totals(lines: pd.DataFrame) -> dict[str, int]:
    return dict(Counter(w for _, _, w in tokens(lines)))


def running_totals(lines: pd.DataFrame) -> dict[tuple[int, int], tuple[str, int]]:
    seen: Counter = Counter()
    out = {}
    for line_id, pos, w in sorted(tokens(lines)):
        seen[w] += 1
        out[(line_id, pos)] = (w, seen[w])
    return out


def parse_feed(feed: pd.DataFrame, timed: bool) -> dict[int, dict]:
    """seq -> parsed reading or rejection, one per distinct seq."""
    out = {}
    for row in feed.drop_duplicates("seq").itertuples():
        f = java_split(row.line)
        need = 4 if timed else 3
        rec = {"seq": int(row.seq), "line": row.line, "arrived_at": row.arrived_at}
        if len(f) < need:
            rec["reason"] = "too_few_fields"
        else:
            tem, hum = strict_int(f[1], INT32), strict_int(f[2], INT32)
            t = strict_int(f[3], INT64) if timed else None
            if tem is None:
                rec["reason"] = "bad_tem"
            elif hum is None:
                rec["reason"] = "bad_hum"
            elif timed and t is None:
                rec["reason"] = "bad_time"
            else:
                rec.update(name=f[0], tem=tem, hum=hum, time_ms=t)
        out[rec["seq"]] = rec
    return out


def jump_alerts(parsed: dict[int, dict], threshold: int = 10) -> dict[int, tuple]:
    prev: dict[str, int] = defaultdict(int)
    out = {}
    for seq in sorted(parsed):
        r = parsed[seq]
        if "reason" in r:
            continue
        p = prev[r["name"]]
        if abs(r["hum"] - p) > threshold:
            out[seq] = (r["name"], r["hum"], p, r["time_ms"])
        prev[r["name"]] = r["hum"]
    return out


def count_windows(parsed: dict[int, dict], size: int = 3, slide: int = 5) -> dict[tuple, tuple]:
    hist: dict[str, list] = defaultdict(list)
    out = {}
    for seq in sorted(parsed):
        r = parsed[seq]
        if "reason" in r:
            continue
        h = hist[r["name"]]
        h.append(r["tem"])
        n = len(h)
        if n % slide == 0:
            out[(r["name"], n)] = (seq, sum(h[-size:]))
    return out


def window_sums(parsed: dict[int, dict], time_key: str, size_ms: int = 10_000) -> dict[tuple, int]:
    out: dict[tuple, int] = defaultdict(int)
    for r in parsed.values():
        if "reason" in r:
            continue
        t = r[time_key]
        if isinstance(t, pd.Timestamp):
            t = t.value // 1_000_000
        start = t - (t % size_ms)
        out[(r["name"], start)] += r["tem"]
    return dict(out)


def loads_object(payload):
    if payload is None:
        return None
    try:
        o = json.loads(payload)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


CAPTURED = {("meteo", "weather"), ("meteo", "station"), ("archive", "weather")}


def decode_feed(feed: pd.DataFrame) -> dict[int, dict]:
    """seq -> decoded record with ``reason`` (None when a valid captured change)."""
    out = {}
    first = sorted(
        feed.itertuples(),
        key=lambda r: (r.arrived_at, r.payload is not None, r.payload or "", r.topic),
    )
    landed = {}
    for row in first:
        landed.setdefault(int(row.seq), row)
    for row in landed.values():
        rec = {"seq": int(row.seq), "topic": row.topic, "payload": row.payload}
        parts = row.topic.split(".")
        three = len(parts) == 3
        rec["database"] = parts[1] if three else None
        rec["table_name"] = parts[2] if three else None
        topic_ok = three and all(parts)
        if row.payload is None:
            rec["reason"] = "tombstone"
            out[rec["seq"]] = rec
            continue
        o = loads_object(row.payload)
        rec["op"] = o.get("op") if o is not None else None
        if o is not None and rec["op"] is not None and not isinstance(rec["op"], str):
            rec["op"] = json.dumps(rec["op"])
        before = o.get("before") if o else None
        after = o.get("after") if o else None
        rec["before"], rec["after"] = before, after
        rec["ts_ms"] = o.get("ts_ms") if o else None
        op = rec["op"]
        if o is None:
            reason = "invalid_json"
        elif "ddl" in o:
            reason = "schema_change"
        elif not topic_ok:
            reason = "bad_topic"
        elif (parts[1], parts[2]) not in CAPTURED:
            reason = "not_captured"
        elif op not in ("r", "c", "u", "d"):
            reason = "unknown_op"
        elif (op in "rc" and after is None) or (op == "d" and before is None) or (
            op == "u" and (before is None or after is None)
        ):
            reason = "missing_image"
        elif (op in "ud" and before.get("id") is None) or (op in "rcu" and after.get("id") is None):
            reason = "null_key"
        else:
            reason = None
        rec["reason"] = reason
        if reason is None:
            rec["key_id"] = before["id"] if op in "ud" else after["id"]
            rec["new_id"] = after["id"] if op != "d" else None
        out[rec["seq"]] = rec
    return out


def split_changes(decoded: dict[int, dict]) -> list[dict]:
    out = []
    for seq in sorted(decoded):
        r = decoded[seq]
        if r["reason"] is not None:
            continue
        if r["op"] == "u" and r["key_id"] != r["new_id"]:
            out.append(dict(r, sub=1, op="d", id=r["key_id"], image=None))
            out.append(dict(r, sub=2, op="c", id=r["new_id"], image=r["after"]))
        else:
            out.append(dict(r, sub=1, id=r["key_id"], image=None if r["op"] == "d" else r["after"]))
    return out


def weather_events(rows: pd.DataFrame, decoded: dict[int, dict]) -> list[tuple]:
    """(seq, sub, op, id, image dict) for snapshot rows and meteo.weather changes."""
    ev = []
    for r in rows.to_dict("records"):
        hum = None if pd.isna(r["hum"]) else int(r["hum"])
        ev.append((0, 1, "r", int(r["id"]), {"city": r["city"], "hum": hum}))
    for c in split_changes(decoded):
        if (c["database"], c["table_name"]) == ("meteo", "weather"):
            img = None if c["image"] is None else {"city": c["image"].get("city"), "hum": c["image"].get("hum")}
            ev.append((c["seq"], c["sub"], c["op"], c["id"], img))
    return sorted(ev, key=lambda e: (e[0], e[1]))


def replay(events: list[tuple], strict: bool) -> dict[int, tuple]:
    """id -> (last_seq, image) after replaying events in order."""
    table: dict[int, tuple] = {}
    for seq, sub, op, key, img in events:
        present = key in table
        if op in ("r", "c"):
            if strict and present:
                continue
            table[key] = (seq, img)
        elif op == "u":
            if strict and not present:
                continue
            table[key] = (seq, img)
        elif op == "d":
            table.pop(key, None)
    return table


TEMPORAL_FIELDS = {"obs_date": "date", "obs_time": "time", "observed_at": "datetime", "updated_at": "timestamp"}
NUMERIC_FIELDS = {
    ("meteo", "weather"): {"id", "tem", "hum", "rain", "counter"},
    ("archive", "weather"): {"id", "tem", "hum", "rain", "counter"},
    ("meteo", "station"): {"id", "lat", "lon", "elevation", "active"},
}


def _text(value, field: str, table: tuple[str, str]):
    """An image value as the replica receives it."""
    import datetime as dt

    if value is None:
        return None
    kind = TEMPORAL_FIELDS.get(field) if table[1] == "weather" else None
    if kind == "date":
        return (dt.date(1970, 1, 1) + dt.timedelta(days=value)).isoformat()
    if kind == "time":
        if not 0 <= value < 86_400_000_000:
            return None
        secs = value // 1_000_000
        return f"{secs // 3600:02d}:{secs % 3600 // 60:02d}:{secs % 60:02d}"
    if kind == "datetime":
        t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=value)
        return t.strftime("%Y-%m-%d %H:%M:%S")
    if kind == "timestamp":
        t = dt.datetime.fromisoformat(value.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
        return (t + dt.timedelta(hours=8)).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"))
    return value


def _quote(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "''") + "'"


def statement(rec: dict) -> str:
    table = (rec["database"], rec["table_name"])
    t = f"{table[0]}.{table[1]}"
    op = rec["op"]
    if op in ("r", "c"):
        cols = list(rec["after"])
        vals = []
        for c in cols:
            v = _text(rec["after"][c], c, table)
            vals.append("null" if v in (None, "") else _quote(v))
        return f"insert into {t}({','.join(cols)}) values({','.join(vals)});"
    key = _text(rec["before"]["id"], "id", table)
    if op == "u":
        pairs = []
        for c, raw in rec["after"].items():
            v = _text(raw, c, table)
            if v in (None, ""):
                r = "null"
            elif c in NUMERIC_FIELDS.get(table, set()):
                r = v
            else:
                r = _quote(v)
            pairs.append(f"{c}={r}")
        return f"update {t} set {','.join(pairs)} where id={key};"
    return f"delete from {t} where id={key};"
