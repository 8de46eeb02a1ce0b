"""Plain-Python validation and flattening of feed responses, used as the expected
result for the feed jobs. It follows the same written rules as the library, one
response at a time, with the standard json module."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

_DATE_KEY = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})")
_LONG = re.compile(r"\s*[+-]?\d+\s*")


def parse_date_key(key):
    m = _DATE_KEY.fullmatch(key)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def to_long(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and _LONG.fullmatch(v):
        return int(v)
    return None


def to_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v)
    except ValueError:
        return None


def _get(o, *path):
    for p in path:
        if isinstance(o, dict):
            o = o.get(p)
        elif isinstance(o, list) and isinstance(p, int):
            o = o[p] if len(o) > p else None
        else:
            return None
    return o


LEAVES = {
    "estimated_diameter_min_km": ("estimated_diameter", "kilometers", "estimated_diameter_min"),
    "estimated_diameter_max_km": ("estimated_diameter", "kilometers", "estimated_diameter_max"),
    "relative_velocity_km_sec": ("close_approach_data", 0, "relative_velocity", "kilometers_per_second"),
    "miss_distance_km": ("close_approach_data", 0, "miss_distance", "kilometers"),
}


def object_reason(o):
    cad = _get(o, "close_approach_data")
    if not cad:
        return "no_approach"
    raw = {k: _get(o, *p) for k, p in LEAVES.items()}
    if any(v is None for v in raw.values()):
        return "missing_path"
    if to_long(_get(o, "id")) is None:
        return "bad_id"
    if any(to_double(v) is None for v in raw.values()):
        return "bad_number"
    return None


def response_reason(status, body):
    if status != 200:
        return "status", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "unparsable", None
    neo = doc.get("near_earth_objects") if isinstance(doc, dict) else None
    if not isinstance(neo, dict):
        return "no_envelope", None
    return None, neo


def flag(v):
    if isinstance(v, bool):
        return v
    return None


def object_row(o, day):
    raw = {k: _get(o, *p) for k, p in LEAVES.items()}
    return {
        "id": to_long(o.get("id")),
        "name": None if o.get("name") is None else str(o.get("name")),
        "is_potentially_hazardous_asteroid": flag(o.get("is_potentially_hazardous_asteroid")),
        **{k: to_double(v) for k, v in raw.items()},
        "searching_date": day,
    }


def items(response_id, status, body):
    """Yield (date_pos, date_key, object_pos, reason, row) for one response."""
    reason, neo = response_reason(status, body)
    if reason:
        yield None, None, None, reason, None
        return
    for dpos, (key, objs) in enumerate(neo.items()):
        day = parse_date_key(key)
        if day is None:
            yield dpos, key, None, "bad_date_key", None
            continue
        for opos, o in enumerate(objs or []):
            r = object_reason(o)
            yield dpos, key, opos, r, (object_row(o, day) if r is None else None)


def distinct_responses(rows):
    """rows: iterable of dicts with the neo_feed columns; one per response_id."""
    seen = {}
    for r in rows:
        seen.setdefault(r["response_id"], r)
    return list(seen.values())


def flatten(rows):
    """Strict flatten: list of dicts with response_id, date_pos, object_pos and the approach columns."""
    out = []
    for r in distinct_responses(rows):
        its = list(items(r["response_id"], r["http_status"], r["body"]))
        if any(i[3] is not None for i in its):
            continue
        for dpos, _key, opos, _reason, row in its:
            out.append({"response_id": r["response_id"], "date_pos": dpos, "object_pos": opos,
                        "requested_at": r["requested_at"], **row})
    return out


def same_double(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def accepted_responses(rows):
    """(response row, neo map) for every accepted response, one per response_id."""
    out = []
    for r in distinct_responses(rows):
        its = list(items(r["response_id"], r["http_status"], r["body"]))
        if all(i[3] is None for i in its):
            out.append((r, json.loads(r["body"])["near_earth_objects"]))
    return out


def reason_counts(rows):
    counts = {}
    for r in distinct_responses(rows):
        for _dpos, _key, _opos, reason, _row in items(r["response_id"], r["http_status"], r["body"]):
            if reason:
                counts[(r["response_id"], reason)] = counts.get((r["response_id"], reason), 0) + 1
    return counts


def latest_per_date(rows):
    best, carriers = {}, {}
    for r, neo in accepted_responses(rows):
        for dpos, (key, objs) in enumerate(neo.items()):
            day = parse_date_key(key)
            carriers.setdefault(day, set()).add(r["response_id"])
            cand = (r["requested_at"], r["response_id"], dpos, len(objs or []))
            if day not in best or cand > best[day]:
                best[day] = cand
    return {d: (b[1], len(carriers[d]), b[3]) for d, b in best.items()}


def window_scan(rows, start, end):
    best = {}
    for r, neo in accepted_responses(rows):
        for dpos, (key, objs) in enumerate(neo.items()):
            day = parse_date_key(key)
            if not (start <= day <= end):
                continue
            cand = (r["requested_at"], r["response_id"], dpos, objs or [])
            if day not in best or cand[:3] > best[day][:3]:
                best[day] = cand
    out = set()
    for day, (_t, rid, _dpos, objs) in best.items():
        for opos, o in enumerate(objs):
            out.add((day, opos, rid, to_long(o.get("id"))))
    return out


def coverage_gaps(rows):
    days = sorted({parse_date_key(k) for _r, neo in accepted_responses(rows) for k in neo})
    gaps = set()
    for a, b in zip(days, days[1:]):
        if (b - a).days > 1:
            gaps.add((a + dt.timedelta(days=1), b - dt.timedelta(days=1), (b - a).days - 1))
    return gaps
