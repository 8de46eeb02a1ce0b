"""What a rebuild needs and leaves behind, and the structure of bodies, against plain Python."""

import json
from collections import defaultdict

import duckdb
import pytest

import brute_feed as bf
import compare
from feedflow.plans import  structure


@pytest.fixture(scope="module")
def feed_rows(odd):
    return duckdb.sql(f"SELECT * FROM read_parquet('{odd}/neo_feed.parquet')").df().to_dict("records")


@pytest.fixture(scope="module")
def rebuilt(feed_rows):
    """key: response it comes from, for the store after a rebuild."""
    source = {}
    for r, _neo in sorted(bf.accepted_responses(feed_rows), key=lambda t: (t[0]["requested_at"], t[0]["response_id"])):
        kept = {(x["id"], x["searching_date"]): x for x in sorted(bf.flatten([r]), key=lambda x: (x["date_pos"], x["object_pos"]))}
        if all(len(x["name"] or "") <= 256 for x in kept.values()):
            source.update(dict.fromkeys(kept, r["response_id"]))
    return source


def test_structure(spark, odd, feed_rows):
    def walk(value, path):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        yield path, kind
        if isinstance(value, dict):
            for k, v in value.items():
                yield from walk(v, path + (".*" if path == "$.near_earth_objects" else f".{k}"))
        for v in value if isinstance(value, list) else []:
            yield from walk(v, path + "[]")

    seen = defaultdict(list)
    for r in bf.distinct_responses(feed_rows):
        try:
            for found in walk(json.loads(r["body"]), "$"):
                seen[found].append((r["response_id"], r["requested_at"].to_pydatetime()))
        except ValueError:
            pass
    expected = {(*k, len(v), len({i for i, _ in v}), min(t for _, t in v), max(t for _, t in v)) for k, v in seen.items()}
    assert {tuple(r) for r in structure.feed_schema_profile(spark, odd).collect()} == expected


@pytest.mark.parametrize("body", [None, "", "{", '{"a": 1} x', "NaN", "[Infinity]", "{'a': 1}"])
def test_no_structure_in_what_is_not_json(body):
    assert not structure.value_counts(body)


def test_paths():
    found = structure.value_counts('{"a": [1, 2.5, null, {"b": true}], "a.b": "x", "near_earth_objects": {"2024-01-01": [], "c": 1}, "d": 1, "d": {}}')
    assert found["$.a[]", "number"] == 2 and found["$.near_earth_objects.*", "number"] == found["$.d", "object"] == 1
    assert ("$.d", "number") not in found and sum(found.values()) == 12
