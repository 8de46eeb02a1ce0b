"""Asking the feed service, against plain Python over its recorded answers."""

import datetime as dt
import json

import duckdb
import pytest

import brute_feed as bf
import compare
from feedflow.plans import fetch
from feedflow.sources import store
from feedflow.sources.feed_service import ServiceReader, WebService, ask_service, record_answers
from tables import APPROACH_DDL, approach, body

SERVICE_DDL = "feed_id BIGINT, start_date DATE, end_date DATE, attempt INT, http_status INT, body STRING"
COLUMNS = ("id", "name", "is_potentially_hazardous_asteroid", "estimated_diameter_min_km", "estimated_diameter_max_km",
           "relative_velocity_km_sec", "miss_distance_km", "searching_date")
FIRST, LAST = dt.date(2021, 1, 1), dt.date(2021, 12, 31)


@pytest.fixture(scope="module")
def answers(sf001):
    """(feed, start): (end, answers taken, status, body) for every request of the year."""
    recorded = {}
    for feed, start, end, attempt, status, text in duckdb.sql(
        f"SELECT feed_id, start_date, end_date, attempt, http_status, body FROM read_parquet('{sf001}/neo_service.parquet')"
    ).fetchall():
        recorded.setdefault((feed, start, end), []).append((attempt, status, text))
    out = {}
    for feed in {f for f, _, _ in recorded}:
        start = FIRST
        while start <= LAST:
            end, taken, last = min(start + dt.timedelta(3), LAST), 0, (None, None)
            for _, status, text in sorted(recorded.get((feed, start, end), [])):
                taken, last = taken + 1, (status, text)
                if status == 200:
                    break
            out[feed, start] = (end, taken, *last)
            start = end + dt.timedelta(1)
    return out


def usable(answer):
    """(date key position, position, row) of a usable answer, with its date map; else None."""
    _, _, status, text = answer
    its = list(bf.items(0, status, text))
    if any(i[3] for i in its):
        return None
    days = json.loads(text)["near_earth_objects"]
    if not all(isinstance(d, list) for d in days.values()) or any(len(i[4]["name"] or "") > 256 for i in its):
        return None
    return [i[4] for i in its], days


def test_scan_returns_the_last_answer_of_every_request(spark, sf001, answers):
    got = {(r.feed_id, r.start_date): (r.end_date, r.attempts, r.http_status, r.body) for r in fetch.feed_api_scan(spark, sf001).collect()}
    assert got == answers
    assert {a[1] for a in got.values()} >= {0, 1, 2}


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    return compare.rows_of_spark(fetch.fetch_to_store(spark, sf001))


def test_store_after_the_fetch(sf001, answers, loaded):
    rows = {(r[0], r[7]): r for r in duckdb.sql(f"SELECT {', '.join(COLUMNS)} FROM read_parquet('{sf001}/neo_approaches.parquet')").fetchall()}
    for (_feed, _start), answer in sorted(answers.items(), key=lambda a: (a[0][1], a[0][0])):
        for row in (usable(answer) or ([], {}))[0]:
            rows[row["id"], row["searching_date"]] = tuple(row[c] for c in COLUMNS)
    assert compare.diff(loaded, [tuple(compare._norm(v) for v in r) for r in rows.values()]) == []


def test_missing_dates_and_what_the_service_has(spark, sf001, answers):
    feed = duckdb.sql(f"SELECT * FROM read_parquet('{sf001}/neo_feed.parquet')").df().to_dict("records")
    held = {bf.parse_date_key(k) for _r, neo in bf.accepted_responses(feed) for k in neo}
    expected = {FIRST + dt.timedelta(i): (set(), set()) for i in range(365) if FIRST + dt.timedelta(i) not in held}
    for (feed_id, start), answer in answers.items():
        for key, objects in (usable(answer) or ([], {}))[1].items():
            day = bf.parse_date_key(key)
            if day in expected and start <= day <= answer[0]:
                expected[day][0].add(feed_id)
                expected[day][1].update(bf.to_long(o["id"]) for o in objects)
    got = {r.searching_date: (r.feeds, r.objects) for r in fetch.feed_gap_refill(spark, sf001).collect()}
    assert got == {day: (len(feeds), len(ids)) for day, (feeds, ids) in expected.items()} and got


def test_bodies_under_several_ids(spark):
    day = [dt.date(2024, 1, i) for i in range(1, 6)]
    # made-up store: one body twice on a day, a chain of brackets, case and blanks that matter
    rows = [(1, "(2016 AB5)", day[0]), (1, "(2016 AB5)", day[1]), (564, "564 (2016 AB5)", day[0]), (2, "x (A) (B)", day[0]),
            (3, "y (B)", day[0]), (4, "(a)", day[0]), (5, "( A)", day[0]), (6, "()", day[0]), (7, "()", day[1]), (8, None, day[0]),
            (9, "(open", day[0]), (10, "(open", day[1]), (11, "\n(A)", day[4])]
    stored = spark.createDataFrame([(i, n, None, 1.0, 1.0, 1.0, 1.0, d) for i, n, d in rows], APPROACH_DDL)
    got = {tuple(r) for r in fetch.shared_designations(stored).collect()}
    assert got == {("2016 AB5", 2, 1, 3, 1), ("A", 2, 2, 2, 0)}


def made_up_service(spark, folder, answers):
    rows = [(feed, FIRST + dt.timedelta(at), FIRST + dt.timedelta(at + 3), n, status, text) for feed, at, n, status, text in answers]
    record_answers(spark.createDataFrame(rows, SERVICE_DDL), folder)
    return ask_service(spark, "2021-01-01", "2021-01-08", [1, 2], recorded=folder)


def test_load_resumes_after_any_step(spark, tmp_path):
    # made-up answers: the later feed's row wins, a null day spoils its answer
    good = lambda km, name="a": body({"2021-1-2": [approach(7, km, name=name)], "2021-01-02": [approach(7, km + 1, name=name)]})
    asked = made_up_service(spark, str(tmp_path / "service"), [
        (1, 0, 1, 503, "busy"), (1, 0, 2, 200, good(10)), (2, 0, 1, 200, good(20)), (1, 4, 1, 200, good(30, "x" * 257)),
        (2, 4, 1, 200, body({"2021-01-05": None, "2021-01-06": [approach(8, 1)]})),
    ])
    seed = spark.createDataFrame([(7, "old", True, 1.0, 1.0, 1.0, 1.0, dt.date(2021, 1, 2)), (9, "stays", True, 1.0, 1.0, 1.0, 1.0, dt.date(2021, 1, 6))], APPROACH_DDL)
    for stop in ("fetch", "judge", "report", "create", "stage", "publish"):
        ws = str(tmp_path / stop)
        fetch.load_window(spark, asked, ws, "w", seed=seed, until=stop)
        for _ in range(2):
            stored = fetch.load_window(spark, asked.limit(0), ws, "w", seed=seed)
            assert sorted((r.id, r.name, r.miss_distance_km) for r in stored.collect()) == [(7, "a", 21.0), (9, "stays", 1.0)]
    unanswered = spark.read.parquet(f"{ws}/windows/w/unanswered").collect()
    assert {(r.feed_id, r.start_date) for r in unanswered} == {(1, "2021-01-05"), (2, "2021-01-05")}


def test_nothing_is_stored_without_a_usable_answer(spark, tmp_path):
    asked = made_up_service(spark, str(tmp_path / "service"), [(1, 0, 1, 429, "slow down"), (2, 4, 1, 200, "{}")])
    with pytest.raises(ValueError, match="no usable answer"):
        fetch.load_window(spark, asked, str(tmp_path), "w")
    assert not store.exists(spark, f"{tmp_path}/store")


def test_web_service_asks_again_and_only_for_what_is_named(monkeypatch):
    from feedflow.sources import feed_service

    replies = iter([(503, "busy"), (0, "no route"), (200, "{}"), (500, "never asked")])
    monkeypatch.setattr(feed_service, "fetch", lambda *_: next(replies))
    options = {"url": "https://feed.invalid", "start": "2021-01-01", "end": "2021-01-09", "feeds": "3", "wait_seconds": "0", "only": "2021-01-09"}
    reader = ServiceReader(options)
    (asked,) = reader.partitions()
    assert list(reader.read(asked)) == [(3, dt.date(2021, 1, 9), dt.date(2021, 1, 9), 2, 200, "{}")]
    monkeypatch.setattr(feed_service, "fetch", lambda *_: (429, "slow down"))
    assert len(list(WebService(options | {"attempts": "3"}).answers(3, FIRST, FIRST))) == 3
