"""Feed documents: discovery, information and status parsing, poll verdicts.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from velotide.schemas import POLLS
from velotide.sources import feeds

FETCHED = dt.datetime(2024, 12, 30, 12, 0)


def _polls(spark, *payloads):
    rows = [(f"p{i}", FETCHED + dt.timedelta(minutes=i), json.dumps(p))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, POLLS)


def _status(*stations):
    return {"data": {"stations": list(stations)}}


def test_requested_language_else_first_and_last_url(spark):
    blocks = {"nl": {"feeds": [{"name": "docks", "url": "/nl/docks"}, {"name": "docks", "url": "/nl/docks2"}]},
              "pt": {"feeds": [{"name": "docks", "url": "/pt/docks"}]}}
    docs = _polls(spark, {"data": blocks}, {"data": {}})
    for wanted, url in (("pt", "/pt/docks"), ("sv", "/nl/docks2")):
        assert [tuple(r) for r in feeds.resolve_feeds(docs, wanted).collect()] == [("p0", "docks", url)]


def test_information_needs_an_id_and_a_name(spark):
    quay = {"station_id": 77, "name": "Quay", "short_name": "0077.50", "lat": 1.5, "lon": 2.5, "capacity": 12}
    polls = _polls(spark, {"data": {"stations": [quay]}}, {"data": {"stations": [quay, {"station_id": "78"}]}},
                   {"data": {"stations": []}})
    stored = feeds.parse_station_information(polls).where("poll_id = 'p0'").first()
    assert (stored["station_id"], stored["short_name"], stored["capacity"]) == ("77", "0077.50", 12)
    verdicts = {r["poll_id"]: r["reason"] for r in feeds.validate_info_polls(polls).collect()}
    assert verdicts == {"p0": None, "p1": "missing_field", "p2": "empty"}


def _counts(bikes, docks, **more):
    return {"station_id": "q", "num_bikes_available": bikes, "num_docks_available": docks, **more}


def test_counts_are_read_however_they_are_written(spark):
    polls = _polls(spark, _status(_counts(7, 7.9), _counts("7", "7.0"), _counts(None, True), {"station_id": "q"}))
    rows = feeds.parse_station_status(polls).orderBy("pos").collect()
    assert [(r["num_bikes_available"], r["num_docks_available"]) for r in rows] == [(7, 7), (7, None), (None, None), (0, 0)]


def test_flags_and_report_times(spark):
    told = int(dt.datetime(2024, 12, 30, 9, tzinfo=dt.timezone.utc).timestamp())
    polls = _polls(spark, _status(
        _counts(1, 1, is_renting=True, is_returning="True", last_reported=told),
        _counts(1, 1, is_renting="1", is_returning="yes", last_reported=0), _counts(1, 1)))
    rows = feeds.parse_station_status(polls).orderBy("pos").collect()
    assert [(r["is_renting"], r["is_returning"]) for r in rows] == [(True, True), (True, False), (False, False)]
    assert [r["ts"] for r in rows] == [dt.datetime(2024, 12, 30, 9), FETCHED, FETCHED]


def test_the_first_broken_rule_decides(spark):
    cases = [
        ([], "empty"),
        ([_counts(499, 1)], None),
        ([_counts(499, 2)], "too_large"),
        ([_counts("499", 2.0)], "too_large"),
        ([_counts(3, 3), _counts(0, -1), _counts(900, 0)], "negative"),
        ([_counts(3, -3), _counts("many", 3)], "not_a_number"),
        ([_counts(3, "3.0")], "not_a_number"),
        ([_counts(None, 3)], "not_a_number"),
        ([_counts(1e300, 3)], "too_large"),
        ([{"num_bikes_available": -4}], "empty_id"),
    ]
    polls = _polls(spark, *(_status(*stations) for stations, _ in cases))
    got = {r["poll_id"]: (r["accepted"], r["reason"]) for r in feeds.validate_feed(polls).collect()}
    assert got == {f"p{i}": (reason is None, reason) for i, (_, reason) in enumerate(cases)}
    assert {r["poll_id"] for r in feeds.accepted_snapshots(polls).collect()} == {"p1"}


def test_repeated_poll_counts_once(spark):
    polls = _polls(spark, _status({"station_id": "1"}))
    twice = polls.unionByName(polls)
    assert feeds.parse_station_status(twice).count() == 1
    assert feeds.validate_feed(twice).count() == 1


def test_the_fleet_at_each_poll(spark):
    first = _status(_counts("4", 0), {"station_id": "r", "num_docks_available": 3.0}, _counts(9, 9))
    polls = _polls(spark, first, _status(_counts("n/a", 1)), {"data": {}})
    polls = polls.unionByName(polls).unionByName(spark.createDataFrame([("cut", FETCHED, json.dumps(first)[:-9])], POLLS))
    assert [tuple(r) for r in feeds.fleet_availability(polls).collect()] == [("p0", FETCHED, 2, 4, 3, 1, 1)]
