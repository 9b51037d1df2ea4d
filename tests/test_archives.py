"""Archive listings and directories: which members count, and which months are offered.

All names and records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from velotide.operators.ledger import month_window, with_month_bounds
from velotide.schemas import ARCHIVE_MEMBERS
from velotide.sources import archives

HEADER = archives.EXPECTED_HEADER


def _directory(spark, archive_members):
    return spark.createDataFrame([(a, m, h, 1) for a, m, h in archive_members], ARCHIVE_MEMBERS)


def test_one_bad_header_condemns_the_archive(spark):
    members = _directory(spark, [
        ("good.zip", "b.Csv", HEADER), ("good.zip", "a.csv", HEADER), ("good.zip", "__MACOSX/a.csv", "Mac"),
        ("good.zip", "about.txt", "Hello"), ("bad.zip", "a.csv", HEADER), ("bad.zip", "b.csv", HEADER.upper()),
        ("bad.zip", "c.csv", None), ("bare.zip", "x/__MACOSX/a.csv", HEADER)])
    verdicts = {r.archive: (r.reason, r.member) for r in archives.archive_verdicts(members).collect()}
    assert verdicts == {"good.zip": (None, None), "bad.zip": ("bad_header", "b.csv"), "bare.zip": ("no_csv_member", None)}
    assert {tuple(r) for r in archives.valid_data_members(members).collect()} == {("good.zip", "a.csv"), ("good.zip", "b.Csv")}


def test_members_are_numbered_in_byte_order(spark):
    members = _directory(spark, [("x.zip", name, HEADER) for name in ("b.csv", "B.csv", "a.csv")])
    rows = spark.createDataFrame([("x.zip", "a.csv")] * 3, "archive string, member string")
    found = archives.unpack_trip_archives(members, rows).orderBy("member_order").collect()
    assert [(r.member, r.records) for r in found] == [("B.csv", 0), ("a.csv", 3), ("b.csv", 0)]


def test_only_plain_monthly_keys_offer_months(spark):
    monthly = "-rivercycle-tripdata.zip"
    keys = ["201908" + monthly, "201908" + monthly, "202010" + monthly, "JC-201909" + monthly, "old/201911" + monthly,
            "201912-RIVERCYCLE-tripdata.zip", "2020" + monthly, "202001-rivercycle-tripdata.csv.zip"]
    offered = archives.available_months(spark.createDataFrame([(k,) for k in keys], "key string"))
    assert sorted(r.yyyymm for r in offered.collect()) == ["201908", "202010"]


def test_months_before_a_day(spark):
    months = with_month_bounds(month_window(spark, dt.datetime(2020, 2, 29, 23), 4)).orderBy("yyyymm").collect()
    assert [r.yyyymm for r in months] == ["201910", "201911", "201912", "202001"]
    assert (months[1].month_start, months[1].month_end) == (dt.date(2019, 11, 1), dt.date(2019, 12, 1))


def test_only_fields_that_are_read_travel_when_repeats_are_dropped(spark, small):
    from velotide.operators.trips import trips_from_records
    from velotide.sources.tables import read_table
    rides = trips_from_records(read_table(spark, small, "trip_rows")).select("ride_id", "started_at")
    plan = rides._jdf.queryExecution().executedPlan().toString()
    assert "started_at" in plan and "rideable_type" not in plan
