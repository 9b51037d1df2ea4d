"""Landed zip archives against Python's own CSV reader, and the monthly load's reruns.

All archives and rides are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile
from collections import Counter, defaultdict

import pytest

from velotide.operators import demand_tables
from velotide.plans import landed
from velotide.schemas import HOURLY_DEMAND, LANDED_FILES, STATIONS
from velotide.sources.archives import EXPECTED_HEADER, TRIP_CSV_COLUMNS
from velotide.sources.landed import load_archives

SUFFIX = "-rivercycle-tripdata.zip"
START = dt.datetime(2022, 6, 7, 8, 30)


def _line(ride, start="M1", end="M2", at="2022-06-07 08:30:00", until="2022-06-07 08:41:07.5", name="Mill"):
    return f"{ride},docked_bike,{at},{until},{name},{start},Quay,{end},1,2,3,4,casual"


def _zip(members: dict[str, str]) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return bytearray(out.getvalue())


def _csv(*lines, end="\n"):
    return end.join([EXPECTED_HEADER, *lines])


def _files(spark, archives: dict[str, dict | bytes]):
    rows = [(path, START, 1, bytearray(m) if isinstance(m, bytes) else _zip(m)) for path, m in archives.items()]
    return spark.createDataFrame(rows, LANDED_FILES).repartition(3)


def test_one_bad_record_rejects_its_archive_alone(spark):
    good = _line("r1")
    found = load_archives(_files(spark, {
        f"in/202206{SUFFIX}": {
            "b.CSV": _csv('r3,NA,2022-06-30 23:59:59,2022-07-01 00:10:00,"Long\n""Mill"", east",05.10,null,,,,,,', end="\r\n"),
            "a.csv": _csv(good, _line("r2"), "") + "\n", "__MACOSX/a.csv": "Mac", "notes.txt": "No data."},
        f"in/202207{SUFFIX}": {"a.csv": _csv(good), "b.csv": _csv(good, _line("r4", until=""), good)},
        f"in/202208{SUFFIX}": {"a.csv": _csv(good), "b.csv": _csv(good, _line("", at="2022-08-01 00:00:00"))},
        f"in/202209{SUFFIX}": {"a.csv": _csv(_line("r5", at="yesterday"))},
        f"in/202210{SUFFIX}": {"a.csv": _csv(good, "r6,only,four,fields")},
        f"in/202211{SUFFIX}": {"a.csv": "﻿" + _csv(good)},
        f"in/202212{SUFFIX}": {"readme.txt": ""},
        f"in/202301{SUFFIX}": b"cut off",
        f"in/202302{SUFFIX}": {"a.csv": _csv()},
        f"in/202303{SUFFIX}": {"a.csv": ""},
        f"in/JC-202304{SUFFIX}": {"a.csv": _csv(good)}}))
    verdicts = {r.archive[3:9]: (r.reason, r.member) for r in found.verdicts.collect()}
    assert verdicts == {
        "202206": (None, None), "202207": ("bad_record", "b.csv"), "202208": ("bad_record", "b.csv"),
        "202209": ("bad_record", "a.csv"), "202210": ("bad_record", "a.csv"), "202211": ("bad_header", "a.csv"),
        "202212": ("no_csv_member", None), "202301": ("unreadable_zip", None), "202302": (None, None),
        "202303": ("bad_header", "a.csv")}
    rows = {r.ride_id: r for r in found.records.collect()}
    assert set(rows) == {"r1", "r2", "r3"} and found.records.count() == 3
    assert (rows["r2"].member, rows["r2"].line_no, rows["r2"].ended_at) == ("a.csv", 3, dt.datetime(2022, 6, 7, 8, 41, 7, 500000))
    third = rows["r3"]
    assert (third.start_station_name, third.start_station_id, third.rideable_type) == ('Long\n"Mill", east', "05.10", None)
    assert (third.end_station_name, third.end_station_id, third.member_casual) == (None, None, None)


def test_damaged_member_and_loose_files(spark):
    whole = bytes(_zip({"a.csv": _csv(*[_line(f"r{i}") for i in range(50)])}))
    broken = whole.replace(b"r30,", b"rxx,")
    verdicts = {r.archive: r.reason for r in load_archives(_files(spark, {"x.zip": whole, "y.zip": broken}), ".*").verdicts.collect()}
    assert verdicts == {"x.zip": None, "y.zip": "unreadable_zip"}
    loose = load_archives(_files(spark, {"day.csv": _csv(_line("r1")).encode()}), ".*", "Europe/Paris").records.first()
    assert (loose.member, loose.started_at) == ("day.csv", dt.datetime(2022, 6, 7, 6, 30))


def _stored_archives(folder):
    """Trip records of the valid stored archives, read by hand."""
    import pyarrow.parquet as pq
    found = {}
    for row in sorted(pq.read_table(f"{folder}/landed_archives.parquet").to_pylist(), key=lambda r: r["path"].encode()):
        name = row["path"].rsplit("/", 1)[-1]
        if not (name[:6].isdigit() and name[6:] == SUFFIX):
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
        except zipfile.BadZipFile:
            continue
        records, valid = [], False
        for member in sorted(m for m in archive.namelist() if m.lower().endswith(".csv") and "__MACOSX" not in m.split("/")):
            text = archive.read(member).decode()
            valid = text.split("\n")[0].rstrip("\r") == EXPECTED_HEADER
            if not valid:
                break
            for fields in list(csv.reader(io.StringIO(text, newline="")))[1:]:
                records.append(dict(zip(TRIP_CSV_COLUMNS, [None if f in ("", "NA", "null") else f for f in fields])))
        if valid and all(r["ride_id"] and r["started_at"] and r["ended_at"] for r in records):
            found[name[:6]] = found.get(name[:6], []) + records
    return found


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_stored_archives_are_loaded_as_by_hand(spark, folder):
    months, rides = _stored_archives(folder), {}
    records = [r for rows in months.values() for r in rows]
    trips = landed.landed_archive_load(spark, folder)
    for record in records:
        rides.setdefault(record["ride_id"], record)
    at = {r.ride_id: r for r in trips.collect()}
    assert set(at) == set(rides) and trips.count() == len(rides)
    for ride, record in rides.items():
        for column in trips.columns:
            own = getattr(at[ride], column)
            assert own == (dt.datetime.fromisoformat(record[column]) if column.endswith("_at") else record[column])


def test_demand_is_refreshed_as_by_hand(spark, folder):
    months = _stored_archives(folder)
    first, last = min(months), max(months)
    start = dt.datetime(int(first[:4]), int(first[4:]), 1)
    end = dt.datetime(int(last[:4]) + int(last[4:]) // 12, int(last[4:]) % 12 + 1, 1)
    rides, codes = {}, defaultdict(set)
    for record in [r for rows in months.values() for r in rows]:
        rides.setdefault(record["ride_id"], record)
        for side in ("start", "end"):
            if record[f"{side}_station_id"] and record[f"{side}_station_name"]:
                codes[record[f"{side}_station_id"]]
    held = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/station_registry.parquet").where("short_name is not null").collect():
        held[r.short_name].add(r.station_id)
    for code in codes:
        held[code] = held[code] or {f"legacy:{code}"}
    counts = defaultdict(lambda: [0, 0])
    for record in rides.values():
        for n, side in enumerate(("start", "end")):
            at = dt.datetime.fromisoformat(record[f"{side}ed_at"])
            if start <= at < end:
                for station in held.get(record[f"{side}_station_id"], ()):
                    counts[station, at.date(), at.hour][n] += 1
    stored = spark.read.parquet(f"{folder}/stored_demand.parquet").select(*HOURLY_DEMAND.fieldNames()).collect()
    expected = {(r.station_id, r.date, r.hour): tuple(r[3:]) for r in stored} | {
        key: (out, back, out - back) for key, (out, back) in counts.items()}
    found = landed.landed_demand_refresh(spark, folder)
    assert found.dtypes == [("station_id", "string"), ("date", "date"), ("hour", "int"), ("departures", "int"),
                            ("arrivals", "int"), ("net_flow", "int")]
    rows = found.collect()
    assert len(rows) == len(expected) and {tuple(r[:3]): tuple(r[3:]) for r in rows} == expected
    assert any(key[0].startswith("legacy:") for key in counts)
    sums, hours = Counter(), Counter()
    for (station, date, hour), (_, _, net) in expected.items():
        sums[station, date.weekday(), hour] += net
        hours[station, date.weekday(), hour] += 1
    seasonal = {tuple(r[:3]): tuple(r[3:]) for r in landed.seasonal_demand_refresh(spark, folder).collect()}
    assert seasonal == {key: (sums[key], n) for key, n in hours.items()}


def _load(spark, out, files):
    registry = spark.createDataFrame([("s1", "M1", "Mill", 1.0, 2.0, 9, START, START)], STATIONS)
    stored = spark.createDataFrame([("s1", dt.date(2022, 6, 7), 8, 5, 5, 0), ("s1", dt.date(2022, 6, 9), 8, 5, 2, 3),
                                    ("s1", dt.date(2022, 5, 3), 8, 1, 0, 1)], HOURLY_DEMAND)
    return landed.run_landed_load(spark, files, registry, stored, out)


def _tables(load):
    return [sorted(map(tuple, f.collect())) for f in (load.trips(), load.placeholders(), load.demand().hourly.read(),
                                                      load.demand().seasonal())]


def test_archives_stored_together_are_unpacked_by_several_tasks(spark):
    files = _files(spark, {f"in/2022{month:02}{SUFFIX}": {"a.csv": _csv(_line(f"r{month}"))} for month in range(1, 13)})
    records = load_archives(files.coalesce(1)).records
    assert records.select("ride_id").distinct().count() == 12
    assert len({file for file in records.inputFiles() if "part-" in file}) > 4


def test_demand_is_counted_once_to_begin_and_to_merge(spark, scratch_dir):
    counted = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            counted.add(batch.num_rows)
            yield batch

    hours = spark.createDataFrame([("a", dt.date(2022, 6, 7), hour, 2, 1, 1) for hour in range(10)], HOURLY_DEMAND)
    tables = demand_tables.DemandTables(spark, scratch_dir).begin(hours.mapInArrow(count, HOURLY_DEMAND))
    assert counted.value == 10
    tables.merge(hours.limit(4).mapInArrow(count, HOURLY_DEMAND))
    assert counted.value == 14 and tables.hourly.read().count() == 10
