"""Landed trip archives: zip files of CSV members, as downloaded, into trip records.

Members are read as streams and parsed by Arrow's CSV reader, so neither an archive
nor a member is held whole in memory, and records reach Spark as columns. Quoted
fields may hold commas, doubled quotes and line breaks. A field that is empty, ``NA``
or ``null`` is missing.

One bad record rejects its archive, so an archive is judged over all its members:
``load_archives`` stages the records once and then keeps those of valid archives.
"""

from __future__ import annotations

import io
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.session import shared_dir
from velotide.sources.archives import EXPECTED_HEADER, MONTHLY_KEY_PATTERN, TRIP_CSV_COLUMNS

# Executor-side functions of this module travel with their tasks by value, so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISSING = ["", "NA", "null"]
FIELDS = [c for c in TRIP_CSV_COLUMNS if not c.endswith(("_lat", "_lng"))]
READ_BYTES = 16 << 20  # more than the longest record
PLACE = pa.schema([("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int32()), ("reason", pa.string())])
UNPACKED = "archive string, member string, line_no int, reason string, " + ", ".join(f"{c} string" for c in FIELDS)


class Rejected(Exception):
    """An archive that can't be loaded: the reason, and the member if one is to blame."""


def _is_data(member: str) -> bool:
    return member.lower().endswith(".csv") and "__MACOSX" not in member.split("/")


def _members(path: str, content: bytes) -> Iterator[tuple[str, BinaryIO]]:
    """The data members in byte order of their names; a loose CSV file is its own."""
    file = io.BytesIO(content)
    if path.lower().endswith(".csv"):
        yield path.rsplit("/", 1)[-1], file
        return
    archive = zipfile.ZipFile(file)
    names = sorted(filter(_is_data, archive.namelist()), key=str.encode)
    if not names:
        raise Rejected("no_csv_member", None)
    for name in names:
        yield name, archive.open(name)


def _member_records(member: str, file: BinaryIO) -> Iterator[pa.Table]:
    """The records of one member with their ``line_no``; the header is number 1."""
    if file.readline(10_000).rstrip(b"\r\n") != EXPECTED_HEADER.encode():
        raise Rejected("bad_header", member)
    rest = io.BufferedReader(file)
    if not rest.peek(1):
        return

    def wrong_length(row):
        raise Rejected("bad_record", member)

    parts = csv.open_csv(
        rest, csv.ReadOptions(column_names=TRIP_CSV_COLUMNS, block_size=READ_BYTES),
        csv.ParseOptions(newlines_in_values=True, invalid_row_handler=wrong_length),
        csv.ConvertOptions(column_types=dict.fromkeys(FIELDS, pa.string()), include_columns=FIELDS, null_values=MISSING,
                           strings_can_be_null=True))
    line = 2
    for part in parts:
        yield pa.table([pa.array(range(line, line + len(part)), pa.int32()), *part.columns], ["line_no", *FIELDS])
        line += len(part)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of landed files, and a row with ``line_no`` 0 for each file that
    gives the reason if it was rejected."""
    schema = pa.unify_schemas([PLACE, pa.schema([(c, pa.string()) for c in FIELDS])])

    def filled(table: pa.Table, **place) -> Iterator[pa.RecordBatch]:
        columns = [table[n] if n in table.column_names else pa.array([place.get(n)] * len(table), schema.field(n).type)
                   for n in schema.names]
        return iter(pa.table(columns, schema).to_batches())

    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            path, member, reason = path.as_py(), None, None
            try:
                for member, file in _members(path, content.as_py()):
                    for table in _member_records(member, file):
                        yield from filled(table, archive=path, member=member)
                member = None
            except Rejected as found:
                reason, member = found.args
            except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError):
                reason = "unreadable_zip"
            except pa.ArrowInvalid:
                reason = "bad_record"
            yield from filled(pa.table({"line_no": pa.array([0], pa.int32())}), archive=path, member=member, reason=reason)


def unpack_archives(files: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """The records of ``files`` (``path`` and ``content``): ``archive`` (the path),
    ``member``, ``line_no``, ``reason`` and the fields of a trip but its coordinates.
    Times are written without a zone, as ``source_tz`` has them."""
    rows = files.select("path", "content").mapInArrow(_unpack, UNPACKED)
    times = {c: F.to_utc_timestamp(F.try_to_timestamp(c), source_tz) for c in ("started_at", "ended_at")}
    parsed = rows.withColumns(times)
    bad = (F.col("line_no") > 0) & (F.col("ride_id").isNull() | F.col("started_at").isNull() | F.col("ended_at").isNull())
    return parsed.withColumn("reason", F.when(bad, "bad_record").otherwise(F.col("reason")))


@dataclass
class LoadedArchives:
    """What a landing holds: the ``records`` of its valid archives, and for every
    archive its ``archive``, ``reason`` (null if valid) and ``member`` to blame."""

    records: DataFrame
    verdicts: DataFrame


def load_archives(files: DataFrame, name_pattern: str = MONTHLY_KEY_PATTERN, source_tz: str = "UTC") -> LoadedArchives:
    """Unpack the files whose names match ``name_pattern`` into a staging table in the
    shared folder, and judge them.

    An archive is valid if it can be read, has a data member, all of them have the
    expected header, and each record has a ride id and readable times.
    """
    spark = files.sparkSession
    stage = f"{shared_dir(spark)}/velotide-landed/{uuid.uuid4().hex}"
    # A landing is stored in few parts, but its archives take long to unpack: spread them.
    tasks = 4 * spark.sparkContext.defaultParallelism
    wanted = files.where(F.element_at(F.split("path", "/"), -1).rlike(name_pattern)).repartition(tasks, "path")
    rows = unpack_archives(wanted, source_tz)
    rows.write.parquet(stage)
    rows = spark.read.schema(rows.schema).parquet(stage)
    verdicts = (rows.where((F.col("line_no") == 0) | F.col("reason").isNotNull()).groupBy("archive")
                .agg(F.min_by(F.struct("reason", "member"), F.when(F.col("reason").isNotNull(), F.struct("member", "line_no"))).alias("first"))
                .select("archive", "first.reason", "first.member"))
    valid = verdicts.where("reason is null").select("archive")
    return LoadedArchives(rows.where("line_no > 0").drop("reason").join(valid, "archive", "left_semi"), verdicts)
