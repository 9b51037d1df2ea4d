"""Jobs that look for the nearest other station: truck moves and relief in outages.

Stations meet by the cell of a grid that they lie in, and the cells are as small as the
network is dense. So a station meets a few others only, however many there are in a city.
Truck moves compare in rings: first with the closest stations, then, for what is still
open, within four times as far, and so on. Relief asks the nearest few stations first, then
more of them for the outages that none of those could relieve.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotide.operators.reports import located_stations

EARTH_M = 6_371_000.0
SMALLEST_CELL_M = 8
FLAT_LEVEL = 15  # cells so small that the ground in them is about flat
WIDEST_LEVEL = 21  # cells wider than the Earth
FIRST_ASKED = 8
# A cell and those that touch it.
AROUND = ("transform(sequence(0, 26), i -> named_struct("
          "'x', x + i % 3 - 1, 'y', y + i div 3 % 3 - 1, 'z', z + i div 9 - 1))")


def distance_m(lat_a, lon_a, lat_b, lon_b) -> Column:
    """Great-circle distance in whole metres, by the haversine formula."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    half = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
            + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2))
    return F.round(2 * EARTH_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("int")


def _position() -> list[Column]:
    """Metres from the Earth's centre along three axes; never further apart than on the ground."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [EARTH_M * F.cos(lat) * F.cos(lon), EARTH_M * F.cos(lat) * F.sin(lon), EARTH_M * F.sin(lat)]


def _cells(places: DataFrame) -> DataFrame:
    """``places`` once for each ``level`` with the cell ``x``, ``y``, ``z`` they lie in. The cells
    of a level are twice as wide as those of the level below."""
    width = SMALLEST_CELL_M * F.pow(F.lit(2.0), F.col("level"))
    return (places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(WIDEST_LEVEL))))
            .withColumns({n: F.floor(c / width) for n, c in zip("xyz", _position())}))


def _first_ring_m(places: DataFrame) -> int:
    """The width of the widest cells that hold a few of ``places`` each, as most of them see it."""
    shared = _cells(places).groupBy("level", *"xyz").agg(F.count("*").alias("n")).groupBy("level")
    met = shared.agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("met"))
    return SMALLEST_CELL_M * 2 ** (met.where("met <= 4").agg(F.max("level")).first()[0] or 0)


def rings(places: DataFrame) -> Iterator[tuple[int, int]]:
    """Distances (above, up to) that together cover every two of ``places``."""
    widths = places.agg(*[F.max(c) - F.min(c) for c in _position()]).first()
    across = math.hypot(*(w or 0.0 for w in widths))
    longest = 2 * EARTH_M * math.asin(min(1.0, across / (2 * EARTH_M))) + 1
    above, up_to = -1, _first_ring_m(places)
    while above < longest:
        yield above, up_to
        above, up_to = up_to, 4 * up_to


def pairs_in_ring(left: DataFrame, right: DataFrame, above: int, up_to: int) -> DataFrame:
    """Pairs of a row of ``left`` and one of ``right`` that lie more than ``above`` and at most
    ``up_to`` metres apart, with ``distance_m``. Both sides have ``lat`` and ``lon``, which go;
    their other columns need different names."""
    cell = [F.floor(c / (up_to + 1)) for c in _position()]
    a = (left.withColumns(dict(zip("xyz", cell))).withColumn("cell", F.explode(F.expr(AROUND))).drop("x", "y", "z")
         .withColumnsRenamed({"lat": "lat_a", "lon": "lon_a"}))
    b = (right.withColumn("cell", F.struct(*[c.alias(n) for n, c in zip("xyz", cell)]))
         .withColumnsRenamed({"lat": "lat_b", "lon": "lon_b"}))
    return (a.join(b, "cell").withColumn("distance_m", distance_m("lat_a", "lon_a", "lat_b", "lon_b"))
            .where((F.col("distance_m") > above) & (F.col("distance_m") <= up_to))
            .drop("cell", "lat_a", "lon_a", "lat_b", "lon_b"))


def _settle(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the ``bikes`` that can move for certain, and what is then left to ``give``
    and ``take``.

    A pair is certain if no earlier pair of its giver or taker is open. So is the next pair of
    the same taker if it is its giver's first, as what comes before it is known; and likewise
    for the next pair of the same giver.
    """
    giver = Window.partitionBy("from_station_id").orderBy("distance_m", "to_station_id")
    taker = Window.partitionBy("to_station_id").orderBy("distance_m", "from_station_id")
    before, so_far = (Window.unboundedPreceding, -1), (Window.unboundedPreceding, 0)
    none = F.lit(0).cast("long")
    ranked = (pairs.withColumn("giver_turn", F.row_number().over(giver))
              .withColumn("taken", F.coalesce(F.sum("take").over(giver.rowsBetween(*before)), none))
              .withColumn("taker_turn", F.row_number().over(taker))
              .withColumn("given", F.coalesce(F.sum("give").over(taker.rowsBetween(*before)), none))
              .withColumn("givers_first", F.max("giver_turn").over(taker.rowsBetween(*so_far)) == 1)
              .withColumn("takers_first", F.max("taker_turn").over(giver.rowsBetween(*so_far)) == 1))
    bikes = (F.when(F.col("givers_first"), F.least("give", F.col("take") - F.col("given")))
             .when(F.col("takers_first"), F.least("take", F.col("give") - F.col("taken"))))
    return (ranked.withColumn("bikes", F.greatest(F.coalesce(bikes, none), none))
            .withColumn("give", F.col("give") - F.sum("bikes").over(Window.partitionBy("from_station_id")))
            .withColumn("take", F.col("take") - F.sum("bikes").over(Window.partitionBy("to_station_id")))
            .select("from_station_id", "to_station_id", "distance_m", "give", "take", "bikes"))


def truck_moves(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Moves that bring stations to half full, the nearest pairs first: ``from_station_id``,
    ``to_station_id``, ``bikes``, ``distance_m``.

    ``status`` has one row per station. Stations without a place, a capacity or a count of
    bikes take no part; one without a count of free docks takes nothing. Pairs are settled in
    the order of distance, giver and taker, as many at a time as don't depend on each other.
    """
    spare = F.col("num_bikes_available") - F.floor(F.col("capacity") / 2)
    room = F.greatest(F.coalesce("num_docks_available", F.lit(0)), F.lit(0))
    left = (located_stations(stations).where("capacity > 0").join(status, "station_id")
            .select("station_id", "lat", "lon", F.greatest(spare, -room).alias("spare"))
            .where("spare <> 0").checkpoint())
    moves = []
    for above, up_to in rings(left):
        givers = left.where("spare > 0").select(F.col("station_id").alias("from_station_id"), "lat", "lon",
                                                F.col("spare").alias("give"))
        takers = left.where("spare < 0").select(F.col("station_id").alias("to_station_id"), "lat", "lon",
                                                (-F.col("spare")).alias("take"))
        pairs, first = pairs_in_ring(givers, takers, above, up_to), len(moves)
        while True:
            settled = _settle(pairs).checkpoint()
            moved = settled.where("bikes > 0").select("from_station_id", "to_station_id", "bikes", "distance_m")
            if moved.isEmpty():
                break
            moves.append(moved)
            pairs = settled.where("give > 0 and take > 0").drop("bikes")
        if len(moves) > first:
            change = reduce(DataFrame.unionByName, moves[first:]).select(F.inline(F.array(
                F.struct(F.col("from_station_id").alias("station_id"), (-F.col("bikes")).alias("change")),
                F.struct(F.col("to_station_id").alias("station_id"), F.col("bikes").alias("change")))))
            left = (left.join(change.groupBy("station_id").agg(F.sum("change").alias("change")), "station_id", "left")
                    .select("station_id", "lat", "lon", (F.col("spare") + F.coalesce("change", F.lit(0))).alias("spare"))
                    .where("spare <> 0").checkpoint())
    none = left.select(F.col("station_id").alias("from_station_id"), F.col("station_id").alias("to_station_id"),
                       F.col("spare").alias("bikes"), F.lit(0).alias("distance_m")).limit(0)
    return reduce(DataFrame.unionByName, moves, none).withColumn("bikes", F.col("bikes").cast("int"))


def _changes(snapshots: DataFrame) -> DataFrame:
    """``station_id``, ``ts`` and ``helps``, the outages that a station can relieve from then on."""
    order = Window.partitionBy("station_id").orderBy("ts")
    helps = F.struct(F.coalesce(F.expr("num_bikes_available > 0 and is_renting"), F.lit(False)).alias("stockout"),
                     F.coalesce(F.expr("num_docks_available > 0 and is_returning"), F.lit(False)).alias("overflow"))
    return (snapshots.select("station_id", "ts", helps.alias("helps"))
            .withColumn("before", F.lag("helps").over(order))
            .where(~F.col("helps").eqNullSafe(F.col("before"))).drop("before"))


def nearest_stations(spots: DataFrame, places: DataFrame, count: int) -> DataFrame:
    """The ``count`` stations of ``places`` nearest to each of ``spots`` (``lat``, ``lon``, all of them
    in ``places``), as ``relief`` and ``distance_m``. Ties go to the least id.

    The smallest cell that a spot shares with ``count`` stations gives a distance within which
    they all lie. No station further off than the next wider cells around it can be nearer.
    """
    sites = (places.groupBy("lat", "lon").agg(F.sort_array(F.collect_list("station_id")).alias("ids"))
             .withColumn("ids", F.slice("ids", 1, count)))
    cells = _cells(sites).checkpoint()
    enough = cells.groupBy("level", *"xyz").agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") >= count)
    level = (cells.join(spots, ["lat", "lon"], "left_semi").join(enough, ["level", *"xyz"], "left")
             .groupBy("lat", "lon").agg(F.min(F.when(F.col("n").isNotNull(), F.col("level"))).alias("shared"))
             .select("lat", "lon", F.least(F.coalesce(F.col("shared") + 1, F.lit(WIDEST_LEVEL)), F.lit(WIDEST_LEVEL)).alias("level")))
    # These few rows meet many others, so they are spread by number, not by size.
    tasks = 4 * places.sparkSession.sparkContext.defaultParallelism
    asking = (cells.drop("ids").join(level, ["lat", "lon", "level"]).withColumn("cell", F.explode(F.expr(AROUND)))
              .select(F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), "level", "cell.*").repartition(tasks, "level", *"xyz"))
    order = Window.partitionBy("lat_a", "lon_a").orderBy("distance_m", "relief")
    near_enough = (F.col("distance_m") <= SMALLEST_CELL_M * F.pow(F.lit(2.0), F.col("level"))) | (F.col("level") > FLAT_LEVEL)
    return (asking.join(cells, ["level", *"xyz"])
            .withColumn("distance_m", distance_m("lat_a", "lon_a", "lat", "lon")).where(near_enough)
            .select("lat_a", "lon_a", "distance_m", F.explode("ids").alias("relief"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select(F.col("lat_a").alias("lat"), F.col("lon_a").alias("lon"), "relief", "distance_m"))


def outage_relief(episodes: DataFrame, snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Each outage of a located station with ``relief_station_id``, the nearest other station
    that had what was lacking when it began, and ``distance_m``; null if there was none.

    What a station had then is its newest snapshot's word. Only the moments at which that
    changes are kept, and sorted together with the outages that ask for them.
    """
    places = located_stations(stations).select("station_id", "lat", "lon").distinct().checkpoint()
    outage, relief = ["station_id", "risk_type", "started_at"], F.col("station_id").alias("relief_station_id")
    wanted = (episodes.join(places, "station_id", "left_semi").select(*outage, "minutes")).checkpoint()
    changes, left, found = _changes(snapshots).checkpoint(), wanted.select(*outage).join(places, "station_id"), []
    latest = (Window.partitionBy("station_id").orderBy("ts", F.col("outage").isNotNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    everyone, count = places.count(), FIRST_ASKED
    while not left.isEmpty():
        near = nearest_stations(left.select("lat", "lon").distinct(), places, count)
        asked = left.join(near, ["lat", "lon"]).where("station_id <> relief").select(
            F.col("relief").alias("station_id"), F.col("started_at").alias("ts"), "distance_m",
            F.struct(*outage, "lat", "lon").alias("outage"))
        seen = (changes.unionByName(asked, allowMissingColumns=True)
                .withColumn("helps", F.last("helps", ignorenulls=True).over(latest)).where("outage is not null")
                .where(F.when(F.col("outage.risk_type") == "stockout", F.col("helps.stockout")).otherwise(F.col("helps.overflow"))))
        nearest = (seen.groupBy("outage").agg(F.min(F.struct("distance_m", relief)).alias("nearest"))
                   .select("outage.*", "nearest").checkpoint())
        found.append(nearest)
        if count >= everyone:
            break
        left, count = left.join(nearest, [*outage, "lat", "lon"], "left_anti").checkpoint(), 8 * count
    if not found:
        return wanted.select("*", F.lit(None).cast("string").alias("relief_station_id"), F.lit(None).cast("int").alias("distance_m"))
    nearest = reduce(DataFrame.unionByName, found).groupBy(*outage).agg(F.min("nearest").alias("nearest"))
    return wanted.join(nearest.select(*outage, "nearest.relief_station_id", "nearest.distance_m"), outage, "left")
