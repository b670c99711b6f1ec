"""Beds for planned short stays, so that no room ever takes in more patients than it holds.

Assigning requests one by one would put a whole ward into one task.  But requests for the
same days of a week are alike, and so are rooms with the same free places.  A ward's week has
at most 28 kinds of requests and ``(capacity + 1) ** 7`` kinds of rooms, however many of each
there are.  So a week is planned on their counts, and requests and rooms are then matched by
their numbers within their kinds.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.text import clean_text
from wardflow.operators.numbering import with_row_number
from wardflow.plans.common import valid_stays
from wardflow.sources.tables import Tables
from wardflow.sources.warehouse import Warehouse

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

CAPACITY = 3
DAYS = 7
_STEP = 50_000  # requests that one row of a plan places at most
_PLAN = ("department string, week date, request string, first_request bigint, requests bigint, "
         "room string, first_room bigint, per_room bigint")


def _monday(day: Column) -> Column:
    return F.trunc(day, "week")


def _last_day(start: Column, end: Column) -> Column:
    """The last day on which a stay holds its room; a same-day stay holds it that day."""
    return F.greatest(F.date_sub(end, 1), start)


def plan_week(counts: pd.DataFrame) -> pd.DataFrame:
    """Place as many requests as the rooms can take, kind by kind, the shortest stays first.

    ``counts`` holds ``kind, code, n``: requests as ``first day,last day`` and rooms as their
    free places per day.  A kind of request leaves a room only when it is used up or the room
    is full on one of its days, and rooms only fill up further, so in the end no request is
    left that a room could take.
    """
    department, week = counts["department"].iloc[0], counts["week"].iloc[0]
    rooms = [[[int(f) for f in r.code.split(",")], r.code, 1, int(r.n)]
             for r in counts[counts["kind"] == "room"].sort_values("code").itertuples()]
    requests = [(*map(int, r.code.split(",")), r.code, int(r.n)) for r in counts[counts["kind"] == "request"].itertuples()]
    plan = []
    for first, last, request, wanted in sorted(requests, key=lambda r: (r[1] - r[0], r[0])):
        placed, after = 0, []
        for free, code, number, n in rooms:
            places = min(free[first:last + 1])
            while places and n and placed < wanted:
                per_room = min(places, wanted - placed)
                taken = min(n, max(1, _STEP // per_room), (wanted - placed) // per_room)
                plan.append((department, week, request, placed + 1, taken * per_room, code, number, per_room))
                left = [f - per_room * (first <= day <= last) for day, f in enumerate(free)]
                after.append([left, code, number, taken])
                placed, number, n = placed + taken * per_room, number + taken, n - taken
            if n:
                after.append([free, code, number, n])
        rooms = after
    return pd.DataFrame(plan, columns=["department", "week", "request", "first_request", "requests", "room", "first_room", "per_room"])


def free_places(room: DataFrame, admission: DataFrame, weeks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``department, week, room_id, code``: free places of each room on the seven days of the requested weeks."""
    stays = valid_stays(admission.select("a_id", "updated_at", "room_id", "admission_date", "discharge_date"))
    held = (stays.where(F.col("room_id").isNotNull())
            .select("room_id", F.explode(F.sequence("adm", _last_day(F.col("adm"), F.col("dis")))).alias("day"))
            .groupBy("room_id", _monday(F.col("day")).alias("week"))
            .agg(*[F.count_if(F.weekday("day") == d).alias(f"held_{d}") for d in range(DAYS)]))
    free = [F.greatest(capacity - F.coalesce(f"held_{d}", F.lit(0)), F.lit(0)).cast("string") for d in range(DAYS)]
    return (room.select("room_id", clean_text("department").alias("department")).join(weeks, "department")
            .join(held, ["room_id", "week"], "left")
            .select("department", "week", "room_id", F.concat_ws(",", *free).alias("code")))


def planned_bed_assignment(bed_request: DataFrame, room: DataFrame, admission: DataFrame, warehouse: Warehouse,
                           capacity: int = CAPACITY) -> DataFrame:
    """A room of its ward for every request as long as there are places: ``b_id, department, room_id``.

    The result is also written as the table ``planned_stays``.  Requests without a department,
    with a missing date or with a discharge before their admission get no room.  A request has
    to lie within one week, from Monday to Sunday; the job fails if one doesn't.
    """
    start, last = F.col("admission_date"), _last_day(F.col("admission_date"), F.col("discharge_date"))
    within = F.when(_monday(start) == _monday(last), F.weekday(last)).otherwise(
        F.raise_error(F.concat(F.lit("bed request beyond its week: "), F.col("b_id").cast("string"))).cast("int"))
    asked = bed_request.select("b_id", clean_text("department").alias("department"), "admission_date", "discharge_date")
    valid = asked.where(F.col("department").isNotNull() & (F.col("discharge_date") >= start)).select(
        "b_id", "department", _monday(start).alias("week"), F.concat_ws(",", F.weekday(start), within).alias("request"))
    requests = with_row_number(valid, ["b_id"], "number", by=["department", "week", "request"])
    rooms = with_row_number(free_places(room, admission, valid.select("department", "week").distinct(), capacity),
                            ["room_id"], "number", by=["department", "week", "code"])
    counts = [df.groupBy("department", "week", F.col(code).alias("code")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("kind", F.lit(kind)) for df, code, kind in ((requests, "request", "request"), (rooms, "code", "room"))]
    plan = counts[0].unionByName(counts[1]).groupBy("department", "week").applyInPandas(plan_week, _PLAN)
    places = (plan.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("requests") - 1)))
              .select("department", "week", "request", (F.col("first_request") + F.col("i")).alias("number"),
                      F.col("room").alias("code"), (F.col("first_room") + F.floor(F.col("i") / F.col("per_room"))).alias("room_number")))
    given = places.join(rooms.withColumnRenamed("number", "room_number"), ["department", "week", "code", "room_number"])
    placed = requests.join(given, ["department", "week", "request", "number"]).select("b_id", "room_id")
    return warehouse.replace(asked.select("b_id", "department").join(placed, "b_id", "left"), "planned_stays")


def run_planned_bed_assignment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return planned_bed_assignment(t.bed_request, t.room, t.admission, Warehouse(spark, out_dir, "planned-beds"))
