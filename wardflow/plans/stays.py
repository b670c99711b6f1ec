"""Hospital stays: date parsing and clamping, lengths of stay, census and room overlaps.

Admission feeds hold several versions of a stay; the current version is the one
with the latest ``updated_at``.  Date texts count only when exactly ``yyyy-MM-dd``
naming a real date, and a stay occupies the half-open range ``[admission,
discharge)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.dates import PERIOD_END, PERIOD_START, clamp_stay, parse_iso_date
from wardflow.functions.text import clean_text
from wardflow.operators.intervals import interval_join, occupied_days
from wardflow.plans.common import (SQL_CLEAN, SQL_CURRENT_STAYS, SQL_ISO_DATE, SQL_VALID_STAYS,
                                   dated_stays, patient_departments, valid_stays)
from wardflow.sources.tables import Tables

ADM = SQL_ISO_DATE.format(c="admission_date")
DIS = SQL_ISO_DATE.format(c="discharge_date")


def _versions(admission: DataFrame) -> DataFrame:
    """Distinct stay versions: rows equal in (a_id, updated_at) are copies."""
    return admission.select("a_id", "updated_at", "admission_date", "discharge_date").distinct()


def parse_admission_dates(admission: DataFrame, strict: bool = False) -> DataFrame:
    """Every stay version with its date texts as dates; unreadable texts become null
    (or, with ``strict``, fail the job)."""
    return _versions(admission).select(
        "a_id", "updated_at", parse_iso_date("admission_date", strict).alias("admission_date"),
        parse_iso_date("discharge_date", strict).alias("discharge_date"))


PARSE_ADMISSION_DATES_SQL = f"""
SELECT a_id, updated_at, {ADM} AS admission_date, {DIS} AS discharge_date
FROM (SELECT DISTINCT a_id, updated_at, admission_date, discharge_date FROM admission) v
"""


def clamp_stay_dates(admission: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END,
                     max_days: int = 6) -> DataFrame:
    """Stay versions with both dates readable, clamped to the period and a maximum length."""
    parsed = parse_admission_dates(admission).where(
        F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull())
    adm, dis = clamp_stay("admission_date", "discharge_date", start, end, max_days)
    return parsed.select("a_id", "updated_at", adm.alias("admission_date"), dis.alias("discharge_date"))


CLAMP_STAY_DATES_SQL = f"""
WITH v AS ({PARSE_ADMISSION_DATES_SQL})
SELECT a_id, updated_at, greatest(admission_date, DATE '2025-01-01') AS admission_date,
       CASE WHEN admission_date + 6 < DATE '2025-03-31' AND discharge_date <= admission_date + 6
            THEN discharge_date
            WHEN admission_date + 6 < DATE '2025-03-31' THEN admission_date + 6
            ELSE DATE '2025-03-31' END::DATE AS discharge_date
FROM v WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL
"""


def stay_length_distribution(admission: DataFrame) -> DataFrame:
    """Current stays with two readable dates, counted by length in days (negatives kept)."""
    stays = dated_stays(admission.select("a_id", "updated_at", "admission_date", "discharge_date"))
    return (stays.where(F.col("adm").isNotNull() & F.col("dis").isNotNull())
            .select(F.datediff("dis", "adm").alias("stay_days"))
            .groupBy("stay_days").agg(F.count(F.lit(1)).alias("stays")))


STAY_LENGTH_DISTRIBUTION_SQL = f"""
SELECT (d - a)::INTEGER AS stay_days, count(*)::BIGINT AS stays
FROM (SELECT {ADM} AS a, {DIS} AS d FROM {SQL_CURRENT_STAYS} s) x
WHERE a IS NOT NULL AND d IS NOT NULL GROUP BY 1
"""


def length_of_stay_by_department(admission: DataFrame, patient: DataFrame) -> DataFrame:
    """Per cleaned patient department: stays, mean and longest length in days."""
    stays = valid_stays(admission.select("a_id", "updated_at", "p_id", "admission_date",
                                         "discharge_date"))
    return (stays.select("p_id", F.datediff("dis", "adm").alias("days"))
            .join(patient_departments(patient), "p_id")
            .groupBy("department")
            .agg(F.count(F.lit(1)).alias("stays"), F.avg("days").alias("mean_days"),
                 F.max("days").cast("int").alias("max_days")))


LENGTH_OF_STAY_BY_DEPARTMENT_SQL = f"""
SELECT {SQL_CLEAN.format(c='p.department')} AS department, count(*)::BIGINT AS stays,
       avg(s.dis - s.adm)::DOUBLE AS mean_days, max(s.dis - s.adm)::INTEGER AS max_days
FROM {SQL_VALID_STAYS} s JOIN patient p ON s.p_id = p.p_id
WHERE {SQL_CLEAN.format(c='p.department')} IS NOT NULL GROUP BY 1
"""


def first_admission_per_patient(admission: DataFrame) -> DataFrame:
    """Each patient's earliest current stay with a readable admission date (ties: smallest a_id)."""
    stays = (dated_stays(admission.select("a_id", "updated_at", "p_id", "room_id", "admission_date",
                                          "discharge_date"))
             .where(F.col("adm").isNotNull()))
    w = Window.partitionBy("p_id").orderBy("adm", "a_id")
    return (stays.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("p_id", "a_id", F.col("adm").alias("admission_date"), "room_id"))


FIRST_ADMISSION_PER_PATIENT_SQL = f"""
SELECT p_id, a_id, a AS admission_date, room_id
FROM (SELECT p_id, a_id, room_id, {ADM} AS a FROM {SQL_CURRENT_STAYS} s) x
WHERE a IS NOT NULL QUALIFY row_number() OVER (PARTITION BY p_id ORDER BY a, a_id) = 1
"""


def current_inpatients(admission: DataFrame, as_of: dt.date = PERIOD_END) -> DataFrame:
    """Current stays in hospital on ``as_of``: admitted by then and not yet discharged."""
    stays = dated_stays(admission.select("a_id", "updated_at", "p_id", "room_id", "admission_date",
                                         "discharge_date"))
    day = F.lit(as_of)
    in_house = (F.col("adm").isNotNull() & (F.col("adm") <= day)
                & (F.col("discharge_date").isNull() | (F.col("dis") > day)))
    return stays.where(in_house).select("a_id", "p_id", "room_id", F.col("adm").alias("admission_date"),
                                        F.datediff(day, "adm").alias("days_in"))


CURRENT_INPATIENTS_SQL = f"""
SELECT a_id, p_id, room_id, a AS admission_date, (DATE '2025-03-31' - a)::INTEGER AS days_in
FROM (SELECT *, {ADM} AS a, {DIS} AS d FROM {SQL_CURRENT_STAYS} s) x
WHERE a IS NOT NULL AND a <= DATE '2025-03-31' AND (discharge_date IS NULL OR d > DATE '2025-03-31')
"""


def roomed_stays(admission: DataFrame) -> DataFrame:
    """Valid current stays that hold a room: a_id, room_id, adm, dis."""
    return (valid_stays(admission.select("a_id", "updated_at", "room_id", "admission_date",
                                         "discharge_date"))
            .where(F.col("room_id").isNotNull()).select("a_id", "room_id", "adm", "dis"))


def overlapping_stays(admission: DataFrame, bucket_days: int = 1) -> DataFrame:
    """Every unordered pair of different current stays sharing a room at the same time.

    Stays are matched on (room, day): two stays are compared only when they share a
    day, so a very busy room costs in proportion to its overlapping pairs (the
    result itself), not to every pair of stays in a week.
    """
    stays = roomed_stays(admission)
    left = stays.select(F.col("a_id").alias("a_id_1"), "room_id", F.col("adm").alias("adm_1"),
                        F.col("dis").alias("dis_1"))
    right = stays.select(F.col("a_id").alias("a_id_2"), "room_id", F.col("adm").alias("adm_2"),
                         F.col("dis").alias("dis_2"))
    pairs = interval_join(left.where(F.col("dis_1") >= F.col("adm_1")), right, ["room_id"],
                          ("adm_1", "dis_1"), ("adm_2", "dis_2"), bucket_days)
    return (pairs.where(F.col("a_id_1") < F.col("a_id_2"))
            .select("a_id_1", "a_id_2", "room_id",
                    F.greatest("adm_1", "adm_2").alias("overlap_start"),
                    F.least("dis_1", "dis_2").alias("overlap_end")))


OVERLAPPING_STAYS_SQL = f"""
WITH s AS (SELECT * FROM {SQL_VALID_STAYS} v WHERE room_id IS NOT NULL)
SELECT a.a_id AS a_id_1, b.a_id AS a_id_2, a.room_id, greatest(a.adm, b.adm) AS overlap_start,
       least(a.dis, b.dis) AS overlap_end
FROM s a JOIN s b ON a.room_id = b.room_id AND a.a_id < b.a_id AND a.adm < b.dis AND a.dis > b.adm
"""


def room_over_capacity_days(admission: DataFrame, capacity: int = 3) -> DataFrame:
    """Room-days on which more than ``capacity`` current stays occupy the room."""
    days = occupied_days(roomed_stays(admission), "adm", "dis")
    return (days.groupBy("room_id", "day").agg(F.count(F.lit(1)).alias("occupants"))
            .where(F.col("occupants") > capacity))


ROOM_OVER_CAPACITY_DAYS_SQL = f"""
WITH s AS (SELECT * FROM {SQL_VALID_STAYS} v WHERE room_id IS NOT NULL AND dis > adm),
d AS (SELECT room_id, unnest(generate_series(adm, dis - 1, INTERVAL 1 DAY))::DATE AS day FROM s)
SELECT room_id, day, count(*)::BIGINT AS occupants FROM d GROUP BY ALL HAVING count(*) > 3
"""


def room_occupancy_daily(admission: DataFrame, room: DataFrame, start: dt.date = PERIOD_START,
                         end: dt.date = PERIOD_END, capacity: int = 3) -> DataFrame:
    """Daily census per cleaned room department over the period, zeros included:
    patients, rooms in use and rooms holding ``capacity`` or more stays."""
    rooms = room.select("room_id", clean_text("department").alias("department"))
    days = occupied_days(roomed_stays(admission).join(rooms, "room_id"), "adm", "dis",
                         first=start, last=end)
    per_room = days.groupBy("department", "room_id", "day").agg(F.count(F.lit(1)).alias("n"))
    per_dept = per_room.groupBy("department", "day").agg(
        F.sum("n").alias("patients"), F.count(F.lit(1)).alias("rooms_used"),
        F.count_if(F.col("n") >= capacity).alias("rooms_full"))
    calendar = (rooms.select("department").distinct()
                .select("department", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")))
    counts = ["patients", "rooms_used", "rooms_full"]
    return (calendar.join(per_dept, ["department", "day"], "left").fillna(0, subset=counts)
            .select("department", "day", *[F.col(c).cast("bigint").alias(c) for c in counts]))


ROOM_OCCUPANCY_DAILY_SQL = f"""
WITH r AS (SELECT room_id, {SQL_CLEAN.format(c='department')} AS department FROM room),
s AS (SELECT v.*, r.department FROM {SQL_VALID_STAYS} v JOIN r ON v.room_id = r.room_id WHERE v.dis > v.adm),
d AS (SELECT department, room_id, unnest(generate_series(adm, dis - 1, INTERVAL 1 DAY))::DATE AS day FROM s),
pr AS (SELECT department, room_id, day, count(*) AS n FROM d
       WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' GROUP BY ALL),
pd AS (SELECT department, day, sum(n) AS patients, count(*) AS rooms_used,
              count(*) FILTER (WHERE n >= 3) AS rooms_full FROM pr GROUP BY ALL),
cal AS (SELECT department, unnest(generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT DISTINCT department FROM r) x)
SELECT cal.department, cal.day, coalesce(pd.patients, 0)::BIGINT AS patients,
       coalesce(pd.rooms_used, 0)::BIGINT AS rooms_used, coalesce(pd.rooms_full, 0)::BIGINT AS rooms_full
FROM cal LEFT JOIN pd ON cal.department = pd.department AND cal.day = pd.day
"""


def run_parse_admission_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_admission_dates(Tables(spark, tables_dir).admission)


def run_clamp_stay_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clamp_stay_dates(Tables(spark, tables_dir).admission)


def run_stay_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stay_length_distribution(Tables(spark, tables_dir).admission)


def run_length_of_stay_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return length_of_stay_by_department(t.admission, t.patient)


def run_first_admission_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_admission_per_patient(Tables(spark, tables_dir).admission)


def run_current_inpatients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_inpatients(Tables(spark, tables_dir).admission)


def run_overlapping_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlapping_stays(Tables(spark, tables_dir).admission)


def run_room_over_capacity_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return room_over_capacity_days(Tables(spark, tables_dir).admission)


def run_room_occupancy_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return room_occupancy_daily(t.admission, t.room)


def readmissions_30_day(admission: DataFrame, patient: DataFrame, days: int = 30) -> DataFrame:
    """Readmissions per cleaned patient department and month of discharge.

    Among valid current stays, a stay counts as readmitted when another stay of the
    same patient is admitted on or after its discharge and at most ``days`` days
    later.  Admissions are first counted per (patient, day), so each discharge
    window meets at most ``days + 1`` admission days through a bucketed range join:
    the work stays linear even for a patient holding a large share of all stays.
    A zero-length stay does not count its own admission.
    Columns: department, month, discharges, readmissions, readmission_rate.
    """
    stays = valid_stays(admission.select("a_id", "updated_at", "p_id", "admission_date", "discharge_date"))
    windows = stays.select("a_id", "p_id", "dis", F.col("dis").alias("w_start"),
                           F.date_add("dis", days + 1).alias("w_end"),
                           (F.col("adm") == F.col("dis")).alias("zero_length"))
    admit_days = (stays.groupBy("p_id", F.col("adm").alias("next_adm"))
                  .agg(F.count(F.lit(1)).alias("admits"))
                  .withColumn("next_end", F.date_add("next_adm", 1)))
    own = F.when(F.col("zero_length") & (F.col("next_adm") == F.col("dis")), 1).otherwise(0)
    readmitted = (interval_join(windows, admit_days, ["p_id"], ("w_start", "w_end"), ("next_adm", "next_end"))
                  .where(F.col("admits") - own >= 1).select("a_id").distinct()
                  .withColumn("readmitted", F.lit(1)))
    return (stays.select("a_id", "p_id", "dis").join(readmitted, "a_id", "left")
            .join(patient_departments(patient), "p_id")
            .groupBy("department", F.trunc("dis", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("discharges"),
                 F.coalesce(F.sum("readmitted"), F.lit(0)).cast("bigint").alias("readmissions"))
            .withColumn("readmission_rate", F.col("readmissions") / F.col("discharges")))


READMISSIONS_30_DAY_SQL = f"""
WITH s AS {SQL_VALID_STAYS},
r AS (SELECT DISTINCT a.a_id FROM s a JOIN s b ON a.p_id = b.p_id AND b.a_id <> a.a_id
      AND b.adm >= a.dis AND b.adm <= a.dis + 30)
SELECT {SQL_CLEAN.format(c='p.department')} AS department, date_trunc('month', s.dis)::DATE AS month,
       count(*)::BIGINT AS discharges, count(r.a_id)::BIGINT AS readmissions,
       (count(r.a_id) / count(*))::DOUBLE AS readmission_rate
FROM s LEFT JOIN r ON r.a_id = s.a_id JOIN patient p ON p.p_id = s.p_id
WHERE {SQL_CLEAN.format(c='p.department')} IS NOT NULL GROUP BY ALL
"""


def run_readmissions_30_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return readmissions_30_day(t.admission, t.patient)
