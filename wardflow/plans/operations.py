"""Operational reports: test positivity, staff workload, monthly KPIs, patient summaries.

Each report de-duplicates its facts on their own keys first (an even shuffle, no
matter how skewed departments or accounts are), then aggregates by the report's
keys with a map-side combine, and only then joins the small per-key results to
the dimension rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.dates import PERIOD_END, PERIOD_START, parse_iso_date
from wardflow.functions.text import clean_text
from wardflow.operators.relational import dealt
from wardflow.plans.common import (SQL_CLEAN, SQL_CURRENT_STAYS, SQL_ISO_DATE, current_stays,
                                   patient_departments)
from wardflow.sources.tables import Tables



def positive_rate_by_test(labtest: DataFrame, test_catalog: DataFrame) -> DataFrame:
    """Per catalog test with lab tests: tests, positives, negatives and positive rate."""
    per_test = (labtest.select("t_id", "l_id", "result").distinct()
                .groupBy("l_id")
                .agg(F.count(F.lit(1)).alias("tests"),
                     F.count_if(F.col("result") == "Positive").alias("positive"),
                     F.count_if(F.col("result") == "Negative").alias("negative")))
    decided = F.col("positive") + F.col("negative")
    return (per_test.join(test_catalog.select("l_id", "test_name"), "l_id")
            .select("l_id", "test_name", "tests", "positive", "negative",
                    F.when(decided > 0, F.col("positive") / decided).alias("positive_rate")))


POSITIVE_RATE_BY_TEST_SQL = """
WITH t AS (SELECT DISTINCT t_id, l_id, result FROM labtest),
c AS (SELECT l_id, count(*) AS tests,
             count(*) FILTER (WHERE result = 'Positive') AS positive,
             count(*) FILTER (WHERE result = 'Negative') AS negative
      FROM t GROUP BY l_id)
SELECT c.l_id, tc.test_name, tests::BIGINT AS tests, positive::BIGINT AS positive,
       negative::BIGINT AS negative,
       CASE WHEN positive + negative > 0 THEN positive / (positive + negative) END::DOUBLE AS positive_rate
FROM c JOIN test_catalog tc ON c.l_id = tc.l_id
"""


def _count_by(df: DataFrame, key: str, out: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def _attach(base: DataFrame, key: str, parts: list[DataFrame], counts: list[str]) -> DataFrame:
    out = base
    for part in parts:
        out = out.join(part, key, "left")
    return out.fillna(0, subset=counts)


def doctor_workload(doctor: DataFrame, labtest: DataFrame, prescription: DataFrame,
                    admission: DataFrame, history: DataFrame) -> DataFrame:
    """Per doctor row: tests ordered, distinct patients tested, prescriptions, current
    admissions and notes.  Facts with a null or unknown doctor count nowhere."""
    # one shuffle by (d_id, p_id) serves the de-duplication and the per-pair count;
    # per-doctor totals then combine map-side, so the on-call account is no hot spot
    per_pair = (labtest.where(F.col("d_id").isNotNull()).select("t_id", "d_id", "p_id")
                .repartition("d_id", "p_id").distinct()
                .groupBy("d_id", "p_id").agg(F.count(F.lit(1)).alias("n")))
    parts = [
        per_pair.groupBy("d_id").agg(F.sum("n").alias("tests"), F.count(F.lit(1)).alias("patients")),
        _count_by(prescription.select("d_id"), "d_id", "prescriptions"),
        _count_by(current_stays(admission.select("a_id", "updated_at", "d_id")), "d_id", "admissions"),
        _count_by(history.select("ph_id", "d_id").distinct(), "d_id", "notes"),
    ]
    counts = ["tests", "patients", "prescriptions", "admissions", "notes"]
    base = doctor.select("d_id", clean_text("department").alias("department"))
    return _attach(base, "d_id", parts, counts).select("d_id", "department", *counts)


DOCTOR_WORKLOAD_SQL = f"""
WITH t AS (SELECT DISTINCT t_id, d_id, p_id FROM labtest WHERE d_id IS NOT NULL),
ct AS (SELECT d_id, count(*) AS tests, count(DISTINCT p_id) AS patients FROM t GROUP BY d_id),
cr AS (SELECT d_id, count(*) AS n FROM prescription GROUP BY d_id),
ca AS (SELECT d_id, count(*) AS n FROM {SQL_CURRENT_STAYS} s GROUP BY d_id),
cn AS (SELECT d_id, count(DISTINCT ph_id) AS n FROM history GROUP BY d_id)
SELECT d.d_id, {SQL_CLEAN.format(c='d.department')} AS department,
       coalesce(ct.tests, 0)::BIGINT AS tests, coalesce(ct.patients, 0)::BIGINT AS patients,
       coalesce(cr.n, 0)::BIGINT AS prescriptions, coalesce(ca.n, 0)::BIGINT AS admissions,
       coalesce(cn.n, 0)::BIGINT AS notes
FROM doctor d LEFT JOIN ct ON ct.d_id = d.d_id LEFT JOIN cr ON cr.d_id = d.d_id
LEFT JOIN ca ON ca.d_id = d.d_id LEFT JOIN cn ON cn.d_id = d.d_id
"""


def nurse_workload(nurse: DataFrame, admission: DataFrame, history: DataFrame) -> DataFrame:
    """Per nurse row: current admissions, notes and distinct patients across both."""
    stays = current_stays(admission.select("a_id", "updated_at", "n_id", "p_id")).where(
        F.col("n_id").isNotNull())
    notes = history.where(F.col("n_id").isNotNull()).select("ph_id", "n_id", "p_id").distinct()
    patients = stays.select("n_id", "p_id").unionByName(notes.select("n_id", "p_id")).distinct()
    parts = [_count_by(stays, "n_id", "admissions"), _count_by(notes, "n_id", "notes"),
             _count_by(patients, "n_id", "patients")]
    counts = ["admissions", "notes", "patients"]
    base = nurse.select("n_id", clean_text("department").alias("department"))
    return _attach(base, "n_id", parts, counts).select("n_id", "department", *counts)


NURSE_WORKLOAD_SQL = f"""
WITH s AS (SELECT n_id, p_id FROM {SQL_CURRENT_STAYS} x WHERE n_id IS NOT NULL),
h AS (SELECT DISTINCT ph_id, n_id, p_id FROM history WHERE n_id IS NOT NULL),
ca AS (SELECT n_id, count(*) AS n FROM s GROUP BY n_id),
cn AS (SELECT n_id, count(*) AS n FROM h GROUP BY n_id),
cp AS (SELECT n_id, count(DISTINCT p_id) AS n
       FROM (SELECT n_id, p_id FROM s UNION ALL SELECT n_id, p_id FROM h) u GROUP BY n_id)
SELECT r.n_id, {SQL_CLEAN.format(c='r.department')} AS department,
       coalesce(ca.n, 0)::BIGINT AS admissions, coalesce(cn.n, 0)::BIGINT AS notes,
       coalesce(cp.n, 0)::BIGINT AS patients
FROM nurse r LEFT JOIN ca ON ca.n_id = r.n_id LEFT JOIN cn ON cn.n_id = r.n_id
LEFT JOIN cp ON cp.n_id = r.n_id
"""


def monthly_department_kpis(labtest: DataFrame, admission: DataFrame, history: DataFrame,
                            patient: DataFrame, start: dt.date = PERIOD_START,
                            end: dt.date = PERIOD_END) -> DataFrame:
    """Per cleaned patient department and month of the period: tests, positives,
    current admissions and notes.  The three facts are stacked into one table first,
    so the patient join and the aggregation each run once."""
    in_period = F.col("day").between(F.lit(start), F.lit(end))
    zero = F.lit(0)
    tests = (labtest.select("t_id", "p_id", "test_date", "result").distinct()
             .select("p_id", F.col("test_date").alias("day"), F.lit(1).alias("t"),
                     F.when(F.col("result") == "Positive", 1).otherwise(0).alias("pos"),
                     zero.alias("a"), zero.alias("nt")))
    stays = (current_stays(admission.select("a_id", "updated_at", "p_id", "admission_date"))
             .select("p_id", parse_iso_date("admission_date").alias("day"), zero.alias("t"),
                     zero.alias("pos"), F.lit(1).alias("a"), zero.alias("nt")))
    notes = (history.select("ph_id", "p_id", "note_date").distinct()
             .select("p_id", F.col("note_date").alias("day"), zero.alias("t"), zero.alias("pos"),
                     zero.alias("a"), F.lit(1).alias("nt")))
    facts = tests.unionByName(stays).unionByName(notes).where(in_period)
    return (facts.join(patient_departments(patient), "p_id")
            .groupBy("department", F.trunc("day", "month").alias("month"))
            .agg(F.sum("t").cast("bigint").alias("tests"), F.sum("pos").cast("bigint").alias("positives"),
                 F.sum("a").cast("bigint").alias("admissions"), F.sum("nt").cast("bigint").alias("notes")))


MONTHLY_DEPARTMENT_KPIS_SQL = f"""
WITH f AS (
  SELECT p_id, test_date AS day, 1 AS t, CASE WHEN result = 'Positive' THEN 1 ELSE 0 END AS pos, 0 AS a, 0 AS nt
  FROM (SELECT DISTINCT t_id, p_id, test_date, result FROM labtest) x
  UNION ALL
  SELECT p_id, {SQL_ISO_DATE.format(c='admission_date')}, 0, 0, 1, 0 FROM {SQL_CURRENT_STAYS} s
  UNION ALL
  SELECT p_id, note_date, 0, 0, 0, 1 FROM (SELECT DISTINCT ph_id, p_id, note_date FROM history) h),
p AS (SELECT p_id, {SQL_CLEAN.format(c='department')} AS department FROM patient)
SELECT p.department, date_trunc('month', f.day)::DATE AS month, sum(t)::BIGINT AS tests,
       sum(pos)::BIGINT AS positives, sum(a)::BIGINT AS admissions, sum(nt)::BIGINT AS notes
FROM f JOIN p ON f.p_id = p.p_id
WHERE p.department IS NOT NULL AND f.day BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
GROUP BY ALL
"""


def patient_journey(patient: DataFrame, labtest: DataFrame, prescription: DataFrame,
                    drug: DataFrame, admission: DataFrame, history: DataFrame) -> DataFrame:
    """One summary row per patient row across all five facts.

    The facts are stacked into one narrow table keyed by p_id and aggregated in a
    single pass, then joined once to the patient rows.  Each fact is first dealt over
    tasks in proportion to its rows: a task holds a count for every patient it meets, and
    one part of a file of short rows can name millions of them.
    """
    none_date = F.lit(None).cast("date")
    zero = F.lit(0)

    def part(df, tests=zero, pos=zero, tdate=none_date, pdate=none_date, rx=zero, dr=zero,
             adm=zero, adate=none_date, notes=zero):
        return df.select("p_id", tests.alias("tests"), pos.alias("positives"),
                         tdate.alias("test_date"), pdate.alias("positive_date"),
                         rx.alias("rx"), dr.alias("dr"), adm.alias("adm"),
                         adate.alias("adm_date"), notes.alias("notes"))

    positive = F.col("result") == "Positive"
    facts = (part(dealt(labtest.select("t_id", "p_id", "test_date", "result"), "t_id").distinct(),
                  tests=F.lit(1), pos=F.when(positive, 1).otherwise(0), tdate=F.col("test_date"),
                  pdate=F.when(positive, F.col("test_date")))
             .unionByName(part(dealt(prescription.select("p_id"), "p_id"), rx=F.lit(1)))
             .unionByName(part(dealt(drug.select("p_id"), "p_id"), dr=F.lit(1)))
             .unionByName(part(current_stays(dealt(admission.select("a_id", "updated_at", "p_id",
                                                                    "admission_date"), "a_id")),
                               adm=F.lit(1), adate=parse_iso_date("admission_date")))
             .unionByName(part(dealt(history.select("ph_id", "p_id"), "ph_id").distinct(), notes=F.lit(1))))
    per_patient = facts.groupBy("p_id").agg(
        F.sum("tests").cast("bigint").alias("tests"), F.sum("positives").cast("bigint").alias("positives"),
        F.min("test_date").alias("first_test_date"), F.min("positive_date").alias("first_positive_date"),
        F.sum("rx").cast("bigint").alias("prescriptions"), F.sum("dr").cast("bigint").alias("drugs"),
        F.sum("adm").cast("bigint").alias("admissions"), F.min("adm_date").alias("first_admission_date"),
        F.sum("notes").cast("bigint").alias("notes"))
    counts = ["tests", "positives", "prescriptions", "drugs", "admissions", "notes"]
    return (patient.select("p_id").join(per_patient, "p_id", "left").fillna(0, subset=counts)
            .select("p_id", "tests", "positives", "first_test_date", "first_positive_date",
                    "prescriptions", "drugs", "admissions", "first_admission_date", "notes"))


PATIENT_JOURNEY_SQL = f"""
WITH t AS (SELECT p_id, count(*) AS tests, count(*) FILTER (WHERE result = 'Positive') AS positives,
                  min(test_date) AS first_test_date,
                  min(test_date) FILTER (WHERE result = 'Positive') AS first_positive_date
           FROM (SELECT DISTINCT t_id, p_id, test_date, result FROM labtest) x GROUP BY p_id),
r AS (SELECT p_id, count(*) AS n FROM prescription GROUP BY p_id),
d AS (SELECT p_id, count(*) AS n FROM drug GROUP BY p_id),
a AS (SELECT p_id, count(*) AS n, min({SQL_ISO_DATE.format(c='admission_date')}) AS first_admission_date
      FROM {SQL_CURRENT_STAYS} s GROUP BY p_id),
h AS (SELECT p_id, count(DISTINCT ph_id) AS n FROM history GROUP BY p_id)
SELECT p.p_id, coalesce(t.tests, 0)::BIGINT AS tests, coalesce(t.positives, 0)::BIGINT AS positives,
       t.first_test_date, t.first_positive_date, coalesce(r.n, 0)::BIGINT AS prescriptions,
       coalesce(d.n, 0)::BIGINT AS drugs, coalesce(a.n, 0)::BIGINT AS admissions,
       a.first_admission_date, coalesce(h.n, 0)::BIGINT AS notes
FROM patient p LEFT JOIN t ON t.p_id = p.p_id LEFT JOIN r ON r.p_id = p.p_id
LEFT JOIN d ON d.p_id = p.p_id LEFT JOIN a ON a.p_id = p.p_id LEFT JOIN h ON h.p_id = p.p_id
"""


def prescription_totals_by_department(prescription: DataFrame, patient: DataFrame) -> DataFrame:
    """Per cleaned patient department: prescriptions, units and billed amount."""
    return (prescription.select("p_id", "quantity", "price")
            .join(patient_departments(patient), "p_id")
            .groupBy("department")
            .agg(F.count(F.lit(1)).alias("prescriptions"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("billed")))


PRESCRIPTION_TOTALS_BY_DEPARTMENT_SQL = f"""
SELECT {SQL_CLEAN.format(c='p.department')} AS department, count(*)::BIGINT AS prescriptions,
       coalesce(sum(r.quantity), 0)::BIGINT AS units, coalesce(sum(r.price), 0)::BIGINT AS billed
FROM prescription r JOIN patient p ON r.p_id = p.p_id
WHERE {SQL_CLEAN.format(c='p.department')} IS NOT NULL
GROUP BY 1
"""


def monthly_patients_tested_approx(labtest: DataFrame, patient: DataFrame,
                                   lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct patients tested per cleaned department and month.

    Each (department, month) keeps a mergeable HyperLogLog sketch of p_id, built
    map-side, so the shuffle carries sketches rather than patient ids and nothing
    has to be de-duplicated first.  With ``lg_config_k = 14`` the relative error is
    under 1% (standard error); small counts are held as exact coupon lists.
    """
    tests = (labtest.where(F.col("test_date").isNotNull()).select("p_id", "test_date")
             .join(patient_departments(patient), "p_id"))
    return (tests.groupBy("department", F.trunc("test_date", "month").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("p_id", lg_config_k)).cast("bigint")
                 .alias("patients")))


def lab_turnaround(labtest: DataFrame, patient: DataFrame, late_hours: int = 48) -> DataFrame:
    """Lab result turnaround per cleaned patient department and test month.

    Turnaround is the time from the start of the test day (00:00 UTC) to the
    result's arrival, in hours.  Per department and month: tests (once per t_id),
    approximate median and 90th percentile hours (mergeable quantile sketches, so a
    busy department is no hot spot), and the share of results arriving more than
    ``late_hours`` after the end of the test day.
    Columns: department, month, tests, p50_hours, p90_hours, late_share.
    """
    tests = (labtest.where(F.col("test_date").isNotNull() & F.col("received_at").isNotNull())
             .select("t_id", "p_id", "test_date", "received_at").distinct())
    # epoch arithmetic keeps the day start at 00:00 UTC whatever the session time zone
    hours = (F.unix_seconds("received_at") - F.unix_date("test_date").cast("bigint") * 86400) / 3600.0
    late = hours > (24 + late_hours)
    return (tests.join(patient_departments(patient), "p_id")
            .groupBy("department", F.trunc("test_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("tests"),
                 F.percentile_approx(hours, 0.5, 10000).alias("p50_hours"),
                 F.percentile_approx(hours, 0.9, 10000).alias("p90_hours"),
                 (F.count_if(late) / F.count(F.lit(1))).alias("late_share")))


def run_lab_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lab_turnaround(t.labtest, t.patient)


def run_positive_rate_by_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return positive_rate_by_test(t.labtest, t.test_catalog)


def run_doctor_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return doctor_workload(t.doctor, t.labtest, t.prescription, t.admission, t.history)


def run_nurse_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return nurse_workload(t.nurse, t.admission, t.history)


def run_monthly_department_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_department_kpis(t.labtest, t.admission, t.history, t.patient)


def run_patient_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return patient_journey(t.patient, t.labtest, t.prescription, t.drug, t.admission, t.history)


def run_prescription_totals_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prescription_totals_by_department(t.prescription, t.patient)


def run_monthly_patients_tested_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_patients_tested_approx(t.labtest, t.patient)
