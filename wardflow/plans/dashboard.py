"""The management dashboard: five result sets over lab tests, drugs, notes and stays.

* ``department_test_results`` - positive and negative tests per patient department
* ``drug_distribution``       - drug mix with whole-number shares and chart labels
* ``recent_notes_tagged``     - the ten latest visit notes with visit-type tags
* ``visit_type_counts``       - notes per note text
* ``admissions_by_period``    - current stays per period label of the admission month

``dashboard_refresh`` rebuilds all five as warehouse tables in one run and returns
them as one long table of (result_set, label, measure, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.dates import parse_iso_date, period_label
from wardflow.functions.text import keyword_tags
from wardflow.operators.quality import union_all
from wardflow.operators.relational import value_counts, with_share
from wardflow.plans.common import (SQL_CLEAN, SQL_CURRENT_STAYS, SQL_ISO_DATE, current_stays,
                                   distinct_notes, patient_departments)
from wardflow.sources.tables import Tables
from wardflow.sources.warehouse import Warehouse

RESULTS = ("Positive", "Negative")

# Visit-type phrases found in notes and the tag each one gives, in tag order.
VISIT_TAGS = (("general consultation", "General Consultation"),
              ("routine checkup", "Routine Checkup"),
              ("emergency visit", "Emergency Visit"))


def department_test_results(labtest: DataFrame, patient: DataFrame) -> DataFrame:
    """Positive and negative lab tests per cleaned patient department, with percents.

    Tests count once per t_id; only results exactly 'Positive' or 'Negative' count.
    Copies of a test share its p_id, so the tests are shuffled once by p_id: the
    de-duplication and the patient join both use that one partitioning, and the
    department totals are combined map-side before the final, tiny shuffle.
    """
    tests = (labtest.where(F.col("result").isin(*RESULTS))
             .select("p_id", "t_id", "result")
             .repartition("p_id")
             .distinct())
    counts = (tests.join(patient_departments(patient), "p_id")
              .groupBy("department")
              .agg(F.count_if(F.col("result") == "Positive").alias("positive"),
                   F.count_if(F.col("result") == "Negative").alias("negative")))
    total = F.col("positive") + F.col("negative")
    return counts.select(
        "department", F.col("positive").cast("bigint"), F.col("negative").cast("bigint"),
        F.round(F.col("positive") * 100.0 / total, 1).alias("positive_pct"),
        F.round(F.col("negative") * 100.0 / total, 1).alias("negative_pct"))


DEPARTMENT_TEST_RESULTS_SQL = f"""
WITH t AS (SELECT DISTINCT t_id, p_id, result FROM labtest WHERE result IN ('Positive', 'Negative')),
d AS (SELECT {SQL_CLEAN.format(c='p.department')} AS department, t.result
      FROM t JOIN patient p ON t.p_id = p.p_id),
c AS (SELECT department,
             count(*) FILTER (WHERE result = 'Positive') AS positive,
             count(*) FILTER (WHERE result = 'Negative') AS negative
      FROM d WHERE department IS NOT NULL GROUP BY department)
SELECT department, positive::BIGINT AS positive, negative::BIGINT AS negative,
       round(positive * 100.0 / (positive + negative), 1)::DOUBLE AS positive_pct,
       round(negative * 100.0 / (positive + negative), 1)::DOUBLE AS negative_pct
FROM c
"""


def drug_distribution(drug: DataFrame) -> DataFrame:
    """Drug records per drug name (exactly as stored), truncated share and chart label."""
    counts = with_share(value_counts(drug, "drug_name"), "n", "share")
    return counts.select(
        "drug_name", F.col("n").cast("bigint"),
        F.floor("share").cast("int").alias("pct"),
        F.format_string("%s (%d)", F.col("drug_name"), F.col("n")).alias("label"))


DRUG_DISTRIBUTION_SQL = """
WITH c AS (SELECT drug_name, count(*) AS n FROM drug WHERE drug_name IS NOT NULL GROUP BY drug_name)
SELECT drug_name, n::BIGINT AS n,
       floor(n * 100 / (SELECT sum(n) FROM c))::INTEGER AS pct,
       drug_name || ' (' || n || ')' AS label
FROM c
"""


def recent_notes_tagged(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest notes (date descending, nulls last, then ph_id) with visit tags.

    Only the narrow sort keys (ph_id, note_date) are de-duplicated and ranked; the
    full rows, whose note text can be long, are fetched for the ``k`` winners alone
    (a broadcast of at most ``k`` keys).
    """
    order = [F.col("note_date").desc_nulls_last(), F.col("ph_id")]
    winners = history.select("ph_id", "note_date").distinct().orderBy(*order).limit(k)
    top = distinct_notes(history.join(F.broadcast(winners.select("ph_id")), "ph_id", "left_semi"))
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "ph_id", "p_id", "d_id", "n_id", "note_date",
                      "note", keyword_tags("note", VISIT_TAGS).alias("tags"))


RECENT_NOTES_TAGGED_SQL = """
WITH h AS (SELECT DISTINCT * FROM history),
top AS (SELECT * FROM h ORDER BY note_date DESC NULLS LAST, ph_id LIMIT 10)
SELECT (row_number() OVER (ORDER BY note_date DESC NULLS LAST, ph_id))::INTEGER AS rank,
       ph_id, p_id, d_id, n_id, note_date, note,
       concat_ws(' ',
           CASE WHEN contains(lower(note), 'general consultation') THEN 'General Consultation' END,
           CASE WHEN contains(lower(note), 'routine checkup') THEN 'Routine Checkup' END,
           CASE WHEN contains(lower(note), 'emergency visit') THEN 'Emergency Visit' END) AS tags
FROM top
"""


def visit_type_counts(history: DataFrame) -> DataFrame:
    """Notes per note text, exactly as stored; null notes are ignored.

    Notes are de-duplicated on ph_id first (an even shuffle), then counted per text
    with a map-side combine, so a text held by a third of all notes is no hot spot.
    """
    return value_counts(distinct_notes(history.select("ph_id", "note")), "note")


VISIT_TYPE_COUNTS_SQL = """
SELECT note, count(DISTINCT ph_id)::BIGINT AS n FROM history WHERE note IS NOT NULL GROUP BY note
"""


def admissions_by_period(admission: DataFrame, calendar: bool = False) -> DataFrame:
    """Current stays per period label of the admission month, ranked by label."""
    stays = current_stays(admission.select("a_id", "updated_at", "admission_date"))
    counts = value_counts(
        stays.select(period_label(parse_iso_date("admission_date"), calendar).alias("period")), "period")
    return counts.select("period", F.col("n").cast("bigint"),
                         F.row_number().over(Window.orderBy("period")).cast("int").alias("rank"))


ADMISSIONS_BY_PERIOD_SQL = f"""
WITH s AS (SELECT {SQL_ISO_DATE.format(c='admission_date')} AS d FROM {SQL_CURRENT_STAYS} x),
p AS (SELECT CASE WHEN month(d) = 1 THEN '2025-1' WHEN month(d) = 2 THEN '2025-2' ELSE '2025-3' END AS period
      FROM s WHERE d IS NOT NULL)
SELECT period, count(*)::BIGINT AS n, (row_number() OVER (ORDER BY period))::INTEGER AS rank
FROM p GROUP BY period
"""


def _long(df: DataFrame, result_set: str, label: str, measures: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
             for m in measures]
    return df.select(F.lit(result_set).alias("result_set"), F.col(label).cast("string").alias("label"),
                     F.inline(F.array(*pairs)))


def dashboard_long(results: dict[str, DataFrame]) -> DataFrame:
    """The five result sets as one table of (result_set, label, measure, value)."""
    return union_all([
        _long(results["department_test_results"], "department_test_results", "department",
              ["positive", "negative", "positive_pct", "negative_pct"]),
        _long(results["drug_distribution"], "drug_distribution", "drug_name", ["n", "pct"]),
        _long(results["recent_notes_tagged"], "recent_notes_tagged", "rank", ["ph_id"]),
        _long(results["visit_type_counts"], "visit_type_counts", "note", ["n"]),
        _long(results["admissions_by_period"], "admissions_by_period", "period", ["n"]),
    ])


def dashboard_refresh(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Rebuild the five dashboard tables (each replaced whole) and return them in long form."""
    built = {
        "department_test_results": department_test_results(tables.labtest, tables.patient),
        "drug_distribution": drug_distribution(tables.drug),
        "recent_notes_tagged": recent_notes_tagged(tables.history),
        "visit_type_counts": visit_type_counts(tables.history),
        "admissions_by_period": admissions_by_period(tables.admission),
    }
    return dashboard_long(warehouse.replace_all(built))


DASHBOARD_REFRESH_SQL = f"""
SELECT 'department_test_results' AS result_set, department AS label, m.measure, m.value
FROM ({DEPARTMENT_TEST_RESULTS_SQL}) d,
     (SELECT unnest([{{'measure': 'positive', 'value': positive::DOUBLE}},
                     {{'measure': 'negative', 'value': negative::DOUBLE}},
                     {{'measure': 'positive_pct', 'value': positive_pct}},
                     {{'measure': 'negative_pct', 'value': negative_pct}}], recursive := true)) m
UNION ALL
SELECT 'drug_distribution', drug_name, 'n', n::DOUBLE FROM ({DRUG_DISTRIBUTION_SQL})
UNION ALL
SELECT 'drug_distribution', drug_name, 'pct', pct::DOUBLE FROM ({DRUG_DISTRIBUTION_SQL})
UNION ALL
SELECT 'recent_notes_tagged', rank::VARCHAR, 'ph_id', ph_id::DOUBLE FROM ({RECENT_NOTES_TAGGED_SQL})
UNION ALL
SELECT 'visit_type_counts', note, 'n', n::DOUBLE FROM ({VISIT_TYPE_COUNTS_SQL})
UNION ALL
SELECT 'admissions_by_period', period, 'n', n::DOUBLE FROM ({ADMISSIONS_BY_PERIOD_SQL})
"""


def run_department_test_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return department_test_results(t.labtest, t.patient)


def run_drug_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drug_distribution(Tables(spark, tables_dir).drug)


def run_recent_notes_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_notes_tagged(Tables(spark, tables_dir).history)


def run_visit_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_type_counts(Tables(spark, tables_dir).history)


def run_admissions_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return admissions_by_period(Tables(spark, tables_dir).admission)


def run_dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return dashboard_refresh(Tables(spark, tables_dir), Warehouse(spark, out_dir, "dashboard"))
