"""Selections and lookups over lab tests, the test catalog, staff and the formulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.formulary import (DEFAULT_PRICE, PRICE_RULES, TREATABLE_TESTS,
                                          TREATMENTS, formulary_frame)
from wardflow.functions.text import clean_text, first_match, keyword_tags
from wardflow.plans.common import SQL_CLEAN, distinct_tests
from wardflow.plans.dashboard import VISIT_TAGS
from wardflow.sources.tables import Tables

LAB_COLUMNS = ["t_id", "p_id", "d_id", "l_id", "test_date", "result"]
SQL_TREATABLE = "(" + ", ".join("'" + n.replace("'", "''") + "'" for n in TREATABLE_TESTS) + ")"


def tests_with_result(labtest: DataFrame, result: str = "Positive") -> DataFrame:
    """Lab tests (once per t_id) whose result equals ``result`` exactly."""
    return distinct_tests(labtest.where(F.col("result") == result))


TESTS_WITH_RESULT_SQL = "SELECT DISTINCT * FROM labtest WHERE result = 'Positive'"


def treatable_positive_tests(labtest: DataFrame, test_catalog: DataFrame) -> DataFrame:
    """Positive tests of the five treatable catalog tests (names compared exactly)."""
    treatable = test_catalog.where(F.col("test_name").isin(*TREATABLE_TESTS)).select(
        "l_id", "loinc", "test_name")
    positives = distinct_tests(labtest.where(F.col("result") == "Positive")
                               .select("t_id", "p_id", "d_id", "l_id", "test_date"))
    return (positives.join(treatable, "l_id")
            .select("t_id", "p_id", "d_id", "l_id", "loinc", "test_name", "test_date"))


TREATABLE_POSITIVE_TESTS_SQL = f"""
SELECT DISTINCT t.t_id, t.p_id, t.d_id, t.l_id, c.loinc, c.test_name, t.test_date
FROM labtest t JOIN test_catalog c ON t.l_id = c.l_id
WHERE t.result = 'Positive' AND c.test_name IN {SQL_TREATABLE}
"""


def labtest_with_patient(labtest: DataFrame, patient: DataFrame) -> DataFrame:
    """Every lab test (once per t_id) with its patient's attributes, null for orphans."""
    return (distinct_tests(labtest.select(*LAB_COLUMNS))
            .join(patient.select("p_id", "name", "age", "gender", "department"), "p_id", "left")
            .select(*LAB_COLUMNS, "name", "age", "gender", "department"))


LABTEST_WITH_PATIENT_SQL = """
SELECT t.t_id, t.p_id, t.d_id, t.l_id, t.test_date, t.result, p.name, p.age, p.gender, p.department
FROM (SELECT DISTINCT t_id, p_id, d_id, l_id, test_date, result FROM labtest) t
LEFT JOIN patient p ON t.p_id = p.p_id
"""


def labtest_enriched(labtest: DataFrame, test_catalog: DataFrame, doctor: DataFrame) -> DataFrame:
    """Lab tests with their catalog test and ordering doctor; cleaned departments."""
    tests = test_catalog.select("l_id", "test_name", "loinc",
                                clean_text("department").alias("test_department"))
    doctors = doctor.select("d_id", clean_text("department").alias("doctor_department"))
    return (distinct_tests(labtest.select(*LAB_COLUMNS)).join(tests, "l_id").join(doctors, "d_id")
            .select("t_id", "p_id", "d_id", "l_id", "test_name", "loinc", "test_department",
                    "doctor_department", "test_date", "result"))


LABTEST_ENRICHED_SQL = f"""
SELECT t.t_id, t.p_id, t.d_id, t.l_id, c.test_name, c.loinc,
       {SQL_CLEAN.format(c='c.department')} AS test_department,
       {SQL_CLEAN.format(c='d.department')} AS doctor_department, t.test_date, t.result
FROM (SELECT DISTINCT t_id, p_id, d_id, l_id, test_date, result FROM labtest) t
JOIN test_catalog c ON t.l_id = c.l_id JOIN doctor d ON t.d_id = d.d_id
"""


def _department_counts(df: DataFrame, out: str) -> DataFrame:
    return (df.select(clean_text("department").alias("department"))
            .where(F.col("department").isNotNull())
            .groupBy("department").agg(F.count(F.lit(1)).alias(out)))


def doctor_nurse_pairs(doctor: DataFrame, nurse: DataFrame) -> DataFrame:
    """Size of the same-department doctor-by-nurse pairing, per cleaned department.

    The pairing is sized from per-department counts (doctors x nurses) rather than
    produced, so a department with many staff costs nothing extra.
    """
    counts = (_department_counts(doctor, "doctors")
              .join(_department_counts(nurse, "nurses"), "department", "full")
              .fillna(0, subset=["doctors", "nurses"]))
    return counts.select("department", "doctors", "nurses",
                         (F.col("doctors") * F.col("nurses")).alias("pairs"))


DOCTOR_NURSE_PAIRS_SQL = f"""
WITH d AS (SELECT {SQL_CLEAN.format(c='department')} AS department, count(*) AS n FROM doctor
           WHERE department IS NOT NULL GROUP BY 1),
r AS (SELECT {SQL_CLEAN.format(c='department')} AS department, count(*) AS n FROM nurse
      WHERE department IS NOT NULL GROUP BY 1)
SELECT coalesce(d.department, r.department) AS department, coalesce(d.n, 0)::BIGINT AS doctors,
       coalesce(r.n, 0)::BIGINT AS nurses, (coalesce(d.n, 0) * coalesce(r.n, 0))::BIGINT AS pairs
FROM d FULL JOIN r ON d.department = r.department
"""


def department_candidate_counts(patient: DataFrame, doctor: DataFrame,
                                test_catalog: DataFrame) -> DataFrame:
    """Per cleaned department: patients, doctors, tests and their product, the number
    of (patient, doctor, test) combinations lab tests are drawn from."""
    counts = (_department_counts(patient, "patients")
              .join(_department_counts(doctor, "doctors"), "department", "full")
              .join(_department_counts(test_catalog, "tests"), "department", "full")
              .fillna(0, subset=["patients", "doctors", "tests"]))
    return counts.select("department", "patients", "doctors", "tests",
                         (F.col("patients") * F.col("doctors") * F.col("tests")).alias("candidates"))


DEPARTMENT_CANDIDATE_COUNTS_SQL = f"""
WITH p AS (SELECT {SQL_CLEAN.format(c='department')} AS department, count(*) AS n FROM patient
           WHERE department IS NOT NULL GROUP BY 1),
d AS (SELECT {SQL_CLEAN.format(c='department')} AS department, count(*) AS n FROM doctor
      WHERE department IS NOT NULL GROUP BY 1),
c AS (SELECT {SQL_CLEAN.format(c='department')} AS department, count(*) AS n FROM test_catalog
      WHERE department IS NOT NULL GROUP BY 1),
k AS (SELECT department FROM p UNION SELECT department FROM d UNION SELECT department FROM c)
SELECT k.department, coalesce(p.n, 0)::BIGINT AS patients, coalesce(d.n, 0)::BIGINT AS doctors,
       coalesce(c.n, 0)::BIGINT AS tests,
       (coalesce(p.n, 0) * coalesce(d.n, 0) * coalesce(c.n, 0))::BIGINT AS candidates
FROM k LEFT JOIN p ON p.department = k.department LEFT JOIN d ON d.department = k.department
LEFT JOIN c ON c.department = k.department
"""


def test_price(test_name) -> object:
    """Prescription price of a test: the first price rule found in its name, else the default."""
    return first_match(test_name, PRICE_RULES, DEFAULT_PRICE).cast("int")


def price_by_test_name(test_catalog: DataFrame) -> DataFrame:
    """Every catalog test with its price by the first matching name rule."""
    return test_catalog.select("l_id", "test_name", test_price("test_name").alias("price"))


PRICE_BY_TEST_NAME_SQL = """
SELECT l_id, test_name,
       (CASE WHEN contains(lower(test_name), 'hiv') THEN 120
             WHEN contains(lower(test_name), 'hepatitis b') THEN 120
             WHEN contains(lower(test_name), 'influenza') THEN 95
             WHEN contains(lower(test_name), 'amphetamines') THEN 70
             WHEN contains(lower(test_name), 'ethanol') THEN 110 ELSE 50 END)::INTEGER AS price
FROM test_catalog
"""


def drug_code_lookup(test_catalog: DataFrame) -> DataFrame:
    """Every catalog test with its drug name and NDC code by exact name, else nulls.

    The formulary is a fixed five-row table, so it is broadcast.
    """
    formulary = F.broadcast(formulary_frame(test_catalog.sparkSession))
    return (test_catalog.select("l_id", "loinc", "test_name")
            .join(formulary, "test_name", "left")
            .select("l_id", "loinc", "drug_name", "ndc_code"))


def _formulary_values_sql() -> str:
    rows = ", ".join(f"('{n}', '{d}', '{c}')" for n, (d, c) in zip(TREATABLE_TESTS, TREATMENTS))
    return f"(VALUES {rows}) f(test_name, drug_name, ndc_code)"


DRUG_CODE_LOOKUP_SQL = f"""
SELECT c.l_id, c.loinc, f.drug_name, f.ndc_code
FROM test_catalog c LEFT JOIN {_formulary_values_sql()} ON c.test_name = f.test_name
"""


def note_tags(history: DataFrame) -> DataFrame:
    """Every note (once per ph_id) with the visit types it mentions."""
    # tags before distinct: copies are told apart by short tags, and no note text is shuffled
    return history.select("ph_id", keyword_tags("note", VISIT_TAGS).alias("tags")).distinct()


NOTE_TAGS_SQL = """
SELECT DISTINCT ph_id, concat_ws(' ',
    CASE WHEN contains(lower(note), 'general consultation') THEN 'General Consultation' END,
    CASE WHEN contains(lower(note), 'routine checkup') THEN 'Routine Checkup' END,
    CASE WHEN contains(lower(note), 'emergency visit') THEN 'Emergency Visit' END) AS tags
FROM history
"""


def untreated_positive_tests(labtest: DataFrame, test_catalog: DataFrame, prescription: DataFrame,
                             drug: DataFrame) -> DataFrame:
    """Treatable positive tests whose patient has no prescription and no drug record."""
    treated = prescription.select("p_id").unionByName(drug.select("p_id"))
    return (treatable_positive_tests(labtest, test_catalog)
            .join(treated, "p_id", "left_anti")
            .select("t_id", "p_id", "l_id", "test_name", "test_date"))


UNTREATED_POSITIVE_TESTS_SQL = f"""
SELECT t_id, p_id, l_id, test_name, test_date FROM ({TREATABLE_POSITIVE_TESTS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM prescription r WHERE r.p_id = t.p_id)
  AND NOT EXISTS (SELECT 1 FROM drug d WHERE d.p_id = t.p_id)
"""


def run_tests_with_result(spark: SparkSession, tables_dir: str, result: str = "Positive") -> DataFrame:
    return tests_with_result(Tables(spark, tables_dir).labtest, result)


def run_treatable_positive_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return treatable_positive_tests(t.labtest, t.test_catalog)


def run_labtest_with_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return labtest_with_patient(t.labtest, t.patient)


def run_labtest_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return labtest_enriched(t.labtest, t.test_catalog, t.doctor)


def run_doctor_nurse_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return doctor_nurse_pairs(t.doctor, t.nurse)


def run_department_candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return department_candidate_counts(t.patient, t.doctor, t.test_catalog)


def run_price_by_test_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_by_test_name(Tables(spark, tables_dir).test_catalog)


def run_drug_code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drug_code_lookup(Tables(spark, tables_dir).test_catalog)


def run_note_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return note_tags(Tables(spark, tables_dir).history)


def run_untreated_positive_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return untreated_positive_tests(t.labtest, t.test_catalog, t.prescription, t.drug)
