"""Seeded random draws and gap-free numbering over lab tests and prescriptions.

Draws depend only on the seed and the rows' own values (see
``wardflow.functions.seeded``), never on partitioning, so a rerun or a retried
task reproduces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.numbering import with_row_number
from wardflow.operators.sampling import keep_random_per_group, sample_rows, with_shuffled_id
from wardflow.plans.common import distinct_tests, sql_hash
from wardflow.sources.tables import Tables

SEED = 42


def random_test_per_patient(labtest: DataFrame, seed: int = SEED) -> DataFrame:
    """One uniformly chosen test per patient (copies of a test count once)."""
    tests = distinct_tests(labtest.select("p_id", "t_id"))
    return keep_random_per_group(tests, ["p_id"], 1, ["t_id"], seed, "test_per_patient")


RANDOM_TEST_PER_PATIENT_SQL = f"""
SELECT p_id, t_id FROM (SELECT DISTINCT p_id, t_id FROM labtest) t
QUALIFY row_number() OVER (PARTITION BY p_id ORDER BY {sql_hash('test_per_patient', 't_id')}, t_id) = 1
"""


def tests_capped_per_doctor(labtest: DataFrame, cap: int = 5, seed: int = SEED) -> DataFrame:
    """At most ``cap`` uniformly chosen tests per ordering doctor; the rest are dropped.

    The top-``cap`` filter runs inside each map task before the shuffle, so the
    shared on-call account's huge share of tests never reaches one reducer.
    """
    tests = distinct_tests(labtest.where(F.col("d_id").isNotNull()).select("d_id", "t_id", "p_id"))
    return keep_random_per_group(tests, ["d_id"], cap, ["t_id"], seed, "tests_per_doctor")


TESTS_CAPPED_PER_DOCTOR_SQL = f"""
SELECT d_id, t_id, p_id FROM (SELECT DISTINCT d_id, t_id, p_id FROM labtest WHERE d_id IS NOT NULL) t
QUALIFY row_number() OVER (PARTITION BY d_id ORDER BY {sql_hash('tests_per_doctor', 't_id')}, t_id) <= 5
"""


def dense_surrogate_keys(labtest: DataFrame) -> DataFrame:
    """row_id 1..N over distinct t_id, in t_id order, numbered slice by slice."""
    return with_row_number(labtest.select("t_id").distinct(), ["t_id"], "row_id")


DENSE_SURROGATE_KEYS_SQL = """
SELECT t_id, row_number() OVER (ORDER BY t_id) AS row_id FROM (SELECT DISTINCT t_id FROM labtest) t
"""


def shuffled_surrogate_keys(labtest: DataFrame, seed: int = SEED) -> DataFrame:
    """row_id 1..N over distinct t_id in a seeded uniformly random order."""
    return with_shuffled_id(labtest.select("t_id").distinct(), ["t_id"], seed, "shuffled_keys", "row_id")


SHUFFLED_SURROGATE_KEYS_SQL = f"""
SELECT t_id, row_number() OVER (ORDER BY {sql_hash('shuffled_keys', 't_id')}, t_id) AS row_id
FROM (SELECT DISTINCT t_id FROM labtest) t
"""


def random_sample_tests(labtest: DataFrame, n: int = 500, seed: int = SEED) -> DataFrame:
    """Exactly min(n, N) distinct tests, every subset of that size equally likely."""
    tests = distinct_tests(labtest.select("t_id", "p_id", "d_id", "l_id", "test_date", "result"))
    return sample_rows(tests, n, ["t_id"], seed, "sample_tests")


RANDOM_SAMPLE_TESTS_SQL = f"""
SELECT t_id, p_id, d_id, l_id, test_date, result
FROM (SELECT DISTINCT t_id, p_id, d_id, l_id, test_date, result FROM labtest) t
ORDER BY {sql_hash('sample_tests', 't_id')}, t_id LIMIT 500
"""


MOST_BROADCAST = 100_000  # rows of a page


def prescription_page(prescription: DataFrame, offset: int = 0, size: int = 500) -> DataFrame:
    """Rows ``offset+1 .. offset+size`` of the prescriptions in r_id order, with position.

    Only the keys are numbered, slice by slice, so a page costs the same however deep it
    lies; the page's rows are then fetched by their keys.
    """
    cols = ["r_id", "p_id", "d_id", "quantity", "price"]
    numbered = with_row_number(prescription.select("r_id"), ["r_id"], "position")
    page = numbered.where(F.col("position").between(offset + 1, offset + size))
    return (prescription.join(F.broadcast(page) if size <= MOST_BROADCAST else page, "r_id")
            .select("position", *cols))


PRESCRIPTION_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY r_id) AS position, r_id, p_id, d_id, quantity, price
FROM prescription QUALIFY position <= 500
"""


def run_random_test_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return random_test_per_patient(Tables(spark, tables_dir).labtest)


def run_tests_capped_per_doctor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tests_capped_per_doctor(Tables(spark, tables_dir).labtest)


def run_dense_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dense_surrogate_keys(Tables(spark, tables_dir).labtest)


def run_shuffled_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shuffled_surrogate_keys(Tables(spark, tables_dir).labtest)


def run_random_sample_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return random_sample_tests(Tables(spark, tables_dir).labtest)


def run_prescription_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prescription_page(Tables(spark, tables_dir).prescription)
