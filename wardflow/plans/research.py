"""Extracts for research: lab tests without identities, and matched controls."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.formulary import TREATABLE_TESTS
from wardflow.functions.seeded import seeded_hash
from wardflow.functions.text import clean_text
from wardflow.operators.numbering import with_row_number
from wardflow.plans.common import distinct_tests
from wardflow.sources.tables import Tables

SECRET_CONF = "spark.wardflow.researchSecret"
INFLUENZA = next(name for name in TREATABLE_TESTS if name.startswith("Influenza"))
_HALF = (1 << 32) - 1
_TRAITS = ["age_band", "gender", "department"]


def pseudonym(key: Column, secret: str, rounds: int = 4) -> Column:
    """A bigint that stands for ``key`` and can't be traced back without ``secret``.

    A Feistel network over the two halves of the key, with SHA-256 of the secret as its round
    function.  It maps different keys to different numbers, whatever their number.
    """
    left, right = F.shiftrightunsigned(key, 32), key.bitwiseAND(F.lit(_HALF))
    for i in range(rounds):
        text = F.concat_ws("|", F.lit(secret), F.lit(i), right)
        mixed = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("bigint")
        left, right = right, left.bitwiseXOR(mixed)
    return F.shiftleft(left, 32).bitwiseOR(right)


def age_band() -> Column:
    return (F.floor(F.col("age") / 10) * 10).cast("int")


def deidentified_test_extract(labtest: DataFrame, patient: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Lab tests of known patients that keep a patient's tests together but don't tell who it is.

    Days count from a patient's first test.  Age band, gender and department are given only
    where at least ``k`` patients of the extract share all three; no test is left out.
    """
    tests = distinct_tests(labtest.where(F.col("test_date").isNotNull()).select("t_id", "p_id", "l_id", "test_date", "result"))
    gender = F.lower(F.trim("gender"))
    people = (patient.select("p_id", F.least(age_band(), F.lit(90)).alias("age_band"),
                             F.when(gender.isin("female", "male", "other"), F.initcap(gender)).alias("gender"),
                             clean_text("department").alias("department"))
              .join(tests.groupBy("p_id").agg(F.min("test_date").alias("first_date")), "p_id"))
    common = people.groupBy(*_TRAITS).count().where(F.col("count") >= k).select(*[F.col(c).alias(f"common_{c}") for c in _TRAITS],
                                                                                F.lit(True).alias("common"))
    alike = [F.col(c).eqNullSafe(F.col(f"common_{c}")) for c in _TRAITS]
    people = people.join(common, alike, "left").select(
        "p_id", "first_date", pseudonym(F.col("p_id"), secret).alias("research_id"),
        *[F.when(F.col("common"), F.col(c)).alias(c) for c in _TRAITS])
    return tests.join(people, "p_id").select("research_id", *_TRAITS, "l_id", F.datediff("test_date", "first_date").alias("day"), "result")


def matched_controls(labtest: DataFrame, test_catalog: DataFrame, patient: DataFrame, seed: int = 42) -> DataFrame:
    """A random influenza-negative patient of equal age band, gender and department for every positive one.

    Cases and controls are each numbered in seeded random order within their traits; equal
    numbers make a pair.  Numbering works slice by slice, so a common combination of traits
    is no hot group.  Cases without a partner have a null ``control_id``.
    """
    flu = test_catalog.where(F.col("test_name") == INFLUENZA).select("l_id")
    tested = (labtest.where(F.col("result").isin("Positive", "Negative")).join(flu, "l_id", "left_semi")
              .groupBy("p_id").agg(F.max(F.col("result") == "Positive").alias("is_case")))
    people = (patient.select("p_id", age_band().alias("age_band"), "gender", clean_text("department").alias("department"))
              .join(tested, "p_id").withColumn("draw", seeded_hash(seed, "control", "p_id")))
    comparable = people.dropna(subset=_TRAITS)
    numbered = with_row_number(comparable, ["draw", "p_id"], "place", by=[*_TRAITS, "is_case"])
    cases, controls = (numbered.where(F.col("is_case") == flag) for flag in (True, False))
    pairs = cases.select("p_id", *_TRAITS, "place").join(
        controls.select(F.col("p_id").alias("control_id"), *_TRAITS, "place"), [*_TRAITS, "place"], "left")
    alone = people.where("is_case").where(F.greatest(*[F.col(c).isNull() for c in _TRAITS]))
    return pairs.select("p_id", "control_id").unionAll(alone.select("p_id", F.lit(None).cast("bigint")))


def run_deidentified_test_extract(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The extract under ``secret``, or the one that the session sets as ``SECRET_CONF``.

    Without either a secret is drawn that lasts for the session, so extracts of other
    sessions can't be linked with it.
    """
    secret = secret or spark.conf.get(SECRET_CONF, None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set(SECRET_CONF, secret)
    t = Tables(spark, tables_dir)
    return deidentified_test_extract(t.labtest, t.patient, secret)


def run_matched_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return matched_controls(t.labtest, t.test_catalog, t.patient)
