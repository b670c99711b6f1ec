"""Patients' care over time: episodes, the history of stays, treatment, and who still is in hospital."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.dates import PERIOD_END
from wardflow.functions.formulary import DRUG_PRICES, formulary_frame
from wardflow.operators.quality import union_all
from wardflow.plans.common import (SQL_CLEAN, SQL_CURRENT_STAYS, SQL_ISO_DATE, dated_stays, distinct_notes, distinct_tests,
                                   patient_departments)
from wardflow.plans.lookups import SQL_TREATABLE
from wardflow.sources.tables import Tables

CONTACTS = ("tests", "stays", "notes")
ADM = SQL_ISO_DATE.format(c="admission_date")
DIS = SQL_ISO_DATE.format(c="discharge_date")


def care_episodes(labtest: DataFrame, admission: DataFrame, history: DataFrame, gap: int = 7) -> DataFrame:
    """Tests, stays and notes of each patient, joined into episodes separated by over ``gap`` quiet days.

    Contacts are first added up per patient and first day.  That leaves at most one row per
    calendar day to put in order, however often a patient was seen.  Each row then compares
    its day with the latest day that all earlier contacts reached, so a long stay bridges the
    gaps between the contacts that follow it.
    """
    tests = distinct_tests(labtest.select("t_id", "p_id", F.col("test_date").alias("day")))
    notes = distinct_notes(history.select("ph_id", "p_id", F.col("note_date").alias("day")))
    stays = dated_stays(admission.select("a_id", "updated_at", "p_id", "admission_date", "discharge_date"))
    contacts = union_all([
        tests.select("p_id", "day", F.col("day").alias("until"), F.lit("tests").alias("kind")),
        notes.select("p_id", "day", F.col("day").alias("until"), F.lit("notes").alias("kind")),
        stays.select("p_id", F.col("adm").alias("day"), F.greatest("adm", "dis").alias("until"), F.lit("stays").alias("kind"))])
    days = (contacts.where(F.col("day").isNotNull()).groupBy("p_id", "day")
            .agg(F.max("until").alias("until"), *[F.count_if(F.col("kind") == k).alias(k) for k in CONTACTS]))
    by_day = Window.partitionBy("p_id").orderBy("day")
    reached = F.max("until").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.datediff("day", reached) > gap, F.lit(True))
    return (days.withColumn("opens", opens.cast("int"))
            .withColumn("episode", F.sum("opens").over(by_day).cast("int"))
            .groupBy("p_id", "episode")
            .agg(F.min("day").alias("first_day"), F.max("until").alias("last_day"), *[F.sum(k).alias(k) for k in CONTACTS]))


CARE_EPISODES_SQL = f"""
WITH c AS (
    SELECT p_id, test_date AS a, test_date AS z, 1 AS t, 0 AS s, 0 AS n
    FROM (SELECT DISTINCT t_id, p_id, test_date FROM labtest) x WHERE test_date IS NOT NULL
    UNION ALL SELECT p_id, note_date, note_date, 0, 0, 1
    FROM (SELECT DISTINCT ph_id, p_id, note_date FROM history) x WHERE note_date IS NOT NULL
    UNION ALL SELECT p_id, {ADM}, greatest({ADM}, {DIS}), 0, 1, 0 FROM {SQL_CURRENT_STAYS} v WHERE {ADM} IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY p_id, a, z) AS i FROM c),
o AS (SELECT *, CASE WHEN a - max(z) OVER (PARTITION BY p_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= 7
                     THEN 0 ELSE 1 END AS opens FROM r),
e AS (SELECT *, sum(opens) OVER (PARTITION BY p_id ORDER BY i) AS episode FROM o)
SELECT p_id, episode::INTEGER AS episode, min(a) AS first_day, max(z) AS last_day, sum(t)::BIGINT AS tests,
       sum(s)::BIGINT AS stays, sum(n)::BIGINT AS notes
FROM e GROUP BY p_id, episode
"""


def stay_version_history(admission: DataFrame) -> DataFrame:
    """Every stay's versions as periods, each telling what changed from the one before.

    Copies count once, and versions that change nothing are left out.  ``valid_to`` is the
    start of the next period and null for the last one.
    """
    values = [c for c in admission.columns if c not in ("a_id", "updated_at")]
    by_time = Window.partitionBy("a_id").orderBy("updated_at")
    before = F.lag(F.struct(*values)).over(by_time)
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in values]))
    return (admission.distinct().withColumn("before", before)
            .withColumn("changed", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed))
            .where(F.col("before").isNull() | (F.size("changed") > 0))
            .select("a_id", F.row_number().over(by_time).alias("version"), *values, F.col("updated_at").alias("valid_from"),
                    F.lead("updated_at").over(by_time).alias("valid_to"), "changed"))


_VERSIONED = ("p_id", "d_id", "n_id", "room_id", "admission_date", "discharge_date")
STAY_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY a_id ORDER BY updated_at) AS i FROM (SELECT DISTINCT * FROM admission) x),
c AS (SELECT v.*, p.a_id IS NULL AS first, list_filter([{", ".join(
    f"CASE WHEN p.a_id IS NOT NULL AND v.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in _VERSIONED)}],
    lambda x: x IS NOT NULL) AS changed FROM v LEFT JOIN v p ON p.a_id = v.a_id AND p.i = v.i - 1)
SELECT a_id, (row_number() OVER w)::INTEGER AS version, {", ".join(_VERSIONED)}, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, changed
FROM c WHERE first OR len(changed) > 0 WINDOW w AS (PARTITION BY a_id ORDER BY updated_at)
"""


def treatment_reconciliation(labtest: DataFrame, test_catalog: DataFrame, prescription: DataFrame, drug: DataFrame) -> DataFrame:
    """Per patient and drug: positive tests that call for it, prescriptions and dispensings.

    A prescription's price tells its drug.  Prescriptions and dispensings of anything else
    count under a null drug, so nothing is lost.
    """
    spark = labtest.sparkSession
    formulary = formulary_frame(spark)
    catalog = test_catalog.join(F.broadcast(formulary), "test_name").select("l_id", "drug_name")
    positives = (distinct_tests(labtest.where(F.col("result") == "Positive").select("t_id", "p_id", "l_id"))
                 .join(catalog, "l_id").select("p_id", "drug_name", F.lit("positives").alias("kind")))
    priced = F.coalesce(*[F.when(F.col("price") == price, F.lit(name)) for name, price in DRUG_PRICES.items()])
    given = F.lower(F.trim("drug_name"))
    named = F.coalesce(*[F.when(given == name.lower(), F.lit(name)) for name in DRUG_PRICES])
    kinds = ("positives", "prescribed", "dispensed")
    return (union_all([positives, prescription.select("p_id", priced.alias("drug_name"), F.lit("prescribed").alias("kind")),
                       drug.select("p_id", named.alias("drug_name"), F.lit("dispensed").alias("kind"))])
            .groupBy("p_id", "drug_name").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
            .withColumn("complete", (F.col("positives") == F.col("prescribed")) & (F.col("prescribed") == F.col("dispensed"))))


TREATMENT_RECONCILIATION_SQL = f"""
WITH e AS (
    SELECT t.p_id, CASE WHEN c.test_name LIKE 'HIV%' OR c.test_name LIKE 'Hepatitis B%' THEN 'Tenofovir'
                        WHEN c.test_name LIKE 'Influenza%' THEN 'Tamiflu' WHEN c.test_name LIKE 'Amphetamines%' THEN 'Lorazepam'
                        ELSE 'Naltrexone' END AS drug_name, 1 AS a, 0 AS b, 0 AS c
    FROM (SELECT DISTINCT t_id, p_id, l_id FROM labtest WHERE result = 'Positive') t JOIN test_catalog c ON t.l_id = c.l_id
    WHERE c.test_name IN {SQL_TREATABLE}
    UNION ALL SELECT p_id, CASE price WHEN 120 THEN 'Tenofovir' WHEN 95 THEN 'Tamiflu' WHEN 70 THEN 'Lorazepam'
                                      WHEN 110 THEN 'Naltrexone' END, 0, 1, 0 FROM prescription
    UNION ALL SELECT p_id, CASE lower(trim(drug_name, ' ')) WHEN 'tenofovir' THEN 'Tenofovir' WHEN 'tamiflu' THEN 'Tamiflu'
                                WHEN 'lorazepam' THEN 'Lorazepam' WHEN 'naltrexone' THEN 'Naltrexone' END, 0, 0, 1 FROM drug)
SELECT p_id, drug_name, sum(a)::BIGINT AS positives, sum(b)::BIGINT AS prescribed, sum(c)::BIGINT AS dispensed,
       sum(a) = sum(b) AND sum(b) = sum(c) AS complete
FROM e GROUP BY p_id, drug_name
"""


def discharge_curve(admission: DataFrame, patient: DataFrame, as_of: dt.date = PERIOD_END) -> DataFrame:
    """Share of each department's patients still in hospital after each number of days.

    Open stays count as at risk for as long as they were followed, and never as discharged
    (the product-limit estimate).  Stays are counted per department and length before
    anything is put in order, so the ordered table grows with the longest stay only.
    """
    end = F.lit(as_of)
    stays = dated_stays(admission.select("a_id", "updated_at", "p_id", "admission_date", "discharge_date")) \
        .where((F.col("adm") <= end) & (F.col("discharge_date").isNull() | (F.col("dis") >= F.col("adm"))))
    gone = F.coalesce(F.col("dis") <= end, F.lit(False))
    lengths = (stays.select("p_id", F.datediff(F.when(gone, F.col("dis")).otherwise(end), "adm").alias("day"), gone.alias("gone"))
               .join(patient_departments(patient), "p_id")
               .groupBy("department", "day").agg(F.count(F.lit(1)).alias("ended"), F.count_if("gone").alias("discharged")))
    longest_first = Window.partitionBy("department").orderBy(F.desc("day"))
    by_day = Window.partitionBy("department").orderBy("day")
    stay_on = F.log(1 - F.col("discharged") / F.col("at_risk"))
    return (lengths.withColumn("at_risk", F.sum("ended").over(longest_first))
            .where(F.col("discharged") > 0)
            # once everybody at risk has left, nobody is in; the logarithm of zero is null
            .withColumn("emptied", F.max(F.col("discharged") == F.col("at_risk")).over(by_day))
            .withColumn("still_in", F.when(F.col("emptied"), 0.0).otherwise(F.exp(F.sum(stay_on).over(by_day))))
            .select("department", "day", "at_risk", "discharged", "still_in"))


DISCHARGE_CURVE_SQL = f"""
WITH s AS (SELECT p_id, {ADM} AS a, {DIS} AS d, discharge_date FROM {SQL_CURRENT_STAYS} v),
l AS (SELECT {SQL_CLEAN.format(c='p.department')} AS department, coalesce(s.d <= DATE '2025-03-31', false) AS gone,
             (least(coalesce(s.d, DATE '2025-03-31'), DATE '2025-03-31') - s.a)::INTEGER AS day
      FROM s JOIN patient p ON p.p_id = s.p_id
      WHERE s.a <= DATE '2025-03-31' AND (s.discharge_date IS NULL OR s.d >= s.a)),
k AS (SELECT department, day, count(*) AS discharged FROM l WHERE gone AND department IS NOT NULL GROUP BY ALL),
r AS (SELECT k.*, (SELECT count(*) FROM l WHERE l.department = k.department AND l.day >= k.day) AS at_risk FROM k)
SELECT department, day, at_risk::BIGINT AS at_risk, discharged::BIGINT AS discharged,
       product(1 - discharged / at_risk) OVER (PARTITION BY department ORDER BY day)::DOUBLE AS still_in
FROM r
"""


def run_care_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return care_episodes(t.labtest, t.admission, t.history)


def run_stay_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stay_version_history(Tables(spark, tables_dir).admission)


def run_treatment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return treatment_reconciliation(t.labtest, t.test_catalog, t.prescription, t.drug)


def run_discharge_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return discharge_curve(t.admission, t.patient)
