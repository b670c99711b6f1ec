"""Infection surveillance: outbreak alerts and chains of exposure through shared rooms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.dates import PERIOD_END
from wardflow.plans.common import dated_stays, distinct_tests
from wardflow.plans.research import INFLUENZA
from wardflow.session import run_folder, stored
from wardflow.sources.tables import Tables

BASELINE = (-9, -3)  # days before the judged one
PERIOD = 7  # days of exposures found by one job


def positive_test_alerts(labtest: DataFrame, min_positives: int = 3) -> DataFrame:
    """Days on which a test has more positive results than its recent level explains.

    The level is the mean of the seven days from nine to three days earlier, the limit three
    sample standard deviations above it.  Days without positives count as zeros: a sum over a
    range of dates needs no row for them, so no calendar is filled in.
    """
    dated = labtest.where(F.col("test_date").isNotNull())
    first_day = dated.select(F.min("test_date")).scalar()
    days = (distinct_tests(dated.where(F.col("result") == "Positive").select("t_id", "l_id", "test_date"))
            .groupBy("l_id", F.col("test_date").alias("day")).agg(F.count(F.lit(1)).alias("positives")))
    recent = Window.partitionBy("l_id").orderBy(F.unix_date("day")).rangeBetween(*BASELINE)
    n = BASELINE[1] - BASELINE[0] + 1
    total = F.coalesce(F.sum("positives").over(recent), F.lit(0))
    squares = F.coalesce(F.sum(F.col("positives") * F.col("positives")).over(recent), F.lit(0))
    return (days.withColumn("total", total).withColumn("squares", squares)
            .withColumn("baseline", F.col("total") / n)
            # whole numbers up to the root, so equal days give a deviation of exactly 0
            .withColumn("upper_limit", F.round(F.col("baseline") + 3 * F.sqrt(
                (n * F.col("squares") - F.col("total") * F.col("total")) / (n * (n - 1))), 4))
            .where((F.date_add("day", BASELINE[0]) >= first_day) & (F.col("positives") >= min_positives)
                   & (F.col("positives") > F.col("upper_limit")))
            .select("l_id", "day", "positives", "baseline", "upper_limit"))


POSITIVE_TEST_ALERTS_SQL = """
WITH t AS (SELECT DISTINCT t_id, l_id, test_date, result FROM labtest WHERE test_date IS NOT NULL),
cal AS (SELECT unnest(generate_series(min(test_date), max(test_date), INTERVAL 1 DAY))::DATE AS day, min(test_date) AS d0 FROM t),
c AS (SELECT l.l_id, cal.day, cal.d0, count(t.t_id) AS k
      FROM (SELECT DISTINCT l_id FROM t) l CROSS JOIN cal
      LEFT JOIN t ON t.l_id = l.l_id AND t.test_date = cal.day AND t.result = 'Positive' GROUP BY ALL),
b AS (SELECT *, avg(k) OVER w AS baseline, round(avg(k) OVER w + 3 * stddev_samp(k) OVER w, 4) AS upper_limit FROM c
      WINDOW w AS (PARTITION BY l_id ORDER BY day ROWS BETWEEN 9 PRECEDING AND 3 PRECEDING))
SELECT l_id, day, k::BIGINT AS positives, baseline::DOUBLE AS baseline, upper_limit::DOUBLE AS upper_limit
FROM b WHERE day - 9 >= d0 AND k >= 3 AND k > upper_limit
"""


def _exposed(present: DataFrame, first: int, infectious_days: int) -> DataFrame:
    """Patients first exposed in the ``PERIOD`` days from ``first``, by the stays of these days.

    ``present`` has the stays with what was known of their patients before: ``day``, ``steps`` and
    ``exposed_by``.  A ``day`` yet to come is that of a positive test.
    """
    for on in range(first, first + PERIOD):
        here = (F.col("adm") <= on) & (F.col("end") > on)
        infectious = here & (on - F.col("day")).between(1, infectious_days)
        nearest = F.min(F.when(infectious, F.struct("steps", "p_id"))).over(Window.partitionBy("room_id"))
        present = present.withColumn("source", nearest)
        present = present.withColumn("source", F.min(F.when(here, F.col("source"))).over(Window.partitionBy("p_id")))
        new = F.col("source").isNotNull() & F.coalesce(F.col("day") > on, F.lit(True))
        present = present.select("p_id", "room_id", "adm", "end", "last", F.when(new, on).otherwise(F.col("day")).alias("day"),
                                 F.when(new, F.col("source.steps") + 1).otherwise(F.col("steps")).alias("steps"),
                                 F.when(new, F.col("source.p_id")).otherwise(F.col("exposed_by")).alias("exposed_by"))
    return (present.where((F.col("steps") > 0) & (F.col("day") >= first))
            .select("p_id", F.col("day").alias("exposed_on"), "steps", "exposed_by", "last").distinct())


def exposure_chains(labtest: DataFrame, test_catalog: DataFrame, admission: DataFrame, as_of: dt.date = PERIOD_END,
                    infectious_days: int = 7) -> DataFrame:
    """How influenza may have spread from patients who tested positive through shared rooms.

    ``day`` is a patient's first positive test or first exposure, whichever is earlier.  A
    patient can expose others on the ``infectious_days`` days after it.

    Exposure takes at least a day, so the calendar is followed day by day, and what is found for
    a day is final.  One job does ``PERIOD`` days with the stays that touch them.  So a stay is
    shuffled for the days around it, not again for every generation of exposures.  Times in
    which nobody is infectious are passed over.  Days are held as numbers until the end.
    """
    spark = admission.sparkSession
    flu = test_catalog.where(F.col("test_name") == INFLUENZA).select("l_id")
    positive = stored(labtest.where((F.col("result") == "Positive") & F.col("test_date").isNotNull()).join(flu, "l_id", "left_semi")
                      .groupBy("p_id").agg(F.unix_date(F.min("test_date")).alias("day")), "exposure-positives")
    stays = dated_stays(admission.select("a_id", "updated_at", "p_id", "room_id", "admission_date", "discharge_date"))
    end = F.when(F.col("discharge_date").isNull(), F.date_add(F.lit(as_of), 1)).otherwise(F.col("dis"))
    stays = (stays.where(F.col("room_id").isNotNull())
             .select("p_id", "room_id", F.unix_date("adm").alias("adm"), F.unix_date(end).alias("end")).where("adm < end")
             .join(positive, "p_id", "left").withColumn("last", F.max("end").over(Window.partitionBy("p_id"))))
    # in the order of their ends, so that a job can pass over most stays of other days
    stays = stored(stays.repartitionByRange("end", "p_id").sortWithinPartitions("end"), "exposure-stays")

    path = run_folder(spark, "exposure-chains")
    found = spark.createDataFrame([], "p_id bigint, exposed_on int, steps int, exposed_by bigint, last int")
    found.write.parquet(path)
    in_hospital = (F.col("adm") <= F.col("day") + infectious_days) & (F.col("end") > F.col("day") + 1)
    sources = [r.day for r in stays.where(in_hospital).select("day").distinct().collect()]
    first = min(sources, default=0)
    while sources:
        first = max(first, min(sources) + 1)
        known = spark.read.schema(found.schema).parquet(path).where(F.col("last") > first).drop("last")
        present = (stays.where((F.col("end") > first) & (F.col("adm") < first + PERIOD)).join(known, "p_id", "left")
                   .withColumn("day", F.coalesce("exposed_on", "day")).withColumn("steps", F.coalesce("steps", F.lit(0)))
                   .where(F.col("day").isNull() | (F.col("day") >= first - infectious_days)))
        _exposed(present, first, infectious_days).write.mode("append").parquet(path)
        newest = spark.read.schema(found.schema).parquet(path).where(F.col("exposed_on") >= first).agg(F.max("exposed_on")).first()[0]
        first += PERIOD
        sources = [day for day in [*sources, newest] if day is not None and day >= first - infectious_days]
    found = spark.read.schema(found.schema).parquet(path)
    return positive.join(found, "p_id", "full").select(
        "p_id", F.date_from_unix_date(F.coalesce("exposed_on", "day")).alias("day"), F.coalesce("steps", F.lit(0)).alias("steps"), "exposed_by")


def run_positive_test_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positive_test_alerts(Tables(spark, tables_dir).labtest)


def run_exposure_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return exposure_chains(t.labtest, t.test_catalog, t.admission)
