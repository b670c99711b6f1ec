"""The youth tobacco use study: yearly prevalence, product use rates and cohort tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import stats
from wardflow.operators.quality import union_all
from wardflow.sources.tables import Tables

PRODUCTS = (("cigarette", "cig_days_30"), ("e-cigarette", "ecig_days_30"))


def yearly_trend(survey: DataFrame) -> DataFrame:
    """Unweighted ever-use prevalence per survey year and school level (as stored),
    with the change from the same level's previous year."""
    return stats.yearly_rate(survey, "survey_year", "school_level", "ever_tobacco").select(
        "survey_year", "school_level", F.col("respondents").cast("bigint"),
        F.col("users").cast("bigint"), "prevalence", "change")


YEARLY_TREND_SQL = """
WITH y AS (SELECT survey_year, school_level, count(*) AS respondents,
                  count(*) FILTER (WHERE ever_tobacco = 1) AS users
           FROM survey WHERE ever_tobacco IS NOT NULL GROUP BY ALL)
SELECT y.survey_year, y.school_level, y.respondents::BIGINT AS respondents, y.users::BIGINT AS users,
       (y.users / y.respondents)::DOUBLE AS prevalence,
       (y.users / y.respondents - p.users / p.respondents)::DOUBLE AS change
FROM y LEFT JOIN y p ON p.school_level = y.school_level AND p.survey_year = y.survey_year - 1
"""


def mann_whitney_u(survey: DataFrame, group: str = "school_level", value: str = "cig_days_30",
                   a: str = "Middle school", b: str = "High school") -> DataFrame:
    """Rank-sum test of days smoked between middle and high school students."""
    return stats.mann_whitney(survey, group, value, a, b)


MANN_WHITNEY_U_SQL = """
WITH s AS (SELECT school_level AS g, cig_days_30 AS v FROM survey
           WHERE school_level IN ('Middle school', 'High school') AND cig_days_30 IS NOT NULL),
r AS (SELECT g, v, rank() OVER (ORDER BY v) AS lo, count(*) OVER (PARTITION BY v) AS t FROM s),
agg AS (SELECT count(*) FILTER (WHERE g = 'Middle school') AS n_a,
               count(*) FILTER (WHERE g = 'High school') AS n_b,
               sum(CASE WHEN g = 'Middle school' THEN lo + (t - 1) / 2.0 ELSE 0 END) AS ra FROM r),
ties AS (SELECT sum(t * t * t - t)::DOUBLE AS tt FROM (SELECT count(*)::DOUBLE AS t FROM s GROUP BY v) x)
SELECT n_a::BIGINT AS n_a, n_b::BIGINT AS n_b, (ra - n_a * (n_a + 1) / 2.0)::DOUBLE AS u,
       CASE WHEN n_a * n_b / 12.0 * ((n_a + n_b + 1) - tt / ((n_a + n_b) * (n_a + n_b - 1.0))) > 0
            THEN ((ra - n_a * (n_a + 1) / 2.0) - n_a * n_b / 2.0)
                 / sqrt(n_a * n_b / 12.0 * ((n_a + n_b + 1) - tt / ((n_a + n_b) * (n_a + n_b - 1.0)))) END::DOUBLE AS z
FROM agg, ties
"""


def one_way_anova(survey: DataFrame, group: str = "grade", value: str = "cig_days_30") -> DataFrame:
    """One-way ANOVA of days smoked across school grades."""
    return stats.one_way_anova(survey, group, value)


ONE_WAY_ANOVA_SQL = """
WITH s AS (SELECT grade AS g, cig_days_30::DOUBLE AS v FROM survey WHERE grade IS NOT NULL AND cig_days_30 IS NOT NULL),
m AS (SELECT g, count(*) AS n, avg(v) AS mg FROM s GROUP BY g),
t AS (SELECT count(*) AS k, sum(n) AS nn, sum(n * mg) / sum(n) AS mean FROM m),
sb AS (SELECT sum(n * (mg - mean) * (mg - mean)) AS ssb FROM m, t),
sw AS (SELECT sum((v - mg) * (v - mg)) AS ssw FROM s JOIN m USING (g))
SELECT (k - 1)::BIGINT AS df_between, (nn - k)::BIGINT AS df_within, ssb::DOUBLE AS ss_between,
       ssw::DOUBLE AS ss_within,
       CASE WHEN k > 1 AND nn > k AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (nn - k)) END::DOUBLE AS f
FROM t, sb, sw
"""


def tobacco_use_by_product(survey: DataFrame) -> DataFrame:
    """Current (past 30 days) use of cigarettes and e-cigarettes per survey year,
    unweighted and weighted by the sampling weights."""
    stacked = survey.select("survey_year", "weight", F.inline(F.array(*[
        F.struct(F.lit(p).alias("product"), F.col(c).alias("days")) for p, c in PRODUCTS])))
    answered = F.col("days").isNotNull()
    user = F.col("days") >= 1
    per_year = (stacked.groupBy("survey_year", "product")
                .agg(F.count_if(answered).alias("answered"), F.count_if(user).alias("users"),
                     F.sum(F.when(user, F.col("weight"))).alias("_wu"),
                     F.sum(F.when(answered, F.col("weight"))).alias("_wa"))
                .where(F.col("answered") > 0))
    return per_year.select("survey_year", "product", F.col("answered").cast("bigint"),
                           F.col("users").cast("bigint"),
                           (F.col("users") / F.col("answered")).alias("rate"),
                           (F.coalesce(F.col("_wu"), F.lit(0.0)) / F.col("_wa")).alias("weighted_rate"))


TOBACCO_USE_BY_PRODUCT_SQL = """
WITH s AS (SELECT survey_year, weight, 'cigarette' AS product, cig_days_30 AS days FROM survey
           UNION ALL SELECT survey_year, weight, 'e-cigarette', ecig_days_30 FROM survey)
SELECT survey_year, product, count(days)::BIGINT AS answered,
       count(*) FILTER (WHERE days >= 1)::BIGINT AS users,
       (count(*) FILTER (WHERE days >= 1) / count(days))::DOUBLE AS rate,
       (coalesce(sum(weight) FILTER (WHERE days >= 1), 0) / sum(weight) FILTER (WHERE days IS NOT NULL))::DOUBLE
           AS weighted_rate
FROM s GROUP BY ALL HAVING count(days) > 0
"""


def tobacco_trend_study(survey: DataFrame) -> DataFrame:
    """The whole study as one long table of (analysis, survey_year, cohort, statistic, value):
    yearly prevalence per school level, product use rates, the rank-sum test between
    school levels and the ANOVA across grades."""
    def long(df, analysis, year, cohort, measures):
        return df.select(F.lit(analysis).alias("analysis"),
                         (F.col(year) if year else F.lit(None)).cast("int").alias("survey_year"),
                         (F.col(cohort) if cohort else F.lit(None)).cast("string").alias("cohort"),
                         F.inline(F.array(*[F.struct(F.lit(m).alias("statistic"),
                                                     F.col(m).cast("double").alias("value"))
                                            for m in measures])))
    return union_all([
        long(yearly_trend(survey), "yearly_trend", "survey_year", "school_level",
             ["respondents", "users", "prevalence", "change"]),
        long(tobacco_use_by_product(survey), "use_by_product", "survey_year", "product",
             ["answered", "users", "rate", "weighted_rate"]),
        long(mann_whitney_u(survey), "mann_whitney_u", None, None, ["n_a", "n_b", "u", "z"]),
        long(one_way_anova(survey), "one_way_anova", None, None,
             ["df_between", "df_within", "ss_between", "ss_within", "f"]),
    ])


def tobacco_use_regression(survey: DataFrame) -> DataFrame:
    """How ever-use changes with year, grade and sex when all three count together.

    Logistic regression on years since 2010, grade and being male.  Students of another or
    no sex, or without one of the answers, are left out.
    """
    male = F.when(F.col("sex") == "Male", 1).when(F.col("sex") == "Female", 0)
    return stats.logistic_regression(
        survey.select("ever_tobacco", (F.col("survey_year") - 2010).alias("years"), "grade", male.alias("male")),
        "ever_tobacco", ["years", "grade", "male"])


def prevalence_intervals(survey: DataFrame, seed: int = 42) -> DataFrame:
    """Weighted ever-use prevalence per survey year and school level, with its 95% interval."""
    answered = survey.where(F.col("ever_tobacco").isNotNull() & (F.col("weight") > 0))
    return stats.resampled_share(answered, ["survey_year", "school_level"], "ever_tobacco", "weight", "respondent_id", seed)


def run_tobacco_use_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tobacco_use_regression(Tables(spark, tables_dir).survey)


def run_prevalence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prevalence_intervals(Tables(spark, tables_dir).survey)


def run_yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_trend(Tables(spark, tables_dir).survey)


def run_mann_whitney_u(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mann_whitney_u(Tables(spark, tables_dir).survey)


def run_one_way_anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_way_anova(Tables(spark, tables_dir).survey)


def run_tobacco_use_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tobacco_use_by_product(Tables(spark, tables_dir).survey)


def run_tobacco_trend_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tobacco_trend_study(Tables(spark, tables_dir).survey)
