"""Cohort statistics: yearly trends, rank-sum test, one-way ANOVA, logistic regression, resampled intervals.

Each statistic is reduced to aggregates (per group or per distinct value) before
anything is combined, so the work is two or three shuffles of small tables after
one partial-aggregated pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.numbering import with_running_total


def yearly_rate(df: DataFrame, year: str, by: str, flag: str) -> DataFrame:
    """Per year and cohort: respondents, users (flag = 1), prevalence and the change
    from the same cohort's prevalence in the previous calendar year (null without one)."""
    yearly = (df.where(F.col(flag).isNotNull())
              .groupBy(year, by)
              .agg(F.count(F.lit(1)).alias("respondents"),
                   F.count_if(F.col(flag) == 1).alias("users"))
              .withColumn("prevalence", F.col("users") / F.col("respondents")))
    prev = yearly.select((F.col(year) + 1).alias(year), F.col(by), F.col("prevalence").alias("_prev"))
    return (yearly.join(prev, [year, by], "left")
            .withColumn("change", F.col("prevalence") - F.col("_prev")).drop("_prev"))


def mann_whitney(df: DataFrame, group: str, value: str, a: str, b: str) -> DataFrame:
    """Rank-sum test of ``value`` between groups ``a`` and ``b`` (mid-ranks for ties).

    Returns one row: n_a, n_b, u and the tie-corrected normal z without continuity
    correction (null when its denominator is 0).  Ranks come from counts per
    distinct value and a running total over the sorted distinct values, so no row
    is ever ranked individually.
    """
    g = F.col(group)
    counts = (df.where(g.isin(a, b) & F.col(value).isNotNull())
              .groupBy(value)
              .agg(F.count_if(g == a).alias("na"), F.count_if(g == b).alias("nb"))
              .select(value, "na", "nb"))
    return mann_whitney_of_counts(counts, value)


def mann_whitney_of_counts(counts: DataFrame, value: str) -> DataFrame:
    """The rank-sum test from the rows ``na`` and ``nb`` that each group has per distinct value."""
    counts = counts.withColumn("t", F.col("na") + F.col("nb"))
    ranked = with_running_total(counts, [value], "t", "cum")
    # mean rank of a tie group occupying positions cum - t + 1 .. cum
    mid_rank = (F.col("cum").cast("double") * 2 - F.col("t") + 1) / 2
    totals = ranked.agg(
        F.sum("na").alias("n_a"), F.sum("nb").alias("n_b"),
        F.sum(F.col("na") * mid_rank).alias("rank_sum_a"),
        F.sum(F.col("t").cast("double") ** 3 - F.col("t")).alias("ties"))
    # doubles: products of two large counts do not fit a bigint
    n_a, n_b = (F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("n_a", "n_b"))
    n = n_a + n_b
    u = F.col("rank_sum_a") - n_a * (n_a + 1) / 2.0
    var = (n_a * n_b / 12.0) * ((n + 1) - F.try_divide(F.col("ties"), n * (n - 1)))
    z = F.when(var > 0, (u - n_a * n_b / 2.0) / F.sqrt(var))
    return totals.select(n_a.cast("bigint").alias("n_a"), n_b.cast("bigint").alias("n_b"),
                         u.cast("double").alias("u"), z.cast("double").alias("z"))


def one_way_anova(df: DataFrame, group: str, value: str) -> DataFrame:
    """F statistic of ``value`` across ``group`` levels.

    One pass gives each group's count, mean and population variance; a second
    aggregate over those group rows gives the sums of squares: ``ss_within`` is the
    sum of ``n_g * var_g`` and ``ss_between`` is ``sum(n_g * mean_g^2) - (sum(n_g *
    mean_g))^2 / N``.  Returns df_between, df_within, ss_between, ss_within, f
    (null when a degree of freedom or ss_within is 0).
    """
    v = F.col(value).cast("double")
    per_group = (df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
                 .groupBy(group)
                 .agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"),
                      F.var_pop(v).alias("var")))
    parts = per_group.agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"),
        F.sum(F.col("n") * F.col("mean")).alias("s1"),
        F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("s2"),
        F.sum(F.col("n") * F.col("var")).alias("ss_within"))
    n_total = F.coalesce(F.col("N"), F.lit(0))
    ss_between = F.greatest(F.lit(0.0), F.col("s2") - F.col("s1") * F.col("s1") / F.col("N"))
    dfb = (F.col("k") - 1).cast("bigint")
    dfw = (n_total - F.col("k")).cast("bigint")
    ssw = F.coalesce(F.col("ss_within"), F.lit(0.0))
    f = F.when((dfb > 0) & (dfw > 0) & (ssw > 0), (ss_between / dfb) / (ssw / dfw))
    return parts.select(dfb.alias("df_between"), dfw.alias("df_within"),
                        F.coalesce(ss_between, F.lit(0.0)).alias("ss_between"),
                        ssw.alias("ss_within"), f.cast("double").alias("f"))


def logistic_regression(df: DataFrame, flag: str, features: Sequence[str], steps: int = 50) -> DataFrame:
    """Maximum-likelihood logistic fit of a 0/1 ``flag`` on an intercept and ``features``.

    Rows with a null in any of the columns are left out.  Rows are counted once per distinct
    combination of features; every Newton step is then one aggregation over these counts, and
    only the sums of the step (a few numbers) reach the driver.  A step that lowers the
    likelihood is halved.  Returns per term ``term, odds_ratio, std_error, respondents``; the
    two estimates are null when no finite fit exists, as when all rows have the same flag.
    """
    columns = [flag, *features]
    cells = (df.select(columns).dropna().groupBy(*features)
             .agg(F.count(F.lit(1)).alias("n"), F.sum(flag).alias("ones")).persist())
    x = [F.lit(1.0), *[F.col(f).cast("double") for f in features]]
    k = len(x)

    def likelihood(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood, its slope and its information matrix at one point."""
        z = sum((v * float(b) for v, b in zip(x[1:], at[1:])), F.lit(float(at[0])))
        p = 1 / (1 + F.exp(-z))
        found = cells.agg(F.sum(F.col("ones") * z - F.col("n") * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))))),
                          *[F.sum((F.col("ones") - F.col("n") * p) * v) for v in x],
                          *[F.sum(F.col("n") * p * (1 - p) * x[i] * x[j]) for i in range(k) for j in range(k)]).first()
        return found[0], np.array(found[1:k + 1]), np.array(found[k + 1:]).reshape(k, k)

    respondents = cells.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    at, fitted = np.zeros(k), False
    try:
        best, slope, information = likelihood(at) if respondents else (0.0, np.zeros(k), np.zeros((k, k)))
        for _ in range(steps):
            step = np.linalg.solve(information, slope)
            if np.abs(step).max() < 1e-9:
                fitted = True
                break
            reached = likelihood(at + step)
            while not reached[0] >= best - 1e-9 * abs(best) and np.abs(step).max() > 1e-9:
                step = step / 2
                reached = likelihood(at + step)
            at, (best, slope, information) = at + step, reached
        errors = np.sqrt(np.diag(np.linalg.inv(information)))
    except np.linalg.LinAlgError:  # collinear features, or a flag without variation
        fitted = False
    cells.unpersist()
    rows = [(term, float(np.exp(at[i])) if fitted else None, float(errors[i]) if fitted else None, respondents)
            for i, term in enumerate(["intercept", *features])]
    return df.sparkSession.createDataFrame(rows, "term string, odds_ratio double, std_error double, respondents bigint")


def resampled_share(df: DataFrame, by: Sequence[str], flag: str, weight: str, key: str, seed: int = 42,
                    resamples: int = 1000, parts: int = 4000) -> DataFrame:
    """Weighted share of ``flag`` = 1 per group, with the 2.5th and 97.5th percentiles over resamples.

    Resampling every row a thousand times won't scale, and single rows don't matter in a
    large group.  So a group's rows are dealt over ``parts`` parts by a hash of their ``key``,
    and whole parts are drawn with replacement, as many as there are.  Random parts vary as
    their rows do, and a small group has about one row in each.  A group's work is bounded
    whatever its size.  Returns ``by, respondents, prevalence, lower, upper``.
    """
    part = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(parts))
    sums = (df.groupBy(*by, part.alias("part"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("total"),
                 F.coalesce(F.sum(F.when(F.col(flag) == 1, F.col(weight))), F.lit(0.0)).alias("ones")))

    def spread(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        row = group.iloc[[0]][list(by)].copy()
        total, ones = group["total"].to_numpy(), group["ones"].to_numpy()
        random = np.random.default_rng([seed, *(crc32(str(v).encode()) for v in row.iloc[0])])
        drawn = random.multinomial(len(group), np.full(len(group), 1 / len(group)), size=resamples)
        shares = np.clip((drawn @ ones) / (drawn @ total), 0, 1)
        row["respondents"], row["prevalence"] = int(group["n"].sum()), ones.sum() / total.sum()
        # sums of the same weights in another order differ in their last digits
        row["lower"], row["upper"] = np.percentile(shares, [2.5, 97.5]).round(12)
        return row

    types = {f.name: f.dataType.simpleString() for f in df.schema}
    return sums.groupBy(*by).applyInPandas(spread, ", ".join(f"{c} {types[c]}" for c in by)
                                           + ", respondents bigint, prevalence double, lower double, upper double")
