"""Operator checks against brute force on small rows the tests build, odd rows included."""

import datetime as dt
import itertools
import random


from wardflow.functions.dates import clamp_stay, parse_iso_date, period_label
from wardflow.functions.seeded import draw_positions, rand_choice, seeded_hash
from wardflow.functions.text import clean_text, first_match, keyword_tags
from wardflow.operators.intervals import interval_join, occupied_days
from wardflow.operators.quality import key_violations


def test_clean_text_is_idempotent_and_keeps_inner_text(spark):
    # made-up department texts with CR, LF, tab, padding and a non-breaking space
    values = [" Nephrology\r\n", "\tInternal Medicine ", "infectious disease", "EMERGENCY\nMEDICINE", "", "  ", None]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    once = df.select(clean_text("d").alias("c"))
    twice = once.select(clean_text("c").alias("c"))
    got = [r.c for r in once.collect()]
    assert got == ["Nephrology", "Internal Medicine", "infectious disease", "EMERGENCYMEDICINE", "", "", None]
    assert [r.c for r in twice.collect()] == got


def test_strict_iso_dates(spark):
    values = ["2025-01-05", "2025-1-5", "2025-02-30", " 2025-01-05", "2025-01-05 10:00", "01/05/2025", "", None,
              "2024-02-29"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_iso_date("s").alias("d")).collect()]
    assert got == [dt.date(2025, 1, 5), None, None, None, None, None, None, None, dt.date(2024, 2, 29)]


def test_period_labels(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 9),), (dt.date(2024, 2, 1),), (dt.date(2025, 12, 1),), (None,)], "d date")
    assert [r.p for r in df.select(period_label("d").alias("p")).collect()] == ["2025-1", "2025-2", "2025-3", None]


def test_clamp_rule(spark):
    d = dt.date
    rows = [(d(2024, 12, 30), d(2025, 1, 2)), (d(2025, 3, 26), d(2025, 3, 27)), (d(2025, 2, 1), d(2025, 2, 20)),
            (d(2025, 2, 1), d(2025, 2, 3)), (d(2025, 4, 1), d(2025, 4, 2))]
    df = spark.createDataFrame(rows, "a date, r date")
    adm, dis = clamp_stay("a", "r")
    got = [(x.adm, x.dis) for x in df.select(adm.alias("adm"), dis.alias("dis")).collect()]
    assert got == [(d(2025, 1, 1), d(2025, 1, 2)), (d(2025, 3, 26), d(2025, 3, 31)), (d(2025, 2, 1), d(2025, 2, 7)),
                   (d(2025, 2, 1), d(2025, 2, 3)), (d(2025, 4, 1), d(2025, 3, 31))]


def test_first_match_and_tags(spark):
    df = spark.createDataFrame([("hiv and Influenza",), ("INFLUENZA A",), ("other",), (None,)], "t string")
    rules = (("HIV", 120), ("Influenza", 95))
    assert [r.p for r in df.select(first_match("t", rules, 50).alias("p")).collect()] == [120, 95, 50, 50]
    notes = spark.createDataFrame([("EMERGENCY VISIT after routine checkup",), ("routine  checkup",), (None,)], "n string")
    tags = (("general consultation", "General Consultation"), ("routine checkup", "Routine Checkup"),
            ("emergency visit", "Emergency Visit"))
    assert [r.t for r in notes.select(keyword_tags("n", tags).alias("t")).collect()] == [
        "Routine Checkup Emergency Visit", "", ""]


def test_interval_join_matches_brute_force(spark):
    rnd = random.Random(5)
    base = dt.date(2025, 1, 1)
    left, right = [], []
    for i in range(150):
        s = base + dt.timedelta(days=rnd.randint(0, 60))
        left.append((i, rnd.randint(1, 3), s, s + dt.timedelta(days=rnd.choice([0, 0, 1, 2, 5, 9, 30]))))
    for j in range(200):
        s = base + dt.timedelta(days=rnd.randint(-10, 70))
        right.append((j, rnd.randint(1, 3), s, s + dt.timedelta(days=rnd.choice([0, 1, 3, 6, 15, 40]))))
    ldf = spark.createDataFrame(left, "i int, k int, ls date, le date")
    rdf = spark.createDataFrame(right, "j int, k int, rs date, re date")
    got = sorted((r.i, r.j) for r in interval_join(ldf, rdf, ["k"], ("ls", "le"), ("rs", "re"), 7).collect())
    want = sorted((i, j) for (i, k, ls, le), (j, k2, rs, re) in itertools.product(left, right)
                  if k == k2 and rs < le and re > ls)
    assert got == want


def test_occupied_days(spark):
    df = spark.createDataFrame([(1, dt.date(2025, 1, 1), dt.date(2025, 1, 3)), (2, dt.date(2025, 1, 5), dt.date(2025, 1, 5))],
                               "a int, s date, e date")
    assert sorted((r.a, r.day) for r in occupied_days(df, "s", "e").collect()) == [
        (1, dt.date(2025, 1, 1)), (1, dt.date(2025, 1, 2))]


def test_draw_positions_distinct_in_range_and_uniform(spark):
    df = spark.range(6000).selectExpr("id AS k", "CAST(id % 4 + 2 AS BIGINT) AS m")
    rows = df.select("k", "m", draw_positions(7, "t", "k", "m", 3).alias("p")).collect()
    counts = {}
    for r in rows:
        assert len(r.p) == min(3, r.m) and len(set(r.p)) == len(r.p)
        assert all(0 <= x < r.m for x in r.p)
        if r.m == 5:
            for x in r.p:
                counts[x] = counts.get(x, 0) + 1
    # each of the 5 positions is kept 3/5 of the time
    assert all(abs(c / 1500 - 0.6) < 0.06 for c in counts.values()) and len(counts) == 5
    empty = spark.createDataFrame([(1, 0), (2, None)], "k bigint, m bigint")
    assert [r.p for r in empty.select(draw_positions(7, "t", "k", "m", 3).alias("p")).collect()] == [[], []]


def test_weighted_choice_follows_weights(spark):
    df = spark.range(9000).select(rand_choice(1, "v", ["id"], (("a", 3), ("b", 2), ("c", 4))).alias("v"))
    got = {r.v: r["count"] for r in df.groupBy("v").count().collect()}
    assert abs(got["a"] / 9000 - 3 / 9) < 0.02 and abs(got["b"] / 9000 - 2 / 9) < 0.02


def test_seeded_hash_is_partition_independent(spark):
    df = spark.range(1000)
    a = {r.id: r.h for r in df.repartition(7).select("id", seeded_hash(3, "x", "id").alias("h")).collect()}
    b = {r.id: r.h for r in df.coalesce(1).select("id", seeded_hash(3, "x", "id").alias("h")).collect()}
    assert a == b and all(0 <= v < 2 ** 60 for v in a.values())


def test_key_violations_tell_copies_from_versions(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "e"), (None, "f")]
    df = spark.createDataFrame(rows, "k bigint, v string")
    got = {(r.key_value, r.rows, r.distinct_rows) for r in key_violations(df, "k", "t").collect()}
    assert got == {(1, 2, 1), (2, 2, 2), (None, 3, 2)}


def test_relational_operators(spark):
    from wardflow.operators.relational import align_counts, crosstab, value_counts, with_share
    rows = [("a", "Positive"), ("a", "Negative"), ("a", "Positive"), ("b", "Pending"), ("c", "Negative"),
            (None, "Positive"), ("c", None)]
    df = spark.createDataFrame(rows, "d string, r string")
    assert {(r.r, r.n) for r in value_counts(df, "r").collect()} == {("Positive", 3), ("Negative", 2), ("Pending", 1)}
    tab = {r.d: (r.Positive, r.Negative) for r in crosstab(df, "d", "r", ["Positive", "Negative"]).collect()}
    assert tab == {"a": (2, 1), "c": (0, 1), None: (1, 0)}
    shares = {r.r: r.pct for r in with_share(value_counts(df, "r"), "n").collect()}
    assert abs(shares["Positive"] - 50.0) < 1e-9 and abs(sum(shares.values()) - 100) < 1e-9
    left = spark.createDataFrame([("x", 1), ("y", 2)], "k string, p bigint")
    right = spark.createDataFrame([("y", 5), ("z", 7)], "k string, q bigint")
    assert {tuple(r) for r in align_counts(left, right, "k").collect()} == {("x", 1, 0), ("y", 2, 5), ("z", 0, 7)}
