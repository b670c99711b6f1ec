import collections

import pytest

from tests.oracle import assert_same_rows
from wardflow.operators.numbering import with_row_number, with_running_total
from wardflow.plans import draws

CASES = [
    (draws.run_random_test_per_patient, draws.RANDOM_TEST_PER_PATIENT_SQL),
    (draws.run_tests_capped_per_doctor, draws.TESTS_CAPPED_PER_DOCTOR_SQL),
    (draws.run_dense_surrogate_keys, draws.DENSE_SURROGATE_KEYS_SQL),
    (draws.run_shuffled_surrogate_keys, draws.SHUFFLED_SURROGATE_KEYS_SQL),
    (draws.run_random_sample_tests, draws.RANDOM_SAMPLE_TESTS_SQL),
    (draws.run_prescription_page, draws.PRESCRIPTION_PAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_numbering_ignores_partitioning(spark):
    df = spark.range(0, 5000).selectExpr("id * 7919 % 100003 AS k", "id % 3 AS g")
    a = {r.k: r.row_id for r in with_row_number(df.repartition(13), ["k"], slices=5).collect()}
    b = {r.k: r.row_id for r in with_row_number(df.repartition(3), ["k"], slices=9).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))
    assert [a[k] for k in sorted(a)] == list(range(1, 5001))


def test_numbering_within_groups(spark):
    rows = [(g, k) for g in ("a", "b", "c") for k in range({"a": 1, "b": 40, "c": 7}[g])]
    df = spark.createDataFrame(rows, "g string, k int")
    got = with_row_number(df, ["k"], "n", by=["g"], slices=4).collect()
    per = collections.defaultdict(list)
    for r in got:
        per[r.g].append((r.k, r.n))
    for g, pairs in per.items():
        pairs.sort()
        assert [n for _, n in pairs] == list(range(1, len(pairs) + 1))


def test_running_total(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(200)], "v int, w int")
    got = {r.v: r.cum for r in with_running_total(df, ["v"], "w", "cum", slices=6).collect()}
    acc = 0
    for i in range(200):
        acc += i % 4
        assert got[i] == acc


def test_cap_keeps_min_of_cap_and_count(spark, sf001):
    rows = draws.run_tests_capped_per_doctor(spark, sf001).groupBy("d_id").count().collect()
    assert rows and all(r["count"] <= 5 for r in rows)


def test_draw_is_roughly_uniform(spark):
    # 4,000 patients with four tests each: every position should win about a quarter of the time
    df = spark.range(16000).selectExpr("id DIV 4 AS p_id", "id AS t_id")
    picks = collections.Counter(r.t_id % 4 for r in draws.random_test_per_patient(df, seed=3).collect())
    assert sum(picks.values()) == 4000
    assert all(850 <= c <= 1150 for c in picks.values()), picks


def test_later_pages_continue(spark, sf001):
    from wardflow.sources.tables import Tables
    presc = Tables(spark, sf001).prescription
    first = draws.prescription_page(presc, 0, 7).collect()
    second = draws.prescription_page(presc, 7, 7).collect()
    keys = sorted(r.r_id for r in presc.select("r_id").collect())
    deep = draws.prescription_page(presc, len(keys) - 5, 3).collect()
    assert [r.position for r in first + second] == list(range(1, 15))
    assert first[-1].r_id < second[0].r_id
    assert [(r.position, r.r_id) for r in deep] == [(len(keys) - 4 + i, keys[i - 5]) for i in range(3)]
