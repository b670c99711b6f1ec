import pytest

from tests.oracle import assert_same_rows, duck_rows
from wardflow.operators import relational
from wardflow.plans import operations as o
from wardflow.plans.common import SQL_CLEAN

CASES = [
    (o.run_positive_rate_by_test, o.POSITIVE_RATE_BY_TEST_SQL),
    (o.run_doctor_workload, o.DOCTOR_WORKLOAD_SQL),
    (o.run_nurse_workload, o.NURSE_WORKLOAD_SQL),
    (o.run_monthly_department_kpis, o.MONTHLY_DEPARTMENT_KPIS_SQL),
    (o.run_patient_journey, o.PATIENT_JOURNEY_SQL),
    (o.run_prescription_totals_by_department, o.PRESCRIPTION_TOTALS_BY_DEPARTMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_every_fact_of_a_journey_is_dealt_by_its_size(spark, odd, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 500)
    journeys = o.run_patient_journey(spark, odd)
    assert journeys._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 5
    assert_same_rows(journeys, odd, o.PATIENT_JOURNEY_SQL)


EXACT_PATIENTS_SQL = f"""
SELECT {SQL_CLEAN.format(c='p.department')} AS department, date_trunc('month', t.test_date)::DATE AS month,
       count(DISTINCT t.p_id) AS patients
FROM labtest t JOIN patient p ON t.p_id = p.p_id
WHERE {SQL_CLEAN.format(c='p.department')} IS NOT NULL AND t.test_date IS NOT NULL
GROUP BY ALL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_patients_within_error(spark, scale):
    import os
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.department, r.month): r.patients
           for r in o.run_monthly_patients_tested_approx(spark, tables_dir).collect()}
    _, rows = duck_rows(tables_dir, EXACT_PATIENTS_SQL)
    exact = {(d, m): n for d, m, n in rows}
    assert set(got) == set(exact)
    within5 = 0
    for k, n in exact.items():
        err = abs(got[k] - n) / n
        if n <= 100:
            assert got[k] == n, k
        assert err <= 0.10, k
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lab_turnaround_against_exact_quantiles(spark, scale):
    import os
    import statistics
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.department, r.month): r for r in o.run_lab_turnaround(spark, tables_dir).collect()}
    _, rows = duck_rows(tables_dir, f"""
        SELECT {SQL_CLEAN.format(c='p.department')} AS department, date_trunc('month', t.test_date)::DATE AS month,
               epoch(timezone('UTC', t.received_at) - t.test_date::TIMESTAMP) / 3600.0 AS h
        FROM (SELECT DISTINCT t_id, p_id, test_date, received_at FROM labtest) t JOIN patient p ON t.p_id = p.p_id
        WHERE {SQL_CLEAN.format(c='p.department')} IS NOT NULL AND t.test_date IS NOT NULL""")
    groups = {}
    for d, m, h in rows:
        groups.setdefault((d, m), []).append(h)
    assert set(got) == set(groups)
    for key, hs in groups.items():
        r = got[key]
        hs.sort()
        assert r.tests == len(hs)
        assert abs(r.late_share - sum(h > 72 for h in hs) / len(hs)) < 1e-9
        # the median sketch returns a value from the data within one rank step of the true median
        assert hs[0] <= r.p50_hours <= hs[-1]
        rank = sum(h <= r.p50_hours for h in hs) / len(hs)
        assert abs(rank - 0.5) <= 0.5 / len(hs) + 0.01 or abs(r.p50_hours - statistics.median(hs)) < 1e-6
