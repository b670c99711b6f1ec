import pytest

from tests.oracle import assert_same_rows
from wardflow.plans import dashboard as d

CASES = [
    (d.run_department_test_results, d.DEPARTMENT_TEST_RESULTS_SQL),
    (d.run_drug_distribution, d.DRUG_DISTRIBUTION_SQL),
    (d.run_recent_notes_tagged, d.RECENT_NOTES_TAGGED_SQL),
    (d.run_visit_type_counts, d.VISIT_TYPE_COUNTS_SQL),
    (d.run_admissions_by_period, d.ADMISSIONS_BY_PERIOD_SQL),
    (d.run_dashboard_refresh, d.DASHBOARD_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_department_percents_add_up(spark, sf001):
    rows = d.run_department_test_results(spark, sf001).collect()
    assert rows
    for r in rows:
        assert abs(r.positive_pct + r.negative_pct - 100) <= 0.1 + 1e-9


def test_refresh_writes_the_five_tables(spark, sf0001):
    import tempfile
    from wardflow.sources.tables import Tables
    from wardflow.sources.warehouse import Warehouse
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="dash-"))
    d.dashboard_refresh(Tables(spark, sf0001), wh).collect()
    for name, job in [("department_test_results", d.run_department_test_results),
                      ("drug_distribution", d.run_drug_distribution),
                      ("recent_notes_tagged", d.run_recent_notes_tagged),
                      ("visit_type_counts", d.run_visit_type_counts),
                      ("admissions_by_period", d.run_admissions_by_period)]:
        written, fresh = wh.read(name), job(spark, sf0001)
        assert written.count() == fresh.count() and written.exceptAll(fresh).count() == 0, name
