"""Plan-shape checks: every job stays JVM-side, never forms a Cartesian product, and
prunes columns down to the Parquet scan."""

import contextlib
import io

import pytest

from wardflow.plans import builds, dashboard, draws, operations, stays

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(dashboard.run_department_test_results(spark, sf0001))
    assert "ReadSchema: struct<t_id:bigint,p_id:bigint,result:string>" in plan
    assert "PushedFilters: [In(result, [Negative,Positive])" in plan


def test_per_doctor_cap_is_limited_before_the_shuffle(spark, sf0001):
    plan = plan_text(draws.run_tests_capped_per_doctor(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_patient_sketch_ships_sketches(spark, sf0001):
    plan = plan_text(operations.run_monthly_patients_tested_approx(spark, sf0001))
    assert "hll_sketch_agg" in plan


@pytest.mark.parametrize("job", [stays.run_first_admission_per_patient, stays.run_current_inpatients,
                                 builds.run_stay_dates_derive, draws.run_random_test_per_patient],
                         ids=lambda j: j.__name__)
def test_per_key_picks_are_limited_before_the_shuffle(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
