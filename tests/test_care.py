import datetime as dt

import pytest

from tests.oracle import assert_same_rows
from wardflow.plans import care

CASES = [
    (care.run_care_episodes, care.CARE_EPISODES_SQL),
    (care.run_stay_version_history, care.STAY_VERSION_HISTORY_SQL),
    (care.run_treatment_reconciliation, care.TREATMENT_RECONCILIATION_SQL),
    (care.run_discharge_curve, care.DISCHARGE_CURVE_SQL),
]
ADMISSION = ("a_id bigint, p_id bigint, d_id bigint, n_id bigint, room_id bigint, admission_date string, "
             "discharge_date string, updated_at timestamp")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql, tol=1e-9)


def _day(n: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(n)


def _stay(a_id, p_id, start, end, hour=0, room=1, nurse=None):
    return (a_id, p_id, None, nurse, room, start, end, dt.datetime(2025, 1, 1, hour))


def test_long_stay_bridges_later_gaps(spark):
    # one stay over days 0 to 30; notes on day 5 and 37 belong to it, one on day 45 doesn't
    labtest = spark.createDataFrame([(1, 7, _day(0)), (1, 7, _day(0)), (2, 7, None), (3, 8, _day(3))], "t_id bigint, p_id bigint, test_date date")
    admission = spark.createDataFrame([_stay(1, 7, "2025-01-01", "2025-01-31"), _stay(2, 7, "2025-1-1", None)], ADMISSION)
    history = spark.createDataFrame([(1, 7, _day(5)), (2, 7, _day(37)), (3, 7, _day(45))], "ph_id bigint, p_id bigint, note_date date")
    got = sorted(tuple(r) for r in care.care_episodes(labtest, admission, history).collect())
    assert got == [(7, 1, _day(0), _day(37), 1, 1, 2), (7, 2, _day(45), _day(45), 0, 0, 1), (8, 1, _day(3), _day(3), 1, 0, 0)]
    assert len(care.care_episodes(labtest, admission, history, gap=8).where("p_id = 7").collect()) == 1


def test_returning_value_opens_a_new_period(spark):
    rows = [_stay(1, 7, "2025-01-01", None, 1), _stay(1, 7, "2025-01-01", None, 1), _stay(1, 7, "2025-01-01", None, 2),
            _stay(1, 7, "2025-01-01", None, 3, room=None), _stay(1, 7, "2025-01-01", "2025-01-09", 4, nurse=5)]
    got = care.stay_version_history(spark.createDataFrame(rows[::-1], ADMISSION)).orderBy("version").collect()
    assert [(r.version, r.room_id, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.changed) for r in got] == [
        (1, 1, 1, 3, []), (2, None, 3, 4, ["room_id"]), (3, 1, 4, None, ["n_id", "room_id", "discharge_date"])]


def test_discharge_curve_by_hand(spark):
    # ten stays: 2 leave on day 1, one is open since 2 days, 3 leave on day 3, 3 are open since 5 days, one leaves on day 6
    ends = [("03-01", "03-02")] * 2 + [("03-29", None)] + [("03-01", "03-04")] * 3 + [("03-26", None)] * 2 + [("03-26", "04-20")] \
        + [("03-01", "03-07")]
    rows = [_stay(i, i, f"2025-{a}", z and f"2025-{z}") for i, (a, z) in enumerate(ends)]
    patient = spark.createDataFrame([(i, " Ward\n") for i in range(10)], "p_id bigint, department string")
    got = care.discharge_curve(spark.createDataFrame(rows, ADMISSION), patient).orderBy("day").collect()
    assert [(r.department, r.day, r.at_risk, r.discharged) for r in got] == [("Ward", 1, 10, 2), ("Ward", 3, 7, 3), ("Ward", 6, 1, 1)]
    assert [r.still_in for r in got] == pytest.approx([0.8, 0.8 * 4 / 7, 0.0])
