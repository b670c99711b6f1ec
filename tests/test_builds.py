import collections

import pytest

from tests.oracle import assert_same_rows
from wardflow.functions.text import clean_text
from wardflow.plans import builds
from wardflow.sources.tables import Tables

CASES = [
    (builds.run_lab_tests_build, builds.LAB_TESTS_BUILD_SQL),
    (builds.run_prescriptions_build, builds.PRESCRIPTIONS_BUILD_SQL),
    (builds.run_drugs_build, builds.DRUGS_BUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def _departments(df, key):
    return {r[key]: r.department for r in df.select(key, clean_text("department").alias("department")).collect()}


def test_lab_tests_invariants(spark, sf001):
    t = Tables(spark, sf001)
    rows = builds.run_lab_tests_build(spark, sf001).collect()
    pdept, ddept, ldept = _departments(t.patient, "p_id"), _departments(t.doctor, "d_id"), _departments(t.test_catalog, "l_id")
    assert sorted(r.t_id for r in rows) == list(range(1, len(rows) + 1))
    assert len({r.p_id for r in rows}) == len(rows)
    for r in rows:
        assert pdept[r.p_id] == ddept[r.d_id] == ldept[r.l_id]
    per_doctor = collections.Counter(r.d_id for r in rows)
    assert max(per_doctor.values()) <= 5


def test_nurse_assignments_invariants(spark, odd):
    t = Tables(spark, odd)
    rows = builds.nurse_assignments(t.labtest, t.doctor, t.nurse).collect()
    assert rows
    ndept, ddept = _departments(t.nurse, "n_id"), _departments(t.doctor, "d_id")
    positive = {(r.t_id, r.p_id) for r in t.labtest.where("result = 'Positive'").collect()}
    by_patient = collections.defaultdict(set)
    per_nurse = collections.Counter()
    for r in rows:
        by_patient[r.p_id].add(r.t_id)
        per_nurse[r.n_id] += 1
        assert (r.t_id, r.p_id) in positive
        assert ndept[r.n_id] == ddept[r.d_id] == r.department
    assert all(len(v) == 1 for v in by_patient.values())
    assert max(per_nurse.values()) <= 5
    keys = [(r.p_id, r.n_id) for r in rows]
    assert len(keys) == len(set(keys))


def test_nurse_draw_takes_min_of_cap_and_candidates(spark):
    lab = spark.createDataFrame([(i, 100 + i, 1 if i < 3 else 2, 1, None, "Positive", None) for i in range(12)],
                                "t_id bigint, p_id bigint, d_id bigint, l_id bigint, test_date date, result string, received_at timestamp")
    doctor = spark.createDataFrame([(1, "a", "Nephrology", None), (2, "b", "Gastroenterology", None)],
                                   "d_id bigint, name string, department string, contact string")
    nurse = spark.createDataFrame([(10 + i, "n", "Nephrology" if i < 4 else "Gastroenterology", None) for i in range(8)],
                                  "n_id bigint, name string, department string, contact string")
    rows = builds.nurse_assignments(lab, doctor, nurse).collect()
    per_nurse = collections.Counter(r.n_id for r in rows)
    assert all(per_nurse[n] == 3 for n in (10, 11, 12, 13))  # three Nephrology candidates
    assert all(per_nurse[n] == 5 for n in (14, 15, 16, 17))  # nine Gastroenterology candidates


def test_stay_dates_laws(spark, sf001):
    import datetime as dt
    rows = builds.run_stay_dates_derive(spark, sf001).collect()
    assert rows and len({r.p_id for r in rows}) == len(rows)
    test_dates = {r.t_id: r.test_date for r in Tables(spark, sf001).labtest.select("t_id", "test_date").collect()}
    end = dt.date(2025, 3, 31)
    for r in rows:
        if dt.date(2025, 1, 1) <= test_dates[r.t_id] <= end:
            # the clamp bounds admission below and discharge above, so only in-period tests keep this law
            assert -1 <= (r.discharge_date - r.admission_date).days <= 6
        assert r.admission_date >= dt.date(2025, 1, 1)
        if r.admission_date >= dt.date(2025, 3, 25):
            assert r.discharge_date == end


def test_admissions_build_rooms_fit(spark, sf001):
    t = Tables(spark, sf001)
    rows = builds.run_admissions_build(spark, sf001).collect()
    assert rows
    rdept, ddept = _departments(t.room, "room_id"), _departments(t.doctor, "d_id")
    assert sorted(r.a_id for r in rows) == list(range(1, len(rows) + 1))
    assert len({r.p_id for r in rows}) == len(rows)
    for r in rows:
        assert rdept[r.room_id] == ddept[r.d_id]


def test_history_invariants(spark, sf001):
    t = Tables(spark, sf001)
    rows = builds.run_history_build(spark, sf001).collect()
    assert rows
    ndept, ddept = _departments(t.nurse, "n_id"), _departments(t.doctor, "d_id")
    assert sorted(r.ph_id for r in rows) == list(range(1, len(rows) + 1))
    assert max(collections.Counter(r.n_id for r in rows).values()) <= 5
    assert max(len(v) for v in _group(rows, "d_id", "t_id").values()) <= 5
    notes = collections.Counter(r.note for r in rows)
    assert set(notes) <= {"Routine Checkup", "General Consultation", "Emergency Visit"}
    for r in rows:
        assert ndept[r.n_id] == ddept[r.d_id]


def _group(rows, key, value):
    out = collections.defaultdict(set)
    for r in rows:
        out[getattr(r, key)].add(getattr(r, value))
    return out


def test_warehouse_build_writes_every_table(spark, sf0001):
    rows = {r.table_name: r.rows for r in builds.run_hospital_warehouse_build(spark, sf0001).collect()}
    assert set(rows) == {"patient", "doctor", "nurse", "room", "test_catalog", "labtest", "prescription", "drug",
                         "admission", "history"}
    assert rows["labtest"] > 0 and rows["history"] > 0


def test_warehouse_build_equals_its_steps(spark, odd):
    import tempfile
    from wardflow.sources.warehouse import Warehouse
    t = Tables(spark, odd)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    builds.hospital_warehouse_build(t, wh).collect()
    lab = wh.read("labtest")
    assert lab.exceptAll(builds.build_lab_tests(t.patient, t.doctor, t.test_catalog)).count() == 0
    assert builds.build_lab_tests(t.patient, t.doctor, t.test_catalog).exceptAll(lab).count() == 0
    catalog = wh.read("test_catalog")
    for name, expected in [("prescription", builds.build_prescriptions(lab, catalog)),
                           ("drug", builds.build_drugs(lab, catalog)),
                           ("history", builds.build_history(lab, wh.read("doctor"), wh.read("nurse")))]:
        got = wh.read(name)
        assert got.count() == expected.count() and got.exceptAll(expected).count() == 0, name
    departments = {r.department for r in wh.read("patient").select("department").distinct().collect()}
    assert all(d is None or d == d.strip(" ") and "\r" not in d and "\n" not in d and "\t" not in d
               for d in departments)


def test_history_with_one_visit_per_patient(spark, sf001):
    t = Tables(spark, sf001)
    every, one = (builds.build_history(t.labtest, t.doctor, t.nurse, one_per_patient=flag).collect() for flag in (False, True))
    assert sorted(r.p_id for r in one) == sorted({r.p_id for r in every})
    assert {(r.t_id, r.n_id, r.note, r.note_date) for r in one} <= {(r.t_id, r.n_id, r.note, r.note_date) for r in every}
    assert sorted(r.ph_id for r in one) == list(range(1, len(one) + 1))
