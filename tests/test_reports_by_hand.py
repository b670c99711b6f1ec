"""Reports over a few invented rows, with the expected result written out."""

import datetime as dt
from types import SimpleNamespace

from tests.test_plans import plan_text
from wardflow.plans import audits, operations, stays
from wardflow.sources.schemas import FOREIGN_KEYS, SCHEMAS

D = dt.date
OLD, NEW = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)


def hospital(spark, **rows):
    """All tables, empty but for the given rows."""
    return SimpleNamespace(**{n: spark.createDataFrame(rows.get(n, []), s) for n, s in SCHEMAS.items()})


def people(name, *keys):
    return [(k, *[None] * (len(SCHEMAS[name]) - 1)) for k in keys]


def test_patient_journey(spark):
    seen = (10, 1, 5, 7, D(2025, 2, 3), "Positive", OLD)
    t = hospital(
        spark, patient=people("patient", 1, 2),
        labtest=[seen, (*seen[:-1], NEW),  # delivered twice
                 (11, 1, 5, 7, D(2025, 1, 9), "Negative", OLD), (12, 1, None, 7, None, "positive", OLD),
                 (13, 99, 5, 7, D(2025, 1, 1), "Positive", OLD)],  # of no known patient
        prescription=[(20, 1, 5, 1, 10), (21, 1, 5, 1, 10)],
        drug=[(30, 1, None, None, None, None)],
        admission=[(40, 1, 5, 6, 8, "2025-01-01", None, OLD), (40, 1, 5, 6, 8, "2025-03-01", None, NEW),
                   (41, 1, 5, 6, 8, "2025/01/02", None, OLD)],
        history=[(50, 1, 5, 6, "cough", None), (50, 1, 5, 6, "cough", None)])
    got = operations.patient_journey(t.patient, t.labtest, t.prescription, t.drug, t.admission, t.history)
    assert sorted(map(tuple, got.collect())) == [
        (1, 3, 1, D(2025, 1, 9), D(2025, 2, 3), 2, 1, 2, D(2025, 3, 1), 1),
        (2, 0, 0, None, None, 0, 0, 0, None, 0)]


def test_current_inpatients(spark):
    def stay(a_id, admitted, discharged, at=OLD):
        return (a_id, 1, 5, 6, None, admitted, discharged, at)

    t = hospital(spark, admission=[
        stay(1, "2025-03-30", None), stay(2, "2025-03-31", "2025-04-01"), stay(3, "2025-03-01", "2025-03-31"),
        stay(4, "2025-03-01", "soon"), stay(5, "2025-02-30", None), stay(6, "2025-04-01", None), stay(7, None, None),
        stay(8, "2025-03-01", None), stay(8, "2025-03-01", "2025-03-02", NEW)])
    assert sorted(map(tuple, stays.current_inpatients(t.admission).collect())) == [
        (1, 1, None, D(2025, 3, 30), 1), (2, 1, None, D(2025, 3, 31), 0)]


def test_foreign_key_audit(spark):
    t = hospital(
        spark, patient=people("patient", 1), doctor=people("doctor", 5), nurse=people("nurse", 6), room=people("room", 8),
        labtest=[(10, 1, 5, 7, None, None, OLD), (10, 1, 5, 7, None, None, NEW), (11, None, 1, None, None, None, OLD)],
        admission=[(40, 1, 5, 6, 8, None, None, OLD), (40, 1, 5, 6, 9, None, None, NEW), (40, 1, 5, 5, 10, None, None, NEW)],
        history=[(50, 2, 5, 6, None, None)])
    assert sorted(map(tuple, audits.foreign_key_audit(t).collect())) == [
        ("admission.n_id", 40, 5), ("admission.room_id", 40, 9), ("admission.room_id", 40, 10),
        ("history.p_id", 50, 2), ("labtest.d_id", 11, 1), ("labtest.l_id", 10, 7)]


def test_references_of_a_fact_share_one_scan(spark, sf0001):
    facts, parents = ({fk[i] for fk in FOREIGN_KEYS} for i in (0, 2))
    scans = plan_text(audits.run_foreign_key_audit(spark, sf0001)).count("\nLocation: ")
    assert 0 < scans <= 2 * len(facts) + len(parents)  # facts are read for their values, then for the rows at fault
