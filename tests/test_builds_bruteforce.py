"""Draw-based builds against a plain-Python brute force over the same small tables."""

import datetime as dt
import hashlib
import os

import pyarrow.parquet as pq
import pytest

from wardflow.plans import builds
from wardflow.sources.tables import Tables

SEED = 42


def h(tag, *keys):
    text = "|".join([str(SEED), tag, *[str(k) for k in keys]])
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16)


def clean(s):
    if s is None:
        return None
    return s.translate({13: None, 10: None, 9: None}).strip(" ")


def floyd(tag, key, m, k):
    take, acc = min(m, k), []
    for j in range(m - take, m):
        t = h(tag, key, j) % (j + 1)
        acc.append(j if t in acc else t)
    return acc


def rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def departments(tables_dir, name, key):
    return {r[key]: clean(r["department"]) for r in rows(tables_dir, name)}


def nurse_draws(candidates_by_dept, nurse_dept, tag):
    out = []
    for n_id, dept in nurse_dept.items():
        cands = candidates_by_dept.get(dept) if dept is not None else None
        if not cands:
            continue
        for pos in floyd(tag, n_id, len(cands), 5):
            out.append((n_id, cands[pos]))
    return out


def brute_nurse_assignments(tables_dir):
    doctor_dept = departments(tables_dir, "doctor", "d_id")
    nurse_dept = departments(tables_dir, "nurse", "n_id")
    tests = {r["t_id"]: r for r in rows(tables_dir, "labtest") if r["result"] == "Positive"}
    chosen = {}
    for t in tests.values():
        best = chosen.get(t["p_id"])
        if best is None or (h("assign_test", t["t_id"]), t["t_id"]) < (h("assign_test", best["t_id"]), best["t_id"]):
            chosen[t["p_id"]] = t
    by_dept = {}
    for p_id in sorted(chosen):
        t = chosen[p_id]
        dept = doctor_dept.get(t["d_id"])
        if t["d_id"] is not None and dept is not None:
            by_dept.setdefault(dept, []).append(t)
    return {(t["p_id"], n_id, t["t_id"], t["d_id"], nurse_dept[n_id], t["test_date"])
            for n_id, t in nurse_draws(by_dept, nurse_dept, "assign_nurse")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nurse_assignments_equal_brute_force(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    t = Tables(spark, tables_dir)
    got = {tuple(r) for r in builds.nurse_assignments(t.labtest, t.doctor, t.nurse).collect()}
    assert got == brute_nurse_assignments(tables_dir)


def _clamp(a, r, start=dt.date(2025, 1, 1), end=dt.date(2025, 3, 31), max_days=6):
    limit = a + dt.timedelta(days=max_days)
    adm = max(a, start)
    if limit < end:
        return adm, (r if r <= limit else limit)
    return adm, end


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stay_dates_equal_brute_force(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    cumulative = [1, 4, 6, 8, 9, 10]  # day offsets 0-5 weighted 1:3:2:2:1:1
    best = {}
    for p_id, n_id, t_id, d_id, _, test_date in brute_nurse_assignments(tables_dir):
        if test_date is None:
            continue
        a = h("admission_lag", p_id, n_id) % 2
        draw = h("stay_days", p_id, n_id) % 10
        c = next(i for i, w in enumerate(cumulative) if draw < w)
        b = h("discharge_lag", p_id, n_id) % 2
        adm, dis = _clamp(test_date + dt.timedelta(days=a), test_date + dt.timedelta(days=b + c))
        key = (adm, h("earliest", p_id, n_id), n_id)
        if p_id not in best or key < best[p_id][0]:
            best[p_id] = (key, (p_id, n_id, t_id, d_id, adm, dis))
    want = {v for _, v in best.values()}
    t = Tables(spark, tables_dir)
    got = {tuple(r) for r in builds.stay_dates_derive(t.labtest, t.doctor, t.nurse).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_equals_brute_force(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    doctor_dept = departments(tables_dir, "doctor", "d_id")
    nurse_dept = departments(tables_dir, "nurse", "n_id")
    tests = {r["t_id"]: r for r in rows(tables_dir, "labtest") if r["d_id"] in doctor_dept}
    per_doctor = {}
    for t in tests.values():
        per_doctor.setdefault(t["d_id"], []).append(t)
    by_dept = {}
    for d_id, ts in per_doctor.items():
        kept = sorted(ts, key=lambda t: (h("history_test", t["t_id"]), t["t_id"]))[:5]
        if doctor_dept[d_id] is not None:
            by_dept.setdefault(doctor_dept[d_id], []).extend(kept)
    for dept in by_dept:
        by_dept[dept].sort(key=lambda t: t["t_id"])
    drawn = sorted(((t["t_id"], n_id, t) for n_id, t in nurse_draws(by_dept, nurse_dept, "history_nurse")),
                   key=lambda x: (x[0], x[1]))
    want = set()
    for ph_id, (t_id, n_id, t) in enumerate(drawn, start=1):
        v = h("visit_type", t_id, n_id) % 9
        note = "Routine Checkup" if v < 3 else "General Consultation" if v < 5 else "Emergency Visit"
        note_date = dt.date(2025, 1, 1) + dt.timedelta(days=h("note_date", t_id, n_id) % 90)
        want.add((ph_id, t_id, n_id, t["p_id"], t["d_id"], note, note_date))
    t = Tables(spark, tables_dir)
    got = {tuple(r) for r in builds.build_history(t.labtest, t.doctor, t.nurse).collect()}
    assert got == want


def _iso(text):
    import re
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _brute_stays(tables_dir):
    cumulative = [1, 4, 6, 8, 9, 10]
    best = {}
    for p_id, n_id, t_id, d_id, dept, test_date in brute_nurse_assignments(tables_dir):
        if test_date is None:
            continue
        a = h("admission_lag", p_id, n_id) % 2
        draw = h("stay_days", p_id, n_id) % 10
        c = next(i for i, w in enumerate(cumulative) if draw < w)
        b = h("discharge_lag", p_id, n_id) % 2
        adm, dis = _clamp(test_date + dt.timedelta(days=a), test_date + dt.timedelta(days=b + c))
        key = (adm, h("earliest", p_id, n_id), n_id)
        if p_id not in best or key < best[p_id][0]:
            best[p_id] = (key, (p_id, n_id, t_id, d_id, dept, adm, dis))
    return [v for _, v in best.values()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_admissions_equal_brute_force(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    room_dept = departments(tables_dir, "room", "room_id")
    latest = {}
    for r in rows(tables_dir, "admission"):
        if r["a_id"] not in latest or r["updated_at"] > latest[r["a_id"]]["updated_at"]:
            latest[r["a_id"]] = r
    existing = []
    for r in latest.values():
        adm, dis = _iso(r["admission_date"]), _iso(r["discharge_date"])
        if adm and dis and r["room_id"] in room_dept:
            existing.append((r["room_id"], adm, dis))
    rooms_by_dept = {}
    for room_id, dept in sorted(room_dept.items()):
        rooms_by_dept.setdefault(dept, []).append(room_id)
    built = []
    for p_id, n_id, t_id, d_id, dept, adm, dis in _brute_stays(tables_dir):
        counts = {}
        for room_id, e_adm, e_dis in existing:
            if room_dept[room_id] == dept and e_adm < dis and e_dis > adm:
                counts[room_id] = counts.get(room_id, 0) + 1
        free = [r for r in rooms_by_dept.get(dept, []) if counts.get(r, 0) < 3]
        if free:
            built.append((p_id, d_id, n_id, free[h("admission_room", p_id) % len(free)], adm, dis))
    built.sort(key=lambda x: (h("admission_order", x[0]), x[0]))
    want = {(i, *b) for i, b in enumerate(built, start=1)}
    t = Tables(spark, tables_dir)
    got = {tuple(r) for r in builds.build_admissions(t.labtest, t.doctor, t.nurse, t.room, t.admission).collect()}
    assert got == want
