import collections
import datetime as dt
import random

import pytest

from tests.oracle import assert_same_rows, duck_rows
from wardflow.plans import research, surveillance
from wardflow.plans.common import SQL_CLEAN, SQL_CURRENT_STAYS, SQL_ISO_DATE

DAY = dt.timedelta(1)


def test_alerts_match_reference_sql(spark, tables_dir, sf001):
    for folder in (tables_dir, sf001):
        assert_same_rows(surveillance.run_positive_test_alerts(spark, folder), folder, surveillance.POSITIVE_TEST_ALERTS_SQL)


def test_first_positives_of_a_test_raise_an_alert(spark):
    # test 1 is positive every day; test 2 appears on the 20th day, test 3 on a day without a full baseline
    start = dt.date(2025, 1, 1)
    rows = [(i, 1, start + i * DAY, "Positive") for i in range(30)]
    rows += [(100 + i, 2, start + 19 * DAY, "Positive") for i in range(3)] + [(200 + i, 3, start + 8 * DAY, "Positive") for i in range(9)]
    rows += [(100, 2, start + 19 * DAY, "Positive"), (300, 4, None, "Positive"), (301, 4, start + 19 * DAY, "positive")]
    labtest = spark.createDataFrame(rows, "t_id bigint, l_id bigint, test_date date, result string")
    assert [tuple(r) for r in surveillance.positive_test_alerts(labtest).collect()] == [(2, start + 19 * DAY, 3, 0.0, 0.0)]


def _chains(positive: dict, stays: list, days: int = 7) -> dict:
    """Day by day: who shares a room with somebody infectious."""
    found = {}
    for n in range(min((d for d in positive.values()), default=dt.date.max).toordinal(), max((s[3] for s in stays), default=dt.date.min).toordinal() + 9):
        day = dt.date.fromordinal(n)
        rooms = collections.defaultdict(set)
        for p, room, a, z in stays:
            if a <= day < z:
                rooms[room].add(p)
        new = {p: (day, 0, None) for p, d in positive.items() if d == day and p not in found}
        for people in rooms.values():
            sources = [(found[q][1], q) for q in people if q in found and 0 < (day - found[q][0]).days <= days]
            for p in people:
                if sources and p not in found and (p not in new or new[p][1]):
                    steps, by = min(sources)
                    new[p] = min(new.get(p, (day, steps + 1, by)), (day, steps + 1, by))
        found |= new
    return found


def _compare_chains(spark, positive: dict, stays: list):
    flu = spark.createDataFrame([(1, research.INFLUENZA), (2, research.INFLUENZA + " ")], "l_id bigint, test_name string")
    labtest = spark.createDataFrame([(p, 1, d, "Positive") for p, d in positive.items()] + [(1, 2, dt.date(2025, 1, 1), "Positive")],
                                    "p_id bigint, l_id bigint, test_date date, result string")
    admission = spark.createDataFrame([(i, p, r, str(a), str(z), dt.datetime(2025, 1, 1)) for i, (p, r, a, z) in enumerate(stays)],
                                      "a_id bigint, p_id bigint, room_id bigint, admission_date string, discharge_date string, updated_at timestamp")
    got = {r.p_id: (r.day, r.steps, r.exposed_by) for r in surveillance.exposure_chains(labtest, flu, admission).collect()}
    assert got == _chains(positive, stays)
    return got


def test_chains_equal_a_daily_simulation(spark):
    rnd = random.Random(4)
    start = dt.date(2025, 1, 1)
    stays = []
    for p in range(150):
        for _ in range(rnd.choice([1, 1, 2])):
            a = start + rnd.randrange(50) * DAY
            stays.append((p, rnd.randrange(12), a, a + rnd.randrange(0, 12) * DAY))
    positive = {p: start + rnd.randrange(60) * DAY for p in rnd.sample(range(150), 12)}
    got = _compare_chains(spark, positive, stays)
    assert max(steps for _, steps, _ in got.values()) >= 3


def test_one_job_follows_a_chain_for_a_week(spark):
    # patient i shares room i with patient i + 1 on day i, and only patient 0 is known
    stays = [(p, room, room, room + 1, None if p else -1, 0, None, 9) for room in range(7) for p in (room, room + 1)]
    present = spark.createDataFrame(stays, "p_id bigint, room_id bigint, adm int, end int, day int, steps int, exposed_by bigint, last int")
    found = surveillance._exposed(present, 0, 7).collect()
    assert sorted((r.p_id, r.exposed_on, r.steps, r.exposed_by) for r in found) == [(p, p - 1, p, p - 1) for p in range(1, 8)]


def test_chains_years_apart(spark):
    days = [dt.date(1999, 12, 30), dt.date(2025, 1, 1)]
    stays = [(20 * i + p, room, d + room * DAY, d + (room + 2) * DAY) for i, d in enumerate(days) for room in range(12) for p in (room, room + 1)]
    got = _compare_chains(spark, {20 * i: d for i, d in enumerate(days)}, stays)
    assert max(day for day, *_ in got.values()) > days[1] and len(got) > 15


def test_chains_of_the_stored_tables(spark, tables_dir):
    iso = {c: SQL_ISO_DATE.format(c=f"{c}_date") for c in ("admission", "discharge")}
    _, stays = duck_rows(tables_dir, f"""
        SELECT p_id, room_id, {iso['admission']}, CASE WHEN discharge_date IS NULL THEN DATE '2025-04-01' ELSE {iso['discharge']} END AS z
        FROM {SQL_CURRENT_STAYS} v WHERE room_id IS NOT NULL AND {iso['admission']} IS NOT NULL AND z IS NOT NULL""")
    _, positive = duck_rows(tables_dir, f"""
        SELECT p_id, min(test_date) FROM labtest JOIN test_catalog USING (l_id)
        WHERE test_name = '{research.INFLUENZA}' AND result = 'Positive' AND test_date IS NOT NULL GROUP BY 1""")
    got = {r.p_id: (r.day, r.steps, r.exposed_by) for r in surveillance.run_exposure_chains(spark, tables_dir).collect()}
    assert got == _chains(dict(positive), stays) and got


def test_extract_keeps_tests_and_hides_patients(spark, tables_dir):
    rows = research.run_deidentified_test_extract(spark, tables_dir, "made-up secret").collect()
    _, tests = duck_rows(tables_dir, f"""
        SELECT t.p_id, t.l_id, t.result, (t.test_date - min(t.test_date) OVER (PARTITION BY t.p_id))::INTEGER,
               least(p.age // 10 * 10, 90), CASE lower(trim(p.gender, ' ')) WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male'
               WHEN 'other' THEN 'Other' END, {SQL_CLEAN.format(c='p.department')}
        FROM (SELECT DISTINCT t_id, p_id, l_id, test_date, result FROM labtest WHERE test_date IS NOT NULL) t JOIN patient p USING (p_id)""")
    people = {t[0]: t[4:] for t in tests}
    sizes = collections.Counter(people.values())
    want = collections.defaultdict(list)
    for p, *test, _, _, _ in tests:
        want[p].append((test, people[p] if sizes[people[p]] >= 5 else (None, None, None)))
    got = collections.defaultdict(list)
    for r in rows:
        got[r.research_id].append(([r.l_id, r.result, r.day], (r.age_band, r.gender, r.department)))
    assert sorted(sorted(map(repr, v)) for v in got.values()) == sorted(sorted(map(repr, v)) for v in want.values())
    assert not set(got) & set(want)
    other = {r.research_id for r in research.run_deidentified_test_extract(spark, tables_dir, "another made-up secret").collect()}
    assert len(other) == len(got) and not other & set(got)


def test_extract_keeps_its_secret_for_the_session(spark, odd):
    first, second = (sorted(map(repr, research.run_deidentified_test_extract(spark, odd).collect())) for _ in range(2))
    assert first == second


@pytest.mark.parametrize("seed", [1, 2])
def test_controls_are_comparable_and_used_once(spark, tables_dir, seed):
    from wardflow.sources.tables import Tables
    t = Tables(spark, tables_dir)
    pairs = research.matched_controls(t.labtest, t.test_catalog, t.patient, seed).collect()
    _, people = duck_rows(tables_dir, f"""
        SELECT p.p_id, bool_or(t.result = 'Positive'), p.age // 10, p.gender, {SQL_CLEAN.format(c='p.department')}
        FROM labtest t JOIN test_catalog c USING (l_id) JOIN patient p ON p.p_id = t.p_id
        WHERE c.test_name = '{research.INFLUENZA}' AND t.result IN ('Positive', 'Negative') GROUP BY ALL""")
    traits = {p: t for p, _, *t in people}
    cases = {p for p, case, *_ in people if case}
    assert sorted(r.p_id for r in pairs) == sorted(cases)
    used = [r.control_id for r in pairs if r.control_id is not None]
    assert len(set(used)) == len(used) and not set(used) & cases
    assert all(traits[r.p_id] == traits[r.control_id] and None not in traits[r.p_id] for r in pairs if r.control_id is not None)
    groups = collections.defaultdict(lambda: [0, 0])
    for p, t in traits.items():
        if None not in t:
            groups[tuple(t)][p in cases] += 1
    assert len(used) == sum(map(min, groups.values()))
