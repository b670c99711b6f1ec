import collections
import datetime as dt

import pytest

from tests.oracle import duck_rows
from wardflow.plans import beds
from wardflow.plans.common import SQL_CLEAN, SQL_VALID_STAYS
from wardflow.sources.warehouse import Warehouse

DAY = dt.timedelta(1)


def _days(start, end):
    return [start + i * DAY for i in range(max((end - start).days, 1))]


def _check(got: dict, requests: list, rooms: list, stays: list, capacity: int = 3):
    """No room is overfilled by requests, and nobody goes without whom a room could take."""
    held = collections.Counter((r, d) for r, a, z in stays for d in _days(a, z))
    asked = {b: (dep, a, z) for b, dep, a, z in requests}
    wards = collections.defaultdict(list)
    for r, dep in rooms:
        wards[dep].append(r)
    assert set(got) == set(asked)
    taken = [(got[b], d) for b, (_, a, z) in asked.items() if got[b] is not None for d in _days(a, z)]
    held.update(taken)
    assert all(held[k] <= capacity for k in taken)
    for b, (dep, a, z) in asked.items():
        if got[b] is not None:
            assert got[b] in wards[dep]
        elif dep is not None and z >= a:
            assert not any(all(held[r, d] < capacity for d in _days(a, z)) for r in wards[dep]), b


@pytest.mark.parametrize("folder", ["odd", "sf0001", "sf001"])
def test_rooms_hold_everybody_and_nobody_is_left_out(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = beds.run_planned_bed_assignment(spark, folder).collect()
    _, requests = duck_rows(folder, f"SELECT b_id, {SQL_CLEAN.format(c='department')}, admission_date, discharge_date FROM bed_request")
    _, rooms = duck_rows(folder, f"SELECT room_id, {SQL_CLEAN.format(c='department')} FROM room")
    _, stays = duck_rows(folder, f"SELECT room_id, adm, dis FROM {SQL_VALID_STAYS} v WHERE room_id IS NOT NULL")
    got = {r.b_id: r.room_id for r in rows}
    assert len(got) == len(rows) and any(r is not None for r in got.values())
    _check(got, requests, rooms, stays)


def test_full_ward(spark):
    """Two rooms, one of them half full, and more requests than places; the written table holds the result."""
    monday = dt.date(2025, 1, 6)
    requests = [(i, "Ward\r", monday + (i % 3) * DAY, monday + (i % 3 + i % 4) * DAY) for i in range(40)]
    requests += [(100, "Elsewhere", monday, monday), (101, None, monday, monday), (102, "Ward", monday + DAY, monday), (103, "Ward", monday + 6 * DAY, monday + 7 * DAY)]
    rooms = [(1, "Ward"), (2, " Ward")]
    stays = [(i, 1, "2025-01-07", "2025-01-09", dt.datetime(2025, 1, 1)) for i in range(5)]
    admission = spark.createDataFrame(stays, "a_id bigint, room_id bigint, admission_date string, discharge_date string, updated_at timestamp")
    warehouse = Warehouse(spark)
    got = beds.planned_bed_assignment(spark.createDataFrame(requests, "b_id bigint, department string, admission_date date, discharge_date date"),
                                      spark.createDataFrame(rooms, "room_id bigint, department string"), admission, warehouse)
    result = {r.b_id: r.room_id for r in got.collect()}
    _check(result, [(b, d and d.strip(), a, z) for b, d, a, z in requests], [(1, "Ward"), (2, "Ward")],
           [(1, dt.date(2025, 1, 7), dt.date(2025, 1, 9))] * 5)
    assert result[100] is result[101] is result[102] is None and result[103] is not None
    assert {r.b_id: r.room_id for r in warehouse.read("planned_stays").collect()} == result


def test_request_beyond_its_week_fails(spark):
    request = spark.createDataFrame([(1, "Ward", dt.date(2025, 1, 10), dt.date(2025, 1, 15))],
                                    "b_id bigint, department string, admission_date date, discharge_date date")
    admission = spark.createDataFrame([], "a_id bigint, room_id bigint, admission_date string, discharge_date string, updated_at timestamp")
    with pytest.raises(Exception, match="beyond its week"):
        beds.planned_bed_assignment(request, spark.createDataFrame([(1, "Ward")], "room_id bigint, department string"), admission, Warehouse(spark)).collect()
