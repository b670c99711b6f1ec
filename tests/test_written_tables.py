"""The tables that jobs must write hold what the jobs return."""

import tempfile

from pyspark.sql import functions as F

from wardflow.functions.text import clean_text
from wardflow.plans import builds, loads
from wardflow.sources.schemas import DIMENSIONS, SCHEMAS
from wardflow.sources.tables import Tables
from wardflow.sources.warehouse import Warehouse


def test_admissions_build_appends_in_admission_layout(spark, sf0001):
    out = tempfile.mkdtemp(prefix="adm-")
    built = builds.run_admissions_build(spark, sf0001, out).collect()
    table = Warehouse(spark, out).read("admission", SCHEMAS["admission"])
    assert table.columns == SCHEMAS["admission"].fieldNames()
    got = {(r.a_id, r.room_id, r.admission_date) for r in table.collect()}
    assert got == {(r.a_id, r.room_id, r.admission_date.isoformat()) for r in built}


def test_typed_patient_load_quarantines_invalid_text(spark, odd):
    out = tempfile.mkdtemp(prefix="pat-")
    result = loads.run_patient_typed_load(spark, odd, out)
    invalid = {r.p_id for r in result.where("status = 'invalid'").collect()}
    quarantine = Warehouse(spark, out).read("patient_quarantine").collect()
    assert invalid and {r.p_id for r in quarantine} == invalid
    assert all(r.birth_date_text for r in quarantine)


def test_dimension_load_writes_cleaned_tables(spark, odd):
    out = tempfile.mkdtemp(prefix="dims-")
    loads.run_dimension_load_clean(spark, odd, out).collect()
    wh, t = Warehouse(spark, out), Tables(spark, odd)
    for name in DIMENSIONS:
        written, raw = wh.read(name), getattr(t, name)
        assert written.count() == raw.count()
        expected = raw.withColumn("department", clean_text("department"))
        assert written.exceptAll(expected).count() == 0, name
        assert written.where(F.col("department").contains("\r")).count() == 0
