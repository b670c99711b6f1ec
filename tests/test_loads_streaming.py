import os
import tempfile

import pytest
from pyspark.sql import functions as F
from wardflow.plans import loads
from wardflow.sources.csv import load_csv, load_csv_inferred, write_csv
from wardflow.sources.schemas import SCHEMAS
from wardflow.sources.tables import Tables
from wardflow.sources.warehouse import SchemaMismatch, Warehouse


def test_append_twice_doubles_and_rejects_wrong_types(spark, sf0001):
    lab = Tables(spark, sf0001).labtest
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="append-"))
    loads.fact_append(lab, wh)
    assert loads.fact_append(lab, wh).count() == 2 * lab.count()
    with pytest.raises(SchemaMismatch):
        loads.fact_append(lab.withColumn("p_id", F.col("p_id").cast("int")), wh)


def test_upsert_is_order_free_and_idempotent(spark, odd):
    adm = Tables(spark, odd).admission
    one = Warehouse(spark, tempfile.mkdtemp(prefix="upsert-"))
    whole = {tuple(r) for r in loads.merge_admission_versions(one, adm).collect()}
    parts = adm.randomSplit([0.3, 0.3, 0.4], seed=1)
    many = Warehouse(spark, tempfile.mkdtemp(prefix="upsert-"))
    for part in [parts[2], parts[0], parts[1], parts[0]]:  # out of order, one batch replayed
        result = loads.merge_admission_versions(many, part)
    assert {tuple(r) for r in result.collect()} == whole


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_round_trip_is_exact_and_keeps_codes_as_text(spark, scale):
    drug = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).drug
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "drug")
    write_csv(drug, path)
    typed = load_csv(spark, path, SCHEMAS["drug"])
    assert typed.count() == drug.count()
    assert typed.exceptAll(drug).count() == 0 and drug.exceptAll(typed).count() == 0
    inferred = load_csv_inferred(spark, path, ["loinc", "ndc_code"])
    assert dict(inferred.dtypes)["loinc"] == "string" and dict(inferred.dtypes)["ndc_code"] == "string"
    assert inferred.where("ndc_code LIKE '0%'").count() == drug.where("ndc_code LIKE '0%'").count()


def _split_feed(spark, src_dir, name, parts, key):
    """Write one table as several files, to be streamed in two runs."""
    df = Tables(spark, src_dir).__getattr__(name)
    folder = tempfile.mkdtemp(prefix="feed-")
    ordered = df.withColumn("_part", F.abs(F.hash(key)) % parts)
    for i in range(parts):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/chunk{i}")
    return folder


def test_warehouse_replaces_existing_tables_only_with_consent(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    df = spark.range(3)
    Warehouse(spark, root).replace(df, "t")
    with pytest.raises(FileExistsError):
        Warehouse(spark, root).replace(df, "t")  # a later run, no consent
    again = Warehouse(spark, root, replace_existing=True)
    assert again.replace(spark.range(5), "t").count() == 5
    assert again.replace(spark.range(2), "t").count() == 2  # its own table, same run


def test_typed_csv_binds_by_position_despite_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "room.csv")
    with open(path, "w", newline="") as f:
        # a room export whose third header is misspelled, with Windows line ends
        f.write("RoomID,Floornumber,Roomnuumber,Department\r\n1,1,1,Nephrology\r\n2,1,2,Internal Medicine\r\n")
    rows = load_csv(spark, path, SCHEMAS["room"]).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 1, "Nephrology"), (2, 1, 2, "Internal Medicine")]
    with open(os.path.join(folder, "bad.csv"), "w") as f:
        f.write("RoomID,Floornumber,Roomnuumber,Department\nx,1,1,Nephrology\n")
    with pytest.raises(Exception):
        load_csv(spark, os.path.join(folder, "bad.csv"), SCHEMAS["room"]).collect()


def test_position_load_rejects_a_column_of_the_wrong_type(spark, sf0001):
    from wardflow.sources.tables import read_by_position
    bad = Tables(spark, sf0001).room.withColumn("floor_number", F.col("floor_number").cast("string"))
    path = os.path.join(tempfile.mkdtemp(prefix="room-"), "room.parquet")
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_by_position(spark, path, SCHEMAS["room"])
    renamed = Tables(spark, sf0001).room.toDF("a", "b", "c", "d")
    path2 = os.path.join(tempfile.mkdtemp(prefix="room-"), "room.parquet")
    renamed.write.parquet(path2)
    assert read_by_position(spark, path2, SCHEMAS["room"]).columns == SCHEMAS["room"].fieldNames()
