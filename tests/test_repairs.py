"""Hand-written cases of rules that a reader could easily get wrong; all rows are invented."""

import datetime as dt
import os

from wardflow.operators.stats import mann_whitney_of_counts
from wardflow.plans import loads, risk
from wardflow.sources.csv import load_csv, write_csv
from wardflow.sources.schemas import SCHEMAS
from wardflow.sources.tables import Tables


def test_partner_answer_counts_only_after_yes(spark):
    rows = [(1, None, "off-list"), (2, "Yes", "off-list"), (3, "No / No Partner", "off-list"), (4, "Yes", None)]
    df = spark.createDataFrame(rows, "response_id bigint, q7 string, q8 string")
    base = {"sex": "'Female'", "height_cm": "160", "weight_kg": "60", "age": "30", "q4": "'No'",
            "q5": "'3 to 12 months ago'", "q6": "'Yes, definitely'", "q9": "'No'", "q10": "array()"}
    df = df.selectExpr("*", *[f"{v} AS {k}" for k, v in base.items()]).withColumn("errors", risk.validation_errors())
    assert {r.response_id: r.errors for r in df.collect()} == {1: ["q7"], 2: ["q8"], 3: [], 4: ["q8"]}


def test_rank_sum_test_takes_billions_of_rows(spark):
    n = 4_000_000_000  # products of such counts do not fit 64-bit integers
    got = mann_whitney_of_counts(spark.createDataFrame([(0, n, 0), (1, 0, n)], "v int, na bigint, nb bigint"), "v").first()
    assert (got.n_a, got.n_b, got.u) == (n, n, 0.0) and got.z < -1e4


def test_csv_round_trip_is_exact(spark, tmp_path):
    odd = [(1, " a\r\nb ", 'say "x", y', "12345-6"), (2, "", None, "\t"), (3, "back\\slash", "", None), (4, "é\nü", '"', " ")]
    df = spark.createDataFrame(odd, SCHEMAS["doctor"])
    write_csv(df, str(tmp_path / "doctor"))
    assert sorted(map(tuple, load_csv(spark, str(tmp_path / "doctor"), SCHEMAS["doctor"]).collect())) == odd


def test_catalog_survives_both_loaders(spark, sf0001, tmp_path):
    catalog = Tables(spark, sf0001).test_catalog
    path = os.path.join(tmp_path, "test_catalog")
    write_csv(catalog, path)
    want = sorted(map(repr, catalog.collect()))
    assert sorted(map(repr, load_csv(spark, path, SCHEMAS["test_catalog"]).collect())) == want
    report = {r.column_name: (r.data_type, r.rows) for r in loads.inferred_schema_report(spark, {"test_catalog": path}).collect()}
    assert report["l_id"] in (("int", 420), ("bigint", 420)) and report["loinc"] == ("string", 420)
