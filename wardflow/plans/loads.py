"""Loading the warehouse: typed dimension loads, typed patients, inferred exports,
typed appends of lab results and the admission change-feed merge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.functions.dates import parse_iso_date
from wardflow.functions.text import clean_text
from wardflow.operators.quality import union_all
from wardflow.operators.versions import latest_version
from wardflow.plans.common import SQL_CLEAN, SQL_ISO_DATE
from wardflow.session import materialize
from wardflow.sources.csv import load_csv, load_csv_inferred
from wardflow.sources.schemas import DIMENSIONS, SCHEMAS, key_column
from wardflow.sources.tables import Tables, read_by_position, table_path
from wardflow.sources.warehouse import Warehouse, check_columns

# Code columns that must stay text when a type guesser reads exported files.
CODE_COLUMNS = ("loinc", "ndc_code")


def clean_dimension(df: DataFrame) -> DataFrame:
    """The dimension with its department text cleaned; every other column unchanged."""
    return df.withColumn("department", clean_text("department"))


def dimension_load_clean(spark: SparkSession, tables_dir: str, warehouse: Warehouse) -> DataFrame:
    """Load the five dimensions with declared types (bound by position), write each with a
    cleaned department, and return (table_name, id, department_clean) for every row."""
    loaded = {name: clean_dimension(read_by_position(spark, table_path(tables_dir, name), SCHEMAS[name]))
              for name in DIMENSIONS}
    written = warehouse.replace_all(loaded)
    return union_all([written[name].select(F.lit(name).alias("table_name"),
                                           F.col(key_column(name)).alias("id"),
                                           F.col("department").alias("department_clean"))
                      for name in DIMENSIONS])


DIMENSION_LOAD_CLEAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, {key_column(n)} AS id, {SQL_CLEAN.format(c='department')} AS department_clean "
    f"FROM {n}" for n in DIMENSIONS)


def typed_patients(patient: DataFrame) -> DataFrame:
    """Patients with birth_date typed from ISO text (else null) and a status:
    'ok', 'missing' (null or empty text) or 'invalid'."""
    text = F.col("birth_date")
    parsed = parse_iso_date(text)
    status = (F.when(parsed.isNotNull(), F.lit("ok"))
              .when(text.isNull() | (text == ""), F.lit("missing"))
              .otherwise(F.lit("invalid")))
    return patient.withColumns({"birth_date_text": text, "birth_date": parsed, "status": status})


def patient_typed_load(patient: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the typed patient table and quarantine rows with an invalid birth date text;
    return p_id, birth_date, status, birth_date_text for every patient row."""
    typed = warehouse.replace(typed_patients(patient), "patient_typed")
    warehouse.replace(typed.where(F.col("status") == "invalid")
                      .select("p_id", "birth_date_text", "status"), "patient_quarantine")
    return typed.select("p_id", "birth_date", "status", "birth_date_text")


PATIENT_TYPED_LOAD_SQL = f"""
SELECT p_id, {SQL_ISO_DATE.format(c='birth_date')} AS birth_date,
       CASE WHEN {SQL_ISO_DATE.format(c='birth_date')} IS NOT NULL THEN 'ok'
            WHEN birth_date IS NULL OR birth_date = '' THEN 'missing' ELSE 'invalid' END AS status,
       birth_date AS birth_date_text
FROM patient
"""


def inferred_schema_report(spark: SparkSession, exports: dict[str, str],
                           text_columns: tuple[str, ...] = CODE_COLUMNS) -> DataFrame:
    """Read exported CSV files with inferred types (codes pinned to text) and report
    each loaded column's type with the table's row count:
    table_name, column_name, data_type, rows."""
    parts = []
    for name, path in exports.items():
        loaded = load_csv_inferred(spark, path, text_columns)
        types = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                   F.lit(f.dataType.simpleString()).alias("data_type"))
                          for f in loaded.schema.fields])
        parts.append(loaded.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), F.inline(types), "rows"))
    return union_all(parts)


def typed_csv_load(spark: SparkSession, exports: dict[str, str], warehouse: Warehouse) -> DataFrame:
    """Load dimension CSV files with their declared types into warehouse tables.

    ``exports`` maps table names to CSV folders.  Returns every loaded row in one layout:
    table_name, id, name and the other columns, null where a table lacks them.
    """
    tables = warehouse.replace_all({name: load_csv(spark, path, SCHEMAS[name]) for name, path in exports.items()})
    parts = [df.withColumnsRenamed({df.columns[0]: "id", "test_name": "name"}).withColumn("table_name", F.lit(name))
             for name, df in tables.items()]
    columns = [F.col(c) for c in ("table_name", "id", "name", "age", "gender", "birth_date", "department", "contact",
                                  "floor_number", "room_number", "loinc")]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*columns)


def fact_append(batch: DataFrame, warehouse: Warehouse, target: str = "labtest",
                schema: StructType = SCHEMAS["labtest"]) -> DataFrame:
    """Append ``batch`` to the typed table ``target`` through its column list.

    Columns bind by name and must have exactly the declared types, or the batch is
    rejected before anything is written.  Appending is not a merge: every row is
    kept, copies included.
    """
    rows = check_columns(batch, schema)
    if not warehouse.exists(target):
        warehouse.replace(batch.sparkSession.createDataFrame([], schema), target)
    return warehouse.append(rows, target, schema)


FACT_APPEND_SQL = "SELECT * FROM labtest"


def append_admission_versions(warehouse: Warehouse, feed: DataFrame) -> None:
    """Add a batch of the admission change feed to the stay store's version log.

    The log keeps every distinct (a_id, updated_at) version seen and only ever grows:
    a batch appends the versions the log does not hold yet, so replaying a batch,
    feeding batches in any order or after a restart gives the same log.
    """
    schema = SCHEMAS["admission"]
    incoming = check_columns(feed, schema).distinct()
    if warehouse.exists("admission_versions"):
        known = warehouse.read("admission_versions", schema).select("a_id", "updated_at")
        incoming = incoming.join(known, ["a_id", "updated_at"], "left_anti")
    warehouse.append(materialize(incoming), "admission_versions", schema)


def rebuild_current_stays(warehouse: Warehouse) -> DataFrame:
    """Write and return the current stays of the version log.

    Per a_id they hold the latest version unchanged plus ``versions``, the number of
    distinct versions.
    """
    schema = SCHEMAS["admission"]
    stored = warehouse.read("admission_versions", schema)
    # both halves combine map-side (a partial count, a partial top-1), so a stay with
    # a very long version history is never sorted in one task
    versions = stored.groupBy("a_id").agg(F.count(F.lit(1)).alias("versions"))
    current = latest_version(stored, ["a_id"], "updated_at").join(versions, "a_id")
    return warehouse.replace(current.select(*schema.fieldNames(), "versions"), "current_stays")


def merge_admission_versions(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Merge a batch of the admission change feed into the stay store; return current stays."""
    append_admission_versions(warehouse, feed)
    return rebuild_current_stays(warehouse)


ADMISSION_UPSERT_SQL = """
SELECT a_id, p_id, d_id, n_id, room_id, admission_date, discharge_date, updated_at,
       count(*) OVER (PARTITION BY a_id) AS versions
FROM (SELECT DISTINCT * FROM admission) v
QUALIFY row_number() OVER (PARTITION BY a_id ORDER BY updated_at DESC) = 1
"""


def run_dimension_load_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return dimension_load_clean(spark, tables_dir, Warehouse(spark, out_dir, "dimensions"))


def run_patient_typed_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return patient_typed_load(Tables(spark, tables_dir).patient, Warehouse(spark, out_dir, "patients"))


def run_fact_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return fact_append(Tables(spark, tables_dir).labtest, Warehouse(spark, out_dir, "fact-append"))


def run_admission_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return merge_admission_versions(Warehouse(spark, out_dir, "admission-upsert"),
                                    Tables(spark, tables_dir).admission)
