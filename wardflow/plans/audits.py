"""Warehouse audits: primary keys, references, length limits, date ranges, departments.

The raw feeds carry copies, versions, orphans, over-long text and unreadable
dates.  These jobs report them instead of rejecting rows, so a data team can see
what each load would break.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.dates import PERIOD_END, PERIOD_START, parse_iso_date
from wardflow.functions.text import clean_text
from wardflow.operators.quality import (date_range_counts, key_violations, length_violations,
                                        orphan_references, union_all)
from wardflow.plans.common import SQL_CLEAN, SQL_CURRENT_STAYS, SQL_ISO_DATE, current_stays
from wardflow.sources.schemas import DIMENSIONS, FOREIGN_KEYS, LENGTH_LIMITS, SCHEMAS, key_column
from wardflow.sources.tables import Tables

KEYED_TABLES = (*DIMENSIONS, "labtest", "prescription", "drug", "admission", "history")


def primary_key_audit(tables: Tables, names: tuple[str, ...] = KEYED_TABLES) -> DataFrame:
    """Null keys and keys held by more than one row, for every listed table."""
    return union_all([key_violations(getattr(tables, n), key_column(n), n) for n in names])


def _pk_sql(name: str) -> str:
    key = key_column(name)
    cols = ", ".join(SCHEMAS[name].fieldNames())
    return (f"SELECT '{name}' AS table_name, {key}::BIGINT AS key_value, sum(c)::BIGINT AS rows, "
            f"count(*)::BIGINT AS distinct_rows FROM (SELECT {cols}, count(*) AS c FROM {name} "
            f"GROUP BY ALL) g GROUP BY {key} HAVING sum(c) > 1 OR {key} IS NULL")


PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_pk_sql(n) for n in KEYED_TABLES)


def foreign_key_audit(tables: Tables) -> DataFrame:
    """Distinct fact rows whose reference to a dimension key matches no row.

    Each fact table is unpacked into one row per reference, so its references share one
    scan; all tables are then stacked and checked together.
    """
    def reference(child: str, column: str, parent: str) -> Column:
        return F.struct(F.lit(f"{child}.{column}").alias("fk_name"), F.lit(parent).alias("parent"),
                        F.col(key_column(child)).alias("child_id"), F.col(column).alias("missing_value"))

    refs = union_all([
        getattr(tables, child).select(F.inline(F.array(*[
            reference(child, column, parent) for c, column, parent, _ in FOREIGN_KEYS if c == child])))
        for child in dict.fromkeys(fk[0] for fk in FOREIGN_KEYS)])
    parent_names = sorted({(parent, key) for _, _, parent, key in FOREIGN_KEYS})
    parents = union_all([getattr(tables, parent).select(F.lit(parent).alias("parent"),
                                                        F.col(key).alias("missing_value"))
                         for parent, key in parent_names])
    return orphan_references(refs, parents)


FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{child}.{column}' AS fk_name, c.{key_column(child)}::BIGINT AS child_id, "
    f"c.{column}::BIGINT AS missing_value FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{column})"
    for child, column, parent, parent_key in FOREIGN_KEYS)


def length_limit_audit(tables: Tables) -> DataFrame:
    """Values longer than the declared limit, per limited text column; one pass per table."""
    return union_all([length_violations(getattr(tables, t), limits, t)
                      for t, limits in LENGTH_LIMITS.items()])


LENGTH_LIMIT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS limit_chars, "
    f"(count(*) FILTER (WHERE length({c}) > {n}))::BIGINT AS over_limit, "
    f"max(length({c}))::INTEGER AS max_length FROM {t}"
    for t, limits in LENGTH_LIMITS.items() for c, n in limits.items())


def date_range_audit(tables: Tables, start: dt.date = PERIOD_START,
                     end: dt.date = PERIOD_END) -> DataFrame:
    """Per date column: rows in the period, before it, after it, and missing or unreadable."""
    admission = tables.admission
    return union_all([
        date_range_counts(tables.labtest, F.col("test_date"), "labtest", "test_date", start, end),
        date_range_counts(admission, parse_iso_date("admission_date"), "admission", "admission_date",
                          start, end),
        date_range_counts(admission, parse_iso_date("discharge_date"), "admission", "discharge_date",
                          start, end),
        date_range_counts(tables.history, F.col("note_date"), "history", "note_date", start, end),
    ])


def _date_sql(table: str, column: str, expr: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"(count(*) FILTER (WHERE {expr} BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'))::BIGINT AS in_period, "
            f"(count(*) FILTER (WHERE {expr} < DATE '2025-01-01'))::BIGINT AS before, "
            f"(count(*) FILTER (WHERE {expr} > DATE '2025-03-31'))::BIGINT AS after, "
            f"(count(*) FILTER (WHERE {expr} IS NULL))::BIGINT AS missing FROM {table}")


DATE_RANGE_AUDIT_SQL = "\nUNION ALL\n".join([
    _date_sql("labtest", "test_date", "test_date"),
    _date_sql("admission", "admission_date", SQL_ISO_DATE.format(c="admission_date")),
    _date_sql("admission", "discharge_date", SQL_ISO_DATE.format(c="discharge_date")),
    _date_sql("history", "note_date", "note_date"),
])


def department_agreement_audit(admission: DataFrame, patient: DataFrame, room: DataFrame) -> DataFrame:
    """Current stays whose room's cleaned department differs from the patient's."""
    stays = current_stays(admission.select("a_id", "updated_at", "p_id", "room_id")).where(
        F.col("room_id").isNotNull())
    patients = patient.select("p_id", clean_text("department").alias("patient_department"))
    rooms = room.select("room_id", clean_text("department").alias("room_department"))
    return (stays.join(patients, "p_id").join(rooms, "room_id")
            .where(F.col("patient_department").isNotNull() & F.col("room_department").isNotNull()
                   & (F.col("patient_department") != F.col("room_department")))
            .select("a_id", "p_id", "room_id", "patient_department", "room_department"))


DEPARTMENT_AGREEMENT_AUDIT_SQL = f"""
SELECT s.a_id, s.p_id, s.room_id, {SQL_CLEAN.format(c='p.department')} AS patient_department,
       {SQL_CLEAN.format(c='r.department')} AS room_department
FROM {SQL_CURRENT_STAYS} s JOIN patient p ON s.p_id = p.p_id JOIN room r ON s.room_id = r.room_id
WHERE {SQL_CLEAN.format(c='p.department')} IS NOT NULL AND {SQL_CLEAN.format(c='r.department')} IS NOT NULL
  AND {SQL_CLEAN.format(c='p.department')} <> {SQL_CLEAN.format(c='r.department')}
"""


def run_primary_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primary_key_audit(Tables(spark, tables_dir))


def run_foreign_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return foreign_key_audit(Tables(spark, tables_dir))


def run_length_limit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return length_limit_audit(Tables(spark, tables_dir))


def run_date_range_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_range_audit(Tables(spark, tables_dir))


def run_department_agreement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return department_agreement_audit(t.admission, t.patient, t.room)
