"""Views shared by many jobs: distinct facts, current stays and cleaned departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import parse_iso_date
from wardflow.functions.text import clean_text
from wardflow.operators.versions import distinct_copies, latest_version

# Reference SQL helpers shared by the DuckDB checks of many jobs.
SQL_CLEAN = "trim(translate({c}, chr(13) || chr(10) || chr(9), ''), ' ')"
SQL_ISO_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                "THEN try_strptime({c}, '%Y-%m-%d')::DATE END")
SQL_CURRENT_STAYS = ("(SELECT * FROM admission QUALIFY row_number() OVER "
                     "(PARTITION BY a_id ORDER BY updated_at DESC) = 1)")
SQL_VALID_STAYS = f"""(SELECT a_id, p_id, d_id, n_id, room_id,
        {SQL_ISO_DATE.format(c='admission_date')} AS adm,
        {SQL_ISO_DATE.format(c='discharge_date')} AS dis
    FROM {SQL_CURRENT_STAYS}
    WHERE {SQL_ISO_DATE.format(c='admission_date')} IS NOT NULL
      AND {SQL_ISO_DATE.format(c='discharge_date')} IS NOT NULL
      AND {SQL_ISO_DATE.format(c='discharge_date')} >= {SQL_ISO_DATE.format(c='admission_date')})"""


def sql_hash(tag: str, *keys: str, seed: int = 42) -> str:
    """DuckDB form of the seeded hash of ``wardflow.functions.seeded``, for reference checks."""
    parts = ", ".join([f"'{seed}'", f"'{tag}'", *[f"{k}::VARCHAR" for k in keys]])
    return f"('0x' || substr(md5(concat_ws('|', {parts})), 1, 15))::BIGINT"


def distinct_tests(labtest: DataFrame) -> DataFrame:
    """Lab results once per t_id (resent copies are exact copies); project first."""
    return distinct_copies(labtest)


def distinct_notes(history: DataFrame) -> DataFrame:
    """History notes once per ph_id (copies are exact copies); project first."""
    return distinct_copies(history)


def current_stays(admission: DataFrame) -> DataFrame:
    """The current version of every stay: per a_id the row with the latest updated_at."""
    return latest_version(admission, ["a_id"], "updated_at")


def dated_stays(admission: DataFrame) -> DataFrame:
    """Current stays with both date texts parsed (null when unreadable) as adm and dis."""
    return (current_stays(admission)
            .withColumn("adm", parse_iso_date("admission_date"))
            .withColumn("dis", parse_iso_date("discharge_date")))


def valid_stays(admission: DataFrame) -> DataFrame:
    """Current stays with two readable dates and discharge not before admission.

    The stay occupies ``[adm, dis)``.
    """
    return dated_stays(admission).where(F.col("adm").isNotNull() & F.col("dis").isNotNull()
                                        & (F.col("dis") >= F.col("adm")))


def with_clean_department(df: DataFrame, source: str = "department",
                          out: str = "department") -> DataFrame:
    """Replace or add ``out`` with the cleaned department text."""
    return df.withColumn(out, clean_text(source))


def patient_departments(patient: DataFrame) -> DataFrame:
    """p_id with the cleaned department, patients without one left out."""
    return (patient.select("p_id", clean_text("department").alias("department"))
            .where(F.col("department").isNotNull()))
