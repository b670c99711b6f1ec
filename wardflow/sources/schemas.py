"""Declared column types of the hospital, questionnaire and survey tables.

The first column of every table is its key.  Types are fixed here and never
inferred: code columns such as LOINC and NDC look like dates or numbers to a type
guesser, and date columns of some feeds arrive as free text.
"""

from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, T, F = StringType(), LongType(), IntegerType(), DateType(), TimestampType(), DoubleType()

SCHEMAS: dict[str, StructType] = {
    "patient": _schema(("p_id", L), ("name", S), ("age", I), ("gender", S),
                       ("birth_date", S), ("department", S)),
    "doctor": _schema(("d_id", L), ("name", S), ("department", S), ("contact", S)),
    "nurse": _schema(("n_id", L), ("name", S), ("department", S), ("contact", S)),
    "room": _schema(("room_id", L), ("floor_number", I), ("room_number", I), ("department", S)),
    "test_catalog": _schema(("l_id", L), ("loinc", S), ("test_name", S), ("department", S)),
    "labtest": _schema(("t_id", L), ("p_id", L), ("d_id", L), ("l_id", L), ("test_date", D),
                       ("result", S), ("received_at", T)),
    "admission": _schema(("a_id", L), ("p_id", L), ("d_id", L), ("n_id", L), ("room_id", L),
                         ("admission_date", S), ("discharge_date", S), ("updated_at", T)),
    "history": _schema(("ph_id", L), ("p_id", L), ("d_id", L), ("n_id", L), ("note", S),
                       ("note_date", D)),
    "prescription": _schema(("r_id", L), ("p_id", L), ("d_id", L), ("quantity", I), ("price", I)),
    "drug": _schema(("c_id", L), ("p_id", L), ("loinc", S), ("drug_name", S), ("ndc_code", S),
                    ("result", S)),
    "responses": _schema(("response_id", L), ("submitted_at", T), ("sex", S), ("height_cm", I),
                         ("weight_kg", I), ("age", I), ("q4", S), ("q5", S), ("q6", S), ("q7", S),
                         ("q8", S), ("q9", S), ("q10", ArrayType(S, True))),
    "survey": _schema(("respondent_id", L), ("survey_year", I), ("school_level", S), ("grade", I),
                      ("sex", S), ("cig_days_30", I), ("ecig_days_30", I), ("ever_tobacco", I),
                      ("weight", F)),
    "bed_request": _schema(("b_id", L), ("p_id", L), ("department", S), ("admission_date", D),
                           ("discharge_date", D)),
}

DIMENSIONS = ("patient", "doctor", "nurse", "room", "test_catalog")
FACTS = ("labtest", "admission", "history", "prescription", "drug")

# Declared character limits of the warehouse's text columns.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "patient": {"name": 100, "gender": 10, "department": 100},
    "doctor": {"name": 100, "department": 100, "contact": 50},
    "nurse": {"name": 100, "department": 100, "contact": 50},
    "room": {"department": 100},
    "test_catalog": {"loinc": 50, "test_name": 300, "department": 100},
    "labtest": {"result": 100},
    "drug": {"loinc": 50, "drug_name": 100, "ndc_code": 50, "result": 50},
    "history": {"note": 100},
}

# References from fact columns to the dimension keys they point at.
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("labtest", "p_id", "patient", "p_id"),
    ("labtest", "d_id", "doctor", "d_id"),
    ("labtest", "l_id", "test_catalog", "l_id"),
    ("prescription", "p_id", "patient", "p_id"),
    ("prescription", "d_id", "doctor", "d_id"),
    ("admission", "p_id", "patient", "p_id"),
    ("admission", "d_id", "doctor", "d_id"),
    ("admission", "n_id", "nurse", "n_id"),
    ("admission", "room_id", "room", "room_id"),
    ("history", "p_id", "patient", "p_id"),
    ("history", "d_id", "doctor", "d_id"),
    ("history", "n_id", "nurse", "n_id"),
]


def key_column(table: str) -> str:
    """The key column of a declared table: its first column."""
    return SCHEMAS[table].fieldNames()[0]
