"""Fact-table builds: the warehouse's lab tests, prescriptions, drugs, admissions and history.

Each build is a seeded, repeatable table-to-table job of matching, capping and
deriving, whose caps, period and limits are parameters:

* lab tests      - each eligible patient gets a same-department doctor and catalog
                   test, a date and a result; each doctor keeps at most five patients
* prescriptions  - one per positive treatable test, priced by test name
* drugs          - one per positive treatable test, with LOINC, drug and NDC code
* nurse draws    - one positive test per patient; each nurse of the doctor's
                   department draws up to five such patients
* stay dates     - admission and discharge derived from the test date and clamped;
                   each patient keeps the earliest admission
* admissions     - each stay gets a random same-department room that existing
                   stays do not fill
* history        - five random tests per doctor, each drawn by up to five
                   same-department nurses, with a visit type and date

Random choices never enumerate the candidate product: a patient picks a doctor by
index among its department's numbered doctors, and a nurse draws positions among
its department's numbered candidates.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.dates import PERIOD_END, PERIOD_START, clamp_stay
from wardflow.functions.formulary import formulary_frame
from wardflow.functions.seeded import rand_choice, rand_date, rand_int, seeded_hash
from wardflow.functions.text import clean_text
from wardflow.operators.numbering import with_row_number
from wardflow.operators.quality import union_all
from wardflow.operators.sampling import (draw_per_drawer, keep_random_per_group, sample_rows,
                                         with_shuffled_id)
from wardflow.plans.common import SQL_CLEAN, distinct_tests, sql_hash
from wardflow.plans.lookups import TREATABLE_POSITIVE_TESTS_SQL, test_price, treatable_positive_tests
from wardflow.plans.rooms import CAPACITY, assign_rooms, existing_stays
from wardflow.session import materialize
from wardflow.sources.schemas import SCHEMAS
from wardflow.sources.tables import Tables
from wardflow.sources.warehouse import Warehouse

SEED = 42
CAP = 5
DRAW_DAYS = 90
# Visit types of history notes and their relative weights.
VISIT_WEIGHTS = (("Routine Checkup", 3), ("General Consultation", 2), ("Emergency Visit", 4))
# Days added to the discharge draw and their relative weights.
STAY_DAY_WEIGHTS = ((0, 1), (1, 3), (2, 2), (3, 2), (4, 1), (5, 1))


def _with_department(df: DataFrame, key: str) -> DataFrame:
    return (df.select(key, clean_text("department").alias("department"))
            .where(F.col("department").isNotNull()))


def _numbered(df: DataFrame, key: str, out: str) -> DataFrame:
    return with_row_number(_with_department(df, key), [key], out, by=["department"])


def build_lab_tests(patient: DataFrame, doctor: DataFrame, test_catalog: DataFrame, seed: int = SEED,
                    cap: int = CAP, start: dt.date = PERIOD_START, days: int = DRAW_DAYS) -> DataFrame:
    """One lab test per eligible patient, at most ``cap`` patients per doctor, t_id 1..N."""
    doctors = _numbered(doctor, "d_id", "d_idx")
    tests = _numbered(test_catalog, "l_id", "l_idx")
    n_doc = _with_department(doctor, "d_id").groupBy("department").agg(F.count(F.lit(1)).alias("n_doc"))
    n_test = _with_department(test_catalog, "l_id").groupBy("department").agg(
        F.count(F.lit(1)).alias("n_test"))
    picked = (_with_department(patient, "p_id").join(n_doc, "department").join(n_test, "department")
              .withColumn("d_idx", seeded_hash(seed, "lab_doctor", "p_id") % F.col("n_doc") + 1)
              .withColumn("l_idx", seeded_hash(seed, "lab_test", "p_id") % F.col("n_test") + 1)
              .join(doctors, ["department", "d_idx"]).join(tests, ["department", "l_idx"])
              .select("p_id", "d_id", "l_id",
                      rand_date(seed, "lab_date", ["p_id"], start, days).alias("test_date"),
                      F.when(seeded_hash(seed, "lab_result", "p_id") % 2 == 0, F.lit("Positive"))
                      .otherwise(F.lit("Negative")).alias("result")))
    kept = keep_random_per_group(picked, ["d_id"], cap, ["p_id"], seed, "lab_cap")
    return with_row_number(kept, ["p_id"], "t_id").select("t_id", "p_id", "d_id", "l_id", "test_date",
                                                           "result")


def _sql_numbered(table: str, key: str) -> str:
    return (f"(SELECT {key}, department, row_number() OVER (PARTITION BY department ORDER BY {key}) AS idx, "
            f"count(*) OVER (PARTITION BY department) AS n FROM (SELECT {key}, "
            f"{SQL_CLEAN.format(c='department')} AS department FROM {table}) x WHERE department IS NOT NULL)")


LAB_TESTS_BUILD_SQL = f"""
WITH p AS (SELECT p_id, {SQL_CLEAN.format(c='department')} AS department FROM patient),
d AS {_sql_numbered('doctor', 'd_id')},
c AS {_sql_numbered('test_catalog', 'l_id')},
pick AS (
  SELECT p.p_id, d.d_id, c.l_id, (DATE '2025-01-01' + ({sql_hash('lab_date', 'p.p_id')} % 90)::INTEGER) AS test_date,
         CASE WHEN {sql_hash('lab_result', 'p.p_id')} % 2 = 0 THEN 'Positive' ELSE 'Negative' END AS result
  FROM p JOIN (SELECT DISTINCT department, n FROM d) dn ON dn.department = p.department
  JOIN (SELECT DISTINCT department, n FROM c) cn ON cn.department = p.department
  JOIN d ON d.department = p.department AND d.idx = {sql_hash('lab_doctor', 'p.p_id')} % dn.n + 1
  JOIN c ON c.department = p.department AND c.idx = {sql_hash('lab_test', 'p.p_id')} % cn.n + 1),
kept AS (SELECT * FROM pick QUALIFY row_number() OVER (PARTITION BY d_id ORDER BY {sql_hash('lab_cap', 'p_id')}, p_id) <= 5)
SELECT row_number() OVER (ORDER BY p_id) AS t_id, p_id, d_id, l_id, test_date::DATE AS test_date, result FROM kept
"""


def build_prescriptions(labtest: DataFrame, test_catalog: DataFrame, seed: int = SEED,
                        limit: int | None = None) -> DataFrame:
    """One prescription per positive treatable test: price by test name, quantity 1-3.

    r_id numbers the rows 1..N in t_id order; ``limit`` keeps only the first rows.
    """
    rows = treatable_positive_tests(labtest, test_catalog).select(
        "t_id", "p_id", "d_id", rand_int(seed, "quantity", ["t_id"], 1, 3).alias("quantity"),
        test_price("test_name").alias("price"))
    numbered = with_row_number(rows, ["t_id"], "r_id")
    if limit is not None:
        numbered = numbered.where(F.col("r_id") <= limit)
    return numbered.select("r_id", "t_id", "p_id", "d_id", "quantity", "price")


PRESCRIPTIONS_BUILD_SQL = f"""
SELECT row_number() OVER (ORDER BY t_id) AS r_id, t_id, p_id, d_id,
       (1 + {sql_hash('quantity', 't_id')} % 3)::INTEGER AS quantity,
       (CASE WHEN contains(lower(test_name), 'hiv') THEN 120 WHEN contains(lower(test_name), 'hepatitis b') THEN 120
             WHEN contains(lower(test_name), 'influenza') THEN 95 WHEN contains(lower(test_name), 'amphetamines') THEN 70
             WHEN contains(lower(test_name), 'ethanol') THEN 110 ELSE 50 END)::INTEGER AS price
FROM ({TREATABLE_POSITIVE_TESTS_SQL}) q
"""


def build_drugs(labtest: DataFrame, test_catalog: DataFrame, seed: int = SEED,
                limit: int | None = None) -> DataFrame:
    """One drug record per positive treatable test; c_id 1..N in a seeded random order.

    ``limit`` keeps a uniform random subset of that many rows after numbering.
    """
    formulary = F.broadcast(formulary_frame(labtest.sparkSession))
    rows = (treatable_positive_tests(labtest, test_catalog).join(formulary, "test_name")
            .select("t_id", "p_id", "loinc", "drug_name", "ndc_code", F.lit("Positive").alias("result")))
    numbered = with_shuffled_id(rows, ["t_id"], seed, "drug_order", "c_id")
    if limit is not None:
        numbered = sample_rows(numbered, limit, ["t_id"], seed, "drug_sample")
    return numbered.select("c_id", "t_id", "p_id", "loinc", "drug_name", "ndc_code", "result")


DRUGS_BUILD_SQL = f"""
SELECT row_number() OVER (ORDER BY {sql_hash('drug_order', 't_id')}, t_id) AS c_id, t_id, p_id, loinc,
       CASE WHEN test_name LIKE 'HIV%' OR test_name LIKE 'Hepatitis B%' THEN 'Tenofovir'
            WHEN test_name LIKE 'Influenza%' THEN 'Tamiflu' WHEN test_name LIKE 'Amphetamines%' THEN 'Lorazepam'
            ELSE 'Naltrexone' END AS drug_name,
       CASE WHEN test_name LIKE 'HIV%' OR test_name LIKE 'Hepatitis B%' THEN '16714-0534-01'
            WHEN test_name LIKE 'Influenza%' THEN '00004-0800-07' WHEN test_name LIKE 'Amphetamines%' THEN '00641-6000-10'
            ELSE '65757-0300-01' END AS ndc_code, 'Positive' AS result
FROM ({TREATABLE_POSITIVE_TESTS_SQL}) q
"""


def nurse_assignments(labtest: DataFrame, doctor: DataFrame, nurse: DataFrame, seed: int = SEED,
                      cap: int = CAP) -> DataFrame:
    """One random positive test per patient; each nurse of the test doctor's department
    draws up to ``cap`` of those patients.  Columns: p_id, n_id, t_id, d_id,
    department, test_date."""
    positives = distinct_tests(labtest.where(F.col("result") == "Positive")
                               .select("t_id", "p_id", "d_id", "test_date"))
    chosen = keep_random_per_group(positives, ["p_id"], 1, ["t_id"], seed, "assign_test")
    candidates = chosen.join(_with_department(doctor, "d_id"), "d_id")
    drawn = draw_per_drawer(candidates, _with_department(nurse, "n_id"), "department", ["p_id"],
                            "n_id", cap, seed, "assign_nurse")
    return drawn.select("p_id", "n_id", "t_id", "d_id", "department", "test_date")


def derive_stay_dates(assignments: DataFrame, seed: int = SEED, start: dt.date = PERIOD_START,
                      end: dt.date = PERIOD_END, max_days: int = 6) -> DataFrame:
    """Clamped admission and discharge per nurse assignment; each patient keeps the
    earliest admission (ties drawn uniformly).  Keeps the assignment's department.

    Admission is the test date plus a 0-1 day draw; discharge is the test date
    plus its own 0-1 day draw plus 0-5 days weighted 1:3:2:2:1:1, so a discharge
    can precede its admission by a day.
    """
    keys = ["p_id", "n_id"]
    rows = assignments.where(F.col("test_date").isNotNull())
    raw_adm = F.date_add("test_date", rand_int(seed, "admission_lag", keys, 0, 1))
    raw_dis = F.date_add("test_date", rand_int(seed, "discharge_lag", keys, 0, 1)
                         + rand_choice(seed, "stay_days", keys, STAY_DAY_WEIGHTS))
    adm, dis = clamp_stay(raw_adm, raw_dis, start, end, max_days)
    dated = rows.withColumn("admission_date", adm).withColumn("discharge_date", dis)
    w = Window.partitionBy("p_id").orderBy("admission_date", seeded_hash(seed, "earliest", *keys), "n_id")
    return (dated.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("p_id", "n_id", "t_id", "d_id", "department", "admission_date", "discharge_date"))


def stay_dates_derive(labtest: DataFrame, doctor: DataFrame, nurse: DataFrame,
                      seed: int = SEED) -> DataFrame:
    """Stay dates of the nurse assignments, one row per patient."""
    return derive_stay_dates(nurse_assignments(labtest, doctor, nurse, seed), seed).drop("department")


def build_admissions(labtest: DataFrame, doctor: DataFrame, nurse: DataFrame, room: DataFrame,
                     admission: DataFrame, seed: int = SEED, capacity: int = CAPACITY) -> DataFrame:
    """One stay per patient with nurse, derived dates and a random same-department room
    that existing stays do not fill; a_id 1..N in seeded random order.  Stays with
    no available room are dropped; stays of one run do not count against each other."""
    stays = materialize(derive_stay_dates(nurse_assignments(labtest, doctor, nurse, seed), seed))
    requests = stays.select("p_id", "department", F.col("admission_date").alias("adm"),
                            F.col("discharge_date").alias("dis"))
    rooms = assign_rooms(requests, room, existing_stays(admission, room, in_order_only=False),
                         "p_id", capacity, seed,
                         "admission_room")
    built = stays.join(rooms, "p_id")
    return (with_shuffled_id(built, ["p_id"], seed, "admission_order", "a_id")
            .select("a_id", "p_id", "d_id", "n_id", "room_id", "admission_date", "discharge_date"))


def build_history(labtest: DataFrame, doctor: DataFrame, nurse: DataFrame, seed: int = SEED,
                  cap: int = CAP, start: dt.date = PERIOD_START, days: int = DRAW_DAYS,
                  one_per_patient: bool = False) -> DataFrame:
    """Visit history: ``cap`` random tests per doctor, each drawn by up to ``cap``
    same-department nurses, with a weighted visit type and a date; ph_id 1..N.
    ``one_per_patient`` keeps one random visit of each patient."""
    tests = distinct_tests(labtest.where(F.col("d_id").isNotNull()).select("t_id", "p_id", "d_id"))
    kept = keep_random_per_group(tests, ["d_id"], cap, ["t_id"], seed, "history_test") \
        .join(doctor.select("d_id", clean_text("department").alias("department")), "d_id")
    drawn = draw_per_drawer(kept.where(F.col("department").isNotNull()), _with_department(nurse, "n_id"),
                            "department", ["t_id"], "n_id", cap, seed, "history_nurse")
    keys = ["t_id", "n_id"]
    if one_per_patient:
        drawn = keep_random_per_group(drawn, ["p_id"], 1, keys, seed, "history_patient")
    rows = drawn.select("t_id", "n_id", "p_id", "d_id",
                        rand_choice(seed, "visit_type", keys, VISIT_WEIGHTS).alias("note"),
                        rand_date(seed, "note_date", keys, start, days).alias("note_date"))
    return with_row_number(rows, keys, "ph_id").select("ph_id", "t_id", "n_id", "p_id", "d_id", "note",
                                                       "note_date")


def admission_rows(built: DataFrame, version_time: dt.datetime | None = None) -> DataFrame:
    """Built stays in the admission table's layout: ISO date text and a version time."""
    stamp = F.lit(version_time) if version_time else F.current_timestamp()
    return built.select("a_id", "p_id", "d_id", "n_id", "room_id",
                        F.date_format("admission_date", "yyyy-MM-dd").alias("admission_date"),
                        F.date_format("discharge_date", "yyyy-MM-dd").alias("discharge_date"),
                        stamp.cast("timestamp").alias("updated_at"))


def hospital_warehouse_build(tables: Tables, warehouse: Warehouse, seed: int = SEED) -> DataFrame:
    """The whole warehouse job, in dependency order; returns (table_name, rows).

    Dimensions are loaded with their declared types and cleaned departments, then
    lab tests are built from them, and prescriptions, drugs, admissions and history
    from the written lab tests.  Every table is written and read back before the
    next step uses it, so each step starts from durable data.
    """
    from wardflow.plans.loads import clean_dimension

    dims = warehouse.replace_all({name: clean_dimension(getattr(tables, name))
                                  for name in ("patient", "doctor", "nurse", "room", "test_catalog")})
    labtest = warehouse.replace(build_lab_tests(dims["patient"], dims["doctor"], dims["test_catalog"],
                                                seed), "labtest")
    with ThreadPoolExecutor(max_workers=1) as pool:
        # the admission build is the longest step; it runs beside the other three
        admissions = pool.submit(lambda: warehouse.replace(admission_rows(build_admissions(
            labtest, dims["doctor"], dims["nurse"], dims["room"], tables.admission, seed)), "admission"))
        facts = warehouse.replace_all({
            "prescription": build_prescriptions(labtest, dims["test_catalog"], seed),
            "drug": build_drugs(labtest, dims["test_catalog"], seed),
            "history": build_history(labtest, dims["doctor"], dims["nurse"], seed),
        })
        facts["admission"] = admissions.result()
    facts["labtest"] = labtest
    written = {**dims, **facts}
    return union_all([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                      for name, df in written.items()])


def run_lab_tests_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Warehouse(spark, out_dir, "lab-tests").replace(
        build_lab_tests(t.patient, t.doctor, t.test_catalog), "labtest")


def run_prescriptions_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Warehouse(spark, out_dir, "prescriptions").replace(
        build_prescriptions(t.labtest, t.test_catalog), "prescription")


def run_drugs_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Warehouse(spark, out_dir, "drugs").replace(build_drugs(t.labtest, t.test_catalog), "drug")


def run_nurse_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return nurse_assignments(t.labtest, t.doctor, t.nurse)


def run_stay_dates_derive(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stay_dates_derive(t.labtest, t.doctor, t.nurse)


def run_admissions_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build admissions and append them to the run's admission table; return the built stays."""
    t = Tables(spark, tables_dir)
    warehouse = Warehouse(spark, out_dir, "admissions")
    built = warehouse.replace(build_admissions(t.labtest, t.doctor, t.nurse, t.room, t.admission),
                              "admissions_built")
    warehouse.append(admission_rows(built), "admission", SCHEMAS["admission"])
    return built


def run_history_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Warehouse(spark, out_dir, "history").replace(build_history(t.labtest, t.doctor, t.nurse),
                                                        "history")


def run_hospital_warehouse_build(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    return hospital_warehouse_build(Tables(spark, tables_dir), Warehouse(spark, out_dir, "warehouse"))
