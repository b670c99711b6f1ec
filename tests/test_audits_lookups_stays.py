import pytest

from tests.oracle import assert_same_rows
from wardflow.plans import audits as a
from wardflow.plans import lookups as lk
from wardflow.plans import stays as s

CASES = [
    (a.run_primary_key_audit, a.PRIMARY_KEY_AUDIT_SQL),
    (a.run_foreign_key_audit, a.FOREIGN_KEY_AUDIT_SQL),
    (a.run_length_limit_audit, a.LENGTH_LIMIT_AUDIT_SQL),
    (a.run_date_range_audit, a.DATE_RANGE_AUDIT_SQL),
    (a.run_department_agreement_audit, a.DEPARTMENT_AGREEMENT_AUDIT_SQL),
    (lk.run_tests_with_result, lk.TESTS_WITH_RESULT_SQL),
    (lk.run_treatable_positive_tests, lk.TREATABLE_POSITIVE_TESTS_SQL),
    (lk.run_labtest_with_patient, lk.LABTEST_WITH_PATIENT_SQL),
    (lk.run_labtest_enriched, lk.LABTEST_ENRICHED_SQL),
    (lk.run_doctor_nurse_pairs, lk.DOCTOR_NURSE_PAIRS_SQL),
    (lk.run_department_candidate_counts, lk.DEPARTMENT_CANDIDATE_COUNTS_SQL),
    (lk.run_price_by_test_name, lk.PRICE_BY_TEST_NAME_SQL),
    (lk.run_drug_code_lookup, lk.DRUG_CODE_LOOKUP_SQL),
    (lk.run_note_tags, lk.NOTE_TAGS_SQL),
    (lk.run_untreated_positive_tests, lk.UNTREATED_POSITIVE_TESTS_SQL),
    (s.run_parse_admission_dates, s.PARSE_ADMISSION_DATES_SQL),
    (s.run_clamp_stay_dates, s.CLAMP_STAY_DATES_SQL),
    (s.run_stay_length_distribution, s.STAY_LENGTH_DISTRIBUTION_SQL),
    (s.run_length_of_stay_by_department, s.LENGTH_OF_STAY_BY_DEPARTMENT_SQL),
    (s.run_first_admission_per_patient, s.FIRST_ADMISSION_PER_PATIENT_SQL),
    (s.run_current_inpatients, s.CURRENT_INPATIENTS_SQL),
    (s.run_overlapping_stays, s.OVERLAPPING_STAYS_SQL),
    (s.run_room_over_capacity_days, s.ROOM_OVER_CAPACITY_DAYS_SQL),
    (s.run_room_occupancy_daily, s.ROOM_OCCUPANCY_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_readmissions_match_reference_sql(spark, tables_dir):
    assert_same_rows(s.run_readmissions_30_day(spark, tables_dir), tables_dir, s.READMISSIONS_30_DAY_SQL)


def test_readmissions_edge_cases(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    adm = ("a_id bigint, p_id bigint, d_id bigint, n_id bigint, room_id bigint, admission_date string, "
           "discharge_date string, updated_at timestamp")
    # made-up stays: a zero-length stay alone on its day, a pair of zero-length stays on one day,
    # a readmission exactly 30 days later, one 31 days later
    rows = [(1, 1, None, None, None, "2025-01-05", "2025-01-05", t0),
            (2, 2, None, None, None, "2025-01-06", "2025-01-06", t0),
            (3, 2, None, None, None, "2025-01-06", "2025-01-06", t0),
            (4, 3, None, None, None, "2025-01-01", "2025-01-03", t0),
            (5, 3, None, None, None, "2025-02-02", "2025-02-04", t0),
            (6, 4, None, None, None, "2025-01-01", "2025-01-03", t0),
            (7, 4, None, None, None, "2025-02-03", "2025-02-04", t0)]
    patients = spark.createDataFrame([(p, "n", 1, "F", None, "Nephrology") for p in (1, 2, 3, 4)],
                                     "p_id bigint, name string, age int, gender string, birth_date string, department string")
    got = {(r.month, r.discharges, r.readmissions)
           for r in s.readmissions_30_day(spark.createDataFrame(rows, adm), patients).collect()}
    assert got == {(dt.date(2025, 1, 1), 5, 3), (dt.date(2025, 2, 1), 2, 0)}
