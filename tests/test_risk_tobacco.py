import itertools

import numpy as np
import pytest

from tests.oracle import assert_same_rows
from wardflow.plans import risk, tobacco

CASES = [
    (risk.run_risk_assessment, risk.RISK_ASSESSMENT_SQL),
    (risk.run_risk_band_summary, risk.RISK_BAND_SUMMARY_SQL),
    (risk.run_risk_result_notices, risk.RISK_RESULT_NOTICES_SQL),
    (tobacco.run_yearly_trend, tobacco.YEARLY_TREND_SQL),
    (tobacco.run_mann_whitney_u, tobacco.MANN_WHITNEY_U_SQL),
    (tobacco.run_one_way_anova, tobacco.ONE_WAY_ANOVA_SQL),
    (tobacco.run_tobacco_use_by_product, tobacco.TOBACCO_USE_BY_PRODUCT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql, tol=1e-7)


SCHEMA = ("response_id bigint, submitted_at timestamp, sex string, height_cm int, weight_kg int, age int, "
          "q4 string, q5 string, q6 string, q7 string, q8 string, q9 string, q10 array<string>")


def _response(rid, height=165, weight=60, q4="No", q5="More than 1 year ago / Never", q6="Yes, definitely",
              q7="No / No Partner", q8="N/A", q9="No", q10=(), sex="Female", age=30):
    return (rid, None, sex, height, weight, age, q4, q5, q6, q7, q8, q9, list(q10) if q10 is not None else None)


def _score(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.response_id: r for r in risk.assess(df).collect()}


def test_worked_cases(spark):
    heavy, moderate = "Heavy (15+ drinks)", "Moderate (8–14 drinks)"
    both = ("Tobacco/Nicotine", "THC/Cannabis")
    cases = [
        (_response(1), 0, 1.0, "Low Risk"),
        (_response(2, height=170, weight=50), 5, 1.0, "Low Risk"),
        (_response(3, height=174, weight=56), 0, 1.0, "Low Risk"),
        (_response(4, q7="No / No Partner", q8=heavy), 0, 1.0, "Low Risk"),
        (_response(5, q4="Yes", q6="Unsure / Difficult"), 30, 3.0, "Low Risk"),
        (_response(6, q5="Less than 3 months ago", q10=both), 35, 3.5, "Moderate Risk"),
        (_response(7, q5="Currently a regular drinker", q4="Yes"), 60, 6.0, "Moderate Risk"),
        (_response(8, q5="Currently a regular drinker", q4="Yes", q9="Yes"), 65, 6.5, "High Risk"),
        (_response(9, height=170, weight=50, q5="Currently a regular drinker", q4="Yes", q6="No, I need help",
                   q7="Yes", q8=heavy, q9="Yes", q10=both), 100, 10.0, "High Risk"),
        (_response(10, q7="Yes", q8=moderate), 5, 1.0, "Low Risk"),
    ]
    got = _score(spark, [c[0] for c in cases])
    for row, pts, score, label in cases:
        r = got[row[0]]
        assert r.errors == [] and (r.points, r.score, r.label) == (pts, score, label), row[0]


def test_invalid_rows_keep_errors_and_get_no_score(spark):
    # made-up responses with broken answers, for the test only
    rows = [_response(1, height=0), _response(2, sex=None, weight=301), _response(3, q10=None),
            _response(4, q7="Yes", q8="Heavy (15+ drinks) "), _response(5, q10=("Alcohol",)),
            _response(6, q7=None), _response(7, age=101, q4="yes"), _response(8, q7="Yes", q8="N/A"),
            _response(9, q7="Yes", q8=None)]
    got = _score(spark, rows)
    assert got[1].errors == ["height_cm"]
    assert got[2].errors == ["sex", "weight_kg"]
    assert got[3].errors == ["q10"]
    assert got[4].errors == ["q8"]
    assert got[5].errors == ["q10"]
    assert got[6].errors == ["q7"]
    assert got[7].errors == ["age", "q4"]
    assert got[8].errors == got[9].errors == ["q8"]
    for r in got.values():
        assert r.points is None and r.score is None and r.label is None and r.bmi is None


def test_whole_answer_space(spark):
    """All 1,536 answer combinations: band sizes and the capped point total."""
    rows, rid = [], 0
    for q4, q5, q6, q8, q9, q10, under in itertools.product(
            risk.FORM_ANSWERS["q4"], risk.FORM_ANSWERS["q5"], risk.FORM_ANSWERS["q6"],
            risk.FORM_ANSWERS["q8"], risk.FORM_ANSWERS["q9"],
            [(), ("Tobacco/Nicotine",), ("THC/Cannabis",), ("Tobacco/Nicotine", "THC/Cannabis")],
            [False, True]):
        rid += 1
        q7 = "No / No Partner" if q8 == "N/A" else "Yes"
        rows.append(_response(rid, height=170, weight=50 if under else 60, q4=q4, q5=q5, q6=q6, q7=q7,
                              q8=q8, q9=q9, q10=q10))
    got = _score(spark, rows).values()
    assert len(got) == 1536
    bands = {b: sum(r.label == b for r in got) for b in ("Low Risk", "Moderate Risk", "High Risk")}
    assert bands == {"Low Risk": 281, "Moderate Risk": 759, "High Risk": 496}
    assert sum(r.points for r in got) == 80605


def test_notices_by_hand(spark):
    both = ("Tobacco/Nicotine", "THC/Cannabis")
    rows = [_response(1), _response(2, q4="Yes", q6="No, I need help", q5="3 to 12 months ago", q10=both),
            _response(3, q5="Less than 3 months ago", q9="Yes", height=170, weight=50),
            _response(4, sex=None, q9="maybe", q4="Yes")]
    got = {r.response_id: r for r in risk.result_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(got[i].label, got[i].factors) for i in (1, 2, 3, 4)] == [
        ("Low Risk", []), ("Moderate Risk", ["q4", "q6", "q5", "q10"]), ("Moderate Risk", ["q5", "q9", "bmi"]), ("Invalid", [])]
    assert got[2].message == got[3].message and "no diagnosis" in got[1].message
    assert "sex" in got[4].message and "q9" in got[4].message and "diagnosis" not in got[4].message


def test_tobacco_study_has_every_analysis(spark, sf001):
    rows = tobacco.run_tobacco_trend_study(spark, sf001).collect()
    assert {r.analysis for r in rows} == {"yearly_trend", "use_by_product", "mann_whitney_u", "one_way_anova"}


def test_mann_whitney_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    data = [("Middle school" if rnd.random() < 0.4 else "High school", rnd.choice([0, 0, 0, 1, 2, 5, 30, None]))
            for _ in range(300)] + [("other", 3), ("middle school", 1)]
    df = spark.createDataFrame(data, "school_level string, cig_days_30 int")
    r = tobacco.mann_whitney_u(df).collect()[0]
    a = [v for g, v in data if g == "Middle school" and v is not None]
    b = [v for g, v in data if g == "High school" and v is not None]
    u = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in a for y in b)
    assert (r.n_a, r.n_b) == (len(a), len(b))
    assert abs(r.u - u) < 1e-6


def test_regression_equals_an_independent_fit(spark):
    """Compared with a plain gradient fit, row by row; rows with a null or another sex are left out."""
    import math
    import random
    rnd = random.Random(3)
    rows = []
    for _ in range(600):
        year, grade, sex = rnd.randint(2010, 2017), rnd.randint(6, 12), rnd.choice(["Male", "Female"])
        chance = 1 / (1 + math.exp(-(-3 - 0.1 * (year - 2010) + 0.25 * grade + 0.4 * (sex == "Male"))))
        rows.append((year, grade, sex, int(rnd.random() < chance)))
    extra = [(2011, None, "Male", 1), (None, 7, "Male", 1), (2011, 7, None, 1), (2011, 7, "Other", 1), (2011, 7, "Male", None)]
    schema = "survey_year int, grade int, sex string, ever_tobacco int"
    got = {r.term: r for r in tobacco.tobacco_use_regression(spark.createDataFrame(rows + extra, schema)).collect()}
    x = np.array([(1, y - 2010, g, s == "Male") for y, g, s, _ in rows], float)
    y = np.array([r[3] for r in rows])
    b = np.zeros(4)
    for _ in range(200_000):
        slope = x.T @ (y - 1 / (1 + np.exp(-x @ b)))
        b += slope * np.array([1e-3, 1e-4, 3e-5, 1e-3])
        if np.abs(slope).max() < 1e-7:
            break
    p = 1 / (1 + np.exp(-x @ b))
    error = np.sqrt(np.diag(np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)))
    for i, term in enumerate(["intercept", "years", "grade", "male"]):
        assert got[term].odds_ratio == pytest.approx(math.exp(b[i]), rel=1e-5)
        assert got[term].std_error == pytest.approx(error[i], rel=1e-5)
        assert got[term].respondents == 600
    twice = {r.term: r for r in tobacco.tobacco_use_regression(spark.createDataFrame(rows + rows, schema)).collect()}
    assert twice["grade"].odds_ratio == pytest.approx(got["grade"].odds_ratio)
    assert twice["grade"].std_error == pytest.approx(got["grade"].std_error / 2 ** 0.5)


def test_regression_without_a_fit(spark):
    """Only users: no finite coefficients."""
    df = spark.createDataFrame([(2010, 6, "Male", 1), (2012, 9, "Female", 1)], "survey_year int, grade int, sex string, ever_tobacco int")
    for rows, n in ((df, 2), (df.limit(0), 0)):
        assert [(r.odds_ratio, r.std_error, r.respondents) for r in tobacco.tobacco_use_regression(rows).collect()] == [(None, None, n)] * 4


def test_prevalence_intervals(spark):
    """Close to the usual formula for equal weights, the same for any order of rows, and exact at the edges."""
    rows = [(i, 2010, "High school", int(i % 4 == 0), 2.5) for i in range(4000)]
    rows += [(5000 + i, 2011, "High school", 1, 1.0 + i) for i in range(5)] + [(6000, 2012, "High school", None, 1.0), (6001, 2012, "High school", 1, 0.0)]
    schema = "respondent_id bigint, survey_year int, school_level string, ever_tobacco int, weight double"
    got = {r.survey_year: r for r in tobacco.prevalence_intervals(spark.createDataFrame(rows, schema)).collect()}
    half = 1.96 * (0.25 * 0.75 / 4000) ** 0.5
    assert set(got) == {2010, 2011}
    assert got[2010].prevalence == pytest.approx(0.25) and got[2010].respondents == 4000
    assert abs(got[2010].lower - (0.25 - half)) < 0.2 * half and abs(got[2010].upper - (0.25 + half)) < 0.2 * half
    assert (got[2011].lower, got[2011].prevalence, got[2011].upper) == (1.0, 1.0, 1.0)
    again = tobacco.prevalence_intervals(spark.createDataFrame(rows[::-1], schema).repartition(5)).collect()
    assert {r.survey_year: (pytest.approx(r.lower), pytest.approx(r.upper)) for r in again} == {y: (r.lower, r.upper) for y, r in got.items()}


def test_tobacco_study_equals_its_parts(spark, sf001):
    study = {(r.analysis, r.survey_year, r.cohort, r.statistic): r.value
             for r in tobacco.run_tobacco_trend_study(spark, sf001).collect()}
    for r in tobacco.run_yearly_trend(spark, sf001).collect():
        assert study[("yearly_trend", r.survey_year, r.school_level, "users")] == r.users
        got = study[("yearly_trend", r.survey_year, r.school_level, "change")]
        assert (got is None and r.change is None) or abs(got - r.change) < 1e-12
    mw = tobacco.run_mann_whitney_u(spark, sf001).collect()[0]
    assert study[("mann_whitney_u", None, None, "u")] == mw.u
    anova = tobacco.run_one_way_anova(spark, sf001).collect()[0]
    assert abs(study[("one_way_anova", None, None, "f")] - anova.f) < 1e-12
