"""Prenatal alcohol-exposure risk questionnaires, validated and scored in bulk.

The score is an educational screening aid, not a diagnosis.  Each response is
validated against the form's answer lists and limits, its BMI is derived, seven
weighted factors are summed (capped at 100 points), the points are mapped to a
1-10 score and a coloured risk band.  Scoring is a single narrow projection with
no shuffle, so the same function serves the batch job and the streaming intake.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.tables import Tables
from wardflow.sources.warehouse import Warehouse

# Answer lists of the questionnaire form, per question.
FORM_ANSWERS = {
    "q4": ("No", "Yes"),
    "q5": ("More than 1 year ago / Never", "3 to 12 months ago", "Less than 3 months ago",
           "Currently a regular drinker"),
    "q6": ("Yes, definitely", "Unsure / Difficult", "No, I need help"),
    "q7": ("No / No Partner", "Yes"),
    "q8": ("N/A", "Light (1–7 drinks)", "Moderate (8–14 drinks)", "Heavy (15+ drinks)"),
    "q9": ("No", "Yes"),
}
# With a partner, only a drink level answers q8.
DRINK_LEVELS = FORM_ANSWERS["q8"][1:]
SUBSTANCES = ("Tobacco/Nicotine", "THC/Cannabis")
SEXES = ("Female", "Male")
# Inclusive limits of the form's number fields.
LIMITS = {"height_cm": (1, 250), "weight_kg": (1, 300), "age": (0, 100)}

# Points per answer; any other answer scores 0.
ANSWER_POINTS = {
    "q5": (("Currently a regular drinker", 40), ("Less than 3 months ago", 25), ("3 to 12 months ago", 10)),
    "q4": (("Yes", 20),),
    "q6": (("No, I need help", 20), ("Unsure / Difficult", 10)),
    "q8": (("Heavy (15+ drinks)", 10), ("Moderate (8–14 drinks)", 5)),
    "q9": (("Yes", 5),),
}
ONE_SUBSTANCE_POINTS, MORE_SUBSTANCES_POINTS = 5, 10
UNDERWEIGHT_BMI, UNDERWEIGHT_POINTS = 18.5, 5
MAX_POINTS = 100
# Upper point bound of each band, with its colour and label.
BANDS = ((33, "green", "Low Risk"), (64, "yellow", "Moderate Risk"), (MAX_POINTS, "red", "High Risk"))

# Texts of the result notices.
ADVICE = {
    "Low Risk": "Your answers point to a low risk. Keep up your healthy lifestyle.",
    "Moderate Risk": "Your answers point to a moderate risk. Take precautions now, and talk with your partner "
                     "about how to avoid alcohol together.",
    "High Risk": "Your answers point to a high risk. Please see a specialist at once.",
}
NO_DIAGNOSIS = "This result is no diagnosis."
CORRECT = "Your answers could not be scored. Please correct: "

RESULT_COLUMNS = ["response_id", "errors", "bmi", "points", "score", "color", "label"]


def validation_errors() -> Column:
    """Names of the failing columns in table order; an empty array when all pass."""
    checks = [("sex", F.col("sex").isin(*SEXES))]
    checks += [(c, F.col(c).between(lo, hi)) for c, (lo, hi) in LIMITS.items()]
    for q in ("q4", "q5", "q6", "q7"):
        checks.append((q, F.col(q).isin(*FORM_ANSWERS[q])))
    checks.append(("q8", ~F.col("q7").eqNullSafe("Yes") | F.col("q8").isin(*DRINK_LEVELS)))
    checks.append(("q9", F.col("q9").isin(*FORM_ANSWERS["q9"])))
    checks.append(("q10", F.col("q10").isNotNull()
                   & F.forall("q10", lambda x: x.isNotNull() & x.isin(*SUBSTANCES))))
    # a null check result (null answer) is a failure
    failed = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks]
    return F.array_compact(F.array(*failed))


def bmi() -> Column:
    """Weight over height in metres squared, rounded half-even to 2 decimals."""
    metres = F.col("height_cm") / 100.0
    return F.when(F.col("height_cm") > 0, F.bround(F.col("weight_kg") / (metres * metres), 2)) \
        .otherwise(F.lit(0.0))


def factor_points(bmi_col: Column) -> dict[str, Column]:
    """Points of each weighted factor, 0 where it gives none; q8 counts only when q7 is 'Yes'."""
    found = {}
    for q in ("q4", "q5", "q6", "q8", "q9"):
        answer = F.when(F.col("q7") == "Yes", F.col("q8")) if q == "q8" else F.col(q)
        found[q] = F.coalesce(*[F.when(answer == text, F.lit(pts)) for text, pts in ANSWER_POINTS[q]], F.lit(0))
    n = F.coalesce(F.size("q10"), F.lit(0))
    found["q10"] = F.when(n == 1, ONE_SUBSTANCE_POINTS).when(n >= 2, MORE_SUBSTANCES_POINTS).otherwise(0)
    found["bmi"] = F.when((bmi_col > 0) & (bmi_col < UNDERWEIGHT_BMI), UNDERWEIGHT_POINTS).otherwise(0)
    return found


def points(bmi_col: Column) -> Column:
    """Capped sum of the weighted factors."""
    return F.least(sum(factor_points(bmi_col).values(), F.lit(0)), F.lit(MAX_POINTS)).cast("int")


def band_label(pts: Column) -> Column:
    return F.when(pts <= BANDS[0][0], BANDS[0][2]).when(pts <= BANDS[1][0], BANDS[1][2]).otherwise(BANDS[2][2])


def assess(responses: DataFrame) -> DataFrame:
    """Validate and score every response: errors, bmi, points, score, color, label.

    Invalid responses keep their errors and get nulls for everything else.
    """
    scored = (responses.withColumn("errors", validation_errors())
              .withColumn("_valid", F.size("errors") == 0)
              .withColumn("_bmi", bmi())
              .withColumn("_points", points(F.col("_bmi"))))
    valid = F.col("_valid")
    pts = F.col("_points")
    color = F.when(pts <= BANDS[0][0], BANDS[0][1]).when(pts <= BANDS[1][0], BANDS[1][1]).otherwise(BANDS[2][1])
    return scored.select(
        "response_id", "errors",
        F.when(valid, F.col("_bmi")).alias("bmi"),
        F.when(valid, pts).alias("points"),
        F.when(valid, F.greatest(F.lit(1.0), pts / 10.0)).alias("score"),
        F.when(valid, color).alias("color"),
        F.when(valid, band_label(pts)).alias("label"))


def rejected(responses: DataFrame) -> DataFrame:
    """The invalid responses as submitted, with their errors."""
    return responses.withColumn("errors", validation_errors()).where(F.size("errors") > 0)


def risk_assessment(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Score all responses, write scored rows and quarantine invalid ones; return all rows."""
    result = assess(responses)
    warehouse.replace(result.where(F.size("errors") == 0), "risk_scores")
    warehouse.replace(rejected(responses), "risk_quarantine")
    return warehouse.read("risk_scores").unionByName(
        warehouse.read("risk_quarantine").select(
            "response_id", "errors", *[F.lit(None).cast(t).alias(c) for c, t in
                                       (("bmi", "double"), ("points", "int"), ("score", "double"),
                                        ("color", "string"), ("label", "string"))]))


def risk_band_summary(responses: DataFrame) -> DataFrame:
    """Responses per risk band (plus 'Invalid'), mean score and share of all responses."""
    scored = assess(responses).select(F.coalesce(F.col("label"), F.lit("Invalid")).alias("band"),
                                      "score")
    total = responses.select(F.count(F.lit(1))).scalar()
    return (scored.groupBy("band")
            .agg(F.count(F.lit(1)).alias("responses"), F.avg("score").alias("mean_score"))
            .withColumn("share", F.col("responses") / total))


def result_notices(responses: DataFrame) -> DataFrame:
    """One notice per response: its band, the factors behind it and a text for the respondent.

    ``factors`` lists what gave points, most points first.  Valid responses of a band get the
    same advice; an invalid one gets the names of the answers to correct, and no advice.
    """
    factors = [F.struct((-pts).alias("order"), F.lit(i).alias("place"), F.lit(name).alias("name"))
               for i, (name, pts) in enumerate(factor_points(bmi()).items())]
    ranked = F.transform(F.array_sort(F.filter(F.array(*factors), lambda f: f["order"] < 0)), lambda f: f["name"])
    message = F.concat(F.lit(CORRECT), F.array_join("errors", ", "), F.lit("."))
    for band, advice in ADVICE.items():
        message = F.when(F.col("label") == band, F.lit(f"{advice} {NO_DIAGNOSIS}")).otherwise(message)
    valid = F.size("errors") == 0
    return responses.select("*", validation_errors().alias("errors")) \
        .select("response_id", "errors", band_label(points(bmi())).alias("band"), ranked.alias("ranked")) \
        .withColumn("label", F.when(valid, F.col("band")).otherwise(F.lit("Invalid"))) \
        .select("response_id", "label", F.when(valid, F.col("ranked")).otherwise(F.array().cast("array<string>")).alias("factors"),
                message.alias("message"))


_ERR_SQL = """list_filter([
    CASE WHEN coalesce(sex IN ('Female', 'Male'), false) THEN NULL ELSE 'sex' END,
    CASE WHEN coalesce(height_cm BETWEEN 1 AND 250, false) THEN NULL ELSE 'height_cm' END,
    CASE WHEN coalesce(weight_kg BETWEEN 1 AND 300, false) THEN NULL ELSE 'weight_kg' END,
    CASE WHEN coalesce(age BETWEEN 0 AND 100, false) THEN NULL ELSE 'age' END,
    CASE WHEN coalesce(q4 IN ('No', 'Yes'), false) THEN NULL ELSE 'q4' END,
    CASE WHEN coalesce(q5 IN ('More than 1 year ago / Never', '3 to 12 months ago', 'Less than 3 months ago',
                              'Currently a regular drinker'), false) THEN NULL ELSE 'q5' END,
    CASE WHEN coalesce(q6 IN ('Yes, definitely', 'Unsure / Difficult', 'No, I need help'), false)
         THEN NULL ELSE 'q6' END,
    CASE WHEN coalesce(q7 IN ('No / No Partner', 'Yes'), false) THEN NULL ELSE 'q7' END,
    CASE WHEN coalesce(q7 IS DISTINCT FROM 'Yes' OR q8 IN ('Light (1–7 drinks)', 'Moderate (8–14 drinks)',
                                             'Heavy (15+ drinks)'), false) THEN NULL ELSE 'q8' END,
    CASE WHEN coalesce(q9 IN ('No', 'Yes'), false) THEN NULL ELSE 'q9' END,
    CASE WHEN q10 IS NOT NULL AND len(list_filter(q10, lambda x: x IS NULL OR x NOT IN
                                                  ('Tobacco/Nicotine', 'THC/Cannabis'))) = 0
         THEN NULL ELSE 'q10' END], lambda e: e IS NOT NULL)"""

_POINTS_SQL = """least(100,
    CASE q5 WHEN 'Currently a regular drinker' THEN 40 WHEN 'Less than 3 months ago' THEN 25
            WHEN '3 to 12 months ago' THEN 10 ELSE 0 END
  + CASE WHEN q4 = 'Yes' THEN 20 ELSE 0 END
  + CASE q6 WHEN 'No, I need help' THEN 20 WHEN 'Unsure / Difficult' THEN 10 ELSE 0 END
  + CASE WHEN q7 = 'Yes' AND q8 = 'Heavy (15+ drinks)' THEN 10
         WHEN q7 = 'Yes' AND q8 = 'Moderate (8–14 drinks)' THEN 5 ELSE 0 END
  + CASE WHEN q9 = 'Yes' THEN 5 ELSE 0 END
  + CASE WHEN len(q10) = 1 THEN 5 WHEN len(q10) >= 2 THEN 10 ELSE 0 END
  + CASE WHEN bmi > 0 AND bmi < 18.5 THEN 5 ELSE 0 END)"""

RISK_ASSESSMENT_SQL = f"""
WITH e AS (SELECT *, {_ERR_SQL} AS errors,
                  CASE WHEN height_cm > 0 THEN round_even(weight_kg / ((height_cm / 100.0) * (height_cm / 100.0)), 2)
                       ELSE 0.0 END::DOUBLE AS bmi
           FROM responses),
p AS (SELECT *, ({_POINTS_SQL})::INTEGER AS points FROM e)
SELECT response_id, errors,
       CASE WHEN len(errors) = 0 THEN bmi END AS bmi,
       CASE WHEN len(errors) = 0 THEN points END AS points,
       CASE WHEN len(errors) = 0 THEN greatest(1.0, points / 10.0) END::DOUBLE AS score,
       CASE WHEN len(errors) = 0 THEN CASE WHEN points <= 33 THEN 'green' WHEN points <= 64 THEN 'yellow'
                                           ELSE 'red' END END AS color,
       CASE WHEN len(errors) = 0 THEN CASE WHEN points <= 33 THEN 'Low Risk' WHEN points <= 64 THEN 'Moderate Risk'
                                           ELSE 'High Risk' END END AS label
FROM p
"""

RISK_BAND_SUMMARY_SQL = f"""
WITH a AS ({RISK_ASSESSMENT_SQL})
SELECT coalesce(label, 'Invalid') AS band, count(*)::BIGINT AS responses, avg(score)::DOUBLE AS mean_score,
       (count(*) / (SELECT count(*) FROM responses))::DOUBLE AS share
FROM a GROUP BY 1
"""


_FACTORS_SQL = """list_transform(list_sort(list_filter([
    {'o': -CASE WHEN q4 = 'Yes' THEN 20 ELSE 0 END, 'i': 0, 'name': 'q4'},
    {'o': -CASE q5 WHEN 'Currently a regular drinker' THEN 40 WHEN 'Less than 3 months ago' THEN 25
                   WHEN '3 to 12 months ago' THEN 10 ELSE 0 END, 'i': 1, 'name': 'q5'},
    {'o': -CASE q6 WHEN 'No, I need help' THEN 20 WHEN 'Unsure / Difficult' THEN 10 ELSE 0 END, 'i': 2, 'name': 'q6'},
    {'o': -CASE WHEN q7 = 'Yes' AND q8 = 'Heavy (15+ drinks)' THEN 10
                WHEN q7 = 'Yes' AND q8 = 'Moderate (8–14 drinks)' THEN 5 ELSE 0 END, 'i': 3, 'name': 'q8'},
    {'o': -CASE WHEN q9 = 'Yes' THEN 5 ELSE 0 END, 'i': 4, 'name': 'q9'},
    {'o': -CASE WHEN len(q10) = 1 THEN 5 WHEN len(q10) >= 2 THEN 10 ELSE 0 END, 'i': 5, 'name': 'q10'},
    {'o': -CASE WHEN weight_kg / ((height_cm / 100.0) * (height_cm / 100.0)) < 18.495 THEN 5 ELSE 0 END, 'i': 6,
     'name': 'bmi'}], lambda f: f.o < 0)), lambda f: f.name)"""

RISK_RESULT_NOTICES_SQL = f"""
WITH a AS ({RISK_ASSESSMENT_SQL})
SELECT response_id, coalesce(label, 'Invalid') AS label,
       CASE WHEN label IS NULL THEN [] ELSE {_FACTORS_SQL} END::VARCHAR[] AS factors,
       CASE label {" ".join(f"WHEN '{band}' THEN '{text} {NO_DIAGNOSIS}'" for band, text in ADVICE.items())}
            ELSE '{CORRECT}' || array_to_string(errors, ', ') || '.' END AS message
FROM a JOIN responses USING (response_id)
"""


def run_risk_assessment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return risk_assessment(Tables(spark, tables_dir).responses, Warehouse(spark, out_dir, "risk"))


def run_risk_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk_band_summary(Tables(spark, tables_dir).responses)


def run_risk_result_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return result_notices(Tables(spark, tables_dir).responses)
