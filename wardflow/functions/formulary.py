"""The hospital formulary: treatable lab tests, their drugs, product codes and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The five treatable lab test names, exactly as the catalog must hold them.
TREATABLE_TESTS = (
    "HIV 1+2 Ab [Presence] in Serum Plasma or Blood by Rapid Immunoassay",
    "Hepatitis B virus surface Ag [Presence] in Serum Plasma or Blood by Rapid Immunoassay",
    "Influenza virus A RNA [Presence] in Upper Respiratory Specimen by NAA with Probe Detection",
    "Amphetamines [Presence] in Urine by Screen Method",
    "Ethanol [Presence] in Serum or Plasma by Screen Method",
)

# Drug and NDC product code dispensed for each treatable test, in the order above.
TREATMENTS = (
    ("Tenofovir", "16714-0534-01"),
    ("Tenofovir", "16714-0534-01"),
    ("Tamiflu", "00004-0800-07"),
    ("Lorazepam", "00641-6000-10"),
    ("Naltrexone", "65757-0300-01"),
)

# Prescription price rules: the first text found in the test name (any case) sets the price.
PRICE_RULES = (("HIV", 120), ("Hepatitis B", 120), ("Influenza", 95), ("Amphetamines", 70),
               ("Ethanol", 110))
DEFAULT_PRICE = 50
# The drug that each of these prices stands for.
DRUG_PRICES = {"Tenofovir": 120, "Tamiflu": 95, "Lorazepam": 70, "Naltrexone": 110}


def formulary_frame(spark: SparkSession) -> DataFrame:
    """The formulary as a five-row table: test_name, drug_name, ndc_code."""
    rows = [(name, drug, ndc) for name, (drug, ndc) in zip(TREATABLE_TESTS, TREATMENTS)]
    return spark.createDataFrame(rows, "test_name string, drug_name string, ndc_code string")
