"""CSV loaders: typed loads bound by position, and inferred loads with pinned text columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


# One dialect for writing and reading: quotes are doubled, line breaks stay inside quotes,
# and a null is a lone NUL character, which tells it from an empty text.
DIALECT = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "nullValue": "\0",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def load_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read CSV with a declared schema, binding columns by position (header names are
    ignored, so a misspelled header still loads) and failing on any value that does
    not fit its declared type.  Values may hold line breaks, so one task reads a whole
    file: export large tables as many files."""
    return (spark.read.schema(schema).options(**DIALECT | {"header": header}).option("mode", "FAILFAST")
            .option("enforceSchema", True).csv(path))


def load_csv_inferred(spark: SparkSession, path: str, text_columns: Iterable[str] = (),
                      sampling_ratio: float = 1.0) -> DataFrame:
    """Read CSV with types inferred from the text, keeping ``text_columns`` as strings.

    Codes such as LOINC (``80387-4``) or NDC (``00004-0800-07``) look like dates or
    numbers to the inference and would lose their meaning or leading zeros; the
    inferred schema is taken first, those columns are pinned to string, and the
    file is read again with that schema.  ``sampling_ratio`` below 1 infers types
    from a sample of the rows on large inputs.
    """
    pinned = set(text_columns)
    inferred = (spark.read.options(**DIALECT).option("inferSchema", True)
                .option("samplingRatio", sampling_ratio).csv(path).schema)
    schema = StructType([StructField(f.name, StringType() if f.name in pinned else f.dataType, True)
                         for f in inferred.fields])
    return spark.read.options(**DIALECT).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Export a table as CSV with a header line, values exactly as stored.

    The CSV writer trims leading and trailing spaces unless told otherwise, which
    would silently change values such as a padded drug name; both are kept.
    """
    df.write.mode("overwrite").options(**DIALECT).option("quoteAll", False).csv(path)
