"""Warehouse tables stored as Parquet folders under one root folder.

Jobs write their results here and read them back, which also cuts the lineage of
long jobs at a durable point: a lost executor replays from the written table, not
from the raw feeds.  The default root is a new folder under the cluster-shared
folder (``spark.checkpoint.dir``), one per run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.session import run_folder


class SchemaMismatch(ValueError):
    """A batch whose columns do not fit the declared types of its target table."""


def check_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name, failing unless every type matches exactly."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name}: {have[field.name].simpleString()} "
                            f"does not fit {field.dataType.simpleString()}")
    extra = sorted(set(have) - set(schema.fieldNames()))
    if extra:
        problems.append(f"unexpected columns {extra}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*schema.fieldNames())


class Warehouse:
    """A folder of warehouse tables: ``replace``, ``append`` and ``read`` by name.

    Without a ``root`` the warehouse is a new folder made for this run, and its
    tables may be replaced freely.  With a given ``root``, a table that already
    existed before this run is replaced only when ``replace_existing`` is set; the
    warehouse never removes data it was not told it owns.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, job: str = "warehouse",
                 replace_existing: bool = False):
        self.spark = spark
        self.fresh = root is None
        self.root = (root or run_folder(spark, job)).rstrip("/")
        self.replace_existing = replace_existing
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except Exception as err:  # the reader raises when the folder is absent
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return False
            raise

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the whole content of table ``name`` and return it read back."""
        if (not self.fresh and not self.replace_existing and name not in self._written
                and self.exists(name)):
            raise FileExistsError(f"{self.path(name)} existed before this run; "
                                  "pass replace_existing=True to replace it")
        df.write.mode("overwrite").parquet(self.path(name))
        self._written.add(name)
        return self.read(name)

    def replace_all(self, tables: dict[str, DataFrame], parallel: int = 4) -> dict[str, DataFrame]:
        """Write several independent tables, submitting their jobs concurrently.

        Each write is its own Spark job; submitting them from separate threads lets
        the cluster schedule their tasks side by side instead of waiting for each
        small job's tail.  Returns each table read back.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            futures = {name: pool.submit(self.replace, df, name) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def append(self, df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
        """Append ``df`` to table ``name`` (bound by column name to ``schema`` when given)."""
        if schema is not None:
            df = check_columns(df, schema)
        df.write.mode("append").parquet(self.path(name))
        self._written.add(name)
        return self.read(name, schema)
