"""Mix document sources to target weights by systematic sampling.

Every source gets a share of all words in proportion to its weight, but at most
``MAX_REPEAT`` times its own words; what it cannot take goes to the other sources by
weight.  A document's expected number of copies is its source's target over the
source's words.  The documents of a source are laid out in order of size, their
expected copies are summed up along that order from one random offset, and a document
is emitted once for every integer that its stretch crosses.  Laying them out by size
keeps the words taken within about one document of the target.

Rows that share a ``doc_id`` or have none are drawn one by one; missing texts have no words, and
documents without a source form the last source.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.seeded import seeded_hash
from wardflow.llm.tables import free_name, group_key, with_group_values, with_row_key
from wardflow.operators.numbering import with_row_number
from wardflow.session import stored
from wardflow.sources.tables import table_path

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEAT = 3.0
SEED = 42
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Add ``rank``, ``before`` (documents of earlier sources) and ``target`` to the source totals.

    ``sources`` holds ``source, n_docs, source_size``.  Sources in code-point order, null
    last, take the weights in turn.  A source is held at its limit when the common level
    (words per unit of weight) left for it and all less limited sources lies above its
    own limit per unit of weight; the others share the rest at one level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = (sources.withColumn("rank", F.row_number().over(by_name) - 1)
              .withColumn("before", F.sum("n_docs").over(by_name) - F.col("n_docs"))
              .withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(max_repeat))))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    so_far = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(so_far), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    held = ranked.withColumn("level", level).withColumn("held", F.col("level") > F.col("limit") / F.col("weight"))
    common = F.min(F.when(~F.col("held"), F.struct(F.col("limit") / F.col("weight"), "rank", "level"))).over(everything)
    return (held.withColumn("common", common["level"])
            .withColumn("target", F.when(F.col("held"), F.col("limit")).otherwise(F.col("common") * F.col("weight")))
            .select("source", "rank", "before", "source_size", "target"))


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeat: float = MAX_REPEAT,
             seed: int = SEED, also: Sequence[str] = ()) -> DataFrame:
    """One row per document: ``doc_id, size, source, source_size, target, copies`` and the ``also`` columns.

    The ``also`` columns settle the order of documents of one size that share a ``doc_id``.
    """
    sizes = stored(docs.select("doc_id", *also, "source", group_key("source").alias("kind"),
                               word_count(F.col("text")).alias("size")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, max_repeat).withColumn("kind", group_key("source")).drop("source"), "mix-targets")
    placed = with_group_values(sizes, targets, "kind", F.col("doc_id"))
    tie = F.xxhash64(F.lit(seed), "doc_id")
    numbered = with_row_number(placed.withColumn("tie", tie), ["rank", "size", "tie", "doc_id", *also], "at")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeat)))) \
        .otherwise(0.0)
    offset = seeded_hash(seed, "mix", "rank") / F.lit(float(1 << 60))
    place = F.col("at") - F.col("before")
    crossed = F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)
    return numbered.select("doc_id", "size", "source", "source_size", "target",
                           F.least(crossed, F.lit(int(max_repeat))).cast("int").alias("copies"), *also)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row repeated as often as the plan takes it, whatever its ``doc_id``."""
    rows, key = with_row_key(docs, "mix-rows")
    times = free_name(rows, "times")
    copies = mix_plan(rows, also=(key,), **options).filter("copies > 0").select(key, F.col("copies").alias(times))
    return rows.join(copies, key).withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    plan = mix_plan(spark.read.parquet(table_path(sf_dir, "documents")))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
