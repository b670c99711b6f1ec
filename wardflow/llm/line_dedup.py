"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words.  It is removed when an earlier line (a smaller ``doc_id``,
or further up in the same document) has a Jaccard similarity of at least ``SIMILARITY``.
Lines are judged on the input: a removed line can still rule out later ones.

Equal lines are grouped first; only distinct ones are compared.  The words of a line are
ordered by rarity, as counted over all distinct lines.  Two similar lines must share one of
their rarest words (prefix filter), have similar sizes (length filter) and leave enough
words after the shared one (positional filter).  Candidates are verified on their full sets.

Near copies of one line by the thousand would give millions of pairs.  So every line is first
compared with the earliest line under a few of its rare words, and only lines that this
does not settle are compared with all earlier ones.

Everything runs on Spark's own functions.  Lines without a word are neither counted nor
removed; null texts have no lines.  Rows that share a ``doc_id`` count as one document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import free_name, release_shuffles
from wardflow.session import stored
from wardflow.sources.tables import table_path

SIMILARITY = 0.8
_BUCKETS = 1 << 16
_HASH_BITS = 48
LED_BY = 3
FEW_LINES = 200_000
SETTLED = 1 << 30


def _split(line: Column) -> Column:
    # splitting at a single space is several times as fast as at a pattern
    spaced = F.when(line.rlike(r"[\x09-\x0D]"), F.regexp_replace(line, r"[\x09-\x0D]", " ")).otherwise(line)
    return F.split(spaced, " ")


def _words(line: Column) -> Column:
    return F.array_remove(_split(line), "")


def _rarity(lines: DataFrame) -> Column:
    """An array literal with the level of frequency of each hash bucket of words, rarest first."""
    counts = dict(lines.select(F.explode(_split(F.col("line"))).alias("w"))
                  .groupBy(F.pmod(F.xxhash64("w"), F.lit(_BUCKETS)).alias("b")).count().collect())
    levels = (min(int(4 * math.log2(counts.get(b, 0) + 1)), 99) for b in range(_BUCKETS))
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<bigint>")


def _tokens(line: Column, rarity: Column) -> Column:
    """The line's distinct words as numbers that sort by rarity."""
    def number(word: Column) -> Column:
        code = F.xxhash64(word)
        level = F.coalesce(F.get(rarity, F.pmod(code, F.lit(_BUCKETS)).cast("int")), F.lit(0))
        return F.shiftleft(level, _HASH_BITS).bitwiseOR(F.shiftrightunsigned(code, 64 - _HASH_BITS))

    return F.sort_array(F.array_except(F.transform(_split(line), number), F.array(number(F.lit("")))))


def _asked(found: DataFrame) -> DataFrame:
    """Broadcast up to ``FEW_LINES`` stored rows, so that what they are joined with need not be shuffled."""
    return F.broadcast(found) if found.limit(FEW_LINES + 1).count() <= FEW_LINES else found


def _verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The later lines ``at`` of those pairs ``at, other`` that are similar enough."""
    asked = _asked(stored(pairs, "line-pairs"))
    a, b = (lines.select(F.col("at").alias(end), "line").join(asked, end)
            .select("at", "other", F.array_distinct(_words(F.col("line"))).alias(name)) for end, name in (("at", "a"), ("other", "b")))
    shared = F.size(F.array_intersect("a", "b"))
    return a.join(b, ["at", "other"]).filter(shared >= similarity * (F.size("a") + F.size("b") - shared) - 1e-9).select("at").distinct()


def _prefixes(lines: DataFrame, rarity: Column, similarity: float) -> DataFrame:
    """``at``, the number of words ``n``, the parities ``low, high`` and the rarest words ``prefix`` of each line."""
    n = F.size("tokens")
    return lines.select("at", _tokens(F.col("line"), rarity).alias("tokens")) \
        .select("at", n.alias("n"), _parities("tokens", 0).alias("low"), _parities("tokens", 1).alias("high"),
                F.slice("tokens", F.lit(1), n - F.ceil(n * similarity - 1e-9).cast("int") + 1).alias("prefix"))


def _by_token(prefixes: DataFrame) -> DataFrame:
    """A row for each of a line's rarest words, rows of one ``token`` together.

    The rows are many and short.  Both sides of their comparison share one shuffle as long as
    their plans are equal up to it.  So no column is nullable, or Spark would add a filter to one
    side, and ``open`` lines are told by their places instead of a column of their own: the
    others lie ``SETTLED`` places further on.
    """
    place = F.col("place") + F.when(F.col("open"), 0).otherwise(SETTLED)
    numbers = {"token": F.col("token"), "n": F.col("n"), "pos": place, "low": F.col("low"), "high": F.col("high")}
    return prefixes.select("at.doc_id", "at.no", "open", "n", "low", "high", F.posexplode("prefix").alias("place", "token")) \
        .select("doc_id", "no", *[F.coalesce(c, F.lit(0)).alias(name) for name, c in numbers.items()]).repartition("token") \
        .select("token", F.struct("doc_id", "no").alias("at"), "n", "pos", "low", "high")


def _parities(tokens: str, half: int) -> Column:
    """64 of a line's 128 parities: a bit is set if the line has an odd number of the words in its group."""
    def flipped(bits: Column, token: Column) -> Column:
        group = F.call_function("shiftleft", F.lit(1).cast("bigint"), token.bitwiseAND(F.lit(63)).cast("int"))
        return F.when(token.bitwiseAND(F.lit(64)) == half * 64, bits.bitwiseXOR(group)).otherwise(bits)

    return F.aggregate(tokens, F.lit(0).cast("bigint"), flipped)


def _other(lines: DataFrame) -> DataFrame:
    return lines.select("token", *[F.col(c).alias(f"other_{c}") for c in lines.columns if c != "token"])


def _possible(similarity: float, left: Column | None = None) -> Column:
    """Whether a line and an earlier one can be similar, by their sizes and parities.

    ``left`` is the most words they can share, where known.
    """
    n, m = F.col("n"), F.col("other_n")
    enough = F.ceil(F.lit(similarity / (1 + similarity)) * (n + m) - 1e-9)
    left = F.least(n, m) if left is None else left
    flips = sum(F.bit_count(F.col(b).bitwiseXOR(F.col(f"other_{b}"))) for b in ("low", "high"))
    return (left >= enough) & (flips <= n + m - 2 * enough) & (F.least(n, m) >= similarity * F.greatest(n, m) - 1e-9) & (F.col("other_at") < F.col("at"))


def _led(prefixes: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a line and the earliest one with the same word among the last ``LED_BY`` of its rarest ones.

    Words that only one of many near copies has are rarer than those they share, so they come first.
    """
    last = F.slice("prefix", F.greatest(F.size("prefix") - LED_BY + 1, F.lit(1)), LED_BY)
    words = prefixes.select(F.explode(last).alias("token"), "at", "n", "low", "high")
    first = words.groupBy("token").agg(F.min(F.struct("at", "n", "low", "high")).alias("first")).select("token", "first.*")
    return words.join(_other(first), "token").filter(_possible(similarity)).select("at", F.col("other_at").alias("other")).distinct()


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, line, removed`` for every line with a word; ``line`` counts from 0."""
    each = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("no", "line")).filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    place = F.struct("doc_id", "no")
    distinct = stored(each.groupBy("line").agg(F.min(place).alias("at")), "distinct-lines")
    release_shuffles(docs.sparkSession)
    prefixes = stored(_prefixes(distinct, _rarity(distinct), similarity), "line-prefixes")
    led = stored(_verified(_led(prefixes, similarity), distinct, similarity), "led-lines")
    settled = _asked(led).select("at", F.lit(False).alias("open"))
    words = _by_token(prefixes.join(settled, "at", "left").withColumn("open", F.coalesce("open", F.lit(True))))
    release_shuffles(docs.sparkSession)
    left = F.least(F.col("n") - F.col("pos"), F.col("other_n") - F.col("other_pos") % SETTLED)
    rest = _verified(words.join(_other(words), "token").filter(_possible(similarity, left))
                     .select("at", F.col("other_at").alias("other")).distinct(), distinct, similarity)
    similar = _asked(stored(led.unionAll(rest), "similar-lines"))
    keys = [F.xxhash64("line").alias("k1"), F.xxhash64(F.lit(1), "line").alias("k2")]
    kept = distinct.select("at", *keys).join(similar, "at", "left_anti")
    return each.select(place.alias("place"), *keys).join(kept, ["k1", "k2"], "left") \
        .select("place.doc_id", F.col("place.no").alias("line"), (F.col("at").isNull() | (F.col("place") != F.col("at"))).alias("removed"))


def without_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``."""
    number, lines = free_name(docs, "number"), free_name(docs, "lines")
    gone = repeated_lines(docs, similarity).filter("removed").groupBy(F.col("doc_id").alias(number)).agg(F.collect_set("line").alias(lines))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(lines, i)), "\n")
    return docs.join(gone, F.col("doc_id") == F.col(number), "left") \
        .withColumn("text", F.when(F.col(lines).isNull(), F.col("text")).otherwise(left)).select(*docs.columns)


def run_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lines of each document, and which of them repeat earlier ones."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    found = repeated_lines(docs).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("removed").alias("n_removed"),
        F.sort_array(F.collect_list(F.when(F.col("removed"), F.col("line")))).alias("removed_lines"))
    return docs.select("doc_id").join(found, "doc_id", "left") \
        .select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))
