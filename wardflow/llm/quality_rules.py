"""Quality rules whose thresholds are certified on labelled documents.

Every text is measured once: words are runs of anything but ASCII white space, and the
measures count characters, symbols, capitals, exclamation marks, repeated lines and
repeated five-word windows.  A fixed base rule rejects texts of under ``MIN_WORDS`` words
and texts that mostly repeat themselves.

The other rules reject a document whose measure exceeds a cutoff, and the cutoffs are
chosen separately for each stratum (by default each language) so that good documents are
safe.  For each rule, cutoffs are tried from loose to strict on the documents labelled
good.  A cutoff passes while the exact upper confidence bound (Clopper-Pearson) of the
share of good documents it rejects stays within the rule's part of ``MAX_FALSE_REJECTION``;
the first that fails ends the sequence.  The error level of the bounds is divided by the
number of strata and rules, so with confidence ``1 - ERROR`` no stratum loses more than
``MAX_FALSE_REJECTION`` of its good documents to these rules.  Among the cutoffs that
passed, the one that best separates labelled bad from good documents is used, the loosest
of equals.  A stratum with too few labels to certify any cutoff has the base rule only.

Null texts have no words.  Documents without a stratum value form a stratum of their own.
A document labelled twice counts twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.textbytes import Block, blocks, byte_table, mix, shingles
from wardflow.llm.tables import content_key, free_name
from wardflow.session import stored
from wardflow.sources.tables import table_path

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
MAX_FALSE_REJECTION = 0.03
ERROR = 0.05
SYMBOLS = byte_table(b"#*$%&|<>")
CAPITALS = byte_table(bytes(range(65, 91)))
MARKS = byte_table(b"!?")
NEWLINE = byte_table(b"\n")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines")
#: Each rule: the measure's numerator and denominator, and the cutoffs from loose to strict.
RULES: dict[str, tuple[str, str, tuple[float, ...]]] = {
    "symbols": ("n_symbols", "word_chars", (0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)),
    "capitals": ("n_capitals", "word_chars", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15)),
    "marks": ("n_marks", "n_words", (1.0, 0.7, 0.5, 0.3, 0.2, 0.1)),
    "repeated_lines": ("n_dup_lines", "n_lines", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2)),
}


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and whether it is not the first of its kind."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    several, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    several[order], later[order] = same[1:] | same[:-1], same[:-1]
    return several, later


def measure_block(block: Block) -> dict[str, np.ndarray]:
    """The measures of every text in a block."""
    data, n = block.data, block.size
    starts, ends, text = block.words()
    within = mix(np.arange(1, n + 1, dtype=np.uint64))
    window, at = shingles(block.hashes(starts, ends), text, WINDOW_WORDS)
    several, _ = _repeated(window ^ within[text[at]])
    edge = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edge, at[several], 1)
    np.add.at(edge, at[several] + WINDOW_WORDS, -1)
    in_repeat = np.cumsum(edge)[:-1] > 0
    a, z, line_text = block.runs(~NEWLINE[data])
    filled = np.searchsorted(starts, z) > np.searchsorted(starts, a)
    a, z, line_text = a[filled], z[filled], line_text[filled]
    _, later = _repeated(block.hashes(a, z) ^ within[line_text])
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    in_word = np.cumsum(inside, dtype=np.int8)[:-1] > 0
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": block.count(in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": block.count(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_text[later], minlength=n),
        "n_repeat_words": np.bincount(text[in_repeat], minlength=n),
        "n_capitals": block.count(CAPITALS[data]),
        "n_marks": block.count(MARKS[data]),
        "n_lines": np.bincount(line_text, minlength=n),
    }


def measures(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the measures of every document."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in blocks(batches, "_text"):
            found = measure_block(block)
            yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + [pa.array(found[m], pa.int64()) for m in MEASURES],
                                             [*keep, *MEASURES])

    types = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep] + [f"{m} bigint" for m in MEASURES]
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(scan, ", ".join(types))


def upper_bound(rejected: int, total: int, error: float) -> float:
    """Exact upper confidence bound of a share, from ``rejected`` of ``total`` draws."""
    if rejected >= total:
        return 1.0

    def at_most(share: float) -> float:
        log_p, log_q = math.log(share), math.log1p(-share)
        term = total * log_q
        top, scaled = term, 1.0
        for k in range(rejected):
            term += math.log((total - k) / (k + 1)) + log_p - log_q
            if term > top:
                scaled, top = scaled * math.exp(top - term) + 1.0, term
            else:
                scaled += math.exp(term - top)
        return scaled * math.exp(top)

    low, high = rejected / total, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if 0 < middle < 1 and at_most(middle) > error else (low, middle)
    return high


def _ratio(rule: str) -> Column:
    top, bottom, _ = RULES[rule]
    return F.col(top) / F.greatest(F.col(bottom), F.lit(1))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str,
                      max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR) -> dict[str | None, dict[str, float]]:
    """The cutoff of each rule in each stratum; rules with none certified are absent.

    ``labels (doc_id, quality)`` marks good documents with 1.  One aggregated row per
    stratum reaches the driver.
    """
    counted = measured.filter(~base_failed()).join(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id")
    tallies = [F.count_if((F.col("quality") == mark) & (_ratio(rule) > cut)).alias(f"{rule}_{i}_{mark}")
               for rule in RULES for i, cut in enumerate(RULES[rule][2]) for mark in (0, 1)]
    rows = counted.groupBy(stratum).agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"),
                                        *tallies).collect()
    level = error / max(1, len(rows) * len(RULES))
    chosen: dict[str | None, dict[str, float]] = {}
    for row in rows:
        chosen[row[0]] = {}
        for rule, (_, _, cuts) in RULES.items():
            best = 0.0
            for i, cut in enumerate(cuts):
                good, bad = row[f"{rule}_{i}_1"], row[f"{rule}_{i}_0"]
                if upper_bound(good, row["good"], level) > max_false_rejection / len(RULES):
                    break
                gain = bad / max(1, row["bad"]) - good / max(1, row["good"])
                if gain > best:
                    best, chosen[row[0]][rule] = gain, cut
    return chosen


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)


def rejected_by(cutoffs: Mapping[str | None, Mapping[str, float]], stratum: str) -> Column:
    """Whether a measured document exceeds a cutoff of its stratum."""
    verdict = F.lit(False)
    for value, rules in cutoffs.items():
        for rule, cut in rules.items():
            verdict = verdict | (F.col(stratum).eqNullSafe(F.lit(value)) & (_ratio(rule) > cut))
    return verdict


def judged_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", also: tuple[str, ...] = (), **options) -> DataFrame:
    """``doc_id``, the stratum, the ``also`` columns, all measures, ``base_failed`` and ``kept`` for every document."""
    measured = stored(measures(docs, ("doc_id", stratum, *also)), "quality-measures")
    cutoffs = certified_cutoffs(measured, labels, stratum, **options)
    return measured.withColumn("base_failed", base_failed()) \
        .withColumn("kept", ~F.col("base_failed") & ~rejected_by(cutoffs, stratum))


def kept_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **options) -> DataFrame:
    """The documents that pass; each row is judged by itself, whatever its ``doc_id``."""
    key = free_name(docs, "row_key")
    rows = docs.withColumn(key, content_key("text", "doc_id", stratum))
    failed = judged_documents(rows, labels, stratum, (key,), **options).filter("not kept").select(key).distinct()
    return rows.join(failed, key, "left_anti").select(*docs.columns)


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judged_documents(*(spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "labels")))
    return judged.select("doc_id", *MEASURES[:5], "base_failed", "kept", *MEASURES[5:])
