"""Near-duplicate documents by SimHash fingerprints.

A text's words (ASCII letters in lower case) form shingles of three words, repeats
included; a shorter text is one shingle.  Each shingle is hashed with XXH64, and a bit of
the 64-bit fingerprint is set when it is set in over half of the hashes.  Documents whose
fingerprints differ in at most three bits are linked, and linked documents form a group.

Links are found by the pigeonhole principle.  Fingerprints are split into six blocks;
three differing bits leave at least three blocks equal, so both fingerprints of a link
meet under one of the twenty choices of three blocks.  Distinct fingerprints only are
compared.  A meeting of up to ``PAIRWISE`` fingerprints is compared outright and reported
as a spanning star, never as all its pairs.  A larger one is split again by the same rule
over its remaining bits, which leaves groups of at most 2^17 fingerprints; there every
fingerprint looks up the values up to three bits away.  No meeting is cut short.

Null and empty texts have fingerprint zero and are linked like any other.  Rows that share
a ``doc_id`` or have none are grouped one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.grouped import group_blocks, starts_of
from wardflow.llm.tables import with_row_key
from wardflow.session import stored
from wardflow.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 3
PAIRWISE = 1024
_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(found) - width + 1].tolist(), ends[width - 1:].tolist())], np.uint64)
    lanes = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    ones = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` with the fingerprint as a signed bigint."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column("text")), np.uint64,
                                 batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp bigint")


def _choices(bits: list[int]) -> list[int]:
    """Masks over ``bits``: every choice of three of six blocks."""
    edges = np.linspace(0, len(bits), 7).round().astype(int)
    blocks = [sum(1 << b for b in bits[a:z]) for a, z in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(blocks, 3)]


FIRST = _choices(list(range(64)))
SECOND = [first | second for first in FIRST for second in _choices([b for b in range(64) if not first >> b & 1])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(mask: int, most: int) -> np.ndarray:
    """Every way to flip one to ``most`` of the bits outside ``mask``."""
    free = [1 << b for b in range(64) if not mask >> b & 1]
    return np.array([sum(c) for n in range(1, most + 1) for c in combinations(free, n)], np.uint64)


def _spanning_star(values: np.ndarray, mask: int, most: int) -> np.ndarray:
    """For sorted distinct fingerprints, the least one that links lead to."""
    label = np.arange(len(values))
    if len(values) <= PAIRWISE:
        left, right = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= most)
    else:
        left, right = [], []
        for flip in _flips(mask, most):
            other = values ^ flip
            at = np.minimum(np.searchsorted(values, other), len(values) - 1)
            found = np.flatnonzero((values[at] == other) & (at < np.arange(len(values))))
            left.append(found)
            right.append(at[found])
        left, right = (np.concatenate(x) for x in (left + right, right + left))
    while True:
        before = label.copy()
        np.minimum.at(label, left, before[right])
        label = label[label]
        if np.array_equal(label, before):
            return values[label]


def _star_links(masks: list[int], most: int, decide_all: bool):
    """Task code: spanning links ``choice, a, b`` of each group of ``choice, part, fp`` rows.

    Unless ``decide_all``, groups that are too large, or may go on in another partition,
    come out row by row with ``b`` null.
    """
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (choice, part, fp), still_open in group_blocks(batches, 2):
            first = np.flatnonzero(starts_of(choice, part))
            end = np.append(first[1:], len(fp))
            later = np.repeat((still_open[first] | (end - first > PAIRWISE)) & (not decide_all), end - first)
            root = fp.copy()
            for a, z in zip(first[end - first > 1], end[end - first > 1]):
                if not later[a]:
                    order = np.argsort(fp[a:z].view(np.uint64))
                    values = fp[a:z][order].view(np.uint64)
                    root[a + order] = _spanning_star(values, masks[choice[a]], most).view(np.int64)
            told = later | (root != fp)
            yield pa.RecordBatch.from_arrays(
                [pa.array(choice[told]), pa.array(fp[told]), pa.array(root[told], mask=later[told])], ["choice", "a", "b"])
    return link


def _keyed(prints: DataFrame, masks: list[int]) -> DataFrame:
    """``choice, part, fp``: the fingerprint and its bits under the mask of its choice."""
    table = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])
    return prints.select("choice", F.col("fp").bitwiseAND(F.element_at(table, F.col("choice") + 1)).alias("part"), "fp")


def near_links(prints: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` at most ``most`` (up to 3) bits apart."""
    if not 0 <= most <= MAX_BITS:
        raise ValueError(f"fingerprints link at 0 to {MAX_BITS} bits")
    slices = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["choice", "part", "fp"]
    first = _keyed(prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(len(FIRST) - 1))).alias("choice")), FIRST)
    met = stored(first.repartitionByRange(slices, *order).sortWithinPartitions(*order)
                 .mapInArrow(_star_links(FIRST, most, False), "choice int, a bigint, b bigint"), "simhash-links")
    each = len(SECOND) // len(FIRST)
    again = met.filter("b is null").select(
        F.col("a").alias("fp"), F.explode(F.sequence(F.col("choice") * each, F.col("choice") * each + each - 1)).alias("choice"))
    second = _keyed(again, SECOND).repartition(slices, "choice", "part").sortWithinPartitions(*order) \
        .mapInArrow(_star_links(SECOND, most, True), "choice int, a bigint, b bigint")
    return met.filter("b is not null").unionAll(second).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id``: each document with the least ``doc_id`` that links lead to."""
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "fingerprints")
    linked = connected_components(near_links(distinct, most)).withColumnRenamed("node", "fp")
    roots = linked.join(distinct, "fp").groupBy("root").agg(F.min("least").alias("group_least"))
    group = distinct.join(linked, "fp", "left").join(roots, "root", "left") \
        .select("fp", F.coalesce("group_least", "least").alias("component_id"))
    return prints.join(group, "fp").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """One row of every group: one with the least ``doc_id``, or any if none of them has a ``doc_id``."""
    rows, key = with_row_key(docs, "simhash-rows")
    ranked = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("row"))
    groups = near_duplicate_groups(rows.select(ranked.alias("doc_id"), "text"), **options)
    dropped = groups.filter(F.col("doc_id")["row"] != F.col("component_id")["row"]).select(F.col("doc_id")["row"].alias(key))
    return rows.join(dropped, key, "left_anti").select(*docs.columns)


def run_simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(sf_dir, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
