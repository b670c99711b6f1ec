"""Remove long byte strings that already occur earlier in the corpus.

A byte is removed when it lies in a string of ``LENGTH`` bytes that also starts earlier: in
a document with a smaller ``doc_id``, or further up in the same document.  Strings never
cross documents and are judged on the input as it is.

Equal strings are found by equal hashes; no suffix array is built.  A bucket is a 64-bit hash
of the next bytes of a place, made by doubling: the bucket of a longer string hashes the
buckets of two shorter ones that cover it, up to ``LENGTH`` bytes.  All tasks name buckets alike.

Only some strings are compared.  Neighbouring strings whose least ``ANCHOR``-byte bucket stands
at the same place form a stretch, and equal texts form equal stretches (about one for 25
bytes).  Stretches are sorted by that bucket, then by the buckets of their first and last
string, then by place.  All but the first of equal stretches repeat as a whole.  Firsts that
share only the anchor's bucket with others may repeat in part: their single strings are
sorted by their own buckets.  Sorted ranges may end inside a group of equals, so a passage
shared by very many documents spreads over many tasks.

Null and short texts lose nothing.  Rows that share a ``doc_id`` count as one document and do
not repeat each other; rows without one are returned whole and compared with nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.grouped import group_blocks, starts_of
from wardflow.llm.textbytes import Block, blocks, mix
from wardflow.llm.tables import release_shuffles
from wardflow.session import stored
from wardflow.sources.tables import table_path

LENGTH = 100
ANCHOR = 48
_K = np.uint64(0x9E3779B97F4A7C15)


def _refined(bucket: np.ndarray, by: int) -> np.ndarray:
    """Buckets told apart by the bucket ``by`` bytes later as well."""
    return mix(bucket[:-by] * _K + bucket[by:])


def buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of every place by its next ``ANCHOR``, 64 and ``LENGTH`` bytes."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 3
    first, raw = np.empty(len(data) - 7, np.uint64), data.tobytes()
    for shift in range(8):
        first[shift::8] = np.frombuffer(raw, "<u8", (len(raw) - shift) // 8, shift)
    to_32 = _refined(_refined(first, 8), 16)
    to_64 = _refined(to_32, 32)
    return _refined(to_32, ANCHOR - 32), to_64, _refined(to_64, LENGTH - 64)


def _least_ahead(bucket: np.ndarray, width: int) -> np.ndarray:
    """The place of the first least bucket among each place and the ``width - 1`` after it."""
    place, least, reach = np.arange(len(bucket), dtype=np.int32), bucket, 1
    while reach < width:
        step = min(reach, width - reach)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        reach += step
    return place


def _stretches(block: Block) -> tuple[np.ndarray, ...]:
    """Text number, place in the text, number of strings, anchor bucket and name of each stretch."""
    bucket, _, whole = buckets(block.data)
    if not len(whole):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    held = _least_ahead(bucket, LENGTH - ANCHOR + 1)
    edge = np.zeros(len(block.data) + 1, np.int64)
    long = np.diff(block.edges) >= LENGTH
    np.add.at(edge, block.edges[:-1][long], 1)
    np.add.at(edge, block.edges[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(edge)[:len(whole)] > 0
    new = starts_of(held, inside)
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(whole)))
    begin, count = begin[inside[begin]], count[inside[begin]]
    name = mix(mix(whole[begin] * _K + whole[begin + count - 1]) + count.astype(np.uint64))
    text = np.searchsorted(block.edges, begin, "right") - 1
    return text, begin - block.edges[text], count, bucket[held[begin]], name


def _cut_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, block in blocks(batches):
        text, place, count, least, name = _stretches(block)
        yield pa.RecordBatch.from_arrays(
            [pa.array(least.view(np.int64)), pa.array(name.view(np.int64)), part.column("doc_id").take(pa.array(text)),
             pa.array(place << 8 | count)], ["bucket", "name", "doc_id", "at"])


def _compare_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches that repeat as a whole, and those whose single strings have to be compared."""
    for (bucket, name, doc, at), still_open in group_blocks(batches, 1):
        new_bucket, new_name = starts_of(bucket), starts_of(bucket, name)
        lead = np.maximum.accumulate(np.where(new_name, np.arange(len(at)), 0))
        repeats = (doc != doc[lead]) | (at != at[lead])
        number = np.cumsum(new_bucket) - 1
        single = np.bincount(number, weights=new_name)[number] == 1
        told = repeats | still_open | ~single
        yield pa.RecordBatch.from_arrays([pa.array(doc[told]), pa.array(at[told] >> 8), pa.array(at[told] & 255), pa.array(repeats[told])],
                                         ["doc_id", "place", "n", "repeats"])


def _name_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each single string of the listed stretches with its buckets."""
    for part, block in blocks(batches):
        _, front, whole = buckets(block.data)
        listed = part.column("stretches")
        text = np.repeat(np.arange(part.num_rows), listed.value_lengths().to_numpy())
        place, n = (listed.flatten().field(i).to_numpy() for i in (0, 1))
        start = np.repeat(place, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        text = np.repeat(text, n)
        fits = start + LENGTH <= np.diff(block.edges)[text]
        start, text = start[fits], text[fits]
        at = block.edges[text] + start
        yield pa.RecordBatch.from_arrays([pa.array(whole[at].view(np.int64)), pa.array(front[at].view(np.int64)),
                                          part.column("doc_id").take(pa.array(text)), pa.array(start)], ["whole", "front", "doc_id", "place"])


def _compare_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that repeat; of groups that may go on in another partition also the first (``sure`` is false)."""
    for (whole, front, doc, place), still_open in group_blocks(batches, 2):
        new = starts_of(whole, front)
        lead = np.maximum.accumulate(np.where(new, np.arange(len(place)), 0))
        repeats = (doc != doc[lead]) | (place != place[lead])
        told = repeats | (new & still_open)
        yield pa.RecordBatch.from_arrays([pa.array(c[told]) for c in (whole, front, doc, place, repeats)],
                                         ["whole", "front", "doc_id", "place", "sure"])


def _cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The removed spans and the remaining bytes of every text."""
    for part, block in blocks(batches):
        data, spans, kept = block.data.tobytes(), [], []
        for a, z, found in zip(block.edges[:-1].tolist(), block.edges[1:].tolist(), part.column("stretches")):
            found = found.values
            if found is None or not len(found):
                spans.append([])
                kept.append(data[a:z])
                continue
            place = found.field(0).to_numpy()
            order = np.argsort(place, kind="stable")
            begin = place[order]
            end = np.maximum.accumulate(np.minimum(begin + found.field(1).to_numpy()[order] + LENGTH - 1, z - a))
            new = np.append(True, begin[1:] > end[:-1])
            begin, end = begin[new].tolist(), end[np.append(new[1:], True)].tolist()
            spans.append([{"start": b, "end": e} for b, e in zip(begin, end)])
            kept.append(b"".join(data[a + e:a + b] for e, b in zip([0, *end], [*begin, z - a])))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.diff(block.edges)), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: the byte spans removed from each text, and what remains."""
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    known = texts.filter("doc_id is not null")
    order = ["bucket", "name", "doc_id", "at"]
    compared = stored(known.mapInArrow(_cut_stretches, "bucket bigint, name bigint, doc_id bigint, at bigint")
                      .repartitionByRange(slices, *order).sortWithinPartitions(*order)
                      .mapInArrow(_compare_stretches, "doc_id bigint, place bigint, n bigint, repeats boolean"), "stretches")
    open_ones = compared.filter("not repeats").groupBy("doc_id").agg(F.collect_list(F.struct("place", "n")).alias("stretches"))
    release_shuffles(docs.sparkSession)
    order = ["whole", "front", "doc_id", "place"]
    strings = stored(known.join(open_ones, "doc_id")
                     .mapInArrow(_name_strings, "whole bigint, front bigint, doc_id bigint, place bigint")
                     .repartitionByRange(slices, *order).sortWithinPartitions(*order)
                     .mapInArrow(_compare_strings, "whole bigint, front bigint, doc_id bigint, place bigint, sure boolean"), "strings")
    release_shuffles(docs.sparkSession)
    edges = strings.filter("not sure")
    earliest = edges.groupBy("whole", "front").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    later = edges.join(earliest, ["whole", "front"]).filter(F.struct("doc_id", "place") > F.col("first"))
    again = strings.filter("sure").select("doc_id", "place").unionAll(later.select("doc_id", "place")) \
        .select("doc_id", "place", F.lit(1).cast("bigint").alias("n"))
    removed = compared.filter("repeats").select("doc_id", "place", "n").unionAll(again) \
        .groupBy("doc_id").agg(F.collect_list(F.struct("place", "n")).alias("stretches"))
    nothing = texts.filter("doc_id is null").withColumn("stretches", F.lit(None).cast(removed.schema["stretches"].dataType))
    return known.join(removed, "doc_id", "left").unionAll(nothing).mapInArrow(
        _cut_out, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what remains."""
    cut = without_repeated_strings(spark.read.parquet(table_path(sf_dir, "documents")))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
