"""Write a corpus as fixed-stride binary shards of token IDs in training order.

Texts are encoded with a byte-pair vocabulary, joined with an end mark after each, and cut
into sequences of ``SEQUENCE_TOKENS`` tokens; the last sequence of every input partition is
filled up with end marks.  All N sequences are counted, and a keyed Feistel permutation of
0..N-1 gives each its slot in the training order.  Its domain is the next power of four;
a value that falls outside 0..N-1 walks on through the permutation until it is inside.

Shard ``s`` holds slots ``s * SHARD_SEQUENCES`` onwards as little-endian 16-bit tokens, each
sequence followed by ``RECORD_END``, so slot ``i`` lies in file ``i // SHARD_SEQUENCES`` at a
fixed offset: training reads files
from front to back and resumes at any step without an index.  Files are written by Spark's
own committer, so a retried task leaves no partial shard.

The encoded sequences are persisted on the executors between counting and writing; a lost
executor's part is encoded again from the same input split.  Read ``docs`` from storage (as
``stored`` gives it) so that a split keeps its order.  Null and empty texts add only an end
mark.  Runs of white space of over ``LONGEST_SPACE`` characters are encoded in pieces, which
decode to the same text.  An empty table gives no shard.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from wardflow.session import run_folder
from wardflow.sources.tables import table_path

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 2048
KEY = 42
ROUNDS = 4
#: Two bytes that Spark's text writer puts after every sequence; part of the fixed stride.
RECORD_END = "\n\n"
#: The encoder's splitting fails on runs of about a million.
LONGEST_SPACE = 100_000
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's encoding splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Token ranks from a ``.tiktoken`` file, or from ``VOCABULARY`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encoded(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """Token IDs of a whole text, whatever its length."""
    if len(text) <= LONGEST_SPACE:
        return encoding.encode_ordinary(text)
    return [token for piece in re.split(rf"(\s{{{LONGEST_SPACE}}})", text) for token in encoding.encode_ordinary(piece)]


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slot of each index under the keyed permutation of 0..n-1."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)
    value, walking = index.astype(np.uint64), np.arange(len(index))
    while len(walking):
        left, right = value[walking] >> half, value[walking] & low
        for k in keys:
            mixed = (right + k) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ (mixed >> np.uint64(32) & low)
        value[walking] = left << half | right
        walking = walking[value[walking] >= n]
    return value.astype(np.int64)


def sequences(docs: DataFrame, ranks: dict[bytes, int], tokens: int) -> DataFrame:
    """``part, at, tokens``: the encoded sequences of each input partition, numbered from 0."""
    end = np.array([len(ranks)], "<u2").tobytes()
    if len(ranks) >= 1 << 16:
        raise ValueError("the vocabulary needs more than 16 bits a token")
    stride = 2 * tokens
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part = encoder(vocabulary.value), TaskContext.get().partitionId()
        at, held = 0, bytearray()

        def cut(size: int) -> pa.RecordBatch:
            nonlocal at, held
            rows = [bytes(held[i:i + stride]) for i in range(0, size, stride)]
            held = held[size:]
            at += len(rows)
            return pa.RecordBatch.from_arrays([pa.array([part] * len(rows), pa.int32()), pa.array(range(at - len(rows), at), pa.int64()),
                                               pa.array(rows, pa.binary())], ["part", "at", "tokens"])

        for batch in batches:
            for text in batch.column("text"):
                held += np.array(encoded(text.as_py() or "", encoding), "<u2").tobytes() + end
                if len(held) >= 256 * stride:
                    yield cut(len(held) // stride * stride)
        if held:
            held += end * (-len(held) % stride // 2)
            yield cut(len(held))

    return docs.select("text").mapInArrow(encode, "part int, at bigint, tokens binary")


def write_shards(docs: DataFrame, folder: str | None = None, vocabulary: str | None = None, tokens: int = SEQUENCE_TOKENS,
                 shard_sequences: int = SHARD_SEQUENCES, key: int = KEY) -> DataFrame:
    """Write the shards below ``folder`` (a new one in the shared folder by default).

    Returns the manifest: ``shard, path, first_slot, n_sequences, n_tokens`` of each file.
    """
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "token-shards")
    found = sequences(docs, read_vocabulary(vocabulary), tokens).persist(StorageLevel.MEMORY_AND_DISK)
    counts = dict(found.groupBy("part").agg(F.count(F.lit(1))).collect())
    n = sum(counts.values())
    before = np.zeros(max(counts, default=0) + 1, np.int64)
    for part, count in counts.items():
        before[part + 1:] += count

    @F.pandas_udf("bigint")
    def slot(part: pd.Series, at: pd.Series) -> pd.Series:
        return pd.Series(permuted(before[part.to_numpy()] + at.to_numpy(), n, key))

    placed = found.select(slot("part", "at").alias("slot"), F.col("tokens").cast("string").alias("value"))
    placed.repartitionById(max(1, -(-n // shard_sequences)), F.floor(F.col("slot") / shard_sequences).cast("int")) \
        .sortWithinPartitions("slot").select("value").write.text(folder, lineSep=RECORD_END)
    found.unpersist()
    shard = F.regexp_extract("path", r"part-(\d+)", 1).cast("int")
    count = F.floor(F.col("length") / (2 * tokens + len(RECORD_END)))
    return spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary") \
        .option("pathGlobFilter", "part-*").load(folder) \
        .select(shard.alias("shard"), "path", (shard.cast("bigint") * shard_sequences).alias("first_slot"),
                count.alias("n_sequences"), (count * tokens).alias("n_tokens")).filter("n_sequences > 0")


def read_shard(path: str, tokens: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Map one local shard file: a row of token IDs per slot, read only where touched."""
    return np.memmap(path, "<u2", "r").reshape(-1, tokens + len(RECORD_END) // 2)[:, :tokens]


def run_token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards and return their manifest."""
    return write_shards(spark.read.parquet(table_path(sf_dir, "documents")))
