"""Language identification by nearest centroid.

A text becomes a vector of byte trigrams (lower case, anything but letters as a space),
hashed to ``DIMENSIONS`` places, weighted by log frequency and inverse document frequency,
and scaled to length one.  Each language is described by ``CENTROIDS`` clustered centroids,
so one language may hold several kinds of text.  A text gets the language of the centroid
with the highest cosine.  It is marked ``rejected`` when it lies farther from that centroid
than ``SLACK`` times the farthest document that formed it: most likely a language that was
not learned.

Document frequencies cover all learning documents.  The clusters are formed from a bounded
sample, ``SAMPLE`` documents of each language, and clusters of under ``SMALL_CLUSTER`` of it
are dropped, as are clusters closer to the main cluster of another language: they are mostly
documents filed under the wrong language.  Null texts and texts without a letter are
``und`` with score 0, as is everything when there was nothing to learn from.  Rows without a
language teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import with_group_values
from wardflow.llm.textbytes import Block, blocks, byte_table
from wardflow.session import stored
from wardflow.sources.tables import table_path

DIMENSIONS = 4096
CENTROIDS = 4
SAMPLE = 1000
SMALL_CLUSTER = 0.05
SLACK = 1.1
ROUNDS = 12
UNKNOWN = "und"
_LETTERS = np.where(byte_table(bytes(b for b in range(256) if b >= 128 or chr(b).isalpha())), np.arange(256), 32)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """One row of hashed trigram counts per text."""
    block = Block(pc.utf8_lower(texts))
    data = _LETTERS[block.data].astype(np.uint32)
    counts = np.zeros(block.size * DIMENSIONS, np.int64)
    if len(data) > 2:
        code = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)
        text = np.repeat(np.arange(block.size), np.diff(block.edges))
        real = (text[:-2] == text[2:]) & (data[1:-1] != 32)
        counts = np.bincount(text[:-2][real] * DIMENSIONS + code[real], minlength=len(counts))
    return counts.reshape(block.size, DIMENSIONS)


def _vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(trigram_counts(texts).astype(np.float32)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _clusters(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit centroids of a spherical k-means, and the least cosine and the number of members of each."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(ROUNDS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosine = vectors @ centroids.T
    nearest = cosine.argmax(axis=1)
    kept = [i for i in range(len(centroids)) if (nearest == i).sum() >= max(1, SMALL_CLUSTER * len(vectors))]
    return centroids[kept], np.array([cosine[nearest == i, i].min() for i in kept]), np.bincount(nearest)[kept]


def _misfiled(languages: np.ndarray, centroids: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Centroids that lie closer to the main centroid of another language than to that of their own."""
    main = {lang: centroids[languages == lang][members[languages == lang].argmax()] for lang in set(languages)}
    names = sorted(main)
    closest = np.array(names)[(centroids @ np.stack([main[n] for n in names]).T).argmax(axis=1)]
    return closest != languages


@dataclass
class LanguageModel:
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least_cosine: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and rejection of every text."""
        known = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        if not self.languages:
            known[:] = False
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), ~known
        cosine = _vectors(texts, self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0.0).astype(np.float64)
        rejected = ~known | (1 - score > SLACK * (1 - self.least_cosine[best]))
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], score, rejected


def fit_languages(docs: DataFrame, centroids: int = CENTROIDS, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``doc_id, text, lang``."""
    docs = docs.filter("lang is not null and text is not null")

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(DIMENSIONS, np.int64), 0
        for part, _ in blocks(batches, rows=1000):
            seen += (trigram_counts(part.column("text")) > 0).sum(axis=0)
            n += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(DIMENSIONS + 1)), pa.array(np.append(seen, n))], ["at", "n"])

    totals = docs.select("text").mapInArrow(frequencies, "at bigint, n bigint").groupBy("at").agg(F.sum("n")).collect()
    found = np.zeros(DIMENSIONS + 1)
    for at, n in totals:
        found[at] = n
    idf = np.log((1 + found[-1]) / (1 + found[:-1])).astype(np.float32) + np.float32(0.01)

    # of a large language only rows with low hashes are put in order, a little more than the sample
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    place = F.xxhash64("doc_id").cast("double") / float(1 << 64) + 0.5
    sizes = stored(docs.groupBy("lang").agg(F.count(F.lit(1)).alias("docs")), "language-sizes")
    low = with_group_values(docs.select("doc_id", "lang"), sizes, "lang", F.col("doc_id")) \
        .filter(place * F.col("docs") < 1.25 * sample + 50)
    chosen = low.withColumn("n", F.row_number().over(by_hash)).filter(F.col("n") <= sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in blocks(batches, rows=1000):
            found = _vectors(part.column("text"), idf)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.string()), part.column("lang"),
                                              pa.array([v.tobytes() for v in found], pa.binary())], ["id", "lang", "vector"])

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "vector"])
        found, least, members = _clusters(np.stack([np.frombuffer(v, np.float32) for v in group["vector"]]), centroids)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in found],
                             "least": least.astype(float), "members": members})

    learned = texts.mapInArrow(vectors, "id string, lang string, vector binary").groupBy("lang") \
        .applyInPandas(cluster, "lang string, centroid binary, least double, members bigint").collect()
    learned.sort(key=lambda r: (r["lang"], bytes(r["centroid"])))
    languages = np.array([r["lang"] for r in learned])
    found = np.array([np.frombuffer(r["centroid"], np.float32) for r in learned]).reshape(-1, DIMENSIONS)
    least = np.array([r["least"] for r in learned])
    if len(learned):
        kept = ~_misfiled(languages, found, np.array([r["members"] for r in learned]))
        languages, found, least = languages[kept], found[kept], least[kept]
    return LanguageModel(idf, languages.tolist(), found, least)


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every document."""
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in blocks(batches, rows=1000):
            language, score, rejected = model.predict(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(language, pa.string()), pa.array(score), pa.array(rejected)],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def held_out(doc_id: str = "doc_id", parts: int = 5) -> Column:
    """Whether a document is kept from learning: one in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0, F.lit(False))


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the four fifths that are not held out."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    model = fit_languages(docs.filter(~held_out()))
    return identified(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
