"""Document quality from a conditional random field over lines.

Every line is good or bad.  A linear-chain conditional random field scores a line by its
own features and those of the lines before and after it, and by how labels follow each
other.  Forward-backward gives the probability that a line is good; a document's score is
the average of these probabilities weighted by line length.

The model is trained by gradient ascent on the likelihood of line labels derived from a
bounded sample of ``TRAINING_DOCS`` labelled documents.  Scoring
covers every line of every text.  A null or empty text counts as one empty line.  Without
any labelled document every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.language_id import held_out
from wardflow.llm.textbytes import SPACES, Block, blocks, byte_table
from wardflow.sources.tables import table_path

TRAINING_DOCS = 4000
STEPS = 150
LIKELY_GOOD = 0.3
_CLASSES = {
    "symbols": byte_table(b"#*$%&|<>@^~=_\\{}[]"),
    "marks": byte_table(b"!?"),
    "capitals": byte_table(bytes(range(65, 91))),
    "digits": byte_table(b"0123456789"),
    "stops": byte_table(b".,;:"),
    "spaces": SPACES,
}
_NEWLINE = byte_table(b"\n")
OWN_FEATURES = len(_CLASSES) + 5


@dataclass
class Lines:
    """Feature rows of all lines, and for each text its first row, row count and line lengths."""
    features: np.ndarray
    first: np.ndarray
    count: np.ndarray
    length: np.ndarray


def line_features(block: Block) -> Lines:
    """Own features of every line: shares of byte classes and of repeated words, length, word length, and whether the line repeats."""
    start, end, text = block.runs(~_NEWLINE[block.data])
    rows = np.maximum(np.bincount(text, minlength=block.size), 1)
    first = np.concatenate(([0], np.cumsum(rows)))[:-1]
    seen = np.bincount(text, minlength=block.size)
    place = first[text] + np.arange(len(text)) - (np.concatenate(([0], np.cumsum(seen)))[:-1])[text]
    found = np.zeros((int(rows.sum()), OWN_FEATURES), np.float32)
    length = np.ones(len(found))
    size = end - start
    length[place] = size
    for i, table in enumerate(_CLASSES.values()):
        total = np.concatenate(([0], np.cumsum(table[block.data], dtype=np.int64)))
        found[place, i] = (total[end] - total[start]) / size
    word, word_end, word_text = block.words()
    known = block.hashes(word, word_end)
    again = np.zeros(len(word) + 1, np.int64)
    again[2:] = np.cumsum((known[1:] == known[:-1]) & (word_text[1:] == word_text[:-1])) if len(word) > 1 else 0
    a, z = np.searchsorted(word, start), np.searchsorted(word, end)
    n_words = np.maximum(z - a, 1)
    found[place, -5] = (again[z] - again[a]) / n_words
    found[place, -4] = np.log1p(size) / 5
    found[place, -3] = np.minimum(size / n_words / 10, 3)
    key = block.hashes(start, end) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(key, kind="stable")
    found[place[order[1:]], -2] = key[order[1:]] == key[order[:-1]]
    found[place, -1] = 1
    return Lines(found, first, rows, length)


def with_neighbours(lines: Lines) -> np.ndarray:
    """Own features, those of the line before and after (zero beyond the text), and a constant."""
    own = lines.features
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[lines.first] = 0
    after[lines.first + lines.count - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1), np.float32)])


def forward_backward(odds: np.ndarray, moves: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of ``good`` per line, and the expected number of each label pair.

    ``odds`` is a line's own score for good against bad, ``moves[i, j]`` the score of label
    ``j`` after ``i``.  All texts advance together, longest first.
    """
    own = np.exp(np.stack([np.minimum(-odds, 0), np.minimum(odds, 0)], axis=1))
    follow = np.exp(moves - moves.max())
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    active = np.searchsorted(-count, -np.arange(1, count.max(initial=0) + 1), "right")
    ahead, behind = own / own.sum(axis=1, keepdims=True), np.full_like(own, 0.5)
    for t in range(1, len(active)):
        at = first[:active[t]] + t
        step = (ahead[at - 1] @ follow) * own[at]
        ahead[at] = step / step.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        coming = own[at] * behind[at]
        step = coming @ follow.T
        joint = ahead[at - 1][:, :, None] * follow * coming[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind[at - 1] = step / step.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), pairs


@dataclass
class LineModel:
    weights: np.ndarray
    moves: np.ndarray

    def score(self, block: Block) -> np.ndarray:
        """The length-weighted probability of good lines in every text."""
        lines = line_features(block)
        good, _ = forward_backward(with_neighbours(lines) @ self.weights, self.moves, lines.first, lines.count)
        if not block.size:
            return np.zeros(0)
        return np.clip(np.add.reduceat(good * lines.length, lines.first) / np.add.reduceat(lines.length, lines.first), 0, 1)


def _ascend(slope_at, n: int, steps: int) -> np.ndarray:
    """Maximise by Adam steps; ``slope_at`` gives the gradient at a point."""
    point, mean, square = np.zeros(n), np.zeros(n), np.zeros(n)
    for step in range(1, steps + 1):
        slope = slope_at(point) - 1e-4 * point
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        point = point + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return point


def train(features: np.ndarray, lines: Lines, label: np.ndarray, steps: int = STEPS) -> LineModel:
    """Fit the field to document labels.

    A bad document may hold good lines.  So lines first take their document's label, each
    weighing as much as its length, and a plain logistic fit decides which lines of bad
    documents look good; the field is then fitted to these line labels.
    """
    n = features.shape[1]
    if not len(label):
        return LineModel(np.zeros(n), np.zeros((2, 2)))
    spread = np.where(features.std(axis=0) > 1e-6, features.std(axis=0) + 1e-3, 1)
    features = features / spread
    good = np.repeat(label, lines.count).astype(float)
    weight = lines.length / lines.length.mean()

    def line_odds(point: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ point, -30, 30)))

    alone = _ascend(lambda w: features.T @ (weight * (good - line_odds(w))) / len(good), n, steps)
    good = np.maximum(good, line_odds(alone) > 0.5)
    follows = np.ones(len(good), bool)
    follows[lines.first] = False
    at = np.flatnonzero(follows)
    seen = np.bincount((good[at - 1] * 2 + good[at]).astype(np.int64), minlength=4)

    def field(point: np.ndarray) -> np.ndarray:
        likely, pairs = forward_backward(features @ point[:n], point[n:].reshape(2, 2), lines.first, lines.count)
        return np.concatenate([features.T @ (good - likely), seen - pairs.ravel()]) / len(good)

    point = _ascend(field, n + 4, steps)
    return LineModel(point[:n] / spread, point[n:].reshape(2, 2))


def fit_quality(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> LineModel:
    """Train on the texts of up to ``training_docs`` documents of ``labels (doc_id, quality)``."""
    chosen = labels.filter("quality in (0, 1)").select("doc_id", "quality") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_docs)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in blocks(batches):
            lines = line_features(block)
            rows = [lines.features[a:a + n].tobytes() for a, n in zip(lines.first, lines.count)]
            sizes = [lines.length[a:a + n].tolist() for a, n in zip(lines.first, lines.count)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.string()), part.column("quality").cast(pa.int32()),
                                              pa.array(rows, pa.binary()), pa.array(sizes, pa.list_(pa.float64()))],
                                             ["id", "quality", "lines", "sizes"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .mapInArrow(measure, "id string, quality int, lines binary, sizes array<double>").collect()
    rows.sort(key=lambda r: (r["id"], r["quality"], bytes(r["lines"])))
    own = [np.frombuffer(r["lines"], np.float32).reshape(-1, OWN_FEATURES) for r in rows]
    count = np.array([len(x) for x in own], np.int64)
    first = np.concatenate(([0], np.cumsum(count)))[:-1].astype(np.int64)
    lines = Lines(np.concatenate(own) if own else np.zeros((0, OWN_FEATURES), np.float32), first, count,
                  np.array([n for r in rows for n in r["sizes"]]))
    return train(with_neighbours(lines), lines, np.array([r["quality"] for r in rows]))


def scored(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id, score`` for every document."""
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in blocks(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(block))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels that are not held out."""
    docs, labels = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "labels"))
    model = fit_quality(docs, labels.filter(~held_out()))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                      (F.col("score") >= LIKELY_GOOD).cast("int").alias("predicted"))
