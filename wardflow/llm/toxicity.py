"""Toxicity from a weighted lexicon of word beginnings.

Texts are folded before matching: letters of other scripts that look like Latin ones, digits
and signs that stand for letters, accents and capitals all become plain lower-case letters,
invisible characters go, and everything else separates words.  One Aho-Corasick automaton
then finds all entries of the lexicon in one pass over a text.  An entry matches at the start
of a word, so it covers all endings.  Matches inside an exception phrase, one or two words
in which the entry is harmless, don't count.  The weights of the matches are added up and
normalised by the number of words, and a logistic curve turns them into a score.

The lexicon, its weights, the exceptions and the curve are learned from up to
``TRAINING_DOCS`` labelled documents.  Of documents that are near copies of each other one
per label teaches, or their ordinary words would look toxic.  An entry has to occur in toxic
documents so much more often that chance is ruled out at ``CHANCE``.  Every text is scored as
a whole.  Null and empty texts and texts without a match have the same lowest score.  Without
toxic or without harmless examples every score is the share of toxic ones, 0 if there are none.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.tables import table_path

TRAINING_DOCS = 12_000
CHANCE = 1e-6
MOST_ENTRIES = 5_000
SHORTEST, LONGEST = 3, 12
LIKELY_TOXIC = 0.7
STEPS = 50

# Cyrillic and Greek letters, and digits and signs, with the Latin letters that they resemble.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁӏ" + "αβεικνορτυχ" + "0134578@$",
                      "abekmhopctyxijsdl" + "abeikvoptux" + "oieastbas"))


class _Folding(dict):
    """Translation table for ``str.translate`` that works out each character when it first occurs."""

    def __missing__(self, code: int) -> str:
        out = ""
        for char in unicodedata.normalize("NFKD", chr(code)).lower():
            kind = unicodedata.category(char)
            if char in LOOKALIKES:
                out += LOOKALIKES[char]
            elif kind[0] in "LN":
                out += char
            elif kind[0] != "M" and kind != "Cf":
                out += " "
        self[code] = out
        return out


_FOLDING = _Folding()


def folded(text: str | None) -> str:
    """The folded words of a text, each after one space, and a space at the end."""
    return " " + " ".join((text or "").translate(_FOLDING).split()) + " "


@dataclass
class ToxicityModel:
    """Weights of word beginnings, phrases that cancel them, and the curve from match weight to score."""
    weights: dict[str, float]
    exceptions: list[str]
    curve: np.ndarray = field(default_factory=lambda: np.zeros(3))
    base: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(" " + entry, (len(entry) + 1, weight))
        for phrase in self.exceptions:
            # one may equal an entry that is a whole word: the closing space tells them apart
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found


def matches(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, float]]:
    """Place and weight of every entry in a folded text that no exception phrase covers."""
    if not len(automaton):
        return []
    found, spared = [], []
    for end, (length, weight) in automaton.iter(text):
        if weight is None:
            spared.append((end - length + 1, end))
        else:
            found.append((end - length + 1, weight))
    if not spared:
        return found
    starts, ends = np.array(sorted(spared)).T
    at = np.searchsorted(starts, [f[0] for f in found], "right") - 1
    reach = np.maximum.accumulate(ends)
    return [f for f, a in zip(found, at) if a < 0 or reach[a] <= f[0]]


def _measures(texts: Iterable[str | None], automaton: ahocorasick.Automaton) -> np.ndarray:
    """Per text: a constant, its match weight, and its match weight per thousand words."""
    rows = []
    for text in texts:
        text = folded(text)
        weight = sum(w for _, w in matches(text, automaton))
        rows.append((1.0, np.log1p(weight), np.log1p(1000 * weight / max(text.count(" ") - 1, 1))))
    return np.array(rows).reshape(-1, 3)


def scores(texts: Iterable[str | None], model: ToxicityModel, automaton: ahocorasick.Automaton) -> np.ndarray:
    """Score of every text between 0 and 1."""
    found = _measures(texts, automaton)
    if not model.weights:
        return np.full(len(found), model.base)
    return 1 / (1 + np.exp(-np.clip(found @ model.curve, -30, 30)))


def choose_entries(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Weighted lexicon from the numbers of toxic and harmless documents with each word beginning.

    Of beginnings that continue each other the one with the strongest evidence is kept, and
    the longest if several are equally strong.
    """
    share = n_toxic / (n_toxic + n_clean)
    ranked = []
    for entry, t in toxic.items():
        c = clean.get(entry, 0)
        p = t / (t + c)
        if p <= share:
            continue
        evidence = (t + c) * (p * np.log(p / share) + (0 if p == 1 else (1 - p) * np.log((1 - p) / (1 - share))))
        if evidence > -np.log(CHANCE):
            ranked.append((-round(float(evidence), 6), -len(entry), entry, t, c))
    kept: dict[str, float] = {}
    begun = set()
    for _, _, entry, t, c in sorted(ranked):
        beginnings = {entry[:n] for n in range(SHORTEST, len(entry) + 1)}
        if entry not in begun and not beginnings & kept.keys():
            kept[entry] = float(np.log((t + 0.5) / (n_toxic + 1)) - np.log((c + 0.5) / (n_clean + 1)))
            begun |= beginnings
    return kept


def _fit_curve(found: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic fit by Newton steps, with a small penalty that keeps it finite."""
    curve = np.zeros(found.shape[1])
    penalty = 0.1 * np.eye(len(curve))
    for _ in range(STEPS):
        likely = 1 / (1 + np.exp(-np.clip(found @ curve, -30, 30)))
        slope = found.T @ (toxic - likely) - penalty @ curve
        curve = curve + np.linalg.solve((found * (likely * (1 - likely))[:, None]).T @ found + penalty, slope)
    return curve


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Texts and labels, a batch at a time."""
    for batch in batches:
        yield batch.column("text").to_pylist(), batch.column("toxic").to_pylist()


def _likeness(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A value that near copies mostly share: the least hash of the pairs of neighbouring words."""
    for texts, toxic in _examples(batches):
        least = []
        for text in texts:
            words = folded(text).split()
            least.append(min((xxhash.xxh64_intdigest(a + " " + b) for a, b in zip(words, words[1:])), default=0) >> 1)
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(toxic, pa.int32()), pa.array(least, pa.int64())],
                                         ["text", "toxic", "least"])


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of toxic and harmless documents with each word beginning."""
    counts = (Counter(), Counter())
    for texts, toxic in _examples(batches):
        for text, label in zip(texts, toxic):
            words = set(folded(text).split())
            counts[label].update({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
    names = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([counts[1][n] for n in names], pa.int64()),
                                      pa.array([counts[0][n] for n in names], pa.int64())], ["entry", "toxic", "clean"])


def _phrases(text: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Every matched word of a folded text, alone and with the word before or after it."""
    found = set()
    for at, _ in matches(text, automaton):
        end = text.index(" ", at + 1)
        before, after = text.rfind(" ", 0, at) if at else at, text.find(" ", end + 1)
        found |= {text[at + 1:end], text[max(before, 0) + 1:end], text[at + 1:after if after > 0 else end]}
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS,
                 exceptions: Sequence[str] = ()) -> ToxicityModel:
    """Learn from the texts of up to ``training_docs`` documents of ``labels (doc_id, toxic)``.

    ``exceptions`` are harmless phrases of your own, besides those that are learned.
    """
    chosen = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training_docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .mapInArrow(_likeness, "text string, toxic int, least bigint") \
        .groupBy("least", "toxic").agg(F.min("text").alias("text")).select("text", "toxic").persist()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        sample.unpersist()
        return ToxicityModel({}, [], base=float(n_toxic > 0))

    # rarer beginnings can't rule out chance, whatever their documents are
    fewest = int(np.ceil(-np.log(CHANCE) / np.log((n_toxic + n_clean) / n_toxic)))
    counts = sample.mapInArrow(_document_counts, "entry string, toxic bigint, clean bigint") \
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")) \
        .filter((F.col("toxic") >= fewest) & (F.col("toxic") * n_clean > 2 * F.col("clean") * n_toxic)) \
        .orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), "entry").limit(MOST_ENTRIES).collect()
    model = ToxicityModel(choose_entries({r["entry"]: r["toxic"] for r in counts}, {r["entry"]: r["clean"] for r in counts},
                                         n_toxic, n_clean), [" ".join(folded(e).split()) for e in exceptions])

    def phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for texts, toxic in _examples(batches):
            found = [(p, t) for text, t in zip(texts, toxic) for p in sorted(_phrases(folded(text), automaton))]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.string()), pa.array([t for _, t in found], pa.int32())],
                                             ["phrase", "toxic"])

    # so many harmless documents and no toxic one, where toxic ones have most of the matches
    harmless = sample.mapInArrow(phrases, "phrase string, toxic int").groupBy("phrase") \
        .agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")) \
        .filter("clean >= 3 and toxic = 0").orderBy(F.desc("clean"), "phrase").limit(MOST_ENTRIES).collect()
    model.exceptions += [r["phrase"] for r in harmless]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for texts, toxic in _examples(batches):
            found = _measures(texts, automaton)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, i]) for i in range(3)] + [pa.array(toxic, pa.int32())],
                                             ["one", "weight", "rate", "toxic"])

    rows = np.array(sorted(tuple(r) for r in sample.mapInArrow(measure, "one double, weight double, rate double, toxic int").collect()))
    sample.unpersist()
    model.curve = _fit_curve(rows[:, :3], rows[:, 3])
    model.base = n_toxic / (n_toxic + n_clean)
    return model


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every document."""
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = [scores([text.as_py()], model, automaton)[0] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out() -> Column:
    """Whether a document is kept from learning: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels that are not held out."""
    docs, labels = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.filter(~held_out()))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                      (F.col("score") >= LIKELY_TOXIC).cast("int").alias("predicted"))
