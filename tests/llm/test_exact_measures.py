"""Measures, fingerprints, models, mixes and placement against plain versions.  All texts are made up for the tests."""

import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from wardflow.llm import language_id, line_crf, mixing, quality_rules, sharding, simhash, token_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    rnd = random.Random(9)
    words = ["".join(rnd.choices("abcdeé#$", k=rnd.randint(1, 6))) for _ in range(60)]
    texts = [None, "", " \n\t", "one", "A B c", "a b c d", "x\x0by\x0cz\r\nx\x0by"]
    for _ in range(120):
        lines = [" ".join(rnd.choices(words, k=rnd.choice([0, 1, 7, 30]))) for _ in range(rnd.randint(1, 6))]
        texts.append("\n".join(lines + rnd.choices(lines, k=rnd.randint(0, 3))))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(_texts())], "doc_id bigint, text string, lang string")


def _measures(text):
    words, lines = WORD.findall(text or ""), [n for n in (text or "").split("\n") if WORD.search(n)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = collections.Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_base_measures(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for r in quality_rules.run_quality_rules(spark, str(tmp_path)).collect():
        want = _measures(_texts()[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def _fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.fingerprint for r in simhash.run_simhash_groups(spark, str(tmp_path)).collect()}
    assert got == {i: f"{_fingerprint(t):016x}" for i, t in enumerate(_texts())}


def test_forward_backward_equals_all_labellings():
    """Two texts of four lines and one, every labelling weighed one by one."""
    rnd = np.random.default_rng(1)
    odds, moves = rnd.normal(size=5), rnd.normal(size=(2, 2))
    good, pairs = line_crf.forward_backward(odds, moves, np.array([0, 4]), np.array([4, 1]))
    want, total, seen = np.zeros(4), 0.0, np.zeros((2, 2))
    for labels in itertools.product([0, 1], repeat=4):
        weight = math.exp(odds[:4] @ labels + sum(moves[a, b] for a, b in itertools.pairwise(labels)))
        total += weight
        want += weight * np.array(labels)
        for a, b in itertools.pairwise(labels):
            seen[a, b] += weight
    assert good == pytest.approx([*want / total, 1 / (1 + math.exp(-odds[4]))])
    assert pairs == pytest.approx(seen / total)


def test_held_out_accuracy(spark, sf001):
    """On stored documents that no model learned from."""
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    languages = [r for r in language_id.run_language_id(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id")
                 .filter("held_out and lang is not null and lang_pred <> 'und'").collect()]
    assert len(languages) > 100 and np.mean([r.lang == r.lang_pred for r in languages]) > 0.95
    quality = line_crf.run_quality_scores(spark, sf001).join(labels, "doc_id").filter("held_out").collect()
    assert len(quality) > 40 and np.mean([r.quality == r.predicted for r in quality]) > 0.9


def _targets(sizes: dict) -> dict:
    """Share all words by weight, and again what a full source can't take, until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        left, open_ones = total - sum(3 * sizes[s] for s in full), [s for s in order if s not in full]
        found = {s: 3 * sizes[s] if s in full else left * weight[s] / sum(weight[o] for o in open_ones) for s in order}
        above = {s for s in open_ones if found[s] > 3 * sizes[s]}
        if not above:
            return found
        full |= above


def test_mix_of_many_sources(spark):
    rnd = random.Random(6)
    rows = [(i, "w " * rnd.randint(0, 60), rnd.choice([None, *"abcdefgh", *"aaaaaaabbb"])) for i in range(4000)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    sizes, taken = collections.Counter(), collections.Counter()
    for r in plan:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    want = _targets(sizes)
    assert {r.source: r.target for r in plan} == pytest.approx(want)
    assert all(r.copies in (math.floor(want[r.source] / sizes[r.source]), math.ceil(want[r.source] / sizes[r.source])) for r in plan)
    assert all(abs(taken[s] - want[s]) <= 180 for s in want)


def test_every_row_goes_to_the_shard_of_its_slot(spark, docs):
    shards = {"a": 1, "b": 2, "c": 1}
    table = sharding.lookup_table(shards, 101)
    placed = sharding.place(docs, "doc_id", shards, slots=101).collect()
    assert len(placed) == len(_texts()) and all(r.shard == table[r.slot] for r in placed)
    assert {r.slot for r in placed} <= set(range(101))
    same = {r.doc_id: r.slot for r in placed}
    assert {r.doc_id: r.slot for r in sharding.place(docs.repartition(5), "doc_id", shards, slots=101).collect()} == same


@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space_is_encoded(space):
    encoding = token_shards.encoder(token_shards.read_vocabulary())
    text = "before" + space * 2_000_000 + "after"
    assert encoding.decode(token_shards.encoded(text, encoding)) == text


def test_long_white_space_passes_the_pipeline(spark, tmp_path):
    """Twelve words around two million spaces and two million line breaks, among ordinary texts."""
    words = ["".join(random.Random(i).choices("abcdefghij", k=6)) for i in range(900)]
    texts = [" ".join(words[i * 30:i * 30 + 30]) for i in range(28)]
    long = [" ".join(words[860:872]) + gap + "end" for gap in (" " * 2_000_000, "\n" * 2_000_000)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate([*texts, long[0]])] + [(99, " ".join(words[880:892]) + long[1], "en", "a", 1)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    manifest = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(r.n_tokens for r in manifest) > 2_000_000
