"""Corpus operators against brute-force versions.  All texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from wardflow.llm import (decontamination, language_id, line_crf, line_dedup, mixing, quality_rules, sharding, simhash,
                          suffix_dedup, token_shards)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, at string, size int"


def _texts() -> list[str | None]:
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 8))) for _ in range(3000)]
    base = [" ".join(rnd.choices(words, k=rnd.choice([3, 40, 90]))) for _ in range(40)]
    near = [re.sub(r"^\S+", "changed", b) for b in base[:8]]
    mixed = [base[i] + "\n" + base[i + 1] + "\n" + base[i] for i in range(6)]
    return [None, "", " \t\n", "one", "é ü\r\nß", "ab " * 150, "x" * 450, " ".join(rnd.choices(words, k=6000)),
            *base, *near, *base[:5], *mixed]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, (None, "en", "de")[i % 3], (None, "a", "b", "a")[i % 4], 0, "clash", 1)
                                  for i, t in enumerate(texts)], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark, texts):
    return spark.createDataFrame([(i, i % 5 and 1, 0) for i in range(len(texts))], "doc_id bigint, quality int, toxic int")


def test_repeated_strings_equal_brute_force(docs, texts):
    got = {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept))
           for r in suffix_dedup.without_repeated_strings(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p + 1:p + 101] = True
            seen.add(data[p:p + 100])
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        assert got[i] == (len(data), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(data, gone[1:]) if not g)), i


def test_near_duplicate_groups_equal_brute_force(docs, texts):
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}
    kept = {r.doc_id for r in simhash.one_per_group(docs).collect()}
    assert kept == set(group)


def test_large_dense_meeting_is_linked_exactly():
    rnd = np.random.default_rng(1)
    values = np.unique(rnd.integers(0, 1 << 14, 2500).astype(np.uint64))
    star = simhash._spanning_star(values, (2**64 - 1) ^ (2**14 - 1), 3)
    assert (star == values[0]).all()


def test_repeated_lines_equal_brute_force(docs, texts):
    got = {(r.doc_id, r.line): r.removed for r in line_dedup.repeated_lines(docs).collect()}
    before, want = [], {}
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            if words := frozenset(re.findall(r"[^\x20\x09-\x0D]+", line)):
                want[i, n] = any(5 * len(words & b) >= 4 * len(words | b) for b in before)
                before.append(words)
    assert got == want
    assert line_dedup.without_repeated_lines(docs).columns == docs.columns


def test_near_copies_of_a_line_are_compared_with_the_first_only(spark):
    # made-up lines: a common form of forty words, each copy with two words of its own
    form = " ".join(f"word{i}" for i in range(40))
    lines = spark.createDataFrame([((i, 0), f"name{i} {form} code{i}") for i in range(200)], "at struct<doc_id:bigint,no:int>, line string")
    prefixes = line_dedup._prefixes(lines, line_dedup._rarity(lines), 0.8)
    pairs = line_dedup._led(prefixes, 0.8).collect()
    assert sorted((r.at.doc_id, r.other.doc_id) for r in pairs) == [(i, 0) for i in range(1, 200)]


def test_contained_items_equal_brute_force(spark, docs, texts):
    items = [(1, next(t for t in texts[8:] if len(t.split()) > 30)), (2, " ".join((texts[7] or "").upper().split()[100:130])), (3, "too short"), (4, None), (5, "not in any of all these texts here")]
    table = spark.createDataFrame(items, "item_id bigint, text string")

    def grams(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    want = {(i, k) for i, t in enumerate(texts) for k, item in items if grams(item) and len(grams(item) & grams(t)) >= 0.8 * len(grams(item))}
    found = decontamination.contained_items(docs, table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) >= 2
    blocks = decontamination.contained_items(docs, table, block_words=20)
    assert {(r.doc_id, r.item_id) for r in blocks.collect()} == want


def test_short_and_unspaced_items_are_found(spark):
    texts = ["He said: Open, Sesame! twice", "open the sesame", "今天天气很好。我们去公园散步吧", "今天我们去公园", "วันนี้อากาศดีมาก", "Sesame", None, "sesame open"]
    items = [(1, "open sesame"), (2, "我们去公园散步"), (3, "天气很好！"), (4, "อากาศดี"), (5, "?!"), (6, None), (7, "sesame"), (8, "")]
    found = decontamination.contained_items(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
                                            spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (0, 7), (1, 7), (2, 2), (2, 3), (4, 4), (5, 7), (7, 7)]


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 50), s, 0) for i in range(1200) for s in [None if i % 3 == 0 else "a" if i % 3 == 1 or i > 300 else "b"]]
    plan = mixing.mix_plan(spark.createDataFrame(rows, "doc_id bigint, text string, source string, at int")).collect()
    taken, target = collections.Counter(), {}
    for r in plan:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    total = sum(r.size for r in plan)
    sizes = {r.source: r.source_size for r in plan}
    assert sum(target.values()) == pytest.approx(total) and target["b"] == 3 * sizes["b"]
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)


def test_rows_without_or_with_shared_ids_are_treated_one_by_one(spark):
    rnd = random.Random(8)
    texts = [" ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(40)) for _ in range(12)]
    leak = texts[11]
    rows = [(None, texts[0]), (None, texts[0]), (7, texts[1]), (7, texts[1]), (7, texts[2]), (3, texts[2]), (None, texts[2]),
            (None, "short"), (8, "short"), (8, texts[3]), (None, leak), (9, "before " + leak), (9, texts[4]), (None, texts[5])]
    table = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], "doc_id bigint, text string, lang string, source string")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    items = spark.createDataFrame([(1, leak)], "item_id bigint, text string")

    def counted(found):
        return collections.Counter((r.doc_id, r.text) for r in found.collect())

    assert counted(quality_rules.kept_documents(table, none)) == collections.Counter(r for r in rows if r[1] != "short")
    assert counted(decontamination.without_contaminated(table, items)) == collections.Counter(r for r in rows if leak not in r[1])
    assert counted(simhash.one_per_group(table.filter("text not like 'before%'"))) == collections.Counter(
        [(None, texts[0]), (7, texts[1]), (3, texts[2]), (8, "short"), (8, texts[3]), (None, leak), (9, texts[4]), (None, texts[5])])


def test_mix_reaches_targets_without_ids(spark):
    rows = [(None if i % 3 else i // 30, "w " * (i % 50), "b" if i % 10 == 0 else "a") for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    target = {r.source: r.target for r in mixing.mix_plan(table).collect()}
    taken = collections.Counter()
    for r in mixing.mixed_documents(table).collect():
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)


def test_shares_are_even_and_few_rows_move():
    before = sharding.lookup_table({str(i): 1 for i in range(10)}, 1009)
    after = sharding.lookup_table({str(i): 1 for i in range(9)}, 1009)
    assert max(collections.Counter(before).values()) - min(collections.Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != "9") < 200


def test_whole_documents_are_placed(docs, spark, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    placed = sharding.run_shard_placement(spark, str(tmp_path))
    assert placed.columns == [*docs.columns, "slot", "shard"]
    assert sorted(placed.select(*docs.columns).collect(), key=lambda r: r.doc_id) == sorted(docs.collect(), key=lambda r: r.doc_id)


def test_shards_hold_every_text(docs, texts, tmp_path):
    manifest = token_shards.write_shards(docs, str(tmp_path / "shards"), tokens=64, shard_sequences=32).orderBy("shard").collect()
    rows = np.concatenate([token_shards.read_shard(r.path.removeprefix("file:"), 64) for r in manifest])
    assert [r.first_slot for r in manifest] == list(range(0, len(rows), 32))
    ranks = token_shards.read_vocabulary()
    flat = rows[token_shards.permuted(np.arange(len(rows)), len(rows), token_shards.KEY)].ravel()
    decoded = collections.Counter(token_shards.encoder(ranks).decode(x[x != len(ranks)].tolist())
                                  for x in np.split(flat, np.flatnonzero(flat == len(ranks)) + 1))
    assert all(decoded[t or ""] >= n for t, n in collections.Counter(texts).items())


def test_upper_bound_is_exact():
    assert quality_rules.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01)
    assert quality_rules.upper_bound(5, 100, 0.05) == pytest.approx(0.10225, abs=1e-4)
    assert quality_rules.upper_bound(3, 3, 0.05) == 1


def test_models_cover_odd_texts(docs, labels, texts):
    model = language_id.fit_languages(docs)
    found = {r.doc_id: r for r in language_id.identified(docs, model).collect()}
    assert len(found) == len(texts) and found[0].lang_pred == found[1].lang_pred == "und" and found[3].lang_pred in ("en", "de")
    scores = line_crf.scored(docs, line_crf.fit_quality(docs, labels)).collect()
    assert len(scores) == len(texts) and all(0 <= r.score <= 1 for r in scores)


def test_pipeline_stages_and_empty_tables(spark, docs, labels, tmp_path):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "no such words in any text at all")], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, str(tmp_path))
            assert rows.columns == docs.columns, name
        corpus_pipeline.STAGES[-1][1](spark, rows, str(tmp_path)).collect()
    empty = docs.limit(0)
    assert not suffix_dedup.without_repeated_strings(empty).count() and not line_dedup.repeated_lines(empty).count()
    assert language_id.identified(docs, language_id.fit_languages(empty)).filter("lang_pred <> 'und'").count() == 0
