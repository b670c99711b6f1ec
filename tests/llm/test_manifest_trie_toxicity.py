"""Manifest, conversation trie and toxicity against plain versions.  All texts are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wardflow.llm import conversation_trie, merkle, toxicity


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _prove(groups: dict) -> tuple[str, dict]:
    """Root, and per leaf its subroot and its siblings before and after it on every level."""
    def tree(nodes, members):
        while len(nodes) > 1:
            runs = [range(i, min(i + merkle.FAN, len(nodes))) for i in range(0, len(nodes), merkle.FAN)]
            for run in runs:
                for i in run:
                    for leaf in members[i]:
                        paths[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
            nodes, members = ([_digest("".join(nodes[i] for i in run)) for run in runs], [[m for i in run for m in members[i]] for run in runs])
        return nodes[0], members[0]

    paths, subroots, tops, members = {}, {}, [], []
    for group in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        leaves = sorted(groups[group], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        keys = [(group, i, *leaf) for i, leaf in enumerate(leaves)]
        paths |= {k: [] for k in keys}
        top, below = tree([leaf for _, leaf in leaves], [[k] for k in keys])
        subroots |= {k: top for k in keys}
        tops.append(top)
        members.append(below)
    root, _ = tree(tops, members)
    return root, {k: (subroots[k], paths[k]) for k in paths}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16}, {"a": 17, None: 1}, {"a": 300, "b": 1, None: 16, "": 2, "é": 33},
                                   {f"g{i}": 1 + i % 3 for i in range(40)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(g, None if i % 7 == 3 else i // 2, _digest(f"{g}{i // 3}"), i) for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "kind string, id bigint, leaf string, place int")
    # one row in five is shown with another digest
    shown = F.when(F.col("place") % 5 == 1, F.lit(_digest("other"))).otherwise(F.col("leaf"))
    got = merkle.with_proofs(leaves.withColumn("shown", shown), "kind", "id", shown="shown").collect()
    groups = {}
    for g, i, leaf, _ in rows:
        groups.setdefault(g, []).append((i, leaf))
    root, want = _prove(groups)
    assert sorted(repr((r.id, r.leaf, r.subroot, [tuple(s) for s in r.proof])) for r in got) == sorted(
        repr((i, leaf, subroot, path)) for (_, _, i, leaf), (subroot, path) in want.items())
    assert {r.root for r in got} == {root}
    assert sum(not r.verified for r in got) == sum(p % 5 == 1 for *_, p in rows)
    assert all(r.verified == (r.folded_root == root) for r in got)


def test_row_digest_tells_null_from_empty(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "", "é"), (11, "", "é")], "a int, b string, c string")
    assert [r[0] for r in rows.select(merkle.row_digest(["a", "b", "c"])).collect()] == [
        _digest("1:1-2:é"), _digest("1:10:2:é"), _digest("2:110:2:é")]


def test_empty_table_has_no_proofs(spark):
    assert merkle.with_proofs(spark.createDataFrame([], "kind string, id bigint, leaf string"), "kind", "id").collect() == []


def _trie(conversations: dict) -> dict:
    nodes = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(c)
    found = {}
    for node in sorted(nodes, key=len, reverse=True):
        below = [found[n] for n in nodes if len(n) == len(node) + 1 and n[:-1] == node]
        saved = (len(nodes[node]) - 1) * len(node[-1][1]) if node else 0
        ends = ",".join(str(c) for c in sorted(nodes[node]) if conversations[c] == node)
        found[node] = (min(nodes[node]), len(node), min(nodes[node[:-1]]) if node else None, len(nodes[node]), len(below),
                       sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below), _digest(ends))
    return found


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_trie_equals_a_plain_one(spark, slices):
    """Copies, conversations that continue others, null and empty values, and one slice or many."""
    rnd = random.Random(slices)
    rows, conversations = [], {}
    for c in range(300):
        turns = [(rnd.choice(["user", None]), rnd.choice(["", "é" * 3, "yes", "no way", None])) for _ in range(rnd.choice([1, 2, 3, 9]))]
        if c % 3 == 0:
            turns = [("user", "same")] * (2 + c % 2)
        conversations[c] = tuple((role or "", text or "") for role, text in turns)
        rows += [(c, None if i == 0 else i, *turn) for i, turn in enumerate(turns)]
    conversations |= {500: (), 501: ()}
    rnd.shuffle(rows)
    rows.append((None, 1, "user", "nobody's"))
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", slices)
    try:
        got = conversation_trie.prefix_trie(table, spark.createDataFrame([(i,) for i in (0, 500, 501)], "conv_id bigint")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _trie(conversations).values()))


def test_trie_of_nothing(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).collect() == []


def test_folding_undoes_disguises():
    assert toxicity.folded("  Grо5s,\nGRÖSS​! ") == " gross gross "  # the first word has a Cyrillic letter and a digit
    assert toxicity.folded(None) == toxicity.folded("") == "  "


def test_exceptions_spare_what_they_cover():
    model = toxicity.ToxicityModel({"gros": 2.0, "vile": 1.0}, ["gross income", "gross"])
    found = toxicity.matches(toxicity.folded("Gross income, grossly vile, engross"), model.automaton())
    assert [w for _, w in found] == [2.0, 1.0]


@pytest.fixture(scope="module")
def insults(spark):
    """Documents of invented words, a third of them with two or three invented insults, some disguised."""
    rnd = random.Random(2)
    words = ["".join(rnd.choices("abcdefghilmnoprstu", k=rnd.randint(3, 8))) for _ in range(400)]
    bad = ["zorkel", "z0rkel", "zorkeled", "Quazzik", "quаzzik"]
    rows = []
    for i in range(900):
        text = rnd.choices(words, k=rnd.randint(5, 120))
        if i % 3 == 0:
            for word in rnd.choices(bad, k=2 + i % 2):
                text.insert(rnd.randrange(len(text)), word)
        elif i % 30 == 1:
            text.insert(3, "zorkel bridge")  # a harmless phrase
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_held_out_toxicity(spark, insults):
    learned, kept = insults.filter("doc_id % 4 > 0"), insults.filter("doc_id % 4 = 0")
    model = toxicity.fit_toxicity(learned.drop("toxic"), learned.select("doc_id", "toxic"))
    assert any(e.startswith("zorkel") for e in model.weights) and "zorkel bridge" in model.exceptions
    found = toxicity.scored(kept, model).join(kept, "doc_id").collect()
    assert len(found) == 225 and sum((r.score >= toxicity.LIKELY_TOXIC) == r.toxic for r in found) >= 220


def test_toxicity_of_odd_rows(spark, insults):
    model = toxicity.fit_toxicity(insults.drop("toxic"), insults.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "zorkel zorkel"), (2, "a " * 500_000)], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in toxicity.scored(odd, model).collect()}
    assert scores[1] == scores[2] < 0.1 and scores[None] > 0.7
    for labels in (insults.select("doc_id", "toxic").limit(0), insults.filter("toxic = 1").select("doc_id", "toxic")):
        model = toxicity.fit_toxicity(insults.drop("toxic"), labels)
        assert {r.score for r in toxicity.scored(odd, model).collect()} == {float(labels.count() > 0)}
