"""Find benchmark items inside documents: size-partitioned MinHash containment search.

An item is a set of shingles of ``SHINGLE_WORDS`` words (lower case, punctuation ignored).
Scripts written without spaces count every character as a word.  An item with fewer words is
one shingle of all its words, so a document contains it when they occur there in a row.
A document contains it when at least ``CONTAINMENT`` of the item's shingles occur in the
document, however long the document is.  Items are partitioned by size.  An item's MinHash
sketch holds its smallest shingle hashes, one more than the largest item of its size class
may lack, so a document that contains the item always holds a sketch entry.  Documents are
read once for each block of items: their shingles are looked up in the sketches, and every
candidate is verified against all shingles of the item.

Items go to the executors in blocks of about ``BLOCK_WORDS`` words, so a large benchmark
costs more passes and not more memory.  Items without any word and null texts match nothing;
equal items are reported each.  Documents are never sampled or
cut, and rows that share a ``doc_id`` are searched one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.textbytes import PUNCTUATION, Block, blocks, mix, shingles
from wardflow.llm.tables import content_key, free_name
from wardflow.sources.tables import table_path

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BLOCK_WORDS = 2_000_000
_FILTER_BITS = 20
#: A character of a script without spaces, or a punctuation mark of such scripts.
UNSPACED = (r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
            r"|[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{3030}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]")


def _text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of lower-cased texts, and each one's text number."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string())), UNSPACED, r" \1 ")
    block = Block(spaced)
    starts, ends, text = block.words(PUNCTUATION)
    return block.hashes(starts, ends), text


def _text_shingles(hashes: np.ndarray, text: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of ``words`` words, and each one's text number."""
    found, at = shingles(hashes, text, words)
    return mix(found + np.uint64(words)), text[at]


class Sketches:
    """The sketches and the full shingle sets of one block of items."""

    def __init__(self, item_ids: np.ndarray, texts: pa.Array, words: int, containment: float):
        hashes, text = _text_words(texts)
        n_words = np.bincount(text, minlength=len(item_ids))
        self.widths = [words, *(n for n in range(1, words) if (n_words == n).any())]
        parts = []
        for width in self.widths:
            own = (n_words[text] == width) | ((width == words) & (n_words[text] > words))
            parts.append(_text_shingles(hashes[own], text[own], width))
        found, item = (np.concatenate(x) for x in zip(*parts))
        pairs = np.unique(np.stack([item.astype(np.uint64), found]), axis=1) if len(found) \
            else np.zeros((2, 0), np.uint64)
        self.item, self.shingle = pairs[0].astype(np.int64), pairs[1]
        self.ids = item_ids
        self.sizes = np.bincount(self.item, minlength=len(item_ids))
        self.needed = np.ceil(self.sizes * containment - 1e-9).astype(np.int64)
        largest = (1 << np.ceil(np.log2(np.maximum(self.sizes, 1))).astype(np.int64))
        may_lack = np.floor(largest * (1 - containment) + 1e-9).astype(np.int64)
        first = np.concatenate(([0], np.cumsum(self.sizes)))[:-1]
        sketched = np.arange(len(self.item)) - first[self.item] <= may_lack[self.item]
        order = np.argsort(self.shingle[sketched], kind="stable")
        self.sketch, self.sketch_item = self.shingle[sketched][order], self.item[sketched][order]
        self.first = first
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.sketch >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, item number and shingles found, for every contained item."""
        hashes, word_text = _text_words(texts)
        found, text = (np.concatenate(x) for x in zip(*(_text_shingles(hashes, word_text, n) for n in self.widths)))
        if len(self.widths) > 1:
            order = np.argsort(text, kind="stable")
            found, text = found[order], text[order]
        likely = self.filter[found >> np.uint64(64 - _FILTER_BITS)]
        hit, hit_text = found[likely], text[likely]
        low, high = np.searchsorted(self.sketch, hit, "left"), np.searchsorted(self.sketch, hit, "right")
        count = high - low
        entry = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        candidates = np.unique(np.stack([np.repeat(hit_text, count), self.sketch_item[entry]]), axis=1)
        edges = np.searchsorted(text, np.arange(len(texts) + 1))
        kept, at, own = [], -1, None
        for t, i in candidates.T:
            if t != at:
                at, own = t, np.unique(found[edges[t]:edges[t + 1]])
            item = self.shingle[self.first[i]:self.first[i] + self.sizes[i]]
            place = np.minimum(np.searchsorted(own, item), len(own) - 1)
            n = int((own[place] == item).sum())
            if n >= self.needed[i]:
                kept.append((t, i, n))
        return tuple(np.array(kept, np.int64).reshape(-1, 3).T)


def contained_items(docs: DataFrame, items: DataFrame, words: int = SHINGLE_WORDS,
                    containment: float = CONTAINMENT, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_found, containment`` for each item a document contains."""
    size = F.length("text") / 4
    total = items.agg(F.sum(size)).first()[0] or 0
    n_blocks = int(total // block_words) + 1
    texts = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id " \
             f"{items.schema['item_id'].dataType.simpleString()}, n_shingles bigint, n_found bigint, containment double"

    def search_with(sketches: Sketches):
        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, _ in blocks(batches):
                text, item, found = sketches.search(part.column("text"))
                if len(text):
                    sizes = sketches.sizes[item]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(text)), sketches.ids.take(pa.array(item)), pa.array(sizes),
                         pa.array(found), pa.array(found / sizes)],
                        ["doc_id", "item_id", "n_shingles", "n_found", "containment"])
        return search

    found = []
    for number in range(n_blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number) \
            .select("item_id", "text").toArrow().combine_chunks()
        ids, text = (block.column(c).combine_chunks() for c in ("item_id", "text"))
        found.append(texts.mapInArrow(search_with(Sketches(ids, text, words, containment)), schema))
    return reduce(DataFrame.unionAll, found)


def without_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Documents that contain no benchmark item; each row is searched by itself, whatever its ``doc_id``."""
    key = free_name(docs, "row_key")
    rows = docs.withColumn(key, content_key("text", "doc_id"))
    found = contained_items(rows.select(F.col(key).alias("doc_id"), "text"), items, **options)
    return rows.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def run_benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contained_items(*(spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "benchmark")))
