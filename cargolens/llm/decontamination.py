"""Benchmark decontamination: find test items, exact or edited, inside training documents.

Runs of GRAM words tie documents to items. Of the runs of an item that occur
in the corpus, all rare ones are seeds, and so is the rarest within every
STRETCH neighbours, so each part of an item keeps a seed however common its
words are, and runs that an edit broke displace none. Where a document holds enough
seeds of an item close together, a Smith-Waterman alignment of their words
scores the passage; the score is the share of the item's words that align,
less a penalty for each edit.

Benchmark items are taken in blocks of at most BLOCK_BYTES of text, each
compared with all documents, so any number of items works. Words are
lower-cased (A-Z). A NULL or empty text matches nothing, nor does an item of
fewer than GRAM words. A document that repeats an item is reported once, with
its best score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cargolens.llm.words import find_words, text_slices, window_hashes

GRAM = 3
STRETCH = 4
#: A run is rare if it is at most one in so many of the corpus.
RARE = 1_000_000
MIN_SCORE = 0.5
BLOCK_BYTES = 4_000_000
MATCH_SCHEMA = "doc_id bigint, item_id bigint, score double, first_word bigint, last_word bigint, n_seeds bigint"


@dataclass
class Items:
    """A block of items: word hashes one after another, and their runs sorted by hash."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    gram: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> "Items":
        words, first, row = [np.zeros(0, np.uint64)], [0], []
        for part in text_slices(pa.array(texts, pa.string())):
            found = find_words(part)
            words.append(part.span_hashes(found.start, found.end, lower=True))
            row.append(found.row + part.first)
            first += (found.first[1:] + first[-1]).tolist()
        words, row, first = np.concatenate(words), np.concatenate(row or [np.zeros(0, np.int64)]), np.array(first)
        at, grams = window_hashes(words, row, GRAM)
        order = np.argsort(grams, kind="stable")
        return cls(np.array(ids), words, first, grams[order], row[at][order], (at - first[row[at]])[order])

    def rare(self, seen: dict[int, int], total: int) -> "Items":
        """Only the seeds: occurring runs that are rare among `total`, or the rarest of some STRETCH neighbours."""
        count = np.array([seen.get(g, 0) for g in self.gram.view(np.int64).tolist()], np.int64)
        occurs = count > 0
        keep = occurs & (count <= max(total // RARE, 1))
        count[~occurs] = np.iinfo(np.int64).max
        order = np.lexsort((self.place, self.item))
        bounds = np.flatnonzero(np.diff(self.item[order], prepend=-1, append=-1))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = order[a:b]
            for k in range(max(1, len(own) - STRETCH + 1)):
                some = own[k:k + STRETCH]
                keep[some[np.argmin(count[some])]] = True
        keep &= occurs
        return Items(self.ids, self.words, self.first, self.gram[keep], self.item[keep], self.place[keep])


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its passage: score and the passage word where it ends.

    A matching word counts 2, a changed, missing or added one -1.
    """
    height, width = max(map(len, items)), max(map(len, passages))
    a, b = np.zeros((len(items), height), np.uint64), np.ones((len(items), width), np.uint64)
    for k, (x, y) in enumerate(zip(items, passages)):
        a[k, :len(x)], b[k, :len(y)] = x, y
    slope = np.arange(width, dtype=np.int32)
    last, best, end = np.zeros((len(items), width + 1), np.int32), np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    every = np.arange(len(items))
    for i in range(height):
        here = np.maximum(last[:, :-1] + np.where(a[:, i, None] == b, 2, -1), last[:, 1:] - 1)
        here = np.maximum.accumulate(np.maximum(here, 0) + slope, axis=1) - slope
        top = here.argmax(1)
        better = here[every, top] > best
        best[better], end[better] = here[every, top][better], top[better]
        last[:, 1:] = here
    return best, end


def _runs(batch: pa.RecordBatch) -> Iterator[tuple]:
    for texts in text_slices(batch.column("text")):
        words = find_words(texts)
        hashes = texts.span_hashes(words.start, words.end, lower=True)
        yield texts, words, hashes, *window_hashes(hashes, words.row, GRAM)


def run_counts(docs: DataFrame, grams: np.ndarray) -> tuple[dict[int, int], int]:
    """How often each of the given runs of words occurs in all documents, and how many runs these hold."""
    known = np.unique(grams)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, every = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for *_, found in _runs(batch):
                every += len(found)
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                total += np.bincount(at[known[at] == found], minlength=len(known))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([*known[some].view(np.int64).tolist(), None], pa.int64()),
                                          pa.array([*total[some].tolist(), every], pa.int64())], ["gram", "n"])
    if not len(known):
        return {}, 0
    counted = docs.select("text").mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = {r.gram: r.n for r in counted.collect()}
    return counts, counts.pop(None, 0)


def _candidates(items: Items, rows: np.ndarray, starts: np.ndarray, grams: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(row, item, middle word, seeds) wherever enough seeds of an item lie within a passage of its size.

    One seed is enough for items of up to 8 words, two for longer ones.
    """
    low, high = np.searchsorted(items.gram, grams), np.searchsorted(items.gram, grams, "right")
    hit = np.flatnonzero(high > low)
    n = (high - low)[hit]
    which = np.repeat(low[hit] - np.cumsum(n) + n, n) + np.arange(n.sum())
    row, item = np.repeat(rows[hit], n), items.item[which]
    # Seeds of one copy of an item start it at about the same word.
    begin = np.repeat(starts[hit], n) - items.place[which]
    order = np.lexsort((begin, item, row))
    row, item, begin = row[order], item[order], begin[order]
    size = np.diff(items.first)[item]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(begin) > np.maximum(size[1:] // 4, 2))
    first = np.flatnonzero(fresh)
    count = np.diff(np.append(first, len(row)))
    enough = count >= np.where(size[first] > 8, 2, 1)
    middle = first + count // 2
    return zip(row[first][enough].tolist(), item[first][enough].tolist(), begin[middle][enough].tolist(), count[enough].tolist())


def _find(batch: pa.RecordBatch, items: Items, min_score: float) -> list[tuple[int, int, float, int, int, int]]:
    """(row of the batch, item, score, first word, last word, seeds) of every match, the best for each pair."""
    best: dict[tuple[int, int], tuple] = {}
    for texts, words, hashes, starts, grams in _runs(batch):
        found = list(_candidates(items, words.row[starts], starts, grams))
        for at in range(0, len(found), 256):
            some = found[at:at + 256]
            own = [items.words[items.first[i]:items.first[i + 1]] for _, i, _, _ in some]
            lows = [max(int(words.first[r]), b - len(x) // 2 - 2) for (r, _, b, _), x in zip(some, own)]
            highs = [min(int(words.first[r + 1]), b + len(x) + len(x) // 2 + 2) for (r, _, b, _), x in zip(some, own)]
            scores, ends = align(own, [hashes[a:b] for a, b in zip(lows, highs)])
            for (row, item, _, seeds), x, low, score, end in zip(some, own, lows, scores.tolist(), ends.tolist()):
                share = score / (2 * len(x))
                key, last = (row + texts.first, item), low + end - int(words.first[row])
                if share >= min_score and (key not in best or share > best[key][0]):
                    best[key] = (share, max(0, last - len(x) + 1), last, seeds)
    return [(*key, *value) for key, value in best.items()]


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Items]:
    """The items in blocks of limited size, in the order of their ids' hashes."""
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 2 * total // block_bytes + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        if rows:
            yield Items.of([r.item_id for r in rows], [r.text for r in rows])


def _seeded_blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Items]:
    for items in item_blocks(benchmark):
        yield items.rare(*run_counts(docs, items.gram))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row for each document and item that it holds, with the score and the passage's first and last word."""
    out = docs.sparkSession.createDataFrame([], MATCH_SCHEMA)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    for items in _seeded_blocks(texts, benchmark):
        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _find(batch, items, min_score)
                row, item, score, first, last, seeds = zip(*rows) if rows else [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())),
                     pa.array([None if items.ids[i] is None else int(items.ids[i]) for i in item], pa.int64()), pa.array(score, pa.float64()),
                     *(pa.array(c, pa.int64()) for c in (first, last, seeds))],
                    ["doc_id", "item_id", "score", "first_word", "last_word", "n_seeds"])
        out = out.unionByName(texts.mapInArrow(run, MATCH_SCHEMA))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; texts are never shuffled."""
    for items in _seeded_blocks(docs, benchmark):
        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[m[0] for m in _find(batch, items, min_score)]] = False
                yield batch.filter(pa.array(keep))
        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items of the folder's `benchmark` in all of its `documents`."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
