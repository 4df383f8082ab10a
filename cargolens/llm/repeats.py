"""Repeated passages: remove every word in a run of WINDOW words that occurred earlier.

Seed: anchors are winnowed. Of the SEED-word runs inside each window, the one
with the smallest hash is its anchor, so equal windows have equal anchors at
equal places. An anchor's neighbourhood is all that its windows can cover.
Documents are joined on anchors with equal neighbourhoods, each with the first
document that has it. Where an anchor has several neighbourhoods, one document
of each is joined by single windows, so that partly equal ones meet too.

Extend: the matched stretch of the earlier document is laid beside the later
one and compared word by word both ways. Runs of WINDOW or more equal words are
maximal repeats, and go. Hashes only propose: a collision never removes a word.

Words are runs of characters other than space and \\t-\\r, unchanged. A NULL text
has no words. A NULL doc_id counts as the smallest; rows with equal doc_ids are
taken for one document and keep what they share.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cargolens.llm.keyfilter import bitmap_of, may_hold
from cargolens.llm.words import TextSlice, Words, find_words, mix, run_hashes, text_slices, window_hashes
from cargolens.sources.locations import materialize

WINDOW = 20
SEED = 8
#: Words before an anchor that its windows can cover; as many follow it.
REACH = WINDOW - SEED
#: Source texts travel in blocks of so many words: a neighbourhood lies in two at most.
BLOCK = WINDOW + REACH
_LEAST = -(1 << 63)


def seeded_windows(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every window of WINDOW words, the hash of its anchor, and the hashes of all SEED-word runs by start."""
    runs = np.full(len(hashes), np.uint64((1 << 64) - 1))
    at, found = window_hashes(hashes, row, SEED)
    runs[at] = found
    starts = np.flatnonzero(row[:max(len(row) - WINDOW + 1, 0)] == row[WINDOW - 1:])
    # The minimum over a span doubles with each step until it covers the window's runs.
    seeds, span, width = runs.copy(), 1, REACH + 1
    while span < width:
        step = min(span, width - span)
        seeds[:-step] = np.minimum(seeds[:-step], seeds[step:])
        span += step
    return starts, seeds[starts], runs


def _repeated_seeds(docs: DataFrame) -> DataFrame:
    """Anchor hashes that more than one document holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = find_words(texts)
                starts, seeds, _ = seeded_windows(texts.span_hashes(words.start, words.end), words.row)
                rows = words.row[starts]
                change = np.ones(len(seeds), bool)
                change[1:] = (seeds[1:] != seeds[:-1]) | (rows[1:] != rows[:-1])
                once = np.unique(mix(seeds[change] ^ mix(rows[change].astype(np.uint64))), return_index=True)[1]
                found, n = np.unique(seeds[change][once], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["seed", "n"])
    return (docs.select("text").mapInArrow(run, "seed bigint, n bigint")
            .groupBy("seed").agg(F.sum("n").alias("n")).where("n > 1").select("seed"))


def _anchors(words: Words, hashes: np.ndarray, bitmap: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows whose anchor may be repeated, and which anchor each has; then the anchors: place, seed, neighbourhood."""
    starts, seeds, runs = seeded_windows(hashes, words.row)
    maybe = may_hold(bitmap, seeds.view(np.int64))
    starts, seeds = starts[maybe], seeds[maybe]
    place = starts.copy()
    for k in range(REACH, -1, -1):  # the leftmost of equal runs comes last and stays
        here = runs[starts + k] == seeds
        place[here] = starts[here] + k
    fresh = np.ones(len(place), bool)
    fresh[1:] = place[1:] != place[:-1]
    place, seeds, which = place[fresh], seeds[fresh], np.cumsum(fresh) - 1
    row = words.row[place]
    low, high = np.maximum(place - REACH, words.first[row]), np.minimum(place + WINDOW, words.first[row + 1])
    around = mix(run_hashes(hashes, low, high) + (place - low).astype(np.uint64))
    return starts, which, place, seeds.view(np.int64), around.view(np.int64)


def _first_in_row(keys: np.ndarray, row: np.ndarray) -> np.ndarray:
    return np.unique(mix(keys.view(np.uint64) ^ mix(row.astype(np.uint64))), return_index=True)[1]


def _anchor_rows(docs: DataFrame, seeds: np.ndarray) -> DataFrame:
    """First place in each document of every anchor and neighbourhood."""
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for texts in text_slices(batch.column("text")):
                words = find_words(texts)
                _, _, place, seed, around = _anchors(words, texts.span_hashes(words.start, words.end), shared.value)
                once = _first_in_row(around, words.row[place])
                row = words.row[place[once]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed[once]), pa.array(around[once]), pa.array(ids[texts.first:texts.last][row]), pa.array(_text_hashes(texts)[row]),
                     pa.array((place[once] - words.first[row]).astype(np.int32))], ["seed", "around", "doc", "whole", "place"])
    return docs.select("doc", "text").mapInArrow(run, "seed bigint, around bigint, doc bigint, whole bigint, place int")


def _window_rows(docs: DataFrame, seeds: np.ndarray, firsts: np.ndarray) -> DataFrame:
    """Windows of the anchors with these seeds whose neighbourhood and document are among `firsts`."""
    shared = docs.sparkSession.sparkContext.broadcast((seeds, firsts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for texts in text_slices(batch.column("text")):
                words = find_words(texts)
                hashes = texts.span_hashes(words.start, words.end)
                starts, which, place, _, around = _anchors(words, hashes, shared.value[0])
                taken = may_hold(shared.value[1], around ^ ids[texts.first:texts.last][words.row[place]])
                starts = starts[taken[which]]
                windows = run_hashes(hashes, starts, starts + WINDOW)
                once = _first_in_row(windows, words.row[starts])
                row = words.row[starts[once]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows[once].view(np.int64)), pa.array(ids[texts.first:texts.last][row]), pa.array(_text_hashes(texts)[row]),
                     pa.array((starts[once] - words.first[row]).astype(np.int32))], ["around", "doc", "whole", "place"])
    return docs.select("doc", "text").mapInArrow(run, "around bigint, doc bigint, whole bigint, place int")


def _firsts(rows: DataFrame, *keys: str) -> DataFrame:
    """The first document with each key, its text and the place there, and the last document."""
    return rows.groupBy(*keys).agg(F.min("doc").alias("source"), F.min_by("whole", "doc").alias("text"),
                                   F.min_by("place", "doc").alias("there"), F.max("doc").alias("last"))


def _joined(rows: DataFrame, firsts: DataFrame, before: int) -> DataFrame:
    """Each later document beside the first: how far its words are shifted, and from which word on they match."""
    return (rows.join(firsts.where("source < last").drop("seed", "last"), "around").where("doc > source")
            .select("doc", "source", "text", (F.col("place") - F.col("there")).alias("shift"),
                    F.greatest(F.col("there") - before, F.lit(0)).alias("low"), (F.col("there") + WINDOW - 1).alias("high")))


def matches(docs: DataFrame) -> DataFrame:
    """Stretches that documents probably share with the first document to have them.

    docs: doc (never NULL) and text. What recurs within one document only is
    left to the caller, who has the text.
    """
    seeds = bitmap_of(_repeated_seeds(docs), "seed")
    anchors = materialize(_anchor_rows(docs, seeds))
    around = materialize(_firsts(anchors, "seed", "around"))
    several = around.groupBy("seed").count().where("count > 1")
    firsts = around.select(F.col("around").bitwiseXOR(F.col("source")).alias("key"))
    windows = materialize(_window_rows(docs, bitmap_of(several, "seed"), bitmap_of(firsts, "key")))
    shared = materialize(_firsts(windows, "around").where("source < last"))
    return _joined(anchors, around, REACH).union(_joined(windows, shared, 0))


def _text_hashes(texts: TextSlice) -> np.ndarray:
    """A hash of each whole text, to tell rows with equal doc_ids apart."""
    return texts.span_hashes(texts.offsets[:-1], texts.offsets[1:]).view(np.int64)


def _block_keys(doc: np.ndarray, whole: np.ndarray, block: np.ndarray) -> np.ndarray:
    return mix(mix((doc ^ whole).view(np.uint64)) + block.astype(np.uint64)).view(np.int64)


def _needed_blocks(found: DataFrame) -> DataFrame:
    """The blocks of earlier documents that each document is to be compared with, each once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("found")
            flat = lists.flatten()
            source, text, shift, low, high = (flat.field(k).to_numpy() for k in range(5))
            doc = np.repeat(batch.column("doc").to_numpy(), lists.value_lengths().to_numpy())
            ends = [pd.DataFrame({"doc": doc, "source": source, "whole": text, "shift": shift, "block": end // BLOCK}) for end in (low, high)]
            blocks = pd.concat(ends).drop_duplicates()
            key = _block_keys(*(blocks[c].to_numpy() for c in ("source", "whole", "block")))
            yield pa.RecordBatch.from_arrays([*(pa.array(blocks[c].to_numpy()) for c in blocks), pa.array(key)], [*blocks, "key"])
    return (found.groupBy("doc").agg(F.collect_list(F.struct("source", "text", "shift", "low", "high")).alias("found"))
            .mapInArrow(run, "doc bigint, source bigint, whole bigint, shift int, block int, key bigint"))


def _block_texts(docs: DataFrame, needed: np.ndarray) -> DataFrame:
    """The text of all blocks that may be needed."""
    shared = docs.sparkSession.sparkContext.broadcast(needed)

    def cut(texts: TextSlice, ids: np.ndarray) -> pa.RecordBatch:
        words = find_words(texts)
        n = -(-words.counts // BLOCK)
        row = np.repeat(np.arange(texts.rows), n)
        block = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        whole = _text_hashes(texts)
        taken = may_hold(shared.value, _block_keys(ids[row], whole[row], block))
        row, block = row[taken], block[taken]
        start = words.first[row] + block * BLOCK
        end = np.minimum(start + BLOCK, words.first[row + 1]) - 1
        data = texts.data.tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[row]), pa.array(whole[row]), pa.array(block.astype(np.int32)),
             pa.array([data[s:e] for s, e in zip(words.start[start].tolist(), words.end[end].tolist())], pa.binary())],
            ["source", "whole", "block", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for texts in text_slices(batch.column("text")):
                yield cut(texts, ids[texts.first:texts.last])
    return docs.select("doc", "text").mapInArrow(run, "source bigint, whole bigint, block int, words binary")


def extend(words: list[bytes], source: list[bytes], at: int, gone: np.ndarray) -> None:
    """Flag all runs of WINDOW or more words equal to the source's, whose first word is laid beside word `at`."""
    source, at = source[max(-at, 0):], max(at, 0)
    here = words[at:at + len(source)]
    if here == source:
        edges = [0, len(here)]
    else:
        same = np.zeros(len(here) + 2, bool)
        same[1:-1] = np.fromiter(map(eq, here, source), bool, len(here))
        edges = np.flatnonzero(same[1:] != same[:-1]).tolist()
    for low, high in zip(edges[::2], edges[1::2]):
        if high - low >= WINDOW:
            gone[at + low:at + high] = True


def _repeats_within(words: Words, hashes: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """By row: stretches that seem to occur earlier in the same text (start, earlier start, words)."""
    starts, windows = window_hashes(hashes, words.row, WINDOW)
    _, first, same = np.unique(mix(windows ^ mix(words.row[starts].astype(np.uint64))), return_index=True, return_inverse=True)
    earlier = starts[first[same]]
    again = np.flatnonzero(earlier != starts)
    starts, earlier = starts[again], earlier[again]
    cuts = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(earlier, prepend=-2) != 1))
    length = np.diff(np.append(cuts, len(starts))) + WINDOW - 1
    found: dict[int, list[tuple[int, int, int]]] = {}
    row = words.row[starts[cuts]]
    for r, s, e, n in zip(row.tolist(), (starts[cuts] - words.first[row]).tolist(), (earlier[cuts] - words.first[row]).tolist(), length.tolist()):
        found.setdefault(r, []).append((s, e, n))
    return found


def _stretches(blocks: list[dict]) -> Iterator[tuple[list[bytes], int]]:
    """Words of the earlier texts and where to lay them; blocks that follow one another are one stretch.

    blocks: in order. Rows repeated as a whole give equal blocks, of which one counts.
    """
    texts = {(b["source"], b["whole"], b["shift"], b["block"]): b["words"] for b in blocks}
    for _, stretch in groupby(enumerate(texts), lambda x: (*x[1][:3], x[1][3] - x[0])):
        keys = [key for _, key in stretch]
        yield b" ".join([texts[key] for key in keys]).split(), keys[0][2] + keys[0][3] * BLOCK


def drop_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, and the kept words joined by single spaces."""
    keyed = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LEAST)).alias("doc"),
                        F.col("text").cast("string"))
    needed = materialize(_needed_blocks(matches(keyed)))
    sources = (needed.drop("key").join(_block_texts(keyed, bitmap_of(needed, "key")), ["source", "whole", "block"])
               .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("source", "whole", "shift", "block", "words"))).alias("sources")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                spans = find_words(texts)
                within = _repeats_within(spans, texts.span_hashes(spans.start, spans.end))
                data, kept, removed = texts.data.tobytes(), [], []
                for row, given in enumerate(batch.column("sources").slice(texts.first, texts.rows)):
                    words = data[texts.offsets[row]:texts.offsets[row + 1]].split()
                    gone = np.zeros(len(words), bool)
                    for start, earlier, n in within.get(row, ()):
                        extend(words, words[earlier:earlier + n], start, gone)
                    for source, at in _stretches(given.as_py() or ()):
                        extend(words, source, at, gone)
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, texts.rows), pa.array(spans.counts), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])
    return (keyed.join(sources, "doc", "left").select("doc_id", "text", "sources")
            .mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from every document of the folder's `documents`; the kept text as a digest."""
    return (drop_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))
