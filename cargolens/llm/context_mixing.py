"""Language-model scores by logistic context mixing over the bits of word codes.

Frequent words have binary codes whose lengths follow their counts. Each bit of
a code is predicted from hashed contexts: the code's bits so far, alone and
with the last one and two words. The statistics of all training documents fill
the contexts' tables; the predictions are mixed with weights that a gate picks
by how much each context has seen, and a last table corrects the mixed
probability by what followed such probabilities before. Weights and
corrections are learned from all training documents too. A rare word
is an escape code and its own share of all rare words.

Documents are held out if crc32 of their doc_id as text, modulo FOLDS, is
HELD_OUT_FOLD. Words are lower-cased (A-Z) and every text ends with one end
token, so a NULL or empty text is the end token alone. A NULL doc_id counts as
the empty text. Repeated rows are scored, and learned from, each on their own.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from cargolens.llm.tokens import ragged_places
from cargolens.llm.words import TextSlice, find_words, mix, text_slices
from cargolens.sources.locations import materialize

FOLDS, HELD_OUT_FOLD = 7, 2
HEAD_WORDS = 1 << 14
TABLE_BITS = 21
CONTEXTS = 3
_BLOCK_BITS = 14
_END = np.uint64(0x5E7D)
#: How much a slot has seen, by its larger count; any count from the last on is the same.
_SIGHT = np.minimum(np.ceil(np.log2(np.arange(1 << 6) + 1.0)) // 2, 3).astype(np.uint8)
GATES = 16
_BINS = 32
#: Bits whose log odds are summed up at a time, few enough for the processor's cache.
_NEAR_BITS = 1 << 15


def held_out(doc_ids: list[int | None]) -> np.ndarray:
    return np.array([zlib.crc32(b"" if d is None else str(d).encode()) % FOLDS == HELD_OUT_FOLD for d in doc_ids], bool)


def token_hashes(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each token of each text, end tokens included."""
    words = find_words(texts)
    hashes = texts.span_hashes(words.start, words.end, lower=True)
    return (np.insert(words.row, words.first[1:], np.arange(texts.rows)), np.insert(hashes, words.first[1:], _END))


@dataclass
class Codes:
    """Frequent tokens by hash with their counts, and the codes of all of them and of the escape (last).

    Code k has the bits first[k] to first[k + 1] of `bits`; `nodes` hashes the bits before each.
    """

    hashes: np.ndarray
    counts: np.ndarray
    first: np.ndarray
    bits: np.ndarray
    nodes: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, total: int) -> "Codes":
        """Shannon codes: the first bits of the share of all more frequent tokens, about -log2 of the own share."""
        every = np.append(counts, max(total - counts.sum(), 1)).astype(np.int64)
        order = np.argsort(-every, kind="stable")
        share = every[order] / every.sum()
        length = np.maximum(np.ceil(-np.log2(share)), 1).astype(np.int64)
        code = np.zeros(len(every), np.int64)
        length_of = np.zeros(len(every), np.int64)
        below = np.concatenate([[0.0], np.cumsum(share)[:-1]])
        code[order], length_of[order] = np.floor(below * 2.0 ** length), length
        sort = np.argsort(hashes)
        code, length = (np.append(c[:-1][sort], c[-1]) for c in (code, length_of))
        left = np.repeat(np.cumsum(length), length) - np.arange(length.sum())
        value, size = np.repeat(code, length), np.repeat(length, length)
        nodes = ((np.int64(1) << (size - left)) | (value >> left)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return cls(hashes[sort], counts[sort], np.concatenate([[0], np.cumsum(length)]), (value >> (left - 1) & 1).astype(np.uint8), nodes)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Which code each token has; rare tokens have the escape, whose place is the number of frequent ones."""
        n = len(self.hashes)
        if not n:
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), n - 1)
        return np.where(self.hashes[at] == hashes, at, n)


def _slots(keys: np.ndarray) -> np.ndarray:
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys >>= np.uint64(64 - TABLE_BITS)
    return keys.view(np.int64)


def code_bits(codes: Codes, row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every code bit, its slot in each context's table, the code lengths and the tokens' places."""
    place = codes.places(hashes)
    length = np.diff(codes.first)[place]
    at = ragged_places(codes.first[place], length)
    node = codes.nodes[at]
    last = np.zeros((2, len(hashes)), np.uint64)
    for back in (1, 2):
        same = row[back:] == row[:-back]
        last[back - 1, back:][same] = hashes[:-back][same]
    one = mix(last[0] + np.uint64(1))
    two = mix(one + last[1])
    return (codes.bits[at], np.stack([_slots(node + np.repeat(one, length)), _slots(node + np.repeat(two, length)), _slots(node)]),
            length, place)


@dataclass
class Mixer:
    """Weights for each gate, and the correction of mixed probabilities.

    A table's slot packs the log odds of a one, in 1/512, above two bits for how much it has seen.
    """

    slots: np.ndarray
    weights: np.ndarray
    correction: np.ndarray

    @staticmethod
    def pack(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        odds = np.clip(np.rint(np.log((ones + 0.4) / (zeros + 0.4)) * 512), -8191, 8191).astype(np.int16)
        return odds * np.int16(4) + _SIGHT[np.minimum(np.maximum(zeros, ones), len(_SIGHT) - 1)]

    @staticmethod
    def inputs(packed: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Log odds by each context, and the gate: how much the two longer contexts have seen."""
        return (np.stack([p >> 2 for p in packed]).astype(np.float32) * np.float32(1 / 512),
                (packed[0] & 3) * np.int16(4) + (packed[1] & 3))

    def mixed(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        total = odds[0] * self.weights[0][gate]
        for k in range(1, CONTEXTS):
            total += odds[k] * self.weights[k][gate]
        return np.clip(total, -15, 15, out=total)

    @staticmethod
    def cell(mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return gate * np.int16(_BINS) + ((mixed + np.float32(15)) * np.float32(_BINS / 30.001)).astype(np.int16)

    def bits(self, slots: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Cost of each bit."""
        odds, gate = self.inputs([self.slots[k][slots[k]] for k in range(CONTEXTS)])
        mixed = self.mixed(odds, gate)
        mixed += self.correction[self.cell(mixed, gate)]
        mixed *= np.float32(1) - np.float32(2) * bit
        return np.log1p(np.exp(mixed, out=mixed), out=mixed) * np.float32(1 / np.log(2))

    def slopes(self, odds: np.ndarray, gate: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """For each gate, the slope and the curvature of the bits' log likelihood by its weights; they add up over documents."""
        sums = np.zeros((CONTEXTS + CONTEXTS ** 2, GATES))
        for at in range(0, len(bit), _NEAR_BITS):
            some, gates = odds[:, at:at + _NEAR_BITS], gate[at:at + _NEAR_BITS]
            guess = self.mixed(some, gates)
            guess = 1 / (1 + np.exp(-guess, out=guess))
            order = np.argsort(gates.astype(np.uint8), kind="stable")
            ends = np.cumsum(np.bincount(gates, minlength=GATES))
            some, guess = some[:, order], guess[order]
            # The error's products are the slope, the spread's the curvature.
            factors = np.concatenate([(bit[at:at + _NEAR_BITS][order] - guess)[None], some * (guess * (1 - guess))])
            for g, (lo, hi) in enumerate(zip(np.append(0, ends), ends)):
                sums[:, g] += (factors[:, lo:hi].astype(np.float64) @ some[:, lo:hi].T.astype(np.float64)).ravel()
        return sums

    def adapt(self, sums: np.ndarray) -> None:
        """Move each gate's weights to the best ones by a Newton step; gates with few bits stay near where they are."""
        slope, curve = sums[:CONTEXTS].T, sums[CONTEXTS:].T.reshape(GATES, CONTEXTS, CONTEXTS)
        self.weights += np.linalg.solve(curve + 10 * np.eye(CONTEXTS), slope[..., None])[..., 0].T.astype(np.float32)

    def outcomes(self, odds: np.ndarray, gate: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Ones, expected ones and bits in each cell of the correction; they add up over documents."""
        mixed, size = self.mixed(odds, gate), GATES * _BINS
        cell = self.cell(mixed, gate).astype(np.int64)
        zeros, ones = np.bincount(cell * 2 + bit, minlength=2 * size).reshape(size, 2).T
        return np.stack([ones, np.bincount(cell, 1 / (1 + np.exp(-mixed)), size), zeros + ones])

    def correct(self, sums: np.ndarray) -> None:
        ones, hoped, n = sums
        share, hope = (ones + 20 * (hoped + 1e-6) / (n + 2e-6)) / (n + 20), (hoped + 1e-6) / (n + 2e-6)
        odds_of = lambda p: np.log(np.clip(p, 1e-7, 1 - 1e-7) / (1 - np.clip(p, 1e-7, 1 - 1e-7)))
        self.correction = np.where(n > 0, odds_of(share) - odds_of(hope), 0).astype(np.float32)


def _training(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.filter(pa.array(~held_out(batch.column("doc_id").to_pylist())))


def token_counts(docs: DataFrame) -> DataFrame:
    """How often each token (by hash) occurs in the training documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(_training(batch).column("text")):
                found, n = np.unique(token_hashes(texts)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["token", "n"])
    return docs.mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def context_tables(docs: DataFrame, codes: Codes) -> np.ndarray:
    """Zeros and ones seen in every slot, over all training documents.

    Each task sums its own tables and sends them in blocks of slots, which are
    added up in two steps, so that no group holds more than a few hundred
    blocks for each thousand tasks.
    """
    shared, size = docs.sparkSession.sparkContext.broadcast(codes), 1 << TABLE_BITS + 1
    schema = "block int, part int, counts binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CONTEXTS, size), np.int32)
        for batch in batches:
            for texts in text_slices(_training(batch).column("text")):
                bit, slots, _, _ = code_bits(shared.value, *token_hashes(texts))
                for k in range(CONTEXTS):
                    total[k] += np.bincount(slots[k] * 2 + bit, minlength=size).astype(np.int32)
        part = TaskContext.get().partitionId()
        for k, counts in enumerate(total.reshape(-1, 1 << _BLOCK_BITS)):
            if counts.any():
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part % 997], pa.int32()),
                                                  pa.array([zlib.compress(counts.astype("<i8").tobytes(), 1)], pa.binary())],
                                                 ["block", "part", "counts"])

    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _BLOCK_BITS, np.int64)
        for table in tables:
            for counts in table.column("counts").to_pylist():
                total += np.frombuffer(zlib.decompress(counts), "<i8")
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([0], pa.int32()),
                                          pa.array([zlib.compress(total.astype("<i8").tobytes(), 1)], pa.binary())], ["block", "part", "counts"])
    summed = docs.mapInArrow(run, schema).groupBy("block", "part").applyInArrow(add, schema)
    table = np.zeros((CONTEXTS * size >> _BLOCK_BITS, 1 << _BLOCK_BITS), np.int64)
    for row in summed.groupBy("block").applyInArrow(add, schema).toLocalIterator():
        table[row.block] = np.frombuffer(zlib.decompress(bytes(row.counts)), "<i8")
    return table.reshape(CONTEXTS, 1 << TABLE_BITS, 2)


def _sum_over_bits(docs: DataFrame, shared: Broadcast, measure: Callable[..., np.ndarray], like: tuple[int, int]) -> np.ndarray:
    """Add up `measure` of the log odds, gates and values of every code bit of all training documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (codes, others), total = shared.value, np.zeros(like)
        for batch in batches:
            for texts in text_slices(_training(batch).column("text"), 1 << 17):
                bit, slots, _, _ = code_bits(codes, *token_hashes(texts))
                if len(bit):
                    total += measure(*Mixer.inputs([others[k][slots[k] * 2 + bit] for k in range(CONTEXTS)]), bit)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])
    total = np.zeros(like)
    for place, found in docs.mapInArrow(run, "place bigint, total double").groupBy("place").agg(F.sum("total")).collect():
        total.flat[place] = found
    return total


def fit_mixer(docs: DataFrame, codes: Codes) -> Mixer:
    """Gather the tables, then learn the mixing weights and their correction, each from all training documents."""
    seen = context_tables(docs, codes)
    mixer = Mixer(np.stack([Mixer.pack(*table.T) for table in seen]), np.full((CONTEXTS, GATES), 0.4, np.float32),
                  np.zeros(GATES * _BINS, np.float32))
    # What the other bits say: each slot without one zero, then without one, for bits of that value.
    others = [np.stack([Mixer.pack(np.maximum(zeros - 1, 0), ones), Mixer.pack(zeros, np.maximum(ones - 1, 0))], axis=1).ravel()
              for zeros, ones in (table.T for table in seen)]
    del seen
    shared = docs.sparkSession.sparkContext.broadcast((codes, others))
    start = Mixer(None, mixer.weights.copy(), mixer.correction)
    mixer.adapt(_sum_over_bits(docs, shared, start.slopes, (CONTEXTS + CONTEXTS ** 2, GATES)))
    adapted = Mixer(None, mixer.weights, mixer.correction)
    mixer.correct(_sum_over_bits(docs, shared, adapted.outcomes, (3, GATES * _BINS)))
    return mixer


def score_documents(docs: DataFrame) -> DataFrame:
    """Every document's token counts, its unigram score and its score by the mixed model, both log10 probabilities."""
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counts = materialize(token_counts(docs))
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = counts.orderBy(F.desc("n"), "token").limit(HEAD_WORDS).toArrow()
    codes = Codes.of(head.column("token").to_numpy().view(np.uint64), head.column("n").to_numpy(), total)
    rare_total, rare_kinds = total - int(codes.counts.sum()), kinds - len(codes.counts)
    context = docs.sparkSession.sparkContext
    shared, mixer = context.broadcast(codes), context.broadcast(fit_mixer(docs, codes))
    schema = ("row bigint, doc_id bigint, held_out boolean, n_tokens bigint, known bigint, logs double, bits double, "
              "n_bytes bigint, rare array<bigint>, times array<bigint>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 33
        for batch in batches:
            held = held_out(batch.column("doc_id").to_pylist())
            for texts in text_slices(batch.column("text")):
                row, hashes = token_hashes(texts)
                bit, slots, length, place = code_bits(shared.value, row, hashes)
                n, known = texts.rows, place < len(shared.value.counts)
                bits = np.add.reduceat(mixer.value.bits(slots, bit), np.cumsum(length) - length, dtype=np.float64)
                bits = np.bincount(row, bits, n)
                logs = np.bincount(row[known], np.log10(shared.value.counts[place[known]] + 1.0), n)
                keys = np.stack([row[~known].astype(np.uint64), hashes[~known]], axis=1)
                order = np.lexsort((keys[:, 1], keys[:, 0]))
                keys = keys[order]
                fresh = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1))[:len(keys)])
                times = np.diff(np.append(fresh, len(keys)))
                ends = np.concatenate([[0], np.cumsum(np.bincount(keys[fresh, 0].astype(np.int64), minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at + np.arange(n)), batch.column("doc_id").slice(texts.first, n), pa.array(held[texts.first:texts.last]),
                     pa.array(np.bincount(row, minlength=n)), pa.array(np.bincount(row[known], minlength=n)), pa.array(logs),
                     pa.array(bits), pa.array(np.diff(texts.offsets)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[fresh, 1].view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(times))],
                    ["row", "doc_id", "held_out", "n_tokens", "known", "logs", "bits", "n_bytes", "rare", "times"])
                at += n
    scored = materialize(docs.mapInArrow(run, schema))
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("token"), "x.times")
            .join(counts, "token", "left").groupBy("row")
            .agg(F.sum(F.expr("if(n IS NULL, 0, times)")).alias("rare_known"), F.sum("times").alias("n_rare"),
                 F.sum(F.expr("times * log10(coalesce(n, 0) + 1)")).alias("rare_logs")))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    score = -F.col("bits") * float(np.log10(2)) + zero("rare_logs") - zero("n_rare") * float(np.log10(rare_total + rare_kinds + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + zero("rare_known")).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + zero("rare_logs") - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        score.alias("score"), (-score / float(np.log10(2)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the folder's `documents`."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
