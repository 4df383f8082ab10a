"""Quality rules: fixed limits on rule statistics, then an isolation forest over them.

The forest is grown on statistics of documents that labels call good, so a
document whose statistics random splits set apart quickly differs from good
text. The verdict's threshold comes from the scores of every labelled
document: it rejects as many bad ones as it can while it keeps all but
`max_good_loss` of the good ones.

A NULL or empty text has no words and fails the fixed limits. Without usable
labels only the fixed limits decide. Repeated rows are judged each on its own;
columns other than doc_id and text are ignored by the rules.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cargolens.llm.isolation import IsolationForest
from cargolens.llm.words import cover, find_words, mix, sums_between, text_slices, window_hashes
from cargolens.sources.locations import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
FIT_ROWS = 20_000
MAX_GOOD_LOSS = 0.002
SCORE_BINS = 2_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals",
          "n_distinct_words"]
STATISTICS_SCHEMA = "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)
_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_FIRST_BYTE = (_BYTES & 0xC0) != 0x80


def _distinct(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """How many different hashes each row has."""
    keys = mix(hashes + mix(row.astype(np.uint64) + np.uint64(1)))
    _, where = np.unique(keys, return_index=True)
    return np.bincount(row[where], minlength=rows)


def text_statistics(column: pa.Array) -> np.ndarray:
    """The counts named in COUNTS, one row for each text."""
    parts = [np.zeros((0, len(COUNTS)), np.int64)]
    for texts in text_slices(column):
        words = find_words(texts)
        hashes = texts.span_hashes(words.start, words.end)
        in_word = np.zeros(len(texts.data) + 1, np.int8)
        in_word[words.start] += 1
        np.subtract.at(in_word, words.end, 1)
        in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

        breaks = np.flatnonzero(texts.data == 0x0A)
        starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
        line_row = np.searchsorted(texts.offsets, starts, "right") - 1
        ends = np.sort(np.concatenate([texts.offsets[1:], breaks]))
        filled = sums_between(in_word, np.append(starts, len(texts.data))) > 0
        filled &= ends > starts
        line_row, starts, ends = line_row[filled], starts[filled], ends[filled]
        lines = np.bincount(line_row, minlength=texts.rows)
        different_lines = _distinct(line_row, texts.span_hashes(starts, ends), texts.rows)

        at, windows = window_hashes(hashes, words.row, REPEAT_WINDOW)
        keys = mix(windows + mix(words.row[at].astype(np.uint64) + np.uint64(1)))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(keys), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        repeated = cover(at[again], REPEAT_WINDOW, len(hashes))
        parts.append(np.stack([
            words.counts, texts.per_row(in_word & _FIRST_BYTE[texts.data]), texts.per_row(_SYMBOL[texts.data]),
            lines - different_lines, sums_between(repeated, words.first),
            texts.per_row(_CAPITAL[texts.data]), _distinct(words.row, hashes, texts.rows)], axis=1))
    return np.concatenate(parts)


def features(counts: np.ndarray) -> np.ndarray:
    """What the fixed limits leave open: word length, symbols, capitals and repeated vocabulary, free of size."""
    words, chars, symbols, _, _, capitals, distinct = counts.T.astype(float)
    some = np.maximum(words, 1)
    return np.stack([chars / some, symbols / some, capitals / np.maximum(chars, 1),
                     (words - distinct) / some ** 0.9], axis=1)


def fails_limits(counts: np.ndarray) -> np.ndarray:
    words, repeats = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
    return (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)


@dataclass
class QualityModel:
    """A fitted forest and the highest score that is kept; without a forest only the fixed limits hold."""

    forest: IsolationForest | None
    threshold: float = 1.0

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return self.forest.scores(features(counts)) if self.forest and len(counts) else np.zeros(len(counts))

    def keeps(self, counts: np.ndarray) -> np.ndarray:
        return ~fails_limits(counts) & (self.scores(counts) <= self.threshold)


def rule_statistics(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id and the counts named in COUNTS."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in counts.T)],
                                             ["doc_id", *COUNTS])
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, STATISTICS_SCHEMA)


def _counts_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS], axis=1)


def fit_quality_model(statistics: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS,
                      max_good_loss: float = MAX_GOOD_LOSS) -> QualityModel:
    """Grow the forest on at most `fit_rows` good documents; set the threshold from all labelled ones."""
    labelled = (statistics.join(labels.select(F.col("doc_id").cast("bigint"), "quality").where("quality IS NOT NULL"),
                                "doc_id"))
    good = (labelled.where("quality = 1").orderBy(F.xxhash64("doc_id"), *COUNTS).limit(fit_rows)
            .select(*COUNTS).toPandas().to_numpy(np.int64))
    good = good[~fails_limits(good)] if len(good) else good
    if len(good) < 2:
        return QualityModel(None)
    model = QualityModel(IsolationForest.fit(features(good)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _counts_of(batch)
            bins = np.ceil(model.scores(counts) * SCORE_BINS).astype(np.int64)
            bins[fails_limits(counts)] = -1
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int64()), pa.array(bins)],
                                             ["quality", "bin"])
    seen = (labelled.select("quality", *COUNTS).mapInArrow(run, "quality bigint, bin bigint").where("bin >= 0")
            .groupBy("bin").agg(F.sum(F.expr("int(quality = 1)")).alias("good"),
                                F.sum(F.expr("int(quality <> 1)")).alias("bad")).toPandas())
    good_at, bad_at = np.zeros(SCORE_BINS + 1), np.zeros(SCORE_BINS + 1)
    good_at[seen["bin"]], bad_at[seen["bin"]] = seen["good"], seen["bad"]
    lost, caught = good_at.sum() - np.cumsum(good_at), bad_at.sum() - np.cumsum(bad_at)
    allowed = lost <= max_good_loss * good_at.sum()
    best = np.flatnonzero(allowed & (caught == caught[allowed].max()))
    model.threshold = float(best[len(best) // 2]) / SCORE_BINS if caught[allowed].max() > 0 else 1.0
    return model


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the rule statistics, base_failed, kept and the anomaly score of every document."""
    statistics = materialize(rule_statistics(docs))
    model = fit_quality_model(statistics, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _counts_of(batch)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(fails_limits(counts)), pa.array(model.keeps(counts)),
                 pa.array(model.scores(counts))], [*batch.schema.names, "base_failed", "kept", "anomaly"])
    return statistics.mapInArrow(run, STATISTICS_SCHEMA + ", base_failed boolean, kept boolean, anomaly double")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns; texts are never shuffled."""
    model = fit_quality_model(materialize(rule_statistics(docs)), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.keeps(text_statistics(batch.column("text")))))
    return docs.mapInArrow(run, docs.schema)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the folder's `documents` with its `labels`."""
    verdicts = quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                spark.read.parquet(f"{data_dir}/labels.parquet"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "anomaly")
