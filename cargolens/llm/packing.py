"""Mixture-controlled packing: documents of all sources share token sequences in target proportions.

Each source is a queue of its documents' tokens. In every round each queue
earns a quantum of tokens in proportion to its target share, and sends whole
packets of tokens while its earnings cover them; what it could not spend yet
is carried into the next round. The packets of all rounds form one stream,
which is cut every `size` tokens. What a queue has sent after any round
follows from its quantum alone, so every task places its own documents
without seeing the others, and deficits carry across windows and partitions.

A NULL or empty text is the end id alone. Repeated rows are packed each on
their own. A NULL source counts as the empty name. Sources named in the targets
have queues of their own, and so have the `MAX_QUEUES` largest others; the rest,
each a tiny share of the tokens, follow one another in one queue. The stream's last, incomplete part is cut into
sequences whose lengths are powers of two, so no sequence needs padding.
"""

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cargolens.llm.tokens import arrow_rows, encoder, forget_encoders
from cargolens.sources.locations import materialize

SIZE = 2048
PACKET = 256
MAX_QUEUES = 1024
BATCH_ROWS = 1024
END_ID = 1
_PARTS = 1024
IDS_SCHEMA = "doc_id bigint, source string, part int, place bigint, n_tokens bigint, ids binary"
PIECES_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                 "sequence_id bigint, offset bigint, source string")


@dataclass
class Mixture:
    """Where each token of each queue lies in the packed stream.

    totals: tokens in each queue. quanta: what it earns a round, in 1/1024 tokens.
    """

    totals: np.ndarray
    quanta: np.ndarray
    size: int = SIZE
    packet: int = PACKET

    @property
    def ahead(self) -> np.ndarray:
        """What each queue has earned before the first round: spread evenly, so that not all send a packet at once."""
        return (np.arange(len(self.totals)) * 0.6180339887498949 % 1 * self.packet * _PARTS).astype(np.int64)

    @classmethod
    def of(cls, totals: list[int], shares: list[float] | None = None, size: int = SIZE,
           packet: int = PACKET) -> "Mixture":
        """Shares default to each queue's part of all tokens, so that all queues end together."""
        totals = np.array(totals, np.int64)
        shares = totals / max(totals.sum(), 1) if shares is None else np.array(shares) / np.sum(shares)
        return cls(totals, np.maximum(1, np.ceil(shares * size * _PARTS)).astype(np.int64), size, packet)

    def sent(self, rounds: np.ndarray, queues: np.ndarray | slice) -> np.ndarray:
        """Tokens that queues have sent once so many rounds are over."""
        packets = (rounds * self.quanta[queues] + self.ahead[queues]) // (self.packet * _PARTS)
        return np.minimum(self.totals[queues], packets * self.packet)

    def sequences(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sequence id, first and last place (exclusive) of the sequences that hold the given places."""
        whole, rest = divmod(int(self.totals.sum()), self.size)
        tail = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        bounds = whole * self.size + np.concatenate([[0], np.cumsum(tail)]).astype(np.int64)
        at = np.searchsorted(bounds, places, "right") - 1
        full = at < 0
        at = np.clip(at, 0, max(len(tail) - 1, 0))
        number = np.where(full, places // self.size, whole + at)
        first = np.where(full, places // self.size * self.size, bounds[at])
        return number, first, np.where(full, first + self.size, bounds[np.minimum(at + 1, len(bounds) - 1)])

    def pieces(self, queue: np.ndarray, place: np.ndarray, length: np.ndarray) -> Iterator[tuple]:
        """Cut documents at places of their queues into (row, start, length, sequence, offset) arrays."""
        done, on = np.zeros(len(queue), np.int64), np.flatnonzero(length > 0)
        while len(on):
            q, at = queue[on], place[on] + done[on]
            rounds = -((self.ahead[q] - (at // self.packet + 1) * self.packet * _PARTS) // self.quanta[q])
            before, after = (self.sent(r[:, None], slice(None)) for r in (rounds - 1, rounds))
            earlier = np.where(np.arange(len(self.totals)) < q[:, None], after, before).sum(1)
            row = np.arange(len(on))
            stream = earlier + at - before[row, q]
            number, first, last = self.sequences(stream)
            take = np.minimum(np.minimum(after[row, q] - at, length[on] - done[on]), last - stream)
            yield on, done[on], take, number, stream - first
            done[on] += take
            on = on[done[on] < length[on]]


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Each document's ids as 32-bit numbers, and its place among its task's tokens of the same source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, part = encoder(tokenizer_path).encode, defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                sources, places, lengths, ids = some.column("source").to_pylist(), [], [], []
                for source, found in zip(sources, encode(some.column("text"))):
                    places.append(seen[source])
                    lengths.append(len(found) + 1)
                    seen[source] += len(found) + 1
                    ids.append(np.append(found, np.uint32(end_id)).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), some.column("source"), pa.array([part] * len(ids), pa.int32()),
                     pa.array(places, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "source", "part", "place", "n_tokens", "ids"])
    return (docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                        F.col("text").cast("string")).mapInArrow(run, IDS_SCHEMA))


def pack_documents(docs: DataFrame, tokenizer_path: str, targets: dict[str, float] | None = None,
                   size: int = SIZE, packet: int = PACKET) -> DataFrame:
    """One row for each piece of a document: where it comes from and where it lies in the sequences.

    targets: wanted share of each source's tokens. Sources not named divide what is
    left, and by default all, in proportion to the tokens they hold.
    """
    with arrow_rows(docs.sparkSession, BATCH_ROWS):
        ids = materialize(token_ids(docs, tokenizer_path))
    sums = ids.groupBy("source", "part").agg(F.sum("n_tokens").alias("tokens"))
    named = list(targets or {})
    sources = named + [r.source for r in sums.where(~F.col("source").isin(named)).groupBy("source").agg(F.sum("tokens").alias("tokens"))
                       .orderBy(F.desc("tokens"), "source").limit(MAX_QUEUES).collect()]
    queue = F.array_position(F.array(*(F.lit(s) for s in sources)), F.col("source")) if sources else F.lit(0)
    sums = sums.withColumn("queue", F.when(queue > 0, queue - 1).otherwise(len(sources)).cast("int"))
    totals = [0] * (len(sources) + 1)
    for row in sums.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect():
        totals[row.queue] = row.tokens
    shares = None
    if targets:
        rest, others = max(1 - sum(targets.values()), 0.0), max(sum(totals[len(named):]), 1)
        shares = [targets.get(s, rest * t / others) for s, t in zip([*sources, None], totals)]
    mixture = Mixture.of(totals, shares, size, packet)
    earlier = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that the join knows how small it is.
    starts = materialize(sums.select("source", "part", "queue", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                yield from place(whole.slice(first, 1000))

    def place(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queues, places, lengths = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("queue", "place", "n_tokens"))
        ids = [np.frombuffer(b.as_buffer(), "<u4") for b in batch.column("ids")]
        for rows, start, length, number, offset in mixture.pieces(queues, places, lengths):
            crc = [zlib.crc32(ids[r][s:s + n]) for r, s, n in zip(rows.tolist(), start.tolist(), length.tolist())]
            at = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                 batch.column("n_tokens").take(at), pa.array(number), pa.array(offset), batch.column("source").take(at)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"])
    return (ids.join(starts, ["source", "part"])
            .select("doc_id", "source", "queue", (F.col("place") + F.col("before")).alias("place"), "n_tokens", "ids")
            .mapInArrow(run, PIECES_SCHEMA))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document of the folder's `documents`; tokenizer_dir defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
