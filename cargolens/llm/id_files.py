"""Token-id files: fixed-width packed ids in blocks, with an index of documents.

A file holds blocks of BLOCK_IDS ids, each id in as many bits as the
vocabulary needs, then the byte offset of every block, then the number of ids,
the bits of an id and a mark. A reader finds any id from its number alone and
unpacks whole blocks with numpy.
"""

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cargolens.llm.tokens import encoder
from cargolens.sources.locations import checkpoint_root, materialize

BLOCK_IDS = 1 << 16
END_ID = 1
_MARK = b"CLIDS01\n"
INDEX_SCHEMA = "doc_id bigint, part int, file string, place bigint, n_tokens bigint"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids one after another in `bits` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits, dtype=np.uint32) & 1).astype(np.uint8), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype(np.uint32)
    flags = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return flags @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class IdWriter:
    """Writes ids to a stream block by block."""

    def __init__(self, stream, vocabulary: int):
        self.stream, self.bits = stream, max(1, (vocabulary - 1).bit_length())
        self.offsets, self.at, self.n, self.waiting, self.held = [], 0, 0, [], 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        self.n += len(ids)
        if self.held >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            whole = self.held // BLOCK_IDS * BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                self._block(ids[at:at + BLOCK_IDS])
            self.waiting, self.held = [ids[whole:]], self.held - whole

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.stream.write(data)
        self.offsets.append(self.at)
        self.at += len(data)

    def close(self) -> None:
        if self.held:
            self._block(np.concatenate(self.waiting))
        self.stream.write(np.array([*self.offsets, self.n, self.bits], "<u8").tobytes() + _MARK)
        self.stream.close()


class IdReader:
    """Random access to the ids of one file; the last blocks read are kept."""

    def __init__(self, file):
        self.file, size = file, file.size()
        tail = file.read_at(16 + len(_MARK), size - 16 - len(_MARK))
        if tail[16:] != _MARK:
            raise ValueError("not a token-id file")
        self.n, self.bits = (int(x) for x in np.frombuffer(tail[:16], "<u8"))
        blocks = -(-self.n // BLOCK_IDS)
        end = size - 16 - len(_MARK) - 8 * blocks
        self.bounds = [*np.frombuffer(file.read_at(8 * blocks, end), "<u8").tolist(), end] if blocks else [0]
        self.kept: tuple[int, np.ndarray] = (-1, np.zeros(0, np.uint32))

    def _block(self, k: int) -> np.ndarray:
        if self.kept[0] != k:
            data = self.file.read_at(self.bounds[k + 1] - self.bounds[k], self.bounds[k])
            self.kept = k, unpack(data, self.bits, min(BLOCK_IDS, self.n - k * BLOCK_IDS))
        return self.kept[1]

    def read(self, start: int, n: int) -> np.ndarray:
        parts = [np.zeros(0, np.uint32)]
        while n > 0:
            k, at = divmod(start, BLOCK_IDS)
            parts.append(self._block(k)[at:at + n])
            start, n = start + len(parts[-1]), n - len(parts[-1])
        return np.concatenate(parts)


def write_id_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all documents in doc_id order, a file for each range of ids; return the index.

    A file's name holds the attempt that wrote it and the index names files of
    successful attempts only, so a repeated task leaves no doubt. A NULL or
    empty text is the end id alone; rows with equal doc_ids stay neighbours and
    a NULL doc_id comes first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, place = encoder(tokenizer_path), TaskContext.get(), 0
        name = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        system, path = FileSystem.from_uri(name)
        system.create_dir(os.path.dirname(path), recursive=True)
        out = IdWriter(system.open_output_stream(path), encode.tokenizer.get_vocab_size())
        for batch in batches:
            lengths = []
            for ids in encode.encode(batch.column("text")):
                out.add(np.append(ids, np.uint32(end_id)))
                lengths.append(len(ids) + 1)
            n = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([task.partitionId()] * n, pa.int32()), pa.array([name] * n, pa.string()),
                 pa.array(place + np.cumsum([0, *lengths])[:n], pa.int64()), pa.array(lengths, pa.int64())],
                ["doc_id", "part", "file", "place", "n_tokens"])
            place += sum(lengths)
        out.close()
    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return materialize(ordered.mapInArrow(run, INDEX_SCHEMA))


def read_id_files(index: DataFrame) -> DataFrame:
    """doc_id, place among all ids, length and checksum of every indexed document, from the files."""
    sums = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            crc = []
            for file, place, n in zip(*(batch.column(c).to_pylist() for c in ("file", "place", "n_tokens"))):
                if file != name:
                    system, path = FileSystem.from_uri(file)
                    name, reader = file, IdReader(system.open_input_file(path))
                crc.append(zlib.crc32(reader.read(place, n).astype("<u4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])
    return (index.join(starts, "part")
            .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "file", "place")
            .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def id_file_roundtrip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids as files in the shared checkpoint folder and read them back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = f"{checkpoint_root(spark)}/cargolens/ids/{uuid.uuid4().hex}"
    return read_id_files(write_id_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, folder))
