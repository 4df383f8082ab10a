"""What the conversation operators share: the order of turns, and digests of long runs of text."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def turn_order() -> list[Column]:
    """A conversation's rows by turn, NULL first; rows of one turn by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]


def plain_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role and text; a NULL role or text is empty."""
    empty = F.lit("")
    return conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                                F.coalesce(F.col("role").cast("string"), empty).alias("role"),
                                F.coalesce(F.col("text").cast("string"), empty).alias("text"))


def turn_digest() -> Column:
    """Equal for turns of equal role and text."""
    return F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")))


def runs(ids: pa.Array) -> Iterator[tuple[int | None, int, int]]:
    """Value, start and end of every run of equal ids."""
    values, valid = ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False)
    change = np.flatnonzero((values[1:] != values[:-1]) | (valid[1:] != valid[:-1])) + 1
    bounds = [0, *change.tolist(), len(values)] if len(values) else [0]
    for a, b in zip(bounds, bounds[1:]):
        yield int(values[a]) if valid[a] else None, a, b


def digest_runs(rows: DataFrame, sums: list[str], texts: list[str]) -> DataFrame:
    """conv_id, the sum of each number column and the SHA-256 of each text column's values in turn.

    The rows of a conversation must lie together, in order, in one partition.
    They pass through in constant memory, however long the conversation.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, totals, digests = [], [], []

        def finished(upto: int) -> pa.RecordBatch:
            columns = [pa.array(ids[:upto], pa.int64()),
                       *(pa.array([t[k] for t in totals[:upto]], pa.int64()) for k in range(len(sums))),
                       *(pa.array([d[k].hexdigest() for d in digests[:upto]], pa.string()) for k in range(len(texts)))]
            del ids[:upto], totals[:upto], digests[:upto]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", *sums, *texts])
        for batch in batches:
            counted = [np.concatenate([[0], np.cumsum(batch.column(c).to_numpy(zero_copy_only=False))]) for c in sums]
            buffers = []
            for name in texts:
                column = batch.column(name).cast(pa.large_string())
                _, places, data = column.buffers()
                places = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else []
                buffers.append((places, memoryview(data if data is not None else b"")))
            for value, a, b in runs(batch.column("conv_id")):
                if not ids or ids[-1] != value:
                    ids.append(value)
                    totals.append([0] * len(sums))
                    digests.append([hashlib.sha256() for _ in texts])
                for k, total in enumerate(counted):
                    totals[-1][k] += int(total[b] - total[a])
                for digest, (places, data) in zip(digests[-1], buffers):
                    digest.update(data[places[a]:places[b]])
            yield finished(len(ids) - 1) if len(ids) > 1 else finished(0)
        yield finished(len(ids))
    return rows.select("conv_id", *sums, *texts).mapInArrow(
        run, ", ".join(["conv_id bigint", *(f"{c} bigint" for c in sums), *(f"{c} string" for c in texts)]))
