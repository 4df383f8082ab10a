"""Near-duplicate documents: HyperMinHash bands propose links, full shingle sets confirm them.

Documents are linked when their sets of 4-word shingles have a Jaccard
similarity of PERCENT / 100 or more; linked documents form components. Copies
with equal sets count once. The rest meet in the buckets of their register
bands, in two steps:

1. Each document is compared with the smallest one of each of its buckets,
   which joins most groups at a cost in proportion to their size.
2. Where a bucket still spans several components, every document outside its
   largest component is compared with all others of the bucket, in blocks of at
   most BLOCK rows. Only links that join components leave a block.

A text without words (or NULL) has an empty set and is linked with nothing.
Rows with equal doc_ids count as one document; a NULL doc_id is linked with
nothing and has no component. Other columns play no part.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cargolens.llm.components import components
from cargolens.llm.hyperminhash import BANDS, estimated_jaccard, registers, shingle_sets
from cargolens.llm.keyfilter import bitmap_of, may_hold
from cargolens.llm.words import mix, text_slices
from cargolens.sources.locations import materialize

PERCENT = 80
#: How far below the limit an estimate from 128 registers may lie: four standard deviations.
SLACK = 0.2
BLOCK = 4_000


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values))


def _sets(docs: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """doc_id, set size, a 128-bit key of the set and its bands; with `wanted` also the hashes, for those documents only."""
    shared = None if wanted is None else docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if shared is not None:
                batch = batch.filter(pa.array(may_hold(shared.value, batch.column("doc_id").to_numpy())))
            for texts in text_slices(batch.column("text")):
                row, hashes = shingle_sets(texts)
                size = np.bincount(row, minlength=texts.rows)
                bands = registers(row, hashes, texts.rows).view("<i8")
                ids = batch.column("doc_id").slice(texts.first, texts.rows)
                lists = _lists(bands.ravel(), np.full(texts.rows, BANDS))
                if shared is not None:
                    yield pa.RecordBatch.from_arrays([ids, lists, _lists(hashes.view(np.int64), size)], ["doc_id", "bands", "hashes"])
                    continue
                keys = np.zeros((2, texts.rows), np.uint64)
                for k in (0, 1):
                    np.add.at(keys[k], row, mix(hashes + np.uint64(k + 1)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(size), *(pa.array(k.view(np.int64)) for k in keys), lists],
                                                 ["doc_id", "n_shingles", "key1", "key2", "bands"])
    schema = ("doc_id bigint, n_shingles bigint, key1 bigint, key2 bigint, bands array<bigint>" if wanted is None
              else "doc_id bigint, bands array<bigint>, hashes array<bigint>")
    return docs.mapInArrow(run, schema)


def _linked(a: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sorted sets have the asked similarity with set a."""
    sizes = np.array([len(o) for o in others])
    flat = np.concatenate(others)
    same = a[np.minimum(np.searchsorted(a, flat), len(a) - 1)] == flat
    common = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (len(a) + sizes - common)


def _list_column(table: pa.Table | pa.RecordBatch, name: str) -> list[np.ndarray]:
    column = table.column(name)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    return np.split(column.flatten().to_numpy().view(np.uint64), ends[:-1])


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that the registers allow and the full sets confirm."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("bands").alias("bands_a"), F.col("hashes").alias("hashes_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("bands").alias("bands_b"), F.col("hashes").alias("hashes_b")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                left, right = (np.stack(_list_column(some, f"bands_{s}")).view(np.uint16) for s in "ab")
                maybe = np.flatnonzero(estimated_jaccard(left, right) >= percent / 100 - SLACK)
                a, b = _list_column(some, "hashes_a"), _list_column(some, "hashes_b")
                yes = pa.array([k for k in maybe.tolist() if _linked(a[k], [b[k]], percent)[0]], pa.int64())
                yield pa.RecordBatch.from_arrays([some.column("a").take(yes), some.column("b").take(yes)], ["a", "b"])
    return both.mapInArrow(run, "a bigint, b bigint")


def _joining_links(band: int, table: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links between different components within one block of a bucket, as few as join them.

    Rows with `asks` are compared with those with `answers`. A pair that also
    shares an earlier band is left to that band's bucket.
    """
    ids, home = table.column("doc_id").to_numpy(), table.column("home").to_numpy()
    asks, answers = (np.flatnonzero(table.column(c).to_numpy()) for c in ("asks", "answers"))
    bands, hashes = np.stack(_list_column(table, "bands")), _list_column(table, "hashes")
    root = {h: h for h in home.tolist()}

    def top(h: int) -> int:
        while root[h] != h:
            root[h] = root[root[h]]
            h = root[h]
        return h
    links = []
    for q in asks.tolist():
        near = answers[home[answers] != home[q]]
        near = near[estimated_jaccard(bands[near].view(np.uint16), bands[q].view(np.uint16)) >= percent / 100 - SLACK]
        near = near[~(bands[near, :band] == bands[q, :band]).any(1)]
        near = near[[top(h) != top(int(home[q])) for h in home[near].tolist()]] if len(near) else near
        if len(near):
            for r in near[_linked(hashes[q], [hashes[r] for r in near], percent)].tolist():
                if top(int(home[r])) != top(int(home[q])):
                    root[top(int(home[r]))] = top(int(home[q]))
                    links.append((int(ids[q]), int(ids[r])))
    return links


def _links_left(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join the components which still meet in a bucket."""
    placed = materialize(members.where("n > 2").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                         .select("band", "key", "doc_id", F.coalesce("root", "doc_id").alias("home")))
    open_buckets = materialize(
        placed.groupBy("band", "key", "home").agg(F.count("*").alias("n")).groupBy("band", "key")
        .agg(F.max_by("home", F.struct("n", "home")).alias("largest"), F.sum("n").alias("n"), F.max("n").alias("n_largest"),
             F.count("*").alias("homes")).where("homes > 1")
        .selectExpr("band", "key", "largest", f"ceil(n / {BLOCK}) AS blocks", f"ceil((n - n_largest) / {BLOCK}) AS ask_blocks"))
    rows = placed.join(open_buckets, ["band", "key"]).withColumn("asks", F.expr("home <> largest"))
    # Asking rows go to every block of answers, answering rows to every block of questions.
    one = F.expr("blocks = 1 AND ask_blocks = 1")
    spot = F.xxhash64("doc_id")
    single = rows.where(one).withColumns({"x": F.lit(0).cast("bigint"), "y": F.lit(0).cast("bigint"), "answers": F.lit(True)})
    many = rows.where(~one)
    questions = many.where("asks").withColumns({"x": F.pmod(spot, F.col("ask_blocks")), "answers": F.lit(False)}).withColumn(
        "y", F.explode(F.expr("sequence(0L, blocks - 1)")))
    replies = many.withColumns({"y": F.pmod(spot, F.col("blocks")), "answers": F.lit(True), "asks": F.lit(False)}).withColumn(
        "x", F.explode(F.expr("sequence(0L, ask_blocks - 1)")))
    blocks = single.unionByName(questions).unionByName(replies).join(sets, "doc_id").select(
        "band", "key", "x", "y", "doc_id", "home", "asks", "answers", "bands", "hashes")

    def run(key: tuple, table: pa.Table) -> pa.Table:
        links = _joining_links(key[0].as_py(), table, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return blocks.groupBy("band", "key", "x", "y").applyInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id of its component) and kept, for every document."""
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = materialize(_sets(docs))
    distinct = materialize(found.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("key1", "key2")
                           .agg(F.min("doc_id").alias("first")))
    different = found.join(distinct, ["key1", "key2"]).where("doc_id = first")
    rows = different.select("doc_id", F.posexplode("bands").alias("band", "key"))
    buckets = materialize(rows.groupBy("band", "key").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1"))
    members = materialize(rows.join(buckets, ["band", "key"]))
    meeting = members.select("doc_id").distinct()
    sets = materialize(_sets(docs.where("doc_id IS NOT NULL"), bitmap_of(meeting, "doc_id")).join(meeting, "doc_id", "left_semi"))

    links = materialize(_confirm(members.where("doc_id <> leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
                                 .distinct(), sets, percent))
    stars = components(links)
    more = materialize(_links_left(members, stars, sets, percent))
    roots = components(stars.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    return (found.join(distinct, ["key1", "key2"], "left")
            .join(roots.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles", F.expr("if(doc_id IS NULL, NULL, coalesce(root, first, doc_id))").alias("component_id"))
            .withColumn("kept", F.expr("coalesce(doc_id = component_id, true)")))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without those that resemble one with a smaller doc_id, directly or through others."""
    gone = materialize(near_duplicates(docs, percent).where("NOT kept").select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the near-duplicates among all of the folder's `documents`."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
