"""The corpus pipeline from raw documents to packed sequences, on a small made-up folder with odd rows."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, row int, kept boolean"
JUNK, NULL, EMPTY, COPY, EDITED, LEAK, SECRET = 100, 101, 102, 103, 104, 105, 106
#: Made up for the test.
PASSWORD = "Zx81kd0Qpe77aLm2"


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = {i: prose(rng.randint(60, 90)) for i in range(80)}
    item = prose(25)
    texts |= {JUNK: "too short", NULL: None, EMPTY: "", COPY: texts[0], EDITED: f"{texts[1]} end",
              LEAK: f"{prose(30)} {item} {prose(30)}", SECRET: f"{prose(40)} password={PASSWORD} {prose(40)}"}
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, len(t or ""), i, False) for i, t in texts.items()]
    path = f"{scratch_dir}/pipeline-{os.urandom(4).hex()}"
    spark.createDataFrame(rows + rows[5:6], SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 80, 2)] + [(JUNK, 0, 0), (EMPTY, None, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    gone = {"quality": {JUNK, NULL, EMPTY}, "near_duplicates": {COPY, EDITED}, "decontamination": {LEAK}, "secrets": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).transform(corpus_pipeline.materialize)
        assert docs.columns == columns
        after = {r.doc_id: r.text for r in docs.collect()}
        lost = left.keys() - after.keys()
        assert gone[name] <= lost and len(lost - gone[name]) <= (2 if name == "quality" else 0), name
        changed = {i for i in after if after[i] != left[i]}
        assert changed == ({SECRET} if name == "secrets" else set())
        left = after
    assert PASSWORD not in left[SECRET]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).toPandas()
    assert set(pieces.doc_id) == set(left)


def test_whole_run_over_no_documents(spark, folder, scratch_dir):
    empty = f"{scratch_dir}/pipeline-{os.urandom(4).hex()}"
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
