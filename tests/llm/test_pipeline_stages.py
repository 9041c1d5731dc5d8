import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from fleetlake.llm import decontaminate
from tests.plans import shuffles

SCHEMA = "doc_id long, text string"


def left(stage, spark, rows, tables_dir=""):
    return Counter(map(tuple, stage(spark, spark.createDataFrame(rows, SCHEMA), tables_dir).collect()))


def test_quality_judges_texts_that_share_an_id_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    without_id = docs.withColumn("doc_id", F.lit(None).cast("long"))
    kept = pipeline.keep_good(spark, docs.unionByName(without_id), sf001).collect()
    named = Counter(r.text for r in kept if r.doc_id is not None)
    assert 0 < named.total() < docs.count()
    assert Counter(r.text for r in kept if r.doc_id is None) == named


def test_exact_copies_leave_one_row_for_each_text(spark):
    rows = [(None, "a b"), (None, "a b"), (None, "c d"), (None, "g"), (7, "e"), (7, "f"), (7, "f"), (8, "C d"), (-9, "e"), (9, None)]
    want = [(None, "a b"), (None, "g"), (7, "e"), (7, "f"), (8, "C d"), (9, None)]
    assert left(pipeline.drop_exact_copies, spark, rows) == Counter(want)


def test_of_repeated_rows_the_least_text_stays(spark):
    assert left(pipeline.drop_exact_copies, spark, [(1, "b C"), (1, "B c"), (1, "b c"), (2, "x")]) == Counter([(1, "B c"), (2, "x")])


def test_near_copies_leave_one_row_for_each_group(spark):
    rows = [
        (None, "red green blue"), (None, "red  green blue"), (None, "one two three"), (7, "north south east"),
        (7, "north  south east"), (7, "up down left"), (-3, "up  down left"), (None, "up down  left"),
    ]
    got = left(pipeline.drop_near_copies, spark, rows)
    assert Counter((i, " ".join(text.split())) for i, text in got.elements()) == Counter([
        (None, "red green blue"), (None, "one two three"), (7, "north south east"), (-3, "up down left"),
    ])
    assert got[-3, "up  down left"] == 1


def test_benchmark_items_drop_only_the_texts_that_hold_them(spark, tmp_path):
    words = [f"w{i}" for i in range(24)]
    item = " ".join(words)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(None, "quite another text"), (None, " ".join(words[:14])), (None, " ".join(words[10:])), (7, "and one more")]
    assert left(pipeline.drop_benchmark_items, spark, [*clean, (None, item), (7, f"x {item} y")], str(tmp_path)) == Counter(clean)


def test_texts_stay_where_they_are_when_few_are_dropped(spark, sf001, monkeypatch):
    """Even if Spark can't tell by itself that the dropped documents are few."""
    monkeypatch.setattr("fleetlake.llm.decontaminate.written", lambda df, name: df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
        for stage in (pipeline.drop_near_copies, pipeline.drop_benchmark_items):
            assert not [columns for columns, _ in shuffles(stage(spark, docs, sf001)) if "text" in columns]
        found = decontaminate.find_benchmark_items(docs, spark.read.parquet(f"{sf001}/benchmark.parquet"))
        assert not [columns for columns, _ in shuffles(found) if "text" in columns]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES[:-1]])
def test_stages_keep_columns_of_any_name_and_take_empty_tables(spark, sf001, stage):
    names = "doc_id", "text", "digest", "_digest", "copied", "document", "dropped", "key", "kept", "score", "row", "_key", "_named"
    schema = ", ".join(f"{name} {'long' if name == 'doc_id' else 'string'}" for name in names)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(60)
    docs = docs.unionByName(docs).select("doc_id", "text", *[F.lit(name).alias(name) for name in names[2:]])
    assert stage(spark, spark.createDataFrame([], schema), sf001).collect() == []
    rows = stage(spark, docs, sf001).collect()
    assert rows and all(row.asDict() | {"doc_id": 0, "text": 0} == dict.fromkeys(names[:2], 0) | {n: n for n in names[2:]} for row in rows)


def test_whole_run_packs_what_the_stages_keep_and_leaves_one_table(spark, sf001, tmp_path, monkeypatch):
    folder = str(tmp_path / "scratch")
    monkeypatch.setattr("fleetlake.workspace.checkpoint_root", lambda _: folder)
    packed = pipeline.run(spark, sf001)
    assert len(os.listdir(f"{folder}/fleetlake")) == 1
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").isEmpty()
