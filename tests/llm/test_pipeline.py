"""The corpus pipeline: what each stage keeps of the documents it is given."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, root):
    stored = spark.read.parquet(f"{root}/documents.parquet")
    odd = spark.createDataFrame([(None, "no id"), (900001, None), (900002, ""), (900002, "")], "doc_id long, text string")
    return stored.unionByName(odd, allowMissingColumns=True).withColumn("score", F.lit("a name that scores use too")).cache()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_returns_documents(spark, docs, root, name, stage):
    for given in (docs, docs.limit(0)):
        kept = stage(spark, given, root)
        assert kept.columns == docs.columns
        assert not kept.select("doc_id", "source").exceptAll(given.select("doc_id", "source")).count()
        if name != "repeated passages":
            assert not kept.select("text").exceptAll(given.select("text")).count()


@pytest.mark.parametrize("stage, label, bad", [(corpus_pipeline.keep_good, "quality", 0), (corpus_pipeline.drop_toxic, "toxic", 1)])
def test_classifiers_drop_what_labels_call_bad(spark, data_dir, stage, label, bad):
    root = f"{data_dir}/sf0.1"         # the smaller tables hold too few toxic documents to learn from
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(f"{label} is not null")
    marked = docs.join(labels, "doc_id").select("doc_id", (F.col(label) == bad).alias("bad"))
    kept = stage(spark, docs, root).select("doc_id").distinct().withColumn("kept", F.lit(True))
    share = {r["bad"]: r["share"] for r in marked.join(kept, "doc_id", "left").groupBy("bad")
             .agg(F.avg(F.coalesce("kept", F.lit(False)).cast("int")).alias("share")).collect()}
    assert share[False] > 0.9 and share[True] < 0.4


def test_packing_places_every_document(spark, docs, root):
    placed = corpus_pipeline.pack(spark, docs, root)
    assert placed.where("piece = 0").count() == docs.count()
    assert not corpus_pipeline.pack(spark, docs.limit(0), root).count()


@pytest.mark.parametrize("stage, operator", [(corpus_pipeline.keep_one_of_similar, "without_similar"),
                                             (corpus_pipeline.cut_repeats, "without_repeats"), (corpus_pipeline.pack, "pack_texts")])
def test_stages_take_long_texts_a_few_at_a_time(spark, root, monkeypatch, stage, operator):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    monkeypatch.setattr(corpus_pipeline, operator, lambda docs: docs.mapInArrow(sizes, "rows long, bytes long"))
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(setting)
    long = spark.range(0, 300, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20_000).alias("text"))
    seen = stage(spark, long, root).agg(F.sum("rows"), F.max("bytes")).first()
    spark.conf.unset(setting)
    assert seen[0] == 300 and seen[1] < 5 << 20
