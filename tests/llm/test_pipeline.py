"""Every stage over nulls, repeated rows, empty tables and columns whose names the operators use themselves."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import corpus, texts

INSULT = "you blorp snarg thing go away blorp"  # made-up insults


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    toxic = [(k, int(k >= 200)) for k in [*range(110), *range(200, 260)]]
    spark.createDataFrame(toxic, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, texts()[item()]), (2, None), (None, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    docs(spark).write.parquet(f"{path}/documents.parquet")
    return path


def item():
    return next(k for k, t in texts().items() if len((t or "").split()) == 40)


def docs(spark):
    toxic = {k: f"{texts(k)[k % 50]} {INSULT} {texts(k)[k % 40]}" for k in range(200, 260)}
    rows = corpus(spark, texts() | toxic).withColumn("topic", F.lit("own")).withColumn("mix_copies", F.lit(9)).withColumn("kept", F.lit(None).cast("string"))
    return rows.union(rows.where("doc_id in (3, 110)"))


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage(spark, folder, name, stage):
    before = docs(spark)
    out = stage(spark, before, folder).cache()
    assert out.columns[: len(before.columns)] == before.columns or name == "source mix"
    assert stage(spark, before.limit(0), folder).count() == 0
    left = set(ids(out))
    assert left <= set(ids(before)) and out.where("topic <> 'own' OR row <> 'x' OR score <> 0.5").isEmpty()
    if name == "toxicity":
        assert left == set(range(116))
    if name == "near copies":
        assert len(ids(out)) == len(left) and {3, 110, 111, 112} <= left and len(left) < 170
    if name == "repeated passages":
        assert ids(out) == ids(before) and out.where("n_chars <> length(text)").isEmpty()
        assert sum(len(r.text or "") for r in out.collect()) < sum(len(r.text or "") for r in before.collect())
    if name == "benchmark leaks":
        assert item() not in left and {3, 110, 111} <= left and len(left) > 150
    if name == "source mix":
        assert out.where("mix_copies < 1 OR mix_copies IS NULL").isEmpty() and 0 < len(left) and sorted(out.columns) == sorted([*before.columns, "mix_weight"])


def test_all_stages(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    left = ids(out)
    assert 0 < len(left) == len(set(left)) and max(left) < 200 and item() not in left
