import corpus_pipeline as pipeline
from llm.conftest import texts
from pyspark.sql import functions as F


def test_each_stage_acts_on_what_the_last_one_kept(spark, odd_docs, odd_folder):
    docs = odd_docs.withColumn("n_chars", F.length("text").cast("bigint"))
    kept = {}
    for name, stage in pipeline.STAGES:
        docs = pipeline.saved(stage(spark, docs, odd_folder), "stage")
        kept[name] = docs.collect()
        if name != "encoding":
            assert docs.columns == pipeline.COLUMNS
    ids = lambda name: [r["doc_id"] for r in kept[name]]
    letters = {i for i, t in enumerate(texts()) if any(c.isalpha() for c in t or "")}
    assert set(ids("language")) == letters
    assert all(r["lang"] for r in kept["language"])
    assert len(ids("near copies")) == len(set(ids("near copies")))
    assert letters - set(ids("near copies")) == {len(texts()) - 1, len(texts()) - 2}  # copies of text 6
    masked = {r["doc_id"]: r["text"] for r in kept["secrets"]}
    assert "hunter2secret" not in masked[6] and "[removed]" in masked[6]
    assert set(ids("mixing")) <= set(ids("secrets"))
    assert sorted(ids("encoding")) == sorted(ids("mixing"))
    # A text's own character for spaces in pieces is decoded to a space.
    assert {r["doc_id"] for r in kept["encoding"] if not r["exact"]} <= {i for i, t in enumerate(texts()) if "▁" in (t or "")}


def test_whole_run(spark, data_dir, no_docs, tmp_path):
    assert pipeline.run(spark, f"{data_dir}/sf0.001").count() > 0
    no_docs.withColumn("n_chars", F.lit(0)).write.parquet(str(tmp_path / "documents.parquet"))
    assert pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_stay_when_no_language_is_known(spark, odd_docs, odd_folder):
    docs = odd_docs.withColumn("n_chars", F.length("text").cast("bigint")).withColumn("lang", F.lit(None).cast("string"))
    kept = pipeline.with_language(spark, docs, odd_folder).collect()
    assert {r["doc_id"] for r in kept} == {i for i, t in enumerate(texts()) if any(c.isalpha() for c in t or "")}
    assert {r["lang"] for r in kept} == {None}
