import pytest

from filmfold.streaming.landing import landing_stream


@pytest.mark.parametrize("parts", [0, 3])
def test_the_landing_table_may_be_a_file_or_a_folder_of_parts(spark, tiny, tmp_path, parts):
    import shutil

    table = tmp_path / "movie_files.parquet"
    rows = spark.read.parquet(f"{tiny}/movie_files.parquet")
    if parts:
        rows.repartition(parts).write.parquet(str(table))
    else:
        shutil.copy(f"{tiny}/movie_files.parquet", table)
    seen = []
    query = (
        landing_stream(spark, str(tmp_path))
        .writeStream.foreachBatch(lambda batch, _: seen.append(batch.count()))
        .option("checkpointLocation", str(tmp_path / "progress"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert sum(seen) == rows.count()
