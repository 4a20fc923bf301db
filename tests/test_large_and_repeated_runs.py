"""Rankings beyond one sample of Spark's range partitioning, and jobs that run more than once."""

import pytest
from pyspark.sql import functions as F

from mercato.functions import dense_index, running_total_desc
from mercato.plans.graph_jobs import merge_table
from mercato.session import job_dir
from mercato.sources.tables import write_parquet


@pytest.fixture(scope="module")
def many(spark):
    return spark.range(30_000).select("id", F.pmod(F.xxhash64("id"), F.lit(9_000)).alias("value"))


def test_dense_index_counts_every_row_once(many):
    rows = dense_index(many, [F.desc("value"), F.col("id")], partitions=4).collect()
    wanted = sorted(rows, key=lambda r: (-r.value, r.id))
    assert [r["index"] for r in wanted] == list(range(len(rows)))


def test_running_total_includes_all_larger_and_equal_values(many):
    rows = running_total_desc(many, "value", partitions=4).collect()
    total, by_value = 0, {}
    for r in sorted(rows, key=lambda r: -r.value):
        total += r.value
        by_value[r.value] = total
    assert all(r.cumulative == by_value[r.value] for r in rows)


def test_write_replaces_partitions_without_new_rows(spark, tmp_path):
    path = str(tmp_path / "mart")
    write_parquet(spark.createDataFrame([(1, "a"), (2, "b")], "v int, month string"), path, ["month"])
    write_parquet(spark.createDataFrame([(3, "b")], "v int, month string"), path, ["month"])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, "b")]


def test_merge_keeps_the_table_when_a_write_fails(spark, tmp_path):
    path = str(tmp_path / "vertices")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    merge_table(spark, path, first, ["id"])
    fails = first.withColumn("v", F.when(F.col("id") == 1, F.raise_error(F.lit("stop"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stop"):
        merge_table(spark, path, fails, ["id"])
    merged = merge_table(spark, path, spark.createDataFrame([(2, "c"), (3, "d")], "id int, v string"), ["id"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_job_folder_does_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    before = job_dir(spark, "file:///data/in", "job")
    monkeypatch.chdir(tmp_path)
    assert job_dir(spark, "/data/in", "job") == before
