"""Ingests add a version of their table: earlier results stay readable, later reads see the new one."""

import os

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from lumenstat.plans import coffee, games, ratings
from lumenstat.sources.persist import write_table


@pytest.mark.parametrize("earlier, ingest", [
    (ratings.ratings_null_audit, ratings.ratings_ingest),
    (games.games_repeated_names, games.games_ingest),
    (coffee.coffee_profile, coffee.coffee_ingest),
])
def test_results_survive_an_ingest(spark, data_root, earlier, ingest):
    source = os.path.join(data_root, "sf0.001")
    before = earlier(spark, source)
    files = set(ingest(spark, source).inputFiles())
    assert before.count() == earlier(spark, source).count() > 0
    assert set(ingest(spark, source).inputFiles()).isdisjoint(files)


def test_partitions_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    before = spark.conf.get(setting)

    def parquet(writer, path):
        seen.append(int(spark.conf.get(setting)))  # Spark sorts the rows first when this is 0
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    rows = [(i, f"part {i % 6}") for i in range(60)]  # more parts than files kept open
    write_table(spark.createDataFrame(rows, "x int, part string"), str(tmp_path / "table"), ("part",))
    assert seen[0] > 0 and spark.conf.get(setting) == before
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "table")).collect())) == rows
