"""Stage tables are reused until the raw tables change."""

from __future__ import annotations

from boxcast.sources.stages import stage


def test_changed_raw_tables_are_read_again(spark, tmp_path):
    folder = str(tmp_path)
    raw = f"{folder}/games.parquet"
    builds = []

    def build():
        builds.append(1)
        return spark.read.parquet(raw)

    spark.range(3).write.parquet(raw)
    assert stage(spark, folder, "games", build).count() == 3
    assert stage(spark, folder, "games", build).count() == 3
    assert len(builds) == 1
    spark.range(4).write.mode("append").parquet(raw)
    assert stage(spark, folder, "games", build).count() == 7
    assert len(builds) == 2


def test_a_table_read_once_is_not_written(spark, tmp_path):
    folder = str(tmp_path)
    spark.range(3).write.parquet(f"{folder}/games.parquet")
    plan = lambda: spark.range(5)
    assert not stage(spark, folder, "days", plan, once=True).inputFiles()
    assert stage(spark, folder, "days", plan).inputFiles()
    # Once another job has written the table, it is read.
    assert stage(spark, folder, "days", plan, once=True).inputFiles()
