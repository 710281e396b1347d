"""Versioned tables survive failed loads; exports keep Unicode and write one file."""

import os

import pytest
from pyspark.sql import functions as F

from dropstat.sources.store import TableStore, export_csv, read_csv_export


def test_failed_publish_keeps_previous_version(spark, scratch):
    store = TableStore(spark, scratch)
    first = spark.range(5).withColumn("s", F.lit("çağ"))
    store.publish(first, "t")
    bad = spark.range(5).withColumn(
        "s", F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise(F.lit("x"))
    )
    with pytest.raises(Exception):
        store.publish(bad, "t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    assert spark.table("t").count() == 5
    store.publish(spark.range(2).withColumn("s", F.lit("y")), "t")
    assert store.read("t").count() == 2 and spark.table("t").count() == 2


def test_tables_are_snappy_orc(spark, scratch):
    store = TableStore(spark, scratch)
    path = store.publish(spark.range(3), "codec")
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert files and all(f.endswith(".snappy.orc") for f in files)


def test_export_is_one_utf8_file_with_header(spark, scratch):
    df = spark.createDataFrame(
        [(1, "çağ", None), (2, "کاربر", "x,y"), (3, "Ёлка", ""), (4, " pad ", "a\nb")],
        "id int, a string, b string",
    )
    path = os.path.join(scratch, "out")
    export_csv(df.repartition(3), path, [F.col("id")])
    export_csv(df.repartition(3), path, [F.col("id")])
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "id,a,b" and lines[1].startswith("1,çağ,")
    back = sorted(tuple(r) for r in read_csv_export(spark, path, df.schema).collect())
    assert back == [(1, "çağ", None), (2, "کاربر", "x,y"), (3, "Ёлка", ""), (4, " pad ", "a\nb")]


def test_only_a_missing_log_counts_as_no_table(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.current("none") is None
    with pytest.raises(Exception):
        TableStore(spark, "nowhere://store").current("t")


def test_reports_overwrite_their_last_export(spark, data_dir):
    from dropstat import jobs

    for _ in range(2):
        report = jobs.opening_outcomes(spark, f"{data_dir}/sf0.001").collect()
    path = f"{jobs.export_root(spark, f'{data_dir}/sf0.001')}/opening_outcomes".removeprefix("file:")
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1 and len(report) == sum(1 for _ in open(os.path.join(path, parts[0]), encoding="utf-8")) - 1


def test_tasks_share_the_writing_and_reading_of_an_export(spark, scratch):
    texts = [None, "", " pad ", 'say "hi"', "a\nb", '"\n"', "\n", "back\\", 'back\\"\n\\', "x,y", "line\r\nend\r", " \\ ", "çağ کاربر", "#1"]
    rows = [(i, texts[i % len(texts)], texts[i * 5 % 13]) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, `a.b` string, c string").repartition(5)
    together, alone = os.path.join(scratch, "together"), os.path.join(scratch, "alone")
    export_csv(df, together)
    spark.sparkContext.setJobGroup("export", "the second export")
    export_csv(df, together)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup("export")))
    assert max(tracker.getStageInfo(stage).numTasks for stage in last.stageIds) == 5
    export_csv(df, alone, [F.col("id")])
    content = []
    for path in (together, alone):
        [name] = [f for f in os.listdir(path) if not f.startswith((".", "_SUCCESS"))]
        with open(os.path.join(path, name), "rb") as file:
            content.append(file.read())
    assert len(content[0]) == len(content[1]) and sorted(content[0].split(b"\n")) == sorted(content[1].split(b"\n"))
    assert content[0].startswith(b"id,a.b,c\n")

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    for size, tasks in ((100, 500), (5000, 10), (10**6, 1)):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            back = read_csv_export(spark, together, df.schema)
            assert spark.read.text(together).rdd.getNumPartitions() >= tasks
            assert (back.select(F.spark_partition_id()).distinct().count() > 1) == (tasks > 1)
            assert sorted(back.collect(), key=lambda r: r.id) == sorted(rows)
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
