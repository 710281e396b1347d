"""The field inventory against a walk through the same values in plain Python."""

import json
from collections import defaultdict

from helpers import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from dropstat import jobs
from dropstat.operators.inventory import field_inventory

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def walk(path, value):
    inner = [(f"{path}.{name}" if path else name, v) for name, v in value.items()] if isinstance(value, dict) else []
    inner += [(f"{path}[]", v) for v in value] if isinstance(value, list) else []
    for below, v in inner:
        yield below, KINDS[type(v)]
        yield from walk(below, v)


def expected(values):
    found = defaultdict(list)
    for i, value in enumerate(values):
        for key in walk("", value):
            found[key].append(i)
    return [(*key, len(set(where)), len(where)) for key, where in found.items()]


def test_odd_values(spark):
    texts = [
        '{"id": 1, "a": {"b": [1, "1", null, [2.5, {"c": true}], {"c": null, "C": 1e30}]}, "e": []}', '{"id": "1", "a": null, "é x": {}}',
        '{"a": [[], [[]], {"b": 12345678901234567890123}]}', '{"id": 1, "a": {"b": "x"}}', '{"id": 1, "a": {"b": "x"}}', "{}",
    ]
    records = spark.createDataFrame(list(enumerate(texts)), "record long, text string").select("record", F.parse_json("text").alias("value"))
    assert_same_rows(spark_rows(field_inventory(records)), expected([json.loads(text) for text in texts]))
    assert field_inventory(records.limit(0)).isEmpty()


def test_profile_listing(spark, data_dir):
    pages = {(row.shard, row.page): json.loads(row.body) for row in jobs.pages_of(spark, f"{data_dir}/sf0.001").collect()}
    ends = {shard: min(page for (s, page), records in pages.items() if s == shard and not records) for shard, _ in pages}
    records = [record for (shard, page), listed in pages.items() if page < ends[shard] for record in listed]
    assert_same_rows(spark_rows(jobs.profile_field_inventory(spark, f"{data_dir}/sf0.001")), expected(records))
