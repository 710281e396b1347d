"""Flattening, name cleanup and pivoting on small nested records."""

import json

import pytest

from dropstat.operators.reshape import (
    ColumnCollisionError,
    flatten_nested,
    pivot_sequence,
    strip_name_token,
    token_remover,
)


def nested(spark, records):
    texts = [json.dumps(r) for r in records]
    return spark.read.json(spark.sparkContext.parallelize(texts))


def flat(spark, records, anywhere=True, token="data_"):
    df = nested(spark, records)
    return flatten_nested(df, rename=token_remover(token, anywhere=anywhere))


def test_struct_fields_become_columns(spark):
    df = flat(spark, [{"id": 1, "data": {"email": "e", "name": {"first": "a", "last": "b"}, "nat": "FI"}}])
    assert sorted(df.columns) == ["email", "id", "name_first", "name_last", "nat"]
    assert df.count() == 1


def test_sibling_arrays_multiply(spark):
    df = flat(spark, [{"id": 1, "a": [1, 2], "b": ["x", "y", "z"]}])
    assert df.count() == 6 and sorted(df.columns) == ["a", "b", "id"]


def test_empty_and_missing_arrays_keep_the_record(spark):
    df = flat(spark, [{"id": 1, "a": [1]}, {"id": 2, "a": []}, {"id": 3}])
    got = sorted((r.id, r.a) for r in df.collect())
    assert got == [(1, 1), (2, None), (3, None)]


def test_arrays_of_structs_with_arrays(spark):
    df = flat(spark, [{"id": 1, "a": [{"b": [1, 2]}, {"b": []}]}])
    assert sorted((r.a_b is None, r.a_b) for r in df.collect()) == [(False, 1), (False, 2), (True, None)]


def test_token_removed_anywhere_or_as_prefix(spark):
    records = [{"id": 1, "metadata": {"x": 2}}]
    assert sorted(flat(spark, records).columns) == ["id", "metax"]
    assert sorted(flat(spark, records, anywhere=False).columns) == ["id", "metadata_x"]


@pytest.mark.parametrize(
    "record", [{"id": 1, "data": {"id": 2}}, {"a_b": 1, "a": {"b": 2}}]
)
def test_collisions_fail_naming_both_paths(spark, record):
    with pytest.raises(ColumnCollisionError) as err:
        flat(spark, [record])
    message = str(err.value)
    assert "." in message and "would come from both" in message


def test_odd_key_names_are_kept(spark):
    df = flat(spark, [{"first name": "a", "x-y": [1]}])
    assert sorted(df.columns) == ["first name", "x-y"] and df.count() == 1


def test_flattening_is_idempotent(spark):
    df = flat(spark, [{"id": 1, "data": {"n": {"f": "a"}, "l": ["x", "y"]}}])
    again = flatten_nested(df)
    assert again.columns == df.columns
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, df.collect()))


def test_strip_name_token_checks_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "data_id int, id int")
    with pytest.raises(ColumnCollisionError):
        strip_name_token(df)


def test_pivot_with_known_and_discovered_steps(spark):
    df = spark.createDataFrame(
        [("k", 1, 5), ("k", 1, 7), ("k", 2, 1), ("k", 17, 3), ("k", None, 9)],
        "key string, step int, v int",
    )
    known = pivot_sequence(df, ["key"], "step", "v", steps=range(1, 3), prefix="move_").collect()[0]
    assert known.asDict() == {"key": "k", "move_01": 7, "move_02": 1}
    found = pivot_sequence(df, ["key"], "step", "v", prefix="move_")
    assert found.columns == ["key", "null", "move_01", "move_02", "move_17"]
