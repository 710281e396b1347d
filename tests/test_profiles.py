"""The paged profile listing: end markers, gaps, stale pages and the profile dimension.
Records are made up for the test."""

import json
from datetime import datetime

import pytest

from dropstat.plans.profiles import USER_COLUMNS, changed_profiles, latest_profiles, users_table
from dropstat.sources.profiles import page_audit, profile_records

SCHEMA = "shard bigint, page int, body string, fetched_at timestamp"
T0 = datetime(2026, 7, 4)


def rec(i, email="e@example.com", nat="FI", **data):
    return {"id": i, "data": {"email": email, "nat": nat, **data}}


def pages(spark, shards):
    rows = []
    for shard, bodies in shards.items():
        for page, body in bodies.items():
            text = body if isinstance(body, str) else json.dumps(body)
            rows.append((shard, page, text, T0))
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return sorted(r.id for r in df.collect())


def test_listing_ends_at_first_empty_page(spark):
    df = pages(spark, {0: {0: [rec(1), rec(2)], 1: [rec(3)], 2: "[]"}})
    assert ids(profile_records(df)) == [1, 2, 3]


def test_pages_after_the_end_are_ignored(spark):
    df = pages(spark, {0: {0: [rec(1), rec(2)], 1: "[]", 2: [rec(3)]}})
    assert ids(profile_records(df)) == [1, 2]


def test_repeats_are_kept_with_their_position(spark):
    df = pages(spark, {0: {0: [rec(1)], 1: [rec(1)], 2: "[]"}})
    got = sorted((r.page, r.slot, r.id) for r in profile_records(df).collect())
    assert got == [(0, 0, 1), (1, 0, 1)]


def test_white_space_end_marker(spark):
    df = pages(spark, {0: {0: [rec(1)], 1: "[ ]\n"}})
    assert ids(profile_records(df)) == [1]


def test_empty_listing(spark):
    df = pages(spark, {0: {0: "[]"}})
    assert profile_records(df).count() == 0


def test_gap_fails_naming_shard_and_page(spark):
    df = pages(spark, {3: {0: [rec(1)], 2: "[]"}})
    with pytest.raises(Exception) as err:
        profile_records(df).collect()
    assert "shard 3" in str(err.value) and "page 1" in str(err.value)


def test_missing_end_marker_fails(spark):
    df = pages(spark, {4: {0: [rec(1)], 1: [rec(2)]}})
    with pytest.raises(Exception) as err:
        profile_records(df).select("id").collect()
    assert "shard 4" in str(err.value) and "no_end_marker" in str(err.value)


def test_audit(spark):
    df = pages(spark, {0: {0: [rec(1), rec(2)], 1: "[]", 3: [rec(3)]}, 1: {0: "{bad", 2: "[]"}})
    got = {r.shard: tuple(r)[1:] for r in page_audit(df).collect()}
    assert got[0] == (1, 1, 2, False, 1, 0)
    assert got[1] == (2, 1, 0, True, 0, 1)


def test_users_table_columns_and_arrays(spark):
    body = [
        rec(1, name={"title": "Mx", "first": "Åsa", "last": "Öberg"}, languages=["fi", "sv"],
            devices=[{"kind": "phone", "os": "droid"}], location={"postcode": 1234, "city": "X"}),
        rec(2, languages=[], devices=None),
    ]
    df = pages(spark, {0: {0: body, 1: "[]"}})
    users = users_table(df)
    assert sorted(users.columns) == sorted(USER_COLUMNS)
    rows = sorted((r.id, r.languages, r.devices_kind, r.location_postcode, r.name_first) for r in users.collect())
    assert rows == [
        (1, "fi", "phone", "1234", "Åsa"), (1, "sv", "phone", "1234", "Åsa"),
        (2, None, None, None, None),
    ]


def test_changed_and_latest_profiles(spark):
    df = pages(spark, {
        0: {0: [rec(1, email="a@x"), rec(2)], 1: [rec(1, email="b@x"), rec(2)], 2: "[]"},
    })
    changed = [(r.id, r.copies, r.emails) for r in changed_profiles(df).collect()]
    assert changed == [(1, 2, ["a@x", "b@x"])]
    latest = {r.id: (r.email, r.versions) for r in latest_profiles(df).collect()}
    assert latest == {1: ("b@x", 2), 2: ("e@example.com", 2)}


def test_changed_profiles_compare_every_key(spark):
    """Made-up records: 1 repeats with other key order, 2 differs in an undeclared key, 3 by null against no key."""
    from dropstat.plans.profiles import changed_profiles

    first = '[{"id":1,"data":{"email":"a@example.com","nat":"FI"}},{"id":2,"data":{"email":"b@example.com","club":"x"}},{"id":3,"data":{"nat":null}}]'
    second = '[{"id":1,"data":{"nat":"FI","email":"a@example.com"}},{"id":2,"data":{"email":"b@example.com","club":"y"}},{"id":3,"data":{}}]'
    pages = spark.createDataFrame(
        [(0, 0, first), (0, 1, second), (0, 2, "[]")], "shard bigint, page int, body string"
    ).selectExpr("*", "timestamp '2026-01-01' AS fetched_at")
    got = {r.id: (r.copies, r.emails) for r in changed_profiles(pages).collect()}
    assert got == {2: (2, ["b@example.com"]), 3: (2, [])}


def test_column_collision_fails_before_any_page_is_read(spark):
    import pytest

    from dropstat.operators.reshape import ColumnCollisionError
    from dropstat.plans.profiles import users_table

    unreadable = spark.range(1).selectExpr(
        "id AS shard", "0 AS page", "raise_error('page was read') AS body", "timestamp '2026-01-01' AS fetched_at"
    )
    with pytest.raises(ColumnCollisionError):
        users_table(unreadable, token="data_login_uu")  # data_login_uuid would become a second id
