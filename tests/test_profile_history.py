"""Profile versions merged page by page, in any order, against a plain walk over all records. Profiles are made up."""

import json
import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from helpers import assert_same_rows, spark_rows

from dropstat.plans.profile_history import merge_profiles, profile_versions, users_history, users_latest


def listings():
    """Six shards of pages, fetched at different times; players come back with old and new values."""
    rng = random.Random(8)
    shards = []
    for shard in range(6):
        pages = []
        for page in range(3):
            at = datetime(2026, 7, 1) + timedelta(hours=rng.randrange(4))
            records = [
                {"id": rng.randint(1, 5), "data": {"email": rng.choice(["a@example.com", "b@example.com", None]), "name": rng.choice([None, {"first": "Åsa"}])}}
                for _ in range(rng.randint(1, 4))
            ]
            pages.append((shard, page, records, at))
        shards.append([*pages, (shard, 3, [], at)])
    return shards


@pytest.mark.parametrize("order", [[[0, 1, 2, 3, 4, 5]], [[4], [1, 5], [0], [4], [3, 2], [1]]])
def test_history_does_not_depend_on_order(spark, scratch, order):
    shards = listings()
    table = profile_versions(spark, f"{scratch}/profiles")
    for batch in order:
        rows = [(shard, page, json.dumps(records), at) for i in batch for shard, page, records, at in shards[i]]
        merge_profiles(table, spark.createDataFrame(rows, "shard long, page int, body string, fetched_at timestamp"))
    seen = sorted(
        (r["id"], at, shard, page, slot, r["data"]["email"], (r["data"]["name"] or {}).get("first"))
        for pages in shards for shard, page, records, at in pages for slot, r in enumerate(records)
    )
    history, latest = [], []
    for player, records in groupby(seen, key=lambda record: record[0]):
        records = list(records)
        versions = [next(same) for _, same in groupby(records, key=lambda record: record[5:])]
        ends = [version[1] for version in versions[1:]] + [None]
        history += [(player, n, v[5], None, v[6], None, v[1], end) for n, (v, end) in enumerate(zip(versions, ends), 1)]
        last = records[-1]
        latest.append((player, last[5], None, last[6], None, last[1], len(records)))
    assert max(row[1] for row in history) > 3
    assert_same_rows(spark_rows(users_history(table)), history)
    assert_same_rows(spark_rows(users_latest(table)), latest)
