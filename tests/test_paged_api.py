"""Fetching a paged listing through file:// URLs, so no server is needed. Records are made up."""

import json
import os

import pytest

from dropstat.sources.paged_api import fetch_listing
from dropstat.sources.profiles import profile_records


def write_pages(folder, shard, bodies):
    os.makedirs(os.path.join(folder, f"s{shard}"), exist_ok=True)
    for page, body in bodies.items():
        text = body if isinstance(body, str) else json.dumps([{"id": i, "data": {"email": f"{i}@x"}} for i in body])
        with open(os.path.join(folder, f"s{shard}", f"p{page}.json"), "w", encoding="utf-8") as fh:
            fh.write(text)


def url(folder):
    return "file://" + folder + "/s{shard}/p{page}.json"


def ids(df):
    return sorted(r.id for r in profile_records(df).collect())


def test_pages_up_to_first_empty_one(spark, scratch):
    write_pages(scratch, 0, {0: [1, 2], 1: [3], 2: "[]", 3: [9]})
    write_pages(scratch, 1, {0: [4], 1: [4], 2: "[ ]\n"})
    pages = fetch_listing(spark, url(scratch), [0, 1], os.path.join(scratch, "store"), wave_pages=2)
    assert ids(pages) == [1, 2, 3, 4, 4]


def test_empty_listing(spark, scratch):
    write_pages(scratch, 0, {0: "[]"})
    pages = fetch_listing(spark, url(scratch), [0], os.path.join(scratch, "store"))
    assert profile_records(pages).count() == 0


def test_missing_page_fails_naming_it(spark, scratch):
    write_pages(scratch, 0, {0: [1], 2: "[]"})
    with pytest.raises(RuntimeError, match="shard 0 failed at page 1"):
        fetch_listing(spark, url(scratch), [0], os.path.join(scratch, "store"), retries=0)


def test_no_end_marker_before_cap_fails(spark, scratch):
    write_pages(scratch, 0, {p: [p] for p in range(6)})
    with pytest.raises(RuntimeError, match="no end marker"):
        fetch_listing(spark, url(scratch), [0], os.path.join(scratch, "store"), wave_pages=2, max_pages=4, retries=0)


def test_load_can_run_again_after_a_page_is_repaired(spark, scratch):
    store = os.path.join(scratch, "store")
    write_pages(scratch, 0, {0: [1], 2: "[]"})
    with pytest.raises(RuntimeError, match="shard 0 failed at page 1"):
        fetch_listing(spark, url(scratch), [0], store, retries=0)
    write_pages(scratch, 0, {1: [2]})
    for _ in range(2):
        assert ids(fetch_listing(spark, url(scratch), [0], store, retries=0)) == [1, 2]


def test_unparseable_page_fails_naming_it(spark, scratch):
    write_pages(scratch, 4, {0: [1], 1: '[{"id": 2, "data": {', 2: [3], 3: "[]"})  # cut off on purpose
    pages = fetch_listing(spark, url(scratch), [4], os.path.join(scratch, "store"))
    with pytest.raises(Exception, match="shard 4 is unusable: page 1"):
        ids(pages)
