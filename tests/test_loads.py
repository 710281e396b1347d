"""Loads from real files into stored tables, and reports from these tables. Files and records are made up."""

import json
import os

import pytest
from helpers import assert_same_rows, spark_rows

from dropstat.operators.outcomes import user_game_info
from dropstat.plans.pipelines import FACTS, USERS, load_games, load_landed_games, load_listing, load_users, report_frames, stored_reports
from dropstat.plans.profiles import users_table
from dropstat.sources.csv_lines import parse_move_lines, read_landed_records
from dropstat.sources.store import TableStore

HEADER = "game_id,player_id,move_number,column,result"
CSV_FILES = {
    "dt=2026-01-01/a b+c.csv": [HEADER, "g1,1,1,2,", "g1,2,2,3,win", "", HEADER, "g1,2,2,3,win", 'g2,x,1,"4",', "g1,1"],
    "dt=2026-01-01/only.csv": [HEADER.upper()],
    "dt=2026-01-02/ü.csv": [HEADER.upper(), HEADER, "g1,7,1,1,", ",7,1,1,", "#ERR " + "x" * 20_000],
    "empty.csv": [],
}


def write_files(folder, files):
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join(lines))


def test_landed_files(spark, scratch):
    write_files(f"{scratch}/landing", CSV_FILES)
    store = TableStore(spark, f"{scratch}/tables")
    got = load_landed_games(store, f"{scratch}/landing")
    assert sorted(map(tuple, got.collect())) == [
        ("dt=2026-01-01/a b+c.csv", 5, 2, 2, 2), ("dt=2026-01-01/only.csv", 0, 0, 0, 0), ("dt=2026-01-02/ü.csv", 4, 3, 3, 1),
    ]
    lines = [(name, i, line) for name, rows in CSV_FILES.items() for i, line in enumerate(rows, 1)]
    expected = user_game_info(parse_move_lines(spark.createDataFrame(lines, "file_name string, line_number long, line string")))
    assert_same_rows(spark_rows(store.read(FACTS)), spark_rows(expected))


def test_file_larger_than_a_split(spark, scratch):
    write_files(scratch, {"long.csv": [HEADER, *(f"g{i},1,1,1," for i in range(5000)), HEADER, "last,1,1,1,"]})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        records = read_landed_records(spark, scratch)
        assert records.rdd.getNumPartitions() > 1 and records.count() == 5001
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_failed_load_changes_nothing(spark, scratch):
    write_files(f"{scratch}/landing", CSV_FILES)
    store = TableStore(spark, f"{scratch}/tables")
    load_landed_games(store, f"{scratch}/landing")
    before = spark_rows(store.read(FACTS))
    with open(f"{scratch}/landing/broken.csv.gz", "wb") as file:
        file.write(b"not really compressed")
    with pytest.raises(Exception, match="broken|gzip|GZIP"):
        load_landed_games(store, f"{scratch}/landing")
    assert_same_rows(spark_rows(store.read(FACTS)), before)


def record(i, nat="FI", **more):
    return {"id": i, "data": {"email": f"p{i}@example.com", "nat": nat, **more}}


PAGES = {
    (0, 0): [record(1, languages=["fi", "en"], devices=[{"kind": "phone"}, {"kind": "tv"}, {}]), record(2, languages=[])],
    (0, 1): [record(1), record(3, None)], (0, 2): [], (0, 3): [record(9)], (1, 0): [],
}


def write_pages(folder, pages):
    write_files(folder, {f"{shard}/{page}.json": [body if isinstance(body, str) else json.dumps(body)] for (shard, page), body in pages.items()})
    return f"file://{folder}/{{shard}}/{{page}}.json"


def test_listing_becomes_users(spark, scratch):
    url = write_pages(f"{scratch}/listing", PAGES)
    store = TableStore(spark, f"{scratch}/tables")
    for _ in range(2):
        assert sorted(map(tuple, load_listing(store, url, [1, 0]).collect())) == [(0, 2, 4, 3, 9), (1, 0, 0, 0, 0)]
        assert store.read(USERS).count() == 9
    before = spark_rows(store.read(USERS))
    for broken, named in (((0, 1), "page 1"), ((0, 0), "page 0")):
        other = write_pages(f"{scratch}/cut{broken[1]}", {place: body for place, body in PAGES.items() if place != broken} | ({(0, 0): '[{"id": 1'} if broken == (0, 0) else {}))
        with pytest.raises(Exception, match=f"shard 0.*{named}"):
            load_listing(store, other, [0, 1])
    with pytest.raises(Exception, match="shard 2"):
        load_listing(store, write_pages(f"{scratch}/endless", {(2, 0): [record(5)]}), [2])
    assert_same_rows(spark_rows(store.read(USERS)), before)


def test_reports_from_another_session(spark, scratch):
    moves = [("a", 1, 1, 2, None), ("a", 2, 2, 1, "win"), ("b", 1, 1, None, None), ("b", 3, 2, 1, "draw"), ("c", 1, 1, 2, "win"), ("c", 4, 2, 2, None)]
    log = spark.createDataFrame(moves, "game_id string, player_id int, move_number int, move_column int, result string")
    bodies = [(0, 0, json.dumps([record(1), record(2), record(3, None), record(3, None)])), (0, 1, "[]")]
    pages = spark.createDataFrame(bodies, "shard long, page int, body string").selectExpr("*", "timestamp'2026-07-01' as fetched_at")
    store = TableStore(spark, f"{scratch}/tables")
    load_users(store, pages)
    load_games(store, log)
    got = spark_rows(stored_reports(TableStore(spark.newSession(), f"{scratch}/tables"), f"{scratch}/out"))
    openings, nations, single = (df.collect() for df, _ in report_frames(users_table(pages), user_game_info(log)).values())
    item = lambda value: None if value is None else str(value)
    expected = [(1, item(row.first_game_move), name, row[name]) for row in openings for name in row.asDict() if name.startswith("games")]
    expected += [(2, row.nat, "games_played", row.games_played) for row in nations]
    results = [row.result for row in single]
    expected += [(3, result, "games_played", results.count(result)) for result in set(results)]
    assert_same_rows(got, expected)
    assert (3, "draw", "games_played", 2) in got and (2, None, "games_played", 2) in got
