"""Profile jobs on the real pages compared with a plain-Python reading of the same pages."""

import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from dropstat import jobs

EMPTY = re.compile(r"^[ \t\n\r]*\[[ \t\n\r]*\][ \t\n\r]*$")


def python_records(folder):
    table = pq.read_table(f"{folder}/profile_pages.parquet").to_pylist()
    by_shard = defaultdict(dict)
    for row in table:
        by_shard[row["shard"]][row["page"]] = row
    out = []
    for shard, pages in by_shard.items():
        end = min(p for p, r in pages.items() if EMPTY.match(r["body"]))
        for page in range(end):
            row = pages[page]
            for slot, rec in enumerate(json.loads(row["body"])):
                out.append((shard, page, slot, rec, row["fetched_at"]))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_records(spark, folder):
    recs = python_records(folder)
    want = Counter(
        (s, p, sl, r.get("id"), (r.get("data") or {}).get("email"), (r.get("data") or {}).get("nat"))
        for s, p, sl, r, _ in recs
    )
    got = Counter(tuple(r) for r in jobs.profile_records(spark, folder).collect())
    assert got == want


def test_users_table_row_count(spark, folder):
    def n(values):
        return max(1, len(values or []))

    want = sum(n(r["data"].get("languages")) * n(r["data"].get("devices")) for *_, r, _ in python_records(folder))
    assert jobs.users_table(spark, folder).count() == want


def test_languages_devices_and_nationalities(spark, folder):
    recs = [r for *_, r, _ in python_records(folder)]
    langs = set()
    for r in recs:
        values = r["data"].get("languages") or [None]
        langs |= {(r["id"], v) for v in values}
    got = {tuple(x) for x in jobs.profile_languages(spark, folder).collect()}
    assert got == langs

    mentions, players = Counter(), defaultdict(set)
    for r in recs:
        for d in r["data"].get("devices") or []:
            key = (d.get("kind"), d.get("os"))
            mentions[key] += 1
            players[key].add(r["id"])
    got = {(x.kind, x.os): (x.players, x.mentions) for x in jobs.device_mix(spark, folder).collect()}
    assert got == {k: (len(players[k]), mentions[k]) for k in mentions}

    nat_ids, nat_recs = defaultdict(set), Counter()
    for r in recs:
        nat = r["data"].get("nat")
        nat_ids[nat].add(r["id"])
        nat_recs[nat] += 1
    got = {x.nat: (x.players, x.records) for x in jobs.players_per_nationality(spark, folder).collect()}
    assert got == {k: (len(v), nat_recs[k]) for k, v in nat_ids.items()}


def test_shared_emails(spark, folder):
    holders = defaultdict(set)
    for *_, r, _ in python_records(folder):
        email = r["data"].get("email")
        if email is not None:
            holders[email.strip().lower()].add(r["id"])
    want = {e: sorted(ids) for e, ids in holders.items() if len(ids) > 1}
    got = {x.email_normal: list(x.ids) for x in jobs.shared_emails(spark, folder).collect()}
    assert got == want


def test_latest_profiles(spark, folder):
    best, versions = {}, Counter()
    for shard, page, slot, r, fetched in python_records(folder):
        versions[r["id"]] += 1
        key = (fetched, shard, page, slot)
        if r["id"] not in best or key > best[r["id"]][0]:
            best[r["id"]] = (key, r["data"].get("email"))
    got = {x.id: (x.email, x.versions) for x in jobs.users_latest(spark, folder).collect()}
    assert got == {i: (best[i][1], versions[i]) for i in best}


def test_users_export_round_trips_every_row(spark, folder):
    exported = jobs.users_export(spark, folder)
    built = jobs.users_of(spark, folder).select(*exported.columns)
    assert Counter(map(tuple, exported.collect())) == Counter(map(tuple, built.collect()))
