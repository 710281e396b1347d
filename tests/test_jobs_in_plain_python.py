"""Jobs whose results are estimates, joins with profiles, exports or reruns, compared with plain
Python over the same rows."""

from collections import Counter, defaultdict

import duckdb
import pytest

from dropstat import jobs
from dropstat.operators import outcomes
from dropstat.plans.pipelines import read_export
from helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def moves(spark, folder) -> list:
    return jobs.moves_of(spark, folder).collect()


def test_players_and_profiles_without_each_other(spark, folder, moves):
    profiles = Counter(r.id for r in jobs.profile_records(spark, folder).select("id").collect())
    rows, games = Counter(), defaultdict(set)
    for move in moves:
        if move.player_id is not None:
            rows[move.player_id] += 1
            games[move.player_id] |= {move.game_id} - {None}
    expected = [(player, len(games[player]), n) for player, n in rows.items() if player not in profiles]
    assert_same_rows(spark_rows(jobs.players_without_profile(spark, folder)), expected)
    expected = [(profile, n) for profile, n in profiles.items() if profile is not None and profile not in rows]
    assert_same_rows(spark_rows(jobs.profiles_without_games(spark, folder)), expected)


def test_outcomes_by_nationality(spark, folder):
    results = defaultdict(list)
    for fact in jobs.facts_of(spark, folder).select("player_id", "result").collect():
        results[fact.player_id].append(fact.result)
    played = defaultdict(list)
    for user in jobs.users_of(spark, folder).where("id is not null").select("id", "nat").collect():
        if user.id in results:
            played[user.nat] += results[user.id]
    expected = [(nat, len(r), *(r.count(x) for x in ("win", "lose", "draw")), r.count("win") / len(r)) for nat, r in played.items()]
    assert_same_rows(spark_rows(jobs.nationality_outcomes(spark, folder)), expected)


def test_completed_games(spark, folder, moves):
    games = defaultdict(list)
    for move in moves:
        if move.game_id is not None:
            games[move.game_id].append(move)
    expected = [
        (game, min(m.logged_at for m in rows), min(m.logged_at for m in rows if m.result is not None), len({m.move_number for m in rows} - {None}))
        for game, rows in games.items()
        if any(m.result is not None for m in rows)
    ]
    assert_same_rows(spark_rows(jobs.completed_games_stream(spark, folder)), expected)


def test_estimated_players_of_each_day(spark, folder, moves):
    days = defaultdict(list)
    for move in moves:
        days[move.logged_at.date()].append(move)
    found = jobs.approx_daily_active_players(spark, folder).collect()
    assert {r.day: r.moves for r in found} == {day: len(rows) for day, rows in days.items()} and len(found) == len(days)
    for row in found:
        assert row.players_estimate == pytest.approx(len({m.player_id for m in days[row.day]} - {None}), rel=0.05)
        assert row.games_estimate == pytest.approx(len({m.game_id for m in days[row.day]} - {None}), rel=0.05)


def test_players_with_a_hundredth_of_all_moves(spark, folder, moves):
    rows = Counter(m.player_id for m in moves if m.player_id is not None)
    total = sum(rows.values())
    found = {r.player_id: r.moves_estimate for r in jobs.approx_heavy_players(spark, folder).collect()}
    assert {p for p, n in rows.items() if n >= total / 100} <= set(found)
    assert all(rows[p] >= 0.009 * total and rows[p] <= n <= rows[p] + total / 1000 for p, n in found.items())


def test_estimated_answer_times(spark, folder, moves):
    latest, gaps = {}, defaultdict(list)
    for move in moves:
        at = move.game_id, move.move_number
        latest[at] = max(latest.get(at, move.logged_at), move.logged_at)
    for move in set(moves):
        if None not in (move.game_id, move.player_id, move.move_number) and (move.game_id, move.move_number - 1) in latest:
            gaps[move.player_id].append((move.logged_at - latest[move.game_id, move.move_number - 1]).total_seconds())
    found = jobs.approx_think_time_quantiles(spark, folder).collect()
    assert {r.player_id: r.answers for r in found} == {player: len(times) for player, times in gaps.items()}
    for row in found:
        times = sorted(gaps[row.player_id])
        slack = max(1, row.answers / 100)
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            near = [t for rank, t in enumerate(times, 1) if abs(rank - share * row.answers) <= slack]
            assert any(value == pytest.approx(t, abs=1e-6) for t in near), (row, share)


def test_facts_of_landed_lines(spark, folder):
    move_log = jobs.move_csv_parse(spark, folder).toArrow()
    with duckdb.connect() as connection:
        connection.register("move_log", move_log)
        expected = connection.execute(outcomes.USER_GAME_INFO_SQL)
        names, rows = [column[0] for column in expected.description], expected.fetchall()
    assert_same_rows(spark_rows(jobs.user_game_info_from_csv(spark, folder).select(names)), rows)


def test_users_after_a_stopped_load(spark, folder):
    expected = jobs.users_of(spark, folder).select("id", "email", "nat", "name_first", "name_last")
    assert_same_rows(spark_rows(jobs.users_table_restart(spark, folder)), spark_rows(expected))


def test_exported_reports_hold_what_the_reports_return(spark, folder):
    names = ["opening_outcomes", "games_by_nationality", "single_game_players"]
    reports = {name: getattr(jobs, name)(spark, folder) for name in names}
    expected = {name: (spark_rows(report), ",".join(report.columns)) for name, report in reports.items()}
    listed = jobs.reports_to_csv(spark, folder).collect()
    assert sorted(r.report for r in listed) == sorted(names)
    for row in listed:
        rows, header = expected[row.report]
        assert (row.data_rows, row.header_fields) == (len(rows), header)
        assert_same_rows(spark_rows(read_export(spark, jobs.export_root(spark, folder), row.report, reports[row.report])), rows)
    refreshed = {r.report: r.data_rows for r in jobs.refresh_all(spark, folder).collect()}
    assert refreshed == {**{name: len(rows) for name, (rows, _) in expected.items()}, "users_export": jobs.users_of(spark, folder).count()}
