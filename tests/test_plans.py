"""Plan shapes that matter at scale: pushed filters and pruned columns at the scan, no
Python on the hot paths, and the fact table built with exactly two shuffles."""

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from dropstat import jobs
from dropstat.operators.outcomes import user_game_info
from dropstat.plans.games import game_summary


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_fact_table_has_two_exchanges_and_no_python(spark, data_dir):
    text = plan_text(jobs.facts_of(spark, f"{data_dir}/sf0.001"))
    assert text.count("Arguments: hashpartitioning") == 2
    assert "Arguments: hashpartitioning(game_id" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "ReadSchema: struct<game_id:string,player_id:int,move_number:int,move_column:int,result:string>" in text


def test_reports_stay_in_the_jvm(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in ("games_by_nationality", "single_game_players", "player_sessions", "think_time_stats"):
        text = plan_text(getattr(jobs, name)(spark, folder))
        assert "PythonUDF" not in text and "EvalPython" not in text, name


def test_game_summary_keeps_no_row_for_every_move(spark):
    """Distinct values travel as rows of their own; moves 0 to 63 add none. The game is made up."""
    numbers = [0, 1, 1, 2, 63, 64, 64, -1, None]
    rows = [("g", 1, number, 1, "win" if number == 2 else None) for number in numbers]
    moves = spark.createDataFrame(rows, "game_id string, player_id int, move_number int, move_column int, result string")
    summary = game_summary(moves.withColumn("logged_at", F.lit("2026-01-01").cast("timestamp")))
    found = summary.first()
    assert (found.moves, found.winner_id, found.rows) == (6, 1, 9)
    keys = [line for line in plan_text(summary).splitlines() if line.startswith("Keys")]
    assert not any("move_number#" in key for key in keys)
