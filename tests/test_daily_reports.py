"""The reports of every day against the reports over the moves left on that day. All games and profiles are made up."""
from test_daily_facts import RETRACTIONS, left

from dropstat.operators.outcomes import user_game_info
from dropstat.plans.daily_facts import catch_up, fact_history
from dropstat.plans.daily_reports import publish, report_days
from dropstat.sources.moves import MOVE_LOG_SCHEMA


def test_nothing_to_report(spark, scratch):
    log, notices = spark.createDataFrame([], MOVE_LOG_SCHEMA), spark.createDataFrame([], RETRACTIONS)
    users = spark.createDataFrame([], "id long, email string, nat string")
    assert publish(report_days(spark, f"{scratch}/reports"), fact_history(spark, f"{scratch}/facts"), users, log, notices).isEmpty()
