"""Models learned from the game logs with Spark MLlib and plain aggregates.

- ``first_player_win_model``: logistic regression on the opening moves and both players'
  records on earlier days; returns a probability for every game, with a seeded split
  into training and held-out games so the held-out rows measure accuracy honestly.
- ``first_game_return_model``: how likely a player is to come back within four weeks, from the
  first game alone.
- ``player_style_clusters``: k-means over each player's column usage and opening habits.
- ``next_move_model``: the most likely next column given the two previous columns of a game
  (a second-order Markov model counted with aggregates), scoring every move played and
  flagging moves the model finds unusual.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropstat.functions.columns import WIN, count_where, ratio
from dropstat.operators.outcomes import move_column_names
from dropstat.plans.activity import utc_day


def _dated_seats(moves: DataFrame, facts: DataFrame) -> DataFrame:
    """What the win model needs of each fact, with the UTC day on which the game began."""
    days = moves.groupBy("game_id").agg(utc_day(F.min("logged_at")).alias("day"))
    return facts.join(days, "game_id").select(
        "game_id", "player_id", "day", "player_order", (F.col("result") == WIN).alias("won"), "move_01", "move_02", "move_03"
    )


def _earlier_records(seats: DataFrame) -> DataFrame:
    """Per player and day on which they began a game: games and share of wins on earlier days. Sums
    are kept per player and day, so a player with very many games is no single large group."""
    won = F.coalesce(F.col("won"), F.lit(False)).cast("int")
    before = Window.partitionBy("player_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = (
        seats.groupBy("player_id", "day").agg(F.count(F.lit(1)).alias("g"), F.sum(won).alias("w"))
        .select("player_id", "day", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("g", "w")))
    )
    return past.select("player_id", "day", F.log1p("g").alias("games"), ((F.col("w") + 1) / (F.col("g") + 2)).alias("win_rate"))


def first_player_win_model(moves: DataFrame, facts: DataFrame, train_share: float = 0.8, seed: int = 7) -> DataFrame:
    """Per game with exactly one first and one second player: the label (first player won),
    the split it fell in and the model's probability that the first player wins."""
    # Fitting reads its rows several times, so they are computed once, and so are the facts behind them.
    seats = _dated_seats(moves, facts).checkpoint()
    per_game = seats.groupBy("game_id").agg(
        count_where(F.col("player_order") == 1).alias("n1"),
        count_where(F.col("player_order") == 2).alias("n2"),
        F.max("day").alias("day"),
        F.max(F.when(F.col("player_order") == 1, F.col("player_id"))).alias("first_id"),
        F.max(F.when(F.col("player_order") == 2, F.col("player_id"))).alias("second_id"),
        F.max(F.when(F.col("player_order") == 1, F.col("won").cast("double"))).alias("label"),
        F.max(F.when(F.col("player_order") == 1, F.col("move_01"))).alias("m1"),
        F.max(F.when(F.col("player_order") == 2, F.col("move_02"))).alias("m2"),
        F.max(F.when(F.col("player_order") == 1, F.col("move_03"))).alias("m3"),
    ).where((F.col("n1") == 1) & (F.col("n2") == 1)).drop("n1", "n2")
    record = _earlier_records(seats)
    first = record.select(
        F.col("player_id").alias("first_id"), "day", F.col("games").alias("f_games"), F.col("win_rate").alias("f_rate")
    )
    second = record.select(
        F.col("player_id").alias("second_id"), "day", F.col("games").alias("s_games"), F.col("win_rate").alias("s_rate")
    )
    rows = per_game.join(first, ["first_id", "day"]).join(second, ["second_id", "day"]).drop("day").checkpoint()
    for m in ("m1", "m2", "m3"):
        # Columns outside 1..4 and missing moves share one "other" category, 0.
        rows = rows.withColumn(m, F.when(F.col(m).between(1, 4), F.col(m)).otherwise(0).cast("double"))
    rows = rows.withColumn(
        "split",
        F.when(F.pmod(F.xxhash64("game_id", F.lit(seed)), F.lit(1000)) < int(train_share * 1000), "train")
        .otherwise("held_out"),
    )
    encoder = OneHotEncoder(inputCols=["m1", "m2", "m3"], outputCols=["m1v", "m2v", "m3v"], dropLast=False)
    assembler = VectorAssembler(
        inputCols=["m1v", "m2v", "m3v", "f_games", "f_rate", "s_games", "s_rate"], outputCol="raw"
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    model = Pipeline(
        stages=[encoder, assembler, scaler, LogisticRegression(maxIter=50, regParam=0.01)]
    ).fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    return scored.select(
        "game_id",
        F.col("first_id").alias("first_player_id"),
        F.col("second_id").alias("second_player_id"),
        "label",
        "split",
        vector_to_array("probability")[1].alias("p_first_player_wins"),
    )


def _first_games(moves: DataFrame, within_days: int) -> DataFrame:
    """Per player: the first game (``start``, ``won``, ``own_moves``) and whether another one starts
    within ``within_days``. Games are summed up per day first, so a very active player is a few rows."""
    seats = moves.where("game_id is not null").groupBy("game_id", "player_id").agg(
        F.min("logged_at").alias("start"), F.coalesce(F.max((F.col("result") == WIN).cast("int")), F.lit(0)).alias("won"), F.count("*").alias("own_moves")
    )
    seats = seats.withColumn("start", F.min("start").over(Window.partitionBy("game_id"))).where("player_id is not null")
    days = seats.groupBy("player_id", utc_day("start").alias("day")).agg(
        F.count("*").alias("games"), F.min(F.struct("start", "game_id", "won", "own_moves")).alias("first")
    )
    by_day = Window.partitionBy("player_id").orderBy("day")
    soon = F.unix_micros(F.lead("first.start").over(by_day)) <= F.unix_micros("first.start") + within_days * 86_400_000_000
    first = days.select("player_id", "first.*", F.row_number().over(by_day).alias("place"), ((F.col("games") > 1) | F.coalesce(soon, F.lit(False))).alias("returned"))
    return first.where("place = 1").drop("place", "game_id")


def first_game_return_model(moves: DataFrame, within_days: int = 28) -> DataFrame:
    """Per player: whether they played again within ``within_days`` of their first game, and the
    probability of it that their first game suggests.

    ``returned`` is null where the log ends too early to tell. Players whose id divides by 5 are held
    out. The model sees when the first game took place (players who join late tend to play less), how
    long it was and whether the player won. With no player, or players of one kind only, to learn from,
    everyone gets the same smoothed share."""
    begin, end = (moves.select(f(F.unix_micros("logged_at"))).scalar() for f in (F.min, F.max))
    at = F.unix_micros("start")
    day = (at - begin) / F.lit(86_400_000_000.0)
    rows = _first_games(moves, within_days).select(
        "player_id", F.col("start").alias("first_game_at"), F.when(at + within_days * 86_400_000_000 <= end, F.col("returned")).alias("returned"),
        (F.col("player_id") % 5 == 0).alias("held_out"), day.alias("day"), F.log1p(day).alias("log_day"), "won", F.col("own_moves").cast("double").alias("own_moves"),
    ).checkpoint()
    known = rows.where("not held_out and returned is not null").withColumn("label", F.col("returned").cast("double"))
    n, again = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    columns = ["player_id", "first_game_at", "returned", "held_out"]
    if again in (0, n):
        return rows.select(*columns, F.lit((again + 1) / (n + 2)).alias("return_probability"))
    inputs = VectorAssembler(inputCols=["day", "log_day", "won", "own_moves"], outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.001).fit(inputs.transform(known))
    return model.transform(inputs.transform(rows)).select(*columns, vector_to_array("probability")[1].alias("return_probability"))


def player_style_features(moves: DataFrame, facts: DataFrame) -> DataFrame:
    """Per player: share of their moves in each column and of their openings in each column."""
    plays = moves.where(F.col("player_id").isNotNull() & F.col("move_column").between(1, 4))
    usage = plays.groupBy("player_id").agg(
        *[ratio(count_where(F.col("move_column") == c), F.count(F.lit(1))).alias(f"use_{c}") for c in range(1, 5)]
    )
    opens = facts.where((F.col("player_order") == 1) & F.col("move_01").between(1, 4)).groupBy("player_id").agg(
        *[ratio(count_where(F.col("move_01") == c), F.count(F.lit(1))).alias(f"open_{c}") for c in range(1, 5)]
    )
    return usage.join(opens, "player_id", "left").na.fill(0.0)


def player_style_clusters(moves: DataFrame, facts: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Each player's playing style: a k-means cluster over column usage and openings, with
    the distance to its cluster centre."""
    feats = player_style_features(moves, facts)
    names = [f"use_{c}" for c in range(1, 5)] + [f"open_{c}" for c in range(1, 5)]
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=50).fit(vec)
    centres = model.clusterCenters()
    out = model.transform(vec)
    centre_cols = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    feat = vector_to_array("features")
    dist = F.sqrt(
        F.aggregate(
            F.sequence(F.lit(0), F.lit(len(names) - 1)),
            F.lit(0.0),
            lambda acc, i: acc + F.pow(feat[i] - centre_cols[F.col("prediction")][i], 2),
        )
    )
    return out.select("player_id", F.col("prediction").alias("style"), *names, dist.alias("distance"))


def next_move_model(moves: DataFrame, unusual_below: float = 0.1) -> DataFrame:
    """Scores every move of every game against the two moves before it: the most likely
    next column in that context, the model's probability of the move actually played and
    whether it is unusual (below ``unusual_below``)."""
    from dropstat.plans.games import game_board_sequence

    board = game_board_sequence(moves)
    names = move_column_names()
    pairs = ", ".join(f"{i}, {n}" for i, n in enumerate(names, start=1))
    long = board.select("game_id", F.expr(f"stack({len(names)}, {pairs}) AS (move_number, move_column)"))
    seq = Window.partitionBy("game_id").orderBy("move_number")
    ctx = long.select(
        "game_id", "move_number", "move_column",
        F.coalesce(F.lag("move_column", 2).over(seq), F.lit(0)).alias("prev2"),
        F.coalesce(F.lag("move_column", 1).over(seq), F.lit(0)).alias("prev1"),
    ).where(F.col("move_column").isNotNull())
    counts = ctx.groupBy("prev2", "prev1", "move_column").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("prev2", "prev1").agg(
        F.sum("n").alias("context_n"),
        F.max(F.struct(F.col("n"), (-F.col("move_column")).alias("neg"))).alias("best"),
    )
    model = counts.join(totals, ["prev2", "prev1"]).select(
        "prev2", "prev1", "move_column",
        ratio(F.col("n"), F.col("context_n")).alias("p"),
        (-F.col("best.neg")).alias("suggested_column"),
    )
    scored = ctx.join(model, ["prev2", "prev1", "move_column"])
    return scored.select(
        "game_id", "move_number", "move_column", "prev2", "prev1", "suggested_column",
        F.col("p").alias("p_played"), (F.col("p") < unusual_below).alias("unusual"),
    )
