"""Forecasts of games before tip-off, learned in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtstats.functions.dates import game_date
from courtstats.operators.master import GAME

STEADY_GAMES = 5  # a team's mean margin is drawn to 0 as if it had played so many even games more
PRIOR_GAMES = 50  # so many games without any lesson stand before the first
PRIOR_SPREAD = 10_000 ** 2  # variance of the difference of ratings in them, in thousandths of a point
FORECAST_COLUMNS = [*GAME, "a_win_prob", "a_won"]


def pregame_forecast(games: DataFrame) -> DataFrame:
    """The chance that ``team_a`` wins, for every decided game of :func:`master.game_master`.

    A team's rating is its mean margin over earlier days of the season, drawn towards 0. How much home court and a
    difference of ratings are worth is learned from all games of that gender on earlier days, of any season, by
    comparing the games that home teams won with those they lost. No window reaches the game's own day, so
    results of the same or a later day can't change a forecast. Sums are of whole numbers, so reruns agree exactly.
    Games without a readable date teach nothing, and get the forecast of a game before the first day.
    """
    decided = games.where("a_points <> b_points").select(*GAME, "home_team", F.unix_date(game_date(F.col("Date"))).alias(
        "day"), (F.col("a_points") - F.col("b_points")).alias("margin"))
    played = decided.select(*GAME, "home_team", "day", "margin", F.explode(F.array(
        F.struct(F.lit(True).alias("is_a"), F.col("team_a").alias("team"), F.col("margin").alias("own")),
        F.struct(F.lit(False).alias("is_a"), F.col("team_b").alias("team"), (-F.col("margin")).alias("own")))).alias("s"))
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    season = earlier("Gender", "Year", "s.team")
    rating = F.when(F.col("day").isNotNull(), F.floor(
        1000 * F.sum("s.own").over(season) / (F.count("s.own").over(season) + STEADY_GAMES)))
    of_side = lambda is_a: F.sum(F.when(F.col("s.is_a") == is_a, F.col("rating")))
    rated = played.withColumn("rating", F.coalesce(rating, F.lit(0))).groupBy(*GAME, "home_team", "day", "margin").agg(
        (of_side(True) - of_side(False)).alias("gap"))

    # From the home team's view, where there is one.
    sign = F.when(F.col("home_team") == F.col("team_a"), 1).when(F.col("home_team") == F.col("team_b"), -1)
    home_won, home_gap = sign * F.col("margin") > 0, sign * F.col("gap")
    days = rated.where(F.col("day").isNotNull()).groupBy("Gender", "day").agg(
        F.count_if(home_won).alias("won"), F.count_if(~home_won).alias("lost"),
        F.sum(F.when(home_won, home_gap)).alias("gap_won"), F.sum(F.when(~home_won, home_gap)).alias("gap_lost"),
        F.sum(home_gap * home_gap).alias("squares"))
    before = lambda c: F.coalesce(F.sum(c).over(earlier("Gender")), F.lit(0))  # a row a day
    known = days.select("Gender", "day", *[before(c).alias(c) for c in days.columns[2:]])
    won, lost = F.col("won") + PRIOR_GAMES / 2, F.col("lost") + PRIOR_GAMES / 2
    mean_won, mean_lost = F.col("gap_won") / won, F.col("gap_lost") / lost
    spread = (F.col("squares") + PRIOR_GAMES * PRIOR_SPREAD) / (won + lost)
    worth = (mean_won - mean_lost) / spread
    learned = known.select("Gender", "day", worth.alias("worth"),
                           (F.log(won / lost) - worth * (mean_won + mean_lost) / 2).alias("home"))

    odds = F.coalesce(F.col("home") * F.coalesce(sign, F.lit(0)) + F.col("worth") * F.col("gap"), F.lit(0.0))
    chance = 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(30.0)), F.lit(-30.0))))
    return rated.join(learned, ["Gender", "day"], "left").select(
        *GAME, chance.alias("a_win_prob"), (F.col("margin") > 0).alias("a_won"))
