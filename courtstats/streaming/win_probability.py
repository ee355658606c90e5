"""Live chances of a home win, from a saved model and the last known state of every game."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtstats.functions.clock import seconds_left, strict_score_parts
from courtstats.functions.paths import path_columns, with_path_fields
from courtstats.operators.features import side_ratings
from courtstats.operators.model import home_win_chance
from courtstats.schemas import GAME_KEY
from courtstats.streaming.sources import read_batches, start_batches, write_batch

STATE = ["line_no", "Seconds_Left", "Home_Score", "Away_Score"]
CHANCE_COLUMNS = [*GAME_KEY, "Home_Team", "Away_Team", *STATE, "win_prob"]


def start_win_probability(play_stream: DataFrame, model: PipelineModel, home_away: DataFrame, season_stats: DataFrame,
                          year: str, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Emit the chance of a home win for every game copy of ``year`` whose lines have changed (update mode).

    Spark keeps one state a file: its latest arrival, and the last line with a readable score and clock of the
    latest delivery that has one. ``model`` is applied as it was saved. ``home_away`` names the teams, and
    ``season_stats`` has their ratings.
    """
    away, home = strict_score_parts(F.col("Score"))
    clock = seconds_left(F.col("Period"), F.col("TimeLeft"))
    known = away.isNotNull() & home.isNotNull() & clock.isNotNull()
    states = play_stream.where(path_columns(F.col("source_file"))["Year"] == year).groupBy("source_file").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.max(F.when(known, F.struct("arrived_at", "line_no", clock.alias("Seconds_Left"), home.alias("Home_Score"),
                                     away.alias("Away_Score")))).alias("last"))
    season = F.col("Year") == year
    teams = home_away.where(season).join(
        side_ratings(season_stats.where(season), "Home"), ["Gender", "Division", "Year", "Home_Team"]).join(
        side_ratings(season_stats.where(season), "Away"), ["Gender", "Division", "Year", "Away_Team"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = with_path_fields(batch, folder_date_as="Date").select(
            "source_file", *GAME_KEY, (F.col("last.arrived_at") == F.col("arrived_at")).alias("current"),
            *[F.col(f"last.{c}").alias(c) for c in STATE], (F.col("last.Home_Score") - F.col("last.Away_Score")).alias(
                "Home_Margin"))
        changed.persist()
        scored = home_win_chance(changed.where("current").join(teams, GAME_KEY), model).select("source_file", *CHANCE_COLUMNS)
        gone = changed.where("current IS NOT TRUE").select("source_file", *GAME_KEY)  # no known state any more
        write_batch(scored.unionByName(gone, allowMissingColumns=True), f"{out}/rows", batch_id)
        changed.unpersist()

    return start_batches(states, handle, checkpoint, output_mode="update", **trigger)


def win_probability_result(spark: SparkSession, out: str) -> DataFrame:
    """The last emitted chance of every game copy that has one."""
    newest = F.max("batch_id").over(Window.partitionBy("source_file"))
    return read_batches(spark, f"{out}/rows").withColumn("_newest", newest).where(
        (F.col("batch_id") == F.col("_newest")) & F.col("win_prob").isNotNull()).select(*CHANCE_COLUMNS)
