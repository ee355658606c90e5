"""Home-win probability: a logistic regression on game states, trained and scored with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstats.operators.features import LABEL
from courtstats.schemas import RATINGS

BASE_FEATURES = ["Seconds_Left", "Home_Score", "Away_Score", "Home_Margin"]
RATING_FEATURES = [f"{r}_Home" for r in RATINGS] + [f"{r}_Away" for r in RATINGS]
SCORED_COLUMNS = ["Year", "Gender", "Division", "Date", "Home_Team", "Away_Team", "Seconds_Left",
                  "Home_Margin", LABEL, "win_prob"]


def with_model_inputs(states: DataFrame) -> DataFrame:
    """``states`` with every feature present, and the model's input columns added."""
    cols = BASE_FEATURES + RATING_FEATURES
    return states.dropna(subset=[f"`{c}`" for c in cols]).select(
        "*", *[F.col(f"`{c}`").cast("double").alias(f"f_{i}") for i, c in enumerate(cols)],
        # A lead matters more as the clock runs down.
        (F.col("Home_Margin") / F.sqrt(F.greatest(F.col("Seconds_Left"), F.lit(0)) + 1.0)).alias("f_margin_rate"),
        ((F.col("NetRtg_Home") - F.col("NetRtg_Away")) * F.greatest(F.col("Seconds_Left"), F.lit(0)) / 2400.0)
        .alias("f_strength_time"),
    )


def home_win_chance(states: DataFrame, model: PipelineModel) -> DataFrame:
    """``states`` (features by their names) with ``win_prob``; those with a missing feature are left out."""
    return model.transform(with_model_inputs(states)).select(
        *[f"`{c}`" for c in states.columns], vector_to_array("probability")[1].alias("win_prob"))


def _feature_names(n: int) -> list[str]:
    return [f"f_{i}" for i in range(n)] + ["f_margin_rate", "f_strength_time"]


def fit_win_model(train: DataFrame, reg_param: float = 0.001) -> PipelineModel:
    """Fit the scaler and logistic regression on training rows of :func:`with_model_inputs` and ``label``."""
    names = _feature_names(len(BASE_FEATURES) + len(RATING_FEATURES))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100),
    ])
    return pipeline.fit(train)


def win_probability_model(features: DataFrame, test_year: str = "2019",
                          model_path: str | None = None) -> DataFrame:
    """Train on every season but ``test_year`` and score ``test_year``'s game states.

    ``features`` are win-feature rows built over all seasons. Rows with a missing feature are left
    out of both parts. When ``model_path`` is given the fitted model is saved there.
    """
    train = with_model_inputs(features.where(F.col("Year") != test_year)).withColumn("label", F.col(LABEL).cast("double"))
    model = fit_win_model(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return home_win_chance(features.where(F.col("Year") == test_year), model).select(*SCORED_COLUMNS)
