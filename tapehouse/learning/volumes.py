"""Forecast each symbol's next daily volume."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.analytics.price_series import symbol_date_window
from tapehouse.learning.fitting import clip, feature_vector, fit_regression
from tapehouse.sources.scratch import materialize

HISTORY_BARS = 20

_OUTPUT_COLUMNS = ("symbol", "price_date", "volume", "previous_volume")


def forecast_volumes(prices: DataFrame, train_before: date) -> DataFrame:
    """Fit an autoregression on the bars before ``train_before``, and forecast each later bar."""
    examples = materialize(build_volume_examples(prices))
    test_df = examples.filter(F.col("price_date") >= train_before)
    return score_bars(train_volume_model(examples, train_before), test_df)


def build_volume_examples(prices: DataFrame) -> DataFrame:
    """Build lagged ``features`` for each bar with at least ``HISTORY_BARS`` preceding bars.

    Only bars with positive volume are used. Log volumes are centred on ``level``, their trailing
    mean, so that a single model fits symbols with different volume scales.
    """
    window = symbol_date_window()
    trailing_mean = F.avg("log_volume").over(window.rowsBetween(-HISTORY_BARS, -1))
    features = {
        "last_bar": F.lag("log_volume").over(window) - trailing_mean,
        "bar_before": F.lag("log_volume", 2).over(window) - trailing_mean,
        "last_week": F.avg("log_volume").over(window.rowsBetween(-5, -1))
        - trailing_mean,
        "last_move": F.lag("move").over(window),
    }
    abs_log_return = clip(F.abs(F.ln("close_price") - F.ln("open_price")), 0.2)
    return (
        prices.filter("volume > 0")
        .withColumns({"log_volume": F.ln("volume"), "move": abs_log_return})
        .withColumns(
            {
                "bar_no": F.row_number().over(window),
                "previous_volume": F.lag("volume").over(window),
                "level": trailing_mean,
                "label": F.col("log_volume") - trailing_mean,
                "features": feature_vector(features),
            }
        )
        .filter(F.col("bar_no") > HISTORY_BARS)
        .select(*_OUTPUT_COLUMNS, "level", "label", "features")
    )


def train_volume_model(examples: DataFrame, train_before: date) -> PipelineModel:
    """Fit the volume model on rows from ``build_volume_examples`` dated before ``train_before``."""
    return fit_regression(examples.filter(F.col("price_date") < train_before))


def score_bars(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict ``forecast_volume`` for each row from ``build_volume_examples``."""
    forecast = F.exp(F.col("level") + F.col("prediction"))
    return model.transform(examples).select(
        *_OUTPUT_COLUMNS, forecast.alias("forecast_volume")
    )
