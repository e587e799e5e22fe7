"""Market factor exposures per stock: betas and principal component loadings."""

import math

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.analytics.price_series import (
    align_to_calendar,
    collect_series,
    compute_daily_returns,
)
from tapehouse.operators.calendar import join_by_date, market_calendar
from tapehouse.sources.scratch import materialize, create_summary_df

_LOADING_COLUMNS = {
    "symbol": "string",
    "loading": "double",
    "explained_share": "double",
}


def compute_market_betas(prices: DataFrame, min_observations: int = 30) -> DataFrame:
    """Regress each symbol's returns on the daily mean return to get beta, alpha and R-squared."""
    returns = compute_daily_returns(prices)
    # Decimal division keeps equal means exactly equal, so a constant market return is detected.
    mean_return = F.sum("return_pct").cast("decimal(24,4)") / F.count("*")
    market = returns.groupBy("price_date").agg(
        mean_return.cast("double").alias("market")
    )
    squared_covariance = F.pow(F.covar_pop("own", "market"), 2)
    r_squared = F.try_divide(squared_covariance, F.var_pop("own") * F.var_pop("market"))

    def guard_zero_variance(estimate: Column, fallback: Column | None) -> Column:
        # Compare min and max: merged partial variances of a constant may not be exactly zero.
        stock_varies, market_varies = (
            F.min(name) < F.max(name) for name in ("own", "market")
        )
        return F.when(market_varies, F.when(stock_varies, estimate).otherwise(fallback))

    return (
        join_by_date(returns, market, "price_date")
        .withColumn("own", F.col("return_pct").cast("double"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            guard_zero_variance(F.regr_slope("own", "market"), F.lit(0.0)).alias(
                "beta"
            ),
            guard_zero_variance(F.regr_intercept("own", "market"), F.min("own")).alias(
                "alpha"
            ),
            guard_zero_variance(r_squared, None).alias("r_squared"),
        )
        .filter(F.col("observations") >= min_observations)
    )


def compute_first_principal_component(prices: DataFrame) -> DataFrame:
    """Compute each symbol's ``loading`` on the first principal component of centered returns.

    PCA uses dates as features, so the covariance matrix does not grow with the number of symbols.
    Symbols are then projected onto the component. Loadings have unit norm and a non-negative sum.
    Symbols with constant returns are excluded.
    """
    vectors = materialize(_build_centered_return_vectors(prices))
    if vectors.isEmpty():
        return create_summary_df(prices.sparkSession, [], _LOADING_COLUMNS)

    # PCA subtracts each date's mean, which would remove the market factor. Adding each vector's
    # negation zeroes those means without changing the components or explained variance ratios.
    both_signs = F.array("returns", F.transform("returns", F.negative))
    symmetrized = vectors.select(F.explode(both_signs).alias("returns"))
    features = array_to_vector(F.col("returns")).alias("features")
    model = PCA(k=1, inputCol="features", outputCol="scores").fit(
        symmetrized.select(features)
    )

    scores = model.transform(vectors.select("symbol", features))
    score = vector_to_array(F.col("scores"))[0]
    score_sum, score_norm = scores.agg(
        F.sum(score), F.sqrt(F.sum(score * score))
    ).first()
    return scores.select(
        "symbol",
        (score / math.copysign(score_norm, score_sum)).alias("loading"),
        F.lit(float(model.explainedVariance[0])).alias("explained_share"),
    )


def _build_centered_return_vectors(prices: DataFrame) -> DataFrame:
    """Build mean-centered, calendar-aligned ``returns`` per symbol, excluding constant series."""
    centered = F.transform(
        "series", lambda x: x.withField("value", x.value - F.col("mean"))
    )
    return (
        compute_daily_returns(prices)
        .withColumn("move", F.col("return_pct").cast("double"))
        .groupBy("symbol")
        .agg(
            collect_series(F.col("move")).alias("series"),
            F.avg("move").alias("mean"),
            (F.min("move") < F.max("move")).alias("varies"),
        )
        .filter("varies")
        .withColumn("excess", centered)
        .select(
            "symbol",
            align_to_calendar(F.col("excess"), market_calendar(prices)).alias(
                "returns"
            ),
        )
    )
