"""Forecast each city's mean temperature one day ahead."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, struct, unix_date

from skyledger.functions.utc import today
from skyledger.models.scores import record_scores
from skyledger.operators.regression import fit_ridge
from skyledger.plans.series import aggregate_daily, filter_plausible_temperatures
from skyledger.schemas import FACT
from skyledger.session import materialize
from skyledger.sources.warehouse import read_table

# Window lengths, in days, for the trailing means that capture persistence and mean reversion.
LOOKBACK_DAYS = (3, 7, 30)
# Prior on the coefficients: each day reverts a quarter of the way to the 7- and 30-day means.
PRIOR_WEIGHTS = {
    "last_reading": 0.0,
    "mean_3_days": 0.0,
    "mean_7_days": 0.1,
    "mean_30_days": 0.15,
}
PRIOR_SPREAD = 0.1
TEST_PERIOD = timedelta(weeks=5)


def build_forecast_examples(facts: DataFrame) -> DataFrame:
    """Build one row per city and date that follows an observed day, with features from earlier days only.

    The features and the ``change`` label are differences from the previous day's mean, so one model
    generalizes across climates.
    """
    daily = aggregate_daily(
        filter_plausible_temperatures(facts),
        avg("temperature").alias("actual_temperature"),
        F.max(struct("observation_time", "temperature"))["temperature"].alias(
            "closing"
        ),
    )

    def trailing_mean(column: str, days: int) -> Column:
        return avg(column).over(
            Window.partitionBy("city_id")
            .orderBy(unix_date("date"))
            .rangeBetween(-days, -1)
        )

    previous_mean = trailing_mean("actual_temperature", 1)
    lookback_means = {
        f"mean_{days}_days": trailing_mean("actual_temperature", days)
        for days in LOOKBACK_DAYS
    }
    return daily.select(
        "city_id",
        "date",
        "actual_temperature",
        previous_mean.alias("previous_temperature"),
        (col("actual_temperature") - previous_mean).alias("change"),
        (trailing_mean("closing", 1) - previous_mean).alias("last_reading"),
        *[(mean - previous_mean).alias(name) for name, mean in lookback_means.items()],
    ).dropna(subset="previous_temperature")


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_start: date | None = None,
) -> DataFrame:
    """Train a linear model on dates before ``test_start`` and return forecasts from that date onward.

    The test RMSE is recorded in ``model_scores``, along with that of a persistence baseline that repeats
    the previous day. The test period defaults to the last five weeks.
    """
    test_start = test_start or today() - TEST_PERIOD
    examples = materialize(build_forecast_examples(read_table(spark, data_dir, FACT)))
    predicted_change = fit_ridge(
        examples.filter(col("date") < test_start), "change", PRIOR_WEIGHTS, PRIOR_SPREAD
    )
    prediction = col("previous_temperature") + predicted_change
    forecasts = examples.filter(col("date") >= test_start).select(
        "city_id",
        "date",
        "actual_temperature",
        "previous_temperature",
        prediction.alias("predicted_temperature"),
    )

    def rmse(column: str) -> Column:
        return sqrt(avg((col(column) - col("actual_temperature")) ** 2))

    scores = forecasts.agg(
        count("*").alias("test_rows"),
        rmse("predicted_temperature").alias("model_rmse"),
        rmse("previous_temperature").alias("persistence_rmse"),
    )
    record_scores("next_day_forecast", scores, output_dir)
    return forecasts
