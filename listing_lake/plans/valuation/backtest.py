"""Walk-forward backtest of the price model on new ads, training only on earlier snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.nearest import Landmarks
from listing_lake.operators.quantiles import compute_cumulative_quantiles
from listing_lake.operators.snapshots import (
    PLAUSIBLE_RATE_RANGE,
    date_array,
    filter_plausible_prices,
    get_snapshot_dates,
)
from listing_lake.plans.valuation.rate_model import RateModels, build_model_features
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.scratch import hint_for_size, materialize


def backtest(listings: DataFrame, coast: Landmarks) -> DataFrame:
    """Predict each ad's price at first appearance, with the model refitted on all earlier snapshots.

    Only rows with an ``href`` and a plausible price are used. Each ad's earliest row is scored, with
    ties broken by lowest price, then smallest area. ``baseline_price`` is its area times the median
    rate of the ``n_train`` earlier rows. Ads in the first snapshot lack training data and are excluded.

    Features are materialized once, and all models and medians are derived from cumulative sums
    over them, so the number of passes does not depend on the number of snapshots.
    """
    valid_listings = filter_plausible_prices(listings.filter("href IS NOT NULL"))
    features = materialize(
        build_model_features(
            valid_listings, coast, "href", SNAPSHOT_COLUMN, "price", "rate"
        ),
        "features",
    )
    dates = get_snapshot_dates(features)
    period_index = F.array_position(date_array(dates), F.col(SNAPSHOT_COLUMN)) - 1
    history = features.withColumn("period", period_index.cast("int"))
    n_periods = max(len(dates) - 1, 1)
    models = RateModels(history, n_periods, PLAUSIBLE_RATE_RANGE)
    medians = compute_cumulative_quantiles(
        history, "period", n_periods, "rate", {"median": 0.5}
    )

    sort_columns = ["href", SNAPSHOT_COLUMN, "price", "area"]
    row_struct = F.struct(
        *sort_columns, *(name for name in history.columns if name not in sort_columns)
    )
    earliest_rows = (
        history.groupBy("href").agg(F.min(row_struct).alias("row")).select("row.*")
    )
    # Score each ad with the previous period's model and median to avoid data leakage.
    new_ads = earliest_rows.filter("period > 0").withColumn(
        "period", F.col("period") - 1
    )
    predictions = models.predict(materialize(new_ads, "ads"))
    return materialize(
        join_null_safe(
            predictions, hint_for_size(medians, n_periods), ["period"]
        ).selectExpr(
            *sort_columns,
            "city",
            "n AS n_train",
            "area * median AS baseline_price",
            "predicted AS predicted_price",
        ),
        "backtest",
    )


def build_error_report(predictions: DataFrame) -> DataFrame:
    """Report the ad count and mean absolute and signed log error per snapshot, city and ``method``."""
    errors_sql = """
        stack(2, 'model', ln(predicted_price / price), 'baseline', ln(baseline_price / price))
        AS (method, error)
    """
    return (
        predictions.selectExpr(SNAPSHOT_COLUMN, "city", errors_sql)
        .groupBy(SNAPSHOT_COLUMN, "city", "method")
        .agg(
            F.expr("count(1) AS n_ads"),
            F.expr("avg(abs(error)) AS error"),
            F.expr("avg(error) AS bias"),
        )
    )
