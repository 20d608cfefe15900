"""Price and condo fee estimates for newly ingested records, trained on the processed history."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.amounts import amount
from listing_lake.operators.nearest import Landmarks
from listing_lake.operators.reshape import flatten_listings
from listing_lake.operators.snapshots import (
    PLAUSIBLE_RATE_RANGE,
    filter_plausible_prices,
)
from listing_lake.plans.valuation.rate_model import (
    FEATURE_GROUPS,
    RateModel,
    build_model_features,
)
from listing_lake.schemas import SNAPSHOT_COLUMN

# Monthly condo fees per square metre outside this range are treated as typos.
PLAUSIBLE_FEE_RATE_RANGE = (1, 100)


def fit_price_model(listings: DataFrame, coast: Landmarks) -> RateModel:
    train_df = build_model_features(filter_plausible_prices(listings), coast, "rate")
    return RateModel.fit(train_df, PLAUSIBLE_RATE_RANGE)


def predict_prices(model: RateModel, records: DataFrame, coast: Landmarks) -> DataFrame:
    """Run ``RateModel.predict`` on records with a valid first area, ignoring their listed prices."""
    return model.predict(
        build_model_features(_flatten_first_area(records), coast, "record_id")
    )


def price_attribution(
    model: RateModel, records: DataFrame, coast: Landmarks
) -> DataFrame:
    """Decompose each prediction into an average flat's price plus feature group contributions.

    The model is multiplicative. The difference from ``base_price`` is allocated in proportion to
    the log effects, so the contributions sum exactly and are order-independent.
    """
    mean_ln_area = model.coefficients.centres["ln_area"]
    base_price = math.exp(model.coefficients.base + mean_ln_area)
    groups = ("location", *FEATURE_GROUPS)
    total_effect = " + ".join(f"{group}_effect" for group in groups)
    per_unit = f"IF(abs({total_effect}) < 1e-9, base_price, (predicted - base_price) / ({total_effect}))"
    # Area scales the price directly, in addition to its effect on the rate.
    size_effect = F.expr(f"size_effect + ln(area) - {mean_ln_area!r}D")
    return (
        predict_prices(model, records, coast)
        .withColumns({"size_effect": size_effect, "base_price": F.lit(base_price)})
        .withColumn("per_unit", F.expr(per_unit))
        .selectExpr(
            "record_id",
            "predicted AS predicted_price",
            "base_price",
            *(f"per_unit * {group}_effect AS {group}_part" for group in groups),
        )
    )


def impute_condo_fees(listings: DataFrame, records: DataFrame) -> DataFrame:
    """Return each record's monthly condo fee, imputing missing or implausible values."""
    train_df = (
        listings.withColumn("area", amount("area"))
        .withColumn("rate", _plausible_fee() / F.col("area"))
        .filter("rate IS NOT NULL")
    )
    model = RateModel.fit(
        build_model_features(train_df, None, "rate"), PLAUSIBLE_FEE_RATE_RANGE
    )
    scoring_df = _flatten_first_area(records).withColumn("known_fee", _plausible_fee())
    return model.predict(
        build_model_features(scoring_df, None, "record_id", "known_fee")
    ).selectExpr(
        "record_id",
        "known_fee",
        "predicted AS predicted_fee",
        "coalesce(double(known_fee), predicted) AS filled_fee",
    )


def _flatten_first_area(records: DataFrame) -> DataFrame:
    return (
        flatten_listings(records, ["record_id", SNAPSHOT_COLUMN])
        .withColumn("area", amount("area"))
        .filter("area_index = 0 AND area IS NOT NULL")
    )


def _plausible_fee() -> Column:
    fee = amount("monthlyCondoFee")
    return F.when((fee / F.col("area")).between(*PLAUSIBLE_FEE_RATE_RANGE), fee)
