"""Valuation jobs that run on a directory of tables. Models are trained on the processed rows."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators.nearest import Landmarks
from listing_lake.plans.valuation import (
    backtest,
    classifiers,
    comparables,
    estimates,
    peers,
)
from listing_lake.plans.valuation.rate_model import RateModel
from listing_lake.sources.scratch import make_scratch_path
from listing_lake.sources.tables import read_table, read_text_table


def peer_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price with a fair price based on similar flats in the same neighborhood."""
    return peers.peer_valuation(read_table(spark, data_dir, "flat_listings"))


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest comparable flats for each ad."""
    return comparables.nearest_comparables(read_table(spark, data_dir, "raw_listings"))


def price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the price model, then reload it to predict each record's price."""
    coast = Landmarks(read_table(spark, data_dir, "beach_points"))
    model_path = make_scratch_path(spark, "price-model")
    estimates.fit_price_model(read_table(spark, data_dir, "flat_listings"), coast).save(
        model_path
    )
    records = read_table(spark, data_dir, "raw_listings")
    predictions = estimates.predict_prices(
        RateModel.load(spark, model_path), records, coast
    )
    return predictions.selectExpr("record_id", "area", "predicted AS predicted_price")


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80% prediction interval for each record's price."""
    coast = Landmarks(read_table(spark, data_dir, "beach_points"))
    model = estimates.fit_price_model(
        read_table(spark, data_dir, "flat_listings"), coast
    )
    predictions = estimates.predict_prices(
        model, read_table(spark, data_dir, "raw_listings"), coast
    )
    return predictions.selectExpr("record_id", "low AS low_price", "high AS high_price")


def price_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each predicted price by location, size, rooms, elevator, sea view, beach, etc."""
    coast = Landmarks(read_table(spark, data_dir, "beach_points"))
    model = estimates.fit_price_model(
        read_table(spark, data_dir, "flat_listings"), coast
    )
    return estimates.price_attribution(
        model, read_table(spark, data_dir, "raw_listings"), coast
    )


def valuation_backtest(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Predict each ad's price when first seen, using only earlier snapshots, alongside a baseline.

    Error and bias per snapshot and city are written to ``report_path``, or to a scratch directory.
    """
    coast = Landmarks(read_table(spark, data_dir, "beach_points"))
    predictions = backtest.backtest(read_table(spark, data_dir, "flat_listings"), coast)
    backtest.build_error_report(predictions).write.parquet(
        report_path or make_scratch_path(spark, "backtest")
    )
    return predictions.drop("city")


def condo_fee_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's monthly condo fee, imputing missing or implausible values."""
    return estimates.impute_condo_fees(
        read_table(spark, data_dir, "flat_listings"),
        read_table(spark, data_dir, "raw_listings"),
    )


def neighborhood_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's neighborhood, imputing missing values from its coordinates."""
    return classifiers.impute_neighborhoods(
        read_table(spark, data_dir, "flat_listings"),
        read_table(spark, data_dir, "raw_listings"),
    )


def sea_view_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a sea view from each description."""
    return classifiers.score_sea_views(
        read_table(spark, data_dir, "flat_listings"),
        read_text_table(spark, data_dir, "raw_listings"),
    )


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each ad is delisted by the next snapshot."""
    return classifiers.delisting_risk(read_table(spark, data_dir, "flat_listings"))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into six market segments by area and price per square metre."""
    return classifiers.market_segments(read_table(spark, data_dir, "flat_listings"))
