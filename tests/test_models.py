"""Tests for model accuracy on held-out listings and handling of edge-case or empty input."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from listing_lake.catalog import QUERIES
from listing_lake.operators.nearest import Landmarks
from listing_lake.plans.valuation import classifiers, estimates
from listing_lake.plans.valuation.rate_model import RateModel
from listing_lake.sources.tables import read_table
from tests.support import (
    APR,
    assert_same_rows,
    coast,
    listings,
    run_sql_with_views,
    create_df,
    values,
)

SCORED_RECORDS_SQL = (
    "SELECT record_id, area, sale_price FROM records WHERE area IS NOT NULL"
)
TRAINING_RATES_SQL = "SELECT rate FROM priced WHERE rate BETWEEN 1000 AND 100000"


def run_query_to_pandas(spark, data_dir: str, name: str) -> pd.DataFrame:
    return QUERIES[name](spark, data_dir).toPandas()


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql_with_views(data_dir, sql).to_pandas()


def join_actual_prices(predictions_df: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    df = run_sql_to_pandas(data_dir, SCORED_RECORDS_SQL).merge(
        predictions_df.drop(columns="area", errors="ignore")
    )
    return df[(df.sale_price / df.area).between(1_000, 100_000)]


def median_abs_log_error(predicted: pd.Series, actual: pd.Series) -> float:
    return np.log(predicted / actual).abs().median()


def roc_auc(score: pd.Series, label: pd.Series) -> float:
    ranks, n_positives = score.rank(), label.sum()
    return (ranks[label == 1].mean() - (n_positives + 1) / 2) / (
        len(label) - n_positives
    )


def test_price_prediction_beats_median_rate_baseline(spark, sample_dir):
    df = join_actual_prices(
        run_query_to_pandas(spark, sample_dir, "price_prediction"), sample_dir
    )
    baseline = df.area * run_sql_to_pandas(sample_dir, TRAINING_RATES_SQL).rate.median()
    error = median_abs_log_error(df.predicted_price, df.sale_price)
    assert error < 0.7 * median_abs_log_error(baseline, df.sale_price)


def test_price_intervals_are_calibrated_and_narrow(spark, sample_dir):
    df = join_actual_prices(
        run_query_to_pandas(spark, sample_dir, "price_intervals"), sample_dir
    )
    low, high = run_sql_to_pandas(sample_dir, TRAINING_RATES_SQL).rate.quantile(
        [0.1, 0.9]
    )
    assert 0.65 <= df.sale_price.between(df.low_price, df.high_price).mean() <= 0.92
    assert np.log(df.high_price / df.low_price).median() < 0.75 * np.log(high / low)


def test_price_attributions_sum_to_prediction_on_edge_cases(spark, awkward_dir):
    result_df = run_query_to_pandas(spark, awkward_dir, "price_attribution")
    assert sorted(result_df.record_id) == sorted(
        run_sql_to_pandas(awkward_dir, SCORED_RECORDS_SQL).record_id
    )
    assert result_df.predicted_price.between(0, np.inf, inclusive="neither").all()
    total_contribution = result_df.filter(like="_part").sum(axis=1)
    assert np.allclose(
        result_df.base_price + total_contribution, result_df.predicted_price
    )


def test_saved_model_captures_neighborhood_and_elevator_effects(
    spark, sample_dir, tmp_path
):
    rng = random.Random(1)
    coastline = coast(spark, (0, 0))

    def make_listing(neighborhood: str, rate: int) -> dict:
        area = rng.randint(40, 140)
        has_elevator = rng.random() < 0.5
        price = round(
            area * rate * (1.25 if has_elevator else 1) * rng.lognormvariate(0, 0.02)
        )
        fields = {
            "area": str(area),
            "price": str(price),
            "amenities": ["ELEVATOR"] * has_elevator,
        }
        return {"city": "Santos", "neighborhood": neighborhood, **fields}

    training_rows = [
        make_listing(*args) for args in [("Orla", 12_000), ("Vila", 4_000)] * 400
    ]
    training_rows += [{"price": "1", "area": "50"}, {"price": "R$ 5", "area": "50"}, {}]
    estimates.fit_price_model(listings(spark, *training_rows), coastline).save(
        str(tmp_path)
    )

    def make_record(record_id: int, neighborhood: str, *amenities: str) -> dict:
        address = {"city": "SANTOS", "neighborhood": neighborhood}
        listing = {
            "address": address,
            "usableAreas": ["100"],
            "amenities": list(amenities),
        }
        return {"record_id": record_id, "extracted_date": APR, "listing": listing}

    new_records = [
        make_record(0, " ORLA"),
        make_record(1, "Vila", "ELEVATOR"),
        make_record(2, "Never seen"),
    ]
    records_df = create_df(
        spark, read_table(spark, sample_dir, "raw_listings").schema, new_records
    )
    predictions_df = estimates.predict_prices(
        RateModel.load(spark, str(tmp_path)), records_df, coastline
    )
    orla, vila, unseen = predictions_df.orderBy("record_id").collect()
    assert [orla.predicted, vila.predicted] == pytest.approx(
        [1_200_000, 500_000], rel=0.02
    )
    assert vila.predicted < unseen.predicted < orla.predicted
    assert unseen.high / unseen.low > 2 * orla.high / orla.low


def test_models_handle_empty_training_data(spark, awkward_dir):
    empty_df = listings(spark)
    records_df = read_table(spark, awkward_dir, "raw_listings")
    coastline = Landmarks(read_table(spark, awkward_dir, "beach_points"))
    model = estimates.fit_price_model(empty_df, coastline)
    prices_df = estimates.predict_prices(model, records_df, coastline).toPandas()
    assert (
        (0 < prices_df.low)
        & (prices_df.low <= prices_df.high)
        & (prices_df.high < np.inf)
    ).all()
    assert set(values(classifiers.score_sea_views(empty_df, records_df), "score")) == {
        0.5
    }
    assert set(
        values(classifiers.impute_neighborhoods(empty_df, records_df), "predicted")
    ) == {None}
    assert classifiers.delisting_risk(empty_df).isEmpty()
    assert classifiers.market_segments(empty_df).isEmpty()


def test_fee_imputation_beats_median_rate_baseline(spark, sample_dir):
    df = run_query_to_pandas(spark, sample_dir, "condo_fee_imputation").merge(
        run_sql_to_pandas(sample_dir, SCORED_RECORDS_SQL)
    )
    sql = """
        SELECT median(rate)
        FROM (SELECT try_cast(monthlyCondoFee AS BIGINT) / area_n AS rate FROM flat)
        WHERE rate BETWEEN 1 AND 100
    """
    baseline = df.area * run_sql_to_pandas(sample_dir, sql).iloc[0, 0]
    error = median_abs_log_error(df.predicted_fee, df.known_fee)
    assert error < 0.85 * median_abs_log_error(baseline, df.known_fee)


def test_fee_imputation_fills_all_edge_case_records(spark, awkward_dir):
    result_df = run_query_to_pandas(spark, awkward_dir, "condo_fee_imputation")
    assert sorted(result_df.record_id) == sorted(
        run_sql_to_pandas(awkward_dir, SCORED_RECORDS_SQL).record_id
    )
    assert result_df.predicted_fee.between(0, np.inf, inclusive="neither").all()
    assert (
        result_df.filled_fee == result_df.known_fee.fillna(result_df.predicted_fee)
    ).all()


def test_neighborhood_imputation_meets_accuracy_threshold(spark, sample_dir):
    result_df = run_query_to_pandas(
        spark, sample_dir, "neighborhood_imputation"
    ).dropna(subset="given")
    assert (result_df.predicted == result_df.given).mean() >= 0.5


def test_imputes_known_neighborhood_for_all_geolocated_edge_cases(spark, awkward_dir):
    result_df = run_query_to_pandas(spark, awkward_dir, "neighborhood_imputation")
    located_df = run_sql_to_pandas(
        awkward_dir, "SELECT record_id, lat, lon FROM records WHERE is_located"
    )
    labeled_df = run_sql_to_pandas(
        awkward_dir, "FROM flat WHERE is_located AND neighborhood != ''"
    )
    assert sorted(result_df.record_id) == sorted(located_df.record_id)
    assert result_df.predicted.isin(labeled_df.neighborhood).all()
    assert (
        result_df.merge(located_df).groupby(["lat", "lon"]).predicted.nunique() == 1
    ).all()
    assert (result_df.filled == result_df.given.fillna(result_df.predicted)).all()


def test_sea_view_classifier_meets_auc_threshold(spark, sample_dir):
    result_df = run_query_to_pandas(spark, sample_dir, "sea_view_classifier").dropna()
    assert roc_auc(result_df.score, result_df.label) >= 0.75


def test_sea_view_scores_depend_only_on_case_insensitive_description(
    spark, awkward_dir
):
    records_df = read_table(spark, awkward_dir, "raw_listings")
    uppercased_listing = F.col("listing").withField(
        "description", F.upper("listing.description")
    )
    combined_df = records_df.union(records_df.withColumn("listing", uppercased_listing))
    training_df = read_table(spark, awkward_dir, "flat_listings")
    result_df = classifiers.score_sea_views(training_df, combined_df).toPandas()
    sql = "SELECT record_id, listing.description FROM records WHERE listing.description != ''"
    descriptions_df = run_sql_to_pandas(awkward_dir, sql)
    assert (
        len(result_df) == 2 * len(descriptions_df)
        and result_df.score.between(0, 1).all()
    )
    assert (
        result_df.merge(descriptions_df).groupby("description").score.nunique() == 1
    ).all()


def test_delisting_risk_meets_auc_threshold(spark, sample_dir):
    result_df = run_query_to_pandas(spark, sample_dir, "delisting_risk")
    assert roc_auc(result_df.risk, result_df.gone) >= 0.56


def test_delisting_risk_has_no_leakage_from_last_snapshot(spark, awkward_dir):
    listings_df = read_table(spark, awkward_dir, "flat_listings")
    risk_df = classifiers.delisting_risk(listings_df)
    sql = """
        SELECT href, (count(*) FILTER (snapshot < 5))::INT AS n_seen,
            (max(snapshot) = 4)::INT AS gone
        FROM presence GROUP BY href HAVING bool_or(snapshot = 4)
    """
    assert_same_rows(risk_df.drop("risk"), run_sql_with_views(awkward_dir, sql))
    masked_df = listings_df.withColumn(
        "href", F.expr("IF(month(extracted_date) = 6, 'another ad', href)")
    )
    masked_risk_df = classifiers.delisting_risk(masked_df)
    assert values(masked_risk_df, "risk") == pytest.approx(
        values(risk_df, "risk"), abs=1e-6
    )


def test_market_segments_are_compact_and_ordered_by_price(spark, data_dir):
    result_df = run_query_to_pandas(spark, data_dir, "market_segments")
    sql = (
        "FROM priced WHERE rate BETWEEN 1000 AND 100000 AND area_n BETWEEN 10 AND 1000"
    )
    assert len(result_df) == len(run_sql_to_pandas(data_dir, sql))
    features = np.log(
        pd.DataFrame({"size": result_df.area, "rate": result_df.price / result_df.area})
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result_df.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(result_df.groupby("segment").price.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert (squared_distances.argmin(axis=1) + 1 == result_df.segment).mean() >= 0.95
    assert squared_distances[
        np.arange(len(result_df)), result_df.segment - 1
    ].sum() <= 0.32 * 2 * len(result_df)
