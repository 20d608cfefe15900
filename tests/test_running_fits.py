"""Tests that single-pass cumulative models and quantiles match separate per-period computations."""

import random
from datetime import timedelta

import numpy as np
import pytest

from listing_lake.operators.quantiles import compute_cumulative_quantiles
from listing_lake.plans.valuation.backtest import backtest
from listing_lake.plans.valuation.rate_model import FEATURES, RateModel, RateModels
from tests.support import JAN, assert_same_rows, coast, listings, create_df, values

RATE_BOUNDS = (1e-3, 1e9)
ROWS_SCHEMA = "id int, period int, city string, neighborhood string, building long, area int, rate double"


@pytest.fixture(scope="module")
def history(spark):
    """Training data for four periods. The third is empty; some locations start late or have gaps."""
    rng, rows = random.Random(0), []
    for row_id in range(600):
        period = rng.choice([0, 1, 3])
        location = rng.choice([0, 0, 1, 2, 3 + period, 7 + period % 3])
        features = dict.fromkeys(FEATURES, 0.0) | {"years": 53.1 + period / 12}
        features |= {
            "ln_area": rng.gauss(4 + location / 9, 0.3),
            "pool": rng.randrange(2),
        }
        log_rate = (
            location / 5
            - 0.2 * features["ln_area"]
            + 0.1 * features["pool"]
            + period / 50
        )
        address = {
            "city": ["Sé", "se", None][location % 3],
            "neighborhood": f"n{location // 2}",
        }
        base_fields = {
            "id": row_id,
            "period": period,
            "building": rng.randrange(9),
            "area": 50,
        }
        rows.append(
            features
            | address
            | base_fields
            | {"rate": np.exp(rng.gauss(log_rate, 0.1))}
        )
    return create_df(
        spark, ", ".join([ROWS_SCHEMA, *(f"{name} double" for name in FEATURES)]), rows
    )


@pytest.fixture(scope="module")
def models(history):
    return RateModels(history, 4, RATE_BOUNDS)


@pytest.mark.parametrize("period", [0, 3])
def test_weights_match_least_squares_with_location_fixed_effects(
    history, models, period
):
    train_pdf = history.where(f"period <= {period}").fillna("").toPandas()
    feature_cols = ["ln_area", "pool", "years"] if period else ["ln_area", "pool"]
    locations = (train_pdf.city + train_pdf.neighborhood).to_numpy()
    design_matrix = np.column_stack(
        [train_pdf[feature_cols], locations[:, None] == np.unique(locations)]
    )
    expected = dict(
        zip(feature_cols, np.linalg.lstsq(design_matrix, np.log(train_pdf.rate))[0])
    )
    actual = models.model(period).coefficients.weights
    assert actual == pytest.approx(dict.fromkeys(FEATURES, 0) | expected, rel=5e-3)


def test_period_predictions_match_standalone_model(history, models):
    standalone_df = RateModel.fit(history.where("period <= 2"), RATE_BOUNDS).predict(
        history
    )
    cumulative_df = models.predict(
        history.drop("period").selectExpr("*", "2 AS period")
    )
    expected = dict(values(standalone_df, "id", "predicted"))
    assert dict(values(cumulative_df, "id", "predicted")) == pytest.approx(
        expected, rel=1e-6
    )


def test_cumulative_quantiles_match_numpy(spark):
    rng = random.Random(1)
    rows = [
        (p, rng.choice([7.0, 0.0, rng.gauss(5 * p, 9)])) for p in (1, 2, 4, 5) * 151
    ]
    input_df = create_df(spark, "month int, x double", [*rows, (0, None)])
    expected = []
    for month in range(1, 5):
        values_to_date = [x for period, x in rows if period <= month]
        expected.append(
            (month, len(values_to_date), *np.quantile(values_to_date, [0.5, 0.93]))
        )
    assert_same_rows(
        compute_cumulative_quantiles(input_df, "month", 5, "x", {"a": 0.5, "b": 0.93}),
        expected,
    )


def test_backtest_job_count_does_not_scale_with_snapshot_count(spark):
    def count_backtest_jobs(n_snapshots: int) -> int:
        days = (JAN + timedelta(n % n_snapshots) for n in range(40))
        ads = ({"href": str(n), "extracted_date": day} for n, day in enumerate(days))
        listings_df = listings(
            spark, *(ad | {"price": "5000", "area": "2"} for ad in ads)
        )
        sc = spark.sparkContext
        job_group = f"backtest of {n_snapshots}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        predictions_df = backtest(listings_df, coast(spark, (0, 0)))
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert values(predictions_df, "predicted_price") == pytest.approx(
            [5000] * (40 - 40 // n_snapshots)
        )
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_backtest_jobs(1) and count_backtest_jobs(
        20
    ) < 1.2 * count_backtest_jobs(2)
