"""Regression model for an amount per square metre, such as the price or the condo fee.

The log rate is a neighborhood effect (``level``) plus a weighted sum of features. The weights are
fitted on within-neighborhood variation, so location does not confound features such as the view.
Neighborhoods with few buildings are shrunk toward their city, and cities with few toward the whole
market. The shrinkage is also estimated, since prices vary widely by place while fees barely do.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.columns import flag
from listing_lake.functions.geo import is_valid_point
from listing_lake.functions.text import fold
from listing_lake.operators.flags import (
    with_amenity_flags,
    with_curated_flags,
    with_literal_flags,
)
from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.nearest import Landmarks
from listing_lake.operators.regression import compute_gram_matrices
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.files import join
from listing_lake.sources.scratch import broadcast_if_small, materialize

_COUNT_FEATURES = ("bedrooms", "bathrooms", "suites", "parkingSpace")
_AMENITY_CODES = {
    "sea_view_tag": "SEA_VIEW",
    "pool": "POOL",
    "gym": "GYM",
    "concierge": "CONCIERGE_24H",
    "furnished": "FURNISHED",
}
# Other shared facilities that residents pay for. Only their count is used as a feature.
_FACILITIES = (
    "PARTY_HALL",
    "BARBECUE_GRILL",
    "PLAYGROUND",
    "GARDEN",
    "BICYCLE_RACK",
    "SAUNA",
)
_CONDITION_PHRASES = {
    "renovated": ("reformad",),
    "needs_work": ("precisando de reparos",),
}

# Features grouped by the aspect of a flat they describe.
FEATURE_GROUPS = {
    "size": ("ln_area",),
    "rooms": (*_COUNT_FEATURES, *(f"{name}_unknown" for name in _COUNT_FEATURES)),
    "elevator": ("elevator",),
    "sea_view": ("oceanView", "sea_view_tag"),
    "beach": ("ln_distance", "distance_unknown"),
    "extras": (
        "pool",
        "gym",
        "concierge",
        "facilities",
        "furnished",
        "no_amenities",
        *_CONDITION_PHRASES,
    ),
    "date": ("years",),
}
FEATURES = tuple(name for names in FEATURE_GROUPS.values() for name in names)

_PLACE_KEYS = ("city", "neighborhood")
_REGRESSION_COLUMNS = ("y", *FEATURES)
# Locations farther than this from the coast are treated as geocoding errors.
_MAX_DISTANCE_M = 20_000
# The 90th percentile of a normal distribution, in standard deviations.
_P90_Z_SCORE = NormalDist().inv_cdf(0.9)
_MIN_VARIANCE = 1e-6
# Added to the diagonal of the correlation matrix so that collinear features share their weight.
_RIDGE_PENALTY = 5e-4
# Treat a feature as constant if its variation is below this fraction of its sum of squares.
_ROUNDING_TOLERANCE = 1e-11


def build_model_features(
    listings: DataFrame, coast: Landmarks | None, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols``, the place keys, ``building``, ``area`` and ``FEATURES``.

    Used for both training and scoring, and expects a numeric ``area``. Features are never null:
    missing values become 0, with an indicator column. Prices and fees are not used.
    """
    df = with_amenity_flags(with_curated_flags(listings), _AMENITY_CODES)
    derived = {
        "building": F.xxhash64("street", "streetNumber"),
        "facilities": sum(
            flag(F.array_contains("amenities", code)) for code in _FACILITIES
        ),
        "no_amenities": 1 - flag(F.array_size("amenities") > 0),
    }
    encoded_cols = (
        "elevator",
        "oceanView",
        *_AMENITY_CODES,
        *_CONDITION_PHRASES,
        *derived,
    )
    df = with_literal_flags(df, _CONDITION_PHRASES).withColumns(derived)
    df = df.select(
        *keep_cols,
        *_PLACE_KEYS,
        "area",
        "lat",
        "lon",
        SNAPSHOT_COLUMN,
        *_COUNT_FEATURES,
        *encoded_cols,
    )
    df = (
        coast.with_nearest(df)
        if coast
        else df.selectExpr("*", "double(NULL) AS distance_m")
    )
    has_valid_location = is_valid_point() & (F.col("distance_m") <= _MAX_DISTANCE_M)
    return df.withColumn("located", has_valid_location).selectExpr(
        *keep_cols,
        *_PLACE_KEYS,
        "area",
        "ln(least(greatest(area, 10), 1000)) AS ln_area",
        *(
            f"IF({name} BETWEEN 0 AND 10, {name}, 0) AS {name}"
            for name in _COUNT_FEATURES
        ),
        *(
            f"IF({name} BETWEEN 0 AND 10, 0, 1) AS {name}_unknown"
            for name in _COUNT_FEATURES
        ),
        *encoded_cols,
        "IF(located, ln(100 + distance_m), 0) AS ln_distance",
        "IF(located, 0, 1) AS distance_unknown",
        f"unix_date({SNAPSHOT_COLUMN}) / 365.25D AS years",
    )


@dataclass(frozen=True)
class Coefficients:
    """Fitted parameters. ``centres`` are feature means; ``errors`` are the P10 and P90 residuals."""

    base: float
    weights: Mapping[str, float]
    centres: Mapping[str, float]
    errors: Sequence[float]
    rate_range: Sequence[float]
    place_variance: float = _MIN_VARIANCE

    @property
    def error_variance(self) -> float:
        low, high = self.errors
        return max(((high - low) / (2 * _P90_Z_SCORE)) ** 2, _MIN_VARIANCE)

    def effect(self, features: Sequence[str]) -> str:
        """Return SQL for the effect of ``features`` on the log rate, relative to an average flat."""
        return " + ".join(
            f"{self.weights[n]!r}D * ({n} - {self.centres[n]!r}D)" for n in features
        )


class RateModel:
    """Fitted coefficients and a table of location effects, where city rows have a null neighborhood."""

    def __init__(self, coefficients: Coefficients, levels: DataFrame):
        self.coefficients = coefficients
        self._levels = levels

    @classmethod
    def fit(cls, rows: DataFrame, rate_range: tuple[float, float]) -> "RateModel":
        """Fit on ``build_model_features`` output that includes a ``rate`` column.

        Predicted rates are clamped to ``rate_range``. With no rows, they are its geometric mean.
        """
        train_df = materialize(
            rows.selectExpr("0 AS period", *_PLACE_KEYS, "building", "rate", *FEATURES)
        )
        return RateModels(train_df, 1, rate_range).model(0)

    def save(self, path: str) -> None:
        self._levels.write.mode("overwrite").parquet(join(path, "levels"))
        single_row_df = self._levels.sparkSession.range(1, numPartitions=1)
        json_df = single_row_df.select(F.lit(json.dumps(asdict(self.coefficients))))
        json_df.write.mode("overwrite").text(join(path, "coefficients"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RateModel":
        params = json.loads(spark.read.text(join(path, "coefficients")).first()[0])
        return cls(Coefficients(**params), spark.read.parquet(join(path, "levels")))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted``, its 80% prediction interval (``low``, ``high``) and the log effects.

        There is one ``<group>_effect`` for location and for each of ``FEATURE_GROUPS``. The interval
        is based on the training residuals, widened for places with little training data.
        """
        fit = self.coefficients
        effects = {
            f"{group}_effect": F.expr(fit.effect(features))
            for group, features in FEATURE_GROUPS.items()
        }
        effects["location_effect"] = F.expr("coalesce(level, city_level, 0)")
        rate = _clamped_rate_sql(
            f"{fit.base!r}D + {' + '.join(effects)}", fit.rate_range
        )
        uncertainty = f"{_P90_Z_SCORE**2 * fit.place_variance!r}D * coalesce(doubt, 1)"
        low_factor, high_factor = (
            f"exp(sqrt({error**2!r}D + {uncertainty}))" for error in fit.errors
        )
        return (
            _join_levels(rows, self._levels)
            .withColumns(effects)
            .withColumn("predicted", F.expr(f"area * {rate}"))
            .selectExpr(
                "*",
                f"predicted / {low_factor} AS low",
                f"predicted * {high_factor} AS high",
            )
            .drop("level", "city_level", "doubt")
        )


class RateModels:
    """Expanding-window models: one per zero-based ``period``, fitted on it and all earlier periods.

    ``rows`` is materialized ``build_model_features`` output with ``rate`` and ``period`` columns.
    Each model is solved from cumulative per-period sums, so extra periods need no extra passes.
    """

    def __init__(
        self, rows: DataFrame, n_periods: int, rate_range: tuple[float, float]
    ):
        rows = rows.filter(F.col("period") < n_periods)
        self._rows = rows.selectExpr(
            "period", *_PLACE_KEYS, "building", "ln(rate) AS y", *FEATURES
        )
        self._spellings = materialize(
            _compute_cumulative_means(self._rows, n_periods), "spellings"
        )
        self._optimism = _optimism(self._spellings, n_periods)
        terms = ("1", *_REGRESSION_COLUMNS)
        total_grams = compute_gram_matrices(
            self._rows, "period", n_periods, terms
        ).cumsum(axis=0)
        weighted_terms = [f"sqrt(n) * {term}" for term in terms]
        between_grams = compute_gram_matrices(
            self._spellings, "period", n_periods, weighted_terms
        )
        period_stats = zip(total_grams, between_grams, self._optimism)
        fits = [_fit_within_places(*stats, rate_range) for stats in period_stats]
        place_residuals = materialize(
            _compute_place_residuals(self._spellings, fits), "places"
        )
        self._fits = _with_place_variances(fits, place_residuals)
        self._levels = _compute_shrunk_levels(place_residuals, self._fits)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted``, using the model for each row's ``period``."""
        log_rate = (
            f"{_baseline_log_rate_sql(self._fits)} + coalesce(level, city_level, 0)"
        )
        prediction = F.expr(
            f"area * {_clamped_rate_sql(log_rate, self._fits[0].rate_range)}"
        )
        with_levels = _join_levels(rows, self._levels, "period")
        return with_levels.select(*rows.columns, prediction.alias("predicted"))

    def model(self, period: int) -> RateModel:
        """Return the model for ``period``, computing its residual percentiles in an extra pass."""
        fit = self._fits[period]
        residual = f"y - ({fit.effect(FEATURES)})"
        place_means = self._spellings.filter(F.col("period") == period)
        place_means = broadcast_if_small(
            place_means.selectExpr(*_PLACE_KEYS, f"{residual} AS usual")
        )
        train_df = join_null_safe(
            self._rows.filter(F.col("period") <= period), place_means, _PLACE_KEYS
        )
        percentiles = f"percentile_approx({residual} - usual, array(0.1, 0.9), 1000)"
        if errors := train_df.selectExpr(percentiles).first()[0]:
            fit = replace(
                fit, errors=[error * self._optimism[period] for error in errors]
            )
        return RateModel(
            fit, self._levels.filter(F.col("period") == period).drop("period")
        )


def _clamped_rate_sql(log_rate: str, rate_range: Sequence[float]) -> str:
    return f"least(greatest(exp({log_rate}), {rate_range[0]}), {rate_range[1]})"


def _period_lookup_sql(values: Iterable[float]) -> str:
    """Return SQL that indexes ``values`` by the row's ``period``."""
    return f"get(array({', '.join(f'{value!r}D' for value in values)}), period)"


def _baseline_log_rate_sql(fits: Sequence[Coefficients]) -> str:
    """Return SQL for a row's log rate without the location effect, using its period's fit."""
    intercepts = (
        fit.base - sum(fit.weights[n] * fit.centres[n] for n in FEATURES)
        for fit in fits
    )
    effects = (
        f"{_period_lookup_sql(fit.weights[name] for fit in fits)} * {name}"
        for name in FEATURES
    )
    return " + ".join([_period_lookup_sql(intercepts), *effects])


def _compute_cumulative_means(rows: DataFrame, n_periods: int) -> DataFrame:
    """Compute cumulative ``n``, ``buildings`` and column means per period and raw place name."""
    keys = [*_PLACE_KEYS, "period"]
    sums = rows.groupBy(*keys).agg(
        F.count("*").alias("n"), *(F.sum(n).alias(n) for n in _REGRESSION_COLUMNS)
    )
    first_seen = rows.groupBy(*_PLACE_KEYS, "building").agg(
        F.min("period").alias("period")
    )
    new_buildings = first_seen.groupBy(*keys).agg(F.count("*").alias("buildings"))
    window = f"OVER (PARTITION BY {', '.join(_PLACE_KEYS)} ORDER BY period)"
    cumulative = join_null_safe(sums, new_buildings, keys, "left").selectExpr(
        *_PLACE_KEYS,
        f"sequence(period, lead(period, 1, {n_periods}) {window} - 1) AS period",
        *(
            f"sum({name}) {window} AS {name}"
            for name in ("n", "buildings", *_REGRESSION_COLUMNS)
        ),
    )
    means = {name: F.col(name) / F.col("n") for name in _REGRESSION_COLUMNS}
    return cumulative.withColumns(means).withColumn("period", F.explode("period"))


def _optimism(place_means: DataFrame, n_periods: int) -> list[float]:
    """Estimate each period's out-of-sample to training error ratio, higher with fewer buildings."""
    factor = F.expr(f"sqrt(1 + (count(1) + {len(FEATURES)}) / sum(buildings))")
    factor_by_period = dict(place_means.groupBy("period").agg(factor).collect())
    return [factor_by_period.get(period, 1.0) for period in range(n_periods)]


def _fit_within_places(
    total_gram: np.ndarray,
    between_gram: np.ndarray,
    optimism: float,
    rate_range: tuple[float, float],
) -> Coefficients:
    """Fit a within-place ridge regression from Gram matrices over 1, y and the features.

    ``total_gram`` is computed from the rows and ``between_gram`` from their place means, so the
    difference is the Gram matrix of the rows demeaned by place.
    """
    if not (n := total_gram[0, 0]):
        zeros = dict.fromkeys(FEATURES, 0.0)
        low, high = map(math.log, rate_range)
        half_width = (high - low) / 2
        return Coefficients(
            low + half_width, zeros, zeros, (-half_width, half_width), rate_range
        )

    within_gram = (total_gram - between_gram)[1:, 1:]
    sum_squares = np.diag(within_gram)[1:]
    scale = (
        np.where(
            sum_squares > _ROUNDING_TOLERANCE * np.diag(total_gram)[2:],
            sum_squares,
            np.inf,
        )
        ** -0.5
    )
    correlations = within_gram[1:, 1:] * np.outer(
        scale, scale
    ) + _RIDGE_PENALTY * np.eye(len(FEATURES))
    weights = scale * np.linalg.solve(correlations, scale * within_gram[0, 1:])
    residual_coefs = np.append(1, -weights)
    margin = (
        _P90_Z_SCORE
        * optimism
        * math.sqrt(max(residual_coefs @ within_gram @ residual_coefs / n, 0))
    )
    base, *feature_means = (total_gram[0, 1:] / n).tolist()
    by_feature = (
        dict(zip(FEATURES, values)) for values in (weights.tolist(), feature_means)
    )
    return Coefficients(base, *by_feature, (-margin, margin), rate_range)


def _with_normalized_place(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.coalesce(fold(name), F.lit("")) for name in _PLACE_KEYS}
    )


def _compute_place_residuals(
    place_means: DataFrame, fits: Sequence[Coefficients]
) -> DataFrame:
    """Compute ``buildings`` and the mean residual (``own``) per period and normalized place."""
    return (
        _with_normalized_place(place_means)
        .groupBy("period", *_PLACE_KEYS)
        .agg(
            F.expr("max(buildings) AS buildings"),
            F.expr(f"sum(n * (y - ({_baseline_log_rate_sql(fits)}))) / sum(n) AS own"),
        )
    )


def _with_place_variances(
    fits: Sequence[Coefficients], place_residuals: DataFrame
) -> list[Coefficients]:
    """Return the fits with their between-place variance, net of sampling variance."""
    sampling_variance = (
        f"{_period_lookup_sql(fit.error_variance for fit in fits)} / buildings"
    )
    variances = dict(
        place_residuals.groupBy("period")
        .agg(F.expr(f"avg(own * own - {sampling_variance})"))
        .collect()
    )
    return [
        replace(fit, place_variance=max(variances.get(period, 0), _MIN_VARIANCE))
        for period, fit in enumerate(fits)
    ]


def _compute_shrunk_levels(
    place_residuals: DataFrame, fits: Sequence[Coefficients]
) -> DataFrame:
    """Shrink each place's effect toward its parent's, with equal weights at ``prior`` buildings.

    ``doubt`` is the weight given to the parent.
    """
    prior = _period_lookup_sql(fit.error_variance / fit.place_variance for fit in fits)
    weight = f"buildings / (buildings + {prior})"
    city_keys = ["period", "city"]
    city_levels = place_residuals.groupBy(*city_keys).agg(
        F.expr(f"sum({weight} * own) / (sum({weight}) + 1) AS level")
    )
    neighborhood_levels = join_null_safe(
        place_residuals, city_levels, city_keys
    ).selectExpr(
        "period",
        *_PLACE_KEYS,
        f"level + {weight} * (own - level) AS level",
        f"1 - {weight} AS doubt",
    )
    return neighborhood_levels.unionByName(city_levels, allowMissingColumns=True)


def _join_levels(rows: DataFrame, levels: DataFrame, *extra_keys: str) -> DataFrame:
    """Add ``level``, ``city_level`` and ``doubt``, normalizing each distinct place name only once."""
    join_keys = [*extra_keys, *_PLACE_KEYS]
    raw_places = (
        rows.select(*join_keys).distinct().withColumn("spelled", F.struct(*join_keys))
    )
    city_levels = levels.filter("neighborhood IS NULL").selectExpr(
        *extra_keys, "city", "level AS city_level"
    )
    with_levels = join_null_safe(
        _with_normalized_place(raw_places), levels, join_keys, "left"
    )
    level_lookup = join_null_safe(
        with_levels, city_levels, [*extra_keys, "city"], "left"
    ).select("spelled.*", "level", "city_level", "doubt")
    return join_null_safe(rows, broadcast_if_small(level_lookup), join_keys)
