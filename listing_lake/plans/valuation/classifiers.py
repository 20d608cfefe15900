"""Models for neighborhood imputation, sea view scoring, delisting risk and market segmentation."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.amounts import amount
from listing_lake.functions.columns import empty_to_null, flag
from listing_lake.functions.geo import is_valid_point
from listing_lake.functions.text import word_sequence
from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.snapshots import (
    PLAUSIBLE_RATE_RANGE,
    filter_plausible_prices,
    get_snapshot_dates,
    snapshot_number,
)
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.scratch import checkpoint

SEA_VIEW = "SEA_VIEW"

# Grid resolutions, from 280-metre cells to a single global cell.
_CELLS_PER_DEGREE = (400, 200, 100, 25, 5, 1, 0)
_NUM_HASH_FEATURES = 1 << 16


def impute_neighborhoods(
    listings: DataFrame, records: DataFrame, min_votes: int = 2
) -> DataFrame:
    """Fill missing neighborhoods of geolocated records with the most common one nearby.

    Each distinct labelled location casts one vote per grid resolution. The prediction comes from
    the finest cell whose mode has at least ``min_votes``, to guard against a mislabelled address.
    """
    labelled = listings.filter(is_valid_point() & (F.col("neighborhood") != ""))
    cell_modes = (
        _explode_grid_cells(labelled.select("lat", "lon", "neighborhood").distinct())
        .groupBy("scale", "cell", "neighborhood")
        .agg(F.count("*").alias("votes"))
        .filter(f"votes >= {min_votes} OR scale = 0")
        .groupBy("scale", "cell")
        .agg(F.expr("min_by(neighborhood, struct(-votes, neighborhood)) AS predicted"))
    )
    geolocated = records.select(
        "record_id",
        empty_to_null("listing.address.neighborhood").alias("given"),
        "listing.address.point.lat",
        "listing.address.point.lon",
    ).filter(is_valid_point())
    # Every location shares the global cell, so use a scalar subquery to avoid a skewed join key.
    cells = _explode_grid_cells(geolocated.select("lat", "lon").distinct()).filter(
        "scale > 0"
    )
    global_mode = cell_modes.filter("scale = 0").agg(F.max("predicted")).scalar()
    predictions = (
        join_null_safe(cells, cell_modes, ["scale", "cell"])
        .groupBy("lat", "lon")
        .agg(F.expr("max_by(predicted, scale) AS predicted"))
    )
    return (
        join_null_safe(geolocated, predictions, ["lat", "lon"], "left")
        .withColumn("predicted", F.coalesce("predicted", global_mode))
        .selectExpr(
            "record_id", "given", "predicted", "coalesce(given, predicted) AS filled"
        )
    )


def score_sea_views(listings: DataFrame, records: DataFrame) -> DataFrame:
    """Predict the probability of a sea view tag for each record with a description.

    Fits a logistic regression on unigrams and bigrams, using other ads' tags as labels. Descriptions
    repeated across months are deduplicated into one example, weighted by ``1 + ln(count)``.
    """
    label = F.when(
        F.array_size("amenities") > 0, flag(F.array_contains("amenities", SEA_VIEW))
    )
    train_df = (
        listings.filter("description != '' AND size(amenities) > 0")
        .groupBy("description", label.alias("label"))
        .agg(F.expr("1 + ln(count(1)) AS weight"))
    )
    scoring_df = records.select("record_id", "listing.description", "listing.amenities")
    scoring_df = scoring_df.filter("description != ''").withColumn("label", label)
    scored = _fit_predict_probability(
        _with_hashed_terms(train_df), _with_hashed_terms(scoring_df), penalty=0.3
    )
    return scored.selectExpr("record_id", "label", "chance AS score")


def delisting_risk(listings: DataFrame) -> DataFrame:
    """Predict the probability that each ad in the second-to-last snapshot is absent from the last.

    New and cheap ads are delisted sooner. The last snapshot only supplies the outcome, ``gone``.
    """
    dates = get_snapshot_dates(listings)
    scoring_snapshot = len(dates) - 1 if len(dates) >= 3 else 0
    ad_window = "PARTITION BY href ORDER BY snapshot"
    ads = checkpoint(
        listings.filter("href IS NOT NULL")
        .withColumn("y", F.log(amount("price") / amount("area")))
        .groupBy("href", SNAPSHOT_COLUMN)
        .agg(F.expr("min(y) AS y"), F.expr("min(struct(city, neighborhood)) AS place"))
        .withColumn("snapshot", snapshot_number(dates))
        .selectExpr(
            "*",
            f"row_number() OVER ({ad_window}) AS n_seen",
            f"int(NOT lead(snapshot) OVER ({ad_window}) <=> snapshot + 1) AS label",
        )
        .filter(f"snapshot <= {scoring_snapshot}")
    )
    plausible_log_rate = "IF(exp(y) BETWEEN {} AND {}, y, NULL)".format(
        *PLAUSIBLE_RATE_RANGE
    )
    place_means = ads.groupBy("place").agg(
        F.expr(f"avg({plausible_log_rate}) AS typical")
    )
    features = {
        "is_new": F.expr("int(n_seen = 1)"),
        "is_second": F.expr("int(n_seen = 2)"),
        "age_unknown": F.expr("int(n_seen = snapshot AND n_seen <= 2)"),
        # Zero out outliers: a rate far from the local mean is a rent or a typo, not a bargain.
        "dearness": F.expr("IF(abs(y - typical) < 1, round(y - typical, 2), 0)"),
    }
    features_df = join_null_safe(ads, place_means, ["place"]).withColumns(features)
    history = features_df.filter(f"snapshot < {scoring_snapshot}")
    train_df = history.groupBy(*features, "label").agg(F.count("*").alias("weight"))
    assemble = VectorAssembler(inputCols=list(features), outputCol="features").transform
    scored = _fit_predict_probability(
        assemble(train_df),
        assemble(features_df.filter(f"snapshot = {scoring_snapshot}")),
        1e-3,
    )
    return scored.selectExpr("href", "n_seen", "label AS gone", "chance AS risk")


def market_segments(listings: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Assign each plausible row a k-means segment by area and rate. Segment 1 is the cheapest.

    The model is fitted on distinct (price, area) pairs, weighted by row count.
    """
    valid_df = filter_plausible_prices(listings).filter("area BETWEEN 10 AND 1000")
    valid_df = valid_df.select("href", SNAPSHOT_COLUMN, "price", "area")
    offers = checkpoint(
        valid_df.groupBy("price", "area").agg(F.count("*").alias("weight"))
    )
    weighted_mean = "sum(weight * double({})) / sum(weight)".format
    features = ("ln(area)", "ln(price / area)")
    variance_exprs = [
        f"{weighted_mean(f'pow({expr}, 2)')} - pow({weighted_mean(expr)}, 2)"
        for expr in features
    ]
    variances = offers.selectExpr(*variance_exprs).first()
    if variances[0] is None:
        return valid_df.withColumn("segment", F.lit(1))
    scaled_features = [
        f"{expr} / {max(v, 1e-12) ** 0.5!r}D" for expr, v in zip(features, variances)
    ]
    train_df = offers.withColumn(
        "features", array_to_vector(F.array(*map(F.expr, scaled_features)))
    )
    # The default initialization favors outliers and would waste a cluster on a few typos.
    estimator = KMeans(
        k=k, initMode="random", seed=seed, weightCol="weight", maxIter=60, tol=5e-3
    )
    model = estimator.fit(train_df)
    cluster = _nearest_centroid(
        scaled_features, [centroid.tolist() for centroid in model.clusterCenters()]
    )
    mean_prices = dict(
        offers.groupBy(cluster).agg(F.expr(weighted_mean("price"))).collect()
    )
    ranking = sorted(mean_prices, key=mean_prices.get)
    return valid_df.withColumn(
        "segment", F.array_position(F.lit(ranking), cluster).cast("int")
    )


def _explode_grid_cells(locations: DataFrame) -> DataFrame:
    return locations.withColumn(
        "scale", F.explode(F.lit(list(_CELLS_PER_DEGREE)))
    ).withColumn(
        "cell", F.expr("struct(floor(lat * scale) AS y, floor(lon * scale) AS x)")
    )


def _with_hashed_terms(df: DataFrame) -> DataFrame:
    next_words = "slice(words, 2, size(words))"
    bigrams = (
        f"zip_with(words, {next_words}, (word, next) -> concat_ws(' ', word, next))"
    )
    terms = df.withColumn("words", word_sequence("description")).withColumn(
        "terms", F.expr(f"concat(words, {bigrams})")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hashing_tf.setBinary(True).transform(terms)


def _fit_predict_probability(
    train_df: DataFrame, scoring_df: DataFrame, penalty: float
) -> DataFrame:
    """Fit a weighted logistic regression and add ``chance``, the probability of label 1."""
    train_df = checkpoint(train_df.select("features", "label", "weight"))
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return scoring_df.withColumn(
            "chance", F.lit(0.5 if min_label is None else float(min_label))
        )
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=25, tol=1e-4
    )
    scored = estimator.fit(train_df).transform(scoring_df)
    return scored.withColumn("chance", vector_to_array("probability")[1])


def _nearest_centroid(
    feature_exprs: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    candidates = []
    for index, centroid in enumerate(centroids):
        squared_distance = " + ".join(
            f"pow({x} - ({c!r}D), 2)" for x, c in zip(feature_exprs, centroid)
        )
        candidates.append(f"struct({squared_distance} AS distance, {index} AS index)")
    return F.expr(f"array_min(array({', '.join(candidates)})).index")
