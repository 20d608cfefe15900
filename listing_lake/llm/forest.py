"""Train a random forest with MLlib and export it to NumPy arrays for inference in any task."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.sources.files import join
from listing_lake.sources.scratch import make_scratch_path


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees, stored as flat arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_share: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, averaged over the leaves it reaches."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            goes_left = features[rows, self.feature[nodes]] <= self.threshold[nodes]
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.positive_share[nodes].mean(axis=1)


def train_forest(
    train_df: DataFrame, n_trees: int, max_depth: int, seed: int
) -> Forest:
    """Train a random forest on an array column ``features`` and a boolean column ``label``.

    At most ``n_trees * 2 ** (max_depth + 1)`` nodes are collected to the driver.
    """
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    vectors = train_df.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("label").cast("double"),
    )
    model_path = make_scratch_path(train_df.sparkSession, "forest")
    classifier.fit(vectors).save(model_path)
    nodes = (
        train_df.sparkSession.read.parquet(join(model_path, "data"))
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID AS tree",
            "id",
            "greatest(split.featureIndex, 0) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "IF(leftChild < 0, id, leftChild) AS left",
            "IF(rightChild < 0, id, rightChild) AS right",
            "1 - impurityStats[0] / aggregate(impurityStats, 0D, (a, b) -> a + b) AS share",
        )
        .toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
    )
    tree, node_id, feature, threshold, left, right, prob = (
        c.to_numpy() for c in nodes.columns
    )
    roots = np.flatnonzero(node_id == 0)
    return Forest(
        roots, feature, threshold, roots[tree] + left, roots[tree] + right, prob
    )
