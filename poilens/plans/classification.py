"""Can location alone tell chains from independents? Three spatial classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.functions.geo import STUDY_AREA, BBox, mercator_cell, valid_coordinates
from poilens.operators import classify as cl
from poilens.plans.common import restaurants
from poilens.session import materialize, scratch_path
from poilens.sources.tables import load_table

SEED = 11
VALID_SHARE = 0.25
K = 4


def training_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current restaurant with valid coordinates: lat, lon and a 0/1 label."""
    rest = restaurants(spark, data_dir, "lat", "lon").filter(valid_coordinates())
    return rest.select("node_id", "lat", "lon", F.col("is_franchise").cast("double").alias("label"))


def _split(spark, data_dir, seed=SEED, valid=VALID_SHARE) -> DataFrame:
    """Labelled points with the holdout flag, written once for all models."""
    return materialize(cl.train_valid_split(training_points(spark, data_dir), "node_id", seed, valid))


def train_valid_split(spark: SparkSession, data_dir: str, seed: int = SEED,
                      valid: float = VALID_SHARE) -> DataFrame:
    """Seeded, repeatable holdout of a quarter of the points."""
    pts = training_points(spark, data_dir)
    return cl.train_valid_split(pts, "node_id", seed, valid).select("node_id", "is_valid")


def _standardized(split: DataFrame) -> DataFrame:
    stats = cl.feature_stats(split.filter(~F.col("is_valid")))
    return cl.standardize(split, stats)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of both coordinates from training statistics, for every row."""
    return _standardized(_split(spark, data_dir)).select("node_id", "z_lat", "z_lon")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balancing weight of every training row."""
    train = _split(spark, data_dir).filter(~F.col("is_valid"))
    return cl.balanced_weights(train).select("node_id", "label", "weight")


def gaussian_nb_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priors, means and smoothed variances of Gaussian naive Bayes."""
    train = _split(spark, data_dir).filter(~F.col("is_valid"))
    return cl.gaussian_nb(train).select("label", "feature", "prior", "mean", "var")


def _fit_forest(split: DataFrame, model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    scaled = _standardized(split)
    train = cl.balanced_weights(scaled.filter(~F.col("is_valid")))
    model = cl.random_forest(train, seed=SEED)
    if model_path:
        model.write().overwrite().save(model_path)
        model = PipelineModel.load(model_path)
    return model, scaled


def random_forest_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out predictions of the class-balanced forest.

    The fitted model is saved to ``model_path`` (a new folder by default) and
    the predictions come from the reloaded copy.
    """
    split = _split(spark, data_dir)
    model, scaled = _fit_forest(split, model_path or scratch_path(spark, "forest"))
    held = scaled.filter(F.col("is_valid"))
    return cl.forest_predict(model, held).select("node_id", "label", "prediction")


def knn_validation_predictions(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Exact k-nearest-neighbour vote for every held-out row."""
    split = _split(spark, data_dir)
    held = split.filter(F.col("is_valid"))
    votes = cl.knn_vote(held, split.filter(~F.col("is_valid")), k)
    return held.select("node_id", "label").join(votes, "node_id").select(
        "node_id", "label", "chains", "prediction")


def _nb_params(train: DataFrame) -> list:
    # One row per (label, feature): at most four rows.
    return cl.gaussian_nb(train).collect()


def _heldout_predictions(spark, data_dir, surface_dir: str | None = None,
                         bbox: BBox = STUDY_AREA, n: int = 130) -> DataFrame:
    split = _split(spark, data_dir)
    train = split.filter(~F.col("is_valid"))
    held = split.filter(F.col("is_valid"))

    model, scaled = _fit_forest(split)
    forest = cl.forest_predict(model, scaled.filter(F.col("is_valid"))).select(
        F.lit("random_forest").alias("model"), "node_id", "label", "prediction")

    params = _nb_params(train)
    bayes = cl.nb_scores(held, params).select(
        F.lit("gaussian_nb").alias("model"), "node_id", "label", "prediction")

    votes = cl.knn_vote(held, train, K)
    knn = held.join(votes, "node_id").select(
        F.lit("knn").alias("model"), "node_id", "label", "prediction")

    if surface_dir:
        grid = cl.make_grid(spark, bbox, n)
        stats = cl.feature_stats(train)
        surfaces = {
            "random_forest": cl.forest_predict(model, cl.standardize(grid, stats)),
            "gaussian_nb": cl.nb_scores(grid, params),
            "knn": _knn_surface(grid, train),
        }
        for name, surf in surfaces.items():
            (surf.select("ix", "iy", "lat", "lon", "prediction",
                         cl.class_code(F.col("prediction")).alias("class_code"))
                 .write.mode("overwrite").parquet(f"{surface_dir}/{name}"))
    return forest.unionByName(bayes).unionByName(knn)


def classify_chain_locations(spark: SparkSession, data_dir: str, surface_dir: str | None = None) -> DataFrame:
    """Held-out accuracy of the forest, naive Bayes and nearest-neighbour models.

    All three are fitted on the same training rows; each model's decision
    surface is written under ``surface_dir`` (a new folder by default).
    """
    surface_dir = surface_dir or scratch_path(spark, "surfaces")
    preds = _heldout_predictions(spark, data_dir, surface_dir)
    return cl.accuracy(preds).select("model", "rows", "accuracy")


def class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class recall of each model on held-out rows."""
    return cl.recall(_heldout_predictions(spark, data_dir)).select("model", "label", "rows", "recall")


def _knn_surface(grid: DataFrame, train: DataFrame, k: int = K) -> DataFrame:
    nodes = grid.withColumn("node", F.col("ix") * 1_000_000 + F.col("iy"))
    votes = cl.knn_vote(nodes, train, k, query_id="node")
    return nodes.join(votes, "node").drop("node", "chains")


def _surface(df: DataFrame) -> DataFrame:
    return df.select("ix", "iy", "lat", "lon", "prediction",
                     cl.class_code(F.col("prediction")).alias("class_code"))


def knn_decision_surface(spark: SparkSession, data_dir: str, n: int = 130,
                         bbox: BBox = STUDY_AREA) -> DataFrame:
    """Four-nearest-neighbour class at every node of the 130 x 130 grid."""
    train = _split(spark, data_dir).filter(~F.col("is_valid"))
    return _surface(_knn_surface(cl.make_grid(spark, bbox, n), train))


def nb_decision_surface(spark: SparkSession, data_dir: str, n: int = 130,
                        bbox: BBox = STUDY_AREA) -> DataFrame:
    """Gaussian naive Bayes class at every grid node."""
    train = _split(spark, data_dir).filter(~F.col("is_valid"))
    return _surface(cl.nb_scores(cl.make_grid(spark, bbox, n), _nb_params(train)))


def forest_decision_surface(spark: SparkSession, data_dir: str, n: int = 130,
                            bbox: BBox = STUDY_AREA) -> DataFrame:
    """Random-forest class at every grid node (coordinates standardised first)."""
    split = _split(spark, data_dir)
    model, _ = _fit_forest(split)
    stats = cl.feature_stats(split.filter(~F.col("is_valid")))
    return _surface(cl.forest_predict(model, cl.standardize(cl.make_grid(spark, bbox, n), stats)))


def listing_area_type(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Chain-dominated surroundings of each listing by the vote of its 4 nearest restaurants."""
    listings = (load_table(spark, data_dir, "listings").dropDuplicates(["listing_id"])
                .filter(valid_coordinates("latitude", "longitude"))
                .select("listing_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    refs = materialize(training_points(spark, data_dir))
    votes = cl.knn_vote(listings, refs, k, query_id="listing_id")
    return votes.select("listing_id", "chains", F.col("prediction").alias("chain_area"))


def neighbour_model_tuning(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (1, 2, 4, 8, 16, 32), folds: int = 5,
                           seed: int = SEED) -> DataFrame:
    """Accuracy of the nearest-neighbour model by number of neighbours, with whole map blocks held out."""
    cx, cy = mercator_cell("lat", "lon", 11, 16)
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), cx.cast("string"), cy.cast("string")).cast("binary"))
    fold = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % folds
    points = training_points(spark, data_dir).withColumn("fold", fold)
    return cl.neighbour_votes_by_fold(materialize(points), ks, block=360.0 * 16 / (256 << 11))
