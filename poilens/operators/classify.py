"""Spatial classifiers of chain versus independent locations.

Model statistics are aggregates computed on the executors; only their few
resulting numbers (per-class counts, means and variances) reach the driver,
where they become literals of the scoring expressions.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poilens.functions.geo import BBox
from poilens.operators import neighbors as nb

FEATURES = ("lat", "lon")


def assemble_features(df: DataFrame, cols=FEATURES, label: str = "is_franchise") -> DataFrame:
    """Feature columns plus a double label (1.0 for chain)."""
    return df.select(*[c for c in df.columns if c not in (*cols, label)], *cols,
                     F.col(label).cast("double").alias("label"))


def holdout_flag(id_col: str, seed: int = 11, valid: float = 0.25) -> Column:
    """Held out when the first 8 hex digits of md5('<seed>:<id>') are below valid * 2^32.

    The flag depends only on the id, never on partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head < F.lit(int(valid * 2 ** 32))


def train_valid_split(df: DataFrame, id_col: str = "node_id", seed: int = 11,
                      valid: float = 0.25) -> DataFrame:
    return df.withColumn("is_valid", holdout_flag(id_col, seed, valid))


def feature_stats(train: DataFrame, cols=FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature (one row collected)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]], prefix: str = "z_") -> DataFrame:
    """z-scores with training statistics; a zero deviation divides by 1."""
    out = df
    for c, (mean, std) in stats.items():
        scale = std if std else 1.0
        out = out.withColumn(f"{prefix}{c}", (F.col(c) - F.lit(mean)) / F.lit(scale))
    return out


def class_counts(train: DataFrame, label: str = "label") -> dict[float, int]:
    return {r[label]: r["n"] for r in
            train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def balanced_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Weight N / (C * N_c): each class weighs N / C in total."""
    counts = class_counts(train, label)
    total, classes = sum(counts.values()), len(counts)
    w = F.lit(None).cast("double")
    for lab, n in counts.items():
        w = F.when(F.col(label) == F.lit(lab), F.lit(total / (classes * n))).otherwise(w)
    return train.withColumn("weight", w)


# ----------------------------------------------------------- Gaussian naive Bayes

def gaussian_nb(train: DataFrame, cols=FEATURES, label: str = "label",
                smoothing: float = 1e-9) -> DataFrame:
    """Per (label, feature): prior, mean and population variance plus
    ``smoothing`` times the largest feature variance over all training rows."""
    overall = train.agg(*[F.var_pop(c).alias(c) for c in cols]).collect()[0]
    eps = smoothing * max(overall[c] or 0.0 for c in cols)
    total = train.count()
    per = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"_m_{c}") for c in cols],
        *[F.var_pop(c).alias(f"_v_{c}") for c in cols])
    stacked = None
    for c in cols:
        part = per.select(label, F.lit(c).alias("feature"),
                          (F.col("_n") / F.lit(float(total))).alias("prior"),
                          F.col(f"_m_{c}").alias("mean"),
                          (F.col(f"_v_{c}") + F.lit(eps)).alias("var"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


def nb_scores(df: DataFrame, params: list, cols=FEATURES) -> DataFrame:
    """Add ``prediction``: the chain score beats the independent score.

    score_c = log prior_c - 1/2 sum_f [log(2 pi var) + (x_f - mean)^2 / var];
    a class absent from training scores minus infinity, equal scores give false.
    """
    by = {}
    for r in params:
        by.setdefault(float(r["label"]), {})[r["feature"]] = (r["prior"], r["mean"], r["var"])

    def score(lab: float) -> Column:
        if lab not in by:
            return F.lit(float("-inf"))
        s = None
        for c in cols:
            prior, mean, var = by[lab][c]
            term = F.lit(math.log(2 * math.pi * var)) + (F.col(c) - F.lit(mean)) ** 2 / F.lit(var)
            s = term if s is None else s + term
        prior = by[lab][cols[0]][0]
        return F.lit(math.log(prior)) - F.lit(0.5) * s

    return df.withColumn("prediction", score(1.0) > score(0.0))


# ------------------------------------------------------------------ k-nearest

def knn_vote(queries: DataFrame, train: DataFrame, k: int = 4, query_id: str = "node_id",
             train_id: str = "node_id") -> DataFrame:
    """Exact unweighted vote of the ``k`` nearest training rows (raw degrees).

    Ties in distance go to the smaller training id; true only when more than
    half of the neighbours are chains, so 2-2 gives false.
    Returns ``query_id, chains, prediction``.
    """
    refs = train.select(F.col(train_id).alias("_tid"), "lat", "lon", "label")
    found = nb.nearest_neighbours(queries.select(query_id, "lat", "lon"), refs, k,
                                  query_id=query_id, ref_id="_tid", ref_cols=("label",),
                                  metric=nb.EUCLIDEAN, only_cols=True)
    votes = found.groupBy(query_id).agg(
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("int").alias("chains"),
        F.count(F.lit(1)).alias("_k"))
    return votes.select(query_id, "chains", (F.col("chains") * 2 > F.col("_k")).alias("prediction"))


def neighbour_votes_by_fold(points: DataFrame, ks: tuple[int, ...], block: float = 0.0) -> DataFrame:
    """Accuracy of the nearest-neighbour vote for each k when whole folds are held out.

    ``points`` has ``node_id, lat, lon, label`` and ``fold``. Each point is predicted
    from the points of all other folds, by one search for the largest k. ``block`` is the
    width in degrees of the map blocks that share a fold, if they do."""
    folds = [r[0] for r in points.select("fold").distinct().collect()]
    others = F.array_remove(F.array(*[F.lit(f) for f in folds]), F.col("fold"))
    refs = points.select("label", "lat", "lon", F.col("node_id").alias("_tid"), F.explode(others).alias("fold"))
    queries = points.withColumn("query", F.struct("node_id", "label"))
    found = nb.nearest_neighbours(queries, refs, max(ks), query_id="query", ref_id="_tid", ref_cols=("label",), metric=nb.EUCLIDEAN, group_cols=("fold",),
                                  only_cols=True, apart=block)
    votes = found.groupBy("query").agg(*[F.avg(F.when(F.col("rank") <= k, F.col("label"))).alias(f"_{k}") for k in ks])
    each = F.array(*[F.struct(F.lit(k).alias("k"), (F.col(f"_{k}") > 0.5).alias("is_chain")) for k in ks])
    right = (F.col("is_chain") == (F.col("label") == 1.0)).cast("double")
    return (votes.withColumn("label", F.col("query.label")).select("label", F.inline(each)).groupBy("k")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(right).alias("accuracy"), F.avg(F.when(F.col("label") == 1.0, right)).alias("chain_recall"),
                 F.avg(F.when(F.col("label") == 0.0, right)).alias("independent_recall")))


# --------------------------------------------------------------- random forest

def random_forest(train: DataFrame, features=("z_lat", "z_lon"), trees: int = 100, depth: int = 3,
                  min_leaf: int = 6, seed: int = 11, max_bins: int = 256,
                  id_col: str = "node_id") -> PipelineModel:
    """Class-balanced forest: one candidate feature per split, seeded.

    Rows are hash-partitioned by id and sorted before fitting, so the fit does
    not depend on how the input happened to be partitioned.
    """
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = train.repartition(parts, id_col).sortWithinPartitions(id_col)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                    numTrees=trees, maxDepth=depth, minInstancesPerNode=min_leaf,
                                    featureSubsetStrategy="1", maxBins=max_bins, seed=seed)
    return Pipeline(stages=[assembler, forest]).fit(ordered)


def forest_predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add boolean ``prediction`` (true for chain)."""
    out = model.transform(df)
    return out.withColumn("prediction", F.col("prediction") == 1.0).drop(
        "features", "rawPrediction", "probability")


# ------------------------------------------------------------------ grids

def make_grid(spark, bbox: BBox, n: int = 130) -> DataFrame:
    """n x n evenly spaced nodes over ``bbox``, ends included; ``ix`` runs along longitude."""
    nodes = spark.range(n * n).select(
        (F.col("id") / n).cast("int").alias("ix"), (F.col("id") % n).cast("int").alias("iy"))
    return nodes.select(
        "ix", "iy",
        (F.lit(bbox.lat_min) + F.col("iy") * F.lit(bbox.lat_span) / F.lit(n - 1)).alias("lat"),
        (F.lit(bbox.lon_min) + F.col("ix") * F.lit(bbox.lon_span) / F.lit(n - 1)).alias("lon"))


def class_code(prediction: Column) -> Column:
    """1 for independent, 0 for chain, null otherwise."""
    return F.when(~prediction, F.lit(1)).when(prediction, F.lit(0)).cast("int")


def accuracy(predictions: DataFrame, by: str = "model") -> DataFrame:
    """Share of rows whose prediction equals the label, per model."""
    hit = (F.col("prediction").cast("double") == F.col("label")).cast("double")
    return predictions.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy"))


def recall(predictions: DataFrame, by: str = "model") -> DataFrame:
    """Per model and label, the share of rows predicted as their own label."""
    hit = (F.col("prediction").cast("double") == F.col("label")).cast("double")
    return predictions.groupBy(by, "label").agg(F.count(F.lit(1)).alias("rows"),
                                                F.avg(hit).alias("recall"))
