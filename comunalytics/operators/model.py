"""Boosted-tree model of the vulnerability score: features, folds, fitting, metrics and explanations.

Training rows are district-years, so the model tables are small; the work
that grows with data (feature building, fold assignment, scoring and
per-row attributions) stays in Spark. Attributions are exact path-dependent
Shapley values of the fitted trees (Lundberg et al., 2018), computed
per Arrow batch from the saved node table.
"""

from __future__ import annotations

import math
import sys
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comunalytics.operators.indices import INDEX_COLUMNS

# The attribution kernel runs in Python workers; ship this module's code with
# the task so that workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = INDEX_COLUMNS + ["year_norm"]
KEY = ["city", "territory", "year"]
# Tree parameters of the published model: squared-error boosting, 200 trees of depth 3.
DEFAULT_PARAMS = {"maxIter": 200, "maxDepth": 3, "stepSize": 0.1, "seed": 42}


def build_features(index: DataFrame, label: str = "score") -> DataFrame:
    """Training rows: the six sub-indices, ``year_norm`` and ``label`` for rows with a score."""
    rows = index.filter(F.col(label).isNotNull())
    span = rows.agg(F.min("year").alias("y_lo"), F.max("year").alias("y_hi")).withColumn("__one", F.lit(1))
    out = rows.withColumn("__one", F.lit(1)).join(F.broadcast(span), "__one").drop("__one")
    year_norm = (F.col("year") - F.col("y_lo")) / F.greatest(F.col("y_hi") - F.col("y_lo"), F.lit(1))
    return out.select(*KEY, *INDEX_COLUMNS, year_norm.cast("double").alias("year_norm"),
                      F.col(label).alias("label"))


def positions(features: DataFrame) -> DataFrame:
    """1-based position in (year, city, territory) order, without a global sort in one task.

    Rows are numbered within each year and offset by the counts of earlier years.
    """
    per_year = features.groupBy("year").agg(F.count(F.lit(1)).alias("n_year"))
    offsets = per_year.withColumn("offset", F.coalesce(F.sum("n_year").over(
        Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("year").orderBy("city", "territory"))
    return (features.withColumn("__within", within)
            .join(F.broadcast(offsets.select("year", "offset")), "year")
            .withColumn("position", (F.col("offset") + F.col("__within")).cast("long"))
            .drop("__within", "offset"))


def walk_forward_folds(features: DataFrame, max_folds: int = 5) -> DataFrame:
    """Expanding-window folds: ``k = max(2, min(years - 1, max_folds))`` and ``t = n div (k + 1)``.

    Fold i trains on positions up to ``n - (k - i + 1)·t`` and tests on the next t.
    """
    pos = positions(features)
    sizes = features.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("year").alias("y")) \
        .withColumn("k", F.greatest(F.lit(2), F.least(F.col("y") - 1, F.lit(max_folds)))) \
        .withColumn("t", F.floor(F.col("n") / (F.col("k") + 1))) \
        .withColumn("__one", F.lit(1))
    p = pos.withColumn("__one", F.lit(1)).join(F.broadcast(sizes), "__one")
    folds = F.sequence(F.lit(1), F.col("k").cast("int"))
    p = p.withColumn("fold", F.explode(folds))
    cut = F.col("n") - (F.col("k") - F.col("fold") + 1) * F.col("t")
    role = (F.when(F.col("position") <= cut, "train")
            .when(F.col("position") <= cut + F.col("t"), "test"))
    return (p.withColumn("role", role).filter(F.col("role").isNotNull())
            .select(F.col("fold").cast("int"), *KEY, "position", "role", *FEATURES, "label"))


def whole_year_folds(rows: DataFrame, max_folds: int = 5) -> DataFrame:
    """Expanding-window folds cut at year borders: every row once per fold it takes part in, with ``fold`` and ``role``.

    Of ``y`` distinct years, ``k = min(y - 1, max_folds)`` folds test on ``t = y div (k + 1)`` years each. Fold i trains
    on all rows of the earliest ``y - (k - i + 1)·t`` years and tests on those of the next t, so no year is in
    both. With fewer than two years there are no folds.
    """
    order = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    years = rows.select("year").distinct().withColumns(  # a row per year, however many rows there are
        {"nth": F.count("year").over(order), "y": F.count("year").over(Window.partitionBy(F.lit(1)))})
    k = F.least(F.col("y") - 1, F.lit(max_folds)).cast("int")
    parts = years.where("y > 1").withColumn("k", k).select("*", F.explode(F.sequence(F.lit(1), k)).alias("fold"))
    size = F.floor(F.col("y") / (F.col("k") + 1))
    last = F.col("y") - (F.col("k") - F.col("fold") + 1) * size
    role = F.when(F.col("nth") <= last, "train").when(F.col("nth") <= last + size, "test")
    return rows.join(parts.select("year", "fold", role.alias("role")).where("role is not null"), "year")


def next_year_targets(features: DataFrame) -> DataFrame:
    """Add ``target``, the label of the same district one year later, or null."""
    later = features.select("city", "territory", (F.col("year") - 1).alias("year"), F.col("label").alias("target"))
    return features.join(later, KEY, "left")


def pipeline(params=None, features=FEATURES) -> Pipeline:
    """Feature assembly plus MLlib gradient-boosted regression trees (squared error)."""
    p = dict(DEFAULT_PARAMS, **(params or {}))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", lossType="squared", **p)
    return Pipeline(stages=[assembler, gbt])


def fit(train: DataFrame, params=None) -> PipelineModel:
    """Fit the model on the training rows."""
    return pipeline(params).fit(train)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted model, replacing any earlier one."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved model for batch scoring."""
    return PipelineModel.load(path)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Input columns plus ``prediction``."""
    return model.transform(df).drop("features")


def regression_metrics(pred: DataFrame, by=("fold",)) -> DataFrame:
    """RMSE, MAE and ``R² = 1 - SSE/SST`` per group, in one aggregate."""
    err = F.col("prediction") - F.col("label")
    g = pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"), F.avg(F.abs(err)).alias("mae"),
        F.var_pop("label").alias("variance"))
    sst = F.col("n") * F.col("variance")
    return g.select(*by, F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), "mae",
                    (1 - F.col("sse") / F.when(sst != 0, sst)).alias("r2"))


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """The saved trees as rows: tree, weight, node, split feature and threshold, children, value, cover, gain."""
    stages = load_model(model_path).stages
    idx = next(i for i, s in enumerate(stages) if s.__class__.__name__ == "GBTRegressionModel")
    base = f"{model_path.rstrip('/')}/stages/{idx}_{stages[idx].uid}"
    data = spark.read.parquet(f"{base}/data")
    weights = spark.read.parquet(f"{base}/treesMetadata").select(
        F.col("_1").alias("treeID"), F.col("_3").alias("weight"))
    n = data.select("treeID", F.col("nodeData.id").alias("node"),
                    F.col("nodeData.split.featureIndex").alias("feature"),
                    F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
                    F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
                    F.col("nodeData.prediction").alias("value"),
                    F.col("nodeData.rawCount").cast("double").alias("cover"),
                    F.col("nodeData.gain").alias("gain"))
    return n.join(weights, "treeID")


def gain_importance(nodes: DataFrame, spark: SparkSession, features=FEATURES) -> DataFrame:
    """Share of total split gain per feature (0 for unused features), ranked.

    A node's stored gain is per row, so each split counts with the rows it divides.
    """
    names = spark.createDataFrame([(i, f) for i, f in enumerate(features)], "feature_idx int, feature string")
    g = (nodes.filter(F.col("left") >= 0).groupBy(F.col("feature").alias("feature_idx"))
         .agg(F.sum(F.col("gain") * F.col("cover")).alias("gain")))
    out = names.join(g, "feature_idx", "left").withColumn("gain", F.coalesce("gain", F.lit(0.0)))
    total = F.sum("gain").over(Window.partitionBy())
    out = out.withColumn("share", F.when(total > 0, F.col("gain") / total).otherwise(F.lit(0.0)))
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("share"), "feature"))) \
        .select("feature", "share", "rank")


def _tree_arrays(pdf: pd.DataFrame):
    trees = []
    for tid, t in pdf.groupby("treeID"):
        t = t.sort_values("node")
        size = int(t["node"].max()) + 1
        arr = {k: np.zeros(size) for k in ("threshold", "value", "cover")}
        feat = np.full(size, -1, dtype=np.int64)
        left = np.full(size, -1, dtype=np.int64)
        right = np.full(size, -1, dtype=np.int64)
        for r in t.itertuples(index=False):
            i = int(r.node)
            feat[i] = int(r.feature) if r.left >= 0 else -1
            left[i], right[i] = int(r.left), int(r.right)
            arr["threshold"][i] = float(r.threshold) if r.left >= 0 else 0.0
            arr["value"][i], arr["cover"][i] = float(r.value), float(r.cover)
        trees.append((float(t["weight"].iloc[0]), feat, arr["threshold"], left, right, arr["value"], arr["cover"]))
    return trees


def _tree_shap(x: np.ndarray, tree, n_features: int):
    """Exact path-dependent Shapley values of one tree for a batch, by subsets of its split features."""
    weight, feat, thr, left, right, value, cover = tree
    used = sorted({int(f) for f in feat if f >= 0})
    m = len(used)
    rows = x.shape[0]

    def expect(node, known):
        if left[node] < 0:
            return np.full(rows, value[node])
        lv, rv = expect(left[node], known), expect(right[node], known)
        f = feat[node]
        if f in known:
            return np.where(x[:, f] <= thr[node], lv, rv)
        return (cover[left[node]] * lv + cover[right[node]] * rv) / cover[node]

    cache = {}

    def v(subset):
        if subset not in cache:
            cache[subset] = expect(0, set(subset))
        return cache[subset]

    phi = np.zeros((rows, n_features))
    for j, fj in enumerate(used):
        others = [f for f in used if f != fj]
        for size in range(m):
            w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
            for s in combinations(others, size):
                phi[:, fj] += w * (v(tuple(sorted(s + (fj,)))) - v(tuple(s)))
    return weight * phi, weight * v(())[0] if rows else weight * 0.0


def explain_rows(features: DataFrame, nodes: DataFrame, feature_names=FEATURES, key=KEY) -> DataFrame:
    """Per-row, per-feature additive attributions and the model's expected output.

    The node table is bounded by the model size (trees × nodes per tree) and is
    broadcast; rows are processed in Arrow batches with NumPy.
    """
    spark = features.sparkSession
    trees = _tree_arrays(nodes.toPandas())
    bc = spark.sparkContext.broadcast(trees)
    names = list(feature_names)
    base = float(sum(_tree_shap(np.zeros((1, len(names))), t, len(names))[1] for t in trees))

    def run(batches):
        ts = bc.value
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float)
            phi = np.zeros((len(pdf), len(names)))
            for t in ts:
                phi += _tree_shap(x, t, len(names))[0]
            out = pdf[list(key)].loc[pdf.index.repeat(len(names))].reset_index(drop=True)
            out["feature"] = names * len(pdf)
            out["attribution"] = phi.reshape(-1)
            out["base_value"] = base
            yield out

    schema = ", ".join([f"{k} {features.schema[k].dataType.simpleString()}" for k in key]
                       + ["feature string", "attribution double", "base_value double"])
    return features.select(*key, *names).mapInPandas(run, schema)


def mean_abs_attribution(attr: DataFrame) -> DataFrame:
    """Mean absolute attribution per feature, its share of the total, ranked."""
    g = attr.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs"))
    total = F.sum("mean_abs").over(Window.partitionBy())
    g = g.withColumn("share", F.when(total > 0, F.col("mean_abs") / total).otherwise(F.lit(0.0)))
    return g.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs"), "feature")))


def compare_importances(gain: DataFrame, shap: DataFrame) -> DataFrame:
    """Gain and attribution shares side by side, with cumulative gain share and rank shift."""
    j = gain.select("feature", F.col("share").alias("gain_share"), F.col("rank").alias("gain_rank")) \
        .join(shap.select("feature", F.col("share").alias("shap_share"), F.col("rank").alias("shap_rank")),
              "feature")
    cum = F.sum("gain_share").over(Window.orderBy("gain_rank").rowsBetween(Window.unboundedPreceding, 0))
    return j.select("feature", "gain_share", cum.alias("gain_cumulative"), "gain_rank", "shap_share",
                    "shap_rank", (F.col("shap_rank") - F.col("gain_rank")).alias("rank_shift"))
