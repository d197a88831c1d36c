"""Click-through-rate modelling on typed click samples.

Statistics of the sample columns, the item CTR as a ready-made click score
(ROC/F1 curve and areas), mean imputation, embedding interaction features,
the shared click feature pipeline in three variants, and the click models:
naive Bayes, boosted trees feeding logistic regression on leaf indicators
(with readable leaf rules), factorization machines (Spark's gradient solver
and a full-batch quasi-Newton fit), an FM click-count regression, the
eight-model comparison, and saving/reloading fitted models for scoring.
"""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (FMClassifier, GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes, RandomForestClassifier)
from pyspark.ml.feature import (Imputer, MinMaxScaler, OneHotEncoder, OneHotEncoderModel, QuantileDiscretizer,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCol, Param, Params, TypeConverters
from pyspark.ml.regression import FMRegressor
from pyspark.ml.stat import Correlation
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlab.functions.columns import dot, norm2, seeded_split
from feedlab.operators.evaluation import curve_areas, roc_curve
from feedlab.operators.neighbors import nearest_vectors
from feedlab.session import fresh_subdir

# The typed click-sample export, as declared by its producer.
SAMPLE_SCHEMA = ("user_id bigint, item_id bigint, category_id int, content_type string, timestamp string, "
                 "user_item_click bigint, user_item_imp double, item_ctr double, is_new_user int, "
                 "user_embedding array<double>, item_embedding array<double>, label int")
NUMERIC = ["user_item_click", "user_item_imp", "item_ctr", "is_new_user", "label"]
ID_COLS = ["user_id", "item_id", "timestamp", "label"]
VARIANTS = ("plain", "cosine", "product")


def samples_of(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(SAMPLE_SCHEMA).parquet(f"{base.rstrip('/')}/ctr_samples.parquet")


# ---------------------------------------------------------------- statistics

def describe_columns(samples: DataFrame, columns: list[str] = NUMERIC) -> DataFrame:
    """count, mean, sample stddev, min and max of each column as a double, in one aggregate pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = samples.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("count"),
                              F.col(f"{c}__mean").alias("mean"),
                              F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
                              F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
                     for c in columns])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def correlations(samples: DataFrame, columns: list[str] = NUMERIC) -> DataFrame:
    """Pearson and Spearman (tied values get their mean rank) for each ordered column pair.

    Both matrices come from Spark's distributed correlation over one assembled
    vector column; a constant column yields null.
    """
    rows = samples.filter(F.col("item_ctr").isNotNull()).select(
        *[F.col(c).cast("double").alias(c) for c in columns])
    vec = VectorAssembler(inputCols=columns, outputCol="v").transform(rows).select("v")
    pear = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    spear = Correlation.corr(vec, "v", "spearman").first()[0].toArray()

    def clean(x: float):
        return None if np.isnan(x) else float(x)

    out = [(columns[i], columns[j], clean(pear[i, j]), clean(spear[i, j]))
           for i in range(len(columns)) for j in range(i + 1, len(columns))]
    return samples.sparkSession.createDataFrame(out, "col_a string, col_b string, pearson double, spearman double")


def ctr_as_score(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("item_ctr").isNotNull()).select("content_type", F.col("item_ctr").alias("score"),
                                                                "label")


def item_ctr_roc(samples: DataFrame) -> DataFrame:
    return roc_curve(ctr_as_score(samples), "score", "label").select(
        "threshold", "tp", "fp", "tpr", "fpr", "precision", "f1", "best")


def item_ctr_areas(samples: DataFrame) -> DataFrame:
    """Per content type and over all rows ('all'): rows, positives and both curve areas."""
    scored = ctr_as_score(samples)
    both = scored.unionByName(scored.withColumn("content_type", F.lit("all")))
    return curve_areas(both, "score", "label", ["content_type"]).select(
        "content_type", F.col("rows").cast("bigint"), F.col("positives").cast("bigint"), "auc_roc", "auc_pr")


def impute_ctr(samples: DataFrame) -> DataFrame:
    """Missing (null or NaN) item CTR replaced by the mean of the present values."""
    flagged = samples.withColumn("imputed", F.col("item_ctr").isNull() | F.isnan("item_ctr"))
    model = Imputer(inputCols=["item_ctr"], outputCols=["ctr_filled"], strategy="mean").fit(flagged)
    return model.transform(flagged).select("user_id", "item_id", "timestamp",
                                           F.col("ctr_filled").alias("item_ctr"), "imputed")


# ---------------------------------------------------------------- interaction features

def embedding_cosine(u: Column, v: Column) -> Column:
    """Cosine of two arrays; 0 when either norm is 0; null when either is null or lengths differ."""
    ok = u.isNotNull() & v.isNotNull() & (F.size(u) == F.size(v))
    cos = F.when((norm2(u) == 0) | (norm2(v) == 0), F.lit(0.0)).otherwise(dot(u, v) / (norm2(u) * norm2(v)))
    return F.when(ok, cos)


def embedding_product(u: Column, v: Column) -> Column:
    """Element-wise product, same length and order; null when either is null or lengths differ."""
    ok = u.isNotNull() & v.isNotNull() & (F.size(u) == F.size(v))
    return F.when(ok, F.zip_with(u, v, lambda a, b: a * b))


def interactions(samples: DataFrame) -> DataFrame:
    u, v = F.col("user_embedding"), F.col("item_embedding")
    return samples.select(*ID_COLS, embedding_cosine(u, v).alias("cosine"), embedding_product(u, v).alias("product"))


# ---------------------------------------------------------------- candidates

def latest_vectors(samples: DataFrame, key: str, embedding: str) -> DataFrame:
    """The vector of each ``key`` in its latest sample that has one: id and vector."""
    full = samples.filter((F.size(embedding) > 0) & ~F.exists(embedding, lambda x: x.isNull()))
    return full.groupBy(F.col(key).alias("id")).agg(F.max(F.struct("timestamp", embedding))[embedding].alias("vector"))


def item_candidates_query(spark: SparkSession, base: str) -> DataFrame:
    """For every user the ten items whose embeddings lie nearest to the user's, found through an index of cells."""
    samples = samples_of(spark, base)
    near = nearest_vectors(latest_vectors(samples, "user_id", "user_embedding"), latest_vectors(samples, "item_id", "item_embedding"))
    return near.select(F.col("id").alias("user_id"), "rank", F.col("neighbor").alias("item_id"), "distance")


# ---------------------------------------------------------------- feature pipeline

def model_rows(samples: DataFrame) -> DataFrame:
    """Rows the click models use (CTR and both embeddings present), with the stateless extra columns:
    embedding vectors, their cosine and their element-wise product."""
    u, v = F.col("user_embedding"), F.col("item_embedding")
    rows = samples.filter(F.col("item_ctr").isNotNull() & u.isNotNull() & v.isNotNull())
    return rows.select(
        *ID_COLS, "content_type", "item_ctr", F.col("user_item_click").cast("double").alias("clicks"),
        F.col("user_item_imp").cast("double").alias("impressions"),
        F.col("is_new_user").cast("double").alias("new_user"),
        array_to_vector(u).alias("user_vec"), array_to_vector(v).alias("item_vec"),
        F.coalesce(embedding_cosine(u, v), F.lit(0.0)).alias("cosine"),
        array_to_vector(F.coalesce(embedding_product(u, v), F.array().cast("array<double>"))).alias("product"),
        F.col("label").cast("double").alias("y"))


def split_rows(rows: DataFrame, seed: int = 42, train_fraction: float = 0.7):
    key = F.concat_ws("|", F.col("user_id").cast("string"), F.col("item_id").cast("string"), F.col("timestamp"))
    return seeded_split(rows, key, train_fraction, seed)


def feature_pipeline(variant: str = "plain", with_clicks: bool = True) -> Pipeline:
    """One-hot content type (all levels), CTR in 100 quantile bins, counters and the new-user flag,
    then both embeddings (plain), their cosine or their product; all min-max scaled into ``features``."""
    if variant not in VARIANTS:
        raise ValueError(f"unknown feature variant {variant!r}")
    tail = {"plain": ["user_vec", "item_vec"], "cosine": ["cosine"], "product": ["product"]}[variant]
    counters = (["clicks"] if with_clicks else []) + ["impressions", "new_user"]
    return Pipeline(stages=[
        # The indexer puts unseen levels last; dropping that slot leaves one per level and zeros for the unseen.
        StringIndexer(inputCol="content_type", outputCol="ct_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="ct_idx", outputCol="ct_vec", dropLast=True),
        QuantileDiscretizer(inputCol="item_ctr", outputCol="ctr_bin", numBuckets=100, handleInvalid="keep"),
        VectorAssembler(inputCols=["ct_vec", "ctr_bin", *counters, *tail], outputCol="raw"),
        MinMaxScaler(inputCol="raw", outputCol="features"),
    ])


def featurize(train: DataFrame, test: DataFrame, variant: str, with_clicks: bool = True):
    model = feature_pipeline(variant, with_clicks).fit(train)
    return model, model.transform(train), model.transform(test)


# ---------------------------------------------------------------- boosted trees + logistic regression

class LeafColumns(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Split a per-tree leaf-index vector into integer columns ``<prefix>0 .. <prefix>{n-1}``."""

    trees = Param(Params._dummy(), "trees", "number of trees", typeConverter=TypeConverters.toInt)
    prefix = Param(Params._dummy(), "prefix", "output column prefix", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str = "leaf", trees: int = 1, prefix: str = "leaf_"):
        super().__init__()
        self._setDefault(inputCol="leaf", trees=1, prefix="leaf_")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        arr = vector_to_array(F.col(self.getInputCol()))
        p = self.getOrDefault(self.prefix)
        return df.select("*", *[arr[i].cast("int").alias(f"{p}{i}") for i in range(self.getOrDefault(self.trees))])


def gbt_lr_pipeline(trees: int = 10, depth: int = 5, step: float = 0.1, lr_iters: int = 100,
                    reg: float = 0.01, l1: float = 0.5, seed: int = 42) -> list:
    """The stages after the feature pipeline: boosted trees, leaf one-hots, logistic regression."""
    leaf_cols = [f"leaf_{i}" for i in range(trees)]
    return [
        GBTClassifier(labelCol="y", featuresCol="features", maxIter=trees, maxDepth=depth, stepSize=step,
                      seed=seed, leafCol="leaf", predictionCol="gbt_prediction")
        .setProbabilityCol("gbt_probability").setRawPredictionCol("gbt_raw"),
        LeafColumns(inputCol="leaf", trees=trees, prefix="leaf_"),
        # One slot per leaf; "keep" would add one for invalid values, which dropLast takes away again.
        OneHotEncoder(inputCols=leaf_cols, outputCols=[f"{c}_vec" for c in leaf_cols], dropLast=True,
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["features", *[f"{c}_vec" for c in leaf_cols]], outputCol="gbt_lr_features"),
        LogisticRegression(labelCol="y", featuresCol="gbt_lr_features", maxIter=lr_iters, regParam=reg,
                           elasticNetParam=l1),
    ]


def fit_gbt_lr(train: DataFrame, **kw) -> PipelineModel:
    """Feature pipeline (cosine variant) plus boosted trees and logistic regression, as one model."""
    return Pipeline(stages=[*feature_pipeline("cosine").getStages(), *gbt_lr_pipeline(**kw)]).fit(train)


def click_probability(scored: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]


def scored_rows(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    p = click_probability(scored)
    return scored.select("user_id", "item_id", "timestamp", "label", p.alias("probability"),
                         (p > threshold).cast("double").alias("prediction"))


def leaf_rules(model: PipelineModel, train: DataFrame) -> DataFrame:
    """Each tree leaf's path condition, its logistic weight, training rows reaching it and their click rate.

    Paths come from the fitted trees' node table (written with the model and
    read back as a DataFrame) by expanding one tree level per join; leaves are
    numbered left to right as node ids are in pre-order.
    """
    gbt = next(s for s in model.stages if type(s).__name__ == "GBTClassificationModel")
    lr = model.stages[-1]
    spark = train.sparkSession
    path = fresh_subdir(spark, "gbt-nodes")
    gbt.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), "nodeData.id", "nodeData.leftChild", "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("f"), F.col("nodeData.split.leftCategoriesOrThreshold").alias("t"),
        F.col("nodeData.split.numCategories").alias("nc"))
    # The edge to each child: the condition that leads there from its parent.
    cond_left = F.when(F.col("nc") < 0, F.format_string("feature %d <= %s", "f", F.col("t")[0].cast("string"))) \
        .otherwise(F.format_string("feature %d in {%s}", "f", F.array_join(F.transform("t", lambda x: x.cast("int").cast("string")), ",")))
    cond_right = F.when(F.col("nc") < 0, F.format_string("feature %d > %s", "f", F.col("t")[0].cast("string"))) \
        .otherwise(F.format_string("feature %d not in {%s}", "f", F.array_join(F.transform("t", lambda x: x.cast("int").cast("string")), ",")))
    inner = nodes.filter(F.col("leftChild") >= 0)
    edges = (inner.select("tree", F.col("leftChild").alias("id"), cond_left.alias("cond"))
             .unionByName(inner.select("tree", F.col("rightChild").alias("id"), cond_right.alias("cond"))))
    parent = (inner.select("tree", F.col("leftChild").alias("id"), F.col("id").alias("parent"))
              .unionByName(inner.select("tree", F.col("rightChild").alias("id"), F.col("id").alias("parent"))))
    frontier = nodes.filter(F.col("id") == 0).select("tree", "id", F.array().cast("array<string>").alias("path"))
    done = frontier.limit(0)
    depth = gbt.getMaxDepth()
    for _ in range(depth + 1):
        children = (frontier.join(parent.withColumnRenamed("id", "child"),
                                  (frontier["tree"] == parent["tree"]) & (frontier["id"] == F.col("parent")))
                    .select(frontier["tree"], F.col("child").alias("id"), "path"))
        children = (children.join(edges, ["tree", "id"])
                    .select("tree", "id", F.concat("path", F.array("cond")).alias("path")))
        done = done.unionByName(frontier)
        frontier = children
    is_leaf = nodes.filter(F.col("leftChild") < 0).select("tree", "id")
    # One window per tree over its leaves: at most 2^depth rows each.
    leaves = done.join(is_leaf, ["tree", "id"]).withColumn(
        "leaf", F.dense_rank().over(Window.partitionBy("tree").orderBy("id")) - 1)
    n_features = model.transform(train.limit(1)).first()["features"].size
    sizes = next(s for s in reversed(model.stages) if isinstance(s, OneHotEncoderModel)).categorySizes
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(int) + n_features
    coef = lr.coefficients.toArray()
    weights = spark.createDataFrame(
        [(t, leaf, float(coef[offsets[t] + leaf])) for t in range(len(sizes)) for leaf in range(sizes[t])],
        "tree int, leaf int, weight double")
    reached = (model.transform(train).select("y", F.posexplode(vector_to_array("leaf")).alias("tree", "leaf"))
               .groupBy(F.col("tree").cast("int").alias("tree"), F.col("leaf").cast("int").alias("leaf"))
               .agg(F.count(F.lit(1)).alias("train_rows"), F.avg("y").alias("click_rate")))
    return (leaves.select(F.col("tree").cast("int"), F.col("leaf").cast("int"),
                          F.array_join("path", " AND ").alias("rule"))
            .join(weights, ["tree", "leaf"]).join(reached, ["tree", "leaf"], "left")
            .select("tree", "leaf", "rule", "weight", F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
                    "click_rate"))


# ---------------------------------------------------------------- factorization machines

def fm_classifier(seed: int = 42) -> FMClassifier:
    """2 factors, intercept and linear terms, 200 full-batch gradient steps of 0.15, init deviation 0.1."""
    return FMClassifier(labelCol="y", featuresCol="features", factorSize=2, fitIntercept=True, fitLinear=True,
                        regParam=0.0, miniBatchFraction=1.0, initStd=0.1, maxIter=200, stepSize=0.15,
                        solver="gd", seed=seed)


def fit_fm(train: DataFrame, seed: int = 42) -> PipelineModel:
    return Pipeline(stages=[*feature_pipeline("cosine").getStages(), fm_classifier(seed)]).fit(train)


def _fm_parts(theta: np.ndarray, d: int, k: int):
    return theta[0], theta[1:d + 1], theta[d + 1:].reshape(d, k)


def fm_scores(x: np.ndarray, theta: np.ndarray, k: int) -> np.ndarray:
    """w0 + x.w + 1/2 sum_f ((x V)_f^2 - (x^2 V^2)_f) for each row of x."""
    w0, w, v = _fm_parts(theta, x.shape[1], k)
    xv = x @ v
    return w0 + x @ w + 0.5 * ((xv ** 2).sum(axis=1) - ((x ** 2) @ (v ** 2)).sum(axis=1))


def _loss_and_gradient(x: np.ndarray, y: np.ndarray, theta: np.ndarray, k: int):
    """Summed logistic loss over labels in {-1, 1} and its gradient, for one batch of rows."""
    d = x.shape[1]
    _, _, v = _fm_parts(theta, d, k)
    s = fm_scores(x, theta, k)
    m = y * s
    loss = np.logaddexp(0.0, -m).sum()
    g = -y / (1.0 + np.exp(m))  # d loss / d score
    xv = x @ v
    grad_v = x.T @ (g[:, None] * xv) - v * ((x ** 2).T @ g)[:, None]
    return loss, np.concatenate([[g.sum()], x.T @ g, grad_v.ravel()])


def fm_objective(train: DataFrame, k: int):
    """A function theta -> (mean loss, gradient) whose every call is one distributed pass.

    Each Spark task reduces its rows to one partial (count, loss, gradient) row
    with NumPy over Arrow batches; only those per-task rows reach the driver.
    """
    data = train.select(vector_to_array("features").alias("x"), (F.col("y") * 2 - 1).alias("y")).cache()

    def evaluate(theta: np.ndarray):
        t = theta.tolist()

        def partials(batches):
            n, loss, grad = 0, 0.0, np.zeros(len(t))
            th = np.asarray(t)
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                x = np.stack(pdf["x"].to_numpy())
                lo, gr = _loss_and_gradient(x, pdf["y"].to_numpy(dtype=float), th, k)
                n, loss, grad = n + len(pdf), loss + lo, grad + gr
            yield pd.DataFrame({"n": [n], "loss": [loss], "grad": [grad.tolist()]})

        parts = data.mapInPandas(partials, "n long, loss double, grad array<double>").collect()
        n = sum(r["n"] for r in parts)
        loss = sum(r["loss"] for r in parts) / n
        grad = np.sum([np.asarray(r["grad"]) for r in parts], axis=0) / n
        return loss, grad

    return evaluate, data


def lbfgs(fun, theta: np.ndarray, reg: np.ndarray, iters: int = 150, memory: int = 10, tol: float = 1e-9):
    """Minimise fun(theta) + sum(reg * theta^2) by limited-memory BFGS with backtracking line search.

    Returns the weights and the objective history (non-increasing by construction).
    """
    def full(t):
        loss, grad = fun(t)
        return loss + float((reg * t * t).sum()), grad + 2 * reg * t

    f, g = full(theta)
    history, s_hist, y_hist = [f], [], []
    for _ in range(iters):
        q = g.copy()
        alphas = []
        for s, y in reversed(list(zip(s_hist, y_hist))):
            a = s @ q / (y @ s)
            alphas.append(a)
            q -= a * y
        if s_hist:
            q *= (s_hist[-1] @ y_hist[-1]) / (y_hist[-1] @ y_hist[-1])
        for (s, y), a in zip(zip(s_hist, y_hist), reversed(alphas)):
            q += s * (a - (y @ q) / (y @ s))
        direction = -q
        if direction @ g >= 0:
            direction, s_hist, y_hist = -g, [], []
        step, accepted = 1.0, False
        for _ in range(20):
            cand = theta + step * direction
            fc, gc = full(cand)
            if fc <= f + 1e-4 * step * (direction @ g):
                accepted = True
                break
            step *= 0.5
        if not accepted:
            break
        s, y = cand - theta, gc - g
        if s @ y > 1e-12:
            s_hist.append(s)
            y_hist.append(y)
            if len(s_hist) > memory:
                s_hist.pop(0)
                y_hist.pop(0)
        improvement = f - fc
        theta, f, g = cand, fc, gc
        history.append(f)
        if improvement < tol * max(1.0, abs(f)):
            break
    return theta, history


def fit_fm_full_batch(train_features: DataFrame, k: int = 2, reg=(0.0, 0.0, 0.0), iters: int = 150,
                      init_std: float = 0.1, seed: int = 42):
    """FM weights by full-batch L-BFGS on mean logistic loss with separate L2 penalties
    on the intercept, the linear weights and the factors."""
    d = train_features.first()["features"].size
    rng = np.random.default_rng(seed)
    theta = np.concatenate([[0.0], np.zeros(d), rng.normal(0.0, init_std, d * k)])
    penalty = np.concatenate([[reg[0]], np.full(d, reg[1]), np.full(d * k, reg[2])])
    fun, data = fm_objective(train_features, k)
    theta, history = lbfgs(fun, theta, penalty, iters)
    data.unpersist()
    return theta, history


def score_fm_weights(features: DataFrame, theta: np.ndarray, k: int) -> DataFrame:
    """Sigmoid of the FM score of each row, computed per Arrow batch."""
    t = theta.tolist()

    def score(batches):
        th = np.asarray(t)
        for pdf in batches:
            x = np.stack(pdf["x"].to_numpy()) if len(pdf) else np.zeros((0, (len(t) - 1) // (k + 1)))
            out = pdf.drop(columns=["x"])
            out["probability"] = 1.0 / (1.0 + np.exp(-fm_scores(x, th, k)))
            yield out

    base = features.select("user_id", "item_id", "timestamp", "label", vector_to_array("features").alias("x"))
    return base.mapInPandas(score, "user_id bigint, item_id bigint, timestamp string, label int, probability double")


def fm_click_count(train: DataFrame, test: DataFrame, seed: int = 42) -> DataFrame:
    """FM regression of click counts on the cosine features without the click slot, clamped
    to the training target range."""
    pipe = Pipeline(stages=[*feature_pipeline("cosine", with_clicks=False).getStages(),
                            FMRegressor(labelCol="clicks", featuresCol="features", factorSize=8, regParam=0.01,
                                        fitIntercept=True, fitLinear=True, seed=seed)])
    model = pipe.fit(train)
    lo, hi = train.agg(F.min("clicks"), F.max("clicks")).first()
    pred = F.least(F.lit(hi), F.greatest(F.lit(lo), F.col("prediction")))
    return model.transform(test).select("user_id", "item_id", "timestamp", F.col("clicks").alias("target"),
                                        pred.alias("predicted"))


# ---------------------------------------------------------------- model comparison

def comparison_models(d_plain: int, d_cosine: int, d_product: int) -> dict:
    def mlp(d):
        return MultilayerPerceptronClassifier(labelCol="y", layers=[d, d // 2, 2], maxIter=150, seed=1234)

    return {
        "logistic": ("plain", LogisticRegression(labelCol="y", maxIter=20, regParam=0.0)),
        "forest": ("plain", RandomForestClassifier(labelCol="y", numTrees=10, maxDepth=4, seed=42)),
        "gbt": ("plain", GBTClassifier(labelCol="y", maxIter=10, seed=42)),
        "mlp": ("plain", mlp(d_plain)),
        "inner_mlp": ("cosine", mlp(d_cosine)),
        "outer_mlp": ("product", mlp(d_product)),
        "gbt_lr": ("cosine", Pipeline(stages=gbt_lr_pipeline())),
        "fm": ("cosine", fm_classifier()),
    }


def compare_models(samples: DataFrame, seed: int = 42) -> DataFrame:
    """Eight click models on one split; features are built once per variant and cached."""
    train, test = split_rows(model_rows(samples), seed)
    feats = {}
    for variant in VARIANTS:
        _, tr, te = featurize(train, test, variant)
        feats[variant] = (tr.cache(), te.cache())
    dims = {v: feats[v][0].first()["features"].size for v in VARIANTS}
    rows = []
    for name, (variant, est) in comparison_models(dims["plain"], dims["cosine"], dims["product"]).items():
        tr, te = feats[variant]
        t0 = time.perf_counter()
        model = est.fit(tr)
        ms = int((time.perf_counter() - t0) * 1000)
        scored = model.transform(te).select(vector_to_array("probability")[1].alias("p"), "label")
        roc, pr = curve_areas(scored, "p", "label").select("auc_roc", "auc_pr").first()
        rows.append((name, roc, pr, ms))
    for tr, te in feats.values():
        tr.unpersist()
        te.unpersist()
    return samples.sparkSession.createDataFrame(rows, "model string, auc_roc double, auc_pr double, train_ms bigint")


# ---------------------------------------------------------------- saving and scoring

MODEL_KINDS = {"gbt_lr": "LogisticRegressionModel", "fm": "FMClassificationModel"}


def save_click_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_click_model(path: str, kind: str) -> PipelineModel:
    """Load a saved click model, refusing a folder that holds the other model type."""
    model = PipelineModel.load(path)
    last = type(model.stages[-1]).__name__
    if last != MODEL_KINDS[kind]:
        raise ValueError(f"{path} holds a {last}, not a {kind} click model")
    return model


# ---------------------------------------------------------------- queries

def ctr_describe_query(spark: SparkSession, base: str) -> DataFrame:
    return describe_columns(samples_of(spark, base))


def ctr_correlations_query(spark: SparkSession, base: str) -> DataFrame:
    return correlations(samples_of(spark, base))


def item_ctr_roc_curve_query(spark: SparkSession, base: str) -> DataFrame:
    return item_ctr_roc(samples_of(spark, base))


def item_ctr_auc_query(spark: SparkSession, base: str) -> DataFrame:
    return item_ctr_areas(samples_of(spark, base))


def ctr_imputation_query(spark: SparkSession, base: str) -> DataFrame:
    return impute_ctr(samples_of(spark, base))


def ctr_embedding_interactions_query(spark: SparkSession, base: str) -> DataFrame:
    return interactions(samples_of(spark, base))


def ctr_feature_vectors_query(spark: SparkSession, base: str) -> DataFrame:
    rows = model_rows(samples_of(spark, base))
    model = feature_pipeline("plain").fit(rows)
    return model.transform(rows).select("user_id", "item_id", "timestamp", "label",
                                        vector_to_array("features").alias("features"))


def non_negative(features: DataFrame) -> DataFrame:
    """Clip scaled features at 0: test rows below the training minimum would otherwise go negative."""
    clipped = F.transform(vector_to_array("features"), lambda x: F.greatest(x, F.lit(0.0)))
    return features.withColumn("features", array_to_vector(clipped))


def ctr_naive_bayes_query(spark: SparkSession, base: str) -> DataFrame:
    train, test = split_rows(model_rows(samples_of(spark, base)))
    _, tr, te = featurize(train, test, "plain")
    model = NaiveBayes(labelCol="y", smoothing=1.0, modelType="multinomial").fit(tr)
    scored = model.transform(non_negative(te))
    return scored.select("user_id", "item_id", "timestamp", "label", click_probability(scored).alias("probability"),
                         "prediction")


def ctr_gbt_lr_query(spark: SparkSession, base: str) -> DataFrame:
    train, test = split_rows(model_rows(samples_of(spark, base)))
    model = fit_gbt_lr(train)
    save_click_model(model, fresh_subdir(spark, "gbt-lr-model"))
    return scored_rows(model.transform(test))


def gbt_lr_leaf_rules_query(spark: SparkSession, base: str) -> DataFrame:
    train, _ = split_rows(model_rows(samples_of(spark, base)))
    return leaf_rules(fit_gbt_lr(train), train)


def ctr_factorization_machine_query(spark: SparkSession, base: str) -> DataFrame:
    train, test = split_rows(model_rows(samples_of(spark, base)))
    model = fit_fm(train)
    save_click_model(model, fresh_subdir(spark, "fm-model"))
    return scored_rows(model.transform(test)).drop("prediction")


def ctr_fm_full_batch_query(spark: SparkSession, base: str) -> DataFrame:
    train, test = split_rows(model_rows(samples_of(spark, base)))
    _, tr, te = featurize(train, test, "cosine")
    theta, _ = fit_fm_full_batch(tr)
    return score_fm_weights(te, theta, 2)


def fm_click_count_regression_query(spark: SparkSession, base: str) -> DataFrame:
    train, test = split_rows(model_rows(samples_of(spark, base)))
    return fm_click_count(train, test)


def ctr_model_comparison_query(spark: SparkSession, base: str) -> DataFrame:
    return compare_models(samples_of(spark, base))


def saved_model_scoring_query(spark: SparkSession, base: str) -> DataFrame:
    """Fit both click models, save them, and score every model row with the reloaded copies.

    The reload goes through the saved folders only (a fresh process would do
    the same); the live models are not consulted for scoring.
    """
    rows = model_rows(samples_of(spark, base))
    train, _ = split_rows(rows)
    folder = fresh_subdir(spark, "click-models")
    save_click_model(fit_gbt_lr(train), f"{folder}/gbt_lr")
    save_click_model(fit_fm(train), f"{folder}/fm")
    out = None
    for kind in ("gbt_lr", "fm"):
        scored = load_click_model(f"{folder}/{kind}", kind).transform(rows)
        part = scored.select(F.lit(kind).alias("model"), "user_id", "item_id", "timestamp",
                             click_probability(scored).alias("probability"))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(CAST({c} AS DOUBLE)) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS stddev, "
    f"min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max FROM ctr_samples" for c in NUMERIC)

IMPUTATION_SQL = """
WITH m AS (SELECT avg(item_ctr) AS m FROM ctr_samples WHERE item_ctr IS NOT NULL AND NOT isnan(item_ctr))
SELECT user_id, item_id, timestamp,
       CASE WHEN item_ctr IS NULL OR isnan(item_ctr) THEN m.m ELSE item_ctr END AS item_ctr,
       item_ctr IS NULL OR isnan(item_ctr) AS imputed
FROM ctr_samples, m
"""

INTERACTIONS_SQL = """
WITH s AS (SELECT user_id, item_id, timestamp, label, user_embedding AS u, item_embedding AS v,
                  u IS NOT NULL AND v IS NOT NULL AND len(u) = len(v) AS ok FROM ctr_samples)
SELECT user_id, item_id, timestamp, label,
  CASE WHEN NOT ok THEN NULL
       WHEN sqrt(list_sum(list_transform(u, lambda x: x * x))) = 0 OR sqrt(list_sum(list_transform(v, lambda x: x * x))) = 0 THEN 0.0
       ELSE list_sum(list_transform(list_zip(u, v), lambda p: p[1] * p[2]))
            / (sqrt(list_sum(list_transform(u, lambda x: x * x))) * sqrt(list_sum(list_transform(v, lambda x: x * x)))) END AS cosine,
  CASE WHEN ok THEN list_transform(list_zip(u, v), lambda p: p[1] * p[2]) END AS product
FROM s
"""

_SCORES = "(SELECT content_type, item_ctr AS score, label FROM ctr_samples WHERE item_ctr IS NOT NULL)"

ROC_CURVE_SQL = f"""
WITH c AS (SELECT score AS threshold, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
                  sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg FROM {_SCORES} GROUP BY score),
t AS (SELECT threshold, CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N
      FROM c WINDOW w AS (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (SELECT threshold, tp, fp, CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr,
             tp / (tp + fp) AS precision FROM t),
f AS (SELECT *, CASE WHEN precision + tpr > 0 THEN 2 * precision * tpr / (precision + tpr) ELSE 0.0 END AS f1 FROM r)
SELECT *, threshold = (SELECT threshold FROM f ORDER BY coalesce(f1, -1) DESC, threshold DESC LIMIT 1) AS best FROM f
"""

AUC_SQL = f"""
WITH s AS (SELECT content_type, score, label FROM {_SCORES} UNION ALL SELECT 'all', score, label FROM {_SCORES}),
c AS (SELECT content_type, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg FROM s GROUP BY ALL),
t AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER g AS P, sum(neg) OVER g AS N
      FROM c WINDOW w AS (PARTITION BY content_type ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    g AS (PARTITION BY content_type)),
p AS (SELECT *, tp / (tp + fp) AS prec,
             lag(tp / (tp + fp)) OVER (PARTITION BY content_type ORDER BY score DESC) AS prev_prec,
             lag(fp / N, 1, 0) OVER (PARTITION BY content_type ORDER BY score DESC) AS prev_fpr,
             lag(tp / P, 1, 0) OVER (PARTITION BY content_type ORDER BY score DESC) AS prev_tpr FROM t)
SELECT content_type, CAST(any_value(P + N) AS BIGINT) AS rows, CAST(any_value(P) AS BIGINT) AS positives,
       CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN sum((fp / N - prev_fpr) * (tp / P + prev_tpr) / 2) END AS auc_roc,
       CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN sum((tp / P - prev_tpr) * (prec + coalesce(prev_prec, prec)) / 2) END AS auc_pr
FROM p GROUP BY content_type
"""
