"""Regression model comparison on order lines: predict a line's extended price from its
quantity, discount, tax and the part's retail price.

The line-to-part join is an equi-join on the part key; Spark broadcasts the
part side only when its measured size is under the broadcast threshold, and
otherwise shuffles both sides (AQE re-plans with run-time sizes).
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, GeneralizedLinearRegression,
                                   LinearRegression, RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.functions.columns import seeded_split
from feedlab.operators.evaluation import regression_metrics
from feedlab.sources.tables import load

FEATURES = ["l_quantity", "l_discount", "l_tax", "p_retailprice"]


def price_samples(spark: SparkSession, base: str) -> DataFrame:
    lines = load(spark, base, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey", "l_extendedprice",
                                                 "l_quantity", "l_discount", "l_tax")
    parts = load(spark, base, "part").select("p_partkey", "p_retailprice")
    joined = lines.join(parts, F.col("l_partkey") == F.col("p_partkey")).dropna(
        subset=["l_extendedprice", *FEATURES])
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        joined.withColumn("label", F.col("l_extendedprice")))


def regressors() -> dict:
    return {
        "linear": LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8),
        "glm": GeneralizedLinearRegression(family="gaussian", link="identity", regParam=0.3),
        "tree": DecisionTreeRegressor(seed=7),
        "forest": RandomForestRegressor(seed=7),
        "gbt": GBTRegressor(maxIter=10, seed=7),
    }


def compare_regressors(samples: DataFrame, seed: int = 42):
    """Test rmse and r2 per model, and the fitted models for their summaries."""
    key = F.concat_ws(":", F.col("l_orderkey").cast("string"), F.col("l_linenumber").cast("string"))
    train, test = seeded_split(samples.select("l_orderkey", "l_linenumber", "features", "label"), key, 0.7, seed)
    train, test = train.cache(), test.cache()
    rows, models = [], {}
    for name, est in regressors().items():
        model = est.fit(train)
        models[name] = model
        m = regression_metrics(model.transform(test)).first()
        rows.append((name, float(m["rmse"]), float(m["r2"])))
    out = samples.sparkSession.createDataFrame(rows, "model string, rmse double, r2 double")
    return out, models


def model_summaries(models: dict) -> dict:
    """Linear coefficients and loss history; GLM standard errors, p-values, deviance and AIC."""
    lin, glm = models["linear"], models["glm"]
    s = glm.summary
    return {
        "linear": {"coefficients": list(lin.coefficients), "intercept": lin.intercept,
                   "loss_history": list(lin.summary.objectiveHistory)},
        "glm": {"coefficients": list(glm.coefficients), "intercept": glm.intercept,
                "standard_errors": list(s.coefficientStandardErrors), "p_values": list(s.pValues),
                "deviance": s.deviance, "aic": s.aic},
    }


def lineitem_price_regression_query(spark: SparkSession, base: str) -> DataFrame:
    return compare_regressors(price_samples(spark, base))[0]
