"""Bike-hire jobs over ``bike_hours``: ingest, hourly profile, feature indexing, correlations, regressors."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, GeneralizedLinearRegression,
                                   LinearRegression, RandomForestRegressor)
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions import unit_hash
from orrery.operators.evaluation import regression_metrics
from orrery.operators.models import gradient_descent, mean_loss
from orrery.operators.stats import correlation_matrix
from orrery.operators.tuning import run_concurrently
from orrery.session import checkpoint_root
from orrery.sources import bikes as bsrc
from orrery.sources.readers import read_libsvm
from orrery.sources.tables import read_table
from orrery.sources.writers import save_table

#: An hour with more hires than this is busy.
BUSY_HIRES = 50
#: Largest value of each hire feature, which brings them all to 0..1.
FEATURE_RANGES = [4, 1, 12, 23, 1, 6, 1, 4, 1, 1, 1, 1]


def load_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return bsrc.split_ingest(read_table(spark, base_dir, "bike_hours"))[0]


def bike_ingest(spark: SparkSession, base_dir: str, table: str = "bike_features",
                quarantine_table: str = "bike_quarantine") -> DataFrame:
    """Labelled feature table (one row per usable instant); the rest is quarantined."""
    labelled, quarantine = bsrc.split_ingest(read_table(spark, base_dir, "bike_hours"))
    save_table(quarantine, quarantine_table)
    return save_table(labelled, table)


def station_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per station and day, a column per hour; the earliest arrival fills each cell.

    The first aggregation picks each cell's winner; the pivot is then a single
    conditional aggregation with the 24 hours written out, so no value list is
    computed at run time.
    """
    raw = read_table(spark, base_dir, "bike_hours")
    cells = raw.groupBy("station_id", "dteday", "hr").agg(
        F.min(F.struct("loaded_at", "instant", "cnt")).alias("w")).select(
        "station_id", "dteday", "hr", F.col("w.cnt").alias("cnt"))
    hours = [F.max(F.when(F.col("hr") == h, F.col("cnt"))).cast("int").alias(f"h{h:02d}") for h in range(24)]
    wide = cells.groupBy("station_id", "dteday").agg(*hours)
    n_hours = sum((F.when(F.col(f"h{h:02d}").isNotNull(), 1).otherwise(0) for h in range(24)), F.lit(0))
    return wide.select("station_id", "dteday", n_hours.cast("int").alias("n_hours"),
                       *[f"h{h:02d}" for h in range(24)])


def _indexer(max_categories: int = 4) -> VectorIndexer:
    return VectorIndexer(inputCol="fv", outputCol="iv", maxCategories=max_categories, handleInvalid="keep")


def bike_feature_index(spark: SparkSession, base_dir: str, max_categories: int = 4) -> DataFrame:
    """Features with at most ``max_categories`` values renumbered (0.0 first, then ascending)."""
    lab = load_labelled(spark, base_dir).withColumn("fv", array_to_vector("features"))
    model = _indexer(max_categories).fit(lab)
    return model.transform(lab).select("instant", vector_to_array("iv").alias("indexed"), "label")


def bike_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of all ordered pairs of the 12 features and the hire count."""
    cols = bsrc.BIKE_FEATURES + ["cnt"]
    hours = bsrc.distinct_hours(read_table(spark, base_dir, "bike_hours")).dropna(subset=cols)
    return correlation_matrix(hours, cols)


def _split(spark, base_dir):
    lab = load_labelled(spark, base_dir).withColumn("fv", array_to_vector("features")) \
        .withColumn("is_train", unit_hash(12345, "instant") < 0.8)
    return lab.where("is_train"), lab.where("NOT is_train")


def _holdout_row(model, train, test):
    scored = model.transform(test)
    m = regression_metrics(scored, "prediction", "label")
    return m.select(F.lit(train.count()).cast("long").alias("n_train"), F.col("n").cast("long").alias("n_test"),
                    "rmse", "mae", "r2")


def lasso() -> LinearRegression:
    return LinearRegression(featuresCol="fv", labelCol="label", regParam=0.1, elasticNetParam=1.0, maxIter=10)


def bike_linear_regression(spark: SparkSession, base_dir: str, objective_table: str = "bike_linear_objective",
                           residual_table: str = "bike_linear_residuals") -> DataFrame:
    """Lasso (penalty 0.1, mix 1.0, 10 iterations) on 80% of rows; holdout errors and training summary.

    The objective per iteration and the training residuals are saved as tables.
    """
    train, test = _split(spark, base_dir)
    model = lasso().fit(train)
    summary = model.summary
    save_table(spark.createDataFrame(list(enumerate(map(float, summary.objectiveHistory))),
                                     "iteration int, objective double"), objective_table)
    save_table(model.transform(train).select("instant", (F.col("label") - F.col("prediction")).alias("residual")),
               residual_table)
    m = regression_metrics(model.transform(test), "prediction", "label")
    return m.select(
        F.lit(train.count()).cast("long").alias("n_train"), F.col("n").cast("long").alias("n_test"),
        "mse", "rmse", "mae", "r2", "explained_variance", F.lit(float(summary.r2)).alias("r2_train"),
        F.lit(int(summary.totalIterations)).alias("iterations"), F.lit(float(model.intercept)).alias("intercept"),
        F.array(*[F.lit(float(c)) for c in model.coefficients]).alias("coefficients"))


def glm_fit(spark: SparkSession, base_dir: str):
    train, test = _split(spark, base_dir)
    model = GeneralizedLinearRegression(featuresCol="fv", labelCol="label", family="gaussian", link="identity",
                                        regParam=0.3, maxIter=10, fitIntercept=True).fit(train)
    return model, train, test


def bike_glm_report(spark: SparkSession, base_dir: str, summary_table: str = "bike_glm_summary") -> DataFrame:
    """Gaussian identity-link GLM (L2 0.3): coefficient estimates, standard errors, t and p values.

    Deviances, dispersion, AIC and the error on held-out rows go to ``summary_table``.
    """
    model, train, test = glm_fit(spark, base_dir)
    s = model.summary
    terms = bsrc.BIKE_FEATURES + ["(intercept)"]
    est = [float(c) for c in model.coefficients] + [float(model.intercept)]
    se, tv, pv = list(s.coefficientStandardErrors), list(s.tValues), list(s.pValues)
    rmse = regression_metrics(model.transform(test), "prediction", "label").first()["rmse"]
    save_table(spark.createDataFrame(
        [(float(s.dispersion), float(s.nullDeviance), int(s.residualDegreeOfFreedomNull), float(s.deviance),
          int(s.residualDegreeOfFreedom), float(s.aic), rmse)],
        "dispersion double, null_deviance double, null_dof long, residual_deviance double, residual_dof long, "
        "aic double, test_rmse double"), summary_table)
    rows = [(t, e, float(a), float(b), float(c)) for t, e, a, b, c in zip(terms, est, se, tv, pv)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, p_value double")


def bike_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training label, prediction and residual of the lasso and the generalised linear model, per record."""
    train, _ = _split(spark, base_dir)
    fits = {"linear": lasso().fit(train), "glm": glm_fit(spark, base_dir)[0]}
    parts = [model.transform(train).select(
        F.lit(name).alias("model"), "instant", F.col("label").cast("double").alias("label"), "prediction",
        (F.col("label") - F.col("prediction")).alias("residual")) for name, model in fits.items()]
    return parts[0].union(parts[1])


def _tree_job(spark, base_dir, estimator, rules_table):
    """Holdout errors of a tree model; its rules go to ``rules_table`` as text."""
    train, test = _split(spark, base_dir)
    est = estimator.setFeaturesCol("iv").setLabelCol("label")
    model = Pipeline(stages=[_indexer(4), est]).fit(train)
    save_table(spark.createDataFrame([(model.stages[-1].toDebugString,)], "rules string"), rules_table)
    return _holdout_row(model, train, test)


def bike_tree_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance-reduction regression tree (depth 5, 32 bins) on indexed features; holdout errors."""
    return _tree_job(spark, base_dir, DecisionTreeRegressor(maxDepth=5, maxBins=32, seed=1), "bike_tree_rules")


def bike_forest_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest of 20 depth-5 trees, a third of the features per split; holdout errors."""
    return _tree_job(spark, base_dir, RandomForestRegressor(numTrees=20, maxDepth=5, maxBins=32,
                                                            featureSubsetStrategy="onethird", seed=1), "bike_forest_rules")


def bike_gbt_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten rounds of squared-loss boosted trees (depth 5, step 0.1); holdout errors."""
    return _tree_job(spark, base_dir, GBTRegressor(maxIter=10, maxDepth=5, maxBins=32, stepSize=0.1,
                                                   lossType="squared", seed=1), "bike_gbt_rules")


def fit_regressor_files(spark: SparkSession, train_path: str, test_path: str, table: str = "bike_file_models") -> DataFrame:
    """Fit the five hire regressors on a LIBSVM text file and report each one's error on another.

    What each model learned (coefficients or tree rules, as text) goes to ``table``.
    """
    width = len(bsrc.BIKE_FEATURES)
    train, test = (read_libsvm(spark, path, width).withColumnRenamed("features", "fv").cache()
                   for path in (train_path, test_path))
    trees = {"tree": DecisionTreeRegressor(maxDepth=5, maxBins=32, seed=1),
             "forest": RandomForestRegressor(numTrees=20, maxDepth=5, maxBins=32, seed=1),
             "gbt": GBTRegressor(maxIter=10, maxDepth=5, maxBins=32, seed=1)}
    estimators = {
        "linear": LinearRegression(featuresCol="fv", regParam=0.3, elasticNetParam=0.8, maxIter=10),
        "glm": GeneralizedLinearRegression(featuresCol="fv", family="gaussian", link="identity", regParam=0.3, maxIter=10),
        **{name: Pipeline(stages=[_indexer(4), tree.setFeaturesCol("iv")]) for name, tree in trees.items()}}

    def fit(name):
        model = estimators[name].fit(train)
        learned = (model.stages[-1].toDebugString if name in trees else
                   "\n".join(f"{term}: {value!r}" for term, value in
                             [*zip(bsrc.BIKE_FEATURES, model.coefficients.toArray().tolist()), ("(intercept)", model.intercept)]))
        error = regression_metrics(model.transform(test), "prediction", "label").first()["rmse"]
        return name, error, learned

    fits = run_concurrently(fit, list(estimators))
    save_table(spark.createDataFrame([(name, learned) for name, _, learned in fits], "model string, learned string"), table)
    n_train, n_test = train.count(), test.count()
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame([(name, n_train, n_test, error) for name, error, _ in fits],
                                 "model string, n_train long, n_test long, rmse double")


def run_regression(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    """Entry point of the regression jobs; ``model`` names the regressor."""
    jobs = {"linear": bike_linear_regression, "glm": bike_glm_report, "tree": bike_tree_regression,
            "forest": bike_forest_regression, "gbt": bike_gbt_regression}
    if model not in jobs:
        raise ValueError(f"unknown regression model {model!r}")
    return jobs[model](spark, base_dir)


def busy_hour_refresh(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep a classifier of busy hours current: score each month's new records, then train on with them.

    Months are those in which records arrived. ``loss_before`` tells how well the weights of earlier months fit the new
    one. Each month's row is written to ``state_dir`` before the next month starts; a run on a folder that holds months
    already takes up the weights of the last one and goes on after it. The default is a new folder for each call.
    """
    hours = bsrc.distinct_hours(read_table(spark, base_dir, "bike_hours")).where(bsrc.usable_condition())
    scaled = [F.col(name).cast("double") / most for name, most in zip(bsrc.BIKE_FEATURES, FEATURE_RANGES)]
    hours = hours.select("instant", F.trunc("loaded_at", "month").alias("month"), F.array(F.lit(1.0), *scaled).alias("x"),
                         (F.col("cnt") > BUSY_HIRES).cast("int").alias("busy"))
    state = state_dir or f"{checkpoint_root(spark)}/busy-hours-{uuid.uuid4().hex}"
    folder = f"{checkpoint_root(spark)}/hours-by-month-{uuid.uuid4().hex}"
    hours.repartition("month", F.pmod("instant", F.lit(8))).write.partitionBy("month").parquet(folder)
    hours = spark.read.parquet(folder)
    schema = "month date, n_hours long, loss_before double, weights array<double>"
    try:
        last = spark.read.schema(schema).parquet(state).orderBy(F.desc("month")).first()
    except AnalysisException:  # nothing is saved yet
        last = None
    done, weights = (last["month"], last["weights"]) if last else (None, [0.0] * (len(FEATURE_RANGES) + 1))
    for month in sorted(r["month"] for r in hours.select("month").distinct().collect()):
        if done and month <= done:
            continue
        arrived = hours.where(F.col("month") == F.lit(month))
        count, loss = mean_loss(arrived, "x", "busy", weights)
        weights = gradient_descent(arrived, "x", "busy", len(weights), steps=10, tol=None, start=weights,
                                   batch_key="instant", batch_share=0.5).weights
        spark.createDataFrame([(month, count, loss, weights)], schema).coalesce(1).write.mode("append").parquet(state)
    return spark.read.schema(schema).parquet(state)
