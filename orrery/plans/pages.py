"""Page-classification jobs over ``page_samples``: cleaning, features, tests, models and tuning.

Pages are de-duplicated on ``urlid`` and their 22 raw features (category score then
21 measures) parsed once; every job starts from :func:`load_pages`.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions import unit_hash
from orrery.operators import evaluation as ev
from orrery.operators import features as fe
from orrery.operators.tuning import run_concurrently
from orrery.operators.models import gradient_descent, logistic_descents, margin_expr, probability_of_one
from orrery.operators.stats import chi2_independence
from orrery.session import checkpoint_root
from orrery.sources import pages as psrc
from orrery.sources.tables import read_table
from orrery.sources.writers import save_table, write_csv, write_text_lines

N_FEATURES = len(psrc.PAGE_FEATURES)


def load_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return psrc.clean_pages(read_table(spark, base_dir, "page_samples"))


def load_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_pages(spark, base_dir).where(F.col("label").isNotNull())


def page_ingest(spark: SparkSession, base_dir: str, table: str = "clean_pages") -> DataFrame:
    """One typed row per page; writes the cleaned page table."""
    return save_table(load_pages(spark, base_dir), table)


def unknown_category_pages(spark: SparkSession, base_dir: str, view: str = "page_samples") -> DataFrame:
    """Pages whose category is the missing marker '?', queried with SQL over a registered view."""
    psrc.distinct_pages(read_table(spark, base_dir, "page_samples")).createOrReplaceTempView(view)
    return spark.sql(rf"""
        SELECT urlid, url, label FROM {view}
        WHERE replace(alchemy_category, '"', '') RLIKE '^\\s*[?]\\s*$'
    """)


def page_category_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category one-of-k (ascending code point) in front of the 22 page features."""
    pages = load_pages(spark, base_dir)
    return fe.add_flags(pages, "alchemy_category", "catvec")[0].select(
        "urlid", F.concat("catvec", "features").alias("features"), "label")


def page_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 22 features standardised by mean and sample deviation over all distinct pages."""
    pages = load_pages(spark, base_dir)
    return fe.standardize(pages, "features", "scaled", N_FEATURES).select("urlid", "scaled", "label")


def page_measure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature position: count, mean, sample variance, extremes, norms and non-zeros."""
    from orrery.operators.stats import array_summary
    names = F.array(*[F.lit(n) for n in psrc.PAGE_FEATURES])
    summary = array_summary(load_pages(spark, base_dir), "features")
    return summary.select(F.col("position"), F.get(names, F.col("position")).alias("feature"),
                          "n", "mean", "variance", "min", "max", "norm_l1", "norm_l2", "nonzeros")


def _indexed(spark, base_dir):
    pages = load_pages(spark, base_dir)
    return fe.index_by_frequency(pages.select("urlid", F.col("alchemy_category").alias("category")),
                                 "category", "category_index", "category_pages")


def page_category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency-ordered category index per page, with the category's page count."""
    return _indexed(spark, base_dir).select("urlid", "category", "category_index", "category_pages")


def page_category_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator vector of the frequency index, last category dropped."""
    idx = _indexed(spark, base_dir)
    size = idx.select(F.max("category_index")).first()[0] + 1
    return idx.select("urlid", "category_index", fe.one_hot("category_index", size).alias("category_vec"))


def page_category_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 0/1 column per category, named after it, in frequency order."""
    pages = load_pages(spark, base_dir).select("urlid", F.col("alchemy_category").alias("category"))
    vocab = [v for v, _ in fe.frequency_vocabulary(pages, "category")]
    cols = [F.when(F.col("category") == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias(v if v is not None else "null")
            for v in vocab]
    return pages.select("urlid", "category", *cols)


def category_label_independence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson chi-square independence test of category against label over labelled pages."""
    lab = load_labelled(spark, base_dir)
    tested = chi2_independence(lab, ["alchemy_category"], "label")
    return tested.select("statistic", "dof", "p_value", F.lit(lab.count()).cast("long").alias("n_pages"))


def feature_sets(lab: DataFrame) -> DataFrame:
    """Add ``raw``, ``scaled``, ``scaled_category``, ``category`` and ``clamped`` arrays."""
    flagged, v = fe.add_flags(lab, "alchemy_category", "catvec")
    df = flagged.withColumn("catraw", F.concat("catvec", "features"))
    means, sds = fe.array_moments(df, "catraw", v + N_FEATURES)
    return df.select(
        "urlid", "label", F.col("features").alias("raw"),
        fe.standardize_expr("features", means[v:], sds[v:]).alias("scaled"),
        fe.standardize_expr("catraw", means, sds).alias("scaled_category"),
        F.col("catvec").alias("category"), psrc.clamp_negative("features").alias("clamped"))


def _size(df, col):
    return df.select(F.size(col)).first()[0]


def _sgd_scored(df, col, loss, steps, step_size, reg):
    fit = gradient_descent(df, col, "label", _size(df, col), loss=loss, steps=steps,
                           step_size=step_size, reg=reg, tol=None)
    # The margin orders pages as the probability does, without its saturation at 0 and 1.
    score = margin_expr(col, fit.weights)
    return df.select("label", score.alias("score"), (score > 0).cast("double").alias("prediction"))


def _nb_scored(df, col, smoothing=1.0):
    data = df.select(F.col("label").cast("double").alias("label"), array_to_vector(col).alias("fv"))
    model = NaiveBayes(featuresCol="fv", labelCol="label", smoothing=smoothing, modelType="multinomial").fit(data)
    out = model.transform(data)
    raw = vector_to_array("rawPrediction")
    odds = raw[1] - raw[0]
    return out.select("label", odds.alias("score"), (odds > 0).cast("double").alias("prediction"))


def _tree_scored(df, col, impurity, depth, score_by_prediction=False):
    data = df.select(F.col("label").cast("double").alias("label"), array_to_vector(col).alias("fv"))
    model = DecisionTreeClassifier(featuresCol="fv", labelCol="label", impurity=impurity, maxDepth=depth,
                                   seed=1).fit(data)
    out = model.transform(data)
    score = F.col("prediction") if score_by_prediction else probability_of_one("probability")
    return out.select("label", score.alias("score"), "prediction")


def page_classifier_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four families on raw, scaled and category-extended features, fitted and scored on the same pages."""
    sets = feature_sets(load_labelled(spark, base_dir)).cache()
    runs = [
        ("logistic_sgd", "raw", lambda: _sgd_scored(sets, "raw", "logistic", 10, 1.0, 0.0)),
        ("logistic_sgd", "scaled", lambda: _sgd_scored(sets, "scaled", "logistic", 10, 1.0, 0.0)),
        ("logistic_sgd", "scaled_category", lambda: _sgd_scored(sets, "scaled_category", "logistic", 10, 1.0, 0.0)),
        ("svm", "raw", lambda: _sgd_scored(sets, "raw", "hinge", 10, 1.0, 0.0)),
        ("naive_bayes", "raw", lambda: _nb_scored(sets, "clamped")),
        ("naive_bayes", "category", lambda: _nb_scored(sets, "category")),
        ("decision_tree", "raw", lambda: _tree_scored(sets, "raw", "entropy", 5)),
    ]
    def measure(r):
        rep = ev.binary_report(r[2](), "score", "prediction", "label")
        return (r[0], r[1], rep["accuracy"], rep["area_under_pr"], rep["area_under_roc"])
    rows = run_concurrently(measure, runs)
    sets.unpersist()
    return spark.createDataFrame(rows, "model string, feature_set string, accuracy double, "
                                       "area_under_pr double, area_under_roc double")


def page_param_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC area as one setting varies, each model fitted and scored on the same labelled pages."""
    sets = feature_sets(load_labelled(spark, base_dir)).cache()
    linear = ([("iterations", it, (it, 1.0, 0.0)) for it in [1, 5, 10, 50]]
              + [("step", st, (10, st, 0.0)) for st in [0.001, 0.01, 0.1, 1.0, 10.0]]
              + [("l2", rg, (10, 1.0, rg)) for rg in [0.001, 0.01, 0.1, 1.0, 10.0]])
    weights = logistic_descents(sets, "scaled_category", "label", _size(sets, "scaled_category"), [s for *_, s in linear])
    runs = ([("logistic_sgd", name, value, lambda w=w: sets.select("label", margin_expr("scaled_category", w).alias("score")))
             for (name, value, _), w in zip(linear, weights)]
            + [("decision_tree", f"depth_{imp}", dp, lambda imp=imp, dp=dp: _tree_scored(sets, "raw", imp, dp, True))
               for imp in ["entropy", "gini"] for dp in [1, 2, 3, 4, 5, 10, 20]]
            + [("naive_bayes", "lambda", lam, lambda lam=lam: _nb_scored(sets, "category", lam))
               for lam in [0.001, 0.01, 0.1, 1.0, 10.0]])
    rows = run_concurrently(
        lambda r: (r[0], r[1], float(r[2]), ev.area_under_roc(r[3](), "score", "label")), runs)
    sets.unpersist()
    return spark.createDataFrame(rows, "model string, parameter string, value double, area_under_roc double")


def page_validation_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test ROC area of penalised logistic regression for five L2 strengths (60/40 split)."""
    sets = feature_sets(load_labelled(spark, base_dir)).withColumn(
        "is_train", unit_hash(123, "urlid") < 0.6).cache()
    train = sets.where("is_train")
    dim = _size(sets, "scaled_category")
    rows, strengths = [], [0.0, 0.001, 0.0025, 0.005, 0.01]
    fits = logistic_descents(train, "scaled_category", "label", dim, [(10, 1.0, reg) for reg in strengths])
    for reg, weights in zip(strengths, fits):
        scored = sets.select("is_train", "label", margin_expr("scaled_category", weights).alias("score"))
        for name, cond in [("train", F.col("is_train")), ("test", ~F.col("is_train"))]:
            rows.append((reg, name, ev.area_under_roc(scored.where(cond), "score", "label")))
    sets.unpersist()
    return spark.createDataFrame(rows, "l2 double, eval_set string, area_under_roc double")


def _measures_frame(spark, base_dir, seed, train_share):
    lab = load_labelled(spark, base_dir)
    return lab.select("urlid", F.col("label").cast("double").alias("y"), F.col("label"),
                      array_to_vector(psrc.measures_only()).alias("fv"),
                      (unit_hash(seed, "urlid") < train_share).alias("is_train"))


def logistic_search(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    report_table: str = "page_logistic_choice") -> tuple[DataFrame, dict]:
    """Clean, split 80/20, choose among 20 logistic settings on an inner split, refit, score the holdout.

    Returns the holdout predictions and a report with the chosen setting and test
    accuracy, which ``report_table`` keeps; with ``out_dir`` also saves ``prediction,label`` as CSV and the
    predictions as text lines.
    """
    data = _measures_frame(spark, base_dir, 12345, 0.8).cache()
    train = data.where("is_train").withColumn("inner_train", unit_hash(54321, "urlid") < 0.8)
    inner_fit, inner_val = train.where("inner_train"), train.where("NOT inner_train")
    lr = LogisticRegression(featuresCol="fv", labelCol="y")
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.1, 0.01]).addGrid(lr.fitIntercept, [True, False])
            .addGrid(lr.elasticNetParam, [0.0, 0.25, 0.5, 0.75, 1.0]).build())
    acc = MulticlassClassificationEvaluator(labelCol="y", predictionCol="prediction", metricName="accuracy")
    inner_fit.cache()
    scores = run_concurrently(lambda pm: acc.evaluate(lr.copy(pm).fit(inner_fit).transform(inner_val)), grid)
    best_i = max(range(len(grid)), key=lambda i: (scores[i], -i))
    best, best_acc = grid[best_i], scores[best_i]
    inner_fit.unpersist()
    model = lr.copy(best).fit(train)
    p1 = probability_of_one("probability")
    scored = model.transform(data.where("NOT is_train")).select(
        "urlid", "label", p1.alias("probability"), (p1 > 0.5).cast("int").alias("prediction"))
    setting = {p.name: v for p, v in best.items()}
    report = {"setting": setting, "validation_accuracy": best_acc,
              "test_accuracy": ev.accuracy(scored, "prediction", "label")}
    save_table(spark.createDataFrame([(str(setting), best_acc, report["test_accuracy"])],
                                     "setting string, validation_accuracy double, test_accuracy double"), report_table)
    if out_dir:
        write_csv(scored.select("prediction", "label"), f"{out_dir}/predictions_csv", mode="errorifexists")
        write_text_lines(scored, "prediction", f"{out_dir}/predictions_text", mode="errorifexists")
    data.unpersist()
    return scored, report


def page_logistic_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout predictions of the grid-searched logistic model (see :func:`run_page_model`)."""
    return run_page_model(spark, base_dir, "logistic")


def tree_holdout(spark: SparkSession, base_dir: str, report_table: str = "page_tree_fit") -> tuple[DataFrame, dict]:
    """Depth-5 Gini tree on 90% of labelled pages; predictions mapped back to the original labels.

    The time that the fit took goes to ``report_table``.
    """
    data = _measures_frame(spark, base_dir, 12345, 0.9).withColumn("label_text", F.col("label").cast("string"))
    train, test = data.where("is_train"), data.where("NOT is_train")
    indexer = StringIndexer(inputCol="label_text", outputCol="li").fit(train)
    tree = DecisionTreeClassifier(featuresCol="fv", labelCol="li", impurity="gini", maxDepth=5, maxBins=32,
                                  minInstancesPerNode=1, minInfoGain=0.0, seed=1)
    back = IndexToString(inputCol="prediction", outputCol="pred_text", labels=indexer.labels)
    start = time.time()
    model = Pipeline(stages=[indexer, tree]).fit(train)
    fit_seconds = time.time() - start
    scored = back.transform(model.transform(test))
    stats = scored.agg(F.count(F.lit(1)).alias("n_test"),
                       F.avg((F.col("pred_text") == F.col("label_text")).cast("double")).alias("accuracy"),
                       F.greatest(F.avg(F.col("label").cast("double")),
                                  1 - F.avg(F.col("label").cast("double"))).alias("majority_share"))
    n_train = train.count()
    out = stats.select(F.lit(n_train).cast("long").alias("n_train"), F.col("n_test").cast("long"),
                       "accuracy", "majority_share")
    save_table(spark.createDataFrame([(fit_seconds,)], "fit_seconds double"), report_table)
    return out, {"fit_seconds": fit_seconds}


def page_tree_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_page_model(spark, base_dir, "tree")


def page_nb_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes on clamped features of labelled pages, scoring every unlabelled page."""
    pages = load_pages(spark, base_dir).withColumn("fv", array_to_vector(psrc.clamp_negative("features")))
    train = pages.where(F.col("label").isNotNull()).withColumn("y", F.col("label").cast("double"))
    model = NaiveBayes(featuresCol="fv", labelCol="y", smoothing=1.0, modelType="multinomial").fit(train)
    p1 = probability_of_one("probability")
    return model.transform(pages.where(F.col("label").isNull())).select(
        "urlid", p1.alias("probability"), (p1 > 0.5).cast("int").alias("prediction"))


def page_nb_holdout(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy of naive Bayes, fitted on 90% of labelled pages, on the rest; predictions are saved as CSV."""
    data = _measures_frame(spark, base_dir, 12345, 0.9).where(F.col("label").isin(0, 1))
    data = data.withColumn("fv", array_to_vector(psrc.clamp_negative(vector_to_array("fv"))))
    train, test = data.where("is_train"), data.where("NOT is_train")
    model = NaiveBayes(featuresCol="fv", labelCol="y", smoothing=1.0, modelType="multinomial").fit(train)
    path = out_dir or f"{checkpoint_root(spark)}/page-predictions-{uuid.uuid4().hex}"
    write_csv(model.transform(test).select("urlid", F.col("prediction").cast("int").alias("prediction"), "label"), path)
    saved = spark.read.schema("urlid long, prediction int, label int").option("header", True).csv(path)
    return saved.agg(F.lit(train.count()).alias("n_train"), F.count("*").alias("n_test"),
                     F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def page_linear_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hinge-loss linear classifier, 20 steps of size 100, L2 0.001; training accuracy and ROC area."""
    lab = load_labelled(spark, base_dir).cache()
    fit = gradient_descent(lab, "features", "label", N_FEATURES, loss="hinge", steps=20,
                           step_size=100.0, reg=0.001, tol=None)
    scored = lab.select("label", margin_expr("features", fit.weights).alias("score"))
    scored = scored.withColumn("prediction", (F.col("score") > 0).cast("double"))
    rep = ev.binary_report(scored, "score", "prediction", "label")
    n = lab.count()
    lab.unpersist()
    return spark.createDataFrame([(n, rep["accuracy"], rep["area_under_roc"])],
                                 "n_pages long, accuracy double, area_under_roc double")


def page_logistic_lbfgs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quasi-Newton logistic regression on 60% of labelled pages; test accuracy and ROC area."""
    lab = load_labelled(spark, base_dir).select(
        "urlid", F.col("label").cast("double").alias("y"), array_to_vector("features").alias("fv"),
        (unit_hash(1234, "urlid") < 0.6).alias("is_train"))
    train, test = lab.where("is_train"), lab.where("NOT is_train")
    model = LogisticRegression(featuresCol="fv", labelCol="y", regParam=0.0, fitIntercept=True,
                               maxIter=100, tol=1e-9).fit(train)
    p1 = probability_of_one("probability")
    scored = model.transform(test).select("y", p1.alias("score"), (p1 > 0.5).cast("double").alias("prediction"))
    rep = ev.binary_report(scored, "score", "prediction", "y")
    return spark.createDataFrame([(train.count(), test.count(), rep["accuracy"], rep["area_under_roc"])],
                                 "n_train long, n_test long, accuracy double, area_under_roc double")


def page_model_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-fold cross-validated grids for logistic regression and a decision tree; refit and test."""
    lab = load_labelled(spark, base_dir).select(
        "urlid", F.col("label").cast("double").alias("y"), array_to_vector("features").alias("raw"),
        (unit_hash(1234, "urlid") < 0.8).alias("is_train"),
        (unit_hash(4321, "urlid") < 0.5).cast("int").alias("fold"))
    train, test = lab.where("is_train").cache(), lab.where("NOT is_train")
    acc = MulticlassClassificationEvaluator(labelCol="y", predictionCol="prediction", metricName="accuracy")
    indexer = VectorIndexer(inputCol="raw", outputCol="fv", maxCategories=20, handleInvalid="keep")
    lr = LogisticRegression(featuresCol="fv", labelCol="y")
    tree = DecisionTreeClassifier(featuresCol="fv", labelCol="y", impurity="entropy", maxBins=100,
                                  minInfoGain=0.01, seed=1)
    families = [
        ("logistic", lr, ParamGridBuilder().addGrid(lr.regParam, [0.1, 0.3, 0.5]).addGrid(lr.maxIter, [4, 5, 6]).build()),
        ("tree", tree, ParamGridBuilder().addGrid(tree.maxDepth, [3, 5, 7]).build()),
    ]
    rows = []
    for family, est, grid in families:
        pipe = Pipeline(stages=[indexer, est])
        grid = [{**{k: v for k, v in pm.items()}} for pm in grid]
        cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=acc, numFolds=2,
                            foldCol="fold", seed=1, parallelism=4)
        model = cv.fit(train)
        metrics = list(model.avgMetrics)
        best_i = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
        setting = ",".join(f"{p.name}={v}" for p, v in grid[best_i].items())
        test_acc = acc.evaluate(model.bestModel.transform(test))
        rows.append((family, setting, float(metrics[best_i]), float(test_acc)))
    train.unpersist()
    return spark.createDataFrame(rows, "family string, best_setting string, cv_accuracy double, test_accuracy double")


def logistic_sgd_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss and weights after each full-batch gradient step on standardised page features."""
    lab = load_labelled(spark, base_dir)
    scaled = fe.standardize(lab, "features", "x", N_FEATURES)
    fit = gradient_descent(scaled, "x", "label", N_FEATURES, steps=10, step_size=1.0, reg=0.0, trace=True)
    return spark.createDataFrame([(t, loss, w) for t, loss, w in fit.trace],
                                 "step int, loss double, weights array<double>")


def run_page_model(spark: SparkSession, base_dir: str, family: str, out_dir: str | None = None) -> DataFrame:
    """Entry point of the delimited-file-to-classifier job; ``family`` names the model.

    'logistic' runs the grid-searched logistic regression (predictions of the
    holdout, also saved as CSV and text under ``out_dir``, by default a fresh folder
    under the checkpoint root), 'tree' the depth-five tree holdout report,
    'naive_bayes' scores the unlabelled pages.
    """
    if family == "logistic":
        if out_dir is None:
            import uuid
            from orrery.session import checkpoint_root
            out_dir = f"{checkpoint_root(spark).rstrip('/')}/page_predictions-{uuid.uuid4().hex}"
        scored, report = logistic_search(spark, base_dir, out_dir)
        return scored
    if family == "tree":
        out, report = tree_holdout(spark, base_dir)
        return out
    if family == "naive_bayes":
        return page_nb_scoring(spark, base_dir)
    raise ValueError(f"unknown model family {family!r}")
