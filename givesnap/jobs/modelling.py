"""Modelling queries: the model frame, folds, correlation screens, the fits
and their diagnostics. Each takes (spark, data_dir) and optional T.

Queries that fit several models on one frame materialise the frame with a
reliable checkpoint first, so every fit reads the same rows and a lost
executor never recomputes the ledger aggregation behind them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givesnap.config import FOLD_SEED, RunParams
from givesnap.models import diagnostics as D
from givesnap.models import fits as M
from givesnap.models import frame as MF
from givesnap.models.bagging import fit_bags
from givesnap.models.least_squares import LinearFit
from givesnap.plans import giving as G
from givesnap.plans import prospects as P
from givesnap.plans.snapshot import eligible_population
from givesnap.session import checkpointed
from givesnap.sources.ledger import read_ledger
from givesnap.sources.tables import Tables

# Fold models fitted at the same time by out_of_fold_predictions.
PARALLEL_FITS = 4
CORRELATION_COLUMNS = (
    "cash_total", "ngc_total", "cru_total", "ngc_target_fy1", "ngc_target_fy2", "label",
    *[f"{m}_tfy{k}" for m in ("cash", "ngc", "cru") for k in range(5)],
)


def _p(training_fy: int) -> RunParams:
    return RunParams(training_fy=training_fy)


def _inputs(spark: SparkSession, data_dir: str, p: RunParams) -> DataFrame:
    t = Tables(spark, data_dir)
    ledger = read_ledger(spark, data_dir)
    return MF.model_inputs(eligible_population(t.constituents, ledger, t.prospect_programs, p), ledger, p)


def model_frame(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    t = Tables(spark, data_dir)
    ledger = read_ledger(spark, data_dir)
    p = _p(training_fy)
    return MF.model_frame(eligible_population(t.constituents, ledger, t.prospect_programs, p), ledger, p)


def fold_assignment(spark: SparkSession, data_dir: str, seed: int = FOLD_SEED) -> DataFrame:
    return MF.assign_folds(Tables(spark, data_dir).constituents, "household_id", seed)


def fold_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return MF.fold_sizes(fold_assignment(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str, p: RunParams) -> DataFrame:
    """Positive-cohort rows with label, lags and fold, materialised."""
    rows = MF.positive_cohort(_inputs(spark, data_dir, p)).withColumn("label", MF.log_label())
    return checkpointed(MF.with_folds(rows, fold_assignment(spark, data_dir)))


def feature_correlations(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    train, _ = MF.split(_labelled(spark, data_dir, _p(training_fy)))
    return D.correlations(train, CORRELATION_COLUMNS)


def collinear_pairs(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return D.collinear_pairs(feature_correlations(spark, data_dir, training_fy))


def _forest(spark: SparkSession, data_dir: str, training_fy: int):
    frame = _labelled(spark, data_dir, _p(training_fy))
    train, test = MF.split(frame)
    return frame, train, test, M.fit_forest(train)


def _fit_row(spark: SparkSession, train: DataFrame, test: DataFrame, scored_test: DataFrame) -> DataFrame:
    n_train, n_test = train.count(), test.count()
    err = scored_test.agg(D.rmse()).first()[0]
    return spark.createDataFrame(
        [(n_train, n_test, err, D.baseline_rmse(train, test))],
        "n_train bigint, n_test bigint, rmse double, baseline_rmse double",
    )


def random_forest_fit(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    _, train, test, model = _forest(spark, data_dir, training_fy)
    return _fit_row(spark, train, test, model.transform(test))


def feature_importance(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    _, _, _, model = _forest(spark, data_dir, training_fy)
    names = M.forest_feature_names(M.FOREST_NUMERIC, M.FOREST_CATEGORICAL)
    values = model.stages[-1].featureImportances.toArray()
    rows = spark.createDataFrame(
        [(n, float(v)) for n, v in zip(names, values)], "feature string, importance double"
    )
    return D.rank_by(rows, "importance", "rank", "feature")


def predicted_vs_actual(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    _, _, test, model = _forest(spark, data_dir, training_fy)
    return D.predicted_vs_actual(checkpointed(model.transform(test).select("id_number", "label", "prediction")))


def calibration_table(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return D.calibration_table(predicted_vs_actual(spark, data_dir, training_fy))


def out_of_fold_predictions(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    """Each training fold predicted by a forest fitted on the other training folds.

    The fold fits are independent Spark jobs and are submitted from a few
    driver threads at once, so the cluster runs them side by side.
    """
    frame = _labelled(spark, data_dir, _p(training_fy))
    train, _ = MF.split(frame)
    folds = sorted(r[0] for r in train.select("fold").distinct().collect())

    def predict_fold(f: int) -> DataFrame:
        model = M.fit_forest(train.filter(F.col("fold") != F.lit(f)))
        held = train.filter(F.col("fold") == F.lit(f))
        return model.transform(held).select("id_number", "fold", "label", F.col("prediction").alias("oof_prediction"))

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        parts = list(pool.map(predict_fold, folds))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return checkpointed(out)


def out_of_bag_predictions(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    """Every training row predicted by the trees of one forest whose bags left its household out."""
    train, _ = MF.split(_labelled(spark, data_dir, _p(training_fy)))
    scored = fit_bags(train).out_of_bag(train, "oob_prediction")
    return scored.select("id_number", "fold", "label", "oob_prediction")


def normal_qq(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return D.normal_qq(out_of_fold_predictions(spark, data_dir, training_fy), "oof_prediction")


def calibration_trend(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    """A smoothed trend of actual on predicted giving, which shows bends that one line misses."""
    return D.smoothed_trend(predicted_vs_actual(spark, data_dir, training_fy))


def _linear(spark: SparkSession, data_dir: str, training_fy: int):
    frame = _labelled(spark, data_dir, _p(training_fy))
    train, test = MF.split(frame)
    design = M.linear_design(train)
    return frame, train, test, design, M.fit_linear(train, design)


def linear_fit(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    *_, fit = _linear(spark, data_dir, training_fy)
    return fit.coefficients(spark)


def additive_linear_fit(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    _, train, _, design, fit = _linear(spark, data_dir, training_fy)
    coef = M.fit_gaussian_glm(train, design, fit.kept())
    return spark.createDataFrame(list(coef.items()), "term string, coef double")


def _with_first_year(spark: SparkSession, data_dir: str, frame: DataFrame, p: RunParams) -> DataFrame:
    first = G.first_giving_year(read_ledger(spark, data_dir), p).select(
        "household_id",
        F.col("first_year").cast("double"),
        F.col("first_year_cash_amt").cast("double"),
    )
    return MF.impute_by_type(frame.join(first, "household_id", "left"))


def _fit_spline(train: DataFrame, design: M.LinearDesign) -> M.SplineFit:
    return M.fit_splines(train, design.columns(), ("first_year", "first_year_cash_amt"))


def spline_additive_fit(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    """Linear terms plus natural-spline curves in first_year and first-year cash."""
    p = _p(training_fy)
    frame = checkpointed(_with_first_year(spark, data_dir, _labelled(spark, data_dir, p), p))
    train, test = MF.split(frame)
    design = M.linear_design(train)
    linear = M.fit_linear(train, design)
    spline = _fit_spline(train, design)
    scored = test.withColumns(spline.columns).select(
        "label",
        spline.fit.prediction().alias("spline"),
        linear.prediction(design.columns()).alias("linear"),
    )
    errs = scored.agg(D.rmse("label", "spline"), D.rmse("label", "linear")).first()
    return spark.createDataFrame(
        [(train.count(), test.count(), errs[0], errs[1])],
        "n_train bigint, n_test bigint, rmse double, linear_rmse double",
    )


def _with_outreach_sums(spark: SparkSession, data_dir: str, frame: DataFrame, p: RunParams) -> DataFrame:
    t = Tables(spark, data_dir)
    days = P.contact_lag_features(t.constituents, t.contact_reports, p)
    k = range(p.lag_years)
    sums = days.select(
        "household_id",
        sum((F.col(f"email_days_tfy{i}") for i in k), F.lit(0)).cast("double").alias("email_sum"),
        sum((F.col(f"phone_days_tfy{i}") for i in k), F.lit(0)).cast("double").alias("phone_sum"),
    )
    return MF.impute_by_type(frame.join(sums, "household_id", "left"))


def _fit_summed_lags(train: DataFrame) -> tuple[M.LinearDesign, LinearFit]:
    design = M.linear_design(train, (*M.LINEAR_NUMERIC, "email_sum", "phone_sum"))
    return design, M.fit_linear(train, design)


def _summed_lags(spark: SparkSession, data_dir: str, training_fy: int):
    p = _p(training_fy)
    frame = checkpointed(_with_outreach_sums(spark, data_dir, _labelled(spark, data_dir, p), p))
    train, test = MF.split(frame)
    return train, test, *_fit_summed_lags(train)


def summed_lags_fit(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    *_, fit = _summed_lags(spark, data_dir, training_fy)
    return fit.coefficients(spark)


def kernel_regression_fit(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    _, train, test, design, _ = _linear(spark, data_dir, training_fy)
    train_d, test_d = design.apply(train), design.apply(test)
    kf = M.kernel_features(train_d, design.terms())
    model, m, s = M.fit_kernel_regression(train_d, kf)
    return _fit_row(spark, train, test, M.kernel_predict(model, kf, m, s, test_d))


def holdout_errors(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    """Test RMSE and mean absolute training residual of every fitted model."""
    frame, train, test, design, linear = _linear(spark, data_dir, training_fy)
    base = ["id_number", "fold", "label"]
    forest = M.fit_forest(train)
    glm = M.fit_gaussian_glm(train, design, linear.kept())
    glm_pred = F.lit(glm["(Intercept)"])
    for term in linear.kept():
        glm_pred = glm_pred + F.lit(glm[term]) * F.col(f"`{term}`")
    framed = design.apply(frame)
    kf = M.kernel_features(design.apply(train), design.terms())
    kmodel, m, s = M.fit_kernel_regression(design.apply(train), kf)
    p = _p(training_fy)
    curved = checkpointed(_with_first_year(spark, data_dir, frame, p))
    spline = _fit_spline(MF.split(curved)[0], design)
    summed = checkpointed(_with_outreach_sums(spark, data_dir, frame, p))
    sums_design, sums = _fit_summed_lags(MF.split(summed)[0])
    scored = [
        forest.transform(frame).select(F.lit("forest").alias("model"), *base, "prediction"),
        framed.select(F.lit("linear").alias("model"), *base, linear.prediction().alias("prediction")),
        framed.select(F.lit("additive").alias("model"), *base, glm_pred.alias("prediction")),
        M.kernel_predict(kmodel, kf, m, s, framed).select(F.lit("kernel").alias("model"), *base, "prediction"),
        curved.withColumns(spline.columns).select(F.lit("spline").alias("model"), *base, spline.fit.prediction().alias("prediction")),
        sums_design.apply(summed).select(F.lit("summed_lags").alias("model"), *base, sums.prediction().alias("prediction")),
    ]
    out = scored[0]
    for part in scored[1:]:
        out = out.unionByName(part)
    return D.holdout_errors(out)


def model_summary(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    """Term tests and fit statistics of the summed-lags model, and the kernel
    model's settings, in long form (section, name, statistic, value)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    train, _, design, fit = _summed_lags(spark, data_dir, training_fy)
    plain = M.linear_design(train)
    kernel = M.kernel_features(plain.apply(train), plain.terms())
    kept = fit.kept()
    data = VectorAssembler(inputCols=kept, outputCol="features").transform(design.apply(train))
    model = GeneralizedLinearRegression(family="gaussian", link="identity", labelCol="label").fit(data)
    summ = model.summary
    terms = [*kept, "(Intercept)"]
    coefs = [*model.coefficients.toArray(), model.intercept]
    rows = []
    for t, c, se, tv, pv in zip(terms, coefs, summ.coefficientStandardErrors, summ.tValues, summ.pValues):
        rows += [("terms", t, "estimate", float(c)), ("terms", t, "std_error", float(se)),
                 ("terms", t, "t_value", float(tv)), ("terms", t, "p_value", float(pv))]
    for t in fit.terms:
        if fit.coef[t] is None:
            rows.append(("terms", t, "dropped", 1.0))
    rows += [
        ("fit", "summed_lags", "n", float(summ.numInstances)),
        ("fit", "summed_lags", "rank", float(summ.rank)),
        ("fit", "summed_lags", "residual_df", float(summ.residualDegreeOfFreedom)),
        ("fit", "summed_lags", "deviance", float(summ.deviance)),
        ("fit", "summed_lags", "null_deviance", float(summ.nullDeviance)),
        ("fit", "summed_lags", "deviance_explained", 1.0 - float(summ.deviance) / float(summ.nullDeviance or 1.0)),
        ("fit", "summed_lags", "dispersion", float(summ.dispersion)),
        ("fit", "summed_lags", "aic", float(summ.aic)),
        ("settings", "kernel", "cost", M.KERNEL_COST),
        ("settings", "kernel", "gamma", kernel.gamma),
        ("settings", "kernel", "epsilon", M.KERNEL_EPSILON),
        ("settings", "kernel", "random_features", float(M.KERNEL_FEATURES)),
    ]
    return spark.createDataFrame(rows, "section string, name string, statistic string, value double")
