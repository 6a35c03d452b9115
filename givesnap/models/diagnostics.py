"""Error tables, calibration, normal quantiles and correlation screens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givesnap.config import TEST_FOLD
from givesnap.operators.ranking import global_row_number


def rmse(label: str = "label", prediction: str = "prediction") -> Column:
    """Root mean squared error, skipping pairs with a NULL."""
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


def holdout_errors(scored: DataFrame, test_fold: int = TEST_FOLD) -> DataFrame:
    """Per model: test-fold RMSE and mean absolute training residual."""
    err = F.col("label") - F.col("prediction")
    test = F.col("fold") == F.lit(test_fold)
    return scored.groupBy("model").agg(
        F.sqrt(F.avg(F.when(test, F.pow(err, 2)))).alias("rmse"),
        F.avg(F.when(~test, F.abs(err))).alias("mae_train"),
    )


def baseline_rmse(train: DataFrame, test: DataFrame) -> float | None:
    """Test RMSE of predicting the training label mean."""
    mean = train.agg(F.avg("label")).first()[0]
    if mean is None:
        return None
    return test.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.lit(mean), 2)))).first()[0]


def predicted_vs_actual(scored_test: DataFrame) -> DataFrame:
    """Test rows numbered 1..n in id_number order, with label and prediction."""
    rows = scored_test.select("id_number", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
    numbered = global_row_number(rows, [F.col("id_number")], "row_id")
    return numbered.select("row_id", "id_number", "actual", "predicted")


def calibration_table(pva: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width prediction bins with mean actual, and the fitted line.

    The range and the line come from one aggregation; bins are a second
    grouped aggregation, so no step holds more than one row per bin.
    """
    stats = pva.agg(
        F.min("predicted").alias("lo"),
        F.max("predicted").alias("hi"),
        F.regr_slope("actual", "predicted").alias("slope"),
        F.regr_intercept("actual", "predicted").alias("intercept"),
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    raw = F.floor((F.col("predicted") - F.col("lo")) / width) + F.lit(1)
    bin_no = F.when(width == 0, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")
    return (
        pva.crossJoin(F.broadcast(stats))
        .withColumn("bin", bin_no)
        .groupBy("bin", "slope", "intercept")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("predicted").alias("mean_predicted"),
            F.avg("actual").alias("mean_actual"),
        )
        .select("bin", "n", "mean_predicted", "mean_actual", "slope", "intercept")
    )


def smoothed_trend(pva: DataFrame, points: int = 50, reach: float = 0.2) -> DataFrame:
    """Local linear regression of actual on predicted at evenly spaced points.

    Rows count less the further they lie from a point, and not at all beyond
    `reach` of the whole range. A row feeds the sums of the few points near it,
    and Spark adds them up inside each map task.
    """
    low, high = pva.agg(F.min("predicted"), F.max("predicted")).first()
    width = (high - low) / (points - 1) if low is not None and high > low else 1.0
    radius = max(width, reach * width * (points - 1))
    place = (F.col("predicted") - F.lit(low)) / width
    near = F.sequence(
        F.greatest(F.ceil(place - radius / width), F.lit(0)).cast("int"), F.least(F.floor(place + radius / width), F.lit(points - 1)).cast("int")
    )
    rows = pva.filter(F.col("actual").isNotNull() & F.col("predicted").isNotNull()).select("predicted", "actual", F.explode(near).alias("point"))
    at = F.lit(low) + F.col("point") * width
    x = F.col("predicted") - at
    weight = F.pow(1 - F.pow(F.least(F.abs(x) / radius, F.lit(1.0)), 3), 3)
    sums = rows.groupBy("point").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.sum(weight * v).alias(name) for name, v in
          {"w": F.lit(1.0), "wx": x, "wy": F.col("actual"), "wxx": x * x, "wxy": x * F.col("actual")}.items()),
    )
    spread = F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx")
    line = (F.col("wxx") * F.col("wy") - F.col("wx") * F.col("wxy")) / spread
    trend = F.when(spread > 1e-9 * F.col("w") * F.col("wxx"), line).when(F.col("w") > 0, F.col("wy") / F.col("w"))
    return sums.select("point", at.alias("predicted"), "n", trend.alias("trend"))


# Coefficients of the rational approximations of the standard normal
# quantile in Wichura (1988), algorithm AS 241 (PPND16): numerator and
# denominator for the central region |q| <= 0.425, then for r <= 5 and r > 5.
_A = (3.387132872796366608, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125,
      45921.953931549871457, 67265.770927008700853, 33430.575583588128105, 2509.0809287301226727)
_B = (1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
      21213.794301586595867, 39307.89580009271061, 28729.085735721942674, 5226.495278852854561)
_C = (1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055, 3.64784832476320460504,
      1.27045825245236838258, 0.24178072517745061177, 0.0227238449892691845833, 7.7454501427834140764e-4)
_D = (1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
      0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4, 1.05075007164441684324e-9)
_E = (6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358, 0.29656057182850489123,
      0.026532189526576123093, 0.0012426609473880784386, 2.71155556874348757815e-5, 2.01033439929228813265e-7)
_F = (1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
      7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7, 2.04426310338993978564e-15)


def _poly(coefs: Sequence[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of p in (0, 1) as a JVM-side column expression."""
    q = p - F.lit(0.5)
    central = q * _poly(_A, F.lit(0.180625) - q * q) / _poly(_B, F.lit(0.180625) - q * q)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    near = _poly(_C, r - F.lit(1.6)) / _poly(_D, r - F.lit(1.6))
    far = _poly(_E, r - F.lit(5.0)) / _poly(_F, r - F.lit(5.0))
    tail = F.when(r <= F.lit(5.0), near).otherwise(far)
    signed = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= F.lit(0.425), central).otherwise(signed)


def normal_qq(values: DataFrame, column: str) -> DataFrame:
    """Sorted values paired with normal quantiles at (i - 0.5)/n, or
    (i - 0.375)/(n + 0.25) when n <= 10."""
    n = values.count()
    numbered = global_row_number(values.select(F.col(column).alias("sample")), [F.col("sample")], "i")
    i = F.col("i").cast("double")
    pp = (i - F.lit(0.375)) / F.lit(n + 0.25) if n <= 10 else (i - F.lit(0.5)) / F.lit(float(n))
    return numbered.select("i", "sample", normal_quantile(pp).alias("theoretical"))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlations of every ordered pair of different columns, rounded
    half to even to 2 places; NULL when a column is constant.

    MLlib computes the matrix in one distributed pass; only the p x p matrix
    of the named columns comes back to the driver.
    """
    cols = list(columns)
    vec = VectorAssembler(inputCols=cols, outputCol="_v", handleInvalid="keep").transform(
        df.select(*[F.col(c).cast("double") for c in cols])
    )
    m = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    rows = [
        (a, b, None if m[i, j] != m[i, j] else float(m[i, j]))
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
        if i != j
    ]
    out = df.sparkSession.createDataFrame(rows, "var1 string, var2 string, corr double")
    return out.withColumn("corr", F.bround(F.col("corr"), 2))


def collinear_pairs(corrs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs whose rounded absolute correlation exceeds the threshold, strongest first."""
    return corrs.filter(F.col("corr").isNotNull() & ~F.isnan("corr") & (F.abs("corr") > F.lit(threshold))).orderBy(
        F.col("corr").desc(), "var1", "var2"
    )


def choose_features(label_corr: dict[str, float | None], corr: dict[tuple[str, str], float],
                    limit: float) -> list[tuple[str, float | None, bool, str | None, float | None]]:
    """Take features by their correlation with the label, leaving out those too close to one already taken.

    Returns (feature, label_corr, kept, dropped_for, corr) per feature; a
    feature without a correlation with the label is constant and never kept.
    """
    kept, rows = [], []
    for name in sorted(label_corr, key=lambda f: (-abs(label_corr[f] or 0.0), f)):
        if label_corr[name] is None:
            rows.append((name, None, False, None, None))
            continue
        closest = min(kept, key=lambda k: (-abs(corr[name, k]), k), default=None)
        if closest is not None and abs(corr[name, closest]) > limit:
            rows.append((name, label_corr[name], False, closest, corr[name, closest]))
        else:
            kept.append(name)
            rows.append((name, label_corr[name], True, None, None))
    return rows


def feature_selection(rows: DataFrame, features: Sequence[str], label: str = "label", limit: float = 0.8) -> DataFrame:
    """Features of which no two have an absolute correlation above the limit, the best predictors of the label first.

    Two passes over the rows, for the constant columns and for the
    correlations; the choice needs only the p x p matrix.
    """
    cols = [*features, label]
    vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(rows.select(*[F.col(c).cast("double") for c in cols]))
    ends = vec.select(Summarizer.metrics("min", "max").summary(F.col("_v")).alias("s")).select("s.min", "s.max").first()
    m = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    varies = [lo != hi for lo, hi in zip(ends["min"], ends["max"])]
    label_corr = {f: round(float(m[i, -1]), 4) if varies[i] and varies[-1] else None for i, f in enumerate(features)}
    corr = {(a, b): round(float(m[i, j]), 2) for i, a in enumerate(features) for j, b in enumerate(features) if varies[i] and varies[j]}
    return rows.sparkSession.createDataFrame(
        choose_features(label_corr, corr, limit), "feature string, label_corr double, kept boolean, dropped_for string, corr double"
    )


def rank_by(df: DataFrame, value: str, name: str, tie: str) -> DataFrame:
    """Rank 1 for the largest value, ties by a name column (a short table)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(tie))).cast("int"))
