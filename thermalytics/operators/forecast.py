"""Temperature forecast: GPU temperature from recent load and power.

A per-device linear model, temperature ~ a + b_load * load + b_power * power,
on one-minute means.  The model is fitted from centred second moments
(``var_samp``, ``covar_samp``), which Spark aggregates partially per device, so
fitting is one grouped aggregation however long the history; the 2x2 normal
equations are solved in closed form.  Accuracy is measured on held-out time:
each device's latest minutes (after its own ``holdout`` quantile of time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalytics.operators.reports import BY_DEVICE


def minute_features(samples: DataFrame, every: str = "1 minute",
                    by: Sequence[str] = BY_DEVICE) -> DataFrame:
    """Per device and window: mean GPU temperature, load and power, for
    windows where all three exist."""
    rows = samples.filter(F.col("ts").isNotNull())
    agg = rows.groupBy(*by, F.window("ts", every).alias("_w")).agg(
        F.avg("gpu_temperature").alias("temp"),
        F.avg("gpu_load").alias("load"),
        F.avg("board_power_draw").alias("power"),
    )
    out = agg.select(*by, F.col("_w.start").alias("ts"), "temp", "load", "power")
    return out.dropna(subset=["temp", "load", "power"])


def fit_temperature_model(features: DataFrame, by: Sequence[str] = BY_DEVICE) -> DataFrame:
    """Least-squares coefficients per device; null slopes when the load and
    power of a device do not vary independently."""
    l, p, t = F.col("load"), F.col("power"), F.col("temp")
    m = features.groupBy(*by).agg(
        F.count(F.lit(1)).alias("train_minutes"),
        F.avg(t).alias("mean_temp"), F.avg(l).alias("_ml"), F.avg(p).alias("_mp"),
        F.var_samp(l).alias("_sll"), F.var_samp(p).alias("_spp"), F.covar_samp(l, p).alias("_slp"),
        F.covar_samp(l, t).alias("_slt"), F.covar_samp(p, t).alias("_spt"),
    )
    det = F.col("_sll") * F.col("_spp") - F.col("_slp") * F.col("_slp")
    bl = F.try_divide(F.col("_spp") * F.col("_slt") - F.col("_slp") * F.col("_spt"), det)
    bp = F.try_divide(F.col("_sll") * F.col("_spt") - F.col("_slp") * F.col("_slt"), det)
    m = m.withColumn("coef_load", F.when(F.abs(det) > 1e-9, bl)).withColumn(
        "coef_power", F.when(F.abs(det) > 1e-9, bp))
    m = m.withColumn("intercept", F.col("mean_temp") - F.col("coef_load") * F.col("_ml")
                     - F.col("coef_power") * F.col("_mp"))
    return m.select(*by, "train_minutes", "mean_temp", "intercept", "coef_load", "coef_power")


def predict_temperature(features: DataFrame, model: DataFrame,
                        by: Sequence[str] = BY_DEVICE) -> DataFrame:
    """Predicted temperature per feature row; the training mean when the
    device has no usable slopes."""
    joined = features.join(model, list(by))
    linear = F.col("intercept") + F.col("coef_load") * F.col("load") + F.col("coef_power") * F.col("power")
    return joined.withColumn("predicted", F.coalesce(linear, F.col("mean_temp")))


def temperature_forecast(samples: DataFrame | None = None, holdout: float = 0.2,
                         by: Sequence[str] = BY_DEVICE, features: DataFrame | None = None
                         ) -> DataFrame:
    """Fit on each device's earlier minutes and report accuracy on its latest
    ``holdout`` share of minutes, against predicting the training mean.

    The features are read three times (time cut, fit, scoring); pass them as
    ``features`` -- e.g. written once to a table -- to scan the samples once.
    """
    feats = features if features is not None else minute_features(samples, by=by)
    cut = feats.groupBy(*by).agg(
        F.percentile_approx(F.unix_seconds("ts"), 1.0 - holdout, 10000).alias("_cut"))
    split = feats.join(cut, list(by)).withColumn("_test", F.unix_seconds("ts") > F.col("_cut"))
    model = fit_temperature_model(split.filter(~F.col("_test")), by)
    scored = predict_temperature(split.filter(F.col("_test")), model, by)
    err = F.col("predicted") - F.col("temp")
    acc = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("test_minutes"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(F.col("mean_temp") - F.col("temp"))).alias("baseline_mae"),
    )
    return model.join(acc, list(by), "left").select(
        *by, "train_minutes", "test_minutes", "intercept", "coef_load", "coef_power", "mae", "rmse",
        "baseline_mae")


def recent_features(features: DataFrame, minutes: int = 5, by: Sequence[str] = BY_DEVICE) -> DataFrame:
    """Per device and minute its temperature, and the mean load and power of the ``minutes`` before it.

    Every minute is handed on to the ones that follow it, so this is one grouped
    aggregation and a busy device is not gathered in one task.  The minutes after
    a device's last reading have features too, but no temperature yet.
    """
    now = F.col("ahead") == 0
    handed = features.select("*", F.explode(F.sequence(F.lit(0), F.lit(minutes))).alias("ahead"))
    later = F.timestamp_seconds(F.unix_seconds("ts") + 60 * F.col("ahead"))
    return handed.groupBy(*by, later.alias("ts")).agg(
        F.max(F.when(now, F.col("temp"))).alias("temp"), F.avg(F.when(~now, F.col("load"))).alias("load"),
        F.avg(F.when(~now, F.col("power"))).alias("power")).where("load is not null")


def forecast_temperature(features: DataFrame, holdout: float = 0.2, by: Sequence[str] = BY_DEVICE) -> DataFrame:
    """Predicted temperature for each device's latest ``holdout`` share of minutes and those to come.

    The model is fitted on the earlier minutes only.  ``gpu_temperature`` is what
    was measured, null where that is still to come.
    """
    known = features.where("temp is not null")
    cut = known.groupBy(*by).agg(F.percentile_approx(F.unix_seconds("ts"), 1.0 - holdout, 10000).alias("_cut"))
    late = F.unix_seconds("ts") > F.col("_cut")
    model = fit_temperature_model(known.join(cut, list(by)).where(~late), by)
    return predict_temperature(features.join(cut, list(by)).where(late), model, by).select(
        *by, "ts", F.col("predicted").alias("predicted_gpu_temperature"), F.col("temp").alias("gpu_temperature"))
