"""Mean target, mean prediction and partial dependence across the range of each numeric feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from tablesmith.execution import repartition_for_compute
from tablesmith.functions import sql
from tablesmith.models.risk_model import RiskModel
from tablesmith.operators.binning import Bins
from tablesmith.operators.cells import explode_with_position, positions_to_names


def _observed_bin_means(
    df: DataFrame, model: RiskModel, bins: Bins, label: str
) -> DataFrame:
    features = list(model.encoder.scales)
    binned = df.selectExpr("*", f"{sql.array(map(bins.of_column, features))} AS bins")
    means = (
        explode_with_position(
            model.score(binned), "bins", [label, "probability"], names="position, bin"
        )
        .groupBy("position", "bin")
        .agg(
            count("*").alias("n_rows"),
            avg(label).alias("mean_target"),
            avg("probability").alias("mean_prediction"),
        )
    )
    return positions_to_names(means, features)


def _partial_dependence(df: DataFrame, model: RiskModel, bins: Bins) -> DataFrame:
    """For each feature and bin, compute the mean probability over all rows with the feature set to the bin midpoint.

    Rows that the trees cannot distinguish are grouped into weighted rows both before and after the substitution.
    """
    grid_points = sql.array(
        f"named_struct('column_name', {sql.literal(feature)}, 'bin', {bin_no},"
        f" 'setting', {sql.literal((bins.point(feature, bin_no + 0.5) - centre) / scale)})"
        for feature, (centre, scale) in model.encoder.scales.items()
        if feature in bins.ranges
        for bin_no in range(bins.count)
    )
    overrides = {
        feature: f"if(column_name = {sql.literal(feature)}, setting, {sql.quote(feature)})"
        for feature in bins.ranges
    }
    grouped = model.trees.fold_alike(model.encode(df), [count("*").alias("weight")])
    grouped = sql.assign(
        repartition_for_compute(grouped).selectExpr("*", f"inline({grid_points})"),
        overrides,
    )
    grouped = model.trees.fold_alike(
        grouped, [F.sum("weight").alias("weight")], by=["column_name", "bin"]
    )
    mean = expr("sum(probability * weight) / sum(weight)")
    return (
        model.predict(repartition_for_compute(grouped))
        .groupBy("column_name", "bin")
        .agg(mean.alias("partial_dependence"))
    )


def feature_statistics(
    df: DataFrame, model: RiskModel, label: str, n_bins: int = 10
) -> DataFrame:
    """Compute the row count, mean label, mean score and partial dependence per numeric feature and equal-width bin."""
    df = df.select(label, *model.inputs)
    bins = Bins.fit(df, list(model.encoder.scales), n_bins)
    report = bins.table(df.sparkSession).select("column_name", "bin", "midpoint")
    report = report.join(
        _observed_bin_means(df, model, bins, label), ["column_name", "bin"], "left"
    ).fillna(0, ["n_rows"])
    if bins.ranges:
        report = report.join(
            _partial_dependence(df, model, bins), ["column_name", "bin"]
        )
    else:
        report = report.selectExpr("*", "double(null) AS partial_dependence")
    return report.withColumnRenamed("column_name", "feature")
