"""Exact evaluation metrics for scores against a binary label, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr

from tablesmith.functions import sql
from tablesmith.operators.ranking import MAX_LOCAL_COUNTS, running_totals


def _safe_divide(numerator: str, denominator: str) -> str:
    """Build a SQL division expression that returns 0 on division by zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def label_counts(label: str) -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    ]


def count_labels_by_score(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct ``score``, as input to the classification metrics."""
    return df.groupBy(*by, col(score).alias("score")).agg(*label_counts(label))


def merge_label_counts(score_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum label counts that have the same group and score."""
    return score_counts.groupBy(*by, "score").agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives"))
    )


def roc_curve(score_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute true and false positive counts and rates, using each distinct score as a threshold."""
    curve_exprs = {
        "threshold": "score",
        "tp": "positives_upto",
        "fp": "negatives_upto",
        "tpr": "try_divide(positives_upto, positives_total)",
        "fpr": "try_divide(negatives_upto, negatives_total)",
    }
    return sql.select(
        running_totals(score_counts, by, [-col("score")], ["positives", "negatives"]),
        curve_exprs,
        keep=by,
    )


def auc(score_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC as the fraction of correctly ordered (positive, negative) pairs, with ties counting half.

    The result is null if only one class is present. Pairs are counted with decimal arithmetic, so the count
    neither overflows nor depends on summation order.
    """
    twice_concordant = "sum(cast(positives AS decimal(18, 0)) * cast(2 * negatives_upto - negatives AS decimal(18, 0)))"
    area = expr(
        f"try_divide(double({twice_concordant}), 2D * sum(positives) * sum(negatives))"
    )
    return (
        running_totals(score_counts, by, ["score"], ["negatives"], MAX_LOCAL_COUNTS)
        .groupBy(*by)
        .agg(area.alias("auc"))
    )


def confusion_matrix(
    score_counts: DataFrame, cut: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, ``accuracy`` and ``f1``, predicting 1 for scores above ``cut``."""
    above_threshold = f"score > {sql.literal(cut)}"
    cells = {
        "tp": ("positives", above_threshold),
        "fp": ("negatives", above_threshold),
        "fn": ("positives", f"NOT {above_threshold}"),
        "tn": ("negatives", f"NOT {above_threshold}"),
    }
    counts = score_counts.groupBy(*by).agg(
        *(
            expr(f"coalesce(sum({column}) FILTER (WHERE {predicate}), 0) AS {name}")
            for name, (column, predicate) in cells.items()
        )
    )
    return sql.assign(
        counts,
        {
            "accuracy": _safe_divide("tp + tn", "tp + fp + fn + tn"),
            "f1": _safe_divide("2 * tp", "2 * tp + fp + fn"),
        },
    )


def class_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall and F1, plus macro and weighted averages, from :func:`confusion_matrix`."""

    def build_metric_exprs(tp: str, fp: str, fn: str) -> list[str]:
        return [
            _safe_divide(tp, f"{tp} + {fp}"),
            _safe_divide(tp, f"{tp} + {fn}"),
            _safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        ]

    class_0 = build_metric_exprs("tn", "fn", "fp")
    class_1 = build_metric_exprs("tp", "fp", "fn")
    total = "tp + fp + fn + tn"
    report_rows = {
        "0": [*class_0, "tn + fp"],
        "1": [*class_1, "tp + fn"],
        "macro avg": [*(f"({a} + {b}) / 2" for a, b in zip(class_0, class_1)), total],
        "weighted avg": [
            *(
                _safe_divide(f"{a} * (tn + fp) + {b} * (tp + fn)", total)
                for a, b in zip(class_0, class_1)
            ),
            total,
        ],
    }
    stack_args = ", ".join(
        ", ".join([sql.literal(label), *values])
        for label, values in report_rows.items()
    )
    return confusion_df.selectExpr(
        *map(sql.quote, by),
        f"stack({len(report_rows)}, {stack_args}) AS (label, precision_score, recall_score, f1_score, support)",
        "accuracy",
    )


def nest_class_report(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the four rows of a :func:`class_report` into one row, for output as a nested document."""
    metrics_struct = "struct(precision_score AS precision, recall_score AS recall, f1_score AS `f1-score`, support)"
    report_map = expr(
        f"map_from_entries(sort_array(collect_list(struct(label, {metrics_struct}))))"
    )
    return report.groupBy(*by, "accuracy").agg(
        report_map.alias("classification_report")
    )


def squared_error(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean squared error (``mse``) and the number of rows it covers (``n_rows``)."""
    error = col(actual) - col(predicted)
    return df.groupBy(*by).agg(
        count(error).alias("n_rows"), avg(error * error).alias("mse")
    )
