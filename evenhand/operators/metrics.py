"""Binary classification metrics, computed per group to evaluate multiple models at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.aggregates import classification_metrics, divide_or_zero
from evenhand.functions.shapes import stack_rows
from evenhand.functions.values import quoted


def confusion_matrix(
    df: DataFrame, by: Sequence[str], label: str = "label"
) -> DataFrame:
    """Count each combination of ``label`` and ``prediction``, returning four rows per group."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    rows = (
        {"label": y_true, "prediction": y_pred, "n": F.col(cell)}
        for cell, (y_true, y_pred) in cells.items()
    )
    return (
        df.groupBy(*by)
        .agg(*classification_metrics(label))
        .select(*by, stack_rows(rows))
    )


def classification_report(
    df: DataFrame, by: Sequence[str], label: str = "label"
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each group.

    The report also includes macro and weighted averages and the overall accuracy.
    """

    def build_class_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
        return {
            "precision": divide_or_zero(tp, f"{tp} + {fp}"),
            "recall": divide_or_zero(tp, f"{tp} + {fn}"),
            "f1": divide_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
            "support": f"({tp} + {fn})",
        }

    neg_metrics = build_class_metrics("tn", "fn", "fp")
    pos_metrics = build_class_metrics("tp", "fp", "fn")

    def average_metrics(neg_weight: str, pos_weight: str) -> dict[str, str]:
        return {
            metric: f"({neg_weight} * {neg_metrics[metric]} + {pos_weight} * {pos_metrics[metric]})"
            f" / ({neg_weight} + {pos_weight})"
            for metric in ("precision", "recall", "f1")
        } | {"support": "n"}

    entries = {
        "0": neg_metrics,
        "1": pos_metrics,
        "macro avg": average_metrics("1", "1"),
        "weighted avg": average_metrics(neg_metrics["support"], pos_metrics["support"]),
    }
    rows = (
        {"entry": entry} | {name: F.expr(sql) for name, sql in metric_exprs.items()}
        for entry, metric_exprs in entries.items()
    )
    counts = (
        df.groupBy(*by)
        .agg(*classification_metrics(label))
        .drop("precision", "recall", "f1")
    )
    return counts.select(*by, stack_rows(rows), "accuracy")


def roc_auc(
    df: DataFrame, by: Sequence[str], score: str = "p1", label: str = "label"
) -> DataFrame:
    """Compute the exact ROC AUC per group, along with ``n_positive`` and ``n_negative``."""
    counts = df.groupBy(*by, score).agg(
        F.expr(f"count_if({quoted(label)} = 1) AS n_positive"),
        F.expr(f"count_if({quoted(label)} = 0) AS n_negative"),
    )
    return roc_auc_from_counts(counts, by, score)


def roc_auc_from_counts(counts: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Compute the exact ROC AUC from ``n_positive`` and ``n_negative`` per distinct score.

    AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties
    counting as half. Pairs are counted within each range partition and then across partitions,
    which avoids sorting an entire group in a single task.
    """
    partitioned = counts.repartitionByRange(*by, score).withColumns(
        {
            "_range": F.spark_partition_id(),
            "pairs": F.expr("0.5D * n_positive * n_negative"),
        }
    )
    return roc_auc_from_runs(
        _merge_runs(partitioned, [*by, "_range"], score), by, "_range"
    )


def roc_auc_from_runs(runs: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Compute ROC AUC per group from score ranges (runs) and the concordant ``pairs`` in each."""
    auc = F.expr("try_divide(pairs, double(n_positive) * n_negative) AS auc")
    return _merge_runs(runs, by, order).select(*by, "n_positive", "n_negative", auc)


def _merge_runs(runs: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Merge runs in ascending score order, pairing each run's positives with earlier negatives."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("outranked", F.sum("n_negative").over(preceding_window))
        .groupBy(*by)
        .agg(
            F.expr("sum(pairs + double(n_positive) * coalesce(outranked, 0)) AS pairs"),
            F.expr("sum(n_positive) AS n_positive"),
            F.expr("sum(n_negative) AS n_negative"),
        )
    )


def calibration(
    predictions: DataFrame, by: Sequence[str], label: str = "label", n_bins: int = 20
) -> DataFrame:
    """Compute the mean probability and positive rate per group and equal-width bin of ``p1``.

    Every row also has its group's ``brier_score`` and ``calibration_error`` (the expected
    calibration error, or ECE). A probability of 1 falls in the last bin.
    """
    bin_no = F.least(1 + F.floor(n_bins * F.col("p1")), F.lit(n_bins)).cast("int")
    bins = predictions.groupBy(*by, bin_no.alias("bin_no")).agg(
        F.count("*").alias("n"),
        F.avg("p1").alias("mean_p1"),
        F.avg(label).alias("positive_share"),
        F.avg(F.pow(F.col("p1") - F.col(label), 2)).alias("_squared_error"),
    )

    def weighted_group_mean(bin_mean: Column) -> Column:
        group_window = Window.partitionBy(*by)
        return F.sum(bin_mean * F.col("n")).over(group_window) / F.sum("n").over(
            group_window
        )

    return bins.withColumns(
        {
            "calibration_error": weighted_group_mean(
                F.expr("abs(mean_p1 - positive_share)")
            ),
            "brier_score": weighted_group_mean(F.col("_squared_error")),
        }
    ).drop("_squared_error")


def early_stopping(
    curve: DataFrame, by: Sequence[str], patience: int = 50
) -> DataFrame:
    """Flag the rounds reached under early stopping and the best round among them.

    ``curve`` holds the ``auc`` for each ``round_no``. Boosting stops after ``patience`` rounds
    without improvement. Ties go to the earliest round.
    """
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy("round_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_best = F.max(
        F.expr("nvl2(auc, named_struct('auc', auc, 'earliness', -round_no), NULL)")
    )
    stop_round = F.expr(f"if(round_no - _best >= {patience}, round_no, NULL)")
    return (
        curve.withColumn("_best", -running_best.over(running_window)["earliness"])
        .withColumn("_last", F.min(stop_round).over(group_window))
        .withColumn("reached", F.expr("_last IS NULL OR round_no <= _last"))
        .withColumn(
            "_best", F.max(F.expr("if(reached, _best, NULL)")).over(group_window)
        )
        .withColumn("is_best", F.expr("round_no <=> _best"))
        .drop("_best", "_last")
    )
