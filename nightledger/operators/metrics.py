"""Forecast evaluation metrics, grouped by subject or any other keys (no keys for global metrics)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.classifier import log_loss
from nightledger.functions.columns import alias_columns
from nightledger.functions.statistics import has_variation
from nightledger.operators.impute import looks_imputed
from nightledger.operators.runs import date_order_window
from nightledger.operators.splits import IS_TEST, holdout_split

# Candidate thresholds for tuning, and the fallback if none yields a correct prediction.
THRESHOLDS = tuple(percent / 100 for percent in range(35, 67))
DEFAULT_THRESHOLD = 0.5

# The (prediction, good_night) of each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def previous_night_forecast(daily: DataFrame) -> DataFrame:
    """Split scored nights and add the previous score as a naive baseline ``predicted_score``."""
    flagged = daily.withColumn("looks_imputed", looks_imputed("hr_night_avg"))
    scored = holdout_split(flagged.where("sleep_score IS NOT NULL"))
    return scored.withColumn(
        "predicted_score", F.lag("sleep_score").over(date_order_window())
    )


def regression_errors() -> dict[str, Column]:
    """Return ``mae``, ``rmse`` and ``r2`` aggregates for ``predicted_score`` on the test rows."""
    actual = F.expr(f"if({IS_TEST}, sleep_score, NULL)")
    error = actual - F.col("predicted_score")
    mae = F.avg(F.abs(error))
    mse = F.avg(error * error)
    return {
        "mae": mae,
        # RMSE equals MAE when all errors are equal; keep rounding from pushing it below MAE.
        "rmse": F.greatest(F.sqrt(mse), mae),
        "r2": F.when(has_variation(actual), 1 - F.try_divide(mse, F.var_pop(actual))),
    }


def regression_metrics(
    forecasts: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute ``holdout_split`` sizes and test errors for each group that has training rows."""
    split_sizes = {
        "n_train": F.expr(f"count_if(NOT {IS_TEST})"),
        "n_test": F.expr(f"count_if({IS_TEST})"),
    }
    metrics = forecasts.groupBy(*keys).agg(
        *alias_columns(split_sizes | regression_errors() | extra_aggs)
    )
    return metrics.where("n_train > 0")


def mae_by(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count and mean absolute error of test forecasts per group."""
    test_rows = forecasts.where(f"{IS_TEST} AND predicted_score IS NOT NULL")
    return test_rows.groupBy(*keys).agg(
        *alias_columns({"n": F.count("*"), "mae": regression_errors()["mae"]})
    )


def best_threshold() -> Column:
    """Aggregate to a struct of the best ``threshold`` and its correct prediction count, ``n_right``.

    Ties resolve to the lowest threshold.
    """
    fallback = (
        f"named_struct('n_right', 0L, 'rank', 1, 'threshold', {DEFAULT_THRESHOLD}D)"
    )
    candidates = (
        f"named_struct('n_right', count_if(int(probability >= {threshold}D) = good_night),"
        f" 'rank', {-index}, 'threshold', {threshold}D)"
        for index, threshold in enumerate(THRESHOLDS)
    )
    return F.expr(f"array_max(array({', '.join([fallback, *candidates])}))")


def tune_threshold(
    validation: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Select each group's most accurate ``probability`` threshold for predicting ``good_night``."""
    aggs = {"n_validation": F.count("*"), "best": best_threshold(), **extra_aggs}
    return (
        validation.groupBy(*keys)
        .agg(*alias_columns(aggs))
        .selectExpr(
            *keys,
            "n_validation",
            "best.threshold",
            "try_divide(best.n_right, n_validation) AS accuracy",
            *extra_aggs,
        )
    )


def confusion_cells() -> dict[str, Column]:
    """Return confusion matrix aggregates for ``prediction`` against ``good_night``."""
    return {
        cell: F.expr(f"count_if(prediction = {predicted} AND good_night = {actual})")
        for cell, (predicted, actual) in CONFUSION_CELLS.items()
    }


def confusion_cells_from_pairs(pairs_column: str) -> dict[str, Column]:
    """Return confusion matrix counts for an array column of ``[prediction, good_night]`` pairs."""
    return {
        cell: F.expr(
            f"bigint(array_size(filter({pairs_column}, night -> night = array{pair})))"
        )
        for cell, pair in CONFUSION_CELLS.items()
    }


def with_accuracies(cells: DataFrame) -> DataFrame:
    """Add ``n_test``, both accuracy metrics and the majority-class ``baseline`` to confusion counts.

    Balanced accuracy is the mean recall over the classes present in the data.
    """
    n = "(tp + fp + fn + tn)"
    good_recall = "try_divide(tp, tp + fn)"
    bad_recall = "try_divide(tn, tn + fp)"
    return cells.withColumns(
        {
            "n_test": F.expr(n),
            "accuracy": F.expr(f"try_divide(tp + tn, {n})"),
            "balanced_accuracy": F.expr(
                f"coalesce(({good_recall} + {bad_recall}) / 2, {good_recall}, {bad_recall})"
            ),
            "baseline": F.expr(f"try_divide(greatest(tp + fn, tn + fp), {n})"),
        }
    )


def classification_metrics(
    predictions: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute each group's confusion matrix and accuracies from ``prediction`` and ``good_night``."""
    cells = predictions.groupBy(*keys).agg(
        *alias_columns(confusion_cells() | extra_aggs)
    )
    metric_columns = "accuracy", "balanced_accuracy", "baseline"
    return with_accuracies(cells).select(
        *keys, "n_test", *CONFUSION_CELLS, *metric_columns, *extra_aggs
    )


def log_odds_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``classification_metrics`` at probability 0.5 and mean log loss from ``log_odds``."""
    predictions = scored.withColumn("prediction", F.expr("int(log_odds >= 0)"))
    mean_loss = F.avg(log_loss("log_odds", "good_night"))
    return classification_metrics(predictions, keys, log_loss=mean_loss)


def classification_report(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support from confusion counts, with 0 on division by zero.

    Each group has four rows: ``bad``, ``good``, and their ``macro`` and ``weighted`` averages.
    """

    def build_class_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
        ratios = {
            "precision": f"{tp}, {tp} + {fp}",
            "recall": f"{tp}, {tp} + {fn}",
            "f1": f"2 * {tp}, 2 * {tp} + {fp} + {fn}",
        }
        return {
            name: f"coalesce(try_divide({operands}), 0)"
            for name, operands in ratios.items()
        }

    def build_report_row(name: str, metrics: dict[str, str], support: str) -> str:
        fields = ", ".join(f"'{metric}', {value}" for metric, value in metrics.items())
        return f"named_struct('line', '{name}', {fields}, 'support', {support})"

    bad = build_class_metrics("tn", "fn", "fp")
    good = build_class_metrics("tp", "fp", "fn")
    n_bad = "(tn + fp)"
    n_good = "(tp + fn)"
    n = "(tn + fp + tp + fn)"
    macro = {metric: f"({bad[metric]} + {good[metric]}) / 2" for metric in bad}
    weighted = {
        m: f"try_divide({bad[m]} * {n_bad} + {good[m]} * {n_good}, {n})" for m in bad
    }
    report_rows = [
        build_report_row("bad", bad, n_bad),
        build_report_row("good", good, n_good),
        build_report_row("macro", macro, n),
        build_report_row("weighted", weighted, n),
    ]
    return cells.selectExpr(*keys, f"inline(array({', '.join(report_rows)}))")


def calibration(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate per ``probability`` bin."""
    bin_index = F.expr(f"int(least(floor(probability * {bins}), {bins - 1})) AS bin")
    return predictions.groupBy(bin_index).agg(
        F.count("*").alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg("good_night").alias("good_share"),
    )
