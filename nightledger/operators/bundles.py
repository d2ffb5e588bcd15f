"""Saved models with their metadata (``schemas.BUNDLES``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.numbers import round_half_up
from nightledger.operators.versions import get_latest_records


def current_bundles(bundles: DataFrame) -> DataFrame:
    """Return each subject's latest bundle, with no fallback if its model is unreadable."""
    return get_latest_records(bundles, ["subject_id"], ["saved_at", "bundle_id"])


def unpack_models(bundles: DataFrame) -> DataFrame:
    """Flatten the model struct into columns for joining; they are null for unreadable models.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Passing through a generator makes Spark discard any known partitioning of bundles by subject.
    """
    metadata_columns = [name for name in bundles.columns if name != "model"]
    return bundles.select(F.inline(F.array(F.struct(*metadata_columns, "model.*"))))


def explode_by_feature(
    df: DataFrame, keep_columns: Sequence[str], **extra_arrays: str
) -> DataFrame:
    """Explode unpacked bundles into one row per feature, with that feature's model parameters.

    Each keyword maps an output column name to an additional array in feature order.
    """
    arrays = {
        "median": "medians",
        "mean": "means",
        "scale": "scales",
        "coefficient": "coefficients",
        **extra_arrays,
    }
    return df.selectExpr("*", "posexplode(features) AS (position, feature)").selectExpr(
        *keep_columns,
        "position + 1 AS feature_no",
        "feature",
        *(f"{array}[position] AS {name}" for name, array in arrays.items()),
    )


def model_parameters(bundles: DataFrame) -> DataFrame:
    """Return the parameters of each readable model, with one row per feature."""
    metadata_columns = [
        "bundle_id",
        "intercept",
        "threshold",
        "boundary",
        "accuracy",
        "n_train",
        "n_test",
    ]
    readable_models = unpack_models(bundles.where("model IS NOT NULL"))
    parameter_columns = (
        "feature_no",
        "feature",
        "median",
        "mean",
        "scale",
        "coefficient",
    )
    exploded = explode_by_feature(readable_models, ["subject_id", *metadata_columns])
    return exploded.select("subject_id", *parameter_columns, *metadata_columns)


def model_info(latest_bundles: DataFrame, people: DataFrame) -> DataFrame:
    """Return model load status and metrics for every subject with a bundle or in ``people``."""
    is_loaded = F.isnotnull("model")
    metrics = {
        "threshold": round_half_up("threshold", 3),
        "boundary": F.col("boundary"),
        "accuracy": round_half_up(F.expr("coalesce(accuracy, 0) * 100"), 1),
        "n_train": F.col("n_train"),
    }
    subjects = people.select("subject_id").dropna().distinct()
    return latest_bundles.join(subjects, "subject_id", "full").select(
        "subject_id",
        is_loaded.alias("loaded"),
        *(F.when(is_loaded, value).alias(name) for name, value in metrics.items()),
    )
