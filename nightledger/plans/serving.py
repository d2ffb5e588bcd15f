"""Jobs that publish models and score prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.config import DEFAULT_RULES, Rules
from nightledger.operators import scoring
from nightledger.operators.bundles import model_info, model_parameters
from nightledger.operators.requests import check_requests, rejection_reasons
from nightledger.schemas import BUNDLES, REQUESTS, SAMPLES
from nightledger.sources.model_store import (
    load_bundles,
    publish_bundles,
    quarantine_corrupt_files,
)
from nightledger.sources.tables import read_table, read_texts, write_table


def publish_models(spark: SparkSession, bundles: str, models: str) -> DataFrame:
    """Publish a table of bundles to a model store and return the reloaded model parameters."""
    publish_bundles(read_table(spark, bundles, BUNDLES), models)
    return model_parameters(load_bundles(spark, models))


def describe_models(spark: SparkSession, models: str) -> DataFrame:
    """Return the load status and metrics of each subject's model in a model store."""
    current_bundles = load_bundles(spark, models)
    return model_info(current_bundles, people=current_bundles)


def scrub_models(spark: SparkSession, models: str) -> DataFrame:
    """Scan an entire model store and quarantine corrupt files. Returns their new paths."""
    return spark.createDataFrame(
        list(zip(quarantine_corrupt_files(spark, models))), "set_aside STRING"
    )


def score_requests(
    spark: SparkSession, requests: str, models: str, output: str
) -> DataFrame:
    """Score a table of JSON requests with each subject's saved model and write ``answers``.

    Every request gets one response, even if it is invalid or its subject has no model.
    """
    validated = check_requests(read_texts(spark, requests, REQUESTS))
    responses = scoring.score_requests(validated, load_bundles(spark, models, output))
    return write_table(responses, output, "answers")


def explain_rejections(spark: SparkSession, requests: str, output: str) -> DataFrame:
    """Write the validation errors of each rejected request to the ``rejections`` table."""
    rejections = rejection_reasons(read_texts(spark, requests, REQUESTS))
    return write_table(rejections, output, "rejections")


def forecast_tonight(
    spark: SparkSession,
    samples: str,
    models: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict tonight's sleep for each subject from raw samples and write ``forecast``."""
    readings = read_table(spark, samples, SAMPLES)
    current_bundles = load_bundles(spark, models, output)
    return write_table(
        scoring.forecast_tonight(readings, current_bundles, rules), output, "forecast"
    )
