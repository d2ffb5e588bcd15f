"""Multi-stage pipelines in which each stage reads the previous stage's output files.

The export-to-model pipeline records completed stages and their inputs in a commit log in the output
folder, so an interrupted run resumes where it stopped, and new uploads or rules trigger a rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, Rules
from nightledger.operators.uploads import get_latest_exports
from nightledger.plans.daily import build_daily_table, daily_table_from_records
from nightledger.plans.serving import score_requests
from nightledger.plans.training import models_path, train_night_models
from nightledger.schemas import BIGINT, DOUBLE, EXPORTS, STRING, struct
from nightledger.sources.daily_table import daily_path, read_daily
from nightledger.sources.health_xml import check_exports, parse_exports, valid_records
from nightledger.sources.journal import CommitLog
from nightledger.sources.location import Location, MissingInputError
from nightledger.sources.record_folders import read_records, write_records
from nightledger.sources.tables import (
    read_table,
    read_texts,
    select_uploads,
    write_table,
)

STAGES = ("extract", "daily", "train")

_CHOSEN_EXPORTS = struct(subject_id=BIGINT, export_id=BIGINT)
_OUTCOMES = struct(
    subject_id=BIGINT,
    status=STRING,
    boundary=DOUBLE,
    n_train=BIGINT,
    n_test=BIGINT,
    threshold=DOUBLE,
    accuracy=DOUBLE,
)


def _extract(spark: SparkSession, exports: str, output: str, file_format: str) -> None:
    uploads = read_texts(spark, exports, EXPORTS)
    latest_df = write_table(
        get_latest_exports(check_exports(uploads)), output, "exports"
    )
    write_records(
        parse_exports(select_uploads(uploads, latest_df, "export_id")),
        output,
        file_format,
    )


def _summarize(spark: SparkSession, output: str, file_format: str) -> DataFrame:
    records = valid_records(read_records(spark, output, file_format)).groupBy(
        "subject_id"
    )
    days = read_daily(spark, daily_path(output, file_format)).groupBy("subject_id")
    summary = read_table(spark, f"{output}/exports", _CHOSEN_EXPORTS)
    for metrics_df in (
        records.agg(F.count("*").alias("n_records")),
        days.agg(
            F.count("*").alias("n_days"), F.avg("sleep_score").alias("mean_score")
        ),
        read_table(spark, f"{output}/training", _OUTCOMES),
    ):
        summary = summary.join(metrics_df, "subject_id", "left")
    return summary.fillna({"n_records": 0, "n_days": 0, "status": "insufficient"})


def exports_to_night_models(
    spark: SparkSession,
    exports: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    stage: str | None = None,
    file_format: str = "csv",
) -> DataFrame | None:
    """Extract each subject's latest readable export, build their daily table and train their model.

    By default, all pending stages run. Passing ``stage`` reruns that stage and invalidates the
    downstream ones. Returns one summary row per subject once all stages are complete, else None.
    """
    stage_fns = (
        lambda: _extract(spark, exports, output, file_format),
        lambda: daily_table_from_records(spark, output, output, rules, file_format),
        lambda: train_night_models(spark, daily_path(output, file_format), output),
    )
    commit_log = CommitLog(spark, f"{output}/journal")
    n_completed = commit_log.marks.get("finished", 0)
    fingerprints = {
        "extract": commit_log.marks.get("extract"),
        "daily": repr(rules),
        "train": None,
    }
    # Downstream stages can run without the uploads, for example after they have been archived.
    if (uploads := Location(spark, exports)).exists():
        fingerprints["extract"] = f"{uploads.fingerprint()} as {file_format}"

    if stage is None:
        stale_stages = [
            i
            for i, s in enumerate(STAGES)
            if commit_log.marks.get(s) != fingerprints[s]
        ]
        pending_stages = range(min([n_completed, *stale_stages]), len(STAGES))
    elif stage not in STAGES:
        raise ValueError(f"stage must be one of {STAGES}, not {stage!r}")
    elif STAGES.index(stage) > n_completed:
        raise MissingInputError(
            f"No files of stage {STAGES[n_completed]} in {output}. Run it first."
        )
    else:
        pending_stages = [STAGES.index(stage)]

    for stage_idx in pending_stages:
        commit_log.commit(finished=stage_idx)
        stage_fns[stage_idx]()
        n_completed = stage_idx + 1
        stage_name = STAGES[stage_idx]
        commit_log.commit(
            finished=n_completed, **{stage_name: fingerprints[stage_name]}
        )
    return (
        _summarize(spark, output, file_format) if n_completed == len(STAGES) else None
    )


def samples_to_predictions(
    spark: SparkSession,
    samples: str,
    requests: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    file_format: str = "csv",
) -> DataFrame:
    """Build the daily table, train per-subject models, and score requests with only those models.

    Returns the predictions. A rerun overwrites the table, the models and the predictions.
    """
    Location(spark, requests).require("table")
    build_daily_table(spark, samples, output, rules, file_format)
    train_night_models(spark, daily_path(output, file_format), output)
    return score_requests(spark, requests, models_path(output), output)
