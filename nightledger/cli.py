"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nightledger.config import Rules
from nightledger.plans import (
    daily,
    end_to_end,
    history,
    incremental,
    ingest,
    profiling,
    serving,
    training,
)
from nightledger.queries.catalog import QUERIES
from nightledger.session import get_session
from nightledger.sources.location import MissingInputError
from nightledger.sources.tables import FILE_FORMATS, write_table
from nightledger.streaming import requests, samples
from nightledger.streaming.runner import Pace, ChainedQuery


def run_query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a named query on a data directory and write the result to a table of the same name."""
    return write_table(QUERIES[name](spark, data), output, name)


JOBS: dict[str, Callable] = {
    "extract": ingest.extract_exports,
    "extract-folder": ingest.extract_export_files,
    "ingest-folder": ingest.ingest_upload_folders,
    "merge-exports": ingest.merge_export_table,
    "load-files": ingest.load_sample_files,
    "daily": daily.build_daily_table,
    "daily-from-files": daily.daily_table_from_files,
    "daily-from-folder": daily.daily_table_from_folders,
    "daily-from-records": daily.daily_table_from_records,
    "daily-from-catalog": daily.daily_table_from_catalog,
    "daily-from-merged": daily.daily_table_from_merged,
    "hand-over": daily.hand_over_daily,
    "refresh": history.refresh_daily_table,
    "upsert-history": history.upsert_daily_history,
    "profile": profiling.profile_daily,
    "train": training.train_night_models,
    "retrain": training.retrain_stale_models,
    "train-pooled": training.train_pooled_classifier,
    "train-pipeline": training.train_pipeline,
    "apply-pipeline": training.apply_pipeline,
    "evaluate-regressor": training.evaluate_score_regressor,
    "exports-to-models": end_to_end.exports_to_night_models,
    "samples-to-answers": end_to_end.samples_to_predictions,
    "publish": serving.publish_models,
    "model-info": serving.describe_models,
    "scrub-models": serving.scrub_models,
    "score": serving.score_requests,
    "explain-rejections": serving.explain_rejections,
    "forecast": serving.forecast_tonight,
    "stream-exports": samples.ingest_exports,
    "stream-export-folder": samples.ingest_export_folder,
    "stream-sample-folder": samples.ingest_sample_folder,
    "stream-samples": samples.maintain_rollup,
    "stream-score": requests.score_request_stream,
    "stream-monitor": requests.monitor_requests,
    "query": run_query,
}

# argparse settings for each job parameter.
_OPTIONS = {
    "exports": {"help": "Parquet table of uploaded XML exports"},
    "files": {"help": "Parquet table of uploaded delimited files"},
    "folder": {"help": "folder of uploads, in one subfolder per subject id"},
    "samples": {"help": "Parquet table of raw samples"},
    "extracted": {"help": "output folder of an extraction"},
    "daily": {"help": "daily table: CSV, a path ending in .parquet, or a store"},
    "history": {"help": "daily table that an empty store starts from"},
    "requests": {"help": "Parquet table of scoring requests"},
    "bundles": {"help": "Parquet table of model bundles"},
    "models": {"help": "model store"},
    "pipeline": {"help": "folder of a saved pipeline"},
    "penalty": {
        "type": float,
        "default": 1.0,
        "help": "L2 penalty; default: %(default)s",
    },
    "data": {"help": "data folder holding the <table>.parquet files"},
    "output": {"help": "folder for the job's results"},
    "store_path": {"help": "folder of the stored table"},
    "subject_id": {"type": int, "help": "the one person whom all the input belongs to"},
    "file_format": {
        "choices": FILE_FORMATS,
        "default": "csv",
        "help": "default: %(default)s",
    },
    "table": {"help": "name of a table in the session's catalog"},
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "stage": {"choices": end_to_end.STAGES, "help": "run only this stage"},
    "rollup": {"choices": incremental.ROLLUPS, "help": "the table to keep current"},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
}


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _add_rule_options(subparser: argparse.ArgumentParser) -> None:
    group = subparser.add_argument_group("rules", "See nightledger.Rules.")
    for rule in fields(Rules):
        parse = date.fromisoformat if rule.type is date else rule.type
        group.add_argument(
            _to_cli_flag(rule.name),
            type=parse,
            default=rule.default,
            help="default: %(default)s",
        )


def _add_batch_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--interval", help="keep looking for input this often, as in '1 minute'"
    )
    subparser.add_argument(
        "--files-per-batch", type=int, help="the most input files in one batch"
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="nightledger", description="Sleep analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        for parameter in _get_job_parameters(job):
            if parameter.name == "rules":
                _add_rule_options(subparser)
            elif parameter.name == "pace":
                _add_batch_options(subparser)
            else:
                required = parameter.default is parameter.empty
                options = _OPTIONS[parameter.name]
                subparser.add_argument(
                    _to_cli_flag(parameter.name), required=required, **options
                )
    return parser


def _resolve_argument(name: str, args: argparse.Namespace) -> object:
    if config_cls := {"rules": Rules, "pace": Pace}.get(name):
        return config_cls(
            **{field.name: getattr(args, field.name) for field in fields(config_cls)}
        )
    value = getattr(args, name)
    return incremental.ROLLUPS[value] if name == "rollup" else value


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result, and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.command]
    try:
        job_kwargs = {
            p.name: _resolve_argument(p.name, args) for p in _get_job_parameters(job)
        }
    except ValueError as error:
        parser.error(str(error))
    try:
        result = job(get_session(args.master), **job_kwargs)
    except MissingInputError as error:
        print(f"nightledger: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery | ChainedQuery):
        result.awaitTermination()
    elif result is not None:
        result.show()
    return 0
