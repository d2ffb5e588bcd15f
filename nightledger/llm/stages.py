"""Run pipeline stages over a corpus with checkpointing, so an interrupted job can resume.

Each stage's output table includes a lineage file with a fingerprint of its input. The two are
committed together, so a stage is complete if and only if its lineage matches the upstream output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from nightledger.llm.frames import read_corpus, materialize_job
from nightledger.llm.queries import read_documents
from nightledger.queries.data_folder import get_table_path
from nightledger.session import scratch_scope
from nightledger.sources.location import Location

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

INPUT_TABLES = ("documents", "labels")

# Parquet readers skip files whose name begins with an underscore.
LINEAGE_FILE = "_made_from"


def apply_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Apply ``stages`` in order to the documents in ``data_dir``, materializing each output.

    Only the final table is retained. Once a stage is written, its input and intermediate tables
    are deleted, so the shared directory only needs space for one stage at a time.
    """
    if not stages:
        return read_documents(spark, data_dir)
    *upstream_stages, (_, last_stage) = stages
    return materialize_job(
        spark,
        lambda: last_stage(
            spark, apply_stages(spark, upstream_stages, data_dir), data_dir
        ),
    )


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str, output: str
) -> DataFrame:
    """Write each stage to ``output/<name>`` and report its ``rows`` count and whether it ``ran``.

    The first stage reads the documents in ``data_dir``; each later stage reads the previous output.
    A stage is skipped if an earlier run completed it on the same input, so new documents or labels
    trigger a full rerun. Changes to a stage's code or settings are not detected and require a new
    ``output``. A stage's intermediate tables are deleted as soon as its result is written.
    """
    inputs = [
        Location(spark, get_table_path(data_dir, table)) for table in INPUT_TABLES
    ]
    for table in inputs:
        table.require("table")
    lineage = "\n".join(table.fingerprint() for table in inputs)
    docs = read_documents(spark, data_dir)
    should_run = False
    report = []
    for name, stage in stages:
        table = Location(spark, output) / name
        lineage_file = table / LINEAGE_FILE
        should_run = (
            should_run
            or not lineage_file.is_file()
            or lineage_file.read_text() != lineage
        )
        if should_run:
            with scratch_scope(), table.replacing() as tmp_dir:
                stage(spark, docs, data_dir).write.parquet(tmp_dir)
                (Location(spark, tmp_dir) / LINEAGE_FILE).create(lineage)
        docs = read_corpus(spark, table.path)
        lineage = f"{lineage}\n{table.fingerprint()}"
        report.append((name, docs.count(), should_run))
    return spark.createDataFrame(report, "stage string, rows long, ran boolean")
