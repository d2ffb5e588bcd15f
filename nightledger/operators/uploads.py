"""Select the uploads to process for each subject."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.config import SIGNAL_TYPES
from nightledger.operators.versions import get_latest_records


def get_latest_exports(validation_results: DataFrame) -> DataFrame:
    """Return the latest well-formed export for each subject."""
    latest_df = get_latest_records(
        validation_results.where("well_formed"),
        ["subject_id"],
        ["received_at", "export_id"],
    )
    return latest_df.select("subject_id", "export_id")


def select_file_sets(dialects: DataFrame) -> DataFrame:
    """Return four rows per subject, with the ``file_id`` of each signal's latest accepted file.

    If there is none, ``problem`` indicates whether the signal's files were all ``rejected`` or are
    ``missing``. ``complete`` is true if the subject has all four.
    """
    signal_structs = ", ".join(
        f"""named_struct(
            'record_type', '{record_type}',
            'n_files', count_if(record_type = '{record_type}'),
            'file_id', max(if(record_type = '{record_type}' AND status = 'ok',
                              struct(received_at, file_id), NULL)).file_id)"""
        for record_type in SIGNAL_TYPES
    )
    problem_expr = (
        "CASE WHEN n_files = 0 THEN 'missing' WHEN file_id IS NULL THEN 'rejected' END"
    )
    return (
        dialects.groupBy("subject_id")
        .agg(F.expr(f"array({signal_structs}) AS choices"))
        .withColumn(
            "complete", F.expr("forall(choices, choice -> choice.file_id IS NOT NULL)")
        )
        .selectExpr("subject_id", "complete", "inline(choices)")
        .withColumn("problem", F.expr(problem_expr))
    )


def find_incomplete_sets(file_sets: DataFrame) -> DataFrame:
    """Return the signals from ``select_file_sets`` that each subject needs to upload again."""
    return file_sets.where("problem IS NOT NULL").select(
        "subject_id", "record_type", "problem"
    )
