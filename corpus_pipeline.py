"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. Its result is
checkpointed to Parquet, so losing an executor never triggers recomputation of an earlier stage.

The CLI persists every stage's table, resumes interrupted runs, and outputs token ids.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nightledger.llm import queries
from nightledger.llm.jaccard_join import drop_near_duplicates
from nightledger.llm.mixing import repeat_documents
from nightledger.llm.packing import assemble_sequences, place_pieces
from nightledger.llm.quality_classifier import filter_by_quality
from nightledger.llm.secret_scan import redact_secrets
from nightledger.llm.stages import apply_stages, run_stages
from nightledger.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Texts are scored without truncation, and null text is treated as empty. Duplicate rows get the
    same prediction, extra columns pass through, and empty input yields empty output.
    """
    return filter_by_quality(
        docs, queries.fit_quality_from_labels(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group.

    Texts are compared in full. Duplicate rows are reduced to one, even if their id is null. Rows
    with null text or no words are all kept, extra columns pass through, and empty input yields
    empty output.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document and update ``n_chars``.

    Texts are scanned in full. Null texts and texts without secrets are unchanged. Duplicate rows
    and extra columns pass through, and empty input yields empty output.
    """
    return redact_secrets(docs, length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to the source mix. Copies keep their id.

    Texts are never truncated, and null text has size zero. A null source is its own group, and
    duplicate rows count as separate documents. Extra columns pass through, and empty input yields
    empty output.
    """
    return repeat_documents(
        docs, queries.plan_source_mix(queries.compute_document_sizes(docs))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document copy to a slot in a training sequence.

    Only texts longer than a sequence are split, and null or empty text yields just the end token.
    Duplicate rows and null ids get their own slots. Extra columns are dropped, and empty input
    yields empty output.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Null text is treated as empty, and a null source is its own group. Rows are deduplicated. Extra
    columns pass through all stages but the last, and empty input yields empty output.
    """
    return apply_stages(spark, STAGES, sf_dir)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like ``pack``, but return one row per sequence with token ids and document start offsets."""
    return assemble_sequences(
        place_pieces(queries.tokenize_documents(docs), queries.SEQUENCE_TOKENS)
    )


def prepare_corpus(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write each stage's documents, then the final ``sequences`` table; see ``run_stages``."""
    return run_stages(
        spark, [*STAGES[:-1], ("sequences", pack_sequences)], data_dir, output
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus and show the row count after each stage."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder holding the <table>.parquet files"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the tables of the stages"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    prepare_corpus(get_session(args.master), args.data, args.output).show()


if __name__ == "__main__":
    main()
