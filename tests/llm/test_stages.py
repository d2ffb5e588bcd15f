"""Tests that the corpus pipeline resumes after a failure and packs exactly the mixed documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from nightledger.llm.frames import stored
from nightledger.llm.queries import END_ID, PACKING_VOCABULARY, SEQUENCE_TOKENS
from nightledger.llm.stages import INPUT_TABLES, apply_stages, run_stages
from nightledger.llm.vocabularies import vocabulary_path
from nightledger.sources.location import Location, MissingInputError


def write_inputs(folder, n_docs):
    for table in INPUT_TABLES:
        pq.write_table(pa.table({"doc_id": range(n_docs)}), f"{folder}/{table}.parquet")


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.where(condition)


def test_failed_job_resumes_and_changed_input_reruns_all_stages(spark, folder):
    def run_pipeline(second_condition):
        stages = [
            ("even", make_filter_stage("doc_id % 2 = 0")),
            ("late", make_filter_stage(second_condition)),
        ]
        return run_stages(spark, stages, folder, f"{folder}/out").collect()

    write_inputs(folder, 10)
    with pytest.raises(Exception, match="stopped here"):
        run_pipeline("doc_id < 8 OR raise_error('stopped here') IS NULL")
    assert run_pipeline("doc_id > 3") == [("even", 5, False), ("late", 3, True)]
    assert run_pipeline("doc_id > 3") == [("even", 5, False), ("late", 3, False)]
    write_inputs(folder, 3)
    assert run_pipeline("doc_id > 3") == [("even", 2, True), ("late", 0, True)]


def test_intermediate_tables_are_deleted_before_next_stage(spark, folder):
    files, leaked_files = [], []

    def materialize_stage(spark, docs, data_dir):
        leaked_files.extend(file for file in files if Location(spark, file).exists())
        files.extend((docs := stored(docs)).inputFiles())
        return docs

    write_inputs(folder, 10)
    report = run_stages(
        spark,
        [("one", materialize_stage), ("two", materialize_stage)],
        folder,
        f"{folder}/out",
    )
    assert report.collect() == [("one", 10, True), ("two", 10, True)]
    assert files and not leaked_files


def test_apply_stages_retains_only_tables_still_needed(spark, folder):
    table_files, remaining_counts = [], []

    def record_remaining_count():
        remaining_counts.append(
            sum(Location(spark, file).exists() for file in table_files)
        )

    def drop_one_document(spark, docs, data_dir):
        table_files.append(docs.inputFiles()[0])
        record_remaining_count()
        table_files.append((docs := stored(docs)).inputFiles()[0])
        return docs.where(f"doc_id != {len(remaining_counts)}")

    write_inputs(folder, 5)
    result = apply_stages(spark, [("drop", drop_one_document)] * 3, folder)
    record_remaining_count()
    assert sorted(result.collect()) == [(0,), (4,)]
    assert remaining_counts == [1, 2, 2, 1] and Location(spark, table_files[0]).exists()


def test_missing_input_error_includes_table_name(spark, folder):
    with pytest.raises(MissingInputError, match="documents"):
        run_stages(spark, corpus_pipeline.STAGES, folder, f"{folder}/out")


def test_packed_sequences_contain_each_mixed_document_chunk_once(
    spark, tiny_data, folder
):
    corpus_pipeline.main(["--data", tiny_data, "--output", folder])
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))
    expected, actual = Counter(), Counter()
    for row in spark.read.parquet(f"{folder}/source_mix").collect():
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, END_ID], "<u4"
        )
        chunks = np.split(ids, range(SEQUENCE_TOKENS, len(ids), SEQUENCE_TOKENS))
        expected.update((row.doc_id, chunk.tobytes()) for chunk in chunks)
    for row in spark.read.parquet(f"{folder}/sequences").collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) <= SEQUENCE_TOKENS
        actual.update(
            zip(row.doc_ids, map(np.ndarray.tobytes, np.split(ids, row.offsets[1:])))
        )
    assert expected and actual == expected
    assert (
        corpus_pipeline.prepare_corpus(spark, tiny_data, folder).where("ran").isEmpty()
    )
