"""Tests that models and indexes produce identical results after a save/load round trip."""

import numpy as np
import pytest

from nightledger.llm import saving
from nightledger.llm.additive_model import AdditiveModel
from nightledger.llm.language_id import fit_languages, identify_languages
from nightledger.llm.language_model import fit_language_model, score_documents
from nightledger.llm.quality_classifier import fit_quality_model, score_quality
from nightledger.llm.search import build_index, search
from nightledger.llm.whitening import fit_whitening, whiten
from nightledger.sources.location import MissingInputError
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_prose,
)


@pytest.fixture(scope="module")
def docs(spark):
    languages = [*SYLLABLES] * 20
    texts = [
        generate_prose(n, 20 + 3 * n, language) for n, language in enumerate(languages)
    ]
    return make_documents_df(
        spark,
        [*texts, *EDGE_CASE_TEXTS],
        lang=languages + [None] * len(EDGE_CASE_TEXTS),
    )


@pytest.fixture(params=["true", "doc_id < 0"], ids=["all_rows", "no_rows"])
def training(request, docs):
    return docs.where(request.param)


def test_index_round_trip_preserves_hits(spark, docs, training, folder):
    index = build_index(training)
    queries_df = docs.withColumnRenamed("doc_id", "query_id")
    saving.save_index(spark, index, f"{folder}/index")
    loaded = saving.load_index(spark, f"{folder}/index")
    assert sorted(search(loaded, queries_df).collect()) == sorted(
        search(index, queries_df).collect()
    )


def test_quality_model_round_trip_preserves_scores(spark, docs, training, folder):
    model = fit_quality_model(
        training, docs.selectExpr("doc_id", "int(doc_id > 25) AS quality")
    )
    saving.save_quality_model(spark, model, f"{folder}/model")
    loaded = saving.load_quality_model(spark, f"{folder}/model")
    assert collect_by_id(score_quality(docs, loaded)) == collect_by_id(
        score_quality(docs, model)
    )


def test_language_id_round_trip_preserves_predictions(spark, docs, training, folder):
    model = fit_languages(training)
    saving.save_languages(spark, model, f"{folder}/model")
    loaded = saving.load_languages(spark, f"{folder}/model")
    assert collect_by_id(identify_languages(docs, loaded)) == collect_by_id(
        identify_languages(docs, model)
    )


def test_language_model_round_trip_preserves_scores(spark, docs, training, folder):
    model = fit_language_model(training)
    saving.save_language_model(spark, model, f"{folder}/model")
    loaded = saving.load_language_model(spark, f"{folder}/model")
    assert collect_by_id(score_documents(docs, loaded)) == collect_by_id(
        score_documents(docs, model)
    )


@pytest.mark.parametrize(
    ("n_fitted", "scale"), [(30, 1.0), (30, 3e16), (1, 1.0), (0, 1.0)]
)
def test_whitening_round_trip_preserves_projection_of_new_vectors(
    spark, folder, n_fitted, scale
):
    embeddings = np.random.default_rng(0).uniform(0, scale, (40, 6))
    vectors_df = spark.createDataFrame(
        enumerate(embeddings.tolist()), ["vec_id", "embedding"]
    )
    model = fit_whitening(vectors_df.where(f"vec_id < {n_fitted}"), 3)
    saving.save_whitening(spark, model, f"{folder}/model")
    loaded = saving.load_whitening(spark, f"{folder}/model")
    np.testing.assert_equal(vars(loaded), vars(model))
    assert collect_by_id(whiten(vectors_df, loaded), "vec_id") == collect_by_id(
        whiten(vectors_df, model), "vec_id"
    )


def test_overwrite_backs_up_previous_model(spark, tmp_path):
    for intercept in (1.0, 2.0):
        saving.save_quality_model(
            spark, AdditiveModel(intercept, ()), f"{tmp_path}/model/"
        )
    [backup_path] = (tmp_path / "_replaced").iterdir()
    assert saving.load_quality_model(spark, f"{tmp_path}/model").intercept == 2.0
    assert saving.load_quality_model(spark, str(backup_path)).intercept == 1.0


def test_load_rejects_missing_path_or_wrong_artifact_type(spark, folder):
    with pytest.raises(MissingInputError, match="No search index"):
        saving.load_index(spark, f"{folder}/model")
    saving.save_quality_model(spark, AdditiveModel(0.0, ()), f"{folder}/model")
    with pytest.raises(ValueError, match="quality model, not a search index"):
        saving.load_index(spark, f"{folder}/model")
