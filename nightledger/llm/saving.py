"""Save and load fitted models and search indexes for reuse across Spark applications.

Each artifact is a directory of Parquet tables plus a small JSON file, on any file system Spark can
access. The directory is published only once complete, and an existing one is backed up rather than
deleted. Tables that grow with the corpus are written and read by Spark; only models of bounded
size are held in memory.
"""

import json
from dataclasses import asdict
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nightledger.llm import language_id, language_model
from nightledger.llm.additive_model import AdditiveModel, Term
from nightledger.llm.gru import Network
from nightledger.llm.quality_classifier import FEATURES
from nightledger.llm.search import SearchIndex
from nightledger.llm.whitening import WhiteningModel
from nightledger.sources.location import Location

SETTINGS_FILE = "settings.json"

TERMS_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.string()),
        "edges": pa.list_(pa.list_(pa.float64())),
        "log_odds": pa.list_(pa.float64()),
    }
)


def save_index(spark: SparkSession, index: SearchIndex, path: str) -> None:
    """Save the shards and statistics of ``index`` so later searches need not read the corpus."""
    totals = {
        name: value for name, value in vars(index).items() if isinstance(value, int)
    }
    _save(spark, path, "search index", totals, shards=index.shards, terms=index.terms)


def load_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load an index written by ``save_index``. Its tables are read lazily, at search time."""
    artifact = _SavedArtifact(spark, path, "search index")
    return SearchIndex(
        artifact.rows("shards"), artifact.rows("terms"), **artifact.settings
    )


def save_quality_model(spark: SparkSession, model: AdditiveModel, path: str) -> None:
    """Save one row per model term, with its feature names, bin edges and per-cell log-odds."""
    feature_names = list(FEATURES)
    terms = [
        {
            "features": [feature_names[feature] for feature in term.features],
            "edges": [edges.tolist() for edges in term.edges],
            "log_odds": term.table.ravel(),
        }
        for term in model.terms
    ]
    table = pa.Table.from_pylist(terms, TERMS_SCHEMA)
    _save(spark, path, "quality model", {"intercept": model.intercept}, terms=table)


def load_quality_model(spark: SparkSession, path: str) -> AdditiveModel:
    """Load a model written by ``save_quality_model``."""

    def parse_term(row: dict[str, list]) -> Term:
        edges = tuple(np.array(bin_edges, np.float64) for bin_edges in row["edges"])
        table = np.reshape(row["log_odds"], [len(bin_edges) + 1 for bin_edges in edges])
        return Term(tuple(map(list(FEATURES).index, row["features"])), edges, table)

    artifact = _SavedArtifact(spark, path, "quality model")
    terms = map(parse_term, artifact.in_memory("terms").to_pylist())
    return AdditiveModel(artifact.settings["intercept"], tuple(terms))


def save_languages(
    spark: SparkSession, model: language_id.LanguageModel, path: str
) -> None:
    """Save the result of ``fit_languages``, with one row per language."""
    n_buckets, n_languages = model.log_likelihoods.shape
    offsets = np.arange(n_languages + 1) * n_buckets
    columns = {
        "language": pa.array(model.languages, pa.string()),
        "log_prior": model.log_priors,
        "log_likelihoods": pa.ListArray.from_arrays(
            offsets, model.log_likelihoods.T.ravel()
        ),
    }
    settings = {"max_order": model.max_order, "bucket_bits": model.bucket_bits}
    _save(spark, path, "language identifier", settings, languages=pa.table(columns))


def load_languages(spark: SparkSession, path: str) -> language_id.LanguageModel:
    """Load a model written by ``save_languages``."""
    saved = _SavedArtifact(spark, path, "language identifier")
    rows = saved.in_memory("languages")
    log_likelihoods = rows["log_likelihoods"].combine_chunks().flatten().to_numpy()
    matrix = log_likelihoods.reshape(
        len(rows), 1 << saved.settings["bucket_bits"]
    ).T.copy()
    return language_id.LanguageModel(
        tuple(rows["language"].to_pylist()),
        rows["log_prior"].to_numpy(),
        matrix,
        **saved.settings,
    )


def save_language_model(
    spark: SparkSession, model: language_model.LanguageModel, path: str
) -> None:
    """Save the network, lexicon and token counts produced by ``fit_language_model``."""
    arrays = {"weights": model.weights, **model.lexicon._asdict()}
    settings = {
        "network": asdict(model.network),
        "types": {name: values.dtype.name for name, values in arrays.items()},
        "totals": {"n_tokens": model.n_tokens, "n_distinct": model.n_distinct},
    }
    # Spark has no unsigned integer types, so widen them to the next signed type.
    tables = {
        name: pa.table(
            {"value": values.astype(np.promote_types(values.dtype, np.int8))}
        )
        for name, values in arrays.items()
    }
    _save(spark, path, "language model", settings, token_counts=model.counts, **tables)


def load_language_model(spark: SparkSession, path: str) -> language_model.LanguageModel:
    """Load a model written by ``save_language_model``. Token counts remain a lazy DataFrame."""
    artifact = _SavedArtifact(spark, path, "language model")
    arrays = {
        name: artifact.in_memory(name)["value"].to_numpy().astype(dtype)
        for name, dtype in artifact.settings["types"].items()
    }
    network = Network(**artifact.settings["network"])
    weights = arrays.pop("weights")
    lexicon = language_model.Lexicon(**arrays)
    counts = artifact.rows("token_counts")
    return language_model.LanguageModel(
        network, weights, lexicon, counts, **artifact.settings["totals"]
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save the result of ``fit_whitening`` so new vectors are projected with the same axes and signs."""
    offsets = np.arange(len(model.components) + 1) * len(model.sums)
    columns = {
        "variance": model.variances,
        "explained": model.explained,
        "direction": pa.ListArray.from_arrays(offsets, model.components.ravel()),
    }
    # The sums can exceed 64 bits, so store them in JSON, which preserves them exactly.
    field_names = "grid_steps", "n", "sums", "identity_error"
    settings = {name: getattr(model, name) for name in field_names}
    _save(spark, path, "whitening", settings, components=pa.table(columns))


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by ``save_whitening``."""
    artifact = _SavedArtifact(spark, path, "whitening")
    rows = artifact.in_memory("components")
    flat_components = rows["direction"].combine_chunks().flatten().to_numpy()
    return WhiteningModel(
        components=flat_components.reshape(len(rows), len(artifact.settings["sums"])),
        variances=rows["variance"].to_numpy(),
        explained=rows["explained"].to_numpy(),
        **artifact.settings,
    )


def _save(
    spark: SparkSession,
    path: str,
    kind: str,
    settings: dict[str, Any],
    **tables: DataFrame | pa.Table,
) -> None:
    """Write an artifact directory. Arrow tables get a ``place`` column to preserve row order."""
    with Location(spark, path).replacing() as tmp_dir:
        for name, rows in tables.items():
            if isinstance(rows, pa.Table):
                rows = spark.createDataFrame(
                    rows.append_column("place", [np.arange(len(rows))])
                )
            rows.write.parquet(f"{tmp_dir}/{name}")
        (Location(spark, tmp_dir) / SETTINGS_FILE).create(
            json.dumps({"kind": kind, **settings})
        )


class _SavedArtifact:
    """Reader for a directory written by ``_save``. Raises if missing or of the wrong ``kind``."""

    def __init__(self, spark: SparkSession, path: str, kind: str) -> None:
        self._folder = Location(spark, path)
        (self._folder / SETTINGS_FILE).require(kind)
        self.settings = json.loads((self._folder / SETTINGS_FILE).read_text())
        if (actual_kind := self.settings.pop("kind")) != kind:
            raise ValueError(f"{path} holds a {actual_kind}, not a {kind}.")

    def rows(self, name: str) -> DataFrame:
        return self._folder.spark.read.parquet((self._folder / name).path)

    def in_memory(self, name: str) -> pa.Table:
        return self.rows(name).toArrow().sort_by("place")
