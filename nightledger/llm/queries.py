"""Queries that run each operator with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.additive_model import AdditiveModel
from nightledger.llm.conversation_repair import renumber_turns, repair_conversations
from nightledger.llm.decontamination import (
    find_contamination,
    index_corpus,
    compute_item_exposure,
    remove_spans,
)
from nightledger.llm.fertility import COUNTS, apply_bands, fit_bands, measure_fertility
from nightledger.llm.frames import read_corpus, stored, word_count
from nightledger.llm.jaccard_join import jaccard_groups
from nightledger.llm.language_id import fit_languages, identify_languages
from nightledger.llm.language_model import fit_language_model, score_documents
from nightledger.llm.mixing import assign_repeats, cyclic_weights, plan_mix, text_hash
from nightledger.llm.packing import tokenize_and_split, place_pieces
from nightledger.llm.quality_classifier import fit_quality_model, score_quality
from nightledger.llm.search import build_index, search
from nightledger.llm.secret_scan import BASE_RULES, find_secrets
from nightledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    DEFAULT_RULES,
    filter_urls,
    build_site_rules,
)
from nightledger.llm.vocabularies import vocabulary_path
from nightledger.llm.whitening import fit_whitening, whiten
from nightledger.queries.data_folder import get_table_path
from nightledger.sources.tables import repartition_for_parsing

FOLDS = 5
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
QUERY_EVERY = 50
HITS_PER_QUERY = 10
WHITENED_COMPONENTS = 4
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
SITES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if its file layout would leave cores idle."""
    return repartition_for_parsing(
        read_corpus(spark, get_table_path(data_dir, "documents"))
    )


def in_fold(fold: int) -> Column:
    """Return whether a document's id hashes to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def fit_quality_from_labels(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Fit a quality model on ``docs`` using the ``labels`` table, holding out fold 0."""
    labels = docs.sparkSession.read.parquet(get_table_path(data_dir, "labels"))
    return fit_quality_model(docs, labels.filter(~in_fold(0)))


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source``, ``text_hash`` and ``size`` in words."""
    return stored(
        docs.select("doc_id", "source", text_hash(), word_count().alias("size"))
    )


def plan_source_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus size, capping each source at two epochs."""
    return plan_mix(
        doc_sizes,
        cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_BUDGET_SHARE,
        MAX_EPOCHS,
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and split them into pieces that each fit in a training sequence."""
    return tokenize_and_split(
        docs, vocabulary_path(PACKING_VOCABULARY), SEQUENCE_TOKENS, END_ID
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Assign each piece of ``docs`` a sequence slot, replacing its token ids with a checksum."""
    pieces = tokenize_documents(docs)
    return place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 corpus matches per query, using every 50th document's text as a query."""
    docs = read_documents(spark, data_dir)
    queries = docs.filter(F.col("doc_id") % QUERY_EVERY == 0)
    queries = queries.withColumnRenamed("doc_id", "query_id")
    return search(build_index(docs), queries, HITS_PER_QUERY)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return jaccard_groups(read_documents(spark, data_dir), count_links=False)


def jaccard_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return jaccard_groups(read_documents(spark, data_dir))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_from_labels(docs, data_dir), QUALITY_THRESHOLD
    )
    return scored.select("doc_id", in_fold(0).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, and its source's target."""
    doc_sizes = compute_document_sizes(read_documents(spark, data_dir))
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    mixed = assign_repeats(doc_sizes, plan_source_mix(doc_sizes))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return pack_documents(read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus match counts and a digest for the base rules."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with fold 1 held out."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(1))
    model = fit_language_model(docs.filter("NOT held_out"))
    return score_documents(docs, model, keep=("doc_id", "held_out"))


def fertility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and the bands for its language and script."""
    vocabulary_paths = [vocabulary_path(name) for name in FERTILITY_VOCABULARIES]
    docs = read_documents(spark, data_dir).select("doc_id", "lang", "text")
    metrics = stored(measure_fertility(docs, vocabulary_paths).drop("text"))
    evaluated = apply_bands(metrics, fit_bands(metrics, by=("lang", "script")))
    leading_cols = ["doc_id", *COUNTS, "base_failed", "kept"]
    return evaluated.select(
        *leading_cols, *evaluated.drop("lang", *leading_cols).columns
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL verdict with the matching site ``rule`` or fallback ``pattern``."""
    pages = spark.read.parquet(get_table_path(data_dir, "pages"))
    is_site_rule = F.col("rule").isin([site for _, site in SITES])
    return filter_urls(pages, [*build_site_rules(SITES), *DEFAULT_RULES]).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_languages(docs.filter(~in_fold(0))))
    return predictions.select(
        "doc_id", in_fold(0).alias("held_out"), "lang_pred", "score"
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation after its minimum-cost repair, with its faults and applied edits."""
    return repair_conversations(
        read_corpus(spark, get_table_path(data_dir, "conversations"))
    )


def repaired_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired conversations as one row per turn, with turns renumbered."""
    return renumber_turns(repaired_conversations(spark, data_dir))


def find_benchmark_passages(docs: DataFrame, data_dir: str) -> DataFrame:
    """Find the passages in each document that overlap with the ``benchmark`` table."""
    benchmark = read_corpus(docs.sparkSession, get_table_path(data_dir, "benchmark"))
    return find_contamination(index_corpus(docs), benchmark)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count, with a count and digest of matched items."""
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_benchmark_passages(read_documents(spark, data_dir), data_dir).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of documents that overlap each benchmark item, and the first of them."""
    matches = find_benchmark_passages(read_documents(spark, data_dir), data_dir)
    return compute_item_exposure(
        matches, read_corpus(spark, get_table_path(data_dir, "benchmark"))
    )


def decontaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with benchmark passages removed."""
    docs = read_documents(spark, data_dir)
    cleaned = remove_spans(docs, find_benchmark_passages(docs, data_dir))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid embedding and leading whitened component, with fit statistics."""
    vectors = spark.read.parquet(get_table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )
    model = fit_whitening(vectors, WHITENED_COMPONENTS)
    coordinates = F.posexplode("whitened").alias("place", "coordinate")
    explained_variance = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        whiten(vectors, model)
        .select("vec_id", "deviation", coordinates)
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            F.col("deviation").try_cast("long").alias("deviation"),
            F.col("coordinate").alias("whitened"),
            F.get(explained_variance, "place").alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
            F.col("deviation").alias("wide_deviation"),
        )
    )


QUERIES = {
    query.__name__: query
    for query in (
        bm25_search,
        jaccard_join,
        jaccard_link_counts,
        quality_classifier,
        source_mix,
        best_fit_packing,
        secret_scan,
        language_model_scores,
        fertility_rules,
        url_filter,
        language_id,
        repaired_conversations,
        repaired_turns,
        benchmark_contamination,
        benchmark_exposure,
        decontaminated_documents,
        embedding_whitening,
    )
}
