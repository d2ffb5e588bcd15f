"""Detect and remove benchmark passages in training text.

Each task builds FM-indexes of a few megabytes each from its texts. The indexes are stored as table
rows, so they can be written once and searched for any later benchmark without rereading the corpus.
The benchmark is broadcast in size-limited blocks, so neither texts nor indexes are shuffled, and
heavily duplicated passages cost no more than other text.

A *word* is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so
matching ignores punctuation and whitespace. Words are compared exactly rather than by hash.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType

from nightledger.llm.arrays import segment_offsets, segment_ids, concat_ranges
from nightledger.llm.fm_index import END, PART_TYPES, FmIndex, IndexParts, build_parts
from nightledger.llm.frames import stored, unique_column_name, sanitize_text
from nightledger.llm.sieve import look_up
from nightledger.llm.words import ROW_BYTES, WordSpans, byte_lookup_table, chunk_batches
from nightledger.schemas import BIGINT, INT, STRING, struct

WINDOW_WORDS = 10

# Approximate text size per shard; a single long text may exceed it. Indexing needs about 20 times
# this much memory.
SHARD_BYTES = 2 << 20

# Maximum benchmark text size per broadcast, unless a single item is larger.
BLOCK_BYTES = 8 << 20

_SEPARATORS = byte_lookup_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_SPANS = ArrayType(struct(start=INT, end=INT))


def index_corpus(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Index ``docs``, returning one row per shard with its documents, vocabulary and FM-index.

    Every input row belongs to exactly one shard, including duplicates and rows with no id or words.
    """
    schema = struct(
        doc_ids=ArrayType(docs.schema["doc_id"].dataType),
        doc_keys=ArrayType(BIGINT),
        doc_words=ArrayType(BIGINT),
        vocabulary=STRING,
        **dict.fromkeys(PART_TYPES, BinaryType()),
    )

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_index_shard, _iter_shards(batches, shard_bytes))

    keyed_docs = docs.select(
        "doc_id", _doc_key().alias("doc_key"), sanitize_text().alias("text")
    )
    return keyed_docs.mapInArrow(index_shards, schema)


def find_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find overlaps between indexed documents and a ``benchmark`` of ``item_id`` and ``text``.

    A phrase is any ``window`` consecutive words of an item, or the whole item if it is shorter. A
    document word is *matched* if it is part of an occurrence of a phrase. Returns one row per
    document with:

    * ``doc_id``, ``n_words`` and ``n_hit`` (the number of matched words);
    * ``spans``: maximal runs of matched words, zero-based with ``end`` exclusive;
    * ``item_ids``: distinct ids of the items with a phrase in the document, in ascending order;
    * ``doc_key``: a hash of the id and text, used as the join key in ``remove_spans``.

    Null texts have no words, and items without words match nothing. Items with a null id still
    match but are omitted from ``item_ids``; rows sharing an id count as one item. Duplicate
    documents each get a row. An empty benchmark matches nothing; an empty index returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    id_type = benchmark.schema["item_id"].dataType
    blocks = _iter_item_blocks(
        benchmark.select("item_id", sanitize_text().alias("text")), block_bytes
    )
    first_block, is_last = next(blocks)
    if is_last:
        matches = _search(
            index.withColumn("shard", F.lit(0).cast(BIGINT)),
            first_block,
            window,
            id_type,
        )
    else:
        index = stored(index.withColumn("shard", F.monotonically_increasing_id()))
        other_matches = [
            stored(_search(index, block, window, id_type).where("size(spans) > 0"))
            for block, _ in blocks
        ]
        matches = _merge_block_results(
            reduce(
                DataFrame.union,
                other_matches,
                _search(index, first_block, window, id_type),
            )
        )
    n_hit = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    item_ids = F.array_sort(F.array_distinct(F.array_compact("item_ids")))
    return matches.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "spans",
        item_ids.alias("item_ids"),
        "doc_key",
    )


def remove_spans(
    docs: DataFrame, matches: DataFrame, replacement: str = ""
) -> DataFrame:
    """Replace each span in ``docs`` reported by ``find_contamination`` with ``replacement``.

    A span extends from the start of its first word to the end of its last. All rows and columns are
    preserved. Texts without spans, including nulls, are not sent to Python.
    """

    def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text and _replace_spans(text, doc_spans, replacement)
                for text, doc_spans in pairs
            ],
            pa.string(),
        )

    hits = (
        matches.where("n_hit > 0")
        .select("doc_key", "spans")
        .dropDuplicates(["doc_key"])
    )
    match_col = unique_column_name(docs, "found")
    spans = F.col(match_col)["spans"]
    cleaned_text = F.arrow_udf(redact_texts, STRING)(
        F.when(spans.isNotNull(), sanitize_text()), spans
    )
    joined = look_up(docs, _doc_key(), hits, match_col)
    return joined.withColumn("text", F.coalesce(cleaned_text, "text")).drop(match_col)


def compute_item_exposure(matches: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Count the documents matching each ``benchmark`` item in the ``find_contamination`` output.

    Use this to choose which items to exclude when evaluating a model already trained on the corpus.
    ``n_documents`` counts matching rows, including duplicates, and ``first_doc_id`` is their lowest
    id. Uncontaminated items get 0 and null, as do all items if the corpus is empty. Items with a
    null id are dropped.
    """
    hits = matches.select(
        F.explode("item_ids").alias("item_id"), "doc_id", F.lit(1).alias("hit")
    )
    items = benchmark.select("item_id").dropna()
    by_item = hits.unionByName(items, allowMissingColumns=True).groupBy("item_id")
    return by_item.agg(
        F.count("hit").alias("n_documents"), F.min("doc_id").alias("first_doc_id")
    )


def _doc_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``texts``, returning a flat array of words and the word count of each text."""
    words = WordSpans(pc.ascii_lower(texts), _SEPARATORS)
    # Build a zero-copy view of the text bytes in which words and separators alternate.
    offsets = np.append(np.stack([words.starts, words.ends], axis=1), len(words.data))
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words.data)]
    segments = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
    return segments.take(np.arange(0, len(segments), 2)), words.counts


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for chunk in chunk_batches(batches, shard_bytes // 4 + 1):
        buffer.append(chunk)
        buffer_size += chunk.nbytes
        if buffer_size >= shard_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _to_list_array(
    values: pa.Array | np.ndarray, sizes: np.ndarray | list[int]
) -> pa.Array:
    return pa.ListArray.from_arrays(segment_offsets(sizes).astype(np.int32), values)


def _index_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    words, counts = _split_words(docs["text"])
    encoded = words.dictionary_encode()
    parts = build_parts(np.insert(encoded.indices.to_numpy() + 1, counts.cumsum(), END))
    vocabulary = _to_list_array(encoded.dictionary, [len(encoded.dictionary)])
    return pa.record_batch(
        {
            "doc_ids": _to_list_array(docs["doc_id"], [len(docs)]),
            "doc_keys": _to_list_array(docs["doc_key"], [len(docs)]),
            "doc_words": _to_list_array(counts, [len(docs)]),
            "vocabulary": pc.binary_join(vocabulary, " "),
            **{
                name: [part.astype(PART_TYPES[name]).tobytes()]
                for name, part in parts._asdict().items()
            },
        }
    )


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield ``(block, is_last)`` for size-limited blocks of items. Always yields at least once."""
    schema = to_arrow_schema(items.schema)
    block = []
    block_size = 0
    for item in items.toLocalIterator():
        item_size = len(item.text.encode()) + ROW_BYTES
        if block and block_size + item_size > block_bytes:
            yield pa.RecordBatch.from_pylist(block, schema), False
            block, block_size = [], 0
        block.append(item.asDict())
        block_size += item_size
    yield pa.RecordBatch.from_pylist(block, schema), True


class _Phrases:
    """The phrases (word n-grams) in a block of benchmark items, stored as word ranges."""

    def __init__(self, items: pa.RecordBatch, window: int) -> None:
        words, counts = _split_words(items["text"])
        self._words = words.dictionary_encode()
        self._item_ids = items["item_id"]
        widths = np.minimum(counts, window)
        n_phrases = np.where(counts > 0, counts - widths + 1, 0)
        self._owners = segment_ids(n_phrases)
        self._starts = concat_ranges(segment_offsets(counts)[:-1], n_phrases)
        self._widths = widths.take(self._owners)

    def find_in(self, shard: pa.StructScalar) -> tuple[pa.Array, pa.Array]:
        """Return the merged spans and matching item ids for each document in ``shard``."""
        parts = (
            np.frombuffer(shard[name].as_py(), dtype)
            for name, dtype in PART_TYPES.items()
        )
        index = FmIndex(IndexParts(*parts))
        vocabulary = pc.split_pattern(shard["vocabulary"], " ").values
        word_ids = (
            pc.index_in(self._words.dictionary, vocabulary)
            .fill_null(END - 1)
            .to_numpy()
            + 1
        )
        symbols = word_ids.astype(np.int64).take(self._words.indices.to_numpy())
        first_rows, n_rows = index.search(
            symbols, self._starts, self._starts + self._widths
        )

        # Identical phrases match the same index rows, so deduplicate to locate each only once.
        matched = np.flatnonzero(n_rows)
        phrase_keys = first_rows[matched] << 32 | self._widths[matched]
        _, first_idx, phrase_ids = np.unique(
            phrase_keys, return_index=True, return_inverse=True
        )
        distinct = matched[first_idx]
        positions = index.locate(concat_ranges(first_rows[distinct], n_rows[distinct]))
        hit_phrases = segment_ids(n_rows[distinct])

        doc_starts = segment_offsets(shard["doc_words"].values.to_numpy() + 1)[:-1]
        docs = doc_starts.searchsorted(positions, "right") - 1
        starts = positions - doc_starts[docs]
        spans = _merge_spans(
            docs, starts, starts + self._widths[distinct[hit_phrases]], len(doc_starts)
        )
        return spans, self._items_of(
            docs, hit_phrases, phrase_ids, self._owners[matched], len(doc_starts)
        )

    def _items_of(
        self,
        docs: np.ndarray,
        hit_phrases: np.ndarray,
        phrase_ids: np.ndarray,
        items: np.ndarray,
        n_docs: int,
    ) -> pa.Array:
        """Join (document, phrase) pairs to (phrase, item) pairs to list item ids per document."""
        items_by_phrase = {}
        items_by_doc = [set() for _ in range(n_docs)]
        for phrase_id, item in zip(phrase_ids.tolist(), items.tolist()):
            items_by_phrase.setdefault(phrase_id, set()).add(item)
        for pair in np.unique(docs << 32 | hit_phrases).tolist():
            items_by_doc[pair >> 32] |= items_by_phrase[pair & 0xFFFFFFFF]
        indices = pa.array(
            [item for doc_items in items_by_doc for item in doc_items], pa.int64()
        )
        return _to_list_array(
            self._item_ids.take(indices), [len(doc_items) for doc_items in items_by_doc]
        )


def _merge_spans(
    docs: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_docs: int
) -> pa.Array:
    """Merge overlapping or adjacent spans within each document."""
    starts = np.sort(docs << 32 | starts)
    ends = np.sort(docs << 32 | ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    spans = pa.record_batch(
        {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    )
    return _to_list_array(
        spans.to_struct_array(), np.bincount(starts >> 32, minlength=n_docs)
    )


def _search(
    index: DataFrame, items: pa.RecordBatch, window: int, id_type: DataType
) -> DataFrame:
    """Search for one block of items, returning a row per document keyed by ``(shard, place)``."""
    broadcast_items = index.sparkSession.sparkContext.broadcast(items)
    schema = struct(
        shard=BIGINT,
        place=BIGINT,
        doc_id=index.schema["doc_ids"].dataType.elementType,
        doc_key=BIGINT,
        n_words=BIGINT,
        spans=_SPANS,
        item_ids=ArrayType(id_type),
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _Phrases(broadcast_items.value, window)
        for batch in batches:
            for shard in batch.to_struct_array():
                doc_cols = [
                    shard[name].values for name in ("doc_ids", "doc_keys", "doc_words")
                ]
                doc_indices = np.arange(len(doc_cols[0]))
                key_cols = (
                    np.full_like(doc_indices, shard["shard"].as_py()),
                    doc_indices,
                )
                yield pa.record_batch(
                    [*key_cols, *doc_cols, *phrases.find_in(shard)], schema.names
                )

    return index.mapInArrow(search_shards, schema)


def _merge_block_results(matches: DataFrame) -> DataFrame:
    """Merge the per-block search results into one row per document."""

    def merge_doc_spans(spans: pa.Array) -> pa.Array:
        starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
        return _merge_spans(
            spans.value_parent_indices().to_numpy(), starts, ends, len(spans)
        )

    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    aggregated = matches.groupBy("shard", "place", "doc_id", "doc_key", "n_words").agg(
        *agg_exprs
    )
    return aggregated.withColumn("spans", F.arrow_udf(merge_doc_spans, _SPANS)("spans"))


def _replace_spans(text: str, spans: list[dict], replacement: str) -> str:
    words = WordSpans(pa.array([text]), _SEPARATORS)
    data = text.encode()
    starts = [0, *(words.ends[span["end"] - 1] for span in spans)]
    ends = [*(words.starts[span["start"]] for span in spans), len(data)]
    return replacement.join(
        data[start:end].decode() for start, end in zip(starts, ends)
    )
