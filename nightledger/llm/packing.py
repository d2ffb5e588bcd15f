"""Best-fit packing of tokenized documents into training sequences, planned on a length histogram.

``tokenize_and_split`` splits documents into pieces, ``place_pieces`` assigns each piece a slot, and
``assemble_sequences`` concatenates the token ids of each sequence. The planner only sees counts per
length, so the plan's size depends on the sequence length rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.arrays import segment_offsets, segment_ids, concat_ranges
from nightledger.llm.frames import stored, sanitize_text
from nightledger.llm.vocabularies import ENCODING_CHUNK_BYTES, broadcast_vocabulary
from nightledger.llm.words import chunk_batches

# Pieces of equal length are ranked in hash groups, which spreads a skewed length over many tasks.
# There are at most this many groups plus one per length, so their offsets can be broadcast.
MAX_RANK_GROUPS = 1 << 18
MIN_GROUP_PIECES = 256


class SlotRun(NamedTuple):
    """A run of slots for ``pieces`` equal-length pieces, starting at rank ``first_rank``.

    The slots span consecutive sequences starting at ``first_sequence``. Each sequence holds
    ``per_sequence`` of them, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it only if it exceeds ``capacity``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. The result has ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian
    uint32); other columns are dropped. A null or empty text yields only the EOS token. Each row is
    treated as a separate document, even if its ``doc_id`` is null or duplicated.
    """
    if not tokenizer_path.endswith(".json"):
        raise ValueError(f"Packing needs a tokenizers JSON file, not {tokenizer_path}.")
    load_vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary()
        for chunk in chunk_batches(batches, ENCODING_CHUNK_BYTES):
            ids, token_counts = vocabulary.encode_texts(chunk["text"])
            ids = np.insert(ids, np.cumsum(token_counts), eos_id).astype(
                "<u4", copy=False
            )
            n_pieces = token_counts // capacity + 1
            doc_index = segment_ids(n_pieces)
            piece_index = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                token_counts[doc_index] + 1 - piece_index * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": lengths,
                    "ids": [
                        ids[start:end].tobytes()
                        for start, end in pairwise(segment_offsets(lengths))
                    ],
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing bin packing on ``histogram[length]`` pieces of each length.

    Sequences with the same layout are handled as one group. The fullest group with enough space
    takes as many pieces as fit into each of its sequences, which is equivalent to placing them one
    at a time. Each length splits at most one group, so there are at most ``2 * capacity`` groups.
    """
    runs: list[SlotRun] = []
    groups: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit_index = bisect_left(groups, (length,))
            if best_fit_index < len(groups):
                free_space, first_sequence, group_size = groups.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = n_sequences
                group_size = -(-remaining // (capacity // length))
                n_sequences += group_size
            per_sequence = min(free_space // length, remaining)
            n_filled = min(group_size, remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    n_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_filled * per_sequence
            insort(
                groups, (free_space - per_sequence * length, first_sequence, n_filled)
            )
            if n_filled < group_size:
                insort(
                    groups,
                    (free_space, first_sequence + n_filled, group_size - n_filled),
                )
    return runs


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    ordered by their column values only, so the result is deterministic; duplicate rows get separate
    slots. Existing columns with these two names are overwritten, and empty input produces empty
    output. Raises ``ValueError`` if a length is null or out of range.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length")).cast(
        "long"
    )
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    runs = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRun._fields)
    )
    slots = F.broadcast(
        spark.createDataFrame(pa.table(dict(zip(SlotRun._fields, runs.T))))
    )
    placed = (
        _rank_within_length(pieces, histogram)
        .join(slots, "length")
        .withColumn("slot", F.col("rank") - F.col("first_rank"))
        .filter("slot >= 0 AND slot < pieces")
    )
    return placed.selectExpr(
        "row.*",
        "first_sequence + slot DIV per_sequence AS sequence_id",
        "first_offset + slot % per_sequence * length AS offset",
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each piece as a ``row`` struct with its ``length`` and zero-based ``rank`` per length."""
    group_size = max(MIN_GROUP_PIECES, -(-sum(histogram.values()) // MAX_RANK_GROUPS))
    lengths, counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    group_counts = pa.table({"length": lengths, "n_groups": -(-counts // group_size)})
    grouped = (
        pieces.select(
            F.col("length").cast("long").alias("length"), F.struct("*").alias("row")
        )
        .join(F.broadcast(pieces.sparkSession.createDataFrame(group_counts)), "length")
        .withColumn("order", F.xxhash64(F.col("row").cast("string")))
        .withColumn("group", F.pmod("order", "n_groups"))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    offsets = grouped.groupBy("length", "group").count()
    offsets = offsets.select(
        "length", "group", (running_count - F.col("count")).alias("before")
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "group").orderBy("order")) - 1
    )
    return (
        grouped.withColumn("within", local_rank)
        .join(F.broadcast(offsets), ["length", "group"])
        .select("row", "length", (F.col("before") + F.col("within")).alias("rank"))
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and per-piece ``doc_ids`` and ``offsets``.

    ``placed_pieces`` is the output of ``place_pieces`` and must still have the ``ids`` column. Each
    group is a single sequence, so its token count is bounded by the sequence capacity.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
