"""Scoring whole documents with a gated recurrent language model trained on the corpus.

Tokens are the words, lower-cased in A to Z, and one end token. The network in ``gru`` predicts
*units*: each of the commonest tokens is a unit, and every other token belongs to a unit chosen by
its first letters. Within such a unit, tokens share the probability as their training counts do. So
the model is a distribution over the whole vocabulary, however large, and its score can be compared
with that of the counts alone.

The counts stay in a table. Only the frequent tokens are broadcast, and the rare ones are joined.
Tokens are compared by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import (
    factorize,
    segment_offsets,
    find_sorted_positions,
    segment_sums,
)
from nightledger.llm.frames import (
    heavy_hitters,
    measure_texts,
    stored,
    unique_column_name,
    sanitize_text,
    with_fields,
)
from nightledger.llm.gru import UNUSED_LOGIT, Network, Trainer
from nightledger.llm.words import WordSpans, chunk_slices, chunk_batches

SMOOTHING = 0.5
END_TOKEN = 0

# A quarter of the units are for the tokens without one of their own, which go by their first bytes.
SHARED_UNITS_DIVISOR = 4
SPELLING_BYTES = 3

MAX_FREQUENT_TOKENS = 1 << 22

# The network needs many texts side by side to be efficient.
NETWORK_CHUNK_BYTES = 1 << 23

# Counts are added up over so much text before they leave Python.
COUNTING_CHUNK_BYTES = 1 << 25

# One pass over the training texts, in phases: each one's share of the texts and its learning rate.
# Shards train on their own within a phase and are averaged after it. The early phases are short,
# because copies of a young network drift apart quickly.
PHASES = ((1, 0.03), (3, 0.03), (8, 0.02), (20, 0.008))

# A phase of so many tokens has one shard. Shards then grow in number as this power of its size, and
# so grow in length too: a larger corpus gets more updates in sequence, and not only side by side.
SHARD_TOKENS = 1 << 20
SHARD_GROWTH = 0.75

# A shard is learned in stretches of about this length.
TRAINING_CHUNK_TOKENS = 1 << 22

# So many copies of the weights are added up by one task, or by the caller.
FAN_IN = 32


class Tokens(NamedTuple):
    """The tokens of some texts: the ``distinct`` ones, which one stands ``at`` each place."""

    distinct: np.ndarray
    spellings: np.ndarray
    at: np.ndarray
    sizes: np.ndarray


class Lexicon(NamedTuple):
    """The frequent ``tokens``, ascending, and the log of each unit's share of all tokens."""

    tokens: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    shared_units: np.ndarray
    log_shares: np.ndarray

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """The unit of each distinct token, and its count if it is frequent, or else 0."""
        places = find_sorted_positions(self.tokens, tokens.distinct)
        frequent = places >= 0
        units = self.shared_units[tokens.spellings % len(self.shared_units)]
        counts = np.zeros(len(places), np.int64)
        units[frequent] = self.units[places[frequent]]
        counts[frequent] = self.counts[places[frequent]]
        return units, counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the stored ``count`` of every training ``token``, and their totals."""

    network: Network
    weights: np.ndarray
    lexicon: Lexicon
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def tokenize(texts: pa.Array) -> Tokens:
    """The tokens of non-null ``texts``. A spelling is a number made of a token's first bytes."""
    words = WordSpans(pc.ascii_lower(texts))
    ends = np.cumsum(words.counts)
    distinct, example, at = factorize(np.insert(words.hashes(), ends, END_TOKEN))
    starts, stops = (
        np.insert(edges, ends, 0)[example] for edges in (words.starts, words.ends)
    )
    spellings = np.zeros(len(distinct), np.int32)
    for place in range(SPELLING_BYTES):
        byte = words.data.take(starts + place, mode="clip") * (starts + place < stops)
        spellings = spellings * 613 + byte
    return Tokens(distinct, spellings, at, words.counts + 1)


def fit_language_model(
    docs: DataFrame, network: Network = Network(), seed: int = 0
) -> LanguageModel:
    """Count the tokens of every whole ``text``, and train the network on all of them once.

    A null or empty text is the end token alone, a repeated row counts each time, and other columns
    are ignored. No rows give a model that knows no token. The model depends on the texts and
    the ``seed`` alone, and not on their order, their partitions or the cluster.
    """
    texts = docs.select(sanitize_text().alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in chunk_batches(batches, COUNTING_CHUNK_BYTES):
            found = map(tokenize, (part["text"] for part in chunk_batches([portion])))
            parts = [
                (each.distinct, each.spellings, np.bincount(each.at)) for each in found
            ]
            tokens, spellings, counts = map(np.concatenate, zip(*parts))
            distinct, example, at = factorize(tokens)
            totals = np.bincount(at, counts).astype(np.int64)
            yield pa.record_batch(
                {"token": distinct, "spelling": spellings[example], "count": totals}
            )

    partial = texts.mapInArrow(count, "token long, spelling int, count long")
    counts = stored(
        partial.groupBy("token", "spelling").agg(F.sum("count").alias("count"))
    )
    n_shared = max(network.n_units // SHARED_UNITS_DIVISOR, 1)
    totals = np.zeros((n_shared, 2), np.int64)
    by_unit = counts.groupBy(F.col("spelling") % n_shared).agg(
        F.sum("count"), F.count("*")
    )
    for unit, *sums in by_unit.collect():
        totals[unit] = sums
    n_tokens, n_distinct = totals.sum(axis=0).tolist()

    lexicon = _build_lexicon(
        heavy_hitters(counts, n_tokens, MAX_FREQUENT_TOKENS), totals, network
    )
    weights = _train(texts, network, lexicon, n_tokens, seed)
    return LanguageModel(
        network, weights, lexicon, counts.drop("spelling"), n_tokens, n_distinct
    )


def _build_lexicon(frequent: pa.Table, totals: np.ndarray, network: Network) -> Lexicon:
    """Number the units by falling share, so that the members of a class are about equally likely.

    ``totals`` has the tokens and the distinct tokens of each spelling.
    """
    frequent = frequent.sort_by("token")
    tokens = frequent["token"].to_numpy()
    counts = frequent["count"].to_numpy()
    units = frequent["spelling"].to_numpy() % len(totals)
    # Every shared unit keeps room for one token that training has not seen.
    masses = np.zeros(network.n_units)
    masses[: len(totals)] = totals[:, 0] + SMOOTHING * (totals[:, 1] + 1)
    commonest = np.argsort(-counts, kind="stable")[: network.n_units - len(totals)]
    np.subtract.at(masses, units[commonest], counts[commonest] + SMOOTHING)
    units[commonest] = len(totals) + np.arange(len(commonest))
    masses[units[commonest]] = counts[commonest] + SMOOTHING

    order = np.argsort(-masses, kind="stable")
    numbers = order.argsort().astype(np.min_scalar_type(network.n_units))
    shares = masses[order] / masses.sum()
    log_shares = np.log(
        shares, out=np.full(len(shares), UNUSED_LOGIT), where=shares > 0
    )
    return Lexicon(tokens, counts, numbers[units], numbers[: len(totals)], log_shares)


def _train(
    texts: DataFrame, network: Network, lexicon: Lexicon, n_tokens: int, seed: int
) -> np.ndarray:
    """The weights after one pass over ``texts``, by training in shards and averaging.

    A seeded hash gives each text its phase, its shard and its place there.
    """
    context = texts.sparkSession.sparkContext
    shipped = context.broadcast(tuple(lexicon))

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        read = _read(texts, Lexicon(*shipped.value))
        units = np.split(read["units"], read["n_tokens"].cumsum()[:-1])
        return {"units": pa.array([own.tobytes() for own in units], pa.binary())}

    def run_phase(
        share: DataFrame, n_shards: int, weights: np.ndarray, rate: float
    ) -> np.ndarray:
        start = context.broadcast(weights)
        unit_type = lexicon.shared_units.dtype

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer = Trainer(network, start.value, rate)
            n_learned = 0
            for stretch in _iter_training_chunks(batches, unit_type):
                sizes = np.fromiter(map(len, stretch), np.int64)
                trainer.learn(np.concatenate(stretch), sizes)
                n_learned += int(sizes.sum())
            if n_learned:
                yield _weighted_row(
                    trainer.flat.astype(np.float64) * n_learned, n_learned
                )

        shards = share.repartitionById(
            n_shards, F.pmod(F.hash("draw"), F.lit(n_shards))
        )
        in_order = shards.sortWithinPartitions("draw")
        mean = _mean_weights(
            in_order.mapInArrow(learn, "total binary, n_tokens long"), n_shards
        )
        start.unpersist()
        return weights if mean is None else mean

    units = measure_texts(lambda: encode, "units binary")["units"].alias("units")
    encoded = stored(texts.select(F.xxhash64(F.lit(seed), "text").alias("draw"), units))
    shipped.unpersist()
    weights, first = network.initial_weights(lexicon.log_shares, seed), 0
    n_shares = sum(share for share, _ in PHASES)
    for share, learning_rate in PHASES:
        in_phase = F.pmod("draw", F.lit(n_shares)).between(first, first + share - 1)
        n_shards = (
            ceil((n_tokens * share / n_shares / SHARD_TOKENS) ** SHARD_GROWTH) or 1
        )
        weights = run_phase(encoded.filter(in_phase), n_shards, weights, learning_rate)
        first += share
    return weights


def _iter_training_chunks(
    batches: Iterator[pa.RecordBatch], unit_type: np.dtype
) -> Iterator[list]:
    """The units of each text, in runs of texts that do not depend on where batches end."""
    stretch, size = [], 0
    for units in (units for batch in batches for units in batch["units"].to_pylist()):
        stretch.append(np.frombuffer(units, unit_type))
        size += len(stretch[-1])
        if size >= TRAINING_CHUNK_TOKENS:
            yield stretch
            stretch, size = [], 0
    if stretch:
        yield stretch


def _weighted_row(total: np.ndarray, n_tokens: int) -> pa.RecordBatch:
    return pa.record_batch({"total": [total.tobytes()], "n_tokens": [n_tokens]})


def _sum_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n_tokens = 0.0, 0
    for batch in batches:
        total += sum(np.frombuffer(part.as_buffer()) for part in batch["total"])
        n_tokens += sum(batch["n_tokens"].to_pylist())
    if n_tokens:
        yield _weighted_row(total, n_tokens)


def _mean_weights(copies: DataFrame, n_copies: int) -> np.ndarray | None:
    """The mean of the tasks' weights by their tokens, added up in a tree. None without tokens."""
    while n_copies > FAN_IN:
        n_copies = -(-n_copies // FAN_IN)
        copies = copies.repartition(n_copies).mapInArrow(_sum_weights, copies.schema)
    for row in _sum_weights(iter(copies.toArrow().to_batches())):
        total = np.frombuffer(row["total"][0].as_buffer())
        n_tokens = row["n_tokens"][0].as_py()
        return (total / n_tokens).astype(np.float32)
    return None


def _read(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """The ``units`` and ``rare`` tokens of ``texts`` end to end, and figures for each text."""
    parts = []
    for rows in chunk_slices(texts):
        tokens = tokenize(texts[rows])
        units, counts = lexicon.look_up(tokens)
        rare = (counts == 0)[tokens.at]
        parts.append(
            {
                "units": units[tokens.at],
                "rare": tokens.distinct[tokens.at[rare]],
                "n_tokens": tokens.sizes,
                "n_rare": segment_sums(rare, tokens.sizes),
                "evidence": segment_sums(
                    np.log10(counts / SMOOTHING + 1)[tokens.at], tokens.sizes
                ),
            }
        )
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def score_documents(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """For every row, its columns ``keep`` and the scores of its whole ``text``.

    ``score`` is the model's log10 probability of the text. ``base_score`` is that of the counts
    alone, where a token seen c times has the probability (c + 0.5) / (N + 0.5 (V + 1)) for N
    training tokens, V of them distinct. ``n_tokens`` counts the text's tokens, ``n_known`` those
    seen in training, and ``train_tokens`` is N. A null or empty text is the end token alone. Rows
    are scored one by one, so null and repeated ids do no harm. A kept column that has the name of
    an added one is replaced. A text that outweighs its whole portion has no others to run beside,
    and takes about nine times as long per token.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(
        (model.weights, tuple(model.lexicon))
    )
    network = model.network

    def score(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        weights = shipped.value[0]
        lexicon = Lexicon(*shipped.value[1])
        read = _read(texts, lexicon)
        units, sizes = read["units"], read["n_tokens"]
        in_context = network.log_likelihoods(weights, units, sizes)
        return {
            "n_tokens": sizes,
            "n_frequent": sizes - read["n_rare"],
            "evidence": read["evidence"],
            "gain": (in_context - segment_sums(lexicon.log_shares[units], sizes))
            / log(10),
            "rare": pa.ListArray.from_arrays(
                segment_offsets(read["n_rare"]), read["rare"]
            ),
        }

    fields = (
        "n_tokens long, n_frequent long, evidence double, gain double, rare array<long>"
    )
    scored = docs.select(
        F.struct(*keep).alias("kept"),
        measure_texts(lambda: score, fields, portion_bytes=NETWORK_CHUNK_BYTES).alias(
            "found"
        ),
    )
    scored = stored(
        scored.select("kept", "found.*", F.monotonically_increasing_id().alias("row"))
    )
    rare = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_evidence"),
        )
    )

    # Evidence is the log10 of how much likelier the tokens are than as many unseen ones.
    evidence = F.col("evidence") + F.coalesce("rare_evidence", F.lit(0.0))
    seen = model.n_tokens / SMOOTHING + model.n_distinct
    base = evidence - F.col("n_tokens") * log10(seen + 1)
    by_units = evidence - F.col("n_tokens") * log10(
        seen + len(model.lexicon.shared_units)
    )
    scores = F.struct(
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (by_units + F.col("gain")).alias("score"),
    )
    name = unique_column_name(docs, "scores")
    result = scored.join(rare, "row", "left").select("kept.*", scores.alias(name))
    return with_fields(result, F.col(name)).drop(name)
