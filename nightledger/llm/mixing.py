"""Mix sources to target weights using capped water-filling and seeded sampling.

The plan has one row per source and is computed from document sizes only. It is applied with a join
on source, so texts are never sorted, and are not shuffled as long as the plan is small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.frames import (
    materialize_lookup,
    stored,
    unique_column_name,
    with_fields,
)

# Each source's documents are bucketed by the leading bits of their sampling hash. Only the bucket
# where the fractional epoch ends is sorted, so a dominant source does not become a hot key.
RANGE_BITS = 12

# Oversampling factor: the gap at a cutoff is filled from a seeded sample of documents whose total
# size is about this multiple of the gap.
SPARE_FACTOR = 16


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, with null last. They are ranked within range partitions, so
    only the partition row counts are collected to the driver.
    """
    order = F.col("source").asc_nulls_last()
    partitioned = docs.select("source").distinct().repartitionByRange(order)
    sources = stored(partitioned.withColumn("range", F.spark_partition_id()))
    counts = dict(sources.groupBy("range").count().collect())
    offsets = [0]
    for partition_id in range(max(counts, default=0)):
        offsets.append((offsets[-1] + counts.get(partition_id, 0)) % len(pattern))
    local_rank = F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    index = (F.lit(offsets)[F.col("range")] + local_rank) % len(pattern)
    return sources.select(
        "source", F.lit([float(w) for w in pattern])[index].alias("weight")
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column that allocates ``budget`` by ``weight``, up to each source's cap.

    The cap is ``max_epochs`` times ``source_size``. Each iteration clamps the sources that reach
    their cap at the current level and redistributes the remainder, until no more are clamped.
    If the caps sum to less than the budget, every weighted source ends at its cap.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level, n_clamped = 0.0, -1
    while True:
        is_clamped = weight * level >= cap
        count, allocated, unclamped_weight = sources.agg(
            F.count_if(is_clamped),
            F.sum(F.when(is_clamped, cap)),
            F.sum(F.when(~is_clamped, weight)),
        ).first()
        if count == n_clamped or not unclamped_weight:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(level, (budget - (allocated or 0.0)) / unclamped_weight)
        n_clamped = count


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Build a mixing plan with a budget of ``budget_share`` times the total document size.

    ``doc_sizes`` has ``doc_id``, ``source`` and ``size``, and is scanned several times; ``weights``
    has ``source`` and ``weight``. For each source, the plan holds ``source_size``, ``target`` and
    the number of full ``epochs``. Documents whose seeded hash is below the cutoff ``cut`` get one
    extra repeat, as do ``n_taken`` of the ``n_cut`` rows at the cutoff. A long document at the
    cutoff would miss the target, so the selection is inverted for a few ``flipped`` documents on
    one side of it to compensate.

    The sampling hash uses the document id plus ``text`` (or its precomputed ``text_hash``), falling
    back to ``size``. A null source is a regular source, and a null size counts as 0. Sources with
    zero size or no positive weight get no allocation, and duplicate weight entries are summed.
    Duplicate rows count as separate documents. Empty input produces an empty plan.
    """
    by_text = F.lit(bool({"text", "text_hash"} & set(doc_sizes.columns)))
    sample_hash = _sampling_hash(doc_sizes, F.lit(seed), by_text)
    docs = doc_sizes.select(
        _null_safe_source_key().alias("key"),
        _size().alias("size"),
        sample_hash.alias("draw"),
    )
    docs = docs.withColumn("range", F.shiftright("draw", 64 - RANGE_BITS))
    buckets = stored(docs.groupBy("key", "range").agg(F.sum("size").alias("size")))

    source_weights = weights.groupBy(_null_safe_source_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = buckets.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = stored(
        sources.join(source_weights, "key", "left").withColumn("weight", weight)
    )
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = water_fill(sources, budget_share * total_size, max_epochs).withColumn(
        "epochs", epochs
    )

    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoffs = _resolve_cutoff_overshoot(
        docs,
        _find_cutoffs(docs, buckets, targets.select("key", remainder.alias("rest"))),
    )
    sampling_cols = F.lit(seed).alias("seed"), by_text.alias("by_text")
    return targets.join(cutoffs, "key", "left").select(
        "key.source",
        "source_size",
        "target",
        "epochs",
        *cutoffs.drop("key").columns,
        *sampling_cols,
    )


def _find_cutoffs(
    docs: DataFrame, buckets: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find the hash at which each source's cumulative size reaches its remaining budget ``rest``.

    The result includes the row count, total size and budget left at that hash.
    """

    def filter_to_cutoff(sizes: DataFrame, order_col: str) -> DataFrame:
        preceding_size = F.sum("size").over(
            Window.partitionBy("key").orderBy(order_col)
        ) - F.col("size")
        return sizes.withColumn("rest", F.col("rest") - preceding_size).filter(
            "rest > 0 AND rest <= size"
        )

    cutoff_buckets = filter_to_cutoff(buckets.join(remainders, "key"), "range").drop(
        "size"
    )
    sizes_by_hash = (
        docs.join(materialize_lookup(cutoff_buckets), ["key", "range"])
        .groupBy("key", "rest", F.col("draw").alias("cut"))
        .agg(F.sum("size").alias("size"), F.count("*").alias("n_cut"))
    )
    return filter_to_cutoff(sizes_by_hash, "cut")


def _resolve_cutoff_overshoot(docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Decide whether to include the document that overshoots the target at each cutoff.

    Either exclude it and fill the gap with later documents, or include it and drop earlier ones.
    Both options are evaluated with first-fit decreasing, and the one closer to the target is used.
    """
    n_taken = F.floor(F.expr("rest * n_cut / size")) + F.expr("int(NOT later)")
    options = materialize_lookup(
        cutoffs.withColumn("later", F.explode(F.lit([True, False])))
        .withColumn("n_taken", F.least(n_taken, "n_cut"))
        .withColumn("room", F.expr("abs(rest - size / n_cut * n_taken)"))
        .drop("rest", "size")
    )
    eligible = stored(
        docs.join(options, "key")
        .filter("size > 0 AND size <= room AND if(later, draw > cut, draw < cut)")
        .groupBy("key", "later", "room", "draw")
        .agg(F.sum("size").alias("size"))
        .filter("size <= room")
    )
    totals = materialize_lookup(
        eligible.groupBy("key", "later").agg(F.sum("size").alias("total"))
    )
    is_sampled = F.pmod("draw", 1 << 40) / (1 << 40) < SPARE_FACTOR * F.expr(
        "room / total"
    )
    candidates = F.sort_array(
        F.collect_list(F.struct("size", "draw")), asc=False
    ).alias("offers")
    sampled = (
        eligible.join(totals, ["key", "later"])
        .filter(is_sampled)
        .groupBy("key", "later")
    )
    first_fit = """aggregate(
        nvl(offers, array()), named_struct('room', room, 'flipped', cast(array() AS array<long>)),
        (fit, offer) -> if(offer.size > fit.room, fit, named_struct(
            'room', fit.room - offer.size,
            'flipped', array_append(fit.flipped, offer.draw)))) AS fit"""
    evaluated = options.join(
        sampled.agg(candidates), ["key", "later"], "left"
    ).selectExpr("*", first_fit)
    best = F.min(F.struct("fit.room", "cut", "n_cut", "n_taken", "fit.flipped")).alias(
        "best"
    )
    return evaluated.groupBy("key").agg(best).select("key", "best.*").drop("room")


def assign_repeats(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each document's ``repeats``, along with its source's ``source_size`` and ``target``.

    All rows are preserved, and existing columns with these names are overwritten. Sources missing
    from the plan get a null size, a null target and zero repeats. The result is deterministic
    regardless of partitioning, except for which of several rows with the same id and text gets the
    extra repeat.
    """
    mix_col = unique_column_name(docs, "mix")
    return with_fields(_with_mix(docs, plan, mix_col), F.col(mix_col)).drop(mix_col)


def repeat_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, emitting each row of ``docs`` as many times as ``plan`` specifies."""
    mix_col = unique_column_name(docs, "mix")
    copies = F.explode(F.array_repeat(F.lit(True), F.col(mix_col)["repeats"]))
    return _with_mix(docs, plan, mix_col).withColumn(mix_col, copies).drop(mix_col)


def _with_mix(docs: DataFrame, plan: DataFrame, mix_col: str) -> DataFrame:
    source_plan = F.col(mix_col)
    sample_hash = _sampling_hash(docs, source_plan["seed"], source_plan["by_text"])
    plan_lookup = materialize_lookup(plan.select(F.struct("*").alias(mix_col)))
    joined = docs.join(
        plan_lookup, F.col("source").eqNullSafe(source_plan["source"]), "left"
    )

    def with_repeats(df: DataFrame, duplicate_rank: Column) -> DataFrame:
        is_selected = (sample_hash < source_plan["cut"]) != F.array_contains(
            source_plan["flipped"], sample_hash
        )
        has_extra = F.when(
            sample_hash == source_plan["cut"], duplicate_rank <= source_plan["n_taken"]
        ).otherwise(is_selected)
        repeats = F.nvl(source_plan["epochs"], F.lit(0)) + F.when(
            has_extra, 1
        ).otherwise(0)
        plan_fields = (
            source_plan[field].alias(field) for field in ("source_size", "target")
        )
        return df.withColumn(
            mix_col, F.struct(*plan_fields, repeats.cast("int").alias("repeats"))
        )

    splits_duplicates = source_plan["n_taken"].between(1, source_plan["n_cut"] - 1)
    if plan_lookup.filter(splits_duplicates).isEmpty():
        return with_repeats(joined, F.lit(1))

    # Rank only the duplicates at a cutoff, and do so per partition to avoid a hot key.
    needs_rank = (splits_duplicates & (sample_hash == source_plan["cut"])).eqNullSafe(
        True
    )
    key_col = unique_column_name(docs, "lane")
    offset_col = unique_column_name(docs, "before")
    salted_key = F.struct("source", F.spark_partition_id().alias("task"))
    duplicates = stored(joined.filter(needs_rank).withColumn(key_col, salted_key))
    offset_window = Window.partitionBy(f"{key_col}.source").orderBy(f"{key_col}.task")
    offset = (F.sum("count").over(offset_window) - F.col("count")).alias(offset_col)
    with_offsets = duplicates.join(
        materialize_lookup(duplicates.groupBy(key_col).count().select(key_col, offset)),
        key_col,
    )
    duplicate_rank = F.col(offset_col) + F.row_number().over(
        Window.partitionBy(key_col).orderBy(key_col)
    )
    unranked = with_repeats(joined.filter(~needs_rank), F.lit(1))
    return unranked.union(
        with_repeats(with_offsets, duplicate_rank).drop(key_col, offset_col)
    )


def text_hash() -> Column:
    """Return the hash column that replaces ``text`` in a table of document sizes."""
    return F.xxhash64("text").alias("text_hash")


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return F.struct("source")


def _size() -> Column:
    return F.greatest(F.col("size").try_cast("long"), F.lit(0))


def _sampling_hash(docs: DataFrame, seed: Column, by_text: Column) -> Column:
    missing_column_error = F.raise_error(
        F.lit("The documents lack the text or size that the plan draws by.")
    )
    precomputed_hash = (
        F.col("text_hash") if "text_hash" in docs.columns else missing_column_error
    )
    content = F.when(
        by_text, text_hash() if "text" in docs.columns else precomputed_hash
    )
    content = content.when(
        ~by_text, _size() if "size" in docs.columns else missing_column_error
    )
    return F.xxhash64(seed.cast("long"), F.col("doc_id"), content)
