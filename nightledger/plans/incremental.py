"""Incrementally maintained day-level tables that accept arbitrarily late samples.

A store holds up to three tables: partial aggregates of all samples so far, per-day measures, and
rows that depend on a subject's full history.

New samples are merged into the partial aggregates. Only the affected days are recomputed, and only
the affected subjects are cleaned again. Raw samples are read once. All tables are partitioned by
subject, the partial aggregates also by year, and an update reads and overwrites only the affected
partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from nightledger.config import ENERGY, HEART_RATE, SIGNAL_TYPES, SLEEP, STEPS, Rules
from nightledger.operators.activity import activity_from_tallies
from nightledger.operators.daily import daily_of_days, measure_days
from nightledger.operators.heart_rate import heart_rate_days, night_hr_of_days
from nightledger.operators.sleep import nights_from_tallies
from nightledger.operators.tallies import TALLIES, merge_tallies
from nightledger.schemas import BIGINT, BOOLEAN, DATE, DAY, DOUBLE, INT, STRING, struct
from nightledger.session import cached, kept_on_disk
from nightledger.sources.daily_table import STORED_DAILY
from nightledger.sources.partitioned import PartitionRewrite, Table, TableFolder

# Approximate Parquet size of one partial aggregate row. Only used to plan new buckets;
# a commit measures the actual file sizes.
TALLY_BYTES = 16

_PARTIAL_AGGREGATES_TABLE = Table("tallies", TALLIES, period="year(date)")


@dataclass(frozen=True)
class Layer:
    """A table keyed by subject and date, and the transform that derives it from its upstream."""

    table: Table
    derive: Callable[[DataFrame, Rules], DataFrame]


@dataclass(frozen=True)
class Rollup:
    """A day-level table that can be updated incrementally.

    Attributes:
        record_types: The record types of the input samples.
        per_day: The layer derived from one day's partial aggregates, fully merged or not.
        per_person: An optional layer derived from all of a subject's days.
    """

    record_types: Sequence[str]
    per_day: Layer
    per_person: Layer | None = None

    @property
    def table(self) -> Table:
        """The output table."""
        return (self.per_person or self.per_day).table

    def read(self, spark: SparkSession, store_path: str) -> DataFrame:
        """Read the output table as of the latest commit."""
        return TableFolder(spark, store_path).read(self.table)

    def build(
        self, store: TableFolder, partial_aggs: DataFrame, rules: Rules
    ) -> PartitionRewrite:
        """Rebuild the tables from the partial aggregates of all samples. The caller must commit."""
        # The initial load may be the full history, so persist it on disk rather than in memory.
        with kept_on_disk(merge_tallies(partial_aggs).repartition(*DAY)) as merged:
            store.replace(
                _PARTIAL_AGGREGATES_TABLE,
                merged,
                expected_bytes=merged.count() * TALLY_BYTES,
            )
            rewrite = store.replace(
                self.per_day.table, self.per_day.derive(merged, rules)
            )
        if layer := self.per_person:
            rewrite = store.replace(layer.table, layer.derive(rewrite.after, rules))
        return rewrite

    def absorb(
        self, store: TableFolder, partial_aggs: DataFrame, rules: Rules
    ) -> PartitionRewrite:
        """Merge in the partial aggregates of samples not yet loaded. The caller must commit.

        A day's measures are the same whether or not its existing and new aggregates are merged, so
        the cached new ones are not read back from the table or joined to their day keys. They are
        partitioned by day once, and the existing ones are shuffled to match.
        """
        new_aggs = _repartition_by_day(merge_tallies(partial_aggs))
        with cached(new_aggs), cached(new_aggs.groupBy(DAY).count()) as counts:
            affected_days = counts.select(*DAY)
            n_new = counts.agg(F.sum("count")).first()[0] or 0
            existing = store.select(
                _PARTIAL_AGGREGATES_TABLE,
                affected_days,
                added_bytes=n_new * TALLY_BYTES,
            )
            store.overwrite(
                existing,
                merge_tallies(_repartition_by_day(existing.rows).union(new_aggs)),
            )
            # Partition the keys separately to keep the joins out of the daily aggregation tasks.
            keys = affected_days.repartition(*DAY)
            matched_aggs = _repartition_by_day(existing.rows.join(keys, DAY, "semi"))
            # A null key matches no stored row, so a row derived for it would never be replaced.
            affected_aggs = matched_aggs.union(new_aggs.dropna(subset=DAY))
            rewrite = store.upsert(
                self.per_day.table, keys, self.per_day.derive(affected_aggs, rules)
            )
            if layer := self.per_person:
                subjects = affected_days.select("subject_id").distinct()
                histories = rewrite.after.join(subjects, "subject_id", "semi")
                rewrite = store.upsert(
                    layer.table, subjects, layer.derive(histories, rules)
                )
            return rewrite

    def take_in(
        self, store: TableFolder, partial_aggs: DataFrame, rules: Rules, batch_id: int
    ) -> PartitionRewrite:
        """Run ``build`` for batch 0, otherwise ``absorb``. Returns the output table's rewrite."""
        return (self.absorb if batch_id else self.build)(store, partial_aggs, rules)


def _repartition_by_day(partial_aggs: DataFrame) -> DataFrame:
    """Co-partition partial aggregates by day so that their union needs no further shuffle.

    Each task then holds both hash tables of a merge, so the partition count is doubled.
    """
    n_partitions = int(
        partial_aggs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return partial_aggs.repartition(2 * n_partitions, *DAY)


def check_rules_metadata(
    spark: SparkSession, store_path: str, rules: Rules
) -> dict[str, str]:
    """Return commit metadata that pins later runs to ``rules``. Raises if stored rules differ."""
    stored_rules = TableFolder(spark, store_path).journal.marks.get(
        "rules", repr(rules)
    )
    if stored_rules != repr(rules):
        raise ValueError(
            f"The tables at {store_path} were built with other rules: {stored_rules}"
        )
    return {"rules": stored_rules}


def _day_table(name: str, **measures: DataType) -> Table:
    return Table(name, struct(subject_id=BIGINT, date=DATE, **measures))


_ACTIVITY_FIELDS = {"steps_total": DOUBLE, "active_kcal": DOUBLE}
_NIGHT_MEAN_FIELDS = {"n_night": BIGINT, "raw_avg": DOUBLE}
_SLEEP_TOTAL_FIELDS = {
    "sleep_total_min": DOUBLE,
    "sleep_deep_min": DOUBLE,
    "sleep_rem_min": DOUBLE,
    "sleep_awakenings": INT,
}

ACTIVITY = Rollup(
    [STEPS, ENERGY],
    per_day=Layer(
        _day_table("activity", watch_source=STRING, **_ACTIVITY_FIELDS),
        lambda partial_aggs, rules: activity_from_tallies(partial_aggs),
    ),
)

SLEEP_NIGHTS = Rollup(
    [SLEEP],
    per_day=Layer(
        _day_table("sleep_nights", **_SLEEP_TOTAL_FIELDS),
        lambda partial_aggs, rules: nights_from_tallies(partial_aggs),
    ),
)

# A stuck-sensor run can span any calendar gap, so detection needs the subject's full history.
NIGHT_HEART_RATE = Rollup(
    [HEART_RATE],
    per_day=Layer(
        _day_table("night_means", has_hr=BOOLEAN, **_NIGHT_MEAN_FIELDS), heart_rate_days
    ),
    per_person=Layer(
        _day_table(
            "heart_rate", **_NIGHT_MEAN_FIELDS, frozen=BOOLEAN, hr_night_avg=DOUBLE
        ),
        night_hr_of_days,
    ),
)

# Median imputation and pruning depend on all of a subject's nights.
_MEASURES_TABLE = _day_table(
    "measures",
    n_segments=BIGINT,
    has_hr=BOOLEAN,
    **(_SLEEP_TOTAL_FIELDS | _NIGHT_MEAN_FIELDS | _ACTIVITY_FIELDS),
)
DAILY_TABLE = Rollup(
    SIGNAL_TYPES,
    per_day=Layer(_MEASURES_TABLE, measure_days),
    per_person=Layer(STORED_DAILY, daily_of_days),
)

ROLLUPS = {
    rollup.table.name: rollup
    for rollup in (ACTIVITY, SLEEP_NIGHTS, NIGHT_HEART_RATE, DAILY_TABLE)
}
