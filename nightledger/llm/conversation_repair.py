"""Repair the structure of chat conversations with minimum-cost edits; see ``repair_search``.

Each turn has a ``conv_id``, a ``turn`` number, a ``role`` and a ``text``. Turns are ordered by
number (nulls first), then role, then text. Roles are identified by their first character. A turn's
*fault* is the first of the following that applies:

* ``blank``: the text is empty or only whitespace. The turn must be deleted.
* ``duplicate``: an earlier turn has the same role and text. The turn must be deleted.
* ``truncated``: the text does not end in a full stop, an exclamation mark or a question mark.

Long conversations are split into *parts* so that no task has to hold one in full. Each part is
reduced to its state transition costs. A search over those costs determines the states at the part
boundaries, and each part is then repaired independently. The result is identical to repairing the
conversation as a whole.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from nightledger.llm import repair_search as search
from nightledger.llm.frames import (
    materialize_lookup,
    materialize_and_check_size,
    stored,
    sanitize_text,
)
from nightledger.llm.repair_search import (
    BLANK,
    DUPLICATE,
    EMPTY,
    FAULTS,
    TRUNCATED,
    EditCosts,
    Move,
)
from nightledger.schemas import BIGINT, BOOLEAN, INT, STRING, struct

PART_TURNS = 1024

COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_WHITE_SPACE = " \t\n\v\f\r"
_BATCH_CHARS = 4 << 20

_TURN = struct(turn=BIGINT, role=STRING, text=STRING, edit=STRING)
_MOVE = struct(audit=STRING, cost=BIGINT, state=INT)

# Context needed to repair a part independently: its start and goal states, and the number and role
# of the preceding turn.
_BOUNDARY_SCHEMA = struct(
    part=BIGINT, start=INT, goal=INT, last=BOOLEAN, turn=BIGINT, role=STRING
)
_DEFAULT_BOUNDARY = {
    "start": EMPTY,
    "goal": EMPTY,
    "last": True,
    "turn": None,
    "role": None,
}


class _Turn(NamedTuple):
    conv_id: Any
    part: int | None
    turn: int | None
    role: str
    text: str
    seen: bool
    seams: dict | None


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = PART_TURNS
) -> DataFrame:
    """Repair conversations, returning one row each, or one per part if longer than ``part_turns``.

    ``part`` increases within a conversation and is null if it was not split. The ``turns`` column
    lists the repaired turns with their original ``turn`` number, ``role``, ``text`` and ``edit``.
    Inserted turns have a null number and empty text. The remaining columns hold the per-part values
    that ``build_repair_report`` aggregates.

    A null role or text is treated as empty, and turns with a null ``conv_id`` form a single
    conversation. Repeated rows count as duplicates. Extra input columns are ignored, and empty
    input returns no rows.
    """
    if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
        raise ValueError("Every edit must cost something.")
    normalized = turns.select(
        "conv_id",
        F.col("turn").cast(BIGINT).alias("turn"),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    turn_counts = normalized.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids, can_broadcast = materialize_and_check_size(
        turn_counts.where(F.col("count") > part_turns).select("long_id")
    )
    unsplit_defaults = {
        "part": F.lit(None).cast(BIGINT),
        "seen": F.lit(False),
        "seams": F.lit(None).cast(_BOUNDARY_SCHEMA),
    }
    if long_ids.isEmpty():
        return _repair_parts(normalized.withColumns(unsplit_defaults), costs)

    long_ids = F.broadcast(long_ids) if can_broadcast else long_ids
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    split_turns = _split_into_parts(
        normalized.join(long_ids, is_long, "semi"), part_turns
    )
    boundaries = _plan_part_boundaries(split_turns, costs).select(
        "part", F.struct(*_BOUNDARY_SCHEMA.names).alias("seams")
    )
    unsplit_turns = normalized.join(long_ids, is_long, "anti").withColumns(
        unsplit_defaults
    )
    return _repair_parts(
        unsplit_turns.unionByName(split_turns.join(boundaries, "part")), costs
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Summarize faults and edits per conversation from the output of ``repair_conversations``.

    ``gaps`` counts missing numbers between the lowest and highest turn, and each of the three fault
    columns counts the turns with that fault. ``illegal`` counts role transitions other than system
    to user, user to assistant and assistant to user. ``cost`` and ``audit`` describe the repair.
    """
    audits = F.sort_array(F.collect_list(F.struct("part", "audit")))["audit"]
    totals = (F.sum(name).alias(name) for name in COUNTS)
    return repaired.groupBy("conv_id").agg(
        *totals, F.array_join(audits, "").alias("audit")
    )


def renumber_turns(repaired: DataFrame) -> DataFrame:
    """Explode ``repair_conversations`` output to one row per turn, numbered consecutively from 0.

    ``old_turn`` is the original turn number and ``edit`` is the edit applied. Conversations with no
    remaining turns produce no rows. For a long conversation, only the part sizes are shuffled to a
    single task.
    """
    parts = stored(
        repaired.select("conv_id", "part", "turns", F.size("turns").alias("size"))
    )
    running_total = F.sum("size").over(Window.partitionBy("conv_id").orderBy("part"))
    offsets = parts.where("part IS NOT NULL").select(
        "part", (running_total - F.col("size")).alias("first")
    )
    joined = parts.join(materialize_lookup(offsets), "part", "left").fillna(
        {"first": 0}
    )
    return joined.select(
        "conv_id", "first", F.posexplode("turns").alias("place", "left")
    ).select(
        "conv_id",
        (F.col("first") + F.col("place")).alias("turn"),
        "left.role",
        "left.text",
        F.col("left.turn").alias("old_turn"),
        "left.edit",
    )


def _partition_by_part(turns: DataFrame) -> DataFrame:
    partitioned = turns.select(*_Turn._fields).repartition("conv_id", "part")
    return partitioned.sortWithinPartitions(
        "conv_id", "part", "turn", "role", "text", "seen"
    )


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[list[_Turn]]:
    batch_columns = (
        (column.to_pylist() for column in batch.columns) for batch in batches
    )
    turns = (turn for columns in batch_columns for turn in map(_Turn, *columns))
    return (list(part) for _, part in groupby(turns, attrgetter("conv_id", "part")))


def _detect_faults(part: Sequence[_Turn]) -> tuple[str | None, ...]:
    faults, seen_keys = [], set()
    for turn in part:
        if not (text := turn.text.rstrip(_WHITE_SPACE)):
            faults.append(BLANK)
        elif turn.seen or (turn.role, turn.text) in seen_keys:
            faults.append(DUPLICATE)
        else:
            faults.append(None if text[-1] in ".!?" else TRUNCATED)
            seen_keys.add((turn.role, turn.text))
    return tuple(faults)


def _repair_parts(turns: DataFrame, costs: EditCosts) -> DataFrame:
    schema = struct(
        conv_id=turns.schema["conv_id"].dataType,
        part=BIGINT,
        turns=ArrayType(_TURN),
        **dict.fromkeys(COUNTS, BIGINT),
        audit=STRING,
    )
    arrow_schema = to_arrow_schema(schema)

    def repair_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairer = _Repairer(costs)
        buffer = []
        buffer_size = 0
        for part in _parts(batches):
            buffer.append(repairer.repair(part))
            buffer_size += sum(len(turn.text) + 64 for turn in part)
            if buffer_size >= _BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return _partition_by_part(turns).mapInArrow(repair_partition, schema)


class _Repairer:
    """Repairs parts, caching the solutions for recently seen role and fault sequences."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._step = lru_cache(256)(search.turn_step)
        self._solve = lru_cache(4096)(self._search)

    def steps(
        self, initials: Sequence[str], faults: Sequence[str | None]
    ) -> list[search.Step]:
        return [self._step(*turn, self._costs) for turn in zip(initials, faults)]

    def _search(
        self,
        initials: tuple[str, ...],
        faults: tuple,
        start: int,
        goal: int,
        is_last: bool,
    ) -> Move:
        steps = (
            self.steps(initials, faults) + [search.closing_step(self._costs)] * is_last
        )
        (moves,) = search.compose_steps(steps, [start])
        return next(move for move in moves if move.state == goal)

    def repair(self, part: Sequence[_Turn]) -> dict:
        boundary = part[0].seams or _DEFAULT_BOUNDARY
        faults = _detect_faults(part)
        initials = tuple(turn.role[:1] for turn in part)
        best = self._solve(
            initials, faults, boundary["start"], boundary["goal"], boundary["last"]
        )
        repaired = [
            (
                (None, role, "", edit)
                if index is None
                else (
                    part[index].turn,
                    role or part[index].role,
                    part[index].text,
                    edit,
                )
            )
            for edit, index, role in search.replay(
                best.audit, initials, boundary["start"]
            )
        ]
        turn_nums = {turn.turn for turn in part}.union([boundary["turn"]]) - {None}
        role_pairs = pairwise(
            initials if boundary["role"] is None else (boundary["role"][:1], *initials)
        )
        return {
            "conv_id": part[0].conv_id,
            "part": part[0].part,
            "turns": repaired,
            "gaps": (
                max(turn_nums) - min(turn_nums) + 1 - len(turn_nums) if turn_nums else 0
            ),
            **{fault: faults.count(fault) for fault in FAULTS},
            "illegal": sum(pair not in _VALID_ROLE_TRANSITIONS for pair in role_pairs),
            "cost": best.cost,
            "audit": best.audit,
        }


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a ``part``, and set ``seen`` if an earlier turn has its role and text."""
    sort_cols = "conv_id", "turn", "role", "text", "place"
    with_ids = stored(turns.withColumn("place", F.monotonically_increasing_id()))
    sorted_turns = with_ids.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    indexed = stored(sorted_turns.withColumn("place", F.monotonically_increasing_id()))

    min_pos, max_pos = F.min("place"), F.max("place")
    first_seen = indexed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(
        min_pos.alias("place")
    )
    # A part's id is the position of its first turn, so ids are unique across conversations.
    parts = (
        indexed.groupBy("conv_id", F.expr(f"place div {part_turns}"))
        .agg(min_pos.alias("part"), max_pos.alias("end"))
        .select("part", F.explode(F.sequence("part", "end")).alias("place"))
    )
    flagged = indexed.join(
        first_seen.select("place", F.lit(False).alias("seen")), "place", "left"
    )
    return stored(flagged.join(parts, "place").fillna({"seen": True}).drop("place"))


def _plan_part_boundaries(split_turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute a ``_BOUNDARY_SCHEMA`` row for each part.

    The task that handles a conversation receives only a small summary of each part.
    """
    schema = struct(
        conv_id=split_turns.schema["conv_id"].dataType,
        part=BIGINT,
        turn=BIGINT,
        role=STRING,
        step=ArrayType(ArrayType(_MOVE)),
    )
    summary_schema = to_arrow_schema(schema)
    boundary_schema = to_arrow_schema(_BOUNDARY_SCHEMA)

    def summarize_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairer = _Repairer(costs)
        for part in _parts(batches):
            step = search.compose_steps(
                repairer.steps([turn.role[:1] for turn in part], _detect_faults(part))
            )
            # Replace each move's audit string with its rank, which has the same sort order.
            ranked = [
                [(str(n), *move[1:]) for n, move in enumerate(moves)] for moves in step
            ]
            summary = {**part[-1]._asdict(), "step": ranked}
            yield pa.RecordBatch.from_pylist([summary], summary_schema)

    def resolve_boundaries(summaries: pa.Table) -> pa.Table:
        parts = sorted(summaries.to_pylist(), key=itemgetter("part"))
        steps = [
            [[Move(**move) for move in moves] for moves in part["step"]]
            for part in parts
        ]
        ((best,),) = search.compose_steps([*steps, search.closing_step(costs)], [EMPTY])
        boundaries = []
        prev = _DEFAULT_BOUNDARY
        start = EMPTY
        for part, step, rank in zip(parts, steps, best.audit):
            is_last = part is parts[-1]
            goal = EMPTY if is_last else step[start][int(rank)].state
            boundaries.append(
                dict(prev, part=part["part"], start=start, goal=goal, last=is_last)
            )
            prev, start = part, goal
        return pa.Table.from_pylist(boundaries, boundary_schema)

    partitioned = _partition_by_part(
        split_turns.withColumn("seams", F.lit(None).cast(_BOUNDARY_SCHEMA))
    )
    by_conversation = partitioned.mapInArrow(summarize_parts, schema).groupBy("conv_id")
    return by_conversation.applyInArrow(resolve_boundaries, _BOUNDARY_SCHEMA)
