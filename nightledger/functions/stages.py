"""Map device-reported names and codes to sleep stages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.numbers import strip

# LIKE patterns for each stage's labels. The first matching stage takes precedence.
STAGE_PATTERNS = {
    "deep": ("%deep%", "3"),
    "rem": ("%rem%", "4"),
    "core": ("%core%", "%unspecified%", "1", "2"),
    "legacy": ("%asleep",),
    "inbed": ("%inbed%", "0"),
    "awake": ("%awake%",),
}
UNKNOWN_STAGE = "unknown"
STAGES = (*STAGE_PATTERNS, UNKNOWN_STAGE)


def normalize_stage_label(value: Column | str) -> Column:
    """Trim and lowercase a raw stage value for ``classify_stage``."""
    return F.lower(strip(value))


def classify_stage(label_col: str, numbered: bool = False) -> Column:
    """Map ``normalize_stage_label`` output to a stage name, or ``STAGES`` index if ``numbered``."""
    encode_stage = STAGES.index if numbered else repr
    branches = []
    for stage, patterns in STAGE_PATTERNS.items():
        condition = " OR ".join(f"{label_col} LIKE {pattern!r}" for pattern in patterns)
        branches.append(f"WHEN {condition} THEN {encode_stage(stage)}")
    return F.expr(f"CASE {' '.join(branches)} ELSE {encode_stage(UNKNOWN_STAGE)} END")
