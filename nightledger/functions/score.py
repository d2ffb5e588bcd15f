"""Column expressions for the nightly sleep score (0 to 100)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.numbers import round_half_up

IDEAL_HOURS = 7.5
RESTING_BPM = 55.0

# (max points, points per unit) per component, before and after devices began reporting stages.
BASIC_WEIGHTS = {"duration_points": (55.0, 15.0), "hr_points": (45.0, 1.5)}
STAGED_WEIGHTS = {
    "duration_points": (35.0, 10.0),
    "hr_points": (20.0, 0.7),
    "deep_points": (20.0, 100.0),
    "rem_points": (15.0, 75.0),
    "wake_points": (10.0, 1.2),
}
COMPONENTS = tuple(STAGED_WEIGHTS)

# These components start at their maximum and subtract a penalty per unit.
_SHORTFALLS = {
    "duration_points": f"abs(sleep_total_min / 60 - {IDEAL_HOURS}D)",
    "hr_points": f"greatest(0D, hr_night_avg - {RESTING_BPM}D)",
    "wake_points": "sleep_awakenings",
}
# These components scale with a stage's fraction of total sleep time.
_SHARES = {"deep_points": "sleep_deep_min", "rem_points": "sleep_rem_min"}


def _points_sql(component: str, weights: dict[str, tuple[float, float]]) -> str:
    if component not in weights:
        return "0D"
    max_points, rate = weights[component]
    if component in _SHORTFALLS:
        return f"greatest(0D, {max_points}D - {rate}D * {_SHORTFALLS[component]})"
    uncapped_points = f"try_divide({rate}D * {_SHARES[component]}, sleep_total_min)"
    return f"if(sleep_total_min > 0, least({max_points}D, {uncapped_points}), 0D)"


def score_components() -> dict[str, Column]:
    """Compute a daily row's unrounded component scores using the weights for its ``data_era``.

    A night without heart rate data gets null ``hr_points`` rather than the maximum.
    """
    points = {
        name: F.expr(
            f"if(data_era = 0, {_points_sql(name, BASIC_WEIGHTS)}, {_points_sql(name, STAGED_WEIGHTS)})"
        )
        for name in COMPONENTS
    }
    points["hr_points"] = F.when(F.isnotnull("hr_night_avg"), points["hr_points"])
    return points


def total_score() -> Column:
    """Sum the component columns, then clamp and round; null if any component is null."""
    total = F.expr(" + ".join(COMPONENTS))
    return round_half_up(
        F.when(total < 0, 0.0).when(total > 100, 100.0).otherwise(total), 2
    )
