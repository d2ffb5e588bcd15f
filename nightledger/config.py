"""Input record types and configurable rules for building the daily table."""

from dataclasses import dataclass
from datetime import date

# Record types of the four signals aggregated into the daily table.
HEART_RATE = "HKQuantityTypeIdentifierHeartRate"
ENERGY = "HKQuantityTypeIdentifierActiveEnergyBurned"
STEPS = "HKQuantityTypeIdentifierStepCount"
SLEEP = "HKCategoryTypeIdentifierSleepAnalysis"
SIGNAL_TYPES = (HEART_RATE, ENERGY, STEPS, SLEEP)

NIGHT_KEYS = ("calendar", "sleep_date")


@dataclass(frozen=True)
class Rules:
    """Rules for aggregating raw samples into daily rows.

    Attributes:
        time_zone: Time zone for all local dates and hours. The session time zone is never used.
        night_start_hour, night_end_hour: Heart rates between these hours are night readings.
        sleep_cutoff_hour: Sleep that starts before this hour is assigned to the previous date.
        night_key: ``calendar`` averages night readings by calendar date;
            ``sleep_date`` assigns those after midnight to the previous date.
        max_bpm: Heart rates above this value are treated as sensor errors.
        min_night_samples: Minimum readings required to compute a night's mean heart rate.
        frozen_run: Number of consecutive identical nightly means that indicates a stuck sensor.
        preferred_source: Steps come from the first source with this word in its name.
        era_cutoff: The first date on which devices report sleep stages.
        min_sleep_min, max_sleep_min: Bounds on plausible nightly sleep duration, in minutes.
        min_days: Days without heart rate are dropped only if the subject retains this many days.
    """

    time_zone: str = "Europe/Prague"
    night_start_hour: int = 22
    night_end_hour: int = 6
    sleep_cutoff_hour: int = 12
    night_key: str = "calendar"
    max_bpm: float = 220.0
    min_night_samples: int = 3
    frozen_run: int = 5
    preferred_source: str = "watch"
    era_cutoff: date = date(2022, 12, 1)
    min_sleep_min: float = 180.0
    max_sleep_min: float = 840.0
    min_days: int = 1500

    def __post_init__(self) -> None:
        if self.night_key not in NIGHT_KEYS:
            raise ValueError(
                f"night_key must be one of {NIGHT_KEYS}, not {self.night_key!r}"
            )
        if self.frozen_run < 2:
            raise ValueError(f"frozen_run must be at least 2, not {self.frozen_run}")


DEFAULT_RULES = Rules()
