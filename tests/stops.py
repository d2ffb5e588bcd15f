"""Helpers for simulating job crashes and listing the data files left behind."""

from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest

from nightledger.sources.location import Location


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def crash_after_renames(n_renames: int, job: Callable[[], object]) -> bool:
    """Run ``job``, allowing ``n_renames`` renames and crashing on the next. Return whether it crashed."""
    rename_counter = count()
    original_move_to = Location.move_to

    def move_or_crash(source: Location, target: Location) -> None:
        return (
            stop()
            if next(rename_counter) == n_renames
            else original_move_to(source, target)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "move_to", move_or_crash)
        try:
            job()
        except SimulatedCrash:
            return True
    return False


def list_data_files(*path_parts: str) -> set[Path]:
    return set(Path(*path_parts).rglob("part-*"))
