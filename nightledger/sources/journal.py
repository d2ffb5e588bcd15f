"""A commit log of small, numbered marker files that record a job's progress for reruns."""

import json
from bisect import bisect_left
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from nightledger.sources.location import Location, is_corruption_error


class CommitLog:
    """Track the latest commit's ``number`` and metadata (``marks``) in a directory of markers.

    An unreadable marker raises an error. With ``lenient``, a corrupt marker instead leaves
    ``marks`` empty, and its path is recorded in ``damaged``.
    """

    def __init__(self, spark: SparkSession, path: str, lenient: bool = False) -> None:
        self._folder = Location(spark, path)
        self.number = self._latest_number()
        self.marks: dict[str, Any] = {}
        self.damaged: list[str] = []
        if self.number:
            latest_marker = self._marker(self.number)
            try:
                self.marks = json.loads(latest_marker.read_text())
            except (Py4JJavaError, ValueError) as error:
                if not (
                    lenient
                    and (isinstance(error, ValueError) or is_corruption_error(error))
                ):
                    raise
                self.damaged = [latest_marker.path]

    def commit(self, **marks: Any) -> None:
        """Write the next marker with ``marks`` merged in. Fails if another job already wrote it."""
        self._marker(self.number + 1).create(json.dumps(self.marks | marks, indent=1))
        self.number, self.marks = self.number + 1, self.marks | marks

    def _marker(self, number: int) -> Location:
        return self._folder / f"{number:012d}.json"

    def _latest_number(self) -> int:
        """Find the latest commit by exponential search; gapless numbering avoids a listing."""

        def is_missing(number: int) -> bool:
            return not self._marker(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
