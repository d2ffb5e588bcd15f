"""Naive standard-library reference implementations of jobs that cannot be expressed in SQL."""

import csv
import io
import json
import math
import re
from datetime import datetime
from xml.etree import ElementTree
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd

from nightledger.schemas import FEATURES
from tests.compare import run_reference_sql

WHITESPACE = " \t\r\n"
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number(text: str | None) -> float | None:
    text = (text or "").strip(WHITESPACE)
    return (
        float(text) if DECIMAL.fullmatch(text) and math.isfinite(float(text)) else None
    )


def parse_epoch_seconds(text: str | None) -> float | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]\d\d:?\d\d", text or "", re.ASCII
    ):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S %z").timestamp()
    except ValueError:
        return None


def parse_record_elements(export: dict) -> list[dict] | None:
    """Return the attributes of each Record element, or None if the export's XML is malformed."""
    try:
        root = ElementTree.fromstring(export["export_xml"] or "")
    except ElementTree.ParseError:
        return None
    return [element.attrib for element in root.iter("Record")]


def valid_records(export: dict) -> list[dict]:
    records = []
    for element in parse_record_elements(export) or []:
        start = parse_epoch_seconds(element.get("startDate"))
        end = parse_epoch_seconds(element.get("endDate"))
        if element.get("type") and None not in (start, end):
            records.append(
                {
                    "export_id": export["export_id"],
                    "subject_id": export["subject_id"],
                    "record_type": element["type"],
                    "timestamp_start": start,
                    "timestamp_end": end,
                    "duration_sec": end - start,
                    "value": element.get("value") or None,
                    "value_num": number(element.get("value")),
                    "unit": element.get("unit") or None,
                    "source": element.get("sourceName") or None,
                    "device": element.get("device") or None,
                }
            )
    return records


def parse_delimited_file(
    text: str | None,
) -> tuple[str | None, list[str], dict[str, int], list[list[str]]]:
    """Return a file's delimiter name, headers, column index for each role and data rows."""
    text = re.sub(r"\A([ \t]*[\r\n])+", "", (text or "").removeprefix("\N{BOM}"))
    for name, delimiter in (("comma", ","), ("semicolon", ";"), ("tab", "\t")):
        lines = list(csv.reader(io.StringIO(text, newline=""), delimiter=delimiter))
        if lines and len(lines[0]) >= 3:
            headers = [header.strip(WHITESPACE).lower() for header in lines[0]]
            roles = {}
            for position, header in enumerate(headers):
                matches = {
                    "start": "start" in header,
                    "end": "end" in header and "end" not in roles,
                    "duration": "duration" in header,
                    "value": header == "value",
                    "source": "source" in header,
                }
                roles.setdefault(next(filter(matches.get, matches), "other"), position)
            return name, headers, roles, lines[1:]
    return None, [], {}, []


def is_accepted(file: dict) -> bool:
    return {"start", "value"} <= parse_delimited_file(file["file_text"])[2].keys()


def dialect(file: dict) -> tuple:
    name, headers, roles, _ = parse_delimited_file(file["file_text"])
    status = "ok" if is_accepted(file) else "missing_column" if name else "no_delimiter"
    matched_headers = [
        headers[roles[role]] if role in roles else None
        for role in ("start", "end", "duration", "value", "source")
    ]
    return file["file_id"], status, name, len(headers) or None, *matched_headers


def file_samples(file: dict) -> list[dict]:
    _, _, roles, lines = parse_delimited_file(file["file_text"])
    samples = []
    for line in lines if is_accepted(file) else []:
        get_field = {
            role: line[i] or None for role, i in roles.items() if i < len(line)
        }.get
        start, end = (
            seconds if seconds is not None and 0 <= seconds <= 4e9 else None
            for seconds in (number(get_field("start")), number(get_field("end")))
        )
        if start is not None:
            local_start = datetime.fromtimestamp(
                math.floor(start), ZoneInfo("Europe/Prague")
            )
            samples.append(
                {
                    **{
                        key: file[key]
                        for key in ("file_id", "subject_id", "record_type")
                    },
                    "timestamp_start": start,
                    "timestamp_end": end,
                    "duration_sec": number(get_field("duration")),
                    "value": get_field("value"),
                    "source": get_field("source"),
                    "date": local_start.date(),
                    "hour": local_start.hour,
                }
            )
    return samples


def verdict(body: str | None) -> tuple[str, str | None]:
    """Validate a request body and return its status and error field."""

    def parse_number(value: object, pattern: str) -> float:
        if type(value) in (int, float) or re.fullmatch(
            pattern, value.strip(WHITESPACE), re.I
        ):
            return float(value)
        raise ValueError(value)

    limits = {f"hr{i}": (30, 130) for i in range(1, 8)} | {
        "steps": (0, 80000),
        "kcal": (0, 5000),
    }
    try:
        payload = {"steps": 0, "kcal": 0} | json.loads(body, parse_constant=int)
        values = {
            key: parse_number(payload[key], f"nan|{DECIMAL.pattern}") for key in limits
        }
        int(parse_number(payload["dow"], "[+-]?[0-9]+"))
    except (AttributeError, KeyError, OverflowError, TypeError, ValueError):
        return "invalid_input", None
    for key, (low, high) in limits.items():
        is_missing_activity = math.isnan(values[key]) and low == 0
        if not (low <= values[key] <= high or is_missing_activity):
            return "out_of_range", key
    return "ok", None


def load_feature_rows(data_dir: str) -> pd.DataFrame:
    """Load feature rows with the reference SQL, joined to their split and label boundary."""
    features, splits, labels = (
        run_reference_sql(name, data_dir).to_pandas()
        for name in ("night_features", "chronological_splits", "good_night_labels")
    )
    return features.merge(splits).merge(labels)


def filter_training_rows(df: pd.DataFrame) -> pd.DataFrame:
    return df[df.split.isin(["sub", "validation"])]


class ReferenceLogisticModel:
    """Class-balanced, L2-regularised logistic regression, fitted with a fixed Hessian bound.

    Each iteration decreases the objective (Böhning and Lindsay, 1988). The method is independent
    of the library's solver.
    """

    def __init__(self, df: pd.DataFrame, features=FEATURES) -> None:
        x = df[list(features)].astype(float)
        self.mean = x.mean()
        self.scale = x.std(ddof=0).where(x.nunique() > 1, 1.0)
        design = self._design(df)
        y = df.good_night.to_numpy()
        sample_weight = len(y) / (2 * np.bincount(y)[y])
        ridge = np.diag([1.0] * len(features) + [0.0])
        inverse_bound = np.linalg.inv(
            design.T @ (design * sample_weight[:, None]) / 4 + ridge
        )
        self.terms = np.zeros(len(ridge))
        gradient = np.ones(1)
        while np.abs(gradient).max() > 1e-11 * len(y):
            residual = 1 / (1 + np.exp(-design @ self.terms)) - y
            gradient = design.T @ (sample_weight * residual) + ridge @ self.terms
            self.terms -= inverse_bound @ gradient

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        return (
            ((df[self.mean.index] - self.mean) / self.scale).assign(one=1.0).to_numpy()
        )

    def probability(self, df: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self._design(df) @ self.terms))

    def log_loss(self, df: pd.DataFrame) -> float:
        p = self.probability(df)
        return -np.log(np.where(df.good_night == 1, p, 1 - p)).mean()

    def accuracy(self, df: pd.DataFrame, threshold: float = 0.5) -> float:
        return ((self.probability(df) >= threshold) == df.good_night).mean()

    def balanced_accuracy(self, df: pd.DataFrame, threshold: float = 0.5) -> float:
        return np.mean(
            [self.accuracy(group, threshold) for _, group in df.groupby("good_night")]
        )

    def best_threshold(self, df: pd.DataFrame) -> float:
        p = self.probability(df)
        n_correct = {
            k / 100: ((p >= k / 100) == df.good_night).sum() for k in range(35, 67)
        }
        return max(n_correct, key=n_correct.get) if any(n_correct.values()) else 0.5


def majority_share(df: pd.DataFrame) -> float:
    return df.good_night.value_counts(normalize=True).max()


def train_reference_models(data_dir: str) -> dict[int, tuple]:
    """Return each subject's status, boundary, split sizes, threshold, accuracies and baseline."""
    subject_ids = (
        run_reference_sql("good_night_labels", data_dir)["subject_id"]
        .unique()
        .to_pylist()
    )
    results = dict.fromkeys(subject_ids, ("insufficient", *[None] * 7))
    eligible_df = load_feature_rows(data_dir).query("split != 'insufficient'")
    for subject_id, df in eligible_df.groupby("subject_id"):
        subtrain, validation, test = (
            df[df.split == s] for s in ("sub", "validation", "test")
        )
        if subtrain.good_night.nunique() < 2:
            results[subject_id] = ("one_class", *[None] * 7)
            continue
        threshold = ReferenceLogisticModel(subtrain).best_threshold(validation)
        final_model = ReferenceLogisticModel(filter_training_rows(df))
        results[subject_id] = (
            "trained",
            df.boundary.iloc[0],
            len(df) - len(test),
            len(test),
            threshold,
            final_model.accuracy(test, threshold),
            final_model.balanced_accuracy(test, threshold),
            majority_share(test),
        )
    return results
