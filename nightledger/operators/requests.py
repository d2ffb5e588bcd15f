"""Parsing and validation of JSON scoring requests. A malformed body never fails the job."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.columns import evaluate_once, alias_columns
from nightledger.functions.numbers import (
    finite_or_null,
    parse_decimal_or_nan,
    parse_integer,
)
from nightledger.operators.features import derive_features
from nightledger.schemas import LAG_FEATURES, N_LAGS

HR_FIELDS = tuple(f"hr{lag}" for lag in range(1, N_LAGS + 1))

# The inclusive range of each field, in validation order.
HR_RANGE = (30, 130)
ACTIVITY_RANGES = {"steps": (0, 80_000), "kcal": (0, 5_000)}
RANGES = dict.fromkeys(HR_FIELDS, HR_RANGE) | ACTIVITY_RANGES

FIELDS = (*HR_FIELDS, *ACTIVITY_RANGES, "dow")

IS_OK = "status = 'ok'"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

# JSON members are parsed as strings, which cannot distinguish "1.5" from 1.5 or null from missing.
# The body is rewritten first to preserve those distinctions, without changing its validity.
_STRING_PREFIX = "s"
_LONG_KEY = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){64,}+(?="\s*+:)"""
_AFTER_KEY = r"""(?<!\\)"\s*+:\s*+"""
_REWRITES = (
    # Prefix every string, including keys. Empty any key too long to be a known field or to parse.
    (rf"""(?s)"(?:{_LONG_KEY}|((?:[^"\\]++|\\.?)*+))("?)""", f'"{_STRING_PREFIX}$1$2'),
    # Replace null with false, which is still non-numeric but distinct from a missing key.
    (f"({_AFTER_KEY})null", "$1false"),
    # Truncate integers far beyond the range of a double, as converting them takes quadratic time.
    (rf"({_AFTER_KEY}-?\d{{400}})\d++(?![.eE])", "$1"),
)
_MEMBERS_DDL = ", ".join(f"{_STRING_PREFIX}{field} STRING" for field in FIELDS)
_ENVELOPE_SCHEMA = f"items ARRAY<STRUCT<{_MEMBERS_DDL}, seal STRING>>, corrupt STRING"
# String representations of JSON numbers that overflow a double.
_OVERFLOW_LITERALS = ('"Infinity"', '"-Infinity"')


def _parse_json_object(requests: DataFrame, body_column: str) -> DataFrame:
    """Add ``json``: the body's known members, or null unless it is exactly one JSON object.

    ``from_json`` ignores content after the first value. To detect it, the body is wrapped in an
    array between two sentinels holding its hash. Only a single complete value leaves both in place.
    """
    sentinel = F.xxhash64(body_column).cast("string")
    text = F.col(body_column)
    for pattern, replacement in _REWRITES:
        text = F.regexp_replace(text, pattern, replacement)
    parts = '{"items":[{"seal":"', sentinel, '"},', text, ',{"seal":"', sentinel, '"}]}'
    envelope = F.from_json(
        F.concat(*map(F.lit, parts)), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS
    )
    first, payload, last = (F.get("envelope.items", index) for index in range(3))
    is_well_formed = F.expr(
        "envelope.corrupt IS NULL AND array_size(envelope.items) = 3"
    )
    json = F.when(
        is_well_formed & (first["seal"] == sentinel) & (last["seal"] == sentinel),
        payload,
    )
    return requests.withColumn("envelope", evaluate_once(envelope)).withColumn(
        "json", json
    )


def _get_member(field: str) -> Column:
    return F.col(f"json.{_STRING_PREFIX}{field}")


def _extract_string(member: Column) -> Column:
    """Return the member's unprefixed value if it is a JSON string, otherwise null."""
    return F.when(member.startswith(_STRING_PREFIX), F.substr(member, F.lit(2)))


def _parse_numeric_field(field: str) -> Column:
    member = _get_member(field)
    parse = parse_integer if field == "dow" else parse_decimal_or_nan
    return (
        F.when(member.isNull(), 0.0 if field in ACTIVITY_RANGES else None)
        .when(member.startswith(_STRING_PREFIX), parse(F.substr(member, F.lit(2))))
        .when(member.isin(*_OVERFLOW_LITERALS), math.inf)
        .otherwise(member.try_cast("double"))
    )


def _parse(requests: DataFrame, body_column: str) -> DataFrame:
    """Parse requests as in ``parse_requests``, keeping the intermediate ``json`` column."""
    numeric_fields = evaluate_once(
        F.struct(*(_parse_numeric_field(field).alias(field) for field in FIELDS))
    )
    return (
        _parse_json_object(requests, body_column)
        .withColumn("numbers", numeric_fields)
        .select(
            *(name for name in requests.columns if name != body_column),
            "numbers.*",
            "json",
        )
        .withColumn("dow", finite_or_null(F.expr("dow - dow % 1")))
    )


def parse_requests(requests: DataFrame, body_column: str = "body") -> DataFrame:
    """Replace the JSON body with one double column per field, null if missing or non-numeric.

    Missing steps and energy default to 0, the string ``nan`` parses as NaN, and the weekday is
    truncated to an integer.
    """
    return _parse(requests, body_column).drop("json")


def validate_requests(parsed: DataFrame) -> DataFrame:
    """Add a ``status`` (``ok``, ``invalid_input``, ``out_of_range``) and the first ``error_field``.

    NaN is out of range for a heart rate. For steps and energy it means unknown and is accepted.
    """
    any_field_null = " OR ".join(f"{field} IS NULL" for field in FIELDS)
    checks = [f"WHEN {any_field_null} THEN 'invalid_input'"]
    for field, (low, high) in RANGES.items():
        value = f"nanvl({field}, {low})" if field in ACTIVITY_RANGES else field
        checks.append(f"WHEN {value} < {low} OR {value} > {high} THEN '{field}'")
    validation_result = F.expr(f"CASE {' '.join(checks)} ELSE 'ok' END")
    is_status = "verdict IN ('ok', 'invalid_input')"
    return parsed.withColumn("verdict", evaluate_once(validation_result)).selectExpr(
        *parsed.columns,
        f"if({is_status}, verdict, 'out_of_range') AS status",
        f"if({is_status}, NULL, verdict) AS error_field",
    )


def request_features(parsed: DataFrame) -> DataFrame:
    """Add the classifier's 14 features. Unknown steps and energy are null."""
    lagged = parsed.withColumns(dict(zip(LAG_FEATURES, map(F.col, HR_FIELDS))))
    steps, kcal = (F.expr(f"nanvl({field}, NULL)") for field in ACTIVITY_RANGES)
    return derive_features(lagged, F.col("dow"), steps, kcal)


def check_requests(deliveries: DataFrame) -> DataFrame:
    """Parse and validate requests, deduplicating repeated deliveries."""
    return validate_requests(parse_requests(deliveries)).distinct()


def rejection_reasons(deliveries: DataFrame) -> DataFrame:
    """Return one row per rejected request, with its first validation error in ``FIELDS`` order.

    The ``reason`` is ``not_an_object``, ``missing_key``, ``bad_value`` or ``out_of_range``. Invalid
    strings are reported in ``value_text``, and out-of-range numbers in ``value_num`` along with the
    allowed bounds. ``message`` is the user-facing error message.
    """
    first_null_field = F.coalesce(*(F.when(F.isnull(field), field) for field in FIELDS))
    error_field = F.when(
        F.isnotnull("json"), F.coalesce(first_null_field, "error_field")
    )

    def lookup_by_field(values: dict[str, Column | float]) -> Column:
        branches = (
            F.when(F.col("field") == name, value) for name, value in values.items()
        )
        return F.coalesce(*branches)

    reason = F.expr("""CASE WHEN json IS NULL THEN 'not_an_object'
                WHEN status = 'out_of_range' THEN status
                WHEN member IS NULL THEN 'missing_key'
                ELSE 'bad_value' END""")
    range_details = {
        "value_num": finite_or_null(
            lookup_by_field({name: F.col(name) for name in RANGES})
        ),
        "min_allowed": lookup_by_field(
            {name: float(low) for name, (low, _) in RANGES.items()}
        ),
        "max_allowed": lookup_by_field(
            {name: float(high) for name, (_, high) in RANGES.items()}
        ),
    }
    is_out_of_range = F.col("status") == "out_of_range"
    details = {
        "reason": reason,
        "field": "field",
        "value_text": F.when(~is_out_of_range, _extract_string(F.col("member"))),
        **{
            name: F.when(is_out_of_range, value)
            for name, value in range_details.items()
        },
    }
    message = F.expr("""CASE reason
           WHEN 'not_an_object' THEN 'The body must be one JSON object.'
           WHEN 'missing_key' THEN format_string('The key %s is missing.', field)
           WHEN 'bad_value' THEN format_string(
               '%s must be a %snumber%s.',
               field, if(field = 'dow', 'whole ', ''), nvl(', not "' || value_text || '"', ''))
           ELSE format_string(
               '%s must lie from %.0f to %.0f, but is %s.',
               field, min_allowed, max_allowed, nvl(string(value_num), 'not a finite number'))
           END""")
    return (
        validate_requests(_parse(deliveries, "body"))
        .where(f"NOT {IS_OK}")
        .withColumn("field", error_field)
        .withColumn(
            "member", lookup_by_field({name: _get_member(name) for name in FIELDS})
        )
        .select("request_id", "status", *alias_columns(details))
        .distinct()
        .withColumn("message", message)
    )
