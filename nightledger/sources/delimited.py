"""Read delimited sample files whose delimiter and headers vary by file.

Spark's CSV source supports one dialect per scan. Here the dialect is detected per file, stored in
columns and applied with built-in expressions, so any mix of files is read in one pass. Files read
from a directory are first split into line-aligned blocks, then parsed the same way as table rows.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightledger.functions.columns import evaluate_once, alias_columns
from nightledger.functions.numbers import coerce_numeric, strip
from nightledger.schemas import BIGINT, SAMPLE_FILES, STRING, extend
from nightledger.sources.tables import no_rows, repartition_for_parsing
from nightledger.sources.upload_folders import (
    Upload,
    UploadSource,
    read_uploads,
    resolve_upload_paths,
)

# Candidate delimiters in priority order, and the minimum number of columns needed to accept one.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t"}
MIN_COLUMNS = 3

ROLES = ("start", "end", "duration", "value", "source")

# Statuses that mark a file as rejected.
ERROR_STATUSES = ("no_delimiter", "missing_column")

# Target block size when splitting files. A block can be larger if a single line exceeds it.
BLOCK_BYTES = 1 << 20

_BLOCK_SCHEMA = extend(SAMPLE_FILES, path=STRING, delimiter=STRING, block_no=BIGINT)

# Only the first matching header gets the "end" role; later matches may get another role.
_HEADER_ROLES_SQL = """
    transform(headers, (header, i) -> CASE
        WHEN header LIKE '%start%' THEN 'start'
        WHEN i + 1 = first_end THEN 'end'
        WHEN header LIKE '%duration%' THEN 'duration'
        WHEN header = 'value' THEN 'value'
        WHEN header LIKE '%source%' THEN 'source'
    END)"""
_FIRST_END_HEADER_SQL = """
    array_position(
        transform(headers, header -> header LIKE '%end%' AND header NOT LIKE '%start%'), true)"""

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
_PREAMBLE_PATTERN = "\\A(?:\N{BOM})?+(?:[ \t]*+[\r\n])*+"
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def _field_pattern(delimiter: str) -> str:
    return rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^{delimiter}\r\n]*+'


def _line_pattern(delimiter: str) -> str:
    field = _field_pattern(delimiter)
    return rf"(?=[^\r\n]){field}(?:{delimiter}{field})*+"


def _split_fields(line: Column, delimiter: str) -> Column:
    """Split a line into fields, preserving quotes."""
    pattern = F.lit(f"{delimiter}({_field_pattern(delimiter)})")
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(delimiter), line), pattern, 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(
        F.split(line, delimiter)
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _dispatch_on_delimiter(build_expr: Callable[[str], Column]) -> Column:
    """Build an expression per delimiter and select the one matching the row's ``delimiter``."""
    detected = F.col("delimiter")
    return F.coalesce(
        *(F.when(detected == name, build_expr(d)) for name, d in DELIMITERS.items())
    )


def detect_dialects(files: DataFrame) -> DataFrame:
    """Add ``delimiter``, ``headers``, ``roles`` and ``status`` columns for each file.

    The status is ``ok``, ``no_delimiter``, or ``missing_column`` if the start or value is missing.
    If ``files`` already has a ``delimiter`` column, only that delimiter is tried.
    """
    first_lines = {
        name: F.regexp_extract(
            "file_text", f"{_PREAMBLE_PATTERN}({_line_pattern(delimiter)})", 1
        )
        for name, delimiter in DELIMITERS.items()
    }

    def parse_header(name: str, delimiter: str) -> Column:
        fields = _split_fields(F.col(name), delimiter)
        return F.struct(F.lit(name).alias("name"), fields.alias("fields"))

    candidates = F.array(
        *(parse_header(name, delimiter) for name, delimiter in DELIMITERS.items())
    )
    if "delimiter" in files.columns:
        candidates = F.filter(candidates, lambda c: c["name"] == F.col("delimiter"))
    first_match = F.get(
        F.filter(candidates, lambda c: F.size(c["fields"]) >= MIN_COLUMNS), 0
    )
    headers = F.transform(
        "winner.fields", lambda field: F.lower(strip(_unquote(field)))
    )
    status = F.expr("""CASE WHEN delimiter IS NULL THEN 'no_delimiter'
                WHEN array_contains(roles, 'start') AND array_contains(roles, 'value') THEN 'ok'
                ELSE 'missing_column' END""")
    return (
        files.withColumns(first_lines)
        .withColumn("winner", evaluate_once(first_match))
        .withColumns({"delimiter": F.col("winner.name"), "headers": headers})
        .withColumn("first_end", F.expr(_FIRST_END_HEADER_SQL))
        .withColumn("roles", evaluate_once(F.expr(_HEADER_ROLES_SQL)))
        .withColumn("status", status)
        .drop(*first_lines, "winner", "first_end")
    )


def _get_value_for_role(array_col: str, role: str) -> Column:
    """Return the element of ``array_col`` for the first header with ``role``, or null."""
    return F.expr(f"get({array_col}, int(array_position(roles, '{role}')) - 1)")


def describe_dialects(dialects: DataFrame) -> DataFrame:
    """Return one row per file with its status, delimiter and the header mapped to each role."""
    return dialects.select(
        "file_id",
        "status",
        "delimiter",
        F.array_size("headers").alias("n_columns"),
        *(
            _get_value_for_role("headers", role).alias(f"{role}_header")
            for role in ROLES
        ),
    )


def _to_canonical_samples(lines: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Map each line's ``fields`` to typed canonical columns using the header ``roles``."""
    lines = lines.withColumns(
        {role: _get_value_for_role("fields", role) for role in ROLES}
    )
    lines = lines.withColumns({role: _unquote(F.col(role)) for role in ROLES})
    sample_columns = {
        "ts_start": coerce_numeric("start"),
        "ts_end": coerce_numeric("end"),
        "duration_sec": coerce_numeric("duration"),
        "value": F.expr("nullif(value, '')"),
        "source": F.expr("nullif(source, '')"),
        "has_end": F.expr("array_position(roles, 'end') > 0"),
    }
    parsed = lines.withColumn(
        "sample", evaluate_once(F.struct(*alias_columns(sample_columns)))
    )
    return parsed.select(
        "file_id", "subject_id", "record_type", "line_no", "sample.*", *carry
    )


def parse_lines(
    dialects: DataFrame, with_rejected: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse each accepted ``file_text`` into one row per data line, with canonical column names.

    ``line_no`` increases in file order; ``has_end`` indicates whether the file has an end column.
    ``with_rejected`` adds a ``status`` column and one row per rejected file with its ``headers``.
    File-level columns listed in ``carry`` are passed through.
    """
    text = F.regexp_replace("file_text", _PREAMBLE_PATTERN, "")
    all_lines = _dispatch_on_delimiter(
        lambda d: F.regexp_extract_all(text, F.lit(_line_pattern(d)), 0)
    )
    is_accepted = F.col("status") == "ok"
    lines = (
        dialects.where(is_accepted | with_rejected)
        .select(
            "*",
            F.posexplode_outer(F.when(is_accepted, all_lines)).alias("line_no", "line"),
        )
        .where("line_no IS DISTINCT FROM 0")
        .withColumn(
            "fields", _dispatch_on_delimiter(lambda d: _split_fields(F.col("line"), d))
        )
        .withColumn("headers", F.when(~is_accepted, F.col("headers")))
    )
    if "block_no" in dialects.columns:
        lines = lines.withColumn(
            "line_no", F.shiftleft("block_no", 32) + F.col("line_no")
        )
    return _to_canonical_samples(
        lines, [*carry, "status", "headers"] if with_rejected else carry
    )


def _find_header(start: bytes, is_whole: bool) -> tuple[str | None, int] | None:
    """Return the delimiter name (if any) and header end offset, or None if more data is needed."""
    for name, delimiter in DELIMITERS.items():
        match = re.match(
            f"{_PREAMBLE_PATTERN}({_line_pattern(delimiter)})?".encode(), start
        )
        if match.end() == len(start) and not is_whole:
            return None
        field = f"{delimiter}{_field_pattern(delimiter)}".encode()
        if (
            len(re.findall(field, delimiter.encode() + (match[1] or b"")))
            >= MIN_COLUMNS
        ):
            return name, match.end()
    return None, 0


def _read_header(chunks: Iterator[bytes]) -> tuple[str | None, bytes, bytes]:
    """Return a file's delimiter name, its header, and any bytes read past the header."""
    buffer = b""
    while True:
        chunk = next(chunks, None)
        buffer += chunk or b""
        if result := _find_header(buffer, is_whole=chunk is None):
            delimiter_name, header_end = result
            return delimiter_name, buffer[:header_end], buffer[header_end:]


def _split_into_blocks(
    chunks: Iterator[bytes], delimiter: str, size: int
) -> Iterator[bytes]:
    """Yield line-aligned blocks of about ``size`` bytes, never splitting inside a quoted field."""
    complete_lines_regex = re.compile(
        rf"(?:(?:{_line_pattern(delimiter)})?+[\r\n])*+".encode()
    )
    buffer, flush_threshold = bytearray(), size
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= flush_threshold:
            if b'"' in buffer:
                end = complete_lines_regex.match(buffer).end()
            else:
                end = max(buffer.rfind(b"\n"), buffer.rfind(b"\r")) + 1
            yield bytes(buffer[:end])
            buffer = buffer[end:]
            flush_threshold = max(size, 2 * len(buffer))
    yield bytes(buffer)


class DelimitedSource(UploadSource):
    """The ``delimited_blocks`` data source, which reads ``<record_type>.csv`` files as upload rows.

    Each ``file_text`` is the file's header followed by a block of lines. Only the header is read if
    the ``block_bytes`` option is 0. Reading also stops there if no delimiter is detected.
    """

    suffix, separator = ".csv", "\n"

    @classmethod
    def name(cls) -> str:
        return "delimited_blocks"

    def schema(self) -> StructType:
        return _BLOCK_SCHEMA

    def unpack(
        self, upload: Upload, chunks: Iterator[bytes]
    ) -> Iterator[pa.RecordBatch]:
        delimiter_name, header, remainder = _read_header(chunks)
        blocks = [b""]
        if delimiter_name and (
            size := int(self.options.get("block_bytes", BLOCK_BYTES))
        ):
            blocks = _split_into_blocks(
                chain([remainder], chunks), DELIMITERS[delimiter_name], size
            )
        file_metadata = (
            upload.upload_id,
            upload.subject_id,
            upload.name,
            upload.received_at,
        )
        for block_no, block in enumerate(blocks):
            text = b"\n".join([header, block] if block else [header]).decode(
                errors="replace"
            )
            row = *file_metadata, text, upload.path, delimiter_name, block_no
            yield pa.record_batch(
                [[value] for value in row], schema=to_arrow_schema(_BLOCK_SCHEMA)
            )


def read_headers(
    spark: SparkSession, path: str, subject_id: int | None = None
) -> DataFrame:
    """Read the ``<record_type>.csv`` files under ``path`` as header-only upload rows.

    Only the first few kilobytes of each file are read. See ``describe_upload`` for subject IDs.
    """
    paths = resolve_upload_paths(spark, path, "sample files")
    return read_uploads(
        spark, DelimitedSource, paths, subject_id=subject_id, block_bytes=0
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    subject_id: int | None = None,
    only: DataFrame | None = None,
    with_rejected: bool = False,
) -> DataFrame:
    """Parse the files under ``path`` with ``parse_lines``, including ``received_at`` and ``path``.

    Each file is streamed once, regardless of dialect or size. Pass a subset of the rows from
    ``read_headers`` as ``only`` to open just those files.
    """
    if only is None:
        paths = resolve_upload_paths(spark, path, "sample files")
    else:
        # Collecting is fine here: planning any scan needs its file list on the driver.
        paths = [file for (file,) in only.select("path").collect()]
    blocks = no_rows(spark, _BLOCK_SCHEMA)
    if paths:
        options = {"subject_id": subject_id, "block_bytes": BLOCK_BYTES}
        blocks = repartition_for_parsing(
            read_uploads(spark, DelimitedSource, paths, **options)
        )
    return parse_lines(
        detect_dialects(blocks), with_rejected, carry=["received_at", "path"]
    )
