"""Parse XML health exports into one row per ``Record`` element, at any depth.

Spark's XML source skips nested Records and treats truncated files as complete, ``from_xml`` needs
a fixed document structure, and ``xpath`` fails the job on a malformed document. This module
therefore extracts attributes with the standard library's streaming parser, for both files and table
rows, and does the remaining work in Spark. The parser never fetches external entities.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from xml.parsers import expat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightledger.functions.clock import parse_offset_time
from nightledger.functions.columns import evaluate_once, alias_columns
from nightledger.functions.numbers import coerce_numeric
from nightledger.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, extend, struct
from nightledger.sources.upload_folders import (
    CHUNK_BYTES,
    Upload,
    UploadSource,
    read_uploads,
    resolve_upload_paths,
)

# Attributes extracted from each Record.
ATTRIBUTES = ("type", "startDate", "endDate", "value", "unit", "sourceName", "device")

# Parse statuses for a Record, or for an export that yields no Records.
VALID = "valid"
NO_TYPE = "no_type"
BAD_DATE = "bad_date"
NO_RECORDS = "no_records"
ILL_FORMED = "ill_formed"
ERROR_STATUSES = (NO_TYPE, BAD_DATE, ILL_FORMED)

_ATTRIBUTE_TYPES = dict.fromkeys(ATTRIBUTES, STRING)
_ELEMENT_SCHEMA = struct(
    export_id=BIGINT,
    subject_id=BIGINT,
    received_at=TIMESTAMP,
    well_formed=BOOLEAN,
    record_no=BIGINT,
    **_ATTRIBUTE_TYPES,
)
_UPLOAD_COLUMNS = ("export_id", "subject_id", "received_at")
_NULL_ATTRIBUTES = (None,) * len(ATTRIBUTES)

_BATCH_ROWS = 20_000


def _is_well_formed(
    chunks: Iterable[bytes], on_element: Callable | None = None
) -> bool:
    """Check that the XML parses, passing each tag and its explicit attributes to ``on_element``."""
    parser = expat.ParserCreate("utf-8")
    parser.specified_attributes = True
    parser.StartElementHandler = on_element
    try:
        for chunk in chunks:
            parser.Parse(chunk)
        parser.Parse(b"", True)
    except expat.ExpatError:
        return False
    return True


def _iter_chunks(text: pa.Scalar) -> Iterator[pa.Buffer]:
    buffer = text.as_buffer() or b""
    return (
        buffer[offset : offset + CHUNK_BYTES]
        for offset in range(0, len(buffer), CHUNK_BYTES)
    )


def _build_attribute_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, pa.string()) for values in zip(*rows)], ATTRIBUTES
    )


def _compress_batch(batch: pa.RecordBatch) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    options = {"compression": "zstd", "use_threads": False}
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(**options)
    ) as writer:
        writer.write(batch)
    return sink.getvalue()


def _read_elements(chunks: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    """Yield batches of Records, or one placeholder row, with ``well_formed`` and ``record_no``.

    A malformed document must yield no Records, so they are buffered until parsing finishes. The
    compressed batches take only a few percent of the size of the XML.
    """
    pending_rows: list[tuple] = []
    compressed_batches: list[pa.Buffer] = []

    def on_element(name: str, attributes: dict[str, str]) -> None:
        if name == "Record":
            if len(pending_rows) == _BATCH_ROWS:
                compressed_batches.append(
                    _compress_batch(_build_attribute_batch(pending_rows))
                )
                pending_rows.clear()
            pending_rows.append(tuple(map(attributes.get, ATTRIBUTES)))

    def add_parse_metadata(
        batch: pa.RecordBatch, batch_no: int | None
    ) -> pa.RecordBatch:
        row_nos = np.arange(1, len(batch) + 1)
        record_nos = (
            pa.nulls(1, pa.int64())
            if batch_no is None
            else batch_no * _BATCH_ROWS + row_nos
        )
        columns = np.full(len(batch), well_formed), record_nos, *batch.columns
        return pa.record_batch(list(columns), ("well_formed", "record_no", *ATTRIBUTES))

    well_formed = _is_well_formed(chunks, on_element)
    if not (well_formed and pending_rows):
        yield add_parse_metadata(_build_attribute_batch([_NULL_ATTRIBUTES]), None)
        return
    for batch_no, compressed in enumerate(compressed_batches):
        yield add_parse_metadata(
            pa.ipc.open_stream(compressed).read_next_batch(), batch_no
        )
    yield add_parse_metadata(
        _build_attribute_batch(pending_rows), len(compressed_batches)
    )


def _parse_export_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def add_upload_metadata(
        uploads: pa.RecordBatch, pending: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, parts = zip(*pending)
        metadata = uploads.select(_UPLOAD_COLUMNS).take(
            np.repeat(row_indices, [*map(len, parts)])
        )
        return pa.record_batch(
            [*metadata, *pa.concat_batches(parts)], _ELEMENT_SCHEMA.names
        )

    for batch in batches:
        pending, n_pending_rows = [], 0
        for row_index, text in enumerate(batch["export_xml"]):
            for elements in _read_elements(_iter_chunks(text)):
                pending.append((row_index, elements))
                n_pending_rows += len(elements)
                if n_pending_rows >= _BATCH_ROWS:
                    yield add_upload_metadata(batch, pending)
                    pending, n_pending_rows = [], 0
        if pending:
            yield add_upload_metadata(batch, pending)


def _check_export_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [_is_well_formed(_iter_chunks(text)) for text in batch["export_xml"]]
        yield batch.select(_UPLOAD_COLUMNS).append_column(
            "well_formed", pa.array(results, pa.bool_())
        )


def check_exports(exports: DataFrame) -> DataFrame:
    """Return each upload's metadata and a ``well_formed`` flag, without the XML text."""
    uploads = exports.select(*_UPLOAD_COLUMNS, "export_xml")
    return uploads.mapInArrow(
        _check_export_batches, _ELEMENT_SCHEMA[: len(_UPLOAD_COLUMNS) + 1]
    )


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse a batch or streaming DataFrame of uploads into records; see ``normalize_records``."""
    return normalize_records(
        exports.select(*_UPLOAD_COLUMNS, "export_xml").mapInArrow(
            _parse_export_batches, _ELEMENT_SCHEMA
        )
    )


class HealthXmlSource(UploadSource):
    """The ``health_xml`` data source, which reads Record attributes from ``.xml`` files as strings.

    A file without Records yields one placeholder row. ``path`` is set only on those rows.
    """

    suffix, separator = ".xml", ">"

    @classmethod
    def name(cls) -> str:
        return "health_xml"

    def schema(self) -> StructType:
        return extend(_ELEMENT_SCHEMA, path=STRING)

    def unpack(
        self, upload: Upload, chunks: Iterator[bytes]
    ) -> Iterator[pa.RecordBatch]:
        received_at = pa.scalar(upload.received_at, pa.timestamp("us", "UTC"))
        for elements in _read_elements(chunks):
            path = pa.scalar(
                upload.path if elements["record_no"].null_count else None, pa.string()
            )
            metadata = upload.upload_id, upload.subject_id, received_at, path
            *upload_cols, paths = (
                pa.repeat(value, len(elements)) for value in metadata
            )
            yield pa.record_batch(
                [*upload_cols, *elements, paths], [*_ELEMENT_SCHEMA.names, "path"]
            )


def read_health_xml(
    spark: SparkSession, path: str, subject_id: int | None = None
) -> DataFrame:
    """Parse the ``.xml`` files under ``path`` as in ``parse_exports``; see ``describe_upload``.

    Each file is streamed once, so multi-gigabyte exports are supported. The placeholder row for a
    file that is malformed or has no Records also includes its ``path``.
    """
    paths = resolve_upload_paths(spark, path, "XML exports")
    elements = read_uploads(spark, HealthXmlSource, paths, subject_id=subject_id)
    return normalize_records(elements, carry=["path"])


def normalize_records(elements: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Convert Record attributes to typed columns and assign each row a ``status``.

    A Record is ``valid`` if it has a type and two valid dates; otherwise its status is ``no_type``
    or ``bad_date``. An export without Records gets one row, ``no_records`` or ``ill_formed``,
    so that every upload is accounted for. ``record_no`` increases in document order.
    """
    empty_to_null = {name: F.expr(f"nullif({name}, '')") for name in ATTRIBUTES}
    timestamps = F.struct(
        parse_offset_time("startDate").alias("start"),
        parse_offset_time("endDate").alias("end"),
    )
    status = F.expr(f"""CASE WHEN NOT well_formed THEN '{ILL_FORMED}'
                 WHEN record_no IS NULL THEN '{NO_RECORDS}'
                 WHEN type IS NULL THEN '{NO_TYPE}'
                 WHEN times.start IS NULL OR times.end IS NULL THEN '{BAD_DATE}'
                 ELSE '{VALID}' END""")
    columns = {
        "status": status,
        "record_type": "type",
        "timestamp_start": "times.start",
        "timestamp_end": "times.end",
        "duration_sec": F.expr("times.end - times.start"),
        "value": "value",
        "value_num": coerce_numeric("value"),
        "unit": "unit",
        "source": "sourceName",
        "device": "device",
    }
    parsed = elements.withColumn("times", evaluate_once(timestamps)).withColumns(
        empty_to_null
    )
    return parsed.select(*_UPLOAD_COLUMNS, "record_no", *alias_columns(columns), *carry)


def valid_records(records: DataFrame) -> DataFrame:
    """Filter to valid records and drop the ``status`` column."""
    return records.where(F.col("status") == VALID).drop("status")
