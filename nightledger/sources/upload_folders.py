"""Read uploads stored as files rather than table rows: ``<prefix>/<subject_id>/<file>``.

A file may be named ``<name>@<arrival>@<id>.<suffix>``, with an ISO timestamp such as
``20240601T120000Z``. Otherwise, its arrival time is its modification time and its id is a hash of
its path. Names starting with a dot or an underscore are skipped, as in Spark's built-in readers.

Each upload format has a Spark data source that reads every file in a single pass within one task.
Small files are packed into shared tasks.
"""

import hashlib
import json
import re
from abc import abstractmethod
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from nightledger.session import read_with_settings
from nightledger.sources.location import Location, path_of_uri, without_globs
from nightledger.sources.tables import file_stream_options

# Chunks start small, for parsers that only need the start of a file, and double up to the limit.
FIRST_CHUNK_BYTES = 4 << 10
CHUNK_BYTES = 1 << 20

TASK_BYTES = 128 << 20
FILE_OPEN_COST_BYTES = 64 << 10
_BATCH_BYTES = 4 << 20

# Schema of Spark's binaryFile data source.
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "256g",
    "spark.sql.files.openCostInBytes": "256g",
}


class Upload(NamedTuple):
    """Upload metadata derived from a file path. ``name`` is percent-decoded."""

    upload_id: int
    subject_id: int
    received_at: datetime | None
    name: str
    path: str


def describe_upload(
    path: str, modified_at: datetime | None, subject_id: int | None
) -> Upload:
    """Parse upload metadata from ``path``, raising ``ValueError`` if there is no subject id.

    The subject id comes from the parent folder name (``42`` or ``subject_id=42``), unless
    ``subject_id`` is given to assign all files to one subject.
    """
    *_, folder, filename = path.split("/")
    if subject_id is None:
        if not (subject_match := re.fullmatch(r"(?:subject_id=)?(-?[0-9]+)", folder)):
            raise ValueError(f"{path} is not in a folder named by a subject id")
        subject_id = int(subject_match[1])
    stem = filename.rpartition(".")[0]
    try:
        name, raw_timestamp, raw_id = stem.split("@")
        received_at, upload_id = datetime.fromisoformat(raw_timestamp), int(raw_id)
    except ValueError:
        digest = hashlib.blake2b(path.encode(), digest_size=8).digest()
        name, received_at, upload_id = (
            stem,
            modified_at,
            int.from_bytes(digest, signed=True),
        )
    if received_at and not received_at.tzinfo:
        received_at = received_at.replace(tzinfo=UTC)
    return Upload(upload_id, subject_id, received_at, unquote(name), path)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and a path within it."""
    root_uri, subpath = re.fullmatch(r"(?s)([\w+.-]+:(?://[^/]*)?)(.*)", path).groups()
    if root_uri.startswith("file:"):
        return fs.LocalFileSystem(), subpath
    filesystem, base_path = fs.FileSystem.from_uri(f"{root_uri}/")
    return filesystem, base_path.rstrip("/") + subpath


class UploadSource(DataSource):
    """Base data source for files ending in ``suffix`` under the paths passed to ``load``.

    Supported options are ``subject_id`` (see ``describe_upload``) and ``tasks``, the target task
    count for small inputs. Paths must include a file system scheme, as in ``file:/uploads``.
    """

    suffix: str

    # A byte that occurs frequently throughout files of this format.
    separator: str

    @abstractmethod
    def unpack(
        self, upload: Upload, chunks: Iterator[bytes]
    ) -> Iterator[pa.RecordBatch]:
        """Parse one file into record batches. Chunks are read lazily."""

    def describe(self, path: str, modified_at: datetime | None) -> Upload:
        """Call ``describe_upload`` with this source's ``subject_id`` option."""
        subject_id = self.options.get("subject_id")
        return describe_upload(
            path, modified_at, None if subject_id is None else int(subject_id)
        )

    def reader(self, schema: object) -> DataSourceReader:
        return _UploadReader(self)


class _UploadReader(DataSourceReader):
    def __init__(self, source: UploadSource) -> None:
        self._source = source

    def partitions(self) -> list[InputPartition]:
        files = sorted(self._list_files(), key=itemgetter(0), reverse=True)
        total_bytes = sum(size + FILE_OPEN_COST_BYTES for size, _ in files)
        target_bytes = min(
            TASK_BYTES, total_bytes // int(self._source.options.get("tasks", 1))
        )
        tasks, remaining_bytes = [], 0
        for size, upload in files:
            if remaining_bytes <= 0:
                tasks.append([])
                remaining_bytes = target_bytes
            tasks[-1].append(upload)
            remaining_bytes -= size + FILE_OPEN_COST_BYTES
        return [InputPartition(uploads) for uploads in tasks or [[]]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        parse = self._source.unpack
        return _coalesce_batches(
            batch
            for upload in partition.value
            for batch in parse(upload, _read_file_chunks(upload.path))
        )

    def _list_files(self) -> Iterator[tuple[int, Upload]]:
        options = self._source.options
        for path in (
            json.loads(options["paths"]) if "paths" in options else [options["path"]]
        ):
            filesystem, base_path = resolve_arrow_path(path := path.rstrip("/"))
            entries = [filesystem.get_file_info(base_path)]
            if not entries[0].is_file:
                entries = filesystem.get_file_info(
                    fs.FileSelector(base_path, recursive=True)
                )
            for entry in entries:
                relative_path = entry.path[len(base_path) :]
                is_matching_file = entry.is_file and entry.path.endswith(
                    self._source.suffix
                )
                if is_matching_file and not re.search("/[._]", relative_path):
                    yield entry.size, self._source.describe(
                        path + relative_path, entry.mtime
                    )


def _read_file_chunks(path: str) -> Iterator[bytes]:
    filesystem, fs_path = resolve_arrow_path(path)
    with filesystem.open_input_stream(fs_path, compression=None) as stream:
        chunk_size = FIRST_CHUNK_BYTES
        while chunk := stream.read(chunk_size):
            yield chunk
            chunk_size = min(2 * chunk_size, CHUNK_BYTES)


def _iter_content_chunks(content: pa.Buffer) -> Iterator[bytes]:
    return (
        bytes(content[offset : offset + CHUNK_BYTES])
        for offset in range(0, len(content), CHUNK_BYTES)
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def read_uploads(
    spark: SparkSession,
    source: type[UploadSource],
    paths: Sequence[str],
    **options: object,
) -> DataFrame:
    """Read one or more fully qualified ``paths`` on the same file system using ``source``.

    If only Hadoop can access the file system, Spark's text source feeds the files to the same
    parser instead. This fallback always reads each file in full.
    """
    options = _stringify_options(options)
    if not _is_within_reach(paths[0]):
        return _read_with_spark(spark, source(options), paths)
    register(spark, source)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return spark.read.load(list(paths), source.name(), tasks=num_tasks, **options)


def stream_uploads(
    spark: SparkSession,
    source: type[UploadSource],
    folder: str,
    files_per_batch: int | None = None,
    **options: object,
) -> DataFrame:
    """Stream the files under ``folder``, parsing each one once with ``source``.

    Spark's file stream discovers and tracks the files but passes on only their paths, so file size
    is unlimited. If only Hadoop can access the file system, it passes on their content, which is
    limited to 2 GB per file. Files must appear atomically, for example through a rename that
    removes a leading dot. Empty files produce no rows.
    """
    unused_columns = (
        ("length", "content") if is_arrow_readable(spark, folder) else ("length",)
    )
    reader = spark.readStream.options(
        recursiveFileLookup=True, pathGlobFilter=f"*{source.suffix}"
    )
    files_df = reader.load(
        folder,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        **file_stream_options(files_per_batch),
    )
    return parse_uploads(files_df.drop(*unused_columns), source, **options)


def parse_uploads(
    files_df: DataFrame, source: type[UploadSource], **options: object
) -> DataFrame:
    """Parse files with ``source``, given rows of path, modification time and optional content."""
    parser = source(_stringify_options(options))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, modified_at, *content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            upload = parser.describe(path.as_py(), modified_at.as_py())
            chunks = (
                _iter_content_chunks(content[0].as_buffer())
                if content
                else _read_file_chunks(upload.path)
            )
            yield from parser.unpack(upload, chunks)

    return files_df.mapInArrow(
        lambda batches: _coalesce_batches(parse_batches(batches)), parser.schema()
    )


def _stringify_options(options: dict[str, object]) -> dict[str, str]:
    return {name: str(value) for name, value in options.items() if value is not None}


@cache
def register(spark: SparkSession, source: type[UploadSource]) -> None:
    """Register ``source`` with the session under its format name."""
    spark.dataSource.register(source)


def resolve_upload_paths(spark: SparkSession, path: str, what: str) -> list[str]:
    """Expand a path or glob into fully qualified paths, requiring at least one match."""
    return Location(spark, Location(spark, path).require(what)).matches()


def is_arrow_readable(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow can read the uploads in ``folder`` directly. The folder must exist."""
    return _is_within_reach(resolve_upload_paths(spark, folder, "uploads")[0])


def _is_within_reach(path: str) -> bool:
    try:
        filesystem, fs_path = resolve_arrow_path(path)
        return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def _read_with_spark(
    spark: SparkSession, source: UploadSource, paths: Sequence[str]
) -> DataFrame:
    separator = source.separator.encode()

    def read_segments(session: SparkSession) -> DataFrame:
        reader = session.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"*{source.suffix}"
        )
        return reader.text(
            [*map(without_globs, paths)], lineSep=source.separator
        ).selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_modification_time AS modified",
            "_metadata.file_size AS size",
            "binary(value) AS piece",
        )

    def concat_segments_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, bytes]]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["uri"]).run_ends.to_pylist()
            for start, end in pairwise([0, *run_ends]):
                file_key = tuple(
                    batch[name][start].as_py() for name in ("uri", "modified", "size")
                )
                yield file_key, separator.join(batch["piece"][start:end].to_pylist())

    def restore_separators(
        file_chunks: Iterable[tuple[tuple, bytes]], remaining_bytes: int
    ) -> Iterator[bytes]:
        for index, (_, chunk) in enumerate(file_chunks):
            yield (chunk := separator + chunk if index else chunk)
            remaining_bytes -= len(chunk)
        # The text reader strips the byte-order mark and trailing separator, if present.
        if remaining_bytes % len(BOM_UTF8):
            yield separator

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (uri, modified_at, size), file_chunks in groupby(
            concat_segments_by_file(batches), itemgetter(0)
        ):
            upload = source.describe(path_of_uri(uri), modified_at)
            yield from source.unpack(upload, restore_separators(file_chunks, size))

    segments_df = read_with_settings(spark, ONE_TASK_PER_FILE, read_segments)
    # Empty and BOM-only files yield no segments, so add placeholder rows to account for them.
    segments_df = segments_df.where(f"size > {len(BOM_UTF8)}")
    placeholder_rows = [
        (uri, None, 0, b"") for uri in _find_empty_files(spark, source.suffix, paths)
    ]
    all_segments_df = segments_df.union(
        spark.createDataFrame(placeholder_rows, segments_df.schema.toNullable())
    )
    return all_segments_df.mapInArrow(parse_batches, source.schema())


def _find_empty_files(
    spark: SparkSession, suffix: str, paths: Sequence[str]
) -> list[str]:
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
    files_df = reader.load([*map(without_globs, paths)], "binaryFile")
    non_empty_df = files_df.where(f"length > {len(BOM_UTF8)}").select(
        "_metadata.file_path"
    )
    non_empty_paths = {path_of_uri(uri) for (uri,) in non_empty_df.collect()}
    return [
        uri for uri in files_df.inputFiles() if path_of_uri(uri) not in non_empty_paths
    ]
