"""Responses stored one per file: `<resource>/league_key=<key>/week=<n>/<response id>.xml`.

A partition directory is omitted when its value is null, and league keys are percent-encoded.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import islice
from math import ceil

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.defaults import STATUS_OK
from scorebook.functions.xml import strip_leading_whitespace, parse_document
from scorebook.operators.responses import is_bad_request, validate_bodies
from scorebook.sources.folders import Location, staged
from scorebook.sources.schemas import RESOURCES
from scorebook.sources.written import WrittenTable

_RESPONSE_PATH_PATTERN = (
    rf"/({'|'.join(RESOURCES)})(/league_key=[^/]*)?(?:/week=(-?\d+))?/(-?\d+)\.xml\z"
)
_HIDDEN_PATH_PATTERN = re.compile(r"/(?:\.|_[^/=]*(?:/|\Z))")
_LISTING_SCHEMA = "path string, length bigint, modified bigint"
# File systems that Arrow can access with the same permissions as Spark.
_SCHEMES_FOR_TASKS = ("file:", "hdfs:")
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 4 << 20


def write_response_files(responses: DataFrame, root: Location) -> int:
    """Write the response body of each successful, valid request under `root`; return the count.

    Executors write each file atomically to a path derived only from its row, so writes are
    idempotent under task retries and duplicate rows in other tasks. Bodies are therefore written
    by the task that reads them, and only their ids are shuffled.
    """
    # URL encoding turns a space into `+` and leaves `*`, a glob wildcard in paths, unescaped.
    encoded_league = F.expr(
        "replace(replace(url_encode(league_key), '+', '%20'), '*', '%2A')"
    )
    folder = F.concat_ws(
        "/",
        "resource",
        F.concat(F.lit("league_key="), encoded_league),
        F.concat(F.lit("week="), "week"),
    )
    is_successful = (
        (F.col("status") == STATUS_OK) & (F.col("body") != "") & ~is_bad_request()
    )
    files = responses.where(is_successful).select(
        "response_id", folder.alias("folder"), F.col("body").cast("binary")
    )
    root.make_folder()
    written_ids = files.mapInArrow(
        partial(_write_files, root.uri()), "response_id bigint"
    )
    return written_ids.distinct().count()


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root_path = pyarrow.fs.FileSystem.from_uri(root_uri)
    for batch in batches:
        for folder in batch["folder"].unique().to_pylist():
            fs.create_dir(posixpath.join(root_path, folder))
        index_by_id = {
            response_id: index
            for index, response_id in enumerate(batch["response_id"].to_pylist())
        }
        for response_id, index in index_by_id.items():
            folder = posixpath.join(root_path, batch["folder"][index].as_py())
            temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}")
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(batch["body"][index].as_buffer())
            fs.move(temp_path, posixpath.join(folder, f"{response_id}.xml"))
        yield pa.record_batch({"response_id": pa.array(list(index_by_id), pa.int64())})


def read_response_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read one row per file in the saved-response schema, with size, digest and validation result.

    Request parameters come from the path, except a roster's team key, which is only in the body.
    The file's modification time is used as the fetch time. Files are read whole, so line breaks
    never split a document. Files that do not match the response path pattern are skipped.
    """
    reader = spark.read.format("binaryFile")
    files = reader.options(recursiveFileLookup="true", pathGlobFilter="*.xml").load(
        paths
    )
    return _parse_response_files(files)


def _parse_response_files(files: DataFrame) -> DataFrame:
    def extract_from_path(group: int) -> Column:
        return F.nullif(
            F.regexp_extract("path", _RESPONSE_PATH_PATTERN, group), F.lit("")
        )

    encoded_league = F.substr(extract_from_path(2), F.lit(len("/league_key=") + 1))
    body = F.col("content").cast("string")
    roster_xml = F.when(
        extract_from_path(1) == "roster", strip_leading_whitespace(body)
    )
    responses = files.where(F.col("path").rlike(_RESPONSE_PATH_PATTERN)).select(
        extract_from_path(4).try_cast("bigint").alias("response_id"),
        F.col("modificationTime").alias("fetched_at"),
        extract_from_path(1).alias("resource"),
        F.try_url_decode(F.replace(encoded_league, F.lit("+"), F.lit("%2B"))).alias(
            "league_key"
        ),
        extract_from_path(3).try_cast("int").alias("week"),
        parse_document(roster_xml, "team struct<team_key string>").team.team_key.alias(
            "team_key"
        ),
        F.lit(None).cast("string").alias("player_keys"),
        F.lit(STATUS_OK).alias("status"),
        body.alias("body"),
        F.col("length").alias("body_bytes"),
        F.sha2("content", 256).alias("body_sha256"),
        F.lit(None).cast("string").alias("verdict"),
    )
    return validate_bodies(responses)


class ResponseArchive(WrittenTable):
    """Response bodies compacted into Parquet files, partitioned by resource."""

    def pack(self, root: Location, leagues_at_once: int = 5000) -> "ResponseArchive":
        """Overwrite the archive with the response files under `root`.

        Tasks list the tree in chunks of up to `leagues_at_once` folders, then split the reads
        evenly. File systems they cannot access fall back to Spark's built-in reader. It is much
        slower on small files and holds the listing on the driver, so it reads leagues in batches.
        """
        target = self._new_folder("rows")

        def append(df: DataFrame) -> DataFrame:
            df.write.mode("append").partitionBy("resource").parquet(target.path)
            return df

        def append_batch(paths: list[str]) -> DataFrame:
            return append(
                read_response_files(root.spark, paths).hint("rebalance", "resource")
            )

        if _is_readable_from_executors(root):
            with staged(_list_xml_files(root, leagues_at_once)) as files:
                responses = append(_parse_response_files(_with_contents(files, root)))
        else:
            next_batch = partial(islice, _iter_league_entries(root), leagues_at_once)
            responses = append_batch(list(next_batch()))
            while batch_paths := list(next_batch()):
                append_batch(batch_paths)
        self._commit(responses, {"all": target.name}, self.parts, {})
        return self


def _is_readable_from_executors(root: Location) -> bool:
    if not root.uri().startswith(_SCHEMES_FOR_TASKS):
        return False
    try:
        pyarrow.fs.FileSystem.from_uri(root.uri())
    except (OSError, pa.ArrowException):
        return False
    return True


def _list_xml_files(root: Location, leagues_at_once: int) -> DataFrame:
    """List the XML files under `root` as `_LISTING_SCHEMA` rows.

    Hidden and empty files are skipped, matching Spark's behavior.
    """
    uri = root.uri()
    parallelism = root.spark.sparkContext.defaultParallelism

    def chunk_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = pyarrow.fs.FileSystem.from_uri(uri)
        for resource in (
            name for batch in batches for name in batch["resource"].to_pylist()
        ):
            selector = pyarrow.fs.FileSelector(
                posixpath.join(root_path, resource), allow_not_found=True
            )
            entries = [entry.path for entry in fs.get_file_info(selector)]
            num_chunks = max(
                ceil(len(entries) / leagues_at_once), min(len(entries), parallelism)
            )
            for chunk_index in range(num_chunks):
                yield pa.record_batch({"entries": [entries[chunk_index::num_chunks]]})

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = pyarrow.fs.FileSystem.from_uri(uri)
        for chunk in (chunk.as_py() for batch in batches for chunk in batch["entries"]):
            for entry in fs.get_file_info(chunk):
                selector = pyarrow.fs.FileSelector(entry.path, recursive=True)
                rows = [
                    {
                        "path": file.path,
                        "length": file.size,
                        "modified": file.mtime_ns // 10**6,
                    }
                    for file in (
                        [entry] if entry.is_file else fs.get_file_info(selector)
                    )
                    if file.is_file and file.size and file.path.endswith(".xml")
                    if not _HIDDEN_PATH_PATTERN.search(
                        file.path, len(root_path.rstrip("/"))
                    )
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    resources = root.spark.createDataFrame(pa.table({"resource": list(RESOURCES)}))
    chunks = resources.mapInArrow(chunk_entries, "entries array<string>")
    return chunks.repartition(parallelism).mapInArrow(list_files, _LISTING_SCHEMA)


def _with_contents(files: DataFrame, root: Location) -> DataFrame:
    """Read each listed file in full, producing the columns of Spark's `binaryFile` source."""
    uri = root.uri()
    parallelism = root.spark.sparkContext.defaultParallelism

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = pyarrow.fs.FileSystem.from_uri(uri)
        rows, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(row["path"]) as file:
                rows.append(row | {"content": file.read()})
            if (buffered_bytes := buffered_bytes + row["length"]) >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    min_partitions = ceil(
        (files.agg(F.sum("length")).first()[0] or 0) / _BYTES_PER_TASK
    )
    repartitioned_df = files.repartition(max(min_partitions, parallelism), "path")
    contents = repartitioned_df.mapInArrow(
        read_files, f"{_LISTING_SCHEMA}, content binary"
    )
    return contents.withColumn("modificationTime", F.timestamp_millis("modified"))


def _iter_league_entries(root: Location) -> Iterator[str]:
    """Yield the paths of each resource's league folders and of its files that have no league."""
    for folder in (root / resource for resource in RESOURCES):
        names = (name for name in folder.names() if not name.startswith((".", "_")))
        # Escape special characters because Spark treats paths as glob patterns.
        yield from (
            (folder / re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)).path for name in names
        )
