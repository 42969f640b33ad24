"""List, read and watch the drop folders where upstream systems land text files."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    get,
    lit,
    split,
    url_decode,
)

from officepulse.operators.joins import skew_aware_join
from officepulse.sources.byte_ranges import RANGE_BYTES, LargeFiles
from officepulse.sources.records import TextFiles
from officepulse.sources.schemas import NUMBER, TEXT, TIME, columns
from officepulse.sources.storage import (
    StoragePath,
    to_arrow_path,
    escape_glob,
    path_depth,
)
from officepulse.workspace import (
    limit_listing_parallelism,
    materialize_measured,
    scratch_folder,
)

LISTING_SCHEMA = columns(
    file_path=TEXT, stored_name=TEXT, size=NUMBER, modified_at=TIME
)

# By default, a file stream ignores files more than a week older than its newest file.
UNLIMITED_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Partition discovery would read a subfolder like "year=2021" instead of the folder's own files.
_NO_PARTITION_DISCOVERY = {"recursiveFileLookup": True}

# Matches the temporary names that tools give to incomplete uploads.
_IN_PROGRESS_PATTERN = r"(\A|/)[_.]|\._COPYING_\z"

# Longer encoded names are hashed and prefixed with a marker that percent-encoding never emits.
_MAX_STORED_NAME_LENGTH = 200
_DIGEST_MARKER = "+"


def is_direct_child(file_path: Column, folder: str) -> Column:
    """Check whether a relative path is directly under ``folder`` rather than in a subfolder."""
    return file_path.rlike(rf"\A\Q{folder}\E/[^/]*\z")


def is_upload_in_progress(stored_name: Column) -> Column:
    """Check whether a file name marks an incomplete upload, e.g. with a leading ``_``."""
    return stored_name.rlike(_IN_PROGRESS_PATTERN)


@dataclass(frozen=True)
class DropFolder:
    """Reader for a folder of files with arbitrary names and sizes.

    Attributes:
        prefix: Common prefix of every ``file_path``, such as ``exports/``.
        location: Storage path of the folder.
        entries: One row per file: ``file_path``, ``stored_name``, ``size`` and ``modified_at``.
        largest: Size of the largest file, in bytes.
        with_subfolders: Whether files in subfolders are included.
        encoded_names: Whether stored names are percent-encoded.
        digest_names: Whether any stored name is hashed and must be resolved through the listing.
        whole_file_bytes: Size threshold above which a file is split across multiple tasks.
        range_bytes: Number of bytes of a large file that a task holds at a time.
    """

    prefix: str
    location: str
    entries: DataFrame
    largest: int
    with_subfolders: bool = False
    encoded_names: bool = False
    digest_names: bool = False
    whole_file_bytes: int = 32 * 2**20
    range_bytes: int = RANGE_BYTES

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        name: str = "",
        with_subfolders: bool = False,
    ) -> DropFolder:
        """Open the existing folder ``name`` under ``root``, or ``root`` if no name is given."""
        folder = StoragePath(spark.sparkContext, root) / name
        prefix = name and f"{name}/"
        files_df = folder.files(spark, with_subfolders).select(
            concat(lit(prefix), "name"), "*"
        )
        entries_df, metrics = materialize_measured(
            files_df.toDF(*LISTING_SCHEMA.names), largest=F.max("size")
        )
        return cls(
            prefix, str(folder), entries_df, metrics["largest"] or 0, with_subfolders
        )

    @classmethod
    def unpack(
        cls, landing_df: DataFrame, name: str = "", with_subfolders: bool = False
    ) -> DropFolder:
        """Write the files in ``landing_df``, or those under ``name``, to shared scratch space."""
        folder = scratch_folder(landing_df.sparkSession, "landing")
        prefix = name and f"{name}/"
        files_df = landing_df.filter(col("file_path").startswith(prefix))
        written_df = files_df.mapInArrow(
            _make_file_writer(folder, prefix), LISTING_SCHEMA
        )
        entries_df, metrics = materialize_measured(
            (
                written_df
                if with_subfolders
                else written_df.filter(~col("stored_name").contains("/"))
            ),
            largest=F.max("size"),
            digests=count_if(col("stored_name").contains(_DIGEST_MARKER)),
        )
        name_flags = {"encoded_names": True, "digest_names": bool(metrics["digests"])}
        return cls(
            prefix,
            folder,
            entries_df,
            metrics["largest"] or 0,
            with_subfolders,
            **name_flags,
        )

    @property
    def listing(self) -> DataFrame:
        """The file listing, excluding in-progress uploads."""
        return self.entries.filter(~is_upload_in_progress(col("stored_name")))

    def read(self) -> TextFiles:
        """Read every file in the listing."""
        return self._read([self.location] if self.largest else [])

    def read_only(self, files: Sequence[Row]) -> TextFiles:
        """Read the given files from the listing without opening any others."""
        small_files = {file for file in files if 0 < file.size <= self.whole_file_bytes}
        is_empty_or_large = col("file_path").isin(
            [file.file_path for file in files if file not in small_files]
        )
        max_size = max((file.size for file in files), default=0)
        subset = replace(
            self, entries=self.entries.filter(is_empty_or_large), largest=max_size
        )
        with limit_listing_parallelism(self.entries.sparkSession):
            return subset._read(
                sorted(f"{self.location}/{file.stored_name}" for file in small_files)
            )

    def _read(self, paths: Sequence[str]) -> TextFiles:
        """Read the small files at ``paths``, plus the empty and large files in the listing."""
        spark = self.entries.sparkSession
        patterns = [escape_glob(path) for path in paths]
        is_listed = _is_listed(self.location, self.with_subfolders)
        is_small = col("_metadata.file_size") <= self.whole_file_bytes
        binary_df = spark.read.load(
            patterns, "binaryFile", _BINARY_FILE_SCHEMA, **_NO_PARTITION_DISCOVERY
        )
        # Spark's file sources skip empty files, but audits must report them.
        empty_files_df = self.listing.filter(col("size") == 0).select(
            "file_path", lit("")
        )
        whole_files_df = self._by_path(binary_df.filter(is_listed & is_small)).union(
            empty_files_df
        )
        if self.largest <= self.whole_file_bytes:
            return TextFiles(whole_files_df)
        large_files_df = self.listing.filter(col("size") > self.whole_file_bytes)
        return TextFiles(
            whole_files_df, LargeFiles(large_files_df, self.location, self.range_bytes)
        )

    def _by_path(self, binary_df: DataFrame) -> DataFrame:
        """Convert a binary file scan to ``file_path`` and ``file_text`` columns."""
        stored_name = _stored_name(self.location)
        name = url_decode(stored_name) if self.encoded_names else stored_name
        file_path = concat(lit(self.prefix), name).alias("file_path")
        text = col("content").cast("string").alias("file_text")
        if not self.digest_names:
            return binary_df.select(file_path, text)
        files_df = binary_df.select(file_path, text, stored_name.alias("stored_name"))
        digests_df = self.entries.filter(col("stored_name").contains(_DIGEST_MARKER))
        path_lookup_df = digests_df.select(
            "stored_name", col("file_path").alias("long_path")
        )
        return (
            skew_aware_join(files_df, path_lookup_df, "stored_name", "left")
            .withColumn("file_path", coalesce("long_path", "file_path"))
            .drop("stored_name", "long_path")
        )


def watch_folder(
    spark: SparkSession, root: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``file_path`` of each file arriving in a folder, without opening the files.

    An empty file still triggers a micro-batch, but produces no row.
    """
    location = str(StoragePath(spark.sparkContext, root) / name)
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    binary_df = reader.load(
        location, "binaryFile", _BINARY_FILE_SCHEMA, **_NO_PARTITION_DISCOVERY
    )
    file_path = concat(lit(f"{name}/"), _stored_name(location)).alias("file_path")
    return binary_df.filter(_is_listed(location)).select(file_path)


def _is_listed(location: str, with_subfolders: bool = False) -> Column:
    """Build a filter for the folder's completed uploads. It is applied before any file is read."""
    is_complete = ~is_upload_in_progress(_relative_url(location))
    return (
        is_complete
        if with_subfolders
        else is_complete & ~_relative_url(location).contains("/")
    )


def _relative_url(location: str) -> Column:
    depth = path_depth(location)
    return get(split("_metadata.file_path", "/+", depth + 1), depth)


def _stored_name(location: str) -> Column:
    """Decode a file's relative URL, preserving ``+``, which is literal in Spark's file URLs."""
    return url_decode(F.replace(_relative_url(location), lit("+"), lit("%2B")))


def _make_file_writer(
    folder: str, prefix: str
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that writes files and yields their listing.

    Each file is written atomically, so task retries are safe.
    """
    target_uri = to_arrow_path(folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def encode_segment(segment: str) -> str:
            # Prevent path traversal and names that are empty, too long or hidden from Spark.
            encoded = quote(segment, safe=" ()").replace("_", "%5F")
            if not 0 < len(encoded) <= _MAX_STORED_NAME_LENGTH:
                return _DIGEST_MARKER + sha256(segment.encode()).hexdigest()
            return "%2E" + encoded[1:] if encoded.startswith(".") else encoded

        fs, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            names, sizes = [], []
            for path, text in zip(batch["file_path"], batch["file_text"]):
                names.append(
                    "/".join(
                        map(
                            encode_segment, path.as_py().removeprefix(prefix).split("/")
                        )
                    )
                )
                target_path = f"{root}/{names[-1]}"
                temp_path = f"{root}/_{uuid.uuid4().hex}"
                fs.create_dir(target_path.rpartition("/")[0])
                with fs.open_output_stream(temp_path) as stream:
                    sizes.append(stream.write(text.as_buffer()))
                fs.move(temp_path, target_path)
            yield pa.record_batch(
                {
                    "file_path": batch["file_path"],
                    "stored_name": pa.array(names, batch["file_path"].type),
                    "size": pa.array(sizes, pa.int64()),
                    "modified_at": batch["modified_at"],
                }
            )

    return write_files
