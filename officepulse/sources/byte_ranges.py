"""Read large text files in parallel by splitting them into byte ranges.

Spark's text source infers the compression codec from the file extension, so an uncompressed file
fails if named ``.gz`` and reads as empty if named ``.bz2``. This reader uses the raw bytes instead.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator
from io import BufferedReader
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from officepulse.sources.storage import to_arrow_path
from officepulse.workspace import repartition_for_explode

RANGE_BYTES = 2**20


class LargeFiles(NamedTuple):
    """Files in a ``folder``, listed by ``file_path``, ``stored_name`` and ``size``."""

    listing: DataFrame
    folder: str
    range_bytes: int = RANGE_BYTES

    def chunks(self, skip_lines: int = 0) -> DataFrame:
        """Return each range's ``file_path``, ``offset`` and ``text`` (the lines that start in it).

        Skips each file's byte order mark and first ``skip_lines`` lines, regardless of length, and
        strips each chunk's trailing line feed. Every file yields at least one chunk. The read fails
        if a file's size has changed since it was listed.
        """
        folder_uri = to_arrow_path(self.folder)
        range_bytes = self.range_bytes

        def open_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[dict, BufferedReader]]:
            filesystem, root = FileSystem.from_uri(folder_uri)
            for file in (row for batch in batches for row in batch.to_pylist()):
                path = f"{root}/{file['stored_name']}"
                with BufferedReader(filesystem.open_input_file(path)) as reader:
                    if reader.raw.size() != file["size"]:
                        raise OSError(
                            f"{file['file_path']} has changed since it was listed"
                        )
                    yield file, reader

        def to_record_batch(row: dict[str, Any]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([row])

        def find_body_offsets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file, reader in open_files(batches):
                if reader.read(len(BOM_UTF8)) != BOM_UTF8:
                    reader.seek(0)
                for _ in range(skip_lines):
                    reader.readline()
                yield to_record_batch({**file, "body": reader.tell()})

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file, reader in open_files(batches):
                offset = file["offset"]
                is_first = file["offset"] == file["body"]
                reader.seek(offset if is_first else offset - 1)
                if is_first or reader.readline(range_bytes).endswith(b"\n"):
                    text = (
                        reader.read(offset + range_bytes - 1 - reader.tell())
                        + reader.readline()
                    )
                    if is_first or text:
                        chunk_key = {"file_path": file["file_path"], "offset": offset}
                        yield to_record_batch(
                            {**chunk_key, "text": text.removesuffix(b"\n")}
                        )

        files = self.listing.select("file_path", "stored_name", "size")
        body_offsets = repartition_for_explode(files).mapInArrow(
            find_body_offsets, f"{files.schema.toDDL()}, body long"
        )
        range_offsets = sequence(
            "body", greatest("body", col("size") - 1), lit(range_bytes)
        )
        ranges = repartition_for_explode(
            body_offsets.withColumn("offset", explode(range_offsets))
        )
        return ranges.mapInArrow(
            read_ranges, "file_path string, offset long, text binary"
        )
