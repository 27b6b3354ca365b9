"""Binary files in the folder that all executors share, and how tasks write and read them.

Tasks reach the folder through ``pyarrow.fs``, so it may be a local path, or
lie in HDFS or an object store. A task that is repeated writes new files; only
files that its returned rows name are ever read.
"""

from __future__ import annotations

import ctypes
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.session import fresh_dir

#: Ranges of a file closer together than this are fetched in one read, up to the given size.
GAP_BYTES, READ_BYTES = 64 * 1024, 8 * 1024 * 1024


def ship(module: str) -> None:
    """Sends the functions of a module to the executors with each job, so they need no copy of it."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def hold_batches(spark: SparkSession, rows: int = 500) -> None:
    """Lowers the session's rows per Arrow batch, whose default of 10,000 is too many for rows with long texts."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(key, min(int(spark.conf.get(key)), rows))


@contextmanager
def few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """Keeps what is done to the session's rows per Arrow batch within a block. The block must run its jobs itself."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def free_memory() -> None:
    """Gives memory that is no longer used back to the system. Spark keeps Python workers, and what they
    hold, for later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim is not None:
        trim(0)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps don't repeat its work."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """The address of a new shared folder for one run."""
    return fresh_dir(spark, name)


def _system(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it. Hadoop has names of its own for S3."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))


def by_place(index: DataFrame, task_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """The records of an index (file, offset, length) in the order of their places, dealt to tasks by their bytes
    and not by the size of the index."""
    size = index.agg(F.sum("length")).first()[0] or 0
    return index.repartitionByRange(-(-size // task_bytes) or 1, "file", "offset").sortWithinPartitions("file", "offset")


def create(folder: str, suffix: str):
    """Opens a new file of a name of its own in ``folder``; returns its address and the open file."""
    system, path = _system(folder)
    system.create_dir(path)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def read_ranges(address: str, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
    """The bytes of each (offset, length), in the order given, which must be by offset.

    Neighbouring ranges come with one read, so a full scan reads the file in
    large pieces and a selection reads little more than it needs.
    """
    system, path = _system(address)
    with system.open_input_file(path) as file:
        i = 0
        while i < len(ranges):
            start, end, j = ranges[i][0], sum(ranges[i]), i + 1
            while j < len(ranges) and ranges[j][0] - end <= GAP_BYTES and sum(ranges[j]) - start <= READ_BYTES:
                end, j = max(end, sum(ranges[j])), j + 1
            data = file.read_at(end - start, start)
            for offset, length in ranges[i:j]:
                yield data[offset - start:offset - start + length]
            i = j


ship(__name__)
