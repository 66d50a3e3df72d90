"""Binary file I/O for Spark tasks on any filesystem that Arrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tickloom.sources.files import Files


def create_output_folder(spark: SparkSession, output_dir: str) -> str:
    """Create an output directory, which must be new or empty, and return its URI for tasks."""
    fs = Files(spark, output_dir)
    if fs.find(output_dir, "*"):
        raise FileExistsError(f"{output_dir} is not empty")
    fs.make_folder(output_dir)
    return fs.uri(output_dir)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `uri` on success.

    A failed task leaves no visible partial file, and a retry overwrites any completed one.
    """
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
