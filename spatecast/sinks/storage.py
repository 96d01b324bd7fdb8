"""Shared directories that executors access directly.

Spark accesses storage through Hadoop, while Python tasks use PyArrow. The PyArrow filesystem is built from the
Hadoop configuration, and both are verified to resolve to the same location before any work depends on it.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.sql import SparkSession

from spatecast.runtime import hadoop_path, is_local

# Maps PyArrow S3 options to the equivalent Hadoop settings under ``fs.s3a.``.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


class FolderUnreachable(OSError):
    """Raised when executors cannot open a directory that Spark can access at the same path."""


@dataclass(frozen=True)
class SharedFolder:
    """A serializable directory handle that can be passed to tasks."""

    storage: fs.FileSystem
    path: str

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self.storage.open_input_file(f"{self.path}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield a temporary file and rename it to ``name`` on success, so readers never see a partial write."""
        temp_path = f"{self.path}/.{uuid.uuid4().hex}.draft"
        file = self.storage.open_output_stream(temp_path, buffer_size=2**16)
        try:
            with file:
                yield file
        except BaseException:
            self.storage.delete_file(temp_path)
            raise
        self.storage.move(temp_path, f"{self.path}/{name}")


def folder_from_settings(uri: str, hadoop_conf: Mapping[str, str]) -> SharedFolder:
    """Build a handle for a qualified Hadoop path. Schemes without a PyArrow client fall back to the Hadoop client."""
    scheme, authority, *_ = urlsplit(uri)
    path = uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    if scheme == "file":
        return SharedFolder(fs.LocalFileSystem(), path)
    if scheme in ("s3", "s3a"):
        options = {
            option: hadoop_conf.get(f"fs.s3a.bucket.{authority}.{name}")
            or hadoop_conf.get(f"fs.s3a.{name}")
            or None
            for option, name in _S3_OPTIONS.items()
        }
        return SharedFolder(fs.S3FileSystem(**options), authority + path)
    if scheme == "gs":
        return SharedFolder(fs.GcsFileSystem(), authority + path)
    return SharedFolder(
        fs.HadoopFileSystem(f"{scheme}://{authority}", 0, extra_conf=dict(hadoop_conf)),
        path,
    )


def _storage_settings(spark: SparkSession) -> dict[str, str]:
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return {
        prefix + name: value
        for prefix in ("fs.", "dfs.")
        for name, value in conf.getPropsWithPrefix(prefix).items()
    }


def _check_executor_access(spark: SparkSession, uri: str, folder: SharedFolder) -> None:
    """Write a probe file through Hadoop and open it from one task per core."""
    name = f".{uuid.uuid4().hex}.probe"
    hadoop_fs, probe_path = hadoop_path(spark, f"{uri}/{name}")

    def open_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder.open(name).close()
        yield from batches

    hadoop_fs.create(probe_path, False).close()
    try:
        num_cores = spark.sparkContext.defaultParallelism
        spark.range(num_cores, numPartitions=num_cores).mapInArrow(
            open_probe, "id bigint"
        ).collect()
    finally:
        hadoop_fs.delete(probe_path, False)


def readable_folder(spark: SparkSession, path: str) -> SharedFolder:
    """Return a handle to an existing directory for read-only use. No probe file is written."""
    uri = hadoop_path(spark, path)[1].toString()
    return folder_from_settings(
        uri, {} if uri.startswith("file:") else _storage_settings(spark)
    )


def shared_folder(spark: SparkSession, path: str) -> SharedFolder:
    """Create the directory ``path`` if needed, and raise ``FolderUnreachable`` if executors cannot access it."""
    hadoop_fs, qualified_path = hadoop_path(spark, path)
    hadoop_fs.mkdirs(qualified_path)
    uri = qualified_path.toString()
    try:
        folder = readable_folder(spark, uri)
        if not (uri.startswith("file:") and is_local(spark)):
            _check_executor_access(spark, uri, folder)
    except (OSError, PythonException) as error:
        raise FolderUnreachable(
            f"Tasks cannot open {uri}. Choose a folder that all executors share."
        ) from error
    return folder
