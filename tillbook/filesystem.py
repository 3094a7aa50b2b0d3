"""Directory listing and marker file utilities built on the Hadoop FileSystem API."""

import re
import uuid
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the format used by ``DataFrame.inputFiles``."""
        return self._fs.makeQualified(self._at()).toUri().toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory itself, or ``name`` inside it, exists."""
        return self._fs.exists(self._at(name))

    def is_read_by(self, df: DataFrame) -> bool:
        """Return whether any of the DataFrame's input files is under this directory."""
        listing = input_files(df).addString(
            self._jvm.scala.collection.mutable.StringBuilder(), "\n", "/\n", "/"
        )
        return listing.underlying().indexOf(f"\n{self.uri}/") >= 0

    def count(self, pattern: str) -> int:
        """Count the directory entries matching a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """List entry names matching a glob pattern. Intended for small listings: each entry needs JVM calls."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob pattern, keyed by name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._matches(pattern)
        }

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []

    def read_marker(self, name: str) -> str | None:
        """Return the text of a small marker file, or None if it does not exist."""
        if not self.exists(name):
            return None
        try:
            with closing(self._fs.open(self._at(name))) as stream:
                return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError:
            # A concurrent job may have started overwriting the directory since the existence check.
            if self.exists(name):
                raise
            return None

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file."""
        _write(self._fs, self._at(name), content)

    def write_marker(self, name: str, text: str) -> None:
        """Atomically create or replace a small marker file."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}")
        if self._fs.getUri().getScheme() == "file":
            # Use the raw file system: a checksum sidecar could not be updated atomically with the marker.
            raw_fs = self._fs.getRawFileSystem()
            _write(raw_fs, temp_path, text.encode())
            if not raw_fs.rename(temp_path, self._at(name)):
                raise OSError(f"could not create {self.path}/{name}")
            return
        _write(self._fs, temp_path, text.encode())
        hadoop = self._jvm.org.apache.hadoop.fs
        rename_options = self._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(temp_path, self._at(name), rename_options)

    def create_until_exit(self) -> None:
        """Create the directory and register it for deletion on exit. Raise if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._at())
        self._fs.deleteOnExit(self._at())


def input_files(df: DataFrame):
    """Return the DataFrame's input file URIs as a JVM sequence, avoiding one Py4J call per file."""
    return df.sparkSession._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )


def _write(file_system, path, content: bytes) -> None:
    with closing(file_system.create(path)) as stream:
        stream.write(content)
