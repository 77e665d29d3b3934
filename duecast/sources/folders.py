"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class Folder:
    """A folder on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of a child entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a child entry exists."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def touch(self, name: str) -> None:
        """Create an empty marker file and any missing parent folders."""
        self._files.createNewFile(self._hadoop_path(self.child(name)))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        matches = self._files.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in matches or ())
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def new_subfolder(self, prefix: str) -> "OwnedFolder":
        """Return a uniquely named subfolder."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        return OwnedFolder(
            name, self.child(name), self._files, self._hadoop_path(self.child(name))
        )


class OwnedFolder:
    """A uniquely named folder owned by the current run. Only these folders are ever deleted."""

    def __init__(self, name: str, path: str, file_system, hadoop_path):
        self.name = name
        self.path = path
        self._files = file_system
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        self._files.mkdirs(self._hadoop_path)
        self._files.deleteOnExit(self._hadoop_path)
