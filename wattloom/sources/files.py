"""File utilities that work on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop FileSystem API that uses the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._temporary_folders: list[str] = []

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. Return [] if the directory is missing."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def fingerprint(self, path: str) -> list[int]:
        """Return the file count, size in bytes and modification time, which suffice to detect a replaced input."""
        fs, hadoop_path = self._resolve(path)
        summary = fs.getContentSummary(hadoop_path)
        return [
            summary.getFileCount(),
            summary.getLength(),
            fs.getFileStatus(hadoop_path).getModificationTime(),
        ]

    def size(self, path: str) -> int:
        return self.fingerprint(path)[1]

    def publish(self, temp_path: str, path: str) -> None:
        """Commit `temp_path` to `path` with a single rename. An existing `path` is never overwritten."""
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        if not fs.rename(self._path_class(temp_path), hadoop_path):
            raise OSError(f"could not rename {temp_path} to {path}")

    def first_bytes(self, path: str, n_bytes: int) -> bytes:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def read_json(self, path: str):
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"{path} does not exist")
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content) -> None:
        self.concatenate(path, json.dumps(content, indent=1).encode())

    def concatenate(
        self, path: str, prefix: bytes, part_paths: Sequence[str] = ()
    ) -> None:
        """Atomically write a new file containing `prefix` followed by the contents of `part_paths`."""
        temp_path = make_temp_path(path)
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(prefix)
            for part_path in part_paths:
                with closing(fs.open(self._path_class(part_path))) as source:
                    source.transferTo(stream)
        finally:
            stream.close()
        self.publish(temp_path, path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory in `parent` that is deleted when the application exits."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        self._temporary_folders.append(path)
        return path

    def remove_temporary_folders(self) -> None:
        """Immediately delete the temporary directories created by this instance."""
        while self._temporary_folders:
            fs, hadoop_path = self._resolve(self._temporary_folders.pop())
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def make_temp_path(path: str) -> str:
    """Return a unique path, in a hidden directory next to `path`, to write to before publishing."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/_drafts/{name}-{uuid.uuid4().hex}"
