"""List directories and read or write small JSON files on any Hadoop-compatible file system."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Paths created by this process. Only these may be deleted.
_created: set[str] = set()


class Files:
    def __init__(self, spark: SparkSession) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def absolute(self, location: str) -> str:
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def uri(self, location: str) -> str:
        """Return a fully qualified URI for Arrow file systems: percent-encoded, with `s3:` instead of `s3a:`."""
        fs, path = self._resolve(location)
        return re.sub("^s3a:", "s3:", fs.makeQualified(path).toUri().toASCIIString())

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries in `directory`, or [] if it does not exist."""
        fs, path = self._resolve(directory)
        names = (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def ensure_folder(self, directory: str) -> None:
        fs, path = self._resolve(directory)
        fs.mkdirs(path)

    def read_json(self, file_path: str) -> Any:
        fs, path = self._resolve(file_path)
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, file_path: str, content: Any) -> None:
        self.create(file_path, json.dumps(content).encode())

    def create(self, file_path: str, content: bytes) -> None:
        """Create `file_path` atomically by renaming a temporary file. It must not already exist."""
        fs, path = self._resolve(file_path)
        temp_path = self._path_class(path.getParent(), f"_{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise FileExistsError(
                f"{file_path} was written by someone else. Is a second writer running?"
            )
        _created.add(file_path)

    def remove_if_own(self, location: str) -> bool:
        """Delete a file or directory and return True if this process created it. Otherwise return False."""
        if location not in _created:
            return False
        fs, path = self._resolve(location)
        fs.delete(path, True)
        _created.discard(location)
        return True

    def _resolve(self, location: str) -> tuple[Any, Any]:
        path = self._path_class(location)
        return path.getFileSystem(self._configuration), path


def new_folder(prefix: str) -> str:
    """Return a unique directory path starting with `prefix` and mark it as owned by this process."""
    directory = f"{prefix}-{uuid.uuid4().hex}"
    _created.add(directory)
    return directory
