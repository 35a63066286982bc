"""File system operations that the DataFrame API does not provide."""

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_LOCATION_PATTERN = re.compile(r"(\w+://[^/]*|\w+:)(.*)", re.DOTALL)
_file_system_cache: dict[str, tuple[FileSystem, str]] = {}


def qualify_location(location: str) -> str:
    """Return the location with its URI scheme, so tasks do not mistake it for a local path."""
    if _LOCATION_PATTERN.match(location):
        return location
    return Folder(SparkSession.active(), location).full_uri


def get_task_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a qualified location to a PyArrow file system and path, for use inside tasks."""
    fs_uri, path = _LOCATION_PATTERN.match(location).groups()
    segments = [segment for segment in path.split("/") if segment]
    if ".." in segments:
        raise ValueError(f"A location must not lead upwards: {location}")
    if fs_uri not in _file_system_cache:
        _file_system_cache[fs_uri] = FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", fs_uri) + "/"
        )
    fs, root_path = _file_system_cache[fs_uri]
    return fs, "/".join([root_path.rstrip("/"), *segments])


class Folder:
    """A directory on any Hadoop file system, for listing, reading and writing small text files."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = uri
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(uri).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def full_uri(self) -> str:
        """The fully qualified URI of the directory."""
        return self._system.makeQualified(self._new_path(self.uri)).toString()

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def find(self, pattern: str) -> list[str]:
        """Return the URIs of the non-empty files that match a glob pattern."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches if match.getLen()]

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the files and directories that match a glob pattern."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return [match.getPath().getName() for match in matches]

    def read_text(self, name: str) -> str:
        """Return the contents of a file as text."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(name)):
            raise OSError(f"Could not write {self.uri}/{name}")
