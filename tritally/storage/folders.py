"""File system operations not provided by Spark's readers and writers."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible via the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path)
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for programs that do not use Hadoop's defaults."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return (
            self.exists() and self.file_system.getFileStatus(self.hadoop_path).isFile()
        )

    def has_matches(self) -> bool:
        """Return True if the path exists or is a glob pattern with at least one match."""
        return bool(self.file_system.globStatus(self.hadoop_path))

    def folders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        entries = self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def numbered_children(self, prefix: str) -> list[int]:
        """Return ``n`` for each subdirectory named ``<prefix><n>``, in ascending order."""
        names = (name for name in self.folders() if name.startswith(prefix))
        return sorted(int(name.removeprefix(prefix)) for name in names)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_json(self) -> Any:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self)
