"""Small-file operations on any file system that Spark can write to."""

import hashlib
import json

from pyspark.sql import SparkSession


class Location:
    """A path on local disk, HDFS or an object store, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        """The parent folder."""
        return Location(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def files(self) -> dict[str, str]:
        """Recursively list the files Spark would read, mapping each path to its size and modification time."""
        file_versions = {}
        stack = [self._system.getFileStatus(self._path)] if self.exists() else []
        while stack:
            entry = stack.pop()
            if entry.isDirectory():
                children = self._system.listStatus(entry.getPath())
                stack += (
                    child
                    for child in children
                    if not child.getPath().getName().startswith(("_", "."))
                )
            else:
                file_versions[entry.getPath().toString()] = (
                    f"{entry.getLen()} {entry.getModificationTime()}"
                )
        return file_versions

    def fingerprint(self) -> str:
        """Hash the file listing to detect added, removed or rewritten files. Moving the folder keeps the same hash."""
        root = str(self)
        manifest = sorted(
            (path.removeprefix(root), version) for path, version in self.files().items()
        )
        return hashlib.sha256(json.dumps(manifest).encode()).hexdigest()

    def make_folder(self) -> None:
        """Create this folder and its parents."""
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read this file as UTF-8 text."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite this file with UTF-8 text."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder to a target that must not exist yet."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self._path} to {target._path}")

    def delete(self) -> None:
        """Delete this path recursively."""
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Mark this path for deletion when the application exits."""
        self._system.deleteOnExit(self._path)
