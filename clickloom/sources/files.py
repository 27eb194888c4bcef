"""File operations that DataFrame readers and writers lack, for any file system Spark supports."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder identified by a path or URL."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def file_count(self) -> int:
        """Count the files under this folder recursively. Return 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path).getFileCount()
            if self.exists()
            else 0
        )

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, excluding hidden ones that start with ``.`` or ``_``."""
        return self._names(self._system.listStatus(self._path)) if self.exists() else []

    def folder_names(self) -> list[str]:
        """Like :meth:`names`, but list subfolders only. The folder must exist."""
        return self._names(
            status
            for status in self._system.listStatus(self._path)
            if status.isDirectory()
        )

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last entry in sort order that matches the glob pattern, or None if nothing matches."""
        matches = self._system.globStatus(self._path.suffix(f"/{pattern}"))
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a new file. Raise if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    @staticmethod
    def _names(statuses) -> list[str]:
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))
