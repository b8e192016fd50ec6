"""File system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration.

    An instance only deletes the randomly named subdirectories that it generated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the relative path exists in this directory."""
        return self._files.exists(self._as_path(self / name))

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._as_path(self.path))

    def stamp(self) -> tuple[int, int]:
        """Return the path's modification time and size in bytes."""
        status = self._files.getFileStatus(self._as_path(self.path))
        return status.getModificationTime(), status.getLen()

    def names(self, subdir: str = ".") -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        entries = self._files.listStatus(self._as_path(self / subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._as_path(self / name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically; fail if it already exists."""
        temp_path = self._as_path(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            temp_path, self._as_path(self / name)
        ):
            raise FileExistsError(self / name)

    def put(self, staged_file: str, name: str) -> None:
        """Move a file staged in a ``new_subfolder`` to ``name``, overwriting any existing file."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        gateway = self._spark.sparkContext._gateway
        options = gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(
            *(self._as_path(self.qualified(file)) for file in (staged_file, name)),
            options,
        )

    def new_subfolder(self, prefix: str = "") -> str:
        """Return a unique relative path starting with ``prefix`` and track it for cleanup."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def remove_new_subfolders(self, keep: frozenset[str] = frozenset()) -> None:
        """Recursively delete this instance's ``new_subfolder`` paths, except those in ``keep``."""
        for name in self._made - keep:
            self._files.delete(self._as_path(self / name), True)
        self._made.clear()

    def new_temporary_subfolder(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit and return its full path."""
        path = self / self.new_subfolder(prefix)
        self._files.mkdirs(self._as_path(path))
        self._files.deleteOnExit(self._as_path(path))
        return path

    def qualified(self, name: str) -> str:
        """Return the fully qualified URI, for readers that do not use the Hadoop configuration."""
        return self._files.makeQualified(self._as_path(self / name)).toString()
