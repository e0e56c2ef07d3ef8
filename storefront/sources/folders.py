"""Minimal file operations for any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Object stores have no atomic rename, but their uploads are atomic.
_OBJECT_STORES = ("s3", "s3a", "gs", "oss")


class Folder:
    """A directory on local disk, HDFS or an object store. It exposes no delete operation."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._settings = spark._jsc.hadoopConfiguration()
        self._files = self._root.getFileSystem(self._settings)
        self._gateway = spark.sparkContext._gateway

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries; empty if the directory doesn't exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid a Py4J call per entry.
        statuses = self._files.listStatus(self._root)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        basenames = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            name for name in basenames if name and not name.startswith(("_", "."))
        )

    def depth(self) -> int:
        """Return the directory's depth from the file system root."""
        return self._files.makeQualified(self._root).depth()

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def mark(self, name: str) -> None:
        """Atomically create an empty marker file. Fails if it already exists."""
        self._files.create(self._resolve(name), False).close()

    def move(self, name: str, new_name: str) -> None:
        target = self._resolve(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._resolve(name), target
        ):
            raise OSError(
                f"Could not move {self.child(name)} to {self.child(new_name)}."
            )

    def copy(self, name: str, new_name: str, over: bool = False) -> None:
        source = self._resolve(name)
        target = self._resolve(new_name)
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            self._files, source, self._files, target, False, over, self._settings
        )

    def swap_in(self, name: str, new_name: str) -> None:
        """Atomically replace ``new_name`` with ``name``; readers see the old or the new file."""
        source = self._resolve(name)
        target = self._resolve(new_name)
        scheme = self._files.getUri().getScheme()
        if scheme in _OBJECT_STORES:
            self.copy(name, new_name, over=True)
        elif scheme == "file":
            # Bypass the checksum layer: its .crc file can't be replaced in the same atomic rename.
            if not self._files.getRawFileSystem().rename(source, target):
                raise OSError(
                    f"Could not move {self.child(name)} to {self.child(new_name)}."
                )
        else:
            rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            rename_options = self._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            file_context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
            file_context = file_context_cls.getFileContext(
                self._files.getUri(), self._settings
            )
            file_context.rename(source, target, rename_options)

    def _resolve(self, name: str):
        return self._hadoop_path(self.child(name))
