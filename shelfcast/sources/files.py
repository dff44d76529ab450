"""Directory listing and small text file I/O on any file system that Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def mounted_at(self) -> str | None:
        """Return the local file system path, or None if access requires a Hadoop client."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._system.makeQualified(self._path).depth()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if this is not a directory."""
        if not self.is_folder():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def signature(self) -> str:
        """Return a fingerprint of file paths, sizes and modification times, at any depth."""
        if not self.is_folder():
            status = self._system.getFileStatus(self._path)
            return f"{self.location}:{status.getLen()}:{status.getModificationTime()}"
        # Spark lists the files in parallel and does not open them for these metadata columns.
        files_df = self.spark.read.load(
            self.location, "binaryFile", recursiveFileLookup=True
        )
        (digest,) = files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"{self.location}:{digest}"

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths created by the current run."""
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a new text file atomically."""
        if self.exists():
            raise FileExistsError(self.location)
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not publish {self.location}")
