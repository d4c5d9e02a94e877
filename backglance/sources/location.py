"""Path operations for Hadoop-compatible file systems."""

from pyspark.sql import SparkSession


class Location:
    """A Hadoop path with the metadata operations that jobs need. Table data is only read and written through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def url(self) -> str:
        return self._path.toString()

    def sibling(self, relative_path: str) -> "Location":
        return Location(
            self._spark,
            f"{self._path.getParent().toString().rstrip('/')}/{relative_path}",
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. Fails if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.url} to {target.url}")
