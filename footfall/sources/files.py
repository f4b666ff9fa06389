"""File operations that the DataFrame API lacks, using the file system Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. ``name`` arguments are paths relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _locate(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}")

    def is_folder(self, name: str) -> bool:
        return self._files.isDirectory(self._locate(name))

    def entries(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.is_folder(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        target_path = self._locate(name)
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def remove(self, name: str) -> None:
        self._files.delete(self._locate(name), True)

    def address(self) -> str:
        """Return the folder's fully qualified URI, with a trailing slash."""
        return (
            self._files.makeQualified(self._hadoop.Path(self.path))
            .toString()
            .rstrip("/")
            + "/"
        )


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if the output would overwrite the input or be read as input by the next run."""
    input_uri = Folder(spark, input_path).address()
    output_uri = Folder(spark, output_path).address()
    if input_uri.startswith(output_uri) or output_uri.startswith(input_uri):
        raise ValueError(
            f"the input {input_path} and the output {output_path} must not lie inside each other"
        )
