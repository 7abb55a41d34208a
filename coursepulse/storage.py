"""Shared scratch storage and basic file operations for any Hadoop-compatible file system."""

import tempfile

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="coursepulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and authority, for non-Spark readers and writers."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.child(name)))

    def has_table(self, name: str) -> bool:
        """Return whether subdirectory ``name`` has the ``_SUCCESS`` marker of a completed write."""
        return self.has(f"{name}/_SUCCESS")

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        return [entry.getPath().getName() for entry in self._entries()]

    def subfolders(self) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._hadoop_path(self.child(name)))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        self._files.delete(self._hadoop_path(self.child(name)), True)

    def _entries(self) -> list:
        return (
            list(self._files.listStatus(self._hadoop_path(self.path)))
            if self.has("")
            else []
        )
