"""Directory utilities for Hadoop-compatible file systems and the shared scratch space."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airledger.errors import ConfigurationError
from airledger.session import is_local_mode


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size_in_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in this directory, failing if it already exists."""
        with closing(
            self._file_system.create((self / name)._hadoop_path, False)
        ) as stream:
            stream.write(text.encode())

    def values_of(self, key: str) -> list[str]:
        """Return the values of subdirectories named ``key=value``, in lexicographic order.

        Values must not contain commas or braces.
        """
        pairs = (entry.partition("=") for entry in self.entries(hidden=True))
        return [value for name, _, value in pairs if name == key]

    def entries(self, hidden: bool = False) -> list[str]:
        """List entry names in lexicographic order.

        Set ``hidden`` to include names starting with ``_`` or ``.``, which table readers ignore.
        """
        if not self.exists():
            return []
        # Fetch the listing as a single string to avoid a Py4J round trip per entry.
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        names = sorted(re.findall(r"/([^/,}]+)[,}]", listing))
        return [name for name in names if hidden or not name.startswith(("_", "."))]

    def move_to(self, target: "Folder") -> None:
        """Rename the directory, making all of its files visible at ``target`` at once."""
        if target.exists():
            raise FileExistsError(f"another writer has already made {target.path}")
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a staging subdirectory hidden from readers. Anything left in it is deleted on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir._file_system.delete(staging_dir._hadoop_path, True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing has used yet, inside the shared folder ``spark.checkpoint.dir``.

    A session on a single machine gets a temporary folder if the setting is missing. On a cluster
    such a folder would be a different one on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airledger-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared scratch space as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so the result is broadcast only if it really is small.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_load_name() -> str:
    """Generate a unique name for a batch job's single load."""
    return f"job-{uuid.uuid4().hex}"
