"""File listing and marker file utilities for the file systems that Spark reads and writes."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_LISTING_SCHEMA = "file_path string, bytes bigint, modified_ns bigint"


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._absolute = self._system.makeQualified(self._path(self.location))

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    @property
    def arrow_uri(self) -> str:
        """The absolute URI with a PyArrow-compatible scheme, for use on executors."""
        return self._absolute.toUri().toASCIIString().replace("s3a://", "s3://", 1)

    def create(self, *subfolders: str) -> None:
        """Create the subfolders if they do not exist."""
        for name in subfolders:
            self._system.mkdirs(self._path(self / name))

    def holds(self, name: str) -> bool:
        """Return whether the named file or subfolder exists in this folder."""
        return self._system.exists(self._path(self / name))

    def names(self, subfolder: str) -> list[str]:
        """Return the entry names in a subfolder, or an empty list if it does not exist."""
        if not self.holds(subfolder):
            return []
        entries = self._system.listStatus(self._path(self / subfolder))
        return [entry.getPath().getName() for entry in entries]

    def files(self) -> DataFrame:
        """Recursively list files with their ``file_path``, ``bytes`` and ``modified_at``.

        Listing is parallelized by subfolder. Spark's readers return no rows for empty files or
        paths with a component starting with ``_`` or ``.``; these are flagged as ``unread``.
        Checksum files and ``_SUCCESS`` markers are excluded.
        """
        root_uri = self.arrow_uri
        entry_type = to_arrow_type(StructType.fromDDL(_LISTING_SCHEMA))

        def list_entries(folders_df: DataFrame, recursive: bool) -> DataFrame:
            def list_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                filesystem, root = fs.FileSystem.from_uri(root_uri)
                for path in (
                    path for batch in batches for path in batch["file_path"].to_pylist()
                ):
                    infos = filesystem.get_file_info(
                        fs.FileSelector(f"{root}/{path}", False, recursive)
                    )
                    rows = [
                        (info.path[len(root) + 1 :], info.size, info.mtime_ns)
                        for info in infos
                    ]
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, entry_type))

            return folders_df.mapInArrow(list_partition, _LISTING_SCHEMA)

        top_level_df = list_entries(
            self.spark.range(1, numPartitions=1).selectExpr("'' AS file_path"), False
        )
        num_partitions = self.spark.sparkContext.defaultParallelism
        subfolders_df = top_level_df.where("bytes IS NULL").repartition(num_partitions)
        return (
            top_level_df.union(list_entries(subfolders_df, True))
            .where(
                r"bytes IS NOT NULL AND file_path NOT RLIKE '(^|/)([.].*[.]crc|_SUCCESS)$'"
            )
            .selectExpr(
                "file_path",
                "bytes",
                "CAST(timestamp_millis(modified_ns DIV 1000000) AS TIMESTAMP_NTZ) AS modified_at",
                "bytes = 0 OR file_path RLIKE '(^|/)([.]|_[^=/]*(/|$))' AS unread",
            )
        )

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.holds(name):
            return None
        stream = self._system.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Create or overwrite a small text file."""
        stream = self._system.create(self._path(self / name))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def reserve_for(self, purpose: str) -> None:
        """Record the folder's purpose, raising on a mismatch to avoid resuming an unrelated job."""
        stored_purpose = self.read_text("_purpose")
        if not stored_purpose:
            self.write_text("_purpose", purpose)
        elif stored_purpose != purpose:
            raise ValueError(f"{self.location} holds {stored_purpose}, not {purpose}")

    @property
    def name(self) -> str:
        """The final component of the absolute path."""
        return self._absolute.getName()

    def relative_path(self, uri: Column) -> Column:
        """Convert a file URI reported by Spark to a path relative to this folder."""
        root = self._absolute.toUri().getPath()
        encoded_path = F.regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", "")
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        return F.substr(path, F.lit(len(root.rstrip("/")) + 2))


def get_overwrite_writer(df: DataFrame, location: str) -> DataFrameWriter:
    """Return an overwrite-mode writer for a table managed by this library.

    Tables are registered under ``_tables`` in the parent folder. An existing unregistered path
    raises ``FileExistsError``, so choosing the wrong output folder cannot cause data loss.
    """
    parent, _, name = location.rpartition("/")
    folder = Folder(df.sparkSession, parent)
    if not folder.holds(f"_tables/{name}"):
        if folder.holds(name):
            raise FileExistsError(
                f"{location} is in the way and was not written by crewload"
            )
        folder.write_text(f"_tables/{name}")
    return df.write.mode("overwrite")
