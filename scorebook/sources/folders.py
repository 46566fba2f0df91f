"""Path utilities for any file system accessible through the cluster's Hadoop configuration."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder on shared storage. I/O is limited to listings and small metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path in Hadoop's format."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the fully qualified URI, for use with non-Hadoop libraries."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def beside(self, name_template: str) -> "Location":
        """Return a sibling location, named by formatting `name_template` with this one's name."""
        fs, path = self._resolve()
        parent = fs.makeQualified(path).getParent()
        return Location(self.spark, parent.toString()) / name_template.format(
            path.getName()
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file in full."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a new file in this folder. Never overwrites an existing file."""
        fs, temp_path = (self / f".{name}.{uuid.uuid4().hex}")._resolve()
        _, final_path = (self / name)._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise FileExistsError(
                f"another writer published {name} in {self.path} first"
            )

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder location."""
        return OwnFolder(self, prefix)


class OwnFolder(Location):
    """A uniquely named folder owned by this run, which can therefore safely delete it."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, (parent / self.name).path)

    def remove(self) -> None:
        """Recursively delete the folder."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def take_place_of(self, target: Location, backup: Location) -> None:
        """Rename this folder to `target`, first moving any existing target to `backup`."""
        fs, path = self._resolve()
        (_, target_path), (_, backup_path) = target._resolve(), backup._resolve()
        target_exists = fs.exists(target_path)
        if target_exists and not fs.rename(target_path, backup_path):
            raise OSError(f"could not move {target.path} to {backup.path}")
        if not fs.rename(path, target_path):
            if target_exists:
                fs.rename(backup_path, target_path)
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. It must already exist."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """A new folder below `spark.checkpoint.dir`, which all executors share.

    Only a local session may fall back on the machine's temporary folder.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = tempfile.gettempdir()
    return (Location(spark, base_dir) / "scorebook").new_folder(purpose)


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> Location:
    """Return `out_dir` if given, otherwise a new scratch folder named after the job."""
    return (
        Location(spark, out_dir) if out_dir else create_scratch_folder(spark, job_name)
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a shared scratch folder and return a DataFrame backed by those files.

    This truncates the lineage, survives executor loss and gives the planner accurate sizes. It is
    for tables that a lazy result still reads, so the folder is kept until the application exits.
    Use `Scratch` for shorter-lived tables.
    """
    folder = create_scratch_folder(rows.sparkSession, purpose)
    try:
        return write_and_read(rows, folder)
    finally:
        folder.remove_at_exit()


class Scratch:
    """Intermediate tables on shared storage that are deleted when the `with` block exits."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folders: dict[DataFrame, OwnFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def hold(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to a scratch folder and read them back, as `materialize` does."""
        folder = create_scratch_folder(rows.sparkSession, self._purpose)
        try:
            materialized_df = write_and_read(rows, folder)
        except BaseException:
            folder.remove()
            raise
        self._folders[materialized_df] = folder
        return materialized_df

    def replace(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize `rows` for the next loop iteration, then release `previous_df`."""
        next_df = self.hold(rows)
        self.release(previous_df)
        return next_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing materialized DataFrames that will not be read again."""
        for df in dfs:
            self._folders.pop(df).remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` within a `with` block and delete the files on exit."""
    with Scratch("staged") as scratch:
        yield scratch.hold(rows)


def write_and_read(rows: DataFrame, folder: Location) -> DataFrame:
    """Write `rows` as Parquet to a new folder and read them back."""
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
