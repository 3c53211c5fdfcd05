"""Path and marker file helpers built on the Hadoop FileSystem API, so that local and cluster storage behave alike."""

import time
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from tapeline.errors import MissingInputError, UnsafeSetupError


def _locate(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(folder: str, *names: str) -> str:
    """Join path components onto `folder`."""
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a path or glob pattern."""
    filesystem, hadoop_path = _locate(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a marker file, creating its parent folder if needed."""
    filesystem, hadoop_path = _locate(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    filesystem, hadoop_path = _locate(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains any entries that Spark does not treat as hidden."""
    return exists(spark, join_path(folder, "[^_.]*"))


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List a folder's entry names, or a file's own name. The list is empty if the path does not exist."""
    filesystem, hadoop_path = _locate(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def count_input_files(df: DataFrame) -> int:
    """Count a scan's input files, including empty ones, without fetching their paths from the JVM."""
    return len(df._jdf.inputFiles())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _locate(spark, path)
    filesystem.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder to an unused path on the same file system."""
    filesystem, source = _locate(spark, path)
    if not filesystem.rename(source, _locate(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def touch_files(spark: SparkSession, folder: str) -> None:
    """Set the modification time of all files under `folder` to the same current timestamp."""
    filesystem, hadoop_path = _locate(spark, folder)
    files = filesystem.listFiles(hadoop_path, True)
    now_ms = time.time_ns() // 10**6
    while files.hasNext():
        filesystem.setTimes(files.next().getPath(), now_ms, -1)


def change_extensions(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of the part files in `folder` from `old_ext` to `new_ext`."""
    for name in list_entry_names(spark, folder):
        if name.startswith("part-") and name.endswith(old_ext):
            rename(
                spark,
                join_path(folder, name),
                join_path(folder, name.removesuffix(old_ext) + new_ext),
            )


def to_file_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to the URI format that Spark uses in `_metadata.file_path`."""
    filesystem, hadoop_path = _locate(spark, path)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    return (
        path_class(filesystem.makeQualified(hadoop_path).toString()).toUri().toString()
    )


def require_input(spark: SparkSession, path: str, description: str) -> None:
    """Raise `MissingInputError` if an input path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found: {path}")


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Reject an output path that equals, contains or is inside the input, as writing there would corrupt the input."""
    source_path = join_path(to_file_uri(spark, source), "")
    output_path = join_path(to_file_uri(spark, output), "")
    if source_path.startswith(output_path) or output_path.startswith(source_path):
        raise UnsafeSetupError(f"output {output} overlaps input {source}")


class OwnedFolder:
    """A folder that this run is about to create. It must not exist yet, so pre-existing folders are never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._created = _locate(spark, path)
        if self._filesystem.exists(self._created):
            raise UnsafeSetupError(f"{path} exists already")

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._filesystem.delete(self._created, True)


class TemporaryFolder(OwnedFolder):
    """A new, randomly named folder in `parent`, deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, join_path(parent, f"tapeline-{uuid.uuid4().hex}"))
        self._filesystem.mkdirs(self._created)
        self._filesystem.deleteOnExit(self._created)

    def discard(self) -> None:
        super().discard()
        self._filesystem.cancelDeleteOnExit(self._created)
