"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so a path may be local, on HDFS or in an object store.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession

from feverline.errors import MissingInputError, UnsafeOutputError


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def first_data_file(spark: SparkSession, path: str) -> str:
    """Return the name of one file that Spark would read from a file, directory or glob path.

    Raises `MissingInputError` if there is none.
    """
    fs, hadoop_path = get_fs_and_path(spark, path)

    def find_data_file(statuses) -> str | None:
        for status in statuses or ():
            name = status.getPath().getName()
            if status.isFile():
                return name
            children = fs.listStatus(status.getPath())
            if file_name := find_data_file(
                s for s in children if s.getPath().getName()[0] not in "_."
            ):
                return file_name
        return None

    file_name = find_data_file(fs.globStatus(hadoop_path))
    if file_name is None:
        raise MissingInputError(
            f"no input at {path}; has the job that writes it been run?"
        )
    return file_name


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the data at a path is Parquet rather than text, based on its extension."""
    return first_data_file(spark, path).endswith(".parquet") or path.endswith(
        ".parquet"
    )


def require_no_input_overwrite(
    spark: SparkSession, output: str, *inputs: str | None
) -> None:
    """Raise `UnsafeOutputError` if overwriting the output would delete one of the inputs."""
    output_uri = folder_uri(spark, output)
    if any(folder_uri(spark, path).startswith(output_uri) for path in inputs if path):
        raise UnsafeOutputError(f"{output} is also an input of this job")


def require_disjoint_paths(spark: SparkSession, output: str, folder: str) -> None:
    """Run `require_no_input_overwrite` and reject an output inside a recursively read `folder`."""
    require_no_input_overwrite(spark, output, folder)
    if folder_uri(spark, output).startswith(folder_uri(spark, folder)):
        raise UnsafeOutputError(
            f"{output} lies inside {folder}, so a rerun would read it"
        )


def folder_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, with a trailing slash."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString().rstrip("/") + "/"
