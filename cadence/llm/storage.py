"""Tables and files that jobs keep in the session's shared checkpoint folder."""

from __future__ import annotations

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame

from cadence.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read again.

    Cuts the lineage, so that a lost executor costs no recomputation, and lets
    later steps read only the columns they need.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The Arrow file system of a folder or file, and its path there."""
    if "://" in uri:
        return arrow_fs.FileSystem.from_uri(uri)
    return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
