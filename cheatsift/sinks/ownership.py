"""Overwrite protection: jobs may only overwrite output written by this library."""

from pyspark.sql import DataFrame, DataFrameWriter

from cheatsift.sources.files import Folder


class UnmanagedPathError(FileExistsError):
    """Raised when an output path contains data that this library did not write."""


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer for ``df`` that overwrites any previous attempt's output at ``path``.

    The first write creates a hidden sibling marker. A non-empty path without one is rejected.
    """
    parent, slash, name = path.rstrip("/").rpartition("/")
    parent_folder = Folder(df.sparkSession, parent + slash or ".")
    marker = f".{name}.cheatsift"
    if not (Folder(df.sparkSession, path).is_empty() or parent_folder.has(marker)):
        raise UnmanagedPathError(f"{path} exists and was not written by this library")
    parent_folder.create_folder(marker)
    return df.write.mode("overwrite")
