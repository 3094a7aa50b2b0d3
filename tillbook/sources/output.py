"""Single entry point for safely overwriting a job's previous text output."""

from pyspark.sql import DataFrame, DataFrameWriter

from tillbook.filesystem import Folder

_JOB_OUTPUT_GLOB = "{part-*,_*,.*}"


def make_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer for ``df`` after checking that ``path`` is safe to overwrite.

    Spark's overwrite mode clears the directory before computing anything. To prevent data loss from a
    mistyped path, the directory may contain only part files and marker files, and no inputs of ``df``.
    """
    folder = Folder(df.sparkSession, path)
    if folder.exists():
        if folder.count("*") > folder.count(_JOB_OUTPUT_GLOB):
            raise FileExistsError(
                f"{path} holds files that are no job output; it will not be replaced"
            )
        if folder.is_read_by(df):
            raise ValueError(
                f"{path} cannot be replaced with rows that are read from it"
            )
    return df.write.mode("overwrite")
