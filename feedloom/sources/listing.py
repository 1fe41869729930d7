"""File selection over an object listing.

A listing is a DataFrame with at least ``folder``, ``path`` and ``length``. It can
come from :func:`list_objects` (a distributed listing of a store prefix) or from a
table that records an earlier listing. Selection is expressed as joins and windows
so that the listing never has to pass through the driver; only the final, bounded
path list is collected when a file reader needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FEED_SUFFIX = ".jsonl.gz"


def list_objects(spark: SparkSession, root: str, pattern: str = "*/*") -> DataFrame:
    """Lists the objects below ``root`` as ``(folder, path, length, modified_at)``.

    The binary-file source lists in parallel and, because only metadata columns are
    selected, never reads file contents.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .load(f"{root.rstrip('/')}/{pattern}")
        .select("path", "length", F.col("modificationTime").alias("modified_at"))
    )
    return listing.select(
        F.regexp_extract("path", r"^(.*/)[^/]*$", 1).alias("folder"),
        "path",
        "length",
        "modified_at",
    )


def folder_of(path: str = "source_path", keep_slash: bool = True) -> "F.Column":
    """The folder part of an object key: everything up to its last ``/``."""
    pattern = r"^(.*/)[^/]*$" if keep_slash else r"^(.*)/[^/]*$"
    return F.regexp_extract(F.col(path), pattern, 1)


def recent_partitions(listing: DataFrame, months: int = 6) -> DataFrame:
    """The ``months`` greatest folder names as ``(folder, folder_rank)``; rank 1 is the newest.

    Folder names are compared as text, so their date meaning is never parsed. All
    folders are kept when there are fewer. The ranking runs over at most ``months``
    rows: each task keeps its own top ``months`` before they are merged.
    """
    folders = listing.select("folder").distinct().orderBy(F.desc("folder")).limit(months)
    rank = F.row_number().over(Window.orderBy(F.desc("folder")))
    return folders.select("folder", rank.cast("int").alias("folder_rank"))


def partition_files(
    listing: DataFrame, suffix: str = FEED_SUFFIX, limit: int | None = 2
) -> DataFrame:
    """Per folder, the first ``limit`` paths ending exactly in ``suffix``.

    Decoys such as ``notes.txt``, ``_SUCCESS`` or ``.jsonl.gz.tmp`` never qualify.
    Output: ``folder, path, length, file_rank``. ``limit=None`` keeps every file.
    """
    files = listing.where(F.col("path").endswith(suffix))
    rank = F.row_number().over(Window.partitionBy("folder").orderBy("path"))
    ranked = files.select("folder", "path", "length", rank.cast("int").alias("file_rank"))
    if limit is not None:
        ranked = ranked.where(F.col("file_rank") <= limit)
    return ranked


def select_feed_files(
    listing: DataFrame,
    months: int | None = 6,
    files_per_folder: int | None = 2,
    suffix: str = FEED_SUFFIX,
) -> DataFrame:
    """The run's file list: the first files of each of the most recent folders.

    ``None`` for either limit keeps every folder or every file. Without a limit no
    ranking is needed, so none is computed.
    """
    if files_per_folder is None:
        files = listing.where(F.col("path").endswith(suffix)).select("folder", "path", "length")
    else:
        files = partition_files(listing, suffix, files_per_folder).select("folder", "path", "length")
    if months is None:
        return files
    # At most ``months`` folders: a bounded broadcast.
    folders = F.broadcast(recent_partitions(listing, months).select("folder"))
    return files.join(folders, "folder", "left_semi").select("folder", "path", "length")


def unseen_files(selected: DataFrame, ledger: DataFrame) -> DataFrame:
    """Selected files whose path the ledger does not hold; files are immutable."""
    return selected.join(ledger.select("path"), "path", "left_anti").select(
        *selected.columns
    )
