"""List a folder recursively into a DataFrame.

Spark's ``binaryFile`` source is unsuitable: it skips empty files and names that start with '_' or
'.', any of which may be a version's archive, and it follows directory symlinks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemline.operators.decoding import decode_rows
from stemline.operators.ordering import add_row_numbers
from stemline.runtime.scratch import materialize, materialize_and_measure

BYTES_PER_TASK = 128 << 20

_LISTING_SCHEMA = "path string, is_folder boolean, size_bytes bigint, modified_at timestamp, error string"


@dataclass(frozen=True)
class Listing:
    """The result of a recursive folder listing.

    ``files`` has the relative ``path``, ``size_bytes`` and ``modified_at`` of every file, and the
    root ``folder`` needed to open it. ``problems`` has the ``path`` and failure ``reason`` of
    every entry that could not be listed.
    """

    files: DataFrame
    problems: DataFrame


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the folder's file system and the root prefix for resolving relative paths."""
    system, root = fs.FileSystem.from_uri(_normalise_location(folder))
    return system, root.rstrip("/") + "/"


def list_folder(spark: SparkSession, folder: str) -> Listing:
    """List a folder breadth-first on the executors, without following directory symlinks."""
    (system, root), parallelism = (
        open_folder(folder),
        spark.sparkContext.defaultParallelism,
    )
    if system.get_file_info(root).type != fs.FileType.Directory:
        raise NotADirectoryError(folder)
    levels = []
    pending = spark.sql("SELECT '' AS path")
    n_pending = 1
    while n_pending:
        subfolders = pending.repartition(min(n_pending, parallelism))
        level, metrics = materialize_and_measure(
            decode_rows(
                subfolders, partial(_list_subfolders, system, root), _LISTING_SCHEMA
            ),
            n_folders="count_if(is_folder)",
        )
        levels.append(level.filter("is_folder IS NOT TRUE"))
        pending = level.filter("is_folder").select("path")
        n_pending = metrics["n_folders"]

    # A flat folder is listed by a single task, so repartition to fetch file metadata in parallel.
    listed_entries = reduce(DataFrame.union, levels).repartition(parallelism)
    entries = materialize(
        decode_rows(
            listed_entries, partial(_inspect_entries, system, root), _LISTING_SCHEMA
        )
    )
    files = entries.filter("error IS NULL").select("path", "size_bytes", "modified_at")
    return Listing(
        files.withColumn("folder", F.lit(_normalise_location(folder))),
        entries.filter("error IS NOT NULL").selectExpr("path", "error AS reason"),
    )


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition listed files round-robin, largest first, to roughly balance bytes per task."""
    ranked = add_row_numbers(files, [F.desc("size_bytes"), "path"], "turn")
    n_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        (ranked.agg(F.sum("size_bytes")).first()[0] or 0) // BYTES_PER_TASK,
    )
    return ranked.repartitionById(
        n_partitions, F.expr(f"int(turn % {n_partitions})")
    ).drop("turn")


def _normalise_location(folder: str) -> str:
    has_scheme = re.match(r"[a-z][a-z0-9]+:/", folder)
    return re.sub(r"\As3a:", "s3:", folder) if has_scheme else os.path.abspath(folder)


def _list_subfolders(
    system: fs.FileSystem, root: str, subfolders: Iterator[tuple]
) -> Iterator[dict]:
    for (path,) in subfolders:
        try:
            if isinstance(system, fs.LocalFileSystem):
                yield from _list_mounted(root, path)
            else:
                file_infos = system.get_file_info(fs.FileSelector(root + path))
                yield from (_file_info_to_record(info, root) for info in file_infos)
        except OSError as error:
            yield {"path": path, "error": str(error)}


def _list_mounted(root: str, folder: str) -> Iterator[dict]:
    """List a folder on a mounted file system using ``os.scandir``.

    Only mounted file systems have symlinks, and PyArrow cannot distinguish them from their targets.
    """
    with os.scandir((root + folder).encode()) as entries:
        for entry in entries:
            name = entry.name.decode(errors="replace")
            path = os.path.join(folder, name)
            if name.encode() != entry.name:
                yield {"path": path, "error": "the name is not UTF-8"}
            else:
                yield {"path": path, "is_folder": entry.is_dir(follow_symlinks=False)}


def _inspect_entries(
    system: fs.FileSystem, root: str, entries: Iterator[tuple]
) -> Iterator[dict]:
    for path, _, size_bytes, modified_at, error in entries:
        entry = {
            "path": path,
            "size_bytes": size_bytes,
            "modified_at": modified_at,
            "error": error,
        }
        if size_bytes is None and error is None:
            try:
                entry = _file_info_to_record(system.get_file_info(root + path), root)
            except (OSError, ValueError) as exc:
                entry["error"] = str(exc)
        yield (
            entry | {"error": "a link to a folder"} if entry.get("is_folder") else entry
        )


def _file_info_to_record(info: fs.FileInfo, root: str) -> dict:
    errors_by_type = {
        fs.FileType.NotFound: "gone, or a link to nothing",
        fs.FileType.Unknown: "no file",
    }
    return {
        "path": info.path.removeprefix(root),
        "is_folder": info.type == fs.FileType.Directory,
        "size_bytes": info.size,
        "modified_at": info.mtime,
        "error": errors_by_type.get(info.type),
    }
