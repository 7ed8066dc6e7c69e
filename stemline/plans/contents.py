"""Jobs that publish file contents: archive inventory, blob store and fast-import streams."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.archives.unpack import UnpackedArchives, is_archive, unpack_archives
from stemline.history.commits import COMMIT_KEY
from stemline.history.snapshots import compute_file_changes
from stemline.runtime.scratch import materialize
from stemline.sinks import fast_import
from stemline.sinks.store import Release, Store
from stemline.sources.folders import list_folder

STREAM_TABLES = ("streams", "stream_index", "stream_ranges")


def publish_archive_inventory(folder: str, store: Store) -> None:
    """Publish the size, checksum and status of every archive under ``folder`` as ``stock``.

    Entries that cannot be listed or read are written to ``folder_problems`` with the reason.
    """
    listing = list_folder(store.spark, folder)
    manifests = unpack_archives(listing.files.filter(is_archive())).stored().manifests
    inventory = manifests.filter("error IS NULL").selectExpr(
        "archive AS path", "size_bytes", "checksum AS sha256", "status"
    )
    read_errors = manifests.filter("error IS NOT NULL").select("archive", "error")
    with store.release() as release:
        release.replace("stock", inventory)
        release.replace("folder_problems", listing.problems.union(read_errors))


def store_blobs(files: DataFrame, store: Store) -> None:
    """Publish deduplicated source file contents to ``blobs`` and their paths to ``blob_paths``."""
    unpacked = unpack_archives(files, git_ids=True, contents_of="").stored()
    with store.release() as release:
        release.replace("blobs", unpacked.contents.select("blob_id", "content"))
        release.replace("blob_paths", unpacked.tree_files.drop("sha256"))


def blob_usage(store: Store) -> DataFrame:
    """Count the files and distinct archives that reference each stored blob."""
    return (
        store.read("blob_paths")
        .groupBy("blob_id", "size_bytes")
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("count(DISTINCT archive) AS n_archives"),
        )
    )


def replace_import_streams(
    release: Release,
    commits: DataFrame,
    unpacked: UnpackedArchives,
    bytes_per_file: int = fast_import.FILE_BYTES,
) -> None:
    """Publish one ``git fast-import`` stream per run, readable with :func:`read_import_stream`.

    ``stream_index`` lists the runs, and ``stream_ranges`` holds their byte ranges in ``streams``.
    ``commits`` must include commit metadata and archives, and ``unpacked`` all file contents.
    """
    changes = materialize(
        compute_file_changes(commits, unpacked.trees, COMMIT_KEY).drop("old_sha256")
    )
    commands = materialize(
        fast_import.import_commands(commits, changes, unpacked.tree_files)
    )
    commands = fast_import.deal_into_files(commands, bytes_per_file)
    release.replace("stream_ranges", fast_import.place_segments(commands))
    release.replace_files(
        "streams",
        lambda path: fast_import.write_streams(commands, unpacked.contents, path),
    )
    release.replace("stream_index", fast_import.summarize_streams(commands))


def read_import_stream(store: Store, run: str | int) -> Iterator[bytes]:
    """Return the ``git fast-import`` byte stream for a run, empty if the run does not exist."""
    (folder,) = store.locations("streams")
    return fast_import.read_stream(folder, store.read("stream_ranges"), run)
