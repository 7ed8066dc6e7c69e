"""Unpack source archives in the tasks that scan them.

Archive bytes are by far the largest input, so they are read once and not shuffled. The scan emits
one small *manifest* per archive and, optionally, the deduplicated file contents.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.archives.layout import ArchiveLayout, get_relative_path
from stemline.functions import git
from stemline.operators.decoding import decode_rows
from stemline.runtime.parallel import ensure_min_partitions
from stemline.runtime.scratch import materialize
from stemline.sources.folders import repartition_by_size, open_folder

_READ_CHUNK_BYTES = 1 << 20

_MANIFEST_SCHEMA = (
    "archive string, status string, size_bytes bigint, n_members bigint, unpacked_bytes bigint, "
    "checksum string, error string, root string, tree_id string, entries array<struct<"
    "entry: string, rel_path: string, size_bytes: bigint, sha256: string, blob_id: string>>"
)
_CONTENT_SCHEMA = "sha256 string, blob_id string, content binary"


def is_archive() -> Column:
    """Check whether ``path`` contains '.zip' anywhere (case-insensitive)."""
    return F.col("path").rlike(r"(?i)\.zip")


@dataclass(frozen=True)
class UnpackedArchives:
    """DataFrame views of the unpacked archives. The ``archive`` column is the file path."""

    records: DataFrame

    def stored(self) -> UnpackedArchives:
        """Materialize the records so multiple views can be read without unpacking again."""
        return UnpackedArchives(materialize(self.records))

    @property
    def manifests(self) -> DataFrame:
        """One row per file, whose ``status`` is 'ignored', 'unreadable', 'unsafe' or 'ok'."""
        return self.records.filter("archive IS NOT NULL").drop(
            "sha256", "blob_id", "content"
        )

    @property
    def usable(self) -> DataFrame:
        return self.manifests.filter("status = 'ok'")

    @property
    def quarantine(self) -> DataFrame:
        invalid_manifests = self.manifests.filter("status IN ('unreadable', 'unsafe')")
        return invalid_manifests.selectExpr("archive AS path", "status AS reason")

    @property
    def trees(self) -> DataFrame:
        """One row per usable archive with the ``files`` that its commit would contain."""
        return self.usable.selectExpr(
            "archive",
            """transform(
                filter(entries, e -> e.rel_path IS NOT NULL),
                e -> struct(e.rel_path AS rel_path, e.size_bytes AS size_bytes, e.sha256 AS sha256)
            ) AS files""",
        )

    @property
    def entries(self) -> DataFrame:
        """One row per file in a usable archive; ``rel_path`` is null outside the source tree."""
        return self.usable.selectExpr("archive", "inline(entries)")

    @property
    def tree_files(self) -> DataFrame:
        return self.entries.filter("rel_path IS NOT NULL").drop("entry")

    @property
    def tree_sizes(self) -> DataFrame:
        """Each file's ``status`` with the ``n_files`` and ``total_bytes`` of its source tree."""
        sizes_sql = (
            "coalesce(filter(entries, e -> e.rel_path IS NOT NULL).size_bytes, array())"
        )
        return self.manifests.selectExpr(
            "archive", "status", f"{sizes_sql} AS sizes"
        ).selectExpr(
            "archive",
            "status",
            "bigint(size(sizes)) AS n_files",
            "aggregate(sizes, 0L, (total, size) -> total + size) AS total_bytes",
        )

    @property
    def contents(self) -> DataFrame:
        """One row per distinct requested ``content``, with its ``sha256`` and ``blob_id``."""
        blobs = self.records.filter("archive IS NULL").select(
            "sha256", "blob_id", "content"
        )
        return blobs.dropDuplicates(["sha256"])


def unpack_archives(
    files: DataFrame, git_ids: bool = False, contents_of: str | None = None
) -> UnpackedArchives:
    """Unpack every archive in ``files`` (path, content). Corrupt archives never fail the job.

    A directory listing has a ``folder`` column instead of ``content``. In that case, the unpacking
    task reads each file directly and records its ``checksum`` or read ``error`` in the manifest.

    Set ``git_ids`` to also compute Git blob and tree ids. Set ``contents_of`` to a path suffix to
    include the bytes of matching source files, or to '' to include all of them.
    """
    if "content" in files.columns:
        source_col = F.when(is_archive(), F.col("content")).alias("content")
        inputs = ensure_min_partitions(
            files.select("path", F.octet_length("content").alias("size"), source_col)
        )
    else:
        source_col = F.when(is_archive(), F.col("folder")).alias("folder")
        inputs = repartition_by_size(files.select("path", "size_bytes", source_col))
    decoder = partial(_unpack_rows, git_ids=git_ids, contents_of=contents_of)
    return UnpackedArchives(
        decode_rows(inputs, decoder, f"{_MANIFEST_SCHEMA}, {_CONTENT_SCHEMA}")
    )


def _unpack_rows(
    rows: Iterator[tuple], git_ids: bool, contents_of: str | None
) -> Iterator[dict]:
    emitted_hashes: set[str] = set()
    open_folder_cached = cache(open_folder)
    for path, size, content in rows:
        manifest = {"archive": path, "size_bytes": size}
        if content is None:
            yield {**manifest, "status": "ignored"}
            continue
        if isinstance(content, str):
            content, metadata = _read_file(*open_folder_cached(content), path)
            manifest |= metadata
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = [
                _hash_member(archive, member, git_ids) for member in archive.infolist()
            ]
        except MemoryError:
            raise
        except Exception:
            # Corrupt data raises many unrelated exception types, depending on the codec.
            yield {**manifest, "status": "unreadable"}
            continue
        manifest |= _summarize_members(members, git_ids)
        yield manifest
        if contents_of is None:
            continue
        for entry in manifest.get("entries", ()):
            matches_suffix = entry["rel_path"] is not None and entry[
                "rel_path"
            ].endswith(contents_of)
            if matches_suffix and entry["sha256"] not in emitted_hashes:
                emitted_hashes.add(entry["sha256"])
                data = archive.read(entry["member"])
                yield {
                    "sha256": entry["sha256"],
                    "blob_id": entry["blob_id"],
                    "content": data,
                }


def _read_file(filesystem: fs.FileSystem, root: str, path: str) -> tuple[bytes, dict]:
    """Return a file's bytes (empty if missing or inaccessible) and its manifest metadata."""
    try:
        with filesystem.open_input_stream(root + path, compression=None) as stream:
            content = stream.read()
    except (FileNotFoundError, PermissionError) as error:
        # Other errors may be transient, so let them fail the task and trigger a retry.
        return b"", {"error": str(error)}
    return content, {
        "size_bytes": len(content),
        "checksum": hashlib.sha256(content).hexdigest(),
    }


def _hash_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, git_ids: bool
) -> dict:
    """Hash an archive member in chunks. Reading to EOF also verifies its checksum."""
    sha256 = hashlib.sha256()
    blob_hash = (
        hashlib.sha1(git.object_header("blob", member.file_size)) if git_ids else None
    )
    bytes_read = 0
    with archive.open(member) as stream:
        while chunk := stream.read(_READ_CHUNK_BYTES):
            bytes_read += len(chunk)
            sha256.update(chunk)
            if blob_hash:
                blob_hash.update(chunk)
    if bytes_read != member.file_size:
        raise zipfile.BadZipFile(f"{member.filename} is shorter than declared")
    return {
        "member": member,
        "entry": _decode_member_name(member),
        "size_bytes": bytes_read,
        "sha256": sha256.hexdigest(),
        "blob_id": blob_hash.hexdigest() if blob_hash else None,
    }


def _decode_member_name(member: zipfile.ZipInfo) -> str:
    """Decode the name as UTF-8 even if the UTF-8 flag is unset, falling back to code page 437."""
    if member.flag_bits & 0x800:
        return member.orig_filename
    try:
        return member.orig_filename.encode("cp437").decode()
    except UnicodeDecodeError:
        return member.orig_filename


def _summarize_members(members: list[dict], git_ids: bool) -> dict:
    layout = ArchiveLayout(member["entry"] for member in members)
    if layout.is_unsafe():
        return {"status": "unsafe"}
    root = layout.project_root()
    last_by_name = {m["entry"]: m for m in members if not m["entry"].endswith("/")}
    entries = [
        {**m, "rel_path": get_relative_path(name, root)}
        for name, m in last_by_name.items()
    ]
    blob_ids = {
        e["rel_path"]: e["blob_id"] for e in entries if e["rel_path"] is not None
    }
    return {
        "status": "ok",
        "n_members": len(members),
        "unpacked_bytes": sum(member["size_bytes"] for member in members),
        "root": root,
        "tree_id": git.tree_id(blob_ids) if git_ids else None,
        "entries": entries,
    }
