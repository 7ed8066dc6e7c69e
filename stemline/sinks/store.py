"""A table store with atomic multi-table commits.

Every write goes to a new subfolder. A numbered manifest, the *release* file, then lists the
subfolders that make up each table. Readers use the latest release, so a failed job leaves the
previous snapshot intact, and an overwritten table contains no stale data. Files are never modified
or deleted; :meth:`Store.superseded` lists the folders that a retention policy may remove.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stemline.operators.joins import null_safe_anti_join
from stemline.runtime.files import Folder
from stemline.runtime.parallel import run_concurrently
from stemline.runtime.scratch import COMPACT_PARQUET

MAX_PATCHES = 30
MAX_SMALL_PARTS = 30

# Matches the name of a subfolder written by a release and captures the release number.
PART_NAME = "release-([0-9]+)-[0-9a-f]{12}"

_PATCH_SIDES = ("keys", "rows")
_NO_RELEASE = json.dumps({"number": 0, "tables": {}, "notes": {}})


class Store:
    """The published tables in an output folder. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._releases = Folder(spark, f"{self.folder}/_releases")
        self._known: dict[str, Any] = {}

    def in_session(self, spark: SparkSession) -> Store:
        """Return a shallow copy of the store bound to another session, such as a micro-batch's."""
        store_copy = copy.copy(self)
        store_copy.spark = spark
        return store_copy

    def _latest(self) -> dict[str, Any]:
        """Return the latest release manifest.

        The folder is listed only once. Release numbers are consecutive, so newer releases are
        looked up by number.
        """
        if not self._known:
            filename = self._releases.last_name("[0-9]" * 10 + ".json")
            self._known.update(
                number=int(filename[:10]) - 1 if filename else 0, text=_NO_RELEASE
            )
        number, manifest_json = self._known.copy().values()
        while self._releases.holds(filename := _release_filename(number + 1)):
            number = number + 1
            manifest_json = self._releases.read_text(filename)
        self._known.update(number=number, text=manifest_json)
        return json.loads(manifest_json)

    @property
    def release_number(self) -> int:
        return self._latest()["number"]

    @property
    def notes(self) -> dict[str, Any]:
        """Job metadata committed with the tables, such as settings and progress."""
        return self._latest()["notes"]

    @property
    def tables(self) -> list[str]:
        return sorted(self._latest()["tables"])

    def has(self, name: str) -> bool:
        return name in self.tables

    def version(self, name: str) -> str | None:
        """Return a token that changes whenever the table does, or None if it does not exist."""
        if not self.has(name):
            return None
        table = self._table(name)
        return table["patches"][-1]["rows"] if table["patches"] else table["parts"][-1]

    def locations(self, name: str) -> list[str]:
        """Return the data folders of a table or file output, excluding patches."""
        return [f"{self.folder}/{part}" for part in self._table(name)["parts"]]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later releases do not affect the DataFrame."""
        table = self._table(name)
        if "schema" not in table:
            raise ValueError(
                f"{name!r} is no Parquet table; its files are in {table['parts']}"
            )
        return self._patched(table["schema"], table["parts"], table["patches"])

    def superseded(self) -> list[str]:
        """List folders from earlier or uncommitted releases that no table currently references."""
        unused = []
        for name, table in self._latest()["tables"].items():
            used = {
                *table["parts"],
                *(p[side] for p in table["patches"] for side in _PATCH_SIDES),
            }
            children = Folder(self.spark, f"{self.folder}/{name}").names()
            parts = [
                f"{name}/{child}" for child in children if child.startswith("release-")
            ]
            unused += [f"{self.folder}/{part}" for part in parts if part not in used]
        return unused

    def compact(self, name: str) -> None:
        """Compact a table's accumulated appends and patches into a single folder."""
        with self.release() as release:
            release.replace(name, self.read(name))

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage writes, then run them concurrently and commit when the block exits normally."""
        release = Release(self, self._latest())
        yield release
        run_concurrently(self.spark, *release.writes)
        self.publish(release.state)

    def publish(self, manifest: dict[str, Any]) -> None:
        """Commit a manifest to make its tables visible. Fails if another job committed first."""
        self._releases.create_text(
            _release_filename(manifest["number"]), json.dumps(manifest, indent=1)
        )

    def _table(self, name: str) -> dict[str, Any]:
        tables = self._latest()["tables"]
        if name not in tables:
            raise LookupError(
                f"{self.folder} has no table {name!r}, only {sorted(tables)}"
            )
        return tables[name]

    def _scan(self, schema: str, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(json.loads(schema)))
        return reader.parquet(*[f"{self.folder}/{part}" for part in parts])

    def _patched(
        self, schema: str, parts: Sequence[str], patches: Sequence[dict]
    ) -> DataFrame:
        """Merge patches on read, dropping rows whose key appears in a later patch.

        The query plan does not grow with the number of patches.
        """
        if not patches:
            return self._scan(schema, parts)
        key_columns = patches[0]["key_columns"]
        release_number = F.regexp_extract(
            "_metadata.file_path", f"/{PART_NAME}/[^/]*$", 1
        ).cast("long")
        keys, rows = (
            self._scan(schema, [patch[side] for patch in patches]).withColumn(
                "_release", release_number
            )
            for side in _PATCH_SIDES
        )
        if len(patches) > 1:
            latest_per_key = keys.groupBy(F.struct(*key_columns).alias("_key")).agg(
                F.expr("max(_release) AS _last")
            )
            is_superseded = (F.struct(*key_columns) == F.col("_key")) & F.expr(
                "_release < _last"
            )
            rows = rows.join(latest_per_key, is_superseded, "left_anti")
        rows = rows.drop("_release")
        if not parts:
            return rows
        return null_safe_anti_join(
            self._scan(schema, parts), keys.select(*key_columns)
        ).unionByName(rows)


def _release_filename(number: int) -> str:
    return f"{number:010d}.json"


def _parquet_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(**COMPACT_PARQUET)


class Release:
    """The changes staged for one commit to a :class:`Store`. Other tables are unaffected."""

    def __init__(self, store: Store, previous_manifest: dict[str, Any]):
        self._store = store
        self.state = {**previous_manifest, "number": previous_manifest["number"] + 1}
        self.writes: list[Callable[[], None]] = []

    def note(self, name: str, value: Any) -> None:
        self.state["notes"][name] = value

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a table. Partitioned tables do not support later appends or patches."""
        writer = (
            _parquet_writer(rows).partitionBy(*partition_by)
            if partition_by
            else _parquet_writer(rows)
        )
        self.replace_files(name, writer.parquet)
        self.state["tables"][name]["schema"] = rows.schema.json()

    def replace_now(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a replacement table eagerly and read it back for use by downstream tables."""
        self.replace(name, rows)
        self.writes.pop()()
        table = self.state["tables"][name]
        return self._store._scan(table["schema"], table["parts"])

    def replace_files(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Overwrite an output in any file format; ``write_fn`` receives the destination folder."""
        self.state["tables"][name] = {
            "parts": [self._plan(name, write_fn)],
            "patches": [],
        }

    def withdraw(self, *names: str) -> None:
        """Drop tables from this and later releases."""
        for name in names:
            self.state["tables"].pop(name, None)

    def append(self, name: str, rows: DataFrame) -> None:
        empty_table = {"schema": rows.schema.json(), "parts": [], "patches": []}
        table = self.state["tables"].setdefault(name, empty_table)
        if table["patches"]:
            raise ValueError(
                f"compact the patched table {name!r} before appending to it"
            )
        table["parts"].append(self._plan(name, _parquet_writer(rows).parquet))

    def append_batch(self, name: str, rows: DataFrame) -> None:
        """Append a micro-batch, periodically compacting the latest parts to limit small files."""
        table = self.state["tables"].get(name, {})
        n_small_parts = table.get("small_parts", 0)
        should_compact = n_small_parts >= MAX_SMALL_PARTS
        if should_compact:
            rows = self._store._scan(
                table["schema"], table["parts"][-n_small_parts:]
            ).unionByName(rows)
            del table["parts"][-n_small_parts:]
        self.append(name, rows)
        self.state["tables"][name]["small_parts"] = (
            0 if should_compact else n_small_parts + 1
        )

    def patch(self, name: str, keys: DataFrame, rows: DataFrame) -> None:
        """Upsert: delete the rows matching ``keys`` and insert ``rows``, without a full rewrite.

        The table adopts the schema of ``rows``, whose columns must be a subset of the table's. All
        patches of a table must use the same key columns. Once a generation reaches MAX_PATCHES
        patches, they are compacted into one patch of the next generation. Each row is rewritten
        once per generation, so amortized patch cost is not proportional to the patch history.
        """
        table = self.state["tables"].get(name)
        if table is None:
            self.append(name, rows)
            return
        schema = rows.schema.json()
        patches = table["patches"]
        generation, to_compact = 0, []
        while (
            len(
                generation_patches := [
                    p for p in patches if p.get("generation", 0) == generation
                ]
            )
            >= MAX_PATCHES
        ):
            generation, to_compact = generation + 1, generation_patches + to_compact
        if to_compact:
            previous_keys = self._store._scan(
                schema, [patch["keys"] for patch in to_compact]
            )
            rows = null_safe_anti_join(
                self._store._patched(schema, [], to_compact), keys
            ).unionByName(rows)
            keys = previous_keys.select(*keys.columns).unionByName(keys).distinct()
            del patches[-len(to_compact) :]
        table["schema"] = schema
        patches.append(
            {
                "generation": generation,
                "key_columns": keys.columns,
                "keys": self._plan(name, _parquet_writer(keys).parquet),
                "rows": self._plan(name, _parquet_writer(rows).parquet),
            }
        )

    def _plan(self, name: str, write_fn: Callable[[str], None]) -> str:
        part = f"{name}/release-{self.state['number']}-{uuid.uuid4().hex[:12]}"
        self.writes.append(lambda: write_fn(f"{self._store.folder}/{part}"))
        return part
