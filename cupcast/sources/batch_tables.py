"""Parquet tables with micro-batch appends whose cost is proportional to the batch size.

Each batch is written as a separate part, and a numbered manifest lists the active parts.
Size-tiered compaction merges parts of similar size. This keeps the part count low as batches
accumulate, and each row is rewritten only a logarithmic number of times.
"""

import json
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from cupcast.sources.folders import Folder
from cupcast.sources.literals import create_literal_table
from cupcast.sources.tables import read_parquet

PARTS_PER_MERGE = 8


class Manifest(NamedTuple):
    """Table state after batch `number`: the batch name and the row count of each active part."""

    number: int
    batch_name: str | None
    parts: dict[str, int]


class BatchTable:
    """A single-writer table. Retrying the last batch after a failure is idempotent."""

    def __init__(self, folder: Folder, schema: str | None = None):
        self.folder = folder
        self.schema = schema
        self._manifests = folder / "manifests"

    def exists(self) -> bool:
        return self._manifest_exists(1)

    def read(self) -> DataFrame:
        if parts := self.manifest().parts:
            return self._read(parts)
        return create_literal_table(self.folder.spark, [], self.schema)

    def manifest(self) -> Manifest:
        """Return the latest manifest. Versions are contiguous, so bisection avoids a listing."""
        high = 1
        while self._manifest_exists(high):
            high *= 2
        latest = bisect_left(
            range(1, high), True, key=lambda n: not self._manifest_exists(n)
        )
        if not latest:
            return Manifest(0, None, {})
        return Manifest(**json.loads(self._manifests.content(f"{latest}.json")))

    def append(
        self,
        df: DataFrame,
        batch_name: str,
        reducer: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append a batch unless a previous attempt already committed it.

        `reducer` is applied before every write, e.g. to deduplicate by key. Its result must not
        depend on how the rows are batched, and readers must apply it again.
        """
        version, last_batch_name, parts = self.manifest()
        if last_batch_name == batch_name:
            return
        new_part = self._write(reducer(df), version + 1)
        parts = {
            name: size for name, size in (parts | new_part).items() if size
        } or new_part
        while to_compact := _select_parts_to_compact(parts):
            remaining_parts = {
                name: size for name, size in parts.items() if name not in to_compact
            }
            parts = remaining_parts | self._write(
                reducer(self._read(to_compact)), version + 1
            )
        manifest = Manifest(version + 1, batch_name, parts)
        self._manifests.publish(
            f"{manifest.number}.json", json.dumps(manifest._asdict()).encode()
        )

    def superseded(self) -> list[Folder]:
        """Return parts that the latest manifest does not reference, excluding in-flight batches."""
        version, _, active_parts = self.manifest()
        finished = (
            p
            for p in self.folder.glob("batch-*")
            if int(p.name.split("-")[1]) <= version
        )
        return [part for part in finished if part.name not in active_parts]

    def _manifest_exists(self, version: int) -> bool:
        return (self._manifests / f"{version}.json").exists()

    def _read(self, part_names: Iterable[str]) -> DataFrame:
        return read_parquet([self.folder / name for name in part_names], self.schema)

    def _write(self, df: DataFrame, version: int) -> dict[str, int]:
        part = self.folder / f"batch-{version:08d}-{uuid4().hex}"
        df.write.parquet(part.path)
        return {part.name: read_parquet([part], df.schema).count()}


def _select_parts_to_compact(parts: dict[str, int]) -> list[str]:
    """Return the part names of the first size tier with enough parts to compact, if any."""
    parts_by_tier = defaultdict(list)
    for name, size in parts.items():
        parts_by_tier[int(math.log(size + 1, PARTS_PER_MERGE))].append(name)
    return next(
        (names for names in parts_by_tier.values() if len(names) >= PARTS_PER_MERGE), []
    )
