"""A point store that stays small while streams write to it.

A small file, the manifest, names the folders that make up the store: one for each
day, without replaced writes, and those loaded since the last upkeep.  Loads and
upkeep write new folders and then publish the next manifest, which can't exist yet.
Readers take the newest one, so they move on by themselves, and a run that breaks off
leaves only folders that nobody reads.  A manifest also says which micro-batches it
holds, so that a restarted stream loads none twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalytics.operators.points import resolve_latest
from thermalytics.session import create_file, file_names, read_file, remove_folder
from thermalytics.sources.points import POINT_KEY

EMPTY = {"days": {}, "loads": [], "batches": {}}


class LiveStore:
    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = POINT_KEY, order: str = "arrival"):
        """The store at ``path``.  ``key`` holds ``ts``; of rows with equal keys the greatest ``order`` counts."""
        self.spark, self.path, self.key, self.order = spark, path, list(key), order
        self._made: set[str] = set()
        self._retired: set[str] = set()

    def _newest(self) -> tuple[int, dict]:
        folder = f"{self.path}/manifests"
        version = max((int(name) for name in file_names(self.spark, folder) if name.isdigit()), default=0)
        return version, json.loads(read_file(self.spark, f"{folder}/{version}")) if version else EMPTY

    def _publish(self, change: Callable[[dict], dict]) -> None:
        """Publish the newest manifest with a change; start again if another run was faster."""
        while True:
            version, manifest = self._newest()
            try:
                create_file(self.spark, f"{self.path}/manifests/{version + 1}", json.dumps(change(manifest)))
                return
            except FileExistsError:
                continue

    def _new_folder(self) -> str:
        self._made.add(folder := f"data/{uuid.uuid4().hex}")
        return folder

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _latest(self, rows: DataFrame) -> DataFrame:
        return resolve_latest(rows, self.key, self.order, [c for c in rows.columns if c not in self.key]).select(*rows.columns)

    def load(self, batch: DataFrame, writer: str, number: int) -> None:
        """Add a micro-batch; ``writer`` names its stream, whose ``number`` grows.  A repeated one adds nothing."""
        if self._newest()[1]["batches"].get(writer, -1) >= number:
            return
        folder = self._new_folder()
        self._latest(batch).write.parquet(f"{self.path}/{folder}")
        self._publish(lambda m: m | {"loads": [*m["loads"], folder], "batches": m["batches"] | {writer: number}})

    def upkeep(self) -> None:
        """Drop replaced writes.  Only the days that loads touched since the last upkeep are written anew."""
        _, manifest = self._newest()
        loads = manifest["loads"]
        if not loads:
            return
        day = F.date_format("ts", "yyyy-MM-dd")
        rows = self._rows(loads)
        # A load touches few days, and a store has one folder for each of its days.
        days = [r.day for r in rows.select(day.alias("day")).distinct().collect()]
        old = [manifest["days"][d] for d in days if d in manifest["days"]]
        folder = self._new_folder()
        (self._latest(rows.unionByName(self._rows(old)) if old else rows).withColumn("day", day).hint("rebalance", "day")
         .write.partitionBy("day").parquet(f"{self.path}/{folder}"))
        written = {d: f"{folder}/day={d}" for d in days}
        self._publish(lambda m: m | {"days": m["days"] | written, "loads": [x for x in m["loads"] if x not in loads]})
        self._retire()

    def _retire(self) -> None:
        """Remove this run's folders that have been out of use since the upkeep before; readers may still be at newer ones."""
        manifest = self._newest()[1]
        used = {x.split("/day=")[0] for x in [*manifest["loads"], *manifest["days"].values()]}
        for folder in self._retired:
            remove_folder(self.spark, f"{self.path}/{folder}")
        self._made -= self._retired
        self._retired = self._made - used

    def stored(self, first_day: str | None = None, last_day: str | None = None) -> DataFrame | None:
        """All rows that are stored, of the given days; None before the first load.  Other days are not read."""
        manifest = self._newest()[1]
        folders = [x for day, x in manifest["days"].items() if (first_day or day) <= day <= (last_day or day)]
        if not folders and not manifest["loads"]:
            return None
        rows = self._rows([*folders, *manifest["loads"]])
        day = F.date_format("ts", "yyyy-MM-dd")
        if first_day:
            rows = rows.where(day >= first_day)
        return rows.where(day <= last_day) if last_day else rows

    def points(self, first_day: str | None = None, last_day: str | None = None) -> DataFrame | None:
        """The current row of each key, of the given days."""
        rows = self.stored(first_day, last_day)
        return None if rows is None else self._latest(rows)
