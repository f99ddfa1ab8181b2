"""Tables that change as a whole, for their readers and after a stop.

A release is a set of named parts: tables, or the partitions of one table.  New
contents go to folders of their own; a small numbered file that names the folder
of each part then makes them all visible at once, by one rename.  A run that
stops before that leaves the last release as it was.  Folders no longer in use
stay until their owner removes them (``unused_folders``).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vidlake.sinks.files import HadoopFs

RELEASES = "_releases"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _version() -> str:
    # Named like a partition, so that partitions of several versions can be read as one table.
    return f"version={uuid.uuid4().hex[:12]}"


class Release:
    """The latest release under ``root``, and the parts written for the next one."""

    def __init__(self, spark: SparkSession, root: str, source: str = "parquet",
                 write_options: dict | None = None, read_options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._source, self._write_options, self._read_options = source, write_options or {}, read_options or {}
        self._fs = HadoopFs(spark, self.root)
        self._load()

    def _load(self) -> None:
        folder = f"{self.root}/{RELEASES}"
        done = [p.rsplit("/", 1)[1] for p in self._fs.list_files(folder)] if self._fs.exists(folder) else []
        self.number = max((int(name[:-5]) for name in done if name[:1].isdigit() and name.endswith(".json")), default=0)
        content = json.loads(self._fs.read_text(self._file(self.number))) if self.number else {}
        self._parts: dict[str, dict] = content.get("parts", {})
        self.notes: dict = content.get("notes", {})

    def _file(self, number: int) -> str:
        return f"{self.root}/{RELEASES}/{number:09d}.json"

    def __contains__(self, part: str) -> bool:
        return part in self._parts

    def write(self, part: str, df: DataFrame) -> None:
        """Write the next contents of one part."""
        path = f"{_version()}/{part}"
        df.write.format(self._source).options(**self._write_options).save(f"{self.root}/{path}")
        self._parts[part] = {"folder": path, "schema": df.schema.json()}

    def keep(self, part: str, name: str) -> None:
        """Keep the present contents of a part under another name as well; nothing is copied."""
        self._parts[name] = self._parts[part]

    def write_partitions(self, df: DataFrame, column: str, values: Iterable) -> None:
        """Write the rows of the partitions ``column = value``; those without rows become empty."""
        folder = _version()
        df.write.partitionBy(column).format(self._source).options(**self._write_options).save(f"{self.root}/{folder}")
        written = self._fs.list_names(f"{self.root}/{folder}")
        for part in (f"{column}={NULL_PARTITION if value is None else value}" for value in values):
            self._parts.pop(part, None)
            if part in written:
                self._parts[part] = {"folder": f"{folder}/{part}", "schema": df.drop(column).schema.json()}

    def publish(self, **notes) -> None:
        """Make all parts written since the last release visible, with ``notes`` about them.

        Fails if another run published in the meantime.
        """
        self.notes |= notes
        text = json.dumps({"parts": self._parts, "notes": self.notes}, indent=1)
        draft = f"{self.root}/{RELEASES}/_{uuid.uuid4().hex}"
        self._fs.write_text(draft, text)
        self._fs.move(draft, self._file(self.number + 1))
        self._load()

    def read(self, part: str) -> DataFrame:
        """One part, as last written or published."""
        found = self._parts[part]
        schema = StructType.fromJson(json.loads(found["schema"]))
        return self._reader().schema(schema).load(f"{self.root}/{found['folder']}")

    def read_partitions(self, column: str, schema: StructType) -> DataFrame:
        """All partitions by ``column`` as one table; a filter on the column selects folders."""
        folders = [f"{self.root}/{found['folder']}" for part, found in sorted(self._parts.items())
                   if part.startswith(f"{column}=")]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)  # the limit lets Spark plan the empty table away
        return self._reader().schema(schema).option("basePath", self.root).load(folders).select(*schema.names)

    def _reader(self):
        return self.spark.read.format(self._source).options(**self._read_options)

    def unused_folders(self) -> list[str]:
        """Folders that the latest release does not name: older contents, and those of runs that stopped."""
        used = {found["folder"].split("/")[0] for found in self._parts.values()}
        return sorted(f"{self.root}/{name}" for name in self._fs.list_names(self.root)
                      if name.startswith("version=") and name not in used)


def read_release(spark: SparkSession, root: str, part: str = "staged", **options) -> DataFrame:
    """A part of the latest release under ``root``."""
    return Release(spark, root, **options).read(part)
