"""Stored tables that change together.

A store is a folder.  Each write goes to a new folder of Parquet files under
``data``; a small file under ``versions`` then names the folders that make up every
table.  The version with the highest number is the current one, so all tables of a
:class:`Draft` appear at once when it is published.  A run that stops before leaves
only folders that no version names, and readers keep finding the previous tables.

A table can be cut into parts, such as months.  Replacing some parts writes only
these; the others keep their files.  Older versions stay until their folders are
deleted by whoever runs the store, and can be restored until then.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Column that cuts a frame into parts when it is written; it is not stored.
PART = "_part"
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Table:
    """Schema as JSON text, and the folder of each part; a table that isn't cut has one part named ''."""

    schema: str
    parts: dict[str, str]


@dataclass(frozen=True)
class Version:
    """All tables at one time, and notes that their writers keep with them."""

    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict[str, dict[str, str]] = field(default_factory=dict)


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._jvm = spark.sparkContext._jvm

    def _path(self, *names: str):
        path = self._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *names]))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def folders(self, *names: str) -> list[str]:
        """Names inside a folder of the store; none when it doesn't exist."""
        path, files = self._path(*names)
        return sorted(status.getPath().getName() for status in files.listStatus(path)) if files.exists(path) else []

    def latest(self) -> int:
        """Number of the current version; 0 before anything was published."""
        return max((int(name[:-5]) for name in self.folders("versions") if name.endswith(".json")), default=0)

    def version(self, number: int | None = None) -> Version:
        """The current version, or an earlier one by its number; 0 is the empty store."""
        number = self.latest() if number is None else number
        if number == 0:
            return Version()
        path, files = self._path("versions", f"{number:08d}.json")
        stream = files.open(path)
        try:
            content = json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Version({name: Table(**table) for name, table in content["tables"].items()}, content["notes"])

    def read(self, name: str, version: Version | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """A table, or some of its parts."""
        tables = (version or self.version()).tables
        if name not in tables:
            raise KeyError(f"no table {name} in {self.root}")
        table = tables[name]
        schema = StructType.fromJson(json.loads(table.schema))
        chosen = sorted(set(table.parts) if parts is None else set(table.parts) & set(parts))
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{table.parts[part]}" for part in chosen])

    def draft(self) -> Draft:
        return Draft(self)

    def publish(self, version: Version, after: int) -> int:
        """Make ``version`` the current one.  Fails if another run published since number ``after`` was current."""
        content = {"tables": {name: vars(table) for name, table in version.tables.items()}, "notes": version.notes}
        made, files = self._path("versions", f".{uuid4().hex}")
        stream = files.create(made, False)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        target, _ = self._path("versions", f"{after + 1:08d}.json")
        if files.exists(target) or not files.rename(made, target):
            raise RuntimeError(f"{self.root} was changed by another run; start this one again")
        return after + 1

    def restore(self, number: int) -> int:
        """Bring all tables back to an earlier version, as a new one.  Doing it twice gives the same tables."""
        return self.publish(self.version(number), self.latest())


class Draft:
    """Changes to a store that nobody else sees until they are published."""

    def __init__(self, store: Store):
        self.store, self.base = store, store.latest()
        self.before = store.version(self.base)
        self.now = Version(dict(self.before.tables), dict(self.before.notes))

    def __contains__(self, name: str) -> bool:
        return name in self.now.tables

    def parts(self, name: str) -> dict[str, str]:
        return self.now.tables[name].parts if name in self else {}

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        return self.store.read(name, self.now, parts)

    def replace(self, name: str, df: DataFrame, parts: Iterable[str] | None = None, shuffle: bool = True) -> DataFrame:
        """Replace a table whole, or only the given ``parts``, and return what was written.

        A frame with a column ``_part`` is cut by it.  A given part without rows
        disappears; rows of other parts than the given ones are an error.  Large
        frames are best written without a shuffle: each task then makes a file of
        its own for every part that it holds rows of.
        """
        folder = f"data/{name}-{uuid4().hex}"
        path = f"{self.store.root}/{folder}"
        if PART in df.columns:
            # Rebalancing makes files of a fair size, also where one part holds most of the rows.
            dealt = df.hint("rebalance", F.col(PART)) if shuffle else df
            dealt.write.partitionBy(PART).parquet(path, compression=COMPRESSION)
            written = {f[len(PART) + 1 :]: f"{folder}/{f}" for f in self.store.folders(folder) if f.startswith(f"{PART}=")}
        else:
            df.write.parquet(path, compression=COMPRESSION)
            written = {"": folder}
        kept = {}
        if parts is not None:
            if not set(written) <= set(parts):
                raise ValueError(f"rows of {name} outside the parts to replace: {sorted(set(written) - set(parts))}")
            kept = {part: place for part, place in self.parts(name).items() if part not in set(parts)}
        schema = df.drop(PART).schema.json()
        self.now.tables[name] = Table(schema, {**kept, **written})
        return self.read(name, written)

    def changed_parts(self, name: str) -> set[str]:
        """Parts that this draft wrote or took away."""
        old = self.before.tables[name].parts if name in self.before.tables else {}
        return {part for part, _ in set(old.items()) ^ set(self.parts(name).items())}

    def publish(self) -> int:
        """Make all changes visible at once; without changes there is no new version."""
        return self.base if self.now == self.before else self.store.publish(self.now, self.base)
