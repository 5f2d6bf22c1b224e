"""Tables that grow by one segment per micro-batch and stay in few files.

A micro-batch writes each of its tables to a folder of its own and then
commits them together with a new manifest, which lists the segments that
count.  Until then readers see nothing of it, and a replay writes the same
folders again.  A micro-batch that is already committed is not stored twice.

Once several segments of a level exist, they are merged into one of the next
level, so that a store has a number of segments that grows with the logarithm
of its age, and every row is rewritten that often.  A merge, too, counts from
the moment its manifest is written.

The manifest also says which keys each segment holds.  Readers choose the
segments they need from it before anything is planned, and rows of a batch
that a later segment stores again are left out.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

# Segments of one level that are merged, manifests kept, and bytes of a merged file.
FAN = 8
MANIFESTS = 4
FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Table:
    """A stored table.

    ``key`` names its partition and batch columns where a later segment
    replaces the batches it stores again.  ``order`` sorts merged files, so
    that their statistics narrow down later reads.  ``reduce`` shrinks the
    rows of several segments to those still needed.
    """

    schema: StructType | str
    key: tuple[str, str] | None = None
    order: tuple[str, ...] = ()
    reduce: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class Segment:
    """What one committed write holds: ``ranges`` are (partition, first batch, last batch), ``facts`` the writer's notes."""

    name: str
    number: int
    level: int = 0
    tables: tuple[str, ...] = ()
    ranges: tuple[tuple[int, int, int], ...] = ()
    facts: dict = field(default_factory=dict)


def joined(ranges: Iterable[tuple[int, int, int]]) -> tuple[tuple[int, int, int], ...]:
    """Ranges of batches with those that touch or overlap made one."""
    out: list[tuple[int, int, int]] = []
    for partition, first, last in sorted(ranges):
        if out and out[-1][0] == partition and first <= out[-1][2] + 1:
            out[-1] = (partition, out[-1][1], max(last, out[-1][2]))
        else:
            out.append((partition, first, last))
    return tuple(out)


class SegmentStore:
    """Named tables under one root folder, written by one job at a time."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, Table],
                 merge_facts: Callable[[list[dict]], dict] = lambda facts: {}) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        self.schemas = {name: StructType.fromDDL(t.schema) if isinstance(t.schema, str) else t.schema for name, t in tables.items()}
        self.merge_facts = merge_facts
        self._made: set[str] = set()
        self._outdated: list[str] = []

    # Files

    def _at(self, path: str):
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def path(self, table: str, segment: str) -> str:
        return f"{self.root}/{table}/{segment}"

    def _manifest(self) -> dict:
        found = {"version": 0, "segments": []}
        for slot in range(MANIFESTS):
            fs, path = self._at(f"{self.root}/manifest/{slot}.json")
            if not fs.exists(path):
                continue
            stream = fs.open(path)
            try:
                manifest = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            except ValueError:  # cut off while it was written: the one before still counts
                continue
            finally:
                stream.close()
            found = max(found, manifest, key=lambda m: m["version"])
        return found

    def _publish(self, segments: Iterable[Segment]) -> None:
        version = self._manifest()["version"] + 1
        text = json.dumps({"version": version, "segments": [vars(s) for s in segments]})
        fs, path = self._at(f"{self.root}/manifest/{version % MANIFESTS}.json")
        stream = fs.create(path, True)
        stream.write(bytearray(text.encode()))
        stream.close()

    # Reading

    def segments(self) -> list[Segment]:
        """The committed segments, oldest first."""
        return [
            Segment(s["name"], s["number"], s["level"], tuple(s["tables"]), tuple(map(tuple, s["ranges"])), s["facts"])
            for s in self._manifest()["segments"]
        ]

    def next_number(self) -> int:
        """The number of the segment that is written next; a replay writes the same one."""
        return max((s.number for s in self.segments()), default=-1) + 1

    def last_batches(self) -> dict[int, int]:
        """The newest batch of every partition."""
        last: dict[int, int] = {}
        for segment in self.segments():
            for partition, _, end in segment.ranges:
                last[partition] = max(end, last.get(partition, end))
        return last

    def _rows(self, name: str, segments: list[Segment]) -> DataFrame:
        """Rows of some segments, each with the number of the ``segment`` that stored it; typed and empty where there is none."""
        schema = StructType([*self.schemas[name].fields]).add("segment", LongType())
        paths = [self.path(name, s.name) for s in segments if name in s.tables]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, name: str, segments: list[Segment] | None = None) -> DataFrame:
        """The current rows of a table, of all segments or of those given."""
        return self._current(name, segments).drop("segment")

    def _current(self, name: str, segments: list[Segment] | None) -> DataFrame:
        known = self.segments()
        chosen = known if segments is None else segments
        rows, key = self._rows(name, chosen), self.tables[name].key
        if key is None:
            return rows
        # Only batches that two segments hold need a look at each row.
        again = [
            (later.number, partition, first, last)
            for later in known if name in later.tables for partition, first, last in later.ranges
            if any(s.number < later.number and p == partition and a <= last and first <= b for s in chosen for p, a, b in s.ranges)
        ]
        if not again:
            return rows
        later = self.spark.createDataFrame(again, "_segment bigint, _partition int, _first bigint, _last bigint")
        replaced = (
            (F.col(key[0]) == F.col("_partition")) & F.col(key[1]).between(F.col("_first"), F.col("_last"))
            & (F.col("segment") < F.col("_segment"))
        )
        return rows.join(F.broadcast(later), replaced, "left_anti")

    # Writing

    def commit(self, tables: dict[str, DataFrame], written: Iterable[str] = (), ranges: Iterable[tuple[int, int, int]] = (),
               facts: dict | None = None, before_write: Callable[[str], None] | None = None) -> None:
        """Store the tables of one micro-batch at the same time, then make them count together.

        ``written`` names tables that ``write`` has stored for it already.
        """
        number = self.next_number()

        def write(table: str) -> None:
            if before_write is not None:
                before_write(table)
            self.write(table, tables[table], number)

        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            list(pool.map(write, tables))
        segments = [*self.segments(), Segment(f"s{number:09d}", number, 0, (*written, *tables), tuple(ranges), facts or {})]
        self._publish(segments)
        while len(segments) >= FAN and len({s.level for s in segments[-FAN:]}) == 1:
            segments = self.merge(FAN)

    def write(self, table: str, rows: DataFrame, number: int, segment: str | None = None) -> DataFrame:
        """Write rows of a segment that is not committed yet, and read them back."""
        path = self.path(table, segment or f"s{number:09d}")
        schema = self.schemas[table]
        rows.select(*schema.fieldNames(), F.lit(number).cast("bigint").alias("segment")).write.mode("overwrite").parquet(path)
        self._made.add(path)
        return self.spark.read.schema(schema).parquet(path)

    def merge(self, newest: int | None = None) -> list[Segment]:
        """Merge the ``newest`` segments (all, if not given) into one; returns the segments that count from then on."""
        segments = self.segments()
        group = segments[-newest:] if newest else segments
        if not group:
            return segments
        number, level = group[-1].number, 1 + max(s.level for s in group)
        name = f"m{group[0].number:09d}-{number:09d}-{level}"
        tables = tuple(t for t in self.tables if any(t in s.tables for s in group))
        for table in tables:
            how = self.tables[table]
            rows = self.read(table, group)
            size = sum(fs.getContentSummary(path).getLength() for fs, path in (self._at(self.path(table, s.name)) for s in group if table in s.tables))
            files = 1 + size // FILE_BYTES
            rows = how.reduce(rows) if how.reduce else rows
            rows = rows.repartitionByRange(files, *how.order).sortWithinPartitions(*how.order) if how.order else rows.repartition(files)
            self.write(table, rows, number, name)
        merged = Segment(name, number, level, tables, joined(r for s in group for r in s.ranges), self.merge_facts([s.facts for s in group]))
        segments = [*segments[: len(segments) - len(group)], merged]
        self._publish(segments)
        self._drop([self.path(t, s.name) for s in group for t in s.tables])
        return segments

    def _drop(self, merged: list[str]) -> None:
        """Remove what the merge before this one replaced, as far as this run wrote it; readers may still use the newest."""
        for path in self._outdated:
            fs, jpath = self._at(path)
            fs.delete(jpath, True)
        self._outdated = [p for p in merged if p in self._made]
