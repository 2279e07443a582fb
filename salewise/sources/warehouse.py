"""Warehouse storage: the four tables on Parquet (tested) or over JDBC.

Parquet layout under one root folder::

    <root>/<table>/piece=<name>/        rows of categories, products, customers, sales, with their load's number
    <root>/_handled/piece=<name>/       id (+ new sale_id) of every message that a load handled
    <root>/_quarantine/piece=<name>/    rejected messages, whole, with their reason
    <root>/_commits/<number>.json       what is in the warehouse after load 1, 2, ...
    <root>/_staging/<name>/             steps of a running load, removed when it is done

A load writes its rows as a piece of every table (members first, then facts) and only then its commit, so a load that fails half-way is invisible. Loads are numbered
without gaps and no number can be taken twice. Of loads that run at the same time, one gets the
next number; the others look again for members that it created and number their rows anew.

Loads that are waiting can be made together (:meth:`ParquetWarehouse.load_backlog`): they share one commit and
one piece, in which each can have files of its own (``<piece>/part=<number>/``) in the four tables.

A merge writes all pieces as one, and a commit in which all earlier loads point to it. Readers go on
with the files that they began with. Rows, ids and the number of each row's load stay the same.

Merged and imported products and customers lie in folders by a hash of their natural key
(``<piece>/slot=<number>/``), more of them the larger the table is. A load reads only those that its events name.
"""

from __future__ import annotations

import datetime as _dt
import itertools
import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salewise.operators import events as E
from salewise.operators import normalise as NM
from salewise.operators.ordering import exclusive_prefix_sum
from salewise.operators.warehouse_reports import WarehouseFrames
from salewise.schemas import CUSTOMER_KEY, EVENT_FIELDS, MESSAGE_SCHEMA, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from salewise.sources.scratch import at_once

MESSAGE_ID = ["topic", "partition", "offset"]
#: Tables whose rows are looked up by natural key: the key's columns, and the event fields that hold it.
MEMBER_KEYS = {"products": (["product_name"], ["product_name"]), "customers": (CUSTOMER_KEY, NM.CUSTOMER_EVENT_KEY)}
MOST_SLOTS = 4096  # a power of two, as all numbers of slots are
LOAD_BITS = 40  # of loads that are made together, each has so many bits for the order of its messages


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def _numbered(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("load", T.LongType())])


HANDLED_SCHEMA = _struct(topic=T.StringType(), partition=T.IntegerType(), offset=T.LongType(), sale_id=T.LongType())
QUARANTINE_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("reason", T.StringType())])
STORED = {**WAREHOUSE_SCHEMAS, "_handled": HANDLED_SCHEMA, "_quarantine": QUARANTINE_SCHEMA}
COMMIT_SCHEMA = _struct(
    number=T.LongType(), load_id=T.StringType(), committed_at=T.TimestampType(), piece=T.StringType(), merge=T.BooleanType(),
    messages=T.LongType(), facts=T.LongType(), rejected=T.LongType(),
    ranges=T.ArrayType(_struct(topic=T.StringType(), partition=T.IntegerType(), first=T.LongType(), last=T.LongType())),
    last_ids=_struct(**dict.fromkeys(WAREHOUSE_TABLES, T.LongType())),
)


def _slot(columns: list[str], slots: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


@dataclass
class LoadReport:
    """What one load wrote: rows appended per table and the rejected messages."""

    load_id: str
    appended: dict[str, int]
    rejected: int
    skipped: bool = False


class ParquetWarehouse:
    _turns: dict[str, threading.Lock] = defaultdict(threading.Lock)

    def __init__(self, spark: SparkSession, root: str, members_per_slot: int = 200_000) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.members_per_slot = members_per_slot
        self._made: set[str] = set()  # names of pieces written through this object
        self._turn = self._turns[self.root]  # loads of one process wait for each other instead of trying in vain

    # -------------------------------------------------------------- files

    def _path(self, name: str):
        """A path below the root and its file system, as Hadoop objects."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path, files = self._path(folder)
        return [x.getPath().getName() for x in files.listStatus(path)] if files.exists(path) else []

    def _remove(self, name: str) -> None:
        """Remove a folder that this object has written."""
        path, files = self._path(name)
        files.delete(path, True)

    def _remove_piece(self, piece: str) -> None:
        for name in STORED:
            self._remove(f"{name}/piece={piece}")
        self._made.discard(piece)

    # -------------------------------------------------------------- commits

    def _history(self) -> list[dict]:
        """All completed loads by number, as the newest merge and the commits after it describe them."""
        numbers = sorted(int(n[:-5]) for n in self._names("_commits") if n.endswith(".json"))
        merges = [int(n) for n in self._names("_merges")]  # spares reading what is older
        paths = [f"{self.root}/_commits/{n:012d}.json" for n in numbers if n >= max(merges, default=0)]
        if not paths:
            return []
        text = self.spark.read.text(paths, wholetext=True).collect()
        commits = sorted((json.loads(r.value) for r in text), key=lambda c: c["number"])
        newest = max((i for i, c in enumerate(commits) if c["merge"]), default=0)
        loads = [load for c in commits[newest:] for load in c["loads"]]
        last = max([commits[-1]["number"], *(load["number"] for load in loads)])  # a commit has the number of its first load
        return [{**load, "next": last + 1} for load in loads]

    def _take_number(self, number: int, loads: list[dict], merge: bool = False) -> bool:
        """Make commit ``number``, unless it exists. The file appears whole or not at all."""
        jvm = self.spark.sparkContext._jvm
        final, files = self._path(f"_commits/{number:012d}.json")
        draft, _ = self._path(f"_staging/commit-{uuid.uuid4().hex}")
        out = files.create(draft)
        out.write(bytearray(json.dumps({"number": number, "merge": merge, "loads": loads}).encode()))
        out.close()
        files.mkdirs(final.getParent())
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        never_overwrite = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(context.makeQualified(draft), context.makeQualified(final), never_overwrite)
        except Py4JJavaError as e:
            if "FileAlreadyExists" not in e.java_exception.getClass().getName():
                raise
            files.delete(draft, False)
            return False
        return True

    def commits(self) -> DataFrame:
        """One row per completed load."""
        rows = [(c["number"], c["load_id"], _dt.datetime.fromisoformat(c["committed_at"]), c["piece"], False, c["messages"], c["facts"],
                 c["rejected"], [tuple(r) for r in c["ranges"]], tuple(c["last_ids"])) for c in self._history()]
        return self.spark.createDataFrame(rows, COMMIT_SCHEMA).drop("merge", "piece")

    # -------------------------------------------------------------- create

    def create(self) -> list[str]:
        """Create every missing table, empty; existing tables are left untouched.

        Returns the names of the tables that were created.
        """
        missing = [name for name in WAREHOUSE_TABLES if not self._names(name)]
        for name in missing:
            self.spark.createDataFrame([], _numbered(STORED[name])).write.parquet(f"{self.root}/{name}/piece=empty")
        return missing

    def exists(self) -> bool:
        return all(map(self._names, WAREHOUSE_TABLES))

    # -------------------------------------------------------------- read

    def _read(self, name: str, folders: set[str]) -> DataFrame:
        """Rows of one table in ``folders`` below the table's own, with their ``load``."""
        schema, paths = _numbered(STORED[name]), [f"{self.root}/{name}/{f}" for f in sorted(folders)]
        read = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return read.parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _stored(self, name: str, history: list[dict]) -> DataFrame:
        """Rows of the loads in ``history`` with their ``load``; no other files are listed."""
        return self._read(name, {f"piece={load['piece']}" for load in history})

    def _named(self, history: list[dict], events: DataFrame) -> dict[str, DataFrame]:
        """The products and customers that ``events`` may name: other slots of merged and imported pieces aren't read."""
        slots = {load["piece"]: load.get("slots", {}) for load in history}
        if not any(slots.values()):
            return {t: self._stored(t, history) for t in MEMBER_KEYS}
        # At most MOST_SLOTS small numbers for each table, however many events there are.
        wanted = events.agg(*[F.collect_set(_slot(key, MOST_SLOTS)).alias(t) for t, (_, key) in MEMBER_KEYS.items()]).first()
        found = {}
        for t in MEMBER_KEYS:
            folders = {f"piece={piece}" for piece, n in slots.items() if t not in n}
            for piece, n in slots.items():
                if t in n:
                    named = {f"slot={slot % n[t]}" for slot in wanted[t]}
                    folders |= {f"piece={piece}/{f}" for f in named.intersection(self._names(f"{t}/piece={piece}"))}
            found[t] = self._read(t, folders)
        return found

    def members_named(self, events: DataFrame) -> dict[str, DataFrame]:
        """All stored ``products`` and ``customers`` whose natural key occurs in ``events``, among others in the same files."""
        return {t: df.drop("load") for t, df in self._named(self._history(), events).items()}

    def table(self, name: str) -> DataFrame:
        """Rows of one table with exactly its declared columns."""
        if not self._names(name):
            raise FileNotFoundError(f"warehouse table {name!r} does not exist under {self.root}")
        return self._stored(name, self._history()).select(*STORED[name].names)

    def snapshot(self, with_loads: bool = False) -> WarehouseFrames:
        """All four tables as of one listing of the completed loads, if asked with each row's ``load``."""
        return self._snapshot(self._history(), with_loads)

    def _snapshot(self, history: list[dict], with_loads: bool = False, events: DataFrame | None = None) -> WarehouseFrames:
        """All four tables; with ``events``, only the members that these may name."""
        named = {} if events is None else self._named(history, events)
        tables = {t: named[t] if t in named else self._stored(t, history) for t in WAREHOUSE_TABLES}
        last = [max((load["last_ids"][i] or 0 for load in history), default=0) for i in range(len(WAREHOUSE_TABLES))]
        last_ids = self.spark.createDataFrame([tuple(last)], COMMIT_SCHEMA["last_ids"].dataType)
        return WarehouseFrames(**{t: df if with_loads else df.drop("load") for t, df in tables.items()}, last_ids=last_ids)

    def facts_after(self, number: int) -> DataFrame:
        """Facts of the loads after load ``number``, with their ``load``; no pieces of earlier ones are read."""
        later = [load for load in self._history() if load["number"] > number]
        return self._stored("sales", later).where(F.col("load") > number)

    def last_number(self) -> int:
        """The number of the newest load, 0 if there is none."""
        return max((load["number"] for load in self._history()), default=0)

    def quarantine(self) -> DataFrame:
        """Rejected messages that no later load took, whole, with their reason."""
        history = self._history()
        loaded = self._stored("_handled", history).where("sale_id is not null")
        return self._stored("_quarantine", history).join(loaded, MESSAGE_ID, "left_anti").select(*QUARANTINE_SCHEMA.names)

    def loaded_facts(self) -> DataFrame:
        """Facts that came from messages, with the partition and offset of each one's message."""
        history = self._history()
        handled = self._stored("_handled", history).where("sale_id is not null").drop("load")
        return self._stored("sales", history).join(handled, "sale_id").select(
            "sale_id", F.col("customer_id").cast("bigint"), F.col("product_id").cast("bigint"), "offset", "partition")

    # -------------------------------------------------------------- write

    def _write_part(self, df: DataFrame, path: str) -> DataFrame:
        """Write a folder below the root and return it read back."""
        df.write.parquet(f"{self.root}/{path}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{path}")

    def _append(self, piece: str, name: str, rows: DataFrame, load: Column, apart: bool = False) -> dict[int, tuple[int, int | None]]:
        """Append rows to a table, each with the number of its ``load``; returns every load's number of rows and largest id.

        If ``apart``, each load gets files of its own.
        """
        rows, path = rows.select(*[F.col(f.name).cast(f.dataType) for f in STORED[name]], load.cast("bigint").alias("load")), f"{name}/piece={piece}"
        if apart:
            # In order, so that a task writes few loads, and several share a large one.
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            placed = rows.withColumn("part", F.col("load")).repartitionByRange(tasks, "load", rows.columns[0])
            placed.write.partitionBy("part").parquet(f"{self.root}/{path}")
            written = self._read(name, {f"piece={piece}"})
        else:
            written = self._write_part(rows, path)
        return {r[0]: (r[1], r[2]) for r in written.groupBy("load").agg(F.count(F.lit(1)), F.max(rows.columns[0])).collect()}

    def _write_by_key(self, piece: str, name: str, rows: DataFrame) -> int:
        """Write products or customers into slots by natural key, as many as their number asks for; returns how many."""
        key, id_col = MEMBER_KEYS[name][0], STORED[name].names[0]
        slots = min(MOST_SLOTS, 1 << (rows.count() // self.members_per_slot).bit_length())
        # An incomplete key is never looked up, and many members may share it: these are spread by id.
        complete = F.forall(F.array(*key), lambda part: part.isNotNull())
        placed = rows.withColumn("slot", F.when(complete, _slot(key, slots)).otherwise(_slot([id_col], slots)))
        placed.repartition("slot").sortWithinPartitions("slot", id_col).write.partitionBy("slot").parquet(f"{self.root}/{name}/piece={piece}")
        return slots

    def _load(self, load_ids: list[str], write: Callable[[str, dict[str, int], list[dict]], list[dict]]) -> list[dict]:
        """Make all loads that aren't there yet, in one commit; returns them.

        Calls ``write`` with a new piece, their numbers and the loads before them, until the first number is still free after it.
        """
        while True:
            with self._turn:
                history = self._history()
                done = {load["load_id"] for load in history}
                waiting = [i for i in dict.fromkeys(load_ids) if i not in done]
                if not waiting:
                    return []
                first, piece = history[-1]["next"] if history else 1, f"{waiting[0]}-{uuid.uuid4().hex[:8]}"
                self._made.add(piece)
                numbers = {load_id: first + i for i, load_id in enumerate(waiting)}
                written = write(piece, numbers, history)
                now = _dt.datetime.now(_dt.timezone.utc).isoformat()
                loads = [load | {"number": numbers[i], "load_id": i, "piece": piece, "committed_at": now} for i, load in zip(waiting, written, strict=True)]
                if self._take_number(first, loads):
                    return loads
                self._remove_piece(piece)

    def import_tables(self, frames: WarehouseFrames, load_id: str = "import") -> None:
        """Bring existing warehouse tables (e.g. exported from another store) in as one load."""
        def write(piece: str, numbers: dict[str, int], history: list[dict]) -> list[dict]:
            number = numbers[load_id]

            def bring(t: str) -> tuple[int | None, int | None]:
                """Write one table; returns its slots and largest id, if it has them."""
                if t in MEMBER_KEYS:
                    rows = getattr(frames, t).select(*STORED[t].names, F.lit(number).cast("bigint").alias("load"))
                    slots = self._write_by_key(piece, t, rows)
                    return slots, self._read(t, {f"piece={piece}"}).agg(F.max(STORED[t].names[0])).first()[0]
                rows = getattr(frames, t) if t in WAREHOUSE_TABLES else self.spark.createDataFrame([], STORED[t])
                return None, self._append(piece, t, rows, F.lit(number)).get(number, (0, None))[1]

            found = dict(zip(STORED, at_once(self.spark, *[partial(bring, t) for t in STORED]), strict=True))
            return [{"messages": 0, "facts": 0, "rejected": 0, "ranges": [], "last_ids": [found[t][1] for t in WAREHOUSE_TABLES],
                     "slots": {t: found[t][0] for t in MEMBER_KEYS}}]

        self._load([load_id], write)

    def _not_handled(self, messages: DataFrame, history: list[dict], again: bool) -> DataFrame:
        """``messages`` without those of earlier loads; only loads whose offsets overlap are read.

        With ``again``, messages that earlier loads rejected are kept.
        """
        here = {(r[0], r[1]): (r[2], r[3]) for r in messages.groupBy("topic", "partition").agg(F.min("offset"), F.max("offset")).collect()}
        overlapping = [load for load in history if any(
            (t, p) in here and first <= here[t, p][1] and last >= here[t, p][0] for t, p, first, last in load["ranges"])]
        handled = self._stored("_handled", overlapping)
        return messages.join(handled.where("sale_id is not null") if again else handled, MESSAGE_ID, "left_anti") if overlapping else messages

    def reload_quarantine(self, load_id: str, allowed: set[str]) -> LoadReport:
        """Judge quarantined messages again where the reasons ``allowed`` no longer reject, and load those that pass.

        A missing field is then null, and text may have any length. Messages that are still rejected stay
        in the quarantine; those that are loaded leave it, so that each loads once however often this runs.
        """
        return self.load_messages(self.quarantine().drop("reason"), load_id, allowed=allowed)

    def load_messages(self, messages: DataFrame, load_id: str, by_time: bool = False, allowed: set[str] | None = None) -> LoadReport:
        """Load a batch of sale messages: validate, get-or-create members, append facts.

        Idempotent per ``load_id``; messages that an earlier load handled, by topic, partition
        and offset, are skipped. Messages of several partitions arrive in the order of their
        offsets, then partitions, or ``by_time`` in that of their timestamps, partitions and offsets.
        Rejected messages go, whole and with their reason, to the quarantine. ``allowed`` is for messages
        that are there already (see :meth:`reload_quarantine`).
        """
        loads = self._load_messages(messages.withColumn("load_id", F.lit(load_id)), [load_id], by_time, allowed)
        if not loads:
            return LoadReport(load_id, {}, 0, skipped=True)
        return LoadReport(load_id, dict(zip(WAREHOUSE_TABLES, loads[0]["appended"], strict=True)), loads[0]["rejected"])

    def load_backlog(self, messages: DataFrame, load_ids: list[str], apart: bool = True) -> int:
        """Make many waiting loads at once, with the rows that they would write one after another; returns how many.

        ``messages`` have a ``load_id``, and ``load_ids`` has all of these in order. Within a load, messages
        arrive by their timestamps, partitions and offsets. A message of several loads is the first one's. Costs
        the same few steps as one load, and all loads appear together. Those that are there already are skipped.
        Unless ``apart``, they share their files, whose number then doesn't grow with that of the loads.
        """
        return len(self._load_messages(messages, load_ids, by_time=True, apart=apart))

    def _load_messages(self, messages: DataFrame, load_ids: list[str], by_time: bool, allowed: set[str] | None = None,
                       apart: bool = True) -> list[dict]:
        self.create()
        staging = f"_staging/{load_ids[0] if load_ids else 'none'}-{uuid.uuid4().hex[:8]}"
        steps = itertools.count(1)

        def stage(df: DataFrame) -> DataFrame:
            return self._write_part(df, f"{staging}/step{next(steps)}")

        # Judged before it is these loads' turn, as nothing here depends on other loads.
        keep = [*MESSAGE_SCHEMA.names, "load_id"]
        judged = E.checked(messages.select(*MESSAGE_SCHEMA.names, F.col("load_id").cast("string").alias("load_id")), keep)
        rejected = F.col("reason").isNotNull() & ~F.col("reason").isin(*(allowed or ()))
        judged = stage(judged.select(
            *MESSAGE_ID, "load_id", F.col("timestamp").alias("sent_at"), F.when(rejected, F.col("reason")).alias("reason"),
            F.when(~rejected, F.col("_f")).alias("event"),
            F.when(rejected, F.struct("key", "value", "timestamp", "timestampType")).alias("message")))
        if by_time:
            minutes = judged.withColumns({"minute": F.date_trunc("minute", "sent_at"), "one": F.lit(1)})
            judged = stage(exclusive_prefix_sum(minutes, "minute", ["sent_at", "partition", "offset"], "one", "arrival", within=["load_id"])
                           .drop("minute", "one"))
        else:
            partitions = (judged.agg(F.max("partition")).first()[0] or 0) + 1
            judged = judged.withColumn("arrival", F.col("offset") * partitions + F.col("partition"))  # unique within the load

        def write(piece: str, numbers: dict[str, int], history: list[dict]) -> list[dict]:
            first, several = min(numbers.values()), len(numbers) > 1
            if several:  # earlier loads' messages come first
                order = F.broadcast(self.spark.createDataFrame(list(numbers.items()), "load_id string, load bigint"))
                mine = judged.join(order, "load_id").withColumn("arrival", F.shiftleft(F.col("load") - first, LOAD_BITS) + F.col("arrival"))
                ids = mine.groupBy(*MESSAGE_ID).agg(F.min("load").alias("earliest"), F.max("load").alias("latest"))
                again = ids.where("latest > earliest").select(*[F.col(c).alias(f"_{c}") for c in MESSAGE_ID], "earliest")
                same = [mine[c] == again[f"_{c}"] for c in MESSAGE_ID]
                mine = stage(mine.join(again, [*same, mine["load"] > again["earliest"]], "left_anti"))
            else:
                mine = judged.where(F.col("load_id") == next(iter(numbers))).withColumn("load", F.lit(first).cast("bigint"))
            fresh = self._not_handled(mine, history, again=allowed is not None)
            fresh = fresh if fresh is mine else stage(fresh)

            def load_at(arrival: str) -> Column:
                return F.shiftright(arrival, LOAD_BITS) + first if several else F.lit(first)

            accepted = fresh.where("reason is null").select(F.col("arrival").alias("offset"), *[F.col("event")[f].alias(f) for f in EVENT_FIELDS])
            load = NM.Load(accepted, self._snapshot(history, events=accepted), stage=stage)
            whole = fresh.where("reason is not null").select("*", "message.*")
            if allowed is not None:  # what stays rejected is in the quarantine already
                whole = whole.limit(0)

            def members(*tables: str) -> list[dict]:
                return [self._append(piece, t, getattr(load, t), load_at("_first_offset"), several and apart) for t in tables]

            load.accepted  # all members are found in it
            ranges = fresh.groupBy("load", "topic", "partition").agg(F.min("offset"), F.max("offset"), F.count(F.lit(1)))
            goods, people, n_rejected, ranges = at_once(
                self.spark, partial(members, "categories", "products"), partial(members, "customers"),
                partial(self._append, piece, "_quarantine", whole, F.col("load")), ranges.collect)
            facts = stage(load.facts)
            numbered = facts.select(F.col("offset").alias("arrival"), "sale_id")
            handled = fresh.select(*MESSAGE_ID, "arrival", "load").join(numbered, "arrival", "left" if allowed is None else "inner")
            sold, _ = at_once(self.spark, partial(self._append, piece, "sales", facts, load_at("offset"), several and apart),
                              partial(self._append, piece, "_handled", handled, F.col("load")))
            added = [*goods, *people, sold]
            found = defaultdict(list)
            for r in ranges:
                found[r[0]].append(list(r)[1:])
            rows = {n: [of.get(n, (0, None)) for of in added] for n in numbers.values()}
            return [{"messages": sum(r[4] for r in found[n]), "facts": rows[n][-1][0], "rejected": n_rejected.get(n, (0, None))[0],
                     "ranges": [r[:4] for r in found[n]], "last_ids": [last for _, last in rows[n]], "appended": [k for k, _ in rows[n]]}
                    for n in numbers.values()]

        loads = self._load(load_ids, write)
        self._remove(staging)
        return loads

    # -------------------------------------------------------------- merge

    def merge_pieces(self) -> list[str]:
        """Merge the pieces of all tables into one, in few files, while others read and load.

        Returns the names of the pieces that no new reader will use (see :meth:`remove_pieces`). Loads that
        complete meanwhile keep their own pieces. A merge that stops half-way changes nothing.
        """
        history = self._history()
        old = {load["piece"] for load in history}
        if len(old) < 2:
            return []
        piece = f"merge-{uuid.uuid4().hex[:8]}"
        self._made.add(piece)
        slots = {t: self._write_by_key(piece, t, self._stored(t, history)) for t in MEMBER_KEYS}
        for name in STORED.keys() - slots.keys():
            rows = self._stored(name, history)
            # Adaptive execution joins small partitions, so the number of files follows the size of the table.
            order = rows.columns[:1] if name in WAREHOUSE_TABLES else MESSAGE_ID[1:]
            rows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{self.root}/{name}/piece={piece}")
        while True:
            now = self._history()
            loads = [{k: v for k, v in load.items() if k != "next"} | ({"piece": piece, "slots": slots} if load["piece"] in old else {}) for load in now]
            if self._take_number(now[-1]["next"], loads, merge=True):
                hint, files = self._path(f"_merges/{now[-1]['next']}")
                files.create(hint).close()
                return sorted(old)

    def remove_pieces(self, merged: list[str]) -> list[str]:
        """Remove merged pieces once their last reader is done; returns those that are left.

        Only pieces written through this object go. What other processes wrote is left to whoever
        looks after the folder, as readers may be at work there.
        """
        used = {load["piece"] for load in self._history()}
        for piece in merged:
            if piece in self._made - used:
                self._remove_piece(piece)
        return [p for p in merged if p in used or self._names(f"sales/piece={p}")]


class JdbcWarehouse:
    """The same four tables in a relational database over JDBC.

    Reads are split into ``num_partitions`` parallel range queries on the id column;
    appends use batched inserts. The database's own transactions are not used across
    tables, so tables are appended in load order (categories, products, customers,
    sales). Needs the database's JDBC driver on the classpath.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str], num_partitions: int = 8):
        self.spark, self.url, self.props, self.num_partitions = spark, url, dict(properties), num_partitions

    def create(self) -> None:
        for name in WAREHOUSE_TABLES:
            empty = self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
            empty.write.mode("ignore").jdbc(self.url, name, properties=self.props)

    def table(self, name: str) -> DataFrame:
        id_col = WAREHOUSE_SCHEMAS[name].names[0]
        bounds = (
            self.spark.read.jdbc(self.url, f"(SELECT min({id_col}) lo, max({id_col}) hi FROM {name}) b",
                                 properties=self.props).first()
        )
        if bounds is None or bounds["lo"] is None:
            return self.spark.read.jdbc(self.url, name, properties=self.props)
        return self.spark.read.jdbc(
            self.url, name, column=id_col, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
            numPartitions=self.num_partitions, properties=self.props,
        )

    def snapshot(self) -> WarehouseFrames:
        t = {n: self.table(n) for n in WAREHOUSE_TABLES}
        return WarehouseFrames(t["categories"], t["products"], t["customers"], t["sales"])

    def append(self, rows: dict[str, DataFrame]) -> None:
        for name in WAREHOUSE_TABLES:
            if name in rows:
                rows[name].select(*WAREHOUSE_SCHEMAS[name].names).write.mode("append").jdbc(
                    self.url, name, properties=self.props
                )
