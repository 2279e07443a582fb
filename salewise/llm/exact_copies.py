"""Exact copies of documents, found by a stream whose keyed state remembers every text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salewise.sources.scratch import new_run_folder, stage

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FEED = "doc_id long, digest binary, held_in string"
STATES = "digest binary, n long, latest struct<doc_id: long, held_in: string>"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class CopyIndex:
    """What is known of all texts seen so far, kept in ``folder`` (shared by all executors).

    The state has one entry per digest, on disk (RocksDB) and without expiry: the number of
    documents, the id that stays, and the file that holds its content. Adding documents costs
    what the new documents cost; after a stop, the next :meth:`add` goes on from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str, files_per_batch: int = 1000):
        self.spark, self.folder, self.files_per_batch = spark, folder, files_per_batch

    def add(self, fingerprints: DataFrame) -> None:
        """Count ``fingerprints`` (``doc_id, digest, held_in``) into the state."""
        spark, folder = self.spark, self.folder
        fingerprints.write.mode("append").parquet(f"{folder}/feed")
        spark.createDataFrame([], STATES).write.mode("overwrite").parquet(f"{folder}/states/batch=-1")

        def write_changed(changed: DataFrame, batch: int) -> None:
            changed.write.mode("overwrite").parquet(f"{folder}/states/batch={batch}")

        feed = spark.readStream.schema(FEED).option("maxFilesPerTrigger", self.files_per_batch).parquet(f"{folder}/feed")
        known = feed.groupBy("digest").agg(F.count(F.lit(1)).alias("n"),
                                           F.max(F.struct("doc_id", "held_in")).alias("latest"))
        with _settings(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB,
                               "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
                               # reserves megabytes for each partition's log, however small
                               "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}):
            query = (known.writeStream.outputMode("update").foreachBatch(write_changed)
                     .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def digests(self) -> DataFrame:
        """The newest state of every digest: ``digest, n, latest``. Counts only rise."""
        changed = self.spark.read.schema(STATES).parquet(f"{self.folder}/states/*")
        return changed.groupBy("digest").agg(F.max(F.struct("n", "latest")).alias("s")).select("digest", "s.*")


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def mark_copies(documents: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Mark, of all documents with equal text, the one with the largest ``doc_id`` to stay.

    Returns one row per document: ``doc_id, keep_id, group_size, kept, text_sha256, held_in``
    (``held_in``: the file with the text that stays, empty if it came from no file). A null
    text counts as empty, so null and empty texts are copies of each other. A repeated row is a
    copy too; as it has the id that stays, it is marked as kept with it. An empty table gives
    none. Other columns of ``documents`` are ignored.

    Digests only nominate copies. The texts behind every digest that occurs more than once are
    compared in full, by grouping on the text itself: copies collapse in the task that reads
    them, so a text that a third of all documents share makes no large group. Texts that merely
    share a digest are told apart.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    index = CopyIndex(spark, new_run_folder(spark, "copies"))
    index.add(texts.select("doc_id", digest(F.col("text")).alias("digest"), F.input_file_name().alias("held_in")))
    known = stage(index.digests(), "digests")

    # The same kind of join at every size: the list of repeated digests grows with the input.
    repeated = (texts.withColumn("digest", digest(F.col("text")))
                .join(known.where("n > 1").select("digest").hint("merge"), "digest", "left_semi"))
    same_bytes = repeated.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"),
                                                        F.count(F.lit(1)).alias("group_size"))
    clashes = stage(same_bytes.select("digest").groupBy("digest").count().where("count > 1").select("digest"), "clashes")

    feed = spark.read.schema(FEED).parquet(f"{index.folder}/feed").drop("held_in")
    by_digest = feed.join(known, "digest").select(
        "doc_id", F.col("latest.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        F.lower(F.hex("digest")).alias("text_sha256"), F.col("latest.held_in").alias("held_in"), "digest")
    if not clashes.isEmpty():
        apart = repeated.join(clashes, "digest", "left_semi")
        apart = apart.join(same_bytes, ["digest", "text"]).select(
            "doc_id", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256"),
            F.lit(None).cast("string").alias("held_in"), "digest")
        by_digest = by_digest.join(clashes, "digest", "left_anti").unionByName(apart)
    return by_digest.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                            "text_sha256", "held_in")


def once_each(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """``documents`` with one of all rows that have the same ``doc_id`` and text. ``repeated`` (``doc_id``) names their ids."""
    repeated = stage(repeated.select(F.col("doc_id").alias("id")), "repeated-ids")
    if repeated.isEmpty():
        return documents
    same = documents["doc_id"].eqNullSafe(repeated["id"])
    merged = documents.join(repeated, same, "left_semi").groupBy("doc_id", F.coalesce("text", F.lit(""))).agg(
        F.first(F.struct(*documents.columns)).alias("row"))
    return documents.join(repeated, same, "left_anti").unionByName(merged.select("row.*"))


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one of each group of exact copies: that with the largest ``doc_id``.

    Of repeated rows with that id, one stays. Documents that share an id but not their text are told apart.
    """
    copies = stage(mark_copies(documents).where("group_size > 1").select(
        F.col("doc_id").alias("id"), F.col("text_sha256").alias("sha256"), "kept"), "copies")
    dropped = copies.where("not kept").drop("kept").hint("merge")
    same = documents["doc_id"].eqNullSafe(dropped["id"]) & (F.sha2(F.coalesce(documents["text"], F.lit("")), 256) == dropped["sha256"])
    repeated = copies.where("kept").groupBy(F.col("id").alias("doc_id"), "sha256").count().where("count > 1").select("doc_id").distinct()
    return once_each(documents.join(dropped, same, "left_anti"), repeated)
