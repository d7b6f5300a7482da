"""The dump load as a Structured Streaming job.

Dump lines arrive in pieces that may end anywhere, also within a record, and
pieces of one file may arrive out of order. Every micro-batch loads the records
that are complete: those before a file's last separator line, as far as its lines
have arrived without a gap. The other lines wait, together with how far each file
is loaded, in a state table written once per micro-batch. Lines of files that the
manifest does not list yet wait too.

Spark's checkpoint tracks which micro-batches are done. A repeated one starts from
the state before it and appends only records that are not stored, so a restart
neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.operators import loading
from revlens.operators.joins import broadcast_if_small
from revlens.operators.records import fold_records
from revlens.operators.sequence import DEFAULT_BLOCK
from revlens.plans.ingest import load_records
from revlens.plans.store import ReviewStore

LINE_SCHEMA = "file_name string, line_no bigint, line string"
# Waiting lines, and one row without a line for each file begun: lines and records loaded so far.
STATE_SCHEMA = f"{LINE_SCHEMA}, done_lines bigint, done_records bigint"


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single Parquet file can be a stream source."""
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


def complete_until(lines: DataFrame, done: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``file_name, until``: the last separator line of each file before its first missing line.

    ``done`` has the number of ``done_lines`` of each file begun; ``lines`` are those after them.
    The lines are read once. Of each block of ``block_size`` line numbers only the lines before its
    first gap can count, so a file is followed from block to block by one row each.
    """
    in_block = Window.partitionBy("file_name", "_blk").orderBy("line_no")
    separator = ~F.contains("line", F.lit(":"))
    unbroken = (
        lines.where("line_no IS NOT NULL")
        .select("file_name", "line_no", separator.alias("_sep"), F.floor(F.col("line_no") / F.lit(block_size)).alias("_blk"))
        .withColumn("_nth", F.dense_rank().over(in_block))
        .withColumn("_first", F.min("line_no").over(in_block))
        .where("line_no = _first + _nth - 1")
    )
    blocks = unbroken.groupBy("file_name", "_blk").agg(
        F.min("line_no").alias("_first"), F.max("line_no").alias("_last"), F.max(F.when(F.col("_sep"), F.col("line_no"))).alias("_end")
    )
    by_file = Window.partitionBy("file_name").orderBy("_blk")
    expected = F.coalesce(F.lag("_last").over(by_file), "done_lines", F.lit(0)) + 1
    followed = blocks.join(done, "file_name", "left").withColumn("_gap", F.col("_first") != expected)
    reached = followed.withColumn("_gap", F.max("_gap").over(by_file)).where(~F.col("_gap"))
    return reached.groupBy("file_name").agg(F.max("_end").alias("until")).where("until IS NOT NULL")


class IngestStream:
    """Streaming dump load into ``store`` for the files that ``manifest()`` lists.

    The manifest is read again for every micro-batch. Files the store had loaded
    before the stream first started are skipped; their list is written once.
    """

    def __init__(self, store: ReviewStore, manifest: Callable[[], DataFrame], block_size: int = DEFAULT_BLOCK):
        self.store = store
        self.spark = store.spark
        self.block_size = block_size
        self.base = f"{store.root}/_stream"
        self.manifest = manifest

    def _loaded_before(self) -> DataFrame:
        path = f"{self.base}/loaded_before"
        if not self.store.committed(path):
            loading.loaded_files(self.store.stored("reviews")).write.mode("append").parquet(path)
        return self.spark.read.schema("file_name string").parquet(path)

    def _state(self, before: str) -> DataFrame:
        """The state after the last micro-batch whose folder sorts before the name ``before``."""
        found = [path for path in self.store.committed(f"{self.base}/state/batch-*") if path.rsplit("/", 1)[1] < before]
        if not found:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(found[-1])

    def _load(self, lines: DataFrame, done: DataFrame, until: DataFrame) -> DataFrame:
        """Load the records up to line ``until`` of each file; returns ``file_name, done_lines, done_records``."""
        until = broadcast_if_small(until)
        ready = lines.join(until, "file_name").where("line_no <= until").select("file_name", "line_no", "line")
        folded = fold_records(ready, self.block_size).join(broadcast_if_small(done), "file_name", "left")
        number = F.col("record_no") + F.coalesce("done_records", F.lit(0))
        records = self.store.stage(folded.select("file_name", number.alias("record_no"), "fields"), "stream-records")
        load_records(self.store, records, self.block_size)
        counts = records.groupBy("file_name").agg(F.max("record_no").alias("done_records"))
        now = until.withColumnRenamed("until", "done_lines").join(counts, "file_name", "left")
        return done.unionByName(now).groupBy("file_name").agg(F.max("done_lines").alias("done_lines"), F.max("done_records").alias("done_records"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Load what the arrived lines complete and write down what waits."""
        name = f"batch-{batch_id:012d}"
        state = self._state(name)
        done = state.where("line_no IS NULL").select("file_name", "done_lines", "done_records")
        waiting = state.where("line_no IS NOT NULL").select("file_name", "line_no", "line")
        arrived = batch.select("file_name", "line_no", "line").join(broadcast_if_small(self._loaded_before()), "file_name", "left_anti")
        lines = self.store.stage(waiting.unionByName(arrived), "stream-lines")
        listed = broadcast_if_small(loading.manifest_files(self.manifest()))
        until = self.store.stage(complete_until(lines.join(listed, "file_name", "left_semi"), done, self.block_size), "stream-until")
        done = self.store.stage(self._load(lines, done, until), "stream-done")
        waits = lines.join(broadcast_if_small(done), "file_name", "left").where("done_lines IS NULL OR line_no > done_lines")
        rows = waits.select("file_name", "line_no", "line", F.lit(None).cast("bigint").alias("done_lines"), F.lit(None).cast("bigint").alias("done_records"))
        begun = done.select("file_name", F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("line"), "done_lines", "done_records")
        rows.unionByName(begun).write.parquet(f"{self.base}/state/{name}-{uuid4().hex}")

    def finish(self) -> None:
        """Load the waiting last records of all listed files, once no more lines are to come."""
        state = self._state("batch-~")
        done = state.where("line_no IS NULL").select("file_name", "done_lines", "done_records")
        listed = broadcast_if_small(loading.manifest_files(self.manifest()))
        lines = state.where("line_no IS NOT NULL").select("file_name", "line_no", "line").join(listed, "file_name", "left_semi")
        self._load(lines, done, lines.groupBy("file_name").agg(F.max("line_no").alias("until")))

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
        """Start the stream over a streaming DataFrame of dump lines."""
        self._loaded_before()
        writer = lines.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()


def read_line_stream(spark, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Dump lines as a stream from a Parquet folder (or a single file)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = path if not path.rstrip("/").endswith(".parquet") else exact_glob(path)
    return reader.parquet(src)


def stream_ingest(
    store: ReviewStore, manifest: Callable[[], DataFrame], lines_path: str, last: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the streaming load until the available lines are consumed; returns the reviews it appended.

    Unless these are the ``last`` lines, each file's last record waits for the next run.
    """
    job = IngestStream(store, manifest)
    query = job.start(read_line_stream(store.spark, lines_path, max_files_per_trigger), f"{store.root}/_checkpoints/ingest")
    query.awaitTermination()
    if last:
        job.finish()
    return store.appended("reviews").select(
        "review_id", "product_id", "helpfulness", "rating", "summary", "file_name", "record_no"
    )
