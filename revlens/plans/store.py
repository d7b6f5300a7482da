"""Append-only review store on Parquet.

The store is a read-only snapshot folder (``base``, optional) plus a
writable folder (``root``) that receives every append. Parquet has no update
or multi-table transaction, so nothing is rewritten in place: the
``processed`` flags are derived on read from the appended metric and attempt
tables, and every job writes its outputs in an order that makes a rerun after
a stop safe (products before reviews, metrics before flags).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import KEY_PHRASES
from revlens.operators.checkpoints import scratch_folder
from revlens.sources.tables import table_path

COLUMNS = {
    "products": [("product_id", "string"), ("title", "string"), ("category", "string"), ("processed", "boolean")],
    "reviews": [
        ("review_id", "bigint"), ("product_id", "string"), ("helpfulness", "double"), ("rating", "double"),
        ("summary", "string"), ("processed", "boolean"), ("file_name", "string"), ("record_no", "bigint"),
    ],
    "review_metrics": [("review_id", "bigint"), ("metric_type", "string"), ("metric", "string")],
    "product_metrics": [("product_id", "string"), ("metric_type", "string"), ("metric", "string")],
    "attempts": [("product_id", "string"), ("status", "string")],
    "category_summaries": [
        ("file_name", "string"), ("category", "string"), ("num_reviews", "bigint"), ("rating_sum", "double"),
        ("num_ratings", "bigint"), ("products", "binary"), ("helpfulness", "binary"),
    ],
    "rejects": [("file_name", "string"), ("record_no", "bigint"), ("reason", "string"), ("fields", "map<string,string>")],
}
# DDL schema of every store table.
SCHEMAS = {name: ", ".join(f"{c} {t}" for c, t in cols) for name, cols in COLUMNS.items()}


def new_run_folder(spark: SparkSession, prefix: str = "run") -> str:
    """A folder of its own for one job run, under the shared scratch folder."""
    return f"{scratch_folder(spark)}/revlens/{prefix}-{uuid.uuid4().hex}"


class ReviewStore:
    """Products, reviews and their metrics: a snapshot plus appended parts."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    # -- raw reads ---------------------------------------------------------
    def committed(self, pattern: str) -> list[str]:
        """Folders matching ``pattern`` whose write finished, that is, that hold Spark's commit marker."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
        found = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
        return sorted(status.getPath().getParent().toString() for status in found or [])

    def _replacement(self, name: str) -> str | None:
        """The latest table written in place of ``name``, if any."""
        return next(reversed(self.committed(f"{self.root}/{name}/table-*")), None)

    def _parts(self, name: str) -> DataFrame | None:
        """Rows written since the start, or since the table was replaced; None if there is no finished write."""
        replaced = self._replacement(name)
        parts = self.committed(f"{replaced or f'{self.root}/{name}'}/part-*") + ([replaced] if replaced else [])
        if not parts:
            return None
        return self.spark.read.schema(SCHEMAS[name]).parquet(*[f"{part}/*.parquet" for part in parts])

    def appended(self, name: str) -> DataFrame:
        """Rows appended to ``name`` under the store root, or since it was replaced (empty when none).

        A write that stopped half-way left no commit marker and is not read, so
        the run that repeats it adds every row once.
        """
        found = self._parts(name)
        return self.spark.createDataFrame([], SCHEMAS[name]) if found is None else found

    def stored(self, name: str) -> DataFrame:
        """Snapshot rows plus appended rows, with stored columns as written."""
        cols = [c for c, _ in COLUMNS[name]]
        types = dict(COLUMNS[name])
        parts = []
        if self.base is not None and self._replacement(name) is None:
            try:
                snap = self.spark.read.parquet(table_path(self.base, name))
                present = set(snap.columns)
                parts.append(
                    snap.select(
                        *[
                            (F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c)
                            for c in cols
                        ]
                    )
                )
            except AnalysisException as err:
                if "PATH_NOT_FOUND" not in str(err):
                    raise
        app = self._parts(name)
        if app is not None:
            parts.append(app.select(*cols))
        if not parts:
            return self.spark.createDataFrame([], SCHEMAS[name])
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- tables with derived flags ----------------------------------------
    def products(self) -> DataFrame:
        """Products; ``processed`` is the stored flag or an appended topic attempt."""
        appended = self._parts("attempts")
        if appended is None:
            return self.stored("products").withColumn("processed", F.coalesce(F.col("processed"), F.lit(False)))
        attempted = appended.select("product_id").distinct().withColumn("_attempted", F.lit(True))
        return (
            self.stored("products")
            .join(attempted, "product_id", "left")
            .select(
                "product_id",
                "title",
                "category",
                (F.coalesce(F.col("processed"), F.lit(False)) | F.coalesce(F.col("_attempted"), F.lit(False))).alias(
                    "processed"
                ),
            )
        )

    def reviews(self) -> DataFrame:
        """Reviews; ``processed`` is the stored flag or appended key phrases."""
        appended = self._parts("review_metrics")
        if appended is None:
            return self.stored("reviews").withColumn("processed", F.coalesce(F.col("processed"), F.lit(False)))
        done = (
            appended
            .filter(F.col("metric_type") == KEY_PHRASES)
            .select("review_id")
            .distinct()
            .withColumn("_done", F.lit(True))
        )
        return (
            self.stored("reviews")
            .join(done, "review_id", "left")
            .select(
                "review_id",
                "product_id",
                "helpfulness",
                "rating",
                "summary",
                (F.coalesce(F.col("processed"), F.lit(False)) | F.coalesce(F.col("_done"), F.lit(False))).alias(
                    "processed"
                ),
                "file_name",
                "record_no",
            )
        )

    def review_metrics(self) -> DataFrame:
        return self.stored("review_metrics")

    def product_metrics(self) -> DataFrame:
        return self.stored("product_metrics")

    def rejects(self) -> DataFrame:
        return self.appended("rejects")

    def attempts(self) -> DataFrame:
        return self.appended("attempts")

    # -- writes ------------------------------------------------------------
    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a store table in one committed Spark write.

        Each append is a part folder of its own; the written rows are returned
        as a DataFrame over that folder.
        """
        return self._write(name, df, f"{self._replacement(name) or f'{self.root}/{name}'}/part-{uuid.uuid4().hex}")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` in place of a store table, snapshot rows included.

        Readers see the old table until the write is committed. ``df`` may read
        the table that it replaces, whose files stay where they are.
        """
        number = len(self.committed(f"{self.root}/{name}/table-*"))
        return self._write(name, df, f"{self.root}/{name}/table-{number:08d}-{uuid.uuid4().hex}")

    def _write(self, name: str, df: DataFrame, path: str) -> DataFrame:
        df.select(*[F.col(c).cast(t).alias(c) for c, t in COLUMNS[name]]).write.parquet(path)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write an intermediate result once and read it back, cutting its lineage."""
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)
