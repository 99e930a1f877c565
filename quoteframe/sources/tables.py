"""Reading the warehouse tables and replacing stored tables safely.

Stored tables are Parquet folders partitioned by month of their ``date``
column. An upsert rewrites only the months its batch touches:

1. read the touched months of the table (partition pruning),
2. merge them with the batch and write the result to a staging folder,
3. copy the staging folder over the table with dynamic partition overwrite.

A failure in steps 1-2 leaves the table as it was. Step 3 replaces one month
folder at a time. Before it starts, the table notes where the staged months
are: if the copy is interrupted, reads take those months from staging, and the
next write finishes the copy first. Spark refuses to overwrite a path it is
reading, which is why the merged rows go through staging first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteframe import schemas

PARTITION_COLUMN = "month"
# Spark's readers skip folders whose name starts with an underscore.
PENDING_NOTE = "_pending_copy"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the named warehouse tables stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(f"{base_dir}/{name}.parquet")


def month_of(date_col: Column) -> Column:
    """The partition value of a row: its date's month as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def table_exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether a table folder exists at ``path`` (an empty table counts)."""
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException:
        return False


class MonthlyTable:
    """A Parquet table at ``path`` partitioned by the month of ``date``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, date_col: str = "date"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.date_col = date_col
        self.columns = [f.name for f in schema.fields]

    def exists(self) -> bool:
        return table_exists(self.spark, self.path, self._stored_schema())

    def _stored_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(PARTITION_COLUMN, T.StringType())])

    def _stored(self) -> DataFrame:
        stored = self.spark.read.schema(self._stored_schema()).parquet(self.path)
        pending = self._pending_copy()
        if pending is None:
            return stored
        staged = self.spark.read.schema(self._stored_schema()).parquet(pending)
        # Bounded by the calendar, as in upsert.
        months = [r[0] for r in staged.select(PARTITION_COLUMN).distinct().collect()]
        return stored.where(~F.col(PARTITION_COLUMN).isin(months)).unionByName(staged)

    def read(self) -> DataFrame:
        return self._stored().select(*self.columns)

    def read_months(self, months: Iterable[str]) -> DataFrame:
        return self._stored().where(F.col(PARTITION_COLUMN).isin(sorted(set(months)))).select(*self.columns)

    def _pending_copy(self) -> str | None:
        """The staging folder of a copy that has started and not finished."""
        try:
            noted = self.spark.read.schema("value string").text(f"{self.path}/{PENDING_NOTE}").first()
        except AnalysisException:
            return None
        return noted and noted["value"]

    def _note_pending(self, staging: list[str]) -> None:
        note = self.spark.createDataFrame([(s,) for s in staging], "value string")
        note.coalesce(1).write.mode("overwrite").text(f"{self.path}/{PENDING_NOTE}")

    def finish_copy(self) -> None:
        """Repeat an interrupted copy, if there is one."""
        pending = self._pending_copy()
        if pending is not None:
            self._copy(pending)

    def _copy(self, staging: str) -> None:
        restore_from_staging(self, staging)
        self._note_pending([])

    def create_if_absent(self, rows: DataFrame) -> bool:
        """Write ``rows`` as the initial table unless the table exists. Returns True when created."""
        if self.exists():
            return False
        self._write(rows, self.path, mode="errorifexists")
        return True

    def _write(self, rows: DataFrame, path: str, mode: str, dynamic: bool = False) -> None:
        out = rows.select(*self.columns).withColumn(PARTITION_COLUMN, month_of(F.col(self.date_col)))
        # Rebalance rather than repartition: rows of a month meet in few files,
        # but adaptive execution may split a month that holds a large share of
        # the rows over several tasks instead of writing it in one.
        writer = out.hint("rebalance", PARTITION_COLUMN).write.mode(mode).partitionBy(PARTITION_COLUMN)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)

    def replace_months(self, merged: DataFrame, staging: str) -> None:
        """Replace the months present in ``merged`` by its rows, going through ``staging``."""
        self._write(merged, staging, mode="errorifexists")
        self.finish_copy()
        self._note_pending([staging])
        self._copy(staging)

    def upsert(self, batch: DataFrame, key: list[str], staging: str, merge=None) -> int:
        """Upsert ``batch`` on ``key`` and rewrite only the months it touches.

        ``merge(old_rows, batch)`` gives the new rows of the touched months; it
        defaults to :func:`upsert`. Returns the number of months rewritten.
        """
        merge = merge or (lambda old, new: upsert(old, new, key))
        # Stage the batch once: it is read for its months and for the merge,
        # and a staged copy survives the loss of the executors that built it.
        batch.select(*self.columns).write.mode("errorifexists").parquet(f"{staging}/batch")
        batch = self.spark.read.schema(self.schema).parquet(f"{staging}/batch")
        # The distinct months of a batch are bounded by the calendar, so
        # collecting them is cheap; they drive partition pruning on the read.
        months = [r[0] for r in batch.select(month_of(F.col(self.date_col))).distinct().collect()]
        if not months:
            return 0
        merged = merge(self.read_months(months), batch)
        self.replace_months(merged, f"{staging}/merged")
        return len(months)


def restore_from_staging(table: MonthlyTable, staging: str) -> None:
    """Copy a staged set of month partitions over the table; repeating it changes nothing."""
    staged = table.spark.read.schema(table._stored_schema()).parquet(staging).select(*table.columns)
    table._write(staged, table.path, mode="overwrite", dynamic=True)


def upsert(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Set-based MERGE: a batch row replaces the target row with its key or is inserted.

    Target rows without a batch row stay as they are; nothing is deleted.
    Keys compare exactly. Applying the same batch again changes nothing.
    """
    cols = target.columns
    kept = target.join(batch.select(*key).distinct(), key, "left_anti").select(*cols)
    return kept.unionByName(batch.select(*cols))


def upsert_latest(target: DataFrame, batch: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """MERGE where, per key, the row with the greatest ``order`` wins.

    Rows whose ``order`` columns are null (for example rows loaded before
    the order was tracked) lose to any ordered row. Replaying a batch, or
    applying batches in any order, gives the same table.
    """
    cols = target.columns
    rank = F.struct(*[F.col(c).isNotNull().alias(f"_has_{c}") for c in order], *[F.col(c) for c in order])
    both = target.unionByName(batch.select(*cols))
    return both.groupBy(*key).agg(F.max_by(F.struct(*cols), rank).alias("_row")).select("_row.*")
