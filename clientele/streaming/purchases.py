"""Streaming purchase ingest keeping the first arrival of each transaction,
with a daily revenue table and a per-person rollup kept current."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clientele.operators import history
from clientele.operators.reports import arrival_order
from clientele.sources.publish import new_version
from clientele.sources.tables import PURCHASE_SCHEMA, read_or_empty
from clientele.streaming.common import run_to_completion, state_locations, table_stream

PURCHASE_COLUMNS = [f.name for f in PURCHASE_SCHEMA.fields]
# Stored transactions also carry the id range they are partitioned by.
STORED_SCHEMA = T.StructType(PURCHASE_SCHEMA.fields + [T.StructField("id_range", T.LongType())])


def first_arrivals(batch: DataFrame) -> DataFrame:
    """One row per transaction id within a micro-batch: its earliest delivery."""
    payload = F.struct(*[F.col(c) for c in PURCHASE_COLUMNS])
    return batch.groupBy("transaction_id").agg(F.min_by(payload, arrival_order()).alias("r")).select("r.*")


class VersionedTable:
    """Folders written by micro-batches, and a ledger of those that are complete.

    Each attempt at a batch writes a new folder; the ledger row appended afterwards is the commit. What a
    stopped attempt left behind is never read.
    """

    LEDGER_SCHEMA = "batch_id bigint, path string"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str):
        self.spark, self.root, self.schema = spark, root, schema

    def _ledger(self) -> DataFrame:
        return read_or_empty(self.spark, self.LEDGER_SCHEMA, f"{self.root}/ledger")

    def latest(self) -> tuple[int, str | None]:
        row = self._ledger().orderBy(F.col("batch_id").desc()).first()
        return (row["batch_id"], row["path"]) if row else (-1, None)

    def current(self) -> DataFrame:
        """The latest batch's folder: the whole table, if each batch writes it anew."""
        _, path = self.latest()
        return read_or_empty(self.spark, self.schema, *[path] if path else [])

    def appended(self) -> DataFrame:
        """All batches' folders: the whole table, if each batch adds rows."""
        paths = [r["path"] for r in self._ledger().collect()]  # one per micro-batch
        empty = self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*paths).select(*empty.columns) if paths else empty

    def commit(self, df: DataFrame, batch_id: int, partition_by: tuple[str, ...] = (), name: str = "version") -> None:
        path = f"{self.root}/{name}={new_version()}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        self.spark.createDataFrame([(batch_id, path)], self.LEDGER_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")


class FirstArrivalIngest:
    """foreachBatch handler adding never-seen transactions to the transactions table.

    A batch's rows are kept when their id is absent from earlier batches
    (an insert-only merge). Rows are partitioned by id range; ids are
    assigned in purchase-time order, so a batch touches few ranges and the
    check reads only those partitions, not every id ever ingested. A replayed
    batch that was committed is skipped and one that was stopped half-way is
    written again, so restarts neither repeat nor lose rows. Handlers in
    ``after`` then get the batch's new rows.
    """

    def __init__(self, spark: SparkSession, sink: str, after=(), id_range_width: int = 10_000_000):
        self.stored, self.after, self.width = VersionedTable(spark, sink, STORED_SCHEMA), list(after), id_range_width

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.stored.latest()[0]:
            candidates = first_arrivals(batch).withColumn(
                "id_range", F.floor(F.col("transaction_id") / self.width).cast("long")).persist()
            # One value per id range present in this micro-batch: bounded by the trigger size.
            ranges = [r[0] for r in candidates.select("id_range").distinct().collect()]
            seen = self.stored.appended().filter(F.col("id_range").isin(ranges)).select("transaction_id")
            self.stored.commit(candidates.join(seen, "transaction_id", "left_anti"), batch_id, ("id_range",))
            candidates.unpersist()
        new_rows = self.stored.current().select(*PURCHASE_COLUMNS)
        for handler in self.after:
            handler(new_rows, batch_id, self)

    def table(self) -> DataFrame:
        return self.stored.appended().select(*PURCHASE_COLUMNS)


DAILY_SCHEMA = "transaction_date date, orders bigint, revenue decimal(12,2), buyers bigint"


def daily_revenue_updater(table: VersionedTable):
    """Recompute the days a batch touched from all ingested rows of those days."""
    def update(new_rows: DataFrame, batch_id: int, ingest: FirstArrivalIngest) -> None:
        applied, _ = table.latest()
        if batch_id <= applied:
            return
        # The days a micro-batch touches are few; as literals they reach the Parquet
        # scan, whose statistics skip files of other days.
        days = [r[0] for r in new_rows.filter(F.col("transaction_date").isNotNull())
                .select("transaction_date").distinct().collect()]
        if not days:
            table.commit(table.current(), batch_id)
            return
        touched = ingest.table().filter(F.col("transaction_date").isin(days))
        recomputed = touched.groupBy("transaction_date").agg(
            F.count_distinct("transaction_id").alias("orders"),
            F.sum("amount").cast("decimal(12,2)").alias("revenue"),
            F.count_distinct("customer_key").alias("buyers"))
        kept = table.current().filter(~F.col("transaction_date").isin(days))
        table.commit(kept.unionByName(recomputed), batch_id)
    return update


# Stored sums stay wide, so that they cannot overflow before they are combined.
ROLLUP_SCHEMA = ("customer_key string, total_orders bigint, total_spent decimal(22,2), first_order_date date, "
                 "last_order_date date, last_received_at timestamp")


class MergedTable(VersionedTable):
    """Partial results that micro-batches append, merged when the table is read.

    ``merge`` turns the rows of any parts into the table. A batch writes in proportion to its own size. After
    ``most_parts`` batches they are merged into one part, so that reading stays cheap.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str, merge: Callable[[DataFrame], DataFrame], most_parts: int = 50):
        super().__init__(spark, root, schema)
        self.merge, self.most_parts = merge, most_parts

    def parts(self) -> list[str]:
        entries = sorted((r["batch_id"], "/merged=" in r["path"], r["path"]) for r in self._ledger().collect())  # one per micro-batch
        start = max((k for k, (_, merged, _) in enumerate(entries) if merged), default=0)
        return [path for _, _, path in entries[start:]]

    def started(self) -> bool:
        return bool(self.parts())

    def current(self) -> DataFrame:
        return self.merge(read_or_empty(self.spark, self.schema, *self.parts()))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, unless an earlier attempt has."""
        if self.started() and batch_id <= self.latest()[0]:
            return
        self.commit(rows, batch_id)
        if len(self.parts()) > self.most_parts:
            self.commit(self.current(), batch_id, name="merged")


def customer_rollup_updater(table: MergedTable):
    """Append the rollup of a batch's new transactions exactly once."""
    def update(new_rows: DataFrame, batch_id: int, ingest: FirstArrivalIngest) -> None:
        table.add(history.rollup_batch(new_rows), batch_id)
    return update


def run_ingest(spark: SparkSession, data_dir: str, job: str, derived: dict[str, tuple[object, object]],
         file_glob: str | None, max_files_per_trigger: int | None, state_dir: str | None):
    """Ingest the purchases of ``data_dir`` as a stream and keep the ``derived`` tables current.

    ``derived`` has, by name, how to open a table at a folder and the handler that updates it with a batch.
    """
    checkpoint, out = state_locations(spark, job, state_dir)
    tables = {name: make(f"{out}/{name}") for name, (make, _) in derived.items()}
    ingest = FirstArrivalIngest(spark, f"{out}/transactions",
                                after=[maker(tables[name]) for name, (_, maker) in derived.items()])
    stream = table_stream(spark, data_dir, "purchases", PURCHASE_SCHEMA, file_glob, max_files_per_trigger)
    run_to_completion(stream.select(*PURCHASE_COLUMNS), ingest, checkpoint)
    return ingest, tables


def stream_purchase_ingest(spark: SparkSession, data_dir: str, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Stream purchase files into an append-only transactions table without repeated deliveries."""
    ingest, _ = run_ingest(spark, data_dir, "purchase_ingest", {}, file_glob, max_files_per_trigger, state_dir)
    return ingest.table()


def stream_daily_revenue(spark: SparkSession, data_dir: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Revenue per purchase day over de-duplicated events, updated per micro-batch."""
    _, tables = run_ingest(spark, data_dir, "daily_revenue",
                     {"daily": (lambda root: VersionedTable(spark, root, DAILY_SCHEMA), daily_revenue_updater)},
                     file_glob, max_files_per_trigger, state_dir)
    return tables["daily"].current()


def stream_customer_rollup(spark: SparkSession, data_dir: str, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Per-person purchase rollup over de-duplicated events, updated per micro-batch."""
    _, tables = run_ingest(spark, data_dir, "customer_rollup",
                     {"rollup": (lambda root: MergedTable(spark, root, ROLLUP_SCHEMA, history.combine_rollups),
                                 customer_rollup_updater)},
                     file_glob, max_files_per_trigger, state_dir)
    return tables["rollup"].current()
