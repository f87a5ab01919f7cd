"""Real-time path over the webhook log.

The log is read as a file stream; copies of a log row share payload_id and
are dropped by it, however late they come. Each micro-batch then runs the
batch operators inside ``foreachBatch``. Every output is written as the
micro-batch's own ``batch_id`` partition with dynamic overwrite, and
cross-batch state (transactions already accepted, running totals) is read
from those tables restricted to earlier batch ids. A retried or repeated batch
therefore rewrites exactly what it wrote before, and a restart from the
checkpoint neither loses nor repeats a transaction or a finding.

Files may come in any order of time. When a later file brings an earlier
delivery of an accepted transaction, that delivery replaces the accepted one:
its findings count instead, and the days of both are restated.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwatch import schemas
from leakwatch.functions.timeutil import utc_day_start
from leakwatch.operators import commission as com
from leakwatch.operators import discounts as dsc
from leakwatch.operators import findings as fnd
from leakwatch.operators import intake as itk
from leakwatch.operators.outbox import alert_outbox
from leakwatch.policy import CODED, Policy
from leakwatch.session import work_path
from leakwatch.sources.id_index import BUCKETS, IdIndex, LedgerIds, read_or_empty
from leakwatch.sources.sinks import overwrite_partitions
from leakwatch.sources.tables import read_table, table_path
from leakwatch.sources.webhooks import transaction_objects

BATCH = T.StructField("batch_id", T.LongType())

ACCEPTED = T.StructType(
    [f for f in schemas.TRANSACTIONS.fields] +
    [T.StructField("expected_commission", T.DecimalType(10, 2)),
     T.StructField("expected_rate", T.DecimalType(5, 2)),
     T.StructField("received_at", T.TimestampType()), T.StructField("payload_id", T.LongType()),
     T.StructField("position", T.IntegerType()), BATCH])
REJECTS = T.StructType([T.StructField("payload_id", T.LongType()),
                        T.StructField("position", T.IntegerType()),
                        T.StructField("transaction_id", T.StringType()),
                        T.StructField("reason", T.StringType()), BATCH])
FINDINGS = T.StructType(list(schemas.FINDINGS.fields) +
                        [T.StructField("source", T.StringType()), BATCH])
ALERTS = T.StructType([T.StructField("finding_id", T.StringType()),
                       T.StructField("transaction_id", T.StringType()),
                       T.StructField("severity", T.StringType()),
                       T.StructField("channel", T.StringType()),
                       T.StructField("text", T.StringType()),
                       T.StructField("payload", T.StringType()), BATCH])
DAILY = T.StructType([T.StructField("window_start", T.TimestampType()),
                      T.StructField("window_end", T.TimestampType()),
                      T.StructField("total_transactions", T.LongType()),
                      T.StructField("transactions_with_leakage", T.LongType()),
                      T.StructField("total_leakage_amount", T.DecimalType(18, 2)), BATCH])
DELIVERY = ("received_at", "payload_id", "position")
# What later batches need to know of an accepted transaction.
ACCEPTED_FIELDS = ("received_at timestamp, payload_id bigint, position int, created_at timestamp, "
                   "has_leakage boolean, leakage_amount decimal(10,2)")
DELIVERY_FIELDS = "payload_id bigint, received_at timestamp, position int, deliveries bigint"


def payload_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The webhook log as a stream, with copies of a log row dropped.

    Files come in any order of time, so there is no watermark: however late a
    row is, it counts. The state keeps the ``payload_id`` of each row seen.
    """
    reader = spark.readStream.schema(schemas.PAYLOADS) \
        .option("maxFilesPerTrigger", max_files_per_trigger)
    if source.endswith(".parquet"):
        # A single file: the file source lists folders or globs, so the file
        # is named by a glob that matches it alone, under its folder.
        reader = reader.option("basePath", posixpath.dirname(source))
        source = source[:-1] + "[" + source[-1] + "]"
    return (reader.parquet(source)
            .dropDuplicates(["payload_id"]))


def _latest(df: DataFrame, key: str) -> DataFrame:
    """Rows of the latest batch per key (the current state of a changelog)."""
    rest = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max_by(F.struct(*rest), "batch_id").alias("_row")) \
        .select(key, "_row.*").select(*df.columns)


class StreamOutputs:
    """The tables one streaming run writes, under one folder.

    Ids are kept in ``buckets``; name more of them for a ledger of billions of rows.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.folder = folder
        self.tables = {"accepted": ACCEPTED, "rejects": REJECTS, "findings": FINDINGS,
                       "alerts": ALERTS, "daily": DAILY}
        self.accepted_ids = IdIndex(spark, self.path("accepted_ids"), ACCEPTED_FIELDS, buckets)
        self.deliveries = IdIndex(spark, self.path("deliveries"), DELIVERY_FIELDS, buckets)

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, name)

    def read(self, name: str) -> DataFrame:
        """The table, or an empty frame of its schema before its first write."""
        return read_or_empty(self.spark, self.path(name), self.tables[name])

    def before(self, name: str, batch_id: int) -> DataFrame:
        return self.read(name).where(F.col("batch_id") < F.lit(batch_id))

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        schema = self.tables[name]
        out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        overwrite_partitions(out, self.path(name), ["batch_id"])

    def checkpoint(self, query: str) -> str:
        return posixpath.join(self.folder, "_checkpoints", query)


class FindingsStream:
    """Intake, both validations, findings and alerts for each micro-batch.

    Rule tables are re-read for every batch, so a rule change applies from
    the next batch on. The ids of the ledger and of earlier batches are looked
    up in their buckets, so a small batch reads little however long the
    history is. The ledger's index takes in its new files when the stream starts.
    """

    def __init__(self, spark: SparkSession, root: str, outputs: StreamOutputs,
                 policy: Policy = CODED):
        self.spark = spark
        self.root = root
        self.out = outputs
        self.policy = policy
        self.ledger_ids = LedgerIds(spark, outputs.path("ledger_ids"), outputs.buckets) \
            .refresh(read_table(spark, root, "txn_ledger"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            # A no-data batch (run to advance the watermark) changes nothing.
            return
        pricing = read_table(self.spark, self.root, "pricing_rules")
        discount_rules = read_table(self.spark, self.root, "discount_rules")
        # Parsed deliveries and scored transactions are cached for the writes
        # below. The ids they were checked against are written last, after
        # the caches are released: a write to a path that a cached plan reads
        # makes Spark refresh that plan mid-batch.
        rows = itk.delivered_transactions(batch).persist()
        buckets = self.out.accepted_ids.buckets_of(rows.where("reason is null"))
        earlier = _latest(self.out.accepted_ids.lookup(buckets, before=batch_id), "id")
        checked = itk.judge_deliveries(rows, self.ledger_ids.lookup(buckets), earlier)
        accepted = itk.ledger_rows(itk.accepted_transactions(checked, DELIVERY))
        scored = com.score_transactions(accepted, pricing, self.policy).persist()
        try:
            self.out.write("accepted", com.mark_transactions(scored, F.current_timestamp()), batch_id)
            self.out.write("rejects", itk.intake_rejects(checked), batch_id)
            commission = com.commission_findings(scored, pricing, self.policy, scored=scored) \
                .withColumn("source", F.lit("commission"))
            discount = dsc.discount_findings(dsc.check_discounts(
                dsc.ledger_discount_requests(scored), discount_rules, self.policy)) \
                .drop("discount_code").withColumn("source", F.lit("discount"))
            self.out.write("findings", fnd.as_stored_findings(commission.unionByName(discount),
                                                              extra=("source",)), batch_id)
        finally:
            scored.unpersist()
            rows.unpersist()
        written = self.out.read("findings").where(F.col("batch_id") == F.lit(batch_id))
        self.out.write("alerts", alert_outbox(written.where(F.col("source") == "commission")),
                       batch_id)
        new = self.out.read("accepted").where(F.col("batch_id") == F.lit(batch_id))
        self._restate_days(new, earlier, batch_id)
        self.out.accepted_ids.write(new.select("id", *DELIVERY, "created_at", "has_leakage", "leakage_amount"),
                                    batch_id)

    def _restate_days(self, new: DataFrame, earlier: DataFrame, batch_id: int) -> None:
        """Add this batch's transactions to the running per-day totals, take off
        those of ``earlier`` that they replace, and write the new totals of every day touched."""
        columns = ["created_at", "has_leakage", "leakage_amount"]
        replaced = earlier.join(new.select("id"), "id", "left_semi").select(*columns)
        changes = new.select(*columns, F.lit(1).alias("sign")) \
            .unionByName(replaced.withColumn("sign", F.lit(-1)))
        leaking = F.when(F.col("has_leakage"), F.col("sign"))
        delta = (changes.groupBy(utc_day_start(F.col("created_at")).alias("window_start"))
                 .agg(F.sum("sign").alias("_n"),
                      F.coalesce(F.sum(leaking), F.lit(0)).alias("_k"),
                      F.sum(leaking * F.col("leakage_amount")).alias("_amt")))
        prior = _latest(self.out.before("daily", batch_id), "window_start")
        zero = F.lit(0).cast("bigint")
        merged = delta.join(prior, "window_start", "left").select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
            (F.coalesce(F.col("total_transactions"), zero) + F.col("_n"))
            .alias("total_transactions"),
            (F.coalesce(F.col("transactions_with_leakage"), zero) + F.col("_k"))
            .alias("transactions_with_leakage"),
            (F.coalesce(F.col("total_leakage_amount"), F.lit(0))
             + F.coalesce(F.col("_amt"), F.lit(0))).alias("total_leakage_amount"))
        self.out.write("daily", merged, batch_id)


class DedupStream:
    """First delivery and delivery count per transaction id."""

    def __init__(self, outputs: StreamOutputs):
        self.out = outputs

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        objs = transaction_objects(batch).where(~F.col("invalid_json"))
        ids = objs.select(F.col("obj.id").alias("id"), "payload_id", "received_at",
                          "position").where(F.col("id").isNotNull() & (F.col("id") != ""))
        first = F.struct("received_at", "payload_id", "position")
        delta = ids.groupBy("id").agg(F.min(first).alias("_first"),
                                      F.count(F.lit(1)).alias("_n"))
        prior = _latest(self.out.deliveries.lookup(self.out.deliveries.buckets_of(delta), before=batch_id), "id") \
            .select("id", F.struct("received_at", "payload_id", "position").alias("_prior"),
                    F.col("deliveries").alias("_before"))
        merged = delta.join(prior, "id", "left")
        best = F.when(F.col("_prior").isNull() | (F.col("_first") < F.col("_prior")),
                      F.col("_first")).otherwise(F.col("_prior"))
        self.out.deliveries.write(merged.select(
            "id", best.payload_id.alias("payload_id"), best.received_at.alias("received_at"),
            best.position.alias("position"),
            (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_n")).alias("deliveries")),
            batch_id)


def run_stream(stream: DataFrame, handler, checkpoint: str,
               state_partitions: int | None = None) -> None:
    """Drain everything available, then stop (restartable from ``checkpoint``).

    A stateful stream keeps the partition count of its state from its first
    start, taken from ``spark.sql.shuffle.partitions``. The copy-dedup state
    is small, so it is sized to the cluster's parallelism rather than the
    session's shuffle width; the session setting is restored afterwards.
    """
    spark = stream.sparkSession
    if state_partitions is None:
        state_partitions = max(1, spark.sparkContext.defaultParallelism)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = (stream.writeStream.foreachBatch(handler)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()


def stream_folder(spark: SparkSession, job: str, root: str) -> str:
    """A new run folder under the shared checkpoint folder.

    Pass the same folder again to resume a stopped run from its checkpoint.
    """
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    return work_path(spark, "streams", job, f"{tag}-{uuid.uuid4().hex[:12]}")


def run_findings_stream(spark: SparkSession, root: str, source: str | None = None,
                        folder: str | None = None, policy: Policy = CODED,
                        max_files_per_trigger: int = 1000) -> StreamOutputs:
    out = StreamOutputs(spark, folder or stream_folder(spark, "findings", root))
    handler = FindingsStream(spark, root, out, policy)
    stream = payload_stream(spark, source or table_path(root, "txn_payloads"),
                            max_files_per_trigger)
    run_stream(stream.where(F.col("endpoint") == "transaction"), handler.process,
               out.checkpoint("findings"))
    return out


def run_dedup_stream(spark: SparkSession, root: str, source: str | None = None,
                     folder: str | None = None,
                     max_files_per_trigger: int = 1000) -> StreamOutputs:
    out = StreamOutputs(spark, folder or stream_folder(spark, "dedup", root))
    handler = DedupStream(out)
    stream = payload_stream(spark, source or table_path(root, "txn_payloads"),
                            max_files_per_trigger)
    run_stream(stream.where(F.col("endpoint") == "transaction"), handler.process,
               out.checkpoint("dedup"))
    return out


def findings_result(out: StreamOutputs) -> DataFrame:
    """The findings of each transaction as last accepted."""
    current = out.accepted_ids.read().groupBy(F.col("id").alias("transaction_id")) \
        .agg(F.max("batch_id").alias("batch_id"))
    return out.read("findings").join(current, ["transaction_id", "batch_id"], "left_semi") \
        .select("transaction_id", "leakage_type", "severity", "leakage_amount")


def daily_totals_result(out: StreamOutputs) -> DataFrame:
    """The totals of each day as last stated; a day whose transactions all moved away has none."""
    return _latest(out.read("daily"), "window_start").where("total_transactions > 0").select(
        "window_start", "window_end", "total_transactions", "transactions_with_leakage",
        "total_leakage_amount")


def dedup_result(out: StreamOutputs) -> DataFrame:
    return _latest(out.deliveries.read(), "id").select(
        "id", "payload_id", "received_at", "deliveries")
