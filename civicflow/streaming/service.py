"""Service tracking on a stream of bus readings.

Each micro-batch is scored by the batch scan of ``operators.service``
(chunk-parallel, so a bus with most of the messages, or the single shared
fleet clock, never runs in one task), starting from the state the previous
micro-batch saved: per bus, its largest timestamp and the seconds it carries.
The fleet clock of the shared variant is the largest of those timestamps.

Each micro-batch then writes, under its batch id: every message's score (the
score log), the new state, the service events as keyed BusData messages, the
open score stretch of every bus, a checkpoint and, when the number of valid
messages passes a multiple of ``snapshot_every``, replaces the history snapshot by
that as of this message. Outputs are replaced, not appended, when a micro-batch is
retried, and every read of earlier state names batch ids below the current
one, so a retried or restarted micro-batch gives the same result.

Messages may come late, after others that arrived behind them were scored. Such
a micro-batch goes back to the last checkpoint before its earliest message and
scores everything since then again, in arrival order. The newest score of a
message counts. Services that only now appear are published as events, those
that were none after all under ``withdrawn``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import service as S
from civicflow.operators import bus as bus_ops
from civicflow.operators import scan
from civicflow.operators import service as svc
from civicflow.session import cut_lineage
from civicflow.sources import bus_protobuf
from civicflow.storage import names_in, replace_table_file
from civicflow.streaming.common import dedup_stream, latest_batch, read_batches, write_batch

INPUT_COLUMNS = ["seq", "bus_id", "received_at", "timestamp", "engine_temperature", "driving_speed"]
SCORE_LOG_COLUMNS = [*INPUT_COLUMNS, "gap_us", "seconds_since_service", "service_probability", "reset", "ts_us", "sec_us"]
STRETCH_COLUMNS = ["bus_id", "received_at", "seq", "timestamp", "service_probability", "reset"]

# The one file with every bus's history, replaced each time.
SNAPSHOT = "histories.parquet"
# A point of the stream to go back to: all valid messages up to ``last`` in arrival order, ``n`` in number, had come.
CHECKPOINT = "batch_id long, n long, last struct<received_at: timestamp, seq: long>"
# So many of the latest checkpoints are all kept, and of older ones every so many-th.
DENSE_CHECKPOINTS = 100


def open_stretch(rows: DataFrame) -> DataFrame:
    """Per bus, its last reset row (if any) and every row after it.

    The last reset per bus is one partial aggregation, joined back (a small
    per-bus table), so a hot bus is not gathered into one window partition.
    """
    key = F.struct(*svc.ORDER)
    last = rows.filter("reset").groupBy("bus_id").agg(F.max(key).alias("_last"))
    return (scan.join_summary(rows, last, ["bus_id"])
            .filter(F.col("_last").isNull() | (key >= F.col("_last")))
            .select(*STRETCH_COLUMNS))


def _snapshot(rows: DataFrame) -> DataFrame:
    from civicflow.plans.service import histories
    return histories(rows)


def start_tracking(stream: DataFrame, out_root: str, checkpoint: str, clock: str = "per_bus",
                   threshold: float | None = None, snapshot_every: int = 100, trigger: dict | None = None,
                   horizon_seconds: float = S.HORIZON_SECONDS, chunk_rows: int = scan.DEFAULT_CHUNK_ROWS):
    """Run service tracking; outputs under ``out_root`` (scores, state, events,
    withdrawn, stretch, checkpoints), one folder per micro-batch id, and the snapshot file."""
    spark = stream.sparkSession
    if threshold is None:
        threshold = S.PER_BUS_THRESHOLD if clock == "per_bus" else S.SHARED_THRESHOLD
    valid = bus_ops.valid_readings(dedup_stream(stream)).select(*INPUT_COLUMNS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(spark, batch, "tracked")
        first, last, new = rows.agg(F.min(F.struct(*svc.ORDER)), F.max(F.struct(*svc.ORDER)), F.count("*")).first()
        if not new:
            return
        saved = latest_batch(spark, f"{out_root}/checkpoints", batch_id)
        checkpoints = [] if saved is None else sorted(saved.collect(), key=lambda c: c.batch_id)
        n = new + (checkpoints[-1].n if checkpoints else 0)
        cut = n // snapshot_every * snapshot_every
        late = bool(checkpoints) and first < checkpoints[-1].last
        if late:
            last = max(last, checkpoints[-1].last)
            checkpoints = [c for c in checkpoints if c.last < first and c.n <= cut]
        base = checkpoints[-1] if checkpoints else None
        at_base = lambda kind: spark.read.parquet(f"{out_root}/{kind}/batch_id={base.batch_id}") if base else None
        before = base.n if base else 0

        known = None
        if late:
            known = newest_scores(read_batches(spark, f"{out_root}/scores", before=batch_id).filter(
                F.col("batch_id") > (base.batch_id if base else -1)))
            rows = rows.unionByName(known.select(*INPUT_COLUMNS))
        scored = svc.score(spark, rows, clock, threshold, horizon_seconds, chunk_rows=chunk_rows,
                           state=at_base("state"), keep_micros=True)
        write_batch(scored.select(*SCORE_LOG_COLUMNS), f"{out_root}/scores", batch_id)
        scored = spark.read.parquet(f"{out_root}/scores/batch_id={batch_id}")
        write_batch(svc.carried_state(scored, at_base("state")), f"{out_root}/state", batch_id)
        events = scored.filter("reset").select("bus_id", "seq", "timestamp")
        if late:
            published = known.filter("reset").select("bus_id", "seq", "timestamp")
            write_batch(bus_protobuf.encode_events(published.join(events, "seq", "left_anti")), f"{out_root}/withdrawn", batch_id)
            events = events.join(published, "seq", "left_anti")
        write_batch(bus_protobuf.encode_events(events), f"{out_root}/events", batch_id)

        stretch, new_rows = at_base("stretch"), scored.select(*STRETCH_COLUMNS)
        together = lambda part: part if stretch is None else stretch.select(*STRETCH_COLUMNS).unionByName(part)
        if cut > before or late and cut:
            upto = new_rows
            if cut < n:
                upto = scan.positions(new_rows, svc.ORDER, chunk_rows).filter(F.col("_pos") <= F.lit(cut - before)).drop("_pos")
            replace_table_file(_snapshot(together(upto)), f"{out_root}/{SNAPSHOT}")
        write_batch(open_stretch(together(new_rows)), f"{out_root}/stretch", batch_id)
        checkpoints = [c for i, c in enumerate(reversed(checkpoints)) if i < DENSE_CHECKPOINTS or c.batch_id % DENSE_CHECKPOINTS == 0]
        write_batch(spark.createDataFrame([*checkpoints, (batch_id, n, last)], CHECKPOINT).coalesce(1), f"{out_root}/checkpoints", batch_id)

    return (valid.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def newest_scores(log: DataFrame) -> DataFrame:
    """Of every message the score that counts: that of the last micro-batch which scored it."""
    columns = [c for c in log.columns if c not in ("seq", "batch_id")]
    return log.groupBy("seq").agg(F.max_by(F.struct(*columns), "batch_id").alias("_last")).select("seq", "_last.*")


def tracking_events(spark: SparkSession, out_root: str) -> DataFrame:
    scores = read_batches(spark, f"{out_root}/scores")
    if scores is None:
        return spark.createDataFrame([], "bus_id string, seq long, timestamp double")
    return newest_scores(scores.select("seq", "bus_id", "timestamp", "reset", "batch_id")).filter("reset").select(
        "bus_id", "seq", "timestamp")


def latest_snapshot(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The history snapshot, or None if none was written yet."""
    return spark.read.parquet(f"{out_root}/{SNAPSHOT}") if SNAPSHOT in names_in(spark, out_root) else None
