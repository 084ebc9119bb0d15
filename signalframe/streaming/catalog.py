"""Streaming change log: bounded-state de-duplication, a merged listing table, and the catalog's whole write path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators import catalog, changes
from signalframe.sources import versions
from signalframe.sources.deltas import DeltaTable, newest
from signalframe.sources.tables import read_stream
from signalframe.streaming import runner

DEDUPE_COLUMNS = ("event_id", "listing_id", "version", "op", "received_at")


def _dedupe_batch(root: str, delay_seconds: int):
    events_root, marks_root = f"{root}/events", f"{root}/marks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        marks = runner.read_if_exists(spark, marks_root)
        seen_max = None
        if marks is not None:
            seen_max = marks.where(F.col("batch_id") < batch_id).agg(F.max("max_received_at")).first()[0]
        watermark = None if seen_max is None else F.lit(seen_max) - F.expr(f"INTERVAL {delay_seconds} SECONDS")
        on_time = batch if watermark is None else batch.where(F.col("received_at") >= watermark)
        first = on_time.groupBy("event_id").agg(
            F.min_by(F.struct("listing_id", "version", "op", "received_at"), F.struct("received_at", "attempt")).alias("r")
        ).select("event_id", "r.listing_id", "r.version", F.lower("r.op").alias("op"), "r.received_at")
        first = first.withColumn("received_day", F.to_date("received_at"))
        emitted = runner.read_if_exists(spark, events_root)
        if emitted is not None:
            recent = emitted.where(F.col("batch_id") < batch_id)
            if watermark is not None:
                bound = F.lit(seen_max) - F.expr(f"INTERVAL {2 * delay_seconds} SECONDS")
                recent = recent.where((F.col("received_day") >= F.to_date(bound)) & (F.col("received_at") >= bound))
            first = first.join(recent.select("event_id"), "event_id", "left_anti")
        runner.write_batch(first, events_root, batch_id, ("received_day",))
        stats = batch.agg(
            F.max("received_at").alias("max_received_at"),
            (F.count(F.lit(1)) - F.lit(on_time.count())).alias("dropped_late"),
        )
        runner.write_batch(stats, marks_root, batch_id)
        batch.unpersist()

    return handle


def stream_dedupe_changes(spark: SparkSession, changes_path: str, out_dir: str, delay: str = "10 minutes",
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> dict:
    """Emit each change event once, at its earliest receipt, remembering events for ``delay`` of received_at.

    Per micro-batch: receipts older than the high-water mark of earlier
    batches minus ``delay`` are dropped as late (and counted); each remaining
    event's earliest receipt is picked inside the batch; events already emitted
    by an earlier batch within the remembered span are skipped.  The check
    reads only that recent span of the output, so the state it relies on is
    bounded by the delay.  Each batch writes its own partition, so a replay
    replaces its rows and a restart neither loses nor repeats events.
    """
    from signalframe.functions.text import interval_seconds

    stream = read_stream(spark, changes_path, "changes", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_dedupe_batch(out_dir, interval_seconds(delay)))
    progress = runner.run_to_end(runner.start(writer, f"{out_dir}/_checkpoint", trigger))
    return {"batches": len(progress)}


def deduped_events(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = runner.read_if_exists(spark, f"{out_dir}/events")
    if rows is None:
        return spark.createDataFrame([], "event_id bigint, listing_id bigint, version bigint, op string, received_at timestamp")
    return rows.select(*DEDUPE_COLUMNS)


def _listing_table(out_dir: str) -> DeltaTable:
    return DeltaTable(f"{out_dir}/listings", changes.merge_candidates)


def stream_apply_listing_changes(spark: SparkSession, listings: DataFrame, changes_path: str, out_dir: str,
                                 trigger: dict | None = None, max_files_per_trigger: int | None = None) -> dict:
    """Merge change receipts into the listing table as they land.

    Each micro-batch writes only the listings that its events touch; readers
    keep the highest version of each, whatever the order of batches.
    """
    table = _listing_table(out_dir)
    if table.read(spark) is None:
        table.write(changes.snapshot_rows(listings), 0)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(changes.merge_candidates(changes.event_rows(changes.applying_events(batch))), batch_id + 1)

    stream = read_stream(spark, changes_path, "changes", max_files_per_trigger)
    progress = runner.run_to_end(runner.start(stream.writeStream.foreachBatch(handle), f"{out_dir}/_checkpoint", trigger))
    return {"batches": len(progress)}


def current_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged listing table, tombstones of deleted listings included."""
    return _listing_table(out_dir).read(spark).select(*changes.LISTING_COLUMNS)


class CatalogTables:
    """The tables of the write path below one folder, and the last batch that all of them have.

    A batch writes every table under its own number and is then published.
    Readers take the last published number, so they never see an index newer
    than its listings, nor half of a batch that failed on the way.
    """

    def __init__(self, out_dir: str) -> None:
        self.listings = _listing_table(out_dir)
        self.details = DeltaTable(f"{out_dir}/details", changes.merge_candidates)
        self.index = DeltaTable(f"{out_dir}/index", catalog.merge_segments)
        self.receipts = DeltaTable(f"{out_dir}/receipts", lambda rows: rows.dropDuplicates(["event_id", "attempt"]))
        self.quarantine = DeltaTable(f"{out_dir}/quarantine", newest("event_id"))
        self.dead = DeltaTable(f"{out_dir}/dead_letters", newest("event_id"))
        self.photos, self._published = f"{out_dir}/photos", f"{out_dir}/published"

    def publish(self, spark: SparkSession, batch: int) -> None:
        spark.range(1).write.mode("overwrite").parquet(f"{self._published}/v={batch}")

    def published(self, spark: SparkSession) -> int | None:
        last = versions.latest_version(spark, self._published)
        return last and last[0]

    def seed(self, listings: DataFrame, photos: DataFrame) -> None:
        """Start from the present catalog, as batch 0."""
        spark = listings.sparkSession
        catalog.photo_sets(photos).write.mode("overwrite").parquet(self.photos)
        self._write_listings(changes.snapshot_rows(listings), 0)
        self.publish(spark, 0)

    def _write_listings(self, states: DataFrame, batch: int) -> None:
        """Persist listings, then their detail records and index entries, from what was persisted."""
        spark = states.sparkSession
        self.listings.write(states, batch)
        kept = self.listings.read_batch(spark, batch).drop("batch_id")
        self.details.write(catalog.with_photos(kept, spark.read.parquet(self.photos)), batch)
        self.index.write(catalog.index_segment(kept, batch), batch)

    def apply(self, receipts: DataFrame, batch: int) -> None:
        """Bring one batch of change receipts into all tables."""
        spark = receipts.sparkSession
        receipts = receipts.persist()
        invalid = changes.require_listing_fields(receipts).where(~F.col("valid")).drop("valid")
        self.quarantine.write(invalid, batch)
        self.receipts.write(changes.receipts(receipts).select("event_id", "attempt", "listing_id", "sent_at", "ok"), batch)
        first, last = receipts.agg(F.min("sent_at"), F.max("sent_at")).first()
        known = self.receipts.read(spark, batch, F.col("sent_at").between(F.lit(first), F.lit(last)))
        failed = changes.dead_letters(known.join(receipts.select("event_id").distinct().hint("merge"), "event_id", "left_semi"))
        self.dead.write(failed.where(F.col("failures") >= changes.MAX_RECEIVES), batch)
        valid = changes.applying_events(receipts).join(self.quarantine.read_batch(spark, batch).hint("merge"), "event_id", "left_anti")
        self._write_listings(changes.merge_candidates(changes.event_rows(valid)), batch)
        self.publish(spark, batch)
        receipts.unpersist()


def stream_refresh_catalog(spark: SparkSession, listings: DataFrame, photos: DataFrame, changes_path: str, out_dir: str,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None) -> dict:
    """The write path of the catalog: drain queued changes and keep all that readers use in step.

    Invalid upserts go to a quarantine and never apply; events whose receives all
    failed go to the dead letters; the others change listings, detail records
    and search index, of which each batch writes only the touched listings.
    """
    tables = CatalogTables(out_dir)
    if tables.published(spark) is None:
        tables.seed(listings, photos)
    stream = read_stream(spark, changes_path, "changes", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: tables.apply(batch, batch_id + 1))
    progress = runner.run_to_end(runner.start(writer, f"{out_dir}/_checkpoint", trigger))
    return {"batches": len(progress)}


def live_catalog(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every live listing as last published, with its photos and the number of its index terms."""
    tables = CatalogTables(out_dir)
    batch = tables.published(spark)
    terms = catalog.segment_postings(tables.index.read(spark, batch)).groupBy("listing_id").agg(F.count("*").cast("int").alias("terms"))
    live = tables.details.read(spark, batch).where(~F.col("deleted")).join(terms.hint("merge"), "listing_id", "left")
    return live.select("listing_id", "host_id", "city", "price", "amenities", "title", "text", "version", "photo_count", "cover_key",
                       F.coalesce("terms", F.lit(0)).alias("terms"))


def dead_letter_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events whose receives have all failed so far, as last published."""
    tables = CatalogTables(out_dir)
    return tables.dead.read(spark, tables.published(spark)).where("state = 'dead'").drop("batch_id")
