"""Catalog and change-log jobs over listings, photos, bookings and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators import availability, catalog, changes
from signalframe.operators.operations import search_texts
from signalframe.session import materialize, run_folder
from signalframe.sources.deltas import DeltaTable
from signalframe.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def write_listing_version(snapshot: DataFrame, table_root: str, version: int) -> str:
    """Write a listing snapshot as a new version folder ``v=<version>`` and return its path.

    A version is never rewritten while it is read: jobs read version N and
    write N + 1.  Rows are clustered by listing_id so later merges and lookups
    touch few files.
    """
    path = f"{table_root}/v={version}"
    snapshot.repartition("listing_id").sortWithinPartitions("listing_id").write.mode("overwrite").parquet(path)
    return path


def run_apply_changes(spark: SparkSession, listings_path: str, changes_path: str, table_root: str) -> str:
    """Merge the change log into the listing snapshot and write the result as a new version.

    Replaying the same log gives the same version, because the merge keeps the
    highest version per listing whatever the order or number of receipts.
    """
    from signalframe.sources import schemas

    listings = spark.read.schema(schemas.LISTINGS).parquet(listings_path)
    log = spark.read.schema(schemas.CHANGES).parquet(changes_path)
    return write_listing_version(changes.apply_listing_changes(listings, log), table_root, 1)


def apply_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    from signalframe.sources.tables import table_location

    path = run_apply_changes(
        spark, table_location(data_dir, "listings"), table_location(data_dir, "changes"), run_folder(spark, "listings")
    )
    return spark.read.parquet(path).select(*changes.LISTING_COLUMNS)


def dedupe_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.dedupe_change_events(_t(spark, data_dir, "changes"))


def dead_letters(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    log = _t(spark, data_dir, "changes")
    if as_of is None:
        as_of = log.agg(F.max("received_at")).first()[0]
    return changes.dead_letters(log, as_of)


def require_listing_fields(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Validate upserts and write the invalid ones to a quarantine table."""
    checked = changes.require_listing_fields(_t(spark, data_dir, "changes"))
    out = quarantine or run_folder(spark, "listing_quarantine")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(out)
    return checked


def write_index(index: DataFrame, path: str) -> str:
    """Write postings sorted by term, so a term lookup reads few row groups; a common term may fill several files."""
    index.repartitionByRange("term", "listing_id").sortWithinPartitions("term", "listing_id").write.mode("overwrite").parquet(path)
    return path


def save_search_index(listings: DataFrame, path: str) -> str:
    """Write all that searches need below ``path``: postings, filter fields and statistics."""
    postings = listings.sparkSession.read.parquet(write_index(catalog.build_index(listings), f"{path}/postings"))
    catalog.filter_fields(listings).write.parquet(f"{path}/documents")
    catalog.index_statistics(postings).write.parquet(f"{path}/statistics")
    bounds = catalog.block_bounds(postings, listings.sparkSession.read.parquet(f"{path}/statistics"))
    bounds.repartitionByRange("term", "block").sortWithinPartitions("term", "block").write.parquet(f"{path}/blocks")
    catalog.facet_bitmaps(listings).write.parquet(f"{path}/facets")
    return path


def open_search_index(spark: SparkSession, path: str) -> catalog.SearchIndex:
    return catalog.SearchIndex(*(spark.read.parquet(f"{path}/{part}") for part in catalog.SearchIndex._fields))


def _index(spark: SparkSession, data_dir: str, path: str | None) -> catalog.SearchIndex:
    """The index saved at ``path``, or a new one of the listings table."""
    return open_search_index(spark, path or save_search_index(_t(spark, data_dir, "listings"), run_folder(spark, "search_index")))


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _index(spark, data_dir, None).postings


def update_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the changed listings first, then add an index segment of only these; readers merge the segments."""
    before = changes.snapshot_rows(_t(spark, data_dir, "listings"))
    index = DeltaTable(run_folder(spark, "search_index"), catalog.merge_segments)
    index.write(catalog.index_segment(before), 0)
    table = DeltaTable(run_folder(spark, "listings"), changes.merge_candidates)
    table.write(before, 0)
    changed = changes.merge_candidates(changes.event_rows(changes.applying_events(_t(spark, data_dir, "changes"))))
    table.write(changed, 1)
    index.write(catalog.index_segment(table.read_batch(spark, 1), 1), 1)
    return catalog.segment_postings(index.read(spark))


def search_listings(spark: SparkSession, data_dir: str, query: str = "quiet harbour view", k: int = 10,
                    index_path: str | None = None) -> DataFrame:
    """Top-k listings by relevance, from the index saved at ``index_path`` or else from a new one."""
    index = _index(spark, data_dir, index_path)
    return catalog.search_index(index, query, k)


def filter_catalog(spark: SparkSession, data_dir: str, city="Marrowby", price_min=50, price_max=200,
                   amenities=("wifi", "kitchen")) -> DataFrame:
    out = catalog.filter_catalog(_t(spark, data_dir, "listings"), city, price_min, price_max, amenities)
    return out.select("listing_id", "city", "price")


def save_calendar(bookings: DataFrame, path: str) -> str:
    """Write the sold nights of all listings, months together, so a stay reads few row groups."""
    availability.sold_nights(bookings).repartitionByRange("month", "listing_id").sortWithinPartitions("month", "listing_id").write.parquet(path)
    return path


def availability_calendar(spark: SparkSession, data_dir: str, as_of: str = "2026-03-02", calendar_path: str | None = None) -> DataFrame:
    """When each live listing is free, from the calendar saved at ``calendar_path`` or else from a new one."""
    path = calendar_path or save_calendar(_t(spark, data_dir, "bookings"), run_folder(spark, "calendar"))
    return availability.free_runs(_t(spark, data_dir, "listings"), spark.read.parquet(path), as_of)


def available_listings(spark: SparkSession, data_dir: str, check_in="2026-02-10", check_out="2026-02-14",
                       calendar_path: str | None = None) -> DataFrame:
    """Listings free for a stay, from the saved calendar if there is one, else from the bookings."""
    if calendar_path:
        return availability.free_listings(_t(spark, data_dir, "listings"), spark.read.parquet(calendar_path), check_in, check_out)
    return catalog.available_listings(_t(spark, data_dir, "listings"), _t(spark, data_dir, "bookings"), check_in, check_out)


def catalog_search(spark: SparkSession, data_dir: str, query: str = "quiet harbour view", k: int = 10,
                   city="Marrowby", price_min=50, price_max=200, amenities=("wifi", "kitchen"),
                   check_in="2026-02-10", check_out="2026-02-14", index_path: str | None = None) -> DataFrame:
    """Filter by city, price, amenities and free dates, then rank by BM25 over the whole saved index."""
    index = _index(spark, data_dir, index_path)
    candidates = catalog.matching_listings(
        index, _t(spark, data_dir, "bookings"), None, city, price_min, price_max, amenities, check_in, check_out)
    scores = catalog.bm25_scores(index.postings, query, index.statistics).where(F.col("score") > 0)
    ranked = catalog.top_k(scores.join(candidates, "listing_id"), k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "listing_id", "score", "city", "price")


def faceted_search(spark: SparkSession, data_dir: str, query: str | None = "quiet harbour view", city=None, price_min=50,
                   price_max=200, amenities=("wifi",), check_in="2026-02-10", check_out="2026-02-14", k: int = 10,
                   index_path: str | None = None, best_path: str | None = None) -> DataFrame:
    """Facet counts over exactly the listings that a search finds; its ``k`` best go to ``best_path``."""
    index = _index(spark, data_dir, index_path)
    found = materialize(catalog.matching_listings(
        index, _t(spark, data_dir, "bookings"), query, city, price_min, price_max, amenities, check_in, check_out))
    if query is not None:
        scores = catalog.bm25_scores(index.postings, query, index.statistics).join(found.select("listing_id"), "listing_id")
        catalog.top_k(scores, k).write.parquet(best_path or run_folder(spark, "best_matches"))
    return catalog.counted_facets(index.facets, found)


def search_demand(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """What travellers search for and whether the catalog can answer."""
    return catalog.search_demand(search_texts(_t(spark, data_dir, "requests")), _index(spark, data_dir, index_path).postings)


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.double_bookings(_t(spark, data_dir, "bookings"))


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.facet_counts(_t(spark, data_dir, "listings"))


def listing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.listing_documents(_t(spark, data_dir, "listings"), _t(spark, data_dir, "photos"))


def storage_tiers(spark: SparkSession, data_dir: str, as_of: str = "2026-03-02", days: int = 90) -> DataFrame:
    return catalog.storage_tiers(_t(spark, data_dir, "photos"), as_of, days)


def listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.listing_occupancy(_t(spark, data_dir, "bookings"))


def city_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.city_price_summary(_t(spark, data_dir, "listings"))


def booking_revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.booking_revenue_by_city(_t(spark, data_dir, "bookings"), _t(spark, data_dir, "listings"))
