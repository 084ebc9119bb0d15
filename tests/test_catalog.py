"""Change-log merge, dead letters, the search index and catalog filters on small hand-built tables."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from signalframe.operators import availability, catalog
from signalframe.operators.operations import search_texts
from signalframe.plans import catalog as plans
from signalframe.sources import schemas
from signalframe.sources.tables import read_table

from helpers import same_rows

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _listing(i, text, city="Marrowby", price="100.00", amen=("wifi", "Kitchen "), deleted=False, version=1):
    return (i, 10, city, Decimal(price), list(amen), "t", text, version, deleted, T0)


def _change(event, listing, version, op="upsert", attempt=1, ok=True, title="new", received=0):
    after = None if op.lower() == "delete" else (11, "Marrowby", Decimal("120.00"), ["wifi"], title, "body")
    return (event, listing, version, op, T0, T0 + dt.timedelta(minutes=received), attempt, ok, after)


def test_bm25_fixture(spark):
    listings = spark.createDataFrame(
        [(1, 1, "c", None, None, "quiet", "sea view", 1, False, T0),
         (2, 1, "c", None, None, "sea", "sea beach house", 1, False, T0),
         (3, 1, "c", None, None, "city", "loft", 1, False, T0)],
        schemas.LISTINGS,
    )
    ranked = catalog.search(catalog.build_index(listings), "sea", 10).collect()
    assert [r.listing_id for r in ranked] == [2, 1]
    assert round(ranked[0].score, 6) == 0.268574 and round(ranked[1].score, 6) == 0.213638


def test_half_open_stays(spark):
    listings = spark.createDataFrame([_listing(1, "a"), _listing(2, "b")], schemas.LISTINGS)
    bookings = spark.createDataFrame(
        [(1, 1, 1, dt.date(2026, 6, 1), dt.date(2026, 6, 5), " Confirmed", T0, Decimal("1.00")),
         (2, 2, 1, dt.date(2026, 6, 1), dt.date(2026, 6, 9), "cancelled", T0, Decimal("1.00"))],
        schemas.BOOKINGS,
    )
    free = lambda a, b: sorted(r.listing_id for r in catalog.available_listings(listings, bookings, a, b).collect())
    assert free("2026-06-04", "2026-06-06") == [2]
    assert free("2026-06-05", "2026-06-07") == [1, 2]


def test_calendar_answers_every_stay_like_the_bookings(spark):
    rng = random.Random(8)
    stays = [(i, i % 12, 1, day := dt.date(2026, 1, 20) + dt.timedelta(days=rng.randrange(60)), rng.choice((None, day, day + dt.timedelta(days=rng.randrange(1, 70)))),
              rng.choice(("confirmed", " Confirmed", "pending")), T0, Decimal("1")) for i in range(40)]
    bookings = spark.createDataFrame(stays * 2, schemas.BOOKINGS)
    listings = spark.createDataFrame([_listing(i, "a", deleted=i == 3) for i in range(14)], schemas.LISTINGS)
    calendar = availability.sold_nights(bookings).persist()
    runs = availability.free_runs(listings, calendar, "2026-02-01").collect()
    assert sorted(r.listing_id for r in runs if r.free_to is None) == [i for i in range(14) if i != 3]
    for day, nights in ((0, 1), (9, 3), (27, 2), (30, 40), (58, 6)):
        a = dt.date(2026, 2, 1) + dt.timedelta(days=day)
        b = a + dt.timedelta(days=nights)
        want = {r.listing_id for r in catalog.available_listings(listings, bookings, str(a), str(b)).collect()}
        assert {r.listing_id for r in availability.free_listings(listings, calendar, str(a), str(b)).collect()} == want
        assert {r.listing_id for r in runs if r.free_from <= a and (r.free_to is None or b <= r.free_to)} == want


def test_search_skips_blocks_that_cannot_reach_the_best(spark, tmp_path):
    rng = random.Random(3)
    texts = [(i * 300, "sea " * rng.randrange(1, 4) + "view " * (i % 7 == 0) + "quiet " * (8 if i in (50, 51, 90) else 0) + "x " * rng.randrange(5, 60)) for i in range(200)]
    listings = spark.createDataFrame([_listing(i, t) for i, t in texts], schemas.LISTINGS)
    index = plans.open_search_index(spark, plans.save_search_index(listings, str(tmp_path / "index")))
    for query, k in (("quiet sea", 2), ("sea", 10), ("view sea sea", 5), ("nothing", 3), ("quiet", 10)):
        same_rows(catalog.search_index(index, query, k), catalog.search(index.postings, query, k))
    bounds, floor = catalog.reachable_blocks(index, "quiet sea", 2)
    assert 0 < bounds.where(F.col("bound") >= floor).count() < bounds.count() / 4


def test_filters_and_facets(spark):
    listings = spark.createDataFrame(
        [_listing(1, "a"), _listing(2, "b", city=" marrowby", price="200.00"), _listing(3, "c", price="200.01"),
         _listing(4, "d", amen=("wifi",)), _listing(5, "e", deleted=True)],
        schemas.LISTINGS,
    )
    assert sorted(r.listing_id for r in catalog.filter_catalog(listings).collect()) == [1, 2]
    facets = {(r.facet, r.value): r.listings for r in catalog.facet_counts(listings).collect()}
    assert facets[("city", "marrowby")] == 4 and facets[("amenity", "kitchen")] == 3
    assert facets[("price_band", "100-200")] == 2 and facets[("price_band", "200-500")] == 2


def test_occupancy_counts_overlaps_once(spark):
    bookings = spark.createDataFrame(
        [(1, 1, 1, dt.date(2026, 2, 27), dt.date(2026, 3, 3), "confirmed", T0, Decimal("1")),
         (2, 1, 1, dt.date(2026, 2, 28), dt.date(2026, 3, 2), "confirmed", T0, Decimal("1"))],
        schemas.BOOKINGS,
    )
    rows = {r.month: r.booked_nights for r in catalog.listing_occupancy(bookings).collect()}
    assert rows == {dt.date(2026, 2, 1): 2, dt.date(2026, 3, 1): 2}


def test_price_summary_mean_and_lower_median(spark):
    listings = spark.createDataFrame(
        [_listing(i, "x", price=p) for i, p in enumerate(["1.00", "2.00", "2.01", "5.00"])], schemas.LISTINGS
    )
    r = catalog.city_price_summary(listings).first()
    assert r.mean_price == Decimal("2.50") and r.median_price == Decimal("2.00")
    _ = F


def test_search_demand_decodes_and_counts(spark):
    paths = [(1, "/search?q=Quiet+sea"), (2, "/SEARCH/?x=1&q=caf%C3%A9&q=sea"), (3, "/search?q=caf%C3%A9"), (3, "/search?q=caf%C3%A9"),
             (4, "/search?q=100%+sea"), (5, "/listings?q=sea"), (6, "/search"), (7, "/search?faq=sea")]
    agents = {1: None}
    requests = spark.createDataFrame(
        [(i, 1, T0, 1, "GET", p, 200, 1.0, 1, agents.get(i, "app")) for i, p in paths], schemas.REQUESTS)
    postings = spark.createDataFrame([("sea", 1, 1, 2), ("sea", 2, 1, 2)], "term string, listing_id long, tf int, doc_len int")
    rows = {r.term: tuple(r)[1:] for r in catalog.search_demand(search_texts(requests), postings).collect()}
    assert rows == {"quiet": (1, 0, 0), "sea": (2, 2, 0), "café": (2, 0, 2), "100": (1, 0, 0)}


def test_saved_index_answers_searches_and_facets(spark, sf001, tmp_path):
    listings = read_table(spark, sf001, "listings")
    path = plans.save_search_index(listings, str(tmp_path / "index"))
    top = plans.search_listings(spark, sf001, index_path=path)
    same_rows(top, catalog.search(catalog.build_index(listings)))
    plan = top._jdf.queryExecution().toString()
    assert "listings.parquet" not in plan and "In(term" in plan
    everything = plans.faceted_search(spark, sf001, None, None, None, None, None, None, None, index_path=path)
    same_rows(everything, catalog.facet_counts(listings))


def test_equal_parts_give_equal_scores_whatever_their_order(spark):
    rows = [("a", 1, 1, 9), ("b", 1, 2, 9), ("c", 1, 3, 9), ("a", 2, 3, 9), ("b", 2, 1, 9), ("c", 2, 2, 9)]
    index = spark.createDataFrame(rows, "term string, listing_id long, tf int, doc_len int")
    assert [r.listing_id for r in catalog.search(index, "a b c").collect()] == [1, 2]
