"""Catalog search: the inverted index, BM25 ranking, structured filters and browsing facets.

The index has one posting per (term, listing) with the term frequency and the
document length.  A saved index also keeps each live listing's filter fields and
the statistics of the whole index, so a search reads its terms' postings and
never the listings.  The top k come from a partial per-partition sort.

Joins of whole tables ask for a merge.  Written tables compress so well that Spark
may take a large one for small, and would gather it on the driver to copy it around.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions.text import strip_space, tokens

BM25_K1 = 1.2
BM25_B = 0.75


#: Neighbouring listing ids of which a search reads all postings or none.
BLOCK_LISTINGS = 1024


class SearchIndex(NamedTuple):
    """A saved index.

    ``postings`` and the live listings' filter fields (``documents``), the number
    and mean length of indexed texts (``statistics``), what a term can add to a
    score in each block of listings (``blocks``), and the listings of each facet
    value as bitmaps (``facets``).
    """

    postings: DataFrame
    documents: DataFrame
    statistics: DataFrame
    blocks: DataFrame
    facets: DataFrame


def live_listings(listings: DataFrame) -> DataFrame:
    return listings.where(~F.col("deleted"))


def build_index(listings: DataFrame) -> DataFrame:
    """Postings (term, listing_id, tf, doc_len) of live listings; text is title, a space, then text."""
    docs = live_listings(listings).select(
        "listing_id", tokens(F.concat_ws(" ", F.col("title"), F.col("text"))).alias("_tokens")
    )
    sized = docs.select("listing_id", F.size("_tokens").cast("int").alias("doc_len"), F.explode("_tokens").alias("term"))
    return sized.groupBy("term", "listing_id", "doc_len").agg(F.count(F.lit(1)).cast("int").alias("tf")).select(
        "term", "listing_id", "tf", "doc_len"
    )


def index_segment(states: DataFrame, number: int | Column = 0) -> DataFrame:
    """What a batch of changed listings adds to an index: postings of their new states, and a mark for each.

    A mark is a row without a term; deleted listings have one, too.  ``state``
    orders the states of a listing as the merge of changes does, then by the
    ``number`` of the segment.
    """
    order = F.struct("version", F.col("_is_delete").alias("is_delete"), F.col("_event_id").alias("event_id"), F.lit(number).cast("bigint").alias("segment"))
    marks = states.select(F.lit(None).cast("string").alias("term"), "listing_id", F.lit(0).alias("tf"), F.lit(0).alias("doc_len"), order.alias("state"))
    return build_index(states).join(marks.select("listing_id", "state").hint("merge"), "listing_id").select(*marks.columns).unionByName(marks)


def merge_segments(segments: DataFrame) -> DataFrame:
    """The rows of each listing's newest state; merged segments are a segment again."""
    current = segments.where(F.col("term").isNull()).groupBy("listing_id").agg(F.max("state").alias("state"))
    return segments.join(current.hint("merge"), ["listing_id", "state"], "left_semi").select(*segments.columns)


def segment_postings(segments: DataFrame) -> DataFrame:
    """The postings of merged segments, equal to an index built from the present listings."""
    return segments.where(F.col("term").isNotNull()).select("term", "listing_id", "tf", "doc_len")


def index_statistics(postings: DataFrame) -> DataFrame:
    texts = postings.select("listing_id", "doc_len").distinct()
    return texts.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("doc_len").alias("avg_len"))


def filter_fields(listings: DataFrame) -> DataFrame:
    """What filters and facets of a search test, for every live listing."""
    return live_listings(listings).select("listing_id", "city", "price", "amenities", "deleted")


def query_terms(spark, query: str) -> list[str]:
    """Distinct tokens of a query string, tokenised like documents."""
    q = spark.createDataFrame([(query,)], "q string")
    return q.select(F.array_distinct(tokens(F.col("q")))).first()[0]


def _block() -> Column:
    return F.floor(F.col("listing_id") / BLOCK_LISTINGS)


def _share(avg_len: float) -> Column:
    """What a posting adds to a score, as a share of its term's weight."""
    norm = F.col("tf") + F.lit(BM25_K1) * (F.lit(1 - BM25_B) + F.lit(BM25_B) * F.col("doc_len") / F.lit(avg_len))
    return F.col("tf") / norm


def _weight(n_docs: int) -> Column:
    return F.log(F.lit(1.0) + (F.lit(float(n_docs)) - F.col("df") + 0.5) / (F.col("df") + 0.5))


def block_bounds(postings: DataFrame, statistics: DataFrame) -> DataFrame:
    """Per term and block of listings: its postings there and the most that one of them adds to a score."""
    avg_len = float(statistics.first()["avg_len"] or 0.0)
    return postings.groupBy("term", _block().alias("block")).agg(F.count("*").alias("postings"), F.max(_share(avg_len)).alias("most"))


def search_index(index: SearchIndex, query: str, k: int = 10) -> DataFrame:
    """The same top k as :func:`search`, reading only blocks of listings that can reach it.

    The ``k`` blocks with the highest bounds are scored first.  Their k-th best
    score is a floor for the result, so only blocks whose bound reaches it follow.
    """
    bounds, floor = reachable_blocks(index, query, k)
    frequencies = index.blocks.groupBy("term").agg(F.sum("postings").alias("df"))
    kept = index.postings.withColumn("block", _block()).join(bounds.where(F.col("bound") >= floor).select("block"), "block", "left_semi").drop("block")
    return top_k(bm25_scores(kept, query, index.statistics, frequencies), k).select(F.col("rank").cast("int").alias("rank"), "listing_id", "score")


def reachable_blocks(index: SearchIndex, query: str, k: int) -> tuple[DataFrame, float]:
    """Blocks with the highest score that any of their listings can have, and the score that the result needs at least."""
    asked = index.blocks.where(F.col("term").isin(query_terms(index.blocks.sparkSession, query)))
    frequencies = asked.groupBy("term").agg(F.sum("postings").alias("df"))
    n_docs = int(index.statistics.first()["n_docs"] or 0)
    rounding = 1 + 1e-9
    bounds = asked.join(frequencies, "term").groupBy("block").agg((F.sum(_weight(n_docs) * F.col("most")) * rounding).alias("bound"))
    leading = [r["block"] for r in bounds.orderBy(F.desc("bound"), "block").limit(k).collect()]
    first = bm25_scores(index.postings.where(_block().isin(leading)), query, index.statistics, frequencies)
    best = [r["score"] for r in first.orderBy(F.desc("score")).limit(k).collect()]
    return bounds, best[-1] if len(best) == k else 0.0


def bm25_scores(index: DataFrame, query: str, statistics: DataFrame | None = None, frequencies: DataFrame | None = None) -> DataFrame:
    """BM25 score of every listing containing a query term, with ``statistics`` of the whole index.

    ``frequencies`` has the listings of each term (``df``), if ``index`` is only a part.

    The terms are a filter that reaches the scan of a saved index.  A listing's
    parts are summed from the smallest on, so equal parts give equal scores.
    """
    stats = (statistics or index_statistics(index)).first()
    n_docs = int(stats["n_docs"] or 0)
    avg_len = float(stats["avg_len"] or 0.0)
    hits = index.where(F.col("term").isin(query_terms(index.sparkSession, query)))
    if frequencies is None:
        frequencies = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    df = frequencies.where(F.col("term").isin(query_terms(index.sparkSession, query)))
    scored = hits.join(F.broadcast(df), "term").withColumn("_s", _weight(n_docs) * _share(avg_len))
    parts = F.sort_array(F.collect_list("_s"))
    return scored.groupBy("listing_id").agg(F.aggregate(parts, F.lit(0.0), lambda total, part: total + part).alias("score"))


def top_k(scores: DataFrame, k: int) -> DataFrame:
    """The k best scores, ties by smaller listing_id, ranked from 1."""
    order = [F.col("score").desc(), F.col("listing_id").asc()]
    best = scores.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def search(index: DataFrame, query: str = "quiet harbour view", k: int = 10, statistics: DataFrame | None = None) -> DataFrame:
    """Top-k listings by BM25 relevance."""
    return top_k(bm25_scores(index, query, statistics), k).select(F.col("rank").cast("int").alias("rank"), "listing_id", "score")


def _norm(c):
    return F.lower(strip_space(c))


def filter_catalog(
    listings: DataFrame,
    city: str | None = "Marrowby",
    price_min: float | None = 50,
    price_max: float | None = 200,
    amenities: Sequence[str] | None = ("wifi", "kitchen"),
) -> DataFrame:
    """Live listings matching every given predicate; a None parameter does not filter."""
    out = live_listings(listings)
    if city is not None:
        out = out.where(_norm(F.col("city")) == city.strip().lower())
    if price_min is not None:
        out = out.where(F.col("price") >= F.lit(price_min).cast("decimal(12,2)"))
    if price_max is not None:
        out = out.where(F.col("price") <= F.lit(price_max).cast("decimal(12,2)"))
    if amenities:
        wanted = F.array(*[F.lit(a.strip().lower()) for a in amenities])
        have = F.transform(F.coalesce(F.col("amenities"), F.array().cast("array<string>")), lambda a: _norm(a))
        out = out.where(F.size(F.array_except(wanted, have)) == 0)
    return out


def blocking_bookings(bookings: DataFrame, check_in: str, check_out: str) -> DataFrame:
    """Distinct listings with a confirmed booking overlapping the half-open stay."""
    confirmed = confirmed_bookings(bookings)
    overlap = (F.col("check_in") < F.lit(check_out).cast("date")) & (F.lit(check_in).cast("date") < F.col("check_out"))
    return confirmed.where(overlap).select("listing_id").distinct()


def confirmed_bookings(bookings: DataFrame) -> DataFrame:
    status = F.lower(F.trim(F.col("status")))
    return bookings.where(
        (status == "confirmed") & F.col("check_out").isNotNull() & (F.col("check_out") > F.col("check_in"))
    )


def available_listings(listings: DataFrame, bookings: DataFrame, check_in: str = "2026-02-10",
                       check_out: str = "2026-02-14") -> DataFrame:
    """Live listings with no confirmed booking overlapping ``[check_in, check_out)``."""
    blocked = blocking_bookings(bookings, check_in, check_out)
    return live_listings(listings).select("listing_id").join(blocked, "listing_id", "left_anti")


def matching_listings(index: SearchIndex, bookings: DataFrame, query: str | None, city=None, price_min=None, price_max=None,
                      amenities=None, check_in: str | None = None, check_out: str | None = None) -> DataFrame:
    """Filter fields of the listings that a search finds; a None parameter does not filter."""
    found = filter_catalog(index.documents, city, price_min, price_max, amenities)
    if check_in is not None and check_out is not None:
        found = found.join(blocking_bookings(bookings, check_in, check_out), "listing_id", "left_anti")
    if query is not None:
        terms = query_terms(found.sparkSession, query)
        found = found.join(index.postings.where(F.col("term").isin(terms)).select("listing_id"), "listing_id", "left_semi")
    return found


def double_bookings(bookings: DataFrame) -> DataFrame:
    """Confirmed bookings with nights that an earlier booking of the listing covers, and the earliest such booking.

    Bookings meet night by night, so a listing with very many bookings is spread over its nights.
    """
    order = F.struct("created_at", "booking_id")
    nights = confirmed_bookings(bookings).dropDuplicates(["booking_id"]).select(
        "booking_id", "listing_id", order.alias("placed"), F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("night"))
    sold = nights.withColumn("first", F.min("placed").over(Window.partitionBy("listing_id", "night")))
    return sold.where(F.col("first") < F.col("placed")).groupBy("booking_id", "listing_id").agg(
        F.min("first")["booking_id"].alias("first_booking_id"), F.count(F.lit(1)).cast("int").alias("clash_nights"))


def search_demand(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """Per searched term its searches, its listings and its searches of which no term has a listing.

    ``searches`` holds one text ``q`` a search.  Equal texts are counted before
    they are split, and listings are counted per term before the join, so
    neither a popular search nor a common term gathers its rows in one task.
    """
    asked = searches.groupBy("q").agg(F.count(F.lit(1)).alias("times")).select(
        "q", "times", F.explode(F.array_distinct(tokens(F.col("q")))).alias("term"))
    held = postings.groupBy("term").agg(F.count(F.lit(1)).alias("listings"))
    known = asked.join(held, "term", "left").withColumn("listings", F.coalesce("listings", F.lit(0)))
    answered = F.max("listings").over(Window.partitionBy("q")) > 0
    return known.withColumn("missed", F.when(answered, 0).otherwise(F.col("times"))).groupBy("term").agg(
        F.sum("times").alias("searches"), F.max("listings").alias("listings"), F.sum("missed").alias("unanswered"))


PRICE_BANDS = ((None, 50, "<50"), (50, 100, "50-100"), (100, 200, "100-200"), (200, 500, "200-500"), (500, None, "500+"))


def price_band(price) -> F.Column:
    expr = F.when(price.isNull(), F.lit(None).cast("string"))
    for lo, hi, label in PRICE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (price >= lo)
        if hi is not None:
            cond = cond & (price < hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def facet_counts(listings: DataFrame) -> DataFrame:
    """Listings per city, per amenity (once per listing and value) and per price band."""
    live = filter_catalog(listings, None, None, None, None)
    city = live.groupBy(_norm(F.col("city")).alias("value")).agg(F.count(F.lit(1)).alias("listings"))
    amen = live.select(
        "listing_id", F.explode(F.array_distinct(F.transform(F.col("amenities"), lambda a: _norm(a)))).alias("value")
    ).groupBy("value").agg(F.count(F.lit(1)).alias("listings"))
    band = live.groupBy(price_band(F.col("price")).alias("value")).agg(F.count(F.lit(1)).alias("listings"))
    return (
        city.select(F.lit("city").alias("facet"), "value", "listings")
        .unionByName(amen.select(F.lit("amenity").alias("facet"), "value", "listings"))
        .unionByName(band.select(F.lit("price_band").alias("facet"), "value", "listings"))
    )


def facet_bitmaps(listings: DataFrame) -> DataFrame:
    """The live listings of each facet value, 32,768 listing ids to a bitmap."""
    live = live_listings(listings)
    amenities = F.array_distinct(F.transform(F.coalesce("amenities", F.array().cast("array<string>")), lambda a: _norm(a)))
    values = F.concat(
        F.array(F.struct(F.lit("city").alias("facet"), _norm(F.col("city")).alias("value")),
                F.struct(F.lit("price_band").alias("facet"), price_band(F.col("price")).alias("value"))),
        F.transform(amenities, lambda a: F.struct(F.lit("amenity").alias("facet"), a.alias("value"))))
    return live.select("listing_id", F.inline(values)).groupBy("facet", "value", F.bitmap_bucket_number("listing_id").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("listing_id")).alias("listings"))


def counted_facets(facets: DataFrame, found: DataFrame) -> DataFrame:
    """Facet counts of the ``found`` listings, by intersecting bitmaps; equal to :func:`facet_counts` of them."""
    hits = found.groupBy(F.bitmap_bucket_number("listing_id").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("listing_id")).alias("hits"))
    both = facets.join(hits, "block").select("facet", "value", "block", F.explode(F.array("listings", "hits")).alias("bits"))
    counts = both.groupBy("facet", "value", "block").agg(F.bitmap_count(F.bitmap_and_agg("bits")).alias("n"))
    return counts.where(F.col("n") > 0).groupBy("facet", "value").agg(F.sum("n").alias("listings"))


PHOTO_COLUMNS = ("photo_keys", "photo_count", "cover_key")


def photo_sets(photos: DataFrame) -> DataFrame:
    """Each listing's object keys in upload order; repeats of a photo count once."""
    return photos.dropDuplicates(["photo_id"]).groupBy("listing_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("created_at", "photo_id", "object_key"))), lambda p: p["object_key"]).alias("photo_keys"))


def with_photos(listings: DataFrame, sets: DataFrame) -> DataFrame:
    """Listings with their photos' keys, the number of these and the first."""
    keys = F.coalesce("photo_keys", F.array().cast("array<string>"))
    return listings.join(sets.hint("merge"), "listing_id", "left").withColumn("photo_keys", keys).withColumn(
        "photo_count", F.size("photo_keys").cast("int")).withColumn("cover_key", F.get("photo_keys", F.lit(0)))


def listing_documents(listings: DataFrame, photos: DataFrame) -> DataFrame:
    """Live listings with their photos' object keys in upload order."""
    return with_photos(live_listings(listings), photo_sets(photos)).select(
        "listing_id", "host_id", "city", "price", "amenities", "title", "text", *PHOTO_COLUMNS)


def storage_tiers(photos: DataFrame, as_of: str = "2026-03-02", days: int = 90) -> DataFrame:
    """Storage class per object by age: ``days`` or older is infrequent access."""
    distinct = photos.dropDuplicates(["photo_id"])
    age = F.datediff(F.lit(as_of).cast("date"), F.to_date("created_at")).cast("int")
    return distinct.select(
        "photo_id", "listing_id", "size_bytes", age.alias("age_days"),
        F.when(age >= days, "STANDARD_IA").otherwise("STANDARD").alias("tier"),
    )


def listing_occupancy(bookings: DataFrame) -> DataFrame:
    """Booked nights per listing and calendar month over nights in the month; overlaps count once."""
    confirmed = confirmed_bookings(bookings.dropDuplicates(["booking_id"]))
    nights = confirmed.select(
        "listing_id",
        F.explode(F.sequence(F.col("check_in"), F.date_sub(F.col("check_out"), 1))).alias("night"),
    ).distinct()
    month = F.trunc("night", "month")
    per_month = nights.groupBy("listing_id", month.alias("month")).agg(F.count(F.lit(1)).cast("int").alias("booked_nights"))
    days = F.dayofmonth(F.last_day("month"))
    return per_month.withColumn("occupancy", F.col("booked_nights") / days)


def city_price_summary(listings: DataFrame) -> DataFrame:
    """Price statistics of live listings per normalised city; the mean is exact, rounded half up to cents."""
    live = live_listings(listings).withColumn("_city", _norm(F.col("city")))
    cents = (F.col("price") * 100).cast("bigint")
    agg = live.groupBy(F.col("_city").alias("city")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(cents).alias("_cents"),
        F.expr("percentile_disc(0.5) within group (order by price)").alias("_median"),
    )
    mean_cents = F.expr("(2 * _cents + priced) div (2 * priced)")
    return agg.select(
        "city", "listings", "priced", "min_price", "max_price",
        F.when(F.col("priced") > 0, (mean_cents.cast("decimal(20,0)") / 100).cast("decimal(12,2)")).alias("mean_price"),
        F.col("_median").cast("decimal(12,2)").alias("median_price"),
    )


def booking_revenue_by_city(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Confirmed bookings and their exact total per normalised city and month of check-in.

    Repeated rows of a booking count once.  Bookings are summed per listing and
    month before the city is looked up, so a listing with very many bookings
    sends few rows to the join.  Unknown listings have a null city.
    """
    confirmed = bookings.where(_norm(F.col("status")) == "confirmed").dropDuplicates(["booking_id"])
    month = F.trunc("check_in", "month").alias("month")
    per_listing = confirmed.groupBy("listing_id", month).agg(F.count(F.lit(1)).alias("bookings"), F.sum("total").alias("revenue"))
    cities = listings.select("listing_id", _norm(F.col("city")).alias("city"))
    return per_listing.join(cities, "listing_id", "left").groupBy("city", "month").agg(
        F.sum("bookings").alias("bookings"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
