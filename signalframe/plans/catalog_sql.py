"""Expected-result SQL (DuckDB dialect) stating what the catalog and change-log jobs return, used as test oracles."""

DEDUPE_CHANGE_EVENTS_SQL = """
SELECT event_id, any_value(listing_id) AS listing_id, any_value(version) AS version, lower(any_value(op)) AS op,
       any_value(sent_at) AS sent_at, min(received_at) AS first_received_at, count(DISTINCT attempt) AS receipts,
       max(attempt) AS attempts
FROM changes GROUP BY event_id"""

DEAD_LETTERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM changes), e AS (
  SELECT event_id, any_value(listing_id) AS listing_id, any_value(sent_at) AS sent_at, count(*) AS receipts,
         count(*) FILTER (WHERE ok = false) AS failures, bool_or(coalesce(ok, false)) AS applied
  FROM r GROUP BY event_id
)
SELECT event_id, listing_id, sent_at, receipts, failures,
       CASE WHEN applied THEN 'applied'
            WHEN failures >= 5 AND (SELECT max(received_at) FROM changes) > sent_at + INTERVAL 14 DAY THEN 'expired'
            WHEN failures >= 5 THEN 'dead' ELSE 'pending' END AS state
FROM e"""

FILTER_CATALOG_SQL = """
SELECT listing_id, city, price FROM listings
WHERE NOT deleted AND lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) = 'marrowby'
  AND price >= 50 AND price <= 200
  AND len(list_filter(['wifi', 'kitchen'], lambda w: NOT list_contains(
        list_transform(coalesce(amenities, []), lambda a: lower(regexp_replace(a, '^\\s+|\\s+$', '', 'g'))), w))) = 0"""

AVAILABLE_LISTINGS_SQL = """
SELECT listing_id FROM listings WHERE NOT deleted AND listing_id NOT IN (
  SELECT listing_id FROM bookings
  WHERE lower(trim(status)) = 'confirmed' AND check_out IS NOT NULL AND check_out > check_in
    AND check_in < DATE '2026-02-14' AND DATE '2026-02-10' < check_out)"""

AVAILABILITY_CALENDAR_SQL = """
WITH live AS (SELECT DISTINCT listing_id FROM listings WHERE NOT deleted),
sold AS (
  SELECT DISTINCT listing_id, CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM bookings WHERE lower(trim(status)) = 'confirmed' AND check_out IS NOT NULL AND check_out > check_in),
edges AS (
  SELECT listing_id, night FROM sold JOIN live USING (listing_id) WHERE night >= DATE '2026-03-02'
  UNION ALL SELECT listing_id, DATE '2026-03-01' FROM live),
runs AS (
  SELECT listing_id, night + 1 AS free_from, lead(night) OVER (PARTITION BY listing_id ORDER BY night) AS free_to FROM edges)
SELECT listing_id, free_from, free_to, CAST(free_to - free_from AS INTEGER) AS nights
FROM runs WHERE free_to IS NULL OR free_to > free_from"""

STORAGE_TIERS_SQL = """
SELECT photo_id, listing_id, size_bytes, CAST(DATE '2026-03-02' - CAST(created_at AS DATE) AS INTEGER) AS age_days,
       CASE WHEN DATE '2026-03-02' - CAST(created_at AS DATE) >= 90 THEN 'STANDARD_IA' ELSE 'STANDARD' END AS tier
FROM (SELECT DISTINCT * FROM photos)"""

LISTING_OCCUPANCY_SQL = """
WITH b AS (
  SELECT DISTINCT * FROM bookings
  WHERE lower(trim(status)) = 'confirmed' AND check_out IS NOT NULL AND check_out > check_in
), nights AS (
  SELECT DISTINCT listing_id, CAST(unnest(generate_series(check_in, check_out - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE)
    AS night FROM b
)
SELECT listing_id, CAST(date_trunc('month', night) AS DATE) AS month, CAST(count(*) AS INTEGER) AS booked_nights,
       count(*) / day(last_day(any_value(night))) AS occupancy
FROM nights GROUP BY 1, 2"""

CITY_PRICE_SUMMARY_SQL = """
SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city, count(*) AS listings, count(price) AS priced,
       min(price) AS min_price, max(price) AS max_price,
       CAST(round(CAST(sum(price) AS DECIMAL(38, 10)) / nullif(count(price), 0), 2) AS DECIMAL(12, 2)) AS mean_price,
       CAST(quantile_disc(price, 0.5) AS DECIMAL(12, 2)) AS median_price
FROM listings WHERE NOT deleted GROUP BY 1"""

FACET_COUNTS_SQL = """
WITH live AS (SELECT * FROM listings WHERE NOT deleted)
SELECT 'city' AS facet, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS value, count(*) AS listings
FROM live GROUP BY 2
UNION ALL
SELECT 'amenity', value, count(*) FROM (
  SELECT DISTINCT listing_id, lower(regexp_replace(unnest(amenities), '^\\s+|\\s+$', '', 'g')) AS value FROM live
) GROUP BY 2
UNION ALL
SELECT 'price_band', CASE WHEN price IS NULL THEN NULL WHEN price < 50 THEN '<50' WHEN price < 100 THEN '50-100'
                          WHEN price < 200 THEN '100-200' WHEN price < 500 THEN '200-500' ELSE '500+' END, count(*)
FROM live GROUP BY 2"""

APPLY_LISTING_CHANGES_SQL = """
WITH ev AS (
  SELECT event_id, any_value(listing_id) AS listing_id, any_value(version) AS version, lower(any_value(op)) AS op,
         any_value(sent_at) AS sent_at, any_value(after) AS after
  FROM changes GROUP BY event_id HAVING bool_or(coalesce(ok, false))
), cand AS (
  SELECT listing_id, host_id, city, price, amenities, title, text, version, deleted, updated_at,
         coalesce(deleted, false) AS is_delete, -9223372036854775808 AS ev_id
  FROM listings
  UNION ALL
  SELECT listing_id,
         CASE WHEN op <> 'delete' THEN after.host_id END, CASE WHEN op <> 'delete' THEN after.city END,
         CASE WHEN op <> 'delete' THEN after.price END, CASE WHEN op <> 'delete' THEN after.amenities END,
         CASE WHEN op <> 'delete' THEN after.title END, CASE WHEN op <> 'delete' THEN after.text END,
         version, op = 'delete', sent_at, op = 'delete', event_id
  FROM ev
)
SELECT listing_id, host_id, city, price, amenities, title, text, version, deleted, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY version DESC, is_delete DESC, ev_id DESC) AS rn FROM cand
) WHERE rn = 1"""

BUILD_SEARCH_INDEX_SQL = """
WITH docs AS (
  SELECT listing_id, regexp_extract_all(lower(concat_ws(' ', title, text)), '[\\p{L}\\p{Nd}]+') AS toks
  FROM listings WHERE NOT deleted
)
SELECT term, listing_id, CAST(count(*) AS INTEGER) AS tf, CAST(any_value(len(toks)) AS INTEGER) AS doc_len
FROM (SELECT listing_id, toks, unnest(toks) AS term FROM docs) GROUP BY term, listing_id"""

LISTING_DOCUMENTS_SQL = """
WITH p AS (
  SELECT listing_id, list(object_key ORDER BY created_at, photo_id) AS keys
  FROM (SELECT DISTINCT * FROM photos) GROUP BY listing_id
)
SELECT l.listing_id, l.host_id, l.city, l.price, l.amenities, l.title, l.text,
       coalesce(p.keys, []) AS photo_keys, CAST(len(coalesce(p.keys, [])) AS INTEGER) AS photo_count,
       p.keys[1] AS cover_key
FROM listings l LEFT JOIN p USING (listing_id) WHERE NOT l.deleted"""

REQUIRE_LISTING_FIELDS_SQL = """
WITH e AS (
  SELECT event_id, any_value(listing_id) AS listing_id, any_value(after) AS after FROM changes
  WHERE lower(op) = 'upsert' GROUP BY event_id
), m AS (
  SELECT event_id, listing_id, list_filter([
    CASE WHEN after.title IS NULL OR NOT regexp_matches(after.title, '[^\\s\\p{Z}]') THEN 'title' END,
    CASE WHEN after.city IS NULL OR NOT regexp_matches(after.city, '[^\\s\\p{Z}]') THEN 'city' END,
    CASE WHEN after.text IS NULL OR NOT regexp_matches(after.text, '[^\\s\\p{Z}]') THEN 'text' END,
    CASE WHEN after.price IS NULL THEN 'price' END], lambda x: x IS NOT NULL) AS missing_fields
  FROM e
)
SELECT event_id, listing_id, missing_fields, len(missing_fields) = 0 AS valid FROM m"""

STREAM_DEDUPE_CHANGES_SQL = """
SELECT event_id, arg_min(listing_id, (received_at, attempt)) AS listing_id, arg_min(version, (received_at, attempt)) AS version,
       lower(arg_min(op, (received_at, attempt))) AS op, min(received_at) AS received_at
FROM changes GROUP BY event_id"""

BOOKING_REVENUE_BY_CITY_SQL = """
SELECT lower(regexp_replace(l.city, '^\\s+|\\s+$', '', 'g')) AS city, CAST(date_trunc('month', b.check_in) AS DATE) AS month,
       count(*) AS bookings, CAST(sum(b.total) AS DECIMAL(22, 2)) AS revenue
FROM (SELECT DISTINCT booking_id, listing_id, check_in, total, lower(trim(status)) AS status FROM bookings) b
LEFT JOIN (SELECT listing_id, any_value(city) AS city FROM listings GROUP BY 1) l USING (listing_id)
WHERE b.status = 'confirmed' GROUP BY 1, 2"""

DOUBLE_BOOKINGS_SQL = """
WITH b AS (
  SELECT DISTINCT booking_id, listing_id, check_in, check_out, created_at FROM bookings
  WHERE lower(trim(status)) = 'confirmed' AND check_out > check_in
), clash AS (
  SELECT b.booking_id, b.listing_id, e.booking_id AS earlier, e.created_at AS earlier_at,
         unnest(range(greatest(b.check_in, e.check_in), least(b.check_out, e.check_out), INTERVAL 1 DAY)) AS night
  FROM b JOIN b e ON b.listing_id = e.listing_id AND (e.created_at, e.booking_id) < (b.created_at, b.booking_id)
                 AND e.check_in < b.check_out AND b.check_in < e.check_out
)
SELECT booking_id, listing_id, arg_min(earlier, (earlier_at, earlier)) AS first_booking_id,
       CAST(count(DISTINCT night) AS INTEGER) AS clash_nights
FROM clash GROUP BY booking_id, listing_id"""

FACETED_SEARCH_SQL = f"""
WITH listings AS (
  SELECT * FROM listings l
  WHERE NOT deleted AND price BETWEEN 50 AND 200
    AND list_contains(list_transform(amenities, lambda a: lower(regexp_replace(a, '^\\s+|\\s+$', '', 'g'))), 'wifi')
    AND len(list_intersect(regexp_extract_all(lower(concat_ws(' ', title, text)), '[\\p{{L}}\\p{{Nd}}]+'), ['quiet', 'harbour', 'view'])) > 0
    AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.listing_id = l.listing_id AND lower(trim(b.status)) = 'confirmed'
                    AND b.check_out > b.check_in AND b.check_in < DATE '2026-02-14' AND b.check_out > DATE '2026-02-10')
)
SELECT * FROM ({FACET_COUNTS_SQL})"""
