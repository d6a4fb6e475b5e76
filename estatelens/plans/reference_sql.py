"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a self-contained ``SELECT`` over views named after the
collections (``house_detail``, ``estate_detail``, ``estate_trend``).  They are
a second, independent statement of the queries' semantics, written without
any of the Spark code, and the tests compare the two row for row.  Shared
steps are written once as ``WITH`` clauses and spliced into the queries.
"""

from __future__ import annotations

# Distinct documents with the crawl time and price typed the same strict way
# as the Spark parsers: exact text layout or a {"$date": "...Z"} instant.
TYPED_OBSERVATIONS = r"""
docs AS (SELECT DISTINCT * FROM house_detail),
typed AS (
  SELECT d.*,
    coalesce(
      CASE WHEN regexp_full_match(gmtCreated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(gmtCreated, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN starts_with(gmtCreated, '{') AND json_valid(gmtCreated)
                AND regexp_full_match(json_extract_string(gmtCreated, '$."$date"'),
                                      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
           THEN try_cast(replace(replace(json_extract_string(gmtCreated, '$."$date"'), 'T', ' '), 'Z', '')
                         AS TIMESTAMP) END
    ) AS time,
    CASE WHEN regexp_full_match(regexp_replace(price, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g'),
                                '[+-]?(\d+(\.\d*)?|\.\d+)')
         THEN try_cast(regexp_replace(price, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS DECIMAL(18,4))
    END AS price_dec,
    regexp_replace(regexp_replace(area, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g'), '(平米|平)$', '') AS area_num
  FROM docs d
),
areas AS (
  SELECT t.*,
    CASE WHEN area IS NULL THEN CAST(0 AS DECIMAL(18,4))
         WHEN regexp_full_match(area_num, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN try_cast(area_num AS DECIMAL(18,4))
    END AS area_m2,
    (area IS NULL OR regexp_full_match(area_num, '[+-]?(\d+(\.\d*)?|\.\d+)')) AS area_ok
  FROM typed t
),
valid AS (SELECT * FROM areas WHERE time IS NOT NULL AND price_dec IS NOT NULL)
"""

# Current listings at 2024-06-01 00:00:00: titled, within 72 hours either side,
# newest per link, lowest _id on a tie.
CURRENT_ROWS = r"""
recent AS (
  SELECT * FROM valid
  WHERE title IS NOT NULL
    AND time > TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 72 HOUR
    AND time < TIMESTAMP '2024-06-01 00:00:00' + INTERVAL 72 HOUR
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY time DESC, _id ASC) AS rn FROM recent
  ) WHERE rn = 1
)
"""

UNIT_PRICE = (
    "CASE WHEN sum(CASE WHEN area_ok THEN area_m2 END) <> 0 THEN "
    "CAST(sum(CASE WHEN area_ok THEN price_dec END) AS DOUBLE) * 10000.0 / "
    "CAST(sum(CASE WHEN area_ok THEN area_m2 END) AS DOUBLE) END"
)

NORMALIZE_LISTINGS_SQL = f"""
WITH {TYPED_OBSERVATIONS}
SELECT _id, title, link, estateExtId, estateName, time, price_dec AS price, city, houseType, area, floor
FROM valid
"""

LISTING_REJECTS_SQL = f"""
WITH {TYPED_OBSERVATIONS},
r AS (
  SELECT _id, title,
    CASE WHEN price IS NULL THEN 'missing_price'
         WHEN price_dec IS NULL THEN 'bad_price'
         WHEN gmtCreated IS NULL THEN 'missing_time'
         WHEN time IS NULL THEN 'bad_time' END AS reason,
    price, gmtCreated
  FROM typed
)
SELECT _id, title, reason,
  CASE reason WHEN 'bad_price' THEN price WHEN 'bad_time' THEN gmtCreated END AS value
FROM r WHERE reason IS NOT NULL
"""

NORMALIZE_CRAWL_TIMES_SQL = rf"""
WITH {TYPED_OBSERVATIONS}
SELECT _id, gmtCreated, time,
  CASE WHEN gmtCreated IS NULL THEN 'missing'
       WHEN time IS NULL THEN 'bad'
       WHEN regexp_full_match(gmtCreated, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') THEN 'text'
       ELSE 'native' END AS form
FROM typed
"""

NORMALIZE_AREAS_SQL = f"""
WITH {TYPED_OBSERVATIONS}
SELECT _id, area, area_m2, area_ok FROM areas
"""

NORMALIZE_ESTATES_SQL = """
SELECT name, district, address, estateExtId, houseLink AS link FROM estate_detail
"""

EXPORT_LISTINGS_SQL = f"""
WITH {TYPED_OBSERVATIONS}
SELECT title, link, CAST(NULL AS VARCHAR) AS estateId, estateExtId, estateName,
  strftime(time, '%Y-%m-%d %H:%M:%S') AS gmtCreated,
  CAST(CAST(price_dec AS DOUBLE) AS VARCHAR) AS price, city, houseType, area, floor
FROM valid
"""

PRICE_OBSERVATIONS_SQL = f"""
WITH {TYPED_OBSERVATIONS}
SELECT _id, link, title, time, price FROM typed
"""

CURRENT_LISTINGS_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS}
SELECT title, link, CAST(NULL AS VARCHAR) AS estateId, estateExtId, estateName,
  strftime(time, '%Y-%m-%d %H:%M:%S') AS gmtCreated,
  CAST(CAST(price_dec AS DOUBLE) AS VARCHAR) AS price, city, houseType, area, floor
FROM cur
"""

COUNT_RECENT_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS}
SELECT count(DISTINCT _id) AS n FROM recent
"""

LATEST_OBSERVATION_PER_LISTING_SQL = f"""
WITH {TYPED_OBSERVATIONS}
SELECT _id, title, link, estateExtId, estateName, time, price_dec AS price, city, houseType, area, floor
FROM (SELECT *, row_number() OVER (PARTITION BY link ORDER BY time DESC, _id) AS rn FROM valid)
WHERE rn = 1
"""

_ESTATE_NEWEST = """
newest AS (
  SELECT estateName, estateExtId, strftime(time, '%Y-%m-%d') AS date FROM (
    SELECT *, row_number() OVER (PARTITION BY estateName ORDER BY time DESC, link ASC NULLS FIRST) AS rn FROM cur
  ) WHERE rn = 1
)
"""

ESTATE_UNIT_PRICE_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS}, {_ESTATE_NEWEST},
agg AS (SELECT estateName, {UNIT_PRICE} AS price FROM cur GROUP BY estateName)
SELECT a.estateName, n.estateExtId, n.date, a.price
FROM agg a JOIN newest n ON a.estateName IS NOT DISTINCT FROM n.estateName
"""

ESTATE_DAILY_SUMMARY_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS}, {_ESTATE_NEWEST},
agg AS (
  SELECT estateName, {UNIT_PRICE} AS price, count(*) AS homes, count(*) FILTER (WHERE area_ok) AS area_homes
  FROM cur GROUP BY estateName
)
SELECT a.estateName, n.estateExtId, n.date, a.price,
  CAST(round(CAST(a.price AS DECIMAL(38,6)), 0) AS BIGINT) AS price_yuan, a.homes, a.area_homes
FROM agg a JOIN newest n ON a.estateName IS NOT DISTINCT FROM n.estateName
"""

CITY_UNIT_PRICE_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS}
SELECT city, count(*) AS listings, {UNIT_PRICE} AS price FROM cur GROUP BY city
"""

UNIT_PRICE_BY_HOUSE_TYPE_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS}
SELECT city, houseType, count(*) AS listings, {UNIT_PRICE} AS price FROM cur GROUP BY city, houseType
"""

HOUSE_TYPE_MIX_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS},
c AS (SELECT estateName, houseType, count(*) AS listings FROM cur GROUP BY estateName, houseType)
SELECT estateName, houseType, listings,
  CAST(listings AS DOUBLE) / sum(listings) OVER (PARTITION BY estateName) AS share
FROM c
"""

ESTATE_PRICE_RANKING_BY_CITY_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS},
city_of AS (
  SELECT estateName, city FROM (
    SELECT *, row_number() OVER (PARTITION BY estateName ORDER BY time DESC, link ASC NULLS FIRST) AS rn FROM cur
  ) WHERE rn = 1
),
p AS (SELECT estateName, {UNIT_PRICE} AS price FROM cur GROUP BY estateName),
r AS (
  SELECT c.city, p.estateName, p.price,
    row_number() OVER (PARTITION BY c.city ORDER BY p.price DESC, p.estateName ASC) AS rank
  FROM p JOIN city_of c ON p.estateName IS NOT DISTINCT FROM c.estateName
  WHERE p.price IS NOT NULL
)
SELECT city, CAST(rank AS INTEGER) AS rank, estateName, price FROM r WHERE rank <= 10
"""

UNIT_PRICE_QUANTILES_BY_CITY_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS},
u AS (
  SELECT city, CAST(price_dec AS DOUBLE) * 10000.0 / CAST(area_m2 AS DOUBLE) AS u FROM cur WHERE area_m2 > 0
),
s AS (SELECT city, list_sort(list(u)) AS a FROM u GROUP BY city)
SELECT city, CAST(len(a) AS BIGINT) AS n, a[1] AS min_u,
  a[greatest(1, CAST(ceil(0.25 * len(a)) AS INTEGER))] AS p25,
  a[greatest(1, CAST(ceil(0.5 * len(a)) AS INTEGER))] AS p50,
  a[greatest(1, CAST(ceil(0.75 * len(a)) AS INTEGER))] AS p75,
  a[len(a)] AS max_u
FROM s
"""

MOST_CRAWLED_LISTINGS_SQL = """
WITH docs AS (SELECT DISTINCT * FROM house_detail),
c AS (
  SELECT link, count(*) AS crawls, arg_max_null(estateName, _id) AS estateName
  FROM docs WHERE link IS NOT NULL GROUP BY link
)
SELECT CAST(rank AS INTEGER) AS rank, link, crawls, estateName FROM (
  SELECT *, row_number() OVER (ORDER BY crawls DESC, link ASC) AS rank FROM c
) WHERE rank <= 100
"""

DUPLICATE_CRAWLS_SQL = """
WITH docs AS (SELECT DISTINCT * FROM house_detail)
SELECT link, gmtCreated, count(*) AS copies, min(_id) AS keep_id
FROM docs GROUP BY link, gmtCreated, price, title, area, estateName
HAVING count(*) >= 2
"""

DEDUPE_OBSERVATIONS_SQL = """
WITH docs AS (SELECT DISTINCT * FROM house_detail)
SELECT _id, title, link, estateExtId, estateName, gmtCreated, price, city, houseType, area, floor FROM (
  SELECT *, row_number() OVER (
    PARTITION BY link, gmtCreated, price, title, area, estateName ORDER BY _id) AS rn
  FROM docs
) WHERE rn = 1
"""

ORPHAN_LISTINGS_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS}
SELECT link, estateExtId, estateName FROM cur
WHERE estateExtId IS NULL OR estateExtId NOT IN (SELECT estateExtId FROM estate_detail)
"""

ESTATE_NAME_COLLISIONS_SQL = """
SELECT estateName, count(DISTINCT estateExtId) AS estates, count(DISTINCT city) AS cities,
  list_sort(list(DISTINCT estateExtId)) AS ext_ids
FROM house_detail
WHERE estateName IS NOT NULL AND estateExtId IS NOT NULL
GROUP BY estateName HAVING count(DISTINCT estateExtId) >= 2
"""

CRAWL_COVERAGE_DAILY_SQL = f"""
WITH {TYPED_OBSERVATIONS}
SELECT city, CAST(time AS DATE) AS day, count(*) AS rows, count(DISTINCT link) AS listings,
  count(*) FILTER (WHERE price_dec IS NOT NULL) AS valid,
  CAST(count(*) - count(*) FILTER (WHERE price_dec IS NOT NULL) AS DOUBLE) / count(*) AS reject_rate
FROM typed WHERE time IS NOT NULL
GROUP BY city, CAST(time AS DATE)
"""

REJECT_SUMMARY_DAILY_SQL = f"""
WITH r AS ({LISTING_REJECTS_SQL})
SELECT CAST(to_timestamp(('0x' || substr(_id, 1, 8))::BIGINT) AT TIME ZONE 'UTC' AS DATE) AS day,
  reason, count(*) AS n
FROM r GROUP BY 1, 2
"""

ESTATE_CRAWL_FRESHNESS_SQL = f"""
WITH {TYPED_OBSERVATIONS}
SELECT estateName, max(time) AS last_crawl,
  CAST(epoch_us(TIMESTAMP '2024-06-01 00:00:00') - epoch_us(max(time)) AS DOUBLE) / 3.6e9 AS hours_since,
  count(DISTINCT link) FILTER (
    WHERE time > TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 72 HOUR AND time < TIMESTAMP '2024-06-01 00:00:00'
  ) AS listings
FROM valid GROUP BY estateName
"""

NEW_LISTINGS_SQL = f"""
WITH {TYPED_OBSERVATIONS},
f AS (
  SELECT *, row_number() OVER (PARTITION BY link ORDER BY time ASC, _id ASC) AS rn FROM valid WHERE link IS NOT NULL
)
SELECT link, estateName, time AS first_seen, price_dec AS first_price FROM f
WHERE rn = 1
  AND time > TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 72 HOUR
  AND time < TIMESTAMP '2024-06-01 00:00:00' + INTERVAL 72 HOUR
"""

DELISTED_LISTINGS_SQL = f"""
WITH {TYPED_OBSERVATIONS},
l AS (
  SELECT *, row_number() OVER (PARTITION BY link ORDER BY time DESC, _id ASC) AS rn FROM valid WHERE link IS NOT NULL
)
SELECT link, estateName, time AS last_seen, price_dec AS last_price FROM l
WHERE rn = 1 AND time <= TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 72 HOUR
"""

# Listing change points: order by (time nulls first, _id); keep a priced row
# when no earlier priced row exists, the previous priced price is 0, or differs.
CHANGE_POINTS = r"""
pts AS (
  SELECT *,
    last_value(price_dec IGNORE NULLS) OVER (
      PARTITION BY link ORDER BY time ASC NULLS FIRST, _id ASC
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_price
  FROM typed
),
kept AS (
  SELECT * FROM pts
  WHERE price_dec IS NOT NULL AND (prev_price IS NULL OR prev_price = 0 OR price_dec <> prev_price)
)
"""

PRICE_CHANGE_POINTS_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CHANGE_POINTS}
SELECT link, _id, time, price AS price_text, price_dec AS price, prev_price FROM kept
"""

PRICE_CHANGE_COUNTS_BY_ESTATE_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CHANGE_POINTS}
SELECT estateName, CAST(date_trunc('month', time) AS DATE) AS month,
  count(*) FILTER (WHERE price_dec < prev_price) AS cuts,
  count(*) FILTER (WHERE price_dec > prev_price) AS raises
FROM kept WHERE time IS NOT NULL AND prev_price IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE price_dec <> prev_price) > 0
"""

PRICE_CUT_LISTINGS_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS},
first AS (
  SELECT link, price_dec AS first_price FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY time ASC NULLS FIRST, _id ASC) AS rn
    FROM typed WHERE price_dec IS NOT NULL
  ) WHERE rn = 1
)
SELECT c.link, c.estateName, f.first_price, c.price_dec AS current_price,
  CAST(f.first_price - c.price_dec AS DOUBLE) / CAST(f.first_price AS DOUBLE) * 100.0 AS cut_pct
FROM cur c JOIN first f ON c.link = f.link
WHERE c.price_dec < f.first_price
"""

UNNEST_ESTATE_TRENDS_SQL = """
SELECT _id, estateName, estateExtId, CAST(pos AS INTEGER) AS pos, p.date AS date, p.price AS price FROM (
  SELECT _id, estateName, estateExtId, unnest(trends) AS p, generate_subscripts(trends, 1) - 1 AS pos
  FROM estate_trend WHERE len(trends) > 0
)
UNION ALL
SELECT _id, estateName, estateExtId, NULL, NULL, NULL FROM estate_trend WHERE trends IS NULL OR len(trends) = 0
"""

ESTATE_TREND_CHANGES_SQL = r"""
WITH pts AS (
  SELECT _id, estateName, p.date AS date, p.price AS price, pos FROM (
    SELECT _id, estateName, unnest(trends) AS p, generate_subscripts(trends, 1) AS pos FROM estate_trend
  )
  WHERE p.price IS NOT NULL AND regexp_full_match(p.date, '\d{4}-\d{2}-\d{2}')
    AND try_strptime(p.date, '%Y-%m-%d') IS NOT NULL
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id, date ORDER BY pos) AS rn FROM pts) WHERE rn = 1
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY date DESC) AS k FROM firsts
)
SELECT a._id, a.estateName, a.date AS last_date, a.price AS last_price, b.date AS prev_date, b.price AS prev_price,
  (a.price - b.price) / nullif(b.price, 0) * 100.0 AS change_pct
FROM ordered a JOIN ordered b ON a._id = b._id AND a.k = 1 AND b.k = 2
"""

ESTATE_FOR_UNTAGGED_LISTINGS_SQL = r"""
WITH names AS (
  SELECT DISTINCT regexp_replace(estateName, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS name
  FROM house_detail WHERE estateName IS NOT NULL
),
docs AS (SELECT DISTINCT _id, link, title FROM house_detail WHERE estateName IS NULL AND title IS NOT NULL),
m AS (
  SELECT d._id, arg_max(n.name, length(n.name)) AS matched
  FROM docs d JOIN names n
    ON n.name <> '' AND starts_with(regexp_replace(d.title, '^[\s\x{3000}]+', ''), n.name)
  GROUP BY d._id
)
SELECT d._id, d.link, d.title, m.matched FROM docs d LEFT JOIN m ON d._id = m._id
"""

LISTING_MARKET_SPANS_SQL = rf"""
WITH {TYPED_OBSERVATIONS},
o AS (
  SELECT *, CASE WHEN lag(time) OVER (PARTITION BY link ORDER BY time, _id) IS NULL
                   OR time > lag(time) OVER (PARTITION BY link ORDER BY time, _id) + INTERVAL 72 HOUR
              THEN 1 ELSE 0 END AS start
  FROM valid WHERE link IS NOT NULL
),
s AS (SELECT *, sum(start) OVER (PARTITION BY link ORDER BY time, _id ROWS UNBOUNDED PRECEDING) AS span_no FROM o)
SELECT link, CAST(span_no AS INTEGER) AS span_no, min(time) AS start_time, max(time) AS end_time,
  count(*) AS crawls,
  arg_min(price_dec, (epoch_us(time), _id)) AS start_price,
  arg_min(price_dec, (-epoch_us(time), _id)) AS end_price
FROM s GROUP BY link, span_no
"""

LISTING_PRICE_TRENDS_SQL = rf"""
WITH {TYPED_OBSERVATIONS}, {CHANGE_POINTS},
firsts AS (
  SELECT link, title FROM (
    SELECT link, title, row_number() OVER (PARTITION BY link ORDER BY time ASC NULLS FIRST, _id) AS rn FROM typed
  ) WHERE rn = 1
),
agg AS (
  SELECT link, list({{'date': time, 'price': price}} ORDER BY time ASC NULLS FIRST, _id) AS trend, count(*) AS n
  FROM kept GROUP BY link
)
SELECT f.title, f.link AS houseLink, CAST(coalesce(a.n, 0) AS INTEGER) AS trendSize,
  coalesce(a.trend, []) AS trend
FROM firsts f LEFT JOIN agg a ON f.link IS NOT DISTINCT FROM a.link
"""

CURRENT_LISTINGS_ESTATE_RELATIVE_SQL = f"""
WITH {TYPED_OBSERVATIONS},
titled AS (SELECT * FROM valid WHERE title IS NOT NULL),
lasts AS (SELECT estateName, max(time) AS last FROM titled GROUP BY estateName),
kept AS (
  SELECT t.* FROM titled t JOIN lasts l ON t.estateName IS NOT DISTINCT FROM l.estateName
  WHERE t.time > l.last - INTERVAL 72 HOUR AND t.time <= l.last
),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY link ORDER BY time DESC, _id) AS rn FROM kept) WHERE rn = 1
)
SELECT title, link, CAST(NULL AS VARCHAR) AS estateId, estateExtId, estateName,
  strftime(time, '%Y-%m-%d %H:%M:%S') AS gmtCreated,
  CAST(CAST(price_dec AS DOUBLE) AS VARCHAR) AS price, city, houseType, area, floor
FROM cur
"""

ESTATE_UNIT_PRICE_BY_DISTRICT_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS},
d AS (SELECT estateExtId, min(district) AS district FROM estate_detail GROUP BY estateExtId)
SELECT c.city, d.district, count(*) AS listings, {UNIT_PRICE} AS price
FROM cur c LEFT JOIN d ON c.estateExtId = d.estateExtId
GROUP BY c.city, d.district
"""

PRICE_OUTLIERS_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS},
u AS (SELECT link, estateName, CAST(price_dec AS DOUBLE) * 10000.0 / CAST(area_m2 AS DOUBLE) AS u FROM cur WHERE area_m2 > 0),
s AS (SELECT estateName, list_sort(list(u)) AS a FROM u GROUP BY estateName HAVING count(*) >= 5),
m AS (SELECT estateName, a, a[CAST(ceil(len(a) / 2.0) AS INTEGER)] AS med FROM s),
mad AS (
  SELECT estateName, med,
    list_sort(list_transform(a, lambda x: abs(x - med)))[CAST(ceil(len(a) / 2.0) AS INTEGER)] AS mad
  FROM m
)
SELECT u.link, u.estateName, u.u, mad.med AS median_u, (u.u - mad.med) / mad.mad AS score
FROM u JOIN mad ON u.estateName IS NOT DISTINCT FROM mad.estateName
WHERE mad.mad > 0 AND abs(u.u - mad.med) > 3 * mad.mad
"""

RELISTED_LISTINGS_SQL = f"""
WITH spans AS ({LISTING_MARKET_SPANS_SQL}),
g AS (
  SELECT link, span_no,
    CAST(epoch_us(start_time) - epoch_us(lag(end_time) OVER (PARTITION BY link ORDER BY span_no)) AS DOUBLE) / 3.6e9 AS gap
  FROM spans
)
SELECT link, CAST(count(*) AS INTEGER) AS spans, max(gap) AS longest_gap_hours FROM g GROUP BY link HAVING count(*) >= 2
"""

DAYS_ON_MARKET_BY_ESTATE_SQL = f"""
WITH {TYPED_OBSERVATIONS},
per_link AS (
  SELECT link,
    arg_min_null(estateName, (-epoch_us(time), _id)) AS estateName,
    CAST(epoch_us(max(time)) - epoch_us(min(time)) AS DOUBLE) / 86400e6 AS days
  FROM valid WHERE link IS NOT NULL GROUP BY link
),
s AS (SELECT estateName, count(*) AS listings, avg(days) AS mean_days, max(days) AS max_days,
             list_sort(list(days)) AS a FROM per_link GROUP BY estateName)
SELECT estateName, listings, mean_days, a[CAST(ceil(len(a) / 2.0) AS INTEGER)] AS median_days, max_days FROM s
"""

ACTIVE_INVENTORY_DAILY_SQL = f"""
WITH spans AS ({LISTING_MARKET_SPANS_SQL}),
{TYPED_OBSERVATIONS},
city_of AS (SELECT link, arg_min_null(city, (-epoch_us(time), _id)) AS city FROM valid WHERE link IS NOT NULL GROUP BY link),
days AS (
  SELECT s.link, unnest(generate_series(greatest(CAST(start_time AS DATE), DATE '2024-03-01'),
                                        least(CAST(end_time AS DATE), DATE '2024-05-31'), INTERVAL 1 DAY)) AS day
  FROM spans s
)
SELECT c.city, CAST(d.day AS DATE) AS day, count(DISTINCT d.link) AS listings
FROM days d JOIN city_of c ON d.link = c.link
GROUP BY 1, 2
"""

LARGEST_PRICE_CUTS_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS},
first AS (
  SELECT link, price_dec AS first_price FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY time ASC NULLS FIRST, _id ASC) AS rn
    FROM typed WHERE price_dec IS NOT NULL
  ) WHERE rn = 1
),
cuts AS (
  SELECT c.city, c.link,
    CAST(f.first_price - c.price_dec AS DOUBLE) / CAST(f.first_price AS DOUBLE) * 100.0 AS cut_pct
  FROM cur c JOIN first f ON c.link = f.link WHERE c.price_dec < f.first_price
)
SELECT city, CAST(rank AS INTEGER) AS rank, link, cut_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY cut_pct DESC, link ASC) AS rank FROM cuts
) WHERE rank <= 10
"""

TITLE_CHANGES_SQL = f"""
WITH {TYPED_OBSERVATIONS},
t AS (
  SELECT link, title, time, _id,
    last_value(title IGNORE NULLS) OVER (
      PARTITION BY link ORDER BY time ASC NULLS FIRST, _id ASC
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_title
  FROM typed
),
k AS (SELECT * FROM t WHERE title IS NOT NULL AND (prev_title IS NULL OR title <> prev_title))
SELECT link, CAST(count(*) - 1 AS INTEGER) AS changes, list(title ORDER BY time ASC NULLS FIRST, _id ASC) AS titles
FROM k GROUP BY link HAVING count(*) >= 2
"""

TITLE_TOKEN_UNIT_PRICE_SQL = rf"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS},
c AS (SELECT * FROM cur WHERE title IS NOT NULL),
tok AS (
  SELECT DISTINCT link, city, price_dec, area_m2, area_ok, t AS token
  FROM (SELECT *, unnest(regexp_split_to_array(lower(title), '[\s\x{{3000}}]+')) AS t FROM c)
  WHERE t <> ''
),
per AS (SELECT city, token, count(*) AS listings, {UNIT_PRICE} AS price FROM tok GROUP BY city, token HAVING count(*) >= 20),
cp AS (SELECT city, {UNIT_PRICE} AS cprice FROM c GROUP BY city)
SELECT p.city, p.token, p.listings, p.price, p.price / cp.cprice - 1 AS premium
FROM per p LEFT JOIN cp ON p.city IS NOT DISTINCT FROM cp.city
"""

ESTATE_TREND_TOP_MOVERS_SQL = f"""
WITH ch AS ({ESTATE_TREND_CHANGES_SQL}),
r AS (
  SELECT 'up' AS direction, _id, estateName, change_pct,
    row_number() OVER (ORDER BY change_pct DESC, _id) AS rank FROM ch WHERE change_pct > 0
  UNION ALL
  SELECT 'down', _id, estateName, change_pct,
    row_number() OVER (ORDER BY change_pct ASC, _id) FROM ch WHERE change_pct < 0
)
SELECT direction, CAST(rank AS INTEGER) AS rank, _id, estateName, change_pct FROM r WHERE rank <= 20
"""

ESTATE_HISTORY_COVERAGE_SQL = rf"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS},
listed AS (SELECT estateName, count(*) AS listings FROM cur GROUP BY estateName),
pts AS (
  SELECT _id, estateName, p.date AS date FROM (SELECT _id, estateName, unnest(trends) AS p FROM estate_trend)
  WHERE p.price IS NOT NULL AND regexp_full_match(p.date, '\d{{4}}-\d{{2}}-\d{{2}}')
    AND try_strptime(p.date, '%Y-%m-%d') IS NOT NULL
),
held AS (
  SELECT e.estateName, max(p.date) AS last_date, count(DISTINCT e._id) AS documents
  FROM estate_trend e LEFT JOIN pts p ON e._id = p._id GROUP BY e.estateName
)
SELECT l.estateName, l.listings, d.last_date, coalesce(d.documents, 0) AS documents,
  CAST(DATE '2024-06-01' - CAST(d.last_date AS DATE) AS INTEGER) AS days_behind
FROM listed l LEFT JOIN held d ON l.estateName IS NOT DISTINCT FROM d.estateName
"""

LOAD_TREND_HISTORY_SQL = """
SELECT _id, estateName, estateExtId, trends FROM estate_trend
"""

NEST_ESTATE_TRENDS_SQL = """
SELECT _id, estateName, estateExtId, coalesce(trends, []) AS trends FROM estate_trend
"""

NEW_TREND_POINTS_SQL = f"""
WITH pts AS ({ESTATE_UNIT_PRICE_SQL})
SELECT p.* FROM pts p
WHERE NOT EXISTS (
  SELECT 1 FROM estate_trend h
  WHERE h.estateName IS NOT DISTINCT FROM p.estateName AND list_contains(list_transform(h.trends, lambda x: x.date), p.date)
)
"""

# The stored history with the day's points merged: the lowest _id of a name
# takes its point unless that document already holds the date.
_MERGED_HISTORY = f"""
pts AS ({ESTATE_UNIT_PRICE_SQL}),
h AS (
  SELECT *, row_number() OVER (PARTITION BY estateName ORDER BY _id) AS k FROM estate_trend
),
merged AS (
  SELECT h._id, h.estateName, h.estateExtId,
    CASE WHEN h.k = 1 AND p.date IS NOT NULL
              AND NOT list_contains(list_transform(coalesce(h.trends, []), lambda x: x.date), p.date)
         THEN list_append(coalesce(h.trends, []), {{'date': p.date, 'price': p.price}})
         ELSE coalesce(h.trends, []) END AS trends
  FROM h LEFT JOIN pts p ON h.k = 1 AND h.estateName IS NOT DISTINCT FROM p.estateName
  UNION ALL
  SELECT NULL, p.estateName, p.estateExtId, [{{'date': p.date, 'price': p.price}}]
  FROM pts p WHERE NOT EXISTS (SELECT 1 FROM estate_trend h WHERE h.estateName IS NOT DISTINCT FROM p.estateName)
)
"""

ESTATE_TREND_REFRESH_SQL = f"""
WITH {_MERGED_HISTORY}
SELECT _id, estateName, estateExtId, trends FROM merged
"""

DAILY_REFRESH_SQL = ESTATE_TREND_REFRESH_SQL

MERGE_ESTATE_TRENDS_SQL = f"""
WITH {_MERGED_HISTORY}
SELECT 'stored' AS history, _id, estateName, estateExtId, trends FROM merged
UNION ALL
SELECT 'empty', NULL, estateName, estateExtId, [{{'date': date, 'price': price}}] FROM pts
"""

FULL_PRICE_HISTORY_SQL = f"""
WITH {TYPED_OBSERVATIONS}
SELECT link,
  arg_min_null(title, (time IS NOT NULL, coalesce(time, TIMESTAMP '1970-01-01'), _id)) AS title,
  CAST(count(*) AS INTEGER) AS n,
  list({{'time': time, '_id': _id, 'price': price}} ORDER BY time ASC NULLS FIRST, _id) AS points
FROM typed GROUP BY link
"""

TREND_HISTORY_AUDIT_SQL = r"""
WITH p AS (
  SELECT _id, estateName, i, t.date AS date, t.price AS price,
    lag(t.date) OVER (PARTITION BY _id ORDER BY i) AS prev_date
  FROM (SELECT _id, estateName, unnest(trends) AS t, generate_subscripts(trends, 1) AS i FROM estate_trend)
),
d AS (SELECT _id, date, count(*) AS c FROM p WHERE date IS NOT NULL GROUP BY _id, date),
per AS (
  SELECT e._id, e.estateName,
    (SELECT count(*) FROM p WHERE p._id = e._id AND p.price IS NULL) AS null_price,
    (SELECT count(*) FROM p WHERE p._id = e._id AND p.date IS NULL) AS null_date,
    (SELECT count(*) FROM p WHERE p._id = e._id AND p.date IS NOT NULL
       AND NOT (regexp_full_match(p.date, '\d{4}-\d{2}-\d{2}') AND try_strptime(p.date, '%Y-%m-%d') IS NOT NULL)) AS bad_date,
    (SELECT coalesce(sum(c), 0) FROM d WHERE d._id = e._id AND c > 1) AS repeated_date,
    (SELECT count(*) FROM p WHERE p._id = e._id AND p.date < p.prev_date) AS out_of_order,
    (SELECT count(*) FROM estate_trend o WHERE o.estateName = e.estateName) AS sharing,
    e.trends IS NULL AS null_trends,
    e.trends IS NOT NULL AND len(e.trends) = 0 AS empty_trends,
    e.estateExtId IS NULL AS missing_ext
  FROM estate_trend e
)
SELECT _id, estateName, 'null_trends' AS problem, CAST(NULL AS INTEGER) AS detail FROM per WHERE null_trends
UNION ALL SELECT _id, estateName, 'empty_trends', NULL FROM per WHERE empty_trends
UNION ALL SELECT _id, estateName, 'null_price', null_price FROM per WHERE null_price > 0
UNION ALL SELECT _id, estateName, 'null_date', null_date FROM per WHERE null_date > 0
UNION ALL SELECT _id, estateName, 'bad_date', bad_date FROM per WHERE bad_date > 0
UNION ALL SELECT _id, estateName, 'repeated_date', repeated_date FROM per WHERE repeated_date > 0
UNION ALL SELECT _id, estateName, 'out_of_order', out_of_order FROM per WHERE out_of_order > 0
UNION ALL SELECT _id, estateName, 'shared_name', sharing FROM per WHERE sharing > 1
UNION ALL SELECT _id, estateName, 'missing_ext_id', NULL FROM per WHERE missing_ext
"""

# Export lines typed with DuckDB's JSON functions: a string field as is, a
# numeric price as its text, the three crawl time encodings unwrapped.
INGEST_DETAIL_EXPORT_SQL = """
WITH l AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM detail_export),
d AS (SELECT * FROM l WHERE json_type(j) = 'OBJECT' AND json_type(j, '$._id."$oid"') = 'VARCHAR')
SELECT json_extract_string(j, '$._id."$oid"') AS _id,
  CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
  CASE WHEN json_type(j, '$.link') = 'VARCHAR' THEN json_extract_string(j, '$.link') END AS link,
  CASE WHEN json_type(j, '$.estateExtId') = 'VARCHAR' THEN json_extract_string(j, '$.estateExtId') END AS estateExtId,
  CASE WHEN json_type(j, '$.estateName') = 'VARCHAR' THEN json_extract_string(j, '$.estateName') END AS estateName,
  CASE WHEN json_type(j, '$.gmtCreated') = 'VARCHAR' THEN json_extract_string(j, '$.gmtCreated')
       WHEN json_type(j, '$.gmtCreated."$date"') = 'VARCHAR' THEN json_extract_string(j, '$.gmtCreated."$date"')
       WHEN json_type(j, '$.gmtCreated."$date"."$numberLong"') = 'VARCHAR'
         THEN strftime(make_timestamp(CAST(json_extract_string(j, '$.gmtCreated."$date"."$numberLong"') AS BIGINT) * 1000),
                       '%Y-%m-%d %H:%M:%S')
  END AS gmtCreated,
  CASE WHEN json_type(j, '$.price') = 'VARCHAR' THEN json_extract_string(j, '$.price')
       WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.price') AS VARCHAR)
  END AS price,
  CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN json_extract_string(j, '$.city') END AS city,
  CASE WHEN json_type(j, '$.houseType') = 'VARCHAR' THEN json_extract_string(j, '$.houseType') END AS houseType,
  CASE WHEN json_type(j, '$.area') = 'VARCHAR' THEN json_extract_string(j, '$.area') END AS area,
  CASE WHEN json_type(j, '$.floor') = 'VARCHAR' THEN json_extract_string(j, '$.floor') END AS floor,
  fileName, lineNo, receivedAt
FROM d
"""

DETAIL_EXPORT_STREAM_SQL = f"""
WITH i AS ({INGEST_DETAIL_EXPORT_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY receivedAt DESC, fileName DESC, lineNo DESC) AS rn FROM i
) WHERE rn = 1
"""

UPSERT_DETAIL_EXPORT_SQL = f"""
WITH inc AS ({DETAIL_EXPORT_STREAM_SQL}),
stored AS (SELECT DISTINCT * FROM house_detail)
SELECT _id, title, link, estateExtId, estateName, gmtCreated, price, city, houseType, area, floor FROM inc
UNION ALL
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc._id = s._id)
"""

CRAWL_VOLUME_STREAM_SQL = rf"""
WITH l AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM detail_export),
d AS (
  SELECT json_extract_string(j, '$._id."$oid"') AS _id,
    CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN json_extract_string(j, '$.city') END AS city,
    CASE WHEN json_type(j, '$.link') = 'VARCHAR' THEN json_extract_string(j, '$.link') END AS link,
    CASE WHEN json_type(j, '$.gmtCreated') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.gmtCreated'), '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
         THEN try_strptime(json_extract_string(j, '$.gmtCreated'), '%Y-%m-%d %H:%M:%S')
         WHEN json_type(j, '$.gmtCreated."$date"') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.gmtCreated."$date"'),
                                    '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?Z')
         THEN try_cast(replace(replace(json_extract_string(j, '$.gmtCreated."$date"'), 'T', ' '), 'Z', '') AS TIMESTAMP)
         WHEN json_type(j, '$.gmtCreated."$date"."$numberLong"') = 'VARCHAR'
         THEN make_timestamp(CAST(json_extract_string(j, '$.gmtCreated."$date"."$numberLong"') AS BIGINT) * 1000)
    END AS time,
    fileName, lineNo, receivedAt
  FROM l WHERE json_type(j) = 'OBJECT' AND json_type(j, '$._id."$oid"') = 'VARCHAR'
),
f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY receivedAt, fileName, lineNo) AS rn FROM d WHERE time IS NOT NULL
  ) WHERE rn = 1
)
SELECT city, date_trunc('hour', time) AS hour, count(*) AS n, count(DISTINCT link) AS listings
FROM f GROUP BY 1, 2
"""

PRICE_DROP_ALERTS_STREAM_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CHANGE_POINTS}
SELECT link, time, prev_price AS old_price, price_dec AS new_price,
  CAST(prev_price - price_dec AS DOUBLE) / CAST(prev_price AS DOUBLE) * 100.0 AS drop_pct
FROM kept WHERE price_dec < prev_price
"""

CURRENT_LISTINGS_STREAM_SQL = CURRENT_LISTINGS_SQL
LISTING_TRENDS_STREAM_SQL = LISTING_PRICE_TRENDS_SQL
ESTATE_UNIT_PRICE_STREAM_SQL = ESTATE_UNIT_PRICE_SQL
DELISTING_STREAM_SQL = DELISTED_LISTINGS_SQL

ROLLING_ESTATE_UNIT_PRICE_SQL = f"""
WITH {TYPED_OBSERVATIONS},
fan AS (
  SELECT v.*, CAST(g.d AS DATE) AS day
  FROM valid v JOIN generate_series(DATE '2024-03-01', DATE '2024-05-31', INTERVAL 1 DAY) g(d)
    ON CAST(v.time AS DATE) BETWEEN CAST(g.d AS DATE) - 6 AND CAST(g.d AS DATE)
  WHERE v.link IS NOT NULL
),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY estateName, day, link ORDER BY time DESC, _id) AS rn FROM fan
  ) WHERE rn = 1
)
SELECT estateName, day, count(*) AS listings, {UNIT_PRICE} AS price FROM newest GROUP BY estateName, day
"""

LISTING_TREND_TABLE_MERGE_SQL = (
    f"WITH merged_obs AS ({UPSERT_DETAIL_EXPORT_SQL}), "
    + LISTING_PRICE_TRENDS_SQL.replace("WITH ", "", 1).replace(
        "docs AS (SELECT DISTINCT * FROM house_detail)", "docs AS (SELECT DISTINCT * FROM merged_obs)"
    )
)

LISTING_TREND_BACKFILL_SQL = f"""
WITH {TYPED_OBSERVATIONS},
vis AS (
  SELECT t.*, CAST(g.d AS DATE) AS run_date
  FROM typed t JOIN generate_series(DATE '2024-03-02', DATE '2024-06-01', INTERVAL 1 DAY) g(d)
    ON ('0x' || substr(t._id, 1, 8))::BIGINT < epoch(CAST(g.d AS DATE))
),
pts AS (
  SELECT *,
    last_value(price_dec IGNORE NULLS) OVER (
      PARTITION BY run_date, link ORDER BY time ASC NULLS FIRST, _id ASC
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_price
  FROM vis
),
kept AS (
  SELECT * FROM pts WHERE price_dec IS NOT NULL AND (prev_price IS NULL OR prev_price = 0 OR price_dec <> prev_price)
),
firsts AS (
  SELECT run_date, link, title FROM (
    SELECT run_date, link, title,
      row_number() OVER (PARTITION BY run_date, link ORDER BY time ASC NULLS FIRST, _id) AS rn FROM vis
  ) WHERE rn = 1
),
agg AS (
  SELECT run_date, link, list({{'date': time, 'price': price}} ORDER BY time ASC NULLS FIRST, _id) AS trend, count(*) AS n
  FROM kept GROUP BY run_date, link
)
SELECT f.run_date, f.title, f.link AS houseLink, CAST(coalesce(a.n, 0) AS INTEGER) AS trendSize,
  coalesce(a.trend, []) AS trend
FROM firsts f LEFT JOIN agg a ON f.run_date = a.run_date AND f.link IS NOT DISTINCT FROM a.link
"""

ESTATE_TREND_BACKFILL_SQL = f"""
WITH {TYPED_OBSERVATIONS},
runs AS (SELECT CAST(d AS DATE) AS run FROM generate_series(DATE '2024-03-02', DATE '2024-06-01', INTERVAL 1 DAY) g(d)),
cand AS (
  SELECT v.*, r.run FROM valid v JOIN runs r
    ON v.title IS NOT NULL
   AND ('0x' || substr(v._id, 1, 8))::BIGINT < epoch(r.run)
   AND v.time > CAST(r.run AS TIMESTAMP) - INTERVAL 72 HOUR
   AND v.time < CAST(r.run AS TIMESTAMP) + INTERVAL 72 HOUR
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run, link ORDER BY time DESC, _id) AS rn FROM cand)
  WHERE rn = 1
),
newest AS (
  SELECT run, estateName, estateExtId, strftime(time, '%Y-%m-%d') AS date FROM (
    SELECT *, row_number() OVER (PARTITION BY run, estateName ORDER BY time DESC, link ASC NULLS FIRST) AS rn FROM cur
  ) WHERE rn = 1
),
agg AS (SELECT run, estateName, {UNIT_PRICE} AS price FROM cur GROUP BY run, estateName),
points AS (
  SELECT a.run, a.estateName, n.estateExtId, n.date, a.price
  FROM agg a JOIN newest n ON a.run = n.run AND a.estateName IS NOT DISTINCT FROM n.estateName
),
first_per_date AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY estateName, date ORDER BY run) AS rn FROM points)
  WHERE rn = 1
),
h AS (SELECT *, row_number() OVER (PARTITION BY estateName ORDER BY _id) AS k FROM estate_trend),
fresh AS (
  SELECT f.* FROM first_per_date f LEFT JOIN h t ON t.k = 1 AND f.estateName IS NOT DISTINCT FROM t.estateName
  WHERE t._id IS NULL OR NOT list_contains(list_transform(coalesce(t.trends, []), lambda x: x.date), f.date)
),
seq AS (
  SELECT estateName, list({{'date': date, 'price': price}} ORDER BY run) AS pts, arg_min_null(estateExtId, run) AS ext
  FROM fresh GROUP BY estateName
)
SELECT h._id, h.estateName, h.estateExtId,
  CASE WHEN h.k = 1 THEN list_concat(coalesce(h.trends, []), coalesce(s.pts, [])) ELSE coalesce(h.trends, []) END AS trends
FROM h LEFT JOIN seq s ON h.k = 1 AND h.estateName IS NOT DISTINCT FROM s.estateName
UNION ALL
SELECT NULL, s.estateName, s.ext, s.pts FROM seq s
WHERE NOT EXISTS (SELECT 1 FROM estate_trend e WHERE e.estateName IS NOT DISTINCT FROM s.estateName)
"""

DUPLICATE_HOMES_ACROSS_LINKS_SQL = rf"""
WITH {TYPED_OBSERVATIONS},
filled AS (
  SELECT link, {", ".join(f"first({e} ORDER BY time DESC, _id) FILTER ({e} IS NOT NULL) AS {c}" for c, e in {
      "city": "city", "estate": r"regexp_replace(estateName, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g')", "houseType": "houseType", "floor": "floor",
      "area_m2": "CASE WHEN area_m2 > 0 THEN CAST(area_m2 AS DECIMAL(18,2)) END", "title": "title", "price": "price_dec"}.items())}
  FROM valid WHERE link IS NOT NULL GROUP BY link
),
worded AS (
  SELECT *, list_sort(list_distinct(list_filter(regexp_split_to_array(lower(title), '[\s\x{{3000}}]+'), lambda t: t <> ''))) AS w FROM filled
  WHERE city IS NOT NULL AND estate IS NOT NULL AND houseType IS NOT NULL AND floor IS NOT NULL AND area_m2 IS NOT NULL
),
follows AS (
  SELECT *, CASE WHEN len(w) > 0 THEN w END AS words, lag(CASE WHEN len(w) > 0 THEN w END) OVER home AS before FROM worded
  WINDOW home AS (PARTITION BY city, estate, houseType, floor, area_m2 ORDER BY CASE WHEN len(w) > 0 THEN w END NULLS FIRST, link)
),
numbered AS (
  SELECT *, count(*) FILTER (2 * len(list_intersect(words, before)) < len(list_distinct(words || before))) OVER (
    PARTITION BY city, estate, houseType, floor, area_m2 ORDER BY words NULLS FIRST, link) AS number FROM follows
)
SELECT min(link) OVER same AS home, link, count(*) OVER same AS links, city, estate, houseType, floor, area_m2, title, price FROM numbered
WINDOW same AS (PARTITION BY city, estate, houseType, floor, area_m2, number) QUALIFY links > 1
"""

TIME_ON_MARKET_CURVE_SQL = f"""
WITH {TYPED_OBSERVATIONS},
l AS (
  SELECT arg_max(city_of, k) AS city, CAST(floor((epoch_us(max(time)) - epoch_us(min(time))) / 86400e6) AS INTEGER) AS day,
    max(time) <= TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 72 HOUR AS gone
  FROM (
    SELECT link, time, {{'city': city}} AS city_of, -row_number() OVER (PARTITION BY link ORDER BY time DESC, _id) AS k
    FROM valid WHERE link IS NOT NULL
  ) GROUP BY link
),
d AS (SELECT city, day, count(*) AS departed FROM l WHERE gone GROUP BY city, day),
r AS (
  SELECT d.city, d.day, d.departed, (SELECT count(*) FROM l WHERE l.city IS NOT DISTINCT FROM d.city AND l.day >= d.day) AS at_risk
  FROM d
)
SELECT a.city.city AS city, a.day, a.at_risk, a.departed, (
    SELECT product(1 - b.departed / b.at_risk) FROM r b WHERE b.city IS NOT DISTINCT FROM a.city AND b.day <= a.day
  ) AS still_listed
FROM r a
"""

FIRST_PRICE_VS_ESTATE_HISTORY_SQL = rf"""
WITH {TYPED_OBSERVATIONS},
f AS (
  SELECT *, CASE WHEN area_m2 <> 0 THEN CAST(price_dec AS DOUBLE) * 10000 / CAST(area_m2 AS DOUBLE) END AS unit_price
  FROM valid WHERE link IS NOT NULL QUALIFY row_number() OVER (PARTITION BY link ORDER BY time, _id) = 1
),
pts AS (
  SELECT _id, estateName, p.date AS date, p.price AS price, pos FROM (
    SELECT _id, estateName, unnest(trends) AS p, generate_subscripts(trends, 1) AS pos FROM estate_trend
  )
  WHERE p.price IS NOT NULL AND regexp_full_match(p.date, '\d{{4}}-\d{{2}}-\d{{2}}')
    AND try_strptime(p.date, '%Y-%m-%d') IS NOT NULL
),
j AS (
  SELECT f.link, f.estateName, f.time, f.unit_price, CAST(p.date AS DATE) AS level_date, p.price AS level
  FROM f LEFT JOIN pts p ON f.estateName = p.estateName AND CAST(p.date AS DATE) <= CAST(f.time AS DATE)
  QUALIFY row_number() OVER (PARTITION BY f.link ORDER BY p.date DESC NULLS LAST, p._id, p.pos) = 1
)
SELECT link, estateName, time AS first_seen, unit_price, level_date, level,
  (unit_price / nullif(level, 0) - 1) * 100 AS premium_pct
FROM j
"""

LATEST_OF_WEEK = """
latest AS (
  SELECT *, CAST(date_trunc('week', time) AS DATE) AS week FROM valid WHERE link IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY link, date_trunc('week', time) ORDER BY time DESC, _id) = 1
)
"""

MATCHED_PRICE_INDEX_SQL = f"""
WITH {TYPED_OBSERVATIONS.replace("price_dec IS NOT NULL)", "price_dec > 0)")}, {LATEST_OF_WEEK},
weeks AS (
  SELECT city, week, lag(week) OVER (PARTITION BY city ORDER BY week) AS before FROM (SELECT DISTINCT city, week FROM latest)
),
steps AS (
  SELECT w.city, w.week, count(b.link) AS matched, coalesce(avg(ln(a.price_dec::DOUBLE / b.price_dec::DOUBLE)), 0) AS step
  FROM weeks w JOIN latest a ON a.city IS NOT DISTINCT FROM w.city AND a.week = w.week
  LEFT JOIN latest b ON b.link = a.link AND b.city IS NOT DISTINCT FROM w.city AND b.week = w.before
  GROUP BY w.city, w.week
)
SELECT city, week, matched, 100 * exp(sum(step) OVER (PARTITION BY city ORDER BY week)) AS price_index FROM steps
"""

WEEKLY_MARKET_REPORT_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CHANGE_POINTS}, {LATEST_OF_WEEK},
life AS (SELECT link, min(week) AS first, max(week) AS last FROM latest GROUP BY link),
cuts AS (
  SELECT DISTINCT link, CAST(date_trunc('week', time) AS DATE) AS week FROM kept WHERE price_dec > 0 AND price_dec < prev_price
)
SELECT l.week, l.city, count(*) AS active, count(*) FILTER (WHERE f.first = l.week) AS appeared,
  count(*) FILTER (WHERE f.last = l.week) AS departed, count(c.link) AS cuts, {UNIT_PRICE} AS price
FROM latest l JOIN life f ON l.link = f.link LEFT JOIN cuts c ON c.link = l.link AND c.week = l.week
WHERE l.week BETWEEN DATE '2024-03-04' AND DATE '2024-05-20'
GROUP BY l.week, l.city
"""

LISTING_VERSIONS_SQL = rf"""
WITH {TYPED_OBSERVATIONS},
t AS (
  SELECT link, time, _id, price_dec AS price, CASE WHEN area IS NOT NULL THEN area_m2 END AS area_m2,
    nullif(regexp_replace(title, '^[\s\x{{3000}}]+|[\s\x{{3000}}]+$', '', 'g'), '') AS title,
    nullif(regexp_replace(estateName, '^[\s\x{{3000}}]+|[\s\x{{3000}}]+$', '', 'g'), '') AS estateName,
    nullif(regexp_replace(houseType, '^[\s\x{{3000}}]+|[\s\x{{3000}}]+$', '', 'g'), '') AS houseType,
    nullif(regexp_replace(floor, '^[\s\x{{3000}}]+|[\s\x{{3000}}]+$', '', 'g'), '') AS floor
  FROM valid WHERE link IS NOT NULL
),
s AS (
  SELECT link, time, _id, {{
    'title': last_value(title IGNORE NULLS) OVER w, 'estateName': last_value(estateName IGNORE NULLS) OVER w,
    'houseType': last_value(houseType IGNORE NULLS) OVER w, 'floor': last_value(floor IGNORE NULLS) OVER w,
    'area_m2': last_value(area_m2 IGNORE NULLS) OVER w, 'price': price
  }} AS state
  FROM t WINDOW w AS (PARTITION BY link ORDER BY time, _id ROWS UNBOUNDED PRECEDING)
),
v AS (
  SELECT * FROM s
  QUALIFY row_number() OVER (PARTITION BY link ORDER BY time, _id) = 1
    OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY link ORDER BY time, _id)
)
SELECT link, CAST(row_number() OVER w AS INTEGER) AS version, time AS valid_from, lead(time) OVER w AS valid_to,
  state.title, state.estateName, state.houseType, state.floor, state.area_m2, state.price
FROM v WINDOW w AS (PARTITION BY link ORDER BY time, _id)
"""

TREND_SNAPSHOT_PUBLISH_SQL = f"""
WITH snapshots AS ({LISTING_TREND_BACKFILL_SQL}),
new AS (SELECT * FROM snapshots WHERE run_date = DATE '2024-06-01'),
old AS (SELECT *, true AS there FROM snapshots WHERE run_date = DATE '2024-05-31')
SELECT n.houseLink, CASE WHEN o.there THEN 'changed' ELSE 'added' END AS change, n.title, n.trendSize, o.trendSize AS old_trendSize
FROM new n LEFT JOIN old o ON n.houseLink IS NOT DISTINCT FROM o.houseLink
WHERE o.there IS NULL OR n.title IS DISTINCT FROM o.title OR n.trendSize <> o.trendSize OR n.trend IS DISTINCT FROM o.trend
"""

TREND_HISTORY_BY_ESTATE_ID_SQL = r"""
WITH names AS (
  SELECT regexp_replace(name, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS name, min(estateExtId) AS id
  FROM estate_detail GROUP BY 1 HAVING count(DISTINCT estateExtId) = 1
),
docs AS (
  SELECT t._id, t.estateName, coalesce(t.estateExtId, n.id) AS id, trends
  FROM estate_trend t LEFT JOIN names n ON regexp_replace(t.estateName, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') = n.name
),
grouped AS (SELECT *, CASE WHEN id IS NULL THEN _id END AS own FROM docs),
points AS (
  SELECT id, own, _id, unnest(trends).date AS date, unnest(trends).price AS price, generate_subscripts(trends, 1) AS pos FROM grouped
),
kept AS (
  SELECT * FROM points
  WHERE price IS NOT NULL AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, own, date ORDER BY _id, pos) = 1
),
series AS (SELECT id, own, list({'date': date, 'price': price} ORDER BY date) AS trends FROM kept GROUP BY id, own),
firsts AS (SELECT * FROM grouped QUALIFY row_number() OVER (PARTITION BY id, own ORDER BY _id) = 1)
SELECT f._id, f.estateName, f.id AS estateExtId, coalesce(s.trends, []) AS trends
FROM firsts f LEFT JOIN series s ON f.id IS NOT DISTINCT FROM s.id AND f.own IS NOT DISTINCT FROM s.own
"""

INTEREST_BY_LISTING_VERSION_SQL = f"""
WITH versions AS ({LISTING_VERSIONS_SQL}),
weeks AS (SELECT DISTINCT * FROM listing_interest),
pairs AS (
  SELECT w.*, v.version, v.valid_from, v.price,
    epoch_us(least(coalesce(v.valid_to, TIMESTAMP '9999-01-01'), w.weekStart + INTERVAL 7 DAY)) - epoch_us(greatest(v.valid_from, w.weekStart)) AS valid
  FROM weeks w LEFT JOIN versions v
    ON v.link = w.link AND v.valid_from < w.weekStart + INTERVAL 7 DAY AND coalesce(v.valid_to, TIMESTAMP '9999-01-01') > w.weekStart
    AND v.valid_from IS DISTINCT FROM v.valid_to
),
shares AS (SELECT *, coalesce(valid / sum(valid) OVER (PARTITION BY link, weekStart), 1.0) AS share FROM pairs)
SELECT link, version, valid_from, price, sum(coalesce(views, 0) * share) AS views, sum(coalesce(saves, 0) * share) AS saves,
  sum(coalesce(viewings, 0) * share) AS viewings
FROM shares GROUP BY link, version, valid_from, price
"""

MARKET_CUBE_SQL = f"""
WITH {TYPED_OBSERVATIONS},
latest AS (
  SELECT *, CAST(date_trunc('month', time) AS DATE) AS month FROM valid WHERE link IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY link, date_trunc('month', time) ORDER BY time DESC, _id) = 1
),
d AS (SELECT estateExtId, min(district) AS district FROM estate_detail GROUP BY estateExtId),
homes AS (SELECT l.*, d.district FROM latest l LEFT JOIN d ON l.estateExtId = d.estateExtId)
SELECT concat_ws(',', CASE WHEN grouping(city) = 0 THEN 'city' END, CASE WHEN grouping(district) = 0 THEN 'district' END,
    CASE WHEN grouping(houseType) = 0 THEN 'houseType' END, CASE WHEN grouping(month) = 0 THEN 'month' END) AS level,
  city, district, houseType, month, count(DISTINCT link) AS listings, {UNIT_PRICE} AS price
FROM homes GROUP BY CUBE (city, district, houseType, month)
"""

# Current listings before and after the export is loaded, six hours into the run day.
_PUBLISHED = f"""
WITH {TYPED_OBSERVATIONS}, {CURRENT_ROWS.replace("2024-06-01 00:00:00", "2024-06-01 06:00:00")}
SELECT link, true AS there, price_dec, CAST(CAST(price_dec AS DOUBLE) AS VARCHAR) AS price,
  title, estateExtId, estateName, city, houseType, area, floor FROM cur
"""
_DIFFERING = ["area", "city", "estateExtId", "estateName", "floor", "houseType", "price", "title"]
EXPORT_DIFFERENCES_SQL = f"""
WITH merged_obs AS ({UPSERT_DETAIL_EXPORT_SQL}), before AS ({_PUBLISHED}),
after AS ({_PUBLISHED.replace("SELECT DISTINCT * FROM house_detail", "SELECT DISTINCT * FROM merged_obs")}),
pairs AS (
  SELECT coalesce(b.link, a.link) AS link, b.there AS old, a.there AS new, b.price_dec AS old_price, a.price_dec AS new_price,
    CASE WHEN b.there AND a.there THEN list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _DIFFERING)}],
      lambda x: x IS NOT NULL) ELSE [] END AS changed_columns
  FROM before b FULL JOIN after a ON a.link IS NOT DISTINCT FROM b.link
)
SELECT link, CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' ELSE 'changed' END AS change,
  changed_columns, old_price, new_price
FROM pairs WHERE old IS NULL OR new IS NULL OR len(changed_columns) > 0
"""

INTEREST_AFTER_CUTS_SQL = f"""
WITH cuts AS ({PRICE_DROP_ALERTS_STREAM_SQL}),
weeks AS (SELECT DISTINCT * FROM listing_interest)
SELECT c.link, c.time, c.new_price, c.drop_pct, b.views AS views_before, a.views AS views_after, b.saves AS saves_before, a.saves AS saves_after
FROM cuts c
LEFT JOIN weeks b ON b.link = c.link AND b.weekStart = CAST(date_trunc('week', c.time) AS DATE) - 7
LEFT JOIN weeks a ON a.link = c.link AND a.weekStart = CAST(date_trunc('week', c.time) AS DATE) + 7
WHERE c.link IS NOT NULL AND c.time IS NOT NULL
"""

PRICE_CUT_EFFECT_SQL = f"""
WITH {TYPED_OBSERVATIONS}, {CHANGE_POINTS}, {LATEST_OF_WEEK},
rates AS (SELECT DISTINCT link, weekStart, CASE WHEN views <> 0 THEN saves / views END AS rate FROM listing_interest),
cuts AS (
  SELECT DISTINCT link, CAST(date_trunc('week', time) AS DATE) AS week FROM kept WHERE price_dec > 0 AND price_dec < prev_price
),
part AS (
  SELECT l.link, l.week + 7 AS week, a.rate - b.rate AS change, l.city, l.houseType, l.price_dec AS price, l.area_m2
  FROM latest l JOIN rates b ON b.link = l.link AND b.weekStart = l.week
  JOIN rates a ON a.link = l.link AND a.weekStart = l.week + 14
  WHERE a.rate IS NOT NULL AND b.rate IS NOT NULL
),
uncut AS (SELECT * FROM part p WHERE NOT EXISTS (SELECT 1 FROM cuts c WHERE c.link = p.link AND abs(c.week - p.week) <= 7))
SELECT p.link, p.week, p.change, count(u.link) AS matches, p.change - avg(u.change) AS effect
FROM part p JOIN cuts c ON c.link = p.link AND c.week = p.week
LEFT JOIN uncut u ON u.week = p.week AND u.city = p.city AND u.houseType = p.houseType
  AND u.price > 0 AND u.area_m2 > 0 AND abs(u.price - p.price) * 10 <= p.price AND abs(u.area_m2 - p.area_m2) * 10 <= p.area_m2
GROUP BY p.link, p.week, p.change
"""

_MERGED_OBSERVATIONS = TYPED_OBSERVATIONS.replace("SELECT DISTINCT * FROM house_detail", "SELECT DISTINCT * FROM merged_obs")
LISTING_PROFILES_SQL = f"""
WITH merged_obs AS ({UPSERT_DETAIL_EXPORT_SQL}), {_MERGED_OBSERVATIONS}, {CHANGE_POINTS},
{CURRENT_ROWS.replace("2024-06-01 00:00:00", "2024-06-01 06:00:00")},
changes AS (
  SELECT link, arg_min(price_dec, (coalesce(time, TIMESTAMP '0001-01-01'), _id)) AS first_price, CAST(count(*) - 1 AS INTEGER) AS price_changes
  FROM kept GROUP BY link
),
seen AS (SELECT link, min(time) AS first_seen FROM valid GROUP BY link),
d AS (SELECT estateExtId, min(district) AS district FROM estate_detail GROUP BY estateExtId),
e AS (SELECT estateName, {UNIT_PRICE} AS estate_price FROM cur GROUP BY estateName),
i AS (SELECT link, sum(views) AS views, sum(saves) AS saves FROM (SELECT DISTINCT * FROM listing_interest) GROUP BY link)
SELECT c.link, c.title, c.estateName, c.city, d.district, c.houseType, c.price_dec AS price, h.first_price, h.price_changes, s.first_seen,
  e.estate_price, CAST(coalesce(i.views, 0) AS BIGINT) AS views, CAST(coalesce(i.saves, 0) AS BIGINT) AS saves
FROM cur c JOIN changes h ON h.link = c.link JOIN seen s ON s.link = c.link
LEFT JOIN d ON d.estateExtId = c.estateExtId LEFT JOIN e ON e.estateName IS NOT DISTINCT FROM c.estateName LEFT JOIN i ON i.link = c.link
"""
