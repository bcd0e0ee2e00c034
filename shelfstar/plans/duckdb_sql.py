"""DuckDB SQL stating what several queries return, over views of the landed tables
(``txn_lines``, ``product_lookup``, ``promo_lookup``, ``load_marks``).

The statements are written independently of the Spark plans (window functions and plain
joins instead of the distributed operators) and serve as checks of them. ``CHECKS`` maps a
query name to its statement.
"""

from __future__ import annotations

# Cleaned transaction lines with their batch, before the newest-batch rule.
_TYPED_LINES = r"""
stats AS (
    SELECT sum(TRY_CAST(trim(dollar_sales) AS DECIMAL(12,2))) AS s_sum,
           count(TRY_CAST(trim(dollar_sales) AS DECIMAL(12,2))) AS s_n,
           sum(CAST(units AS BIGINT)) AS u_sum, count(units) AS u_n
    FROM txn_lines
),
means AS (
    SELECT CASE WHEN s_n > 0 THEN
               CAST(sign(s_sum) * ((abs(CAST(s_sum * 100 AS HUGEINT)) * 2 + s_n) // (2 * s_n))
                    AS DECIMAL(38,0)) / 100 END AS mu_s,
           CASE WHEN u_n > 0 THEN CAST(sign(u_sum) * (abs(u_sum) // u_n) AS INTEGER) END AS mu_u
    FROM stats
),
lines AS (
    SELECT
        CASE WHEN length(trim(t.upc)) < 10 THEN lpad(trim(t.upc), 10, '0') ELSE trim(t.upc) END AS upc,
        CASE WHEN t.dollar_sales IS NULL THEN CAST(m.mu_s AS DECIMAL(12,2))
             ELSE TRY_CAST(trim(t.dollar_sales) AS DECIMAL(12,2)) END AS dollar_sales,
        coalesce(t.units, m.mu_u) AS units,
        CASE WHEN regexp_full_match(t.time_of_transaction, '[0-9]{1,4}')
              AND CAST(substr(lpad(t.time_of_transaction, 4, '0'), 1, 2) AS INTEGER) < 24
              AND CAST(substr(lpad(t.time_of_transaction, 4, '0'), 3, 2) AS INTEGER) < 60
             THEN make_timestamp(1970, 1, 1,
                                 CAST(substr(lpad(t.time_of_transaction, 4, '0'), 1, 2) AS BIGINT),
                                 CAST(substr(lpad(t.time_of_transaction, 4, '0'), 3, 2) AS BIGINT), 0)
        END AS time_of_transaction,
        t.geography, t.week,
        CASE WHEN regexp_full_match(trim(coalesce(t.household, '-1')), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(coalesce(t.household, '-1')) AS BIGINT) END AS household,
        CASE WHEN regexp_full_match(trim(coalesce(t.store, '-1')), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(coalesce(t.store, '-1')) AS BIGINT) END AS store,
        CASE WHEN regexp_full_match(trim(coalesce(t.basket, '-1')), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(coalesce(t.basket, '-1')) AS BIGINT) END AS basket,
        CASE WHEN regexp_full_match(trim(t.day), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(t.day) AS INTEGER) END AS day,
        CAST(t.coupon AS INTEGER) AS coupon,
        t.batch_id
    FROM txn_lines t CROSS JOIN means m
    WHERE regexp_full_match(trim(t.upc), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
      AND t.coupon IS NOT NULL AND t.geography IN (1, 2)
),
silver_txn AS (
    SELECT DISTINCT upc, dollar_sales, units, time_of_transaction, geography, week,
                    household, store, basket, day, coupon
    FROM (
        SELECT *, max(batch_id) OVER (PARTITION BY day, time_of_transaction, store, household,
                                                   basket, upc) AS newest
        FROM lines
    ) WHERE batch_id = newest
)"""


# The same cleaning with means taken per landed batch (each batch cleaned on its own).
_TYPED_LINES_BY_BATCH = (
    _TYPED_LINES
    .replace("FROM txn_lines\n),\nmeans AS (", "FROM txn_lines GROUP BY batch_id\n),\nmeans AS (")
    .replace("sum(CAST(units AS BIGINT)) AS u_sum, count(units) AS u_n",
             "sum(CAST(units AS BIGINT)) AS u_sum, count(units) AS u_n, batch_id")
    .replace("AS mu_u\n    FROM stats", "AS mu_u, batch_id\n    FROM stats")
    .replace("FROM txn_lines t CROSS JOIN means m", "FROM txn_lines t JOIN means m USING (batch_id)")
)

def _size_label(s: str) -> str:
    return f"""
    CASE
        WHEN contains({s}, 'OUNCE') THEN replace({s}, 'OUNCE', 'OZ')
        WHEN regexp_matches({s}, '^(N |P |CR |SO )') THEN regexp_replace({s}, '^(N |P |CR |SO )', '')
        WHEN contains({s}, 'KH#') OR contains({s}, 'CUST REQST') OR contains({s}, 'NO TAG') THEN 'N/A'
        WHEN {s} = 'GAL' THEN '128 OZ'
        WHEN contains({s}, 'FL OZ') THEN replace({s}, 'FL OZ', 'OZ')
        WHEN {s} IN ('##########', '', ' ') THEN 'N/A'
        ELSE {s}
    END"""


def _ounces(expr: str) -> str:
    return f"CAST(CAST({expr} AS DOUBLE) AS VARCHAR) || ' OZ'"


_N = r"([0-9]+(\.[0-9]+)?)"
_SIZE_OUNCES = rf"""
    CASE
        WHEN regexp_full_match(L, '\s*{_N}\s*OZ\s*')
            THEN {_ounces(f"CAST(regexp_extract(L, '{_N}', 1) AS DECIMAL(30,10))")}
        WHEN regexp_full_match(L, '\s*{_N}\s*LB\s*')
            THEN {_ounces(f"CAST(regexp_extract(L, '{_N}', 1) AS DECIMAL(30,10)) * 16")}
        WHEN regexp_full_match(L, '\s*{_N}\s*LB\s*{_N}\s*OZ\s*')
            THEN {_ounces(f"CAST(regexp_extract(L, '{_N}\\s*LB', 1) AS DECIMAL(30,10)) * 16 + CAST(regexp_extract(L, 'LB\\s*{_N}', 1) AS DECIMAL(30,10))")}
        WHEN regexp_full_match(L, '\s*{_N}\s*OZ\s+[A-Za-z]+')
            THEN {_ounces(f"CAST(regexp_extract(L, '{_N}', 1) AS DECIMAL(30,10))")}
        WHEN regexp_full_match(L, '[0-9]+') THEN {_ounces("CAST(L AS DECIMAL(30,10))")}
        WHEN regexp_full_match(L, '[0-9]+\s*Z')
            THEN {_ounces("CAST(regexp_extract(L, '([0-9]+)', 1) AS DECIMAL(30,10))")}
        WHEN regexp_matches(L, '[0-9]+\s+[0-9]+/[0-9]+\s*OZ')
            THEN regexp_extract(L, '^(.*?)([0-9]+)\s+([0-9]+)/([0-9]+)\s*OZ(.*)$', 1)
                 || {_ounces("CAST(regexp_extract(L, '^(.*?)([0-9]+)\\s+([0-9]+)/([0-9]+)\\s*OZ(.*)$', 2) AS DOUBLE) + CAST(regexp_extract(L, '^(.*?)([0-9]+)\\s+([0-9]+)/([0-9]+)\\s*OZ(.*)$', 3) AS DOUBLE) / CAST(regexp_extract(L, '^(.*?)([0-9]+)\\s+([0-9]+)/([0-9]+)\\s*OZ(.*)$', 4) AS DOUBLE)")}
                 || regexp_extract(L, '^(.*?)([0-9]+)\s+([0-9]+)/([0-9]+)\s*OZ(.*)$', 5)
        WHEN regexp_matches(L, '[0-9]\s*OZ\.') THEN replace(L, 'OZ.', 'OZ')
        WHEN regexp_matches(L, '[0-9]\s+OZ') THEN regexp_replace(L, '\s+', ' ', 'g')
        ELSE replace(regexp_replace(L, '\s+', ' ', 'g'), 'OZ.', 'OZ')
    END"""

SIZE_TO_OUNCES_SQL = f"""
WITH sizes AS (SELECT DISTINCT product_size FROM product_lookup),
labelled AS (SELECT product_size, {_size_label('s_')} AS L
             FROM (SELECT product_size, coalesce(product_size, 'N/A') AS s_ FROM sizes))
SELECT product_size, {_SIZE_OUNCES} AS product_size_standardized FROM labelled
"""

_SILVER_PRODUCTS = f"""
filled AS (
    SELECT CASE WHEN length(CAST(upc AS VARCHAR)) < 10 THEN lpad(CAST(upc AS VARCHAR), 10, '0')
                ELSE CAST(upc AS VARCHAR) END AS upc,
           coalesce(product_description, 'Unknown') AS product_description,
           coalesce(commodity, 'Unknown') AS commodity,
           coalesce(brand, 'Unknown') AS brand,
           coalesce(product_size, 'N/A') AS product_size,
           batch_id
    FROM product_lookup
),
survivors AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY upc ORDER BY batch_id DESC,
            product_description ASC NULLS LAST, commodity ASC NULLS LAST, brand ASC NULLS LAST,
            product_size ASC NULLS LAST) AS rn
        FROM filled) WHERE rn = 1
),
labels AS (
    SELECT *, {_size_label('product_size')} AS L
    FROM survivors
),
silver_products AS (
    SELECT upc,
           replace(replace(replace(product_description, 'SCE', 'SAUCE'), 'CHAMAPNOLA', 'CHAMPAGNOLA'),
                   'PMODORO', 'POMODORO') AS product_description,
           CASE WHEN commodity IN ('pasta', 'pasta sauce', 'syrups', 'pancake mixes') THEN commodity
                ELSE 'Unknown' END AS commodity,
           brand, product_size,
           {_SIZE_OUNCES} AS product_size_standardized
    FROM labels
)"""

_SILVER_PROMOTIONS = r"""
promo_typed AS (
    SELECT CASE WHEN length(trim(upc)) < 10 THEN lpad(trim(upc), 10, '0') ELSE trim(upc) END AS upc,
           CASE WHEN regexp_full_match(trim(store), '[+-]?[0-9]+') THEN TRY_CAST(trim(store) AS BIGINT) END AS store,
           week,
           coalesce(feature_desc, 'Not Specified') AS feature_desc,
           coalesce(display_desc, 'Not Specified') AS display_desc,
           geography, batch_id
    FROM promo_lookup
),
silver_promotions AS (
    SELECT upc, store, week, trim(lower(feature_desc)) AS feature_desc,
           trim(lower(display_desc)) AS display_desc, geography
    FROM (
        SELECT *, row_number() OVER (PARTITION BY upc, store, week ORDER BY batch_id DESC,
            feature_desc ASC NULLS LAST, display_desc ASC NULLS LAST, geography ASC NULLS LAST) AS rn
        FROM promo_typed)
    WHERE rn = 1 AND week BETWEEN 1 AND 104 AND geography BETWEEN 1 AND 2
)"""

_STAR = f"""
WITH {_TYPED_LINES.strip()},
{_SILVER_PRODUCTS.strip()},
{_SILVER_PROMOTIONS.strip()},
dim_time AS (
    SELECT *, row_number() OVER (ORDER BY day ASC NULLS LAST, week ASC NULLS LAST,
                                          time_of_transaction ASC NULLS LAST) AS time_key
    FROM (SELECT DISTINCT day, week, time_of_transaction FROM silver_txn)
),
dim_product AS (
    SELECT *, row_number() OVER (ORDER BY upc ASC NULLS LAST) AS product_key FROM silver_products
),
dim_household AS (
    SELECT *, row_number() OVER (ORDER BY household ASC NULLS LAST) AS household_key
    FROM (SELECT household, min(geography) AS geography FROM silver_txn GROUP BY household)
),
dim_store AS (
    SELECT *, row_number() OVER (ORDER BY store ASC NULLS LAST) AS store_key
    FROM (SELECT store, min(geography) AS geography FROM silver_txn GROUP BY store)
),
dim_trade AS (
    SELECT *, row_number() OVER (ORDER BY upc ASC NULLS LAST, store ASC NULLS LAST,
                                          week ASC NULLS LAST) AS trade_key
    FROM silver_promotions
),
grain AS (
    SELECT day, time_of_transaction, store, household, basket, upc,
           CAST(sum(dollar_sales) AS DECIMAL(12,2)) AS dollar_sales,
           CAST(sum(units) AS INTEGER) AS units, max(coupon) AS coupon, max(week) AS week
    FROM silver_txn GROUP BY ALL
),
sales_fact AS (
    SELECT sha256(concat_ws('-', coalesce(CAST(g.day AS VARCHAR), ''),
                                 coalesce(strftime(g.time_of_transaction, '%Y-%m-%d %H:%M:%S'), ''),
                                 coalesce(CAST(g.store AS VARCHAR), ''),
                                 coalesce(CAST(g.household AS VARCHAR), ''),
                                 coalesce(CAST(g.basket AS VARCHAR), ''),
                                 coalesce(g.upc, ''))) AS transaction_key,
           t.time_key, p.product_key, h.household_key, s.store_key, tr.trade_key,
           g.dollar_sales, g.units, g.coupon, g.basket
    FROM grain g
    LEFT JOIN dim_time t ON g.day IS NOT DISTINCT FROM t.day AND g.week IS NOT DISTINCT FROM t.week
         AND g.time_of_transaction IS NOT DISTINCT FROM t.time_of_transaction
    LEFT JOIN dim_product p ON g.upc IS NOT DISTINCT FROM p.upc
    LEFT JOIN dim_household h ON g.household IS NOT DISTINCT FROM h.household
    LEFT JOIN dim_store s ON g.store IS NOT DISTINCT FROM s.store
    LEFT JOIN dim_trade tr ON g.upc IS NOT DISTINCT FROM tr.upc AND g.store IS NOT DISTINCT FROM tr.store
         AND g.week IS NOT DISTINCT FROM tr.week
)"""

SILVER_TRANSACTIONS_SQL = f"WITH {_TYPED_LINES.strip()}\nSELECT * FROM silver_txn"
SILVER_PRODUCTS_SQL = f"WITH {_SILVER_PRODUCTS.strip()}\nSELECT * FROM silver_products"
SILVER_PROMOTIONS_SQL = f"WITH {_SILVER_PROMOTIONS.strip()}\nSELECT * FROM silver_promotions"
SALES_FACT_SQL = f"{_STAR}\nSELECT * FROM sales_fact"
DIM_TIME_SQL = f"{_STAR}\nSELECT * FROM dim_time"
DIM_HOUSEHOLD_SQL = f"{_STAR}\nSELECT * FROM dim_household"
DIM_TRADE_SQL = f"{_STAR}\nSELECT * FROM dim_trade"

HOUSEHOLD_PENETRATION_SQL = f"""{_STAR},
f AS (SELECT sf.*, p.commodity, h.household FROM sales_fact sf
      JOIN dim_product p USING (product_key) LEFT JOIN dim_household h USING (household_key)),
total AS (SELECT count(DISTINCT h.household) AS total_households FROM sales_fact sf
          LEFT JOIN dim_household h USING (household_key) WHERE h.household <> -1)
SELECT commodity, count(DISTINCT CASE WHEN household <> -1 THEN household END) AS buying_households,
       total_households,
       count(DISTINCT CASE WHEN household <> -1 THEN household END) / total_households AS penetration
FROM f CROSS JOIN total GROUP BY commodity, total_households"""

COUPON_EFFECTIVENESS_SQL = f"""{_STAR}
SELECT commodity, count(*) AS lines, count(*) FILTER (WHERE coupon = 1) AS coupon_lines,
       count(*) FILTER (WHERE coupon = 1) / count(*) AS coupon_share,
       avg(units) FILTER (WHERE coupon = 1) AS avg_units_coupon,
       avg(units) FILTER (WHERE coupon = 0) AS avg_units_plain,
       CAST(sum(dollar_sales) FILTER (WHERE coupon = 1) AS DOUBLE)
           / count(dollar_sales) FILTER (WHERE coupon = 1) AS avg_sales_coupon,
       CAST(sum(dollar_sales) FILTER (WHERE coupon = 0) AS DOUBLE)
           / count(dollar_sales) FILTER (WHERE coupon = 0) AS avg_sales_plain
FROM sales_fact JOIN dim_product USING (product_key) GROUP BY commodity"""

STORE_WEEKLY_SALES_SQL = f"""{_STAR}
SELECT s.store, t.week, count(*) AS lines,
       count(DISTINCT CASE WHEN f.basket <> -1 THEN f.basket END) AS baskets,
       count(DISTINCT CASE WHEN h.household <> -1 THEN h.household END) AS households,
       CAST(sum(f.dollar_sales) AS DECIMAL(22,2)) AS dollar_sales, CAST(sum(f.units) AS BIGINT) AS units,
       count(*) FILTER (WHERE f.coupon = 1) AS coupon_lines
FROM sales_fact f LEFT JOIN dim_store s USING (store_key) LEFT JOIN dim_time t USING (time_key)
     LEFT JOIN dim_household h USING (household_key)
GROUP BY s.store, t.week"""

BASKET_SUMMARY_SQL = f"""WITH {_TYPED_LINES.strip()}
SELECT basket, max(household) AS household, min(day) AS day, count(*) AS lines,
       count(DISTINCT upc) AS distinct_upcs, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(dollar_sales) AS DECIMAL(22,2)) AS dollar_sales,
       count(*) FILTER (WHERE coupon = 1) AS coupon_lines
FROM silver_txn WHERE basket <> -1 GROUP BY basket"""

HOUSEHOLD_SPEND_PROFILE_SQL = f"""WITH {_TYPED_LINES.strip()}
SELECT household, count(*) AS lines,
       count(DISTINCT CASE WHEN basket <> -1 THEN basket END) AS baskets,
       CAST(sum(dollar_sales) AS DECIMAL(22,2)) AS dollar_sales, CAST(sum(units) AS BIGINT) AS units,
       min(day) AS first_day, max(day) AS last_day, count(DISTINCT week) AS weeks_active,
       count(*) FILTER (WHERE coupon = 1) AS coupon_lines,
       CAST(sum(dollar_sales) AS DOUBLE) / nullif(count(DISTINCT CASE WHEN basket <> -1 THEN basket END), 0)
           AS avg_basket_value
FROM silver_txn WHERE household <> -1 GROUP BY household"""

DEDUP_ROWS_SQL = """
SELECT upc, dollar_sales, units, time_of_transaction, geography, week, household, store, basket,
       day, coupon, max(batch_id) AS batch_id
FROM txn_lines GROUP BY ALL"""

PARSE_HHMM_SQL = """
SELECT time_text,
       CASE WHEN regexp_full_match(time_text, '[0-9]{1,4}')
             AND CAST(substr(lpad(time_text, 4, '0'), 1, 2) AS INTEGER) < 24
             AND CAST(substr(lpad(time_text, 4, '0'), 3, 2) AS INTEGER) < 60
            THEN make_timestamp(1970, 1, 1, CAST(substr(lpad(time_text, 4, '0'), 1, 2) AS BIGINT),
                                CAST(substr(lpad(time_text, 4, '0'), 3, 2) AS BIGINT), 0) END
           AS time_of_transaction
FROM (SELECT DISTINCT time_of_transaction AS time_text FROM txn_lines)"""

RELANDED_LINES_REPORT_SQL = """
WITH copies AS (
    SELECT upc, dollar_sales, units, time_of_transaction, geography, week, household, store,
           basket, day, coupon, batch_id, count(*) AS n
    FROM txn_lines GROUP BY ALL
), flagged AS (
    SELECT *, batch_id > min(batch_id) OVER (PARTITION BY upc, dollar_sales, units,
        time_of_transaction, geography, week, household, store, basket, day, coupon) AS seen
    FROM copies
)
SELECT batch_id, CAST(sum(n) AS BIGINT) AS rows_landed,
       CAST(coalesce(sum(n) FILTER (WHERE seen), 0) AS BIGINT) AS rows_seen_before,
       CAST(sum(n) - count(*) AS BIGINT) AS repeats_within
FROM flagged GROUP BY batch_id"""

LATE_ARRIVAL_REPORT_SQL = """
WITH batches AS (SELECT DISTINCT batch_id FROM txn_lines),
marks AS (
    SELECT b.batch_id,
           (SELECT TRY_CAST(m.transactions.last_day AS INTEGER) FROM load_marks m
            WHERE m.run_id < b.batch_id ORDER BY m.run_id DESC LIMIT 1) AS mark
    FROM batches b
), lines AS (
    SELECT t.batch_id, m.mark,
           CASE WHEN regexp_full_match(trim(t.day), '[+-]?[0-9]+') THEN TRY_CAST(trim(t.day) AS INTEGER) END AS d
    FROM txn_lines t JOIN marks m USING (batch_id)
)
SELECT batch_id, count(*) AS rows_landed,
       count(*) FILTER (WHERE mark IS NOT NULL AND d <= mark) AS late_rows,
       min(d) FILTER (WHERE mark IS NOT NULL AND d <= mark) AS min_late_day,
       max(d) FILTER (WHERE mark IS NOT NULL AND d <= mark) AS max_late_day
FROM lines GROUP BY batch_id"""


_FP = """,
fp AS (SELECT f.*, p.upc, p.commodity, p.brand, p.product_size_standardized
       FROM sales_fact f JOIN dim_product p USING (product_key)),
fph AS (SELECT fp.*, h.household FROM fp LEFT JOIN dim_household h USING (household_key))"""

BRAND_LOYALTY_SQL = f"""{_STAR}{_FP},
bs AS (SELECT household, commodity, brand, sum(dollar_sales) AS brand_spend FROM fph
       WHERE household IS NOT NULL AND household <> -1 GROUP BY ALL),
cs AS (SELECT household, commodity, sum(brand_spend) AS commodity_spend FROM bs GROUP BY ALL)
SELECT commodity, brand, count(*) FILTER (WHERE brand_spend > 0) AS buyers,
       count(*) FILTER (WHERE brand_spend > 0 AND brand_spend >= 0.5 * commodity_spend) AS loyal_buyers,
       (count(*) FILTER (WHERE brand_spend > 0 AND brand_spend >= 0.5 * commodity_spend))
           / (count(*) FILTER (WHERE brand_spend > 0)) AS loyalty_share
FROM bs JOIN cs USING (household, commodity) GROUP BY commodity, brand
HAVING count(*) FILTER (WHERE brand_spend > 0) > 0"""

COMMODITY_CROSS_SHOPPING_SQL = f"""{_STAR}{_FP},
hc AS (SELECT DISTINCT household, commodity FROM fph WHERE household IS NOT NULL AND household <> -1),
buyers AS (SELECT commodity, count(*) AS buyers_a FROM hc GROUP BY commodity),
both_ AS (SELECT a.commodity AS commodity_a, b.commodity AS commodity_b, count(*) AS n
          FROM hc a JOIN hc b ON a.household = b.household AND a.commodity <> b.commodity GROUP BY ALL)
SELECT a.commodity AS commodity_a, b.commodity AS commodity_b, a.buyers_a,
       coalesce(n, 0) AS buyers_both, coalesce(n, 0) / a.buyers_a AS cross_share
FROM buyers a JOIN buyers b ON a.commodity <> b.commodity
LEFT JOIN both_ x ON x.commodity_a = a.commodity AND x.commodity_b = b.commodity"""

SALES_TREND_SQL = f"""{_STAR}{_FP},
weekly AS (SELECT commodity, t.week, CAST(sum(dollar_sales) AS DECIMAL(22,2)) AS dollar_sales,
                  CAST(sum(units) AS BIGINT) AS units,
                  count(DISTINCT CASE WHEN basket <> -1 THEN basket END) AS baskets
           FROM fp LEFT JOIN dim_time t USING (time_key) GROUP BY ALL),
lagged AS (SELECT *, CASE WHEN week IS NOT NULL THEN lag(week) OVER w END AS prev_week,
                  CASE WHEN week IS NOT NULL THEN lag(dollar_sales) OVER w END AS prev_sales
           FROM weekly WINDOW w AS (PARTITION BY commodity, week IS NULL ORDER BY week))
SELECT commodity, week, dollar_sales, units, baskets, prev_week,
       CAST(dollar_sales - prev_sales AS DECIMAL(22,2)) AS sales_change,
       CASE WHEN prev_sales <> 0 THEN CAST(dollar_sales - prev_sales AS DOUBLE) / CAST(prev_sales AS DOUBLE) END
           AS sales_change_pct
FROM lagged"""

PROMOTION_SALES_BY_FEATURE_DISPLAY_SQL = f"""{_STAR}
SELECT tr.feature_desc, tr.display_desc, count(*) AS lines,
       CAST(sum(f.dollar_sales) AS DECIMAL(22,2)) AS dollar_sales, CAST(sum(f.units) AS BIGINT) AS units,
       count(*) FILTER (WHERE f.coupon = 1) AS coupon_lines,
       count(DISTINCT CASE WHEN h.household <> -1 THEN f.household_key END) AS households
FROM sales_fact f LEFT JOIN dim_trade tr USING (trade_key) LEFT JOIN dim_household h USING (household_key)
GROUP BY tr.feature_desc, tr.display_desc"""

PROMOTION_LIFT_SQL = f"""{_STAR}{_FP}
SELECT commodity, count(*) FILTER (WHERE trade_key IS NOT NULL) AS promo_lines,
       count(*) FILTER (WHERE trade_key IS NULL) AS base_lines,
       avg(units) FILTER (WHERE trade_key IS NOT NULL) AS promo_avg_units,
       avg(units) FILTER (WHERE trade_key IS NULL) AS base_avg_units,
       (avg(units) FILTER (WHERE trade_key IS NOT NULL))
           / nullif(avg(units) FILTER (WHERE trade_key IS NULL), 0) AS lift
FROM fp GROUP BY commodity"""

PROMOTION_HALO_SQL = f"""{_STAR}{_FP},
promoted AS (SELECT DISTINCT basket, product_key FROM sales_fact WHERE trade_key IS NOT NULL),
plain AS (SELECT fp.*, basket IN (SELECT basket FROM promoted WHERE basket IS NOT NULL) AS halo FROM fp
          WHERE basket <> -1 AND NOT EXISTS (SELECT 1 FROM promoted p WHERE p.basket = fp.basket
                                             AND p.product_key = fp.product_key))
SELECT commodity, count(DISTINCT basket) FILTER (WHERE halo) AS halo_baskets,
       count(*) FILTER (WHERE halo) AS halo_lines,
       CAST(coalesce(sum(units) FILTER (WHERE halo), 0) AS BIGINT) AS halo_units,
       CAST(coalesce(sum(dollar_sales) FILTER (WHERE halo), 0) AS DECIMAL(22,2)) AS halo_dollar_sales,
       CAST(coalesce(sum(dollar_sales) FILTER (WHERE halo), 0) AS DOUBLE)
           / nullif(CAST(sum(dollar_sales) AS DOUBLE), 0) AS halo_share
FROM plain GROUP BY commodity"""

TOP_PRODUCTS_BY_COMMODITY_SQL = f"""{_STAR}{_FP},
per AS (SELECT product_key, commodity, upc, brand,
               coalesce(CAST(sum(dollar_sales) AS DECIMAL(22,2)), 0) AS dollar_sales,
               CAST(sum(units) AS BIGINT) AS units FROM fp GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY commodity ORDER BY dollar_sales DESC,
                                                  upc ASC NULLS LAST) AS INTEGER) AS rank FROM per)
SELECT commodity, rank, upc, brand, dollar_sales, units FROM ranked WHERE rank <= 10"""

TIME_OF_DAY_PROFILE_SQL = f"""{_STAR}{_FP},
hourly AS (SELECT commodity, CAST(hour(t.time_of_transaction) AS INTEGER) AS hour, count(*) AS lines,
                  CAST(sum(dollar_sales) AS DECIMAL(22,2)) AS dollar_sales
           FROM fp LEFT JOIN dim_time t USING (time_key) GROUP BY ALL)
SELECT commodity, hour, lines, dollar_sales,
       CASE WHEN sum(dollar_sales) OVER (PARTITION BY commodity) <> 0
            THEN CAST(dollar_sales AS DOUBLE) / CAST(sum(dollar_sales) OVER (PARTITION BY commodity) AS DOUBLE)
       END AS sales_share
FROM hourly"""

SALES_ROLLUP_SQL = f"""{_STAR}{_FP},
g AS (SELECT fp.*, s.geography FROM fp JOIN dim_store s USING (store_key))
SELECT CAST(CASE grouping(geography, commodity, brand) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       geography, commodity, brand, count(*) AS lines,
       CAST(sum(dollar_sales) AS DECIMAL(22,2)) AS dollar_sales, CAST(sum(units) AS BIGINT) AS units
FROM g GROUP BY ROLLUP (geography, commodity, brand)"""

PRICE_PER_OUNCE_SQL = f"""{_STAR}{_FP},
oz AS (SELECT *, CASE WHEN regexp_full_match(product_size_standardized, '[0-9]+(\\.[0-9]+)? OZ')
                       AND CAST(regexp_extract(product_size_standardized, '^([0-9.]+)', 1) AS DOUBLE) > 0
                      THEN CAST(regexp_extract(product_size_standardized, '^([0-9.]+)', 1) AS DOUBLE) END AS o
       FROM fp)
SELECT commodity, brand, count(*) AS lines, sum(units * o) AS ounces,
       CAST(sum(dollar_sales) AS DECIMAL(22,2)) AS dollar_sales,
       CAST(sum(dollar_sales) AS DOUBLE) / sum(units * o) AS price_per_ounce
FROM oz WHERE o IS NOT NULL AND dollar_sales IS NOT NULL AND units IS NOT NULL GROUP BY ALL"""

FACT_RECONCILIATION_SQL = f"""{_STAR},
s AS (SELECT week, count(*) AS silver_lines, CAST(sum(dollar_sales) AS DECIMAL(22,2)) AS silver_dollar_sales,
             CAST(sum(units) AS BIGINT) AS silver_units FROM silver_txn GROUP BY week),
f AS (SELECT t.week, count(*) AS fact_rows, CAST(sum(dollar_sales) AS DECIMAL(22,2)) AS fact_dollar_sales,
             CAST(sum(units) AS BIGINT) AS fact_units
      FROM sales_fact LEFT JOIN dim_time t USING (time_key) GROUP BY t.week)
SELECT coalesce(s.week, f.week) AS week, coalesce(silver_lines, 0) AS silver_lines, silver_dollar_sales,
       silver_units, coalesce(fact_rows, 0) AS fact_rows, fact_dollar_sales, fact_units,
       (silver_dollar_sales IS NOT DISTINCT FROM fact_dollar_sales
        AND silver_units IS NOT DISTINCT FROM fact_units) AS matches
FROM s FULL JOIN f ON s.week IS NOT DISTINCT FROM f.week"""

ORPHAN_FACT_KEYS_SQL = f"""{_STAR},
u AS (""" + " UNION ALL ".join(
    f"SELECT '{k}' AS fk_name, {k} AS v, dollar_sales FROM sales_fact"
    for k in ("time_key", "product_key", "household_key", "store_key", "trade_key")) + """)
SELECT fk_name, count(*) FILTER (WHERE v IS NULL) AS null_rows, count(*) AS total_rows,
       CAST(coalesce(sum(dollar_sales) FILTER (WHERE v IS NULL), 0) AS DECIMAL(22,2)) AS null_dollar_sales
FROM u GROUP BY fk_name"""

HOUSEHOLD_COHORT_RETENTION_SQL = f"""WITH {_TYPED_LINES.strip()},
hw AS (SELECT DISTINCT household, week FROM silver_txn WHERE household <> -1 AND week IS NOT NULL),
c AS (SELECT household, min(week) AS cohort_week FROM hw GROUP BY household),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST(hw.week - c.cohort_week AS INTEGER) AS weeks_since,
       count(*) AS active_households, cohort_size, count(*) / cohort_size AS retention
FROM hw JOIN c USING (household) JOIN sizes USING (cohort_week)
GROUP BY c.cohort_week, hw.week - c.cohort_week, cohort_size"""

HOUSEHOLD_GEOGRAPHY_CONFLICTS_SQL = f"""WITH {_TYPED_LINES.strip()}
SELECT household, count(*) FILTER (WHERE geography = 1) AS lines_geo1,
       count(*) FILTER (WHERE geography = 2) AS lines_geo2, min(geography) AS chosen_geography
FROM silver_txn WHERE household <> -1 GROUP BY household HAVING count(DISTINCT geography) > 1"""

REPEAT_PURCHASE_RATE_SQL = f"""WITH {_TYPED_LINES.strip()},
per AS (SELECT upc, household, count(DISTINCT basket) AS b FROM silver_txn
        WHERE household <> -1 AND basket <> -1 GROUP BY ALL)
SELECT upc, count(*) AS buyers, count(*) FILTER (WHERE b >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE b >= 2)) / count(*) AS repeat_rate
FROM per GROUP BY upc"""

DIM_PRODUCT_SQL = f"""{_STAR}
SELECT * FROM dim_product"""


_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

FILTER_WEEK_RANGE_SQL = """
SELECT * FROM promo_lookup WHERE week BETWEEN 1 AND 104 AND geography BETWEEN 1 AND 2"""

WHITELIST_COMMODITY_SQL = """
SELECT upc, product_description,
       CASE WHEN commodity IN ('pasta', 'pasta sauce', 'syrups', 'pancake mixes') THEN commodity
            ELSE 'Unknown' END AS commodity,
       brand, product_size, batch_id
FROM product_lookup"""

FILTER_DOMAIN_SQL = """
SELECT * FROM txn_lines WHERE coupon IS NOT NULL AND geography IN (1, 2)"""

FILTER_NUMERIC_UPC_SQL = f"""
SELECT * FROM txn_lines WHERE regexp_full_match(trim(upc), '{_NUMBER}')"""

FILL_DEFAULTS_SQL = """
SELECT upc, coalesce(product_description, 'Unknown') AS product_description,
       coalesce(commodity, 'Unknown') AS commodity, coalesce(brand, 'Unknown') AS brand,
       coalesce(product_size, 'N/A') AS product_size, batch_id
FROM product_lookup"""

FILL_SENTINEL_SQL = """
SELECT upc, dollar_sales, units, time_of_transaction, geography, week,
       coalesce(household, '-1') AS household, coalesce(store, '-1') AS store,
       coalesce(basket, '-1') AS basket, day, coupon, batch_id
FROM txn_lines"""

PAD_UPC_SQL = """
SELECT upc AS upc_text, CASE WHEN length(upc) < 10 THEN lpad(upc, 10, '0') ELSE upc END AS upc
FROM (SELECT DISTINCT upc FROM promo_lookup WHERE upc IS NOT NULL)"""

NORMALIZE_PROMO_TEXT_SQL = """
SELECT raw_text, trim(lower(raw_text)) AS normalized FROM (
    SELECT feature_desc AS raw_text FROM promo_lookup UNION SELECT display_desc FROM promo_lookup)
WHERE raw_text IS NOT NULL"""

FIX_DESCRIPTION_SPELLING_SQL = """
SELECT product_description,
       replace(replace(replace(product_description, 'SCE', 'SAUCE'), 'CHAMAPNOLA', 'CHAMPAGNOLA'),
               'PMODORO', 'POMODORO') AS fixed_description
FROM (SELECT DISTINCT product_description FROM product_lookup WHERE product_description IS NOT NULL)"""

CLEAN_SIZE_LABEL_SQL = f"""
SELECT product_size, {_size_label('s_')} AS size_label
FROM (SELECT product_size, coalesce(product_size, 'N/A') AS s_
      FROM (SELECT DISTINCT product_size FROM product_lookup))"""

ENFORCE_TYPES_SQL = r"""
SELECT upc, TRY_CAST(trim(dollar_sales) AS DECIMAL(12,2)) AS dollar_sales, units,
       CASE WHEN regexp_full_match(time_of_transaction, '[0-9]{1,4}')
             AND CAST(substr(lpad(time_of_transaction, 4, '0'), 1, 2) AS INTEGER) < 24
             AND CAST(substr(lpad(time_of_transaction, 4, '0'), 3, 2) AS INTEGER) < 60
            THEN make_timestamp(1970, 1, 1, CAST(substr(lpad(time_of_transaction, 4, '0'), 1, 2) AS BIGINT),
                                CAST(substr(lpad(time_of_transaction, 4, '0'), 3, 2) AS BIGINT), 0)
       END AS time_of_transaction,
       geography, week,
       CASE WHEN regexp_full_match(trim(household), '[+-]?[0-9]+') THEN TRY_CAST(trim(household) AS BIGINT) END AS household,
       CASE WHEN regexp_full_match(trim(store), '[+-]?[0-9]+') THEN TRY_CAST(trim(store) AS BIGINT) END AS store,
       CASE WHEN regexp_full_match(trim(basket), '[+-]?[0-9]+') THEN TRY_CAST(trim(basket) AS BIGINT) END AS basket,
       CASE WHEN regexp_full_match(trim(day), '[+-]?[0-9]+') THEN TRY_CAST(trim(day) AS INTEGER) END AS day,
       CAST(coupon AS INTEGER) AS coupon, batch_id
FROM txn_lines"""

TRANSACTIONS_QUARANTINE_SQL = f"""
WITH raw AS (SELECT *, row_number() OVER () AS n FROM txn_lines),
typed AS ({ENFORCE_TYPES_SQL.replace("batch_id", "n").replace("FROM txn_lines", "FROM raw")}),
found AS (
  SELECT r.* EXCLUDE (n), list_filter([
    CASE WHEN r.basket IS NOT NULL AND t.basket IS NULL THEN 'basket' END,
    CASE WHEN r.coupon IS NULL THEN 'coupon' END,
    CASE WHEN r.day IS NOT NULL AND t.day IS NULL THEN 'day' END,
    CASE WHEN r.dollar_sales IS NOT NULL AND t.dollar_sales IS NULL THEN 'dollar_sales' END,
    CASE WHEN r.geography IS NULL OR r.geography NOT IN (1, 2) THEN 'geography' END,
    CASE WHEN r.household IS NOT NULL AND t.household IS NULL THEN 'household' END,
    CASE WHEN r.store IS NOT NULL AND t.store IS NULL THEN 'store' END,
    CASE WHEN r.time_of_transaction IS NOT NULL AND t.time_of_transaction IS NULL
         THEN 'time_of_transaction' END,
    CASE WHEN NOT coalesce(regexp_full_match(trim(r.upc), '{_NUMBER}'), false) THEN 'upc' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM raw r JOIN typed t USING (n))
SELECT *, list_has_any(problems, ['upc', 'coupon', 'geography']) AS dropped
FROM found WHERE len(problems) > 0"""

IMPUTE_MEAN_SQL = f"""
WITH {_TYPED_LINES.strip().split('lines AS (')[0].rstrip().rstrip(',')}
SELECT t.upc,
       CASE WHEN t.dollar_sales IS NULL THEN CAST(m.mu_s AS DECIMAL(12,2))
            ELSE TRY_CAST(trim(t.dollar_sales) AS DECIMAL(12,2)) END AS dollar_sales,
       coalesce(t.units, m.mu_u) AS units,
       t.time_of_transaction, t.geography, t.week, t.household, t.store, t.basket, t.day,
       t.coupon, t.batch_id
FROM txn_lines t CROSS JOIN means m"""

NULL_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE upc IS NULL) AS upc,
       count(*) FILTER (WHERE dollar_sales IS NULL) AS dollar_sales,
       count(*) FILTER (WHERE units IS NULL) AS units,
       count(*) FILTER (WHERE time_of_transaction IS NULL) AS time_of_transaction,
       count(*) FILTER (WHERE geography IS NULL) AS geography,
       count(*) FILTER (WHERE week IS NULL) AS week,
       count(*) FILTER (WHERE household IS NULL) AS household,
       count(*) FILTER (WHERE store IS NULL) AS store,
       count(*) FILTER (WHERE basket IS NULL) AS basket,
       count(*) FILTER (WHERE day IS NULL) AS day,
       count(*) FILTER (WHERE coupon IS NULL) AS coupon,
       count(*) FILTER (WHERE batch_id IS NULL) AS batch_id,
       count(*) FILTER (WHERE upc IS NULL OR dollar_sales IS NULL OR units IS NULL
           OR time_of_transaction IS NULL OR geography IS NULL OR week IS NULL OR household IS NULL
           OR store IS NULL OR basket IS NULL OR day IS NULL OR coupon IS NULL OR batch_id IS NULL) > 0
           AS any_null
FROM txn_lines"""

LOOKUP_NULL_PROFILE_SQL = """
SELECT 'product_lookup' AS table_name, column_name, null_count FROM (
    SELECT 'upc' AS column_name, count(*) FILTER (WHERE upc IS NULL) AS null_count FROM product_lookup
    UNION ALL SELECT 'product_description', count(*) FILTER (WHERE product_description IS NULL) FROM product_lookup
    UNION ALL SELECT 'commodity', count(*) FILTER (WHERE commodity IS NULL) FROM product_lookup
    UNION ALL SELECT 'brand', count(*) FILTER (WHERE brand IS NULL) FROM product_lookup
    UNION ALL SELECT 'product_size', count(*) FILTER (WHERE product_size IS NULL) FROM product_lookup
    UNION ALL SELECT 'batch_id', count(*) FILTER (WHERE batch_id IS NULL) FROM product_lookup)
UNION ALL
SELECT 'promo_lookup', column_name, null_count FROM (
    SELECT 'upc' AS column_name, count(*) FILTER (WHERE upc IS NULL) AS null_count FROM promo_lookup
    UNION ALL SELECT 'store', count(*) FILTER (WHERE store IS NULL) FROM promo_lookup
    UNION ALL SELECT 'week', count(*) FILTER (WHERE week IS NULL) FROM promo_lookup
    UNION ALL SELECT 'feature_desc', count(*) FILTER (WHERE feature_desc IS NULL) FROM promo_lookup
    UNION ALL SELECT 'display_desc', count(*) FILTER (WHERE display_desc IS NULL) FROM promo_lookup
    UNION ALL SELECT 'geography', count(*) FILTER (WHERE geography IS NULL) FROM promo_lookup
    UNION ALL SELECT 'batch_id', count(*) FILTER (WHERE batch_id IS NULL) FROM promo_lookup)"""

KEY_LENGTH_CHECK_SQL = f"""WITH {_SILVER_PRODUCTS.strip()},
{_SILVER_PROMOTIONS.strip()}
SELECT 'silver_products' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE upc IS NOT NULL AND length(upc) <> 10) AS bad_length_count
FROM silver_products
UNION ALL
SELECT 'silver_promotions', count(*), count(*) FILTER (WHERE upc IS NOT NULL AND length(upc) <> 10)
FROM silver_promotions"""

PREVIEW_ROWS_SQL = f"""WITH {_SILVER_PRODUCTS.strip()}
SELECT * FROM silver_products ORDER BY upc ASC NULLS LAST LIMIT 5"""

DISTINCT_VALUE_SAMPLE_SQL = f"""WITH {_SILVER_PRODUCTS.strip()},
v AS (SELECT 'commodity' AS column_name, commodity AS value FROM silver_products
      UNION SELECT 'brand', brand FROM silver_products
      UNION SELECT 'product_size_standardized', product_size_standardized FROM silver_products)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value FROM (
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS rank
    FROM v WHERE value IS NOT NULL)
WHERE rank <= 5"""

DEDUP_BY_KEY_SQL = """
SELECT upc, product_description, commodity, brand, product_size, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY upc ORDER BY batch_id DESC,
        product_description ASC NULLS LAST, commodity ASC NULLS LAST, brand ASC NULLS LAST,
        product_size ASC NULLS LAST) AS rn
    FROM product_lookup)
WHERE rn = 1"""

TRANSACTION_HASH_KEY_SQL = f"""WITH {_TYPED_LINES.strip()}
SELECT day, time_of_transaction, store, household, basket, upc,
       sha256(concat_ws('-', coalesce(CAST(day AS VARCHAR), ''),
                             coalesce(strftime(time_of_transaction, '%Y-%m-%d %H:%M:%S'), ''),
                             coalesce(CAST(store AS VARCHAR), ''),
                             coalesce(CAST(household AS VARCHAR), ''),
                             coalesce(CAST(basket AS VARCHAR), ''),
                             coalesce(upc, ''))) AS transaction_key
FROM silver_txn"""

UPSERT_BY_KEY_SQL = """
SELECT upc, store, week, feature_desc, display_desc, geography, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY upc, store, week ORDER BY batch_id DESC,
        feature_desc ASC NULLS LAST, display_desc ASC NULLS LAST, geography ASC NULLS LAST) AS rn
    FROM promo_lookup)
WHERE rn = 1"""

STAR_QUERY_SQL = f"""{_STAR}
SELECT p.commodity, tr.feature_desc, tr.display_desc, count(*) AS lines,
       CAST(sum(f.dollar_sales) AS DECIMAL(22,2)) AS dollar_sales, CAST(sum(f.units) AS BIGINT) AS units,
       count(*) FILTER (WHERE f.coupon = 1) AS coupon_lines,
       count(DISTINCT CASE WHEN f.basket <> -1 THEN f.basket END) AS baskets
FROM sales_fact f LEFT JOIN dim_product p USING (product_key) LEFT JOIN dim_trade tr USING (trade_key)
GROUP BY ALL"""

WAREHOUSE_REFRESH_SQL = f"""{_STAR}
SELECT 'silver_transactions' AS table_name, count(*) AS row_count FROM silver_txn
UNION ALL SELECT 'silver_products', count(*) FROM silver_products
UNION ALL SELECT 'silver_promotions', count(*) FROM silver_promotions
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_household', count(*) FROM dim_household
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_trade', count(*) FROM dim_trade
UNION ALL SELECT 'sales_fact', count(*) FROM sales_fact"""


_FIRST_MARKS = """first_marks AS (
    SELECT TRY_CAST(transactions.last_day AS BIGINT) AS d, TRY_CAST(promo_lookup.last_week AS BIGINT) AS w
    FROM load_marks ORDER BY run_id LIMIT 1)"""

TRANSACTIONS_INCREMENTAL_EXTRACT_SQL = f"""WITH {_FIRST_MARKS}
SELECT upc, dollar_sales, units, time_of_transaction, geography, week, household, store, basket,
       day, coupon, '20990101000000' AS batch_id
FROM txn_lines, first_marks
WHERE regexp_full_match(trim(day), '[+-]?[0-9]+') AND TRY_CAST(trim(day) AS BIGINT) > d"""

TRANSACTIONS_BACKFILL_SQL = f"""WITH {_FIRST_MARKS},
source AS (SELECT * EXCLUDE (batch_id) FROM txn_lines),
landed AS (SELECT DISTINCT * EXCLUDE (batch_id) FROM txn_lines
           WHERE batch_id <= (SELECT min(run_id) FROM load_marks))
SELECT s.*, '20990101000000' AS batch_id FROM source s, first_marks
WHERE NOT coalesce(regexp_full_match(trim(day), '[+-]?[0-9]+') AND TRY_CAST(trim(day) AS BIGINT) > d, false)
  AND NOT EXISTS (SELECT 1 FROM landed l WHERE hash(l) = hash(s) AND l IS NOT DISTINCT FROM s)"""

PROMOTIONS_INCREMENTAL_EXTRACT_SQL = f"""WITH {_FIRST_MARKS}
SELECT upc, store, week, feature_desc, display_desc, geography, '20990101000000' AS batch_id
FROM promo_lookup, first_marks WHERE week > w"""

PRODUCTS_FULL_EXTRACT_SQL = """
SELECT upc, product_description, commodity, brand, product_size,
       'full_load_20990101000000' AS batch_id
FROM product_lookup WHERE batch_id = (SELECT max(batch_id) FROM product_lookup)"""

WATERMARK_READ_SQL = """
SELECT transactions.last_day AS last_day, product_lookup.last_full_load AS last_full_load,
       promo_lookup.last_week AS last_week
FROM load_marks ORDER BY run_id DESC LIMIT 1"""

WATERMARK_COMMIT_SQL = """
SELECT transactions, product_lookup, promo_lookup FROM load_marks ORDER BY run_id DESC LIMIT 1"""

WATERMARK_ADVANCE_SQL = """
WITH prev AS (
    SELECT TRY_CAST(transactions.last_day AS BIGINT) AS d, TRY_CAST(promo_lookup.last_week AS BIGINT) AS w
    FROM load_marks ORDER BY run_id LIMIT 1),
t AS (SELECT max(CASE WHEN regexp_full_match(trim(day), '[+-]?[0-9]+') THEN TRY_CAST(trim(day) AS BIGINT) END) AS d
      FROM txn_lines WHERE batch_id = '20260112021411'),
p AS (SELECT max(CASE WHEN week BETWEEN 1 AND 104 THEN week END) AS w
      FROM promo_lookup WHERE batch_id = '20260112021411')
SELECT CAST(greatest(prev.d, coalesce(t.d, prev.d)) AS VARCHAR) AS last_day,
       '2026-01-12 02:14:11' AS last_full_load,
       CAST(greatest(prev.w, coalesce(p.w, prev.w)) AS VARCHAR) AS last_week
FROM prev, t, p"""

BRONZE_SCAN_SQL = "SELECT * FROM txn_lines"
BRONZE_BATCH_WRITE_SQL = "SELECT * FROM txn_lines"

BRONZE_DATED_WRITE_SQL = """
SELECT *, CAST(year(strptime(batch_id, '%Y%m%d%H%M%S')) AS INTEGER) AS landed_year,
       CAST(month(strptime(batch_id, '%Y%m%d%H%M%S')) AS INTEGER) AS landed_month,
       CAST(day(strptime(batch_id, '%Y%m%d%H%M%S')) AS INTEGER) AS landed_day
FROM promo_lookup"""

CSV_BRONZE_SCAN_SQL = """
SELECT nullif(upc, '') AS upc, nullif(dollar_sales, '') AS dollar_sales, units,
       nullif(time_of_transaction, '') AS time_of_transaction, geography, week,
       nullif(household, '') AS household, nullif(store, '') AS store, nullif(basket, '') AS basket,
       nullif(day, '') AS day, coupon, nullif(batch_id, '') AS batch_id
FROM txn_lines"""

NEW_MEMBERS_SQL = f"""WITH {_TYPED_LINES.strip()},
latest AS (SELECT max(batch_id) AS b FROM txn_lines)
SELECT household, min(geography) AS geography FROM lines, latest WHERE batch_id = b
  AND household NOT IN (SELECT household FROM lines, latest WHERE batch_id < b AND household IS NOT NULL)
GROUP BY household"""

SURROGATE_KEYS_INCREMENTAL_SQL = f"""WITH {_TYPED_LINES_BY_BATCH.strip()},
per_batch AS (SELECT household, batch_id, min(geography) AS geography FROM lines GROUP BY ALL),
firsts AS (SELECT household, min(batch_id) AS first_batch FROM per_batch GROUP BY household)
SELECT f.household, p.geography,
       row_number() OVER (ORDER BY f.first_batch, f.household ASC NULLS LAST) AS household_key
FROM firsts f JOIN per_batch p ON f.household IS NOT DISTINCT FROM p.household AND f.first_batch = p.batch_id"""

SILVER_TRANSACTIONS_INCREMENTAL_SQL = f"WITH {_TYPED_LINES_BY_BATCH.strip()}\nSELECT * FROM silver_txn"
BRONZE_STREAM_REFRESH_SQL = SILVER_TRANSACTIONS_INCREMENTAL_SQL

DIM_PRODUCT_UPDATE_SQL = f"""WITH {_SILVER_PRODUCTS.strip()},
firsts AS (SELECT CASE WHEN length(CAST(upc AS VARCHAR)) < 10 THEN lpad(CAST(upc AS VARCHAR), 10, '0')
                       ELSE CAST(upc AS VARCHAR) END AS upc, min(batch_id) AS first_batch
           FROM product_lookup GROUP BY 1)
SELECT s.*, row_number() OVER (ORDER BY f.first_batch, s.upc ASC NULLS LAST) AS product_key
FROM silver_products s JOIN firsts f ON s.upc IS NOT DISTINCT FROM f.upc"""

STREAMING_DEDUP_LINES_SQL = """
SELECT upc, dollar_sales, units, time_of_transaction, geography, week, household, store, basket,
       day, coupon, min(batch_id) AS first_batch_id
FROM txn_lines GROUP BY ALL"""

STREAMING_STORE_WEEK_SALES_SQL = f"""
WITH v AS (
    SELECT DISTINCT upc, dollar_sales, units, time_of_transaction, geography, week, household,
           store, basket, day, coupon
    FROM txn_lines
    WHERE regexp_full_match(trim(upc), '{_NUMBER}')
      AND TRY_CAST(trim(dollar_sales) AS DECIMAL(12,2)) IS NOT NULL
      AND coupon IS NOT NULL AND geography IN (1, 2) AND week IS NOT NULL
      AND regexp_full_match(trim(store), '[+-]?[0-9]+') AND TRY_CAST(trim(store) AS BIGINT) IS NOT NULL)
SELECT TRY_CAST(trim(store) AS BIGINT) AS store, week, count(*) AS lines,
       CAST(sum(coalesce(units, 0)) AS BIGINT) AS units,
       CAST(sum(TRY_CAST(trim(dollar_sales) AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS dollar_sales
FROM v GROUP BY 1, 2"""

PRODUCT_SNAPSHOT_DIFF_SQL = """
WITH rows_ AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id, upc ORDER BY
            product_description ASC NULLS LAST, commodity ASC NULLS LAST, brand ASC NULLS LAST,
            product_size ASC NULLS LAST) AS rn
        FROM product_lookup WHERE upc IS NOT NULL) WHERE rn = 1),
snaps AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS prev FROM (SELECT DISTINCT batch_id FROM product_lookup)),
pairs AS (SELECT batch_id AS cur, prev FROM snaps WHERE prev IS NOT NULL),
c AS (SELECT p.cur, r.* FROM pairs p JOIN rows_ r ON r.batch_id = p.cur),
o AS (SELECT p.cur, r.* FROM pairs p JOIN rows_ r ON r.batch_id = p.prev)
SELECT coalesce(c.cur, o.cur) AS batch_id, coalesce(c.upc, o.upc) AS upc,
       CASE WHEN o.upc IS NULL THEN 'added' WHEN c.upc IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM c FULL JOIN o ON c.cur = o.cur AND c.upc = o.upc
WHERE o.upc IS NULL OR c.upc IS NULL
   OR c.product_description IS DISTINCT FROM o.product_description
   OR c.commodity IS DISTINCT FROM o.commodity OR c.brand IS DISTINCT FROM o.brand
   OR c.product_size IS DISTINCT FROM o.product_size"""

REPLENISHMENT_DUE_SQL = f"""{_STAR},
bought AS (SELECT DISTINCT t.household, p.commodity, t.day FROM silver_txn t
           JOIN silver_products p ON p.upc = t.upc WHERE t.household <> -1 AND t.day IS NOT NULL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY household, commodity ORDER BY day) AS gap
         FROM bought)
SELECT household, commodity, count(*) AS purchases, max(day) AS last_day,
       CAST(median(gap) AS DOUBLE) AS usual_interval, max(day) + median(gap) AS due_day,
       (SELECT max(day) FROM bought) - max(day) - median(gap) AS days_overdue
FROM gaps GROUP BY household, commodity HAVING count(*) > 1"""

COUPON_TRIAL_REPEAT_SQL = f"""{_STAR}{_FP},
bought AS (SELECT household, commodity, brand, day, coupon FROM fph JOIN dim_time USING (time_key)
           WHERE household <> -1 AND day IS NOT NULL),
trial AS (SELECT household, commodity, brand, min(day) AS first_day FROM bought GROUP BY ALL),
kind AS (SELECT t.household, t.commodity, t.brand,
                bool_or(b.coupon = 1 AND b.day = first_day) AS with_coupon,
                bool_or(b.coupon = 0 AND b.day > first_day) AS repeats
         FROM trial t JOIN bought b USING (household, commodity, brand) GROUP BY ALL)
SELECT commodity, brand, count(*) FILTER (with_coupon) AS coupon_trials,
       count(*) FILTER (with_coupon AND repeats) AS coupon_repeats,
       coupon_repeats / nullif(coupon_trials, 0) AS coupon_repeat_rate,
       count(*) FILTER (NOT with_coupon) AS plain_trials,
       count(*) FILTER (NOT with_coupon AND repeats) AS plain_repeats,
       plain_repeats / nullif(plain_trials, 0) AS plain_repeat_rate
FROM kind GROUP BY commodity, brand"""

PRODUCT_RECOMMENDATIONS_SQL = f"""WITH {_TYPED_LINES.strip()},
bought AS (SELECT DISTINCT household, upc FROM silver_txn WHERE household <> -1),
buyers AS (SELECT upc, count(*) AS n FROM bought GROUP BY upc),
alike AS (SELECT a.upc, b.upc AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS similarity
          FROM bought a JOIN bought b ON a.household = b.household AND a.upc <> b.upc
          JOIN buyers x ON x.upc = a.upc JOIN buyers y ON y.upc = b.upc GROUP BY a.upc, b.upc),
scores AS (SELECT household, other AS upc, round(sum(similarity), 6) AS score
           FROM bought JOIN alike USING (upc) GROUP BY household, other)
SELECT household, CAST(row_number() OVER (PARTITION BY household ORDER BY score DESC, upc) AS INTEGER)
       AS rank, upc, score
FROM scores ANTI JOIN bought USING (household, upc) WHERE score > 0 QUALIFY rank <= 10"""

PRICE_ELASTICITY_SQL = f"""{_STAR}{_FP},
week_sales AS (SELECT upc, store, week, sum(units) AS quantity,
                      round(CAST(sum(dollar_sales) AS DOUBLE) / sum(units) + 1e-9, 2) AS price
               FROM fp JOIN dim_store USING (store_key) JOIN dim_time USING (time_key)
               WHERE coupon = 0 AND trade_key IS NULL AND dollar_sales > 0 AND units > 0
                 AND store <> -1 AND week IS NOT NULL GROUP BY upc, store, week),
logs AS (SELECT upc, store, price, ln(price) AS x, ln(quantity) AS y FROM week_sales WHERE price > 0),
centred AS (SELECT upc, store, x - avg(x) OVER s AS x, y - avg(y) OVER s AS y,
                   min(price) OVER s < max(price) OVER s AS varies
            FROM logs WINDOW s AS (PARTITION BY upc, store)),
slopes AS (SELECT upc, count(*) AS observations, count(DISTINCT store) AS stores,
                  CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS slope, sum(x * x) AS spread
           FROM centred GROUP BY upc),
misses AS (SELECT upc, sum((y - slope * x) ** 2) AS missed FROM centred JOIN slopes USING (upc) GROUP BY upc)
SELECT upc, observations, stores, round(slope, 4) AS elasticity,
       CASE WHEN slope IS NOT NULL AND observations - stores > 1
            THEN round(sqrt(missed / (observations - stores - 1) / spread), 4) END AS std_error
FROM slopes JOIN misses USING (upc)"""

SUSPECTED_STOCKOUTS_SQL = f"""WITH {_TYPED_LINES.strip()},
lines_known AS (SELECT * FROM silver_txn WHERE store <> -1 AND week IS NOT NULL),
open_weeks AS (SELECT DISTINCT store, week FROM lines_known),
since AS (SELECT store, upc, min(week) AS first_week, sum(units) AS units FROM lines_known GROUP BY ALL),
shelf AS (SELECT s.store, s.upc, s.units, o.week,
                 EXISTS (SELECT 1 FROM lines_known l WHERE l.store = s.store AND l.upc = s.upc
                                                       AND l.week = o.week) AS sold
          FROM since s JOIN open_weeks o ON o.store = s.store AND o.week >= s.first_week),
stretches AS (SELECT *, count(*) FILTER (sold) OVER (PARTITION BY store, upc ORDER BY week) AS stretch,
                     count(*) OVER (PARTITION BY store, upc) AS n,
                     count(*) FILTER (sold) OVER (PARTITION BY store, upc) AS n_sold FROM shelf)
SELECT store, upc, min(week) AS from_week, max(week) AS to_week, CAST(count(*) AS INTEGER) AS gap_weeks,
       max(week) = (SELECT max(week) FROM open_weeks o WHERE o.store = stretches.store) AS ongoing,
       pow(1 - n_sold / n, count(*)) AS chance, count(*) * units / (n - count(*)) AS missed_units
FROM stretches WHERE NOT sold GROUP BY store, upc, stretch, n, n_sold, units HAVING chance < 0.002"""

BRAND_SALES_AS_SOLD_SQL = f"""WITH {_TYPED_LINES.strip()},
snapshots AS (
    SELECT CASE WHEN length(CAST(upc AS VARCHAR)) < 10 THEN lpad(CAST(upc AS VARCHAR), 10, '0')
                ELSE CAST(upc AS VARCHAR) END AS upc, replace(batch_id, 'full_load_', '') AS run,
           CASE WHEN commodity IN ('pasta', 'pasta sauce', 'syrups', 'pancake mixes') THEN commodity
                ELSE 'Unknown' END AS commodity, coalesce(brand, 'Unknown') AS brand
    FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, upc ORDER BY product_description, commodity,
                                       brand, product_size) AS rn
          FROM product_lookup WHERE upc IS NOT NULL) WHERE rn = 1),
runs AS (SELECT day, coalesce(
             (SELECT min(run_id) FROM load_marks WHERE TRY_CAST(transactions.last_day AS INTEGER) >= d.day),
             (SELECT max(run_id) FROM load_marks)) AS run
         FROM (SELECT DISTINCT day FROM silver_txn WHERE day IS NOT NULL) d),
sold AS (SELECT upc, run, dollar_sales, units FROM silver_txn JOIN runs USING (day)),
labels AS (
    SELECT r.upc, r.run, coalesce(arg_max({{'c': commodity, 'b': brand}}, s.run) FILTER (s.run <= r.run),
                                  arg_min({{'c': commodity, 'b': brand}}, s.run)) AS then_,
           arg_max({{'c': commodity, 'b': brand}}, s.run) AS now_
    FROM (SELECT DISTINCT upc, run FROM sold) r JOIN snapshots s ON s.upc = r.upc GROUP BY r.upc, r.run),
both_ AS (SELECT then_ AS l, dollar_sales AS d1, units AS u1, NULL AS d2, NULL AS u2
          FROM sold JOIN labels USING (upc, run)
          UNION ALL SELECT now_, NULL, NULL, dollar_sales, units FROM sold JOIN labels USING (upc, run))
SELECT l.c AS commodity, l.b AS brand,
       coalesce(sum(d1), 0) AS dollar_sales_as_sold, coalesce(sum(u1), 0) AS units_as_sold,
       coalesce(sum(d2), 0) AS dollar_sales_today, coalesce(sum(u2), 0) AS units_today
FROM both_ GROUP BY l"""

_BASKET_VALUES = {c: f"CASE WHEN {c} IN (1, 2) THEN {c} END" if c == "geography" else c for c in (
    "household", "store", "geography", "week", "day", "time_of_transaction")}
TRANSACTIONS_REPAIR_SQL = rf"""WITH {_SILVER_PRODUCTS.strip()},
typed AS ({ENFORCE_TYPES_SQL.replace("trim(dollar_sales)", "regexp_replace(trim(dollar_sales), '^[$]', '')")
           .replace("SELECT upc,", "SELECT starts_with(trim(dollar_sales), '$') AS signed, upc,")}),
agreed AS (SELECT basket, {", ".join(
    f"CASE WHEN count(DISTINCT {v}) = 1 THEN any_value({v}) END AS b_{c}" for c, v in _BASKET_VALUES.items())}
           FROM typed WHERE basket IS NOT NULL GROUP BY basket),
coded AS (SELECT typed.*, p.upc AS code FROM typed LEFT JOIN silver_products p
          ON NOT regexp_full_match(trim(typed.upc), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         AND regexp_matches(typed.upc, '[0-9]')
         AND p.upc = lpad(regexp_replace(typed.upc, '[^0-9]', '', 'g'),
                          CAST(greatest(10, length(regexp_replace(typed.upc, '[^0-9]', '', 'g'))) AS INTEGER), '0'))
SELECT coalesce(code, upc) AS upc, dollar_sales, units, coupon, basket, batch_id, {", ".join(
    f"coalesce({v}, b_{c}, {c}) AS {c}" for c, v in _BASKET_VALUES.items())},
       list_sort(list_filter([CASE WHEN code IS NOT NULL THEN 'upc' END,
                    CASE WHEN signed AND dollar_sales IS NOT NULL THEN 'dollar_sales' END, {", ".join(
    f"CASE WHEN ({v}) IS NULL AND b_{c} IS NOT NULL THEN '{c}' END" for c, v in _BASKET_VALUES.items())}],
                   lambda x: x IS NOT NULL)) AS repaired
FROM coded LEFT JOIN agreed USING (basket)"""

CHECKS: dict[str, str] = {
    "price_elasticity": PRICE_ELASTICITY_SQL,
    "suspected_stockouts": SUSPECTED_STOCKOUTS_SQL,
    "brand_sales_as_sold": BRAND_SALES_AS_SOLD_SQL,
    "transactions_repair": TRANSACTIONS_REPAIR_SQL,
    "silver_transactions": SILVER_TRANSACTIONS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_promotions": SILVER_PROMOTIONS_SQL,
    "dim_time": DIM_TIME_SQL,
    "dim_household": DIM_HOUSEHOLD_SQL,
    "dim_trade": DIM_TRADE_SQL,
    "sales_fact": SALES_FACT_SQL,
    "size_to_ounces": SIZE_TO_OUNCES_SQL,
    "household_penetration": HOUSEHOLD_PENETRATION_SQL,
    "coupon_effectiveness": COUPON_EFFECTIVENESS_SQL,
    "store_weekly_sales": STORE_WEEKLY_SALES_SQL,
    "basket_summary": BASKET_SUMMARY_SQL,
    "household_spend_profile": HOUSEHOLD_SPEND_PROFILE_SQL,
    "dedup_rows": DEDUP_ROWS_SQL,
    "parse_hhmm": PARSE_HHMM_SQL,
    "relanded_lines_report": RELANDED_LINES_REPORT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "brand_loyalty": BRAND_LOYALTY_SQL,
    "commodity_cross_shopping": COMMODITY_CROSS_SHOPPING_SQL,
    "sales_trend": SALES_TREND_SQL,
    "promotion_sales_by_feature_display": PROMOTION_SALES_BY_FEATURE_DISPLAY_SQL,
    "promotion_lift": PROMOTION_LIFT_SQL,
    "promotion_halo": PROMOTION_HALO_SQL,
    "top_products_by_commodity": TOP_PRODUCTS_BY_COMMODITY_SQL,
    "time_of_day_profile": TIME_OF_DAY_PROFILE_SQL,
    "sales_rollup": SALES_ROLLUP_SQL,
    "price_per_ounce": PRICE_PER_OUNCE_SQL,
    "fact_reconciliation": FACT_RECONCILIATION_SQL,
    "orphan_fact_keys": ORPHAN_FACT_KEYS_SQL,
    "household_cohort_retention": HOUSEHOLD_COHORT_RETENTION_SQL,
    "household_geography_conflicts": HOUSEHOLD_GEOGRAPHY_CONFLICTS_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "filter_week_range": FILTER_WEEK_RANGE_SQL,
    "whitelist_commodity": WHITELIST_COMMODITY_SQL,
    "filter_domain": FILTER_DOMAIN_SQL,
    "filter_numeric_upc": FILTER_NUMERIC_UPC_SQL,
    "fill_defaults": FILL_DEFAULTS_SQL,
    "fill_sentinel": FILL_SENTINEL_SQL,
    "pad_upc": PAD_UPC_SQL,
    "normalize_promo_text": NORMALIZE_PROMO_TEXT_SQL,
    "fix_description_spelling": FIX_DESCRIPTION_SPELLING_SQL,
    "clean_size_label": CLEAN_SIZE_LABEL_SQL,
    "enforce_types": ENFORCE_TYPES_SQL,
    "impute_mean": IMPUTE_MEAN_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "lookup_null_profile": LOOKUP_NULL_PROFILE_SQL,
    "key_length_check": KEY_LENGTH_CHECK_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "distinct_value_sample": DISTINCT_VALUE_SAMPLE_SQL,
    "dedup_by_key": DEDUP_BY_KEY_SQL,
    "transaction_hash_key": TRANSACTION_HASH_KEY_SQL,
    "upsert_by_key": UPSERT_BY_KEY_SQL,
    "star_query": STAR_QUERY_SQL,
    "warehouse_refresh": WAREHOUSE_REFRESH_SQL,
    "transactions_incremental_extract": TRANSACTIONS_INCREMENTAL_EXTRACT_SQL,
    "transactions_backfill": TRANSACTIONS_BACKFILL_SQL,
    "transactions_quarantine": TRANSACTIONS_QUARANTINE_SQL,
    "promotions_incremental_extract": PROMOTIONS_INCREMENTAL_EXTRACT_SQL,
    "products_full_extract": PRODUCTS_FULL_EXTRACT_SQL,
    "watermark_read": WATERMARK_READ_SQL,
    "watermark_commit": WATERMARK_COMMIT_SQL,
    "watermark_advance": WATERMARK_ADVANCE_SQL,
    "bronze_scan": BRONZE_SCAN_SQL,
    "bronze_batch_write": BRONZE_BATCH_WRITE_SQL,
    "bronze_dated_write": BRONZE_DATED_WRITE_SQL,
    "csv_bronze_scan": CSV_BRONZE_SCAN_SQL,
    "new_members": NEW_MEMBERS_SQL,
    "surrogate_keys_incremental": SURROGATE_KEYS_INCREMENTAL_SQL,
    "silver_transactions_incremental": SILVER_TRANSACTIONS_INCREMENTAL_SQL,
    "dim_product_update": DIM_PRODUCT_UPDATE_SQL,
    "product_snapshot_diff": PRODUCT_SNAPSHOT_DIFF_SQL,
}
