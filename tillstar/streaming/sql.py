"""DuckDB reference queries for the tests. Each computes a stream's expected result from its entire feed."""

from tillstar.plans.quality.sql import (
    ERROR_COUNTS,
    SALES_COLUMNS,
    SALES_KEY,
    with_feeds,
)
from tillstar.plans.reporting.sql import REVENUE, UNITS

_MICROSECONDS_PER_HOUR = "3600000000"
_LATEST_SALE_FILTER = f"""QUALIFY row_number() OVER (
    PARTITION BY {SALES_KEY} ORDER BY recu_le DESC NULLS LAST, montant DESC, quantite DESC) = 1"""

STREAM_SALES_UPSERT = f"""{with_feeds("ventes")}
    SELECT {SALES_COLUMNS} FROM (FROM fact_ventes UNION ALL BY NAME FROM valid_ventes) {_LATEST_SALE_FILTER}"""

STREAM_CUSTOMER_UPSERT = f"""{with_feeds("clients")}
    SELECT client_id, nom, age, ville, categorie_client
    FROM (FROM dim_clients UNION ALL BY NAME FROM valid_clients)
    QUALIFY row_number() OVER (
        PARTITION BY client_id
        ORDER BY recu_le DESC NULLS LAST, nom DESC, age DESC, ville DESC NULLS FIRST, categorie_client DESC) = 1"""

STREAM_DAILY_STORE_REVENUE = f"""{with_feeds("ventes")}
    SELECT magasin_id, date_id, count(*) AS sales_rows, count(DISTINCT client_id) AS baskets,
           {UNITS} AS units, {REVENUE} AS revenue
    FROM (FROM valid_ventes {_LATEST_SALE_FILTER}) GROUP BY ALL"""

STREAM_TRENDING_PRODUCTS = f"""{with_feeds("ventes")},
    counts AS (
        SELECT window_start, produit_id, count(*) AS purchases
        FROM (SELECT DISTINCT {SALES_KEY}, date_id - unnest(range(7))::INT AS window_start FROM valid_ventes)
        GROUP BY ALL)
    SELECT window_start,
           (row_number() OVER (PARTITION BY window_start ORDER BY -purchases, produit_id))::INT AS window_rank,
           produit_id, purchases
    FROM counts QUALIFY window_rank <= 10"""

STREAM_FEED_QUALITY = f"""{with_feeds("ventes")}
    SELECT make_timestamp(floor(epoch_us(recu_le) / {_MICROSECONDS_PER_HOUR})::BIGINT * {_MICROSECONDS_PER_HOUR}) AS hour_start,
           count(*) AS rows_read, {ERROR_COUNTS}, count(*) FILTER (faults = '' AND lacking = '') AS valid_rows,
           (incomplete + over_limit + orphaned) / rows_read AS bad_share
    FROM triaged_ventes GROUP BY 1"""

STREAM_STORE_SILENCES = f"""{with_feeds("ventes")}
    SELECT magasin_id, lag(seen) OVER (PARTITION BY magasin_id ORDER BY seen) AS silent_from, seen AS resumed_at
    FROM (SELECT magasin_id, make_timestamp(epoch_us(recu_le)) AS seen
          FROM screened_ventes SEMI JOIN dim_magasins USING (magasin_id))
    QUALIFY resumed_at > silent_from + INTERVAL 72 HOUR"""

STREAM_SALES_AWAIT_CUSTOMER = f"""{with_feeds("ventes", "clients")},
    sales AS (
        SELECT {SALES_KEY}, make_timestamp(epoch_us(min(recu_le))) AS sale_seen
        FROM screened_ventes ANTI JOIN dim_clients USING (client_id) WHERE faults = '' GROUP BY ALL),
    records AS (
        SELECT client_id, make_timestamp(epoch_us(min(recu_le))) AS customer_seen
        FROM valid_clients GROUP BY ALL)
    SELECT s.*, customer_seen,
           CASE WHEN customer_seen <= sale_seen THEN 'ready' WHEN customer_seen > sale_seen THEN 'waited'
                ELSE 'unmatched' END AS status
    FROM sales s
    LEFT JOIN records r ON r.client_id = s.client_id AND customer_seen <= sale_seen + INTERVAL 720 HOUR"""
