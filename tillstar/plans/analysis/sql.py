"""Brute-force DuckDB SQL reference queries used to test the analyses that have exact results."""

from tillstar.plans.reporting.sql import (
    AGE_BAND,
    BASKETS,
    CATALOGUE_REVENUE,
    MONTH,
    REVENUE,
    UNITS,
)

_SALES_WITH_PRODUCTS = "fact_ventes JOIN dim_produits USING (produit_id)"
_TRADING_DAYS = "(SELECT DISTINCT date_id FROM fact_ventes)"
_LAST_DAY = "(SELECT max(date_id) FROM fact_ventes)"
_DAILY_STORE_REVENUE = (
    f"(SELECT magasin_id, date_id, {REVENUE} AS revenue FROM fact_ventes GROUP BY ALL)"
)


def percentile_sql(column: str, percent: int) -> str:
    """Return a SQL aggregate for the nearest-rank percentile, at ascending position ceil(n * percent / 100)."""
    return (
        f"list({column} ORDER BY {column})[(count({column}) * {percent} + 99) // 100]"
    )


STORE_REVENUE_TREND = f"""
    WITH days AS (
        SELECT magasin_id, unnest(generate_series(min(date_id), max(date_id), INTERVAL 1 DAY))::DATE AS date_id
        FROM fact_ventes GROUP BY magasin_id),
    filled AS (
        SELECT magasin_id, date_id, {REVENUE} AS revenue
        FROM days LEFT JOIN fact_ventes USING (magasin_id, date_id) GROUP BY ALL)
    SELECT *, (sum(revenue) OVER (store ROWS 6 PRECEDING))::DECIMAL(22,2) AS revenue_7d,
           (sum(revenue) OVER (store ROWS 27 PRECEDING))::DECIMAL(22,2) AS revenue_28d,
           (sum(revenue) OVER store_year)::DECIMAL(22,2) AS revenue_ytd
    FROM filled WINDOW store AS (PARTITION BY magasin_id ORDER BY date_id),
                       store_year AS (PARTITION BY magasin_id, year(date_id) ORDER BY date_id)"""

LIKE_FOR_LIKE_GROWTH = f"""
    WITH months AS (
        SELECT magasin_id, region, {MONTH} AS m, {REVENUE} AS r
        FROM fact_ventes JOIN dim_magasins USING (magasin_id) GROUP BY ALL)
    SELECT a.region, a.m AS month_start, count(*) AS stores, sum(a.r)::DECIMAL(22,2) AS revenue,
           sum(b.r)::DECIMAL(22,2) AS previous_revenue, sum(a.r - b.r)::DOUBLE / nullif(sum(b.r), 0) AS growth
    FROM months a JOIN months b ON a.magasin_id = b.magasin_id AND a.m = b.m + INTERVAL 1 YEAR GROUP BY ALL"""

REVENUE_PER_SQUARE_METRE = f"""
    SELECT magasin_id, annee, region, revenue, selling_days,
           CASE WHEN area > 0 THEN revenue::DOUBLE / area END AS revenue_per_m2,
           revenue_per_m2 * sum(area) FILTER (area > 0) OVER peers
               / nullif(sum(revenue) FILTER (area > 0) OVER peers, 0) AS region_index
    FROM (SELECT magasin_id, year(date_id)::INT AS annee, region, surface_m2 AS area, {REVENUE} AS revenue,
                 count(DISTINCT date_id) AS selling_days
          FROM fact_ventes JOIN dim_magasins USING (magasin_id) GROUP BY ALL)
    WINDOW peers AS (PARTITION BY region, annee)"""

STORE_SALES_GAPS = f"""
    SELECT *, (gap_end - gap_start + 1)::INT AS gap_days,
           (SELECT count(*) FROM {_TRADING_DAYS} WHERE date_id BETWEEN gap_start AND gap_end)::INT AS chain_selling_days
    FROM (SELECT magasin_id, date_id + 1 AS gap_start,
                 lead(date_id) OVER (PARTITION BY magasin_id ORDER BY date_id) - 1 AS gap_end
          FROM {_DAILY_STORE_REVENUE})
    WHERE gap_days >= 7"""

DAILY_REVENUE_ANOMALIES = f"""
    WITH days AS (SELECT *, isodow(date_id) AS weekday FROM {_DAILY_STORE_REVENUE}),
    centres AS (
        SELECT magasin_id, weekday, {percentile_sql("revenue", 50)} AS median_revenue
        FROM days GROUP BY ALL HAVING count(*) >= 8),
    distances AS (SELECT *, abs(revenue - median_revenue) AS distance FROM days NATURAL JOIN centres),
    spreads AS (
        SELECT magasin_id, weekday, {percentile_sql("distance", 50)}::DECIMAL(22,2) AS median_deviation
        FROM distances GROUP BY ALL)
    SELECT magasin_id, date_id, revenue, median_revenue, median_deviation,
           if(revenue > median_revenue, 'high', 'low') AS direction
    FROM distances NATURAL JOIN spreads WHERE median_deviation > 0 AND distance > 5 * median_deviation"""

LIST_PRICE_GAP = f"""
    SELECT magasin_id, {MONTH} AS month_start, count(*) AS priced_rows, {REVENUE} AS revenue,
           sum(listed) AS list_value, sum(montant)::DOUBLE / nullif(sum(listed), 0) AS paid_ratio,
           count(*) FILTER (montant * 10 < listed * 9) AS below_rows,
           count(*) FILTER (montant * 10 > listed * 11) AS above_rows
    FROM (SELECT *, quantite * prix_ht::DECIMAL(28,4) AS listed FROM {_SALES_WITH_PRODUCTS})
    WHERE prix_ht > 0 AND quantite IS NOT NULL AND montant IS NOT NULL GROUP BY ALL"""

STORE_CUSTOMER_OVERLAP = """
    WITH patrons AS (
        SELECT *, count(*) OVER (PARTITION BY magasin_id) AS n
        FROM (SELECT DISTINCT magasin_id, client_id FROM fact_ventes))
    SELECT a.magasin_id AS magasin_a, b.magasin_id AS magasin_b, a.n AS customers_a, b.n AS customers_b,
           count(*) AS shared_customers, count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM patrons a JOIN patrons b USING (client_id) WHERE a.magasin_id < b.magasin_id GROUP BY 1, 2, 3, 4"""

PRODUCT_ABC_CLASSES = f"""
    SELECT produit_id, revenue, row_pos, reached::DOUBLE / nullif(total, 0) AS cumulative_share,
           CASE WHEN (reached - revenue) * 100 < total * 80 THEN 'A'
                WHEN (reached - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM (SELECT *, row_number() OVER best AS row_pos, sum(revenue) OVER best AS reached,
                 sum(revenue) OVER () AS total
          FROM {CATALOGUE_REVENUE} WINDOW best AS (ORDER BY revenue DESC, produit_id))"""

SUPPLIER_SHARE = f"""
    SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY annee, categorie), 0) AS share,
           (rank() OVER (PARTITION BY annee, categorie ORDER BY revenue DESC))::INT AS supplier_rank
    FROM (SELECT year(date_id)::INT AS annee, categorie, fournisseur, count(DISTINCT produit_id) AS products,
                 {REVENUE} AS revenue
          FROM {_SALES_WITH_PRODUCTS} GROUP BY ALL)"""

PRICE_VOLUME_BRIDGE = f"""
    WITH years AS (
        SELECT categorie, produit_id, year(date_id)::INT AS annee, sum(montant) AS r, sum(quantite) AS u
        FROM {_SALES_WITH_PRODUCTS} WHERE quantite > 0 AND montant IS NOT NULL GROUP BY ALL)
    SELECT coalesce(a.categorie, b.categorie) AS categorie, coalesce(b.annee, a.annee + 1) AS annee,
           coalesce(sum(a.r) FILTER (b.u > 0), 0)::DECIMAL(22,2) AS kept_previous,
           coalesce(sum(b.r) FILTER (a.u > 0), 0)::DECIMAL(22,2) AS kept_current,
           (sum(b.r) - kept_current)::DECIMAL(22,2) AS new_revenue,
           (sum(a.r) - kept_previous)::DECIMAL(22,2) AS dropped_revenue,
           sum(b.u * a.r::DOUBLE / a.u) / nullif(kept_previous, 0) AS volume_index,
           kept_current / nullif(sum(b.u * a.r::DOUBLE / a.u), 0) AS price_index
    FROM years a FULL JOIN years b ON a.produit_id = b.produit_id AND a.annee + 1 = b.annee
    GROUP BY 1, 2 HAVING count(a.u) > 0 AND count(b.u) > 0"""

PRICE_ELASTICITY = f"""
    SELECT categorie, count(*) AS sales_rows, count(DISTINCT produit_id) AS products,
           CASE WHEN sum(dx * dx) >= 1e-9 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
    FROM (SELECT *, x - avg(x) OVER (PARTITION BY produit_id) AS dx,
                 y - avg(y) OVER (PARTITION BY produit_id) AS dy
          FROM (SELECT *, ln(montant::DOUBLE / quantite) AS x, ln(quantite) AS y
                FROM {_SALES_WITH_PRODUCTS} WHERE quantite > 0 AND montant > 0))
    GROUP BY categorie"""

PRODUCT_REPURCHASE = f"""
    SELECT produit_id, count(DISTINCT client_id) AS buyers,
           count(DISTINCT client_id) FILTER (gap > 0) AS repeat_buyers, count(gap) AS gaps,
           avg(gap) AS mean_gap_days, {percentile_sql("gap", 50)}::INT AS median_gap_days
    FROM (SELECT *, date_id - lag(date_id) OVER (PARTITION BY produit_id, client_id ORDER BY date_id) AS gap
          FROM (SELECT DISTINCT produit_id, client_id, date_id FROM fact_ventes))
    GROUP BY produit_id"""

_DAILY_CATEGORY_UNITS = f"""(
    SELECT c.categorie, d.date_id, {UNITS} AS units
    FROM (SELECT DISTINCT categorie FROM {_SALES_WITH_PRODUCTS}) c JOIN {_TRADING_DAYS} d ON true
    LEFT JOIN (FROM {_SALES_WITH_PRODUCTS}) s ON s.categorie IS NOT DISTINCT FROM c.categorie AND s.date_id = d.date_id
    GROUP BY ALL)"""

CATEGORY_DEMAND_CORRELATION = f"""
    WITH series AS {_DAILY_CATEGORY_UNITS}
    SELECT a.categorie AS categorie_a, b.categorie AS categorie_b, count(*) AS day_count,
           CASE WHEN min(a.units) < max(a.units) AND min(b.units) < max(b.units)
                THEN corr(a.units, b.units) END AS correlation
    FROM series a JOIN series b USING (date_id) WHERE a.categorie < b.categorie GROUP BY 1, 2"""

CATEGORY_SEASONAL_INDEX = f"""
    SELECT *, (units / trading_days) * sum(trading_days) OVER (PARTITION BY categorie)
              / nullif(sum(units) OVER (PARTITION BY categorie), 0) AS seasonal_index
    FROM (SELECT categorie, month(date_id)::INT AS mois_num, count(*) AS trading_days,
                 sum(units)::BIGINT AS units
          FROM {_DAILY_CATEGORY_UNITS} GROUP BY ALL)"""

SEASONAL_STOCK_TARGETS = f"""
    WITH lives AS (SELECT produit_id, min(date_id) AS a, max(date_id) AS b FROM fact_ventes GROUP BY ALL),
    days AS (SELECT produit_id, date_id FROM lives JOIN {_TRADING_DAYS} ON date_id BETWEEN a AND b),
    demand AS (
        SELECT produit_id, date_id, {UNITS} AS units
        FROM days LEFT JOIN fact_ventes USING (produit_id, date_id) GROUP BY ALL)
    SELECT produit_id, month(date_id)::INT AS mois_num, count(*) AS day_count, avg(units) AS mean_units,
           stddev_pop(units) AS sd_units, 7 * mean_units + 1.65 * sd_units * sqrt(7) AS target_units
    FROM demand GROUP BY 1, 2"""

_FITTING_STEPS = ", ".join(
    f"""
    baselines_{step} AS MATERIALIZED (
        SELECT produit_id, count(*)::INT AS month_count, units, units / sum(factor) AS baseline
        FROM cells JOIN factors_{step} USING (period) GROUP BY produit_id, units),
    factors_{step + 1} AS MATERIALIZED (
        SELECT period, period_units / sum(baseline) AS factor
        FROM cells JOIN baselines_{step} USING (produit_id) GROUP BY period, period_units)"""
    for step in range(1, 11)
)

PRODUCT_BASELINE_DEMAND = f"""
    WITH sold AS (SELECT *, {MONTH} AS m FROM {_SALES_WITH_PRODUCTS} WHERE quantite > 0),
    periods AS (
        SELECT row_number() OVER (ORDER BY categorie, m) AS period, categorie, m, {UNITS} AS period_units
        FROM sold GROUP BY categorie, m),
    lives AS (SELECT produit_id, categorie, min(m) AS a, max(m) AS b, {UNITS} AS units FROM sold GROUP BY ALL),
    cells AS MATERIALIZED (
        SELECT produit_id, units, period, period_units
        FROM lives l JOIN periods p ON l.categorie IS NOT DISTINCT FROM p.categorie AND m BETWEEN a AND b),
    factors_1 AS (SELECT period, 1::DOUBLE AS factor FROM periods), {_FITTING_STEPS}
    FROM baselines_10"""

SEGMENT_CATEGORY_SPEND = f"""
    SELECT *, revenue::DOUBLE
              / nullif(sum(revenue) OVER (PARTITION BY categorie_client, tranche_age), 0) AS share
    FROM (SELECT categorie_client, {AGE_BAND} AS tranche_age, categorie, count(DISTINCT client_id) AS buyers,
                 {REVENUE} AS revenue
          FROM {_SALES_WITH_PRODUCTS} JOIN dim_clients USING (client_id) GROUP BY ALL)"""

CUSTOMER_RFM_SCORES = f"""
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY visits) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
    FROM (SELECT client_id, ({_LAST_DAY} - max(date_id))::INT AS recency_days,
                 count(DISTINCT (magasin_id, date_id)) AS visits, {REVENUE} AS revenue
          FROM fact_ventes GROUP BY client_id)"""

COHORT_RETENTION = f"""
    WITH sold AS (
        SELECT *, min({MONTH}) OVER (PARTITION BY client_id) AS cohort_month,
               date_diff('month', cohort_month, date_id)::INT AS months_since
        FROM fact_ventes),
    grid AS (
        SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, {_LAST_DAY})))::INT AS months_since
        FROM (SELECT cohort_month, count(DISTINCT client_id) AS cohort_size FROM sold GROUP BY ALL))
    SELECT *, sum(revenue::DOUBLE) OVER (PARTITION BY cohort_month ORDER BY months_since)
              / cohort_size AS value_per_customer
    FROM (SELECT cohort_month, months_since, cohort_size, count(DISTINCT client_id) AS active_customers,
                 active_customers / cohort_size AS retention, {REVENUE} AS revenue
          FROM grid LEFT JOIN sold USING (cohort_month, months_since) GROUP BY 1, 2, 3)"""

CUSTOMER_LIFECYCLE = f"""
    WITH active AS (
        SELECT *, m = min(m) OVER (PARTITION BY client_id) AS is_new
        FROM (SELECT DISTINCT client_id, {MONTH} AS m FROM fact_ventes)),
    previous AS (SELECT client_id, (m + INTERVAL 1 MONTH)::DATE AS m, true AS was_active FROM active),
    months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM active)
    SELECT m AS month_start, count(is_new) AS active_customers, count(*) FILTER (is_new) AS new_customers,
           count(is_new) FILTER (was_active) AS retained,
           count(*) FILTER (NOT is_new AND was_active IS NULL) AS reactivated,
           count(was_active) FILTER (is_new IS NULL) AS lapsed
    FROM months LEFT JOIN (FROM active FULL JOIN previous USING (client_id, m)) USING (m) GROUP BY m"""

BASKET_VALUE_PERCENTILES = f"""
    SELECT categorie_client, year(date_id)::INT AS annee, count(*) AS baskets,
           {", ".join(f"{percentile_sql('montant', percent)} AS p{percent}" for percent in (25, 50, 75, 99))},
           max(montant) AS max_value
    FROM {BASKETS} JOIN dim_clients USING (client_id) GROUP BY 1, 2"""

LOOKALIKE_CUSTOMERS = """
    WITH ranges AS (
        SELECT *, count(*) OVER (PARTITION BY client_id) AS n
        FROM (SELECT DISTINCT client_id, produit_id FROM fact_ventes) QUALIFY n >= 20)
    SELECT a.client_id AS client_a, b.client_id AS client_b, count(*) AS shared_products,
           count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM ranges a JOIN ranges b USING (produit_id) WHERE a.client_id < b.client_id
    GROUP BY a.client_id, b.client_id, a.n, b.n HAVING jaccard >= 0.5"""

WINBACK_AUDIENCE = f"""
    WITH stores AS (
        SELECT client_id, magasin_id AS home_store FROM fact_ventes GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY -count(DISTINCT date_id), magasin_id) = 1),
    categories AS (
        SELECT client_id, categorie AS favourite_category FROM {_SALES_WITH_PRODUCTS} WHERE categorie IS NOT NULL
        GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY -{REVENUE}, categorie) = 1)
    FROM (SELECT client_id, nom, max(date_id) AS last_purchase, {REVENUE} AS revenue
          FROM fact_ventes JOIN dim_clients USING (client_id) GROUP BY 1, 2
          HAVING count(DISTINCT date_id) >= 3 AND {_LAST_DAY} - last_purchase > 180)
    JOIN stores USING (client_id) LEFT JOIN categories USING (client_id)"""

_VISIT_COUNT = f"(SELECT count(*) FROM {BASKETS})"
_PAIRS = """(
    WITH items AS (SELECT *, count(*) OVER (PARTITION BY produit_id) AS n FROM fact_ventes)
    SELECT x.produit_id AS a, y.produit_id AS b, x.n AS na, y.n AS nb, count(*) AS n
    FROM items x JOIN items y USING (client_id, magasin_id, date_id)
    WHERE x.produit_id != y.produit_id GROUP BY ALL)"""

PRODUCT_PAIRS = f"""
    SELECT a AS produit_a, b AS produit_b, n AS pair_visits, n / na AS confidence_ab, n / nb AS confidence_ba,
           n * {_VISIT_COUNT} / (na * nb) AS lift
    FROM {_PAIRS} WHERE a < b AND n >= 5"""

FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE found AS (
        SELECT client_id, magasin_id, date_id, [produit_id] AS products FROM fact_ventes
        UNION ALL
        SELECT client_id, magasin_id, date_id, list_append(products, produit_id)
        FROM found JOIN fact_ventes USING (client_id, magasin_id, date_id) WHERE produit_id > products[-1]
        QUALIFY count(*) OVER (PARTITION BY products, produit_id) >= greatest(10, {_VISIT_COUNT} / 2000))
    SELECT products, len(products)::INT AS set_size, count(*) AS visits, count(*) / {_VISIT_COUNT} AS support
    FROM found WHERE len(products) > 1 GROUP BY products"""

PRODUCT_FAMILIES = f"""
    WITH RECURSIVE linked AS MATERIALIZED (SELECT a, b FROM {_PAIRS} WHERE n >= 3 AND 10 * n >= greatest(na, nb)),
    reached AS (
        SELECT DISTINCT produit_id, produit_id AS origin FROM fact_ventes
        UNION
        SELECT b, origin FROM reached JOIN linked ON a = produit_id WHERE origin < b)
    SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size,
           (SELECT count(*) FROM linked WHERE a = produit_id) AS links
    FROM (SELECT produit_id, min(origin) AS family_id FROM reached GROUP BY ALL)"""

_SALES_WITH_USUAL_PRICE = """(
    SELECT *, quantile_disc(paid, 0.5) OVER (PARTITION BY produit_id, year(date_id)) AS usual
    FROM (SELECT *, (montant * 100)::BIGINT // quantite AS paid FROM fact_ventes WHERE quantite > 0 AND montant > 0)
    QUALIFY usual > 0)"""

SUSPECT_AMOUNTS = f"""
    SELECT * EXCLUDE (paid, usual), (usual * 0.01)::DECIMAL(22,2) AS usual_unit_price,
           round(montant * (0.1 ^ round(log10(montant * 100 / quantite / usual)))::DECIMAL(25,10), 2)
               ::DECIMAL(22,2) AS likely_montant
    FROM {_SALES_WITH_USUAL_PRICE} WHERE paid > 5 * usual OR 5 * paid < usual"""

MARKDOWN_UPLIFT = f"""
    WITH priced AS {_SALES_WITH_USUAL_PRICE},
    regular AS (
        SELECT produit_id, avg(quantite) AS q, avg(montant) AS m FROM priced
        WHERE paid > 0.85 * usual AND paid < 1.15 * usual GROUP BY ALL)
    SELECT categorie, round(10 * (usual - paid) / usual)::INT * 10 AS markdown_pct, count(*) AS sales_rows,
           {UNITS} AS units, {REVENUE} AS revenue, sum(quantite) / sum(q) - 1 AS unit_uplift,
           sum(montant) / sum(m) - 1 AS revenue_uplift
    FROM priced JOIN regular USING (produit_id) JOIN dim_produits USING (produit_id)
    WHERE paid <= 0.85 * usual GROUP BY 1, 2"""

ASSORTMENT_GAPS = f"""
    WITH cells AS (
        SELECT region, magasin_id, produit_id, {REVENUE} AS revenue
        FROM fact_ventes JOIN dim_magasins USING (magasin_id) WHERE date_id > {_LAST_DAY} - 365 GROUP BY ALL),
    stores AS (SELECT region, magasin_id, sum(revenue) AS turnover FROM cells GROUP BY ALL),
    grid AS (
        FROM stores JOIN (SELECT DISTINCT region, produit_id FROM cells) USING (region)
        LEFT JOIN cells USING (region, magasin_id, produit_id))
    SELECT magasin_id, produit_id, region, count(revenue) OVER peers AS selling_stores,
           count(*) OVER peers AS region_stores,
           turnover::DOUBLE * sum(revenue) OVER peers
               / nullif(sum(turnover) FILTER (revenue IS NOT NULL) OVER peers, 0) AS missed_revenue
    FROM grid WINDOW peers AS (PARTITION BY region, produit_id)
    QUALIFY revenue IS NULL AND 2 * selling_stores > region_stores"""

_STOCK_ITEMS = """(
    SELECT produit_id, magasin_id, greatest(stock, 0) AS stock, greatest(cout_unitaire, 0) AS unit_cost,
           coalesce(sum(quantite) FILTER (date_stock - date_id BETWEEN 0 AND 91), 0) AS demand,
           count(*) FILTER (date_stock - date_id BETWEEN 0 AND 364) = 0 AS dead
    FROM stock_magasins s LEFT JOIN fact_ventes USING (produit_id, magasin_id)
    WHERE s.stock IS NOT NULL GROUP BY ALL)"""

STOCK_COVER = f"""
    SELECT magasin_id, categorie, count(*) AS items, sum(stock)::BIGINT AS stock_units,
           sum(stock * unit_cost::DECIMAL(38,4)) AS stock_value, sum(demand)::BIGINT AS demand_units,
           sum(dead::INT * stock * unit_cost::DECIMAL(38,4)) AS dead_value,
           count(*) FILTER (demand > 0 AND stock = 0) AS out_of_stock,
           92 * stock_units / nullif(demand_units, 0) AS cover_days
    FROM {_STOCK_ITEMS} LEFT JOIN dim_produits USING (produit_id) GROUP BY 1, 2"""

PLAN_STOCK_TRANSFERS = f"""
    WITH units AS (
        SELECT region, produit_id, magasin_id, spare,
               row_number() OVER (PARTITION BY region, produit_id, spare > 0 ORDER BY -abs(spare), magasin_id) AS nth
        FROM (SELECT *, unnest(range(abs(spare)))
              FROM (SELECT *, (stock - greatest(demand, 0))::BIGINT AS spare FROM {_STOCK_ITEMS})
              JOIN dim_magasins USING (magasin_id)))
    SELECT region, produit_id, giver.magasin_id AS from_store, taker.magasin_id AS to_store, count(*) AS units
    FROM units giver JOIN units taker USING (region, produit_id, nth)
    WHERE giver.spare > 0 AND taker.spare < 0 GROUP BY ALL"""

STORE_PROFITABILITY = f"""
    SELECT *, margin::DOUBLE / nullif(costed_revenue, 0) AS margin_rate,
           (rank() OVER (PARTITION BY annee ORDER BY margin DESC))::INT AS margin_rank
    FROM (SELECT magasin_id, year(date_id)::INT AS annee, {REVENUE} AS revenue,
                 coalesce(sum(montant) FILTER (cost IS NOT NULL), 0)::DECIMAL(22,2) AS costed_revenue,
                 coalesce(sum(cost), 0) AS cost_of_goods, costed_revenue - cost_of_goods AS margin,
                 count(*) FILTER (montant < cost) AS loss_rows
          FROM (SELECT *, CASE WHEN montant IS NOT NULL AND cout_unitaire > 0
                               THEN quantite * cout_unitaire::DECIMAL(38,4) END AS cost
                FROM fact_ventes LEFT JOIN stock_magasins USING (produit_id, magasin_id)
                SEMI JOIN dim_magasins USING (magasin_id))
          GROUP BY 1, 2)"""

CAMPAIGN_RESULTS = """
    WITH arms AS (
        SELECT campagne_id, offre_id, count(*) AS n, avg(depense) AS mean, var_samp(depense) AS variance
        FROM envois WHERE depense IS NOT NULL GROUP BY ALL)
    SELECT sent.campagne_id, sent.offre_id, sent.n AS recipients, coalesce(control.n, 0) AS controls,
           sent.mean - control.mean AS lift, sqrt(sent.variance / sent.n + control.variance / control.n) AS std_error,
           lift * sent.n AS extra_revenue, (sent.n * cout)::DECIMAL(22,2) AS cost
    FROM arms sent LEFT JOIN offres USING (offre_id)
    LEFT JOIN arms control ON control.campagne_id = sent.campagne_id AND control.offre_id IS NULL
    WHERE sent.offre_id IS NOT NULL"""
