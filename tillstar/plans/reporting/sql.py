"""DuckDB SQL equivalents of the reporting jobs. The tests compare each job with its reference query."""

REVENUE = "coalesce(sum(montant), 0)::DECIMAL(22,2)"
UNITS = "coalesce(sum(quantite), 0)::BIGINT"
MONTH = "date_trunc('month', date_id)::DATE"
AGE_BAND = """CASE WHEN age < 25 THEN 'Jeunes (<25)' WHEN age <= 40 THEN 'Adultes (25-40)'
    ELSE 'Seniors (40+)' END"""
BASKETS = f"(SELECT client_id, magasin_id, date_id, {REVENUE} AS montant FROM fact_ventes GROUP BY ALL)"


def _with_row_number(order_by: str, query: str, columns: str = "*") -> str:
    return f"SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS row_pos, {columns} FROM ({query})"


def top_product_months(sales: str, products: str, calendar: str) -> str:
    """Build the query for the top 10 product-months by revenue over the given relations."""
    revenue_query = f"""
        SELECT designation, mois, annee, sum(montant)::DECIMAL(22,2) AS chiffre_affaires
        FROM {sales} JOIN {products} USING (produit_id) JOIN {calendar} USING (date_id) GROUP BY ALL"""
    order_by = "chiffre_affaires DESC NULLS FIRST, designation, annee, mois"
    return f"{_with_row_number(order_by, revenue_query)} QUALIFY row_pos <= 10"


TOP_PRODUCT_MONTHS = top_product_months("fact_ventes", "dim_produits", "dim_temps")

CUSTOMER_MIX = _with_row_number(
    "total DESC, categorie_client, tranche_age",
    f"SELECT categorie_client, {AGE_BAND} AS tranche_age, count(*) AS total FROM dim_clients GROUP BY ALL",
)

REVENUE_BY_REGION = _with_row_number(
    "chiffre_affaires DESC NULLS FIRST, region",
    """SELECT region, sum(montant)::DECIMAL(22,2) AS chiffre_affaires
       FROM fact_ventes JOIN dim_magasins USING (magasin_id) GROUP BY ALL""",
)

_CATEGORY_MONTHS = """
    SELECT categorie, mois, mois_num, sum(quantite)::BIGINT AS total_ventes,
           list_position([monthname(make_date(2000, m, 1)) FOR m IN range(1, 13)], mois) AS month_ordinal
    FROM fact_ventes JOIN dim_produits USING (produit_id) JOIN dim_temps USING (date_id)
    GROUP BY categorie, mois, mois_num"""

CATEGORY_SEASONALITY = _with_row_number(
    "mois, total_ventes DESC NULLS FIRST, categorie, mois_num",
    _CATEGORY_MONTHS,
    "categorie, mois, total_ventes",
)

CATEGORY_SEASONALITY_CALENDAR_ORDER = _with_row_number(
    "month_ordinal, total_ventes DESC NULLS FIRST, categorie, mois, mois_num",
    _CATEGORY_MONTHS,
    "categorie, mois, month_ordinal, total_ventes",
)

MONTHLY_REVENUE = _with_row_number(
    "annee, mois_num, mois",
    """SELECT annee, mois, mois_num, sum(montant)::DECIMAL(22,2) AS chiffre_affaires
       FROM fact_ventes JOIN dim_temps USING (date_id) GROUP BY ALL""",
    "annee, mois, chiffre_affaires",
)

PURCHASES_BY_CATEGORY = _with_row_number(
    "nombre_achats DESC, categorie",
    """SELECT categorie, count(*) AS nombre_achats
       FROM fact_ventes JOIN dim_produits USING (produit_id) GROUP BY ALL""",
)

REVENUE_BY_DAY_OF_MONTH = _with_row_number(
    "total_ca DESC NULLS FIRST, jour",
    """SELECT jour, sum(montant)::DECIMAL(22,2) AS total_ca
       FROM fact_ventes JOIN dim_temps USING (date_id) GROUP BY ALL""",
)

STORE_LIST_REVENUE = _with_row_number(
    "chiffre_affaires DESC NULLS FIRST, magasin_id",
    """SELECT magasin_id, sum(quantite * prix_ht::DECIMAL(28,4)) AS chiffre_affaires
       FROM fact_ventes JOIN dim_produits USING (produit_id) JOIN dim_magasins USING (magasin_id)
       GROUP BY ALL""",
)

EXPORT_SALES_STAR = f"""
    SELECT v.*, annee, mois, designation, categorie, fournisseur,
           (quantite * prix_ht::DECIMAL(28,4))::DECIMAL(29,4) AS list_value, categorie_client,
           {AGE_BAND} AS tranche_age, c.ville AS client_ville, region, m.ville AS magasin_ville
    FROM fact_ventes v JOIN dim_temps USING (date_id) JOIN dim_produits USING (produit_id)
    JOIN dim_clients c USING (client_id) JOIN dim_magasins m USING (magasin_id)"""

SALES_BY_GRAIN = f"""
    SELECT CASE WHEN grouping(date_id) = 0 THEN 'day' WHEN grouping(month_start) = 0 THEN 'month'
                ELSE 'all' END AS time_grain,
           grouping(magasin_id) = 0 AS by_store, grouping(categorie) = 0 AS by_category,
           coalesce(date_id, month_start) AS period_start, magasin_id, categorie,
           {REVENUE} AS revenue, {UNITS} AS units
    FROM (SELECT *, {MONTH} AS month_start FROM fact_ventes JOIN dim_produits USING (produit_id))
    GROUP BY GROUPING SETS (date_id, month_start, ()), CUBE (magasin_id, categorie) HAVING count(*) > 0"""

PURCHASE_FREQUENCY = f"""
    SELECT client_id, count(DISTINCT (magasin_id, date_id)) AS visits, count(DISTINCT {MONTH}) AS active_months,
           visits / active_months AS visits_per_month
    FROM fact_ventes GROUP BY client_id"""

AVERAGE_BASKET = f"""
    SELECT CASE WHEN grouping(magasin_id) = 0 THEN 'store' WHEN grouping(client_id) = 0 THEN 'customer'
                WHEN grouping(month_start) = 0 THEN 'month' ELSE 'all' END AS grain,
           magasin_id, client_id, month_start, count(*) AS baskets, {REVENUE} AS revenue,
           revenue::DOUBLE / baskets AS avg_basket
    FROM (SELECT *, {MONTH} AS month_start FROM {BASKETS})
    GROUP BY GROUPING SETS ((), magasin_id, client_id, month_start) HAVING count(*) > 0"""

REVENUE_GROWTH = f"""
    WITH months AS (SELECT {MONTH} AS m, {REVENUE} AS revenue FROM fact_ventes GROUP BY ALL)
    SELECT year(t.m)::INT AS annee, month(t.m)::INT AS mois_num, t.revenue,
           (t.revenue - a.revenue)::DOUBLE / nullif(a.revenue, 0) AS growth_1m,
           (t.revenue - b.revenue)::DOUBLE / nullif(b.revenue, 0) AS growth_12m
    FROM months t LEFT JOIN months a ON a.m = t.m - INTERVAL 1 MONTH
    LEFT JOIN months b ON b.m = t.m - INTERVAL 12 MONTH"""

CATALOGUE_REVENUE = f"""(
    SELECT produit_id, {REVENUE} AS revenue
    FROM dim_produits LEFT JOIN fact_ventes USING (produit_id) GROUP BY ALL)"""

PRODUCT_PERFORMANCE = " UNION ALL ".join(
    f"""SELECT '{side}' AS side, (row_number() OVER (ORDER BY {order_by}, produit_id))::INT AS side_rank, *
        FROM {CATALOGUE_REVENUE} QUALIFY side_rank <= 10"""
    for side, order_by in (("best", "revenue DESC"), ("worst", "revenue"))
)

STORE_PERFORMANCE = f"""
    SELECT magasin_id, {REVENUE} AS revenue, (rank() OVER (ORDER BY {REVENUE} DESC))::INT AS revenue_rank
    FROM fact_ventes JOIN dim_magasins USING (magasin_id) GROUP BY magasin_id"""

MONTHLY_TOP_PRODUCTS = f"""
    SELECT month_start,
           (row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, designation))::INT AS month_rank,
           designation, revenue,
           revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month_start), 0) AS share
    FROM (SELECT {MONTH} AS month_start, designation, {REVENUE} AS revenue
          FROM fact_ventes JOIN dim_produits USING (produit_id) GROUP BY ALL)
    QUALIFY month_rank <= 10"""

BEST_SALES_DAYS = f"""
    SELECT magasin_id, annee,
           (row_number() OVER (PARTITION BY magasin_id, annee ORDER BY revenue DESC, date_id))::INT AS day_rank,
           date_id, revenue, customers
    FROM (SELECT magasin_id, year(date_id)::INT AS annee, date_id, {REVENUE} AS revenue,
                 count(DISTINCT client_id) AS customers
          FROM fact_ventes GROUP BY ALL)
    QUALIFY day_rank <= 3"""

WEEKLY_REGION_REVENUE = f"""
    SELECT region, date_trunc('week', date_id)::DATE AS week_start, isoyear(date_id)::INT AS iso_year,
           week(date_id)::INT AS iso_week, {REVENUE} AS revenue, {UNITS} AS units,
           count(DISTINCT (client_id, magasin_id, date_id)) AS visits
    FROM fact_ventes JOIN dim_magasins USING (magasin_id) GROUP BY ALL"""
