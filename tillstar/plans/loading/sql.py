"""DuckDB reference queries for the load jobs. The tests compare each job's output with its query's result."""

from tillstar.plans.quality.sql import (
    DIMENSION_BY_KEY,
    SALES_COLUMNS,
    SALES_FILE_FIELDS,
    SALES_KEY,
    with_feeds,
)
from tillstar.plans.reporting.sql import MONTH, REVENUE, UNITS, top_product_months

_TOTALS = f"count(*) AS sales_rows, {UNITS} AS units, {REVENUE} AS revenue"
_CALENDAR_DAYS = "(SELECT *, month(date_id)::INT AS mois_num FROM accepted_temps)"


def _upsert_sql(target: str, source: str, key: str) -> str:
    return f"""(
        SELECT * EXCLUDE lot FROM (FROM {target} UNION ALL BY NAME FROM {source})
        QUALIFY lot IS NOT DISTINCT FROM max(lot) OVER (PARTITION BY {key}))"""


_SALES = _upsert_sql("fact_ventes", "accepted_ventes", SALES_KEY)
_PRODUCTS = _upsert_sql("dim_produits", "accepted_produits", "produit_id")
_CALENDAR = _upsert_sql("dim_temps", _CALENDAR_DAYS, "date_id")

CREATE_WAREHOUSE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, column_name, ordinal_position::INT AS column_pos,
           replace(replace(lower(data_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
           (SELECT count(*) FROM {extract}) AS row_count, (SELECT count(*) FROM {extract}) - filled AS null_count
    FROM (SELECT count(COLUMNS(*)) FROM {extract}) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    JOIN information_schema.columns c USING (column_name) WHERE c.table_name = '{extract}'"""
    for name, extract in {
        "produits": "dim_produits",
        "clients": "dim_clients",
        "temps": "dim_temps",
        "localisation": "dim_magasins",
        "ventes": "fact_ventes",
    }.items()
)

LOAD_CUSTOMERS = f"{with_feeds('clients')} FROM {_upsert_sql('dim_clients', 'accepted_clients', 'client_id')}"
LOAD_STORES = f"{with_feeds('magasins')} FROM {_upsert_sql('dim_magasins', 'accepted_magasins', 'magasin_id')}"
LOAD_PRODUCTS = f"{with_feeds('produits')} FROM {_PRODUCTS}"
LOAD_CALENDAR = f"{with_feeds('temps')} FROM {_CALENDAR}"
LOAD_SALES = f"{with_feeds('ventes')} FROM {_SALES}"

LOAD_SALES_STRICT = f"""{with_feeds("ventes")},
    outcomes AS (
        SELECT lot, count(*) AS rows_read, count(*) FILTER (reasons IS NULL) AS accepted,
               CASE WHEN bool_or(clean_client_id IS NULL) THEN 'bad_customer_id'
                    WHEN bool_or(faults != '' AND faults NOT LIKE '%missing:%' AND lacking = '')
                        THEN 'broken_limit'
                    WHEN bool_or(reasons = 'duplicate') THEN 'repeated_key' ELSE 'loaded' END AS outcome
        FROM triaged_ventes GROUP BY lot),
    versions AS (
        FROM fact_ventes UNION ALL BY NAME
        FROM accepted_ventes WHERE lot IN (SELECT lot FROM outcomes WHERE outcome = 'loaded')),
    states AS (
        SELECT o.lot, date_id, montant FROM outcomes o JOIN versions v ON v.lot IS NULL OR v.lot <= o.lot
        QUALIFY row_number() OVER (PARTITION BY o.lot, {SALES_KEY} ORDER BY v.lot DESC NULLS LAST) = 1)
    SELECT lot, outcome, rows_read, if(outcome = 'loaded', accepted, 0) AS rows_loaded,
           count(date_id) AS table_rows, {REVENUE} AS table_revenue
    FROM outcomes LEFT JOIN states USING (lot) GROUP BY ALL"""

_REFERENCES_EXIST_AS_OF_LOT = " AND ".join(
    f"""({key} IN (SELECT {key} FROM dim_{feed})
         OR EXISTS (FROM accepted_{feed} d WHERE d.{key} = s.{key} AND d.lot <= s.lot))"""
    for key, feed in DIMENSION_BY_KEY.items()
)

_WITH_REFRESH = f"""{with_feeds()},
    loaded_ventes AS MATERIALIZED (
        SELECT lot, {SALES_COLUMNS} FROM screened_ventes s WHERE faults = '' AND {_REFERENCES_EXIST_AS_OF_LOT}
        QUALIFY count(*) OVER (PARTITION BY lot, {SALES_KEY}) = 1)"""


def _refresh_counts_sql(feed: str, stored: str, loaded: str, key: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, lot, rows_read, rows_read - rows_loaded AS rows_rejected, rows_loaded, table_rows
    FROM (SELECT *, (SELECT count(*) FROM {loaded} l WHERE l.lot = r.lot) AS rows_loaded,
                 (SELECT count(*) FROM {stored})
                 + (SELECT count(DISTINCT ({key})) FROM (FROM {loaded} ANTI JOIN {stored} USING ({key})) l
                    WHERE l.lot <= r.lot) AS table_rows
          FROM (SELECT lot, count(*) AS rows_read FROM raw_{feed} GROUP BY lot) r)"""


REFRESH_WAREHOUSE = _WITH_REFRESH + " UNION ALL ".join(
    [
        _refresh_counts_sql(feed, f"dim_{feed}", f"accepted_{feed}", key)
        for key, feed in DIMENSION_BY_KEY.items()
    ]
    + [_refresh_counts_sql("ventes", "fact_ventes", "loaded_ventes", SALES_KEY)]
)

FEEDS_TO_REPORTS = _WITH_REFRESH + top_product_months(
    _upsert_sql("fact_ventes", "loaded_ventes", SALES_KEY), _PRODUCTS, _CALENDAR
)

RESUME_SALES_LOAD = f"""{with_feeds("ventes")}
    SELECT *, (SELECT count(*) FROM accepted_ventes WHERE {MONTH} = month_start) AS archived_rows
    FROM (SELECT {MONTH} AS month_start, {_TOTALS} FROM {_SALES} GROUP BY ALL)"""

_MONTHLY_STORE_TOTALS = (
    f"SELECT magasin_id, {MONTH} AS month_start, {_TOTALS} FROM {_SALES} GROUP BY ALL"
)

LOAD_SALES_TO_DATABASE = f"{with_feeds('ventes')} {_MONTHLY_STORE_TOTALS}"

MAINTAIN_MONTHLY_SUMMARY = f"""{with_feeds("ventes")}
    SELECT * EXCLUDE opening, (revenue - coalesce(opening, 0))::DECIMAL(22,2) AS revenue_change
    FROM ({_MONTHLY_STORE_TOTALS})
    LEFT JOIN (SELECT magasin_id, {MONTH} AS month_start, {REVENUE} AS opening FROM fact_ventes GROUP BY ALL)
    USING (magasin_id, month_start)"""

READ_SALES_FILES = SALES_FILE_FIELDS

# Treat each file as a lot, and pass the line number through the arrival time column.
LOAD_SALES_FILES = f"""
    WITH raw_ventes AS (SELECT *, fichier AS lot, no_ligne AS recu_le FROM ({SALES_FILE_FIELDS}))
    FROM ({with_feeds("ventes")}
          SELECT {SALES_COLUMNS}, lot AS fichier, recu_le AS no_ligne FROM triaged_ventes WHERE reasons IS NULL
          QUALIFY row_number() OVER (PARTITION BY {SALES_KEY} ORDER BY lot DESC) = 1)"""

_REFERENCES_EXIST_AFTER_LOAD = " AND ".join(
    f"{key} IN (SELECT {key} FROM dim_{feed} UNION SELECT {key} FROM accepted_{feed})"
    for key, feed in DIMENSION_BY_KEY.items()
)

REPLAY_ORPHAN_SALES = f"""{with_feeds()}
    SELECT lot, {SALES_COLUMNS},
           CASE WHEN NOT ({_REFERENCES_EXIST_AFTER_LOAD}) THEN 'orphan' WHEN copies > 1 THEN 'duplicate'
                WHEN lot < max(lot) FILTER (copies = 1) OVER (PARTITION BY {SALES_KEY}) THEN 'superseded'
                ELSE 'loaded' END AS status
    FROM (SELECT *, count(*) OVER (PARTITION BY lot, {SALES_KEY}) AS copies
          FROM triaged_ventes WHERE faults = '' AND lacking != '')"""

CUSTOMER_CHANGE_LOG = with_feeds("clients") + " UNION ALL ".join(
    f"""
    SELECT lot, client_id, '{name}' AS column_name,
           if(row_number() OVER history = 1, 'insert', 'update') AS change_type,
           lag({name}::TEXT) OVER history AS old_value, {name}::TEXT AS new_value
    FROM (FROM accepted_clients UNION ALL BY NAME FROM dim_clients)
    WINDOW history AS (PARTITION BY client_id ORDER BY lot NULLS FIRST)
    QUALIFY lot IS NOT NULL AND old_value IS DISTINCT FROM new_value""".replace(
        "history", f"history_of_{name}"
    )
    for name in ("nom", "age", "ville", "categorie_client")
)

PRODUCT_HISTORY = f"""{with_feeds("produits")},
    states AS (
        SELECT *, (designation, categorie, prix_ht, fournisseur) AS state
        FROM (FROM accepted_produits UNION ALL BY NAME FROM dim_produits)
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY produit_id ORDER BY lot NULLS FIRST))
    SELECT produit_id, (row_number() OVER history)::INT AS version, designation, categorie, prix_ht, fournisseur,
           lot AS from_lot, lead(lot) OVER history AS to_lot
    FROM states WINDOW history AS (PARTITION BY produit_id ORDER BY lot NULLS FIRST)"""

SALES_AT_DATED_PRICE = f"""{with_feeds("ventes", "produits")},
    sold AS (FROM accepted_ventes QUALIFY lot = max(lot) OVER (PARTITION BY {SALES_KEY})),
    priced AS (
        SELECT s.*, coalesce(
            (SELECT c.prix_ht FROM valid_produits c
             WHERE c.produit_id = s.produit_id AND make_timestamp(epoch_us(c.recu_le))::DATE <= s.date_id
             ORDER BY c.recu_le DESC, c.prix_ht DESC LIMIT 1), p.prix_ht)::DECIMAL(28,4) AS price
        FROM sold s JOIN dim_produits p USING (produit_id))
    SELECT produit_id, {MONTH} AS month_start, {UNITS} AS units, {REVENUE} AS revenue,
           coalesce(sum(quantite * price), 0)::DECIMAL(38,4) AS list_value,
           count(*) - count(price) AS unpriced_rows
    FROM priced GROUP BY ALL"""


RETRACT_SALES_LOT = f"""{with_feeds("ventes")},
    others AS (
        FROM (FROM fact_ventes UNION ALL BY NAME FROM accepted_ventes WHERE lot != 3)
        QUALIFY lot IS NOT DISTINCT FROM max(lot) OVER (PARTITION BY {SALES_KEY}))
    SELECT {SALES_KEY},
           CASE WHEN lot > 3 THEN 'kept' WHEN others.date_id IS NULL THEN 'deleted' ELSE 'restored' END AS action,
           quantite, montant, lot AS source_lot
    FROM (SELECT {SALES_KEY} FROM accepted_ventes WHERE lot = 3) LEFT JOIN others USING ({SALES_KEY})"""


def _reconciliation_sql(scope: str, archived: str) -> str:
    expected = _upsert_sql("fact_ventes", archived, SALES_KEY)
    sign_by_total = {
        "opening": "side = 'opening'",
        "archived": "side = 'archived'",
        "replaced": "(side IN ('opening', 'archived'))::INT - (side = 'expected')::INT",
        "closing": "side = 'closing'",
    }
    aggregates = ", ".join(
        f"""sum(({sign})::INT)::BIGINT AS {name}_rows,
            coalesce(sum(({sign})::INT * montant), 0)::DECIMAL(22,2) AS {name}_revenue"""
        for name, sign in sign_by_total.items()
    )
    table_by_side = {
        "opening": "fact_ventes",
        "archived": archived,
        "expected": expected,
        "closing": _SALES,
    }
    union_sql = " UNION ALL ".join(
        f"SELECT '{side}' AS side, {SALES_COLUMNS} FROM {table}"
        for side, table in table_by_side.items()
    )
    return f"""
    SELECT '{scope}' AS scope, {MONTH} AS month_start, {aggregates},
           count(DISTINCT ({SALES_KEY})) FILTER (compared AND alike = 1) AS mismatched_keys
    FROM (SELECT *, side IN ('expected', 'closing') AS compared,
                 count(*) OVER (PARTITION BY compared, {SALES_COLUMNS}) AS alike FROM ({union_sql}))
    GROUP BY ALL"""


RECONCILE_SALES_ARCHIVE = f"""{with_feeds("ventes")} {_reconciliation_sql("full", "accepted_ventes")}
    UNION ALL {_reconciliation_sql("gap", "(FROM accepted_ventes WHERE lot < (SELECT max(lot) FROM raw_ventes))")}"""

# Maps each published table to its control total column and its rows before and after loading all feeds.
_EDITIONS = {
    "ventes": (
        "montant",
        "fact_ventes",
        _upsert_sql("fact_ventes", "loaded_ventes", SALES_KEY),
    ),
    "produits": ("prix_ht", "dim_produits", _PRODUCTS),
    "clients": (
        "age",
        "dim_clients",
        _upsert_sql("dim_clients", "accepted_clients", "client_id"),
    ),
    "temps": ("semaine", "dim_temps", _CALENDAR),
    "localisation": (
        "surface_m2",
        "dim_magasins",
        _upsert_sql("dim_magasins", "accepted_magasins", "magasin_id"),
    ),
}

PUBLISH_OPEN_WAREHOUSE = _WITH_REFRESH + " UNION ALL ".join(
    f"""SELECT {edition} AS edition, '{name}' AS table_name,
               {MONTH if name == "ventes" else "NULL::DATE"} AS month_start,
               count(*) AS row_count, coalesce(sum({column}), 0)::DECIMAL(38,4) AS control_total
        FROM {relation} {"GROUP BY ALL" if name == "ventes" else ""}"""
    for name, (column, *editions) in _EDITIONS.items()
    for edition, relation in enumerate(editions, 1)
)

_UNPADDED = r"NOT regexp_matches(?, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')"
_DATABASE_CONSTRAINTS = {
    "temps": "jour BETWEEN 1 AND 31 AND semaine BETWEEN 1 AND 53 AND length(mois) <= 20",
    "produits": f"""length(produit_id) <= 50 AND {_UNPADDED.replace("?", "produit_id")} AND length(designation) <= 255
        AND length(categorie) <= 100 AND length(fournisseur) <= 255""",
    "clients": """length(nom) <= 255 AND age >= 0 AND length(ville) <= 100
        AND categorie_client IN ('VIP', 'Particulier', 'Entreprise')""",
    "magasins": f"""length(magasin_id) <= 10 AND {_UNPADDED.replace("?", "magasin_id")}
        AND length(ville) <= 100 AND length(region) <= 100""",
}
_VALID_DIMENSION_CTES = ", ".join(
    f"kept_{feed} AS (FROM dim_{feed} WHERE ({constraints}) IS NOT FALSE)"
    for feed, constraints in _DATABASE_CONSTRAINTS.items()
)
_MERGED_DIMENSION_JOINS = " ".join(
    f"JOIN {_upsert_sql(f'kept_{feed}', f'accepted_{feed}', key)} USING ({key})"
    for key, feed in DIMENSION_BY_KEY.items()
)

LOAD_FEEDS_TO_DATABASE = f"""{with_feeds()}, {_VALID_DIMENSION_CTES},
    kept_ventes AS (
        FROM fact_ventes {" ".join(f"SEMI JOIN kept_{feed} USING ({key})" for key, feed in DIMENSION_BY_KEY.items())}
        WHERE (quantite > 0 AND montant >= 0) IS NOT FALSE),
    loaded_ventes AS (
        SELECT lot, {SALES_COLUMNS} FROM screened_ventes s
        WHERE faults = '' AND {_REFERENCES_EXIST_AS_OF_LOT.replace("dim_", "kept_")}
        QUALIFY count(*) OVER (PARTITION BY lot, {SALES_KEY}) = 1)
    SELECT annee, region, categorie, categorie_client, {_TOTALS}
    FROM {_upsert_sql("kept_ventes", "loaded_ventes", SALES_KEY)} {_MERGED_DIMENSION_JOINS}
    GROUP BY ALL"""
