"""DuckDB SQL equivalents of the quality checks. The tests compare each job with its reference query.

The cleaning rules and constraints are intentionally duplicated here: deriving them from the
table specs would let a mistake in a spec go undetected.
"""

from tillstar.plans.analysis.sql import percentile_sql

SALES_KEY = "date_id, produit_id, client_id, magasin_id"
SALES_COLUMNS = f"{SALES_KEY}, quantite, montant"

_INT_RANGE_CHECK = "abs(? + 0.5) < 2147483648"
_BIGINT_RANGE_CHECK = "? BETWEEN -9223372036854775808 AND 9223372036854775807"

# Feed -> column -> (parser, SQL type, constraint). In a constraint, ? is a placeholder for the value.
_FIELDS = {
    "temps": {
        "date_id": ("date", "DATE", "? = ?"),
        "jour": ("whole", "INT", "? BETWEEN 1 AND 31"),
        "semaine": ("whole", "INT", "? BETWEEN 1 AND 53"),
        "mois": ("text", "TEXT", "length(?) <= 20"),
        "annee": ("whole", "INT", _INT_RANGE_CHECK),
    },
    "produits": {
        "produit_id": ("text", "TEXT", "length(?) <= 50"),
        "designation": ("text", "TEXT", "length(?) <= 255"),
        "categorie": ("text", "TEXT", "length(?) <= 100"),
        "prix_ht": ("price", "DECIMAL(18,4)", "abs(?) < 100000000000000"),
        "fournisseur": ("text", "TEXT", "length(?) <= 255"),
    },
    "clients": {
        "client_id": ("whole", "BIGINT", _BIGINT_RANGE_CHECK),
        "nom": ("text", "TEXT", "length(?) <= 255"),
        "age": ("whole", "INT", f"? >= 0 AND {_INT_RANGE_CHECK}"),
        "ville": ("text", "TEXT", "length(?) <= 100"),
        "categorie_client": (
            "category",
            "TEXT",
            "? IN ('VIP', 'Particulier', 'Entreprise')",
        ),
    },
    "magasins": {
        "magasin_id": ("text", "TEXT", "length(?) <= 10"),
        "ville": ("text", "TEXT", "length(?) <= 100"),
        "region": ("text", "TEXT", "length(?) <= 100"),
        "surface_m2": ("count", "INT", _INT_RANGE_CHECK),
    },
    "ventes": {
        "date_id": ("date", "DATE", "? = ?"),
        "produit_id": ("text", "TEXT", "length(?) <= 50"),
        "client_id": ("whole", "BIGINT", _BIGINT_RANGE_CHECK),
        "magasin_id": ("text", "TEXT", "length(?) <= 10"),
        "quantite": ("count", "INT", f"? > 0 AND {_INT_RANGE_CHECK}"),
        "montant": ("amount", "DECIMAL(12,2)", "? >= 0 AND ? < 10000000000"),
    },
}

DIMENSION_BY_KEY = {
    "client_id": "clients",
    "date_id": "temps",
    "magasin_id": "magasins",
    "produit_id": "produits",
}

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NULL_PATTERN = (
    r"NA|N/A|n/a|<NA>|#NA|#N/A( N/A)?|null|NULL|None|-?(NaN|nan|1\.#IND|1\.#QNAN)"
)
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"


def _union(selects) -> str:
    return " UNION ALL ".join(selects)


def _clean_text_sql(column: str) -> str:
    stripped = f"regexp_replace({column}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
    return f"CASE WHEN NOT regexp_full_match({column}, '{_NULL_PATTERN}') THEN nullif({stripped}, '') END"


def _parse_field_sql(name: str, parser: str) -> str:
    text = f"text_{name}"
    number = f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') THEN try_cast({text} AS DECIMAL(38,10)) END"
    is_date = f"regexp_full_match({text}, '{_DATE_PATTERN}') AND {text} >= '0001'"
    return {
        "text": text,
        "date": f"CASE WHEN {is_date} THEN try_cast({text}[:10] AS DATE) END",
        "whole": f"trunc({number})",
        "count": f"round({number})",
        "amount": f"round({number}, 2)",
        "price": f"round({number}, 4)",
        "category": f"""CASE WHEN {text} IS NULL THEN NULL
            WHEN upper(raw_{name}) IN ('PARTICULIER', 'ENTREPRISE')
            THEN upper(raw_{name}[1]) || lower(raw_{name}[2:]) ELSE upper(raw_{name}) END""",
    }[parser]


def _row_validation_sql(feed: str) -> str:
    fields = _FIELDS[feed]
    constraints = {
        name: constraint.replace("?", f"clean_{name}")
        for name, (_, _, constraint) in fields.items()
    }
    required = [name for name in fields if (feed, name) != ("clients", "ville")]
    reasons = [
        f"CASE WHEN NOT ({constraints[name]}) THEN 'limit:{name}' END"
        for name in sorted(fields)
    ]
    reasons += [
        f"CASE WHEN clean_{name} IS NULL THEN 'missing:{name}' END"
        for name in sorted(required)
    ]
    text_cols = [
        f"{name} AS raw_{name}, {_clean_text_sql(name)} AS text_{name}"
        for name in fields
    ]
    parsed_cols = [
        f"{_parse_field_sql(name, parser)} AS clean_{name}"
        for name, (parser, _, _) in fields.items()
    ]
    typed_cols = [
        f"try_cast(clean_{name} AS {sql_type}) AS {name}"
        for name, (_, sql_type, _) in fields.items()
    ]
    return f"""
    screened_{feed} AS MATERIALIZED (
        SELECT *, {", ".join(typed_cols)}, concat_ws(',', {", ".join(reasons)}) AS faults
        FROM (SELECT *, {", ".join(parsed_cols)} FROM (SELECT lot, recu_le, {", ".join(text_cols)} FROM raw_{feed})))"""


def _feed_validation_sql(feed: str) -> str:
    key, fk_errors = next(iter(_FIELDS[feed])), "''"
    if feed == "ventes":
        fk_checks = [
            f"CASE WHEN {name} IN (SELECT {name} FROM dim_{table}) THEN NULL ELSE 'unknown:{name}' END"
            for name, table in DIMENSION_BY_KEY.items()
        ]
        key = SALES_KEY
        fk_errors = f"concat_ws(',', {', '.join(fk_checks)})"
    return f"""
    triaged_{feed} AS MATERIALIZED (
        SELECT *, CASE WHEN faults != '' THEN faults WHEN lacking != '' THEN lacking
                       WHEN count(*) OVER (PARTITION BY faults, lot, {key}) > 1 THEN 'duplicate' END AS reasons
        FROM (SELECT *, {fk_errors} AS lacking FROM screened_{feed})),
    valid_{feed} AS (FROM triaged_{feed} WHERE faults = '' AND lacking = ''),
    accepted_{feed} AS (SELECT lot, {", ".join(_FIELDS[feed])} FROM triaged_{feed} WHERE reasons IS NULL)"""


def with_feeds(*feeds: str) -> str:
    """Build a WITH clause defining the `screened_`, `triaged_`, `valid_` and `accepted_` CTEs for each feed."""
    return "WITH " + ", ".join(
        f"{_row_validation_sql(feed)}, {_feed_validation_sql(feed)}"
        for feed in feeds or _FIELDS
    )


ERROR_COUNTS = """
    count(*) FILTER (faults LIKE '%missing:%') AS incomplete,
    count(*) FILTER (faults != '' AND faults NOT LIKE '%missing:%') AS over_limit,
    count(*) FILTER (faults = '' AND lacking != '') AS orphaned"""

REJECTED_SALES = f"""{with_feeds("ventes")}
    SELECT lot, {", ".join(f"nullif(raw_{name}, '') AS {name}" for name in _FIELDS["ventes"])}, reasons
    FROM triaged_ventes WHERE reasons IS NOT NULL"""

REJECTED_DIMENSION_ROWS = with_feeds(*DIMENSION_BY_KEY.values()) + _union(
    f"""SELECT '{feed}' AS feed, lot, nullif(raw_{key}, '') AS raw_key, reasons
        FROM triaged_{feed} WHERE reasons IS NOT NULL"""
    for key, feed in DIMENSION_BY_KEY.items()
)

PROCESSED_SALES_ARCHIVE = f"{with_feeds('ventes')} FROM accepted_ventes"

SALES_LOAD_SUMMARY = f"""{with_feeds("ventes")},
    versions AS (
        SELECT lot, [quantite, montant] AS this,
               lag([quantite, montant]) OVER (PARTITION BY {SALES_KEY} ORDER BY lot NULLS FIRST) AS previous
        FROM (FROM accepted_ventes UNION ALL BY NAME FROM fact_ventes)),
    effects AS (
        SELECT lot, CASE WHEN previous IS NULL THEN 'inserted'
                         WHEN previous IS DISTINCT FROM this THEN 'updated' ELSE 'unchanged' END AS effect
        FROM versions WHERE lot IS NOT NULL)
    SELECT lot, count(faults) AS rows_read, {ERROR_COUNTS}, count(*) FILTER (reasons = 'duplicate') AS duplicated,
           count(*) FILTER (effect = 'inserted') AS inserted, count(*) FILTER (effect = 'updated') AS updated,
           count(*) FILTER (effect = 'unchanged') AS unchanged
    FROM (FROM triaged_ventes UNION ALL BY NAME FROM effects) GROUP BY lot"""

MISSING_REFERENCES = with_feeds("ventes") + _union(
    f"""SELECT '{name}' AS column_name, {name}::TEXT AS missing_key, count(*) AS blocked_rows,
               sum(montant)::DECIMAL(22,2) AS blocked_revenue,
               count(*) FILTER (lacking = 'unknown:{name}') AS sole_cause_rows, min(lot) AS first_lot
        FROM triaged_ventes ANTI JOIN dim_{table} USING ({name}) WHERE faults = '' GROUP BY {name}"""
    for name, table in DIMENSION_BY_KEY.items()
)

DUPLICATE_SALES_KEYS = f"""{with_feeds("ventes")}
    SELECT lot, {SALES_KEY}, count(*) AS copies, count(DISTINCT (quantite, montant)) AS versions,
           min(montant) AS min_montant, max(montant) AS max_montant
    FROM screened_ventes WHERE faults = '' GROUP BY ALL HAVING copies > 1"""

FEED_COLUMN_PROFILE = with_feeds() + _union(
    f"""SELECT '{feed}' AS feed, lot, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count(text_{name}) AS missing_rows,
               count(text_{name}) - count(clean_{name}) AS unreadable_rows,
               count(*) FILTER (NOT fits) AS limit_rows, count(DISTINCT {name}) FILTER (fits) AS distinct_values,
               max(length(raw_{name}))::INT AS max_length
        FROM (SELECT *, {constraint.replace("?", f"clean_{name}")} AS fits FROM screened_{feed}) GROUP BY lot"""
    for feed, fields in _FIELDS.items()
    for name, (_, _, constraint) in fields.items()
)

FEED_LATENESS = f"""{with_feeds("ventes")}
    SELECT magasin_id, count(*) AS sales_rows, count(*) FILTER (delay > 0) AS late_rows,
           {percentile_sql("delay", 50)} AS median_delay, {percentile_sql("delay", 95)} AS p95_delay,
           max(delay) AS max_delay
    FROM (SELECT magasin_id, (make_timestamp(epoch_us(min(recu_le)))::DATE - date_id)::INT AS delay
          FROM valid_ventes GROUP BY {SALES_KEY})
    GROUP BY magasin_id"""


def _column_audit_sql(feed: str, name: str, sql_type: str, constraint: str) -> str:
    table = "fact_ventes" if feed == "ventes" else f"dim_{feed}"
    is_placeholder = (
        f"{_clean_text_sql(name)} IS NULL" if sql_type == "TEXT" else "false"
    )
    is_foreign_key = feed == "ventes" and name in DIMENSION_BY_KEY
    is_orphan = (
        f"{name} NOT IN (SELECT {name} FROM dim_{DIMENSION_BY_KEY[name]})"
        if is_foreign_key
        else "false"
    )
    return f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_rows, count({name}) FILTER ({is_placeholder}) AS placeholder_rows,
               count(*) FILTER (NOT ({constraint.replace("?", name)})) AS limit_rows,
               count(*) FILTER ({is_orphan}) AS orphan_rows
        FROM {table}"""


AUDIT_WAREHOUSE = _union(
    [
        _column_audit_sql(feed, name, *rules[1:])
        for feed, fields in _FIELDS.items()
        for name, rules in fields.items()
    ]
    + [_column_audit_sql("temps", "mois_num", "INT", _INT_RANGE_CHECK)]
)

REPAIR_CALENDAR = """
    WITH days AS (
        SELECT unnest(generate_series(make_date(year(min(date_id)), 1, 1),
                                      make_date(year(max(date_id)), 12, 31), INTERVAL 1 DAY))::DATE AS date_id
        FROM dim_temps),
    derived AS (
        SELECT date_id, day(date_id)::INT AS jour, week(date_id)::INT AS semaine, monthname(date_id) AS mois,
               year(date_id)::INT AS annee, month(date_id)::INT AS mois_num
        FROM days),
    compared AS (
        SELECT d.*, s.date_id IS NULL AS added,
               concat_ws(',', if(s.jour = d.jour, NULL, 'jour'), if(s.semaine = d.semaine, NULL, 'semaine'),
                         if(s.mois = d.mois, NULL, 'mois'), if(s.annee = d.annee, NULL, 'annee'),
                         if(s.mois_num = d.mois_num, NULL, 'mois_num')) AS wrong
        FROM derived d LEFT JOIN dim_temps s ON s.date_id = d.date_id)
    SELECT * EXCLUDE (added, wrong),
           CASE WHEN added THEN 'added' WHEN wrong = '' THEN 'ok' ELSE 'fixed' END AS status,
           if(status = 'fixed', wrong, NULL) AS wrong_columns
    FROM compared"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
_REQUIRED_COLUMNS = str(list(_FIELDS["ventes"]))

_FILE_CTES = f"""
    WITH records AS (
        SELECT fichier, no_ligne,
               regexp_replace(if(no_ligne = 1, regexp_replace(ligne, '^\\x{{FEFF}}', ''), ligne), '\\r$', '') AS line
        FROM csv_ventes),
    parsed AS MATERIALIZED (
        SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:{_CSV_FIELD_PATTERN})+') THEN [
                      if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                      FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1)] END AS fields
        FROM records),
    headers AS (SELECT fichier, fields AS names FROM parsed WHERE no_ligne = 1)"""

CHECK_FILE_HEADERS = f"""{_FILE_CTES}
    SELECT fichier, list_has_all(found, {_REQUIRED_COLUMNS}) AS usable,
           [name FOR name IN {_REQUIRED_COLUMNS} IF NOT list_contains(found, name)] AS missing_columns,
           [name FOR name IN found IF NOT list_contains({_REQUIRED_COLUMNS}, name)] AS extra_columns, data_lines
    FROM (SELECT fichier, coalesce(names, []) AS found, count(*) FILTER (no_ligne > 1 AND line != '') AS data_lines
          FROM parsed LEFT JOIN headers USING (fichier) GROUP BY ALL)"""

SALES_FILE_FIELDS = f"""{_FILE_CTES},
    bound AS (
        SELECT fichier, no_ligne, len(fields) IS DISTINCT FROM len(names) AS malformed,
               {", ".join(f"fields[list_position(names, '{name}')] AS {name}" for name in _FIELDS["ventes"])}
        FROM parsed JOIN headers USING (fichier)
        WHERE no_ligne > 1 AND line != '' AND list_has_all(names, {_REQUIRED_COLUMNS}))
    SELECT fichier, no_ligne, malformed,
           {", ".join(f"if(malformed OR {_clean_text_sql(c)} IS NULL, NULL, {c}) AS {c}" for c in _FIELDS["ventes"])}
    FROM bound"""

SALES_CORRECTIONS = f"""{with_feeds("ventes")},
    versions AS (
        SELECT *, lag({{'q': quantite, 'm': montant}}) OVER (PARTITION BY {SALES_KEY} ORDER BY lot NULLS FIRST) AS old
        FROM (FROM accepted_ventes UNION ALL BY NAME FROM fact_ventes))
    SELECT magasin_id, lot, count(*) AS corrected_rows,
           (sum(quantite) - coalesce(sum(old.q), 0))::BIGINT AS unit_change,
           sum(greatest(montant - coalesce(old.m, 0), 0))::DECIMAL(22,2) AS revenue_added,
           sum(greatest(coalesce(old.m, 0) - montant, 0))::DECIMAL(22,2) AS revenue_withdrawn,
           min(date_id) AS oldest_sale
    FROM versions WHERE old IS NOT NULL AND (old.q IS DISTINCT FROM quantite OR old.m IS DISTINCT FROM montant)
    GROUP BY ALL"""

LABEL_VARIANTS = _union(
    f"""SELECT 'dim_{feed}' AS table_name, '{name}' AS column_name, {name} AS stored_value,
               first({name}) OVER (PARTITION BY folded ORDER BY -row_count, {name}) AS usual_value, row_count
        FROM (SELECT {name}, lower({_clean_text_sql(name)}) AS folded, count(*) AS row_count FROM dim_{feed} GROUP BY ALL)
        WHERE folded IS NOT NULL QUALIFY stored_value != usual_value"""
    for feed in DIMENSION_BY_KEY.values()
    for name, (_, sql_type, _) in _FIELDS[feed].items()
    if sql_type == "TEXT" and name not in (*DIMENSION_BY_KEY, "nom")
)

DUPLICATE_CUSTOMERS = f"""
    SELECT client_id, nom, ville, min(client_id) OVER person AS first_client_id, count(*) OVER person AS accounts,
           count(DISTINCT age) OVER person <= 1 AS ages_agree
    FROM (SELECT *, lower({_clean_text_sql("nom")}) AS name, lower({_clean_text_sql("ville")}) AS town FROM dim_clients)
    WHERE name IS NOT NULL AND town IS NOT NULL WINDOW person AS (PARTITION BY name, town) QUALIFY accounts > 1"""
