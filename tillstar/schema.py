"""Star schema definition: five tables with their keys, data types and constraints.

Column names are in French to match the CSV feed headers. Each table's `TableSpec` drives all of
its processing: feed cleaning, validation, merging and auditing.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BATCH_COLUMN = "lot"
ARRIVAL_TIME_COLUMN = "recu_le"

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
BIGINT = LongType()

# Valid customer categories, in their canonical spelling.
CUSTOMER_CATEGORIES = ("VIP", "Particulier", "Entreprise")


@dataclass(frozen=True)
class Field:
    """A table column and its constraints.

    Attributes:
        max_length: maximum string length, in code points.
        minimum, maximum: inclusive numeric bounds, in addition to the range of the data type.
        allowed: accepted string values; matching is case-insensitive, but padded values are rejected.
        truncated: truncate the fractional part of a number instead of rounding.
        date_formats: fallback patterns, such as 'dd/MM/yyyy', for parsing non-ISO dates.
        optional: the value may be missing from a feed row.
        required: like a key, the value must be non-null even in rows that were not loaded from a feed.
        derived_as: SQL expression over the other cleaned columns, for a column that is not in the feed.
    """

    name: str
    type: DataType
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    allowed: tuple[str, ...] = ()
    truncated: bool = False
    date_formats: tuple[str, ...] = ()
    optional: bool = False
    required: bool = False
    derived_as: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """Specification of a warehouse table.

    Attributes:
        name: table name in the warehouse.
        feed: source feed name, also used for the audit folders.
        extract: table name in a folder of Parquet extracts.
        key: primary key columns.
        references: tables referenced by foreign key; a row is loaded only if those keys exist.
    """

    name: str
    feed: str
    extract: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    references: tuple[TableSpec, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The non-key columns, which an upsert updates."""
        return [name for name in self.columns if name not in self.key]

    @property
    def feed_fields(self) -> list[Field]:
        return [field for field in self.fields if field.derived_as is None]

    @property
    def feed_columns(self) -> list[str]:
        """The columns that a feed must contain."""
        return [field.name for field in self.feed_fields]

    def with_date_formats(self, *patterns: str) -> TableSpec:
        """Return a copy of this spec with the given fallback formats on every date field."""
        fields = [
            replace(field, date_formats=patterns) if field.type == DATE else field
            for field in self.fields
        ]
        return replace(self, fields=tuple(fields))


PRODUCTS = TableSpec(
    name="produits",
    feed="produits",
    extract="dim_produits",
    key=("produit_id",),
    fields=(
        Field("produit_id", TEXT, max_length=50),
        Field("designation", TEXT, max_length=255, required=True),
        Field("categorie", TEXT, max_length=100),
        Field("prix_ht", DecimalType(18, 4)),
        Field("fournisseur", TEXT, max_length=255),
    ),
)

CUSTOMERS = TableSpec(
    name="clients",
    feed="clients",
    extract="dim_clients",
    key=("client_id",),
    fields=(
        Field("client_id", BIGINT, truncated=True),
        Field("nom", TEXT, max_length=255, required=True),
        Field("age", INT, minimum=0, truncated=True),
        Field("ville", TEXT, max_length=100, optional=True),
        Field("categorie_client", TEXT, allowed=CUSTOMER_CATEGORIES),
    ),
)

CALENDAR = TableSpec(
    name="temps",
    feed="temps",
    extract="dim_temps",
    key=("date_id",),
    fields=(
        Field("date_id", DATE),
        Field("jour", INT, minimum=1, maximum=31, truncated=True),
        Field("semaine", INT, minimum=1, maximum=53, truncated=True),
        Field("mois", TEXT, max_length=20),
        Field("annee", INT, truncated=True),
        Field("mois_num", INT, derived_as="month(date_id)"),
    ),
)

STORES = TableSpec(
    name="localisation",
    feed="magasins",
    extract="dim_magasins",
    key=("magasin_id",),
    fields=(
        Field("magasin_id", TEXT, max_length=10),
        Field("ville", TEXT, max_length=100),
        Field("region", TEXT, max_length=100),
        Field("surface_m2", INT),
    ),
)

DIMENSIONS = (CALENDAR, PRODUCTS, CUSTOMERS, STORES)

SALES = TableSpec(
    name="ventes",
    feed="ventes",
    extract="fact_ventes",
    key=("date_id", "produit_id", "client_id", "magasin_id"),
    fields=(
        Field("date_id", DATE),
        Field("produit_id", TEXT, max_length=50),
        Field("client_id", BIGINT, truncated=True),
        Field("magasin_id", TEXT, max_length=10),
        Field("quantite", INT, minimum=1),
        Field("montant", DecimalType(12, 2), minimum=0),
    ),
    references=DIMENSIONS,
)

TABLES = (*DIMENSIONS, SALES)

# Sales have no receipt number, so a visit (or basket) is identified by customer, store and date.
VISIT_KEY = ("client_id", "magasin_id", "date_id")
