"""Fixed schemas of the export lines and of the six store tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The eleven payload fields of an export line, in file (tab) order.
PAYLOAD_FIELDS = [
    "Name",
    "Address",
    "City",
    "Country",
    "Region",
    "ProductName",
    "ProductCategory",
    "ProductCategoryDescription",
    "ProductUnitPrice",
    "QuantityOrdered",
    "OrderDate",
]

# The six payload fields that hold ';'-separated parallel lists.
LIST_FIELDS = PAYLOAD_FIELDS[5:]

# Export lines as stored: one row per data line of an export file.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("SourceFile", T.StringType()),
        T.StructField("LineNo", T.LongType()),
        T.StructField("ReceivedAt", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS]
)

LINE_KEY = ["SourceFile", "LineNo"]

STORE_SCHEMAS: dict[str, T.StructType] = {
    "dim_region": T.StructType(
        [T.StructField("RegionID", T.LongType()), T.StructField("Region", T.StringType())]
    ),
    "dim_country": T.StructType(
        [
            T.StructField("CountryID", T.LongType()),
            T.StructField("Country", T.StringType()),
            T.StructField("RegionID", T.LongType()),
        ]
    ),
    "dim_category": T.StructType(
        [
            T.StructField("ProductCategoryID", T.LongType()),
            T.StructField("ProductCategory", T.StringType()),
            T.StructField("ProductCategoryDescription", T.StringType()),
        ]
    ),
    "dim_customer": T.StructType(
        [
            T.StructField("CustomerID", T.LongType()),
            T.StructField("FirstName", T.StringType()),
            T.StructField("LastName", T.StringType()),
            T.StructField("Address", T.StringType()),
            T.StructField("City", T.StringType()),
            T.StructField("CountryID", T.LongType()),
        ]
    ),
    "dim_product": T.StructType(
        [
            T.StructField("ProductID", T.LongType()),
            T.StructField("ProductName", T.StringType()),
            T.StructField("ProductUnitPrice", T.DoubleType()),
            T.StructField("ProductCategoryID", T.LongType()),
        ]
    ),
    "order_detail": T.StructType(
        [
            T.StructField("OrderID", T.LongType()),
            T.StructField("CustomerID", T.LongType()),
            T.StructField("ProductID", T.LongType()),
            T.StructField("OrderDate", T.DateType()),
            T.StructField("QuantityOrdered", T.LongType()),
        ]
    ),
}

STORE_TABLES = list(STORE_SCHEMAS)

# Store table name -> name of the table a normalizing load builds.
LOAD_TABLE_NAMES = {
    "dim_region": "Region",
    "dim_country": "Country",
    "dim_customer": "Customer",
    "dim_category": "ProductCategory",
    "dim_product": "Product",
    "order_detail": "OrderDetail",
}

# Foreign keys of the snowflake: (child table, column, parent table).
FOREIGN_KEYS = [
    ("dim_country", "RegionID", "dim_region"),
    ("dim_customer", "CountryID", "dim_country"),
    ("dim_product", "ProductCategoryID", "dim_category"),
    ("order_detail", "CustomerID", "dim_customer"),
    ("order_detail", "ProductID", "dim_product"),
]


@dataclass(frozen=True)
class StoreTables:
    """The six tables of the sales store."""

    region: DataFrame
    country: DataFrame
    category: DataFrame
    customer: DataFrame
    product: DataFrame
    order_detail: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "dim_region": self.region,
            "dim_country": self.country,
            "dim_category": self.category,
            "dim_customer": self.customer,
            "dim_product": self.product,
            "order_detail": self.order_detail,
        }

    @classmethod
    def from_dict(cls, tables: dict[str, DataFrame]) -> StoreTables:
        return cls(
            region=tables["dim_region"],
            country=tables["dim_country"],
            category=tables["dim_category"],
            customer=tables["dim_customer"],
            product=tables["dim_product"],
            order_detail=tables["order_detail"],
        )
