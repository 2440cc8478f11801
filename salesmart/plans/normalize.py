"""Normalizing load: export lines to the six-table snowflake.

Tables and their natural keys, numbered 1..n in binary (code point) order:

* Region          Region
* Country         (Country, Region)             -> RegionID
* Customer        (FirstName, LastName, Address, City, Country) -> CountryID
* ProductCategory (ProductCategory, ProductCategoryDescription)
* Product         (ProductName, price, ProductCategory) -> ProductCategoryID
* OrderDetail     one row per accepted packed order line, numbered in
                  arrival order (ReceivedAt, SourceFile, LineNo, Position)

Names resolve through lookups that keep the highest ID of a name. Lines with
a missing field are short and rejected whole; a packed element is rejected
when its price, quantity or date does not parse, or its category or product
is unknown. A line delivered more than once counts once per
(SourceFile, LineNo).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.parsing import parse_order_date, parse_price, parse_quantity
from salesmart.functions.text import (
    first_name,
    last_name,
    line_name_key,
    name_tokens,
    store_name_key,
)
from salesmart.operators.constraints import check_constraints
from salesmart.operators.dense_keys import assign_dense_keys
from salesmart.operators.lookups import highest_id_lookup
from salesmart.operators.unnest import unnest_parallel_lists
from salesmart.schema import LINE_KEY, LIST_FIELDS, LOAD_TABLE_NAMES, StoreTables
from salesmart.session import materialize, remove_created
from salesmart.sources.exports import is_short_line, read_wide_orders
from salesmart.sources.store import new_version, publish_version, read_table, write_store

class RejectsFound(RuntimeError):
    """Raised by a load that found rejects and was not told to keep going."""


# ---------------------------------------------------------------- line level


def accepted(wide: DataFrame) -> DataFrame:
    """Wide records without short lines: the lines every table is built from."""
    return wide.filter(~is_short_line())


def unnest_order_lines(wide: DataFrame) -> DataFrame:
    """Raw product, quantity and date pieces per order line of each accepted record.

    Positions run to the shortest of the three lists; other lists play no part.
    """
    return unnest_parallel_lists(
        accepted(wide),
        ["ProductName", "QuantityOrdered", "OrderDate"],
        keep=LINE_KEY,
    )


def parse_typed_fields(wide: DataFrame) -> DataFrame:
    """Typed price, quantity and date per packed order line, with the first failure.

    Positions run to the shortest of the name, price, quantity and date lists.
    Reason is null when all three parse, else 'bad_price', 'bad_quantity' or
    'bad_date', checked in that order.
    """
    pieces = unnest_parallel_lists(
        accepted(wide),
        ["ProductName", "ProductUnitPrice", "QuantityOrdered", "OrderDate"],
        keep=LINE_KEY,
    )
    typed = pieces.select(
        *LINE_KEY,
        "Position",
        "ProductName",
        parse_price(F.col("ProductUnitPrice")).cast("double").alias("UnitPrice"),
        parse_quantity(F.col("QuantityOrdered")).alias("Quantity"),
        parse_order_date(F.col("OrderDate")).alias("OrderDate"),
    )
    reason = (
        F.when(F.col("UnitPrice").isNull(), "bad_price")
        .when(F.col("Quantity").isNull(), "bad_quantity")
        .when(F.col("OrderDate").isNull(), "bad_date")
    )
    return typed.withColumn("Reason", reason)


def split_person_name(exports: DataFrame) -> DataFrame:
    """First and last name of every distinct raw customer name."""
    names = exports.select("Name").where(F.col("Name").isNotNull()).distinct()
    tokens = name_tokens("Name")
    return names.select("Name", first_name(tokens).alias("FirstName"), last_name(tokens).alias("LastName"))


# ------------------------------------------------------------------ the load


@dataclass
class NormalizedLoad:
    """All tables, lookups and rejects of one load, as lazy DataFrames.

    ``exports`` are export lines (``EXPORT_SCHEMA``); repeated deliveries of a
    line may be present and count once. The packed lists are exploded and
    parsed in a single pass (``positions``), written once and read by every
    step. Each property is built on first use; dense numbering writes its
    input to the checkpoint folder at that point.
    """

    exports: DataFrame | None
    created: list[str] = field(default_factory=list)

    def _written(self, df: DataFrame) -> DataFrame:
        return materialize(df, self.created)

    def release(self) -> None:
        """Remove the intermediate tables this load wrote; its DataFrames are unusable after."""
        if self.created:
            remove_created(SparkSession.active(), self.created)

    @classmethod
    def from_parts(cls, people: DataFrame, positions: DataFrame, short_lines: DataFrame) -> NormalizedLoad:
        """A load over prepared parts instead of export lines.

        ``people``, ``positions`` and ``short_lines`` have the layout of the
        properties of those names (for example kept by a stream, batch by
        batch); every table, lookup and reject is derived from them.
        """
        load = cls(exports=None)
        # Seed the cached properties with the given parts.
        load.__dict__.update(people=people, positions=positions, short_lines=short_lines)
        return load

    # --- inputs
    @cached_property
    def wide(self) -> DataFrame:
        """Wide records, one per delivered line, written once for every later step."""
        return materialize(read_wide_orders(self.exports), self.created)

    @cached_property
    def short_lines(self) -> DataFrame:
        """(SourceFile, LineNo) of lines missing a field."""
        return self.wide.where(is_short_line()).select(*LINE_KEY)

    @cached_property
    def people(self) -> DataFrame:
        """Distinct (FirstName, LastName, Address, City, Country, Region) tuples.

        Region, Country and Customer are all distinct projections of these,
        so the lines are scanned once for the three of them.
        """
        tokens = name_tokens("Name")
        return self._written(
            accepted(self.wide).select(
                first_name(tokens).alias("FirstName"),
                last_name(tokens).alias("LastName"),
                "Address",
                "City",
                "Country",
                "Region",
            ).distinct()
        )

    @cached_property
    def positions(self) -> DataFrame:
        """Every packed position of every accepted line, parsed once.

        A position p belongs to the category step when p is within both the
        category and description lists, to the product step when within the
        name, category and price lists, and to the order step when within the
        name, quantity and date lists; positions past a step's shortest list
        are ignored by that step.
        """
        lines = accepted(self.wide)
        in_category = F.least(F.size("ProductCategory"), F.size("ProductCategoryDescription"))
        in_product = F.least(F.size("ProductName"), F.size("ProductCategory"), F.size("ProductUnitPrice"))
        in_order = F.least(F.size("ProductName"), F.size("QuantityOrdered"), F.size("OrderDate"))
        last = F.greatest(in_category, in_product, in_order)
        # One array of per-position structs (shorter lists padded with nulls, cut
        # at the last position any step uses), exploded once: each output row
        # carries one position's pieces, not the whole lists.
        zipped = F.slice(F.arrays_zip(*[F.col(c) for c in LIST_FIELDS]), 1, last)
        # What holds for a whole line is selected first: next to an explode it would
        # be computed again for every position.
        per_line = lines.select(
            "SourceFile",
            "LineNo",
            "ReceivedAt",
            line_name_key("Name").alias("_name_key"),
            in_category.alias("_in_category"),
            in_product.alias("_in_product"),
            in_order.alias("_in_order"),
            zipped.alias("_zipped"),
        )
        exploded = per_line.select(
            *[c for c in per_line.columns if c != "_zipped"], F.posexplode("_zipped").alias("_pos", "_piece")
        ).withColumn("Position", F.col("_pos") + 1)

        def piece(name: str) -> F.Column:
            return F.col("_piece")[name]

        return self._written(
            exploded.select(
                "SourceFile",
                "LineNo",
                "ReceivedAt",
                "_name_key",
                F.col("Position").cast("bigint").alias("Position"),
                (F.col("Position") <= F.col("_in_category")).alias("_category_step"),
                (F.col("Position") <= F.col("_in_product")).alias("_product_step"),
                (F.col("Position") <= F.col("_in_order")).alias("_order_step"),
                piece("ProductName").alias("ProductName"),
                piece("ProductCategory").alias("ProductCategory"),
                piece("ProductCategoryDescription").alias("ProductCategoryDescription"),
                parse_price(piece("ProductUnitPrice")).alias("Price"),
                parse_quantity(piece("QuantityOrdered")).alias("QuantityOrdered"),
                parse_order_date(piece("OrderDate")).alias("OrderDate"),
            )
        )

    # --- Region
    @cached_property
    def region(self) -> DataFrame:
        regions = self.people.select("Region").distinct()
        numbered = assign_dense_keys(regions, ["Region"], "RegionID", created=self.created)
        return numbered.select("RegionID", "Region")

    @cached_property
    def region_lookup(self) -> DataFrame:
        return self.region.select("Region", "RegionID")

    # --- Country
    @cached_property
    def country(self) -> DataFrame:
        pairs = self.people.select("Country", "Region").distinct()
        numbered = assign_dense_keys(pairs, ["Country", "Region"], "CountryID", created=self.created)
        return numbered.join(self.region_lookup, "Region").select("CountryID", "Country", "RegionID")

    @cached_property
    def country_lookup(self) -> DataFrame:
        return highest_id_lookup(self.country, "Country", "CountryID")

    # --- Customer
    @cached_property
    def customer(self) -> DataFrame:
        people = self.people.select("FirstName", "LastName", "Address", "City", "Country").distinct()
        numbered = assign_dense_keys(
            people, ["FirstName", "LastName", "Address", "City", "Country"], "CustomerID",
            created=self.created,
        )
        return numbered.join(self.country_lookup, "Country").select(
            "CustomerID", "FirstName", "LastName", "Address", "City", "CountryID"
        )

    @cached_property
    def customer_lookup(self) -> DataFrame:
        return highest_id_lookup(
            self.customer, store_name_key("FirstName", "LastName"), "CustomerID", key_name="Name"
        )

    # --- ProductCategory
    @cached_property
    def category(self) -> DataFrame:
        pairs = (
            self.positions.where("_category_step")
            .select("ProductCategory", "ProductCategoryDescription")
            .distinct()
        )
        numbered = assign_dense_keys(
            pairs, ["ProductCategory", "ProductCategoryDescription"], "ProductCategoryID",
            created=self.created,
        )
        return numbered.select("ProductCategoryID", "ProductCategory", "ProductCategoryDescription")

    @cached_property
    def category_lookup(self) -> DataFrame:
        return highest_id_lookup(self.category, "ProductCategory", "ProductCategoryID")

    # --- Product
    @cached_property
    def product_pieces(self) -> DataFrame:
        """(name, parsed price, category) of each product-step position, with its category's ID."""
        return (
            self.positions.where("_product_step")
            .select(*LINE_KEY, "Position", "ProductName", "ProductCategory", "Price")
            .join(self.category_lookup, "ProductCategory", "left")
        )

    @cached_property
    def product_triples(self) -> DataFrame:
        """Valid (name, price, category) triples with a known category."""
        return self.product_pieces.where(
            F.col("Price").isNotNull() & F.col("ProductCategoryID").isNotNull()
        )

    @cached_property
    def product(self) -> DataFrame:
        triples = self.product_triples.select(
            "ProductName", "Price", "ProductCategory", "ProductCategoryID"
        ).distinct()
        numbered = assign_dense_keys(
            triples, ["ProductName", "Price", "ProductCategory"], "ProductID", created=self.created
        )
        return numbered.select(
            "ProductID",
            "ProductName",
            F.col("Price").cast("double").alias("ProductUnitPrice"),
            "ProductCategoryID",
        )

    @cached_property
    def product_lookup(self) -> DataFrame:
        return highest_id_lookup(self.product, "ProductName", "ProductID")

    # --- OrderDetail
    @cached_property
    def order_positions(self) -> DataFrame:
        """Order-step positions, typed, with their product resolved and the reason a position fails."""
        resolved = (
            self.positions.where("_order_step")
            .select("SourceFile", "LineNo", "ReceivedAt", "_name_key", "Position", "ProductName",
                    "QuantityOrdered", "OrderDate")
            .join(self.product_lookup, "ProductName", "left")
        )
        reason = (
            F.when(F.col("QuantityOrdered").isNull(), "bad_quantity")
            .when(F.col("OrderDate").isNull(), "bad_date")
            .when(F.col("ProductID").isNull(), "unknown_product")
        )
        return resolved.withColumn("Reason", reason)

    @cached_property
    def order_detail(self) -> DataFrame:
        good = self.order_positions.where(F.col("Reason").isNull())
        keyed = good.join(self.customer_lookup.withColumnRenamed("Name", "_name_key"), "_name_key")
        numbered = assign_dense_keys(
            keyed.select(
                "ReceivedAt", "SourceFile", "LineNo", "Position",
                "CustomerID", "ProductID", "OrderDate", "QuantityOrdered",
            ),
            ["ReceivedAt", "SourceFile", "LineNo", "Position"],
            "OrderID",
            created=self.created,
        )
        return numbered.select("OrderID", "CustomerID", "ProductID", "OrderDate", "QuantityOrdered")

    # --- rejects
    @cached_property
    def rejects(self) -> DataFrame:
        """One row per rejected line or packed element, with its step and reason."""
        short = self.short_lines.select(
            *LINE_KEY,
            F.lit("line").alias("Step"),
            F.lit(None).cast("bigint").alias("Position"),
            F.lit("short_line").alias("Reason"),
        )
        product_reason = F.when(F.col("Price").isNull(), "bad_price").when(
            F.col("ProductCategoryID").isNull(), "unknown_category"
        )
        products = self.product_pieces.select(
            *LINE_KEY, F.lit("product").alias("Step"), "Position", product_reason.alias("Reason")
        ).where(F.col("Reason").isNotNull())
        orders = self.order_positions.where(F.col("Reason").isNotNull()).select(
            *LINE_KEY, F.lit("order").alias("Step"), "Position", "Reason"
        )
        return short.unionByName(products).unionByName(orders)

    # --- the six tables
    def tables(self) -> StoreTables:
        return StoreTables(
            region=self.region,
            country=self.country,
            category=self.category,
            customer=self.customer,
            product=self.product,
            order_detail=self.order_detail,
        )


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per load table name with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(LOAD_TABLE_NAMES[name]).alias("Table"), "Rows")
        for name, df in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def normalize_exports(
    spark: SparkSession,
    exports: DataFrame,
    out_dir: str,
    keep_rejects: bool = False,
) -> DataFrame:
    """Whole load: build the six tables, quarantine rejects, check, write as Parquet.

    Rejects are written to ``<out_dir>/rejects.parquet``. When there are any
    and ``keep_rejects`` is false, the load stops before writing a table. Primary
    keys, not-null columns and foreign keys of the written tables are checked
    before they take the place of earlier ones in ``out_dir``; a violation
    fails the load and leaves the earlier tables as they were. Returns the row
    count of each written table.
    """
    return write_load(spark, NormalizedLoad(exports), out_dir, keep_rejects)


def write_load(
    spark: SparkSession, load: NormalizedLoad, out_dir: str, keep_rejects: bool = False, in_place: bool = False
) -> DataFrame:
    """Write a load's rejects and six tables to ``out_dir``, check them, count them.

    The load's intermediate tables are removed once its tables are written.
    ``in_place`` overwrites earlier tables before the check, for stores that are
    rebuilt from a log again and again.
    """
    out_dir = out_dir.rstrip("/")
    folder = out_dir if in_place else new_version(spark, out_dir)
    try:
        load.rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects.parquet")
        reject_count = spark.read.parquet(f"{out_dir}/rejects.parquet").count()
        if reject_count and not keep_rejects:
            raise RejectsFound(f"{reject_count} rejected lines or elements; see {out_dir}/rejects.parquet")
        tables = load.tables().as_dict()
        write_store(tables, folder)
    finally:
        load.release()
    written = {name: read_table(spark, folder, name) for name in tables}
    violations = check_constraints(StoreTables.from_dict(written)).where(F.col("Violations") > 0)
    bad = violations.collect()
    if bad:
        raise RuntimeError(f"written store violates constraints: {[r.asDict() for r in bad]}")
    if not in_place:
        publish_version(spark, folder)
    return row_counts(spark, {name: read_table(spark, folder, name) for name in tables})


# -------------------------------------------------- resolving against a store


def resolve_customer_keys(wide: DataFrame, customers: DataFrame) -> DataFrame:
    """Store CustomerID of each export line by name key, the highest ID of the name; null when unknown."""
    lookup = highest_id_lookup(customers, store_name_key("FirstName", "LastName"), "CustomerID", key_name="_key")
    return (
        wide.select(*LINE_KEY, line_name_key("Name").alias("_key"))
        .join(lookup, "_key", "left")
        .select(*LINE_KEY, "CustomerID")
    )


def resolve_product_keys(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Store ProductID of each packed order line by exact name, the highest ID; null when unknown."""
    lookup = highest_id_lookup(products, "ProductName", "ProductID")
    return order_lines.join(lookup, "ProductName", "left").select(*LINE_KEY, "Position", "ProductID")
