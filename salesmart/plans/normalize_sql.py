"""The normalizing load restated as plain SQL (DuckDB dialect).

Every statement recomputes from ``order_exports`` with one global
``row_number()`` per table, the simplest correct form of each rule; the tests
compare the Spark load with them. ``_WS`` is the Unicode white space class.
"""

_WS = r"[\p{Z}\t\n\x0B\f\r\x{85}]"

# Wide records: one row per delivered line, list fields split on ';'.
_WIDE = rf"""
wide AS (
  SELECT SourceFile, LineNo, ReceivedAt,
         regexp_replace(Name, '^{_WS}+', '') AS Name,
         Address, City, Country, Region,
         string_split(ProductName, ';') AS ProductName,
         string_split(ProductCategory, ';') AS ProductCategory,
         string_split(ProductCategoryDescription, ';') AS ProductCategoryDescription,
         string_split(ProductUnitPrice, ';') AS ProductUnitPrice,
         string_split(QuantityOrdered, ';') AS QuantityOrdered,
         string_split(regexp_replace(OrderDate, '{_WS}+$', ''), ';') AS OrderDate
  FROM (SELECT DISTINCT * FROM order_exports)),
accepted AS (
  SELECT * FROM wide
  WHERE Name IS NOT NULL AND Address IS NOT NULL AND City IS NOT NULL AND Country IS NOT NULL
    AND Region IS NOT NULL AND ProductName IS NOT NULL AND ProductCategory IS NOT NULL
    AND ProductCategoryDescription IS NOT NULL AND ProductUnitPrice IS NOT NULL
    AND QuantityOrdered IS NOT NULL AND OrderDate IS NOT NULL)"""


def _price(piece: str) -> str:
    text = f"regexp_replace({piece}, '^{_WS}+|{_WS}+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\\.[0-9]{{1,4}})?') "
            f"THEN TRY_CAST({text} AS DECIMAL(38,4)) END")


def _quantity(piece: str) -> str:
    text = f"regexp_replace({piece}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def _date(piece: str) -> str:
    return (f"CASE WHEN regexp_full_match({piece}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({piece}, '%Y%m%d') AS DATE) END")


_TOKENS = f"regexp_extract_all(Name, '[^{_WS[1:-1]}]+')"

_TABLES = _WIDE + f""",
regions AS (
  SELECT row_number() OVER (ORDER BY Region) AS RegionID, Region
  FROM (SELECT DISTINCT Region FROM accepted)),
countries AS (
  SELECT row_number() OVER (ORDER BY p.Country, p.Region) AS CountryID, p.Country, r.RegionID
  FROM (SELECT DISTINCT Country, Region FROM accepted) p JOIN regions r ON r.Region = p.Region),
country_lookup AS (SELECT Country, max(CountryID) AS CountryID FROM countries GROUP BY Country),
people AS (
  SELECT DISTINCT coalesce({_TOKENS}[1], '') AS FirstName,
         array_to_string(list_slice({_TOKENS}, 2, len({_TOKENS})), ' ') AS LastName,
         Address, City, Country
  FROM accepted),
customers AS (
  SELECT row_number() OVER (ORDER BY p.FirstName, p.LastName, p.Address, p.City, p.Country) AS CustomerID,
         p.FirstName, p.LastName, p.Address, p.City, l.CountryID
  FROM people p JOIN country_lookup l ON l.Country = p.Country),
customer_lookup AS (
  SELECT trim(FirstName || ' ' || LastName) AS Name, max(CustomerID) AS CustomerID
  FROM customers GROUP BY 1),
category_pieces AS (
  SELECT ProductCategory[i] AS ProductCategory, ProductCategoryDescription[i] AS ProductCategoryDescription
  FROM accepted, range(1, least(len(ProductCategory), len(ProductCategoryDescription)) + 1) t(i)),
categories AS (
  SELECT row_number() OVER (ORDER BY ProductCategory, ProductCategoryDescription) AS ProductCategoryID,
         ProductCategory, ProductCategoryDescription
  FROM (SELECT DISTINCT * FROM category_pieces)),
category_lookup AS (
  SELECT ProductCategory, max(ProductCategoryID) AS ProductCategoryID FROM categories GROUP BY 1),
product_pieces AS (
  SELECT SourceFile, LineNo, i AS Position, ProductName[i] AS ProductName,
         ProductCategory[i] AS ProductCategory, {_price('ProductUnitPrice[i]')} AS Price
  FROM accepted, range(1, least(len(ProductName), len(ProductCategory), len(ProductUnitPrice)) + 1) t(i)),
products AS (
  SELECT row_number() OVER (ORDER BY t.ProductName, t.Price, t.ProductCategory) AS ProductID,
         t.ProductName, CAST(t.Price AS DOUBLE) AS ProductUnitPrice, l.ProductCategoryID
  FROM (SELECT DISTINCT ProductName, Price, ProductCategory FROM product_pieces WHERE Price IS NOT NULL) t
  JOIN category_lookup l ON l.ProductCategory = t.ProductCategory),
product_lookup AS (SELECT ProductName, max(ProductID) AS ProductID FROM products GROUP BY 1),
order_pieces AS (
  SELECT SourceFile, LineNo, ReceivedAt, array_to_string({_TOKENS}, ' ') AS NameKey, i AS Position,
         ProductName[i] AS ProductName, QuantityOrdered[i] AS QuantityText, OrderDate[i] AS DateText,
         {_quantity('QuantityOrdered[i]')} AS Quantity, {_date('OrderDate[i]')} AS OrderDay
  FROM accepted, range(1, least(len(ProductName), len(QuantityOrdered), len(OrderDate)) + 1) t(i)),
orders AS (
  SELECT row_number() OVER (ORDER BY o.ReceivedAt, o.SourceFile, o.LineNo, o.Position) AS OrderID,
         c.CustomerID, p.ProductID, o.OrderDay AS OrderDate, o.Quantity AS QuantityOrdered
  FROM order_pieces o
  JOIN product_lookup p ON p.ProductName = o.ProductName
  JOIN customer_lookup c ON c.Name = o.NameKey
  WHERE o.Quantity IS NOT NULL AND o.OrderDay IS NOT NULL),
rejects AS (
  SELECT SourceFile, LineNo, 'line' AS Step, CAST(NULL AS BIGINT) AS Position, 'short_line' AS Reason
  FROM wide w
  WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.SourceFile = w.SourceFile AND a.LineNo = w.LineNo)
  UNION ALL
  SELECT SourceFile, LineNo, 'product', Position,
         CASE WHEN Price IS NULL THEN 'bad_price'
              WHEN ProductCategory NOT IN (SELECT ProductCategory FROM category_lookup) THEN 'unknown_category' END
  FROM product_pieces
  WHERE Price IS NULL OR ProductCategory NOT IN (SELECT ProductCategory FROM category_lookup)
  UNION ALL
  SELECT SourceFile, LineNo, 'order', Position,
         CASE WHEN Quantity IS NULL THEN 'bad_quantity' WHEN OrderDay IS NULL THEN 'bad_date'
              ELSE 'unknown_product' END
  FROM order_pieces
  WHERE Quantity IS NULL OR OrderDay IS NULL OR ProductName NOT IN (SELECT ProductName FROM product_lookup))"""

READ_WIDE_ORDERS = f"WITH {_WIDE} SELECT * FROM wide"

UNNEST_ORDER_LINES = f"""WITH {_WIDE}
SELECT SourceFile, LineNo, CAST(i AS BIGINT) AS Position, ProductName[i] AS ProductName,
       QuantityOrdered[i] AS QuantityOrdered, OrderDate[i] AS OrderDate
FROM accepted, range(1, least(len(ProductName), len(QuantityOrdered), len(OrderDate)) + 1) t(i)
"""

PARSE_TYPED_FIELDS = f"""WITH {_WIDE},
typed AS (
  SELECT SourceFile, LineNo, CAST(i AS BIGINT) AS Position, ProductName[i] AS ProductName,
         CAST({_price('ProductUnitPrice[i]')} AS DOUBLE) AS UnitPrice,
         {_quantity('QuantityOrdered[i]')} AS Quantity,
         {_date('OrderDate[i]')} AS OrderDate
  FROM accepted,
       range(1, least(len(ProductName), len(ProductUnitPrice), len(QuantityOrdered), len(OrderDate)) + 1) t(i))
SELECT *, CASE WHEN UnitPrice IS NULL THEN 'bad_price' WHEN Quantity IS NULL THEN 'bad_quantity'
               WHEN OrderDate IS NULL THEN 'bad_date' END AS Reason
FROM typed
"""

SPLIT_PERSON_NAME = f"""
SELECT Name, coalesce({_TOKENS}[1], '') AS FirstName,
       array_to_string(list_slice({_TOKENS}, 2, len({_TOKENS})), ' ') AS LastName
FROM (SELECT DISTINCT Name FROM order_exports WHERE Name IS NOT NULL)
"""

REGION_TABLE = f"WITH {_TABLES} SELECT CAST(RegionID AS BIGINT) AS RegionID, Region FROM regions"
REGION_LOOKUP = f"WITH {_TABLES} SELECT Region, CAST(RegionID AS BIGINT) AS RegionID FROM regions"
COUNTRY_TABLE = f"WITH {_TABLES} SELECT CAST(CountryID AS BIGINT) AS CountryID, Country, CAST(RegionID AS BIGINT) AS RegionID FROM countries"
COUNTRY_LOOKUP = f"WITH {_TABLES} SELECT Country, CAST(CountryID AS BIGINT) AS CountryID FROM country_lookup"
CUSTOMER_TABLE = f"""WITH {_TABLES}
SELECT CAST(CustomerID AS BIGINT) AS CustomerID, FirstName, LastName, Address, City,
       CAST(CountryID AS BIGINT) AS CountryID FROM customers"""
CUSTOMER_LOOKUP = f"WITH {_TABLES} SELECT Name, CAST(CustomerID AS BIGINT) AS CustomerID FROM customer_lookup"
PRODUCT_CATEGORY_TABLE = f"""WITH {_TABLES}
SELECT CAST(ProductCategoryID AS BIGINT) AS ProductCategoryID, ProductCategory, ProductCategoryDescription
FROM categories"""
PRODUCT_CATEGORY_LOOKUP = f"""WITH {_TABLES}
SELECT ProductCategory, CAST(ProductCategoryID AS BIGINT) AS ProductCategoryID FROM category_lookup"""
PRODUCT_TABLE = f"""WITH {_TABLES}
SELECT CAST(ProductID AS BIGINT) AS ProductID, ProductName, ProductUnitPrice,
       CAST(ProductCategoryID AS BIGINT) AS ProductCategoryID FROM products"""
PRODUCT_LOOKUP = f"WITH {_TABLES} SELECT ProductName, CAST(ProductID AS BIGINT) AS ProductID FROM product_lookup"
ORDER_DETAIL_TABLE = f"""WITH {_TABLES}
SELECT CAST(OrderID AS BIGINT) AS OrderID, CAST(CustomerID AS BIGINT) AS CustomerID,
       CAST(ProductID AS BIGINT) AS ProductID, OrderDate, QuantityOrdered FROM orders"""
EXPORT_REJECTS = f"WITH {_TABLES} SELECT SourceFile, LineNo, Step, CAST(Position AS BIGINT) AS Position, Reason FROM rejects"

NORMALIZE_COUNTS = f"""WITH {_TABLES}
SELECT 'Region' AS "Table", count(*) AS "Rows" FROM regions
UNION ALL SELECT 'Country', count(*) FROM countries
UNION ALL SELECT 'Customer', count(*) FROM customers
UNION ALL SELECT 'ProductCategory', count(*) FROM categories
UNION ALL SELECT 'Product', count(*) FROM products
UNION ALL SELECT 'OrderDetail', count(*) FROM orders"""

EXPORTS_REGION_TOTALS = f"""WITH {_TABLES}
SELECT r.Region,
       CAST(round(sum(CAST(p.ProductUnitPrice AS DECIMAL(18,4)) * CAST(o.QuantityOrdered AS DECIMAL(18,0))), 2)
            AS DOUBLE) AS Total
FROM orders o
JOIN products p ON p.ProductID = o.ProductID
JOIN customers c ON c.CustomerID = o.CustomerID
JOIN countries n ON n.CountryID = c.CountryID
JOIN regions r ON r.RegionID = n.RegionID
GROUP BY r.RegionID, r.Region
ORDER BY sum(CAST(p.ProductUnitPrice AS DECIMAL(18,4)) * CAST(o.QuantityOrdered AS DECIMAL(18,0))) DESC, r.Region"""

RESOLVE_KEYS = f"""WITH {_WIDE},
store AS (SELECT trim(FirstName || ' ' || LastName) AS k, max(CustomerID) AS CustomerID FROM dim_customer GROUP BY 1)
SELECT w.SourceFile, w.LineNo, s.CustomerID
FROM wide w LEFT JOIN store s ON s.k = array_to_string({_TOKENS}, ' ')
"""

RESOLVE_PRODUCT_KEYS = f"""WITH {_WIDE},
store AS (SELECT ProductName, max(ProductID) AS ProductID FROM dim_product GROUP BY 1),
pieces AS (SELECT SourceFile, LineNo, CAST(i AS BIGINT) AS Position, ProductName[i] AS ProductName
           FROM accepted, range(1, least(len(ProductName), len(QuantityOrdered), len(OrderDate)) + 1) t(i))
SELECT p.SourceFile, p.LineNo, p.Position, s.ProductID
FROM pieces p LEFT JOIN store s ON s.ProductName = p.ProductName
"""

ASSIGN_DENSE_KEYS = """
SELECT OrderID, row_number() OVER (ORDER BY OrderDate, OrderID) AS LineNumber FROM order_detail
"""

# Store tables with their columns, in declaration order (first column is the key).
_STORE_COLUMNS = {
    "dim_region": ["RegionID", "Region"],
    "dim_country": ["CountryID", "Country", "RegionID"],
    "dim_category": ["ProductCategoryID", "ProductCategory", "ProductCategoryDescription"],
    "dim_customer": ["CustomerID", "FirstName", "LastName", "Address", "City", "CountryID"],
    "dim_product": ["ProductID", "ProductName", "ProductUnitPrice", "ProductCategoryID"],
    "order_detail": ["OrderID", "CustomerID", "ProductID", "OrderDate", "QuantityOrdered"],
}
_FOREIGN_KEYS = [
    ("dim_country", "RegionID", "dim_region"),
    ("dim_customer", "CountryID", "dim_country"),
    ("dim_product", "ProductCategoryID", "dim_category"),
    ("order_detail", "CustomerID", "dim_customer"),
    ("order_detail", "ProductID", "dim_product"),
]


def _constraint_checks() -> str:
    parts = []
    for table, (key, *others) in _STORE_COLUMNS.items():
        parts.append(
            f"""SELECT '{table}' AS "Table", 'primary key' AS "Constraint",
       CAST((SELECT count(*) FROM {table} WHERE {key} IS NULL)
          + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {key} IS NOT NULL
                                              GROUP BY {key} HAVING count(*) > 1)) AS BIGINT) AS Violations"""
        )
        for column in others:
            parts.append(
                f"""SELECT '{table}', 'not null {column}', CAST(count(*) AS BIGINT) FROM {table} WHERE {column} IS NULL"""
            )
    for child, column, parent in _FOREIGN_KEYS:
        parent_key = _STORE_COLUMNS[parent][0]
        parts.append(
            f"""SELECT '{child}', 'foreign key {column}', CAST(count(*) AS BIGINT) FROM {child}
WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_key} FROM {parent} WHERE {parent_key} IS NOT NULL)"""
        )
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS = _constraint_checks()

STORE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS "Table", count(*) AS "Rows" FROM {table}""" for table in _STORE_COLUMNS
)

DAILY_QUANTITIES = f"""WITH {_TABLES}
SELECT OrderDate, count(*) AS Lines, CAST(sum(QuantityOrdered) AS BIGINT) AS Quantity FROM orders GROUP BY 1"""

REJECT_COUNTS = f"""WITH {_TABLES}
SELECT Step, Reason, count(*) AS Rejects FROM rejects GROUP BY 1, 2"""

LATE_WINDOW_TOTALS = f"""WITH {_WIDE},
arrivals AS (SELECT ReceivedAt, lag(ReceivedAt) OVER (ORDER BY ReceivedAt) - INTERVAL 30 DAY AS wm
             FROM (SELECT DISTINCT ReceivedAt FROM wide)),
pieces AS (
  SELECT a.ReceivedAt, {_quantity('a.QuantityOrdered[i]')} AS q, {_date('a.OrderDate[i]')} AS d
  FROM accepted a, range(1, least(len(a.ProductName), len(a.QuantityOrdered), len(a.OrderDate)) + 1) t(i)),
flagged AS (
  SELECT p.q, p.d, (w.wm IS NOT NULL AND p.d < CAST(w.wm AS DATE)) AS late
  FROM pieces p JOIN arrivals w ON w.ReceivedAt = p.ReceivedAt
  WHERE p.q IS NOT NULL AND p.d IS NOT NULL)
SELECT CAST(date_trunc('month', d) AS DATE) AS Month,
       count(*) FILTER (WHERE NOT late) AS OnTimeLines,
       CAST(coalesce(sum(q) FILTER (WHERE NOT late), 0) AS BIGINT) AS OnTimeQuantity,
       count(*) FILTER (WHERE late) AS LateLines
FROM flagged GROUP BY 1"""
