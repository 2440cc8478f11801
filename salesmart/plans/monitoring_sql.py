"""The monitoring jobs restated as plain SQL (DuckDB dialect), for the tests."""

from salesmart.plans.normalize_sql import _TABLES, _WIDE, _WS, _date

DUPLICATE_DELIVERIES = """
SELECT SourceFile, count(DISTINCT LineNo) AS Lines, count(*) AS "Rows"
FROM order_exports
GROUP BY SourceFile
HAVING count(*) > count(DISTINCT LineNo)
"""

RAGGED_EXPORT_ROWS = f"""WITH {_WIDE}
SELECT SourceFile, LineNo, CAST(len(ProductName) AS BIGINT) AS Names,
       CAST(len(ProductCategory) AS BIGINT) AS Categories,
       CAST(len(ProductCategoryDescription) AS BIGINT) AS Descriptions,
       CAST(len(ProductUnitPrice) AS BIGINT) AS Prices, CAST(len(QuantityOrdered) AS BIGINT) AS Quantities,
       CAST(len(OrderDate) AS BIGINT) AS Dates
FROM accepted
WHERE NOT (len(ProductName) = len(ProductCategory) AND len(ProductName) = len(ProductCategoryDescription)
       AND len(ProductName) = len(ProductUnitPrice) AND len(ProductName) = len(QuantityOrdered)
       AND len(ProductName) = len(OrderDate))
"""

LATE_EXPORT_FILES = f"""WITH {_WIDE},
pieces AS (SELECT SourceFile, ReceivedAt, {_date('OrderDate[i]')} AS d
           FROM accepted, range(1, len(OrderDate) + 1) t(i)),
landed AS (SELECT SourceFile, max(ReceivedAt) AS ReceivedAt FROM order_exports GROUP BY SourceFile),
files AS (SELECT SourceFile, any_value(landed.ReceivedAt) AS ReceivedAt, max(d) AS LatestOrderDate
          FROM pieces JOIN landed USING (SourceFile) GROUP BY SourceFile)
SELECT SourceFile, ReceivedAt, LatestOrderDate,
       CAST(datediff('day', LatestOrderDate, CAST(ReceivedAt AS DATE)) AS BIGINT) AS DaysLate
FROM files
WHERE LatestOrderDate IS NOT NULL AND datediff('day', LatestOrderDate, CAST(ReceivedAt AS DATE)) > 30
"""

_NAME_KEY = f"array_to_string(regexp_extract_all(Name, '[^{_WS[1:-1]}]+'), ' ')"

NEW_CUSTOMERS_IN_EXPORTS = f"""WITH {_WIDE},
keyed AS (SELECT {_NAME_KEY} AS Name, ReceivedAt FROM wide)
SELECT Name, min(ReceivedAt) AS FirstSeen, count(*) AS Lines
FROM keyed
WHERE Name <> '' AND Name NOT IN (SELECT trim(FirstName || ' ' || LastName) FROM dim_customer)
GROUP BY Name
"""

CUSTOMER_NAME_VARIANTS = f"""WITH {_WIDE},
keyed AS (SELECT {_NAME_KEY} AS k FROM wide)
SELECT lower(k) AS Folded, count(DISTINCT k) AS Variants, count(*) AS Lines
FROM keyed WHERE k <> ''
GROUP BY lower(k)
HAVING count(DISTINCT k) >= 2
"""

EXPORT_PRICE_DRIFT = f"""WITH {_TABLES},
store AS (SELECT ProductName, arg_max(ProductUnitPrice, ProductID) AS StorePrice
          FROM dim_product GROUP BY ProductName),
t AS (SELECT p.ProductName, p.Price, s.StorePrice
      FROM product_pieces p JOIN store s ON s.ProductName = p.ProductName
      WHERE p.Price IS NOT NULL AND p.ProductCategory IN (SELECT ProductCategory FROM category_lookup))
SELECT ProductName, StorePrice, count(DISTINCT Price) AS ExportPrices,
       CAST(min(Price) AS DOUBLE) AS MinExportPrice, CAST(max(Price) AS DOUBLE) AS MaxExportPrice,
       count(*) FILTER (WHERE Price <> CAST(StorePrice AS DECIMAL(18,4))) AS Lines
FROM t
GROUP BY ProductName, StorePrice
HAVING count(*) FILTER (WHERE Price <> CAST(StorePrice AS DECIMAL(18,4))) > 0
"""

DUPLICATE_CUSTOMER_NAMES = """
SELECT trim(FirstName || ' ' || LastName) AS Name, count(*) AS "Rows",
       count(DISTINCT Address) AS Addresses, max(CustomerID) AS ResolvedID
FROM dim_customer
GROUP BY 1
HAVING count(*) >= 2
"""

PRODUCT_PRICE_VARIANTS = """
SELECT ProductName, count(*) AS "Rows", min(ProductUnitPrice) AS MinPrice, max(ProductUnitPrice) AS MaxPrice,
       max(ProductID) AS ResolvedID, arg_max(ProductUnitPrice, ProductID) AS ResolvedPrice
FROM dim_product
GROUP BY ProductName
HAVING count(*) >= 2
"""

EXPORT_FILE_SUMMARY = f"""WITH {_TABLES},
per_file AS (
  SELECT SourceFile, max(ReceivedAt) AS ReceivedAt, count(*) AS Lines,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accepted a
                                            WHERE a.SourceFile = w.SourceFile AND a.LineNo = w.LineNo)) AS ShortLines
  FROM wide w GROUP BY SourceFile),
accepted_orders AS (
  SELECT SourceFile, count(*) AS n FROM order_pieces
  WHERE Quantity IS NOT NULL AND OrderDay IS NOT NULL
    AND ProductName IN (SELECT ProductName FROM product_lookup)
  GROUP BY SourceFile),
rejected AS (SELECT SourceFile, count(*) AS n FROM rejects WHERE Step <> 'line' GROUP BY SourceFile)
SELECT f.SourceFile, f.ReceivedAt, f.Lines, f.ShortLines, coalesce(o.n, 0) AS OrderLines,
       coalesce(r.n, 0) AS RejectedElements
FROM per_file f LEFT JOIN accepted_orders o USING (SourceFile) LEFT JOIN rejected r USING (SourceFile)
"""
