"""The exact analytics restated as plain SQL (DuckDB dialect), for the tests."""

_AMOUNT = "CAST(p.ProductUnitPrice AS DECIMAL(18,4)) * CAST(o.QuantityOrdered AS DECIMAL(18,0))"

CUSTOMER_ORDER_SPAN = """
SELECT CustomerID, min(OrderDate) AS FirstOrderDate, max(OrderDate) AS LastOrderDate,
       count(*) AS Lines, count(DISTINCT OrderDate) AS ActiveDays
FROM order_detail GROUP BY CustomerID
"""

CUSTOMER_ORDER_GAPS = """
WITH d AS (SELECT DISTINCT CustomerID, OrderDate FROM order_detail),
l AS (SELECT CustomerID, OrderDate,
             lag(OrderDate) OVER (PARTITION BY CustomerID ORDER BY OrderDate) AS PreviousOrderDate FROM d)
SELECT CustomerID, OrderDate, PreviousOrderDate,
       CAST(datediff('day', PreviousOrderDate, OrderDate) AS BIGINT) AS GapDays
FROM l WHERE PreviousOrderDate IS NOT NULL
"""

RUNNING_CUSTOMER_TOTAL = f"""
WITH d AS (
  SELECT o.CustomerID, o.OrderDate, sum({_AMOUNT}) AS amount
  FROM order_detail o JOIN dim_product p ON p.ProductID = o.ProductID
  GROUP BY 1, 2)
SELECT CustomerID, OrderDate, CAST(round(amount, 2) AS DOUBLE) AS DayTotal,
       CAST(round(sum(amount) OVER (PARTITION BY CustomerID ORDER BY OrderDate), 2) AS DOUBLE) AS RunningTotal
FROM d
"""

CUSTOMER_RFM = f"""
SELECT o.CustomerID, max(o.OrderDate) AS LastOrderDate,
       CAST(datediff('day', max(o.OrderDate), DATE '2025-01-01') AS BIGINT) AS RecencyDays,
       count(DISTINCT o.OrderDate) AS Frequency,
       CAST(round(sum({_AMOUNT}), 2) AS DOUBLE) AS Monetary
FROM order_detail o JOIN dim_product p ON p.ProductID = o.ProductID
GROUP BY o.CustomerID
"""

QUARTER_OVER_QUARTER_GROWTH = f"""
WITH q AS (
  SELECT r.Region, CAST(year(o.OrderDate) AS BIGINT) AS Year, CAST(quarter(o.OrderDate) AS BIGINT) AS Quarter,
         sum({_AMOUNT}) AS amount
  FROM order_detail o
  JOIN dim_product p ON p.ProductID = o.ProductID
  JOIN dim_customer c ON c.CustomerID = o.CustomerID
  JOIN dim_country n ON n.CountryID = c.CountryID
  JOIN dim_region r ON r.RegionID = n.RegionID
  GROUP BY 1, 2, 3)
SELECT a.Region, a.Year, a.Quarter, CAST(round(a.amount, 2) AS DOUBLE) AS Total,
       CAST(round(b.amount, 2) AS DOUBLE) AS PreviousTotal,
       CASE WHEN round(b.amount, 2) <> 0 THEN CAST(a.amount - b.amount AS DOUBLE) / CAST(b.amount AS DOUBLE) END AS Growth
FROM q a LEFT JOIN q b
  ON b.Region = a.Region AND b.Year * 4 + b.Quarter = a.Year * 4 + a.Quarter - 1
"""

YEARLY_CUSTOMER_RETENTION = """
WITH y AS (SELECT DISTINCT CustomerID, CAST(year(OrderDate) AS BIGINT) AS Year FROM order_detail)
SELECT a.Year, count(*) AS Customers, count(b.CustomerID) AS Retained,
       count(b.CustomerID) / count(*) AS Rate
FROM y a LEFT JOIN y b ON b.CustomerID = a.CustomerID AND b.Year = a.Year + 1
GROUP BY a.Year
"""

PRODUCT_PAIR_COUNTS = """
WITH b AS (SELECT DISTINCT CustomerID, OrderDate, ProductID FROM order_detail)
SELECT x.ProductID AS ProductA, y.ProductID AS ProductB, count(*) AS Baskets
FROM b x JOIN b y ON x.CustomerID = y.CustomerID AND x.OrderDate = y.OrderDate AND x.ProductID < y.ProductID
GROUP BY 1, 2
HAVING count(*) >= 20
"""

CUSTOMER_COHORT_RETENTION = """
WITH a AS (SELECT DISTINCT CustomerID, year(OrderDate) * 4 + quarter(OrderDate) - 1 AS q FROM order_detail),
f AS (SELECT CustomerID, min(q) AS cohort FROM a GROUP BY 1),
c AS (SELECT f.cohort, a.q - f.cohort AS since, count(*) AS n FROM a JOIN f USING (CustomerID) GROUP BY 1, 2)
SELECT CAST(c.cohort // 4 AS BIGINT) AS CohortYear, CAST(c.cohort % 4 + 1 AS BIGINT) AS CohortQuarter,
       CAST(c.since AS BIGINT) AS QuartersSince, c.n AS Customers, c.n / s.n AS Share
FROM c JOIN c s ON s.cohort = c.cohort AND s.since = 0
"""
