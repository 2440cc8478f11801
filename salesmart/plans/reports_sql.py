"""The store reports restated as plain SQL (DuckDB dialect), line by line.

Each constant computes the same result as the report of that name in
``reports`` without its plan choices (no pre-aggregation, one window over all
lines where the report reduces first). The tests run both and compare. Views
are named after the store tables.
"""

# Exact amount of an order line joined to its product row.
_AMOUNT = "CAST(p.ProductUnitPrice AS DECIMAL(18,4)) * CAST(o.QuantityOrdered AS DECIMAL(18,0))"

_STATEMENT_NAME = "'Quillmere Harbour Supply Co'"

CUSTOMER_ORDER_LINES = f"""
WITH target AS (
  SELECT max(CustomerID) AS CustomerID FROM dim_customer
  WHERE trim(FirstName || ' ' || LastName) = trim({_STATEMENT_NAME}))
SELECT c.FirstName || ' ' || c.LastName AS Name, p.ProductName,
       strftime(o.OrderDate, '%Y-%m-%d') AS OrderDate,
       CAST(p.ProductUnitPrice AS DOUBLE) AS ProductUnitPrice,
       CAST(o.QuantityOrdered AS BIGINT) AS QuantityOrdered,
       CAST(round({_AMOUNT}, 2) AS DOUBLE) AS Total
FROM order_detail o
JOIN target t ON t.CustomerID = o.CustomerID
JOIN dim_product p ON p.ProductID = o.ProductID
JOIN dim_customer c ON c.CustomerID = o.CustomerID
"""

CUSTOMER_TOTAL = f"""
SELECT c.FirstName || ' ' || c.LastName AS Name,
       CAST(round(sum({_AMOUNT}), 2) AS DOUBLE) AS Total
FROM order_detail o
JOIN dim_product p ON p.ProductID = o.ProductID
JOIN dim_customer c ON c.CustomerID = o.CustomerID
WHERE trim(c.FirstName || ' ' || c.LastName) = trim({_STATEMENT_NAME})
GROUP BY c.CustomerID, c.FirstName, c.LastName
"""

CUSTOMER_TOTALS = f"""
SELECT c.FirstName || ' ' || c.LastName AS Name,
       CAST(round(sum({_AMOUNT}), 2) AS DOUBLE) AS Total
FROM order_detail o
JOIN dim_product p ON p.ProductID = o.ProductID
JOIN dim_customer c ON c.CustomerID = o.CustomerID
GROUP BY c.CustomerID, c.FirstName, c.LastName
ORDER BY sum({_AMOUNT}) DESC, c.CustomerID
"""

REGION_TOTALS = f"""
SELECT r.Region, CAST(round(sum({_AMOUNT}), 2) AS DOUBLE) AS Total
FROM order_detail o
JOIN dim_product p ON p.ProductID = o.ProductID
JOIN dim_customer c ON c.CustomerID = o.CustomerID
JOIN dim_country n ON n.CountryID = c.CountryID
JOIN dim_region r ON r.RegionID = n.RegionID
GROUP BY r.RegionID, r.Region
ORDER BY sum({_AMOUNT}) DESC, r.Region
"""

COUNTRY_TOTALS = f"""
SELECT n.Country, CAST(round(sum({_AMOUNT}), 0) AS DOUBLE) AS Total
FROM order_detail o
JOIN dim_product p ON p.ProductID = o.ProductID
JOIN dim_customer c ON c.CustomerID = o.CustomerID
JOIN dim_country n ON n.CountryID = c.CountryID
GROUP BY n.Country
ORDER BY Total DESC, n.Country
"""

_REGION_COUNTRY = f"""
SELECT r.Region, n.Country, sum({_AMOUNT}) AS amount
FROM order_detail o
JOIN dim_product p ON p.ProductID = o.ProductID
JOIN dim_customer c ON c.CustomerID = o.CustomerID
JOIN dim_country n ON n.CountryID = c.CountryID
JOIN dim_region r ON r.RegionID = n.RegionID
GROUP BY r.Region, n.Country
"""

COUNTRY_RANK_IN_REGION = f"""
WITH t AS ({_REGION_COUNTRY})
SELECT Region, Country, CAST(round(amount, 0) AS DOUBLE) AS CountryTotal,
       CAST(rank() OVER (PARTITION BY Region ORDER BY round(amount, 0) DESC) AS BIGINT) AS TotalRank
FROM t
ORDER BY Region, CountryTotal DESC, Country
"""

TOP_COUNTRY_PER_REGION = f"""
WITH t AS ({_REGION_COUNTRY}),
ranked AS (SELECT *, rank() OVER (PARTITION BY Region ORDER BY amount DESC) AS rk FROM t)
SELECT Region, Country, CAST(round(amount, 0) AS DOUBLE) AS CountryTotal,
       CAST(rk AS BIGINT) AS CountryRegionalRank
FROM ranked WHERE rk = 1
ORDER BY Region, Country
"""

CUSTOMER_QUARTERLY_SALES = f"""
SELECT 'Q' || CAST(quarter(o.OrderDate) AS VARCHAR) AS Quarter,
       CAST(year(o.OrderDate) AS BIGINT) AS Year, o.CustomerID,
       CAST(round(sum({_AMOUNT}), 0) AS DOUBLE) AS Total
FROM order_detail o
JOIN dim_product p ON p.ProductID = o.ProductID
GROUP BY 1, 2, 3
ORDER BY Year, Quarter, CustomerID
"""

TOP_CUSTOMERS_PER_QUARTER = f"""
WITH q AS ({CUSTOMER_QUARTERLY_SALES}),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY Quarter, Year ORDER BY Total DESC) AS BIGINT) AS CustomerRank FROM q)
SELECT * FROM ranked WHERE CustomerRank <= 5
ORDER BY Year, Quarter, CustomerRank, CustomerID
"""

MONTHLY_SALES_RANK = f"""
WITH m AS (
  SELECT month(o.OrderDate) AS mo, sum(round({_AMOUNT}, 0)) AS total
  FROM order_detail o JOIN dim_product p ON p.ProductID = o.ProductID
  GROUP BY 1)
SELECT monthname(make_date(2000, mo, 1)) AS Month, CAST(total AS DOUBLE) AS Total,
       CAST(row_number() OVER (ORDER BY total DESC, mo) AS BIGINT) AS TotalRank
FROM m
ORDER BY TotalRank
"""

MAX_DAYS_WITHOUT_ORDER = """
WITH l AS (
  SELECT CustomerID, OrderDate,
         lag(OrderDate) OVER (PARTITION BY CustomerID ORDER BY OrderDate) AS Prev
  FROM order_detail),
g AS (
  SELECT CustomerID, OrderDate, Prev, datediff('day', Prev, OrderDate) AS gap,
         row_number() OVER (PARTITION BY CustomerID
                            ORDER BY datediff('day', Prev, OrderDate) DESC, OrderDate) AS rn
  FROM l WHERE Prev IS NOT NULL)
SELECT g.CustomerID, c.FirstName, c.LastName, n.Country,
       strftime(g.OrderDate, '%Y-%m-%d') AS OrderDate,
       strftime(g.Prev, '%Y-%m-%d') AS PreviousOrderDate,
       CAST(g.gap AS DOUBLE) AS MaxDaysWithoutOrder
FROM g
JOIN dim_customer c ON c.CustomerID = g.CustomerID
JOIN dim_country n ON n.CountryID = c.CountryID
WHERE g.rn = 1
ORDER BY MaxDaysWithoutOrder DESC, g.CustomerID DESC
"""

PRODUCT_SALES_TOTALS = f"""
SELECT p.ProductID, p.ProductName, count(*) AS Lines,
       CAST(sum(o.QuantityOrdered) AS BIGINT) AS Quantity,
       CAST(round(sum({_AMOUNT}), 2) AS DOUBLE) AS Total
FROM order_detail o JOIN dim_product p ON p.ProductID = o.ProductID
GROUP BY p.ProductID, p.ProductName
"""

CATEGORY_SALES_TOTALS = f"""
SELECT k.ProductCategory, count(*) AS Lines,
       CAST(sum(o.QuantityOrdered) AS BIGINT) AS Quantity,
       CAST(round(sum({_AMOUNT}), 2) AS DOUBLE) AS Total
FROM order_detail o
JOIN dim_product p ON p.ProductID = o.ProductID
JOIN dim_category k ON k.ProductCategoryID = p.ProductCategoryID
GROUP BY k.ProductCategory
"""

REGION_CATEGORY_SALES = f"""
SELECT r.Region, k.ProductCategory, CAST(round(sum({_AMOUNT}), 2) AS DOUBLE) AS Total
FROM order_detail o
JOIN dim_product p ON p.ProductID = o.ProductID
JOIN dim_category k ON k.ProductCategoryID = p.ProductCategoryID
JOIN dim_customer c ON c.CustomerID = o.CustomerID
JOIN dim_country n ON n.CountryID = c.CountryID
JOIN dim_region r ON r.RegionID = n.RegionID
GROUP BY r.Region, k.ProductCategory
"""

YEARLY_REGION_SALES = f"""
SELECT r.Region, CAST(year(o.OrderDate) AS BIGINT) AS Year,
       CAST(round(sum({_AMOUNT}), 2) AS DOUBLE) AS Total,
       count(DISTINCT o.CustomerID) AS Customers
FROM order_detail o
JOIN dim_product p ON p.ProductID = o.ProductID
JOIN dim_customer c ON c.CustomerID = o.CustomerID
JOIN dim_country n ON n.CountryID = c.CountryID
JOIN dim_region r ON r.RegionID = n.RegionID
GROUP BY 1, 2
"""

COUNTRY_QUARTERLY_SALES = f"""
SELECT n.Country, CAST(year(o.OrderDate) AS BIGINT) AS Year,
       'Q' || CAST(quarter(o.OrderDate) AS VARCHAR) AS Quarter,
       count(*) AS Lines, CAST(round(sum({_AMOUNT}), 0) AS DOUBLE) AS Total
FROM order_detail o
JOIN dim_product p ON p.ProductID = o.ProductID
JOIN dim_customer c ON c.CustomerID = o.CustomerID
JOIN dim_country n ON n.CountryID = c.CountryID
GROUP BY 1, 2, 3
"""

CUSTOMER_MONTHLY_SALES = f"""
SELECT o.CustomerID, CAST(year(o.OrderDate) AS BIGINT) AS Year,
       CAST(month(o.OrderDate) AS BIGINT) AS Month, count(*) AS Lines,
       CAST(round(sum({_AMOUNT}), 2) AS DOUBLE) AS Total
FROM order_detail o JOIN dim_product p ON p.ProductID = o.ProductID
GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH t AS (
  SELECT k.ProductCategory, p.ProductID, p.ProductName, sum({_AMOUNT}) AS amount
  FROM order_detail o
  JOIN dim_product p ON p.ProductID = o.ProductID
  JOIN dim_category k ON k.ProductCategoryID = p.ProductCategoryID
  GROUP BY 1, 2, 3),
r AS (SELECT *, rank() OVER (PARTITION BY ProductCategory ORDER BY amount DESC) AS rk FROM t)
SELECT ProductCategory, ProductID, ProductName, CAST(round(amount, 2) AS DOUBLE) AS Total,
       CAST(rk AS BIGINT) AS ProductRank
FROM r WHERE rk <= 3
"""

TOP_CUSTOMERS_PER_REGION = f"""
WITH t AS (
  SELECT r.Region, c.CustomerID, c.FirstName || ' ' || c.LastName AS Name, sum({_AMOUNT}) AS amount
  FROM order_detail o
  JOIN dim_product p ON p.ProductID = o.ProductID
  JOIN dim_customer c ON c.CustomerID = o.CustomerID
  JOIN dim_country n ON n.CountryID = c.CountryID
  JOIN dim_region r ON r.RegionID = n.RegionID
  GROUP BY 1, 2, 3),
k AS (SELECT *, rank() OVER (PARTITION BY Region ORDER BY amount DESC) AS rk FROM t)
SELECT Region, CustomerID, Name, CAST(round(amount, 2) AS DOUBLE) AS Total, CAST(rk AS BIGINT) AS CustomerRank
FROM k WHERE rk <= 10
"""

DAILY_SALES = f"""
SELECT o.OrderDate, count(*) AS Lines, CAST(sum(o.QuantityOrdered) AS BIGINT) AS Quantity,
       CAST(round(sum({_AMOUNT}), 2) AS DOUBLE) AS Total
FROM order_detail o JOIN dim_product p ON p.ProductID = o.ProductID
GROUP BY o.OrderDate
"""

CATEGORY_SHARE_BY_REGION = f"""
WITH t AS (
  SELECT r.Region, k.ProductCategory, sum({_AMOUNT}) AS amount
  FROM order_detail o
  JOIN dim_product p ON p.ProductID = o.ProductID
  JOIN dim_category k ON k.ProductCategoryID = p.ProductCategoryID
  JOIN dim_customer c ON c.CustomerID = o.CustomerID
  JOIN dim_country n ON n.CountryID = c.CountryID
  JOIN dim_region r ON r.RegionID = n.RegionID
  GROUP BY 1, 2)
SELECT Region, ProductCategory, CAST(round(amount, 2) AS DOUBLE) AS Total,
       CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY Region) AS DOUBLE) AS Share
FROM t
"""

PRODUCT_FIRST_SALE = f"""
WITH l AS (
  SELECT p.ProductID, p.ProductName, o.OrderDate, o.QuantityOrdered, {_AMOUNT} AS amount,
         min(o.OrderDate) OVER (PARTITION BY p.ProductID) AS first_day
  FROM order_detail o
  JOIN dim_product p ON p.ProductID = o.ProductID)
SELECT ProductID, ProductName, min(OrderDate) AS FirstOrderDate, max(OrderDate) AS LastOrderDate,
       CAST(count(*) AS BIGINT) AS Lines,
       CAST(count(*) FILTER (WHERE OrderDate < first_day + INTERVAL 90 DAY) AS BIGINT) AS LaunchLines,
       CAST(sum(QuantityOrdered) FILTER (WHERE OrderDate < first_day + INTERVAL 90 DAY) AS BIGINT) AS LaunchQuantity,
       CAST(round(sum(amount) FILTER (WHERE OrderDate < first_day + INTERVAL 90 DAY), 2) AS DOUBLE) AS LaunchTotal
FROM l
GROUP BY ProductID, ProductName
"""
