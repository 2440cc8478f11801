"""Lasting changes in the level of monthly sales, per region and product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.sales import AMOUNT, customer_geography, product_quantities
from salesmart.schema import StoreTables

_STRETCHES = "Region string, ProductCategory string, FromMonth date, ToMonth date, MeanSales double, Change double"


def _cutter(shortest: int, price_of_cut: tuple[int, int]):
    """A function that cuts one series; it is made here so that it travels to executors by value."""

    def cut(series):
        from fractions import Fraction

        import pandas as pd

        series = series.sort_values("_month")
        sales = dict(zip(series["_month"], map(Fraction, series["_sales"]), strict=True))
        first, last = min(sales), max(sales)
        values = [sales.get(month, Fraction(0)) for month in range(first, last + 1)]
        n = len(values)
        sums, squares = [Fraction(0)], [Fraction(0)]
        for value in values:
            sums.append(sums[-1] + value)
            squares.append(squares[-1] + value * value)

        def misfit(start, end):
            return squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)

        price = misfit(0, n) * Fraction(*price_of_cut)
        # Cheapest way to cut the series up to each month; on ties the fewest and then the earliest cuts.
        best = {0: (Fraction(0), 0, ())}
        for end in range(1, n + 1):
            ways = [
                (best[start][0] + misfit(start, end) + (price if start else 0), best[start][1] + (start > 0), (*best[start][2], start))
                for start in range(0, end - shortest + 1) if start in best
            ]
            if end == n and n < shortest:
                ways = [(misfit(0, n), 0, (0,))]
            if ways:
                best[end] = min(ways)
        starts = best[n][2]
        means = [(sums[end] - sums[start]) / (end - start) for start, end in zip(starts, [*starts[1:], n], strict=True)]
        date = lambda month: pd.Timestamp(month // 12, month % 12 + 1, 1).date()
        return pd.DataFrame({
            "Region": series["Region"].iloc[0], "ProductCategory": series["ProductCategory"].iloc[0],
            "FromMonth": [date(first + start) for start in starts], "ToMonth": [date(first + end - 1) for end in [*starts[1:], n]],
            "MeanSales": [float(mean) for mean in means],
            "Change": pd.Series([None, *[float(b / a - 1) if a else None for a, b in zip(means, means[1:], strict=False)]], dtype=object),
        })

    return cut


def sales_trend_breaks(store: StoreTables, shortest: int = 12, price_of_cut: tuple[int, int] = (1, 10)) -> DataFrame:
    """Stretches of months with an even level of sales, with the change from one to the next.

    A series is cut where that lowers the squared differences from the stretches'
    means by more than ``price_of_cut`` of those from the mean of all; a stretch has
    at least ``shortest`` months, unless the series has fewer. Months without sales
    count as 0. A series has one row a month, so each fits in a task.
    """
    month = (12 * F.year("OrderDate") + F.month("OrderDate") - 1).alias("_month")
    names = store.category.select("ProductCategoryID", "ProductCategory")
    lines = product_quantities(store, "CustomerID", month).join(names, "ProductCategoryID").join(customer_geography(store), "CustomerID")
    monthly = lines.groupBy("Region", "ProductCategory", "_month").agg(F.sum(AMOUNT).cast("string").alias("_sales"))
    return monthly.groupBy("Region", "ProductCategory").applyInPandas(_cutter(shortest, price_of_cut), _STRETCHES)
