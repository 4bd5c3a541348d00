"""Reports for planning: growth, customer scores, concentration, demand, and what a load loses or gets.

Each report groups the sales or raw rows once, with sums taken before rows
are exchanged. Windows without a partition see one row per month, day or
count, never one per customer or order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import coerce_price, is_missing, line_amount, missing_to_null, month_key, utc_day, whole_units
from tillroll.operators.aggregates import money_sum
from tillroll.operators.cleaning import customer_dimension, product_dimension
from tillroll.operators.dedup import keep_first
from tillroll.operators.joins import join_dimension, parent_flags
from tillroll.operators.ranking import with_position
from tillroll.plans.sales import clean_all, join_sales
from tillroll.schemas import AMOUNT_TYPE, FILE_ORDER, RAW_COLUMNS
from tillroll.session import stored


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Revenue of each calendar month and its growth against the month and the year before.

    Months without sales between the first and the last one count as zero.
    Growth is null where the earlier month is unknown or had no revenue.
    """
    months = sales.groupBy("order_month").agg(money_sum().alias("revenue"))
    months = months.withColumn("start", F.to_date(F.concat("order_month", F.lit("-01"))))
    until = F.coalesce(F.add_months(F.lead("start").over(Window.orderBy("start")), -1), F.col("start"))
    every = months.withColumn("until", until).select("start", "revenue", F.explode(F.expr("sequence(start, until, interval 1 month)")).alias("month"))
    revenue = F.when(F.col("month") == F.col("start"), F.col("revenue")).otherwise(F.lit(0)).cast(AMOUNT_TYPE)

    def change(months_back: int) -> Column:
        earlier = F.lag("revenue", months_back).over(Window.orderBy("month"))
        return F.when(earlier > 0, (F.col("revenue") - earlier).cast("double") / earlier.cast("double"))

    filled = every.select("month", revenue.alias("revenue"))
    return filled.select(month_key("month").alias("order_month"), "revenue", change(1).alias("month_change"), change(12).alias("year_change"))


def customer_rfm_scores(sales: DataFrame) -> DataFrame:
    """Every customer's recency, frequency and spend, each scored from 1 to 5 (best).

    A score depends on the share of customers with a strictly better value,
    so customers with equal values score alike.
    """
    spend = sales.groupBy("customer_id").agg(F.max("order_date").alias("last"), F.count(F.lit(1)).alias("n_orders"), money_sum().alias("total_amount"))
    spend = stored(spend, "customer_scores")
    latest = spend.select(F.max("last")).scalar()
    known = spend.where(F.col("customer_id").isNotNull()).withColumn("recency_days", F.datediff(latest, "last")).drop("last")
    placed = with_position(known, [F.desc("total_amount"), F.asc("customer_id")])
    n = known.select(F.count(F.lit(1))).scalar()

    def better(value: str, order: Column) -> DataFrame:
        """For each different value the number of customers with a better one; days and order counts are few."""
        before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return known.groupBy(value).count().select(value, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("better"))

    def score(better: str) -> Column:
        return (5 - F.floor(5 * F.col(better) / n)).cast("int")

    spent = placed.groupBy("total_amount").agg((F.min("position") - 1).alias("m"))
    scored = placed.join(spent, "total_amount")
    scored = scored.join(better("recency_days", F.asc("recency_days")).withColumnRenamed("better", "r"), "recency_days")
    scored = scored.join(better("n_orders", F.desc("n_orders")).withColumnRenamed("better", "f"), "n_orders")
    return scored.select("customer_id", "recency_days", "n_orders", "total_amount", score("r").alias("r_score"), score("f").alias("f_score"), score("m").alias("m_score"))


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """How much of a year's revenue the largest customers, products and categories bring.

    One row per year and dimension: the largest share, the five largest
    together, and the sum of squared shares. Shares are null without revenue.
    """
    names = {"customer": "customer_id", "product": "product_id", "category": "category"}
    values = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value")) for d, c in names.items())))
    rows = sales.select("order_year", "total_amount", values.alias("v")).select("order_year", "total_amount", "v.*")
    groups = rows.where(F.col("value").isNotNull()).groupBy("order_year", "dimension", "value").agg(money_sum().alias("amount"))
    groups = stored(groups, "concentration")
    keys = ["order_year", "dimension"]
    # only the first five of each partition are exchanged
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("amount"), "value"))
    five = groups.withColumn("place", place).where("place <= 5").groupBy(*keys).agg(F.sum("amount").alias("five"))
    squares = F.sum(F.pow(F.col("amount").cast("double"), F.lit(2.0)))
    whole = groups.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_groups"), money_sum("amount").alias("revenue"), F.max("amount").alias("top"), squares.alias("squares"))
    total = F.when(F.col("revenue") > 0, F.col("revenue").cast("double"))
    shares = [(F.col(c).cast("double") / total).alias(name) for c, name in (("top", "top_share"), ("five", "top5_share"))]
    return whole.join(five, keys).select(*keys, "n_groups", "revenue", *shares, (F.col("squares") / total / total).alias("hhi"))


def product_demand_forecast(sales: DataFrame) -> DataFrame:
    """Units that each product will sell next month, by a straight line through all its months.

    Months without sales count as zero. Least squares over months 1 to T need
    only two sums per product: units, and units times month.
    """
    month = F.year("order_date") * 12 + F.month("order_date")
    units = F.col("quantity").cast("decimal(19,0)")
    sums = sales.withColumn("month", month).groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum(units * F.col("month")).alias("weighed"), F.min("month").alias("first"), F.max("month").alias("last")
    )
    sums = stored(sums, "demand")
    before = sums.select(F.min("first") - 1).scalar()
    months = sums.select(F.max("last") - F.min("first") + 1).scalar()
    weighed = (F.col("weighed") - F.col("units_sold").cast("decimal(19,0)") * before).cast("double")
    mean = F.col("units_sold") / months
    slope = (weighed - (months + 1) / 2 * F.col("units_sold")) * 12 / (months.cast("double") * (months * months - 1))
    forecast = F.when(months == 1, F.col("units_sold").cast("double")).otherwise(F.greatest(F.lit(0.0), mean + slope * (months + 1) / 2))
    return sums.where(F.col("product_id").isNotNull()).select("product_id", "units_sold", forecast.alias("forecast_units"))


def raw_column_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Missing and distinct values, longest text and most frequent value of each raw column.

    Placeholder words count as missing. Every column has a row, also when its table is empty.
    """
    parts = []
    for source, columns in RAW_COLUMNS.items():
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), missing_to_null(c).alias("value")) for c in columns))
        parts.append(raw[source].select(F.lit(source).alias("source"), F.explode(cells).alias("cell")).select("source", "cell.*"))
    keys = ["source", "column_name"]
    values = reduce(DataFrame.unionByName, parts).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    there = F.col("value").isNotNull()
    found = values.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(~there, F.col("n"))).alias("n_missing"),
        F.count("value").alias("n_distinct"),
        F.max(F.char_length("value")).alias("max_length"),
        F.min(F.when(there, F.struct((-F.col("n")).alias("n"), "value"))).alias("top"),
    )
    names = [(source, c) for source, columns in RAW_COLUMNS.items() for c in columns]
    listed = next(iter(raw.values())).sparkSession.createDataFrame(names, "source string, column_name string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return listed.join(found, keys, "left").select(
        *keys, *(count(F.col(c)).alias(c) for c in ("n_rows", "n_missing", "n_distinct")), "max_length", F.col("top.value").alias("top_value"), count(-F.col("top.n")).alias("top_count")
    )


def recoverable_orders(raw: dict[str, DataFrame]) -> DataFrame:
    """Valid orders that were lost though a later row of their customer or product is good.

    A parent's first usable row stands in for it. Where the parent was kept,
    that is the very row that was kept.
    """
    clean = clean_all(raw)
    named = raw["customers"].where(~is_missing("customer_name"))
    priced = raw["products"].where(coerce_price("price").isNotNull())
    customers = customer_dimension(keep_first(named, "customer_id")).select("customer_id")
    products = product_dimension(keep_first(priced, "product_id")).select("product_id", "price")
    lost = parent_flags(clean.orders, clean.customers, clean.products).where("missing_customer or missing_product")
    found = join_dimension(join_dimension(lost, customers, "customer_id"), products, "product_id")
    units = whole_units("quantity")
    return found.select("order_id", "customer_id", "product_id", "missing_customer", "missing_product", units.alias("quantity"), "price", line_amount(units, "price").alias("total_amount"))


def price_change_impact(raw: dict[str, DataFrame]) -> DataFrame:
    """Per product with several prices: revenue as booked, and at the price in force on each order's day.

    Sales are booked at a product's first price. The price in force is the last
    one, in file order, that had landed by the end of the order's day; before
    the first landing it is the booked one.

    Orders are summed by product and day, and prices cut to the last of each
    day, before both are put in one row of days for each product. So no order
    meets more than one price, and a product has two rows a day at most, however
    many orders or prices it has.
    """
    sales = join_sales(clean_all(raw))
    days = sales.where(F.col("product_id").isNotNull()).groupBy("product_id", F.col("order_date").alias("day"))
    days = days.agg(F.sum("quantity").alias("units"), money_sum().alias("booked"))
    price = coerce_price("price")
    versions = raw["products"].where(price.isNotNull()).select("product_id", price.alias("price"), utc_day("landed_at").alias("day"), *FILE_ORDER)
    prices = versions.groupBy("product_id", "price").agg(F.lit(1).alias("n")).groupBy("product_id").agg(F.count("*").alias("n_prices"))
    landed = versions.groupBy("product_id", "day").agg(F.max(F.struct(*FILE_ORDER, "price")).alias("latest"))
    both = landed.unionByName(days, allowMissingColumns=True)
    # a landing comes before the orders of its day
    so_far = Window.partitionBy("product_id").orderBy("day", F.col("booked").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    dated = both.withColumn("latest", F.max("latest").over(so_far)).where(F.col("booked").isNotNull())
    amount = F.coalesce(line_amount("units", F.col("latest.price")), F.col("booked"))
    totals = dated.groupBy("product_id").agg(money_sum("booked").alias("booked_amount"), money_sum(amount).alias("dated_amount"))
    return totals.join(prices.where("n_prices >= 2"), "product_id").select("product_id", "n_prices", "booked_amount", "dated_amount")
