"""Sales analytics over Gold transactions, latest Silver versions and customer profiles.

Aggregations run before joins wherever the answer allows it, so a hot key
(the flagship store, a house account, sales without a customer) is reduced by
partial aggregation on the map side instead of being shuffled row by row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.measures import exact_percent_change, net_amount
from tillstream.functions.temporal import instant_literal

def _sale() -> Column:
    return ~F.col("is_return")


def _return() -> Column:
    return F.col("is_return")


def _in_year(year: int) -> Column:
    return (F.col("sale_date") >= F.lit(date(year, 1, 1))) & (F.col("sale_date") < F.lit(date(year + 1, 1, 1)))


def _net() -> Column:
    return net_amount(F.col("sale_amount"), F.col("is_return"))


def top_products(gold: DataFrame, year: int = 2024, k: int = 5) -> DataFrame:
    """The ``k`` products with the greatest non-return revenue in ``year``; NULL product is a group."""
    totals = (
        gold.where(_in_year(year) & _sale())
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("total_quantity_sold"),
            F.sum("sale_amount").alias("total_sale_amount"),
        )
    )
    return totals.orderBy(F.desc_nulls_last("total_sale_amount"), F.asc_nulls_first("product_id")).limit(k)


def monthly_growth(gold: DataFrame, year: int = 2024) -> DataFrame:
    """Non-return revenue per month and its exact change from the previous month present."""
    monthly = (
        gold.where(_in_year(year) & _sale())
        .groupBy(F.trunc("sale_date", "month").alias("month"))
        .agg(F.sum("sale_amount").alias("total_sale_amount"))
    )
    # At most twelve rows reach this window, so a single partition is fine.
    previous = F.lag("total_sale_amount").over(Window.orderBy("month"))
    return monthly.select(
        "month",
        "total_sale_amount",
        exact_percent_change(F.col("total_sale_amount"), previous).alias("mom_growth_percent"),
    ).orderBy("month")


def active_tier_customers(
    gold: DataFrame, profiles: DataFrame, tier: str = "Gold", above: float | int = 100
) -> DataFrame:
    """Distinct active customers of ``tier`` with a non-return sale strictly above ``above``."""
    buyers = (
        gold.where(_sale() & (F.col("sale_amount") > F.lit(above)) & F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
    )
    members = profiles.where(F.col("is_active") & (F.col("loyalty_tier") == F.lit(tier))).select("customer_id")
    return buyers.join(members, "customer_id").agg(
        F.count_distinct("customer_id").alias("distinct_active_gold_customers")
    )


def customer_lifetime_value(gold: DataFrame, profiles: DataFrame) -> DataFrame:
    """Net sales minus returns per profiled customer, largest first."""
    per_customer = gold.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(_net().alias("clv_amount"))
    return (
        per_customer.join(profiles.select("customer_id", "country"), "customer_id")
        .select("customer_id", "country", "clv_amount")
        .orderBy(F.desc_nulls_last("clv_amount"), "customer_id")
    )


def customer_lifetime_value_since_registration(gold: DataFrame, profiles: DataFrame) -> DataFrame:
    """Lifetime value counting only rows dated on or after the customer's registration.

    Rows are first reduced to one per customer and day, which bounds what a
    single busy customer sends through the join.
    """
    daily = (
        gold.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("customer_id", "sale_date")
        .agg(_net().alias("_day_net"), F.count(F.lit(1)).alias("_rows"))
    )
    counted = daily.join(profiles.select("customer_id", "country", "registration_date"), "customer_id").where(
        F.col("registration_date").isNull() | (F.col("sale_date") >= F.col("registration_date"))
    )
    return (
        counted.groupBy("customer_id", "country")
        .agg(F.sum("_day_net").alias("clv_amount"))
        .select("customer_id", "country", "clv_amount")
        .orderBy(F.desc_nulls_last("clv_amount"), "customer_id")
    )


def sales_by_tier_at_sale_time(latest: DataFrame, history: DataFrame, year: int = 2024) -> DataFrame:
    """Monthly net sales by the tier each customer held at the instant of sale.

    The point-in-time lookup is a range join.  Each version is spread over the
    months of ``year`` it overlaps, and sales join on (customer, month) before
    the range test, so a sale only meets the versions of its own month and a
    busy customer's sales spread over twelve join keys.  Sales without a
    customer skip the join: they would all hash to one partition.
    """
    sales = latest.where(_in_year(year)).select(
        "customer_id", "sale_ts", "sale_amount", "is_return", F.trunc("sale_date", "month").alias("month")
    )
    linked = sales.where(F.col("customer_id").isNotNull() & F.col("sale_ts").isNotNull())
    unlinked = sales.where(F.col("customer_id").isNull() | F.col("sale_ts").isNull())

    year_start = instant_literal(datetime(year, 1, 1))
    last_instant = instant_literal(datetime(year + 1, 1, 1)) - F.expr("INTERVAL 1 MICROSECOND")
    first_month = F.trunc(F.to_date(F.greatest("effective_start", year_start)), "month")
    last_month = F.trunc(
        F.to_date(F.least(F.coalesce(F.col("effective_end") - F.expr("INTERVAL 1 MICROSECOND"), last_instant), last_instant)),
        "month",
    )
    versions = (
        history.where(
            (F.col("effective_start") < instant_literal(datetime(year + 1, 1, 1)))
            & (F.col("effective_end").isNull() | (F.col("effective_end") > instant_literal(datetime(year, 1, 1))))
            & F.coalesce(F.col("effective_end") > F.col("effective_start"), F.lit(True))
        )
        .select(
            F.col("customer_id").alias("_cid"),
            "loyalty_tier",
            "effective_start",
            "effective_end",
            F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))).alias("_month"),
        )
    )
    cond = (
        (F.col("customer_id") == F.col("_cid"))
        & (F.col("month") == F.col("_month"))
        & (F.col("effective_start") <= F.col("sale_ts"))
        & (F.col("effective_end").isNull() | (F.col("sale_ts") < F.col("effective_end")))
    )
    tiered = linked.join(versions, cond, "left").select("month", "loyalty_tier", "sale_amount", "is_return")
    untiered = unlinked.select("month", F.lit(None).cast("string").alias("loyalty_tier"), "sale_amount", "is_return")
    return tiered.unionByName(untiered).groupBy("month", "loyalty_tier").agg(
        F.count(F.lit(1)).alias("transactions"), _net().alias("net_amount")
    )


def daily_sales_by_store(gold: DataFrame) -> DataFrame:
    """Finance daily totals per store (0 is online) and sale date."""
    gross = F.sum(F.when(_sale(), F.col("sale_amount")))
    returned = F.sum(F.when(_return(), F.col("sale_amount")))
    out = gold.groupBy("sale_date", "store_id").agg(
        F.count_if(_sale()).alias("sales"),
        F.count_if(_return()).alias("returns"),
        gross.alias("gross_amount"),
        returned.alias("return_amount"),
    )
    net = F.when(
        F.col("gross_amount").isNull() & F.col("return_amount").isNull(), F.lit(None)
    ).otherwise(F.coalesce("gross_amount", F.lit(0)) - F.coalesce("return_amount", F.lit(0)))
    return out.withColumn("net_amount", net.cast("decimal(38,9)"))


def channel_daily_summary(latest: DataFrame) -> DataFrame:
    """Per day and channel: rows, distinct known customers and net amount."""
    return latest.groupBy("sale_date", "source_system").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        _net().alias("net_amount"),
    )


def return_rate_by_product(gold: DataFrame) -> DataFrame:
    """Units sold, units returned and their ratio per product."""
    out = gold.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(_sale(), F.col("quantity"))), F.lit(0).cast("long")).alias("units_sold"),
        F.coalesce(F.sum(F.when(_return(), F.col("quantity"))), F.lit(0).cast("long")).alias("units_returned"),
    )
    rate = F.when(F.col("units_sold") != 0, F.col("units_returned").cast("double") / F.col("units_sold").cast("double"))
    return out.withColumn("return_rate", rate)


def last_purchase(gold: DataFrame) -> DataFrame:
    """Latest non-return sale date per customer (NULL customer is one group)."""
    return gold.where(_sale()).groupBy("customer_id").agg(F.max("sale_date").alias("last_purchase_date"))


def customer_profiles(current: DataFrame, gold: DataFrame, as_of: datetime | str, months: int = 6) -> DataFrame:
    """Current profiles with an activity flag: a purchase on or after ``as_of`` minus ``months``."""
    bound = F.add_months(F.to_date(F.lit(as_of).cast("timestamp")), -months)
    purchases = last_purchase(gold.where(F.col("customer_id").isNotNull()))
    return current.join(purchases, "customer_id", "left").select(
        "customer_id",
        "country",
        "registration_date",
        "loyalty_tier",
        F.coalesce(F.col("last_purchase_date") >= bound, F.lit(False)).alias("is_active"),
    )


def active_customers_by_country_tier(profiles: DataFrame) -> DataFrame:
    """Customers and active customers per (country, tier) as stored."""
    return profiles.groupBy("country", "loyalty_tier").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("is_active")).alias("active_customers")
    )


def customers_without_profile(gold: DataFrame, current: DataFrame) -> DataFrame:
    """Buying customers with no current CRM profile, with their row count and net amount."""
    per_customer = (
        gold.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("transactions"), _net().alias("net_amount"))
    )
    return per_customer.join(current.select("customer_id"), "customer_id", "left_anti")


def approx_distinct_customers_by_month(gold: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct buying customers per month."""
    rows = gold.where(_sale() & F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    return rows.groupBy(F.trunc("sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_id", relative_sd).alias("approx_customers"),
    )


def approx_sale_amount_quantiles_by_store(gold: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per store: exact count and approximate 50th, 90th and 99th percentile sale amounts."""
    rows = gold.where(_sale() & F.col("sale_amount").isNotNull())
    q = F.percentile_approx("sale_amount", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "store_id",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def late_arrival_profile(silver: DataFrame) -> DataFrame:
    """Rows per channel and delay bucket between sale and ingestion, with the largest delay."""
    delay = F.unix_micros("ingestion_timestamp") - F.unix_micros("sale_ts")
    hour = 3600 * 10**6
    day = 24 * hour
    bucket = (
        F.when(F.col("sale_ts").isNull(), F.lit("unknown"))
        .when(F.col("_delay") < hour, F.lit("under_1h"))
        .when(F.col("_delay") < day, F.lit("1h_to_1d"))
        .when(F.col("_delay") < 3 * day, F.lit("1d_to_3d"))
        .when(F.col("_delay") < 10 * day, F.lit("3d_to_10d"))
        .otherwise(F.lit("10d_or_more"))
    )
    out = (
        silver.select("source_system", "sale_ts", delay.alias("_delay"))
        .withColumn("bucket", bucket)
        .groupBy("source_system", "bucket")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("_delay").alias("_max"))
    )
    second = F.lit(10**6)
    whole_seconds = ((F.col("_max") - F.pmod(F.col("_max"), second)) / second).cast("long")
    return out.select(
        "source_system",
        "bucket",
        "rows",
        F.when(F.col("bucket") != "unknown", whole_seconds).alias("max_delay_seconds"),
    )


def version_counts(silver: DataFrame) -> DataFrame:
    """How many ids have 1, 2, ... stored versions, per channel."""
    per_id = silver.groupBy("source_system", "transaction_id").agg(F.count(F.lit(1)).alias("versions"))
    return per_id.groupBy("source_system", "versions").agg(F.count(F.lit(1)).alias("transactions"))


def reconcile_daily(latest: DataFrame, gold: DataFrame) -> DataFrame:
    """Per sale date: rows and net amount of latest Silver against Gold."""
    s = latest.groupBy("sale_date").agg(F.count(F.lit(1)).alias("silver_rows"), _net().alias("silver_net"))
    g = gold.groupBy(F.col("sale_date").alias("_g_date")).agg(
        F.count(F.lit(1)).alias("gold_rows"), _net().alias("gold_net")
    )
    j = s.join(g, F.col("sale_date").eqNullSafe(F.col("_g_date")), "full_outer")
    zero = F.lit(0).cast("decimal(38,9)")
    return j.select(
        F.coalesce("sale_date", "_g_date").alias("sale_date"),
        F.coalesce("silver_rows", F.lit(0).cast("long")).alias("silver_rows"),
        F.coalesce("gold_rows", F.lit(0).cast("long")).alias("gold_rows"),
        (F.coalesce("silver_rows", F.lit(0).cast("long")) - F.coalesce("gold_rows", F.lit(0).cast("long"))).alias(
            "row_diff"
        ),
        "silver_net",
        "gold_net",
        (F.coalesce("silver_net", zero) - F.coalesce("gold_net", zero)).cast("decimal(38,9)").alias("amount_diff"),
    )


def restated_days(closed: DataFrame, current: DataFrame, before: str) -> DataFrame:
    """Sale days before a close whose row count or net amount differs between Gold at the close and now."""

    def totals(gold: DataFrame, name: str) -> DataFrame:
        days = gold.where(F.col("sale_date") < F.to_date(F.lit(before)))
        net = net_amount(F.col("sale_amount"), F.col("is_return")).alias(f"{name}_net")
        return days.groupBy("sale_date").agg(F.count(F.lit(1)).alias(f"{name}_rows"), net)

    both = totals(closed, "closed").join(totals(current, "current"), "sale_date", "full_outer").fillna(0, ["closed_rows", "current_rows"])
    amount = lambda name: F.coalesce(F.col(name), F.lit(0).cast("decimal(38,9)"))
    changed = (F.col("closed_rows") != F.col("current_rows")) | ~F.col("closed_net").eqNullSafe(F.col("current_net"))
    return both.where(changed).select(
        "sale_date", "closed_rows", "current_rows", "closed_net", "current_net",
        (amount("current_net") - amount("closed_net")).cast("decimal(38,9)").alias("net_change"),
    )


def stock_cover(snapshot: DataFrame, gold: DataFrame, first: str, last: str) -> DataFrame:
    """How many days the known stock of each store and product lasts at the rate of sale between two dates.

    Cover is NULL where the stock is unknown or nothing was sold.
    """
    within = F.col("sale_date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))
    sold = gold.where(within & ~F.col("is_return")).groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units_sold"))
    days = F.datediff(F.to_date(F.lit(last)), F.to_date(F.lit(first))) + 1
    units = F.coalesce("units_sold", F.lit(0).cast("long"))
    cover = F.when(units > 0, F.col("quantity_on_hand").cast("double") * days / units)
    return snapshot.join(sold, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", "snapshot_date", "quantity_on_hand", units.alias("units_sold"), cover.alias("days_of_cover")
    )
