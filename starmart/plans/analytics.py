"""Analytical reports: approximate dashboards, delivery lateness, customer
identity, segments and revenue forecasts.

Functions take ``(spark, tables_dir)``. Approximate aggregates use Spark's
sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna summary for
quantiles), which combine map-side and keep a fixed-size state per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators import dimensions as D
from starmart.operators.cleanse import cleanse_sales as cleanse
from starmart.functions.parsing import parse_date
from starmart.operators.components import connected_components
from starmart.schema import MONEY_SUM
from starmart.sources import csv_records as C
from starmart.sources.tables import read_table


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wh_fact_sales")


def distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct customers and sales per month of sale."""
    f = _fact(spark, tables_dir).where(F.col("sale_date").isNotNull())
    per_customer = f.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "customer_id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_customer.groupBy("year", "month").agg(
        F.count("customer_id").alias("distinct_customers"),
        F.sum("_n").cast("bigint").alias("sales"),
    )


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month estimated with HyperLogLog++ (relative error ``rsd``)."""
    f = _fact(spark, tables_dir).where(F.col("sale_date").isNotNull())
    return f.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers"),
        F.count(F.lit(1)).alias("sales"),
    )


def approx_check_quantiles_by_store(spark: SparkSession, tables_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of sale totals per store."""
    f = _fact(spark, tables_dir).where(
        F.col("store_id").isNotNull() & F.col("total_price").isNotNull()
    )
    q = F.percentile_approx("total_price", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    g = f.groupBy("store_id").agg(F.count(F.lit(1)).alias("priced_sales"), q.alias("_q"))
    return g.select(
        "store_id", "priced_sales",
        F.col("_q")[0].cast("double").alias("median_total"),
        F.col("_q")[1].cast("double").alias("p90_total"),
    )


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str,
                                 share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all product sales.

    Per-product counts are a map-side combined aggregate, so they are exact at
    the cost of one row per product; the total is a single scalar.
    """
    f = _fact(spark, tables_dir).where(F.col("product_id").isNotNull())
    n = f.count()
    counts = f.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    heavy = counts.where(F.col("_n") >= F.lit(share * n))
    return heavy.select(
        "product_id",
        F.col("_n").cast("double").alias("approx_sales"),
        (F.col("_n") / F.lit(float(n) if n else None)).alias("share"),
    )


def arrival_date(ts) -> F.Column:
    """Calendar date (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_record_report(spark: SparkSession, tables_dir: str, late_days: int = 7) -> DataFrame:
    """Per delivered file: records, dated records, records later than a week, worst delay."""
    records = read_table(spark, tables_dir, "sales_csv")
    files = records.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    parsed = C.ingest_records(records).select(
        "file_name", parse_date("sale_date").alias("sale_day")
    )
    arrivals = files.select("file_name", arrival_date(F.col("arrived_at")).alias("_arrival"))
    delays = parsed.join(arrivals, "file_name").select(
        "file_name", "sale_day", F.datediff("_arrival", "sale_day").alias("delay")
    )
    per_file = delays.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("sale_day").alias("dated_records"),
        F.count_if(F.col("delay") > late_days).alias("late_records"),
        F.max("delay").alias("max_delay_days"),
    )
    out = files.join(per_file, "file_name", "left")
    return out.select(
        "file_name", "arrived_at",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("dated_records", F.lit(0)).cast("bigint").alias("dated_records"),
        F.coalesce("late_records", F.lit(0)).cast("bigint").alias("late_records"),
        F.col("max_delay_days").cast("int").alias("max_delay_days"),
    )


def _norm(c: str) -> F.Column:
    return F.lower(F.trim(F.col(c)))


def resolve_identities(records: DataFrame) -> DataFrame:
    """Connected components of customer records linked by email or name and postal code.

    ``records`` holds ``customer_id`` plus the nine customer attributes. Every
    record is linked to the smallest record id that shares its email, or its
    first name, last name and postal code; people are the connected components.
    """
    email = _norm("email")
    name_key = F.concat_ws("|", _norm("first_name"), _norm("last_name"), F.col("postal_code"))
    has_name = (
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
        & F.col("postal_code").isNotNull()
    )
    tokens = records.select(
        "customer_id",
        F.explode(F.array(
            F.when(F.col("email").isNotNull() & (email != ""), F.array(email)),
            F.when(has_name, F.array(_norm("first_name"), _norm("last_name"), F.col("postal_code"))),
        )).alias("token"),
    ).where(F.col("token").isNotNull())
    first = tokens.groupBy("token").agg(F.min("customer_id").alias("first_id"))
    people = connected_components(tokens.join(first, "token"), "customer_id", "first_id")
    labels = records.select("customer_id").join(
        people, F.col("customer_id") == F.col("node"), "left"
    ).select("customer_id", F.coalesce("component", "customer_id").alias("label"))
    keyed = records.join(labels, "customer_id").withColumns({
        "_email": F.when(F.col("email").isNotNull() & (email != ""), email),
        "_name": F.when(has_name, name_key),
    })
    per_person = keyed.groupBy("label").agg(
        F.min("_email").alias("_min_email"),
        F.min("_name").alias("_min_name"),
        F.count(F.lit(1)).alias("person_size"),
    )
    out = keyed.join(per_person, "label")
    return out.select(
        *D.CUSTOMER_COLUMNS,
        F.coalesce("_min_email", "_min_name").alias("person_key"),
        "person_size",
    )


def customer_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records of the raw table grouped into people."""
    clean = cleanse(read_table(spark, tables_dir, "mock_data_raw"))
    return resolve_identities(D.dim_customer(clean))


def monthly_store_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue per store and calendar month (facts without store or date drop out)."""
    f = fact.where(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
    per_day = f.groupBy("store_id", "sale_date").agg(F.sum("total_price").alias("_rev"))
    # A date can be listed twice; its sales still count once.
    d = dates.select(F.col("date").alias("sale_date"), "year", "month").distinct()
    joined = per_day.join(d, "sale_date")
    return joined.groupBy("store_id", "year", "month").agg(
        F.sum("_rev").cast(MONEY_SUM).alias("revenue")
    )


def forecast_series(history: DataFrame, key: str, horizon: int = 3) -> DataFrame:
    """Least-squares trend forecast of monthly revenue per series.

    Months are indexed as ``year * 12 + month``; the fit is a closed-form
    regression from per-series sums, so it is one aggregation with no data
    sent to Python. Months with no sales count as missing, not as zero.
    """
    h = history.where(F.col("revenue").isNotNull()).select(
        key, (F.col("year") * 12 + F.col("month") - 1).alias("t"),
        F.col("revenue").cast("double").alias("y"),
    )
    s = h.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("t").alias("last_t"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom
                   ).otherwise(F.lit(0.0))
    fitted = s.select(
        key, "n", "last_t", slope.alias("slope"),
        ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("intercept"),
    )
    ahead = fitted.select(
        key, "n", "slope", "intercept",
        F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon)).alias("t"),
    )
    return ahead.select(
        key,
        (F.floor(F.col("t") / 12)).cast("int").alias("year"),
        (F.col("t") % 12 + 1).cast("int").alias("month"),
        F.round(F.col("intercept") + F.col("slope") * F.col("t"), 2).alias("forecast_revenue"),
        F.round("slope", 2).alias("monthly_trend"),
        F.col("n").alias("history_months"),
    )


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str, horizon: int = 3) -> DataFrame:
    """Next months' revenue per store from its monthly history."""
    fact = read_table(spark, tables_dir, "wh_fact_sales")
    dates = read_table(spark, tables_dir, "wh_dim_date")
    stores = read_table(spark, tables_dir, "wh_dim_store").select("store_id", "store_name")
    forecast = forecast_series(monthly_store_revenue(fact, dates), "store_id", horizon)
    # Store ids are unique in the store table, so this lookup adds no rows.
    return forecast.join(stores, "store_id", "left").select(
        "store_id", "store_name", "year", "month", "forecast_revenue", "monthly_trend",
        "history_months",
    )


def customer_features(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency (days before the last sale date), frequency and spending per customer."""
    f = fact.where(F.col("customer_id").isNotNull())
    per = f.groupBy("customer_id").agg(
        F.max("sale_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_price").cast(MONEY_SUM).alias("monetary"),
    )
    end = f.agg(F.max("sale_date")).first()[0]
    known = customers.select("customer_id").distinct()
    return per.join(known, "customer_id").select(
        "customer_id",
        F.datediff(F.lit(end), F.col("_last")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def segment_customers(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments over standardised log recency, frequency and spending."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    prepared = features.select(
        "*",
        F.log1p(F.coalesce(F.col("recency_days"), F.lit(0))).alias("_r"),
        F.log1p("frequency").alias("_f"),
        F.log1p(F.coalesce(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_v"),
        StandardScaler(inputCol="_v", outputCol="_z", withMean=True, withStd=True),
        KMeans(featuresCol="_z", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(prepared)
    out = model.transform(prepared)
    return out.select("customer_id", "recency_days", "frequency", "monetary",
                      F.col("segment").cast("int").alias("segment"))


def customer_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Customers clustered by recency, frequency and spending."""
    fact = read_table(spark, tables_dir, "wh_fact_sales")
    customers = read_table(spark, tables_dir, "wh_dim_customer")
    return segment_customers(customer_features(fact, customers), k)


def customer_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by month of first purchase: how many buy again in each later month, and for how much."""
    sales = _fact(spark, tables_dir).where("customer_id IS NOT NULL AND sale_date IS NOT NULL")
    # One row per customer and month, so a customer's window holds few rows.
    monthly = sales.groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("total_price").alias("spent")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = monthly.withColumn("cohort_month", first).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("spent").cast(MONEY_SUM).alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "customers", "revenue")


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that a customer bought on one day, with the baskets of both and of each."""
    basket = ["customer_id", "sale_date"]
    bought = _fact(spark, tables_dir).select(*basket, "product_id").dropna().distinct()
    counts = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        bought.withColumnRenamed("product_id", "product_a")
        .join(bought.withColumnRenamed("product_id", "product_b"), basket)
        .where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    )
    return (
        pairs.join(counts.select(F.col("product_id").alias("product_a"), F.col("n").alias("baskets_a")), "product_a")
        .join(counts.select(F.col("product_id").alias("product_b"), F.col("n").alias("baskets_b")), "product_b")
        .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b")
    )
