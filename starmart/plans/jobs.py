"""Batch jobs: the warehouse build, the reports build and the full refresh.

Each job builds its tables, writes them as unpublished versions, validates
them, and only then publishes them (parents before children) by adding a
commit marker per table; see :class:`starmart.sources.tables.TableStore`.
A job stopped part-way leaves published tables that each come whole from one
run, and a re-run over the same input reproduces the same keys.
"""

from __future__ import annotations

import argparse
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.operators import checks as C
from starmart.operators import dimensions as D
from starmart.operators.cleanse import cleanse_sales as cleanse
from starmart.operators import marts as M
from starmart.operators.facts import fact_sales as build_fact
from starmart.plans.ingest import (
    csv_ingest, load_csv_folder, load_deliveries, load_new_files, raw_table, source_tag,
)
from starmart.plans.reports import WAREHOUSE_INPUTS, read_warehouse
from starmart.schema import (
    BUILD_UNIQUE_KEYS, BUILD_WIDTHS, FOREIGN_KEYS, MART_TABLES, MONEY_SUM, PRIMARY_KEYS, RAW_COLUMNS,
    WAREHOUSE_TABLES,
)
from starmart.session import work_root
from starmart.sources.ledger import state_folder
from starmart.sources.tables import TableStore, read_table, table_path


class IntegrityError(RuntimeError):
    """Raised when built tables break a key rule; nothing is published."""


def stage_version(store: TableStore, name: str, df: DataFrame, run: str) -> DataFrame:
    """Write ``df`` as an unpublished version of ``name`` and read it back."""
    store.write_version(name, df, version=f"v-{run}")
    # The schema is known, so reading back needs no footer scan.
    return store.spark.read.schema(df.schema).parquet(f"{store.root}/{name}/v-{run}")


def validate_warehouse(tables: dict[str, DataFrame]) -> None:
    """Check primary and foreign keys of built tables; raise if any fails."""
    pk = C.primary_key_violations(
        {t: (tables[t], k) for t, k in PRIMARY_KEYS.items() if t in tables}
    )
    links = [
        (child, tables[child], col, tables[parent], pcol)
        for child, col, parent, pcol in FOREIGN_KEYS
        if child in tables and parent in tables
    ]
    fk = C.foreign_key_violations(links)
    found = pk.select(
        F.lit("primary").alias("rule"), "table_name", F.lit(None).cast("string").alias("column"),
        "key_value", "rows",
    ).unionByName(fk.select(
        F.lit("foreign").alias("rule"), F.col("child_table").alias("table_name"),
        F.col("child_column").alias("column"), F.col("fk_value").alias("key_value"), "rows",
    ))
    # One job evaluates every rule; a few examples are enough to report.
    bad = found.limit(10).collect()
    if bad:
        raise IntegrityError(f"key violations: {bad}")


def _row_counts(tables: dict[str, DataFrame], names, label: str) -> DataFrame:
    parts = [tables[n].agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias(label), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_star(spark: SparkSession, raw: DataFrame, target: str,
               publish: bool = True, parallel_writes: int = 4, keep_ids: bool = False) -> DataFrame:
    """Build, validate and publish the ten warehouse tables under ``target``.

    Dimensions are written first; the fact is then built against the written
    dimensions, so its keys are the published keys and no dimension is
    computed twice. Tables of one level are written concurrently (up to
    ``parallel_writes`` jobs), which keeps a large cluster busy while small
    dimensions finish. All ten tables are published by one commit after the key
    checks, so the published fact always matches the published dimensions;
    without ``publish`` the run ends before it. Broken unique keys and text widths
    do not stop the build; they are counted in the table ``rule_report``, which is
    published with the others. With ``keep_ids`` every dimension row keeps the id that
    an earlier such build under ``target`` gave its natural key; the table ``dimension_keys``,
    published with the others, holds all keys and ids ever given, those of this build marked
    ``current``. Returns (table_name, rows) of the warehouse tables written.
    """
    store = TableStore(spark, target)
    run = uuid.uuid4().hex
    clean = cleanse(raw)
    registry, highest = None, {}
    if keep_ids and store.exists("dimension_keys"):
        registry = store.read("dimension_keys")
        highest = {r.table_name: r.id for r in registry.groupBy("table_name").agg(F.max("id").alias("id")).collect()}

    def kept(name: str, df: DataFrame) -> DataFrame:
        if name not in highest:
            return df
        known = registry.where(F.col("table_name") == name)
        return keys.keep_ids(df, D.NATURAL_KEYS[name], PRIMARY_KEYS[name], known, highest[name])

    def stage_all(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently; each write is its own Spark job."""
        with ThreadPoolExecutor(max_workers=max(1, min(len(frames), parallel_writes))) as pool:
            futures = {n: pool.submit(stage_version, store, n, df, run) for n, df in frames.items()}
            return {n: f.result() for n, f in futures.items()}

    # Parents first, then the dimensions that refer to them, then the fact,
    # each level built from the written tables of the level before.
    staged = stage_all({
        "dim_customer": kept("dim_customer", D.dim_customer(clean)),
        "dim_seller": kept("dim_seller", D.dim_seller(clean)),
        "dim_supplier": kept("dim_supplier", D.dim_supplier(clean)),
        "dim_location": kept("dim_location", D.dim_location(clean)),
        "dim_brand": kept("dim_brand", D.dim_brand(clean)),
        "dim_product_category": kept("dim_product_category", D.dim_product_category(clean)),
        "dim_date": D.dim_date(clean),
        "_product_keys": kept("dim_product", D.product_keys(clean)),
    })
    staged.update(stage_all({
        "dim_store": kept("dim_store", D.dim_store(clean, staged["dim_location"])),
        "dim_product": D.dim_product(staged["_product_keys"], staged["dim_brand"],
                                     staged["dim_product_category"]),
    }))
    fact = build_fact(
        clean, staged["dim_customer"], staged["dim_seller"], staged["_product_keys"],
        staged["dim_store"], staged["dim_supplier"],
    )
    staged["fact_sales"] = stage_version(store, "fact_sales", fact, run)
    validate_warehouse(staged)
    if publish:
        rules = C.rule_report(staged, BUILD_UNIQUE_KEYS, BUILD_WIDTHS)
        staged["rule_report"] = stage_version(store, "rule_report", rules, run)
        published = [*WAREHOUSE_TABLES, "rule_report"]
        if keep_ids:
            staged["dimension_keys"] = stage_version(store, "dimension_keys", _key_registry(staged, registry), run)
            published.append("dimension_keys")
        store.commit_set({name: (f"v-{run}", staged[name].schema) for name in published})
    return _row_counts(staged, WAREHOUSE_TABLES, "table_name")


def _key_registry(tables: dict[str, DataFrame], earlier: DataFrame | None) -> DataFrame:
    """Natural keys and ids of the built dimensions, and those of earlier builds that they lack."""
    parts = []
    for name, key in D.NATURAL_KEYS.items():
        # Published product prices are rounded, but their keys are not.
        rows = tables["_product_keys" if name == "dim_product" else name]
        parts.append(rows.select(F.lit(name).alias("table_name"), keys.key_values(rows, key).alias("key_values"),
                                 F.col(PRIMARY_KEYS[name]).alias("id"), F.lit(True).alias("current")))
    built = reduce(DataFrame.unionByName, parts)
    if earlier is None:
        return built
    gone = earlier.join(built, ["table_name", "key_values"], "left_anti").withColumn("current", F.lit(False))
    return built.unionByName(gone)


def warehouse_keep_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse, then again with the delivered records added; every dimension key with both its ids."""
    target = f"{work_root(spark)}/kept_keys/{source_tag(spark, tables_dir)}"
    store = TableStore(spark, target)
    raw = read_table(spark, tables_dir, "mock_data_raw").select(*RAW_COLUMNS)

    def published_keys(rows: DataFrame) -> DataFrame:
        build_star(spark, rows, target, keep_ids=True)
        return store.read("dimension_keys").where("current").drop("current")

    before = published_keys(raw).withColumnRenamed("id", "id_before")
    # Every table of the build reads the rows, so the delivered records are parsed once and written.
    delivered = csv_ingest(spark, tables_dir).select(*RAW_COLUMNS)
    after = published_keys(raw.unionByName(stage_version(store, "_delivered", delivered, uuid.uuid4().hex)))
    return after.join(before, ["table_name", "key_values"], "left").select(
        "table_name", "key_values", F.col("id_before").isNull().alias("is_new"), "id_before", F.col("id").alias("id_after"))


def star_schema_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the warehouse from the raw table; rows per table."""
    target = f"{work_root(spark)}/warehouse/{source_tag(spark, tables_dir)}"
    return build_star(spark, read_table(spark, tables_dir, "mock_data_raw"), target)


def warehouse_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the warehouse; rows that break each of its unique-key and width rules."""
    target = f"{work_root(spark)}/warehouse/{source_tag(spark, tables_dir)}"
    build_star(spark, read_table(spark, tables_dir, "mock_data_raw"), target)
    return TableStore(spark, target).read("rule_report")


def write_marts(store: TableStore, partials: DataFrame, dimensions: dict[str, DataFrame], run: str,
                parallel_writes: int = 3) -> dict[str, DataFrame]:
    """Build the six marts from written fact partials and write them as unpublished versions."""
    dims = {n: df.persist() for n, df in dimensions.items()}
    marts = M.build_marts({**dims, "fact_sales": M.FactPartials(partials)})
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        futures = {n: pool.submit(stage_version, store, n, marts[n], run) for n in MART_TABLES}
        written = {n: f.result() for n, f in futures.items()}
    for df in dims.values():
        df.unpersist()
    return written


def reports_from(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Build the six marts from a warehouse, publish them; rows and revenue per mart.

    The fact is scanned once: one grouping-sets aggregate yields the partial
    sums of every mart, which are written aside and shared by all six.
    """
    store = TableStore(spark, target)
    run = uuid.uuid4().hex
    partials = M.FactPartials.of_fact(tables["fact_sales"]).table
    partials = stage_version(store, "_fact_partials", partials, run)
    marts = write_marts(store, partials, {n: df for n, df in tables.items() if n != "fact_sales"}, run)
    store.commit_set({name: (f"v-{run}", marts[name].schema) for name in MART_TABLES})
    parts = [
        marts[n].agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(M.MART_REVENUE[n]).cast(MONEY_SUM).alias("revenue"),
        ).select(F.lit(n).alias("mart_name"), "rows", "revenue")
        for n in MART_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reports_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the six marts from the published warehouse."""
    target = f"{work_root(spark)}/reports/{source_tag(spark, tables_dir)}"
    return reports_from(spark, read_warehouse(spark, tables_dir), target)


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV files to raw table, warehouse and marts; rows and revenue per mart."""
    records = table_path(tables_dir, "sales_csv")
    root = state_folder(spark, f"{work_root(spark)}/refresh/{source_tag(spark, tables_dir)}", [records])
    load_new_files(spark, records, f"{root}/raw_sales")
    raw = raw_table(spark, f"{root}/raw_sales")
    build_star(spark, raw, f"{root}/warehouse")
    store = TableStore(spark, f"{root}/warehouse")
    tables = {n: store.read(n) for n in WAREHOUSE_INPUTS}
    return reports_from(spark, tables, f"{root}/marts")


def refresh_from_files(spark: SparkSession, raw: DataFrame | None, folder: str, target: str) -> DataFrame:
    """Load new CSV files, then rebuild and publish raw table, warehouse and marts; rows and revenue per table.

    The raw table holds the rows of ``raw``, if given, and of every CSV file under ``folder``, each loaded
    once. Dimension rows keep the ids of earlier refreshes under ``target``.
    """
    load_csv_folder(spark, folder, f"{target}/raw_sales")
    loaded = raw_table(spark, f"{target}/raw_sales")
    store = TableStore(spark, f"{target}/warehouse")
    store.publish("mock_data_raw", loaded if raw is None else raw.select(*RAW_COLUMNS).unionByName(loaded))
    built = build_star(spark, store.read("mock_data_raw"), store.root, keep_ids=True)
    marts = reports_from(spark, {n: store.read(n) for n in WAREHOUSE_INPUTS}, f"{target}/marts")
    revenue = store.read("fact_sales").agg(F.sum("total_price").cast(MONEY_SUM).alias("revenue"))
    revenue = revenue.withColumn("table_name", F.lit("fact_sales"))
    tables = built.unionByName(_row_counts({"mock_data_raw": store.read("mock_data_raw")}, ["mock_data_raw"], "table_name"))
    return tables.join(revenue, "table_name", "left").unionByName(marts.withColumnRenamed("mart_name", "table_name"))


def mart_coverage_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mart: fact rows and revenue, rows joined, mart revenue and revenue lost."""
    w = read_warehouse(spark, tables_dir)
    fact = w["fact_sales"]
    partials = M.FactPartials.of_fact(fact)
    marts = M.build_marts({**w, "fact_sales": partials})
    totals = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("total_price").cast(MONEY_SUM).alias("fact_revenue"),
    )

    def lost(keys, parents) -> DataFrame:
        """Revenue of fact rows (each once) lacking a match for one of the joins."""
        p = partials.with_nulls(keys)
        flags = []
        for i, (key, parent) in enumerate(zip(keys, parents)):
            found = parent.select(key).distinct().withColumn(f"_found{i}", F.lit(True))
            # Parent keys are distinct here, so the lookup adds no rows.
            p = p.join(found, key, "left")
            flags.append(F.col(f"_found{i}").isNull())
        missing = flags[0]
        for flag in flags[1:]:
            missing = missing | flag
        return p.where(missing).agg(F.sum("_revenue").cast(MONEY_SUM).alias("lost_revenue"))

    def joined(keys, parents) -> DataFrame:
        p = partials(keys)
        for key, parent in zip(keys, parents):
            p = p.join(parent.select(key), key)
        return p.agg(F.coalesce(F.sum("_sales"), F.lit(0)).cast("bigint").alias("joined_rows"))

    specs = {
        "mart_product": (["product_id"], [w["dim_product"]]),
        "mart_customer": (["customer_id"], [w["dim_customer"]]),
        "mart_date": (["sale_date"], [w["dim_date"].select(F.col("date").alias("sale_date"))]),
        "mart_store": (["store_id"], [w["dim_store"]]),
        "mart_supplier": (["supplier_id", "product_id"], [w["dim_supplier"], w["dim_product"]]),
        "mart_quality": (["product_id"], [w["dim_product"]]),
    }
    columns = ["fact_rows", "fact_revenue", "joined_rows", "mart_revenue", "lost_revenue"]
    types = {"fact_rows": "bigint", "joined_rows": "bigint"}

    def tagged(name: str, df: DataFrame) -> DataFrame:
        """One single-row measure frame widened to all columns, tagged with the mart."""
        return df.select(
            F.lit(name).alias("mart_name"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(types.get(c, MONEY_SUM)).alias(c)
              for c in columns],
        )

    parts = []
    for name in MART_TABLES:
        keys, parents = specs[name]
        revenue = marts[name].agg(F.sum(M.MART_REVENUE[name]).cast(MONEY_SUM).alias("mart_revenue"))
        for piece in (totals, joined(keys, parents), revenue, lost(keys, parents)):
            parts.append(tagged(name, piece))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Each mart has one non-NULL value per column among its pieces.
    return out.groupBy("mart_name").agg(*[F.max(c).alias(c) for c in columns])


def fact_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact partitioned by sale year; rows and revenue per partition."""
    store = TableStore(spark, f"{work_root(spark)}/partitioned/{source_tag(spark, tables_dir)}")
    fact = read_table(spark, tables_dir, "wh_fact_sales")
    store.publish("fact_sales", fact.withColumn("sale_year", F.year("sale_date")),
                  partition_by=["sale_year"])
    written = store.read("fact_sales")
    return written.groupBy(F.col("sale_year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_price").cast(MONEY_SUM).alias("revenue"),
    )


def read_fact_years(spark: SparkSession, root: str, years: list[int]) -> DataFrame:
    """Rows of the partitioned fact for the given years; other partitions are not read."""
    store = TableStore(spark, root)
    return store.read("fact_sales").where(F.col("sale_year").isin(years))


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m starmart.plans.jobs star|reports|refresh|files SOURCE TARGET``.

    ``files`` takes a folder of CSV files, ``refresh`` a table of their records.
    ``reports`` reads either a warehouse published by ``star`` or folders of
    ``wh_*`` Parquet tables.
    """
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("job", choices=["star", "reports", "refresh", "files"])
    parser.add_argument("source", help="folder holding the input tables")
    parser.add_argument("target", help="folder receiving the published tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    if args.job == "star":
        build_star(spark, read_table(spark, args.source, "mock_data_raw"), args.target, keep_ids=True).show()
    elif args.job == "reports":
        store = TableStore(spark, args.source)
        if store.exists("fact_sales"):
            # A warehouse published by the star job.
            tables = {n: store.read(n) for n in WAREHOUSE_INPUTS}
        else:
            tables = read_warehouse(spark, args.source)
        reports_from(spark, tables, args.target).show()
    elif args.job == "files":
        refresh_from_files(spark, None, args.source, args.target).show()
    else:
        load_deliveries(read_table(spark, args.source, "sales_csv"), f"{args.target}/raw_sales")
        raw = raw_table(spark, f"{args.target}/raw_sales")
        build_star(spark, raw, f"{args.target}/warehouse", keep_ids=True)
        store = TableStore(spark, f"{args.target}/warehouse")
        tables = {n: store.read(n) for n in WAREHOUSE_INPUTS}
        reports_from(spark, tables, f"{args.target}/marts").show()


if __name__ == "__main__":
    main()
