"""A warehouse that takes in new extracts without being rebuilt.

Every extract stays in the raw zone, in a folder of its own. A new one names the orders, clicks and other entities
that it bears on. Their rows are derived anew from all their raw rows, by the rules that a full build
uses, and take the place of the old ones, so the tables always equal a full build over all extracts:

* new or changed lines change their orders' totals and their returns' imputed refunds;
* new campaign rows change the clicks of their campaign;
* new products bring in the inventory rows that waited for them;
* a new warehouse name can shift the ids of the others, and so the whole inventory.

Tables whose rows may change are stored by month; only months that hold or get such rows are
rewritten. Tables that only grow get a folder for each extract. An extract is known by its content: the same
one changes nothing when it comes again, and one that was taken in only half is finished.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright import model
from shopwright.functions.calendar import dim_date
from shopwright.operators.cleaning import drop_incomplete
from shopwright.plans import curated
from shopwright.plans.incremental import overwrite_partitions
from shopwright.plans.warehouse import dim_warehouse, fact_inventory, row_counts
from shopwright.session import path_exists, remove_own, shared_dir, use_utc
from shopwright.sources.documents import DOCUMENT_ID
from shopwright.sources.raw import RAW_TABLES

PART = "part"
# The time that decides in which month a row is stored; tables not named here are one part, or one for each extract.
STORED_BY = {
    "fact_order_items": "order_date",
    "fact_orders": "order_date",
    "fact_returns": "return_date",
    "fact_ad_clicks": "click_timestamp",
    "dim_shipments": "shipment_date",
}
# Tables that only grow, and their sources.
GROWING = {"dim_customers": "customers", "dim_reviews": "reviews", "fact_web_sessions": "web_sessions", "fact_cart_activity": "cart_activity"}
# Sources whose rows name a customer.
PERSONAL = ("customers", "shop_orders", "ad_clicks", "reviews", "web_sessions", "cart_activity")


def content_id(sources: Mapping[str, DataFrame]) -> str:
    """A name for the rows of all sources, whatever their order; one small row per source comes back."""
    sums = []
    for name, df in sorted(sources.items()):
        row = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in sorted(df.columns)]).cast("decimal(20,0)")
        sums.append(df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("sum")).select(F.lit(name).alias("name"), "*"))
    found = sorted(tuple(r) for r in reduce(DataFrame.union, sums).collect())
    return "x" + md5(repr(found).encode()).hexdigest()


class GrowingWarehouse:
    """The fourteen warehouse tables under ``root``, with the raw extracts that they come from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = use_utc(spark), root.rstrip("/")

    def extracts(self) -> list[str]:
        """The extracts taken in so far."""
        log = f"{self.root}/extracts"
        return sorted(r.extract for r in self.spark.read.parquet(log).distinct().collect()) if path_exists(self.spark, log) else []

    def raw(self, name: str, extracts: list[str]) -> DataFrame:
        """The raw rows of one source in some extracts."""
        return self.spark.read.parquet(*[f"{self.root}/raw/{name}/{e}" for e in extracts])

    def stored(self, name: str) -> DataFrame:
        """A table with the part that each row is stored in."""
        columns = ", ".join([model.WAREHOUSE_TABLES[name].ddl(), f"{PART} string"])
        return self.spark.read.schema(columns).parquet(f"{self.root}/tables/{name}")

    def table(self, name: str) -> DataFrame:
        """One warehouse table as it is now."""
        return self.stored(name).drop(PART)

    def table_counts(self) -> DataFrame:
        return row_counts({name: self.table(name) for name in model.WAREHOUSE_TABLES})

    def take_in(self, sources: Mapping[str, DataFrame]) -> bool:
        """Bring an extract of all sources into the tables; false if it is known already."""
        sources = {name: sources[name].drop(DOCUMENT_ID) for name in RAW_TABLES}
        extract, known = content_id(sources), self.extracts()
        if extract in known:
            return False
        for name, df in sources.items():
            df.write.mode("overwrite").parquet(f"{self.root}/raw/{name}/{extract}")
        self._update({n: self.raw(n, [extract]) for n in RAW_TABLES}, {n: self.raw(n, known) for n in RAW_TABLES} if known else None, extract)
        self.spark.createDataFrame([(extract,)], "extract string").coalesce(1).write.mode("append").parquet(f"{self.root}/extracts")
        return True

    def _update(self, new: dict[str, DataFrame], old: dict[str, DataFrame] | None, extract: str) -> None:
        every = {n: old[n].unionByName(new[n]) for n in new} if old else new

        def ids(key: str, *frames: DataFrame) -> DataFrame:
            return reduce(DataFrame.union, [f.select(key) for f in frames]).distinct()

        affected = {
            "fact_order_items": ids("order_id", new["order_items"]),
            "fact_orders": ids("order_id", new["order_items"], new["shop_orders"]),
            "fact_returns": ids("order_id", new["order_items"], new["order_returns"]),
            "dim_products": ids("product_id", new["products"]),
            "dim_campaigns": ids("campaign_id", new["campaigns"]),
            "dim_shipments": ids("shipment_id", new["shipments"]),
            "fact_ad_clicks": ids("click_id", new["ad_clicks"], with_keys(every["ad_clicks"], ids("campaign_id", new["campaigns"]), "left_semi")),
        }
        self._derive(every, affected if old else dict.fromkeys(affected))
        for name, source in GROWING.items():
            self.add(name, getattr(curated, name)(new[source]), extract)
        self._update_inventory(new, old, every, extract)
        if not old:
            self.replace("dim_date", dim_date(self.spark), None)

    def _derive(self, raw: dict[str, DataFrame], affected: dict[str, DataFrame | None]) -> None:
        """Derive the rows of the affected entities of some tables anew from all raw rows; None stands for all entities."""

        def of(rows: DataFrame, name: str) -> DataFrame:
            return rows if affected[name] is None else with_keys(rows, affected[name], "left_semi")

        # Later tables read the new rows of earlier ones.
        derived = {
            "fact_order_items": lambda n: curated.fact_order_items(of(raw["order_items"], n)),
            "fact_orders": lambda n: curated.fact_orders(of(raw["shop_orders"], n), of(self.table("fact_order_items"), n)),
            "fact_returns": lambda n: curated.fact_returns(of(raw["order_returns"], n), of(self.table("fact_order_items"), n)),
            "dim_products": lambda n: curated.dim_products(of(raw["products"], n)),
            "dim_campaigns": lambda n: curated.dim_campaigns(of(raw["campaigns"], n)),
            "dim_shipments": lambda n: curated.dim_shipments(of(raw["shipments"], n)),
            "fact_ad_clicks": lambda n: curated.fact_ad_clicks(of(raw["ad_clicks"], n), self.table("dim_campaigns")),
        }
        for name, rows in derived.items():
            if name in affected:
                self.replace(name, rows(name), affected[name])

    def erase_customers(self, customers: DataFrame) -> None:
        """Remove all rows of some customers, named in a column ``customer_id``, from the raw zone and the tables.

        Their orders take along their lines, returns and shipments. Every file that held such a row is written anew.
        """
        path = shared_dir(self.spark, "erase")

        def stored(rows: DataFrame, name: str) -> DataFrame:
            rows.distinct().write.parquet(f"{path}/{name}")
            return self.spark.read.parquet(f"{path}/{name}")

        known = self.extracts()
        raw = {name: self.raw(name, known) for name in RAW_TABLES}
        people = stored(customers.select(F.col("customer_id").cast("long")).where("customer_id IS NOT NULL"), "customers")
        orders = stored(with_keys(raw["shop_orders"], people, "left_semi").select("order_id").where("order_id IS NOT NULL"), "orders")
        shipments = stored(with_keys(raw["shipments"], orders, "left_semi").select("shipment_id"), "shipments")
        clicks = stored(with_keys(raw["ad_clicks"], people, "left_semi").select("click_id"), "clicks")
        for name, keys in {**dict.fromkeys(PERSONAL, people), **dict.fromkeys(("order_items", "order_returns", "shipments"), orders)}.items():
            for extract in known:
                rows = self.raw(name, [extract])
                if with_keys(rows, keys, "left_semi").take(1):
                    with_keys(rows, keys, "left_anti").write.parquet(f"{path}/{name}-{extract}")
                    self.spark.read.parquet(f"{path}/{name}-{extract}").write.mode("overwrite").parquet(f"{self.root}/raw/{name}/{extract}")
                    if name in GROWING.values():
                        table = next(t for t, source in GROWING.items() if source == name)
                        self.add(table, getattr(curated, table)(self.raw(name, [extract])), extract)
        affected = {"fact_order_items": orders, "fact_orders": orders, "fact_returns": orders, "dim_shipments": shipments, "fact_ad_clicks": clicks}
        self._derive({name: self.raw(name, known) for name in RAW_TABLES}, affected)
        remove_own(self.spark, path)

    def _update_inventory(self, new: dict[str, DataFrame], old: dict[str, DataFrame] | None, every: dict[str, DataFrame], extract: str) -> None:
        names = new["inventory_logs"].select("warehouse").where("warehouse IS NOT NULL")
        if not old or names.join(old["inventory_logs"], "warehouse", "left_anti").take(1):
            self.replace("dim_warehouse", dim_warehouse(every["inventory_logs"]), None)
            rows = fact_inventory(every["inventory_logs"], self.table("dim_warehouse"), self.table("dim_products"))
            self._write(rows.withColumn(PART, F.lit(extract)), "fact_inventory")
            return
        listed = drop_incomplete(new["products"]).select("product_id").distinct().join(drop_incomplete(old["products"]), "product_id", "left_anti")
        rows = new["inventory_logs"].unionByName(with_keys(old["inventory_logs"], listed, "left_semi"))
        self.add("fact_inventory", fact_inventory(rows, self.table("dim_warehouse"), self.table("dim_products")), extract)

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(f"{self.root}/tables/{name}")

    def add(self, name: str, rows: DataFrame, extract: str) -> None:
        """Store the rows that an extract adds to a table that only grows, in place of any left by a stopped run."""
        rows.write.mode("overwrite").parquet(f"{self.root}/tables/{name}/{PART}={extract}")

    def replace(self, name: str, rows: DataFrame, keys: DataFrame | None) -> None:
        """Put ``rows`` in place of the stored rows with one of the ``keys``; without keys, of the whole table."""
        month = F.date_format(STORED_BY[name], "yyyyMM") if name in STORED_BY else F.lit("all")
        rows = rows.withColumn(PART, F.coalesce(month, F.lit("none")))
        if keys is None:
            self._write(rows, name)
            return
        path = shared_dir(self.spark, f"refresh-{name}")
        keys.write.parquet(f"{path}/keys")
        rows.write.parquet(f"{path}/rows")
        keys, rows, stored = self.spark.read.parquet(f"{path}/keys"), self.spark.read.parquet(f"{path}/rows"), self.stored(name)
        # One short text per month.
        parts = {r[PART] for r in with_keys(stored, keys, "left_semi").select(PART).union(rows.select(PART)).distinct().collect()}
        left = with_keys(stored.where(F.col(PART).isin(*parts)), keys, "left_anti") if parts else stored.limit(0)
        left.unionByName(rows).hint("rebalance", PART).write.partitionBy(PART).parquet(f"{path}/merged")
        merged = self.spark.read.schema(stored.schema).parquet(f"{path}/merged")
        overwrite_partitions(merged, f"{self.root}/tables/{name}", PART)
        for part in parts - {r[PART] for r in merged.select(PART).distinct().collect()}:
            merged.drop(PART).limit(0).write.mode("overwrite").parquet(f"{self.root}/tables/{name}/{PART}={part}")
        remove_own(self.spark, path)


def with_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows whose key is among the keys, or isn't; null counts as a value. ``keys`` has one column, named as in ``rows``."""
    (name,) = keys.columns
    return rows.join(keys.withColumnRenamed(name, "__key"), F.col(name).eqNullSafe(F.col("__key")), how)


def refresh_warehouse(spark: SparkSession, sources: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Bring an extract into the warehouse at ``root``: each table's rows before and after."""
    warehouse = GrowingWarehouse(spark, root)
    before = {r["table"]: r["rows"] for r in warehouse.table_counts().collect()}
    warehouse.take_in(sources)
    earlier = spark.createDataFrame(list(before.items()), "table string, rows_before long")
    return earlier.join(warehouse.table_counts().withColumnRenamed("rows", "rows_after"), "table")
