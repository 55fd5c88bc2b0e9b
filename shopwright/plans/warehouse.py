"""Warehouse tables derived during the load, and the transform and load jobs.

``dim_warehouse`` numbers the distinct warehouse names of the raw inventory log before any
product check, so a warehouse holding only unknown products still gets an id.
``fact_inventory`` keeps every log row of a known warehouse and a known product.

The jobs write Parquet datasets and catalog tables:

* :func:`curate_all` writes the twelve curated datasets, each overwriting its last copy.
  Order lines and campaigns are written first and their dependants read the written copies,
  so orders, returns and clicks all see exactly the same rows.
* :func:`load_warehouse` creates the warehouse database and its typed tables and fills each
  by column name, overwriting.
* :func:`build_warehouse` runs staging, curation and loading in dependency order.
* :func:`resume_warehouse_build` finishes a build that stopped part-way: datasets whose
  completion marker exists are kept, the rest are rewritten (never appended).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright import model
from shopwright.functions.rules import parse_timestamp
from shopwright.operators.cleaning import conform
from shopwright.operators.dimensional import (
    assign_surrogate_keys,
    distinct_members,
    keep_known,
    resolve_surrogate,
)
from shopwright.plans.curated import Curated, write_curated
from shopwright.plans.curated_sql import with_curated
from shopwright.session import path_exists, read_note, shared_dir, side_by_side, use_utc, write_note
from shopwright.sources.raw import RawZone


def dim_warehouse(raw_inventory: DataFrame) -> DataFrame:
    """Distinct non-null warehouse names, numbered 1..n in binary string order."""
    names = distinct_members(raw_inventory, "warehouse")
    keyed = assign_surrogate_keys(names, "warehouse", "warehouse_id")
    return conform(keyed.withColumnRenamed("warehouse", "warehouse_location"), model.DIM_WAREHOUSE.columns)


def fact_inventory(raw_inventory: DataFrame, warehouses: DataFrame, products: DataFrame) -> DataFrame:
    """Inventory log rows with their warehouse id, for known warehouses and products only."""
    df = raw_inventory.withColumn("last_updated", parse_timestamp("last_updated"))
    df = resolve_surrogate(
        df, warehouses, "warehouse", "warehouse_location", "warehouse_id"
    )
    df = keep_known(df, products, "product_id")
    return conform(df, model.FACT_INVENTORY.columns)


class Warehouse(Curated):
    """Curated datasets plus the two load-derived tables of one raw zone."""

    @property
    def dim_warehouse(self) -> DataFrame:
        if "dim_warehouse" not in self.__dict__:
            self.__dict__["dim_warehouse"] = self._pick(
                "dim_warehouse", lambda: dim_warehouse(self.raw["inventory_logs"])
            )
        return self.__dict__["dim_warehouse"]

    @property
    def fact_inventory(self) -> DataFrame:
        if "fact_inventory" not in self.__dict__:
            self.__dict__["fact_inventory"] = self._pick(
                "fact_inventory",
                lambda: fact_inventory(self.raw["inventory_logs"], self.dim_warehouse, self.dim_products),
            )
        return self.__dict__["fact_inventory"]

    def table(self, name: str) -> DataFrame:
        """Any of the fourteen warehouse tables by name."""
        if name in model.LOAD_DERIVED:
            return getattr(self, name)
        return self.dataset(name)


def row_counts(tables: dict[str, DataFrame], label: str = "table") -> DataFrame:
    """One row per named table with its row count, computed on the executors.

    The per-table counts are unioned into one plan, so a single job counts everything.
    """
    parts = [df.select(F.lit(name).alias(label), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col(label), F.col("rows").cast("bigint"))


WAREHOUSE_DATABASE = "dw"
# Written first by the transform job; their dependants read these copies back.
SHARED_CURATED = ("dim_date", "fact_order_items", "dim_campaigns")


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a dataset folder holds the commit marker of a finished Spark write."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def create_warehouse(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the warehouse database and its fourteen typed tables under ``location``.

    Each table is an external Parquet table at ``<location>/<table>``; an existing
    definition is replaced, the data files are not touched.
    """
    from shopwright.sources.staging import ensure_database

    ensure_database(spark, database, f"{location.rstrip('/')}/_database")
    created = []
    for name, spec in model.WAREHOUSE_TABLES.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(
            f"CREATE TABLE `{database}`.`{name}` ({spec.ddl()}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{name}'"
        )
        created.append(f"{database}.{name}")
    return created


def load_projected(df: DataFrame, table: str, columns: list[str] | None = None, overwrite: bool = True) -> None:
    """Load the named columns of ``df`` into a catalog table, matching columns by name.

    Columns default to the table's own; each is cast to the table's type, so extra input
    columns (such as a raw click time) are simply not loaded.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    names = columns or [f.name for f in target.fields]
    types = {f.name: f.dataType for f in target.fields}
    typed = df.select(*[F.col(c).cast(types[c]).alias(c) for c in names])
    typed.write.insertInto(table, overwrite=overwrite)


def bulk_load(spark: SparkSession, path: str, table: str, mode: str = "overwrite") -> None:
    """Load a Parquet dataset into a catalog table by column name; ``mode`` is overwrite or append."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown load mode {mode!r}")
    load_projected(spark.read.parquet(path), table, overwrite=mode == "overwrite")


class WarehouseBuild:
    """One warehouse build under a work folder: raw zone, curated datasets and warehouse tables.

    Every write replaces its target and only a finished write leaves a commit marker, so a
    build can always be re-run. With ``resume=True`` the steps skip datasets and tables
    whose marker is present and rewrite the rest, which finishes a build that stopped
    part-way without appending anything twice. Outputs that don't need each other are written side by side.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_root: str,
        database: str = WAREHOUSE_DATABASE,
        resume: bool = False,
        raw_root: str | None = None,
        curated_root: str | None = None,
        warehouse_root: str | None = None,
    ):
        self.spark = use_utc(spark)
        root = work_root.rstrip("/")
        self.database = database
        self.resume = resume
        self.raw_root = raw_root or f"{root}/raw"
        self.curated_root = curated_root or f"{root}/curated"
        self.warehouse_root = warehouse_root or f"{root}/warehouse"
        note = f"{root}/_BUILD"
        self.build_id = read_note(spark, note) if resume and path_exists(spark, note) else uuid.uuid4().hex
        write_note(spark, note, self.build_id)

    def curated_path(self, name: str) -> str:
        return f"{self.curated_root}/{name}"

    def table_path(self, name: str) -> str:
        return f"{self.warehouse_root}/{name}"

    def _skip(self, path: str) -> bool:
        """Whether this very build has finished the output; those of earlier builds are made anew."""
        note = f"{path}/_BUILD"
        return self.resume and path_exists(self.spark, note) and read_note(self.spark, note) == self.build_id

    def _finish(self, path: str) -> None:
        write_note(self.spark, f"{path}/_BUILD", self.build_id)

    def stage(self, sources: dict[str, DataFrame]) -> DataFrame:
        """Land each source unchanged in the raw zone (document ids dropped)."""
        from shopwright.sources.raw import DOCUMENT_SOURCES, dataset_path
        from shopwright.sources.staging import DOCUMENT_ID, land_raw

        def land(name: str) -> None:
            df = sources[name]
            if self._skip(dataset_path(self.raw_root, name)):
                return
            if name in DOCUMENT_SOURCES and DOCUMENT_ID in df.columns:
                df = df.drop(DOCUMENT_ID)
            land_raw(df, self.raw_root, name)
            self._finish(dataset_path(self.raw_root, name))

        side_by_side(self.spark, land, sources)
        from shopwright.sources.raw import read_raw

        return row_counts({n: read_raw(self.spark, self.raw_root, n, typed=False) for n in sources}, "dataset")

    def curate(self, names=model.CURATED_DATASETS) -> DataFrame:
        """Write the curated datasets; shared ones first, dependants from their written copies."""

        def write(name: str, made: Curated) -> None:
            if not self._skip(self.curated_path(name)):
                write_curated(made.dataset(name), self.curated_path(name))
                self._finish(self.curated_path(name))

        first = Curated(self.spark, self.raw_root)
        side_by_side(self.spark, lambda name: write(name, first), [n for n in SHARED_CURATED if n in names])
        shared = {
            n: self.spark.read.parquet(self.curated_path(n))
            for n in SHARED_CURATED
            if is_committed(self.spark, self.curated_path(n))
        }
        rest = Curated(self.spark, self.raw_root, overrides=shared)
        side_by_side(self.spark, lambda name: write(name, rest), [n for n in names if n not in SHARED_CURATED])
        return row_counts({n: self.spark.read.parquet(self.curated_path(n)) for n in names}, "dataset")

    def create_tables(self) -> None:
        """Create the warehouse database and its typed tables at their folders."""
        create_warehouse(self.spark, self.database, self.warehouse_root)

    def _load(self, name: str, df: DataFrame) -> None:
        if self._skip(self.table_path(name)):
            return
        load_projected(df, f"`{self.database}`.`{name}`")
        self._finish(self.table_path(name))

    def load(self) -> DataFrame:
        """Fill every warehouse table by column name, replacing its contents."""
        self.create_tables()
        from shopwright.sources.raw import read_raw

        inventory = read_raw(self.spark, self.raw_root, "inventory_logs")

        def fill(name: str) -> None:
            self._load(name, dim_warehouse(inventory) if name == "dim_warehouse" else self.spark.read.parquet(self.curated_path(name)))

        side_by_side(self.spark, fill, [*model.CURATED_DATASETS, "dim_warehouse"])
        warehouses = self.spark.table(f"`{self.database}`.`dim_warehouse`")
        products = self.spark.table(f"`{self.database}`.`dim_products`")
        self._load("fact_inventory", fact_inventory(inventory, warehouses, products))
        return self.table_counts()

    def table_counts(self) -> DataFrame:
        return row_counts(
            {name: self.spark.table(f"`{self.database}`.`{name}`") for name in model.WAREHOUSE_TABLES}, "table"
        )

    def dated_counts(self) -> DataFrame:
        """Each warehouse table's rows, and those with a date key; null for tables without one."""
        parts = []
        for name, spec in model.WAREHOUSE_TABLES.items():
            dated = F.count("date_key") if "date_key" in spec.column_names else F.lit(None).cast("bigint")
            stored = self.spark.table(f"`{self.database}`.`{name}`")
            parts.append(stored.agg(F.count(F.lit(1)).alias("rows"), dated.alias("dated_rows")).select(F.lit(name).alias("table"), "*"))
        return reduce(DataFrame.unionByName, parts)

    def run(self, sources: dict[str, DataFrame]) -> DataFrame:
        """Stage, curate and load in dependency order; the row count of every warehouse table."""
        self.stage(sources)
        self.curate()
        return self.load()


def curate_all(spark: SparkSession, raw_root: str, curated_root: str) -> DataFrame:
    """Write the twelve curated datasets of a raw zone; one row per dataset with its rows."""
    return WarehouseBuild(spark, curated_root, raw_root=raw_root, curated_root=curated_root).curate()


def load_warehouse(spark: SparkSession, curated_root: str, raw_root: str, warehouse_root: str,
                   database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Create and load the warehouse from curated datasets and the raw inventory log."""
    build = WarehouseBuild(
        spark, warehouse_root, database, raw_root=raw_root, curated_root=curated_root, warehouse_root=warehouse_root
    )
    return build.load()


def build_warehouse(spark: SparkSession, sources: dict[str, DataFrame], work_root: str,
                    database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """The whole run from sources to the fourteen warehouse tables; their row counts."""
    return WarehouseBuild(spark, work_root, database).run(sources)


def resume_warehouse_build(spark: SparkSession, sources: dict[str, DataFrame], work_root: str,
                           database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Finish (or repeat) a build in ``work_root``: committed outputs are kept, the rest rewritten."""
    return WarehouseBuild(spark, work_root, database, resume=True).run(sources)


def run_curate_all(spark: SparkSession, root: str) -> DataFrame:
    """Curate the raw zone at ``root`` into a new shared folder."""
    return curate_all(spark, root, shared_dir(spark, "curated"))


def run_load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Curate the raw zone at ``root``, then create and load a warehouse from it."""
    base = shared_dir(spark, "load")
    curate_all(spark, root, f"{base}/curated")
    return load_warehouse(spark, f"{base}/curated", root, f"{base}/warehouse")


def run_build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build a warehouse from the sources stored under ``root`` in a new shared folder."""
    from shopwright.sources.staging import read_sources

    return build_warehouse(spark, read_sources(spark, root), shared_dir(spark, "build"))


def _load_inventory(spark: SparkSession, root: str) -> str:
    """Load the two tables made from the inventory log into a new warehouse; its database."""
    path = shared_dir(use_utc(spark), "inventory")
    database = path.rsplit("/", 1)[1].replace("-", "_")
    create_warehouse(spark, database, path)
    load_projected(dim_warehouse(RawZone(spark, root)["inventory_logs"]), f"`{database}`.`dim_warehouse`")
    return database


def run_dim_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse ids of the raw zone at ``root`` and read the table back."""
    return spark.table(f"`{_load_inventory(spark, root)}`.`dim_warehouse`")


def run_fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Load the inventory facts of the raw zone at ``root`` and read the table back."""
    table = f"`{_load_inventory(spark, root)}`.`fact_inventory`"
    warehouses = spark.table(table.replace("fact_inventory", "dim_warehouse"))
    load_projected(Warehouse(spark, root, overrides={"dim_warehouse": warehouses}).fact_inventory, table)
    return spark.table(table)


def _count_sql(names, label: str) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS \"{label}\", COUNT(*) AS rows FROM {n}" for n in names)


CURATE_ALL_SQL = with_curated(_count_sql(model.CURATED_DATASETS, "dataset"))
BUILD_WAREHOUSE_SQL = with_curated(_count_sql(model.WAREHOUSE_TABLES, "table"))
LOAD_WAREHOUSE_SQL = BUILD_WAREHOUSE_SQL
RESUME_WAREHOUSE_BUILD_SQL = BUILD_WAREHOUSE_SQL
RELOAD_CLICK_PARTITIONS_SQL = with_curated("SELECT date_key, COUNT(*) AS rows FROM fact_ad_clicks GROUP BY 1")
