"""Publishing a whole warehouse at once.

Each build writes its tables to a folder of its own. Publishing adds one empty file whose name holds its number
in the sequence and the build's folder, so readers see it whole or not at all, on any store. They follow the highest number and take
all fourteen tables from that build. Tables of earlier builds stay, so a reader who has begun can finish.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from shopwright import model
from shopwright.session import path_exists


def _published(spark: SparkSession, pointer: str) -> list[str]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pointer)
    if not path_exists(spark, pointer):
        return []
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(f.getPath().getName() for f in found if not f.getPath().getName().startswith((".", "_")))


def publish(spark: SparkSession, pointer: str, build: str) -> None:
    """Make the finished tables in the folder ``build`` the ones that readers of ``pointer`` find.

    A build that lacks a finished table is refused. Of two builds published at the same moment, readers find the later by name.
    """
    missing = [name for name in model.WAREHOUSE_TABLES if not path_exists(spark, f"{build}/{name}/_SUCCESS")]
    if missing:
        raise ValueError(f"the build has no finished {', '.join(missing)}")
    last = _published(spark, pointer)
    number = int(last[-1].split("-", 1)[0]) + 1 if last else 1
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pointer}/{number:08d}-{quote(build, safe='')}")
    file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file, False).close()


def published_tables(spark: SparkSession, pointer: str) -> dict[str, DataFrame]:
    """All warehouse tables of the build published last."""
    last = _published(spark, pointer)
    if not last:
        raise ValueError("no warehouse has been published")
    build = unquote(last[-1].split("-", 1)[1])
    return {name: spark.read.schema(spec.ddl()).parquet(f"{build}/{name}") for name, spec in model.WAREHOUSE_TABLES.items()}
