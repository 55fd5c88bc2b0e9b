"""Document-store exports (one extended-JSON document per line) read as rows.

Documents with different fields read into one table whose columns are the union of all
fields (a missing field is null). Fields keep the types of their JSON values: quoted text stays
text, even if it is all digits. Typed wrappers of the export format are unwrapped:
``{"$oid": ...}`` to text, ``{"$numberLong": ...}``/``{"$numberInt": ...}`` to integers,
``{"$numberDouble": ...}``/``{"$numberDecimal": ...}`` to numbers and ``{"$date": ...}`` to
timestamps. The document id field is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOCUMENT_ID = "_id"
_TEXT_WRAPPERS = ("$oid", "$symbol", "$numberLong", "$numberInt", "$numberDouble", "$numberDecimal")
# What a JSON value's own type says of its column; the first pattern that fits counts.
_KINDS = (
    (r"^OBJECT<`\$number(Long|Int)`", "bigint"),
    (r"^OBJECT<`\$number(Double|Decimal)`", "double"),
    (r"^OBJECT<`\$date`", "timestamp"),
    (r"^BIGINT", "bigint"),
    (r"^(DECIMAL|DOUBLE|FLOAT)", "double"),
    (r"^BOOLEAN", "boolean"),
)
_KIND_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "string": T.StringType(),
}


def _inside(value: Column, *keys: str) -> Column:
    """Text of the value under nested keys; null if there is none."""
    return F.try_variant_get(value, "$" + "".join(f"['{k}']" for k in keys), "string")


def _typed(value: Column, dtype: T.DataType) -> Column:
    """One field's value as a column type, unwrapped."""
    text = F.coalesce(*[_inside(value, k) for k in _TEXT_WRAPPERS], _inside(value))
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        millis = F.timestamp_millis(_inside(value, "$date", "$numberLong").try_cast("bigint"))
        return F.coalesce(millis, F.try_to_timestamp(_inside(value, "$date")), F.try_to_timestamp(text)).cast(dtype)
    return text if isinstance(dtype, T.StringType) else text.try_cast(dtype)


def _field_kinds(fields: DataFrame) -> dict[str, str]:
    """Spark type name of each field over all documents (a small result): text unless all its values agree on another."""
    found = F.schema_of_variant("v")
    kind = F.coalesce(*[F.when(found.rlike(pattern), F.lit(name)) for pattern, name in _KINDS], F.lit("string"))
    seen = fields.groupBy("k").agg(F.collect_set(F.when(found != "VOID", kind)).alias("kinds")).collect()
    return {row.k: row.kinds[0] if len(row.kinds) == 1 else "double" if set(row.kinds) == {"bigint", "double"} else "string" for row in seen}


def read_documents(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    drop: Sequence[str] = (DOCUMENT_ID,),
) -> DataFrame:
    """Rows of every document in the export files at ``path``.

    With ``schema`` the declared fields are read and cast (extra fields are ignored).
    Without it the columns are the union of all fields, each with the type that its values share; finding
    them takes a pass over the files. A field that is null everywhere reads as text.
    """
    lines = spark.read.text(path).where(F.length(F.trim("value")) > 0)
    docs = lines.select(F.from_json("value", "map<string,variant>").alias("doc"))
    if schema is None:
        kinds = _field_kinds(docs.select(F.explode("doc").alias("k", "v")))
        schema = T.StructType([T.StructField(n, _KIND_TYPES[kinds[n]]) for n in sorted(kinds)])
    return docs.select(*[_typed(F.col("doc").getItem(f.name), f.dataType).alias(f.name) for f in schema.fields if f.name not in drop])
