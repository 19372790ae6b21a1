"""Schema-checked reads of the raw sources.

Each source is a Parquet table (a file or a folder of files) under one root path,
named ``<root>/<name>.parquet`` by default. Reads check the file schema against the
declared one and fail on a missing column or an incompatible type instead of
silently producing NULLs, which is what Spark does when a user schema names a
column the files lack.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealmart.sources.schemas import LOG_SCHEMAS, SOURCE_SCHEMAS

# Integral types a declared type may be widened from without loss.
_WIDENINGS = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.FloatType(),),
}


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with an incompatible type."""


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(
            _strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True
        )
    return dtype


def _compatible(declared: T.DataType, found: T.DataType) -> bool:
    if _strip_nullability(declared) == _strip_nullability(found):
        return True
    return any(found == w for w in _WIDENINGS.get(declared, ()))


def check_schema(name: str, declared: T.StructType, found: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present and compatible."""
    by_name = {f.name.lower(): f for f in found.fields}
    problems = []
    for field in declared.fields:
        got = by_name.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif not _compatible(field.dataType, got.dataType):
            problems.append(
                f"column {field.name} is {got.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"source {name}: " + "; ".join(problems))


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one source with its declared schema, failing on a mismatch.

    Only the declared columns are returned, in declared order; later projections
    prune further and filters push down to the Parquet scan.
    """
    declared = schema or (SOURCE_SCHEMAS | LOG_SCHEMAS)[name]
    raw = spark.read.parquet(source_path(root, name))
    check_schema(name, declared, raw.schema)
    found = {f.name.lower(): f for f in raw.schema.fields}
    cols = []
    for field in declared.fields:
        col = F.col(f"`{found[field.name.lower()].name}`")
        if _strip_nullability(found[field.name.lower()].dataType) != _strip_nullability(
            field.dataType
        ):
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return raw.select(*cols)


class Sources:
    """Lazily read, schema-checked sources under one root path.

    Each attribute is read once per instance, so jobs composed in one run share
    one scan definition per source (Spark still prunes columns per use).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    @cached_property
    def merchant(self) -> DataFrame:
        return self.table("merchant")

    @cached_property
    def mapping(self) -> DataFrame:
        return self.table("mapping")

    @cached_property
    def offer(self) -> DataFrame:
        return self.table("offer")

    @cached_property
    def deal(self) -> DataFrame:
        return self.table("deal")

    @cached_property
    def ratings_and_reviews(self) -> DataFrame:
        return self.table("ratings_and_reviews")

    @cached_property
    def outlets_open_with_deals(self) -> DataFrame:
        return self.table("outlets_open_with_deals")

    @cached_property
    def order_header(self) -> DataFrame:
        return self.table("order_header")

    @cached_property
    def order_line(self) -> DataFrame:
        return self.table("order_line")

    @cached_property
    def order_bom(self) -> DataFrame:
        return self.table("order_bom")

    @cached_property
    def payment_transaction(self) -> DataFrame:
        return self.table("payment_transaction")

    @cached_property
    def payment_attempt_log(self) -> DataFrame:
        return self.table("payment_attempt_log")

    @cached_property
    def voucher_status_log(self) -> DataFrame:
        return self.table("voucher_status_log")
