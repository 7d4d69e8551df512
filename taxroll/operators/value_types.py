"""Types that fit text values, and repeatable samples of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Digits, in threes between commas or not; a leading zero before another digit makes an identifier.
WHOLE = r"-?(?!0,?[0-9])([0-9]+|[0-9]{1,3}(,[0-9]{3})+)"
DAY = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"


def type_fits(value: Column) -> dict[str, Column]:
    """Whether each type fits a value, in the order in which a column takes them."""
    bare = F.trim(value)
    return {"integer": bare.rlike(f"^{WHOLE}$"), "decimal": bare.rlike(rf"^{WHOLE}(\.[0-9]+)?$"),
            "date": bare.rlike(f"^{DAY}$") & F.try_to_date(bare, "M/d/yyyy").isNotNull(), "text": F.lit(True)}


def common_type(value: Column) -> Column:
    """An aggregate: the first type that fits every non-NULL value; NULL without one.

    Partial results merge in any order, so one late text value makes a column text.
    """
    kind = F.when(F.lit(False), "")
    for name, fits in type_fits(value).items():
        kind = kind.when(F.bool_and(F.when(value.isNotNull(), fits)), name)
    return kind


def least_hashed(values: DataFrame, keys: Sequence[str], value: str, count: int) -> DataFrame:
    """Of each key's values, which are distinct, those ``count`` with the smallest hashes.

    The choice depends on the values alone, not on their order or partitions.  Spark cuts each
    partition down to ``count`` values per key before it moves them.
    """
    order = Window.partitionBy(*keys).orderBy(F.xxhash64(value), value)
    return values.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= count).drop("_rank")
