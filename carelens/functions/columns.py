"""Small column expressions shared by the operators.  All are JVM-side built-ins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_double() -> Column:
    return F.lit(None).cast("double")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_nan(c: str | Column) -> Column:
    """The value as double with NaN turned into null."""
    return F.nanvl(col_of(c).cast("double"), null_double())


def is_present(c: str | Column) -> Column:
    """True when the value is neither null nor NaN."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x.cast("double"))


def measure_value(df: DataFrame, name: str) -> Column:
    """A measure with NaN as null; integral columns keep their exact type."""
    dtype = dict(df.dtypes)[name]
    if dtype in ("double", "float"):
        return no_nan(name)
    return F.col(name)


def round9(c: str | Column) -> Column:
    """Round to 9 places so that ranks do not depend on the last bits of a mean."""
    return F.round(col_of(c), 9)


def hash_uniform(salt: str, seed: int, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) from the hash of the columns, one salt per purpose.

    Unlike ``rand`` it depends only on the values, never on partitioning or row order,
    so reruns and repartitioned inputs give the same draw.
    """
    h = F.xxhash64(F.lit(salt), F.lit(seed), *[col_of(c) for c in cols])
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or either side is missing."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position column to an already aggregated, small result.

    Only used on outputs bounded by the number of category values or models, so a
    single ordered window is cheap.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_not_null(cols: Iterable[str | Column]) -> Column:
    return F.coalesce(*[col_of(c) for c in cols])


def scalar(df: DataFrame, expr: str | Column) -> Column:
    """A one-row aggregate used as a constant inside another plan (scalar subquery).

    Spark evaluates it once and inlines the value, so no join with the big side is needed.
    """
    return df.select(col_of(expr)).scalar()


def long_form(df: DataFrame, names: Sequence[str], key: str, value_exprs: dict[str, str]) -> DataFrame:
    """Unpivot one wide row of per-column statistics into one row per column.

    ``value_exprs`` maps an output column to a format string containing ``{c}``, the name
    of the per-column field in the wide row.
    """
    structs = [
        F.struct(F.lit(n).alias(key), *[F.col(fmt.format(c=n)).alias(out) for out, fmt in value_exprs.items()])
        for n in names
    ]
    return df.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")
