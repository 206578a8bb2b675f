"""Small combinators on DataFrames."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

NUM_SALTS = 256
# A group is hot if more of its rows than this have the first salt.
HOT_ROWS_PER_SALT = 256


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """All rows of `tables`, matched by column name. A column that a table lacks is null in its rows."""
    tables = list(tables)
    if len(tables) == 1:
        return tables[0]
    middle = len(tables) // 2
    return union_all(tables[:middle]).unionByName(
        union_all(tables[middle:]), allowMissingColumns=True
    )


def evaluate_once(value: Column) -> Column:
    """A costly `value` for `withColumn`. Behind a generator, it is not copied into each filter that uses it."""
    return explode(array(value))


def with_group_totals(
    rows: DataFrame, group: str, **totals: tuple[Callable, Column | str]
) -> DataFrame:
    """Give each row aggregates over its whole `group`, such as `size=(F.sum, F.lit(1))`.

    The functions must be `F.sum`, `F.min` or `F.max`. Rows without a group are dropped, and the others shuffled once.
    A hot group, like the giant component of a graph, has its totals broadcast and its rows salted by their `id`, so
    it is still spread over many tasks. `rows` is read up to three times.
    """
    rows = rows.where(col(group).isNotNull())
    salt = pmod(xxhash64("id"), lit(NUM_SALTS))
    hot = (
        rows.where(salt == 0)
        .groupBy(group)
        .count()
        .where(col("count") > HOT_ROWS_PER_SALT)
    )
    wholes = (
        rows.join(broadcast(hot), group, "left_semi")
        .groupBy(group)
        .agg(
            lit(True).alias("_hot"),
            *(fold(value).alias(f"_{name}") for name, (fold, value) in totals.items()),
        )
    )
    salted = rows.join(broadcast(wholes), group, "left").withColumn(
        "_salt", when(col("_hot"), salt)
    )
    local = {
        name: fold(value).over(Window.partitionBy(group, "_salt"))
        for name, (fold, value) in totals.items()
    }
    return salted.select(
        *rows.columns,
        *(coalesce(f"_{name}", local[name]).alias(name) for name in totals),
    )


def count_rows(group: Sequence[str], **tables: DataFrame) -> DataFrame:
    """The number of rows that each of `tables` has per `group`, side by side under the tables' names."""
    tagged = union_all(
        table.select(*group, lit(True).alias(name)) for name, table in tables.items()
    )
    return tagged.groupBy(*group).agg(*(count(name).alias(name) for name in tables))
