"""Pair generation for inherently pairwise outputs, such as the edges of a byline.

A list of k items has k(k-1)/2 pairs. Long lists are split into blocks, and each pair of blocks (a tile) is expanded
independently, so the pairs of one long list are distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from collabgraph.operators.frames import count_rows
from collabgraph.operators.partitioning import repartition_fixed
from collabgraph.scratch import materialize, materialize_with_metrics

DEFAULT_BLOCK_SIZE = 128


def explode_pairs(
    df: DataFrame, column: str, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Explode the array `column` into one row per pair of elements.

    `item_1` and `item_2` are the elements at the zero-based indices `place_1` < `place_2`.
    """
    last_index = size(column) - 1
    step = lit(block_size)
    tiles = (
        df.where(size(column) > 1)
        .withColumn("_start_1", explode(sequence(lit(0), last_index, step)))
        .withColumn("_start_2", explode(sequence("_start_1", last_index, step)))
        .withColumns(
            {
                f"_block_{side}": F.slice(column, col(f"_start_{side}") + 1, block_size)
                for side in (1, 2)
            }
        )
        .drop(column)
    )
    return (
        repartition_fixed(tiles)
        .select("*", posexplode("_block_1").alias("_offset_1", "item_1"))
        .select("*", posexplode("_block_2").alias("_offset_2", "item_2"))
        .withColumns(
            {
                f"place_{side}": col(f"_start_{side}") + col(f"_offset_{side}")
                for side in (1, 2)
            }
        )
        .where(col("place_1") < col("place_2"))
        .select(*df.drop(column).columns, "place_1", "place_2", "item_1", "item_2")
    )


def pairs_within_groups(
    df: DataFrame, column: str, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Return all pairs (`item_1` < `item_2`) of `column` values from distinct rows that match on all other columns.

    To avoid collecting a large group whole, each is counted first and hashed into blocks of about `block_size` rows.
    `df` is read twice.
    """
    keys = df.drop(column).columns
    group_sizes = df.groupBy(*keys).count().where(col("count") > 1)
    n_blocks = ceil(col("count") / block_size).alias("_n_blocks")
    groups, metrics = materialize_with_metrics(
        group_sizes.select(*keys, n_blocks), n_split=count_if(col("_n_blocks") > 1)
    )
    salted = repartition_fixed(
        df.join(groups, keys).withColumn("_block", pmod(xxhash64(column), "_n_blocks")),
        *keys,
        "_block",
    )
    blocks = salted.groupBy(*keys, "_block", "_n_blocks").agg(
        sort_array(collect_list(column)).alias("_items")
    )
    in_block_pairs = explode_pairs(
        blocks.select(*keys, "_items"), "_items", block_size
    ).select(*keys, "item_1", "item_2")
    return (
        in_block_pairs.union(_cross_block_pairs(blocks, keys))
        if metrics.n_split
        else in_block_pairs
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    block_size: int = 8 * DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Inner join on `join_key`, salting keys that are skewed on both sides. Both inputs are read twice.

    Each side of a key is hashed into blocks of about `block_size` rows, and each block pair is joined as its own tile.
    """
    counts = count_rows([join_key], _n_left=left, _n_right=right).where(
        "_n_left > 0 AND _n_right > 0"
    )
    counts = materialize(
        counts.withColumns(
            {name: ceil(col(name) / block_size) for name in ("_n_left", "_n_right")}
        )
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = df.join(counts, join_key).withColumn(
            side, pmod(xxhash64(*df.columns), f"_n{side}")
        )
        replicated = salted.withColumn(
            other_side, explode(sequence(lit(0), col(f"_n{other_side}") - 1))
        )
        return repartition_fixed(
            replicated.drop("_n_left", "_n_right"), join_key, "_left", "_right"
        )

    joined = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left").hint("merge"),
        [join_key, "_left", "_right"],
    )
    return joined.drop("_left", "_right")


def _cross_block_pairs(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Pair items across blocks by replicating each block to its tiles, each of which joins exactly two blocks."""

    def replicate_blocks(partner_blocks: Column, items_column: str) -> DataFrame:
        replicated = blocks.withColumn(
            "_partner", explode(array_remove(partner_blocks, col("_block")))
        )
        tile = sort_array(array("_block", "_partner")).alias("_tile")
        return repartition_fixed(
            replicated.select(*keys, tile, col("_items").alias(items_column)),
            *keys,
            "_tile",
        )

    lower_blocks = replicate_blocks(sequence("_block", col("_n_blocks") - 1), "_lower")
    upper_blocks = replicate_blocks(sequence(lit(0), "_block"), "_upper")
    return (
        lower_blocks.join(upper_blocks.hint("merge"), [*keys, "_tile"])
        .withColumn("_one", explode("_lower"))
        .withColumn("_other", explode("_upper"))
        .select(*keys, least("_one", "_other"), greatest("_one", "_other"))
    )
