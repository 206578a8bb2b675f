"""Author name lookup for wide rows that avoids shuffling or sorting individual rows.

Each task compresses the batches it reads into single binary values, called bundles. Only a bundle's distinct ids are
joined with the author table, and the matching names are then cogrouped with the bundle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from collabgraph.operators.partitioning import repartition_by_row_count
from collabgraph.scratch import materialize_with_metrics

BUNDLE_ROWS = 10_000


def lookup_names_in_bundles(
    df: DataFrame, authors: DataFrame, **name_columns: str
) -> DataFrame:
    """Add an author name column for each id column, e.g. `src="author_1"`. Unmatched ids get a null name.

    Any extra columns in `authors` identify the graph and are included in the join key.
    """
    group_cols = authors.drop("id", "name").columns
    join_keys = [*group_cols, "id"]

    def extract_keys(bundle: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(bundle.select([*group_cols, id_col]).columns, join_keys)
            for id_col in name_columns
        )

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), BUNDLE_ROWS):
                bundle = pa.table(batch.slice(offset, BUNDLE_ROWS))
                distinct_keys = (
                    extract_keys(bundle)
                    .group_by(join_keys, use_threads=False)
                    .aggregate([])
                    .to_struct_array()
                )
                key_list = pa.ListArray.from_arrays(
                    [0, len(distinct_keys)], distinct_keys.combine_chunks()
                )
                yield pa.record_batch(
                    {"_rows": [compress_table(bundle)], "_keys": key_list}
                )

    def append_names(compressed_bundle: pa.Table, names: pa.Table) -> pa.Table:
        bundle = decompress_table(compressed_bundle["_rows"][0])
        row_keys = extract_keys(bundle)
        row_keys = row_keys.append_column("_row", [np.arange(len(row_keys))])
        name_keys = names.select(join_keys).append_column(
            "_name", [np.arange(len(names))]
        )
        matches = row_keys.join(
            name_keys, join_keys, join_type="inner", use_threads=False
        )
        name_indices = np.full(len(row_keys), -1)
        name_indices[matches["_row"].to_numpy()] = matches["_name"].to_numpy()
        for column, indices in zip(
            name_columns.values(), np.split(name_indices, len(name_columns))
        ):
            bundle = bundle.append_column(
                column, names["name"].take(pa.array(indices, mask=indices < 0))
            )
        return bundle

    key_schema = _to_nullable_schema(
        df.select(*group_cols, col(next(iter(name_columns))).alias("id"))
    )
    bundles = df.mapInArrow(
        build_bundles,
        StructType().add("_rows", "binary").add("_keys", ArrayType(key_schema)),
    )
    bundles, stats = materialize_with_metrics(
        bundles.withColumn("_bundle", monotonically_increasing_id()),
        n_keys=zeroifnull(F.sum(size("_keys"))),
    )
    bundle_keys, author_lookup = (
        repartition_by_row_count(side, stats.n_keys, *join_keys)
        for side in (bundles.select("_bundle", inline("_keys")), authors)
    )
    names = bundle_keys.join(author_lookup.hint("merge"), join_keys)
    # Both sides derive from `bundles`, so re-alias one with `toDF` to avoid ambiguous column references.
    cogroup_inputs = bundles.select("_bundle", "_rows").toDF("_bundle", "_rows"), names
    grouped_bundles, names = (
        repartition_by_row_count(side, stats.n_keys, "_bundle").groupBy("_bundle")
        for side in cogroup_inputs
    )
    output_schema = _to_nullable_schema(
        df.withColumns(dict.fromkeys(name_columns.values(), lit("")))
    )
    return grouped_bundles.cogroup(names).applyInArrow(append_names, output_schema)


def compress_table(table: pa.Table) -> bytes:
    """Serialize a small `table` to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def decompress_table(value: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by `compress_table`."""
    return pa.ipc.open_stream(
        value.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _to_nullable_schema(df: DataFrame) -> StructType:
    return StructType([StructField(field.name, field.dataType) for field in df.schema])
