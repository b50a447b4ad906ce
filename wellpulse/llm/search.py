"""Exact top-k inner product search using best-first traversal of sharded M-trees.

Vectors are hash-partitioned into shards of bounded size, with one tree per shard. The index is a
DataFrame of tree pages that can be persisted and reused. Each query block is run against every
tree, and only each tree's top k results per query are shuffled and ranked.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from wellpulse.llm.arrays import (
    is_run_start,
    build_list_array,
    lengths_to_segment_ids,
    concat_ranges,
)
from wellpulse.llm.mtree import MTree

# Query batch size per tree traversal. Bounds a task's working memory regardless of block size.
QUERIES_PER_TRAVERSAL = 256


def build_index(
    vectors: DataFrame, shard_rows: int = 8_192, page_size: int = 64
) -> DataFrame:
    """Build an M-tree index over ``vec_id`` and ``vector``, returning one row per tree page.

    Integer vectors remain integers. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored.
    """
    if page_size < 2:
        raise ValueError("A page needs room for two entries")

    def build_shard_index(key: tuple, table: pa.Table) -> pa.Table:
        tree = MTree.build(*_deduplicate_vectors(table), page_size)
        num_entries, dim = tree.vectors.shape
        columns = {
            "vec_id": tree.ids,
            "vector": build_list_array(
                np.arange(num_entries).repeat(dim), tree.vectors.ravel(), num_entries
            ),
            "radius": tree.radii,
            "parent_distance": tree.parent_distances,
            "child": tree.children,
        }
        sizes = np.diff(tree.offsets)
        pages = build_list_array(
            lengths_to_segment_ids(sizes),
            pa.record_batch(columns).to_struct_array(),
            len(sizes),
        )
        shard = pa.repeat(key[0], len(sizes))
        return pa.table(
            {"shard": shard, "page": np.arange(len(sizes)), "entries": pages}
        )

    valid_df = _filter_valid_vectors(vectors)
    entry_schema = f"""struct<vec_id: long, vector: {valid_df.schema["vector"].dataType.simpleString()},
        radius: double, parent_distance: double, child: long>"""
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    by_shard = valid_df.withColumn("shard", _hash_partition_id(num_shards)).groupBy(
        "shard"
    )
    return by_shard.applyInArrow(
        build_shard_index, f"shard long, page long, entries array<{entry_schema}>"
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return each query's top ``k`` by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries follow the same schema and rules as the input to ``build_index``. ``exclude_self`` omits
    the vector with the query's id. Ties are broken by ascending id. A query with fewer than ``k``
    candidates returns them all, and the result is empty if either input is. Integer scores are
    exact and clamped to the 64-bit range. The index is shuffled once per ``block_rows`` queries.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries)
    entry_schema = index.schema["entries"].dataType.elementType
    is_exact = _is_integral(entry_schema) and _is_integral(queries.schema)
    score_type = pa.int64() if is_exact else pa.float64()
    result_schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def search_shard(pages: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(pages) or not len(query_block):
            return result_schema.empty_table()
        tree = _load_tree(pages)
        columns = _deduplicate_vectors(query_block)
        results = []
        num_batches = math.ceil(len(columns[0]) / QUERIES_PER_TRAVERSAL)
        for ids, matrix in zip(
            *(np.array_split(column, num_batches) for column in columns), strict=True
        ):
            query_idx, neighbours, scores, _ = tree.search(
                matrix, k, ids if exclude_self else None
            )
            results.append(
                pa.table([ids[query_idx], neighbours, scores], schema=result_schema)
            )
        return pa.concat_tables(results)

    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    grouped_index = index.withColumn(
        "block", _explode_partition_ids(num_blocks)
    ).groupBy("shard", "block")
    replicated_queries = queries.withColumns(
        {
            "block": _hash_partition_id(num_blocks),
            "shard": _explode_partition_ids(num_shards),
        }
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        grouped_index.cogroup(replicated_queries.groupBy("shard", "block"))
        .applyInArrow(search_shard, from_arrow_schema(result_schema))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def is_finite(vector: Column | str) -> Column:
    """Return whether an array is non-null and contains only finite numbers."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(
        True
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector_type = "array<long>" if _is_integral(df.schema) else "array<double>"
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast(vector_type))
    return df.where(F.col("vec_id").isNotNull() & is_finite("vector"))


def _is_integral(schema) -> bool:
    return isinstance(schema["vector"].dataType.elementType, IntegralType)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1).cast("long")))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), values.dtype)
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    matrix = _to_matrix(table["vector"].combine_chunks())
    order = np.lexsort((*matrix.T[::-1], ids))
    order = order[is_run_start(ids[order])]
    return ids[order], matrix[order]


def _load_tree(pages: pa.Table) -> MTree:
    pages = pages.sort_by("page")["entries"].combine_chunks()
    ids, vectors, *other_columns = pages.flatten().flatten()
    columns = (column.to_numpy() for column in other_columns)
    return MTree(
        pages.offsets.to_numpy(), ids.to_numpy(), _to_matrix(vectors), *columns
    )
