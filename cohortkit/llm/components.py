"""Distributed connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

Each iteration rewires edges towards smaller node IDs, preserving connectivity without increasing the edge count. The
algorithm converges when every component is a star rooted at its smallest node. The number of iterations grows only
logarithmically with component size.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from cohortkit.functions.columns import explode_records
from cohortkit.llm.tasks import store_step


def find_connected_components(
    df: DataFrame, src_col: str = "a", dst_col: str = "b"
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Input edges are undirected and may include duplicates and self-loops. Node IDs must not be null.
    """
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "root"
    )
    edges_df = store_step(
        df.select(*endpoints).where(col("node") != col("root")).distinct()
    )
    node = col("node")
    root = col("root")
    smallest = col("smallest")
    for is_large_star in cycle([True, False]):
        adjacency_df = edges_df.select(
            explode_records(
                [{"centre": node, "smaller": root}, {"centre": root, "smaller": None}]
            )
        )
        stats_df = adjacency_df.groupBy("centre").agg(
            F.min("smaller").alias("smallest"), count("*").alias("degree")
        )
        # Materialize so the joins below read a plain table, letting Spark split skewed high-degree nodes across tasks.
        centres_df = store_step(stats_df.where(smallest.isNotNull()))
        if centres_df.where(col("degree") > 1).isEmpty():
            return edges_df
        if is_large_star:
            rewired_df = edges_df.join(
                centres_df, root == col("centre"), "left"
            ).select(node, coalesce(smallest, root))
        else:
            joined_df = edges_df.join(centres_df, node == col("centre"))
            rewired_df = joined_df.select(
                when(root == smallest, node).otherwise(root), smallest
            )
        edges_df = store_step(rewired_df.toDF("node", "root").distinct())
