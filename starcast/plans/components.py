"""Connected components for graphs of any size and topology, using iterative contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import explode_rows
from starcast.plans.joins import lookup, lookup_each
from starcast.plans.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` of the edges ``a``-``b`` to a ``root`` shared by its component.

    Each iteration maps every node to the minimum of itself and its neighbours under a new random ordering. This
    shrinks any graph by a constant factor on average, so even long chains need only a logarithmic number of
    iterations (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    for seed in count():
        canonical_edges = edges.filter("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.distinct())
        if edges.isEmpty():
            break
        a, b = F.col("a"), F.col("b")
        min_node = F.when(
            F.xxhash64(F.lit(seed), a) < F.xxhash64(F.lit(seed), b), a
        ).otherwise(b)
        candidates = edges.select(
            explode_rows({"node": a, "root": min_node}, {"node": b, "root": min_node})
        )
        mapping = materialize(
            candidates.groupBy("node").agg(
                F.min_by("root", F.xxhash64(F.lit(seed), "root")).alias("root")
            )
        )
        mappings.append(mapping)
        edges = lookup_each(
            edges, a=mapping.toDF("a", "new_a"), b=mapping.toDF("b", "new_b")
        )
        edges = edges.selectExpr("new_a AS a", "new_b AS b")

    # A fully contracted component drops out; later iterations never use its nodes, so its root stays distinct.
    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = relabel(mapping, "root", roots).select("node", "root")
    return roots


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component root, leaving isolated nodes unchanged."""
    joined = lookup(df, roots.toDF(column, "_new"), column)
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
