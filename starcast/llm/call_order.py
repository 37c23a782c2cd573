"""Topological ordering of calls that depend on each other's results.

References on a cycle cannot be satisfied and are excluded. In the remaining graph, a call's ``anchor`` is the latest
logged call among itself and its transitive dependencies, and its ``depth`` is the longest path from that anchor.
Sorting by both puts every call after its dependencies without moving calls that already follow them.

Conversations already logged in dependency order are skipped. Most others are sorted within a single row, using only
log positions. Those with too many references for one row use a distributed algorithm that gives the same result.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.expressions import let
from starcast.plans.joins import lookup, lookup_each
from starcast.plans.ranking import number_rows
from starcast.plans.scratch import materialize

MAX_REFERENCES_PER_ROW = 512


def order_calls(
    references: DataFrame, max_references_per_row: int = MAX_REFERENCES_PER_ROW
) -> DataFrame:
    """Return ``conversation``, ``place``, ``anchor``, ``depth`` and ``is_cyclic`` for reordered or cyclic calls.

    ``references`` is a materialized table of ``conversation``, a call's log position (``place``), the position of a
    call it depends on (``needed``), and any number that uniquely identifies the row.
    """
    stats = references.groupBy("conversation").agg(
        F.count("*").alias("size"), _has_forward_reference()
    )
    out_of_order = materialize(stats.filter("misplaced").select("conversation", "size"))
    sized_refs = lookup(references, out_of_order, "conversation", "inner")
    is_large = F.col("size") > max_references_per_row
    ordered_calls = _order_calls_in_row(sized_refs.filter(~is_large))
    if not out_of_order.filter(is_large).isEmpty():
        ordered_calls = ordered_calls.unionByName(
            _order_calls_distributed(sized_refs.filter(is_large))
        )
    return materialize(ordered_calls.filter("depth > 0 OR is_cyclic"))


def _order_calls_in_row(references: DataFrame) -> DataFrame:
    """Order each conversation's calls within a single row.

    Calls are indexed from 0 in log order. Warshall's algorithm computes the transitive closure of their dependencies.
    """
    pairs, positions = F.col("pairs"), F.col("places")
    calls = F.sequence(F.lit(0), F.size(positions) - 1)

    def get_direct_deps(position: Column) -> Column:
        dep_positions = F.filter(pairs, lambda pair: pair["place"] == position)[
            "needed"
        ]
        return F.transform(
            dep_positions, lambda dep: F.array_position(positions, dep).cast("int") - 1
        )

    def extend_closure(closure: Column, call: Column) -> Column:
        return F.transform(
            closure,
            lambda deps: F.when(
                F.array_contains(deps, call), F.array_union(deps, closure[call])
            ).otherwise(deps),
        )

    def rank_calls(direct_deps: Column, closure: Column) -> Column:
        def update_rank(ranks: Column, call: Column) -> Column:
            acyclic_deps = F.filter(
                direct_deps[call], lambda dep: ~F.array_contains(closure[dep], call)
            )
            candidate_rank = F.array_max(
                F.transform(acyclic_deps, lambda dep: _add_rank_depth(ranks[dep], 1))
            )
            return F.transform(
                ranks,
                lambda rank, i: F.when(
                    i == call, F.greatest(rank, candidate_rank)
                ).otherwise(rank),
            )

        def build_row(rank: Column, call: Column) -> Column:
            return F.struct(
                positions[call],
                positions[rank["anchor"]],
                rank["depth"],
                F.array_contains(closure[call], call),
            )

        # Counting itself, a call reaches more calls than any dependency outside its cycles, so dependencies sort first.
        sort_keys = F.transform(
            closure,
            lambda deps, call: _build_rank(F.size(F.array_remove(deps, call)), call),
        )
        initial_ranks = F.transform(calls, lambda call: _build_rank(call, F.lit(0)))
        return F.transform(
            F.aggregate(
                F.sort_array(sort_keys)["depth"].cast("array<int>"),
                initial_ranks,
                update_rank,
            ),
            build_row,
        )

    grouped_refs = references.groupBy("conversation").agg(
        F.collect_list(F.struct("place", "needed")).alias("pairs")
    )
    graphs = grouped_refs.withColumn(
        "places", F.sort_array(F.array_union("pairs.place", "pairs.needed"))
    )
    rows = let(
        F.transform(positions, get_direct_deps),
        lambda deps: let(
            F.aggregate(calls, deps, extend_closure),
            lambda closure: rank_calls(deps, closure),
        ),
    )
    return graphs.select("conversation", F.inline(rows)).toDF(
        "conversation", "place", "anchor", "depth", "is_cyclic"
    )


def _order_calls_distributed(references: DataFrame) -> DataFrame:
    vertices = references.select(
        "conversation", F.explode(F.array("place", "needed")).alias("place")
    ).distinct()
    calls = materialize(number_rows(vertices, ["conversation", "place"], "call"))
    for endpoint in ("place", "needed"):
        references = lookup(
            references,
            calls.toDF("conversation", endpoint, f"{endpoint}_number"),
            ["conversation", endpoint],
        )
    edges = materialize(
        references.selectExpr("place_number AS place", "needed_number AS needed")
    )
    cycle_edges = _find_cycle_edges(edges)
    ranks = _propagate_max_rank(
        materialize(edges.subtract(cycle_edges)), step=1
    ).select("call", "rank.*")
    anchors = lookup(
        ranks, calls.selectExpr("call AS anchor", "place AS anchor_place"), "anchor"
    )
    cyclic_calls = cycle_edges.selectExpr(
        "place AS call", "true AS is_cyclic"
    ).distinct()
    joined = (
        calls.join(anchors, "call", "left")
        .join(cyclic_calls, "call", "left")
        .fillna({"depth": 0, "is_cyclic": False})
    )
    return joined.selectExpr(
        "conversation",
        "place",
        "coalesce(anchor_place, place) AS anchor",
        "depth",
        "is_cyclic",
    )


def _find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the edges between numbered calls that lie on a cycle.

    Each call is labelled with its latest upstream and latest downstream call. Calls on a cycle share both labels, and
    if the two labels are the same call, they belong to its strongly connected component. Other groups that share both
    labels are checked again if they contain a forward reference.
    """
    cycle_edge_dfs = [edges.limit(0)]
    call = F.col("call")
    anchor = F.col("rank.anchor")
    while not edges.isEmpty():
        # Negative IDs represent the same calls in the reversed graph.
        bidirectional_ranks = _propagate_max_rank(
            edges.union(edges.selectExpr("-needed", "-place")), step=0
        )
        max_anchors = F.array(
            F.max(F.when(call > 0, anchor)), F.max(F.when(call < 0, anchor))
        )
        labels = bidirectional_ranks.groupBy(F.abs(call)).agg(max_anchors)
        labelled_edges = lookup_each(
            edges,
            place=labels.toDF("place", "last"),
            needed=labels.toDF("needed", "needed_last"),
        )
        candidate_edges = materialize(
            labelled_edges.filter("last = needed_last").select(
                "place", "needed", "last"
            )
        )
        cycle_edge_dfs.append(candidate_edges.filter("last[0] = last[1]").drop("last"))
        unresolved = (
            candidate_edges.filter("last[0] <> last[1]")
            .groupBy("last")
            .agg(_has_forward_reference())
            .filter("misplaced")
        )
        edges = materialize(
            lookup(candidate_edges, unresolved, "last", "left_semi").select(
                "place", "needed"
            )
        )
    return reduce(DataFrame.unionByName, cycle_edge_dfs)


def _propagate_max_rank(edges: DataFrame, step: int) -> DataFrame:
    """Compute the ``rank`` of each numbered ``call``. Each edge adds ``step`` to the depth; it must be 0 for cyclic graphs.

    Every call points to its highest-ranked dependency. Ranks propagate by pointer jumping, which doubles the distance
    covered in each iteration, so a chain takes O(log n) iterations. This repeats until no edge increases a rank.
    """
    calls = edges.select(F.explode(F.array("place", "needed")).alias("call")).distinct()
    ranks = materialize(
        calls.select("call", _build_rank(F.abs("call"), F.lit(0)).alias("rank"))
    )
    while True:
        dep_ranks = lookup(edges, ranks.toDF("needed", "offer"), "needed").groupBy(
            F.col("place").alias("call")
        )
        state = materialize(
            ranks.join(
                dep_ranks.agg(F.max_by("needed", "offer").alias("target")),
                "call",
                "left",
            )
        )
        for iteration in count():
            targets = state.selectExpr(
                "call AS target", "rank AS offer", "target AS beyond"
            )
            candidate_rank = _add_rank_depth(F.col("offer"), step << iteration)
            updated_calls = lookup(
                state.filter("target IS NOT NULL"), targets, "target"
            ).select(
                "call",
                F.greatest("rank", candidate_rank),
                "beyond",
                candidate_rank > F.col("rank"),
            )
            inactive_calls = state.filter("target IS NULL").selectExpr(
                "call", "rank", "target", "false AS raised"
            )
            state = materialize(inactive_calls.union(updated_calls))
            if state.filter("raised").isEmpty():
                break
        ranks = state.select("call", "rank")
        if not iteration:
            return ranks


def _has_forward_reference() -> Column:
    return F.bool_or(F.col("needed") >= F.col("place")).alias("misplaced")


def _build_rank(anchor: Column, depth: Column) -> Column:
    return F.struct(anchor.alias("anchor"), depth.cast("bigint").alias("depth"))


def _add_rank_depth(rank: Column, distance: int) -> Column:
    return _build_rank(rank["anchor"], rank["depth"] + distance)
