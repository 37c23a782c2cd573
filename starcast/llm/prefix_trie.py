"""Shared conversation prefixes, stored as a z-fast trie (Belazzougui, Boldi and Vigna, SPIRE 2010).

The trie is a path-compressed table with nodes only where conversations diverge or end. A node's edge covers the depths
in ``(top, depth]``. The node is indexed by its handle: the key of its prefix at the two-fattest of these depths, the
one with the most trailing zero bits. Fat binary search finds a conversation's longest matching prefix, using one join
against the handles per bit of its length.

Conversations are inserted in batches. Each batch splits every edge that a path diverges from and adds one leaf per new
branch, for a conversation chosen by hash. Other conversations on that branch are deferred to the next batch. As with
random pivots in quicksort, the number of batches is logarithmic regardless of the trie's depth.

Depths are relative to the start of a segment (see ``turn_paths``). Each segment ends in a node that roots the next.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.llm.turn_paths import (
    KEY_TYPE,
    empty_path,
    build_path_segments,
    word_count,
)
from starcast.plans.joins import HotKeys, lookup
from starcast.plans.scratch import materialize
from starcast.session import create_local_dataframe

SEGMENT_TURNS = 1_024

_NODE = ("node", "start", "top", "path", "witness")
_MEMBERS = f"conv_id bigint, start bigint, node {KEY_TYPE}, tokens bigint"
_SHAPE = "height int, segment_turns int"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes, backed by DataFrames.

    ``nodes`` holds each node's key, its full ``path`` within its segment, and a representative member as ``witness``.
    ``members`` holds the node and token count of each conversation segment. ``height`` is the maximum segment length.

    Turns are rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role or text is
    treated as empty, and rows with a null ``conv_id`` are dropped. Rows are ordered by ``turn`` (nulls first), then by
    role and text. Duplicate rows count as separate turns. Texts and conversations may have any length.
    """

    nodes: DataFrame
    members: DataFrame
    height: int
    segment_turns: int

    @classmethod
    def empty(cls, spark: SparkSession, segment_turns: int = SEGMENT_TURNS) -> Self:
        root_columns = (
            F.lit(0).cast(KEY_TYPE),
            F.col("id"),
            F.lit(-1),
            empty_path(),
            F.lit(None).cast("bigint"),
        )
        root = spark.range(1, numPartitions=1).select(*root_columns).toDF(*_NODE)
        return cls(root, create_local_dataframe(spark, [], _MEMBERS), 0, segment_turns)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved trie, ready for further inserts."""
        shape, nodes, members = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("shape", "nodes", "members")
        )
        return cls(nodes, members, *shape.first())

    def save(self, path: str) -> None:
        """Write the trie to a new directory. Shape metadata is written last, so a partial write cannot be loaded."""
        self.nodes.write.parquet(f"{path}/nodes")
        self.members.write.parquet(f"{path}/members")
        shape = create_local_dataframe(
            self.nodes.sparkSession, [(self.height, self.segment_turns)], _SHAPE
        )
        shape.write.parquet(f"{path}/shape")

    def insert(
        self,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        tokens: Column | None = None,
    ) -> Self:
        """Return a new trie with the given conversations inserted. Their ids must not already be in the trie.

        Ids found only in ``conv_ids`` become empty conversations. ``tokens`` defaults to each turn's word count.
        """
        segments = build_path_segments(
            turns,
            word_count(F.col("text")) if tokens is None else tokens,
            self.segment_turns,
        )
        segments = materialize(segments.withColumn("node", _key_at(_depth())))
        members = segments.select("conv_id", "start", "node", _tokens_at(_depth()))
        if conv_ids is not None:
            empty_convs = (
                conv_ids.select("conv_id")
                .dropna()
                .distinct()
                .join(segments, "conv_id", "anti")
            )
            members = members.union(
                empty_convs.select("conv_id", F.lit(0), F.lit(0), F.lit(0))
            )

        grouped = segments.groupBy("node", "start")
        deduplicated = grouped.agg(
            F.first("path").alias("path"), F.min("conv_id").alias("witness")
        )
        nodes = self.nodes
        height = self.height
        pending = materialize(deduplicated.withColumn("matched", F.lit(0)))
        search = _FatBinarySearch(pending)
        while max_depth := pending.agg(F.max(_depth())).first()[0]:
            located = search.locate(pending, nodes, min(height, max_depth))
            nodes = materialize(_with_batch(nodes, located))
            height = max(height, max_depth)
            pending = materialize(located.join(nodes, "node", "anti").drop("exit"))
        return replace(
            self, nodes=nodes, members=self.members.union(members), height=height
        )

    def shared_turns(self, turns: DataFrame) -> DataFrame:
        """Return the length of each query conversation's longest prefix match: ``conv_id`` and ``shared_turns``."""
        segments = materialize(
            build_path_segments(turns, F.lit(0), self.segment_turns).withColumn(
                "matched", F.lit(0)
            )
        )
        located = _FatBinarySearch(segments).locate(segments, self.nodes, self.height)
        return located.groupBy("conv_id").agg(F.sum("matched").alias("shared_turns"))

    def endings(self) -> DataFrame:
        """Return each ``conv_id`` with the key of its terminal node as ``prefix``."""
        return self.members.groupBy("conv_id").agg(
            F.max_by("node", "start").alias("prefix")
        )

    def expand(self) -> DataFrame:
        """Return one row per distinct ``prefix``, with the root at ``depth`` 0, or no rows if the trie is empty.

        ``n_convs`` counts the conversations that start with the prefix, ``conv_id`` is their minimum id, and
        ``parent_conv_id`` is that of the prefix one turn shorter. ``n_children`` counts the prefixes one turn longer.
        Over the subtree rooted at the prefix, ``n_leaves`` counts the leaves and ``saved_tokens`` counts the tokens
        saved by processing each prefix's last turn once instead of once per conversation.
        """
        totals = materialize(self._subtree_totals())
        parents = totals.select(
            F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
        )
        edges = lookup(
            totals.withColumn("parent", _key_at(F.col("top"))), parents, "parent"
        )
        step = F.col("step")
        top = F.col("top")
        reuse_count = F.col("n_convs") - 1
        descendant_savings = (
            F.col("tokens") - reuse_count * _tokens_at(_depth()) - _tokens_at(top)
        )
        remaining_edge_tokens = _tokens_at(_depth()) - _tokens_at(step - 1)
        return edges.withColumn(
            "step", F.explode(F.sequence(top + 1, _depth()))
        ).select(
            _key_at(step).alias("prefix"),
            "conv_id",
            (F.col("start") + step).alias("depth"),
            F.when(step == top + 1, F.col("parent_conv_id"))
            .otherwise(F.col("conv_id"))
            .alias("parent_conv_id"),
            "n_convs",
            F.when(step == _depth(), F.col("n_children"))
            .otherwise(1)
            .alias("n_children"),
            "n_leaves",
            (descendant_savings + reuse_count * remaining_edge_tokens).alias(
                "saved_tokens"
            ),
        )

    def _subtree_totals(self) -> DataFrame:
        """Aggregate each node's subtree: member count, leaf count and ``tokens`` (member tokens minus edge tokens).

        Each node's values roll up to its ancestors in the same segment. Later segments contribute via ``witness``.
        """
        top = F.col("top")
        child_counts = self.nodes.groupBy(_key_at(top).alias("node")).agg(
            F.count("*").alias("n_children")
        )
        nodes = materialize(
            self.nodes.join(child_counts, "node", "left").fillna({"n_children": 0})
        )
        node_stats = nodes.select(
            "node",
            "start",
            "witness",
            (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
            (_tokens_at(top) - _tokens_at(_depth())).alias("tokens"),
        )
        member_stats = self.members.selectExpr(
            "*", "conv_id AS witness", "1 AS n_convs", "0 AS n_leaves"
        )
        later_segments = (
            Window.partitionBy("witness")
            .orderBy(F.desc("start"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        cumulative = {
            name: F.col(name)
            + F.coalesce(F.col("n_convs") * F.sum(name).over(later_segments), F.lit(0))
            for name in ("n_leaves", "tokens")
        }
        aggs = [
            F.min("conv_id").alias("conv_id"),
            *[F.sum(name).alias(name) for name in ("n_convs", *cumulative)],
        ]
        contributions = node_stats.unionByName(member_stats, allowMissingColumns=True)
        per_node = contributions.withColumns(cumulative).groupBy("node").agg(*aggs)
        rollup_keys = F.array_append(F.slice("path.key", 1, top + 1), F.col("node"))
        totals = (
            nodes.join(per_node, "node")
            .withColumn("node", F.explode(rollup_keys))
            .groupBy("node", "start")
            .agg(*aggs)
        )
        return nodes.join(totals.filter("n_convs > 0"), ["node", "start"])


def two_fattest(low: Column, high: Column) -> Column:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    trailing_zeros = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function(
        "shiftleft", F.call_function("shiftright", high, trailing_zeros), trailing_zeros
    )


class _FatBinarySearch:
    """Fat binary search for rows with a ``path``. Hot prefix keys are salted to avoid join skew."""

    def __init__(self, rows: DataFrame):
        self._hot = HotKeys(
            rows.select(F.explode(F.slice("path.key", 2, _depth())).alias("key")), "key"
        )
        matched, high, probe, hit = map(F.col, ("matched", "high", "probe", "hit"))
        at_node = F.col("exit").isNull()
        self._fattest = F.when(at_node & (matched < high), two_fattest(matched, high))
        self._next_turn = F.when(at_node & (matched < _depth()), matched + 1)
        # Rows with nothing left to probe get a per-row join key, so they are not all shuffled to one task.
        self._key = F.coalesce(
            _key_at(probe), F.xxhash64(*rows.drop("path").columns).cast(KEY_TYPE)
        )
        match_length = F.size(
            F.filter(
                hit["edge"], lambda key, index: key == _key_at(hit["top"] + index + 1)
            )
        )
        self._outcome = {
            "matched": F.when(hit.isNull(), matched).otherwise(
                hit["top"] + match_length
            ),
            "high": F.when(hit.isNull(), F.least(high, probe - 1)).otherwise(high),
        }
        exits_mid_edge = matched < hit["top"] + F.size(hit["edge"])
        self._exit = F.when(
            hit.isNotNull() & exits_mid_edge, hit.dropFields("edge")
        ).otherwise(F.col("exit"))

    def locate(self, rows: DataFrame, nodes: DataFrame, height: int) -> DataFrame:
        """Advance ``matched`` from the depth of a node on the path to the depth of the path's longest prefix match.

        If the match ends mid-edge, ``exit`` holds the child ``node`` and its ``top``. No match exceeds ``height``.
        """
        top = F.col("top")
        columns = [*rows.columns, "exit"]
        rows = rows.withColumn(
            "exit", F.lit(None).cast(f"struct<node: {KEY_TYPE}, top: int>")
        )
        if not height:
            return rows
        # A path that diverges before an edge's handle stops at the parent, so also index each edge by its first turn.
        lookup_keys = F.array_distinct(
            F.array(_key_at(two_fattest(top, _depth())), _key_at(top + 1))
        )
        hit = F.struct(
            "node", "top", F.slice("path.key", top + 2, _depth()).alias("edge")
        )
        handles = nodes.filter(top >= 0).select(
            F.explode(lookup_keys).alias("key"), hit.alias("hit")
        )
        rows = rows.withColumn("high", F.least(_depth(), F.lit(height)))
        for probe in [*[self._fattest] * height.bit_length(), self._next_turn]:
            joined = self._hot.lookup(
                rows.withColumn("probe", probe).withColumn("key", self._key),
                handles,
                "key",
            )
            rows = (
                joined.withColumns(self._outcome)
                .withColumn("exit", self._exit)
                .select(*columns, "high")
            )
        return materialize(rows.drop("high"))


def _with_batch(nodes: DataFrame, located: DataFrame) -> DataFrame:
    """Return ``nodes`` with edges split wherever a path exits mid-edge, and one leaf added per new branch."""
    matched = F.col("matched")
    split_nodes = located.filter(F.col("exit").isNotNull()).withColumns(
        {
            "node": _key_at(matched),
            "top": F.col("exit.top"),
            "path": F.slice("path", 1, matched + 1),
        }
    )
    leaves = located.filter(matched < _depth()).withColumn("top", matched)
    candidates = split_nodes.select(
        "node", F.struct(*_NODE, F.col("exit.node").alias("edge"))
    ).union(
        leaves.select(
            _key_at(matched + 1), F.struct(*_NODE, F.col("node").alias("edge"))
        )
    )
    selected_candidate = F.min_by(
        "offer", F.xxhash64("offer.node", "offer.witness")
    ).alias("offer")
    new_nodes = (
        candidates.toDF("place", "offer")
        .groupBy("place")
        .agg(selected_candidate)
        .select("offer.*")
    )
    parent_depth = F.lag(_depth()).over(Window.partitionBy("edge").orderBy(_depth()))
    all_nodes = nodes.withColumn("edge", F.col("node")).union(new_nodes)
    return all_nodes.withColumn("top", F.coalesce(parent_depth, "top")).drop("edge")


def _depth() -> Column:
    return F.size("path") - 1


def _key_at(depth: Column) -> Column:
    return F.get("path", depth)["key"]


def _tokens_at(depth: Column) -> Column:
    return F.coalesce(F.get("path", depth)["tokens"], F.lit(0))
