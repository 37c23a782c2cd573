"""A materialized sparse rating matrix with numeric keys, for algorithms that scan the ratings repeatedly."""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.collaborative import mean_rating
from starcast.operators.ratings import OPPOSITE_SIDE, PAIR, pair_totals
from starcast.plans.joins import (
    SALT,
    HotKeys,
    fits_broadcast,
    lookup,
    lookup_each,
    with_group_aggregates,
)
from starcast.plans.scratch import materialize, materialize_all
from starcast.session import shuffle_partitions

_ITERATIONS_PER_CUT = 2


@dataclass(frozen=True)
class RatingMatrix:
    """``cells`` has one row per rated pair; ``users`` and ``businesses`` map ids to keys and hold their totals.

    The surrogate keys ``user`` and ``business`` are the ``seq`` of the entity's last rating. They are unique without
    hashing or numbering, and much cheaper to shuffle and compare than ids. An entity's degree is its cell count.
    """

    cells: DataFrame
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def build(cls, ratings: DataFrame) -> Self:
        """Build the matrix with one shuffle by user and one by business, each replacing that id with its key."""
        by_user = materialize(
            with_group_aggregates(
                ratings, "user_id", _entity_aggregates("user"), pair_totals
            )
        )
        by_business = materialize(
            with_group_aggregates(
                by_user.drop("user_id"), "business_id", _entity_aggregates("business")
            )
        )
        users, businesses = materialize_all(
            _distinct_entities(by_user, "user"),
            _distinct_entities(by_business, "business"),
        )
        cells = by_business.select(
            "user",
            "business",
            "seq",
            "stars",
            "rating_count",
            "rating_sum",
            "rating_variance",
            "user_degree",
            "business_degree",
            *[
                F.col(f"{side}_count").alias(f"{side}_ratings")
                for side in OPPOSITE_SIDE
            ],
            mean_rating("user").alias("user_mean"),
            mean_rating("business").alias("business_mean"),
        )
        return cls(cells, users, businesses)

    @cached_property
    def mean(self) -> float:
        """The global mean rating, or 0 if there are no ratings."""
        return (
            self.businesses.agg(
                F.sum("business_sum") / F.sum("business_count")
            ).first()[0]
            or 0.0
        )

    def nodes(self, side: str) -> DataFrame:
        return self.users if side == "user" else self.businesses

    def keys(self, side: str) -> DataFrame:
        return self.nodes(side).select(f"{side}_id", side)

    def with_ids(self, values: DataFrame, side: str) -> DataFrame:
        """Join the entity id and totals to a table with one row per ``side`` key."""
        return lookup(self.nodes(side), values, side, "inner")

    def repeats(self, ratings: DataFrame) -> DataFrame:
        """Expand cells with multiple ratings to one row per rating, with its ``seq`` and ``stars``.

        ``ratings`` must be the matrix's source. The join uses a hash of both ids to reduce shuffle size. It cannot
        miss a match, so getting the expected row count rules out collisions. Otherwise it falls back to the ids.
        """
        cells = self.cells.filter("rating_count > 1").drop("seq", "stars")
        cells_with_ids = materialize(
            lookup_each(cells, **{side: self.keys(side) for side in OPPOSITE_SIDE})
        )
        hashed_ratings, hashed_cells = (
            df.withColumn("pair_hash", pair_hash()).drop(*PAIR)
            for df in (ratings, cells_with_ids)
        )
        matches = materialize(
            lookup(
                hashed_ratings.select("pair_hash", "seq", "stars"),
                hashed_cells,
                "pair_hash",
                "inner",
            )
        )
        if matches.count() == (
            cells_with_ids.agg(F.sum("rating_count")).first()[0] or 0
        ):
            return matches.drop("pair_hash")
        return lookup(
            ratings.select(*PAIR, "seq", "stars"), cells_with_ids, PAIR, "inner"
        ).drop(*PAIR)

    def as_entities(self, **values: DataFrame) -> DataFrame:
        """Union ``user`` and ``business`` values, keyed by ``entity_type`` and ``entity_id``, with their counts."""
        user_rows, business_rows = (
            self.with_ids(values[side], side).select(
                F.lit(side).alias("entity_type"),
                F.col(f"{side}_id").alias("entity_id"),
                F.col(f"{side}_count").alias("rating_count"),
                F.col(f"{side}_degree").alias("edge_count"),
                *values[side].drop(side).columns,
            )
            for side in OPPOSITE_SIDE
        )
        return user_rows.unionByName(business_rows)


class RatingGraph(ExitStack):
    """Bipartite graph for message passing between users and businesses, with the matrix cells as edges.

    If the values are too large to broadcast, the edges are salted, partitioned and cached once per side, so later
    steps shuffle only the values. Exiting the ``with`` block unpersists the cache, so materialize results inside it.
    """

    def __init__(self, cells: DataFrame, *columns: str):
        super().__init__()
        self.cells = cells.select(*OPPOSITE_SIDE, *columns)
        self._hot = HotKeys(cells, *OPPOSITE_SIDE)
        self._placed: dict[str, DataFrame] = {}

    def carry(self, values: DataFrame, source_side: str) -> DataFrame:
        """Join each edge to the values of its ``source_side`` node."""
        if fits_broadcast(values):
            return self.cells.join(F.broadcast(values), source_side)
        join_keys = [source_side, SALT]
        if source_side not in self._placed:
            salted_edges = self._hot.salt(self.cells, source_side).repartition(
                shuffle_partitions(values.sparkSession), *join_keys
            )
            self._placed[source_side] = salted_edges.sortWithinPartitions(
                *join_keys
            ).persist()
            self.callback(self._placed[source_side].unpersist)
        return (
            self._placed[source_side]
            .join(self._hot.copy_per_salt(values, source_side), join_keys)
            .drop(SALT)
        )


def checkpoint_periodically(values: DataFrame, remaining_iterations: int) -> DataFrame:
    """Materialize an iterative algorithm's values every few iterations and after the last one."""
    return (
        materialize(values)
        if remaining_iterations % _ITERATIONS_PER_CUT == 0
        else values
    )


def pair_hash() -> Column:
    return F.xxhash64(*PAIR)


def _entity_aggregates(side: str) -> dict[str, Column]:
    return {
        side: F.max("seq"),
        f"{side}_degree": F.count("*"),
        f"{side}_count": F.sum("rating_count"),
        f"{side}_sum": F.sum("rating_sum"),
    }


def _distinct_entities(cells: DataFrame, side: str) -> DataFrame:
    return cells.select(f"{side}_id", *_entity_aggregates(side)).distinct()
