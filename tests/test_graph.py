import random

import pytest
from starcast.queries import graph
from starcast.session import create_local_dataframe
from tests.samples import RATING_SCHEMA, with_row_numbers
from tests.support import to_pandas, run_sql


def make_ratings(spark, edges):
    return create_local_dataframe(
        spark,
        with_row_numbers((user, business, 3.0) for user, business in edges),
        RATING_SCHEMA,
    )


def modularity(members, ratings):
    edges = to_pandas(ratings).drop_duplicates(["user_id", "business_id"])
    labels = {
        side: group.set_index("entity_id").community_id
        for side, group in members.groupby("entity_type")
    }
    internal_edge_fraction = (
        edges.user_id.map(labels["user"]) == edges.business_id.map(labels["business"])
    ).mean()
    assert members.edge_count.sum() == 2 * len(edges)
    return (
        internal_edge_fraction
        - (
            (members.groupby("community_id").edge_count.sum() / (2 * len(edges))) ** 2
        ).sum()
    )


@pytest.mark.parametrize(
    ("tables", "least_modularity"), [("data", 0.25), ("awkward", 0.0)]
)
def test_communities_use_min_business_id_and_stay_within_one_component(
    spark, request, tables, least_modularity
):
    inputs = request.getfixturevalue(tables)
    members = to_pandas(graph.rating_graph_communities(spark, inputs.folder))
    components = run_sql(graph.RATING_GRAPH_COMPONENTS_SQL, inputs.folder).to_pandas()
    joined = members.merge(components, validate="1:1")
    assert (
        len(joined) == len(components)
        and joined.groupby("community_id").component_id.nunique().max() == 1
    )
    min_ids = (
        members[members.entity_type == "business"]
        .groupby("community_id")
        .entity_id.min()
    )
    assert (
        set(min_ids.index) == set(members.community_id)
        and (min_ids == min_ids.index).all()
    )
    assert modularity(members, inputs.ratings) >= least_modularity
