import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from linewatch.operators.components import connected_components
from linewatch.operators.overlap import find_overlap_edges, find_overlapping_pairs
from tests.comparison import assert_rows, collect_sorted_rows
from tests.samples import make_dataframe

LINK_SCHEMA = "a bigint, b bigint"
MEMBERSHIP_SCHEMA = "owner bigint, item bigint"


def find_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        to_merge = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - to_merge | {frozenset(edge).union(*to_merge)}
    return {component for component in components if len(component) > 1}


def make_random_memberships(seed: int) -> list[tuple[int, int]]:
    """Generate sparse memberships, skewed by a hot item and an owner with many items."""
    rng = random.Random(seed)
    rows = {(rng.randrange(60), rng.randrange(70)) for _ in range(110)}
    rows |= {(owner, 100) for owner in range(0, 60, 2)} | {
        (owner, 101) for owner in range(8)
    }
    return sorted(rows | {(99, item) for item in range(25)})


def compute_reference_pairs(memberships) -> list[tuple[int, int, int]]:
    items = {}
    for owner, item in memberships:
        items.setdefault(owner, set()).add(item)
    overlaps = [
        (a, b, len(items[a] & items[b])) for a, b in combinations(sorted(items), 2)
    ]
    return [pair for pair in overlaps if pair[2] >= 2]


def test_connected_components_handles_long_chain_star_and_loops(spark):
    chain = list(range(200))
    random.Random(3).shuffle(chain)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(501, 560)),
        (900, 900),
        (501, 500),
    ]
    node_labels = collect_sorted_rows(
        connected_components(make_dataframe(spark, LINK_SCHEMA, edges))
    )
    assert len(node_labels) == 260
    assert len({component for _, component in node_labels}) == 2
    assert find_components(node_labels) == find_components(edges)


@pytest.mark.parametrize("seed", [1, 2])
def test_overlaps_match_brute_force_reference(spark, seed):
    rows = make_random_memberships(seed)
    memberships_df = make_dataframe(spark, MEMBERSHIP_SCHEMA, rows)
    expected = compute_reference_pairs(rows)
    assert_rows(find_overlapping_pairs(memberships_df), expected)
    assert find_components(
        collect_sorted_rows(find_overlap_edges(memberships_df))
    ) == find_components(p[:2] for p in expected)


def test_item_shared_by_all_owners_does_not_cause_pair_explosion(spark):
    owners_df = spark.range(100_000).toDF("owner")
    items = array(lit(-1), floor(col("owner") / 2))
    assert (
        find_overlapping_pairs(owners_df.withColumn("item", explode(items))).count()
        == 50_000
    )


def test_edge_count_is_linear_for_owners_sharing_hot_items(spark):
    memberships_df = (
        spark.range(50_000).toDF("owner").withColumn("item", explode(lit([1, 2])))
    )
    assert find_overlap_edges(memberships_df).count() == 49_999
