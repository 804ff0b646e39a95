"""Test connected components, PageRank, fuzzy matching and itemsets against brute-force Python."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tests.support import create_df, collect_sorted_rows
from tillroll.operators.components import connected_components, group_by_shared_tokens
from tillroll.operators.itemsets import (
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from tillroll.operators.near_duplicates import find_pairs_within_one_edit
from tillroll.operators.pagerank import bipartite_pagerank


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(4).sample(range(-500, 500), 200)
    edges = [*zip(nodes, nodes[1:]), (900, 900), (902, 901), (901, 902)]
    roots_df = connected_components(create_df(spark, "one bigint, other bigint", edges))
    expected = {node: min(nodes) for node in nodes if node != min(nodes)} | {902: 901}
    assert dict(roots_df.collect()) == expected


def test_token_grouping_handles_skewed_token_and_ignores_nulls(spark, as_if_large):
    node_tokens = [
        *((node, "shared") for node in range(1, 300)),
        (299, "bridge"),
        (0, "bridge"),
    ]
    node_tokens += [(500, None), (501, None), (502, "own")]
    roots_df = group_by_shared_tokens(
        create_df(spark, "node bigint, token string", node_tokens)
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 300), 0)


def test_pagerank_with_hub_node(spark, as_if_large):
    rng = random.Random(5)
    edges = [
        (rng.choice([0, rng.randrange(12)]), rng.randrange(40)) for _ in range(120)
    ]
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[True, left].add((False, right))
        neighbours[False, right].add((True, left))
    uniform_score = 1 / len(neighbours)
    scores = dict.fromkeys(neighbours, uniform_score)
    for _ in range(6):
        scores = {
            node: 0.15 * uniform_score
            + 0.85 * sum(scores[src] / len(neighbours[src]) for src in adjacent)
            for node, adjacent in neighbours.items()
        }

    ranked_nodes = bipartite_pagerank(
        create_df(spark, "a bigint, b bigint", edges), 6
    ).collect()
    assert {
        (row.is_left, row.node): row.score for row in ranked_nodes
    } == pytest.approx(scores)
    assert all(
        row.degree == len(neighbours[row.is_left, row.node]) for row in ranked_nodes
    )


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    if left[0] == right[0]:
        return edit_distance(left[1:], right[1:])
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return 1 + min(edit_distance(*pair) for pair in suffix_pairs)


def test_all_pairs_within_one_edit_are_found_once(spark, as_if_large):
    rng = random.Random(6)
    rows = [
        (row_id, rng.choice("xy"), "".join(rng.choices("ab😀", k=rng.randint(1, 4))))
        for row_id in range(90)
    ]
    expected = [
        (left[0], right[0], distance)
        for left, right in combinations(rows, 2)
        if left[1] == right[1] and (distance := edit_distance(left[2], right[2])) <= 1
    ]
    pairs_df = find_pairs_within_one_edit(
        create_df(spark, "id bigint, city string, text string", rows), ["city"]
    )
    assert (
        collect_sorted_rows(
            pairs_df.selectExpr("id", "other.id AS other", "edit_distance")
        )
        == expected
    )


@pytest.fixture(params=[0, 3, 14], ids="{} wide baskets".format)
def baskets(request) -> list[list[int]]:
    """Generate random narrow and wide baskets.

    With lowered thresholds, five or more items make a basket wide, and only the widest are masked.
    """
    rng = random.Random(7)
    narrow_baskets = [rng.sample(range(-3, 9), rng.randint(1, 4)) for _ in range(90)]
    wide_baskets = [
        rng.sample(range(-3, 17), rng.randint(5, 11)) for _ in range(request.param)
    ]
    return [sorted(basket) for basket in narrow_baskets + wide_baskets]


def create_basket_items_df(spark, baskets: list[list[int]]):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, "basket int, item bigint", rows)


def test_top_cooccurring_items_match_brute_force(spark, as_if_large, baskets):
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected_by_item = defaultdict(list)
    for (item, other_item), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if count >= 2 and len(expected_by_item[item]) < 3:
            expected_by_item[item].append(
                (item, len(expected_by_item[item]) + 1, other_item, count)
            )
    actual_df = find_top_cooccurring_items(
        create_basket_items_df(spark, baskets), 3, 2
    ).drop("confidence", "lift")
    assert collect_sorted_rows(actual_df) == sorted(
        row for rows in expected_by_item.values() for row in rows
    )


def test_frequent_itemsets_match_brute_force(spark, as_if_large, baskets):
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    expected = sorted(
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 4
    )
    assert (
        collect_sorted_rows(
            find_frequent_itemsets(create_basket_items_df(spark, baskets), 4)
        )
        == expected
    )
