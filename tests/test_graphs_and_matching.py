"""Test graph operators against sequential references, whether or not an article's edges fit in one task."""

import random
from collections import defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterclick.operators import graph_steps
from afterclick.operators.graph_steps import place_waiting_posts
from afterclick.operators.graphs import EDGES_PER_TASK, conflict_groups
from afterclick.operators.matching import greedy_one_to_one, optimal_one_to_one
from afterclick.operators.readers import cluster_readers
from afterclick.plans import attribution, common_sql
from afterclick.sources.tables import create_local_table
from tests.comparing import assert_same_rows, run_sql

LINK_SCHEMA = "page_url string, post_id long, rn long, t_intent_time long, match_score double, post_time long"
LINKS_SQL = f"""
WITH {common_sql.LABELLED_PAIRS_CTE} SELECT synth_page_url, post_id, rn, d, cost, t_unix_tstamp FROM pairs WHERE cost_links
"""


def tangle():
    """Build links from each post to a few nearby shares, with many tied scores, plus a separate small article."""
    rng = random.Random(3)
    links = [
        ("busy", post, rn, rng.randint(1, 2), rng.choice([3.0, 3.01, 4.0, 4.64]), post)
        for post in range(40)
        for rn in rng.sample(range(post * 3 // 4, post * 3 // 4 + 5), 3)
    ]
    return [
        *links,
        ("quiet", -1, -1, 5, 3.0, 0),
        ("quiet", -1, -2, 5, 5.0, 0),
        ("quiet", -2, -2, 5, 3.0, 0),
    ]


def chain():
    """Build a path graph whose optimal matching needs one long augmenting path.

    Each post scores highest with the next share, but the last post has only one candidate,
    so every other post must be reassigned to its second choice.
    """
    links = [
        ("busy", post, post + step, 5, 4.0 + step / 100, post)
        for post in range(45)
        for step in (0, 1)
    ]
    return [*links, ("busy", 45, 45, 5, 5.0, 45)]


def copies():
    """Build a complete bipartite graph with tied scores, plus one post whose links exceed the small task limit."""
    links = [("busy", post, rn, 5, 3.0, 0) for post in range(8) for rn in range(7)]
    return links + [("busy", 8, rn, 5, 5.0 if rn < 7 else 3.0, 1) for rn in range(50)]


# Give each graph its own article URLs and id range so that the graphs stay disjoint.
LINKS = [
    (f"{url} {build_graph.__name__}", post_id + offset, rn + offset, *rest)
    for build_graph, offset in ((tangle, 0), (chain, 1_000), (copies, 2**60))
    for url, post_id, rn, *rest in build_graph()
]
TASK_SIZES = [EDGES_PER_TASK, 40]


def greedy_matching(links):
    matched_shares = set()
    matched_posts = set()
    matching = []
    for link in sorted(
        links, key=lambda link: (-round(100 * link[4]), link[3], link[2], link[1])
    ):
        if link[2] not in matched_shares and link[1] not in matched_posts:
            matched_shares.add(link[2])
            matched_posts.add(link[1])
            matching.append(link[:5])
    return matching


def has_negative_cycle(links, matching):
    """Check the residual graph for a negative cycle (Bellman-Ford), which means the total score can be improved."""
    matched_nodes = {("post", post) for post, _ in matching} | {
        ("share", rn) for _, rn in matching
    }
    arcs = []
    for _, post_id, rn, _, score, _ in links:
        post, share, score_cents = ("post", post_id), ("share", rn), round(100 * score)
        arcs.append(
            (share, post, score_cents)
            if (post_id, rn) in matching
            else (post, share, -score_cents)
        )
        arcs.append(
            (post, "outside", 0) if post in matched_nodes else ("outside", post, 0)
        )
        arcs.append(
            ("outside", share, 0) if share in matched_nodes else (share, "outside", 0)
        )
    distance = dict.fromkeys((node for arc in arcs for node in arc[:2]), 0)
    for _ in range(len(distance) + 1):
        previous_distance = dict(distance)
        for src, dst, cost in arcs:
            distance[dst] = min(distance[dst], distance[src] + cost)
        if distance == previous_distance:
            return False
    return True


def brute_force_best_total(scores_by_post, matched_shares=frozenset()):
    if not scores_by_post:
        return 0
    first, *rest = scores_by_post
    totals = (
        score + brute_force_best_total(rest, matched_shares | {rn})
        for rn, score in first.items()
        if rn not in matched_shares
    )
    return max([brute_force_best_total(rest, matched_shares), *totals])


def connected_components(edges):
    """Map each edge to the set of edges in its connected component."""
    component_by_node = defaultdict(set)
    for edge in edges:
        merged = (
            {edge}
            | component_by_node["left", edge[0]]
            | component_by_node["right", edge[1]]
        )
        for left, right in merged:
            component_by_node["left", left] = component_by_node["right", right] = merged
    return {edge: component_by_node["left", edge[0]] for edge in edges}


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(
            st.integers(-2, 3), st.sampled_from([1, 300, 301, 500]), min_size=1
        ),
        max_size=6,
    )
)
def test_single_task_solver_matches_brute_force_on_small_graphs(scores_by_post):
    rows = [
        (post, rn, score_cents)
        for post, scores in enumerate(scores_by_post)
        for rn, score_cents in scores.items()
    ]
    links = pd.DataFrame(rows, columns=["post_id", "rn", "score_cents"])
    matching = place_waiting_posts(
        links.assign(post_time=0, price=0, held=False, taken=False, waiting=True)
    )
    assert matching.rn.is_unique and matching.post_id.is_unique
    assert matching.score_cents.sum() == brute_force_best_total(scores_by_post)


@pytest.mark.parametrize("edges_per_task", TASK_SIZES)
def test_optimal_matching_has_maximum_total_score(spark, edges_per_task):
    rows = optimal_one_to_one(
        create_local_table(spark, LINKS, LINK_SCHEMA), edges_per_task
    ).collect()
    assert {tuple(row) for row in rows} <= {link[:5] for link in LINKS}
    assert (
        len({row.rn for row in rows}) == len({row.post_id for row in rows}) == len(rows)
    )
    assert not has_negative_cycle(LINKS, {(row.post_id, row.rn) for row in rows})
    assert has_negative_cycle(LINKS, {(row.post_id, row.rn) for row in rows[1:]})


@pytest.mark.parametrize("edges_per_task", TASK_SIZES)
def test_greedy_matching_equals_sequential_reference(spark, edges_per_task):
    assert_same_rows(
        greedy_one_to_one(
            create_local_table(spark, LINKS, LINK_SCHEMA), edges_per_task
        ),
        greedy_matching(LINKS),
    )


@pytest.mark.parametrize("edges_per_task", TASK_SIZES)
def test_conflict_groups_are_connected_components(spark, edges_per_task):
    expected = [
        (
            *edge,
            min(component)[0],
            len({rn for rn, _ in component}),
            len({post for _, post in component}),
            len(component),
        )
        for edge, component in connected_components(
            [(link[2], link[1]) for link in LINKS]
        ).items()
    ]
    assert_same_rows(
        conflict_groups(create_local_table(spark, LINKS, LINK_SCHEMA), edges_per_task),
        expected,
    )


def test_long_reader_chain_with_random_ids_forms_one_cluster(spark):
    ids = [f"id{number}" for number in random.Random(5).sample(range(1000), 300)]
    edges = [(ids[index + step], ids[index]) for index in range(299) for step in (0, 1)]
    clusters = cluster_readers(
        create_local_table(
            spark, [*edges, ("x", "x")], "cookie string, account string"
        ),
        100,
    )
    members = [("cookie", node_id) for node_id in ids] + [
        ("account", node_id) for node_id in ids[:-1]
    ]
    expected = [(*member, min(ids), 300, 299) for member in members]
    assert_same_rows(
        clusters, [*expected, ("cookie", "x", "x", 1, 1), ("account", "x", "x", 1, 1)]
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_one_to_one_queries(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    links = run_sql(data_dir, LINKS_SQL)
    assert_same_rows(
        attribution.greedy_one_to_one_links(spark, data_dir),
        [link[1:] for link in greedy_matching(links)],
    )

    matching = optimal_one_to_one(
        create_local_table(spark, links, LINK_SCHEMA)
    ).collect()
    assert not has_negative_cycle(links, {(row.post_id, row.rn) for row in matching})
    expected = {link[0]: [link[0], 0, 0, 0] for link in links}
    for link in links:
        expected[link[0]][1] += 1
    for row in matching:
        expected[row.page_url][2] += round(100 * row.match_score)
        expected[row.page_url][3] += 1
    assert_same_rows(
        attribution.optimal_one_to_one_links(spark, data_dir), expected.values()
    )


@pytest.mark.parametrize("choose", [greedy_one_to_one, optimal_one_to_one])
def test_isolated_links_and_fully_tied_blocks_skip_solver(spark, monkeypatch, choose):
    def fail_if_called(links):
        raise AssertionError(f"{len(links)} links reached a solver")

    monkeypatch.setattr(graph_steps, "keep_first_claims", fail_if_called)
    monkeypatch.setattr(graph_steps, "place_waiting_posts", fail_if_called)
    tied_links = [
        ("busy", post, rn, 5, 3.0, 0) for post in range(40) for rn in range(40)
    ]
    isolated_links = [
        (url, node_id, node_id, 5, 3.0, 0)
        for node_id, url in enumerate(["busy", "quiet"] * 5, 100)
    ]
    assert_same_rows(
        choose(
            create_local_table(spark, tied_links + isolated_links, LINK_SCHEMA), 200
        ),
        greedy_matching(tied_links + isolated_links),
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_resolve_unlabelled_links_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    classified_pairs_sql = f"""
        WITH {common_sql.LOG_PAIRS_CTE}
        SELECT block, t_id, rn, d, 3 * ({common_sql.TIME_SIMILARITY_SQL}) + loc + dev, {common_sql.cost_rule_sql()} AS linked,
               CASE WHEN d < 120 AND dev = 1 THEN if(loc = 1, 'match', 'review') ELSE 'reject' END AS decision
        FROM pairs WHERE d > 0 AND (linked OR decision != 'reject')"""
    pairs = run_sql(data_dir, classified_pairs_sql)
    matching = set(greedy_matching([pair for pair in pairs if pair[5]]))
    expected = [(pair[2], pair[1], *pair[3:], pair[:5] in matching) for pair in pairs]
    assert_same_rows(attribution.resolve_unlabelled_links(spark, data_dir), expected)
