"""Task-local algorithms on one bounded graph partition. `graphs` and `matching` partition and merge the results."""

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _label_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node in its component. Nodes are 0-indexed and edges join `a` to `b`."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root[root], root):
            root = root[root]
    return root


def pick_representatives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each `node` to a representative of its component in this partition, chosen by hash so long paths contract."""
    edge_batches = list(batches)
    if edge_batches:
        edges = pd.concat(edge_batches)
        nodes = pd.unique(pd.concat([edges.node, edges.neighbour]))
        nodes = pd.Index(nodes[np.argsort(pd.util.hash_array(nodes))])
        src = nodes.get_indexer(edges.node)
        dst = nodes.get_indexer(edges.neighbour)
        root = _label_components(src, dst, len(nodes))
        unique_src = np.unique(src)
        yield pd.DataFrame(
            {"node": nodes[unique_src], "component": nodes[root[unique_src]]}
        )


def describe_groups(links: pd.DataFrame) -> pd.DataFrame:
    """Annotate each link with its connected component's smallest share ID and its share, post and link counts."""
    share_idx, share_ids = pd.factorize(links.rn, sort=True)
    post_idx, post_ids = pd.factorize(links.post_id)
    root = _label_components(
        share_idx, post_idx + len(share_ids), len(share_ids) + len(post_ids)
    )
    group = root[share_idx]
    return links[["rn", "post_id"]].assign(
        group_id=share_ids[group],
        group_shares=np.bincount(root[: len(share_ids)])[group],
        group_posts=np.bincount(root[len(share_ids) :])[group],
        group_links=np.bincount(group)[group],
    )


def keep_first_claims(links: pd.DataFrame) -> pd.DataFrame:
    """Greedily select links in descending score order, keeping those whose share and post are both unmatched.

    A link marked `outranked` conflicts with a higher-ranked link in another partition, so it cannot be resolved
    yet. Neither can any later link to the same share or post. These links are deferred to the next pass.
    """
    links = links.sort_values(
        ["score_cents", "t_intent_time", "rn", "post_id"],
        ascending=[False, True, True, True],
        ignore_index=True,
    )
    outranked = (
        links.pop("outranked").tolist()
        if "outranked" in links
        else [False] * len(links)
    )
    matched_shares = set()
    matched_posts = set()
    deferred_shares = set()
    deferred_posts = set()
    selected_rows = []
    for row, (share, post) in enumerate(zip(links.rn.tolist(), links.post_id.tolist())):
        if share in matched_shares or post in matched_posts:
            continue
        if outranked[row] or share in deferred_shares or post in deferred_posts:
            deferred_shares.add(share)
            deferred_posts.add(post)
        else:
            matched_shares.add(share)
            matched_posts.add(post)
            selected_rows.append(row)
    return links.iloc[selected_rows]


class _CandidateEdge(NamedTuple):
    """A candidate edge from a post to a share. A `share` of None represents leaving the post unmatched."""

    post: int
    share: int | None
    score: int = 0
    row: int = -1


class _HungarianSolver:
    """The Hungarian algorithm on a sparse graph.

    Each share has a price (its dual variable), and each matched post's share maximises its score minus price.
    """

    FREE, GIVE_UP, TAKEN = range(3)

    def __init__(self, links: pd.DataFrame) -> None:
        edges = list(
            map(
                _CandidateEdge,
                links.post_id.tolist(),
                links.rn.tolist(),
                links.score_cents.tolist(),
                count(),
            )
        )
        self.options = defaultdict(list)
        for edge in edges:
            self.options[edge.post].append(edge)
        self.price = dict(zip(links.rn.tolist(), links.price.tolist()))
        self.taken = set(links.rn[links.taken].tolist())
        self.holder = {
            edge.share: edge for edge in compress(edges, links.held.tolist())
        }
        self.holding = {edge.post: share for share, edge in self.holder.items()}

    def place(self, new_post: int) -> bool:
        """Add a post along the shortest augmenting path. Return False if that path may leave this partition."""
        frontier = []
        visited = {}
        post = new_post
        base_cost = 0
        while True:
            heapq.heappush(
                frontier,
                (base_cost, self.GIVE_UP, len(visited), _CandidateEdge(post, None)),
            )
            for edge in self.options[post]:
                if edge.share not in visited:
                    status = self.TAKEN if edge.share in self.taken else self.FREE
                    heapq.heappush(
                        frontier,
                        (
                            base_cost + self.price[edge.share] - edge.score,
                            status,
                            len(visited),
                            edge,
                        ),
                    )
            while frontier[0][-1].share in visited:
                heapq.heappop(frontier)
            cost, status, _, edge = heapq.heappop(frontier)
            if status != self.TAKEN:
                break
            if edge.share not in self.holder:
                return False
            visited[edge.share], matched_edge = (cost, edge), self.holder[edge.share]
            post = matched_edge.post
            base_cost = cost + matched_edge.score - self.price[edge.share]

        for share, (cost_to_share, _) in visited.items():
            self.price[share] += cost - cost_to_share
        while True:
            previous_share, self.holding[edge.post] = (
                self.holding.get(edge.post),
                edge.share,
            )
            if edge.share is not None:
                self.holder[edge.share] = edge
                self.taken.add(edge.share)
            if edge.post == new_post:
                return True
            _, edge = visited[previous_share]


def place_waiting_posts(links: pd.DataFrame) -> pd.DataFrame:
    """Extend an optimal assignment with the posts marked `waiting` that can be resolved within this partition.

    Each link records whether it is currently matched (`held`), whether its share is matched in any partition
    (`taken`), and that share's `price`. Returns the matched links with updated prices, plus one `waiting` link
    for each unresolved post.
    """
    has_no_conflict = ~(
        links.rn.duplicated(keep=False)
        | links.post_id.duplicated(keep=False)
        | links.taken
    )
    is_trivial_match = has_no_conflict & links.waiting & (links.score_cents > 0)
    remaining_links = links[~is_trivial_match].sort_values(
        ["post_time", "post_id", "rn"]
    )

    solver = _HungarianSolver(remaining_links)
    unresolved_posts = [
        post
        for post in remaining_links.post_id[remaining_links.waiting].unique().tolist()
        if not solver.place(post)
    ]
    edges = [
        *solver.holder.values(),
        *(solver.options[post][0] for post in unresolved_posts),
    ]
    result = remaining_links.iloc[[edge.row for edge in edges]]
    result = pd.concat(
        [
            links[is_trivial_match],
            result.assign(price=result.rn.map(solver.price).astype("int64")),
        ]
    )
    return result.assign(waiting=result.post_id.isin(unresolved_posts))


def relax_routes(arcs: pd.DataFrame, routes: pd.DataFrame) -> pd.DataFrame:
    """Relax this partition's arcs backwards from the known routes until convergence. Return the improved routes."""
    predecessors = defaultdict(list)
    for node, successor, cost in zip(
        arcs.node.tolist(), arcs.successor.tolist(), arcs.cost.tolist()
    ):
        predecessors[successor].append((node, cost))
    best = dict(
        zip(
            routes.node.tolist(),
            zip(routes.cost.tolist(), routes.hops.tolist(), routes.goal.tolist()),
        )
    )
    frontier = sorted((route, node) for node, route in best.items())
    improved = {}
    while frontier:
        route, successor = heapq.heappop(frontier)
        if route != best[successor]:
            continue
        for node, cost in predecessors.get(successor, ()):
            candidate = (route[0] + cost, route[1] + 1, route[2])
            if node not in best or candidate < best[node]:
                best[node], improved[node] = candidate, successor
                heapq.heappush(frontier, (candidate, node))
    rows = [(node, *best[node], successor) for node, successor in improved.items()]
    return pd.DataFrame(
        rows, columns=["node", "cost", "hops", "goal", "successor"], dtype="int64"
    )
