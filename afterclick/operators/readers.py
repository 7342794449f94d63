"""Aggregate event-level links into an identity graph of site cookies and posting accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, expr, when

from afterclick.models import COST
from afterclick.operators.census import count_links
from afterclick.operators.graphs import EDGES_PER_TASK, with_components
from afterclick.operators.reshaping import explode_cases
from afterclick.sources.workspace import checkpoint


def build_cookie_account_edges(
    shares: DataFrame, posts: DataFrame, min_articles: int = 2
) -> DataFrame:
    """Return the (`cookie`, `account`) pairs linked on at least `min_articles` articles.

    A link on a single article could be a coincidence.
    """
    shares = shares.filter("cookie != ''")
    posts = posts.filter("account != ''")
    links = count_links(
        shares, posts, COST, {"reader": ["cookie", "account", "share_time"]}
    )
    edges = links.groupBy("cookie", "account").agg(
        count_distinct("page_url").alias("articles"),
        F.sum("pairs").alias("links"),
        F.min("share_time").alias("first_time"),
        F.max("share_time").alias("last_time"),
    )
    return checkpoint(edges.filter(edges.articles >= min_articles))


def flag_best_account(edges: DataFrame) -> DataFrame:
    """Add `is_best`, true for each cookie's top edge by most articles, then most links, then smallest account."""
    best = edges.groupBy("cookie").agg(
        expr("min_by(account, struct(-articles, -links, account)) AS best")
    )
    return edges.join(checkpoint(best), "cookie").selectExpr(
        *edges.columns, "account = best AS is_best"
    )


def cluster_readers(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one row per cookie or account with its connected component. `cluster_id` is its smallest cookie."""
    components = with_components(
        edges.select("cookie", "account"), "cookie", "account", edges_per_task
    )
    members = components.select(
        "component",
        explode_cases("kind", {"cookie": "cookie", "account": "account"}, "member_id"),
    )
    members = members.distinct()
    is_cookie = members.kind == "cookie"
    clusters = members.groupBy("component").agg(
        F.min(when(is_cookie, members.member_id)).alias("cluster_id"),
        count_if(is_cookie).alias("cookies"),
        count_if(~is_cookie).alias("accounts"),
    )
    return members.join(checkpoint(clusters), "component").drop("component")
