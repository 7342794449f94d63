"""Second linking pass for posts with a long delay, weak evidence or a missing URL.

If a cookie and an account are linked on other articles, a share by that cookie shortly before a post by that account
is probably the post's source, even if the pair scores below the threshold on its own.

URLs, cookies and accounts make up most of a record's size and are only compared for equality, so they are joined
as 64-bit hashes. Results remain exact: a column with a hash collision keeps its original strings.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from afterclick.concurrency import run_concurrently
from afterclick.functions.numbers import as_column
from afterclick.models import COST, PLAUSIBLE_BAND, LinkModel
from afterclick.operators.blocking import block_pairs
from afterclick.operators.census import count_links
from afterclick.operators.reshaping import (
    count_by_all_columns,
    union_by_name,
    with_empty_groups,
)
from afterclick.sources.workspace import checkpoint

# Wildcard blocking key that pairs posts with no known article with shares of any article. Cleaned URLs never have "?".
ANY_ARTICLE = "?"
READER = ["cookie", "account"]


def recover_links(
    shares: DataFrame, posts: DataFrame, model: LinkModel = COST
) -> DataFrame:
    """Return the best-supported share and the number of `candidates` for each post the model leaves unlinked.

    A pair's `support` is the number of other articles on which the model links its cookie and account. A candidate
    must have positive support, a plausible delay and the same article as the post, unless that article has no
    shares. Candidates are ranked by highest support, then shortest delay, then smallest `rn`.
    """
    spark, shares = shares.sparkSession, shares.filter("page_url IS NOT NULL")
    posts, cookies = run_concurrently(
        spark,
        lambda: checkpoint(posts.filter("account != ''")),
        lambda: checkpoint(
            count_by_all_columns(
                shares.select("cookie").filter("cookie != ''"), "cookie_rows"
            )
        ),
    )
    urls = checkpoint(_distinct_urls(shares, posts))
    url_key, cookie_key, account_key = run_concurrently(
        spark,
        lambda: _make_compact_key(urls, "url"),
        lambda: _make_compact_key(cookies, "cookie"),
        lambda: _make_compact_key(posts.select("account").distinct(), "account"),
    )
    shares = shares.withColumns(
        {
            "page_url": url_key("page_url"),
            "cookie": cookie_key(expr("nullif(cookie, '')")),
        }
    )
    posts = posts.withColumns(
        {"page_url": url_key("page_url"), "account": account_key("account")}
    )
    urls, cookies = urls.withColumn("page_url", url_key("url")), cookies.withColumn(
        "cookie", cookie_key("cookie")
    )
    wildcard_key = url_key(lit(ANY_ARTICLE))

    links = checkpoint(
        count_links(shares, posts, model, {"reader": READER, "post": ["post_id"]})
    )
    reader_links = links.filter("view = 'reader' AND cookie IS NOT NULL").select(
        *READER, "page_url"
    )

    unlinked = posts.join(links.filter("view = 'post'"), "post_id", "left_anti").join(
        urls, "page_url", "left"
    )
    article_key = when(col("shared"), col("page_url")).otherwise(wildcard_key)
    unlinked = checkpoint(
        unlinked.select("post_id", "post_time", "account", article_key.alias("article"))
    )
    accounts = unlinked.groupBy("account").agg(
        count("*").alias("account_rows"),
        bool_or(col("article") == wildcard_key).alias("lost_url"),
    )

    # Replicate the smaller side of each cookie-account edge, so a crawler or feed is not copied to all its neighbours.
    edges = count_by_all_columns(reader_links.select(READER), "articles").join(
        cookies, "cookie"
    )
    edges = edges.join(checkpoint(accounts), "account")
    edges = checkpoint(
        edges.selectExpr(
            *READER, "articles", "lost_url", "account_rows <= cookie_rows AS copy_posts"
        )
    )
    pairs = _build_candidate_pairs(
        shares.select("rn", "share_time", "cookie", "page_url"),
        unlinked,
        edges,
        wildcard_key,
    )

    pairs = pairs.join(
        reader_links.withColumn("own", lit(1)), [*READER, "page_url"], "left"
    )
    candidates = pairs.withColumn("support", expr("articles - nvl(own, 0)")).filter(
        "support > 0"
    )
    best = expr(
        "min_by((rn, page_url, t_intent_time, support), (-support, t_intent_time, rn)) AS best"
    )
    best_per_post = candidates.groupBy("post_id").agg(
        best, count("*").alias("candidates")
    )
    with_urls = best_per_post.select("post_id", "best.*", "candidates").join(
        urls, "page_url"
    )
    return with_urls.selectExpr(
        "post_id", "rn", "url AS page_url", "t_intent_time", "support", "candidates"
    )


def _distinct_urls(shares: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each distinct `url` from both sides plus `ANY_ARTICLE`, with `shared` true if it has any shares."""
    urls = union_by_name(
        shares.selectExpr("page_url AS url", "true AS shared"),
        posts.selectExpr("page_url AS url"),
    )
    urls = with_empty_groups(urls, [(ANY_ARTICLE,)], "url string")
    return urls.groupBy("url").agg(expr("count(shared) > 0 AS shared"))


def _hashed(text: Column | str) -> Column:
    return when(isnotnull(text), xxhash64(text))


def _make_compact_key(
    distinct_df: DataFrame, column: str
) -> Callable[[Column | str], Column]:
    """Return a join key function for `column`: a hash if its distinct values do not collide, else the value itself."""
    collisions = distinct_df.groupBy(_hashed(column)).count().filter("count > 1")
    return _hashed if collisions.isEmpty() else as_column


def _build_candidate_pairs(
    shares: DataFrame, unlinked: DataFrame, edges: DataFrame, wildcard_key: Column
) -> DataFrame:
    """Return the plausible share-post pairs for each cookie-account edge, with the edge's `articles` count.

    A share is added to the `wildcard_key` block only if its cookie has an edge to an account with a post in that block.
    """

    def join_edges(records: DataFrame, join_key: str, replicate: Column) -> DataFrame:
        """Emit each record once per edge that replicates it and once for all its other edges combined.

        Records without an edge are dropped.
        """
        collapsed = (
            edges.filter(~replicate)
            .groupBy(join_key, "copy_posts")
            .agg(bool_or("lost_url").alias("lost_url"))
        )
        return records.join(union_by_name(edges.filter(replicate), collapsed), join_key)

    def subset(records: DataFrame, condition: Column, *drop_cols: str) -> DataFrame:
        return records.filter(condition).drop("copy_posts", "lost_url", *drop_cols)

    spark = shares.sparkSession
    copy_posts = col("copy_posts")
    block_keys = when(col("lost_url"), array("page_url", wildcard_key)).otherwise(
        array("page_url")
    )
    share_rows, post_rows = run_concurrently(
        spark,
        lambda: checkpoint(
            join_edges(shares, "cookie", ~copy_posts).withColumn(
                "article", explode(block_keys)
            )
        ),
        lambda: checkpoint(join_edges(unlinked, "account", copy_posts)),
    )
    base_shares = subset(share_rows, copy_posts, "account", "articles")
    replicated_posts = subset(post_rows, copy_posts)
    replicated_shares = subset(share_rows, ~copy_posts)
    base_posts = subset(post_rows, ~copy_posts, "cookie", "articles")
    by_cookie, by_account = run_concurrently(
        spark,
        lambda: block_pairs(
            base_shares, replicated_posts, PLAUSIBLE_BAND, ["cookie", "article"]
        ),
        lambda: block_pairs(
            replicated_shares, base_posts, PLAUSIBLE_BAND, ["account", "article"]
        ),
    )
    return by_cookie.unionByName(by_account)
