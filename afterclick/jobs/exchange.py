"""Publish labelled datasets as CSV and import external CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

from afterclick.concurrency import run_concurrently
from afterclick.models import CLASSIFIERS, LinkModel
from afterclick.operators.evaluation import evaluate
from afterclick.operators.ordering import add_row_index
from afterclick.operators.records import (
    LinkageDataset,
    conform_labelled_posts,
    conform_labelled_shares,
)
from afterclick.sources.csv_files import parse_lines, scan_csv, write_csv
from afterclick.sources.csv_records import read_records
from afterclick.sources.schemas import (
    EXPORTED_POSTS,
    EXPORTED_SHARES,
    LABEL_COLUMNS,
    RELEASED_POSTS,
    RELEASED_SHARES,
    SYNTH_POSTS,
    SYNTH_SHARES,
    Layout,
)
from afterclick.sources.tables import scan_parquet, table_path, write_table

NON_LINKAGE_COLUMNS = ("synth_domain_userid", "t_synth_domain_userid", *LABEL_COLUMNS)


class RoundTripError(RuntimeError):
    """Raised when the rows read back from published files differ from the rows written."""


def publish_dataset(
    spark: SparkSession,
    shares_path: str,
    posts_path: str,
    output_dir: str,
    single_file: bool = False,
) -> LinkageDataset:
    """Overwrite the `shares` and `posts` CSV directories, omitting user ids, and return the data as read back.

    With `single_file`, each directory contains one file sorted by time.
    """

    def publish_table(
        table_name: str, path: str, layout: Layout, *sort_cols: str
    ) -> DataFrame:
        source_df = scan_parquet(spark, path, layout)
        write_csv(
            source_df, f"{output_dir}/{table_name}", sort_cols if single_file else None
        )
        published_df = scan_csv(spark, f"{output_dir}/{table_name}", layout)
        if not checksums_match(source_df, published_df):
            raise RoundTripError(
                f"{output_dir}/{table_name} does not read back as {path}"
            )
        return published_df

    shares, posts = run_concurrently(
        spark,
        lambda: publish_table(
            "shares", shares_path, RELEASED_SHARES, "unix_tstamp", "rn"
        ),
        lambda: publish_table(
            "posts", posts_path, RELEASED_POSTS, "t_unix_tstamp", "post_id"
        ),
    )
    return LinkageDataset(shares, posts)


def evaluate_release(
    spark: SparkSession, release_dir: str, models: Sequence[LinkModel] = CLASSIFIERS
) -> DataFrame:
    """Evaluate the models on the CSV output of `publish_dataset`, as a downstream consumer would read it."""
    shares = conform_labelled_shares(
        scan_csv(spark, f"{release_dir}/shares", RELEASED_SHARES)
    )
    posts = conform_labelled_posts(
        scan_csv(spark, f"{release_dir}/posts", RELEASED_POSTS)
    )
    return evaluate(shares, posts, models)


def checksums_match(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Compare two DataFrames using an order-independent checksum, which avoids shuffling the rows."""
    row_hash = xxhash64(*left_df.columns, *map(isnull, left_df.columns)).cast(
        "decimal(38,0)"
    )
    signed_hashes = left_df.select(row_hash.alias("digest")).union(
        right_df.select(-row_hash)
    )
    return not signed_hashes.agg(F.sum("digest")).first()[0]


def load_lines(
    lines: DataFrame,
    layout: Layout,
    output_dir: str,
    table_name: str,
    by_name: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite `table_name` with the valid typed records and `quarantine/<table_name>` with the rest; return both."""
    parsed_df = parse_lines(lines, layout, by_name)
    valid_df, quarantined_df = run_concurrently(
        lines.sparkSession,
        lambda: write_table(
            parsed_df.filter("status = 'ok'").drop("raw_line", "status"),
            f"{output_dir}/{table_name}",
        ),
        lambda: _write_quarantine(parsed_df, layout, output_dir, table_name),
    )
    return valid_df, quarantined_df


def _write_quarantine(
    parsed_df: DataFrame, layout: Layout, output_dir: str, table_name: str
) -> DataFrame:
    return write_table(
        parsed_df.filter("status != 'ok'").drop(*layout.columns),
        f"{output_dir}/quarantine/{table_name}",
    )


def load_exports(
    spark: SparkSession,
    shares_dir: str,
    posts_dir: str,
    output_dir: str,
    by_name: bool = False,
) -> LinkageDataset:
    """Load two CSV directories into typed tables. With `by_name`, column order and extra columns are ignored."""
    (shares, _), (posts, _) = run_concurrently(
        spark,
        lambda: load_lines(
            read_records(spark, shares_dir),
            EXPORTED_SHARES,
            output_dir,
            "shares",
            by_name,
        ),
        lambda: load_lines(
            read_records(spark, posts_dir), EXPORTED_POSTS, output_dir, "posts", by_name
        ),
    )
    return LinkageDataset(shares, posts)


def evaluate_exports(
    spark: SparkSession,
    shares_dir: str,
    posts_dir: str,
    output_dir: str,
    models: Sequence[LinkModel] = CLASSIFIERS,
    by_name: bool = False,
) -> DataFrame:
    """Load a labelled CSV dataset with `load_exports` and overwrite `metrics` with the models' accuracy."""
    shares, posts = load_exports(spark, shares_dir, posts_dir, output_dir, by_name)
    return write_table(
        evaluate(
            conform_labelled_shares(shares), conform_labelled_posts(posts), models
        ),
        f"{output_dir}/metrics",
    )


def import_dataset(
    spark: SparkSession, shares_dir: str, posts_dir: str, output_dir: str
) -> LinkageDataset:
    """Build a data directory at `output_dir` from two CSV directories, matching columns by header name.

    Missing user id and label columns are filled with null, and each post gets a new unique id. Invalid records go
    to `quarantine`. All headers are validated before anything is overwritten.
    """
    post_layout = SYNTH_POSTS.without("post_id")
    shares, posts = run_concurrently(
        spark,
        lambda: parse_lines(
            read_records(spark, shares_dir), SYNTH_SHARES, True, NON_LINKAGE_COLUMNS
        ),
        lambda: parse_lines(
            read_records(spark, posts_dir), post_layout, True, NON_LINKAGE_COLUMNS
        ),
    )

    def write_valid_records(parsed_df: DataFrame, layout: Layout) -> DataFrame:
        return write_table(
            parsed_df.filter("status = 'ok'").select(layout.columns),
            table_path(output_dir, layout),
        )

    written_dfs = run_concurrently(
        spark,
        lambda: write_valid_records(shares, SYNTH_SHARES),
        lambda: write_valid_records(
            add_row_index(
                posts.drop("raw_line"), ["file_name", "line_no"], "post_id"
            ).rows,
            SYNTH_POSTS,
        ),
        lambda: _write_quarantine(shares, SYNTH_SHARES, output_dir, "shares"),
        lambda: _write_quarantine(posts, post_layout, output_dir, "posts"),
    )
    return LinkageDataset(*written_dfs[:2])
