"""Schema definitions and validation for all input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


class SchemaError(ValueError):
    """Raised when an input does not match the expected schema."""


@dataclass(frozen=True)
class Layout:
    """A table schema: the table name and an ordered mapping of column names to SQL types."""

    name: str
    types: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    def without(self, *columns: str) -> "Layout":
        return Layout(
            self.name, {c: t for c, t in self.types.items() if c not in columns}
        )

    def plus(self, **types: str) -> "Layout":
        return Layout(self.name, {**self.types, **types})

    def require(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns from `df`. Raises `SchemaError` listing any missing or mistyped columns."""
        actual_types = dict(df.dtypes)
        errors = [
            (
                f"{column} is {actual_types[column]}, not {sql_type}"
                if column in actual_types
                else f"{column} is missing"
            )
            for column, sql_type in self.types.items()
            if actual_types.get(column) != sql_type
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df if list(actual_types) == self.columns else df.select(*self.columns)


RAW_SHARES = Layout(
    "raw_shares",
    {
        "rn": "bigint",
        "domain_userid": "string",
        "page_url": "string",
        "unix_tstamp": "bigint",
        "dvce_type": "string",
        "os_family": "string",
        "geo_city": "string",
        "loaded_at": "timestamp_ntz",
    },
)
RAW_POSTS = Layout(
    "raw_posts",
    {
        "t_id": "bigint",
        "t_unix_tstamp": "bigint",
        "t_user_anonymized": "string",
        "t_device": "string",
        "url": "string",
        "user_location": "string",
        "fetched_at": "timestamp_ntz",
    },
)
PAST_PAIRS = Layout(
    "past_pairs",
    {"page_url": "string", "unix_tstamp": "bigint", "t_intent_time": "bigint"},
)
SYNTH_SHARES = Layout(
    "synth_shares",
    {
        "rn": "bigint",
        "unix_tstamp": "bigint",
        "synth_domain_userid": "string",
        "synth_browser_category": "int",
        "synth_page_url": "string",
        "synth_geo_city": "string",
    },
)
SYNTH_POSTS = Layout(
    "synth_posts",
    {
        "post_id": "bigint",
        "t_unix_tstamp": "bigint",
        "t_synth_domain_userid": "string",
        "t_synth_browser_category": "int",
        "t_synth_page_url": "string",
        "true_match": "boolean",
        "t_synth_location": "string",
        "r_intent_time": "bigint",
    },
)
GENERATED_POSTS = SYNTH_POSTS.plus(source_rn="bigint")

# Released datasets omit user IDs. External exports also omit the post ID.
RELEASED_SHARES = SYNTH_SHARES.without("synth_domain_userid")
RELEASED_POSTS = SYNTH_POSTS.without("t_synth_domain_userid")
EXPORTED_SHARES = RELEASED_SHARES
EXPORTED_POSTS = RELEASED_POSTS.without("post_id")

# Label columns are only required for evaluation.
LABEL_COLUMNS = ("true_match", "r_intent_time")
UNLABELLED_POSTS = RELEASED_POSTS.without(*LABEL_COLUMNS)

# CSV exports archived as tables, with one row per line of each source file.
SHARE_LINES = Layout(
    "share_csv",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "raw_line": "string",
    },
)
POST_LINES = Layout("post_csv", SHARE_LINES.types)
