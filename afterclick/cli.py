"""The command line: `python -m afterclick COMMAND ...`, or the same arguments after `spark-submit`."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from afterclick.functions.draws import DEFAULT_SEED
from afterclick.jobs import (
    exchange,
    experiments,
    generation,
    incremental,
    linking,
    reporting,
    training,
)
from afterclick.models import CLASSIFIERS, COST, HAND_DERIVED, PROBABILISTIC, LinkModel
from afterclick.operators.synthesis import (
    CORRUPTION_RATE,
    MATCH_FRACTION,
    GeneratorConfig,
)
from afterclick.plans import get_reference_sql, get_named_queries
from afterclick.session import build_session
from afterclick.sources.model_files import load_model
from afterclick.sources.schemas import RAW_POSTS, RAW_SHARES
from afterclick.sources.store import Store
from afterclick.sources.tables import scan_parquet, write_table
from afterclick.streaming import ingest, monitoring, pairing
from afterclick.streaming.feeds import ROCKSDB_STATE_CONF, Inbox, Outbox, await_all
from afterclick.streaming.pairing import Lanes

MODEL_PRESETS = {
    "cost": COST,
    "probabilistic": PROBABILISTIC,
    "hand-derived": HAND_DERIVED,
}
MODEL_HELP = f"one of {', '.join(MODEL_PRESETS)}, or the path of a saved model"
MAX_DISPLAY_ROWS = 40

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]


def _resolve_model(spark: SparkSession, name_or_path: str) -> LinkModel:
    return MODEL_PRESETS.get(name_or_path) or load_model(spark, name_or_path)


def _generator_config(args: Arguments) -> GeneratorConfig:
    return GeneratorConfig(
        args.seed,
        args.true_posts,
        args.false_posts,
        args.match_fraction,
        args.corruption_rate,
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a data folder."""
    result = get_named_queries()[args.name](spark, args.data)
    return write_table(result, args.output) if args.output else result


def link(spark: SparkSession, args: Arguments) -> DataFrame:
    """Link a labelled dataset, and write its links and metrics."""
    return linking.link_labelled(
        spark, args.shares, args.posts, args.output, _resolve_model(spark, args.model)
    ).metrics


def link_logs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Link the raw logs, and write the links and a quarantine."""
    return linking.link_logs(
        spark, args.shares, args.posts, args.output, _resolve_model(spark, args.model)
    )


def evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the accuracy of both classifiers, or of the given models, on a labelled dataset."""
    models = [_resolve_model(spark, name) for name in args.models] or CLASSIFIERS
    return linking.evaluate_dataset(spark, args.shares, args.posts, models)


def triage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the sure links and the doubtful ones apart."""
    return linking.triage_links(spark, args.shares, args.posts, args.output)


def one_to_one(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write links that use no share or post twice."""
    return linking.link_one_to_one(
        spark, args.shares, args.posts, args.output, args.method
    ).chosen


def conform(spark: SparkSession, args: Arguments) -> None:
    """Write the raw logs as a dataset without labels."""
    linking.conform_logs(spark, args.shares, args.posts, args.output)


def resolve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the sure matches, the review queue and the one-to-one links, without needing labels."""
    return linking.resolve_links(spark, args.shares, args.posts, args.output)


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit a model on a labelled dataset and save it."""
    return training.TRAINERS[args.kind](spark, args.shares, args.posts, args.output)


def predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a match probability for every plausible pair of the raw logs, from a saved contextual model."""
    return training.score_logs(spark, args.shares, args.posts, args.models, args.output)


def audience(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store monthly sketches of each article's distinct cookies and accounts."""
    return reporting.summarize_audience(spark, args.shares, args.posts, args.output)


def pairs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the pair table from which the generator learns delays."""
    return generation.build_pair_table(spark, args.shares, args.posts, args.output)


def generate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a labelled synthetic dataset."""
    config = _generator_config(args)
    return generation.generate_dataset(
        spark, args.data, args.output, config, args.pairs, args.single_file
    ).posts


def experiment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Generate a dataset and evaluate both classifiers on it."""
    return experiments.run_experiment(
        spark, args.data, args.output, _generator_config(args)
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Release a labelled dataset as CSV without user ids."""
    exchange.publish_dataset(
        spark, args.shares, args.posts, args.output, args.single_file
    )


def evaluate_release(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate both classifiers on the CSV files that publish wrote."""
    return exchange.evaluate_release(spark, args.release)


def evaluate_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load two folders of CSV exports, quarantine bad lines and evaluate both classifiers."""
    return exchange.evaluate_exports(
        spark, args.shares, args.posts, args.output, by_name=args.by_name
    )


def import_csv(spark: SparkSession, args: Arguments) -> None:
    """Make a data folder from two folders of CSV files, matching their columns by name."""
    exchange.import_dataset(spark, args.shares, args.posts, args.output)


def deliver(spark: SparkSession, args: Arguments) -> None:
    """Apply one delivery of both logs to a store of shares, posts and links."""
    shares = scan_parquet(spark, args.shares, RAW_SHARES)
    posts = scan_parquet(spark, args.posts, RAW_POSTS)
    model = args.model and _resolve_model(spark, args.model)
    incremental.link_incremental_batch(
        Store(spark, args.store), args.delivery_id, shares, posts, model
    )


def relink(spark: SparkSession, args: Arguments) -> None:
    """Repair a store's links after a change of model."""
    incremental.relink(
        Store(spark, args.store), args.change_id, _resolve_model(spark, args.model)
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a store's tables in order and without their outdated rows."""
    tables = (
        incremental.SHARES,
        incremental.POSTS,
        incremental.LINKS,
        ingest.DISTINCT_POSTS,
        monitoring.DAILY_ACCURACY,
    )
    Store(spark, args.store).compact(*tables)


STREAM_JOBS = {
    "ingest-shares": ingest.ingest_shares,
    "distinct-posts": ingest.distinct_posts,
    "crowded-articles": monitoring.crowded_articles,
}
STREAM_JOINS = {
    "link-logs": pairing.link_logs,
    "abandoned-shares": pairing.abandoned_shares,
    "intent-histogram": pairing.track_intent_histogram,
}


def _build_source_and_sink(
    spark: SparkSession, args: Arguments
) -> tuple[Inbox, Outbox]:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    return Inbox(spark, args.inbox), Outbox(
        spark, args.output, trigger, ROCKSDB_STATE_CONF
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run or resume a stream job over the logs in an inbox."""
    if args.job in STREAM_JOINS:
        await_all(
            STREAM_JOINS[args.job](
                *_build_source_and_sink(spark, args), Lanes(args.lanes, args.busy_urls)
            )
        )
    else:
        await_all(STREAM_JOBS[args.job](*_build_source_and_sink(spark, args)))


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Track daily accuracy as labelled posts arrive in an inbox."""
    await_all(
        monitoring.track_link_accuracy(
            *_build_source_and_sink(spark, args),
            args.shares,
            _resolve_model(spark, args.model),
        )
    )


def heartbeat(spark: SparkSession, args: Arguments) -> None:
    """Declare that everything that arrived before an epoch second is in the inbox."""
    Inbox(spark, args.inbox).send_heartbeat(args.complete_until)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="afterclick", description="Link share presses to the posts they led to."
    )
    parser.add_argument(
        "--master",
        help="Spark master URL; by default spark-submit decides, or Spark runs locally",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    command = commands.add_parser(
        "list", help="List the named queries, or describe one."
    )
    command.add_argument(
        "name", nargs="?", choices=sorted(get_named_queries()), metavar="name"
    )
    command.set_defaults(run=None)

    def add(
        run: Command, *positionals: str, model: bool = False
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in positionals:
            command.add_argument(name)
        if model:
            command.add_argument("--model", default="cost", help=MODEL_HELP)
        return command

    def add_generator(run: Command) -> argparse.ArgumentParser:
        command = add(run, "data", "output")
        command.add_argument("--seed", type=int, default=DEFAULT_SEED)
        command.add_argument("--true-posts", type=int)
        command.add_argument("--false-posts", type=int)
        command.add_argument("--match-fraction", type=float, default=MATCH_FRACTION)
        command.add_argument("--corruption-rate", type=float, default=CORRUPTION_RATE)
        return command

    command = add(query)
    command.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="see the list command",
    )
    command.add_argument("data")
    command.add_argument(
        "--output", help="also write the result to this Parquet folder"
    )

    inputs = ("shares", "posts")
    add(link, *inputs, "output", model=True)
    add(link_logs, *inputs, "output", model=True)
    add(evaluate, *inputs).add_argument("models", nargs="*", help=MODEL_HELP)
    add(triage, *inputs, "output")
    add(one_to_one, *inputs, "output").add_argument(
        "--method", choices=linking.ONE_TO_ONE_METHODS, default="optimal"
    )
    add(conform, *inputs, "output")
    add(resolve, *inputs, "output")
    add(train, *inputs, "output").add_argument(
        "--kind", choices=training.TRAINERS, required=True
    )
    add(predict, *inputs, "models", "output")
    add(audience, *inputs, "output")

    add(pairs, *inputs, "output")
    command = add_generator(generate)
    command.add_argument(
        "--pairs", help="a pair table to use instead of the data folder's past pairs"
    )
    command.add_argument("--single-file", action="store_true")
    add_generator(experiment)
    add(publish, *inputs, "output").add_argument("--single-file", action="store_true")
    add(evaluate_release, "release")
    command = add(evaluate_csv, *inputs, "output")
    command.add_argument(
        "--by-name",
        action="store_true",
        help="accept columns in any order and ignore unknown ones",
    )
    add(import_csv, *inputs, "output")

    add(deliver, "store", "delivery_id", *inputs).add_argument(
        "--model", help=f"for a new store: {MODEL_HELP}"
    )
    add(relink, "store", "change_id", model=True)
    add(compact, "store")

    command = add(stream, "inbox", "output")
    command.add_argument("--job", choices=STREAM_JOBS | STREAM_JOINS, required=True)
    command.add_argument(
        "--lanes",
        type=int,
        default=Lanes.count,
        help="tasks over which a join spreads an article",
    )
    command.add_argument(
        "--busy-urls", nargs="*", help="give lanes only to these articles"
    )
    for command in (command, add(monitor, "inbox", "output", "shares", model=True)):
        command.add_argument(
            "--every", help="keep running with this interval, such as '1 minute'"
        )
    add(heartbeat, "inbox").add_argument("complete_until", type=int)
    return parser


def describe_queries(name: str | None) -> str:
    """Every query with its purpose, or one query in full with the SQL that defines it."""
    queries = get_named_queries()
    if name is None:
        return "\n".join(
            f"{key}: {inspect.getdoc(value).splitlines()[0]}"
            for key, value in queries.items()
        )
    return f"{inspect.getdoc(queries[name])}\n{get_reference_sql(queries[name]) or ''}"


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.run is None:
        print(describe_queries(args.name))
        return 0
    try:
        result = args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (
        ValueError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as refusal:
        print(f"afterclick: {refusal}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0
