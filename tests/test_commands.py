"""End-to-end tests for the CLI commands, including input and configuration validation."""

import json
from datetime import datetime
from types import SimpleNamespace

import pytest

from afterclick.cli import main
from afterclick.jobs.incremental import LINKS
from afterclick.jobs.inputs import labelled_paths, log_paths
from afterclick.models import HAND_DERIVED, CostModel, TimeDecay
from afterclick.plans import accuracy, blocks, linkage, maintenance, get_named_queries
from afterclick.sources.model_files import load_model, save_model
from afterclick.sources.schemas import RAW_POSTS, RAW_SHARES
from afterclick.sources.store import Store
from afterclick.sources.workspace import get_shared_folder
from afterclick.streaming.feeds import Outbox
from afterclick.streaming.ingest import DISTINCT_POSTS
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.datasets import make_edge_case_tables, write_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    assert main([str(arg) for arg in args]) == 0


def test_list_prints_every_query_with_description(capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_named_queries().keys() and all(
        descriptions.values()
    )


def test_link_accepts_model_file_and_writes_links_and_metrics(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "strict.json").write_text(
        json.dumps({"kind": "cost", "threshold": 4.5})
    )
    run(
        "link",
        *labelled_paths(awkward_dir),
        tmp_path,
        "--model",
        tmp_path / "strict.json",
    )
    links_df = spark.read.parquet(f"{tmp_path}/links")
    metrics = spark.read.parquet(f"{tmp_path}/metrics").first()
    assert_matches_sql(
        links_df, awkward_dir, f"{linkage.LINK_COST_BASED_SQL} AND cost >= 4.5"
    )
    assert metrics.tp + metrics.fp == links_df.count()


def test_link_logs_quarantines_invalid_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        run("link-logs", *log_paths(awkward_dir), tmp_path)
    links_df = spark.read.parquet(f"{tmp_path}/links").drop("sim_intent_time")
    assert_matches_sql(links_df, awkward_dir, linkage.LINK_RAW_LOGS_SQL)
    invalid_posts_sql = """
        SELECT t_id, if(url ISNULL, 'no_url', 'no_time') FROM raw_posts WHERE url ISNULL OR t_unix_tstamp ISNULL"""
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/posts").select(
        "t_id", "reason"
    )
    assert_same_rows(quarantine_df, run_sql(awkward_dir, invalid_posts_sql))


def test_generated_dataset_is_valid_query_input(spark, tiny_dir, tmp_path):
    run("generate", tiny_dir, tmp_path, "--seed", 3, "--true-posts", 50)
    run("query", "evaluate_classifiers", tmp_path, "--output", tmp_path / "metrics")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/metrics"),
        str(tmp_path),
        accuracy.EVALUATE_CLASSIFIERS_SQL,
    )


def test_deliver_and_compact(spark, awkward_dir, tmp_path):
    run("deliver", tmp_path, "first", *log_paths(awkward_dir))
    run("compact", tmp_path)
    assert_matches_sql(
        Store(spark, str(tmp_path)).read(LINKS),
        awkward_dir,
        maintenance.LINK_INCREMENTAL_SQL,
    )


def test_stream_processes_available_input_files(spark, tmp_path):
    write_rows(
        tmp_path / "in" / "raw_posts" / "0.parquet",
        RAW_POSTS,
        make_edge_case_tables()["raw_posts"],
    )
    run("stream", tmp_path / "in", tmp_path / "out", "--job", "distinct-posts")
    assert Outbox(spark, f"{tmp_path}/out").store.read(DISTINCT_POSTS).count() == 400


def test_heartbeat_advances_watermark_so_stream_join_emits(spark, tmp_path):
    share = (1, "c", "u", 1_704_067_200, None, None, None, datetime(2024, 1, 1))
    write_rows(tmp_path / "in" / "raw_shares" / "0.parquet", RAW_SHARES, [share])
    run("heartbeat", tmp_path / "in", 1_705_000_000)
    run(
        "stream",
        tmp_path / "in",
        tmp_path / "out",
        "--job",
        "abandoned-shares",
        "--lanes",
        2,
        "--busy-urls",
        "u",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/abandoned_shares"),
        [(1, "u", 1_704_067_200)],
    )


@pytest.mark.parametrize(
    ("command", "paths", "tables"),
    [
        ("triage", labelled_paths, ["matches", "review"]),
        ("triage", log_paths, ["matches", "review"]),
        ("one-to-one", log_paths, ["chosen", "links"]),
        ("conform", log_paths, ["synth_posts.parquet", "synth_shares.parquet"]),
        ("publish", labelled_paths, ["posts", "shares"]),
        ("audience", log_paths, ["monthly_sketches"]),
        ("pairs", log_paths, ["out"]),
    ],
)
def test_commands_write_expected_tables(tiny_dir, tmp_path, command, paths, tables):
    run(command, *paths(tiny_dir), tmp_path / "out")
    assert sorted(marker.parent.name for marker in tmp_path.rglob("_SUCCESS")) == tables


def test_reports_missing_columns_and_type_mismatches_before_writing(
    awkward_dir, tmp_path, capsys
):
    shares_path = write_rows(
        tmp_path / "bad.parquet",
        RAW_SHARES.without("geo_city").plus(unix_tstamp="string"),
        [],
    )
    assert (
        main(["link-logs", shares_path, log_paths(awkward_dir)[1], f"{tmp_path}/out"])
        == 1
    )
    assert (
        "raw_shares: unix_tstamp is string, not bigint; geo_city is missing"
        in capsys.readouterr().err
    )
    assert not (tmp_path / "out").exists()


def test_does_not_overwrite_unrelated_files(awkward_dir, tmp_path, capsys):
    (tmp_path / "notes.txt").write_text("keep me")
    for output_path in (tmp_path, tmp_path / "notes.txt"):
        assert (
            main(["query", "row_counts", awkward_dir, "--output", str(output_path)])
            == 1
        )
        assert "not overwritten" in capsys.readouterr().err
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_trained_classifier_scores_raw_logs(spark, tiny_dir, tmp_path):
    run("train", *labelled_paths(tiny_dir), tmp_path / "models", "--kind", "contextual")
    run("predict", *log_paths(tiny_dir), tmp_path / "models", tmp_path)
    scored_df = spark.read.parquet(f"{tmp_path}/probabilities").filter(
        "probability BETWEEN 0 AND 1"
    )
    candidate_pairs_sql = f"SELECT rn, t_id FROM ({blocks.BUILD_BLOCKED_PAIRS_SQL}) WHERE t_intent_time >= 0"
    assert_matches_sql(scored_df.drop("probability"), tiny_dir, candidate_pairs_sql)


def test_saved_models_are_versioned(spark, tmp_path):
    older_version_path = save_model(
        spark, CostModel(TimeDecay(scale=55)), str(tmp_path)
    )
    save_model(spark, HAND_DERIVED, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == HAND_DERIVED
    assert load_model(spark, older_version_path) == CostModel(TimeDecay(scale=55))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "shared"}
            )
        )
        == "shared"
    )
