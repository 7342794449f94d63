"""Test that every named query with reference SQL matches that SQL exactly and uses a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from afterclick.operators import containment
from afterclick.plans import get_reference_sql, get_named_queries
from tests.comparing import assert_matches_sql, get_physical_plan, recorded_plans
from tests.datasets import LARGE_DATA_CONF, make_edge_case_tables, write_data_folder

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if get_reference_sql(query)
}
QUERIES_WITH_SKEW_HANDLING = [
    "article_conversion",
    "article_excess_pairs",
    "audit_labels",
    "compare_blocking_schemes",
    "compare_location_rules",
    "cookie_account_matches",
    "cross_validate_threshold",
    "daily_conversion_by_device",
    "intent_time_by_device",
    "link_errors",
    "location_similarity",
    "metrics_by_segment",
    "recover_links_by_reader",
    "reversed_time_control",
    "stream_link_accuracy",
    "threshold_sweep",
    "true_share_rank",
    "unlinked_posts",
]


@pytest.fixture(scope="class")
def checks(request, spark):
    """Yield a future per selected query in the class. Checks run concurrently because planning dominates runtime."""
    data_dir = request.getfixturevalue(request.cls.folder)

    def check_query(name):
        session = spark.newSession()
        for key, value in request.cls.settings.items():
            session.conf.set(key, value)
        with recorded_plans(session) as plans:
            result = QUERIES[name](session, data_dir)
            plans.record(result)
        assert_matches_sql(result, data_dir, get_reference_sql(QUERIES[name]))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", "\n".join(plans)
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(check_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


class TestOnAwkwardRows:
    folder, settings = "awkward_dir", LARGE_DATA_CONF

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, checks, name):
        checks[name].result()


class TestOnEmptyTables(TestOnAwkwardRows):
    folder, settings = "empty_dir", {}


@pytest.mark.usefixtures("crowded")
class TestWithCrowdedCells:
    folder, settings = "awkward_dir", {}

    @pytest.mark.parametrize("name", QUERIES_WITH_SKEW_HANDLING)
    def test_query(self, checks, name):
        checks[name].result()


def test_delay_band_filters_are_pushed_down_to_scan(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["intent_time_profile"](spark, awkward_dir))
    assert (
        "GreaterThanOrEqual(t_intent_time,-605), LessThanOrEqual(t_intent_time,1200)"
        in plan
    )
    assert "ReadSchema: struct<t_intent_time:bigint>" in plan


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("evaluate_classifiers", "userid|post_id"),
        ("article_excess_pairs", "user|city|device|dvce"),
    ],
)
def test_unused_columns_are_pruned(spark, awkward_dir, name, unread):
    read_schemas = re.findall(
        "ReadSchema: (.*)", get_physical_plan(QUERIES[name](spark, awkward_dir))
    )
    assert read_schemas and not re.search(unread, " ".join(read_schemas))


def test_plans_are_recorded_before_checkpointing(spark, awkward_dir):
    with recorded_plans(spark) as plans:
        result = QUERIES["link_cost_based"](spark, awkward_dir)
    assert "Join" not in get_physical_plan(result) and any(
        "Join" in plan for plan in plans
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("most_cities", [200_000, 2])
def test_substrings_are_shuffled_only_when_cities_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, most_cities
):
    monkeypatch.setattr(containment, "MOST_BROADCAST_CITIES", most_cities)
    query = QUERIES["estimate_field_weights"]
    with recorded_plans(spark) as plans:
        plans.record(result := query(spark, awkward_dir))
    assert ("hashpartitioning(piece" in "".join(plans)) == (most_cities == 2)
    assert len(re.findall(r"\) Scan parquet", "".join(plans))) <= 4
    assert_matches_sql(result, awkward_dir, get_reference_sql(query))


def test_attribute_dependence_reports_zeros_for_empty_dataset(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, {"raw_shares": make_edge_case_tables()["raw_shares"]}
    )
    rows = QUERIES["attribute_dependence"](spark, data_dir).collect()
    assert len(rows) == 20
    assert [row[3:] for row in rows if row.dataset == "synth"] == [(0, 0.0)] * 10
