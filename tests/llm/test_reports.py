"""Test reports against their reference SQL on edge-case, sample and empty tables."""

import re

import pytest

from afterclick.llm import queries
from afterclick.plans import get_reference_sql
from tests.comparing import assert_matches_sql, recorded_plans

WITH_SQL = [
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.url_verdicts,
    queries.near_duplicate_groups,
    queries.common_lines,
]
WITHOUT_SQL = {
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.document_token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean,outliers:string"
    ),
    queries.training_mixture: (
        "doc_id:bigint,source:string,lang:string,topic:string,n_tokens:bigint,probability:double,kept:boolean"
    ),
}
REPORTS_WITHOUT_UDFS = [
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.training_mixture,
]


def run_and_check_plans(report, spark, data_dir):
    with recorded_plans(spark) as plans:
        result = report(spark, data_dir)
        plans.record(result)
    forbidden_operators = (
        "Python|Pandas|Arrow|ExistingRDD"
        if report in REPORTS_WITHOUT_UDFS
        else "BatchEvalPython"
    )
    assert not re.search(
        f"CartesianProduct|NestedLoopJoin|{forbidden_operators}", "\n".join(plans)
    )
    return result


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "tiny_dir", "empty_corpus_dir"])
@pytest.mark.parametrize("report", WITH_SQL)
def test_report_matches_reference_sql(spark, request, report, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        run_and_check_plans(report, spark, data_dir),
        data_dir,
        get_reference_sql(report),
    )


@pytest.mark.parametrize("report", WITHOUT_SQL)
def test_empty_corpus_returns_empty_report_with_expected_schema(
    spark, empty_corpus_dir, report
):
    result = run_and_check_plans(report, spark, empty_corpus_dir)
    assert result.schema.simpleString() == f"struct<{WITHOUT_SQL[report]}>"
    assert result.collect() == []
