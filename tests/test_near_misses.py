"""Test near-miss locations against a reference Levenshtein distance over code points, using synthetic misspellings."""

import random
from collections import defaultdict

import pytest

from afterclick.plans import common_sql, preparation
from tests.comparing import assert_same_rows, run_sql
from tests.datasets import make_edge_case_tables, write_data_folder


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def misspelt_dir(tmp_path_factory):
    """Write random place names from a small alphabet of 1- to 4-byte characters, so many are a few edits apart."""
    rng = random.Random(4)
    tables = make_edge_case_tables()

    def random_name():
        return "".join(rng.choices("aÉ雲🌍", k=rng.randint(3, 7)))

    tables["raw_shares"] = [
        (*row[:6], random_name(), row[7]) for row in tables["raw_shares"]
    ]
    tables["raw_posts"] = [
        (*row[:5], random_name(), row[6]) for row in dict.fromkeys(tables["raw_posts"])
    ]
    return write_data_folder(tmp_path_factory.mktemp("misspelt"), tables)


@pytest.mark.parametrize(
    "folder", ["awkward_dir", "misspelt_dir", "sample_dir", "empty_dir"]
)
def test_near_miss_locations_match_reference_edit_distance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    candidates_sql = f"""
        WITH {common_sql.LOG_PAIRS_CTE}
        SELECT lower(geo_city), lower(user_location), t_id FROM pairs
        WHERE d > 0 AND d < 300 AND loc = 0 AND length(geo_city) >= 5 AND user_location IS NOT NULL"""
    post_ids_by_names = defaultdict(list)
    for city, location, t_id in run_sql(data_dir, candidates_sql):
        post_ids_by_names[city, location].append(t_id)
    distance_rows = [
        (*names, edit_distance(*names), len(ids), len(set(ids)))
        for names, ids in post_ids_by_names.items()
    ]
    expected = [row for row in distance_rows if row[2] <= 2]

    assert bool(expected) == (folder != "empty_dir")
    assert_same_rows(preparation.near_miss_locations(spark, data_dir), expected)
