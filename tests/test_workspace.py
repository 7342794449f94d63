"""Test that a scratch scope deletes only the folders created within it."""

import pytest

from afterclick.sources import files
from afterclick.sources.workspace import make_scratch_folder, scratch_scope


def test_scratch_folder_is_deleted_when_its_own_scope_exits(spark):
    unscoped_dir = make_scratch_folder(spark, "earlier")
    with scratch_scope(spark):
        outer_dir = make_scratch_folder(spark, "outer")
        with scratch_scope(spark):
            inner_dir = make_scratch_folder(spark, "inner")
        second_outer_dir = make_scratch_folder(spark, "later")
        assert [
            files.exists(spark, folder)
            for folder in (outer_dir, inner_dir, second_outer_dir)
        ] == [True, False, True]
    assert [
        files.exists(spark, folder)
        for folder in (unscoped_dir, outer_dir, second_outer_dir)
    ] == [True, False, False]


def test_scratch_scope_cleans_up_on_exception(spark):
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        folder = make_scratch_folder(spark, "failed")
        raise ZeroDivisionError
    assert not files.exists(spark, folder)
    assert "/scope-" not in make_scratch_folder(spark, "later")
