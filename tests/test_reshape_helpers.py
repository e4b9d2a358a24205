"""Small reshaping operators: live-parent joins, renaming, EAV pivots and
sorted concatenation, on rows built here (including nulls and repeats)."""

import pytest

from starmart.operators.reshape import concat_sorted, join_live, pivot_eav, project_rename


def test_join_live_keeps_left_rows(spark):
    a = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id long, p long")
    b = spark.createDataFrame([(10, "x", None), (20, "y", "2024-01-01")], "p long, v string, d string")
    assert sorted(tuple(r) for r in join_live(a, b, "p", "d").select("id", "v").collect()) == [
        (1, "x"), (2, None), (3, None)]


def test_project_rename_rejects_unknown(spark):
    a = spark.createDataFrame([(1, 2)], "x long, y long")
    assert project_rename(a, {"k": "x", "y": "y"}, drop=["y"]).columns == ["k"]
    with pytest.raises(ValueError):
        project_rename(a, {"k": "z"})


def test_pivot_eav_greatest_value_and_field_folding(spark):
    rows = [(1, "Gender", "F"), (1, "gender  ", "Female"), (1, "Legacy", "x"), (2, "Legacy", "y"),
            (3, "Gender", None), (3, "Gender", "M"), (3, "Gender", "M")]
    df = spark.createDataFrame(rows, "e long, f string, v string")
    got = {r.id: r.gender for r in pivot_eav(df, "e", "f", "v", ["Gender"], "id").collect()}
    assert got == {1: "Female", 2: None, 3: "M"}


def test_concat_sorted_keeps_repeats_and_skips_nulls(spark):
    rows = [(1, "b"), (1, "a"), (1, "b"), (1, None), (2, None), (3, "Z"), (3, "a")]
    df = spark.createDataFrame(rows, "k long, v string")
    got = {r.k: r.joined for r in concat_sorted(df, "k", "v").collect()}
    assert got == {1: "a, b, b", 2: None, 3: "Z, a"}
