"""Tests for looking up a row by position without assigning row numbers or block labels."""

import pytest

from panelcast.operators import series


@pytest.mark.parametrize("position", [1, 137, 400, 500])
def test_row_at_finds_row_with_few_boundaries_per_pass(
    spark, tiny_pieces, monkeypatch, position
):
    monkeypatch.setattr(series, "CUTS_PER_PASS", 3, raising=False)
    monkeypatch.setattr(
        series.Blocks, "label", lambda *args: pytest.fail("every row searched all cuts")
    )
    df = spark.range(0, 500, 1, 3).selectExpr("string(id % 13) AS name", "id")
    assert (
        series.row_at(df, ("name", "id"), position)
        == sorted(df.collect())[position - 1]
    )
