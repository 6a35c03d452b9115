"""The saved snapshot: whole blocks, one row per person, and nothing known from after its year."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from givesnap.plans import snapshot as X


def test_joins_copy_every_feature_block_as_one_column(spark):
    households = spark.createDataFrame([("a",), ("b",)], "household_id string")
    gifts = spark.createDataFrame([("a", 1, None)], "household_id string, gifts int, largest int")
    flags = spark.createDataFrame([("b", "Y")], "household_id string, flag string")
    group = X._household_group(households, [gifts, flags], set())
    assert len(group.columns) == 3
    rows = X._unpacked(group)
    assert rows.columns == ["household_id", "gifts", "largest", "flag"]
    assert sorted(map(tuple, rows.collect())) == [("a", 1, None, None), ("b", None, None, "Y")]
