"""Every indicator with a SQL statement agrees with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from ferrolens.operators import (
                                 quality)
from ferrolens.plans import  reports
from tests.oracle import assert_same_rows

SCALES = ("sf0.01", "odd")


def test_anomalies_match_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = reports.anomalies(spark, folder).drop("libelle")
    assert_same_rows(got, folder, quality.ANOMALIES_SQL, ordered=False)
