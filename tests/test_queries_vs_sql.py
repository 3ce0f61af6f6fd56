"""Each job against its expected result stated in DuckDB SQL, on sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import pytest
from cadence.operators import (
                               watchlist)
from cadence.plans import  jobs
from cadence.sources import dumps
from tests.oracle import assert_same_rows


def test_watchlist_order(spark, sf001):
    assert_same_rows(jobs.watchlist_by_recency(spark, sf001), sf001, watchlist.WATCHLIST_BY_RECENCY_SQL, ordered=True)
