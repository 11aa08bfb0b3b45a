"""Histories, key conflicts, profile, resends and revenue reconciliation against reference SQL."""

from __future__ import annotations

import pytest

from starmart import queries as Q
from starmart.plans import analytics as A
from starmart.plans import history as H
from starmart.plans import landing_jobs as L
from starmart.plans import quality as Qa
from tests.oracle import assert_same_rows

MORE_SQL = {
    "product_price_history": H.PRODUCT_PRICE_HISTORY_SQL,
    "key_conflicts": Qa.KEY_CONFLICTS_SQL,
    "staged_profile": Qa.STAGED_PROFILE_SQL,
    "landing_resends": L.LANDING_RESENDS_SQL,
    "revenue_reconciliation": A.REVENUE_RECONCILIATION_SQL,
}


@pytest.mark.parametrize("name", list(MORE_SQL))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    assert_same_rows(getattr(Q, name)(spark, data), data, MORE_SQL[name])


def test_reconciliation_matches(spark, small):
    assert all(r.matches for r in Q.revenue_reconciliation(spark, small).collect())
