"""Data-quality checks against reference SQL, and injected faults that they must find."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import queries as Q
from starmart.plans import quality as Qa
from tests.oracle import assert_same_rows

QUALITY_SQL = {
    "check_primary_key": Qa.CHECK_PRIMARY_KEY_SQL,
    "check_unique": Qa.CHECK_UNIQUE_SQL,
    "check_foreign_keys": Qa.CHECK_FOREIGN_KEYS_SQL,
    "duplicate_sales": Qa.DUPLICATE_SALES_SQL,
    "price_mismatches": Qa.PRICE_MISMATCHES_SQL,
    "sale_outside_product_life": Qa.SALE_OUTSIDE_PRODUCT_LIFE_SQL,
    "category_variants": Qa.CATEGORY_VARIANTS_SQL,
    "conform_staged": Qa.CONFORM_STAGED_SQL,
}


@pytest.mark.parametrize("name", list(QUALITY_SQL))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_quality_matches_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    assert_same_rows(getattr(Q, name)(spark, data), data, QUALITY_SQL[name])


def test_injected_key_faults_are_found(spark, tiny):
    st = Q.staged(spark, tiny)
    store = Q._wh(spark, tiny, "wh_store")
    supplier = Q._wh(spark, tiny, "wh_supplier")
    broken = st.unionByName(st.limit(1)).unionByName(
        st.limit(1).withColumn("id", F.lit(-1).cast("bigint")).withColumn("sale_product_id", F.lit(None).cast("int"))
    )
    found = {(r.key_name, r.key_value) for r in Qa.check_primary_key(broken, store, supplier).collect()}
    first_id = str(st.limit(1).first().id)
    assert ("staged_sales.id", first_id) in found
    assert ("staged_sales.sale_product_id", None) in found
    with pytest.raises(Qa.ValidationError):
        Qa.require_no_violations(Qa.check_primary_key(broken, store, supplier), "keys")
