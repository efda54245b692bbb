"""Each job with a reference SQL statement returns exactly what DuckDB computes
from the same landed tables."""

import pytest

from ledgerspark.operators import changes, fraud
from ledgerspark.plans import loan_history
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_fraud_features_match_reference_sql(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    assert_same(fraud.fraud_features_job(spark, root), duck(root), fraud.FRAUD_FEATURES_SQL)
