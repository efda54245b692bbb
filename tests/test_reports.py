"""Reports that no reference SQL covers, against plain versions."""

import collections
import datetime

import pytest

from ledgerspark.operators import fraud
from ledgerspark.plans.views import Warehouse


@pytest.mark.parametrize("kind", ["random_forest", "boosted_trees"])
def test_other_fraud_models_learn_a_plain_rule(spark, kind):
    """Made-up training rows in which transfers at night are fraud."""
    rows = [(float(i), 1.0, 2024, 1, 1 + i % 28, i % 24, 0, "ATM Card", f"purpose {i % 3}", int(i % 24 < 5)) for i in range(600)]
    table = spark.createDataFrame(
        rows, "amount double, surplus double, year int, month int, day int, hour int, minute int, method string, type string, isFraud int"
    ).coalesce(1)
    assert fraud.predict(fraud.fit_fraud_model(table, kind), table).where("prediction = isFraud").count() > 580


def test_fraud_model_with_many_purposes(spark):
    """Made-up training rows with 1,500 distinct purposes."""
    rows = [(float(i), 1.0, 2024, 1, 1 + i % 28, i % 24, 0, "ATM Card", f"purpose {i % 1500}", int(i % 24 < 5)) for i in range(3000)]
    table = spark.createDataFrame(
        rows, "amount double, surplus double, year int, month int, day int, hour int, minute int, method string, type string, isFraud int"
    )
    model = fraud.fit_fraud_model(table)
    assert len(fraud.model_inputs(model)) == len(fraud.NUMBERS) + 1 + 1500
    scored = fraud.predict(model, table)
    assert scored.where("prediction = isFraud").count() > 2900
