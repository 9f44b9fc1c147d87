import pytest
from pyspark.sql import functions as F

from sensorflow.operators.alerts import jump_alerts
from sensorflow.plans import alerts as plans
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def test_jump_alert_edge_cases(spark):
    rows = [(1, "k", 10.0), (2, "k", 20.0), (3, "k", 29.5), (4, "k", 5.0),
            (5, "n", 1.0), (6, "n", float("nan")), (7, "n", 50.0), (8, "n", 80.0),
            (9, None, 1.0), (10, "n", None), (11, "n", 69.9)]
    df = spark.createDataFrame(rows, "seq long, id string, temperature double")
    got = sorted(tuple(r) for r in jump_alerts(df).collect())
    assert got == [(2, "k", 10.0, 20.0), (4, "k", 29.5, 5.0), (8, "n", 50.0, 80.0),
                   (11, "n", 80.0, 69.9)]


@pytest.mark.parametrize("scale", ["0.001", "0.01"])
def test_jump_alert_matches_sql(spark, scale):
    folder = sf_dir(scale)
    assert_same_rows(plans.temperature_jump_alert(spark, folder), folder,
                     plans.TEMPERATURE_JUMP_ALERT_SQL)


def test_jump_alert_chunked_matches_sql(spark, small_chunks):
    folder = sf_dir("0.001")
    n = assert_same_rows(plans.temperature_jump_alert(spark, folder), folder,
                         plans.TEMPERATURE_JUMP_ALERT_SQL)
    assert n > 0
