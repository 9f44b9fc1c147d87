"""Session settings."""

from sensorflow.session import ADVISORY_SIZE, prepare


def test_shuffled_partitions_stay_small_unless_the_user_chose_a_size(spark):
    own = spark.newSession()
    own.conf.unset(ADVISORY_SIZE)
    assert prepare(own).conf.get(ADVISORY_SIZE) == "16m"
    own.conf.set(ADVISORY_SIZE, "8m")
    assert prepare(own).conf.get(ADVISORY_SIZE) == "8m"
