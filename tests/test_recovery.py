"""Check that row-numbering and iterative jobs return the same result after losing shuffle output."""

import pytest

from tallyward import catalog
from tests.support import assert_matches_sql


def lose_all_shuffle_output(spark) -> None:
    """Simulate executor loss by unregistering the executor's shuffle map outputs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "name", ["utilization_tiles", "provider_concentration", "patient_identity_clusters"]
)
def test_result_is_correct_after_shuffle_output_loss(
    spark_as_if_large, messy_clinic, name
):
    result_df = catalog.get_all_jobs()[name](spark_as_if_large, messy_clinic)
    result_df.collect()
    lose_all_shuffle_output(spark_as_if_large)
    assert_matches_sql(result_df, messy_clinic, name)
