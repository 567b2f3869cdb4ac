"""Test that text operators return the same result after lost shuffle output is recomputed."""

import pytest

from tallyward.llm import queries
from tests.support import assert_same_rows
from tests.test_recovery import lose_all_shuffle_output


@pytest.mark.parametrize(
    "job",
    [
        queries.deduplicate_passages,
        queries.language_model_scores,
        queries.extract_pages,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark_as_if_large, small_clinic, job
):
    result = job(spark_as_if_large, small_clinic)
    expected = result.collect()
    lose_all_shuffle_output(spark_as_if_large)
    assert_same_rows(result.collect(), expected)
