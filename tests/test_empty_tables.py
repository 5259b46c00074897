"""Test query behavior on empty input tables."""

import pytest

from tests.helpers import write_tables
from vialflow.catalog import get_all_queries
from vialflow.schema import TABLE_SCHEMAS

QUERIES_REQUIRING_TRAINING = (
    "full_refresh_job",
    "expiry_prediction_job",
    "expiry_holdout_metrics",
    "expiry_saved_model_scoring",
    "expiry_error_by_month",
    "expiry_feature_importance",
    "expiry_depth_search",
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.mark.parametrize("name", QUERIES_REQUIRING_TRAINING)
def test_training_on_empty_tables_raises_descriptive_error(spark, empty_dir, name):
    with pytest.raises(
        ValueError, match="needs an order that has an order date and an expiry date"
    ):
        get_all_queries()[name](spark, empty_dir)
