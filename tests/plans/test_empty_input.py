"""On empty input, reports with a fixed set of rows still return those rows; all others return no rows."""

import pytest

from headworks.jobs import JOBS
from headworks.learning.estimators import NoTrainingDataError
from headworks.sources.schemas import RAW_TABLES

EXPECTED_ROWS = {
    "raw_table_profile": sum(len(table.columns) for table in RAW_TABLES.values()),
    "star_schema_key_check": 24,
    "nrw_correlation_matrix": 16,
    "complaint_drivers": 2,
    "tanker_rule_metrics": 2,
    "flood_duration_t_test": 1,
    "slum_equity_gap": 1,
    "tanker_score_auc": 1,
    "anomaly_oversampling": 0,
    "approx_wards_affected": 0,
    "complaint_ward_hotspots": 0,
    "stream_ward_status": 0,
    "training_table_full": 0,
    "ward_access_clusters": 0,
}


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_row_count_on_empty_input(spark, empty_input, job):
    assert len(JOBS[job](spark, empty_input).collect()) == EXPECTED_ROWS[job]


def test_model_raises_no_training_data_error_on_empty_input(spark, empty_input):
    with pytest.raises(NoTrainingDataError, match="burst_label"):
        JOBS["pipe_burst_risk"](spark, empty_input)
