"""Compare approximate aggregates with exact results and evaluate models on held-out data."""

from datetime import date
from math import isfinite

import pytest

from tests.support.tables import (
    assert_same_rows,
    collect_column,
    make_database,
    get_max_partition_size,
    collect_dicts,
    run_sql,
    settings,
)
from wardflow.analytics.estimates import estimate_distinct_patients
from wardflow.plans import history
from wardflow.session import ROWS_PER_TASK_KEY
from wardflow.sources.snapshots import Snapshot


@pytest.fixture(params=["crowded", "medium"])
def source(request):
    return request.getfixturevalue(request.param)


def test_doctor_sketches_per_partition_are_bounded(spark):
    admissions_df = spark.range(60_000).selectExpr(
        "id % 7 AS patient_id", "least(id div 10, 4000) AS doctor_id", "1 AS bed_id"
    )
    with settings(spark, {ROWS_PER_TASK_KEY: 4000}):
        estimates_df = estimate_distinct_patients(
            make_database(spark).replace(admission=admissions_df)
        )
    assert get_max_partition_size(estimates_df) < 400
    expected = [(doctor_id, 10, 7) for doctor_id in range(4000)] + [(4000, 20_000, 7)]
    assert (
        sorted(
            (row["scope_id"], row["admissions"], row["patients"])
            for row in collect_dicts(estimates_df)
        )
        == expected
    )


@pytest.mark.side_by_side
def test_length_of_stay_model_beats_global_median_baseline(spark, medium, output):
    predictions = collect_column(
        history.predict_length_of_stay(spark, medium, output), "predicted_days"
    )
    assert (
        len(predictions)
        == run_sql(
            medium, "FROM admission WHERE admission_date >= '2025-05-01'"
        ).num_rows
    )
    metrics = Snapshot.open(spark, output).read("stay_prediction_error").first()
    assert metrics.model_error < 0.85 * metrics.baseline_error


@pytest.mark.side_by_side
def test_forecast_beats_per_hospital_mean_baseline(spark, medium, output):
    rows = collect_dicts(history.forecast_admissions(spark, medium, output))
    sql = """
        SELECT hospital_id, day, count(admission_id) AS actual
        FROM (SELECT hospital_id, DATE '2025-06-03' + unnest(range(28))::INT AS day FROM hospital)
        LEFT JOIN (SELECT hospital_id, admission_id, admission_date::DATE AS day
                   FROM admission JOIN bed USING (bed_id) JOIN ward USING (ward_id)) USING (hospital_id, day)
        GROUP BY ALL
    """
    assert all(
        isfinite(forecast) and forecast >= 0
        for forecast in [row.pop("forecast") for row in rows]
    )
    assert_same_rows(rows, run_sql(medium, sql).to_pylist())
    metrics = Snapshot.open(spark, output).read("admission_forecast_error").first()
    assert metrics.model_error < 0.9 * metrics.baseline_error
