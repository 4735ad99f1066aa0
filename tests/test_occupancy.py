"""Test daily occupancy when the number of hospital-day rows exceeds the per-task row target."""

from datetime import timedelta

from tests.support.clinic import CLINIC_TABLES, NOON
from tests.support.tables import (
    collect_column,
    make_database,
    get_max_partition_size,
    settings,
)
from wardflow.analytics.stays import daily_occupancy
from wardflow.session import ROWS_PER_TASK_KEY


def test_occupancy_partition_count_scales_with_calendar_size(spark):
    hospitals = [(n, "Hillside", None, None) for n in range(2000)]
    admissions = [
        (n, NOON + timedelta(days=n), None, "Active", 31, 21, 101) for n in range(40)
    ]
    with settings(spark, {ROWS_PER_TASK_KEY: 4000}):
        occupancy_df = daily_occupancy(
            make_database(
                spark,
                **{**CLINIC_TABLES, "hospital": hospitals, "admission": admissions}
            )
        )
    assert get_max_partition_size(occupancy_df) < 6000
    assert collect_column(
        occupancy_df.where("hospital_id = 1").orderBy("day"), "in_house"
    ) == list(range(1, 41))
