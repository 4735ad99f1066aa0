"""DuckDB SQL for the expected final results of the streaming jobs, regardless of micro-batch boundaries."""

from wardflow.plans.reports_sql import DAILY_COUNTS
from wardflow.plans.requests_sql import STOCK_ALERTS, requests
from wardflow.plans.staffing_sql import FATIGUE_EVENTS

STREAM_STOCK_ALERTS = STOCK_ALERTS

STREAM_FATIGUE = FATIGUE_EVENTS

STREAM_DAILY_STATS = DAILY_COUNTS

STREAM_BED_STATUS = f"""
SELECT b.bed_id, coalesce(r.status, b.status) AS status, seq AS last_seq, ts AS changed_at
FROM bed b LEFT JOIN {requests("set_bed_status")} r
    ON r.bed_id = b.bed_id AND r.status IN ('Available', 'Occupied', 'Maintenance')
QUALIFY row_number() OVER (PARTITION BY b.bed_id ORDER BY seq DESC) = 1
"""

STREAM_UNREAD_ALERTS = f"""
SELECT notification_id, message, type, created_at
FROM notification ANTI JOIN {requests("dismiss_alert")} USING (notification_id)
WHERE NOT is_read
"""
