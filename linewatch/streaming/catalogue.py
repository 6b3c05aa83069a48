"""Registry of streaming jobs, keyed by CLI name."""

from linewatch.streaming.alarms import AlarmSessions, ChangeAlarms
from linewatch.streaming.downtime import DowntimeList, DowntimeNotices, ServiceStates
from linewatch.streaming.job import StreamJob
from linewatch.streaming.outages import (
    BusinessDowntimeStats,
    LongOutageAlerts,
    OutageFeed,
)
from linewatch.streaming.reports import DistinctReports, LateReportRouter, StatusWindows

LIVE_JOBS: dict[str, type[StreamJob]] = {
    "service_states": ServiceStates,
    "downtime_list": DowntimeList,
    "downtime_notices": DowntimeNotices,
    "outage_feed": OutageFeed,
    "long_outage_alerts": LongOutageAlerts,
    "business_downtime_stats": BusinessDowntimeStats,
    "status_windows": StatusWindows,
    "distinct_reports": DistinctReports,
    "late_reports": LateReportRouter,
    "alarm_sessions": AlarmSessions,
    "change_alarms": ChangeAlarms,
}
