"""Default timestamps for query parameters."""

# Default as-of time for reports.
REPORT_TIME = "2025-04-10T12:00:00Z"

# Arrival-time cutoffs that split the recorded events into three loads.
LOAD_ENDS = ("2025-03-24T00:00:00Z", REPORT_TIME)

# Replayed streams are stopped and restarted at these arrival times.
STREAM_STOPS = LOAD_ENDS[:1]

# Retention cutoff (inclusive): events expire, and customers who had churned by then are erased.
RETENTION_HORIZON = "2025-03-24T00:00:00Z"

# Training data cutoff (inclusive), one week before the report time.
TRAINING_END = "2025-04-03T12:00:00Z"

# Start of the outage volume forecast.
FORECAST_START = "2025-04-07T00:00:00Z"
