"""Reporting thresholds for classifying delays and separating trip runs, in seconds."""

LATE_THRESHOLD_SECONDS = 300
EARLY_THRESHOLD_SECONDS = -60

# Trip IDs are reused daily, so an inactivity gap longer than this starts a new run.
RUN_GAP_SECONDS = 3 * 3600

# Larger delays are feed errors, such as a wrong service day, and would dominate any fitted model.
MAX_PLAUSIBLE_DELAY_SECONDS = 2 * 3600
