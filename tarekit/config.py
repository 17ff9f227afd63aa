"""Domain constants: code lists, lookups and thresholds.

The values are the warehouse's business rules; every operator takes them as
defaults so a caller can override them.
"""

from __future__ import annotations

# Device statuses and shifts accepted at routing time (exact, case-sensitive).
KNOWN_STATUSES = ("OK", "CALIB_WARN", "FAULT")
KNOWN_SHIFTS = ("DAY", "EVENING", "NIGHT")

# Sites accepted by the staging data test.
KNOWN_SITES = ("SITE_A", "SITE_B", "SITE_C", "SITE_D")

# Reject reasons, in the order they are tested; the first that applies wins.
REJECT_REASONS = (
    "MALFORMED_JSON",
    "NULL_KEY_FIELD",
    "NEGATIVE_WEIGHT",
    "GROSS_LT_TARE",
    "UNKNOWN_STATUS",
    "UNKNOWN_SHIFT",
    "OTHER",
)

# Site lookup: site_id -> (site_name, region). Other sites keep their id as
# the name and get region "Unknown".
SITE_ATTRIBUTES = {
    "SITE_A": ("Charlotte Plant", "Southeast"),
    "SITE_B": ("Atlanta Facility", "Southeast"),
    "SITE_C": ("Houston Depot", "South"),
    "SITE_D": ("Nashville Hub", "Southeast"),
}
UNKNOWN_REGION = "Unknown"

# Material lookup: material_code -> material_category. Anything else is
# "Unknown".
MATERIAL_CATEGORIES = {
    "STEEL_COIL": "Ferrous Metal",
    "ALUMINUM_BILLET": "Non-Ferrous Metal",
    "COPPER_WIRE": "Non-Ferrous Metal",
    "PLASTIC_PELLET": "Polymer",
    "RUBBER_BLOCK": "Elastomer",
}
UNKNOWN_CATEGORY = "Unknown"

# Device status -> calibration state.
CALIBRATION_STATES = {
    "OK": "CALIBRATED",
    "CALIB_WARN": "DUE_SOON",
    "FAULT": "UNCALIBRATED",
}

# Rated capacity in kg by the number in the third dash-separated token of the
# device id (SCL-<site>-<NN>); any other number, or none, gives 0 (unknown).
CAPACITY_BY_MODEL = {1: 5000, 2: 10000, 3: 2000}

# Quality flags on the clean layer.
GROSS_MIN_KG = 1.0
GROSS_MAX_KG = 15000.0
NET_TOLERANCE_KG = 0.01
LATE_AFTER_SECONDS = 5 * 60

# Shift boundaries by UTC hour: [6, 14) DAY, [14, 22) EVENING, else NIGHT.
DAY_SHIFT_START_HOUR = 6
EVENING_SHIFT_START_HOUR = 14
NIGHT_SHIFT_START_HOUR = 22

# Threshold audits: a check fails only when its value is strictly above.
MAX_REJECT_RATE = 0.10
MAX_NULL_RATE = 0.01
MAX_FRESHNESS_LAG_S = 600.0
MAX_GOLD_GAP = 0.05
EMPTY_FRESHNESS_LAG_S = 9999.0

# Stream settings.
INGEST_WATERMARK = "30 seconds"
THROUGHPUT_WINDOW_SECONDS = 5 * 60

# Dashboard defaults: an empty site choice means this site alone.
DEFAULT_SITE_WHEN_EMPTY = "SITE_A"
RECENT_THROUGHPUT_ROWS = 288
LATEST_WEIGHTS_ROWS = 500

# Bronze Parquet files are sized towards this many bytes.
TARGET_FILE_BYTES = 128 * 1024 * 1024

# Run clock used when a job is not given one. Jobs never read the wall clock
# implicitly: a fixed clock keeps reruns reproducible and idempotent, and a
# scheduler passes its own logical run time instead.
DEFAULT_RUN_CLOCK = "2024-04-05 00:00:00"

# Seconds between broker time and the silver processing stamp when the stamp
# is derived from the arrival instead of the processing clock.
SILVER_STAMP_DELAY_S = 1
