"""Column names and the upload header vocabulary of the charge tables."""

from __future__ import annotations

# Measures (numbers) and categories (text) of a charge row.
MEASURES = ("discharges", "charges", "payments", "rate")
PROFILED_MEASURES = ("discharges", "charges", "payments", "rate", "avg_stay_days")
CATEGORIES = ("drg_code", "definition", "classification", "provider", "state", "region")
FILTER_CATEGORIES = ("classification", "definition", "drg_code", "state", "region")
VALUE_COUNT_CATEGORIES = ("classification", "state", "region")

# Columns that identify a row version rather than describe it.
ID_COLUMNS = ("record_id", "upload_id", "provider_id", "reported_at", "loaded_at")

CHARGE_RECORD_COLUMNS = (
    "record_id", "upload_id", "drg_code", "definition", "classification", "provider_id",
    "provider", "state", "region", "discharges", "charges", "payments", "rate",
    "avg_stay_days", "reported_at", "loaded_at",
)

# Upload header titles and the column each one fills.  Titles are matched exactly.
TITLE_TO_COLUMN = {
    "DRG Code": "drg_code",
    "Medical Definition": "definition",
    "Total Discharges": "discharges",
    "Provider Name": "provider",
    "Provider State": "state",
    "Hospital Referral Region": "region",
    "Medical Classification": "classification",
    "Average Covered Charges": "charges",
    "Average Total Payments": "payments",
    "Reimbursement Rate": "rate",
}
# Rate and classification can be derived, so a file may omit them.
OPTIONAL_TITLES = ("Reimbursement Rate", "Medical Classification")
REQUIRED_TITLES = tuple(t for t in TITLE_TO_COLUMN if t not in OPTIONAL_TITLES)

# Field texts that mean "missing" in an upload.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Words that switch a category filter off.
FILTER_OFF_WORDS = ("All", "All States")

CONFORMED_COLUMNS = (
    "drg_code", "definition", "classification", "provider", "state", "region",
    "discharges", "charges", "payments", "rate",
)
