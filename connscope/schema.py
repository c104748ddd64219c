"""Column lists and fixed vocabularies of the connection-record data model."""

from __future__ import annotations

# The four categorical text columns of a connection record.
CATEGORICAL_COLUMNS = ["protocol_type", "service", "flag", "class"]

# The 23 integer-valued features, in record order.
INTEGER_COLUMNS = [
    "duration", "src_bytes", "dst_bytes", "land", "wrong_fragment",
    "urgent", "hot", "num_failed_logins", "logged_in", "num_compromised",
    "root_shell", "su_attempted", "num_root", "num_file_creations",
    "num_shells", "num_access_files", "num_outbound_cmds",
    "is_host_login", "is_guest_login", "count", "srv_count",
    "dst_host_count", "dst_host_srv_count",
]

# The 15 rate features, in record order.
RATE_COLUMNS = [
    "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate",
    "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate",
    "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate",
    "dst_host_serror_rate", "dst_host_srv_serror_rate",
    "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
]

NUMERIC_COLUMNS = INTEGER_COLUMNS + RATE_COLUMNS

# The 41 features every raw file must carry; labeled files also carry "class".
FEATURE_COLUMNS = ["protocol_type", "service", "flag"] + NUMERIC_COLUMNS

# The 42 record columns compared by deduplication, in output order.
RECORD_COLUMNS = CATEGORICAL_COLUMNS + NUMERIC_COLUMNS

# Landing metadata: never part of a record.
REC_ID = "rec_id"
BATCH_ID = "batch_id"
SOURCE_RANK = "source_rank"
ORDER_KEY = [SOURCE_RANK, REC_ID]

LABELED_RANK = 0
UNLABELED_RANK = 1
UNLABELED_CLASS = "unlabeled"
ANOMALY = "anomaly"
NORMAL = "normal"

# The seven columns derived by feature engineering.
DERIVED_COLUMNS = [
    "total_traffic", "traffic_category", "threat_level",
    "connection_category", "risk_score", "attack_severity", "record_index",
]

# Column order of the cleaned, scored table.
CLEANED_COLUMNS = (
    ["record_index", REC_ID, SOURCE_RANK]
    + RECORD_COLUMNS
    + ["total_traffic", "traffic_category", "threat_level",
       "connection_category", "risk_score", "attack_severity"]
)

# The 49 record and derived columns counted by the quality measures
# (landing metadata excluded).
QUALITY_COLUMNS = RECORD_COLUMNS + DERIVED_COLUMNS

# Column order of an export: the record as landed, then what was derived.
EXPORT_COLUMNS = (
    ["duration", "protocol_type", "service", "flag"] + INTEGER_COLUMNS[1:21]
    + RATE_COLUMNS[:7] + INTEGER_COLUMNS[21:] + RATE_COLUMNS[7:] + ["class"] + DERIVED_COLUMNS
)

# The six dimensions a dashboard selection can filter on.
SELECTION_DIMENSIONS = [
    "protocol_type", "service", "class", "threat_level", "traffic_category", "flag",
]
ALL = "All"

# Text tokens read as a missing cell, compared against the whole cell text
# (the usual CSV reader defaults for "not available").
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]

# Traffic bands cut at these quantiles of total traffic.
TRAFFIC_CUT_PROBS = (0.33, 0.66)
LOW_TRAFFIC, MEDIUM_TRAFFIC, HIGH_TRAFFIC = "Low Traffic", "Medium Traffic", "High Traffic"

# Outlier fences sit this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3.0

CAP_ALL = "all"
CAP_SKIP_ZERO_IQR = "skip_zero_iqr"
CAP_POLICIES = (CAP_ALL, CAP_SKIP_ZERO_IQR)

ENGINEERED_FEATURE_COUNT = 7
