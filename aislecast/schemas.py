"""Explicit schemas for every table the library reads. Schemas are never inferred from files."""

CALENDAR_FIELDS = ("year", "month", "week_of_month", "day_of_month", "day_of_week")
ZONE_FIELDS = (*CALENDAR_FIELDS, "zone")
CONVERSION_FIELDS = (*ZONE_FIELDS, "item_group")

CALENDAR_DDL = ", ".join(f"{field} int" for field in CALENDAR_FIELDS)

# ID and attribute columns that are read as null when missing from the input.
OPTIONAL_COLUMNS = (
    "feature_id",
    "store_id",
    "snapshot_id",
    "doc_id",
    "brand",
    "department",
)

# Typed tag reader feed. Timestamps are store-local; rows with the same read_id are duplicates.
TAG_READS = (
    "read_id bigint, serial string, ts timestamp_ntz, status string, zone string, "
    "item_group string, brand string, department string, received_at timestamp_ntz"
)

# Text logs archived as a table, one row per line.
LOG_LINES = "file_id bigint, line_no bigint, line string"

# Documents from the tracking database. groupId is the tracked entity type and sGroup is the
# product group. Structs are nullable at every nesting level.
SNAPSHOTS = (
    "snapshot_id bigint, time timestamp, value struct<groupId: int, serialNumber: string, "
    "zone: struct<value: struct<name: string>>, sGroup: struct<value: string>, "
    "status: struct<value: string>>"
)

# The same documents as raw, unvalidated JSON strings.
SNAPSHOT_DOCS = "doc_id bigint, doc string"

# Flattened documents from a loaded dump. Parsed fields are null unless verdict is "ok".
LOADED_DOCS = (
    "doc_id bigint, verdict string, ts timestamp, group_id int, serial string, zone string, "
    "item_group string, status string"
)

# Training rows. Newly extracted rows have no feature_id or store_id, so both are read as null.
CONVERSION_FEATURES = f"feature_id bigint, store_id bigint, {CALENDAR_DDL}, zone string, item_group string, label double"
ZONE_FEATURES = (
    f"feature_id bigint, store_id bigint, {CALENDAR_DDL}, zone string, label double"
)

# Labelled sparse binary vectors, stored as the indices of their nonzero entries.
ENCODED_POINTS = "point_id bigint, label double, positions array<int>"

# The metadata and weights tables in a model directory.
MODELS = (
    "model string, label_scale string, intercept double, label_mean double, label_std double, "
    "iterations int, label_column string, feature_columns array<string>"
)
WEIGHTS = "model string, field string, value string, position int, weight double"

FORECAST_REQUESTS = "request_id bigint, args array<string>"
FORECAST = (
    f"request_id bigint, row_no bigint, {CALENDAR_DDL}, zone string, item_group string, "
    "prediction double"
)

PREDICTION_LOG = (
    f"prediction_id bigint, store_id bigint, {CALENDAR_DDL}, zone string, actual double, "
    "predicted double"
)
