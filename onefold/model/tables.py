"""Table definitions for the four member warehouse layers, the data quality log and the input tables."""

from onefold.model.schema import CheckConstraint, Field, Table

SOURCE_SYSTEM = Field("source_system", required=True, max_length=20)
IDENTIFIER_FIELDS = (
    SOURCE_SYSTEM,
    Field("source_member_id", required=True, max_length=50),
)
MEMBER_FIELDS = (
    Field("first_name", required=True, max_length=100),
    Field("last_name", required=True, max_length=100),
    Field("date_of_birth", "date", required=True),
    Field("ssn_last4", max_length=4),
    Field("zip_code", max_length=10),
    Field("plan_code", max_length=20),
)
MATCH_KEY = Field("match_key", required=True, max_length=200)

# Composite key of a source record. The same member id in two sources refers to two distinct records.
IDENTIFIER = [field.name for field in IDENTIFIER_FIELDS]
MEMBER_COLUMNS = [field.name for field in MEMBER_FIELDS]

BRONZE = Table(
    "members_raw",
    "bronze",
    (
        Field("id", "bigint", required=True),
        SOURCE_SYSTEM,
        Field("source_row_number", "bigint", required=True),
        Field("raw_payload", required=True),
        Field("ingested_at", "timestamp_ntz", required=True),
    ),
    key=("source_system", "source_row_number"),
    id_column="id",
)

SILVER = Table(
    "members_staged",
    "silver",
    (
        Field("id", "bigint", required=True),
        *IDENTIFIER_FIELDS,
        *MEMBER_FIELDS,
        MATCH_KEY,
        Field("staged_at", "timestamp_ntz", required=True),
        Field("bronze_id", "bigint"),
    ),
    key=tuple(IDENTIFIER),
    id_column="id",
)

GOLD = Table(
    "members_golden",
    "gold",
    (
        Field("golden_id", "bigint", required=True),
        MATCH_KEY,
        *MEMBER_FIELDS,
        Field("source_count", "bigint", required=True),
        Field("first_seen", "timestamp_ntz", required=True),
        Field("last_seen", "timestamp_ntz", required=True),
        Field("created_at", "timestamp_ntz", required=True),
    ),
    key=("match_key",),
    id_column="golden_id",
    conditions=(
        CheckConstraint(
            "source_count_positive", "source_count >= 1", "source_count_below_one"
        ),
    ),
)

LINEAGE = Table(
    "member_sources",
    "gold",
    (
        *GOLD.pick("golden_id"),
        *IDENTIFIER_FIELDS,
        Field("linked_at", "timestamp_ntz", required=True),
    ),
    key=("golden_id", *IDENTIFIER),
    foreign_keys=(("golden_id", GOLD),),
)

LAYERS = (BRONZE, SILVER, GOLD, LINEAGE)

CHECK_CATEGORIES = ("uniqueness", "completeness", "referential", "format", "pipeline")

QUALITY_LOG = Table(
    "dq_results",
    "dq",
    (
        Field("id", "bigint", required=True),
        Field("test_name", required=True, max_length=100),
        Field("category", required=True, max_length=30),
        Field("schema_name", required=True, max_length=20),
        Field("table_name", required=True, max_length=50),
        Field("passed", "boolean", required=True),
        Field("failed_row_count", "bigint", required=True),
        Field("failure_sample"),
        Field("ran_at", "timestamp_ntz", required=True),
    ),
    id_column="id",
    conditions=(
        CheckConstraint(
            "category_known", f"category IN {CHECK_CATEGORIES}", "category_unknown"
        ),
    ),
)

DELIVERIES = Table(
    "feed_files",
    "input",
    (
        Field("file_id", "bigint", required=True),
        SOURCE_SYSTEM,
        Field("file_name", required=True),
        Field("delivered_at", "timestamp_ntz", required=True),
        Field("body"),
    ),
    key=("file_id",),
)

CHANGES = Table(
    "member_changes",
    "input",
    (
        Field("change_id", "bigint", required=True),
        *IDENTIFIER_FIELDS,
        Field("change_type", required=True),
        *(Field(field.name, field.type) for field in MEMBER_FIELDS),
        Field("changed_at", "timestamp_ntz", required=True),
        Field("received_at", "timestamp_ntz", required=True),
    ),
)

REVIEWS = Table(
    "match_reviews",
    "input",
    (
        Field("review_id", "bigint", required=True),
        Field("left_id", "bigint", required=True),
        Field("right_id", "bigint", required=True),
        Field("is_match", "boolean"),
        Field("reviewed_at", "timestamp_ntz", required=True),
    ),
    key=("review_id",),
)
