"""Explicit schemas for everything the library reads. Schemas are never inferred."""

SOURCE_FILES = "repo_key STRING, path STRING, content STRING"

REPO_MESSAGES = "arrival BIGINT, repository_url STRING, sent_at TIMESTAMP"

MANIFEST_LINES = "manifest_id BIGINT, line_no BIGINT, line_text STRING"

PUBLISHED_MESSAGES = "manifest_id BIGINT, line_no BIGINT, topic STRING, repository_url STRING, batch_no INT"

TOPIC_RECORDS = (
    "topic STRING, partition_id BIGINT, record_offset BIGINT, "
    "record_key BINARY, record_value BINARY, logged_at TIMESTAMP"
)

GIT_REMOTES = "remote_id BIGINT, remote_url STRING, is_public BOOLEAN"

GIT_ENTRIES = "remote_id BIGINT, branch_name STRING, path STRING, is_link BOOLEAN, file_bytes BINARY"

CHECKOUTS = "repository_url STRING, folder STRING"

FILE_CHANGES = (
    "change_id BIGINT, repo_key STRING, path STRING, "
    "is_deleted BOOLEAN, content STRING, changed_at TIMESTAMP"
)

PROCESSED_REPOS = "repo_key STRING, instance_id BIGINT"

RESULT_LINES = "instance_id BIGINT, line_no BIGINT, line_text STRING"

# Diagnostics written by every report job. For messages without a sequence number, ``arrival`` is
# null and ``origin`` identifies the source, such as a manifest line or a topic offset.
DIAGNOSTICS = (
    "reason STRING, arrival BIGINT, repo_key STRING, path STRING, line_no INT, "
    "fetch_error STRING, origin STRING"
)

REPO_LABELS = "repo_key STRING, category STRING, is_holdout BOOLEAN"

STDLIB_MODULES = "module_name STRING"

# The published record schema. Consumers of the results files depend on the field names and order.
METRIC_TYPES = {
    "numberOfLines": "BIGINT",
    "libraries": "STRING",
    "nestingFactor": "DOUBLE",
    "codeDuplication": "FLOAT",
    "averageParameters": "DOUBLE",
    "averageVariables": "DOUBLE",
}
RECORD_TYPES = {"repository_url": "STRING", **METRIC_TYPES}

METRIC_FIELDS = tuple(METRIC_TYPES)
RECORD_FIELDS = tuple(RECORD_TYPES)
METRICS = ", ".join(f"{name} {dtype}" for name, dtype in METRIC_TYPES.items())
RECORD = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_TYPES.items())

# The tables in a data directory, each stored as <name>.parquet.
TABLES = {
    "source_files": SOURCE_FILES,
    "repo_messages": REPO_MESSAGES,
    "manifest_lines": MANIFEST_LINES,
    "topic_records": TOPIC_RECORDS,
    "git_remotes": GIT_REMOTES,
    "git_entries": GIT_ENTRIES,
    "file_changes": FILE_CHANGES,
    "processed_repos": PROCESSED_REPOS,
    "earlier_results": RESULT_LINES,
    "repo_labels": REPO_LABELS,
    "stdlib_modules": STDLIB_MODULES,
}
