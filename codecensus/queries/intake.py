"""URL ingestion queries: repository keys, deduplication and CSV manifests."""

from pyspark.sql import DataFrame, SparkSession

from codecensus.operators import intake
from codecensus.plans.publish import read_published, run_publish
from codecensus.sources import manifests
from codecensus.sources.tables import read_table, table_path
from codecensus.sources.topic import Endpoint
from codecensus.storage.scratch import scratch_path

SAMPLE_FRACTION = 0.1

URL_KEY_SQL = "string_split(rtrim(repository_url, '/'), '/')[-1]"
REPO_KEYS_SQL = (
    f"SELECT arrival, repository_url, {URL_KEY_SQL} AS repo_key FROM repo_messages"
)


def repo_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message with its repository key."""
    return intake.repo_keys(read_table(spark, data_dir, "repo_messages"))


REPO_DEDUP_SQL = f"""
SELECT repo_key, arrival, repository_url FROM ({REPO_KEYS_SQL}) WHERE repo_key <> ''
QUALIFY row_number() OVER (PARTITION BY repo_key ORDER BY arrival) = 1
"""


def repo_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by repository key, keeping the earliest."""
    return intake.repo_dedup(read_table(spark, data_dir, "repo_messages"))


SKIP_PROCESSED_SQL = f"""
SELECT * FROM ({REPO_DEDUP_SQL}) WHERE repo_key NOT IN (SELECT repo_key FROM processed_repos)
"""


def skip_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated repositories that have not been processed yet."""
    processed_repos = read_table(spark, data_dir, "processed_repos")
    return intake.skip_processed(repo_dedup(spark, data_dir), processed_repos)


KEY_COLLISIONS_SQL = f"""
SELECT repo_key, rtrim(sent.repository_url, '/') AS dropped_url,
       rtrim(kept.repository_url, '/') AS kept_url,
       count(DISTINCT sent.arrival) AS messages, min(sent.arrival) AS first_arrival
FROM ({REPO_KEYS_SQL}) sent JOIN ({REPO_DEDUP_SQL}) kept USING (repo_key)
WHERE dropped_url <> kept_url GROUP BY ALL
"""


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs dropped because a different, earlier URL has the same repository key."""
    return intake.key_collisions(read_table(spark, data_dir, "repo_messages"))


URL_MANIFEST_SCAN_SQL = """
SELECT manifest_id, line_no, if(rtrim(field, '/') <> '', field, NULL) AS repository_url,
       CASE WHEN field IS NULL THEN 'malformed'
            WHEN rtrim(field, '/') = '' THEN 'bad_url' ELSE 'ok' END AS status
FROM (
    SELECT *, CASE
        WHEN NOT starts_with(line_text, '"') THEN split_part(line_text, ',', 1)
        WHEN regexp_full_match(line_text, '"([^"]|"")*"(,.*)?')
        THEN replace(regexp_extract(line_text, '^"(([^"]|"")*)"(,|$)', 1), '""', '"') END AS field
    FROM manifest_lines WHERE line_no <> 1)
"""


def url_manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row of the uploaded CSV manifests into a URL and a validation status."""
    lines = manifests.read_manifest_lines(
        spark, table_path(data_dir, "manifest_lines"), "parquet"
    )
    return manifests.url_manifest_scan(lines).drop("line_text")


def manifest_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the repositories in the manifests, for a trial run."""
    repos = intake.repo_dedup(
        manifests.manifest_messages(url_manifest_scan(spark, data_dir))
    )
    return intake.sample_repos(repos, SAMPLE_FRACTION).drop("arrival")


def url_batch_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the CSV manifests and return the published messages."""
    output_path = scratch_path(spark, "publish")
    broker = Endpoint.folder(f"{output_path}/messages", "json")
    manifests_path = table_path(data_dir, "manifest_lines")
    run_publish(
        spark,
        manifests_path,
        broker,
        f"{output_path}/rejected_lines",
        lists_format="parquet",
    )
    return read_published(spark, broker)
