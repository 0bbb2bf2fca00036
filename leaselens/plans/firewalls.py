"""Plans that collect and report on firewall status."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leaselens.analytics import fleet
from leaselens.jobs import collect, intake
from leaselens.operators import status
from leaselens.plans.workspace import AS_OF, create_temp_registry, trial_store
from leaselens.sources import responses
from leaselens.sources.tables import read_table


def _read_snapshots(spark: SparkSession, data_dir: str, keep_copies: bool) -> DataFrame:
    return responses.read_system_info(
        read_table(spark, data_dir, "system_docs"), keep_copies
    )


def read_system_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each system response into a snapshot of 13 string fields. Invalid documents are quarantined."""
    documents = responses.deduplicate_documents(
        read_table(spark, data_dir, "system_docs")
    )
    return intake.extract_rows(trial_store(spark), "system_docs", documents)


def latest_firewall_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received snapshot for each firewall."""
    return status.get_latest_firewall_status(
        _read_snapshots(spark, data_dir, keep_copies=True)
    )


def collect_firewall_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the system responses, upsert each firewall's status and return the saved status table."""
    registry = create_temp_registry(spark, data_dir, "firewall_status")
    collect.collect_firewall_status(
        registry, read_table(spark, data_dir, "system_docs")
    )
    return registry.read("firewall_status")


def firewall_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each firewall's software and content versions were unchanged."""
    return fleet.firewall_version_history(
        _read_snapshots(spark, data_dir, keep_copies=False)
    )


def firewall_content_lag(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report how far each firewall's security content lags behind the latest in the fleet."""
    stored_status = read_table(spark, data_dir, "firewall_status")
    snapshots = _read_snapshots(spark, data_dir, keep_copies=True)
    return fleet.firewall_content_lag(
        status.resolve_current_status(stored_status, snapshots), as_of
    )


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between a firewall's polls that exceed the recommended refresh interval."""
    return fleet.poll_gaps(_read_snapshots(spark, data_dir, keep_copies=True))
