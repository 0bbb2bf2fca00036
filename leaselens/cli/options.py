"""CLI option definitions, and helpers that resolve them to stores, tables and settings."""

from argparse import Namespace
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leaselens.functions.devices import FRESH_DAYS
from leaselens.jobs.browse import LISTINGS
from leaselens.jobs.export import EXPORT_INTERVAL, ExportSettings
from leaselens.jobs.watch import SETTLING_TIME
from leaselens.operators.forms import ACTIONS
from leaselens.operators.leases import ALL_INTERFACES
from leaselens.operators.messages import DEFAULT_MAX_LOGINS
from leaselens.operators.retention import DEFAULT_RETENTION, RetentionPolicy
from leaselens.plans.catalog import all_plans
from leaselens.schemas import COMBINED_FORM_SCHEMA, TABLE_SCHEMAS
from leaselens.sources.database import get_configured_database
from leaselens.sources.installation import (
    InstallationDumpFolder,
    Installation,
    InstalledDatabase,
)
from leaselens.sources.responses import list_response_files, stream_response_files
from leaselens.sources.store import Store
from leaselens.streaming.runner import Schedule, create_file_stream_reader


def _path_option(help_text: str, required: bool = True) -> dict:
    return {"metavar": "PATH", "required": required, "help": help_text}


def _int_option(help_text: str, default: int | None = None) -> dict:
    default_suffix = "" if default is None else f" (default: {default})"
    return {
        "metavar": "N",
        "type": int,
        "default": default,
        "help": help_text + default_suffix,
    }


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


OPTIONS = {
    "--registry": _path_option("location of the registry"),
    "--outbox": _path_option("location of the outbox"),
    "--export": _path_option("location of the XML export"),
    "--store": _path_option("location of the tables that the command keeps or reads"),
    "--data-dir": _path_option("folder of tables, each named <table>.parquet"),
    "--load-from": _path_option(
        "folder with the four registry tables to start from", required=False
    ),
    "--output": _path_option(
        "new Parquet folder for the result; without it, the first rows are shown",
        required=False,
    ),
    "--lease-docs": _path_option("landed lease responses"),
    "--system-docs": _path_option("landed system responses"),
    "--raw-leases": _path_option("landed lease entries, as Parquet"),
    "--mac-vendors": _path_option("MAC prefixes and their makers, as Parquet"),
    "--forms": _path_option(
        "folder with device_changes.parquet, group_changes.parquet and member_changes.parquet"
    ),
    "--form-landing": _path_option(
        "folder where Parquet files of forms land, with a form_table column"
    ),
    "--xml-files": _flag_option(
        "responses are <doc_id>.xml files instead of Parquet rows"
    ),
    "--interface": {
        "default": ALL_INTERFACES,
        "help": "the one interface to collect (default: all)",
    },
    "--as-of": {
        "metavar": "TIME",
        "type": datetime.fromisoformat,
        "help": "the present on the firewalls' clock, like 2024-01-31T00:00 (default: now)",
    },
    "--action": {
        "choices": [action for actions in ACTIONS.values() for action in actions],
        "help": "apply only the forms of this action",
    },
    "--months": _int_option(
        "months of silence allowed without a display name", DEFAULT_RETENTION.months
    ),
    "--named-months": _int_option(
        "months of silence allowed with a display name", DEFAULT_RETENTION.named_months
    ),
    "--days": _int_option(
        "days without a report after which a reservation counts as withdrawn",
        FRESH_DAYS,
    ),
    "--purge-named": _flag_option(
        "also delete expired devices that have a display name"
    ),
    "--per-ip": _flag_option("export at most one login per address"),
    "--max-logins": _int_option(
        "most logins in a message; 0 gives one message per /24", DEFAULT_MAX_LOGINS
    ),
    "--instalments": _int_option("ranges to cut the archive into", 8),
    "--stop-after": _int_option("end this run after so many ranges or ticks"),
    "--hide-every": _int_option(
        "hide one membership in so many, and report how many are found again"
    ),
    "--checkpoint": _path_option("the stream's checkpoint folder"),
    "--interval": {
        "help": "time between batches, like '10 minutes'; without it, stop once caught up"
    },
    "--max-files": _int_option("most landed files in one batch"),
    "--reach-new-rows": _flag_option(
        "let forms refer to rows that earlier batches of this stream added"
    ),
    "--dumps": _path_option(
        "folder of the installation's dumps; without it, the configured database",
        required=False,
    ),
    "--overwrite": _flag_option("replace the tables that are there"),
    "--take-edits": _flag_option(
        "first take in what people edited in the installation"
    ),
    "--traffic": _path_option("logged traffic records, as Parquet"),
    "--every": _int_option(
        "seconds between exports", int(EXPORT_INTERVAL.total_seconds())
    ),
    "--keep-ticks": _int_option(
        "earlier ticks to keep beside the latest; without it, all"
    ),
    "--keep-versions": _int_option(
        "remove the data that this run wrote once it is so many versions out of date"
    ),
    "--settle": _int_option(
        "seconds for which a file must be unchanged to be taken",
        int(SETTLING_TIME.total_seconds()),
    ),
    "--follow": _flag_option(
        "let the registry remember the new installation, so that sync can keep both in step"
    ),
    "--group": {"help": "the group whose members or candidates to list"},
    "listing": {"choices": LISTINGS, "help": "the list to show"},
    "table": {
        "nargs": "?",
        "help": "the table to show; without it, all tables are listed",
    },
    "name": {
        "metavar": "NAME",
        "choices": list(all_plans()),
        "help": "one of the names that list-plans prints",
    },
}


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed options for one command run."""

    spark: SparkSession
    options: Namespace

    def store(self, option: str = "store") -> Store:
        """Return the store at the path given by ``option``."""
        return Store(
            self.spark,
            getattr(self.options, option),
            getattr(self.options, "keep_versions", None),
        )

    def feed(self, name: str) -> DataFrame:
        """Read the input table from the path in the option of the same name. XML files are listed, not read."""
        path = getattr(self.options, name)
        if self._is_xml_files(name):
            return list_response_files(self.spark, path)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)

    def stream(self, name: str) -> DataFrame:
        """Read the same input as ``feed``, but as a file stream."""
        reader = create_file_stream_reader(self.spark, self.options.max_files)
        path = getattr(self.options, name)
        if self._is_xml_files(name):
            return stream_response_files(reader, path).select(
                *TABLE_SCHEMAS[name].names
            )
        return reader.schema(TABLE_SCHEMAS[name]).parquet(path)

    def form_stream(self) -> DataFrame:
        """Read forms from the landing folder as a file stream."""
        return (
            create_file_stream_reader(self.spark, self.options.max_files)
            .schema(COMBINED_FORM_SCHEMA)
            .parquet(self.options.form_landing)
        )

    def installation(self) -> Installation:
        """Return the installation backed by the ``--dumps`` folder if given, otherwise by the configured database."""
        if self.options.dumps:
            return InstallationDumpFolder(self.spark, self.options.dumps)
        return InstalledDatabase(self.spark, get_configured_database(self.spark))

    def as_of(self) -> datetime:
        """Return the ``--as-of`` timestamp, defaulting to the current time on each call."""
        return self.options.as_of or datetime.now().replace(microsecond=0)

    def retention(self) -> RetentionPolicy:
        """Build the device retention policy from the options."""
        return RetentionPolicy(
            self.options.months, self.options.named_months, self.options.purge_named
        )

    def export_settings(self) -> ExportSettings:
        """Build the export settings for per-IP deduplication and message size."""
        return ExportSettings(self.options.per_ip, self.options.max_logins or None)

    def schedule(self) -> Schedule:
        """Build the stream schedule from the checkpoint location and trigger interval."""
        return Schedule(self.options.checkpoint, self.options.interval)

    def _is_xml_files(self, name: str) -> bool:
        return "xml" in TABLE_SCHEMAS[name].names and self.options.xml_files
