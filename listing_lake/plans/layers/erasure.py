"""Erasure job: remove advertisers' records, including names and phone numbers, from a lake.

Only the raw line identifies a record's owner, so raw lines are removed first and the processed and
curated snapshots are then rebuilt from the remaining lines. The upstream responses and pages are
also redacted, since the next extraction would otherwise restore the records.

Like every job, this one replaces snapshots without deleting files. An erasure is therefore complete
only once the lake's owner has deleted the directories that it reports.
"""

import json
import uuid
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from listing_lake.functions import json_values
from listing_lake.functions.columns import any_of, bind_once, is_true
from listing_lake.functions.documents import line_payload, parse_json_object
from listing_lake.operators.lines import UNREADABLE_REASONS, validate_lines
from listing_lake.operators.nearest import Landmarks
from listing_lake.operators.snapshots import get_snapshot_dates
from listing_lake.plans.layers.curate import Curation, curate
from listing_lake.plans.layers.extract import parse_response_lines
from listing_lake.plans.layers.monthly import is_stale
from listing_lake.plans.layers.process import process
from listing_lake.plans.layers.quarantine import Quarantine
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.files import FileSystemClient, join
from listing_lake.sources.lake import Lake, Layer

# JSON paths of the fields that identify a record's advertiser.
_OWNER_ID_PATHS = {
    "account": ("account", "id"),
    "advertiser": ("listing", "advertiserId"),
}

_AFFECTED = "_affected"


class ErasureResult(NamedTuple):
    """The number of raw ``lines`` a call erased per snapshot, and the directories ``to_destroy``.

    No job reads those directories, but their superseded and orphaned files still contain erased
    records.
    """

    lines: dict[date, int]
    to_destroy: list[str]


def erase_accounts(
    spark: SparkSession,
    lake_root: str,
    account_ids: Iterable[str],
    coast: Landmarks,
    curation: Curation | None = None,
) -> ErasureResult:
    """Remove the accounts' records from all readable data in the lake's standard layers.

    Other lines are preserved, including duplicates, and unaffected snapshots are not rewritten.
    Affected snapshots are rebuilt using ``coast`` and their original settings, unless ``curation``
    overrides those settings.

    The job is idempotent, and the next call resumes an interrupted run. If an incomplete fetch
    contains the accounts' records, ``SnapshotNotReady`` is raised before anything is erased.
    Tables stored elsewhere, such as the nested layer or the advertiser directory, must be rebuilt.
    """
    matcher = AccountMatcher(account_ids)
    lake = Lake(spark, lake_root)
    default_quarantine = Quarantine(spark, None, lake.processed.root).layer
    quarantines = [lake.quarantine, default_quarantine]
    layers = [
        lake.responses,
        lake.pages,
        lake.raw,
        lake.processed,
        lake.curated,
        *quarantines,
    ]
    for layer in layers:
        layer.finish_deliveries()
    fetched_dates = filter(lake.responses.is_finished, lake.responses.dates())
    stale_dates = {
        day for day in fetched_dates if is_stale(lake.raw, lake.responses, day)
    }
    _rewrite_affected_snapshots(
        lake.responses, _redact_responses(lake.responses.read(), matcher)
    )
    _rewrite_affected_snapshots(lake.pages, _redact_pages(lake.pages.read(), matcher))

    should_erase = matcher.own(line_payload("line"))
    erased_counts = dict(
        lake.raw.read().filter(should_erase).groupBy(SNAPSHOT_COLUMN).count().collect()
    )
    pending_rebuilds, pending_extracts = (
        _PendingSnapshots(spark, lake_root, step) for step in ("rebuild", "extract")
    )
    pending_rebuilds.announce(erased_counts)
    pending_extracts.announce(stale_dates & set(erased_counts))
    lake.raw.replace(lake.raw.read(erased_counts).filter(~should_erase), erased_counts)

    curated_dates = pending_rebuilds.dates() & set(lake.curated.dates())
    if processed_dates := curated_dates | (
        pending_rebuilds.dates() & set(lake.processed.dates())
    ):
        quarantine = lake.quarantine if lake.quarantine.dates() else default_quarantine
        process(
            spark, lake.raw.root, lake.processed.root, processed_dates, quarantine.root
        )
    if curated_dates:
        curate(
            spark,
            lake.processed.root,
            lake.curated.root,
            coast,
            curated_dates,
            curation,
        )
    for layer in quarantines:
        layer.replace(
            layer.read().filter(~should_erase),
            get_snapshot_dates(layer.read().filter(should_erase)),
        )
    # Rewriting a stale raw snapshot makes it look up to date. Mark its responses as finished again
    # so that they still get extracted.
    lake.responses.mark_finished(pending_extracts.dates())
    pending_extracts.finish()
    pending_rebuilds.finish()
    return ErasureResult(
        erased_counts, [folder for layer in layers for folder in layer.unread_folders()]
    )


def build_erasure_report(lake: Lake, result: ErasureResult) -> DataFrame:
    """Return counts of erased lines and of remaining records, rows and ads per raw snapshot."""
    erased_counts = [(day, result.lines.get(day, 0)) for day in lake.raw.dates()]
    report = lake.spark.createDataFrame(
        erased_counts, f"{SNAPSHOT_COLUMN} date, n_erased bigint"
    )
    records = validate_lines(lake.raw.read()).filter(
        ~is_true(F.col("reason").isin(*UNREADABLE_REASONS))
    )
    for df, agg_exprs in (
        (records, ["count(1) AS n_records"]),
        (lake.processed.read(), ["count(1) AS n_processed"]),
        (
            lake.curated.read(),
            ["count(1) AS n_curated", "count(DISTINCT href) AS n_hrefs"],
        ),
    ):
        report = report.join(
            df.groupBy(SNAPSHOT_COLUMN).agg(*map(F.expr, agg_exprs)),
            SNAPSHOT_COLUMN,
            "left",
        )
    return report.fillna(0)


class AccountMatcher:
    """Builds predicates that match JSON strings to the given advertisers and are never null."""

    def __init__(self, account_ids: Iterable[str]):
        self._ids = sorted(set(account_ids))
        if isinstance(account_ids, str) or not all(self._ids):
            raise ValueError("the accounts must be given as a list of non-empty ids")

    def own(self, text: Column) -> Column:
        """Return whether a record's account or advertiser id is one of the target ids.

        A record that only mentions an id elsewhere, such as in its description, does not match.
        Text that is not a JSON object matches if it contains a target id in double quotes.
        """

        def matches_owner(owner_fields: Column) -> Column:
            owner_ids = (
                json_values.lenient(owner_fields[name], StringType())
                for name in _OWNER_ID_PATHS
            )
            return any_of(is_true(owner_id.isin(self._ids)) for owner_id in owner_ids)

        def matches_record(record: Column) -> Column:
            owner_match = bind_once(
                json_values.values_at(record, _OWNER_ID_PATHS), matches_owner
            )
            return F.when(record.isNull(), self.named_in(text)).otherwise(owner_match)

        # Only parse text that contains a literal id or an escape sequence that could encode one.
        is_candidate = text.contains("\\") | _contains_any(text, self._ids)
        return F.when(
            is_candidate, bind_once(parse_json_object(text), matches_record)
        ).otherwise(False)

    def named_in(self, text: Column) -> Column:
        """Return whether the text contains one of the target ids in double quotes."""
        return _contains_any(text, [f'"{account_id}"' for account_id in self._ids])


def _contains_any(text: Column, substrings: list[str]) -> Column:
    return is_true(
        F.exists(
            F.lit(substrings).cast("array<string>"),
            lambda substring: text.contains(substring),
        )
    )


def _redact_pages(pages: DataFrame, accounts: AccountMatcher) -> DataFrame:
    """Replace the accounts' results with null, preserving the positions of the other results."""
    redacted_listings = F.transform(
        "listings", lambda line: F.when(~accounts.own(line), line)
    )
    is_affected = is_true(F.exists("listings", lambda line: accounts.own(line)))
    return pages.withColumns({"listings": redacted_listings, _AFFECTED: is_affected})


def _redact_responses(responses: DataFrame, accounts: AccountMatcher) -> DataFrame:
    """Reduce affected bodies to the remaining results and total count; empty unparseable ones."""
    rebuilt_body = F.format_string(
        '{"search":{"result":{"listings":[%s]},"totalCount":%s}}',
        F.array_join("listings", ",", "null"),
        F.coalesce(F.col("total_count").cast("string"), F.lit("null")),
    )
    redacted_body = F.when(F.isnotnull("listings"), rebuilt_body).otherwise("")
    return (
        _redact_pages(parse_response_lines(responses), accounts)
        .withColumn(_AFFECTED, F.col(_AFFECTED) | accounts.named_in(F.col("body")))
        .withColumn(
            "body", F.when(F.col(_AFFECTED), redacted_body).otherwise(F.col("body"))
        )
    )


def _rewrite_affected_snapshots(layer: Layer, redacted_df: DataFrame) -> None:
    if layer.dates():
        layer.replace(
            redacted_df,
            layer.finished(get_snapshot_dates(redacted_df.filter(_AFFECTED))),
        )


class _PendingSnapshots:
    """Tracks snapshots with a pending erasure step, using marker files in ``<root>/_erasures``.

    Once a raw line is removed, the markers are the only indication that its downstream rows still
    exist. They contain no account ids.
    """

    def __init__(self, spark: SparkSession, root: str, step: str):
        self._files = FileSystemClient(spark, root)
        self._folder = join(root, "_erasures", step)

    def announce(self, dates: Iterable[date]) -> None:
        if iso_dates := [day.isoformat() for day in dates]:
            self._files.write_note(
                join(self._folder, f"{uuid.uuid4().hex}.due"), json.dumps(iso_dates)
            )

    def dates(self) -> set[date]:
        markers = (json.loads(self._files.read_note(path)) for path in self._open())
        return {date.fromisoformat(day) for iso_dates in markers for day in iso_dates}

    def finish(self) -> None:
        for path in self._open():
            self._files.touch(f"{path}.done")

    def _open(self) -> list[str]:
        names = set(self._files.names(self._folder))
        pending = (
            name
            for name in names
            if name.endswith(".due") and f"{name}.done" not in names
        )
        return [join(self._folder, name) for name in pending]
