"""The scheduled jobs: operators composed with their reads and writes.

Each job takes its input tables as DataFrames or locations and the run time
as an argument, never from the wall clock, so a rerun reproduces its result.
Outputs go to versioned tables (see :class:`~estatelens.sources.storage.VersionedTable`):
readers only ever see complete versions, and a job never overwrites the
version it reads.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.operators import backfill, differences, estates, profiles, snapshots, trends, weekly
from estatelens.operators.cleaning import export_listings, rejected_documents, typed_listings, with_reject_reasons
from estatelens.session import cut_lineage
from estatelens.sources import export
from estatelens.sources.storage import VersionedParts, VersionedTable, append_rows, join_path, path_exists, write_snapshot

log = logging.getLogger(__name__)

DEFAULT_RUN_DATE = "2024-06-01"


def run_tag(as_of: str) -> str:
    """Folder-safe tag of a run time: ``2024-06-01 00:00:00`` -> ``20240601T000000``."""
    return as_of.replace("-", "").replace(":", "").replace(" ", "T")


@dataclass
class CurrentListingsResult:
    table: VersionedTable
    version_name: str
    recent_count: int

    def read(self) -> DataFrame:
        return self.table.read_version(self.table.find_by_name(self.version_name), schemas.CURRENT_LISTINGS)


def run_current_listings(
    spark: SparkSession,
    raw: DataFrame,
    location: str,
    as_of: str = snapshots.DEFAULT_AS_OF,
    reuse_completed: bool = False,
) -> CurrentListingsResult:
    """Replace the current-listings table for ``as_of``.

    Writes three things under ``location``: the rejected observations with
    their reasons (``rejects``), the count of recent titled observations
    (``recent_count``) and the current listings themselves (``current``, a new
    complete version tagged with the run time).  With ``reuse_completed`` a
    version already completed for the same run time is kept, which is how a
    restarted schedule skips a finished step.  The observations are read and
    parsed once: what all three need, rejects and recent rows, is kept aside.
    """
    tag = run_tag(as_of)
    current = VersionedTable(spark, join_path(location, "current"))
    done = current.find(tag) if reuse_completed else None
    counts = VersionedTable(spark, join_path(location, "recent_count"))
    if done is None:
        rejected = F.col("reason").isNotNull()
        wanted = rejected | (F.col("title").isNotNull() & snapshots.recent_window(as_of))
        parsed = cut_lineage(with_reject_reasons(raw).where(wanted))
        recent = parsed.where(~rejected)
        VersionedTable(spark, join_path(location, "rejects")).write(rejected_documents(parsed), tag)
        counts.write(snapshots.count_documents(recent), tag)
        done = current.write(export_listings(snapshots.latest_per_listing(recent)), tag)
    n = counts.find(tag)
    recent_count = counts.read_version(n).first()["n"] if n else 0
    log.info("current listings %s: %d recent titled observations", as_of, recent_count)
    return CurrentListingsResult(current, done.name, recent_count)


def run_estate_trend_refresh(
    spark: SparkSession,
    current: DataFrame,
    history_location: str,
    as_of: str = snapshots.DEFAULT_AS_OF,
    reuse_completed: bool = False,
) -> DataFrame:
    """Merge today's estate points into the stored history as a new version.

    ``current`` is a stored current-listings table (text time and price).  The
    newest complete history version is read (a missing history is empty, any
    other read error fails the job), merged and written as the next version,
    tagged with the run time.  The merge keeps the first point per date, so
    rerunning the same day writes an identical history.
    """
    tag = run_tag(as_of)
    store = VersionedTable(spark, history_location)
    if reuse_completed and (done := store.find(tag)) is not None:
        return store.read_version(done, schemas.ESTATE_TREND)
    history = store.read_latest(schemas.ESTATE_TREND)
    if shared := estates.shared_name_count(history):
        log.warning("%d estate names are shared by several history documents; points go to the first of each", shared)
    points = estates.estate_unit_price(snapshots.typed_current(current))
    merged = estates.merge_estate_trends(history, points)
    version = store.write(merged, tag)
    return store.read_version(version, schemas.ESTATE_TREND)


def run_listing_price_trends(
    spark: SparkSession, raw: DataFrame, location: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the listing trends as the ``run_date`` snapshot and read it back.

    The day's folder is replaced as a whole, so a rerun of the same day (even
    with an empty result) leaves exactly one snapshot for it and other days
    untouched.
    """
    target = write_snapshot(trends.listing_price_trends(raw), location, run_date)
    return spark.read.schema(schemas.LISTING_TRENDS).parquet(target)


def published_days(spark: SparkSession, location: str) -> dict[str, str]:
    """Run days that readers of the published trends can see, and the path of each day's snapshot."""
    pointer = VersionedTable(spark, join_path(location, "published"))
    rows = pointer.read_latest(schemas.PUBLISHED_DAYS).collect()  # two at most
    return {r["run_date"]: r["path"] for r in sorted(rows)}


def read_published_trends(spark: SparkSession, location: str) -> DataFrame:
    """The newest published snapshot of the listing trends; empty before the first one."""
    days = published_days(spark, location)
    reader = spark.read.schema(schemas.LISTING_TRENDS)
    return reader.parquet(days[max(days)]) if days else spark.createDataFrame([], schemas.LISTING_TRENDS)


def run_trend_snapshot_publish(
    spark: SparkSession, raw: DataFrame, location: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Publish the ``run_date`` snapshot of the listing trends and report what changed since the day before.

    A day's snapshot holds what was stored before that day.  Readers follow a
    pointer, a small table naming the published days.  It moves only once the
    snapshot is complete, so a run that stops halfway leaves readers where they
    were, and a rerun replaces the same day's snapshot.  The pointer keeps its
    newest day and the day before it; older snapshots leave the list, and
    clearing their files is left to the storage's own expiry rules.
    """
    day_before = (dt.date.fromisoformat(run_date) - dt.timedelta(days=1)).isoformat()
    days = published_days(spark, location)
    due = [run_date] if day_before in days else [day_before, run_date]
    snapshots_ = backfill.listing_trend_snapshots(raw, due)
    if len(due) > 1:
        snapshots_ = cut_lineage(snapshots_)
    store = VersionedParts(spark, join_path(location, "snapshots"), "run_date")
    for day in due:
        own = snapshots_.where(F.col("run_date") == F.lit(day).cast("date")).select(*schemas.LISTING_TRENDS.names)
        days[day] = store.write(own, day)
    newest = max(days)
    oldest = (dt.date.fromisoformat(newest) - dt.timedelta(days=1)).isoformat()
    entries = [(day, path) for day, path in days.items() if day >= oldest]
    VersionedTable(spark, join_path(location, "published")).write(spark.createDataFrame(entries, schemas.PUBLISHED_DAYS).repartition(1))
    newer, older = (spark.read.schema(schemas.LISTING_TRENDS).parquet(days[d]) for d in (run_date, day_before))
    return differences.snapshot_changes(newer, older)


def run_trend_history_migration(
    spark: SparkSession, history_location: str, directory: DataFrame, report_location: str
) -> DataFrame:
    """Rewrite the stored estate history by estate id instead of by name.

    The result is the next complete version of the history.  ``report_location``
    gets the points that had to be left out (``quarantine``) and the names that
    several estates share (``shared_names``), with a warning for each such name.
    Migrating a migrated history changes nothing.
    """
    store = VersionedTable(spark, history_location)
    history = store.read_latest(schemas.ESTATE_TREND)
    points = cut_lineage(estates.identified_points(history, directory))
    dropped = points.where(F.col("reason").isNotNull()).select("_id", F.col("pos").alias("position"), "reason", "date", "price")
    VersionedTable(spark, join_path(report_location, "quarantine")).write(dropped)
    names = VersionedTable(spark, join_path(report_location, "shared_names"))
    version = names.write(estates.names_of_several_estates(points.select("estateName", "estateExtId"), directory))
    for row in names.read_version(version).toLocalIterator():
        log.warning("estate name %s is shared by the estates %s", row["estateName"], ", ".join(row["estateExtIds"]))
    return store.read_version(store.write(estates.history_by_estate_id(points), "by-estate-id"), schemas.ESTATE_TREND)


def run_daily_refresh(
    spark: SparkSession,
    raw: DataFrame,
    work_location: str,
    history_location: str,
    as_of: str = snapshots.DEFAULT_AS_OF,
) -> DataFrame:
    """Replace current listings, then refresh the estate history from them.

    Each step leaves a complete version tagged with the run time and a rerun
    skips steps already complete for that run time, so a stopped run restarts
    from the last completed step and a finished run repeated adds nothing.
    """
    cur = run_current_listings(spark, raw, work_location, as_of, reuse_completed=True)
    return run_estate_trend_refresh(spark, cur.read(), history_location, as_of, reuse_completed=True)


def run_ingest_detail_export(spark: SparkSession, lines: DataFrame, location: str, tag: str) -> DataFrame:
    """Type the landed export lines, quarantining the ones that hold no document.

    Both outputs are complete versions tagged ``tag``; together they hold
    every input line exactly once.
    """
    VersionedTable(spark, join_path(location, "quarantine")).write(export.quarantined_lines(lines), tag)
    typed = VersionedTable(spark, join_path(location, "typed"))
    return typed.read_version(typed.write(export.ingest_detail_export(lines), tag))


def run_upsert_detail_export(
    spark: SparkSession, stored: DataFrame, lines: DataFrame, location: str, tag: str
) -> DataFrame:
    """Merge the ingested export into the stored observations as a new complete version.

    The export is ingested (and its bad lines quarantined) first; the latest
    arrival of each document id then replaces the stored row.
    """
    typed = run_ingest_detail_export(spark, lines, join_path(location, "ingest"), tag)
    merged = export.upsert_observations(stored, export.latest_arrivals(typed))
    table = VersionedTable(spark, join_path(location, "house_detail"))
    return table.read_version(table.write(merged, tag), schemas.HOUSE_DETAIL)


def run_listing_profiles(
    spark: SparkSession,
    stored: DataFrame,
    lines: DataFrame,
    directory: DataFrame,
    interest: DataFrame,
    location: str,
    tag: str,
    as_of: str,
) -> DataFrame:
    """Load an export into the stored observations, then publish one record per home on the market at ``as_of``.

    The merged observations and the records are each written as a new complete
    version under ``location``, so readers never see a mix of two runs, and a
    repeated run publishes the same records.
    """
    merged = run_upsert_detail_export(spark, stored, lines, location, tag)
    current = cut_lineage(snapshots.current_rows(merged, as_of))
    records = profiles.listing_profiles(merged, current, directory, interest)
    table = VersionedTable(spark, join_path(location, "profiles"))
    return table.read_version(table.write(records, f"{tag}-{run_tag(as_of)}"), records.schema)


def merge_listing_trends(
    trend_table: DataFrame, stored: DataFrame, incoming: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Upsert listing trends for the listings an observation batch touches.

    ``incoming`` holds one row per document id, and so does ``earlier``, what
    came since ``stored`` was written.  The touched listings are the incoming
    rows' links plus the links that their documents had before.  Everything
    else is left out before documents are replaced; the touched listings are
    recomputed and their rows replace the old ones.  Merging the same batch
    again recomputes the same rows, so the table does not change.
    """
    layers = [stored] if earlier is None else [stored, earlier]
    before = [layer.join(incoming.select("_id"), "_id", "left_semi").select("link") for layer in layers]
    touched = reduce(DataFrame.union, before, incoming.select("link")).distinct().withColumnRenamed("link", "_t")

    def of_touched(rows: DataFrame) -> DataFrame:
        return rows.join(touched, F.col("link").eqNullSafe(F.col("_t")), "left_semi")

    rows = of_touched(stored)
    if earlier is not None:
        # A document may have moved to a listing that isn't touched, so replaced rows go first.
        rows = of_touched(export.upsert_observations(rows, earlier))
    recomputed = trends.listing_price_trends(export.upsert_observations(rows, incoming))
    untouched = trend_table.join(touched, trend_table["houseLink"].eqNullSafe(touched["_t"]), "left_anti")
    return untouched.unionByName(recomputed)


def run_listing_trend_table_merge(
    spark: SparkSession, stored: DataFrame, lines: DataFrame, location: str, tag: str
) -> DataFrame:
    """Keep one persistent trend row per listing, updated from an export batch.

    The trend table is a versioned table; a missing table is first built from
    the stored observations.  Each batch is kept beside it and the next
    version is written, so ``stored`` may stay the table that the first batch
    started from: later batches see the observations of the earlier ones.  A
    batch repeated under its tag changes nothing.
    """
    table = VersionedTable(spark, join_path(location, "listing_trends"))
    if table.latest() is None:
        table.write(trends.listing_price_trends(stored), "initial")
    current = table.read_latest(schemas.LISTING_TRENDS)
    batches = VersionedParts(spark, join_path(location, "batches"), "batch")
    earlier = {name: path for name, path in sorted(batches.complete().items()) if name.partition("-")[2] != tag}
    own = next((name for name in batches.complete() if name.partition("-")[2] == tag), f"{len(earlier):08d}-{tag}")
    path = batches.write(export.latest_arrivals(export.ingest_detail_export(lines)), own)
    newest = None
    if before := [p for name, p in earlier.items() if name < own]:
        # Later batches win: their number comes first in the order of arrivals.
        numbered = [spark.read.parquet(p).withColumn("batch", F.lit(i)) for i, p in enumerate(before)]
        arrived = reduce(DataFrame.unionByName, numbered)
        others = [c for c in arrived.columns if c != "_id"]
        newest = arrived.groupBy("_id").agg(F.max_by(F.struct(*others), "batch").alias("r")).select("_id", "r.*")
    merged = merge_listing_trends(current, stored, spark.read.parquet(path), newest)
    return table.read_version(table.write(merged, tag), schemas.LISTING_TRENDS)


def run_weekly_report(
    spark: SparkSession,
    raw: DataFrame,
    location: str,
    first_week: str = weekly.FIRST_WEEK,
    last_week: str = weekly.LAST_WEEK,
) -> DataFrame:
    """Append the weeks that the stored market report lacks and return the whole report.

    Weeks already stored stay as they are, so a repeated run adds nothing.  A
    week is held back until crawls reach 72 hours past its end: only then has a
    home that wasn't seen again departed.  A report has one row per week and
    city; each run appends its rows as one file, which is there as a whole or
    not at all.
    """
    listings = typed_listings(raw)
    report = weekly.weekly_market_report(listings, trends.price_change_points(raw), first_week, last_week)
    crawled_until = listings.agg(F.max("time")).first()[0]
    settled = F.date_add("week", 7).cast("timestamp") + F.make_dt_interval(hours=F.lit(snapshots.RECENT_HOURS))
    report = report.where(settled <= F.lit(crawled_until).cast("timestamp"))
    if path_exists(spark, location):
        stored = spark.read.schema(report.schema).parquet(location).select("week").distinct()
        report = report.join(stored, "week", "left_anti")
    append_rows(report.repartition(1), location)
    return spark.read.schema(report.schema).parquet(location)


def run_days(first: str, last: str) -> list[str]:
    d0, d1 = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(d0 + dt.timedelta(days=i)).isoformat() for i in range((d1 - d0).days + 1)]


def _chunks(days: list[str], size: int) -> list[list[str]]:
    return [days[i : i + size] for i in range(0, len(days), size)]


def run_estate_trend_backfill(
    spark: SparkSession,
    raw: DataFrame,
    history: DataFrame,
    location: str,
    first_run: str = "2024-03-02",
    last_run: str = "2024-06-01",
    chunk_days: int = 7,
) -> DataFrame:
    """Rebuild the estate history as if the refresh had run on every day.

    The points of all daily runs are computed in one pass and written once
    (``points``) and merged once with the starting history; each run day's
    history holds the merged points of the runs up to that day.  Histories of ``chunk_days``
    days are written as one complete part (``history/chunk=<first>_<last>``,
    partitioned by ``run_date``); a restarted or extended backfill computes
    the points of the days it lacks and skips the days already written.  It
    can be extended forwards only, as earlier runs would change later days.
    """
    pts = VersionedParts(spark, join_path(location, "points"), "days")
    covered = _days_done(pts)
    if covered and first_run < min(covered):
        raise ValueError(f"this backfill starts on {min(covered)}; use another location for an earlier start")
    if missing := [d for d in run_days(first_run, last_run) if d not in covered]:
        pts.write(backfill.daily_estate_points(raw, missing[0], missing[-1]), _chunk_key(missing))
    points = pts.read().drop("days")
    start = VersionedTable(spark, join_path(location, "start"))
    if start.find("start") is None:
        start.write(history, "start")
    base = start.read_version(start.find("start"), schemas.ESTATE_TREND)
    out = VersionedParts(spark, join_path(location, "history"), "chunk")
    written = _days_done(out)
    if due := [d for d in run_days(first_run, last_run) if d not in written]:
        merged = cut_lineage(estates.merged_sequences(base, points))
        for chunk in _chunks(due, chunk_days):
            days = F.array(*[F.lit(d).cast("date") for d in chunk])
            histories = estates.history_after(merged.withColumn("run_date", F.explode(days)), "run_date")
            out.write(histories, _chunk_key(chunk), partition_by=["run_date"])
    last = out.read().where(F.col("run_date") == F.lit(last_run).cast("date"))
    return last.select(*[f.name for f in schemas.ESTATE_TREND.fields])


def _chunk_key(days: list[str]) -> str:
    return f"{days[0]}_{days[-1]}"


def _days_done(parts: VersionedParts) -> set[str]:
    """Run days covered by the complete chunks of a backfill."""
    done = set()
    for key in parts.complete():
        first, last = key.split("_")
        done.update(run_days(first, last))
    return done


def run_listing_trend_backfill(
    spark: SparkSession,
    raw: DataFrame,
    location: str,
    first_run: str = "2024-03-02",
    last_run: str = "2024-06-01",
    chunk_days: int = 7,
) -> DataFrame:
    """Write the dated listing-trend snapshot of every past run day.

    The listings' histories are computed once for all missing days.  Their
    snapshots are written in chunks of ``chunk_days``; each chunk is one job
    that writes one complete part holding its days, so a stopped backfill
    resumes with the first missing day and nothing is ever deleted.
    """
    parts = VersionedParts(spark, location, "chunk")
    written = _days_done(parts)
    if missing := [d for d in run_days(first_run, last_run) if d not in written]:
        histories = cut_lineage(backfill.dated_listing_histories(raw, missing[0], missing[-1]))
        for chunk in _chunks(missing, chunk_days):
            parts.write(backfill.snapshots_of_days(histories, chunk), _chunk_key(chunk), partition_by=["run_date"])
    df = parts.read()
    return df.select(F.col("run_date").cast("date"), "title", "houseLink", "trendSize", "trend")
