"""Jobs over a folder of input tables, one function of ``(spark, folder)`` each.

``folder`` holds the input tables as ``{name}.parquet``: ``sites``,
``raw_documents``, ``responses``, ``clean_csv_lines`` and the prior star
``prior_dim_ville``, ``prior_dim_temps``, ``prior_fact_aqi``. Jobs that write
(landings, exports, star versions) write below a fresh folder in the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume import schemas
from brume.functions.timefmt import instant_to_iso, parse_utc_timestamp
from brume.operators import audit
from brume.operators import collect as C
from brume.operators import documents as D
from brume.operators import star as S
from brume.operators.episodes import pollution_episodes as episodes
from brume.operators.numbering import rank_rows
from brume.operators.reconcile import reconcile
from brume.plans import clean as clean_job
from brume.plans import collect as collect_job
from brume.plans import load as load_job
from brume.plans.load_months import load_changed_months as load_changed_months_job
from brume.plans.repair import repair_and_publish
from brume.session import scratch_dir, apply_settings
from brume.sources import clean_export, landing
from brume.sources.landed_files import read_landed_files
from brume.sources.month_store import MonthStore
from brume.sources.star_store import StarStore, star_from_tables
from brume.sources.tables import read_registry_json, read_table, scan_locations as _scan_locations, scan_raw_documents as _scan_raw

BACKFILL_END = dt.date(2027, 1, 1)
BACKFILL_MONTHS = 3
GAPS_FROM = dt.date(2025, 1, 1)

STAR_COLUMNS = [
    "fact_id", "ville_id", "temps_id", "nom", "pays", "latitude", "longitude", "timestamp_utc", "date",
    "heure", "jour_semaine", "est_weekend", "mois", "annee", "aqi", *schemas.MEASURES,
]


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return D.latest_copies(_scan_raw(spark, folder))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return D.parse_variant(_scan_raw(spark, folder))


def _clean(spark: SparkSession, folder: str, keys=("ville", "timestamp_utc")) -> DataFrame:
    return D.clean_table(_scan_raw(spark, folder), keys=keys)


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "responses", schemas.RESPONSES)


def _csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clean_export.scan_clean_csv_lines(read_table(spark, folder, "clean_csv_lines", schemas.CSV_LINES))


def _prior(spark: SparkSession, folder: str):
    return star_from_tables(spark, folder)


def _csv_plan(spark: SparkSession, folder: str) -> load_job.LoadPlan:
    return load_job.plan_load(_csv_rows(spark, folder), _prior(spark, folder), order=("file_name", "line_no"))


# --- collectors -------------------------------------------------------------

def scan_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The location registry as it stands."""
    apply_settings(spark)
    return _scan_locations(spark, folder)


def plan_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """History requests of the default backfill: three 30-day months before 2027-01-01."""
    apply_settings(spark)
    return C.plan_backfill(_scan_locations(spark, folder), BACKFILL_END, BACKFILL_MONTHS)


def fetch_outcome_report(spark: SparkSession, folder: str) -> DataFrame:
    """Successful and failed collector calls per kind."""
    apply_settings(spark)
    return C.fetch_outcome_report(_responses(spark, folder))


def failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed collector call with its reason."""
    apply_settings(spark)
    return C.failed_requests(_responses(spark, folder))


def replan_failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """History requests to fetch again: (city, day) pairs that never succeeded."""
    apply_settings(spark)
    return C.replan_failed_requests(_responses(spark, folder), _scan_locations(spark, folder))


def landing_path(spark: SparkSession, folder: str) -> DataFrame:
    """Landing path of every successful response."""
    apply_settings(spark)
    return C.response_paths(_responses(spark, folder))


def stamp_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Successful responses stamped with registry metadata."""
    apply_settings(spark)
    return C.stamp_metadata(_responses(spark, folder), _scan_locations(spark, folder))


def collect_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One snapshot run into an empty landing; returns the landed documents."""
    apply_settings(spark)
    root = scratch_dir(spark, "snapshots")
    collect_job.collect_snapshots(_responses(spark, folder), _scan_locations(spark, folder), root)
    copies = landing.read_landing(spark, root)
    if copies is None:
        return spark.createDataFrame([], schemas.LANDED)
    return copies.select("source_path", "slug", "day", "body")


def backfill_history(spark: SparkSession, folder: str) -> DataFrame:
    """One backfill run over the history already landed; returns the history landing."""
    apply_settings(spark)
    root = scratch_dir(spark, "history")
    raw = _latest(spark, folder).filter(F.col("source_path").contains("_history_"))
    seed = raw.join(_scan_raw(spark, folder).select("source_path", "slug", "day").dropDuplicates(["source_path"]),
                    "source_path")
    landing.land_history(seed, root)
    run = collect_job.backfill_history(_responses(spark, folder), _scan_locations(spark, folder), root)
    return run.landed.select("source_path", "slug", "day", "body")


def plan_gap_backfill(spark: SparkSession, folder: str, registry_path: str) -> DataFrame:
    """History requests for the city days of 2025 and 2026 that lack readings; the registry is a JSON file."""
    apply_settings(spark)
    readings = clean_job.typed_clean(rebuild_clean_by_country(spark, folder))
    return C.plan_gap_backfill(read_registry_json(spark, registry_path), readings, GAPS_FROM, BACKFILL_END)


# --- landing and scans ------------------------------------------------------

def scan_raw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The current copy of every landed path."""
    apply_settings(spark)
    return _latest(spark, folder)


def land_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot copy appended to an empty landing; returns the landing."""
    apply_settings(spark)
    root = scratch_dir(spark, "snapshots")
    snaps = _scan_raw(spark, folder).filter(F.col("source_path").contains("_current_"))
    landing.land_snapshots(snaps, root)
    return landing.read_landing(spark, root).select("source_path", "slug", "day", "body")


def land_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every history copy landed into an empty history landing; returns its current view."""
    apply_settings(spark)
    root = scratch_dir(spark, "history")
    hist = _scan_raw(spark, folder).filter(F.col("source_path").contains("_history_"))
    landing.land_history(hist, root)
    return landing.current_history(spark, root).select("source_path", "slug", "day", "body")


# --- cleaning ---------------------------------------------------------------

def parse_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each current document, typed, accepted or rejected whole."""
    apply_settings(spark)
    return D.parsed_summary(_parsed(spark, folder))


def reject_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents set aside whole, with the rule they break."""
    apply_settings(spark)
    return D.rejects_of(_parsed(spark, folder))


def explode_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """One row per list entry of every accepted document."""
    apply_settings(spark)
    return D.explode_parsed(_parsed(spark, folder))


def filter_timed(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that carry a time."""
    apply_settings(spark)
    return D.filter_timed(D.explode_parsed(_parsed(spark, folder)))


def flatten_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Timed entries on the clean columns, with path and position."""
    apply_settings(spark)
    return D.readings_of(_parsed(spark, folder))


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot readings followed by history readings, as a bag."""
    apply_settings(spark)
    return D.union_feeds(D.readings_of(_parsed(spark, folder)))


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """The last reading per city and exact second."""
    apply_settings(spark)
    return D.dedup_keep_last(D.union_feeds(D.readings_of(_parsed(spark, folder))))


def epoch_to_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct reading time with its UTC text."""
    apply_settings(spark)
    return D.epoch_iso_pairs(D.filter_timed(D.explode_parsed(_parsed(spark, folder))))


def rebuild_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The whole clean table; rejects are quarantined and the CSV export written."""
    apply_settings(spark)
    root = scratch_dir(spark, "rebuild")
    run = clean_job.rebuild_clean(_scan_raw(spark, folder), export_root=f"{root}/export",
                                  quarantine_root=f"{root}/rejects")
    return run.clean


def rebuild_clean_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table keyed by city, country and second."""
    apply_settings(spark)
    return _clean(spark, folder, keys=("ville", "pays", "timestamp_utc"))


def rebuild_from_files(spark: SparkSession, files_root: str) -> DataFrame:
    """The clean table of a folder of landed JSON files; rejects and the CSV export go to a scratch folder."""
    apply_settings(spark)
    root = scratch_dir(spark, "rebuild-files")
    run = clean_job.rebuild_clean(read_landed_files(spark, files_root), export_root=f"{root}/export",
                                  quarantine_root=f"{root}/rejects")
    return run.clean


def sort_chronological(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table numbered in export order."""
    apply_settings(spark)
    order = [F.col("timestamp_utc").asc(), F.col("ville").asc_nulls_last()]
    ranked = rank_rows(_clean(spark, folder), order, "seq")
    return ranked.select("seq", *schemas.CLEAN_COLUMNS)


def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, cities, first and last instant of the clean table."""
    apply_settings(spark)
    return D.coverage_summary(_clean(spark, folder))


def write_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table written as a CSV export and read back."""
    apply_settings(spark)
    root = scratch_dir(spark, "export")
    clean_export.write_clean_csv(_clean(spark, folder), root)
    back = clean_export.read_current_export(spark, root)
    return back.select(*[instant_to_iso(c).alias(c) if c == "timestamp_utc" else F.col(c)
                         for c in schemas.CLEAN_COLUMNS])


def scan_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the exported clean CSV text."""
    apply_settings(spark)
    return _csv_rows(spark, folder)


def unlocated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Exported rows without a city."""
    apply_settings(spark)
    rows = S.unlocated_rows(_csv_rows(spark, folder))
    return rows.select("file_name", "line_no", *[c for c in schemas.CLEAN_COLUMNS if c != "ville"])


def parse_utc_timestamp_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct instant text of the export with its UTC instant."""
    apply_settings(spark)
    lines = read_table(spark, folder, "clean_csv_lines", schemas.CSV_LINES).filter(F.col("line_no") > 1)
    texts = lines.select(clean_export.split_csv_line("line").getField("timestamp_utc").alias("text"))
    texts = texts.filter(F.col("text").isNotNull() & (F.col("text") != "")).distinct()
    return texts.select("text", parse_utc_timestamp("text").alias("instant"))


# --- calendar and dimensions ------------------------------------------------

def _clean_instants(spark: SparkSession, folder: str) -> DataFrame:
    return clean_job.typed_clean(_clean(spark, folder))


def calendar_fields(spark: SparkSession, folder: str) -> DataFrame:
    """UTC date, hour, month and year of each observed instant."""
    apply_settings(spark)
    dim = S.build_time_dimension(_clean_instants(spark, folder))
    return dim.select("timestamp_utc", "date", "heure", "mois", "annee")


def weekday_labels(spark: SparkSession, folder: str) -> DataFrame:
    """French UTC weekday and weekend flag of each observed instant."""
    apply_settings(spark)
    dim = S.build_time_dimension(_clean_instants(spark, folder))
    return dim.select("timestamp_utc", "jour_semaine", "est_weekend")


def build_time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One time-dimension row per observed second."""
    apply_settings(spark)
    return S.build_time_dimension(_clean_instants(spark, folder))


def distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    """One location per city and country with its latest coordinates."""
    apply_settings(spark)
    return S.distinct_locations(_clean_instants(spark, folder))


# --- star merges ------------------------------------------------------------

def scan_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse key maps: city ids with names, instant ids with instants."""
    apply_settings(spark)
    prior = _prior(spark, folder)
    v = prior.dim_ville.select(F.lit("ville").alias("dim"), F.col("ville_id").alias("id"), "nom", "pays",
                               F.lit(None).cast("timestamp").alias("timestamp_utc"))
    t = prior.dim_temps.select(F.lit("temps").alias("dim"), F.col("temps_id").alias("id"),
                               F.lit(None).cast("string").alias("nom"), F.lit(None).cast("string").alias("pays"),
                               "timestamp_utc")
    return v.unionByName(t)


def upsert_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The city dimension after merging the export's locations."""
    apply_settings(spark)
    return _csv_plan(spark, folder).villes.table


def insert_new_times(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension after inserting the export's new instants."""
    apply_settings(spark)
    return _csv_plan(spark, folder).temps.table


def join_location_key(spark: SparkSession, folder: str) -> DataFrame:
    """Load-source rows with their city key."""
    apply_settings(spark)
    plan = _csv_plan(spark, folder)
    return S.join_location_key(plan.source, plan.villes.table)


def join_time_key(spark: SparkSession, folder: str) -> DataFrame:
    """Load-source rows keyed by city and instant, as fact columns."""
    apply_settings(spark)
    plan = _csv_plan(spark, folder)
    return S.join_time_key(S.join_location_key(plan.source, plan.villes.table), plan.temps.table)


def upsert_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after merging the export's readings."""
    apply_settings(spark)
    return _csv_plan(spark, folder).facts.table


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ids given to the rows a load inserts."""
    apply_settings(spark)
    return load_job.inserted_ids(_csv_plan(spark, folder))


def upsert_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """New, matched and untouched keys per star table for one load."""
    apply_settings(spark)
    return load_job.change_counts(_csv_plan(spark, folder))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the star's rules."""
    apply_settings(spark)
    return audit.check_constraints(_prior(spark, folder).tables())


def constraint_violation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows behind each violation."""
    apply_settings(spark)
    return audit.violation_rows(_prior(spark, folder).tables())


def star_to_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The star joined back into readings; stored NaN reads as missing."""
    apply_settings(spark)
    prior = _prior(spark, folder)
    joined = S.star_readings(prior.dim_ville, prior.dim_temps, prior.fact_aqi, nan_as_null=True)
    return joined.drop("ville_id", "temps_id")


def load_changed_months(spark: SparkSession, folder: str) -> DataFrame:
    """What each month gains when the export is loaded into the prior star, kept by month."""
    apply_settings(spark)
    store = MonthStore(spark, scratch_dir(spark, "star-by-month"))
    store.seed(_prior(spark, folder))
    return load_changed_months_job(_csv_rows(spark, folder), store, order=("file_name", "line_no"))


def repair_star(spark: SparkSession, folder: str) -> DataFrame:
    """The prior star with its repeated cities and instants merged, joined."""
    apply_settings(spark)
    root = scratch_dir(spark, "repair")
    star = repair_and_publish(_prior(spark, folder), _scan_locations(spark, folder), StarStore(spark, f"{root}/star"), f"{root}/orphans")
    return _joined(star)


def reconcile_star(spark: SparkSession, folder: str) -> DataFrame:
    """Readings on which the landed documents and the prior star disagree."""
    apply_settings(spark)
    prior = _prior(spark, folder)
    stored = S.star_readings(prior.dim_ville, prior.dim_temps, prior.fact_aqi, nan_as_null=True)
    return reconcile(_clean_instants(spark, folder), stored)


def _seeded_store(spark: SparkSession, folder: str, purpose: str) -> StarStore:
    store = StarStore(spark, scratch_dir(spark, purpose))
    store.write(_prior(spark, folder))
    return store


def _joined(star) -> DataFrame:
    return S.star_readings(star.dim_ville, star.dim_temps, star.fact_aqi).select(*STAR_COLUMNS)


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """The star after loading the export into the prior star, joined."""
    apply_settings(spark)
    store = StarStore(spark, scratch_dir(spark, "star"))
    load_job.load_star(_csv_rows(spark, folder), _prior(spark, folder), store, order=("file_name", "line_no"))
    return _joined(store.current())


def load_star_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """A load stopped after its dimensions, rerun from the last complete star, then replayed."""
    apply_settings(spark)
    store = _seeded_store(spark, folder, "star")
    order = ("file_name", "line_no")
    load_job.load_star(_csv_rows(spark, folder), store.current(), store, order=order, stop_after_dimensions=True)
    load_job.load_star(_csv_rows(spark, folder), store.current(), store, order=order)
    load_job.load_star(_csv_rows(spark, folder), store.current(), store, order=order)
    return _joined(store.current())


def write_star(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the three star tables written by one load."""
    apply_settings(spark)
    store = StarStore(spark, scratch_dir(spark, "star"))
    run = load_job.load_star(_csv_rows(spark, folder), _prior(spark, folder), store, order=("file_name", "line_no"))
    current = store.current()
    rows = [(n, t.count()) for n, t in current.tables().items()]
    assert run is not None
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")


def rebuild_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the clean table from the landed documents and load it into the prior star."""
    apply_settings(spark)
    root = scratch_dir(spark, "rebuild-load")
    store = StarStore(spark, f"{root}/star")
    run = clean_job.rebuild_clean(_scan_raw(spark, folder), export_root=f"{root}/export",
                                  quarantine_root=f"{root}/rejects")
    load_job.load_star(clean_job.typed_clean(run.clean), _prior(spark, folder), store)
    return _joined(store.current())


def run_once(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Land new snapshot responses beside the documents, rebuild, and load the prior star."""
    apply_settings(spark)
    root = scratch_dir(spark, "run")
    raw = _scan_raw(spark, folder)
    snapshots = f"{root}/snapshots"
    collect_job.collect_snapshots(_responses(spark, folder), _scan_locations(spark, folder), snapshots,
                                  strict=strict, landed_after=raw)
    landed = landing.read_landing(spark, snapshots)
    everything = raw.select(*landing.LANDING_COLUMNS)
    if landed is not None:
        everything = everything.unionByName(landed)
    run = clean_job.rebuild_clean(everything, export_root=f"{root}/export", quarantine_root=f"{root}/rejects")
    store = StarStore(spark, f"{root}/star")
    load_job.load_star(clean_job.typed_clean(run.clean), _prior(spark, folder), store)
    return _joined(store.current())


# --- reports ----------------------------------------------------------------

def daily_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily air-quality figures per city from the star."""
    apply_settings(spark)
    from brume.operators import reports

    prior = _prior(spark, folder)
    return reports.daily_city_summary(prior.dim_ville, prior.dim_temps, prior.fact_aqi)


def pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's unbroken runs of readings at the two worst index levels."""
    apply_settings(spark)
    return episodes(clean_job.typed_clean(rebuild_clean_by_country(spark, folder)))


def daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Collection coverage per city and day of the clean table."""
    apply_settings(spark)
    from brume.operators import reports

    return reports.daily_coverage(_clean(spark, folder))
