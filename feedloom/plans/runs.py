"""Scheduled, notebook-style and incoming-drop load runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.contract import KEY_COLUMN, Contract
from feedloom.functions import lookback_window
from feedloom.operators.profile import null_profile, rank_null_columns
from feedloom.plans.load import LoadResult, appended_rows, load_postings, parsed_once
from feedloom.plans.tables import read_contract, read_table
from feedloom.session import run_folder
from feedloom.sources import listing as files
from feedloom.sources.feed import read_listed_files
from feedloom.sources.warehouse import Warehouse, ensure_table, max_id, read_history, skip_if_empty

RUN_DATE = dt.date(2025, 1, 15)


def feed_of_selection(feed_table: DataFrame, selected: DataFrame, bounded: bool = True) -> DataFrame:
    """Records of the selected files from a table of already-read records.

    A bounded selection (at most folders x files paths) is brought to the driver once
    and applied as a literal ``IN`` filter, which reaches the scan and is not
    recomputed in every branch that reads the feed. An unbounded one stays a join.
    """
    if bounded:
        paths = sorted(r["path"] for r in selected.select("path").collect())
        return feed_table.where(F.col("source_path").isin(paths) if paths else F.lit(False))
    paths = selected.select(F.col("path").alias("source_path"))
    return feed_table.join(paths, "source_path", "left_semi")


def run_warehouse(folder: str, run_dir: str) -> Warehouse:
    """The folder's warehouse for one run: stored rows stay where they are, new ones go to ``run_dir``."""
    return Warehouse(path=f"{run_dir}/warehouse", base=(f"{folder.rstrip('/')}/warehouse_postings.parquet",))


def scheduled_load(
    spark: SparkSession,
    listing: DataFrame,
    feed_table: DataFrame | None,
    target: Warehouse,
    contract: Contract,
    run_dir: str,
    as_of: dt.date = RUN_DATE,
    months: int | None = 6,
    files_per_folder: int | None = 2,
    lookback_days: int | None = 180,
    ledger_path: str | None = None,
    spread: int | None = None,
    start_id: int | None = None,
) -> LoadResult:
    """One scheduled run: select files, drop known keys, clean, check and append.

    With ``feed_table=None`` the selected files are read from storage (gzipped JSON
    lines, parsed against the contract's raw schema, ``spread`` as in
    :func:`read_feed_files`); otherwise ``feed_table`` holds records already read, with
    their ``source_path``. ``lookback_days=None`` compares against every warehouse key.
    After a successful append the selected paths that the ledger at ``ledger_path``
    lacks are added to it. The counts of all stages are printed.
    """
    selected = files.select_feed_files(listing, months, files_per_folder)
    bounded = months is not None and files_per_folder is not None
    if feed_table is None:
        feed = parsed_once(spark, read_listed_files(spark, selected, contract.raw_schema(), spread), run_dir)
    else:
        feed = feed_of_selection(feed_table, selected, bounded)
    ensure_table(spark, target, contract)
    window = None if lookback_days is None else lookback_window(as_of, lookback_days)
    known = read_history(spark, target, window, columns=(KEY_COLUMN,))
    result = load_postings(
        spark, feed, target, contract, f"{run_dir}/load", known=known, start_id=start_id
    )
    if ledger_path is not None:
        fetched = selected.select("path", F.lit(dt.datetime.now()).alias("fetched_at")).distinct()
        if Warehouse(path=ledger_path).exists(spark):
            fetched = fetched.join(spark.read.parquet(ledger_path), "path", "left_anti")
        skip_if_empty(fetched, lambda df: df.write.mode("append").parquet(ledger_path))
    print(f"run {as_of} stage counts: history {known.count()}, {result.counts}")
    return result


def scheduled_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """The three-hourly run for 2025-01-15: six folders, two files each, 180-day window."""
    run_dir = run_folder(spark, "scheduled")
    target = run_warehouse(folder, run_dir)
    ledger = f"{run_dir}/ledger"
    read_table(spark, folder, "load_ledger").select("path", "fetched_at").write.parquet(ledger)
    result = scheduled_load(
        spark,
        read_table(spark, folder, "feed_files"),
        read_table(spark, folder, "feed_postings"),
        target,
        read_contract(spark, folder),
        run_dir,
        ledger_path=ledger,
    )
    return appended_rows(result)


def trial_month_load(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook run: the latest folder's first file against a 30-day window.

    Prints the NULL profile of the file's records, by count and by percentage.
    """
    run_dir = run_folder(spark, "trial")
    listing = read_table(spark, folder, "feed_files")
    feed_table = read_table(spark, folder, "feed_postings")
    selected = files.select_feed_files(listing, 1, 1)
    read = feed_of_selection(feed_table, selected).drop("source_path")
    profile = null_profile(read).select("Labels", "Null_Counts", "Null_Percentages")
    rank_null_columns(profile, "Null_Counts").show(20, truncate=False)
    rank_null_columns(profile, "Null_Percentages").show(20, truncate=False)
    target = run_warehouse(folder, run_dir)
    result = scheduled_load(
        spark, listing, feed_table, target, read_contract(spark, folder), run_dir,
        months=1, files_per_folder=1, lookback_days=30,
    )
    return appended_rows(result)


def load_clean_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The load job over the whole feed: every key the warehouse lacks, at any date."""
    run_dir = run_folder(spark, "load")
    target = run_warehouse(folder, run_dir)
    feed = read_table(spark, folder, "feed_postings")
    # Records that failed to parse still compete as versions of their key here.
    readable = feed.withColumn("_corrupt_record", F.lit(None).cast("string"))
    result = load_postings(spark, readable, target, read_contract(spark, folder), run_dir)
    return appended_rows(result)


def month_start(folder_col: str = "folder"):
    """The month a ``.../YYYY-MM/`` folder stands for, as a date."""
    return F.to_date(F.regexp_extract(F.col(folder_col), r"(\d{4}-\d{2})/?$", 1), "yyyy-MM")


def listing_before(listing: DataFrame, as_of: dt.date) -> DataFrame:
    """The listing as a run on ``as_of`` saw it: folders of months before ``as_of``'s."""
    return listing.where(month_start() < F.lit(as_of.replace(day=1)))


def monthly_run_dates(first: dt.date, last: dt.date, day: int = 15) -> list[dt.date]:
    dates, d = [], first.replace(day=day)
    while d <= last:
        dates.append(d)
        d = (d.replace(day=1) + dt.timedelta(days=32)).replace(day=day)
    return dates


def backfill_monthly_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Replays the scheduled run on the 15th of every month, 2023-02 to 2025-01.

    Each run sees the folders of earlier months and the warehouse as the previous
    run left it; its rows are appended before the next run starts.
    """
    run_dir = run_folder(spark, "backfill")
    contract = read_contract(spark, folder)
    listing = read_table(spark, folder, "feed_files")
    feed_table = read_table(spark, folder, "feed_postings")
    target = run_warehouse(folder, run_dir)
    outputs = []
    # This replay is the warehouse's only writer, so it carries the greatest id along.
    ensure_table(spark, target, contract)
    last_id = max_id(spark, target)
    for as_of in monthly_run_dates(dt.date(2023, 2, 15), dt.date(2025, 1, 15)):
        result = scheduled_load(
            spark, listing_before(listing, as_of), feed_table, target, contract,
            f"{run_dir}/{as_of.isoformat()}", as_of=as_of, start_id=last_id,
        )
        last_id += result.counts.get("loaded", 0)
        if result.counts.get("loaded"):
            outputs.append(appended_rows(result).select(F.lit(as_of).alias("run_as_of"), "*"))
    if not outputs:
        return spark.createDataFrame(
            [], "run_as_of date, posting_id string, id bigint, date date, sequence_number bigint"
        )
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out


# Reference SQL (DuckDB dialect, input tables as views under their names). The load
# rules are restated on the raw values: which postings a run appends, and their ids.

_DATE_TEXT = r"^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?\s*$"
_INTEGER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def duck_date_rule(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '{_DATE_TEXT}') THEN CAST(try_strptime("
        f"regexp_extract({x}, '{_DATE_TEXT}', 1) || '-' || "
        f"coalesce(nullif(regexp_extract({x}, '{_DATE_TEXT}', 2), ''), '1') || '-' || "
        f"coalesce(nullif(regexp_extract({x}, '{_DATE_TEXT}', 3), ''), '1'), '%Y-%m-%d') AS DATE) END"
    )


def duck_integer_rule(x: str, target: str = "BIGINT") -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '{_INTEGER_TEXT}') THEN TRY_CAST("
        rf"regexp_extract({x}, '^\s*([+-]?)', 1) || '0' || regexp_extract({x}, '^\s*[+-]?(\d*)', 1)"
        f" AS {target}) END"
    )


# Text columns kept as delivered, with their declared widths.
_PLAIN_WIDTHS = {
    "job_id": 32, "posting_id": 32, "language": 3, "job_title": 255, "location": 5,
    "location_name": 255, "location_coordinates": 30, "advertiser_street": 255,
    "advertiser_postal_code": 15, "advertiser_location": 255, "available_contact_fields": 100,
    "organization_name": 255, "organization_address": 255, "organization_street_number": 100,
    "organization_postal_code": 5, "organization_location": 5, "organization_location_name": 255,
    "advertiser_house_number": 15, "location_postal_code": 7, "salary_from_rate": 10,
    "salary_time_scale": 1, "salary_to_rate": 10,
}
# Coded attributes, with the widths of their values.
_CODE_WIDTHS = {
    "source_type": 2, "profession": 4, "profession_group": 4, "profession_class": 4,
    "profession_isco_code": 10, "region": 2, "education_level": 2, "advertiser_type": 2,
    "organization_industry": 2, "organization_activity": 10, "organization_size": 2,
    "organization_region": 2, "contract_type": 2, "employment_type": 1, "experience_level": 17,
    "profession_kldb_code": 5, "profession_onet_2019_code": 10,
}
# Comma-separated contact lists: items kept, declared width.
_LIST_CAPS = {"advertiser_phone": (10, 255), "advertiser_email": (5, 255), "advertiser_website": (5, 255)}
# Counts, hours, years and salaries parsed as integers into 32-bit columns.
_INTEGER_COLUMNS = (
    "posting_count", "source_website_count", "duration", "hours_per_week_from", "hours_per_week_to",
    "experience_years_from", "salary", "salary_from", "salary_to", "experience_years_to",
)


def _breaks_contract() -> str:
    out = [f"length({c}) > {w}" for c, w in _PLAIN_WIDTHS.items()]
    out += [f"length({c}.value) > {w}" for c, w in _CODE_WIDTHS.items()]
    out += [
        f"length(array_to_string(list_slice(string_split({c}, ','), 1, {n}), ',')) > {w}"
        for c, (n, w) in _LIST_CAPS.items()
    ]
    out += [f"{duck_integer_rule(c)} NOT BETWEEN -2147483648 AND 2147483647" for c in _INTEGER_COLUMNS]
    out.append("advertiser_spend NOT BETWEEN -2147483648 AND 2147483647")
    whole = duck_integer_rule("working_hours_type.value")
    out.append(
        f"({whole} NOT BETWEEN -2147483648 AND 2147483647 OR length(CAST({whole} AS VARCHAR)) > 1)"
    )
    return " OR ".join(f"coalesce({c}, false)" for c in out)


def _selected_files(months: int, per_folder: int) -> str:
    return f"""
      SELECT path FROM (
        SELECT folder, path, row_number() OVER (PARTITION BY folder ORDER BY path) AS file_rank
        FROM feed_files WHERE ends_with(path, '.jsonl.gz'))
      WHERE file_rank <= {per_folder}
        AND folder IN (SELECT DISTINCT folder FROM feed_files ORDER BY folder DESC LIMIT {months})"""


def _load_ctes(feed_filter: str, known: str) -> str:
    return f"""
WITH feed AS (SELECT * FROM feed_postings WHERE {feed_filter}),
delta AS (SELECT * FROM feed
          WHERE posting_id NOT IN (SELECT posting_id FROM warehouse_postings
                                   WHERE posting_id IS NOT NULL AND {known})),
kept AS (SELECT * FROM (
           SELECT *, {duck_date_rule("date")} AS d,
                  row_number() OVER (PARTITION BY posting_id
                                     ORDER BY {duck_date_rule("date")} DESC NULLS LAST,
                                              sequence_number DESC NULLS LAST) AS rn
           FROM delta) WHERE rn = 1),
loaded AS (SELECT * FROM kept WHERE NOT ({_breaks_contract()}))
"""


def _load_sql(feed_filter: str, known: str) -> str:
    return _load_ctes(feed_filter, known) + """
SELECT posting_id,
       (SELECT coalesce(max(id), 0) FROM warehouse_postings)
         + row_number() OVER (ORDER BY d NULLS FIRST, posting_id) AS id,
       d AS date, sequence_number
FROM loaded
"""


_VALID_RECORD = "_corrupt_record IS NULL AND posting_id IS NOT NULL AND posting_id <> ''"

SCHEDULED_LOAD_SQL = _load_sql(
    f"{_VALID_RECORD} AND source_path IN ({_selected_files(6, 2)})",
    "date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'",
)

TRIAL_MONTH_LOAD_SQL = _load_sql(
    f"{_VALID_RECORD} AND source_path IN ({_selected_files(1, 1)})",
    "date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'",
)

WHOLE_FEED_LOAD_SQL = _load_sql("posting_id IS NOT NULL AND posting_id <> ''", "true")

_SCHEDULED_FILES = f"source_path IN ({_selected_files(6, 2)})"

SCHEDULED_RUN_OUTCOMES_SQL = (
    _load_ctes(f"{_VALID_RECORD} AND {_SCHEDULED_FILES}", "date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'")
    + f""",
selected AS (SELECT * FROM feed_postings WHERE {_SCHEDULED_FILES})
SELECT 'corrupt' AS outcome, count(*) AS rows FROM selected WHERE _corrupt_record IS NOT NULL
UNION ALL SELECT 'null_key', count(*) FROM selected
  WHERE _corrupt_record IS NULL AND (posting_id IS NULL OR posting_id = '')
UNION ALL SELECT 'known', (SELECT count(*) FROM feed) - (SELECT count(*) FROM delta)
UNION ALL SELECT 'superseded', (SELECT count(*) FROM delta) - (SELECT count(*) FROM kept)
UNION ALL SELECT 'rejected', (SELECT count(*) FROM kept) - (SELECT count(*) FROM loaded)
UNION ALL SELECT 'loaded', count(*) FROM loaded
"""
)
