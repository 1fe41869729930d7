"""Job-market figures from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedloom.contract import KEY_COLUMN
from feedloom.plans.tables import read_table

SKILL_COLUMNS = ("soft_skills", "professional_skills", "language_skills", "it_skills")
CAMPAIGN = ["advertiser_name", "job_title"]
PAY_GROUP = ["profession_group", "experience_level", "salary_time_scale"]


def latest_rows(warehouse: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each posting's row with the greatest id; rows without a key all count."""
    keyed = warehouse.where(F.col(KEY_COLUMN).isNotNull()).groupBy(KEY_COLUMN).agg(
        F.max_by(F.struct(*columns), "id").alias("latest")
    )
    return keyed.select("latest.*").unionByName(warehouse.where(F.col(KEY_COLUMN).isNull()).select(*columns))


def salary_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Median and quartiles of the advertised salary per profession group and experience."""
    postings = latest_rows(read_table(spark, folder, "warehouse_postings"), [*PAY_GROUP, "salary"])
    quartiles = F.percentile("salary", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        postings.where(F.col("salary").isNotNull())
        .groupBy(*PAY_GROUP)
        .agg(F.count("*").alias("postings"), quartiles.alias("q"))
        .select(
            *PAY_GROUP, "postings",
            F.get("q", F.lit(0)).alias("lower_quartile"), F.get("q", F.lit(1)).alias("median"),
            F.get("q", F.lit(2)).alias("upper_quartile"),
        )
    )


def open_postings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Postings open and postings new in each month and region, and how many advertisers stood behind them.

    A posting is open from its date to its expiration date, or on its date alone if it has no
    later one. It counts in every month of that span.
    """
    postings = latest_rows(read_table(spark, folder, "warehouse_postings"), ["date", "expiration_date", "region", "advertiser_name"])
    first, last = F.trunc("date", "month"), F.trunc(F.greatest("date", "expiration_date"), "month")
    months = F.sequence(first, last, F.expr("interval 1 month"))
    spans = postings.where(F.col("date").isNotNull()).select("region", "advertiser_name", first.alias("first"), F.explode(months).alias("month"))
    return spans.groupBy("month", "region").agg(
        F.count("*").alias("open_postings"),
        F.count_if(F.col("month") == F.col("first")).alias("new_postings"),
        F.count_distinct("advertiser_name").alias("advertisers"),
    )


def skill_demand_by_profession(spark: SparkSession, folder: str) -> DataFrame:
    """How often each profession group asks for a skill, and how that compares with the whole market.

    ``share`` is the percentage of the group's postings that name the skill. ``lift`` divides it by
    the share over all groups, so skills typical of a group lie above 1.
    """
    postings = latest_rows(read_table(spark, folder, "warehouse_postings"), ["profession_group", *SKILL_COLUMNS])
    groups = postings.groupBy(F.col("profession_group").alias("group")).agg(F.count("*").alias("group_postings"))
    market = groups.agg(F.sum("group_postings")).first()[0]

    def skills(column: str):
        items = F.transform(F.split(column, ","), lambda item: F.trim(item))
        named = F.array_distinct(F.filter(items, lambda item: item != ""))
        return F.transform(named, lambda item: F.struct(F.lit(column).alias("kind"), item.alias("skill")))

    asked = F.concat(*[F.coalesce(skills(c), F.array()) for c in SKILL_COLUMNS])
    demand = postings.select("profession_group", F.inline(asked)).groupBy("profession_group", "kind", "skill").agg(F.count("*").alias("postings"))
    everywhere = F.sum("postings").over(Window.partitionBy("kind", "skill"))
    return (
        demand.withColumn("everywhere", everywhere)
        .join(groups, F.col("profession_group").eqNullSafe(F.col("group")))
        .select(
            "profession_group", "kind", "skill", "postings",
            (100 * F.col("postings") / F.col("group_postings")).alias("share"),
            (F.col("postings") / F.col("group_postings") / (F.col("everywhere") / F.lit(market))).alias("lift"),
        )
    )


def hiring_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days on which an advertiser always had a posting open for the same job title.

    Postings are first reduced to how many opened and closed per day. The running total of a title
    therefore reads a row per day, however many postings it has; a campaign starts where the total
    leaves zero.
    """
    warehouse = read_table(spark, folder, "warehouse_postings")
    postings = latest_rows(warehouse, ["date", "expiration_date", *CAMPAIGN, "location"]).dropna(subset=["date", *CAMPAIGN])

    def event(day, opened: int, change: int):
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"), F.lit(change).alias("change"))

    closed = F.date_add(F.greatest("date", "expiration_date"), 1)
    events = postings.select(*CAMPAIGN, F.inline(F.array(event(F.col("date"), 1, 1), event(closed, 0, -1))))
    by_day = Window.partitionBy(*CAMPAIGN).orderBy("day")
    days = (
        events.groupBy(*CAMPAIGN, "day")
        .agg(F.sum("opened").alias("opened"), F.sum("change").alias("change"))
        .withColumn("open", F.sum("change").over(by_day))
        .withColumn("first_day", F.last(F.when(F.col("open") == F.col("change"), F.col("day")), ignorenulls=True).over(by_day))
    )
    campaigns = days.groupBy(*CAMPAIGN, "first_day").agg(
        F.date_sub(F.max("day"), 1).alias("last_day"), F.sum("opened").alias("postings"), F.max("open").alias("most_open")
    )
    places = (
        postings.select(*CAMPAIGN, F.col("date").alias("day"), "location").distinct()
        .join(days.select(*CAMPAIGN, "day", "first_day"), [*CAMPAIGN, "day"])
        .groupBy(*CAMPAIGN, "first_day")
        .agg(F.count_distinct("location").alias("locations"))
    )
    return campaigns.join(places, [*CAMPAIGN, "first_day"]).select(
        *CAMPAIGN, "first_day", "last_day", "postings", "locations", "most_open"
    )


# Reference SQL (DuckDB dialect, input tables as views under their names).
_LATEST_ROWS_SQL = """(
  SELECT * FROM warehouse_postings
  QUALIFY row_number() OVER (PARTITION BY coalesce('k' || posting_id, 'n' || id) ORDER BY id DESC) = 1)"""

OPEN_POSTINGS_BY_MONTH_SQL = f"""
SELECT month::DATE AS month, region, count(*) AS open_postings,
  count(*) FILTER (month = date_trunc('month', date)) AS new_postings, count(DISTINCT advertiser_name) AS advertisers
FROM (
  SELECT *, unnest(generate_series(date_trunc('month', date)::TIMESTAMP, greatest(date, expiration_date)::TIMESTAMP, INTERVAL 1 MONTH)) AS month
  FROM {_LATEST_ROWS_SQL} WHERE date IS NOT NULL)
GROUP BY month, region
"""

SKILL_DEMAND_BY_PROFESSION_SQL = f"""
WITH postings AS {_LATEST_ROWS_SQL},
columns AS (
  UNPIVOT (SELECT id, profession_group, soft_skills, professional_skills, language_skills, it_skills FROM postings)
  ON soft_skills, professional_skills, language_skills, it_skills INTO NAME kind VALUE list),
named AS (
  SELECT DISTINCT id, profession_group, kind, trim(unnest(string_split(list, ',')), ' ') AS skill FROM columns),
groups AS (SELECT profession_group AS g, count(*) AS size FROM postings GROUP BY 1),
demand AS (SELECT profession_group, kind, skill, count(*) AS postings FROM named WHERE skill <> '' GROUP BY ALL)
SELECT profession_group, kind, skill, postings, 100.0 * postings / size AS share,
  postings::DOUBLE / size / (sum(postings) OVER (PARTITION BY kind, skill)::DOUBLE / (SELECT count(*) FROM postings)) AS lift
FROM demand JOIN groups ON profession_group IS NOT DISTINCT FROM g
"""

SALARY_BENCHMARKS_SQL = """
SELECT profession_group, experience_level, salary_time_scale, count(*) AS postings,
  quantile_cont(salary, 0.25)::DOUBLE AS lower_quartile, quantile_cont(salary, 0.5)::DOUBLE AS median,
  quantile_cont(salary, 0.75)::DOUBLE AS upper_quartile
FROM (
  SELECT *, row_number() OVER (PARTITION BY coalesce('k' || posting_id, 'n' || id) ORDER BY id DESC) AS place
  FROM warehouse_postings
) WHERE place = 1 AND salary IS NOT NULL GROUP BY ALL
"""

# Counts every open day of every posting; consecutive days share their distance to the row number.
HIRING_CAMPAIGNS_SQL = f"""
WITH postings AS (
  SELECT * FROM {_LATEST_ROWS_SQL} WHERE date IS NOT NULL AND advertiser_name IS NOT NULL AND job_title IS NOT NULL),
days AS (
  SELECT advertiser_name, job_title,
    unnest(generate_series(date::TIMESTAMP, greatest(date, expiration_date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
  FROM postings),
counted AS (SELECT advertiser_name, job_title, day, count(*) AS open FROM days GROUP BY ALL),
runs AS (
  SELECT *, day - row_number() OVER (PARTITION BY advertiser_name, job_title ORDER BY day)::INTEGER AS run FROM counted),
campaigns AS (
  SELECT advertiser_name, job_title, min(day) AS first_day, max(day) AS last_day, max(open) AS most_open
  FROM runs GROUP BY advertiser_name, job_title, run)
SELECT advertiser_name, job_title, first_day, last_day, count(*) AS postings, count(DISTINCT location) AS locations, most_open
FROM campaigns JOIN postings USING (advertiser_name, job_title) WHERE date BETWEEN first_day AND last_day GROUP BY ALL
"""
