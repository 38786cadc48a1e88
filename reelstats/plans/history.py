"""Every version of every user profile, with the drop lines that began and ended it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.time import SECONDS_PER_DAY
from reelstats.plans.common import PROFILE_COLUMNS, profiles
from reelstats.plans.ingest import INGEST_RATING_LINES_SQL
from reelstats.plans.merge import UPSERT_VIEWER_LINES_SQL, viewer_line_rejects
from reelstats.session import job_folder
from reelstats.sources import drops
from reelstats.sources import warehouse as wh
from reelstats.sources.releases import release, released, releases

HISTORY_COLUMNS = [
    "user_id", "version", *PROFILE_COLUMNS, "from_file", "from_line", "to_file", "to_line", "is_current",
]


def profile_versions(records: DataFrame) -> DataFrame:
    """Numbers the versions in ``records``: the attributes of ``user_id`` from line ``from_line`` of ``from_file`` on.

    A record equal to the one before it begins no version. Records without a
    file come first.
    """
    order = Window.partitionBy("user_id").orderBy("from_file", "from_line")
    profile = F.struct(*PROFILE_COLUMNS)
    changed = records.withColumn("_changed", ~F.lag(profile).over(order).eqNullSafe(profile)).where("_changed")
    return changed.select(
        "user_id", F.row_number().over(order).alias("version"), *PROFILE_COLUMNS, "from_file", "from_line",
        F.lead("from_file").over(order).alias("to_file"), F.lead("from_line").over(order).alias("to_line"),
        F.lead("user_id").over(order).isNull().alias("is_current"),
    )


def merge_into_history(history: DataFrame, viewer_lines: DataFrame) -> DataFrame:
    """``history`` after later drops: changed users get new versions, the others stay as they are."""
    valid = drops.classify_viewer_lines(viewer_lines).where(F.col("reason").isNull())
    new = valid.select("user_id", *PROFILE_COLUMNS, F.col("source_file").alias("from_file"), F.col("line_no").alias("from_line"))
    # Earlier versions are closed for good: only the current one meets the new records.
    named = new.select("user_id").distinct().withColumn("_named", F.lit(True))
    marked = history.join(named, "user_id", "left")
    open_ = marked.where("_named AND is_current")
    begun = open_.select("user_id", F.col("version").alias("_before"))
    versions = profile_versions(open_.select(*new.columns).unionByName(new)).join(begun, "user_id", "left")
    versions = versions.withColumn("version", F.col("version") + F.coalesce(F.col("_before") - 1, F.lit(0)))
    return marked.where("_named IS NULL OR NOT is_current").select(*HISTORY_COLUMNS).unionByName(versions.select(*HISTORY_COLUMNS))


def start_history(spark: SparkSession, root: str, viewers: DataFrame) -> None:
    """Stores the profile table as the first version of each user."""
    first = profiles(viewers).select("*", F.lit(None).cast("string").alias("from_file"), F.lit(None).cast("long").alias("from_line"))
    release(spark, root, {"history": profile_versions(first)})


def merge_drops(spark: SparkSession, root: str, viewer_lines: DataFrame) -> DataFrame:
    """Merges the drops that the stored history doesn't have yet; returns the new history.

    Drops count in the order of their file names. One that sorts before a merged
    drop would change closed versions, so it is refused. The history and the
    list of its drops change in one step: a run cut short changes nothing. Lines
    that can't be used go to the table ``rejected`` of the release.
    """
    history = released(spark, root, "history")
    if history is None:
        raise ValueError(f"no profile history under {root}")
    done = {name for row in releases(spark, root).select("merged").collect() for name in row["merged"]}
    names = sorted(row[0] for row in viewer_lines.select("source_file").distinct().collect())  # one name per drop file
    new = [name for name in names if name not in done]
    if not new:
        return history
    if done and new[0] < max(done):
        raise ValueError(f"drop {new[0]} is older than {max(done)}, which is merged")
    lines = viewer_lines.where(F.col("source_file").isin(new))
    release(spark, root, {"history": merge_into_history(history, lines), "rejected": viewer_line_rejects(lines)}, merged=new)
    return released(spark, root, "history")


def rating_profiles_as_of(rating_lines: DataFrame, viewers: DataFrame, viewer_lines: DataFrame) -> DataFrame:
    """Every valid rating line with the profile that its user had when the rating was made.

    A users line counts from the start (UTC) of the date in its file's name;
    lines of files without a real date are left out. Of one user's lines of one
    date the last one counts. Before the first, the user has the profile of the
    profile table, or none. A rating meets its user's versions only, so a user
    with very many ratings can be split over tasks.
    """
    day = F.regexp_extract("source_file", r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)", 1).try_cast("date")
    valid = drops.classify_viewer_lines(viewer_lines).where(F.col("reason").isNull()).withColumn("profile_date", day)
    last = F.max_by(F.struct(*PROFILE_COLUMNS), F.struct("source_file", "line_no")).alias("p")
    dated = valid.where("profile_date IS NOT NULL").groupBy("user_id", "profile_date").agg(last)
    dated = dated.select("user_id", "p.*", "profile_date")
    known = profiles(viewers).withColumn("profile_date", F.lit(None).cast("date")).unionByName(dated)
    begins = F.unix_date("profile_date").cast("long") * SECONDS_PER_DAY
    versions = known.withColumn("_begins", begins)
    ends = F.lead("_begins").over(Window.partitionBy("user_id").orderBy("_begins"))
    versions = versions.withColumn("_ends", ends).withColumnRenamed("user_id", "_user")
    held = (F.col("user_id") == F.col("_user")) & (F.col("_begins").isNull() | (F.col("ts") >= F.col("_begins")))
    held &= F.col("_ends").isNull() | (F.col("ts") < F.col("_ends"))
    return drops.valid_rating_rows(rating_lines).join(versions, held, "left").drop("_user", "_begins", "_ends")


def rating_profiles_as_of_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_profiles_as_of(wh.rating_lines(spark, base_dir), wh.viewers(spark, base_dir), wh.viewer_lines(spark, base_dir))


def viewer_profile_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_folder(spark, "viewer_profile_history")
    start_history(spark, root, wh.viewers(spark, base_dir))
    return merge_drops(spark, root, wh.viewer_lines(spark, base_dir))


# ------------------------------------------------ check SQL (DuckDB)

VIEWER_PROFILE_HISTORY_SQL = UPSERT_VIEWER_LINES_SQL.split("w AS (")[0] + """
r AS (SELECT DISTINCT user_id, gender, age, occupation_id, zip_code, NULL AS f, NULL AS l FROM viewers
      UNION ALL SELECT user_id, gender, age, occupation_id, zip_code, source_file, line_no FROM t WHERE shape_ok AND user_id > 0),
p AS (SELECT *, row_number() OVER w AS n, lag((gender, age, occupation_id, zip_code)) OVER w AS before,
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY f NULLS FIRST, l)),
c AS (SELECT * FROM p WHERE n = 1 OR before IS DISTINCT FROM (gender, age, occupation_id, zip_code))
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, gender, age, occupation_id, zip_code,
       f AS from_file, l AS from_line, lead(f) OVER w AS to_file, lead(l) OVER w AS to_line, lead(user_id) OVER w IS NULL AS is_current
FROM c WINDOW w AS (PARTITION BY user_id ORDER BY f NULLS FIRST, l)
"""

RATING_PROFILES_AS_OF_SQL = UPSERT_VIEWER_LINES_SQL.split("w AS (")[0] + f"""
r AS ({INGEST_RATING_LINES_SQL}),
d AS (SELECT user_id, gender, age, occupation_id, zip_code, source_file AS f, line_no AS l,
             TRY_CAST(regexp_extract(source_file, '(^|/)dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE) AS profile_date
      FROM t WHERE shape_ok AND user_id > 0),
k AS (SELECT * FROM d WHERE profile_date IS NOT NULL
      UNION ALL SELECT DISTINCT user_id, gender, age, occupation_id, zip_code, NULL, NULL, NULL FROM viewers)
SELECT source_file, line_no, r.user_id, movie_id, rating, ts, gender, age, occupation_id, zip_code, profile_date
FROM r LEFT JOIN k ON r.user_id = k.user_id AND (profile_date IS NULL OR epoch(profile_date) <= ts)
QUALIFY row_number() OVER (PARTITION BY source_file, line_no
                           ORDER BY profile_date DESC NULLS LAST, f DESC NULLS LAST, l DESC NULLS LAST) = 1
"""
