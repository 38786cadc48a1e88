"""Raw ``::`` drops: ratings, users and movies lines as they land.

A drop is a table of ``(source_file, line_no, line)``. ``read_drop_files``
builds that table from text files; the parsers below turn it into typed
rows with built-in expressions only (split, regex strip, regex-guarded
``try_cast``), so parsing runs inside whole-stage codegen on the executors.

Three policies exist, matching how the data is used:

* **ingest** (the warehouse load): whole-star ratings 1 to 5, positive ids,
  non-negative timestamps; every other line goes to quarantine with the
  first rule it breaks.
* **lenient**: never fails; what does not parse becomes NULL.
* **strict**: the first damaged line fails the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.text import (
    field,
    parse_decimal,
    parse_digits_long,
    parse_int,
    parse_long,
    split_stripped,
    strip_blanks,
)

SEP = "::"
WHOLE_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])
USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation_id", T.IntegerType()),
    T.StructField("zip_code", T.StringType()),
])
MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per text line, in a ``value`` column."""
    return spark.read.text(path)


def read_drop_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text files as a drop table ``(source_file, line_no, line)``.

    Line numbers are 1-based within each file. A large file is read as
    several splits; each split is one contiguous byte range read in order,
    so a line's number is the number of lines in the file's earlier splits
    plus its position inside its own split. Only one row per split is
    gathered to compute the offsets, so a huge file is never funnelled
    through one task.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("source_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "source_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    placed = raw.join(offsets, ["source_file", "_block"])
    line_no = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return placed.select("source_file", line_no.alias("line_no"), "line")


def _fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", split_stripped(F.col("line"), SEP))


# ------------------------------------------------------------ ratings


def _positive_id(c: Column) -> Column:
    v = parse_digits_long(c)
    return F.when(v > 0, v)


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Ratings lines with typed values and the first rule each one breaks.

    ``reason`` is NULL for a valid line, else one of empty, too_few_fields,
    bad_user_id, bad_movie_id, bad_rating, bad_ts.
    """
    f = F.col("_f")
    user_id = _positive_id(field(f, 0))
    movie_id = _positive_id(field(f, 1))
    value = parse_decimal(field(f, 2))
    rating = F.when(value.isin(WHOLE_STARS), value)
    ts = parse_digits_long(field(f, 3))
    reason = (
        F.when(strip_blanks(F.col("line")) == "", F.lit("empty"))
        .when(F.size(f) < 4, F.lit("too_few_fields"))
        .when(user_id.isNull(), F.lit("bad_user_id"))
        .when(movie_id.isNull(), F.lit("bad_movie_id"))
        .when(rating.isNull(), F.lit("bad_rating"))
        .when(ts.isNull(), F.lit("bad_ts"))
    )
    return _fields(lines).select(
        "source_file", "line_no", "line",
        user_id.alias("user_id"), movie_id.alias("movie_id"),
        rating.alias("rating"), ts.alias("ts"), reason.alias("reason"),
    )


def valid_rating_rows(lines: DataFrame) -> DataFrame:
    """Valid ratings lines as typed rows with their source_file and line_no."""
    return classify_rating_lines(lines).where(F.col("reason").isNull()).select(
        "source_file", "line_no", "user_id", "movie_id", "rating", "ts"
    )


def quarantined_rating_lines(lines: DataFrame) -> DataFrame:
    """Rejected ratings lines with the first rule each breaks."""
    return classify_rating_lines(lines).where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason"
    )


def lenient_rating_rows(lines: DataFrame) -> DataFrame:
    """Every line as a typed row; missing or unparsable fields become NULL."""
    f = F.col("_f")
    return _fields(lines).select(
        "source_file", "line_no",
        parse_long(field(f, 0)).alias("user_id"),
        parse_long(field(f, 1)).alias("movie_id"),
        parse_decimal(field(f, 2)).alias("rating"),
        parse_long(field(f, 3)).alias("ts"),
    )


def _report_typed(lines: DataFrame) -> DataFrame:
    f = F.col("_f")
    return _fields(lines).select(
        "source_file", "line_no", "line",
        (F.size(f) >= 4).alias("_long_enough"),
        parse_long(field(f, 0)).alias("user_id"),
        parse_long(field(f, 1)).alias("movie_id"),
        parse_decimal(field(f, 2)).alias("rating"),
        parse_long(field(f, 3)).alias("ts"),
    )


def _parsed_ok() -> Column:
    return (
        F.col("_long_enough") & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull() & F.col("ts").isNotNull()
    )


def parsed_rating_rows(lines: DataFrame) -> DataFrame:
    """Lines whose four fields parse (no range checks); the rest are skipped."""
    return _report_typed(lines).where(_parsed_ok()).select(
        "source_file", "line_no", "line", "user_id", "movie_id", "rating", "ts"
    )


def strict_rating_rows(lines: DataFrame) -> DataFrame:
    """Typed rows; the job fails on the first short or unparsable line.

    The check is an expression evaluated on the executors, so a bad line
    fails the task that meets it and the job aborts before anything is
    committed; the error names the file, line number and text.
    """
    typed = _report_typed(lines)
    fail = F.raise_error(
        F.concat(
            F.lit("damaged ratings line "), F.col("source_file"), F.lit(":"),
            F.col("line_no").cast("string"), F.lit(": "), F.col("line"),
        )
    )
    # A row filter, which Spark keeps whichever columns the caller selects.
    return typed.where(F.when(_parsed_ok(), True).otherwise(fail.cast("boolean"))).select(
        "user_id", "movie_id", "rating", "ts"
    )


# ------------------------------------------------------------- users


def classify_viewer_lines(lines: DataFrame) -> DataFrame:
    """Users lines typed by the merge rules, with a reject ``reason``.

    Valid: at least five fields (an empty last field counts), a positive
    integer user_id, and age and occupation_id each empty or a 32-bit int.
    Empty fields become NULL; gender and zip_code keep their trimmed text.
    """
    f = F.col("_f")

    def opt_int(c: Column) -> tuple[Column, Column]:
        return F.when(c != "", parse_int(c)), (c == "") | parse_int(c).isNotNull()

    age, age_ok = opt_int(field(f, 2))
    occ, occ_ok = opt_int(field(f, 3))
    user_id = _positive_id(field(f, 0))
    reason = (
        F.when(strip_blanks(F.col("line")) == "", F.lit("empty"))
        .when(F.size(f) < 5, F.lit("too_few_fields"))
        .when(user_id.isNull(), F.lit("bad_user_id"))
        .when(~age_ok, F.lit("bad_age"))
        .when(~occ_ok, F.lit("bad_occupation_id"))
    )
    return _fields(lines).select(
        "source_file", "line_no", "line",
        user_id.alias("user_id"),
        F.when(field(f, 1) != "", field(f, 1)).alias("gender"),
        age.alias("age"),
        occ.alias("occupation_id"),
        F.when(field(f, 4) != "", field(f, 4)).alias("zip_code"),
        reason.alias("reason"),
    )


def _report_viewer_typed(lines: DataFrame) -> DataFrame:
    f = F.col("_f")
    user_id = parse_long(field(f, 0))
    age = parse_int(field(f, 2))
    return _fields(lines).select(
        "source_file", "line_no",
        user_id.alias("user_id"),
        F.when(field(f, 1) != "", field(f, 1)).alias("gender"),
        age.alias("age"),
        ((F.size(f) >= 5) & user_id.isNotNull() & age.isNotNull()).alias("_ok"),
    )


def report_viewer_rows(lines: DataFrame) -> DataFrame:
    """Users lines as the report reads them: five fields, integer user_id and age."""
    return _report_viewer_typed(lines).where("_ok").drop("_ok")


def latest_line_per_key(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Per key, the attributes of the line with the greatest (source_file, line_no).

    A ``max`` over a struct is an ordinary aggregate with a partial step, so
    a key named by many lines is combined on the map side.
    """
    best = F.max(F.struct("source_file", "line_no", *attrs)).alias("_w")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_w.{a}").alias(a) for a in attrs])


# ------------------------------------------------------------ movies


def classify_film_lines(lines: DataFrame) -> DataFrame:
    """Movies lines: at least three fields and a positive integer movie_id."""
    f = F.col("_f")
    movie_id = _positive_id(field(f, 0))
    reason = (
        F.when(strip_blanks(F.col("line")) == "", F.lit("empty"))
        .when(F.size(f) < 3, F.lit("too_few_fields"))
        .when(movie_id.isNull(), F.lit("bad_movie_id"))
    )
    return _fields(lines).select(
        "source_file", "line_no", "line",
        movie_id.alias("movie_id"),
        field(f, 1).alias("title"),
        F.when(field(f, 2) != "", field(f, 2)).alias("genres"),
        reason.alias("reason"),
    )


def _report_film_typed(lines: DataFrame) -> DataFrame:
    f = F.col("_f")
    movie_id = parse_long(field(f, 0))
    return _fields(lines).select(
        movie_id.alias("movie_id"), field(f, 1).alias("title"),
        ((F.size(f) >= 3) & movie_id.isNotNull()).alias("_ok"),
    )


def report_film_rows(lines: DataFrame) -> DataFrame:
    """Movies lines as the report reads them: three fields, integer movie_id."""
    return _report_film_typed(lines).where("_ok").drop("_ok")


def report_line_flags(kind: str, lines: DataFrame) -> DataFrame:
    """One boolean ``_ok`` per line: whether the report keeps it."""
    if kind == "ratings":
        return _report_typed(lines).select(_parsed_ok().alias("_ok"))
    if kind == "users":
        return _report_viewer_typed(lines).select("_ok")
    if kind == "movies":
        return _report_film_typed(lines).select("_ok")
    raise ValueError(f"unknown drop kind {kind}")


# ---------------------------------------------------- generic delimited


def read_delimited(
    spark: SparkSession, path: str | list[str], schema: T.StructType,
    sep: str = SEP, on_error: str = "fail",
) -> DataFrame:
    """A headerless delimited text file as a typed table.

    Fields are split on the literal ``sep``, stripped of U+0000-U+0020 and
    cast to the schema's types; extra fields are ignored. ``on_error="fail"``
    fails the job on a short line or an unparsable number, ``"null"`` gives
    NULL instead.
    """
    lines = read_lines(spark, path)
    parts = split_stripped(F.col("value"), sep)
    cols, bad = [], []
    for i, fld in enumerate(schema.fields):
        raw = field(parts, i)
        if isinstance(fld.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            val = parse_long(raw).cast(fld.dataType) if not isinstance(fld.dataType, T.IntegerType) \
                else parse_int(raw)
            bad.append(raw.isNull() | val.isNull())
        elif isinstance(fld.dataType, (T.DoubleType, T.FloatType)):
            val = parse_decimal(raw).cast(fld.dataType)
            bad.append(raw.isNull() | val.isNull())
        else:
            val = raw
            bad.append(raw.isNull())
        cols.append((fld.name, val))
    if on_error == "fail":
        any_bad = bad[0]
        for b in bad[1:]:
            any_bad = any_bad | b
        err = F.raise_error(F.concat(F.lit("malformed line: "), F.col("value")))
        lines = lines.where(F.when(any_bad, err.cast("boolean")).otherwise(True))
    elif on_error != "null":
        raise ValueError("on_error must be 'fail' or 'null'")
    return lines.select(*[c.alias(n) for n, c in cols])
