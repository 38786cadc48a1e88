"""Declarative data-quality constraints evaluated lazily on Spark.

A constraint is a metric (an aggregate Column, or a grouped computation for
uniqueness) plus an assertion ``Column -> Column``. ``run_checks`` puts every
scan metric of a suite into one ``agg`` so the table is read once, adds one
grouped pass per uniqueness column, and returns one row per constraint with
its metric, status, message and the suite status. Nothing is collected:
the verdict is itself a DataFrame.

Metric definitions (a NULL metric, e.g. on an empty table, fails):

* size: row count.
* completeness: non-NULL values / rows.
* uniqueness: rows whose non-NULL value occurs exactly once / non-NULL rows.
* containment: rows that are NULL or in the allowed set / rows.
* non_negative: rows that are NULL or >= 0 / rows.
* url_share: rows holding an http, https or ftp URL / rows (NULL is no match).
* approx_median, approx_quantile: approximate quantile of the non-NULL values.
* quantile: the least value that at least the share q of the non-NULL values
  doesn't exceed, exactly. A task holds one count per distinct value, so this
  suits codes, scores and counts; use approx_quantile for other columns.
* references: rows whose value occurs in another table / rows.

Constraints can be grouped into named checks of a level. ``verify`` runs such
checks over several tables and says for every constraint, every check and the
whole run how it went.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

Assertion = Callable[[Column], Column]

URL_PATTERN = r"(https?|ftp)://\S"
MEDIAN_ACCURACY = 10_000
#: What the failure of a named check can mean, the worst first.
LEVELS = ("Error", "Warning")


@dataclass(frozen=True)
class Constraint:
    constraint: str
    column: str | None
    metric: Column | None
    assertion: Assertion
    requirement: str
    unique_column: str | None = None
    targets: tuple[DataFrame, ...] = ()


def _n() -> Column:
    return F.count(F.lit(1))


def size(assertion: Assertion, requirement: str) -> Constraint:
    return Constraint("size", None, _n().cast("double"), assertion, requirement)


def completeness(col: str) -> Constraint:
    return Constraint(
        "completeness", col, F.try_divide(F.count(col).cast("double"), _n()), lambda m: m == 1.0, "== 1"
    )


def uniqueness(col: str) -> Constraint:
    return Constraint("uniqueness", col, None, lambda m: m == 1.0, "== 1", unique_column=col)


def containment(col: str, allowed: Sequence) -> Constraint:
    c = F.col(col)
    share = F.try_divide(F.count_if(c.isNull() | c.isin(list(allowed))).cast("double"), _n())
    return Constraint("containment", col, share, lambda m: m == 1.0, "== 1")


def non_negative(col: str) -> Constraint:
    c = F.col(col)
    share = F.try_divide(F.count_if(c.isNull() | (c >= 0)).cast("double"), _n())
    return Constraint("non_negative", col, share, lambda m: m == 1.0, "== 1")


def url_share(col: str, assertion: Assertion, requirement: str) -> Constraint:
    c = F.col(col)
    share = F.try_divide(F.count_if(F.coalesce(c.rlike(URL_PATTERN), F.lit(False))).cast("double"), _n())
    return Constraint("url_share", col, share, assertion, requirement)


def approx_median(col: str, assertion: Assertion, requirement: str) -> Constraint:
    med = F.percentile_approx(col, 0.5, MEDIAN_ACCURACY).cast("double")
    return Constraint("approx_median", col, med, assertion, requirement)


def _q(q: float) -> float:
    if not 0 <= q <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {q}")
    return float(q)


def approx_quantile(col: str, q: float, assertion: Assertion, requirement: str) -> Constraint:
    value = F.percentile_approx(col, _q(q), MEDIAN_ACCURACY).cast("double")
    return Constraint("approx_quantile", col, value, assertion, requirement)


def quantile(col: str, q: float, assertion: Assertion, requirement: str) -> Constraint:
    value = F.expr(f"percentile_disc({_q(q)!r}) WITHIN GROUP (ORDER BY `{col}`)").cast("double")
    return Constraint("quantile", col, value, assertion, requirement)


def share_present(col: str, least: float) -> Constraint:
    """Completeness of at least ``least`` instead of all rows."""
    share = F.try_divide(F.count(col).cast("double"), _n())
    return Constraint("completeness", col, share, lambda m: m >= least, f">= {least}")


def references(col: str, targets: Sequence[DataFrame], assertion: Assertion, requirement: str) -> Constraint:
    """The share of rows whose ``col`` occurs in the column of the same name of ``targets``."""
    return Constraint("references", col, None, assertion, requirement, targets=tuple(targets))


def _references_metric(df: DataFrame, c: Constraint) -> DataFrame:
    """Rows are counted per value before the join, so a very frequent value is one row."""
    known = c.targets[0].select(c.column)
    for other in c.targets[1:]:
        known = known.union(other.select(c.column))
    counts = df.groupBy(c.column).agg(_n().alias("_c"))
    found = counts.join(known.distinct().withColumn("_known", F.lit(True)), c.column, "left")
    return found.agg(F.try_divide(F.coalesce(F.sum(F.when(F.col("_known"), F.col("_c"))), F.lit(0)).cast("double"), F.sum("_c")).alias("metric"))


def _uniqueness_metric(df: DataFrame, col: str) -> DataFrame:
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    return counts.agg(
        F.try_divide(
            F.sum(F.when(F.col("_c") == 1, 1).otherwise(0)).cast("double"), F.sum("_c")
        ).alias("metric")
    )


def _row(c: Constraint, metric: Column) -> Column:
    return F.struct(
        F.lit(c.constraint).alias("constraint"),
        F.lit(c.column).cast("string").alias("column_name"),
        metric.cast("double").alias("metric"),
        F.coalesce(c.assertion(metric.cast("double")), F.lit(False)).alias("ok"),
        F.lit(c.requirement).alias("requirement"),
    )


def measure(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """One row per constraint: its name, column, metric, requirement and whether it holds."""
    scan = [c for c in constraints if c.metric is not None]
    parts: list[DataFrame] = []
    if scan:
        metrics = df.agg(*[c.metric.alias(f"_m{i}") for i, c in enumerate(scan)])
        parts.append(
            metrics.select(F.inline(F.array(*[_row(c, F.col(f"_m{i}")) for i, c in enumerate(scan)])))
        )
    for c in constraints:
        if c.metric is None:
            own = _references_metric(df, c) if c.targets else _uniqueness_metric(df, c.unique_column)
            parts.append(own.select(F.inline(F.array(_row(c, F.col("metric"))))))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows


def run_checks(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Evaluate a suite: one row per constraint plus the overall suite status."""
    rows = measure(df, constraints)
    status = F.when(F.col("ok"), F.lit("Success")).otherwise(F.lit("Failure"))
    # The result has one row per constraint; a window over it is tiny.
    any_failed = F.max(F.when(F.col("ok"), 0).otherwise(1)).over(Window.partitionBy(F.lit(1)))
    message = F.format_string(
        "%s on %s: metric %s, required %s", F.col("constraint"),
        F.coalesce(F.col("column_name"), F.lit("table")),
        F.coalesce(F.col("metric").cast("string"), F.lit("NULL")), F.col("requirement"),
    )
    return rows.select(
        "constraint", "column_name", "metric", status.alias("status"),
        F.when(any_failed == 1, F.lit("Error")).otherwise(F.lit("Success")).alias("suite_status"),
        F.when(~F.col("ok"), message).otherwise(F.lit(None).cast("string")).alias("message"),
    )


def failed_constraints(results: DataFrame) -> DataFrame:
    """Each unmet constraint with a readable message."""
    return results.where(F.col("status") != "Success").select(
        "constraint", "column_name", "metric", "message"
    )


@dataclass(frozen=True)
class Check:
    """Constraints per table under one name; ``level`` says what a failure means: Error or Warning."""

    name: str
    level: str
    constraints: Mapping[str, Sequence[Constraint]]

    def __post_init__(self) -> None:
        if self.level not in LEVELS:
            raise ValueError(f"the level of a check is one of {', '.join(LEVELS)}, not {self.level}")


def verify(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Runs named checks over several tables; one row per constraint.

    ``status`` is Success or Failure. ``check_status`` is Success, or the
    check's level if any of its constraints fails; ``gate_status`` is the worst
    of these. A table is scanned once for all checks that only aggregate it.
    """
    rows = None
    for name, df in tables.items():
        wanted = [(check, c) for check in checks for c in check.constraints.get(name, ())]
        if not wanted:
            continue
        # The place in the list tells equal constraints of different checks apart.
        marked = [replace(c, requirement=f"{k} {c.requirement}") for k, (_, c) in enumerate(wanted)]
        place = F.substring_index("requirement", " ", 1).cast("int")
        of_check = F.array(*(F.struct(F.lit(check.name).alias("name"), F.lit(check.level).alias("level")) for check, _ in wanted))
        part = measure(df, marked).withColumn("_check", F.get(of_check, place)).select(
            F.col("_check.name").alias("check_name"), F.col("_check.level").alias("level"), "constraint",
            F.lit(name).alias("table_name"), "column_name", "metric", "ok", F.expr("substr(requirement, locate(' ', requirement) + 1)").alias("requirement"),
        )
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        raise ValueError("no check has a constraint on the given tables")

    def worst(window: WindowSpec) -> Column:
        failed = [F.max(F.when(~F.col("ok") & (F.col("level") == level), True)).over(window) for level in LEVELS]
        return F.when(failed[0], LEVELS[0]).when(failed[1], LEVELS[1]).otherwise("Success")

    return rows.select(  # windows over one row per constraint
        "check_name", "level", "constraint", "table_name", "column_name", "metric",
        F.when(F.col("ok"), "Success").otherwise("Failure").alias("status"),
        worst(Window.partitionBy("check_name")).alias("check_status"), worst(Window.partitionBy(F.lit(1))).alias("gate_status"), "requirement",
    )


def check_size(df: DataFrame, assertion: Assertion, requirement: str = "custom") -> DataFrame:
    """One-constraint suite: the row count meets ``assertion``."""
    return run_checks(df, [size(assertion, requirement)])


def check_complete(df: DataFrame, col: str) -> DataFrame:
    return run_checks(df, [completeness(col)])


def check_unique(df: DataFrame, col: str) -> DataFrame:
    return run_checks(df, [uniqueness(col)])


def check_contained_in(df: DataFrame, col: str, allowed: Sequence) -> DataFrame:
    return run_checks(df, [containment(col, allowed)])


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    return run_checks(df, [non_negative(col)])


def check_contains_url(df: DataFrame, col: str, assertion: Assertion, requirement: str = "custom") -> DataFrame:
    return run_checks(df, [url_share(col, assertion, requirement)])


def check_approx_quantile(df: DataFrame, col: str, q: float, assertion: Assertion, requirement: str = "custom") -> DataFrame:
    return run_checks(df, [approx_quantile(col, q, assertion, requirement)])


def check_approx_median(df: DataFrame, col: str, assertion: Assertion, requirement: str = "custom") -> DataFrame:
    return run_checks(df, [approx_median(col, assertion, requirement)])
