"""Data-quality gates between the stages.

Every check returns rows ``(period, check, subject, observed, expected,
passed)``, one per month and subject, computed by grouped aggregates; only the
failed rows ever need to reach the driver.  ``enforce`` turns failures into an
error after listing all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions import differs_by, is_missing
from cuvee.operators.dedup import surplus_by_group
from cuvee.operators.revenue import money_sum
from cuvee.operators.segmentation import (
    ORDINARY,
    PREMIUM,
    PREMIUM_THRESHOLD,
    Z_COMPARE_SCALE,
    zscore,
)
from cuvee.schemas import CHECK_SCHEMA, EXPORT_KINDS, PERIOD

BY = (PERIOD,)
CHECK_COLUMNS = [f.name for f in CHECK_SCHEMA.fields]

# Money comparisons allow one cent; prices are matched at four decimals.
MONEY_TOLERANCE = 0.01
PRICE_MATCH_SCALE = 4


class GateFailure(RuntimeError):
    """Raised by a blocking gate after listing every failed check."""

    def __init__(self, failures: list[dict]):
        self.failures = failures
        lines = [
            f"{f['period']} {f['check']} {f['subject']}: observed {f['observed']}, expected {f['expected']}"
            for f in failures
        ]
        super().__init__(f"{len(failures)} check(s) failed:\n" + "\n".join(lines))


def result(df: DataFrame, check: str, subject: str | Column, observed: Column,
           expected: Column | float | None, passed: Column) -> DataFrame:
    """Shape any per-month frame into check rows."""
    subj = F.lit(subject) if isinstance(subject, str) else subject
    exp = expected if isinstance(expected, Column) else F.lit(expected)
    return df.select(
        F.col(PERIOD).cast("string").alias("period"),
        F.lit(check).alias("check"),
        subj.cast("string").alias("subject"),
        observed.cast("double").alias("observed"),
        exp.cast("double").alias("expected"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def failures(results: DataFrame) -> DataFrame:
    return results.where(~F.col("passed"))


def enforce(results: DataFrame, blocking: bool = True) -> list[dict]:
    """Collect the failed checks (a few rows) and raise if the gate blocks."""
    failed = [r.asDict() for r in failures(results).orderBy("period", "check", "subject").collect()]
    if failed and blocking:
        raise GateFailure(failed)
    return failed


# Keys and missing values.

def check_unique(df: DataFrame, key: str, subject: str, by: Sequence[str] = BY,
                 check: str = "unique") -> DataFrame:
    """Rows minus distinct key values per month, NULL counting as one value."""
    counts = surplus_by_group(df, list(by), key)
    return result(counts, check, subject, F.col("surplus"), 0.0, F.col("surplus") == 0)


def check_not_null(df: DataFrame, cols: Sequence[str], table: str, by: Sequence[str] = BY,
                   floating: Sequence[str] = ("price",)) -> DataFrame:
    """Missing values per listed column (NaN counts for floating columns).

    One aggregate over the table for all columns, then one row per column.
    """
    aggs = [
        F.count_if(is_missing(c, floating=c in floating)).alias(f"_m{i}")
        for i, c in enumerate(cols)
    ]
    counts = df.groupBy(*by).agg(*aggs)
    long = counts.select(
        *by,
        F.explode(F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("subject"), F.col(f"_m{i}").alias("missing"))
            for i, c in enumerate(cols)
        ])).alias("_s"),
    )
    return result(long, "not_null", F.col("_s.subject"), F.col("_s.missing"), 0.0,
                  F.col("_s.missing") == 0)


# Join cardinality.

def _count_by(df: DataFrame, name: str, by: Sequence[str] = BY) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def check_join_row_count(joined: DataFrame, driving: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The joined table has as many rows as the clean web table, per month."""
    counts = _count_by(joined, "_joined", by).join(_count_by(driving, "_driving", by), list(by), "full")
    obs = F.coalesce("_joined", F.lit(0))
    exp = F.coalesce("_driving", F.lit(0))
    return result(counts, "join_row_count", "joined", obs, exp, obs == exp)


def check_no_fanout(joined: DataFrame, key: str = "sku", by: Sequence[str] = BY) -> DataFrame:
    """No key appears on two joined rows of the same month."""
    return check_unique(joined, key, f"joined.{key}", by, check="no_fanout")


# Revenue.

def check_formula(revenue: DataFrame, tol: float = MONEY_TOLERANCE, by: Sequence[str] = BY) -> DataFrame:
    """Stored revenue is within ``tol`` of price x units on every row."""
    counts = revenue.groupBy(*by).agg(
        F.count_if(differs_by("ca_produit", F.col("price") * F.col("total_sales"), tol)).alias("_bad"))
    return result(counts, "formula", "ca_produit", F.col("_bad"), 0.0, F.col("_bad") == 0)


def check_non_negative(revenue: DataFrame, col: str = "ca_produit", by: Sequence[str] = BY) -> DataFrame:
    """No value below zero; zero passes, NULL is not counted."""
    counts = revenue.groupBy(*by).agg(F.count_if(F.col(col) < 0).alias("_bad"))
    return result(counts, "non_negative", col, F.col("_bad"), 0.0, F.col("_bad") == 0)


# Expected figures.

def observed_figures(segmented: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Joined rows, total revenue and premium count per month."""
    return segmented.groupBy(*by).agg(
        F.count(F.lit(1)).alias("joined_rows"),
        money_sum("ca_produit").alias("total_revenue"),
        F.count_if(F.col("segment") == PREMIUM).alias("premium_count"),
    )


def check_expected(figures: DataFrame, expected: DataFrame, tol: float = MONEY_TOLERANCE) -> DataFrame:
    """A month's figures match the operator's expectations where given.

    A NULL expectation, or a month without an expectation row, gives no row.
    Months without joined rows observe 0.
    """
    wanted = expected.select(
        PERIOD,
        F.explode(F.array(
            F.struct(F.lit("joined_rows").alias("subject"),
                     F.col("web_clean_rows_expected").cast("double").alias("value")),
            F.struct(F.lit("total_revenue").alias("subject"),
                     F.col("ca_total_expected").cast("double").alias("value")),
            F.struct(F.lit("premium_count").alias("subject"),
                     F.col("premium_count_expected").cast("double").alias("value")),
        )).alias("_e"),
    ).select(PERIOD, "_e.subject", F.col("_e.value").alias("_expected")).where(F.col("_expected").isNotNull())
    got = figures.select(
        PERIOD,
        F.explode(F.array(
            F.struct(F.lit("joined_rows").alias("subject"), F.col("joined_rows").cast("double").alias("value")),
            F.struct(F.lit("total_revenue").alias("subject"), F.col("total_revenue").cast("double").alias("value")),
            F.struct(F.lit("premium_count").alias("subject"), F.col("premium_count").cast("double").alias("value")),
        )).alias("_o"),
    ).select(PERIOD, "_o.subject", F.col("_o.value").alias("_observed"))
    both = wanted.join(got, [PERIOD, "subject"], "left")
    obs = F.coalesce("_observed", F.lit(0.0))
    exp = F.col("_expected")
    passed = F.when(F.col("subject") == "total_revenue", F.abs(obs - exp) <= tol).otherwise(obs == exp)
    return result(both, "expected", F.col("subject"), obs, exp, passed)


# Segments.

def check_segment_membership(revenue: DataFrame, premium: DataFrame, ordinary: DataFrame,
                             by: Sequence[str] = BY) -> DataFrame:
    """With z recomputed from the revenue table, the listed segments hold.

    A revenue row counts against ``premium`` when its price (at four decimals)
    is listed as premium that month while its recomputed z is at most the
    threshold; against ``ordinary`` when listed as ordinary with z above it.
    Matching is on price, not on key, as a price always has the same z.
    """
    by = list(by)
    rp = F.round("price", PRICE_MATCH_SCALE)

    def listed(df: DataFrame, flag: str) -> DataFrame:
        return df.select(*by, rp.alias("_rp")).distinct().withColumn(flag, F.lit(True))

    # Counted per price first: a popular price is then one row of the join.
    rescored = zscore(revenue.select(*by, "price"), by=by).groupBy(
        *by, rp.alias("_rp"), F.round("z_score", Z_COMPARE_SCALE).alias("_z")).agg(F.count(F.lit(1)).alias("_n"))
    flagged = (
        rescored.join(listed(premium, "_in_premium"), [*by, "_rp"], "left")
        .join(listed(ordinary, "_in_ordinary"), [*by, "_rp"], "left")
    )

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    counts = flagged.groupBy(*by).agg(
        rows_where(F.col("_in_premium") & (F.col("_z") <= PREMIUM_THRESHOLD)).alias("_premium_bad"),
        rows_where(F.col("_in_ordinary") & (F.col("_z") > PREMIUM_THRESHOLD)).alias("_ordinary_bad"),
    )
    long = counts.select(
        *by,
        F.explode(F.array(
            F.struct(F.lit(PREMIUM).alias("subject"), F.col("_premium_bad").alias("bad")),
            F.struct(F.lit(ORDINARY).alias("subject"), F.col("_ordinary_bad").alias("bad")),
        )).alias("_s"),
    )
    return result(long, "segment_membership", F.col("_s.subject"), F.col("_s.bad"), 0.0,
                  F.col("_s.bad") == 0)


def check_partition(revenue: DataFrame, premium: DataFrame, ordinary: DataFrame,
                    by: Sequence[str] = BY) -> DataFrame:
    """Premium plus ordinary sizes add up to the revenue table size."""
    by = list(by)
    counts = (
        _count_by(revenue, "_whole", by)
        .join(_count_by(premium, "_premium", by), by, "left")
        .join(_count_by(ordinary, "_ordinary", by), by, "left")
    )
    obs = F.coalesce("_premium", F.lit(0)) + F.coalesce("_ordinary", F.lit(0))
    return result(counts, "partition", "segments", obs, F.col("_whole"), obs == F.col("_whole"))


def check_spread(revenue: DataFrame, months: DataFrame, col: str = "price",
                 by: Sequence[str] = BY) -> DataFrame:
    """Prices of each listed month have a defined, non-zero spread.

    Tested as at least two rows and min < max rather than a deviation of
    exactly zero, which floating point rarely produces for equal values.
    """
    stats = revenue.groupBy(*by).agg(
        F.count(F.col(col)).alias("_n"), F.stddev_samp(col).alias("_sd"),
        F.min(col).alias("_min"), F.max(col).alias("_max"))
    rows = months.join(stats, list(by), "left")
    passed = (F.coalesce("_n", F.lit(0)) >= 2) & (F.col("_min") < F.col("_max"))
    return result(rows, "spread", col, F.col("_sd"), None, passed)


# Drops and stages.

def check_drop_complete(files: DataFrame) -> DataFrame:
    """A month has landed an erp, a link and a web file."""
    kinds = files.groupBy(PERIOD).agg(
        F.count_distinct(F.when(F.col("kind").isin(*EXPORT_KINDS), F.col("kind"))).alias("_kinds"))
    return result(kinds, "drop_complete", "files", F.col("_kinds"), float(len(EXPORT_KINDS)),
                  F.col("_kinds") == len(EXPORT_KINDS))


def check_row_counts(stages: dict[str, DataFrame], months: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Each named stage has at least one row in each listed month."""
    by = list(by)
    frames = []
    for name, df in stages.items():
        counts = months.join(_count_by(df, "_rows", by), by, "left")
        obs = F.coalesce("_rows", F.lit(0))
        frames.append(result(counts, "row_count", name, obs, None, obs >= 1))
    return union_all(frames)


# Published tables.

def check_published(local: dict[str, DataFrame], remote: dict[str, DataFrame],
                    expected: DataFrame | None, revenue_table: str, premium_table: str,
                    tol: float = MONEY_TOLERANCE) -> DataFrame:
    """Compare published tables with the results they were loaded from.

    Per month and table: row counts on both sides.  On the revenue table the
    store's total is compared with the expected total, and on the premium
    table its row count with the expected premium count, where those
    expectations are given; a missing total in the store fails.  Reported,
    never raised: the publication stage does not block.
    """
    frames = []
    for name, local_df in local.items():
        counts = (_count_by(remote[name], "_remote").join(_count_by(local_df, "_local"), PERIOD, "full"))
        obs = F.coalesce("_remote", F.lit(0))
        exp = F.coalesce("_local", F.lit(0))
        frames.append(result(counts, "row_count", name, obs, exp, obs == exp))
    if expected is not None:
        months = (local[revenue_table].select(PERIOD).distinct()
                  .unionByName(remote[revenue_table].select(PERIOD).distinct()).distinct())
        totals = remote[revenue_table].groupBy(PERIOD).agg(
            F.round(F.sum(F.col("ca_produit").cast("decimal(38,2)")), 2).cast("double").alias("_total"))
        want_total = months.join(expected.where(F.col("ca_total_expected").isNotNull()), PERIOD) \
            .join(totals, PERIOD, "left")
        frames.append(result(
            want_total, "total_revenue", revenue_table, F.col("_total"), F.col("ca_total_expected"),
            F.abs(F.col("_total") - F.col("ca_total_expected")) <= tol))
        premium_rows = _count_by(remote[premium_table], "_premium")
        want_premium = months.join(expected.where(F.col("premium_count_expected").isNotNull()), PERIOD) \
            .join(premium_rows, PERIOD, "left")
        obs = F.coalesce("_premium", F.lit(0))
        frames.append(result(want_premium, "premium_count", premium_table, obs,
                             F.col("premium_count_expected"), obs == F.col("premium_count_expected")))
    return union_all(frames)


# All blocking checks of the monthly close, fused.

def _rows(df: DataFrame, specs: list[tuple[str, str, Column, Column | float | None, Column]]) -> DataFrame:
    """One check row per spec for every row of a per-month metrics frame."""
    structs = []
    for check, subject, observed, expected, passed in specs:
        exp = expected if isinstance(expected, Column) else F.lit(expected)
        structs.append(F.struct(
            F.lit(check).alias("check"), F.lit(subject).alias("subject"),
            observed.cast("double").alias("observed"), exp.cast("double").alias("expected"),
            F.coalesce(passed, F.lit(False)).alias("passed")))
    return df.select(F.col(PERIOD).cast("string").alias(PERIOD), F.explode(F.array(*structs)).alias("_c")) \
        .select(PERIOD, "_c.check", "_c.subject", "_c.observed", "_c.expected", "_c.passed")


def _keys_and_missing(df: DataFrame, key: str, cols: list[str], floating: tuple[str, ...] = ("price",)) -> list:
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.struct(key)).alias("_keys"),
        *[F.count_if(is_missing(c, floating=c in floating)).alias(f"_m_{c}") for c in cols],
    ]


def monthly_gates(files: DataFrame, clean_erp: DataFrame, clean_link: DataFrame, clean_web: DataFrame,
                  segmented: DataFrame, complete: DataFrame, expected: DataFrame | None,
                  erp_required: Sequence[str]) -> DataFrame:
    """Every blocking check of every month, one aggregate pass per table.

    Gives the same rows as the union of the individual checks, but reads the
    clean ERP, link and web tables once each and the segmented table twice
    (once for its metrics, once for the price-membership join), instead of
    once per check.
    """
    erp_required = list(erp_required)
    erp = clean_erp.groupBy(PERIOD).agg(*_keys_and_missing(clean_erp, "product_id", erp_required))
    link = clean_link.groupBy(PERIOD).agg(*_keys_and_missing(clean_link, "product_id", ["product_id"]))
    web = clean_web.groupBy(PERIOD).agg(*_keys_and_missing(clean_web, "sku", ["sku", "total_sales"]))
    seg = segmented.groupBy(PERIOD).agg(
        *_keys_and_missing(segmented, "sku", ["product_id", "sku", "price", "total_sales"]),
        F.count_if(differs_by("ca_produit", F.col("price") * F.col("total_sales"), MONEY_TOLERANCE))
        .alias("_formula"),
        F.count_if(F.col("ca_produit") < 0).alias("_negative"),
        F.count_if(F.col("segment") == PREMIUM).alias("_premium"),
        F.count_if(F.col("segment") == ORDINARY).alias("_ordinary"),
        F.count("price").alias("_n"), F.stddev_samp("price").alias("_sd"),
        F.min("price").alias("_min"), F.max("price").alias("_max"),
        money_sum("ca_produit").alias("_revenue"),
    )

    def unique(table: str, key: str) -> tuple:
        surplus = F.col("_rows") - F.col("_keys")
        return ("unique", f"{table}.{key}", surplus, 0.0, surplus == 0)

    def not_null(table: str, col: str) -> tuple:
        m = F.col(f"_m_{col}")
        return ("not_null", f"{table}.{col}", m, 0.0, m == 0)

    frames = [
        check_drop_complete(files),
        _rows(erp, [unique("erp", "product_id")] + [not_null("erp", c) for c in erp_required]),
        _rows(link, [unique("link", "product_id"), not_null("link", "product_id")]),
        _rows(web, [unique("web", "sku"), not_null("web", "sku"), not_null("web", "total_sales")]),
    ]
    fanout = F.col("_rows") - F.col("_keys")
    parts = F.col("_premium") + F.col("_ordinary")
    frames.append(_rows(seg, [
        not_null("joined", "product_id"), not_null("joined", "sku"),
        not_null("joined", "price"), not_null("joined", "total_sales"),
        ("no_fanout", "joined.sku", fanout, 0.0, fanout == 0),
        ("formula", "ca_produit", F.col("_formula"), 0.0, F.col("_formula") == 0),
        ("non_negative", "ca_produit", F.col("_negative"), 0.0, F.col("_negative") == 0),
        ("partition", "segments", parts, F.col("_rows"), parts == F.col("_rows")),
    ]))
    joined_vs_web = (seg.select(PERIOD, F.col("_rows").alias("_joined"))
                     .join(web.select(PERIOD, F.col("_rows").alias("_web")), PERIOD, "full"))
    jn, wn = F.coalesce("_joined", F.lit(0)), F.coalesce("_web", F.lit(0))
    frames.append(_rows(joined_vs_web, [("join_row_count", "joined", jn, wn, jn == wn)]))
    spread = complete.join(seg, PERIOD, "left")
    frames.append(_rows(spread, [(
        "spread", "price", F.col("_sd"), None,
        (F.coalesce("_n", F.lit(0)) >= 2) & (F.col("_min") < F.col("_max")))]))
    if expected is not None:
        figures = seg.select(PERIOD, F.col("_rows").alias("joined_rows"),
                             F.col("_revenue").alias("total_revenue"), F.col("_premium").alias("premium_count"))
        frames.append(check_expected(figures, expected))
    premium = segmented.where(F.col("segment") == PREMIUM)
    ordinary = segmented.where(F.col("segment") == ORDINARY)
    frames.append(check_segment_membership(segmented, premium, ordinary))
    return union_all(frames)
