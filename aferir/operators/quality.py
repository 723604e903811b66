"""Data-quality checks of raw and clean survey rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aferir.columns import REQUIRED_COLUMNS
from aferir.functions import digits_only, fold, half_of, is_station
from aferir.operators.clean import clean_mapping, parse_failures, target_rule_checks
from aferir.operators.columns import col
from aferir.operators.joins import broadcast_if_small


def keep_flag(raw: DataFrame) -> Column:
    """True when cleaning (lenient) keeps a raw row: every required field is present
    and the date and price parse."""
    return reject_reason(raw).isNull()


def reject_reason(raw: DataFrame) -> Column:
    """The first reason lenient cleaning rejects a raw row, or null when it keeps it.

    In order: ``bad_date``, ``bad_price``, then ``missing_<clean column>`` for the
    required columns.
    """
    source_of = {clean: src for src, clean in clean_mapping(raw)}
    bad_date, bad_price = parse_failures(raw)
    reason = F.when(bad_date, F.lit("bad_date")).when(bad_price, F.lit("bad_price"))
    for clean in REQUIRED_COLUMNS:
        reason = reason.when(col(source_of[clean]).isNull(), F.lit(f"missing_{clean}"))
    return reason


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that lenient cleaning rejects, all source values kept, plus ``reason``."""
    return raw.withColumn("reason", reject_reason(raw)).where(F.col("reason").isNotNull())


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, all columns compared (null equals
    null), with their number of ``copies``.

    Rows are counted by a hash first; only those whose hash repeats are shuffled whole.
    """
    row_hash = F.xxhash64(*[col(c) for c in raw.columns]).alias("__hash")
    suspects = raw.groupBy(row_hash).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__hash")
    return (
        raw.select("*", row_hash)
        .join(broadcast_if_small(suspects), "__hash", "left_semi")
        .groupBy(*[col(c) for c in raw.columns])
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def quality_by_period(raw: DataFrame, by: Sequence[str] = ("ano_ref", "semestre_ref")) -> DataFrame:
    """Per period: rows in, kept, dropped, unparseable dates and prices, exact repeats.

    Rows are counted where they are; only exact repeats (see ``duplicate_rows``) are shuffled.
    """
    periods = [col(b) for b in by]
    bad_date, bad_price = parse_failures(raw)
    counts = raw.groupBy(*periods).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(keep_flag(raw)).alias("kept_rows"),
        F.count_if(~keep_flag(raw)).alias("dropped_rows"),
        F.count_if(bad_date).alias("bad_dates"),
        F.count_if(bad_price).alias("bad_prices"),
    )
    repeats = duplicate_rows(raw).groupBy(*periods).agg(F.sum(F.col("copies") - 1).alias("repeated_rows"))
    names = [*counts.columns[len(by) :], "repeated_rows"]
    # Stacked rather than joined, so that null periods meet too.
    stacked = counts.unionByName(repeats, allowMissingColumns=True)
    return stacked.groupBy(*periods).agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])


def out_of_domain(clean: DataFrame, domain: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null values of ``columns`` not listed for that column in ``domain``
    (``column_name``, ``value``), compared exactly, with their row counts.

    Values are counted first, so the anti join sees one row per distinct value.
    """
    counted = (
        clean.select(
            F.inline(
                F.array(
                    *[F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in columns]
                )
            )
        )
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = domain.select("column_name", "value").distinct()
    return counted.join(known, ["column_name", "value"], "left_anti")


def spelling_variants(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct raw values that share their folded form (see ``folding.fold_text``) with
    another raw value of the same column, with their row counts.

    Values are counted before folding, so Python sees each distinct value once.
    """
    counted = (
        raw.select(
            F.inline(
                F.array(
                    *[F.struct(F.lit(c).alias("column_name"), col(c).alias("raw")) for c in columns]
                )
            )
        )
        .where(F.col("raw").isNotNull())
        .groupBy("column_name", "raw")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    folded = counted.withColumn("folded", fold("raw"))
    spellings = Window.partitionBy("column_name", "folded")
    return (
        folded.withColumn("__spellings", F.count(F.lit(1)).over(spellings))
        .where(F.col("__spellings") >= 2)
        .select("column_name", "raw", "folded", "rows")
    )


def period_lateness(clean: DataFrame) -> DataFrame:
    """Per tagged period: clean rows, rows dated before it (late) or after it
    (early), and the date range."""
    own = F.year("data_coleta") * 2 + half_of("data_coleta")
    tagged = F.col("ano_ref") * 2 + F.col("semestre_ref")
    return (
        clean.where(F.col("ano_ref").isNotNull() & F.col("semestre_ref").isNotNull())
        .groupBy("ano_ref", "semestre_ref")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(own < tagged).alias("late_rows"),
            F.count_if(own > tagged).alias("early_rows"),
            F.min("data_coleta").alias("earliest_date"),
            F.max("data_coleta").alias("latest_date"),
        )
    )


def conflicting_prices(clean: DataFrame) -> DataFrame:
    """(cnpj, produto, data_coleta) keys of stations reported with two or more
    distinct prices.

    Two stages: counts per (key, price) first, then per key, so a station with a
    huge share of rows is spread over its dates and pre-aggregated map-side.
    """
    key = ["cnpj", "produto", "data_coleta"]
    per_price = (
        clean.where(is_station("cnpj"))
        .groupBy(*key, "valor_venda")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return (
        per_price.groupBy(*key)
        .agg(
            F.sum("__n").alias("rows"),
            F.count(F.lit(1)).alias("prices"),
            F.min("valor_venda").alias("min_price"),
            F.max("valor_venda").alias("max_price"),
        )
        .where(F.col("prices") >= 2)
    )


def tax_id_problems(raw: DataFrame, column: str = "cnpj_da_revenda", digits: int = 14) -> DataFrame:
    """Distinct raw tax ids whose digits-only form is not exactly ``digits`` long,
    with the kind of problem and their row counts."""
    counted = raw.groupBy(col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    cnpj = digits_only("raw")
    problem = (
        F.when(F.col("raw").isNull(), F.lit("missing"))
        .when(cnpj == "", F.lit("no_digits"))
        .when(F.length(cnpj) < digits, F.lit("too_short"))
        .when(F.length(cnpj) > digits, F.lit("too_long"))
    )
    return (
        counted.select("raw", cnpj.alias("cnpj"), problem.alias("problem"), "rows")
        .where(F.col("problem").isNotNull())
    )


def target_violations(clean: DataFrame) -> DataFrame:
    """One row per clean row and target rule it breaks (see ``target_rule_checks``)."""
    rules = target_rule_checks(clean)
    broken = F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in rules.items()]),
        lambda r: r.isNotNull(),
    )
    return clean.select(
        F.explode(broken).alias("rule"),
        "revenda",
        "cnpj",
        "regiao",
        "uf",
        "produto",
        "data_coleta",
        "valor_venda",
    )
