"""Work and memory per task stay in proportion when tables grow. Rows are made up for the tests."""

import datetime

from pyspark.sql import functions as F

from aferir.llm import line_dedup
from aferir.operators import joins, stations
from aferir.operators.clean import distinct_rows
from aferir.operators.station_versions import ATTRIBUTES, station_versions, with_station_version


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def surveyed(spark, rows):
    columns = ("cnpj", "data_coleta", "regiao", *ATTRIBUTES)
    full = [(c, datetime.date(2024, 1, day), "S", name, "RS", None, "B", None, brand) for c, day, name, brand in rows]
    return spark.createDataFrame(full, ", ".join(f"{n} {'date' if n == 'data_coleta' else 'string'}" for n in columns))


def test_many_listed_hashes_find_the_same_rows(spark):
    rows = spark.range(5000).select(F.xxhash64("id").alias("id"), F.col("id").alias("n"))
    listed = rows.where("n % 7 = 0").select("id")
    for most in (1, 100, 10_000):
        found = joins.with_listed_hash(rows, listed, "id", max_rows=most)
        assert sorted(r["n"] for r in found.collect()) == list(range(0, 5000, 7))


def test_line_text_is_not_copied_per_key(spark, monkeypatch):
    """However many lines are alike, a line's text is looked up by its id, not by its segments."""
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 1)
    monkeypatch.setattr(joins.broadcast_if_small, "__defaults__", (1,))
    lines = [f"{word} line number {i:04d} of a list that goes on {word}" for i in range(60) for word in ("one", "two")]
    table = spark.createDataFrame([(line,) for line in lines], "line string").withColumn("id", F.xxhash64("line"))
    alike = line_dedup.lines_sharing_segments(table, 2)
    assert {row["line"] for row in alike.collect()} == set(lines)
    assert "Generate explode" not in plan(alike)


def test_station_windows_read_each_row_once(spark):
    clean = surveyed(spark, [("1", 3, None, "A"), ("1", 5, "Posto", "A"), ("1", 9, None, "B"), ("2", 4, None, "A")])
    versions = station_versions(clean)
    prices = clean.select("cnpj", "data_coleta").withColumn("id", F.lit(1))
    found = with_station_version(prices, versions)
    known = sorted(tuple(r[c] or "" for c in ("cnpj", "revenda", "bandeira")) for r in versions.collect())
    assert [tuple(map(str.lower, row)) for row in known] == [("1", "posto", "a"), ("1", "posto", "b"), ("2", "", "a")]
    # A frame from the current row to the end is read anew for every row.
    assert "currentrow$(), unboundedfollowing$()" not in plan(versions) + plan(found)


def test_only_rows_of_the_last_date_are_searched_for_attributes(spark):
    clean = surveyed(spark, [("1", 3, "Z", "Z"), ("1", 5, "Posto", None), ("1", 5, "Auto", None), ("2", 4, None, "A")])
    latest = stations.latest_attributes(clean)
    found = {r["cnpj"]: (r["first_seen"].day, r["last_seen"].day, r["rows"], r["revenda"], r["bandeira"]) for r in latest.collect()}
    assert found == {"1": (3, 5, 3, "Posto", None), "2": (4, 4, 1, None, "A")}
    # Texts are compared above the join that keeps the rows of the last date, never below it.
    text = plan(latest)
    assert "max(revenda" in text[: text.index("Join")] and "max(revenda" not in text[text.index("Join") :]


def test_rows_are_dealt_out_before_they_are_compared(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), (None, 2), ("b", None)], "x string, y int")
    distinct = distinct_rows(rows)
    assert sorted(distinct.collect(), key=str) == sorted([("a", 1), (None, 2), ("b", None)], key=str)
    text = plan(distinct)
    assert "HashAggregate" not in text[text.index("Exchange") :]
