"""Station views over the clean survey rows (lenient)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aferir.operators import station_versions, stations
from aferir.operators.tax_ids import recover_tax_ids as fill_tax_ids
from aferir.plans.cleaning import CLEAN_ROWS_SQL, clean_survey
from aferir.session import read_table, run_dir
from aferir.sinks.tables import merge_by_key

_STATIONS_SQL = f"SELECT * FROM ({CLEAN_ROWS_SQL}) c WHERE cnpj IS NOT NULL AND cnpj <> ''"

# Per station: date range, rows, and attributes as of the last survey date.
STATION_LATEST_ATTRIBUTES_SQL = f"""
WITH s AS ({_STATIONS_SQL}),
d AS (SELECT cnpj, min(data_coleta) AS first_seen, max(data_coleta) AS last_seen,
             count(*) AS rows FROM s GROUP BY cnpj)
SELECT d.cnpj, first_seen, last_seen, rows,
       max(revenda) FILTER (WHERE s.data_coleta = last_seen) AS revenda,
       max(regiao) FILTER (WHERE s.data_coleta = last_seen) AS regiao,
       max(uf) FILTER (WHERE s.data_coleta = last_seen) AS uf,
       max(cidade) FILTER (WHERE s.data_coleta = last_seen) AS cidade,
       max(bairro) FILTER (WHERE s.data_coleta = last_seen) AS bairro,
       max(cep) FILTER (WHERE s.data_coleta = last_seen) AS cep,
       max(bandeira) FILTER (WHERE s.data_coleta = last_seen) AS bandeira
FROM d JOIN s USING (cnpj) GROUP BY d.cnpj, first_seen, last_seen, rows
"""


def station_latest_attributes(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Build the station dimension and merge it into a station table by tax id
    (update existing ids, insert new ones); return the merged table.

    ``table`` is the table's folder; by default a fresh folder of this run.
    """
    dimension = stations.latest_attributes(clean_survey(spark, data_dir))
    target = table or f"{run_dir(spark, 'station_latest_attributes')}/stations"
    return merge_by_key(spark, dimension, target, ["cnpj"])


# Brand date ranges for stations seen under two or more brands.
STATION_BRAND_HISTORY_SQL = f"""
WITH b AS (SELECT cnpj, bandeira, min(data_coleta) AS first_seen, max(data_coleta) AS last_seen,
                  count(*) AS rows
           FROM ({_STATIONS_SQL}) s WHERE bandeira IS NOT NULL GROUP BY cnpj, bandeira),
n AS (SELECT *, count(*) OVER (PARTITION BY cnpj) AS brands FROM b)
SELECT *, rank() OVER (PARTITION BY cnpj ORDER BY first_seen) AS brand_order FROM n WHERE brands >= 2
"""


def station_brand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range of each brand for stations seen under more than one brand."""
    return stations.brand_history(clean_survey(spark, data_dir))


# Survey coverage per station.
STATION_SURVEY_FREQUENCY_SQL = f"""
WITH s AS ({_STATIONS_SQL})
SELECT cnpj, count(*) AS rows, count(DISTINCT data_coleta) AS survey_dates,
       count(DISTINCT produto) AS products,
       count(DISTINCT CASE WHEN ano_ref IS NOT NULL AND semestre_ref IS NOT NULL
                           THEN (ano_ref, semestre_ref) END) AS periods,
       min(data_coleta) AS first_seen, max(data_coleta) AS last_seen,
       count(*) / (SELECT count(*) FROM s) AS share
FROM s GROUP BY cnpj
"""


def station_survey_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and over how long each station was surveyed."""
    return stations.survey_frequency(clean_survey(spark, data_dir))


# Price changes between successive survey dates per station and fuel.
STATION_PRICE_CHANGES_SQL = f"""
WITH d AS (SELECT cnpj, produto, data_coleta, avg(valor_venda) AS p
           FROM ({_STATIONS_SQL}) s GROUP BY cnpj, produto, data_coleta),
l AS (SELECT *, p - lag(p) OVER (PARTITION BY cnpj, produto ORDER BY data_coleta) AS dp FROM d)
SELECT cnpj, produto, count(*) AS dates,
       count(*) FILTER (WHERE abs(dp) > 0.0000001) AS changes,
       count(*) FILTER (WHERE dp > 0.0000001) AS rises,
       count(*) FILTER (WHERE dp < -0.0000001) AS falls,
       arg_min(p, data_coleta) AS first_price, arg_max(p, data_coleta) AS last_price,
       min(data_coleta) AS first_date, max(data_coleta) AS last_date
FROM l GROUP BY cnpj, produto
"""


def station_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes, rises and falls between successive survey dates per station and fuel."""
    return stations.price_changes(clean_survey(spark, data_dir))


# Dated brand changes per station, by the greatest brand reported each day.
BRAND_SWITCH_EVENTS_SQL = f"""
WITH d AS (SELECT cnpj, data_coleta, max(bandeira) AS to_brand
           FROM ({_STATIONS_SQL}) s WHERE bandeira IS NOT NULL GROUP BY cnpj, data_coleta),
l AS (SELECT cnpj, data_coleta AS switch_date,
             lag(data_coleta) OVER (PARTITION BY cnpj ORDER BY data_coleta) AS previous_date,
             lag(to_brand) OVER (PARTITION BY cnpj ORDER BY data_coleta) AS from_brand, to_brand
      FROM d)
SELECT * FROM l WHERE from_brand IS NOT NULL AND from_brand <> to_brand
"""


def brand_switch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date on which a station's observed brand changes, with the previous
    survey date and the brands before and after."""
    return stations.brand_switches(clean_survey(spark, data_dir))


# Gaps between successive survey dates per station and fuel.
STATION_SURVEY_REGULARITY_SQL = f"""
WITH d AS (SELECT DISTINCT cnpj, produto, data_coleta FROM ({_STATIONS_SQL}) s),
g AS (SELECT *, datediff('day', lag(data_coleta) OVER (PARTITION BY cnpj, produto ORDER BY data_coleta),
                         data_coleta) AS gap FROM d)
SELECT cnpj, produto, count(*) AS dates, quantile_cont(gap, 0.5) AS median_gap_days,
       max(gap) AS longest_gap_days, min(data_coleta) AS first_date, max(data_coleta) AS last_date
FROM g GROUP BY cnpj, produto
"""


def station_survey_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and longest gaps between successive survey dates per station and
    fuel, to find stations dropped from or irregular in the survey."""
    return stations.survey_regularity(clean_survey(spark, data_dir))


def _folded_sql(column: str) -> str:
    return f"upper(trim(nfc_normalize({column})))"


_FOLDED = ", ".join(f"nullif({_folded_sql(a)}, '') AS {a}" for a in station_versions.ATTRIBUTES)
_NAMES = ", ".join(station_versions.ATTRIBUTES)
_STATE = f"({_NAMES})"

# Periods in which a station's attributes stayed the same.
STATION_DIMENSION_HISTORY_SQL = f"""
WITH r AS (SELECT cnpj, data_coleta, {_FOLDED} FROM ({_STATIONS_SQL}) s),
d AS (SELECT cnpj, data_coleta, {", ".join(f"max({a}) AS {a}" for a in station_versions.ATTRIBUTES)}
      FROM r GROUP BY cnpj, data_coleta),
k AS (SELECT cnpj, data_coleta, {", ".join(
    f"coalesce(last_value({a} IGNORE NULLS) OVER (PARTITION BY cnpj ORDER BY data_coleta), "
    f"first_value({a} IGNORE NULLS) OVER (PARTITION BY cnpj ORDER BY data_coleta "
    f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {a}" for a in station_versions.ATTRIBUTES)} FROM d),
c AS (SELECT *, CASE WHEN lag(data_coleta) OVER w IS NOT NULL
                      AND {" AND ".join(f"{a} IS NOT DISTINCT FROM lag({a}) OVER w" for a in station_versions.ATTRIBUTES)}
                     THEN 0 ELSE 1 END AS changed
      FROM k WINDOW w AS (PARTITION BY cnpj ORDER BY data_coleta)),
v AS (SELECT *, CAST(sum(changed) OVER (PARTITION BY cnpj ORDER BY data_coleta) AS INT) AS version FROM c),
g AS (SELECT cnpj, version, min(data_coleta) AS valid_from, count(*) AS survey_dates, {_NAMES}
      FROM v GROUP BY cnpj, version, {_NAMES})
SELECT cnpj, version, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY cnpj ORDER BY version) - INTERVAL 1 DAY AS DATE) AS valid_to,
       survey_dates, {_NAMES}
FROM g
"""


def station_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each period in which a station's name, location and brand stayed the same."""
    return station_versions.station_versions(clean_survey(spark, data_dir))


# Each target price with the station version valid on its date.
PRICES_WITH_STATION_VERSION_SQL = f"""
WITH v AS ({STATION_DIMENSION_HISTORY_SQL})
SELECT p.*, v.version, {", ".join(f"v.{a} AS station_{a}" for a in station_versions.ATTRIBUTES)}
FROM fuel_prices p LEFT JOIN v
  ON v.cnpj = p.cnpj AND (p.data_coleta >= v.valid_from OR v.version = 1)
     AND (p.data_coleta <= v.valid_to OR v.valid_to IS NULL)
"""


def prices_with_station_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target prices completed with the station attributes valid on their survey date."""
    versions = station_dimension_history(spark, data_dir)
    return station_versions.with_station_version(read_table(spark, data_dir, "fuel_prices"), versions)


# Survey rows with their own tax id, or the only one known for their place.
RECOVER_TAX_IDS_SQL = f"""
WITH r AS (SELECT *, regexp_replace(cnpj_da_revenda, '[^0-9]', '', 'g') AS own,
                  {_folded_sql("revenda")} AS f1, {_folded_sql("municipio")} AS f2, {_folded_sql("cep")} AS f3
           FROM survey_rows),
e AS (SELECT f1, f2, f3, count(DISTINCT own) AS ids, min(own) AS id FROM r
      WHERE length(own) = 14 AND f1 <> '' AND f2 <> '' AND f3 <> '' GROUP BY f1, f2, f3)
SELECT r.* EXCLUDE (own, f1, f2, f3),
       CASE WHEN length(own) = 14 THEN own WHEN ids = 1 THEN id END AS cnpj,
       CASE WHEN length(own) = 14 THEN 'own' WHEN ids = 1 THEN 'recovered'
            WHEN ids > 1 THEN 'ambiguous' ELSE 'unknown' END AS cnpj_origin
FROM r LEFT JOIN e ON r.f1 = e.f1 AND r.f2 = e.f2 AND r.f3 = e.f3
"""


def recover_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows with missing and malformed tax ids filled in from their station's others."""
    return fill_tax_ids(read_table(spark, data_dir, "survey_rows"))
