"""Fleet activity and data-quality monitoring over bronze positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import activity, quality, silver
from fleetpulse.plans.decoding import PARSED_TIME_SQL, SILVER_POSITIONS_SQL
from fleetpulse.sources import read_table


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "position_readings")


def daily_active_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC reading date: reporting line signs and readings."""
    return activity.daily_active_lines(_readings(spark, tables))


def readings_by_weekday_period(spark: SparkSession, tables: str) -> DataFrame:
    """Readings per weekday and period of the day."""
    return activity.readings_by_weekday_period(silver.silver_positions(_readings(spark, tables)))


def accessible_share_by_line(spark: SparkSession, tables: str) -> DataFrame:
    """Per line sign: readings, accessible readings and their share."""
    return activity.accessible_share_by_line(silver.silver_positions(_readings(spark, tables)))


def hourly_line_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Readings per line sign and UTC hour."""
    return activity.hourly_line_activity(silver.silver_positions(_readings(spark, tables)))


def approx_distinct_signs_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per ingestion date, an estimate of the distinct line signs reporting."""
    return activity.approx_distinct_signs_per_day(_readings(spark, tables))


def reading_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per ingestion date, approximate median and 95th percentile of reading lag."""
    return quality.reading_lag_quantiles(_readings(spark, tables))


def reading_lag_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per ingestion date, valid times, late and future readings and the largest lag."""
    return quality.reading_lag_profile(_readings(spark, tables))


def bronze_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per ingestion date, counts of each kind of dirt in bronze positions."""
    return quality.bronze_quality_profile(_readings(spark, tables))


def dedupe_readings(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct vehicle reading, with how often and when it was seen."""
    return quality.dedupe_readings(_readings(spark, tables))


def poll_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """One row per 10-minute poll with readings and signs seen, zeros in gaps."""
    return quality.poll_completeness(_readings(spark, tables))


# Expected results as DuckDB SQL over the stored tables registered as views under
# their names. Tests compare the plans above with these statements.

DAILY_ACTIVE_LINES_SQL = f"""
SELECT CAST(timezone('UTC', t) AS DATE) AS dia_leitura, count(DISTINCT codigo_linha) AS active_lines,
       count(*) AS readings
FROM (SELECT codigo_linha, {PARSED_TIME_SQL} AS t FROM position_readings) r
WHERE t IS NOT NULL GROUP BY 1
"""

READINGS_BY_WEEKDAY_PERIOD_SQL = f"""
SELECT dia_semana, periodo_do_dia, count(*) AS readings FROM ({SILVER_POSITIONS_SQL}) s GROUP BY ALL
"""

ACCESSIBLE_SHARE_BY_LINE_SQL = f"""
SELECT codigo_linha, count(*) AS readings,
       CAST(sum(CASE WHEN acessivel = 'Sim' THEN 1 ELSE 0 END) AS BIGINT) AS accessible,
       sum(CASE WHEN acessivel = 'Sim' THEN 1 ELSE 0 END) / count(*) AS share
FROM ({SILVER_POSITIONS_SQL}) s WHERE codigo_linha IS NOT NULL GROUP BY codigo_linha
"""

HOURLY_LINE_ACTIVITY_SQL = f"""
SELECT codigo_linha, hora, count(*) AS readings FROM ({SILVER_POSITIONS_SQL}) s
WHERE hora IS NOT NULL GROUP BY ALL
"""

LAG_SQL = f"""
SELECT ano, mes, dia, epoch(ingested_at) - epoch(t) AS lag
FROM (SELECT *, {PARSED_TIME_SQL} AS t FROM position_readings) r WHERE t IS NOT NULL
"""

READING_LAG_PROFILE_SQL = f"""
SELECT ano, mes, dia, count(*) AS valid_times,
       CAST(sum(CASE WHEN lag > 3600 THEN 1 ELSE 0 END) AS BIGINT) AS late_readings,
       CAST(sum(CASE WHEN lag < 0 THEN 1 ELSE 0 END) AS BIGINT) AS future_readings,
       CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM ({LAG_SQL}) l GROUP BY ALL
"""

BRONZE_QUALITY_PROFILE_SQL = f"""
SELECT ano, mes, dia, count(*) AS rows,
  CAST(sum(CASE WHEN codigo_linha IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_sign,
  CAST(sum(CASE WHEN codigo_linha IS NOT NULL AND NOT contains(codigo_linha, '-') THEN 1 ELSE 0 END) AS BIGINT) AS bare_sign,
  CAST(sum(CASE WHEN sentido IS NULL OR sentido NOT IN (1, 2) THEN 1 ELSE 0 END) AS BIGINT) AS bad_direction,
  CAST(sum(CASE WHEN latitude IS NULL OR longitude IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_position,
  CAST(sum(CASE WHEN latitude = 0 AND longitude = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_position,
  CAST(sum(CASE WHEN ({PARSED_TIME_SQL}) IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_time,
  CAST(sum(CASE WHEN acessivel IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_flag,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM position_readings d
              WHERE d.ano = r.ano AND d.mes = r.mes AND d.dia = r.dia)) AS duplicate_rows
FROM position_readings r GROUP BY ano, mes, dia
"""

DEDUPE_READINGS_SQL = """
SELECT codigo_linha, sentido, latitude, longitude, hr_atualizacao, acessivel,
       count(*) AS times_seen, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM position_readings GROUP BY ALL
"""

POLL_COMPLETENESS_SQL = """
WITH marks AS (
  SELECT unnest(generate_series(min(ingested_at), max(ingested_at), INTERVAL 10 MINUTE)) AS ingested_at
  FROM position_readings),
polls AS (
  SELECT ingested_at, count(*) AS readings, count(DISTINCT codigo_linha) AS lines
  FROM position_readings GROUP BY ingested_at)
SELECT m.ingested_at, coalesce(p.readings, 0) AS readings, coalesce(p.lines, 0) AS lines
FROM marks m LEFT JOIN polls p ON m.ingested_at = p.ingested_at
"""


def zone_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Readings and reporting signs per search zone and reading date."""
    return activity.zone_daily_activity(_readings(spark, tables), read_table(spark, tables, "line_search_hits"))


def line_direction_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Readings per catalogue sign in each direction."""
    return activity.line_direction_balance(read_table(spark, tables, "line_catalog"), _readings(spark, tables))


def gold_store_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the stored gold table without a time, timed after their load, or of retired signs."""
    return quality.gold_store_audit(read_table(spark, tables, "latest_position_store"),
                                    read_table(spark, tables, "line_catalog"))


def reading_gaps_per_line(spark: SparkSession, tables: str) -> DataFrame:
    """Per sign, direction and ingestion date: polls with readings and the longest run without."""
    return activity.reading_gaps_per_line(read_table(spark, tables, "line_catalog"), _readings(spark, tables))


def zone_coverage_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Per search zone and UTC hour: share of the zone's lines that reported."""
    return activity.zone_coverage_by_hour(_readings(spark, tables), read_table(spark, tables, "line_search_hits"))


def late_reading_share_by_line(spark: SparkSession, tables: str) -> DataFrame:
    """Per sign and ingestion date: readings over an hour older than their poll, and their share."""
    return quality.late_reading_share_by_line(_readings(spark, tables))


ZONE_DAILY_ACTIVITY_SQL = f"""
WITH every_day AS (SELECT codigo_linha, CAST(timezone('UTC', t) AS DATE) AS dia_leitura
                   FROM (SELECT codigo_linha, {PARSED_TIME_SQL} AS t FROM position_readings) x WHERE t IS NOT NULL),
r AS (SELECT * FROM every_day WHERE codigo_linha IS NOT NULL),
z AS (SELECT DISTINCT concat_ws('-', lt, CAST(tl AS VARCHAR)) AS codigo_linha, zona
      FROM line_search_hits WHERE zona IS NOT NULL)
SELECT s.zona, s.dia_leitura, count(r.codigo_linha) AS readings, count(DISTINCT r.codigo_linha) AS active_signs
FROM (SELECT DISTINCT zona, CAST(d AS DATE) AS dia_leitura FROM z,
        (SELECT unnest(generate_series(min(dia_leitura), max(dia_leitura), INTERVAL 1 DAY)) AS d FROM every_day)) s
JOIN z USING (zona) LEFT JOIN r ON r.codigo_linha = z.codigo_linha AND r.dia_leitura = s.dia_leitura
GROUP BY s.zona, s.dia_leitura
"""

LINE_DIRECTION_BALANCE_SQL = """
WITH s AS (SELECT concat_ws('-', lt, CAST(tl AS VARCHAR)) AS LetreiroCompleto,
                  count(*) FILTER (sl = 1) > 0 AS ida_in_catalog, count(*) FILTER (sl = 2) > 0 AS volta_in_catalog
           FROM line_catalog GROUP BY 1)
SELECT LetreiroCompleto, ida_in_catalog, volta_in_catalog,
       count(*) FILTER (r.sentido = 1) AS ida_readings, count(*) FILTER (r.sentido = 2) AS volta_readings,
       count(r.codigo_linha) FILTER (r.sentido IS NULL OR r.sentido NOT IN (1, 2)) AS other_readings
FROM s LEFT JOIN position_readings r ON r.codigo_linha = s.LetreiroCompleto
GROUP BY ALL
"""

GOLD_STORE_AUDIT_SQL = """
WITH signs AS (SELECT DISTINCT concat_ws('-', lt, CAST(tl AS VARCHAR)) AS sign FROM line_catalog)
SELECT DescricaoCompleto, Sentido, codigo_linha, 'no_time' AS issue
FROM latest_position_store WHERE hr_atualizacao IS NULL
UNION ALL
SELECT DescricaoCompleto, Sentido, codigo_linha, 'after_load'
FROM latest_position_store WHERE hr_atualizacao > data_ingestao
UNION ALL
SELECT DescricaoCompleto, Sentido, codigo_linha, 'retired_sign'
FROM latest_position_store WHERE codigo_linha NOT IN (SELECT sign FROM signs) OR codigo_linha IS NULL
"""

READING_GAPS_PER_LINE_SQL = """
WITH seen AS (
  SELECT DISTINCT codigo_linha, CASE WHEN sentido = 1 THEN 'Ida' ELSE 'Volta' END AS sentido,
         ano, mes, dia, CAST(epoch(ingested_at) AS BIGINT) AS poll
  FROM position_readings WHERE codigo_linha IS NOT NULL),
bounds AS (
  SELECT ano, mes, dia, CAST(min(epoch(ingested_at)) AS BIGINT) AS first_poll,
         CAST(max(epoch(ingested_at)) AS BIGINT) AS last_poll
  FROM position_readings GROUP BY ano, mes, dia),
steps AS (
  SELECT s.*, b.first_poll, b.last_poll,
         coalesce(lag(poll) OVER (PARTITION BY codigo_linha, sentido, s.ano, s.mes, s.dia ORDER BY poll),
                  b.first_poll - 600) AS prev
  FROM seen s JOIN bounds b USING (ano, mes, dia)),
lines AS (
  SELECT codigo_linha, sentido FROM seen UNION
  SELECT concat_ws('-', lt, CAST(tl AS VARCHAR)), CASE WHEN sl = 1 THEN 'Ida' ELSE 'Volta' END FROM line_catalog)
SELECT l.codigo_linha, l.sentido, b.ano, b.mes, b.dia, count(poll) AS polls_seen,
       CAST(CASE WHEN count(poll) = 0 THEN (b.last_poll - b.first_poll) // 600 + 1
                 ELSE greatest(max((poll - prev) // 600 - 1), (b.last_poll - max(poll)) // 600) END AS BIGINT)
         AS longest_gap_polls
FROM lines l CROSS JOIN bounds b
LEFT JOIN steps s ON s.codigo_linha = l.codigo_linha AND s.sentido = l.sentido
                 AND s.ano = b.ano AND s.mes = b.mes AND s.dia = b.dia
GROUP BY l.codigo_linha, l.sentido, b.ano, b.mes, b.dia, b.first_poll, b.last_poll
"""

ZONE_COVERAGE_BY_HOUR_SQL = f"""
WITH sh AS (SELECT DISTINCT codigo_linha, CAST(hour(timezone('UTC', t)) AS INTEGER) AS hora
            FROM (SELECT codigo_linha, {PARSED_TIME_SQL} AS t FROM position_readings) x
            WHERE codigo_linha IS NOT NULL AND t IS NOT NULL),
z AS (SELECT DISTINCT concat_ws('-', lt, CAST(tl AS VARCHAR)) AS codigo_linha, zona
      FROM line_search_hits WHERE zona IS NOT NULL),
zs AS (SELECT zona, count(*) AS zone_lines FROM z GROUP BY zona),
r AS (SELECT zona, hora, count(*) AS reporting_lines FROM sh JOIN z USING (codigo_linha) GROUP BY ALL)
SELECT zs.zona, h.hora, zone_lines, coalesce(reporting_lines, 0) AS reporting_lines,
       coalesce(reporting_lines, 0) / zone_lines AS share
FROM zs CROSS JOIN (SELECT CAST(unnest(range(24)) AS INTEGER) AS hora) h
LEFT JOIN r ON r.zona = zs.zona AND r.hora = h.hora
"""

LATE_READING_SHARE_BY_LINE_SQL = f"""
SELECT codigo_linha, ano, mes, dia, count(*) AS valid_times,
       CAST(sum(CASE WHEN epoch(ingested_at) - epoch(t) > 3600 THEN 1 ELSE 0 END) AS BIGINT) AS late_readings,
       sum(CASE WHEN epoch(ingested_at) - epoch(t) > 3600 THEN 1 ELSE 0 END) / count(*) AS late_share
FROM (SELECT *, {PARSED_TIME_SQL} AS t FROM position_readings) r
WHERE codigo_linha IS NOT NULL AND t IS NOT NULL GROUP BY codigo_linha, ano, mes, dia
"""
