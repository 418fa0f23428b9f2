"""Silver and gold decoding, and the column functions applied to the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse import functions as fn
from fleetpulse.operators import gold, silver
from fleetpulse.sources import read_table


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "position_readings")


def _hits(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "line_search_hits")


def _catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "line_catalog")


def silver_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze readings decoded into the silver position table."""
    return silver.silver_positions(_readings(spark, tables))


def silver_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Stored line hits decoded into the silver line table."""
    return silver.silver_lines(_hits(spark, tables))


def rename_line_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Stored line hits with descriptive field names."""
    renamed = silver.rename_line_fields(_hits(spark, tables))
    return renamed.select("zona", *silver.LINE_FIELD_NAMES.values())


def join_positions_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every decoded reading with the descriptions of its matching lines."""
    return gold.join_positions_lines(silver_positions(spark, tables), silver_lines(spark, tables))


def gold_latest_position(spark: SparkSession, tables: str,
                         loaded_at: dt.datetime | str | None = None) -> DataFrame:
    """Latest position per line description and direction, stamped with ``loaded_at``."""
    return gold.gold_latest_position(silver_positions(spark, tables), silver_lines(spark, tables),
                                     loaded_at)


def latest_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """Latest decoded reading per line sign and direction."""
    return gold.latest_per_key(silver_positions(spark, tables))


def parse_update_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's time text and the UTC instant it denotes (NULL when malformed)."""
    return _readings(spark, tables).select(
        F.col("hr_atualizacao").alias("texto"), fn.parse_update_time("hr_atualizacao").alias("hr_atualizacao"))


def weekday_name(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's time text and its Portuguese weekday (Sabado when missing)."""
    return _readings(spark, tables).select(
        F.col("hr_atualizacao").alias("texto"),
        fn.weekday_name(fn.parse_update_time("hr_atualizacao")).alias("dia_semana"))


def hour_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's time text with its UTC hour and minute."""
    hour, minute = fn.hour_minute(fn.parse_update_time("hr_atualizacao"))
    return _readings(spark, tables).select(
        F.col("hr_atualizacao").alias("texto"), hour.alias("hora"), minute.alias("minuto"))


def day_period(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's time text with its UTC hour and period of the day."""
    hour = fn.utc_hour(fn.parse_update_time("hr_atualizacao"))
    return _readings(spark, tables).select(
        F.col("hr_atualizacao").alias("texto"), hour.alias("hora"), fn.day_period(hour).alias("periodo_do_dia"))


def clock_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's time text with its UTC clock time HH:mm:ss."""
    return _readings(spark, tables).select(
        F.col("hr_atualizacao").alias("texto"),
        fn.clock_time(fn.parse_update_time("hr_atualizacao")).alias("hora"))


def yes_no(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's accessibility flag as Sim or Nao."""
    return _readings(spark, tables).select("acessivel", fn.yes_no("acessivel").alias("rotulo"))


def direction_name(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's direction code as Ida or Volta."""
    return _readings(spark, tables).select("sentido", fn.direction_name("sentido").alias("sentido_nome"))


def coordinate_label(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's position as 'latitude, longitude' text."""
    return _readings(spark, tables).select(
        "latitude", "longitude", fn.coordinate_label("latitude", "longitude").alias("coord"))


def line_type_name(spark: SparkSession, tables: str) -> DataFrame:
    """Each catalogue line's type code and its name."""
    return _catalog(spark, tables).select("cl", "tl", fn.line_type_name("tl").alias("TipoLinhaDescricao"))


def full_sign(spark: SparkSession, tables: str) -> DataFrame:
    """Each catalogue line's full sign, number and type code."""
    return _catalog(spark, tables).select("cl", fn.full_sign("lt", "tl").alias("LetreiroCompleto"))


def headsign(spark: SparkSession, tables: str) -> DataFrame:
    """Each catalogue line's headsign: full sign and the terminal it heads to."""
    sign = fn.full_sign("lt", "tl")
    return _catalog(spark, tables).select("cl", fn.headsign(sign, "sl", "tp", "ts").alias("DescricaoCompleto"))


def route_label(spark: SparkSession, tables: str) -> DataFrame:
    """Each catalogue line's route as 'origin -> destination'."""
    return _catalog(spark, tables).select("cl", fn.route_label("tp", "ts").alias("rota"))


def load_stamp(spark: SparkSession, tables: str,
               loaded_at: dt.datetime | str | None = None) -> DataFrame:
    """Every catalogue line stamped with one load time for the whole run."""
    return _catalog(spark, tables).select("cl", fn.load_stamp(loaded_at).alias("data_ingestao"))


def ingest_date_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Each captured position reply's ingestion year, month, day and batch label."""
    ano, mes, dia, lote = fn.ingest_date_parts("ingested_at")
    return read_table(spark, tables, "position_responses").select(
        "response_id", ano.alias("ano"), mes.alias("mes"), dia.alias("dia"), lote.alias("lote"))


# Expected results as DuckDB SQL over the stored tables registered as views under
# their names. Tests compare the plans above with these statements.

PARSED_TIME_SQL = (
    "CASE WHEN regexp_full_match(hr_atualizacao, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') "
    "THEN timezone('UTC', try_strptime(hr_atualizacao, '%Y-%m-%dT%H:%M:%SZ')) END")

WEEKDAY_SQL = """CASE dayofweek(timezone('UTC', t))
  WHEN 0 THEN 'Domingo' WHEN 1 THEN 'Segunda' WHEN 2 THEN 'Terca' WHEN 3 THEN 'Quarta'
  WHEN 4 THEN 'Quinta' WHEN 5 THEN 'Sexta' ELSE 'Sabado' END"""

HOUR_SQL = "CAST(hour(timezone('UTC', t)) AS INTEGER)"

PERIOD_SQL = f"""CASE WHEN {HOUR_SQL} BETWEEN 0 AND 5 THEN 'Madrugada'
  WHEN {HOUR_SQL} BETWEEN 6 AND 11 THEN 'Manha'
  WHEN {HOUR_SQL} BETWEEN 12 AND 17 THEN 'Tarde' ELSE 'Noite' END"""

SILVER_POSITIONS_SQL = f"""
SELECT codigo_linha,
       CASE WHEN sentido = 1 THEN 'Ida' ELSE 'Volta' END AS sentido,
       latitude, longitude, t AS hr_atualizacao,
       {WEEKDAY_SQL} AS dia_semana,
       {HOUR_SQL} AS hora,
       CAST(minute(timezone('UTC', t)) AS INTEGER) AS minuto,
       {PERIOD_SQL} AS periodo_do_dia,
       CASE WHEN acessivel THEN 'Sim' ELSE 'Nao' END AS acessivel,
       ano, mes, dia
FROM (SELECT *, {PARSED_TIME_SQL} AS t FROM position_readings) r
"""

FULL_SIGN_SQL = "concat_ws('-', lt, CAST(tl AS VARCHAR))"

LINE_TYPE_SQL = """CASE tl WHEN 10 THEN 'Radial' WHEN 11 THEN 'Noturna' WHEN 21 THEN 'Interbairros'
  WHEN 22 THEN 'Perimetral' WHEN 23 THEN 'Circular' WHEN 24 THEN 'Especial'
  WHEN 25 THEN 'Troncal' WHEN 31 THEN 'Semi-Expressa' WHEN 41 THEN 'Expressa'
  WHEN 42 THEN 'Corredor' ELSE 'Desconhecido' END"""

HEADSIGN_SQL = f"concat_ws(' ', {FULL_SIGN_SQL}, '-', CASE WHEN sl = 1 THEN tp ELSE ts END)"

SILVER_LINES_SQL = f"""
SELECT lt AS NumeroLetreiro,
       {FULL_SIGN_SQL} AS LetreiroCompleto,
       {HEADSIGN_SQL} AS DescricaoCompleto,
       CASE WHEN sl = 1 THEN 'Ida' ELSE 'Volta' END AS Sentido,
       {LINE_TYPE_SQL} AS TipoLinhaDescricao,
       CASE WHEN lc THEN 'Sim' ELSE 'Nao' END AS LinhaCircular
FROM line_search_hits
"""

JOIN_POSITIONS_LINES_SQL = f"""
SELECT p.codigo_linha, l.LetreiroCompleto, l.DescricaoCompleto, l.Sentido,
       l.TipoLinhaDescricao, l.LinhaCircular, p.latitude, p.longitude, p.acessivel,
       p.periodo_do_dia, p.dia_semana, p.hr_atualizacao
FROM ({SILVER_POSITIONS_SQL}) p
JOIN ({SILVER_LINES_SQL}) l ON p.codigo_linha = l.LetreiroCompleto AND p.sentido = l.Sentido
"""

GOLD_LATEST_POSITION_SQL = f"""
SELECT * EXCLUDE (rn), TIMESTAMPTZ '2026-03-09 06:00:00+00' AS data_ingestao
FROM (SELECT *, row_number() OVER (
        PARTITION BY DescricaoCompleto, Sentido
        ORDER BY hr_atualizacao DESC NULLS LAST, latitude DESC NULLS LAST,
                 longitude DESC NULLS LAST, acessivel DESC NULLS LAST,
                 codigo_linha DESC NULLS LAST, LetreiroCompleto DESC NULLS LAST,
                 TipoLinhaDescricao DESC NULLS LAST, LinhaCircular DESC NULLS LAST,
                 periodo_do_dia DESC NULLS LAST, dia_semana DESC NULLS LAST) AS rn
      FROM ({JOIN_POSITIONS_LINES_SQL}) j) ranked
WHERE rn = 1
"""

LATEST_PER_KEY_SQL = f"""
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (
        PARTITION BY codigo_linha, sentido
        ORDER BY hr_atualizacao DESC NULLS LAST, latitude DESC NULLS LAST,
                 longitude DESC NULLS LAST, dia_semana DESC NULLS LAST, hora DESC NULLS LAST,
                 minuto DESC NULLS LAST, periodo_do_dia DESC NULLS LAST, acessivel DESC NULLS LAST,
                 ano DESC NULLS LAST, mes DESC NULLS LAST, dia DESC NULLS LAST) AS rn
      FROM ({SILVER_POSITIONS_SQL}) s) ranked
WHERE rn = 1
"""

RENAME_LINE_FIELDS_SQL = """
SELECT zona, cl AS CodigoLinha, lc AS LinhaCircular, lt AS NumeroLetreiro, sl AS Sentido,
       tl AS TipoLinha, tp AS DescricaoPrincipal, ts AS DescricaoSecundario
FROM line_search_hits
"""

PARSE_UPDATE_TIME_SQL = f"SELECT hr_atualizacao AS texto, {PARSED_TIME_SQL} AS hr_atualizacao FROM position_readings"

WEEKDAY_NAME_SQL = f"SELECT texto, {WEEKDAY_SQL} AS dia_semana FROM (SELECT hr_atualizacao AS texto, {PARSED_TIME_SQL} AS t FROM position_readings) r"

HOUR_MINUTE_SQL = f"""SELECT texto, {HOUR_SQL} AS hora, CAST(minute(timezone('UTC', t)) AS INTEGER) AS minuto
FROM (SELECT hr_atualizacao AS texto, {PARSED_TIME_SQL} AS t FROM position_readings) r"""

DAY_PERIOD_SQL = f"""SELECT texto, {HOUR_SQL} AS hora, {PERIOD_SQL} AS periodo_do_dia
FROM (SELECT hr_atualizacao AS texto, {PARSED_TIME_SQL} AS t FROM position_readings) r"""

CLOCK_TIME_SQL = f"""SELECT texto, strftime(timezone('UTC', t), '%H:%M:%S') AS hora
FROM (SELECT hr_atualizacao AS texto, {PARSED_TIME_SQL} AS t FROM position_readings) r"""

YES_NO_SQL = "SELECT acessivel, CASE WHEN acessivel THEN 'Sim' ELSE 'Nao' END AS rotulo FROM position_readings"

DIRECTION_NAME_SQL = "SELECT sentido, CASE WHEN sentido = 1 THEN 'Ida' ELSE 'Volta' END AS sentido_nome FROM position_readings"

LINE_TYPE_NAME_SQL = f"SELECT cl, tl, {LINE_TYPE_SQL} AS TipoLinhaDescricao FROM line_catalog"

FULL_SIGN_QUERY_SQL = f"SELECT cl, {FULL_SIGN_SQL} AS LetreiroCompleto FROM line_catalog"

HEADSIGN_QUERY_SQL = f"SELECT cl, {HEADSIGN_SQL} AS DescricaoCompleto FROM line_catalog"

ROUTE_LABEL_SQL = "SELECT cl, concat_ws(' -> ', tp, ts) AS rota FROM line_catalog"

LOAD_STAMP_SQL = "SELECT cl, TIMESTAMPTZ '2026-03-09 06:00:00+00' AS data_ingestao FROM line_catalog"

INGEST_DATE_PARTS_SQL = """
SELECT response_id,
       CAST(year(timezone('UTC', ingested_at)) AS INTEGER) AS ano,
       CAST(month(timezone('UTC', ingested_at)) AS INTEGER) AS mes,
       CAST(day(timezone('UTC', ingested_at)) AS INTEGER) AS dia,
       strftime(timezone('UTC', ingested_at), '%Y%m%d_%H%M%S') AS lote
FROM position_responses
"""

COORDINATE_LABEL_SQL = """
SELECT latitude, longitude, concat_ws(', ', CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR)) AS coord
FROM position_readings
"""
