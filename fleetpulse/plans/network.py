"""The line network: dashboard view and reports, line lookups, search and catalogue checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import bronze, catalog, graph, quality, reports
from fleetpulse.plans.decoding import FULL_SIGN_SQL, PARSED_TIME_SQL
from fleetpulse.sources import read_table


def _hits(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "line_search_hits")


def dashboard_view(spark: SparkSession, tables: str) -> DataFrame:
    """Stored line hits pre-aggregated for the network dashboard."""
    return reports.dashboard_view(_hits(spark, tables))


def lines_per_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard: distinct lines found per zone, largest first."""
    return reports.lines_per_zone(dashboard_view(spark, tables))


def circular_share_by_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard: percentage of circular lines per zone, largest first."""
    return reports.circular_share_by_zone(dashboard_view(spark, tables))


def top_origin_destination(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Dashboard: the origin-destination pairs with the most search hits."""
    return reports.top_origin_destination(dashboard_view(spark, tables), k)


def direction_by_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard: lines per zone and direction."""
    return reports.direction_by_zone(dashboard_view(spark, tables))


def lines_per_type(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard: the 'lines by type' report, grouped by the direction column."""
    return reports.lines_per_type(dashboard_view(spark, tables))


def line_terminals(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored line hit with its id and departure and arrival terminals."""
    return reports.line_terminals(_hits(spark, tables))


def lines_at_terminal(spark: SparkSession, tables: str, terminal: str) -> DataFrame:
    """Stored hits departing from ``terminal``, matched exactly."""
    return reports.lines_at_terminal(_hits(spark, tables), terminal)


def search_lines_by_zone(spark: SparkSession, tables: str) -> DataFrame:
    """The daily line search restated over the catalogue and the zone terms."""
    return bronze.search_lines_by_zone(read_table(spark, tables, "line_catalog"),
                                       read_table(spark, tables, "zone_terms"))


def line_history(spark: SparkSession, tables: str, loaded_at: dt.datetime | str | None = None) -> DataFrame:
    """Each version of each line with the period it held, up to the catalogue loaded at ``loaded_at``."""
    return catalog.line_history(_hits(spark, tables), read_table(spark, tables, "line_catalog"), loaded_at)


def terminal_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Each terminal once, whatever its spellings, with the number of lines that serve it."""
    return catalog.terminal_directory(read_table(spark, tables, "line_catalog"))


def join_on_line_number(spark: SparkSession, tables: str) -> DataFrame:
    """Readings joined to line hits on the bare sign number, with terminals and a coordinate label."""
    return reports.join_on_line_number(read_table(spark, tables, "position_readings"), _hits(spark, tables))


def positions_per_line(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze readings per line sign."""
    return reports.positions_per_line(read_table(spark, tables, "position_readings"))


def busiest_lines(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The line signs with the most bronze readings."""
    return reports.busiest_lines(read_table(spark, tables, "position_readings"), k)


def zone_overlap_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line ids the search returned under two or more zones."""
    return quality.zone_overlap_lines(_hits(spark, tables))


def line_catalog_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Lines added, removed or changed in the catalogue since the stored search."""
    return quality.line_catalog_changes(read_table(spark, tables, "line_catalog"), _hits(spark, tables))


def silent_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue line directions without any decoded reading."""
    return quality.silent_lines(read_table(spark, tables, "line_catalog"),
                                read_table(spark, tables, "position_readings"))


def unmatched_position_signs(spark: SparkSession, tables: str) -> DataFrame:
    """Reading signs that no stored line matches, with reading counts."""
    return quality.unmatched_position_signs(read_table(spark, tables, "position_readings"), _hits(spark, tables))


def terminal_transfer_components(spark: SparkSession, tables: str) -> DataFrame:
    """Terminals grouped into networks connected through chains of catalogue lines."""
    return graph.terminal_components(read_table(spark, tables, "line_catalog"))


def terminal_transfers(spark: SparkSession, tables: str) -> DataFrame:
    """The fewest lines to ride from each terminal to every other one that can be reached."""
    return graph.terminal_transfers(read_table(spark, tables, "line_catalog"))


def reading_line_version(spark: SparkSession, tables: str, loaded_at: dt.datetime | str | None = None) -> DataFrame:
    """Every reading with the line as it was at that time, up to the catalogue loaded at ``loaded_at``."""
    return catalog.reading_line_version(read_table(spark, tables, "position_readings"), line_history(spark, tables, loaded_at))


# Expected results as DuckDB SQL over the stored tables registered as views under
# their names. Tests compare the plans above with these statements.

DASHBOARD_VIEW_SQL = """
WITH zone_lines AS (
  SELECT zona, cl, max(CASE WHEN lc THEN 1 ELSE 0 END) AS circular
  FROM line_search_hits WHERE cl IS NOT NULL GROUP BY zona, cl),
zones AS (
  SELECT zona, 100.0 * sum(circular) / count(*) AS perc FROM zone_lines GROUP BY zona),
groups AS (
  SELECT zona AS nome_zona, tp AS descricao_origem, ts AS descricao_destino,
         CASE WHEN sl = 1 THEN 'Ida' ELSE 'Volta' END AS tipo_sentido,
         count(*) AS total_ocorrencias, count(DISTINCT cl) AS total_linhas
  FROM line_search_hits GROUP BY ALL)
SELECT nome_zona, descricao_origem, descricao_destino, tipo_sentido,
       total_linhas, total_ocorrencias, total_linhas AS total_sentido,
       total_linhas AS total_por_tipo, coalesce(z.perc, 0.0) AS perc_circulares
FROM groups g LEFT JOIN zones z ON g.nome_zona = z.zona
"""

LINES_PER_ZONE_SQL = f"""
SELECT nome_zona AS Zona, CAST(sum(total_linhas) AS BIGINT) AS Total_de_Linhas
FROM ({DASHBOARD_VIEW_SQL}) v GROUP BY nome_zona ORDER BY Total_de_Linhas DESC, Zona
"""

CIRCULAR_SHARE_BY_ZONE_SQL = f"""
SELECT nome_zona AS Zona, round(avg(perc_circulares), 4) AS Percentual_Circulares
FROM ({DASHBOARD_VIEW_SQL}) v GROUP BY nome_zona ORDER BY Percentual_Circulares DESC, Zona
"""

TOP_ORIGIN_DESTINATION_SQL = f"""
SELECT descricao_origem AS Origem, descricao_destino AS Destino,
       CAST(sum(total_ocorrencias) AS BIGINT) AS Ocorrencias
FROM ({DASHBOARD_VIEW_SQL}) v GROUP BY ALL
ORDER BY Ocorrencias DESC, Origem NULLS FIRST, Destino NULLS FIRST LIMIT 10
"""

DIRECTION_BY_ZONE_SQL = f"""
SELECT nome_zona AS Zona, tipo_sentido AS Sentido, CAST(sum(total_sentido) AS BIGINT) AS Total
FROM ({DASHBOARD_VIEW_SQL}) v GROUP BY ALL ORDER BY Zona, Sentido
"""

LINES_PER_TYPE_SQL = f"""
SELECT tipo_sentido AS Tipo_de_Linha, CAST(sum(total_por_tipo) AS BIGINT) AS Total
FROM ({DASHBOARD_VIEW_SQL}) v GROUP BY ALL ORDER BY Total DESC, Tipo_de_Linha
"""

LINE_TERMINALS_SQL = """
SELECT cl AS codigo_linha, tp AS terminal_partida, ts AS terminal_saida FROM line_search_hits
"""

LINES_AT_TERMINAL_SQL = "SELECT * FROM line_search_hits WHERE tp = 'TERM. PRAÇA IMPERIAL'"

SEARCH_LINES_BY_ZONE_SQL = """
SELECT z.term_id, z.zona, z.termo, c.cl, c.lc, c.lt, c.sl, c.tl, c.tp, c.ts
FROM line_catalog c JOIN zone_terms z
  ON contains(upper(c.tp), upper(z.termo)) OR contains(upper(c.ts), upper(z.termo))
"""

JOIN_ON_LINE_NUMBER_SQL = """
SELECT r.codigo_linha, h.tp, h.ts,
       concat_ws(', ', CAST(r.latitude AS VARCHAR), CAST(r.longitude AS VARCHAR)) AS coord
FROM position_readings r JOIN line_search_hits h ON r.codigo_linha = h.lt
"""

POSITIONS_PER_LINE_SQL = """
SELECT codigo_linha, count(*) AS total_posicoes FROM position_readings GROUP BY codigo_linha
"""

BUSIEST_LINES_SQL = f"""
SELECT * FROM ({POSITIONS_PER_LINE_SQL}) p
ORDER BY total_posicoes DESC, codigo_linha NULLS FIRST LIMIT 10
"""

ZONE_OVERLAP_LINES_SQL = """
SELECT cl, count(*) AS zonas, list_sort(list(zona)) AS zone_list
FROM (SELECT DISTINCT cl, zona FROM line_search_hits WHERE cl IS NOT NULL AND zona IS NOT NULL) p
GROUP BY cl HAVING count(*) >= 2
"""

LINE_CATALOG_CHANGES_SQL = """
WITH h AS (SELECT DISTINCT cl, lc, lt, sl, tl, tp, ts FROM line_search_hits WHERE cl IS NOT NULL),
c AS (SELECT * FROM line_catalog WHERE cl IS NOT NULL)
SELECT cl, 'added' AS change FROM c WHERE cl NOT IN (SELECT cl FROM h)
UNION ALL
SELECT DISTINCT cl, 'removed' FROM h WHERE cl NOT IN (SELECT cl FROM c)
UNION ALL
SELECT DISTINCT c.cl, 'changed' FROM c JOIN h ON c.cl = h.cl
WHERE c.lc IS DISTINCT FROM h.lc OR c.lt IS DISTINCT FROM h.lt OR c.sl IS DISTINCT FROM h.sl
   OR c.tl IS DISTINCT FROM h.tl OR c.tp IS DISTINCT FROM h.tp OR c.ts IS DISTINCT FROM h.ts
"""

SILENT_LINES_SQL = """
SELECT cl, concat_ws('-', lt, CAST(tl AS VARCHAR)) AS LetreiroCompleto,
       CASE WHEN sl = 1 THEN 'Ida' ELSE 'Volta' END AS Sentido
FROM line_catalog c
WHERE NOT EXISTS (
  SELECT 1 FROM position_readings r
  WHERE r.codigo_linha = concat_ws('-', c.lt, CAST(c.tl AS VARCHAR))
    AND (CASE WHEN r.sentido = 1 THEN 'Ida' ELSE 'Volta' END)
        = (CASE WHEN c.sl = 1 THEN 'Ida' ELSE 'Volta' END))
"""

UNMATCHED_POSITION_SIGNS_SQL = """
SELECT codigo_linha, count(*) AS readings FROM position_readings
WHERE codigo_linha IS NOT NULL
  AND codigo_linha NOT IN (SELECT concat_ws('-', lt, CAST(tl AS VARCHAR)) FROM line_search_hits)
GROUP BY codigo_linha
"""

TERMINAL_TRANSFER_COMPONENTS_SQL = """
WITH RECURSIVE links AS (
  SELECT tp AS a, ts AS b FROM line_catalog WHERE tp IS NOT NULL AND ts IS NOT NULL
  UNION SELECT ts, tp FROM line_catalog WHERE tp IS NOT NULL AND ts IS NOT NULL),
nodes AS (SELECT tp AS node FROM line_catalog WHERE tp IS NOT NULL
          UNION SELECT ts FROM line_catalog WHERE ts IS NOT NULL),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION SELECT r.node, l.b FROM reach r JOIN links l ON r.other = l.a),
comp AS (SELECT node, min(other) AS componente FROM reach GROUP BY node)
SELECT node AS terminal, componente, count(*) OVER (PARTITION BY componente) AS tamanho FROM comp
"""

# The load time is 2026-03-09 06:00 UTC.
LINE_HISTORY_SQL = """
WITH known AS (
  SELECT cl, fetched_at AS seen_at, lc, lt, sl, tl, tp, ts FROM line_search_hits
  WHERE cl IS NOT NULL AND fetched_at < TIMESTAMPTZ '2026-03-09 06:00:00+00'
  UNION ALL
  SELECT cl, TIMESTAMPTZ '2026-03-09 06:00:00+00', lc, lt, sl, tl, tp, ts FROM line_catalog WHERE cl IS NOT NULL),
states AS (
  SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY cl, seen_at ORDER BY
    lt NULLS LAST, tl NULLS LAST, sl NULLS LAST, tp NULLS LAST, ts NULLS LAST, lc NULLS LAST) = 1),
versions AS (
  SELECT * FROM states WINDOW v AS (PARTITION BY cl ORDER BY seen_at)
  QUALIFY lag(seen_at) OVER v IS NULL OR lag(lc) OVER v IS DISTINCT FROM lc OR lag(lt) OVER v IS DISTINCT FROM lt
    OR lag(sl) OVER v IS DISTINCT FROM sl OR lag(tl) OVER v IS DISTINCT FROM tl
    OR lag(tp) OVER v IS DISTINCT FROM tp OR lag(ts) OVER v IS DISTINCT FROM ts)
SELECT cl, seen_at AS valid_from,
       coalesce(lead(seen_at) OVER (PARTITION BY cl ORDER BY seen_at),
                CASE WHEN cl NOT IN (SELECT cl FROM line_catalog WHERE cl IS NOT NULL)
                     THEN TIMESTAMPTZ '2026-03-09 06:00:00+00' END) AS valid_to, lc, lt, sl, tl, tp, ts
FROM versions
"""

READING_LINE_VERSION_SQL = f"""
WITH history AS (
  SELECT *, {FULL_SIGN_SQL} AS sign, coalesce(sl = 1, false) AS outbound FROM ({LINE_HISTORY_SQL}) h),
readings AS (
  SELECT *, {PARSED_TIME_SQL} AS t, row_number() OVER () AS id FROM position_readings)
SELECT r.codigo_linha, r.sentido, r.latitude, r.longitude, r.t AS hr_atualizacao, h.cl, h.valid_from, h.lc, h.tl, h.tp, h.ts
FROM readings r LEFT JOIN history h
  ON r.codigo_linha = h.sign AND coalesce(r.sentido = 1, false) = h.outbound
 AND r.t >= h.valid_from AND (h.valid_to IS NULL OR r.t < h.valid_to)
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY h.valid_from DESC, h.cl) = 1
"""
