"""Declared schemas of every stored and captured dataset.

Schemas are always declared, never inferred: an empty or partly NULL poll
would otherwise produce columns of the wrong type and an unreadable table.
Field names are those of the transit service and its loaders.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
}


def _schema(columns: str) -> T.StructType:
    """A flat schema from ``"name TYPE, name TYPE"`` text (works without a session)."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# One captured search term, tied to a city zone.
ZONE_TERMS = _schema("term_id BIGINT, zona STRING, termo STRING")

# The line catalogue: one row per line and direction.
LINE_FIELDS_DDL = "cl BIGINT, lc BOOLEAN, lt STRING, sl BIGINT, tl BIGINT, tp STRING, ts STRING"
LINE_CATALOG = _schema(LINE_FIELDS_DDL)

# One element of a line-search reply body.
LINE_RECORD = LINE_CATALOG
LINE_BODY = T.ArrayType(LINE_RECORD)

# Stored line search hits (bronze lines).
LINE_SEARCH_HITS = _schema(f"zona STRING, termo STRING, fetched_at TIMESTAMP, {LINE_FIELDS_DDL}")

# Bronze lines as the zone loader stores them, partitioned by zona.
BRONZE_LINES = _schema(f"zona STRING, {LINE_FIELDS_DDL}")

# Captured replies.
LINE_RESPONSES = _schema(
    "response_id BIGINT, fetched_at TIMESTAMP, zona STRING, termo STRING, status INT, body STRING")
POSITION_RESPONSES = _schema(
    "response_id BIGINT, ingested_at TIMESTAMP, status INT, body STRING")

# The body of a position reply, in the shape the jobs use.
VEHICLE = _schema("py DOUBLE, px DOUBLE, ta STRING, a BOOLEAN")
SNAPSHOT_LINE = T.StructType([
    T.StructField("c", T.StringType()),
    T.StructField("sl", T.LongType()),
    T.StructField("vs", T.ArrayType(VEHICLE)),
])
SNAPSHOT_BODY = T.StructType([
    T.StructField("hr", T.StringType()),
    T.StructField("l", T.ArrayType(SNAPSHOT_LINE)),
])

# Bronze positions: one row per vehicle per poll, partitioned by ingestion date.
BRONZE_POSITION_FIELDS_DDL = (
    "codigo_linha STRING, sentido BIGINT, latitude DOUBLE, longitude DOUBLE, "
    "hr_referencia STRING, hr_atualizacao STRING, acessivel BOOLEAN")
BRONZE_POSITION_FIELDS = _schema(BRONZE_POSITION_FIELDS_DDL)
BRONZE_POSITIONS = _schema(f"{BRONZE_POSITION_FIELDS_DDL}, ano INT, mes INT, dia INT")
POSITION_READINGS = _schema(
    f"{BRONZE_POSITION_FIELDS_DDL}, ano INT, mes INT, dia INT, ingested_at TIMESTAMP")
DATE_PARTITIONS = ["ano", "mes", "dia"]

# Bronze positions of the loader that also keeps the vehicle's id.
VEHICLE_READINGS = _schema(
    f"prefixo BIGINT, {BRONZE_POSITION_FIELDS_DDL}, ano INT, mes INT, dia INT, ingested_at TIMESTAMP")

# Silver tables.
SILVER_POSITIONS = _schema(
    "codigo_linha STRING, sentido STRING, latitude DOUBLE, longitude DOUBLE, "
    "hr_atualizacao TIMESTAMP, dia_semana STRING, hora INT, minuto INT, "
    "periodo_do_dia STRING, acessivel STRING, ano INT, mes INT, dia INT")
SILVER_LINES = _schema(
    "NumeroLetreiro STRING, LetreiroCompleto STRING, DescricaoCompleto STRING, "
    "Sentido STRING, TipoLinhaDescricao STRING, LinhaCircular STRING")

# Gold: latest position per line description and direction.
GOLD_JOINED = _schema(
    "codigo_linha STRING, LetreiroCompleto STRING, DescricaoCompleto STRING, Sentido STRING, "
    "TipoLinhaDescricao STRING, LinhaCircular STRING, latitude DOUBLE, longitude DOUBLE, "
    "acessivel STRING, periodo_do_dia STRING, dia_semana STRING, hr_atualizacao TIMESTAMP")
GOLD_LATEST_POSITION = _schema(
    "codigo_linha STRING, LetreiroCompleto STRING, DescricaoCompleto STRING, Sentido STRING, "
    "TipoLinhaDescricao STRING, LinhaCircular STRING, latitude DOUBLE, longitude DOUBLE, "
    "acessivel STRING, periodo_do_dia STRING, dia_semana STRING, hr_atualizacao TIMESTAMP, "
    "data_ingestao TIMESTAMP")
GOLD_KEY = ["DescricaoCompleto", "Sentido"]

# The dashboard's pre-aggregated line view.
DASHBOARD_VIEW = _schema(
    "nome_zona STRING, descricao_origem STRING, descricao_destino STRING, tipo_sentido STRING, "
    "total_linhas BIGINT, total_ocorrencias BIGINT, total_sentido BIGINT, "
    "total_por_tipo BIGINT, perc_circulares DOUBLE")

# Stored tables by name, for readers of a folder of tables.
TABLES = {
    "zone_terms": ZONE_TERMS,
    "line_catalog": LINE_CATALOG,
    "line_search_hits": LINE_SEARCH_HITS,
    "line_responses": LINE_RESPONSES,
    "position_responses": POSITION_RESPONSES,
    "position_readings": POSITION_READINGS,
    "vehicle_readings": VEHICLE_READINGS,
    "latest_position_store": GOLD_LATEST_POSITION,
}
