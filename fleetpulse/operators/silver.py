"""Silver decoding of bronze positions and bronze lines.

Both decoders are single projections: no row is removed or added, so they
run inside one code-generated stage and work the same on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import (
    day_period,
    direction_name,
    full_sign,
    headsign,
    line_type_name,
    parse_update_time,
    utc_hour,
    utc_minute,
    weekday_name,
    yes_no,
)

# The descriptive names of the seven terse line-search fields.
LINE_FIELD_NAMES = {
    "cl": "CodigoLinha",
    "lc": "LinhaCircular",
    "lt": "NumeroLetreiro",
    "sl": "Sentido",
    "tl": "TipoLinha",
    "tp": "DescricaoPrincipal",
    "ts": "DescricaoSecundario",
}


def silver_positions(bronze: DataFrame, tz: str = "UTC") -> DataFrame:
    """Decode bronze readings into the 13 silver columns.

    The reading time becomes a UTC instant (NULL when malformed), with its
    weekday, hour, minute and period of the day; direction and the
    accessibility flag become labels. ``hr_referencia`` is dropped.
    The calendar fields are UTC clock values by default; ``tz`` (such as
    ``"America/Sao_Paulo"``) gives them in that zone's local time instead,
    while ``hr_atualizacao`` stays the same instant.
    """
    t = parse_update_time("hr_atualizacao")
    local = t if tz == "UTC" else F.from_utc_timestamp(t, tz)
    hour = utc_hour(local)
    return bronze.select(
        "codigo_linha",
        direction_name("sentido").alias("sentido"),
        "latitude",
        "longitude",
        t.alias("hr_atualizacao"),
        weekday_name(local).alias("dia_semana"),
        hour.alias("hora"),
        utc_minute(local).alias("minuto"),
        day_period(hour).alias("periodo_do_dia"),
        yes_no("acessivel").alias("acessivel"),
        F.col("ano").cast("int"),
        F.col("mes").cast("int"),
        F.col("dia").cast("int"),
    )


def silver_lines(bronze_lines: DataFrame) -> DataFrame:
    """Decode line search hits into the 6 silver columns: sign, headsign and labels."""
    sign = full_sign("lt", "tl")
    return bronze_lines.select(
        F.col("lt").alias("NumeroLetreiro"),
        sign.alias("LetreiroCompleto"),
        headsign(sign, "sl", "tp", "ts").alias("DescricaoCompleto"),
        direction_name("sl").alias("Sentido"),
        line_type_name("tl").alias("TipoLinhaDescricao"),
        yes_no("lc").alias("LinhaCircular"),
    )


def rename_line_fields(lines: DataFrame) -> DataFrame:
    """Give the terse line-search fields their descriptive names; other columns stay."""
    return lines.withColumnsRenamed({k: v for k, v in LINE_FIELD_NAMES.items() if k in lines.columns})
