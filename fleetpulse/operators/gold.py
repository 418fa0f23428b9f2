"""Gold: readings joined to line descriptions, and the latest row per key.

"Latest" is a total order, so the result never depends on input order:
newest reading time first with a missing time last, then the largest
latitude, longitude and the remaining columns, each descending with NULLs
last. Spark orders NULL below every value, so ``max(struct(...))`` over
the ordering columns picks exactly that row.

Readings first lose all rows but those at their key's latest time, which a
hash aggregate over three columns finds; only these few are sorted. Both
steps reduce each task's rows before the shuffle: a line that holds a large
share of all readings costs a few rows per task, not one hot task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse import schemas
from fleetpulse.functions import load_stamp
from fleetpulse.operators.joins import broadcast_if_small
from fleetpulse.session import work_table

READING_COLUMNS = ["codigo_linha", "latitude", "longitude", "acessivel",
                   "periodo_do_dia", "dia_semana", "hr_atualizacao"]
LINE_COLUMNS = ["LetreiroCompleto", "DescricaoCompleto", "Sentido",
                "TipoLinhaDescricao", "LinhaCircular"]

# Order of the gold row kept per (DescricaoCompleto, Sentido), most significant first.
GOLD_ORDER = ["hr_atualizacao", "latitude", "longitude", "acessivel", "codigo_linha",
              "LetreiroCompleto", "TipoLinhaDescricao", "LinhaCircular",
              "periodo_do_dia", "dia_semana"]


def latest_by(df: DataFrame, keys: list[str], order: list[str],
              columns: list[str] | None = None) -> DataFrame:
    """One whole row per ``keys``: the greatest by ``order``, each column descending, NULLs last.

    ``columns`` fixes the output columns (default: keys then the rest of
    ``df``). Rows equal in every ordering column must be equal in the
    output columns too, or the ordering must list them all.
    """
    columns = columns or df.columns
    rest = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in columns])


def rows_at_latest_time(df: DataFrame, keys: list[str], time: str) -> DataFrame:
    """The rows of each key at its latest time, or all of them where it has none. NULL keys count."""
    newest = work_table(df.groupBy(*keys).agg(F.max(time).alias(time)), "latest-times")
    newest = broadcast_if_small(newest).alias("newest")
    same = [F.col(f"row.{c}").eqNullSafe(F.col(f"newest.{c}")) for c in (*keys, time)]
    return df.alias("row").join(newest, same, "left_semi")


def latest_per_key(silver: DataFrame, keys: tuple[str, ...] = ("codigo_linha", "sentido"),
                   time: str = "hr_atualizacao") -> DataFrame:
    """Latest silver reading per key (a NULL key is a key of its own), one whole row each.

    Ties on time go to the largest latitude, then longitude, then the other
    columns in table order.
    """
    cols = silver.columns
    order = [time, "latitude", "longitude"] + [c for c in cols
                                               if c not in keys and c not in (time, "latitude", "longitude")]
    return latest_by(rows_at_latest_time(silver, list(keys), time), list(keys), order, cols)


def _join_condition(p: str, l_: str) -> Column:
    return (F.col(f"{p}.codigo_linha") == F.col(f"{l_}.LetreiroCompleto")) & \
           (F.col(f"{p}.sentido") == F.col(f"{l_}.Sentido"))


def join_positions_lines(silver_positions: DataFrame, silver_lines: DataFrame) -> DataFrame:
    """Attach line descriptions to each decoded reading, by full sign and direction.

    Inner join: unmatched readings drop; a line repeated in the hits
    repeats the reading once per copy. The line side is a dimension and is
    broadcast after a size check.
    """
    pos = silver_positions.select("sentido", *READING_COLUMNS).alias("p")
    lines = broadcast_if_small(silver_lines.select(*LINE_COLUMNS)).alias("l")
    joined = pos.join(lines, _join_condition("p", "l"), "inner")
    return joined.select(*[F.col(f"l.{c}") if c in LINE_COLUMNS else F.col(f"p.{c}")
                           for c in schemas.GOLD_JOINED.fieldNames()])


def gold_latest_position(silver_positions: DataFrame, silver_lines: DataFrame,
                         loaded_at: dt.datetime | str | None = None) -> DataFrame:
    """Latest position of every line description and direction, stamped with the load time.

    Equal to ranking the full join of readings and lines, but cheaper: the
    readings are first reduced to their best row per (sign, direction), the
    only reading columns that decide the join. Every line matching a
    reading key sees the same best reading, and the line columns come after
    the reading columns in the order, so the result is the same. The join
    then handles a few rows per line instead of every reading.
    """
    reading_order = ["hr_atualizacao", "latitude", "longitude", "acessivel",
                     "periodo_do_dia", "dia_semana"]
    readings = silver_positions.filter(F.col("codigo_linha").isNotNull()) \
        .select("codigo_linha", "sentido", *reading_order)
    key = ["codigo_linha", "sentido"]
    best_readings = latest_by(rows_at_latest_time(readings, key, "hr_atualizacao"), key, reading_order)
    joined = join_positions_lines(best_readings, silver_lines)
    cols = schemas.GOLD_JOINED.fieldNames()
    latest = latest_by(joined, schemas.GOLD_KEY, GOLD_ORDER, cols)
    return latest.withColumn("data_ingestao", load_stamp(loaded_at))


def gold_order_key(prefix: str = "") -> Column:
    """The gold ranking as one comparable struct, for merges that keep the newer row."""
    return F.struct(*[F.col(f"{prefix}{c}") for c in GOLD_ORDER])
