"""Labels: yes/no flags, directions, line types, signs and text labels.

Joins of text use ``concat_ws``, which skips NULL parts: a line without a
type code keeps its bare number as its sign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions._cols import as_col

YES, NO = "Sim", "Nao"
OUTBOUND, RETURN = "Ida", "Volta"

# Line type codes of the transit service and their names.
LINE_TYPE_NAMES = {
    10: "Radial",
    11: "Noturna",
    21: "Interbairros",
    22: "Perimetral",
    23: "Circular",
    24: "Especial",
    25: "Troncal",
    31: "Semi-Expressa",
    41: "Expressa",
    42: "Corredor",
}
UNKNOWN_LINE_TYPE = "Desconhecido"


def yes_no(flag: Column | str) -> Column:
    """``Sim`` for true; ``Nao`` for false and NULL."""
    return F.when(as_col(flag) == F.lit(True), F.lit(YES)).otherwise(F.lit(NO))


def direction_name(code: Column | str) -> Column:
    """``Ida`` for direction 1; ``Volta`` for anything else, NULL included."""
    return F.when(as_col(code) == 1, F.lit(OUTBOUND)).otherwise(F.lit(RETURN))


def line_type_name(code: Column | str) -> Column:
    """Name of a line type code; ``Desconhecido`` for unknown codes and NULL."""
    pairs = []
    for k, v in LINE_TYPE_NAMES.items():
        pairs += [F.lit(k).cast("bigint"), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), as_col(code).cast("bigint")),
                      F.lit(UNKNOWN_LINE_TYPE))


def full_sign(number: Column | str, type_code: Column | str) -> Column:
    """``<lt>-<tl>``, skipping a NULL part (so a bare number when the type is NULL)."""
    return F.concat_ws("-", as_col(number), as_col(type_code).cast("string"))


def headsign(sign: Column | str, direction_code: Column | str,
             main_terminal: Column | str, secondary_terminal: Column | str) -> Column:
    """``<sign> - <terminal>``: the main terminal outbound, the secondary otherwise."""
    terminal = F.when(as_col(direction_code) == 1, as_col(main_terminal)) \
        .otherwise(as_col(secondary_terminal))
    return F.concat_ws(" ", as_col(sign), F.lit("-"), terminal)


def route_label(origin: Column | str, destination: Column | str) -> Column:
    """``<origin> -> <destination>``, skipping a NULL side."""
    return F.concat_ws(" -> ", as_col(origin), as_col(destination))


def double_text(x: Column | str) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form.

    Spark prints ``-23.5`` and ``0.0`` as such but switches to exponent
    form outside [1e-3, 1e7); there the point is moved within the digits.
    Below 1e-322 and above 1e16 some Java versions give more digits than needed.
    """
    s = as_col(x).cast("string")
    power = F.substring_index(s, "E", -1).try_cast("int")
    digits = F.regexp_replace(F.substring_index(s, "E", 1), r"[-.]|\.?0+$", "")
    zeros = lambda count: F.repeat(F.lit("0"), count)
    whole = F.concat(F.substr(digits, F.lit(1), power + 1), zeros(power + 1 - F.length(digits)))
    part = F.substr(digits, power + 2)
    expanded = F.when(power < 0, F.concat(F.lit("0."), zeros(-power - 1), digits)) \
        .otherwise(F.concat(whole, F.lit("."), F.when(part == "", "0").otherwise(part)))
    return F.when(s.contains("E"), F.concat(F.when(s.startswith("-"), "-").otherwise(""), expanded)).otherwise(s)


def coordinate_label(latitude: Column | str, longitude: Column | str) -> Column:
    """``<lat>, <lon>``; a NULL number is skipped, both NULL give empty text."""
    return F.concat_ws(", ", double_text(latitude), double_text(longitude))
