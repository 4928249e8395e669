"""Reading one named value out of an item's cell list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.json_text import is_json_object_sql
from dealflow.functions.sqltext import ident, quote


# A flat object that begins with its date, as boards write it.  It needs no JSON parser, which is slow.
_PLAIN_DATE = r'^\{"date":"([^"\\\x00-\x1F]*)"(,"[^"\\\x00-\x1F]*":("[^"\\\x00-\x1F]*"|null|true|false))*\}$'


def cell_ids(cells: str) -> Column:
    """The ids of a cell list, in order; compute once and share between lookups."""
    return F.expr(f"transform({ident(cells)}, x -> x.id)")


def cell_values(cells: str) -> Column:
    """The value of every cell of a list, in order; compute once and share between lookups.

    A cell whose type contains 'date' and whose value is a JSON object with a
    'date' key gives that key's value (null for JSON null).  Any other cell,
    including one with broken JSON, gives its display text, with '' as null.
    """
    plain = f"c.value RLIKE {quote(_PLAIN_DATE)} THEN regexp_extract(c.value, {quote(_PLAIN_DATE)}, 1)"
    parsed = f"array_contains(json_object_keys(c.value), 'date') AND {is_json_object_sql('c.value')} THEN get_json_object(c.value, '$.date')"
    text = "nullif(c.text, '')"
    return F.expr(f"transform({ident(cells)}, c -> CASE WHEN NOT coalesce(instr(c.type, 'date') > 0, false) THEN {text} WHEN {plain} WHEN {parsed} ELSE {text} END)")


def cell_value(values: str, ids: str, cell_id: str) -> Column:
    """Value of the first cell whose id equals ``cell_id`` exactly; a missing cell gives null."""
    return F.expr(f"get({ident(values)}, array_position({ident(ids)}, {quote(cell_id)}) - 1)")
