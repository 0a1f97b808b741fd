"""Rendering of records as landed rows and published messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.defaults import PAIR_ARROW


def join_cells(cells: Column, sep: str) -> Column:
    """Join cells with ``sep`` as they are: no quoting, no escaping."""
    return F.array_join(cells, sep, "")


def format_pairs(keys: Column, values: Column, sep: str, arrow: str = PAIR_ARROW) -> Column:
    """Render ``key -> value`` pairs in the order of ``keys``, joined by ``sep``."""
    pairs = F.zip_with(keys, values, lambda k, v: F.concat(k, F.lit(arrow), F.coalesce(v, F.lit(""))))
    return F.array_join(pairs, sep)


def format_map_sorted(fields: Column, sep: str, arrow: str = PAIR_ARROW) -> Column:
    """Render every entry of a map as ``key -> value``, keys in character-code order.

    Map keys are unique, so sorting the entries sorts them by key.
    """
    entries = F.sort_array(F.map_entries(fields))
    pairs = F.transform(entries, lambda e: F.concat(e["key"], F.lit(arrow), F.coalesce(e["value"], F.lit(""))))
    return F.array_join(pairs, sep)


def csv_cell(cell: Column) -> Column:
    """Quote a cell by CSV rules when it holds a comma, quote, CR or LF."""
    needs = cell.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(cell)


def csv_line(cells: Column) -> Column:
    """Join cells into one CSV line that splits back into exactly these cells."""
    return F.array_join(F.transform(cells, csv_cell), ",", "")
