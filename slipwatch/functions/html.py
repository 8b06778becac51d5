"""HTML table rendering as column expressions.

Every cell is escaped (``&``, ``<``, ``>``), so text reads back exactly as
stored; a null is an empty cell.  Timestamps are written in Spark's canonical
text form (``yyyy-MM-dd HH:mm:ss`` plus any fraction), which casts back to the
same value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_html(col: Column) -> Column:
    """Escape the three characters that change the meaning of HTML text; ``&`` first."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def cell_text(col: Column) -> Column:
    return F.coalesce(escape_html(col.cast("string")), F.lit(""))


def header_html(labels: Sequence[str], index: bool = True) -> str:
    """The table opening and a centered header row; an empty first cell heads the row numbers."""
    cells = (["<th></th>"] if index else []) + [f"<th>{_escape(x)}</th>" for x in labels]
    return (
        '<table border="1" class="dataframe">\n  <thead>\n    <tr style="text-align: center;">\n      '
        + "\n      ".join(cells)
        + "\n    </tr>\n  </thead>\n  <tbody>\n"
    )


FOOTER_HTML = "  </tbody>\n</table>"


def _escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def row_html(index: Column | None, cells: Sequence[Column]) -> Column:
    """One ``<tr>``: the row number as a header cell, then one ``<td>`` per value."""
    parts = [F.lit("    <tr>\n")]
    if index is not None:
        parts += [F.lit("      <th>"), index.cast("string"), F.lit("</th>\n")]
    for c in cells:
        parts += [F.lit("      <td>"), cell_text(c), F.lit("</td>\n")]
    parts.append(F.lit("    </tr>\n"))
    return F.concat(*parts)


def table_html(rows: Column, labels: Mapping[str, str] | Sequence[str], index: bool = True) -> Column:
    """Wrap already rendered, ordered ``<tr>`` strings (an array column) into one table."""
    names = list(labels.values()) if isinstance(labels, Mapping) else list(labels)
    return F.concat(F.lit(header_html(names, index)), F.array_join(rows, ""), F.lit(FOOTER_HTML))
