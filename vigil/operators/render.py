"""HTML message bodies, built with Spark expressions.

Each group's rows become one HTML table: every row is rendered to a string on
the executors, then the group's rows are gathered in position order with
``collect_list`` + ``array_sort`` and joined.  Cells are escaped; a null is an
empty cell and doubles show two decimals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.columns import html_escape


@dataclass(frozen=True)
class Links:
    """Fixed text placed in every message."""

    dashboard_url: str = "https://dq-dashboard.example.org/"
    contact: str = "For questions about these checks, contact the data quality team."


def cell_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        text = F.when(col.isNotNull(), F.format_string("%.2f", col))
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    return F.coalesce(html_escape(text), F.lit(""))


def _tag(tag: str, inner: Column) -> Column:
    return F.concat(F.lit(f"<{tag}>"), inner, F.lit(f"</{tag}>"))


def header_row(labels: list[str]) -> str:
    from html import escape

    return "<tr>" + "".join(f"<th>{escape(label)}</th>" for label in labels) + "</tr>"


def html_row(df: DataFrame, columns: list[tuple[str, str]]) -> Column:
    """A row of ``df`` as a table row of the named columns."""
    return _tag("tr", F.concat(*[_tag("td", cell_text(F.col(name), df.schema[name].dataType)) for _, name in columns]))


def html_rows(df: DataFrame, group_cols: list[str], columns: list[tuple[str, str]], position: str) -> DataFrame:
    """One row per group with ``row_count`` and ``rows_html`` (ordered data rows).

    ``columns`` lists (label, column name) pairs; ``position`` is a column that
    orders the rows inside their group.
    """
    rendered = df.select(*group_cols, F.col(position).alias("_pos"), html_row(df, columns).alias("_row"))
    ordered = F.array_sort(F.collect_list(F.struct("_pos", "_row")))
    return rendered.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_join(F.transform(ordered, lambda x: x["_row"]), "").alias("rows_html"),
    )


def body(paragraphs: list[Column], labels: list[str], rows_html: Column, links: Links, after: list[Column] | None = None) -> Column:
    """A complete, well-formed HTML document around a table of rows."""
    url = html_escape(F.lit(links.dashboard_url))
    parts = [F.lit("<html><body>")]
    parts += [_tag("p", p) for p in paragraphs]
    parts += [F.concat(F.lit('<p>Dashboard: <a href="'), url, F.lit('">'), url, F.lit("</a></p>"))]
    parts += [F.lit('<table border="1">' + header_row(labels)), rows_html, F.lit("</table>")]
    parts += [_tag("p", p) for p in (after or [])]
    parts += [_tag("p", html_escape(F.lit(links.contact))), F.lit("</body></html>")]
    return F.concat(*parts)
