"""HTML digests of a run's alerts and the messages that carry them.

A digest page holds at most ``page_size`` alerts, so the rows gathered into one
HTML string are bounded by the page size, never by the size of the report.
Pages are assigned from row numbers before any grouping.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwatch import schema as S
from slipwatch.functions.html import row_html, table_html
from slipwatch.functions.messages import has_address, parse_recipients, subject_line, to_header
from slipwatch.operators.numbering import number_rows

DIGEST_COLUMNS = ["run_date", "audience", "page", "n_rows", "first_row_no", "last_row_no", "html"]


def _pages(alerts: DataFrame, position: str, page_size: int) -> DataFrame:
    page = (F.floor((F.col(position) - 1) / F.lit(int(page_size))) + 1).cast("int")
    tr = row_html(F.col("row_no"), [F.col(c) for c in S.REPORT_COLUMNS])
    return alerts.withColumn("page", page).withColumn("_tr", tr)


def _render(paged: DataFrame, labels=S.REPORT_LABELS) -> DataFrame:
    grouped = paged.groupBy("run_date", "audience", "page").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        F.array_sort(F.collect_list(F.struct("row_no", "_tr"))).alias("_rows"),
    )
    return grouped.withColumn("html", table_html(F.transform("_rows", lambda r: r["_tr"]), labels)).select(
        *DIGEST_COLUMNS
    )


def render_digest(alerts: DataFrame, run_date: date | None = None, page_size: int = S.DEFAULT_PAGE_SIZE,
                  audience: str = S.ALL_AUDIENCE, labels=S.REPORT_LABELS) -> DataFrame:
    """Pages of one HTML table each: page = (row_no - 1) div page_size + 1.

    ``alerts`` is the numbered report, with a ``run_date`` column or the
    ``run_date`` argument.
    """
    if "run_date" not in alerts.columns:
        alerts = alerts.withColumn("run_date", F.lit(run_date))
    paged = _pages(alerts.withColumn("audience", F.lit(audience)), "row_no", page_size)
    return _render(paged, labels)


def rep_digests(alerts: DataFrame, run_date: date | None = None, page_size: int = S.DEFAULT_PAGE_SIZE,
                labels=S.REPORT_LABELS) -> DataFrame:
    """Per-salesperson digests: the audience is the rep id as stored, ``all`` for a null rep.

    Alerts keep the report's row numbers; the k-th alert of an audience lands
    on page (k - 1) div page_size + 1.  ``k`` is numbered per audience without
    a one-task window (see ``number_rows``).
    """
    if "run_date" not in alerts.columns:
        alerts = alerts.withColumn("run_date", F.lit(run_date))
    tagged = alerts.withColumn("audience", F.coalesce(F.col(S.SALES_REP), F.lit(S.ALL_AUDIENCE)))
    ranked = number_rows(tagged, [F.col("row_no")], group=["run_date", "audience"], name="_k")
    return _render(_pages(ranked, "_k", page_size), labels)


def notification_gate(digests: DataFrame, audiences: DataFrame) -> DataFrame:
    """The audiences that get a message: those with at least one digest page (no alert, no message).

    A semi join, so nothing is counted on the driver.  ``compose_messages``
    applies the same gate through its inner join with the digests.
    """
    return audiences.join(digests.select("audience"), "audience", "left_semi")


def compose_messages(digests: DataFrame, recipients: DataFrame, title: str = S.MESSAGE_TITLE,
                     intro: str = S.MESSAGE_INTRO) -> DataFrame:
    """One message per page whose audience has a recipients row with a non-null list.

    The recipients table has one row per audience (a fixed, small dimension),
    so it is broadcast.
    """
    usable = recipients.where(F.col("recipients").isNotNull()).select(
        "audience", "sender", parse_recipients(F.col("recipients")).alias("recipients")
    )
    # Counted apart from the pages, so that no HTML is shuffled.
    totals = digests.groupBy("run_date", "audience").agg(F.sum("n_rows").cast("long").alias("n_alerts"))
    with_total = digests.join(totals, ["run_date", "audience"])
    joined = with_total.join(F.broadcast(usable), "audience")
    return joined.select(
        F.col("run_date").cast("date").alias("run_date"),
        "audience",
        F.col("page").cast("int").alias("page"),
        "sender",
        to_header(F.col("recipients")).alias("to_header"),
        "recipients",
        subject_line(F.col("run_date"), title).alias("subject"),
        F.lit(intro).alias("body_text"),
        F.col("html").alias("body_html"),
        "n_alerts",
    )


def unreachable_audiences(digests: DataFrame, recipients: DataFrame) -> DataFrame:
    """Audiences with alerts whose digest cannot be addressed: no recipients row, or no usable address."""
    counts = digests.groupBy("run_date", "audience").agg(F.sum("n_rows").cast("long").alias("n_alerts"))
    r = F.broadcast(recipients.select("audience", F.lit(True).alias("_has_row"), "recipients"))
    joined = counts.join(r, "audience", "left")
    addressable = F.col("recipients").isNotNull() & has_address(parse_recipients(F.col("recipients")))
    reason = (
        F.when(F.col("_has_row").isNull(), F.lit("no_row"))
        .when(~addressable, F.lit("no_address"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "run_date", "audience", "n_alerts", "reason"
    )
