"""How likely each open order line is to be alerted within the coming days.

Two things decide most alerts: how far the expected off-machine date lies from the promise, and how long the order has been
open.  For each value of either, the share of lines that were alerted soon after is counted over the history, and both
shares are combined as independent evidence.  Only outcomes known by the scored day are counted.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipwatch import schema as S
from slipwatch.plans.line_ids import LINE_ID, IdentifiedHistory, alerted_lines
from slipwatch.plans.snapshots import ExportHistory
from slipwatch.session import cache

#: Days in which an alert counts.
HORIZON = 7
#: Values further out are counted together, so the tables of shares stay small.
FARTHEST = 60
#: A share weighs as if so many lines with the average outcome had been seen as well.
PRIOR_LINES = 20


def forecast_day(hist: ExportHistory, horizon: int = HORIZON) -> date | None:
    """The latest complete day whose whole horizon has passed."""
    days = [r["snapshot_date"] for r in hist.day_rows if r["complete"]]
    return max((d for d in days if d + timedelta(days=horizon) <= days[-1]), default=None)


def _days_apart(end: Column | str, start: Column | str) -> Column:
    return F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), F.datediff(end, start)))


def alert_forecast(hist: IdentifiedHistory, day: date, horizon: int = HORIZON, lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """Each line of ``day``'s snapshot with a ``score`` from 0 to 1, higher when an alert is likelier.

    ``hist`` comes from ``line_ids.identified_history``.  ``alerted`` tells whether an alert followed within ``horizon`` days,
    as far as the history goes; it does not enter any score of that day.
    """
    # Kept, because both the past days and the scored one are joined with them.
    alerts = cache(alerted_lines(hist, lead_days).select("run_date", LINE_ID))
    # For each alert, the days from which it was within the horizon.
    ahead = F.explode(F.sequence(F.date_sub("run_date", horizon), F.date_sub("run_date", 1)))
    soon = alerts.select(LINE_ID, ahead.alias("snapshot_date")).distinct().withColumn("alerted", F.lit(True))

    days = [r["snapshot_date"] for r in hist.day_rows if r["complete"] and (r["snapshot_date"] + timedelta(days=horizon) <= day or r["snapshot_date"] == day)]
    lines = hist.rows(days, [*S.VALUE_COLUMNS, LINE_ID]).where(F.col(LINE_ID).isNotNull()).groupBy("snapshot_date", LINE_ID).agg(
        F.max_by(F.struct(*S.VALUE_COLUMNS), "row_pos").alias("row")).select("snapshot_date", LINE_ID, "row.*")
    lines = lines.join(soon, ["snapshot_date", LINE_ID], "left").select(
        "snapshot_date", LINE_ID, S.ORDER_NO, S.ITEM_NO, S.SALES_REP, F.coalesce("alerted", F.lit(False)).alias("alerted"),
        _days_apart(S.OFFLINE, S.PROMISED).alias("gap"), _days_apart("snapshot_date", S.ORDER_DATE).alias("age"))

    past, scored = lines.where(F.col("snapshot_date") < F.lit(day)), lines.where(F.col("snapshot_date") == F.lit(day))
    counts = past.groupBy("gap", "age").agg(F.count("*").alias("n"), F.count_if("alerted").alias("hits")).collect()
    total, hits = sum(r["n"] for r in counts), sum(r["hits"] for r in counts)
    average = (hits + 1) / (total + 2)

    def evidence(name: str) -> Column:
        """Log odds of an alert at each value of a column."""
        seen: dict = {}
        for r in counts:
            n, k = seen.get(r[name], (0, 0))
            seen[r[name]] = n + r["n"], k + r["hits"]
        shares = {value: (k + PRIOR_LINES * average) / (n + PRIOR_LINES) for value, (n, k) in seen.items()}
        known = [F.lit(x) for value, share in shares.items() if value is not None for x in (value, share)]
        share = F.coalesce(F.create_map(*known)[F.col(name)], F.lit(average)) if known else F.lit(average)
        share = F.when(F.col(name).isNull(), F.lit(shares.get(None, average))).otherwise(share)
        return F.log(share / (1 - share))

    odds = F.exp(evidence("gap") + evidence("age") - F.log(F.lit(average / (1 - average))))
    return scored.select(LINE_ID, S.ORDER_NO, S.ITEM_NO, S.SALES_REP, (odds / (1 + odds)).alias("score"), "alerted")
