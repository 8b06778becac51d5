"""Reference SQL (DuckDB dialect) stating what the jobs return, for testing them.

Each constant is one self-contained query over the landed tables registered as
views under their names (``order_snapshots``, ``export_files``,
``recipients``).  The SQL follows the definitions literally, with plain window
functions (a row number per day, first and last row per key by window), so it
checks the distributed plans against an independent formulation.  Jobs whose
output is HTML, approximate, or decoded from binary workbooks have no entry;
their tests use round trips and brute-force checks instead.
"""

from __future__ import annotations

# Shared definitions: chosen copies, completeness, baselines, numbered snapshot
# rows, the stacked comparison of every run, its pairs and its alerts.
SNAPSHOT_CTES = """
WITH
loaded AS (
  SELECT snapshot_date, source_file, file_id, declared_rows,
         row_number() OVER (PARTITION BY snapshot_date, source_file
                            ORDER BY received_at DESC, file_id DESC) AS rk
  FROM export_files WHERE status = 'loaded'),
manifest AS (
  SELECT snapshot_date, source_file, count(*) AS copies,
         count(*) FILTER (WHERE status = 'failed') AS failed_copies
  FROM export_files GROUP BY snapshot_date, source_file),
present AS (SELECT file_id, count(*) AS n FROM order_snapshots GROUP BY file_id),
file_tbl AS (
  SELECT m.snapshot_date, m.source_file, m.copies, m.failed_copies,
         l.file_id AS chosen_file_id,
         l.declared_rows,
         CAST(CASE WHEN l.file_id IS NULL THEN 0 ELSE coalesce(p.n, 0) END AS BIGINT) AS rows_present,
         (l.file_id IS NOT NULL AND (l.declared_rows IS NULL OR l.declared_rows = coalesce(p.n, 0))) AS file_complete
  FROM manifest m
  LEFT JOIN loaded l ON l.snapshot_date = m.snapshot_date AND l.source_file = m.source_file AND l.rk = 1
  LEFT JOIN present p ON p.file_id = l.file_id),
day_tbl AS (
  SELECT snapshot_date, bool_and(file_complete) AS complete FROM file_tbl GROUP BY snapshot_date),
baselines AS (
  SELECT d.snapshot_date, d.complete,
         CASE WHEN d.complete THEN (SELECT max(e.snapshot_date) FROM day_tbl e
                                    WHERE e.complete AND e.snapshot_date < d.snapshot_date) END AS baseline_date
  FROM day_tbl d),
snap AS (
  SELECT f.snapshot_date, o.file_id, f.source_file, o.sheet_row, d.complete,
         row_number() OVER (PARTITION BY f.snapshot_date ORDER BY f.source_file, o.sheet_row) AS row_pos,
         o.order_no, o.item_no, o.promised_date, o.scheduled_date, o.order_date, o.sales_rep, o.offline_date
  FROM file_tbl f
  JOIN order_snapshots o ON o.file_id = f.chosen_file_id AND o.snapshot_date = f.snapshot_date
  JOIN day_tbl d ON d.snapshot_date = f.snapshot_date),
day_rows AS (SELECT snapshot_date, count(*) AS n FROM snap GROUP BY snapshot_date),
runs AS (
  SELECT b.snapshot_date AS run_date, b.baseline_date, coalesce(r.n, 0) AS baseline_rows
  FROM baselines b LEFT JOIN day_rows r ON r.snapshot_date = b.baseline_date
  WHERE b.baseline_date IS NOT NULL),
stack AS (
  SELECT r.run_date, 0 AS side, s.row_pos AS stack_pos, s.row_pos, s.order_no, s.item_no, s.promised_date,
         s.scheduled_date, s.order_date, s.sales_rep, s.offline_date
  FROM runs r JOIN snap s ON s.snapshot_date = r.baseline_date
  UNION ALL
  SELECT r.run_date, 1 AS side, r.baseline_rows + s.row_pos AS stack_pos, s.row_pos, s.order_no, s.item_no,
         s.promised_date, s.scheduled_date, s.order_date, s.sales_rep, s.offline_date
  FROM runs r JOIN snap s ON s.snapshot_date = r.run_date),
rest AS (
  SELECT *, order_no || '_' || CAST(item_no AS VARCHAR) AS pk FROM stack
  QUALIFY count(*) OVER (PARTITION BY run_date, order_no, item_no, promised_date, scheduled_date,
                                      order_date, sales_rep, offline_date) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, pk ORDER BY stack_pos) AS i,
         count(*) OVER (PARTITION BY run_date, pk) AS versions
  FROM rest),
olds AS (SELECT * FROM ranked WHERE i = 1 AND versions >= 2),
news AS (SELECT * FROM ranked WHERE i = versions AND versions >= 2),
versions AS (
  SELECT n.run_date, n.pk,
         o.order_no AS order_no_old, n.order_no AS order_no_new,
         o.item_no AS item_no_old, n.item_no AS item_no_new,
         o.promised_date AS promised_date_old, n.promised_date AS promised_date_new,
         o.order_date AS order_date_old, n.order_date AS order_date_new,
         o.sales_rep AS sales_rep_old, n.sales_rep AS sales_rep_new,
         o.scheduled_date AS scheduled_date_old, n.scheduled_date AS scheduled_date_new,
         o.offline_date AS offline_date_old, n.offline_date AS offline_date_new,
         n.stack_pos AS new_pos,
         (o.order_no IS NOT DISTINCT FROM n.order_no AND o.item_no IS NOT DISTINCT FROM n.item_no
          AND o.promised_date IS NOT DISTINCT FROM n.promised_date
          AND o.order_date IS NOT DISTINCT FROM n.order_date
          AND o.sales_rep IS NOT DISTINCT FROM n.sales_rep) AS pairs
  FROM news n JOIN olds o ON o.run_date = n.run_date AND o.pk IS NOT DISTINCT FROM n.pk),
changes AS (
  SELECT run_date, pk, order_no_new AS order_no, item_no_new AS item_no, promised_date_new AS promised_date,
         order_date_new AS order_date, sales_rep_new AS sales_rep, scheduled_date_old, scheduled_date_new,
         offline_date_old, offline_date_new, new_pos
  FROM versions WHERE pairs),
alerted AS (
  SELECT * FROM changes
  WHERE coalesce(scheduled_date_old <> scheduled_date_new, true)
    AND offline_date_new + INTERVAL 10 DAY > promised_date),
alerts AS (
  SELECT run_date,
         row_number() OVER (PARTITION BY run_date
                            ORDER BY sales_rep ASC NULLS LAST, order_no ASC NULLS LAST, new_pos) AS row_no,
         sales_rep, order_date, order_no, item_no, promised_date, scheduled_date_old, scheduled_date_new,
         offline_date_new
  FROM alerted),
the_run AS (SELECT max(run_date) AS run_date FROM runs),
the_day AS (SELECT max(snapshot_date) AS snapshot_date FROM day_tbl)
"""

BASELINE_DATES_SQL = SNAPSHOT_CTES + """
SELECT snapshot_date, complete, baseline_date FROM baselines
"""

SNAPSHOT_COMPLETENESS_SQL = SNAPSHOT_CTES + """
SELECT f.snapshot_date, f.source_file, f.copies, f.failed_copies, f.chosen_file_id, f.declared_rows,
       f.rows_present, f.file_complete, d.complete AS day_complete
FROM file_tbl f JOIN day_tbl d USING (snapshot_date)
"""

SNAPSHOT_OF_DAY_SQL = SNAPSHOT_CTES + """
SELECT snapshot_date, row_pos, complete, file_id, source_file, order_no, item_no, promised_date,
       scheduled_date, order_date, sales_rep, offline_date
FROM snap WHERE snapshot_date = (SELECT snapshot_date FROM the_day)
"""

DUPLICATE_LINE_KEYS_SQL = SNAPSHOT_CTES + """
, tuples AS (
  SELECT snapshot_date, order_no, item_no, count(*) AS n, min(row_pos) AS lo, max(row_pos) AS hi
  FROM snap
  GROUP BY snapshot_date, order_no, item_no, promised_date, scheduled_date, order_date, sales_rep, offline_date)
SELECT snapshot_date, order_no, item_no, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions,
       min(lo) AS first_row_pos, max(hi) AS last_row_pos
FROM tuples GROUP BY snapshot_date, order_no, item_no HAVING sum(n) >= 2
"""

LATE_DELIVERIES_SQL = """
SELECT f.file_id, f.snapshot_date, f.source_file, f.status, f.received_at,
       date_diff('microsecond', f.exported_at, f.received_at) / 3600000000.0 AS hours_late,
       (SELECT count(DISTINCT g.snapshot_date) FROM export_files g
        WHERE g.snapshot_date > f.snapshot_date AND g.received_at < f.received_at) AS later_days_before
FROM export_files f
WHERE date_diff('microsecond', f.exported_at, f.received_at) > 24 * 3600000000
"""

AT_RISK_LINES_SQL = SNAPSHOT_CTES + """
SELECT row_pos, order_no, item_no, promised_date, scheduled_date, order_date, sales_rep, offline_date,
       offline_date + INTERVAL 10 DAY AS completion_date,
       date_diff('microsecond', promised_date, offline_date + INTERVAL 10 DAY) / 3600000000.0 AS hours_over
FROM snap
WHERE snapshot_date = (SELECT snapshot_date FROM the_day) AND offline_date + INTERVAL 10 DAY > promised_date
"""

SNAPSHOT_CHANGES_SQL = SNAPSHOT_CTES + """
SELECT pk, order_no, item_no, promised_date, order_date, sales_rep, scheduled_date_old, scheduled_date_new,
       offline_date_old, offline_date_new, new_pos
FROM changes WHERE run_date = (SELECT run_date FROM the_run)
"""

DELIVERY_ALERTS_SQL = SNAPSHOT_CTES + """
SELECT row_no, sales_rep, order_date, order_no, item_no, promised_date, scheduled_date_old,
       scheduled_date_new, offline_date_new
FROM alerts WHERE run_date = (SELECT run_date FROM the_run)
"""

ADDED_AND_REMOVED_LINES_SQL = SNAPSHOT_CTES + """
SELECT pk, side, CASE WHEN side = 0 THEN 'removed' ELSE 'added' END AS change, row_pos,
       order_no, item_no, promised_date, scheduled_date, order_date, sales_rep, offline_date
FROM ranked WHERE versions = 1 AND run_date = (SELECT run_date FROM the_run)
"""

PAIR_SCHEDULE_ONLY_SQL = SNAPSHOT_CTES + """
SELECT pk, order_no_new AS order_no, item_no_new AS item_no, promised_date_new AS promised_date,
       order_date_new AS order_date, sales_rep_new AS sales_rep, offline_date_new AS offline_date,
       scheduled_date_old, scheduled_date_new, new_pos
FROM versions
WHERE run_date = (SELECT run_date FROM the_run) AND pairs
  AND offline_date_old IS NOT DISTINCT FROM offline_date_new
"""

UNPAIRED_VERSIONS_SQL = SNAPSHOT_CTES + """
SELECT pk,
       list_filter([CASE WHEN order_no_old IS DISTINCT FROM order_no_new THEN 'order_no' END,
                    CASE WHEN item_no_old IS DISTINCT FROM item_no_new THEN 'item_no' END,
                    CASE WHEN promised_date_old IS DISTINCT FROM promised_date_new THEN 'promised_date' END,
                    CASE WHEN order_date_old IS DISTINCT FROM order_date_new THEN 'order_date' END,
                    CASE WHEN sales_rep_old IS DISTINCT FROM sales_rep_new THEN 'sales_rep' END],
                   lambda x: x IS NOT NULL) AS changed,
       promised_date_old, promised_date_new, sales_rep_old, sales_rep_new, scheduled_date_old, scheduled_date_new
FROM versions WHERE run_date = (SELECT run_date FROM the_run) AND NOT pairs
"""

PROFILE_COLUMNS_SQL = SNAPSHOT_CTES + """
, c AS (SELECT * FROM changes WHERE run_date = (SELECT run_date FROM the_run)),
n AS (SELECT count(*) AS total FROM c)
SELECT p.position, p.column_name, p.data_type, p.non_null, n.total AS rows
FROM (
  SELECT 1 AS position, 'pk' AS column_name, 'string' AS data_type, count(pk) AS non_null FROM c
  UNION ALL SELECT 2, 'order_no', 'string', count(order_no) FROM c
  UNION ALL SELECT 3, 'item_no', 'bigint', count(item_no) FROM c
  UNION ALL SELECT 4, 'promised_date', 'timestamp_ntz', count(promised_date) FROM c
  UNION ALL SELECT 5, 'order_date', 'timestamp_ntz', count(order_date) FROM c
  UNION ALL SELECT 6, 'sales_rep', 'string', count(sales_rep) FROM c
  UNION ALL SELECT 7, 'scheduled_date_old', 'timestamp_ntz', count(scheduled_date_old) FROM c
  UNION ALL SELECT 8, 'scheduled_date_new', 'timestamp_ntz', count(scheduled_date_new) FROM c
  UNION ALL SELECT 9, 'offline_date_old', 'timestamp_ntz', count(offline_date_old) FROM c
  UNION ALL SELECT 10, 'offline_date_new', 'timestamp_ntz', count(offline_date_new) FROM c
  UNION ALL SELECT 11, 'new_pos', 'bigint', count(new_pos) FROM c) p, n
"""

BACKFILL_ALERTS_SQL = SNAPSHOT_CTES + """
SELECT a.run_date, r.baseline_date, a.row_no, a.sales_rep, a.order_date, a.order_no, a.item_no,
       a.promised_date, a.scheduled_date_old, a.scheduled_date_new, a.offline_date_new
FROM alerts a JOIN runs r USING (run_date)
"""

CHANGE_LOG_ALL_DAYS_SQL = SNAPSHOT_CTES + """
SELECT c.run_date, r.baseline_date, c.pk, c.order_no, c.item_no, c.promised_date, c.order_date, c.sales_rep,
       c.scheduled_date_old, c.scheduled_date_new, c.offline_date_old, c.offline_date_new, c.new_pos
FROM changes c JOIN runs r USING (run_date)
"""

DAILY_CHANGE_SUMMARY_SQL = SNAPSHOT_CTES + """
SELECT r.run_date, r.baseline_date,
       coalesce((SELECT n FROM day_rows d WHERE d.snapshot_date = r.run_date), 0) AS current_rows,
       r.baseline_rows,
       (SELECT count(*) FROM changes c WHERE c.run_date = r.run_date) AS pairs,
       (SELECT count(*) FROM changes c WHERE c.run_date = r.run_date
          AND coalesce(c.scheduled_date_old <> c.scheduled_date_new, true)) AS schedule_changed,
       (SELECT count(*) FROM alerted a WHERE a.run_date = r.run_date) AS alerts,
       (SELECT count(*) FROM ranked k WHERE k.run_date = r.run_date AND k.versions = 1 AND k.side = 1) AS added,
       (SELECT count(*) FROM ranked k WHERE k.run_date = r.run_date AND k.versions = 1 AND k.side = 0) AS removed,
       (SELECT count(*) FROM versions v WHERE v.run_date = r.run_date AND NOT v.pairs) AS unpaired
FROM runs r
"""

ALERT_COUNTS_BY_REP_SQL = SNAPSHOT_CTES + """
SELECT run_date, sales_rep, count(*) AS n_alerts,
       count(DISTINCT order_no) + max(CASE WHEN order_no IS NULL THEN 1 ELSE 0 END) AS n_orders
FROM alerts GROUP BY run_date, sales_rep
"""

RESCHEDULE_COUNTS_SQL = SNAPSHOT_CTES + """
, moved AS (
  SELECT c.*, EXISTS (SELECT 1 FROM alerts a WHERE a.run_date = c.run_date
                      AND a.order_no IS NOT DISTINCT FROM c.order_no
                      AND a.item_no IS NOT DISTINCT FROM c.item_no) AS was_alerted
  FROM changes c WHERE coalesce(c.scheduled_date_old <> c.scheduled_date_new, true))
SELECT pk, count(*) AS n_changes, count(*) FILTER (WHERE was_alerted) AS n_alerted,
       min(run_date) AS first_change, max(run_date) AS last_change
FROM moved GROUP BY pk
"""

SCHEDULED_DATE_HISTORY_SQL = SNAPSHOT_CTES + """
, cdays AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx FROM day_tbl WHERE complete),
vals AS (
  SELECT s.snapshot_date, s.order_no, s.item_no, s.scheduled_date, c.idx
  FROM snap s JOIN cdays c USING (snapshot_date)
  QUALIFY row_number() OVER (PARTITION BY s.snapshot_date, s.order_no, s.item_no ORDER BY s.row_pos DESC) = 1),
marks AS (
  SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR idx <> lag(idx) OVER w + 1
                   OR scheduled_date IS DISTINCT FROM lag(scheduled_date) OVER w THEN 1 ELSE 0 END AS start
  FROM vals WINDOW w AS (PARTITION BY order_no, item_no ORDER BY idx)),
islands AS (
  SELECT *, sum(start) OVER (PARTITION BY order_no, item_no ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run
  FROM marks)
SELECT order_no, item_no, min(scheduled_date) AS scheduled_date, min(snapshot_date) AS valid_from,
       max(snapshot_date) AS valid_to, count(*) AS days
FROM islands GROUP BY order_no, item_no, run
"""

UNREACHABLE_AUDIENCES_SQL = SNAPSHOT_CTES + """
, per_audience AS (
  SELECT run_date, coalesce(sales_rep, 'all') AS audience, count(*) AS n_alerts
  FROM alerts WHERE run_date = (SELECT run_date FROM the_run) GROUP BY ALL),
judged AS (
  SELECT p.run_date, p.audience, p.n_alerts,
         CASE WHEN NOT EXISTS (SELECT 1 FROM recipients r WHERE r.audience = p.audience) THEN 'no_row'
              WHEN NOT EXISTS (SELECT 1 FROM recipients r WHERE r.audience = p.audience
                               AND r.recipients IS NOT NULL
                               AND len(list_filter(string_split(r.recipients, ', '),
                                                   lambda x: regexp_matches(x, '\\S'))) > 0) THEN 'no_address'
         END AS reason
  FROM per_audience p)
SELECT run_date, audience, n_alerts, reason FROM judged WHERE reason IS NOT NULL
"""

HISTORY_SQL = SNAPSHOT_CTES + """
SELECT snapshot_date, row_pos, source_file, sheet_row, order_no, item_no, promised_date, scheduled_date,
       order_date, sales_rep, offline_date
FROM snap WHERE complete
"""

ADVANCE_BASELINE_SQL = SNAPSHOT_CTES + """
SELECT snapshot_date, row_pos, order_no, item_no, promised_date, scheduled_date, order_date, sales_rep,
       offline_date
FROM snap WHERE complete
"""

CUSTOMER_EXPOSURE_SQL = SNAPSHOT_CTES + """
, extra AS (
  SELECT file_id, sheet_row, any_value(customer_no) AS customer_no, any_value(amount) AS amount
  FROM order_snapshots GROUP BY file_id, sheet_row),
stack_extra AS (
  SELECT r.run_date, s.row_pos AS stack_pos, e.customer_no, e.amount
  FROM runs r JOIN snap s ON s.snapshot_date = r.baseline_date JOIN extra e USING (file_id, sheet_row)
  UNION ALL
  SELECT r.run_date, r.baseline_rows + s.row_pos, e.customer_no, e.amount
  FROM runs r JOIN snap s ON s.snapshot_date = r.run_date JOIN extra e USING (file_id, sheet_row)),
exposed AS (
  SELECT a.run_date, x.customer_no, a.order_no, x.amount,
         date_diff('microsecond', a.scheduled_date_old, a.scheduled_date_new) / 86400000000.0 AS slip
  FROM alerted a JOIN stack_extra x ON x.run_date = a.run_date AND x.stack_pos = a.new_pos)
SELECT run_date, customer_no, count(*) AS alerted_lines,
       count(DISTINCT order_no) + max(CASE WHEN order_no IS NULL THEN 1 ELSE 0 END) AS alerted_orders,
       sum(amount) AS alerted_amount, max(slip) AS max_slip_days
FROM exposed GROUP BY run_date, customer_no
"""

# The same definitions with each export file's first loaded copy chosen instead of its last.
FIRST_COPY_CTES = SNAPSHOT_CTES.replace("ORDER BY received_at DESC, file_id DESC", "ORDER BY received_at, file_id")

_RESTATED_KEYS = ("run_date, pk, order_no, item_no, sales_rep, promised_date, scheduled_date_old, "
                  "scheduled_date_new, offline_date_new")
_SAME_ALERT = " AND ".join(f"x.{k} IS NOT DISTINCT FROM y.{k}" for k in _RESTATED_KEYS.split(", "))

RESTATED_ALERTS_SQL = f"""
WITH now_alerts AS ({SNAPSHOT_CTES} SELECT {_RESTATED_KEYS} FROM alerted),
first_alerts AS ({FIRST_COPY_CTES} SELECT {_RESTATED_KEYS} FROM alerted)
SELECT run_date, 'added' AS change, pk, order_no, item_no, sales_rep, promised_date, scheduled_date_old,
       scheduled_date_new, offline_date_new
FROM now_alerts x WHERE NOT EXISTS (SELECT 1 FROM first_alerts y WHERE {_SAME_ALERT})
UNION ALL
SELECT run_date, 'removed' AS change, pk, order_no, item_no, sales_rep, promised_date, scheduled_date_old,
       scheduled_date_new, offline_date_new
FROM first_alerts x WHERE NOT EXISTS (SELECT 1 FROM now_alerts y WHERE {_SAME_ALERT})
"""

CHRONIC_SLIP_LINES_SQL = SNAPSHOT_CTES + """
, spans AS (
  SELECT pk, run_date, sales_rep, new_pos,
         count(*) OVER (PARTITION BY pk ORDER BY run_date
                        RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW) AS in_span
  FROM alerted)
SELECT pk, count(*) AS alert_days, max(in_span) AS max_days_in_span, min(run_date) AS first_alert,
       max(run_date) AS last_alert, arg_max(sales_rep, (run_date, new_pos)) AS sales_rep
FROM spans GROUP BY pk HAVING max(in_span) >= 3
"""

ALERT_AGING_SQL = SNAPSHOT_CTES + """
, aged AS (
  SELECT run_date, order_date, promised_date,
         date_diff('day', CAST(order_date AS DATE), run_date) AS age,
         date_diff('day', run_date, CAST(promised_date AS DATE)) AS to_promise
  FROM alerted)
SELECT run_date,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 7 THEN '0-7' WHEN age <= 14 THEN '8-14'
            WHEN age <= 30 THEN '15-30' ELSE '31+' END AS age_bucket,
       count(*) AS alerted_lines,
       count(*) FILTER (WHERE promised_date < CAST(run_date AS TIMESTAMP)) AS past_promise,
       min(to_promise) AS min_days_to_promise, min(order_date) AS oldest_order_date
FROM aged GROUP BY ALL
"""


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL, for every job whose result SQL can state exactly."""
    return {
        "baseline_dates": BASELINE_DATES_SQL,
        "snapshot_completeness": SNAPSHOT_COMPLETENESS_SQL,
        "snapshot_of_day": SNAPSHOT_OF_DAY_SQL,
        "duplicate_line_keys": DUPLICATE_LINE_KEYS_SQL,
        "late_deliveries": LATE_DELIVERIES_SQL,
        "at_risk_lines": AT_RISK_LINES_SQL,
        "snapshot_changes": SNAPSHOT_CHANGES_SQL,
        "delivery_alerts": DELIVERY_ALERTS_SQL,
        "added_and_removed_lines": ADDED_AND_REMOVED_LINES_SQL,
        "pair_schedule_only": PAIR_SCHEDULE_ONLY_SQL,
        "unpaired_versions": UNPAIRED_VERSIONS_SQL,
        "profile_columns": PROFILE_COLUMNS_SQL,
        "backfill_alerts": BACKFILL_ALERTS_SQL,
        "change_log_all_days": CHANGE_LOG_ALL_DAYS_SQL,
        "daily_change_summary": DAILY_CHANGE_SUMMARY_SQL,
        "alert_counts_by_rep": ALERT_COUNTS_BY_REP_SQL,
        "reschedule_counts": RESCHEDULE_COUNTS_SQL,
        "scheduled_date_history": SCHEDULED_DATE_HISTORY_SQL,
        "unreachable_audiences": UNREACHABLE_AUDIENCES_SQL,
        "ingest_snapshot_history": HISTORY_SQL,
        "stream_snapshot_ingest": HISTORY_SQL,
        "advance_baseline": ADVANCE_BASELINE_SQL,
        "customer_exposure": CUSTOMER_EXPOSURE_SQL,
        "restated_alerts": RESTATED_ALERTS_SQL,
        "chronic_slip_lines": CHRONIC_SLIP_LINES_SQL,
        "alert_aging": ALERT_AGING_SQL,
    }
