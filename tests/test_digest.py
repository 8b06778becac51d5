"""Digests read back to the alert rows; pages, escaping and message fields."""

from __future__ import annotations

import datetime as dt
from html.parser import HTMLParser

from pyspark.sql import functions as F

from slipwatch import schema as S
from slipwatch.plans import digest as D
from slipwatch.plans.notify import alerts_for_runs
from slipwatch.plans.snapshots import ExportHistory
from slipwatch.sources.tables import Tables


class _Cells(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rows, self._row, self._cell = [], None, None

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self._row = []
        elif tag in ("td", "th"):
            self._cell = ""

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self._row.append(self._cell)
            self._cell = None
        elif tag == "tr":
            self.rows.append(self._row)

    def handle_data(self, data):
        if self._cell is not None:
            self._cell += data


def _parse(html: str):
    p = _Cells()
    p.feed(html)
    p.close()
    return p.rows


def _text(v):
    return "" if v is None else str(v)


def _alerts(spark, data_root):
    t = Tables(f"{data_root}/odd")
    hist = ExportHistory(t.order_snapshots(spark), t.export_files(spark))
    return hist, alerts_for_runs(hist, None), t.recipients(spark)


def test_pages_read_back_to_the_alerts(spark, data_root):
    _, alerts, _ = _alerts(spark, data_root)
    pages = D.render_digest(alerts, page_size=7).collect()
    expected = {(r.run_date, r.row_no): r for r in alerts.collect()}
    seen = set()
    for p in pages:
        rows = _parse(p.html)
        assert rows[0] == ["", *S.REPORT_LABELS.values()]
        body = rows[1:]
        assert len(body) == p.n_rows <= 7
        numbers = [int(r[0]) for r in body]
        assert numbers == list(range(p.first_row_no, p.last_row_no + 1))
        assert p.page == (p.first_row_no - 1) // 7 + 1
        for r in body:
            a = expected[(p.run_date, int(r[0]))]
            assert r[1:] == [_text(a[c]) for c in S.REPORT_COLUMNS]
            seen.add((p.run_date, int(r[0])))
    assert seen == set(expected)


def test_cells_are_escaped(spark):
    row = {"run_date": dt.date(2024, 1, 2), "row_no": 1, "sales_rep": None, "order_date": None,
           "order_no": "markup<b>&", "item_no": 1, "promised_date": dt.datetime(2024, 1, 1, 12, 0, 0, 5),
           "scheduled_date_old": None, "scheduled_date_new": None, "offline_date_new": None}
    alerts = spark.createDataFrame([row], "run_date date, row_no long, sales_rep string, order_date timestamp_ntz, "
                                          "order_no string, item_no long, promised_date timestamp_ntz, "
                                          "scheduled_date_old timestamp_ntz, scheduled_date_new timestamp_ntz, "
                                          "offline_date_new timestamp_ntz")
    html = D.render_digest(alerts).first().html
    assert "markup&lt;b&gt;&amp;" in html
    cells = _parse(html)[1]
    assert cells[3] == "markup<b>&" and cells[1] == ""
    assert dt.datetime.fromisoformat(cells[5]) == row["promised_date"]


def test_rep_digests_split_by_salesperson(spark, data_root):
    _, alerts, recipients = _alerts(spark, data_root)
    digests = D.rep_digests(alerts, page_size=2)
    per_audience = {(r.run_date, r.audience): r["count"] for r in
                    alerts.withColumn("audience", F.coalesce("sales_rep", F.lit("all")))
                    .groupBy("run_date", "audience").count().collect()}
    got = {}
    for p in digests.collect():
        got[(p.run_date, p.audience)] = got.get((p.run_date, p.audience), 0) + p.n_rows
        assert p.n_rows <= 2
    assert got == per_audience
    unreachable = D.unreachable_audiences(digests, recipients).collect()
    usable = {r.audience for r in recipients.collect() if r.recipients and r.recipients.strip()}
    for u in unreachable:
        assert u.audience not in usable or u.reason == "no_address"


def test_messages_fields(spark, data_root):
    _, alerts, recipients = _alerts(spark, data_root)
    msgs = D.compose_messages(D.render_digest(alerts), recipients).collect()
    all_row = [r for r in recipients.collect() if r.audience == "all"][0]
    assert msgs
    for m in msgs:
        assert m.subject == m.run_date.strftime("%m/%d") + S.MESSAGE_TITLE
        assert m.recipients == all_row.recipients.split(", ")
        assert m.to_header == ",".join(all_row.recipients.split(", "))
        assert m.body_text == S.MESSAGE_INTRO


def test_recipient_lists_split_on_comma_space_only(spark):
    from slipwatch.functions.messages import parse_recipients, to_header

    df = spark.createDataFrame([("a@example.com",), ("a@example.com, b@example.com",),
                                ("a@example.com,b@example.com",), (" A@Example.com, a@example.com, ",)], "r string")
    got = [tuple(x) for x in df.select(parse_recipients(F.col("r")).alias("x")).collect()]
    assert got == [(["a@example.com"],), (["a@example.com", "b@example.com"],), (["a@example.com,b@example.com"],),
                   ([" A@Example.com", "a@example.com", ""],)]
    headers = [r.h for r in df.select(to_header(parse_recipients(F.col("r"))).alias("h")).collect()]
    assert headers[1] == "a@example.com,b@example.com"


def test_report_operators_and_gate(spark, data_root):
    from slipwatch.plans.changes import label_columns, report_columns, sort_report
    from slipwatch.plans.snapshots import snapshot_pair

    t = Tables(f"{data_root}/sf0.001")
    hist = ExportHistory.recent(t.order_snapshots(spark), t.export_files(spark))
    run = hist.latest_run_date()
    alerts = alerts_for_runs(hist, [run])
    n = alerts.count()
    ordered = sort_report(report_columns(alerts))
    assert [r.row_no for r in ordered.collect()] == list(range(1, n + 1))
    assert label_columns(ordered).columns == ["run_date", "row_no", *S.REPORT_LABELS.values()]
    # Made-up audiences and addresses on an example domain, for the test only.
    audiences = spark.createDataFrame([("all", "x@example.com", "y@example.com"),
                                       ("R999", "x@example.com", "z@example.com")], S.RECIPIENTS_SCHEMA)
    gated = {r.audience for r in D.notification_gate(D.render_digest(alerts), audiences).collect()}
    assert gated == ({"all"} if n else set())
    old, new = snapshot_pair(hist, run)
    assert old.count() > 0 and new.count() > 0
    first = hist.window[0]
    assert (snapshot_pair(hist, first) is None) == (hist.baseline_of(first) is None)
