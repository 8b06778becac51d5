"""Column names, types and fixed texts of the order-export data model.

An order line is identified by its order number and item number.  Of the seven
export values, the promised date, order date and salesperson are *stable*: two
versions of a line pair only when they agree on them.  The scheduled delivery
date and the expected off-machine (offline) date are *tracked*: they are the
values whose movement the alert watches.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ERP export header codes and the column each one loads into, in export order.
EXPORT_CODES = {
    "OEB01": "order_no",
    "OEB03": "item_no",
    "OEB15": "promised_date",
    "OEB16": "scheduled_date",
    "OEA02": "order_date",
    "OEA14": "sales_rep",
    "TC_SFA104": "offline_date",
}

ORDER_NO = "order_no"
ITEM_NO = "item_no"
PROMISED = "promised_date"
SCHEDULED = "scheduled_date"
ORDER_DATE = "order_date"
SALES_REP = "sales_rep"
OFFLINE = "offline_date"
CUSTOMER_NO = "customer_no"
AMOUNT = "amount"

VALUE_COLUMNS = [ORDER_NO, ITEM_NO, PROMISED, SCHEDULED, ORDER_DATE, SALES_REP, OFFLINE]
KEY_COLUMNS = [ORDER_NO, ITEM_NO]
STABLE_COLUMNS = [PROMISED, ORDER_DATE, SALES_REP]
TRACKED_COLUMNS = [SCHEDULED, OFFLINE]
DATE_COLUMNS = [PROMISED, SCHEDULED, ORDER_DATE, OFFLINE]

VALUE_TYPES = {
    ORDER_NO: T.StringType(),
    ITEM_NO: T.LongType(),
    PROMISED: T.TimestampNTZType(),
    SCHEDULED: T.TimestampNTZType(),
    ORDER_DATE: T.TimestampNTZType(),
    SALES_REP: T.StringType(),
    OFFLINE: T.TimestampNTZType(),
}

# Days added to the offline date to get the expected completion date.
DEFAULT_LEAD_DAYS = 10

# Report column labels (Traditional Chinese), in report order after the row number.
REPORT_LABELS = {
    "sales_rep": "業務編號",
    "order_date": "訂單日期",
    "order_no": "訂單號碼",
    "item_no": "項次",
    "promised_date": "約定交貨日",
    "scheduled_date_old": "原排定交貨日",
    "scheduled_date_new": "新排定交貨日",
    "offline_date_new": "預計下機日",
}

# English labels for the same report columns.
REPORT_LABELS_EN = {
    "sales_rep": "Sales rep",
    "order_date": "Order date",
    "order_no": "Order number",
    "item_no": "Item",
    "promised_date": "Promised delivery",
    "scheduled_date_old": "Previous scheduled delivery",
    "scheduled_date_new": "New scheduled delivery",
    "offline_date_new": "Expected off-machine date",
}

REPORT_COLUMNS = list(REPORT_LABELS)

# Message texts: the subject is the run date as MM/dd followed by the title;
# the plain-text body is the fixed introduction placed above the HTML table.
MESSAGE_TITLE = "訂單交期更改通知"
MESSAGE_INTRO = "偵測到訂單排定交貨日更改，且預計下機日與約定交貨日差距小於10天，請確認以下訂單："

# Audience that receives every alert when messages are not split by salesperson.
ALL_AUDIENCE = "all"

# Separator of the addresses in a recipients list.
RECIPIENT_SEPARATOR = ", "

DEFAULT_PAGE_SIZE = 500


def values_schema() -> T.StructType:
    return T.StructType([T.StructField(c, VALUE_TYPES[c], True) for c in VALUE_COLUMNS])


ORDER_SNAPSHOTS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("sheet_row", T.LongType(), True),
        *values_schema().fields,
        T.StructField("customer_no", T.StringType(), True),
        T.StructField("customer_name", T.StringType(), True),
        T.StructField("part_no", T.StringType(), True),
        T.StructField("part_desc", T.StringType(), True),
        T.StructField("qty", T.DoubleType(), True),
        T.StructField("unit", T.StringType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("last_modified", T.TimestampNTZType(), True),
        T.StructField("remark", T.StringType(), True),
    ]
)

EXPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("site", T.StringType(), True),
        T.StructField("declared_rows", T.LongType(), True),
        T.StructField("exported_at", T.TimestampNTZType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

ORDER_LINE_IDS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("sheet_row", T.LongType(), True),
        T.StructField("line_id", T.LongType(), True),
    ]
)

WORKBOOKS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

RECIPIENTS_SCHEMA = T.StructType(
    [
        T.StructField("audience", T.StringType(), True),
        T.StructField("sender", T.StringType(), True),
        T.StructField("recipients", T.StringType(), True),
    ]
)

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType(), True),
        T.StructField("audience", T.StringType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("sender", T.StringType(), True),
        T.StructField("to_header", T.StringType(), True),
        T.StructField("recipients", T.ArrayType(T.StringType(), True), True),
        T.StructField("subject", T.StringType(), True),
        T.StructField("body_text", T.StringType(), True),
        T.StructField("body_html", T.StringType(), True),
        T.StructField("n_alerts", T.LongType(), True),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("row_pos", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("sheet_row", T.LongType(), True),
        *values_schema().fields,
    ]
)
