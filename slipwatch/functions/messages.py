"""Message fields: dated subject and recipient lists."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from slipwatch import schema as S


def subject_line(run_date: Column | date, title: str = S.MESSAGE_TITLE) -> Column:
    """The run date as MM/dd immediately followed by the title."""
    d = F.lit(run_date) if isinstance(run_date, date) else run_date
    return F.concat(F.date_format(d, "MM/dd"), F.lit(title))


def parse_recipients(col: Column, separator: str = S.RECIPIENT_SEPARATOR) -> Column:
    """Split on the exact separator; elements are kept as written (spaces, case, repeats, empties)."""
    return F.split(col, re.escape(separator), -1)


def to_header(recipients: Column) -> Column:
    return F.array_join(recipients, ",")


def has_address(recipients: Column) -> Column:
    """True when some element holds a non-blank character."""
    return F.exists(recipients, lambda x: x.rlike(r"\S"))
