"""Workbook decoding on archives built by the test with zipfile."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape
from slipwatch.plans.workbook_alerts import WorkbookError, workbook_pair_alerts

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(rows, shared: list[str], inline: bool) -> str:
    out = []
    for r, cells in rows:
        cs = []
        for c, v in cells.items():
            ref = f"{_col(c)}{r}"
            if isinstance(v, str):
                if inline:
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
                else:
                    if v not in shared:
                        shared.append(v)
                    cs.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
            else:
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append(f'<row r="{r}">{"".join(cs)}</row>')
    return f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def make_workbook(sheets: list[tuple[str, list]], inline: bool = False, date1904: bool = False) -> bytes:
    """An .xlsx archive; each sheet is (name, [(row number, {column index: value})])."""
    shared: list[str] = []
    bio = io.BytesIO()
    with zipfile.ZipFile(bio, "w") as z:
        rels, entries = [], []
        for i, (name, rows) in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", _sheet_xml(rows, shared, inline))
            rels.append(f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>')
            entries.append(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>')
        if shared:
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
            rels.append(f'<Relationship Id="rIdS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>')
        pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{"".join(entries)}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{"".join(rels)}</Relationships>')
        z.writestr("_rels/.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="r1" '
                                  f'Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
    return bio.getvalue()


HEADER = ["OEB01", "OEB03", "OEB15", "OEB16", "OEA02", "OEA14", "TC_SFA104"]


def _serial(d: dt.datetime, epoch=dt.datetime(1899, 12, 30)) -> float:
    return (d - epoch) / dt.timedelta(days=1)


def _order_rows(lines):
    rows = [(1, {i: h for i, h in enumerate(HEADER)})]
    for n, (item, sched, offline) in enumerate(lines, 2):
        rows.append((n, {0: "SO-1", 1: item, 2: _serial(dt.datetime(2021, 4, 30)), 3: _serial(sched),
                         4: _serial(dt.datetime(2021, 4, 1)), 5: "R01", 6: _serial(offline)}))
    return rows


def test_two_file_check(spark):
    d = dt.datetime
    old = make_workbook([("o", _order_rows([(1, d(2021, 4, 28), d(2021, 4, 15)), (2, d(2021, 4, 28), d(2021, 4, 25))]))])
    new = make_workbook([("o", _order_rows([(1, d(2021, 5, 3), d(2021, 4, 25)), (2, d(2021, 4, 28), d(2021, 4, 25))]))])
    files = spark.createDataFrame([("old.xlsx", old), ("new.xlsx", new), ("~$x.xlsx", b"x")],
                                  "path string, content binary")
    rows = workbook_pair_alerts(files, "old.xlsx", "new.xlsx").collect()
    assert [(r.row_no, r.item_no) for r in rows] == [(1, 1)]
    try:
        workbook_pair_alerts(files, "old.xlsx", "~$x.xlsx").collect()
    except WorkbookError as e:
        assert "lock_file" in str(e)
    else:
        raise AssertionError("a lock file must fail the check")
