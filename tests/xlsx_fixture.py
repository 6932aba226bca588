"""Minimal XLSX workbooks written by the tests. All rows are made up."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

CUSTOMER_HEADER = ("CustomerId", "Surname", "CreditScore", "Geography", "Gender", "Age",
                   "Tenure", "EstimatedSalary")
ACCOUNT_HEADER = ("CustomerId", "Balance", "NumOfProducts", "HasCrCard", "Tenure",
                  "IsActiveMember", "Exited")

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(rows) -> str:
    out = []
    for n, row in enumerate(rows, start=1):
        cells = []
        for i, v in enumerate(row):
            ref = f"{_col(i)}{n}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">'
                             f'{escape(v)}</t></is></c>')
        out.append(f'<row r="{n}">{"".join(cells)}</row>')
    return (f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{_NS}">'
            f'<sheetData>{"".join(out)}</sheetData></worksheet>')


def workbook(customers, accounts) -> bytes:
    """An XLSX file with Customer_Info and Account_Info sheets, header first."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{_NS}" xmlns:r="{_R}"><sheets>'
                   f'<sheet name="Customer_Info" sheetId="1" r:id="rId1"/>'
                   f'<sheet name="Account_Info" sheetId="2" r:id="rId2"/>'
                   f'</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", _sheet_xml([CUSTOMER_HEADER, *customers]))
        z.writestr("xl/worksheets/sheet2.xml", _sheet_xml([ACCOUNT_HEADER, *accounts]))
    return buf.getvalue()


def customers_of(keys):
    return [(k, f" Name{k} ", 600 + k % 200, ("FRA", "Germany ", " Spain")[k % 3],
             " female" if k % 2 else "MALE", 25 + k % 50, k % 11, f"€{k},000.50") for k in keys]


def accounts_of(keys):
    return [(k, "0" if k % 4 == 0 else f"$ {k}.25", 1 + k % 4, "Yes" if k % 2 else "No",
             k % 11, "yes" if k % 2 else " NO", k % 2) for k in keys]
