"""A minimal .xlsx writer for tests, storing text in the shared-strings part as spreadsheet programs do."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
_PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
_DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _letters(i: int) -> str:
    s, i = "", i + 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def minimal_workbook(sheets) -> bytes:
    """``sheets`` is ``[(name, [(row_idx, cells), ...]), ...]``; ``None`` cells are written without a value."""
    strings: list[str] = []
    index: dict[str, int] = {}
    sheet_xml = []
    for _, rows in sheets:
        out = []
        for r, cells in rows:
            cs = []
            for j, v in enumerate(cells):
                ref = f"{_letters(j)}{r + 1}"
                if v is None:
                    cs.append(f'<c r="{ref}"/>')
                else:
                    if v not in index:
                        index[v] = len(strings)
                        strings.append(v)
                    cs.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
            out.append(f'<row r="{r + 1}">{"".join(cs)}</row>')
        sheet_xml.append(f"<worksheet {_NS}><sheetData>{''.join(out)}</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {_NS} {_RNS}><sheets>" + "".join(
            f'<sheet name={quoteattr(name)} sheetId="{i + 1}" r:id="rId{i + 1}"/>'
            for i, (name, _) in enumerate(sheets)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships {_PKG}>" + "".join(
            f'<Relationship Id="rId{i + 1}" Type="{_DOC}/worksheet" Target="/xl/worksheets/s{i + 1}.xml"/>'
            for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f"<sst {_NS}>" + "".join(
            f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings) + "</sst>")
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", xml)
    return buf.getvalue()
