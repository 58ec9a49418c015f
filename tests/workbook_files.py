"""Build small .xlsx workbooks with the standard library, for decoder tests."""

import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(n):
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def sheet_xml(rows, shared=None, inline=False):
    """rows: list of lists; None = no cell; str/float/int/bool values."""
    out = [f'<worksheet xmlns="{MAIN}"><sheetData>']
    for i, row in enumerate(rows, 1):
        out.append(f'<row r="{i}">')
        for j, v in enumerate(row, 1):
            ref = f"{_col(j)}{i}"
            if v is None:
                continue
            if isinstance(v, bool):
                out.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            elif isinstance(v, (int, float)):
                out.append(f'<c r="{ref}"><v>{v!r}</v></c>')
            elif inline or shared is None:
                out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">'
                           f'{escape(v)}</t></is></c>')
            else:
                if v not in shared:
                    shared.append(v)
                out.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def workbook_bytes(first_rows, second_rows=(("other",),), use_shared=True,
                   first_part="sheet2.xml"):
    """A workbook whose first sheet (in workbook order) is stored as ``first_part``."""
    import io
    shared = [] if use_shared else None
    first = sheet_xml(first_rows, shared)
    second = sheet_xml([list(r) for r in second_rows], shared)
    other_part = "sheet1.xml" if first_part == "sheet2.xml" else "sheet2.xml"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("_rels/.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" '
                   f'Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'<sheet name="Data" sheetId="1" r:id="rIdA"/>'
                   f'<sheet name="Notes" sheetId="2" r:id="rIdB"/></sheets></workbook>')
        rels = (f'<Relationships xmlns="{PKG}">'
                f'<Relationship Id="rIdB" Type="{REL}/worksheet" Target="worksheets/{other_part}"/>'
                f'<Relationship Id="rIdA" Type="{REL}/worksheet" Target="worksheets/{first_part}"/>')
        if use_shared:
            rels += f'<Relationship Id="rIdS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", rels + "</Relationships>")
        z.writestr(f"xl/worksheets/{first_part}", first)
        z.writestr(f"xl/worksheets/{other_part}", second)
        if use_shared:
            items = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
    return buf.getvalue()


def zip_without_workbook():
    import io
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("readme.txt", "no workbook here")
    return buf.getvalue()
