"""Export folders: discovery, validation, decoding and ingest, as file round trips."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from quizlens.plans.ingest import export_folder_ingest
from quizlens.sources import workbooks as W
from quizlens.sources.tables import read_export_folder
from tests.workbook_files import workbook_bytes, zip_without_workbook

HEADER = ["Player", "Question", "Extra", "Correct / Incorrect", "Current Total Score (points)",
          "Answer Time (seconds)", "Answer", "Open Text Feedback"]


def quiz_rows(player):
    return [HEADER,
            [player, "Which RMF roles accept risk?", "x", "Correct", 950, 4.214, "A", None],
            [player, "Who signs off?", None, "Incorrect", 950, "timeout", "B", "N/A"],
            [None, None, None, None, None, None, None, None],
            ["kiosk", "I understand my role.", None, None, 0, 2.5, "Agree", "Great, thanks"]]


@pytest.fixture()
def export_folder(scratch):
    root = f"{scratch}/exports"
    os.makedirs(f"{root}/sub")
    files = {
        "RMF01_Pre_Kahoot.xlsx": workbook_bytes(quiz_rows("ann")),
        "RMF01_Post_Kahoot.xlsx": workbook_bytes(quiz_rows("ann"), use_shared=False,
                                                 first_part="sheet1.xml"),
        "sub/rmf02_POST_KAHOOT.XLSX": workbook_bytes(quiz_rows("bob")),
        "RMF01_Post_Kahoot_prep.xlsx": workbook_bytes(
            [["Player", "Question", "Answer", "Current Total Score (points)",
              "Answer Time (seconds)"], ["cy", "Is it useful?", "Agree", 0, 1]]),
        "~$RMF01_Pre_Kahoot.xlsx": b"lock",
        "RMF01_Pre_Survey.xlsx": workbook_bytes(quiz_rows("zed")),
        "RMF01_Pre_Kahoot.csv": b"Player\nann\n",
        "RMF05_Pre_Kahoot.xlsx": b"this is plain text, not a workbook",
        "RMF06_Pre_Kahoot.xlsx": zip_without_workbook(),
        "RMF07_Pre_Kahoot.xls": b"\xd0\xcf\x11\xe0legacy",
    }
    for name, data in files.items():
        with open(f"{root}/{name}", "wb") as fh:
            fh.write(data)
    return root


def test_discovery_filters_names(spark, export_folder):
    found = W.discover_exports(read_export_folder(spark, export_folder))
    names = sorted(r.file_name for r in found.collect())
    assert names == ["RMF01_Post_Kahoot.xlsx", "RMF01_Post_Kahoot_prep.xlsx",
                     "RMF01_Pre_Kahoot.xlsx", "RMF05_Pre_Kahoot.xlsx",
                     "RMF06_Pre_Kahoot.xlsx", "RMF07_Pre_Kahoot.xls", "rmf02_POST_KAHOOT.XLSX"]


def test_discovery_fails_on_empty_folder(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    with open(f"{scratch}/empty/notes.txt", "w") as fh:
        fh.write("nothing")
    with pytest.raises(FileNotFoundError):
        W.discover_exports(read_export_folder(spark, f"{scratch}/empty"))


def test_status_per_file(spark, export_folder):
    files = read_export_folder(spark, export_folder)
    status = {r.file_name: (r.status, r.n_rows)
              for r in W.workbook_status(W.decode_exports(files)).collect()}
    assert status["RMF05_Pre_Kahoot.xlsx"][0] == "not_zip"
    assert status["RMF06_Pre_Kahoot.xlsx"][0] == "unreadable"
    assert status["RMF07_Pre_Kahoot.xls"][0] == "unsupported"
    assert status["RMF01_Pre_Kahoot.xlsx"] == ("ok", 3)
    assert status["RMF01_Post_Kahoot.xlsx"] == ("ok", 3)


def test_cells_of_first_sheet_in_workbook_order(spark, export_folder):
    files = read_export_folder(spark, export_folder)
    cells = W.workbook_cells(W.decode_exports(files)).filter(
        F.col("file_name") == "RMF01_Pre_Kahoot.xlsx")
    got = {(r.row_no, r.header): r.value for r in cells.collect()}
    assert got[(1, "Player")] == "ann"
    assert got[(1, "Current Total Score (points)")] == "950"
    assert got[(1, "Answer Time (seconds)")] == "4.214"
    assert got[(1, "Extra")] == "x"
    assert got[(2, "Answer Time (seconds)")] == "timeout"
    assert (3, "Player") not in got and got[(4, "Open Text Feedback")] == "Great, thanks"
    assert all(r.has_verdict for r in cells.collect())
    other = W.workbook_cells(W.decode_exports(files)).filter(
        F.col("file_name") == "RMF01_Post_Kahoot.xlsx")
    assert {(r.row_no, r.header): r.value for r in other.collect()} == got


def test_folder_ingest_round_trip(spark, export_folder, scratch):
    files = read_export_folder(spark, export_folder)
    responses, status = export_folder_ingest(files, f"{scratch}/out")
    rows = responses.collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    assert sorted(by_file) == ["RMF01_Post_Kahoot.xlsx", "RMF01_Post_Kahoot_prep.xlsx",
                               "RMF01_Pre_Kahoot.xlsx", "rmf02_POST_KAHOOT.XLSX"]
    pre = sorted(by_file["RMF01_Pre_Kahoot.xlsx"], key=lambda r: r.row_no)
    assert [r.row_no for r in pre] == [1, 2, 4]
    assert pre[0].total_points == 950.0 and pre[0].is_correct is True
    assert pre[1].answer_time_sec is None and pre[1].feedback is None
    assert pre[2].likert_score == 3 and pre[2].is_correct is None
    assert pre[0].session == "01" and pre[0].timepoint == "pre"
    prep = by_file["RMF01_Post_Kahoot_prep.xlsx"][0]
    assert prep.timepoint == "pre" and prep.is_correct is None
    assert by_file["rmf02_POST_KAHOOT.XLSX"][0].session == "02"
    assert sorted(r.status for r in status.collect()) == ["not_zip", "unreadable",
                                                          "unsupported"]


def test_odd_cells_keep_their_text():
    from quizlens.functions.kernels import decode_one
    from tests.workbook_files import workbook_bytes as book
    plain = book([["Player", "Question"], ["ann", 12.5]], use_shared=False)
    changed = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(plain)) as old, zipfile.ZipFile(changed, "w") as new:
        for name in old.namelist():
            data = old.read(name)
            if b"12.5" in data:
                data = data.replace(b"<v>12.5</v></c>", b'<v>12.5</v></c><c r="A3" t="d"><v>2025-01-31</v></c><c r="B3"><v>n/k</v></c>')
            new.writestr(name, data)
    status, *cells = decode_one("p", "f", "xlsx", changed.getvalue())
    assert status["status"] == "ok"
    assert {"12.5", "2025-01-31", "n/k"} <= {c["value"] for row in cells for c in row["cells"]}


def test_rows_of_missing_markers_and_empty_formula_texts(spark, scratch):
    book = workbook_bytes([["Player", "Question", "Answer"], ["N/A", None, None], ["ann", "12.5", None]], use_shared=False)
    changed = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(changed, "w") as new:
        for name in old.namelist():
            # A formula that gives an empty text, and a row that holds nothing else.
            new.writestr(name, old.read(name).replace(b"</sheetData>", b'<row r="9"><c r="C9" t="str"><f>A1</f><v></v></c><c r="B9"/></row></sheetData>'))
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/RMF01_Pre_Kahoot.xlsx", "wb") as fh:
        fh.write(changed.getvalue())
    files = read_export_folder(spark, f"{scratch}/in")
    assert {(r.row_no, r.header, r.value) for r in W.workbook_cells(W.decode_exports(files)).collect()} == {
        (1, "Player", "N/A"), (2, "Player", "ann"), (2, "Question", "12.5"), (8, "Answer", "")}
    responses, _ = export_folder_ingest(files, f"{scratch}/out")
    assert {(r.row_no, r.player, r.answer) for r in responses.collect()} == {(1, None, None), (2, "ann", None), (8, None, None)}
    assert responses.where("exported_at IS NULL").count() == 0
    decoded = W.decode_exports(files, status_only=True)
    assert W.workbook_status(decoded).first().n_rows == 3 and decoded.count() == 1


def test_folder_listing_shows_empty_and_hidden_files(spark, scratch):
    os.makedirs(f"{scratch}/in/sub")
    book = workbook_bytes(quiz_rows("ann"))
    for name, data in {"a_Kahoot.xlsx": book, "empty_Kahoot.xlsx": b"", "sub/_b_Kahoot.xlsx": book, ".c_Kahoot.xlsx": book}.items():
        with open(f"{scratch}/in/{name}", "wb") as fh:
            fh.write(data)
    files = read_export_folder(spark, f"{scratch}/in")
    status = {r.file_name: r.status for r in W.workbook_status(W.decode_exports(files)).collect()}
    assert status == {"a_Kahoot.xlsx": "ok", "empty_Kahoot.xlsx": "not_zip", "_b_Kahoot.xlsx": "not_zip", ".c_Kahoot.xlsx": "not_zip"}
