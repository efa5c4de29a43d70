"""Queries without reference SQL, checked against plain-Python versions of their rules
over the real test tables (sf0.01 and the odd copy with NULLs and repeats)."""

import base64
import datetime as dt
import re

import pytest

from tillroll.operators import reporting as R
from tillroll.operators import transcripts as TR
from tillroll.sources import csv as CSV
from tillroll.sources.tables import TableStore

DIRS = ["sf001", "odd_dir"]


def comments_in(text):
    """The comment under each chart's label, found by walking from one pair of asterisks to the next."""
    start = (text or "").find(R.COMMENTARY_MARKER)
    section = text[start + len(R.COMMENTARY_MARKER):] if start >= 0 else ""
    found = {}
    for file_name, _, label in R.CHARTS:
        at = section.lower().find("**" + label.lower())
        while at >= 0 and file_name not in found:
            colon = section.find(":", at + 2 + len(label))
            if colon >= 0 and section.startswith(":**", colon):
                rest = section[colon + 3:].lstrip()
                stop = rest.find("**", 1)
                while stop >= 0 and not rest[stop + 2:stop + 3].isalpha():
                    stop = rest.find("**", stop + 1)
                comment = (rest if stop < 0 else rest[:stop]).strip()
                if comment:
                    found[file_name] = " ".join(line for line in comment.split("\n") if line)
            at = section.lower().find("**" + label.lower(), at + 1)
    return found


def test_comment_ends_at_any_bold_letter(spark):
    label = R.CHARTS[0][2]
    text = f"{R.COMMENTARY_MARKER}\n**{label}:** Sales rose by **5%** there. **Été** was calm."
    rows = R.extract_commentary(spark.createDataFrame([(1, "all", text)], "run_id long, report_key string, insights string"))
    assert [r.commentary for r in rows.collect()] == ["Sales rose by **5%** there."]


@pytest.mark.parametrize("which", DIRS)
def test_commentary_matches_python(spark, request, which):
    hist = TableStore(spark, request.getfixturevalue(which)).read("insight_history")
    got = {(r.run_id, r.file_name): r.commentary for r in R.extract_commentary(hist).collect()}
    want = {}
    for r in hist.select("run_id", "insights").collect():
        for f, c in comments_in(r.insights).items():
            want[(r.run_id, f)] = c
    assert got == want


@pytest.mark.parametrize("which", DIRS)
def test_inline_images_match_python(spark, request, which):
    store = TableStore(spark, request.getfixturevalue(which))
    docs, assets = store.read("report_markdown"), store.read("chart_assets")
    files = {r.asset_path: bytes(r.content) for r in assets.select("asset_path", "content").collect()}
    got = {r.doc_id: (r.markdown, r.inlined, r.unresolved) for r in R.inline_images(docs, assets).collect()}
    for r in docs.collect():
        text, known, unknown, left = "", 0, 0, r.markdown
        while left:
            before, mark, after = left.partition("![")
            alt, middle, target = after.partition("]")
            path, end, behind = target[1:].partition(")")
            if mark and middle and end and path and target.startswith("("):
                image = path in files
                known, unknown = known + image, unknown + (not image)
                shown = "data:image/png;base64," + base64.b64encode(files[path]).decode() if image else path
                text, left = f"{text}{before}![{alt}]({shown})", behind
            else:
                text, left = text + before + mark[:1], mark[1:] + after
        assert got[r.doc_id] == (text, known, unknown)


_INT, _STORE = re.compile(r"[+-]?[0-9]+"), re.compile(r"-?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _py_line(r):
    f = {k: (None if r[k] is None else r[k].strip()) for k in
         ("store_id", "month", "category", "revenue", "transaction_count", "units_sold")}
    if f["store_id"] is None or not _STORE.fullmatch(f["store_id"]):
        return None
    m = f["month"] or ""
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}", m):
            month = dt.date(int(m[:4]), int(m[5:7]), 1)
        elif re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", m):
            month = dt.date(int(m[:4]), int(m[5:7]), int(m[8:10])).replace(day=1)
        else:
            return None
    except ValueError:
        return None
    if not f["category"]:
        return None
    if f["revenue"] is None or not _DEC.fullmatch(f["revenue"]):
        return None
    if f["transaction_count"] is None or not _INT.fullmatch(f["transaction_count"]):
        return None
    units = f["units_sold"]
    if units not in (None, "") and not _INT.fullmatch(units):
        return None
    return (int(f["store_id"]), month, f["category"], float(f["revenue"]), int(f["transaction_count"]),
            None if units in (None, "") else int(units))


@pytest.mark.parametrize("which", DIRS)
def test_upload_validation_matches_python(spark, request, which):
    lines = TableStore(spark, request.getfixturevalue(which)).read("sales_upload")
    got = {(r.file_name, r.line_number): (None if r.reason else
                                          (r.store_id, r.month, r.category, r.revenue, r.transaction_count,
                                           r.units_sold))
           for r in CSV.validate_sales_lines(lines).collect()}
    want = {}
    for r in lines.collect():
        want[(r.file_name, r.line_number)] = _py_line(r.asDict())
    assert got == want


@pytest.mark.parametrize("which", DIRS)
def test_turn_pairs_match_pandas(spark, request, which):
    msgs = TableStore(spark, request.getfixturevalue(which)).read("chat_messages")
    pdf = msgs.select("session_id", "seq", "message_id", "kind", "blocks").toPandas()
    pdf = pdf.sort_values(["session_id", "seq", "message_id"])
    want = {}
    for sid, g in pdf.groupby("session_id"):
        turn = 0
        for kind, blocks in zip(g["kind"], g["blocks"]):
            blocks = [] if blocks is None else list(blocks)
            text = "".join(b["text"] for b in blocks if b is not None and b["kind"] == "text" and b["text"] is not None)
            if kind == "user" and any(b is not None and b["kind"] == "text" for b in blocks):
                turn += 1
                want[(sid, turn)] = [text, ""]
            elif kind == "assistant" and turn > 0:
                want[(sid, turn)][1] += text
    got = {(r.session_id, r.turn): (r.question, r.response)
           for r in TR.turn_pairs(msgs, partitions=7).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}
