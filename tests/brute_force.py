"""Plain-Python statements of what the page-file and fetch-log queries return.

Brute-force versions of the jobs for the tests: slow, single-machine and obvious.
"""

from __future__ import annotations

import re

import pyarrow.parquet as pq

DIGITS = re.compile(r"[0-9]+")


def read(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def page_id(path: str):
    name = path.rsplit("/", 1)[-1]
    return int(name) if DIGITS.fullmatch(name) and int(name) < 2 ** 63 else None


def between(text, start, end):
    if text is None:
        return None
    i = text.find(start)
    if i < 0:
        return None
    j = text.find(end, i + len(start))
    if j < 0:
        return None
    return text[i + len(start):j]


def html_of(content: bytes) -> str:
    return content.decode("utf-8", "replace").replace("\r", "").replace("\n", "")


def record(content: bytes) -> dict:
    html = html_of(content)
    if "Level" not in html:
        return {"levels": "Error", "name": "Error", "components": "Error", "resistant": False, "is_blank": True}
    sr = between(html, "Spell Resistance", "</p>")
    return {"levels": between(html, "<B>Level</b>", "</p"), "name": between(html, "heading'><P>", "<"),
            "components": between(html, "<b>Components</b>", "<"),
            "resistant": bool(sr is not None and "yes" in sr), "is_blank": False}


def file_records(folder: str) -> list[dict]:
    out = []
    for f in read(folder, "page_files"):
        pid = page_id(f["path"])
        if pid is None:
            continue
        out.append({"path": f["path"], "page_id": pid, "modified_at": f["modified_at"], **record(f["content"])})
    return out


def records(folder: str) -> dict[int, dict]:
    best: dict[int, dict] = {}
    for r in file_records(folder):
        cur = best.get(r["page_id"])
        if cur is None or (r["modified_at"], r["path"]) > (cur["modified_at"], cur["path"]):
            best[r["page_id"]] = r
    return best


def class_level(levels, cls):
    if levels is None:
        return None
    key = cls + " "
    i = levels.find(key)
    if i < 0 or i + len(key) >= len(levels):
        return None
    return levels[i + len(key)]


def flagship(rec) -> bool:
    return (not rec["is_blank"] and rec["components"] == " V" and rec["levels"] is not None
            and "sorcerer" in rec["levels"] and class_level(rec["levels"], "sorcerer/wizard") in "1234"
            and class_level(rec["levels"], "sorcerer/wizard") is not None)


def flagship_sql(rec) -> bool:
    return (not rec["is_blank"] and rec["components"] == " V" and rec["levels"] is not None
            and any(f"sorcerer/wizard {k}" in rec["levels"] for k in "1234"))


def search_matches(rec, s) -> bool:
    if rec["is_blank"]:
        return False
    if s["components"] is not None and rec["components"] != s["components"]:
        return False
    if s["levels"] is not None and len(s["levels"]) == 0:
        return False
    if s["class_name"] is not None:
        levels = rec["levels"]
        if levels is None or (s["class_name"] + " ") not in levels:
            return False
        if s["levels"] is not None and class_level(levels, s["class_name"]) not in s["levels"]:
            return False
    return True
