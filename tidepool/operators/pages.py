"""Rows of ranking tables in stored web pages, parsed on executors."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from tidepool.functions.shipping import ship_by_value

ship_by_value(__name__)

DEFAULT_HEADER_TERMS = ["rank", "name", "followers"]
NAME_MARKER = re.compile(r"\s*[@(（|/]")


class _Tables(HTMLParser):
    """Collects tables as rows of cells; each cell keeps its text, heading text and link text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self._stack = [], []
        self._cell = None
        self._in = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._stack.append([])
        elif tag == "tr" and self._stack:
            self._stack[-1].append([])
        elif tag in ("td", "th") and self._stack and self._stack[-1]:
            self._cell = {"text": "", "heading": "", "link": ""}
        elif tag in ("h1", "h2", "h3", "h4", "h5", "h6", "strong") and self._cell is not None:
            self._in = "heading"
        elif tag == "a" and self._cell is not None:
            self._in = "link"

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self._cell is not None and self._stack and self._stack[-1]:
            self._stack[-1][-1].append({k: v.strip() for k, v in self._cell.items()})
            self._cell = None
        elif tag in ("h1", "h2", "h3", "h4", "h5", "h6", "strong", "a"):
            self._in = None
        elif tag == "table" and self._stack:
            self.tables.append(self._stack.pop())

    def handle_data(self, data):
        if self._cell is not None:
            self._cell["text"] += data
            if self._in:
                self._cell[self._in] += data


def _count(text: str) -> int | None:
    digits = re.sub(r"[^0-9]", "", text or "")
    if not digits:
        return None
    mult = 10_000 if "万" in text else 1
    return int(digits) * mult


def ranking_rows(html: str, header_terms: list[str]) -> list[tuple[int | None, str | None, int | None]]:
    """(rank, name, count) for the data rows of the first table holding all header terms."""
    p = _Tables()
    try:
        p.feed(html or "")
    except Exception:  # malformed markup gives no rows
        return []
    for table in p.tables:
        text = " ".join(c["text"] for row in table for c in row).lower()
        if not all(t.lower() in text for t in header_terms):
            continue
        out = []
        for row in table:
            if len(row) < 3 or all(not c["text"] for c in row):
                continue
            rank = _count(row[0]["text"])
            if rank is None:
                continue
            cell = row[1]
            name = cell["heading"] or cell["link"] or NAME_MARKER.split(cell["text"])[0].strip() or None
            out.append((rank, name, _count(row[2]["text"])))
        return out
    return []


def html_table_rows(pages: DataFrame, header_terms: list[str] = DEFAULT_HEADER_TERMS) -> DataFrame:
    def run(batches):
        for pdf in batches:
            rows = [(pid, url, *r) for pid, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"])
                    for r in ranking_rows(html, header_terms)]
            yield pd.DataFrame(rows, columns=["page_id", "url", "rank", "name", "followers"]).astype(
                {"rank": "Int64", "followers": "Int64"})

    return pages.select("page_id", "url", "html").mapInPandas(
        run, "page_id bigint, url string, rank bigint, name string, followers bigint")
