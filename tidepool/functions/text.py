"""Text patterns: tags, mentions, letter runs, company-name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag grammars.  "word": '#' then Unicode letters, digits or underscore.
# "delimited": '#' then everything up to white space (U+3000 included) or the next '#'.
TAG_PATTERNS = {
    "word": r"#[\p{L}\p{N}_]+",
    "delimited": r"(?U)#[^\s#]+",
}
MENTION_PATTERN = r"@[\p{L}\p{N}_]+"
LETTER_RUN_PATTERN = r"\p{L}+"

# Addressee suffixes that end the company part of a deal title, and the legal
# forms removed from a company name, written exactly as they occur.
TITLE_SUFFIXES = ["様", "御中", "_"]
LEGAL_FORMS = ["株式会社", "有限会社", "合同会社", "(株)", "（株）", "Inc.", "Co.,Ltd."]
NAME_BRACKETS = "()（）"


def extract_all(col: Column | str, pattern: str) -> Column:
    """Every match of ``pattern`` in order; NULL text gives an empty array."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_extract_all(col, F.lit(pattern), 0), F.array().cast("array<string>"))


def _alternation(words: list[str]) -> str:
    escaped = []
    for w in words:
        escaped.append("".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in w))
    return "|".join(escaped)


def company_name_key(col: Column | str, from_title: bool = False) -> Column:
    """Normalised company match key.

    A deal title is first cut before the earliest addressee suffix.  Then all
    white space (U+3000 included) goes, then legal forms until none is left, then
    brackets, and again until nothing changes, so a key gives itself.  An empty
    result gives NULL.
    """
    col = F.col(col) if isinstance(col, str) else col
    x = col
    if from_title:
        x = F.regexp_replace(x, "(?s)(" + _alternation(TITLE_SUFFIXES) + ").*$", "")
    forms, brackets = _alternation(LEGAL_FORMS), "[" + "".join("\\" + c for c in NAME_BRACKETS) + "]"

    def shorter(name: Column) -> Column:
        return F.when(name.rlike(forms), F.regexp_replace(name, forms, "")).otherwise(F.regexp_replace(name, brackets, ""))

    x = F.regexp_replace(F.regexp_replace(x, r"(?U)\s+", ""), forms, "")
    # Few names hold anything more; each further step makes such a name shorter.
    more = F.aggregate(F.sequence(F.lit(1), F.length(x)), x, lambda name, _: shorter(name))
    return F.nullif(F.when(x.rlike(f"{forms}|{brackets}"), more).otherwise(x), F.lit(""))


def contains_any(col: Column | str, terms: list[str], ignore_case: bool = False) -> Column:
    """True when the text holds any term as a literal substring; NULL text gives false."""
    col = F.col(col) if isinstance(col, str) else col
    if ignore_case:
        col = F.lower(col)
        terms = [t.lower() for t in terms]
    cond = F.lit(False)
    for t in terms:
        cond = cond | F.coalesce(col.contains(F.lit(t)), F.lit(False))
    return cond
