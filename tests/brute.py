"""Rules for dump records in plain Python, used as expectations."""

import re
from collections import defaultdict
from itertools import groupby

WS = " \t\n\r\x0b\x0c"


def records_of(lines) -> dict:
    """{(file_name, record_no): fields} of a table of dump lines."""
    files = defaultdict(dict)
    for row in lines.select("file_name", "line_no", "line").collect():
        files[row.file_name][row.line_no] = row.line.strip(WS)
    records = {}
    for name, numbered in files.items():
        texts = [text for _, text in sorted(numbered.items())]
        runs = [list(run) for is_field, run in groupby(texts, key=lambda text: ":" in text) if is_field]
        for number, run in enumerate(runs, 1):
            records[name, number] = {text.split(":", 1)[0]: text[text.index(":") + 2 :] for text in run}
    return records


def vote_ratio(votes: str) -> float:
    """Helpful votes over all votes, 0 unless both are whole numbers and the second is not 0."""
    parts = [part.strip(" ") for part in votes.split("/")[:2]]
    whole = len(parts) == 2 and all(re.fullmatch("[+-]?[0-9]+", part) for part in parts)
    return int(parts[0]) / int(parts[1]) if whole and int(parts[1]) else 0.0


def is_number(text):
    try:
        float(text)
        return text.strip(WS) == text and text.lower() not in ("nan", "inf", "-inf", "infinity", "+inf")
    except Exception:
        return False


def status(fields):
    if "product/productId" not in fields:
        return "dropped"
    for key in ("product/title", "review/helpfulness", "review/summary", "review/text"):
        if key not in fields:
            return "rejected"
    if "review/score" not in fields or not is_number(fields["review/score"]):
        return "rejected"
    return "valid"


def file_of(url: str) -> str:
    return url.strip(WS).rsplit("/", 1)[-1].strip(WS)
