"""Plain-Python versions of the parsing rules, used as independent oracles.

They assemble each archive's whole text (fine for test-sized tables), split
it into records line by line and read tags with Python's own regex engine.
"""

from __future__ import annotations

import re

import pyarrow.parquet as pq

TAGS = ["Event", "White", "Black", "Result", "UTCDate", "UTCTime", "WhiteElo",
        "BlackElo", "ECO", "Opening", "TimeControl", "Termination"]
COLS = ["event_tag", "white", "black", "result", "utc_date", "utc_time", "white_elo",
        "black_elo", "eco", "opening", "time_control", "termination"]
LINE = re.compile(r'^\[([A-Za-z0-9_]+) "(.*)"\][ \t]*\r?$')


def archive_texts(chunks_path: str) -> dict[str, str]:
    rows = pq.read_table(chunks_path, columns=["archive", "seq", "body"]).to_pylist()
    seen = {}
    for r in rows:
        seen[(r["archive"], r["seq"])] = r["body"]
    texts: dict[str, list[tuple[int, str]]] = {}
    for (a, s), b in seen.items():
        texts.setdefault(a, []).append((s, b))
    return {a: "".join(b for _, b in sorted(v)) for a, v in texts.items()}


def split_records(text: str) -> list[str]:
    records, cur = [], None
    for i, line in enumerate(text.split("\n")):
        start = line.startswith("[Event ") or (i == 0 and line.startswith("\uFEFF[Event "))
        if start:
            if cur is not None:
                records.append("\n".join(cur))
            cur = [line]
        elif cur is not None:
            cur.append(line)
    if cur is not None:
        records.append("\n".join(cur))
    return records


def tags_of(record: str, wanted=TAGS + ["Site"]) -> dict[str, str | None]:
    found: dict[str, str] = {}
    for line in record.split("\n"):
        m = LINE.match(line)
        if m and m.group(1) not in found:
            found[m.group(1)] = m.group(2)
    return {t: found.get(t) for t in wanted}


def records(chunks_path: str) -> list[dict]:
    """All records in ordinal order: archive, ordinal, and the tag columns."""
    out = []
    texts = archive_texts(chunks_path)
    for a in sorted(texts, key=lambda s: s.encode("utf-8")):
        for rec in split_records(texts[a]):
            t = tags_of(rec)
            row = {"archive": a, "ordinal": len(out), "site": t["Site"]}
            row.update({c: t[g] for g, c in zip(TAGS, COLS)})
            out.append(row)
    return out


def event_class(e):
    if e is None:
        return None
    return e[6:].split(" ")[0]


def winner(r):
    if r is None:
        return None
    return {"1-0": "W", "0-1": "B"}.get(r, "D")


STANDARD = {"Classical", "Bullet", "Blitz", "Rapid"}


def games_rows(recs):
    out = []
    for r in recs:
        cls = event_class(r["event_tag"])
        if all(r[c] is not None for c in COLS) and cls in STANDARD:
            out.append((cls, r["white"], r["black"], winner(r["result"]), r["white_elo"],
                        r["black_elo"], r["eco"], r["opening"], r["time_control"],
                        r["utc_date"], r["utc_time"], r["termination"]))
    return out
