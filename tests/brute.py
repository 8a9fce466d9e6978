"""Plain-Python statements of the page and record rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import duckdb

from tagmart.schemas import RECORD_FIELDS

BOOL_FIELDS = {"remote", "hybrid"}
STRING_LIST_FIELDS = {"employment_statuses", "technology_slugs"}


def table(root: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _text(v):
    """The text of a value whose numbers were read as text; an object or array has none."""
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else None


def record(elem) -> dict:
    if not isinstance(elem, dict):
        return {f: None for f in RECORD_FIELDS}
    out = {}
    for f in RECORD_FIELDS:
        v = elem.get(f)
        if f in BOOL_FIELDS:
            out[f] = v if isinstance(v, bool) else None
        elif f in STRING_LIST_FIELDS:
            out[f] = tuple(_text(x) for x in v) if isinstance(v, list) else None
        elif f == "sources":
            out[f] = (
                tuple((_text(x.get("provider")),) if isinstance(x, dict) else None for x in v) if isinstance(v, list) else None
            )
        else:
            out[f] = _text(v)
    return out


def parse_body(body: str):
    try:
        doc = json.loads(body, parse_int=str, parse_float=str)
    except (ValueError, TypeError):
        return False, None, None
    if not isinstance(doc, dict):
        return False, None, None
    data = doc.get("data")
    meta = doc.get("metadata")
    cursor = _text(meta.get("next_cursor")) if isinstance(meta, dict) else None
    return True, (data if isinstance(data, list) else None), cursor


def utc(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def records(root: str) -> list[dict]:
    """Every record of every usable page, with lineage."""
    out = []
    for p in table(root, "api_responses"):
        if p["status"] != 200:
            continue
        readable, data, _ = parse_body(p["body"])
        if not readable or data is None:
            continue
        fetched = utc(p["fetched_at"])
        for i, e in enumerate(data):
            r = record(e)
            r.update(
                response_id=p["response_id"], run_id=p["run_id"], search_id=p["search_id"],
                page_number=p["page_number"], fetched_at=fetched, ingest_date=fetched.date(), position=i,
            )
            out.append(r)
    return out


def recency(r: dict):
    return (r["fetched_at"], r["search_id"], r["page_number"], r["position"], r["response_id"])


def latest_by_id(recs: list[dict]) -> dict:
    best: dict = {}
    for r in recs:
        k = r["id"]
        if k not in best or recency(r) > recency(best[k]):
            best[k] = r
    return best


def tags_of(slugs) -> list[str]:
    joined = ",".join(x for x in (slugs or []) if x is not None)
    return [t.strip(" ") for t in joined.split(",")]
