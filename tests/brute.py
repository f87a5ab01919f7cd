"""Row-at-a-time reimplementations used to check the Spark jobs on small data."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb

KEYS = ["id", "seller_id", "buyer_id", "category", "product_type"]
LIMITS = {"id": 100, "seller_id": 100, "buyer_id": 100, "category": 100,
          "product_type": 50, "discount_code": 50}


def rows(path: str, sql: str = "SELECT * FROM t") -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def text(value):
    """The text Spark's JSON reader gives a field read as string."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(value, separators=(",", ":"))


def money(value) -> Decimal | None:
    raw = text(value)
    if raw is None:
        return None
    try:
        d = Decimal(raw.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    d = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(d) >= Decimal("100000000"):
        return None
    return d


def parse_time(value, fallback):
    raw = text(value)
    if raw is None:
        return fallback
    try:
        moment = datetime.fromisoformat(raw.strip().replace("Z", "+00:00"))
    except ValueError:
        return fallback
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment


def objects(body: str):
    """List of dict objects, or None for a body that is not an object or array of objects."""
    try:
        parsed = json.loads(body)
    except (ValueError, TypeError):
        return None
    if isinstance(parsed, dict):
        return [parsed]
    if isinstance(parsed, list) and all(isinstance(o, dict) for o in parsed):
        return parsed
    return None


def intake(payload_path: str, ledger_path: str):
    """(accepted rows by id, rejects as (payload_id, position, id, reason))."""
    seen = {}
    for p in rows(payload_path, "SELECT * FROM t WHERE endpoint = 'transaction'"):
        seen.setdefault(p["payload_id"], p)
    stored = {r["id"] for r in rows(ledger_path, "SELECT id FROM t")}
    good, rejects = [], []
    for pid, p in seen.items():
        objs = objects(p["body"])
        if objs is None:
            rejects.append((pid, None, None, "invalid_json"))
            continue
        for pos, o in enumerate(objs):
            fields = {k: text(o.get(k)) for k in KEYS + ["discount_code"]}
            amounts = [money(o.get(k)) for k in ("amount", "commission", "net_to_seller")]
            rate_raw = text(o.get("commission_rate"))
            rate = money(o.get("commission_rate"))
            reason = None
            if any(fields[k] in (None, "") for k in KEYS):
                reason = "missing_field"
            elif any(fields[k] is not None and len(fields[k]) > n for k, n in LIMITS.items()):
                reason = "too_long"
            elif any(a is None for a in amounts) or (rate_raw is not None and rate is None):
                reason = "bad_amount"
            elif any(a < 0 for a in amounts):
                reason = "negative_amount"
            elif rate is not None and (rate < 0 or rate > 100):
                reason = "rate_out_of_range"
            elif amounts[0] < amounts[1] + amounts[2] - 1:
                reason = "unbalanced"
            elif fields["id"] in stored:
                reason = "already_stored"
            if reason:
                rejects.append((pid, pos, fields["id"], reason))
                continue
            code = fields["discount_code"]
            good.append(((p["received_at"], pid, pos), {
                "id": fields["id"], "seller_id": fields["seller_id"],
                "buyer_id": fields["buyer_id"], "category": fields["category"],
                "product_type": fields["product_type"], "gross_amount": amounts[0],
                "commission_amount": amounts[1], "commission_rate": rate,
                "net_to_seller": amounts[2], "discount_code": code if code != "" else None,
                "is_free_trial": text(o.get("is_free_trial")) == "true",
                "created_at": parse_time(o.get("created_at"), p["received_at"]),
            }))
    accepted = {}
    for order, row in sorted(good, key=lambda g: g[0]):
        if row["id"] in accepted:
            rejects.append((order[1], order[2], row["id"], "redelivered"))
        else:
            accepted[row["id"]] = row
    return accepted, rejects


def is_nan(x) -> bool:
    return isinstance(x, float) and math.isnan(x)
