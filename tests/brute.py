"""Plain-Python versions of the record rules, for checking the Spark jobs on small tables."""

from __future__ import annotations

import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


def table(folder: str, name: str):
    return pq.read_table(os.path.join(folder, name + ".parquet")).to_pylist()


def as_object(text):
    """The parsed line when it is one JSON object, else None."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def truthy(v) -> bool:
    return bool(v)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def path_partition(path: str):
    segs = path.replace("\\", "/").split("/")
    d = next((s for s in segs if s.startswith("date=")), None)
    h = next((s for s in segs if s.startswith("hour=")), None)
    if d is None or h is None:
        return None, None
    dv, hv = d[5:], h[5:]
    date = dv if re.fullmatch(r"\d{4}-\d{2}-\d{2}", dv) else None
    hour = int(hv) if re.fullmatch(r"[0-9]+", hv) and 0 <= int(hv) <= 23 else None
    return date, hour


# Same pattern as the library's email rule: local part, "@", domain, dot, TLD of 2+ letters.
EMAIL = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")
DECIMAL = re.compile(r"[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*")


def customer_errors(line):
    obj = as_object(line)
    if obj is None:
        return ["Invalid JSON"]
    errs = [f"Missing required field: {f}" for f in ["id", "first_name", "last_name", "email"] if not obj.get(f)]
    email = obj.get("email")
    if email and not (isinstance(email, str) and EMAIL.fullmatch(email)):
        errs.append("Invalid email format")
    return errs


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.fullmatch(v):
        return float(v)
    return None


def product_errors(line):
    obj = as_object(line)
    if obj is None:
        return ["Invalid JSON"]
    errs = [f"Missing required field: {f}" for f in ["sku", "name", "price", "category", "popularity"]
            if obj.get(f) is None]
    for f, fmt, pos in [("price", "Invalid price format", "Price must be positive"),
                        ("popularity", "Invalid popularity format", "Popularity must be greater than 0")]:
        if obj.get(f) is None:
            continue
        n = _number(obj[f])
        if n is None or n != n or n in (float("inf"), float("-inf")):
            errs.append(fmt)
        elif n <= 0:
            errs.append(pos)
    return errs


def erasure_errors(line):
    obj = as_object(line)
    if obj is None:
        return ["Invalid JSON"]
    email = obj.get("email")
    errs = [] if obj.get("customer-id") or email else ["Erasure request must include at least one of customer-id or email"]
    if email and not (isinstance(email, str) and EMAIL.fullmatch(email)):
        errs.append("Invalid email format")
    return errs


FIELDS = ["transaction_id", "customer_id", "sku", "quantity", "total_cost"]


def record(line):
    """The line as one object of strict JSON, with exact numbers, else None."""
    def no_constant(name):
        raise ValueError(name)

    try:
        v = json.loads(line, parse_float=Decimal, parse_constant=no_constant)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def amount(v):
    """A JSON number or numeric string as a decimal, else None."""
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return Decimal(v)
    return Decimal(v.strip(" \t\r\n")) if isinstance(v, str) and DECIMAL.fullmatch(v) else None


def transaction_id(rec):
    for key in ("transaction_id", "id"):
        if key in rec:
            return rec[key], True
    for key, v in rec.items():
        if key.endswith("id") and isinstance(v, str):
            return v, True
    return None, False


def customer_id(rec):
    if "customer_id" in rec:
        return rec["customer_id"]
    if isinstance(rec.get("customer"), dict) and "id" in rec["customer"]:
        return rec["customer"]["id"]
    if "user_id" in rec:
        return rec["user_id"]
    return next((v for k, v in rec.items() if k.startswith(("customer", "user")) and isinstance(v, str)), "unknown")


def items_of(rec):
    purchases = rec.get("purchases")
    for name, found in (("purchases", purchases.get("products") if isinstance(purchases, dict) else None), ("items", rec.get("items"))):
        if isinstance(found, list) and found:
            return name, found
    return None, []


def first_item(items):
    item = items[0] if isinstance(items[0], dict) else {}
    count = item.get("quantity", 1)
    total = item.get("total", 0)
    if "total" not in item and "price" in item:
        price, n = amount(item["price"]), amount(count)
        total = None if price is None or n is None else price * n
    return item.get("sku") or item.get("product_id") or "unknown", count, total


def flat(rec):
    return rec["sku"], rec.get("quantity", 1), rec.get("total_cost", rec.get("price", 0))


def normalized(rec):
    """The five fields, or None where the structure is unknown."""
    if all(f in rec for f in FIELDS):
        return [rec[f] for f in FIELDS]
    found, resolved = transaction_id(rec)
    items = items_of(rec)[1]
    if not resolved or not (items or "sku" in rec):
        return None
    return [found, customer_id(rec), *(first_item(items) if items else flat(rec))]


def arrival(row):
    return int(row["feed_hour"]), len(row["feed_hour"]), row["source_path"], row["line_no"]


def in_hours(row):
    return re.fullmatch("[0-9]+", row["feed_hour"] or "") is not None and int(row["feed_hour"]) <= 23


def prices_by_day(products, store, dates):
    """date -> sku -> price: the day's last records, or the snapshot as the day began where there are none."""
    rows = sorted((r for r in products if in_hours(r)), key=lambda r: (r["feed_date"], arrival(r)))
    out, snapshot, at = {}, {r["sku"]: r["price"] for r in store}, 0
    for date in sorted(dates):
        while at < len(rows) and rows[at]["feed_date"] < date:
            rec = record(rows[at]["line"])
            if not product_errors(rows[at]["line"]):
                snapshot[as_text(rec["sku"])] = amount(rec["price"]).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            at += 1
        day = [record(r["line"]) for r in rows if r["feed_date"] == date]
        day = {as_text(rec["sku"]): rec.get("price") for rec in day if rec and rec.get("sku")}
        out[date] = day or dict(snapshot)
    return out


def money(v):
    whole, _, places = f"{v:f}".partition(".")
    return f"{whole}.{places.rstrip('0').ljust(2, '0')}"


def cost_error(price, count, total):
    """None when the total is right, else the message."""
    price, count, total = amount(price), amount(count), amount(total)
    if None in (price, count, total):
        return "Invalid cost or quantity format"
    if abs(price * count - total) <= Decimal("0.01"):
        return None
    return f"Total cost {money(total)} does not match expected cost {money(price * count)}"


def transaction_errors(fields, prices):
    """Errors of one normalised transaction, given the prices of its day."""
    missing = [f"Missing required field: {f}" for f, v in zip(FIELDS, fields) if v is None]
    sku = as_text(fields[2])
    if missing or sku not in prices:
        return missing
    error = cost_error(prices[sku], fields[3], fields[4])
    return [error] if error else []
