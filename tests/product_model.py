"""A sequential, single-machine model of the product API, used as the brute-force
reference for the distributed replay: requests are applied one by one in seq order
to a Python dict."""

from __future__ import annotations

import json

ROUTES = {("GET", "/health"): "health", ("GET", "/product"): "get", ("GET", "/products"): "scan",
          ("POST", "/product"): "put", ("PATCH", "/product"): "patch", ("DELETE", "/product"): "delete"}


def _obj(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def classify(r: dict) -> dict:
    route = ROUTES.get((r["httpMethod"], r["path"]), "not_found")
    out = {"seq": r["seq"], "route": route, "productId": None, "update_key": None, "update_value": None,
           "body_ok": None, "valid": False}
    if route == "get":
        qp = r.get("queryStringParameters") or {}
        out["productId"] = dict(qp).get("productId") if qp else None
    if route in ("put", "patch", "delete"):
        body = _obj(r.get("body"))
        out["body_ok"] = body is not None
        if body is not None:
            pid = body.get("productId")
            out["productId"] = pid if isinstance(pid, str) else None
            out["_body"] = body
            if route == "patch":
                k = body.get("updateKey")
                out["update_key"] = k if isinstance(k, str) else None
                if "updateValue" in body:
                    out["update_value"] = json.dumps(body["updateValue"])
                out["valid"] = (out["productId"] is not None and out["update_key"] is not None
                                and out["update_key"] != "productId" and "updateValue" in body)
            else:
                out["valid"] = out["productId"] is not None
    return out


def replay(items: dict[str, dict], reqs: list[dict], ops=("put", "patch", "delete"), as_of=None, replies=None):
    """Apply requests in seq order; returns (final store, outcomes, change feed).

    ``replies``, if given, gets (seq, status, reply body as JSON text, item count of scans)."""
    st = {k: dict(v) for k, v in items.items()}
    outcomes, feed = [], []
    for r in sorted(reqs, key=lambda x: x["seq"]):
        if as_of is not None and r["seq"] > as_of:
            continue
        c = classify(r)
        route, pid = c["route"], c["productId"]
        status = 404 if route == "not_found" else 200
        found, size = {"productId": pid, **st[pid]} if pid in st else None, len(st)
        if route == "get":
            status = 400 if pid is None else (200 if pid in st else 404)
        elif route in ("put", "patch", "delete"):
            status = 200 if c["valid"] else 400
            if c["valid"] and route in ops:
                before = st.get(pid)
                before_j = None if before is None else json.dumps({"productId": pid, **before})
                if route == "put":
                    st[pid] = {k: v for k, v in c["_body"].items() if k != "productId"}
                elif route == "patch":
                    st.setdefault(pid, {})[c["update_key"]] = c["_body"]["updateValue"]
                else:
                    st.pop(pid, None)
                after = st.get(pid)
                after_j = None if after is None else json.dumps({"productId": pid, **after})
                feed.append((r["seq"], pid, route, before_j, after_j))
        outcomes.append((r["seq"], route, pid, status))
        if replies is not None:
            body = None
            if route == "not_found":
                body = "Not found"
            elif route == "get" and pid is not None:
                body = found or {"Message": f"ProductId: {pid} not found"}
            elif c["valid"]:
                name, member, value = {
                    "put": ("SAVE", "Item", c["_body"]), "delete": ("DELETE", "deletedItem", found),
                    "patch": ("UPDATE", "UpdatedAttributes", {c["update_key"]: c["_body"].get("updateValue")})}[route]
                body = {"Operation": name, "Message": "SUCCESS", member: value}
            replies.append((r["seq"], status, None if body is None else json.dumps(body), size if route == "scan" else None))
    return st, outcomes, feed


def store_rows(st: dict[str, dict]) -> list[tuple]:
    rows = []
    for pid, attrs in st.items():
        if not attrs:
            rows.append((pid, None, None))
        for k, v in attrs.items():
            rows.append((pid, k, json.dumps(v)))
    return rows


def load(root: str):
    import duckdb
    con = duckdb.connect()
    items = {}
    for pid, item in con.execute(f"SELECT productId, item FROM '{root}/product_items.parquet'").fetchall():
        d = json.loads(item)
        items[pid] = {k: v for k, v in d.items() if k != "productId"}
    cols = ["seq", "httpMethod", "path", "queryStringParameters", "body"]
    reqs = [dict(zip(cols, r)) for r in con.execute(
        f"SELECT {', '.join(cols)} FROM '{root}/product_requests.parquet'").fetchall()]
    return items, reqs
