"""Brute-force replays of the change stream in plain Python, for tests only."""

from __future__ import annotations

import json

import duckdb


def load_rows(data_dir: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def load_events(data_dir: str) -> list[dict]:
    return load_rows(data_dir, "convo_changes")


def latest_docs(data_dir: str) -> list[dict]:
    """The highest version of every typed conversation."""
    best = {}
    for row in load_rows(data_dir, "convo_docs"):
        if row["_id"] not in best or row["version"] > best[row["_id"]]["version"]:
            best[row["_id"]] = row
    return list(best.values())


def first_deliveries(events):
    firsts, counts = {}, {}
    for e in events:
        k = e["event_id"]
        counts[k] = counts.get(k, 0) + 1
        if k not in firsts or e["arrived_at"] < firsts[k]["arrived_at"]:
            firsts[k] = e
    return firsts, counts


def _csat(v):
    if isinstance(v, dict):
        v = v.get("$numberLong")
    if isinstance(v, bool) or v is None:
        return None
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


def by_doc(firsts):
    docs = {}
    for e in firsts.values():
        docs.setdefault(e["doc_id"], []).append(e)
    for evs in docs.values():
        evs.sort(key=lambda e: (e["cluster_ts"], e["event_id"]))
    return docs


def replay_state(data_dir: str) -> list[tuple]:
    firsts, _ = first_deliveries(load_events(data_dir))
    out = []
    for doc_id, evs in by_doc(firsts).items():
        doc = None
        for e in evs:
            if e["op"] in ("insert", "replace"):
                d = json.loads(e["full_doc"]) if e["full_doc"] else {}
                doc = {"status": d.get("status"), "csat": _csat(d.get("csat")),
                       "msgs": set(range(len(d.get("messages") or [])))}
            elif e["op"] == "delete":
                doc = None
            elif doc is not None:
                upd = json.loads(e["updated_fields"] or "{}")
                for k, v in upd.items():
                    if k == "status":
                        doc["status"] = v
                    elif k == "csat":
                        doc["csat"] = _csat(v)
                    elif k.startswith("messages."):
                        doc["msgs"].add(int(k.split(".")[1]))
                for k in e["removed_fields"] or []:
                    if k in ("status", "csat"):
                        doc[k] = None
        deleted = doc is None
        out.append((
            doc_id, deleted,
            None if deleted else doc["status"],
            None if deleted else doc["csat"],
            None if deleted else (max(doc["msgs"]) + 1 if doc["msgs"] else 0),
            len(evs), evs[-1]["cluster_ts"],
        ))
    return out


def replay_history(data_dir: str) -> list[tuple]:
    firsts, _ = first_deliveries(load_events(data_dir))
    out = []
    for doc_id, evs in by_doc(firsts).items():
        alive, cur, start = False, None, None
        for e in evs:
            status, sets = None, False
            if e["op"] in ("insert", "replace"):
                status = json.loads(e["full_doc"]).get("status") if e["full_doc"] else None
                sets = True
            elif e["op"] == "update" and alive:
                upd = json.loads(e["updated_fields"] or "{}")
                if "status" in upd:
                    status, sets = upd["status"], True
            if sets:
                if start is None or status != cur:
                    if start is not None:
                        out.append((doc_id, cur, start, e["cluster_ts"]))
                    cur, start = status, e["cluster_ts"]
            elif e["op"] == "delete" and alive and start is not None:
                out.append((doc_id, cur, start, e["cluster_ts"]))
                cur, start = None, None
            if e["op"] in ("insert", "replace"):
                alive = True
            elif e["op"] == "delete":
                alive = False
        if start is not None:
            out.append((doc_id, cur, start, None))
    return out
