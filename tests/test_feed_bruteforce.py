"""Feed and capture-scan jobs against plain-Python versions over the same tables."""

import collections
import json
import re

import pyarrow.parquet as pq
import pytest

from tastebase.plans import jobs


@pytest.fixture(scope="module")
def feed_rows(medium):
    rows = {}
    for r in pq.read_table(f"{medium}/item_feed.parquet").to_pylist():
        rows.setdefault(r["feed_id"], r)
    return rows


def _loads(s):
    try:
        return json.loads(s)
    except (TypeError, ValueError):
        return None


def _sheet(rec):
    return rec.get("SHEET") if isinstance(rec, dict) and isinstance(rec.get("SHEET"), str) else None


def test_conform_values(spark, medium, feed_rows):
    want = []
    for fid, r in feed_rows.items():
        rec = _loads(r["record"])
        if not isinstance(rec, dict):
            continue
        for key, value in rec.items():
            if isinstance(value, (list, dict)):
                continue
            text = None if value is None else (json.dumps(value) if not isinstance(value, str) else value)
            if key in ("rating", "latitude", "longitude"):
                out = None if text is None or text.strip() in ("", "None") else text
            else:
                out = "" if text is None or text == "None" else text.replace("\\", "")
            want.append((fid, key, out))
    got = [tuple(r) for r in jobs.conform_values(spark, medium).collect()]
    assert collections.Counter(got) == collections.Counter(want)


def test_evolve_schema(spark, medium, feed_rows):
    stored = spark.read.parquet(f"{medium}/restaurants.parquet")
    keys = set()
    for r in feed_rows.values():
        rec = _loads(r["record"])
        if _sheet(rec) == "restaurants":
            keys |= {re.sub("[^A-Za-z0-9]", "_", k.strip()) for k in rec}
    keys.discard("SHEET")
    types = {f.name: f.dataType.simpleString() for f in stored.schema.fields}
    want = {(k, types.get(k, "string"), k not in types) for k in keys | set(types)}
    got = {tuple(r) for r in jobs.evolve_schema(spark, medium).collect()}
    assert got == want


def test_upsert_by_uuid(spark, medium, feed_rows):
    def as_double(v):
        try:
            return float(v)
        except (TypeError, ValueError):
            return None
    winners = {}
    for fid in sorted(feed_rows):
        rec = _loads(feed_rows[fid]["record"])
        if _sheet(rec) == "restaurants" and rec.get("uuid") is not None:
            winners[rec["uuid"]] = (rec.get("provider"), rec.get("name"), rec.get("address"), as_double(rec.get("rating")))
    stored = pq.read_table(f"{medium}/restaurants.parquet").to_pylist()
    want = []
    for r in stored:
        w = winners.get(r["uuid"])
        want.append((r["id"], r["uuid"]) + (w if w else (r["provider"], r["name"], r["address"], r["rating"])))
    top = max(r["id"] for r in stored)
    stored_uuids = {r["uuid"] for r in stored}
    last_feed = {}
    for fid in sorted(feed_rows):
        rec = _loads(feed_rows[fid]["record"])
        if _sheet(rec) == "restaurants" and rec.get("uuid") is not None:
            last_feed[rec["uuid"]] = fid
    fresh = sorted((last_feed[u], u) for u in winners if u not in stored_uuids)
    for k, (_, u) in enumerate(fresh, start=1):
        want.append((top + k, u) + winners[u])
    got = [(r.id, r.uuid, r.provider, r.name, r.address, r.rating) for r in jobs.upsert_by_uuid(spark, medium).collect()]
    assert collections.Counter(got) == collections.Counter(want)


JSON_KINDS = {("grubhub", "suggest"), ("grubhub", "geocode"), ("grubhub", "search"), ("grubhub", "detail"),
              ("ubereats", "suggest"), ("ubereats", "search"), ("tripadvisor", "suggest"), ("yelp_com", "search")}


@pytest.fixture(scope="module")
def caps(medium):
    return pq.read_table(f"{medium}/captures.parquet").to_pylist()


def test_scan_json_captures(spark, medium, caps):
    want = []
    for c in caps:
        if (c["provider"], c["kind"]) not in JSON_KINDS:
            continue
        pairs = []

        def hook(p, pairs=pairs):
            pairs.append(len(p))
            return dict(p)
        doc = None
        ok = c["status"] == 200 and c["body"] is not None
        if ok:
            try:
                doc = json.loads(c["body"], object_pairs_hook=hook)
            except ValueError:
                ok = False
        top = ("object" if isinstance(doc, dict) else "array" if isinstance(doc, list) else None) if ok else None
        n = (pairs[-1] if top == "object" else len(doc) if top == "array" else None) if ok else None
        want.append((c["capture_id"], c["provider"], c["kind"], ok, top, n))
    got = [tuple(r) for r in jobs.scan_json_captures(spark, medium).collect()]
    assert collections.Counter(got) == collections.Counter(want)


def test_extract_embedded_json(spark, medium, caps):
    want = []
    for c in caps:
        if c["kind"] != "detail" or c["body"] is None:
            continue
        b = c["body"]
        found = []
        if c["provider"] == "tripadvisor" and "pageManifest:" in b and "};" in b.split("pageManifest:", 1)[1]:
            found.append(("page_manifest", b.split("pageManifest:", 1)[1].split("};")[0]))
        if c["provider"] == "ubereats":
            m = re.search(r'<(\w+)\b[^>]*\sid="main-content"[^>]*>(?:(?!</\1>).)*?<script\b[^>]*>(.*?)</script>', b, re.S)
            if m:
                found.append(("json_ld", m.group(2)))
            m = re.search(r'<script\b[^>]*\sid="__REACT_QUERY_STATE__"[^>]*>(.*?)</script>', b, re.S)
            if m:
                found.append(("query_state", m.group(1).replace("\\u0022", '"')))
        for source, payload in found:
            want.append((c["capture_id"], source, payload, _loads(payload) is not None))
    got = [tuple(r) for r in jobs.extract_embedded_json(spark, medium).collect()]
    assert collections.Counter(got) == collections.Counter(want)


def _is_error(c):
    body = c["body"] or ""
    return c["status"] == 503 or bool(
        re.search(r"<h1\b[^>]*>\s*This page is not available\s*</h1>", body)
        or re.search(r"<p\b[^>]*>\s*Oops! Something went wrong\. Please try again\.\s*</p>", body))


def test_quarantine_records(spark, medium, caps):
    details = [c for c in caps if c["kind"] == "detail" and c["status"] == 200 and not _is_error(c)]
    want = {}
    for c in details:
        body = c["body"] or ""
        if c["provider"] == "google_restaurant":
            seg = next((s for s in c["final_url"].split("/") if "@" in s), None)
            try:
                float(seg.split(",")[0].replace("@", "")), float(seg.split(",")[1])
                coords = True
            except (AttributeError, IndexError, ValueError):
                coords = False
            rating = re.search(r'<div\b[^>]*class="[^"]*fontDisplayLarge[^"]*"[^>]*>([^<]*)', body)
            try:
                numeric = rating is not None and float(rating.group(1).strip()) is not None
            except ValueError:
                numeric = False
            complete = ("<h1" in body and re.search(r'<button\b[^>]*data-item-id="address"[^>]*aria-label="', body)
                        and numeric and coords)
            if not complete:
                want[c["capture_id"]] = "google_incomplete"
        elif c["provider"] == "tripadvisor":
            if not re.search(r"define\('page-model'.*?\"session\"\s*:\s*\{[^{}]*\"uid\"\s*:\s*(\"[^\"]+\"|[1-9])",
                             body, re.S):
                want[c["capture_id"]] = "tripadvisor_no_session"
        elif c["provider"] == "grubhub" and _loads(c["body"]) is None:
            want[c["capture_id"]] = "unparseable"
    per_url = collections.defaultdict(list)
    for c in details:
        if c["provider"] == "ubereats":
            m = re.search(r'id="main-content"[^>]*>(?:(?!</main>).)*?<script[^>]*>(.*?)</script>', c["body"] or "",
                          re.S)
            per_url[c["url"]].append((c["capture_id"], m is not None and _loads(m.group(1)) is not None))
    for url, seen in per_url.items():
        bad = [cid for cid, ok in seen if not ok]
        if len(bad) >= 3 and all(not ok for _, ok in seen):
            for cid in bad:
                want[cid] = "ubereats_unparseable"
    got = {r.capture_id: r.reason for r in jobs.quarantine_records(spark, medium).collect()}
    assert got == want and want


def test_listings_without_details_and_unmatched_places(spark, medium, caps):
    found = collections.defaultdict(set)
    for c in caps:
        if c["kind"] != "search" or c["status"] != 200:
            continue
        doc = _loads(c["body"])
        if doc is None:
            continue
        if c["provider"] == "grubhub":
            keys = [str(r["restaurant_id"]) for r in doc.get("results") or []]
        elif c["provider"] == "yelp_com":
            keys = list(doc["searchPageProps"]["rightRailProps"]["searchMapProps"]["hovercardData"])
        elif c["provider"] == "ubereats":
            keys = [i["store"]["storeUuid"] for i in doc["data"]["feedItems"] if i.get("store")]
        else:
            continue
        for k in keys:
            found[(c["provider"], k)].add(c["capture_id"])
    detailed = {(c["provider"], c["parent_key"]) for c in caps if c["kind"] == "detail" and c["status"] == 200}
    want = {(p, k, min(ids), len(ids)) for (p, k), ids in found.items() if (p, k) not in detailed}
    got = {tuple(r) for r in jobs.listings_without_details(spark, medium).collect()}
    assert got == want

    matched = {(r.provider, r.place) for r in jobs.match_start_places(spark, medium).collect()}
    places = {(r["provider"], r["place"]) for r in pq.read_table(f"{medium}/start_places.parquet").to_pylist()
              if r["provider"] in ("grubhub", "ubereats", "tripadvisor")}
    counts = collections.Counter((c["provider"], c["start_place"]) for c in caps if c["kind"] == "suggest")
    want = {(p, place, counts.get((p, place), 0)) for p, place in places - matched}
    got = {tuple(r) for r in jobs.unmatched_start_places(spark, medium).collect()}
    assert got == want and want
