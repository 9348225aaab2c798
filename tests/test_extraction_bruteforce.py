"""JSON extractors against plain-Python extraction of the same stored captures."""

import hashlib
import json
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from tastebase.plans import jobs


def _captures(tables):
    return pq.read_table(f"{tables}/captures.parquet").to_pylist()


def _loads(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def _r(x):
    return None if x is None else round(float(x), 6)


def _origin(url):
    scheme, rest = url.split("://", 1)
    return f"{scheme}://{rest.split('/')[0].split('?')[0].split('#')[0]}"


@pytest.fixture(scope="module")
def rows(small):
    return _captures(small)


def test_grubhub_listings(spark, small, rows):
    want = []
    for c in rows:
        if c["provider"] != "grubhub" or c["kind"] != "search" or c["status"] != 200:
            continue
        doc = _loads(c["body"])
        if doc is None:
            continue
        for pos, r in enumerate(doc.get("results") or []):
            a = r.get("address") or {}
            addr = (f"{a.get('street_address') or ''} {a.get('address_locality') or ''}, "
                    f"{a.get('address_region') or ''} {a.get('postal_code') or ''}").replace("Address:", "").strip()
            rating = (r.get("ratings") or {}).get("rating_bayesian10_point")
            lat = a.get("latitude")
            img = r.get("media_image")
            want.append((c["capture_id"], pos, str(r["restaurant_id"]), r["name"], addr, _r(rating),
                         tuple(r.get("cuisines") or []),
                         f"{_origin(c['url'])}/restaurant/{r['merchant_url_path']}/{r['restaurant_id']}",
                         _r(lat if lat is not None else c["centre_lat"]), r.get("description") or "",
                         (f"{img['base_url']}{img['public_id']}.{img['format']}",) if img else ("",)))
    got = [(r.capture_id, r.pos, r.uuid, r.name, r.address, _r(r.rating), tuple(r.types), r.url, _r(r.latitude),
            r.description, tuple(r.images)) for r in jobs.grubhub_listings(spark, small).collect()]
    assert sorted(got) == sorted(want) and want


def test_grubhub_menu(spark, small, rows):
    want = []
    for c in rows:
        if c["provider"] != "grubhub" or c["kind"] != "detail" or c["status"] != 200:
            continue
        doc = _loads(c["body"])
        if doc is None:
            continue
        for ci, cat in enumerate((doc.get("restaurant") or {}).get("menu_category_list") or []):
            for ii, item in enumerate(cat.get("menu_item_list") or []):
                key = item.get("uuid") if item.get("uuid") is not None else item.get("id")
                want.append((c["capture_id"], ci, ii, str(key), str(item["restaurant_id"]), item["name"],
                             item.get("description") or ""))
    got = [(r.capture_id, r.category_pos, r.item_pos, r.uuid, r.restaurant_uuid, r.name, r.description)
           for r in jobs.grubhub_menu(spark, small).collect()]
    assert sorted(got) == sorted(want) and want


def test_yelp_listings(spark, small, rows):
    want = []
    for c in rows:
        if c["provider"] != "yelp_com" or c["kind"] != "search" or c["status"] != 200:
            continue
        doc = _loads(c["body"])
        if doc is None:
            continue
        cards = doc["searchPageProps"]["rightRailProps"]["searchMapProps"]["hovercardData"]
        for pos, (key, h) in enumerate(cards.items()):
            u = _origin(c["url"]) + h["businessUrl"]
            url = unquote(u.split("redirect_url=")[1].split("&")[0]) if "redirect_url=" in u else u.split("?")[0]
            want.append((c["capture_id"], pos, key, h["name"],
                         " ".join(h["addressLines"]).replace("Address:", "").strip(), _r(h["rating"]),
                         tuple(x["title"] for x in h["categories"]), url))
    got = [(r.capture_id, r.pos, r.uuid, r.name, r.address, _r(r.rating), tuple(r.types), r.url)
           for r in jobs.yelp_listings(spark, small).collect()]
    assert sorted(got) == sorted(want) and want


def test_ubereats_menu(spark, small, rows):
    want = []
    for c in rows:
        if c["provider"] != "ubereats" or c["kind"] != "detail" or c["status"] != 200 or not c["body"]:
            continue
        marker = 'id="__REACT_QUERY_STATE__">'
        if marker not in c["body"]:
            continue
        state = _loads(c["body"].split(marker, 1)[1].split("</script>", 1)[0].replace("\\u0022", '"'))
        if state is None:
            continue
        for qi, q in enumerate(state.get("queries") or []):
            if "getStoreV1" not in (q.get("queryHash") or ""):
                continue
            for key, entries in q["state"]["data"]["catalogSectionsMap"].items():
                for ei, e in enumerate(entries):
                    for ii, it in enumerate(e["payload"]["standardItemsPayload"]["catalogItems"]):
                        img = it.get("imageUrl")
                        want.append((c["capture_id"], qi, key, ei, ii, it["uuid"], c["parent_key"], it["title"],
                                     it.get("itemDescription") or "", (img,) if img and img.strip() else ()))
    got = [(r.capture_id, r.query_pos, r.section_key, r.entry_pos, r.item_pos, r.uuid, r.restaurant_uuid, r.name,
            r.description, tuple(r.images)) for r in jobs.ubereats_menu(spark, small).collect()]
    assert sorted(got) == sorted(want) and want


def test_tripadvisor_menu_keys(spark, small):
    for r in jobs.tripadvisor_menu(spark, small).collect():
        assert r.uuid == hashlib.md5(r.name.upper().encode()).hexdigest()
        assert r.name == r.name.strip() and "  " not in r.name


def test_union_counts(spark, small):
    total = sum(getattr(jobs, f"{p}_listings")(spark, small).count()
                for p in ("google", "grubhub", "tripadvisor", "ubereats", "yelp"))
    assert jobs.union_providers(spark, small).count() == total
