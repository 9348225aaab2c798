"""Venues against pairwise comparison in plain Python."""

import random
import re
import unicodedata

from tastebase.operators import venues
from tastebase.operators.components import connected_components
from tastebase.plans import jobs


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name):
    letters = "".join(c for c in unicodedata.normalize("NFD", name or "") if unicodedata.category(c)[0] != "M").lower()
    return re.sub(r"[\W_]+", " ", letters).strip()


def same_name(a, b):
    return bool(a and b) and (a == b or a.startswith(b + " ") or b.startswith(a + " ")
                              or 5 * edits(a, b) <= max(len(a), len(b)))


def expected(rows):
    """(id, provider, uuid, name, address) to (id, venue_id, listings, providers)."""
    rows = [(*r, plain(r[3]), re.findall("[0-9]+", r[4] or "")) for r in rows]
    parent = {r[0]: r[0] for r in rows}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, r in enumerate(rows):
        for s in rows[:i]:
            place = len(r[6]) > 1 and len(s[6]) > 1 and (r[6][0], r[6][-1]) == (s[6][0], s[6][-1])
            if None not in r[1:3] and r[1:3] == s[1:3] or place and same_name(r[5], s[5]):
                a, b = sorted((top(r[0]), top(s[0])))
                parent[b] = a
    members = {}
    for r in rows:
        members.setdefault(top(r[0]), []).append(r)
    return sorted((r[0], v, len(m), len({x[1] for x in m} - {None})) for v, m in members.items() for r in m)


def test_every_close_name_is_found():
    pick = random.Random(4)
    for _ in range(4000):
        a = "".join(pick.choices("ab c", k=pick.randint(1, 26)))
        b = list(a)
        for _ in range(pick.randint(0, 5)):
            at = pick.randint(0, len(b))
            b[at:at + pick.randint(0, 1)] = pick.choices("abd", k=pick.randint(0, 1))
        a, b = " ".join(a.split()), " ".join("".join(b).split())
        if same_name(a, b):
            assert a == b or any({*venues._own_keys(x)} & {*venues._searched_keys(y)} for x, y in ((a, b), (b, a))), (a, b)


def test_venues_equal_pairwise_comparison(spark):
    # Invented listings: few places and names, so that chains of similar names arise; missing values in every column but the id.
    pick = random.Random(7)
    names = ["Café Roma", "cafe roma", "Roma", "Cafe Romá Pizzeria", "Caffe Roma", "El Toro", "El Torro", "Toro", "", "!!", None, "Ünal's Grill",
             "Unals Grill", "Unal s Grill & Bar", "日本 Sushi", "Golden Dragon Palace", "Goldn Dragon Pallace", "Golden Dragon"]
    places = ["12 Main St, Omaha 68102", "12 MAIN street 68102", "12-14 Main 68102", "12 Main St", None, "7 Oak Ave 68103"]
    rows = [(i, pick.choice(["yelp_com", "grubhub", None]), pick.choice([None, *map(str, range(150))]), pick.choice(names),
             pick.choice(places)) for i in range(1, 300)]
    table = spark.createDataFrame(rows, "id long, provider string, uuid string, name string, address string")
    assert sorted(map(tuple, venues.resolve_venues(table).collect())) == expected(rows)
    assert venues.resolve_venues(table.limit(0)).count() == 0


def test_venues_of_stored_listings(spark, small, data_root):
    for tables in (small, f"{data_root}/odd"):
        rows = spark.read.parquet(f"{tables}/restaurants.parquet").select("id", "provider", "uuid", "name", "address").collect()
        found = sorted(map(tuple, jobs.resolve_venues(spark, tables).collect()))
        assert found == expected([tuple(r) for r in rows])


def test_long_chains_are_one_component(spark):
    pick = random.Random(1)
    chain = [*range(1, 60)]
    pick.shuffle(chain)
    edges = [*zip(chain, chain[1:]), (100, 101), (101, 100), (7, 7), (200, 200), *((300, i) for i in range(301, 340))]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(chain, 1), 100: 100, 101: 100, **dict.fromkeys(range(300, 340), 300)}
