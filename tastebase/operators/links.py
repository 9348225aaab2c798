"""Crawl structure recovered from stored pages: links, pagination and reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tastebase.functions.text import decode_entities
from tastebase.functions.urls import absolute, path_and_query
from tastebase.operators.providers import captures_of, google, grubhub, ok_pages, tripadvisor, ubereats, \
    with_valid_json, yelp
from tastebase.session import cut_lineage


def _ubereats_store_links(captures: DataFrame) -> DataFrame:
    search = with_valid_json(captures_of(captures, ubereats.PROVIDER, "search"))
    items = F.from_json("body", ubereats.FEED_SCHEMA)["data"]["feedItems"]
    hrefs = F.transform(F.filter(items, lambda i: i["store"]["actionUrl"].isNotNull()),
                        lambda i: decode_entities(i["store"]["actionUrl"]))
    return search.select("capture_id", "url", F.posexplode(hrefs).alias("pos", "href"),
                         F.lit("detail").alias("link_kind"))


def extract_links(captures: DataFrame) -> DataFrame:
    """(capture_id, pos, link_kind, url): absolute follow-up links in document order."""
    trip = tripadvisor.result_links(captures).select("capture_id", "url", "pos", "href", "link_kind")
    goog = google.result_links(captures).select("capture_id", "url", "pos", "href", F.lit("detail").alias("link_kind"))
    uber = _ubereats_store_links(captures).select("capture_id", "url", "pos", "href", "link_kind")
    subs = yelp.submenu_links(captures).select("capture_id", "url", "pos", "href", F.lit("submenu").alias("link_kind"))
    links = trip.unionByName(goog).unionByName(uber).unionByName(subs)
    return links.select("capture_id", F.col("pos").cast("int").alias("pos"), "link_kind",
                        absolute(F.col("url"), F.col("href")).alias("url"))


def distinct_links(links: DataFrame) -> DataFrame:
    """Each link URL once, at its first (capture_id, pos), with its occurrence count."""
    return (links.groupBy("url")
            .agg(F.min(F.struct("capture_id", "pos", "link_kind")).alias("first"),
                 F.count(F.lit(1)).alias("times"))
            .select("url", "first.capture_id", "first.pos", "first.link_kind", "times"))


# Yelp result pages are paged only when a page holds more than this many cards.
YELP_PAGE_MIN = 5


def next_pages(captures: DataFrame) -> DataFrame:
    """Incomplete result sets: the next cursor and whether that page was captured."""
    gh = (with_valid_json(captures_of(captures, grubhub.PROVIDER, "search"))
          .select("capture_id", "provider", "kind", "start_place", "parent_key",
                  F.from_json("body", grubhub.SEARCH_SCHEMA)["pager"].alias("p"))
          .filter(F.col("p.current_page").try_cast("int") < F.col("p.total_pages").try_cast("int"))
          .select("capture_id", "provider", "kind", "start_place", "parent_key",
                  (F.col("p.current_page").try_cast("int") + 1).cast("string").alias("next_cursor"),
                  (F.col("p.current_page").try_cast("int") + 1).alias("next_page_no"),
                  F.lit(None).cast("string").alias("next_href")))
    ue = (with_valid_json(captures_of(captures, ubereats.PROVIDER, "search"))
          .select("capture_id", "provider", "kind", "start_place", "parent_key", "page_no",
                  F.from_json("body", ubereats.FEED_SCHEMA)["data"]["meta"].alias("m"))
          .filter(F.lower(F.col("m.hasMore")) == "true")
          .select("capture_id", "provider", "kind", "start_place", "parent_key",
                  F.col("m.offset").alias("next_cursor"), (F.col("page_no") + 1).alias("next_page_no"),
                  F.lit(None).cast("string").alias("next_href")))
    cards = (with_valid_json(captures_of(captures, yelp.PROVIDER, "search"))
             .select("capture_id", "provider", "kind", "start_place", "parent_key", "page_no",
                     F.size(F.from_json("body", yelp.SEARCH_SCHEMA)["searchPageProps"]["rightRailProps"]
                            ["searchMapProps"]["hovercardData"]).alias("cards")))
    per_page = (cards.groupBy("start_place", "page_no")
                .agg(F.min_by(F.col("cards"), F.col("capture_id")).alias("page_cards")))
    running = per_page.withColumn(
        "seen", F.sum("page_cards").over(Window.partitionBy("start_place").orderBy("page_no")
                                         .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    yp = (cards.filter(F.col("cards") > YELP_PAGE_MIN)
          .join(running.select("start_place", "page_no", "seen"), ["start_place", "page_no"], "left")
          .select("capture_id", "provider", "kind", "start_place", "parent_key",
                  F.col("seen").cast("string").alias("next_cursor"), (F.col("page_no") + 1).alias("next_page_no"),
                  F.lit(None).cast("string").alias("next_href")))
    ph = (ok_pages(captures_of(captures, tripadvisor.PROVIDER, "photos"))
          .filter(F.size(tripadvisor.photo_urls(F.col("body"))) >= tripadvisor.FULL_PHOTO_PAGE)
          .select("capture_id", "provider", "kind", "start_place", "parent_key",
                  (F.col("page_no") + 1).cast("string").alias("next_cursor"), (F.col("page_no") + 1).alias("next_page_no"),
                  F.lit(None).cast("string").alias("next_href")))
    ts = (ok_pages(captures_of(captures, tripadvisor.PROVIDER, "search"))
          .select("capture_id", "provider", "kind", "start_place", "parent_key", "url",
                  decode_entities(tripadvisor.next_link(F.col("body"))).alias("next_href"))
          .filter(F.col("next_href").isNotNull())
          .select("capture_id", "provider", "kind", "start_place", "parent_key", "url",
                  F.col("next_href").alias("next_cursor"), F.lit(None).cast("int").alias("next_page_no"),
                  "next_href"))
    paged = gh.unionByName(ue).unionByName(yp)
    keys = captures.select("provider", "kind", "start_place", "parent_key", "page_no", "url")
    by_place = keys.select("provider", "kind", "start_place", F.col("page_no").alias("next_page_no")).distinct() \
        .withColumn("_hit", F.lit(True))
    by_parent = keys.select("provider", "kind", "parent_key", F.col("page_no").alias("next_page_no")).distinct() \
        .withColumn("_hit", F.lit(True))
    paged_flag = paged.join(by_place, ["provider", "kind", "start_place", "next_page_no"], "left")
    photo_flag = ph.join(by_parent, ["provider", "kind", "parent_key", "next_page_no"], "left")
    # A next page may be fetched from another host, so path and query are compared.  An exact-key
    # join finds it; joining every page of a start place to every other would emit all pairs
    # within a busy start place.
    fetched = keys.select("provider", "kind", "start_place", path_and_query(F.col("url")).alias("_next_url")).distinct() \
        .withColumn("_hit", F.lit(True))
    link_flag = (ts.withColumn("_next_url", path_and_query(absolute(F.col("url"), F.col("next_href"))))
                 .join(fetched, ["provider", "kind", "start_place", "_next_url"], "left"))
    out = paged_flag.unionByName(photo_flag, allowMissingColumns=True).unionByName(link_flag,
                                                                                   allowMissingColumns=True)
    return out.select("capture_id", "provider", "next_cursor", F.coalesce("_hit", F.lit(False)).alias("captured"))


def search_listing_keys(captures: DataFrame) -> DataFrame:
    """(provider, uuid, capture_id) of listings named on search pages of three providers."""
    return (grubhub.listings(captures).select(F.lit(grubhub.PROVIDER).alias("provider"), "uuid", "capture_id")
            .unionByName(yelp.listings(captures).select(F.lit(yelp.PROVIDER).alias("provider"), "uuid", "capture_id"))
            .unionByName(ubereats.feed_stores(captures).select(F.lit(ubereats.PROVIDER).alias("provider"), "uuid",
                                                               "capture_id")))


def listings_without_details(captures: DataFrame) -> DataFrame:
    """Listings seen on result pages whose detail page was never captured successfully."""
    found = search_listing_keys(captures).filter(F.col("uuid").isNotNull())
    details = (captures.filter((F.col("kind") == "detail") & (F.col("status") == 200))
               .select("provider", F.col("parent_key").alias("uuid")).distinct())
    return (found.join(details, ["provider", "uuid"], "left_anti")
            .groupBy("provider", "uuid")
            .agg(F.min("capture_id").alias("first_capture_id"), F.count_distinct("capture_id").alias("pages")))


def reachable_captures(captures: DataFrame, start_places: DataFrame) -> DataFrame:
    """(capture_id, level): captures reachable from the start places, level by level.

    Level 0 is the location lookups of a start place, level 1 its result
    pages, level 2 the detail pages of listings found on reachable result
    pages, level 3 the photo and menu pages of reachable details.  Each level
    is materialised before the next is derived, and the walk stops when a
    level adds nothing.
    """
    meta = captures.select("capture_id", "provider", "kind", "start_place", "parent_key", "url")
    places = start_places.select("provider", F.col("place").alias("start_place")).distinct()

    def level0(_reached: DataFrame) -> DataFrame:
        return meta.filter(F.col("kind").isin("suggest", "geocode")).join(places, ["provider", "start_place"], "left_semi")

    def level1(reached: DataFrame) -> DataFrame:
        roots = reached.select("provider", "start_place").distinct()
        search = meta.filter(F.col("kind") == "search")
        via_lookup = search.join(roots, ["provider", "start_place"], "left_semi")
        google_roots = places.filter(F.col("provider") == google.PROVIDER)
        direct = search.filter(F.col("provider") == google.PROVIDER).join(google_roots, ["provider", "start_place"],
                                                                          "left_semi")
        return via_lookup.unionByName(direct)

    def level2(reached: DataFrame) -> DataFrame:
        reached_ids = reached.select("capture_id")
        keys = search_listing_keys(captures).join(reached_ids, "capture_id", "left_semi").select("provider", "uuid")
        trip = (tripadvisor.result_links(captures).join(reached_ids, "capture_id", "left_semi")
                .select(F.lit(tripadvisor.PROVIDER).alias("provider"),
                        tripadvisor.listing_page_key(F.col("href")).alias("uuid")))
        goog = (google.result_links(captures).join(reached_ids, "capture_id", "left_semi")
                .select(F.lit(google.PROVIDER).alias("provider"), absolute(F.col("url"), F.col("href")).alias("link")))
        details = meta.filter(F.col("kind") == "detail")
        by_key = details.join(keys.unionByName(trip).withColumnRenamed("uuid", "parent_key").distinct(),
                              ["provider", "parent_key"], "left_semi")
        by_link = details.join(goog.withColumnRenamed("link", "url").distinct(), ["provider", "url"], "left_semi")
        return by_key.unionByName(by_link)

    def level3(reached: DataFrame) -> DataFrame:
        parents = reached.filter(F.col("kind") == "detail").select("provider", "parent_key").distinct()
        return meta.filter(F.col("kind").isin("photos", "menu")).join(parents, ["provider", "parent_key"], "left_semi")

    reached = None
    for level, step in enumerate((level0, level1, level2, level3)):
        frontier = step(reached if reached is not None else meta.limit(0))
        if reached is not None:
            frontier = frontier.join(reached.select("capture_id"), "capture_id", "left_anti")
        frontier = cut_lineage(frontier.dropDuplicates(["capture_id"]).withColumn("level", F.lit(level)))
        if frontier.isEmpty():
            break
        reached = frontier if reached is None else cut_lineage(reached.unionByName(frontier))
    if reached is None:
        return meta.limit(0).select("capture_id", F.lit(0).alias("level"))
    return reached.select("capture_id", F.col("level").cast("int").alias("level"))
