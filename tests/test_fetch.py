"""The distributed fetch and the crawl, driven by in-process transports (no server)."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from tallgrass.plans.fetch import crawl_catalog, fetch_into, read_log
from tallgrass.plans.ingest import IncompleteCrawl
from tallgrass.sources.rest import fetcher


def _requests(spark, urls):
    return spark.createDataFrame([("creature", "detail", u.rsplit("/", 2)[-2], u) for u in urls],
                                 "resource string, kind string, list_name string, url string")


def test_retries_and_recorded_attempts(spark):
    def transport(url, timeout):
        # Made-up API: 'flaky' raises twice, 'busy' answers 503 once, 'gone' is a 404.
        seen = transport.calls.setdefault(url, 0)
        transport.calls[url] = seen + 1
        if url.endswith("/flaky/") and seen < 2:
            raise ConnectionError("reset")
        if url.endswith("/busy/") and seen < 1:
            return 503, "Service Unavailable"
        if url.endswith("/gone/"):
            return 404, "Not Found"
        return 200, json.dumps({"url": url})

    transport.calls = {}
    fetch = fetcher(transport, concurrency=1, retries=3, sleep=lambda s: None)
    urls = ["mem://c/flaky/", "mem://c/busy/", "mem://c/gone/", "mem://c/fine/"]
    log = {(r.url, r.attempt): r.status for r in fetch(_requests(spark, urls)).collect()}
    assert log == {("mem://c/flaky/", 3): 200, ("mem://c/busy/", 1): 503, ("mem://c/busy/", 2): 200,
                   ("mem://c/gone/", 1): 404, ("mem://c/fine/", 1): 200}


def test_transport_failing_past_the_retries_fails(spark):
    def transport(url, timeout):
        raise ConnectionError("always down (made up for the test)")

    fetch = fetcher(transport, concurrency=1, retries=3, sleep=lambda s: None)
    with pytest.raises(Exception):
        fetch(_requests(spark, ["mem://c/down/"])).collect()


def _api(pages: int, per_page: int, fail_listing: bool = False, with_count: bool = True):
    """A made-up paged API with ``pages`` listing pages of creature detail URLs."""
    total = pages * per_page

    def transport(url, timeout):
        if "/creature/?" in url:
            offset = int(url.split("offset=")[1].split("&")[0])
            if fail_listing and offset > 0:
                return 500, "Internal Server Error"
            results = [{"name": f"c{i}", "url": f"mem://api/creature/{i}/"}
                       for i in range(offset, min(offset + per_page, total))]
            nxt = f"mem://api/creature/?offset={offset + per_page}&limit={per_page}" \
                if offset + per_page < total else None
            page = {"next": nxt, "previous": None, "results": results}
            if with_count:
                page["count"] = total
            return 200, json.dumps(page)
        i = int(url.rstrip("/").rsplit("/", 1)[-1])
        return 200, json.dumps({"id": i, "name": f"c{i}", "height": 1, "weight": 2, "types": [], "stats": []})

    return transport


def test_crawl_fetches_every_page_and_each_detail_once(spark, scratch_dir):
    fetch = fetcher(_api(pages=4, per_page=5), concurrency=3, sleep=lambda s: None)
    log = crawl_catalog(spark, [("creature", "mem://api/creature/?offset=0&limit=5")], fetch, scratch_dir)
    listing = log.where(F.col("kind") == "listing")
    details = log.where(F.col("kind") == "detail")
    assert listing.count() == 4
    assert details.count() == 20 and details.select("url").distinct().count() == 20
    assert details.where(F.col("list_name") == "c7").count() == 1


def test_crawl_fails_on_a_failed_listing_page(spark, scratch_dir):
    fetch = fetcher(_api(pages=3, per_page=5, fail_listing=True), concurrency=2, retries=1, sleep=lambda s: None)
    with pytest.raises(IncompleteCrawl):
        crawl_catalog(spark, [("creature", "mem://api/creature/?offset=0&limit=5")], fetch, scratch_dir)


def test_crawl_follows_next_links_without_a_count(spark, scratch_dir):
    fetch = fetcher(_api(pages=3, per_page=4, with_count=False), concurrency=2, sleep=lambda s: None)
    log = crawl_catalog(spark, [("creature", "mem://api/creature/?offset=0&limit=4")], fetch, scratch_dir)
    assert log.where(F.col("kind") == "listing").count() == 3
    assert log.where(F.col("kind") == "detail").select("url").distinct().count() == 12


def test_a_stopped_crawl_goes_on_where_it_was(spark, scratch_dir):
    """Tasks that ended before the stop keep their answers, and no answered URL is requested again."""
    api, down, requested = _api(pages=2, per_page=60), f"{scratch_dir}/down", f"{scratch_dir}/requested"

    def transport(url, timeout):
        with open(requested, "a") as log:
            log.write(url + "\n")
        if url.endswith("/creature/7/") and os.path.exists(down):
            time.sleep(2)  # the other tasks end meanwhile
            raise ConnectionError("down (made up for the test)")
        return api(url, timeout)

    def crawl():
        fetch = fetcher(transport, concurrency=4, retries=0, sleep=lambda s: None)
        return crawl_catalog(spark, [("creature", "mem://api/creature/?offset=0&limit=60")], fetch, scratch_dir, name="one")

    open(down, "w").close()
    with pytest.raises(Exception):
        crawl()
    os.rename(down, f"{down}-no-more")
    stored = {r.url for r in read_log(spark, f"{scratch_dir}/crawl=one/detail").collect()}
    assert 0 < len(stored) < 120
    before = open(requested).read().split()
    log = crawl()
    again = open(requested).read().split()[len(before):]
    assert not stored & set(again) and not any("offset" in url for url in again)
    assert log.count() == log.select("url").distinct().count() == 122
    assert crawl().count() == 122 and len(open(requested).read().split()) == len(before) + len(again)


def test_a_round_reads_its_own_requests_only(spark, scratch_dir):
    """What a round costs does not depend on the number of all requests."""
    read, prepared = [], []
    ask = fetcher(_api(pages=1, per_page=1), concurrency=2, sleep=lambda s: None)

    def fetch(requests):
        read.append({row.file for row in requests.select(F.input_file_name().alias("file")).collect()})
        return ask(requests.where("signed"))

    fetch.prepare = lambda requests: prepared.append(1) or requests.withColumn("signed", F.lit(True))
    urls = [f"mem://api/creature/{i}/" for i in range(60)]
    fetch_into(spark, _requests(spark, urls), fetch, f"{scratch_dir}/log", requests_a_round=20)
    assert len(read) == 3 and all(read) and len(set().union(*read)) == sum(map(len, read))
    assert len(prepared) == 1
    assert sorted(row.url for row in read_log(spark, f"{scratch_dir}/log").collect()) == sorted(urls)
