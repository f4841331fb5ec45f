"""Crawling the catalog API into a fetch log.

1. Fetch the first listing page of every resource.
2. From each first page's ``count`` and page size, derive the URLs of the
   remaining listing pages (offset paging) and fetch them all at once; pages
   without an offset in their ``next`` link are followed link by link.
3. A listing page that still fails after retries fails the crawl: the list of
   documents would be incomplete.
4. Fetch every detail URL the listings announce, once per distinct URL.

The result is the fetch log (``api_responses`` rows). Requests are made in rounds of
bounded size, and every task's answers are in the log as soon as the task ends. A crawl
that stopped goes on where it was when it is started again with the same name: URLs
with answers in its log are not requested again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass import schemas
from tallgrass.functions.json_checks import document_value, parse_document
from tallgrass.plans.crawl import failed_listing_pages, parse_listing_pages
from tallgrass.plans.ingest import IncompleteCrawl
from tallgrass.sources.lake import new_version, path_exists, write_version

# From requests to their answers. A function that needs more of a request than its URL can
# have an attribute ``prepare``, which adds that to all requests of a step at once.
Fetch = Callable[[DataFrame], DataFrame]

# Requests of one Spark job; its answers are committed task by task.
REQUESTS_A_ROUND = 10_000
ROUND = "fetch_round"


class LinkLoop(RuntimeError):
    """The next links of a listing lead back to a page already fetched."""


def listing_requests(spark: SparkSession, seeds: list[tuple[str, str]]) -> DataFrame:
    """Requests for the first listing page of each (resource, url) seed."""
    return spark.createDataFrame(seeds, "resource string, url string").select(
        "resource", F.lit("listing").alias("kind"), F.lit(None).cast("string").alias("list_name"), "url")


def _pages(fetched: DataFrame) -> DataFrame:
    """count, page size and next link of successful listing pages."""
    doc = parse_document(F.col("body"))
    return fetched.where((F.col("kind") == "listing") & (F.col("status") == 200)).select(
        "resource", "url",
        document_value(doc, "$.count", "bigint").alias("count"),
        F.size(document_value(doc, "$.results", "array<variant>")).alias("page_size"),
        document_value(doc, "$.next", "string").alias("next"))


# A first page whose next link pages by offset, with a known count and page
# size, announces all further pages at once; any other next link is followed.
def _fans_out():
    return (F.col("next").isNotNull() & F.col("next").rlike(r"[?&]offset=\d+")
            & F.col("count").isNotNull() & (F.coalesce(F.col("page_size"), F.lit(0)) > 0))


def remaining_page_requests(first_pages: DataFrame) -> DataFrame:
    """Requests for every further listing page, derived from the first page's count."""
    pages = _pages(first_pages).where(_fans_out())
    offsets = F.sequence(F.col("page_size").cast("bigint"), F.col("count") - 1, F.col("page_size").cast("bigint"))
    paged = pages
    return paged.select(
        "resource", F.lit("listing").alias("kind"), F.lit(None).cast("string").alias("list_name"),
        F.explode(offsets).alias("offset"), "next").select(
        "resource", "kind", "list_name",
        F.regexp_replace("next", r"([?&])offset=\d+", F.concat(F.lit("$1offset="), F.col("offset"))).alias("url"))


def _next_links(pages: DataFrame) -> DataFrame:
    linked = _pages(pages).where(F.col("next").isNotNull() & ~_fans_out())
    return linked.select("resource", F.lit("listing").alias("kind"),
                         F.lit(None).cast("string").alias("list_name"), F.col("next").alias("url"))


def fetch_into(spark: SparkSession, requests: DataFrame, fetch: Fetch, path: str, known: DataFrame | None = None,
               requests_a_round: int = REQUESTS_A_ROUND) -> None:
    """Fetch the ``requests`` that have no answer at ``path`` yet, and add their answers there.

    URLs in ``known`` are left out. A task's answers become readable when it ends, also
    if the round fails later on; a task holds all answers of its URLs.
    """
    started = path_exists(spark, path)
    missing = requests.dropDuplicates(["url"])
    answered = [known.select("url")] if known is not None else []
    if started:
        answered.append(read_log(spark, path).select("url"))
    for urls in answered:
        missing = missing.join(urls.distinct(), "url", "left_anti")
    # The log grows while it is being filled, so what is missing has to be settled first.
    missing = spark.read.parquet(write_version(missing.select(*requests.columns), f"{path}-requests"))
    n = missing.count()
    rounds = max(-(-n // requests_a_round), 0 if started else 1)
    if hasattr(fetch, "prepare"):
        missing = fetch.prepare(missing)
    for requested in _dealt(spark, missing, rounds, f"{path}-rounds"):
        (fetch(requested).write.mode("append").option("compression", "snappy")
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path))


def _dealt(spark: SparkSession, requests: DataFrame, rounds: int, path: str) -> Iterator[DataFrame]:
    """The requests of each round, stored apart so that a round reads no others."""
    dealt = requests.withColumn(ROUND, F.pmod(F.xxhash64("url"), F.lit(rounds)).cast("int"))
    if rounds > 1:
        stored = write_version(dealt.hint("rebalance", ROUND), path, partition_by=(ROUND,))
        dealt = spark.read.schema(dealt.schema).parquet(stored)
    for nth in range(rounds):
        yield dealt.where(F.col(ROUND) == nth).drop(ROUND)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The answers stored at ``path``, those of unfinished rounds included."""
    return spark.read.schema(schemas.API_RESPONSES).parquet(path)


def crawl_folder(log_root: str, name: str | None) -> str:
    """Where the crawl called ``name`` keeps its log; a crawl without a name is a new one."""
    return f"{log_root.rstrip('/')}/crawl={name or new_version()}"


def crawl_catalog(spark: SparkSession, seeds: list[tuple[str, str]], fetch: Fetch, log_root: str,
                  name: str | None = None) -> DataFrame:
    """Crawl from the ``seeds`` (resource, first listing URL) with ``fetch``; returns the fetch log.

    Next links are followed to their end. A link back to a listing page that was
    fetched before would never end and raises :class:`LinkLoop`. A crawl that stopped is
    resumed by its ``name``.
    """
    root = crawl_folder(log_root, name)

    def listing_round(nth: int, requests: DataFrame) -> DataFrame:
        fetch_into(spark, requests, fetch, f"{root}/listing/round={nth}")
        return read_log(spark, f"{root}/listing/round={nth}")

    first = listing_round(0, listing_requests(spark, seeds))
    frontier = _next_links(listing_round(1, remaining_page_requests(first)).unionByName(first))
    seen, rounds = [0, 1], 1
    while not frontier.isEmpty():
        fetched = spark.read.schema(schemas.API_RESPONSES).parquet(*[f"{root}/listing/round={nth}" for nth in seen])
        again = frontier.join(fetched.select("url").distinct(), "url", "left_semi").first()
        if again:
            raise LinkLoop(f"listing page {again.url} is linked from a page after it")
        rounds += 1
        seen.append(rounds)
        frontier = _next_links(listing_round(rounds, frontier))
    return _with_details(spark, spark.read.schema(schemas.API_RESPONSES).parquet(*[f"{root}/listing/round={nth}" for nth in seen]), fetch, root)


def crawl_pages(spark: SparkSession, pages: DataFrame, fetch: Fetch, log_root: str, name: str | None = None) -> DataFrame:
    """Crawl known listing ``pages`` (resource, url) and the documents that they announce; returns the fetch log."""
    root = crawl_folder(log_root, name)
    requests = pages.select("resource", F.lit("listing").alias("kind"), F.lit(None).cast("string").alias("list_name"), "url")
    fetch_into(spark, requests, fetch, f"{root}/listing")
    return _with_details(spark, read_log(spark, f"{root}/listing"), fetch, root)


def _with_details(spark: SparkSession, listings: DataFrame, fetch: Fetch, root: str) -> DataFrame:
    """The log of ``listings`` and of the documents that they announce; fails if a page's last answer did."""
    last = final_answers(listings)
    failed = failed_listing_pages(last)
    if not failed.isEmpty():
        raise IncompleteCrawl("listing pages failed: "
                              + ", ".join(f"{r.url} ({r.status})" for r in failed.limit(5).collect()))
    announced = parse_listing_pages(last).where("url IS NOT NULL").groupBy("url").agg(
        F.min("resource").alias("resource"), F.min("list_name").alias("list_name"))
    fetch_into(spark, announced.select("resource", F.lit("detail").alias("kind"), "list_name", "url"), fetch, f"{root}/detail", listings)
    return listings.unionByName(read_log(spark, f"{root}/detail"))


def final_answers(log: DataFrame) -> DataFrame:
    """The last answer to each URL of one crawl's ``log``, with ``n_requests``, the answers it took."""
    fields = [c for c in log.columns if c not in ("url", "attempt")]
    last = log.groupBy("url").agg(F.max_by(F.struct(*fields), "attempt").alias("last"), F.count("*").alias("n_requests"))
    return last.select("url", "last.*", "n_requests")
