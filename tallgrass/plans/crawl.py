"""From the fetch log to the five raw datasets.

The fetch log (``api_responses``) records every HTTP response of a crawl,
including retries, failures and responses stored twice. Everything here starts
from the *current fetch* of each URL: the fetch with the greatest ``fetched_at``.
Rows equal in ``url`` and ``fetched_at`` are one fetch recorded twice.

Bodies are decoded once per row into a VARIANT (``try_parse_json``); validation
inspects JSON types of the required keys, and extraction casts the usable
documents to typed arrays and explodes them, all inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrass import schemas
from tallgrass.functions.columns import id_from_url
from tallgrass.functions.json_checks import document_value, enclosed_document, parse_document, parse_enclosed, rejection_reason

_FETCH_FIELDS = ("resource", "kind", "list_name", "status", "body")


def current_fetches(responses: DataFrame, fields: Sequence[str] = _FETCH_FIELDS) -> DataFrame:
    """The current fetch of every URL: url, ``fields`` and fetched_at.

    By default the fields are resource, kind, list_name, status and body. Bodies
    are by far the widest column: callers that need none leave them out.

    One aggregation keyed by url. The greatest ``(fetched_at, ...)`` struct wins,
    so stored order and late-stored rows do not matter; partial aggregation on
    the map side collapses retries and copies before the shuffle.
    """
    latest = F.max(F.struct("fetched_at", *fields)).alias("f")
    return (responses.groupBy("url").agg(latest)
            .select("url", *(f"f.{c}" for c in fields), "f.fetched_at"))


def latest_fetch_per_url(responses: DataFrame) -> DataFrame:
    """Current fetch of every URL with ``n_fetches``, its number of distinct fetches.

    The count only needs the narrow (url, fetched_at) columns, so it is computed
    apart from the body-carrying reduction and joined back on url.
    """
    counts = (responses.select("url", "fetched_at").distinct()
              .groupBy("url").agg(F.count(F.lit(1)).alias("n_fetches")))
    return (current_fetches(responses).join(counts, "url")
            .select("url", *_FETCH_FIELDS, "fetched_at", "n_fetches"))


def checked_details(current: DataFrame) -> DataFrame:
    """Current detail fetches with the decoded body ``doc`` and ``reason`` (null when usable)."""
    details = current.where(F.col("kind") == "detail")
    # Decoding is the expensive step. Emitting the decoded document from a
    # generator (a one-element inline) makes it a materialised column: filters
    # on ``reason`` stop at the generator instead of being pushed below it with
    # the parse copied into every key check.
    decoded = details.select(
        "url", "resource", "list_name", "status", "fetched_at", "body",
        F.inline(F.array(F.struct(parse_enclosed(F.col("body")).alias("enclosed")))))
    decoded = decoded.withColumn("doc", enclosed_document(F.col("enclosed"), F.col("body")))
    return decoded.select(
        "url", "resource", "list_name", "status", "fetched_at", "doc",
        rejection_reason(F.col("resource"), F.col("status"), F.col("doc"),
                         F.col("url"), F.col("list_name")).alias("reason"))


def validate_detail_documents(current: DataFrame) -> DataFrame:
    """Current detail fetches that cannot be extracted, with the reason.

    Failed fetches of creatures, generations and habitats are skipped silently
    (they are retried by the next crawl); a failed move fetch is reported with
    reason ``status``. Output: (url, resource, status, fetched_at, reason).
    """
    return rejected_details(checked_details(current))


def rejected_details(checked: DataFrame) -> DataFrame:
    """The rows of :func:`validate_detail_documents` from details that are checked already."""
    silent_failure = (F.col("reason") == "status") & (F.col("resource") != "move")
    return (checked.where(F.col("reason").isNotNull() & ~silent_failure)
            .select("url", "resource", "status", "fetched_at", "reason"))


def usable_documents(checked: DataFrame, resource: str) -> DataFrame:
    """Usable current detail documents of one resource (reason is null)."""
    return checked.where((F.col("resource") == resource) & F.col("reason").isNull())


def _get(path: str, ddl: str):
    return document_value(F.col("doc"), path, ddl)


def extract_entities(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """creature_info rows: one per creature document and element of ``types``.

    An empty ``types`` array gives one row with a null type.
    """
    docs = usable_documents(checked, "creature")
    type_names = _get("$.types", "array<struct<type:struct<name:string>>>").getField("type").getField("name")
    return docs.select(
        *keep,
        _get("$.id", "bigint").alias("id"),
        _get("$.name", "string").alias("name"),
        _get("$.height", "bigint").alias("height"),
        _get("$.weight", "bigint").alias("weight"),
        F.explode_outer(type_names).alias("types"),
    )


def extract_generations(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """creature_generations rows: one per generation page and listed species.

    The generation is named by the listing (``list_name``); an empty species
    list gives one row with a null species.
    """
    docs = usable_documents(checked, "generation")
    names = _get("$.species", "array<struct<name:string>>").getField("name")
    return docs.select(
        *keep,
        F.col("list_name").alias("generation_name"),
        F.explode_outer(names).alias("creature_name"),
    )


def extract_moves(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """creature_moves rows: one per move page and learner; the move id comes from the URL."""
    docs = usable_documents(checked, "move")
    learners = _get("$.learned_by", "array<struct<name:string>>").getField("name")
    return docs.select(
        *keep,
        F.explode(learners).alias("learned_by"),
        id_from_url(F.col("url")).alias("move_id"),
        _get("$.name", "string").alias("move_name"),
        _get("$.accuracy", "double").alias("move_accuracy"),
    )


def extract_habitats(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """creature_habitats rows: one per habitat page and listed species.

    The habitat is named by the document itself; an empty list gives no row.
    """
    docs = usable_documents(checked, "habitat")
    names = _get("$.species", "array<struct<name:string>>").getField("name")
    return docs.select(
        *keep,
        _get("$.name", "string").alias("habitat"),
        F.explode(names).alias("creature_name"),
    )


def extract_base_stats(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """creature_base_stats rows: one per creature document and element of ``stats``."""
    docs = usable_documents(checked, "creature")
    stats = _get("$.stats", "array<struct<base_stat:bigint,stat:struct<name:string>>>")
    return (docs.select(
        *keep,
        _get("$.id", "bigint").alias("id"),
        _get("$.name", "string").alias("creature_name"),
        F.explode(stats).alias("s"))
        .select(*keep, "id", "creature_name",
                F.col("s.stat.name").alias("base_stat_name"),
                F.col("s.base_stat").alias("base_stat")))


EXTRACTORS = {
    "creature_info": extract_entities,
    "creature_generations": extract_generations,
    "creature_moves": extract_moves,
    "creature_habitats": extract_habitats,
    "creature_base_stats": extract_base_stats,
}


def extract(checked: DataFrame, dataset: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One raw dataset, cast to its fixed schema.

    ``keep`` names columns of ``checked`` (such as ``url``) carried in front of
    the dataset's columns, for jobs that track which fetch produced each row.
    """
    df = EXTRACTORS[dataset](checked, keep)
    fields = schemas.RAW_DATASETS[dataset].fields
    return df.select(*keep, *(F.col(f.name).cast(f.dataType) for f in fields))


def listing_pages(current: DataFrame) -> DataFrame:
    """Current fetches of listing pages."""
    return current.where(F.col("kind") == "listing")


def parse_listing_pages(current: DataFrame) -> DataFrame:
    """Detail URLs announced by the current, successful listing pages: (resource, list_name, url)."""
    pages = listing_pages(current).where(F.col("status") == 200)
    results = document_value(parse_document(F.col("body")), "$.results",
                             "array<struct<name:string,url:string>>")
    return (pages.select("resource", F.explode(results).alias("e"))
            .select("resource", F.col("e.name").alias("list_name"), F.col("e.url").alias("url")))


def failed_listing_pages(current: DataFrame) -> DataFrame:
    """Listing pages whose current fetch did not succeed; a crawl with any is unusable."""
    return listing_pages(current).where(F.col("status") != 200).select("url", "resource", "status")


def fetch_status_summary(responses: DataFrame) -> DataFrame:
    """Fetches per (resource, kind, status): every fetch counts, retries and failures too.

    Copies are removed first (distinct on url and fetched_at within each group),
    then each URL is reduced to one row before the final, small aggregation.
    """
    fetches = responses.select("resource", "kind", "status", "url", "fetched_at").distinct()
    per_url = fetches.groupBy("resource", "kind", "status", "url").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"))
    return per_url.groupBy("resource", "kind", "status").agg(
        F.sum("n").alias("n_fetches"), F.count(F.lit(1)).alias("n_urls"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def refetch_queue(current: DataFrame) -> DataFrame:
    """Announced detail URLs without a usable current fetch: (url, resource, last_status, reason).

    ``reason`` is ``missing`` (never fetched as a detail), ``status`` (last fetch
    failed) or the validation reason of a status-200 document.
    """
    announced = parse_listing_pages(current).groupBy("url").agg(F.min("resource").alias("resource"))
    checked = checked_details(current).select(
        "url", F.col("status").alias("last_status"), F.col("reason").alias("check"))
    joined = announced.join(checked, "url", "left")
    reason = (F.when(F.col("last_status").isNull(), F.lit("missing"))
              .when(F.col("last_status") != 200, F.lit("status"))
              .otherwise(F.col("check")))
    return (joined.select("url", "resource", "last_status", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# Reference SQL (DuckDB) stating what the queries above return, written
# independently with window functions and DuckDB's JSON functions; tests
# compare the Spark plans with it over the same tables.

_CURRENT_FETCH_CTE = """
WITH fetches AS (
  SELECT DISTINCT url, fetched_at, resource, kind, list_name, status, body FROM api_responses
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn,
         count(*) OVER (PARTITION BY url) AS n_fetches
  FROM fetches
), cur AS (SELECT * FROM ranked WHERE rn = 1)
"""

LATEST_FETCH_PER_URL_SQL = _CURRENT_FETCH_CTE + """
SELECT url, resource, kind, list_name, status, body, fetched_at, n_fetches FROM cur
"""

_CHECKED_CTE = _CURRENT_FETCH_CTE + """
, det AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
  FROM cur WHERE kind = 'detail'
), typed AS (
  SELECT *,
    json_type(doc, '$.id') AS t_id, json_type(doc, '$.name') AS t_name,
    json_type(doc, '$.height') AS t_height, json_type(doc, '$.weight') AS t_weight,
    json_type(doc, '$.types') AS t_types, json_type(doc, '$.stats') AS t_stats,
    json_type(doc, '$.species') AS t_species, json_type(doc, '$.learned_by') AS t_learned,
    json_type(doc, '$.accuracy') AS t_acc,
    str_split(url, '/')[-2] AS id_segment
  FROM det
), checked AS (
  SELECT *, CASE
    WHEN status <> 200 THEN 'status'
    WHEN doc IS NULL THEN 'json'
    WHEN NOT coalesce(CASE resource
      WHEN 'creature' THEN t_id IN ('BIGINT', 'UBIGINT') AND t_name = 'VARCHAR'
           AND t_height IN ('BIGINT', 'UBIGINT') AND t_weight IN ('BIGINT', 'UBIGINT')
           AND t_types = 'ARRAY' AND t_stats = 'ARRAY'
      WHEN 'generation' THEN t_species = 'ARRAY' AND list_name IS NOT NULL
      WHEN 'habitat' THEN t_name = 'VARCHAR' AND t_species = 'ARRAY'
      WHEN 'move' THEN t_name = 'VARCHAR' AND t_learned = 'ARRAY'
           AND t_acc IN ('BIGINT', 'UBIGINT', 'NULL')
      ELSE false END, false) THEN 'key'
    WHEN resource = 'move' AND NOT coalesce(regexp_full_match(id_segment, '-?[0-9]+'), false) THEN 'url'
  END AS reason
  FROM typed
), usable AS (SELECT * FROM checked WHERE reason IS NULL)
"""

USABLE_DOCUMENTS_SQL = _CHECKED_CTE + "SELECT url, resource, list_name, doc, id_segment FROM usable"

DETAIL_REJECTIONS_SQL = _CHECKED_CTE + """
SELECT url, resource, status, fetched_at, reason FROM checked
WHERE reason IS NOT NULL AND NOT (reason = 'status' AND resource <> 'move')
"""

CREATURE_TYPE_ROWS_SQL = _CHECKED_CTE + """
, docs AS (
  SELECT CAST(json_extract(doc, '$.id') AS BIGINT) AS id, json_extract_string(doc, '$.name') AS name,
         CAST(json_extract(doc, '$.height') AS BIGINT) AS height,
         CAST(json_extract(doc, '$.weight') AS BIGINT) AS weight,
         json_extract_string(doc, '$.types[*].type.name') AS type_names
  FROM usable WHERE resource = 'creature'
)
SELECT id, name, height, weight,
       unnest(CASE WHEN len(type_names) = 0 THEN [NULL::VARCHAR] ELSE type_names END) AS types
FROM docs
"""

GENERATION_SPECIES_ROWS_SQL = _CHECKED_CTE + """
, docs AS (
  SELECT list_name, json_extract_string(doc, '$.species[*].name') AS names
  FROM usable WHERE resource = 'generation'
)
SELECT list_name AS generation_name,
       unnest(CASE WHEN len(names) = 0 THEN [NULL::VARCHAR] ELSE names END) AS creature_name
FROM docs
"""

MOVE_LEARNER_ROWS_SQL = _CHECKED_CTE + """
SELECT unnest(json_extract_string(doc, '$.learned_by[*].name')) AS learned_by,
       CAST(id_segment AS BIGINT) AS move_id, json_extract_string(doc, '$.name') AS move_name,
       CAST(json_extract(doc, '$.accuracy') AS DOUBLE) AS move_accuracy
FROM usable WHERE resource = 'move'
"""

HABITAT_SPECIES_ROWS_SQL = _CHECKED_CTE + """
SELECT json_extract_string(doc, '$.name') AS habitat,
       unnest(json_extract_string(doc, '$.species[*].name')) AS creature_name
FROM usable WHERE resource = 'habitat'
"""

BASE_STAT_ROWS_SQL = _CHECKED_CTE + """
, stats AS (
  SELECT CAST(json_extract(doc, '$.id') AS BIGINT) AS id, json_extract_string(doc, '$.name') AS creature_name,
         unnest(json_extract(doc, '$.stats[*]')) AS s
  FROM usable WHERE resource = 'creature'
)
SELECT id, creature_name, json_extract_string(s, '$.stat.name') AS base_stat_name,
       CAST(json_extract(s, '$.base_stat') AS BIGINT) AS base_stat
FROM stats
"""

LISTED_DETAIL_URLS_SQL = _CURRENT_FETCH_CTE + """
, pages AS (
  SELECT resource, unnest(json_extract(body, '$.results[*]')) AS e
  FROM cur WHERE kind = 'listing' AND status = 200 AND json_valid(body)
)
SELECT resource, json_extract_string(e, '$.name') AS list_name, json_extract_string(e, '$.url') AS url
FROM pages
"""

FETCHES_BY_STATUS_SQL = """
WITH fetches AS (SELECT DISTINCT resource, kind, status, url, fetched_at FROM api_responses)
SELECT resource, kind, status, count(*) AS n_fetches, count(DISTINCT url) AS n_urls,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM fetches GROUP BY resource, kind, status
"""

REFETCH_QUEUE_SQL = _CHECKED_CTE + """
, listed AS (
  SELECT resource, json_extract_string(e, '$.url') AS url FROM (
    SELECT resource, unnest(json_extract(body, '$.results[*]')) AS e
    FROM cur WHERE kind = 'listing' AND status = 200 AND json_valid(body))
), announced AS (SELECT url, min(resource) AS resource FROM listed GROUP BY url)
SELECT a.url, a.resource, c.status AS last_status,
       CASE WHEN c.url IS NULL THEN 'missing' WHEN c.status <> 200 THEN 'status' ELSE c.reason END AS reason
FROM announced a LEFT JOIN checked c ON a.url = c.url
WHERE c.url IS NULL OR c.reason IS NOT NULL
"""


def crawl_pace_by_resource(responses: DataFrame) -> DataFrame:
    """How long the crawl spent on each resource and its fetches per minute, to size its concurrency.

    Every fetch counts once, failed attempts and retries included. The pace is
    null for a resource fetched at one moment only.
    """
    span = (F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(6e7)
    return (responses.select("resource", "url", "fetched_at").distinct().groupBy("resource")
            .agg(F.count(F.lit(1)).alias("n_fetches"), F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))
            .withColumn("span_minutes", span)
            .withColumn("fetches_per_minute", F.when(F.col("span_minutes") > 0, F.col("n_fetches") / F.col("span_minutes"))))


CRAWL_PACE_SQL = """
SELECT resource, n_fetches, first_at, last_at, span_minutes, n_fetches / nullif(span_minutes, 0) AS fetches_per_minute
FROM (
  SELECT resource, count(*) AS n_fetches, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
    (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 6e7 AS span_minutes
  FROM (SELECT DISTINCT resource, url, fetched_at FROM api_responses) GROUP BY resource)
"""
