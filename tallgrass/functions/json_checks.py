"""Validation of JSON detail documents, evaluated in the JVM.

Bodies are decoded once, into one ``VARIANT`` for each top-level key that any job reads.
Key checks then look at the JSON type of each required key, so a weight sent as
``"194"`` or a null height is caught, which a schema of plain types would silently
coerce or null out. Of a repeated top-level key the last value counts, and other keys
are skipped, whatever the session allows in a ``VARIANT``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallgrass.functions.columns import id_from_url

# JSON types reported by schema_of_variant for integers of any width.
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# Required top-level keys of each detail document and their JSON type.
# "integer" is a JSON integer, "string" a JSON string, "array" a JSON array and
# "integer_or_null" a key that must be present but may hold null.
REQUIRED_KEYS: dict[str, list[tuple[str, str]]] = {
    "creature": [("id", "integer"), ("name", "string"), ("height", "integer"),
                 ("weight", "integer"), ("types", "array"), ("stats", "array")],
    "generation": [("species", "array")],
    "habitat": [("name", "string"), ("species", "array")],
    "move": [("name", "string"), ("learned_by", "array"),
             ("accuracy", "integer_or_null")],
}


# Top-level keys of listing pages and detail documents that jobs read.
DOCUMENT_KEYS = ("id", "name", "height", "weight", "types", "stats", "species", "learned_by", "accuracy",
                 "power", "pp", "priority", "results", "count", "next")
_ENCLOSED = "array<struct<" + ", ".join(f"{key}: variant" for key in DOCUMENT_KEYS) + ", body_hash: bigint>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_enclosed(body: Column) -> Column:
    """The body parsed as the first element of an array, or null when that is not valid JSON.

    The parser stops at the end of the first JSON value and ignores what follows.
    Here the body's own hash follows, which no text in the body can stand in for.
    """
    return F.from_json(F.concat(F.lit("["), body, F.lit(',{"body_hash":'), F.xxhash64(body), F.lit("}]")), _ENCLOSED, _STRICT)


def enclosed_document(enclosed: Column, body: Column) -> Column:
    """The document of a parsed array, or null when the body was not exactly one JSON object."""
    single = (F.size(enclosed) == 2) & (F.get(enclosed, F.lit(1))["body_hash"] == F.xxhash64(body))
    return F.when(single, F.get(enclosed, F.lit(0)))


def parse_document(body: Column) -> Column:
    """The body as a struct of its keys' values, or null when it is not exactly one JSON object."""
    return enclosed_document(parse_enclosed(body), body)


def document_value(doc: Column, path: str, ddl: str) -> Column:
    """The value at ``path`` (such as ``$.species.name``) of a parsed document, null if absent or of another type."""
    key, *rest = path.removeprefix("$.").split(".", 1)
    return F.try_variant_get(doc[key], ".".join(["$", *rest]), ddl)


def json_type(doc: Column, key: str) -> Column:
    """JSON type of a top-level key: BIGINT, STRING, ARRAY<...>, VOID (null) or null if absent."""
    return F.schema_of_variant(doc[key])


def _type_ok(doc: Column, key: str, kind: str) -> Column:
    t = json_type(doc, key)
    if kind == "integer":
        return t.isin(*INTEGER_TYPES)
    if kind == "integer_or_null":
        return t.isin(*INTEGER_TYPES, "VOID")
    if kind == "string":
        return t == "STRING"
    if kind == "array":
        return t.startswith("ARRAY")
    raise ValueError(f"unknown JSON kind {kind!r}")


def keys_ok(resource: str, doc: Column, list_name: Column) -> Column:
    """All required keys of ``resource`` present, non-null and correctly typed."""
    cond = F.lit(True)
    for key, kind in REQUIRED_KEYS[resource]:
        cond = cond & F.coalesce(_type_ok(doc, key, kind), F.lit(False))
    if resource == "generation":
        # A generation is named by the listing that announced it.
        cond = cond & list_name.isNotNull()
    return cond


def rejection_reason(resource: Column, status: Column, doc: Column,
                     url: Column, list_name: Column) -> Column:
    """Why a current detail fetch cannot be extracted, or null when it can.

    The first failing check wins: ``status`` (only reported for moves; other
    failed fetches are skipped silently), ``json``, ``key`` and ``url`` (a move
    URL whose id segment is not an integer).
    """
    key_case = F.when(resource == F.lit(next(iter(REQUIRED_KEYS))),
                      keys_ok(next(iter(REQUIRED_KEYS)), doc, list_name))
    for name in list(REQUIRED_KEYS)[1:]:
        key_case = key_case.when(resource == F.lit(name), keys_ok(name, doc, list_name))
    key_case = key_case.otherwise(F.lit(False))
    return (
        F.when(status != 200, F.lit("status"))
        .when(doc.isNull(), F.lit("json"))
        .when(~key_case, F.lit("key"))
        .when((resource == "move") & id_from_url(url).isNull(), F.lit("url"))
    )
