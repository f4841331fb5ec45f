"""Scalar column expressions, all evaluated in the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+$"


def id_from_url(url: Column | str) -> Column:
    """The integer in the URL's second-to-last ``/`` segment, else null.

    ``.../move/12/`` and ``.../move/12/?offset=0`` give 12. Without the slash
    after the id (``.../move/12``) the second-to-last segment is the resource
    name, so the result is null: such URLs are rejected by validation.
    """
    segment = F.try_element_at(F.split(F.col(url) if isinstance(url, str) else url, "/"), F.lit(-2))
    return F.when(segment.rlike(_INTEGER), segment.try_cast("bigint"))


def table_name_from_path(path: Column | str) -> Column:
    """The warehouse table a lake object is loaded into.

    It is the path's last ``/`` segment cut before its first ``.``, so
    ``lake/exports/data/creature_moves.snappy.parquet`` gives ``creature_moves``.
    A trailing ``/`` (a dataset directory) is ignored.
    """
    p = F.col(path) if isinstance(path, str) else path
    base = F.substring_index(F.regexp_replace(p, "/+$", ""), "/", -1)
    return F.substring_index(base, ".", 1)


def has_surrounding_space(name: Column) -> Column:
    return name.rlike(r"^\s|\s$")


def has_upper_case(name: Column) -> Column:
    return name.rlike(r"\p{Lu}")


def has_non_ascii(name: Column) -> Column:
    return name.rlike(r"[^\x00-\x7F]")


def clean_name(name: Column) -> Column:
    """The name trimmed of surrounding white space and lower-cased, accents kept."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def name_problems(name: Column) -> Column:
    """Comma-joined labels of how a name breaks the naming form, or ''."""
    return F.concat_ws(
        ",",
        F.when(has_surrounding_space(name), F.lit("space")),
        F.when(has_upper_case(name), F.lit("case")),
        F.when(has_non_ascii(name), F.lit("non_ascii")),
    )
