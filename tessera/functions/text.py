"""Text columns: splitting, replacing and extracting by pattern, log-line
parsing, and XML path extraction. All are Spark expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_text(c: Column, pattern: str) -> Column:
    return F.split(c, pattern)


def replace_text(c: Column, pattern: str, replacement: str) -> Column:
    return F.regexp_replace(c, pattern, replacement)


def extract_all(c: Column, pattern: str, group: int = 0) -> Column:
    """Every non-overlapping match, left to right."""
    return F.regexp_extract_all(c, F.lit(pattern), group)


def parse_line(c: Column, pattern: str, fields: Mapping[str, str]) -> Column:
    """Struct of ``matched`` plus one field per capture group (``{name: type}``,
    in group order); unmatched lines give null fields."""
    matched = c.rlike(pattern)
    parts = [matched.alias("matched")]
    for i, (name, typ) in enumerate(fields.items(), start=1):
        parts.append(F.when(matched, F.regexp_extract(c, pattern, i)).try_cast(typ).alias(name))
    return F.struct(*parts)


def xml_extract(c: Column, paths: Mapping[str, str]) -> Column:
    """Struct of XPath string values, one field per ``{name: xpath}``."""
    return F.struct(*[F.xpath_string(c, F.lit(p)).alias(n) for n, p in paths.items()])


def xml_values(c: Column, path: str) -> Column:
    """All values at an XPath, as an array of strings."""
    return F.xpath(c, F.lit(path))


def hash_columns(cols: Sequence[Column], salt: str = "") -> Column:
    """SHA-256 of the salted, separator-joined values (a pseudonym, not a password hash)."""
    return F.sha2(F.concat_ws("\u001f", F.lit(salt), *[x.cast("string") for x in cols]), 256)
