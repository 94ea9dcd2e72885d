"""Projections, filters, joins, sorts and set operations over DataFrames.

Every function takes and returns a DataFrame and only composes built-in
Spark expressions, so Catalyst keeps column pruning, predicate pushdown and
whole-stage code generation intact.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- projections

def select_columns(df: DataFrame, cols: Sequence[ColumnLike]) -> DataFrame:
    """Keep columns or nested paths (``"a.b"`` keeps the leaf as ``b``)."""
    return df.select(*[_col(c) for c in cols])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove top-level columns or nested struct fields (``"addr.street"``)."""
    out = df
    for c in cols:
        if "." in c:
            top, rest = c.split(".", 1)
            out = out.withColumn(top, F.col(top).dropFields(rest))
        else:
            out = out.drop(c)
    return out


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def add_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(exprs))


def filter_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Keep rows where ``cond`` is true; a null condition drops the row."""
    return df.filter(cond)


def drop_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.na.drop(how="any", subset=list(cols) if cols else None)


def sample_rows(df: DataFrame, key: ColumnLike, one_in: int) -> DataFrame:
    """Repeatable sample of about one key in ``one_in``.

    Membership depends only on the key: the first 8 hex digits of the MD5 of
    the key's text, read as an unsigned integer, modulo ``one_in`` equal 0.
    Every row of a sampled key is kept, so per-key aggregates stay exact.
    """
    k = _col(key)
    bucket = F.conv(F.substring(F.md5(k.cast("string")), 1, 8), 16, 10).cast("bigint")
    return df.filter(k.isNotNull() & ((bucket % one_in) == 0))


EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres (haversine formula)."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def within_radius(df: DataFrame, lat: ColumnLike, lon: ColumnLike,
                  center: tuple[float, float], meters: float,
                  distance_col: str = "distance_m") -> DataFrame:
    """Points within ``meters`` of ``center`` with their distance.

    A cheap latitude band filter runs first (prunable, codegen-friendly);
    the exact haversine test decides.
    """
    import math
    clat, clon = center
    band = math.degrees(meters / EARTH_RADIUS_M)
    la, lo = _col(lat), _col(lon)
    d = haversine_m(la, lo, F.lit(clat), F.lit(clon))
    return (df.filter((la >= clat - band) & (la <= clat + band))
              .withColumn(distance_col, d)
              .filter(F.col(distance_col) <= meters))


# ---------------------------------------------------------------------- joins

def inner_join(df: DataFrame, right: DataFrame, on) -> DataFrame:
    return df.join(right, on=on, how="inner")


def left_join(df: DataFrame, right: DataFrame, on) -> DataFrame:
    return df.join(right, on=on, how="left")


def enrich(df: DataFrame, dimensions: Iterable[tuple[DataFrame, object]], how: str = "inner") -> DataFrame:
    """Join a fact table to several dimension tables in turn; ``how="left"`` keeps facts without a match."""
    out = df
    for dim, on in dimensions:
        out = out.join(dim, on=on, how=how)
    return out


def semi_anti_join(df: DataFrame, right: DataFrame, on, keep: bool = True) -> DataFrame:
    """Rows with (``keep``) or without a match in ``right``. Null keys never match."""
    return df.join(right, on=on, how="left_semi" if keep else "left_anti")


def lookup(df: DataFrame, right: DataFrame, left_key: str, right_key: str,
           fields: Sequence[str], alias: str, order: Sequence[str]) -> DataFrame:
    """Nest the matching rows of ``right`` as an array sorted by ``order``.

    The array is empty, never null, when nothing matches; null keys match
    nothing. The right side is grouped once per key (partial aggregation
    before the shuffle), then left-joined, so no row of ``df`` is repeated.
    """
    from pyspark.sql import types as T
    sort_fields = list(order) + [f for f in fields if f not in order]
    nested = (right.filter(F.col(right_key).isNotNull())
                   .groupBy(F.col(right_key).alias("__k"))
                   .agg(F.sort_array(F.collect_list(F.struct(*sort_fields))).alias("__arr")))
    proj = F.transform("__arr", lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    elem = T.StructType([T.StructField(f, right.schema[f].dataType) for f in fields])
    empty = F.array().cast(T.ArrayType(elem))
    joined = df.join(nested, df[left_key] == nested["__k"], "left")
    return joined.withColumn(alias, F.coalesce(proj, empty)).drop("__k", "__arr")


def diff_tables(old: DataFrame, new: DataFrame, keys: Sequence[str],
                compare: Sequence[str]) -> DataFrame:
    """Label keys added, removed or changed, with the sorted changed columns.

    One full outer join on the key; two nulls compare equal (``<=>``).
    """
    o = old.select(*keys, *[F.col(c).alias(f"__o_{c}") for c in compare]).withColumn("__o", F.lit(True))
    n = new.select(*keys, *[F.col(c).alias(f"__n_{c}") for c in compare]).withColumn("__n", F.lit(True))
    j = o.join(n, on=list(keys), how="full_outer")
    diffs = [F.when(~F.col(f"__o_{c}").eqNullSafe(F.col(f"__n_{c}")), F.lit(c)) for c in sorted(compare)]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    change = (F.when(F.col("__o").isNull(), F.lit("added"))
               .when(F.col("__n").isNull(), F.lit("removed"))
               .when(F.size(changed) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (j.select(*keys, change.alias("change"),
                     F.when(F.col("__o").isNull() | F.col("__n").isNull(), empty)
                      .otherwise(changed).alias("changed_cols"))
             .filter(F.col("change").isNotNull()))


# ---------------------------------------------------------- sorts and limits

def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order`` (planned as a distributed top-k)."""
    return df.orderBy(*order).limit(k)


def page(df: DataFrame, order: Sequence[Column], skip: int, limit: int,
         position_col: str = "position") -> DataFrame:
    """Rows ``skip + 1`` to ``skip + limit`` by ``order``, with 1-based positions.

    ``limit = 0`` means all rows after ``skip``. When a limit is given the
    sort keeps only ``skip + limit`` rows per task (top-k), so no task ever
    holds the whole table.
    """
    if limit:
        head = df.orderBy(*order).limit(skip + limit)
    else:
        head = df
    w = Window.orderBy(*order)
    ranked = head.withColumn(position_col, F.row_number().over(w))
    out = ranked.filter(F.col(position_col) > skip)
    if limit:
        out = out.filter(F.col(position_col) <= skip + limit)
    return out


def rank_within(df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[Column],
                start: int, stop: int, rank_col: str = "rank", base: int = 1) -> DataFrame:
    """Rows at positions ``start..stop`` (inclusive) per key, by ``order``.

    ``row_number`` filtered by a constant bound is planned with a window
    group limit, which keeps at most ``stop`` rows per key in each task
    before the shuffle; a hot key therefore costs no more than a cold one.
    """
    w = Window.partitionBy(*[_col(k) for k in keys]).orderBy(*order)
    shift = 1 - base
    ranked = df.withColumn("__rn", F.row_number().over(w))
    kept = ranked.filter((F.col("__rn") >= start + shift) & (F.col("__rn") <= stop + shift))
    return kept.withColumn(rank_col, (F.col("__rn") - shift).cast("int")).drop("__rn")


# ------------------------------------------------------------ set operations

def append_tables(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def distinct_values(df: DataFrame, cols: Sequence[str], where: Column | None = None) -> DataFrame:
    out = df.filter(where) if where is not None else df
    return out.select(*cols).distinct()


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One whole row per key: the first by ``order``, or any one if no order."""
    if not order:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def update_sets(current: DataFrame, added: DataFrame, removed: DataFrame,
                cols: Sequence[str]) -> DataFrame:
    """Set membership after adding and removing ``(key, member)`` pairs in bulk."""
    return (current.select(*cols).unionByName(added.select(*cols)).distinct()
                   .join(removed.select(*cols).distinct(), on=list(cols), how="left_anti"))


# ---------------------------------------------------------- nested values

def unwind(df: DataFrame, col: str, keep_empty: bool = False, position: str | None = None,
           alias: str | None = None) -> DataFrame:
    """One row per array element; with ``keep_empty`` a null or empty array
    keeps one row with a null element. ``position`` adds the 1-based index."""
    name = alias or col
    others = [c for c in df.columns if c != col]
    if position:
        gen = F.posexplode_outer(col) if keep_empty else F.posexplode(col)
        out = df.select(*others, gen.alias("__pos", name))
        return out.withColumn(position, (F.col("__pos") + 1).cast("int")).drop("__pos")
    gen = F.explode_outer(col) if keep_empty else F.explode(col)
    return df.select(*others, gen.alias(name))


def filter_nested(df: DataFrame, path: str, cond=None, present: bool | None = None) -> DataFrame:
    """Rows whose dotted ``path`` meets ``cond`` (a function of the value), or
    whose value is present (non-null) or absent."""
    v = F.col(path)
    out = df
    if present is not None:
        out = out.filter(v.isNotNull() if present else v.isNull())
    if cond is not None:
        out = out.filter(cond(v))
    return out


def filter_array(df: DataFrame, col: str, mode: str, arg) -> DataFrame:
    """Array tests: 'contains' a value, 'all' of values, 'overlaps' values,
    'size' equal to n, or 'element' (one element meets the predicate ``arg``)."""
    c = F.col(col)
    if mode == "contains":
        cond = F.array_contains(c, arg)
    elif mode == "all":
        cond = F.size(F.array_except(F.array(*[F.lit(x) for x in arg]), c)) == 0
    elif mode == "overlaps":
        cond = F.arrays_overlap(c, F.array(*[F.lit(x) for x in arg]))
    elif mode == "size":
        cond = F.size(c) == arg
    elif mode == "element":
        cond = F.exists(c, arg)
    else:
        raise ValueError(f"unknown array test {mode!r}")
    return df.filter(F.coalesce(cond, F.lit(False)))
