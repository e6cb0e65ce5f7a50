"""Row-level changes on plain tables: delete, update, upsert, change capture, replay and history.

A *change table* holds the row's columns plus ``_change_type`` (``insert``, ``delete``,
``update_preimage``, ``update_postimage``) and ``_commit_version``. Every function here maps
DataFrames to DataFrames, so the same code serves any storage format; ``versions.VersionedTable``
stores the results.

Semantics follow SQL ``MERGE``: NULL keys never match, a NULL source value overwrites the target
value, and two different source rows for one key are an error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
INSERT, DELETE = "insert", "delete"
PREIMAGE, POSTIMAGE = "update_preimage", "update_postimage"


class MergeConflict(ValueError):
    """Two different source rows carry the same non-NULL key."""


def _cond(c) -> Column:
    return F.coalesce(F.expr(c) if isinstance(c, str) else c, F.lit(False))


def delete_where(df: DataFrame, cond) -> DataFrame:
    """Rows for which ``cond`` is not TRUE (a NULL condition keeps the row)."""
    return df.where(~_cond(cond))


def update_where(df: DataFrame, cond, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` is TRUE; every assignment sees the old row."""
    hit = _cond(cond)
    out = []
    for field in df.schema.fields:
        if field.name in assignments:
            new = assignments[field.name]
            new = F.expr(new) if isinstance(new, str) else new
            out.append(F.when(hit, new).otherwise(F.col(field.name))
                       .cast(field.dataType).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def delete_changes(df: DataFrame, cond, version: int) -> DataFrame:
    """Change rows of ``delete_where``: one ``delete`` row per removed row."""
    return df.where(_cond(cond)).select(
        "*", F.lit(DELETE).alias(CHANGE_TYPE), F.lit(version).cast("long").alias(COMMIT_VERSION))


def update_changes(df: DataFrame, cond, assignments: Mapping[str, Column], version: int) -> DataFrame:
    """Change rows of ``update_where``: a pre- and post-image per row meeting the condition."""
    hit = df.where(_cond(cond))
    after = update_where(hit, F.lit(True), assignments)
    return _tag(hit, PREIMAGE, version).unionByName(_tag(after, POSTIMAGE, version))


def _tag(df: DataFrame, change: str, version: int) -> DataFrame:
    return df.select("*", F.lit(change).alias(CHANGE_TYPE),
                     F.lit(version).cast("long").alias(COMMIT_VERSION))


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str],
               prefix: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & (left[k] == right[f"{prefix}{k}"])
    return cond


def check_source_conflicts(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``MergeConflict`` when two distinct source rows share a non-NULL key."""
    distinct = source.dropDuplicates()
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    clash = distinct.where(nonnull).groupBy(*keys).count().where(F.col("count") > 1).limit(1)
    if clash.count():
        raise MergeConflict(f"several source rows match one target row on {list(keys)}")


def _prepared_source(target: DataFrame, source: DataFrame, keys: Sequence[str],
                     update_cols: Sequence[str] | None,
                     insert_cols: Sequence[str] | None) -> DataFrame:
    missing = [k for k in keys if k not in source.columns]
    if missing:
        raise ValueError(f"source lacks key columns {missing}")
    cols = [c for c in target.columns if c in set(source.columns)]
    src = source.select(*cols).dropDuplicates()
    for c in target.columns:
        if c not in src.columns:
            src = src.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
    return src.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in target.columns])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], version: int = 1,
           update_cols: Sequence[str] | None = None, insert_cols: Sequence[str] | None = None,
           check_conflicts: bool = True) -> tuple[DataFrame, DataFrame]:
    """Merge ``source`` into ``target`` by ``keys``.

    Matched target rows take the source's values (all columns, or ``update_cols``), NULLs
    included; source rows without a match are inserted (all columns, or ``insert_cols`` with the
    rest NULL); other target rows stay. Exact repeated source rows count once. Columns of the
    source that the target lacks are ignored.

    Returns ``(new_state, changes)``: the merged table and its change rows (``insert`` rows and an
    ``update_preimage``/``update_postimage`` pair per matched row), both lazy.

    One full outer join on the keys gives the state and all change rows. Rows with a NULL key match
    nothing, so they stay out of the join and never meet in one task.
    """
    src = _prepared_source(target, source, keys, update_cols, insert_cols)
    if check_conflicts:
        check_source_conflicts(src, keys)
    cols = target.columns
    upd = list(update_cols) if update_cols is not None else cols
    ins = list(insert_cols) if insert_cols is not None else cols

    has_key = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    keyed = src.where(has_key)
    s = keyed.select(*[F.col(c).alias(f"s__{c}") for c in cols]).withColumn("s__present", F.lit(True))
    t = target.where(has_key).withColumn("t__present", F.lit(True))
    joined = t.join(s, _key_match(t, s, keys, "s__"), "full")
    kinds = {c: target.schema[c].dataType for c in cols}
    state = joined.select(*[
        F.when(F.col("s__present") & F.col("t__present"), F.col(f"s__{c}") if c in upd else F.col(c))
         .when(F.col("s__present"), F.col(f"s__{c}") if c in ins else F.lit(None))
         .otherwise(F.col(c)).cast(kinds[c]).alias(c) for c in cols])
    keyless = src.where(~has_key).select(*[
        (F.col(c) if c in ins else F.lit(None)).cast(kinds[c]).alias(c) for c in cols])
    state = state.unionByName(target.where(~has_key)).unionByName(keyless)
    matched = joined.where(F.col("s__present") & F.col("t__present"))
    pre = matched.select(*cols)
    post = matched.select(*[(F.col(f"s__{c}") if c in upd else F.col(c)).alias(c) for c in cols])
    inserted = joined.where(F.col("s__present") & F.col("t__present").isNull()).select(*[
        (F.col(f"s__{c}") if c in ins else F.lit(None)).cast(kinds[c]).alias(c) for c in cols])
    inserted = inserted.unionByName(keyless)

    changes = (_tag(inserted, INSERT, version)
               .unionByName(_tag(pre, PREIMAGE, version))
               .unionByName(_tag(post, POSTIMAGE, version)))
    return state, changes


def _rows_differ(cols: Sequence[str], left: str, right: str) -> Column:
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return ~same


def capture_changes(before: DataFrame, after: DataFrame, keys: Sequence[str],
                    version: int) -> DataFrame:
    """Change rows that turn ``before`` into ``after``, matching rows by ``keys``.

    A key only in ``before`` gives ``delete``; only in ``after`` gives ``insert``; in both with any
    differing value (NULL differs from a value) gives an ``update_preimage``/``update_postimage``
    pair; equal rows give nothing. Non-NULL keys must be unique on each side. Rows with a NULL key
    cannot be matched by key, so they are compared as multisets: rows that only ``before`` holds
    are deleted and rows that only ``after`` holds are inserted.
    """
    cols = before.columns
    after = after.select(*[F.col(c).cast(before.schema[c].dataType).alias(c) for c in cols])
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    b = before.where(has_key).select(*[F.col(c).alias(f"b__{c}") for c in cols]) \
        .withColumn("b__present", F.lit(True))
    a = after.where(has_key).select(*[F.col(c).alias(f"a__{c}") for c in cols]) \
        .withColumn("a__present", F.lit(True))
    cond = F.lit(True)
    for k in keys:
        cond = cond & (b[f"b__{k}"] == a[f"a__{k}"])
    j = b.join(a, cond, "full")
    both = F.col("b__present") & F.col("a__present")
    images = F.when(both & _rows_differ(cols, "b__", "a__"), F.array(
        F.struct(*[F.col(f"b__{c}").alias(c) for c in cols], F.lit(PREIMAGE).alias(CHANGE_TYPE)),
        F.struct(*[F.col(f"a__{c}").alias(c) for c in cols], F.lit(POSTIMAGE).alias(CHANGE_TYPE)),
    )).when(F.col("a__present").isNull(), F.array(
        F.struct(*[F.col(f"b__{c}").alias(c) for c in cols], F.lit(DELETE).alias(CHANGE_TYPE)),
    )).when(F.col("b__present").isNull(), F.array(
        F.struct(*[F.col(f"a__{c}").alias(c) for c in cols], F.lit(INSERT).alias(CHANGE_TYPE)),
    ))
    keyed = j.where(images.isNotNull()).select(F.inline(images))
    b_null, a_null = before.where(~has_key), after.where(~has_key)
    unkeyed = b_null.exceptAll(a_null).withColumn(CHANGE_TYPE, F.lit(DELETE)).unionByName(
        a_null.exceptAll(b_null).withColumn(CHANGE_TYPE, F.lit(INSERT)))
    return keyed.unionByName(unkeyed).withColumn(COMMIT_VERSION, F.lit(version).cast("long"))


def changes_since(changes: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Change rows with ``start <= _commit_version <= end`` (no upper bound when ``end`` is None)."""
    cond = F.col(COMMIT_VERSION) >= start
    if end is not None:
        cond = cond & (F.col(COMMIT_VERSION) <= end)
    return changes.where(cond)


def state_as_of(base: DataFrame, changes: DataFrame, keys: Sequence[str],
                version: int) -> DataFrame:
    """Rebuild a table at ``version`` from its version-0 rows and its change rows.

    Rows with non-NULL keys are resolved per key: the latest image up to ``version`` wins and a
    ``delete`` removes the key; this is one hash aggregation, so it scales with the table and a
    key never holds more rows than there are versions. Rows with a NULL key can never be matched
    by key, so they are resolved as a multiset: version-0 rows, inserts and post-images, less
    deletes and pre-images.
    """
    cols = base.columns
    upto = changes.where(F.col(COMMIT_VERSION) <= version)
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()

    images = (base.select(*cols, F.lit(-1).cast("long").alias("__v"), F.lit(0).alias("__gone"))
              .unionByName(upto.where(F.col(CHANGE_TYPE) != PREIMAGE)
                           .select(*cols, F.col(COMMIT_VERSION).alias("__v"),
                                   (F.col(CHANGE_TYPE) == DELETE).cast("int").alias("__gone"))))
    keyed = images.where(~key_null)
    latest = keyed.groupBy(*keys).agg(F.max_by(
        F.struct(*[F.col(c) for c in cols], F.col("__gone")),
        F.struct(F.col("__v"), F.col("__gone"))).alias("__row"))
    keyed_state = latest.where(F.col("__row.__gone") == 0) \
        .select(*[F.col(f"__row.{c}").alias(c) for c in cols])

    plus = base.where(key_null).select(*cols).unionByName(
        upto.where(key_null & F.col(CHANGE_TYPE).isin(INSERT, POSTIMAGE)).select(*cols))
    minus = upto.where(key_null & F.col(CHANGE_TYPE).isin(DELETE, PREIMAGE)).select(*cols)
    return keyed_state.unionByName(plus.exceptAll(minus))


def revert_to(base: DataFrame, changes: DataFrame, keys: Sequence[str], version: int,
              new_version: int) -> DataFrame:
    """Change rows, committed as ``new_version``, that roll the table back to ``version``."""
    latest = new_version - 1
    current = state_as_of(base, changes, keys, latest)
    past = state_as_of(base, changes, keys, version)
    return capture_changes(current, past, keys, new_version)


def change_counts(changes: DataFrame) -> DataFrame:
    """Per version: rows inserted, updated (pairs of images count once) and deleted."""
    ct = F.col(CHANGE_TYPE)
    return changes.groupBy(F.col(COMMIT_VERSION).alias("version")).agg(
        F.count_if(ct == INSERT).alias("num_inserted"),
        F.count_if(ct == POSTIMAGE).alias("num_updated"),
        F.count_if(ct == DELETE).alias("num_deleted"),
    )


def change_history(base: DataFrame, changes: DataFrame, last_version: int | None = None,
                   operations: Mapping[int, str] | None = None) -> DataFrame:
    """History table: one row per version with its operation and inserted/updated/deleted counts.

    Version 0 inserts all rows of ``base``. Versions between 1 and ``last_version`` that wrote no
    change rows still get a row of zeros.
    """
    v0 = base.agg(F.count(F.lit(1)).alias("num_inserted")).select(
        F.lit(0).cast("long").alias("version"), "num_inserted",
        F.lit(0).cast("long").alias("num_updated"), F.lit(0).cast("long").alias("num_deleted"))
    counts = change_counts(changes)
    if last_version is not None and last_version >= 1:
        spark = base.sparkSession
        versions = spark.range(1, last_version + 1).select(F.col("id").alias("version"))
        counts = versions.join(counts, "version", "left").select(
            "version", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                         for c in ("num_inserted", "num_updated", "num_deleted")])
    out = v0.unionByName(counts.select("version", "num_inserted", "num_updated", "num_deleted"))
    if operations:
        op = F.lit(None).cast("string")
        for v, name in operations.items():
            op = F.when(F.col("version") == v, F.lit(name)).otherwise(op)
        out = out.select("version", op.alias("operation"), "num_inserted", "num_updated",
                         "num_deleted")
    return out
