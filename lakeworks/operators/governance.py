"""Masking, row filtering and effective access computed from group memberships and grants.

These produce masked datasets and access reports; they do not stop anyone from reading files.
Group and user names match exactly, case included.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASK = "REDACTED"

# Privileges that a table grant can give, and the one needed on its schema and catalog.
TABLE_PRIVILEGES = ("SELECT", "MODIFY")
USAGE = "USAGE"
ALL_PRIVILEGES = "ALL PRIVILEGES"
# Every privilege that ALL PRIVILEGES stands for.
PRIVILEGES = ("USAGE", "SELECT", "MODIFY", "CREATE")
SPREAD = 32  # parts into which the tables of each kind of user are dealt


def reader_groups(memberships: DataFrame, reader: str) -> list[str]:
    """The groups ``reader`` belongs to (a handful of names, read once)."""
    rows = memberships.where(F.col("user_name") == reader).select("group_name").distinct().collect()
    return sorted(r[0] for r in rows)


def mask_columns(df: DataFrame, policies: Mapping[str, str], groups: Sequence[str],
                 mask: str = MASK) -> DataFrame:
    """Show column ``c`` only to members of ``policies[c]``; others see ``mask`` (even for NULL)."""
    out = []
    for f in df.schema.fields:
        if f.name in policies:
            visible = policies[f.name] in set(groups)
            out.append(F.col(f.name) if visible else F.lit(mask).cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def filter_rows(df: DataFrame, policies: Sequence[tuple[str, "Column | str"]],
                groups: Sequence[str]) -> DataFrame:
    """Keep rows for which at least one policy of the reader's groups is TRUE (NULL is not).

    A reader with no applicable policy sees no rows.
    """
    member = set(groups)
    cond = F.lit(False)
    for group, pred in policies:
        if group in member:
            p = F.expr(pred) if isinstance(pred, str) else pred
            cond = cond | F.coalesce(p, F.lit(False))
    return df.where(cond)


def held_grants(grants: DataFrame) -> DataFrame:
    """``(principal, privilege, securable_name)`` currently held.

    The latest row per triple decides; at equal times a revoke wins; exact repeats count once.
    ``ALL PRIVILEGES`` expands into every privilege, so a privilege granted both on its own and
    through ``ALL PRIVILEGES`` appears twice.
    """
    latest = grants.dropDuplicates().groupBy("principal", "privilege", "securable_name").agg(
        F.max_by("action", F.struct(F.col("action_ts"), (F.col("action") == "REVOKE"))).alias("action"))
    held = latest.where(F.col("action") == "GRANT")
    expanded = F.when(F.col("privilege") == ALL_PRIVILEGES,
                      F.array(*[F.lit(p) for p in PRIVILEGES])).otherwise(F.array(F.col("privilege")))
    return held.select("principal", F.explode(expanded).alias("privilege"), "securable_name")


def effective_access(grants: DataFrame, memberships: DataFrame, securables: DataFrame) -> DataFrame:
    """``(user_name, table_name, privilege)`` for SELECT and MODIFY on every table or view.

    A user holds a privilege directly or through a group it belongs to; nothing is inherited from
    schema or catalog grants, and the user also needs USAGE on the table's schema and catalog.
    Users are the members listed in ``memberships`` and every principal in ``grants`` that is an e-mail
    address; other principals are groups.

    Users with the same groups and the same usable schemas can do the same through their groups. That is
    worked out once for all of them, so only the result itself lists tables for each user.
    """
    held = held_grants(grants).distinct()
    members = memberships.select("user_name", "group_name").dropDuplicates()
    users = members.select("user_name").unionByName(
        grants.where(F.contains("principal", F.lit("@"))).select(F.col("principal").alias("user_name"))).distinct()
    principals = members.withColumnRenamed("group_name", "principal").unionByName(
        users.withColumn("principal", F.col("user_name")))
    tables = securables.where(F.col("securable_type").isin("TABLE", "VIEW")).select(
        F.col("full_name").alias("table_name"),
        F.concat("catalog_name", F.lit("."), "schema_name").alias("schema_full"), "catalog_name").distinct()
    on_tables = held.where(F.col("privilege").isin(*TABLE_PRIVILEGES)).join(
        tables, held["securable_name"] == tables["table_name"]).select(
        "principal", "privilege", "table_name", F.struct("schema_full", "catalog_name").alias("place"))

    # ALL PRIVILEGES on tables includes USAGE, which counts on schemas and catalogs only.
    places = tables.select("schema_full", "catalog_name").distinct()
    needed = places.select(F.explode(F.array("schema_full", "catalog_name")).alias("securable_name")).distinct()
    usage = (held.where(F.col("privilege") == USAGE).join(needed, "securable_name", "left_semi")
             .join(principals, "principal").select("user_name", "securable_name").distinct())
    usable = (places.join(usage.withColumnRenamed("securable_name", "schema_full"), "schema_full")
              .join(usage.withColumnRenamed("securable_name", "catalog_name"), ["user_name", "catalog_name"], "left_semi")
              .select("user_name", F.struct("schema_full", "catalog_name").alias("place")))

    able = (usable.groupBy("user_name").agg(F.sort_array(F.collect_set("place")).alias("places"))
            .join(members.groupBy("user_name").agg(F.sort_array(F.collect_set("group_name")).alias("groups")),
                  "user_name", "left").withColumn("groups", F.coalesce("groups", F.array().cast("array<string>"))))
    kinds = able.groupBy("groups", "places").agg(F.min("user_name").alias("first_user"))
    kind_of = able.join(kinds, ["groups", "places"]).select("user_name", "first_user")
    by_group = (kinds.select("first_user", "places", F.explode("groups").alias("principal")).join(on_tables, "principal")
                .where(F.array_contains("places", F.col("place")))
                .select("first_user", "table_name", "privilege").distinct())

    # Few rows on both sides can give very many, so the work is dealt out by number, not by size.
    n = max(SPREAD, 4 * grants.sparkSession.sparkContext.defaultParallelism)
    dealt = (kind_of.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
             .repartition(n, "first_user", "part"))
    through_groups = dealt.join(by_group.withColumn("part", F.pmod(F.hash("table_name"), F.lit(SPREAD))),
                                ["first_user", "part"]).select("user_name", "table_name", "privilege")
    direct = (on_tables.withColumnRenamed("principal", "user_name").join(usable, ["user_name", "place"], "left_semi")
              .join(kind_of, "user_name").join(by_group, ["first_user", "table_name", "privilege"], "left_anti")
              .select("user_name", "table_name", "privilege").distinct())
    return through_groups.unionByName(direct)
