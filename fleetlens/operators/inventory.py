"""Database inventory from file metadata, and the selections maintenance jobs
make over it: include/exclude rules, requested names, path-safe name clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import DEFAULT_INSTANCE_NAME, percent_pattern_to_like, remove_path_unsafe

# Database ids 1-4 are the system databases (master, tempdb, model, msdb).
LAST_SYSTEM_DATABASE_ID = 4

# Selection keywords accepted in a rule list, and the class each selects.
KEYWORDS = {
    "SYSTEM_DATABASES": lambda: F.col("is_system"),
    "USER_DATABASES": lambda: ~F.col("is_system"),
    "ALL_DATABASES": lambda: F.lit(True),
    "AVAILABILITY_GROUP_DATABASES": lambda: F.col("is_replicated"),
}


def database_inventory(files: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """One row per instance and database name: id, system or user, replicated or not,
    file count and size in MB (data and log)."""
    inv = files.groupBy("instance", "database_name").agg(
        F.min("database_id").alias("database_id"), F.count("*").alias("n_files"),
        F.expr("sum(size) * 8 div 1024").alias("size_mb"),
        F.expr("coalesce(sum(CASE WHEN type = 1 THEN size END), 0) * 8 div 1024").alias("log_size_mb"))
    inv = inv.withColumn("is_system", F.col("database_id") <= LAST_SYSTEM_DATABASE_ID)
    if states is None:
        inv = inv.withColumn("is_replicated", F.lit(False))
    else:
        replicated = states.select("instance", "database_name").distinct().withColumn("_r", F.lit(True))
        inv = (inv.join(replicated, ["instance", "database_name"], "left")
               .withColumn("is_replicated", F.coalesce("_r", F.lit(False))).drop("_r"))
    return inv.select("instance", "database_name", "database_id", "is_system", "is_replicated", "n_files",
                      "size_mb", "log_size_mb")


def parse_rule_items(rules: str) -> list[str]:
    """Trimmed items of a comma-separated rule list, empty items dropped."""
    return [item.strip() for item in rules.split(",") if item.strip()]


def _matches(item: str, name: str) -> Column:
    word = item.upper()
    if word in KEYWORDS:
        return KEYWORDS[word]()
    return F.col(name).ilike(percent_pattern_to_like(item))


def select_by_patterns(inventory: DataFrame, rules: str, name: str = "database_name") -> DataFrame:
    """Databases selected by include and exclude rules (exclusion wins), with the
    1-based position of the first matching include.

    The rule list is a job parameter, so each item becomes a column predicate
    evaluated on the inventory rows; no rule table is joined.
    """
    items = parse_rule_items(rules)
    position = F.lit(None).cast("int")
    excluded = F.lit(False)
    for pos in range(len(items), 0, -1):
        item = items[pos - 1]
        if item.startswith("-"):
            excluded = excluded | _matches(item[1:].strip(), name)
        else:
            position = F.when(_matches(item, name), F.lit(pos)).otherwise(position)
    return (inventory.select("instance", F.col(name).alias("database_name"), position.alias("position"),
                             F.coalesce(excluded, F.lit(False)).alias("_excluded"))
            .filter(F.col("position").isNotNull() & ~F.col("_excluded"))
            .drop("_excluded"))


def unmatched_requests(inventory: DataFrame, requested: str) -> DataFrame:
    """Requested names (wildcards ignored) that match no database of an instance, ignoring case."""
    items = [i for i in parse_rule_items(requested) if "%" not in i]
    wanted = (inventory.select("instance").distinct()
              .select("instance", F.explode(F.array(*[F.lit(i) for i in items])).alias("requested_name")))
    have = inventory.select("instance", F.lower("database_name").alias("_lname")).distinct()
    return wanted.join(have, (wanted.instance == have.instance)
                       & (F.lower(wanted.requested_name) == have._lname), "left_anti")


def name_collisions(inventory: DataFrame) -> DataFrame:
    """Databases of one instance whose names are equal once path-unsafe characters are
    removed and case is ignored.  The name list per clash is bounded by the
    databases of one server."""
    clean = F.upper(remove_path_unsafe("database_name"))
    return (inventory.groupBy("instance", clean.alias("clean_name"))
            .agg(F.count_distinct("database_name").alias("n"),
                 F.array_join(F.array_sort(F.collect_set("database_name")), ",").alias("names"))
            .filter(F.col("n") >= 2))


def user_database_lists(inventory: DataFrame, first_user_id: int = LAST_SYSTEM_DATABASE_ID + 1) -> DataFrame:
    """Sorted, comma-separated user database names per instance (bounded by the
    databases of one server)."""
    return (inventory.filter(F.col("database_id") >= first_user_id)
            .groupBy("instance")
            .agg(F.count_distinct("database_name").alias("n"),
                 F.array_join(F.array_sort(F.collect_set("database_name")), ",").alias("names")))


def uniformity(files: DataFrame, database: str = "tempdb", file_type: int = 0) -> DataFrame:
    """Whether all data files of a database have one size and one growth on each instance."""
    return (files.filter((F.col("database_name") == database) & (F.col("type") == file_type))
            .groupBy("instance")
            .agg(F.count("*").alias("n_files"), F.count_distinct("size").alias("n_sizes"),
                 F.count_distinct("growth").alias("n_growths"))
            .withColumn("uniform", (F.col("n_sizes") == 1) & (F.col("n_growths") == 1)))


def missing_on_replica(replicas: DataFrame, files: DataFrame, first_user_id: int = LAST_SYSTEM_DATABASE_ID + 1) -> DataFrame:
    """User databases present on one replica server of a group and absent from another.

    A database's present servers pair with the group's other servers; an
    availability group has at most nine replicas, so the pairing is bounded.
    """
    servers = replicas.select("group_id", F.col("replica_server_name").alias("server")).distinct()
    dbs = (files.filter(F.col("database_id") >= first_user_id)
           .select(F.col("instance").alias("server"), "database_name").distinct())
    present = servers.join(dbs, "server")
    candidates = present.join(servers.withColumnRenamed("server", "missing_on"), "group_id").filter(
        F.col("missing_on") != F.col("server"))
    has = dbs.select(F.col("server").alias("missing_on"), "database_name")
    return (candidates.join(has, ["missing_on", "database_name"], "left_anti")
            .select("group_id", "database_name", F.col("server").alias("present_on"), "missing_on"))


def split_instance_names(instances: DataFrame, col: str = "instance") -> DataFrame:
    """Server and instance parts of ``server\\instance`` names; the default instance
    name when no part is given."""
    c = F.col(col)
    return instances.select(c.alias("instance")).distinct().select(
        "instance", F.substring_index("instance", "\\", 1).alias("server"),
        F.when(F.col("instance").contains("\\"), F.regexp_extract("instance", r"^[^\\]*\\(.*)$", 1))
        .otherwise(F.lit(DEFAULT_INSTANCE_NAME)).alias("instance_name"))
