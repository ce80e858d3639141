"""Index and statistics maintenance planning over collected index statistics.

An index is ``(instance, database_name, schema_name, object_name, index_id)``;
a statistic is the same object plus ``statistics_name``.  The plans only
decide; they never act on a server.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import percent_pattern_to_like

OBJECT_KEY = ["instance", "database_name", "schema_name", "object_name"]
INDEX_KEY = OBJECT_KEY + ["index_id"]
STAT_KEY = OBJECT_KEY + ["statistics_name"]

# Fragmentation thresholds (percent) separating Low / Medium / High.
FRAGMENTATION_MEDIUM = 5.0
FRAGMENTATION_HIGH = 30.0
# Smallest index (in pages) worth maintaining.
MIN_PAGES = 1000

REORGANIZE, REBUILD_ONLINE, REBUILD_OFFLINE = "REORGANIZE", "REBUILD_ONLINE", "REBUILD_OFFLINE"
# Preferred actions per fragmentation level, in order; the first allowed one wins.
PREFERENCES = {
    "Medium": [REORGANIZE, REBUILD_ONLINE, REBUILD_OFFLINE],
    "High": [REBUILD_ONLINE, REBUILD_OFFLINE],
}


def leaf_rows(index_stats: DataFrame) -> DataFrame:
    """One leaf in-row row per index partition.

    Repeated rows collapse; when one index partition has several different
    leaf rows, the one with the most pages counts (ties: highest
    fragmentation).  ``max_by`` combines map-side before the shuffle.
    """
    leaf = index_stats.filter((F.col("index_level") == 0) & (F.col("alloc_unit_type") == "IN_ROW_DATA"))
    payload = [c for c in leaf.columns if c not in INDEX_KEY + ["partition_number"]]
    rank = F.struct(F.col("page_count"), F.coalesce(F.col("fragmentation"), F.lit(float("-inf"))),
                    F.col("row_count"), F.col("modification_counter"))
    best = leaf.groupBy(*INDEX_KEY, "partition_number").agg(F.max_by(F.struct(*payload), rank).alias("r"))
    return best.select(*INDEX_KEY, "partition_number", "r.*")


def fragmentation_level(frag: str = "fragmentation") -> Column:
    f = F.col(frag)
    return (F.when(f.isNull(), F.lit(None).cast("string"))
            .when(f >= FRAGMENTATION_HIGH, F.lit("High"))
            .when(f >= FRAGMENTATION_MEDIUM, F.lit("Medium"))
            .otherwise(F.lit("Low")))


def _allowed(action: str) -> Column:
    if action == REORGANIZE:
        return F.coalesce(F.col("allow_page_locks"), F.lit(False))
    return F.lit(True)


def maintenance_action(level: Column) -> Column:
    """First preferred action allowed for the level; a paused resumable rebuild
    always resumes online."""
    choice = F.lit(None).cast("string")
    for lvl in ("High", "Medium"):
        pick = F.lit(None).cast("string")
        for action in reversed(PREFERENCES[lvl]):
            pick = F.when(_allowed(action), F.lit(action)).otherwise(pick)
        choice = F.when(level == lvl, pick).otherwise(choice)
    skip = (F.col("fragmentation").isNull() | (F.col("page_count") < MIN_PAGES)
            | F.coalesce(F.col("is_read_only"), F.lit(False)) | (level == "Low"))
    planned = F.when(skip, F.lit(None).cast("string")).otherwise(choice)
    return F.when(F.coalesce(F.col("resumable_paused"), F.lit(False)), F.lit(REBUILD_ONLINE)).otherwise(planned)


def maintenance_plan(index_stats: DataFrame, index_types=(1, 2)) -> DataFrame:
    """Per index partition: level and action (null when nothing is to be done)."""
    leaf = leaf_rows(index_stats).filter(F.col("index_type").isin(list(index_types)))
    level = fragmentation_level()
    return leaf.select(*INDEX_KEY, "partition_number", "fragmentation", "page_count",
                       level.alias("level"), maintenance_action(level).alias("action"))


def stale_statistics(index_stats: DataFrame, level_pct: float = 10.0) -> DataFrame:
    """Statistics whose modifications reach ``level_pct`` percent of the rows or the
    square-root rule ``sqrt(rows * 1000)``; statistics refreshed by a whole-index
    rebuild in the plan are marked skipped and not stale."""
    stats = (index_stats.filter(F.col("statistics_name").isNotNull())
             .groupBy(*STAT_KEY)
             .agg(F.max("row_count").alias("row_count"), F.max("modification_counter").alias("modification_counter")))
    rows, mods = F.col("row_count"), F.col("modification_counter")
    stale = (((rows > 0) & (mods * 100.0 / rows >= level_pct))
             | ((mods > 0) & (mods >= F.sqrt(rows * 1000.0))))
    plan = maintenance_plan(index_stats)
    rebuilt = (plan.groupBy(*INDEX_KEY)
               .agg(F.count("*").alias("n_parts"),
                    F.max(F.col("action").isin(REBUILD_ONLINE, REBUILD_OFFLINE).cast("int")).alias("rebuild")))
    names = (index_stats.filter(F.col("index_name").isNotNull())
             .groupBy(*INDEX_KEY).agg(F.max("index_name").alias("statistics_name"),
                                       F.countDistinct("partition_number").alias("n_partitions")))
    skipped_names = (names.join(rebuilt, INDEX_KEY)
                     .filter((F.col("n_partitions") == 1) & (F.col("rebuild") == 1))
                     .select(*STAT_KEY).distinct().withColumn("skipped", F.lit(True)))
    out = stats.join(skipped_names, STAT_KEY, "left")
    skipped = F.coalesce(F.col("skipped"), F.lit(False))
    return out.select(*STAT_KEY, "row_count", "modification_counter",
                      (~skipped & F.coalesce(stale, F.lit(False))).alias("stale"), skipped.alias("skipped"))


def fragmentation_rollup(index_stats: DataFrame) -> DataFrame:
    """Per index over its leaf rows: highest fragmentation, total pages and rows, partitions."""
    return leaf_rows(index_stats).groupBy(*INDEX_KEY).agg(
        F.max("fragmentation").alias("max_fragmentation"), F.sum("page_count").alias("total_pages"),
        F.sum("row_count").alias("total_rows"), F.countDistinct("partition_number").alias("n_partitions"))


def index_catalog(index_stats: DataFrame) -> DataFrame:
    """One row per index over all its rows: name, type, partitions, LOB data, statistics date."""
    return index_stats.groupBy(*INDEX_KEY).agg(
        F.max("index_name").alias("index_name"), F.max("index_type").alias("index_type"),
        F.countDistinct("partition_number").alias("n_partitions"),
        F.coalesce(F.bool_or(F.col("alloc_unit_type") == "LOB_DATA"), F.lit(False)).alias("has_lob"),
        F.max("stats_last_updated").alias("stats_last_updated"))


def maintenance_priority(plan: DataFrame) -> DataFrame:
    """Planned work numbered per instance, largest indexes first.

    Numbered with range partitioning per instance, so a consolidated server
    with a large share of all indexes is spread over several tasks.
    """
    from fleetlens.operators.relational import number_within_groups

    work = plan.filter(F.col("action").isNotNull()).select(*INDEX_KEY, "partition_number", "action", "page_count")
    order = [F.col("page_count").desc(), F.col("database_name"), F.col("schema_name"), F.col("object_name"),
             F.col("index_id"), F.col("partition_number")]
    return number_within_groups(work, ["instance"], order, "priority").select(
        *INDEX_KEY, "partition_number", "action", "page_count", "priority")


def maintenance_candidates(plan: DataFrame, stale: DataFrame) -> DataFrame:
    """Objects needing any maintenance, listed once, with which kind is needed."""
    idx = plan.filter(F.col("action").isNotNull()).select(*OBJECT_KEY).distinct().withColumn("needs_index", F.lit(True))
    sts = stale.filter(F.col("stale")).select(*OBJECT_KEY).distinct().withColumn("needs_stats", F.lit(True))
    both = idx.join(sts, OBJECT_KEY, "full_outer")
    return both.select(*OBJECT_KEY, F.coalesce("needs_index", F.lit(False)).alias("needs_index"),
                       F.coalesce("needs_stats", F.lit(False)).alias("needs_stats"))


def _bracketed(*names: str) -> Column:
    """Dotted names in square brackets, every closing bracket in them doubled."""
    return F.concat_ws(".", *[F.concat(F.lit("["), F.replace(F.col(n), F.lit("]"), F.lit("]]")), F.lit("]"))
                              for n in names])


def maintenance_commands(index_stats: DataFrame) -> DataFrame:
    """The ordered commands that carry out each instance's index plan and refresh its
    stale statistics: indexes first, the largest first, then the most modified statistics.

    A partition is named only where its index has several.  Indexes without a
    name are left out.
    """
    from fleetlens.operators.relational import number_within_groups

    table = _bracketed("database_name", "schema_name", "object_name")
    names = index_stats.groupBy(*INDEX_KEY).agg(F.min("index_name").alias("index_name"),
                                                F.countDistinct("partition_number").alias("n_partitions"))
    rebuild = F.col("action").isin(REBUILD_ONLINE, REBUILD_OFFLINE)
    index_command = F.concat_ws(
        " ", F.lit("ALTER INDEX"), _bracketed("index_name"), F.lit("ON"), table,
        F.when(rebuild, F.lit("REBUILD")).otherwise(F.lit("REORGANIZE")),
        F.when(F.col("n_partitions") > 1, F.concat(F.lit("PARTITION = "), F.col("partition_number"))),
        F.when(F.col("action") == REBUILD_ONLINE, F.lit("WITH (ONLINE = ON)")))
    indexes = (maintenance_plan(index_stats).filter(F.col("action").isNotNull()).join(names, INDEX_KEY)
               .filter(F.col("index_name").isNotNull())
               .select(*INDEX_KEY, "partition_number", F.lit("").alias("statistics_name"), F.lit(0).alias("kind"),
                       F.col("page_count").alias("weight"), index_command.alias("command")))
    statistics_command = F.concat_ws(" ", F.lit("UPDATE STATISTICS"), table, _bracketed("statistics_name"))
    statistics = stale_statistics(index_stats).filter("stale").select(
        *OBJECT_KEY, F.lit(0).alias("index_id"), F.lit(0).alias("partition_number"), "statistics_name",
        F.lit(1).alias("kind"), F.col("modification_counter").alias("weight"), statistics_command.alias("command"))
    order = [F.col("kind"), F.col("weight").desc(), F.col("database_name"), F.col("schema_name"), F.col("object_name"),
             F.col("index_id"), F.col("partition_number"), F.col("statistics_name")]
    return number_within_groups(indexes.unionByName(statistics), ["instance"], order, "position").select(
        "instance", "position", "database_name", "command")


INDEX_PARTS = ("database_name", "schema_name", "object_name", "index_name")
ALL_INDEXES = "%.%.%.%"


@dataclass(frozen=True)
class IndexRule:
    """One item of a rule list: its place, whether it excludes, and a lower-case pattern for each part."""

    position: int
    excludes: bool
    patterns: tuple[str, ...]

    def anchor(self) -> tuple[int, str]:
        """The part that begins with the longest literal text, and that text."""
        starts = [pattern.split("%")[0] for pattern in self.patterns]
        part = max(range(len(starts)), key=lambda i: len(starts[i]))
        return part, starts[part]


def parse_index_rules(rules: str) -> list[IndexRule]:
    """Rules of a comma-separated list of ``database.schema.object[.index]``, ``-`` before those that exclude."""
    found = []
    for position, item in enumerate((item.strip() for item in rules.split(",")), 1):
        if not item:
            continue
        name = item.removeprefix("-").strip()
        parts = (ALL_INDEXES if name.upper() == "ALL_INDEXES" else name).lower().split(".")
        if len(parts) not in (3, 4):
            raise ValueError(f"{item!r} names no database, schema and object")
        found.append(IndexRule(position, item.startswith("-"), (*parts, "%")[:4]))
    return found


def select_indexes(stats: DataFrame, rules: list[IndexRule]) -> DataFrame:
    """Indexes that some rule includes and none excludes, with the ``position`` of the first including rule.

    ``%`` in a pattern matches any text and case is ignored.  Each rule is filed under the longest
    literal beginning of one of its parts.  An index looks up the beginnings of its own names, of the
    few lengths that occur, and only the rules found there are compared in full; so thousands of
    specific rules cost an index a few look-ups.
    """
    names = stats.filter(F.col("index_name").isNotNull()).select("instance", *INDEX_PARTS).distinct()
    filed = names.sparkSession.createDataFrame(
        [(*rule.anchor(), rule.position, rule.excludes, *map(percent_pattern_to_like, rule.patterns)) for rule in rules],
        "part int, start string, position int, excludes boolean, " + ", ".join(f"p{i} string" for i in range(len(INDEX_PARTS))))
    shapes = sorted({(part, len(start)) for part, start in (rule.anchor() for rule in rules)})
    starts = F.array(*[F.struct(F.lit(part).alias("part"), F.substring(F.lower(INDEX_PARTS[part]), 1, n).alias("start")) for part, n in shapes])
    fits = F.lit(True)
    for i, name in enumerate(INDEX_PARTS):
        fits = fits & F.like(F.lower(name), F.col(f"p{i}"))
    found = names.select("*", F.inline(starts)).join(filed, ["part", "start"]).filter(fits)
    return (found.groupBy("instance", *INDEX_PARTS)
            .agg(F.min(F.when(~F.col("excludes"), F.col("position"))).alias("position"), F.bool_or("excludes").alias("excluded"))
            .filter(F.col("position").isNotNull() & ~F.col("excluded")).drop("excluded"))
