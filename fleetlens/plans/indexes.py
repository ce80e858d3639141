"""Index and statistics maintenance reports over the collected index statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import indexes as ix
from fleetlens.sources.tables import read_table


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_stats")


def index_maintenance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index partition: reorganize, rebuild online or nothing, from fragmentation,
    size and what the index allows."""
    return ix.maintenance_plan(_stats(spark, data_dir))


def stale_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics past the 10% modification level or the square-root rule."""
    return ix.stale_statistics(_stats(spark, data_dir), 10.0)


def fragmentation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index: highest leaf fragmentation, total leaf pages and rows, partitions."""
    return ix.fragmentation_rollup(_stats(spark, data_dir))


def index_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalog row per index."""
    return ix.index_catalog(_stats(spark, data_dir))


def maintenance_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planned index work of each instance in order, largest indexes first."""
    return ix.maintenance_priority(ix.maintenance_plan(_stats(spark, data_dir)))


def maintenance_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects that need an index action or have a stale statistic, listed once."""
    stats = _stats(spark, data_dir)
    return ix.maintenance_candidates(ix.maintenance_plan(stats), ix.stale_statistics(stats, 10.0))


def maintenance_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered index and statistics commands of each instance."""
    return ix.maintenance_commands(_stats(spark, data_dir))


_KEY = "instance, database_name, schema_name, object_name, index_id"
_OBJ = "instance, database_name, schema_name, object_name"

_LEAF_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY}, partition_number
                               ORDER BY page_count DESC, fragmentation DESC NULLS LAST) AS _rn
  FROM (SELECT DISTINCT * FROM index_stats) WHERE index_level = 0 AND alloc_unit_type = 'IN_ROW_DATA')
WHERE _rn = 1"""

INDEX_MAINTENANCE_PLAN_SQL = f"""
WITH l AS (SELECT *, CASE WHEN fragmentation IS NULL THEN NULL WHEN fragmentation >= 30 THEN 'High'
                          WHEN fragmentation >= 5 THEN 'Medium' ELSE 'Low' END AS level
           FROM ({_LEAF_SQL}) WHERE index_type IN (1, 2))
SELECT {_KEY}, partition_number, fragmentation, page_count, level,
       CASE WHEN resumable_paused THEN 'REBUILD_ONLINE'
            WHEN fragmentation IS NULL OR page_count < 1000 OR is_read_only OR level = 'Low' THEN NULL
            WHEN level = 'Medium' AND allow_page_locks THEN 'REORGANIZE'
            ELSE 'REBUILD_ONLINE' END AS action
FROM l
"""

STALE_STATISTICS_SQL = f"""
WITH s AS (SELECT {_OBJ}, statistics_name, max(row_count) AS row_count,
                  max(modification_counter) AS modification_counter
           FROM index_stats WHERE statistics_name IS NOT NULL GROUP BY ALL),
p AS ({INDEX_MAINTENANCE_PLAN_SQL}),
r AS (SELECT {_KEY} FROM p GROUP BY ALL HAVING max(CASE WHEN action IN ('REBUILD_ONLINE', 'REBUILD_OFFLINE')
                                                    THEN 1 ELSE 0 END) = 1),
n AS (SELECT {_KEY}, max(index_name) AS statistics_name FROM index_stats WHERE index_name IS NOT NULL
      GROUP BY ALL HAVING count(DISTINCT partition_number) = 1),
k AS (SELECT DISTINCT {_OBJ}, statistics_name FROM n JOIN r USING (instance, database_name, schema_name,
                                                                   object_name, index_id))
SELECT s.*, NOT (k.statistics_name IS NOT NULL) AND coalesce(
         (s.row_count > 0 AND s.modification_counter * 100.0 / s.row_count >= 10)
         OR (s.modification_counter > 0 AND s.modification_counter >= sqrt(s.row_count * 1000.0)), false) AS stale,
       k.statistics_name IS NOT NULL AS skipped
FROM s LEFT JOIN k USING (instance, database_name, schema_name, object_name, statistics_name)
"""

FRAGMENTATION_ROLLUP_SQL = f"""
SELECT {_KEY}, max(fragmentation) AS max_fragmentation, sum(page_count) AS total_pages,
       sum(row_count) AS total_rows, count(DISTINCT partition_number) AS n_partitions
FROM ({_LEAF_SQL}) GROUP BY ALL
"""

INDEX_CATALOG_SQL = f"""
SELECT {_KEY}, max(index_name) AS index_name, max(index_type) AS index_type,
       count(DISTINCT partition_number) AS n_partitions, coalesce(bool_or(alloc_unit_type = 'LOB_DATA'), false) AS has_lob,
       max(stats_last_updated) AS stats_last_updated
FROM index_stats GROUP BY ALL
"""

MAINTENANCE_PRIORITY_SQL = f"""
SELECT {_KEY}, partition_number, action, page_count,
       row_number() OVER (PARTITION BY instance ORDER BY page_count DESC, database_name, schema_name, object_name,
                          index_id, partition_number) AS priority
FROM ({INDEX_MAINTENANCE_PLAN_SQL}) WHERE action IS NOT NULL
"""

MAINTENANCE_CANDIDATES_SQL = f"""
WITH i AS (SELECT DISTINCT {_OBJ} FROM ({INDEX_MAINTENANCE_PLAN_SQL}) WHERE action IS NOT NULL),
s AS (SELECT DISTINCT {_OBJ} FROM ({STALE_STATISTICS_SQL}) WHERE stale)
SELECT {_OBJ}, bool_or(src = 'i') AS needs_index, bool_or(src = 's') AS needs_stats
FROM (SELECT *, 'i' AS src FROM i UNION ALL SELECT *, 's' FROM s) GROUP BY ALL
"""

_TABLE_SQL = "'[' || replace({0}database_name, ']', ']]') || '].[' || replace({0}schema_name, ']', ']]') || '].[' || " \
             "replace({0}object_name, ']', ']]') || ']'"

MAINTENANCE_SCRIPT_SQL = f"""
WITH n AS (SELECT {_KEY}, min(index_name) AS index_name, count(DISTINCT partition_number) AS parts
           FROM index_stats GROUP BY ALL HAVING min(index_name) IS NOT NULL),
c AS (SELECT p.instance, p.database_name, 0 AS kind, p.priority AS place,
             'ALTER INDEX [' || replace(n.index_name, ']', ']]') || '] ON ' || {_TABLE_SQL.format('p.')}
             || CASE p.action WHEN 'REORGANIZE' THEN ' REORGANIZE' ELSE ' REBUILD' END
             || CASE WHEN n.parts > 1 THEN ' PARTITION = ' || p.partition_number ELSE '' END
             || CASE p.action WHEN 'REBUILD_ONLINE' THEN ' WITH (ONLINE = ON)' ELSE '' END AS command
      FROM ({MAINTENANCE_PRIORITY_SQL}) p JOIN n USING ({_KEY})
      UNION ALL
      SELECT instance, database_name, 1, row_number() OVER (ORDER BY modification_counter DESC, database_name, schema_name,
                                                            object_name, statistics_name),
             'UPDATE STATISTICS ' || {_TABLE_SQL.format('')} || ' [' || replace(statistics_name, ']', ']]') || ']'
      FROM ({STALE_STATISTICS_SQL}) WHERE stale)
SELECT instance, row_number() OVER (PARTITION BY instance ORDER BY kind, place) AS position, database_name, command FROM c
"""


# The indexes that nightly maintenance may touch.
INDEX_RULES = "crm%.dbo.Orders%, %.sales.%, %.%.%.PK_%, -%.Audit.%, -%.%.Stock_1%.IX_%"


def select_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indexes that a maintenance job may touch, by include and exclude rules on their full names."""
    return ix.select_indexes(read_table(spark, data_dir, "index_stats"), ix.parse_index_rules(INDEX_RULES))


SELECT_INDEXES_SQL = """
WITH names AS (SELECT DISTINCT instance, database_name, schema_name, object_name, index_name FROM index_stats WHERE index_name IS NOT NULL),
rules(position, excludes, d, s, o, i) AS (VALUES
  (1, FALSE, 'crm%', 'dbo', 'Orders%', '%'), (2, FALSE, '%', 'sales', '%', '%'), (3, FALSE, '%', '%', '%', 'PK!_%'),
  (4, TRUE, '%', 'Audit', '%', '%'), (5, TRUE, '%', '%', 'Stock!_1%', 'IX!_%'))
SELECT n.*, min(position) FILTER (WHERE NOT excludes) AS position
FROM names n JOIN rules ON database_name ILIKE d ESCAPE '!' AND schema_name ILIKE s ESCAPE '!'
                       AND object_name ILIKE o ESCAPE '!' AND index_name ILIKE i ESCAPE '!'
GROUP BY ALL HAVING position IS NOT NULL AND NOT bool_or(excludes)
"""
