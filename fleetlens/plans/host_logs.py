"""Reports over the archived process and system listings of the hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.relational import top_k_per_group
from fleetlens.session import scratch_path
from fleetlens.sources import text_formats
from fleetlens.sources.tables import read_table


def tool_lines(spark: SparkSession, data_dir: str, tool: str) -> DataFrame:
    """One tool's archived lines; repeated rows count once."""
    return read_table(spark, data_dir, "host_logs").filter(F.col("tool") == tool).distinct()


def system_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed system figures (``vmstat``) of every host and listing.

    The number of lines without all fields is written per host to ``out_dir``.
    """
    lines = tool_lines(spark, data_dir, "vmstat")
    cut = text_formats.count_cut_lines(lines, "vmstat", "line")
    cut.write.mode("overwrite").parquet(out_dir or scratch_path(spark, "vmstat-lines-left-out"))
    return text_formats.parse_process_log(lines, "vmstat", ["host", "collected_at", "line_no"], "line")


def top_processes_by_host(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``k`` processes with the most processor time in each listing of each host.

    Lines without a command, a numeric process id or a time of minutes and
    seconds are left out; their number is written per host to ``out_dir``.
    """
    lines = text_formats.split_process_log(tool_lines(spark, data_dir, "ps"), "ps", "line")
    names = [name for name, _ in text_formats.PROCESS_LOG_LAYOUTS["ps"]]

    def field(name: str):
        return F.col("fields")[names.index(name)]

    def time_part(group: int):
        return F.regexp_extract(field("time"), r"^([0-9]+):([0-9]+)$", group).try_cast("bigint")

    pid = F.when(field("pid").rlike("^[0-9]+$"), field("pid").try_cast("bigint"))
    rows = lines.select("host", "collected_at", "line_no", pid.alias("pid"), field("user").alias("user"),
                        (60 * time_part(1) + time_part(2)).alias("cpu_seconds"), field("command").alias("command"))
    usable = F.col("pid").isNotNull() & F.col("cpu_seconds").isNotNull()
    (rows.filter(~usable).groupBy("host").agg(F.count("*").alias("n_lines"))
     .write.mode("overwrite").parquet(out_dir or scratch_path(spark, "process-lines-left-out")))
    order = [F.col("cpu_seconds").desc(), F.col("pid"), F.col("line_no")]
    return top_k_per_group(rows.filter(usable), ["host", "collected_at"], order, k).select(
        "host", "collected_at", "rank", "pid", "user", "cpu_seconds", "command")


_PS_LINE = r"^\s*(\S+)\s+([0-9]+)\s+(?:\S+\s+){7}([0-9]+):([0-9]+)\s+(\S.*?)\s*$"

TOP_PROCESSES_BY_HOST_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM host_logs WHERE tool = 'ps' AND regexp_matches(line, '{_PS_LINE}')),
p AS (SELECT host, collected_at, line_no, regexp_extract(line, '{_PS_LINE}', 2)::BIGINT AS pid,
             regexp_extract(line, '{_PS_LINE}', 1) AS user,
             60 * regexp_extract(line, '{_PS_LINE}', 3)::BIGINT + regexp_extract(line, '{_PS_LINE}', 4)::BIGINT AS cpu_seconds,
             regexp_extract(line, '{_PS_LINE}', 5) AS command FROM l)
SELECT * FROM (SELECT host, collected_at, row_number() OVER (PARTITION BY host, collected_at
                        ORDER BY cpu_seconds DESC, pid, line_no) AS rank, pid, "user", cpu_seconds, command FROM p)
WHERE rank <= 10
"""
