"""Text and JSON inputs of metric samples and host logs, and the exposition sink.

* Range-query JSON responses: ``{"data": {"result": [{"metric": {...},
  "values": [[time, "value"], ...]}]}}`` -> typed samples.
* Exposition text: ``name{key="value",...} value timestamp_ms`` lines ->
  typed samples; unparsable lines are counted.
* Exposition sink: latest gauge value per metric and instance as text lines.
* Process logs: whitespace-separated ``ps`` / ``vmstat`` / ``iostat`` output
  split into typed columns per host.

All parsing is done with Spark's JSON and regex expressions, one row at a
time inside the JVM; nothing is parsed on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import series_key

# ------------------------------------------------------------------ JSON range responses

RANGE_RESPONSE_SCHEMA = ("data struct<result: array<struct<metric: map<string, string>, "
                         "values: array<array<string>>>>>")

# Label holding the metric name in a response, and the label naming the server.
NAME_LABEL = "__name__"
INSTANCE_LABEL = "sql_instance"


def parse_range_responses(docs: DataFrame, text_col: str = "value") -> DataFrame:
    """Flatten range-query JSON documents (one per row) into typed samples.

    Times are epoch seconds as text (possibly in exponent form) and are read
    as doubles, never as integers; values are text and read as doubles.
    """
    parsed = docs.select(F.from_json(F.col(text_col), RANGE_RESPONSE_SCHEMA).alias("doc"))
    results = (parsed.select(F.explode("doc.data.result").alias("r"))
               .select(F.col("r.metric").alias("m"), F.col("r.values").alias("v")))
    # Exploding ``v`` from its own column keeps only the small label map on each
    # generated row; exploding ``r.values`` would copy the whole result (with all
    # of its values) onto every row.
    pairs = results.select("m", F.explode("v").alias("p"))
    labels = F.map_filter("m", lambda k, v: k != NAME_LABEL)
    epoch = F.col("p")[0].cast("double")
    return pairs.select(
        F.col("m")[NAME_LABEL].alias("metric"), F.col("m")[INSTANCE_LABEL].alias("instance"),
        series_key(labels).alias("series"), labels.alias("labels"),
        F.timestamp_micros(F.round(epoch * 1_000_000).cast("long")).alias("ts"),
        F.col("p")[1].cast("double").alias("value"))


# ------------------------------------------------------------------ exposition text

_EXPOSITION_LINE = r'^([A-Za-z_:][A-Za-z0-9_:]*)\{(.*)\}\s+(\S+)\s+(-?\d+)\s*$'
_LABEL_PAIR = r'([A-Za-z_][A-Za-z0-9_]*)="((?:[^"\\]++|\\.)*+)"'
_LABEL_LIST = f"^(?:{_LABEL_PAIR}(?:,{_LABEL_PAIR})*+,?)?$"


def _unescape(c: Column) -> Column:
    return F.regexp_replace(c, r'\\(.)', "$1")


def parse_exposition(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Parse exposition lines into samples; blank and ``#`` lines are skipped.

    Returns every candidate line with ``parsed`` telling whether all of it parsed
    and no label repeats;
    use :func:`exposition_samples` for the samples and
    :func:`count_unparsable` for the rejects.
    """
    line = F.col(text_col)
    body = lines.filter(F.trim(line) != "").filter(~F.trim(line).startswith("#"))
    m = body.select(line.alias("line"),
                    F.regexp_extract(line, _EXPOSITION_LINE, 1).alias("metric"),
                    F.regexp_extract(line, _EXPOSITION_LINE, 2).alias("label_text"),
                    F.regexp_extract(line, _EXPOSITION_LINE, 3).alias("value_text"),
                    F.regexp_extract(line, _EXPOSITION_LINE, 4).alias("ts_text"))
    keys = F.regexp_extract_all("label_text", F.lit(_LABEL_PAIR), 1)
    vals = F.transform(F.regexp_extract_all("label_text", F.lit(_LABEL_PAIR), 2), _unescape)
    value = F.col("value_text").try_cast("double")
    ts_ms = F.col("ts_text").try_cast("long")
    ok = ((F.col("metric") != "") & value.isNotNull() & ts_ms.isNotNull() & F.col("label_text").rlike(_LABEL_LIST)
          & (F.size(F.array_distinct(keys)) == F.size(keys)))
    labels = F.when(ok, F.map_from_arrays(keys, vals))
    return m.select("line", F.col("metric"), labels.alias("labels"), value.alias("value"),
                    F.timestamp_millis(ts_ms).alias("ts"), ok.alias("parsed"))


def exposition_samples(parsed: DataFrame) -> DataFrame:
    """Typed samples of the lines that parsed."""
    ok = parsed.filter("parsed")
    return ok.select("metric", F.col("labels")[INSTANCE_LABEL].alias("instance"),
                     series_key("labels").alias("series"), "labels", "ts", "value")


def count_unparsable(parsed: DataFrame) -> DataFrame:
    """Number of candidate lines that did not parse."""
    return parsed.agg(F.count_if(~F.col("parsed")).alias("n_unparsable"))


def _escape(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, r'\\', r'\\\\'), '"', '\\\\"')


def exact_number_text(value: Column) -> Column:
    """Text of a double that parses back to the same double (Spark's shortest repr)."""
    return value.cast("string")


def render_exposition(samples: DataFrame) -> DataFrame:
    """``name{k="v",...} value timestamp_ms`` lines, labels sorted by key, with quotes
    and backslashes escaped."""
    pairs = F.transform(F.sort_array(F.map_entries("labels")),
                        lambda e: F.concat(e["key"], F.lit('="'), _escape(e["value"]), F.lit('"')))
    return samples.select(F.concat(F.col("metric"), F.lit("{"), F.array_join(pairs, ","), F.lit("} "),
                                   exact_number_text(F.col("value")), F.lit(" "),
                                   F.unix_millis("ts").cast("string")).alias("value"))


def latest_gauge_lines(clean: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Latest value (largest ts, ties by largest value) per gauge metric and instance,
    with its exposition line ``metric{sql_instance="..."} value``."""
    latest = (clean.filter(F.col("metric").isin(list(metrics)))
              .groupBy("metric", "instance")
              .agg(F.max_by("value", F.struct("ts", "value")).alias("value")))
    line = F.concat(F.col("metric"), F.lit('{' + INSTANCE_LABEL + '="'), _escape(F.col("instance")),
                    F.lit('"} '), exact_number_text(F.col("value")))
    return latest.select("metric", "instance", "value", line.alias("line"))


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (an empty input writes an empty output, not an error)."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


# ------------------------------------------------------------------ process logs

# Column layouts of the supported host tools, in output order.
PROCESS_LOG_LAYOUTS = {
    "ps": [("user", "string"), ("pid", "int"), ("cpu_pct", "double"), ("mem_pct", "double"),
           ("vsz_kb", "bigint"), ("rss_kb", "bigint"), ("tty", "string"), ("stat", "string"),
           ("start", "string"), ("time", "string"), ("command", "string")],
    "vmstat": [("r", "int"), ("b", "int"), ("swpd", "bigint"), ("free", "bigint"), ("buff", "bigint"),
               ("cache", "bigint"), ("si", "bigint"), ("so", "bigint"), ("bi", "bigint"), ("bo", "bigint"),
               ("in", "bigint"), ("cs", "bigint"), ("us", "int"), ("sy", "int"), ("id", "int"), ("wa", "int"),
               ("st", "int")],
    "iostat": [("device", "string"), ("tps", "double"), ("kb_read_s", "double"), ("kb_wrtn_s", "double"),
               ("kb_read", "bigint"), ("kb_wrtn", "bigint")],
}


# Words of the header lines that the tools repeat within a listing.
PROCESS_LOG_HEADERS = {"ps": r"^USER\s", "vmstat": r"^(procs\b|r\s+b\s)", "iostat": r"^(Device\b|Linux\b|avg-cpu)"}


def split_process_log(lines: DataFrame, kind: str, text_col: str = "value") -> DataFrame:
    """``lines`` without headers, each with its white-space separated ``fields`` (null
    when their number is not the tool's, as in a line cut short).

    The last ``ps`` field is the rest of the line, as commands contain blanks.
    """
    n = len(PROCESS_LOG_LAYOUTS[kind])
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"^\s+|\s+$", "")
    fields = F.split(text, r"\s+", n if kind == "ps" else -1)
    return (lines.filter(~text.rlike(PROCESS_LOG_HEADERS[kind]))
            .withColumn("fields", F.when((text != "") & (F.size(fields) == n), fields)))


def parse_process_log(lines: DataFrame, kind: str, keep: Sequence[str] = ("host",),
                      text_col: str = "value") -> DataFrame:
    """Typed columns of the lines that have all fields, beside the columns ``keep``; a
    field that does not fit its type, like a ``-``, is null."""
    typed = [F.col("fields")[i].try_cast(t).alias(c) for i, (c, t) in enumerate(PROCESS_LOG_LAYOUTS[kind])]
    return split_process_log(lines, kind, text_col).filter(F.col("fields").isNotNull()).select(*keep, *typed)


def count_cut_lines(lines: DataFrame, kind: str, text_col: str = "value") -> DataFrame:
    """Per host, the lines that :func:`parse_process_log` leaves out: empty or without all fields."""
    cut = split_process_log(lines, kind, text_col).filter(F.col("fields").isNull())
    return cut.groupBy("host").agg(F.count("*").alias("n_lines"))
