"""Counter rates over ranges longer than the step between them.

Every reading lies in one *pane*, the time between two steps.  A series is summed up per
pane first; a range is then a run of panes, whose sums are merged in order.  So
overlapping ranges share the work on their readings, and a reading is never repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import MICROS_PER_SECOND, seconds_between
from fleetlens.operators.timeseries import series_keys


def _pane(ts: str, step_seconds: int) -> Column:
    """Number of the step that ends the pane ``(t - step, t]`` of ``ts``."""
    return -F.floor(-F.unix_micros(ts) / F.lit(step_seconds * MICROS_PER_SECOND))


def counter_panes(clean: DataFrame, step_seconds: int) -> DataFrame:
    """Per series and pane: the increase between its readings (``inside``), that since the reading before
    them (``border``), its first and last ts, and its ``last_pair``: increase, seconds and the pane it began in.

    A drop counts as a restart from zero, inside a pane as between two.
    """
    keys = series_keys(clean)
    order = Window.partitionBy(*keys).orderBy("ts")
    before, value = F.lag("value").over(order), F.col("value")
    pairs = clean.select(*keys, "ts", F.any_value("labels").over(Window.partitionBy(*keys)).alias("labels"),
                         _pane("ts", step_seconds).alias("pane"), F.lag(_pane("ts", step_seconds)).over(order).alias("since"),
                         F.when(value < before, value).otherwise(value - before).alias("increase"),
                         seconds_between("ts", F.lag("ts").over(order)).alias("seconds"))
    same = F.col("since") == F.col("pane")
    return pairs.groupBy(*keys, "pane").agg(
        F.coalesce(F.sum(F.when(same, F.col("increase"))), F.lit(0.0)).alias("inside"),
        F.coalesce(F.max(F.when(~same, F.col("increase"))), F.lit(0.0)).alias("border"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.any_value("labels").alias("labels"),
        F.max_by(F.struct("increase", "seconds", "since"), "ts").alias("last_pair"))


def sliding_rates(clean: DataFrame, range_seconds: int, step_seconds: int) -> DataFrame:
    """Rate and instant rate of every counter series at each step ``t``, over the range ``(t - range, t]``.

    Only pairs of consecutive readings that both lie in the range count, and a step without one has no
    row.  ``rate`` is the sum of all increases over the time from the first to the last reading in range;
    ``irate`` is that of the last pair alone.  The range is a multiple of the step.

    ``clean`` is partitioned by series, and so is everything here: the readings are shuffled once.
    """
    panes, left = divmod(range_seconds, step_seconds)
    if left:
        raise ValueError("the range must be a multiple of the step")
    found = counter_panes(clean, step_seconds)
    keys = series_keys(clean)
    order = Window.partitionBy(*keys).orderBy("pane")
    # Steps whose own pane is empty but whose range still holds readings.
    until = F.least(F.coalesce(F.lead("pane").over(order) - 1, F.col("pane") + panes - 1), F.col("pane") + panes - 1)
    steps = (found.withColumn("until", until)
             .select(*keys, "labels", "pane", F.struct("inside", "border", "first_ts", "last_ts", "last_pair").alias("p"),
                     F.explode(F.sequence("pane", "until")).alias("step")))
    in_range = Window.partitionBy(*keys).orderBy("step").rangeBetween(-(panes - 1), 0)
    own = F.when(F.col("step") == F.col("pane"), F.col("p"))
    first, last = F.first(own, ignorenulls=True).over(in_range), F.last(own, ignorenulls=True).over(in_range)
    # The first pane's border increase began before the range.
    increase = F.sum(own["inside"]).over(in_range) + (F.sum(own["border"]).over(in_range) - first["border"])
    pair = last["last_pair"]
    return (steps.select(*keys, "labels", "step", increase.alias("increase"), first["first_ts"].alias("first_ts"),
                         last["last_ts"].alias("last_ts"), pair.alias("pair"))
            .filter(F.col("pair.since") > F.col("step") - panes)
            .select(*keys, "labels", F.timestamp_seconds(F.col("step") * step_seconds).alias("step"),
                    (F.col("increase") / seconds_between("last_ts", "first_ts")).alias("rate"),
                    (F.col("pair.increase") / F.col("pair.seconds")).alias("irate")))
