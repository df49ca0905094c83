"""Reports on container runs: how long they lasted, and when they went silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.grid import SECOND, floor_tick, micros, to_ts
from fleetscope.sources.container_logs import container_name, parse_lines


def seconds(us: Column) -> Column:
    return us / F.lit(float(SECOND))


def restart_report(containers: DataFrame, lines: DataFrame, is_error, recent_s: int = 600) -> DataFrame:
    """One row per container run, beside the run that replaced it and what it logged.

    Runs of one host and name follow each other by start time.  ``restarts_10m``
    counts those of the last ``recent_s`` seconds, this one included, but never
    the first run.  ``is_error`` tells from a level whether a line is an error.
    """
    runs = containers.select("container_id", "host", container_name(F.col("name")).alias("container"),
                             micros("started_at").alias("_start"), micros("finished_at").alias("_end"))
    same = Window.partitionBy("host", "container")
    order = same.orderBy("_start", "container_id")
    runs = runs.withColumn("run", F.row_number().over(order).cast("long")).withColumn("_next", F.lead("_start").over(order))
    recent = same.orderBy("_start").rangeBetween(1 - recent_s * SECOND, 0)
    runs = runs.withColumn("restarts_10m", F.count_if(F.col("run") > 1).over(recent))

    error = F.coalesce(is_error(F.col("level")), F.lit(False))
    logged = parse_lines(lines.dropDuplicates(["line_id"])).groupBy("container_id").agg(
        F.count("*").alias("lines"), F.count_if(error).alias("error_lines"),
        F.max_by(F.struct("ts", "message"), F.when(error, F.struct("ts", "line_id"))).alias("_last"))
    return runs.join(logged, "container_id", "left").select(
        "container_id", "host", "container", "run", seconds(F.col("_end") - F.col("_start")).alias("ran_s"),
        seconds(F.col("_next") - F.col("_end")).alias("down_s"), "restarts_10m", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("error_lines", F.lit(0)).alias("error_lines"), F.col("_last.ts").alias("last_error_ts"),
        F.col("_last.message").alias("last_error"))


def log_gaps(lines: DataFrame, containers: DataFrame, longest_s: int = 300) -> DataFrame:
    """Stretches of over ``longest_s`` seconds of a container's life without a
    collected line, and how many lines of that time were collected afterwards.

    Lines are first reduced to the earliest and latest of every ``longest_s``
    seconds, between which no gap fits, so that a busy container is sorted by its
    slots and not by its lines.  Late lines meet the gaps on those slots too.
    """
    slot = longest_s * SECOND
    span = lines.agg(F.min(micros("ts")).alias("lo"), F.max(micros("ts")).alias("hi")).first()
    lo, hi = (F.lit(x).cast("long") for x in span)
    lives = containers.select(
        "container_id", container_name(F.col("name")).alias("container"), micros("finished_at").alias("_finished"),
        F.greatest(micros("started_at"), lo).alias("_from"), F.least(F.coalesce(micros("finished_at"), hi), hi).alias("_to"))
    own = [F.coalesce("_from", lo).alias("_from"), F.coalesce("_to", hi).alias("_to")]

    at = F.when(F.col("_at").between(F.col("_from"), F.col("_to")), F.col("_at"))
    heard = lines.select("container_id", micros("ts").alias("_at")).join(lives, "container_id", "left").select(
        "container_id", "_at", *own).groupBy("container_id", floor_tick(F.col("_at"), slot).alias("_slot")).agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"))
    lives = heard.select("container_id").distinct().join(lives, "container_id", "full").select("container_id", "container", "_finished", *own)
    bounds = lives.where(lo.isNotNull() & (F.col("_from") < F.col("_to"))).select("container_id", F.explode(F.array("_from", "_to")).alias("_first")).withColumn("_last", F.col("_first"))
    points = heard.where("_first IS NOT NULL").select("container_id", "_first", "_last").union(bounds)
    before = F.lag("_last").over(Window.partitionBy("container_id").orderBy("_first", "_last"))
    gaps = points.withColumn("_start", before).where(F.col("_first") - F.col("_start") > slot).select(
        "container_id", "_start", F.col("_first").alias("_end"))

    slots = gaps.withColumn("_slot", F.explode(F.sequence(floor_tick(F.col("_start"), slot), floor_tick(F.col("_end"), slot), F.lit(slot))))
    told = parse_lines(lines).select("container_id", "line_id", micros("ts").alias("_event"), micros("ingest_ts").alias("_at")).where(
        "_event < _at").withColumn("_slot", floor_tick(F.col("_event"), slot))
    late = told.join(slots, ["container_id", "_slot"]).where("_event > _start AND _event < _end AND _at >= _end").groupBy(
        "container_id", "_start").agg(F.countDistinct("line_id").alias("late_lines"))
    return gaps.join(late, ["container_id", "_start"], "left").join(lives, "container_id").select(
        "container_id", "container", to_ts(F.col("_start")).alias("gap_start"), to_ts(F.col("_end")).alias("gap_end"),
        seconds(F.col("_end") - F.col("_start")).alias("gap_s"), F.coalesce("late_lines", F.lit(0)).alias("late_lines"),
        F.coalesce(F.col("_end") == F.col("_finished"), F.lit(False)).alias("stopped"))
