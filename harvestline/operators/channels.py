"""Logger channels: from wide data lines to long records.

A conversion maps each channel of a file to a dataset through the channel
map of the file's own logger (the last sheet row winning), unpivots the
twelve channels and keeps missing readings as NULL. Files that fail
validation are rejected whole with a reason instead of stopping the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.config import materialize, sized_broadcast
from harvestline.operators.lookups import last_wins
from harvestline.sources import logger as lg


def channel_map_resolved(channel_map: DataFrame) -> DataFrame:
    """One dataset per ``(datalogger, channel_name)``; the highest row wins."""
    return last_wins(channel_map, ["datalogger", "channel_name"], ["dataset_id"])


def unpivot_channels(scan: DataFrame, channels: Sequence[str] = lg.CHANNELS) -> DataFrame:
    """Wide scan rows to one row per line and channel, NULL readings kept."""
    wide = scan.select(
        "source_file",
        "line_no",
        "time",
        *[F.col(f"ch{i}").alias(c) for i, c in enumerate(channels, 1)],
    )
    return wide.unpivot(
        ["source_file", "line_no", "time"], list(channels), "channel_name", "value"
    )


def channel_coverage(long_rows: DataFrame) -> DataFrame:
    """Per file and channel: logged lines, missing readings, time range."""
    return long_rows.groupBy("source_file", "channel_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("n_missing"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def _pairs(files: Column) -> Column:
    """All ``(a, b)`` with ``a < b`` from a sorted array of file names."""
    return F.flatten(
        F.transform(
            files,
            lambda a, i: F.transform(
                F.slice(files, i + 2, F.greatest(F.size(files) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("a"), b.alias("b")),
            ),
        )
    )


def file_overlap(lines: DataFrame) -> DataFrame:
    """Pairs of files of one logger that hold the same reading times.

    One grouping per ``(logger, time)`` notes which files hold that reading,
    those with identical line text together. Readings are counted per such
    pattern and pairs are formed once per pattern, not once per timestamp; a
    timestamp counts at most once per pair.
    """
    parsed = lines_with_time(lines).where(F.col("time").isNotNull())
    alike = F.transform(
        F.array_distinct(F.transform("entries", lambda e: e["line"])),
        lambda text: F.array_sort(
            F.transform(F.filter("entries", lambda e: e["line"] == text), lambda e: e["source_file"])
        ),
    )
    patterns = (
        parsed.groupBy("datalogger", "time")
        .agg(F.collect_set(F.struct("line", "source_file")).alias("entries"))
        .select("datalogger", F.array_sort(F.array_distinct(alike)).alias("alike"))
        .groupBy("datalogger", "alike")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = patterns.select(
        "datalogger",
        "n",
        F.flatten(F.transform("alike", _pairs)).alias("identical"),
        F.explode(_pairs(F.array_sort(F.array_distinct(F.flatten("alike"))))).alias("p"),
    )
    return pairs.groupBy("datalogger", F.col("p.a").alias("file_a"), F.col("p.b").alias("file_b")).agg(
        F.sum("n").alias("n_shared"),
        F.sum(F.when(F.array_contains("identical", F.col("p")), F.col("n")).otherwise(0)).alias("n_identical"),
    )


def lines_with_time(lines: DataFrame) -> DataFrame:
    """Data lines with their logger and leniently parsed time (NULL if bad)."""
    return lg.with_headers(lines).select(
        "datalogger", "source_file", "line_no", "line", lg.parse_time(lg.field(lg.TIME_COLUMN)).alias("time")
    )


def header_channels(headers: DataFrame, channels: Sequence[str] = lg.CHANNELS) -> DataFrame:
    """``(datalogger, source_file, channel_name)`` for the channels a header names."""
    wanted = F.array(*[F.lit(c) for c in channels])
    return headers.select(
        "datalogger",
        "source_file",
        F.explode(F.array_intersect(F.col("header"), wanted)).alias("channel_name"),
    )


def unmapped_channels(
    lines: DataFrame, channel_map: DataFrame, channels: Sequence[str] = lg.CHANNELS
) -> DataFrame:
    """Header channels with no dataset in their logger's channel map."""
    mapped = channel_map_resolved(channel_map).where(F.col("dataset_id").isNotNull())
    chans = header_channels(lg.file_headers(lines), channels)
    missing = chans.join(
        sized_broadcast(mapped.select("datalogger", "channel_name")),
        ["datalogger", "channel_name"],
        "left_anti",
    )
    return missing.groupBy("datalogger", "channel_name").agg(
        F.count_distinct("source_file").alias("n_files")
    )


REJECT_REASONS = ("bad_timestamp", "field_count", "missing_column", "unmapped_channel")


def convert_files(
    lines: DataFrame, channel_map: DataFrame, channels: Sequence[str] = lg.CHANNELS
) -> tuple[DataFrame, DataFrame]:
    """Convert logger files to records, rejecting invalid files whole.

    Returns ``(records, quarantine)``: records ``(time, dataset_id, value)``
    of accepted files, one per data line and channel with NULL readings
    kept, as a set; quarantine ``(source_file, datalogger, reason)`` with the
    first reason among bad timestamp, field count, missing column and
    unmapped channel.
    """
    headers = lg.file_headers_once(lines)
    mapped = channel_map_resolved(channel_map).where(F.col("dataset_id").isNotNull())
    parsed = lg.with_headers(lines, headers)
    line_checks = parsed.groupBy("source_file").agg(
        F.max(~lg.field_count_ok()).alias("bad_count"),
        F.max(lg.field_count_ok() & ~lg.time_ok()).alias("bad_time"),
    )
    per_file_map = (
        headers.select("source_file", "datalogger", F.explode(F.array(*[F.lit(c) for c in channels])).alias("channel_name"))
        .join(sized_broadcast(mapped), ["datalogger", "channel_name"], "left")
        .groupBy("source_file")
        .agg(F.max(F.col("dataset_id").isNull()).alias("unmapped"))
    )
    checks = (
        headers.join(line_checks, "source_file", "left")
        .join(per_file_map, "source_file", "left")
        .select(
            "source_file",
            "datalogger",
            F.when(F.col("bad_time"), F.lit("bad_timestamp"))
            .when(F.col("bad_count"), F.lit("field_count"))
            .when(lg.lacks_column(channels), F.lit("missing_column"))
            .when(F.col("unmapped"), F.lit("unmapped_channel"))
            .alias("reason"),
        )
    )
    # One small validation result per file, computed once for both outputs.
    checks = materialize(checks)
    quarantine = checks.where(F.col("reason").isNotNull())
    accepted = checks.where(F.col("reason").isNull()).select("source_file")
    good = parsed.join(sized_broadcast(accepted), "source_file", "left_semi")
    wide = good.select(
        "datalogger",
        lg.parse_time(lg.field(lg.TIME_COLUMN)).alias("time"),
        *[lg.parse_reading(lg.field(c)).alias(c) for c in channels],
    )
    long_rows = wide.unpivot(["datalogger", "time"], list(channels), "channel_name", "value")
    records = (
        long_rows.join(sized_broadcast(mapped), ["datalogger", "channel_name"], "inner")
        .select("time", "dataset_id", "value")
        .distinct()
    )
    return records, quarantine


def convert_one_logger(
    lines: DataFrame,
    channel_map: DataFrame,
    datalogger: str,
    start,
    end,
    channels: Sequence[str] = lg.CHANNELS,
) -> DataFrame:
    """Records of one logger's files within ``start <= time <= end``.

    Stops before any output when a file lacks a channel or a channel has no
    dataset (naming them), and during the job on a malformed data line.
    Lines repeated by overlapping files give repeated records.
    """
    from harvestline.functions.timeofday import within_times

    headers = materialize(lg.file_headers(lines).where(F.col("datalogger") == F.lit(datalogger)))
    lacking = headers.where(lg.lacks_column(channels)).select("source_file").limit(20).collect()
    if lacking:
        raise ValueError(
            "files lack a required column: " + ", ".join(r["source_file"] for r in lacking)
        )
    resolved = {
        r["channel_name"]: r["dataset_id"]
        for r in channel_map_resolved(channel_map.where(F.col("datalogger") == F.lit(datalogger)))
        .where(F.col("channel_name").isin(*channels))
        .collect()
    }
    unmapped = [c for c in channels if resolved.get(c) is None]
    if unmapped:
        raise ValueError(f"logger {datalogger}: unmapped channels {', '.join(unmapped)}")
    mapping = F.create_map(*[x for c in channels for x in (F.lit(c), F.lit(resolved[c]).cast("long"))])
    parsed = lg.strict_lines(lg.with_headers(lines, headers))
    wide = parsed.select(
        lg.parse_time(lg.field(lg.TIME_COLUMN)).alias("time"),
        *[lg.parse_reading(lg.field(c)).alias(c) for c in channels],
    ).where(within_times("time", start, end))
    long_rows = wide.unpivot(["time"], list(channels), "channel_name", "value")
    return long_rows.select("time", F.element_at(mapping, F.col("channel_name")).alias("dataset_id"), "value")


def channel_map_repointed(channel_map: DataFrame) -> DataFrame:
    """Channels whose map rows name more than one dataset.

    ``datasets`` lists the distinct non-null dataset ids in ascending order,
    ``dataset_id`` is the one a conversion uses (the highest row wins, even
    when it is NULL) and ``n_rows`` counts the channel's map rows.
    """
    keyed = channel_map.where(F.col("datalogger").isNotNull() & F.col("channel_name").isNotNull())
    return (
        keyed.groupBy("datalogger", "channel_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("dataset_id")).alias("datasets"),
            F.max_by(F.col("dataset_id"), F.col("row_no")).alias("dataset_id"),
            F.count_distinct(F.coalesce(F.col("dataset_id").cast("string"), F.lit("null"))).alias("n_targets"),
        )
        .where(F.col("n_targets") > 1)
        .select("datalogger", "channel_name", "n_rows", "datasets", "dataset_id")
    )


def time_gaps(lines: DataFrame, step_seconds: int = 60) -> DataFrame:
    """Runs of missing readings inside each logger file.

    Consecutive distinct reading times of a file (lines whose time parses)
    more than ``step_seconds`` apart form a gap: ``gap_start`` and
    ``gap_end`` are the readings around it and ``n_missing`` the number of
    readings the cadence expected between them. The window holds one file,
    whose size is bounded by a download.
    """
    from pyspark.sql import Window

    times = (
        lines_with_time(lines)
        .where(F.col("time").isNotNull())
        .select("datalogger", "source_file", "time")
        .distinct()
    )
    prev = F.lag("time").over(Window.partitionBy("source_file").orderBy("time"))
    stepped = times.select("datalogger", "source_file", prev.alias("gap_start"), F.col("time").alias("gap_end"))
    return (
        stepped.withColumn("delta", F.timestamp_diff("SECOND", F.col("gap_start"), F.col("gap_end")))
        .where(F.col("delta") > F.lit(step_seconds))
        .select(
            "datalogger",
            "source_file",
            "gap_start",
            "gap_end",
            (F.ceil(F.col("delta") / F.lit(step_seconds)) - 1).cast("long").alias("n_missing"),
        )
    )
