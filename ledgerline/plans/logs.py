"""API-log preprocessing: parse JSON Lines, drop unreadable timestamps, fill gaps,
flag rule anomalies and IQR outliers.

Input: one row per raw log line (line_no, source_file, received_at, line).
Each non-blank line that is a JSON object is a record; other non-blank lines
are quarantined. A record is kept when its timestamp reads as ISO-8601 with a
date. On kept records: a missing latency takes the exact median of present
latencies, a missing status becomes 0, a null or blank endpoint ``/unknown``
and method ``UNKNOWN``. A record is an anomaly when latency < 0 or status ≠ 0
lies outside 100..599, and an outlier when its filled latency lies strictly
outside q1 − 1.5·IQR .. q3 + 1.5·IQR of all filled latencies.

Numbers may be as large as a double can be. A status beyond bigint is an anomaly and null
in the output. Latencies of 1e20 or more are kept; in quantiles they count as the largest
numbers, and a quantile that falls on one is given as 1e20.

Raw lines are parsed once and the typed lines are written to the shared
folder; the quarantine and every section read that copy. The statistics come
from one aggregation of latency value counts: the median, then the quartiles
of the filled column (present values plus the median once per missing value).
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.formatting import iso_day, iso_second
from ledgerline.functions.money import ratio_half_even, round_half_even
from ledgerline.functions.parsing import parse_any_number, parse_utc_timestamp
from ledgerline.functions.text import is_blank
from ledgerline.operators.joins import skew_split_join
from ledgerline.operators.quantiles import exact_quantiles, exact_quantiles_from_counts
from ledgerline.session import materialize, new_work_path, spread, temporary_copies, use_utc
from ledgerline.sources.files import read_section, write_sections
from ledgerline.sources.jsonl import nested_text, parse_objects
from ledgerline.tables import read_table

LOG_FIELDS = ["timestamp", "endpoint", "method", "status", "response_time_ms"]
NESTED = ["client", "request"]
RECORD_COLUMNS = ["timestamp", "endpoint", "method", "status", "response_time_ms", "is_anomaly", "is_outlier"]
IQR_FACTOR = Decimal("1.5")
# Quartiles of numbers with ten fraction digits need two more; fences from them stay exact.
QUARTILE = "decimal(32,12)"


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its kind and the text of each log field."""
    return parse_objects(lines, "line", LOG_FIELDS + NESTED)


def log_records(lines: DataFrame) -> DataFrame:
    """Object lines as flat text records, nested client and request fields included."""
    p = parsed_lines(lines).where(F.col("_kind") == "object")
    client = nested_text(F.col("client"), ["ip", "agent"])
    request = nested_text(F.col("request"), ["id", "bytes"])
    return p.select(
        "line_no", *LOG_FIELDS,
        client[0].alias("client_ip"), client[1].alias("client_agent"),
        request[0].alias("request_id"), request[1].alias("request_bytes"),
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: non-blank lines that are not JSON objects, with the reason."""
    p = parsed_lines(lines)
    return p.where(F.col("_kind").isin("malformed", "not_object")).select(
        "line_no", "source_file", "line", F.col("_kind").alias("reason")
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its kind and, for objects, the parsed instant,
    numeric status and latency (before filling). The raw text is kept only
    for lines that are not objects, for the quarantine."""
    p = parsed_lines(lines).where(F.col("_kind") != "blank")
    latency, wide = parse_any_number("response_time_ms")
    return p.select(
        "line_no",
        "received_at",
        "source_file",
        F.col("_kind").alias("kind"),
        F.when(F.col("_kind") != "object", F.col("line")).alias("bad_line"),
        F.col("timestamp").alias("timestamp_text"),
        "endpoint",
        "method",
        # Produced by a generator so that filters on them don't have them worked out twice.
        F.inline(F.array(F.struct(
            parse_utc_timestamp("timestamp").alias("ts"),
            parse_any_number("status")[0].alias("status_num"),
            latency.alias("latency"),
            wide.alias("latency_wide"),
        ))),
    )


def typed_records(lines: DataFrame) -> DataFrame:
    """Object lines with parsed instant, numeric status and latency (before filling)."""
    return typed_lines(lines).where(F.col("kind") == "object").drop("kind", "bad_line", "source_file")


def filled_endpoint() -> F.Column:
    return F.when(is_blank("endpoint"), F.lit("/unknown")).otherwise(F.col("endpoint"))


def filled_status() -> F.Column:
    return F.coalesce(F.col("status_num"), F.lit(0))


def whole_status() -> F.Column:
    """The filled status without its fraction; null beyond bigint."""
    return filled_status().try_cast("bigint")


def latency_sums(latency: str) -> list[F.Column]:
    """Count and sum of latencies, those beyond the exact decimals summed by themselves."""
    return [
        F.count(latency).alias("latency_count"),
        F.sum(F.when(F.col("latency_wide").isNull(), F.col(latency))).alias("latency_sum"),
        F.sum("latency_wide").alias("latency_wide_sum"),
    ]


def mean_latency() -> F.Column:
    """Mean of :func:`latency_sums`, exact unless a sum is too large for that; null without latencies."""
    rough = (F.coalesce(F.col("latency_sum").cast("double"), F.lit(0.0)) + F.coalesce("latency_wide_sum", F.lit(0.0))) / F.col("latency_count")
    exact = F.col("latency_wide_sum").isNull() & (F.abs("latency_sum") < F.lit(Decimal(10) ** 24))
    return F.when(F.col("latency_count") > 0, F.when(exact, ratio_half_even("latency_sum", "latency_count").cast("double")).otherwise(rough))


def requests(lines: DataFrame) -> DataFrame:
    """Kept records as ts, endpoint and status, gaps filled; no latency statistics are computed."""
    kept = typed_records(spread(lines)).where(F.col("ts").isNotNull())
    return kept.select("ts", filled_endpoint().alias("endpoint"), whole_status().alias("status"))


def unparseable_timestamps(lines: DataFrame) -> DataFrame:
    """Object lines dropped because their timestamp cannot be read."""
    return typed_records(lines).where(F.col("ts").isNull()).select(
        "line_no", F.col("timestamp_text").alias("timestamp")
    )


def latency_statistics(kept: DataFrame, fences: bool = True) -> DataFrame:
    """One row: present count, missing count, median, q1, q3 and the fences.

    All values are exact decimals; the fences are null when no record has a
    latency, and without ``fences``, which saves a second look at the values.
    """
    counts = materialize(kept.groupBy("latency").agg(F.count(F.lit(1)).alias("_w")), "latency_counts")
    present = counts.where(F.col("latency").isNotNull())
    totals = counts.agg(
        F.coalesce(F.sum(F.when(F.col("latency").isNotNull(), F.col("_w"))), F.lit(0)).cast("bigint").alias("value_count"),
        F.coalesce(F.sum(F.when(F.col("latency").isNull(), F.col("_w"))), F.lit(0)).cast("bigint").alias("missing_count"),
    )
    median = exact_quantiles_from_counts(present, "latency", "_w", {"median": 0.5})
    base = totals.join(median.select("median"), F.lit(True), "left")
    if not fences:
        return base.withColumns({c: F.lit(None).cast(QUARTILE) for c in ("q1", "q3", "lower", "upper")})
    filled = present.unionByName(
        base.where(F.col("median").isNotNull() & (F.col("missing_count") > 0)).select(
            F.col("median").cast(present.schema["latency"].dataType).alias("latency"),
            F.col("missing_count").alias("_w"),
        )
    )
    quart = exact_quantiles_from_counts(filled, "latency", "_w", {"q1": 0.25, "q3": 0.75})
    stats = base.join(quart.select(*(F.col(q).cast(QUARTILE).alias(q) for q in ("q1", "q3"))), F.lit(True), "left")
    iqr = F.col("q3") - F.col("q1")
    return stats.select(
        "value_count", "missing_count", "median", "q1", "q3",
        (F.col("q1") - F.lit(IQR_FACTOR) * iqr).alias("lower"),
        (F.col("q3") + F.lit(IQR_FACTOR) * iqr).alias("upper"),
    )


def anomaly_rule(latency: F.Column, status: F.Column) -> F.Column:
    """Negative latency, or a status other than 0 outside 100..599; null counts as false."""
    bad_latency = F.coalesce(latency < 0, F.lit(False))
    bad_status = F.coalesce((status != 0) & ~status.between(100, 599), F.lit(False))
    return bad_latency | bad_status


@dataclass
class LogFrames:
    """Lazy frames of one preprocessing run."""

    typed: DataFrame
    kept: DataFrame
    stats: DataFrame
    flagged: DataFrame

    @property
    def cleaned(self) -> DataFrame:
        """Cleaned records in output form, ordered by timestamp."""
        return self.flagged.orderBy("ts").select(*RECORD_COLUMNS)


def preprocess(lines: DataFrame, fences: bool = True) -> LogFrames:
    """Parse, drop, fill and flag; ``flagged`` keeps unrounded helper columns.

    Reports that don't tell outliers can do without the ``fences``.

    Lines are parsed once: the kept typed records and the latency statistics
    are written to the checkpoint folder, and every section reads them.
    """
    typed = materialize(typed_lines(spread(lines)), "parsed_log_lines")
    kept = typed.where((F.col("kind") == "object") & F.col("ts").isNotNull())
    stats = materialize(latency_statistics(kept, fences), "latency_statistics")
    # The statistics are one row: its values enter the plan as literals, which
    # keeps the row-level plan a plain scan-and-project.
    row = stats.first()
    median, lower, upper = (F.lit(row[c]).cast(stats.schema[c].dataType) for c in ("median", "lower", "upper"))
    joined = kept.select("*", median.alias("median"), lower.alias("lower"), upper.alias("upper"))
    filled_latency = F.coalesce(F.col("latency"), F.col("median"))
    flagged = joined.select(
        "line_no",
        "ts",
        iso_second("ts").alias("timestamp"),
        filled_endpoint().alias("endpoint"),
        F.when(is_blank("method"), F.lit("UNKNOWN")).otherwise(F.col("method")).alias("method"),
        whole_status().alias("status"),
        F.coalesce("latency_wide", round_half_even(filled_latency, 2).cast("double")).alias("response_time_ms"),
        anomaly_rule(filled_latency, filled_status()).alias("is_anomaly"),
        F.coalesce((filled_latency < F.col("lower")) | (filled_latency > F.col("upper")), F.lit(False)).alias("is_outlier"),
        filled_latency.alias("latency_exact"),
        "latency_wide",
        F.col("latency").isNull().alias("filled_response_time"),
        F.col("status_num").isNull().alias("filled_status"),
        is_blank("endpoint").alias("filled_endpoint"),
        is_blank("method").alias("filled_method"),
    )
    return LogFrames(typed, kept, stats, flagged)


def quarantine(frames: LogFrames) -> DataFrame:
    """Lines that are not JSON objects, from the same parse as the records."""
    return frames.typed.where(F.col("kind") != "object").select(
        "line_no", "source_file", F.col("bad_line").alias("line"), F.col("kind").alias("reason")
    )


def log_summary(frames: LogFrames) -> DataFrame:
    """Kept records, fills per field, anomalies and outliers."""
    return frames.flagged.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if("filled_response_time").alias("filled_response_time_count"),
        F.count_if("filled_status").alias("filled_status_count"),
        F.count_if("filled_endpoint").alias("filled_endpoint_count"),
        F.count_if("filled_method").alias("filled_method_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
        F.count_if("is_outlier").alias("outlier_count"),
    )


def response_time_bounds(frames: LogFrames) -> DataFrame:
    return frames.stats.select(
        round_half_even("lower", 2).cast("double").alias("lower"),
        round_half_even("upper", 2).cast("double").alias("upper"),
    )


def response_time_median(frames: LogFrames) -> DataFrame:
    return frames.stats.select("value_count", F.col("median").cast("double").alias("median"))


def anomalies(frames: LogFrames) -> DataFrame:
    return frames.flagged.where("is_anomaly").orderBy("ts").select(*RECORD_COLUMNS)


def outliers(frames: LogFrames) -> DataFrame:
    return frames.flagged.where("is_outlier").orderBy("ts").select(*RECORD_COLUMNS)


def endpoint_latency_quantiles(frames: LogFrames) -> DataFrame:
    """Per endpoint: requests, server errors and exact q1, median, q3, p95 of filled latency."""
    f = frames.flagged
    counts = f.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("server_errors")
    )
    q = exact_quantiles(
        f.select("endpoint", "latency_exact"), "latency_exact",
        {"q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}, by=["endpoint"],
    )
    return counts.join(q, "endpoint", "left").select(
        "endpoint", "requests", "server_errors",
        *[F.col(c).cast("double").alias(c) for c in ("q1", "median", "q3", "p95")]
    ).orderBy("endpoint")


def endpoint_iqr_outliers(frames: LogFrames) -> DataFrame:
    """Fences from each endpoint's own quartiles and the rows strictly outside them."""
    counts = frames.flagged.groupBy("endpoint", "latency_exact").agg(F.count(F.lit(1)).alias("_c"))
    q = exact_quantiles_from_counts(counts, "latency_exact", "_c", {"q1": 0.25, "q3": 0.75}, by=["endpoint"])
    q = q.withColumns({c: F.col(c).cast(QUARTILE) for c in ("q1", "q3")})
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        "endpoint", (F.col("q1") - F.lit(IQR_FACTOR) * iqr).alias("lo"), (F.col("q3") + F.lit(IQR_FACTOR) * iqr).alias("hi")
    )
    lat = F.col("latency_exact")
    # Fences are one row per endpoint; one with many different latencies is joined outside the shuffle.
    joined = skew_split_join(counts, fences, "endpoint", "left", 0.01)
    return (
        joined.groupBy("endpoint")
        .agg(
            F.sum("_c").alias("requests"),
            F.first("lo", ignorenulls=True).alias("lo"),
            F.first("hi", ignorenulls=True).alias("hi"),
            F.sum(F.when((lat < F.col("lo")) | (lat > F.col("hi")), F.col("_c")).otherwise(0)).alias("outliers"),
        )
        .select(
            "endpoint", "requests",
            round_half_even("lo", 2).cast("double").alias("lower"),
            round_half_even("hi", 2).cast("double").alias("upper"),
            "outliers",
        )
        .orderBy("endpoint")
    )


def hourly_endpoint_health(frames: LogFrames) -> DataFrame:
    """Per UTC hour and endpoint: requests, server errors, anomalies, mean latency."""
    f = frames.flagged
    return (
        f.groupBy(F.date_trunc("hour", "ts").alias("hour"), "endpoint")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
            F.count_if("is_anomaly").alias("anomalies"),
            *latency_sums("latency_exact"),
        )
        .select("hour", "endpoint", "requests", "server_errors", "anomalies", mean_latency().alias("avg_response_time_ms"))
        .orderBy("hour", "endpoint")
    )


def status_class(status: F.Column) -> F.Column:
    """2xx-style class for 100..599, none for 0, invalid otherwise."""
    return (
        F.when(status.between(100, 599), F.concat(F.substring(status.cast("string"), 1, 1), F.lit("xx")))
        .when(status == 0, F.lit("none"))
        .otherwise(F.lit("invalid"))
    )


def status_class_daily(records: DataFrame) -> DataFrame:
    """Per UTC day and status class: the number of :func:`requests`."""
    return (
        records.groupBy(iso_day("ts").alias("day"), status_class(F.col("status")).alias("status_class"))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy("day", "status_class")
    )


APPROX_PROBABILITIES = [0.25, 0.5, 0.75, 0.95, 0.99]


def approx_latency_quantiles(frames: LogFrames, accuracy: int = 10000) -> DataFrame:
    """Quantiles of filled latency from a mergeable sketch; rank error at most 1/accuracy of n."""
    f = frames.flagged
    est = f.agg(F.percentile_approx("latency_exact", APPROX_PROBABILITIES, accuracy).alias("v"))
    qs = F.array(*[F.lit(q) for q in APPROX_PROBABILITIES])
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("double").alias("value")
    )


def approx_endpoint_latency_median(frames: LogFrames, accuracy: int = 10000) -> DataFrame:
    f = frames.flagged
    return (
        f.groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("requests"),
             F.percentile_approx("latency_exact", 0.5, accuracy).cast("double").alias("median"))
        .orderBy("endpoint")
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts delivered more than once: first line_no, copies, last arrival."""
    return (
        lines.where(~is_blank("line"))
        .groupBy("line")
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"),
             F.max("received_at").alias("last_received_at"))
        .where(F.col("copies") >= 2)
        .select("first_line_no", "copies", "last_received_at")
        .orderBy("first_line_no")
    )


@dataclass
class LogReport:
    sections: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.sections[name]


def preprocess_logs(lines: DataFrame) -> LogReport:
    """The log preprocessing job: cleaned records with summary, fences, anomalies,
    outliers and the quarantine of lines that are not JSON objects."""
    frames = preprocess(lines)
    return LogReport(
        {
            "cleaned_logs": frames.cleaned,
            "summary": log_summary(frames),
            "response_time_bounds": response_time_bounds(frames),
            "anomalies": anomalies(frames),
            "outliers": outliers(frames),
            "bad_lines": quarantine(frames),
        }
    )


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "api_log_lines")


def _frames(spark: SparkSession, root: str, fences: bool = True) -> LogFrames:
    return preprocess(_lines(spark, root), fences)


def run_cleaned_logs(spark: SparkSession, root: str) -> DataFrame:
    return _frames(spark, root).cleaned


def run_log_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomalies(_frames(spark, root))


def run_log_outliers(spark: SparkSession, root: str) -> DataFrame:
    return outliers(_frames(spark, root))


def run_log_summary(spark: SparkSession, root: str) -> DataFrame:
    return log_summary(_frames(spark, root))


def run_response_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    return response_time_bounds(_frames(spark, root))


def run_response_time_median(spark: SparkSession, root: str) -> DataFrame:
    return response_time_median(_frames(spark, root, fences=False))


def run_jsonl_log_records(spark: SparkSession, root: str) -> DataFrame:
    return log_records(_lines(spark, root))


def run_jsonl_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    return bad_lines(_lines(spark, root))


def run_log_unparseable_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return unparseable_timestamps(_lines(spark, root))


def run_repeated_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return repeated_lines(_lines(spark, root))


def run_endpoint_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return endpoint_latency_quantiles(_frames(spark, root, fences=False))


def run_endpoint_iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return endpoint_iqr_outliers(_frames(spark, root, fences=False))


def run_hourly_endpoint_health(spark: SparkSession, root: str) -> DataFrame:
    return hourly_endpoint_health(_frames(spark, root, fences=False))


def run_status_class_daily(spark: SparkSession, root: str) -> DataFrame:
    return status_class_daily(requests(_lines(spark, root)))


def run_approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_latency_quantiles(_frames(spark, root, fences=False))


def run_approx_endpoint_latency_median(spark: SparkSession, root: str) -> DataFrame:
    return approx_endpoint_latency_median(_frames(spark, root, fences=False))


def run_api_log_preprocessing(spark: SparkSession, root: str) -> DataFrame:
    with temporary_copies(spark):
        report = preprocess_logs(_lines(spark, root))
        written = write_sections(report.sections, new_work_path(spark, "api_log_preprocessing"))
    return read_section(spark, written["cleaned_logs"], report["cleaned_logs"].schema).orderBy("timestamp")


def endpoint_daily_error_rate(records: DataFrame) -> DataFrame:
    """Per endpoint and UTC day: requests, server errors (status 500..599) and their rate."""
    return (
        records.groupBy("endpoint", iso_day("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("server_errors"))
        .select("endpoint", "day", "requests", "server_errors",
                (F.col("server_errors") / F.col("requests")).alias("error_rate"))
        .orderBy("endpoint", "day")
    )


def run_endpoint_daily_error_rate(spark: SparkSession, root: str) -> DataFrame:
    return endpoint_daily_error_rate(requests(_lines(spark, root)))


def api_incident_report(records: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """Runs of consecutive hours in which an endpoint kept failing.

    An hour fails when at least ``error_rate`` of its requests have status 500..599; an hour
    without requests ends the run. Each row tells when the incident began and ended, its
    hours, requests and server errors, and its worst hour (the earliest on ties).
    """
    hours = records.groupBy("endpoint", F.date_trunc("hour", "ts").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_requests"), F.count_if(F.col("status").between(500, 599)).alias("_errors")
    )
    failing = hours.where(F.col("_errors") >= F.col("_requests") * F.lit(Decimal(str(error_rate))))
    # In a run, the hour and its place among the failing hours rise together.
    place = F.row_number().over(Window.partitionBy("endpoint").orderBy("_hour"))
    runs = failing.withColumn("_run", F.floor(F.unix_seconds("_hour") / F.lit(3600)) - place)
    rate = F.col("_errors") / F.col("_requests")
    return (
        runs.groupBy("endpoint", "_run")
        .agg(
            F.min("_hour").alias("started_at"), (F.max("_hour") + F.expr("interval 1 hour")).alias("ended_at"),
            F.count(F.lit(1)).alias("hours"), F.sum("_requests").alias("requests"), F.sum("_errors").alias("server_errors"),
            (F.sum("_errors") / F.sum("_requests")).alias("error_rate"),
            F.min_by("_hour", F.struct((-rate).alias("r"), F.col("_hour"))).alias("worst_hour"),
        )
        .drop("_run")
        .orderBy("endpoint", "started_at")
    )


def run_api_incident_report(spark: SparkSession, root: str) -> DataFrame:
    return api_incident_report(requests(_lines(spark, root)))


def endpoint_latency_shifts(frames: LogFrames) -> DataFrame:
    """The day on which each endpoint became slower or faster, by how much and how clearly.

    A day's level is its exact median latency. An endpoint's days are cut where the levels of
    both parts lie closest to their own means; ties go to the earliest cut. ``clarity`` is
    the share of the levels' squared distances that the cut explains, null when all levels
    are equal. Endpoints with a single day are left out.
    """
    kept = frames.flagged.where(F.col("latency_exact").isNotNull()).select("endpoint", iso_day("ts").alias("day"), "latency_exact")
    levels = exact_quantiles(kept, "latency_exact", {"median": 0.5}, by=["endpoint", "day"])
    whole = Window.partitionBy("endpoint")
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("median").cast("double")
    days = levels.select("endpoint", "day", level.alias("level")).withColumns({
        "mean": F.avg("level").over(whole), "days": F.count("*").over(whole), "varies": F.min("level").over(whole) < F.max("level").over(whole),
        "earlier": F.count("*").over(before), "before_ms": F.avg("level").over(before),
        "after_ms": F.avg("level").over(whole.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    })
    # The squared distances that a cut takes away are those of the two means from the common one.
    explained = F.col("earlier") * F.pow(F.col("before_ms") - F.col("mean"), 2) + (F.col("days") - F.col("earlier")) * F.pow(F.col("after_ms") - F.col("mean"), 2)
    cuts = days.withColumn("total", F.sum(F.pow(F.col("level") - F.col("mean"), 2)).over(whole)).where("earlier > 0")
    # Cuts that differ by rounding errors alone are ties.
    share = F.when(F.col("varies"), explained / F.col("total"))
    best = F.struct(F.round(-F.coalesce(share, F.lit(0.0)), 12), "day")
    chosen = cuts.groupBy("endpoint").agg(F.min_by(F.struct(F.col("day").alias("shift_day"), "before_ms", "after_ms", share.alias("clarity")), best).alias("cut"))
    return chosen.select("endpoint", "cut.*").orderBy("endpoint")


def run_endpoint_latency_shifts(spark: SparkSession, root: str) -> DataFrame:
    return endpoint_latency_shifts(_frames(spark, root, fences=False))
