"""Ingest-run auditing: load metrics, run summaries, notifications and console-log parsing.

Every run writes rows to ``ingest_runs``, ``run_loads`` and ``run_errors`` and leaves its
captured console output in ``run_log_lines``.  These operators turn them into one summary
row per run, the wrapper's verdict per run (parsed from the last summary line, or a crash
report from the last lines), and reconciliation between the two.

Skew: a single hung run can hold a large share of all log lines.  Everything per run is
an aggregate that combines map-side (``max_by``, ``count``, ``sum``) or a top-k window,
which Spark limits per partition before the shuffle, so no task ever receives a whole
large run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewire.functions.text import trim_ws, utc_month

SUMMARY_MARK = "[RESUMEN]"
# Verdict texts of the wrapper script when a run printed no summary line.
CRASH_STATUS = "CRITICAL_ERROR"
CRASH_TABLES = "DESCONOCIDA"
CRASH_METRICS = "procesados=? cargados=? descartados=?"
CRASH_DURATION = "??:??:??"
NO_OUTPUT_DETAIL = "El script Python colapsó abruptamente sin generar salida."
# Summary texts written by a run.
NO_TABLES = "NINGUNA"
STATUS_OK = "OK"
STATUS_ERROR = "ERROR"
# The outbox keeps this many characters of the numbered error text as its detail.
DETAIL_CHARS = 500

# ASCII white space, as the shell tools that read the summary line treat it.
_SHELL_WS = r"[ \t\n\x0B\f\r]"


def distinct_loads(loads: DataFrame) -> DataFrame:
    """run_loads without exact repeats."""
    return loads.dropDuplicates()


def load_metrics(loads: DataFrame) -> DataFrame:
    """Per run: tables loaded in seq order, processed, loaded and discarded totals."""
    d = distinct_loads(loads)
    return d.groupBy("run_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("seq", "table_name"))), lambda x: x["table_name"]
        ).alias("tables"),
        F.sum("processed").alias("processed"),
        F.sum("loaded").alias("loaded"),
    ).withColumn("discarded", F.col("processed") - F.col("loaded"))


def hms(seconds: Column) -> Column:
    """Whole seconds as ``HH:MM:SS`` with hours taken modulo 24."""
    return F.format_string(
        "%02d:%02d:%02d",
        F.pmod(F.floor(seconds / 3600), F.lit(24)).cast("int"),
        F.floor(F.pmod(seconds, F.lit(3600)) / 60).cast("int"),
        F.pmod(seconds, F.lit(60)).cast("int"),
    )


def elapsed_seconds(start: str, end: str) -> Column:
    """Seconds between two timestamps, fractions kept."""
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1_000_000.0)


def numbered_errors(errors: DataFrame, first: int | None = None) -> DataFrame:
    """Per run, ``1. first; 2. second`` in seq order (copies of a row count once).

    With ``first``, only the first ``first`` errors of each run are numbered (and
    counted).  Spark keeps that many per run inside each task before the shuffle, so a
    run with a huge error list never reaches one task whole.
    """
    d = errors.dropDuplicates(["run_id", "seq"])
    if first is not None:
        by_seq = Window.partitionBy("run_id").orderBy("seq")
        d = d.withColumn("_n", F.row_number().over(by_seq)).where(F.col("_n") <= first).drop("_n")
    return d.groupBy("run_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("seq", "message"))),
                lambda x, i: F.concat((i + 1).cast("string"), F.lit(". "), x["message"]),
            ),
            "; ",
        ).alias("errors"),
    )


def run_summary(runs: DataFrame, loads: DataFrame, errors: DataFrame) -> DataFrame:
    """One row per run with its closing summary line, as the run itself prints it."""
    m = load_metrics(loads)
    e = numbered_errors(errors)
    j = runs.join(m, "run_id", "left").join(e, "run_id", "left")
    status = F.when(F.col("errors").isNotNull(), F.lit(STATUS_ERROR)).otherwise(F.lit(STATUS_OK))
    tables = F.when(F.size(F.coalesce("tables", F.array())) > 0, F.array_join("tables", ", ")).otherwise(
        F.lit(NO_TABLES)
    )
    processed = F.coalesce("processed", F.lit(0)).cast("long")
    loaded = F.coalesce("loaded", F.lit(0)).cast("long")
    seconds = F.floor(elapsed_seconds("started_at", "ended_at"))
    duration = F.when(F.col("ended_at").isNotNull(), hms(seconds))
    out = j.select(
        "run_id",
        status.alias("status"),
        tables.alias("tables"),
        processed.alias("processed"),
        loaded.alias("loaded"),
        (processed - loaded).alias("discarded"),
        duration.alias("duration"),
        "errors",
    )
    line = F.concat(
        F.lit(SUMMARY_MARK + " | "),
        F.col("status"),
        F.lit(" | "),
        F.col("tables"),
        F.lit(" | "),
        F.format_string("procesados=%d cargados=%d descartados=%d", "processed", "loaded", "discarded"),
        F.lit(" | "),
        F.col("duration"),
        F.when(F.col("status") == STATUS_ERROR, F.concat(F.lit(" | "), F.col("errors"))).otherwise(F.lit("")),
    )
    return out.withColumn("line", F.when(F.col("duration").isNotNull(), line))


def html_escape(c: Column) -> Column:
    """Escape the HTML special characters ``& < > " '``."""
    x = F.replace(c, F.lit("&"), F.lit("&amp;"))
    x = F.replace(x, F.lit("<"), F.lit("&lt;"))
    x = F.replace(x, F.lit(">"), F.lit("&gt;"))
    x = F.replace(x, F.lit('"'), F.lit("&quot;"))
    return F.replace(x, F.lit("'"), F.lit("&#x27;"))


def outbox_rows(
    runs: DataFrame,
    loads: DataFrame,
    errors: DataFrame,
    recipient_name: str,
    recipient_users: str,
    queued_at: Column,
    success_subject: str,
    error_subject: str,
) -> DataFrame:
    """One notification per run that loaded something (success) or recorded errors (error).

    A success body lists each load's table, row count (thousands separated) and period; an
    error body carries the numbered error text cut to 500 characters, HTML-escaped.
    """
    d = distinct_loads(loads)
    facts = d.groupBy("run_id").agg(
        F.max(F.col("loaded") > 0).alias("loaded_any"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("seq", "table_name", "loaded", "period"))),
                lambda x: F.concat(
                    F.lit("<tr><td>Tabla</td><td>"), html_escape(x["table_name"]),
                    F.lit("</td></tr><tr><td>Registros</td><td>"), F.format_number(x["loaded"], 0),
                    F.lit("</td></tr><tr><td>Periodo</td><td>"), x["period"].cast("string"),
                    F.lit("</td></tr>"),
                ),
            ),
            "",
        ).alias("load_rows"),
    )
    # The detail keeps the first 500 characters of the numbered text.  Every numbered
    # entry takes at least three ("1. "), so the first 500 errors always cover them.
    e = numbered_errors(errors, first=DETAIL_CHARS)
    j = runs.select("run_id").join(facts, "run_id", "left").join(e, "run_id", "left")
    is_error = F.col("errors").isNotNull()
    is_success = ~is_error & F.coalesce(F.col("loaded_any"), F.lit(False))

    def page(subject: str, rows: Column) -> Column:
        return F.concat(
            F.lit("<html><body><h2>"), F.lit(subject), F.lit("</h2><table>"), rows,
            F.lit("</table></body></html>"),
        )

    detail = F.concat(
        F.lit("<tr><td>Detalle</td><td>"), html_escape(F.substring("errors", 1, DETAIL_CHARS)), F.lit("</td></tr>")
    )
    body = F.when(is_error, page(error_subject, detail)).otherwise(page(success_subject, F.col("load_rows")))
    return j.where(is_error | is_success).select(
        "run_id",
        F.lit(recipient_name).alias("recipient_name"),
        F.lit(recipient_users).alias("recipient_users"),
        F.when(is_error, F.lit(error_subject)).otherwise(F.lit(success_subject)).alias("subject"),
        body.alias("body"),
        F.lit(0).alias("sent"),
        queued_at.cast("timestamp").alias("queued_at"),
    )


def _squeeze(c: Column) -> Column:
    """Trim a field and collapse its inner white space runs to one space."""
    return F.regexp_replace(
        F.regexp_replace(c, f"^{_SHELL_WS}+|{_SHELL_WS}+$", ""), f"{_SHELL_WS}+", " "
    )


def _metric(metrics: Column, name: str) -> Column:
    raw = F.regexp_extract(metrics, f"(?:^|[^A-Za-z]){name}=([^ ]*)", 1)
    return F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("long"))


def log_run_status(lines: DataFrame) -> DataFrame:
    """Parse each run's last summary line into status, tables, metrics, duration, detail."""
    marked = lines.where(F.col("line").contains(SUMMARY_MARK))
    last = marked.groupBy("run_id").agg(F.max_by("line", "line_no").alias("line"))
    # Keep the text from the last marker on the line.
    tail = F.concat(F.lit(SUMMARY_MARK), F.substring_index(F.col("line"), SUMMARY_MARK, -1))
    parts = F.split(tail, r"\|")

    def field(i: int) -> Column:
        return _squeeze(F.coalesce(F.get(parts, i), F.lit("")))

    detail = _squeeze(F.array_join(F.slice(parts, 6, F.greatest(F.size(parts) - 5, F.lit(1))), "|"))
    out = last.select(
        "run_id",
        field(1).alias("status"),
        field(2).alias("tables"),
        field(3).alias("metrics"),
        field(4).alias("duration"),
        F.when((F.size(parts) >= 6) & (detail != ""), detail).alias("detail"),
    )
    return out.select(
        "*",
        _metric(F.col("metrics"), "procesados").alias("processed"),
        _metric(F.col("metrics"), "cargados").alias("loaded"),
        _metric(F.col("metrics"), "descartados").alias("discarded"),
    )


def last_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lines with the largest line_no of each run, as ``(run_id, tail)``.

    ``dense_rank() <= n`` lets Spark keep only the last ``n`` per run inside each partition
    before the shuffle, so a run with millions of lines sends few of them.  Repeated lines share
    a rank and are dropped among those that are left.
    """
    w = Window.partitionBy("run_id").orderBy(F.col("line_no").desc())
    top = lines.withColumn("rn", F.dense_rank().over(w)).where(F.col("rn") <= n).dropDuplicates(["run_id", "line_no"])
    return top.groupBy("run_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]
        ).alias("tail")
    )


def crash_detail(tail: Column) -> Column:
    """Lines each followed by one space, then every ``|`` replaced by `` - ``."""
    joined = F.concat(F.array_join(tail, " "), F.lit(" "))
    return F.replace(joined, F.lit("|"), F.lit(" - "))


def log_crash_tail(lines: DataFrame) -> DataFrame:
    """For runs whose output has no summary line: a critical error with the last five lines."""
    summarized = lines.where(F.col("line").contains(SUMMARY_MARK)).select("run_id").distinct()
    # Tails first: every run shrinks to five rows before any join on run_id, so a run with
    # a huge output never sits in one task.
    crashed = last_lines(lines).join(summarized, "run_id", "left_anti")
    return crashed.select(
        "run_id",
        F.lit(CRASH_STATUS).alias("status"),
        F.lit(CRASH_TABLES).alias("tables"),
        F.lit(CRASH_METRICS).alias("metrics"),
        F.lit(CRASH_DURATION).alias("duration"),
        crash_detail(F.col("tail")).alias("detail"),
    )


VERDICT_COLUMNS = ["run_id", "status", "tables", "metrics", "duration", "detail"]


def wrapper_status(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """The wrapper's verdict for every run known to the run table or the logs."""
    parsed = log_run_status(lines).select(*VERDICT_COLUMNS)
    crashed = log_crash_tail(lines).select(*VERDICT_COLUMNS)
    seen = parsed.unionByName(crashed)
    silent = (
        runs.select("run_id")
        .join(lines.select("run_id").distinct(), "run_id", "left_anti")
        .select(
            "run_id",
            F.lit(CRASH_STATUS).alias("status"),
            F.lit(CRASH_TABLES).alias("tables"),
            F.lit(CRASH_METRICS).alias("metrics"),
            F.lit(CRASH_DURATION).alias("duration"),
            F.lit(NO_OUTPUT_DETAIL).alias("detail"),
        )
    )
    return seen.unionByName(silent)


def log_vs_audit(runs: DataFrame, loads: DataFrame, errors: DataFrame, lines: DataFrame) -> DataFrame:
    """Runs whose printed verdict and counts disagree with the audit tables."""
    verdict = wrapper_status(runs, lines).select("run_id", F.col("status").alias("log_status"))
    counts = log_run_status(lines).select(
        "run_id", F.col("processed").alias("log_processed"), F.col("loaded").alias("log_loaded")
    )
    audit = run_summary(runs, loads, errors).select(
        "run_id",
        F.col("status").alias("audit_status"),
        F.col("processed").alias("audit_processed"),
        F.col("loaded").alias("audit_loaded"),
    )
    logged = lines.select("run_id").distinct()
    j = (
        runs.select("run_id")
        .join(logged, "run_id")
        .join(verdict, "run_id", "left")
        .join(counts, "run_id", "left")
        .join(audit, "run_id", "left")
    )
    agree = F.coalesce(
        (F.col("log_status") == F.col("audit_status"))
        & (F.col("log_processed") == F.col("audit_processed"))
        & (F.col("log_loaded") == F.col("audit_loaded")),
        F.lit(False),
    )
    return j.select(
        "run_id", "log_status", "audit_status", "log_processed", "audit_processed",
        "log_loaded", "audit_loaded", agree.alias("agree"),
    )


def run_error_digest(errors: DataFrame, runs: DataFrame) -> DataFrame:
    """Errors grouped into templates (text before `` | ``, digit runs as ``#``)."""
    cut = F.substring_index(F.col("message"), " | ", 1)
    template = trim_ws(F.regexp_replace(cut, "[0-9]+", "#"))
    e = errors.select("run_id", template.alias("template"))
    j = e.join(runs.select("run_id", "started_at"), "run_id", "left")
    return j.groupBy("template").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("run_id").alias("runs"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Lines per run and log level; bare traceback lines have a null level."""
    parts = F.split(F.col("line"), r" \| ")
    level = F.when(F.size(parts) >= 4, trim_ws(F.get(parts, 1)))
    # Repeated lines are dropped by number, so only the levels have to move.
    d = lines.select("run_id", "line_no", level.alias("level")).dropDuplicates(["run_id", "line_no"])
    return d.groupBy("run_id", "level").agg(
        F.count(F.lit(1)).alias("lines")
    )


def run_duration_stats(runs: DataFrame) -> DataFrame:
    """Per publisher and month of start: runs, finished, unfinished, mean and max seconds."""
    secs = F.when(F.col("ended_at").isNotNull(), elapsed_seconds("started_at", "ended_at"))
    return runs.select("source_id", utc_month("started_at").alias("month"), secs.alias("secs")).groupBy(
        "source_id", "month"
    ).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("secs").alias("finished"),
        F.sum(F.col("secs").isNull().cast("long")).alias("unfinished"),
        F.avg("secs").alias("avg_seconds"),
        F.max("secs").alias("max_seconds"),
    )


def hung_runs(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Runs that never recorded an end, with their output size and last line."""
    unfinished = runs.where(F.col("ended_at").isNull()).select("run_id")
    out = lines.join(unfinished, "run_id", "left_semi").groupBy("run_id").agg(
        F.count_distinct("line_no").alias("lines"),
        F.max("line_no").alias("last_line_no"),
        F.max_by("line", "line_no").alias("last_line"),
    )
    return (
        runs.where(F.col("ended_at").isNull())
        .select("run_id", "source_id", "started_at")
        .join(out, "run_id", "left")
        .select(
            "run_id", "source_id", "started_at",
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            "last_line_no", "last_line",
        )
    )


def run_duration_percentiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of finished run durations per publisher."""
    secs = elapsed_seconds("started_at", "ended_at")
    done = runs.where(F.col("ended_at").isNotNull()).select("source_id", secs.alias("secs"))
    q = F.percentile_approx("secs", [0.5, 0.95], accuracy)
    return done.groupBy("source_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "source_id", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p95")
    )
