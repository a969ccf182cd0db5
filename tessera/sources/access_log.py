"""Parse load-balancer access-log lines into the 30-column access-log table, with rejects.

A line is space-separated with double-quoted fields that may contain spaces,
and ``-`` for an empty field.  Parsing is Spark's own CSV reader applied to
each line (``from_csv``), so it runs on the executors inside generated code.
The order of fields in a line is a parameter; the default is the documented
order of application load-balancer logs.  Lines with the wrong number of
fields, a missing required field, a non-numeric byte count or a value wider
than its column go to the rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Table columns in table order with their width (None: a byte count).
TABLE = [
    ("trace_id", 255), ("type", 255), ("time", 255), ("elb", 255), ("client", 50), ("target", 255),
    ("request_processing_time", 255), ("target_processing_time", 255),
    ("response_processing_time", 255), ("elb_status_code", 255), ("target_status_code", 255),
    ("received_bytes", None), ("sent_bytes", None), ("request", 1024), ("user_agent", 512),
    ("ssl_cipher", 255), ("ssl_protocol", 255), ("target_group_arn", 512), ("domain_name", 255),
    ("chosen_cert_arn", 512), ("matched_rule_priority", 255), ("request_creation_time", 255),
    ("actions_executed", 512), ("redirect_url", 1024), ("error_reason", 255),
    ("target_port_list", 1024), ("target_status_code_list", 1024), ("classification", 255),
    ("classification_reason", 255), ("conn_trace_id", 255),
]
COLUMNS = [c for c, _ in TABLE]

# Columns declared NOT NULL.
REQUIRED = ["trace_id", "type", "time", "elb", "client", "request_processing_time",
            "target_processing_time", "response_processing_time", "elb_status_code",
            "received_bytes", "sent_bytes", "request"]

# Field order of a load-balancer log line.
LINE_ORDER = [
    "type", "time", "elb", "client", "target", "request_processing_time", "target_processing_time",
    "response_processing_time", "elb_status_code", "target_status_code", "received_bytes",
    "sent_bytes", "request", "user_agent", "ssl_cipher", "ssl_protocol", "target_group_arn",
    "trace_id", "domain_name", "chosen_cert_arn", "matched_rule_priority", "request_creation_time",
    "actions_executed", "redirect_url", "error_reason", "target_port_list",
    "target_status_code_list", "classification", "classification_reason", "conn_trace_id",
]

EMPTY = "-"
_EXTRA = "_extra_field"
# Stands for an absent field: it cannot occur in a line, so a present '-' stays distinguishable.
_ABSENT = "\u0000absent\u0000"


def _fields(line: Column, order: list[str]) -> Column:
    ddl = ", ".join(f"`{c}` string" for c in order + [_EXTRA])
    options = {"sep": " ", "quote": '"', "escape": "\\", "nullValue": _ABSENT, "mode": "PERMISSIVE"}
    return F.from_csv(line, ddl, options)


def _reason(raw: dict[str, Column], order: list[str]) -> Column:
    checks = [(raw[_EXTRA].isNotNull(), F.lit("too_many_fields")),
              (raw[order[-1]].isNull(), F.lit("too_few_fields"))]
    for c in REQUIRED:
        checks.append((raw[c].isNull() | (raw[c] == EMPTY), F.lit(f"missing_{c}")))
    for c, width in TABLE:
        if width is None:
            checks.append((raw[c].rlike(r"^-?\d+$") == F.lit(False), F.lit(f"bad_number_{c}")))
        else:
            checks.append((F.length(raw[c]) > width, F.lit(f"too_long_{c}")))
    out = None
    for cond, reason in checks:
        out = F.when(cond, reason) if out is None else out.when(cond, reason)
    return out


def parse_access_log(lines: DataFrame, order: list[str] | None = None,
                     line_column: str = "value") -> DataFrame:
    """Lines parsed into the table columns, with ``reason`` NULL when valid."""
    order = order or LINE_ORDER
    parsed = lines.select(F.col(line_column).alias("line"),
                          _fields(F.col(line_column), order).alias("f"))
    raw = {c: F.col(f"f.{c}") for c in order + [_EXTRA]}

    def value(c: str) -> Column:
        v = F.when(raw[c] != EMPTY, raw[c])
        width = dict(TABLE)[c]
        return v.try_cast("long").alias(c) if width is None else v.alias(c)

    return parsed.select("line", *[value(c) for c in COLUMNS], _reason(raw, order).alias("reason"))


def access_log_rows(parsed: DataFrame) -> DataFrame:
    """Valid lines as table rows."""
    return parsed.filter(F.col("reason").isNull()).select(*COLUMNS)


def access_log_rejects(parsed: DataFrame) -> DataFrame:
    """Invalid lines as received, with the reason of the first failing check."""
    return parsed.filter(F.col("reason").isNotNull()).select("line", "reason")


def line_fields(line: str) -> Column:
    """The fields of a line as text, or null if it isn't exactly as the balancer writes it.

    A line has 30 fields parted by single spaces: text without spaces and quotes, or any
    text without quotes between two of them.  The quotes are left out.
    """
    field = r'"[^"]*"|[^ "]+'
    whole = F.col(line).rlike(rf"\A(?:{field})(?: (?:{field})){{{len(LINE_ORDER) - 1}}}\z")
    fields = F.regexp_extract_all(line, F.lit(field), F.lit(0))
    return F.when(whole, F.transform(fields, lambda f: F.replace(f, F.lit('"'), F.lit(""))))


def read_log_files(spark, path: str) -> DataFrame:
    """Log files (plain or gzip-compressed text), one line per row, split across tasks."""
    return spark.read.text(path)


def load_access_log(spark, files: str, store: str) -> None:
    """Parse log files once and store valid rows and rejects together, split by outcome.

    One pass over the files writes ``<store>/accepted=true`` (table rows) and
    ``<store>/accepted=false`` (lines with their reason).
    """
    parsed = parse_access_log(read_log_files(spark, files))
    (parsed.withColumn("accepted", F.col("reason").isNull())
     .write.mode("append").partitionBy("accepted").parquet(store))


def stored_access_log(spark, store: str) -> DataFrame:
    """The stored access-log table rows."""
    return spark.read.parquet(store).filter(F.col("accepted").cast("boolean")).select(*COLUMNS)


def stored_access_log_rejects(spark, store: str) -> DataFrame:
    return spark.read.parquet(store).filter(~F.col("accepted").cast("boolean")).select("line", "reason")
