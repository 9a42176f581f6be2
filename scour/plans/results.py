"""Job postings, feed A: ``{"result": {...}}`` records, one per line.

Files are JSON lines, sometimes framed as an array by '[' and ']' lines with a
comma after each record. Framing is the same as for the dump feed; each record
line must be exactly one JSON object whose ``result`` is an object holding seven
keys. ``postings_flatten`` keeps the seven fields as text ('' when missing) for
every record that names a company; nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.functions.json import field_text, text_struct, with_json_object
from scour.functions.numbers import range_bounds
from scour.operators.quality import audit_counts, first_failing_rule, write_counted
from scour.operators.strict import stop_at
from scour.session import new_work_path
from scour.sources.delimited import write_delimited
from scour.sources.lines import LINE_KEY, once_per_line, read_table, record_lines

TABLE = "posting_result_lines"

# Keys under "result", in output order, with our column names.
RESULT_FIELDS = [
    ("公司名称", "company_name"),
    ("工作城市", "city"),
    ("工作要求", "requirements"),
    ("招聘人数", "headcount"),
    ("工资情况", "salary_range"),
    ("name", "title"),
    ("detail", "description"),
]
RESULT_COLUMNS = [name for _, name in RESULT_FIELDS]
FLATTEN_RULES = ("malformed", "blank_company")

_RECORD = T.StructType([T.StructField("result", text_struct([k for k, _ in RESULT_FIELDS]))])


def parse_results(lines: DataFrame) -> DataFrame:
    """Record lines with ``_rec`` (NULL unless a JSON object) and the seven raw
    fields (NULL when absent, JSON null, or when result is missing or not an object)."""
    rec = with_json_object(record_lines(lines), F.col("record"), _RECORD, "_rec")
    return rec.select("*", *[field_text(F.col("_rec.result").getField(k)).alias(n) for k, n in RESULT_FIELDS])


def flatten_results(parsed: DataFrame) -> DataFrame:
    """Add ``rule`` (malformed, blank_company or NULL when kept) and the seven fields
    as text, '' where missing."""
    filled = {c: F.coalesce(F.col(c), F.lit("")) for c in RESULT_COLUMNS}
    rule = first_failing_rule([("malformed", F.col("_rec").isNull()),
                               ("blank_company", filled["company_name"] == "")])
    keep = [c for c in parsed.columns if c not in RESULT_COLUMNS]
    return parsed.select(*keep, rule.alias("rule"), *[v.alias(c) for c, v in filled.items()])


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def result_feed_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every record line that is a JSON object: provenance and seven raw text fields."""
    parsed = parse_results(_lines(spark, root)).filter(F.col("_rec").isNotNull())
    return once_per_line(parsed, *RESULT_COLUMNS, keep_key=True)


def result_feed_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Record lines that are not JSON objects, with their original text."""
    return once_per_line(malformed_results(_lines(spark, root)), "line", keep_key=True)


def flattened_results(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Kept feed-A records as seven text fields, each line once. With ``strict``, malformed lines stop the job."""
    staged = flatten_results(parse_results(lines))
    if strict:
        staged = stop_at(staged, F.col("rule") == "malformed", "rule")
    return once_per_line(staged.filter(F.col("rule").isNull()), *RESULT_COLUMNS)


def malformed_results(lines: DataFrame) -> DataFrame:
    """Record lines that are not JSON objects."""
    return parse_results(lines).filter(F.col("_rec").isNull())


def postings_flatten(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Feed-A records as seven text fields, without records lacking a company.

    With ``strict``, malformed lines stop the job.
    """
    return flattened_results(_lines(spark, root), strict)


def _audit_counters() -> list[tuple[str, Column]]:
    rule = F.col("rule")
    return [("records_in", F.lit(True))] + [(name, rule == name) for name in FLATTEN_RULES] + [("kept", rule.isNull())]


def result_feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """Record lines taken in, rejected per rule, and kept by postings_flatten."""
    per_line = once_per_line(flatten_results(parse_results(_lines(spark, root))), "rule")
    return audit_counts(per_line, _audit_counters())


def result_feed_salary_midpoint(spark: SparkSession, root: str) -> DataFrame:
    """Each flattened record's salary range split into low, high and truncated midpoint.

    Only two runs of 1-18 digits joined by one '-' count; anything else ('5k-8k',
    '5000 - 8000', '面议', a single number) gives NULL in all three.
    """
    flat = postings_flatten(spark, root)
    a, b = range_bounds(F.col("salary_range"))
    return flat.select("company_name", "title", "city", "salary_range",
                       F.least(a, b).alias("salary_low"), F.greatest(a, b).alias("salary_high"),
                       F.shiftright(a + b, 1).alias("salary_midpoint"))


def write_outputs(spark: SparkSession, root: str, out: str) -> None:
    """Feed-A job end to end, into a new folder ``out``: parsed records (Parquet
    table), flattened records as pipe-separated text, malformed lines to a quarantine
    folder, and the audit. The feed is parsed once."""
    staged = flatten_results(parse_results(_lines(spark, root)).withColumn("raw", F.struct(*RESULT_COLUMNS)))
    malformed = F.coalesce(F.col("rule") == "malformed", F.lit(False))
    rows = once_per_line(staged, "rule", "raw", F.when(malformed, F.col("line")).alias("line"), *RESULT_COLUMNS, keep_key=True)
    path = new_work_path(spark, "staged-results")
    write_counted(rows, path, _audit_counters()).write.parquet(f"{out}/audit")
    rows = spark.read.schema(rows.schema).parquet(path)
    rows.filter(~malformed).select(*LINE_KEY, "raw.*").write.parquet(f"{out}/parsed")
    write_delimited(rows.filter(F.col("rule").isNull()).select(*RESULT_COLUMNS), f"{out}/flattened", sep="|")
    rows.filter(malformed).select(*LINE_KEY, "line").write.parquet(f"{out}/malformed")
