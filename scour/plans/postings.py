"""Job postings, feed B: JSON-array dump files, one posting per line.

A dump file is a JSON array written one element per line::

    [
    {"name": TITLE, "detail": {"公司名称": ..., "工作城市": ..., ...}},
    ...
    {"name": TITLE, "detail": {...}}
    ]

The stages, all narrow (row by row) until a job takes each line once:

1. framing: strip trailing blanks and CR, then one final comma; skip lines left
   empty, ``[`` or ``]``;
2. parsing: a record line must be exactly one JSON object; ``detail`` may be an
   object or a JSON string holding one;
3. cleaning (``postings_clean``): missing values become '', CR and LF are deleted,
   records are rejected by the first rule they fail (malformed, incomplete,
   negative_salary), brackets leave the skills and every field is trimmed;
4. salary merging (``postings_salary``): the two bounds become one larger-first
   range label, repairing swapped bounds;
5. date normalizing (``postings_dates``): the posting date, written in seven
   layouts, becomes a real date.

``postings_curated`` runs 1-5 as one plan with a single shuffle (taking each line
once); every count in its audit comes from the same per-line expressions.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.functions.dates import ISO_LAYOUT, date_layout, parse_layout_date
from scour.functions.json import field_text, object_of, parse_wrapped, text_struct, with_json_object
from scour.functions.numbers import digits_value
from scour.functions.text import SKILL_BRACKETS, delete_chars, strip_blanks, strip_line_breaks
from scour.operators.compute import computed, each_text, items
from scour.operators.quality import any_contains, any_token, audit_counts, first_failing_rule, write_counted
from scour.operators.strict import stop_at
from scour.sources.delimited import read_delimited, write_delimited
from scour.sources.lines import LINE_KEY, framed_text, is_record, once_per_line, read_table, record_lines
from scour.session import new_work_path

TABLE = "posting_dump_lines"

# Keys under "detail", in output order, with our column names.
DETAIL_FIELDS = [
    ("公司名称", "company_name"),
    ("工作城市", "city"),
    ("工作要求", "requirements"),
    ("招聘人数", "headcount"),
    ("薪资上限", "salary_max"),
    ("薪资下限", "salary_min"),
    ("工作技术", "skills"),
    ("发布时间", "posted_on"),
    ("招聘性别", "gender"),
    ("公司描述", "company_intro"),
    ("学历要求", "education"),
]
DETAIL_KEYS = [key for key, _ in DETAIL_FIELDS]
POSTING_COLUMNS = ["title"] + [name for _, name in DETAIL_FIELDS]
CURATED_COLUMNS = ["title", "company_name", "city", "requirements", "headcount", "salary_range",
                   "skills", "posted_on", "gender", "company_intro", "education"]
CURATED_SCHEMA = ", ".join(f"{c} {'date' if c == 'posted_on' else 'string'}" for c in CURATED_COLUMNS)

CLEAN_RULES = ("malformed", "incomplete", "negative_salary")

_RECORD = T.StructType([T.StructField("name", T.StringType()),
                        T.StructField("detail", text_struct(DETAIL_KEYS))])
_RECORD_DETAIL_AS_TEXT = text_struct(["name", "detail"])


# ---------------------------------------------------------------- stages (narrow)

@functools.cache
def _parse_expressions() -> list[tuple[Column, Column]]:
    """Per parse step: the generator producing the raw parse, and the column checking
    that it is exactly one JSON object."""
    retry = F.col("_post").isNotNull() & F.col("_post.detail").isNull()
    steps = [
        ("_post", parse_wrapped(F.col("record"), _RECORD)),
        # detail given as a JSON string holding the object: parse that string, only
        # for records whose detail is not an object already.
        ("_as_text", F.when(retry, parse_wrapped(F.col("record"), _RECORD_DETAIL_AS_TEXT))),
        ("_inner", F.when(F.col("_as_text.detail").isNotNull(),
                          parse_wrapped(F.col("_as_text.detail"), DETAIL_KEYS))),
    ]
    return [(computed([parsed.alias(f"__{name}_parsed")]), object_of(F.col(f"__{name}_parsed")).alias(name))
            for name, parsed in steps]


@functools.cache
def _field_expressions() -> Column:
    detail = F.coalesce(F.col("_post.detail"), F.col("_inner"))
    return computed([each_text([F.col("_post.name")] + [detail.getField(key) for key in DETAIL_KEYS], field_text).alias("_fields")])


def parse_records(lines: DataFrame) -> DataFrame:
    """Record lines with ``_post`` (the parsed object, NULL when not a JSON object)
    and the twelve raw fields (NULL when absent, JSON null or no usable detail).

    Each line is parsed once per step however many fields are read (see
    :func:`scour.functions.json.with_json_object`).
    """
    rec = record_lines(lines)
    for generator, checked in _parse_expressions():
        columns = rec.columns
        rec = rec.select(*columns, generator).select(*columns, checked)
    keep = [c for c in rec.columns if c not in ("_as_text", "_inner")]
    return rec.select(*rec.columns, _field_expressions()).select(*keep, *items("_fields", POSTING_COLUMNS))


# The stage expressions below name columns only, so each is built once per process
# and reused by every job; building them column by column is most of the cost of
# setting up a job.

@functools.cache
def _clean_expressions() -> tuple[Column, Column]:
    unbroken = each_text([F.coalesce(F.col(c), F.lit("")) for c in POSTING_COLUMNS], strip_line_breaks)
    field = {c: F.col("_unbroken")[i] for i, c in enumerate(POSTING_COLUMNS)}
    rule = first_failing_rule([
        ("malformed", F.col("_post").isNull()),
        ("incomplete", any_token(list(field.values()))),
        ("negative_salary", any_contains([field["salary_max"], field["salary_min"]], "-")),
    ])
    tidy = each_text([delete_chars(text, SKILL_BRACKETS) if c == "skills" else text for c, text in field.items()], strip_blanks)
    return computed([unbroken.alias("_unbroken")]), computed([rule.alias("rule"), tidy.alias("_tidy")])


def clean_postings(parsed: DataFrame) -> DataFrame:
    """Add ``rule`` (first failed rule, NULL when kept) and the cleaned fields.

    Missing values count as ''; CR and LF are deleted before the checks, so a field
    holding only a line break is incomplete. Kept fields lose 【 and 】 (skills) and
    U+0000-U+0020 at both ends (all fields). The rule and the cleaned fields come from
    a generator, so that filters on the rule are not rewritten into copies of every
    field's cleanup below it.
    """
    keep = [c for c in parsed.columns if c not in POSTING_COLUMNS]
    unbroken, rule_and_fields = _clean_expressions()
    return parsed.select(*keep, unbroken).select(*keep, rule_and_fields).select(*keep, "rule", *items("_tidy", POSTING_COLUMNS))


@functools.cache
def _salary_expressions(order: str) -> Column:
    hi, lo = F.col("salary_max"), F.col("salary_min")
    hi_v, lo_v = digits_value(hi), digits_value(lo)
    known = hi_v.isNotNull() & lo_v.isNotNull()
    swapped = known & (lo_v > hi_v)
    larger, smaller = F.when(swapped, lo).otherwise(hi), F.when(swapped, hi).otherwise(lo)
    first, second = (larger, smaller) if order == "high-low" else (smaller, larger)
    salary_range = F.when(known, F.concat(first, F.lit("-"), second))
    return computed([salary_range.alias("salary_range"), swapped.alias("salary_swapped")])


def merge_salary(clean: DataFrame, order: str = "high-low") -> DataFrame:
    """Replace salary_max and salary_min by ``salary_range``, larger bound first.

    A bound is known when it is 1 to 18 ASCII digits. Both known: the two texts
    joined by '-', numerically larger first (equal bounds keep max first), or
    smaller first with ``order="low-high"``. Either unknown: NULL.
    ``salary_swapped`` marks rows whose min exceeded their max.
    """
    if order not in ("high-low", "low-high"):
        raise ValueError(f"order must be 'high-low' or 'low-high', not {order!r}")
    columns = clean.columns
    merged = clean.select(*columns, _salary_expressions(order))
    out = ["salary_range" if c == "salary_max" else c for c in columns if c != "salary_min"]
    return merged.select(*out, "salary_swapped")


@functools.cache
def _date_expressions() -> tuple[Column, Column]:
    layout = computed([date_layout(F.col("posted_on")).alias("date_layout")])
    day = computed([parse_layout_date(F.col("posted_on"), F.col("date_layout")).alias("_date")])
    return layout, day


@functools.cache
def _trim_expressions() -> dict[str, Column]:
    return {c: strip_blanks(F.col(c)).alias(c) for c in CURATED_COLUMNS}


def normalize_dates(salaried: DataFrame, trim: bool = True) -> DataFrame:
    """Trim every curated text field and turn ``posted_on`` into a date.

    Adds ``date_layout`` (the layout number the text matched, NULL if none).
    ``trim=False`` skips the trim for rows that are trimmed already (the output of
    :func:`clean_postings`, where trimming again changes nothing).
    """
    out = salaried
    if trim:
        trimmed = _trim_expressions()
        out = salaried.select(*[trimmed.get(c, F.col(c)) for c in salaried.columns])
    layout, day = _date_expressions()
    out = out.select("*", layout)
    out = out.select("*", day)
    return out.withColumn("posted_on", F.col("_date")).drop("_date")


def curate(lines: DataFrame) -> DataFrame:
    """All stages per line: parse, clean, merge salary, normalize dates. Rows that
    fail a rule stay, marked by ``rule``, so one pass serves both the curated rows
    and the audit."""
    return normalize_dates(merge_salary(clean_postings(parse_records(lines))), trim=False)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


# ---------------------------------------------------------------- parse and quarantine

def posting_dump_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every record line that is a JSON object, typed as text, with provenance.

    Values are as found: NULL for absent keys, JSON null or a missing detail; CR, LF,
    blanks and brackets untouched.
    """
    parsed = parse_records(_lines(spark, root)).filter(F.col("_post").isNotNull())
    return once_per_line(parsed, "loaded_at", *POSTING_COLUMNS, keep_key=True)


def posting_dump_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Record lines that are not JSON objects, with their original text."""
    parsed = parse_records(_lines(spark, root)).filter(F.col("_post").isNull())
    return once_per_line(parsed, "line", keep_key=True)


# ---------------------------------------------------------------- cleaning

def postings_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned postings: twelve text fields for each record that passes every rule."""
    kept = clean_postings(parse_records(_lines(spark, root))).filter(F.col("rule").isNull())
    return once_per_line(kept, *POSTING_COLUMNS)


def postings_clean_audit(spark: SparkSession, root: str) -> DataFrame:
    """Record lines taken in, rejected under each rule, and kept by postings_clean."""
    rules = clean_postings(parse_records(_lines(spark, root)))
    per_line = once_per_line(rules, "rule")
    rule = F.col("rule")
    return audit_counts(per_line, [("records_in", F.lit(True))]
                        + [(name, rule == name) for name in CLEAN_RULES]
                        + [("kept", rule.isNull())])


def postings_clean_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected record lines with the first rule each failed."""
    rules = clean_postings(parse_records(_lines(spark, root))).filter(F.col("rule").isNotNull())
    return once_per_line(rules, "line", "rule", keep_key=True)


# ---------------------------------------------------------------- salary and dates

def _unsalaried() -> Column:
    rule = F.col("rule")
    return F.coalesce(rule == "malformed", F.lit(False)) | (rule.isNull() & F.col("salary_range").isNull())


def unsalaried_lines(lines: DataFrame) -> DataFrame:
    """Record lines that are not JSON objects, or whose kept posting has no known salary range."""
    return merge_salary(clean_postings(parse_records(lines))).filter(_unsalaried())


def postings_salary(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Cleaned postings with one larger-first ``salary_range`` for the two bounds.

    With ``strict``, malformed lines and unknown salaries stop the job.
    """
    staged = merge_salary(clean_postings(parse_records(_lines(spark, root))))
    if strict:
        staged = stop_at(staged, _unsalaried(), "rule")
    return once_per_line(staged.filter(F.col("rule").isNull()), *CURATED_COLUMNS)


def postings_dates(spark: SparkSession, root: str) -> DataFrame:
    """Salary-merged postings, trimmed, with ``posted_on`` as a date."""
    return postings_curated(spark, root)


def curated_postings(lines: DataFrame, *columns: str) -> DataFrame:
    """Curated postings over a line table, each line once, with ``columns``
    (default: the eleven curated columns). Asking only for the columns a report
    needs keeps the one shuffle small and leaves out the stages that make no such column."""
    wanted = columns or CURATED_COLUMNS
    staged = clean_postings(parse_records(lines))
    if "salary_range" in wanted:
        staged = merge_salary(staged)
    if "posted_on" in wanted:
        staged = normalize_dates(staged, trim=False)
    return once_per_line(staged.filter(F.col("rule").isNull()), *wanted)


def postings_curated(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning, salary merging and date normalizing as one job."""
    return curated_postings(_lines(spark, root))


def audited_postings(staged: DataFrame, *columns: str | Column) -> DataFrame:
    """Record lines that :func:`curate` staged, each once, with what the audit counts and ``columns``."""
    return once_per_line(staged, "rule", "salary_swapped",
                         F.col("salary_range").isNull().alias("salary_unknown"),
                         "date_layout", F.col("posted_on").isNull().alias("date_unknown"), *columns, keep_key=True)


def audit_counters() -> list[tuple[str, Column]]:
    rule = F.col("rule")
    kept = rule.isNull()
    return ([("records_in", F.lit(True))] + [(name, rule == name) for name in CLEAN_RULES]
            + [("kept", kept),
               ("salary_swapped", kept & F.col("salary_swapped")),
               ("salary_unknown", kept & F.col("salary_unknown")),
               ("date_rewritten", kept & ~F.col("date_unknown") & (F.col("date_layout") != ISO_LAYOUT)),
               ("date_unknown", kept & F.col("date_unknown"))])


def postings_curated_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every counter of the curated-postings job, in rule order."""
    return audit_counts(audited_postings(curate(_lines(spark, root))), audit_counters())


def posting_date_layout_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned postings by the layout of their posting date, with impossible dates."""
    staged = curate(_lines(spark, root)).filter(F.col("rule").isNull())
    per_line = once_per_line(staged, "date_layout", "posted_on")
    return (per_line.groupBy(F.col("date_layout").alias("layout"))
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.count_if(F.col("date_layout").isNotNull() & F.col("posted_on").isNull())
                 .alias("invalid_dates"))
            .select(F.col("layout").cast("int"), "postings", "invalid_dates"))


# ---------------------------------------------------------------- files

def write_curated(curated: DataFrame, path: str, single_file: bool = False) -> None:
    """Curated postings as pipe-separated text without header."""
    write_delimited(curated.select(*CURATED_COLUMNS), path, sep="|", single_file=single_file)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Curated postings written by :func:`write_curated`, read back by schema; their values hold no line breaks."""
    return read_delimited(spark, path, CURATED_SCHEMA, sep="|", line_breaks=False)


def postings_pipe_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Curated postings written as pipe-separated text to a new folder and read back."""
    path = new_work_path(spark, "curated-postings")
    write_curated(postings_curated(spark, root), path)
    return read_curated(spark, path)


def posting_dump_file_check(spark: SparkSession, root: str) -> DataFrame:
    """Framing check per dump file: lines, records, malformed records, and whether
    the file opens with '[' and closes with ']'."""
    lines = _lines(spark, root).withColumn("framed", framed_text("line"))
    rec = is_record(F.col("framed"))
    # Only whether a record is one JSON object matters here: parse with no fields.
    lines = with_json_object(lines, F.col("framed"), text_struct([]), "_post", only_if=rec)
    per_line = once_per_line(
        lines,
        rec.alias("is_record"),
        (rec & F.col("_post").isNull()).alias("is_malformed"),
        (F.col("framed") == "[").alias("is_open"),
        (F.col("framed") == "]").alias("is_close"),
        F.when(F.col("framed") != "", F.col("byte_offset")).alias("content_offset"),
        keep_key=True,
    )
    return (per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_record").alias("records"),
        F.count_if("is_malformed").alias("malformed"),
        F.min_by("is_open", "byte_offset").alias("opens"),
        F.coalesce(F.max_by("is_close", "content_offset"), F.lit(False)).alias("closes"),
    ))


def write_outputs(spark: SparkSession, root: str, out: str, single_file: bool = False) -> None:
    """The feed-B job end to end, into a new folder ``out``: parsed records (Parquet
    table), malformed lines (quarantine), cleaned and curated postings (pipe-separated
    text), rejected lines with their rule (quarantine) and the audit counts.

    The dump is parsed once; all outputs are taken from what that pass stores and counts.
    """
    parsed = parse_records(_lines(spark, root)).withColumn("raw", F.struct(*POSTING_COLUMNS))
    staged = normalize_dates(merge_salary(clean_postings(parsed).withColumn("clean", F.struct(*POSTING_COLUMNS))), trim=False)
    kept = F.col("rule").isNull()
    fields = [F.when(kept, F.col(c)).alias(c) for c in ("clean", "salary_range", "posted_on")]
    path = new_work_path(spark, "staged-postings")
    rows = audited_postings(staged, "loaded_at", F.when(~kept, F.col("line")).alias("line"), "raw", *fields)
    audit = write_counted(rows, path, audit_counters())
    rows = spark.read.schema(rows.schema).parquet(path)

    rejected, malformed = rows.filter(~kept), F.col("rule") == "malformed"
    rows.filter(kept | ~malformed).select(*LINE_KEY, "loaded_at", "raw.*").write.parquet(f"{out}/parsed")
    rejected.filter(malformed).select(*LINE_KEY, "line").write.parquet(f"{out}/quarantine/malformed")
    write_delimited(rows.filter(kept).select("clean.*"), f"{out}/clean", sep="|", single_file=single_file)
    curated = rows.filter(kept).select(*[c if c in ("salary_range", "posted_on") else f"clean.{c}" for c in CURATED_COLUMNS])
    write_curated(curated, f"{out}/curated", single_file=single_file)
    rejected.select(*LINE_KEY, "line", "rule").write.parquet(f"{out}/quarantine/rejected")
    audit.write.parquet(f"{out}/audit")
