"""The JSON keys that posting feeds carry, whether a job reads them or not.

Jobs read feeds by schema, so a key that no schema names vanishes without a trace. Here records are read as
VARIANT, which keeps every key with its type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.functions.json import text_struct, with_json_object
from scour.operators.compute import with_computed
from scour.plans import postings, results
from scour.sources.lines import once_per_line, read_table, record_lines


def json_type(value: Column) -> Column:
    """string, number, boolean, object, array or null, for a VARIANT."""
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    named = F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
    for name, text in (("STRING", "string"), ("BOOLEAN", "boolean"), ("VOID", "null")):
        named = named.when(kind == name, text)
    return named.otherwise("number")


def _keys(value: Column, text: Column, parent: str | None) -> Column:
    """``parent``, ``field`` and ``json_type`` of each key of an object. VARIANT holds no object that repeats a key; its types are unknown."""
    fields = F.transform(F.map_entries(value.try_cast("map<string,variant>")), lambda e: F.struct(
        F.lit(parent).cast("string").alias("parent"), e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
    repeated = F.transform(F.array_distinct(F.json_object_keys(text)), lambda key: F.struct(
        F.lit(parent).cast("string").alias("parent"), key.alias("field"), F.lit(None).cast("string").alias("json_type")))
    return F.coalesce(fields, F.when(value.isNull(), repeated), F.array())


def keys_of_records(lines: DataFrame, child: str, as_text: bool = False) -> DataFrame:
    """Each record line that is a JSON object once, with the ``keys`` of the record and of its object ``child``.

    With ``as_text``, the child may also be a JSON string that holds an object.
    """
    rows = with_json_object(record_lines(lines), F.col("record"), text_struct([]), "_object").filter("_object")
    rows = with_computed(rows, "_record", F.try_parse_json("record"))
    rows = with_computed(rows, "_child", F.try_variant_get("_record", f"$.{child}", "variant"))
    inner, inner_text = F.col("_child"), F.try_variant_get("_record", f"$.{child}", "string")
    if as_text:
        rows = with_computed(rows, "_text", F.when(F.schema_of_variant("_child") == "STRING", inner_text))
        rows = with_json_object(rows, F.col("_text"), text_struct([]), "_held", only_if=F.col("_text").isNotNull())
        inner_text = F.when(F.col("_held"), F.col("_text"))
        rows = with_computed(rows, "_inner", F.when(F.col("_held"), F.try_parse_json("_text")).otherwise(F.col("_child")))
        inner = F.col("_inner")
    else:
        inner_text = F.lit(None).cast("string")
    keys = F.concat(_keys(F.col("_record"), F.col("record"), None), _keys(inner, inner_text, child))
    return once_per_line(rows, "loaded_at", keys.alias("keys"), keep_key=True)


def posting_json_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON key of both posting feeds by place and type of value: its records, whether a job reads it, and the first file with it.

    ``parent`` is NULL for keys of the record itself. Files count in the order of loading.
    """
    dump = keys_of_records(read_table(spark, root, postings.TABLE), "detail", as_text=True).withColumn("feed", F.lit("B"))
    feed = keys_of_records(read_table(spark, root, results.TABLE), "result").withColumn("feed", F.lit("A"))
    read = {("B", None): ["name", "detail"], ("B", "detail"): postings.DETAIL_KEYS,
            ("A", None): ["result"], ("A", "result"): [key for key, _ in results.RESULT_FIELDS]}
    known = F.lit(False)
    for (name, parent), keys in read.items():
        known = known | (F.col("feed") == name) & F.col("parent").eqNullSafe(F.lit(parent)) & F.col("field").isin(keys)
    place = F.struct("loaded_at", "file_name")
    return (dump.unionByName(feed).select("feed", "file_name", "loaded_at", F.inline("keys"))
            .groupBy("feed", "parent", "field", "json_type")
            .agg(F.count(F.lit(1)).alias("records"), F.min_by("file_name", place).alias("first_file"))
            .select("feed", "parent", "field", "json_type", "records", known.alias("known"), "first_file"))
