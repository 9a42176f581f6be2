"""Skill tag frequencies.

Tags come from comma-separated lists: 【 and 】 are deleted, the list is split on the
ASCII comma only (a full-width '，' does not split), each piece is stripped of
U+0000-U+0020 and lower-cased, and empty pieces are dropped. Repeats within one
list count. Sources are the skill-list lines, and the skills of cleaned postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.functions.tags import split_tags
from scour.functions.text import SKILL_BRACKETS, delete_chars
from scour.operators.reports import sort_by_keys, value_counts
from scour.plans import postings
from scour.session import new_work_path
from scour.sources.lines import once_per_line, read_table

TABLE = "skill_list_lines"
BIG_DATA_KEYWORD = "大数据"  # "big data", matched as an exact substring of the title
TOP_K = 20


def list_tags(text) -> F.Column:
    """Tags of a skill list, brackets deleted first."""
    return split_tags(delete_chars(text, SKILL_BRACKETS))


def count_tags(tag_lists: DataFrame, column: str = "tags", *keys: str) -> DataFrame:
    """Occurrences of each tag (per ``keys``) over a column of tag arrays."""
    exploded = tag_lists.select(*keys, F.explode(column).alias("tag"))
    return value_counts(exploded, "tag", "tag_count", keys)


def skill_list_tags(lines: DataFrame) -> DataFrame:
    """One row per distinct skill-list line, with its ``tags``."""
    return once_per_line(lines, "line").select(list_tags(F.col("line")).alias("tags"))


def skill_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each skill tag across all skill-list lines, by tag."""
    lines = read_table(spark, root, TABLE)
    return sort_by_keys(count_tags(skill_list_tags(lines)), ["tag"])


def _posting_tags(spark: SparkSession, root: str, keyword: str | None) -> DataFrame:
    rows = postings.curated_postings(read_table(spark, root, postings.TABLE), "title", "skills")
    if keyword is not None:
        rows = rows.filter(F.col("title").contains(keyword))
    return rows.select(split_tags(F.col("skills")).alias("tags"))


def big_data_skill_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Skill tags of cleaned postings whose title contains 大数据, by tag."""
    return sort_by_keys(count_tags(_posting_tags(spark, root, BIG_DATA_KEYWORD)), ["tag"])


def posting_skill_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Skill tags over all cleaned postings."""
    return count_tags(_posting_tags(spark, root, None))


def skill_frequency_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Skill tag occurrences per city over curated postings."""
    rows = postings.curated_postings(read_table(spark, root, postings.TABLE), "city", "skills")
    return count_tags(rows.select("city", split_tags(F.col("skills")).alias("tags")), "tags", "city")


def write_tag_counts(counts: DataFrame, path: str) -> None:
    """'tag|count' lines ordered by tag."""
    from scour.sources.delimited import write_delimited

    write_delimited(counts.select("tag", "tag_count"), path, sep="|", order_by=["tag"])


def top_tags(tags: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent tags with their counts, ties in order of the tag.

    Every task counts its own tags first and keeps only its ``k`` best of the totals,
    so this is exact for any number of distinct tags.
    """
    counts = tags.groupBy("tag").agg(F.count("*").alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), "tag").limit(k)


def skill_top_k_approx(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent skill tags and their counts."""
    return top_tags(skill_list_tags(read_table(spark, root, TABLE)).select(F.explode("tags").alias("tag")))


def write_outputs(spark: SparkSession, root: str, out: str) -> None:
    """Skill jobs end to end, into a new folder ``out``: 'tag|count' lines ordered by
    tag for the skill lists, for big-data postings and for all cleaned postings."""
    write_tag_counts(skill_frequency(spark, root), f"{out}/skill_lists")
    write_tag_counts(big_data_skill_frequency(spark, root), f"{out}/big_data_postings")
    write_tag_counts(posting_skill_frequency(spark, root), f"{out}/postings")


def _grams(text: F.Column) -> F.Column:
    """The distinct pairs of neighbouring characters of ``text``, and its single characters."""
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    both = F.transform(F.array(letters), lambda c: F.array_distinct(F.concat(
        c, F.zip_with(c, F.slice(c, F.lit(2), F.size(c)), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))))))
    return F.get(both, 0)


def named_tags(texts: DataFrame, tags: DataFrame) -> DataFrame:
    """``id`` and ``tag`` for each of ``tags`` that a text of ``texts`` (id, text) names.

    A tag that begins or ends with an ASCII letter or digit must not be part of a longer word there.

    Each tag is looked up by the rarest pair of characters that it holds. So only texts with that pair are searched for
    it, and no text is held against all tags.
    """
    grams = texts.select("id", F.explode(_grams(F.col("text"))).alias("gram"))
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("texts"))
    pairs = F.filter(_grams(F.col("tag")), lambda g: (F.length(g) == 2) | (F.length("tag") == 1))
    keys = (tags.select("tag", F.explode(pairs).alias("gram")).join(common, "gram", "left")
            .groupBy("tag").agg(F.min_by("gram", F.struct(F.coalesce("texts", F.lit(0)), "gram")).alias("gram")))
    word = "[A-Za-z0-9]"
    tag = F.col("tag")
    pattern = F.concat(F.when(tag.rlike(f"^{word}"), f"(?<!{word})").otherwise(""), F.regexp_replace(tag, r"([^\p{L}\p{N}\s])", r"\\$1"),
                       F.when(tag.rlike(f"{word}\\z"), f"(?!{word})").otherwise(""))
    found = grams.join(keys, "gram").select("id", "tag").join(texts, "id")
    return found.filter(F.contains("text", "tag")).filter(F.regexp_like("text", pattern)).select("id", "tag")


def skills_named_untagged(spark: SparkSession, root: str, curated: DataFrame | None = None) -> DataFrame:
    """Per skill tag: the postings tagged with it, those that name it in title or requirements, and those that name it without the tag.

    Postings of equal texts and tags are searched once. ``curated`` holds postings curated before, else those of the dump in ``root`` are taken.
    """
    if curated is None:
        curated = postings.curated_postings(read_table(spark, root, postings.TABLE), "title", "requirements", "skills")
    # No tag holds a line break, so none reaches from the title into the requirements.
    text = F.lower(F.concat_ws("\n", "title", "requirements"))
    sets = (curated.groupBy(text.alias("text"), F.array_sort(F.array_distinct(split_tags("skills"))).alias("tags"))
            .agg(F.count(F.lit(1)).alias("n")).withColumn("id", F.monotonically_increasing_id()))
    path = new_work_path(spark, "posting-texts")
    sets.write.parquet(path)
    sets = spark.read.schema(sets.schema).parquet(path)
    tagged = sets.select("n", F.explode("tags").alias("tag")).groupBy("tag").agg(F.sum("n").alias("tagged"))
    named = (named_tags(sets.select("id", "text"), tagged.select("tag")).join(sets.select("id", "tags", "n"), "id").groupBy("tag")
             .agg(F.sum("n").alias("named"), F.sum(F.when(~F.array_contains("tags", F.col("tag")), F.col("n"))).alias("untagged")))
    return tagged.join(named, "tag", "left").select(
        "tag", "tagged", F.coalesce("named", F.lit(0)).alias("named"), F.coalesce("untagged", F.lit(0)).alias("untagged"))
