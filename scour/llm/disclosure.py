"""Finding personal data, and the words that give it away.

Patterns find e-mail and IP addresses, card and phone numbers. Removing them may not be enough: a
name that comes with one address and hardly anywhere else still tells whose it was. For each word
of a document with personal data, counts of documents over the whole corpus estimate how likely it is that the
word comes with that very value, and how many bits it tells. Most values are too rare for that; they are
counted together by kind, which finds words that tell of an address or number of that kind. Words over the
thresholds are marked wherever they stand in documents with the value; ``sanitise`` replaces them with a general
term, or removes those that all but name the value.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.llm.tables import read_table, stored, whole_text

# Kinds in order of rank, a text that must occur, and the pattern. Matches are the leftmost ones. Each pattern
# begins only where a run of its characters does (or the last match ended) and never gives characters back, so that
# long runs take linear time and no stack.
KINDS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LETTERS = r"\p{L}{2,}"
TERM = rf"(?<![^\s(\"',;:]){LETTERS}(?![^\s)\"',;:.!?])"
PAIR = r"\p{IsHan}{2}"  # Chinese and Japanese don't part words by blanks, so each two characters in a row count as one
CONTEXTS = 3  # documents, not copies of each other, in which a word must come with a value
SHINGLE, SIGNS = 5, 8  # copies share one of their SIGNS smallest hashes of SHINGLE words in a row
LIKELY, CERTAIN = 0.5, 0.9  # probability of the value given the word: to be marked, to be removed
BITS = 6.0  # information about the value that a marked word gives at least, and evidence that it is not chance


def located(text: Column, pattern: Column) -> Column:
    """All matches of ``pattern``: ``start`` and ``value``."""
    none = F.array().cast("array<struct<start: int, value: string>>")

    def place(split: Column) -> Column:
        """Walk through the matches and the gaps before them, adding up lengths."""
        parts = F.transform(split["values"], lambda v, i: F.struct(
            F.length(F.get(split["gaps"], i)).alias("gap"), F.length(v).alias("length"), v.alias("value")))
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), lambda done, p: F.struct(
            (done["at"] + p["gap"] + p["length"]).alias("at"),
            F.concat(done["found"], F.array(F.struct((done["at"] + p["gap"]).alias("start"), p["value"].alias("value")))).alias("found")),
            lambda done: done["found"])

    # As the only item of an array, the split text is computed once for all matches.
    once = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"))
    return F.get(F.transform(F.array(once), place), 0)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits' sum, every second one from the right doubled and reduced, is a multiple of 10."""
    numbers = F.transform(F.split(F.reverse(digits(value)), ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.try_cast("int") + 1)).otherwise(d.try_cast("int")))
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + F.coalesce(n, F.lit(0))) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"\A{part}(\.{part}){{3}}\z")
    if kind == "card":
        return passes_luhn(value)
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def personal_data(text: Column) -> Column:
    """The spans of all kinds by start and rank: ``start``, ``rank``, ``kind``, ``end``, ``value``."""
    none = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int, value: string>>")

    def of_kind(rank: int, kind: str) -> Column:
        sign, pattern = KINDS[kind]
        valid = F.filter(located(text, F.lit(pattern)), lambda m: is_valid(kind, m["value"]))
        spans = F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            (m["start"] + F.length(m["value"])).alias("end"), m["value"].alias("value")))
        return F.when(text.contains(sign) & text.rlike(pattern), spans).otherwise(none)

    return F.array_sort(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(KINDS)]))


def written_words(text: Column) -> Column:
    """The different words of the text as they are written, without those inside e-mail addresses."""
    sign, address = KINDS["email"]
    # Addresses are matched too, so that no word is found inside them.
    both = F.filter(F.regexp_extract_all(text, F.lit(f"{address}|{TERM}"), F.lit(0)), lambda w: ~w.contains(sign))
    words = F.when(text.contains(sign), both).otherwise(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))
    pairs = F.when(text.rlike(PAIR), F.regexp_extract_all(text, F.lit(f"(?=({PAIR}))"), F.lit(1))).otherwise(F.array())
    return F.array_distinct(F.concat(words, pairs))


def terms(text: Column) -> Column:
    """The different words of the text in lower case."""
    return F.array_distinct(F.transform(written_words(text), F.lower))


def signs(text: Column) -> Column:
    """The smallest hashes of the text's runs of words; copies with few changes have some in common."""
    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))
    hashes = F.get(F.transform(F.array(F.split(text, r"\s+")), runs), 0)
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SIGNS)


def first_copies(found: DataFrame) -> DataFrame:
    """The ``row`` of each document that shares none of its ``signs`` with an earlier one."""
    first = found.select(F.struct("row", F.size("signs").alias("of")).alias("holder"), F.explode("signs").alias("sign"))
    return (first.groupBy("sign").agg(F.min("holder").alias("holder")).groupBy("holder").agg(F.count("*").alias("n"))
            .where("n = holder.of").select("holder.row", F.lit(True).alias("first")))


def subjects(found: DataFrame, first: DataFrame) -> DataFrame:
    """``row``, ``kind`` and ``value`` of what words are held against: values in enough documents, else all others of a kind (an empty value)."""
    held = found.select("row", F.inline(F.array_distinct(F.transform("base", lambda s: F.struct(s["kind"], s["value"])))))
    often = held.join(first, "row").groupBy("kind", "value").agg(F.count("*").alias("n")).where(F.col("n") >= CONTEXTS)
    return held.join(often, ["kind", "value"], "left").select(
        "row", "kind", F.when(F.col("n").isNotNull(), F.col("value")).otherwise("").alias("value")).distinct()


def telling_words(found: DataFrame, about: DataFrame, first: DataFrame, words: DataFrame, documents: int) -> DataFrame:
    """``kind``, ``value``, ``term`` and ``certain`` of the pairs over the thresholds.

    ``found`` has the ``terms`` of each row, ``about`` the :func:`subjects`, ``words`` the ``documents`` of each term
    in the corpus. Copies of a document count once as evidence, so they prove nothing.
    """
    by_row = about.groupBy("row").agg(F.collect_list(F.struct("kind", "value")).alias("about"))
    held = (found.select("row", "terms").join(by_row, "row").join(first, "row", "left")
            .select(F.inline("about"), "terms", F.coalesce("first", F.lit(False)).alias("first")))
    together = (held.select("kind", "value", "first", F.explode("terms").alias("term")).groupBy("kind", "value", "term")
                .agg(F.count("*").alias("n"), F.count_if("first").alias("contexts")).where(F.col("contexts") >= CONTEXTS))
    holders = held.groupBy("kind", "value").agg(F.count("*").alias("holders"), F.sum(F.size("terms")).alias("held"))
    every, distinct = words.agg(F.sum("documents"), F.count("*")).first()
    likely, chance = F.col("n") / F.col("documents"), F.col("held") / F.lit(every)
    # How far the share of documents is from what chance gives, in bits for each document; all words had a try.
    apart = likely * F.log2(likely / chance) + F.when(likely < 1, (1 - likely) * F.log2((1 - likely) / (1 - chance))).otherwise(0)
    evidence = F.col("contexts") / likely * apart - F.log2(F.lit(max(distinct, 1)))
    pooled = F.col("value") == ""
    return (together.join(words, "term").join(holders, ["kind", "value"])
            .where((likely >= LIKELY) & (likely > chance) & (evidence >= BITS))
            .where(pooled | (F.log2(likely * documents / F.col("holders")) >= BITS))
            .select("kind", "value", "term", (~pooled & (likely >= CERTAIN)).alias("certain")))


def places(text: Column, told: Column) -> Column:
    """The spans of all words of the text that are a ``term`` of the array ``told``."""
    sign, address = KINDS["email"]
    start, _, end = TERM.partition(LETTERS)
    listed = F.filter(written_words(text), lambda w: F.exists(told, lambda t: t["term"] == F.lower(w)))
    pairs = F.concat(F.lit("(?!)"), F.array_join(F.transform(F.filter(listed, lambda w: w.rlike(f"^{PAIR}$")), lambda w: F.concat(F.lit("|"), w)), ""))
    pattern = F.concat(F.lit(f"{address}|{start}(?:"), F.array_join(listed, "|"), F.lit(f"){end}|"), pairs)
    return F.transform(F.filter(located(text, pattern), lambda w: ~w["value"].contains(sign)), lambda w: F.struct(
        w["start"].alias("start"), F.lit(len(KINDS)).alias("rank"),
        F.when(F.exists(told, lambda t: t["certain"] & (t["term"] == F.lower(w["value"]))), "name").otherwise("term").alias("kind"),
        (w["start"] + F.length(w["value"])).alias("end")))


def disclosing_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, and the ``base`` spans and added ``terms`` of each row of ``docs``.

    Spans have ``start``, ``rank``, ``kind`` and ``end`` in code points, the end exclusive. A null text is empty and has none;
    rows are told apart even if they repeat a ``doc_id``.
    """
    text = whole_text(docs)
    found = docs.select(F.monotonically_increasing_id().alias("row"), docs["doc_id"].alias("doc_id"), text.alias("text"), personal_data(text).alias("base"))
    holds = F.size("base") > 0
    found = stored(found.select("row", "doc_id", "base", F.when(holds, F.col("text")).alias("text"), F.when(holds, terms(F.col("text"))).alias("terms"),
                                F.when(holds, signs(F.col("text"))).alias("signs")), "personal-data")
    words = stored(docs.select(F.explode(terms(text)).alias("term")).groupBy("term").agg(F.count("*").alias("documents")), "word-documents")
    personal = found.where("text is not null")
    first = stored(first_copies(personal), "first-copies")
    about = stored(subjects(personal, first), "subjects")
    telling = stored(telling_words(personal, about, first, words, found.count()), "telling-words")
    told = (personal.select("row", F.explode("terms").alias("term")).join(telling, "term").join(about, ["row", "kind", "value"])
            .groupBy("row").agg(F.collect_set(F.struct("term", "certain")).alias("told")))
    base = F.transform("base", lambda s: F.struct(s["start"], s["rank"], s["kind"], s["end"]))
    return found.join(told, "row", "left").select(
        "doc_id", "row", base.alias("base"), F.when(F.col("told").isNotNull(), places(F.col("text"), F.col("told"))).otherwise(F.array()).alias("terms"))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, and spans of kind ``name`` removed.

    Of spans that overlap, the first counts.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(F.array_sort(spans), start, lambda done, s: F.when(s["start"] >= done["at"], F.struct(
        s["end"].alias("at"), F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                                       F.when(s["kind"] == "name", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))).alias("text")))
        .otherwise(done), lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, by kind and place, with the words that give it away."""
    found = disclosing_spans(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("base", "terms")).alias("spans"))
