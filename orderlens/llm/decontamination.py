"""Benchmark passages in a corpus, also with other numbers, names and units.

Texts are compared twice: by their words in lower case, and by templates, in
which a number with its separators, a run of capitalised words and a unit of
measure are one typed placeholder each. Every window of eight words or template
words is hashed, and equal hashes of item and document are joined. An item with
fewer is one window of its own length.

Matches that lie at one shift between item and document belong together, if each
slot is filled consistently: one value of the item always stands for one value
in the document, and the other way round. Values of other lengths and inserted
or missing words change the shift within a copy, so what neighbouring shifts
cover is added up. An item is found if enough of its words are covered.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
#: Share of an item's words that must be found.
COVERAGE = 0.6
#: Units of measure that follow a number.
UNITS = ("mm|cm|m|km|inch|inches|foot|feet|ft|yards?|miles?|mg|g|kg|grams?|pounds?|lbs?|oz|ounces?|tons?|ml|l|"
         "lit(?:er|re)s?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?")
SLOTS = ("<num>", "<name>", "<unit>")
#: Stands in a template for a capitalised word that follows another one.
GOES_ON = "_"


def plain_text(text: Column) -> Column:
    """Words of letters and digits with single blanks between them. Points and
    commas within numbers stay."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"(?:(?!(?<=\p{N})[.,]\p{N})[^\p{L}\p{N}])+", " "))


def template_text(plain: Column) -> Column:
    """As many words as ``plain``, in lower case, with placeholders."""
    named = F.regexp_replace(plain, r"(?<![^ ])\p{Lu}\p{L}*(?![^ ])", "<name>")
    joined = F.regexp_replace(named, "(?<=<name> )<name>", GOES_ON)
    counted = F.regexp_replace(joined, r"(?<![^ ])\p{N}[\p{N}.,]*(?![^ ])", "<num>")
    return F.lower(F.regexp_replace(counted, rf"(?<=<num> )(?:{UNITS})(?![^ ])", "<unit>"))


def split_texts(texts: DataFrame, key: str) -> DataFrame:
    """``key, words, template, starts``: words in lower case, template words, and
    the place of each template word among the words, with the end as last one."""
    plain = texts.select(key, F.explode(F.array(plain_text(F.col("text")))).alias("plain"))
    # Columns that come out of a generator are computed once, whatever later steps filter by.
    both = F.struct(F.split(F.lower("plain"), " ").alias("words"), F.split(template_text(F.col("plain")), " ").alias("marks"))
    split = plain.where("plain != ''").select(key, F.explode(F.array(both)).alias("both")).select(key, "both.*")
    begins = F.filter(F.sequence(F.lit(0), F.size("marks") - 1), lambda i: F.get("marks", i) != GOES_ON)
    rest = F.struct("words", F.array_remove("marks", GOES_ON).alias("template"),
                    F.concat(begins, F.array(F.size("words"))).alias("starts"))
    return split.select(key, F.explode(F.array(rest)).alias("rest")).select(key, "rest.*")


def windows(split: DataFrame, keys: list[str], lengths: list[tuple[str, int]]) -> DataFrame:
    """``keys, hash, templated, length, i`` of each window of ``lengths`` (pairs of
    a column and how many of its words), ``at`` and ``until`` among the words, and
    what the window's ``words``, ``template`` and ``starts`` are."""
    def hashed(column: str, length: int) -> Column:
        whole = F.col("i") + length <= F.size(column)
        return F.when(whole, F.xxhash64(F.lit(column), F.slice(column, F.col("i") + 1, F.lit(length))))

    rows = split.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("i"))
    rows = rows.select("*", F.posexplode(F.array(*(hashed(*pair) for pair in lengths))).alias("which", "hash"))
    length = F.get(F.array(*(F.lit(n) for _, n in lengths)), F.col("which"))
    templated = F.get(F.array(*(F.lit(c == "template") for c, _ in lengths)), F.col("which"))
    at = F.when(templated, F.get("starts", F.col("i"))).otherwise(F.col("i"))
    until = F.when(templated, F.get("starts", F.col("i") + length)).otherwise(F.col("i") + length)
    return rows.where("hash is not null").select(
        *keys, "hash", templated.alias("templated"), length.alias("length"), "i", at.alias("at"), until.alias("until"),
        F.when(templated, F.slice("words", at + 1, until - at)).alias("words"),
        F.when(templated, F.slice("template", F.col("i") + 1, length)).alias("template"),
        F.when(templated, F.slice("starts", F.col("i") + 1, length + 1)).alias("starts"))


def slot_value(k: Column) -> Column:
    """What stands in a window at its template word ``k``."""
    start = F.get("starts", k)
    return F.array_join(F.slice("words", start - F.col("at") + 1, F.get("starts", k + 1) - start), " ")


def item_windows(benchmark: DataFrame) -> tuple[DataFrame, list[tuple[str, int]]]:
    """The windows of all items with their slots, and which lengths there are.

    Templates of placeholders mostly are left out: such windows are met by their
    plain words only. Names at an item's ends may go on in the text around it, so
    their values are not compared."""
    split = split_texts(benchmark.where("item_id is not null").select("item_id", "text"), "item_id").select(
        "*", F.size("words").alias("item_words"), F.size("template").alias("item_template"))
    own = lambda size: F.least(F.col(size), F.lit(WINDOW))
    sizes = split.select(own("item_words").alias("w"), own("item_template").alias("t")).distinct().collect()
    lengths = sorted({("words", r["w"]) for r in sizes} | {("template", r["t"]) for r in sizes}) or [("words", WINDOW)]
    rows = windows(split, ["item_id", "item_words", "item_template"], lengths).where(
        F.col("length") == F.when(F.col("templated"), own("item_template")).otherwise(own("item_words")))
    places = F.filter(F.sequence(F.lit(0), F.col("length") - 1), lambda k: F.get("template", k).isin(*SLOTS))
    at_end = lambda k: (F.get("template", k) == "<name>") & (F.col("i") + k).isin(F.lit(0), F.col("item_template") - 1)
    slots = F.transform(F.filter(places, lambda k: ~at_end(k)), lambda k: F.struct(
        k.alias("k"), F.get("template", k).alias("kind"), slot_value(k).alias("value")))
    kept = rows.where(~F.col("templated") | (F.size(places) <= F.floor(F.col("length") / 2)))
    return kept.select("item_id", "item_words", "hash", F.col("templated").alias("by_template"), F.col("at").alias("item_at"),
                       F.sequence("at", F.col("until") - 1).alias("covers"),
                       F.when(F.col("templated"), slots).alias("item_slots")), lengths


def consistent(slots: Column) -> Column:
    """Whether each value of an item stands for one value, and the other way round."""
    one_side = lambda value: F.size(F.array_distinct(F.transform(slots, lambda s: F.struct(s["kind"], s[value]))))
    return (F.size(slots) == one_side("item_value")) & (F.size(slots) == one_side("value"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id, item_id,
    at`` (the word where the item begins), ``share`` of the item found and
    ``changed_slots`` (slots with another value than in the item).

    The share is taken of the words that were compared, at least half of the
    item: stretches of numbers and names mostly count only where they are equal.
    An item of one or two words is found wherever these stand. Null and empty
    texts match nothing. Repeated rows count once. Null keys are left out."""
    items, lengths = item_windows(benchmark)
    texts = split_texts(docs.where("doc_id is not null").select("doc_id", "text"), "doc_id")
    found = windows(texts, ["doc_id"], lengths).join(items, "hash")
    slots = F.transform("item_slots", lambda s: F.struct(s["kind"], s["value"].alias("item_value"), slot_value(s["k"]).alias("value")))
    words = lambda spans: F.array_distinct(F.flatten(spans))
    item = ["doc_id", "item_id", "item_words"]
    shifts = found.select(*item, (F.col("at") - F.col("item_at")).alias("shift"), "by_template", "covers", slots.alias("slots")).groupBy(
        *item, "shift").agg(
        words(F.collect_set("covers")).alias("covered"), words(F.collect_list("slots")).alias("slots"),
        F.size(words(F.collect_set(F.when(~F.col("by_template"), F.col("covers"))))).alias("equal"))
    # An item that stands there word for word needs no slots.
    whole = F.col("equal") == F.col("item_words")
    shifts = shifts.where(whole | consistent(F.col("slots"))).withColumn("slots", F.filter("slots", lambda s: ~whole))

    # Shifts at most this far apart share one of two neighbouring parts.
    part = F.floor(F.col("shift") / (F.floor(F.col("item_words") / 4) + 2))
    first = F.struct(F.array_min("covered").alias("word"), F.col("shift"))
    near = shifts.select(*item, F.explode(F.array(part, part + 1)).alias("part"), F.struct(
        F.size("covered").alias("size"), first.alias("first"), "covered", "slots").alias("match")).groupBy(*item, "part").agg(
        F.sort_array(F.collect_list("match"), asc=False).alias("matches"))

    def add(sum_: Column, match: Column) -> Column:
        slots = F.array_union(sum_["slots"], match["slots"])
        both = F.struct(sum_["size"].alias("size"), F.least(sum_["first"], match["first"]).alias("first"),
                        F.array_union(sum_["covered"], match["covered"]).alias("covered"), slots.alias("slots"))
        return F.when(consistent(slots), both).otherwise(sum_)

    summed = near.select(*item, F.aggregate("matches", F.get("matches", F.lit(0)), add).alias("match")).select(*item, "match.*")
    compared = items.where("by_template").groupBy("item_id", "item_words").agg(words(F.collect_set("covers")).alias("compared"))
    either = F.size(F.array_union("covered", F.coalesce("compared", F.array().cast("array<int>"))))
    share = F.size("covered") / F.greatest(either, F.ceil(F.col("item_words") / 2))
    changed = F.size(F.filter("slots", lambda s: s["item_value"] != s["value"]))
    return (
        summed.join(compared, ["item_id", "item_words"], "left").select("doc_id", "item_id", F.struct(
            share.alias("share"), (-changed).alias("same"), (-F.col("first.shift")).alias("early")).alias("match"))
        .groupBy("doc_id", "item_id").agg(F.max("match").alias("match")).where(F.col("match.share") >= coverage)
        .select("doc_id", "item_id", (-F.col("match.early")).alias("at"), "match.share",
                (-F.col("match.same")).alias("changed_slots"))
    )


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no benchmark item."""
    found = find_contamination(docs.select(F.xxhash64("text").alias("doc_id"), "text"), benchmark)
    return docs.join(found.select("doc_id").distinct().withColumnRenamed("doc_id", "_text_key"),
                     F.xxhash64(docs["text"]) == F.col("_text_key"), "left_anti")
