"""Benchmark decontamination by template canonicalisation.

A question that was changed only in its numbers, names or units is as much a leak
as a copy. Texts become templates, in which typed placeholders stand for these;
templates are compared by the hashes of their windows of eight words, or of all
words of a shorter question. Where the
windows agree, the values behind the placeholders must be the question's own or
correspond to them, in this sense: within one occurrence, one value of the question
always stands for one value of the document. This tells a re-parameterised question
from a passage that merely has the same form.

All of it are DataFrame functions. A benchmark's windows are broadcast only if
they are small by count and width; otherwise Spark joins by shuffling.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 8
#: Share of an item's windows that a document must have.
SHARE = 0.5
#: Words that an item needs for documents to be dropped because of it.
SHORTEST = 4
#: Benchmark windows that are broadcast at most; each takes some 150 bytes.
BROADCAST_ROWS = 500_000

UNITS = "mm|cm|m|km|mg|g|kg|t|ml|l|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inches|pounds?|dollars?|euros?|cents?|percent|%|°c|°f"
#: Words that often open a sentence and are no names; a small benchmark may not show them in lower case.
OPENERS = ("a an the this that these those what which who whom whose when where why how if in on at for from to of and but or as by with it he she we they you i "
           "is are was were do does did can could will would should there after before each every all some one two three then let find "
           "der die das ein eine wer wie was wo wann warum welche er sie es wir in im "
           "le la les un une des qui que quel quelle où quand comment pourquoi il elle "
           "el los las una qué quién cuál cómo cuándo dónde").split()
#: A placeholder's word keeps its value behind the mark of its type. OPENER marks capitalised words that may be names or just open a sentence.
NUMBER, NAME, UNIT, OPENER = "\u0001n", "\u0001a", "\u0001u", "\u0001o"


def marked(word: Column) -> Column:
    return word.startswith("\u0001")


def typed_words(text: Column) -> Column:
    """A text's words in lower case without punctuation; numbers, names (capitalised words within a sentence),
    units after numbers and other capitalised words are marked as such. A number keeps its inner punctuation."""
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;] )(\p{Lu}\p{Ll}+)", NAME + "$1")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{M}\p{N}])(\p{Lu}\p{Ll}+)", OPENER + "$1")
    text = F.lower(text)
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}\u0001])(\p{N}+(?:[.,:/]\p{N}+)*)(?: ?(" + UNITS + r")(?![\p{L}\p{N}]))?", NUMBER + "$1 " + UNIT + "$2 ")
    text = F.regexp_replace(text, UNIT + " ", " ")  # a number without a unit
    return F.filter(F.split(text, r"(?:[^\p{L}\p{M}\p{N}\u0001%°.,:/]|[.,:/](?:(?<!\p{N}.)|(?!\p{N})))+"), lambda w: w != "")


def resolved(words: Column, is_name: Callable[[Column], Column]) -> Column:
    """Typed words whose openers are names if ``is_name`` says so, otherwise words."""
    value = lambda w: F.substring(w, 3, 1 << 30)
    return F.transform(words, lambda w: F.when(w.startswith(OPENER), F.when(is_name(value(w)), F.concat(F.lit(NAME), value(w))).otherwise(value(w))).otherwise(w))


def ordinary_openers(texts: DataFrame) -> list[str]:
    """The words that open a sentence in ``texts`` and also occur in lower case, so they are no names, and ``OPENERS``."""
    words = texts.select(F.explode(typed_words(F.col("text"))).alias("w"))
    opener = F.col("w").startswith(OPENER)
    words = words.where(opener | ~marked(F.col("w"))).groupBy(F.when(opener, F.substring("w", 3, 1 << 30)).otherwise(F.col("w")).alias("word"))
    found = words.agg(F.max(opener).alias("opens"), F.min(opener).alias("only_opens")).where("opens and not only_opens").collect()
    return sorted({r["word"] for r in found}.union(OPENERS))


def windows(texts: DataFrame, key: str, is_name: Callable[[Column], Column], lengths: list[int] | None = None) -> DataFrame:
    """(key, at, window, slots) for each window of each text's template, in each of the given lengths.
    Without these, windows have eight words, and a shorter text is one window.

    ``at`` counts on from a number that the text has from its hash, so rows of equal key keep apart. ``slots``
    has a number for the value behind each placeholder and 0 for each word."""
    words = texts.select(key, F.shiftright(F.xxhash64("text"), 2).alias("from"), resolved(typed_words(F.col("text")), is_name).alias("words"))
    words = words.select(key, "from", F.transform("words", lambda w: F.xxhash64(F.when(marked(w), F.substring(w, 1, 2)).otherwise(w))).alias("forms"),
                         F.transform("words", lambda w: F.when(marked(w), F.xxhash64(w)).otherwise(F.lit(0))).alias("values"))
    starts = lambda n: F.when(F.size("forms") >= n, F.sequence(F.lit(1), F.size("forms") - n + 1))
    cut = lambda n: F.transform(starts(n), lambda i: F.struct((F.col("from") + i).alias("at"), F.xxhash64(F.slice("forms", i, n)).alias("window"), F.slice("values", i, n).alias("slots")))
    own = F.greatest(F.least(F.size("forms"), F.lit(WINDOW)), F.lit(1))
    return words.select(key, F.inline(F.flatten(F.array_compact(F.array(*[cut(F.lit(n)) for n in lengths or [own]])))))


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = SHARE, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of documents and benchmark items of whose template windows the document has at least ``share``.

    Returns doc_id, item_id, share, and same_values: whether all that was found has the item's own values.
    A window with the item's own values always counts. Others count if the values correspond one to one in
    their alignment, that is, in all windows that lie in the document as they do in the item; where an alignment
    has placeholders only, other values are just other numbers. Null and empty texts have no windows; rows with
    equal ids count as one document or item.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text).alias("text"))
    ordinary = ordinary_openers(items)
    is_name = lambda w: ~w.isin(ordinary)
    # a document may have an item's openers in lower case, or capitalised after a heading without a full stop
    ways = [(is_name, False), (lambda w: F.lit(False), False), (lambda w: F.lit(True), True)]
    items = reduce(DataFrame.unionByName, [windows(items, "item_id", names).withColumn("only_own", F.lit(only_own)) for names, only_own in ways])
    items = items.groupBy("item_id", F.col("at").alias("item_at"), "window", F.col("slots").alias("item_slots")).agg(F.min("only_own").alias("only_own"))
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("n"))
    lengths = {r["length"]: r["count"] for r in items.groupBy(F.size("item_slots").alias("length")).count().collect()}
    small = sum(lengths.values()) <= BROADCAST_ROWS
    hint = F.broadcast if small else lambda df: df
    found = windows(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "doc_id", is_name, sorted(lengths))
    found = found.join(hint(items), "window").where("not only_own or item_slots = slots")
    pairs = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"))
    found = found.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("alignment")).agg(
        F.collect_set(F.struct("item_at", (F.col("item_slots") == F.col("slots")).alias("own"))).alias("windows"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("values"))
    one_to_one = F.size(F.array_distinct(F.transform("values", lambda v: v["item"]))) == F.size("values")
    alike = one_to_one & F.exists("values", lambda v: v["item"] == 0)
    found = found.select("doc_id", "item_id", alike.alias("alike"), F.inline("windows")).where("alike or own")
    found = found.groupBy("doc_id", "item_id", "item_at").agg(F.max("own").alias("own")).groupBy("doc_id", "item_id").agg(F.count("*").alias("has"), F.every("own").alias("same_values"))
    found = found.join(hint(sizes), "item_id").where(F.col("has") >= F.col("n") * share)
    return found.select("doc_id", "item_id", (F.col("has") / F.col("n")).alias("share"), "same_values")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_text: str = "text", shortest: int = SHORTEST, **options) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item of at least ``shortest`` words.

    Shorter items, such as a lone number, occur anywhere and tell nothing; :func:`contaminated` finds them, too."""
    telling = benchmark.where(F.size(typed_words(F.col(item_text))) >= shortest)
    leaks = contaminated(docs, telling, id_col=id_col, item_text=item_text, **options).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(leaks, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """The leaks of ``benchmark`` items into ``documents``."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
