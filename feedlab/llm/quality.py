"""Document quality by divergence from language references, in SQL functions only.

Fixed rules come first: a document needs 50 words, and at most half of its words
may lie in three-word windows that occur twice or more in it.

The verdict then compares two histograms of a document with references, by
Jensen-Shannon distance (0 for equal, 1 for disjoint):

* shares of character classes: capitals, digits, punctuation, symbols, space, rest;
* shares of the common words of a language among all words.

References are the mean histograms per language over all documents that pass
the fixed rules; a document's language is the one whose common words it uses
most. One that uses none is compared with the mean of all languages.

A document is rejected when its characters are far from the reference, or when
both its characters are unusual and its words are far from it. Good text in a language
without a word list has strange words but the usual characters, so it stays. The word
histogram of a short text is mostly noise and counts only from ``WORD_GUARD`` words on.

A text is read once: its counts go to a small table in the shared folder, and
references and verdicts come from there. Null texts have no words and are
rejected, equal rows get equal verdicts, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.session import fresh_subdir
from feedlab.sources.tables import load

MIN_WORDS = 50
MOST_REPEATED = 50  # percent of words
CHAR_LIMIT = 0.30
CHAR_DOUBT = 0.15  # from here on the words decide
WORD_LIMIT = 0.23
WORD_GUARD = 100

# Ten very common words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
}
SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _count(text: Column, others: str) -> Column:
    """Characters of ``text`` that ``others``, a pattern of all that does not count, leaves over."""
    return F.length(F.regexp_replace(text, others, ""))


def _from(items: Column, first: int) -> Column:
    return F.slice(items, first, F.size(items))


def windows_of(words: Column) -> Column:
    """A 64-bit hash of each three-word window, in order."""
    threes = F.arrays_zip(words.alias("a"), _from(words, 2).alias("b"), _from(words, 3).alias("c"))
    return F.transform(F.slice(threes, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                       lambda w: F.xxhash64(w["a"], w["b"], w["c"]))


def text_counts(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` as a struct ``_row``, with the counts that rules and histograms need.

    Each step drops the arrays it has used, so that rows stay small between steps.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    common = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    lines = F.filter(F.split(source, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_row"), words_of(F.col(text)).alias("_words"),
        F.length(F.regexp_replace(source, SPACE, "")).cast("bigint").alias("word_chars"),
        _count(source, r"[^#*$%&|<>]++").cast("bigint").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        F.length(source).alias("_chars"), _count(source, r"[^\p{Lu}]++").alias("_capitals"),
        _count(source, r"[^0-9]++").alias("_digits"), _count(source, r"[^!-/:-@\[-`{-~]++").alias("_punctuation"))
    kept = ["_row", "word_chars", "n_symbols", "n_dup_lines", "_chars", "_capitals", "_digits", "_punctuation"]
    windows = read.select(*kept, F.size("_words").cast("bigint").alias("n_words"), windows_of(F.col("_words")).alias("_keys"),
                          F.filter("_words", lambda w: w.isin(common)).alias("_common"))
    # Sorted with their positions, equal windows are neighbours; the positions found
    # so, in order, cover up to three words each.
    hits = [(F.size("_common") - F.size(F.array_remove("_common", w))).alias(w) for w in common]
    kept += ["n_words"]
    ordered = windows.select(*kept, F.struct(*hits).alias("_hits"), F.sort_array(F.transform(
        "_keys", lambda k, i: F.struct(k.alias("k"), i.alias("i")))).alias("_sorted"))
    kept += ["_hits"]
    pairs = F.filter(F.arrays_zip(F.col("_sorted").alias("a"), _from(F.col("_sorted"), 2).alias("b")),
                     lambda z: z["a"]["k"] == z["b"]["k"])
    paired = ordered.select(*kept, pairs.alias("_pairs"))
    placed = paired.select(*kept, F.sort_array(F.array_distinct(F.concat(
        F.col("_pairs.a")["i"], F.col("_pairs.b")["i"]))).alias("_places"))
    covered = F.aggregate("_places", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, p: F.struct(
        (s["n"] + F.least(F.lit(3), p - s["last"])).alias("n"), p.alias("last")), lambda s: s["n"])
    return placed.select(*kept, F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def _histograms(counts: DataFrame) -> DataFrame:
    """Language, character shares and common-word shares of each counted document."""
    used = {lang: [F.col("_hits")[w] for w in words] for lang, words in COMMON_WORDS.items()}
    totals = {lang: sum(hits[1:], hits[0]) for lang, hits in used.items()}
    most = F.greatest(*totals.values())
    lang, shares = F.lit(None), F.array(*[F.lit(0)] * len(COMMON_WORDS["en"]), F.col("n_words"))
    for name in COMMON_WORDS:
        words = F.array(*used[name], F.col("n_words") - totals[name])
        first = (totals[name] == most) & (most > 0)
        lang = F.when(first, F.lit(name)).otherwise(lang)
        shares = F.when(first, words).otherwise(shares)
    other_signs = F.greatest(F.col("_punctuation") - F.col("n_symbols"), F.lit(0))
    space = F.col("_chars") - F.col("word_chars")
    known = [F.col("_capitals"), F.col("_digits"), other_signs, F.col("n_symbols"), space]
    chars = F.array(*known, F.greatest(F.col("_chars") - sum(known[1:], known[0]), F.lit(0)))
    def shared(counted, total):
        return F.transform(counted, lambda n: n / F.greatest(total, F.lit(1)))
    return counts.withColumns({"lang_used": lang, "_chars_shares": shared(chars, F.col("_chars")),
                               "_word_shares": shared(shares, F.col("n_words"))})


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two histograms of equal length."""
    def part(x, mean):
        return F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def assess(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Counts, distances and verdict (``base_failed``, ``kept``) of each document; ``_row`` holds ``keep``."""
    spark = docs.sparkSession
    path = fresh_subdir(spark, "quality")
    text_counts(docs, keep, text).write.parquet(path)
    shares = _histograms(spark.read.parquet(path)).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    widest = max(map(len, COMMON_WORDS.values())) + 1
    means = shares.filter(~F.col("base_failed") & F.col("lang_used").isNotNull()).rollup("lang_used").agg(
        F.array(*[F.avg(F.col("_chars_shares")[i]) for i in range(6)]).alias("_chars_mean"),
        F.array(*[F.avg(F.col("_word_shares")[i]) for i in range(widest)]).alias("_word_mean"))
    # One row for each language above, and the mean of all under null.
    means = means.withColumnRenamed("lang_used", "_lang")
    judged = shares.join(F.broadcast(means), F.col("lang_used").eqNullSafe(F.col("_lang")), "left").withColumns({
        "char_distance": js_distance(F.col("_chars_shares"), F.col("_chars_mean")),
        "word_distance": js_distance(F.col("_word_shares"), F.col("_word_mean"))})
    far = (F.col("char_distance") > CHAR_LIMIT) | (
        (F.col("n_words") >= WORD_GUARD) & (F.col("char_distance") > CHAR_DOUBT) & (F.col("word_distance") > WORD_LIMIT))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes."""
    judged = assess(docs, docs.columns, text).filter("kept")
    return judged.select([F.col("_row").getField(c).alias(c) for c in docs.columns])


def document_quality_query(spark: SparkSession, base: str) -> DataFrame:
    """Word and repetition counts of every document and whether it is kept."""
    return assess(load(spark, base, "documents"), ["doc_id"]).select(
        "_row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance")
