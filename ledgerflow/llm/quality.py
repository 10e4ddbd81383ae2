"""Quality rules: text statistics and divergence from language references, in built-in functions only.

Ordinary prose of a language spreads its characters over small letters, spaces and marks, and its words over the
common function words, in a stable way. Tables, shouted or machine-made text do not. Each document's two histograms
are compared with the reference of its language by the Jensen-Shannon distance. References are averages over all
documents of the language in the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

SYMBOLS = "[#*$%&|<>]"
LOUD = "[A-Z0-9!]"
# Common function words by language code.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is"],
    "de": ["der", "die", "und", "in", "den", "von"],
    "fr": ["de", "la", "le", "et", "les", "des"],
    "es": ["de", "la", "que", "el", "en", "los"],
}
N_COMMON = 6
# Histogram entries as shares; what is left over is the last entry: other characters, other words.
CLASS_SHARES = ["share_space", "share_multibyte", "share_symbol", "share_loud"]
WORD_SHARES = [f"share_word_{i}" for i in range(N_COMMON)]


def _rest(column: str, start: int) -> Column:
    return F.slice(column, start, F.greatest(F.size(column), F.lit(1)))


def _with_words(docs: DataFrame) -> DataFrame:
    """Add ``spaced`` (each white space character turned into a space) and its non-empty ``words``."""
    spaced = F.col("text")
    for space in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    docs = docs.withColumn("spaced", spaced)
    gaps = F.col("spaced").contains("  ") | F.col("spaced").startswith(" ") | F.col("spaced").endswith(" ")
    pieces = F.split("spaced", " ")
    return docs.withColumn("words", F.when(gaps | (F.col("text") == ""), F.array_remove(pieces, "")).otherwise(pieces))


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows that occur more than once in the text.

    Where window hashes repeat, they are sorted together with their positions, so equal windows become neighbours,
    and the words they cover are counted from the gaps between positions: n log n in the length of a text.
    """
    pairs = F.zip_with("words", _rest("words", 2), lambda a, b: F.xxhash64(a, b))
    hashes = F.zip_with(pairs, _rest("words", 3), lambda ab, c: F.xxhash64(ab, c))
    docs = docs.withColumn("windows", F.slice(hashes, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    next_same = F.zip_with("placed", _rest("placed", 2), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
    docs = docs.withColumn("next_same", next_same)
    either = F.zip_with("next_same", F.concat(F.array(F.lit(False)), "next_same"), lambda a, b: a | b)
    found = F.zip_with("placed", either, lambda w, repeated: F.when(repeated, w["i"]))
    docs = docs.withColumn("repeated", F.sort_array(F.filter(found, lambda i: i.isNotNull())))
    covered = F.zip_with("repeated", _rest("repeated", 2), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    total = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0))
    return docs.withColumn("n_repeat_words", total.cast("long")).drop("windows", "placed", "next_same", "repeated")


def _duplicate_lines(text: Column) -> Column:
    """Lines with a word in them that equal an earlier line."""
    lines = F.split(text, "\n")
    worded = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    extra = F.size(worded) - F.size(F.array_distinct(worded))
    return F.when(F.size(F.array_distinct(lines)) < F.size(lines), extra).otherwise(0).cast("long")


def text_statistics(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Statistics and histograms of every text, with the columns ``carry`` of ``docs`` ("*": all) in a struct ``doc``."""
    text, lang = F.coalesce(F.col("text"), F.lit("")), F.coalesce(F.col("lang"), F.lit(""))
    rows = docs.select(F.struct(*carry).alias("doc"), text.alias("text"), lang.alias("lang"))
    rows = _with_repeated_words(_with_words(rows))
    rows = rows.select(
        "doc",
        "lang",
        "spaced",
        F.length("text").alias("n_chars"),
        F.octet_length("text").alias("n_bytes"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.replace("spaced", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(LOUD)).alias("n_loud"),
        _duplicate_lines(F.col("text")).alias("n_dup_lines"),
        "n_repeat_words",
    )
    chars, words = F.greatest("n_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    shares = [
        (F.col("n_chars") - F.col("word_chars")) / chars,
        F.least((F.col("n_bytes") - F.col("n_chars")) / chars, F.lit(1.0)),
        F.col("n_symbols") / chars,
        F.col("n_loud") / chars,
    ]
    for i in range(N_COMMON):
        word = F.lit(None).cast("string")
        for code, common in COMMON_WORDS.items():
            word = F.when(F.col("lang") == code, F.lit(f" {common[i]} ")).otherwise(word)
        removed = F.length("spaced") - F.length(F.replace("spaced", word, F.lit("")))
        shares.append(F.coalesce(removed / F.length(word) / words, F.lit(0.0)))
    named = [share.alias(name) for share, name in zip(shares, CLASS_SHARES + WORD_SHARES)]
    return rows.select("doc", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *named)


def _distance(shares: list[str]) -> Column:
    """Jensen-Shannon distance (0 to 1) between a document's histogram and its reference."""
    rest = lambda prefix: F.greatest(F.lit(0.0), 1 - sum(F.col(prefix + c) for c in shares))
    pairs = [(F.col(c), F.col(f"ref_{c}")) for c in shares] + [(rest(""), rest("ref_"))]
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    return F.sqrt(F.greatest(F.lit(0.0), sum(part(p, q) + part(q, p) for p, q in pairs) / 2))


def assess(
    docs: DataFrame,
    carry: list[str],
    min_words: int = 50,
    max_repeated_share: float = 0.5,
    max_class_distance: float = 0.25,
    max_word_distance: float = 0.19,
    guard_words: int = 100,
) -> DataFrame:
    """Return a row per document: its columns ``carry`` in a struct ``doc``, statistics and the verdict ``kept``.

    A document fails the plain rules with fewer than ``min_words`` words or with more than ``max_repeated_share`` of
    them in repeated three-word windows. It fails the divergence rules when its character classes or, from
    ``guard_words`` words on, its common words lie farther from the reference of its language than allowed; short
    texts scatter too much to be judged by their words. A null text counts as empty and fails; a null language is a
    language of its own; repeated rows get equal verdicts. A language without listed common words is judged by its
    characters alone. Texts are read once: their statistics are stored, and references and verdicts follow from those.
    """
    rows = checkpointed(text_statistics(docs, carry))
    shares = CLASS_SHARES + WORD_SHARES
    usable = rows.filter(F.col("n_words") >= min_words)
    references = checkpointed(usable.groupBy("lang").agg(*[F.avg(c).alias(f"ref_{c}") for c in shares]))
    rows = rows.join(references, "lang", "left").withColumns(
        {
            "base_failed": (F.col("n_words") < min_words)
            | (F.col("n_repeat_words") > max_repeated_share * F.col("n_words")),
            "class_distance": F.coalesce(_distance(CLASS_SHARES), F.lit(0.0)),
            "word_distance": F.coalesce(_distance(WORD_SHARES), F.lit(0.0)),
        }
    )
    diverges = (F.col("class_distance") > max_class_distance) | (
        (F.col("n_words") >= guard_words) & (F.col("word_distance") > max_word_distance)
    )
    rows = rows.withColumn("kept", ~F.col("base_failed") & ~diverges)
    return rows.drop("lang", *shares, *[f"ref_{c}" for c in shares])


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: its text statistics, the verdict and the distances to its language."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return assess(docs, ["doc_id"]).select("doc.doc_id", *columns, "class_distance", "word_distance")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    return assess(docs, ["*"]).filter("kept").select("doc.*")
