"""Secret scans: pattern matches plus a randomness test battery over long tokens, in built-in functions only.

Three patterns find secrets that announce themselves. Keys without a telling name are found by how they look: a
long token whose characters behave like random draws from its encoding's alphabet. Ordinary words, identifiers and
paths fail at least one of three tests:

* a chi-squared test that the alphabet is used uniformly (five cells, so its tail has a closed form),
* a runs test on whether symbols fall in the upper or lower half of the alphabet,
* a test of the correlation between neighbouring symbols.

Short tokens give weak tests, so tokens are judged against others of their length: within each length band the
Benjamini-Hochberg procedure decides which tokens are dismissed as ordinary, and at most ``false_dismissals`` of
the dismissed are expected to be random. What is not dismissed is reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

# Pattern and smallest length (of the secret itself) for each announced kind, in the order in which ties are listed.
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ["assign", "access", "hex", "random"]
MIN_ASSIGNED = 12

# Encodings from the narrowest alphabet to the widest: (pattern of a whole token, alphabet, five cells with their sizes).
ENCODINGS = {
    "hex": ("[0-9a-f]+|[0-9A-F]+", "0123456789abcdef", [("[0-2]", 3), ("[3-5]", 3), ("[6-9]", 4), ("[a-c]", 3), ("[d-f]", 3)]),
    "base32": (
        "[A-Z2-7]+=*",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        [("[A-G]", 7), ("[H-N]", 7), ("[O-T]", 6), ("[U-Z]", 6), ("[2-7]", 6)],
    ),
    "base64": (
        ".*",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
        [("[A-M]", 13), ("[N-Z]", 13), ("[a-m]", 13), ("[n-z]", 13), ("[0-9+/]", 12)],
    ),
}


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """The matches of ``pattern`` in order, each with the length of the text since the one before.

    The text is split a second time only where there is a match.
    """
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), 1, F.size(kind))
    pairs = F.zip_with(kind, gaps, lambda token, gap: F.struct(token.alias("token"), gap.alias("gap")))
    numbered = F.transform(pairs, lambda m, i: F.struct(F.lit(KINDS.index(kind)).alias("kind"), i.alias("number"), m["token"], m["gap"]))
    return F.when(F.size(kind) > 0, numbered).otherwise(F.expr("cast(array() as array<struct<kind: int, number: int, token: string, gap: int>>)"))


def _normal_tail(z: Column) -> Column:
    """Two-sided tail of the standard normal distribution (Abramowitz and Stegun 7.1.26, error below 2e-7)."""
    x = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return F.greatest(poly * F.exp(-x * x), F.lit(0.0))


def _centred_codes(alphabet: str) -> Column:
    """Positions of the symbols in the alphabet, less their mean."""
    return F.transform(F.split("symbols", ""), lambda c: F.instr(F.lit(alphabet), c) - (len(alphabet) + 1) / 2)


def free_stretches(spans: DataFrame, least: int) -> DataFrame:
    """What the announced spans leave of the long tokens: ``row``, ``start``, ``end``, ``token``, of ``least`` characters or more.

    All starts and ends of a text are put in order once. Between two neighbours lies a free stretch if a token is open there
    and no announced span is.
    """
    random = F.col("kind") == KINDS.index("random")
    token = F.when(random, F.struct("start", "token"))
    edges = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), token.alias("token")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(None).alias("token")),
    )
    edges = spans.select("row", random.alias("random"), F.inline(edges)).groupBy("row", "at").agg(
        F.sum(F.when(F.col("random"), F.col("change")).otherwise(0)).alias("tokens"),
        F.sum(F.when(F.col("random"), 0).otherwise(F.col("change"))).alias("announced"),
        F.max("token").alias("token"),
    )
    in_order = Window.partitionBy("row").orderBy("at")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = edges.select(
        "row",
        F.col("at").alias("start"),
        F.lead("at").over(in_order).alias("end"),
        ((F.sum("tokens").over(upto) > 0) & (F.sum("announced").over(upto) == 0)).alias("free"),
        F.last("token", ignorenulls=True).over(upto).alias("token"),
    )
    inside = F.substring("token.token", F.col("start") - F.col("token.start") + 1, F.col("end") - F.col("start"))
    return stretches.filter(F.col("free") & (F.col("end") - F.col("start") >= least)).select("row", "start", "end", inside.alias("token"))


def _by_encoding(values: dict[str, Column]) -> Column:
    out = F.lit(None)
    for name, value in reversed(list(values.items())):
        out = F.when(F.col("encoding") == name, value).otherwise(out)
    return out


def randomness(tokens: DataFrame) -> DataFrame:
    """Add ``encoding``, ``n_symbols`` and ``p_value`` to rows with a ``token``.

    ``p_value`` is the chance that a random token of the same encoding and length looks at least as orderly in any
    of the three tests (Bonferroni over the battery). Padding and separators ('=', '-', '_') are mapped or skipped.
    """
    inferred = F.lit("base64")
    for name in ("base32", "hex"):
        inferred = F.when(F.col("token").rlike(f"^(?:{ENCODINGS[name][0]})$"), name).otherwise(inferred)
    symbols = F.translate(F.rtrim(F.translate("token", "=", " ")), "-_", "+/")
    out = tokens.withColumn("encoding", inferred).withColumn(
        "symbols", F.when(F.col("encoding") == "hex", F.lower("token")).otherwise(symbols)
    )
    n = F.length("symbols").cast("double")
    chi = _by_encoding(
        {
            name: sum(
                (F.regexp_count("symbols", F.lit(cell)) - n * size / len(alphabet)) ** 2 / (n * size / len(alphabet))
                for cell, size in cells
            )
            for name, (_, alphabet, cells) in ENCODINGS.items()
        }
    )
    halves = _by_encoding(
        {
            name: F.translate("symbols", a, "0" * (len(a) // 2) + "1" * (len(a) // 2))
            for name, (_, a, _) in ENCODINGS.items()
        }
    )
    codes = _by_encoding(
        {
            name: _centred_codes(alphabet) for name, (_, alphabet, _) in ENCODINGS.items()
        }
    )
    out = out.withColumns({"n_symbols": n, "chi": chi, "halves": halves, "codes": codes})
    n = F.greatest(F.col("n_symbols"), F.lit(2.0))
    runs = 1 + F.regexp_count("halves", F.lit("(?<=0)1|(?<=1)0"))
    products = F.zip_with(
        F.col("codes"), F.slice("codes", 2, F.greatest(F.size("codes") - 1, F.lit(0))), lambda a, b: F.coalesce(a * b, F.lit(0.0))
    )
    total = lambda column: F.aggregate(column, F.lit(0.0), lambda a, x: a + x)
    variance = _by_encoding({name: F.lit((len(a) ** 2 - 1) / 12) for name, (_, a, _) in ENCODINGS.items()})
    tests = [
        F.exp(-F.col("chi") / 2) * (1 + F.col("chi") / 2),
        _normal_tail((runs - (n + 1) / 2) / F.sqrt((n - 1) / 4)),
        _normal_tail(total(products) / variance / F.sqrt(n - 1)),
    ]
    p = F.least(F.lit(1.0), len(tests) * F.least(*tests))
    return out.withColumn("p_value", p).drop("symbols", "chi", "halves", "codes")


def dismissal_thresholds(scored: DataFrame, false_dismissals: float) -> DataFrame:
    """Highest dismissed p-value grade per encoding and length band, by Benjamini-Hochberg.

    P-values are graded in tenths of their natural logarithm, rounded up, so the procedure needs only counts: at
    most 401 grades for each encoding and band, however many tokens were tested.
    """
    counts = scored.groupBy("encoding", "band", "grade").agg(F.count("*").alias("n"))
    band = Window.partitionBy("encoding", "band")
    ranked = counts.withColumns({"upto": F.sum("n").over(band.orderBy("grade")), "tests": F.sum("n").over(band)})
    passed = F.exp(F.col("grade") / 10) <= false_dismissals * F.col("upto") / F.col("tests")
    return ranked.filter(passed).groupBy("encoding", "band").agg(F.max("grade").alias("dismissed"))


def find_secrets(docs: DataFrame, min_random: int = 20, false_dismissals: float = 0.05) -> DataFrame:
    """Find secrets in ``docs.text``: one row per input row with ``doc_id`` and ``secrets``.

    ``secrets`` is an array of (start, kind, end), sorted, where kind indexes ``KINDS`` and positions count code
    points, end exclusive. Announced secrets are cut out of the tokens, and each stretch left of at least ``min_random``
    characters is tested for randomness. A null or empty text has no secrets; repeated rows give repeated results; other columns are ignored.
    The text is scanned once. Only the matches are kept for the later steps, whose work grows with their number.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    token = f"[A-Za-z0-9+/_=-]{{{min_random},}}"
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": token}
    matches = docs.select(
        "doc_id", text.alias("text"), *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items()]
    )
    found = F.concat(*[_matches(F.col("text"), k, p) for k, p in patterns.items()])
    found = checkpointed(matches.select(F.monotonically_increasing_id().alias("row"), "doc_id", found.alias("matches")))
    length = F.length("token")
    end = F.sum(F.col("gap") + length).over(Window.partitionBy("row", "kind").orderBy("number")).cast("int")
    spans = found.select("row", F.inline("matches")).withColumn("end", end).withColumn("start", F.col("end") - length)
    too_short = (F.col("kind") == KINDS.index("assign")) & (F.length(F.regexp_extract("token", ASSIGN, 2)) < MIN_ASSIGNED)
    spans = checkpointed(spans.filter(~too_short).select("row", "start", "kind", "end", F.when(F.col("kind") == KINDS.index("random"), F.col("token")).alias("token")))
    tokens = free_stretches(spans, min_random)
    scored = randomness(tokens).select(
        "row",
        "start",
        "end",
        "encoding",
        F.floor(3 * F.log2(F.greatest("n_symbols", F.lit(1.0)))).alias("band"),
        F.ceil(10 * F.log(F.greatest("p_value", F.lit(math.exp(-40))))).alias("grade"),
    )
    scored = checkpointed(scored)
    limits = dismissal_thresholds(scored, false_dismissals)
    kept = scored.join(limits, ["encoding", "band"], "left").filter("dismissed is null or grade > dismissed")
    kind = F.lit(KINDS.index("random")).alias("kind")
    secrets = spans.filter(F.col("kind") != KINDS.index("random")).select("row", "start", "kind", "end")
    secrets = secrets.unionByName(kept.select("row", "start", kind, "end"))
    secrets = secrets.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("secrets"))
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int>>)")
    return found.select("row", "doc_id").join(secrets, "row", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined in order; an empty string for none."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document: counts of each announced kind, a digest of the announced spans, and all spans as text."""
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    announced = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    return find_secrets(docs).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(describe(announced), 256).alias("base_sha256"),
        describe(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(announced)).cast("long").alias("n_random"),
    )
