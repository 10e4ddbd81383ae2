"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is read as a sequence of leaf blocks: stretches of text between block-level tags. Features tell which elements a
block lies in, by tag, class and id, and what its text looks like. The model labels the whole sequence at once, so that
a short line between paragraphs is kept and a long notice between menus is not.

It is trained where it runs, on pages that label themselves: what lies in their ``<article>`` or ``<main>`` element, and
in nothing like a menu or a comment inside it, is main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quotes count only after an equals sign, and only if they are closed; no part is ever tried twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>",
    re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript svg title textarea select button".split())
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data dfn em font i img ins kbd label mark q s samp small span strong sub sup time u var wbr".split()
)
RAW = frozenset(["script", "style", "textarea", "title"])
# Names of elements (tag, class, id or role), without a final s, that hold main text or surround it.
MAIN_NAMES = ["article", "main"]
SIDE_NAMES = (
    "nav header footer aside form menu sidebar ad advert advertisement banner notice cookie consent comment reply discu"
    " share social related promo sponsor newsletter subscribe login breadcrumb toolbar widget navigation contentinfo"
).split()
OWN_TAGS = ["p", "h1", "h2", "h3", "li", "td", "pre", "blockquote", "div"]
_NAME_INDEX = {name: i for i, name in enumerate(MAIN_NAMES + SIDE_NAMES)}
_FIRST_SIDE, _FIRST_TAG = len(MAIN_NAMES), len(MAIN_NAMES) + len(SIDE_NAMES)
_FIRST_TEXT = _FIRST_TAG + len(OWN_TAGS)
N_FEATURES = _FIRST_TEXT + 8


class Model(NamedTuple):
    """Weights for "this block is main text", and the scores of label pairs in a row."""

    weights: np.ndarray
    transitions: np.ndarray


def leaf_blocks(page: str) -> list[tuple[str, list[int]]]:
    """The text of every leaf block with the positions of its features, in page order."""
    blocks, text, linked = [], [], 0
    # Open elements: tag, the tag of the nearest block, and the features of their names, which ``inside`` counts.
    stack: list[tuple[str, str, tuple[int, ...]]] = []
    opened: Counter[str] = Counter()
    inside = [0] * _FIRST_TAG
    hidden = links = at = 0

    def close_elements(depth: int) -> None:
        nonlocal hidden, links
        for tag, _, names in stack[depth:]:
            opened[tag] -= 1
            hidden -= tag in HIDDEN
            links -= tag == "a"
            for i in names:
                inside[i] -= 1
        del stack[depth:]

    def close_block() -> None:
        nonlocal linked
        content = " ".join(html.unescape("".join(text)).split())
        if content:
            found = {i for i, n in enumerate(inside) if n}
            own = stack[-1][1] if stack else ""
            if own in OWN_TAGS:
                found.add(_FIRST_TAG + OWN_TAGS.index(own))
            n_words = content.count(" ") + 1
            looks = [True, n_words > 5, n_words > 15, n_words > 40, content[-1] in ".!?:;\"'”»", "©" in content]
            looks += [linked > 0, linked * 2 > len(content)]
            blocks.append((content, [*found, *(_FIRST_TEXT + i for i, x in enumerate(looks) if x)]))
        text.clear()
        linked = 0

    # Behind the last ">" no tag can end, so every "<" before it is looked at once.
    position, last = 0, page.rfind(">") + 1
    while match := _MARKUP.search(page, position, last):
        if not hidden and match.start() > at:
            text.append(page[at : match.start()])
            linked += (match.start() - at) * (links > 0)
        position = at = match.end()
        if match[0].startswith("<!--") and not match[0].endswith("-->"):
            position = at = len(page)
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            text.append(" ")
        if match["close"]:
            if opened[tag]:
                close_elements(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
            continue
        if tag in VOID or match["attributes"].endswith("/") and tag not in INLINE | {"p", "div", "li"}:
            continue
        if tag not in INLINE and stack:  # a new block ends an open paragraph, a new item the one before
            open_tag = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE), 0)
            if stack[open_tag][0] == "p" or stack[open_tag][0] == tag == "li":
                close_elements(open_tag)
        names = [tag]
        if match["attributes"]:
            for value in _NAMES.findall(match["attributes"]):
                names += _WORD.findall("".join(value).lower())
        known = (_NAME_INDEX.get(n, _NAME_INDEX.get(n.removesuffix("s"))) for n in names)
        known = tuple({i for i in known if i is not None})
        block = tag if tag not in INLINE else stack[-1][1] if stack else ""
        stack.append((tag, block, known))
        opened[tag] += 1
        for i in known:
            inside[i] += 1
        hidden += tag in HIDDEN
        links += tag == "a"
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(page, position)
            position = at = end.start() if end else len(page)
    if not hidden:
        text.append(page[at:].partition("<!--")[0])
    close_block()
    return blocks


def _matrix(features: list[list[int]]) -> np.ndarray:
    out = np.zeros((len(features), N_FEATURES))
    for row, found in zip(out, features):
        row[found] = 1
    return out


def label_by_markup(blocks: list[tuple[str, list[int]]]) -> np.ndarray:
    """1 for blocks inside a main element and no side element."""
    return np.array(
        [any(i < _FIRST_SIDE for i in f) and not any(_FIRST_SIDE <= i < _FIRST_TAG for i in f) for _, f in blocks], int
    )


def train(pages: list[str], rounds: int = 100, rate: float = 0.1, decay: float = 0.002, seed: int = 1) -> Model:
    """Fit the model to pages that carry main elements, by gradient ascent on the likelihood of their labels.

    Each page is used three times: as it is; without its main names, so that the text itself has to tell; and with the
    end of its main text put into a random side element, so that all of their names are learnt, also inside an article.
    """
    rng, sequences = np.random.default_rng(seed), []
    for page in pages:
        blocks = leaf_blocks(page)
        labels = label_by_markup(blocks)
        if not labels.any():
            continue
        plain = _matrix([f for _, f in blocks])
        unnamed, changed, other = plain.copy(), plain.copy(), labels.copy()
        unnamed[:, :_FIRST_SIDE] = 0
        aside = rng.choice(np.flatnonzero(labels)[len(np.flatnonzero(labels)) // 2 :])
        changed[aside:, rng.integers(_FIRST_SIDE, _FIRST_TAG)] = 1
        other[aside:] = 0
        sequences += [(plain, labels), (unnamed, labels), (changed, other)]
    weights, transitions = np.zeros(N_FEATURES), np.zeros((2, 2))
    weights[:_FIRST_SIDE], weights[_FIRST_SIDE:_FIRST_TAG] = 2, -4
    if not sequences:
        return Model(weights, transitions)
    longest = max(len(y) for _, y in sequences)
    x = np.concatenate([features for features, _ in sequences])
    y, real = np.zeros((len(sequences), longest), int), np.zeros((len(sequences), longest))
    for i, (_, labels) in enumerate(sequences):
        y[i, : len(labels)], real[i, : len(labels)] = labels, 1
    filled, score = real > 0, np.zeros((*real.shape, 2))
    pairs = real[:, 1:] * real[:, :-1]
    seen = np.array([[(((y[:, :-1] == a) & (y[:, 1:] == b)) * pairs).sum() for b in (0, 1)] for a in (0, 1)])
    moments = [np.zeros(N_FEATURES), np.zeros((2, 2))]
    for _ in range(rounds):
        score[filled, 1] = x @ weights
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            last = forward[:, t - 1]
            step = np.logaddexp(last[:, :1] + transitions[0], last[:, 1:] + transitions[1])
            forward[:, t] = np.where(real[:, t, None] > 0, step + score[:, t], forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            after = score[:, t + 1] + backward[:, t + 1]
            step = np.logaddexp(after[:, :1] + transitions[:, 0], after[:, 1:] + transitions[:, 1])
            backward[:, t] = np.where(real[:, t + 1, None] > 0, step, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        main = np.exp(forward[..., 1] + backward[..., 1] - total[:, None]) * real
        joint = forward[:, :-1, :, None] + transitions + (score + backward)[:, 1:, None, :] - total[:, None, None, None]
        expected = (np.exp(np.minimum(joint, 0)) * pairs[..., None, None]).sum(axis=(0, 1))
        slopes = [(y - main)[filled] @ x, seen - expected]
        for value, slope, moment in zip((weights, transitions), slopes, moments):
            slope = slope / len(sequences) - decay * value
            moment += slope**2
            value += rate * slope / np.sqrt(moment + 1e-8)
    return Model(weights, transitions)


def most_likely_labels(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Viterbi decoding of one page from the scores of "main text"."""
    (stay_off, turn_on), (turn_off, stay_on) = transitions.tolist()
    off, on, back = 0.0, 0.0, []
    for i, score in enumerate(scores.tolist()):
        if i:
            to_off, to_on = (off + stay_off, on + turn_off), (off + turn_on, on + stay_on)
            back.append((to_off[1] > to_off[0], to_on[1] > to_on[0]))
            off, on = max(to_off), max(to_on)
        on += score
    labels = [int(on > off)]
    for came_from in reversed(back):
        labels.append(int(came_from[labels[-1]]))
    return labels[::-1]


def extract_main_text(pages: DataFrame, training_pages: int = 100) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (page_id, url, html).

    The blocks of main text are joined by line breaks, with white space runs turned into one space and character
    references decoded. A page without main text, or with a null html, has an empty text. The model is trained on at
    most ``training_pages`` pages with an article or main element, drawn by a hash of their ids; where there are none,
    element names alone decide. Repeated rows give repeated results; other columns are ignored.
    """
    labelled = pages.filter(F.col("html").rlike("(?i)<(article|main)[ >]"))
    # Only ids are drawn from all pages; then only the drawn pages are fetched, one for each id.
    drawn = labelled.filter("page_id is not null").select("page_id").distinct()
    drawn = [row["page_id"] for row in drawn.orderBy(F.xxhash64("page_id"), "page_id").limit(training_pages).collect()]
    sample = labelled.filter(F.col("page_id").isin(drawn)).groupBy("page_id").agg(F.min("html").alias("html"))
    model = train([row["html"] for row in sample.orderBy(F.xxhash64("page_id"), "page_id").collect()])

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        texts = []
        for page in pages:
            blocks = leaf_blocks(page or "")
            scores = np.array([model.weights[f].sum() for _, f in blocks])
            labels = most_likely_labels(scores, model.transitions) if blocks else []
            texts.append("\n".join(text for (text, _), label in zip(blocks, labels) if label))
        return pd.Series(texts, dtype=object)

    texts = pages.select("page_id", "url", extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
