"""The main text of web pages, found by a recurrent labeller of text blocks.

A page is cut into leaf blocks: runs of text that no block-level tag divides.
A bidirectional LSTM reads the whole sequence, each block as the sum of vectors
for the names, classes and ids of the tags around it and the mean vector of its
hashed words, and labels every block as main text or not.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.recurrent import Adam, lstm, lstm_backward, sigmoid

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
# Tags whose content is no text of the page.
_HIDDEN = {"script", "style", "noscript", "template", "iframe", "svg", "title", "textarea"}
# Tags that don't divide a block.
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
# Tags that end an open one of their kind.
_SIBLINGS = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Names of containers, in tags, classes and ids, that hold something other than
# a page's main text.
ASIDE = (
    "nav", "menu", "navbar", "breadcrumb", "header", "masthead", "banner", "footer", "copyright", "aside", "sidebar", "widget",
    "ad", "ads", "advert", "advertisement", "sponsored", "promo", "cookie", "consent", "notice", "alert", "popup", "modal",
    "form", "search", "login", "signup", "subscribe", "newsletter", "button", "select", "comment", "comments", "disqus", "respond",
    "reply", "related", "recommended", "share", "social", "tags", "pagination", "toolbar",
)
MAIN = ("article", "main", "content", "post", "entry", "story", "body", "text")
_PATHS, _WORDS, _VECTOR, _STATE = 1 << 11, 1 << 11, 16, 12


def blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """Leaf blocks of a page in order, each with the names on its tag path.

    Character references are decoded and white space is one space. Scripts,
    styles and comments give no block; tags may be left open.
    """
    found, path, text = [], [], []
    at, end = 0, len(html)

    def close() -> None:
        if text:
            words = " ".join(unescape("".join(text)).split())
            text.clear()
            if words:
                found.append((tuple(n for _, names in path for n in names), words))

    while at < end:
        tag = _TAG.search(html, at)
        if not tag:
            text.append(html[at:])
            break
        text.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _HIDDEN and not tag[1]:
            stop = _end_of(name).search(html, at)
            at = stop.end() if stop else end
            continue
        if name in _INLINE:
            if name == "br":
                text.append(" ")
            continue
        close()
        if tag[1]:
            opened = [i for i, (n, _) in enumerate(path) if n == name]
            if opened:
                del path[opened[-1] :]
        elif name not in _VOID:
            if name in _SIBLINGS and path and path[-1][0] == name:
                path.pop()
            path.append((name, _names(name, tag[3])))
    close()
    return found


@lru_cache(maxsize=10_000)
def _end_of(name: str) -> re.Pattern:
    return re.compile(rf"</{name}\b[^>]*+>?", re.I)


@lru_cache(maxsize=10_000)
def _names(tag: str, attributes: str) -> tuple[str, ...]:
    values = " ".join("".join(m) for m in _NAMED.findall(attributes))
    return (tag, *dict.fromkeys(n.lower() for n in _NAME.findall(values)))


@lru_cache(maxsize=200_000)
def _code(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace"))


class BlockLabeller:
    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.standard_normal(shape) / np.sqrt(shape[0])
        self.weights = {
            "path": rng.standard_normal((_PATHS, _VECTOR)) * 0.1, "word": rng.standard_normal((_WORDS, _VECTOR)) * 0.01,
            "in": normal(_VECTOR, 8 * _STATE), "bias": np.zeros(8 * _STATE), "ahead": normal(_STATE, 4 * _STATE),
            "back": normal(_STATE, 4 * _STATE), "out": normal(2 * _STATE), "own": np.zeros(_VECTOR), "level": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    @staticmethod
    def _codes(pages: list[list[tuple]]) -> tuple:
        """Hashed path names and words of all blocks in a row, with counts."""
        paths = [[_code(n) % _PATHS for n in path] or [0] for page in pages for path, _ in page]
        words = [[_code(w) % _WORDS for w in text.split(" ")] or [0] for page in pages for _, text in page]
        flat = lambda lists: (np.array([c for one in lists for c in one], np.int64), np.fromiter(map(len, lists), np.int64, len(lists)))
        return *flat(paths), *flat(words)

    def _vectors(self, codes: tuple) -> np.ndarray:
        path, paths, word, words = codes
        begin = lambda counts: np.cumsum(counts) - counts
        return (np.add.reduceat(self.weights["path"][path], begin(paths), axis=0)
                + np.add.reduceat(self.weights["word"][word], begin(words), axis=0) / words[:, None].astype(np.float32))

    def _logits(self, vectors: np.ndarray, sizes: np.ndarray, keep: bool = False):
        """Logit of every block; pages lie end to end, ``sizes`` blocks each."""
        w, half = self.weights, 4 * _STATE
        steps = np.arange(sizes.max())[:, None]
        real = steps < sizes
        ids = np.where(real, steps + np.cumsum(sizes) - sizes, 0)
        mask = real.astype(np.float32)[:, :, None]
        x = (vectors @ w["in"] + w["bias"])[ids]
        ahead, kept_a = lstm(x[:, :, :half], mask, w["ahead"], keep)
        back, kept_b = lstm(x[::-1, :, half:], mask[::-1], w["back"], keep)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        logits = np.empty(len(vectors), np.float32)
        logits[ids[real]] = (states @ w["out"])[real]
        return logits + vectors @ w["own"] + w["level"][0], (real, ids, mask, kept_a, kept_b, states)

    def label(self, pages: list[list[tuple]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        out = [np.zeros(0, dtype=bool)] * len(pages)
        order = [i for i in sorted(range(len(pages)), key=lambda i: len(pages[i])) if pages[i]]
        while order:
            # Pages of similar length share a batch of bounded size.
            count = max(1, min(512, 50_000 // len(pages[order[-1]])))
            part, order = order[-count:], order[:-count]
            sizes = np.array([len(pages[i]) for i in part])
            logits, _ = self._logits(self._vectors(self._codes([pages[i] for i in part])), sizes)
            for i, one in zip(part, np.split(logits > 0, np.cumsum(sizes)[:-1])):
                out[i] = one
        return out

    def learn(self, pages: list[list[tuple]], labels: list[np.ndarray], epochs: int, seed: int = 3) -> None:
        rng, w, half = np.random.default_rng(seed), self.weights, 4 * _STATE
        adam = Adam(w, 0.01)
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), 32):
                part = order[at : at + 32]
                codes = self._codes([pages[i] for i in part])
                sizes = np.array([len(pages[i]) for i in part])
                vectors = self._vectors(codes)
                logits, (real, ids, mask, kept_a, kept_b, states) = self._logits(vectors, sizes, keep=True)
                error = ((sigmoid(logits) - np.concatenate([labels[i] for i in part])) / len(logits)).astype(np.float32)
                spread = np.where(real, error[ids], 0).astype(np.float32)[:, :, None]
                d_states = spread * w["out"]
                dx_a, d_ahead = lstm_backward(d_states[:, :, :_STATE], mask, w["ahead"], kept_a)
                dx_b, d_back = lstm_backward(d_states[::-1, :, _STATE:], mask[::-1], w["back"], kept_b)
                d_gates = np.zeros((len(vectors), 2 * half), np.float32)
                d_gates[ids[real]] = np.concatenate([dx_a, dx_b[::-1]], axis=2)[real]
                d_vectors = d_gates @ w["in"].T + error[:, None] * w["own"]
                path, paths, word, words = codes
                d_path, d_word = np.zeros_like(w["path"]), np.zeros_like(w["word"])
                np.add.at(d_path, path, np.repeat(d_vectors, paths, axis=0))
                np.add.at(d_word, word, np.repeat(d_vectors / words[:, None].astype(np.float32), words, axis=0))
                adam.step({
                    "path": d_path, "word": d_word + 1e-4 * w["word"], "in": vectors.T @ d_gates, "bias": d_gates.sum(axis=0),
                    "ahead": d_ahead, "back": d_back, "out": (states * spread).sum(axis=(0, 1)), "own": vectors.T @ error,
                    "level": error.sum(keepdims=True),
                })


def by_container(page: list[tuple]) -> np.ndarray:
    """Labels for pages whose containers say what they hold: a block is main
    text unless a name in ``ASIDE`` is on its path. A header counts as aside
    only outside of the article."""
    def main(path: tuple[str, ...]) -> bool:
        inner = path[path.index("article") :] if "article" in path else ()
        return not any(n in ASIDE and not (n == "header" and n in inner) for n in path)
    return np.array([main(path) for path, _ in page], dtype=bool)


def invented_page(rng: np.random.Generator, texts: list[str]) -> tuple[list[tuple], np.ndarray]:
    """A page of given texts in made-up containers, for layouts that a sample
    of pages lacks: main text in one container, other blocks around and in it."""
    pick = lambda names: names[rng.integers(len(names))]
    box = lambda name: (name,) if rng.random() < 0.3 else (pick(("div", "section", "div")), name)
    leaf = lambda: pick((("p",), ("p",), ("h2",), ("ul", "li"), ("div",), ("blockquote", "p"), ("span",), ()))
    outer = ("html", "body", *pick(((), ("div",), ("div", "page"), ("div", "wrapper", "div", "container"))))
    main = outer + pick(((), box("main"))) + box(pick(MAIN))
    page: list[tuple] = []
    kept: list[bool] = []
    texts = iter(texts * 2)
    for part in range(int(rng.integers(3, 8))):
        if part % 2:
            for _ in range(int(rng.integers(1, 9))):
                page.append((main + leaf(), next(texts, "text")))
                kept.append(True)
        else:
            around = (main if part and rng.random() < 0.4 else outer) + box(pick(ASIDE))
            if around[-1] == "header" and around[: len(main)] == main:
                continue
            for _ in range(int(rng.integers(1, 7))):
                page.append((around + leaf(), " ".join(next(texts, "text").split(" ")[: int(rng.integers(1, 40))])))
                kept.append(False)
    return page, np.array(kept, dtype=bool)


def fit(pages: DataFrame, limit: int = 300, longest: int = 50_000, invented: int = 900, epochs: int = 8, seed: int = 3) -> BlockLabeller:
    """Learn from ``limit`` different pages of at most ``longest`` characters, chosen by
    hash and labelled by their containers' names, and from ``invented`` pages
    that wrap their texts in other containers."""
    html = F.col("html").cast("string")
    short = pages.select(html.alias("html"), F.xxhash64(html).alias("hash")).where(F.length("html") <= longest)
    # Hashes are chosen first, so that only chosen pages leave their tasks.
    chosen = [r.hash for r in short.select("hash").distinct().orderBy("hash").limit(limit).collect()]
    sample = short.where(F.col("hash") <= max(chosen, default=0)).groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash").toPandas()
    known = [p for p in map(blocks, sample["html"]) if p]
    labels = [by_container(p) for p in known]
    rng = np.random.default_rng(seed)
    texts = [[t for _, t in page] for page in known] or [["text"]]
    for i in range(invented):
        page, kept = invented_page(rng, texts[i % len(texts)])
        known.append(page)
        labels.append(kept)
    model = BlockLabeller(seed)
    model.learn(known, labels, epochs)
    return model


def extract(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``text`` and ``row`` (a struct of the input columns) for every row of
    ``pages(html)``: the blocks labelled as main text, joined by line feeds.

    Pages are read whole. A null or empty page, or one without main text, gives
    an empty text; text outside of any tag is a block like others. Repeated
    rows get equal texts; an empty table gives no rows.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            out = []
            for at in range(0, len(html), 1000):
                cut = [blocks(h) for h in html.iloc[at : at + 1000].fillna("")]
                out += ["\n".join(t for (_, t), k in zip(page, keep) if k) for page, keep in zip(cut, model.label(cut))]
            yield pd.Series(out, dtype=object)

    extracted = F.pandas_udf(run, "string")
    return pages.select(F.struct("*").alias("row"), extracted(F.col("html").cast("string")).alias("text"))
