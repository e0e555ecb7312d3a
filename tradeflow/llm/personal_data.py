"""Personal data in text: fixed formats, and identifiers that stand where
known ones stand.

E-mail addresses, IP addresses, card and phone numbers are found by format and
seed a search for others: the words around them are patterns, patterns and the
strings they enclose form a graph, and Spark scores both sides in turn. Strings
in the reach of a pattern that nearly always holds one kind of identifier are
reported as that kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
# The formats are matched leftmost and without backtracking into a run of
# digits, so long runs of one character take linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Other strings that may identify someone have at least six characters: words
# with a digit, or built like an address (a.b, a/b, a@b, @a); a (at) b; and
# groups of digits, up to 19 in all, joined by blanks, brackets, dots and such.
_WORD = re.compile(r"(?<![\w.@/-])[^\W\d_]*+(?=[\w.@/-]*?(?:[0-9@]|[./][^\W_]))[\w.@/-]++")
_AT = re.compile(r"[(\[] ?[Aa][Tt] ?[)\]]")
_BEFORE_AT = re.compile(r"[\w.+-]{1,64}+ ?\Z")
_AFTER_AT = re.compile(r" ?[\w.-]++")
_GROUPS = re.compile(r"(?<![\w.@/+-])\+?(?:\([0-9]++\)|[0-9]++)(?:[ ()./-]{1,3}+[0-9]++(?!\w))*+(?!\w)")

_SPANS = "array<struct<start:long,kind:int,end:long>>"
_FOUND = f"doc_id long, text_hash long, base {_SPANS}, context array<struct<start:long,end:long,kind:int,value:string,patterns:array<string>>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the card number's check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything in a fixed format, in order; each
    kind is matched on its own. ``kind`` is a position in ``KINDS``."""
    found, done = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            done = m.end()
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = "".join(_DIGIT.findall(m[0]))
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    found.append((m.start(), kind, m.end()))
    return sorted(found)


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before a string, and the words on both sides of it."""
    before = text[max(0, start - 80) : start].lower().split()[-2:]
    after = text[end : end + 40].lower().split()[:1]
    out = [" ".join(before) + " _"] if len(before) == 2 else []
    return out + [f"{before[-1]} _ {after[0]}"] if before and after else out


def _free(spans: Iterable[tuple[int, int]], text: str, base: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Those of ordered ``spans`` that touch no span of ``base`` and are long
    enough, without punctuation at their end."""
    at = reach = 0
    for start, end in spans:
        while at < len(base) and base[at][0] < end:
            reach = max(reach, base[at][2])
            at += 1
        end = start + len(text[start:end].rstrip(".-/"))
        if start >= reach and end - start >= 6:
            yield start, end


def _spelled_at(text: str) -> Iterator[tuple[int, int]]:
    """Addresses whose @ is spelled (at) or [at]."""
    for m in _AT.finditer(text):
        low = max(0, m.start() - 65)
        before, after = _BEFORE_AT.search(text[low : m.start()]), _AFTER_AT.match(text, m.end())
        if before and after:
            yield low + before.start(), after.end()


def _in_context(text: str, base: list[tuple[int, int, int]]) -> list[tuple]:
    """Seeds, and other strings outside of them, with their patterns.

    Words inside joined digits or a spelled address are strings too, but only
    in patterns that the whole doesn't have."""
    found = [(s, e, k, text[s:e].lower(), _patterns(text, s, e)) for s, k, e in base]
    joined = [m.span() for m in _GROUPS.finditer(text) if sum(map(str.isdigit, m[0])) <= 19] if _DIGIT.search(text) else []
    wholes = [(s, e, _patterns(text, s, e)) for s, e in sorted([*_free(joined, text, base), *_free(_spelled_at(text), text, base)])]
    found += [(s, e, None, text[s:e].lower(), p) for s, e, p in wholes]
    at = 0
    for start, end in _free((m.span() for m in _WORD.finditer(text)), text, base):
        while at < len(wholes) and wholes[at][1] <= start:
            at += 1
        patterns = _patterns(text, start, end)
        if at < len(wholes) and wholes[at][0] < end:
            patterns = [p for p in patterns if p not in wholes[at][2]]
        if patterns:
            found.append((start, end, None, text[start:end].lower(), patterns))
    return found


def _hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def scan(docs: DataFrame) -> DataFrame:
    """Spans in fixed formats, and all strings in context, of each row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base = [base_spans(t or "") for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"],
                "base": [[dict(zip(("start", "kind", "end"), s)) for s in b] for b in base],
                "context": [[dict(zip(("start", "end", "kind", "value", "patterns"), s)) for s in _in_context(t or "", b)] for t, b in zip(batch["text"], base)],
            })

    rows = docs.select(F.col("doc_id").cast("long"), _hash(F.col("text")).alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInPandas(run, _FOUND)


def trusted_patterns(found: DataFrame, rounds: int = 3, trust: float = 0.8, support: int = 5) -> DataFrame:
    """``pattern, kind`` for patterns that nearly always hold that kind.

    A pattern's trust in a kind is the mean belief that the distinct strings
    it encloses are of that kind, counting one more string that isn't. Seeds
    are believed fully, other strings as much as the best pattern around them
    that was trusted in an earlier round. Trust is settled once it reaches
    ``trust``, and patterns below it lend none, so neither a pattern nor two
    around the same strings can raise themselves. A pattern needs ``support``
    distinct seeds, so chance neighbours of a single identifier prove nothing.
    """
    edges = stored(
        found.select(F.explode("context").alias("c"))
        .select(F.explode("c.patterns").alias("pattern"), F.xxhash64("c.value").alias("value"), F.col("c.kind").alias("kind")).distinct(),
        "pattern-edges",
    )
    seeded = edges.dropna(subset=["kind"]).groupBy("pattern", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= support)
    size = edges.groupBy("pattern").agg(F.count_distinct("value").alias("size"))
    scores = stored(seeded.join(size, "pattern"), "pattern-scores")
    unknown = edges.where("kind is null").select("pattern", "value")
    score = lambda gained: (F.col("seeds") + gained) / (F.col("size") + 1)
    trusted = scores.select("pattern", "kind", score(F.lit(0.0)).alias("trust")).where(F.col("trust") >= trust)
    for _ in range(rounds - 1):
        belief = unknown.join(trusted, "pattern").groupBy("value", "kind").agg(F.max("trust").alias("belief"))
        gained = unknown.join(belief, "value").groupBy("pattern", "kind").agg(F.sum("belief").alias("gained"))
        raised = scores.join(trusted, ["pattern", "kind"], "left_anti").join(gained, ["pattern", "kind"])
        raised = raised.select("pattern", "kind", score(F.col("gained")).alias("trust")).where(F.col("trust") >= trust)
        trusted = stored(trusted.unionByName(raised), "trusted-patterns")
    best = Window.partitionBy("pattern").orderBy(F.desc("trust"), "kind")
    return trusted.withColumn("nth", F.row_number().over(best)).where("nth = 1").select("pattern", "kind")


def discovered(found: DataFrame) -> DataFrame:
    """``id, hash, more``: spans of strings that a trusted pattern encloses,
    for each text that has some. If several patterns do, the first kind counts."""
    key = ["doc_id", "text_hash", "start", "end"]
    others = found.select("doc_id", "text_hash", F.explode("context").alias("c")).where("c.kind is null")
    spans = others.select("doc_id", "text_hash", "c.start", "c.end", F.explode("c.patterns").alias("pattern")).join(trusted_patterns(found), "pattern")
    one = spans.groupBy(*key).agg(F.min("kind").alias("kind"))
    more = one.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    return stored(more, "discovered")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs(doc_id, text)``: ``doc_id``,
    ``base`` (spans in fixed formats) and ``spans`` (those and discovered
    ones), as sorted arrays of ``start, kind, end`` in code points.

    Whole texts are read. A null or empty text has no spans; repeated rows each
    have theirs; an empty table gives no rows; other columns are ignored.
    """
    found = stored(scan(docs), "personal-data")
    more = discovered(found)
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(_SPANS))))
    return found.join(more, same, "left").select("doc_id", F.array_sort("base").alias("base"), spans.alias("spans"))


def spelled(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``<EMAIL>``,
    and ``n_chars``, if there, brought up to date. All rows and columns stay; a
    null text stays null."""
    more = discovered(stored(scan(docs), "personal-data"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("own_id"), _hash(F.col("text")).alias("own_hash"))

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, extras in batches:
            yield pd.Series([None if t is None else _masked(t, e) for t, e in zip(texts, extras)], dtype=object)

    joined = rows.join(more, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("hash")), "left")
    masked = joined.select("row", F.pandas_udf(run, "string")(F.col("row.text").cast("string"), "more").alias("masked"))
    now = {"text": F.col("masked"), "n_chars": F.coalesce(F.length("masked"), F.lit(0))}
    return masked.select(*((now[c] if c in now else F.col(f"row.`{c}`")).cast(t).alias(c) for c, t in docs.dtypes))


def _masked(text: str, more) -> str:
    extra = [] if more is None else [(s["start"], s["kind"], s["end"]) for s in more]
    out, done = [], 0
    for start, kind, end in sorted([*base_spans(text), *extra]):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])
