"""Find secrets in text with built-in functions only.

Fixed patterns find assignments, access keys and long hexadecimal runs. Further strings of
letters and digits count as secrets when a battery of tests cannot tell them from random
characters of their encoding: evenness of the alphabet (chi-squared) and of its two halves, runs
above and below its middle, and correlation of neighbours. How much evidence against chance a
string may show depends on its length, so that false alarms stay rare where tests are weak. Each
string is judged by itself, so what else the documents hold never changes its verdict.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
_VALUE = r"[A-Za-z0-9+/_.=-]+"
# Per kind: a cheap test for its presence, and its pattern.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
               r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(""" + _VALUE + ")"),
    "access": (r"AKIA[A-Z0-9]{12}", r"AKIA[A-Z0-9]{12,}()"),
    "hex": (r"[0-9a-f]{32}", r"[0-9a-f]{32,}()"),
    "random": (r"[A-Za-z0-9+/_=-]{20}", r"[A-Za-z0-9+/_=-]{20,}()"),
}
MIN_VALUE = 8
REPLACEMENT = "[secret]"
BLOCK = 1 << 16  # characters of a long string that are taken apart at a time
FOLD = 256  # matches gathered at a time
# The order of an alphabet means nothing to random strings. Here the letters most common in writing
# come first and capitals stand apart, so words and names keep to one side and fail the tests.
_LOWER = "etaoinsrhldcumfpgwybvkxjqz"
_UPPER = _LOWER.upper()
_DIGITS = "0123456789"
ALPHABETS = {  # the first that matches holds
    "hex": (r"^(?=.*[a-fA-F])[0-9a-fA-F]+$", _DIGITS + "abcdef"),
    "base32": (r"^[A-Z2-7]+=*$", _UPPER + "234567"),
    "letters": (r"^[A-Za-z]+=*$", _LOWER + _UPPER),
    "base36": (r"^[a-z0-9]+$", _LOWER + _DIGITS),
    "base36 capitals": (r"^[A-Z0-9]+$", _UPPER + _DIGITS),
    "base62": (r"^[A-Za-z0-9]+=*$", _LOWER + _DIGITS + _UPPER),
    "base64": (r"^[A-Za-z0-9+/_-]+=*$", _LOWER + "+/" + _DIGITS + _UPPER),
}
# Most evidence against chance that a string may show, by its least length. Limits keep false alarms
# under one in a hundred among ordinary strings, here 78,000 names, paths and words of 20 characters
# and more from the sources of Python's standard library, encoded data aside; the last one is that of random strings
# themselves, of which one in 300 is above it.
LIMITS = {20: 11.0, 24: 16.0, 28: 20.0}
_SPAN = "struct<start:int,kind:int,end:int,text:string>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Work a value out once and use it several times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _parts(items: Column) -> Column:
    """An array cut into arrays of at most FOLD items; none gives one empty part."""
    firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(FOLD))
    return F.transform(firsts, lambda at: F.slice(items, at, F.lit(FOLD)))


def _scan(items: Column, state: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column, Column]]) -> Column:
    """Go through an array with a running state; ``step`` gives the next state, an item for the
    result, and whether it belongs there. Results are gathered part by part, since adding to an
    array copies it."""
    def add(now: Column, item: Column) -> Column:
        after, out, keep = step(now["state"], item)
        return F.struct(after.alias("state"), F.when(keep, F.array_append(now["out"], out)).otherwise(now["out"]).alias("out"))

    def add_part(now: Column, part: Column) -> Column:
        start = F.struct(now["state"].alias("state"), F.array().cast(f"array<{kind}>").alias("out"))
        return _with(F.aggregate(part, start, add), lambda x: F.struct(x["state"].alias("state"), F.array_append(now["out"], x["out"]).alias("out")))

    start = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    return _with(items, lambda x: F.flatten(F.aggregate(_parts(x), start, add_part)["out"]))


def _found(text: str, kind: str) -> Column:
    r"""Spans of a kind, leftmost first and apart from each other, by code point.

    Each match takes along the text since the last one, so running lengths give the places;
    ``\G`` keeps the search from starting anew at every character after the last match.
    """
    probe, pattern = PATTERNS[kind]
    whole = F.lit(f"(?s)\\G(.*?)({pattern})")
    parts = F.arrays_zip(*[F.regexp_extract_all(text, whole, F.lit(i)).alias(n) for i, n in ((1, "gap"), (2, "hit"), (3, "value"))])

    def add(at: Column, part: Column) -> tuple[Column, Column, Column]:
        begin = at + F.length(part["gap"])
        end = begin + F.length(part["hit"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part["hit"].alias("text"))
        good = F.length(part["value"]) >= MIN_VALUE if kind == "assign" else F.lit(True)
        return end, span, good

    spans = _scan(parts, F.lit(0), _SPAN, add)
    return F.when(F.col(text).rlike(probe), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _tested(spans: Column) -> Column:
    """Run the battery on spans whose text is of a known encoding.

    ``evidence`` is the sum of the squared statistics, each a standard normal value for random
    characters: small for them, large for words, names and paths.
    """
    def encoded(s: Column) -> Column:
        letters = F.coalesce(*[F.when(s["text"].rlike(pattern), F.lit(known)) for pattern, known in ALPHABETS.values()])
        body = F.translate(F.regexp_replace(s["text"], "=+$", ""), "-_", "+/")
        return F.struct(s.alias("span"), letters.alias("letters"), F.when(F.length(letters) == 16, F.lower(body)).otherwise(body).alias("body"))

    def characters(text: Column) -> Column:
        return F.filter(F.split(text, ""), lambda x: x != "")

    def counted(c: Column) -> Column:
        """Sums over the whole string; one of any length is never an array as a whole."""
        body, letters, n, k = c["body"], c["letters"], F.length(c["body"]), F.length(c["letters"])
        squares = _sum(F.transform(characters(letters), lambda x: F.pow((n - F.length(F.replace(body, x, F.lit("")))).cast("double"), F.lit(2.0))))
        halves = F.concat(F.repeat(F.lit("0"), (k / 2).cast("int")), F.repeat(F.lit("1"), (k / 2).cast("int")))
        sides = F.call_function("translate", body, letters, halves)
        changes = _sum(F.transform(F.array(F.lit("01"), F.lit("10")), lambda x: (n - F.length(F.replace(sides, x, F.lit("")))) / 2))

        def follow(state: Column, x: Column) -> Column:
            away = F.position(x, letters) - (k + 1) / 2
            return F.struct(away.alias("last"), (state["total"] + state["last"] * away).alias("total"))

        start = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("total"))
        blocks = F.sequence(F.lit(1), n, F.lit(BLOCK))
        products = F.aggregate(blocks, start, lambda state, at: F.aggregate(characters(F.substring(body, at, F.lit(BLOCK))), state, follow))["total"]
        upper = n - F.length(F.replace(sides, F.lit("1"), F.lit("")))
        sums = {"k": k.cast("double"), "n": n.cast("double"), "squares": squares, "changes": changes, "upper": upper, "products": products}
        return F.struct(c["span"].alias("span"), *[x.alias(name) for name, x in sums.items()])

    def judged(c: Column) -> Column:
        n, k = c["n"], c["k"]
        spread = 2 / (9 * (k - 1))
        even = (F.cbrt((k / n * c["squares"] - n) / (k - 1)) - (1 - spread)) / F.sqrt(spread)
        runs = (c["changes"] - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        serial = c["products"] / (F.sqrt(n - 1) * (k * k - 1) / 12)
        halves = (c["upper"] - n / 2) / (F.sqrt(n) / 2)
        squares = [F.pow(x, F.lit(2.0)) for x in (F.greatest(even, F.lit(0.0)), halves, runs, serial)]
        return F.struct(c["span"].alias("span"), sum(squares[1:], squares[0]).alias("evidence"))

    known = F.filter(F.transform(spans, encoded), lambda c: c["letters"].isNotNull() & (F.length(c["body"]) > 1))
    return F.transform(F.transform(known, counted), judged)


def _looks_random(tested: Column) -> Column:
    """Whether the evidence against chance stays below the limit for the string's length."""
    length = F.length(tested["span"]["text"])
    limit = F.coalesce(*[F.when(length >= least, F.lit(most)) for least, most in sorted(LIMITS.items(), reverse=True)])
    return tested["evidence"] < limit


def _apart(base: Column, more: Column) -> Column:
    """Both lists of spans in order, without those of ``more`` that overlap one of ``base``: one
    pass from the end looks at the next base span, one from the start at those before."""
    def before_next(following: Column, span: Column) -> tuple[Column, Column, Column]:
        fixed = span["kind"] < 3
        return F.when(fixed, span["start"]).otherwise(following), span, fixed | (span["end"] <= following)

    def after_last(reach: Column, span: Column) -> tuple[Column, Column, Column]:
        fixed = span["kind"] < 3
        return F.when(fixed, F.greatest(reach, span["end"])).otherwise(reach), span, fixed | (reach <= span["start"])

    backward = _scan(F.reverse(F.array_sort(F.concat(base, more))), F.lit((1 << 31) - 1), _SPAN, before_next)
    return F.when(F.size(more) == 0, F.array_sort(base)).otherwise(_scan(F.reverse(backward), F.lit(0), _SPAN, after_last))


def secret_spans(text: str = "text") -> Column:
    """All spans of a text in order: those of the fixed patterns, and random strings apart from
    them. Null counts as empty."""
    base = F.concat(*[_found(text, kind) for kind in KINDS[:3]])
    passed = F.filter(_tested(_found(text, "random")), _looks_random)
    both = F.struct(base.alias("base"), F.transform(passed, lambda t: t["span"]).alias("more"))
    merged = _with(both, lambda x: _apart(x["base"], x["more"]))
    return F.when(F.col(text).isNotNull(), merged).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document: secrets by kind, a digest of the fixed patterns' spans, and all spans as
    ``kind:start:end`` in code points."""
    found = docs.select("doc_id", secret_spans(text).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    base = F.filter("found", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts[:3], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"), counts[3])


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every secret replaced by ``[secret]``; nothing else changes. Secrets that
    overlap are replaced as one."""
    def reach(at: Column, span: Column) -> tuple[Column, Column, Column]:
        end = F.greatest(at, span["end"])
        mark = F.when(span["start"] >= at, F.lit(REPLACEMENT)).otherwise(F.lit(""))
        return end, F.struct(span["start"].alias("start"), end.alias("end"), mark.alias("mark")), F.lit(True)

    def replaced(spans: Column) -> Column:
        """Each part of the list works on its own stretch of the text, up to the next part's start."""
        def stretch(part: Column, number: Column) -> Column:
            first = part[0]["start"]
            until = F.coalesce(F.get(spans, (number + 1) * FOLD)["start"], F.length(text))
            own = F.substring(F.col(text), first + 1, until - first)

            def piece(words: Column) -> Callable[[Column, Column], Column]:
                def one(span: Column, i: Column) -> Column:
                    after = F.coalesce(F.get(part, i + 1)["start"], until) - span["end"]
                    return F.concat(span["mark"], F.substring(words, span["end"] - first + 1, F.greatest(after, F.lit(0))))
                return one

            return _with(own, lambda words: F.array_join(F.transform(part, piece(words)), ""))

        return F.concat(F.substring(F.col(text), F.lit(1), spans[0]["start"]), F.array_join(F.transform(_parts(spans), stretch), ""))

    spans = _scan(secret_spans(text), F.lit(0), "struct<start:int,end:int,mark:string>", reach)
    masked = _with(spans, lambda x: F.when(F.size(x) > 0, replaced(x)).otherwise(F.col(text)))
    probe = "|".join(f"(?:{p})" for p, _ in PATTERNS.values())
    return docs.withColumn(text, F.when(F.col(text).rlike(probe), masked).otherwise(F.col(text)))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
