"""Main text of web pages by wrapper induction.

A page is parsed into a tree of block elements in which repeated siblings share one node, so
pages made from one template have equal or nearly equal trees. Trees of the same host are
aligned by simple tree matching. A node with the same text on most of the host's distinct pages
belongs to the template; the others are slots, and their text is the page's content. What a node's
name and class say (menu, footer, advert, ...) rules out slots that vary but are not content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.llm.shared import stored

MIN_PAGES = 8  # fewer distinct pages of a host cannot show what is constant
MOST = 0.5  # a node is part of the template when one text covers more than this share of its pages

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
RAW = frozenset("script style noscript template textarea title iframe svg select button object".split())
VOID = frozenset("hr".split())
# Blocks that end when the next of their kind, or a block around them, begins.
CLOSED_BY = {
    "p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
}
LEAVES_OPEN = frozenset("ul ol dl table".split())
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog fieldset".split())
# A form or a block with such a name can also wrap the whole page; then it says nothing.
NEVER_WRAPS = frozenset("nav header footer aside menu dialog".split())
ARTICLES = frozenset(["article", "main"])
WHOLE_PAGE = 0.9  # share of a page's text that only a wrapper holds, on pages without an article element
DEEPEST = 64  # blocks nested deeper share the node of this level
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav\w*|"
    r"newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^<>]*+>", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class _Aside:
    """An element that its tag or name sets aside, unless it turns out to wrap the article."""

    def __init__(self, may_wrap: bool, around: _Aside | None) -> None:
        self.may_wrap, self.around = may_wrap, around
        self.has_article, self.size, self.out = False, 0, False


def page_blocks(page: str) -> list[tuple[tuple[str, ...], bool, str]]:
    """Blocks of text in page order: the path of their element, whether it is set aside by tag or
    name, and the text with character references decoded and white space collapsed.

    An article's own header belongs to it. The body's name never counts, nor that of a block or
    form around the article or around nearly all text.
    """
    stack: list[tuple[str, str, _Aside | None]] = [("html", "html", None)]  # tag, node name, set aside
    opened: Counter[str] = Counter()
    asides: list[_Aside] = []
    found: list[tuple[tuple[str, ...], _Aside | None, str]] = []
    held: list[str] = []
    at, end_raw, articles = 0, None, 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            if stack[-1][2]:
                stack[-1][2].size += len(text)
            found.append((tuple(s[1] for s in stack[:DEEPEST]), stack[-1][2], text))

    def close(level: int) -> None:
        opened.subtract(s[0] for s in stack[level:])
        del stack[level:]

    for token in _TOKEN.finditer(page):
        closing, tag, rest = token[1], (token[2] or "").lower(), token[3] or ""
        if end_raw:
            if closing and tag == end_raw:
                end_raw, at = None, token.end()
            continue
        held.append(page[at: token.start()])
        at = token.end()
        if not tag:
            continue
        if tag == "br":
            held.append(" ")
        elif tag in RAW:
            if not closing and not rest.endswith("/"):
                end_raw = tag
        elif tag == "head":
            flush()
        elif tag in BLOCKS:
            flush()
            if closing:
                if opened[tag]:
                    close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
                continue
            if tag == "body":
                close(1)
            may_end = any(opened[other] and tag in ends for other, ends in CLOSED_BY.items())
            for i in range(len(stack) - 1, 0, -1) if may_end else ():
                if tag in CLOSED_BY.get(stack[i][0], ()):
                    close(i)
                    break
                if stack[i][0] in LEAVES_OPEN:
                    break
            if tag not in VOID:
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(rest)) if rest else ""
                named = bool(names and tag != "body" and ASIDE_NAMES.search(names))
                own_header = tag == "header" and any(opened[t] for t in ARTICLES)
                around = stack[-1][2]
                if tag in ARTICLES and not named:
                    articles += 1
                    if around:
                        around.has_article = True
                if named or (tag in ASIDE_TAGS and not own_header):
                    around = _Aside(tag not in NEVER_WRAPS, around)
                    asides.append(around)
                stack.append((tag, f"{tag}.{names}" if names else tag, around))
                opened[tag] += 1
    if not end_raw:
        held.append(page[at:])
        flush()
    whole = sum(len(text) for *_, text in found)

    for aside in reversed(asides):  # inner elements come later
        if aside.around:
            aside.around.size += aside.size
            aside.around.has_article |= aside.has_article
    for aside in asides:
        wraps = aside.may_wrap and (aside.has_article or (not articles and aside.size >= WHOLE_PAGE * whole))
        aside.out = not wraps or (aside.around is not None and aside.around.out)
    return [(path, aside is not None and aside.out, text) for path, aside, text in found]


Tree = tuple  # (name, children)


def page_tree(paths: tuple[tuple[str, ...], ...]) -> Tree:
    """The tree of distinct paths: repeated siblings are one node."""
    nodes: dict = {}
    for path in paths:
        level = nodes
        for name in path:
            level = level.setdefault(name, {})

    def build(name: str, children: dict) -> Tree:
        return name, tuple(build(n, c) for n, c in children.items())

    return build("", nodes)


def match_trees(a: Tree, b: Tree, known: dict) -> tuple[int, tuple[tuple[tuple[str, ...], tuple[str, ...]], ...]]:
    """Simple tree matching: the most nodes of ``a`` and ``b`` that pair up with their order and
    parents kept, and the pairs of paths. Nodes pair when their tags are equal. ``known`` keeps
    the results of subtrees."""
    if (a, b) in known:
        return known[a, b]
    if a[0].partition(".")[0] != b[0].partition(".")[0]:
        return 0, ()
    left, right = a[1], b[1]
    best = [[(0, ())] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left, 1):
        for j, y in enumerate(right, 1):
            size, pairs = match_trees(x, y, known)
            together = (best[i - 1][j - 1][0] + size, best[i - 1][j - 1][1] + pairs)
            best[i][j] = max(best[i - 1][j], best[i][j - 1], together, key=lambda m: m[0])
    size, pairs = best[-1][-1]
    known[a, b] = size + 1, (((a[0],), (b[0],)), *(((a[0], *p), (b[0], *q)) for p, q in pairs))
    return known[a, b]


def _host() -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page: a hash of all its texts and their places, its tree, and a hash of each node's text."""
    for batch in batches:
        rows = []
        for host, page in zip(batch["host"].to_pylist(), batch["html"]):
            texts: dict[tuple[str, ...], list[str]] = {}
            for path, aside, text in page_blocks(page.as_py() or ""):
                if not aside:
                    texts.setdefault(path, []).append(text)
            if texts:
                tree = "\n".join("\t".join(p) for p in texts)
                prints = [xxhash.xxh64_intdigest(" ".join(parts)) - (1 << 63) for parts in texts.values()]
                whole = xxhash.xxh64_intdigest(f"{tree}\n{prints}") - (1 << 63)
                rows.append((host, whole, tree, prints))
        types = [pa.string(), pa.int64(), pa.string(), pa.list_(pa.int64())]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays(columns, ["host", "page", "tree", "prints"])


def _align(trees: pa.Array, mains: pa.Array, paths: pa.Array) -> pa.Array:
    """The path in the host's main tree that each path of another tree pairs with."""
    known: dict = {}

    def pairs(tree: str, main: str) -> dict:
        a, b = (page_tree(tuple(tuple(p.split("\t")) for p in t.split("\n"))) for t in (tree, main))
        return dict(match_trees(a, b, known)[1])

    cached, out = lru_cache(maxsize=2000)(pairs), []
    for tree, main, path in zip(trees.to_pylist(), mains.to_pylist(), paths.to_pylist()):
        if tree == main:
            out.append(path)
            continue
        found = cached(tree, main).get(("", *path.split("\t")))
        out.append("\t".join(found[1:]) if found else path)
    return pa.array(out, pa.string())


def host_templates(pages: DataFrame) -> DataFrame:
    """Constant nodes per host and tree: ``host``, ``tree`` and ``constant``, their paths.

    Pages with the same texts in the same places count once, so copies under many addresses weigh
    no more than one page.
    """
    nodes = pages.select(_host().alias("host"), F.col("html").cast("string")).mapInArrow(_nodes, "host string, page bigint, tree string, prints array<bigint>")
    distinct = stored(nodes.dropDuplicates(["host", "page"]), "distinct-pages").withColumn("layout", F.xxhash64("tree"))
    trees = distinct.groupBy("host", "layout", "tree").agg(F.count("*").alias("pages"))
    mains = trees.groupBy("host").agg(F.max(F.struct("pages", "tree"))["tree"].alias("main"))
    paths = trees.join(mains, "host").select("host", "layout", "tree", "main", F.posexplode(F.split("tree", "\n")).alias("place", "path"))
    aligned = paths.withColumn("node", F.arrow_udf(_align, "string")("tree", "main", "path"))
    texts = distinct.select("host", "layout", F.posexplode("prints").alias("place", "print")).groupBy("host", "layout", "place", "print").agg(F.count("*").alias("pages"))
    placed = texts.join(aligned.select("host", "layout", "place", "node"), ["host", "layout", "place"])
    covered = placed.groupBy("host", "node", "print").agg(F.sum("pages").alias("pages"))
    constant = covered.groupBy("host", "node").agg(F.sum("pages").alias("n"), F.max("pages").alias("most"))
    constant = constant.filter((F.col("n") >= MIN_PAGES) & (F.col("most") > F.col("n") * MOST)).select("host", "node")
    return aligned.join(constant, ["host", "node"]).groupBy("host").agg(F.collect_set(F.concat_ws("\n\n", "tree", "path")).alias("constant"))


def _content(pages: pa.Array, constants: pa.Array) -> pa.Array:
    sets = lru_cache(maxsize=1000)(frozenset)
    out = []
    for page, constant in zip(pages, constants):
        blocks = [(path, text) for path, aside, text in page_blocks(page.as_py() or "") if not aside]
        known = sets(tuple(constant.as_py() or ()))
        if known:
            tree = "\n".join("\t".join(p) for p in dict.fromkeys(path for path, _ in blocks))
            blocks = [(path, text) for path, text in blocks if f"{tree}\n\n" + "\t".join(path) not in known]
        out.append(" ".join(text for _, text in blocks))
    return pa.array(out, pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length in code points, for every page.

    Blocks are joined in page order by one space. A null or empty page has empty text; pages
    without a readable host are one group of their own.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), _host().alias("host"))
    joined = rows.join(stored(host_templates(pages), "host-templates"), "host", "left")
    texts = joined.select("page_id", "url", F.arrow_udf(_content, "string")("html", "constant").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
