"""Main text of web pages, through the template that pages of one host share.

A token is a container element with its path, such as ``html>body>div.content``,
or a block of text at its path. Its occurrence vector says how often it stands on
each page of a host. Tokens with equal vectors form an equivalence class; the class
of ``body``, whose members stand exactly once on the same pages, is the skeleton of
the template, and its members nest by their paths. Its texts are notices and labels
of the site, if at least three different pages show them. One is left out where it
fills a ``div`` of its own; beside other text, as a heading or a paragraph, it belongs to
the article. Where more than half of a host's text is the template's, its pages are
versions of one article and all of it stays.

The slot that holds the article is chosen once for a host: an ``article`` or
``main`` element of the skeleton, else the innermost element with all the text that
is neither the template's nor in menus, adverts and the like. Names such as
``sidebar`` exclude an element inside the slot, never one that holds the slot. A
``section`` of an article goes only for names of adverts, sign-up boxes and comments.

Vectors are never built. Each page adds a hash of itself times the count, and
equal sums mean equal vectors, so a host of any size is summed up in parts.

From the chosen slot come all blocks of text but those in menus, headers,
footers, sidebars, notices, adverts, forms, comments and scripts; headings inside
a header stay. Character references are decoded, white space in a block becomes
one space, and blocks are joined by line breaks. A page without the host's slot
uses the slot that its own markup suggests, and one with nothing but template text
keeps that. Null and empty pages give empty text;
repeated rows give equal texts, and a null address counts as one host.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from feedlab.session import fresh_subdir
from feedlab.sources.tables import load

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)"
                 r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*>)", re.DOTALL)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is not text of the page.
SILENT = frozenset("script style title noscript template svg iframe canvas object textarea select head".split())
CONTAINERS = frozenset("html body main article section div td center".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = CONTAINERS | HEADINGS | frozenset(
    "p ul ol li dl dt dd table tr th thead tbody tfoot caption blockquote pre figure figcaption hr address details summary "
    "nav header footer aside form fieldset legend menu dialog".split())
# Elements, and words in class, id or role, that mark what surrounds an article.
AROUND = frozenset("nav header footer aside form menu dialog button".split())
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner sidebar cookie cookies consent notice alert "
    "newsletter subscribe comment comments respond disqus share sharing social menu nav navbar navigation breadcrumb "
    "breadcrumbs header footer popup modal related widget login signup search complementary contentinfo".split())
COMMENT_WORDS = frozenset("comment comments respond disqus".split())
SECTION_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent newsletter subscribe signup login".split())
DIVISION = re.compile(r"(^|>)(div|td|center)\b[^>]*$")  # last step of a path
# Ends of path steps: what surrounds an article, and comments.
MARKED, COMMENTS = "!", "!!"
SLOTS = ArrayType(StructType().add("path", StringType()).add("mark", LongType()).add("count", LongType()).add("chars", LongType()))
TEMPLATE = StructType().add("slot", StringType()).add("texts", ArrayType(LongType()))


def blocks_of(page: str | None):
    """(path of containers, text, box) of each block of a page, and (path, None, box) where a container starts.

    Boxes number the containers of a page; 0 is outside of all.
    """
    page = page or ""
    stack: list[tuple[str, str, int]] = []  # tag, path, box
    parts: list[str] = []
    at, path, boxes = 0, "", 0

    def flush():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        return text

    def box():
        return stack[-1][2] if stack else 0

    while True:
        m = TAG.search(page, at)
        parts.append(page[at:m.start() if m else len(page)])
        if not m:
            break
        at, name = m.end(), (m.group(2) or "").lower()
        if not name:
            continue
        closing = bool(m.group(1))
        if name not in BLOCKS and name not in AROUND and name not in SILENT:
            if name == "br":
                parts.append(" ")
            elif name == "annotation" and not closing:  # a formula's source, beside its signs
                end = re.compile(r"</annotation\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else at
            continue
        if text := flush():
            yield path, text, box()
        if name in SILENT and not closing:
            if name == "head":
                continue
            end = re.compile(f"</{name}\\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name in HEADINGS:
            # A header's headings belong to the article if the header stands inside one.
            inside = stack and stack[-1][0] == "header" and "article" in stack[-1][1]
            path = stack[-1][1].rpartition(">")[0] if inside and not closing else stack[-1][1] if stack else ""
        elif name in CONTAINERS or name in AROUND:
            if closing:
                if any(t == name for t, _, _ in stack):
                    while stack.pop()[0] != name:
                        pass
            else:
                words = NAMED.findall(m.group(3))
                names = [w for v in words for w in NAME_WORD.findall(v)]
                plain = {w.lower() for w in names}
                marks = COMMENT_WORDS if name in ("html", "body", "main", "article") else AROUND_WORDS
                if name == "section" and any(t in ("main", "article") for t, _, _ in stack):
                    marks = SECTION_WORDS
                label = ".".join([name, *sorted({v.strip("\"'").split(" ")[0] for v in words if not re.search(r"\d", v)})])
                label = label.replace(">", "").rstrip("!") + (
                    COMMENTS if plain & COMMENT_WORDS else MARKED if name in AROUND or plain & marks else "")
                boxes += 1
                stack.append((name, f"{stack[-1][1]}>{label}" if stack else label, boxes))
            path = stack[-1][1] if stack else ""
            if not closing:
                yield path, None, box()
    if text := flush():
        yield path, text, box()


def holders(path: str):
    """The containers that a text at ``path`` counts for: up to the first that surrounds articles."""
    while path:
        yield path
        path = "" if path.endswith(MARKED) else path.rpartition(">")[0]


def text_mark(path: str, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\n{text}") >> 1


def slots_of(blocks: list[tuple[str, str | None, int]]) -> dict[tuple[str, int | None], list[int]]:
    """Times that each container (path, None) and text (path, mark) occurs in a page, and its characters."""
    found: dict[tuple[str, int | None], list[int]] = {}
    for path, text, _ in blocks:
        if text is None:
            found.setdefault((path, None), [0, 0])[0] += 1
            continue
        token = found.setdefault((path, text_mark(path, text)), [0, 0])
        token[0] += 1
        token[1] += len(text)
        for holder in holders(path):
            found.setdefault((holder, None), [0, 0])[1] += len(text)
    return found


def article_slot(slots: list[tuple[str, int | None, int]]) -> str:
    """Path of the article among skeleton tokens (path, mark, characters); texts among them are the template's."""
    chars = {p: c for p, mark, c in slots if mark is None}
    for path, mark, c in slots:
        for holder in holders(path) if mark is not None else ():
            if holder in chars:
                chars[holder] -= c
    left = {p: c for p, c in chars.items() if c > 0 and COMMENTS not in p}
    if not left:
        return ""
    named = [(MARKED not in p, c, -p.count(">"), p) for p, c in left.items() if re.match(r"(article|main)\b", p.rpartition(">")[2])]
    if named:
        return max(named)[3]
    # The innermost element with all the text of the part that has most.
    most = max(left.values())
    return max((p.count(">"), p) for p, c in left.items() if c == most)[1]


def site_tokens(tokens: list[tuple[str, int | None, int]]) -> list[tuple[str, int | None, int]]:
    """Skeleton tokens without the texts, if these make up more than half of all text that is not marked as surroundings."""
    everything = max((c for _, mark, c in tokens if mark is None), default=0)
    repeated = sum(c for p, mark, c in tokens if mark is not None and MARKED not in p)
    return [t for t in tokens if t[1] is None] if 2 * repeated > everything else tokens


def main_text(page: str | None, slot: str | None, template: list[int] | None = None) -> str:
    """Text of the blocks in ``slot``, or in the page's own best slot if it has no such element."""
    found, known = list(blocks_of(page)), set(template or ())
    texts = [b for b in found if b[1]]
    # Boxes with text of the page's own, or that are no plain division: their texts all stay.
    own_boxes = {b for p, t, b in texts if not known or not DIVISION.search(p) or text_mark(p, t) not in known}

    def inside(slot, boxes):
        start = f"{slot}>" if slot else ""
        return [t for p, t, b in texts if (p == slot or p.startswith(start) and MARKED not in p[len(start):])
                and (boxes is None or b in boxes)]

    if slot and (kept := inside(slot, own_boxes)):
        return "\n".join(kept)
    own = article_slot([(p, None, c) for (p, mark), (n, c) in slots_of(
        [b for b in found if b[1] is None or b[2] in own_boxes]).items() if n == 1 and mark is None])
    return "\n".join(inside(own, own_boxes) or inside(slot or own, None) or inside(own, None))


@F.arrow_udf(SLOTS)
def _slots(pages: pa.Array) -> pa.Array:
    kind = pa.struct([("path", pa.string()), ("mark", pa.int64()), ("count", pa.int64()), ("chars", pa.int64())])
    return pa.array([[{"path": p, "mark": mark, "count": n, "chars": c}
                      for (p, mark), (n, c) in slots_of(blocks_of(x.as_py())).items()] for x in pages], pa.list_(kind))


@F.arrow_udf(TEMPLATE)
def _choice(slots: pa.Array) -> pa.Array:
    rows = []
    for x in slots:
        tokens = site_tokens([(s["path"], s["mark"], s["chars"]) for s in x.as_py() or []])
        rows.append({"slot": article_slot(tokens), "texts": [mark for _, mark, _ in tokens if mark is not None]})
    return pa.array(rows, pa.struct([("slot", pa.string()), ("texts", pa.list_(pa.int64()))]))


@F.arrow_udf(StringType())
def _texts(pages: pa.Array, slots: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py(), s.as_py(), t.as_py()) for p, s, t in zip(pages, slots, templates)], pa.string())


def host_slots(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """(host, slot, texts): where the pages of each host keep their article, and marks of the template's texts."""
    tokens = pages.select(_host(url).alias("host"), F.xxhash64(url, page).alias("page"),
                          F.pmod(F.xxhash64(page), F.lit(64)).cast("int").alias("content"), F.explode(_slots(page)).alias("s"))
    # Sums wrap around in 32 of 64 bits, so that no sum overflows below four billion pages.
    vector = F.sum(F.shiftrightunsigned("page", 32) * F.col("s.count"))
    # Three bits set mean three different pages at least; copies of one page set one bit.
    contents = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("content"))))
    summed = tokens.groupBy("host", "s.path", "s.mark").agg(
        contents.alias("contents"),
        vector.alias("vector"), F.sum("s.count").alias("count"), F.count(F.lit(1)).alias("pages"), F.sum("s.chars").alias("chars"))
    root = summed.filter(F.col("mark").isNull() & F.col("path").rlike(r"^(html[^>]*>)?body[^>]*$")).groupBy("host").agg(
        F.max_by("vector", F.struct("pages", "path")).alias("body"))
    skeleton = summed.filter(F.col("count") == F.col("pages")).join(root, "host").filter(
        (F.col("vector") == F.col("body")) & (F.col("mark").isNull() | (F.col("contents") >= 3)))
    # A skeleton has as many tokens as one page at most.
    return skeleton.groupBy("host").agg(F.collect_list(F.struct("path", "mark", "chars")).alias("slots")).select(
        "host", _choice("slots").alias("t")).select("host", "t.*")


def _host(url: str):
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def extract(pages: DataFrame, page: str = "html", url: str = "url", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``out``."""
    spark = pages.sparkSession
    path = fresh_subdir(spark, "templates")
    host_slots(pages, page, url).select(F.col("host").alias("_host"), F.col("slot").alias("_slot"), F.col("texts").alias("_template")).write.parquet(path)
    # Stored first, so that Spark knows its size and broadcasts it only if it is small.
    template = spark.read.parquet(path)
    joined = pages.withColumn("_at", _host(url)).join(template, F.col("_at") == F.col("_host"), "left")
    return joined.withColumn(out, _texts(F.col(page), F.col("_slot"), F.col("_template"))).drop("_at", "_host", "_slot", "_template")


def page_text_query(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    found = extract(load(spark, base, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
