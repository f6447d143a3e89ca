"""Main text of web pages by removal of site templates.

Menus, notices and footers of a site recur on its pages; articles do not.
Every block element of a page is hashed with all it holds, Spark counts in how
many different contexts each hash occurs per host, and subtrees that recur on a good
part of the host's pages are deleted; a heading that some articles of a large
site share is not.  Copies of one page count as one context, whatever menus and
adverts come with them, so a page published many times keeps its article; paragraphs and headings inside an article are never
deleted.  Elements that say what they are (``nav``, ``footer``, an ``ad``
class) go as well, which covers hosts with few pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.storage import stored

MIN_CONTEXTS = 5
#: Part of a host's different articles that a template comes with.
MIN_SHARE = 0.3

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|iframe|svg)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.IGNORECASE | re.DOTALL)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike "
    "strong sub sup time tt u var td th".split())
#: A start tag ends an open element of these kinds.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "p"},
        "option": {"option"}}
PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd figcaption tr".split())
#: Elements that never hold article text.
NOT_TEXT = frozenset("head nav footer aside form button select dialog menu object canvas audio video".split())
#: Words in class, id or role that name such an element.
NAMED = re.compile(
    r"(?:^|[\s\"'_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|"
    r"comments?|replies|sidebar|menu|nav\w*|breadcrumbs?|related|recommended|share|sharing|social|newsletter|"
    r"subscribe|footer|contentinfo|complementary|search|login|toolbar|widget)(?=$|[\s\"'_-])", re.IGNORECASE)
NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)


class Page:
    """Block elements and text blocks of a page, markup errors included."""

    def __init__(self, html: str):
        self.html = html
        self.tags, self.starts, self.ends, self.parents, self.removed = [""], [0], [len(html)], [0], [False]
        self.blocks: list[tuple[int, str]] = []  # (element, text)
        stack, words = [0], []

        def flush():
            if words and (text := " ".join(unescape("".join(words)).split())):
                self.blocks.append((stack[-1], text))
            words.clear()

        def close_to(depth: int, at: int):
            for i in stack[depth:]:
                self.ends[i] = at
            del stack[depth:]

        for m in TOKEN.finditer(html):
            if m["text"]:
                words.append(m["text"])
                continue
            if not m["tag"]:
                continue
            tag = m["tag"].lower()
            if tag in INLINE:
                if tag in ("td", "th"):
                    words.append(" ")
                continue
            if tag == "br":
                words.append(" ")
                continue
            flush()
            if tag in VOID:
                continue
            if m["close"]:
                depth = next((d for d in range(len(stack) - 1, 0, -1) if self.tags[stack[d]] == tag), 0)
                if depth:
                    close_to(depth, m.end())
                continue
            ended = ENDS.get(tag, {"p"})
            if self.tags[stack[-1]] in ended:
                close_to(len(stack) - 1, m.start())
                if self.tags[stack[-1]] in ended and tag in ENDS:
                    close_to(len(stack) - 1, m.start())
            names = " ".join(n.strip("\"'") for n in NAME.findall(m["attrs"])) if m["attrs"] else ""
            self.tags.append(tag)
            self.starts.append(m.start())
            self.ends.append(len(html))
            self.parents.append(stack[-1])
            self.removed.append(tag in NOT_TEXT or bool(names and tag not in ("html", "body") and NAMED.search(names))
                                or bool(m["attrs"] and HIDDEN.search(m["attrs"])))
            stack.append(len(self.tags) - 1)
        flush()
        root = next((t for t in ("article", "main") if t in self.tags), None)
        #: Whether an element lies in the article (pages without one: anywhere).
        self.inside = [root is None]
        for tag, parent in zip(self.tags[1:], self.parents[1:], strict=True):
            self.inside.append(self.inside[parent] or tag == root)
        self.has_root = root is not None

    def subtrees(self) -> dict[int, int]:
        """64-bit hash by element, for elements that may belong to the site's template."""
        holds_root = {0}
        for i, tag in enumerate(self.tags):
            if tag in ("article", "main", "html", "body"):
                while i not in holds_root:
                    holds_root.add(i)
                    i = self.parents[i]
        return {i: int.from_bytes(blake2b(self.html[a:b].encode(), digest_size=8).digest(), "big", signed=True)
                for i, (tag, a, b) in enumerate(zip(self.tags, self.starts, self.ends, strict=True))
                if i not in holds_root and not (self.has_root and self.inside[i] and tag in PARAGRAPH)
                and tag != "head" and self.tags[self.parents[i]] not in ("ul", "ol", "head")}

    def context(self) -> int:
        """Hash of the page's text without the elements that say they are no article text."""
        return int.from_bytes(blake2b(self.text().encode(), digest_size=8).digest(), "big", signed=True)

    def text(self, template: frozenset[int] = frozenset()) -> str:
        """Article text without the subtrees whose hashes are in ``template``."""
        hashes = self.subtrees() if template else {}
        gone = [False]
        for i in range(1, len(self.tags)):
            gone.append(gone[self.parents[i]] or self.removed[i] or hashes.get(i) in template)
        return "\n".join(t for i, t in self.blocks if self.inside[i] and not gone[i])


def extract_main_text(pages: DataFrame, min_contexts: int = MIN_CONTEXTS, min_share: float = MIN_SHARE) -> DataFrame:
    """``pages`` (page_id, url, html) with text and n_chars instead of html.

    Blocks stand in page order, one per line.  Null html counts as empty and
    gives an empty text; pages without a url share one host.  Repeated rows
    stay.  A subtree is template when at least ``min_contexts`` different articles
    of its host come with it, and ``min_share`` of all its different articles.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                         F.xxhash64("page_id", "url", "html").alias("page_key"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parsed = [Page(h) for h in batch["html"]]
            yield pd.DataFrame({"page_key": batch["page_key"], "host": batch["host"],
                                "context": [p.context() for p in parsed],
                                "subtrees": [list(set(p.subtrees().values())) for p in parsed]})

    parsed = stored(keyed.select("page_key", host.alias("host"), "html")
                    .mapInPandas(hashed, "page_key long, host string, context long, subtrees array<long>"), "subtrees")
    subtrees = parsed.select("page_key", "host", "context", F.explode("subtrees").alias("subtree"))
    articles = parsed.select("host", "context").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("articles"))
    template = (subtrees.select("host", "subtree", "context").distinct().groupBy("host", "subtree")
                .agg(F.count(F.lit(1)).alias("contexts")).where(F.col("contexts") >= min_contexts)
                .join(articles, "host").where(F.col("contexts") >= min_share * F.col("articles")))
    # As many hashes per page as it has block elements.
    of_page = (subtrees.join(template, ["host", "subtree"], "left_semi")
               .groupBy("page_key").agg(F.collect_set("subtree").alias("template")))

    @F.pandas_udf("string")
    def text(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([Page(h).text(frozenset(() if t is None else t)) for h, t in
                          zip(html, template, strict=True)], dtype=object)

    return (keyed.join(of_page, "page_key", "left")
            .select("page_id", "url", text("html", "template").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
