"""Main text of web pages, with the help of a style tree per site.

The pages of a site share a template. Their DOMs are merged by host: one node per element
path, with the child structures (presentation) and texts (content) that the pages show
there. A node whose structure and text hardly vary from page to page carries no
information, so its importance, the mean of the two normalized entropies, is low and the
branch is removed from each page (after Yi, Liu and Li, 2003). Pages of a host with equal
text count once, as copies of an article are still articles. Elements whose markup says
what they are, such as ``nav`` or ``class="ad"``, are removed on any page. Some names, such as
``related`` or ``notice``, also occur in articles; there the element must be mostly links.

``article`` and ``main`` mark the main element. A branch around it is judged without it and
never takes it along, and branches inside are removed only while they hold less than half
of its text. Beside a main element only branches known to carry information are kept; a
host with few pages has none.

Text is given block by block: character references decoded, white space made single
spaces, blocks joined by one line feed. Null and empty pages give empty text. Rows are
handled one by one, so repeated ones are kept; pages without a url share one tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmart.session import new_work_dir

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements by their meaning in the HTML standard.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style title textarea noscript iframe template noframes xmp".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre"
    " section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = set("div section table ul ol dl td figure blockquote center".split())
MAIN = {"article", "main"}
FURNITURE = set("nav footer aside form head menu dialog button select svg canvas object".split())
# An open element that the start of another one ends, unless a list or table lies between.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Words in class, id or role that name page furniture wherever it stands.
NAMED = set(
    "ad ads advert adverts advertisement sponsored sponsor comment comments disqus cookie cookies"
    " consent popup modal newsletter breadcrumb breadcrumbs pagination navigation navbar contentinfo"
    " complementary nav menu sidebar footer header banner".split()
)
# Words that an article may use for its own parts, too: there, only many links tell furniture.
UNSURE = set("notice alert share sharing social related search promo subscribe header banner".split())
# Words that may stand beside those; a name with any other word, like related-work, means something else.
PLAIN = set(
    "area articles bar block body bottom box button buttons col column container content count form group"
    " icon icons inline inner item items left link links list main outer page panel posts primary right row"
    " secondary section site slot stories text title top unit up sign signup widget widgets wrap wrapper".split()
)
ARTICLE = set("article content main post entry story text body".split())


@dataclass
class Element:
    tag: str
    path: str
    removed: bool
    inside: bool
    noise: bool = False
    kept: bool = False
    part: bool = False  # of an article, by its place or its name
    linked: bool = False
    unsure: Element | None = None  # the nearest element around it whose name alone can't tell
    around: Element | None = None  # for such an element: the next one around it
    chars: int = 0
    linked_chars: int = 0
    children: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)


def role(tag: str, attributes: str, inside: bool) -> tuple[bool, bool]:
    """Whether an element is page furniture, and whether it is if most of its text is links.

    ``inside`` tells that it is part of an article. A name counts if all its words fit: in
    ``post-share-enabled`` or ``social-history`` they don't.
    """
    if tag in ("html", "body") or tag in MAIN:
        return False, False
    if tag in FURNITURE or (tag == "header" and not inside):
        return True, False
    unsure = False
    for values in ATTRIBUTE.findall(attributes):
        for name in "".join(values).split():
            words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
            if words & (NAMED | UNSURE) and words <= NAMED | UNSURE | PLAIN:
                if not inside or words & (NAMED - UNSURE):
                    return True, False
                unsure = True
    return False, unsure


def is_article_part(attributes: str) -> bool:
    """Whether a class or id says that the element holds an article's text, like entry-content."""
    names = " ".join("".join(v) for v in ATTRIBUTE.findall(attributes)).split()
    return any(len(w := re.split(r"[^a-z]+", n.lower())) > 1 and set(w) <= ARTICLE for n in names) or "article" in names


def walk(
    html: str, noise: frozenset[str] = frozenset(), telling: frozenset[str] = frozenset()
) -> tuple[str, list[tuple[str, bool, int, int]]]:
    """The text of a page without ``noise`` paths, and its open nodes for the style tree.

    ``telling`` paths are kept beside a main element. An open node is a container whose
    markup does not tell its role: (path, inside the main element, structure hash, text hash).
    """
    stack = [Element("", "", False, False)]
    blocks: list[tuple[Element, str]] = []
    nodes: list[tuple[str, bool, int, int]] = []
    line: list[str] = []
    has_main = False

    def end_block() -> None:
        if line:
            if text := " ".join("".join(line).split()):
                blocks.append((stack[-1], text))
                for element in stack:
                    if element.inside == stack[-1].inside:
                        element.text.append(text)
            line.clear()

    def close(to: int) -> None:
        end_block()
        while len(stack) > to:
            e = stack.pop()
            if e.tag in CONTAINERS and e.text and not e.removed:
                nodes.append((e.path, e.inside, crc32(" ".join(e.children).encode()), crc32("\n".join(e.text).encode())))

    def say(text: str) -> None:
        if text and not stack[-1].removed:
            line.append(text := unescape(text))
            element = stack[-1].unsure
            while element:
                n = len(text.strip())
                element.chars += n
                element.linked_chars += n * stack[-1].linked
                element = element.around

    def is_link_list(element: Element) -> bool:
        found = element.unsure
        while found and 2 * found.linked_chars < found.chars:
            found = found.around
        return found is not None

    at = 0
    while m := TAG.search(html, at):
        say(html[at : m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if m[1] or m[4]:
            found = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if found and tag in BLOCKS:
                close(found)
            elif found and (found == len(stack) - 1 or stack[found].removed > stack[found - 1].removed):
                # The end of removed inline content, such as an icon, also ends what was left open in it.
                del stack[found:]
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            say(" ")
        if tag in BLOCKS:
            end_block()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p" or stack[i].tag in ENDED_BY.get(tag, ()):
                    close(i)
                    break
                if stack[i].tag in BLOCKS:
                    break
        parent, attributes = stack[-1], m[3] or ""
        if tag in VOID or (attributes.endswith("/") and tag not in BLOCKS):
            continue
        has_main |= tag in MAIN and not parent.removed
        inside = parent.inside or tag in MAIN
        if tag in BLOCKS:
            names = " ".join("".join(v) for v in ATTRIBUTE.findall(attributes))
            path = f"{parent.path}/{tag}.{names}" if names else f"{parent.path}/{tag}"
            parent.children.append(tag)
        else:
            path = parent.path
        part = parent.part or inside or is_article_part(attributes)
        furniture, unsure = role(tag, attributes, part)
        removed = parent.removed or furniture
        poor = (parent.noise and parent.inside == inside) or path in noise
        kept = path in telling if tag in CONTAINERS else parent.kept
        element = Element(tag, path, removed, inside, poor, kept, part, parent.linked or tag == "a", parent.unsure)
        if unsure:
            element.unsure, element.around = element, parent.unsure
        stack.append(element)
    say(html[at:])
    close(1)
    blocks = [(e, text) for e, text in blocks if not is_link_list(e)]
    main = [(e.noise, len(text)) for e, text in blocks if e.inside]
    whole = 2 * sum(n for poor, n in main if poor) >= sum(n for _, n in main)
    chosen = lambda e: (whole or not e.noise) if e.inside else not e.noise and (e.kept or not has_main)
    return "\n".join(text for e, text in blocks if chosen(e)), nodes


def style_tree_noise(
    pages: DataFrame, url: str = "url", html: str = "html", least_pages: int = 4, importance: float = 0.3
) -> DataFrame:
    """Per host, the paths whose structure and text say too little, and the others outside
    main elements: (host, noise, telling)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set = set()
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text, nodes = walk(page or "")
                seen.update((host, crc32(text.encode("utf-8", "replace")), *node) for node in nodes)
            rows = list(seen)
            names = ["host", "page", "path", "inside", "structure", "content"]
            types = [pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names
            )

    schema = "host string, page long, path string, inside boolean, structure long, content long"
    nodes = (
        pages.select(host_of(url), html).mapInArrow(count, schema).distinct()
        .groupBy("host", "path", "inside", "structure", "content").agg(F.count(F.lit(1)).alias("n"))
    )

    def entropy(column: str) -> DataFrame:
        """0 where all pages show the same, 1 where each shows its own."""
        counts = nodes.groupBy("host", "path", "inside", column).agg(F.sum("n").alias("n"))
        total = F.sum("n")
        spread = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
        return counts.groupBy("host", "path", "inside").agg(total.alias("pages"), F.try_divide(spread, F.log(total)).alias(column))

    merged = entropy("structure").join(entropy("content").drop("pages"), ["host", "path", "inside"])
    poor = (F.col("structure") + F.col("content")) / 2 < importance
    # Articles may share one structure, so inside them the text must repeat as well.
    poor &= ~F.col("inside") | (F.col("content") < importance)
    return merged.where(F.col("pages") >= least_pages).groupBy("host").agg(
        F.collect_set(F.when(poor, F.col("path"))).alias("noise"),
        F.collect_set(F.when(~poor & ~F.col("inside"), F.col("path"))).alias("telling"),
    )


def host_of(url: str):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit("")).alias("host")


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of every page. ``pages`` is read twice."""
    kept = [c for c in (pages.columns if keep is None else keep) if c != "text"]
    schema = pages.select(*kept).schema.add("text", "string")
    hosts = pages.select(*(F.col(c).alias(f"__{i}") for i, c in enumerate(kept)), F.col(html).alias("__html"), host_of(url))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns[len(kept) :]))
            texts = [walk(page or "", frozenset(noise or ()), frozenset(telling or ()))[0] for page, noise, telling in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(texts, pa.string())], names=schema.names)

    # Stored first, so that Spark knows its size: a small table is broadcast, and a large
    # one joined with splitting of hosts that have very many pages.
    spark = pages.sparkSession
    stored = f"{new_work_dir(spark, 'site-noise')}/noise"
    style_tree_noise(pages, url, html).write.parquet(stored)
    joined = hosts.join(spark.read.parquet(stored), "host", "left")
    return joined.select(*(f"__{i}" for i in range(len(kept))), "__html", "noise", "telling").mapInArrow(run, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_text(pages, keep=["page_id", "url"]).withColumn("n_chars", F.char_length("text").cast("long"))
