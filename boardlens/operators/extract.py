"""Extraction of index rows and article bodies from stored board pages.

HTML has no native Spark reader (``xpath`` needs well-formed XML), so pages
are parsed in ``mapInArrow`` with the standard library's lenient
``html.parser``.  Elements open and close as in browsers: entities are decoded,
void elements never open, others do even if written ``<span/>``, a block ends an
open paragraph, unclosed elements run to the end of the document, and a stray
end tag closes nothing that lies around the block it stands in.  Each task parses its own pages; only the
few extracted fields come back to the JVM, and every later step (dates,
links, joins, the walk) is native.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.operators.batches import in_parts

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}
# HTML's blocks, which end an open paragraph.
BLOCKS = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
          "hr", "li", "listing", "main", "menu", "nav", "ol", "p", "plaintext", "pre", "search", "section", "summary",
          "table", "ul", "xmp"}
# Elements that no end tag inside them reaches beyond.
SCOPES = {"applet", "caption", "html", "marquee", "object", "table", "td", "template", "th"}


class Node:
    """An element; it doesn't know its parent, so that a page's tree is freed as soon as it is read."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag, self.attrs, self.children = tag, attrs, []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def elements(self) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node)]

    def texts(self) -> list[str]:
        return [c for c in self.children if isinstance(c, str)]

    def first_text(self) -> str | None:
        t = self.texts()
        return t[0] if t else None

    def text(self) -> str:
        """All text inside the element, in document order."""
        out, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self) -> Iterator["Node"]:
        """Descendant elements in document order."""
        stack = list(reversed(self.elements()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))

    def find_all(self, tag: str | None = None, cls: str | None = None, id_: str | None = None) -> Iterator["Node"]:
        for n in self.iter():
            if (tag is None or n.tag == tag) and (cls is None or cls in n.classes()) \
                    and (id_ is None or n.attrs.get("id") == id_):
                yield n

    def find(self, tag=None, cls=None, id_=None) -> "Node | None":
        return next(self.find_all(tag, cls, id_), None)

    def select(self, *steps: tuple) -> "Node | None":
        """First match of a descendant chain like ``("div", "meta"), ("div", "author")``."""
        def walk(node, rest):
            if not rest:
                return node
            tag, cls = rest[0]
            for n in node.find_all(tag, cls):
                hit = walk(n, rest[1:])
                if hit is not None:
                    return hit
            return None
        return walk(self, list(steps))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def close_nearest(self, tag: str, barriers: set[str]) -> bool:
        """Close the innermost open element of this name, unless a barrier lies in it."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return True
            if self.stack[i].tag in barriers:
                break
        return False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.close_nearest("p", SCOPES | {"button"})
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("body", "html"):  # what follows still belongs to the open elements
            return
        barriers = SCOPES if tag in BLOCKS | SCOPES else SCOPES | BLOCKS | {"body", "button"}
        if not self.close_nearest(tag, barriers - {tag}) and tag == "p":
            self.stack[-1].children.append(Node("p", {}))

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):  # a bare "<" makes the parser hand over text in parts
            children[-1] += data
        else:
            children.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(Node("#comment", {}))


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    if re.match("<[A-Za-z/!?]", builder.rawdata):  # the page ends inside a tag or comment, which browsers drop
        builder.rawdata = ""
    builder.close()
    return builder.root


def index_page_fields(html: str) -> tuple[str | None, list[dict]]:
    """The previous-page link and one dict per listed post of an index page."""
    doc = parse_html(html)
    prev_href = None
    paging = doc.find("div", "btn-group-paging")
    if paging is not None:
        links = [c for c in paging.elements() if c.tag == "a"]
        if len(links) >= 2:
            prev_href = links[1].attrs.get("href")
    rows = []
    for i, ent in enumerate(doc.find_all("div", "r-ent")):
        link = ent.select(("div", "title"), ("a", None))
        author = ent.select(("div", "meta"), ("div", "author"))
        date = ent.select(("div", "meta"), ("div", "date"))
        push = ent.select(("div", "nrec"), ("span", None))
        date_text = date.first_text() if date is not None else None
        rows.append({
            "row_no": i,
            "has_link": link is not None,
            "href": link.attrs.get("href") if link is not None else None,
            "title": link.first_text() if link is not None else None,
            "author": author.first_text() if author is not None else None,
            "date_text": date_text.strip() if date_text is not None else None,
            "push_text": push.first_text() if push is not None else None,
        })
    return prev_href, rows


def article_page_fields(html: str) -> tuple[int, str | None, str]:
    """Number of header values, the fourth header value's text, and the body's direct text."""
    doc = parse_html(html)
    metas = list(doc.find_all("span", "article-meta-value"))
    meta4 = metas[3].first_text() if len(metas) >= 4 else None
    main = doc.find(id_="main-content")
    content = "".join(main.texts()).strip() if main is not None else ""
    return len(metas), meta4, content


# Marks in front of comments that approve or disapprove; all others are neutral.
APPROVES, DISAPPROVES = "推", "噓"


def comment_counts(html: str) -> tuple[int, int, int, int]:
    """An article page's approving, disapproving and neutral comments, and how many people wrote them."""
    marks, writers = [], set()
    for comment in parse_html(html).find_all("div", "push"):
        mark, writer = comment.find("span", "push-tag"), comment.find("span", "push-userid")
        marks.append(mark.text().strip() if mark is not None else "")
        writers.add(writer.text().strip() if writer is not None else "")
    up, down = marks.count(APPROVES), marks.count(DISAPPROVES)
    return up, down, len(marks) - up - down, len(writers - {""})


INDEX_FIELDS = pa.schema([("prev_href", pa.string()), ("rows", pa.list_(pa.struct([
    ("row_no", pa.int32()), ("has_link", pa.bool_()), ("href", pa.string()), ("title", pa.string()),
    ("author", pa.string()), ("date_text", pa.string()), ("push_text", pa.string())])))])
ARTICLE_FIELDS = pa.schema([("n_meta", pa.int32()), ("meta4", pa.string()), ("content", pa.string())])
COMMENT_FIELDS = pa.schema([(name, pa.int64()) for name in ("up", "down", "neutral", "writers")])
PARSED_INDEX_SCHEMA = ("page_id bigint, crawl_id bigint, page_seq int, page_url string, prev_href string, "
                       "rows array<struct<row_no:int, has_link:boolean, href:string, title:string, author:string, "
                       "date_text:string, push_text:string>>")
PARSED_ARTICLE_SCHEMA = "page_id bigint, crawl_id bigint, url string, n_meta int, meta4 string, content string"
PARSED_COMMENTS_SCHEMA = "page_id bigint, url string, up bigint, down bigint, neutral bigint, writers bigint"


def parse_batches(batches: Iterator[pa.RecordBatch], parse: Callable[[str], tuple],
                  fields: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The batches with ``html``, their last column, replaced by the fields that ``parse`` finds in it."""
    for part in in_parts(batches):
        found = [dict(zip(fields.names, parse(html.as_py()))) for html in part.column("html")]
        yield pa.RecordBatch.from_arrays([*part.columns[:-1], *pa.RecordBatch.from_pylist(found, fields).columns],
                                         names=[*part.schema.names[:-1], *fields.names])


def readable(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def parse_index_pages(pages: DataFrame) -> DataFrame:
    """One row per readable index page: its previous-page link and its listed rows as an array."""
    src = readable(pages.where(F.col("page_seq").isNotNull()))
    return src.select("page_id", "crawl_id", "page_seq", F.col("url").alias("page_url"), "html").mapInArrow(
        lambda batches: parse_batches(batches, index_page_fields, INDEX_FIELDS), PARSED_INDEX_SCHEMA)


def parse_article_pages(pages: DataFrame) -> DataFrame:
    """One row per readable article page: header value count, fourth header value, body text."""
    src = readable(pages.where(F.col("page_seq").isNull()))
    return src.select("page_id", "crawl_id", "url", "html").mapInArrow(
        lambda batches: parse_batches(batches, article_page_fields, ARTICLE_FIELDS), PARSED_ARTICLE_SCHEMA)


def parse_comments(pages: DataFrame) -> DataFrame:
    """One row per readable article page: its comments by kind, and their distinct writers."""
    src = readable(pages.where(F.col("page_seq").isNull()))
    return src.select("page_id", "url", "html").mapInArrow(
        lambda batches: parse_batches(batches, comment_counts, COMMENT_FIELDS), PARSED_COMMENTS_SCHEMA)
