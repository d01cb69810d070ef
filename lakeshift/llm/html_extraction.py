"""The main text of web pages, chosen element by element with boosted trees.

Every block element of a page gets features of its text, its place and its names. Boosted
trees score how likely it belongs to the article. A page is then decoded as a whole: an
element inside a rejected one is always rejected, and the best consistent choice wins.
The trees are trained on generated page layouts, whose article is known.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lakeshift.llm.boosted_trees import BoostedTrees
from lakeshift.workspace import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style noscript template head title svg iframe object canvas select textarea button".split())
#: Elements that may stand in a head; the start of any other ends it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Elements whose start ends an open paragraph.
CLOSES_P = set("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
               "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements that end an open one of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: Words in tags, classes, ids and roles that name other parts of a page than the article.
OTHER_NAMES = set("ad ads adv advert advertisement alert aside author banner bio breadcrumb breadcrumbs byline combx comment "
                  "comments community complementary consent contentinfo cookie cookies copyright disqus disclaimer "
                  "discussion dropdown feedback footer form gdpr header login masthead menu menubar message meta modal "
                  "more nav navbar navigation newsletter notice notices notification outbrain overlay pager pagination popup "
                  "privacy promo promoted promotion reactions recommended related replies reply respond responses rss "
                  "search share sharing sidebar signup site skip social sponsor sponsored subscribe subscription tags "
                  "taboola teaser toc toolbar topbar warning widget widgets".split())
#: Names of adverts, which may also stand inside a paragraph.
ADVERT_NAMES = set("ad ads adv advert advertisement promo promoted promotion sponsor sponsored".split())
ARTICLE_NAMES = set("article articlebody body blog content entry hentry main post story text".split())


class _Page(HTMLParser):
    """A page as lists: for each element its tag, parent and names, and its text runs in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.names, self.known = ["#page"], [0], [set()], [None]
        self.runs: list[tuple[int, str | None, bool]] = []  # element, text or None at a block's edge, inside a link
        self.open, self.hidden, self.links = [0], 0, 0
        self.places = defaultdict(list)  # of each tag's open elements in ``open``

    def handle_starttag(self, tag, attrs):
        if self.hidden and tag not in IN_HEAD:
            self._close("head", *IN_HEAD)
        if tag in CLOSES_P:
            self._close("p", "button")
        for other in ENDS.get(tag, ()):
            self._close(other, "table", "ul", "ol", "dl")
        if tag == "br":
            self.runs.append((self.open[-1], " ", False))
        if tag in VOID:
            return
        block = tag not in INLINE
        self.tag.append(tag)
        self.parent.append(self.open[-1])
        given = {k: v or "" for k, v in attrs}
        said = " ".join(given.get(k, "") for k in ("class", "id", "role", "aria-label"))
        self.names.append({w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", said)} | ({tag} if block else set()))
        self.known.append(given.get("data-part"))
        self.places[tag].append(len(self.open))
        self.open.append(len(self.tag) - 1)
        self.hidden += tag in HIDDEN
        self.links += tag == "a"
        if block and not self.hidden:  # what is not shown does not part the text around it
            self.runs.append((self.open[-1], None, False))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.hidden and tag not in VOID:  # an empty icon or frame, which hides nothing after it
            self._close(tag)

    def _close(self, tag, *barriers):
        """End the innermost open ``tag`` and all inside it, unless one of ``barriers`` is open inside it."""
        if not self.places[tag]:
            return
        k = self.places[tag][-1]
        if any(self.places[b] and self.places[b][-1] > k for b in barriers):
            return
        for e in self.open[k:]:
            self.places[self.tag[e]].pop()
            self.hidden -= self.tag[e] in HIDDEN
            self.links -= self.tag[e] == "a"
        del self.open[k:]
        if tag not in INLINE and tag not in HIDDEN and not self.hidden:
            self.runs.append((self.open[-1], None, False))

    def _after(self, start, end):
        """``end``, or where markup that begins at ``start`` ends if it is broken: it is never text."""
        return end if end >= 0 else self.rawdata.find(">", start) + 1 or len(self.rawdata)

    def parse_starttag(self, i):
        return self._after(i, super().parse_starttag(i))

    def parse_endtag(self, i):
        return self._after(i, super().parse_endtag(i))

    def parse_html_declaration(self, i):
        return self._after(i, -1)

    def parse_comment(self, i, report=1):
        end = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL).match(self.rawdata, i)
        return end.end()

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        if self.hidden and self.tag[self.open[-1]] == "head" and data.strip():
            self._close("head")
        if not self.hidden:
            self.runs.append((self.open[-1], data, self.links > 0))


def parse(html: str | None) -> _Page:
    page = _Page()
    page.feed(html or "")
    page.close()
    return page


def _blocks(page: _Page) -> list[int]:
    """For every element the one that decides for it: itself, or the block around an inline element.

    Inline adverts decide for themselves.
    """
    out = [0]
    for e in range(1, len(page.tag)):
        out.append(out[page.parent[e]] if page.tag[e] in INLINE and not page.names[e] & ADVERT_NAMES else e)
    return out


def describe(page: _Page) -> np.ndarray:
    """One row of features for each element.

    Names of other parts say nothing on an element around the page's main part, like
    ``has-sidebar`` on the body, and are not counted there.
    """
    n = len(page.tag)
    chars, linked, stops, tags, paragraphs, fields, cores = (np.zeros(n) for _ in range(7))
    for e, text, link in page.runs:
        if text:
            size = len(text.strip())
            chars[e] += size
            linked[e] += size * link
            stops[e] += text.count(".") + text.count(",")
    parent = page.parent
    children, place, depth = np.zeros(n), np.zeros(n), np.zeros(n)
    others = np.array([len(w & OTHER_NAMES) for w in page.names], float)
    above, within, articles = np.zeros(n), np.zeros(n), np.array([len(w & ARTICLE_NAMES) for w in page.names], float)
    for e in range(1, n):
        p = parent[e]
        place[e] = children[p]
        children[p] += 1
        depth[e] = depth[p] + 1
        tags[e] = 1
        paragraphs[e] = page.tag[e] == "p"
        fields[e] = page.tag[e] in ("input", "label", "form")
        within[e] = within[p] or page.tag[p] in ("article", "main")
    core = np.array([t in ("h1", "article", "main") and not o for t, o in zip(page.tag, others, strict=True)], float)
    for e in range(n - 1, 0, -1):
        cores[parent[e]] += core[e]
        for total in (chars, linked, stops, tags, paragraphs, fields, cores):
            total[parent[e]] += total[e]
    share = chars / max(chars[0], 1)
    around = np.array([t in ("html", "body") for t in page.tag]) | (share >= 0.9) | ((share >= 0.5) & (cores > 0))
    others[around] = 0
    for e in range(1, n):
        above[e] = above[parent[e]] + others[parent[e]]
    siblings = children[parent]
    size = np.maximum(chars, 1)
    return np.stack([np.log1p(chars), linked / size, stops / size, tags / size, np.log1p(paragraphs), fields,
                     depth, place / np.maximum(siblings, 1), np.log1p(siblings), share, others, above, within, np.minimum(cores, 1),
                     articles, np.array([t in ("p", "h1", "h2", "h3", "blockquote", "pre") for t in page.tag], float),
                     (chars / size[parent])], 1)


def decode(page: _Page, margin: np.ndarray) -> np.ndarray:
    """The consistent choice of highest total score: what lies in a rejected element is rejected."""
    n, block = len(page.tag), _blocks(page)
    own = np.array([margin[e] if block[e] == e and e else 0.0 for e in range(n)])
    keep, drop = own.copy(), -own
    for e in range(n - 1, 0, -1):
        keep[page.parent[e]] += max(keep[e], drop[e])
        drop[page.parent[e]] += drop[e]
    chosen = np.ones(n, bool)
    for e in range(1, n):
        chosen[e] = chosen[page.parent[e]] and (block[e] != e or keep[e] >= drop[e])
    return chosen


def text_of(page: _Page, chosen: np.ndarray) -> str:
    """The chosen elements' blocks in page order, white space made single, joined by an empty line."""
    blocks, run = [], []
    for e, text, _ in [*page.runs, (0, None, False)]:
        if text is None:
            words = "".join(run).split()
            if words:
                blocks.append(" ".join(words))
            run = []
        elif chosen[e]:
            run.append(text)
    return "\n\n".join(blocks)


def sample_layout(rng: random.Random) -> str:
    """A made-up page whose ``data-part`` attributes say which elements belong to the article."""
    def words(lo: int, hi: int) -> str:
        out = ["".join(rng.choice("aeioulnrstdm") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(lo, hi))]
        return " ".join(w + (rng.choice(".,") if rng.random() < 0.12 else "") for w in out).capitalize() + "."

    def links(n: int) -> str:
        return "<ul>" + "".join(f"<li><a href='/x'>{words(1, 3)}</a></li>" for _ in range(n)) + "</ul>"

    def other(kind: str) -> str:
        tag = {"nav": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "search": "form"}.get(kind, "div")
        named = tag == "div" or rng.random() < 0.4
        tag = tag if rng.random() < 0.6 else "div"
        name = f" {rng.choice(['class', 'id'])}='{rng.choice(['', 'site-', 'page-'])}{kind}'" if named or tag == "div" else ""
        inner = {"nav": lambda: links(rng.randint(3, 9)), "search": lambda: "<label>Find</label><input><button>Go</button>",
                 "footer": lambda: "&copy; " + words(2, 25), "sidebar": lambda: f"<h3>{words(1, 3)}</h3>" + links(4),
                 "comments": lambda: "".join(f"<div><p>{words(5, 40)}</p></div>" for _ in range(rng.randint(1, 5)))}
        return f"<{tag} data-part='other'{name}>{inner.get(kind, lambda: rng.choice(['', '<p>']) + words(2, 40))()}</{tag}>"

    def block() -> str:
        kind = rng.random()
        if kind < 0.05:
            return f"<p>{words(5, 60)} <span data-part='other' class='{rng.choice(adverts)}'>{words(1, 12)}</span> {words(5, 60)}</p>"
        if kind < 0.75:
            return f"<p>{rng.choice(['', '<b>'])}{words(1, 120)}" + rng.choice(["</p>", "</p>", "<br>"])
        if kind < 0.85:
            return f"<h2>{words(1, 8)}</h2>"
        if kind < 0.93:
            return "<ul>" + "".join(f"<li>{words(2, 20)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>"
        return rng.choice([f"<blockquote>{words(5, 40)}</blockquote>", f"<table><tr><td>{words(1, 9)}</td></tr></table>"])

    adverts = sorted(ADVERT_NAMES)
    kinds = ["ad", "promo", "notice", "cookie-notice", "newsletter", "share", "related", "comments", "sidebar", "search"]
    body = [f"<h1>{words(2, 12)}</h1>" if rng.random() < 0.9 else "", *(block() for _ in range(rng.randint(1, 12)))]
    for _ in range(rng.choice([0, 0, 1, 2])):
        body.insert(rng.randint(1, len(body)), other(rng.choice(kinds)))
    tag, name = rng.choice([("article", ""), ("article", ""), ("main", ""), ("div", " class='content'"), ("div", " id='main'"),
                            ("section", " class='post-body'"), ("div", "")])
    if tag in ("article", "main") and rng.random() < 0.3:
        body[0] = f"<header>{body[0]}</header>"
    page = f"<{tag}{name} data-part='main'>{''.join(body)}</{tag}>"
    before = [other(k) for k in ["header", "nav", *rng.sample(kinds, 2)] if rng.random() < 0.6]
    after = [other(k) for k in [*rng.sample(kinds, 3), "footer"] if rng.random() < 0.6]
    for _ in range(rng.choice([0, 0, 1, 2])):
        page = f"<div{rng.choice(['', ' class=wrapper'])}>{page}</div>"
    page = "".join([*before, page, *after])
    misleading = ["", "", " class='page has-sidebar header-fixed'", " id='nav-page'", " class='with-comments menu-open'"]
    if rng.random() < 0.3:
        wrapper = rng.choice(["form", "div"])
        page = f"<{wrapper}{rng.choice(misleading)}>{page}</{wrapper}>"
    return f"<html><head><title>x</title></head><body{rng.choice(misleading)}>{page}</body></html>"


def train(layouts: int = 500) -> BoostedTrees:
    """Boosted trees trained on the elements of generated layouts."""
    rng, rows, labels = random.Random(11), [], []
    for _ in range(layouts):
        page = parse(sample_layout(rng))
        good = [True]
        for e in range(1, len(page.tag)):
            good.append(good[page.parent[e]] and page.known[e] != "other")
        use = [e for e, b in enumerate(_blocks(page)) if e == b and e]
        rows.append(describe(page)[use])
        labels.append(np.array(good)[use])
    return BoostedTrees().fit(np.concatenate(rows), np.concatenate(labels).astype(float))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; a NULL or empty page has an empty text.

    Repeated rows are extracted one by one, and other columns are ignored.
    """
    model = pages.sparkSession.sparkContext.broadcast(train())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 500):
                b = batch.iloc[lo:lo + 500]
                parsed = [parse(h) for h in b["html"]]
                margins = model.value.margin(np.concatenate([describe(p) for p in parsed]))
                parts = np.split(margins, np.cumsum([len(p.tag) for p in parsed])[:-1])
                texts = [text_of(p, decode(p, m)) for p, m in zip(parsed, parts, strict=True)]
                yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, data_dir, "pages"))
