"""Main text of web pages by boosted trees over DOM nodes.

A page is parsed into a tree of elements.  Each element is described by its
tag, the words in its class, id and role, its place and depth, its siblings,
and by how much text, how many tags and how many links its subtree holds.
Gradient-boosted trees give the odds that an element holds main text.  The
choice over the whole tree is then made jointly: an element can only be kept
if all its ancestors are, and the set of kept elements with the greatest
total odds wins, so that no ancestor contradicts its descendants.

The trees are trained on pages laid out at random with known roles
(:func:`training_page`), so no labelled pages are needed.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Comments, tags and declarations.  In a tag, quotes count only where a value starts.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)|[^>])*+)>|<[!?][^>]*>""", re.S
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never shown as running text.
_UNSEEN = frozenset("script style title textarea template iframe noscript svg head select button".split())
#: Those whose content is raw text, so that they end with the page if they are never closed.
_RAW = frozenset("script style title textarea iframe".split())
#: Those that hold no element of their own kind; another start tag shows that the first was never closed.
_UNNESTED = frozenset("noscript select button".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: A new element of the first kind ends an open one of the second, up to the given container.
_ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
         "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr",)), "th": (("td", "th"), ("tr",))}
_TAG_GROUPS = [
    frozenset(x.split())
    for x in ("p pre blockquote", "h1 h2 h3 h4 h5 h6", "article main", "div section body html center", "nav menu", "aside",
              "footer address", "header", "form fieldset label input", "ul ol dl li dt dd", "a", "table tbody thead tr td th", "figure figcaption")
]
_GROUP_OF = {tag: i for i, tags in enumerate(_TAG_GROUPS) for tag in tags}
#: Words of names that usually mark what lies outside the main text, and of those that mark the main text.
_OUTSIDE = frozenset(
    "ad ads adv advert advertisement advertising banner sponsor sponsored promo promotion nav navigation navbar menu sidebar side "
    "aside widget footer foot header masthead cookie cookies consent notice alert popup modal overlay share sharing social comment "
    "comments disqus reply replies respond discussion feedback related recommended breadcrumb breadcrumbs pagination pager login "
    "signup subscribe newsletter search copyright legal skip toolbar complementary contentinfo tags".split()
)
_INSIDE = frozenset("article content main post entry story body text page prose".split())
#: Marks main text in training pages; a private-use character.
_MARK = "\ue000"


class Page:
    """Elements in page order, and the page's text pieces with their elements and blocks."""

    def __init__(self, source: str):
        self.parent, self.tags, self.names = [-1], ["html"], [""]
        self.pieces: list[tuple[int, int, str]] = []  # element, block, text
        stack, block, at = [0], 0, 0
        open_tags = {"html": 1}
        next_end: dict[str, re.Match | None] = {}
        tokens = _TOKEN.finditer(source)

        def close(index: int) -> None:
            for node in stack[index:]:
                open_tags[self.tags[node]] -= 1
            del stack[index:]

        def close_nearest(tags: tuple[str, ...], until: tuple[str, ...] = ()) -> None:
            if not any(open_tags.get(t) for t in tags):
                return
            for i in range(len(stack) - 1, 0, -1):
                tag = self.tags[stack[i]]
                if tag in tags:
                    close(i)
                    return
                if tag in until:
                    return

        for token in tokens:
            if token.start() < at:
                continue  # inside an element that is not shown
            if token.start() > at:
                self.pieces.append((stack[-1], block, source[at : token.start()]))
            at = token.end()
            if token[2] is None:
                continue
            tag = token[2].lower()
            if tag in _BLOCKS:
                block += 1
            if token[1]:
                close_nearest((tag,))
                continue
            if tag == "br":
                self.pieces.append((stack[-1], block, " "))
            if tag in _UNSEEN:
                if tag == "svg" and token[3].endswith("/"):
                    continue
                if tag not in next_end or (next_end[tag] and next_end[tag].start() < at):
                    next_end[tag] = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
                end = next_end[tag]
                if end and tag in _UNNESTED and re.compile(rf"<{tag}\b", re.I).search(source, at, end.start()):
                    end = None
                # A head that is never closed ends where the body starts.
                if end is None and tag == "head":
                    end = re.compile(r"(?=<body\b)", re.I).search(source, at)
                # Of other elements that are never closed, only the tag is dropped.
                at = end.end() if end else len(source) if tag in _RAW else at
                continue
            if tag in _VOID or tag == "html":
                continue
            if tag in _BLOCKS:
                close_nearest(("p",), ("td", "th", "table"))
            if tag in _ENDS:
                close_nearest(*_ENDS[tag])
            self.parent.append(stack[-1])
            self.tags.append(tag)
            self.names.append(" ".join(_NAMES.findall(token[3])) if "=" in token[3] else "")
            open_tags[tag] = open_tags.get(tag, 0) + 1
            stack.append(len(self.tags) - 1)
        if at < len(source):
            self.pieces.append((stack[-1], block, source[at:]))
        self.pieces = [(n, b, html.unescape(t)) for n, b, t in self.pieces]

    def features(self) -> np.ndarray:
        """One row of features for each element."""
        n, parent = len(self.tags), self.parent
        zeros = lambda: [0.0] * n
        outside, inside, depth, above_outside, above_inside = zeros(), zeros(), zeros(), zeros(), zeros()
        is_link, tag_group = [False] * n, [_GROUP_OF.get(tag, len(_TAG_GROUPS)) for tag in self.tags]
        for i, (tag, names) in enumerate(zip(self.tags, self.names)):
            if names:
                found = {w.lower() for w in _NAME_WORDS.findall(names)}
                outside[i], inside[i] = float(len(found & _OUTSIDE)), float(len(found & _INSIDE))
            if i:
                up = parent[i]
                depth[i] = depth[up] + 1
                is_link[i] = is_link[up] or tag == "a"
                above_outside[i] = float(above_outside[up] or outside[up] > 0 or tag_group[up] in (4, 5, 6, 7, 8))
                above_inside[i] = float(above_inside[up] or inside[up] > 0 or tag_group[up] == 2)
        chars, words, stops, links = zeros(), zeros(), zeros(), zeros()
        for node, _, text in self.pieces:
            size = len(text)
            chars[node] += size
            words[node] += text.count(" ") + 1
            stops[node] += text.count(".") + text.count(",")
            links[node] += size * is_link[node]
        tags, children, same = [1.0] * n, zeros(), {}
        for i in range(n - 1, 0, -1):
            up = parent[i]
            chars[up] += chars[i]
            words[up] += words[i]
            stops[up] += stops[i]
            links[up] += links[i]
            tags[up] += tags[i]
            children[up] += 1
            key = (up, self.tags[i])
            same[key] = same.get(key, 0) + 1
        siblings = np.array([0.0] + [same[(parent[i], self.tags[i])] for i in range(1, n)])
        tag_group, outside, inside, above_outside, above_inside, depth, chars, words, stops, links, tags, children = map(
            np.array, (tag_group, outside, inside, above_outside, above_inside, depth, chars, words, stops, links, tags, children)
        )
        up = np.maximum(np.array(parent), 0)
        return np.column_stack(
            [
                tag_group[:, None] == np.arange(len(_TAG_GROUPS) + 1), outside, inside, above_outside, above_inside, depth,
                np.log1p(chars), np.log1p(words), stops / (words + 1), links / (chars + 1), np.log1p(chars / tags),
                np.log1p(children), np.log1p(siblings), np.log1p(children[up]), chars / (chars[up] + 1), outside[up], links[up] / (chars[up] + 1),
            ]
        ).astype(np.float32)

    def choose(self, odds: np.ndarray) -> list[bool]:
        """The kept elements: the greatest total odds among sets that hold each element's ancestors."""
        gain = np.clip(odds, -6, 6).tolist()
        for i in range(len(gain) - 1, 0, -1):
            if gain[i] > 0:
                gain[self.parent[i]] += gain[i]
        kept = [True] * len(gain)
        for i in range(1, len(gain)):
            kept[i] = kept[self.parent[i]] and gain[i] > 0
        return kept

    def text(self, kept: list[bool]) -> str:
        """The kept elements' text, a line for each block."""
        blocks: dict[int, list[str]] = {}
        for node, block, text in self.pieces:
            if kept[node]:
                blocks.setdefault(block, []).append(text)
        lines = (_SPACE.sub(" ", "".join(parts)).strip() for parts in blocks.values())
        return "\n".join(line for line in lines if line)


class BoostedTrees:
    """Logistic gradient boosting with histogram splits, on a fixed depth."""

    def __init__(self, rounds: int = 30, depth: int = 4, rate: float = 0.3, bins: int = 32):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)])
        odds = np.zeros(len(x))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-odds))
            slope, curve = y - p, p * (1 - p) + 1e-6
            node = np.zeros(len(x), dtype=np.int64)
            feature = np.zeros(2**self.depth - 1, dtype=np.int64)
            cut = np.full(2**self.depth - 1, np.inf)
            for level in range(self.depth):
                first, count = 2**level - 1, 2**level
                best = np.full(count, 1e-3)
                at = np.zeros(count, dtype=np.int64)
                for f, e in enumerate(edges):
                    if not len(e):
                        continue
                    slot = node * self.bins + binned[:, f]
                    g, h = (np.bincount(slot, v, count * self.bins).reshape(count, -1).cumsum(1) for v in (slope, curve))
                    left, right = g**2 / (h + 1), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                    gain = (left + right - g[:, -1:] ** 2 / (h[:, -1:] + 1))[:, : len(e)]
                    top = gain.argmax(1)
                    better = gain[np.arange(count), top] > best
                    best[better] = gain[np.arange(count), top][better]
                    feature[first : first + count][better] = f
                    cut[first : first + count][better] = e[top[better]]
                    at[better] = top[better]
                f, c = feature[first + node], cut[first + node]
                node = node * 2 + (x[np.arange(len(x)), f] > c)
            leaf = np.bincount(node, slope, 2**self.depth) / (np.bincount(node, curve, 2**self.depth) + 1) * self.rate
            self.trees.append((feature, cut.astype(np.float32), leaf))
            odds += leaf[node]
        return self

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Logarithmic odds of each row."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, cut, leaf in self.trees:
            node = np.zeros(len(x), dtype=np.int64)
            for level in range(self.depth):
                at = 2**level - 1 + node
                node = node * 2 + (x[rows, feature[at]] > cut[at])
            total += leaf[node]
        return total


def training_page(rng: np.random.Generator) -> str:
    """A page with a random layout; its main text carries a mark."""
    pick = lambda *options: options[rng.integers(len(options))]
    chance = lambda p: rng.random() < p
    letters = "".join(rng.choice(list("aeioulnrst"), 400))
    vocabulary = np.array([letters[i : i + 1 + i % 9] for i in range(390)], dtype=object)

    def prose(longest: int, mark: str = "") -> str:
        words = " ".join(vocabulary[rng.integers(len(vocabulary), size=1 + int(longest ** rng.random()))])
        return mark + words.capitalize().replace("s ", "s, ", int(rng.integers(4))) + "."

    def links(n: int) -> str:
        item = lambda: f'<a href="/{rng.integers(999)}">{prose(4)}</a>'
        return "<ul>" + "".join(f"<li>{item()}</li>" for _ in range(n)) + "</ul>" if chance(0.7) else " ".join(item() for _ in range(n))

    def outside(kind: str) -> str:
        body = {
            "nav": lambda: links(int(rng.integers(2, 9))),
            "footer": lambda: pick(prose(20), f"<p>{prose(30)}</p>", prose(9) + links(3)),
            "comments": lambda: "<h3>" + prose(3) + "</h3>" + "".join(f'<div{pick("", " class=comment")}><p>{prose(90)}</p></div>' for _ in range(rng.integers(1, 6))),
            "form": lambda: f"<label>{prose(5)}</label><input name=q><p>{prose(9)}</p>",
        }.get(kind, lambda: pick(prose(40), f"<p>{prose(60)}</p>", f"<h3>{prose(5)}</h3><p>{prose(40)}</p>", f"<p>{prose(20)}</p>" + links(3)))()
        names = {"nav": ("menu", "nav-bar", "breadcrumbs"), "footer": ("footer", "site-footer", "copyright"), "header": ("header", "masthead"),
                 "side": ("sidebar", "widget", "related-posts"), "ad": ("ad", "ads", "banner", "sponsored", "advert-box"),
                 "notice": ("cookie-notice", "alert", "notice", "newsletter"), "comments": ("comments", "comment-list", "discussion"), "form": ("search", "subscribe")}[kind]
        own = {"nav": "nav", "footer": "footer", "header": "header", "side": "aside", "form": "form"}.get(kind)
        if own and chance(0.6):
            return f"<{own}>{body}</{own}>"
        tag = pick("div", "div", "section", "p" if body[0] != "<" else "div")
        return f'<{tag} {pick("class", "id")}="{pick(*names)}">{body}</{tag}>'

    blocks = [f"<h1>{prose(12, _MARK)}</h1>"] if chance(0.8) else []
    for _ in range(int(rng.integers(1, 14))):
        text = prose(200 if chance(0.7) else 6, _MARK)
        if chance(0.15):
            text = f"<b>{text}" + pick("</b>", "<br>", "</b><br>") + pick("", f"<a href=/x>{prose(4, _MARK)}</a>")
        tag = pick("p", "p", "p", "p", "p", "h2", "blockquote", "li", "pre", "div", "td")
        block = f"<{tag}>{text}" + ("" if tag == "p" and chance(0.2) else f"</{tag}>")
        blocks.append({"li": f"<ul>{block * 2}</ul>", "td": f"<table><tr>{block}</tr></table>"}.get(tag, block))
        if chance(0.06):
            blocks.append(outside(pick("ad", "side", "notice", "form")))
    main = "".join(blocks)
    for _ in range(int(rng.integers(0, 3))):
        main = pick(f"<article>{main}</article>", f"<main>{main}</main>", f'<div class="{pick("content", "post", "entry-content", "story-body", "wrap", "row")}">{main}</div>', f"<div>{main}</div>", f"<section>{main}</section>")
    before = "".join(outside(k) for k in ("header", "nav", "notice", "ad", "form", "side") if chance(0.45))
    after = "".join(outside(k) for k in ("comments", "side", "ad", "form", "notice", "footer") if chance(0.45))
    page = before + main + after
    return f"<html><head><title>x</title></head><body>{page}</body></html>" if chance(0.8) else page


@lru_cache(maxsize=1)
def trained_trees(pages: int = 500) -> BoostedTrees:
    """Trees fitted to ``pages`` random pages; an element's label is whether it holds marked text."""
    rng = np.random.default_rng(9)
    rows, labels = [], []
    for _ in range(pages):
        page = Page(training_page(rng))
        holds = np.zeros(len(page.tags))
        for node, _, text in page.pieces:
            if _MARK in text:
                holds[node] = 1
        for i in range(len(holds) - 1, 0, -1):
            holds[page.parent[i]] = max(holds[page.parent[i]], holds[i])
        page.pieces = [(n, b, t.replace(_MARK, "")) for n, b, t in page.pieces]
        rows.append(page.features())
        labels.append(holds)
    return BoostedTrees().fit(np.vstack(rows), np.concatenate(labels))


def main_texts(sources: list[str | None], trees: BoostedTrees) -> list[str]:
    """The main text of each page; empty for null and empty pages."""
    pages = [Page(s or "") for s in sources]
    if not pages:
        return []
    rows = [p.features() for p in pages]
    ends = np.cumsum([len(r) for r in rows])
    odds = np.split(trees.odds(np.vstack(rows)), ends[:-1])
    return [p.text(p.choose(o)) for p, o in zip(pages, odds)]


def with_main_text(pages: DataFrame, source: str = "html", output: str = "text") -> DataFrame:
    """Replace the column ``source`` by the pages' main text, column ``output``.

    Blocks are joined by line feeds, white space within a block is one space.
    Null and empty pages, and pages without main text, give an empty text.
    Other columns and repeated rows stay as they are.
    """
    kept = [c for c in pages.columns if c not in (source, output)]
    trees = trained_trees()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, whole.num_rows, 200):
                batch = whole.slice(a, 200)
                texts = main_texts(batch.column(batch.num_columns - 1).to_pylist(), trees)
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(kept))] + [pa.array(texts, pa.string())], names=[*kept, output])

    plain = pages.select(*kept, source)
    return plain.mapInArrow(run, plain.drop(source).schema.add(output, "string"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the page table."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
