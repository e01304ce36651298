"""Main text of web pages: flat text blocks judged by a decision tree.

A page becomes a flat list of text blocks. Each is described by its number of words and
the share of them inside links, by the same two numbers of the blocks before and after it, and by
whether an element around it is named for something else than the article (navigation,
adverts, comments). A small decision tree, trained on a table of labelled blocks, tells
article text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.tables import read_table
from reelrank.llm.words import in_slices

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "place")

# Labelled blocks, made up after common page layouts: words, share of words in links, the same of the
# blocks before and after, inside an element named for something else, inside an article element,
# and the label: 1 is article text. The tree sees the two places as one number.
LABELLED = """
1 1.0 0 0.0 1 1.0 1 0 0 | 1 1.0 1 1.0 1 1.0 1 0 0 | 2 1.0 1 1.0 8 0.0 1 0 0 | 8 0.0 2 1.0 9 0.0 1 0 0
9 0.0 8 0.0 60 0.0 0 1 1 | 60 0.0 9 0.0 45 0.0 0 1 1 | 45 0.0 60 0.0 3 0.0 0 1 1 | 3 0.0 45 0.0 80 0.1 0 1 1
80 0.1 3 0.0 12 0.0 0 1 1 | 12 0.0 80 0.1 0 0.0 1 0 0 | 1 0.0 70 0.0 50 0.0 0 1 1 | 5 0.0 1 0.0 4 0.0 0 1 1
4 0.0 5 0.0 14 0.0 0 1 1 | 14 0.0 4 0.0 0 0.0 1 0 0 | 30 0.0 20 0.0 25 0.0 1 1 0 | 25 0.0 30 0.0 9 0.0 1 1 0
9 1.0 25 0.0 7 1.0 0 1 1 | 7 1.0 9 1.0 0 0.0 0 1 1 | 3 1.0 2 1.0 3 1.0 0 0 0 | 3 1.0 3 1.0 6 0.0 0 0 0
6 0.0 3 1.0 55 0.0 0 0 1 | 55 0.0 6 0.0 40 0.0 0 0 1 | 40 0.0 55 0.0 11 0.0 0 0 1 | 11 0.0 40 0.0 35 0.1 0 0 1
35 0.1 11 0.0 2 1.0 0 0 1 | 2 1.0 35 0.1 2 1.0 0 0 0 | 2 0.0 1 1.0 3 1.0 0 0 0 | 5 0.0 2 1.0 2 1.0 0 0 0
4 0.0 4 1.0 0 0.0 0 0 0 | 6 0.5 3 1.0 0 0.0 0 0 0 | 50 0.0 0 0.0 60 0.0 0 0 1 | 70 0.0 50 0.0 0 0.0 0 0 1
20 0.7 5 0.9 15 0.8 0 0 0 | 15 0.8 20 0.7 3 0.5 0 0 0 | 40 0.0 6 0.0 2 1.0 1 0 0 | 65 0.0 3 0.0 50 0.0 1 0 0
4 0.0 2 0.5 55 0.0 0 0 1 | 3 0.0 3 1.0 40 0.0 0 0 1 | 2 0.0 30 0.0 45 0.0 0 0 1 | 4 0.0 1 1.0 20 0.0 0 0 1
1 1.0 0 0.0 1 1.0 0 0 0 | 2 1.0 1 0.0 3 1.0 0 0 0 | 4 1.0 40 0.0 3 1.0 0 0 0 | 3 1.0 12 0.0 0 0.0 0 0 0
4 1.0 30 0.0 5 1.0 0 1 1 | 5 1.0 4 1.0 1 1.0 0 1 1 | 1 1.0 5 1.0 50 0.0 0 1 1 | 6 1.0 8 0.0 4 1.0 0 0 0
19 0.0 19 0.0 0 0.0 0 0 1 | 22 0.0 3 1.0 24 0.0 0 0 1 | 19 0.0 0 0.0 2 0.0 0 0 1 | 24 0.0 40 0.0 2 1.0 0 0 1
15 0.0 45 0.0 4 0.0 0 0 1 | 18 0.1 30 0.0 1 1.0 0 0 1 | 16 0.0 2 1.0 21 0.0 0 0 1 | 13 0.0 25 0.0 0 0.0 0 0 1
20 0.0 22 0.0 0 0.0 1 0 0 | 35 0.0 3 0.0 19 0.0 1 0 0 | 14 0.0 50 0.0 30 0.0 1 0 0 | 28 0.1 4 0.0 2 1.0 1 0 0
19 0.0 2 1.0 0 0.0 0 1 1 | 30 0.0 3 1.0 0 0.0 0 1 1 | 5 0.0 1 1.0 2 0.0 0 1 1 | 3 0.0 1 1.0 1 0.0 0 1 1
2 0.0 4 1.0 3 0.0 0 1 1 | 8 0.0 3 1.0 2 0.0 0 1 1 | 21 0.0 4 1.0 1 0.0 0 0 1 | 40 0.0 3 1.0 0 0.0 0 0 1
3 1.0 25 0.0 2 1.0 0 1 1 | 2 1.0 3 1.0 4 1.0 0 1 1 | 4 1.0 2 1.0 1 1.0 0 1 1 | 1 1.0 4 1.0 1 0.0 0 1 1
1 0.0 1 1.0 0 0.0 0 1 1 | 7 1.0 0 0.0 30 0.0 0 1 1 | 2 1.0 60 0.0 0 0.0 0 1 1 | 12 0.8 20 0.0 3 1.0 0 1 1
2 0.0 0 0.0 2 0.0 0 1 1 | 90 0.2 30 0.0 40 0.0 0 1 1 | 8 0.0 12 1.0 8 0.0 0 1 1 | 8 0.0 90 0.0 5 1.0 0 1 1
"""

_DROPPED = "script|style|noscript|template|svg|iframe|object|select|textarea|button|title|annotation|annotation-xml|canvas"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({_DROPPED})\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+(?:/>|>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr br "
                    # formulas
                    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
                    "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and names in an element's class, id, role or label, for parts of a page beside its article.
_APART_TAGS = frozenset("nav header footer aside menu dialog head".split())
_APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promos promoted promotion promotions recommendation recommendations recommended related reply "
    "replies search share sharing sidebar signup social sponsor sponsored sponsors subscribe tags toolbar widget".split())
# Words that may stand beside these in a name, as in site-header; any other gives it another meaning, as in has-sidebar.
_PLAIN_NAMES = frozenset(
    "area article articles bar block bottom box button buttons container content email facebook form global google group icons "
    "inner item items latest left links list main media mobile more outer page panel popular post posts primary reader right "
    "secondary section site slot sticky stories text this top twitter unit user wrap wrapper".split())
# Elements that a form of fields does not hold, only one that a server put around the whole page.
_PAGE_PARTS = frozenset("article aside footer h1 header main nav".split())
# Parts that hold articles of their own, which are not the page's.
_OTHERS_TAGS = frozenset("nav aside footer".split())
_OTHERS_NAMES = frozenset("comment comments disqus recommendation recommendations recommended related reply replies sidebar".split())
_NAMES = re.compile(r"(?i)(?<![^\s\"'/])(class|id|role|aria-label)\s*+=\s*+(?:\"([^\"]*+)|'([^']*+)|([^\s\"'>]++))")
_NAME_WORD = re.compile(r"[^\W\d_]+")
_OUTSIDE = ("", False, False, False, 0)  # of every element


def _apart_names(attributes: str) -> set[str]:
    """What an element's names, each taken as a whole, say of a part beside the article."""
    found = set()
    for match in _NAMES.finditer(attributes):
        value = (match[2] or match[3] or match[4] or "").lower()
        for name in [value] if match[1].lower() == "aria-label" else value.split():
            words = set(_NAME_WORD.findall(name))
            if words <= _APART_NAMES | _PLAIN_NAMES:
                found |= words & _APART_NAMES
    return found


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """A page's text blocks in order: text, words, words in links, apart, in an article.

    A form is apart from the article unless it encloses parts of the page or most of its words.
    """
    blocks, parts, linked = [], [], 0
    # element, apart, in an article, among other articles, number of the form around it or 0
    open_: list[tuple[str, bool, bool, bool, int]] = []
    in_link, last = 0, 0
    form_of: list[int] = []  # of each block
    form_words, frames = [0], {0}  # words in each form, and the forms that frame a page

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text.split()) if in_link else 0

    def close_block() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            _, apart, article, _, form = open_[-1] if open_ else _OUTSIDE
            form_of.append(form)
            form_words[form] += len(words)
            blocks.append((" ".join(words), len(words), min(linked, len(words)), apart, article))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        add(page[last:token.start()])
        last = token.end()
        end, tag, attributes = token[2], (token[3] or "").lower(), token[4]
        if not tag:
            continue
        if tag == "a":
            in_link = 0 if end else 1
        elif tag == "br":
            parts.append(" ")
        if tag in _INLINE:
            continue
        close_block()
        if tag in _EMPTY:
            continue
        if end:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == tag:
                    del open_[i:]
                    break
        else:
            if open_ and open_[-1][0] == "p" or open_ and open_[-1][0] == tag and tag in ("li", "td", "tr", "dd", "dt", "option"):
                open_.pop()  # these end where the next one begins
            _, apart, article, others, form = open_[-1] if open_ else _OUTSIDE
            if tag in _PAGE_PARTS:
                frames.add(form)
            if tag == "form" and not form:  # forms don't nest
                form = len(form_words)
                form_words.append(0)
            if tag in ("article", "main"):
                apart, article = others, True  # whatever the elements around it are named for
            elif tag not in ("html", "body"):
                names = _apart_names(attributes)
                # the header of an article holds its title
                apart = apart or tag in _APART_TAGS and not (tag == "header" and article) or bool(names)
                others = others or tag in _OTHERS_TAGS or not names.isdisjoint(_OTHERS_NAMES)
            open_.append((tag, apart, article, others, form))
    add(page[last:])
    close_block()
    most = sum(form_words) / 2
    return [(text, words, links, apart or form not in frames and form_words[form] <= most, article)
            for (text, words, links, apart, article), form in zip(blocks, form_of)]


def _place(apart: float, article: float) -> float:
    """-1 for a part beside the article, 1 inside an article element, 0 elsewhere."""
    return -1.0 if apart else float(article)


def train_tree(spark: SparkSession, labelled: str = LABELLED) -> tuple:
    """Fit the tree: a leaf is its label, a node (feature, threshold, left, right)."""
    rows = [[float(x) for x in row.split()] for line in labelled.strip().splitlines() for row in line.split("|")]
    table = spark.createDataFrame(
        [(Vectors.dense(*around, _place(apart, article)), label) for *around, apart, article, label in rows], ["features", "label"])
    model = DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=1, seed=1).fit(table.coalesce(1))

    def node(at):
        if at.subtreeDepth() == 0:
            return bool(at.prediction())
        return at.split().featureIndex(), at.split().threshold(), node(at.leftChild()), node(at.rightChild())

    return node(model._call_java("rootNode"))


def article_text(page: str, tree: tuple) -> str:
    """The blocks that the tree takes for article text, joined by line breaks."""
    blocks, kept = text_blocks(page), []
    for i, (text, words, linked, apart, article) in enumerate(blocks):
        around = [(b[1], b[2] / b[1]) for b in (blocks[i - 1:i] if i else []) + blocks[i + 1:i + 2]]
        before = around.pop(0) if i else (0, 0.0)
        features = (words, linked / words, *before, *(around[0] if around else (0, 0.0)), _place(apart, article))
        at = tree
        while not isinstance(at, bool):
            at = at[2] if features[at[0]] <= at[1] else at[3]
        if at:
            kept.append(text)
    return "\n".join(kept)


def _extract(tree: tuple):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in in_slices(whole, "html"):
                texts = [article_text(page or "", tree) for page in batch.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return run


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page without navigation, adverts, forms, comments and markup.

    ``pages``: page_id, url and html; other columns are not read. Returns page_id, url, text and
    n_chars. White space inside a block becomes one space, character references are decoded,
    and blocks stand in page order on lines of their own. A null or empty page gives an empty text.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", pages["html"].cast("string").alias("html")).mapInArrow(
        _extract(train_tree(pages.sparkSession)), f"page_id {kind}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
