"""Main-content extraction from web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

Text blocks with the same tag path from the root serve the same role in a page. Article paths contain long,
punctuated text, while menu paths contain short fragments. Text length and punctuation are therefore summed
per path, smoothed and combined into one score, and paths close to the best score are kept. This retains short
paragraphs alongside long ones. Each page is processed independently, so the job needs no shuffle.

Elements marked up as boilerplate, such as sidebars or comments, penalise their paths. The highest-scoring
path after penalties becomes the article's anchor, and penalties on its ancestors are then ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.llm.batches import iter_slices
from tableferry.llm.frames import text_of

# Elements that start a new text block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
# Elements whose content is not rendered as text.
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements that have neither content nor an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICIT_CLOSE_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": BLOCK_TAGS,
}
# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "form", "menu", "nav"})
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies discussion disqus footer masthead menu modal nav navbar navigation newsletter notice
    popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
# Words that mark the main content, and words that only describe position or layout.
CONTENT_WORDS = frozenset("article blog content entry main post story".split())
LAYOUT_WORDS = frozenset(
    """area bar block bottom box buttons container inner item left links list outer page primary right secondary
    section site slot thread top wrap wrapper""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Class names that describe an element's state or topic rather than its role in the page.
DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?:has|is|no|with|without|tag|category)[-_]")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
PUNCTUATION_PATTERN = re.compile(r"[.,;:!?،؟।、。，！？]")
# Fraction of a container's score that propagates down each level of nesting.
DECAY = 0.9
# Score multipliers for: boilerplate; boilerplate that appears to wrap the article (during anchor selection only);
# and elements whose id mixes a boilerplate word with other words, as a section title might.
FURNITURE_WEIGHT = 0.02
WRAPPER_WEIGHT = 0.5
MENTION_WEIGHT = 0.8
# Score multiplier for paths inside an element that is marked as the article.
ARTICLE_WEIGHT = 4.0
# Boilerplate with a text ratio below this is never selected as the article, even if the page has nothing else.
MIN_MISLABELLED_TEXT_LENGTH = 400


@dataclass(eq=False)
class TagPath:
    """A root-to-leaf tag path, with aggregate statistics for the text blocks that end there."""

    tag: str = ""
    parent: TagPath | None = None
    weight: float = 1.0
    may_wrap_article: bool = False
    is_article: bool = False
    in_article: bool = False
    children: dict[tuple, TagPath] = field(default_factory=dict)
    blocks: int = 0
    length: int = 0
    link_length: int = 0
    marks: int = 0

    def ratios(self) -> tuple[float, float]:
        """Return non-link text length and punctuation, each over sqrt(blocks) to favour many long blocks over one."""
        if not self.blocks:
            return 0.0, 0.0
        scale = math.sqrt(self.blocks)
        return (self.length - self.link_length) / scale, (
            self.marks + 1
        ) * self.unlinked_share() / scale

    def unlinked_share(self) -> float:
        return 1 - self.link_length / self.length


class Page(HTMLParser):
    """Parses a page into text blocks in document order and tag paths with parents before children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.paths = [TagPath()]
        self.blocks: list[tuple[TagPath, str]] = []
        self._path, self._open = self.paths[0], Counter()
        self._pieces: list[str] = []
        self._link_length, self._in_link = 0, False
        # Stack of open tags, starting from the outermost hidden element.
        self._unseen: list[str] = []
        self._open_unseen: Counter[str] = Counter()
        self.feed(html)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Exempt <html>, because some pages hide the root element until a script has run.
        is_hidden_inline = (
            tag not in BLOCK_TAGS and tag != "html" and _is_hidden(dict(attrs))
        )
        if self._unseen or tag in INVISIBLE_TAGS or is_hidden_inline:
            if tag not in VOID_TAGS:
                self._unseen.append(tag)
                self._open_unseen[tag] += 1
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in BREAK_TAGS:
            self._end_block()
        elif tag in BLOCK_TAGS:
            self._end_block()
            while tag in IMPLICIT_CLOSE_TAGS.get(self._path.tag, ()):
                self._leave()
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._open_unseen[tag]:
            while self._leave_unseen() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS and (self._open[tag] or not self._unseen):
            while self._unseen:
                self._leave_unseen()
            self._end_block()
            self._in_link = False
            while self._open[tag] and self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._link_length += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._path
        names = _names(attrs.get("class")) + _names(attrs.get("role"))
        path = _new_path(parent, tag, names, _names(attrs.get("id")), _is_hidden(attrs))
        # Ids differ between elements of the same kind, so the key includes only the role they imply.
        path_key = (tag, frozenset(names), path.weight, path.is_article)
        if path_key not in parent.children:
            parent.children[path_key] = path
            self.paths.append(path)
        self._path = parent.children[path_key]
        self._open[tag] += 1

    def _leave(self) -> str:
        tag, self._path = self._path.tag, self._path.parent
        self._open[tag] -= 1
        return tag

    def _leave_unseen(self) -> str:
        tag = self._unseen.pop()
        self._open_unseen[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append((self._path, text))
            self._path.blocks += 1
            self._path.length += len(text)
            self._path.link_length += min(self._link_length, len(text))
            self._path.marks += len(PUNCTUATION_PATTERN.findall(text))
        self._pieces, self._link_length = [], 0


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(
        " ", ""
    )


def _names(attribute: str | None) -> list[tuple[str, ...]]:
    """Tokenise each name in a class, role or id attribute into lowercase words, skipping descriptive names."""
    names = (
        name
        for name in (attribute or "").split()
        if not DESCRIPTIVE_CLASS_PATTERN.match(name)
    )
    return [
        words
        for name in names
        if (words := tuple(map(str.lower, NAME_TOKEN_PATTERN.findall(name))))
    ]


def _new_path(
    parent: TagPath, tag: str, names: list[tuple], ids: list[tuple], is_hidden: bool
) -> TagPath:
    """Create an element's path, deriving its weight and article flags from its tag, names and ids."""
    boilerplate_words = (
        BOILERPLATE_WORDS if parent.in_article else BOILERPLATE_WORDS | {"header"}
    )
    words = set().union(*names)
    id_words = set().union(*ids) - LAYOUT_WORDS - CONTENT_WORDS
    # A leading or trailing boilerplate word takes precedence: "comment-content" and "post-comments" are not
    # content, but "content-sidebar-wrap" is.
    is_content = any(
        CONTENT_WORDS & set(name) and not boilerplate_words & {name[0], name[-1]}
        for name in names + ids
    )
    if tag in ("body", "main"):
        weight = 1.0
    elif is_hidden:
        weight = 0.0
    elif tag in BOILERPLATE_TAGS or boilerplate_words & {tag, *words}:
        weight = FURNITURE_WEIGHT
    elif id_words & boilerplate_words and tag not in HEADING_TAGS:
        weight = FURNITURE_WEIGHT if id_words <= boilerplate_words else MENTION_WEIGHT
    else:
        weight = 1.0
    is_article = tag in ("article", "main") or is_content and tag != "body"
    may_wrap_article = is_content or tag == "form" and not parent.in_article
    return TagPath(
        tag,
        parent,
        weight,
        may_wrap_article,
        is_article,
        parent.in_article or tag in ("article", "main"),
    )


def _find_anchor_path(paths: list[TagPath]) -> TagPath | None:
    """Return the path with the highest combined ratios, after applying inherited penalties and the article bonus."""
    paths_with_h1_or_main = {path for path in paths if path.tag in ("h1", "main")}
    for path in reversed(paths[1:]):
        if path in paths_with_h1_or_main:
            paths_with_h1_or_main.add(path.parent)
    weights = {paths[0]: 1.0}
    bonuses = {paths[0]: 1.0}
    for path in paths[1:]:
        is_wrapper = path.weight == FURNITURE_WEIGHT and (
            path.may_wrap_article or path in paths_with_h1_or_main
        )
        weights[path] = weights[path.parent] * (
            WRAPPER_WEIGHT if is_wrapper else path.weight
        )
        bonuses[path] = (
            ARTICLE_WEIGHT
            if path.is_article and weights[path] > FURNITURE_WEIGHT
            else bonuses[path.parent]
        )
    scores = {}
    for path in paths:
        text_ratio, punct_ratio = path.ratios()
        if (
            text_ratio
            and weights[path]
            and (
                weights[path] > FURNITURE_WEIGHT
                or text_ratio >= MIN_MISLABELLED_TEXT_LENGTH
            )
        ):
            scores[path] = (
                math.sqrt(text_ratio * punct_ratio) * weights[path] * bonuses[path]
            )
    return max(scores, key=scores.get, default=None)


def _iter_ancestors(path: TagPath | None) -> Iterator[TagPath]:
    while path:
        yield path
        path = path.parent


def _smooth_ratios(
    ratios: dict[TagPath, float], article: TagPath | None, smoothing: float
) -> dict[TagPath, float]:
    """Blend each path's ratio, normalised to the anchor's, with the best ratio in its enclosing containers.

    Ratios propagate from paragraphs to the headings, lists and quotations in the same container. They only
    propagate beyond a container to the rest of the ``article`` element that encloses the anchor.
    """
    max_child_ratio = {
        path: max([0.0, *(ratios[child] for child in path.children.values())])
        for path in ratios
    }
    max_child_ratio[article] = 1.0
    context_ratios: dict[TagPath, float] = {}
    for path, ratio in ratios.items():
        parent = path.parent
        context_ratios[path] = (
            max(
                ratio,
                max_child_ratio[parent],
                ratios[parent],
                DECAY * context_ratios[parent],
            )
            if parent
            else ratio
        )
    return {
        path: (1 - smoothing) * ratio + smoothing * context_ratios[path]
        for path, ratio in ratios.items()
    }


def _score_paths(page: Page, anchor: TagPath, smoothing: float) -> dict[TagPath, float]:
    """Score each path that has text by its combined, smoothed ratios, on a scale where the anchor scores 1."""
    anchor_ancestors = set(_iter_ancestors(anchor))
    weights = {}
    for path in page.paths:
        weights[path] = (
            1.0 if path in anchor_ancestors else weights[path.parent] * path.weight
        )
    article = next(
        (path for path in _iter_ancestors(anchor) if path.tag == "article"), None
    )
    ratios = {path: path.ratios() for path in page.paths}
    text_ratios, punct_ratios = (
        _smooth_ratios(
            {
                path: weights[path] * min(pair[i] / anchor_ratio, 1)
                for path, pair in ratios.items()
            },
            article,
            smoothing,
        )
        for i, anchor_ratio in enumerate(ratios[anchor])
    )
    scores = {
        path: weights[path]
        * math.sqrt(text_ratios[path] * punct_ratios[path])
        * path.unlinked_share()
        / anchor.unlinked_share()
        for path in page.paths
        if path.blocks
    }
    # A heading directly under one of the anchor's ancestors can also inherit part of the next block's score.
    next_score = 0.0
    for path, _ in reversed(page.blocks):
        if weights[path] > FURNITURE_WEIGHT:
            if path.tag in HEADING_TAGS and path.parent in anchor_ancestors:
                scores[path] = max(
                    scores[path], smoothing * next_score * path.unlinked_share()
                )
            next_score = scores[path]
    return scores


def extract_article(html: str, threshold: float = 0.35, smoothing: float = 0.5) -> str:
    """Return the text blocks whose paths score above ``threshold`` relative to the anchor, one per line."""
    page = Page(html)
    anchor = _find_anchor_path(page.paths)
    scores = _score_paths(page, anchor, smoothing) if anchor else {}
    return "\n".join(
        text for path, text in page.blocks if scores.get(path, 0.0) > threshold
    )


def main_text(
    html_column: str = "html", threshold: float = 0.35, smoothing: float = 0.5
) -> Column:
    """Extract the article from each full HTML page, one block per line in document order, with whitespace collapsed.

    The result is empty for null or empty pages and for pages with only short boilerplate. Malformed HTML is parsed
    on a best-effort basis at any nesting depth, and an unclosed hidden element ends with its enclosing block.
    Tied paths are all kept. No other column is read, so duplicate rows produce duplicate results.
    """

    @F.arrow_udf("string")
    def extract_articles(pages: pa.Array) -> pa.Array:
        texts = (
            extract_article(html, threshold, smoothing)
            for chunk in iter_slices(pages)
            for html in pages[chunk].to_pylist()
        )
        return pa.array(texts, pa.string())

    return extract_articles(text_of(html_column))
