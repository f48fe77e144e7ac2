"""Extract a page's main text using tag-path ratios.

See Wu et al., "Web News Extraction via Path Ratios", CIKM 2013. Article text is concentrated under
a few tag paths with long, punctuated blocks. The length and punctuation features are smoothed over
the path tree so that headings, lists and short paragraphs score like the nearby body text. The two
are then combined into one score, and paths scoring near the page's maximum are treated as content.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoledger.llm.columns import valid_utf8, with_fields
from chronoledger.llm.tag_paths import (
    ADVERT_NAMES,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Page,
    PathNode,
)
from chronoledger.llm.workers import iter_texts, prepare_workers

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion foot footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply respond "
    "share sharing side sidebar signup social subscribe toolbar topbar widget".split()
)

# Tags and keywords that indicate the article itself.
ARTICLE_NAMES = frozenset("article entry post story".split())

# Fraction of a feature propagated across a container boundary (outer: article or top-level).
INNER_EDGE_WEIGHT = 0.78
OUTER_EDGE_WEIGHT = 0.5

# Weight applied to text outside any marked article, and again to text that is not under a title.
UNMARKED_WEIGHT = 0.5

# Minimum fraction of the top score for content. Paths one inner edge from the top path qualify.
THRESHOLD = 0.55

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؟।]")


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``text``, the article extracted from each row's full ``html``, and its length ``n_chars``.

    Blocks under paths scoring at least ``threshold`` times the page's top score are joined with a
    space, with character references decoded and whitespace collapsed. Tied paths are all included.
    The text is empty if the HTML is null or has no content, and malformed markup is parsed on a
    best-effort basis. Rows are processed independently, so duplicates are preserved and empty
    input produces empty output.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, threshold) for html in iter_texts(html_batch)], pa.string()
        )

    pages = with_fields(pages, F.struct(extract(valid_utf8("html")).alias("text")))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the article text from a single page."""
    page = Page(html)
    scores = path_scores(page)
    is_content = (scores > 0) & (scores >= threshold * scores.max())
    return " ".join(block.text for block in page.blocks if is_content[block.path])


def path_scores(page: Page) -> np.ndarray:
    """Compute the combined score of each path. Boilerplate and link-only paths score 0."""
    paths = page.paths
    in_article = _ancestor_max(paths, [_is_article(node) for node in paths])
    totals = np.zeros((len(paths), 4))
    for path, text, link_chars in page.blocks:
        # An article's title often links to the article itself.
        if in_article[path] and paths[path].tag == "h1":
            link_chars = 0
        totals[path] += (
            1,
            len(text),
            len(text) - link_chars,
            len(_PUNCTUATION.findall(text)),
        )
    block_counts, chars, non_link_chars, punct_counts = totals.T
    non_link_ratio = non_link_chars / np.maximum(chars, 1)
    block_counts = np.maximum(block_counts, 1)
    punct_counts = punct_counts * non_link_ratio

    title_parents = {node.parent for node in paths if node.tag == "h1"}
    under_title = _ancestor_max(
        paths, [path in title_parents for path in range(len(paths))]
    )
    eligible = ~_boilerplate_mask(paths, in_article, non_link_chars)
    record_counts = _ancestor_max(
        paths, [max(1, page.records[path]) for path in range(len(paths))]
    )
    weight = (
        eligible
        * UNMARKED_WEIGHT**~in_article
        * UNMARKED_WEIGHT**~under_title
        / np.sqrt(record_counts)
    )

    # Each feature is the geometric mean of a path's total per record and its ratio per block.
    edges = [
        _edge_weights(node, in_article[node.parent], page.records[i])
        for i, node in enumerate(paths)
    ]
    length = _smooth_feature(
        paths, edges, weight * non_link_chars / np.sqrt(block_counts)
    )
    punctuation = _smooth_feature(
        paths,
        edges,
        weight * np.sqrt((1 + punct_counts) * (1 + punct_counts / block_counts)),
    )
    return eligible * length * punctuation * np.minimum(1, 2 * non_link_ratio)


def _is_article(node: PathNode) -> bool:
    return node.tag in ARTICLE_NAMES or not ARTICLE_NAMES.isdisjoint(node.names)


def _edge_weights(
    node: PathNode, inside_article: bool, record_count: int
) -> tuple[float, float]:
    """Return a path's child-to-parent and parent-to-child feature propagation weights."""
    if node.tag in PARAGRAPH_TAGS or inside_article:
        weight = 1.0
    else:
        weight = (
            OUTER_EDGE_WEIGHT
            if node.parent == 0 or _is_article(node)
            else INNER_EDGE_WEIGHT
        )
    return weight, (
        OUTER_EDGE_WEIGHT if node.tag == "div" and record_count > 1 else weight
    )


def _smooth_feature(
    paths: list[PathNode], edges: list[tuple], feature: np.ndarray
) -> np.ndarray:
    """Propagate a feature up and down the tree, keeping the maximum weighted value per path."""
    values, (up_weights, down_weights) = feature.tolist(), zip(*edges)
    for path in range(len(paths) - 1, 0, -1):
        parent = paths[path].parent
        values[parent] = max(values[parent], up_weights[path] * values[path])
    for path in range(1, len(paths)):
        values[path] = max(
            values[path], down_weights[path] * values[paths[path].parent]
        )
    return np.array(values)


def _boilerplate_mask(
    paths: list[PathNode], in_article: np.ndarray, non_link_chars: np.ndarray
) -> np.ndarray:
    """Flag paths inside a menu, header, footer, sidebar, notice, advert, form or comment.

    Boilerplate tags are always flagged. A form, nested article or element with a boilerplate name
    is exempt if it contains the page's title and more body text than lies outside all boilerplate,
    since many sites wrap the whole page in one. For a form, containing a ``nav`` or ``article``
    element counts the same as containing the title.
    """
    in_article_tag = _ancestor_max(paths, [node.tag == "article" for node in paths])
    definite, suspected = np.zeros((2, len(paths)), bool)
    for path, (parent, tag, _, names) in enumerate(paths):
        is_reply = tag == "article" and in_article_tag[parent]
        is_page_header = not in_article[path] and (tag == "header" or "header" in names)
        definite[path] = tag in BOILERPLATE_TAGS or is_page_header and tag == "header"
        suspected[path] = (
            tag == "form"
            or is_reply
            or is_page_header
            or bool(names & BOILERPLATE_NAMES)
        )

    has_title = _subtree_sums(paths, [node.tag in ("h1", "main") for node in paths]) > 0
    has_regions = (
        _subtree_sums(paths, [node.tag in ("article", "nav") for node in paths]) > 0
    )
    has_title |= has_regions & [node.tag == "form" for node in paths]
    body_chars = non_link_chars * [node.tag not in HEADING_TAGS for node in paths]
    subtree_chars = _subtree_sums(
        paths, body_chars * ~_ancestor_max(paths, definite | suspected & ~has_title)
    )
    outside_chars = body_chars @ ~_ancestor_max(paths, definite | suspected)
    return _ancestor_max(
        paths, definite | suspected & ~(has_title & (subtree_chars > outside_chars))
    )


def _ancestor_max(paths: list[PathNode], values: np.ndarray | list) -> np.ndarray:
    """Return the maximum value (logical OR for flags) over each path and its ancestors."""
    values = list(values)
    for path, node in enumerate(paths):
        values[path] = max(values[path], values[node.parent])
    return np.array(values)


def _subtree_sums(paths: list[PathNode], values: np.ndarray | list[bool]) -> np.ndarray:
    """Sum the values over each path and its descendants."""
    totals = list(map(float, values))
    for path in range(len(paths) - 1, 0, -1):
        totals[paths[path].parent] += totals[path]
    return np.array(totals)
