"""Extract the main text of web pages using tag path ratios.

An article's blocks share a few tag paths with long, punctuated text. Text length and punctuation
counts are aggregated per path and combined into one score. Smoothing propagates paragraph scores to
nearby headings and lists, and paths scoring close to the maximum are kept. See Wu et al.,
"Web News Extraction via Path Ratios" (2013).

Tags and names that suggest menus, adverts or comments penalize a path but do not exclude it.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from songmart.llm.columns import unwrap_rows, wrap_rows
from songmart.llm.html_blocks import (
    ADVERT_NAMES,
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    TagPath,
    parse_blocks,
)
from songmart.llm.tasks import Batches, rebatch_by_bytes, map_batches, utf8_bytes

# Tags, and words in a class, id or role, that indicate boilerplate.
_ASIDE_TAGS = frozenset("aside dialog footer menu nav".split())
_ASIDE_NAMES = ADVERT_NAMES | frozenset(
    "breadcrumb breadcrumbs comment commentlist comments complementary contentinfo dialog disqus "
    "footer masthead modal nav navbar newsletter pagination popup promo replies reply sidebar "
    "sponsor sponsored subscribe".split()
)
_ASIDE_WEIGHT = 0.05

# Weaker boilerplate signals: these words are also used for topics and article wrappers.
_DOUBTFUL_NAMES = frozenset(
    "banner consent cookie cookies copyright header menu navigation notice related share social "
    "widget".split()
)
_DOUBTFUL_WEIGHT = 0.2
_DOUBTFUL_WEIGHT_IN_MAIN_PART = 0.5

# The score of a single letter. A path penalized below this is zeroed, even if it is the only one.
_MIN_SCORE = 1

# Score multiplier for content outside an `article` or `main` element.
_OUTSIDE_WEIGHT = 0.05

# Scores propagate to nearby blocks with Gaussian decay over block distance. They decay further for
# each layout element by which the paths differ, though only slightly within the same article.
_KERNEL = {offset: math.exp(-(offset**2) / 18) for offset in range(-4, 5) if offset}
_STEP_WEIGHT = 0.2
_STEP_WEIGHT_IN_ARTICLE = 0.8
_MAX_STEPS = 4

# Clause-ending punctuation in Latin, East Asian, Arabic and Indic scripts.
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")


class _PathContext(NamedTuple):
    """A path's innermost layout element, depth, enclosing article, main-content flag and weight."""

    frame: TagPath
    depth: int
    article: TagPath | None
    in_main_part: bool
    weight: float


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Replace the `html` column of `pages` with the extracted main `text`, without a shuffle.

    See `main_text`. Null HTML yields an empty string, and duplicate rows are preserved. Other
    columns pass through, except that an existing `text` column is overwritten.
    """

    def extract(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "html"):
            documents = (
                page.decode(errors="replace") for page in utf8_bytes(batch["html"])
            )
            texts = pa.array(
                [main_text(html, threshold) for html in documents], pa.string()
            )
            yield batch.drop_columns("html").append_column("text", texts)

    wrapped_df = wrap_rows(pages, html=col("html"))
    wrapped_df = wrapped_df.withColumn("row", col("row").dropFields("html"))
    schema = wrapped_df.select("row").schema.add("text", "string")
    return unwrap_rows(map_batches(wrapped_df, extract, schema), "text")


def main_text(html: str, threshold: float = 0.4) -> str:
    """Return the blocks whose path scores at least `threshold` times the top score, one per line.

    Character references are decoded, and whitespace within a block is collapsed. A page containing
    only links and short boilerplate yields an empty string.
    """
    paths, blocks = parse_blocks(html)
    contexts = _build_path_contexts(paths)
    scores = _smooth_scores(_score_paths(blocks, contexts), blocks, contexts)
    cutoff = threshold * max(scores.values(), default=0)
    return "\n".join(block.text for block in blocks if 0 < scores[block.path] >= cutoff)


def _build_path_contexts(paths: Sequence[TagPath]) -> dict[TagPath, _PathContext]:
    root, *descendants = paths
    contexts = {root: _PathContext(root, 0, None, False, 1.0)}
    for path in descendants:
        parent = contexts[path.parent]
        is_content_header = path.tag == "header" and parent.in_main_part
        frame_and_depth = (
            parent[:2]
            if path.tag in PROSE_TAGS or is_content_header
            else (path, parent.depth + 1)
        )
        article = path if path.tag == "article" else parent.article
        in_main_part = parent.in_main_part or path.tag in ("article", "main")
        contexts[path] = _PathContext(
            *frame_and_depth,
            article,
            in_main_part,
            parent.weight * _element_weight(path, parent)
        )
    return contexts


def _element_weight(path: TagPath, parent: _PathContext) -> float:
    """Return the score multiplier for an element's subtree, based on its tag and names."""
    if path.tag in _ASIDE_TAGS or (path.tag == "header" and not parent.in_main_part):
        return _ASIDE_WEIGHT
    # A page-level wrapper may be a form or have a name such as "content-sidebar".
    if path.holds_headline:
        return 1
    # A nested article is a comment or a teaser for another article.
    if (
        path.tag == "form"
        or (path.tag == "article" and parent.article)
        or path.names & _ASIDE_NAMES
    ):
        return _ASIDE_WEIGHT
    if not path.names & _DOUBTFUL_NAMES:
        return 1
    # Article sections are named after their headings, such as "related-work".
    if path.tag == "section" and parent.in_main_part and path.names - _DOUBTFUL_NAMES:
        return 1
    return _DOUBTFUL_WEIGHT_IN_MAIN_PART if parent.in_main_part else _DOUBTFUL_WEIGHT


def _score_paths(
    blocks: Sequence[Block], contexts: dict[TagPath, _PathContext]
) -> dict[TagPath, float]:
    """Score paths by the geometric mean of total and per-block text length and punctuation count.

    Link text is excluded from the length. The mean is scaled by the path's boilerplate penalties.
    """
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    scores = {}
    for path, path_blocks in blocks_by_path.items():
        length = sum(len(block.text) * (1 - block.link_share) for block in path_blocks)
        punct_count = sum(
            len(_PUNCTUATION.findall(block.text)) for block in path_blocks
        )
        product = (
            length
            * (length / len(path_blocks))
            * (1 + punct_count)
            * (1 + punct_count / len(path_blocks))
        )
        score = product**0.25 * contexts[path].weight
        if contexts[path].weight < 1 and score < _MIN_SCORE:
            score = 0
        scores[path] = score * (1 if contexts[path].in_main_part else _OUTSIDE_WEIGHT)
    return scores


def _smooth_scores(
    scores: dict[TagPath, float],
    blocks: Sequence[Block],
    contexts: dict[TagPath, _PathContext],
) -> dict[TagPath, float]:
    """Propagate scores between nearby blocks, forward then backward, keeping each path's maximum.

    Link-heavy blocks receive no score unless they are headings, and no path receives a score from
    a less penalized one.
    """
    smoothed = dict(scores)
    for i in [*range(len(blocks)), *reversed(range(len(blocks)))]:
        path = blocks[i].path
        if blocks[i].is_mostly_links and path.tag not in HEADING_TAGS:
            continue
        for offset, kernel_weight in _KERNEL.items():
            neighbour = (
                blocks[i + offset].path if 0 <= i + offset < len(blocks) else path
            )
            if (
                smoothed[neighbour] > smoothed[path]
                and contexts[neighbour].weight <= contexts[path].weight
            ):
                similarity = _path_similarity(path, neighbour, offset > 0, contexts)
                smoothed[path] = max(
                    smoothed[path], smoothed[neighbour] * kernel_weight * similarity
                )
    return smoothed


def _path_similarity(
    path: TagPath,
    other: TagPath,
    precedes_other: bool,
    contexts: dict[TagPath, _PathContext],
) -> float:
    distance = _path_distance(contexts[path], contexts[other], contexts)
    if distance and precedes_other and path.tag in HEADING_TAGS:
        # A heading often appears just outside the element that contains its paragraphs.
        distance -= 1
    article = contexts[path].article
    in_same_article = article is not None and article is contexts[other].article
    return (_STEP_WEIGHT_IN_ARTICLE if in_same_article else _STEP_WEIGHT) ** distance


def _path_distance(
    left: _PathContext, right: _PathContext, contexts: dict[TagPath, _PathContext]
) -> int:
    """Return the edit distance between two paths in layout elements, capped at `_MAX_STEPS`."""
    distance = 0
    while left.frame is not right.frame and distance < _MAX_STEPS:
        if left.depth < right.depth:
            left, right = right, left
        left = contexts[left.frame.parent]
        distance += 1
    return distance
