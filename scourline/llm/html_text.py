"""Main text extraction from web pages with a two-pass, rule-based classifier (after Pomikálek's jusText, 2011).

The first pass classifies each block independently by length, link density and stop-word density. The second pass
resolves the undecided blocks using the labels of their nearest classified neighbours.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scourline.llm.frames import Columns, add_text_features
from scourline.llm.html_blocks import Block, Zone, split_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about all an and are as at be been but by can for from had has have he her his i if in is it its more not
    of on or she so that the their there they this to was we were which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat im ist mit nach nicht
    sich sie sind und von wie wird zu
    à au aux avec ce dans de des du elle en est et il la le les mais ne par pas plus pour que qui se sont sur un une
    al como con del el las lo los más no para pero por su sus una y""".split()
)
_WORD = re.compile(r"\w+")


class _Label(Enum):
    GOOD = auto()
    BAD = auto()
    LIKELY = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters; densities are fractions of characters or words.

    Inside an element marked up as the article, a higher link density is allowed and low stop-word density alone
    does not reject a block, since tables, code and unsupported languages have no stop words.
    """

    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    html_col: str = "html",
    separator: str = "\n",
) -> DataFrame:
    """Add a ``text`` column with each page's content blocks in order, joined by ``separator``. Requires no shuffle.

    Pages are parsed in full, even if long or malformed. Null or empty pages, and pages without an article, yield an
    empty string. All rows are kept; an existing ``text`` column is overwritten and other columns pass through.
    """

    def extract_batch(column: pa.Array) -> Columns:
        return {
            "text": [
                separator.join(extract_main_blocks(page or "", rules))
                for page in column.to_pylist()
            ]
        }

    return add_text_features(pages, col(html_col), extract_batch, "text string")


def extract_main_blocks(page: str, rules: BlockRules = BlockRules()) -> list[str]:
    """Return the text of each block in the page's main content."""
    if content_texts := _select_content_texts(*_candidates(split_blocks(page)), rules):
        return content_texts
    # Retry with tags only: a layout class such as "sidebar-left" can make the whole page look like boilerplate.
    blocks, in_article = _candidates(split_blocks(page, read_names=False))
    return (
        _select_content_texts(blocks, in_article, rules)
        if in_article and blocks[0].heading == "h1"
        else []
    )


def _select_content_texts(
    blocks: list[Block], in_article: bool, rules: BlockRules
) -> list[str]:
    labels = [_classify_block(block, rules, in_article) for block in blocks]
    likely_indices = [idx for idx, label in enumerate(labels) if label is _Label.LIKELY]
    if likely_indices and _Label.GOOD not in labels:
        labels[max(likely_indices, key=lambda idx: len(blocks[idx].text))] = _Label.GOOD
    return [
        block.text
        for block, is_content in zip(
            blocks, _classify_in_context(blocks, labels, in_article)
        )
        if is_content
    ]


def _candidates(blocks: list[Block]) -> tuple[list[Block], bool]:
    """Return the candidate content blocks and whether the markup identifies them as the article.

    Prefer the marked-up article, unless it is only a teaser relative to the rest of the page's text. Otherwise
    use the element enclosing the title if it contains most of the text, and fall back to all blocks.
    """
    non_article_length = _unlinked_length(
        [block for block in blocks if block.zone in (Zone.PLAIN, Zone.MAIN)]
    )
    for zone in (Zone.ARTICLE, Zone.MAIN):
        body = [block for block in blocks if block.zone is zone]
        body_with_headings = [
            b
            for b in blocks
            if b.zone is zone or b.zone is Zone.ARTICLE_HEADER and b.heading
        ]
        if body and (
            any(block.heading == "h1" for block in body_with_headings)
            or 4 * _unlinked_length(body) >= non_article_length
        ):
            return body_with_headings, True
    plain_blocks = [block for block in blocks if block.zone is Zone.PLAIN]
    if container := next(
        (block.container for block in plain_blocks if block.heading == "h1"), 0
    ):
        sibling_indices = [
            idx
            for idx, block in enumerate(plain_blocks)
            if block.container == container
        ]
        if (
            2
            * _unlinked_length(
                enclosed := plain_blocks[sibling_indices[0] : sibling_indices[-1] + 1]
            )
            > non_article_length
        ):
            return enclosed, True
    return blocks, False


def _unlinked_length(blocks: list[Block]) -> int:
    return sum(len(block.text) - block.link_characters for block in blocks)


def _classify_block(block: Block, rules: BlockRules, in_article: bool) -> _Label:
    length = len(block.text)
    if in_article and block.heading == "h1":
        return _Label.GOOD
    if not in_article and (
        block.zone in (Zone.FURNITURE, Zone.FORM) or "©" in block.text
    ):
        return _Label.BAD
    if block.link_characters > length * (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    ):
        return _Label.BAD
    if length < rules.short_length:
        return _Label.SHORT
    words = _WORD.findall(block.text.lower())
    stop_word_count = sum(map(rules.stop_words.__contains__, words))
    if (
        stop_word_count > rules.many_stop_words * len(words)
        and length >= rules.long_length
    ):
        return _Label.GOOD
    return (
        _Label.LIKELY
        if in_article or stop_word_count > rules.few_stop_words * len(words)
        else _Label.BAD
    )


def _classify_in_context(
    blocks: list[Block], labels: list[_Label], in_article: bool
) -> list[bool]:
    """Return whether each block is content. Article boundaries count as good neighbours, page boundaries as bad.

    A heading inherits the result of the text below it. A likely block needs one good neighbour. A short block needs
    two, or one in the same container; inside an article, any good neighbour is enough.
    """
    is_content = {
        idx: label is _Label.GOOD
        for idx, label in enumerate(labels)
        if label in (_Label.GOOD, _Label.BAD)
    }
    is_content[-1] = is_content[len(blocks)] = in_article

    def find_nearest_classified(indices: range) -> dict[int, int]:
        return dict(
            zip(
                indices,
                accumulate(
                    indices, lambda last, idx: idx if idx in is_content else last
                ),
            )
        )

    for undecided_label in (_Label.LIKELY, _Label.SHORT):
        above, below = find_nearest_classified(
            range(-1, len(blocks))
        ), find_nearest_classified(range(len(blocks), -1, -1))
        for idx, block in enumerate(blocks):
            if labels[idx] is undecided_label:
                good_neighbours = [
                    neighbour
                    for neighbour in (above[idx], below[idx])
                    if is_content[neighbour]
                ]
                if block.heading:
                    is_content[idx] = is_content[below[idx]]
                elif (
                    undecided_label is _Label.LIKELY
                    or in_article
                    or len(good_neighbours) != 1
                ):
                    is_content[idx] = bool(good_neighbours)
                else:
                    is_content[idx] = (
                        blocks[good_neighbours[0]].container == block.container
                    )
    return [is_content[idx] for idx in range(len(blocks))]
