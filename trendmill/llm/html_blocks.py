"""Parse HTML pages into sequences of leaf text blocks and compute their feature vectors."""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trendmill.llm.words import split_words

# Standard HTML elements, grouped by their effect on text flow.
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
SECTION_TAGS = (
    "article",
    "aside",
    "footer",
    "form",
    "header",
    "main",
    "nav",
    "section",
)
BLOCK_TAGS = (
    "div",
    *SECTION_TAGS,
    *HEADING_TAGS,
    *"p li ul ol dl dt dd table tr td th caption blockquote pre figure figcaption".split(),
)
BLOCK_BOUNDARY_TAGS = frozenset(
    (
        *BLOCK_TAGS,
        *"address body center details dialog fieldset hgroup hr legend menu summary".split(),
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Landmark flags for a block's tag path, and the tags, roles, classes and ids that usually signal them.
ARTICLE, MAIN, CLUTTER, HEADER, FORM, LINK, HIDDEN = (1 << bit for bit in range(7))
LANDMARK_NAMES = {
    ARTICLE: "article entry post story",
    MAIN: "content main",
    HEADER: "header",
    FORM: "form",
    CLUTTER: """
        ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs button comment
        comments complementary consent contentinfo cookie cookies copyright dialog discussion foot
        footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager
        pagination popup promo recommended related replies reply search share sharing side sidebar
        signup social sponsor sponsored subscribe teaser toolbar topbar widget
    """,
}
_LANDMARKS_BY_NAME = {
    name: flag for flag, names in LANDMARK_NAMES.items() for name in names.split()
}

# Feature vector layout: path tags, hashed path names, landmarks, block statistics, hashed words.
NAME_BUCKETS = 96 - len(BLOCK_TAGS)
PATH_BITS = len(BLOCK_TAGS) + NAME_BUCKETS
WORD_BUCKETS = 128
NUM_FEATURES = PATH_BITS + 3 + 7 + WORD_BUCKETS

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?![^<>]*/>)
        .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Modifier classes such as has-sidebar or tag-social describe the page and are not landmarks.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)-\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


class Element(NamedTuple):
    """An open element and its inherited state; ``block`` is the depth of its nearest block element."""

    tag: str
    path: int
    marks: int
    block: int


class Block(NamedTuple):
    """A leaf text block; ``closed`` and ``opened`` count block elements since the previous block."""

    text: str
    path: int
    marks: int
    link_share: float
    closed: int
    opened: int

    @property
    def cluttered(self) -> bool:
        return bool(self.marks & (CLUTTER | HEADER | FORM))


def leaf_blocks(page: str) -> list[Block]:
    """Split a page's visible text at block element boundaries and normalize its whitespace.

    Missing and unmatched end tags are tolerated. An unterminated comment, script or tag extends to
    the end of the page.
    """
    blocks, fragments, prev_depth, min_depth = [], [], 0, 0
    for text, element, level in _iter_text_events(page):
        if element:
            fragments.append((text, element))
            depth = level
            continue
        if fragments and (
            block_text := " ".join("".join(text for text, _ in fragments).split())
        ):
            _, dominant = max(fragments, key=lambda fragment: len(fragment[0].strip()))
            link_chars = sum(
                len(text.strip()) for text, parent in fragments if parent.marks & LINK
            )
            depth_changes = max(prev_depth - min_depth, 0), max(depth - min_depth, 0)
            blocks.append(
                Block(
                    block_text,
                    dominant.path,
                    dominant.marks,
                    min(link_chars / len(block_text), 1),
                    *depth_changes,
                )
            )
            prev_depth = min_depth = depth
        fragments, min_depth = [], min(min_depth, level)
    return blocks


def featurize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Return a feature matrix with one row per block and ``NUM_FEATURES`` columns."""
    if not blocks:
        return np.zeros((0, NUM_FEATURES), np.float32)
    texts, paths, *numeric_fields = zip(*blocks, strict=True)
    flags, link_densities, closed, opened = map(np.array, numeric_fields)
    packed_paths = b"".join(path.to_bytes(PATH_BITS // 8, "little") for path in paths)
    path_bits = np.unpackbits(np.frombuffer(packed_paths, np.uint8), bitorder="little")

    words = split_words(pa.array(texts, pa.string())).hashes
    flat_idx = words.owners * WORD_BUCKETS + words.values.view(np.int64) % WORD_BUCKETS
    word_counts = np.bincount(flat_idx, minlength=len(blocks) * WORD_BUCKETS).reshape(
        len(blocks), -1
    )
    columns = [
        *(flags & mask > 0 for mask in (ARTICLE, MAIN, CLUTTER | HEADER | FORM)),
        np.log1p(np.minimum(words.sizes, 200)) / 3,
        link_densities,
        [text[-1] in ".!?" for text in texts],
        closed > 1,
        opened > 1,
        np.minimum(closed, 4) / 4,
        np.minimum(opened, 4) / 4,
    ]
    feature_groups = (
        path_bits.reshape(len(blocks), -1),
        np.transpose(columns),
        word_counts / words.sizes[:, None],
    )
    return np.hstack(feature_groups, dtype=np.float32)


def mask_landmark_features(features: np.ndarray) -> np.ndarray:
    """Return the features as if the page were structured with only anonymous ``div`` elements."""
    masked = features.copy()
    masked[:, 0] = masked[:, : 1 + len(SECTION_TAGS)].max(axis=1)
    masked[:, 1 : 1 + len(SECTION_TAGS)] = masked[
        :, len(BLOCK_TAGS) : PATH_BITS + 3
    ] = 0
    return masked


def landmark_labels(blocks: Sequence[Block]) -> np.ndarray | None:
    """Return a mask of the blocks that the markup declares as main text, or None if there are none."""
    for landmark in (ARTICLE, MAIN):
        labels = np.array(
            [bool(block.marks & landmark) and not block.cluttered for block in blocks]
        )
        if labels.any():
            return labels
    return None


def _iter_text_events(page: str) -> Iterator[tuple[str, Element | None, int]]:
    """Yield ``(text, element, level)`` per text fragment, and ``("", None, level)`` per block boundary."""
    stack = [Element("", 0, 0, 0)]
    levels = [0]
    depths_by_tag = defaultdict(list)

    def pop_to_depth(depth: int) -> None:
        while len(stack) > depth:
            depths_by_tag[stack.pop().tag].pop()
            levels.pop()

    # Group each text fragment with the capture groups of the markup that follows it.
    token_iters = [iter(_MARKUP_PATTERN.split(page))] * (1 + _MARKUP_PATTERN.groups)
    for text, _, end_slash, tag, attributes in zip_longest(*token_iters):
        if text and not stack[-1].marks & HIDDEN:
            yield _decode_entities(text), stack[-1], levels[-1]
        if not tag:
            continue
        tag = tag.lower()
        is_boundary = tag in BLOCK_BOUNDARY_TAGS
        if tag == "br":
            yield " ", stack[-1], levels[-1]
        elif end_slash:
            if depths_by_tag[tag] and (
                is_boundary
                or tag in NON_TEXT_TAGS
                or depths_by_tag[tag][-1] > stack[-1].block
            ):
                pop_to_depth(depths_by_tag[tag][-1])
        elif is_boundary:
            while stack[stack[-1].block].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                pop_to_depth(stack[-1].block)
        if is_boundary:
            yield "", None, levels[-1]
        if not (
            end_slash or tag in VOID_TAGS or attributes[-2:] in ("/", " /", "'/", '"/')
        ):
            depths_by_tag[tag].append(len(stack))
            stack.append(_open_element(stack[-1], tag, attributes, len(stack)))
            levels.append(levels[-1] + is_boundary)
    yield "", None, 0


def _open_element(parent: Element, tag: str, attributes: str, depth: int) -> Element:
    path = parent.path
    inherited_flags = parent.marks
    own_flags = _LANDMARKS_BY_NAME.get(tag, 0)
    if tag in BLOCK_TAGS:
        path |= 1 << BLOCK_TAGS.index(tag)
    for name, *values in (
        _ATTRIBUTE_PATTERN.findall(attributes) if tag not in ("html", "body") else ()
    ):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role", "itemprop"):
            for token in map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", value)),
            ):
                path |= 1 << (
                    len(BLOCK_TAGS) + zlib.crc32(token.encode()) % NAME_BUCKETS
                )
                own_flags |= _LANDMARKS_BY_NAME.get(token, 0)
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            own_flags |= HIDDEN
    if tag == "main":
        inherited_flags = inherited_flags & HIDDEN
        own_flags = own_flags & (MAIN | ARTICLE | HIDDEN)
    elif own_flags & (ARTICLE | MAIN):
        # Some sites wrap the whole page in a form.
        inherited_flags &= ~FORM
    if tag in HEADING_TAGS and inherited_flags & (ARTICLE | MAIN):
        inherited_flags = inherited_flags & ~HEADER
        own_flags = own_flags & ~HEADER
    own_flags |= HIDDEN * (tag in NON_TEXT_TAGS) | LINK * (tag == "a")
    return Element(
        tag,
        path,
        inherited_flags | own_flags,
        depth if tag in BLOCK_BOUNDARY_TAGS else parent.block,
    )


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
