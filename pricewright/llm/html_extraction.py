"""Main text extraction from web pages by wrapper induction.

Each host's pages are hash-partitioned into cohorts. A cohort's DOM trees are aligned by simple tree
matching (Yang, 1991) and merged into one site template (the wrapper). Text that is constant across
pages is boilerplate. Slots whose text varies and is not mostly links count as content, and the
region of the page where content is concentrated is extracted as the article.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, chain, dropwhile, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from pricewright.llm.arrays import slice_batches
from pricewright.llm.dom import TEXT_TAG, Node, parse_html
from pricewright.llm.frames import broadcast_if_small, text_or_empty
from pricewright.llm.recursion import Recursion, run_trampoline
from pricewright.llm.url_filter import extract_host
from pricewright.session import materialize

# A block is constant if it appears in its slot on this fraction of the pages that have the slot.
# If the slot also has variable text, several pages are needed to distinguish boilerplate from
# articles that happen to share a line.
CONSTANT_RATIO_THRESHOLD = 0.8
PAGES_FOR_MIXED_SLOT = 5
LINK_DENSITY_THRESHOLD = 0.6
# A paragraph of at least this many characters counts as prose even if it is entirely link text.
MIN_PROSE_CHARS = 100
# Minimum fraction of the content for a node to be selected as the article: on content alone, and
# with a semantic tag or headline, respectively.
DOMINANT_SHARE, MARKED_SHARE = 0.6, 0.3
# A node such as a sidebar is boilerplate if its fraction of text shared with other pages exceeds
# the article's by more than this margin.
BOILERPLATE_RATIO_THRESHOLD = 0.5

_MATCH_CACHE_SIZE = 1 << 18
_PAGES_PER_BATCH = 200


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    cohort_pages: int = 32,
    cohort_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each row's id, url, main ``text`` and the number of ``template_blocks`` removed.

    The text contains the article's blocks in document order, one per line, with character
    references decoded and whitespace collapsed. Each host is hash-partitioned into cohorts capped
    at roughly ``cohort_pages`` pages and ``cohort_bytes`` bytes, so a skewed host is spread across
    all tasks and every page contributes to a site template.

    If a page is the only one on its host, or is grouped only with its duplicates, no template can
    be learned and extraction relies on the page's own structure. The same applies if its URL is
    null or has no host. Null or empty HTML gives empty text. Malformed, deeply nested and long
    pages are parsed in full. Ids may be null or duplicated, empty input gives an empty result, and
    other columns are ignored.
    """
    prepared = pages.select(
        col(id_column).alias("id"),
        make_valid_utf8(url_column).alias("url"),
        text_or_empty(html_column).alias("html"),
        extract_host(url_column).alias("host"),
    ).withColumn("site", xxhash64("host"))
    num_cohorts = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / cohort_bytes
    )
    large_sites = (
        prepared.groupBy("site")
        .agg(ceil(num_cohorts).alias("cohorts"))
        .where("cohorts > 1")
    )
    cohort_id = pmod(xxhash64("id", "url", "html"), coalesce("cohorts", lit(1)))
    salted = prepared.join(
        broadcast_if_small(materialize(large_sites)), "site", "left"
    ).select("host", cohort_id.alias("cohort"), "id", "url", "html")
    schema = (
        prepared.select("id", "url")
        .schema.add("text", "string")
        .add("template_blocks", "integer")
    )
    arrow_schema = to_arrow_schema(schema)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in slice_batches(batches, "html") for row in batch.to_pylist()
        )
        cohorts = groupby(rows, lambda row: (row["host"], row["cohort"]))
        results = (
            row for (host, _), group in cohorts for row in _extract_cohort(host, group)
        )
        for chunk in batched(results, _PAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        salted.repartition("host", "cohort")
        .sortWithinPartitions("host", "cohort", "id", "url", xxhash64("html"))
        .mapInArrow(extract_partition, schema)
        .toDF(id_column, url_column, "text", "template_blocks")
    )


@dataclass(eq=False)
class Slot:
    """A site template node, with text statistics aggregated over the pages that contain it."""

    label: tuple[str, str]
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    blocks: Counter = field(default_factory=Counter)
    template: frozenset = frozenset()
    is_menu: bool = False
    # Character counts for the slot's subtree, summed over pages: all text, content text, and text
    # shared by most pages (either boilerplate or the body of near-duplicates).
    size: int = 0
    content: int = 0
    common: int = 0


def match_trees(slot: Slot | Node, node: Node) -> list[tuple[Slot | Node, Node]]:
    """Return a maximum matching of same-label nodes that preserves ancestry and sibling order."""
    if slot.label != node.label:
        return []
    matcher = _TreeMatcher(slot, node)
    pairs = []
    stack = [(slot, node)]
    while stack:
        pairs.append(stack.pop())
        stack += matcher.pair_children(*pairs[-1])
    return pairs


class _TreeMatcher:
    """Simple tree matching over whole child lists, memoized by subtree shape."""

    def __init__(self, *trees: Slot | Node) -> None:
        self._shapes, self._counts = {}, {}
        nodes, shape_ids = list(trees), {}
        for node in nodes:
            nodes += node.children
        for node in reversed(nodes):
            shape = node.label, *map(self._shapes.get, node.children)
            self._shapes[node] = shape_ids.setdefault(shape, len(shape_ids))

    def pair_children(
        self, slot: Slot | Node, node: Node
    ) -> list[tuple[Slot | Node, Node]]:
        pairs = []
        # Greedy matching is optimal for the common prefix of identically shaped children.
        for left, right in zip(slot.children, node.children):
            if self._shapes[left] != self._shapes[right]:
                break
            pairs.append((left, right))
        left_nodes = slot.children[len(pairs) :]
        right_nodes = node.children[len(pairs) :]
        backpointers = []
        if left_nodes and right_nodes:
            run_trampoline(self._align(left_nodes, right_nodes, backpointers))
        end = len(right_nodes)
        for left, packed_flags in reversed(backpointers):
            exceeds_prev_row, exceeds_prev_col = np.unpackbits(packed_flags, axis=1)[
                :, :end
            ]
            if end and exceeds_prev_row[-1]:
                end = np.flatnonzero(exceeds_prev_col)[-1]
                pairs.append((left, right_nodes[end]))
        return pairs

    def _align(
        self,
        left_nodes: list,
        right_nodes: list[Node],
        backpointers: list | None = None,
    ) -> Recursion[int]:
        """Return the maximum matching size, recording DP score increases in ``backpointers``."""
        shape_indices, by_label = {}, {}
        columns = np.array(
            [
                shape_indices.setdefault(self._shapes[r], len(shape_indices))
                for r in right_nodes
            ],
            int,
        )
        for shape_idx, right in zip(columns.tolist(), right_nodes):
            by_label.setdefault(right.label, {})[shape_idx] = right

        prev_row = np.zeros(len(right_nodes) + 1, np.int32)
        for left in (left for left in left_nodes if left.label in by_label):
            gains = np.zeros(len(shape_indices), np.int32)
            row = prev_row.copy()
            for shape_idx, right in by_label[left.label].items():
                cache_key = self._shapes[left], self._shapes[right]
                child_score = (
                    self._counts.get(cache_key)
                    if left.children and right.children
                    else 0
                )
                if child_score is None:
                    if len(self._counts) >= _MATCH_CACHE_SIZE:
                        self._counts.clear()
                    child_score = self._counts[cache_key] = yield self._align(
                        left.children, right.children
                    )
                gains[shape_idx] = 1 + child_score
            np.maximum.accumulate(
                np.maximum(prev_row[1:], prev_row[:-1] + gains[columns]), out=row[1:]
            )
            if backpointers is not None:
                backpointers.append(
                    (
                        left,
                        np.packbits(
                            [row[1:] > prev_row[1:], row[1:] > row[:-1]], axis=1
                        ),
                    )
                )
            prev_row = row
        return int(prev_row[-1])


class SiteTemplate:
    """The merged DOM tree of a site's distinct pages."""

    def __init__(self, trees: Sequence[Node]) -> None:
        self._slots: dict[Node, Slot] = {}
        root = Slot(trees[0].label)
        for tree in trees:
            self._slots.update((node, slot) for slot, node in match_trees(root, tree))
            run_trampoline(self._absorb(tree))
        run_trampoline(self._judge(root))

    def extract(self, tree: Node) -> tuple[str, int]:
        """Return the main text and template block count for one of the merged pages."""
        leaves = [
            node
            for subtree in self._article(tree)
            for node in subtree.walk()
            if node.blocks
        ]
        leaves = [leaf for leaf in leaves if not self._slots[leaf].is_menu]
        blocks = [
            (b, b in self._slots[leaf].template) for leaf in leaves for b in leaf.blocks
        ]
        content_blocks = [block for block, is_template in blocks if not is_template]
        # Keep the text of an <article> even if it is identical on every page.
        if not content_blocks and any(node.tag == "article" for node in tree.walk()):
            content_blocks = [block for block, _ in blocks]
        template_count = sum(
            b in self._slots[node].template for node in tree.walk() for b in node.blocks
        )
        return "\n".join(block.text for block in content_blocks), template_count

    def _absorb(self, node: Node) -> Recursion[None]:
        """Merge a matched node into its slot, adding unmatched children in sibling order."""
        slot = self._slots[node]
        slot.pages += 1
        slot.blocks.update(set(node.blocks))
        insertions, prev_matched = {}, None
        for child in node.children:
            if child in self._slots:
                prev_matched = self._slots[child]
            else:
                self._slots[child] = Slot(child.label)
                insertions.setdefault(prev_matched, []).append(self._slots[child])
            yield self._absorb(child)
        if insertions:
            merged = (
                s
                for existing in slot.children
                for s in (existing, *insertions.get(existing, ()))
            )
            slot.children = [*insertions.get(None, ()), *merged]

    def _judge(self, slot: Slot) -> Recursion[None]:
        sizes = {
            block: len(block.text) * num_pages
            for block, num_pages in slot.blocks.items()
        }
        min_pages = max(CONSTANT_RATIO_THRESHOLD * slot.pages, 2)
        constant = {
            block for block, num_pages in slot.blocks.items() if num_pages >= min_pages
        }
        common_chars = sum(sizes[block] for block in constant)
        if len(constant) < len(sizes):
            # A mixed slot that is mostly constant indicates near-duplicate pages.
            is_minority = 2 * common_chars < sum(sizes.values())
            constant = (
                constant
                if is_minority and slot.pages >= PAGES_FOR_MIXED_SLOT
                else set()
            )
        slot.template = frozenset(constant)

        variable_chars = sum(
            size for block, size in sizes.items() if block not in constant
        )
        body = (
            block for block in sizes if block not in constant and not block.is_headline
        )
        non_prose = (
            b for b in body if not b.is_paragraph or len(b.text) < MIN_PROSE_CHARS
        )
        slot.is_menu = (
            sum(b.linked * slot.blocks[b] for b in non_prose)
            > LINK_DENSITY_THRESHOLD * variable_chars
        )
        for child in slot.children:
            yield self._judge(child)
        slot.content = (0 if slot.is_menu else variable_chars) + sum(
            c.content for c in slot.children
        )
        slot.size = sum(sizes.values()) + sum(child.size for child in slot.children)
        slot.common = common_chars + sum(child.common for child in slot.children)

    def _content(self, node: Node) -> float:
        return self._slots[node].content / self._slots[node].pages

    def _has_headline(self, node: Node) -> bool:
        blocks = ((block, self._slots[n]) for n in node.walk() for block in n.blocks)
        return any(
            block.is_headline and block not in slot.template for block, slot in blocks
        )

    def _article(self, node: Node) -> list[Node]:
        """Return the nodes that contain the page's article."""
        for tag in ("main", "article"):
            candidate = max(
                (n for n in node.walk() if n.tag == tag),
                key=self._content,
                default=None,
            )
            has_headline = candidate and any(
                block.is_headline for block in candidate.all_blocks()
            )
            if candidate and (
                has_headline
                or self._content(candidate) >= MARKED_SHARE * self._content(node)
            ):
                node = candidate

        leading, trailing = [], []
        while node.tag != "article" and (main_child := self._main_child(node)):
            index = node.children.index(main_child)
            before = list(
                dropwhile(lambda n: not self._has_headline(n), node.children[:index])
            )
            after = node.children[index + 1 :]
            if before and not self._has_headline(main_child):
                leading += (
                    n
                    for n in before
                    if self._has_headline(n) or self._is_prose(n, main_child)
                )
                # A headline directly inside a container applies to all of that container's prose.
                if before[0].tag == TEXT_TAG and node.tag != "html":
                    trailing[:0] = (n for n in after if self._is_prose(n, main_child))
            node = main_child
        return [*leading, node, *trailing]

    def _is_prose(self, node: Node, body: Node) -> bool:
        """Return whether a container has variable text, in paragraphs or structured like the body."""
        if self._is_fixture(node, body) or [child.tag for child in node.children] != [
            TEXT_TAG
        ]:
            return False
        paragraph_flags = [block.is_paragraph for block in node.all_blocks()]
        is_similar = (
            node.label == body.label
            and len(paragraph_flags) == len(body.all_blocks()) == 1
        )
        return all(paragraph_flags) or is_similar

    def _main_child(self, node: Node) -> Node | None:
        """Return the child container that holds the whole article, or None if there is none."""
        total = sum(map(self._content, node.children))
        candidates = [
            child
            for child in node.children
            if self._content(child) > MARKED_SHARE * total
        ]
        dominant = [
            child
            for child in candidates
            if self._content(child) >= DOMINANT_SHARE * total
        ]
        best = next(chain(dominant, filter(self._has_headline, candidates)), None)
        if not best or best.tag == TEXT_TAG:
            return None
        spans_siblings = any(
            self._continues(best, sibling)
            for sibling in node.children
            if sibling is not best
        )
        return None if spans_siblings else best

    def _continues(self, main_child: Node, sibling: Node) -> bool:
        """Return whether a sibling continues the article as unwrapped text or a similar section."""
        if sibling.tag == TEXT_TAG:
            return self._content(sibling) > 0 and not all(
                b.is_headline for b in sibling.blocks
            )
        is_similar = sibling.label == main_child.label and bool(
            sibling.name or sibling.tag == "section"
        )
        return is_similar and not self._is_fixture(sibling, main_child)

    def _is_fixture(self, node: Node, body: Node) -> bool:
        """Return whether a node is boilerplate, varying far less across pages than the body."""
        node_slot = self._slots[node]
        body_slot = self._slots[body]
        return (
            node_slot.common / node_slot.size
            > body_slot.common / body_slot.size + BOILERPLATE_RATIO_THRESHOLD
        )


def _extract_cohort(host: str, rows: Iterator[dict]) -> Iterator[dict]:
    """Extract text from sorted rows, buffering duplicate rows and aligning identical pages once."""
    pages, trees = [], {}
    for row, duplicates in groupby(rows):
        tree = parse_html(row["html"])
        tree = trees.setdefault(tuple(tree.all_blocks()), tree)
        pages.append((row["id"], row["url"], tree, sum(1 for _ in duplicates)))
    site_template = SiteTemplate(list(trees.values())) if host else None
    for page_id, url, tree, duplicates in pages:
        text, template_blocks = (site_template or SiteTemplate([tree])).extract(tree)
        for _ in range(duplicates):
            yield {
                "id": page_id,
                "url": url,
                "text": text,
                "template_blocks": template_blocks,
            }
