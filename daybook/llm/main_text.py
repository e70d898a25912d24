"""Extract the main article text from web pages using per-site templates.

Template text is boilerplate, so only slots (the text that varies between pages) are considered.
The article is the container whose slots hold the most text, on this page and across the site. Ads
and comments also fill slots; they are identified by their container or by their markup.

Inside the article, only tags such as ``nav`` and blocks explicitly labelled as ads are dropped on
markup alone. Any other label, and any link list, also needs evidence from the template. Inline
text is never dropped because of its label.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daybook.llm.kernels import Columns, rows_to_columns, map_slices
from daybook.llm.page_outline import (
    ARTICLE,
    ASIDE_WORDS,
    BOX,
    CLOSE,
    HEADING,
    HEADLINE,
    HINTED_ASIDE,
    MAIN,
    NAMED_ASIDE,
    PARAGRAPH,
    SURE_ASIDE,
    TEXT,
    OutlineEntry,
    outline,
)
from daybook.llm.site_templates import (
    PROSE_CHARACTERS,
    extract_host,
    hash_layout,
    build_layout_templates,
    decode_templates,
    slot_shares,
    with_template,
)

_MIN_TEMPLATE_PAGES = 3
_LINKED_PER_PLAIN_CHARACTER = 1.5
# Score bonus multiplier for text in the same container as the headline.
_HEADLINE_BONUS = 4
_WHOLE_PAGE = 0
_PAGE_OUTLINE_SCHEMA = (
    "page_id long, url string, host string, layout long, entries string"
)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Article blocks are joined in page order, separated by blank lines. ``templates`` is the output
    of :func:`infer_templates` and is inferred from ``pages`` by default. Pages with no ``url``, or
    whose host has no template, fall back to their own text and markup. Null or empty pages, and
    pages with no article, yield empty text. Ties between containers go to the one that closes
    first. Duplicate rows are preserved, and other columns are ignored.
    """
    host_df = pages.select(
        "page_id", "url", "html", extract_host(col("url")).alias("host")
    )
    outlines_df = map_slices(host_df, _outline_pages, _PAGE_OUTLINE_SCHEMA)
    joined_df = with_template(
        outlines_df, build_layout_templates(pages, templates), "page_id"
    )
    return map_slices(
        joined_df, _extract_batch, "page_id long, url string, text string"
    )


def _outline_pages(pages: pa.RecordBatch) -> Columns:
    outlines = map(outline, pages["html"].to_pylist())
    rows = ((hash_layout(entries), json.dumps(entries)) for entries in outlines)
    passthrough = {name: pages[name] for name in ("page_id", "url", "host")}
    return {**passthrough, **rows_to_columns(rows, ("layout", "entries"))}


def _extract_batch(pages: pa.RecordBatch) -> Columns:
    outlines = (
        list(map(OutlineEntry._make, json.loads(raw)))
        for raw in pages["entries"].to_pylist()
    )
    paired = zip(outlines, decode_templates(pages))
    texts = [
        "\n\n".join(_PageTree(entries, template).article())
        for entries, template in paired
    ]
    return {"page_id": pages["page_id"], "url": pages["url"], "text": texts}


class _PageTree:
    """Tree view of a page outline. Elements and blocks are identified by their outline index."""

    def __init__(self, entries: list[OutlineEntry], template: dict[int, dict]) -> None:
        self.entries = entries
        self.parent = {}
        self.container = {}
        self.end = {}
        stack = [_WHOLE_PAGE]
        for idx, entry in enumerate(entries):
            if entry.kind == CLOSE:
                self.end[stack.pop()] = idx
                continue
            parent = self.parent[idx] = stack[-1]
            is_container = entries[parent].kind < PARAGRAPH
            self.container[idx] = parent if is_container else self.container[parent]
            stack += [idx] * (entry.kind != TEXT)

        self.blocks = [i for i, entry in enumerate(entries) if entry.kind == TEXT]
        prose = [i for i in self.blocks if entries[i].weight and not entries[i].aside]
        in_articles = [i for i in prose if entries[self.container[i]].kind == ARTICLE]
        template = self._without_reprints(template, prose)
        # A page with only template text has no article, unless the site just duplicates one.
        is_duplicate = all(
            entries[i].token in template for i in in_articles or prose
        ) and (
            in_articles or not any("slot_share" in stats for stats in template.values())
        )
        self.template = {} if is_duplicate else template
        self.slots = [i for i in prose if entries[i].token not in self.template]

    def article(self) -> list[str]:
        """Return the text of each block in the article."""
        if not self.slots:
            return []
        container = self._whole_article(self._fullest_container())
        blocks = self._without_fixed_text(self._without_remarks(container))
        if not any(map(self._is_headline, blocks)):
            blocks = self._headlines_before(container)[-1:] + blocks
        return [self.entries[idx].text for idx in blocks]

    def _without_reprints(
        self, template: dict[int, dict], prose: list[int]
    ) -> dict[int, dict]:
        """Remove token classes formed by duplicated articles from the template.

        An article that appears on several pages and has a rare tag forms a class, but is still
        content. Such a class has no slots. It either contains the page's only headline, or fills
        other classes' tags in the container that holds most of the site's slot text.
        """
        slot_scores = {
            token: stats["slot_share"] * stats["slot_pages"] / stats["pages"]
            for token, stats in template.items()
            if "slot_share" in stats
        }
        if not slot_scores:
            return template
        main_token = max(sorted(slot_scores), key=slot_scores.get)
        classes = {token: stats["class_id"] for token, stats in template.items()}
        main_blocks = [
            i for i in prose if self.entries[self.container[i]].token == main_token
        ]
        roles = {self.entries[i].token: self._role(i).token for i in main_blocks}
        duplicates = {
            stats["class_id"]
            for token, stats in template.items()
            if stats.get("shared_text") in roles
            or (token in roles and classes.get(roles[token]) != stats["class_id"])
        }
        if len(headlines := list(filter(self._is_headline, prose))) == 1:
            duplicates.add(classes.get(self.entries[headlines[0]].token))
        duplicates -= {classes[token] for token in slot_scores}
        return {
            token: stats
            for token, stats in template.items()
            if classes[token] not in duplicates
        }

    def _fullest_container(self) -> int:
        """Return the container with the largest share of slot text, on this page and site-wide."""
        kinds = [e.kind for e in self.entries]
        tokens = [e.token for e in self.entries]
        weights = [0 if entry.aside else entry.weight for entry in self.entries]
        scores = {
            idx: (share + self.template.get(tokens[idx], {}).get("slot_share", share))
            / 2
            for idx, share in slot_shares(kinds, tokens, weights, self.template).items()
        }
        headline = next(filter(self._is_headline, self.slots), None)
        if headline:
            container = self.container[headline]
            total = sum(weights[i] for i in self.slots)
            siblings = (
                i
                for i in self.slots
                if self.container[i] == container and i != headline
            )
            scores[container] += (
                _HEADLINE_BONUS * sum(weights[i] for i in siblings) / total
            )

        # Narrow the candidates if the markup identifies the main content or the headline's article.
        for kind in (MAIN, ARTICLE):
            matches = [idx for idx in scores if kinds[idx] == kind]
            if kind == ARTICLE and headline:
                matches = [idx for idx in matches if self._holds(idx, headline)]
            if len(matches) == 1:
                scores = {
                    idx: scores[idx] for idx in scores if self._holds(matches[0], idx)
                }
        return max(scores, key=scores.get)

    def _whole_article(self, part: int) -> int:
        """Expand a container that holds only part of the article to one that holds all of it."""
        path = [part]
        while path[-1] != _WHOLE_PAGE:
            path.append(self.container[path[-1]])
        if articles := [idx for idx in path if self.entries[idx].kind == ARTICLE]:
            return articles[-1]
        if any(self._is_headline(i) for i in self.slots if self._holds(part, i)):
            return part
        # A multi-section article repeats one container type, or has a heading above flat sections.
        candidates = {self.container[i] for i in self.slots} | {part}
        peers = [
            idx
            for idx in candidates
            if self.entries[idx].token == self.entries[part].token
        ]
        ancestor = next(
            idx for idx in path if idx <= min(peers) and self._holds(idx, max(peers))
        )
        outer = self.container[ancestor]
        inside = [i for i in self.slots if self._holds(outer, i)]
        has_heading = (
            self.container[inside[0]] == outer and self._role(inside[0]).kind >= HEADING
        )
        sections = {self.container[i] for i in inside} - {outer}
        is_flat = all(self.container[idx] == outer for idx in sections)
        return outer if outer != _WHOLE_PAGE and has_heading and is_flat else ancestor

    def _without_furniture(self, container: int) -> list[int]:
        """Return the container's blocks, excluding site asides and navigation."""
        subtree = self.entries[container : self.end[container]]
        metrics = [
            (e.weight, e.linked, e.links, is_text, is_text and e.token in self.template)
            for e, is_text in ((entry, entry.kind == TEXT) for entry in subtree)
        ]
        prefix_sums = [[0, *accumulate(column)] for column in zip(*metrics)]
        slots = [i for i in self.slots if self._holds(container, i)]
        slots = [
            i for i in slots if self.entries[i].weight > self.entries[i].linked
        ] or slots
        is_bare_page = container == _WHOLE_PAGE and not self.template

        def is_aside(start: int) -> bool:
            entry = self.entries[start]
            site_wide = entry.token in self.template or not self.template
            min_mark = (
                HINTED_ASIDE
                if is_bare_page
                else NAMED_ASIDE if site_wide else SURE_ASIDE
            )
            return entry.aside and entry.mark >= min_mark

        def is_navigation(start: int, end: int) -> bool:
            first, last = start - container, end - container
            plain, linked, links, blocks, fixed = [
                sums[last] - sums[first] for sums in prefix_sums
            ]
            is_paragraph = blocks == 1 and self.entries[start].kind >= PARAGRAPH
            if (
                links < 2
                or linked <= _LINKED_PER_PLAIN_CHARACTER * plain
                or is_paragraph
            ):
                return False
            is_outside = end < slots[0] or (
                is_bare_page and blocks == 1 and start > slots[-1]
            )
            return 2 * fixed > blocks or self.entries[start].aside or is_outside

        deltas = [0] * len(self.entries)
        for start in filter(self.end.get, range(container + 1, self.end[container])):
            if is_aside(start) or is_navigation(start, self.end[start]):
                deltas[start], deltas[self.end[start]] = 1, -1
        dropped = list(accumulate(deltas))
        return [i for i in self.blocks if self._holds(container, i) and not dropped[i]]

    def _without_remarks(self, container: int) -> list[int]:
        """Drop asides, navigation and a trailing template box (e.g. comments) after the body.

        The box is kept if it may continue the article: it has a heading with no aside keyword, or
        it has at least as many blocks as the body has paragraphs and no repeated boxes.
        """
        blocks = self._without_furniture(container)
        box = blocks[-1] if blocks else container
        while box != container and self.container[box] != container:
            box = self.container[box]
        pages = self.template.get(self.entries[box].token, {}).get("pages", 0)
        if self.entries[box].mark < BOX or pages < _MIN_TEMPLATE_PAGES:
            return blocks
        before = [i for i in blocks if i < box]
        inside = [i for i in blocks if i > box]
        prose = (i for i in before if self.entries[i].weight >= PROSE_CHARACTERS)
        body_size = max(Counter(self._role(i).token for i in prose).values(), default=0)
        titles = (
            self.entries[i].text.lower()
            for i in inside
            if self._role(i).kind >= HEADING
        )
        is_section = any(
            ASIDE_WORDS.isdisjoint(re.findall(r"\w+", title)) for title in titles
        )
        containers = {self.container[i] for i in inside}
        boxes = [
            self.entries[i].token for i in containers if self.entries[i].mark >= BOX
        ]
        has_repeats = len(set(boxes)) < len(boxes)
        is_body = (
            any(self.entries[self.container[i]].token in boxes for i in before)
            or not boxes
        )
        if (
            body_size < 2
            or is_section
            or is_body
            or (len(inside) >= body_size and not has_repeats)
        ):
            return blocks
        return before

    def _without_fixed_text(self, blocks: list[int]) -> list[int]:
        """Drop template boilerplate, unless page-specific text has the same element path.

        A recurring sentence among the article's paragraphs is content, not boilerplate.
        """
        content_roles = {
            self._role(i).token
            for i in blocks
            if self.template.get(self.entries[i].token, {}).get("pages", 0)
            < _MIN_TEMPLATE_PAGES
        }
        return [
            i
            for i in blocks
            if self._role(i).token in content_roles or self._is_headline(i)
        ]

    def _headlines_before(self, container: int) -> list[int]:
        """Return the page-specific headlines that precede the container.

        In a page header, only a template can distinguish the article title from the site name.
        """
        return [
            idx
            for idx, entry in enumerate(self.entries[:container])
            if entry.kind == TEXT
            and self._is_headline(idx)
            and entry.token not in self.template
            if self._role(idx).token in self.template or not entry.aside
        ]

    def _role(self, block: int) -> OutlineEntry:
        return self.entries[self.parent[block]]

    def _is_headline(self, block: int) -> bool:
        return self._role(block).kind == HEADLINE

    def _holds(self, element: int, idx: int) -> bool:
        return element <= idx <= self.end[element]
