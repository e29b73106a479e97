"""Labelled training pages for the block labeller, generated without manual annotation.

Pages with semantic markup are weakly labelled from that markup. Their texts are also placed in random
synthetic layouts, many without informative tags or class names, so the network also learns to use block context.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from html import escape

from tillstar.llm.html_blocks import Page, parse_page

Example = tuple[Page, list[bool]]

# Maps each boilerplate type to its semantic tag and the keywords common in its class, id or role.
BOILERPLATE = {
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar",
    ),
    "header": ("header", "header masthead topbar banner"),
    "footer": ("footer", "footer copyright contentinfo legal"),
    "sidebar": (
        "aside",
        "sidebar side complementary widget related recommended popular",
    ),
    "notice": ("dialog", "notice cookie cookies consent alert modal popup disclaimer"),
    "advert": ("aside", "ad ads advert advertisement sponsor sponsored promo"),
    "sharing": ("nav", "share social tags"),
    "form": ("form", "form newsletter subscribe signup login search"),
    "comments": ("aside", "comment comments reply replies discussion"),
}
# Common class names for article elements and for layout-only containers.
ARTICLE_NAMES = "article content main post entry story text body".split()
LAYOUT_NAMES = (
    "page site wrapper container row column inner box layout content main".split()
)

BOILERPLATE_SELECTORS = {tag for tag, _ in BOILERPLATE.values()} | {
    f".{keyword}"
    for _, keywords in BOILERPLATE.values()
    for keyword in keywords.split()
}
_HEADER_SELECTORS = {"header", ".header"}


def self_labelled(page: Page) -> Example | None:
    """Return the page with labels inferred from markup, or None unless it has exactly one article outside boilerplate."""
    path_selectors: list[frozenset[str]] = [frozenset()]
    for parent, selectors in zip(page.parents[1:], page.marks[1:]):
        path_selectors.append(
            path_selectors[parent].union(
                s for s in selectors if s == "article" or s in BOILERPLATE_SELECTORS
            )
        )
    articles = [
        element
        for element, selectors in enumerate(page.marks)
        if selectors[0] == "article"
    ]
    if sum(path_selectors[element] == {"article"} for element in articles) != 1:
        return None

    def is_main_content(element: int) -> bool:
        allowed = _HEADER_SELECTORS if page.marks[element][0] == "h1" else set()
        return path_selectors[element] - allowed == {"article"}

    return page, [is_main_content(block.element) for block in page.blocks]


class SyntheticPageGenerator:
    """Generates pages with random layouts. Any text can be article or boilerplate, so only context predicts its label."""

    def __init__(self, texts: Sequence[str], rng: random.Random):
        self._texts = texts
        self._rng = rng
        self._labels: list[bool] = []

    def example(self) -> Example:
        rng, self._labels = self._rng, []
        # Some pages contain only main content, with no boilerplate.
        body = (
            "".join(self._passage() for _ in range(rng.randint(1, 2)))
            if rng.random() < 0.12
            else self._furnished()
        )
        return (
            parse_page(
                f"<html><body>{body}</body></html>" if rng.random() < 0.8 else body
            ),
            self._labels,
        )

    def _furnished(self) -> str:
        rng = self._rng
        # Probability that a section of this page gets a semantic tag or a descriptive class name.
        semantic_prob = rng.choice([0.0, 0.5, 1.0, 1.0])
        top_html = self._clutter(
            ["header", "menu", "notice", "advert", "form", "sidebar"], 3, semantic_prob
        )
        main_html = self._clutter(["menu", "advert", "notice"], 1, 1.0) + self._article(
            semantic_prob
        )
        main_html += self._clutter(
            ["sharing", "comments", "advert", "sidebar", "form"], 2, semantic_prob
        )
        if rng.random() < 0.5:
            main_html = self._element(
                rng.choice(["main", "div"]), rng.choice(["", *LAYOUT_NAMES]), main_html
            )
        parts = [
            top_html,
            main_html,
            self._clutter(
                ["comments", "sidebar", "footer", "footer", "notice", "menu"],
                3,
                semantic_prob,
            ),
        ]
        body = (
            f"<table><tr><td>{'<td>'.join(parts)}</table>"
            if rng.random() < 0.15
            else "".join(parts)
        )
        for _ in range(rng.randrange(3)):
            body = self._element("div", rng.choice(LAYOUT_NAMES), body)
        return body

    def _article(self, semantic_prob: float) -> str:
        rng, content = self._rng, ""
        if rng.random() < 0.05:
            return content
        if rng.random() < 0.8:
            content = self._block("h1", True, 12)
            if rng.random() < 0.15:
                content = self._element(
                    "header", "", content + self._block("p", False, 6)
                )
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8, 14])):
            # Boilerplate inside an article is identifiable only by its selector, so each selector needs many examples.
            if rng.random() < 0.25 * max(semantic_prob, 0.25):
                content += self._region(
                    rng.choice(
                        ["advert", "sidebar", "sharing", "form", "notice", "menu"]
                    ),
                    1.0,
                )
            content += self._passage()
        content += self._clutter(["sharing", "footer", "comments"], 1, 1.0)
        if rng.random() > semantic_prob:
            return (
                content
                if rng.random() < 0.15
                else self._element(rng.choice(["div", "section"]), "", content)
            )
        if rng.random() < 0.5:
            content = self._element(
                rng.choice(["div", "section"]),
                "-".join(rng.sample(ARTICLE_NAMES, 2)),
                content,
            )
            if rng.random() < 0.6:
                return content
        return self._element(rng.choice(["article", "article", "main"]), "", content)

    def _passage(self) -> str:
        rng = self._rng
        if rng.random() < 0.1:
            return "".join(
                self._block("", True, rng.choice([3, 40, 400])) + "<hr>"
                for _ in range(rng.randint(1, 4))
            )
        if rng.random() < 0.65:
            inline_tag = rng.choice(["", "", "", "", "", "a", "b", "em", "span"])
            return self._block("p", True, rng.choice([3, 40, 400, 400]), inline_tag)
        tag_paths = [
            "h2",
            "h3",
            "h4",
            "pre",
            "div",
            "blockquote",
            "blockquote p",
            "section p",
            "div p",
            "ul li",
            "ol li",
        ]
        *outer_tags, tag = rng.choice(
            [
                *tag_paths,
                "dl dd",
                "table tr td",
                "table tbody tr th",
                "figure figcaption",
            ]
        ).split()
        max_words = 8 if tag.startswith(("h", "t")) else 40
        content = "".join(
            self._block(tag, True, max_words)
            for _ in range(rng.randint(1, 3) if outer_tags else 1)
        )
        for tag in reversed(outer_tags):
            content = self._element(tag, "", content)
        return content

    def _clutter(self, kinds: list[str], max_regions: int, semantic_prob: float) -> str:
        return "".join(
            self._region(kind, semantic_prob)
            for kind in self._rng.sample(kinds, self._rng.randint(0, max_regions))
        )

    def _region(self, kind: str, semantic_prob: float) -> str:
        rng, (semantic_tag, keywords) = self._rng, BOILERPLATE[kind]
        is_semantic = rng.random() < semantic_prob
        if kind in ("menu", "sharing") or rng.random() < 0.2:
            links = (self._block("li", False, 4, "a") for _ in range(rng.randint(1, 5)))
            content = self._element("ul", "", "".join(links))
        elif kind == "comments" and rng.random() < 0.7:
            posts = (
                self._block("", False, 2, "b") + self._block("p", False, 60)
                for _ in range(rng.randint(1, 4))
            )
            post_tag = rng.choice(["div", "article"]) if is_semantic else "div"
            content = self._block("h3", False, 4) + "".join(
                self._element(post_tag, "", post) for post in posts
            )
        elif rng.random() < 0.4:
            content = self._block(
                "", False, rng.choice([12, 60]), rng.choice(["", "", "a", "span"])
            )
        else:
            tags = rng.choices(
                ["p", "p", "p", "div", "h1", "h2", "h3", "li"],
                k=rng.randint(1, 4 if is_semantic else 1),
            )
            content = "".join(
                self._block(tag, False, rng.choice([8, 400 if is_semantic else 60]))
                for tag in tags
            )
        if is_semantic and rng.random() < 0.3:
            return self._element(semantic_tag, "", content)
        class_name = (
            f"{rng.choice(['', '', 'site', 'post', 'main'])} {rng.choice(keywords.split())}"
            if is_semantic
            else ""
        )
        return self._element(rng.choice(["div", "div", "section"]), class_name, content)

    def _block(
        self, tag: str, is_main: bool, max_words: int, inline_tag: str = ""
    ) -> str:
        self._labels.append(is_main)
        words = [
            escape(word)
            for word in self._rng.choice(self._texts).split(maxsplit=max_words)[
                :max_words
            ]
        ]
        if len(words) > 2 and not inline_tag and self._rng.random() < 0.2:
            words[1] = self._element("a", "", words[1])
        return self._element(tag, "", self._element(inline_tag, "", " ".join(words)))

    @staticmethod
    def _element(tag: str, class_name: str, content: str) -> str:
        return f'<{tag} class="{class_name}">{content}</{tag}>' if tag else content
