"""Generate labelled synthetic training pages by filling random layouts with words from the corpus.

Real pages can be labelled only where they use semantic tags or names. Synthetic pages also come without these hints,
so that the network has to learn to recognize articles from text lengths, links and neighbouring blocks.
"""

import html
import random
import string
from collections.abc import Sequence
from functools import partial

from statlake.llm.html.blocks import Block, extract_leaf_blocks

# Sentinel that prefixes the text of every main block and is removed after parsing.
MAIN_TEXT_MARKER = "\ue000"
# Page sections, each with the tag and class names that commonly identify it.
PARTS = {
    "menu": ("nav", "nav menu navbar breadcrumbs"),
    "header": ("header", "header masthead site-header topbar"),
    "notice": ("dialog", "cookie-notice consent alert"),
    "advert": ("aside", "ad advert sponsored promo banner"),
    "sidebar": ("aside", "sidebar related widget"),
    "form": ("form", "newsletter search subscribe"),
    "comments": ("", "comments discussion comment-list responses"),
    "comment": ("article", "comment reply post item"),
    "teasers": ("", "related recommended more"),
    "teaser": ("article", "teaser post card"),
    "footer": ("footer", "footer site-footer legal"),
    "article": ("article", "article post entry-content story content text"),
    "column": ("main", "main content container"),
}
# Paragraph templates and their sampling weights.
PARAGRAPHS = {
    "<p>{}</p>": 14,
    "<div>{}</div>": 3,
    "{}<br><br>": 2,
    "<div><p>{}</p></div>": 1,
}
STYLES = ("elements", "names", "bare")
FALLBACK_WORDS = "the of and to in a is that for it as was with be by on, not this are or. from at which.".split()


class LayoutGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self._words = [
            html.escape(word.replace(MAIN_TEXT_MARKER, "-"))
            for word in words or FALLBACK_WORDS
        ]
        self._random = random.Random(seed)
        self._style = STYLES[0]

    def labelled_page(self) -> tuple[list[Block], list[float]]:
        blocks = extract_leaf_blocks(self._page())
        labels = [float(block.text.startswith(MAIN_TEXT_MARKER)) for block in blocks]
        return [
            block._replace(text=block.text.replace(MAIN_TEXT_MARKER, ""))
            for block in blocks
        ], labels

    def _page(self) -> str:
        self._style = self._random.choice(STYLES)
        density = self._random.choice([0.0, 0.6, 1.0, 1.0, 1.0, 1.4])

        def sample_parts(**probs: float) -> str:
            parts = [
                self._furniture(part)
                for part, prob in probs.items()
                if self._chance(density * prob)
            ]
            return "".join(self._random.sample(parts, len(parts)))

        article = self._article() * self._chance(0.97)
        column = (
            sample_parts(advert=0.2, menu=0.1)
            + article
            + sample_parts(comments=0.5, advert=0.2, form=0.2, teasers=0.2)
        )
        if self._chance(0.5):
            column = self._wrap("column", column)
        columns = [
            sample_parts(sidebar=0.2, menu=0.1),
            column,
            sample_parts(sidebar=0.5, advert=0.2, comments=0.1),
        ]
        body = self._layout_table(columns) if self._chance(0.12) else "".join(columns)
        page = (
            sample_parts(header=0.6, menu=0.8, notice=0.3, advert=0.3)
            + body
            + sample_parts(footer=0.85, notice=0.2, menu=0.15)
        )
        wrappers = ["", "<div>", "<div><div>", "<form>", '<div id="sidebar-left">']
        return self._random.choices(wrappers, [12, 5, 2, 1, 1])[0] + page

    def _layout_table(self, columns: Sequence[str]) -> str:
        top_row, bottom_row = (
            f"<tr><td>{self._text(2, max_words)}" * self._chance(0.6)
            for max_words in (10, 30)
        )
        return f"<table>{top_row}<tr><td>{'<td>'.join(columns)}{bottom_row}</table>"

    def _article(self) -> str:
        template = self._random.choices(list(PARAGRAPHS), PARAGRAPHS.values())[0]
        heading = self._random.choice(
            ["h1", "h1", "h1", "h2"] if "<p>" in template else ["h1", "h2", "div", "b"]
        )
        parts = [
            f"<{heading}>{MAIN_TEXT_MARKER}{self._text(1, 14)}</{heading}> "
        ] * self._chance(0.85)
        if parts and self._style == "elements" and self._chance(0.25):
            parts = [f"<header>{parts[0]}</header>"]
        if self._chance(0.15):
            parts += [
                f"<section>{self._passage(template, 4)}</section>"
                for _ in range(self._count(1, 6))
            ]
        else:
            parts.append(self._passage(template, 16))
        if self._chance(0.25):
            parts[1:] = [
                self._wrap(
                    "article", "".join(parts[1:]), self._random.choice(STYLES[1:])
                )
            ]
        if self._chance(0.2):
            parts.append(
                self._furniture(
                    self._random.choice(["comments", "footer", "menu"]), named=True
                )
            )
        is_unwrapped = self._chance(0.5 if "<br>" in template else 0.05)
        return (
            "".join(parts)
            if is_unwrapped
            else self._wrap("article", "".join(parts), self._style)
        )

    def _passage(self, template: str, max_paragraphs: int) -> str:
        parts = []
        for _ in range(self._count(1, max_paragraphs)):
            parts.append(
                template.format(
                    self._prose(1, 12) if self._chance(0.15) else self._prose(10, 200)
                )
            )
            if self._chance(0.2):
                parts.append(self._inset())
            if self._chance(0.08):
                parts.append(
                    self._furniture(
                        self._random.choice(["advert", "sidebar", "form", "notice"]),
                        named=True,
                    )
                )
        return "".join(parts)

    def _inset(self) -> str:
        """Generate a non-paragraph article element, such as a subheading, quote, list or table."""
        outer_tag, inner_tag, max_items, max_words = self._random.choice(
            [
                ("span", self._random.choice(["h2", "h3", "h4", "h5", "h6"]), 1, 10),
                ("span", self._random.choice(["h2", "blockquote", "pre"]), 1, 40),
                (self._random.choice(["blockquote", "section"]), "p", 3, 80),
                (self._random.choice(["ul", "ol"]), "li", 6, 30),
                ("dl", self._random.choice(["dt", "dd"]), 4, 20),
                ("table", self._random.choice(["td", "td", "th", "caption"]), 8, 12),
                ("figure", "figcaption", 1, 20),
            ]
        )
        items = (
            f"<{inner_tag}>{self._prose(1, max_words)}</{inner_tag}>"
            for _ in range(self._count(1, max_items))
        )
        return f"<{outer_tag}>{''.join(items)}</{outer_tag}>"

    def _furniture(self, part: str, named: bool = False) -> str:
        def make_element(
            tags: str, min_words: int, max_words: int, probability: float = 1.0
        ) -> str:
            tag = self._random.choice(tags.split())
            return f"<{tag}>{self._text(min_words, max_words)}</{tag}>" * self._chance(
                probability
            )

        def make_links(max_links: int, max_words: int, probability: float = 1.0) -> str:
            anchors = [
                make_element("a", 1, max_words)
                for _ in range(self._count(1, max_links))
            ]
            list_html = f"<ul><li>{'<li>'.join(anchors)}</ul>"
            inline_html = f"<div>{' | '.join(anchors)}</div>"
            return (list_html if self._chance(0.7) else inline_html) * self._chance(
                probability
            )

        def make_inline_comment() -> str:
            return f"<p>{make_element('b a span', 1, 3)}: {self._text(4, 120)}</p>"

        match part:
            case "menu":
                inner_html = make_links(9, 2)
            case "header":
                inner_html = (
                    make_element("h1 div a", 1, 4)
                    + make_element("p div", 3, 14, 0.5)
                    + make_links(6, 2, 0.4)
                )
            case "notice" | "advert":
                inner_html = make_element("p span span a", 2, 40) + make_element(
                    "a button", 1, 3, 0.5
                )
            case "sidebar":
                inner_html = (
                    make_element("h2 h3 h4", 1, 4, 0.6)
                    + make_links(6, 10, 0.6)
                    + make_element("p p div", 10, 80, 0.6)
                )
            case "form":
                inner_html = make_element("p label", 2, 20) + make_element(
                    "button", 1, 2
                )
            case "comments":
                make_comment = (
                    make_inline_comment
                    if self._chance(0.25)
                    else partial(self._furniture, "comment")
                )
                inner_html = make_element("h2 h3 h4", 1, 3, 0.7) + "".join(
                    make_comment() for _ in range(self._count(1, 6))
                )
            case "teasers":
                inner_html = make_element("h2 h3", 1, 3, 0.5) + "".join(
                    self._furniture("teaser") for _ in range(self._count(1, 4))
                )
            case "teaser":
                inner_html = f"<h3>{make_element('a', 2, 10)}</h3>" + make_element(
                    "p p div", 8, 40
                )
            case "comment":
                inner_html = (
                    make_element("div a b h4", 1, 6, 0.7)
                    + make_element("p p div", 4, 120)
                    + make_element("a", 1, 1, 0.4)
                )
            case _:
                inner_html = make_links(5, 3, 0.4) + make_element("p span div", 3, 30)
        return self._wrap(
            part, inner_html, self._random.choice(STYLES[:2]) if named else None
        )

    def _wrap(self, part: str, inner_html: str, style: str | None = None) -> str:
        style = style or (
            self._style if self._chance(0.8) else self._random.choice(STYLES)
        )
        tag, class_names = PARTS[part]
        # Random class names keep the network from relying on names whose hashes merely collide with known ones.
        classes = [
            "".join(self._random.choices(string.ascii_lowercase, k=5))
            for _ in range(self._random.randrange(4))
        ]
        if style != "elements" or not tag:
            is_single_span = (
                style == "names"
                and inner_html.startswith("<span>")
                and inner_html.count("<") == 2
            )
            tag = self._random.choice(
                ["div", "div", "div", "p" if is_single_span else "section"]
            )
            classes += [self._random.choice(class_names.split())] * (style != "bare")
        return f'<{tag} class="{" ".join(classes)}">{inner_html}</{tag}>'

    def _prose(self, min_words: int, max_words: int) -> str:
        link = (
            f"<a>{self._text(1, 5)}</a> {self._text(min_words, max_words)}"
            if self._chance(0.15)
            else ""
        )
        if link and self._chance(0.3):
            tag = self._random.choice("ab")
            return f"<{tag}>{MAIN_TEXT_MARKER}{self._text(1, 5)}</{tag}> {self._text(min_words, max_words)}"
        return f"{MAIN_TEXT_MARKER}{self._text(min_words, max_words)} {link}"

    def _text(self, min_words: int, max_words: int) -> str:
        count = self._count(min_words, max_words)
        return " ".join(
            self._random.choices(self._words, k=count)
        ) + "." * self._chance(0.8 if count > 6 else 0.3)

    def _count(self, low: int, high: int) -> int:
        """Sample an integer log-uniformly between ``low`` and ``high``, inclusive."""
        return int(low * ((high + 1) / low) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
