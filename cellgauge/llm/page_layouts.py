"""Generate synthetic training pages for the block classifier from corpus words and random layouts.

Crawled pages are unlabelled, and their markup identifies the article only when carefully authored.
Synthetic pages provide a ground-truth label for every block, even without semantic markup.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

from cellgauge.llm.html_blocks import NAME_FLAGS, TAG_FLAGS, Block, parse_page

# Private-use character that marks article text so it can be identified after parsing.
_TAG_PLACEHOLDER = "\ue000"


def generate_page(words: Sequence[str], rng: Random) -> tuple[list[Block], list[bool]]:
    """Generate a page from slices of ``words`` and return its blocks and their article labels."""
    blocks = parse_page(_LayoutGenerator(words, rng).page()).blocks
    labels = [_TAG_PLACEHOLDER in block.text for block in blocks]
    return [
        block._replace(text=block.text.replace(_TAG_PLACEHOLDER, ""))
        for block in blocks
    ], labels


class _LayoutGenerator:
    """Generate HTML for a site whose sections use semantic elements, class names, or neither."""

    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self.words, self.random = words, rng
        self.styles = rng.choice(["e", "c", "n", "n", "ec", "ecn"])
        self.longest = rng.choice([15, 60, 120, 300])

    def page(self) -> str:
        top = self.some(self.notice, self.header, self.menu, self.menu, self.advert)
        after = self.some(
            self.comments, self.comments, self.related, self.form, self.advert
        )
        main_column = (
            self.maybe(0.2, self.menu()) + self.maybe(0.97, self.article()) + after
        )
        columns = [self.wrapped(main_column), self.maybe(0.6, self.side())]
        self.random.shuffle(columns)
        middle = self.wrapped("".join(columns))
        if self.chance(0.15):
            middle = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        page = (
            top
            + middle
            + self.maybe(0.85, self.footer())
            + self.maybe(0.2, self.notice())
        )
        wrapper = self.random.choice(
            ["div", "form", 'div class="with-sidebar"', *["span"] * 9]
        )
        return f"<html><body><{wrapper}>{page}</body></html>"

    def article(self) -> str:
        template = self.random.choice(
            ["<p>{}</p>"] * 5 + ["<div>{}</div>", "{}<br><br>"]
        )
        count = self.random.choice([1, 1, 2, 3, 4, 6, 9, 14, 25])
        parts = [
            template.format(self.prose()) + self.maybe(0.2, self.insert())
            for _ in range(count)
        ]
        if self.chance(0.15):
            parts = [
                f"<section>{''.join(parts[i : i + 3])}</section>"
                for i in range(0, count, 3)
            ]
        body = "".join(parts)
        body = self.part("article", body) if self.chance(0.3) else body
        title = self.random.choice(
            ["<h1>{}</h1>"] * 6 + ["<header><h1>{}</h1></header>", ""]
        )
        title = ("<h2>{}</h2>" if self.chance(0.1) else title).format(
            _TAG_PLACEHOLDER + self.text(1, 14)
        )
        extras = self.some(
            self.menu, self.footer, self.related, self.comments, self.form
        )
        return self.part("article", title + body + self.maybe(0.2, extras))

    def prose(self) -> str:
        text = _TAG_PLACEHOLDER + self.text(1, 6 if self.chance(0.1) else self.longest)
        text_with_link = f'{text} <a href="/">{self.text(1, 5)}</a> {self.text(1, 20)}'
        return self.random.choice([text, text, text, text_with_link, f"<b>{text}</b>"])

    def insert(self) -> str:
        """Generate article content or boilerplate to insert between two paragraphs."""
        cells = "".join(
            f"<td>{_TAG_PLACEHOLDER}{self.text(1, 4)}</td>" for _ in range(3)
        )
        options = (
            f"<h2>{_TAG_PLACEHOLDER}{self.text(1, 8)}</h2><p>{self.prose()}</p>",
            f"<blockquote>{self.prose()}</blockquote>",
            f"<ul>{self.repeated(2, 5, lambda: f'<li>{_TAG_PLACEHOLDER}{self.text(1, 20)}</li>')}</ul>",
            f"<table><tr>{cells}</tr><tr>{cells}</tr></table>",
            self.part("advert", self.text(2, 25), "c"),
            self.part("advert", self.link(2, 12)),
            self.part("side", f"<p>{self.text(3, 50)}</p>", "ec"),
            f"<div hidden>{self.text(3, 40)}</div>",
        )
        return self.random.choice(options)

    def header(self) -> str:
        site_name = self.random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<div>{}</div>"]
        )
        site_name = site_name.format(
            self.link(1, 3) if self.chance(0.6) else self.text(1, 4)
        )
        tagline = self.maybe(0.4, f"<p>{self.text(3, 12)}</p>")
        return self.part("header", site_name + tagline + self.maybe(0.5, self.menu()))

    def menu(self) -> str:
        template = self.random.choice(
            ["<li>{}</li>"] * 2 + ["{} | ", "<div>{}</div>", "{}<br>"]
        )
        items = self.repeated(2, 8, lambda: template.format(self.link(1, 2)))
        return self.part("menu", f"<ul>{items}</ul>")

    def notice(self) -> str:
        button = self.random.choice(
            ["", self.link(1, 2), f"<button>{self.text(1, 2)}</button>"]
        )
        return self.part("notice", self.line(5, 50) + button)

    def advert(self) -> str:
        return self.part(
            "advert", self.link(2, 15) if self.chance(0.5) else self.line(1, 25)
        )

    def related(self) -> str:
        has_teasers = self.chance(0.4)

        def build_item() -> str:
            teaser = self.part(
                "article", f"<h3>{self.link(3, 9)}</h3>{self.line(8, 50)}", "en"
            )
            return teaser if has_teasers else f"<li>{self.link(3, 12)}</li>"

        return self.part("related", self.heading() + self.repeated(2, 5, build_item))

    def side(self) -> str:
        about = self.heading() + self.repeated(1, 2, lambda: self.line(5, 70))
        widgets = self.some(self.related, self.menu, self.advert, self.form)
        return self.part("side", self.maybe(0.6, about) + (widgets or self.related()))

    def form(self) -> str:
        controls = (
            f"<label>{self.text(1, 3)}</label><input><button>{self.text(1, 2)}</button>"
        )
        return f"<form>{self.heading()}{self.maybe(0.5, self.line(4, 30))}{controls}</form>"

    def comments(self) -> str:
        author_template = self.random.choice(
            ["<b>{}</b>", "<div>{}</div>", '<a href="/">{}</a>', ""]
        )
        wrapper = self.random.choice(
            ["<div>{}</div>", "<li>{}</li>", "<article>{}</article>"]
        )

        def build_comment() -> str:
            body = self.repeated(1, 2, lambda: f"<p>{self.text(3, self.longest)}</p>")
            return wrapper.format(author_template.format(self.text(1, 5)) + body)

        return self.part("comment", self.heading() + self.repeated(1, 6, build_comment))

    def footer(self) -> str:
        lines = self.repeated(1, 2, lambda: self.line(2, 50))
        return self.part("footer", self.maybe(0.4, self.menu()) + lines)

    def part(self, role: str, content: str, styles: str = "") -> str:
        """Wrap ``content`` in an element for ``role``, using one of the site's markup styles."""
        style = self.random.choice(styles or self.styles)
        if style == "e" and role in TAG_FLAGS:
            tag = TAG_FLAGS[role].split()[0]
            return f"<{tag}>{content}</{tag}>"
        class_name = "" if style == "n" else NAME_FLAGS[role].split()[0]
        return f'<div class="{class_name}">{content}</div>'

    def wrapped(self, content: str) -> str:
        return self.random.choice(
            [content, f"<div>{content}</div>", self.part("article", content)]
        )

    def heading(self) -> str:
        return self.maybe(0.6, f"<h3>{self.text(1, 4)}</h3>")

    def line(self, min_words: int, max_words: int) -> str:
        return self.random.choice(["<p>{}</p>", "{}<br>"]).format(
            self.text(min_words, max_words)
        )

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.text(min_words, max_words)}</a>'

    def text(self, min_words: int, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        count = self.random.randint(min_words, max_words)
        words = self.words[start : start + count]
        return escape(" ".join((words * (1 + count // len(words)))[:count])).replace(
            _TAG_PLACEHOLDER, "?"
        )

    def some(self, *builders) -> str:
        sampled = self.random.sample(
            builders, self.random.randint(0, len(builders) - 1)
        )
        return "".join(builder() for builder in dict.fromkeys(sampled))

    def repeated(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def maybe(self, probability: float, content: str) -> str:
        return content if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
