"""Generate synthetic labelled pages in common web layouts as seed training data for the content model.

A crawl provides labels only for pages with semantic markup, and may cover few templates. These
pages add the other cases a model needs: comments longer than the article, inline adverts, table
layouts, and markup without name hints. They use placeholder text, since only its length matters.
"""

from random import Random

from tillflow.llm.dom import BOILERPLATE, CONTENT, LABEL_ATTRIBUTE

# Maps each page section to its semantic tag and common class names.
_SECTION_MARKUP = {
    "article": ("article", ["post", "entry-content", "story", "content"]),
    "body": ("div", ["post-body", "text"]),
    "main": ("main", ["main", "content"]),
    "header": ("header", ["header", "site-header"]),
    "menu": ("nav", ["menu", "navbar", "breadcrumbs"]),
    "sidebar": ("aside", ["sidebar", "related", "widget"]),
    "footer": ("footer", ["footer", "copyright"]),
    "form": ("form", ["newsletter", "search"]),
    "notice": ("div", ["cookie-notice", "ad", "promo", "share"]),
    "comments": ("section", ["comments", "discussion"]),
    "comment": ("article", ["comment", "reply"]),
}


def generate_seed_pages(count: int, seed: int = 0) -> list[str]:
    rng = Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


class _PageGenerator:
    """Generates one page with semantic tags, descriptive class names, or neither."""

    def __init__(self, rng: Random):
        self._chance = rng
        self._style = rng.choice(["semantic", "named", "opaque"])

    def page(self) -> str:
        return self._plain_page() if self._happens(0.1) else self._framed_page()

    def _plain_page(self) -> str:
        """Generate a page with the article content directly inside `<body>`."""
        content = self._story() if self._happens(0.7) else self._prose()
        menu = self._maybe(0.5, self._links(f' {LABEL_ATTRIBUTE}="{BOILERPLATE}"'))
        footer = self._maybe(0.5, self._inset(self._part("footer", self._blurb())))
        return f'<body {LABEL_ATTRIBUTE}="{CONTENT}">{menu}{content}{footer}'

    def _framed_page(self) -> str:
        has_article = self._style == "opaque" or self._happens(0.88)
        main_column = (
            self._article() if has_article else self._inset(self._part("article", ""))
        )
        main_column += self._maybe(0.5, self._comments()) + self._maybe(
            0.2, self._sidebar()
        )
        if self._happens(0.5):
            main_column = self._part(
                "main",
                self._maybe(0.3, self._menu())
                + self._maybe(0.2, self._notice())
                + main_column,
            )
        columns = [
            self._maybe(0.3, self._sidebar()),
            main_column,
            self._maybe(0.5, self._sidebar()),
        ]
        columns.append(self._maybe(0.2 * has_article, self._teasers()))
        if self._happens(0.2):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        site_name = self._link() if self._happens(0.6) else self._text(3)
        logo = self._element(self._chance.choice(["h1", "div", "p"]), site_name)
        header = self._part(
            "header",
            logo
            + self._maybe(0.6, self._chance.choice([self._menu(), self._link_row()])),
        )
        top = self._maybe(0.7, header) + self._maybe(0.7, self._menu())
        footer = self._part("footer", self._maybe(0.5, self._links()) + self._blurb())
        form = self._part(
            "form", f"{self._blurb()}<input><button>{self._text(1)}</button>"
        )
        notices = [self._maybe(0.4, self._notice()) for _ in range(3)]
        body = (
            notices[0]
            + top
            + notices[1]
            + self._wrapped("".join(columns))
            + self._maybe(0.3, form)
            + footer
        )
        body = self._wrapped(body + notices[2])
        return f"<html><body>{self._element('form', body) if self._happens(0.05) else body}</body></html>"

    def _story(self) -> str:
        paragraph_template = self._chance.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br><br>"], [5, 1, 1]
        )[0]
        blocks = [
            self._block(paragraph_template)
            for _ in range(self._chance.choice([0, 1, 2, 4, 7, 12]))
        ]
        body = paragraph_template.format(self._prose()) + "".join(blocks)
        tag = self._chance.choices(["h1", "h2", "div", "b"], [12, 3, 2, 2])[0]
        title = self._element(
            tag, self._link() if tag == "h1" and self._happens(0.1) else self._text(7)
        )
        if self._happens(0.2):
            title = self._part("header", title)
        if self._happens(0.3):
            body = self._part("body", body)
        suffix = self._inset(self._comments()) if self._happens(0.15) else ""
        suffix += self._maybe(
            0.3,
            self._inset(
                self._part(self._chance.choice(["footer", "notice"]), self._blurb())
            ),
        )
        return self._maybe(0.9, title) + body + suffix

    def _article(self) -> str:
        content = self._story()
        label = f' {LABEL_ATTRIBUTE}="{CONTENT}"'
        if self._style == "opaque" and self._happens(0.2):
            sidebar_cell = self._element(
                "td", self._links() + self._maybe(0.5, self._blurb())
            )
            return f"<table><tr>{sidebar_cell}{self._element('td', content, label)}</tr></table>"
        return self._part("article", content, label)

    def _block(self, paragraph_template: str) -> str:
        def repeat_template(template: str, num_words: int) -> str:
            return "".join(
                template.format(self._text(num_words))
                for _ in range(self._chance.randint(2, 4))
            )

        if self._happens(0.7):
            return paragraph_template.format(self._prose())
        heading = self._element("h2", self._text(4))
        return self._chance.choice(
            [
                heading,
                self._element(
                    "section", heading + repeat_template(paragraph_template, 40)
                ),
                self._element("ul", repeat_template("<li>{}</li>", 8)),
                self._element("blockquote", self._blurb()),
                self._element(
                    "table", repeat_template("<tr><td>{0}</td><td>{0}</td></tr>", 2)
                ),
                self._inset(self._notice()),
                self._inset(self._sidebar()),
                self._links(f' {LABEL_ATTRIBUTE}="{BOILERPLATE}"'),
            ]
        )

    def _inset(self, markup: str) -> str:
        """Label in-article markup as boilerplate. Omit it on pages without hints, where it looks like article text."""
        return (
            ""
            if self._style == "opaque"
            else markup.replace(">", f' {LABEL_ATTRIBUTE}="{BOILERPLATE}">', 1)
        )

    def _comments(self) -> str:
        author = self._chance.choice(
            ["", f"<div>{self._link()}</div>", f"<b>{self._text(2)}</b>"]
        )
        comments = [
            author + self._blurb(30) for _ in range(self._chance.choice([1, 2, 3, 8]))
        ]
        if self._happens(0.7):
            comments = [self._part("comment", comment) for comment in comments]
        return self._part(
            "comments",
            self._maybe(0.6, self._element("h3", self._text(2))) + "".join(comments),
        )

    def _teasers(self) -> str:
        teasers = (
            self._part("article", self._element("h2", self._link()) + self._blurb())
            for _ in range(3)
        )
        return self._element("div", "".join(teasers))

    def _sidebar(self) -> str:
        heading = self._maybe(0.6, self._element("h3", self._text(2)))
        return self._part(
            "sidebar",
            heading
            + self._maybe(0.4, self._blurb())
            + self._maybe(0.85, self._links()),
        )

    def _menu(self) -> str:
        return self._part(
            "menu", self._links() if self._happens(0.7) else self._link_row()
        )

    def _notice(self) -> str:
        return self._part("notice", self._blurb() + self._maybe(0.4, self._link()))

    def _links(self, attributes: str = "") -> str:
        if self._happens(0.4):
            return self._element("div", self._link_row(), attributes)
        return self._element(
            "ul", "<li>" + self._link_row().replace(" | ", "<li>"), attributes
        )

    def _link_row(self) -> str:
        num_words = self._chance.choice([1, 2, 4])
        return " | ".join(
            f'<a href="/">{self._text(num_words).strip()}</a>'
            for _ in range(self._chance.randint(3, 6))
        )

    def _part(self, section: str, inner_html: str, attributes: str = "") -> str:
        tag, classes = _SECTION_MARKUP[section]
        if (
            self._style == "named"
            or self._style == "semantic"
            and tag in ("div", "section")
        ):
            attributes += f' class="{self._chance.choice(classes)}"'
        return self._element(
            tag if self._style == "semantic" or tag == "form" else "div",
            inner_html,
            attributes,
        )

    def _wrapped(self, inner_html: str) -> str:
        return (
            self._wrapped(self._element("div", inner_html))
            if self._happens(0.35)
            else inner_html
        )

    def _prose(self) -> str:
        return self._text(self._chance.choice([1, 4, 20, 50, 70])) + self._maybe(
            0.25, self._link()
        )

    def _blurb(self, num_words: int = 14) -> str:
        return (
            self._element("p", self._text(num_words))
            if self._happens(0.6)
            else self._text(num_words)
        )

    def _link(self) -> str:
        return f'<a href="/">{self._text(2)}</a>'

    def _text(self, num_words: int) -> str:
        return "lorem " * max(round(num_words * self._chance.lognormvariate(0, 0.6)), 1)

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self._happens(probability) else ""

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability

    @staticmethod
    def _element(tag: str, inner_html: str, attributes: str = "") -> str:
        return f"<{tag}{attributes}>{inner_html}</{tag}>"
