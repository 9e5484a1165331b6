"""Generate labelled synthetic pages in common site layouts to train an extractor without an annotated crawl.

The text is placeholder content. Each page marks its regions with semantic tags, with class names or not at
all, so that a model learns to use markup when it is available and to fall back on text features otherwise.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from tallyward.llm.html_blocks import REGION_WORDS, extract_leaf_blocks

_SEMANTIC_TAGS = dict(
    menu="nav", sidebar="aside", footer="footer", header="header", content="article"
)
_ARTICLE_WORD, _OTHER_WORD = "story", "other"


def generate_template_pages(
    spark: SparkSession, n_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate `n_pages` rows of `html` and `labels`, which flag whether each leaf block is main text."""
    rng = random.Random(seed)
    pages = [_PageGenerator(rng).page() for _ in range(n_pages)]
    labelled = [
        (html, [_ARTICLE_WORD in block.text for block in extract_leaf_blocks(html)])
        for html in pages
    ]
    return spark.createDataFrame(labelled, "html string, labels array<boolean>")


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._naming = rng.choice(["tags", "tags", "classes", "classes", "none"])
        self._names_article = self._naming != "none" and rng.random() < 0.8
        self._plain_part = rng.choice(
            ["<div>{}</div>", "<div>{}</div>", "<table><tr><td>{}</table>"]
        )

    def page(self) -> str:
        header = self._part(
            "header", self._line(1, 8, "h1 p div") + self._maybe(0.5, self._menu())
        )
        top = self._maybe(0.7, header) + self._maybe(0.7, self._menu())
        top += self._maybe(0.4, self._box("notice")) + self._maybe(
            0.4, self._box("advert")
        )
        comments = self._maybe(0.5, self._comments())
        nest_comments = self._naming != "none" and self._chance.random() < 0.4
        main_column = (
            self._article(comments) if nest_comments else self._article("") + comments
        )
        if self._names_article:
            before, after = (
                self._maybe(0.3, f"<div>{self._prose(1, 3, 70)}</div>")
                for _ in range(2)
            )
            main_column = before + main_column + after
        main_column += self._maybe(0.3, self._menu("sidebar")) + self._maybe(
            0.3, self._form()
        )
        if self._naming == "tags" and self._chance.random() < 0.5:
            main_column = f"<main>{main_column}</main>"
        teasers = self._maybe(0.4, self._part("content", self._prose(1, 2, 40)))
        widgets = (
            self._line(1, 3, "h3") + self._prose(0, 2, 40) + teasers + self._links()
        )
        sidebar = self._part("sidebar", widgets)
        columns = "".join(
            self._chance.sample([main_column, self._maybe(0.6, sidebar)], 2)
        )
        footer_html = (
            self._maybe(0.5, self._links())
            + self._maybe(0.7, "© ")
            + self._prose(1, 2, 25)
        )
        footer = self._part("footer", footer_html)
        body = top + self._chance.choice(["{}", "<div>{}</div>"]).format(columns)
        body += self._maybe(0.3, f"<div>{self._prose(1, 1, 20)}</div>")
        body += footer + self._maybe(0.2, self._box("notice"))
        wrappers = [
            "{}",
            "<div>{}</div>",
            "<form>{}</form>",
            '<div class="sidebar-right">{}</div>',
        ]
        (wrapper,) = self._chance.choices(
            wrappers, [8, 6, 2, 1 if self._naming != "none" else 0]
        )
        return f"<html><body>{wrapper.format(body)}</body></html>"

    def _article(self, trailing_html: str) -> str:
        title = self._line(1, 16, "h1", _ARTICLE_WORD)
        has_markup = self._naming != "none"
        if has_markup and self._chance.random() < 0.3:
            title = self._part(
                "header",
                title + self._maybe(0.5, self._part("extras", self._words(2, 6))),
            )
        body = [self._passage() for _ in range(self._chance.randint(1, 9))]
        for boilerplate in (
            self._box("advert"),
            self._box("sidebar"),
            self._box("notice"),
            self._form(),
        ):
            body.insert(
                self._chance.randint(0, len(body)),
                self._maybe(0.2 * has_markup, boilerplate),
            )
        body.insert(self._chance.randint(0, len(body)), self._maybe(0.2, self._menu()))
        html = "".join(body)
        html = self._chance.choice(
            [html, html, f"<div>{html}</div>", f"<section>{html}</section>"]
        )
        html += self._maybe(0.3, self._menu("extras")) + self._maybe(
            0.2 * has_markup, self._box("footer")
        )
        html = self._maybe(0.9, title) + html + trailing_html
        return (
            self._part("content", html)
            if self._names_article
            else self._plain_part.format(html)
        )

    def _passage(self) -> str:
        draw = self._chance.random()
        if draw < 0.1:
            items = (
                self._line(1, 15, "li", _ARTICLE_WORD)
                for _ in range(self._chance.randint(2, 4))
            )
            return "<{0}>{1}</{0}>".format(
                self._chance.choice(["ul", "ol"]), "".join(items)
            )
        if draw < 0.14:
            return f"<table><tr>{self._line(1, 4, 'th td', _ARTICLE_WORD) * 3}</tr></table>"
        if draw < 0.4:
            return self._line(
                1, 12, "p p p h2 h3 blockquote pre figcaption", _ARTICLE_WORD
            )
        link = self._maybe(0.3, f'<a href="/">{self._words(1, 12, _ARTICLE_WORD)}</a> ')
        tag = self._chance.choice(["p", "p", "p", "p", "div"])
        return f"<{tag}>{self._maybe(0.02, '© ')}{link}{self._words(8, 90, _ARTICLE_WORD)}</{tag}>"

    def _comments(self) -> str:
        templates = {
            "tags": ["<article>{}</article>"],
            "classes": ['<div class="content">{}</div>'],
            "none": [],
        }
        template = self._chance.choice(
            ["<div>{}</div>", "<div>{}</div>", *templates[self._naming]]
        )
        posts = [
            template.format(self._line(1, 3, "div h4") + self._prose(1, 1, 60))
            for _ in range(self._chance.randint(1, 4))
        ]
        return self._part("comments", self._line(1, 3, "h2 h3") + "".join(posts))

    def _form(self) -> str:
        return f"<form>{self._line(1, 15, 'p label div')}<input></form>"

    def _menu(self, region: str = "menu") -> str:
        return self._part(
            region, self._maybe(0.3, self._line(1, 3, "h3 p")) + self._links()
        )

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._words(1, 6)}</a>'
            for _ in range(self._chance.randint(2, 5))
        ]
        return self._chance.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", f"<div>{' | '.join(links)}</div>"]
        )

    def _box(self, region: str) -> str:
        return self._part(
            region, self._chance.choice([self._words(1, 40), self._prose(1, 2, 40)])
        )

    def _part(self, region: str, inner_html: str) -> str:
        if self._naming == "none":
            return self._plain_part.format(inner_html)
        if self._naming == "tags" and region in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[region]}>{inner_html}</{_SEMANTIC_TAGS[region]}>"
        tag = self._chance.choice(["div", "div", "section"])
        return f'<{tag} class="{self._chance.choice(REGION_WORDS[region].split())}">{inner_html}</{tag}>'

    def _prose(self, min_paragraphs: int, max_paragraphs: int, max_words: int) -> str:
        return "".join(
            self._line(3, max_words, "p")
            for _ in range(self._chance.randint(min_paragraphs, max_paragraphs))
        )

    def _line(
        self, min_words: int, max_words: int, tags: str, word: str = _OTHER_WORD
    ) -> str:
        tag = self._chance.choice(tags.split())
        return f"<{tag}>{self._words(min_words, max_words, word)}</{tag}>"

    def _words(self, min_words: int, max_words: int, word: str = _OTHER_WORD) -> str:
        count = self._chance.randint(min_words, max_words)
        return " ".join([word] * count) + self._maybe(0.85 if count > 6 else 0.4, ".")

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self._chance.random() < probability else ""
