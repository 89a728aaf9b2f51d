"""Synthetic training pages with varied layouts and known main text.

Labels derived from crawled markup cover only the layouts of sampled sites that mark up their
articles. Synthetic pages add cookie notices, sidebars, forms and comment threads in random order.
"""

from __future__ import annotations

from collections.abc import Callable
from html import escape
from random import Random

from trendmill.llm.html_blocks import CLUTTER, LANDMARK_NAMES

NEUTRAL_CLASSES = (
    "box col container grid inner item layout page row text wrap wrapper".split()
)
CLUTTER_CLASSES = LANDMARK_NAMES[CLUTTER].split()


class SyntheticPage:
    """A page of random words, with its markup in ``html`` and its article texts in ``main_blocks``.

    ``unnamed`` is the probability that a section lacks the semantic tag or class identifying it.
    """

    def __init__(self, rng: Random, vocabulary: list[str], unnamed: float = 0):
        self.random = rng
        self.vocabulary = vocabulary
        self.unnamed = unnamed
        self.main_blocks = set()
        content = self._some(0.3, self._menu, self._advert) + self._article()
        content += self._some(
            0.35, self._menu, self._sidebar, self._comments, self._form
        )
        if self._chance(0.5):
            content = self._wrap(
                rng.choice(["main", 'div id="content"', self._neutral()]), content
            )
        top = self._some(0.55, self._notice, self._header, self._menu, self._advert)
        side = self._some(0.25, self._sidebar, self._stray_line)
        bottom = self._some(
            0.3, self._sidebar, self._comments, self._advert, self._form
        )
        bottom += self._some(0.2, self._stray_line) + self._some(0.9, self._footer)
        body = top + side + content + bottom + self._some(0.15, self._notice)
        self.html = self._wrap(self._neutral(), body) if self._chance(0.4) else body

    def _article(self) -> str:
        num_passages = self.random.choice([0, 1, 1, 2, 3, 4, 6, 8, 12, 25])
        paragraph_tag = self.random.choice(["p"] * 6 + ["div"])
        body = "".join(self._passage(paragraph_tag) for _ in range(num_passages))
        body += self._main(paragraph_tag, 1, 150)
        if self._chance(0.3):
            body = self._wrap(self.random.choice(["section", self._neutral()]), body)
        title = self._main(
            self.random.choice(["h1", "h1", "h2"]), 1, 14
        ) * self._chance(0.85)
        if self._chance(0.15):
            title = self._wrap("header", title)
        builders = self._menu, self._footer, self._comments, self._form
        inner_html = title + body + self._named(lambda: self._some(0.15, *builders))
        if self._chance(self.unnamed):
            return self._wrap(
                self.random.choice(["main", "section", *[self._neutral()] * 3]),
                inner_html,
            )
        return self._wrap(
            self.random.choice(["article", "article", 'div class="post"']), inner_html
        )

    def _named(self, builder: Callable[[], str]) -> str:
        """Call ``builder`` with semantic tags and classes forced on.

        Without them, boilerplate inside an article would be indistinguishable from main text.
        """
        saved_unnamed, self.unnamed = self.unnamed, 0
        html, self.unnamed = builder(), saved_unnamed
        return html

    def _passage(self, paragraph_tag: str) -> str:
        if self._chance(0.65):
            return self._main(paragraph_tag, 1, 200)
        builders = [
            lambda: self._main(
                self.random.choice(["h2", "h3", "h4", "h5", "h6"]), 1, 9
            ),
            lambda: self._wrap(
                self.random.choice(["ul", "ol"]), self._times(5, "li", 25)
            ),
            lambda: self._wrap("dl", self._main("dt", 1, 4) + self._times(2, "dd", 25)),
            lambda: self._wrap("blockquote", self._times(2, "p", 60)),
            lambda: self._main(self.random.choice(["pre", "blockquote"]), 2, 60),
            lambda: self._wrap("figure", self._main("figcaption", 2, 20)),
            lambda: self._wrap("table", self._rows()),
            self._advert,
            self._advert,
            self._sidebar,
        ]
        return self._named(self.random.choice(builders))

    def _rows(self) -> str:
        caption = self._main("caption", 1, 8) * self._chance(0.3)
        return caption + "".join(
            self._wrap("tr", self._times(3, cell, 6)) for cell in ("th", "td")
        )

    def _menu(self) -> str:
        links = [self._link(3) for _ in range(self.random.randint(2, 8))]
        link_list = self._wrap("ul", "".join(self._wrap("li", link) for link in links))
        return self._clutter(
            "nav", link_list if self._chance(0.7) else " | ".join(links)
        )

    def _header(self) -> str:
        site_name = self._wrap(self.random.choice(["h1", "div", "p"]), self._link(4))
        return self._clutter("header", site_name + self._line(10) * self._chance(0.5))

    def _footer(self) -> str:
        return self._clutter(
            "footer", self._some(0.3, self._menu) + self._line(30, "&copy; ")
        )

    def _notice(self) -> str:
        return self._clutter(
            "div", self._line(40) + self._wrap("button", self._words(1, 2))
        )

    def _advert(self) -> str:
        return self._clutter(
            "div", self._link(12) if self._chance(0.4) else self._line(30)
        )

    def _form(self) -> str:
        return self._wrap(
            "form", self._line(15) + self._wrap("label", self._words(1, 3))
        )

    def _sidebar(self) -> str:
        teasers = (
            self._wrap("li", self._link(10) + self._line(30) * self._chance(0.3))
            for _ in range(self.random.randint(1, 5))
        )
        inner_html = (
            self._wrap("ul", "".join(teasers)) if self._chance(0.7) else self._line(80)
        )
        return self._clutter("aside", self._heading() + inner_html)

    def _comments(self) -> str:
        tag = self.random.choice(["div", "div", "article", "li"])
        has_author = self._chance(0.7)
        posts = (
            self._wrap(
                tag, self._wrap("div", self._link(2)) * has_author + self._line(100)
            )
            for _ in range(self.random.randint(1, 6))
        )
        return self._clutter("section", self._heading() + "".join(posts))

    def _stray_line(self) -> str:
        return self._wrap(
            self._neutral(), self._link(8) if self._chance(0.3) else self._line(40)
        )

    def _heading(self) -> str:
        heading = self._wrap(self.random.choice(["h2", "h3", "h4"]), self._words(1, 4))
        return heading * self._chance(0.7)

    def _line(self, max_words: int, prefix: str = "") -> str:
        return self._wrap(
            self.random.choice(["p", "p", "span"]), prefix + self._words(3, max_words)
        )

    def _link(self, max_words: int) -> str:
        return self._wrap('a href="/"', self._words(1, max_words))

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        self.main_blocks.add(" ".join(words))
        if self._chance(0.2):
            start = self.random.randrange(len(words))
            words[start : start + 3] = [
                self._wrap('a href="/"', " ".join(words[start : start + 3]))
            ]
        return self._wrap(tag, " ".join(words))

    def _times(self, max_blocks: int, tag: str, max_words: int) -> str:
        return "".join(
            self._main(tag, 1, max_words)
            for _ in range(self.random.randint(1, max_blocks))
        )

    def _clutter(self, tag: str, inner_html: str) -> str:
        if self._chance(self.unnamed):
            tag = self._neutral()
        elif tag in ("div", "section") or self._chance(0.5):
            tag_name = self.random.choice([tag, "div"])
            tag = f'{tag_name} class="{self.random.choice(CLUTTER_CLASSES)}"'
        return self._wrap(tag, inner_html)

    def _neutral(self) -> str:
        random_class = "".join(self.random.choices("bcdfghjklmnpqrstvwxz", k=5))
        return f'div class="{self.random.choice([*NEUTRAL_CLASSES, *[random_class] * 12])}"'

    def _words(self, min_words: int, max_words: int) -> str:
        num_words = round(
            min_words * (max_words / min_words) ** (self.random.random() ** 0.5)
        )
        return escape(" ".join(self.random.choices(self.vocabulary, k=num_words)))

    def _some(self, probability: float, *builders) -> str:
        selected = [builder for builder in builders if self._chance(probability)]
        return "".join(
            builder() for builder in self.random.sample(selected, len(selected))
        )

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    @staticmethod
    def _wrap(start_tag: str, inner_html: str) -> str:
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
