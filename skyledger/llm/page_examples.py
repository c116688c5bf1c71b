"""A small synthetic dataset of labelled HTML pages, generated from common layouts and components.

The block classifier ignores the words themselves, so pages use just two placeholders: one for the
main content and one for boilerplate. Hand-labelled pages from your own crawl will train it better.
"""

import random
from dataclasses import dataclass
from itertools import cycle, islice, product

from pyspark.sql import DataFrame, SparkSession

# Page components are marked by semantic tags, by class names or not at all. The flat layout also
# omits the wrapper element around the article.
_LAYOUTS = ("tagged", "named", "bare", "flat")
# Probability that a page includes any given boilerplate component.
_CLUTTER_LEVELS = (0.1, 0.5, 0.8)
_PARAGRAPH_TAGS = ("p", "p", "p", "p", "div")


def generate_example_pages(
    spark: SparkSession, count: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages with ``html`` and ground-truth ``main_text`` columns."""
    rng = random.Random(seed)
    configs = islice(cycle(product(_LAYOUTS, _CLUTTER_LEVELS, _PARAGRAPH_TAGS)), count)
    pages = [_PageGenerator(rng, *config, []).compose() for config in configs]
    return spark.createDataFrame(pages, "html string, main_text string")


@dataclass
class _PageGenerator:
    draw: random.Random
    layout: str
    clutter: float
    paragraph_tag: str
    main_words: list[str]
    # Even in layouts with semantic markup, some boilerplate has an uninformative class name.
    unmarked_share: float = 0.25

    def compose(self) -> tuple[str, str]:
        top = self._some(self._notice, self._masthead, self._menu, self._advert)
        body = self._article() + self._some(self._menu, self._comments, self._form)
        if self.layout != "flat" and self.draw.random() < 0.5:
            body = self._part("main", "content", body)
        bottom = self._some(self._sidebar, self._advert, self._footer, self._notice)
        return f"<html><body>{top}{body}{bottom}</body></html>", " ".join(
            self.main_words
        )

    def _article(self) -> str:
        headline = self._prose("h1", 1, 14) if self.draw.random() < 0.85 else ""
        builders = [
            self._paragraph,
            self._short_line,
            self._section,
            self._list,
            self._insert,
        ]
        extra_builders = self.draw.choices(
            builders, [10, 3, 2, 1, 3], k=self.draw.choice([0, 1, 2, 4, 8, 12])
        )
        body = "".join(
            self._wrapped(build(), 0.1)
            for build in [self.draw.choice(builders[:2]), *extra_builders]
        )
        if self.layout == "flat":
            return headline + body
        inner_html = self._wrapped(headline, 0.3) + self._wrapped(body, 0.3)
        inner_html += self._some(self._comments) if self.draw.random() < 0.3 else ""
        return self._part(
            *self.draw.choice([("article", "post"), ("main", "content")]), inner_html
        )

    def _wrapped(self, inner_html: str, probability: float) -> str:
        is_wrapped = self.layout != "flat" and self.draw.random() < probability
        return f"<div>{inner_html}</div>" if is_wrapped else inner_html

    def _paragraph(self) -> str:
        tag = "div" if self.draw.random() < 0.03 else self.paragraph_tag
        return self._prose(tag, 15, 100, self.draw.choice([0, 0, 0, 0.1, 0.3, 0.6]))

    def _short_line(self) -> str:
        is_marked = self.layout in ("tagged", "named")
        link_density = self.draw.choice([0, 0, 0, 0.4, float(is_marked)])
        return self._prose(self.paragraph_tag, 1, 14, link_density)

    def _section(self) -> str:
        title = (
            self._prose(self._subheading(), 1, 8) if self.draw.random() < 0.6 else ""
        )
        builders = self.draw.choices([self._paragraph, self._short_line], [3, 1], k=2)
        return self._wrapped(title + "".join(build() for build in builders), 0.6)

    def _subheading(self) -> str:
        return self.draw.choice(["h2", "h3"])

    def _title(self) -> str:
        return "<{0}>{1}</{0}>".format(self._subheading(), self._other(1, 3))

    def _list(self) -> str:
        list_tag, item_tag = self.draw.choice(
            [("ul", "li"), ("ul", "li"), ("table", "td")]
        )
        return f"<{list_tag}>{self._repeat(lambda: self._prose(item_tag, 1, 15), 2, 6)}</{list_tag}>"

    def _insert(self) -> str:
        return self.draw.choice([self._advert, self._advert, self._form, self._menu])()

    def _prose(
        self, tag: str, min_words: int, max_words: int, link_density: float = 0
    ) -> str:
        words = ["article"] * self._length(min_words, max_words)
        self.main_words += words
        link_end = int(len(words) * link_density)
        return f'<{tag}><a href="/">{" ".join(words[:link_end])}</a> {" ".join(words[link_end:])}</{tag}>'

    def _masthead(self) -> str:
        return self._part(
            "header", "masthead", f"<p>{self._link(3)}</p>{self._line(2, 9)}"
        )

    def _menu(self) -> str:
        item_template = self.draw.choice(["<li>{}</li>", "{} | ", "{} "])
        menu_html = f"<ul>{self._repeat(lambda: item_template.format(self._link(3)), 3, 8)}</ul>"
        if (
            self.layout == "flat"
            or "<li>" in item_template
            and self.draw.random() < 0.5
        ):
            return menu_html
        return self._part("nav", "menu", menu_html)

    def _advert(self) -> str:
        return self._part(
            "aside", "advert", self._other(1, 22) + self._some(lambda: self._link(8))
        )

    def _notice(self) -> str:
        return self._part("dialog", "notice", f"{self._other(5, 25)} {self._link(3)}")

    def _form(self) -> str:
        return f"<form>{self._repeat(lambda: self._line(1, 10), 1, 3)}</form>"

    def _sidebar(self) -> str:
        teasers = self._repeat(
            lambda: f"<li>{self._link(9)} {self._other(1, 2)}</li>", 2, 6
        )
        about = self._some(lambda: self._line(8, 40))
        return self._part("aside", "sidebar", self._title() + teasers + about)

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._other(1, 4) + self._some(lambda: self._link(2))
            return f"<div><b>{author}</b>{self._line(2, 60)}</div>"

        return self._part(
            "aside", "comments", self._title() + self._repeat(build_comment, 1, 4)
        )

    def _footer(self) -> str:
        if self.layout == "flat" and self.draw.random() < 0.5:
            return (
                f"<p>{self._other(1, 3)}{self._repeat(lambda: self._link(2), 2, 4)}</p>"
            )
        return self._part(
            "footer", "footer", self._some(self._menu) + self._line(3, 20)
        )

    def _part(self, tag: str, class_name: str, inner_html: str) -> str:
        is_marked = (
            tag in ("article", "main") or self.draw.random() >= self.unmarked_share
        )
        if is_marked and self.layout == "tagged":
            return f"<{tag}>{inner_html}</{tag}>"
        if not is_marked or self.layout != "named":
            class_name = self.draw.choice(["", "box", "col", "row"])
        return f'<div class="{class_name}">{inner_html}</div>'

    def _line(self, min_words: int, max_words: int) -> str:
        return f"<p>{self._other(min_words, max_words)}</p>"

    def _link(self, max_words: int) -> str:
        return f' <a href="/">{self._other(1, max_words)}</a>'

    def _other(self, min_words: int, max_words: int) -> str:
        return " ".join(["other"] * self._length(min_words, max_words))

    def _length(self, min_words: int, max_words: int) -> int:
        """Sample a word count with log-normal noise, so length alone never determines the label."""
        return (
            round(
                self.draw.randint(min_words, max_words)
                * self.draw.lognormvariate(0, 0.7)
            )
            or 1
        )

    def _some(self, *builders) -> str:
        return "".join(
            build() for build in builders if self.draw.random() < self.clutter
        )

    def _repeat(self, build, min_count: int, max_count: int) -> str:
        return "".join(build() for _ in range(self.draw.randint(min_count, max_count)))
