"""Generate synthetic annotated web pages to train the extractor when no real ones are available.

Pages vary like real sites: semantic tags, descriptive class names or neither; div or table layouts;
boilerplate that surrounds, interrupts or is longer than the article; and articles with misleading
class names. The features do not depend on the actual words, so the text is filler.
"""

import re
from random import Random

from marketlens.llm.dom import ANNOTATION_ATTRIBUTE, WORD_KINDS

# Maps each page section to its semantic tag (div if it has none) and its class name category in WORD_KINDS.
_PAGE_SECTIONS = {
    "menu": ("nav", "menu"),
    "header": ("header", "frame"),
    "footer": ("footer", "frame"),
    "side": ("aside", "side"),
    "advert": ("div", "advert"),
    "notice": ("div", "notice"),
    "form": ("form", "notice"),
    "comments": ("section", "comments"),
}


def annotated_page(seed: int) -> str:
    """Generate an annotated HTML page deterministically from ``seed``."""
    return _Layout(Random(seed)).page()


class _Layout:
    def __init__(self, random: Random):
        self._random = random
        self._semantic = self._chance(0.55)
        self._named = self._chance(0.75)
        self._wordiness = random.choice((4, 12, 25, 50, 90))

    def page(self) -> str:
        if self._chance(0.12):
            return (
                self._some("menu", share=0.3)
                + self._bare_article()
                + self._some("footer", share=0.3)
            )
        before_article = self._some("menu", "advert", share=0.15)
        after_article = self._some("notice", "side", share=0.25) + self._some(
            "comments", share=0.4
        )
        main_column = self._wrapped(before_article + self._article() + after_article)
        if self._semantic and self._chance(0.4):
            main_column = f"<main>{main_column}</main>"
        columns = [main_column, self._some("side", share=0.55)]
        self._random.shuffle(columns)
        middle = "".join(columns)
        if not self._semantic and self._chance(0.25):
            middle = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in columns)}</tr></table>"
        top = self._some("notice", share=0.3) + self._some(
            "header", "menu", "advert", share=0.6
        )
        bottom = self._some("advert", "form", "notice", share=0.2) + self._some(
            "footer", share=0.9
        )
        body = self._wrapped(top + self._wrapped(middle) + bottom)
        # Some web frameworks wrap the whole page in a single form.
        return f"<form>{body}</form>" if self._chance(0.06) else body

    def _bare_article(self) -> str:
        """Generate a title and paragraphs without a container element."""
        paragraphs = "".join(
            f"<p>{self._prose(self._wordiness)}</p>"
            for _ in range(self._random.randint(1, 8))
        )
        title = self._text(self._random.randint(1, 12))
        return re.sub(
            "<(h1|p)>",
            rf'<\1 {ANNOTATION_ATTRIBUTE}="1">',
            f"<h1>{title}</h1>{paragraphs}",
        )

    def _article(self) -> str:
        n_blocks = self._random.choice((1, 1, 2, 3, 5, 8, 12, 25))
        template = self._random.choice(("<p>{}</p>",) * 6 + ("<div>{}</div>", "{}<br>"))
        blocks = [self._article_block(template) for _ in range(n_blocks)]
        # Boilerplate inside the article can only be distinguished by its markup or links.
        for section in ("advert", "notice", "side", "form", "menu"):
            if self._chance(0.2) and (
                self._named
                or section in ("form", "menu")
                or self._semantic
                and section == "side"
            ):
                blocks.insert(
                    self._random.randint(0, len(blocks)),
                    self._part(section, marked=True),
                )
        body = "".join(blocks)
        if self._chance(0.3):
            body = f"<{(tag := self._random.choice(('div', 'section')))}{self._name('content')}>{body}</{tag}>"
        level = self._random.choice("11112")
        title = (
            f"<h{level}>{self._text(self._random.randint(1, 12))}</h{level}>"
            if self._chance(0.9)
            else ""
        )
        if title and self._chance(0.25):
            wrapper = "header" if self._semantic else "div"
            class_attr = ' class="entry-header"' * self._named * self._chance(0.7)
            lead = f"<p>{self._prose(15)}</p>" * self._chance(0.3)
            title = f"<{wrapper}{class_attr}>{title}{lead}</{wrapper}>"
        trailer = (
            self._part("comments", marked=True)
            if self._named and self._chance(0.15)
            else ""
        )
        trailer += (
            self._part("footer", marked=True)
            if self._semantic and self._chance(0.1)
            else ""
        )
        tag = (
            self._random.choice(("article",) * 5 + ("main", "div"))
            if self._semantic
            else "div"
        )
        class_attr = (
            self._name("content")
            if self._chance(0.5 if self._semantic else 0.9)
            else ""
        )
        if (tag != "div" or "<h1>" in title) and self._chance(0.2):
            class_attr = self._name(self._random.choice(list(WORD_KINDS)))
        return f'<{tag}{class_attr} {ANNOTATION_ATTRIBUTE}="1">{title}{body}{trailer}</{tag}>'

    def _article_block(self, template: str) -> str:
        draw = self._random.random()
        lines = range(self._random.randint(2, 5))
        if draw < 0.1:
            return f"<h2>{self._text(self._random.randint(1, 6))}</h2>"
        if draw < 0.14:
            return f"<ul>{''.join(f'<li>{self._prose(10)}</li>' for _ in lines)}</ul>"
        if draw < 0.17:
            return f"<blockquote><p>{self._prose(25)}</p></blockquote>"
        if draw < 0.19:
            return f"<table>{''.join(f'<tr><td>{self._text(2)}<td>{self._text(3)}' for _ in lines)}</table>"
        if draw < 0.22:
            return f"<p>{self._link()}</p>"
        if draw < 0.24:
            return f"<figure><figcaption>{self._prose(8)}</figcaption></figure>"
        if draw < 0.28:
            tag = self._random.choice(("div", "section"))
            heading = f"<h2>{self._text(4)}</h2>" * self._chance(0.5)
            return f"<{tag}>{heading}{''.join(template.format(self._prose(self._wordiness)) for _ in lines)}</{tag}>"
        link = f" {self._link()} {self._prose(10)}" if self._chance(0.15) else ""
        advert = f'<span{self._name("advert")} {ANNOTATION_ATTRIBUTE}="0">{self._prose(6)}</span> {self._prose(8)}'
        return template.format(
            self._prose(self._wordiness)
            + link
            + advert * self._named * self._chance(0.04)
        )

    def _part(self, section: str, marked: bool = False) -> str:
        tag, category = _PAGE_SECTIONS[section]
        tag = tag if self._semantic or section == "form" else "div"
        class_attr = (
            self._name(category)
            if marked or self._chance(0.9 if tag in ("div", "section") else 0.4)
            else ""
        )
        return f'<{tag}{class_attr} {ANNOTATION_ATTRIBUTE}="0">{self._content(section)}</{tag}>'

    def _content(self, section: str) -> str:
        heading = f"<h3>{self._text(2)}</h3>" if self._chance(0.5) else ""
        snippet = self._random.choice(("{}", "<p>{}</p>")).format(
            self._prose(self._random.choice((6, 12, 30)))
        )
        if section == "menu":
            return self._links()
        if section == "header":
            site_title = self._random.choice(
                ("<h1>{}</h1>", "<div>{}</div>", "{}")
            ).format(self._text(2))
            return site_title + self._some("menu")
        if section == "comments":
            return heading + "".join(
                self._comment() for _ in range(self._random.randint(1, 6))
            )
        if section == "side":
            return heading + self._random.choice(
                (self._links(), snippet + self._links(), snippet, snippet * 3)
            )
        return snippet + (
            self._random.choice((self._link(), self._links()))
            if self._chance(0.4)
            else ""
        )

    def _comment(self) -> str:
        tag = self._random.choice(
            ("div", "div", "li", "article" if self._semantic else "div")
        )
        author = self._random.choice(
            ("", f"<div>{self._link()}</div>", f"<b>{self._text(1)}</b>")
        )
        class_attr = self._name("comments") if self._chance(0.6) else ""
        body_attr = self._name("content") if self._chance(0.2) else ""
        return f"<{tag}{class_attr}>{author}<p{body_attr}>{self._prose(self._random.choice((10, 40)))}</p></{tag}>"

    def _some(self, *sections: str, share: float = 0.5) -> str:
        return "".join(
            self._part(section) for section in sections if self._chance(share)
        )

    def _wrapped(self, content: str) -> str:
        """Wrap content in up to two divs with possibly misleading classes, like "has-sidebar" on a non-sidebar."""
        for _ in range(self._random.choice((0, 0, 1, 2))):
            category = self._random.choice((None,) * 6 + ("content",) * 5 + ("side",))
            content = f"<div{self._name(category) if category else ''}>{content}</div>"
        return content

    def _name(self, category: str) -> str:
        if not self._named:
            return ""
        words = [self._random.choice(WORD_KINDS[category].split())]
        if category != "content" and self._chance(0.15):
            words.append(self._random.choice(WORD_KINDS["content"].split()))
        return f' class="{"-".join(words)}"'

    def _links(self) -> str:
        links = [self._link() for _ in range(self._random.randint(2, 8))]
        return (
            " | ".join(links)
            if self._chance(0.35)
            else f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        )

    def _link(self) -> str:
        return f'<a href="/">{self._text(self._random.choice((1, 1, 2, 6)))}</a>'

    def _prose(self, mean_words: int) -> str:
        text = self._text(
            1 + int(self._random.expovariate(1 / mean_words)),
            self._random.choice((0, 0.1, 0.2, 0.3)),
        )
        return text + "." * self._chance(0.8)

    def _text(self, n_words: int, comma_rate: float = 0.05) -> str:
        return " ".join(
            "x" * self._random.randint(1, 10) + "," * self._chance(comma_rate)
            for _ in range(n_words)
        )

    def _chance(self, share: float) -> bool:
        return self._random.random() < share
