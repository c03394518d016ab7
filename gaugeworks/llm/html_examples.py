"""Generate labelled training pages for the block labeller without manual annotation.

Real pages whose markup identifies the article are labelled directly from that markup. Their
paragraphs are also inserted into synthetic layouts, where every label is known and the markup
ranges from semantic tags to plain ``div`` elements.
"""

from __future__ import annotations

import html
import random
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from gaugeworks.llm.html_blocks import Block, Element, parse_leaf_blocks

# Maps each page section to its semantic tag and common class or id tokens.
PAGE_SECTIONS = {
    "article": ("article", "article content entry main post story text"),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs links menu nav navbar navigation pagination topbar",
    ),
    "header": ("header", "banner branding head header logo masthead top"),
    "footer": ("footer", "bottom colophon contentinfo copyright foot footer legal"),
    "sidebar": (
        "aside",
        "aside complementary popular rail related side sidebar teaser widget",
    ),
    "notice": (
        "div",
        "alert consent cookie cookies disclaimer gdpr modal notice overlay popup",
    ),
    "advert": (
        "div",
        "ad ads adv advert advertisement advertising promo sponsor sponsored",
    ),
    "sharing": ("div", "share sharing social tags toolbar"),
    "form": ("form", "form login newsletter search signup subscribe"),
    "comments": (
        "section",
        "comment comments discussion disqus feedback replies reply responses",
    ),
}
# Class tokens that carry no information about an element's content.
_NEUTRAL_NAMES = (
    "block body box col container grid inner item page row site wrap wrapper".split()
)
# Common boilerplate phrases for each page section.
_STOCK_PHRASES = {
    "menu": ("Home", "About", "News", "Contact", "Log in", "Next", "Skip to content"),
    "footer": ("Copyright © All rights reserved.", "Privacy policy", "Terms of use"),
    "sidebar": ("Related articles", "Most read", "Read more", "You may also like"),
    "notice": (
        "We use cookies on this site. Accept",
        "Please enable JavaScript in your browser.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now"),
    "sharing": ("Share this", "Print", "Follow us"),
    "form": ("Subscribe to our newsletter", "Search", "Your email", "Sign up"),
    "comments": ("Comments", "Reply", "Leave a comment", "wrote:", "says:"),
}
# Templates for quotes, definitions, captions and preformatted text within an article.
_WRAPPER_TEMPLATES = (
    "<blockquote>{}</blockquote>",
    "<blockquote><p>{}</p></blockquote>",
    "<dl><dd>{}</dd></dl>",
    "<figure><figcaption>{}</figcaption></figure>",
    "<pre>{}</pre>",
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    name
    for section, (_, names) in PAGE_SECTIONS.items()
    if section != "article"
    for name in names.split()
)
_MAIN_TEXT_MARKER = "\ue000"


class LabelledPage(NamedTuple):
    """A page's blocks and their labels: True for main text, False for boilerplate, None if unknown."""

    blocks: Sequence[Block]
    labels: Sequence[bool | None]


def label_from_markup(page: str) -> LabelledPage | None:
    """Label a page from its longest ``article``; return None if absent or shorter than the unmarked text."""
    blocks = parse_leaf_blocks(page)
    contexts = [_get_element_context(block.element) for block in blocks]
    article_lengths: Counter[Element] = Counter()
    for block, (article, is_boilerplate, _) in zip(blocks, contexts):
        if article and not is_boilerplate:
            article_lengths[article] += len(block.text)
    if not article_lengths:
        return None
    main_article, main_length = article_lengths.most_common(1)[0]
    unmarked_blocks = (
        block for block, context in zip(blocks, contexts) if not any(context[:2])
    )
    if main_length < sum(len(block.text) for block in unmarked_blocks):
        return None

    def label_block(
        block: Block,
        article: Element | None,
        is_boilerplate: bool,
        in_named_container: bool,
    ) -> bool | None:
        if article is not main_article:
            return False if is_boilerplate else None
        if block.element.tag == "h1":
            return True
        return (
            False
            if is_boilerplate
            else None if in_named_container or block.linked_share > 0.5 else True
        )

    return LabelledPage(
        blocks,
        [label_block(block, *context) for block, context in zip(blocks, contexts)],
    )


def _get_element_context(element: Element) -> tuple[Element | None, bool, bool]:
    """Return (outermost article, is boilerplate, is in a named container within that article)."""
    article = None
    is_boilerplate = False
    in_named_container = False
    has_names = False
    while element:
        if element.tag == "article":
            article, in_named_container = element, has_names
        has_names |= bool(element.names)
        is_boilerplate |= element.tag in _BOILERPLATE_TAGS
        is_boilerplate |= not _BOILERPLATE_NAMES.isdisjoint(element.names)
        element = element.parent
    return article, is_boilerplate, in_named_container


class LayoutGenerator:
    """Generates random pages, sampling article and boilerplate text from the same paragraphs."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self._random = random.Random(seed)
        self._paragraphs = paragraphs
        self._semantic = self._named = self._tabular = False

    def example(self) -> LabelledPage:
        self._semantic, self._named = self._chance(0.5), self._chance(0.8)
        self._tabular = not self._semantic and self._chance(0.2)
        top = self._some(
            self._notice, self._header, self._menu, self._menu, self._advert
        )
        side_column = self._some(self._sidebar, self._advert, self._form)
        after_article = self._some(
            self._sharing, self._sidebar, self._comments, self._form, self._advert
        )
        article = "" if self._named and self._chance(0.06) else self._article()
        columns = [self._wrapped(article + after_article, "main"), side_column]
        self._random.shuffle(columns)
        bottom = self._some(self._footer, share=0.9) + self._some(
            self._notice, share=0.2
        )
        blocks = parse_leaf_blocks(
            self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        )
        return LabelledPage(
            [
                block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
                for block in blocks
            ],
            [_MAIN_TEXT_MARKER in block.text for block in blocks],
        )

    def _article(self) -> str:
        heading = self._main(
            self._random.choice(["h1", "h1", "h1", "h2"]), self._words(10)
        )
        if self._semantic and self._chance(0.2):
            heading = f"<header>{heading}</header>"
        tag = self._random.choice(["p", "p", "p", "div"])
        parts = [self._main(tag, self._prose())]
        for _ in range(self._random.choice([0, 1, 2, 3, 4, 6, 8, 12])):
            parts.append(
                self._inset() if self._chance(0.35) else self._main(tag, self._prose())
            )
        if self._chance(0.08):
            parts = [_MAIN_TEXT_MARKER, self._several(lambda: f"{self._prose()}<br>")]
        body = self._wrapped("".join(parts), self._random.choice(["div", "section"]))
        content = heading * self._chance(0.85) + body
        return (
            content
            if self._named and self._chance(0.08)
            else self._part("article", content)
        )

    def _inset(self) -> str:
        """Generate a non-paragraph element within an article, either main text or boilerplate."""
        match self._random.randrange(12):
            case 0 | 1:
                return self._main(f"h{self._random.randint(2, 5)}", self._words(8))
            case 2:
                tag = self._random.choice(["ul", "ol"])
                return f"<{tag}>{self._several(lambda: self._main('li', self._words(30)))}</{tag}>"
            case 3:
                cells = self._several(lambda: self._main("td", self._words(30)))
                return f"<table><tr>{cells}</table>"
            case 4 | 5:
                return self._random.choice(_WRAPPER_TEMPLATES).format(
                    _MAIN_TEXT_MARKER + self._prose()
                )
            case 6:
                paragraphs = self._several(lambda: self._main("p", self._prose()), 3)
                tag = "section" if self._semantic else "div"
                return f"<{tag}>{self._main('h2', self._words(8))}{paragraphs}</{tag}>"
        identifiable_sections = [self._sharing]
        identifiable_sections += [self._sidebar, self._sidebar, self._form] * (
            self._named or self._semantic
        )
        identifiable_sections += [
            self._advert,
            self._advert,
            self._notice,
            self._comments,
        ] * self._named
        return self._random.choice(identifiable_sections)()

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _sharing(self) -> str:
        return self._part("sharing", self._links("sharing", 2))

    def _header(self) -> str:
        title = "<{0}>{1}</{0}>".format(
            self._random.choice(["div", "h1", "h2"]), self._words(4)
        )
        return self._part(
            "header", title + self._some(self._menu, self._line, self._form)
        )

    def _footer(self) -> str:
        return self._part("footer", self._some(self._menu) + self._line("footer"))

    def _sidebar(self) -> str:
        widgets = self._some(lambda: self._links("sidebar", 8), self._line, share=0.7)
        return self._part("sidebar", self._title("sidebar") + widgets)

    def _notice(self) -> str:
        button = f"<button>{self._words(2)}</button>" * self._chance(0.5)
        return self._part("notice", self._line("notice") + button)

    def _advert(self) -> str:
        link = '<a href="#">{}</a>' if self._chance(0.3) else "{}"
        return self._part("advert", link.format(self._line("advert")))

    def _form(self) -> str:
        fields = f"<label>{self._phrase('form', 3)}</label><input><button>{self._words(2)}</button>"
        return self._part(
            "form", f"<form>{self._line('form') * self._chance(0.5)}{fields}</form>"
        )

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        has_author = self._chance(0.6) or not self._named
        class_attr = ' class="comment"' * (self._named and self._chance(0.6))

        def build_comment() -> str:
            author = f'<div><a href="#">{self._words(2)}</a> {self._phrase("comments", 2)}</div>'
            return f"<{tag}{class_attr}>{author * has_author}<p>{self._prose()}</p></{tag}>"

        return self._part(
            "comments", self._title("comments") + self._several(build_comment)
        )

    def _part(self, section: str, content: str) -> str:
        semantic_tag, names = PAGE_SECTIONS[section]
        if section == "article" and self._chance(0.25):
            semantic_tag = "main"
        tag = semantic_tag if self._semantic and self._chance(0.9) else "div"
        classes = [self._meaningless_name()] * self._chance(0.4)
        if self._named and (tag in ("div", "section") or self._chance(0.4)):
            classes.append(self._random.choice(names.split()))
            # Mimic compound class names such as "main-menu" or "post-comments".
            classes += [
                self._random.choice(PAGE_SECTIONS["article"][1].split())
            ] * self._chance(0.15)
        template = '<{0} class="{1}">{2}</{0}>'
        if self._tabular:
            tag = "td"
            template = (
                f"<table><tr>{template}</tr></table>" if self._chance(0.7) else template
            )
        return template.format(tag, "-".join(classes), content)

    def _wrapped(self, content: str, semantic_tag: str = "div") -> str:
        if self._chance(0.55):
            return content
        if self._tabular:
            return f"<table><tr><td>{content}</td></tr></table>"
        tag = semantic_tag if self._semantic else "div"
        class_name = self._random.choice(
            [self._meaningless_name(), "", "content", "main"]
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _links(self, section: str, max_words: int) -> str:
        inline_templates = self._random.choice(["{} ", "{} | "]), "{}"
        item_template, list_template = self._random.choice(
            [("<li>{}</li>", "<ul>{}</ul>"), inline_templates]
        )
        link = item_template.format('<a href="#">{}</a>')
        return list_template.format(
            self._several(lambda: link.format(self._phrase(section, max_words)), 7)
        )

    def _main(self, tag: str, content: str) -> str:
        return f"<{tag}>{_MAIN_TEXT_MARKER}{content}</{tag}>"

    def _line(self, section: str = "sidebar") -> str:
        """Generate a boilerplate line, allowing article-style tags and prose if markup identifies it."""
        templates = ["{}", "<p>{}</p>", "<div>{}</div>"]
        line = self._phrase(section, 15)
        if self._named or (self._semantic and PAGE_SECTIONS[section][0] != "div"):
            line = self._prose() if self._chance(0.5) else line
            if self._chance(0.2):
                templates = [
                    *_WRAPPER_TEMPLATES,
                    "<h2>{}</h2>",
                    "<ol><li>{}</ol>",
                    "<section><p>{}</section>",
                ]
        copyright_prefix = "© " if section == "footer" and self._chance(0.4) else ""
        return self._random.choice(templates).format(copyright_prefix + line)

    def _title(self, section: str) -> str:
        title = "<h{0}>{1}</h{0}>".format(
            self._random.randint(2, 5), self._phrase(section, 3)
        )
        return title * self._chance(0.6)

    def _prose(self) -> str:
        link = f' <a href="#">{self._words(3)}</a> {self._words(9)}.' * self._chance(
            0.15
        )
        return html.escape(self._paragraph()) + link

    def _phrase(self, section: str, max_words: int) -> str:
        if self._chance(0.3):
            return self._random.choice(_STOCK_PHRASES[section])
        return self._words(max_words)

    def _words(self, max_words: int) -> str:
        return html.escape(
            " ".join(self._paragraph().split()[: self._random.randint(1, max_words)])
        )

    def _paragraph(self) -> str:
        if self._random.randrange(len(self._paragraphs) + 50) >= 50:
            return self._random.choice(self._paragraphs)
        return (
            " ".join(self._made_up_word() for _ in range(self._random.randint(2, 60)))
            + "."
        )

    def _meaningless_name(self) -> str:
        return (
            self._random.choice(_NEUTRAL_NAMES)
            if self._chance(0.6)
            else self._made_up_word()
        )

    def _made_up_word(self) -> str:
        return "".join(
            self._random.choices("abcdefghiklmnoprstu", k=self._random.randint(4, 9))
        )

    def _some(self, *builders: Callable[[], str], share: float = 0.45) -> str:
        shuffled = self._random.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._chance(share))

    def _several(self, builder: Callable[[], str], max_count: int = 4) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_count)))

    def _chance(self, share: float) -> bool:
        return self._random.random() < share
