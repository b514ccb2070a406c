"""Automatically labelled pages for training the block classifier.

Labels come from two sources: the semantic markup of real pages, and synthetic pages generated from arbitrary text,
where the article's position is known. Synthetic layouts randomly omit semantic tags and class names so that the
classifier generalises to pages without them.
"""

from random import Random

from seamwise.llm.html_blocks import (
    FEATURE_BITS,
    BOILERPLATE_MASK,
    CUES,
    Block,
    split_blocks,
)

Example = tuple[list[Block], list[bool]]

# Invisible sentinel character that identifies article text when a synthetic page is parsed.
_ARTICLE_MARK = "\N{INTERLINEAR ANNOTATION ANCHOR}"
_SEMANTIC_TAGS = {
    "main": "main",
    "article": "article",
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_COMMENT_LAYOUTS = [
    "<div><b>{}</b></div><p>{}</p>",
    "<a>{}</a><p>{}</p>",
    "<p><b>{}</b> {}</p>",
    "{} {}",
]
_LINK_LAYOUTS = [("<ul>{}</ul>", "<li>{}</li>")] * 3 + [
    ("<div>{}</div>", "{} | "),
    ("{}", "<p>{}</p>"),
    ("{}", " {} "),
]
_FALLBACK_WORDS = (
    "Some plain words stand in where the pages offer none of their own.".split()
)


def labels_from_markup(blocks: list[Block]) -> list[bool] | None:
    """Label non-boilerplate blocks in the article or main element as content. Return None if there are none."""
    for container in (FEATURE_BITS["article"], FEATURE_BITS["main"]):
        labels = [
            bool(block.element.path & container) and not _is_boilerplate(block)
            for block in blocks
        ]
        if any(labels):
            return labels
    return None


def _is_boilerplate(block: Block) -> bool:
    """Return whether the block is inside a boilerplate element. A title in an article's header counts as content."""
    title_mask = FEATURE_BITS["article"] | FEATURE_BITS["h1"]
    allowed_mask = (
        FEATURE_BITS["header"] if block.element.path & title_mask == title_mask else 0
    )
    return bool(block.element.path & BOILERPLATE_MASK & ~allowed_mask)


class SyntheticPageGenerator:
    """Generates labelled pages by filling random HTML layouts with sequences of the given words."""

    def __init__(self, words: list[str], seed: int = 0):
        safe_words = [
            word for word in words if set(word).isdisjoint(f"<&{_ARTICLE_MARK}")
        ]
        self._words = safe_words + _FALLBACK_WORDS * 20
        self._random = Random(seed)
        self._share_named = 1.0

    def compose(self) -> Example:
        rng = self._random
        self._share_named = rng.choice([1.0, 1.0, 0.7, 0.3, 0.0, 0.0])
        before = self._parts(
            notice=0.35,
            header=0.6,
            menu=0.85,
            advert=0.4,
            form=0.2,
            sidebar=0.2,
            hidden=0.05,
        )
        siblings = self._parts(advert=0.2, comments=0.5, sidebar=0.5, form=0.2)
        after = self._parts(advert=0.2, menu=0.15, notice=0.2) + self._parts(footer=0.9)
        content = self._article()
        if rng.random() < 0.4:
            content, siblings = (
                (content + siblings, "") if rng.random() < 0.5 else (content, siblings)
            )
            content = self._element("main", content)
        page = before + content + siblings + after
        for _ in range(rng.choice([0, 0, 1, 2])):
            page = f"<div>{page}</div>"
        blocks = split_blocks(page)
        labels = [_ARTICLE_MARK in block.text for block in blocks]
        return [
            block._replace(text=block.text.replace(_ARTICLE_MARK, ""))
            for block in blocks
        ], labels

    def _article(self) -> str:
        rng = self._random
        tag = "p" if rng.random() < 0.85 else "div"
        max_words = (
            rng.choice([30, 80, 150, 150])
            if self._share_named < 1
            else rng.choice([4, 30, 150])
        )
        body = [
            self._article_part(tag, max_words)
            for _ in range(rng.choice([1, 2, 3, 5, 8, 12]))
        ]
        body.insert(
            rng.randrange(2),
            f"<{tag}>{_ARTICLE_MARK}{self._text(max_words // 2, max_words)}</{tag}>",
        )
        for role in rng.sample(
            ["advert", "advert", "sidebar", "notice", "form", "menu", "hidden"], 2
        ):
            if rng.random() < 0.25:
                body.insert(
                    rng.randint(0, len(body)),
                    self._part(role, named=role in ("advert", "notice")),
                )
        body += [
            self._part(role, named=True)
            for role in ("footer", "comments")
            if rng.random() < 0.12
        ]
        heading_tag = rng.choice(["h1", "h1", "h1", "h2"])
        title = (
            f"<{heading_tag}>{_ARTICLE_MARK}{self._text(1, 14)}</{heading_tag}>"
            if rng.random() < 0.85
            else ""
        )
        if heading_tag == "h1" and rng.random() < 0.15:
            return f"<article><header>{title}<p>{self._text(2, 6)}</p></header>{''.join(body)}</article>"
        body_html = (
            self._element("content", "".join(body))
            if rng.random() < 0.25
            else "".join(body)
        )
        return self._element(
            rng.choice(["article", "article", "content", "main"]), title + body_html
        )

    def _article_part(self, tag: str, max_words: int) -> str:
        def make_element(tag_name: str, word_limit: int) -> str:
            return (
                f"<{tag_name}>{_ARTICLE_MARK}{self._text(1, word_limit)}</{tag_name}>"
            )

        def make_sentence_with_link() -> str:
            return f"<{tag}>{_ARTICLE_MARK}{self._text(2, max_words)} {self._link(4)} {self._text(1, 9)}</{tag}>"

        def make_table_row() -> str:
            return f"<tr>{make_element('td', 5)}{make_element('td', 9)}</tr>"

        weighted_builders = [
            (12, lambda: make_element(tag, max_words)),
            (4, lambda: make_element(tag, 4)),
            (3, make_sentence_with_link),
            (2, lambda: make_element("h2", 8) + make_element(tag, max_words)),
            (
                1,
                lambda: f"<section>{make_element('h2', 8)}{make_element(tag, max_words)}</section>",
            ),
            (
                1.5,
                lambda: f"<ul>{make_element('li', 20)}{make_element('li', 20)}{make_element('li', 8)}</ul>",
            ),
            (1, lambda: f"<table>{make_table_row()}{make_table_row()}</table>"),
            (0.5, lambda: make_element("blockquote", 40)),
            (0.5, lambda: f"<blockquote>{make_element('p', 40)}</blockquote>"),
            (0.5, lambda: f"<figure>{make_element('figcaption', 12)}</figure>"),
        ]
        weights, builders = zip(*weighted_builders)
        return self._random.choices(builders, weights)[0]()

    def _parts(self, **probabilities: float) -> str:
        roles = [
            role
            for role, probability in probabilities.items()
            if self._random.random() < probability
        ]
        return "".join(map(self._part, self._random.sample(roles, len(roles))))

    def _part(self, role: str, named: bool = False) -> str:
        """Generate a boilerplate element. If its tag or class identifies it, its content may resemble an article."""
        rng = self._random
        named = named or role == "hidden" or rng.random() < self._share_named
        max_words = 120 if named and rng.random() < 0.4 else 25

        def make_paragraph() -> str:
            return rng.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(
                self._text(2, max_words)
            )

        def make_heading() -> str:
            return rng.choice(["", "<h2>{}</h2>", "<h3>{}</h3>"]).format(
                self._text(1, 3)
            )

        match role:
            case "menu":
                inner_html = self._links(2)
            case "header":
                inner_html = rng.choice(
                    ["<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>"]
                ).format(self._text(1, 4))
                inner_html += rng.choice(
                    ["", f"<p>{self._text(3, 12)}</p>", self._links(2)]
                )
            case "sidebar":
                tag = rng.choice(["article", "div"]) if named else "div"
                teasers = "".join(
                    f"<{tag}><h3>{self._link(8)}</h3>{make_paragraph()}</{tag}>"
                    for _ in range(2)
                )
                inner_html = make_heading() + rng.choice(
                    [self._links(9), make_paragraph() + self._links(6), teasers]
                )
                inner_html = (
                    make_paragraph() if named and rng.random() < 0.3 else inner_html
                )
            case "form":
                inner_html = rng.choice(["", make_paragraph()])
                inner_html += f"<label>{self._text(1, 4)}</label><button>{self._text(1, 2)}</button>"
            case "comments":
                tag = rng.choice(["div", "li", "article"] if named else ["div", "li"])
                layout = f"<{tag}>{rng.choice(_COMMENT_LAYOUTS)}</{tag}>"
                inner_html = make_heading()
                for _ in range(rng.randint(1, 4)):
                    inner_html += layout.format(
                        self._text(1, 3), self._text(2, 2 * max_words)
                    )
            case _:
                inner_html = make_paragraph() + rng.choice(
                    ["", "", f" {self._link(3)}", make_paragraph(), self._links(2)]
                )
        return self._element(role, inner_html, named)

    def _element(self, role: str, inner_html: str, named: bool | None = None) -> str:
        if not (self._random.random() < self._share_named if named is None else named):
            return f"<div>{inner_html}</div>"
        if role in _SEMANTIC_TAGS and self._random.random() < 0.6:
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        return f'<div class="{CUES[role].split()[0]}">{inner_html}</div>'

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 5))]
        list_template, item_template = self._random.choice(_LINK_LAYOUTS)
        return list_template.format("".join(map(item_template.format, links)))

    def _link(self, max_words: int) -> str:
        return f"<a>{self._text(1, max_words)}</a>"

    def _text(self, min_words: int, max_words: int) -> str:
        n_words = self._random.randint(min_words, max_words)
        start = self._random.randint(0, len(self._words) - n_words)
        return " ".join(self._words[start : start + n_words])
