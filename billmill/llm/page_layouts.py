"""Synthetic pages with known main text, used to train the extractor on common web layouts.

Crawled pages can only be labelled automatically when they use ``article`` or ``main``. Synthetic pages cover
the other cases: the same elements marked only by CSS classes or not at all, and elements missing from the sample.
Their text is filler, since the model uses only lengths, links and markup as features.
"""

from random import Random

from billmill.llm.dom import ROLE_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}

# Page layouts, with placeholders for the leading boilerplate, the article, the sidebar and the footer.
_PAGE_TEMPLATES = (
    ("{}{}{}{}",) * 6
    + ("{}<div>{}{}</div>{}",) * 3
    + ("<table><tr><td>{}<td>{}<td>{}<tr><td>{}</table>",)
)

# Markup for an article's paragraphs, and for its other content along with the typical word count per block.
_PARAGRAPH_TEMPLATES = ("<p>{}</p>",) * 8 + (
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "{}<br>",
)
_CONTENT_TEMPLATES = (
    ("<h2>{}</h2>", 4),
    ("<h3>{}</h3>", 4),
    ("<ul><li>{}<li>{}<li>{}</ul>", 6),
    ("<table><tr><td>{}<td>{}<tr><td>{}<td>{}</table>", 2),
    ("<blockquote><p>{}</p></blockquote>", 20),
    ("<div><p>{}</p></div>", 30),
    ('<p><a href="/">{}</a></p>', 4),
    ("<figure><img><figcaption>{}</figcaption></figure>", 8),
)
_BOILERPLATE_ROLES = ("advert", "sidebar", "extras", "form", "menu", "notice")


class GeneratedPage:
    """A randomly generated page, with its ``html`` and ground-truth ``main_text``."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._pick = self._random.choice
        self._markup = self._pick(
            ["tags", "tags", "classes", "classes", "some classes", "none"]
        )
        self._main: list[str] = []
        self._written = 0
        content = self._article() if self._chance(0.95) else ""
        content += self._some(0.35, "extras", "comments", "form", "advert")
        if self._chance(0.4):
            mark_role = self._main and self._chance(0.6)
            content = (
                self._named("content", content, "main")
                if mark_role
                else f"<div>{content}</div>"
            )
        header = self._some(0.7, "header", "menu") + self._some(
            0.3, "notice", "advert", "sidebar"
        )
        sidebar = self._some(0.4, "sidebar", "notice")
        footer = self._some(0.8, "footer")
        page = self._pick(_PAGE_TEMPLATES).format(header, content, sidebar, footer)
        for _ in range(self._pick([0, 0, 0, 1, 2, 4])):
            page = f'<div class="{"has-sidebar" if self._chance(0.1) else "wrap"}">{page}</div>'
        self.html, self.main_text = page, "\n".join(self._main)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _text(self, median_words: float, sigma: float = 0.6) -> str:
        self._written += 1
        return str(self._written) + " lorem" * int(
            median_words * self._random.lognormvariate(0, sigma)
        )

    def _main_text(self, median_words: float, sigma: float = 0.6) -> str:
        text = self._text(median_words, sigma)
        tag = self._pick(["a", "b", "em"])
        self._main.append(text)
        return text.replace(
            " lorem lorem ",
            f' <{tag} href="/">lorem</{tag}> lorem ',
            self._pick([0, 0, 0, 0, 1, 3]),
        )

    def _named(self, role: str, inner_html: str, tag: str | None = None) -> str:
        tag = tag or _SEMANTIC_TAGS.get(role)
        if tag and (self._markup == "tags" or tag == "form"):
            return f"<{tag}>{inner_html}</{tag}>"
        mark_role = self._markup != "none" and self._chance(
            0.5 if self._markup == "some classes" else 0.9
        )
        return f'<div class="{self._pick(ROLE_WORDS[role].split()) if mark_role else "box"}">{inner_html}</div>'

    def _article(self) -> str:
        title_tag = self._pick(["h1", "h1", "h1", "h2", None])
        heading = (
            f"<{title_tag}>{self._main_text(7)}</{title_tag}>" if title_tag else ""
        )
        template = self._pick(_PARAGRAPH_TEMPLATES)
        median_words = self._pick([3, 15, 40, 80])
        body = ""
        for _ in range(self._pick([1, 1, 1, 3])):
            section = "".join(
                self._block(template, median_words)
                for _ in range(self._pick([1, 2, 3, 6, 14]))
            )
            body += (
                f"<section>{section}</section>"
                if body or self._chance(0.15)
                else section
            )
        if self._chance(0.25):
            heading = f"<div>{heading}</div>"
            body = self._named("content", body)
        if self._chance(0.08):
            return heading + body
        return self._named(
            "content",
            heading + body + self._some(0.15, "comments", "footer"),
            "article",
        )

    def _block(self, paragraph_template: str, median_words: float) -> str:
        """Generate a paragraph, occasionally followed by other article content or by inline boilerplate."""
        block = paragraph_template.format(self._main_text(median_words, 1.1))
        if self._chance(0.2):
            template, word_count = self._pick(_CONTENT_TEMPLATES)
            return block + template.format(
                *(self._main_text(word_count, 1) for _ in range(template.count("{}")))
            )
        if self._markup in ("tags", "classes") and self._chance(0.1):
            boilerplate = self._furniture(self._pick(_BOILERPLATE_ROLES))
            # Boilerplate without a role class looks like a wrapped paragraph and would train the model to drop those.
            return (
                block
                if boilerplate.startswith('<div class="box">')
                else block + boilerplate
            )
        return block

    def _some(self, probability: float, *roles: str) -> str:
        return "".join(
            self._furniture(role) for role in roles if self._chance(probability)
        )

    def _links(self, median_words: float) -> str:
        links = [
            f'<a href="/">{self._text(median_words)}</a>'
            for _ in range(self._random.randint(2, 6))
        ]
        return (
            self._pick([" ", " | "]).join(links)
            if self._chance(0.4)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _comment(self) -> str:
        author = f"<div>{self._text(1)}</div>" * self._chance(0.8)
        return self._named(
            "comments",
            f"{author}<p>{self._text(25, 1)}</p>",
            self._pick(["article", None]),
        )

    def _furniture(self, role: str) -> str:
        prose = self._pick(["{}", "<p>{}</p>"]).format(self._text(12, 1))
        heading = f"<h3>{self._text(2)}</h3>" * self._chance(0.5)
        match role:
            case "menu" | "extras":
                inner_html = self._links(1)
            case "header":
                inner_html = self._pick(
                    ["<h1>{}</h1>", '<a href="/">{}</a>', "<p>{}</p>"]
                ).format(self._text(2))
            case "sidebar" | "footer":
                inner_html = heading + self._pick(
                    [self._links(4), prose, prose + self._links(2)]
                )
            case "comments":
                inner_html = heading + "".join(
                    self._comment() for _ in range(self._random.randint(1, 5))
                )
            case _:
                inner_html = prose
        return self._named(role, inner_html)
