"""Labelled page layouts from which the main-text model learns.

Each page is drawn by a seeded generator: an article with its headings, paragraphs, lists,
quotes and tables, amid navigation, notices, adverts, side columns, share bars, forms and
reader comments, marked up in the many ways that sites use. Parts that are main text carry
the attribute `data-main`, which the model never sees.
"""

from __future__ import annotations

from random import Random

#: Names that sites give to the article and what holds it.
ARTICLE_NAMES = ("article", "article-body", "body-text", "content", "entry", "entry-content", "main", "main-content", "page-text", "post", "post-body", "story", "text")
#: Names that sites give to everything else, by the kind of block.
OTHER_NAMES = {
    "advert": ("ad", "ads", "ad-box", "advert", "advertisement", "banner-ad", "promo", "sponsor", "sponsored"),
    "comments": ("comment", "comment-list", "comments", "discussion", "replies", "reply", "responses"),
    "footer": ("bottom", "copyright", "footer", "legal", "site-footer"),
    "form": ("contact-form", "login", "newsletter", "search", "signup", "subscribe"),
    "header": ("header", "masthead", "site-header", "top", "topbar"),
    "nav": ("breadcrumb", "links", "menu", "nav", "navbar", "navigation", "pagination", "tabs", "toc"),
    "notice": ("alert", "consent", "cookie", "cookie-notice", "disclaimer", "notice", "popup", "warning"),
    "side": ("aside", "more", "recommended", "related", "sidebar", "widget"),
    "share": ("follow", "share", "share-bar", "social", "tags"),
}
_TAGS = {"footer": "footer", "header": "header", "nav": "nav", "side": "aside", "form": "form"}
_SYLLABLES = ("an", "be", "con", "der", "en", "for", "gi", "ha", "in", "ka", "lo", "men", "no", "or", "pa", "re", "sa", "ti", "un", "ver")


class _Page:
    def __init__(self, random: Random):
        self.r = random

    def words(self, least: int, most: int) -> str:
        r = self.r
        made = ["".join(r.choices(_SYLLABLES, k=r.randint(1, 3))) for _ in range(r.randint(least, most))]
        for i in range(r.randint(5, 12), len(made), r.randint(6, 14)):
            made[i] += r.choice((",", ".", ".", "."))
        return " ".join(made).capitalize() + ("." if len(made) > 4 else "")

    def named(self, tag: str, names: tuple[str, ...], inside: str, main: bool = False, sure: bool = False) -> str:
        how = self.r.choice(("class", "class", "id")) if sure or self.r.random() < 0.8 else None
        name = f' {how}="{self.r.choice(names)}"' if how else ""
        return f"<{tag}{name}{' data-main' if main else ''}>{inside}</{tag}>"

    def links(self, count: int) -> str:
        items = [f'<a href="/{i}">{self.words(1, 4)}</a>' for i in range(count)]
        return self.r.choice((f"<ul>{''.join(f'<li>{x}</li>' for x in items)}</ul>", " | ".join(items), "".join(f"<p>{x}</p>" for x in items)))

    def other(self, kind: str) -> str:
        r = self.r
        inside = {
            "advert": lambda: self.words(3, 30),
            "comments": lambda: "".join(
                self.named("div", OTHER_NAMES["comments"], f"<b>{self.words(1, 2)}</b><p>{self.words(4, 60)}</p>") for _ in range(r.randint(1, 6))
            ),
            "footer": lambda: f"&copy; {self.words(2, 14)}" + self.links(r.randint(0, 6)) * r.randint(0, 1),
            "form": lambda: f"<label>{self.words(1, 6)}</label><input name=q><button>{self.words(1, 2)}</button>",
            "header": lambda: f"<h1>{self.words(1, 4)}</h1>" * r.randint(0, 1) + f"<p>{self.words(2, 10)}</p>",
            "nav": lambda: self.links(r.randint(2, 12)),
            "notice": lambda: f"<p>{self.words(6, 40)}</p>" + f"<button>{self.words(1, 2)}</button>" * r.randint(0, 1),
            "side": lambda: f"<h3>{self.words(1, 4)}</h3>" + r.choice((self.links(r.randint(2, 8)), f"<p>{self.words(8, 50)}</p>")),
            "share": lambda: self.links(r.randint(2, 5)),
        }[kind]()
        tag = _TAGS.get(kind)
        if tag and r.random() < 0.6:
            return self.named(tag, OTHER_NAMES[kind], inside)
        return self.named(r.choice(("div", "div", "section", "p" if kind == "advert" else "div")), OTHER_NAMES[kind], inside, sure=True)

    def main_block(self) -> str:
        r = self.r
        kind = r.choices(("p", "h2", "list", "blockquote", "pre", "table", "div"), (14, 2, 2, 1, 0.5, 0.7, 1.5))[0]
        if kind == "list":
            return "<ul data-main>" + "".join(f"<li data-main>{self.words(2, 25)}</li>" for _ in range(r.randint(2, 6))) + "</ul>"
        if kind == "table":
            row = "".join(f"<td data-main>{self.words(1, 8)}</td>" for _ in range(3))
            return f"<table data-main><tr data-main>{row}</tr></table>"
        text = self.words(*((2, 8) if kind == "h2" else r.choice(((1, 3), (2, 12), (10, 60), (30, 160)))))
        if r.random() < 0.2:
            text += f' <a href="/x">{self.words(1, 4)}</a> ' + self.words(1, 12)
        return f"<{kind} data-main>{text}</{kind}>"

    def page(self) -> str:
        r = self.r
        blocks = [self.main_block() for _ in range(r.choice((1, 2, 5, 10, 20)))]
        for kind in ("advert", "side", "share", "form", "notice"):
            if r.random() < 0.15:
                blocks.insert(r.randint(0, len(blocks)), self.other(kind))
        title = f"<h1 data-main>{self.words(2, 12)}</h1>"
        if r.random() < 0.15:
            title = f"<header data-main>{title}</header>"
        if r.random() < 0.2:
            blocks.append(self.other("comments"))
        tag = r.choice(("article", "article", "main", "div", "div", "section", "td", None))
        article = title * (r.random() < 0.85) + "".join(blocks)
        if tag:
            article = self.named(tag, ARTICLE_NAMES, article, main=True, sure=tag in ("div", "section") and r.random() < 0.8)
        if tag == "td":
            article = f"<table data-main><tr data-main>{article}</tr></table>"
        before = [self.other(k) for k in ("header", "nav", "notice", "advert", "side") if r.random() < 0.45]
        after = [self.other(k) for k in ("share", "comments", "side", "form", "advert", "nav", "footer") if r.random() < 0.4]
        inside = "".join([*before, article, *after])
        for _ in range(r.choice((0, 0, 1, 2))):
            inside = self.named("div", ("container", "page", "wrapper", "row", "main"), inside, main=True)
        return f"<html data-main><head><title>{self.words(2, 8)}</title></head><body data-main>{inside}</body></html>"


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    """`count` pages whose main parts are marked; the same seed gives the same pages."""
    return [_Page(Random(f"{seed}-{i}")).page() for i in range(count)]
