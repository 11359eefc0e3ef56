"""Training pages for main-text extraction: texts of real pages poured into layouts whose main text is known."""

from __future__ import annotations

import random
from html import escape

# The attribute that marks main text in a training page. It is never a feature.
MARKER = "data-main-text"

# Element names and attribute words that sites give to the parts of a page.
MAIN = ("article main div section", "article content post entry story text body main single")
PARTS = {
    "menu": ("nav div ul", "nav menu navbar navigation breadcrumb tabs links"),
    "header": ("header div", "header masthead top logo site brand"),
    "footer": ("footer div", "footer bottom copyright legal colophon"),
    "sidebar": ("aside div", "sidebar side related widget recommended popular more"),
    "notice": ("div section", "notice cookie consent alert privacy newsletter popup modal"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored sponsor promo banner"),
    "form": ("form div", "form search login subscribe signup contact"),
    "comments": ("section div ol", "comments comment replies discussion respond responses"),
    "share": ("div ul", "share social follow tags tools"),
}
WRAPPERS = "wrapper container page row layout inner outer column grid site"


class Layout:
    """One random page around given texts."""

    def __init__(self, rng: random.Random, texts: list[str]) -> None:
        self.rng, self.texts = rng, texts

    def _text(self) -> str:
        return escape(self.rng.choice(self.texts), quote=False)

    def _short(self, most: int = 4) -> str:
        words = self.rng.choice(self.texts).split()
        at = self.rng.randrange(len(words))
        return escape(" ".join(words[at : at + self.rng.randint(1, most)]), quote=False)

    def _heading(self, most: int) -> str:
        return self.rng.choice(("<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>")).format(self._short(most))

    def _element(self, names: tuple[str, str], body: str, main: bool = False) -> str:
        rng = self.rng
        tag, words = rng.choice(names[0].split()), names[1].split()
        attrs = f" {MARKER}" if main else ""
        plain = tag not in ("div", "section", "ul", "ol")
        if rng.random() < (0.5 if plain else 0.93):
            name = rng.choice("-_ ").join(rng.sample(words, rng.choice((1, 1, 2))))
            attrs += f' {rng.choice(("class", "class", "id"))}="{name}"'
        return f"<{tag}{attrs}>{body}</{tag}>"

    def _links(self) -> str:
        links = [f'<a href="/{i}">{self._short()}</a>' for i in range(self.rng.randint(2, 12))]
        if self.rng.random() < 0.7:
            return "<ul>" + "".join(f"<li>{a}</li>" for a in links) + "</ul>"
        return self.rng.choice((" ", " | ", "<br>")).join(links)

    def _part(self, kind: str) -> str:
        rng = self.rng
        sentences = lambda most: "".join(rng.choice(("<p>{}</p>", "{} ", "<div>{}</div>")).format(self._text()) for _ in range(rng.randint(1, most)))
        if kind in ("menu", "share"):
            body = self._links()
        elif kind == "header":
            body = rng.choice(("<h1>{}</h1>", "<p>{}</p>", "{}")).format(self._short(6)) + (self._links() if rng.random() < 0.5 else "")
        elif kind == "footer":
            body = f"&copy; {self._short()} " + (self._links() if rng.random() < 0.5 else self._text())
        elif kind == "sidebar":
            body = self._heading(4) + (self._links() if rng.random() < 0.6 else sentences(3))
        elif kind == "form":
            body = f"<label>{self._short()}</label> <input name=q> {self._short(8)} <button>{self._short()}</button>"
        elif kind == "comments":
            one = lambda: self._element(("div li article", PARTS["comments"][1]), f"<b>{self._short(2)}</b> {sentences(3)}")
            body = (self._heading(4) if rng.random() < 0.6 else "") + "".join(one() for _ in range(rng.randint(1, 6)))
        else:
            body = sentences(2)
        return self._element(PARTS[kind], body)

    def _block(self) -> str:
        rng, text = self.rng, self._text()
        kind = rng.random()
        if kind < 0.7:
            return f"<p>{text}</p>" if rng.random() < 0.8 else f"<p>{text} <a href='/'>{self._short()}</a>"
        if kind < 0.78:
            return self._heading(8)
        if kind < 0.86:
            items = "".join(f"<li>{self._short(20)}</li>" for _ in range(rng.randint(2, 6)))
            return rng.choice(("<ul>{}</ul>", "<ol>{}</ol>")).format(items)
        if kind < 0.9:
            return f"<table><tr><td>{self._short()}</td><td>{self._short()}</td></tr></table>"
        return rng.choice(("<blockquote>{}</blockquote>", "<pre>{}</pre>", "<div>{}</div>", "{}<br><br>", "<figure><figcaption>{}</figcaption></figure>")).format(text)

    def html(self) -> str:
        rng = self.rng
        blocks = [f"<h1>{self._short(10)}</h1>"] * (rng.random() < 0.7) + [self._block() for _ in range(rng.choice((1, 2, 3, 5, 8, 13, 30, 200)))]
        main = self._element(MAIN, "".join(blocks), main=True)
        inside = rng.sample(("advert", "share", "sidebar", "comments", "form", "notice"), rng.choice((0, 0, 1, 2)))
        if inside:
            # Other parts inside the article's element: only the runs of blocks around them are main text.
            cut = rng.randint(0, len(blocks))
            mark = lambda some: f"<div {MARKER}>{''.join(some)}</div>" if some else ""
            main = self._element(MAIN, mark(blocks[:cut]) + "".join(map(self._part, inside)) + mark(blocks[cut:]))
        chosen = lambda kinds: [self._part(k) for k in kinds if rng.random() < 0.5]
        body = chosen(("notice", "header", "menu", "advert", "form", "sidebar"))
        middle = [*chosen(("share", "advert")), main, *chosen(("share", "comments", "advert", "sidebar"))]
        for _ in range(rng.choice((0, 1, 1, 2))):
            middle = [self._element(("div", WRAPPERS), "".join(middle))]
        if rng.random() < 0.1:
            middle = [f"<table><tr><td>{self._part('menu')}</td><td>{''.join(middle)}</td></tr></table>"]
        return f"<html><body>{''.join(body + middle + chosen(('comments', 'sidebar', 'form', 'notice', 'footer', 'footer')))}</body></html>"
