"""Labelled pages to train the main-text model on: common page layouts, filled with made-up text.

Every page is built from the parts below by a seeded generator. Elements that
hold main text carry ``data-label="main"``, all others ``data-label="other"``;
the model never sees that attribute.
"""

from __future__ import annotations

import random

#: Elements that hold an article, from the page's body inwards.
ARTICLES = ["article", "main", "main>article", "div.content", "div.post", "div.entry-content", "div#main>article", "section.article-body",
            "div.story", "div.page>div.text", "article.post>div.body", "table>tr>td.content", "div.wrapper>div.main-content", "div"]
#: Elements around an article that are no part of it.
AROUND = ["nav", "header", "footer", "aside", "div.menu", "div.navbar", "div.sidebar", "div.ad", "div.ads", "div.advert", "div.banner", "div.sponsored",
          "div.promo", "div.cookie-notice", "div.notice", "div.consent", "div.alert", "div.popup", "div.breadcrumb", "div.related", "div.share", "div.social",
          "form", "form.login", "form.search", "div.newsletter", "div.subscribe", "ul.menu", "div.footer", "div.header", "div.widget", "section.related",
          "div.copyright", "div.tags"]
#: Elements with what readers wrote.
COMMENTS = ["div.comments", "section#comments", "div.comment-list", "ol.comments", "div.replies", "aside.comments", "div#disqus", "section.discussion"]
#: Elements inside an article that are no main text.
WITHIN = ["div.ad", "aside", "div.share", "div.advert", "nav", "form.newsletter", "div.related", "div.notice"]
SYLLABLES = "ba de fi go lu ma ne po ra si ta ve wi zo an er in on st th".split()


def _sentence(draw: random.Random, words: int) -> str:
    text = " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))
    return text.capitalize() + draw.choice([".", ".", ".", "!", "?"])


def _text(draw: random.Random, words: int) -> str:
    out = []
    while words > 0:
        out.append(_sentence(draw, min(words, draw.randint(4, 18))))
        words -= 18
    return " ".join(out)


def _wrap(path: str, inner: str, label: str) -> str:
    for step in reversed(path.split(">")):
        tag = step.split(".")[0].split("#")[0]
        name = f' class="{step.split(".")[1]}"' if "." in step else f' id="{step.split("#")[1]}"' if "#" in step else ""
        inner = f'<{tag}{name} data-label="{label}">{inner}</{tag}>'
    return inner


def _links(draw: random.Random) -> str:
    return "<ul>" + "".join(f'<li><a href="#">{_sentence(draw, draw.randint(1, 3))[:-1]}</a></li>' for _ in range(draw.randint(2, 8))) + "</ul>"


def _extra(draw: random.Random, path: str) -> str:
    """An element that is no main text: links, a sentence or a few, or fields."""
    kind = draw.random()
    if path.startswith("form"):
        inner = f"<label>{_sentence(draw, 2)}</label><input name=q><button>{_sentence(draw, 1)}</button>"
    elif kind < 0.4:
        inner = _links(draw)
    elif kind < 0.8:
        inner = _text(draw, draw.randint(3, 30))
    else:
        inner = f"<p>{_text(draw, draw.randint(5, 60))}</p><p>{_text(draw, draw.randint(3, 20))}</p>"
    return _wrap(path, inner, "other")


def _body(draw: random.Random) -> str:
    parts = [f"<h1>{_sentence(draw, draw.randint(2, 12))[:-1]}</h1>"]
    for _ in range(draw.randint(1, 9)):
        kind = draw.random()
        if kind < 0.75:
            parts.append(f"<p>{_text(draw, draw.randint(2, 120))}</p>")
        elif kind < 0.82:
            parts.append(f"<h2>{_sentence(draw, draw.randint(1, 6))[:-1]}</h2>")
        elif kind < 0.88:
            parts.append("<ul>" + "".join(f"<li>{_text(draw, draw.randint(2, 15))}</li>" for _ in range(draw.randint(2, 5))) + "</ul>")
        elif kind < 0.92:
            parts.append(f"<blockquote>{_text(draw, draw.randint(5, 40))}</blockquote>")
        elif kind < 0.95:
            parts.append(f'<p>{_text(draw, 10)} <a href="#">{_text(draw, 4)}</a> {_text(draw, 8)}</p>')
        else:
            parts.append(_extra(draw, draw.choice(WITHIN)))
    return "".join(parts)


def labelled_pages(n: int = 600, seed: int = 7) -> list[str]:
    """``n`` pages with ``data-label`` on their elements."""
    draw, pages = random.Random(seed), []
    for _ in range(n):
        above = "".join(_extra(draw, draw.choice(AROUND)) for _ in range(draw.randint(0, 4)))
        below = "".join(_extra(draw, draw.choice(AROUND)) for _ in range(draw.randint(0, 4)))
        said = "".join(f'<{tag}><b>{_sentence(draw, 2)[:-1]}</b> {_text(draw, draw.randint(2, 50))}</{tag}>'
                       for tag in draw.choices(["p", "div"], k=draw.randint(1, 5)))
        comments = _wrap(draw.choice(COMMENTS), said, "other") if draw.random() < 0.5 else ""
        inside = draw.random() < 0.3
        article = _wrap(draw.choice(ARTICLES), _body(draw) + comments * inside, "main")
        pages.append(f"<html><body>{above}{article}{comments * (not inside)}{below}</body></html>")
    return pages
