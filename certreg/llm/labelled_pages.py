"""Labelled web pages to learn main-text extraction from.

The pages are made up: a random article in one of the usual frames, with the parts that
sites put around and inside it.  Characters of the article's own text are marked, so every
node of a page has a known answer.
"""

from __future__ import annotations

import random

#: Stands before every piece of main text; it is no character that pages use.
MARK = "\ue000"

SYLLABLES = "ka lo mi ren ta su vel do pra ne shi ort und qua bel tin os rai".split()
FRAMES = (("article", ""), ("main", ""), ("div", ' id="content"'), ("div", ' class="post-content"'), ("section", ' class="article-body"'),
          ("div", ' class="entry text"'), ("article", ' class="story"'), ("div", ' role="main"'), ("div", ""), ("td", ' class="main"'))
#: Parts that are no main text: element, attributes, and what they hold.
AROUND = (("nav", "", "links"), ("ul", ' class="menu"', "items"), ("div", ' id="navigation"', "links"), ("header", "", "heading"),
          ("div", ' class="header"', "heading"), ("div", ' class="ad"', "line"), ("div", ' class="advert banner"', "line"),
          ("div", ' class="ads sponsored"', "lines"), ("aside", "", "lines"), ("aside", ' class="sidebar"', "items"),
          ("div", ' id="sidebar"', "items"), ("div", ' class="cookie-notice"', "line"), ("div", ' class="notice"', "lines"),
          ("div", ' class="banner" role="alert"', "line"), ("form", "", "form"), ("form", ' class="newsletter"', "form"),
          ("div", ' class="breadcrumb"', "links"), ("div", ' class="related"', "items"), ("div", ' class="share social"', "links"),
          ("div", ' class="promo"', "lines"), ("div", ' class="popup modal"', "line"), ("div", ' class="subscribe"', "line"))
BELOW = (("footer", "", "line"), ("div", ' class="footer"', "links"), ("div", ' id="footer"', "line"), ("section", ' class="comments"', "remarks"),
         ("div", ' id="comments"', "remarks"), ("div", ' class="comment-list"', "remarks"), ("ol", ' class="comment"', "remarks"),
         ("div", ' class="copyright"', "line"))


def _words(r: random.Random, low: int, high: int) -> str:
    text = " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 3))) + r.choice(("", "", "", "", ",", "."))
                    for _ in range(r.randint(low, high)))
    return text.capitalize() + r.choice((".", ".", "", "!"))


def _around(r: random.Random, part: tuple[str, str, str]) -> str:
    tag, attributes, kind = part
    link = lambda: f'<a href="/{r.randint(1, 99)}">{_words(r, 1, 4)}</a>'
    many = range(r.randint(2, 8))
    inside = {
        "links": lambda: " ".join(link() for _ in many),
        "items": lambda: "<ul>" * (tag not in ("ul", "ol")) + "".join(f"<li>{link()}</li>" for _ in many) + "</ul>" * (tag not in ("ul", "ol")),
        "heading": lambda: f"<h1>{_words(r, 1, 5)}</h1><p>{_words(r, 2, 9)}</p>",
        "line": lambda: f"{r.choice(('&copy; ', '', ''))}{_words(r, 2, 25)}",
        "lines": lambda: "".join(f"<p>{_words(r, 3, 40)}</p>" for _ in range(r.randint(1, 3))),
        "form": lambda: f"<label>{_words(r, 1, 4)}</label><input name=q><button>{_words(r, 1, 2)}</button>",
        "remarks": lambda: "".join(f'<div class="comment"><b>{_words(r, 1, 2)}</b><p>{_words(r, 3, 60)}</p></div>' for _ in many),
    }[kind]()
    return f"<{tag}{attributes}>{inside}</{tag}>"


def _article(r: random.Random) -> str:
    out = [f"<h1>{MARK}{_words(r, 2, 12)}</h1>"] * (r.random() < 0.8)
    for _ in range(r.choice((1, 1, 2, 4, 8, 16))):
        text, kind = MARK + _words(r, 1, r.choice((4, 30, 120))), r.random()
        if kind < 0.6:
            out.append(f"<p>{text}</p>")
        elif kind < 0.7:
            out.append(f"<p><b>{text}<br><p>{MARK}{_words(r, 3, 40)}</p>")
        elif kind < 0.8:
            out.append(f'<p>{text} <a href="/x">{MARK}{_words(r, 1, 3)}</a> {MARK}{_words(r, 3, 30)}</p>')
        elif kind < 0.85:
            out.append(f"<h2>{MARK}{_words(r, 1, 7)}</h2><p>{text}")
        elif kind < 0.9:
            out.append("<ul>" + "".join(f"<li>{MARK}{_words(r, 2, 15)}</li>" for _ in range(r.randint(2, 5))) + "</ul>")
        elif kind < 0.94:
            out.append(f"<blockquote>{text}</blockquote>")
        elif kind < 0.97:
            out.append(f"<table><tr><td>{text}</td><td>{MARK}{_words(r, 1, 4)}</td></tr></table>")
        else:
            out.append(f"<div>{text}</div>")
    if r.random() < 0.3:
        out.insert(r.randint(0, len(out)), _around(r, r.choice(AROUND)))
    return "".join(out)


def labelled_pages(n: int = 500, seed: int = 3) -> list[str]:
    """Pages whose main text follows ``MARK``; the same for the same arguments."""
    r = random.Random(seed)
    pages = []
    for _ in range(n):
        tag, attributes = r.choice(FRAMES)
        above = "".join(_around(r, p) for p in r.sample(AROUND, r.randint(0, 4)))
        below = "".join(_around(r, p) for p in r.sample(AROUND, r.randint(0, 1)) + r.sample(BELOW, r.randint(0, 3)))
        body = f"{above}<{tag}{attributes}>{_article(r)}</{tag}>{below}"
        if r.random() < 0.4:
            body = f'<div class="{r.choice(("wrapper", "container", "page", "row"))}">{body}</div>'
        if r.random() < 0.15:
            body = body[:r.randint(len(body) // 2, len(body))]
        pages.append(f"<html><head><title>{_words(r, 2, 9)}</title></head><body>{body}</body></html>")
    return pages
