"""Labelled page layouts from which the extraction model learns what surrounds an article.

A layout is composed from a rule: page furniture of the kinds below before,
beside, inside and after an article, with the element names and attribute
words that page authors give them. The texts are random letters, so a model
learns from structure and never from words. Elements carry ``data-main="1"``
or ``"0"`` as their label; descendants inherit it. Text that stands straight in
the page's frame is written in an element ``run``, which carries its label.
"""

from __future__ import annotations

import random

#: Kinds of page furniture: element names, and words used in their class, id or role.
FURNITURE = {
    "menu": (["nav", "div", "ul"], "nav navbar menu main-menu navigation breadcrumb breadcrumbs topbar tabs pagination pager"),
    "header": (["header", "div"], "header site-header masthead banner branding logo top"),
    "footer": (["footer", "div"], "footer site-footer page-footer copyright legal colophon bottom"),
    "sidebar": (["aside", "div"], "sidebar aside widget related recommended trending popular tags tagcloud archive side"),
    "notice": (["div", "section", "aside"], "notice cookie cookies consent gdpr alert popup modal overlay paywall toast"),
    "advert": (["div", "aside", "section", "ins"], "ad ads advert advertisement sponsor sponsored promo promoted adsense banner-ad"),
    "form": (["form", "div"], "form newsletter subscribe signup login search searchbox contact"),
    "comments": (["section", "div", "ol"], "comments comment comment-list commentlist respond replies disqus discussion"),
    "share": (["div", "ul"], "share social sharing share-buttons follow tools print"),
}

#: Words used for the elements that hold an article.
ARTICLE_WORDS = "article content main post entry post-content entry-content article-body story body text page container wrapper markdown prose"


def _text(draw: random.Random, least: int, most: int) -> str:
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(1, 10))) for _ in range(draw.randint(least, most))) + draw.choice([".", ".", "", "!"])


def _attributes(draw: random.Random, words: str, share: float = 0.75) -> str:
    if draw.random() > share:
        return ""
    return f' {draw.choice(["class", "class", "id", "role"])}="{" ".join(draw.sample(words.split(), draw.choice([1, 1, 2])))}"'


def _furniture(draw: random.Random, kind: str) -> str:
    names, words = FURNITURE[kind]
    name = draw.choice(names)
    # a plain element without a telling word could as well be part of the article
    attributes = _attributes(draw, words, 0.5 if name in ("nav", "header", "footer", "aside", "form") else 1.0)
    style = draw.random()
    if kind in ("menu", "share") or style < 0.25:
        inner = "".join(f'<li><a href="/x">{_text(draw, 1, 3)}</a></li>' for _ in range(draw.randint(1, 9)))
        inner = inner if name in ("ul", "ol") else f"<ul>{inner}</ul>"
    elif kind == "comments" or style < 0.5:
        inner = "".join(f"<{e}>{_text(draw, 1, 60)}</{e}>" for e in draw.choices(["p", "p", "div", "h3"], k=draw.randint(1, 6)))
    elif kind == "form":
        inner = f"<label>{_text(draw, 1, 4)}</label><input><button>{_text(draw, 1, 2)}</button>"
    else:
        inner = _text(draw, 1, 30)
    return f'<{name}{attributes} data-main="0">{inner}</{name}>'


def _article(draw: random.Random) -> list[str]:
    blocks = [f"<h1>{_text(draw, 1, 12)}</h1>"] * (draw.random() < 0.8)
    for _ in range(draw.choice([0, 1, 2, 4, 8, 16])):
        name = draw.choice(["p"] * 12 + ["h2", "h3", "blockquote", "pre", "ul", "ol", "table", "div", "section", "figure"])
        if name in ("ul", "ol"):
            inner = "".join(f"<li>{_text(draw, 1, 20)}</li>" for _ in range(draw.randint(1, 6)))
        elif name == "table":
            inner = "".join(f"<tr><td>{_text(draw, 1, 3)}</td><td>{_text(draw, 1, 3)}</td></tr>" for _ in range(draw.randint(1, 5)))
        elif name in ("div", "section", "figure"):
            inner = "".join(f"<p>{_text(draw, 1, 50)}</p>" for _ in range(draw.randint(1, 4)))
        else:
            inner = draw.choice(["", "", "<b>"]) + _text(draw, 1, draw.choice([2, 20, 120])) + draw.choice(["", f' <a href="/y">{_text(draw, 1, 4)}</a>'])
        blocks.append(f"<{name}>{inner}</{name}>")
    for kind in ("advert", "share", "comments", "form", "sidebar", "notice"):
        if draw.random() < 0.12:
            blocks.insert(draw.randint(0, len(blocks)), _furniture(draw, kind))
    return blocks


def _frame_furniture(draw: random.Random) -> str:
    """Links or a short line straight in the frame."""
    inner = draw.choice([" | ", " ", "<br>"]).join(f'<a href="/x">{_text(draw, 1, 3)}</a>' for _ in range(draw.randint(1, 9))) if draw.random() < 0.6 else "&copy; " + _text(draw, 1, 8)
    return f'<run data-main="0">{draw.choice(["", "", "- "])}{inner}</run>'


def _frame_page(draw: random.Random) -> str:
    """A page whose article has no element of its own: its blocks and bare text stand straight in the frame."""
    bare = draw.choice([0.3, 0.7, 1.0])
    article = ""
    for block in _article(draw) or [f"<p>{_text(draw, 1, 120)}</p>"]:
        if block.startswith("<p>") and draw.random() < bare:
            block = f'<run data-main="1">{block[3:-4].replace("<b>", "")}</run>'
        elif "data-main" not in block.partition(">")[0]:
            block = block.replace(">", ' data-main="1">', 1)
        article += block
    article = article.replace('</run><run data-main="1">', draw.choice(["<br>", "<br><br>"]))
    if draw.random() < 0.4:
        return article
    before = "".join(_furniture(draw, k) for k in ("header", "menu", "notice", "advert") if draw.random() < 0.3)
    after = "".join(_furniture(draw, k) for k in ("comments", "sidebar", "footer") if draw.random() < 0.3)
    before += f"{_frame_furniture(draw)}<hr>" * (draw.random() < 0.3)
    after += f"<hr>{_frame_furniture(draw)}" * (draw.random() < 0.3)
    return f"<html><head><title>x</title></head><body>{before}{article}{after}</body></html>"


def page(seed: int) -> str:
    """One labelled page; every fifth has its article straight in the frame."""
    draw = random.Random(seed)
    if seed % 5 == 4:
        return _frame_page(draw)
    name = draw.choice(["article", "article", "main", "div", "div", "section"])
    body = f'<{name}{_attributes(draw, ARTICLE_WORDS, 0.7)} data-main="1">{"".join(_article(draw))}</{name}>'
    beside = [_furniture(draw, k) for k in ("sidebar", "advert", "comments", "share") if draw.random() < 0.35]
    draw.shuffle(beside)
    cut = draw.randint(0, len(beside))
    middle = "".join(beside[:cut]) + body + "".join(beside[cut:])
    for _ in range(draw.choice([0, 0, 1, 2])):
        middle = f'<{draw.choice(["div", "main", "section"])}{_attributes(draw, ARTICLE_WORDS, 0.6)}>{middle}</div>'
    before = "".join(_furniture(draw, k) for k in ("header", "menu", "notice", "advert", "form") if draw.random() < 0.45)
    after = "".join(_furniture(draw, k) for k in ("comments", "sidebar", "notice", "footer") if draw.random() < 0.4)
    bare = draw.random()
    if bare < 0.1:  # a stray closing tag leaves the end of an article in the frame
        after = f'<run data-main="1">{_text(draw, 20, 120)}</run>{after}'
    elif bare < 0.5:
        after = draw.choice([_frame_furniture(draw) + after, after + "<hr>" + _frame_furniture(draw)])
    elif bare < 0.6:
        before = _frame_furniture(draw) + before
    return f"<html><head><title>x</title></head><body>{before}{middle}{after}</body></html>"
