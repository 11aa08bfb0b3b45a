"""Labelled pages the content model is trained on.

Small made-up pages in the usual ways to build a site: the main text stands in different
containers, between and around blocks of other kinds. The attribute `data-main` marks
elements as main text (1) or not (0) for all that they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle, islice

LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Sports", "About us", "Contact"))
WORDS = "<p>Thanks for visiting, see you soon.</p>"
# Other blocks can be as long as the text.
LONG_WORDS = (
    "<p>I read this twice, and I still think that the old road was better. What do others say? We should ask them.</p>"
    "<p>By using this site you agree to our terms. We may store data on your device. You can change this at any time.</p>"
)
FIELDS = '<label>E-mail <input name="mail"></label><p>We never share your address.</p>'

# Containers of the main text: element, and class or id.
CONTAINERS = [
    ("article", ""), ("main", ""), ("article", "post"), ("div", "article"), ("article", ""), ("div", "content"), ("article", ""),
    ("section", "story"), ("div", "entry"), ("article", ""), ("div", "article-body"), ("div", "post-content"), ("article", ""),
    ("div", "main-text"), ("article", "entry-content"),
]

# Publishing systems also name a text's container by its topic, its tags and the page around it.
ABOUT = "sidebar comments ad ads promo promotion alert notice legal menu footer header social newsletter search banner widget".split()
STATES = [
    *[name for w in ABOUT for name in (f"has-{w}", f"with-{w}", f"no-{w}", f"{w}-open", f"{w}-free", f"tag-{w}", f"category-{w}")],
    *[f"{w}-news" for w in ABOUT], *[f"news-{w}" for w in ABOUT], *[f"{w}-closed" for w in ABOUT],
]
USUAL = ["post", "content", "", "page", "entry", "hentry"]

# Other blocks: element, class or id, and what they hold.
OTHERS = [
    *[(tag, "", body) for tag, body in (
        ("nav", f"<ul>{LINKS}</ul>"), ("header", "<p>The Daily Page</p>"), ("header", "<h1>The Daily Page</h1><p>News since 1950</p>"), ("header", '<a href="/">The Daily Page</a><h2>Valley edition</h2>'), ("footer", "&copy; The Daily Page. All rights reserved."),
        ("aside", f"<h3>Latest</h3><ul>{LINKS}</ul>"), ("aside", WORDS), ("form", FIELDS), ("menu", LINKS), ("dialog", WORDS),
    )],
    *[("div", name, f"<ul>{LINKS}</ul>") for name in (
        "nav", "menu", "navigation", "navbar", "breadcrumb", "breadcrumbs", "pagination", "pager", "sidebar", "related",
        "recommended", "tags", "share", "social", "sharing", "toolbar", "links", "widget", "trending", "popular", "topbar",
    )],
    *[(tag, name, WORDS) for tag in ("div", "section") for name in (
        "ad", "ads", "advert", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner", "cookie", "cookies",
        "consent", "gdpr", "notice", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "signup", "login",
        "search", "comment", "comments", "reply", "replies", "respond", "disqus", "discussion", "header", "masthead", "footer",
        "copyright", "legal", "disclaimer", "sidebar", "widget", "hidden", "paywall", "feedback", "teaser", "aside", "form",
        "comment-content", "ad-content", "sidebar-content", "footer-content", "main-menu", "comment-body", "comment-text",
        "cookie-notice", "site-notice", "site-header", "site-footer", "reader-comments", "user-comments",
    )],
    *[("div", f"{w}-{part}", f"<h3>More here</h3>{WORDS}{WORDS}") for i, w in enumerate((
        "comment", "comments", "related", "sidebar", "newsletter", "ad", "footer", "cookie", "share", "author", "promo", "social",
    )) for part in ("list area box wrapper section block container posts widget signup links bar".split() * 2)[i : i + 5]],
    *[(tag, name, f"<h3>More here</h3>{WORDS}{WORDS}") for tag in ("div", "section") for name in (
        "ad", "ads", "advert", "sidebar", "comments", "related", "notice", "newsletter", "promo", "footer",
    )],
    *[(tag, name, f"<{h}>Readers say</{h}><ol><li>{WORDS}</li></ol><div>{WORDS}</div>") for h in ("h2", "h3", "h4") for tag, name in (
        ("div", "comments"), ("section", "comments"), ("section", "related"), ("ol", "comments"),
    )],
]

TEXTS = [
    "<p>The river rose overnight, and by morning the lower road was closed to all but the ferry.</p>",
    "<h2>A long wait</h2><p>No one could say when the bridge would open.</p><p>So they waited.</p>",
    "<ul><li>Bring warm clothes and a lamp.</li><li>Leave the keys at the gate.</li></ul><p>Yes.</p>",
    "<blockquote><p>It was the quietest winter that anyone in the valley remembered.</p></blockquote>",
    '<p>The report, <a href="/r">published in May</a>, lists forty villages and their wells.</p>',
    "<div><p>Every house had its own mark, cut into the beam above the door by the first owner.</p></div>",
    "<section><h3>Later years</h3><p>The mill was sold twice and burned once.</p></section>",
    "<table><tr><td>Year</td><td>Mills</td></tr><tr><td>1890</td><td>12</td></tr></table>",
    "<figure><figcaption>The old mill in 1912.</figcaption></figure><p>It still stands.</p>",
]


def _block(tag: str, name: str, body: str, main: int, by_id: bool) -> str:
    named = f' {"id" if by_id else "class"}="{name}"' if name else ""
    return f'<{tag}{named} data-main="{main}">{body}</{tag}>'


def pages() -> Iterator[str]:
    """Three pages for each kind of other block, with up to five such blocks in the text."""
    containers, states, texts = cycle(CONTAINERS), cycle(STATES), cycle(TEXTS)
    usual = [o for o in OTHERS if not o[1]]
    for i in range(3 * len(OTHERS)):
        tag, name, held = OTHERS[i % len(OTHERS)]
        block = _block(tag, name, held.replace(WORDS, LONG_WORDS) if i // len(OTHERS) % 2 else held, 0, i % 4 == 0)
        before, after = (_block(*usual[(i + k) % len(usual)], 0, False) for k in (0, 3))
        title = "<h1>News from the valley</h1>"
        parts = [f"<header>{title}</header>" if i % 4 == 0 else title, *islice(texts, 1 + i % 3)]
        for k in range(i % 6):
            parts.insert(1 + (i + k) % 3, _block(*OTHERS[(i + 17 * k) % len(OTHERS)], 0, False))
        text = "".join(parts)
        if i % 7 == 0:  # the text stands in the page's body itself
            yield f'<html data-main="0"><body data-main="1">{before}{text}{block}{after if i % 2 else ""}</body></html>'
            continue
        tag, name = next(containers)
        if i % 2:
            tag, name = ("div", "article", "section", "div")[i // 2 % 4], f"{USUAL[i % 6]} {next(states)} {next(states) if i % 3 else ''}"
            if i % 8 == 1:  # or by nothing at all
                tag, name = "div", ""
        text = _block(tag, name, text, 1, i % 5 == 0)
        body = "".join([before, block, text, after] if i % 2 else [before, text, block, after])
        if i % 3 == 0:
            body = f'<div class="page wrapper">{body}</div>'
        yield f'<html data-main="0"><body>{body}</body></html>'
