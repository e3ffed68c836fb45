"""Labelled web pages to train text extraction on.

The pages are made up by a rule: usual parts of a page in varying mark-up, order and length, each
with the label of its text. The words are drawn from syllables, so no language is learned.
"""

from __future__ import annotations

import random

MAIN, OTHER = 1, 0
SYLLABLES = "an be co de el fi go ha in jo ka le mo ne or pa qui ra so ta un ve wi".split()

#: Opening tags of the element that holds the article.
ARTICLES = [
    "<article>", '<article class="post">', "<main>", '<main id="content">', '<div class="content">', '<div id="article">',
    '<div class="post-body">', '<div class="entry-content">', '<section class="story">', '<td class="text">', "<div>", '<div role="main">',
]
#: Opening tags of parts that are not the article, by the kind of text in them.
LINKS = ["<nav>", '<div class="menu">', '<ul class="navigation">', '<div id="nav">', '<div class="breadcrumb">', '<aside class="related">', '<div class="tags">', '<div class="share social">', "<header>"]
SHORT = [
    "<footer>", '<div class="footer">', '<div id="copyright">', "<header>", '<div class="header">', '<div class="cookie-notice">',
    '<div class="banner notice">', '<div id="consent">', '<div class="ad">', '<div class="advert">', '<div class="sponsored promo">', '<div class="alert">',
]
LONG = ["<aside>", '<div class="sidebar">', '<aside class="widget">', '<section class="comments">', '<div id="comments">', '<div class="comment reply">', '<div class="ad">', '<div class="newsletter">', '<div class="popup modal">']
FORMS = ["<form>", '<form class="search">', '<div class="login">', '<form id="subscribe">']


def _text(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
    ends = ["." if rng.random() < 0.12 else "," if rng.random() < 0.08 else "" for _ in words]
    text = " ".join(w + e for w, e in zip(words, ends, strict=True))
    return text.capitalize() + rng.choice([".", ".", ".", ""])


def _close(tag: str) -> str:
    return f"</{tag[1:-1].split()[0]}>"


def _other(rng: random.Random) -> list[tuple[str, int]]:
    kind = rng.choice([LINKS, LINKS, SHORT, SHORT, LONG, FORMS])
    tag = rng.choice(kind)
    if kind is LINKS:
        items = "".join(f'<li><a href="/x">{_text(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 7)))
        body = f"<ul>{items}</ul>"
    elif kind is FORMS:
        body = f"<label>{_text(rng, 1, 3)}</label><input><p>{_text(rng, 2, 12)}</p><button>{_text(rng, 1, 2)}</button>"
    else:
        size = (2, 15) if kind is SHORT else (5, 60)
        wrap = rng.choice(["{}", "<p>{}</p>", "<h3>More</h3><p>{}</p>"])
        body = "".join(wrap.format(_text(rng, *size)) for _ in range(1 if kind is SHORT else rng.randint(1, 3)))
    return [(tag + body + _close(tag), OTHER)]


def _article(rng: random.Random) -> list[tuple[str, int]]:
    tag = rng.choice(ARTICLES)
    parts = [(tag, MAIN)]
    if rng.random() < 0.8:
        parts.append((f"<h1>{_text(rng, 1, 12)}</h1>", MAIN))
    for _ in range(rng.randint(1, 9)):
        form = rng.random()
        if form < 0.08:
            parts.append((f"<h2>{_text(rng, 1, 6)}</h2>", MAIN))
        elif form < 0.14:
            parts.append((f"<ul><li>{_text(rng, 2, 9)}</li><li>{_text(rng, 2, 9)}</li></ul>", MAIN))
        elif form < 0.18:
            parts.append((f"<blockquote>{_text(rng, 5, 30)}</blockquote>", MAIN))
        elif form < 0.28:
            parts += _other(rng)
        else:
            parts.append((f"<p>{_text(rng, 1, rng.choice([6, 80]))}</p>", MAIN))
    return [*parts, (_close(tag), MAIN)]


def labelled_pages(count: int = 800, seed: int = 1) -> list[list[tuple[str, int]]]:
    """Pages as parts of their HTML, each with its label."""
    rng = random.Random(seed)
    return [
        [p for _ in range(rng.randint(0, 4)) for p in _other(rng)]
        + _article(rng)
        + [p for _ in range(rng.randint(0, 4)) for p in _other(rng)]
        for _ in range(count)
    ]
