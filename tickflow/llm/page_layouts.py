"""Made-up web pages with known main text, to train the block labeller on many layouts."""

from __future__ import annotations

import random

_OUTSIDE = {
    "header": ("<header{}>", "</header>", ["", ' class="site-header"', ' id="masthead"', ' role="banner"']),
    "menu": ("<nav{}>", "</nav>", ["", ' class="menu"', ' id="navigation"', ' role="navigation"']),
    "menu box": ("<div{}>", "</div>", [' class="menu"', ' class="nav"', ' id="navbar"', ' class="breadcrumb"', ' class="pagination"']),
    "notice": ("<div{}>", "</div>", [' class="cookie-notice"', ' id="cookie-banner"', ' class="notice"', ' class="consent"', ' class="alert"']),
    "advert": ("<div{}>", "</div>", [' class="ad"', ' class="ads"', ' class="advert"', ' class="sponsored"', ' class="promo"', ' id="banner"']),
    "sidebar": ("<aside{}>", "</aside>", ["", ' class="sidebar"', ' class="related"', ' role="complementary"']),
    "side box": ("<div{}>", "</div>", [' class="sidebar"', ' id="sidebar"', ' class="related"', ' class="share"', ' class="widget"', ' class="social"']),
    "form": ("<form{}>", "</form>", ["", ' class="newsletter"', ' class="search"', ' id="login"', ' class="subscribe"']),
    "comments": ("<section{}>", "</section>", [' class="comments"', ' id="comments"', ' class="discussion"', ' class="comment-list"']),
    "comment box": ("<div{}>", "</div>", [' class="comments"', ' id="comments"', ' class="comment"', ' id="disqus"', ' class="replies"']),
    "footer": ("<footer{}>", "</footer>", ["", ' class="site-footer"', ' id="footer"', ' role="contentinfo"']),
    "footer box": ("<div{}>", "</div>", [' class="footer"', ' id="footer"', ' class="copyright"']),
}
_BEFORE = ["header", "menu", "menu box", "notice", "advert", "sidebar", "side box", "form"]
_WITHIN = ["advert", "side box", "sidebar", "form"]
_AFTER = ["comments", "comment box", "advert", "sidebar", "side box", "form", "footer", "footer box", "notice", "menu"]
_AROUND = [("<article>", "</article>")] * 4 + [
    ("<main>", "</main>"), ("<main><article>", "</article></main>"), ('<div class="content">', "</div>"),
    ('<div id="content">', "</div>"), ('<div class="post">', "</div>"), ('<div class="entry-content">', "</div>"),
    ('<div class="article-body">', "</div>"), ('<div class="story">', "</div>"), ('<section class="article">', "</section>"),
    ('<div itemprop="articleBody">', "</div>"), ('<div id="main">', "</div>"), ("<div>", "</div>")]


def made_up_page(rng: random.Random, words: list[str]) -> tuple[str, list[bool]]:
    """A page built from the given words, and for each of its text blocks whether it is main text."""
    parts: list[str] = []
    labels: list[bool] = []

    def text(least, most):
        return " ".join(rng.choices(words, k=rng.randint(least, most)))

    def block(element, least, most, main):
        labels.append(main)
        inner = text(least, most)
        parts.append(f"<{element}>{inner}</{element}>" if element else inner)

    def outside(kind):
        start, end, attributes = _OUTSIDE[kind]
        parts.append(start.format(rng.choice(attributes)))
        style = rng.randrange(4)
        if "menu" in kind or style == 0:
            parts.append("<ul>")
            for _ in range(rng.randint(1, 8)):
                labels.append(False)
                parts.append(f'<li><a href="/x">{text(1, 3)}</a></li>')
            parts.append("</ul>")
        elif style == 1:
            block("", 1, 40, False)
        else:
            for _ in range(rng.randint(1, 6)):
                block(rng.choice(["p", "p", "div", "h3", "li"]), 1, 60, False)
        parts.append(end)

    parts.append("<html><head><title>")
    block("", 1, 10, False)
    parts.append("</title></head><body>")
    wrapped = rng.random() < 0.3
    parts.append('<div class="wrapper">' * wrapped)
    for kind in rng.sample(_BEFORE, rng.randint(0, 4)):
        outside(kind)
    start, end = rng.choice(_AROUND)
    parts.append(start)
    if rng.random() < 0.8:
        own_header = rng.random() < 0.2
        parts.append("<header>" * own_header)
        block("h1", 1, 12, True)
        parts.append("</header>" * own_header)
    for _ in range(rng.choice([1, 2, 3, 5, 8, 15, 30])):
        block(rng.choice(["p"] * 8 + ["h2", "h3", "li", "blockquote", "pre", "div", "section"]), 1, rng.choice([5, 40, 150]), True)
        if rng.random() < 0.05:
            outside(rng.choice(_WITHIN))
    parts.append(end)
    for kind in rng.sample(_AFTER, rng.randint(0, 4)):
        outside(kind)
    parts.append("</div>" * wrapped + "</body></html>")
    return "".join(parts), labels
