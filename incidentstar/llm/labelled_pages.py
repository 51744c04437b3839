"""Labelled web pages to train the extraction on: common layouts, filled with text made up for this purpose."""

from __future__ import annotations

import random
import re

SENTENCES = (
    "The river rose again during the night and reached the lower road before dawn.",
    "Engineers expect the repairs to take about three weeks, weather permitting.",
    "Nach der Sitzung blieben viele Fragen offen, vor allem die nach den Kosten.",
    "Les habitants du quartier attendent depuis longtemps une réponse de la mairie.",
    "El informe describe cómo cambió el comercio local durante los últimos años.",
    "Nobody in the room had seen the letter, yet everyone seemed to know what it said!",
)
SHORT = ("Home", "Contact", "Über uns", "Read more", "Suivant", "Inicio", "Sign in", "Share", "12 March", "Archive")

#: What holds an article, as opening and closing markup; ``%s`` is its blocks.
ARTICLES = (
    "<article>%s</article>", "<main>%s</main>", "<main><article>%s</article></main>", '<div class="content">%s</div>', '<div id="main-content"><div class="text">%s</div></div>',
    '<div class="post"><div class="entry-content">%s</div></div>', '<section class="story-body">%s</section>', '<div class="article-body">%s</div>', "<div><div>%s</div></div>", "<table><tr><td>%s</td></tr></table>", "%s",
)
#: What surrounds it; the second item says whether it holds whole sentences, the third whether it also occurs within articles.
SURROUNDINGS = (
    ("<nav><ul>%s</ul></nav>", False, False), ('<div class="menu"><ul>%s</ul></div>', False, False), ('<ul class="navigation nav breadcrumb navbar">%s</ul>', False, False), ("<header>%s</header>", False, False), ('<div class="header top banner masthead">%s</div>', True, False),
    ("<footer>%s</footer>", True, False), ('<div class="footer bottom copyright legal disclaimer">%s</div>', True, False), ("<aside>%s</aside>", True, True), ('<div class="sidebar widget">%s</div>', True, False), ('<div class="related links recommended">%s</div>', True, True),
    ('<div class="ad">%s</div>', True, True), ('<div class="ads advert advertisement sponsored promo">%s</div>', True, True), ('<div class="cookie consent popup notice alert message">%s</div>', True, True), ('<div class="newsletter subscribe signup">%s</div>', True, True),
    ("<form>%s</form>", True, True), ('<section id="comments">%s</section>', True, True), ('<div class="comment reply reader-comments">%s</div>', True, True), ('<ol class="comment-list responses discussion">%s</ol>', True, True), ('<div class="share social tags meta byline">%s</div>', False, True),
)


def labelled_pages(n: int = 400, seed: int = 3) -> list[str]:
    """Pages in which the blocks of the article carry the attribute ``data-main``."""
    pick = random.Random(seed)
    some = lambda: " ".join(pick.choice(SENTENCES).split()[pick.randint(0, 8) :])
    words = lambda: " ".join([some(), *pick.choices(SENTENCES, k=pick.choice((0, 0, 1, 2, 4, 6)))])

    def around(within: bool) -> str:
        markup, sentences, inside = pick.choice([s for s in SURROUNDINGS if s[2] or not within])
        blocks = []
        for _ in range(pick.randint(1, 5)):
            text = (words() if pick.random() < 0.3 else some()) if sentences and pick.random() < 0.85 else pick.choice(SHORT)
            text = f'<a href="/">{text}</a>' if pick.random() < 0.5 else text
            tag = "li" if "<ul" in markup or "<ol" in markup else pick.choice(("p", "p", "p", "div", "h3", "h1", ""))
            blocks.append(f"<{tag}>{text}</{tag}>" if tag else text)
        few = lambda m: f'class="{" ".join(pick.sample(m[1].split(), pick.randint(1, min(2, len(m[1].split())))))}"'
        return re.sub('class="([^"]*)"', few, markup) % "".join(blocks)  # each name has to speak for itself

    pages = []
    for _ in range(n):
        blocks = [f"<h1 data-main>{some()}</h1>"] if pick.random() < 0.8 else []
        if blocks and pick.random() < 0.2:
            blocks = [f"<header>{blocks[0]}</header>"]
        for _ in range(pick.randint(1, 8)):
            tag = pick.choice(("p",) * 8 + ("h2", "blockquote", "li", "pre"))
            text = pick.choice(SHORT) if tag == "h2" or pick.random() < 0.15 else words()
            blocks.append(f"<ul><li data-main>{text}</li></ul>" if tag == "li" else f"<{tag} data-main>{text}</{tag}>")
            if pick.random() < 0.12:
                blocks.append(around(within=True))
        if pick.random() < 0.3:
            blocks.append(around(within=True))
        before, after = ("".join(around(False) for _ in range(pick.randint(0, 3))) for _ in range(2))
        pages.append(f"<html><head><title>{pick.choice(SHORT)}</title></head><body>{before}{pick.choice(ARTICLES) % ''.join(blocks)}{after}</body></html>")
    return pages
