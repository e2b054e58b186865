"""Labelled web pages for training the page-text model.

The pages are invented. Each combines a layout with surroundings in which it may
appear; elements with the attribute `data-main` hold the main text.
"""

from __future__ import annotations

import random

WORDS = ("river", "the", "of", "stone", "market", "and", "a", "morning", "in", "train", "to", "garden", "was", "quiet", "by", "road", "old", "with", "light", "harbour")

#: Around the main text. {s} is a sentence, {w} a word, {n} several linked words.
BEFORE = (
    "<nav><ul>{n}</ul></nav>",
    "<header><div class='logo'>{w}</div><nav>{n}</nav></header>",
    "<div id='menu'><ul>{n}</ul></div>",
    "<div class='cookie notice'><p>{s}</p><button>{w}</button></div>",
    "<div class='ad'>{s}</div>",
    "<div class='breadcrumb'>{n}</div>",
    "<aside class='sidebar'><h3>{w}</h3><p>{s}</p><ul>{n}</ul></aside>",
    "<form class='search'><label>{w}</label><input name='q'></form>",
    "<div class='banner promo'><p>{s} {s}</p></div>",
)
AFTER = (
    "<footer>&copy; {w} {s}</footer>",
    "<footer><p>{s}</p><ul>{n}</ul></footer>",
    "<section class='comments' id='comments'><h3>{w}</h3><div class='comment'><p>{s}</p></div><div class='comment'><p>{s} {s}</p></div></section>",
    "<div class='related'><h4>{w}</h4><ul>{n}</ul></div>",
    "<div class='share social'>{n}</div>",
    "<form class='newsletter'><p>{s}</p><input><button>{w}</button></form>",
    "<div class='advert sponsored'><p>{s}</p></div>",
    "<div class='sidebar widget'><p>{s}</p>{n}</div>",
)
#: {m} stands for the main blocks, {x} for something else between them.
LAYOUTS = (
    "<article data-main>{m}</article>",
    "<article data-main>{m}{m}</article>",
    "<main><article><div data-main>{m}</div>{x}<div data-main>{m}</div></article></main>",
    "<main data-main>{m}</main>",
    "<div class='content' data-main>{m}</div>",
    "<div id='content'><div class='post entry' data-main>{m}</div>{x}</div>",
    "<div class='article body text' data-main>{m}{m}</div>",
    "<article><header data-main><h1>{w} {w}</h1></header><div data-main>{m}</div>{x}</article>",
    "<div data-main>{m}</div>",
)
MAIN = (
    "<h1>{w} {w} {w}</h1><p>{s} {s} {s}</p><p>{s}</p><p>{w}.</p><p>{s} {s} {s} {s}</p>",
    "<h2>{w}</h2><p>{s} <a href='#'>{w}</a> {s}</p><ul><li>{s}</li><li>{w}</li></ul><p>{s} {s}</p>",
    "<p><b>{s}<br><p>{s} {s} {s}</p><blockquote>{s}</blockquote><p>{w} {w}</p>",
    "<h1>{s}</h1><p>{s}</p><table><tr><td>{w}</td><td>{w}</td></tr></table><pre>{s}</pre><p>{s} {s} {s} {s} {s}</p>",
)


def labelled_pages(count: int = 150, seed: int = 7) -> list[str]:
    """`count` pages; the same seed gives the same pages."""
    draw = random.Random(seed)

    def fill(pattern: str) -> str:
        while "{" in pattern:
            at = pattern.index("{")
            kind = pattern[at + 1]
            if kind == "w":
                new = draw.choice(WORDS)
            elif kind == "s":
                new = " ".join(draw.choices(WORDS, k=draw.choice((2, 6, 12, 25)))).capitalize() + draw.choice((".", ".", ".", "", "!"))
            elif kind == "n":
                new = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in draw.choices(WORDS, k=draw.randint(2, 7)))
            else:
                new = draw.choice(MAIN if kind == "m" else BEFORE[3:] + AFTER[2:])
            pattern = pattern[:at] + new + pattern[at + 3 :]
        return pattern

    pages = []
    for i in range(count):
        before, after = draw.sample(BEFORE, draw.randint(1, 4)), draw.sample(AFTER, draw.randint(1, 4))
        body = fill("".join(before) + LAYOUTS[i % len(LAYOUTS)] + "".join(after))
        pages.append(f"<!DOCTYPE html><html><head><title>{draw.choice(WORDS)}</title></head><body>{body}</body></html>")
    return pages
