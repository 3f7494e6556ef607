"""Labelled pages to train main-text extraction on.

Pages are put together from page parts as sites commonly write them, each part with its label.
Their words are filler: the field learns from tags, names and the shape of text, not from topics.
"""

from __future__ import annotations

import random

from geotrend.llm.html_blocks import blocks

PAGES = 400
#: Elements that hold the article, as opening and closing tags.
ARTICLES = (("<article>", "</article>"), ("<main><article>", "</article></main>"), ("<main>", "</main>"),
            ('<div class="content">', "</div>"), ('<div id="main-content">', "</div>"), ('<div class="post-body">', "</div>"),
            ('<div class="article">', "</div>"), ('<section class="entry-content">', "</section>"), ('<div role="main">', "</div>"),
            ('<div class="story text">', "</div>"), ("<div>", "</div>"))
#: Everything around or inside an article that is not part of it.
MENUS = ("<nav>{list}</nav>", '<div class="menu">{list}</div>', '<ul class="navigation">{items}</ul>', '<div id="navbar">{list}</div>',
         '<div class="breadcrumbs">{links}</div>', '<div class="pagination pager">{links}</div>')
HEADERS = ("<header><h1>{short}</h1></header>", "<header><h1>{short}</h1>{list}</header>", '<div class="header">{short}</div>',
           '<div id="masthead" role="banner"><p>{short}</p></div>')
FOOTERS = ("<footer>&copy; {short} &middot; {long}</footer>", '<div class="footer"><p>{long}</p></div>', '<footer><p>{short}</p>{list}</footer>',
           '<div id="copyright">{long}</div>')
SIDES = ('<aside><h3>{short}</h3><p>{long}</p></aside>', '<div class="sidebar">{list}<p>{long}</p></div>', '<div class="ad">{long}</div>',
         '<div class="ads advert"><p>{long}</p></div>', '<div class="advertisement">{short}</div>', '<div class="sponsored promo">{long}</div>',
         '<div class="related">{list}</div>', '<div class="widget"><h4>{short}</h4><p>{long}</p></div>', '<div id="banner">{long}</div>')
NOTICES = ('<div class="cookie notice"><p>{long}</p></div>', '<div id="cookie-banner" class="consent">{long}</div>',
           '<div class="notice">{long}</div>', '<div role="alert" class="alert">{long}</div>', '<div class="popup modal"><p>{long}</p></div>',
           '<div class="newsletter subscribe"><p>{long}</p></div>', '<div class="disclaimer legal">{long}</div>')
FORMS = ("<form><label>{short}</label><input><button>{word}</button></form>", '<form class="search"><p>{long}</p><button>{word}</button></form>',
         '<div class="login">{short}</div>', '<div class="share social">{links}</div>')
COMMENTS = ('<section class="comments"><h2>{short}</h2><div class="comment"><p>{long}</p></div><div class="comment"><p>{long}</p></div></section>',
            '<div id="comments"><p>{long}</p><p>{long}</p></div>', '<ol class="comment-list"><li class="comment"><p>{long}</p></li></ol>',
            '<div class="discussion replies"><article class="comment"><p>{long}</p></article></div>', '<div class="reviews"><p>{long}</p></div>')
TEXTS = ("<p>{long}</p>", "<p>{long}</p>", "<p>{long}</p>", "<p><b>{long}<br>", "<h2>{short}</h2>", "<ul><li>{long}</li><li>{long}</li></ul>",
         "<blockquote>{long}</blockquote>", "<p>{word}</p>", "<p>{long} <a href='/x'>{short}</a> {long}</p>", "<pre>{long}</pre>",
         "<table><tr><td>{short}</td><td>{word}</td></tr></table>", "<figure><figcaption>{short}</figcaption></figure>", "<p>{short}</p>",
         "<div>{long}</div>", "{long}")


def labelled_pages(seed: int = 0, pages: int = PAGES) -> list[tuple[str, list[int]]]:
    """Pages with the label of each of their text blocks: 1 article, 0 other."""
    chance = random.Random(seed)
    word = lambda: "".join(chance.choice("abcdeilmnorstu") for _ in range(chance.randint(2, 9)))
    some = lambda low, high: " ".join(word() for _ in range(chance.randint(low, high)))

    def filled(part: str) -> str:
        items = "".join(f'<li><a href="/{word()}">{some(1, 2)}</a></li>' for _ in range(chance.randint(2, 5)))
        for name, text in (("list", lambda: f"<ul>{items}</ul>"), ("items", lambda: items), ("word", word),
                           ("links", lambda: " ".join(f"<a href='/'>{word()}</a>" for _ in range(4))),
                           ("short", lambda: some(2, 8).title()), ("long", lambda: some(6, 90).capitalize() + chance.choice("...!?")[:1])):
            while "{" + name + "}" in part:
                part = part.replace("{" + name + "}", text(), 1)
        return part

    mark = "\N{LEFTWARDS ARROW}"  # put before article text to find its blocks, then taken out
    made = []
    for _ in range(pages):
        around = [chance.choice(kind) for kind in (HEADERS, MENUS, SIDES, NOTICES) if chance.random() < 0.6]
        after = [chance.choice(kind) for kind in (SIDES, COMMENTS, FORMS, NOTICES, FOOTERS) if chance.random() < 0.6]
        start, end = chance.choice(ARTICLES)
        body = ["<h1>{short}</h1>"] * (chance.random() < 0.8) + chance.choices(TEXTS, k=chance.randint(1, 9))
        inside = [marked(filled(part), mark) for part in body]
        for kind in (SIDES, FORMS, COMMENTS, NOTICES):
            if chance.random() < 0.15:
                inside.insert(chance.randint(1, len(inside)), filled(chance.choice(kind)))
        page = "".join(["<body>", *map(filled, around), start, *inside, end, *map(filled, after), "</body>"])
        labels = [int(mark in text) for text, _ in blocks(page)]
        made.append((page.replace(mark, ""), labels))
    return made


def marked(part: str, mark: str) -> str:
    """``part`` with ``mark`` in front of each of its words."""
    pieces = part.split("<")
    out = [mark + pieces[0] if pieces[0] else ""]
    for piece in pieces[1:]:
        tag, _, text = piece.partition(">")
        out.append(f"<{tag}>" + (mark + text if text.strip() else text))
    return "".join(out)
