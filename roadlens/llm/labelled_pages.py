"""Labelled pages that the extraction model learns from.

A few are written by hand, many are composed from common parts of pages in varying layouts,
filled with made-up sentences. ``data-main`` marks an element whose content is the main
text; ``data-off`` marks what is not, inside one that is.
"""

from __future__ import annotations

import random

#: Names that sites give to the element around the main text.
MAIN_NAMES = """article article-body article-content blog-post body-text content content-body entry entry-content main main-content
    news-text page-content post post-body post-content primary single-post story story-text text wiki-text""".split()
#: Names of parts that are made of links.
LINK_NAMES = """archive author-links breadcrumb breadcrumbs categories footer-links language-switch links main-menu menu more-stories
    nav navbar navigation next-post pager pagination popular read-next recommended related related-posts see-also share sharing
    site-nav sitemap social social-links sub-menu tag-cloud tags toc-links toolbar topbar trending""".split()
#: Names of parts with short texts of the site or its advertisers.
BLURB_NAMES = """ad ad-box ad-slot ads adsense advert advertisement alert-bar announcement banner consent cookie-banner cookie-notice cookies
    copyright disclaimer donate footer gdpr header imprint legal message-bar modal newsletter newsletter-box notice offer overlay paywall
    popup privacy-notice promo promo-box promotion register sale sidebar site-footer site-header sponsor sponsored
    subscribe subscription teaser terms widget""".split()
#: Names of parts that readers write.
COMMENT_NAMES = """comment comment-list comments comments-area discussion disqus disqus-thread feedback guestbook reader-comments
    reader-letters replies respond responses reviews user-comments""".split()
WORDS = """a about after all and at back been before bread but by came city cold day door early evening every field first for found from
    garden had harbour he her hill his house in into it kept later left light little long made market men morning near never new night
    no of old on one open out over people rain river road room saw sea she small snow some stone street summer table that the their
    then they through time to town tree two under up voice wall was water went were when wind window winter with without wood year""".split()


def _sentences(rng: random.Random, low: int, high: int) -> str:
    """``low`` to ``high`` sentences of made-up text."""
    return " ".join(" ".join(rng.choices(WORDS, k=rng.randint(4, 16))).capitalize() + "." for _ in range(rng.randint(low, high)))


def _links(rng: random.Random) -> str:
    texts = [" ".join(rng.choices(WORDS, k=rng.choice((1, 1, 2, 6)))).capitalize() for _ in range(rng.randint(2, 8))]
    style = rng.choice(("<li><a>{}</a></li>", "<a>{}</a> ", "<p><a>{}</a></p>", "<a>{}</a><br>", "<div><a>{}</a></div>"))
    links = "".join(style.format(t) for t in texts)
    return f"<ul>{links}</ul>" if "<li>" in style else links


def _aside(rng: random.Random) -> str:
    """A part of a page that isn't main text."""
    kind = rng.choice(("links", "links", "blurb", "blurb", "comments", "form"))
    named = lambda names: f' {rng.choice(("class", "class", "id"))}="{rng.choice(names)}"'
    level = rng.choice((2, 3, 3, 4))
    title = f"<h{level}>{' '.join(rng.choices(WORDS, k=2)).capitalize()}</h{level}>" if rng.random() < 0.4 else ""
    if kind == "links":
        tag, name = rng.choice((("nav", ""), ("menu", ""), ("div", ""), ("div", named(LINK_NAMES)), ("ul", named(LINK_NAMES)), ("section", named(LINK_NAMES))))
        return f"<{tag}{name} data-off>{title}{_links(rng)}</{tag}>"
    if kind == "blurb":
        tag, name = rng.choice((("footer", ""), ("aside", ""), ("div", named(BLURB_NAMES)), ("section", named(BLURB_NAMES)), ("p", named(BLURB_NAMES))))
        text = _sentences(rng, 1, 3)
        inner = rng.choice(("{}", "<p>{}</p>", "<p>{}</p>", "<figure><img><figcaption>{}</figcaption></figure>")).format(text)
        return f"<{tag}{name} data-off>{text if tag == 'p' else title + inner}</{tag}>"
    if kind == "comments":
        one = rng.choice(("<p>{}</p>", "<li>{}</li>", "<article><p>{}</p></article>", "<blockquote>{}</blockquote>", '<div class="comment-body">{}</div>', "<div><b>Reader</b><p>{}</p></div>"))
        return f"<div{named(COMMENT_NAMES)} data-off>{title}{''.join(one.format(_sentences(rng, 1, 4)) for _ in range(rng.randint(1, 5)))}</div>"
    return f"<form{named(BLURB_NAMES)} data-off><label>{_sentences(rng, 1, 1)}</label><input><button>Send</button></form>"


def _main(rng: random.Random, tag: str) -> str:
    parts = [f"<h1>{_sentences(rng, 1, 1)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(2, 9)):
        text = _sentences(rng, 1, 5)
        parts.append(rng.choice((
            f"<p>{text}</p>", f"<p>{text}</p>", f"<p>{text} <a>{_sentences(rng, 1, 1)}</a> <b>{_sentences(rng, 1, 1)}</b></p>", f"<div>{text}</div>",
            f"{text}<br>", f"<h2>{_sentences(rng, 1, 1)}</h2>", f"<ul><li>{text}</li><li>{_sentences(rng, 1, 1)}</li></ul>",
            f"<blockquote>{text}</blockquote>", f"<table><tr><th>{_sentences(rng, 1, 1)}</th></tr><tr><td>{text}</td></tr></table>",
            f"<figure><img><figcaption>{_sentences(rng, 1, 1)}</figcaption></figure>", f"<pre>{text}</pre>")))
        if rng.random() < 0.15:
            parts.append(_aside(rng))
    if rng.random() < 0.25:  # verses, talk, lists of names
        parts += [f"<p>{' '.join(rng.choices(WORDS, k=rng.randint(1, 5))).capitalize()}.</p>" for _ in range(rng.randint(5, 60))]
    if rng.random() < 0.25:  # no element holds the main text alone
        marked = (p if "data-off" in p.split(">")[0] else (p if p[0] == "<" else f"<div>{p}</div>").replace(">", " data-main>", 1) for p in parts)
        return f"<{tag}>{''.join(marked)}{_aside(rng)}</{tag}>"
    name = f' class="{rng.choice(MAIN_NAMES)}"' if rng.random() < 0.6 else ""
    return f"<{tag}{name} data-main>{''.join(parts)}</{tag}>"


def composed_pages(count: int = 600, seed: int = 9) -> list[str]:
    """Labelled pages with random parts; the same arguments give the same pages."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        above, below = ("".join(_aside(rng) for _ in range(rng.randint(0, 4))) for _ in range(2))
        layout = rng.random()
        if layout < 0.2:  # columns made by a table
            row = f"<td>{above}</td>{_main(rng, 'td')}<td>{below}</td>"
            body = f"<table><tr><td data-off>{_links(rng)}</td>{row}</tr></table>"
        else:
            body = above + _main(rng, rng.choice(("article", "main", "div", "div", "section"))) + below
            body = f'<div class="{rng.choice(("wrapper", "page", "container", "col"))}">{body}</div>' if layout < 0.6 else body
        pages.append(f"<html><head><title>{_sentences(rng, 1, 1)}</title></head><body>{body}</body></html>")
    return pages


PAGES = (
    """<html><head><title>Report</title><style>a{}</style><script>x()</script></head><body>
    <nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav><div class="ad">Buy our shoes today.</div>
    <article data-main><h1>Report on rivers</h1><p>The river rose by two metres in the night and fell again by noon.</p>
    <p><b>Officials said</b> that no house was lost, and that the bridge would open within the week.</p><p>Rain ended.</p></article>
    <footer>&copy; The Daily. All rights reserved.</footer></body></html>""",
    """<html><body><header><a>Logo</a><form><input><button>Search</button></form></header><main data-main>
    <h1>Baking bread</h1><p>Mix flour and water, and let the dough rest for an hour before you add the salt.</p>
    <h2>Steps</h2><ul><li>Fold the dough four times.</li><li>Bake it until the crust is dark.</li></ul>
    <div class="advert" data-off><p>Ovens at half price, only this week.</p></div><p>Let it cool.</p></main>
    <aside><h3>Related</h3><ul><li><a>Rolls</a></li><li><a>Cakes</a></li></ul></aside>
    <footer><p>Contact and imprint</p></footer></body></html>""",
    """<html><body><div class="cookie-notice"><p>We use cookies to make this site better.</p><button>Accept</button></div>
    <div id="header"><h2>My site</h2><div class="menu"><a>Start</a><a>About</a></div></div>
    <div class="content" data-main><h1>A walk in the hills</h1><p>We left at dawn, with bread and cheese in the bag and fog in the valley.</p>
    <blockquote>Go early, the old man said, and take a stick.</blockquote><p>By noon we had seen no one.</p></div>
    <div class="sidebar"><p>Popular posts of this month</p><a>Lakes</a></div>
    <div id="comments"><h3>Comments</h3><div class="comment"><p>Great walk, thank you for writing about it!</p></div>
    <form><textarea></textarea></form></div><div id="footer"><p>Powered by goodwill</p></div></body></html>""",
    """<html><body><header><h1>City news</h1><nav><a>Politics</a><a>Sports</a></nav></header>
    <section class="post" data-main><h2>Tram line opens</h2><p>The new line runs from the harbour to the hospital every ten minutes.</p>
    <table><tr><th>Stop</th><th>Time</th></tr><tr><td>Harbour</td><td>7:00</td></tr></table>
    <aside data-off><p>Sign up for our newsletter and get news by mail.</p></aside><p>Tickets cost the same as before.</p></section>
    <section class="comments"><article class="comment"><p>At last, I have waited for this line for years.</p></article>
    <article class="comment"><p>It is late again.</p></article></section><footer><a>Imprint</a></footer></body></html>""",
    """<html><body><div class="banner"><p>Sale ends on Sunday, order now.</p></div><div role="navigation"><a>Shop</a><a>Help</a></div>
    <div role="main" data-main><div class="entry"><h1>How glass is made</h1><p>Sand, soda and lime melt in a furnace, and the melt floats on tin.</p>
    <figure><img><figcaption>A furnace at night</figcaption></figure><pre>1500 degrees</pre></div>
    <div class="share" data-off><a>Share</a><a>Print</a></div></div>
    <div role="complementary"><p>Sponsored: windows for every home.</p></div><div class="notice"><p>This site will be down tonight.</p></div>
    <div role="contentinfo"><p>Terms and privacy</p></div></body></html>""",
    """<html><body><div class="topbar"><a>Login</a></div><div class="breadcrumb"><a>Home</a><a>Text</a></div>
    <div class="article-body" data-main><p>In the year of the flood the monks moved their books to the tower, where they stayed.</p>
    <p>Only <a>three of them</a> are known today, and <i>one</i> has no cover.</p><dl><dt>Tower</dt><dd>Built before the church.</dd></dl></div>
    <div class="related"><h4>Read next</h4><a>The church</a></div><div class="popup"><p>Subscribe now for full access.</p></div>
    <form class="signup"><label>Your mail</label><input></form><div class="copyright">2020 the authors</div></body></html>""",
    """<html><body><noscript>Please enable scripts.</noscript><menu><li><a>One</a></li></menu>
    <div class="story" data-main><h1>Short notes</h1><p>Snow.</p><p>It fell for three days, and then the sun came out over white fields.</p>
    <p>Then wind.</p><ol><li>Close the door.</li></ol></div>
    <div class="ads"><span>Advertisement</span><p>The best boots for snow.</p></div><div class="reader-comments"><ul><li><p>Nice notes.</p></li></ul></div>
    <address>Editor, Main Street</address><footer class="site-footer"><small>All rights reserved</small></footer></body></html>""",
)
