"""Generate test web pages in various layouts, each with its expected article text. All content is synthetic."""

import random

from tests.llm.corpora import generate_text

COOKIE_NOTICE = "We keep small files on your device. By reading on you agree to that."
ADVERTS = [
    f"Buy the fine product number {number} today and save a great deal of money."
    for number in range(3)
]

LAYOUTS = {
    "semantic": """<header><h1><a href="/">The Site</a></h1><nav>{menu}</nav></header>
        <div class="cookie-bar">{notice}</div>
        <main><article><header><h1>{title}</h1></header>{top}<div class="ad-slot">{advert}</div>{bottom}
        <footer>Filed under {aside}</footer></article>
        <section id="comments"><h2>Comments</h2>{comments}</section></main>
        <aside><p>{aside}</p></aside><form><label>Your address</label><input><button>Send</button></form>
        <footer>{notice}</footer>""",
    "named divs": """<div id="page" class="has-sidebar">
        <div id="header">The Site<div class="mainMenu">{menu}</div></div>
        <div id="content"><h1>{title}</h1><div class="post post-{number}">{top}{bottom}</div>
        <div class="share">Share {aside}</div><div class="comment-list">{comments}</div></div>
        <div id="sidebar"><p>{aside}</p>{menu}</div><div id="footer">{notice}</div></div>""",
    "opaque divs": """<div class="a">{menu}</div><div class="b">{notice}</div>
        <div class="w"><div class="c"><h1>{title}</h1>
        <div class="d">{top}<div class="z">{advert}</div>{bottom}<p>Tell your friends about us.</p></div></div>
        <div class="e"><h3>Readers say</h3>{comments}</div><div class="f"><p>{aside}</p></div></div>
        <div class="g">Page {number} of The Site</div>""",
    "bare divs": """<div>{menu}</div><div>{aside}</div><div><h2>{title}</h2>{top}{bottom}</div><div>{comments}</div>
        <div>{notice}</div>""",
    "records inside": """<div class="a">{menu}</div><div class="c"><h1>{title}</h1>{top}{bottom}
        <div class="e">{comments}</div><div class="r">{menu}</div></div><div class="f">{aside}</div>""",
    "table": """<table><tr><td colspan=3>The Site<tr><td>{menu}<td><h1>{title}</h1>{top}{bottom}<td>{aside}<br>{advert}
        <tr><td colspan=3>{notice}</table>""",
    "flat": "{menu}<p>{advert}</p><h1>{title}</h1>{top}{bottom}<hr><p>{notice}</p>",
    "sections": """<nav>{menu}</nav><div class="k"><h1>{title}</h1>
        <section>{top}</section><section>{bottom}</section></div><div class="m">{aside}</div>""",
    "page form": """<form id="all"><div class="nav">{menu}</div><div class="x"><h1>{title}</h1>{top}{bottom}</div>
        <div class="y">{notice}</div></form>""",
    "box in article": """<div class="a">{menu}</div><article><h1>{title}</h1>{top}<div class="q">{aside}</div>{bottom}
        {comments}</article><div class="g">{notice}</div>""",
    "numbered divs": """<div class="c1">{menu}</div><div class="c3"><div class="c4"><h1>{title}</h1></div>
        <div class="c5">{top}{bottom}</div><div class="c6">{comments}</div></div><div class="c7">{aside}</div>""",
    "two parts": """<div class="a"><h1>The Site</h1>{menu}</div><div class="t"><h2>{title}</h2>{top}</div>
        <div class="z">{advert}</div><div class="t">{bottom}</div><div class="f">{aside}</div>""",
    "sidebar first": """<div class="a">{menu}</div><div class="f"><p>{aside}</p><p>{advert}</p></div>
        <div class="c">{top}{bottom}</div><div class="g">{notice}</div>""",
    "no headline": """<div class="a">{menu}</div><div class="b">{advert}</div><div class="d">{top}{bottom}</div>
        <div class="e">{comments}</div><div class="f">{aside}</div>""",
    "columns wrapper": """<div class="menu">{menu}</div><div class="content-sidebar-wrap">
        <div class="content">{top}{bottom}</div><div class="sidebar">{aside}</div></div>
        <div class="comments">{comments}</div>""",
    "form before comments": """<form><div class="menu">{menu}</div>
        <div class="content"><h1>{title}</h1>{top}{bottom}</div></form><div class="comments">{comments}</div>""",
    "state in name": """<div class="menu">{menu}</div>
        <article class="post comments-open"><h1>{title}</h1>{top}{bottom}</article>
        <div class="comments">{comments}</div>""",
    "joined names": """<div id="topnav">{menu}</div><div class="cookiebar">{notice}</div>
        <div id="maincontent"><h1>{title}</h1>{top}<div class="adbox">{aside}</div>{bottom}
        <div class="commentlist">{comments}</div></div><div id="sitefooter">{notice}</div>""",
    "labelled boxes": """<nav>{menu}</nav><main><h1>{title}</h1>{top}<div aria-label="Advertisement">{aside}</div>
        {bottom}<div aria-hidden="true">{aside}</div><section><h2>3 Comments</h2>{comments}</section></main>""",
    "unlike parts": """<div class="k1">{menu}</div><div class="zz"><h1>{title}</h1><div class="pa">{top}</div>
        <div class="qq">{advert}</div><div class="pb">{bottom}</div></div><div class="yy">{comments}</div>""",
}


def make_page(layout: str, page_no: int) -> tuple[str, str]:
    """Return the HTML of a generated page and its expected article text."""
    rng = random.Random(f"{layout}{page_no}")

    def random_text(min_words: int, max_words: int) -> str:
        return " ".join(generate_text(rng, rng.randint(min_words, max_words)).split())

    def random_block() -> tuple[str, str]:
        first_text = random_text(2, 40)
        second_text = random_text(2, 6)
        block_templates = ["<p>{} {}</p>"] * 5 + [
            '<p>{} <a href="/x">{}</a></p>',
            "<p>\n  <em>{}</em>\t{}",
            "<blockquote><p>{}</p></blockquote><h2>{}</h2>",
            "<ul><li>{}<li>{}</ul>",
            "<table><tr><td>{}</td></tr><tr><td>{}</td></tr></table>",
            "<pre>{}\n{}</pre>",
        ]
        return (
            rng.choice(block_templates).format(first_text, second_text),
            f"{first_text} {second_text}",
        )

    title = random_text(3, 8)
    blocks = [random_block() for _ in range(rng.choice([1, 2, 5, 9, 14]))]
    midpoint = len(blocks) // 2
    template = LAYOUTS[layout]
    body = template.format(
        title=title,
        top="".join(markup for markup, _ in blocks[:midpoint]),
        bottom="".join(markup for markup, _ in blocks[midpoint:]),
        menu="<ul>{}</ul>".format(
            "".join(
                f'<li><a href="/{i}">{random_text(1, 2)}</a></li>'
                for i in range(rng.randint(3, 7))
            )
        ),
        comments="".join(
            f'<div class="i"><div class="u">{random_text(1, 2)}</div><p>{random_text(10, 60)}</p></div>'
            for _ in range(rng.randint(0, 6))
        ),
        aside=random_text(10, 30),
        advert=rng.choice(ADVERTS),
        notice=COOKIE_NOTICE,
        number=page_no,
    )
    head = f'<title>{title} | The Site</title><style>p{{margin:0}}</style><script>var end="</p>";</script>'
    article = [title] * ("{title}" in template) + [text for _, text in blocks]
    return (
        f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>",
        " ".join(article),
    )
