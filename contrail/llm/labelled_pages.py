"""Small labelled pages that the main-text extractor is trained on.

The pages are made up. A ``*`` before a block's text marks it as part of the article.
"""

_LONG = "A plain sentence tells what happened, where it was seen and why people there still talk about it today. It goes on."
_MID = "They came back in the evening, tired but glad."
_SHORT = "Read more"

_NAV = f"<nav><ul><li><a>{_SHORT}</a></li><li><a>Contact</a></li><li><a>About us</a></li></ul></nav>"
_MENU = "<div class='menu navigation'><a>Start</a> <a>Products</a> <a>Help</a></div>"
_FOOT = f"<footer>&copy; Example. {_MID}</footer>"
_BODY = f"<h1>*A title for the story</h1><p>*{_LONG}</p><p>*{_MID}</p><h2>*Later</h2><p>*{_LONG}</p><ul><li>*First point</li><li>*Second point</li></ul>"
_ODD_BODY = f"<h1>*Short title</h1><p>*Fine.</p><p>*{_MID}</p><blockquote>*{_LONG}</blockquote><pre>*x = 1</pre><table><tr><td>*Cell</td><td>*42</td></tr></table>"
_COMMENT = f"<h3>Comments</h3><div class='comment'><p>{_LONG}</p></div><div class='comment reply'><p>{_MID}</p></div>"


def _extras(kind: str) -> str:
    """One sort of boilerplate, as plain short and long blocks."""
    return f"<div class='{kind}'><p>{_MID}</p></div><div id='{kind}'><h3>Title</h3><p>{_LONG}</p></div>"


_NOISE = ["ad", "ads advert", "advertisement", "sponsored promo", "banner", "cookie notice", "consent", "popup modal", "sidebar",
          "widget", "related", "recommended", "share social", "newsletter subscribe", "breadcrumb", "comments", "disqus thread",
          "footer", "header", "menu", "toolbar", "pagination", "login signup", "copyright legal", "notice alert", "author-bio", "tags",
          "masthead", "offer tickets buy", "call-to-action cta", "teaser", "skip-link", "feedback survey"]

#: Text in blocks without paragraphs or names, between rows of links.
_LINKS = "<div><a>Home</a></div><div><a>News</a> <a>Sport</a></div><div><a>Read more about this</a></div>"
_PLAIN = f"<div>*{_LONG}</div><div>*{_MID}</div><div>*{_LONG} {_MID}</div>"

_ARTICLE_NAMES = ["content", "post body", "entry text", "story", "article main", "page", "", ""]

LABELLED_PAGES = [
    f"<body><p>*{_LONG}</p></body>",
    f"<body><p>*{_MID}</p><p>*{_LONG}</p><hr><p>*{_MID}</p></body>",
    *[f"<body><div class='site header'><a>Example</a></div>{_extras(kind)}<div class='{name}'>{body}</div>{_extras(kind)}</body>"
      for name in _ARTICLE_NAMES for kind, body in zip(("sidebar", "user comments", "cookie notice", "ad"), (_BODY, _ODD_BODY, _BODY, _ODD_BODY))],
    *[f"<body>{_NAV}<article>{body}<{tag}><h3>Other</h3><p>{_LONG}</p><label>Name</label></{tag}><p>*{_MID}</p></article><{tag}><p>{_LONG}</p></{tag}></body>"
      for tag in ("aside", "form", "nav", "footer", "dialog") for body in (_BODY, _ODD_BODY)],
    f"<body>{_NAV}<div class='ad'>{_LONG}</div><article>{_BODY}</article>{_FOOT}</body>",
    f"<body><header><a>Home</a><p>{_MID}</p></header>{_NAV}<main>{_BODY}</main><aside><h3>Also</h3><p>{_LONG}</p></aside>{_FOOT}</body>",
    f"<body>{_MENU}<div class='content'>{_BODY}</div><section class='comments'>{_COMMENT}</section>{_FOOT}</body>",
    f"<body>{_NAV}<article><header><h1>*Title in a header</h1></header><p>*{_LONG}</p><aside><p>{_LONG}</p></aside><p>*{_MID}</p>"
    f"<footer><p>{_MID}</p></footer></article><section id='comments'>{_COMMENT}</section></body>",
    f"<body>{_NAV}<article>{_ODD_BODY}<form><label>Name</label><p>{_MID}</p><button>Send</button></form></article>{_FOOT}</body>",
    f"<body><div>{_MENU}</div><div><div>{_BODY}</div></div><div class='footer'><p>{_MID}</p></div></body>",
    f"<body><h1>*Only a title</h1><p>*{_LONG}</p><p>*{_MID}</p></body>",
    f"<body>{_NAV}<main><article>{_ODD_BODY}</article><form><p>{_LONG}</p></form></main>{_FOOT}</body>",
    f"<body><div id='post' class='entry-content'>{_ODD_BODY}</div>{_FOOT}</body>",
    f"<body><div role='navigation'><a>One</a></div><div role='main'>{_BODY}</div><div role='complementary'><p>{_LONG}</p></div>"
    f"<div role='contentinfo'><p>{_MID}</p></div><div role='dialog'><p>{_LONG}</p></div></body>",
    *[f"{top}{before}<div>{title}{_PLAIN}</div>{after}" for top in ("<body>", "") for title in ("<h1>*A title</h1>", "<div>*A title</div>", "")
      for before, after in ((_LINKS, ""), (_LINKS, _LINKS), (_NAV, "<div>&copy; Example</div>"), ("", _FOOT))],
    *[f"<body>{_LINKS}{_PLAIN}<div class='{kind}'>{_LONG}</div></body>" for kind in ("comments", "sidebar", "masthead", "offer tickets buy")],
    *[f"<body>{_NAV}{_extras(kind)}<article>{_BODY}</article>{_extras(kind)}{_FOOT}</body>" for kind in _NOISE],
    *[f"<body><main><article>{_BODY}{_extras(kind)}<p>*{_MID}</p><p>*{_LONG}</p></article>{_extras(kind)}</main></body>" for kind in _NOISE],
]
