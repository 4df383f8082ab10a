"""Text blocks of a web page, with the containers they stand in."""

import re
from dataclasses import dataclass, field
from html import unescape

#: Comments, elements whose content is no text of the page, tags and declarations.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|button|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^'">]++|"[^"]*"|'[^']*'|["'])*+)>|<[!?/][^>]*>""", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that contain blocks, and elements that only begin and end one.
_CONTAINERS = set("html body main article section nav header footer aside form div ul ol dl table blockquote figure details dialog".split())
_BREAKS = set("p h1 h2 h3 h4 h5 h6 li dt dd tr pre hr address figcaption legend summary caption center".split())
_BOILERPLATE = set("nav footer aside dialog".split())
#: Words in a class, id or role that name what a container is for.
_AWAY = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|consent|notice|alert|sidebar|side|menu|nav\w*"
                   r"|breadcrumbs?|comments?|repl(?:y|ies)|disqus|share|social|related|recommend\w*|footer|subscribe|newsletter|sign-?up"
                   r"|login|popup|modal|masthead|toolbar|widget|complementary|contentinfo|search)(?:$|[^a-z])", re.IGNORECASE)
#: Names of containers whose articles are other people's or other pages'.
_OTHERS = re.compile(r"(?:^|[^a-z])(?:comments?|repl(?:y|ies)|disqus|related|recommend\w*)(?:$|[^a-z])", re.IGNORECASE)
#: How far a name, or being a form, makes a container boilerplate; an element made for boilerplate counts 1.
_BY_NAME = 0.75
#: The same for a part of an article with at most this share of its text: adverts and forms there read like the article.
_SMALL_PART, _IN_ARTICLE = 1 / 3, 1.5
_MAIN = re.compile(r"(?:^|[^a-z])(?:article|content|main|post|entry|story|body|text)(?:$|[^a-z])", re.IGNORECASE)


@dataclass
class Container:
    """An element around blocks. place: 1 inside an article, down to -1 inside boilerplate, 0 neither.

    late: it begins after an article or headline. closed: articles in it are not the page's own.
    size: characters of text in it. article: the size of the article it is part of.
    """

    number: int
    tag: str
    names: str = ""
    around: "Container | None" = None
    late: bool = False
    size: int = 0
    article: int = 0
    place: float = 0
    closed: bool = False


@dataclass
class Block:
    """One block of text; `linked` counts its characters inside links."""

    tag: str
    home: Container
    text: str = ""
    linked: int = 0
    parts: list[str] = field(default_factory=list)


def _set_place(c: Container, page_size: int) -> None:
    """What the element says about its blocks; boilerplate inside an article stays boilerplate.

    Names describe parts of a page: they say nothing about the page itself, its
    article, or a container that begins before the article and holds most of the text.
    """
    c.place, c.closed, c.article = c.around.place, c.around.closed, c.around.article
    away = c.tag == "form" or bool(_AWAY.search(c.names))
    if c.tag == "main" or c.tag == "article" and not c.closed:
        c.place, c.closed = 1, False
    elif c.tag in _BOILERPLATE:
        c.place, c.closed = -1, True
    elif c.tag in ("html", "body", "article") or c.place < 0:
        c.closed = c.closed or c.tag not in ("html", "body") and bool(_OTHERS.search(c.names))
    elif c.place > 0 and away and c.size <= _SMALL_PART * c.article:
        c.place, c.closed = -_IN_ARTICLE, bool(_OTHERS.search(c.names))
    elif (c.late or 2 * c.size <= page_size) and away:
        c.place, c.closed = -_BY_NAME, bool(_OTHERS.search(c.names))
    elif c.tag == "header":
        c.place = c.place or -1
    elif _MAIN.search(c.names):
        c.place = 1
    if c.place > 0 >= c.around.place:
        c.article = c.size


def page_blocks(html: str) -> list[Block]:
    """The page's blocks in order, white space joined and references decoded; empty ones are left out."""
    stack = [Container(0, "")]
    homes, late, link, blocks, at = [*stack], False, 0, [Block("", stack[0])], 0

    def add(piece: str) -> None:
        if piece:
            piece = unescape(piece)
            blocks[-1].parts.append(piece)
            blocks[-1].linked += len(piece) if link else 0

    # The last tag may be cut off; it ends with the page.
    for m in _MARKUP.finditer(html + ">"):
        add(html[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in _CONTAINERS:
            if not m[2]:
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])) if m[4] else ""
                stack.append(Container(len(homes), tag, names, stack[-1], late))
                homes.append(stack[-1])
                late = late or tag in ("article", "main")
            elif any(c.tag == tag for c in stack):
                while stack.pop().tag != tag:
                    pass
            link = 0
            blocks.append(Block(tag, stack[-1]))
        elif tag in _BREAKS:
            link = 0
            late = late or tag == "h1"
            blocks.append(Block("" if m[2] else tag, stack[-1]))
        elif tag == "a":
            link = not m[2]
        elif tag in ("br", "td", "th", "img"):
            add(" ")
    add(html[at:])
    for block in blocks:
        block.text = " ".join("".join(block.parts).split())
        block.home.size += len(block.text)
    for home in reversed(homes[1:]):
        home.around.size += home.size
    for home in homes[1:]:
        _set_place(home, homes[0].size)
    return [b for b in blocks if b.text]
