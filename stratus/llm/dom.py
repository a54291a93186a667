"""A small DOM: elements with their texts, and numbers that describe each element's place."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

#: Elements that frame the page; they are never judged.
FRAME = ("#page", "html", "body")
#: Name of the elements that hold text standing straight in the frame, with the inline elements around it.
RUN = "run"
#: Elements that an article without an element of its own consists of.
PROSE = frozenset((RUN, *"p h1 h2 h3 h4 h5 h6 ul ol blockquote pre table figure".split()))
#: Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul ins".split()
)
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("head script style noscript template iframe object svg math canvas audio video textarea select button title".split())
#: What an opening element closes, up to the nearest enclosing element of the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
#: Elements whose name itself is told to the model.
NAMED = ("nav", "header", "footer", "aside", "form", "article", "main", "section", "div", "p", "ul", "li", "table", "h1", "h2", "a", "ins", "blockquote")


@dataclass
class Element:
    name: str
    words: list[str]  # of its attributes, and <name>
    parent: int
    depth: int
    main: str | None = None
    pieces: list = field(default_factory=list)  # texts, and the numbers of child elements, in page order
    children: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    size: int = 1


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("#page", [], -1, 0)]
        self.open = [0]

    def _close(self, names: set[str], within: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            name = self.elements[self.open[at]].name
            if name in names:
                del self.open[at:]
                return
            if name in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._close({"p"}, {"table", "td", "button", "object"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        parent = self.open[-1]
        values = dict(attrs)
        words = [f"<{tag}>"] + [w for k in ("class", "id", "role") for w in re.findall("[a-z]+", (values.get(k) or "").lower())]
        number = len(self.elements)
        self.elements.append(Element(tag, words, parent, self.elements[parent].depth + 1, values.get("data-main")))
        self.elements[parent].pieces.append(number)
        self.elements[parent].children.append(number)
        if tag not in EMPTY:
            self.open.append(number)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data):
        self.elements[self.open[-1]].pieces.append(data)


def _enclose_runs(elements: list[Element]) -> list[Element]:
    """Put each run of text and inline elements that stands straight in the frame into an element of its own.

    Elements with blocks inside end a run, as blocks do. A page without any
    element is left as it is.
    """
    frames = [e for e in elements if e.name in FRAME]
    if len(elements) == 1 or not any(isinstance(p, str) and p.strip() for e in frames for p in e.pieces):
        return elements
    apart = [e.name in BLOCKS or e.name in ("head", RUN) for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        above = elements[i].parent
        apart[above] |= apart[i] and elements[above].name not in HIDDEN
    for e in frames:
        pieces: list = []
        for ends, group in groupby(e.pieces, lambda p: not isinstance(p, str) and apart[p]):
            run = list(group)
            if not ends and any(isinstance(p, str) and p.strip() for p in run):
                run = [Element(RUN, [f"<{RUN}>"], 0, 0, pieces=run)]
            pieces += run
        e.pieces = pieces
    found: list[Element] = []
    todo = [(elements[0], -1)]
    while todo:  # number the elements anew, in page order
        e, e.parent = todo.pop()
        e.depth, e.children = found[e.parent].depth + 1 if found else 0, []
        if found:
            found[e.parent].children.append(len(found))
        todo += [(p if isinstance(p, Element) else elements[p], len(found)) for p in reversed(e.pieces) if not isinstance(p, str)]
        found.append(e)
    for e in found:
        numbers = iter(e.children)
        e.pieces = [p if isinstance(p, str) else next(numbers) for p in e.pieces]
    return found


def parse(html: str) -> list[Element]:
    """The elements of a page in page order; parents come before their children. Broken markup is taken as it stands."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    elements = _enclose_runs(builder.elements)
    for e in reversed(elements):
        e.chars += sum(len(p.strip()) for p in e.pieces if isinstance(p, str)) if e.name not in HIDDEN else -e.chars
        if e.name == "a":
            e.linked = e.chars
        if e.parent >= 0:
            above = elements[e.parent]
            above.chars, above.linked, above.size = above.chars + e.chars, above.linked + e.linked, above.size + e.size
    return elements


def features(elements: list[Element], weight: dict[str, float]) -> list[list[float]]:
    """One row per element: subtree density, attribute words, depth and siblings.

    `weight` gives how far an attribute word or element name speaks for an article (above 0)
    or against it. An element also knows the worst and best of its ancestors, and a run of bare
    text how much of the text beside it is prose without a container.
    """
    prose = {i: sum(elements[c].chars for c in elements[i].children if elements[c].name in PROSE) for i in {e.parent for e in elements if e.name == RUN}}
    rows: list[list[float]] = []
    kept: list[tuple[float, float]] = []
    place = {c: i for e in elements for i, c in enumerate(e.children)}
    alike = [Counter([elements[c].name for c in e.children]) if e.children else {} for e in elements]
    for number, e in enumerate(elements):
        own = [weight.get(w, 0.0) for w in e.words] or [0.0]
        above = kept[e.parent] if e.parent >= 0 else (0.0, 0.0)
        kept.append((min(above[0], *own), max(above[1], *own)))
        parent = elements[e.parent] if e.parent >= 0 else e
        siblings = max(1, len(parent.children))
        rows.append(
            [
                math.log1p(e.chars),
                e.linked / max(1, e.chars),
                e.chars / e.size,
                math.log(e.size),
                min(own),
                max(own),
                *above,
                float(e.depth),
                place.get(number, 0) / siblings,
                math.log(siblings),
                e.chars / max(1, parent.chars),
                alike[e.parent][e.name] / siblings if e.parent >= 0 else 0.0,
                prose[e.parent] / max(1, parent.chars) if e.name == RUN else 0.0,
                *(float(e.name == n) for n in NAMED),
                *(float(parent.name == n) for n in NAMED[:8]),
            ]
        )
    return rows


def blocks(elements: list[Element], kept: list[bool]) -> list[str]:
    """Texts of the kept elements' blocks in page order, with white space as one blank."""
    out, now = [], []

    def end() -> None:
        text = " ".join("".join(now).split())
        if text:
            out.append(text)
        now.clear()

    stack: list = [iter([0])]
    names: list[str] = [""]
    while stack:
        piece = next(stack[-1], None)
        if piece is None:
            stack.pop()
            if names.pop() in BLOCKS:
                end()
        elif isinstance(piece, str):
            now.append(piece)
        else:
            e = elements[piece]
            if e.name in BLOCKS:
                end()
            if e.name == "br":
                now.append(" ")
            if e.name not in HIDDEN:
                own = e.pieces if kept[piece] else [p for p in e.pieces if not isinstance(p, str)]
                stack.append(iter(own))
                names.append(e.name)
    end()
    return out
