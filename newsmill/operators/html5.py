"""HTML5 parsing, boilerplate removal and text extraction for one page.

This is the per-row helper behind the markup operators: Spark hands it Arrow
batches of pages and it turns each page into a tree, prunes the tree by a rule
set and serialises it again, or collects its visible text.

The tokenizer and tree builder follow the WHATWG parsing algorithm for what
real news pages contain: implied ``html``/``head``/``body``, implied ends of
``p``, ``li``, ``dd``/``dt`` and headings, raw text in ``script``, ``style``,
``noscript`` and friends, the list of active formatting elements with its
reconstruction and the adoption agency algorithm (so an unclosed ``<b>`` is
reopened in every later paragraph, as browsers do), tables with implied
``tbody``/``tr`` and foster parenting, and ``select``.  Scripting is treated
as enabled, so ``noscript`` content is raw text.  Comments are parsed but not
kept in the tree.
"""

from __future__ import annotations

import re
from html import unescape as _unescape_text
from html.entities import html5 as _HTML5_ENTITIES

HTML_NS, SVG_NS, MATH_NS = "html", "svg", "math"

VOID = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta "
    "param source track wbr".split()
)
RAWTEXT = frozenset("style xmp iframe noembed noframes noscript script".split())
RCDATA = frozenset(("title", "textarea"))
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button "
    "caption center col colgroup dd details dir div dl dt embed fieldset figcaption figure "
    "footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img "
    "input keygen li link listing main marquee menu meta nav noembed noframes noscript "
    "object ol p param plaintext pre script search section select source style summary "
    "table tbody td template textarea tfoot th thead title tr track ul wbr xmp".split()
)
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_START = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset "
    "figcaption figure footer header hgroup main menu nav ol p search section summary ul".split()
)
BLOCK_END = (BLOCK_START - {"p"}) | frozenset(("button", "listing", "pre"))
SCOPE_BASE = frozenset("applet caption html table td th marquee object template".split())
SCOPE_FOREIGN = frozenset(
    [(MATH_NS, n) for n in "mi mo mn ms mtext annotation-xml".split()]
    + [(SVG_NS, n) for n in ("foreignobject", "desc", "title")]
)
HEAD_CONTENT = frozenset("base basefont bgsound link meta noframes script style template title".split())
TABLE_TARGETS = frozenset(("table", "tbody", "tfoot", "thead", "tr"))
WS = "\t\n\f\r "


class Element:
    __slots__ = ("name", "attrs", "children", "parent", "ns")

    def __init__(self, name, attrs=None, ns=HTML_NS):
        self.name = name
        self.attrs = attrs if attrs is not None else []
        self.children = []
        self.parent = None
        self.ns = ns

    # Adjacent text pieces are kept as separate list items rather than
    # merged: serialising and reading text concatenate them anyway, and
    # merging by string concatenation would be quadratic on pages with
    # many small text runs.
    def append(self, node):
        if not isinstance(node, str):
            node.parent = self
        self.children.append(node)

    def insert_before(self, node, ref):
        i = self.children.index(ref)
        if not isinstance(node, str):
            node.parent = self
        self.children.insert(i, node)

    def remove(self, node):
        for i, child in enumerate(self.children):
            if child is node:
                del self.children[i]
                node.parent = None
                return

    def __repr__(self):
        return f"<{self.name}>"


class Document:
    def __init__(self):
        self.children = []
        self.doctype = None

    def append(self, node):
        if not isinstance(node, str):
            node.parent = self
            self.children.append(node)

    def remove(self, node):
        self.children = [c for c in self.children if c is not node]
        node.parent = None


# ---------------------------------------------------------------- tokenizer

_CHARREF = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)")
_TAG_NAME = re.compile(r"[^\t\n\f />]*")
# Where markup may start: '<' followed by a letter, '/', '!' or '?'.  Any
# other '<' is text and stays inside the surrounding text run.
_MARKUP_OPEN = re.compile(r"<[A-Za-z/!?]")
_SPACES = re.compile(r"[\t\n\f ]*")
_ATTR_NAME = re.compile(r"[^\t\n\f />][^\t\n\f /=>]*")
_UNQUOTED = re.compile(r"[^\t\n\f >]*")
# An ordinary start tag: a plain name, then attributes whose names hold no
# quote, '<' or '=' and whose values are quoted or plainly unquoted.  Other
# tags take the general path below.
_SIMPLE_TAG = re.compile(
    r"""([a-zA-Z][a-zA-Z0-9-]*)((?:[\t\n\f ]+[^\t\n\f />="'<]+"""
    r"""(?:[\t\n\f ]*=[\t\n\f ]*(?:"[^"]*"|'[^']*'|[^\t\n\f >"'=<`]+))?)*)[\t\n\f ]*(/?)>"""
)
_SIMPLE_ATTR = re.compile(
    r"""[\t\n\f ]+([^\t\n\f />="'<]+)(?:[\t\n\f ]*=[\t\n\f ]*(?:"([^"]*)"|'([^']*)'|([^\t\n\f >"'=<`]+)))?"""
)


def _unescape_attr(value):
    """Decode character references in an attribute value.

    A named reference without ';' followed by '=' or an alphanumeric stays
    literal inside attributes, as HTML5 prescribes for legacy references.
    """
    if "&" not in value:
        return value

    def repl(m):
        ref = m.group(1)
        if ref[0] != "#" and not ref.endswith(";"):
            if ref in _HTML5_ENTITIES:
                return _HTML5_ENTITIES[ref]
            for n in range(len(ref) - 1, 1, -1):
                if ref[:n] in _HTML5_ENTITIES:
                    nxt = ref[n]
                    if nxt == "=" or nxt.isalnum():
                        return m.group(0)
                    return _HTML5_ENTITIES[ref[:n]] + ref[n:]
            return m.group(0)
        return _unescape_text(m.group(0))

    return _CHARREF.sub(repl, value)


def _lower(s):
    return s.translate(_ASCII_LOWER)


_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Tokenizer:
    """Yields ('text', s), ('start', name, attrs, self_closing), ('end', name),
    ('comment', s) and ('doctype', name) tokens.

    The tree builder sets ``raw`` to ('rawtext'|'rcdata'|'plaintext', name)
    after inserting an element whose content is not markup.
    """

    def __init__(self, source):
        self.s = source.replace("\r\n", "\n").replace("\r", "\n")
        self.raw = None

    def __iter__(self):
        s = self.s
        n = len(s)
        pos = 0
        while pos < n:
            if self.raw is not None:
                kind, name = self.raw
                self.raw = None
                if kind == "plaintext":
                    yield ("text", s[pos:])
                    return
                m = re.compile(r"</" + re.escape(name) + r"(?=[\t\n\f />])", re.I).search(s, pos)
                end = m.start() if m else n
                if end > pos:
                    chunk = s[pos:end]
                    yield ("text", _unescape_text(chunk) if kind == "rcdata" else chunk)
                pos = end
                if not m:
                    return
                continue
            m = _MARKUP_OPEN.search(s, pos)
            lt = m.start() if m else -1
            if lt < 0:
                yield ("text", _unescape_text(s[pos:]))
                return
            if lt > pos:
                yield ("text", _unescape_text(s[pos:lt]))
                pos = lt
            c = s[pos + 1] if pos + 1 < n else ""
            if c.isascii() and c.isalpha():
                tok, pos = self._tag(pos + 1, start=True)
                if tok is None:
                    return
                yield tok
            elif c == "/":
                c2 = s[pos + 2] if pos + 2 < n else ""
                if c2.isascii() and c2.isalpha():
                    tok, pos = self._tag(pos + 2, start=False)
                    if tok is None:
                        return
                    yield tok
                elif c2 == ">":
                    pos += 3
                elif c2 == "":
                    yield ("text", "</")
                    return
                else:
                    pos = self._bogus_comment(pos + 2)
            elif c == "!":
                if s.startswith("<!--", pos):
                    pos = self._comment(pos + 4)
                elif s[pos + 2 : pos + 9].lower() == "doctype":
                    gt = s.find(">", pos)
                    body = s[pos + 9 : gt if gt >= 0 else n].strip(WS)
                    yield ("doctype", _lower(re.split(r"[\t\n\f ]", body, maxsplit=1)[0]) if body else "")
                    pos = gt + 1 if gt >= 0 else n
                else:
                    pos = self._bogus_comment(pos + 2)
            elif c == "?":
                pos = self._bogus_comment(pos + 1)
            else:
                yield ("text", "<")
                pos += 1

    def _comment(self, pos):
        s = self.s
        if s.startswith(">", pos):
            return pos + 1
        if s.startswith("->", pos):
            return pos + 2
        m = re.compile(r"--!?>").search(s, pos)
        return m.end() if m else len(s)

    def _bogus_comment(self, pos):
        gt = self.s.find(">", pos)
        return gt + 1 if gt >= 0 else len(self.s)

    def _tag(self, pos, start):
        s = self.s
        if start:
            m = _SIMPLE_TAG.match(s, pos)
            if m is not None:
                attrs = []
                seen = set()
                for aname, dq, sq, uq in _SIMPLE_ATTR.findall(m.group(2)) if m.group(2) else ():
                    if not aname.islower():
                        aname = _lower(aname)
                    if aname in seen:
                        continue
                    seen.add(aname)
                    value = dq or sq or uq
                    attrs.append((aname, _unescape_attr(value) if "&" in value else value))
                name = m.group(1)
                return ("start", name if name.islower() else _lower(name), attrs, m.group(3) == "/"), m.end()
        n = len(s)
        m = _TAG_NAME.match(s, pos)
        name = _lower(m.group()).replace("\x00", "�")
        pos = m.end()
        attrs = []
        seen = set()
        self_closing = False
        while True:
            pos = _SPACES.match(s, pos).end()
            if pos >= n:
                return None, n
            c = s[pos]
            if c == ">":
                pos += 1
                break
            if c == "/":
                if s.startswith("/>", pos):
                    self_closing = True
                    pos += 2
                    break
                pos += 1
                continue
            m = _ATTR_NAME.match(s, pos)
            aname = _lower(m.group())
            pos = _SPACES.match(s, m.end()).end()
            value = ""
            if pos < n and s[pos] == "=":
                pos = _SPACES.match(s, pos + 1).end()
                if pos >= n:
                    return None, n
                q = s[pos]
                if q in "\"'":
                    close = s.find(q, pos + 1)
                    if close < 0:
                        return None, n
                    value = s[pos + 1 : close]
                    pos = close + 1
                else:
                    mv = _UNQUOTED.match(s, pos)
                    value = mv.group()
                    pos = mv.end()
                value = _unescape_attr(value)
            if aname not in seen:
                seen.add(aname)
                attrs.append((aname, value))
        if start:
            return ("start", name, attrs, self_closing), pos
        return ("end", name), pos


# ------------------------------------------------------------- tree builder


class OpenStack(list):
    """The stack of open elements, counting its HTML elements by name.

    Scope checks ask whether an element of some name is open; with the
    counts, the common answer "none is" costs nothing instead of a walk
    down a stack that malformed pages can make thousands deep.
    """

    def __init__(self):
        super().__init__()
        self.counts = {}

    def _add(self, el, n):
        if el.ns == HTML_NS:
            self.counts[el.name] = self.counts.get(el.name, 0) + n

    def has(self, name) -> bool:
        return self.counts.get(name, 0) > 0

    def append(self, el):
        if el.ns == HTML_NS:
            counts = self.counts
            counts[el.name] = counts.get(el.name, 0) + 1
        list.append(self, el)

    def insert(self, i, el):
        self._add(el, 1)
        super().insert(i, el)

    def pop(self, i=-1):
        el = list.pop(self, i)
        if el.ns == HTML_NS:
            self.counts[el.name] -= 1
        return el

    def remove(self, el):
        for i in range(len(self) - 1, -1, -1):
            if self[i] is el:
                self.pop(i)
                return
        raise ValueError("element is not open")

    def __delitem__(self, key):
        gone = self[key] if isinstance(key, slice) else [self[key]]
        super().__delitem__(key)
        for el in gone:
            self._add(el, -1)

    def __setitem__(self, i, el):
        self._add(self[i], -1)
        super().__setitem__(i, el)
        self._add(el, 1)

    def contains(self, el) -> bool:
        for i in range(len(self) - 1, -1, -1):
            if self[i] is el:
                return True
        return False


class TreeBuilder:
    def __init__(self, source):
        self.tok = Tokenizer(source)
        self.doc = Document()
        self.open = OpenStack()
        self.afe = []  # active formatting elements; None is a marker
        self.head = None
        self.form = None
        self.mode = "initial"
        self.quirks = False
        self.foster = False
        self.skip_lf = False
        self._handlers = {
            mode: getattr(self, "_" + mode.replace(" ", "_"))
            for mode in (
                "initial", "before html", "before head", "in head", "text", "after head", "in body",
                "in table", "in caption", "in column group", "in table body", "in row", "in cell",
                "in select", "in select in table", "after body", "after after body",
            )
        }

    # -- helpers
    @property
    def current(self):
        return self.open[-1] if self.open else None

    def _location(self):
        target = self.current
        if self.foster and target.ns == HTML_NS and target.name in TABLE_TARGETS:
            table = None
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i].name == "table" and self.open[i].ns == HTML_NS:
                    table = i
                    break
            if table is None:
                return self.open[0], None
            t = self.open[table]
            if t.parent is not None and not isinstance(t.parent, Document):
                return t.parent, t
            return self.open[table - 1], None
        return target, None

    def _insert_node(self, node):
        parent, before = self._location()
        if before is not None:
            parent.insert_before(node, before)
        else:
            parent.append(node)

    def insert_text(self, text):
        if not text:
            return
        self._insert_node(text)

    def insert(self, name, attrs=None, ns=HTML_NS):
        el = Element(name, list(attrs or []), ns)
        self._insert_node(el)
        self.open.append(el)
        if ns == HTML_NS:
            if name in RAWTEXT:
                self.tok.raw = ("rawtext", name)
            elif name in RCDATA:
                self.tok.raw = ("rcdata", name)
            elif name == "plaintext":
                self.tok.raw = ("plaintext", name)
        return el

    def insert_void(self, name, attrs, ns=HTML_NS):
        el = Element(name, list(attrs or []), ns)
        self._insert_node(el)
        return el

    def _in_scope(self, names, extra=frozenset(), table=False, select=False):
        counts = self.open.counts
        if isinstance(names, str):
            if not counts.get(names):
                return False
            names = (names,)
        else:
            for n in names:
                if counts.get(n):
                    break
            else:
                return False
        for el in reversed(self.open):
            if el.ns == HTML_NS and el.name in names:
                return True
            if select:
                if not (el.ns == HTML_NS and el.name in ("optgroup", "option")):
                    return False
                continue
            if table:
                if el.ns == HTML_NS and el.name in ("html", "table", "template"):
                    return False
                continue
            if el.ns == HTML_NS and (el.name in SCOPE_BASE or el.name in extra):
                return False
            if (el.ns, el.name) in SCOPE_FOREIGN:
                return False
        return False

    def in_scope(self, names):
        return self._in_scope(names)

    def in_button_scope(self, name):
        return self._in_scope(name, extra=frozenset(("button",)))

    def in_list_scope(self, name):
        return self._in_scope(name, extra=frozenset(("ol", "ul")))

    def in_table_scope(self, names):
        return self._in_scope(names, table=True)

    def gen_implied(self, exclude=None):
        while self.open and self.current.ns == HTML_NS and self.current.name in IMPLIED_END and self.current.name != exclude:
            self.open.pop()

    def pop_until(self, names):
        if isinstance(names, str):
            names = (names,)
        while self.open:
            el = self.open.pop()
            if el.ns == HTML_NS and el.name in names:
                return

    def close_p(self):
        self.gen_implied("p")
        self.pop_until("p")

    def push_afe(self, el):
        count = 0
        for i in range(len(self.afe) - 1, -1, -1):
            e = self.afe[i]
            if e is None:
                break
            if e.name == el.name and e.ns == el.ns and sorted(e.attrs) == sorted(el.attrs):
                count += 1
                if count == 3:
                    del self.afe[i]
                    break
        self.afe.append(el)

    def reconstruct(self):
        if not self.afe:
            return
        last = self.afe[-1]
        if last is None or self.open.contains(last):
            return
        i = len(self.afe) - 1
        while i > 0:
            e = self.afe[i - 1]
            if e is None or self.open.contains(e):
                break
            i -= 1
        for j in range(i, len(self.afe)):
            e = self.afe[j]
            clone = self.insert(e.name, e.attrs, e.ns)
            self.afe[j] = clone

    def clear_afe_to_marker(self):
        while self.afe:
            if self.afe.pop() is None:
                return

    def _index(self, seq, el):
        for i, x in enumerate(seq):
            if x is el:
                return i
        return -1

    def adoption(self, name):
        cur = self.current
        if cur.ns == HTML_NS and cur.name == name and self._index(self.afe, cur) < 0:
            self.open.pop()
            return
        for _ in range(8):
            fe = None
            for i in range(len(self.afe) - 1, -1, -1):
                e = self.afe[i]
                if e is None:
                    break
                if e.name == name:
                    fe = e
                    break
            if fe is None:
                self.any_other_end(name)
                return
            fi = self._index(self.open, fe)
            if fi < 0:
                self.afe.remove(fe)
                return
            if not self.in_scope(name):
                return
            furthest = None
            for el in self.open[fi + 1 :]:
                if el.ns == HTML_NS and el.name in SPECIAL or (el.ns, el.name) in SCOPE_FOREIGN:
                    furthest = el
                    break
            if furthest is None:
                while self.open:
                    if self.open.pop() is fe:
                        break
                self.afe.remove(fe)
                return
            common = self.open[fi - 1]
            bookmark = self._index(self.afe, fe)
            node = last = furthest
            ni = self._index(self.open, furthest)
            inner = 0
            while True:
                inner += 1
                ni -= 1
                node = self.open[ni]
                if node is fe:
                    break
                ai = self._index(self.afe, node)
                if inner > 3 and ai >= 0:
                    del self.afe[ai]
                    if ai < bookmark:
                        bookmark -= 1
                    ai = -1
                if ai < 0:
                    del self.open[ni]
                    continue
                clone = Element(node.name, list(node.attrs), node.ns)
                self.afe[ai] = clone
                self.open[ni] = clone
                node = clone
                if last is furthest:
                    bookmark = ai + 1
                if last.parent is not None:
                    last.parent.remove(last)
                node.append(last)
                last = node
            if last.parent is not None:
                last.parent.remove(last)
            if common.ns == HTML_NS and common.name in TABLE_TARGETS:
                parent, before = self._foster_location()
                if before is not None:
                    parent.insert_before(last, before)
                else:
                    parent.append(last)
            else:
                common.append(last)
            clone = Element(fe.name, list(fe.attrs), fe.ns)
            clone.children = furthest.children
            for c in clone.children:
                if not isinstance(c, str):
                    c.parent = clone
            furthest.children = []
            furthest.append(clone)
            fai = self._index(self.afe, fe)
            del self.afe[fai]
            if fai < bookmark:
                bookmark -= 1
            self.afe.insert(bookmark, clone)
            self.open.remove(fe)
            self.open.insert(self._index(self.open, furthest) + 1, clone)

    def _foster_location(self):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].name == "table" and self.open[i].ns == HTML_NS:
                t = self.open[i]
                if t.parent is not None and not isinstance(t.parent, Document):
                    return t.parent, t
                return self.open[i - 1], None
        return self.open[0], None

    def any_other_end(self, name):
        for i in range(len(self.open) - 1, -1, -1):
            node = self.open[i]
            if node.name == name and node.ns == HTML_NS:
                self.gen_implied(name)
                del self.open[i:]
                return
            if node.ns == HTML_NS and node.name in SPECIAL or (node.ns, node.name) in SCOPE_FOREIGN:
                return

    def reset_mode(self):
        for i in range(len(self.open) - 1, -1, -1):
            node = self.open[i]
            last = i == 0
            name = node.name if node.ns == HTML_NS else ""
            if name == "select":
                for anc in reversed(self.open[:i]):
                    if anc.name == "table" and anc.ns == HTML_NS:
                        self.mode = "in select in table"
                        return
                self.mode = "in select"
                return
            if name in ("td", "th") and not last:
                self.mode = "in cell"
                return
            if name == "tr":
                self.mode = "in row"
                return
            if name in ("tbody", "thead", "tfoot"):
                self.mode = "in table body"
                return
            if name == "caption":
                self.mode = "in caption"
                return
            if name == "colgroup":
                self.mode = "in column group"
                return
            if name == "table":
                self.mode = "in table"
                return
            if name == "head" and not last:
                self.mode = "in head"
                return
            if name == "body":
                self.mode = "in body"
                return
            if name == "html":
                self.mode = "before head" if self.head is None else "after head"
                return
            if last:
                self.mode = "in body"
                return

    # -- main loop
    def run(self):
        for token in self.tok:
            if self.skip_lf:
                self.skip_lf = False
                if token[0] == "text" and token[1].startswith("\n"):
                    token = ("text", token[1][1:])
                    if not token[1]:
                        continue
            if token[0] == "comment":
                continue
            self.process(token)
        self._end_of_file()
        return self.doc

    def _end_of_file(self):
        """At the end of input the missing html, head and body are created."""
        if self.mode == "text":
            self.open.pop()
            self.mode = self._raw_parent_mode
        if self.mode == "initial":
            self.quirks = True
            self.mode = "before html"
        if self.mode == "before html":
            el = Element("html")
            self.doc.append(el)
            self.open.append(el)
            self.mode = "before head"
        if self.mode == "before head":
            self.head = self.insert("head")
            self.mode = "in head"
        if self.mode == "in head":
            self.open.pop()
            self.mode = "after head"
        if self.mode == "after head":
            self.insert("body")
            self.mode = "in body"

    def process(self, token):
        handlers = self._handlers
        while True:
            cur = self.open[-1] if self.open else None
            if cur is not None and cur.ns != HTML_NS and self._foreign(token):
                return
            if not handlers[self.mode](token):
                return

    def _foreign(self, token):
        cur = self.current
        if cur is None or cur.ns == HTML_NS:
            return False
        kind = token[0]
        if kind == "text":
            self.insert_text(token[1])
            return True
        if kind == "start":
            name = token[1]
            breakout = name in (
                "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img "
                "li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
            ) or (name == "font" and any(a in ("color", "face", "size") for a, _ in token[2]))
            if breakout:
                while self.current.ns != HTML_NS and (self.current.ns, self.current.name) not in SCOPE_FOREIGN:
                    self.open.pop()
                return False
            if (cur.ns, cur.name) in SCOPE_FOREIGN and name not in ("mglyph", "malignmark"):
                return False
            el = Element(name, list(token[2]), cur.ns)
            self._insert_node(el)
            if not token[3]:
                self.open.append(el)
            return True
        if kind == "end":
            name = token[1]
            for i in range(len(self.open) - 1, 0, -1):
                node = self.open[i]
                if node.ns == HTML_NS:
                    return False
                if _lower(node.name) == name:
                    del self.open[i:]
                    return True
            return False
        return False

    # Each mode handler returns True to reprocess the token in the new mode.
    def _initial(self, t):
        if t[0] == "text":
            rest = t[1].lstrip(WS)
            if not rest:
                return False
            t = ("text", rest)
        if t[0] == "doctype":
            self.doc.doctype = t[1]
            self.quirks = t[1] != "html"
            self.mode = "before html"
            return False
        self.quirks = True
        self.mode = "before html"
        return True

    def _before_html(self, t):
        kind = t[0]
        if kind == "doctype":
            return False
        if kind == "text":
            rest = t[1].lstrip(WS)
            if not rest:
                return False
            t = ("text", rest)
        if kind == "start" and t[1] == "html":
            el = Element("html", list(t[2]))
            self.doc.append(el)
            self.open.append(el)
            self.mode = "before head"
            return False
        if kind == "end" and t[1] not in ("head", "body", "html", "br"):
            return False
        el = Element("html")
        self.doc.append(el)
        self.open.append(el)
        self.mode = "before head"
        self.process(t)
        return False

    def _before_head(self, t):
        kind = t[0]
        if kind == "text":
            rest = t[1].lstrip(WS)
            if not rest:
                return False
            t = ("text", rest)
        if kind == "doctype":
            return False
        if kind == "start" and t[1] == "html":
            return self._in_body(t)
        if kind == "start" and t[1] == "head":
            self.head = self.insert("head", t[2])
            self.mode = "in head"
            return False
        if kind == "end" and t[1] not in ("head", "body", "html", "br"):
            return False
        self.head = self.insert("head")
        self.mode = "in head"
        self.process(t)
        return False

    def _split_ws(self, text):
        stripped = text.lstrip(WS)
        return text[: len(text) - len(stripped)], stripped

    def _in_head(self, t):
        kind = t[0]
        if kind == "text":
            ws, rest = self._split_ws(t[1])
            if ws:
                self.insert_text(ws)
            if not rest:
                return False
            t = ("text", rest)
        elif kind == "doctype":
            return False
        elif kind == "start":
            name = t[1]
            if name == "html":
                return self._in_body(t)
            if name in ("base", "basefont", "bgsound", "link", "meta"):
                self.insert_void(name, t[2])
                return False
            if name in ("title", "noscript", "noframes", "style", "script", "template"):
                self.insert(name, t[2])
                return self._after_raw_insert(name)
            if name == "head":
                return False
        elif kind == "end":
            name = t[1]
            if name == "head":
                self.open.pop()
                self.mode = "after head"
                return False
            if name == "template":
                self.any_other_end("template")
                return False
            if name not in ("body", "html", "br"):
                return False
        self.open.pop()
        self.mode = "after head"
        self.process(t)
        return False

    def _after_raw_insert(self, name):
        # A raw text element is closed by its matching end tag, which the
        # tokenizer emits right after the element's text.
        self._raw_parent_mode = self.mode
        self.mode = "text"
        self._raw_name = name
        if name == "template":
            self.mode = self._raw_parent_mode
            self.afe.append(None)
        return False

    def _text(self, t):
        if t[0] == "text":
            self.insert_text(t[1])
            return False
        if t[0] == "end":
            self.open.pop()
            self.mode = self._raw_parent_mode
            return False
        # A start tag cannot occur inside raw text; recover by closing it.
        self.open.pop()
        self.mode = self._raw_parent_mode
        return True

    def _after_head(self, t):
        kind = t[0]
        if kind == "text":
            ws, rest = self._split_ws(t[1])
            if ws:
                self.insert_text(ws)
            if not rest:
                return False
            t = ("text", rest)
        elif kind == "doctype":
            return False
        elif kind == "start":
            name = t[1]
            if name == "html":
                return self._in_body(t)
            if name == "body":
                self.insert("body", t[2])
                self.mode = "in body"
                return False
            if name in HEAD_CONTENT:
                self.open.append(self.head)
                self._in_head(t)
                for i in range(len(self.open) - 1, -1, -1):
                    if self.open[i] is self.head:
                        del self.open[i]
                        break
                return False
            if name == "head":
                return False
        elif kind == "end":
            if t[1] == "template":
                return self._in_head(t)
            if t[1] not in ("body", "html", "br"):
                return False
        self.insert("body")
        self.mode = "in body"
        self.process(t)
        return False

    def _in_body(self, t):
        kind = t[0]
        if kind == "text":
            text = t[1].replace("\x00", "")
            if text:
                self.reconstruct()
                self.insert_text(text)
            return False
        if kind == "doctype":
            return False
        if kind == "start":
            return self._body_start(t)
        if kind == "end":
            return self._body_end(t)
        return False

    def _body_start(self, t):
        name, attrs, self_closing = t[1], t[2], t[3]
        if name == "html":
            have = {a for a, _ in self.open[0].attrs}
            self.open[0].attrs.extend((a, v) for a, v in attrs if a not in have)
            return False
        if name in HEAD_CONTENT:
            return self._in_head(t)
        if name == "body":
            if len(self.open) > 1 and self.open[1].name == "body":
                body = self.open[1]
                have = {a for a, _ in body.attrs}
                body.attrs.extend((a, v) for a, v in attrs if a not in have)
            return False
        if name == "frameset":
            return False
        if name in BLOCK_START:
            if self.in_button_scope("p"):
                self.close_p()
            self.insert(name, attrs)
            return False
        if name in HEADINGS:
            if self.in_button_scope("p"):
                self.close_p()
            if self.current.ns == HTML_NS and self.current.name in HEADINGS:
                self.open.pop()
            self.insert(name, attrs)
            return False
        if name in ("pre", "listing"):
            if self.in_button_scope("p"):
                self.close_p()
            self.insert(name, attrs)
            self.skip_lf = True
            return False
        if name == "form":
            if self.form is not None:
                return False
            if self.in_button_scope("p"):
                self.close_p()
            self.form = self.insert(name, attrs)
            return False
        if name in ("li", "dd", "dt"):
            group = ("li",) if name == "li" else ("dd", "dt")
            for node in (reversed(self.open) if any(self.open.has(g) for g in group) else ()):
                if node.ns == HTML_NS and node.name in group:
                    self.gen_implied(node.name)
                    self.pop_until(node.name)
                    break
                if node.ns == HTML_NS and node.name in SPECIAL and node.name not in ("address", "div", "p"):
                    break
            if self.in_button_scope("p"):
                self.close_p()
            self.insert(name, attrs)
            return False
        if name == "plaintext":
            if self.in_button_scope("p"):
                self.close_p()
            self.insert(name, attrs)
            return False
        if name == "button":
            if self.in_scope("button"):
                self.gen_implied()
                self.pop_until("button")
            self.reconstruct()
            self.insert(name, attrs)
            return False
        if name == "a":
            for e in reversed(self.afe):
                if e is None:
                    break
                if e.name == "a":
                    self.adoption("a")
                    if e in self.afe:
                        self.afe.remove(e)
                    if self.open.contains(e):
                        self.open.remove(e)
                    break
            self.reconstruct()
            self.push_afe(self.insert(name, attrs))
            return False
        if name in FORMATTING:
            self.reconstruct()
            if name == "nobr" and self.in_scope("nobr"):
                self.adoption("nobr")
                self.reconstruct()
            self.push_afe(self.insert(name, attrs))
            return False
        if name in ("applet", "marquee", "object"):
            self.reconstruct()
            self.insert(name, attrs)
            self.afe.append(None)
            return False
        if name == "table":
            if not self.quirks and self.in_button_scope("p"):
                self.close_p()
            self.insert(name, attrs)
            self.mode = "in table"
            return False
        if name in ("area", "br", "embed", "img", "keygen", "wbr", "image", "input"):
            self.reconstruct()
            self.insert_void("img" if name == "image" else name, attrs)
            return False
        if name in ("param", "source", "track"):
            self.insert_void(name, attrs)
            return False
        if name == "hr":
            if self.in_button_scope("p"):
                self.close_p()
            self.insert_void(name, attrs)
            return False
        if name == "textarea":
            self.insert(name, attrs)
            self.skip_lf = True
            return self._after_raw_insert(name)
        if name == "xmp":
            if self.in_button_scope("p"):
                self.close_p()
            self.reconstruct()
            self.insert(name, attrs)
            return self._after_raw_insert(name)
        if name in ("iframe", "noembed", "noscript"):
            self.insert(name, attrs)
            return self._after_raw_insert(name)
        if name == "select":
            self.reconstruct()
            self.insert(name, attrs)
            self.mode = "in select in table" if self.mode in ("in table", "in caption", "in table body", "in row", "in cell") else "in select"
            return False
        if name in ("optgroup", "option"):
            if self.current.ns == HTML_NS and self.current.name == "option":
                self.open.pop()
            self.reconstruct()
            self.insert(name, attrs)
            return False
        if name in ("rb", "rtc"):
            if self.in_scope("ruby"):
                self.gen_implied()
            self.insert(name, attrs)
            return False
        if name in ("rp", "rt"):
            if self.in_scope("ruby"):
                self.gen_implied("rtc")
            self.insert(name, attrs)
            return False
        if name in ("math", "svg"):
            self.reconstruct()
            ns = MATH_NS if name == "math" else SVG_NS
            el = Element(name, list(attrs), ns)
            self._insert_node(el)
            if not self_closing:
                self.open.append(el)
            return False
        if name in ("caption", "col", "colgroup", "frame", "head", "tbody", "td", "tfoot", "th", "thead", "tr"):
            return False
        self.reconstruct()
        self.insert(name, attrs)
        return False

    def _body_end(self, t):
        name = t[1]
        if name == "body":
            if self.in_scope("body"):
                self.mode = "after body"
            return False
        if name == "html":
            if self.in_scope("body"):
                self.mode = "after body"
                return True
            return False
        if name in BLOCK_END:
            if not self.in_scope(name):
                return False
            self.gen_implied()
            self.pop_until(name)
            return False
        if name == "form":
            node, self.form = self.form, None
            if node is None or not self.in_scope("form"):
                return False
            self.gen_implied()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i] is node:
                    del self.open[i]
                    break
            return False
        if name == "p":
            if not self.in_button_scope("p"):
                self.insert("p")
            self.close_p()
            return False
        if name == "li":
            if self.in_list_scope("li"):
                self.gen_implied("li")
                self.pop_until("li")
            return False
        if name in ("dd", "dt"):
            if self.in_scope(name):
                self.gen_implied(name)
                self.pop_until(name)
            return False
        if name in HEADINGS:
            if self.in_scope(HEADINGS):
                self.gen_implied()
                self.pop_until(HEADINGS)
            return False
        if name in FORMATTING:
            self.adoption(name)
            return False
        if name in ("applet", "marquee", "object"):
            if self.in_scope(name):
                self.gen_implied()
                self.pop_until(name)
                self.clear_afe_to_marker()
            return False
        if name == "br":
            return self._body_start(("start", "br", [], False))
        if name == "template":
            return self._in_head(t)
        self.any_other_end(name)
        return False

    # -- tables
    def _clear_to(self, names):
        while self.current.ns != HTML_NS or self.current.name not in names:
            self.open.pop()

    def _in_table(self, t):
        kind = t[0]
        cur = self.current
        if kind == "text":
            if cur.ns == HTML_NS and cur.name in TABLE_TARGETS:
                if t[1].strip(WS) == "":
                    self.insert_text(t[1])
                else:
                    self.foster = True
                    self._in_body(t)
                    self.foster = False
                return False
            return self._in_body(t)
        if kind == "start":
            name = t[1]
            if name == "caption":
                self._clear_to(("table", "template", "html"))
                self.afe.append(None)
                self.insert(name, t[2])
                self.mode = "in caption"
                return False
            if name == "colgroup":
                self._clear_to(("table", "template", "html"))
                self.insert(name, t[2])
                self.mode = "in column group"
                return False
            if name == "col":
                self._clear_to(("table", "template", "html"))
                self.insert("colgroup")
                self.mode = "in column group"
                return True
            if name in ("tbody", "tfoot", "thead"):
                self._clear_to(("table", "template", "html"))
                self.insert(name, t[2])
                self.mode = "in table body"
                return False
            if name in ("td", "th", "tr"):
                self._clear_to(("table", "template", "html"))
                self.insert("tbody")
                self.mode = "in table body"
                return True
            if name == "table":
                if not self.in_table_scope("table"):
                    return False
                self.pop_until("table")
                self.reset_mode()
                return True
            if name in ("style", "script", "template"):
                return self._in_head(t)
            if name == "input" and any(a == "type" and v.lower() == "hidden" for a, v in t[2]):
                self.insert_void(name, t[2])
                return False
            if name == "form":
                if self.form is None:
                    self.form = self.insert_void(name, t[2])
                return False
        elif kind == "end":
            name = t[1]
            if name == "table":
                if self.in_table_scope("table"):
                    self.pop_until("table")
                    self.reset_mode()
                return False
            if name in ("body", "caption", "col", "colgroup", "html", "tbody", "td", "tfoot", "th", "thead", "tr"):
                return False
            if name == "template":
                return self._in_head(t)
        elif kind == "doctype":
            return False
        self.foster = True
        self._in_body(t)
        self.foster = False
        return False

    def _in_caption(self, t):
        kind = t[0]
        name = t[1] if kind in ("start", "end") else None
        if kind == "end" and name == "caption" or (
            kind == "start" and name in ("caption", "col", "colgroup", "tbody", "td", "tfoot", "th", "thead", "tr")
        ) or (kind == "end" and name == "table"):
            if not self.in_table_scope("caption"):
                return False
            self.gen_implied()
            self.pop_until("caption")
            self.clear_afe_to_marker()
            self.mode = "in table"
            return not (kind == "end" and name == "caption")
        if kind == "end" and name in ("body", "col", "colgroup", "html", "tbody", "td", "tfoot", "th", "thead", "tr"):
            return False
        return self._in_body(t)

    def _in_column_group(self, t):
        kind = t[0]
        if kind == "text":
            ws, rest = self._split_ws(t[1])
            if ws:
                self.insert_text(ws)
            if not rest:
                return False
            t = ("text", rest)
        elif kind == "start" and t[1] == "col":
            self.insert_void("col", t[2])
            return False
        elif kind == "end" and t[1] == "colgroup":
            if self.current.name == "colgroup":
                self.open.pop()
                self.mode = "in table"
            return False
        elif kind == "end" and t[1] == "col":
            return False
        if self.current.name != "colgroup":
            return False
        self.open.pop()
        self.mode = "in table"
        self.process(t)
        return False

    def _in_table_body(self, t):
        kind = t[0]
        name = t[1] if kind in ("start", "end") else None
        if kind == "start" and name == "tr":
            self._clear_to(("tbody", "tfoot", "thead", "template", "html"))
            self.insert(name, t[2])
            self.mode = "in row"
            return False
        if kind == "start" and name in ("th", "td"):
            self._clear_to(("tbody", "tfoot", "thead", "template", "html"))
            self.insert("tr")
            self.mode = "in row"
            return True
        if kind == "end" and name in ("tbody", "tfoot", "thead"):
            if not self.in_table_scope(name):
                return False
            self._clear_to(("tbody", "tfoot", "thead", "template", "html"))
            self.open.pop()
            self.mode = "in table"
            return False
        if (kind == "start" and name in ("caption", "col", "colgroup", "tbody", "tfoot", "thead")) or (
            kind == "end" and name == "table"
        ):
            if not self.in_table_scope(("tbody", "thead", "tfoot")):
                return False
            self._clear_to(("tbody", "tfoot", "thead", "template", "html"))
            self.open.pop()
            self.mode = "in table"
            return True
        if kind == "end" and name in ("body", "caption", "col", "colgroup", "html", "td", "th", "tr"):
            return False
        return self._in_table(t)

    def _in_row(self, t):
        kind = t[0]
        name = t[1] if kind in ("start", "end") else None
        if kind == "start" and name in ("th", "td"):
            self._clear_to(("tr", "template", "html"))
            self.insert(name, t[2])
            self.mode = "in cell"
            self.afe.append(None)
            return False
        if kind == "end" and name == "tr":
            if not self.in_table_scope("tr"):
                return False
            self._clear_to(("tr", "template", "html"))
            self.open.pop()
            self.mode = "in table body"
            return False
        if (kind == "start" and name in ("caption", "col", "colgroup", "tbody", "tfoot", "thead", "tr")) or (
            kind == "end" and name == "table"
        ):
            if not self.in_table_scope("tr"):
                return False
            self._clear_to(("tr", "template", "html"))
            self.open.pop()
            self.mode = "in table body"
            return True
        if kind == "end" and name in ("tbody", "tfoot", "thead"):
            if not self.in_table_scope(name) or not self.in_table_scope("tr"):
                return False
            self._clear_to(("tr", "template", "html"))
            self.open.pop()
            self.mode = "in table body"
            return True
        if kind == "end" and name in ("body", "caption", "col", "colgroup", "html", "td", "th"):
            return False
        return self._in_table(t)

    def _close_cell(self):
        self.gen_implied()
        self.pop_until(("td", "th"))
        self.clear_afe_to_marker()
        self.mode = "in row"

    def _in_cell(self, t):
        kind = t[0]
        name = t[1] if kind in ("start", "end") else None
        if kind == "end" and name in ("td", "th"):
            if not self.in_table_scope(name):
                return False
            self._close_cell()
            return False
        if kind == "start" and name in ("caption", "col", "colgroup", "tbody", "td", "tfoot", "th", "thead", "tr"):
            if not self.in_table_scope(("td", "th")):
                return False
            self._close_cell()
            return True
        if kind == "end" and name in ("body", "caption", "col", "colgroup", "html"):
            return False
        if kind == "end" and name in ("table", "tbody", "tfoot", "thead", "tr"):
            if not self.in_table_scope(name):
                return False
            self._close_cell()
            return True
        return self._in_body(t)

    def _in_select(self, t):
        kind = t[0]
        if kind == "text":
            self.insert_text(t[1].replace("\x00", ""))
            return False
        if kind == "start":
            name = t[1]
            if name == "html":
                return self._in_body(t)
            if name == "option":
                if self.current.name == "option":
                    self.open.pop()
                self.insert(name, t[2])
                return False
            if name == "optgroup":
                if self.current.name == "option":
                    self.open.pop()
                if self.current.name == "optgroup":
                    self.open.pop()
                self.insert(name, t[2])
                return False
            if name == "hr":
                if self.current.name == "option":
                    self.open.pop()
                if self.current.name == "optgroup":
                    self.open.pop()
                self.insert_void(name, t[2])
                return False
            if name == "select":
                if self._in_scope("select", select=True):
                    self.pop_until("select")
                    self.reset_mode()
                return False
            if name in ("input", "keygen", "textarea"):
                if not self._in_scope("select", select=True):
                    return False
                self.pop_until("select")
                self.reset_mode()
                return True
            if name in ("script", "template"):
                return self._in_head(t)
            return False
        if kind == "end":
            name = t[1]
            if name == "optgroup":
                if (
                    self.current.name == "option"
                    and len(self.open) > 1
                    and self.open[-2].name == "optgroup"
                ):
                    self.open.pop()
                if self.current.name == "optgroup":
                    self.open.pop()
                return False
            if name == "option":
                if self.current.name == "option":
                    self.open.pop()
                return False
            if name == "select":
                if self._in_scope("select", select=True):
                    self.pop_until("select")
                    self.reset_mode()
                return False
            if name == "template":
                return self._in_head(t)
        return False

    def _in_select_in_table(self, t):
        kind = t[0]
        cells = ("caption", "table", "tbody", "tfoot", "thead", "tr", "td", "th")
        if kind == "start" and t[1] in cells:
            self.pop_until("select")
            self.reset_mode()
            return True
        if kind == "end" and t[1] in cells:
            if not self.in_table_scope(t[1]):
                return False
            self.pop_until("select")
            self.reset_mode()
            return True
        return self._in_select(t)

    def _after_body(self, t):
        kind = t[0]
        if kind == "text" and t[1].strip(WS) == "":
            return self._in_body(t)
        if kind == "doctype":
            return False
        if kind == "end" and t[1] == "html":
            self.mode = "after after body"
            return False
        if kind == "start" and t[1] == "html":
            return self._in_body(t)
        self.mode = "in body"
        return True

    def _after_after_body(self, t):
        kind = t[0]
        if kind == "doctype" or (kind == "text" and t[1].strip(WS) == ""):
            return self._in_body(t)
        if kind == "start" and t[1] == "html":
            return self._in_body(t)
        self.mode = "in body"
        return True


def parse(source: str) -> Document:
    """Parse a page into a tree of Element nodes and text strings."""
    builder = TreeBuilder(source)
    return builder.run()


# ------------------------------------------------------------ serialisation

RAW_SERIALISE = frozenset("style script xmp iframe noembed noframes plaintext noscript".split())


def _escape_text(s):
    return s.replace("&", "&amp;").replace("\xa0", "&nbsp;").replace("<", "&lt;").replace(">", "&gt;")


def _escape_attr(s):
    return s.replace("&", "&amp;").replace("\xa0", "&nbsp;").replace('"', "&quot;")


def to_html(doc: Document) -> str:
    out = []
    if doc.doctype is not None:
        out.append(f"<!DOCTYPE {doc.doctype}>")
    for child in doc.children:
        _emit(child, out)
    return "".join(out)


def _emit(root, out):
    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            out.append(node[0])
            continue
        if isinstance(node, str):
            out.append(node)
            continue
        parts = ["<", node.name]
        for k, v in node.attrs:
            parts.append(f' {k}="{_escape_attr(v)}"')
        parts.append(">")
        out.append("".join(parts))
        if node.ns == HTML_NS and node.name in VOID:
            continue
        stack.append((f"</{node.name}>",))
        raw = node.ns == HTML_NS and node.name in RAW_SERIALISE
        for child in reversed(node.children):
            if isinstance(child, str):
                stack.append((child if raw else _escape_text(child),))
            else:
                stack.append(child)


# ------------------------------------------------------------------- text

TEXT_EXCLUDED = frozenset(("script", "style", "noscript"))
BLOCKS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main nav ol p pre "
    "section summary table tbody td tfoot th thead title tr ul".split()
)


def visible_text(doc: Document, block_separator: str | None = None) -> str:
    """Concatenate text nodes in document order, skipping script, style and
    noscript content.  With ``block_separator`` set, that string is placed
    around block-level elements so adjacent paragraphs stay apart."""
    out = []
    stack = list(reversed(doc.children))
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            out.append(node)
            continue
        if isinstance(node, tuple):
            out.append(node[0])
            continue
        if node.ns == HTML_NS and node.name in TEXT_EXCLUDED:
            continue
        block = block_separator is not None and node.ns == HTML_NS and node.name in BLOCKS
        if block:
            out.append(block_separator)
            stack.append((block_separator,))
        stack.extend(reversed(node.children))
    return "".join(out)
