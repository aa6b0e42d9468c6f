"""A narrow reader for simple text PDFs, called once per file on executors.

It handles what text-only manuals need: a classic cross-reference table and
trailer, a page tree of ``/Pages`` and ``/Page`` objects, content streams
that are plain or Flate-compressed, and single-byte text shown with ``Tj``,
``TJ``, ``'`` and ``"``. Anything else (cross-reference streams, encrypted
or truncated files, other filters) raises ``PdfError`` so the calling job
can record an error row for that file and carry on with the others.
"""

from __future__ import annotations

import re
import zlib


class PdfError(ValueError):
    pass


_WS = b" \t\r\n\x0c\x00"
_DELIM = b"()<>[]{}/%"
_ESCAPES = {ord("n"): b"\n", ord("r"): b"\r", ord("t"): b"\t", ord("b"): b"\b",
            ord("f"): b"\x0c", ord("("): b"(", ord(")"): b")", ord("\\"): b"\\"}


class Ref:
    __slots__ = ("num",)

    def __init__(self, num: int):
        self.num = num


class Name(str):
    pass


class Op(str):
    pass


class _Lexer:
    def __init__(self, data: bytes, pos: int = 0):
        self.d, self.p = data, pos

    def skip(self):
        d = self.d
        while self.p < len(d):
            c = d[self.p]
            if c in _WS:
                self.p += 1
            elif c == 0x25:  # % comment
                while self.p < len(d) and d[self.p] not in b"\r\n":
                    self.p += 1
            else:
                break

    def literal(self) -> bytes:
        d, out, depth = self.d, bytearray(), 1
        self.p += 1
        while True:
            if self.p >= len(d):
                raise PdfError("unterminated string")
            c = d[self.p]
            if c == 0x5C:  # backslash
                self.p += 1
                if self.p >= len(d):
                    raise PdfError("unterminated string")
                e = d[self.p]
                if e in _ESCAPES:
                    out += _ESCAPES[e]
                    self.p += 1
                elif 0x30 <= e <= 0x37:
                    j = self.p
                    while j < len(d) and j < self.p + 3 and 0x30 <= d[j] <= 0x37:
                        j += 1
                    out.append(int(d[self.p:j], 8) & 0xFF)
                    self.p = j
                elif e in b"\r\n":  # line continuation
                    self.p += 2 if d[self.p:self.p + 2] == b"\r\n" else 1
                else:
                    out.append(e)
                    self.p += 1
                continue
            if c == 0x28:
                depth += 1
            elif c == 0x29:
                depth -= 1
                if depth == 0:
                    self.p += 1
                    return bytes(out)
            out.append(c)
            self.p += 1

    def token(self):
        """Next object or operator; None at end of input."""
        self.skip()
        d = self.d
        if self.p >= len(d):
            return None
        c = d[self.p]
        if c == 0x28:
            return self.literal()
        if d.startswith(b"<<", self.p):
            self.p += 2
            out = {}
            while True:
                t = self.token()
                if t == Op(">>"):
                    return out
                if not isinstance(t, Name):
                    raise PdfError("bad dictionary")
                out[str(t)] = self.value()
        if d.startswith(b">>", self.p):
            self.p += 2
            return Op(">>")
        if c == 0x3C:  # hex string
            j = d.find(b">", self.p)
            if j < 0:
                raise PdfError("unterminated hex string")
            h = re.sub(rb"\s", b"", d[self.p + 1:j])
            self.p = j + 1
            return bytes.fromhex((h + b"0" if len(h) % 2 else h).decode("ascii"))
        if c == 0x5B:
            self.p += 1
            out = []
            while True:
                t = self.value()
                if t == Op("]"):
                    return out
                if t is None:
                    raise PdfError("unterminated array")
                out.append(t)
        if c == 0x5D:
            self.p += 1
            return Op("]")
        if c == 0x2F:
            j = self.p + 1
            while j < len(d) and d[j] not in _WS and d[j] not in _DELIM:
                j += 1
            name = d[self.p + 1:j].decode("latin-1")
            self.p = j
            return Name(name)
        j = self.p
        while j < len(d) and d[j] not in _WS and d[j] not in _DELIM:
            j += 1
        if j == self.p:
            self.p += 1
            return Op(chr(c))
        word = d[self.p:j].decode("latin-1")
        self.p = j
        try:
            return float(word) if "." in word else int(word)
        except ValueError:
            return Op(word)

    def value(self):
        """Like ``token`` but folds ``num gen R`` into a reference."""
        t = self.token()
        if isinstance(t, int):
            save = self.p
            t2 = self.token()
            if isinstance(t2, int):
                t3 = self.token()
                if t3 == Op("R"):
                    return Ref(t)
            self.p = save
        return t


class PdfDocument:
    def __init__(self, data: bytes):
        if not data.startswith(b"%PDF-"):
            raise PdfError("not a PDF file")
        self.data = data
        i = data.rfind(b"startxref")
        if i < 0:
            raise PdfError("no startxref (truncated file?)")
        m = re.match(rb"\s*(\d+)", data[i + 9:])
        if not m:
            raise PdfError("bad startxref")
        self.offsets = self._xref(int(m.group(1)))
        self.cache: dict[int, object] = {}

    def _xref(self, off: int) -> dict[int, int]:
        d = self.data
        if not d.startswith(b"xref", off):
            raise PdfError("cross-reference table not found")
        lx = _Lexer(d, off + 4)
        offsets: dict[int, int] = {}
        while True:
            lx.skip()
            if d.startswith(b"trailer", lx.p):
                lx.p += 7
                trailer = lx.value()
                if not isinstance(trailer, dict) or not isinstance(trailer.get("Root"), Ref):
                    raise PdfError("bad trailer")
                self.root = trailer["Root"]
                return offsets
            start, count = lx.token(), lx.token()
            if not isinstance(start, int) or not isinstance(count, int):
                raise PdfError("bad cross-reference table")
            for n in range(start, start + count):
                o, _g, kind = lx.token(), lx.token(), lx.token()
                if not isinstance(o, int) or kind not in (Op("n"), Op("f")):
                    raise PdfError("bad cross-reference entry")
                if kind == Op("n"):
                    offsets[n] = o
            if lx.p >= len(d):
                raise PdfError("no trailer")

    def obj(self, ref):
        if not isinstance(ref, Ref):
            return ref
        if ref.num in self.cache:
            return self.cache[ref.num]
        off = self.offsets.get(ref.num)
        if off is None or off >= len(self.data):
            raise PdfError(f"object {ref.num} missing")
        lx = _Lexer(self.data, off)
        num, _gen, kw = lx.token(), lx.token(), lx.token()
        if num != ref.num or kw != Op("obj"):
            raise PdfError(f"object {ref.num} not at its offset")
        val = lx.value()
        lx.skip()
        if isinstance(val, dict) and self.data.startswith(b"stream", lx.p):
            p = lx.p + 6
            if self.data.startswith(b"\r\n", p):
                p += 2
            elif self.data.startswith(b"\n", p):
                p += 1
            length = self.obj(val.get("Length"))
            if not isinstance(length, int) or p + length > len(self.data):
                raise PdfError(f"stream {ref.num} truncated")
            val = dict(val, _stream=self.data[p:p + length])
        self.cache[ref.num] = val
        return val

    def pages(self) -> list[dict]:
        """The page nodes of the page tree, in order."""
        cat = self.obj(self.root)
        if not isinstance(cat, dict):
            raise PdfError("bad catalog")
        out: list[dict] = []
        seen: set[int] = set()
        ahead = [cat.get("Pages")]
        while ahead:
            ref = ahead.pop()
            if isinstance(ref, Ref):
                if ref.num in seen:
                    raise PdfError("page tree cycle")
                seen.add(ref.num)
            node = self.obj(ref)
            kind = node.get("Type") if isinstance(node, dict) else None
            if kind == "Pages":
                kids = self.obj(node.get("Kids"))
                if not isinstance(kids, list):
                    raise PdfError("bad page tree kids")
                ahead += reversed(kids)
            elif kind == "Page":
                out.append(node)
            else:
                raise PdfError("bad page tree node")
        return out

    def content(self, page: dict) -> bytes:
        """A page's drawing instructions, without streams that cannot be decoded."""
        c = self.obj(page.get("Contents"))
        parts = c if isinstance(c, list) else ([] if c is None else [c])
        streams = [self.obj(p) for p in parts]
        if not all(isinstance(s, dict) and "_stream" in s for s in streams):
            raise PdfError("bad content stream")
        decoded = (_decoded(s["_stream"], self.obj(s.get("Filter"))) for s in streams)
        return b"\n".join(d for d in decoded if d is not None)


def _decoded(raw: bytes, filters) -> bytes | None:
    """A stream's data, or None for an unknown encoding or damaged data."""
    for f in filters if isinstance(filters, list) else [filters] if filters else []:
        try:
            raw = zlib.decompress(raw) if f == "FlateDecode" else None
        except zlib.error:
            raw = None
        if raw is None:
            return None
    return raw


def page_text(content: bytes) -> str:
    """Strings shown by a content stream, one line per text line."""
    lx = _Lexer(content)
    lines: list[str] = []
    cur: list[str] = []
    stack: list = []

    def newline():
        lines.append("".join(cur))
        cur.clear()

    while True:
        t = lx.value()
        if t is None:
            break
        if not isinstance(t, Op) or t in ("]",):
            stack.append(t)
            continue
        if t == "Tj" and stack and isinstance(stack[-1], bytes):
            cur.append(stack[-1].decode("latin-1"))
        elif t == "TJ" and stack and isinstance(stack[-1], list):
            cur.append("".join(x.decode("latin-1") for x in stack[-1] if isinstance(x, bytes)))
        elif t in ("'", '"') and stack and isinstance(stack[-1], bytes):
            if cur:
                newline()
            cur.append(stack[-1].decode("latin-1"))
        elif t in ("T*", "Td", "TD", "Tm", "ET"):
            if cur:
                newline()
        stack.clear()
    if cur:
        newline()
    return "\n".join(lines)


def page_contents(data: bytes | None) -> list[bytes]:
    """The drawing instructions of each page, in page-tree order."""
    if not data:
        raise PdfError("empty file")
    doc = PdfDocument(bytes(data))
    return [doc.content(p) for p in doc.pages()]


def read_pdf(data: bytes | None) -> list[str]:
    """Page texts of a PDF in page-tree order (blank pages give "")."""
    return [page_text(c) for c in page_contents(data)]
