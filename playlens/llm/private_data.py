"""Personal data in texts, found from anchors: at-signs, plus signs, schemes and identifier cues.

An Aho-Corasick automaton reports the anchors in one pass. From each anchor a
small parser expands to the borders of the e-mail address, phone number, URL
with a user part, or account value, and validates it. Numbers without a cue
(IP addresses and payment cards) are read from runs of digits.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
import itertools
import re

from pyspark.sql import DataFrame

from playlens.llm.common import map_texts

#: The kinds with an exact definition, in the order in which spans with one start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that cues add: URLs that hold a user name, and values named as an identifier or secret.
ADDED_KINDS = ("address", "account")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")
CUES = ("account", "iban", "passport", "ssn", "password", "token", "secret", "api_key")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_USER_PART = re.compile(r"[^\s/@]++@[A-Za-z0-9.-]++(?::[0-9]++)?+[^\s\"'<>]*+")
_VALUE = re.compile(r"(?: number| no\.?)?\s{0,3}[:=#]\s{0,3}[\"']?([A-Za-z0-9][A-Za-z0-9_./+-]{5,})")
_NOT_DIGITS = re.compile(r"[^0-9]+")


@functools.cache
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, kind in [("@", "email"), ("+", "phone"), *((s, "address") for s in SCHEMES),
                       *((form, "account") for cue in CUES for form in {cue, cue.capitalize(), cue.upper()})]:
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data, by start and kind; positions count code points.

    Spans of one base kind don't overlap. Spans that cues add never replace a
    base span: one that lies inside a base span is left out.
    """
    spans, cued, email_end = [], [], 0
    for at, (kind, size) in _anchors().iter(text):
        if kind == "email":
            start = at
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                email_end = domain.end()
                spans.append(("email", start, email_end))
        elif kind == "phone":
            if (found := _PHONE.match(text, at)) and 9 <= len(_NOT_DIGITS.sub("", found[0])) <= 15:
                spans.append(("phone", at, found.end()))
        elif kind == "address":
            if found := _USER_PART.match(text, at + 1):
                cued.append((kind, at + 1 - size, found.end()))
        elif (found := _VALUE.match(text, at + 1)) and any(c.isdigit() for c in found[1]):
            cued.append((kind, found.start(1), found.end(1)))
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", found[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(("card", *found.span()))
    # How far the base spans reach that start up to each place: a cued span that ends before lies inside one.
    starts = sorted((start, end) for _, start, end in spans)
    reach = [0, *itertools.accumulate((end for _, end in starts), max)]
    spans += [c for c in dict.fromkeys(cued) if reach[bisect.bisect_right(starts, (c[1], len(text)))] < c[2]]
    return sorted(spans, key=lambda span: (span[1], (BASE_KINDS + ADDED_KINDS).index(span[0]), span[2]))


def find_private_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: every whole text's personal data; null and empty texts have none."""
    return map_texts(docs, "spans array<struct<kind:string,start:bigint,end:bigint>>", lambda: lambda text: (
        [dict(zip(("kind", "start", "end"), span, strict=True)) for span in find_spans(text.decode())],))


def mask_private_data(text: str) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in find_spans(text):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _report(text: bytes) -> tuple:
    spans = find_spans(text.decode())
    listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
    base = ",".join(item for item, span in zip(listed, spans, strict=True) if span[0] in BASE_KINDS)
    counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
    return *counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(listed)


def private_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of the base spans, and all spans as text.

    Every row is read for itself, repeated rows and null ids too.
    """
    columns = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    return map_texts(docs, columns, lambda: _report)
