"""Personal data (PII) detection and redaction using anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, digits, URL schemes, and context keywords
such as "account" or "password". Small deterministic parsers expand each anchor to the entity's boundaries
and validate it. Text without anchors is never parsed, and each parser skips anchors it has already consumed.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from indexloom.llm.rows import sanitize_text, expand_struct_fields
from indexloom.llm.workers import make_arrow_udf

# PII kinds that have a fixed definition and need no context keyword.
BASE_KINDS = ("email", "ip", "card", "phone")

_SPANS_TYPE = "ARRAY<STRUCT<kind STRING, start INT, end INT>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

_ALPHANUMERIC = string.ascii_lowercase + string.digits
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC + "._%+-"
_LUHN_DOUBLED_DIGITS = str.maketrans(string.digits, "0246813579")

# Separator between a context keyword and its value, as in 'account no. 123' or '"ssn": "123"'.
_LABEL = r"(?:[ _]?(?:number|no|nr|id)\b)?[\"' .:=#]{1,6}"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and sum(map(int, digits[::2] + digits[1::2].translate(_LUHN_DOUBLED_DIGITS)))
        % 10
        == 0
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(re.findall("[0-9a-f]+", value)) >= 3 and bool(_digits(value))


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    if not re.fullmatch("[a-z]{2}[0-9]{2}[a-z0-9]{11,30}", compact):
        return False
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_private_url(value: str) -> bool:
    return bool(
        re.match(r"[^:]*://[^/?#]*@", value)
        or re.search(r"[?&_](?:token|key|password|secret|email)=", value)
    )


@dataclass(frozen=True)
class _Parser:
    """Parser for one kind of PII entity, triggered by its anchors.

    Scans left over the characters in ``before``, then matches the ``after`` pattern from the start of the
    anchor, or from its end if the anchor is a context keyword (``cued``). The entity ends where the ``item``
    capture group ends. A match without that group is skipped entirely.
    """

    kind: str
    anchors: Sequence[str]
    after: str
    is_valid: Callable[[str], object] = bool
    before: str = ""
    needs_before: bool = False
    cued: bool = False

    @cached_property
    def _after(self) -> re.Pattern:
        return re.compile(self.after)

    def read(
        self, text: str, anchor_start: int, anchor_end: int, min_start: int
    ) -> tuple[tuple[int, int] | None, int]:
        """Return the valid span at an anchor, if any, and the resume offset. Spans never start before ``min_start``."""
        if self.cued and anchor_start and text[anchor_start - 1] in _ALPHANUMERIC:
            return None, min_start
        start = anchor_start
        while start > min_start and text[start - 1] in self.before:
            start -= 1
        if self.needs_before and start == anchor_start:
            return None, min_start
        match = self._after.match(text, anchor_end if self.cued else anchor_start)
        if not match or match["item"] is None:
            return None, match.end() if match else min_start
        start = match.start("item") if self.cued else start
        end = match.end("item")
        return (start, end) if self.is_valid(text[start:end]) else None, end


# Anchors and patterns are lowercase. Spans with the same start offset are returned in this order.
_PARSERS = (
    _Parser(
        "email",
        "@",
        r"@(?P<item>[a-z0-9-]+(?:\.[a-z0-9-]+)+)",
        before=_EMAIL_LOCAL_CHARS,
        needs_before=True,
    ),
    _Parser("ip", string.digits, r"[0-9]+(?P<item>(?:\.[0-9]+){3})?", _is_ip),
    _Parser("card", string.digits, r"(?P<item>[0-9]+(?:[ -][0-9]+)*)", _is_card),
    _Parser(
        "phone",
        "+",
        r"(?P<item>\+[0-9][ ().0-9-]+[0-9])",
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
    _Parser(
        "mailbox",
        ("[at]", "(at)", " [at] ", " (at) "),
        rf" ?[\[(]at[\])] ?(?P<item>[a-z0-9-]+(?:{_OBFUSCATED_DOT}[a-z0-9-]+)+)",
        before=_EMAIL_LOCAL_CHARS,
        needs_before=True,
    ),
    _Parser(
        "url",
        ("://",),
        r"://(?P<item>[^\s<>\"']*[^\s<>\"'.,;:!?)\]])",
        _is_private_url,
        before=_ALPHANUMERIC + "+",
        needs_before=True,
    ),
    _Parser(
        "ipv6", ":", r"(?P<item>[0-9a-z:]*[0-9a-z])|:+", _is_ipv6, before=_ALPHANUMERIC
    ),
    _Parser(
        "iban",
        string.digits,
        r"(?P<item>[0-9]{2} ?[a-z0-9]{4,30}\b(?: (?=[a-z]{0,3}[0-9])[a-z0-9]{1,4}\b){0,7})|[a-z0-9]+",
        _is_iban,
        before=_ALPHANUMERIC,
        needs_before=True,
    ),
    _Parser(
        "key",
        ("akia", "ghp_", "sk_live_", "xoxb-"),
        r"\b(?P<item>[a-z0-9_-]{20,})",
        _digits,
    ),
    _Parser(
        "tel",
        ("tel", "phone", "telephone", "mobile", "fax"),
        _LABEL + r"(?P<item>\(?[0-9][ ()./0-9-]{5,20}[0-9])",
        lambda value: 7 <= len(_digits(value)) <= 15,
        cued=True,
    ),
    _Parser(
        "ssn",
        ("ssn", "social security"),
        _LABEL
        + r"(?P<item>(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4})(?![0-9])",
        cued=True,
    ),
    _Parser(
        "account",
        ("account", "acct", "passport", "routing"),
        _LABEL + r"(?P<item>[a-z]{0,3}[0-9][0-9-]{4,22}[0-9])\b",
        lambda value: 6 <= len(_digits(value)) <= 17,
        cued=True,
    ),
    _Parser(
        "secret",
        (
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
            "secret_key",
        ),
        r"[\"']? ?[:=] ?[\"']?(?P<item>[^\s\"'&,;]{8,})",
        _digits,
        cued=True,
    ),
)


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for index, parser in enumerate(_PARSERS):
        for anchor in parser.anchors:
            parsers_by_anchor[anchor].append(index)
    automaton = ahocorasick.Automaton()
    for anchor, parser_indices in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parser_indices))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each PII entity, in code points, sorted by start and then parser order."""
    # Map each code point to one lowercase ASCII character to preserve offsets.
    normalized = text.encode("ascii", "replace").lower().decode()
    min_starts = [0] * len(_PARSERS)
    matches = []
    for last_pos, (length, parser_indices) in _build_anchor_automaton().iter(
        normalized
    ):
        anchor_start = last_pos + 1 - length
        for index in parser_indices:
            if anchor_start >= min_starts[index]:
                span, min_starts[index] = _PARSERS[index].read(
                    normalized, anchor_start, last_pos + 1, min_starts[index]
                )
                if span:
                    matches.append((span[0], index, span[1]))
    return [(_PARSERS[index].kind, start, end) for start, index, end in sorted(matches)]


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(map(personal_spans, texts.to_pylist()), _ARROW_SPANS_TYPE)], ["spans"]
    )


def _redact_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_mask_spans(text, personal_spans(text)) for text in texts.to_pylist()],
        pa.string(),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and exclusive ``end`` of each PII entity, in code points.

    The base kinds are ``email``, ``ip`` (octets up to 255), ``card`` (12 to 19 digits that pass the Luhn
    check) and ``phone`` (a plus sign and 9 to 15 digits). Additional kinds are ``mailbox`` (an email address
    with an obfuscated at-sign), ``url`` (only with credentials), ``ipv6``, ``iban`` (checksum-validated) and
    ``key`` (an access key with a known prefix). ``tel``, ``ssn``, ``account`` and ``secret`` are detected only
    after a context keyword. Spans of the same kind are leftmost matches and never overlap; spans of
    different kinds may overlap.

    Null and empty texts have no spans. Rows are processed independently, so duplicate rows and ids do not
    affect the result.
    """
    find_spans_udf = make_arrow_udf(
        docs.sparkSession, _find_spans_batch, f"spans {_SPANS_TYPE}"
    )
    return expand_struct_fields(docs, find_spans_udf(sanitize_text()), ["spans"])


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders like ``[EMAIL]``, merging overlaps. Null text becomes empty."""
    return docs.withColumn(
        "text",
        make_arrow_udf(docs.sparkSession, _redact_batch, "STRING")(sanitize_text()),
    )
