"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords. A small parser expands
each anchor to the boundaries of the candidate value and validates it, so text without anchors is never parsed.
All operations are projections, so they require no shuffle and also work on streaming DataFrames.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from foldwright.llm.corpus import make_text_udf, texts

Span = tuple[str, int, int]
LeftExpansion = Callable[[str, int, int], int | None]

_EMAIL_LOCAL_PART_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_MAX_LOOKBEHIND = 80


class _Parser(NamedTuple):
    """A detection rule for one kind of PII.

    ``right`` is a regex matched at an anchor; its optional ``item`` group captures the value without the prefix.
    ``left``, if set, searches backward for the start of the span.
    """

    kind: str
    anchors: tuple[str, ...]
    right: str
    valid: Callable[[str], bool] = bool
    left: LeftExpansion | None = None


def _find_local_part_start(text: str, floor: int, anchor: int) -> int | None:
    start = anchor
    while start > floor and text[start - 1] in _EMAIL_LOCAL_PART_CHARACTERS:
        start -= 1
    return start if start < anchor else None


def _preceded_by(pattern: str) -> LeftExpansion:
    prefix_regex = re.compile(rf"(?:{pattern})\Z")

    def find_start(text: str, floor: int, anchor: int) -> int | None:
        match = prefix_regex.search(text, max(floor, anchor - _MAX_LOOKBEHIND), anchor)
        return match.start() if match else None

    return find_start


def _digits(item: str) -> list[int]:
    return [int(character) for character in item if character in string.digits]


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda item: min_digits <= len(_digits(item)) <= max_digits


def _is_ipv4(item: str) -> bool:
    octets = [octet.lstrip("0") for octet in item.split(".")]
    return len(octets) == 4 and all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_ipv6(item: str) -> bool:
    try:
        ipaddress.IPv6Address(item)
    except ValueError:
        return False
    return len(item) >= 7 and bool(_digits(item))


def _is_card(item: str) -> bool:
    digits = _digits(item)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(item: str) -> bool:
    compact = item.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _make_keyword_parser(
    kind: str,
    keywords: tuple[str, ...],
    suffix_pattern: str,
    validator: Callable[[str], bool] = bool,
) -> _Parser:
    return _Parser(
        kind,
        keywords,
        rf"(?<![^\W_])(?i:{'|'.join(keywords)}){suffix_pattern}",
        validator,
    )


_LABEL_END = r"(?i:\x20(?:number|no\.?))?[\x20:#.]{1,4}"
_STREET_TYPES = (" Street", " Avenue", " Road", " Lane", " Boulevard", " Drive")
_PARSERS = (
    _Parser(
        "email",
        ("@",),
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        left=_find_local_part_start,
    ),
    _Parser("ip", tuple(string.digits), r"[0-9]++(?:(?:\.[0-9]++){3})?", _is_ipv4),
    _Parser("card", tuple(string.digits), r"[0-9]++(?:[\x20-][0-9]++)*", _is_card),
    _Parser(
        "phone", ("+",), r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count_validator(10, 15)
    ),
    _Parser(
        "masked_email",
        ("[at]", "(at)"),
        r"(?i)[\[(]at[\])]\x20?[a-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[a-z0-9-]++)+",
        left=_preceded_by(r"[A-Za-z0-9._%+-]+\x20?"),
    ),
    _Parser(
        "ipv6",
        (":",),
        r"(?i)(?:::?[0-9a-f]{1,4}\b){1,7}",
        _is_ipv6,
        _preceded_by(r"(?<![\w:])[0-9A-Fa-f]{1,4}"),
    ),
    _Parser("login", ("://",), r"://(?P<item>[^\s/:@]++:[^\s/@]++)@"),
    _Parser(
        "street",
        _STREET_TYPES,
        rf"(?:{'|'.join(_STREET_TYPES)})\b",
        left=_preceded_by(r"\b[0-9]{1,5}(?:\x20[A-Z][A-Za-z]+){1,3}"),
    ),
    _make_keyword_parser(
        "local_phone",
        ("telephone", "tel", "phone", "mobile", "fax"),
        rf"{_LABEL_END}(?P<item>\(?[0-9][\x20().0-9-]+[0-9])",
        _digit_count_validator(7, 15),
    ),
    _make_keyword_parser(
        "iban",
        ("iban",),
        rf"{_LABEL_END}(?P<item>[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[0-9]{{1,3}})?)\b",
        _is_iban,
    ),
    _make_keyword_parser(
        "account",
        ("account", "acct"),
        rf"{_LABEL_END}(?P<item>[0-9]++(?:-[0-9]++)*)\b",
        _digit_count_validator(6, 17),
    ),
    _make_keyword_parser(
        "ssn",
        ("ssn", "social security"),
        rf"{_LABEL_END}(?P<item>(?!000|666|9)[0-9]{{3}}-?(?!00)[0-9]{{2}}-?(?!0000)[0-9]{{4}})\b",
    ),
    _make_keyword_parser(
        "secret",
        ("token", "password", "secret", "api_key"),
        r"""["']?\x20?[:=]\x20?["']?(?P<item>[\w+/-]{8,})""",
        lambda item: bool(_digits(item)),
    ),
)
PII_KINDS = tuple(parser.kind for parser in _PARSERS)


class _PiiScanner:
    def __init__(self) -> None:
        self._patterns = [re.compile(parser.right) for parser in _PARSERS]
        parsers_by_anchor: dict[str, list[int]] = {}
        for parser_index, parser in enumerate(_PARSERS):
            for variant in {
                to_case(anchor)
                for anchor in parser.anchors
                for to_case in (str.lower, str.upper, str.title)
            }:
                parsers_by_anchor.setdefault(variant, []).append(parser_index)
        self._anchors = ahocorasick.Automaton()
        for variant, parser_indices in parsers_by_anchor.items():
            self._anchors.add_word(variant, (len(variant), parser_indices))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans. Each parser resumes after its last match, valid or not, to keep the scan linear."""
        matches, resume_offsets = [], [0] * len(_PARSERS)
        for anchor_end, (length, parser_indices) in self._anchors.iter(text):
            anchor = anchor_end + 1 - length
            for parser_index in parser_indices:
                parser = _PARSERS[parser_index]
                floor = resume_offsets[parser_index]
                match = (
                    self._patterns[parser_index].match(text, anchor)
                    if anchor >= floor
                    else None
                )
                if match is None:
                    continue
                start, end = match.span(match.lastgroup or 0)
                if parser.left and (start := parser.left(text, floor, anchor)) is None:
                    continue
                resume_offsets[parser_index] = end
                if parser.valid(text[start:end]):
                    matches.append((start, parser_index, end))
        return [
            (PII_KINDS[parser_index], start, end)
            for start, parser_index, end in sorted(matches)
        ]

    def redacted(self, text: str) -> str:
        parts, position = [], 0
        for kind, start, end in self.spans(text):
            if start >= position:
                parts += [text[position:start], f"<{kind.upper()}>"]
            position = max(position, end)
        return "".join([*parts, text[position:]])


def _make_scanner_factory(
    method: Callable[[_PiiScanner, str], object],
) -> Callable[[], Callable[[list[bytes]], list]]:
    def create_batch_scanner() -> Callable[[list[bytes]], list]:
        scanner = _PiiScanner()
        return lambda batch: [
            method(scanner, text.decode(errors="replace")) for text in batch
        ]

    return create_batch_scanner


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans``, a list of ``(kind, start, end)`` PII matches, for each input row.

    Offsets are zero-based code point indices, and ``end`` is exclusive. Spans are sorted by start, then in
    ``PII_KINDS`` order. Spans of the same kind never overlap, but spans of different kinds may. Null or empty text
    has no spans. Rows are processed independently, so null and duplicate ids do not affect the result.
    """
    spans = make_text_udf(
        _make_scanner_factory(_PiiScanner.spans),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return texts(docs).select("doc_id", spans.alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, merging overlapping spans."""
    return docs.withColumn(
        "text", make_text_udf(_make_scanner_factory(_PiiScanner.redacted), "string")
    )
