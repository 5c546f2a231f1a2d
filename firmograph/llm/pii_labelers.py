"""Candidate PII span extraction and the labeling functions that vote on the candidates.

All patterns run in linear time on any input.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    "alice ana andreas anna anne antonio barbara camille carlos carmen charles claire daniel david "
    "elena elizabeth emily emma francisco george hans isabel jacques james jane javier jean "
    "jennifer john josé joseph juan julia karl klaus laura linda louis lucía luis manuel maria "
    "maría marie mary michael michel monika nicolas patricia paul peter petra philippe pierre "
    "richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang".split()
)
SURNAMES = frozenset(
    "anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía "
    "gómez gonzález hoffmann johnson jones laurent lefebvre leroy lópez martin martínez meyer "
    "miller moore moreau müller pérez petit rodríguez sánchez schmidt schneider schulz smith "
    "taylor wagner weber williams wilson".split()
)
# Street types, and words found in organisation and place names.
STREET_WORDS = frozenset(
    "allee ave avenida avenue boulevard calle chemin drive lane paseo platz rd road rue st straße "
    "strasse street weg".split()
)
INSTITUTION_WORDS = frozenset(
    "airport bank city college company corporation foundation gmbh hospital hotel inc institute "
    "licence license ltd museum park prize public river school software university".split()
)
# Keywords that precede each kind of PII, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": {"contact", "correo", "courriel", "email", "mail", "write"},
    "ip": {"client", "ip", "login", "visitor"},
    "card": {"amex", "card", "carte", "kreditkarte", "mastercard", "tarjeta", "visa"},
    "phone": {
        "call",
        "fax",
        "handy",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    },
    "name": {
        "dear",
        "dr",
        "frau",
        "herr",
        "madame",
        "monsieur",
        "mr",
        "mrs",
        "ms",
        "name",
    }
    | {"prof", "señor", "señora", "signed", "sincerely", "sr", "sra"},
    "address": {
        "address",
        "adresse",
        "dirección",
        "habite",
        "lives",
        "resides",
        "vive",
        "wohnt",
    },
    "account": {"account", "card", "compte", "cuenta", "iban", "konto", "passport"},
    "ssn": {"security", "ssn", "taxpayer"},
    "birthdate": {
        "birth",
        "birthday",
        "born",
        "dob",
        "geboren",
        "nacida",
        "nacido",
        "né",
        "née",
    },
}
CONTEXT_KEYWORDS |= {
    "tel": CONTEXT_KEYWORDS["phone"],
    "mailbox": CONTEXT_KEYWORDS["email"],
}
NON_PII_KEYWORDS = frozenset(
    "build doi error invoice isbn model order page part price release serial sku timestamp total "
    "tracking version".split()
)

BASE_KINDS = ("email", "ip", "card", "phone")

# The optional groups consume a non-matching run once instead of rescanning it at every character.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")

_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}+"
_AFTER_TITLE = r"(?:(?<=[DMS]r|Ms)\.|(?<=Mrs|Sra)\.|(?<=Prof)\.)?"
_NAME = re.compile(
    rf"[A-ZÀ-ÖØ-Þ](?<!\w.)[a-zß-öø-ÿ]{{1,30}}+{_AFTER_TITLE}(?:[ -]{_CAPITALISED}){{1,4}}\b"
)
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
)
_NUMERIC_PII = re.compile(
    r"(?<![\w.+-])(?:"
    r"(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})"
    r"|(?P<birthdate>[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})"
    r"|(?P<account>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
    r"|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{8,19})"
    r"|(?P<tel>\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){2,4}|0[0-9]{2,4}[ /-][0-9]{6,8})"
    rf"|(?P<address>[0-9]{{1,5}},?(?: rue(?: d[eu](?: la)?)?)?(?: {_CAPITALISED}){{1,4}}"
    rf"|(?:(?:Calle|Avenida|Paseo) )?{_CAPITALISED} [0-9]{{1,3}}(?![ ,]*+[A-Z0-9]))"
    r")(?!\w|[./-][0-9])"
)
_STRICT_FORMATS = {
    "email": r".+\.[A-Za-z]{2,}",
    "mailbox": r".+\b[A-Za-z]{2,6}",
    "ip": r"[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}",
    "card": r"[3-6].+",
    "phone": r"\+[1-9].+",
    "ssn": r"(?!000|666|9)...-(?!00)..-(?!0000)....",
    "account": r"[A-Z].+|[0-9]{4}(?:[ -]?[0-9]{4}){3}",
    "tel": r"(?:\([0-9]{3}\) |[0-9]{3}-)[0-9]{3}-[0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}",
}


class Candidate(NamedTuple):
    """A candidate span with code point offsets and its lowercased ``words`` and context words."""

    kind: str
    start: int
    end: int
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the leftmost matches of each base kind that pass validation, sorted by start."""
    matches = []
    if "@" in text:
        matches += [("email", match) for match in _EMAIL.finditer(text) if match[1]]
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            octets = (octet.lstrip("0") for octet in match[0].split("."))
            if match[1] and all((len(octet), octet) <= (3, "255") for octet in octets):
                matches.append(("ip", match))
        for match in _CARD.finditer(text):
            if 14 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(
                digits
            ):
                matches.append(("card", match))
        matches += [
            ("phone", m)
            for m in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(m[0])) <= 15
        ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def _propose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    if "at]" in text or "at)" in text:
        yield from (
            ("mailbox", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    if _DIGIT.search(text):
        yield from (
            (match.lastgroup, *match.span()) for match in _NUMERIC_PII.finditer(text)
        )
    for match in _NAME.finditer(text):
        # Start the span at a known given name if there is one, otherwise after any title.
        words = list(_LETTERS.finditer(text, *match.span()))
        given_names = [word for word in words[:-1] if word[0].lower() in GIVEN_NAMES]
        non_titles = [
            word for word in words if word[0].lower() not in CONTEXT_KEYWORDS["name"]
        ]
        if non_titles:
            yield "name", (given_names or non_titles)[0].start(), match.end()


def find_candidate_spans(text: str) -> list[Candidate]:
    """Return base spans plus proposed spans that overlap none already selected, sorted by start."""
    spans = find_base_spans(text)
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    for kind, start, end in _propose_spans(text):
        if covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            spans.append((kind, start, end))

    def tokenize(start: int, end: int) -> list[str]:
        return _LETTERS.findall(text[max(start, 0) : end].lower())

    return [
        Candidate(
            *(kind, start, end, text[start:end]),
            *(
                tokenize(start, end),
                tokenize(start - 32, start)[-3:],
                tokenize(end, end + 24)[:1],
            ),
        )
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


def _matches_strict_format(span: Candidate) -> bool:
    pattern = _STRICT_FORMATS.get(span.kind)
    return bool(pattern and re.fullmatch(pattern, span.value))


def _has_valid_checksum(span: Candidate) -> bool:
    if span.kind == "account" and span.value[0].isalpha():
        iban = span.value.replace(" ", "")
        return (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    return span.kind == "card" and passes_luhn(_extract_digits(span.value))


def _is_placeholder(span: Candidate) -> bool:
    parts = span.words if span.kind == "name" else _extract_digits(span.value)[1:]
    return len(set(parts)) == 1 and len(parts) > (1 if span.kind == "name" else 5)


def _has_street_word(span: Candidate) -> bool:
    suffixes = ("allee", "gasse", "platz", "straße", "strasse", "weg")
    is_street_word = (
        word in STREET_WORDS or word.endswith(suffixes) for word in span.words
    )
    return span.kind == "address" and any(is_street_word)


class Labeler(NamedTuple):
    """A labeling function that votes PII (1) or non-PII (-1) if it ``applies``, or abstains."""

    name: str
    vote: int
    applies: Callable[[Candidate], bool]


LABELERS = (
    Labeler("regex_strict_format", 1, _matches_strict_format),
    Labeler("regex_checksum", 1, _has_valid_checksum),
    Labeler("regex_filler", -1, _is_placeholder),
    Labeler(
        "gazetteer_given_name",
        1,
        lambda s: s.kind == "name" and s.words[0] in GIVEN_NAMES,
    ),
    Labeler(
        "gazetteer_surname", 1, lambda s: s.kind == "name" and s.words[-1] in SURNAMES
    ),
    Labeler("gazetteer_street", 1, _has_street_word),
    Labeler(
        "gazetteer_institution", -1, lambda s: not INSTITUTION_WORDS.isdisjoint(s.words)
    ),
    Labeler(
        "context_cue", 1, lambda s: not CONTEXT_KEYWORDS[s.kind].isdisjoint(s.before)
    ),
    Labeler(
        "context_impersonal",
        -1,
        lambda s: not NON_PII_KEYWORDS.isdisjoint(s.before[-2:]),
    ),
)


def vote_bitmask(span: Candidate) -> int:
    """Return a bitmask with one bit set for each labeler that votes on the span."""
    return sum(
        1 << bit for bit, labeler in enumerate(LABELERS) if labeler.applies(span)
    )
