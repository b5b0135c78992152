"""Base regex patterns, candidate segment generation and feature extraction for the PII tagger."""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corpusfreq.llm.arrays import offsets_to_row_indices
from corpusfreq.llm.characters import BLANK, CAPITAL, LOWER, NO_LETTER, Characters
from corpusfreq.llm.checksums import is_iban, passes_luhn
from corpusfreq.llm.spans import Span

MAX_ENTITY_TOKENS = 14
CONTEXT_CHARS = 32
CONTEXT_TOKENS = 4

# Lexicons in four languages: common given names, and words that precede or are part of an entity.
GIVEN_NAMES = """
    Alice Andrew Antonio Barbara Carlos Carmen Catherine Charles Daniel David Elizabeth Emily Emma
    Francisco George Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph
    Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Manuel Margaret Maria Marie Mary Matthew
    Michael Michel Monika Nathalie Nicolas Olivia Pablo Patricia Paul Peter Philippe Pierre Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)
STREET_TYPES = "Street Avenue Road Lane Drive Boulevard Ave Rd Blvd".split()
STREET_PREFIXES = "rue avenue Calle Avenida".split()
STREET_ENDINGS = ("straße", "strasse", "weg", "platz", "gasse")
NAME_CUES = ("name is ", "Name: ", "Name ist ", "m'appelle ", "me llamo ")
CUE_WORDS = {
    "phone": "phone tel telefon téléphone teléfono call fax mobile",
    "birth": "born birth birthday dob geboren né née nacido nacida",
    "ssn": "ssn security",
    "naming": "name appelle llamo",
    "other": "version isbn order invoice page chapter",
    "at": "at",
    "dot": "dot",
}
# Lexicons for classifying runs of capitalized words: greetings, name particles, words capitalized
# only at the start of a sentence, and suffixes of non-person names such as organizations or places.
GREETINGS = (
    "Dear Hello Hi Hallo Liebe Lieber Bonjour Cher Chère Hola Estimado Estimada".split()
)
PARTICLES = "al bin da de del di dos du el ibn van von".split()
ARTICLES = "den der la los".split()
COMMON_WORDS = """
    about after all also and as ask before but by contact email for from he her his how if in it
    its mail meet my new not of on or our please see she so tell thank thanks that the their then
    there these they this to today we what when where while who why with write yes yesterday you
    your aber auch das dem den der die ein eine für ich im mit sie und wir avec dans elle et il je
    la le les mais nous pour un une vous con el en las los para pero por una
""".split()
NON_PERSON_WORDS = """
    Act Agency Agreement Airport Association Bank Bridge Center Centre City College Committee
    Company Corp Corporation Council County Court Department Foundation GmbH Group Hospital Hotel
    Inc Institute Island Kingdom Lake Library Licence License Ltd Ministry Mountain Museum Ocean
    Office Policy Project Republic River School Sea Service Society Software States Station System
    Union University Valley
""".split()

_WORD_CLASS = {
    **{
        variant: kind
        for kind, words in CUE_WORDS.items()
        for word in words.split()
        for variant in (word, word.title(), word.upper())
    },
    **dict.fromkeys(GIVEN_NAMES, "given"),
    **dict.fromkeys(TITLES, "title"),
    **dict.fromkeys(STREET_TYPES, "street"),
    **dict.fromkeys(STREET_PREFIXES, "rue"),
}
_NAME_CLASS = {
    **dict.fromkeys(map(str.title, COMMON_WORDS), "ordinary"),
    **dict.fromkeys(map(str.upper, COMMON_WORDS), "ORDINARY"),
    **dict.fromkeys([*NON_PERSON_WORDS, *map(str.upper, NON_PERSON_WORDS)], "thing"),
    **dict.fromkeys(GIVEN_NAMES, "proper"),
    **dict.fromkeys(GREETINGS, "greeting"),
    **dict.fromkeys(PARTICLES, "particle"),
}

# For regex matching, each token is encoded as one role character: x = number, @ or spelled-out dot,
# t = title or name cue, C = capitalized word, I = initial, p = particle, d = article, a = "at",
# w = other word with no leading space, - . ] = punctuation of that type, _ = anything else.
_ROLES = {
    **dict.fromkeys(PARTICLES, "p"),
    **dict.fromkeys(ARTICLES, "d"),
    "at": "a",
    "AT": "a",
}
_JOINED_ROLES = {**dict.fromkeys("-'’", "-"), **dict.fromkeys("])}>", "]"), ".": "."}
_SPELLED_AT = re.compile(r"a(?=\]|[_C](?:-w)*\.[wp])")
_HYPHENATED = re.compile("[-w]*")
_CAPITALIZED_RUN = re.compile(r"[CI](?:(?:-|(?<=I)\.|p[-d]?)?[CI]|-w)*")
_ANCHOR = re.compile(rf"([xt]+)|{_CAPITALIZED_RUN.pattern}")
_TOKEN_PATTERN = re.compile(r"\s*(?:[^\W_]+|\S)")
_DIGIT = re.compile("[0-9]")
_IBAN = re.compile("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


def _extract_digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


# Maps each entity type to a regex (group 1 captures the entity) and a validator. If no match starts
# at the beginning of a run, none starts inside it; consuming the run keeps the scan linear.
_BASE_PATTERNS = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (re.compile(r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+"), _is_ip),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])+)"), _is_card),
    "phone": (
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
BASE_KINDS = tuple(_BASE_PATTERNS)
KINDS = (*BASE_KINDS, "person", "address", "birth_date", "national_id", "iban")


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the valid leftmost matches of each base pattern. Rejected matches are not rescanned."""
    has_digit = any(digit in text for digit in "0123456789")
    for kind, (pattern, is_valid) in _BASE_PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            for match in pattern.finditer(text):
                if match[1] and is_valid(match[1]):
                    yield Span(kind, *match.span(), True)


class TokenForm(NamedTuple):
    """The token-level features used by the tagger. ``usage`` refines ``shape`` for name tokens."""

    gap: str
    shape: str
    usage: str
    role: str


_START = TokenForm("", "^", "^", "_")
_END = TokenForm("", "$", "$", "_")
_PLAIN_WORD_FORM = TokenForm(" ", "a", "a", "_")
_LEXICON_WORDS = frozenset([*_WORD_CLASS, *_NAME_CLASS, *_ROLES])


def form_of(piece: str, ordinary: Container[str] = ()) -> TokenForm:
    """Compute the form of a token with leading whitespace, given common words in ``ordinary``."""
    token = piece.lstrip()
    gap = "\n" if "\n" in piece else " " * (token != piece)
    if (
        gap == " "
        and token.islower()
        and token.isalpha()
        and token not in _LEXICON_WORDS
    ):
        return _PLAIN_WORD_FORM
    shape = usage = _shape(token)
    if "9" in shape or shape in ("@", "dot"):
        role = "x"
    elif shape in ("title", "naming"):
        role = "t"
    elif token in _ROLES:
        role = _ROLES[token]
    elif token[0].istitle() and token.isalpha():
        role = "C"
        is_common = token.lower() in ordinary or shape in CUE_WORDS
        if len(token) == 1:
            role = usage = "I"
        elif token.isupper():
            usage = "ORDINARY" if is_common else "PROPER"
        elif shape != "street":
            usage = "ordinary" if is_common else "proper"
    else:
        role = "_" if gap else "w" if token.isalpha() else _JOINED_ROLES.get(token, "_")
    return TokenForm(gap, shape, _NAME_CLASS.get(token, usage), role)


class Excerpt(NamedTuple):
    """A ``text`` snippet at character ``offset``, with a window over tokens ``[start, end)``."""

    text: str
    offset: int
    start: int
    end: int


class Tokens:
    """A tokenized text and its candidates: single-line segments that could be an entity.

    Candidates are runs of capitalized words and their subspans, segments containing a digit, an
    at-sign or a spelled-out "at" or "dot", and segments following a title or name cue.
    """

    def __init__(
        self, text: str, get_form: Callable[[str], TokenForm] = form_of
    ) -> None:
        pieces = _TOKEN_PATTERN.findall(text.rstrip())
        forms = list(map(get_form, pieces))
        roles = "".join([form.role for form in forms])
        self._fill(text, list(accumulate(map(len, pieces))), forms, roles)

    @classmethod
    def of_all(
        cls, texts: list[str], get_form: Callable[[str], TokenForm] = form_of
    ) -> Iterator[Tokens]:
        """Tokenize a batch without creating Python strings for plain words (most tokens)."""
        chars = Characters(texts)
        bounds = np.searchsorted(chars.starts, chars.offsets)
        offsets = chars.offsets[offsets_to_row_indices(bounds)]
        gap_starts = np.maximum(np.append(0, chars.ends)[:-1], offsets)
        pieces = chars.strings(gap_starts, chars.ends)
        needs_lookup = chars.holds & (NO_LETTER | CAPITAL | LOWER) != LOWER
        needs_lookup |= (chars.starts != gap_starts + 1) | (
            chars.kinds[gap_starts] & BLANK == 0
        )
        needs_lookup |= np.asarray(
            pc.is_in(pieces, pa.array([f" {word}" for word in _LEXICON_WORDS]))
        )
        encoded = pieces.filter(needs_lookup).dictionary_encode()
        form_ids = np.zeros(len(pieces), np.intp)
        form_ids[needs_lookup] = encoded.indices.to_numpy() + 1
        form_table = [
            _PLAIN_WORD_FORM,
            *map(get_form, encoded.dictionary.to_numpy(zero_copy_only=False)),
        ]
        forms = np.fromiter(form_table, object)[form_ids]
        roles = np.frombuffer(
            "".join([form.role for form in form_table]).encode(), np.uint8
        )
        roles = roles[form_ids].tobytes().decode()
        ends = chars.ends - offsets
        for text, (first, end) in zip(texts, pairwise(bounds.tolist())):
            tokens = cls.__new__(cls)
            token_slice = slice(first, end)
            tokens._fill(
                text,
                ends[token_slice].tolist(),
                forms[token_slice].tolist(),
                roles[token_slice],
            )
            yield tokens

    def __len__(self) -> int:
        return len(self._roles)

    def bounds(self, first: int, end: int) -> tuple[int, int]:
        """Return the start and end character offsets of the token range ``[first, end)``."""
        (piece,) = self._pieces(first, first + 1)
        return self._cuts[first + 1] - len(piece.lstrip()), self._cuts[end]

    def has_capitalized_phrase(self) -> bool:
        return any(len(run) > 1 for run in _CAPITALIZED_RUN.findall(self._roles))

    def windows(self) -> list[tuple[int, int]]:
        """Return token ranges covering all candidates, each ending in a non-candidate token.

        That token cannot be labeled, so decoding the windows is equivalent to decoding the text.
        """
        ranges, n_tokens = [], len(self)
        for match in _ANCHOR.finditer(self._roles):
            start, end = match.span()
            if match[1]:
                start = max(start - MAX_ENTITY_TOKENS + 1, 0)
                end = end + MAX_ENTITY_TOKENS + 1
            end = end + 1 if end < n_tokens else n_tokens
            while ranges and ranges[-1][1] > start:
                previous = ranges.pop()
                start = min(start, previous[0])
                end = max(end, previous[1])
            ranges.append((start, end))
        return ranges

    def proper_words(self, start: int, end: int) -> list[str]:
        """Return a window's tokens, lowercased, whose form would change if they were common words."""
        forms = self._padded[start + CONTEXT_TOKENS : end + CONTEXT_TOKENS]
        return [
            piece.lstrip().lower()
            for piece, form in zip(self._pieces(start, end), forms)
            if form.usage in ("proper", "PROPER") and form.shape != "given"
        ]

    def excerpt(self, start: int, end: int) -> Excerpt:
        """Extract a window with the context its features need, including a domain after "at"."""
        first = max(start - CONTEXT_TOKENS, 0)
        stop = min(_HYPHENATED.match(self._roles, end).end() + 2, len(self))
        offset = self._cuts[first]
        return Excerpt(
            self._text[offset : self._cuts[stop]], offset, start - first, end - first
        )

    def signature(self, start: int, end: int) -> tuple[TokenForm, ...] | None:
        """Return a cache key for a window's candidates, or None if check digits may affect them."""
        if "x" in self._roles[start:end]:
            return None
        return self._padded[start : end + CONTEXT_TOKENS + 1]

    def candidates(self, start: int, end: int) -> Iterator[list[tuple[int, list[str]]]]:
        """For each token in a window, yield the candidates ending at it and their features."""
        roles = self._roles
        context = self._padded[start : end + CONTEXT_TOKENS + 1]
        pieces = self._pieces(start, end)
        forms = context[CONTEXT_TOKENS:]
        padded_shapes = [form.shape for form in context]
        shapes = padded_shapes[CONTEXT_TOKENS:]
        spaced_shapes = [" " * bool(form.gap) + form.shape for form in forms]
        start_features = [
            [
                f"first={shapes[i]}",
                f"before={padded_shapes[i + 3]}{spaced_shapes[i]}",
                f"two before={padded_shapes[i + 2]} {padded_shapes[i + 3]}",
                *(
                    f"cue={cue}"
                    for cue in dict.fromkeys(padded_shapes[i : i + 4])
                    if cue in CUE_WORDS
                ),
            ]
            for i in range(len(pieces))
        ]
        for last, piece in enumerate(pieces):
            segments = []
            has_trigger = False
            next_shape = spaced_shapes[last + 1]
            end_features = [
                f"last={shapes[last]}",
                f"after={next_shape}",
                f"edge={shapes[last]}{next_shape}",
            ]
            max_length = min(MAX_ENTITY_TOKENS, last + 1) if piece[-1].isalnum() else 0
            may_end_run = roles[start + last] in "CIw"
            for first in range(last, last - max_length, -1):
                shape = shapes[first]
                has_trigger |= roles[start + first] == "x"
                follows_name_cue = "t" in (
                    context[first + 2].role,
                    context[first + 3].role,
                )
                is_run = may_end_run and _CAPITALIZED_RUN.fullmatch(
                    roles, start + first, start + last + 1
                )
                if (
                    is_run
                    or (has_trigger or follows_name_cue)
                    and (shape.isalnum() or shape in "+(")
                ):
                    span_shape = shape + "".join(spaced_shapes[first + 1 : last + 1])
                    features = _span_features(
                        "".join(pieces[first : last + 1]).lstrip(), span_shape
                    )
                    features.append(f"ends={shape} {shapes[last]}")
                    if is_run:
                        features += _name_features(
                            *context[first + 2 : last + CONTEXT_TOKENS + 2]
                        )
                    cue_features = [
                        f"{cue} {span_shape}" for cue in start_features[first][2:]
                    ]
                    inner_features = [
                        f"has={part}"
                        for part in dict.fromkeys(spaced_shapes[first + 1 : last + 1])
                    ]
                    segments.append(
                        (
                            first,
                            features
                            + cue_features
                            + inner_features
                            + start_features[first]
                            + end_features,
                        )
                    )
                if forms[first].gap == "\n":
                    break
            yield segments

    def _fill(
        self, text: str, ends: list[int], forms: list[TokenForm], roles: str
    ) -> None:
        self._text, self._cuts = text, [0, *ends]
        self._roles = _SPELLED_AT.sub("x", roles)
        self._padded = (*[_START] * CONTEXT_TOKENS, *forms, _END)

    def _pieces(self, start: int, end: int) -> list[str]:
        """Return the tokens in ``[start, end)`` with their leading whitespace."""
        return [
            self._text[first:stop]
            for first, stop in pairwise(self._cuts[start : end + 1])
        ]


def _name_features(
    prev2_form: TokenForm, prev_form: TokenForm, *forms: TokenForm
) -> list[str]:
    """Extract word usage and sentence position features for a run of capitalized words."""
    *run, next_form = forms
    if prev_form.role == "t" or prev2_form.role == "t" and prev_form.role not in "CI":
        left_context = "announced"
    elif _is_sentence_start(prev_form, run[0]):
        left_context = "initial" if prev2_form.role == "I" else "start"
    elif prev_form.role in "CI":
        follows_opener = prev_form.usage == "ordinary" and _is_sentence_start(
            prev2_form, prev_form
        )
        left_context = "opener" if follows_opener else prev_form.usage
    else:
        left_context = (
            "joined"
            if prev_form.role in "-p" and prev2_form.role in "CIp"
            else "middle"
        )
    run_continues = (
        next_form.role in "CI" and next_form.gap != "\n" or next_form[:2] == ("", "-")
    )
    is_full_run = (
        left_context in ("start", "middle", "opener", "announced", "greeting")
        and not run_continues
    )
    usages = [form.usage for form in run]
    usage_pattern = " ".join(usages)
    n_proper = usages.count("proper")
    return [
        f"run={usage_pattern} whole={is_full_run}",
        f"run={usage_pattern} left={left_context} goes on={run_continues}",
        f"left={left_context}",
        f"goes on={run_continues}",
        f"opens={usages[0]} left={left_context}",
        f"closes={usages[-1]}",
        f"proper={min(n_proper, 2)} whole={is_full_run}",
        *(f"uses={usage}" for usage in dict.fromkeys(usages)),
    ]


def _is_sentence_start(prev_form: TokenForm, form: TokenForm) -> bool:
    return form.gap == "\n" or prev_form.shape in ("^", ".", "!", "?", ":", '"', "“")


def _shape(token: str) -> str:
    if token in _WORD_CLASS:
        return _WORD_CLASS[token]
    if token.isdigit():
        return "9" * min(len(token), 20)
    if not token.isalpha():
        return ("A9" if token.isupper() else "a9") if token.isalnum() else token
    if token.istitle():
        return "weg" if token.endswith(STREET_ENDINGS) else "Aa"
    return "AA" if token.isupper() else "a"


def _span_features(span_text: str, span_shape: str) -> list[str]:
    n_digits = span_shape.count("9")
    words_feature = f"words={span_shape.count(' ')}"
    features = [
        f"outline={span_shape}",
        words_feature,
        f"digits={n_digits} {words_feature}",
    ]
    if n_digits > 3 or "@" in span_shape:
        for kind, (pattern, is_valid) in _BASE_PATTERNS.items():
            if (match := pattern.fullmatch(span_text)) and match[1]:
                features.append(f"{kind}={is_valid(span_text)}")
        if span_shape.startswith("A9") and _IBAN.fullmatch(
            account := span_text.replace(" ", "")
        ):
            features.append(f"iban={is_iban(account)}")
    return features
