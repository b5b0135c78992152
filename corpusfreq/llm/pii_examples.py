"""Synthetic labeled sentences for training the tagger on entity types a corpus has no labels for.

All names, numbers and addresses are randomly generated.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from corpusfreq.llm.checksums import is_iban, passes_luhn
from corpusfreq.llm.pii_features import (
    GIVEN_NAMES,
    GREETINGS,
    NAME_CUES,
    COMMON_WORDS,
    PARTICLES,
    STREET_ENDINGS,
    STREET_TYPES,
    NON_PERSON_WORDS,
    TITLES,
)
from corpusfreq.llm.spans import Span

# Templates by entity type; None holds hard negatives that only resemble PII. Entities are delimited
# by « and », # is a random digit, and placeholders in braces are substituted by _fill.
TEMPLATES = {
    "email": [
        "«{word}@{word}.com»",
        "«{word}.{word}@{word}.org»",
        "«{word}.##@{word}#.{word}.com»",
        "«{word}_{word}#@{word}-{word}.net»",
        "«{word} [at] {word} [dot] com»",
        "«{word}.{word}(at){word}(dot)org»",
        "«{word} at {word} dot com»",
        "«{word} dot {word} at {word} dot org»",
        "«{word}.{word} at {word} dot co dot uk»",
        "«{word} [at] {word}.com»",
    ],
    "ip": ["«{byte}.{byte}.{byte}.{byte}»"],
    "card": ["«4###############»", "«5### #### #### ####»", "«4###-####-####-####»"],
    "phone": [
        "«+1 (###) ###-####»",
        "«+## ## #### ####»",
        "«(###) ###-####»",
        "«###-###-####»",
        "call «###.###.####»",
        "Tel. «0## ########»",
        "«0# ## ## ## ##»",
        "phone: «###-####»",
    ],
    "person": [
        "«{given} {Word}»",
        "«{given} {Word}» {word}",
        "{title}. «{Word}»",
        "{title} «{Word}» {word}",
        "{title}. «{given} {Word}»",
        "{cue}«{Word} {Word}»",
        "{cue}«{given} {Word}»",
        "«{Word} {Word}»",
        "{word} «{Word} {Word}» {word}",
        "{word}. «{Word} {Word}» {word}",
        "{word}. {Opener} «{Word} {Word}»",
        "{lead}«{Word} {Word} {Word}»",
        "{lead}«{Word} {initial}. {Word}»",
        "{word} «{initial}. {Word}»",
        "{lead}«{Word} {particle} {Word}»",
        "{lead}«{Word} {compound}»",
        "{lead}«{compound} {Word}»",
        "{lead}«{given} {Ordinary}»",
        "{lead}«{Word} {Ordinary}»",
        "{word} «{Ordinary} {Word}»",
        "{word} {Ordinary} «{Word} {Word}»",
        "{lead}«{given} {Word}» {Ordinary} {Ordinary}",
        "{lead}«{given} {given} {Word}»",
        "{lead}«{Word} {given}»",
        "{word} «{WORD} {WORD}» {word}",
        "{lead}«{Word} {WORD}»",
        "{title}. «{Ordinary}»",
        "{title}. «{Word} {Word}»",
        "{cue}«{Ordinary} {Ordinary}»",
        "{word}. {greeting} «{Word}»",
        "{word}. {greeting} «{Word} {Word}»",
    ],
    "address": [
        "«{byte} {Word} {street}»",
        "«#### {Word} {street}»",
        "«{byte} {Word} {Word} {street}»",
        "«{Word}{ending} {byte}»",
        "«{byte} rue {Word}»",
        "«Calle {Word} {byte}»",
    ],
    "birth_date": [
        "born on «##/##/19##»",
        "date of birth: «19##-##-##»",
        "DOB «##/##/19##»",
        "geboren am «##.##.19##»",
    ],
    "national_id": [
        "«###-##-####»",
        "SSN: «###-##-####»",
        "social security number «#########»",
    ],
    "iban": ["«DE## #### #### #### #### ##»", "«ES## #### #### #### #### ####»"],
    None: [
        "#",
        "{byte} {word}",
        "{byte} {Word} {word}",
        "{Word} {byte}",
        "19##",
        "19##-20##",
        "##/##/20##",
        "20##-##-##",
        "##.##.20##",
        "##:##",
        "$#,###.##",
        "### ### ###",
        "##%",
        "Version #.#.",
        "{WORD} {WORD}-{WORD} #.#.",
        "{Word} {thing}, version #.",
        "#.##.#",
        "9##.###.#.###",
        "order ##########",
        "#########",
        "################",
        "ISBN 978-#-###-#####-#",
        "pages ###-####",
        "{word}={word}##{word}#",
        '{word} = "#{word}####{word}"',
        "{WORD}#{WORD}##",
        "@{word}",
        "{given} {word}",
        "{given}. {Word} {word}",
        "{title} {word}",
        "{cue}{word} #",
        "{word} {Word} {word}",
        "{word}. {Word}.",
        "{word}. {initial}. {Word} {word}",
        "{word}. {Opener} {Word}",
        "{word}. {Ordinary} {Ordinary}",
        "{word}. {Ordinary} {particle} {Any}",
        "{Ordinary} {Ordinary} {Ordinary}",
        "{word} {Ordinary} {Ordinary}",
        "{Any} {thing}",
        "{word} {Word} {thing}",
        "{Any} {Word} {Any} {thing}",
        "{WORD} {Any} {Any} {thing}",
        "{WORD} {thing}",
        "{ANY} {ANY} {ANY} {ANY} {ANY}. {ANY} {ANY}. {ANY}",
        "{Any} {Word} {Word} {Word} {Word} {Word} {Any}",
        "{word} at {word} {word}",
        "{word} at {word}.com",
        "{word} dot {word}",
    ],
}

_CONTACT_KINDS = ("email", "phone", "address")
_VALIDATORS = {
    "card": lambda text: passes_luhn(re.sub(r"\D", "", text)),
    "iban": lambda text: is_iban(re.sub(r"\W", "", text)),
}


def generate_synthetic_examples(
    n: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``n`` ``(text, spans)`` examples, each a rendered template within random filler words.

    Some contact details are prefixed with a name so the tagger learns adjacent entity boundaries.
    """
    rng = random.Random(seed)
    templates = [
        (kind, template)
        for kind, variants in TEMPLATES.items()
        for template in variants
    ]
    for index in range(n):
        kind, template = templates[index % len(templates)]
        rendered = _fill(template, rng)
        while not _VALIDATORS.get(kind, bool)(rendered):
            rendered = _fill(template, rng)
        kinds = [kind]
        if kind in _CONTACT_KINDS and rng.random() < 0.3:
            person_name = _fill(
                rng.choice(["«{Word} {Word}»", "«{given} {Word}»"]), rng
            )
            separator = _fill(rng.choice([", ", " ", ": ", " at ", " {word} "]), rng)
            rendered, kinds = person_name + separator + rendered, ["person", kind]
        annotated = f"{_generate_filler(rng)} {rendered}{rng.choice(['', '', '.', ',', '!'])} {_generate_filler(rng)}"
        spans = [
            Span(kinds[i], entity.start() - 2 * i, entity.end() - 2 * i - 2, False)
            for i, entity in enumerate(re.finditer("«.*?»", annotated))
        ]
        yield re.sub("[«»]", "", annotated), spans


def _generate_filler(rng: random.Random) -> str:
    phrases = [
        "{word}",
        "{word}",
        "{word}",
        "{word},",
        "{word}. {Word} {word}",
        "{word}:",
        "at",
    ]
    return _fill(" ".join(rng.choices(phrases, k=rng.randrange(3))), rng)


def _fill(template: str, rng: random.Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        if match[0] == "#":
            return rng.choice(string.digits)
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        common_word = rng.choice(COMMON_WORDS)
        head, tail = word[:2].title(), word[1:]
        options = {
            "word": [word],
            "Word": [word.title()],
            "WORD": [word.upper()],
            "Ordinary": [common_word.title()],
            "Opener": [common_word.title(), common_word.title(), "Call"],
            "lead": ["", f"{word} ", f"{word}. ", f"{word}. {common_word.title()} "],
            "Any": [word.title(), common_word.title()],
            "ANY": [word.upper(), common_word.upper()],
            "initial": string.ascii_uppercase,
            "compound": [
                f"{head}-{tail}",
                *(p + tail.title() for p in (f"{head}-", "O'", "Mc")),
            ],
            "particle": [*PARTICLES, "van der", "de la"],
            "greeting": GREETINGS,
            "thing": NON_PERSON_WORDS,
            "byte": [str(rng.randrange(1, limit)) for limit in (10, 100, 256)],
            "given": GIVEN_NAMES,
            "title": TITLES,
            "cue": NAME_CUES,
            "street": STREET_TYPES,
            "ending": STREET_ENDINGS,
        }
        return rng.choice(options[match[1]])

    return re.sub(r"#|\{(\w+)\}", replace_placeholder, template)
