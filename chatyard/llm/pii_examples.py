"""Synthetic labelled training data for the PII tagger.

Fake names, addresses, numbers and secrets are injected into phrases from the corpus, along with
hard negatives that only resemble PII, so the tagger learns what ordinary text in the corpus looks
like. Manually labelled rows can be appended to the resulting table.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from chatyard.llm.batches import text_column, with_kernel_columns
from chatyard.llm.pii_patterns import Span
from chatyard.llm.sampling import limit_sample, balanced_sample

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = (
    """Alice Anna Barbara Bob Carlos Carmen Charles Claire Daniel David Elena Elizabeth
    Emily Emma Hans James Jane Jean Jennifer John José Juan Julia Karen Klaus Laura Linda Lucas Luis
    Maria Marie Mary Michael Olivia Patricia Paul Peter Pierre Richard Robert Sarah Sophie Susan
    Thomas William""".split()
)
SURNAMES = (
    """Anderson Bernard Brown Davis Doe Dubois Fischer García Johnson Jones López Martin
    Martínez Miller Moreau Müller Schmidt Smith Taylor Weber Williams Wilson""".split()
)

#: Templates for each placeholder. ``#`` is a digit, ``^`` an uppercase letter, ``~`` a hex digit
#: and ``*`` any letter or digit. Placeholders named after a PII kind are labelled with that kind.
VALUE_TEMPLATES = {
    "name": ["{given} {surname}", "{given} {Word}", "{given} ^. {surname}"],
    "name:any": [
        "{given} {surname}",
        "{Word} {Word}",
        "{given} {Word}",
        "{surname}",
        "{Word}",
    ],
    "address": [
        "{house} {Word} {road}",
        "{house} {Word} {Word} {road}",
        "{house} {surname} {road}, {Word}, ^^ #####",
        "{house} rue {Word}, ##### {Word}",
        "Calle {Word} {house}, ##### {Word}",
        "{Word} Straße {house}, ##### {Word}",
    ],
    "phone": ["(###) ###-####", "###-###-####", "###.###.####", "+# (###) ###-####"],
    "phone:any": [
        "### ### ####",
        "0## #######",
        "0# ## ## ## ##",
        "###-####",
        "##########",
    ],
    "email": [
        "{word}.##@{word}#.example.com",
        "{word}@{word}.org",
        "{word} [at] {word} [dot] com",
        "{word}(at){word}(dot)net",
    ],
    "ip": [
        "2001:db8:~~~#:~#~~:#~~~:~~#~:~#~:~~#~",
        "2001:db8::~#~~:#~",
        "fe80::~#~~:#~~:~~#~",
    ],
    "id": ["###-##-####", "DE## #### #### #### #### ##", "GB##^^^^##############"],
    "id:any": ["###-##-####", "^########", "^^#######", "#########"],
    "birth": ["19##-0#-1#", "0#/1#/19##", "1#.0#.19##", "{month} 1#, 19##"],
    "secret": ["AKIA^^#^^^^#^^^^^#^^", "ghp_" + "*" * 36, "sk-" + "*" * 32],
    "secret:any": [
        "#" + "~" * 39,
        "#" + "~" * 31,
        "#" + "~" * 17,
        "*#" + "*" * 22,
        "{word}##",
    ],
    "given": GIVEN_NAMES,
    "surname": SURNAMES,
    "house": ["#", "##", "###", "####"],
    "road": [
        "Street",
        "Road",
        "Avenue",
        "Lane",
        "Drive",
        "Boulevard",
        "Way",
        "St",
        "Rd",
        "Ave",
    ],
    "month": ["January", "March", "May", "July", "October", "December"],
    "title": [
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Mr",
        "Herr",
        "Frau",
        "Mme",
        "Sr.",
        "Sra.",
    ],
    "key": "token password secret api_key passwd apikey TOKEN PASSWORD Passwort contraseña".split(),
    # Context phrases that precede PII in English, German, French and Spanish.
    "called": ["my name is", "mein Name ist", "ich heiße", "je m'appelle", "me llamo"],
    "name_field": ["Name:", "Nom :", "Nombre:"],
    "dear": ["Dear", "Liebe", "Lieber", "Cher", "Chère", "Estimado", "Estimada"],
    "signed": ["signed by", "unterschrieben von", "signé par", "firmado por"],
    "lives": ["lives at", "wohnt in", "habite au", "vive en"],
    "address_field": ["Address:", "Anschrift:", "Adresse :", "Dirección:"],
    "call": ["call", "erreichbar unter", "appelez le", "llame al"],
    "phone_field": ["phone number", "Telefon", "téléphone", "teléfono"],
    "passport": [
        "passport number",
        "Passnummer",
        "numéro de passeport",
        "número de pasaporte",
    ],
    "born": ["born on", "geboren am", "né le", "née le", "nacido el", "nacida el"],
    "birth_field": [
        "date of birth",
        "Geburtsdatum",
        "date de naissance",
        "fecha de nacimiento",
    ],
}
PII_TEMPLATES = """\
{name}
contact {name} at {phone}
{called} {name:any}
{name_field} {name:any}
{title} {name:any}
{dear} {name},
{signed} {name}
{address}
{lives} {address}
{address_field} {address}
{phone}
{call} {phone:any}
Tel: {phone:any}
{phone_field} {phone:any}
{email}
write to {email}
{ip}
{id}
SSN {id:any}
{passport} {id:any}
IBAN: {id}
{born} {birth}
{birth_field}: {birth}
{secret}
{key} = "{secret:any}"
{key}={secret:any}
{key}: {secret:any}
Bearer {secret:any}""".splitlines()
NON_PII_TEMPLATES = """\
Licensed under the {Word} License, Version #.#.
version #.##.#
the {Word} {Word} {Word}
in New {Word} on {month} 1#, 20##
on 20##-0#-1# at ##:##:##
from 19## to 20##
order ################
order number #######
#### #### #### ####
####-####-####-####
###.###.##.###
+# ###
ISBN 978-#-###-#####-#
pages ###-###
$#,###.## or ##%
{house} {word} {word}
Chapter {house} {Word} {Word}
commit #~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~
the {key} is {word}
{word} = "{word}"
https://www.{word}.com/{word}?id=#####
^^ ^^-^^ #.#""".splitlines()

PII_KINDS = ("email", "ip", "phone", "name", "address", "id", "birth", "secret")
PHRASE_WORDS = 14
#: Fallback for texts with no usable words.
_FILLER = (
    "Please note that we have sent the details and will be in touch. Thank you.".split()
)
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(docs: DataFrame, count: int = 10_000) -> DataFrame:
    """Generate about ``count`` rows of ``text`` and ``spans`` from at most ``count`` documents.

    Words containing a digit or an @ are skipped because they could be real, unlabelled PII.
    Empty input produces no rows.
    """
    texts = docs.select(text_column().alias("text"), lit(0).alias("all"))
    sample = limit_sample(balanced_sample(texts, "all", count // 4), count // 4)
    examples_per_doc = -(-count // max(1, min(docs.count(), count // 4)))

    def generate_batch(chunk: pa.Array) -> list[list]:
        return [
            [_generate_examples(text, examples_per_doc) for text in chunk.to_pylist()]
        ]

    spans_type = "array<struct<kind string, start long, end long>>"
    schema = f"examples array<struct<text string, spans {spans_type}>>"
    return with_kernel_columns(sample, col("text"), generate_batch, schema).select(
        inline("examples")
    )


def _generate_examples(text: str, count: int) -> list[tuple[str, list[Span]]]:
    rng = random.Random(text)
    words = [
        word for word in text.split() if not re.search(r"[0-9@]|.{50}", word)
    ] or _FILLER
    return [_ExampleBuilder(rng, words).build() for _ in range(count)]


class _ExampleBuilder:
    """Builds one example by inserting a rendered template into a phrase from a document."""

    def __init__(self, rng: random.Random, words: list[str]) -> None:
        self._chance, self._words = rng, words
        self._text, self._spans = "", []

    def build(self) -> tuple[str, list[Span]]:
        choice = self._chance.choice
        words = choice([self._words] * 9 + [_FILLER])
        start = self._chance.randrange(max(1, len(words) - PHRASE_WORDS))
        phrase = words[start : start + PHRASE_WORDS]
        templates = choice(
            [PII_TEMPLATES, PII_TEMPLATES, NON_PII_TEMPLATES, ["{word}"]]
        )
        if templates is not PII_TEMPLATES:
            # Augment negatives so title case, all caps and repeated words aren't tagged as names.
            repeats = choice([1, 1, 1, 1, 2, 5])
            phrase = [word for word in phrase[::repeats] for _ in range(repeats)]
            phrase = list(map(choice([str, str, str, str.title, str.upper]), phrase))
        insert_at = self._chance.randint(0, len(phrase))
        self._text = "".join(f"{word} " for word in phrase[:insert_at])
        self._write(choice(templates))
        return (
            " ".join(
                [self._text + choice(["", "", "", ".", ","]), *phrase[insert_at:]]
            ),
            self._spans,
        )

    def _write(self, template: str) -> None:
        choice = self._chance.choice
        for literal, placeholder in re.findall(r"([^{]+)|\{([\w:]+)\}", template):
            start = len(self._text)
            kind = placeholder.partition(":")[0]
            if literal:
                self._text += "".join(
                    choice(_ALPHABETS.get(symbol, symbol)) for symbol in literal
                )
            elif placeholder in VALUE_TEMPLATES:
                self._write(choice(VALUE_TEMPLATES[placeholder]))
            else:
                word = "".join(
                    filter(str.isalpha, choice(self._words))
                ).lower() or choice(_FILLER[:9])
                self._text += word.capitalize() if placeholder == "Word" else word
            if kind in PII_KINDS:
                self._spans.append(Span(kind, start, len(self._text)))
