"""Generate training examples from an unlabelled corpus by inserting synthetic PII into its passages.

Each entity appears once with a context cue, such as a title, and may be repeated without one. Hard negatives (non-PII
values in the same formats) are inserted too. This forces the CRF to learn cues and propagate labels along skip edges.
"""

import random
import string

from keyfold.llm.pii_patterns import Span

# Context templates that introduce each kind of PII.
CUE_TEMPLATES = {
    "name": (
        *(
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Prof. {}",
            "Mr {}",
            "Mrs {}",
            "Miss {}",
            "Dear {},",
            "Name: {}",
        ),
        *(
            "my name is {}",
            "My name is {}.",
            "signed by {}",
            "written by {}",
            "contact {} at",
            "Regards, {}",
        ),
        *("Herr {}", "Frau {}", "Monsieur {}", "Madame {}", "Señor {}", "Señora {}"),
    ),
    "phone": (
        "call {}",
        "call me at {}",
        "Phone: {}",
        "phone number is {}.",
        "Tel. {}",
        "Fax: {}",
        "mobile {}",
    ),
    "card": ("card {}", "card number {}", "Visa {}", "Mastercard: {}"),
    "secret": (
        'token = "{}"',
        "token: {}",
        "password: {}",
        "password is {}",
        "api_key={}",
        'secret "{}"',
        "Bearer {}",
    ),
}
# Cues strong enough to mark even a plain lowercase word as PII.
STRONG_CUE_TEMPLATES = {
    "name": (
        *(
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Prof. {}",
            "Mr {}",
            "Mrs {}",
            "Name: {}",
        ),
        *("my name is {}", "My name is {}."),
    ),
    "secret": ('token = "{}"', "token: {}", "password: {}", "api_key={}"),
}
# Templates for hard negatives: the same value formats in non-PII contexts.
NON_PII_TEMPLATES = {
    "name": (
        "{}",
        "{},",
        "{}.",
        "in {}",
        "the {} company",
        "this is {}",
        "made by {}",
        "look at {}",
        "Title: {}",
    ),
    "phone": (
        "{}",
        "order {}",
        "part number {}",
        "ISBN {}",
        "invoice {}.",
        "look at {}",
        "total is {}",
    ),
    "card": ("{}", "{}.", "serial number {}", "tracking {}"),
    "secret": ("{}", "commit {}", 'checksum = "{}"', "id: {}", "hash is {}"),
}
# Number formats, where each # is a digit placeholder.
PHONE_FORMATS = (
    "###-###-####",
    "(###) ###-####",
    "###.###.####",
    "0## #######",
    "###-####",
    "+1 (###) ###-####",
)
CARD_FORMATS = ("################", "#### #### #### ####", "####-####-####-####")
OTHER_NUMBER_FORMATS = (
    "#",
    "##",
    "###",
    "19##",
    "20##-0#-1#",
    "#.#",
    "#.#.##",
    "##%",
    "#,###",
)
MAX_REPEAT_MENTIONS = 3
# Probability of lowercasing an entity, or a repeat mention of an otherwise capitalised name.
LOWERCASE_PROBABILITY = 0.2


def insert_surrogates(passage: str, seed: int) -> tuple[str, list[Span]]:
    """Insert one synthetic entity and some hard negatives between words, returning the text and the entity's spans."""
    rng = random.Random(seed)
    lowercase = rng.random() < LOWERCASE_PROBABILITY
    cue_templates = STRONG_CUE_TEMPLATES if lowercase else CUE_TEMPLATES
    kind = _sample_entity_kind(rng, cue_templates)
    insertions = [
        (*mention, kind)
        for mention in _generate_mentions(rng, kind, cue_templates, lowercase)
    ]
    for _ in range(2):
        insertions += [
            (*mention, None)
            for mention in _generate_mentions(
                rng, _sample_entity_kind(rng), NON_PII_TEMPLATES
            )
        ]
    insertions.append(("{}", _fill(rng, OTHER_NUMBER_FORMATS), None))
    # Most cues do not guarantee PII, so add a negative example with a weak cue before an ordinary word.
    cue = rng.choice(CUE_TEMPLATES[_sample_entity_kind(rng)])
    if not any(cue in strong_cues for strong_cues in STRONG_CUE_TEMPLATES.values()):
        insertions.append((cue, _generate_random_word(rng), None))

    segments = [("{}", word, None) for word in passage.split(" ")]
    for template, value, kind in insertions:
        # Delimit the value so it cannot merge with a following capitalised word or number.
        template += (
            rng.choice(
                [
                    ",",
                    ".",
                    f" {_generate_random_word(rng)}",
                    f" {_generate_random_word(rng)}",
                ]
            )
            if template.endswith("}")
            else ""
        )
        segments.insert(rng.randint(0, len(segments)), (template, value, kind))
    text, spans = "", []
    for template, value, kind in segments:
        if kind:
            start = len(text) + template.index("{}")
            spans.append(Span(kind, start, start + len(value)))
        text += template.format(value) + " "
    return text, spans


def _sample_entity_kind(
    rng: random.Random, templates: dict[str, tuple[str, ...]] = CUE_TEMPLATES
) -> str:
    return rng.choices(list(templates), [len(cues) for cues in templates.values()])[0]


def _generate_mentions(
    rng: random.Random,
    kind: str,
    templates: dict[str, tuple[str, ...]],
    lowercase: bool = False,
) -> list[tuple[str, str]]:
    value = _generate_fake_value(rng, kind)
    template = rng.choice(templates[kind])
    if lowercase:
        value = value.lower() if kind == "name" else _generate_random_word(rng)
        template = rng.choice([template, template.lower(), template.capitalize()])
        # A multi-word lowercase name needs punctuation to mark where it ends.
        template += rng.choice(",.") if " " in value and template.endswith("}") else ""
    mentions = [(template, value)]
    for _ in range(
        rng.randint(0, MAX_REPEAT_MENTIONS) if kind == "name" or " " not in value else 0
    ):
        repeat_value = rng.choice([value, *value.split()])
        repeat_value = (
            repeat_value.lower()
            if kind == "name" and rng.random() < LOWERCASE_PROBABILITY
            else repeat_value
        )
        mentions.append(
            (
                rng.choice(
                    [
                        "{}",
                        "{}",
                        "{},",
                        "{}.",
                        "{}'s",
                        f"{_generate_random_word(rng)}. {{}}",
                    ]
                ),
                repeat_value,
            )
        )
    return mentions


def _generate_fake_value(rng: random.Random, kind: str) -> str:
    if kind == "name":
        return " ".join(
            _generate_random_word(rng).title()
            for _ in range(rng.choice([1, 1, 2, 2, 3]))
        )
    if kind == "secret":
        alphabet = rng.choice(
            [string.digits + "abcdef", string.digits * 2 + string.ascii_letters]
        )
        return "".join(rng.choices(alphabet, k=rng.randint(10, 48)))
    return _fill(rng, PHONE_FORMATS if kind == "phone" else CARD_FORMATS)


def _generate_random_word(rng: random.Random) -> str:
    letters = "".join(
        rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou") for _ in range(5)
    )
    return letters[: rng.randint(3, 10)]


def _fill(rng: random.Random, formats: tuple[str, ...]) -> str:
    return "".join(
        rng.choice(string.digits) if char == "#" else char
        for char in rng.choice(formats)
    )
