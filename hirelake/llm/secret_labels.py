"""Weakly labelled and synthetic training data for secret detection when no manual labels are available.

Some corpus candidates can be labelled heuristically: rule matches are positives, while numbers, addresses and names
are negatives. This misses credential formats that no rule covers, so synthetic examples are generated for those.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterator, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from hirelake.llm.secret_rules import extract_with_context, search
from hirelake.llm.tasks import utf8, with_computed_columns
from hirelake.operators.combine import create_local_dataframe

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"

# Matches numbers, dates and addresses, plus names or paths made of words that each end in at most four digits.
_BENIGN_PATTERN = re.compile(
    r"[\d+/._-]+|(?:[/._-]*+(?:[A-Z]?[a-z]{2,}+\d{0,4}+|\d{1,4}+)(?=[A-Z/._-]|$))++"
)

_ALPHANUMERIC = string.ascii_letters + string.digits
# Common credential formats as (prefixes, body alphabet, min length, max length). A # in a prefix is a random number.
_CREDENTIAL_FORMATS = (
    (
        ("ghp_", "gho_", "glpat-", "npm_", "hf_", "sk-", "sk_live_", "pypi-"),
        _ALPHANUMERIC,
        20,
        48,
    ),
    (("AIza", "xoxb-", "SG.", "eyJ", "ya29."), _ALPHANUMERIC + "_-", 30, 90),
    (("xoxb-#-#-", "xoxp-#-#-", "#-"), _ALPHANUMERIC, 24, 40),
    (("AKIA", "ASIA"), string.ascii_uppercase + string.digits, 16, 16),
    (("",), string.ascii_uppercase + "234567", 26, 52),
    (("", "key-"), string.ascii_lowercase + string.digits, 24, 48),
    (("",), _ALPHANUMERIC + "+/", 20, 64),
    (("",), _ALPHANUMERIC, 16, 44),
    (("",), string.digits + "abcdef", 24, 64),
    (("",), string.digits + "ABCDEF", 24, 64),
)
_GENERIC_CONTEXTS = (
    " {} ",
    " {}. ",
    "\n{}\n",
    " {}, ",
    " ({}) ",
    ' "{}" ',
    ": {}\n",
    "={}\n",
    " {}!! ",
    " | {} | ",
    " {}### ",
)
_GENERIC_CONTEXTS += (" = '{}'\n    ", '("{}", ', "',\n    '{}',\n    '", " `{}` ")
# In these password contexts, even a short random string is a secret.
_PASSWORD_CONTEXTS = (
    "://me:{}@",
    "://app:{}@",
    " pwd={};",
    " --password {} ",
    " password is {} ",
)
_SECRET_CONTEXTS = (
    " Bearer {}\n",
    " key: {} ",
    "_KEY={}\n",
    ' token = "{}" ',
    ' "auth": "{}", ',
    *_PASSWORD_CONTEXTS,
)
_BENIGN_CONTEXTS = (
    " version {} ",
    " see {} ",
    " id: {} ",
    ' name = "{}" ',
    " https:{} ",
    " {}@",
    "@{} ",
    " {}(",
    " #{} ",
)
_BENIGN_CONTEXTS += (
    "\n\nclass {}:\n    ",
    ":\n        return {}(",
    "\n    {} = ",
    " & {})\n    ",
    "[{}]",
    " import {}\n",
)
# Syllable components that give generated words realistic letter clusters.
_ONSETS = "b bl br c ch cl cr d f fr g gr h j k l m n p pl pr qu r s scr sh sp st str t th tr v w wr x y z".split()
_VOWELS = "a a e e e i i o o u y ai ea ee io oo ou ua".split()
_CODAS = "b c ck ct d f ff g ght l ll lt m mb mp n nd ng nt p pt r rd rr s ss st t th w x".split()


def label_corpus_findings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the candidates that match a rule or the benign pattern, as labelled FINDINGS_SCHEMA rows."""

    def label_batch(texts: Sequence[bytes]) -> Iterator[tuple]:
        for _, candidates in search(texts):
            findings = (
                (*chunk, candidate.ruled)
                for candidate in candidates
                for chunk in candidate.stretches
            )
            yield (
                [
                    finding
                    for finding in findings
                    if finding[3] or _BENIGN_PATTERN.fullmatch(finding[1])
                ],
            )

    return with_computed_columns(
        docs, f"findings array<struct<{FINDINGS_SCHEMA}>>", label_batch, utf8(text_col)
    ).select(inline("findings"))


def generate_synthetic_findings(
    spark: SparkSession, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate FINDINGS_SCHEMA rows, half of them synthetic credentials and half hard negatives."""
    rng = Random(seed)
    return create_local_dataframe(
        spark,
        [_generate_finding(rng, is_secret=i % 2 == 0) for i in range(count)],
        FINDINGS_SCHEMA,
    )


def _generate_finding(rng: Random, is_secret: bool) -> tuple[str, str, str, bool]:
    if not is_secret:
        value = rng.choice([_random_hard_negative, _random_identifier])(rng)
        contexts = _GENERIC_CONTEXTS + _BENIGN_CONTEXTS
    elif rng.random() < 0.08:
        value = _random_string(rng, _ALPHANUMERIC, 10, 16)
        contexts = _PASSWORD_CONTEXTS
    else:
        prefixes, alphabet, min_length, max_length = rng.choice(_CREDENTIAL_FORMATS)
        prefix = re.sub(
            "#",
            lambda _: _random_string(rng, string.digits, 9, 13),
            rng.choice(prefixes),
        )
        value = prefix + _random_string(rng, alphabet, min_length, max_length)
        contexts = _GENERIC_CONTEXTS + _SECRET_CONTEXTS
    left_context, right_context = rng.choice(contexts).split("{}")
    before = _random_context(rng) + left_context
    after = right_context + _random_context(rng)
    return (
        *extract_with_context(before + value + after, len(before), len(before + value)),
        is_secret,
    )


def _random_context(rng: Random) -> str:
    """Generate a short snippet of prose or source code, used as context for both positives and negatives."""
    if rng.random() < 0.6:
        return " ".join(_words(rng, 6))
    separators = (", ", " = ", "(", ")\n", ":\n        ", "\n    ", "', '", " # ")
    return "".join(rng.choice(separators) + _random_identifier(rng) for _ in range(2))


def _random_hard_negative(rng: Random) -> str:
    words = [*_words(rng, 4), _random_string(rng, string.ascii_lowercase, 3, 3)]
    number = rng.randrange(3000)
    return rng.choice(
        [
            _random_string(rng, string.digits, 8, 20),
            rng.choice(".-/").join(
                _random_string(rng, string.digits, 1, 4)
                for _ in range(rng.randint(3, 5))
            ),
            f"{number:04}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}T{rng.randrange(24):02}",
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
            f"{rng.choice('._-').join(words)}{rng.choice(['', '.', '_', '-'])}{number}",
            f"{words[0]}{number % 100}.{'.'.join(words)}",
            f"//{'.'.join(words[:2])}/{number}/{'/'.join(words)}",
            f"{words[0]}-{number % 20}.{number % 7}.{number % 13}-rc{number % 3}",
            "0x"
            + _random_string(
                rng,
                rng.choice(
                    ["0123456789abcdef", "0123456789ABCDEF", "007fff", "008FFF"]
                ),
                6,
                10,
            ),
            f"{rng.random() * 10.0 ** (number % 60 - 30):.{number % 14 + 3}e}",
        ]
    )


def _random_identifier(rng: Random) -> str:
    """Generate a source code identifier, possibly qualified, from words, abbreviations and small numbers."""

    def generate_part() -> str:
        word = (
            _random_word(rng, 2).capitalize()
            if rng.random() < 0.8
            else _random_string(rng, string.ascii_uppercase, 1, 4)
        )
        return word + (
            _random_string(rng, string.digits, 1, 3) if rng.random() < 0.12 else ""
        )

    def generate_name() -> str:
        first, *rest = parts = [
            generate_part() for _ in range(rng.choice([1, 2, 2, 2, 3, 3, 4]))
        ]
        snake_case = "_".join(parts)
        return rng.choice(
            [
                "".join(parts),
                "".join([first.lower(), *rest]),
                snake_case.upper(),
                snake_case.lower(),
            ]
        )

    return ".".join(generate_name() for _ in range(rng.choice([1, 1, 1, 2, 3])))


def _words(rng: Random, max_words: int) -> list[str]:
    """Generate up to `max_words` pronounceable words."""
    return [_random_word(rng, 3) for _ in range(rng.randint(0, max_words))]


def _random_word(rng: Random, max_syllables: int) -> str:
    syllable_parts = [(_ONSETS, 0.85), (_VOWELS, 1), (_CODAS, 0.5)] * rng.randint(
        1, max_syllables
    )
    return "".join(
        rng.choice(choices)
        for choices, probability in syllable_parts
        if rng.random() < probability
    )


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
