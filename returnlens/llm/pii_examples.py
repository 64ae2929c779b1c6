"""Synthetic PII examples and hard negatives, for training when no annotated data is available.

All values are randomly generated to avoid storing real PII in a training set.
"""

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from returnlens.functions.draws import DEFAULT_SEED

_EXAMPLES_TYPE = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"

# Each template placeholder is replaced by one random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# PII kind -> (unambiguous templates, templates that require a context prefix, context prefixes).
_PII_TEMPLATES = {
    "email": (
        (
            "~~~~~@~~~~~~.com",
            "~~~~.~~~ [at] ~~~~~ [dot] org",
            "~~~~~(at)~~~~.de",
            "~~~~~~ at ~~~~~ dot com",
        ),
        ("~~~~ at ~~~~~~ dot ~~~~",),
        ("email ", "contact: ", "write to ", "reach me: "),
    ),
    "ip": (
        (
            "1##.%#.#.1##",
            "2001:db8:&&&&::&&&",
            "fe80::&&&&:&&&&:&&&&",
            "2&&&:&&&&:&&&:&&&&:&:&&&&:&&&:&&&&",
        ),
        (),
        ("IP ", "client ", "login from ", "address: "),
    ),
    "card": (
        (
            "4### #### #### ####",
            "5###-####-####-####",
            "4###############",
            "5###############",
        ),
        ("37## ###### #####", "2###############"),
        ("card ", "Visa ", "card number: ", "tarjeta "),
    ),
    "phone": (
        (
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "0%# #### ####",
            "0% ## ## ## ##",
            "+44 %### ######",
        ),
        ("%#########", "%##-####", "%## ### ###", "+%# ### ###"),
        ("call ", "phone: ", "Tel. ", "mobile ", "fax "),
    ),
    "national_id": (
        ("%##-%#-####", "1##-%#-####"),
        ("1##%#####", "4## %# ####"),
        ("SSN ", "social security no. "),
    ),
    "iban": (
        (
            "DE00 #### #### #### #### ##",
            "GB00^^^^##############",
            "ES00 #### #### #### #### ####",
        ),
        ("NO00 #### #### ###",),
        ("IBAN ", "bank account ", "Konto: "),
    ),
    "secret": (
        ("sk-" + "*" * 32, "~~~_" + "*" * 36),
        ("&" * 18, "&" * 32, "&" * 40, "*" * 10, "*" * 24, "^~~~~~##!", "~~~~~~#"),
        ("password=", "pwd: ", 'token = "', "api_key=", "secret: '", "KEY = "),
    ),
}

# Pairs of (value templates, context templates) for non-PII values.
_NON_PII_TEMPLATES = (
    (
        ("#" * 9, "#" * 10, "#" * 16, "4" + "#" * 15, "###-##-####", "%##-%##-####"),
        ("order {}", "invoice {}", "#{}"),
    ),
    (
        ("^^## #### #### ####", "^^################", "*" * 18),
        ("tracking {}", "serial: {}", "SKU {}", "{}"),
    ),
    (("978-#-###-#####-#", "978##########"), ("ISBN {}", "{}")),
    (("#.#.%###.##", "##.#.%##.####"), ("version {}", "build {}", "v{}", "{}")),
    (
        ("20##-0%-1#", "1#.0%.20##", "1#/0%/20##", "19##-20##", "1#:3#:0#"),
        ("date: {}", "on {}", "{}"),
    ),
    (
        ("% ### ###", "%## ### ###", "%#####.##", "+%#.###", "%########"),
        ("total {}", "${}", "{} km", "{} EUR", "{}"),
    ),
    (
        (
            "## ## ## ## ## ## ## ##",
            "# # # #",
            "#" * 22,
            "1" + "#" * 15,
            "##",
            "####",
            "#" * 7,
            "1" + "#" * 9,
        ),
        ("{}",),
    ),
    (
        ("&" * 40, "&" * 32, "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&"),
        ("commit {}", "checksum: {}", "id={}", "{}"),
    ),
    (
        (
            "~~~~~~~",
            "^~~~~~~~~~,",
            "~~~~~_~~~~_20##_~~~",
            "~~~~##",
            "//~~~.~~~~~.com/~~",
        ),
        ("note: {}", "mode={}", "{}"),
    ),
    (("~~~~ at ~~~ dot ~~~~~~", "~~~~~~ at the dot ~~~~~"), ("{}",)),
)


def generate_examples(
    spark: SparkSession, n_examples: int = 4000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate rows of ``text`` and ground-truth ``spans``, half with one PII value and half with none."""
    rng = random.Random(seed)
    examples = [
        (_positive_example if i % 2 else _negative_example)(rng)
        for i in range(n_examples)
    ]
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(examples)), _EXAMPLES_TYPE))
    )


def _positive_example(draws: random.Random) -> dict:
    kind = draws.choice(list(_PII_TEMPLATES))
    unambiguous, ambiguous, prefixes = _PII_TEMPLATES[kind]
    template = draws.choice(unambiguous + ambiguous)
    value = (
        _with_check_digits(_fill_template(template, draws))
        if kind == "iban"
        else _fill_template(template, draws)
    )
    prefix = (
        draws.choice(prefixes) if template in ambiguous or draws.random() < 0.4 else ""
    )
    left_context = f"{_filler_text(draws)} {prefix}"
    quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
    span = {
        "kind": kind,
        "start": len(left_context),
        "end": len(left_context) + len(value),
    }
    return {
        "text": f"{left_context}{value}{quote} {_filler_text(draws)}",
        "spans": [span],
    }


def _negative_example(draws: random.Random) -> dict:
    templates, contexts = draws.choice(_NON_PII_TEMPLATES)
    value = draws.choice(contexts).format(
        _fill_template(draws.choice(templates), draws)
    )
    return {"text": f"{_filler_text(draws)} {value} {_filler_text(draws)}", "spans": []}


def _fill_template(template: str, draws: random.Random) -> str:
    return "".join(
        draws.choice(_ALPHABETS.get(character, character)) for character in template
    )


def _filler_text(draws: random.Random) -> str:
    return " ".join(
        draws.choices(
            ("we", "saw", "that", "it", "was", "there", "then", "and", "so", "again."),
            k=5,
        )
    )


def _with_check_digits(iban: str) -> str:
    number = "".join(
        str(int(character, 36)) for character in (iban[4:] + iban[:4]).replace(" ", "")
    )
    return f"{iban[:2]}{98 - int(number) % 97:02}{iban[4:]}"
