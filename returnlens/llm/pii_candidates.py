"""High-recall candidate generation and feature extraction for PII spans.

Patterns use possessive or bounded quantifiers and start only at token boundaries, so they run in linear
time and constant stack space on any input.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    flatten,
    forall,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from returnlens.llm.expressions import let, exclusive_scan

CONTEXT_CHARS = 32


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone_number(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    products = transform(split(reverse(_digits(value)), ""), weight_digit)
    return F.length(_digits(value)).between(14, 19) & (
        aggregate(products, lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_iban(value: Column) -> Column:
    """Validate the ISO 7064 checksum: with the first four characters moved to the end, the value mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from leftmost non-overlapping matches of ``pattern``, using ``hint`` as a prefilter.

    ``check`` validates a match, for example by checksum or range, and ``typical`` matches its common format.
    A valid match from a ``base`` generator is always treated as PII, regardless of the model score.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column]
    typical: str
    hint: str = "[0-9]"
    base: bool = False


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        check=_matches("@"),
        typical=r"\.[A-Za-z]{2,}$",
        hint="@",
        base=True,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        check=_is_ipv4_address,
        typical=r"^[1-9]\d",
        base=True,
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        check=_is_card_number,
        typical=r"^[3-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{3,4}$",
        base=True,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=_is_phone_number,
        typical=r"^\+[1-9]\d{0,2}[ (-]",
        base=True,
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++){1,4}",
        check=_matches(r"\b(com|org|net|edu|gov|io|uk|de|fr|es)$"),
        typical=r"[\[(]at[\])]",
        hint=r"[\[(]at[\])]| dot ",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])",
        check=_matches(r"::|^(\w+:){7}\w+$"),
        typical=r"^[0-9A-Fa-f]{4}:",
        hint="[=:]",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])\(?[0-9][0-9 ()./-]{5,16}[0-9](?![0-9])",
        check=_is_phone_number,
        typical=r"^(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$|^0\d{2,4}[ /]\d{3,4} ?\d{3,4}$|^0\d( \d\d){4}$",
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        check=_matches(r"^(?!000|666|9)\d{3}\D?(?!00)\d\d\D?(?!0000)\d{4}$"),
        typical="-",
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        check=_is_iban,
        typical=r"^.{18,}$",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{16,}+",
        check=_matches("[A-Za-z]"),
        typical=r"^[a-z]{2,4}[_-]",
    ),
    CandidateGenerator(
        "secret",
        r"""(?<=[=:] ?["']?)[^\s"'=:]{6,}+""",
        check=_matches(r"[^\p{L}.,]"),
        typical=r"\d\p{L}|\p{L}\d",
        hint="[=:]",
    ),
)

# Context keywords that precede each PII kind. Key order breaks ties when listing spans with the same start.
CONTEXT_PATTERNS = {
    "email": "e-?mail|contact|write|reach|correo|courriel",
    "ip": "ip|ipv6|address|host|client|login",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|taxpayer|national id",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "secret": "password|passwd|pwd|secret|token|key|bearer|passwort",
}

# Keywords and symbols that precede or follow a non-PII value.
_NON_PII_PREFIX = "order|invoice|isbn|sku|version|build|serial|tracking|commit|checksum|sha|total|date|ref"
_NON_PII_SUFFIX = r"^ ?(%|€|(kg|km|mb|usd|eur|gbp|units|items)\b)"

# Format and context features with their monotonic constraints: increasing (1), decreasing (-1) or none (0).
_FEATURES = {
    "passes_check": 1,
    "typical": 1,
    "announced": 1,
    "announced_harmless": -1,
    "followed_harmless": -1,
    "inside_token": -1,
    "assigned": 0,
    "length": 0,
    "digits": 0,
    "letter_share": 0,
    "upper_share": 0,
    "groups": 0,
}

# The feature vector ends with a one-hot encoding of the generator that produced the span.
FEATURE_DIRECTIONS = (*_FEATURES.values(), *[0] * len(GENERATORS))


def candidates(text: Column) -> Column:
    """Return all candidate spans, possibly overlapping: ``start``, ``end``, ``kind``, ``certain`` and ``features``."""
    hints = list(dict.fromkeys(generator.hint for generator in GENERATORS))

    def run_generators(hint_flags: Column) -> Column:
        results = [
            when(hint_flags[hints.index(gen.hint)], _find_matches(i, text))
            for i, gen in enumerate(GENERATORS)
        ]
        return F.filter(array(*results), lambda found: found.isNotNull())

    matches = let(array(*[text.rlike(hint) for hint in hints]), run_generators)
    return transform(flatten(transform(matches, _locate_matches)), _extract_features)


def _find_matches(generator_index: int, text: Column) -> Column:
    """Return one generator's matches and the text around them, or null if there are no matches."""
    pattern = GENERATORS[generator_index].pattern

    def with_gaps(values: Column) -> Column:
        result = struct(
            lit(generator_index).alias("generator"),
            values.alias("values"),
            split(text, pattern).alias("gaps"),
        )
        return when(size(values) > 0, result)

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def _locate_matches(found: Column) -> Column:
    """Add context and start offsets to one generator's matches by summing the preceding match and gap lengths."""

    def build_match(gap_start: Column, index: Column) -> Column:
        return struct(
            found.generator.alias("generator"),
            (gap_start + F.length(found.gaps[index])).alias("start"),
            found["values"][index].alias("value"),
            lower(right(found.gaps[index], lit(CONTEXT_CHARS))).alias("before"),
            lower(left(found.gaps[index + 1], lit(CONTEXT_CHARS))).alias("after"),
        )

    strides = transform(
        found["values"],
        lambda value, index: F.length(found.gaps[index]) + F.length(value),
    )
    return transform(exclusive_scan(strides, operator.add), build_match)


def _extract_features(match: Column) -> Column:
    length = F.length(match.value)
    generator_flags = [match.generator == i for i in range(len(GENERATORS))]

    def by_generator(
        selector: Callable[[CandidateGenerator], Column | str | bool],
    ) -> Column:
        return coalesce(
            *[
                when(flag, selector(generator))
                for flag, generator in zip(generator_flags, GENERATORS)
            ]
        )

    def is_preceded_by(keywords: str) -> Column:
        return match.before.rlike(rf"(?<!\p{{L}})({keywords})(?!\p{{L}})")

    def count_matches(pattern: str) -> Column:
        return regexp_count(match.value, lit(pattern))

    def build_candidate(is_valid: Column) -> Column:
        features = {
            "passes_check": is_valid,
            "typical": by_generator(
                lambda generator: match.value.rlike(generator.typical)
            ),
            "announced": by_generator(
                lambda generator: is_preceded_by(CONTEXT_PATTERNS[generator.kind])
            ),
            "announced_harmless": is_preceded_by(_NON_PII_PREFIX)
            | match.before.rlike(r"[$£€#] ?\z"),
            "followed_harmless": match.after.rlike(_NON_PII_SUFFIX),
            "inside_token": match.before.rlike(r"\w[./-]?\z")
            | match.after.rlike(r"^[./-]?\w"),
            "assigned": match.before.rlike(r"""[=:] ?["']?\z"""),
            "length": length,
            "digits": count_matches("[0-9]"),
            "letter_share": count_matches("[A-Za-z]") / length,
            "upper_share": count_matches("[A-Z]") / length,
            "groups": count_matches("[A-Za-z0-9]+"),
        }
        return struct(
            match.start.alias("start"),
            (match.start + length).alias("end"),
            by_generator(lambda generator: generator.kind).alias("kind"),
            (is_valid & by_generator(lambda generator: generator.base)).alias(
                "certain"
            ),
            array(
                *[
                    value.cast("double")
                    for value in (*map(features.get, _FEATURES), *generator_flags)
                ]
            ).alias("features"),
        )

    return let(
        by_generator(lambda generator: generator.check(match.value)), build_candidate
    )
