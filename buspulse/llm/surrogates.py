"""Keyed pseudonymization of PII, with surrogates that preserve kind, script, gender and format."""

import hmac
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    floor,
    format_string,
    left,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from buspulse.functions.lookup import json_literal
from buspulse.llm.entities import GENDERED_SUFFIX_PATTERN, GIVEN_NAMES
from buspulse.llm.expressions import case_when, let, total

# Each character is replaced by one from the same class: digits, or the vowels or consonants of its script.
_CHARACTER_CLASSES = {
    r"\p{N}": "0123456789",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстх",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华文平安",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{L}": "bcdfghklmnprstvw",
}
# Variable-length kinds. Their surrogates are lengthened after repeated collisions, since the value space is too small.
_FREE_FORM_KINDS = ["email", "surname", "credential"]
_ATTEMPTS_PER_LENGTH = 4


@dataclass(frozen=True)
class SurrogateGenerator:
    """Generates deterministic surrogates from a secret ``key``.

    Anyone with ``key`` can verify guesses of the original values. A key derived from it appears in query plans.
    """

    key: str = field(repr=False)

    def entity_id(self, kind: Column, canonical: Column) -> Column:
        """Return a keyed hash that identifies an entity without revealing its value."""
        secret = lit(self._digest("entity"))
        return sha2(
            concat(secret, sha2(concat_ws(":", secret, kind, canonical), 256)), 256
        )

    def draw(self, kind: Column, canonical: Column, attempt: Column) -> Column:
        """Generate an entity's surrogate in canonical form. Each ``attempt`` yields a new one, except for given names."""

        def generate(seed: Column) -> Column:
            def rand_int(index: Column, bound: Column) -> Column:
                return pmod(xxhash64(seed, attempt, index), bound).cast("int")

            pad_length = floor(attempt / _ATTEMPTS_PER_LENGTH).cast("int")
            padding = when(
                kind.isin(_FREE_FORM_KINDS),
                repeat(regexp_extract(canonical, r"[\p{L}\p{N}]", 0), pad_length),
            )
            template = concat_ws("", padding, canonical)
            prefix_length = when(
                kind == "phone", when(canonical.rlike("^[17]"), 1).otherwise(2)
            )
            prefix_length = (
                prefix_length.when(kind == "card", 1)
                .when(kind == "iban", 2)
                .otherwise(0)
            )
            suffix_length = when(
                kind == "email", length(substring_index(canonical, ".", -1))
            ).otherwise(0)
            return let(
                _randomize_characters(
                    template, prefix_length, length(template) - suffix_length, rand_int
                ),
                lambda randomized: when(
                    kind == "given_name", self._given_names()[canonical]
                )
                .when(
                    kind == "ipv4",
                    _randomize_ipv4(canonical, pad_length == 0, rand_int),
                )
                .when(kind == "card", _match_luhn_validity(canonical, randomized))
                .when(kind == "iban", _with_iban_check_digits(upper(randomized)))
                .otherwise(randomized),
            )

        return let(self.entity_id(kind, canonical), generate)

    def _given_names(self) -> Column:
        """Map names by a keyed cyclic permutation per script and gender, so there are no fixed points or collisions."""
        cycles = [
            sorted(names.split(), key=self._digest) for names in GIVEN_NAMES.values()
        ]
        replacements = {
            name: cycle[i - 1] for cycle in cycles for i, name in enumerate(cycle)
        }
        return json_literal(replacements, "map<string,string>")

    def _digest(self, message: str) -> str:
        return hmac.new(self.key.encode(), message.encode(), "sha256").hexdigest()


def apply_mention_format(mention: Column, surrogate: Column) -> Column:
    """Format a canonical surrogate with the separators, case and gendered suffix of ``mention``."""
    value, kind = mention.value, mention.kind

    def replace_alphanumeric(character: Column, index: Column) -> Column:
        offset_from_end = regexp_count(substr(value, index + 1), lit("[0-9A-Z]"))
        return when(
            character.rlike("[0-9A-Z]"), substring(surrogate, -offset_from_end, 1)
        ).otherwise(character)

    def match_case(character: Column, index: Column) -> Column:
        return when(
            substring(value, index + 1, 1).rlike(r"\p{Lu}"), upper(character)
        ).otherwise(character)

    suffix = when(
        kind == "surname", regexp_extract(value, GENDERED_SUFFIX_PATTERN, 0)
    ).otherwise("")
    return (
        when(kind.isin("ipv4", "given_name"), surrogate)
        .when(
            kind.isin(_FREE_FORM_KINDS),
            concat(_map_characters(surrogate, match_case), suffix),
        )
        .otherwise(_map_characters(value, replace_alphanumeric))
    )


def _map_characters(
    text: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    return array_join(transform(split(text, ""), replace), "")


def _randomize_characters(
    template: Column,
    start: Column,
    end: Column,
    rand_int: Callable[[Column, Column], Column],
) -> Column:
    """Randomize each ``template`` character in [``start``, ``end``) within its class. Hex strings stay hexadecimal."""

    def replace(character: Column, index: Column) -> Column:
        branches = [
            (character.rlike(pattern), alphabet)
            for pattern, alphabet in _CHARACTER_CLASSES.items()
        ]
        choices = case_when(
            [
                (
                    character.between("a", "f") & template.rlike("^[0-9a-f]{12,}$"),
                    "abcdef",
                ),
                *branches,
            ]
        )
        replacement = let(
            choices,
            lambda alphabet: substring(
                alphabet, rand_int(index, length(alphabet)) + 1, 1
            ),
        )
        return coalesce(when((index >= start) & (index < end), replacement), character)

    return _map_characters(template, replace)


def _randomize_ipv4(
    template: Column, keep_widths: Column, rand_int: Callable[[Column, Column], Column]
) -> Column:
    def replace(octet: Column, index: Column) -> Column:
        width = when(keep_widths, length(octet)).otherwise(0)
        low = lit([1, 1, 10, 100])[width]
        high = lit([255, 10, 100, 255])[width]
        return (low + rand_int(index, high - low)).cast("string")

    return array_join(transform(split(template, r"\."), replace), ".")


def _match_luhn_validity(original: Column, digits: Column) -> Column:
    """Set the check digit so that ``digits`` passes the Luhn check if and only if ``original`` does."""

    def luhn_sum(number: Column) -> Column:
        def apply_weight(digit: Column, index: Column) -> Column:
            return (
                when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        return total(transform(split(reverse(number), ""), apply_weight))

    payload = left(digits, length(digits) - 1)
    return concat(
        payload,
        pmod(luhn_sum(original) - luhn_sum(concat(payload, lit("0"))), lit(10)).cast(
            "string"
        ),
    )


def _with_iban_check_digits(iban: Column) -> Column:
    def update_mod97(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)
