"""Generate format-preserving surrogate values for entities, using only built-in column expressions."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from footfall.llm.columns import let
from footfall.llm.entities import NAME_KIND, in_case_of
from footfall.llm.names import NAMES_BY_SCRIPT, ScriptNames

# Number of length-preserving attempts. Later attempts produce longer values, so an unused surrogate always exists.
STRICT_ATTEMPTS = 12

# Replacement alphabet for each character class. The first matching class is used; other characters are unchanged.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    r"[aeiouAEIOU]": "aeiou",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхчшюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsArabic}": "ابتجحدرزسشصطعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsHan}": "安白春东方高海华金兰林明平青山天文小阳云",
    r"\p{L}": "bcdfghjklmnpqrstvwxz",
}
_HMAC_BLOCK_BYTES = 64


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the HMAC-SHA-256 of the message as a hex string."""
    padded_key = (
        key if len(key) <= _HMAC_BLOCK_BYTES else hashlib.sha256(key).digest()
    ).ljust(_HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def generate_surrogate(
    kind: Column, entity: Column, attempt: Column, key: bytes
) -> Column:
    """Generate a surrogate in canonical form, determined only by the key, the entity and the zero-based attempt.

    Names keep their script and gender. Other values keep their length and the class of each character. Card numbers
    also keep their first digit, IBANs their country code and emails their top-level domain. Check digits are valid.
    """
    pad_length = greatest(attempt - STRICT_ATTEMPTS + 1, lit(0))
    padding = repeat(lit("0"), pad_length)
    template = concat(entity, padding)
    tld_pattern = r"\.[^.]*$"

    def generate_from_seed(seed: Column) -> Column:
        def randomise_from(offset: int) -> Column:
            return _randomise_characters(seed, substr(template, lit(offset + 1)))

        email_template = concat(padding, regexp_replace(entity, tld_pattern, ""))
        name_candidates = [
            when(
                entity.rlike(rf"^\p{{Is{script}}}"),
                _generate_name(seed, entity, attempt, script_names),
            )
            for script, script_names in NAMES_BY_SCRIPT.items()
        ]
        return (
            when(kind == NAME_KIND, coalesce(*name_candidates, randomise_from(0)))
            .when(
                kind == "email",
                concat(
                    _randomise_characters(seed, email_template),
                    regexp_extract(entity, tld_pattern, 0),
                ),
            )
            .when(
                kind == "card",
                let(
                    concat(left(entity, lit(1)), randomise_from(2)), _append_luhn_digit
                ),
            )
            .when(
                kind == "iban",
                let(
                    randomise_from(4),
                    lambda account: _build_iban(left(entity, lit(2)), account),
                ),
            )
            .when(
                kind.isin("phone", "ssn"),
                concat(_seeded_choice(seed, lit(-1), "234578"), randomise_from(1)),
            )
            .when(
                kind == "ipv4",
                _generate_ipv4_address(
                    seed, concat(entity, repeat(lit(".0"), pad_length)), attempt
                ),
            )
            .otherwise(randomise_from(0))
        )

    return let(
        hmac_sha256(key, concat_ws(" ", kind, attempt, entity)), generate_from_seed
    )


def _seeded_int(seed: Column, index: Column, upper_bound: Column | int) -> Column:
    return pmod(xxhash64(seed, index), lit(upper_bound)).cast("int")


def _seeded_choice(seed: Column, index: Column, options: Sequence[str]) -> Column:
    return get(
        split(lit(" ".join(options)), " "), _seeded_int(seed, index, len(options))
    )


def _join_generated_parts(
    count: Column, generate_part: Callable[[Column], Column], separator: str
) -> Column:
    return array_join(
        transform(array_repeat(lit(0), count), lambda _, index: generate_part(index)),
        separator,
    )


def _randomise_characters(seed: Column, template: Column) -> Column:
    """Replace each letter and digit with a pseudorandom one of the same class and case. Hex strings stay valid hex."""

    def replace_char(is_hex: Column, char: Column, index: Column) -> Column:
        alphabet = coalesce(
            when(is_hex & char.rlike("[a-fA-F]"), "abcdef"),
            *(
                when(char.rlike(char_class), letters)
                for char_class, letters in _ALPHABETS.items()
            ),
            char,
        )
        replacement = let(
            alphabet,
            lambda letters: substring(
                letters, _seeded_int(seed, index, length(letters)) + 1, 1
            ),
        )
        return let(replacement, lambda new_char: in_case_of(new_char, char))

    def replace_all_chars(is_hex: Column) -> Column:
        return transform(
            split(template, ""), lambda char, index: replace_char(is_hex, char, index)
        )

    return array_join(let(template.rlike(r"^[\p{XDigit}:]+$"), replace_all_chars), "")


def _generate_name(
    seed: Column, name: Column, attempt: Column, script_names: ScriptNames
) -> Column:
    """Generate a same-gender given name or a family name. Later attempts use longer names to reduce collisions."""

    def generate_given_name(names: str) -> Column:
        surrogate = _join_generated_parts(
            (attempt / 3).cast("int") + 1,
            lambda index: _seeded_choice(seed, index, names.split()),
            "-",
        )
        return when(name.rlike(f"^(?:{'|'.join(names.split())})$"), surrogate)

    def choose_ending(endings: str) -> Column:
        return _seeded_choice(seed, lit(-2), endings.split())

    is_feminine = name.rlike(f"(?:{script_names.feminine_mark})$")
    family_name = concat(
        _seeded_choice(seed, lit(-1), script_names.stems.split()),
        _join_generated_parts(
            (attempt / 2).cast("int"),
            lambda index: _seeded_choice(seed, index, script_names.links.split()),
            "",
        ),
        when(is_feminine, choose_ending(script_names.feminine_endings)).otherwise(
            choose_ending(script_names.endings)
        ),
    )
    return coalesce(
        generate_given_name(script_names.women),
        generate_given_name(script_names.men),
        family_name,
    )


def _append_luhn_digit(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(digits), ""), apply_weight),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _build_iban(country_code: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country_code, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country_code, format_string("%02d", 98 - remainder), account)


def _generate_ipv4_address(seed: Column, template: Column, attempt: Column) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count for the first half of ``STRICT_ATTEMPTS``."""

    def generate_octet(original: Column, index: Column) -> Column:
        n_digits = when(attempt < STRICT_ATTEMPTS // 2, length(original))
        low = when(n_digits == 3, 100).when(n_digits == 2, 10).otherwise(1)
        high = when(n_digits == 1, 10).when(n_digits == 2, 100).otherwise(255)
        return (low + _seeded_int(seed, index, high - low)).cast("string")

    return array_join(transform(split(template, r"\."), generate_octet), ".")
