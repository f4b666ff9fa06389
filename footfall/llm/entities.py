"""Detect PII in text with regular expressions, using only built-in column expressions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from footfall.llm.names import NAMES_BY_SCRIPT, TITLES

NAME_KIND = "name"


class EntityPattern(NamedTuple):
    """The regexes for an entity type: ``value`` matches the identifier, and ``lead`` a prefix that is left unchanged.

    If ``spaced`` is set, only the value's letters and digits count, so different formats resolve to the same entity.
    """

    value: str
    lead: str = ""
    spaced: bool = False


_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_COUNTRY_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ .-]?"
)
_SECRET_ASSIGNMENT = r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']? ?[:=] ?(?:["']|(?=\S{0,64}\d))"""
_KEY_PREFIX = r"(?:AKIA|gh[opsu]_|sk-|xox[abp]-|Bearer )(?=[\w-]{16})"

# If two patterns match at the same position, the first takes precedence. No checksums: a mistyped number is still PII.
ENTITY_PATTERNS = {
    "email": EntityPattern(
        rf"[\p{{L}}\p{{N}}][\p{{L}}\p{{N}}._%+-]{{0,127}}+@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{0,8}}\.\p{{L}}{{2,24}}"
    ),
    "secret": EntityPattern(
        r"(?=[_+/.-]{0,3}\p{Alnum})[\w+/.-]{7,}[\w+/]",
        lead=f"{_SECRET_ASSIGNMENT}|{_KEY_PREFIX}",
    ),
    "iban": EntityPattern(
        r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4})(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
        spaced=True,
    ),
    "card": EntityPattern(
        r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}", spaced=True
    ),
    "ssn": EntityPattern(r"\d{3}-\d{2}-\d{4}", spaced=True),
    "ipv4": EntityPattern(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "mac": EntityPattern(r"\p{XDigit}{2}(?:[:-]\p{XDigit}{2}){5}(?!:)", spaced=True),
    "ipv6": EntityPattern(
        rf"\p{{XDigit}}{{4}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})"
    ),
    "phone": EntityPattern(
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|(?<=\+\d{1,3}[ .-]?)(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,11}",
        lead=f"(?:{_COUNTRY_CODE})?",
        spaced=True,
    ),
}

_CAPITALISED = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}"
_NAME_PART = f"{_CAPITALISED}(?:-{_CAPITALISED})?"
_GIVEN_NAME = "|".join(
    name
    for script in NAMES_BY_SCRIPT.values()
    for name in f"{script.women} {script.men}".split()
)
_TITLES = rf"(?:(?:{'|'.join(TITLES.split())})\.? ){{1,3}}"
_FULL_NAME = rf"(?=\p{{Lu}})(?:{_GIVEN_NAME})(?:-{_CAPITALISED})?(?: \p{{Lu}}\.)?(?: {_NAME_PART}){{1,2}}"
_PERSON = f"{_TITLES}{_NAME_PART}(?: {_NAME_PART}){{0,2}}|{_FULL_NAME}"
_STRUCTURED = "|".join(
    f"(?:{pattern.lead})(?:{pattern.value})" for pattern in ENTITY_PATTERNS.values()
)
# Most words are plain lowercase and cannot start a mention, so skip them before trying any entity pattern.
_PLAIN_WORD = r"[a-zß-ÿ]++[.,]?+\s(?![:=])"
_OPEN = rf"(?<![\p{{L}}\p{{N}}])(?!{_PLAIN_WORD})(?=[\p{{L}}\p{{N}}+(])(?:"
_CLOSE = r")(?![\p{L}\p{N}])"


def contains_pii(text: Column) -> Column:
    """Return whether the text contains any PII, or false if it is null."""
    return coalesce(text.rlike(f"{_OPEN}{_STRUCTURED}|{_PERSON}{_CLOSE}"), lit(False))


def build_mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches all PII mentions in the text.

    Person names are detected by a title, or by a known given name followed by a family name. Each word of a detected
    name then counts as a mention anywhere in the text, even on its own.
    """
    person_names = regexp_extract_all(text, lit(f"{_OPEN}{_PERSON}{_CLOSE}"), 0)
    without_titles = transform(
        person_names, lambda name: regexp_replace(name, f"^{_TITLES}", "")
    )
    name_parts = array_distinct(
        regexp_extract_all(array_join(without_titles, " "), lit("[^ .-]{2,}"), 0)
    )
    return concat(lit(_OPEN), concat_ws("|", lit(_STRUCTURED), name_parts), lit(_CLOSE))


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind``, ``lead``, ``value`` and ``entity`` (the normalised value)."""

    def build_struct(kind: str, prefix: Column, strip_separators: bool) -> Column:
        value = substr(mention, length(prefix) + 1)
        stripped = (
            regexp_replace(value, r"\P{Alnum}", "") if strip_separators else value
        )
        entity = stripped if kind in (NAME_KIND, "secret") else lower(stripped)
        return struct(
            lit(kind).alias("kind"),
            prefix.alias("lead"),
            value.alias("value"),
            entity.alias("entity"),
        )

    cases = []
    for kind, pattern in ENTITY_PATTERNS.items():
        anchored_regex = f"^({pattern.lead})(?:{pattern.value})$"
        cases.append(
            when(
                mention.rlike(anchored_regex),
                build_struct(
                    kind, regexp_extract(mention, anchored_regex, 1), pattern.spaced
                ),
            )
        )
    return coalesce(*cases, build_struct(NAME_KIND, lit(""), False))


def apply_original_format(surrogate: Column, kind: Column, original: Column) -> Column:
    """Apply the separators and capitalisation of the original value to its normalised surrogate."""
    separators = split(original, r"\p{Alnum}")
    with_separators = array_join(
        zip_with(
            separators, split(surrogate, ""), lambda sep, char: concat_ws("", sep, char)
        ),
        "",
    )
    formatted = when(
        kind.isin(*(name for name in ENTITY_PATTERNS if ENTITY_PATTERNS[name].spaced)),
        with_separators,
    ).otherwise(surrogate)
    cased_chars = zip_with(split(formatted, ""), split(original, ""), in_case_of)
    return when(kind == NAME_KIND, surrogate).otherwise(array_join(cased_chars, ""))


def in_case_of(letter: Column, model: Column) -> Column:
    """Uppercase ``letter`` if the reference character ``model`` is uppercase; otherwise return it unchanged."""
    return when(model != lower(model), upper(letter)).otherwise(letter)
