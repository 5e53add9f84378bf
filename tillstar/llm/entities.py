"""PII entity types: detection patterns, mention normalisation and surrogate generation.

Only column expressions are used. Patterns are Java regular expressions with bounded or possessive quantifiers,
so matching stays linear in the length of the text.
"""

from __future__ import annotations

import hmac
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, female and then male, in Latin, Cyrillic and Greek script.
GIVEN_NAMES = (
    "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica "
    "Julia Karen Laura Linda Lucia Margaret Maria Marie Mary Monika Olivia Patricia Priya Sarah Sophie Susan",
    "Ahmed Andreas Antonio Bob Carlos Charles Daniel David Diego Hans Jacques James Javier John Joseph Juan Klaus "
    "Luis Manuel Matthew Michael Miguel Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Thomas William",
    "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
)
TITLES = (
    "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra Srta"
)
# Name suffixes that indicate gender. Surrogates preserve them.
GENDERED_ENDINGS = (
    "ская ский ова ева ина ов ев ин а я ος ης ας ου η α ska ski ova ov a o"
)
# Each character is replaced from its own alphabet to preserve script, case and vowel/consonant pattern.
_LOWER_ALPHABETS = (
    *("aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü", "çñ"),
    *("аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ"),
)
_ALPHABETS = (string.digits, *_LOWER_ALPHABETS, *map(str.upper, _LOWER_ALPHABETS))
# Other letters are replaced from a code point range of their script, falling back to Latin of the same case.
_SCRIPT_LETTER_RANGES = {
    **{
        "IsHebrew": "את",
        "IsArabic": "بغ",
        "IsDevanagari": "कह",
        "IsThai": "กฮ",
        "IsHangul": "가갯",
    },
    **{
        "IsHiragana": "あん",
        "IsKatakana": "アン",
        "IsHan": "一乙",
        "Lu": "AZ",
        "L": "az",
    },
}
_HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")
# Character classes are not preserved for private keys, since leaking some of the bits can reveal the rest.
_BASE64_ALPHABETS = (string.ascii_letters + string.digits + "+/",)
# Maps each IBAN length (ISO 13616) to the countries that use it.
IBAN_LENGTHS = {
    **{
        15: "NO",
        16: "BE",
        18: "DK FI NL",
        19: "SI",
        20: "AT EE LT LU",
        21: "CH HR LI LV",
        22: "BG DE GB IE RS",
    },
    **{
        23: "AE IL",
        24: "CZ ES RO SA SE SK",
        25: "PT",
        26: "IS TR",
        27: "FR GR IT MC",
        28: "CY HU PL",
        29: "BR UA",
    },
}

_GIVEN_NAME_PATTERN = "|".join(" ".join(GIVEN_NAMES).split())
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES.split())})"
_NAME_PATTERN = r"\p{Lu}(?:'\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET_PATTERN = r"\p{XDigit}{1,4}+"
_ENTITY_PATTERNS = {
    "email": r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}+",
    "ip": rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "phone": r"(?:\+\d{1,3}[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
    "ipv6": r"(?i:[23]\p{XDigit}{3}|fd\p{XDigit}{2}|fe80)"
    rf"(?:(?::{_HEXTET_PATTERN}){{7}}|(?::{_HEXTET_PATTERN}){{0,5}}:(?::{_HEXTET_PATTERN}){{1,6}})",
    "mac": r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}|(?=[\d-]{0,16}[a-fA-F])\p{XDigit}{2}(?:-\p{XDigit}{2}){5}",
    "iban": "|".join(
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    ),
    "access_key": r"(?:AKIA|ASIA)[A-Z\d]{16}|AIza[\w-]{35}|gh[pousr]_[A-Za-z\d]{36}|xox[abp]-[A-Za-z\d-]{20,255}+",
    "private_key": r"[A-Za-z\d+/]{64,76}+\r?\n[A-Za-z\d+/=\r\n]*+",
    "given_name": _GIVEN_NAME_PATTERN,
    "name": _NAME_PATTERN,
}
_SECRET_LABEL_PATTERN = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']? ?"

# Mentions start at a word boundary. Each alternative begins with a cheap check that rejects most words.
MENTION_PATTERN = (
    r"(?<![\p{L}\d])(?:"
    + "|".join(
        [
            rf"(?=[^\s@]{{1,64}}+@){_ENTITY_PATTERNS['email']}",
            rf"(?=[\d+(])(?<!\d\.)(?:{'|'.join(_ENTITY_PATTERNS[kind] for kind in ('ip', 'ssn', 'card', 'phone'))})(?!\.\d)",
            rf"(?=\p{{XDigit}}{{2,4}}+[:-])(?:{_ENTITY_PATTERNS['ipv6']}|{_ENTITY_PATTERNS['mac']})",
            rf"(?=[A-Z]{{2}}\d)(?:{_ENTITY_PATTERNS['iban']})",
            rf"(?=[Agx])(?:{_ENTITY_PATTERNS['access_key']})",
            rf"(?<=\n)(?<=PRIVATE KEY-----\r?\n){_ENTITY_PATTERNS['private_key']}",
            rf"(?=\p{{Lu}})(?:(?=\p{{L}}++ \p{{Lu}})(?:{_GIVEN_NAME_PATTERN})|(?<=\p{{Ll}} )(?<=\b(?:{_GIVEN_NAME_PATTERN}|{_TITLE_PATTERN}) ){_NAME_PATTERN}"
            rf"|(?<=\p{{Lu}}\p{{Ll}}{{1,3}}\. )(?<=\b{_TITLE_PATTERN}\. ){_NAME_PATTERN})",
            rf"(?<![\p{{L}}.,] )(?<={_SECRET_LABEL_PATTERN}[=:] ?[\"']?)(?=[^\s\"']{{0,255}}?[\d_!#$%&*])"
            r"[^\s\"']{5,255}[^\s\"'.,;)]",
        ]
    )
    + r")(?![\p{L}\d])"
)


def filter_name_mentions(mentions: Column) -> Column:
    return F.filter(
        F.array_distinct(mentions),
        lambda mention: mention.rlike(rf"\A{_NAME_PATTERN}\z"),
    )


def build_mention_pattern(names: Column) -> Column:
    """Extend `MENTION_PATTERN` to match every other occurrence of the ``names`` already detected in a text."""
    names_pattern = F.concat(
        F.lit(r"|(?<![\p{L}\d])(?=\p{Lu})(?:"),
        F.array_join(names, "|"),
        F.lit(r")(?![\p{L}\d])"),
    )
    return F.concat(
        F.lit(MENTION_PATTERN), F.when(F.size(names) > 0, names_pattern).otherwise("")
    )


def classify_mention(mention: Column) -> Column:
    """Return the first matching entity type. An unmatched mention was detected by its label, so it is a ``secret``."""
    matches = [
        F.when(mention.rlike(rf"\A(?:{pattern})\z"), kind)
        for kind, pattern in _ENTITY_PATTERNS.items()
    ]
    return F.coalesce(*matches, F.lit("secret"))


def normalise_mention(kind: Column, mention: Column) -> Column:
    """Return the canonical form shared by all mentions of an entity.

    Addresses are case-normalised, numbers are stripped of punctuation, and phone numbers also of their country
    code. IPv6 addresses are expanded to eight hextets without leading zeros.
    """
    digits = _strip_punctuation(mention)
    return (
        F.when(kind == "email", F.lower(mention))
        .when(
            kind == "ipv6", F.regexp_replace(F.lower(_expand_ipv6(mention)), ":0+", ":")
        )
        .when(kind == "phone", F.right(digits, F.lit(10)))
        .when(kind.isin("card", "ssn", "iban", "mac"), F.upper(digits))
        .otherwise(mention)
    )


def format_surrogate(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the punctuation, case and padding of the original mention."""
    digits = _strip_punctuation(mention)
    country_code = F.when(
        kind == "phone", F.left(digits, F.length(digits) - 10)
    ).otherwise("")
    new_digits = F.concat(
        country_code,
        F.when(mention == F.upper(mention), surrogate).otherwise(F.lower(surrogate)),
    )

    def replace_digit(character: Column, index: Column) -> Column:
        digit_position = F.length(_strip_punctuation(F.left(mention, index + 1)))
        return F.when(
            _strip_punctuation(character) != "",
            F.substring(new_digits, digit_position, 1),
        ).otherwise(character)

    def match_case(character: Column, index: Column) -> Column:
        original = F.substring(mention, index + 1, 1)
        return F.when(original != F.lower(original), F.upper(character)).otherwise(
            character
        )

    def pad_hextet(old: Column, new: Column) -> Column:
        return F.concat(F.repeat(F.lit("0"), F.length(old) - F.length(new)), new)

    number = F.concat(
        _map_characters(mention, replace_digit),
        F.substr(new_digits, F.length(digits) + 1),
    )
    hextets = F.zip_with(
        F.split(_expand_ipv6(mention), ":"), F.split(surrogate, ":"), pad_hextet
    )
    address = F.when(
        kind == "ipv6", F.regexp_replace(F.array_join(hextets, ":"), "::+", "::")
    ).otherwise(surrogate)
    return (
        F.when(kind.isin("phone", "card", "ssn", "iban", "mac"), number)
        .when(kind.isin("email", "ipv6"), _map_characters(address, match_case))
        .otherwise(surrogate)
    )


def substitute_given_name(name: Column, secret: str) -> Column:
    """Map given names one-to-one within each gender and script, using a cyclic permutation keyed by ``secret``."""
    pairs = []
    for names in GIVEN_NAMES:
        permuted = sorted(
            names.split(),
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{next_name}"
            for name, next_name in zip(permuted, [*permuted[1:], permuted[0]])
        ]
    return F.str_to_map(F.lit(",".join(pairs)))[name]


def generate_surrogate(
    kind: Column, entity: Column, seed: Column, extra_length: int = 0
) -> Column:
    """Generate a surrogate from ``seed`` with the entity's type, script and format, ``extra_length`` characters longer.

    Preserves an email's top-level domain, an IPv6 address's first hextet, an access key's issuer prefix, a name's
    gendered suffix, a card's network digit and an IBAN's country code.
    """
    endings = "|".join(GENDERED_ENDINGS.split())
    prefix_length = (
        F.when(kind.isin("access_key", "iban", "ipv6"), 4)
        .when(kind.isin("card", "phone"), 1)
        .otherwise(0)
    )
    suffix = (
        F.when(kind == "email", F.regexp_extract(entity, r"\.[^.]*\z", 0))
        .when(kind == "name", F.regexp_extract(entity, rf"(?<=..)(?:{endings})\z", 0))
        .otherwise("")
    )
    body = F.substring(
        entity, prefix_length + 1, F.length(entity) - prefix_length - F.length(suffix)
    )
    body = F.concat(
        body,
        F.repeat(F.when(kind.isin("name", "email"), "a").otherwise("0"), extra_length),
    )
    is_hex = kind.isin("ipv6", "mac") | (
        (kind == "secret") & entity.rlike(r"\A\p{XDigit}+\z")
    )
    alphabets = F.when(is_hex, F.lit(list(_HEX_ALPHABETS))).when(
        kind == "private_key", F.lit(list(_BASE64_ALPHABETS))
    )
    randomised = _randomise_characters(
        body, seed, alphabets.otherwise(F.lit(list(_ALPHABETS)))
    )
    # A hextet with a leading 0 is equivalent to a shorter one, so it would bypass the collision check.
    randomised = F.replace(
        randomised, F.when(kind == "ipv6", ":0").otherwise(""), F.lit(":1")
    )
    return F.when(kind == "ip", _generate_ipv4(entity, seed, extra_length)).otherwise(
        F.concat(F.left(entity, prefix_length), randomised, suffix)
    )


def with_check_digit(kind: Column, entity: Column, surrogate: Column) -> Column:
    """Set check digits so the surrogate passes Luhn (cards) or mod-97 (IBANs) if and only if the entity does."""
    body = F.left(surrogate, F.length(surrogate) - 1)
    luhn_digit = F.pmod(
        _luhn_sum(entity) - _luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)
    )
    iban_digits = (
        F.pmod(
            _iban_remainder(entity)
            - _iban_remainder(F.overlay(surrogate, F.lit("02"), 3)),
            F.lit(97),
        )
        + 2
    )
    return (
        F.when(kind == "card", F.concat(body, luhn_digit.cast("string")))
        .when(
            kind == "iban",
            F.overlay(surrogate, F.lpad(iban_digits.cast("string"), 2, "0"), 3),
        )
        .otherwise(surrogate)
    )


def _strip_punctuation(number: Column) -> Column:
    """Remove non-alphanumeric characters. Letters are kept because IBANs and MAC addresses contain them."""
    return F.regexp_replace(number, r"\P{Alnum}", "")


def _expand_ipv6(address: Column) -> Column:
    """Expand the ``::`` in an IPv6 address into one empty hextet per omitted hextet."""
    colon_count = F.greatest(9 - F.regexp_count(address, F.lit(":")), F.lit(2))
    return F.replace(address, F.lit("::"), F.repeat(F.lit(":"), colon_count))


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.array_remove(F.split(text, ""), ""), func), "")


def _seeded_index(seed: Column, position: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, position), F.lit(num_choices)).cast("int")


def _randomise_characters(text: Column, seed: Column, alphabets: Column) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        script_alphabets = [
            F.when(
                character.rlike(rf"\p{{{char_class}}}"),
                "".join(map(chr, range(ord(first), ord(last) + 1))),
            )
            for char_class, (first, last) in _SCRIPT_LETTER_RANGES.items()
        ]
        matching_alphabet = F.get(
            F.filter(alphabets, lambda candidate: candidate.contains(character)), 0
        )
        alphabet = F.coalesce(matching_alphabet, *script_alphabets, character)
        return F.substring(
            alphabet, _seeded_index(seed, index, F.length(alphabet)) + 1, 1
        )

    return _map_characters(text, replace_character)


def _generate_ipv4(entity: Column, seed: Column, extra_length: int) -> Column:
    """Generate an IPv4 surrogate whose octets have the same digit counts as the entity's.

    A non-zero ``extra_length`` lifts that constraint, and a value of 8 or more also allows octets above 255.
    """

    def generate_octet(octet: Column, index: Column) -> Column:
        if extra_length:
            return _seeded_index(seed, index, 256 << extra_length // 8)
        min_value, num_choices = (
            F.element_at(F.lit(bounds), F.length(octet))
            for bounds in ([1, 10, 100], [9, 90, 124])
        )
        return min_value + _seeded_index(seed, index, num_choices)

    return F.array_join(
        F.transform(F.split(entity, r"\."), generate_octet).cast("array<string>"), "."
    )


def _iban_remainder(iban: Column) -> Column:
    """Compute the IBAN modulo 97, after moving its first four characters to the end and mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(
        F.split(F.regexp_replace(iban, r"\A(.{4})(.*)", "$2$1"), ""),
        F.lit(0),
        update_remainder,
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
