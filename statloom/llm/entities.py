"""PII detection patterns and canonicalisation of entity mentions, implemented entirely as Spark expressions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

FEMALE, MALE, FAMILY = 0, 1, 2

GivenNames = Mapping[tuple[str, int], str]

# Common given names by script and gender.
GIVEN_NAMES: GivenNames = {
    ("Latin", FEMALE): """
        Alice Ana Anna Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer Julia Laura Linda
        Lucía Maria María Marie Mary Olivia Sarah Sofia Sophie Susan Ursula
    """,
    ("Latin", MALE): """
        Antonio Bob Carlos Daniel David François Hans Jacques James Javier Jean John José Juan Jürgen Klaus Luis Michael
        Miguel Paul Peter Pierre Richard Robert Thomas William Wolfgang
    """,
    ("Cyrillic", FEMALE): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    ("Cyrillic", MALE): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей",
    ("Greek", FEMALE): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("Greek", MALE): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}
# Honorifics that precede a name, keyed by implied gender.
TITLES = {
    FEMALE: "Frau|Madame|Miss|Mme|Mrs|Ms|Señora|Sra",
    MALE: "Herrn|Herr|Monsieur|Mr|Señor|Sr",
    FAMILY: "Dr|Prof",
}

# Caseless letters, such as Chinese characters, are written without spaces, so they count as word boundaries.
START = r"(?<![\p{LC}\p{N}])"
END = r"(?![\p{LC}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_SECRET_LABEL = (
    r"""(?i:token|secret|password|passwd|api[_-]?key)["']? {0,3}[=:] {0,3}["']?"""
)
_SECRET_BRAND = r"(?:AKIA|gh[pousr]_|sk_live_|xox[abp]-)"
_NAME_WORD = r"(?:\p{Lu}')?\p{Lu}\p{Ll}{1,40}+(?:-?\p{Lu}\p{Ll}{1,40}+)?"
NAME_WORD_PATTERN = rf"(?=\p{{Lu}})(?:{_NAME_WORD}|(?:\p{{Lu}}')?\p{{Lu}}{{2,41}}+(?:-\p{{Lu}}{{2,41}}+)?)"
"""Matches a capitalised or all-uppercase word."""
# Street types follow the street name in English, precede it in French and Spanish, and are a suffix in German.
_STREET_TYPES = {
    "en": "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St",
    "fr": "allée|avenue|boulevard|chemin|impasse|quai|rue",
    "es": "Avenida|Calle|Paseo|Plaza",
    "de": "allee|gasse|platz|strasse|straße",
}
_PARTICLE = r"(?:de la |de los |del |des |de |du |de l'|d')?"
_HOUSE = r"[1-9]\d{0,4}+[A-Za-z]?+"
_STREET_NAME = rf"{_NAME_WORD}(?: {_NAME_WORD}){{0,2}}"
STREET_TYPE_PATTERN = (
    rf"(?iu)(?<= )(?:{_STREET_TYPES['en']})$|(?:{_STREET_TYPES['de']})(?= \d)"
    rf"|(?<![^ ])(?:{_STREET_TYPES['fr']}|{_STREET_TYPES['es']}) {_PARTICLE}"
)
"""Matches the street type, which is preserved so that the surrogate still looks like an address."""

# Regex for each PII type. If two patterns match at the same position, the one listed first takes precedence.
PII_PATTERNS = {
    "email": r"[\p{LC}\d][\p{LC}\d._%+-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    "secret": rf"{_SECRET_LABEL}(?=[\w+/-]{{16}}|[\w+/-]{{0,15}}\d)[\w+/-]{{8,}}+|{_SECRET_BRAND}[\w-]{{16,}}+",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?",
    "card": r"(?=4|5[1-5]|2[2-7]|3[457]|6[025])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ipv4": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEXTET}:(?:(?:{_HEXTET}:){{6}}{_HEXTET}|(?:(?:{_HEXTET}:){{1,5}}|(?<=\d:))(?::{_HEXTET}){{1,5}})",
    "phone": (
        r"(?=[\d+(])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}|0\d(?:[ .]\d\d){4})"
    ),
    "address": (
        rf"{_HOUSE}(?: {_STREET_NAME} (?:{_STREET_TYPES['en']})|,? (?:{_STREET_TYPES['fr']}) {_PARTICLE}{_STREET_NAME})"
        rf"|(?=\p{{Lu}})(?:(?:{_STREET_TYPES['es']}) {_PARTICLE}{_STREET_NAME},?|{_NAME_WORD}(?<={_STREET_TYPES['de']})) {_HOUSE}"
    ),
}
SEPARATOR_PATTERN = r"\.?\s"
MENTION_PATTERN = rf"(?:\G{SEPARATOR_PATTERN}(?=\p{{Lu}}))?{START}(?:{'|'.join(PII_PATTERNS.values())}|{NAME_WORD_PATTERN}){END}"
"""Matches an identifier or candidate name, with its leading `SEPARATOR_PATTERN` if it directly follows a match."""
# Non-identifying mention prefixes, which are left unchanged.
_PREFIX_PATTERNS = {
    "secret": f"^(?:{_SECRET_LABEL})?{_SECRET_BRAND}?",
    "phone": r"^(?:\+\d{1,3}(?=\D)|\+\d|1(?=\D)|0(?=\d\D))",
}
GROUPED_KINDS = ("iban", "card", "ssn", "phone")
"""PII types whose values may contain separators used only for formatting."""


def case_by_key(key: Column, cases: Mapping[object, Column]) -> Column:
    """Build a CASE WHEN expression that selects the value for `key`, or null if no case matches."""
    (first_key, first_value), *rest = cases.items()
    return reduce(
        lambda acc, case: acc.when(key == case[0], case[1]),
        rest,
        F.when(key == first_key, first_value),
    )


def split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum modulo 10, which is 0 for a number with a valid check digit."""
    weighted_digits = F.transform(
        split_characters(F.reverse(digits)),
        lambda digit, i: digit.try_cast("int") * (1 + i % 2),
    )
    return (
        F.aggregate(
            weighted_digits, F.lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum of an IBAN without spaces, which is 1 if the check digits are valid."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    numbers = F.transform(
        split_characters(rotated),
        lambda character: F.conv(character, 36, 10).cast("int"),
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )


def folded(word: Column) -> Column:
    """Case-fold a word by uppercasing and then lowercasing it, so that "ß" and "ss" compare equal."""
    # The trim prevents the optimiser from collapsing lower(upper(x)) into lower(x).
    return F.lower(F.trim(F.upper(word)))


def _strip_separators(mention: Column) -> Column:
    return F.regexp_replace(mention, r"[^A-Z\d]", "")


def classify_mention(mention: Column) -> Column:
    """Return the PII type whose pattern matches the mention, or null if none matches or checksum validation fails."""
    checksum_valid = {
        "card": luhn_remainder(_strip_separators(mention)) == 0,
        "iban": iban_remainder(_strip_separators(mention)) == 1,
    }
    kind = F.when(mention.rlike(f"^{NAME_WORD_PATTERN}$"), "name")
    for name, pattern in PII_PATTERNS.items():
        kind = kind.when(
            mention.rlike(f"^(?:{pattern})$"),
            F.when(checksum_valid.get(name, F.lit(True)), name),
        )
    return kind


def extract_prefix(kind: Column, mention: Column) -> Column:
    """Extract the mention prefix to preserve, such as a country code or the label of a secret."""
    return case_by_key(
        kind,
        {
            name: F.regexp_extract(mention, pattern, 0)
            for name, pattern in _PREFIX_PATTERNS.items()
        },
    ).otherwise("")


def canonicalize(kind: Column, body: Column) -> Column:
    """Return the canonical value shared by all variants of an entity, given a mention without its prefix."""
    canonical = case_by_key(kind, {"secret": body, "name": folded(body)})
    return canonical.when(kind.isin(*GROUPED_KINDS), _strip_separators(body)).otherwise(
        F.lower(body)
    )
