"""Replace personal data (PII) with realistic surrogates, using only Spark's built-in functions.

Each surrogate is derived from a secret key and the entity's value. It preserves the kind, script and format, and the
gender of names. An entity maps to the same surrogate across the corpus, regardless of spelling. A surrogate that
collides with a real value in the corpus or another entity's surrogate is regenerated, so the mapping is one-to-one.

Only mentions and entities are shuffled. Texts are shuffled only if their replacements are too large to broadcast.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm import entities
from statloom.llm.entities import (
    FAMILY,
    FEMALE,
    GIVEN_NAMES,
    MALE,
    GivenNames,
    case_by_key,
    split_characters,
)
from statloom.llm.names import follows_title_or_given_name, learn_names
from statloom.operators.joins import prepare_lookup, join_skewed_lookup
from statloom.workspace import materialize

# Per script: the vowels and consonants used in surrogates, and the suffixes of female and male given names.
_LETTERS = {
    "Latin": ("aeiou", "bcdfghklmnprstvz", "a", "o"),
    "Cyrillic": ("аеиоу", "бвгдзклмнпрстф", "а", "ий"),
    "Greek": ("αειοω", "βγδζκλμνπρτφχ", "α", "ος"),
}
# Family name suffixes that indicate gender; surrogates preserve them.
_GENDERED_ENDING = "(?:ska|ski|ová|dóttir|ова|ева|ина|ская|ов|ев|ин|ский|ος|ης|ου)$"
# Given names are first sampled from the known list. After `_PLAIN_ATTEMPTS`, a format is assumed to be exhausted and
# surrogates get longer.
_LISTED_ATTEMPTS, _PLAIN_ATTEMPTS = 1, 4
_DOCUMENT_KEY_COLUMNS = ["id_hash", "text_hash"]


def _derive_seed(key: str, *parts: Column) -> Column:
    """Derive a seed from a keyed hash of `parts`, so it cannot be computed without the key."""
    inner, outer = (
        F.lit(hashlib.sha256(f"{label}:{key}".encode()).hexdigest())
        for label in ("inner", "outer")
    )
    return F.sha2(F.concat(outer, F.sha2(F.concat_ws("\n", inner, *parts), 256)), 256)


def _seeded_randint(
    seed: Column, position: Column | int, num_choices: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(num_choices)).cast("int")


def _detect_script(text: Column) -> Column:
    has_cyrillic = text.rlike(r"\p{IsCyrillic}")
    has_greek = text.rlike(r"\p{IsGreek}")
    return F.when(has_cyrillic, "Cyrillic").when(has_greek, "Greek").otherwise("Latin")


def _randomize_characters(template: Column, seed: Column, is_hex: Column) -> Column:
    """Replace each digit, vowel and consonant in the template with a random one of the same script and case."""

    def randomize_char(char: Column, position: Column) -> Column:
        lowercase = F.lower(char)
        letters = {
            script: F.when(F.contains(F.lit(vowels), lowercase), vowels).otherwise(
                consonants
            )
            for script, (vowels, consonants, *_) in _LETTERS.items()
        }
        alphabet = F.when(lowercase.rlike(r"\d"), "0123456789").when(
            ~lowercase.rlike(r"\p{L}"), char
        )
        alphabet = alphabet.when(is_hex, "abcdef").otherwise(
            case_by_key(_detect_script(lowercase), letters)
        )
        sampled = F.substr(
            alphabet, 1 + _seeded_randint(seed, position, F.length(alphabet)), F.lit(1)
        )
        return F.when(char == lowercase, sampled).otherwise(F.upper(sampled))

    return F.array_join(F.transform(split_characters(template), randomize_char), "")


def _generate_name(
    stem: Column, seed: Column, attempt: int, given_names: GivenNames
) -> Column:
    value = F.col("value")
    style = F.col("style")
    script = _detect_script(F.col("value"))
    original_suffix = F.regexp_extract(value, _GENDERED_ENDING, 0)
    suffixes = {
        name: case_by_key(
            style, {FEMALE: F.lit(female), MALE: F.lit(male), FAMILY: original_suffix}
        )
        for name, (*_, female, male) in _LETTERS.items()
    }
    pools = {
        f"{name}{gender}": F.lit(" ".join(names.lower().split()))
        for (name, gender), names in given_names.items()
    }
    pool = F.split(case_by_key(F.concat(script, style.cast("string")), pools), " ")
    known_name = F.when(
        F.lit(attempt < _LISTED_ATTEMPTS),
        F.get(pool, _seeded_randint(seed, -1, F.array_size(pool))),
    )
    return F.coalesce(known_name, F.concat(stem, case_by_key(script, suffixes)))


def _generate_ip_address(seed: Column, attempt: int) -> Column:
    """Generate an IP address with the same digit count per octet. Retries allow any octet, then fall back to IPv6."""
    if attempt >= 8 * _PLAIN_ATTEMPTS:
        return F.concat_ws(
            ":",
            F.lit("2001:db8:"),
            *[F.substring(seed, 1 + 4 * group, 4) for group in range(4)],
        )

    def generate_octet(original: Column, index: Column) -> Column:
        by_length = {
            1: 1 + _seeded_randint(seed, index, 9),
            2: 10 + _seeded_randint(seed, index, 90),
            3: 100 + _seeded_randint(seed, index, 124),
        }
        return (
            case_by_key(F.length(original), by_length)
            if attempt < _PLAIN_ATTEMPTS
            else _seeded_randint(seed, index, 256)
        )

    return F.array_join(
        F.transform(F.split("value", r"\."), generate_octet).cast("array<string>"), "."
    )


def _format_street_address(randomized: Column) -> Column:
    """Restore the street type in a randomized address and ensure the house number has no leading zero."""
    street_pattern = F.lit(entities.STREET_TYPE_PATTERN)
    restored = F.overlay(
        randomized,
        F.regexp_substr("value", street_pattern),
        F.regexp_instr("value", street_pattern),
    )
    return F.regexp_replace(F.coalesce(restored, randomized), r"(?<![^ ])0", "1")


def _with_candidate_surrogates(
    pending: DataFrame, key: str, attempt: int, given_names: GivenNames
) -> DataFrame:
    """Add a candidate `surrogate`, in canonical form, to entities (kind, value, style)."""
    kind = F.col("kind")
    value = F.col("value")
    seed = F.col("seed")
    randomized = F.col("drawn")
    extra_length = max(attempt - _PLAIN_ATTEMPTS + 1, 0)
    stems = {
        script: F.lit((c[0] + v[0]) * (2 + extra_length) + c[0])
        for script, (v, c, *_) in _LETTERS.items()
    }
    template = F.concat(
        F.when(kind == "email", F.substring_index(value, "@", 1)).otherwise(value),
        F.lit("0" * extra_length),
    )
    seeded = pending.withColumns(
        {
            "seed": _derive_seed(key, kind, F.lit(str(attempt)), value),
            "template": F.when(
                kind == "name", case_by_key(_detect_script(value), stems)
            ).otherwise(template),
            "hexadecimal": kind.isin("secret", "ipv6")
            & value.rlike(r"^[\p{XDigit}:]+$"),
        }
    )
    domain = F.substring_index(value, "@", -1)
    subdomain = _randomize_characters(
        F.substring_index(domain, ".", 1), F.col("site_seed"), F.lit(False)
    )
    tld = F.coalesce(
        F.regexp_substr(domain, F.lit(r"\.(?:com|net|org)$")), F.lit(".com")
    )
    card = F.concat(F.left(value, F.lit(2)), F.substr(randomized, F.lit(4)))
    country = F.left(value, F.lit(2))
    account = F.substr(randomized, F.lit(5))
    iban_check = F.format_string(
        "%02d", 98 - entities.iban_remainder(F.concat(country, F.lit("00"), account))
    )
    surrogates = {
        "name": _generate_name(randomized, seed, attempt, given_names),
        # Reserved example domains and SSNs in the 900 range are never assigned to real people.
        "email": F.concat(randomized, F.lit("@"), subdomain, F.lit(".example"), tld),
        "ssn": F.overlay(randomized, F.lit("9"), 1),
        "card": F.concat(
            card,
            F.pmod(-entities.luhn_remainder(F.concat(card, F.lit("0"))), 10).cast(
                "string"
            ),
        ),
        "iban": F.concat(country, iban_check, account),
        "phone": F.overlay(
            randomized, (2 + _seeded_randint(seed, -1, 8)).cast("string"), 1
        ),
        "ipv4": _generate_ip_address(seed, attempt),
        "address": _format_street_address(randomized),
    }
    random_columns = {
        "drawn": _randomize_characters(F.col("template"), seed, F.col("hexadecimal")),
        "site_seed": _derive_seed(key, domain),
    }
    surrogate = case_by_key(kind, surrogates).otherwise(randomized)
    return seeded.withColumns(random_columns).select(
        *pending.columns, surrogate.alias("surrogate")
    )


def assign_surrogates(
    unique_entities: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Assign each entity a unique surrogate that never equals a real value.

    Takes materialized entities (kind, value, style, uses) and returns (kind, value, uses, surrogate).
    """
    pending = unique_entities
    reserved = unique_entities.select("kind", F.col("value").alias("surrogate"))
    assigned = []
    for attempt in count():
        candidates = _with_candidate_surrogates(
            pending, key, attempt, given_names
        ).groupBy("kind", "surrogate")
        deduplicated = candidates.agg(
            F.min(F.struct("value", "uses")).alias("winner")
        ).select("kind", "winner.*", "surrogate")
        assigned.append(
            materialize(deduplicated.join(reserved, ["kind", "surrogate"], "left_anti"))
        )
        pending = materialize(
            pending.join(assigned[-1], ["kind", "value"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned).select(
                "kind", "value", "uses", "surrogate"
            )
        reserved = reserved.unionByName(assigned[-1].select("kind", "surrogate"))


def _interleave(separators: Column, values: Column) -> Column:
    """Concatenate alternating separators and values into one string."""
    return F.array_join(
        F.zip_with(
            separators,
            values,
            lambda separator, value: F.concat_ws("", separator, value),
        ),
        "",
    )


def _match_case(reference: Column, text: Column) -> Column:
    """Uppercase `text` at each position where `reference` is uppercase."""

    def copy_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    return F.array_join(
        F.zip_with(split_characters(reference), split_characters(text), copy_case), ""
    )


def _format_surrogate(kind: Column, body: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the separators or letter case of the original mention."""
    return (
        F.when(
            kind.isin(*entities.GROUPED_KINDS),
            _interleave(F.split(body, r"[A-Z\d]"), split_characters(surrogate)),
        )
        .when(kind == "address", _match_case(body, surrogate))
        .when(
            (kind != "secret") & (body != F.lower(body)) & (body == F.upper(body)),
            F.upper(surrogate),
        )
        .when(kind == "name", F.initcap(surrogate))
        .otherwise(surrogate)
    )


def _extract_pii_mentions(docs: DataFrame, given_names: GivenNames) -> DataFrame:
    """Extract the `MENTION_PATTERN` matches that are PII, each with its match index within the text and its entity."""
    match, separator, mention, kind = map(F.col, ("match", "gap", "mention", "kind"))
    # Exploding a single-element array stops the optimizer from inlining the regex search into every use of its result.
    matches = F.explode(
        F.array(F.regexp_extract_all("text", F.lit(entities.MENTION_PATTERN), 0))
    ).alias("matches")
    inline_expr = "inline(transform(matches, (match, place) -> struct(place, match, get(matches, place - 1) as before)))"
    mentions = (
        docs.select(*_DOCUMENT_KEY_COLUMNS, matches)
        .selectExpr(*_DOCUMENT_KEY_COLUMNS, inline_expr)
        .withColumn("gap", F.regexp_extract(match, f"^{entities.SEPARATOR_PATTERN}", 0))
        .withColumn("mention", F.substr(match, F.length(separator) + 1))
        .withColumn("kind", entities.classify_mention(mention))
        .withColumn(
            "word", F.when(kind == "name", entities.folded(mention)).otherwise(mention)
        )
    )
    names = learn_names(docs, given_names).withColumnRenamed("value", "word")
    is_name = F.col("uses").isNotNull() | follows_title_or_given_name(
        F.col("before"), separator, mention, given_names
    )
    return (
        join_skewed_lookup(mentions, names, ["word"], "uses", "left")
        .filter(F.when(kind == "name", is_name).otherwise(kind.isNotNull()))
        .withColumn("lead", entities.extract_prefix(kind, mention))
        .withColumn("body", F.substr(mention, F.length("lead") + 1))
        .withColumns(
            {
                "value": entities.canonicalize(kind, F.col("body")),
                "style": F.coalesce("style", F.lit(FAMILY)),
            }
        )
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            "place",
            "kind",
            "gap",
            "lead",
            "body",
            "value",
            "style",
        )
    )


def _build_replacements(
    docs: DataFrame, key: str, given_names: GivenNames
) -> DataFrame:
    """Build an ordered `replacements` array for each document that contains PII."""
    mentions = materialize(_extract_pii_mentions(docs, given_names).distinct())
    unique_entities = mentions.groupBy("kind", "value").agg(
        F.min("style").alias("style"), F.count("*").alias("uses")
    )
    assigned = assign_surrogates(materialize(unique_entities), key, given_names)
    joined = join_skewed_lookup(mentions, assigned, ["kind", "value"], "uses", "inner")
    surrogate = F.concat(
        "lead", _format_surrogate(F.col("kind"), F.col("body"), F.col("surrogate"))
    )
    replacements = F.sort_array(
        F.collect_list(F.struct("place", "gap", "kind", surrogate.alias("surrogate")))
    )
    return joined.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        replacements.alias("replacements")
    )


def _apply_replacements(text: Column, replacements: Column) -> Column:
    """Replace matches in the text by index. Null-padding the replacements to align with the matches keeps it linear."""

    def pad_replacement(replacement: Column, index: Column) -> Column:
        num_skipped = (
            replacement["place"]
            - 1
            - F.coalesce(F.get(replacements, index - 1)["place"], F.lit(-1))
        )
        padding = F.array_repeat(F.lit(None).cast("string"), num_skipped)
        return F.array_append(
            padding, F.concat(replacement["gap"], replacement["surrogate"])
        )

    matches = F.regexp_extract_all(text, F.lit(entities.MENTION_PATTERN), 0)
    updated_matches = F.zip_with(
        F.flatten(F.transform(replacements, pad_replacement)),
        matches,
        lambda new, old: F.coalesce(new, old),
    )
    return _interleave(F.split(text, entities.MENTION_PATTERN), updated_matches)


def replace_personal_data(
    docs: DataFrame,
    key: str,
    report: str | None = "replaced",
    given_names: GivenNames = GIVEN_NAMES,
) -> DataFrame:
    """Replace the PII in the `text` column of `docs` (doc_id, text, ...) with surrogates.

    Covers names, secrets, street, email and IP addresses, and phone, card, bank account and social security numbers.
    Names are learned from the input documents (see `names.learn_names`) and replaced in all of them. Anyone with
    access to `key` or the query plan can test guesses of the original values.

    The `report` column lists each replacement's kind and surrogate in order, overwriting any existing column of that
    name; other columns are unchanged. Null text stays null, and text without PII is unchanged. Every input row produces
    one output row, including duplicates and rows with null ids. Long texts are scanned in full, in linear time
    regardless of how many names they contain. Empty input returns no rows.
    """
    hashes = [
        F.xxhash64(column).alias(name)
        for column, name in zip(("doc_id", "text"), _DOCUMENT_KEY_COLUMNS)
    ]
    keyed_docs = docs.select(*hashes, "text", F.struct("*").alias("document"))
    joined = keyed_docs.drop("text").join(
        prepare_lookup(_build_replacements(keyed_docs, key, given_names)),
        _DOCUMENT_KEY_COLUMNS,
        "left",
    )
    text = F.col("document.text")
    replacements = F.col("replacements")
    rewritten = F.when(replacements.isNull(), text).otherwise(
        _apply_replacements(text, replacements)
    )
    document = F.col("document").withField("text", rewritten)
    if report:
        report_entries = F.transform(
            replacements, lambda replacement: replacement.dropFields("place", "gap")
        )
        document = document.withField(report, F.coalesce(report_entries, F.array()))
    return joined.select(document.alias("document")).select("document.*")
