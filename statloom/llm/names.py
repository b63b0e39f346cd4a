"""Learn which capitalised words in a corpus are person names, using only built-in Spark functions.

Each sequence of capitalised words provides a cue. A title or a known given name in it confirms its words as names. A
preceding article, number or preposition of place, or a word such as "University" in it, is negative evidence. Any other
sequence is positive evidence if two adjacent words are uncommon, meaning that they occur in such sequences more often
than in lower case. Evidence is aggregated per word across all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.entities import (
    END,
    FAMILY,
    FEMALE,
    GIVEN_NAMES,
    MALE,
    START,
    TITLES,
    NAME_WORD_PATTERN,
    GivenNames,
    folded,
)
from statloom.workspace import materialize

# Words that usually precede things and places rather than people, in English, French, German and Spanish.
_NON_PERSON_PREFIXES = """
    a an at in its our the their these this au aux ce cette dans la le les un une am das dem den der des die ein eine
    einem einen einer im zum zur el en las los una
""".split()
# Words capitalised at the start of a sentence or in a heading, plus days and months that are not also given names.
_NAME_STOPWORDS = """
    after also and are as ask because before but by call contact dear for from has he hello her hi his how however if is
    it later meanwhile meet my no not now of on or please said says she so thanks that then there they to today tomorrow
    was we what when where while who why with yes yesterday you your monday tuesday wednesday thursday friday saturday
    sunday january february march july september october november december
""".split()
# Words that mark a sequence as the name of a work, an organisation or a place.
_NON_PERSON_NOUNS = """
    act airport association avenue award bank center centre chapter church city club college committee company corp
    council county court department foundation group hospital hotel inc institute island lake licence license ltd museum
    park party press river road school society station street university version
""".split()

_TITLE_GENDERS = {
    title.lower(): gender
    for gender, titles in TITLES.items()
    for title in titles.split("|")
}
_ALL_STOPWORDS = [*_NON_PERSON_PREFIXES, *_NAME_STOPWORDS]
# Whitespace with at most one line break, and the initials and particles that may follow it within a name.
_WHITESPACE = r"(?=\s|\h)\h{0,8}+\R?\h{0,8}+"
_INITIAL_OR_PARTICLE = r"(?:\p{Lu}\. ?|(?:van|von) (?:de[nr] )?|de (?:las? |los )?|(?:bin|d[aiu]|del|dos|ibn) |al-|d')"
_LOWER_CASE_WORD = r"(?<=\s)\p{Ll}{2,41}+(?=[,.;:!?]?(?:\s|$))"
_AGAINST = "against"
_FOR = "for"
_VOUCHED = "vouched"


def _list_given_names(given_names: GivenNames, *genders: int) -> list[str]:
    matching_names = (
        names
        for (_, gender), names in given_names.items()
        if gender in (genders or (FEMALE, MALE))
    )
    return " ".join(matching_names).upper().lower().split()


def _build_name_sequence_pattern(given_names: GivenNames) -> str:
    """Build a regex for consecutive capitalised words or "Family, Given", with an optional short preceding word."""
    # Use possessive quantifiers so that a long sequence cannot overflow the regex engine's stack.
    title_period = rf"(?:\.(?<=\b(?:{'|'.join(TITLES.values())})\.))?"
    next_word = rf"{title_period}{_WHITESPACE}{_INITIAL_OR_PARTICLE}*+(?=\p{{Lu}})(?!(?i:{'|'.join(_ALL_STOPWORDS)}){END}){NAME_WORD_PATTERN}{END}"
    trailing_given_name = rf", (?=\p{{Lu}})(?iu:{'|'.join(_list_given_names(given_names))}){END}(?! \p{{Lu}})"
    return rf"{START}(?:[\p{{Ll}}\d]{{1,5}}+ )?{NAME_WORD_PATTERN}{END}(?:(?:{next_word})++|{trailing_given_name})"


def _count_name_cues(texts: DataFrame, given_names: GivenNames) -> DataFrame:
    """Count adjacent word pairs in capitalised sequences by cue type, returning (value, partner, cue, style, n)."""
    matches = F.explode_outer(
        F.regexp_extract_all(
            "text", F.lit(_build_name_sequence_pattern(given_names)), 0
        )
    )
    sequence, words = F.col("run"), F.col("words")
    sequences = (
        texts.select(matches.alias("run"))
        .groupBy("run")
        .count()
        .filter(sequence.isNotNull())
    )
    sequences = sequences.withColumn(
        "words",
        F.transform(
            F.regexp_extract_all(sequence, F.lit(START + NAME_WORD_PATTERN + END), 0),
            folded,
        ),
    )

    def contains_any(terms: list[str]) -> Column:
        return F.exists(words, lambda word: word.isin(terms))

    first_token = F.lower(F.substring_index(sequence, " ", 1))
    is_non_person = (
        first_token.isin(_NON_PERSON_PREFIXES)
        | first_token.rlike(r"^\d+$")
        | words[0].isin(_NON_PERSON_PREFIXES)
        | contains_any(_NON_PERSON_NOUNS)
    )
    cue = F.when(
        contains_any([*_TITLE_GENDERS, *_list_given_names(given_names)]), _VOUCHED
    ).when(is_non_person, _AGAINST)
    cue = cue.when(~sequence.rlike(r"\p{Lu}\p{Lu}"), _FOR)
    context_lambda = "(value, place) -> struct(value, get(words, place - 1) as before, get(words, place + 1) as after)"
    word_contexts = sequences.withColumn("cue", cue).selectExpr(
        "cue", "count", f"inline(transform(words, {context_lambda}))"
    )

    # Infer a word's gender from a title or suffix only if a family name follows.
    value = F.col("value")
    previous_word = F.col("before")
    is_given_name = F.col("after").isNotNull()
    style = F.when(value.isin(_list_given_names(given_names, FEMALE)), FEMALE).when(
        value.isin(_list_given_names(given_names, MALE)), MALE
    )
    for gender in (FEMALE, MALE):
        style = style.when(
            is_given_name & previous_word.isin(TITLES[gender].lower().split("|")),
            gender,
        )
    style = style.when(
        is_given_name & previous_word.isNull() & value.rlike("[aаяη]$"), FEMALE
    ).otherwise(FAMILY)
    pairs = word_contexts.select(
        "*",
        style.alias("style"),
        F.explode(F.array("before", "after")).alias("partner"),
    )
    candidate_pairs = pairs.filter(
        (value != F.col("partner"))
        & ~value.isin(*_ALL_STOPWORDS, *_NON_PERSON_NOUNS, *_TITLE_GENDERS)
    )
    return candidate_pairs.groupBy("value", "partner", "cue").agg(
        F.min("style").alias("style"), F.sum("count").alias("n")
    )


def _filter_common_words(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep candidates (value, uses) whose uses exceed their lower-case count, which is aggregated before the join."""
    words = texts.select(
        F.explode_outer(F.regexp_extract_all("text", F.lit(_LOWER_CASE_WORD), 0)).alias(
            "value"
        )
    )
    casefolded_word = F.replace("value", F.lit("ß"), F.lit("ss")).alias("value")
    candidate_counts = candidates.join(
        words.groupBy(casefolded_word).count(), "value", "left"
    )
    return materialize(
        candidate_counts.filter("uses > coalesce(count, 0)").drop("count")
    )


def learn_names(docs: DataFrame, given_names: GivenNames = GIVEN_NAMES) -> DataFrame:
    """Return a materialized table (value, style, uses) of the lower-cased words used as person names in `text`.

    Null and empty texts yield no names, and duplicate rows are each counted. Runtime is linear in text length.
    """
    texts = docs.select("text")
    cue_counts = materialize(_count_name_cues(texts, given_names))
    uncommon_words = _filter_common_words(
        texts, cue_counts.groupBy("value").agg(F.sum("n").alias("uses"))
    )
    uncommon_partners = uncommon_words.selectExpr(
        "value as partner", "true as both_uncommon"
    )
    weight = F.when(F.col("cue") == _AGAINST, -1).when(
        (F.col("cue") == _FOR) & F.col("both_uncommon"), 1
    )
    is_name = F.bool_or(F.col("cue").eqNullSafe(_VOUCHED)) | (
        F.sum(weight * F.col("n")) > 0
    )
    cues_by_word = cue_counts.join(uncommon_partners, "partner", "left").groupBy(
        "value"
    )
    names = cues_by_word.agg(
        F.min("style").alias("style"), is_name.alias("is_name")
    ).filter("is_name")
    return materialize(names.join(uncommon_words, "value").drop("is_name"))


def follows_title_or_given_name(
    previous_token: Column, separator: Column, word: Column, given_names: GivenNames
) -> Column:
    """Check whether a word directly follows a title or known given name, which marks even a common word as a name."""
    previous_word = folded(F.regexp_replace(previous_token, r"^\.?\s", ""))
    has_name_prefix = previous_word.isin(list(_TITLE_GENDERS)) | previous_word.isin(
        _list_given_names(given_names)
    ) & ~separator.startswith(".")
    return (
        (separator != "")
        & has_name_prefix
        & (word != F.upper(word))
        & ~folded(word).isin(*_ALL_STOPWORDS, *_TITLE_GENDERS)
    )
