"""Regular expressions for detecting PII in text with Spark's built-in functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    exists,
    flatten,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    transform,
    upper,
    when,
)

# Common given names by gender and script. A name is only replaced by another from the same list.
GIVEN_NAMES = {
    "female, Latin": """Alice Amelia Ana Anna Barbara Camille Carmen Charlotte Claire Elena
        Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa
        Lucía Margaret Maria Marie Mary Monika Nathalie Olivia Patricia Petra Priya Sabine Sarah
        Sofia Sophie Susan""".split(),
    "male, Latin": """Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego Edward
        François George Hans Henry Jacques James Javier John José Joseph Juan Klaus Luis Lukas Marco
        Matthew Michael Miguel Nicolas Oliver Paul Peter Pierre Rahul Richard Robert Stefan Thomas
        William""".split(),
    "female, Cyrillic": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "male, Cyrillic": "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей".split(),
    "female, Greek": "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    "male, Greek": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
# Titles that precede a name, and config field names that precede a secret.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Sr Sra г-н г-жа".split()
SECRET_FIELD_NAMES = (
    "password passwd secret token api_key api-key apikey access_key".split()
)
KEY_PREFIX = r"(?:AKIA|ASIA|gh[opsu]_|sk-|xox[abp]-)"

# Latin, Greek and Cyrillic letters.
_LETTERS = r"A-Za-z\x{C0}-\x{24F}\x{370}-\x{52F}"
_DOMAIN = rf"(?:[{_LETTERS}0-9-]{{1,63}}+\.){{1,8}}[{_LETTERS}]{{2,24}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NAME_WORD = r"\p{Lu}\p{Ll}{1,30}+(?:[-']?\p{Lu}\p{Ll}{1,30}+){0,3}"

# Order matters: a mention is classified by the first pattern that matches.
TEXT_PATTERNS = {
    "email": rf"[{_LETTERS}0-9._%+-]{{1,64}}+@{_DOMAIN}",
    "access_key": rf"{KEY_PREFIX}[A-Za-z0-9_-]{{15,}}[A-Za-z0-9]",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
}
NUMBER_PATTERNS = {
    "ip_address": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"(?<!\d[.,])\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "phone": r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|\+[2-9](?:[ .()-]{0,2}\d){7,13}"
    r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4}",
}

# The cheap delimiter lookbehind comes first so that most words skip the field name lookbehind.
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?<=[=:"']|[=:] )"""
    rf"""(?<=(?i:{"|".join(SECRET_FIELD_NAMES)})["']? ?[=:] ?["']?)"""
    r"""(?:(?<!: )|(?=\S*\d))[^\s"',;]{5,}[A-Za-z0-9]"""
)
_STRUCTURED_PII_PATTERN = "|".join(
    [
        *TEXT_PATTERNS.values(),
        _SECRET_ASSIGNMENT_PATTERN,
        rf"(?=[\d+(])(?:{'|'.join(NUMBER_PATTERNS.values())})",
    ]
)


def extract_name_words(
    text: Column, given_names: Mapping[str, Sequence[str]]
) -> Column:
    """Extract the distinct words of the personal names in the text: capitalised words after a
    title, or a known given name followed by capitalised words."""
    given_pattern = "|".join(name for names in given_names.values() for name in names)
    title_pattern = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+"
    name_pattern = rf"{_NAME_WORD}(?: {_NAME_WORD}){{0,2}}"
    pattern = rf"(?=[\p{{Lu}}г])(?<!\p{{L}})(?:{title_pattern}|(?=(?:{given_pattern}) \p{{Lu}}\p{{Ll}}))({name_pattern})"
    full_names = regexp_extract_all(text, lit(pattern), 1)
    return array_distinct(
        flatten(transform(full_names, lambda full_name: split(full_name, " ")))
    )


def mention_pattern(name_words: Column) -> Column:
    """Build a regex for structured PII and any occurrence of a word from ``extract_name_words``."""
    alternation = array_join(sort_array(name_words, asc=False), "|")
    name_pattern = format_string(
        r"|(?<!\p{L})(?:%s|%s)(?!\p{L})", alternation, upper(alternation)
    )
    return concat(
        lit(rf"(?<![A-Za-z0-9])(?:{_STRUCTURED_PII_PATTERN}"),
        when(size(name_words) > 0, name_pattern).otherwise(""),
        lit(r")(?![A-Za-z0-9])"),
    )


def classify_mention(mention: Column, name_words: Column) -> Column:
    """Return the kind of PII for a match of ``mention_pattern``."""
    is_name = exists(name_words, lambda name: upper(name) == upper(mention))
    patterns = TEXT_PATTERNS | NUMBER_PATTERNS
    matched_kinds = (
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in patterns.items()
    )
    return coalesce(*matched_kinds, when(is_name, "name"), lit("secret"))


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form of a mention. Phone numbers are reduced to their last nine digits,
    which are the same with or without the country code."""
    return (
        when(kind.isin("email", "name"), lower(mention))
        .when(kind == "phone", right(strip_separators(mention), lit(9)))
        .when(has_separators(kind), strip_separators(mention))
        .otherwise(mention)
    )


def has_separators(kind: Column) -> Column:
    """Return whether this kind of PII is written in groups with formatting-only separators."""
    return kind.isin("phone", "card", "national_id", "iban")


def strip_separators(mention: Column) -> Column:
    """Remove the separators from a mention, keeping only digits and A-Z."""
    return regexp_replace(mention, "[^0-9A-Z]", "")
