"""Column expressions that generate surrogates preserving a value's entity type, script and format.

Generation is deterministic: the same ``seed`` produces the same surrogate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    expr,
    format_string,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    repeat,
    reverse,
    rlike,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm.entities import KEY_PREFIX, has_separators, strip_separators

# Vowels and consonants by script. Letters are replaced within a class to keep names pronounceable.
LETTERS = {
    "Latin": ("aeiou", "bcdfghjklmnprstvwz"),
    "Cyrillic": ("аеиоу", "бвгджзклмнпрстфхчш"),
    "Greek": ("αεηιου", "βγδζθκλμνπρστφχ"),
}
OTHER_VOWELS = "yàáâãäåèéêëìíîïòóôõöøùúûüёыэюяωάέήίόύώ"
# Inclusive code point ranges to sample letters from for other scripts.
LETTER_RUNS = {
    "Armenian": (0x0561, 0x0586),
    "Hebrew": (0x05D0, 0x05EA),
    "Arabic": (0x0627, 0x063A),
    "Devanagari": (0x0915, 0x0939),
    "Thai": (0x0E01, 0x0E2E),
    "Georgian": (0x10D0, 0x10F0),
    "Hiragana": (0x3041, 0x3096),
    "Katakana": (0x30A1, 0x30F6),
    "Han": (0x4E00, 0x9FA5),
    "Hangul": (0xAC00, 0xD7A3),
}
# Name suffixes that indicate gender.
GENDERED_ENDINGS = (
    "ова ева ина ская ский ов ев ин а я ος ης ας ου α η ová ska ski a".split()
)


def keyed_seed(key: str, *parts: Column) -> Column:
    """Return a keyed digest that cannot be computed or linked to ``parts`` without the key."""
    inner_digest = sha2(concat_ws("\n", lit(key), *parts), 256)
    return sha2(concat(lit(key), inner_digest), 256)


def substitute_given_name(
    name: Column, key: str, given_names: Mapping[str, Sequence[str]]
) -> Column:
    """Map a lower-case name to the next in a keyed cyclic order of its list, or null if unlisted."""
    candidates = []
    for names in given_names.values():
        name_array = split(lower(lit(" ".join(names))), " ")
        keyed_names = transform(
            name_array, lambda x: struct(keyed_seed(key, x), x.alias("name"))
        )
        shuffled_names = sort_array(keyed_names)["name"]
        next_name = shuffled_names[array_position(shuffled_names, name) % len(names)]
        candidates.append(when(array_contains(name_array, name), next_name))
    return coalesce(*candidates)


def generate_surrogate(entity: Column, kind: Column, seed: Column) -> Column:
    """Generate a surrogate with valid check digits, preserving parts that only indicate the type:
    an access key's prefix, a card's first digit, an IBAN's country code and an email's TLD.
    """
    is_hex = (kind == "secret") & entity.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
    suffix_pattern = f"(?<=...)(?:{'|'.join(GENDERED_ENDINGS)})$"
    return (
        when(kind == "email", _scramble_except(entity, seed, end=r"\.[^.]+$"))
        .when(kind == "name", _scramble_except(entity, seed, end=suffix_pattern))
        .when(
            kind == "access_key", _scramble_except(entity, seed, start=f"^{KEY_PREFIX}")
        )
        .when(
            kind == "card",
            _with_luhn_check_digit(_randomize_digits(entity, seed, keep=1)),
        )
        .when(kind == "iban", _with_iban_check_digits(_randomize_digits(entity, seed)))
        .when(kind == "ip_address", _randomize_ip_address(entity, seed))
        .when(has_separators(kind), _randomize_digits(entity, seed))
        .otherwise(_scramble(entity, seed, is_hex))
    )


def pad_entity(entity: Column, kind: Column, pad_length: int) -> Column:
    """Add ``pad_length`` characters to an entity, for when all same-length surrogates are taken."""
    should_left_pad = kind.isin("email", "name")
    right_padded = concat(entity, lit("0" * pad_length))
    pad_char = when(kind == "email", "a").otherwise(left(entity, lit(1)))
    return when(
        should_left_pad, concat(repeat(pad_char, pad_length), entity)
    ).otherwise(right_padded)


def format_like_mention(
    mention: Column, kind: Column, entity: Column, surrogate: Column
) -> Column:
    """Apply a mention's separators, leading digits and capitalisation to the surrogate."""
    prefix = left(
        strip_separators(mention), length(strip_separators(mention)) - length(entity)
    )
    with_separators = zip_with(
        split(mention, "[0-9A-Z]"),
        split(concat(prefix, surrogate), ""),
        lambda separator, character: concat_ws("", separator, character),
    )
    capitalised = transform(split(surrogate, "(?<=[-'])"), lambda part: initcap(part))
    return (
        when(has_separators(kind), array_join(with_separators, ""))
        .when(
            kind.isin("email", "name") & (mention == upper(mention)), upper(surrogate)
        )
        .when(kind == "name", array_join(capitalised, ""))
        .otherwise(surrogate)
    )


def _seeded_randint(seed: Column, index: Column, num_choices: Column | int) -> Column:
    return pmod(xxhash64(seed, index), lit(num_choices)).cast("int")


def _map_characters(value: Column, replace_fn) -> Column:
    return array_join(transform(split(value, ""), replace_fn), "")


def _scramble(value: Column, seed: Column, is_hex: Column | bool = False) -> Column:
    """Randomise digits and letters, preserving script, case and class (digit, vowel, consonant).

    No letter bypasses replacement: letters from unsupported scripts become Latin letters.
    """

    def replace_character(character: Column, index: Column) -> Column:
        lowercase = lower(character)
        alphabet = when(lowercase.between("0", "9"), "0123456789").when(
            lit(is_hex), "abcdef"
        )
        for script, (vowels, consonants) in LETTERS.items():
            is_vowel = lit(vowels + OTHER_VOWELS).contains(lowercase)
            script_letters = when(is_vowel, vowels).otherwise(consonants)
            alphabet = alphabet.when(
                lowercase.rlike(rf"\p{{Is{script}}}"), script_letters
            )
        replacement = coalesce(
            substr(
                alphabet, _seeded_randint(seed, index, length(alphabet)) + 1, lit(1)
            ),
            when(
                lowercase.rlike(r"\p{L}"),
                _random_letter_in_script(lowercase, seed, index),
            ),
            character,
        )
        return when(lowercase == character, replacement).otherwise(upper(replacement))

    return _map_characters(value, replace_character)


def _random_letter_in_script(letter: Column, seed: Column, index: Column) -> Column:
    """Sample from the code point range for the letter's script, falling back to a-z."""
    ranges = LETTER_RUNS | {"Letter": (ord("a"), ord("z"))}
    ranges_sql = ", ".join(
        rf"struct(r'\p{{Is{script}}}' AS script, {first} AS first, {last - first + 1} AS letters)"
        for script, (first, last) in ranges.items()
    )

    def sample_letter(letter_range: Column) -> Column:
        code_point = letter_range["first"] + _seeded_randint(
            seed, index, letter_range["letters"]
        )
        return decode(unhex(format_string("%04x", code_point)), "UTF-16BE")

    matching_ranges = F.filter(
        expr(f"array({ranges_sql})"), lambda x: rlike(letter, x["script"])
    )
    return transform(matching_ranges, sample_letter)[0]


def _scramble_except(
    value: Column, seed: Column, start: str = "^", end: str = "$"
) -> Column:
    """Apply ``_scramble``, preserving the prefix and suffix matched by ``start`` and ``end``."""
    prefix = regexp_extract(value, start, 0)
    suffix = regexp_extract(value, end, 0)
    middle = substr(
        value, length(prefix) + 1, length(value) - length(concat(prefix, suffix))
    )
    return concat(prefix, _scramble(middle, seed), suffix)


def _randomize_digits(value: Column, seed: Column, keep: int = 0) -> Column:
    def replace_digit(character: Column, index: Column) -> Column:
        should_replace = character.between("0", "9") & (index >= keep)
        return when(
            should_replace, _seeded_randint(seed, index, 10).cast("string")
        ).otherwise(character)

    return _map_characters(value, replace_digit)


def _with_luhn_check_digit(number: Column) -> Column:
    payload = left(number, length(number) - 1)

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(split(reverse(payload), ""), weight_digit)
    total = aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit)
    return concat(payload, pmod(-total, lit(10)))


def _with_iban_check_digits(iban: Column) -> Column:
    country = left(iban, lit(2))
    bban = substr(iban, lit(5))

    def update_mod97(remainder: Column, character: Column) -> Column:
        return concat(remainder, conv(character, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(bban, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, format_string("%02d", 98 - remainder), bban)


def _randomize_ip_address(address: Column, seed: Column) -> Column:
    """Replace each octet with a random value of at most 255 with the same number of digits."""

    def replace_octet(octet: Column, index: Column) -> Column:
        power_of_ten = F.pow(10, length(octet)).cast("int")
        low = when(power_of_ten == 10, 0).otherwise((power_of_ten / 10).cast("int"))
        high = when(power_of_ten == 1000, 256).otherwise(power_of_ten)
        return (low + _seeded_randint(seed, index, high - low)).cast("string")

    return array_join(transform(split(address, r"\."), replace_octet), ".")
