"""Normalise text to a template of lowercase words, with typed placeholders for numbers, units and names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import let

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

# Ids of the two views of a text. See ``with_views``.
CASELESS, BY_NAMES = 0, 1

# English number words and single-character Unicode fractions.
DIGIT_WORDS = "one two three four five six seven eight nine".split()
TEENS_AND_ZERO = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen zero".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALE_WORDS = "dozen hundred thousand million billion".split()
NUMBER_WORDS = [*DIGIT_WORDS, *TEENS_AND_ZERO, *TENS, *SCALE_WORDS, *"½⅓⅔¼¾⅛⅜⅝⅞"]

# Units of length, mass, volume, time and money with a regular plural in "s".
UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree watt volt joule calorie byte
""".split()
# Abbreviations, symbols and irregular units. Excludes those that are also common words, such as "in".
OTHER_UNITS = """
    mm cm km ft inch inches foot feet mg kg oz lb lbs ml sec min hr hrs mph kph kw kwh kb mb gb
    celsius fahrenheit kelvin percent yen usd eur gbp % ° $ € £ ¥
""".split()
UNITS = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *OTHER_UNITS]

# Words that commonly start sentences and questions. Never treated as names, even when capitalised.
SENTENCE_OPENERS = """
    the an this that these those there each every all some he she it they we you his her its their our your
    what which who whom whose when where why how if then and but or so in on at of for from to with by after before
    is are was were do does did can could will would should find calculate compute solve suppose given let
""".split()


def _word_alternation(words: list[str]) -> str:
    return rf"(?i:{'|'.join(words)})(?![\p{{L}}\p{{M}}])"


# Thai, Lao, Burmese, Khmer, kana and Chinese characters, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_DIGITS = r"[0-9]++(?:[.,][0-9]++)*+(?:(?: [0-9]++)?[/⁄][0-9]++| ?[¼-¾⅐-⅞])?"
_BELOW_HUNDRED = rf"{_word_alternation(TENS)}(?:[- ]{_word_alternation(DIGIT_WORDS)})?|{_word_alternation([*DIGIT_WORDS, *TEENS_AND_ZERO])}"
_SCALE_SUFFIX = (
    rf"(?: {_word_alternation(SCALE_WORDS)}(?: (?i:and )?(?:{_BELOW_HUNDRED}))?)*+"
)
CAPITALISED_PATTERN = r"\p{Lu}\p{M}*\p{Ll}"

# Matches a complete number ("1 1/2", "two hundred and six"), a run of letters, one unspaced-script character or a unit
# symbol. Other punctuation is dropped. A word keeps its trailing space before a capital, to detect multi-word names.
# The first alternative is only a fast path for the most common words.
TOKEN_PATTERN = (
    r"[a-z]++(?<!ty)(?=[,.\n]| (?![bdhmtBDHMT][hiouHIOU][lnozLNOZ]))|"
    rf"(?:{_DIGITS}|(?=[efnostzEFNOSTZ])(?:{_BELOW_HUNDRED})){_SCALE_SUFFIX}"
    rf"|(?:[a-z]++|{_LETTER})++(?: (?=\p{{Lu}}))?|[\p{{L}}\p{{M}}%°\p{{Sc}}]|\p{{N}}++"
)


def with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with three equal-length arrays: ``tokens``, lowercase ``words`` and ``template``.

    A name is any capitalised word not in ``SENTENCE_OPENERS``. Words are classified independently of context, so a
    passage has the same template wherever it appears. Null text produces empty arrays.
    """

    def normalise_token(token: Column, word: Column) -> Column:
        is_compound = word.contains(" ") | word.contains("-")
        return (
            F.when(
                word.isin(NUMBER_WORDS + UNITS),
                F.when(word.isin(UNITS), UNIT).otherwise(NUMBER),
            )
            .when(((word < ":") & (word >= "0")) | is_compound, NUMBER)
            .when(
                ~token.startswith(word)
                & token.rlike(f"^{CAPITALISED_PATTERN}")
                & ~word.isin(SENTENCE_OPENERS),
                NAME,
            )
            .otherwise(word)
        )

    tokenized = texts.withColumn(
        "tokens",
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(TOKEN_PATTERN), 0),
    )
    lowercased = tokenized.withColumn(
        "words", F.transform("tokens", lambda token: F.lower(F.rtrim(token)))
    )
    return lowercased.withColumn(
        "template", F.zip_with("tokens", "words", normalise_token)
    ).drop("text")


def with_views(texts: DataFrame) -> DataFrame:
    """Return two rows per text, one per ``view``, with ``words``, their ``codes`` and the ``fixed`` words' indices.

    A code is the hash of a placeholder or word, with the lowest bit flagging a name. The ``CASELESS`` view treats names
    as fixed words, making it case-insensitive. The ``BY_NAMES`` view treats names as slots, and merges names separated
    only by a space into one slot represented by the last name in the run.
    """

    def find_indices(array: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.filter(
            F.sequence(F.lit(0), F.array_size(array)),
            lambda i: (i < F.array_size(array)) & predicate(i),
        )

    def build_view(
        view_id: int,
        view_words: Column,
        view_codes: Column,
        is_fixed: Callable[[Column], Column],
    ) -> Column:
        fields = {
            "words": view_words,
            "codes": view_codes,
            "fixed": find_indices(view_codes, lambda i: is_fixed(view_codes[i])),
        }
        return F.struct(
            F.lit(view_id).alias("view"),
            *(column.alias(name) for name, column in fields.items()),
        )

    def build_names_view(indices: Column) -> Column:
        view_words, view_codes = (
            F.transform(indices, lambda i: array[i]) for array in (words, codes)
        )
        return let(
            view_codes,
            lambda bound_codes: build_view(
                BY_NAMES,
                view_words,
                bound_codes,
                lambda code: ~is_name(code) & ~is_number_or_unit(code),
            ),
        )

    words, codes = F.col("words"), F.col("codes")
    caseless_view = build_view(
        CASELESS, words, codes, lambda code: ~is_number_or_unit(code)
    )
    views = F.array(
        caseless_view,
        let(
            find_indices(codes, lambda i: ~_name_continues(codes[i], i)),
            build_names_view,
        ),
    )
    return _generate_from_codes(texts, F.inline(views))


def with_codes(texts: DataFrame) -> DataFrame:
    """Compute only the ``codes`` of ``with_views``, which is much cheaper. Views with identical codes share a row."""
    names_view_codes = F.filter("codes", lambda code, i: ~_name_continues(code, i))
    return _generate_from_codes(
        texts,
        F.explode(F.array_distinct(F.array("codes", names_view_codes))).alias("codes"),
    )


def _generate_from_codes(texts: DataFrame, generator: Column) -> DataFrame:
    """Replace ``text`` with the output of ``generator``, evaluated over its ``tokens``, ``words`` and ``codes``."""

    def encode_token(template_token: Column, word: Column) -> Column:
        return F.when(template_token == NAME, token_code(word) + 1).otherwise(
            token_code(template_token)
        )

    other_cols = (name for name in texts.columns if name != "text")
    return (
        with_template(texts)
        .withColumn("codes", F.zip_with("template", "words", encode_token))
        .select(*other_cols, generator)
    )


def _name_continues(code: Column, index: Column) -> Column:
    """Return whether the code at ``index`` is part of a multi-word name that continues with the next word."""
    return (
        is_name(code)
        & F.col("tokens")[index].endswith(" ")
        & is_name(F.get("codes", index + 1)).eqNullSafe(True)
    )


def token_code(token: Column | str) -> Column:
    """Return the hash code of a placeholder or non-name word."""
    return clear_name_flag(F.xxhash64(F.lit(token)))


def clear_name_flag(code: Column) -> Column:
    """Clear the name flag (lowest bit) of a code."""
    return code.bitwiseAND(-2)


def is_name(code: Column) -> Column:
    """Return whether a code represents a name."""
    return code.bitwiseAND(1) == 1


def is_number_or_unit(code: Column) -> Column:
    """Return whether a code represents a number or a unit."""
    return (code == token_code(NUMBER)) | (code == token_code(UNIT))
