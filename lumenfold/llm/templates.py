"""Convert texts to templates: word sequences with numbers, units and names replaced by typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode_outer,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
    xxhash64,
)

# Placeholder codes. Every other word is encoded as its 64-bit hash.
NUMBER, UNIT, NAME = 1, 2, 3

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen
""".split()

# Units of length, area, mass, volume, time, speed, money and proportion.
UNIT_WORDS = """
    mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles
    acre acres hectare hectares
    mg kg milligram milligrams gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml milliliter milliliters liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    cent cents dollar dollars euro euros yen rupee rupees
    percent degree degrees
""".split()

# English words that often start a sentence, and are not treated as names even when capitalized.
OPENING_WORDS = """
    after all an and are as assume at before but by calculate can compute consider determine did do does during
    each every explain find for from given he her his how if in is it let now of on she since so solve suppose
    that the their then there these they this those to was we were what when where which while who why with
    write you
""".split()

# Unicode blocks of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{3FFFF}"
_WORD_PATTERN = rf"[a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[0-9]+(?:[.,][0-9]+)*+|\p{{L}}\p{{M}}*"


def _code(word: Column) -> Column:
    code = when(
        F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS), NUMBER
    )
    return code.when(word.isin(UNIT_WORDS), UNIT).otherwise(xxhash64(word))


def is_slot(code: Column) -> Column:
    return code.between(NUMBER, NAME)


def _mask_proper_names(code: Column, position: Column) -> Column:
    cased_word = get("spelled", position)
    word = get("words", position)
    is_name = (
        (cased_word != word)
        & ~is_slot(code)
        & cased_word.rlike(r"^\p{Lu}\p{Ll}")
        & ~word.isin(OPENING_WORDS)
    )
    return when(is_name, NAME).otherwise(code)


def extract_templates(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with its lowercase `words` and their `codes`, one row per template variant.

    Punctuation and symbols are dropped, and in scripts without spaces each character is a word. A name is a word
    that starts with an uppercase letter followed by a lowercase one. A copy with different casing would yield no names
    or too many, so a text with names produces two variants: one with names as placeholders and one as plain words.
    """
    cased_words = regexp_extract_all(
        replace("text", lit("ß"), lit("ss")), lit(_WORD_PATTERN), 0
    )
    masked_codes = col("named")
    return (
        texts.withColumn("spelled", cased_words)
        .withColumn("words", transform("spelled", lower))
        .withColumn("plain", transform("words", _code))
        .withColumn("named", transform("plain", _mask_proper_names))
        .withColumn(
            "codes",
            explode_outer(
                when(
                    array_contains(masked_codes, NAME), array("plain", masked_codes)
                ).otherwise(array("plain"))
            ),
        )
        .drop("text", "spelled", "plain", "named")
    )


def spans(templates_df: DataFrame, widths: Column) -> DataFrame:
    """Return one row per `position` and each `width` in `widths` that fits there, keeping the full template."""
    # With a plain `explode`, Spark would infer a non-empty filter that computes the templates a second time.
    return (
        templates_df.withColumn("width", explode_outer(widths))
        .select("*", posexplode_outer("codes").alias("position", "code"))
        .where(col("position") + col("width") <= size("codes"))
        .drop("code")
    )


def slice_to_span(column_name: str) -> Column:
    return F.slice(column_name, col("position") + 1, col("width"))


def windows(spans_df: DataFrame) -> DataFrame:
    """Slice each row's `words` and `codes` to its span."""
    return spans_df.withColumns(
        {name: slice_to_span(name) for name in ("words", "codes")}
    ).drop("width")
