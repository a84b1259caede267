"""Column expressions that convert free-text names into keys, words and n-grams."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    btrim,
    col,
    contains,
    instr,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    trim,
    try_divide,
    unhex,
)

ColumnOrName = Column | str

# The only non-ASCII characters that lowercase to an ASCII letter.
DOTTED_CAPITAL_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
KELVIN_SIGN = "\N{KELVIN SIGN}"
_KEY_CHARACTERS = rf"\p{{Alnum}}{DOTTED_CAPITAL_I}{KELVIN_SIGN}"

# Unicode's White_Space characters and the information separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

VOWELS = "aeiou"

# Separator between the two parent strains in a crossbreed's name.
CROSS_WORD = "x"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return col(value) if isinstance(value, str) else value


def lower(text: ColumnOrName) -> Column:
    """Apply full Unicode lowercasing regardless of JVM locale. A dotted capital I keeps its dot."""
    dotted = replace(text, lit(DOTTED_CAPITAL_I), lit(DOTTED_CAPITAL_I.lower()))
    return F.lower(replace(dotted, lit("I"), lit("i")))


def keep_alnum(text: ColumnOrName, separator: str = "") -> Column:
    """Replace each run of characters other than ASCII letters and digits with `separator`."""
    # Deleting single characters is equivalent to deleting runs and takes a third less time.
    return regexp_replace(text, r"\P{Alnum}+" if separator else r"\P{Alnum}", separator)


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing Unicode whitespace, not just spaces."""
    return btrim(text, lit(WHITE_SPACE))


def find(text: ColumnOrName, substring: ColumnOrName) -> Column:
    """Return the zero-based offset of the first literal occurrence of `substring`, or -1."""
    return (instr(text, as_column(substring)) - 1).cast("bigint")


def to_key(name: ColumnOrName) -> Column:
    """Normalize a name to a key by lowercasing and keeping only a-z and 0-9. May return ''."""
    return _lower_alnum(name, "")


def has_key(name: ColumnOrName) -> Column:
    """Check whether a name has a non-empty key. Much cheaper than computing the key."""
    name = as_column(name)
    return name.isNotNull() & name.rlike(f"[{_KEY_CHARACTERS}]")


def is_key_form(text: ColumnOrName) -> Column:
    """Check whether a text is non-empty and contains only a-z and 0-9."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(r"\A[a-z0-9]+\z")


def is_ascii(text: ColumnOrName) -> Column:
    """Check whether a text contains only ASCII characters."""
    return length(text) == octet_length(text)


def normalize_nfkd(text: ColumnOrName) -> Column:
    """Apply Unicode compatibility decomposition (NFKD), separating base letters from accents."""

    @arrow_udf("string")
    def nfkd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, form="NFKD")

    # Mark as nondeterministic, or each filter on the result gets its own UDF copy and Python worker.
    return nfkd.asNondeterministic()(text)


def normalize_words(name: ColumnOrName) -> Column:
    """Normalize a name to lowercase alphanumeric words separated by single spaces."""
    return trim(_lower_alnum(name, " "))


def words(name: ColumnOrName) -> Column:
    """Split a name into lowercase alphanumeric words that concatenate to its key."""
    return array_remove(split(normalize_words(name), " "), "")


def words_with_gaps(name: ColumnOrName) -> Column:
    """Split a name into `words`, preserving their original case and trailing separators."""
    return regexp_extract_all(name, lit(f"([{_KEY_CHARACTERS}]+[^{_KEY_CHARACTERS}]*)"))


def consonants(key: ColumnOrName) -> Column:
    """Remove vowels and collapse repeated characters, making the key robust to most typos."""
    return regexp_replace(regexp_replace(key, f"[{VOWELS}]+", ""), r"(.)\1++", "$1")


def char_ngrams(text: ColumnOrName, size: int) -> Column:
    """Return all character n-grams of length `size`, from left to right."""
    return regexp_extract_all(text, lit(rf"(?s)(?=(.{{{size}}}))."))


def distinct_char_ngrams(text: ColumnOrName, size: int) -> Column:
    """Return the distinct `char_ngrams` in order of first occurrence."""
    return array_distinct(char_ngrams(text, size))


def ngram_coverage(query: ColumnOrName, text: ColumnOrName, size: int) -> Column:
    """Return the fraction of the query's `distinct_char_ngrams` in `text`; null if it has none."""

    def compute_coverage(ngrams: Column) -> Column:
        matched_ngrams = F.filter(ngrams, lambda ngram: contains(text, ngram))
        return try_divide(F.size(matched_ngrams), F.size(ngrams))

    # Wrap the n-grams in a one-element array so they are extracted once instead of twice.
    return transform(array(distinct_char_ngrams(query, size)), compute_coverage)[0]


def word_ngrams(normalized_text: ColumnOrName, n_words: int) -> Column:
    """Return all n-grams of `n_words` space-separated words from `normalize_words` output."""
    return regexp_extract_all(
        normalized_text, lit(rf"(?=(\w++(?: \w++){{{n_words - 1}}}))\w+")
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Return a 128-bit digest to shuffle in place of an arbitrarily long text."""
    return F.substring(unhex(sha2(text, 256)), 1, 16)


def _lower_alnum(name: ColumnOrName, separator: str) -> Column:
    # Lowercase last, when only ASCII remains, so the result is independent of the JVM locale.
    name = replace(name, lit(DOTTED_CAPITAL_I), lit("i"))
    name = replace(name, lit(KELVIN_SIGN), lit("k"))
    return F.lower(keep_alnum(name, separator))
