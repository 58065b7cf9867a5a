"""Text rules as Spark column expressions.

Everything here is a built-in expression, so it runs inside the JVM and, for
the plain string functions, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shipped English stop-word list (153 words): the first 127 entries of
# Spark's English list (from "i" to "now") followed by the clitic remainders and
# negative contractions of the common English stop list.
DEFAULT_STOP_WORDS: tuple[str, ...] = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him
his himself she her hers herself it its itself they them their theirs themselves
what which who whom this that these those am is are was were be been being have
has had having do does did doing a an the and but if or because as until while
of at by for with about against between into through during before after above
below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor
not only own same so than too very s t can will just don should now
d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn
needn shan shouldn wasn weren won wouldn
""".split())

# Treebank-like tokenizer rules, applied in order to the text with one space
# appended; each pair is (Java regex, replacement). Tokens are then the maximal
# runs of characters other than U+0020. In readable form the rules are
#   1. \.\.\.|--|[;@#$%&?!()\[\]{}<>"\t\n\r\f\x0B]  ->  space
#   2. [,:]+([^0-9,:])                               ->  space, then group 1
#   3. \.'?<space>                                   ->  space
#   4. (n't|'s|'m|'d|'ll|'re|'ve|')<space>           ->  space
# Rules 1 and 4 are written below in equivalent forms that the regex engine
# rejects faster at the many positions that do not match: rule 1 tries its
# one-character class first (no alternative starts with a character another one
# can start with), and rule 4 tests the apostrophe once. This roughly halves the
# tokenizer's cost per byte.
TOKENIZER_RULES: tuple[tuple[str, str], ...] = (
    (r'[;@#$%&?!()\[\]{}<>"\t\n\r\f\x0B]|\.\.\.|--', " "),
    (r"[,:]+([^0-9,:])", " $1"),
    (r"\.'? ", " "),
    (r"(?:n't|'(?:s|m|d|ll|re|ve)?) ", " "),
)

LETTERS_PATTERN = r"^\p{L}+\z"
ASCII_LETTERS_PATTERN = r"^[a-z]+\z"

# Query cleaning of the legacy search mode: these characters become spaces ...
QUERY_SPACE_CHARS = "-()#"
# ... and these are deleted.
QUERY_DELETE_CHARS = "\"?!,.';:"
# White space as Python's str.split() sees it: Unicode white space plus the
# four ASCII information separators.
WHITESPACE_PATTERN = r"(?U)[\s\x1C-\x1F]+"


def lowercase(text: Column) -> Column:
    """Unicode default lowercase (full mappings, context-sensitive final sigma)."""
    return F.lower(text)


def token_array(text: Column) -> Column:
    """Split text into tokens by the tokenizer rules; null text gives null."""
    s = F.concat(text, F.lit(" "))
    for pattern, replacement in TOKENIZER_RULES:
        s = F.regexp_replace(s, pattern, replacement)
    # trim removes only U+0020, so the runs of spaces are exactly the separators
    # and only a text without tokens leaves an empty string. It is removed afterwards: a test
    # of s before the split would make Spark run all the rules twice.
    return F.array_remove(F.split(F.trim(s), " +"), "")


def is_letters(token: Column, ascii_only: bool = False) -> Column:
    """True when the token is non-empty and made only of letters."""
    return token.rlike(ASCII_LETTERS_PATTERN if ascii_only else LETTERS_PATTERN)


def letter_token_array(text: Column, ascii_only: bool = False) -> Column:
    """Tokens of the lowercased text that consist of letters only, in order."""
    return F.filter(token_array(lowercase(text)), lambda t: is_letters(t, ascii_only))



def clean_query_words(line: Column) -> Column:
    """Distinct words of a query line under the legacy search's cleaning rules."""
    s = F.translate(F.lower(F.coalesce(line, F.lit(""))),
                    QUERY_SPACE_CHARS + QUERY_DELETE_CHARS, " " * len(QUERY_SPACE_CHARS))
    words = F.filter(F.split(s, WHITESPACE_PATTERN), lambda w: w != "")
    return F.array_distinct(words)
