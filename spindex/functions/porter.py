"""Porter (1980) suffix stripping as Spark column expressions.

The algorithm follows the paper with the common modern departures:

* words of one or two letters are unchanged;
* condition *o also holds for a two-letter vowel-consonant stem;
* ``ies``/``ied`` become ``ie`` in four-letter words and ``i`` otherwise;
* step 1c turns ``y`` into ``i`` only after a consonant that is not the first letter;
* step 2 applies ``alli -> al`` first and then runs again, uses ``bli -> ble``,
  and adds ``fulli -> ful`` and ``logi -> log`` (the ``l`` counted in the stem);
* a few fixed forms (``skies -> sky``, ``dying -> die``, ...) and words that stay.

Letters other than a, e, i, o, u and y count as consonants. Whether a ``y`` is a
consonant depends on the letter before it, so each word is first rewritten with
its consonant ``y`` letters marked as ``Y``; after that every test is a plain
regular expression over the classes ``[aeiouy]`` (vowels) and ``[^aeiouy]``
(consonants). Replacement texts contain no ``y``, so the marking stays valid
through all steps, and the mark is removed at the end.

Each step is one projection. :func:`stem_porter_chain` applies them as a chain
of ``select`` calls (one code-generated projection per step) and is meant for
a vocabulary of distinct words; :func:`porter_stem` builds one expression whose
size is linear in the number of steps, for use inside higher-order functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOWEL = "[aeiouy]"
CONSONANT = "[^aeiouy]"

# Fixed forms: word -> stem, checked before any step.
IRREGULAR_FORMS: dict[str, str] = {
    "skies": "sky", "sky": "sky",
    "dying": "die", "lying": "lie", "tying": "tie",
    "news": "news",
    "innings": "inning", "inning": "inning",
    "outings": "outing", "outing": "outing",
    "cannings": "canning", "canning": "canning",
    "howe": "howe",
    "proceed": "proceed", "exceed": "exceed", "succeed": "succeed",
}

Cond = Callable[[Column], Column] | None


def _chop(w: Column, n: int) -> Column:
    """w without its last n characters."""
    if n == 0:
        return w
    return F.substring(w, F.lit(1), F.length(w) - F.lit(n))


def _last(w: Column, k: int = 1) -> Column:
    """The k-th character from the end."""
    return F.substring(w, -k, 1)


def m_gt0(s: Column) -> Column:
    return s.rlike(VOWEL + CONSONANT)


def m_gt1(s: Column) -> Column:
    return s.rlike("(?s)" + VOWEL + CONSONANT + ".*" + VOWEL + CONSONANT)


def m_eq1(s: Column) -> Column:
    return m_gt0(s) & ~m_gt1(s)


def has_vowel(s: Column) -> Column:
    return s.rlike(VOWEL)


def ends_cvc(s: Column) -> Column:
    """*o: consonant-vowel-consonant ending, last not w, x or y; or a two-letter vc word."""
    return s.rlike(CONSONANT + VOWEL + "[^aeiouywxY]$") | s.rlike("^" + VOWEL + CONSONANT + "$")


def ends_double_consonant(s: Column) -> Column:
    return ((F.length(s) >= 2)
            & (F.translate(_last(s, 1), "Y", "y") == F.translate(_last(s, 2), "Y", "y"))
            & _last(s, 1).rlike(CONSONANT))


def _rules(w: Column, rules: list[tuple[str, str, Cond]]) -> Column:
    """The first rule whose suffix ends w decides: apply it if its condition holds."""
    out = None
    for suffix, replacement, cond in rules:
        stem = _chop(w, len(suffix))
        applied = F.concat(stem, F.lit(replacement)) if replacement else stem
        value = applied if cond is None else F.when(cond(stem), applied).otherwise(w)
        hit = w.endswith(suffix)
        out = F.when(hit, value) if out is None else out.when(hit, value)
    return out.otherwise(w)


def mark_consonant_y(w: Column) -> Column:
    """Rewrite a lowercase word with each consonant ``y`` as ``Y``.

    A ``y`` is a consonant at the start of the word or after a vowel (a vowel
    ``y`` included), and a vowel after a consonant.
    """
    chars = F.split(w, "")
    marked = F.aggregate(
        chars, F.lit(""),
        lambda acc, ch: F.concat(acc, F.when(
            (ch == "y") & ((acc == "") | _last(acc).rlike(VOWEL)), F.lit("Y")).otherwise(ch)))
    return F.when(w.contains("y"), marked).otherwise(w)


def step1a(w: Column) -> Column:
    return F.when(w.endswith("ies") & (F.length(w) == 4), F.concat(_chop(w, 3), F.lit("ie"))).otherwise(
        _rules(w, [("sses", "ss", None), ("ies", "i", None), ("ss", "ss", None), ("s", "", None)]))


def _step1b_tail(s: Column) -> Column:
    """Step 1b's clean-up after ed or ing was removed from stem s."""
    double = ends_double_consonant(s)
    return (F.when(s.endswith("at"), F.concat(_chop(s, 2), F.lit("ate")))
            .when(s.endswith("bl"), F.concat(_chop(s, 2), F.lit("ble")))
            .when(s.endswith("iz"), F.concat(_chop(s, 2), F.lit("ize")))
            .when(double & ~_last(s).isin("l", "s", "z"), _chop(s, 1))
            .when(double, s)
            .when(m_eq1(s) & ends_cvc(s), F.concat(s, F.lit("e")))
            .otherwise(s))


def step1b(w: Column) -> Column:
    ed_stem, ing_stem = _chop(w, 2), _chop(w, 3)
    return (F.when(w.endswith("ied") & (F.length(w) == 4), F.concat(_chop(w, 3), F.lit("ie")))
            .when(w.endswith("ied"), F.concat(_chop(w, 3), F.lit("i")))
            .when(w.endswith("eed"), F.when(m_gt0(_chop(w, 3)), _chop(w, 1)).otherwise(w))
            .when(w.endswith("ed") & has_vowel(ed_stem), _step1b_tail(ed_stem))
            .when(w.endswith("ing") & has_vowel(ing_stem), _step1b_tail(ing_stem))
            .otherwise(w))


def step1c(w: Column) -> Column:
    stem = _chop(w, 1)
    cond = (w.endswith("y") | w.endswith("Y")) & (F.length(stem) > 1) & _last(stem).rlike(CONSONANT)
    return F.when(cond, F.concat(stem, F.lit("i"))).otherwise(w)


_STEP2_RULES: list[tuple[str, str, Cond]] = [
    ("ational", "ate", m_gt0), ("tional", "tion", m_gt0), ("enci", "ence", m_gt0),
    ("anci", "ance", m_gt0), ("izer", "ize", m_gt0), ("bli", "ble", m_gt0),
    ("alli", "al", m_gt0), ("entli", "ent", m_gt0), ("eli", "e", m_gt0),
    ("ousli", "ous", m_gt0), ("ization", "ize", m_gt0), ("ation", "ate", m_gt0),
    ("ator", "ate", m_gt0), ("alism", "al", m_gt0), ("iveness", "ive", m_gt0),
    ("fulness", "ful", m_gt0), ("ousness", "ous", m_gt0), ("aliti", "al", m_gt0),
    ("iviti", "ive", m_gt0), ("biliti", "ble", m_gt0), ("fulli", "ful", m_gt0),
]


def step2(w: Column) -> Column:
    # alli -> al is tried first; its result goes through the rule list again.
    w = F.when(w.endswith("alli") & m_gt0(_chop(w, 4)), F.concat(_chop(w, 4), F.lit("al"))).otherwise(w)
    # logi -> log, with the measure taken on the stem that keeps the l. No other
    # rule suffix can end a word that ends in logi, so it may be tested first.
    return F.when(w.endswith("logi"), F.when(m_gt0(_chop(w, 3)), _chop(w, 1)).otherwise(w)).otherwise(
        _rules(w, _STEP2_RULES))


def step3(w: Column) -> Column:
    return _rules(w, [
        ("icate", "ic", m_gt0), ("ative", "", m_gt0), ("alize", "al", m_gt0),
        ("iciti", "ic", m_gt0), ("ical", "ic", m_gt0), ("ful", "", m_gt0), ("ness", "", m_gt0),
    ])


def step4(w: Column) -> Column:
    def ion_cond(s: Column) -> Column:
        return m_gt1(s) & _last(s).isin("s", "t")
    return _rules(w, [
        ("al", "", m_gt1), ("ance", "", m_gt1), ("ence", "", m_gt1), ("er", "", m_gt1),
        ("ic", "", m_gt1), ("able", "", m_gt1), ("ible", "", m_gt1), ("ant", "", m_gt1),
        ("ement", "", m_gt1), ("ment", "", m_gt1), ("ent", "", m_gt1), ("ion", "", ion_cond),
        ("ou", "", m_gt1), ("ism", "", m_gt1), ("ate", "", m_gt1), ("iti", "", m_gt1),
        ("ous", "", m_gt1), ("ive", "", m_gt1), ("ize", "", m_gt1),
    ])


def step5a(w: Column) -> Column:
    stem = _chop(w, 1)
    return F.when(w.endswith("e") & (m_gt1(stem) | (m_eq1(stem) & ~ends_cvc(stem))), stem).otherwise(w)


def step5b(w: Column) -> Column:
    return F.when(w.endswith("ll") & m_gt1(_chop(w, 1)), _chop(w, 1)).otherwise(w)


STEPS: tuple[Callable[[Column], Column], ...] = (
    step1a, step1b, step1c, step2, step3, step4, step5a, step5b)


def _irregular(w: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in IRREGULAR_FORMS.items() for x in kv])
    return F.element_at(mapping, w)


def _finish(lowered: Column, stepped: Column) -> Column:
    irregular = F.when(lowered.isin(*IRREGULAR_FORMS), _irregular(lowered))
    return (F.when(lowered.isNull(), F.lit(None))
            .when(lowered.isin(*IRREGULAR_FORMS), irregular)
            .when(F.length(lowered) <= 2, lowered)
            .otherwise(F.translate(stepped, "Y", "y")))


def stem_porter_chain(df: DataFrame, token_col: str = "token", stem_col: str = "stem") -> DataFrame:
    """Add the Porter stem of ``token_col`` as ``stem_col``: one projection per step.

    Meant for a table of distinct words; materialise the result before filtering
    on the stem, so the optimizer never inlines the step chain into a predicate.
    """
    others = [c for c in df.columns if c != stem_col]
    mark, steps, finish = _chain_columns()
    out = df.select(*others, F.lower(F.col(token_col)).alias("__low"))
    out = out.select(*others, "__low", mark.alias("__w"))
    for step in steps:
        out = out.select(*others, "__low", step.alias("__w"))
    return out.select(*others, finish.alias(stem_col))


_CHAIN_COLUMNS: dict[int, tuple[Column, tuple[Column, ...], Column]] = {}


def _chain_columns() -> tuple[Column, tuple[Column, ...], Column]:
    """The chain's step expressions over the fixed columns ``__low`` and ``__w``.

    Building them takes a few thousand calls into the JVM (seconds of driver
    time), and they do not depend on the input table, so they are built once
    per JVM and reused by every vocabulary job.
    """
    key = id(SparkContext._jvm)
    if key not in _CHAIN_COLUMNS:
        low, w = F.col("__low"), F.col("__w")
        _CHAIN_COLUMNS[key] = (mark_consonant_y(low), tuple(step(w) for step in STEPS), _finish(low, w))
    return _CHAIN_COLUMNS[key]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so ``body`` can use it many times."""
    return F.element_at(F.transform(F.array(value), body), 1)


def porter_stem(token: Column) -> Column:
    """Porter stem of ``token`` as one expression (for use inside array functions)."""
    def run(low: Column) -> Column:
        w = mark_consonant_y(low)
        for step in STEPS:
            w = _let(w, step)
        return _finish(low, w)
    return _let(F.lower(token), run)
