"""A plain-Python Porter stemmer written from the same specification.

It is a brute-force, word-at-a-time check for the Spark column version and is
used only by the tests.
"""

VOWELS = "aeiou"
IRREGULAR = {
    "skies": "sky", "sky": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "news": "news", "innings": "inning", "inning": "inning", "outings": "outing",
    "outing": "outing", "cannings": "canning", "canning": "canning", "howe": "howe",
    "proceed": "proceed", "exceed": "exceed", "succeed": "succeed",
}


def is_cons(w, i):
    c = w[i]
    if c in VOWELS:
        return False
    if c == "y":
        return True if i == 0 else not is_cons(w, i - 1)
    return True


def measure(stem):
    seq = "".join("c" if is_cons(stem, i) else "v" for i in range(len(stem)))
    return seq.count("vc")


def has_vowel(stem):
    return any(not is_cons(stem, i) for i in range(len(stem)))


def double_cons(w):
    return len(w) >= 2 and w[-1] == w[-2] and is_cons(w, len(w) - 1)


def cvc(w):
    if len(w) >= 3 and is_cons(w, len(w) - 3) and not is_cons(w, len(w) - 2) \
            and is_cons(w, len(w) - 1) and w[-1] not in "wxy":
        return True
    return len(w) == 2 and not is_cons(w, 0) and is_cons(w, 1)


def rules(w, table):
    for suffix, repl, cond in table:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            return stem + repl if cond is None or cond(stem) else w
    return w


def gt0(s):
    return measure(s) > 0


def gt1(s):
    return measure(s) > 1


def step1a(w):
    if w.endswith("ies") and len(w) == 4:
        return w[:-3] + "ie"
    return rules(w, [("sses", "ss", None), ("ies", "i", None), ("ss", "ss", None), ("s", "", None)])


def step1b(w):
    if w.endswith("ied"):
        return w[:-3] + ("ie" if len(w) == 4 else "i")
    if w.endswith("eed"):
        return w[:-1] if measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix) and has_vowel(w[: -len(suffix)]):
            s = w[: -len(suffix)]
            break
    else:
        return w
    for a, b in (("at", "ate"), ("bl", "ble"), ("iz", "ize")):
        if s.endswith(a):
            return s[:-2] + b
    if double_cons(s):
        return s[:-1] if s[-1] not in "lsz" else s
    if measure(s) == 1 and cvc(s):
        return s + "e"
    return s


def step1c(w):
    if w.endswith("y") and len(w) - 1 > 1 and is_cons(w[:-1], len(w) - 2):
        return w[:-1] + "i"
    return w


STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
         ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
         ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
         ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
         ("fulli", "ful")]


def step2(w):
    if w.endswith("alli") and gt0(w[:-4]):
        return step2(w[:-4] + "al")
    if w.endswith("logi"):
        return w[:-1] if gt0(w[:-3]) else w
    return rules(w, [(a, b, gt0) for a, b in STEP2])


def step3(w):
    return rules(w, [(a, b, gt0) for a, b in [("icate", "ic"), ("ative", ""), ("alize", "al"),
                                              ("iciti", "ic"), ("ical", "ic"), ("ful", ""), ("ness", "")]])


def step4(w):
    table = []
    for suf in ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
                "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize"]:
        cond = (lambda s: gt1(s) and s[-1:] in ("s", "t")) if suf == "ion" else gt1
        table.append((suf, "", cond))
    return rules(w, table)


def step5a(w):
    if w.endswith("e"):
        s = w[:-1]
        if measure(s) > 1 or (measure(s) == 1 and not cvc(s)):
            return s
    return w


def step5b(w):
    if w.endswith("ll") and measure(w[:-1]) > 1:
        return w[:-1]
    return w


def stem(word):
    w = word.lower()
    if w in IRREGULAR:
        return IRREGULAR[w]
    if len(w) <= 2:
        return w
    for f in (step1a, step1b, step1c, step2, step3, step4, step5a, step5b):
        w = f(w)
    return w
