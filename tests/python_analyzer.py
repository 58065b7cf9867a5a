"""A plain-Python analyzer and brute-force index, written from the rules alone.

Python ``re`` with the readable tokenizer rules, ``str.isalpha`` for letters, the
test suite's own Porter stemmer and a stop-word set; nothing here uses Spark or
the library. The checks compare the Spark jobs with these results.
"""

import re
from collections import defaultdict

from porter_oracle import stem as oracle_stem

RULES = (
    (r'\.\.\.|--|[;@#$%&?!()\[\]{}<>"\t\n\r\f\x0b]', " "),
    (r"[,:]+([^0-9,:])", r" \1"),
    (r"\.'? ", " "),
    (r"(n't|'s|'m|'d|'ll|'re|'ve|') ", " "),
)


def py_tokens(text):
    if text is None:
        return []
    s = text.lower() + " "
    for pattern, replacement in RULES:
        s = re.sub(pattern, replacement, s)
    return [t for t in s.split(" ") if t]


def py_terms(text, stops):
    stems = [oracle_stem(t) for t in py_tokens(text) if t.isalpha()]
    return [s for s in stems if s not in stops]


def py_index(docs, stops):
    """{doc_id: [term at pos 0, 1, ...]} for documents with at least one term."""
    out = {}
    for doc_id, text in docs:
        terms = py_terms(text, stops)
        if terms:
            out[doc_id] = terms
    return out


def py_postings(seqs):
    post = defaultdict(list)
    for doc_id, terms in seqs.items():
        for pos, term in enumerate(terms):
            post[(term, doc_id)].append(pos)
    return {k: tuple(v) for k, v in post.items()}


def py_phrase_hits(queries, seqs):
    """{(query key, doc_id, start)} for each query key and its analyzed terms."""
    starts = defaultdict(list)
    for doc_id, seq in seqs.items():
        for p, term in enumerate(seq):
            starts[term].append((doc_id, p))
    hits = set()
    for key, terms in queries:
        if not terms:
            continue
        n = len(terms)
        for doc_id, p in starts.get(terms[0], ()):
            if seqs[doc_id][p:p + n] == terms:
                hits.add((*key, doc_id, p))
    return hits


QUERY_SPACE = "-()#"
QUERY_DELETE = "\"?!,.';:"


def py_query_words(line):
    """Distinct cleaned words of a query line, in first-seen order (legacy search cleaning)."""
    s = (line or "").lower().translate(str.maketrans(QUERY_SPACE, " " * len(QUERY_SPACE), QUERY_DELETE))
    return list(dict.fromkeys(s.split()))


def py_read_stops(stop_words, list_name="default"):
    words = stop_words[stop_words.list_name == list_name].word.dropna().str.strip().str.lower()
    return set(words[words != ""])
