"""Spelling variants against all pairs of a small vocabulary."""

import random
import re
from collections import Counter

import pytest

from contrail.llm.spelling_variants import group_variants

#: Made up for the test: misspelt words, accents, capitals, long words, letters beyond the range.
DRAWN = random.Random(11)
STEMS = ["".join(DRAWN.choice("abcdeéß") for _ in range(DRAWN.randint(4, 8))) for _ in range(60)] + ["aaaaaa", "x" * 3000]


def misspelt(word):
    at = DRAWN.randrange(len(word))
    return DRAWN.choice([word, word, word[:at] + word[at + 1:], word[:at] + DRAWN.choice("abÀ") + word[at:], word[:at] + "ë" + word[at + 1:]])


TEXTS = [" ".join(misspelt(DRAWN.choice(STEMS[:DRAWN.randint(1, 62)])) for _ in range(200)) + ", HOUSE House-house Straße ŵord×word\n" for _ in range(30)]


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[at + (len(a) == len(b)):] == b[at + 1:]


def expected_rows(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in best.items()}
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, words[word], len(near[word]), words.get(form[word])


@pytest.mark.parametrize("max_blocks", [1 << 10, 20])
def test_variants_equal_all_pairs(spark, max_blocks):
    texts = [*TEXTS, None, "", "12 - !", "zzzzaa " * 3 + "zzzzab " * 6 + "zzzzcb " * 12]
    rows = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    got = [tuple(row) for row in group_variants(rows, max_blocks=max_blocks).collect()]
    assert sorted(got) == sorted(expected_rows(texts))
    assert any(root not in (word, form) for word, form, root, *_ in got)


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
