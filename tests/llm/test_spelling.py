"""Spelling variants against a comparison of every word with every other."""

import random
import re
from collections import Counter

import pytest

from fareline.llm import spelling
from tests.llm.rows import ODD_TEXTS, clashing, documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    runs = [w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t)]
    lower = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    words = {w: n for w, n in lower.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] if v and words[v[0]] >= 5 * words[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_up_words(seed):
    """Made-up words of few letters with copies changed in one place, from rare to frequent."""
    rng = random.Random(seed)
    words = []
    for _ in range(60):
        word = "".join(rng.choice("abéÀ") for _ in range(rng.randint(5, 12)))
        for n in (600, 110, 21, 5, 4):
            words += [word.upper() if rng.random() < 0.2 and word.isascii() else word] * (n + rng.randint(0, 2))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", "é" + word[at], "ab", word[at] * 2]) + word[at + 1 :]
    rng.shuffle(words)
    return words


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_equal_brute_force(spark, seed):
    words = made_up_words(seed)
    texts = ODD_TEXTS + ["1".join(words[i : i + 50]) + " \n×÷Ω" for i in range(0, len(words), 50)]
    want = plain_variants(texts)
    assert any(form and root != form for form, root, *_ in want.values())
    rows = spelling.spelling_variants(clashing(documents(spark, texts))).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == want
    assert len(rows) == len(want)


def test_no_documents(spark):
    assert spelling.spelling_variants(documents(spark, [])).count() == 0
    assert spelling.spelling_variants(documents(spark, [None, "", "short"])).count() == 0


def test_an_automaton_of_dense_words_gives_each_pair_once():
    rng = random.Random(5)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(0, 7))) for _ in range(200)})
    pairs = [tuple(sorted(p)) for p in spelling.Acceptor(words).one_edit_apart()]
    assert sorted(pairs) == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))


def test_very_long_words():
    words = sorted(["w" * 20_000, "w" * 19_999 + "x", "v" + "w" * 20_000])
    assert {frozenset(p) for p in spelling.Acceptor(words).one_edit_apart()} == {frozenset(words[1:]), frozenset(words[:2])}
