"""Licence notices in the forms they take in real files, alone, side by side and deep in long lines."""

import random

import pytest

from fareline.llm import licenses
from fareline.llm.license_texts import RESERVED
from tests.llm.rows import ODD_TEXTS, documents, made_up_texts


def names(text):
    return [n.license for n in licenses.find_notices(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("MIT License", ["MIT"]),
        ("Licensed under the MIT License.", ["MIT"]),
        ("# SPDX-License-Identifier: MIT", ["MIT"]),
        ("// SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]),
        ('"license": "MIT",', ["MIT"]),
        ("(c) A. Writer. All rights reserved.", [RESERVED]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", ["GPL-3.0"]),
        ("This work is licensed under the GNU General Public License,\nversion 2.", ["GPL-2.0"]),
        ("Code under the MIT Licence, text under CC BY-NC 4.0.", ["MIT", "CC-BY-NC-4.0"]),
        ("基于MIT License发布", ["MIT"]),
        ("A driving license is needed.", []),
        ("He made his way by the domain of the king, who granted it.", []),
        (None, []),
    ],
)
def test_short_forms(text, expected):
    assert names(text) == expected


def test_every_wording_is_found_whatever_surrounds_it():
    """Also in one very long line, and in comments broken over lines."""
    rng = random.Random(5)
    noise = " ".join(made_up_texts(60)).split()
    for name, wording in licenses.wordings():
        for size in (0, 3, 40, 700):
            before, after = rng.choices(noise, k=size), rng.choices(noise, k=size)
            line = " ".join([*before, wording, *after])
            assert names(line) == [name], (wording, size)
        assert names("/*\n * " + wording.replace(" ", "\n * ") + "\n */") == [name] or wording.startswith("OR "), wording


def test_notices_in_a_long_line_keep_their_places():
    noise = " ".join(made_up_texts(300)).replace("\n", " ")
    text = f"first\n{noise} Released under the ISC License. {noise} MIT License {noise}"
    found = licenses.find_notices(text)
    assert [text[n.start : n.end] for n in found] == ["ISC License", "MIT License"]


def test_differences_are_the_fewest_and_versions_must_agree():
    apache = next(w for n, w in licenses.wordings() if n == "Apache-2.0" and "may not use" in w)
    (found,) = licenses.find_notices(apache.replace("this file", "these files"))
    assert (found.license, sorted(found.differences)) == ("Apache-2.0", ["+files", "+these", "-file", "-this"])
    assert names(apache.replace("Version 2.0", "Version 1.1")) == []


def _fewest(template, words):
    """Fewest words to take out and put in, over all stretches of ``words``."""
    best = [0] * (len(words) + 1)
    for i, t in enumerate(template, 1):
        row = [i]
        for j, w in enumerate(words, 1):
            row.append(min([best[j] + 1, row[-1] + 1] + [best[j - 1]] * (t == w)))
        best = row
    return min(best)


def test_closest_stretches_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        template, words = rng.choices("abcd", k=rng.randint(2, 8)), rng.choices("abcde", k=rng.randint(1, 25))
        fewest, most = _fewest(template, words), 3
        found = list(licenses.closest(template, words, most))
        assert bool(found) == (fewest <= most and fewest < len(template))
        for first, end, changes in found:
            lost = [i for i, c in changes if c[0] == "-"]
            new = [c[1:] for _, c in changes if c[0] == "+"]
            assert len(template) - len(lost) + len(new) == end - first
        if found:
            assert len(found[0][2]) == fewest


def test_column_of_notices(spark):
    docs = documents(spark, [*ODD_TEXTS, "About\nThe Unlicense\n\nMIT License"])
    rows = {r.doc_id: r.n for r in docs.select("doc_id", licenses.notices_of().alias("n")).collect()}
    assert [(n.line, n.license, n.differences) for n in rows.pop(len(ODD_TEXTS))] == [(1, "Unlicense", []), (3, "MIT", [])]
    assert all(n == [] for n in rows.values())
    assert docs.limit(0).select(licenses.notices_of()).collect() == []
