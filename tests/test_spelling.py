"""Nearly equal titles against a comparison of all pairs."""

from __future__ import annotations

import random

from reelhouse.operators.spelling import close_titles


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def test_close_titles_equal_all_pairs(spark):
    rng = random.Random(11)
    # Titles of every length around the limits, from few letters so that many are alike; each with misspelled variants.
    letters = "abé𝒳 "
    titles = ["".join(rng.choice(letters) for _ in range(n)) for n in [*range(0, 50)] * 2]
    found = set()
    for title in titles:
        for _ in range(4):
            text = list(title)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(text) + 1)
                text[at:at + rng.randrange(2)] = rng.choice(["", "a", "Z"])
            found.add(("".join(text), rng.choice([None, 1999, 2000, 2001])))
    found |= {("Silent Harbour", 2000), ("Rain", 2000), ("SAME", None), ("long " * 300, 1999)}
    missed = {(t, rng.choice([None, 2000])) for t in titles}
    missed |= {("silnt harbor", 2001), ("Ran", 2000), ("same", None), ("long " * 299 + "lon", 2000)}

    want = set()
    for title, year in missed:
        for other, other_year in found:
            near = year == other_year if None in (year, other_year) else abs(year - other_year) <= 1
            if near and abs(len(title) - len(other)) <= 2:
                typos = edits(title.lower(), other.lower())
                if typos <= min(2, len(title) // 5):
                    want.add((title, year, other, other_year, typos))
    assert len(want) > 150

    schema = "req_title string, req_year int"
    asked, offered = spark.createDataFrame(list(missed), schema), spark.createDataFrame(list(found), schema)
    got = [tuple(r) for r in close_titles(asked, offered).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert close_titles(asked, offered.limit(0)).count() == close_titles(asked.limit(0), offered).count() == 0
