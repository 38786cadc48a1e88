"""Licence notices planted in made-up documents."""

from __future__ import annotations

import random

from reelstats.llm import licences

PLANTED = {
    "Released under the MIT License.": ("MIT", None),
    "Licensed under the Apache License, Version 2.0.": ("Apache", "2.0"),
    "This work is licensed under the GNU General Public License, version 3.": ("GPL", "3"),
    "Licensed under CC BY-NC 4.0.": ("CC BY-NC", "4.0"),
    "Licensed under CC BY-SA 3.0": ("CC BY-SA", "3.0"),
    "the module is released under the BSD license": ("BSD", None),
    "Licensed under the Zebra Community License, version 7.": ("unknown", "7"),
}


def test_notices_and_their_families(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeilnorst", k=rng.randint(1, 8))) for _ in range(900)]
    line = lambda: " ".join(rng.choices(words, k=rng.choice([1, 3, 12, 40]))).capitalize() + "."
    docs, want = [], set()
    for i in range(600):
        lines = [line() for _ in range(rng.choice([1, 4, 9]))]
        if i % 3 == 0:
            notice = rng.choice(list(PLANTED))
            at = rng.randrange(len(lines) + 1)
            lines.insert(at, notice)
            want.add((i, at, *PLANTED[notice]))
        docs.append((i, "\n".join(lines), None))
    docs += [(700, None, None), (701, "", None), (702, "\n\n", None), (703, "She has a driving licence.\n", None), (None, "x", None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, family string")
    rows = licences.licence_notices(df).collect()
    got = {(r.doc_id, r.line, r.family, r.version) for r in rows}
    assert len(got & want) >= 0.97 * len(want), sorted(want - got)[:5]
    assert len(got - want) <= 0.03 * len(want), sorted((r.doc_id, r.text) for r in rows if (r.doc_id, r.line, r.family, r.version) not in want)[:5]
    assert all(docs[r.doc_id][1].split("\n")[r.line] == r.text for r in rows if r.doc_id < 600)
    assert licences.licence_notices(df.limit(0)).count() == 0


def test_notices_in_long_lines_and_over_several(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("aeilnorst", k=rng.randint(1, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    mit, docs, want = licences.NOTICES["MIT"][-1], [], []
    for i in range(60):
        notice = rng.choice(["Released under the MIT License", "Licensed under the Apache License, Version 2.0", "Licensed under the Zebra Public License"])
        docs.append((i, f"{prose(3)}\n{prose(rng.choice([30, 200]))} {notice}. {prose(200)}\n{prose(9)}"))
        want.append((i, 1, next((f for f in ("MIT", "Apache") if f in notice), "unknown")))
    own = mit.split()
    for i in range(60, 90):
        wrapped = [" ".join(own[k:k + 5]) for k in range(0, len(own), 5)]
        docs.append((i, "\n".join([prose(12), *wrapped, prose(12)])))
        want.append((i, 1, "MIT"))
    docs += [(i, f"{prose(400)}\n{prose(5)}\n{prose(5)}") for i in range(90, 190)]
    rows = licences.licence_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    got = [(r.doc_id, r.line, r.family) for r in rows]
    assert len(set(want) & set(got)) >= 0.95 * len(want), sorted(set(want) - set(got))[:9]
    assert len(got) <= 1.05 * len(want), [r for r in rows if (r.doc_id, r.line, r.family) not in want][:9]
    assert all(r.text in docs[r.doc_id][1] for r in rows)
    whole = [r.text.replace("\n", " ") == mit for r in rows if 60 <= r.doc_id < 90]
    assert sum(whole) >= 27
