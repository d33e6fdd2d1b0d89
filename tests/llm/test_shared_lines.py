"""Lines shared by many sites, against plain sets of sites."""

from __future__ import annotations

import random
from collections import defaultdict

from plumeline.llm.boilerplate_lines import drop_shared_lines


def test_removal_equals_sets_of_sites(spark):
    rng = random.Random(9)
    # Line k turns up on about k sites, so that many lie close to the threshold of ten.
    homes = {f"line {k}.{i}": [f"site{s}" for s in rng.sample(range(40), k)] for k in range(1, 25) for i in range(4)}
    docs = []
    for n in range(700):
        site = f"site{rng.randrange(40)}" if rng.random() < 0.95 else None
        own = [line for line, sites in homes.items() if site is None or site in sites]
        lines = [rng.choice(["", " ", "\t"]) + line + rng.choice(["", " ", "\r"]) for line in rng.choices(own, k=rng.randint(0, 9)) if own] + rng.choice([[], [""], [f"only {n}"]])
        docs.append((n, site, "\n".join(lines)))
    rng.shuffle(docs)
    sites, first = defaultdict(set), {}
    for n, site, text in docs:
        for line in map(str.strip, text.split("\n")):
            sites[line] |= {site} - {None}
            first[line] = min(n, first.get(line, n))
    stays = lambda n, line: not line.strip() or len(sites[line.strip()]) < 10 or first[line.strip()] == n
    want = {n: "\n".join(line for line in text.split("\n") if stays(n, line)) for n, _, text in docs}
    got = drop_shared_lines(spark.createDataFrame(docs, "doc_id long, source string, text string"), min_sites=10).collect()
    assert len(got) == len(docs) and {r.doc_id: r.text for r in got} == want
    assert {len(s) for s in sites.values()} >= {9, 10, 11} and any(r.n_removed for r in got)
