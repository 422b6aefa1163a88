"""Connected groups against a plain search, on random links, chains and stars."""

import random

import pytest

from starforge.llm.linked_groups import linked_groups


def roots(links):
    root = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


RNG = random.Random(4)
CASES = {
    "none": [],
    "star": [(1, n) for n in range(2, 40)],
    "chain": [(n, n + 1) for n in range(60)],
    "hanging on two": [(1, 3), (2, 3), (2, 3)],
    "random": [tuple(sorted(RNG.sample(range(300), 2))) for _ in range(200)],
}


@pytest.mark.parametrize("case", CASES)
def test_groups_match_a_plain_search(spark, case):
    links = CASES[case]
    got = linked_groups(spark.createDataFrame(links, "low long, high long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.root for r in got} == roots(links)
