"""SimHash groups on small made-up rows, compared with plain Python and with all pairs."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from strata.llm import simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, fingerprint string, mask int, n int"


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values):
    """The smallest index that each value reaches over links of at most three differing bits."""
    least = list(range(len(values)))
    linked = [(i, j) for i, j in combinations(range(len(values)), 2) if (values[i] ^ values[j]).bit_count() <= 3]
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return least


def test_three_digits_lie_outside_exactly_one_choice():
    assert all(sum(not set(c) & set(t) for c in simhash.CHOICES) == 1 for t in combinations(range(8), 3))


def test_groups_match_all_pairs(spark):
    chance = random.Random(3)
    words = ["".join(chance.choice("aeinorstÉ") for _ in range(5)) for _ in range(400)]
    texts = [None, "", " \n\x0b", "One", "one", "two words", "three\tshort\x0cwords", "no break here", "a " * 3000, " ".join(words * 60)]
    for _ in range(6):
        base = [chance.choice(words) for _ in range(300)]
        texts.append(" ".join(base))
        for _ in range(8):
            base[chance.randrange(300)] = "edited"
            texts.append("  ".join(base))
    texts.append(texts[-1])
    found = simhash.group_by_fingerprint(spark.createDataFrame([(i, t, "x", 0, 0) for i, t in enumerate(texts)], SCHEMA))
    rows = {r.doc_id: r for r in found.collect()}
    values = [fingerprint(t) for t in texts]
    assert [rows[i].fingerprint % (1 << 64) for i in range(len(texts))] == values
    assert [rows[i].component_id for i in range(len(texts))] == groups(values)
    assert len(set(groups(values))) < len(texts) - 20


@pytest.mark.parametrize("limit", [16, 64])
def test_no_link_is_lost_in_long_lists(spark, monkeypatch, limit):
    """Hundreds of fingerprints a few bits from one another, as edited copies of one text have."""
    monkeypatch.setattr(simhash, "LIST", limit)
    chance = random.Random(limit)
    centre = chance.getrandbits(64)
    values = {centre ^ sum(1 << b for b in chance.sample(range(64), chance.randrange(5))) for _ in range(300)}
    values |= {chance.getrandbits(64) for _ in range(100)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.linked_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    want = {frozenset((a[0], b[0])) for a, b in combinations(signed, 2)
            if ((a[0] ^ b[0]) & (1 << 64) - 1).bit_count() <= 3}
    assert {frozenset(r) for r in links} == want and len(links) == len(want)


def test_empty_table_and_repeated_rows(spark):
    assert simhash.group_by_fingerprint(spark.createDataFrame([], SCHEMA)).collect() == []
    twice = spark.createDataFrame([(None, "a b c d", "", 0, 0), (4, "a b c d", "", 0, 0), (4, "a b c d", "", 0, 0),
                                   (None, None, "", 0, 0)], SCHEMA)
    assert sorted(str(r.component_id) for r in simhash.group_by_fingerprint(twice).collect()) == ["4", "4", "4", "None"]
