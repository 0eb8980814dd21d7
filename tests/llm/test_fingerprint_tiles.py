"""Tiles of one common code, spread over lanes, still find every near pair."""

import random

from procura.llm import simhash
from procura.llm.components import connected_components


def test_many_tiles_of_one_code(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 3)
    monkeypatch.setattr(simhash, "LANE", 2)
    rng = random.Random(5)
    # One bit set in each 16-bit part: all share a code, and moving a bit changes two bits.
    codes = {sum(1 << (16 * part + rng.randrange(16)) for part in range(4)) for _ in range(60)}
    codes |= {c & ~0xFFFF for c in list(codes)[:10]} | {0}
    signed = {c: c - (1 << 64) if c >> 63 else c for c in codes}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long"), 2)
    found = {r.node: r.component for r in connected_components(links).collect()}

    group = {c: c for c in codes}
    for a in codes:
        for b in codes:
            if (a ^ b).bit_count() <= 2:
                old, new = group[a], group[b]
                group = {c: new if g == old else g for c, g in group.items()}
    for a in codes:
        for b in codes:
            same = found.get(signed[a], signed[a]) == found.get(signed[b], signed[b])
            assert same == (group[a] == group[b])
