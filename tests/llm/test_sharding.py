"""Every shard has the same number of rows and the mixture of the whole."""

from __future__ import annotations

import zlib
from collections import Counter

from sparkfold.llm.sharding import interleave


def test_shards_are_even_and_mixed(table, odd_rows):
    rows = [(i, f"text {i % 50}", "en", "hot" if i % 3 else f"s{i % 10}") for i in range(3000)]
    rows += [(i, text, "en", None) for i, text in odd_rows]
    found = interleave(table(rows)).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    sizes = Counter(r.shard for r in found)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    source = {r[0]: r[3] for r in rows}
    for name, n in Counter(source.values()).items():
        here = Counter(r.shard for r in found if source[r.doc_id] == name)
        assert all(abs(here[shard] - n / 8) <= 2 for shard in range(8)) or name is None
    assert interleave(table(rows)).orderBy("shard", "slot").collect() == sorted(found, key=lambda r: (r.shard, r.slot))


def test_few_or_no_rows(table):
    assert interleave(table([])).count() == 0
    assert len({r.shard for r in interleave(table([(1, "a"), (2, None), (2, None)])).collect()}) == 3
