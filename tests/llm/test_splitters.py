import zlib

from kontor.llm.splitters import shard_by_bytes
from tests.llm.helpers import documents, odd_documents, prose


def test_shards_are_even_gapless_and_in_order(spark):
    texts = [prose(i, 3 + i * 7 % 90) for i in range(700)]
    rows = sorted(shard_by_bytes(documents(spark, texts), shards=6, ranges=9).collect(), key=lambda r: r.doc_id)
    assert [r.size for r in rows] == [len(t.encode()) + 8 for t in texts]
    assert [r.text_crc32 for r in rows] == [zlib.crc32(t.encode()) for t in texts]
    bytes_of = [sum(r.size for r in rows if r.shard == s) for s in range(6)]
    assert max(bytes_of) - min(bytes_of) <= 2 * max(r.size for r in rows)
    assert [(r.shard, r.slot) for r in rows] == sorted((r.shard, r.slot) for r in rows)
    for s in range(6):
        assert [r.slot for r in rows if r.shard == s] == list(range(sum(r.shard == s for r in rows)))


def test_odd_rows(spark):
    rows = shard_by_bytes(odd_documents(spark), shards=3).collect()
    assert len(rows) == 12 and {r.law for r in rows} == {"bytes"} and {r.size for r in rows if r.doc_id in (0, 1)} == {8}
    assert shard_by_bytes(documents(spark, [])).count() == 0
